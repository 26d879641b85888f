"""From raw documents to packed training sequences, in stages.

Each stage takes (spark, documents, folder of tables) and works on all that the
stage before it kept.  Stages keep the columns of ``documents``, except the
last, which places every document's tokens in training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm import exact_dedup, near_duplicates, pii, queries, toxicity
from storepulse.llm.shared import stored


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, as a model judges them that learns from the labelled ones."""
    return toxicity.drop_toxic(docs, queries.toxicity_model(docs, sf_dir))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of all documents with the same text."""
    return exact_dedup.drop_exact_copies(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind, and count their characters anew."""
    hidden = pii.hide_personal_data(docs)
    return hidden.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def in_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return queries.pack_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact copies", without_copies),
    ("near duplicates", without_near_duplicates),
    ("personal data", without_personal_data),
    ("packing", in_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is stored before the next begins."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
