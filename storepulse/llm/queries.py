"""Corpus jobs of (spark, folder of tables): each applies one operator to a whole table and condenses its output.

``$TOKENIZER_DIR`` names the folder of public tokenizer files.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm import bpe, exact_dedup, packing, pii, quality_classifier, sharding, tokenizer_alignment, toxicity
from storepulse.llm import near_duplicates as near
from storepulse.llm import periodic_runs as periodic
from storepulse.llm import quality_rules as rules
from storepulse.llm import token_files as files
from storepulse.llm import url_filter as urls
from storepulse.llm.labelled import held_out, training_texts
from storepulse.llm.shared import shared_folder, stored


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as memory-mapped token files, and list each document's place and checksum as read from them."""
    folder = shared_folder(spark, "tokens")
    files.write_token_files(table(spark, sf_dir, "documents"), folder, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return files.read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def word_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every text to word tokens and decode them again; digests of both."""
    path = tokenizer_file("word_bpe_49k.json")
    decoded = bpe.decode_ids(bpe.encode_texts(table(spark, sf_dir, "documents"), path), path)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


#: Whole domains first, then the exceptions among their pages.
URL_RULES = [
    urls.Rule("allow", "org"),
    urls.Rule("block", "example.org", "/es/"),
    urls.Rule("block", "example.org", "/en/1"),
    urls.Rule("allow", "com", "/fr/"),
    urls.Rule("block", "com", "/de/"),
]
#: Words in host names of trades that a training corpus does without.
UNWANTED_HOSTS = ["adult", "ads", "bets", "casino", "pills", "porn", "spam"]


def url_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge every page's URL by rules, and by a list of addresses: those of thin pages and those on hosts of unwanted trades."""
    pages = table(spark, sf_dir, "pages")
    listed = urls.thin_pages(pages).unionByName(urls.with_host_terms(pages, UNWANTED_HOSTS))
    return urls.filter_urls(pages, listed, URL_RULES)


#: The kinds that plain patterns define; the others need context or a checksum of their own.
PLAIN_KINDS = ("email", "ip", "card", "phone")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count personal data in every text and list its places."""
    found = pii.find_personal_data(table(spark, sf_dir, "documents"))

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda x: x["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in PLAIN_KINDS]
    return found.select("doc_id", *counts, F.sha2(places(of(*PLAIN_KINDS)), 256).alias("base_sha256"), places(F.col("spans")).alias("spans"))


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's group of equal texts and whether it is the one that stays."""
    return exact_dedup.copy_groups(table(spark, sf_dir, "documents"))


#: Tokens in a training sequence.
SEQUENCE_LENGTH = 2048


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack every document's tokens into training sequences."""
    return pack_documents(table(spark, sf_dir, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Each piece's place in its document and in a sequence, with a checksum of its ids."""
    pieces = packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0, capacity=SEQUENCE_LENGTH)
    pieces = stored(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "pieces")
    return packing.pack(pieces, SEQUENCE_LENGTH, ["doc_id", "piece", "start"])


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's group of near duplicates, over all documents."""
    return near.near_duplicate_groups(table(spark, sf_dir, "documents"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every text's quality with word vectors of the whole corpus."""
    docs = table(spark, sf_dir, "documents")
    vectors, network = quality_classifier.train_quality(docs, training_texts(docs, table(spark, sf_dir, "labels"), "quality"))
    return with_prediction(quality_classifier.score_quality(docs, vectors, network), least=0.3)


def with_prediction(scores: DataFrame, least: float) -> DataFrame:
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the quality rules to every text."""
    docs = table(spark, sf_dir, "documents")
    return rules.judge_quality(docs, rules.train_rules(training_texts(docs, table(spark, sf_dir, "labels"), "quality")))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every text's toxicity."""
    docs = table(spark, sf_dir, "documents")
    return with_prediction(toxicity.score_toxicity(docs, toxicity_model(docs, sf_dir)), least=0.5)


def toxicity_model(docs: DataFrame, sf_dir: str) -> toxicity.InsultModel:
    """Learn from those of ``docs`` that ``labels`` covers."""
    return toxicity.train_toxicity(training_texts(docs, table(docs.sparkSession, sf_dir, "labels"), "toxic"))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Per text: its number of periodic runs, the one that repeats most often, and digests of all runs and of the collapsed text."""
    rank = F.transform("runs", lambda x: F.struct((x["length"] / x["period"]).alias("exponent"), (-x["start"]).alias("start"), (-x["period"]).alias("period"), x["length"].alias("length")))
    lines = F.transform("runs", lambda x: F.concat(F.concat_ws(",", x["start"], x["length"], x["period"]), F.lit("\n")))
    found = periodic.find_runs(docs).withColumn("most", F.array_max(rank))
    length, period = F.col("most.length"), -F.col("most.period")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("most.start")).alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.call_function("div", length * 1000, period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


#: Shards that the corpus is dealt to.
SHARDS = 16


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus to shards of nearly equal bytes, and list each document's place as read from them."""
    docs, folder = table(spark, sf_dir, "documents"), shared_folder(spark, "shards")
    sharding.write_shards(docs, folder, SHARDS)
    text = F.col("document.text")
    return sharding.read_shards(spark, folder, docs.schema).select(
        "document.doc_id",
        sharding.size_of(text).alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def tokenizer_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Align each text's byte-level tokens with its word pieces, and weigh its links by how often the corpus has them."""
    paths = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    aligned = tokenizer_alignment.align_tokenizers(table(spark, sf_dir, "documents"), *paths)
    groups = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = stored(aligned.withColumn("groups_sha256", groups).drop("groups"), "alignments")
    weighed = tokenizer_alignment.link_weights(aligned, *paths)
    return weighed.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
