"""Independent parts of one report, each run to a stored result, so that one that fails leaves the others whole."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

#: Branches that run at the same time.  Most are too small to fill a cluster alone.
AT_ONCE = 4


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder's path under ``spark.checkpoint.dir``, which the whole cluster shares; nothing is created yet.

    A session on a single machine may name no such folder; a temporary one then serves the rest of the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        root = tempfile.mkdtemp(prefix="checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: computed once, and a lost executor costs no more than reading it again."""
    path = shared_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass
class Outcome:
    """A branch's stored rows, or its error; times are in UTC."""

    started_at: dt.datetime
    completed_at: dt.datetime
    rows: DataFrame | None = None
    error: str | None = None


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def run_branches(branches: dict[str, Callable[[], DataFrame]]) -> dict[str, Outcome]:
    """Build and run every branch.  An error while planning or running becomes the branch's outcome."""

    def run(name: str) -> Outcome:
        started = utc_now()
        try:
            rows = stored(branches[name](), name)
        except Exception as exc:
            return Outcome(started, utc_now(), error=f"{type(exc).__name__}: {exc}")
        return Outcome(started, utc_now(), rows)

    with ThreadPoolExecutor(AT_ONCE) as pool:
        return dict(zip(branches, pool.map(run, branches)))
