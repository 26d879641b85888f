"""Reading feeds and dimensions.

A table lives at ``<root>/<name>.parquet`` (one file or a folder of part
files, optionally partitioned) and is always read with its declared schema, so
Parquet column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse import config
from storepulse.functions.columns import normalize_country
from storepulse.sources.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def has_table(root: str, name: str) -> bool:
    """True when the table exists under a local root; remote roots are assumed to hold it."""
    path = table_path(root, name)
    if "://" in path and not path.startswith("file://"):
        return True
    return os.path.exists(path.removeprefix("file://"))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one feed with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


# The day column of each daily fact feed; a day window filters on it at the scan.
DAY_COLUMNS = {
    "attendance": "created_date",
    "picking": "date",
    "skips": "date_",
    "complaints": "complain_date",
    "expiry_log": "date_",
    "site_sales": "created_date_uae",
    "backlog": "date",
    "stock_counts": "created_date",
    "putaway": "date",
    "order_timeline": "date_",
}


def day_window_filter(df: DataFrame, column: str, first: dt.date, last: dt.date) -> DataFrame:
    """Rows whose day (a date, or a timestamp's UTC day) lies in ``[first, last]``.

    Timestamps are compared with UTC instants rather than through a derived
    day, so the bounds reach the Parquet scan as pushed filters.
    """
    if dict(df.dtypes)[column] == "date":
        return df.where(F.col(column).between(F.lit(first), F.lit(last)))
    utc = dt.timezone.utc
    lo = dt.datetime.combine(first, dt.time(0, 0), tzinfo=utc)
    hi = dt.datetime.combine(last + dt.timedelta(days=1), dt.time(0, 0), tzinfo=utc)
    return df.where((F.col(column) >= F.lit(lo)) & (F.col(column) < F.lit(hi)))


class Tables:
    """Lazy access to the feeds under one root folder.

    With ``window=(first, last)`` every daily fact feed is read for those days
    only (dimensions, costs, audits and the alert ledger are read whole), so a
    job for one report day scans that day's files and row groups, not the
    whole history.  A job's result for a day inside the window is the same as
    without it when each day's metric depends on that day's facts alone.
    """

    def __init__(self, spark: SparkSession, root: str, window: tuple[dt.date, dt.date] | None = None):
        self.spark = spark
        self.root = root
        self.window = window

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        df = read_table(self.spark, self.root, name)
        if self.window is not None and name in DAY_COLUMNS:
            df = day_window_filter(df, DAY_COLUMNS[name], *self.window)
        return df

    def has(self, name: str) -> bool:
        return has_table(self.root, name)


# Row counts of dimensions already measured, by session, plan and input files.
_DIM_ROWS: dict[tuple, int] = {}


def _dim_rows(df: DataFrame, max_rows: int) -> int:
    """Rows of ``df`` (counted up to ``max_rows + 1``), remembered while its plan and input files stay the same."""
    key = (id(df.sparkSession), df.semanticHash(), tuple(sorted(df.inputFiles())), max_rows)
    if key not in _DIM_ROWS:
        _DIM_ROWS[key] = df.limit(max_rows + 1).count()
    return _DIM_ROWS[key]


def bounded_broadcast(df: DataFrame, max_rows: int = config.DIRECTORY_BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark a dimension for broadcast only when its row count is proven below ``max_rows``.

    The count runs on the (small) dimension alone and stops past the bound;
    it is remembered for the same plan over the same files, so the many joins
    of one sweep count the directory once.  Above the bound the frame is
    returned unmarked and Spark plans a shuffle join instead.
    """
    return F.broadcast(df) if _dim_rows(df, max_rows) <= max_rows else df


def store_dim(stores: DataFrame) -> DataFrame:
    """One row per store code: its normalised country, directory names and site code.

    Directory exports repeat rows as exact copies; grouping by the code (rather
    than ``distinct``) also guarantees one row per store if a copy ever differs,
    taking the smallest values deterministically.
    """
    picked = stores.groupBy("partner_wh_code").agg(
        F.min(
            F.struct(
                normalize_country("country_code").alias("country"),
                F.col("area_name_en"),
                F.col("ds_name"),
                F.col("wh_code"),
            )
        ).alias("s")
    )
    return picked.select(
        F.col("partner_wh_code").alias("ds_code"),
        F.col("s.country").alias("country"),
        F.col("s.area_name_en").alias("area_name_en"),
        F.col("s.ds_name").alias("ds_name"),
        F.col("s.wh_code").alias("site_code"),
    ).where(F.col("ds_code").isNotNull())


def store_countries(stores: DataFrame) -> DataFrame:
    """Broadcastable (ds_code, country) lookup for attaching a store's country to facts."""
    return bounded_broadcast(store_dim(stores).select("ds_code", "country"))


def site_to_store(stores: DataFrame) -> DataFrame:
    """Broadcastable (site_code, ds_code, country) map from sales and expiry site codes to stores."""
    dim = store_dim(stores).where(F.col("site_code").isNotNull())
    return bounded_broadcast(dim.select("site_code", "ds_code", "country"))


def country_list(stores: DataFrame) -> DataFrame:
    """Distinct normalised countries of the directory."""
    return store_dim(stores).select("country").where(F.col("country").isNotNull()).distinct()
