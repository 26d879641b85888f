"""Country scoping and the store and vendor directories.

Directories are small tables keyed by store or vendor.  They are rebuilt from
an export on each load (replacing the table) and joined to facts as
size-checked broadcasts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse import config
from storepulse.functions.columns import normalize_country, trim_space
from storepulse.sources.tables import bounded_broadcast, store_countries, store_dim


def normalize_country_value(country: str) -> str:
    """Normalise one country spelling on the client side; unknown countries are an error."""
    c = country.strip().lower()
    c = config.COUNTRY_ALIASES.get(c, c)
    if c not in config.KNOWN_COUNTRIES:
        raise ValueError(f"unknown country {country!r}; expected one of {', '.join(config.KNOWN_COUNTRIES)}")
    return c


def scoped_rows(
    facts: DataFrame,
    stores: DataFrame,
    store_col: str,
    day_col: str,
    country: str,
    start: dt.date,
    end: dt.date,
) -> DataFrame:
    """Rows of one country's stores with ``day_col`` in ``[start, end]``, each as often as it occurs, plus ``country``."""
    code = normalize_country_value(country)
    dim = store_dim(stores).where(F.col("country") == code).select(F.col("ds_code").alias(store_col), "country")
    return facts.where(F.col(day_col).between(F.lit(start), F.lit(end))).join(
        bounded_broadcast(dim), store_col
    ).select(*facts.columns, "country")


def country_union(rows: DataFrame, stores: DataFrame, store_col: str) -> DataFrame:
    """One table from the countries' own feed and the shared regional feed, each record in it once, plus ``country``.

    ``rows`` carry ``feed`` (``own`` or ``shared``) and a numeric
    ``country_code``.  Own rows take their store's country, and go where the
    directory lacks the store.  The shared feed counts for those countries
    alone that have no feed of their own; its other rows would be repeats.
    """
    ids = F.create_map(*[F.lit(x) for pair in config.SHARED_FEED_COUNTRIES.items() for x in pair])
    shared = rows.where((F.col("feed") == "shared") & F.col("country_code").isin(*config.SHARED_FEED_COUNTRIES))
    shared = shared.withColumn("country", F.element_at(ids, F.col("country_code").cast("int")))
    own = rows.where(F.col("feed") == "own").join(store_countries(stores).withColumnRenamed("ds_code", store_col), store_col)
    return own.unionByName(shared).drop("feed", "country_code")


def live_store_scope(facts: DataFrame, stores: DataFrame, store_col: str) -> DataFrame:
    """Fact rows of stores with any directory row whose status is ``live`` (trimmed, any case).

    A semi join: directory repeats never multiply fact rows.
    """
    live = (
        stores.where(F.lower(F.trim("ds_status")) == "live")
        .select(F.col("partner_wh_code").alias(store_col))
        .distinct()
    )
    return facts.join(bounded_broadcast(live), store_col, "left_semi")


def _first_upper(col: Column) -> Column:
    s = F.trim(col)
    return F.when(s.isNull(), None).otherwise(F.concat(F.upper(F.substring(s, 1, 1)), F.lower(F.substring(s, 2, 1 << 30))))


def clean_store_directory(stores: DataFrame) -> DataFrame:
    """One clean row per store code of the operating countries.

    Names are trimmed of outer white space, the status is capitalised
    (``live `` becomes ``Live``) and e-mail addresses are trimmed and lower-cased.
    """
    cleaned = stores.select(
        F.col("partner_wh_code").alias("ds_code"),
        F.col("wh_code").alias("site_code"),
        "id_warehouse",
        trim_space("ds_name").alias("ds_name"),
        trim_space("area_name_en").alias("area_name_en"),
        trim_space("city").alias("city"),
        normalize_country("country_code").alias("country"),
        _first_upper(F.col("ds_status")).alias("ds_status"),
        "am_name",
        F.lower(F.trim("am_email")).alias("am_email"),
    ).where(F.col("country").isin(*config.KNOWN_COUNTRIES) & F.col("ds_code").isNotNull())
    rest = [c for c in cleaned.columns if c != "ds_code"]
    return cleaned.groupBy("ds_code").agg(F.min(F.struct(*rest)).alias("r")).select("ds_code", "r.*")


def vendor_id(id_vendor: Column | str = "id_vendor") -> Column:
    """A vendor's id as a number; NULL where the export has no whole number."""
    return F.expr(f"try_cast(trim({id_vendor}) AS BIGINT)")


def vendor_directory_load(staffing: DataFrame, excluded_ids=(config.OWN_STAFF_VENDOR,)) -> DataFrame:
    """One row per vendor of the staffing export, with its address.

    Rows whose id is not a whole number are dropped, and the newest row
    (greatest ``id_record``) wins where an id repeats.  ``in_scope`` is 0 for
    ``excluded_ids``, else 1; ``is_active`` is the export's.
    """
    rows = staffing.where(F.col("record") == "vendor").withColumn("_id", vendor_id()).where(F.col("_id").isNotNull())
    kept = ["shortcode", "vendor_name", "vendor_email", "vendor_type", "is_active"]
    latest = rows.groupBy("_id").agg(F.max_by(F.struct(*kept), "id_record").alias("v"))
    return latest.select(
        F.col("_id").alias("id_vendor"),
        F.trim("v.shortcode").alias("shortcode"),
        F.trim("v.vendor_name").alias("vendor_name"),
        F.lower(F.trim("v.vendor_email")).alias("vendor_email"),
        F.lower(F.trim("v.vendor_type")).alias("vendor_type"),
        F.coalesce("v.is_active", F.lit(False)).alias("is_active"),
        (~F.col("_id").isin(*excluded_ids)).cast("int").alias("in_scope"),
    )


def warehouse_path(spark: SparkSession, name: str) -> str:
    """Location of a managed output table under the session's warehouse folder."""
    base = spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/storepulse/{name}"


def replace_table(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return the table as written."""
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)

