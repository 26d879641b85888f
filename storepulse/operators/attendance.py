"""Staffing: who was rostered, present and absent, per store, vendor or country.

Distinct employees are counted with a two-level aggregate: first one row per
person (flags are ``max``-ed), then sums per group.  This keeps each shuffle
keyed by the person as well as the group, so a very busy store spreads over
many tasks, and avoids the row blow-up of several ``countDistinct`` at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse import config
from storepulse.functions.columns import pct, trim_space
from storepulse.sources.directories import vendor_directory_load, vendor_id
from storepulse.sources.tables import store_dim, bounded_broadcast


def _flag(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False)).cast("int")


def status_flags(
    status: Column | None = None, present_statuses: Sequence[str] = config.PRESENT_STATUSES
) -> dict[str, Column]:
    """Per-row 0/1 flags for one punch record.

    ``present`` uses ``present_statuses`` (a single punch counts by default);
    ``absent_other`` is any status that is not a proper punch, a week off or a
    leave, so a single punch counts as absent there.
    """
    s = F.col("punch_status") if status is None else status
    ends_leave = F.lower(s).endswith(config.LEAVE_SUFFIX)
    return {
        "present": _flag(s.isin(*present_statuses)),
        "week_off": _flag(s == config.WEEK_OFF),
        "annual": _flag(s == config.ANNUAL_LEAVE),
        "other_leave": _flag(ends_leave & (s != config.ANNUAL_LEAVE)),
        "absent_other": _flag(
            s.isNotNull() & (s != config.PROPER_PUNCH) & (s != config.WEEK_OFF) & ~ends_leave
        ),
    }


def roster_counts(rows: DataFrame, keys: Sequence[str], person: str = "employee_id") -> DataFrame:
    """Per group of ``keys``: active, present, week-off, annual and other-leave people, and the derived counts.

    ``rows`` carries the flag columns of :func:`status_flags`.  ``rostered`` is
    active minus the three leave counts; ``absent_count`` is ``max(rostered -
    present, 0)``.
    """
    flags = ["present", "week_off", "annual", "other_leave", "absent_other"]
    people = rows.where(F.col(person).isNotNull()).groupBy(*keys, person).agg(
        *[F.max(f).alias(f) for f in flags]
    )
    counts = people.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("active"), *[F.sum(f).cast("long").alias(f) for f in flags]
    )
    rostered = F.col("active") - F.col("week_off") - F.col("annual") - F.col("other_leave")
    return counts.withColumn("rostered", rostered).withColumn(
        "absent_count", F.greatest(F.col("rostered") - F.col("present"), F.lit(0)).cast("long")
    )


def _is_temp() -> Column:
    return F.upper(F.col("HR_Desig")).contains(config.TEMP_MARKER)


def staff_segments() -> Column:
    """Segments a punch row belongs to: always ``overall``, plus ``temp`` or ``core`` by job title."""
    temp = _is_temp()
    core = F.col("HR_Desig").isNotNull() & ~F.coalesce(temp, F.lit(False))
    return F.filter(
        F.array(F.lit("overall"), F.when(temp, F.lit("temp")), F.when(core, F.lit("core"))),
        lambda x: x.isNotNull(),
    )


def _with_flags(attendance: DataFrame, present_statuses: Sequence[str] = config.PRESENT_STATUSES) -> DataFrame:
    flags = status_flags(present_statuses=present_statuses)
    return attendance.select(
        F.col("wh_code").alias("ds_code"),
        F.col("created_date").alias("day"),
        "employee_id",
        "HR_Desig",
        *[c.alias(n) for n, c in flags.items()],
    )


def attendance_store(attendance: DataFrame, stores: DataFrame) -> DataFrame:
    """Per country, day, staff segment and store: rostered, present and absent staff.

    ``absent_pct`` = 100 * absent / rostered to one place; only groups with
    somebody rostered.  The store's country and area come from the directory;
    punches of unknown stores are dropped.
    """
    rows = _with_flags(attendance).withColumn("segment", F.explode(staff_segments()))
    counts = roster_counts(rows, ["ds_code", "day", "segment"])
    dim = bounded_broadcast(store_dim(stores).select("ds_code", "country", F.col("area_name_en").alias("ds_name")))
    return (
        counts.where(F.col("rostered") > 0)
        .join(dim, "ds_code")
        .select(
            "country",
            "day",
            "segment",
            "ds_code",
            "ds_name",
            F.col("active").cast("long").alias("active"),
            "present",
            F.col("rostered").cast("long").alias("rostered"),
            "absent_count",
            pct("absent_count", "rostered", 1).alias("absent_pct"),
        )
    )


def country_absenteeism(attendance: DataFrame, stores: DataFrame) -> DataFrame:
    """Per country and day over all titles; a person at two stores counts once."""
    rows = _with_flags(attendance)
    dim = bounded_broadcast(store_dim(stores).select("ds_code", "country"))
    per_store_person = rows.where(F.col("employee_id").isNotNull()).groupBy("ds_code", "day", "employee_id").agg(
        *[F.max(f).alias(f) for f in ["present", "week_off", "annual", "other_leave", "absent_other"]]
    )
    with_country = per_store_person.join(dim, "ds_code")
    return roster_counts(with_country, ["country", "day"])


def core_absence_sample(attendance: DataFrame, stores: DataFrame) -> DataFrame:
    """Core staff per store and day with ``absent_other``: absent for a reason other than leave.

    Here a single punch is not a proper punch, so it counts as absent.
    """
    rows = _with_flags(attendance).where(F.col("HR_Desig").isNotNull() & ~F.coalesce(_is_temp(), F.lit(False)))
    counts = roster_counts(rows, ["ds_code", "day"])
    dim = bounded_broadcast(store_dim(stores).select("ds_code", "country"))
    return (
        counts.where(F.col("rostered") > 0)
        .join(dim, "ds_code")
        .select(
            "country",
            "day",
            "ds_code",
            F.col("rostered").cast("long").alias("rostered"),
            "absent_other",
            pct("absent_other", "rostered", 2).alias("value"),
        )
    )


def present_people(attendance: DataFrame, stores: DataFrame) -> DataFrame:
    """Distinct (country, day, employee_id) with a present punch at a known store."""
    dim = bounded_broadcast(store_dim(stores).select("ds_code", "country"))
    return (
        attendance.where(F.col("employee_id").isNotNull() & F.col("punch_status").isin(*config.PRESENT_STATUSES))
        .select(F.col("wh_code").alias("ds_code"), F.col("created_date").alias("day"), "employee_id")
        .distinct()
        .join(dim, "ds_code")
        .select("country", "day", "employee_id")
        .distinct()
    )


def vendor_attribution(attendance: DataFrame, staffing: DataFrame) -> DataFrame:
    """Give each punch of temp staff a vendor id and how it was matched.

    First by full name (case and outer white space ignored) among active
    accounts in the staffing export, even where the account's vendor is
    inactive.  Otherwise the employee id's whole leading run of capitals must
    equal the first three characters of an active external vendor's short code.
    The lowest id wins among several candidates.  Otherwise unknown.
    """
    active = staffing.where(F.col("is_active")).withColumn("id", vendor_id()).where(F.col("id").isNotNull())

    def lowest(record: Column, key: Column, name: str, found: str) -> DataFrame:
        return bounded_broadcast(active.where(record).groupBy(key.alias(name)).agg(F.min("id").alias(found)))

    full_name = F.lower(trim_space(F.concat_ws(" ", "first_name", "last_name")))
    external = (F.col("record") == "vendor") & (F.lower(F.trim("vendor_type")) == "external")
    by_name = lowest(F.col("record") == "worker", full_name, "name_key", "vendor_by_name")
    by_prefix = lowest(external, F.substring("shortcode", 1, 3), "prefix", "vendor_by_prefix")
    rows = attendance.withColumn("name_key", F.lower(trim_space("name"))).withColumn(
        "prefix", F.nullif(F.regexp_extract("employee_id", r"^([A-Z]{3})(?![A-Z])", 1), F.lit(""))
    )
    method = F.when(F.col("vendor_by_name").isNotNull(), "name").when(F.col("vendor_by_prefix").isNotNull(), "id_prefix")
    return (
        rows.join(by_name, "name_key", "left")
        .join(by_prefix, "prefix", "left")
        .withColumn("id_vendor", F.coalesce("vendor_by_name", "vendor_by_prefix"))
        .withColumn("match_method", method.otherwise("unknown"))
        .drop("name_key", "prefix", "vendor_by_name", "vendor_by_prefix")
    )


def attendance_vendor(attendance: DataFrame, stores: DataFrame, staffing: DataFrame, excluded_ids=(config.OWN_STAFF_VENDOR,)) -> DataFrame:
    """Per country, day and staffing vendor: rostered, present and absent temp staff across stores.

    Unattributed staff and those of excluded vendors are left out.
    ``stores_affected`` counts distinct stores with any of the vendor's staff,
    absent or not.  The vendor's names come from its directory row, and are
    NULL where it has none.
    """
    dim = bounded_broadcast(store_dim(stores).select(F.col("ds_code").alias("wh_code"), "country"))
    # NULL for unattributed staff, which fails the test too.
    rows = vendor_attribution(attendance.where(_is_temp()), staffing).where(~F.col("id_vendor").isin(*excluded_ids)).join(dim, "wh_code")
    keys = ["country", "day", "id_vendor"]
    flagged = rows.select(
        "country", F.col("created_date").alias("day"), "id_vendor", "wh_code", "employee_id", *[c.alias(n) for n, c in status_flags().items()]
    )
    counts = roster_counts(flagged, keys).where(F.col("rostered") > 0)
    stores_hit = flagged.select(*keys, "wh_code").distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("stores_affected"))
    names = bounded_broadcast(vendor_directory_load(staffing).select("id_vendor", "shortcode", "vendor_name", "vendor_email"))
    return counts.join(stores_hit, keys).join(names, "id_vendor", "left").select(
        "country", "day", "id_vendor", F.col("shortcode").alias("vendor_shortcode"), "vendor_name", "vendor_email",
        F.col("active").cast("long").alias("active"), "present", F.col("rostered").cast("long").alias("rostered"), "absent_count",
        pct("absent_count", "rostered", 1).alias("absent_pct"), "stores_affected",
    )


def vendor_match_rate(attendance: DataFrame, stores: DataFrame, staffing: DataFrame) -> DataFrame:
    """Per country: temp staff and how many were attributed to a vendor by name, by id prefix, or not at all.

    A data-quality report on the attribution behind the vendor absence view.
    Each person (employee id) counts once per country, with the best method
    any of their rows reached (name before id prefix before unknown), so
    spelling drift in one punch does not split a person.
    """
    attributed = vendor_attribution(attendance.where(_is_temp() & F.col("employee_id").isNotNull()), staffing)
    dim = bounded_broadcast(store_dim(stores).select(F.col("ds_code").alias("wh_code"), "country"))
    best = (
        F.when(F.col("match_method") == "name", F.lit(2))
        .when(F.col("match_method") == "id_prefix", F.lit(1))
        .otherwise(F.lit(0))
    )
    people = attributed.join(dim, "wh_code").groupBy("country", "employee_id").agg(F.max(best).alias("m"))
    counts = people.groupBy("country").agg(
        F.count(F.lit(1)).alias("temp_staff"),
        F.count_if(F.col("m") == 2).alias("by_name"),
        F.count_if(F.col("m") == 1).alias("by_id_prefix"),
        F.count_if(F.col("m") == 0).alias("unknown"),
    )
    return counts.select(
        "country",
        *[F.col(c).cast("long").alias(c) for c in ("temp_staff", "by_name", "by_id_prefix", "unknown")],
        pct("by_name", "temp_staff", 1).alias("name_pct"),
        pct("by_id_prefix", "temp_staff", 1).alias("id_prefix_pct"),
        pct("unknown", "temp_staff", 1).alias("unknown_pct"),
    )
