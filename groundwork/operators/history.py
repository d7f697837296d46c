"""Version histories: periods of a value, change audits and as-of lookups.

All of these order the versions of one key by time. The versions are first
reduced to one per (key, timestamp), an aggregate that combines on the map
side; the neighbouring versions then come from :mod:`groundwork.operators.ordered`,
which spreads a key with very many versions over several tasks instead of
sorting all of them in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundwork.functions.numeric import ratio
from groundwork.operators.ordered import SLICE, sliced, with_next, with_previous
from groundwork.operators.versions import dedup_latest
from groundwork.schemas import WHOLE


def one_version_per_time(df: DataFrame, key: str, ts: str) -> DataFrame:
    """Rows with non-NULL key and time, one per (key, time) chosen as dedup would."""
    rows = df.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
    return dedup_latest(rows, [key, ts], ts)


def value_periods(versions: DataFrame, key: str, ts: str, value: str) -> DataFrame:
    """Collapse consecutive versions with an equal value (NULL equal to NULL) into periods.

    Returns ``key, value, valid_from, valid_to``; the current period has a NULL
    ``valid_to``. Periods of a key do not overlap.
    """
    s = with_previous(sliced(versions.select(key, ts, value), key, [F.col(ts).asc()]), key, ts, [value])
    starts = s.where(F.col("_prev").isNull() | ~F.col(f"_prev.{value}").eqNullSafe(F.col(value)))
    return with_next(starts, key, ts, []).select(
        key, value, F.col(ts).alias("valid_from"), F.col(f"_next.{ts}").alias("valid_to"))


def status_periods(projects: DataFrame) -> DataFrame:
    """Periods during which a project held each status."""
    versions = one_version_per_time(projects, "project_id", "updated_at")
    return value_periods(versions, "project_id", "updated_at", "project_status")


def price_periods(materials: DataFrame) -> DataFrame:
    """Periods during which a material kept its stored unit price."""
    versions = one_version_per_time(materials, "material_id", "updated_at")
    return value_periods(versions, "material_id", "updated_at", "unit_price")


def price_change_summary(periods: DataFrame) -> DataFrame:
    """Per material, how its catalogue price moved over its price periods.

    One aggregate per material over :func:`price_periods` (a handful of rows
    per material after the periods collapse repeated prices): the number of
    periods, the first and current price, the lowest and highest price, and
    the change from first to current, absolute and as a whole percentage of
    the first price (0 when the first price is not positive).
    """
    per = periods.groupBy("material_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("price_periods"),
        F.min_by("unit_price", "valid_from").alias("first_price"),
        F.max_by("unit_price", "valid_from").alias("current_price"),
        F.min("unit_price").alias("lowest_price"),
        F.max("unit_price").alias("highest_price"),
        F.min("valid_from").alias("first_priced_at"),
        F.max("valid_from").alias("current_price_since"))
    change = (F.col("current_price") - F.col("first_price")).cast(WHOLE)
    return per.select("*", change.alias("price_change"),
                      ratio(change, F.col("first_price"), 100).alias("price_change_percentage"))


def change_audit(activities: DataFrame) -> DataFrame:
    """For every re-sent activity, what changed from its previous version.

    Differences are this version minus the previous one (NULL when either is
    NULL); ``project_changed`` compares project ids NULL-safely.
    """
    versions = one_version_per_time(activities, "activity_id", "updated_at")
    measures = ["cost", "hours_worked", "quantity", "project_id"]
    s = sliced(versions.select("activity_id", "updated_at", *measures), "activity_id",
               [F.col("updated_at").asc()])
    with_prev = with_previous(s, "activity_id", "updated_at", measures, name="_p").drop(SLICE)
    return with_prev.where(F.col("_p").isNotNull()).select(
        "activity_id", "updated_at",
        F.col("_p.updated_at").alias("previous_updated_at"),
        (F.col("cost") - F.col("_p.cost")).cast("decimal(38,0)").alias("cost_change"),
        (F.col("hours_worked") - F.col("_p.hours_worked")).cast("bigint").alias("hours_change"),
        (F.col("quantity") - F.col("_p.quantity")).cast("bigint").alias("quantity_change"),
        (~F.col("project_id").eqNullSafe(F.col("_p.project_id"))).alias("project_changed"))


def price_at_activity_date(enriched: DataFrame, periods: DataFrame) -> DataFrame:
    """Reprice each activity's material at the price valid on its activity date.

    An as-of lookup written as an equi-join on the material plus a range
    condition; periods do not overlap, so at most one matches. Adaptive
    execution broadcasts the period table once its measured size allows.
    """
    e = enriched.select("activity_id", "material_id", "activity_date", "quantity",
                        "total_material_cost")
    p = periods.select(F.col("material_id").alias("_mid"), F.col("unit_price").alias("unit_price_then"),
                       "valid_from", "valid_to")
    cond = ((F.col("material_id") == F.col("_mid"))
            & (F.col("valid_from") <= F.col("activity_date"))
            & (F.col("valid_to").isNull() | (F.col("activity_date") < F.col("valid_to"))))
    j = e.join(p, cond, "left")
    then = (F.col("quantity") * F.col("unit_price_then")).cast("decimal(38,0)")
    return j.select(
        "activity_id", "material_id", "activity_date", "unit_price_then",
        then.alias("material_cost_then"),
        F.col("total_material_cost").alias("material_cost_now"),
        (F.col("total_material_cost") - then).cast("decimal(38,0)").alias("repricing_gap"))
