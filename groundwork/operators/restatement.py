"""How closed months kept changing: the cost of every month as it was known at each month end.

Each activity is first reduced to its best version per month of arrival, so
that a running minimum over at most one row per reported month end tells which
version was known when. Only the month ends at which that version changed are
added up; running totals then work on one row per pair of months.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from groundwork.operators.versions import conform, version_order
from groundwork.schemas import WHOLE, stored_columns


def cost_restatement(landed: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Reported cost per activity month, as known at each month end from ``first`` to ``last``.

    ``landed`` holds raw activity rows with ``landed_at``. An activity counts
    once per month end, with the version known then and in the month of that
    version's date; NULL costs count as 0. ``change_since_close`` compares with
    the cost at the activity month's own month end, or with 0 where that
    month end had no such activity or is not reported.
    """
    rows = conform(landed, "activities", extra=["landed_at"]).where(
        F.col("activity_id").isNotNull() & (F.col("landed_at") < F.lit(last + dt.timedelta(days=1)).cast("timestamp_ntz")))
    version = F.struct(version_order(rows.select(*stored_columns("activities")), "activity_id").alias("place"),
                       F.trunc("activity_date", "month").alias("month"), F.coalesce("cost", F.lit(0)).cast(WHOLE).alias("cost"))
    arrived = F.greatest(F.last_day("landed_at"), F.lit(first))
    best = rows.groupBy("activity_id", arrived.alias("known_on")).agg(F.min(version).alias("best"))

    by_month = Window.partitionBy("activity_id").orderBy("known_on")
    known = best.withColumn("now", F.min("best").over(by_month)).withColumn("earlier", F.lag("now").over(by_month))
    moves = known.where("not now <=> earlier").selectExpr(
        "known_on", "stack(2, now.month, 1L, now.cost, earlier.month, -1L, -earlier.cost) as (cost_month, n, cost)")
    moved = moves.where("cost_month is not null").groupBy("known_on", "cost_month").agg(
        F.sum("n").alias("n"), F.sum("cost").alias("cost"))

    later = F.sequence(F.trunc("known_on", "month"), F.trunc(F.lit(last), "month"), F.expr("interval 1 month"))
    totals = moved.select("cost_month", "n", "cost", F.explode(later).alias("month")).groupBy("month", "cost_month").agg(
        F.sum("n").alias("activities"), F.sum("cost").cast(WHOLE).alias("total_cost"))
    at_close = F.max(F.when(F.col("month") == F.col("cost_month"), F.col("total_cost"))).over(Window.partitionBy("cost_month"))
    return totals.withColumn("at_close", F.coalesce(at_close, F.lit(0))).where("activities > 0 and cost_month <= month").select(
        F.last_day("month").alias("known_on"), "cost_month", "activities", "total_cost",
        (F.col("total_cost") - F.col("at_close")).cast(WHOLE).alias("change_since_close"))
