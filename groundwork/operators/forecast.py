"""Forecasts of contractors' hours for capacity planning, and of what projects will have cost when done."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundwork.functions.numeric import ratio
from groundwork.operators.categories import STANDARD_VALUES, standard_value
from groundwork.schemas import WHOLE
from groundwork.session import shared_dir

# Stages of a project in tenths of its planned duration; the last one stands for twice the plan and later.
TENTHS, LAST_STAGE = 10, 20


def workload_forecast(enriched: DataFrame, as_of: dt.date, decay: float = 0.8, tests: int = 4) -> DataFrame:
    """Hours of every contractor in the first quarter that begins after ``as_of``.

    A contractor's share of all hours is taken over all earlier quarters, each
    counting ``decay`` times as much as the one after it. The total to share out
    is that of the last quarter, moved by half of the step (the square root of
    the ratio) that the total made between the same two quarters a year before.
    That step is left out if either of them had less than half the last
    quarter's hours: the business was growing then, whatever the season.

    The same rule is applied to each of the last ``tests`` quarters, using
    earlier ones only. ``mean_error`` is the mean distance in hours from what
    was worked, and ``mean_error_repeating`` that of repeating the previous
    quarter. Both are NULL for contractors without any earlier quarter.
    """
    shared_dir(enriched.sparkSession)
    coming = as_of.year * 4 + (as_of.month + 2) // 3 + 1
    hours = (enriched.groupBy("contractor_id", (F.year("activity_date") * 4 + F.quarter("activity_date")).alias("quarter"))
                     .agg(F.max("contractor_name").alias("contractor_name"), F.coalesce(F.sum("hours_worked"), F.lit(0)).alias("hours"))
                     .where(F.col("quarter") < coming).checkpoint())

    targets = F.sequence(F.greatest(F.col("quarter") + 1, F.lit(coming - tests)), F.lit(coming))
    seen = hours.select("*", F.explode(targets).alias("target"))

    def worked(quarters_before: int):
        return F.coalesce(F.sum(F.when(F.col("quarter") == F.col("target") - quarters_before, F.col("hours"))), F.lit(0))

    weighted = F.sum(F.pow(F.lit(decay), F.col("target") - F.col("quarter")) * F.col("hours"))
    own = seen.groupBy("contractor_id", "target").agg(
        F.max("contractor_name").alias("contractor_name"), weighted.alias("own"), worked(1).alias("previous"))
    total = seen.groupBy("target").agg(weighted.alias("all"), worked(1).alias("last"), worked(4).alias("year_ago"), worked(5).alias("before"))
    settled = (F.col("before") > 0) & (2 * F.least("year_ago", "before") >= F.col("last"))
    step = F.when(settled, F.sqrt(F.col("year_ago") / F.col("before"))).otherwise(1.0)
    forecast = F.when(F.col("all") > 0, F.col("own") / F.col("all") * F.col("last") * step).otherwise(0.0)

    actual = hours.select("contractor_id", F.col("quarter").alias("target"), F.col("hours").alias("actual"))
    judged = own.join(total, "target").withColumn("forecast", forecast).join(actual, ["contractor_id", "target"], "left")
    past, missed = F.col("target") < coming, F.coalesce("actual", F.lit(0))
    return judged.groupBy("contractor_id").agg(
        F.max("contractor_name").alias("contractor_name"),
        F.lit(dt.date((coming - 1) // 4, (coming - 1) % 4 * 3 + 1, 1)).alias("quarter_start"),
        F.max(F.when(~past, F.round("forecast"))).cast("bigint").alias("forecast_hours"),
        F.max(F.when(~past, F.col("previous"))).cast("bigint").alias("last_quarter_hours"),
        F.round(F.avg(F.when(past, F.abs(F.col("forecast") - missed))), 1).alias("mean_error"),
        F.round(F.avg(F.when(past, F.abs(F.col("previous") - missed))), 1).alias("mean_error_repeating"))


def final_cost_forecast(enriched: DataFrame, projects: DataFrame, as_of: dt.date, test_share: int = 5) -> DataFrame:
    """What each unfinished project will have cost when it is done.

    Its cost so far, plus what completed projects typically (by the median)
    still had to come at the same tenth of their planned duration. Projects
    that are completed or cancelled, in any spelling, are left out. Without
    both plan dates there is no forecast: ``forecast_cost`` is NULL. After twice
    the planned duration nothing more is expected.

    One in ``test_share`` completed projects takes no part in the medians.
    ``mean_error`` is the mean distance of their forecasts at this stage from
    their final cost, ``mean_error_unchanged`` that of the cost until then.
    """
    shared_dir(enriched.sparkSession)

    def stage(day):
        planned = F.greatest(F.datediff("estimated_completion", "start_date"), F.lit(1))
        tenth = F.floor(TENTHS * F.datediff(day, F.col("start_date")) / planned)
        return F.when(planned.isNotNull() & F.col("start_date").isNotNull() & F.col("estimated_completion").isNotNull(),
                      F.greatest(F.lit(0), F.least(F.lit(LAST_STAGE), tenth))).cast("int")

    status = F.coalesce(standard_value("project_status", STANDARD_VALUES["projects"]["project_status"]), F.lit("Unknown"))
    plans = projects.withColumn("status", status)
    # Costs are added up per day first, so that a very active project is small before it meets its plan.
    daily = enriched.where(F.to_date("activity_date") <= F.lit(as_of)).groupBy(
        "project_id", F.to_date("activity_date").alias("day")).agg(F.sum("cost").alias("cost"))

    done = plans.where((F.col("status") == "Completed") & stage(F.lit(as_of)).isNotNull())
    spent_at = done.join(daily, "project_id").groupBy("project_id", stage(F.col("day")).alias("at")).agg(F.sum("cost").alias("cost"))
    ahead = spent_at.where("at > 0").select("project_id", "cost", F.explode(F.sequence(F.lit(0), F.col("at") - 1)).alias("stage"))
    to_come = (done.select("project_id", F.explode(F.sequence(F.lit(0), F.lit(LAST_STAGE))).alias("stage"))
                   .join(ahead.groupBy("project_id", "stage").agg(F.sum("cost").alias("rest")), ["project_id", "stage"], "left")
                   .select("stage", F.coalesce("rest", F.lit(0)).cast("double").alias("rest"),
                           (F.crc32(F.col("project_id").cast("binary")) % test_share == 0).alias("tested")).checkpoint())
    usual = to_come.where("not tested").groupBy("stage").agg(F.percentile_approx("rest", 0.5, 10000).alias("usual"))
    errors = to_come.where("tested").join(usual, "stage").groupBy("stage").agg(
        F.round(F.avg(F.abs(F.col("rest") - F.col("usual")))).alias("mean_error"), F.round(F.avg("rest")).alias("mean_error_unchanged"))

    total = enriched.groupBy("project_id").agg(F.sum("cost").alias("spent"))
    going = plans.where(~F.col("status").isin("Completed", "Cancelled")).withColumn("stage", stage(F.lit(as_of)))
    # At most one row per stage on the right of the last two joins.
    found = going.join(total, "project_id", "left").join(usual, "stage", "left").join(errors, "stage", "left")
    spent = F.coalesce("spent", F.lit(0)).cast(WHOLE)
    return found.withColumn("forecast_cost", (spent + F.round("usual").cast(WHOLE)).cast(WHOLE)).select(
        "project_id", "project_name", "project_status", F.col("budget").alias("project_budget"), spent.alias("cost_so_far"),
        (F.col("stage") * (100 // TENTHS)).alias("planned_time_percentage"), "forecast_cost",
        ratio("forecast_cost", "budget", 100).alias("forecast_utilization_percentage"), "mean_error", "mean_error_unchanged")
