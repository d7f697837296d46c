"""Dashboard panels and reports over the wide fact and the analytics tables.

Each panel reads only the columns it needs, so the scans below it prune to
those columns; filters on the activity date push down to the fact's scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from groundwork.functions.dates import as_date, day_of, ntz_micros
from groundwork.functions.numeric import to_whole
from groundwork.functions.text import currency_label
from groundwork.schemas import WHOLE


def _sum0(c):
    return F.coalesce(F.sum(c), F.lit(0)).cast(WHOLE)


def kpi_summary(enriched: DataFrame, as_of) -> DataFrame:
    """Activities and cost on ``as_of``, and cost since the start of its month and year.

    There is no upper bound: rows dated after ``as_of`` count in the month and
    year totals, as on the dashboard. Only rows from the year's start are read.
    """
    today = as_date(as_of)
    day = day_of("activity_date")
    rows = enriched.select("activity_date", "cost").where(day >= F.trunc(today, "year"))
    k = rows.agg(
        F.count_if(day == today).cast("bigint").alias("activities_today"),
        _sum0(F.when(day == today, F.col("cost"))).alias("cost_today"),
        _sum0(F.when(day >= F.trunc(today, "month"), F.col("cost"))).alias("cost_this_month"),
        _sum0("cost").alias("cost_this_year"),
    )
    return k.select("*",
                    currency_label("cost_today").alias("cost_today_label"),
                    currency_label("cost_this_month").alias("cost_this_month_label"),
                    currency_label("cost_this_year").alias("cost_this_year_label"))


def _newest_first():
    return [F.col("activity_date").desc_nulls_last(), F.col("activity_id").asc_nulls_last()]


def latest_activities(enriched: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most recent activities (a global top-k, no full sort)."""
    top = enriched.select("activity_id", "activity_date", "project_name", "contractor_name",
                          "activity_type", "cost").orderBy(*_newest_first()).limit(k)
    place = F.row_number().over(Window.orderBy(*_newest_first())).cast("bigint")
    return top.select(place.alias("place"), "activity_id", "activity_date", "project_name",
                      "contractor_name", "activity_type", "cost")


def latest_activities_per_project(enriched: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most recent activities of every project.

    The rank filter is planned as a per-partition group limit before the
    shuffle, so a very active project contributes at most ``k`` rows per map
    task to it.
    """
    w = Window.partitionBy("project_id").orderBy(*_newest_first())
    ranked = enriched.select("project_id", "activity_id", "activity_date", "contractor_name",
                             "activity_type", "cost").withColumn("place", F.row_number().over(w))
    return ranked.where(F.col("place") <= k).select(
        "project_id", F.col("place").cast("bigint").alias("place"), "activity_id", "activity_date",
        "contractor_name", "activity_type", "cost")


def cost_by_project(costs: DataFrame) -> DataFrame:
    return costs.select("project_name", "total_cost")


def cost_by_contractor(performance: DataFrame) -> DataFrame:
    return performance.select("contractor_name", "total_cost")


def contractor_scorecard(performance: DataFrame) -> DataFrame:
    return performance.select("contractor_name", "contractor_type", "total_projects",
                              "completion_rate_percentage")


def material_summary(usage: DataFrame) -> DataFrame:
    return usage.select("material_name", "material_category", "total_quantity_used", "total_cost",
                        "usage_frequency_percentage")


def duration_by_project(timeline: DataFrame) -> DataFrame:
    return timeline.select("project_name", "project_duration_days")


def timeline_summary(timeline: DataFrame) -> DataFrame:
    return timeline.select("project_name", "project_status", "completion_percentage",
                           "timeline_variance_days")


def project_status_distribution(costs: DataFrame) -> DataFrame:
    """Projects per status, NULL status left out, most frequent first."""
    return (costs.where(F.col("project_status").isNotNull())
                 .groupBy("project_status").agg(F.count(F.lit(1)).cast("bigint").alias("project_count"))
                 .orderBy(F.desc("project_count"), "project_status"))


def cost_by_project_type(costs: DataFrame) -> DataFrame:
    """Total cost per project type; an all-NULL group totals 0."""
    return (costs.where(F.col("project_type").isNotNull())
                 .groupBy("project_type").agg(_sum0("total_cost").alias("total_cost"))
                 .orderBy("project_type"))


def kpi_history(enriched: DataFrame, start, end) -> DataFrame:
    """Daily activity count and cost with true month- and year-to-date totals.

    One row per day in ``[start, end]``, days without activity included. The
    fact is reduced to one row per day first (map-side combined); the calendar
    and the running totals then work on at most a few hundred rows per year,
    partitioned by year so no single task holds the whole series.
    """
    first, last = as_date(start), as_date(end)
    day = day_of("activity_date")
    daily = (enriched.select(day.alias("activity_day"), "cost")
                     .where(F.col("activity_day").between(first, last))
                     .groupBy("activity_day")
                     .agg(F.count(F.lit(1)).alias("activities"), F.sum("cost").alias("cost_day")))
    spark = enriched.sparkSession
    calendar = spark.range(1).select(F.explode(F.sequence(first, last)).alias("activity_day"))
    days = calendar.join(daily, "activity_day", "left").select(
        "activity_day",
        F.coalesce("activities", F.lit(0)).cast("bigint").alias("activities"),
        F.coalesce("cost_day", F.lit(0)).cast(WHOLE).alias("cost_day"))
    month = F.trunc("activity_day", "month")
    year = F.year("activity_day")
    return days.select(
        "activity_day", "activities", "cost_day",
        F.sum("cost_day").over(Window.partitionBy(year, month).orderBy("activity_day")
                               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
         .cast(WHOLE).alias("cost_month_to_date"),
        F.sum("cost_day").over(Window.partitionBy(year).orderBy("activity_day")
                               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
         .cast(WHOLE).alias("cost_year_to_date"),
    )


def monthly_cost_by_project_type(enriched: DataFrame) -> DataFrame:
    """Monthly counts and costs per project type (NULL type is its own group)."""
    return (enriched.where(F.col("activity_date").isNotNull())
                    .groupBy(F.trunc(day_of("activity_date"), "month").alias("activity_month"),
                             "project_type")
                    .agg(F.count(F.lit(1)).cast("bigint").alias("activities"),
                         _sum0("cost").alias("total_cost"),
                         _sum0("total_material_cost").alias("total_material_cost"),
                         _sum0("labor_cost").alias("total_labor_cost")))


def budget_overrun_projects(costs: DataFrame) -> DataFrame:
    """Projects over budget, ranked by budget utilisation (ties share a rank).

    The rank is a dense count of strictly higher utilisations, computed from a
    small per-value histogram rather than a global sort window: over-budget
    projects are grouped by utilisation, the distinct values are ranked, and
    the rank is joined back.
    """
    over = costs.where(F.col("budget_utilization_percentage") > 100).select(
        "project_id", "project_name", "project_budget", "total_cost", "budget_utilization_percentage",
        (F.col("total_cost") - F.col("project_budget")).cast(WHOLE).alias("overrun"))
    hist = over.groupBy("budget_utilization_percentage").agg(F.count(F.lit(1)).alias("_n"))
    higher = F.coalesce(F.sum("_n").over(
        Window.orderBy(F.desc("budget_utilization_percentage"))
              .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranks = hist.select("budget_utilization_percentage", (higher + 1).cast("bigint").alias("overrun_rank"))
    return over.join(ranks, "budget_utilization_percentage").select(
        "project_id", "project_name", "project_budget", "total_cost",
        "budget_utilization_percentage", "overrun", "overrun_rank")


def overdue_projects(timeline: DataFrame) -> DataFrame:
    """Unfinished projects past their estimated completion."""
    open_ = ~F.coalesce(F.col("project_status") == "Completed", F.lit(False))
    return timeline.where(open_ & (F.col("timeline_variance_days") < 0)).select(
        "project_id", "project_name", "project_status", "estimated_completion",
        (-F.col("timeline_variance_days")).cast("bigint").alias("days_overdue"),
        "total_activities", "last_activity_date")


def stale_projects(timeline: DataFrame, as_of, idle_days: int = 90) -> DataFrame:
    """Open projects without activity in the last ``idle_days`` days."""
    today = as_date(as_of)
    closed = F.coalesce(F.col("project_status").isin("Completed", "Cancelled"), F.lit(False))
    idle = F.datediff(today, F.col("last_activity_date"))
    return timeline.where(~closed & (F.col("last_activity_date").isNull() | (idle > idle_days))).select(
        "project_id", "project_name", "project_status", "last_activity_date",
        idle.cast("bigint").alias("days_idle"))


def contractor_rank_by_type(performance: DataFrame, top: int = 3) -> DataFrame:
    """Top contractors by total cost within each contractor type; ties share a rank."""
    w = Window.partitionBy("contractor_type").orderBy(F.desc("total_cost"))
    ranked = (performance.where(F.col("total_cost").isNotNull() & F.col("contractor_type").isNotNull())
                         .withColumn("type_rank", F.rank().over(w)))
    return ranked.where(F.col("type_rank") <= top).select(
        "contractor_type", F.col("type_rank").cast("bigint").alias("type_rank"), "contractor_id",
        "contractor_name", "total_cost", "total_projects")


def mart_reconciliation(enriched: DataFrame, costs: DataFrame, performance: DataFrame,
                        usage: DataFrame) -> DataFrame:
    """Cost totals of the fact and of three analytics tables, and whether they agree.

    Each input is reduced to one row; the three analytics totals enter as
    scalar subqueries evaluated once.
    """
    f = enriched.agg(F.count(F.lit(1)).cast("bigint").alias("fact_activities"),
                     _sum0("cost").alias("fact_cost"),
                     _sum0("total_material_cost").alias("fact_material_cost"))
    one = f.select(
        "*",
        costs.agg(_sum0("total_cost")).scalar().alias("project_total_cost"),
        performance.agg(_sum0("total_cost")).scalar().alias("contractor_total_cost"),
        usage.agg(_sum0("total_cost")).scalar().alias("material_total_cost"))
    return one.select(
        "fact_activities", "fact_cost", "project_total_cost", "contractor_total_cost",
        "fact_material_cost", "material_total_cost",
        ((F.col("fact_cost") == F.col("project_total_cost"))
         & (F.col("fact_cost") == F.col("contractor_total_cost"))
         & (F.col("fact_material_cost") == F.col("material_total_cost"))).alias("balanced"))


def late_activity_report(activities: DataFrame, late_hours: int = 72) -> DataFrame:
    """Per monthly batch: versions dated well before their batch, or after it."""
    rows = activities.where(F.col("activity_id").isNotNull() & F.col("updated_at").isNotNull()
                            & F.col("activity_date").isNotNull())
    lag_us = ntz_micros("updated_at") - ntz_micros("activity_date")
    lag_days = F.floor(lag_us / F.lit(86_400_000_000))
    return rows.groupBy(F.trunc(day_of("updated_at"), "month").alias("batch_month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("activity_rows"),
        F.count_if(lag_us > F.lit(late_hours * 3_600_000_000)).cast("bigint").alias("late_rows"),
        F.count_if(F.col("activity_date") > F.col("updated_at")).cast("bigint").alias("future_rows"),
        F.max(lag_days).cast("bigint").alias("max_lag_days"))



def contractor_monthly_workload(enriched: DataFrame) -> DataFrame:
    """Activities, hours, labour cost and reported cost per contractor and month.

    One map-side-combined aggregate; rows without an activity date are left
    out. Sums ignore NULLs and are 0 over nothing.
    """
    return (enriched.where(F.col("activity_date").isNotNull())
                    .groupBy("contractor_id",
                             F.trunc(day_of("activity_date"), "month").alias("activity_month"))
                    .agg(F.first("contractor_name", ignorenulls=True).alias("contractor_name"),
                         F.count(F.lit(1)).cast("bigint").alias("activities"),
                         F.coalesce(F.sum("hours_worked"), F.lit(0)).cast("bigint").alias("hours_worked"),
                         _sum0("labor_cost").alias("labor_cost"),
                         _sum0("cost").alias("total_cost")))


def project_budget_burn(enriched: DataFrame, projects: DataFrame) -> DataFrame:
    """Monthly and cumulative reported cost of every project against its budget.

    The fact is first reduced to one row per project and month (map-side
    combined, so a very active project costs one row per month); the running
    total is then a window over at most a few dozen months per project.
    ``cumulative_utilization_percentage`` is cumulative cost over budget times
    100, exact and rounded half away from zero, 0 without a positive budget.
    """
    from groundwork.functions.numeric import ratio
    monthly = (enriched.where(F.col("activity_date").isNotNull())
                       .groupBy("project_id", F.trunc(day_of("activity_date"), "month").alias("activity_month"))
                       .agg(_sum0("cost").alias("month_cost")))
    w = (Window.partitionBy("project_id").orderBy("activity_month")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    burn = monthly.withColumn("cumulative_cost", F.sum("month_cost").over(w).cast(WHOLE))
    j = burn.join(projects.select("project_id", "budget"), "project_id")
    return j.select("project_id", "activity_month", "month_cost", "cumulative_cost",
                    F.col("budget").alias("project_budget"),
                    ratio("cumulative_cost", "budget", 100).alias("cumulative_utilization_percentage"))


IDLE_STATUSES = ("Planning", "On Hold", "Completed", "Cancelled")


def inactive_project_work(enriched: DataFrame, periods: DataFrame) -> DataFrame:
    """Activities whose project had a status in :data:`IDLE_STATUSES` at that time.

    ``periods`` are :func:`groundwork.operators.history.status_periods`. Only
    the status on the activity's date counts, not the current one. Activities
    without a date, or before their project's first period, are left out.
    """
    idle = periods.where(F.col("project_status").isin(*IDLE_STATUSES)).select(
        "project_id", F.col("project_status").alias("status_then"), F.col("valid_from").alias("status_since"), "valid_to")
    then = (F.col("activity_date") >= F.col("status_since")) & (F.col("valid_to").isNull() | (F.col("activity_date") < F.col("valid_to")))
    return enriched.select("activity_id", "project_id", "contractor_id", "activity_date", "cost").join(
        idle, "project_id").where(then).select(
        "activity_id", "project_id", "contractor_id", "activity_date", "cost", "status_then", "status_since")


def suspected_double_entries(enriched: DataFrame) -> DataFrame:
    """Activities that were probably entered twice under different ids.

    Entries are alike if project, contractor, material, type and calendar day
    are equal; amounts and the time of day may differ. Groups are counted
    before the join, so a large one is never gathered in one task.
    """
    alike = ["project_id", "contractor_id", "material_id", "activity_type", "activity_day"]
    rows = enriched.withColumn("activity_day", F.to_date("activity_date")).select("activity_id", *alike, "cost").where(
        "activity_type is not null and activity_day is not null")
    groups = rows.groupBy(*alike).agg(F.min("activity_id").alias("first_activity_id"), F.count(F.lit(1)).alias("entries"))
    return rows.join(groups.where("entries > 1"), alike).select(
        "activity_id", "first_activity_id", "entries", "activity_day", "cost")
