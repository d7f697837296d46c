"""The wide activity fact and the four analytics tables.

Each analytics table has one row per dimension row. The fact is aggregated by
the dimension key first and then left-joined to the dimension, rather than
joining row by row and grouping by every copied attribute. Aggregating first
combines on the map side, so a project that holds a large share of all
activities is reduced to one row per map task before any shuffle, and the
join afterwards is one-to-one. Counts of an unmatched dimension row become 0;
sums stay NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundwork.functions.dates import as_date, days_between
from groundwork.functions.numeric import mean, ratio, to_whole
from groundwork.schemas import ENRICHED, KEYS, WHOLE

LABOR_RATE = 50  # currency units per hour worked


def enrich_activities(activities: DataFrame, projects: DataFrame, contractors: DataFrame,
                      materials: DataFrame, labor_rate: int = LABOR_RATE, periods: bool = False) -> DataFrame:
    """Wide fact: every activity with its project, contractor and current material price.

    Inputs are deduplicated base rows with non-NULL keys. Inner joins drop
    activities whose foreign key is NULL or unknown. The joins are left to
    adaptive execution: it broadcasts a dimension only after measuring it, and
    otherwise splits the partition of a project or contractor that holds a
    large share of the activities over several tasks.

    With ``periods`` all rows hold from batch ``since`` to before batch
    ``until``, and so do the fact's: one for each time that all four have in common.
    """
    if periods:
        activities, projects, contractors, materials = (
            df.withColumn(f"_{t}", F.struct("since", "until")) for t, df in zip("apcm", (activities, projects, contractors, materials)))
    span = lambda t: [f"_{t}"] if periods else []
    a = activities.select(*span("a"), "activity_id", "project_id", "contractor_id", "material_id",
                          "activity_type", "quantity", "activity_date", "hours_worked", "cost")
    p = projects.select(*span("p"), "project_id", "project_name", "project_type", "project_status",
                        F.col("budget").alias("project_budget"),
                        F.col("location").alias("project_location"), "client_name", "architect")
    c = contractors.select(*span("c"), "contractor_id", "contractor_name", "contractor_type")
    m = materials.select(*span("m"), "material_id", "material_name", "material_category", "unit_price", "unit")
    joined = a.join(c, "contractor_id").join(p, "project_id").join(m, "material_id")
    common = []
    if periods:
        since, until = F.greatest(*[f"_{t}.since" for t in "apcm"]), F.least(*[f"_{t}.until" for t in "apcm"])
        joined, common = joined.withColumns({"since": since, "until": until}).where("since < until"), ["since", "until"]
    return joined.select(
        "activity_id", "project_id", "project_name", "project_type", "project_status",
        "contractor_id", "contractor_name", "contractor_type",
        "material_id", "material_name", "material_category", "activity_type",
        "quantity", "unit_price", "unit", "activity_date", "hours_worked", "cost",
        (F.col("quantity") * F.col("unit_price")).cast(WHOLE).alias("total_material_cost"),
        (F.col("hours_worked") * F.lit(labor_rate)).cast(WHOLE).alias("labor_cost"),
        "project_budget", "project_location", "client_name", "architect", *common,
    ).select(*[F.col(f.name).cast(f.dataType) for f in ENRICHED.fields], *common)


# What the wide fact takes from each table that it looks ids up in, by the names it has there.
LOOKED_UP = {
    "contractors": {"contractor_name": "contractor_name", "contractor_type": "contractor_type"},
    "materials": {c: c for c in ("material_name", "material_category", "unit_price", "unit")},
    "projects": {c: c for c in ("project_name", "project_type", "project_status", "client_name", "architect")}
    | {"project_budget": "budget", "project_location": "location"},
}


def enrich_states(states: dict[str, DataFrame], labor_rate: int = LABOR_RATE) -> DataFrame:
    """The wide fact in two states of the data: ``activity_id`` and its fact rows ``old`` and ``new``.

    ``states`` holds :func:`groundwork.operators.versions.latest_in_states` of
    the base tables. A fact row is NULL in a state that lacks the activity or
    one of its ids; activities in neither state are left out. An activity whose
    ids are the same in both states is looked up once for both; only the others
    take two rows, which are put together again.
    """
    ids = [KEYS[t] for t in LOOKED_UP]
    moved = F.expr("old is not null and not (" + " and ".join(f"old.{k} <=> new.{k}" for k in ids) + ")")
    nothing = F.lit(None)

    def fact(state: str) -> Column:
        found = {name: F.col(f"{t}_{state}.{name}") for t, names in LOOKED_UP.items() for name in names}
        own = lambda name: F.col("activity_id") if name == "activity_id" else F.col(f"{state}.{name}")
        found |= {"total_material_cost": own("quantity") * found["unit_price"], "labor_cost": own("hours_worked") * F.lit(labor_rate)}
        there = F.expr(" and ".join(f"{x} is not null" for x in (state, *(f"{t}_{state}" for t in LOOKED_UP))))
        return F.when(there, F.struct(*[
            (found[f.name] if f.name in found else own(f.name)).cast(f.dataType).alias(f.name) for f in ENRICHED])).alias(state)

    def looked_up(activities: DataFrame) -> DataFrame:
        for t, names in LOOKED_UP.items():
            values = [F.when(F.col(s).isNotNull(), F.struct(*[F.col(f"{s}.{c}").alias(name) for name, c in names.items()]))
                       .alias(f"{t}_{s}") for s in ("old", "new")]
            activities = activities.join(states[t].select(KEYS[t], *values), KEYS[t])
        return activities.select("activity_id", fact("old"), fact("new")).where("old is not null or new is not null")

    def side(rows: DataFrame, by: str, old: Column, new: Column) -> DataFrame:
        kind = rows.schema["new"].dataType
        return rows.select("activity_id", *[F.col(f"{by}.{k}").alias(k) for k in ids], old.cast(kind).alias("old"), new.cast(kind).alias("new"))

    activities = states["activities"]
    stayed, apart = activities.where(~moved), activities.where(moved)
    apart = side(apart, "old", F.col("old"), nothing).union(side(apart, "new", nothing, F.col("new")))
    return looked_up(side(stayed, "new", F.col("old"), F.col("new"))).union(
        looked_up(apart).groupBy("activity_id").agg(F.max("old").alias("old"), F.max("new").alias("new")))


# What each analytics table adds up from the fact: keys of the groups, then measures.
PROJECT_TALLY = (("project_id", "activity_day"), ("total_material_cost", "labor_cost", "cost"))
CONTRACTOR_TALLY = (("contractor_id", "project_id"), ("hours_worked", "cost"))
MATERIAL_TALLY = (("material_id", "project_id", "activity_type"), ("quantity", "total_material_cost"))


def tally(enriched: DataFrame, keys: tuple[str, ...], measures: tuple[str, ...]) -> DataFrame:
    """Rows, sums and numbers of non-NULL values per group: ``n``, each measure, ``<measure>_n``.

    Tallies can be added and subtracted. Rows with a column ``sign`` of -1 are
    taken back out; a group whose ``n`` falls to 0 is gone.
    """
    rows = enriched.withColumn("activity_day", F.to_date("activity_date"))
    sign = "sign" if "sign" in rows.columns else "1"
    sums = [f"cast(sum({sign}) as bigint) as n"]
    for m in measures:
        sums += [f"cast(coalesce(sum({sign} * {m}), 0) as decimal(38,0)) as {m}",
                 f"cast(coalesce(sum(if({m} is null, null, {sign})), 0) as bigint) as {m}_n"]
    return rows.groupBy(*keys).agg(*map(F.expr, sums))


def _total(measure: str):
    """A measure's sum over tallies; NULL if it has no values."""
    return F.when(F.sum(f"{measure}_n") > 0, F.sum(measure)).alias(measure)


def project_cost_analysis(projects: DataFrame, enriched: DataFrame) -> DataFrame:
    """Cost and budget use per project."""
    return project_costs(projects, tally(enriched, ("project_id",), PROJECT_TALLY[1]))


def project_costs(projects: DataFrame, tallies: DataFrame) -> DataFrame:
    """Cost and budget use per project, from tallies that hold :data:`PROJECT_TALLY`'s measures."""
    per_project = tallies.groupBy("project_id").agg(
        F.sum("n").alias("_n"), _total("total_material_cost"), _total("labor_cost"), _total("cost"), F.sum("cost_n").alias("_cost_n"))
    return cost_columns(projects.join(per_project, "project_id", "left"))


def cost_columns(j: DataFrame, keep: tuple = ()) -> DataFrame:
    """Cost columns from project rows carrying the sums of their activities; ``keep`` names columns of ``j`` to put in front."""
    return j.select(
        *keep, "project_id", "project_name", "project_type", "project_status",
        to_whole(F.coalesce(F.col("_n"), F.lit(0))).alias("total_activities"),
        to_whole("total_material_cost").alias("total_material_cost"),
        to_whole("labor_cost").alias("total_labor_cost"),
        to_whole("cost").alias("total_cost"),
        to_whole("budget").alias("project_budget"),
        ratio("cost", "budget", 100).alias("budget_utilization_percentage"),
        ratio("cost", "square_feet", 1).alias("cost_per_sqft"),
        mean("cost", "_cost_n").alias("avg_activity_cost"),
        F.col("start_date").alias("project_start_date"),
        "estimated_completion", "location", "client_name",
    )


def contractor_performance(contractors: DataFrame, enriched: DataFrame,
                           projects: DataFrame) -> DataFrame:
    """Workload, cost rates and completion per contractor."""
    return contractor_work(contractors, tally(enriched, *CONTRACTOR_TALLY), projects)


def contractor_work(contractors: DataFrame, pairs: DataFrame, projects: DataFrame) -> DataFrame:
    """Workload, cost rates and completion per contractor, from the tallies of its projects.

    Project status comes from the current project table, not the fact's copy.
    There is one tally per contractor and project, so the distinct counts are
    plain counts and no row-multiplying expansion is needed.
    """
    status = projects.select("project_id", F.col("project_status").alias("_status"))
    pairs = pairs.join(status, "project_id", "left")
    per_contractor = pairs.groupBy("contractor_id").agg(
        F.count("project_id").alias("_projects"),
        F.sum("n").alias("_n"),
        _total("hours_worked"), _total("cost"),
        F.sum("cost_n").alias("_cost_n"),
        F.count(F.when(F.col("_status") == "Completed", F.col("project_id"))).alias("_done"),
        F.count(F.when(F.col("_status") == "In Progress", F.col("project_id"))).alias("_open"),
    )
    return contractor_columns(contractors.join(per_contractor, "contractor_id", "left"))


def contractor_columns(j: DataFrame, keep: tuple = ()) -> DataFrame:
    """As :func:`cost_columns`, for contractors."""
    zero = F.lit(0)
    return j.select(
        *keep, "contractor_id", "contractor_name", "contractor_type",
        to_whole(F.coalesce("_projects", zero)).alias("total_projects"),
        to_whole(F.coalesce("_n", zero)).alias("total_activities"),
        to_whole("hours_worked").alias("total_hours_worked"),
        to_whole("cost").alias("total_cost"),
        ratio("cost", "hours_worked", 1).alias("avg_cost_per_hour"),
        mean("cost", "_cost_n").alias("avg_activity_cost"),
        to_whole(F.coalesce("_done", zero)).alias("projects_completed"),
        to_whole(F.coalesce("_open", zero)).alias("projects_in_progress"),
        ratio(F.coalesce("_done", zero), F.coalesce("_projects", zero), 100)
        .alias("completion_rate_percentage"),
        to_whole("years_experience").alias("years_experience"),
        "license_type", "registration_date",
    )


def material_usage_analysis(materials: DataFrame, enriched: DataFrame) -> DataFrame:
    """Consumption per material and its share of all activities."""
    return material_usage(materials, tally(enriched, *MATERIAL_TALLY))


def material_usage(materials: DataFrame, uses: DataFrame) -> DataFrame:
    """Consumption per material, from one tally per material, project and activity type.

    The share's denominator is the fact's row count, the sum of all tallies
    (every fact row has a material). The most frequent activity type comes
    from the same tallies, ties going to the lowest value.
    """
    per_material = uses.groupBy("material_id").agg(
        F.sum("n").alias("_n"), _total("quantity"), F.sum("quantity_n").alias("_qty_n"), _total("total_material_cost"))
    projects = uses.select("material_id", "project_id").distinct().groupBy("material_id").agg(F.count("project_id").alias("_projects"))
    types = (uses.where("activity_type is not null").groupBy("material_id", "activity_type").agg(F.sum("n").alias("_times"))
                 .groupBy("material_id").agg(F.min(F.struct(-F.col("_times"), "activity_type"))["activity_type"].alias("_type")))
    total = uses.select(F.coalesce(F.sum("n"), F.lit(0))).scalar()
    j = (materials.join(per_material, "material_id", "left").join(projects, "material_id", "left")
                  .join(types, "material_id", "left"))
    return material_columns(j, total)


def material_columns(j: DataFrame, total: Column, keep: tuple = ()) -> DataFrame:
    """As :func:`cost_columns`, for materials; ``total`` is the number of all activities."""
    zero = F.lit(0)
    return j.select(
        *keep, "material_id", "material_name", "material_category",
        to_whole("quantity").alias("total_quantity_used"),
        to_whole("total_material_cost").alias("total_cost"),
        to_whole("unit_price").alias("avg_unit_price"),
        to_whole(F.coalesce("_projects", zero)).alias("total_projects_used"),
        to_whole(F.coalesce("_n", zero)).alias("total_activities_used"),
        ratio(F.coalesce("_n", zero), total, 100).alias("usage_frequency_percentage"),
        F.col("_type").alias("most_used_in_activity_type"),
        mean("quantity", "_qty_n").alias("avg_quantity_per_activity"),
        "unit",
    )


def project_timeline_analysis(projects: DataFrame, enriched: DataFrame,
                              as_of: dt.date | str) -> DataFrame:
    """Duration, time left, schedule variance and pace per project on ``as_of``."""
    return project_timeline(projects, tally(enriched, PROJECT_TALLY[0], ()), as_of)


def project_timeline(projects: DataFrame, tallies: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Duration, time left, schedule variance and pace per project, from tallies of its days.

    As in the source system these are coarse: a project counts as 100 %
    complete once it has any activity, a finished project has zero variance
    and its actual completion is its estimate.
    """
    per_project = tallies.groupBy("project_id").agg(F.sum("n").alias("_n"), F.max("activity_day").alias("_last"))
    return timeline_columns(projects.join(per_project, "project_id", "left"), as_of)


def timeline_columns(j: DataFrame, as_of, keep: tuple = ()) -> DataFrame:
    """Timeline columns from project rows carrying ``_n`` (activity count) and
    ``_last`` (latest activity time). ``as_of`` is a date or a date column;
    ``keep`` names columns of ``j`` to put in front."""
    today = as_date(as_of)
    done = F.coalesce(F.col("project_status") == "Completed", F.lit(False))
    start, est = F.col("start_date"), F.col("estimated_completion")
    n = F.coalesce(F.col("_n"), F.lit(0))
    left_days = days_between(today, est)
    est_days = days_between(start, est)
    return j.select(
        *keep,
        "project_id", "project_name", "project_type", "project_status",
        "start_date", "estimated_completion",
        F.when(done, est).alias("actual_completion_date"),
        F.when(done, est_days).otherwise(days_between(start, today)).alias("project_duration_days"),
        est_days.alias("estimated_duration_days"),
        F.when(done, F.when(start.isNotNull() & est.isNotNull(), F.lit(0).cast("bigint")))
         .otherwise(left_days).alias("timeline_variance_days"),
        ratio(left_days, est_days, 100).alias("timeline_variance_percentage"),
        n.cast("bigint").alias("activities_completed"),
        n.cast("bigint").alias("total_activities"),
        F.when(n > 0, F.lit(100)).otherwise(F.lit(0)).cast(WHOLE).alias("completion_percentage"),
        ratio(n, days_between(start, today), 1).alias("avg_activities_per_day"),
        F.to_date("_last").alias("last_activity_date"),
        "location", "client_name",
    )


def project_cost_change(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per project, how its cost analysis moved between two states of the data.

    ``before`` and ``after`` are :func:`project_cost_analysis` results. A
    full outer join on the project keeps projects present in only one state
    (new ones have no ``before`` row). Costs missing in a state count as 0
    in the change; counts of a missing project are 0.
    """
    b = before.select("project_id",
                      F.col("project_status").alias("status_before"),
                      F.col("total_activities").alias("_n_before"),
                      F.col("total_cost").alias("total_cost_before"),
                      F.col("budget_utilization_percentage").alias("utilization_before"))
    a = after.select("project_id", "project_name",
                     F.col("project_status").alias("status_after"),
                     F.col("total_activities").alias("_n_after"),
                     F.col("total_cost").alias("total_cost_after"),
                     F.col("budget_utilization_percentage").alias("utilization_after"))
    j = a.join(b, "project_id", "full")
    zero = F.lit(0)
    n_before = F.coalesce(F.col("_n_before"), zero).cast("bigint")
    n_after = F.coalesce(F.col("_n_after"), zero).cast("bigint")
    return j.select(
        "project_id", "project_name", "status_before", "status_after",
        (~F.col("status_before").eqNullSafe(F.col("status_after"))).alias("status_changed"),
        n_before.alias("activities_before"), n_after.alias("activities_after"),
        (n_after - n_before).alias("activities_change"),
        "total_cost_before", "total_cost_after",
        (F.coalesce("total_cost_after", zero) - F.coalesce("total_cost_before", zero))
        .cast(WHOLE).alias("cost_change"),
        "utilization_before", "utilization_after",
    )
