"""Rebuild the project timeline as it stood at each of a list of past days.

A naive backfill repeats the whole pipeline once per day. Here every record
version is turned into the interval during which it was the latest one, and
expanded only over the snapshot days inside that interval, so one job with
one set of shuffles answers all days:

* a version is current at day M when it is the newest version with
  ``updated_at`` on or before the end of M;
* a key exists at M from its first version on (versions never delete a key);
* the wide fact at M keeps an activity when its current version's project,
  contractor and material all exist at M, so only first-seen times of
  contractors and materials are needed, never their versions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundwork.operators.marts import timeline_columns
from groundwork.operators.ordered import SLICE, sliced, with_next
from groundwork.operators.versions import dedup_latest


def month_ends(first: dt.date, last: dt.date) -> list[dt.date]:
    """Last day of every month from ``first``'s month to ``last``'s month."""
    out, y, m = [], first.year, first.month
    while (y, m) <= (last.year, last.month):
        ny, nm = (y + 1, 1) if m == 12 else (y, m + 1)
        out.append(dt.date(ny, nm, 1) - dt.timedelta(days=1))
        y, m = ny, nm
    return out


def _current_intervals(stored: DataFrame, key: str) -> DataFrame:
    """One version per (key, time) with ``_from`` and ``_to`` (next version's time)."""
    rows = stored.where(F.col(key).isNotNull() & F.col("updated_at").isNotNull())
    versions = dedup_latest(rows, [key, "updated_at"])
    s = with_next(sliced(versions, key, [F.col("updated_at").asc()]), key, "updated_at", [])
    return (s.withColumn("_from", F.col("updated_at")).withColumn("_to", F.col("_next.updated_at"))
             .drop("_next", SLICE))


def _days_between(days: list[dt.date], start: Column, end: Column) -> Column:
    """Snapshot days M whose end-of-day cut-off falls in [start, end)."""
    arr = F.array(*[F.lit(d) for d in days])

    def cut(m: Column) -> Column:
        return F.date_add(m, 1).cast("timestamp_ntz")

    return F.filter(arr, lambda m: (cut(m) > start) & (end.isNull() | (cut(m) <= end)))


def _first_seen(stored: DataFrame, key: str) -> DataFrame:
    return (stored.where(F.col(key).isNotNull() & F.col("updated_at").isNotNull())
                  .groupBy(key).agg(F.min("updated_at").alias(f"_seen_{key}")))


def timeline_snapshots(activities: DataFrame, projects: DataFrame, contractors: DataFrame,
                       materials: DataFrame, days: list[dt.date]) -> DataFrame:
    """Project timeline rows for every snapshot day, from stored (conformed) rows.

    Returns the timeline columns plus ``as_of_date``.
    """
    acts = _current_intervals(activities, "activity_id")
    acts = (acts.join(_first_seen(projects, "project_id"), "project_id")
                .join(_first_seen(contractors, "contractor_id"), "contractor_id")
                .join(_first_seen(materials, "material_id"), "material_id"))
    start = F.greatest("_from", "_seen_project_id", "_seen_contractor_id", "_seen_material_id")
    fact_days = acts.select("project_id", "activity_date",
                            F.explode(_days_between(days, start, F.col("_to"))).alias("as_of_date"))
    per_day = fact_days.groupBy("project_id", "as_of_date").agg(
        F.count(F.lit(1)).alias("_n"), F.max("activity_date").alias("_last"))

    projs = _current_intervals(projects, "project_id")
    proj_days = projs.select("*", F.explode(_days_between(days, F.col("_from"), F.col("_to")))
                             .alias("as_of_date"))
    joined = proj_days.join(per_day, ["project_id", "as_of_date"], "left")
    return timeline_columns(joined, F.col("as_of_date"), keep=("as_of_date",))


def timeline_month_end_backfill(activities: DataFrame, projects: DataFrame, contractors: DataFrame,
                                materials: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Timeline at every month end from ``first`` to ``last``, from stored rows."""
    out = timeline_snapshots(activities, projects, contractors, materials, month_ends(first, last))
    return out.select("as_of_date", "project_id", "project_status", "project_duration_days",
                      "timeline_variance_days", "total_activities", "last_activity_date")
