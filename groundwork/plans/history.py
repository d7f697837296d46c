"""Version-history jobs: status and price periods, correction audit, repricing,
the month-end timeline backfill, the change of project costs over a month and
how closed months kept changing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from groundwork.operators import history, marts
from groundwork.operators.backfill import timeline_month_end_backfill as _backfill
from groundwork.operators.restatement import cost_restatement
from groundwork.operators.versions import conform
from groundwork.plans.base import base_tables, enriched, enriched_from_base, raw
from groundwork.schemas import BASE_TABLES

# Month ends covered by the timeline backfill.
BACKFILL_FIRST = dt.date(2023, 1, 31)
BACKFILL_LAST = dt.date(2024, 12, 31)

# Start of the latest monthly batch: the cost change compares the data known
# before it with the data known now.
LATEST_BATCH_START = dt.datetime(2024, 12, 1)


def project_status_history(spark: SparkSession, root: str) -> DataFrame:
    return history.status_periods(conform(raw(spark, root, "projects"), "projects"))


def activity_change_audit(spark: SparkSession, root: str) -> DataFrame:
    return history.change_audit(conform(raw(spark, root, "activities"), "activities"))


def material_price_history(spark: SparkSession, root: str) -> DataFrame:
    return history.price_periods(conform(raw(spark, root, "materials"), "materials"))


def material_price_change(spark: SparkSession, root: str) -> DataFrame:
    """How each catalogue material's price moved from its first to its current price list."""
    return history.price_change_summary(
        history.price_periods(conform(raw(spark, root, "materials"), "materials")))


def material_cost_at_activity_price(spark: SparkSession, root: str) -> DataFrame:
    periods = history.price_periods(conform(raw(spark, root, "materials"), "materials"))
    return history.price_at_activity_date(enriched(spark, root), periods)


def timeline_month_end_backfill(spark: SparkSession, root: str) -> DataFrame:
    stored = {t: conform(raw(spark, root, t), t) for t in BASE_TABLES}
    return _backfill(stored["activities"], stored["projects"], stored["contractors"],
                     stored["materials"], BACKFILL_FIRST, BACKFILL_LAST)


def project_cost_change(spark: SparkSession, root: str, cut: dt.datetime = LATEST_BATCH_START) -> DataFrame:
    """How each project's activities, cost, utilisation and status moved with the
    versions that arrived from ``cut`` on.

    The earlier state is rebuilt from the versions stamped before ``cut``
    (versions without a timestamp count only in the current state); both
    states run the same dedup, wide fact and cost analysis.
    """
    states = []
    for before in (cut, None):
        base = base_tables(spark, root, before)
        fact = enriched_from_base(base)
        states.append(marts.project_cost_analysis(base["projects"], fact))
    return marts.project_cost_change(*states)


def monthly_cost_restatement(spark: SparkSession, root: str, first=BACKFILL_FIRST, last=BACKFILL_LAST) -> DataFrame:
    """Each month's reported cost as known at every later month end, to judge when its books can be closed."""
    return cost_restatement(raw(spark, root, "activities"), first, last)
