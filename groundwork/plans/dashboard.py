"""Dashboard panels and project reports, each a job over the landing tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from groundwork.operators import marts, reports
from groundwork.plans.base import DEFAULT_AS_OF, base_tables, enriched, enriched_from_base

# First and last day of the data span covered by the daily KPI series.
SPAN_START = dt.date(2023, 1, 1)
SPAN_END = dt.date(2024, 12, 31)


def _costs(spark, root):
    base = base_tables(spark, root)
    return marts.project_cost_analysis(base["projects"], enriched_from_base(base))


def _performance(spark, root):
    base = base_tables(spark, root)
    return marts.contractor_performance(base["contractors"], enriched_from_base(base), base["projects"])


def _usage(spark, root):
    base = base_tables(spark, root)
    return marts.material_usage_analysis(base["materials"], enriched_from_base(base))


def _timeline(spark, root, as_of=DEFAULT_AS_OF):
    base = base_tables(spark, root)
    return marts.project_timeline_analysis(base["projects"], enriched_from_base(base), as_of)


def _enriched(spark, root):
    return enriched(spark, root)


def kpi_summary(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.kpi_summary(_enriched(spark, root), as_of)


def latest_activities(spark: SparkSession, root: str) -> DataFrame:
    return reports.latest_activities(_enriched(spark, root))


def latest_activities_per_project(spark: SparkSession, root: str) -> DataFrame:
    return reports.latest_activities_per_project(_enriched(spark, root))


def cost_by_project(spark: SparkSession, root: str) -> DataFrame:
    return reports.cost_by_project(_costs(spark, root))


def cost_by_contractor(spark: SparkSession, root: str) -> DataFrame:
    return reports.cost_by_contractor(_performance(spark, root))


def contractor_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return reports.contractor_scorecard(_performance(spark, root))


def material_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.material_summary(_usage(spark, root))


def duration_by_project(spark: SparkSession, root: str) -> DataFrame:
    return reports.duration_by_project(_timeline(spark, root))


def timeline_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.timeline_summary(_timeline(spark, root))


def project_status_distribution(spark: SparkSession, root: str) -> DataFrame:
    return reports.project_status_distribution(_costs(spark, root))


def cost_by_project_type(spark: SparkSession, root: str) -> DataFrame:
    return reports.cost_by_project_type(_costs(spark, root))


def kpi_history(spark: SparkSession, root: str) -> DataFrame:
    return reports.kpi_history(_enriched(spark, root), SPAN_START, SPAN_END)


def monthly_cost_by_project_type(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_cost_by_project_type(_enriched(spark, root))


def budget_overrun_projects(spark: SparkSession, root: str) -> DataFrame:
    return reports.budget_overrun_projects(_costs(spark, root))


def overdue_projects(spark: SparkSession, root: str) -> DataFrame:
    return reports.overdue_projects(_timeline(spark, root))


def stale_projects(spark: SparkSession, root: str) -> DataFrame:
    return reports.stale_projects(_timeline(spark, root), DEFAULT_AS_OF)


def contractor_rank_by_type(spark: SparkSession, root: str) -> DataFrame:
    return reports.contractor_rank_by_type(_performance(spark, root))


def mart_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    base = base_tables(spark, root)
    e = enriched_from_base(base)
    return reports.mart_reconciliation(
        e, marts.project_cost_analysis(base["projects"], e),
        marts.contractor_performance(base["contractors"], e, base["projects"]),
        marts.material_usage_analysis(base["materials"], e))


def dashboard_refresh(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Recompute every dashboard panel for ``as_of`` in one run.

    The wide fact and the four analytics tables are computed once and written
    to a fresh folder under the shared folder (cutting the lineage); every
    panel then reads those tables and is written beside them. Returns the
    panel names with their row counts.
    """
    from groundwork.plans.pipeline import refresh_dashboard
    from groundwork.session import fresh_subdir
    out = fresh_subdir(spark, "dashboard")
    base = base_tables(spark, root)
    enriched_from_base(base).write.parquet(f"{out}/enriched_activities")
    e = spark.read.parquet(f"{out}/enriched_activities")
    tables = {"enriched_activities": e}
    for name, df in {
        "project_cost_analysis": marts.project_cost_analysis(base["projects"], e),
        "contractor_performance": marts.contractor_performance(base["contractors"], e, base["projects"]),
        "material_usage_analysis": marts.material_usage_analysis(base["materials"], e),
        "project_timeline_analysis": marts.project_timeline_analysis(base["projects"], e, as_of),
    }.items():
        df.write.parquet(f"{out}/{name}")
        tables[name] = spark.read.parquet(f"{out}/{name}")
    return refresh_dashboard(spark, tables, f"{out}/panels", as_of)


def contractor_monthly_workload(spark: SparkSession, root: str) -> DataFrame:
    return reports.contractor_monthly_workload(_enriched(spark, root))


def project_budget_burn(spark: SparkSession, root: str) -> DataFrame:
    base = base_tables(spark, root)
    return reports.project_budget_burn(enriched_from_base(base), base["projects"])
