"""Base tables and the wide fact, derived from the raw landing tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundwork.operators import marts
from groundwork.operators.versions import base_rows, conform, dedup_drop_all, dedup_table, latest_in_states, surplus_versions
from groundwork.schemas import BASE_TABLES
from groundwork.sources.tables import read_table

# The dashboard day used by the scheduled jobs when none is given.
DEFAULT_AS_OF = dt.date(2024, 12, 31)


def raw(spark: SparkSession, root: str, table: str, before: dt.datetime | None = None) -> DataFrame:
    """Raw landing rows; with ``before``, only versions whose update_at precedes it."""
    df = read_table(spark, root, table)
    if before is not None:
        df = df.where(F.col("update_at") < F.lit(before))
    return df


def base_tables(spark: SparkSession, root: str, before: dt.datetime | None = None) -> dict[str, DataFrame]:
    """Latest version of every record with a non-NULL key, per base table."""
    return {t: base_rows(raw(spark, root, t, before), t) for t in BASE_TABLES}


def enriched_from_base(base: dict[str, DataFrame]) -> DataFrame:
    return marts.enrich_activities(base["activities"], base["projects"], base["contractors"], base["materials"])


def enriched(spark: SparkSession, root: str, before: dt.datetime | None = None) -> DataFrame:
    """The wide fact over the deduplicated base tables."""
    return enriched_from_base(base_tables(spark, root, before))


def enriched_states(spark: SparkSession, root: str, before: dt.datetime) -> DataFrame:
    """The wide fact as of the versions stamped before ``before`` and as of all, side by side per activity."""
    return marts.enrich_states({t: latest_in_states(raw(spark, root, t), t, before) for t in BASE_TABLES})


# -- deduplicated base tables -------------------------------------------------

def dedup_latest_activities(spark: SparkSession, root: str) -> DataFrame:
    return dedup_table(raw(spark, root, "activities"), "activities")


def dedup_latest_projects(spark: SparkSession, root: str) -> DataFrame:
    return dedup_table(raw(spark, root, "projects"), "projects")


def dedup_latest_contractors(spark: SparkSession, root: str) -> DataFrame:
    return dedup_table(raw(spark, root, "contractors"), "contractors")


def dedup_latest_materials(spark: SparkSession, root: str) -> DataFrame:
    return dedup_table(raw(spark, root, "materials"), "materials")


def dedup_drop_all_activities(spark: SparkSession, root: str) -> DataFrame:
    """The literal delete-based dedup: all rows of a repeated activity key go."""
    return dedup_drop_all(conform(raw(spark, root, "activities"), "activities"), "activity_id")


def duplicate_activity_rows(spark: SparkSession, root: str) -> DataFrame:
    """Surplus versions of activity keys with their version rank."""
    return surplus_versions(conform(raw(spark, root, "activities"), "activities"), "activity_id")


# -- wide fact and analytics tables -------------------------------------------

def enriched_activities(spark: SparkSession, root: str) -> DataFrame:
    return enriched(spark, root)


def project_cost_analysis(spark: SparkSession, root: str) -> DataFrame:
    base = base_tables(spark, root)
    return marts.project_cost_analysis(base["projects"], enriched_from_base(base))


def contractor_performance(spark: SparkSession, root: str) -> DataFrame:
    base = base_tables(spark, root)
    return marts.contractor_performance(base["contractors"], enriched_from_base(base), base["projects"])


def material_usage_analysis(spark: SparkSession, root: str) -> DataFrame:
    base = base_tables(spark, root)
    return marts.material_usage_analysis(base["materials"], enriched_from_base(base))


def project_timeline_analysis(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    base = base_tables(spark, root)
    return marts.project_timeline_analysis(base["projects"], enriched_from_base(base), as_of)
