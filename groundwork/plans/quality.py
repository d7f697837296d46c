"""Quality jobs over the landing tables: rule suites, gates and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from groundwork.operators import quality
from groundwork.operators.marts import enrich_activities
from groundwork.operators.versions import dedup_table
from groundwork.plans.base import DEFAULT_AS_OF, base_tables, raw
from groundwork.schemas import BASE_TABLES, KEYS
from groundwork.sources.tables import read_table


def _suite(spark: SparkSession, root: str, table: str) -> DataFrame:
    stored = dedup_table(raw(spark, root, table), table)
    return quality.check(stored, quality.SUITE_TABLE_NAMES[table], quality.SUITES[table])


def dq_contractors(spark: SparkSession, root: str) -> DataFrame:
    return _suite(spark, root, "contractors")


def dq_materials(spark: SparkSession, root: str) -> DataFrame:
    return _suite(spark, root, "materials")


def dq_projects(spark: SparkSession, root: str) -> DataFrame:
    return _suite(spark, root, "projects")


def dq_activities(spark: SparkSession, root: str) -> DataFrame:
    return _suite(spark, root, "activities")


def dq_null_check(spark: SparkSession, root: str) -> DataFrame:
    """NULL profile of the four raw landing tables, every column."""
    out = None
    for t in BASE_TABLES:
        part = quality.null_profile(read_table(spark, root, t), t)
        out = part if out is None else out.unionByName(part)
    return out


def dq_unique_check(spark: SparkSession, root: str) -> DataFrame:
    """Repeated values in identifying columns of the deduplicated dimensions."""
    c = dedup_table(raw(spark, root, "contractors"), "contractors")
    p = dedup_table(raw(spark, root, "projects"), "projects")
    m = dedup_table(raw(spark, root, "materials"), "materials")
    return (quality.uniqueness(c, "contractors", ["contractor_id", "license_number", "email"])
            .unionByName(quality.uniqueness(p, "projects", ["project_id"]))
            .unionByName(quality.uniqueness(m, "materials", ["material_id", "material_name"])))


def dq_range_check(spark: SparkSession, root: str) -> DataFrame:
    """Inclusive bounds of the stored activity measures."""
    stored = dedup_table(raw(spark, root, "activities"), "activities")
    rules = {
        "quantity": {"min": {"geq_to": 1}, "max": {"leq_to": 1000}},
        "hours_worked": {"min": {"geq_to": 1}, "max": {"leq_to": 24}},
        "cost": {"min": {"geq_to": 0}, "max": {"leq_to": 100000}},
    }
    return quality.check(stored, "activities", rules)


def key_gate_report(spark: SparkSession, root: str) -> DataFrame:
    """Key checks of the four deduplicated base tables and of the wide fact."""
    out = None
    stored = {}
    for t in BASE_TABLES:
        stored[t] = dedup_table(raw(spark, root, t), t)
        part = quality.check(stored[t], t, quality.key_rules(KEYS[t]))
        out = part if out is None else out.unionByName(part)
    base = {t: df.where(df[KEYS[t]].isNotNull()) for t, df in stored.items()}
    e = enrich_activities(base["activities"], base["projects"], base["contractors"], base["materials"])
    return out.unionByName(quality.check(e, "enriched_activities", quality.key_rules("activity_id")))


def dq_key_gate(spark: SparkSession, root: str) -> DataFrame:
    """The key gate's report; :func:`groundwork.operators.quality.require` makes it blocking."""
    return key_gate_report(spark, root)


def dq_date_bounds(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return quality.check(read_table(spark, root, "signups"), "signups", quality.user_date_rules(as_of))


def dq_custom_rules(spark: SparkSession, root: str) -> DataFrame:
    signups = quality.check(read_table(spark, root, "signups"), "signups", quality.UTM_RULES)
    sales = quality.check(read_table(spark, root, "activities"), "activities", quality.SALES_RULES)
    return signups.unionByName(sales)


def dq_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    base = base_tables(spark, root)
    return quality.foreign_key_report(base["activities"], base)


def orphan_activities(spark: SparkSession, root: str) -> DataFrame:
    base = base_tables(spark, root)
    return quality.orphan_activities(base["activities"], base)


def quarantine_activities(spark: SparkSession, root: str) -> DataFrame:
    """Activity rows failing any rule, with the reasons; passing rows are not returned."""
    base = base_tables(spark, root)
    stored = dedup_table(raw(spark, root, "activities"), "activities")
    _, quarantined = quality.quarantine_split(stored, base)
    return quarantined.select("activity_id", "updated_at", "failed_rules", "reasons")


def write_quarantine(spark: SparkSession, root: str, passing_path: str, quarantine_path: str) -> None:
    """Write passing activity rows and quarantined rows to their own Parquet tables."""
    base = base_tables(spark, root)
    stored = dedup_table(raw(spark, root, "activities"), "activities")
    passing, quarantined = quality.quarantine_split(stored, base)
    quarantined.write.mode("overwrite").parquet(quarantine_path)
    passing.write.mode("overwrite").parquet(passing_path)


