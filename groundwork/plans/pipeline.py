"""End-to-end jobs: load landed files into base tables, refresh the analytics
tables, run both incrementally per day, and refresh the dashboard panels.

Storage layout below a warehouse folder:

* ``raw/<table>``: every loaded landing row, appended (kept so a failed run
  can be repeated after a correction);
* ``withdrawn/<table>``: the rows of withdrawn files; they stay in ``raw`` too,
  so that the files are not loaded again, but take no part in any table;
* ``tables/<table>/<run>``: one immutable version of a published table per run;
* ``_published``: an append-only Parquet log of (table, version path, run);
  a table's current version is its newest entry. A version is logged only
  after its gate passed, so readers never see an unchecked table and a failed
  gate leaves the previous version current. Writing a new version never
  touches the one being read.

Scheduling is the caller's: each job is one function call.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from groundwork.operators import marts, quality, reports
from groundwork.operators.changes import assert_unique_key, upsert, upsert_partial
from groundwork.operators.versions import dedup_table
from groundwork.schemas import BASE_TABLES, ENRICHED, ENRICHED_PRESERVED, KEYS, MARTS, STORED, landing_schema
from groundwork.sources.csv_files import MalformedFilesError, parse_records
from groundwork.streaming.landing import append_new_landing_batches

_LOG_SCHEMA = "table_name string, path string, run_id string, published_at timestamp_ntz"


def new_run_id() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def ensure_published(spark: SparkSession, warehouse: str, tables: dict) -> None:
    """Create each table that has no published version yet, empty, with its
    declared schema (``CREATE TABLE IF NOT EXISTS``)."""
    missing = {t: schema for t, schema in tables.items() if current_version(spark, warehouse, t) is None}
    if missing:
        run_id = new_run_id()
        entries = [(t, write_version(spark.createDataFrame([], schema), warehouse, t, run_id))
                   for t, schema in missing.items()]
        publish(spark, warehouse, entries, run_id)


def _log_path(warehouse: str) -> str:
    return f"{warehouse}/_published"


def current_version(spark: SparkSession, warehouse: str, table: str) -> str | None:
    """Path of the current published version of ``table``, or None."""
    if not _exists(spark, _log_path(warehouse)):
        return None
    rows = (spark.read.parquet(_log_path(warehouse)).where(F.col("table_name") == table)
                 .orderBy(F.desc("published_at"), F.desc("run_id")).limit(1).collect())
    return rows[0].path if rows else None


def read_published(spark: SparkSession, warehouse: str, table: str, schema) -> DataFrame:
    path = current_version(spark, warehouse, table)
    return spark.read.parquet(path) if path else spark.createDataFrame([], schema)


def write_version(df: DataFrame, warehouse: str, table: str, run_id: str) -> str:
    path = f"{warehouse}/tables/{table}/{run_id}"
    df.write.mode("errorifexists").parquet(path)
    return path


def publish_tables(spark: SparkSession, warehouse: str, tables: dict[str, DataFrame]) -> None:
    """Write and publish ready tables as one run (for seeding a warehouse)."""
    run_id = new_run_id()
    publish(spark, warehouse, [(t, write_version(df, warehouse, t, run_id)) for t, df in tables.items()],
            run_id)


def publish(spark: SparkSession, warehouse: str, entries: list[tuple[str, str]], run_id: str) -> None:
    """Make written versions current by appending them to the publication log."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = [(table, path, run_id, now) for table, path in entries]
    spark.createDataFrame(rows, _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(_log_path(warehouse))


# -- load ------------------------------------------------------------------------

def raw_table_path(warehouse: str, table: str) -> str:
    """Raw loaded rows of ``table``, one partition ``load=<label>`` per load."""
    return f"{warehouse}/raw/{table}"


def read_raw(spark: SparkSession, warehouse: str, table: str) -> DataFrame:
    from pyspark.sql import types as T
    path = raw_table_path(warehouse, table)
    if _exists(spark, path):
        return spark.read.parquet(path)
    schema = T.StructType(landing_schema(table).fields + [T.StructField("source_file", T.StringType())])
    return spark.createDataFrame([], schema)


def withdrawn_path(warehouse: str, table: str) -> str:
    return f"{warehouse}/withdrawn/{table}"


def accepted_raw(spark: SparkSession, warehouse: str, table: str) -> DataFrame:
    """Loaded rows except those of withdrawn files."""
    rows, path = read_raw(spark, warehouse, table), withdrawn_path(warehouse, table)
    if not _exists(spark, path):
        return rows
    return rows.join(spark.read.parquet(path).select("source_file").distinct(), "source_file", "left_anti")


def load_landed_files(spark: SparkSession, landing_root: str, warehouse: str) -> None:
    """Parse every routed landing file not loaded before and append its rows to the raw tables.

    All new files are validated first; a malformed record anywhere fails the
    load before anything is appended. A file is known by its path below
    ``landing_root``, so a repeated load adds nothing, and a load that stopped
    between two tables is completed by the next one.
    """
    parsed = {t: parse_records(spark, landing_root, t).join(
        read_raw(spark, warehouse, t).select(F.col("source_file").alias("path")).distinct(), "path", "left_anti")
        for t in BASE_TABLES}
    bad = None
    for t, df in parsed.items():
        part = df.where(F.col("reason").isNotNull()).select("path", "record_number", "reason")
        bad = part if bad is None else bad.unionByName(part)
    examples = bad.limit(5).collect()
    if examples:
        raise MalformedFilesError("; ".join(f"{r.path} record {r.record_number}: {r.reason}" for r in examples))
    label = "f" + new_run_id()
    for t, df in parsed.items():
        cols = [f.name for f in landing_schema(t).fields]
        df.select(*cols, F.col("path").alias("source_file")).write.mode("overwrite").parquet(
            f"{raw_table_path(warehouse, t)}/load={label}")


def gate_and_publish_base(spark: SparkSession, warehouse: str, run_id: str | None = None) -> DataFrame:
    """Dedup every raw table, gate its key and publish the tables that pass.

    Returns the gate report: table_name, check_name, observed, passed.
    """
    run_id = run_id or new_run_id()
    reports_, entries = [], []
    for t in BASE_TABLES:
        stored = dedup_table(accepted_raw(spark, warehouse, t), t)
        path = write_version(stored, warehouse, t, run_id)
        report = quality.check(spark.read.parquet(path), t, quality.key_rules(KEYS[t])).select(
            "table_name", "check_name", F.col("observed").cast("bigint").alias("observed"), "passed")
        rows = report.collect()
        reports_ += rows
        if all(r.passed for r in rows):
            entries.append((t, path))
    if entries:
        publish(spark, warehouse, entries, run_id)
    return spark.createDataFrame(reports_, "table_name string, check_name string, observed bigint, passed boolean")


def load_base_tables(spark: SparkSession, landing_root: str, warehouse: str) -> DataFrame:
    """Load all landed files, append, keep the latest version per key, gate and publish."""
    ensure_published(spark, warehouse, {t: STORED[t] for t in BASE_TABLES})
    load_landed_files(spark, landing_root, warehouse)
    return gate_and_publish_base(spark, warehouse)


# -- refresh ---------------------------------------------------------------------

def published_base(spark: SparkSession, warehouse: str) -> dict[str, DataFrame]:
    """Current published base tables with non-NULL keys."""
    out = {}
    for t in BASE_TABLES:
        df = read_published(spark, warehouse, t, STORED[t])
        out[t] = df.where(F.col(KEYS[t]).isNotNull())
    return out


def refresh_analytics(spark: SparkSession, warehouse: str, as_of, rebuild: bool = False) -> DataFrame:
    """Merge the wide fact, gate its key, then merge the four analytics tables.

    The fact keeps the stored foreign keys of matched activities. If the
    fact's key gate fails nothing is published. With ``rebuild`` the stored
    tables are replaced instead, so that rows without a base row go. Returns
    table_name and the row count of each target after the run.
    """
    def merged(name, schema, merge, fresh):
        """The fresh rows, merged into the stored table if that has any; repeated keys are looked for once they are written."""
        stored = read_published(spark, warehouse, name, schema)
        return fresh.select(schema.names) if rebuild or stored.isEmpty() else merge(stored, fresh)

    ensure_published(spark, warehouse, {"enriched_activities": ENRICHED}
                     | {name: schema for name, (schema, _) in MARTS.items()})
    run_id = new_run_id()
    base = published_base(spark, warehouse)
    fresh = marts.enrich_activities(base["activities"], base["projects"], base["contractors"],
                                    base["materials"])
    fact_path = write_version(merged("enriched_activities", ENRICHED, lambda stored, new: upsert_partial(
        stored, new, "activity_id", list(ENRICHED_PRESERVED), check=False), fresh), warehouse, "enriched_activities", run_id)
    fact = spark.read.parquet(fact_path)
    quality.require(quality.check(fact, "enriched_activities", quality.key_rules("activity_id")))
    fresh_marts = {
        "project_cost_analysis": marts.project_cost_analysis(base["projects"], fact),
        "contractor_performance": marts.contractor_performance(base["contractors"], fact, base["projects"]),
        "material_usage_analysis": marts.material_usage_analysis(base["materials"], fact),
        "project_timeline_analysis": marts.project_timeline_analysis(base["projects"], fact, as_of),
    }
    entries = [("enriched_activities", fact_path)]
    for name, df in fresh_marts.items():
        schema, key = MARTS[name]
        path = write_version(merged(name, schema, lambda stored, new: upsert(stored, new, key, check=False), df), warehouse, name, run_id)
        assert_unique_key(spark.read.parquet(path), key)
        entries.append((name, path))
    publish(spark, warehouse, entries, run_id)
    counts = [(name, spark.read.parquet(path).count()) for name, path in entries]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


# -- incremental -----------------------------------------------------------------

def run_incremental(spark: SparkSession, landing_root: str, warehouse: str, run_date,
                    archive_root: str | None = None, subfolders: str = "") -> DataFrame:
    """One daily run: load files not loaded before, dedup, gate, refresh.

    Newly landed files are found by one file stream per table whose checkpoint
    remembers every file already loaded, so a rerun or a restart after a crash
    loads nothing twice. With ``archive_root`` Spark moves loaded files there.
    If any base table fails its key gate, the analytics tables stay as they are.
    Returns run_date, files_loaded, rows_loaded and refreshed, which is false
    after a failed gate.
    """
    run_label = new_run_id()
    for t in BASE_TABLES:
        append_new_landing_batches(spark, landing_root, t, raw_table_path(warehouse, t),
                                   f"{warehouse}/_load_stats/{t}", run_label,
                                   f"{warehouse}/_checkpoints/{t}", archive_dir=archive_root,
                                   subfolders=subfolders)
    files, rows = 0, 0
    for t in BASE_TABLES:
        stats_path = f"{warehouse}/_load_stats/{t}"
        if _exists(spark, stats_path):
            got = (spark.read.parquet(stats_path).where(F.col("run_label") == run_label)
                        .agg(F.sum("files_loaded").alias("f"), F.sum("rows_loaded").alias("n")).collect()[0])
            files += got.f or 0
            rows += got.n or 0
    passed = all(r.passed for r in gate_and_publish_base(spark, warehouse).collect())
    if passed:
        refresh_analytics(spark, warehouse, run_date)
    return spark.createDataFrame([(run_date, files, rows, passed)],
                                 "run_date date, files_loaded bigint, rows_loaded bigint, refreshed boolean")


# -- dashboard -------------------------------------------------------------------

def dashboard_panels(enriched: DataFrame, costs: DataFrame, performance: DataFrame,
                     usage: DataFrame, timeline: DataFrame, as_of) -> dict[str, DataFrame]:
    """Every dashboard panel for ``as_of`` from the wide fact and the four marts."""
    return {
        "kpi_summary": reports.kpi_summary(enriched, as_of),
        "latest_activities": reports.latest_activities(enriched),
        "cost_by_project": reports.cost_by_project(costs),
        "cost_by_contractor": reports.cost_by_contractor(performance),
        "contractor_scorecard": reports.contractor_scorecard(performance),
        "material_summary": reports.material_summary(usage),
        "duration_by_project": reports.duration_by_project(timeline),
        "timeline_summary": reports.timeline_summary(timeline),
        "project_status_distribution": reports.project_status_distribution(costs),
        "cost_by_project_type": reports.cost_by_project_type(costs),
    }


def refresh_dashboard(spark: SparkSession, fact_and_marts: dict[str, DataFrame], out_dir: str,
                      as_of) -> DataFrame:
    """Write every panel under ``out_dir/<panel>``; returns panel and row count."""
    panels = dashboard_panels(fact_and_marts["enriched_activities"],
                              fact_and_marts["project_cost_analysis"],
                              fact_and_marts["contractor_performance"],
                              fact_and_marts["material_usage_analysis"],
                              fact_and_marts["project_timeline_analysis"], as_of)
    counts = []
    for name, df in panels.items():
        path = f"{out_dir}/{name}"
        df.write.mode("overwrite").parquet(path)
        counts.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, "panel string, row_count bigint")
