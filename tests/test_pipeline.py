"""Loads and daily runs over small landing files; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from groundwork.operators import quality
from groundwork.plans import pipeline
from groundwork.schemas import BASE_TABLES, KEYS, landing_schema

DAY = dt.date(2024, 5, 1)


def _land(folder, table: str, key: str, stamp: str = "2024-05-01_23-00-00") -> None:
    """One landing file with one record; every other field has a plain value of its type."""
    fields = landing_schema(table).fields
    plain = {T.StringType: "x1", T.LongType: "3", T.DecimalType: "12.50", T.DateType: "2024-04-01"}
    row = [key if f.name == KEYS[table] else plain.get(type(f.dataType), "2024-05-01 23:00:00") for f in fields]
    folder.mkdir(parents=True, exist_ok=True)
    name = {"activities": "project_activities"}.get(table, table)
    (folder / f"{name}_{stamp}.csv").write_text(",".join(f.name for f in fields) + "\n" + ",".join(row) + "\n")


def _counts(spark, warehouse: str) -> dict[str, int]:
    return {t: pipeline.read_raw(spark, warehouse, t).count() for t in BASE_TABLES}


def test_repeated_load_adds_only_new_files(spark, tmp_path):
    landing, warehouse = tmp_path / "landing", str(tmp_path / "warehouse")
    for table in BASE_TABLES:
        _land(landing / "ingest" / "a", table, "x1")
    pipeline.load_base_tables(spark, str(landing), warehouse)
    once = _counts(spark, warehouse)
    assert once["materials"] == once["contractors"] == 1
    pipeline.load_base_tables(spark, str(landing), warehouse)
    assert _counts(spark, warehouse) == once
    _land(landing / "ingest" / "a", "materials", "x2", "2024-05-02_23-00-00")
    pipeline.load_base_tables(spark, str(landing), warehouse)
    assert _counts(spark, warehouse) == once | {"materials": 2}


def test_daily_run_leaves_out_files_that_a_full_load_brought(spark, tmp_path):
    landing, warehouse = tmp_path / "landing", str(tmp_path / "warehouse")
    for table in BASE_TABLES:
        _land(landing / "a", table, "x1")
    pipeline.load_base_tables(spark, str(landing), warehouse)
    once = _counts(spark, warehouse)
    _land(landing / "a", "materials", "x2", "2024-05-02_23-00-00")
    run = pipeline.run_incremental(spark, str(landing), warehouse, DAY, subfolders="*").collect()[0]
    assert (run.files_loaded, run.rows_loaded, run.refreshed) == (1, 1, True)
    assert _counts(spark, warehouse) == once | {"materials": 2}
    pipeline.load_base_tables(spark, str(landing), warehouse)
    assert _counts(spark, warehouse) == once | {"materials": 2}


def test_failed_gate_changes_no_analytics_table(spark, tmp_path):
    landing, warehouse = tmp_path / "landing", str(tmp_path / "warehouse")
    folders = {t: landing / t for t in BASE_TABLES}

    def run():
        return pipeline.run_incremental(spark, str(landing), warehouse, DAY, subfolders="*").collect()[0]

    def costs():
        return pipeline.read_published(spark, warehouse, "project_cost_analysis", None).collect()

    for table, folder in folders.items():
        _land(folder, table, "x1")
    assert run().refreshed
    before = costs()
    assert [r.project_id for r in before] == ["x1"]
    _land(folders["projects"], "projects", "x2", "2024-05-02_23-00-00")
    _land(folders["materials"], "materials", "\\N", "2024-05-02_23-00-00")
    second = run()
    assert (second.files_loaded, second.refreshed) == (2, False)
    assert costs() == before


def test_required_check_raises_on_missing_and_repeated_keys(spark):
    for keys in ([("a",), (None,)], [("a",), ("a",)]):
        report = quality.check(spark.createDataFrame(keys, "k string"), "t", quality.key_rules("k"))
        with pytest.raises(quality.QualityGateError, match="t.k"):
            quality.require(report)
