"""CSV export round trip and the quarantine split."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import time
from collections import Counter

from pyspark.sql import functions as F

import pytest

from groundwork.plans import exports, quality
from groundwork.schemas import BASE_TABLES, landing_schema
from groundwork.session import fresh_subdir
from groundwork.sources.tables import read_table
from tests.conftest import data_root


def test_export_round_trip_is_exact(spark):
    root = os.path.join(data_root(), "odd")
    report = {r.table_name: r for r in exports.csv_export(spark, root).collect()}
    assert set(report) == set(BASE_TABLES)
    for t in BASE_TABLES:
        cols = [f.name for f in landing_schema(t).fields]
        want = (read_table(spark, root, t).where(F.to_date("update_at") == F.lit(exports.EXPORT_DAY))
                .select(*cols).collect())
        got = exports.read_export(spark, report[t].path, t).collect()
        assert report[t].row_count == len(want)
        assert report[t].path.endswith(f"{t}_2024-03-15_23-00-00.csv")
        assert Counter(map(tuple, got)) == Counter(map(tuple, want))


def test_quarantine_split_is_a_partition(spark):
    root = os.path.join(data_root(), "odd")
    work = fresh_subdir(spark, "quarantine")
    passing, quarantined = work + "/passing", work + "/quarantine"
    quality.write_quarantine(spark, root, passing, quarantined)
    p = spark.read.parquet(passing)
    q = spark.read.parquet(quarantined)
    from groundwork.plans.base import dedup_latest_activities
    total = dedup_latest_activities(spark, root).count()
    assert p.count() + q.count() == total
    assert q.where(F.size("reasons") == 0).count() == 0
    assert p.where(F.col("activity_id").isNull() | F.col("cost").isNull()).count() == 0
    assert q.where(F.col("failed_rules") != F.size("reasons")).count() == 0
    assert all(isinstance(v, decimal.Decimal) for v in [r.cost for r in p.limit(5).collect()])


def test_stream_loads_files_with_an_old_date(spark, tmp_path):
    # Made-up activity lines; the second file was copied with a modification time of last year.
    from groundwork.schemas import landing_schema
    from groundwork.streaming.landing import append_new_files
    columns = [f.name for f in landing_schema("activities").fields]
    for name, age in (("new", 0), ("old", 400)):
        path = tmp_path / "in" / f"activities_{name}.csv"
        path.parent.mkdir(exist_ok=True)
        path.write_text(",".join(columns) + "\n" + ",".join([name] + [""] * (len(columns) - 1)) + "\n")
        stamp = time.time() - age * 86400
        os.utime(path, (stamp, stamp))
        append_new_files(spark, str(tmp_path / "in"), "activities", str(tmp_path / "out"), str(tmp_path / "state"))
    got = {r.activity_id for r in spark.read.parquet(str(tmp_path / "out")).collect()}
    assert got == {"new", "old"}
