"""The wide fact in two states of the data against two separate builds of it, and its merges into stored tables."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from groundwork.operators.marts import enrich_states
from groundwork.operators.versions import base_rows, dedup_latest, latest_in_states
from groundwork.plans import pipeline
from groundwork.plans.base import base_tables, enriched_from_base
from groundwork.schemas import BASE_TABLES, KEYS, landing_schema

SPLIT = dt.datetime(2024, 6, 1)


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    """A folder of made-up versions: ids move, appear late or are missing, time stamps repeat or are NULL."""
    r, root = random.Random(7), str(tmp_path_factory.mktemp("states"))
    for t, n in (("activities", 400), ("projects", 25), ("contractors", 12), ("materials", 12)):
        rows = []
        for _ in range(n):
            row = {f.name: None for f in landing_schema(t)}
            row |= {k: r.choice([None, *[f"{k[0]}{i}" for i in range(6)]]) for k in KEYS.values() if k in row}
            row[KEYS[t]] = r.choice([None, *[f"{t[0]}{i}" for i in range(n // 3 if t == "activities" else 6)]])
            row["update_at"] = r.choice([None, *[SPLIT + dt.timedelta(days=d) for d in (-9, -2, 0, 3)]])
            row |= {k: r.choice([None, 1, 2]) for k in ("quantity", "hours_worked") if k in row}
            row |= {k: r.choice([None, "x", "X "]) for k in ("activity_type", "project_name", "contractor_name", "unit") if k in row}
            rows.append(tuple(row.values()))
        spark.createDataFrame(rows, landing_schema(t)).write.parquet(f"{root}/{t}.parquet")
    return root


def test_both_states_equal_two_facts(spark, landed):
    raw = {t: spark.read.parquet(f"{landed}/{t}.parquet") for t in BASE_TABLES}
    got = enrich_states({t: latest_in_states(df, t, SPLIT) for t, df in raw.items()}).collect()
    old = enriched_from_base({t: base_rows(df.where(df.update_at < SPLIT), t) for t, df in raw.items()}).collect()
    new = enriched_from_base({t: base_rows(df, t) for t, df in raw.items()}).collect()
    assert len({x.activity_id for x in got}) == len(got) > len(new) > 0
    assert {x.old for x in got if x.old} == set(old) and len(old) == sum(x.old is not None for x in got) > 0
    assert {x.new for x in got if x.new} == set(new) and len(new) == sum(x.new is not None for x in got)
    assert all(x.activity_id == y.activity_id for x in got for y in (x.old, x.new) if y)
    assert any(x.old and x.new and x.old.project_id != x.new.project_id for x in got)


def test_first_refresh_merges_with_nothing_and_later_ones_refuse_repeated_keys(spark, landed, tmp_path, monkeypatch):
    warehouse = str(tmp_path / "warehouse")
    base = base_tables(spark, landed)
    pipeline.publish_tables(spark, warehouse, base)
    with monkeypatch.context() as m:
        m.setattr(pipeline, "upsert_partial", None)
        m.setattr(pipeline, "upsert", None)
        first = pipeline.refresh_analytics(spark, warehouse, SPLIT.date()).collect()
    assert pipeline.refresh_analytics(spark, warehouse, SPLIT.date()).collect() == first
    pipeline.publish_tables(spark, warehouse, {"contractors": base["contractors"].union(base["contractors"])})
    with pytest.raises(Exception, match="unique|repeats"):
        pipeline.refresh_analytics(spark, warehouse, SPLIT.date())
    assert pipeline.read_published(spark, warehouse, "enriched_activities", None).count() == first[0].row_count


def test_dedup_sorts_rows_only_after_their_shuffle(spark):
    """Sorting a large table before the shuffle too would spill all of it once more."""
    rows = spark.createDataFrame([("a", 1, "old"), ("a", 2, "new"), ("b", 1, "only"), (None, 1, "x"), (None, 1, "x")], "k string, day int, v string")
    latest = dedup_latest(rows.withColumn("updated_at", F.expr("make_timestamp_ntz(2024, 1, day, 0, 0, 0)")).drop("day"), "k")
    keyed = latest.where("k is not null")
    before_shuffle = keyed._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning(k")[1]
    assert "Sort" not in before_shuffle
    assert sorted((r.k or "", r.v) for r in latest.collect()) == [("", "x"), ("", "x"), ("a", "new"), ("b", "only")]
