"""Sketches, quantiles, regression and components checked against brute force."""

from __future__ import annotations

import math
import os

import numpy as np
from pyspark.sql import functions as F

from groundwork.operators import insights as insights_ops
from groundwork.plans import base
from tests.conftest import data_root


def _fact(spark, folder):
    root = os.path.join(data_root(), folder)
    return root, base.enriched_activities(spark, root).toPandas()


def _numpy_outliers(e, threshold=3.0, min_rows=10):
    e = e.dropna(subset=["activity_type", "cost", "quantity", "hours_worked"])
    want = {}
    for _, g in e.groupby("activity_type"):
        x = np.column_stack([np.ones(len(g)), g["quantity"].astype(float), g["hours_worked"].astype(float)])
        y = g["cost"].astype(float).to_numpy()
        if len(g) < min_rows or np.linalg.matrix_rank(x) < 3:
            continue
        coef, *_ = np.linalg.lstsq(x, y, rcond=None)
        resid = y - x @ coef
        sd = math.sqrt(resid @ resid / (len(g) - 3))
        if sd == 0:
            continue
        for aid, z in zip(g["activity_id"], resid / sd):
            if abs(z) > threshold:
                want[aid] = z
    return want


def test_cost_outliers_find_planted_rows(spark):
    # Made-up activities: cost follows 10 + 2 * quantity + 5 * hours with small
    # noise; a1 and b7 are planted far off, type "few" has too few rows, one
    # row lacks a cost and one a type.
    rng = np.random.default_rng(7)
    rows = []
    for t in ("a", "b"):
        for i in range(60):
            q, h = int(rng.integers(1, 100)), int(rng.integers(1, 24))
            cost = 10 + 2 * q + 5 * h + float(rng.normal(0, 3))
            rows.append((f"{t}{i}", t, q, h, round(cost)))
    rows[1] = ("a1", "a", 50, 8, 5000)
    rows[67] = ("b7", "b", 3, 2, 0)
    rows += [("f1", "few", 1, 1, 9999), ("f2", "few", 2, 2, 1), ("n1", "a", 5, 5, None), ("n2", None, 5, 5, 99999)]
    df = spark.createDataFrame(
        rows, "activity_id string, activity_type string, quantity bigint, hours_worked bigint, cost bigint"
    ).withColumn("cost", F.col("cost").cast("decimal(38,0)")).withColumn("project_id", F.lit("p")) \
     .withColumn("contractor_id", F.lit("c"))
    got = {r.activity_id: r.z_score for r in insights_ops.cost_outliers(df).collect()}
    assert {"a1", "b7"} <= set(got)
    want = _numpy_outliers(df.toPandas())
    assert set(got) == set(want)


def test_components_join_a_chain(spark):
    from groundwork.operators.insights import contractor_components
    # A path c0 - p0 - c1 - p1 - ... - c9 needs label propagation along the chain.
    rows = [(f"c{i}", f"p{i}") for i in range(9)] + [(f"c{i + 1}", f"p{i}") for i in range(9)]
    rows += [("z1", "q1"), ("z2", "q1"), ("y", "q9")]
    df = spark.createDataFrame(rows, "contractor_id string, project_id string")
    got = {r.contractor_id: (r.component_id, r.component_contractors, r.component_projects)
           for r in contractor_components(df).collect()}
    assert got["c9"] == ("c0", 10, 9)
    assert got["z2"] == ("z1", 2, 1)
    assert got["y"] == ("y", 1, 1)


def test_long_chain_with_falling_ids_is_one_component(spark):
    n = 200
    rows = [(f"c{n - i + d:04d}", f"p{i:04d}") for i in range(n - 1) for d in (0, -1)]
    rounds: list[int] = []
    got = insights_ops.contractor_components(
        spark.createDataFrame(rows, "contractor_id string, project_id string"), rounds).collect()
    assert {r.component_id for r in got} == {"c0001"}
    assert len(got) == n
    assert len(rounds) <= 14


def test_reach_of_many_small_contractors_keeps_the_bound(spark):
    rows = spark.range(0, 3000).selectExpr(
        "id as contractor_id", "explode(sequence(0, 4 + id % 16)) as k").selectExpr(
        "cast(contractor_id as string) contractor_id", "concat(contractor_id, '-', k) project_id", "cast(k as string) material_id")
    got = insights_ops.contractor_reach(rows).collect()
    assert len(got) == 3000
    for r in got:
        exact = 5 + int(r.contractor_id) % 16
        assert abs(r.approx_projects - exact) <= 0.05 * exact
        assert abs(r.approx_materials - exact) <= 0.05 * exact
