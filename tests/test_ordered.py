"""Windows within a key that split a hot key over several slices, against plain windows.

The rows are made up for the test: one key holds most of them, so with a few
shuffle partitions it is cut into several slices, and the slice boundaries
must not change previous/next rows or ranks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F
from groundwork.operators.versions import surplus_versions, version_sort_columns

T0 = dt.datetime(2024, 1, 1)


def _versions(spark):
    rows = []
    for i in range(600):
        rows.append(("hot", T0 + dt.timedelta(hours=i), i % 7, None if i % 11 == 0 else f"p{i % 3}"))
    for k in range(40):
        for i in range(k % 4 + 1):
            rows.append((f"k{k:02d}", T0 + dt.timedelta(days=i), k + i, f"p{k}"))
    return spark.createDataFrame(rows, "k string, ts timestamp_ntz, v int, p string")


def test_surplus_ranks_match_row_number(spark):
    # Ties on the timestamp, NULL timestamps, exact repeats and a NULL key.
    rows = []
    for i in range(500):
        ts = None if i % 50 == 0 else T0 + dt.timedelta(hours=i // 3)
        rows.append(("hot", ts, i % 5))
        if i % 40 == 0:
            rows.append(("hot", ts, i % 5))
    rows += [("a", T0, 1), ("a", T0, 1), ("a", None, 2), ("b", T0, 3), (None, T0, 4), (None, T0, 4)]
    df = spark.createDataFrame(rows, "k string, updated_at timestamp_ntz, v int")
    got = surplus_versions(df, "k")
    order = version_sort_columns(df, "k")
    ranked = df.where(F.col("k").isNotNull()).withColumn(
        "version_rank", F.row_number().over(Window.partitionBy("k").orderBy(*order)).cast("bigint"))
    want = ranked.where(F.col("version_rank") > 1)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    assert got.count() == len(rows) - 2 - 3


def test_change_audit_with_hot_activity_matches_plain_lag(spark):
    from groundwork.operators.history import change_audit
    # Made-up versions: activity "a-hot" is re-sent 400 times, others a few times;
    # some measures are NULL.
    rows = []
    for i in range(400):
        rows.append(("a-hot", T0 + dt.timedelta(hours=i), None if i % 9 == 0 else i % 13, i % 5,
                     i % 4, f"p{i // 50}"))
    for k in range(30):
        for i in range(k % 3 + 1):
            rows.append((f"a{k:02d}", T0 + dt.timedelta(days=i), k * i, i, k, "p0"))
    df = spark.createDataFrame(
        rows, "activity_id string, updated_at timestamp_ntz, cost int, hours_worked int, "
              "quantity int, project_id string"
    ).withColumn("cost", F.col("cost").cast("decimal(38,0)"))
    got = change_audit(df)
    w = Window.partitionBy("activity_id").orderBy("updated_at")
    prev = {c: F.lag(c).over(w) for c in ("updated_at", "cost", "hours_worked", "quantity", "project_id")}
    want = df.select(
        "activity_id", "updated_at", prev["updated_at"].alias("previous_updated_at"),
        (F.col("cost") - prev["cost"]).cast("decimal(38,0)").alias("cost_change"),
        (F.col("hours_worked") - prev["hours_worked"]).cast("bigint").alias("hours_change"),
        (F.col("quantity") - prev["quantity"]).cast("bigint").alias("quantity_change"),
        (~F.col("project_id").eqNullSafe(prev["project_id"])).alias("project_changed"),
    ).where(F.col("previous_updated_at").isNotNull())
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_status_periods_with_hot_project_match_brute_force(spark):
    from groundwork.operators.history import status_periods
    # Made-up project versions: "hot" changes status in runs of uneven length.
    statuses = ["Planning", "In Progress", None, "On Hold", "Completed"]
    rows = [("hot", T0 + dt.timedelta(hours=i), statuses[(i // 7 + i // 31) % 5]) for i in range(500)]
    rows += [(f"q{k}", T0 + dt.timedelta(days=i), statuses[(k + i) % 2]) for k in range(20) for i in range(3)]
    df = spark.createDataFrame(rows, "project_id string, updated_at timestamp_ntz, project_status string")
    got = sorted(map(tuple, status_periods(df).collect()), key=str)
    want = []
    by_key = {}
    for k, ts, st in rows:
        by_key.setdefault(k, []).append((ts, st))
    for k, versions in by_key.items():
        versions.sort()
        starts = [(ts, st) for j, (ts, st) in enumerate(versions) if j == 0 or versions[j - 1][1] != st]
        for j, (ts, st) in enumerate(starts):
            want.append((k, st, ts, starts[j + 1][0] if j + 1 < len(starts) else None))
    assert got == sorted(want, key=str)
