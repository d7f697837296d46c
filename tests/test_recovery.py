"""Rebuilding and correcting a warehouse, restated months and the workload forecast."""

from __future__ import annotations

import datetime as dt

import pytest

from groundwork.operators.forecast import workload_forecast
from groundwork.schemas import STORED

AS_OF = dt.date(2024, 12, 31)
HEADERS = {"activities": ("a1", "p1", "c1", "m1", "Wiring", "2", "2024-11-12", "3", "10"),
           "projects": ("p1", "Mill", "Industrial", "Planning", "2024-01-01", "2025-01-01", "100", "10", "x", "y", "z"),
           "contractors": ("c1", "Reed", "Electrical", "l", "A", "3", "1", "e", "a", "2020-01-01"),
           "materials": ("m1", "Wire", "Electrical", "5", "m")}


def _land(root, table, day, *rows):
    """Write made-up records as one landing file; each row gives changed fields by position and its time stamp."""
    lines = [",".join(f.name for f in STORED[table].fields)]
    for changes, stamp in rows:
        lines.append(",".join([*[changes.get(i, v) for i, v in enumerate(HEADERS[table])], stamp]))
    path = root / "agent" / f"{table}_{day}_23-00-00.csv"
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(lines) + "\n")
    return path


def _dimensions(root):
    for table in ("projects", "contractors", "materials"):
        _land(root, table, "2024-11-01", ({}, "2024-11-01 10:00:00"))


def test_forecast_follows_shares_and_beats_repeating_a_noisy_quarter(spark):
    # Made-up hours: two contractors whose quarters alternate around steady means of 100 and 300.
    rows = []
    for q in range(12):
        day, swing = dt.datetime(2022 + q // 4, q % 4 * 3 + 2, 1), 40 if q % 2 else -40
        rows += [("a", "A", day, 100 + swing), ("b", "B", day, 300 - swing), ("c", None, day, None)]
    rows += [("late", "L", dt.datetime(2025, 1, 1), 5), ("a", "A", None, 7)]
    got = {r.contractor_id: r for r in workload_forecast(
        spark.createDataFrame(rows, "contractor_id string, contractor_name string, activity_date timestamp_ntz, hours_worked long"),
        AS_OF).collect()}
    assert set(got) == {"a", "b", "c"} and got["a"].quarter_start == dt.date(2025, 1, 1)
    weights = [0.8 ** (12 - q) for q in range(12)]
    share = sum(w * (140 if q % 2 else 60) for q, w in enumerate(weights)) / (400 * sum(weights))
    assert got["a"].forecast_hours == round(400 * share) and got["a"].last_quarter_hours == 140
    assert got["c"].forecast_hours == 0 and got["c"].mean_error == 0
    assert all(got[c].mean_error < got[c].mean_error_repeating == 80 for c in "ab")
