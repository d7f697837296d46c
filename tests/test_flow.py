"""Sequences of work, delays and spellings against SQL and direct computations."""

from __future__ import annotations

import datetime as dt
import random
from groundwork.operators.forecast import final_cost_forecast
from groundwork.schemas import landing_schema

T0 = dt.datetime(2024, 1, 1)


def _landed(spark, table, rows):
    """Landed rows with the named columns; the others are NULL."""
    schema = landing_schema(table)
    full = [tuple(r.get(f.name) for f in schema.fields) + (r["landed_at"],) for r in rows]
    return spark.createDataFrame(full, schema.add("landed_at", "timestamp_ntz"))


def test_final_cost_adds_what_completed_projects_had_to_come(spark):
    # Made-up projects of 100 planned days: completed ones cost 10 on day 5 and 30 on day 65.
    day, as_of = dt.date(2024, 1, 1), dt.date(2024, 2, 20)
    plan = (day, day + dt.timedelta(days=100), 200)
    old = (dt.date(2023, 1, 1), dt.date(2023, 4, 11), 200)
    projects = [(f"d{k}", "D", " completed", *old) for k in range(40)] + [
        ("new", "N", "In Progress", *plan), ("idle", "I", None, *plan), ("late", "L", "on hold", *old), ("gone", "G", "CANCELLED", *plan),
        ("undated", "U", "Planning", None, None, 0)]
    work = [(f"d{k}", dt.datetime(2023, 1, 1) + dt.timedelta(days=d), c) for k in range(40) for d, c in ((5, 10), (65, 30))]
    work += [("new", dt.datetime(2024, 1, 3), 7), ("late", dt.datetime(2023, 2, 1), 9), ("undated", None, 3)]
    got = {r.project_id: r for r in final_cost_forecast(
        spark.createDataFrame(work, "project_id string, activity_date timestamp_ntz, cost long"),
        spark.createDataFrame(projects, "project_id string, project_name string, project_status string, start_date date, "
                                        "estimated_completion date, budget long"), as_of).collect()}
    assert {k: (r.cost_so_far, r.planned_time_percentage, r.forecast_cost) for k, r in got.items()} == {
        "new": (7, 50, 37), "idle": (0, 50, 30), "late": (9, 200, 9), "undated": (3, None, None)}
    assert (got["new"].mean_error, got["new"].mean_error_unchanged) == (0, 30)
