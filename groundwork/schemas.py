"""Declared table layouts.

Raw landing rows carry the file's columns (the last spelled ``update_at``)
plus ``source_file`` and ``landed_at``. Stored base tables keep the file's
columns, rename ``update_at`` to ``updated_at`` and keep whole-number amounts.
"""

from __future__ import annotations

from pyspark.sql import types as T

WHOLE = T.DecimalType(38, 0)
TS = T.TimestampNTZType()

BASE_TABLES = ("activities", "projects", "contractors", "materials")

# Primary key of each base table.
KEYS = {
    "activities": "activity_id",
    "projects": "project_id",
    "contractors": "contractor_id",
    "materials": "material_id",
}

# Columns holding money that are stored as whole numbers (half away from zero).
AMOUNTS = {
    "activities": ("cost",),
    "projects": ("budget",),
    "contractors": (),
    "materials": ("unit_price",),
}


def _struct(fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


STORED = {
    "activities": _struct([
        ("activity_id", T.StringType()), ("project_id", T.StringType()),
        ("contractor_id", T.StringType()), ("material_id", T.StringType()),
        ("activity_type", T.StringType()), ("quantity", T.LongType()),
        ("activity_date", TS), ("hours_worked", T.LongType()),
        ("cost", WHOLE), ("updated_at", TS),
    ]),
    "projects": _struct([
        ("project_id", T.StringType()), ("project_name", T.StringType()),
        ("project_type", T.StringType()), ("project_status", T.StringType()),
        ("start_date", T.DateType()), ("estimated_completion", T.DateType()),
        ("budget", WHOLE), ("square_feet", T.LongType()),
        ("location", T.StringType()), ("client_name", T.StringType()),
        ("architect", T.StringType()), ("updated_at", TS),
    ]),
    "contractors": _struct([
        ("contractor_id", T.StringType()), ("contractor_name", T.StringType()),
        ("contractor_type", T.StringType()), ("license_number", T.StringType()),
        ("license_type", T.StringType()), ("years_experience", T.LongType()),
        ("phone", T.StringType()), ("email", T.StringType()),
        ("address", T.StringType()), ("registration_date", T.DateType()),
        ("updated_at", TS),
    ]),
    "materials": _struct([
        ("material_id", T.StringType()), ("material_name", T.StringType()),
        ("material_category", T.StringType()), ("unit_price", WHOLE),
        ("unit", T.StringType()), ("updated_at", TS),
    ]),
}


def landing_schema(table: str) -> T.StructType:
    """Columns of a landed CSV file in file order; the last is ``update_at``.

    Amount columns are read as decimals with fractions so that values such as
    12.50 load and are rounded afterwards.
    """
    fields = []
    for field in STORED[table].fields:
        name = "update_at" if field.name == "updated_at" else field.name
        dtype = T.DecimalType(38, 18) if field.name in AMOUNTS[table] else field.dataType
        fields.append(T.StructField(name, dtype, True))
    return T.StructType(fields)


def stored_columns(table: str) -> list[str]:
    return [f.name for f in STORED[table].fields]


ENRICHED = _struct([
    ("activity_id", T.StringType()), ("project_id", T.StringType()),
    ("project_name", T.StringType()), ("project_type", T.StringType()),
    ("project_status", T.StringType()), ("contractor_id", T.StringType()),
    ("contractor_name", T.StringType()), ("contractor_type", T.StringType()),
    ("material_id", T.StringType()), ("material_name", T.StringType()),
    ("material_category", T.StringType()), ("activity_type", T.StringType()),
    ("quantity", T.LongType()), ("unit_price", WHOLE), ("unit", T.StringType()),
    ("activity_date", TS), ("hours_worked", T.LongType()), ("cost", WHOLE),
    ("total_material_cost", WHOLE), ("labor_cost", WHOLE),
    ("project_budget", WHOLE), ("project_location", T.StringType()),
    ("client_name", T.StringType()), ("architect", T.StringType()),
])

# Columns of the wide fact that a merge leaves as stored for matched rows.
ENRICHED_PRESERVED = ("project_id", "contractor_id", "material_id")

PROJECT_COST = _struct([
    ("project_id", T.StringType()), ("project_name", T.StringType()),
    ("project_type", T.StringType()), ("project_status", T.StringType()),
    ("total_activities", WHOLE), ("total_material_cost", WHOLE),
    ("total_labor_cost", WHOLE), ("total_cost", WHOLE), ("project_budget", WHOLE),
    ("budget_utilization_percentage", WHOLE), ("cost_per_sqft", WHOLE),
    ("avg_activity_cost", WHOLE), ("project_start_date", T.DateType()),
    ("estimated_completion", T.DateType()), ("location", T.StringType()),
    ("client_name", T.StringType()),
])

CONTRACTOR_PERFORMANCE = _struct([
    ("contractor_id", T.StringType()), ("contractor_name", T.StringType()),
    ("contractor_type", T.StringType()), ("total_projects", WHOLE),
    ("total_activities", WHOLE), ("total_hours_worked", WHOLE), ("total_cost", WHOLE),
    ("avg_cost_per_hour", WHOLE), ("avg_activity_cost", WHOLE),
    ("projects_completed", WHOLE), ("projects_in_progress", WHOLE),
    ("completion_rate_percentage", WHOLE), ("years_experience", WHOLE),
    ("license_type", T.StringType()), ("registration_date", T.DateType()),
])

MATERIAL_USAGE = _struct([
    ("material_id", T.StringType()), ("material_name", T.StringType()),
    ("material_category", T.StringType()), ("total_quantity_used", WHOLE),
    ("total_cost", WHOLE), ("avg_unit_price", WHOLE), ("total_projects_used", WHOLE),
    ("total_activities_used", WHOLE), ("usage_frequency_percentage", WHOLE),
    ("most_used_in_activity_type", T.StringType()), ("avg_quantity_per_activity", WHOLE),
    ("unit", T.StringType()),
])

PROJECT_TIMELINE = _struct([
    ("project_id", T.StringType()), ("project_name", T.StringType()),
    ("project_type", T.StringType()), ("project_status", T.StringType()),
    ("start_date", T.DateType()), ("estimated_completion", T.DateType()),
    ("actual_completion_date", T.DateType()), ("project_duration_days", T.LongType()),
    ("estimated_duration_days", T.LongType()), ("timeline_variance_days", T.LongType()),
    ("timeline_variance_percentage", WHOLE), ("activities_completed", T.LongType()),
    ("total_activities", T.LongType()), ("completion_percentage", WHOLE),
    ("avg_activities_per_day", WHOLE), ("last_activity_date", T.DateType()),
    ("location", T.StringType()), ("client_name", T.StringType()),
])

# Analytics tables: name -> (schema, key).
MARTS = {
    "project_cost_analysis": (PROJECT_COST, "project_id"),
    "contractor_performance": (CONTRACTOR_PERFORMANCE, "contractor_id"),
    "material_usage_analysis": (MATERIAL_USAGE, "material_id"),
    "project_timeline_analysis": (PROJECT_TIMELINE, "project_id"),
}
