"""Declarative data-quality rules.

Rules are nested dictionaries, table -> column -> check -> {comparator: bound},
with the checks ``null_check``, ``unique_check``, ``min`` and ``max`` and the
comparators ``equal_to``, ``geq_to`` and ``leq_to``. A suite runs as one
aggregate over the table (plus one map-side-combined count per unique check)
and returns one report row per configured check:

``table_name, column_name, check_name, comparator, bound, observed, passed``

``bound`` and ``observed`` are text so dates and numbers share a report: whole
numbers as plain digits, dates as ``yyyy-MM-dd``. A ``min`` or ``max`` over no
values is observed NULL and compared as 0.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rule suites of the four base tables, as configured for the landing project.
CONTRACTOR_RULES = {
    "contractor_id": {"unique_check": {"equal_to": 0}, "null_check": {"equal_to": 0}},
    "contractor_name": {"null_check": {"equal_to": 0}},
    "contractor_type": {"null_check": {"equal_to": 0}},
    "license_number": {"null_check": {"equal_to": 0}},
    "years_experience": {"null_check": {"equal_to": 0}, "min": {"geq_to": 0}, "max": {"leq_to": 50}},
}
MATERIAL_RULES = {
    "material_id": {"unique_check": {"equal_to": 0}, "null_check": {"equal_to": 0}},
    "material_name": {"null_check": {"equal_to": 0}},
    "material_category": {"null_check": {"equal_to": 0}},
    "unit_price": {"null_check": {"equal_to": 0}, "min": {"geq_to": 0}, "max": {"leq_to": 10000}},
}
PROJECT_RULES = {
    "project_id": {"unique_check": {"equal_to": 0}, "null_check": {"equal_to": 0}},
    "project_name": {"null_check": {"equal_to": 0}},
    "project_type": {"null_check": {"equal_to": 0}},
    "budget": {"null_check": {"equal_to": 0}, "min": {"geq_to": 1000}, "max": {"leq_to": 10000000}},
    "square_feet": {"null_check": {"equal_to": 0}, "min": {"geq_to": 100}, "max": {"leq_to": 100000}},
}
ACTIVITY_RULES = {
    "activity_id": {"unique_check": {"equal_to": 0}, "null_check": {"equal_to": 0}},
    "project_id": {"null_check": {"equal_to": 0}},
    "contractor_id": {"null_check": {"equal_to": 0}},
    "material_id": {"null_check": {"equal_to": 0}},
    "quantity": {"null_check": {"equal_to": 0}, "min": {"geq_to": 1}, "max": {"leq_to": 1000}},
    "hours_worked": {"null_check": {"equal_to": 0}, "min": {"geq_to": 1}, "max": {"leq_to": 24}},
    "cost": {"null_check": {"equal_to": 0}, "min": {"geq_to": 0}, "max": {"leq_to": 100000}},
}
# Report name of each base table's suite (activities file under their landing name).
SUITE_TABLE_NAMES = {"contractors": "contractors", "materials": "materials",
                     "projects": "projects", "activities": "project_activities"}
SUITES = {"contractors": CONTRACTOR_RULES, "materials": MATERIAL_RULES,
          "projects": PROJECT_RULES, "activities": ACTIVITY_RULES}

# Campaign-tag rules and the sales quantity rule, applicable to any table.
UTM_RULES = {
    "utm_source": {"null_check": {"equal_to": 0}},
    "utm_medium": {"null_check": {"equal_to": 0}},
    "utm_campaign": {"null_check": {"equal_to": 0}},
}
SALES_RULES = {"quantity": {"null_check": {"equal_to": 0}, "min": {"geq_to": 0}, "max": {"leq_to": 100}}}


def user_date_rules(as_of: dt.date) -> dict:
    """Users born from 1900 on and at least 13 years (13 x 365 days) old;
    sign-ups from 2020 on and not in the future."""
    return {
        "date_of_birth": {"min": {"geq_to": dt.date(1900, 1, 1)},
                          "max": {"leq_to": as_of - dt.timedelta(days=13 * 365)}},
        "sign_up_date": {"min": {"geq_to": dt.date(2020, 1, 1)}, "max": {"leq_to": as_of}},
    }


REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("column_name", T.StringType()),
    T.StructField("check_name", T.StringType()), T.StructField("comparator", T.StringType()),
    T.StructField("bound", T.StringType()), T.StructField("observed", T.StringType()),
    T.StructField("passed", T.BooleanType()),
])


def _flatten(rules: dict) -> list[tuple[str, str, str, object]]:
    out = []
    for column, checks in rules.items():
        for check, spec in checks.items():
            for comparator, bound in spec.items():
                out.append((column, check, comparator, bound))
    return out


def _text(c: Column) -> Column:
    return c.cast("string")


def _bound_text(bound) -> str:
    return bound.isoformat() if isinstance(bound, dt.date) else str(bound)


def _compare(observed: Column, comparator: str, bound, is_date: bool) -> Column:
    zero = F.lit(dt.date(1970, 1, 1)) if is_date else F.lit(0)
    value = F.coalesce(observed, zero)
    b = F.lit(bound)
    if comparator == "equal_to":
        return value == b
    if comparator == "geq_to":
        return value >= b
    if comparator == "leq_to":
        return value <= b
    raise ValueError(f"unknown comparator {comparator!r}")


def duplicate_count(df: DataFrame, column: str) -> Column:
    """``count(col) - count(distinct col)`` as a scalar subquery.

    Computed as the sum over values of (occurrences - 1): a group-by that
    combines on the map side, so a very frequent value is cheap.
    """
    per_value = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    return per_value.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0))).scalar()


def check(df: DataFrame, table_name: str, rules: dict) -> DataFrame:
    """Run a rule suite over ``df``; one report row per configured check."""
    flat = _flatten(rules)
    types = dict(df.dtypes)
    aggs = []
    for i, (column, check_name, _, _) in enumerate(flat):
        c = F.col(column)
        if check_name == "null_check":
            aggs.append(F.count_if(c.isNull()).alias(f"m{i}"))
        elif check_name == "min":
            aggs.append(F.min(c).alias(f"m{i}"))
        elif check_name == "max":
            aggs.append(F.max(c).alias(f"m{i}"))
        elif check_name == "unique_check":
            aggs.append(F.lit(0).alias(f"m{i}"))
        else:
            raise ValueError(f"unknown check {check_name!r}")
    one = df.agg(*aggs)
    unique_cols = {}
    for i, (column, check_name, _, _) in enumerate(flat):
        if check_name == "unique_check":
            unique_cols[i] = duplicate_count(df, column)
    if unique_cols:
        one = one.select(*[unique_cols.get(i, F.col(f"m{i}")).alias(f"m{i}") for i in range(len(flat))])
    rows = []
    for i, (column, check_name, comparator, bound) in enumerate(flat):
        observed = F.col(f"m{i}")
        is_date = check_name in ("min", "max") and types[column] == "date"
        rows.append(F.struct(
            F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"),
            F.lit(check_name).alias("check_name"), F.lit(comparator).alias("comparator"),
            F.lit(_bound_text(bound)).alias("bound"), _text(observed).alias("observed"),
            _compare(observed, comparator, bound, is_date).alias("passed")))
    return one.select(F.inline(F.array(*rows)))


def key_rules(key: str) -> dict:
    return {key: {"null_check": {"equal_to": 0}, "unique_check": {"equal_to": 0}}}


class QualityGateError(RuntimeError):
    """Raised when a blocking check fails; later steps must not run."""


def require(report: DataFrame) -> DataFrame:
    """Raise :class:`QualityGateError` if any report row failed; else return the report.

    Only the failed rows (at most one per configured check) reach the driver.
    """
    failed = report.where(~F.col("passed")).collect()
    if failed:
        detail = ", ".join(f"{r.table_name}.{r.column_name} {r.check_name} observed {r.observed}"
                           for r in failed)
        raise QualityGateError(f"quality gate failed: {detail}")
    return report


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Row count and NULL count of every column, in one aggregate."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)]
    one = df.agg(*aggs)
    rows = [F.struct(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col("_rows").cast("bigint").alias("row_count"),
                     F.col(f"n{i}").cast("bigint").alias("null_count"))
            for i, c in enumerate(df.columns)]
    return one.select(F.inline(F.array(*rows)))


def uniqueness(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """Non-NULL, distinct and repeated value counts of identifying columns."""
    parts = []
    for column in columns:
        per_value = (df.where(F.col(column).isNotNull()).groupBy(column)
                       .agg(F.count(F.lit(1)).alias("_n")))
        parts.append(per_value.agg(
            F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"),
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("non_null"),
            F.count(F.lit(1)).cast("bigint").alias("distinct_values")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    dup = (F.col("non_null") - F.col("distinct_values")).cast("bigint")
    return out.select("table_name", "column_name", "non_null", "distinct_values",
                      dup.alias("duplicates"), (dup == 0).alias("passed"))


FOREIGN_KEYS = (("project_id", "projects"), ("contractor_id", "contractors"),
                ("material_id", "materials"))


def _unknown_values(fact: DataFrame, column: str, dimension: DataFrame, dim_key: str) -> DataFrame:
    """Distinct non-NULL values of ``fact.column`` with no key in ``dimension``, with counts.

    The fact is reduced to one row per value first, so a hot value does not
    skew the anti join.
    """
    values = (fact.where(F.col(column).isNotNull()).groupBy(column)
                  .agg(F.count(F.lit(1)).alias("_rows")))
    keys = dimension.select(F.col(dim_key).alias(column)).distinct()
    return values.join(keys, column, "left_anti")


def foreign_key_report(activities: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """Per foreign key of the activity table: orphan and NULL row counts."""
    parts = []
    for column, dim in FOREIGN_KEYS:
        orphans = _unknown_values(activities, column, dimensions[dim], column)
        nulls = activities.agg(F.count_if(F.col(column).isNull()).alias("null_rows"))
        parts.append(nulls.select(
            F.lit(column).alias("column_name"), F.lit(dim).alias("dimension"),
            orphans.agg(F.coalesce(F.sum("_rows"), F.lit(0))).scalar().cast("bigint").alias("orphan_rows"),
            F.col("null_rows").cast("bigint").alias("null_rows")))
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.withColumn("passed", F.col("orphan_rows") == 0)


def _flag_unknown(activities: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """Add ``_orphan_<dimension>`` flags by joining each foreign key to its unknown values.

    The unknown-value sets are small in practice; adaptive execution
    broadcasts them once measured, or splits skewed partitions otherwise.
    """
    out = activities
    for column, dim in FOREIGN_KEYS:
        unknown = (_unknown_values(activities, column, dimensions[dim], column)
                   .select(column, F.lit(True).alias(f"_orphan_{dim}")))
        out = out.join(unknown, column, "left")
    return out


def orphan_activities(activities: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """Activities with a non-NULL foreign key that matches no dimension key."""
    flagged = _flag_unknown(activities, dimensions)
    missing = F.filter(F.array(*[F.when(F.coalesce(F.col(f"_orphan_{d}"), F.lit(False)), F.lit(d))
                                 for _, d in FOREIGN_KEYS]), lambda x: x.isNotNull())
    return (flagged.select("activity_id", "project_id", "contractor_id", "material_id", "updated_at",
                           missing.alias("missing"))
                   .where(F.size("missing") > 0))


def activity_rule_failures(activities: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """Every activity row with the list of rules it fails (empty when it passes)."""
    flagged = _flag_unknown(activities, dimensions)

    def outside(c: str, lo: int, hi: int) -> Column:
        return F.col(c).isNull() | (F.col(c) < lo) | (F.col(c) > hi)

    checks = [
        ("null_activity_id", F.col("activity_id").isNull()),
        ("null_project_id", F.col("project_id").isNull()),
        ("null_contractor_id", F.col("contractor_id").isNull()),
        ("null_material_id", F.col("material_id").isNull()),
        ("quantity", outside("quantity", 1, 1000)),
        ("hours_worked", outside("hours_worked", 1, 24)),
        ("cost", outside("cost", 0, 100000)),
        ("orphan_project", F.coalesce(F.col("_orphan_projects"), F.lit(False))),
        ("orphan_contractor", F.coalesce(F.col("_orphan_contractors"), F.lit(False))),
        ("orphan_material", F.coalesce(F.col("_orphan_materials"), F.lit(False))),
    ]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
                       lambda x: x.isNotNull())
    return flagged.select(*activities.columns, reasons.alias("reasons"))


def quarantine_split(activities: DataFrame, dimensions: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """(passing rows, quarantined rows with ``failed_rules`` and ``reasons``)."""
    checked = activity_rule_failures(activities, dimensions)
    passing = checked.where(F.size("reasons") == 0).select(*activities.columns)
    quarantined = checked.where(F.size("reasons") > 0).select(
        *activities.columns, F.size("reasons").cast("bigint").alias("failed_rules"), "reasons")
    return passing, quarantined
