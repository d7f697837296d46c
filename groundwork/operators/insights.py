"""Screening statistics over the wide fact: sketches, quantiles, a cost model
and contractor networks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundwork.operators.graph import connected_components
from groundwork.schemas import WHOLE
from groundwork.session import shared_dir


def contractor_reach(enriched: DataFrame, log_buckets: int = 14) -> DataFrame:
    """Approximate distinct projects and materials per contractor (HyperLogLog).

    Sketches merge on the map side, so the cost does not grow with how many
    rows a contractor has. They hold small counts exactly and stay small for
    them; ``log_buckets`` sets the buckets of a full sketch as a power of two
    (14: a standard error of 0.8 %).
    """
    def reach(c: str) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(c, log_buckets)).cast("double")
    return enriched.groupBy("contractor_id").agg(
        reach("project_id").alias("approx_projects"), reach("material_id").alias("approx_materials"))


def cost_percentiles(enriched: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of cost per activity type.

    Quantile sketches with rank error about ``1 / accuracy`` of the group size;
    each returned value is one of the group's costs.
    """
    q = F.percentile_approx("cost", [0.5, 0.9], accuracy)
    return (enriched.where(F.col("cost").isNotNull())
                    .groupBy("activity_type")
                    .agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("_q"))
                    .select("activity_type", "n", F.col("_q")[0].cast(WHOLE).alias("p50"),
                            F.col("_q")[1].cast(WHOLE).alias("p90")))


def _exact_sum(c: Column) -> Column:
    return F.sum(c.cast("decimal(38,0)"))


def cost_model(enriched: DataFrame, min_rows: int = 3) -> DataFrame:
    """Ordinary least squares per activity type: cost ~ 1 + quantity + hours_worked.

    The fit needs only sufficient statistics, summed exactly as decimals in a
    single map-side-combined aggregate. Centred cross products are formed
    exactly as ``n * sum(xy) - sum(x) * sum(y)`` before switching to doubles,
    which avoids the cancellation of naive one-pass variance formulas. Types
    with fewer than ``min_rows`` rows or collinear regressors get no row.
    """
    return _fit(enriched, min_rows).select("activity_type", "rows_used", "intercept",
                                           "coef_quantity", "coef_hours", "r2")


def _fit(enriched: DataFrame, min_rows: int) -> DataFrame:
    """The fit of :func:`cost_model` plus ``residual_sd``, the residual
    standard deviation (``n - 3`` degrees of freedom; NULL for three rows)."""
    q, h, y = F.col("quantity"), F.col("hours_worked"), F.col("cost")
    rows = enriched.where(F.col("activity_type").isNotNull() & q.isNotNull() & h.isNotNull()
                          & y.isNotNull())
    s = rows.groupBy("activity_type").agg(
        F.count(F.lit(1)).alias("n"),
        _exact_sum(q).alias("sq"), _exact_sum(h).alias("sh"), _exact_sum(y).alias("sy"),
        _exact_sum(q * q).alias("sqq"), _exact_sum(h * h).alias("shh"), _exact_sum(q * h).alias("sqh"),
        _exact_sum(q * y).alias("sqy"), _exact_sum(h * y).alias("shy"), _exact_sum(y * y).alias("syy"))

    def centred(a: str, b: str, ab: str) -> Column:
        n = F.col("n").cast("decimal(38,0)")
        return (n * F.col(ab) - F.col(a) * F.col(b)).cast("double")

    c = s.select(
        "activity_type", "n", F.col("sq").cast("double").alias("sq"),
        F.col("sh").cast("double").alias("sh"), F.col("sy").cast("double").alias("sy"),
        centred("sq", "sq", "sqq").alias("cqq"), centred("sh", "sh", "shh").alias("chh"),
        centred("sq", "sh", "sqh").alias("cqh"), centred("sq", "sy", "sqy").alias("cqy"),
        centred("sh", "sy", "shy").alias("chy"), centred("sy", "sy", "syy").alias("cyy"))
    det = F.col("cqq") * F.col("chh") - F.col("cqh") * F.col("cqh")
    full_rank = (F.col("cqq") > 0) & (F.col("chh") > 0) & (det > F.lit(1e-9) * F.col("cqq") * F.col("chh"))
    bq = (F.col("cqy") * F.col("chh") - F.col("chy") * F.col("cqh")) / det
    bh = (F.col("chy") * F.col("cqq") - F.col("cqy") * F.col("cqh")) / det
    fit = c.where((F.col("n") >= min_rows) & full_rank).select(
        "activity_type", "n", "sq", "sh", "sy", "cqy", "chy", "cyy",
        bq.alias("coef_quantity"), bh.alias("coef_hours"))
    intercept = (F.col("sy") - F.col("coef_quantity") * F.col("sq") - F.col("coef_hours") * F.col("sh")) / F.col("n")
    explained = F.col("coef_quantity") * F.col("cqy") + F.col("coef_hours") * F.col("chy")
    r2 = F.when(F.col("cyy") > 0, explained / F.col("cyy"))
    # Residual sum of squares is (cyy - explained) / n in these n-scaled units.
    sse = F.greatest(F.col("cyy") - explained, F.lit(0.0)) / F.col("n")
    residual_sd = F.when(F.col("n") > 3, F.sqrt(sse / (F.col("n") - 3)))
    return fit.select("activity_type", F.col("n").cast("bigint").alias("rows_used"),
                      intercept.alias("intercept"), "coef_quantity", "coef_hours", r2.alias("r2"),
                      residual_sd.alias("residual_sd"))


def cost_outliers(enriched: DataFrame, threshold: float = 3.0, min_rows: int = 4) -> DataFrame:
    """Activities whose reported cost is far from what their type's cost model expects.

    Each activity type gets the least-squares fit of :func:`cost_model`
    (one aggregate); every activity with a quantity, hours and cost is then
    scored against its type's fit, joined on the type (one row per type, so
    adaptive execution broadcasts it once measured). Flagged are rows whose
    residual exceeds ``threshold`` residual standard deviations. Types with
    fewer than ``min_rows`` rows, collinear regressors or a perfect fit are
    not scored.
    """
    fit = _fit(enriched, min_rows).where(F.col("residual_sd") > 0)
    rows = enriched.where(F.col("quantity").isNotNull() & F.col("hours_worked").isNotNull()
                          & F.col("cost").isNotNull())
    scored = rows.join(fit, "activity_type")
    expected = (F.col("intercept") + F.col("coef_quantity") * F.col("quantity").cast("double")
                + F.col("coef_hours") * F.col("hours_worked").cast("double"))
    residual = F.col("cost").cast("double") - F.col("expected_cost")
    out = (scored.withColumn("expected_cost", expected)
                 .withColumn("residual", residual)
                 .withColumn("z_score", F.col("residual") / F.col("residual_sd")))
    return out.where(F.abs(F.col("z_score")) > F.lit(threshold)).select(
        "activity_id", "activity_type", "project_id", "contractor_id", "quantity", "hours_worked",
        "cost", "expected_cost", "residual", "z_score")


def contractor_components(enriched: DataFrame, rounds: list[int] | None = None) -> DataFrame:
    """Connected components of the contractor-project graph, labelled by the
    smallest contractor id in each.

    Each project links its contractors to the smallest of them, so a project
    with many contractors adds one edge per contractor and no pairs.
    ``rounds`` is passed on to :func:`connected_components`.
    """
    shared_dir(enriched.sparkSession)
    edges = (enriched.where(F.col("contractor_id").isNotNull() & F.col("project_id").isNotNull())
                     .select(F.col("contractor_id").alias("c"), F.col("project_id").alias("p"))
                     .distinct().checkpoint())
    first = edges.groupBy("p").agg(F.min("c").alias("first"))
    labels = connected_components(edges.join(first, "p").select("c", "first").distinct(), rounds)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_contractors"))
    proj_sizes = (first.join(labels, F.col("first") == F.col("node"))
                       .groupBy("component").agg(F.count(F.lit(1)).alias("component_projects")))
    return (labels.join(sizes, "component").join(proj_sizes, "component")
                  .select(F.col("node").alias("contractor_id"), F.col("component").alias("component_id"),
                          "component_contractors", "component_projects"))
