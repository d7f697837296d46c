"""Record versions: conforming raw rows, keep-latest dedup and its variants.

Every base table receives new versions of its records in later batches. The
stored table keeps one row per key: the newest ``updated_at`` (NULL last),
ties broken by the remaining columns in table order, ascending with NULLs last,
text compared by code point. Rows with a NULL key are kept as they are.

Dedup is written as an aggregate, not a window: ``min`` over a struct whose
fields encode the version order. Because ``min`` is associative the result does
not depend on how the input is split into batches. :func:`dedup_latest` brings
all versions of a key to one task, which holds only the best one in memory.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groundwork.functions.dates import ntz_micros
from groundwork.functions.numeric import whole
from groundwork.operators.ordered import sliced, with_weight_before
from groundwork.schemas import AMOUNTS, KEYS, STORED

STILL = 2**31 - 1  # ends the period of a row that still holds


def conform(raw: DataFrame, table: str, extra: list[str] | tuple = ()) -> DataFrame:
    """Raw landing rows -> stored rows: drop provenance, rename ``update_at``,
    round amounts half away from zero, cast to the declared types. Columns in
    ``extra`` are carried along after the stored ones."""
    schema = STORED[table]
    cols = []
    for field in schema.fields:
        source = "update_at" if field.name == "updated_at" and "update_at" in raw.columns else field.name
        c = F.col(source)
        if field.name in AMOUNTS[table]:
            c = whole(c)
        cols.append(c.cast(field.dataType).alias(field.name))
    return raw.select(*cols, *extra)


def _keys(key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def version_order(df: DataFrame, key, ts: str = "updated_at") -> Column:
    """A struct whose ascending order is the version order (newest first).

    It also carries every non-key value (``_t`` is the timestamp, ``_v<i>`` the
    other columns), so the winning row can be rebuilt from it.
    """
    keys = _keys(key)
    parts = [F.col(ts).isNull().alias("_tn"),
             (-ntz_micros(F.col(ts))).alias("_tv"),
             F.col(ts).alias("_t")]
    for i, name in enumerate(c for c in df.columns if c not in keys and c != ts):
        parts.append(F.col(name).isNull().alias(f"_n{i}"))
        parts.append(F.col(name).alias(f"_v{i}"))
    return F.struct(*parts)


def version_sort_columns(df: DataFrame, key, ts: str = "updated_at") -> list[Column]:
    """Sort expressions equivalent to :func:`version_order`, for windows."""
    keys = _keys(key)
    cols = [F.col(ts).desc_nulls_last()]
    cols += [F.col(c).asc_nulls_last() for c in df.columns if c not in keys and c != ts]
    return cols


def dedup_groups(df: DataFrame, key, ts: str = "updated_at") -> DataFrame:
    """First phase of dedup: one row per key with the best version and a row count.

    Rows with a NULL key form one group per distinct content, so their
    repeats are counted rather than collapsed. Works on batch and streaming
    DataFrames (as a stateful streaming aggregation).
    """
    keys = _keys(key)
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    null_row = F.when(any_null, F.struct(*[F.col(c) for c in df.columns]))
    return (df.groupBy(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)],
                       null_row.alias("_null_row"))
              .agg(F.min(version_order(df, keys, ts)).alias("_m"), F.count(F.lit(1)).alias("_n")))


def merge_groups(groups: DataFrame, cumulative_counts: bool = False) -> DataFrame:
    """Combine dedup groups computed over several batches.

    Counts add up across independent batches; with ``cumulative_counts`` each
    row already carries the running count (as emitted by a streaming
    aggregation), so the largest is kept.
    """
    keys = [c for c in groups.columns if c.startswith("_key")] + ["_null_row"]
    count = F.max("_n") if cumulative_counts else F.sum("_n")
    return groups.groupBy(*keys).agg(F.min("_m").alias("_m"), count.alias("_n"))


def _best_values(columns: list[str], keys: list[str], ts: str, best: str = "_m") -> list[Column]:
    """Columns of the winning version from ``_key<i>`` and the order struct ``best``."""
    others = [c for c in columns if c not in keys and c != ts]
    values = []
    for c in columns:
        if c in keys:
            values.append(F.col(f"_key{keys.index(c)}").alias(c))
        elif c == ts:
            values.append(F.col(f"{best}._t").alias(c))
        else:
            values.append(F.col(f"{best}._v{others.index(c)}").alias(c))
    return values


def expand_groups(groups: DataFrame, columns: list[str], key, ts: str = "updated_at") -> DataFrame:
    """Second phase of dedup: the best row per key; NULL-key rows repeated by their count."""
    values = _best_values(columns, _keys(key), ts)
    copies = F.when(F.col("_null_row").isNotNull(), F.col("_n")).otherwise(F.lit(1)).cast("int")
    return groups.select(*values, F.explode(F.sequence(F.lit(1), copies)).alias("_i")).drop("_i")


def dedup_latest(df: DataFrame, key, ts: str = "updated_at") -> DataFrame:
    """Keep the newest version of each key; keep rows with a NULL key unchanged.

    ``key`` is a column name or a list of them. Rows with a NULL key bypass
    the aggregate (a pushed-down ``IS NULL`` scan); the others go through one
    aggregate grouped by the key alone, ``min`` over :func:`version_order`.
    They are shuffled as they are and sorted once afterwards: few rows are
    repeats, so that combining them before the shuffle would only sort, and
    spill, the whole table once more.
    """
    keys = _keys(key)
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    best = (df.where(~any_null).repartition(*keys)
              .groupBy(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)])
              .agg(F.min(version_order(df, keys, ts)).alias("_m")))
    return best.select(*_best_values(df.columns, keys, ts)).unionByName(df.where(any_null))


def dedup_table(raw: DataFrame, table: str) -> DataFrame:
    """Conform raw rows of a base table and keep the latest version per key."""
    return dedup_latest(conform(raw, table), KEYS[table])


def base_rows(raw: DataFrame, table: str) -> DataFrame:
    """Latest version per key with NULL keys removed: the rows joins use."""
    key = KEYS[table]
    return dedup_latest(conform(raw, table).where(F.col(key).isNotNull()), key)


def latest_in_states(raw: DataFrame, table: str, before: dt.datetime) -> DataFrame:
    """The latest version of each record in two states of the data: the key, ``old`` and ``new``.

    ``old`` is the stored row as of the versions stamped before ``before``,
    NULL if there were none; ``new`` is that of all versions. Both come from one
    aggregate, in which every raw row counts for one of two disjoint parts.
    Rows with a NULL key are left out.
    """
    key = KEYS[table]
    rows = conform(raw, table).where(F.col(key).isNotNull())
    order, early = version_order(rows, key), F.coalesce(F.col("updated_at") < F.lit(before), F.lit(False))
    best = (rows.groupBy(F.col(key).alias("_key0"))
                .agg(F.min(F.when(early, order)).alias("_old"), F.min(F.when(~early, order)).alias("_late")))
    both = best.select("_key0", "_old", F.least("_old", "_late").alias("_new"))

    def row(state: str) -> Column:
        return F.when(F.col(state).isNotNull(), F.struct(*_best_values(rows.columns, [key], "updated_at", state)))

    return both.select(F.col("_key0").alias(key), row("_old").alias("old"), row("_new").alias("new"))


def version_periods(rows: DataFrame, table: str) -> DataFrame:
    """Every row that was a key's latest version for some time, from batch ``since`` to before batch ``until``.

    ``rows`` are stored rows with a key and the number ``at`` of the batch that
    brought them. A key has at most one row per batch after the first
    aggregate, so the windows are as short as the list of batches.
    """
    columns, key, so_far = STORED[table].names, KEYS[table], Window.partitionBy("_key0").orderBy("at")
    best = rows.groupBy(F.col(key).alias("_key0"), "at").agg(F.min(version_order(rows.select(*columns), key)).alias("_own"))
    known = best.select("_key0", "at", F.min("_own").over(so_far).alias("_m"))
    new = known.withColumn("_before", F.lag("_m").over(so_far)).where("not (_m <=> _before)")
    return new.select(*_best_values(columns, [key], "updated_at"), F.col("at").alias("since"),
                      F.coalesce(F.lead("at").over(so_far), F.lit(STILL)).alias("until"))


def dedup_drop_all(df: DataFrame, key: str) -> DataFrame:
    """Delete every row of a key that occurs more than once; keep single and NULL keys.

    Written as a left anti join against the repeated keys. The repeated-key
    list comes from a partially aggregated count, so a hot key costs one row
    per map task before the shuffle.
    """
    repeated = (df.where(F.col(key).isNotNull()).groupBy(key).count()
                  .where(F.col("count") > 1).select(key))
    return df.join(repeated, on=key, how="left_anti").select(*df.columns)


def surplus_versions(df: DataFrame, key: str, ts: str = "updated_at",
                     rank_col: str = "version_rank") -> DataFrame:
    """Rows that keep-latest dedup removes, with their rank among the key's versions.

    Exact repeats are first collapsed with their multiplicity (a map-side
    combinable count), ranked per key over distinct versions by the rows
    before them (:func:`groundwork.operators.ordered.with_weight_before`,
    which spreads a key with very many versions over several tasks), then
    expanded back to consecutive ranks.
    """
    columns = df.columns
    distinct = (df.where(F.col(key).isNotNull())
                  .groupBy(*columns).agg(F.count(F.lit(1)).alias("_n")))
    order = version_sort_columns(distinct.select(*columns), key, ts)
    ranked = with_weight_before(sliced(distinct, key, order), key, order, "_n")
    expanded = ranked.withColumn(
        rank_col, F.explode(F.sequence(F.col("_before") + 1, F.col("_before") + F.col("_n"))))
    return expanded.where(F.col(rank_col) > 1).select(*columns, F.col(rank_col).cast("bigint"))

