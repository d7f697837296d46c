"""Benchmark passages in documents, found by winnowed fingerprints and checked word by word."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words per gram. A window of ten words has six grams, of which the smallest hash
# is kept, so two texts that share ten words keep the same one.
GRAM = 5
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text: str) -> Column:
    """Lower-cased runs of ASCII letters, digits and all other characters beyond ASCII."""
    return F.expr(rf"""array_remove(split(translate(coalesce({text}, ''), '{UPPER}', '{LOWER}'),
        '[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+'), '')""")


def _gram_hashes(words: str, n: int) -> str:
    """For each word the hash of the n-gram that it starts; the last n - 1 are of no use."""
    rest = "".join(f", get({words}, i + {k})" for k in range(1, n))
    return f"transform({words}, (w, i) -> xxhash64({n}, w{rest}))"


def _with(array: str, name: str, made: str) -> str:
    """``made`` of an array under a name of its own, which spares a lookup in the row for each element."""
    return f"aggregate(array({array}), cast(array() as array<bigint>), (none_{name}, {name}) -> {made})"


def _winnowed(words: str, window: int) -> str:
    """The smallest of each group of successive gram hashes that ``window`` words have, without repeats."""
    rest = "".join(f", get(h, i + {k})" for k in range(1, window - GRAM + 1))
    least = f"transform(h, (g, i) -> least(g{rest}))" if rest else "h"
    return _with(words, "a", _with(_gram_hashes("a", GRAM), "h", f"""array_distinct(
        slice({least}, 1, greatest(size(h) - {window - 1}, 0)))"""))


def _grams(words: str, n: int) -> str:
    """The hashes of all n-grams."""
    return _with(words, "a", f"slice({_gram_hashes('a', n)}, 1, greatest(size(a) - {n - 1}, 0))")


def overlap(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Find words of documents that stand in a passage shared with a benchmark item.

    ``docs`` has ``doc_id, text``, ``benchmark`` has ``item_id, text``. A
    passage is ``window`` words in a row, or a whole item of fewer words.
    Returns for every row of ``docs``: ``doc_id, n_words, n_hit`` (words inside
    a shared passage), ``n_items``, ``items_sha256`` (SHA-256 of the sorted
    item ids, joined by commas) and ``contaminated``.

    Both sides keep few fingerprints of their texts; documents and items that
    share one are then compared passage by passage, so every shared passage
    is found and nothing else. Only fingerprints are joined. Items shorter than
    a window are looked up by all their words, for each length that occurs.

    NULL texts have no words and NULL or blank items no passages. Items with a
    NULL id mark words but are not counted; a repeated id counts once. Rows
    that repeat a document are each reported alike.
    """
    items = benchmark.select("item_id", _words("text").alias("words")).where("size(words) > 0").select(
        "item_id", "words", F.least(F.size("words"), F.lit(window)).alias("span"))
    short = sorted(r.span for r in items.where(F.col("span") < window).select("span").distinct().collect())

    def prints(rows: DataFrame, key: str, lengths: list[int], own: bool) -> DataFrame:
        """One row per fingerprint: those of full windows, and all grams of the short items' lengths."""
        parts = [F.expr(_winnowed("words", window))]
        for n in lengths:
            grams = F.expr(_grams("words", n))
            parts.append(F.when(F.col("span") == n, grams).otherwise(F.array().cast("array<bigint>")) if own else grams)
        return rows.select(key, F.explode(F.concat(*parts)).alias("print"))

    # The passages of an item, each as one text.
    passages = items.select(F.xxhash64("item_id", "words").alias("item"), "item_id", "span", F.expr(
        "transform(sequence(1, size(words) - span + 1), i -> array_join(slice(words, i, span), ' '))").alias("passages"))
    passages = passages.dropDuplicates(["item"])
    item_prints = prints(items.select(F.xxhash64("item_id", "words").alias("item"), "words", "span"),
                         "item", short, own=True).distinct()
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    doc_prints = prints(keyed.select("key", _words("text").alias("words")), "key", short, own=False)
    met = doc_prints.join(item_prints, "print").select("key", "item").distinct()
    near = met.join(passages, "item").groupBy("key").agg(
        F.collect_list(F.struct("item_id", "span", "passages")).alias("near"))

    compared = keyed.join(near, "key", "left").select("doc_id", "near", _words("text").alias("words"))
    shared = F.expr("""transform(near, n -> struct(n.item_id, n.span, if(size(words) < n.span, cast(array() as array<int>),
        aggregate(array(transform(sequence(1, size(words) - n.span + 1), i -> array_join(slice(words, i, n.span), ' '))),
            cast(array() as array<int>), (none, own) -> aggregate(array(array_intersect(own, n.passages)),
                cast(array() as array<int>), (none2, same) -> if(size(same) = 0, cast(array() as array<int>),
                    filter(transform(own, (p, i) -> if(array_contains(same, p), i, -1)), i -> i >= 0))))) as at))""")
    hits = compared.select("doc_id", F.size("words").cast("bigint").alias("n_words"), shared.alias("shared"))
    hits = hits.withColumn("shared", F.expr("filter(shared, n -> size(n.at) > 0)"))
    ids = "array_sort(array_distinct(array_compact(transform(shared, n -> cast(n.item_id as string)))))"
    counted = hits.select("doc_id", "n_words", F.expr("""coalesce(size(array_distinct(flatten(transform(shared, n ->
        flatten(transform(n.at, a -> sequence(a, a + n.span - 1))))))), 0)""").cast("bigint").alias("n_hit"),
        F.coalesce(F.expr(ids), F.array().cast("array<string>")).alias("ids"))
    return counted.select("doc_id", "n_words", "n_hit", F.size("ids").cast("bigint").alias("n_items"),
                          F.sha2(F.array_join("ids", ","), 256).alias("items_sha256"),
                          (F.col("n_hit") > 0).alias("contaminated"))
