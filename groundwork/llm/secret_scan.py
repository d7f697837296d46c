"""Secrets in texts: fixed patterns, and character Markov models that tell random strings from identifiers."""

from __future__ import annotations

from math import log
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PATTERNS = {
    "assign": r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
# What an assignment's match has before its value, which must be this long.
ASSIGNED_TO = r"""(?i)^(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
LEAST_VALUE = 6
KINDS = ("assign", "access", "hex", "random")

# Strings this long are compared by the models; shorter ones carry too little evidence.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
# Strings of fewer different characters are rules, blanks or padding, not keys.
LEAST_DIFFERENT = 6
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
SIDE = len(ALPHABET) + 1


class MarkovRatio(NamedTuple):
    """``steps[a * SIDE + b]`` is the log ratio of how likely character b follows a in the two kinds of strings."""

    steps: list[float]


def samples(docs: DataFrame, texts: int = 2000, strings: int = 4000) -> DataFrame:
    """Labelled strings, ``value`` and ``is_random``, to train on.

    Ordinary ones are the words of about ``texts`` documents, as written, in
    upper case, and joined to their neighbours as in identifiers, in titles
    within URLs and in paths; ``strings`` numbers and as many dates and rules of
    one character also belong there. Random ones are ``strings`` hash values each in base64 and hexadecimal.
    """
    n = docs.count()
    draw = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1 << 30)) / float(1 << 30)
    words = docs.where(draw < min(1.0, texts / max(1, n))).select(
        F.expr(r"regexp_extract_all(text, '(?<![A-Za-z0-9+/_=-])[A-Za-z][A-Za-z0-9_-]{2,19}(?![A-Za-z0-9+/_=-])', 0)").alias("words"))
    plain = words.select(F.explode(F.expr("""flatten(transform(words, (w, i) -> array(
        w, upper(w), concat_ws('_', w, get(words, i + 1)), concat(w, initcap(get(words, i + 1))), lower(concat_ws('-', w, get(words, i + 1), get(words, i + 2))),
        concat('/', concat_ws('/', lower(w), get(words, i + 1)), i, '/'))))""")).alias("value"))
    numbers = docs.sparkSession.range(strings).select(F.explode(F.expr("""array(cast(abs(xxhash64(id)) as string),
        repeat(substring('-_=/+', cast(id % 5 as int) + 1, 1), 20),
        date_format(date_add(date'1990-01-01', cast(id % 15000 as int)), '/yyyy/MM/dd/'),
        date_format(date_add(date'1990-01-01', cast(id % 15000 as int)), 'yyyy-MM-dd_HH-mm-ss'))""")).alias("value"))
    digest = docs.sparkSession.range(strings).select(F.sha2(F.col("id").cast("string"), 256).alias("digest"))
    random = digest.select(F.explode(F.array(
        F.regexp_replace(F.base64(F.unhex("digest")), "=+$", ""), F.substring("digest", 1, 40))).alias("value"))
    return plain.union(numbers).withColumn("is_random", F.lit(False)).union(random.withColumn("is_random", F.lit(True)))


def _code(c: str) -> str:
    return f"locate({c}, '{ALPHABET}')"


def train(labelled: DataFrame) -> MarkovRatio:
    """Count character pairs in strings with label ``is_random`` true and false, smoothed by one half.

    ``labelled`` has ``value`` and ``is_random``; rows with NULLs are ignored.
    The model has a fixed number of entries. Without samples of one kind that
    kind's steps are equally likely.
    """
    pairs = labelled.dropna().where(F.length("value") > 1).select("is_random", F.explode(F.expr(
        f"""transform(sequence(2, length(value)), i ->
            {_code('substring(value, i - 1, 1)')} * {SIDE} + {_code('substring(value, i, 1)')})""")).alias("step"))
    rows = pairs.groupBy("is_random", "step").agg(F.count(F.lit(1)).alias("n")).collect()
    counts = {(r.is_random, r.step): r.n + 0.5 for r in rows}
    table = {}
    for kind in (True, False):
        for a in range(SIDE):
            after = [counts.get((kind, a * SIDE + b), 0.5) for b in range(SIDE)]
            table.update({(kind, a * SIDE + b): n / sum(after) for b, n in enumerate(after)})
    return MarkovRatio([round(log(table[True, k] / table[False, k]), 4) for k in range(SIDE * SIDE)])


def _spans(pattern: str, kind: str) -> Column:
    """All matches in ``text`` with their places: the parts between them give the distances.

    Offsets are running totals, formed by doubling the reach of each addition,
    so that texts with very many matches stay cheap.
    """
    pattern = pattern.replace("\\", "\\\\").replace("'", "\\'")
    return F.expr(f"""if(text rlike '{pattern}', aggregate(
        array(struct(regexp_extract_all(text, '{pattern}', 0) as hits, split(text, '{pattern}', -1) as gaps)),
        cast(array() as array<struct<start: int, end: int, kind: string, value: string>>),
        (none, p) -> transform(
            aggregate(sequence(0, cast(ceil(log2(size(p.hits) + 1)) as int)),
                      transform(p.hits, (h, i) -> length(h) + length(p.gaps[i])),
                      (sums, k) -> transform(sums, (s, i) -> s + coalesce(get(sums, i - shiftleft(1, k)), 0))),
            (e, i) -> struct(e - length(p.hits[i]) as start, e as end, '{kind}' as kind, p.hits[i] as value))),
        cast(array() as array<struct<start: int, end: int, kind: string, value: string>>))""")


def find(docs: DataFrame, model: MarkovRatio, least_ratio: float = 12.0, least_mean: float = 2.0) -> DataFrame:
    """Return ``doc_id`` and its ``found`` spans for every row of ``docs`` (``doc_id, text``).

    Each span has ``start``, ``end`` (exclusive, in code points), ``kind`` and
    ``plain``: true for the fixed patterns ``assign``, ``access`` and ``hex``,
    false for ``random``: strings of 20 characters or more, apart from the
    pattern spans, whose log-likelihood ratio under the two models exceeds
    ``least_ratio`` in all and ``least_mean`` for each character, so that
    length alone makes no string suspicious. They are sorted by start, then by kind in that order.

    Everything is a projection of each row; nothing is shuffled. NULL and
    empty texts have no spans; repeated rows are each searched alike.
    """
    text = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    value = ASSIGNED_TO.replace("\\", "\\\\").replace("'", "\\'")
    plain = text.select("doc_id", "text", *[_spans(p, kind).alias(kind) for kind, p in PATTERNS.items()],
                        _spans(CANDIDATE, "random").alias("strings"))
    plain = plain.select("doc_id", "strings", F.concat(
        F.expr(f"filter(assign, s -> length(regexp_replace(s.value, '{value}', '')) >= {LEAST_VALUE})"),
        "access", "hex").alias("spans"))
    steps = "array(" + ", ".join(f"{x}D" for x in model.steps) + ")"
    ratio = f"""aggregate(sequence(2, length(s.value)), 0D, (sum, i) -> sum + get({steps},
        {_code('substring(s.value, i - 1, 1)')} * {SIDE} + {_code('substring(s.value, i, 1)')}))"""
    random = F.expr(f"""filter(strings, s -> not exists(spans, p -> p.start < s.end and p.end > s.start)
        and size(array_distinct(split(s.value, ''))) >= {LEAST_DIFFERENT}
        and {ratio} > greatest({least_ratio}D, {least_mean}D * length(s.value)))""")
    order = " ".join(f"when '{kind}' then {k}" for k, kind in enumerate(KINDS))
    found = plain.select("doc_id", F.concat("spans", random).alias("spans"))
    return found.select("doc_id", F.expr(f"""transform(
        array_sort(transform(spans, s -> struct(s.start, case s.kind {order} end as place, s.end, s.kind))),
        s -> struct(s.start, s.end, s.kind, s.kind != 'random' as plain))""").alias("found"))


def redact(docs: DataFrame, model: MarkovRatio, placeholder: str = "[secret]") -> DataFrame:
    """``docs`` with the spans of :func:`find` replaced in ``text``, and ``n_chars`` counted anew if there is one.

    All rows and columns stay; texts without secrets, and NULL ones, are unchanged.
    """
    found = find(docs.select(F.struct(*docs.columns).alias("doc_id"), "text"), model)
    text = F.expr(f"""if(size(found) = 0, doc_id.text, aggregate(found, struct(0 as at, cast(array() as array<string>) as parts),
        (kept, s) -> struct(greatest(kept.at, s.end) as at, if(s.start < kept.at, kept.parts, concat(kept.parts,
            array(substring(doc_id.text, kept.at + 1, s.start - kept.at), '{placeholder}'))) as parts),
        kept -> concat(array_join(kept.parts, ''), substring(doc_id.text, kept.at + 1))))""")
    clean = found.select("doc_id", text.alias("clean"))
    changed = {"text": F.col("clean"), "n_chars": F.length("clean").cast("bigint")}
    return clean.select(*[F.when(F.col("doc_id.text").isNotNull() & (F.col("clean") != F.col("doc_id.text")), changed[c])
                          .otherwise(F.col("doc_id")[c]).alias(c) if c in changed else F.col("doc_id")[c].alias(c)
                          for c in docs.columns])
