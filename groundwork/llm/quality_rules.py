"""Quality rules: a table of thresholds compiled into one projection of text measures."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Frequent function words by language.
STOP_WORDS = {
    "English": "the of and to in is that for with",
    "German": "der die das und in zu den mit nicht",
    "French": "le la les de et des en que",
    "Spanish": "el los y por un que de la en",
    "Italian": "il di che non per una con sono",
    "Portuguese": "os um uma não com para que do da",
    "Dutch": "de het een van en niet dat op",
    "Swedish": "och att det som en på är av",
    "Danish": "og at det som en på er af",
    "Polish": "się nie jest że na do od dla jak",
    "Czech": "se je že na to do pro jako není",
    "Turkish": "ve bir bu için ile da de çok",
    "Indonesian": "yang dan di dengan untuk ini dari tidak",
    "Russian": "и в не на что с по это как",
    "Ukrainian": "і в не на що з до це як та",
    "Greek": "και το να του η της με για που",
    "Arabic": "في من على أن إلى التي عن هذا",
    "Hindi": "के में है की और से का को",
}


class Rule(NamedTuple):
    """A text fails if ``factor * measure`` is below ``least * per`` or above ``most * per``."""

    measure: str
    least: int | None = None
    most: int | None = None
    factor: int = 1
    per: str | None = None


# The hard floor: enough words, and not mostly repeated passages.
BASE_RULES = (Rule("n_words", least=50), Rule("n_repeat_words", most=50, factor=100, per="n_words"))
RULES = (
    Rule("word_chars", least=2, most=12, per="n_words"),
    Rule("n_symbols", most=10, factor=100, per="n_words"),
    Rule("n_stop_words", least=2),
    Rule("n_dup_lines", most=50, factor=100, per="n_lines"),
    Rule("n_bullet_lines", most=90, factor=100, per="n_lines"),
    Rule("n_cut_lines", most=30, factor=100, per="n_lines"),
)

# Each measure is made from the text, its words, its lines with a word, and
# the hashes of its three-word windows.
MEASURES = {
    "n_words": "size(words)",
    "word_chars": "coalesce(length(array_join(words, '')), 0)",
    "n_symbols": "length(regexp_replace(text, '[^#*$%&|<>]+', ''))",
    "n_stop_words": "size(array_intersect(transform(words, w -> lower(w)), array(STOP_WORDS)))",
    "n_lines": "size(lines)",
    "n_dup_lines": "size(lines) - size(array_distinct(lines))",
    "n_bullet_lines": r"size(filter(lines, l -> ltrim(l) rlike '^(?:[-*•]\\x20|[|])'))",
    "n_cut_lines": r"size(filter(lines, l -> l rlike '(?:[.]{3}|…)\\x20*$'))",
    # Sorted by hash, equal windows are neighbours; the words they cover count once.
    "n_repeat_words": """if(size(array_distinct(windows)) = size(windows), 0, aggregate(
        array(array_sort(transform(windows, (h, i) -> struct(h, i)))), 0, (none, s) -> size(array_distinct(flatten(
            transform(filter(s, (x, k) -> x.h <=> get(s, k - 1).h or x.h <=> get(s, k + 1).h),
                      x -> array(x.i, x.i + 1, x.i + 2)))))))""",
}


def _windows() -> Column:
    return F.expr("""if(size(words) < 3, cast(array() as array<bigint>), transform(
        sequence(0, size(words) - 3), i -> xxhash64(words[i], words[i + 1], words[i + 2])))""")


def failed(rule: Rule) -> Column:
    """The condition under which a row of measures fails a rule."""
    value = F.col(rule.measure) * rule.factor
    unit = F.col(rule.per) if rule.per else F.lit(1)
    bad = F.lit(False)
    if rule.least is not None:
        bad = bad | (value < unit * rule.least)
    if rule.most is not None:
        bad = bad | (value > unit * rule.most)
    return bad


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES, base: tuple[Rule, ...] = BASE_RULES) -> DataFrame:
    """Return ``doc_id``, all measures, ``base_failed`` and ``kept`` for every row of ``docs`` (``doc_id, text``).

    Words are what ASCII white space separates, lines what newlines separate;
    only lines with a word count. ``n_repeat_words`` counts the words of
    three-word windows that occur at least twice, the first time included.
    ``base_failed`` says whether a rule of ``base`` fails; ``kept`` whether no
    rule at all does.

    Everything is one projection of each row: nothing is shuffled, whatever
    repeats. NULL texts are empty and so fail the least number of words.
    """
    text = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    parts = text.select(
        "doc_id", "text", F.expr(r"array_remove(split(text, '[\\x20\\x09-\\x0D]+'), '')").alias("words"),
        F.expr(r"filter(split(text, '\\n'), l -> l rlike '[^\\x20\\x09-\\x0D]')").alias("lines"))
    stop_words = ", ".join(f"'{w}'" for w in dict.fromkeys(" ".join(STOP_WORDS.values()).split()))
    measures = [F.expr(made.replace("STOP_WORDS", stop_words)).cast("bigint").alias(name)
                for name, made in MEASURES.items()]
    measured = parts.withColumn("windows", _windows()).select("doc_id", *measures)

    def any_failed(of: tuple[Rule, ...]) -> Column:
        bad = F.lit(False)
        for rule in of:
            bad = bad | failed(rule)
        return bad

    return measured.select("*", any_failed(base).alias("base_failed"), (~any_failed((*base, *rules))).alias("kept"))
