"""Language, toxicity and quality on held-out or directly counted texts."""

from __future__ import annotations

import random
import re

from groundwork.llm import language, quality_rules, toxicity
from tests.llm.rows import by_id, documents

WORDS = {"en": "the house with window thing where their through which".split(),
         "de": "der schule und nicht zwischen straße schön gebäude ich".split(),
         "fr": "une école où très beaucoup ça français leçon être".split()}


def _texts(count, seed):
    r = random.Random(seed)
    langs = [r.choice(sorted(WORDS)) for _ in range(count)]
    return [" ".join(r.choice(WORDS[lang]) for _ in range(30)) for lang in langs], langs


def test_language_of_held_out_texts(spark):
    filters = language.fit(documents(spark, *_texts(90, 1)))
    texts, langs = _texts(60, 2)
    got = by_id(language.identify(documents(spark, [*texts, None, "", "123 !?", "漢字"]), filters))
    assert [got[k].lang_pred for k in range(1, 61)] == langs
    assert [(got[k].lang_pred, got[k].score) for k in (61, 62, 63)] == [("und", 0.0)] * 3
    assert got[64].lang_pred in WORDS and 0 <= got[64].score <= 1
    empty = language.fit(documents(spark, ["a"]).limit(0))
    got = by_id(language.identify(documents(spark, ["words", "12", None]), empty))
    assert [got[k].lang_pred for k in (1, 2, 3)] == ["mis", "und", "und"]


def test_toxicity_of_held_out_texts(spark):
    # Made-up insult in otherwise equal texts.
    r = random.Random(3)
    calm = [" ".join(r.choice(WORDS["en"]) for _ in range(40)) for _ in range(300)]
    rude = [k % 3 == 0 for k in range(300)]
    texts = [f"{t} you numbskull {t}" if bad else t for t, bad in zip(calm, rude)]
    rows = [(k, t, int(bad)) for k, (t, bad) in enumerate(zip(texts, rude))] + [(900, None, None), (901, None, 0)]
    labelled = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.fit(labelled.where("doc_id < 200 or doc_id >= 900"))
    got = by_id(toxicity.score(labelled.where("doc_id >= 200"), model))
    assert all((got[k].score >= 0.5) == rude[k] for k in range(200, 300))
    assert 0 <= got[900].score < 0.5
    one_class = toxicity.fit(labelled.where("toxic = 0"))
    assert by_id(toxicity.score(labelled, one_class))[0].score < 0.5


def test_toxic_passage_of_a_very_long_text(spark):
    # Made-up insult within a million characters of calm words.
    r = random.Random(7)
    rows = [(k, " ".join([*r.choices(WORDS["en"], k=40), *["numbskull"] * (k % 3 == 0)]), int(k % 3 == 0)) for k in range(200)]
    model = toxicity.fit(spark.createDataFrame(rows, "doc_id bigint, text string, toxic int"))
    calm = " ".join(r.choices(WORDS["en"], k=90_000))
    got = by_id(toxicity.score(documents(spark, [calm, f"{calm} you numbskull {calm}", f"{calm} numbskull"]), model))
    assert [got[k].score >= 0.5 for k in (1, 2, 3)] == [False, True, True]


def test_toxicity_of_words_that_differ_in_long_parts_only(spark):
    # Made-up insult; the calm texts hold all its parts of up to five letters in two other words.
    r = random.Random(5)
    rude = [k % 3 == 0 for k in range(300)]
    rows = [(k, " ".join([*r.choices(WORDS["de"], k=30), *(("numbskull", "tumbskale") if bad else ("numbskale", "tumbskull"))]),
             int(bad)) for k, bad in enumerate(rude)]
    labelled = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    got = by_id(toxicity.score(labelled, toxicity.fit(labelled.where("doc_id < 200"))))
    assert all((got[k].score >= 0.5) == rude[k] for k in range(200, 300))


def test_toxicity_from_few_toxic_texts(spark):
    # Made-up insult in eight of the texts to learn from.
    r = random.Random(6)
    rows = [(k, " ".join([*r.choices(WORDS["fr"], k=30), *["numbskull"] * (k % 10 == 0)]), int(k % 10 == 0)) for k in range(120)]
    labelled = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    got = by_id(toxicity.score(labelled, toxicity.fit(labelled.where("doc_id < 80"))))
    assert all((got[k].score >= 0.5) == (k % 10 == 0) for k in range(80, 120))


def test_quality_measures_equal_direct_counts(spark):
    r = random.Random(4)
    parts = ["a", "the", "of", "x#", "|", "é", "...", "\n", "\t", "  ", "long"]
    texts = [r.choice((" ", "")).join(r.choice(parts) for _ in range(r.randint(0, 90))) for _ in range(120)] + [None, "", "b " * 3000]
    got = by_id(quality_rules.judge(documents(spark, texts)))
    word = re.compile(r"[^\x20\x09-\x0D]+")
    for k, text in enumerate(texts, 1):
        words = word.findall(text or "")
        lines = [line for line in (text or "").split("\n") if word.search(line)]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        repeated = {i + j for i, w in enumerate(windows) if len(words) < 200 and windows.count(w) > 1 for j in range(3)}
        repeats = len(repeated) if len(words) < 200 else len(words)
        row = got[k]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), repeats)
        assert row.base_failed == (len(words) < 50 or 100 * repeats > 50 * len(words))
        assert not (row.base_failed and row.kept)


def test_quality_keeps_prose_of_many_languages_in_any_case(spark):
    polish = "To jest zwykły tekst o pogodzie, który nie ma błędów i się dobrze czyta"
    russian = "Это обычный текст о погоде, в котором нет ошибок и который не трудно читать"
    filler = " ".join(f"slowo{k}" for k in range(50))
    got = by_id(quality_rules.judge(documents(spark, [f"{polish} {filler}", f"{russian} {filler}", f"THE END OF {filler}", filler])))
    assert [got[k].kept for k in (1, 2, 3, 4)] == [True, True, True, False]
