"""Licence search, version fingerprints, language and quality rules against plain computation."""

import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from spoofscan.llm import language, licenses, quality_rules, versions
from tests.llm.conftest import DOCS


def test_exact_phrases_are_found_in_every_place(texts):
    extra = {-1: "CC BY cc-by, CC BY", -2: "MIT license. mit licenses; the (MIT) License", -3: None}
    for text in [*texts.values(), *extra.values()]:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        n, matches = licenses.scan(text, licenses.NOTICES)
        assert n == len(words)
        for phrase in licenses.PHRASES:
            p = phrase.split()
            places = [i for i in range(n) if words[i : i + len(p)] == p]
            assert sorted(m["first_word"] for m in matches if m["notice"] == phrase and not m["edits"]) == places


@pytest.mark.parametrize(
    ("text", "label", "edits", "first"),
    [
        ("Under the GNU Genral Publik License, v3", "gpl", 2, 2),
        ("the MIT licence", "mit", 1, 1),
        ("Apache-Licence 2.0", "apache", 1, 0),
        ("Redistribution and use, in source or binary forms", "bsd", 3, 0),
    ],
)
def test_edited_notices_are_found_with_their_span(text, label, edits, first):
    (match,) = [m for m in licenses.scan(text, licenses.NOTICES)[1] if m["label"] == label]
    assert (match["edits"], match["first_word"]) == (edits, first)
    assert 0 < match["similarity"] < 1


def test_edited_notices_next_to_better_ones_are_found():
    # Made-up text: notices with one, no, two and one edits in a row.
    text = "GNU Genral Public License or the GNU General Public License, GNU Genral Publik License, GNU General Publc License"
    matches = [m for m in licenses.scan(text, licenses.NOTICES)[1] if m["notice"] == "gnu general public license"]
    assert sorted((m["first_word"], m["n_words"], m["edits"]) for m in matches) == [(0, 4, 1), (6, 4, 0), (10, 4, 2), (14, 4, 1)]


def _distance(notice, text):
    """Fewest edits between the notice and any part of the text that starts and ends with whole words."""
    at = {0} | {i + 1 for i, c in enumerate(text) if c == " "}
    row = [0]
    for i in range(1, len(text) + 1):
        row.append(0 if i in at else row[-1] + 1)
    for c in notice:
        new = [row[0] + 1]
        for i, d in enumerate(text):
            new.append(min(new[-1] + 1, row[i + 1] + 1, row[i] + (c != d)))
        row = new
    return min(v for i, v in enumerate(row) if i == len(text) or text[i] == " ")


def test_edited_notices_equal_a_plain_search():
    rng = np.random.default_rng(8)
    notice = next(n for n in licenses.NOTICES if n.words == "mozilla public license")
    for _ in range(300):
        letters = list("under the mozilla public license terms")
        for _ in range(rng.integers(0, 5)):
            at = rng.integers(len(letters))
            letters[at : at + rng.integers(0, 2)] = rng.choice(list("aeilpz"), rng.integers(0, 2))
        text = " ".join("".join(letters).split())
        found = [m["edits"] for m in licenses.scan(text, [notice])[1]]
        assert found == [d for d in [_distance(notice.words, text)] if d <= notice.edits]


def test_time_grows_with_the_number_of_notices():
    seconds = []
    for n in (5000, 80000):
        start = time.process_time()
        words, matches = licenses.scan("cc by " * n, licenses.NOTICES)
        seconds.append(time.process_time() - start)
        assert (words, len(matches), matches[-1]["first_word"]) == (2 * n, n, 2 * n - 2)
    assert seconds[1] < 100 * seconds[0] + 1


def test_notices_with_too_many_edits_are_not_found():
    assert licenses.scan("a mild licence for apes, by cc", licenses.NOTICES)[1] == []


def test_differences_equal_set_differences():
    rng = np.random.default_rng(3)
    pool = rng.integers(0, 1 << 63, 3000).astype(np.uint64)
    pairs = [(np.unique(rng.choice(pool, a)), np.unique(rng.choice(pool, b))) for a, b in [(0, 0), (1, 0), (5, 5), (40, 300), (2000, 1900), (0, 700)]]
    pairs.append((pool[:1000], pool[1:1001]))
    for (a, b), (only_a, only_b) in zip(pairs, versions.differences(*map(list, zip(*pairs)))):
        assert sorted(only_a) == sorted(set(a.tolist()) - set(b.tolist()))
        assert sorted(only_b) == sorted(set(b.tolist()) - set(a.tolist()))


def test_versions_are_compared_by_their_paragraphs(spark):
    rows = [(1, "a\nb\nc", "a\nb\nd"), (2, "a\na", "a"), (3, None, ""), (4, "", "x"), (5, "a", "a")]
    df = spark.createDataFrame(rows, "doc_id long, text string, near_0 string")
    got = {r["doc_id"]: r["c"] for r in df.select("doc_id", versions.compare_versions("text", "near_0").alias("c")).collect()}
    assert [got[i]["near_0"] for i in range(1, 6)] == [0.5, 0.5, 1.0, 0.0, 1.0]
    assert [(got[i]["removed_0"], got[i]["added_0"]) for i in range(1, 6)] == [(1, 1), (1, 0), (0, 0), (0, 1), (0, 0)]
    assert [got[i]["fingerprint"] == got[i]["fingerprint_0"] for i in range(1, 6)] == [False, False, True, False, True]
    assert df.limit(0).select(versions.fingerprint("text")).count() == 0


def test_language_of_held_out_documents(spark, docs):
    held_out = F.col("doc_id") % 3 == 0
    model = language.learn_filter(docs.where(~held_out))
    rows = docs.where(held_out & (F.length("text") > 40)).select("lang", language.identify(model).alias("p")).collect()
    assert np.mean([r["lang"] == r["p"]["lang_pred"] for r in rows]) >= 0.97
    odd = spark.createDataFrame([(None,), ("",), ("12 |!",), ("A.",), ("é",)], "text string")
    found = [r["p"] for r in odd.select(language.identify(model).alias("p")).collect()]
    assert [p["lang_pred"] == "und" for p in found] == [True, True, True, False, False]
    nothing = language.learn_filter(docs.where("lang is null"))
    assert docs.limit(1).select(language.identify(nothing)["lang_pred"]).first()[0] == "und"


def test_hundreds_of_languages_are_learnt(spark):
    rng = np.random.default_rng(9)
    words = ["".join(w) for w in rng.choice(list("abcdefghijklmnopqrstuvwxyz"), (3000, 6))]
    # Made-up languages of ten words each.
    texts = [(10 * i + k, " ".join(rng.choice(words[10 * i : 10 * i + 10], 30)), f"l{i}") for i in range(300) for k in range(3)]
    table = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    model = language.learn_filter(table.where("doc_id % 10 > 0"), slot_bits=16)
    assert len(model.languages) == 300
    rows = table.where("doc_id % 10 = 0").select("lang", language.identify(model)["lang_pred"].alias("p")).collect()
    assert len(rows) == 300 and np.mean([r["lang"] == r["p"] for r in rows]) > 0.97


def test_filter_returns_all_languages_that_know_an_ngram():
    known = {f"l{i:02d}": np.arange(i * 50, i * 50 + 100, dtype=np.uint64) for i in range(11)}
    model = language.LanguageFilter.build(known, 16)
    for name, grams in known.items():
        shares = model.shares(grams)
        at = model.languages.index(name)
        assert shares[at] == pytest.approx(1) and shares.argmax() == at
        assert all(shares[k] == pytest.approx(0.5, abs=0.03) for k in (at - 1, at + 1) if 0 <= k < 11)


def _statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_statistics_equal_plain_computation(spark, docs, texts):
    odd = {-1: None, -2: "", -3: " \n\x0b ", -4: "a b c d e " * 3, -5: "x " * 20, -6: "a\n\na\n a\n", -7: "é𝄞 |b", -8: "\x1ca b c d e f a b c d e"}
    table = docs.select("doc_id", "text").union(spark.createDataFrame(list(odd.items()), "doc_id long, text string"))
    rows = table.select("doc_id", quality_rules.text_statistics(F.col("text")).alias("s")).collect()
    assert {r["doc_id"]: tuple(r["s"])[:5] for r in rows} == {i: _statistics(t) for i, t in (texts | odd).items()}


def test_statistics_stand_once_in_the_plan(spark, docs):
    plan = quality_rules.measured(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("[#*$%&|<>]") == 1


def test_outliers_of_a_cohort_are_rejected(spark):
    rng = np.random.default_rng(5)
    prose = lambda: " ".join("".join(rng.choice(list("aeinrst"), rng.integers(2, 9))) for _ in range(120)).capitalize()
    # Made-up texts: two thirds prose, a third of one kind of junk, more than a plain covariance would withstand.
    rows = [(i, prose() if i % 3 else prose().upper().replace(" ", "## "), "en", None) for i in range(240)]
    rows += [(1000, prose().upper(), "xx", "rare"), (1001, "few words", "en", None), (1002, None, None, None)]
    got = {r["doc"]["doc_id"]: r for r in quality_rules.judge_quality(spark.createDataFrame(rows, DOCS)).collect()}
    assert all(got[i]["kept"] == bool(i % 3) for i in range(240))
    assert not got[1000]["kept"] and not got[1000]["base_failed"]
    assert got[1001]["base_failed"] and got[1002]["base_failed"] and not got[1002]["kept"]
    assert len(got) == len(rows)


def test_outliers_of_rare_languages_are_rejected(spark):
    rng = np.random.default_rng(6)
    prose = lambda: " ".join("".join(rng.choice(list("aeinrst"), rng.integers(2, 9))) for _ in range(120)).capitalize()
    # Made-up texts in 20 languages of six documents each, one of them in capitals.
    rows = [(i, prose() if i % 6 else prose().upper(), f"l{i // 6}", "web") for i in range(120)]
    table = spark.createDataFrame(rows, DOCS)
    assert {r["doc"]["doc_id"]: r["kept"] for r in quality_rules.judge_quality(table).collect()} == {i: i % 6 > 0 for i in range(120)}
    few = quality_rules.judge_quality(table.where("doc_id < 12")).collect()
    assert len(few) == 12 and all(r["kept"] and r["distance"] is None for r in few)


def test_chi_square_quantile():
    assert quality_rules.chi_square_quantile(0.95, 4) == pytest.approx(9.4877, abs=1e-3)
