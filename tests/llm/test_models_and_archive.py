"""Grading, mixing and the web archive on small made-up tables."""

import base64
import hashlib

import numpy as np
import pytest
from pyspark.errors import PySparkException

from spoofscan.llm import grading, hashed_text, mixing, warc

COMMON = ["alpha", "beta", "gamma", "delta", "stone", "river", "cloud", "field"]


def _texts(n, seed, marks):
    """Made-up texts of common words; text i has the words that mark its class i % len(marks)."""
    rng = np.random.default_rng(seed)
    return [(i, " ".join([*rng.choice(COMMON, 20), *marks[i % len(marks)]]), i % len(marks)) for i in range(n)]


def test_thresholds_stay_ordered_and_grades_are_learnt():
    rows = _texts(400, 1, [["awful", "worse"], ["worse"], ["fine"], ["fine", "superb"]])
    model = grading.fit_grades(hashed_text.Sample([hashed_text.features(t) for _, t, _ in rows], [g for *_, g in rows]))
    assert (np.diff(model.thresholds) > 0).all()
    scores = np.array([model.weights[hashed_text.features(t)].sum() for _, t, _ in _texts(80, 2, [["awful", "worse"], ["worse"], ["fine"], ["fine", "superb"]])])
    expected = model.expected(model.above(scores))
    assert np.abs(expected - np.arange(80) % 4).mean() < 0.3


def test_gradient_of_the_ordinal_likelihood_matches_differences():
    rng = np.random.default_rng(4)
    rows, grades = [rng.choice(50, 10, replace=False).astype(np.int32) for _ in range(60)], rng.integers(0, 3, 60)
    fitted = grading.fit_grades(hashed_text.Sample(rows, grades.tolist(), least=1), steps=3000, penalty=0.01, rate=0.02)

    def loss(weights, thresholds):
        s = np.array([weights[r].sum() for r in rows])
        p = np.hstack([np.ones((60, 1)), 1 / (1 + np.exp(thresholds - s[:, None])), np.zeros((60, 1))])
        return -np.log(p[np.arange(60), grades] - p[np.arange(60), grades + 1]).mean() + 0.005 * (weights**2).sum()

    weights, best = fitted.weights[:50].astype(float), loss(fitted.weights[:50].astype(float), fitted.thresholds)
    for k in range(5):
        for move in (-0.05, 0.05):
            assert loss(weights + move * (np.arange(50) == k), fitted.thresholds) > best - 1e-5
    for k in range(2):
        for move in (-0.05, 0.05):
            assert loss(weights, fitted.thresholds + move * (np.arange(2) == k)) > best - 1e-5


def test_documents_are_graded_and_odd_rows_kept_in(spark):
    rows = [(i, t) for i, t, _ in _texts(300, 3, [["awful"], ["plain"], ["superb"]])] + [(None, None), (900, "")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, grade string")
    ratings = spark.createDataFrame([(i, i % 3) for i in range(200)] + [(5, None), (None, 1)], "doc_id long, grade int")
    got = grading.grade_documents(docs, ratings, least_grade=2).collect()
    assert len(got) == len(rows)
    assert np.mean([r["kept"] == (r["doc_id"] % 3 == 2) for r in got if r["doc_id"] is not None and 200 <= r["doc_id"] < 300]) > 0.95
    unrated = grading.grade_documents(docs, ratings.limit(0), least_grade=2)
    assert unrated.where("kept and expected_grade is null").count() == len(rows)


def test_rates_bring_domains_to_their_targets(spark):
    rows = [(i, t, "r") for i, t, _ in _texts(300, 5, [["cooking"], ["sport"], ["sport"]])] + [(None, None, "r"), (7, "", "r")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, rate string")
    labelled = spark.createDataFrame([(i, "food" if i % 3 == 0 else "games") for i in range(150)], "doc_id long, domain string")
    got = mixing.mix_to_targets(docs, labelled, {"food": 3, "games": 1}).collect()
    assert len(got) == len(rows) and all(r["rate"] >= 0 for r in got)
    totals = sum(r["rate"] * r["n_tokens"] * np.array(r["posterior"]) for r in got)
    assert totals / totals.sum() == pytest.approx([0.75, 0.25], abs=1e-3)
    tokens = sum(r["n_tokens"] for r in got)
    assert sum(r["copies"] * r["n_tokens"] for r in got) == pytest.approx(tokens, rel=0.15)
    assert mixing.mix_to_targets(docs.limit(0), labelled, {"food": 3, "games": 1}).count() == 0


def test_rates_solve_the_least_squares_problem_when_some_reach_zero(spark):
    rng = np.random.default_rng(6)
    p = rng.dirichlet([0.5, 0.5, 0.5], 200)
    n = rng.integers(1, 100, 200)
    rows = spark.createDataFrame([(int(a), b.tolist()) for a, b in zip(n, p)], "n_tokens long, posterior array<double>")
    share = np.array([0.9, 0.08, 0.02]) * n.sum()
    steps = mixing.solve_rates(rows, share, 1e-4, 60)
    rate = np.ones(200)
    for s in steps:
        rate = np.maximum(0, rate - p @ s)
    assert (rate == 0).any()
    assert (rate * n) @ p == pytest.approx(share, abs=2e-4 * n.sum())


PAGES = [(3, "http://a/1", "same"), (1, None, "same"), (2, "http://b\r\nX: y", "other"), (5, "u", None), (4, "u", ""), (None, "u", "same"), (6, "é", "né")]


def test_archive_gives_back_every_record(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    warc.write_archive(warc.warc_records(pages, "page_id", "url", "html"), f"{tmp_path}/archive")
    assert spark.read.parquet(f"{tmp_path}/archive/payloads").count() == 4
    read = warc.read_archive(spark, f"{tmp_path}/archive")
    got = {r["record_id"]: r for r in read.collect()}
    assert len(got) == len(PAGES)
    for page_id, _, html in PAGES:
        payload, row = (html or "").encode(), got[page_id]
        assert bytes(row["payload"]) == payload
        assert bytes(row["record"]) == row["header"].encode() + payload + b"\r\n\r\n"
        assert "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode() in row["header"]
        assert f"Content-Length: {len(payload)}\r\n" in row["header"]
    revisits = {i: r["refers"] for i, r in {r["record_id"]: r for r in read.select("record_id", warc.header_field("header", "WARC-Refers-To").alias("refers")).collect()}.items()}
    assert revisits == {1: None, 2: None, 4: None, 6: None, 3: "<urn:record:1>", None: "<urn:record:1>", 5: "<urn:record:4>"}
    assert "\r\nX:" not in got[2]["header"]


def _parsed(record):
    """Version line, named fields and block of a record, read as the format lays them out."""
    head, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    assert len(fields) == len(lines) and rest[int(fields["Content-Length"]) :] == b"\r\n\r\n"
    return version, fields


def test_records_hold_every_required_field(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    warc.write_archive(warc.warc_records(pages, "page_id", "url", "html", date="2024-02-03T04:05:06Z"), f"{tmp_path}/dated")
    for row in warc.read_archive(spark, f"{tmp_path}/dated").collect():
        version, fields = _parsed(bytes(row["record"]))
        assert version == "WARC/1.1" and fields["WARC-Date"] == "2024-02-03T04:05:06Z"
        assert {"WARC-Record-ID", "WARC-Type", "Content-Length"} <= fields.keys()
        assert ("WARC-Profile" in fields) == (fields["WARC-Type"] == "revisit")
    assert warc.warc_records(pages.limit(0), "page_id", "url", "html").count() == 0


def test_labelled_samples_do_not_depend_on_partitions(spark):
    rows = [(i // 3, f"word{i % 7} text{i}") for i in range(90)]
    labelled = spark.createDataFrame([(i, str(i % 2)) for i in range(30)] + [(4, "1")], "doc_id long, domain string")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    samples = [hashed_text.labelled_sample(d, labelled, "domain", 20) for d in (docs, docs.repartition(7))]
    assert len(samples[0].labels) == 20 and all((a == b).all() for a, b in zip(*[(s.labels, s.owner, s.feature) for s in samples]))


def test_missed_targets_are_reported(spark, caplog):
    rows = spark.createDataFrame([(10, [1.0, 0.0]), (10, [0.9, 0.1])], "n_tokens long, posterior array<double>")
    mixing.solve_rates(rows, np.array([1.0, 19.0]), 1e-6, 1)
    assert "miss their targets" in caplog.text


def test_small_payloads_are_never_revisits(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    assert warc.warc_records(pages, "page_id", "url", "html", least_bytes=5).where("header like '%revisit%'").count() == 0


def test_damaged_payload_stops_the_read(spark, tmp_path):
    records = warc.warc_records(spark.createDataFrame(PAGES, "page_id long, url string, html string"), "page_id", "url", "html")
    # Deliberately wrong bytes under a right digest.
    warc.write_archive(records.selectExpr("record_id", "header", "cast('damaged' as binary) payload", "sha256"), f"{tmp_path}/damaged")
    with pytest.raises(PySparkException, match="damaged payload"):
        warc.read_archive(spark, f"{tmp_path}/damaged").collect()
