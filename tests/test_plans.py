"""Physical-plan shape: narrow queries read only their columns, no query runs
Python per row, and the feature job shuffles the full rows once."""

from __future__ import annotations

import os
import re

import pytest

from spoofscan.plans import evaluation_queries, feature_queries


def read_schemas(text: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<[^>]*>)", text)


def formatted(df) -> str:
    """The text ``df.explain("formatted")`` prints."""
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_filter_audit_reads_two_columns(spark, data_dir):
    schemas = read_schemas(formatted(feature_queries.filter_audit(spark, data_dir)))
    assert schemas == ["struct<Pseudorange_m:double,CN0:string>"]


def test_score_metrics_read_only_scores(spark, data_dir):
    schemas = read_schemas(formatted(evaluation_queries.threshold_sweep(spark, data_dir)))
    assert all(s in ("struct<spoofed:int,p:double>", "struct<p:double,spoofed:int>") for s in schemas), schemas


@pytest.mark.parametrize(
    "query",
    [
        feature_queries.engineered_train,
        feature_queries.ordered_row_ids,
        evaluation_queries.best_threshold,
    ],
)
def test_no_python_in_plans(spark, data_dir, query):
    text = formatted(query(spark, data_dir))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text


def _exchanges(text: str) -> list[tuple[str, str]]:
    """(input columns, arguments) of every Exchange node of a formatted plan."""
    out = []
    for block in re.split(r"\n(?=\(\d+\) )", text):
        if re.match(r"\(\d+\) Exchange", block):
            inputs = re.search(r"Input \[\d+\]: \[(.*)\]", block)
            args = re.search(r"Arguments: (.*)", block)
            out.append((inputs.group(1) if inputs else "", args.group(1) if args else ""))
    return out


def test_feature_job_shuffles_full_rows_once(spark, data_dir):
    """Full rows (they carry the correlator columns) move once, on (PRN, time bucket);
    no full-row shuffle on PRN alone, which would put a hot satellite in one task."""
    text = formatted(feature_queries.engineered_train(spark, data_dir))
    full_rows = [(i, a) for i, a in _exchanges(text) if "EC#" in i]
    assert len(full_rows) == 1, full_rows
    assert re.match(r"hashpartitioning\(PRN#\d+, _bucket#\d+", full_rows[0][1]), full_rows
