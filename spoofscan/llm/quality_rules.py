"""Quality rules: text statistics, fixed limits and robust outlier rejection.

Documents of one language and source form a cohort.  Its centre and scatter are minimum
covariance determinant estimates: repeated concentration steps keep the ``core`` share of the
documents that lie closest and estimate again from those, so junk does not widen its own
limits.  Documents far from their cohort by Mahalanobis distance are rejected.
Everything is a built-in column expression.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spoofscan.llm.tables import carried, stored

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 5
# Transformed statistics of a document and the smallest standard deviation assumed for each.
STATISTICS = {"log_word_length": 0.05, "symbol_angle": 0.04, "capital_angle": 0.05, "repeat_angle": 0.08}
_P = range(len(STATISTICS))
# Cohort of the languages with too few documents for one of their own; the others are named by JSON objects.
REST = "rest"


def _let(value: Column, body) -> Column:
    """Evaluate an expression once and use it several times."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Words covered by windows of ``WINDOW`` words that occur more than once in the text."""
    window = lambda w: F.transform(
        F.slice(w, F.lit(1), F.greatest(F.size(w) - (WINDOW - 1), F.lit(0))),
        lambda _, i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)]),
    )
    # Sorted (window, place) pairs: a repeated window equals a neighbour.
    placed = lambda hashes: F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    same = lambda pairs, p, i: F.coalesce(F.get(pairs, i).getField("h") == p.getField("h"), F.lit(False))
    repeated = lambda pairs: F.sort_array(
        F.transform(F.filter(pairs, lambda p, i: same(pairs, p, i - 1) | same(pairs, p, i + 1)), lambda p: p.getField("i"))
    )
    covered = lambda starts: F.aggregate(
        F.transform(starts, lambda s, i: F.least(F.coalesce(F.get(starts, i + 1) - s, F.lit(WINDOW)), F.lit(WINDOW))), F.lit(0), lambda a, b: a + b
    )
    return _let(
        window(words),
        lambda hashes: F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(_let(_let(placed(hashes), repeated), covered)),
    )


def text_statistics(text: Column) -> Column:
    """Struct of ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_capitals`` of a text.

    Words are separated by ASCII white space; a null text has none.  Symbols are the
    characters ``#*$%&|<>``, and a duplicate line has a word and equals an earlier line.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit(r"[^\x20\x09-\x0D]")))
    return _let(
        F.array_remove(F.split(text, SPACE), ""),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
            F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        ),
    )


def _transformed() -> list[Column]:
    """The statistic vector: rates with a few words of an average text added, so that short texts vary less."""
    angle = lambda part, whole, extra: F.asin(F.sqrt(F.least(F.lit(1.0), F.col(part) / (F.col(whole) + extra))))
    return [
        F.log((F.col("word_chars") + 100.0) / (F.col("n_words") + 20.0)).alias("log_word_length"),
        angle("n_symbols", "word_chars", 100.0).alias("symbol_angle"),
        angle("n_capitals", "word_chars", 100.0).alias("capital_angle"),
        angle("n_repeat_words", "n_words", 20.0).alias("repeat_angle"),
    ]


def _chi_square(x: float, df: int) -> float:
    """Chi-square distribution function for an even number of degrees of freedom."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(df // 2))


def chi_square_quantile(share: float, df: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(80):
        middle = (low + high) / 2
        low, high = (middle, high) if _chi_square(middle, df) < share else (low, middle)
    return high


def _distance() -> Column:
    """Squared Mahalanobis distance of a row joined to its cohort's centre and inverse root of the scatter."""
    x = list(STATISTICS)
    return sum((sum(F.col(f"root_{i}{j}") * (F.col(x[j]) - F.col(f"centre_{j}")) for j in range(i + 1)) ** 2 for i in _P), F.lit(0.0))


def _start(rows: DataFrame) -> DataFrame:
    """First estimates: medians and quartile ranges."""
    quartiles = rows.groupBy("cohort").agg(*[F.percentile_approx(x, [0.25, 0.5, 0.75], 1000).alias(f"q_{j}") for j, x in enumerate(STATISTICS)])
    spread = lambda j, floor: F.greatest((F.col(f"q_{j}")[2] - F.col(f"q_{j}")[0]) / 1.349, F.lit(floor))
    roots = [(1 / spread(i, floor) if i == j else F.lit(0.0)).alias(f"root_{i}{j}") for i, floor in enumerate(STATISTICS.values()) for j in range(i + 1)]
    return quartiles.select("cohort", *[F.col(f"q_{j}")[1].alias(f"centre_{j}") for j in _P], *roots)


def _estimates(rows: DataFrame) -> DataFrame:
    """Mean and inverse Cholesky factor of the covariance of each cohort, as single columns."""
    x, floor = list(STATISTICS), list(STATISTICS.values())
    pairs = [(i, j) for i in _P for j in range(i + 1)]
    out = rows.groupBy("cohort").agg(*[F.avg(x[j]).alias(f"centre_{j}") for j in _P], *[F.covar_pop(x[i], x[j]).alias(f"c_{i}{j}") for i, j in pairs])
    factor, root = (lambda i, j: F.col(f"l_{i}{j}")), (lambda i, j: F.col(f"root_{i}{j}"))
    for i, j in pairs:
        rest = F.col(f"c_{i}{j}") - sum((factor(i, k) * factor(j, k) for k in range(j)), F.lit(0.0))
        out = out.withColumn(f"l_{i}{j}", F.sqrt(F.greatest(rest, F.lit(0.0)) + floor[i] ** 2) if i == j else rest / factor(j, j))
    for i, j in pairs:
        below = sum((factor(i, k) * root(k, j) for k in range(j, i)), F.lit(0.0))
        out = out.withColumn(f"root_{i}{j}", 1 / factor(i, i) if i == j else -below / factor(i, i))
    return out.select("cohort", *[f"centre_{j}" for j in _P], *[f"root_{i}{j}" for i, j in pairs])


def _concentrated(rows: DataFrame, core: float, steps: int) -> DataFrame:
    """Minimum covariance determinant estimates per cohort after a number of concentration steps."""
    estimates = stored(_start(rows), "cohort-estimates")
    for _ in range(steps):
        measured = rows.join(estimates, "cohort").withColumn("distance", _distance())
        limits = stored(measured.groupBy("cohort").agg(F.percentile_approx("distance", core, 1000).alias("limit")), "cohort-limits")
        nearest = measured.join(limits, "cohort").where("distance <= limit")
        estimates = stored(_estimates(nearest), "cohort-estimates")
    return estimates


def _widened(rows: DataFrame, large: DataFrame, wider: Column) -> DataFrame:
    """Rows whose cohort is not among the large ones, moved to a wider cohort."""
    found = rows.join(large.withColumn("large", F.lit(True)), "cohort", "left")
    return found.withColumn("cohort", F.when(F.col("large"), F.col("cohort")).otherwise(wider)).drop("large")


def measured(docs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``doc`` (the named input columns), ``of`` (language and source) and the columns of ``text_statistics``."""
    found = docs.select(carried(docs, columns), F.struct("lang", "source").alias("of"), text_statistics(F.col("text")).alias("s"))
    return found.select("doc", "of", "s.*")


def judge_quality(
    docs: DataFrame, columns: list[str] | None = None, core: float = 0.5, outlier_share: float = 1e-5, least_cohort: int = 50, steps: int = 4
) -> DataFrame:
    """Statistics and verdict for each row of ``docs`` (``doc_id, text, lang, source``).

    Returns ``doc`` (a struct of the named input columns, default all), the columns of
    ``text_statistics``, ``base_failed`` (fewer than 10 words, or over a fifth of them in
    repeated windows), ``distance`` (squared Mahalanobis) and ``kept``.  A document is kept
    if it passes the base rules and a normal cohort would hold one as far out with a chance of over ``outlier_share``.
    Cohorts of fewer than ``least_cohort`` documents are pooled per language, and languages
    where even that pool is smaller form one cohort; if that is still smaller, its documents are
    measured against those of all languages.  Only where the whole table has fewer that pass the base
    rules is there nothing to measure against: ``distance`` is null and the base rules decide.  Null
    languages and sources are values of their own; an empty table gives no rows.
    """
    # Filters apply to what is read back: below the statistics they would evaluate them again.
    rows = stored(measured(docs, columns), "text-statistics")
    rows = rows.withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))).select("*", *_transformed())
    sound = rows.where("not base_failed").select("of", *STATISTICS)

    levels = []
    members = sound.withColumn("cohort", F.to_json("of"))
    for wider in (F.to_json(F.struct(F.col("of.lang").alias("pool"))), F.lit(REST)):
        large = members.groupBy("cohort").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_cohort)
        levels.append((stored(large.select("cohort"), "cohorts"), wider))
        members = _widened(members, *levels[-1])
    if members.where(F.col("cohort") == REST).count() < least_cohort:
        # Too few for an estimate of their own: all documents give it, if they are enough.
        everyone = sound.withColumn("cohort", F.lit(REST)).where(F.lit(sound.count() >= least_cohort))
        members = members.where(F.col("cohort") != REST).unionByName(everyone)
    estimates = _concentrated(members.select("cohort", *STATISTICS), core, steps)

    df = len(STATISTICS)
    # The core alone understates the scatter of a normal cohort by this factor.
    shrunk = _chi_square(chi_square_quantile(core, df), df + 2) / core
    distance = _distance() * shrunk
    far = F.coalesce(F.col("distance") > chi_square_quantile(1 - outlier_share, df), F.lit(False))
    placed = rows.withColumn("cohort", F.to_json("of"))
    for level in levels:
        placed = _widened(placed, *level)
    return (
        placed.join(estimates, "cohort", "left")
        .withColumn("distance", F.when(~F.col("base_failed"), distance))
        .withColumn("kept", ~F.col("base_failed") & ~far)
        .select("doc", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance", "n_capitals")
    )
