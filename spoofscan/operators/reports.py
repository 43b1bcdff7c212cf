"""Data-quality and exploration reports over raw, valid and engineered observations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spoofscan.functions.numbers import is_infinite
from spoofscan.operators.timeseries import BROADCAST_KEY_LIMIT, join_small_by_key


def duplicate_rows(raw: DataFrame, id_column: str = "row_id") -> DataFrame:
    """Sets of rows equal in every column but the id (null equals null, NaN equals NaN).

    One grouped aggregation over all other columns; map-side partial
    aggregation keeps unique rows cheap.  Each set lists its ids ascending.
    """
    others = [c for c in raw.columns if c != id_column]
    grouped = raw.groupBy(*others).agg(
        F.min(id_column).alias("first_row_id"),
        F.count(F.lit(1)).alias("copies"),
        F.sort_array(F.collect_list(id_column)).alias("row_ids"),
    )
    return grouped.where(F.col("copies") > 1).select(
        "first_row_id", F.col("copies").cast("bigint").alias("copies"), "row_ids"
    )


def repeated_timestamps(valid: DataFrame) -> DataFrame:
    """(PRN, RX_time) pairs shared by two or more valid rows; these make zero time steps."""
    return (
        valid.where(F.col("PRN").isNotNull())
        .groupBy("PRN", "RX_time")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
        .select("PRN", "RX_time", F.col("rows").cast("bigint").alias("rows"))
    )


# Join partitions that share the rows without a receiver time (RX_time 0).
UNTIMED_PARTS = 64


def epoch_context(rows: DataFrame, engineered: DataFrame) -> DataFrame:
    """Per row of ``rows``: satellites tracked in its receiver epoch (same RX_time) and the epoch's
    mean and sample deviation of CN0 and of the range-Doppler residual over ``engineered``.

    Epoch summaries come from a grouped aggregation (exact distinct count per
    epoch) and are joined back on RX_time.  Epochs are small but for the one of rows
    without a time: its summary is copied, and its rows are dealt over the copies.
    """
    epochs = engineered.groupBy("RX_time").agg(
        F.count_distinct("PRN").alias("sats_in_epoch"),
        F.avg("CN0").alias("epoch_cn0_mean"),
        F.coalesce(F.stddev_samp("CN0"), F.lit(0.0)).alias("epoch_cn0_std"),
        F.avg("residual_PD").alias("epoch_residual_mean"),
        F.coalesce(F.stddev_samp("residual_PD"), F.lit(0.0)).alias("epoch_residual_std"),
    )
    untimed = F.col("RX_time") == 0
    copies = F.when(untimed, F.sequence(F.lit(0), F.lit(UNTIMED_PARTS - 1))).otherwise(F.array(F.lit(0)))
    part = F.when(untimed, F.pmod(F.xxhash64("row_id"), F.lit(UNTIMED_PARTS)).cast("int")).otherwise(0)
    joined = rows.select("row_id", "RX_time", part.alias("_part")).join(epochs.withColumn("_part", F.explode(copies)), ["RX_time", "_part"])
    return joined.select(
        "row_id",
        F.col("sats_in_epoch").cast("bigint").alias("sats_in_epoch"),
        "epoch_cn0_mean",
        "epoch_cn0_std",
        "epoch_residual_mean",
        "epoch_residual_std",
    )


def spoof_rate_by_key(valid: DataFrame, key: str = "PRN") -> DataFrame:
    """Valid rows, spoofed rows and their share per key text (a null key joins the '0' row)."""
    label = F.coalesce(F.col("spoofed"), F.lit(0))
    return (
        valid.groupBy(F.coalesce(F.col(key), F.lit("0")).alias(key))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(label == 1).alias("spoofed"))
        .select(
            key,
            F.col("rows").cast("bigint").alias("rows"),
            F.col("spoofed").cast("bigint").alias("spoofed"),
            (F.col("spoofed") / F.col("rows")).alias("spoof_rate"),
        )
    )


def timeline_by_minute(valid: DataFrame) -> DataFrame:
    """Per session minute: valid rows, spoofed rows and distinct satellites with a spoofed row."""
    label = F.coalesce(F.col("spoofed"), F.lit(0))
    minute = F.floor(F.coalesce(F.col("time"), F.lit(0)) / 60).cast("bigint")
    return (
        valid.groupBy(minute.alias("minute"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.count_if(label == 1).cast("bigint").alias("spoofed"),
            F.count_distinct(F.when(label == 1, F.col("PRN"))).cast("bigint").alias("satellites_spoofed"),
        )
    )


def top_by_magnitude(rows: DataFrame, value: str, k: int, id_column: str = "row_id") -> DataFrame:
    """The k rows with the largest |value| (infinities largest), ties by id; ranked from 1.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k merged on one
    task, so only k rows per partition move.
    """
    top = rows.orderBy(F.abs(F.col(value)).desc(), F.col(id_column).asc()).limit(k)
    order = Window.orderBy(F.abs(F.col(value)).desc(), F.col(id_column).asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), *rows.columns)


def _finite(c: Column) -> Column:
    return F.when(~is_infinite(c) & ~F.isnan(c), c)


def _unpivot_stats(wide: DataFrame, names: list[str], stats: list[str], id_cols: list[str]) -> DataFrame:
    """Turn one row of per-feature columns ``<stat>__<i>`` into one row per feature."""
    structs = [
        F.struct(F.lit(n).alias("feature"), *[F.col(f"{s}__{i}").alias(s) for s in stats])
        for i, n in enumerate(names)
    ]
    return wide.select(*id_cols, F.explode(F.array(*structs)).alias("_f")).select(*id_cols, "_f.*")


def finite_moments(df: DataFrame, names: list[str], group: list[str] | None = None) -> DataFrame:
    """Per feature (and group): finite-value count, mean and sample deviation, infinities left out."""
    aggs = []
    for i, n in enumerate(names):
        x = _finite(F.col(n))
        aggs += [F.count(x).alias(f"n__{i}"), F.avg(x).alias(f"mean__{i}"), F.stddev_samp(x).alias(f"std__{i}")]
    group = group or []
    wide = df.groupBy(*group).agg(*aggs) if group else df.agg(*aggs)
    return _unpivot_stats(wide, names, ["n", "mean", "std"], group)


def drift(train: DataFrame, test: DataFrame, names: list[str]) -> DataFrame:
    """Train and test mean and deviation per feature and the standardised mean shift."""
    a = finite_moments(train, names).select("feature", F.col("mean").alias("train_mean"), F.col("std").alias("train_std"))
    b = finite_moments(test, names).select("feature", F.col("mean").alias("test_mean"), F.col("std").alias("test_std"))
    joined = a.join(b, "feature", "full")
    shift = F.when(
        F.col("train_std").isNull() | (F.col("train_std") == 0), F.lit(None).cast("double")
    ).otherwise((F.col("test_mean") - F.col("train_mean")) / F.col("train_std"))
    return joined.select("feature", "train_mean", "train_std", "test_mean", "test_std", shift.alias("shift"))


def means_by_class(engineered: DataFrame, names: list[str]) -> DataFrame:
    moments = finite_moments(engineered, names, ["spoofed"])
    return moments.select(
        "feature", F.col("spoofed").cast("int").alias("spoofed"), F.col("n").cast("bigint").alias("rows"), "mean", "std"
    )


# Rank error allowed to the approximate percentiles (1 / accuracy of the sketch).
PERCENTILE_ACCURACY = 10_000


def approx_quantiles(df: DataFrame, names: list[str], qs: list[float], accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate percentiles of each feature's finite values (one mergeable sketch per feature).

    Spark's ``percentile_approx`` returns actual values whose rank error is at
    most n / accuracy; sketches merge map-side, so no value list is collected.
    """
    aggs = [
        F.percentile_approx(_finite(F.col(n)), [float(q) for q in qs], accuracy).alias(f"v__{i}")
        for i, n in enumerate(names)
    ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(F.lit(n).alias("feature"), F.lit(float(q)).alias("q"), F.col(f"v__{i}")[j].alias("value"))
        for i, n in enumerate(names)
        for j, q in enumerate(qs)
    ]
    return wide.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def grouped_approx_quantiles(
    df: DataFrame, group: str, value: Column, qs: list[float], accuracy: int = PERCENTILE_ACCURACY
) -> DataFrame:
    """Per group: exact count n of finite values and their approximate percentiles as ``p<q*100>``."""
    v = _finite(value)
    wide = df.groupBy(group).agg(F.count(v).alias("n"), F.percentile_approx(v, [float(q) for q in qs], accuracy).alias("_qs"))
    return wide.select(group, F.col("n").cast("bigint").alias("n"), *[F.col("_qs")[j].alias(f"q{j}") for j in range(len(qs))])


def infinite_columns(engineered: DataFrame, id_column: str = "row_id") -> DataFrame:
    """Double columns holding +/-infinity: how many rows and the smallest such row id."""
    doubles = [f.name for f in engineered.schema.fields if f.dataType.typeName() == "double"]
    aggs = []
    for i, c in enumerate(doubles):
        inf = is_infinite(F.col(c))
        aggs += [F.count_if(inf).alias(f"n__{i}"), F.min(F.when(inf, F.col(id_column))).alias(f"first__{i}")]
    wide = engineered.agg(*aggs)
    long = _unpivot_stats(wide, doubles, ["n", "first"], [])
    return long.where(F.col("n") > 0).select(
        F.col("feature").alias("column_name"),
        F.col("n").cast("bigint").alias("n_infinite"),
        F.col("first").cast("bigint").alias("first_row_id"),
    )


def key_coverage(left: DataFrame, right: DataFrame, key: str = "PRN") -> DataFrame:
    """Per key text in either table: row counts in each and whether both hold it."""
    a = left.groupBy(key).agg(F.count(F.lit(1)).alias("train_rows"))
    b = right.groupBy(key).agg(F.count(F.lit(1)).alias("test_rows"))
    joined = a.join(b, key, "full")
    train_rows = F.coalesce(F.col("train_rows"), F.lit(0)).cast("bigint")
    test_rows = F.coalesce(F.col("test_rows"), F.lit(0)).cast("bigint")
    return joined.select(
        key, train_rows.alias("train_rows"), test_rows.alias("test_rows"), ((train_rows > 0) & (test_rows > 0)).alias("in_both")
    )


def episode_runs(series: DataFrame, bucket_width: float | None = None, key: str = "PRN") -> DataFrame:
    """Spoofed rows of keyed series, each tagged with ``_run``, an id shared by its episode.

    ``series`` holds row_id, the series' ``key`` (non-null), RX_time and ``_y`` (the 0/1 label)
    plus any other columns.  Gaps and islands without a per-satellite sort
    task: every row gets its position in the global (key, RX_time, row_id)
    order, spoofed rows also their position among spoofed rows; within one run
    the two positions differ by a constant.
    """
    from spoofscan.operators.timeseries import DEFAULT_BUCKET_WIDTH, dense_order_ids, time_bucket

    width = DEFAULT_BUCKET_WIDTH if bucket_width is None else bucket_width
    order, bucket = ["RX_time", "row_id"], time_bucket(F.col("RX_time"), width, F.col("row_id"))
    positioned = dense_order_ids(series, key, order, bucket, "_pos")
    spoofed = positioned.where(F.col("_y") == 1)
    runs = dense_order_ids(spoofed, key, order, bucket, "_sid")
    return runs.withColumn("_run", F.col("_pos") - F.col("_sid")).drop("_pos", "_sid")


def spoof_episodes(valid: DataFrame, bucket_width: float | None = None) -> DataFrame:
    """Maximal runs of consecutive spoofed rows in each satellite's series:
    first row, start and end receiver time, length."""
    series = valid.where(F.col("PRN").isNotNull()).select(
        "row_id", "PRN", "RX_time", F.coalesce(F.col("spoofed"), F.lit(0)).alias("_y")
    )
    first = F.min(F.struct("RX_time", "row_id"))
    last = F.max(F.struct("RX_time", "row_id"))
    episodes = episode_runs(series, bucket_width).groupBy("PRN", "_run").agg(
        first.alias("_first"), last.alias("_last"), F.count(F.lit(1)).alias("rows")
    )
    return episodes.select(
        "PRN",
        F.col("_first.row_id").alias("first_row_id"),
        F.col("_first.RX_time").alias("start_rx_time"),
        F.col("_last.RX_time").alias("end_rx_time"),
        F.col("rows").cast("bigint").alias("rows"),
    )


def episode_signatures(engineered: DataFrame, bucket_width: float | None = None, limit: int = BROADCAST_KEY_LIMIT) -> DataFrame:
    """What each attack episode did to the signal, against the satellite's authentic rows.

    Per episode: rows; mean and largest finite |residual_PD|; cn0_rise, the
    episode's mean CN0 minus the satellite's authentic mean; clock_shift, the
    same for clock_error (null when the satellite has no authentic row).
    Rows of the missing satellite id ('0') form no episodes.
    """
    series = engineered.where(F.col("PRN") != "0").select(
        "row_id", "PRN", "RX_time", F.col("spoofed").alias("_y"), "residual_PD", "CN0", "clock_error"
    )
    magnitude = _finite(F.abs(F.col("residual_PD")))
    episodes = episode_runs(series, bucket_width).groupBy("PRN", "_run").agg(
        F.min(F.struct("RX_time", "row_id")).alias("_first"),
        F.count(F.lit(1)).alias("rows"),
        F.avg(magnitude).alias("mean_abs_residual"),
        F.max(magnitude).alias("max_abs_residual"),
        F.avg("CN0").alias("_cn0"),
        F.avg("clock_error").alias("_clock"),
    )
    baseline = series.where(F.col("_y") == 0).groupBy("PRN").agg(
        F.avg("CN0").alias("_cn0_authentic"), F.avg("clock_error").alias("_clock_authentic")
    )
    joined = join_small_by_key(episodes, baseline, "PRN", limit)
    return joined.select(
        "PRN",
        F.col("_first.row_id").alias("first_row_id"),
        F.col("rows").cast("bigint").alias("rows"),
        "mean_abs_residual",
        "max_abs_residual",
        (F.col("_cn0") - F.col("_cn0_authentic")).alias("cn0_rise"),
        (F.col("_clock") - F.col("_clock_authentic")).alias("clock_shift"),
    )


# |residual_PD| above which a satellite's range rate and Doppler are taken to
# disagree, in m/s.
RESIDUAL_JUMP = 10.0


def epoch_consistency(engineered: DataFrame, residual_jump: float = RESIDUAL_JUMP) -> DataFrame:
    """Per receiver epoch (one RX_time): how many satellites move together.

    A single spoofer shifts every satellite it takes over at once, so epochs
    where many satellites show a range-Doppler disagreement, or where the
    clock offsets of the tracked satellites spread apart, stand out.  Columns:
    sats (distinct satellite ids), sats_spoofed (ids with a spoofed row),
    sats_residual_jump (ids with |residual_PD| above ``residual_jump``),
    clock_spread (sample deviation of clock_error over the epoch's rows, 0 for
    one row).  Rows of the missing id ('0') are left out.
    """
    series = engineered.where(F.col("PRN") != "0")
    jump = F.abs(F.col("residual_PD")) > F.lit(float(residual_jump))
    return series.groupBy("RX_time").agg(
        F.count_distinct("PRN").cast("bigint").alias("sats"),
        F.count_distinct(F.when(F.col("spoofed") == 1, F.col("PRN"))).cast("bigint").alias("sats_spoofed"),
        F.count_distinct(F.when(jump, F.col("PRN"))).cast("bigint").alias("sats_residual_jump"),
        F.coalesce(F.stddev_samp("clock_error"), F.lit(0.0)).alias("clock_spread"),
    )
