"""Command-line jobs, for ``spark-submit`` or ``python -m spoofscan``.

    features --train TRAIN --test TEST --out DIR [--format csv]
        Engineer each input on its own, write DIR/<name>_engineered sorted, and
        print each input's filter counts; a missing input is reported and skipped.
        Tables are Parquet, or headed text with ``--format csv``.
    train --data DIR [--refuse-infinite]
        Train, tune and save a detector from DIR/rx_obs.parquet; print the
        validation summary and the bundle folder.
    score --bundle BUNDLE --engineered TABLE --out DIR [--threshold T]
        Score an engineered table with a saved bundle; write DIR/predictions,
        DIR/predictions_csv (Id,spoofed) and DIR/report.

Stage outputs go below ``spark.checkpoint.dir``, which must name a shared folder.
``--shuffle-partitions`` before the command sets the shuffle width that adaptive execution starts from.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from spoofscan.session import configure


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="spoofscan")
    parser.add_argument("--shuffle-partitions", type=int, default=1000)
    sub = parser.add_subparsers(dest="command", required=True)

    features = sub.add_parser("features", help="engineer raw observation tables")
    features.add_argument("--train")
    features.add_argument("--test")
    features.add_argument("--out", required=True)
    features.add_argument("--format", choices=["parquet", "csv"], default="parquet")

    train = sub.add_parser("train", help="train, tune and save a detector bundle")
    train.add_argument("--data", required=True, help="folder holding rx_obs.parquet")
    train.add_argument("--refuse-infinite", action="store_true", help="stop at infinite features instead of clipping them")

    score = sub.add_parser("score", help="score engineered rows with a saved bundle")
    score.add_argument("--bundle", required=True)
    score.add_argument("--engineered", required=True)
    score.add_argument("--out", required=True)
    score.add_argument("--threshold", type=float)

    args = parser.parse_args(argv)
    spark = configure(SparkSession.builder.appName(f"spoofscan-{args.command}"), args.shuffle_partitions).getOrCreate()

    if args.command == "features":
        from spoofscan.plans.jobs import feature_job

        inputs = {name: path for name, path in (("train", args.train), ("test", args.test)) if path}
        feature_job(spark, inputs, args.out, args.format).show(truncate=False)
    elif args.command == "train":
        from spoofscan.plans import training
        from spoofscan.plans.detector_queries import detector_run

        run = detector_run(spark, args.data, training.FULL_BUDGET, "refuse" if args.refuse_infinite else "clip")
        run.summary.show(truncate=False)
        print(f"bundle: {run.bundle_path}")
    elif args.command == "score":
        from spoofscan.plans import training

        detector = training.load_bundle(spark, args.bundle)
        engineered = spark.read.parquet(args.engineered)
        training.score_and_write(detector, engineered, args.out, args.threshold)
        spark.read.parquet(f"{args.out}/report").show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
