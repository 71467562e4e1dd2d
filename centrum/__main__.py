"""Command line: ``python -m centrum INPUT OUTPUT K COLUMN... [options]``.

Clusters the chosen 0-based comma-separated fields of INPUT into K groups and
writes each usable line with its cluster appended to OUTPUT, and the model to
OUTPUT-centroids.  Run it through ``spark-submit`` on a cluster.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from centrum.plans.files import cluster_file, label_file


def main(argv: list[str] | None = None) -> int:
    ap = argparse.ArgumentParser(prog="centrum", description=__doc__.splitlines()[0])
    ap.add_argument("input")
    ap.add_argument("output")
    ap.add_argument("k", type=int)
    ap.add_argument("columns", type=int, nargs="+")
    ap.add_argument("--start-model", help="saved model (cluster, centroid) to start from instead of sampling")
    ap.add_argument("--seed", type=int, default=42)
    ap.add_argument("--max-iter", type=int, default=100)
    ap.add_argument("--epsilon", type=float, default=0.1)
    ap.add_argument("--single-file", action="store_true")
    ap.add_argument("--label-only", action="store_true", help="label INPUT with --start-model without fitting")
    ap.add_argument("--rounds", metavar="DIR", help="save the centroids here every round; a stopped job continues from them")
    args = ap.parse_args(argv)
    spark = SparkSession.builder.appName("centrum").getOrCreate()
    if not spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(args.output.rstrip("/") + "-work")
    if args.label_only:
        if not args.start_model:
            ap.error("--label-only needs --start-model")
        n = label_file(spark, args.input, args.output, args.start_model, args.columns, single_file=args.single_file)
        print(f"labeled {n} lines with {args.start_model}")
        return 0
    result = cluster_file(
        spark, args.input, args.output, args.k, args.columns, start_model=args.start_model, seed=args.seed,
        max_iter=args.max_iter, epsilon=args.epsilon, single_file=args.single_file,
        rounds_dir=args.rounds,
        on_round=lambda now: print(f"round {now.rounds}: largest squared shift {now.shifts.max():.6g}", flush=True),
    )
    state = "converged" if result.converged else "stopped unconverged"
    print(f"{state} after {result.rounds} rounds; model in {args.output}-centroids")
    return 0


if __name__ == "__main__":
    sys.exit(main())
