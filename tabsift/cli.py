"""The command line: cluster or mine a CSV dataset, or serve a table of such requests."""

from __future__ import annotations

import argparse
import json
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from tabsift.operators.clustering.kmeans import (
    DEFAULT_K,
    DEFAULT_MAX_ITER,
    DEFAULT_SEED,
    DEFAULT_TOLERANCE,
)
from tabsift.operators.mining.frequent import DEFAULT_MIN_SUPPORT
from tabsift.plans.cluster_job import cluster_csv
from tabsift.plans.mine_job import ITEMSETS_DIR, mine_csv
from tabsift.plans.requests import serve_clustering_requests, serve_mining_requests
from tabsift.session import build_session
from tabsift.sources.csv_files import DIALECTS
from tabsift.sources.line_archive import LineArchive


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a subcommand and return its exit code."""
    options = _build_parser().parse_args(argv)
    try:
        return options.run(spark or build_session(options.master), options)
    except (ValueError, FileExistsError, AnalysisException) as error:
        print(f"tabsift: {error}", file=sys.stderr)
        return 1


def _build_parser() -> argparse.ArgumentParser:
    clustering_args = argparse.ArgumentParser(add_help=False)
    clustering_args.add_argument(
        "--k", type=int, default=DEFAULT_K, help="number of clusters (%(default)s)"
    )
    clustering_args.add_argument(
        "--max-iter",
        type=int,
        default=DEFAULT_MAX_ITER,
        help="iteration limit (%(default)s)",
    )
    clustering_args.add_argument(
        "--tolerance",
        type=float,
        default=DEFAULT_TOLERANCE,
        help="stop once no center moves farther (%(default)s)",
    )
    mining_args = argparse.ArgumentParser(add_help=False)
    mining_args.add_argument(
        "--min-support",
        type=float,
        default=DEFAULT_MIN_SUPPORT,
        help="least share of rows per itemset (%(default)s)",
    )
    io_args = argparse.ArgumentParser(add_help=False)
    io_args.add_argument(
        "input_path", help="a CSV file, a folder of them, or a pattern"
    )
    io_args.add_argument("output_dir", help="the folder that receives the results")
    io_args.add_argument(
        "--dialect",
        choices=DIALECTS,
        default="plain",
        help="whether quotes wrap fields (%(default)s)",
    )

    parser = argparse.ArgumentParser(prog="tabsift", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    cluster_parser = subparsers.add_parser(
        "cluster",
        parents=[io_args, clustering_args],
        help="label every row with a k-means cluster",
    )
    cluster_parser.add_argument(
        "--seed", type=int, default=DEFAULT_SEED, help="random seed (%(default)s)"
    )
    cluster_parser.add_argument(
        "--max-levels",
        type=int,
        help="fail if a column has more levels than this (no limit)",
    )
    cluster_parser.set_defaults(run=_run_cluster_command)

    subparsers.add_parser(
        "mine", parents=[io_args, mining_args], help="list the frequent itemsets"
    ).set_defaults(run=_mine)

    serve_parser = subparsers.add_parser(
        "serve",
        parents=[clustering_args, mining_args],
        help="answer a table of requests",
    )
    serve_parser.add_argument("requests", help="Parquet table of requests")
    serve_parser.add_argument(
        "lines",
        nargs="?",
        help="Parquet table of lines; without it, datasets are CSV paths",
    )
    serve_parser.add_argument("output_dir", help="the folder that receives the results")
    serve_parser.set_defaults(run=_run_serve_command)
    return parser


def _run_cluster_command(spark: SparkSession, options: argparse.Namespace) -> int:
    param_names = ("k", "max_iter", "seed", "dialect", "max_levels", "tolerance")
    params = {name: getattr(options, name) for name in param_names}
    result = cluster_csv(spark, options.input_path, options.output_dir, **params)
    encoding = result.encoding
    print(
        f"{encoding.n_rows} rows, {encoding.width} slots, wssse {result.model.wssse:.6g}: see {options.output_dir}"
    )
    return 0


def _mine(spark: SparkSession, options: argparse.Namespace) -> int:
    itemsets_df = mine_csv(
        spark,
        options.input_path,
        options.output_dir,
        options.min_support,
        options.dialect,
    )
    print(f"{itemsets_df.count()} itemsets: see {options.output_dir}/{ITEMSETS_DIR}")
    return 0


def _run_serve_command(spark: SparkSession, options: argparse.Namespace) -> int:
    """Process the requests and print one JSON line for each. Return exit code 1 if any request failed."""
    archive = LineArchive(spark.read.parquet(options.lines)) if options.lines else None
    common_args = spark.read.parquet(options.requests), archive, options.output_dir
    responses = [
        *serve_clustering_requests(
            *common_args, options.k, options.max_iter, tolerance=options.tolerance
        ).collect(),
        *serve_mining_requests(*common_args, options.min_support).collect(),
    ]
    for response in sorted(responses, key=lambda response: response.request_id):
        print(json.dumps(response.asDict(), ensure_ascii=False))
    return int(any(response.status == "failed" for response in responses))
