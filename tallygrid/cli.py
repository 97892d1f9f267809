"""Command-line interface for the end-to-end jobs: ``python -m tallygrid <job> ...``."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallygrid.functions.draws import DEFAULT_SEED
from tallygrid.jobs.item_reports import (
    run_distinct_items_report,
    run_frequent_items_report,
)
from tallygrid.jobs.point_loading import PointLoader, export_clean_points
from tallygrid.jobs.point_reports import (
    ZeroRadiusError,
    run_kcenter_outliers,
    run_outlier_report,
)
from tallygrid.parameters import ParameterError
from tallygrid.queries import all_queries
from tallygrid.sources.feeds import read_parquet_stream, read_text_stream
from tallygrid.sources.stores import VersionedOutput
from tallygrid.sources.tables import SCHEMAS
from tallygrid.streaming.job import OutOfOrderError

_JobHandler = Callable[[SparkSession, argparse.Namespace], DataFrame]

_OPTIONS = {
    "--distance": dict(
        type=float, required=True, help="distance D that makes points neighbors"
    ),
    "--max-neighbors": dict(
        type=int, required=True, help="most neighbors M that an outlier has"
    ),
    "--top": dict(
        type=int, default=10, help="number K of outliers and of cells to list"
    ),
    "--partitions": dict(type=int, help="number L of tasks; never changes the result"),
    "--centers": dict(type=int, required=True, help="number K of centers"),
    "--buckets": dict(
        type=int, help="number L of coreset buckets; default sqrt(points / K)"
    ),
    "--skip-exact": dict(action="store_true", help="report only what the grid tells"),
    "--strict": dict(
        action="store_true", help="fail on a bad line instead of setting it aside"
    ),
    "--n": dict(type=int, required=True, help="number of items to process"),
    "--phi": dict(
        type=float, required=True, help="share from which an item is frequent"
    ),
    "--epsilon": dict(type=float, required=True, help="error allowed in that share"),
    "--delta": dict(
        type=float, required=True, help="allowed chance of missing a frequent item"
    ),
    "--seed": dict(type=int, default=DEFAULT_SEED, help="seed of the samplers"),
    "--threshold": dict(type=int, required=True, help="stream length at which to stop"),
    "--format": dict(
        choices=("text", "parquet"),
        default="text",
        help="bare lines, or item_lines rows",
    ),
    "--follow": dict(
        action="store_true", help="wait for more files until the job is complete"
    ),
    "--name": dict(required=True, help="one of the queries below"),
}


def _open_input_feed(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    if given.format == "text":
        return read_text_stream(spark, given.input)
    return read_parquet_stream(spark, given.input, SCHEMAS["item_lines"])


def _run_outliers_command(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """report the exact and the grid outliers of x,y text files"""
    return run_outlier_report(
        spark,
        given.input,
        given.output,
        given.distance,
        given.max_neighbors,
        given.top,
        given.partitions,
        exact=not given.skip_exact,
        strict=given.strict,
    )


def _run_kcenter_command(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """cluster x,y text files and count the grid outliers at the clustering radius"""
    return run_kcenter_outliers(
        spark,
        given.input,
        given.output,
        given.max_neighbors,
        given.centers,
        given.buckets,
        strict=given.strict,
    )


def _frequent(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """find a feed's frequent items exactly and by two samplers"""
    return run_frequent_items_report(
        _open_input_feed(spark, given),
        given.output,
        given.n,
        given.phi,
        given.epsilon,
        given.delta,
        seed=given.seed,
        follow=given.follow,
    )


def _run_distinct_command(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """count a feed's items and distinct integers up to a threshold"""
    feed = _open_input_feed(spark, given)
    return run_distinct_items_report(
        feed, given.output, given.threshold, follow=given.follow
    )


def _run_load_command(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """load x,y text files into a typed table, quarantining bad lines"""
    loader = PointLoader(spark, given.output)
    loader.load_files(given.input, strict=given.strict)
    return loader.verdicts().groupBy("status").count()


def _run_export_command(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """write a Parquet point table as x,y text files, without its outliers"""
    points = spark.read.schema(SCHEMAS["points"]).parquet(given.input)
    return export_clean_points(
        points, given.output, given.distance, given.max_neighbors
    )


def _run_query_command(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """run a ready-made query on a folder of the standard tables"""
    queries = all_queries()
    if given.name not in queries:
        raise ParameterError(
            f"there is no query named {given.name!r}; see 'query --help'"
        )
    sink = VersionedOutput(spark, given.output)
    sink.write(result=queries[given.name](spark, given.input))
    return sink.read("result")


_JOBS: dict[str, tuple[_JobHandler, str]] = {
    "outliers": (
        _run_outliers_command,
        "--distance --max-neighbors --top --partitions --skip-exact --strict",
    ),
    "kcenter": (_run_kcenter_command, "--max-neighbors --centers --buckets --strict"),
    "frequent": (_frequent, "--n --phi --epsilon --delta --seed --format --follow"),
    "distinct": (_run_distinct_command, "--threshold --format --follow"),
    "load": (_run_load_command, "--strict"),
    "export": (_run_export_command, "--distance --max-neighbors"),
    "query": (_run_query_command, "--name"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallygrid")
    subparsers = parser.add_subparsers(required=True)
    for name, (job, options) in _JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("input", help="file or folder to read")
        subparser.add_argument(
            "output", help="folder for the results and the job's state"
        )
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.add_argument(
            "--show", type=int, default=100, help="rows of the result to print"
        )
    query_descriptions = (
        f"{name}\n    {query.__doc__}" for name, query in all_queries().items()
    )
    subparsers.choices["query"].epilog = "\n".join(query_descriptions)
    subparsers.choices["query"].formatter_class = argparse.RawDescriptionHelpFormatter
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected job and print the first rows of its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("tallygrid").getOrCreate()
    try:
        result = args.job(spark, args)
    except (
        ParameterError,
        ZeroRadiusError,
        OutOfOrderError,
        FileNotFoundError,
    ) as error:
        parser.error(str(error))
    sort_columns = (
        [result.columns[0], "rank"] if "rank" in result.columns else result.columns[:1]
    )
    result.orderBy(*sort_columns).show(args.show, truncate=False)
