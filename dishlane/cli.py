"""The command line: ``python -m dishlane <job> ...``. Each job prints the folder that it wrote."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dishlane.analysis import queries as analysis_queries
from dishlane.features import queries as feature_queries
from dishlane.features.customers import CleaningRules
from dishlane.features.interactions import publish_interactions
from dishlane.plans import (
    corrections,
    end_to_end,
    explore,
    load,
    new_customers,
    preprocess,
    recommend,
    score,
)
from dishlane.plans import queries as job_queries
from dishlane.plans.checkup import run_model_monitoring
from dishlane.plans.training_table import run_training_table
from dishlane.profiling import queries as profiling_queries
from dishlane.recommend import queries as recommend_queries
from dishlane.recommend.checkup import Tolerances
from dishlane.recommend.forest import ForestSettings, NoTrainingData
from dishlane.runtime import build_session
from dishlane.sources import schemas, versions
from dishlane.sources.delivery import read_delivery_lines
from dishlane.sources.errors import InputError
from dishlane.sources.inputs import input_paths, load_input
from dishlane.streaming import orders as order_streams
from dishlane.streaming import queries as streaming_queries
from dishlane.streaming import scoring

Arguments = argparse.Namespace

STREAMS = {
    "order-intake": order_streams.OrderIntake,
    "interaction-matrix": order_streams.InteractionMatrixStream,
    "vendor-popularity": order_streams.VendorPopularityStream,
    "customer-order-stats": order_streams.CustomerOrderStatsStream,
    "daily-vendor-orders": order_streams.DailyVendorOrders,
    "customer-cleaning": scoring.CustomerCleaningStream,
    "location-clusters": scoring.LocationClusterStream,
    "requests": scoring.RequestStream,
}

_MODULES = (
    job_queries,
    profiling_queries,
    feature_queries,
    recommend_queries,
    analysis_queries,
    streaming_queries,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        print(args.job(spark or build_session(f"dishlane {args.command}"), args))
    except (InputError, NoTrainingData) as error:
        parser.exit(1, f"error: {error}\n")


def _load(spark: SparkSession, args: Arguments) -> str:
    """Load a delivery of CSV files into six typed Parquet tables and a quarantine."""
    run = load.run_strict_load if args.strict else load.run_load
    return run(read_delivery_lines(spark, args.delivery), args.output)


def _explore(spark: SparkSession, args: Arguments) -> str:
    """Profile the six inputs into a folder of reports."""
    return explore.run_explore(
        spark, _paths(spark, args), args.output, _build_cleaning_rules(args)
    )


def _preprocess(spark: SparkSession, args: Arguments) -> str:
    """Build the four feature tables from the six inputs."""
    return preprocess.run_preprocess(
        spark, _paths(spark, args), args.output, _build_cleaning_rules(args)
    )


def _fit(spark: SparkSession, args: Arguments) -> str:
    """Fit the customer preprocessing and save it."""
    return new_customers.run_fit(
        spark, _paths(spark, args), args.output, _build_cleaning_rules(args)
    )


def _apply(spark: SparkSession, args: Arguments) -> str:
    """Give the new customers of a delivery their features, with saved preprocessing."""
    return new_customers.run_apply(
        args.state, read_delivery_lines(spark, args.delivery), args.output
    ).folder


def _history(spark: SparkSession, args: Arguments) -> str:
    """Write a training table: every order with its features as known when it was placed."""
    return run_training_table(spark, args.orders, args.output)


def _recommend(spark: SparkSession, args: Arguments) -> str:
    """Train the random forest on a feature folder and submit its best vendor."""
    settings = ForestSettings(args.trees, args.depth, args.seed)
    return recommend.run_forest_submission(
        spark,
        args.features,
        args.output,
        args.requests,
        args.single_file,
        settings=settings,
        trained=args.trained,
    ).folder


def _checkup(spark: SparkSession, args: Arguments) -> str:
    """Hold a trained forest against a newer feature folder, and advise whether to fit it again."""
    tolerances = Tolerances(args.stability_index, args.error_ratio)
    return run_model_monitoring(
        spark, args.trained, args.features, args.output, tolerances
    )


def _popular(spark: SparkSession, args: Arguments) -> str:
    """Submit the most ordered vendor, without a model."""
    return recommend.run_popularity_submission(
        spark, args.orders, args.requests, args.output, args.single_file
    ).folder


def _personalize(spark: SparkSession, args: Arguments) -> str:
    """Train the ranking model and submit each test location's own best vendor."""
    paths = _paths(spark, args)
    return recommend.run_personalized_submission(
        spark, paths, args.output, args.single_file
    ).folder


def _score(spark: SparkSession, args: Arguments) -> str:
    """Score submissions against the orders that their requests placed later."""
    return score.run_scoring(
        spark,
        dict(args.submission),
        args.requests,
        args.orders,
        args.later_orders,
        args.output,
    )


def _run(spark: SparkSession, args: Arguments) -> str:
    """Take a delivery through every stage to the submission. Run it again to resume."""
    return end_to_end.run_end_to_end(
        spark, args.delivery, args.output, _build_cleaning_rules(args), args.single_file
    ).folder


def _correct(spark: SparkSession, args: Arguments) -> str:
    """Merge a feed of order updates into the stored orders, and publish the refreshed matrix."""
    feed = load_input(
        spark, args.updates, schemas.ORDER_UPDATES, schemas.ORDER_UPDATES.names
    )
    store = corrections.OrderStore(spark, args.output)
    store.start(
        load_input(spark, args.orders, schemas.ORDERS, schemas.ORDER_COLUMNS),
        with_matrix=True,
    )
    for batch in corrections.split_feed_into_batches(feed, args.batches):
        store.apply(batch)
    publish_interactions(store.interactions(), f"{args.output}/matrix")
    return versions.current_path(spark, f"{args.output}/matrix")


def _stream(spark: SparkSession, args: Arguments) -> str:
    """Follow a folder of arriving Parquet files. Run it again to resume."""
    kind = STREAMS[args.name]
    if not issubclass(kind, scoring.ScoringJob):
        job = kind(spark, args.output)
    elif args.train:
        job = kind(spark, args.output, load_input(spark, args.train, kind.train_schema))
    else:
        raise InputError(f"The {args.name} stream needs --train")
    job.follow(args.source, args.every)
    return args.output


def _query(spark: SparkSession, args: Arguments) -> str:
    """Run one query on a folder of Parquet tables and publish its result as Parquet."""
    with versions.publish(
        spark, args.output, query=args.name, source=args.data_dir
    ) as path:
        QUERIES[args.name](spark, args.data_dir).write.parquet(path)
    return path


def _paths(spark: SparkSession, args: Arguments) -> dict[str, str]:
    in_folder = (
        input_paths(versions.current_path(spark, args.data_dir), args.format)
        if args.data_dir
        else {}
    )
    return in_folder | {
        name: path for name in schemas.INPUT_FILES if (path := getattr(args, name))
    }


def _build_cleaning_rules(args: Arguments) -> CleaningRules:
    return CleaningRules(args.year, args.as_of.isoformat())


def _build_parser() -> argparse.ArgumentParser:
    inputs, rules, submission, delivery = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    inputs.add_argument(
        "--data-dir",
        help="folder with the six inputs as <name>.<format>, or the output of load",
    )
    inputs.add_argument(
        "--format",
        choices=["csv", "parquet"],
        default="csv",
        help="of the files in --data-dir",
    )
    for name in schemas.INPUT_FILES:
        inputs.add_argument(
            f"--{name.replace('_', '-')}",
            metavar="PATH",
            help="overrides --data-dir for this input",
        )
    rules.add_argument(
        "--year",
        type=int,
        default=date.today().year,
        help="year that ages count to (default: now)",
    )
    rules.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=CleaningRules.as_of,
        help="end of account ages",
    )
    submission.add_argument(
        "--single-file",
        action="store_true",
        help="write the submission as one sorted file",
    )
    delivery.add_argument(
        "--delivery", required=True, help="folder of <input table>/<file>.csv"
    )

    parser = argparse.ArgumentParser(
        prog="dishlane", description="Batch and streaming jobs for marketplace data."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def command(
        job: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(
            job.__name__.lstrip("_"), parents=shared, help=job.__doc__
        )
        options.add_argument("--output", required=True, help="folder to publish in")
        options.set_defaults(job=job)
        return options

    command(_load, delivery).add_argument(
        "--strict", action="store_true", help="load each file whole or not at all"
    )
    command(_explore, inputs, rules)
    command(_preprocess, inputs, rules)
    command(_fit, inputs, rules)
    command(_apply, delivery).add_argument(
        "--state", required=True, help="the --output of fit or preprocess"
    )
    command(_history).add_argument(
        "--orders", required=True, help="orders with ordered_at and received_at"
    )
    forest = command(_recommend, submission)
    forest.add_argument("--features", required=True, help="the --output of preprocess")
    forest.add_argument(
        "--requests",
        help="locations to answer; by default 0 to 6 of every test customer",
    )
    forest.add_argument(
        "--trained",
        help="the --output of an earlier run, whose forest is used instead of a new one",
    )
    for setting in ("trees", "depth", "seed"):
        default = getattr(ForestSettings, setting)
        forest.add_argument(
            f"--{setting}",
            type=int,
            default=default,
            help="of the forest (default: %(default)s)",
        )
    checkup = command(_checkup)
    checkup.add_argument("--trained", required=True, help="the --output of recommend")
    checkup.add_argument(
        "--features", required=True, help="the --output of a later preprocess"
    )
    for limit in ("stability_index", "error_ratio"):
        option = f"--{limit.replace('_', '-')}"
        default = getattr(Tolerances, limit)
        checkup.add_argument(
            option,
            type=float,
            default=default,
            help="the highest to accept (default: %(default)s)",
        )
    popular = command(_popular, submission)
    popular.add_argument("--orders", required=True)
    popular.add_argument("--requests", required=True)
    command(_personalize, inputs, submission)
    scoring_job = command(_score)
    scoring_job.add_argument(
        "--submission",
        nargs=2,
        metavar=("NAME", "PATH"),
        action="append",
        required=True,
    )
    scoring_job.add_argument("--requests", required=True)
    scoring_job.add_argument(
        "--orders",
        required=True,
        help="earlier orders, which tell returning customers from new",
    )
    scoring_job.add_argument("--later-orders", required=True)
    command(_run, delivery, rules, submission)
    correct = command(_correct)
    correct.add_argument(
        "--orders", required=True, help="the original orders, stored on the first run"
    )
    correct.add_argument("--updates", required=True)
    correct.add_argument(
        "--batches", type=int, default=1, help="commit the feed in this many steps"
    )
    stream = command(_stream)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--source", required=True, help="folder in which Parquet files arrive"
    )
    stream.add_argument(
        "--train",
        help="the train customers, locations or orders that a scoring stream learns from",
    )
    stream.add_argument(
        "--every",
        help="interval such as '1 minute'; by default stop when the source is used up",
    )
    query = command(_query)
    query.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="one of: %(choices)s"
    )
    query.add_argument("--data-dir", required=True)
    return parser
