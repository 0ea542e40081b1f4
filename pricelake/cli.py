"""Load, inspect and forecast daily fuel prices."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pricelake.plans import daily, stages
from pricelake.plans.runs import Run
from pricelake.plans.showcase import inspect_layers
from pricelake.plans.training import train_and_forecast
from pricelake.queries import analytics, ingest, loads, models, monitoring, streams
from pricelake.session import build_session
from pricelake.sources.inputs import Inputs
from pricelake.sources.service import LiveService
from pricelake.storage.lake import Lake
from pricelake.streaming import layers, monitors

QUERIES = {
    name: function
    for module in (ingest, loads, analytics, monitoring, streams, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

STREAMS = {
    "bronze": ("history_responses", layers.ingest_bronze),
    "layers": ("history_responses", layers.refresh_layers),
    "states": ("silver_prices", layers.track_state_statistics),
    "board": ("history_responses", monitors.track_current_prices),
    "health": ("history_responses", monitors.track_fetch_health),
}

_ARGUMENTS = {
    "--input": {"required": True, "help": "folder of input tables"},
    "--lake": {"required": True, "help": "root folder of the lake"},
    "--reports": {"required": True, "help": "new folder for the job's reports"},
    "--output": {
        "help": "write the result here as Parquet instead of showing its first rows"
    },
    "--keep": {
        "help": "folder for the model or reports that a model query also delivers"
    },
    "--run-id": {
        "help": "give the id of a stopped run to resume it (default: a new run)"
    },
    "--run-date": {
        "type": date.fromisoformat,
        "help": "end of the trends (default: newest day)",
    },
    "--live": {
        "action": "store_true",
        "help": "ask the price service instead of saved answers",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on a faulty quote instead of skipping it",
    },
    "--every": {
        "help": "keep polling, e.g. '5 minutes' (default: stop once caught up)"
    },
    "stream": {"choices": STREAMS},
    "query": {
        "choices": sorted(QUERIES),
        "metavar": "query",
        "help": "one of those listed below",
    },
    "statement": {
        "help": "Spark SQL over bronze, silver, state_analytics, run_log, ..."
    },
}
_RUN = ("--lake", "--run-id", "--run-date")

Options = argparse.Namespace


def _build_run(options: Options) -> Run:
    return Run(options.run_id or Run().run_id, options.run_date)


def _get_live_service(spark: SparkSession, options: Options) -> LiveService | None:
    return LiveService.from_environment(spark) if options.live else None


def _write_or_show(df: DataFrame, output_path: str | None = None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=60)


def _daily(spark: SparkSession, options: Options) -> None:
    """Load the tracked cities' prices through all layers."""
    run = _build_run(options)
    service = _get_live_service(spark, options)
    paths = options.input, options.lake
    daily.run_daily(
        spark, *paths, run.run_id, run.run_date, service=service, strict=options.strict
    )


def _adopt(spark: SparkSession, options: Options) -> None:
    """Bootstrap a lake from existing bronze, silver and audit tables."""
    inputs = Inputs(spark, options.input)
    daily.bootstrap_tables(
        Lake(spark, options.lake), inputs, *filter(inputs.has, daily.BOOTSTRAP_TABLES)
    )


def _first_load(spark: SparkSession, options: Options) -> None:
    """Create the tables and run the initial load from all saved responses."""
    responses_df = Inputs(spark, options.input).history_responses
    daily.load_archive(Lake(spark, options.lake), _build_run(options), responses_df)


def _replay(spark: SparkSession, options: Options) -> None:
    """Backfill from saved responses, with one run per day."""
    daily.replay_days(
        Lake(spark, options.lake), Inputs(spark, options.input).history_responses
    )


def _rebuild(spark: SparkSession, options: Options) -> None:
    """Rebuild silver and gold from bronze."""
    daily.rebuild_layers(Lake(spark, options.lake), _build_run(options))


def _bronze(spark: SparkSession, options: Options) -> None:
    """Run only the bronze stage."""
    lake = Lake(spark, options.lake)
    inputs = Inputs(spark, options.input)
    daily.extract_tracked(
        lake, _build_run(options), inputs, _get_live_service(spark, options)
    )


def _silver(spark: SparkSession, options: Options) -> None:
    """Run only the silver stage."""
    stages.load_silver(
        Lake(spark, options.lake), _build_run(options), strict=options.strict
    )


def _gold(spark: SparkSession, options: Options) -> None:
    """Run only the gold stage."""
    stages.load_gold(Lake(spark, options.lake), _build_run(options))


def _metrics(spark: SparkSession, options: Options) -> None:
    """Publish the latest national metrics and layer size metrics."""
    lake = Lake(spark, options.lake)
    run = _build_run(options)
    stages.publish_metrics(lake, run)
    stages.publish_size_metrics(lake, run)


def _compact(spark: SparkSession, options: Options) -> None:
    """Compact each layer's patches and bootstrapped files into new data files."""
    lake = Lake(spark, options.lake)
    for table in (lake.bronze, lake.silver, lake.state_analytics):
        table.rewrite()


def _stream(spark: SparkSession, options: Options) -> None:
    """Run a streaming query that updates tables as input files arrive."""
    table_name, start_stream = STREAMS[options.stream]
    stream_df = Inputs(spark, options.input).stream(table_name)
    start_stream(stream_df, Lake(spark, options.lake), options.every).awaitTermination()


def _showcase(spark: SparkSession, options: Options) -> None:
    """Preview each layer."""
    lake = Lake(spark, options.lake)
    layer_dfs = lake.bronze.read(), lake.silver.read(), lake.state_analytics.read()
    for name, report_df in inspect_layers(*layer_dfs, options.reports).items():
        print(name)
        _write_or_show(report_df)


def _forecast(spark: SparkSession, options: Options) -> None:
    """Tune and evaluate both models, and forecast a year ahead."""
    _write_or_show(
        train_and_forecast(Lake(spark, options.lake).silver.read(), options.reports)[
            "report"
        ]
    )


def _query(spark: SparkSession, options: Options) -> None:
    """Run a predefined query on a directory of input tables."""
    query_kwargs = {"output_folder": options.keep} if options.keep else {}
    _write_or_show(
        QUERIES[options.query](spark, options.input, **query_kwargs), options.output
    )


def _sql(spark: SparkSession, options: Options) -> None:
    """Run a Spark SQL statement against the lake's tables."""
    Lake(spark, options.lake).register_views()
    _write_or_show(spark.sql(options.statement), options.output)


_COMMANDS: dict[str, tuple[Callable[[SparkSession, Options], None], Sequence[str]]] = {
    "daily": (_daily, ["--input", *_RUN, "--live", "--strict"]),
    "adopt": (_adopt, ["--input", "--lake"]),
    "first-load": (_first_load, ["--input", *_RUN]),
    "replay": (_replay, ["--input", "--lake"]),
    "rebuild": (_rebuild, _RUN),
    "bronze": (_bronze, ["--input", *_RUN, "--live"]),
    "silver": (_silver, [*_RUN, "--strict"]),
    "gold": (_gold, _RUN),
    "metrics": (_metrics, _RUN),
    "compact": (_compact, ["--lake"]),
    "stream": (_stream, ["stream", "--input", "--lake", "--every"]),
    "showcase": (_showcase, ["--lake", "--reports"]),
    "forecast": (_forecast, ["--lake", "--reports"]),
    "query": (_query, ["query", "--input", "--output", "--keep"]),
    "sql": (_sql, ["statement", "--lake", "--output"]),
}


def parse_arguments(argv: Sequence[str] | None = None) -> Options:
    """Parse command-line arguments, storing the selected command's handler in `action`."""
    parser = argparse.ArgumentParser(prog="pricelake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    query_parser = subparsers.choices["query"]
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}\n    {query.__doc__}" for name, query in QUERIES.items()
    )
    options = parser.parse_args(argv)
    if getattr(options, "keep", None):
        if "output_folder" not in inspect.signature(QUERIES[options.query]).parameters:
            parser.error(f"{options.query} delivers nothing to keep")
    return options


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Failures exit with a non-zero status so the scheduler can retry."""
    options = parse_arguments(argv)
    options.action(SparkSession.getActiveSession() or build_session(), options)
