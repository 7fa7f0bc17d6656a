"""Run the training, scoring and streaming jobs from the command line."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tabwright.errors import FlagIntegrityError, MissingColumnsError, SharedFolderError
from tabwright.plans.retail import evaluation, inference
from tabwright.plans.retail import training as retail_training
from tabwright.plans.retail.transactions import STRICT_DATE_FORMATS
from tabwright.plans.risk import reporting
from tabwright.plans.risk import training as risk_training
from tabwright.plans.wine import comparison
from tabwright.runtime.session import session_builder
from tabwright.runtime.storage import CHECKPOINT_DIR_CONFIG_KEY
from tabwright.sources.bundles import load_bundle
from tabwright.sources.sinks import write_table
from tabwright.sources.tables import read_parquet
from tabwright.streaming import risk as risk_streams
from tabwright.streaming import runs, sales

Arguments = argparse.Namespace

_CLI_OPTIONS = {
    "input": {
        "required": True,
        "help": "a Parquet table; training jobs also take a CSV file",
    },
    "inbox": {"required": True, "help": "the folder in which Parquet files arrive"},
    "model": {
        "required": True,
        "help": "a saved bundle, or a folder of exported model tables",
    },
    "output": {"required": True, "help": "the folder for everything the job writes"},
    "fallback-folder": {
        "help": "where to take the first CSV file from if the input is absent"
    },
    "date-layouts": {
        "nargs": "+",
        "default": STRICT_DATE_FORMATS,
        "help": "how dates are written, such as dd/MM/yyyy",
    },
    "shared-folder": {
        "help": f"a folder for working files that all executors reach; default: {CHECKPOINT_DIR_CONFIG_KEY}"
    },
    "files-per-batch": {
        "type": int,
        "default": 1_000,
        "help": "the most files in one batch",
    },
    "state-partitions": {
        "type": int,
        "help": "partitions for the ids seen; fixed by the first start",
    },
    "keep-running": {
        "action": "store_true",
        "help": "wait for more files instead of stopping when caught up",
    },
}
_SCORING_OPTIONS = ("input", "model", "output")
_STREAMING_OPTIONS = (
    "inbox",
    "output",
    "files-per-batch",
    "state-partitions",
    "keep-running",
)


def train_risk(spark: SparkSession, given: Arguments) -> DataFrame:
    """Profile clinical records, then tune, evaluate and save a random forest risk model."""
    return risk_training.run_training(spark, given.input, given.output)


def report_risk(spark: SparkSession, given: Arguments) -> DataFrame:
    """Write a risk report or an error for each patient request."""
    return reporting.run_reports(
        read_parquet(spark, given.input), given.model, given.output
    )


def score_records(spark: SparkSession, given: Arguments) -> DataFrame:
    """Batch-score a table of clinical records with a saved risk model."""
    scored = reporting.score_records(
        read_parquet(spark, given.input), reporting.load_model(spark, given.model)
    )
    return write_table(scored, f"{given.output}/scores")


def compare_wine(spark: SparkSession, given: Arguments) -> DataFrame:
    """Tune and rank four tree ensembles on wine quality, and save the best model."""
    return comparison.run_comparison(spark, given.input, given.output)


def grade_wine(spark: SparkSession, given: Arguments) -> DataFrame:
    """Predict the quality grade of wine samples with the saved best model."""
    graded = comparison.grade_samples(
        read_parquet(spark, given.input), load_bundle(spark, given.model)
    )
    return write_table(graded, f"{given.output}/grades")


def train_retail(spark: SparkSession, given: Arguments) -> DataFrame:
    """Train, evaluate and save one classifier per retail target."""
    return retail_training.run_training(
        spark, given.input, given.output, given.fallback_folder, given.date_layouts
    )


def infer_sales(spark: SparkSession, given: Arguments) -> DataFrame:
    """Write the top three predicted classes per target for each sale request."""
    return inference.run_inference(
        read_parquet(spark, given.input), given.model, given.output
    )


def evaluate_retail(spark: SparkSession, given: Arguments) -> DataFrame:
    """Evaluate saved retail models on labelled transactions."""
    return evaluation.run_evaluation(
        read_parquet(spark, given.input), given.model, given.output
    )


def replay_exemplar(spark: SparkSession, given: Arguments) -> DataFrame:
    """Smoke-test a retail model bundle by scoring its saved example input."""
    return inference.replay_exemplar(spark, given.model)


def stream_risk_reports(spark: SparkSession, given: Arguments) -> None:
    """Append a risk report for each incoming patient request."""
    requests = _read_input_stream(spark, given, risk_streams.REQUEST_SCHEMA)
    risk_streams.start_reports(
        requests, given.model, _build_run_config(given)
    ).awaitTermination()


def stream_latest_risk(spark: SparkSession, given: Arguments) -> None:
    """Maintain the latest risk score for each patient."""
    requests = _read_input_stream(spark, given, risk_streams.REQUEST_SCHEMA)
    risk_streams.start_latest_risk(
        requests, given.model, _build_run_config(given)
    ).awaitTermination()


def stream_daily_bands(spark: SparkSession, given: Arguments) -> None:
    """Maintain daily counts of patient requests by risk band."""
    requests = _read_input_stream(spark, given, risk_streams.REQUEST_SCHEMA)
    risk_streams.start_daily_bands(
        requests, given.model, _build_run_config(given)
    ).awaitTermination()


def stream_daily_metrics(spark: SparkSession, given: Arguments) -> None:
    """Update each risk model's daily metrics as scored outcomes arrive."""
    score_log = _read_input_stream(spark, given, risk_streams.SCORE_SCHEMA)
    risk_streams.start_daily_metrics(
        score_log, _build_run_config(given)
    ).awaitTermination()


def stream_sale_replies(spark: SparkSession, given: Arguments) -> None:
    """Append the prediction responses for each incoming sale request."""
    requests = _read_input_stream(spark, given, sales.REQUEST_SCHEMA)
    sales.start_replies(
        requests, given.model, _build_run_config(given)
    ).awaitTermination()


_JOB_OPTIONS: dict[Callable, Sequence[str]] = {
    train_risk: ("input", "output"),
    report_risk: _SCORING_OPTIONS,
    score_records: _SCORING_OPTIONS,
    compare_wine: ("input", "output"),
    grade_wine: _SCORING_OPTIONS,
    train_retail: ("input", "fallback-folder", "date-layouts", "output"),
    infer_sales: _SCORING_OPTIONS,
    evaluate_retail: _SCORING_OPTIONS,
    replay_exemplar: ("model",),
    stream_risk_reports: ("model", *_STREAMING_OPTIONS),
    stream_latest_risk: ("model", *_STREAMING_OPTIONS),
    stream_daily_bands: ("model", *_STREAMING_OPTIONS),
    stream_daily_metrics: _STREAMING_OPTIONS,
    stream_sale_replies: ("model", *_STREAMING_OPTIONS),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tabwright", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job, options in _JOB_OPTIONS.items():
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in (*options, "shared-folder"):
            subparser.add_argument(f"--{option}", **_CLI_OPTIONS[option])
    args = parser.parse_args(argv)
    builder = session_builder().config(
        map=(
            {CHECKPOINT_DIR_CONFIG_KEY: args.shared_folder}
            if args.shared_folder
            else {}
        )
    )
    try:
        result = args.job(builder.getOrCreate(), args)
    except (
        FileNotFoundError,
        MissingColumnsError,
        FlagIntegrityError,
        SharedFolderError,
    ) as exc:
        parser.exit(1, f"{exc}\n")
    if result is not None:
        result.show(truncate=False)


def _build_run_config(given: Arguments) -> runs.Run:
    return runs.Run(given.output, given.keep_running, given.state_partitions)


def _read_input_stream(spark: SparkSession, given: Arguments, schema: str) -> DataFrame:
    return runs.file_stream(spark, given.inbox, schema, given.files_per_batch)
