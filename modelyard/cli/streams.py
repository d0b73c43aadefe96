"""Commands for streaming the standard tables from directories of incoming Parquet files."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from modelyard.cli.options import (
    MODELS_OPTION,
    OUTPUT_OPTION,
    command,
    option,
    read_input,
)
from modelyard.plans.catalog import METERS, REQUEST_FEATURES, SPECIMENS
from modelyard.sources import schemas
from modelyard.streaming.aggregates import (
    keep_hourly_means,
    maintain_latest_metrics,
    maintain_weekly_accuracy,
)
from modelyard.streaming.frames import keep_frame
from modelyard.streaming.inbox import read_inbox
from modelyard.streaming.monitor import monitor_degradation
from modelyard.streaming.requests import serve_request_stream
from modelyard.streaming.retraining import forecast_and_retrain

STREAM_OPTIONS = (
    option("--inbox", "the folder in which the files arrive"),
    option(
        "--files-per-batch",
        "at most this many files in a batch",
        type=int,
        default=None,
    ),
    option(
        "--interval",
        "run on, at this interval; by default stop when the inbox is drained",
        default=None,
    ),
    OUTPUT_OPTION,
)
READING_STREAMS = {
    "hourly-means": keep_hourly_means,
    "frame": keep_frame,
    "forecast": forecast_and_retrain,
}


@command(
    *STREAM_OPTIONS, option("--keep", "what to keep current", choices=READING_STREAMS)
)
def stream_readings(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update hourly means, frames or forecasts as readings arrive."""
    readings = read_inbox(
        spark, args.inbox, schemas.METER_READINGS, args.files_per_batch
    )
    return READING_STREAMS[args.keep](
        readings, METERS, args.output, interval=args.interval
    )


@command(
    *STREAM_OPTIONS, option("--readings", "the folder in which the readings arrive")
)
def stream_forecasts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update each model's error metrics and degradation flag as forecasts and readings arrive."""
    forecasts = read_inbox(
        spark, args.inbox, schemas.FORECAST_LOG, args.files_per_batch
    )
    readings = read_inbox(
        spark, args.readings, schemas.METER_READINGS, args.files_per_batch
    )
    return monitor_degradation(
        forecasts, readings, METERS, args.output, interval=args.interval
    )


@command(*STREAM_OPTIONS, MODELS_OPTION)
def stream_requests(spark: SparkSession, args: Namespace) -> DataFrame:
    """Serve scoring requests as they arrive."""
    requests = read_inbox(
        spark, args.inbox, schemas.SCORING_REQUESTS, args.files_per_batch
    )
    return serve_request_stream(
        requests,
        read_input(spark, args.models),
        REQUEST_FEATURES,
        args.output,
        args.interval,
    )


@command(*STREAM_OPTIONS)
def stream_metrics(spark: SparkSession, args: Namespace) -> DataFrame:
    """Maintain the latest value of each run's metrics as data points arrive."""
    metric_points = read_inbox(
        spark, args.inbox, schemas.RUN_METRICS, args.files_per_batch
    )
    return maintain_latest_metrics(metric_points, args.output, args.interval)


@command(*STREAM_OPTIONS, option("--labels", "the table of labeled specimens"))
def stream_scores(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update each classifier's weekly accuracy as its predictions arrive."""
    scores = read_inbox(spark, args.inbox, schemas.CLASS_SCORES, args.files_per_batch)
    return maintain_weekly_accuracy(
        scores,
        read_input(spark, args.labels),
        SPECIMENS.row_id,
        args.output,
        args.interval,
    )
