"""Streaming jobs for scoring requests and monitoring request and score metrics."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardline.execution import cached, run_concurrently
from wardline.functions.sql import to_named_columns
from wardline.ml import serving
from wardline.ml.bundle import Bundle
from wardline.operators import decisions, ranking
from wardline.operators.requests import check_requests
from wardline.schema import ENCOUNTER_FEATURES
from wardline.sources.copies import deduplicate_by_key, with_row_location
from wardline.sources.incremental import AppendTable, KeyedTable, ProcessedKeyIndex
from wardline.sources.store import Store, Version
from wardline.sources.tables import DataDir
from wardline.sources.thresholds import get_effective_thresholds
from wardline.streaming.runner import read_stream, run_stream
from wardline.streaming.totals import add_to_totals

PROCESSED_REQUEST_IDS = ProcessedKeyIndex("seen_requests", "request_id bigint")
RESPONSES = AppendTable("responses", serving.RESPONSE_SCHEMA)
QUARANTINE = AppendTable("quarantine", serving.REJECTION_SCHEMA)
HOURLY_REQUESTS = KeyedTable(
    "hourly_requests",
    "day date, hour int, status string, requests bigint, provided bigint, missing bigint",
    key=("day", "hour", "status"),
)
DAILY_SCORES = KeyedTable(
    "daily_scores",
    "model_name string, day date, tp bigint, fp bigint, fn bigint, tn bigint, brier double",
    key=("model_name", "day"),
)


def _read_request_stream(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return with_row_location(read_stream(spark, data_dir, "scoring_requests"))


def _filter_new_requests(store: Store, batch: DataFrame) -> DataFrame:
    return PROCESSED_REQUEST_IDS.unseen(store, deduplicate_by_key(batch, "request_id"))


def _score_new_requests(
    bundle: Bundle, store: Store, version: Version, batch: DataFrame
) -> None:
    with cached(
        serving.answer_requests(bundle, _filter_new_requests(store, batch))
    ) as scoring_results:
        write_tasks = [
            partial(RESPONSES.append, version, serving.responses(scoring_results)),
            partial(QUARANTINE.append, version, serving.rejections(scoring_results)),
            partial(PROCESSED_REQUEST_IDS.add, store, version, scoring_results),
        ]
        run_concurrently(store.spark, write_tasks)


def stream_score_requests(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    bundle_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Score incoming requests with the model loaded at startup, deduplicating retries by request ID."""
    score_batch = partial(
        _score_new_requests, serving.load_bundle(spark, data_dir, bundle_dir)
    )
    store = run_stream(
        _read_request_stream(spark, data_dir).drop("received_at"),
        score_batch,
        output_dir,
        follow,
    )
    return RESPONSES.read(store).select("request_id", "status", "probability", "label")


def _log_new_requests(store: Store, version: Version, batch: DataFrame) -> None:
    log_entries = check_requests(
        _filter_new_requests(store, batch), ENCOUNTER_FEATURES
    ).select(
        "request_id",
        "status",
        "provided",
        "missing",
        *to_named_columns(
            day="date(received_at)", hour="hour(received_at)", requests="1"
        ),
    )
    with cached(log_entries):
        update_hourly_totals = partial(
            add_to_totals, HOURLY_REQUESTS, store, version, log_entries
        )
        run_concurrently(
            store.spark,
            [
                update_hourly_totals,
                partial(PROCESSED_REQUEST_IDS.add, store, version, log_entries),
            ],
        )


def stream_request_log(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Maintain hourly request counts by status, with mean provided and missing feature counts for valid requests."""
    store = run_stream(
        _read_request_stream(spark, data_dir), _log_new_requests, output_dir, follow
    )
    return HOURLY_REQUESTS.read(store).selectExpr(
        *HOURLY_REQUESTS.key,
        "requests",
        "provided / requests AS mean_provided",
        "missing / requests AS mean_missing",
    )


def _upsert_daily_scores(store: Store, version: Version, days: DataFrame) -> None:
    with cached(days):
        DAILY_SCORES.replace(store, version, days)


def stream_score_monitor(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    thresholds_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Maintain each model's daily confusion counts and Brier score. Streaming state is one row per model and day."""
    scores = ranking.filter_labelled(read_stream(spark, data_dir, "risk_scores"))
    count_exprs = decisions.confusion_counts(
        decisions.threshold_by_model(get_effective_thresholds(spark, thresholds_dir))
    )
    daily_metrics = scores.groupBy(
        "model_name", *to_named_columns(day="date(scored_at)")
    ).agg(
        *to_named_columns(
            **count_exprs, brier="avg((y_proba - y_true) * (y_proba - y_true))"
        )
    )
    return DAILY_SCORES.read(
        run_stream(daily_metrics, _upsert_daily_scores, output_dir, follow)
    )
