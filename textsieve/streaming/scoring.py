"""Streaming jobs that score live traffic.

Streams with a fixed model score rows before deduplicating them, so the shuffle carries
predictions rather than message text. When another version is promoted, these streams restart
from their checkpoints with the new model.
"""

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsieve.functions.periods import utc_day
from textsieve.functions.requests import (
    JSON_SETTINGS,
    is_strict_json,
    parse_body,
    extract_request_text,
)
from textsieve.operators.classifier import SpamModel, classify_messages
from textsieve.operators.relational import with_column_no_pushdown
from textsieve.plans.inputs import get_or_create_serving_model, build_source_corpus
from textsieve.plans.scoring import score_with_version
from textsieve.plans.versions import register_versions, train_and_test
from textsieve.runtime import materialize, session_defaults
from textsieve.sources.models import ModelRegistry
from textsieve.sources.tables import stream_table
from textsieve.sources.upserts import AppendTable, UpsertTable
from textsieve.sources.workspace import Workspace
from textsieve.streaming.runner import (
    StopCondition,
    deduplicate_stream,
    run_foreach_batch,
    write_stream_to_table,
)

Result = TypeVar("Result")


def _run_with_restart_on_promotion(
    data_dir: str,
    workspace: Workspace,
    run: Callable[[SpamModel, StopCondition], Result],
) -> Result:
    """Run a stream with the serving model, restarting whenever a model promotion stops it."""
    registry = ModelRegistry(workspace)
    while True:
        serving_version, is_stale = registry.live_version(), False

        def has_version_changed() -> bool:
            nonlocal is_stale
            is_stale = registry.live_version() != serving_version
            return is_stale

        result = run(
            get_or_create_serving_model(data_dir, workspace), has_version_changed
        )
        if not is_stale:
            return result


def score_message_stream(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Score incoming messages and append each prediction exactly once to ``live_verdicts``."""
    workspace = workspace or Workspace(spark)

    def run(model: SpamModel, should_stop: StopCondition) -> DataFrame:
        scored = classify_messages(
            model, stream_table(spark, data_dir, "inbox_messages")
        )
        predictions = scored.select("message_id", "received_at", "prediction", "margin")
        deduplicated = deduplicate_stream(predictions, "message_id")
        return write_stream_to_table(
            deduplicated, workspace, "live_verdicts", interval, should_stop
        )

    return _run_with_restart_on_promotion(data_dir, workspace, run)


def stream_with_live_model(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Score each micro-batch with the current live model and append to ``versioned_verdicts``.

    If no version is live yet, a model is first trained on the source corpus and promoted.
    """
    workspace = workspace or Workspace(spark)
    registry = ModelRegistry(workspace)
    if registry.live_version() is None:
        corpus = materialize(build_source_corpus(spark, data_dir))
        training_results = train_and_test(corpus, {"sources": "label"}).values()
        registry.promote(
            *register_versions(registry, "stream_with_live_model", training_results)
        )
    predictions_table = AppendTable(
        workspace,
        "versioned_verdicts",
        "message_id bigint, model_version int, prediction int, margin double",
    )

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        predictions_table.append(
            score_with_version(batch_df, registry, registry.live_version()), batch_id
        )

    inbox = stream_table(spark, data_dir, "inbox_messages").select("message_id", "text")
    messages = deduplicate_stream(inbox, "message_id")
    run_foreach_batch(messages, score_batch, workspace, "versioned_verdicts", interval)
    return predictions_table.read()


def stream_spam_rate_by_client(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain total and flagged message counts per client and UTC day."""
    workspace = workspace or Workspace(spark)
    spam_rate_table = UpsertTable(
        workspace,
        "client_spam_rate",
        "day date, client_id bigint, messages bigint, flagged bigint",
        keys=["day", "client_id"],
        combine={"messages": "sum", "flagged": "sum"},
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts = batch_df.groupBy("day", "client_id").agg(
            F.count("*").alias("messages"),
            F.expr("count_if(prediction = 1) AS flagged"),
        )
        spam_rate_table.upsert(counts, batch_id)

    def run(model: SpamModel, should_stop: StopCondition) -> None:
        scored = classify_messages(
            model, stream_table(spark, data_dir, "inbox_messages")
        ).select(
            "message_id", utc_day("received_at").alias("day"), "client_id", "prediction"
        )
        deduplicated = deduplicate_stream(scored, "message_id")
        run_foreach_batch(
            deduplicated,
            upsert_batch,
            workspace,
            "client_spam_rate",
            interval,
            should_stop,
        )

    _run_with_restart_on_promotion(data_dir, workspace, run)
    return spam_rate_table.read()


def score_requests(model: SpamModel, requests: DataFrame) -> DataFrame:
    """Score valid requests and mark invalid ones as quarantined, with a reason and the raw body."""
    body, parsed = F.col("body"), F.col("parsed")
    parsed_requests = with_column_no_pushdown(
        requests, "parsed", parse_body(body)
    ).withColumns(
        {"is_json": is_strict_json(body, parsed), "text": extract_request_text(parsed)}
    )
    validated = parsed_requests.selectExpr(
        "request_id",
        "body",
        "text",
        """CASE WHEN body IS NULL THEN 'no_body'
                WHEN NOT is_json THEN 'not_json'
                WHEN text IS NULL THEN 'no_text_string' END AS reason""",
    )
    return classify_messages(model, validated).selectExpr(
        "request_id",
        "reason IS NULL AS valid",
        "IF(reason IS NULL, prediction, NULL) AS prediction",
        "IF(reason IS NULL, spam_probability, NULL) AS spam_probability",
        "reason",
        "IF(reason IS NULL, NULL, body) AS body",
        "IF(reason IS NULL, 'answered', 'quarantined') AS outcome",
    )


def serve_predict_requests(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Score a stream of raw JSON requests, deduplicating retries by ``request_id``.

    Responses are written to ``responses/outcome=answered``, and invalid requests with their raw
    bodies to ``responses/outcome=quarantined``, in the same commit.
    """
    workspace = workspace or Workspace(spark)

    def run(model: SpamModel, should_stop: StopCondition) -> DataFrame:
        scored = score_requests(
            model, stream_table(spark, data_dir, "predict_requests")
        )
        deduplicated = deduplicate_stream(scored, "request_id")
        return write_stream_to_table(
            deduplicated, workspace, "responses", interval, should_stop, ["outcome"]
        )

    with session_defaults(spark, JSON_SETTINGS):
        responses = _run_with_restart_on_promotion(data_dir, workspace, run)
    return responses.select("request_id", "valid", "prediction", "spam_probability")
