"""Model serving for a stream of scoring requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from modelyard.operators.serving import answer_requests
from modelyard.storage.table import Table
from modelyard.streaming.sinks import LAST_BATCH, run_on_first_deliveries


def serve_request_stream(
    requests: DataFrame,
    models: DataFrame,
    feature_names: Sequence[str],
    output: str,
    interval: str | None = None,
) -> DataFrame:
    """Append one response per request to ``<output>/answers``, deduplicating redelivered requests.

    The table is partitioned by outcome, so failed requests are stored separately with their failure reason.
    Returns the predictions, one row per record.
    """
    responses_table = Table(
        requests.sparkSession, f"{output}/answers", partition_by="outcome"
    )

    def process_batch(new_requests: DataFrame, batch_id: int) -> None:
        responses_table.append(
            answer_requests(new_requests, models, feature_names), {LAST_BATCH: batch_id}
        )

    ok_responses = run_on_first_deliveries(
        requests, "request_id", process_batch, responses_table, interval
    ).where("outcome = 'ok'")
    records = ok_responses.selectExpr(
        "*", "posexplode(predictions) AS (place, prediction)"
    )
    return records.selectExpr(
        "request_id", "place + 1 AS record_no", "model_id", "prediction"
    )
