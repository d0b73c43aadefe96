"""Batch scoring jobs that apply saved models to requests and tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import NumericType

from modelyard.operators import serving
from modelyard.operators.labeled import LabeledLayout
from modelyard.runtime.sizing import repartition_if_small
from modelyard.storage.model_store import load_model
from modelyard.storage.run_log import RunLog
from modelyard.storage.table import Table
from modelyard.validation import require_columns


def score_requests(
    requests: DataFrame, models: DataFrame, feature_names: Sequence[str], output: str
) -> DataFrame:
    """Score the requests not yet in ``<output>/answers``, append the responses and return the full table.

    The table is partitioned by ``outcome``: 'ok' for predictions, and 'no_model' or 'bad_input' for failed
    requests with their reason. Both are appended in one write, so an interruption cannot commit only one.
    """
    responses_table = Table(
        requests.sparkSession, f"{output}/answers", partition_by="outcome"
    )
    if responses_table.exists():
        requests = requests.distinct().join(
            responses_table.read(), "request_id", "left_anti"
        )
    responses_table.append(serving.answer_requests(requests, models, feature_names))
    return responses_table.read()


def score_table(
    df: DataFrame,
    layout: LabeledLayout,
    versions: DataFrame,
    models: DataFrame,
    registered_name: str,
    output: str,
) -> DataFrame:
    """Classify every row with the Production version of ``name``, replacing ``<output>/predictions``."""
    require_columns(df, layout.features, NumericType)
    inputs_df = df.select(layout.row_id, *layout.features)
    scored_df = serving.classify_with_production_model(
        inputs_df, layout.features, versions, models, registered_name
    )
    predictions_table = Table(df.sparkSession, f"{output}/predictions")
    predictions_table.replace(
        scored_df.select(layout.row_id, "version_no", "prediction", "vote_share")
    )
    return predictions_table.read()


def score_by_model_uri(
    run_log: RunLog, uri: str, df: DataFrame, output: str
) -> DataFrame:
    """Score every row with a saved model of any kind, replacing ``<output>/predictions``.

    The table has a folder per ``outcome``: 'ok', and 'bad_input' for the rows that got no answer.
    A model that cannot be loaded, or a column that its signature requires and the rows lack, is an error.
    """
    scored_df = load_model(run_log, uri).classify(repartition_if_small(df))
    predictions_table = Table(
        run_log.spark, f"{output}/predictions", partition_by="outcome"
    )
    predictions_table.replace(
        scored_df.withColumn(
            "outcome", expr("IF(predicted IS NULL, 'bad_input', 'ok')")
        )
    )
    return predictions_table.read()
