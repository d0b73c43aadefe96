"""Jobs that fit, save and apply next-hour forecasters.

Forecasts always use the model reloaded from storage rather than the in-memory copy.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, lit

from modelyard.functions.signatures import validate_signature, build_signature
from modelyard.functions.tracking import MODEL_READY
from modelyard.operators import linear, networks
from modelyard.operators.framing import feature_names, filter_finite_rows, prepare_frame
from modelyard.operators.joins import skew_safe_join
from modelyard.operators.ordering import top_n_per_group, max_row_per_group
from modelyard.operators.regression import BASELINE, TOLERANCE, Scores
from modelyard.operators.series import SeriesLayout
from modelyard.operators.walk_forward import CARRIED_COLUMNS, walk_forward
from modelyard.runtime.parallel import run_concurrently
from modelyard.runtime.scratch import materialize
from modelyard.sources.records import create_single_row_df
from modelyard.storage.table import Table


def forecast_with_linear_models(
    split_frame: DataFrame, keys: Sequence[str], output: str
) -> DataFrame:
    """Fit a linear model per series, save the models to ``<output>/lines`` and forecast the test rows."""
    frame = materialize(
        split_frame.select(*keys, "hour_start", linear.LAST_VALUE, "target", "split")
    )
    model_table = Table(frame.sparkSession, f"{output}/lines", key=keys)
    model_table.replace(linear.fit_lines(frame.where("split = 'train'"), keys))
    return linear.apply_lines(frame.where("split = 'test'"), model_table.read(), keys)


def forecast_with_pooled_model(
    split_frame: DataFrame, features: Sequence[str], output: str
) -> DataFrame:
    """Fit one linear model across all series, save it to ``<output>/pooled_model`` and forecast the test rows."""
    frame = materialize(split_frame)
    fitted_model = linear.fit_pooled(frame.where("split = 'train'"), features)
    model_table = Table(frame.sparkSession, f"{output}/pooled_model")
    model_table.replace(
        create_single_row_df(frame.sparkSession, **fitted_model._asdict())
    )
    loaded_model = linear.LinearModel(**model_table.read().first().asDict())
    return frame.where("split = 'test'").withColumn(
        "prediction", loaded_model.prediction()
    )


def forecast_with_fleet_network(
    split_frame: DataFrame,
    features: Sequence[str],
    output: str,
    training_config: networks.Training = networks.Training(),
) -> DataFrame:
    """Save one network for all series as ``<output>/fleet_model`` and forecast the test rows.

    The saved row also holds the validation loss of every iteration and the number of the one kept.
    """
    frame = materialize(split_frame)
    model_table = Table(frame.sparkSession, f"{output}/fleet_model")
    model_table.replace(
        networks.fit_global_model(frame, features, training_config).withColumn(
            "signature", lit(build_signature(features))
        )
    )
    loaded_model = model_table.read().first()
    validate_signature(frame, loaded_model["signature"])
    return frame.where("split = 'test'").withColumn(
        "prediction", networks.prediction_column(loaded_model, features)
    )


def forecast_with_saved_networks(
    readings: DataFrame,
    layout: SeriesLayout,
    runs: DataFrame,
    models: DataFrame,
    output: str,
) -> DataFrame:
    """Forecast each prepared hour with its series' latest ready network and write to ``<output>/forecasts``.

    Series with no network, or whose weight shapes do not match the features, are written to
    ``<output>/unserved`` with the reason.
    """
    spark = readings.sparkSession
    keys = list(layout.keys)
    features = feature_names(layout)
    ready_models_df = models.where(
        f"status = {MODEL_READY} AND layers IS NOT NULL AND head IS NOT NULL"
    )
    series_models_df = skew_safe_join(
        ready_models_df,
        runs.select("run_id", *keys).dropna(),
        ["run_id"],
        ["model_id"],
        "inner",
    )
    latest_models_df = top_n_per_group(
        series_models_df, keys, [desc("created_at"), desc("model_id")], 1
    )
    checked_models_df = materialize(
        latest_models_df.select(
            *keys,
            "model_id",
            "layers",
            "head",
            networks.has_valid_weight_shapes(len(features)).alias("fits"),
        )
    )

    reason = expr("IF(model_id IS NULL, 'no_model', 'weights_do_not_fit') AS reason")
    unserved_df = (
        readings.select(*keys)
        .distinct()
        .join(checked_models_df, keys, "left")
        .where("fits IS NOT TRUE")
    )
    frame = filter_finite_rows(prepare_frame(readings, layout), features)
    scored_df = networks.predict_per_series(
        frame, checked_models_df.where("fits"), keys, features, carry=["model_id"]
    )
    forecasts_table = Table(spark, f"{output}/forecasts")
    run_concurrently(
        spark,
        lambda: forecasts_table.replace(
            scored_df.select(*keys, "hour_start", "model_id", "prediction")
        ),
        lambda: Table(spark, f"{output}/unserved").replace(
            unserved_df.select(*keys, "model_id", reason)
        ),
    )
    return forecasts_table.read()


def replay_retraining(
    frame: DataFrame,
    keys: Sequence[str],
    output: str,
    baseline: Scores = BASELINE,
    tolerance: Scores = TOLERANCE,
) -> DataFrame:
    """Return the weekly checks of ``walk_forward``; save where each series ends as ``<output>/final_models``."""
    weekly_df = materialize(walk_forward(frame, keys, baseline, tolerance))
    final_models_df = max_row_per_group(
        weekly_df, keys, ["week_start"], CARRIED_COLUMNS
    )
    Table(frame.sparkSession, f"{output}/final_models", key=keys).replace(
        final_models_df
    )
    return weekly_df.where("retrained IS NOT NULL").drop(*CARRIED_COLUMNS)
