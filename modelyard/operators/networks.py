"""Training and inference for nonlinear forecasters, stored as ``layers`` and ``head``.

The hidden layer is randomly initialized and only the linear head is trained, by boosting with
ridge steps under squared loss. Both the updates and the validation loss depend only on the second
moments of the data, so a single pass over the data serves all iterations.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, avg, expr, stddev_pop
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from modelyard.functions import gated_network as network
from modelyard.functions.columns import as_column
from modelyard.operators.regression import ERROR_TOTALS, error_totals_of

_WEIGHTS_TYPE = pa.list_(pa.float64())
FITTED_NETWORK_SCHEMA = pa.schema(
    {
        "layers": pa.list_(
            pa.list_(pa.struct(dict.fromkeys(network.GATES, _WEIGHTS_TYPE)))
        ),
        "head": _WEIGHTS_TYPE,
        "val_losses": _WEIGHTS_TYPE,
        "best_iteration": pa.int32(),
    }
)

# The ridge penalty per step, relative to a unit's variance, is STEP_PENALTY + PENALTY_ROWS / rows,
# so short series learn more slowly. The unit that passes the last value through is barely regularized.
STEP_PENALTY = 0.1
PENALTY_ROWS = 300
LAST_VALUE_PENALTY = 0.01


class Training(NamedTuple):
    """Training hyperparameters.

    Training stops after ``patience`` iterations without a lower validation loss and keeps the best
    iteration. The latest ``validation_share`` of each series' training rows is held out for validation.
    """

    max_iterations: int = 50
    patience: int = 10
    validation_share: float = 0.2
    random_units: int = 26
    seed: int = 1


def fit_per_series(
    split_df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    config: Training = Training(),
) -> DataFrame:
    """Fit one network per series that has training rows, with its test error totals in ``test_errors``.

    Training and evaluation share one shuffle. A series has at most one row per hour, so it fits in one task.
    """
    is_test = expr("split = 'test' AS tests")
    input_df = split_df.where("train_rows > 0").select(
        *keys, "row_no", *features, "target", _is_validation_row(config), is_test
    )
    fields = [input_df.schema[name] for name in keys] + from_arrow_schema(
        FITTED_NETWORK_SCHEMA
    ).fields
    schema = StructType(fields).add("test_errors", from_arrow_schema(ERROR_TOTALS))

    def fit_and_evaluate(series: pa.Table) -> pa.Table:
        series = series.sort_by("row_no")
        model = _fit(series.filter(~pc.field("tests")), features, config)
        test_rows = series.filter(series["tests"])
        errors = error_totals_of(
            test_rows["target"].to_numpy(), _forecast(model, test_rows, features)
        )
        return pa.table(
            [*series.select(list(keys))[:1].columns, *model.columns, errors],
            names=schema.names,
        )

    return input_df.groupBy(*keys).applyInArrow(fit_and_evaluate, schema)


def fit_global_model(
    split_df: DataFrame, features: Sequence[str], config: Training = Training()
) -> DataFrame:
    """Fit one network on all series and return it as a single row. Only aggregated moments reach the driver."""
    train_df = _training_rows(split_df, (), features, config)
    value_cols = [as_column(name) for name in (*features, "target")]
    summary = train_df.select(
        array(*map(avg, value_cols)), array(*map(stddev_pop, value_cols))
    ).first()
    mean, std = np.nan_to_num(np.array(summary, float))
    layer = network.init_layer(mean[:-1], std[:-1], config.random_units, config.seed)
    shape = (2, layer.shape[1] + 2, layer.shape[1] + 2)

    def sum_partition_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            (_moments(layer, batch, features, mean[-1]) for batch in batches),
            np.zeros(shape),
        )
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    moments_df = (
        train_df.mapInArrow(sum_partition_moments, "cell bigint, value double")
        .groupBy("cell")
        .agg(F.sum("value"))
    )
    flat_indices, sums = moments_df.toArrow().columns
    moments = np.bincount(flat_indices, sums, np.prod(shape)).reshape(shape)
    return train_df.sparkSession.createDataFrame(
        _fit_head(layer, moments, mean[-1], config)
    )


def has_valid_weight_shapes(num_inputs: int) -> Column:
    """Check that every weight vector in ``layers`` and ``head`` has one weight per input plus a bias."""
    gates_valid = " AND ".join(
        f"array_size(unit.{gate}) = width + 1" for gate in network.GATES
    )
    layer_valid = f"size(layer) > 0 AND forall(layer, unit -> {gates_valid})"
    output_width = f"aggregate(layers, {num_inputs}, (width, layer) -> IF({layer_valid}, size(layer), NULL))"
    return expr(f"(array_size(head) = {output_width} + 1) IS TRUE")


def predict_per_series(
    df: DataFrame,
    models: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Forecast each row with its series' network, passing through the model's ``carry`` columns.

    Series without a network are dropped. Cogrouping sends each network to its series once,
    whereas a join would duplicate it on every hourly row.
    """
    output_cols = [*keys, "hour_start", "target"]
    fields = [df.schema[name] for name in output_cols] + [
        models.schema[name] for name in carry
    ]
    schema = StructType(fields).toNullable().add("prediction", "double")
    empty_result = to_arrow_schema(schema).empty_table()

    def score_series(rows: pa.Table, model: pa.Table) -> pa.Table:
        if not (len(rows) and len(model)):
            return empty_result
        passthrough_cols = [pa.repeat(model[name][0], len(rows)) for name in carry]
        return pa.table(
            [
                *rows.select(output_cols).columns,
                *passthrough_cols,
                _forecast(model, rows, features),
            ],
            names=schema.names,
        )

    grouped_rows = df.select(*output_cols, *features).groupBy(*keys)
    grouped_models = models.select(*keys, *carry, "layers", "head").groupBy(*keys)
    return grouped_rows.cogroup(grouped_models).applyInArrow(score_series, schema)


def prediction_column(model: Row, features: Sequence[str]) -> Column:
    """Return a column of forecasts from a single loaded network, computed without a shuffle."""
    layers = [network.layer_from_units(units) for units in model["layers"]]
    head = np.array(model["head"], float)

    @arrow_udf("double")
    def forecast(*columns: pa.Array) -> pa.Array:
        return pa.array(network.predict(layers, head, network.as_matrix(columns)))

    return forecast(*map(as_column, features))


def _training_rows(
    split_df: DataFrame, keys: Sequence[str], features: Sequence[str], config: Training
) -> DataFrame:
    return split_df.where("split = 'train'").select(
        *keys, "row_no", *features, "target", _is_validation_row(config)
    )


def _is_validation_row(config: Training) -> Column:
    return expr(
        f"row_no > train_rows - floor(train_rows * {config.validation_share}) AS validates"
    )


def _fit(series: pa.Table, features: Sequence[str], config: Training) -> pa.Table:
    values = network.as_matrix(series.select([*features, "target"]).columns)
    mean = values.mean(axis=0)
    layer = network.init_layer(
        mean[:-1], values.std(axis=0)[:-1], config.random_units, config.seed
    )
    return _fit_head(
        layer, _moments(layer, series, features, mean[-1]), mean[-1], config
    )


def _forecast(model: pa.Table, rows: pa.Table, features: Sequence[str]) -> np.ndarray:
    layers = [network.layer_from_units(units) for units in model["layers"][0].as_py()]
    inputs = network.as_matrix(rows.select(list(features)).columns)
    return network.predict(layers, np.array(model["head"][0].as_py(), float), inputs)


def _moments(
    layer: np.ndarray,
    rows: pa.Table | pa.RecordBatch,
    features: Sequence[str],
    target_mean: float,
) -> np.ndarray:
    """Return the Gram matrices of (activations, 1, target - target_mean), stacked as training, then validation."""
    activations = network.activate(
        layer, network.as_matrix(rows.select(list(features)).columns)
    )
    terms = np.column_stack(
        [activations, np.ones(len(rows)), rows["target"].to_numpy() - target_mean]
    )
    val_mask = rows["validates"].to_numpy(zero_copy_only=False)
    return np.stack([split.T @ split for split in (terms[~val_mask], terms[val_mask])])


def _fit_head(
    layer: np.ndarray, moments: np.ndarray, target_mean: float, config: Training
) -> pa.Table:
    """Fit the linear head by boosting on the moments.

    A series too short to hold out validation rows falls back to its training loss and has null ``val_losses``.
    """
    num_train = max(moments[0, -2, -2], 1)
    num_val = moments[1, -2, -2]
    train_moments = moments[0] / num_train
    val_moments = moments[1] / num_val if num_val else train_moments
    gram = train_moments[:-1, :-1]
    cross_moments = train_moments[:-1, -1]
    penalty = np.full(len(gram), STEP_PENALTY + PENALTY_ROWS / num_train)
    penalty[0] = LAST_VALUE_PENALTY
    variance = gram.diagonal() - gram[-1] ** 2
    ridge_inverse = np.linalg.pinv(
        gram + np.diag(penalty * variance), rcond=1e-12, hermitian=True
    )

    heads, losses, head = [], [], np.zeros(len(gram))
    for iteration in range(config.max_iterations):
        head = head + ridge_inverse @ (cross_moments - gram @ head)
        residual_coefs = np.append(head, -1)
        heads.append(head)
        losses.append(max(float(residual_coefs @ val_moments @ residual_coefs), 0.0))
        if iteration - np.argmin(losses) >= config.patience:
            break
    best_index = int(np.argmin(losses))
    heads[best_index][-1] += target_mean
    val_losses = losses if num_val else None
    return pa.table(
        [
            [[network.layer_to_units(layer)]],
            [heads[best_index]],
            [val_losses],
            [best_index + 1],
        ],
        schema=FITTED_NETWORK_SCHEMA,
    )
