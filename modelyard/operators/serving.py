"""Model serving: resolve model URIs, validate request records and run inference."""

import math
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    broadcast,
    ceil,
    col,
    count,
    count_distinct,
    desc,
    exists,
    expr,
    lit,
    pmod,
    posexplode,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from modelyard.functions.columns import as_column
from modelyard.functions.forest_vote import StoredForest, predict_by_forest
from modelyard.functions.json_text import json_type, parse_records
from modelyard.functions.numeric import all_finite
from modelyard.functions.signatures import signature_inputs
from modelyard.functions.tracking import MODEL_READY, is_model_uri, model_uri
from modelyard.operators.joins import skew_safe_join
from modelyard.operators.ordering import cluster_by_columns, top_n_per_group
from modelyard.runtime.scratch import materialize
from modelyard.runtime.sizing import repartition_if_small

# Target sizes for request groups and row blocks. A forest is replicated once per group or block.
REQUESTS_PER_GROUP, ROWS_PER_BLOCK = 2000, 500_000
# Target capacity of a model pool, in requests or tree nodes. Models above MAX_POOL_SHARE of it are not pooled.
REQUESTS_PER_POOL = 500
NODES_PER_POOL = 25_000
MAX_POOL_SHARE = 0.25
# Use a broadcast join for up to this many requested models, to avoid shuffling unrequested forests.
MAX_BROADCAST_MODELS = 100_000

_CONFUSION_COUNTS_SCHEMA = pa.schema(
    {
        "model_id": pa.string(),
        "label": pa.int64(),
        "predicted": pa.int64(),
        "pairs": pa.int64(),
    }
)


def latest_models_by_uri(
    models: DataFrame, columns: Sequence[Column | str]
) -> DataFrame:
    """Return the ID and ``columns`` of the latest ready model for each ``model_uri``."""
    ready_models = models.where(f"status = {MODEL_READY} AND run_id IS NOT NULL")
    with_uri = ready_models.select(
        model_uri("run_id", "model_name").alias("model_uri"),
        "model_id",
        *columns,
        "created_at",
    )
    latest_models = top_n_per_group(
        with_uri, ["model_uri"], [desc("created_at"), desc("model_id")], 1
    )
    return latest_models.drop("created_at", "place")


def resolve_model_uris(
    requests: DataFrame, models: DataFrame, versions: DataFrame
) -> DataFrame:
    """Resolve each requested URI to its model and that model's latest version, and count its requests."""
    requests_by_uri = requests.dropna(subset=["model_uri"]).groupBy("model_uri")
    order_by = [desc("created_at"), "registered_name", desc("version_no")]
    latest_versions = top_n_per_group(versions, ["model_id"], order_by, 1).select(
        "model_id", "registered_name", "version_no"
    )
    model_lookup = latest_models_by_uri(models, ["artifact_location"]).join(
        latest_versions, "model_id", "left"
    )
    failure_reason = when(is_model_uri("model_uri"), "not_found").otherwise("malformed")
    outcome = (
        when(col("model_id").isNotNull(), "resolved")
        .otherwise(failure_reason)
        .alias("outcome")
    )
    return (
        requests_by_uri.agg(count_distinct("request_id").alias("requests"))
        .join(model_lookup, "model_uri", "left")
        .select(
            "model_uri",
            "requests",
            outcome,
            "model_id",
            "artifact_location",
            "registered_name",
            "version_no",
        )
    )


def validate_records(requests: DataFrame, models: DataFrame) -> DataFrame:
    """Report the missing, mistyped and extra fields of each record sent to a model with a signature."""
    signatures = latest_models_by_uri(
        models, [signature_inputs("signature").alias("inputs")]
    ).where("inputs IS NOT NULL")
    records = skew_safe_join(
        _deduplicate_requests(requests),
        signatures,
        ["model_uri"],
        ["request_id"],
        "inner",
    ).select(
        "request_id",
        "model_id",
        "inputs",
        posexplode(parse_records("payload")).alias("place", "record"),
    )
    record = col("record")
    mistyped_fields = F.filter(
        "inputs",
        lambda field: json_type(try_element_at(record, field["name"])) != field["type"],
    )
    validated = records.select(
        "request_id",
        (col("place") + 1).alias("record_no"),
        "model_id",
        _missing_names(record).alias("missing_names"),
        mistyped_fields["name"].alias("mistyped_names"),
        expr("array_sort(array_except(map_keys(record), inputs.name)) AS extra_names"),
    )
    return validated.withColumn(
        "conforms", expr("size(missing_names) + size(mistyped_names) = 0")
    )


def answer_requests(
    requests: DataFrame, models: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Return one row per request with its ``outcome`` and either per-record predictions or a failure ``reason``.

    A request either succeeds ('ok') or fails as a whole ('no_model' or 'bad_input'). Requests are resolved
    and validated using model metadata only; each forest is then cogrouped with its own requests on a salted key.
    """

    def extract_features(record: Column) -> Column:
        values = transform(
            lit(list(feature_names)), lambda name: try_element_at(record, name)
        )
        return transform(
            values,
            lambda value: when(json_type(value) == "double", value.cast("double")),
        )

    node_count = expr(
        "aggregate(forest, 0L, (total, tree) -> total + array_size(tree)) AS nodes"
    )
    metadata_columns = [
        array_size("forest").alias("trees"),
        node_count,
        signature_inputs("signature").alias("inputs"),
    ]
    model_lookup = latest_models_by_uri(models, metadata_columns)
    parsed = (
        skew_safe_join(
            _deduplicate_requests(requests), model_lookup, ["model_uri"], ["request_id"]
        )
        .withColumn("records", parse_records("payload"))
        .withColumns(
            {
                "samples": transform("records", extract_features),
                "incomplete": exists(
                    "records", lambda record: array_size(_missing_names(record)) > 0
                ),
            }
        )
    )
    reason = """
        CASE WHEN model_id IS NULL THEN 'no ready model at this address'
             WHEN coalesce(trees, 0) = 0 THEN 'the model is no forest'
             WHEN records IS NULL THEN 'the payload is no JSON array of objects'
             WHEN size(records) = 0 THEN 'the payload has no records'
             WHEN incomplete THEN 'a record lacks a value that the signature requires'
             WHEN exists(flatten(samples), value -> value IS NULL) THEN 'a feature is missing or no number' END"""
    outcome = (
        "IF(reason IS NULL, 'ok', IF(trees > 0, 'bad_input', 'no_model')) AS outcome"
    )
    validated = parsed.withColumn("reason", expr(reason))
    validated = materialize(
        validated.selectExpr(
            "request_id", "model_id", outcome, "reason", "samples", "nodes"
        )
    )
    predictions = _classify_requests(
        validated.where("reason IS NULL").drop("reason"), models, len(feature_names)
    )
    return predictions.unionByName(
        validated.where("reason IS NOT NULL").drop("samples", "nodes"),
        allowMissingColumns=True,
    )


def count_predictions(
    rows: DataFrame, features: Sequence[str], models: DataFrame
) -> DataFrame:
    """Compute per-block confusion counts (``pairs``) by ``label`` and ``predicted`` for each forest in ``models``.

    The rows are shuffled once into blocks, and the forests are replicated to each block.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_features = len(features)
    num_blocks = max(math.ceil(rows.count() / ROWS_PER_BLOCK), parallelism)

    def count_block_predictions(block: pa.Table, forests: pa.Table) -> pa.Table:
        samples = (
            block["sample"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, num_features)
        )
        count_tables = [_CONFUSION_COUNTS_SCHEMA.empty_table()]
        for model_id, forest in zip(forests["model_id"], forests["forest"]):
            predictions = pa.table(
                {
                    "label": block["label"],
                    "predicted": StoredForest(forest).vote(samples)[0],
                }
            )
            counts = predictions.group_by(["label", "predicted"]).aggregate(
                [([], "count_all")]
            )
            columns = [counts[name] for name in ("label", "predicted", "count_all")]
            count_tables.append(
                pa.table(
                    [pa.repeat(model_id, len(counts)), *columns],
                    schema=_CONFUSION_COUNTS_SCHEMA,
                )
            )
        return pa.concat_tables(count_tables)

    block_id = pmod(F.hash(*map(as_column, rows.columns)), lit(num_blocks)).alias(
        "block"
    )
    rows_by_block = rows.select(
        block_id, "label", array(*map(as_column, features)).alias("sample")
    ).groupBy("block")
    forests_by_block = models.selectExpr(
        "model_id", "forest", f"explode(sequence(0, {num_blocks - 1})) AS block"
    ).groupBy("block")
    return rows_by_block.cogroup(forests_by_block).applyInArrow(
        count_block_predictions, from_arrow_schema(_CONFUSION_COUNTS_SCHEMA)
    )


def classify_with_production_model(
    rows: DataFrame,
    features: Sequence[str],
    versions: DataFrame,
    models: DataFrame,
    name: str,
) -> DataFrame:
    """Add ``version_no``, ``prediction`` and ``vote_share`` using the highest usable Production version of ``name``.

    Rows with a non-finite feature get a null prediction. The result is empty if no version is usable.
    """
    production_versions = versions.where(col("registered_name") == name).where(
        "stage = 'Production' AND status = 'READY'"
    )
    forests = models.where(f"status = {MODEL_READY} AND array_size(forest) > 0").select(
        "model_id", "forest"
    )
    champion = (
        production_versions.groupBy("model_id")
        .agg(F.max("version_no").alias("version_no"))
        .join(forests, "model_id", "left_semi")
        .orderBy(desc("version_no"))
        .first()
    )
    if not champion:
        null_columns = (
            "bigint(NULL) AS version_no",
            "bigint(NULL) AS prediction",
            "double(NULL) AS vote_share",
        )
        return rows.where("false").selectExpr("*", *null_columns)

    forest = StoredForest(
        forests.where(col("model_id") == champion["model_id"]).toArrow()["forest"][0]
    )
    vote = when(
        all_finite(features),
        forest.vote_on([as_column(feature).cast("double") for feature in features]),
    )
    version = lit(champion["version_no"]).cast("bigint").alias("version_no")
    predictions = cluster_by_columns(rows, features).withColumn("_vote", vote)
    return predictions.select(*map(as_column, rows.columns), version, "_vote.*")


def _classify_requests(requests: DataFrame, models: DataFrame, width: int) -> DataFrame:
    """Run inference, replacing ``samples`` and ``nodes`` (the forest's node count) with ``predictions``.

    Each model's salt count scales with its request volume. Passing a group to Python costs far more
    than a few predictions, so small forests with few requests are pooled and evaluated together.
    """

    def classify_group(group: pa.Table, group_models: pa.Table) -> pa.Table:
        samples = group["samples"].combine_chunks()
        feature_matrix = samples.flatten().flatten().to_numpy().reshape(-1, width)
        model_ids = group["model_id"].combine_chunks().dictionary_encode()
        if len(model_ids.dictionary) <= 1:
            labels, _ = StoredForest(group_models["forest"][0]).vote(feature_matrix)
        else:
            forests = (
                group_models["forest"]
                .take(pc.index_in(model_ids.dictionary, group_models["id"]))
                .combine_chunks()
            )
            labels = predict_by_forest(
                forests,
                model_ids.indices.take(samples.value_parent_indices()).to_numpy(),
                feature_matrix,
            )
        predictions = pa.ListArray.from_arrays(samples.offsets, labels)
        return group.select(["request_id", "model_id", "outcome"]).append_column(
            "predictions", predictions
        )

    share_expr = (
        f"greatest(count(*) / {REQUESTS_PER_POOL}, max(nodes) / {NODES_PER_POOL})"
    )
    num_salts = ceil(count("*") / REQUESTS_PER_GROUP).alias("salts")
    pool_share = expr(
        f"IF({share_expr} <= {MAX_POOL_SHARE}, {share_expr}, NULL) AS pool_share"
    )
    model_stats = materialize(requests.groupBy("model_id").agg(num_salts, pool_share))
    num_models, num_pools = model_stats.selectExpr(
        "count(*)", "coalesce(ceil(sum(pool_share)), 1)"
    ).first()
    if num_models <= MAX_BROADCAST_MODELS:
        model_stats = broadcast(model_stats)
        salted = requests.join(model_stats, "model_id")
    else:
        salted = skew_safe_join(requests, model_stats, ["model_id"], ["request_id"])

    def build_group_key(model_id: str, salt: str) -> list[str]:
        bucket_expr = f"IF(pool_share IS NULL, {salt}, pmod(xxhash64({model_id}), {num_pools})) AS part"
        return [f"IF(pool_share IS NULL, {model_id}, NULL) AS sole_model", bucket_expr]

    request_key = build_group_key("model_id", "pmod(xxhash64(request_id), salts)")
    salted = salted.selectExpr(
        "request_id", "model_id", "outcome", "samples", *request_key
    )
    replicated_models = models.join(model_stats, "model_id").withColumn(
        "salt", expr("explode(sequence(0, salts - 1))")
    )
    forests = replicated_models.selectExpr(
        "model_id AS id", "forest", *build_group_key("model_id", "salt")
    )
    groups = salted.groupBy("sole_model", "part").cogroup(
        forests.groupBy("sole_model", "part")
    )
    schema = (
        "request_id bigint, model_id string, outcome string, predictions array<bigint>"
    )
    return groups.applyInArrow(classify_group, schema)


def _deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests. Rows with the same ``request_id`` are assumed to be identical."""
    return repartition_if_small(
        requests.select("request_id", "model_uri", "payload").distinct()
    )


def _missing_names(record: Column) -> Column:
    """Return the names of required signature ``inputs`` that are missing or null in the record."""
    missing_fields = F.filter(
        "inputs",
        lambda field: field["required"]
        & try_element_at(record, field["name"]).isNull(),
    )
    return missing_fields["name"]
