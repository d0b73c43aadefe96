"""Summary, lineage and audit reports for a file-based run store."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from modelyard.operators.joins import skew_safe_join
from modelyard.sources.run_store import DATASET_PATH, RUN_INPUT_PATH, RunStore

RUN_KEY, MODEL_KEY, DATASET_KEY = (
    ["experiment_id", name] for name in ("run_id", "model_id", "dataset_id")
)


def run_summaries(store: RunStore) -> DataFrame:
    """Return each readable run with its parameter, tag, metric, input and output counts and artifact size."""

    def select_run_counter(
        files: DataFrame, counter_expr: str, amount_expr: str = "1L"
    ) -> DataFrame:
        return files.where("owner_kind = 'run'").selectExpr(
            "experiment_id", "owner_id", counter_expr, amount_expr
        )

    counter_dfs = [
        store.run_inputs().selectExpr(
            *RUN_KEY, "'input_count' AS counter", "1L AS amount"
        ),
        store.run_outputs().selectExpr(*RUN_KEY, "'output_count'", "1L"),
        select_run_counter(store.params_and_tags(), "kind || '_count'"),
        select_run_counter(store.metric_files(), "'metric_count'"),
        select_run_counter(store.artifacts(), "'artifact_bytes'", "size_bytes"),
    ]
    counter_names = [
        "param_count",
        "tag_count",
        "metric_count",
        "input_count",
        "output_count",
        "artifact_bytes",
    ]
    aggregates = [
        expr(f"sum(amount) FILTER (WHERE counter = '{name}') AS {name}")
        for name in counter_names
    ]
    run_totals = reduce(DataFrame.union, counter_dfs).groupBy(RUN_KEY).agg(*aggregates)
    return store.runs().join(run_totals, RUN_KEY, "left").fillna(0, counter_names)


def dataset_columns(store: RunStore) -> DataFrame:
    """Return one row per column of each logged dataset, with the dataset's size."""
    return (
        store.datasets()
        .selectExpr("*", "posexplode(columns) AS (place, spec)")
        .selectExpr(
            "experiment_id",
            "dataset_id",
            "place + 1 AS column_no",
            "digest",
            "spec.name AS column_name",
            "spec.type AS column_type",
            "spec.required",
            "num_rows",
            "num_elements",
        )
    )


def dataset_lineage(store: RunStore) -> DataFrame:
    """Join run inputs to their datasets; ``train_and_eval`` flags a run that trained and evaluated on the same one."""
    store = store.parsed(RUN_INPUT_PATH, DATASET_PATH)
    inputs = store.run_inputs()
    usage_key = [*RUN_KEY, "dataset_id"]
    train_and_eval = expr(
        "bool_or(context = 'train') AND bool_or(context = 'eval') AS train_and_eval"
    )
    datasets = store.datasets().select(
        "experiment_id", "dataset_id", "digest", "num_rows"
    )
    dataset_usage = skew_safe_join(
        inputs.groupBy(usage_key).agg(train_and_eval), datasets, DATASET_KEY, ["run_id"]
    )
    return skew_safe_join(inputs, dataset_usage, usage_key, ["input_id"]).selectExpr(
        *inputs.columns,
        "digest",
        "num_rows",
        "train_and_eval IS TRUE AS train_and_eval",
    )


def audit_models(store: RunStore) -> DataFrame:
    """Return each model with its run's training datasets, its linked versions and a signature ``finding``.

    The finding is the first match among 'no_signature', 'no_dataset', 'no_schema' (a dataset's schema
    is unknown), 'mismatch' (its column names or types differ from the signature) and 'ok'.
    """

    def normalize_schema(column_name: str) -> str:
        return f"to_json(sort_array(array_distinct(transform({column_name}, one -> array(one.name, one.type)))))"

    schemas = store.datasets().selectExpr(
        *DATASET_KEY, f"{normalize_schema('columns')} AS columns"
    )
    train_inputs = (
        store.run_inputs()
        .where("context = 'train'")
        .select(*RUN_KEY, "dataset_id")
        .dropna()
        .distinct()
    )
    aggregates = (
        "collect_set(dataset_id) AS ids",
        "count(columns) AS known",
        "collect_set(columns) AS sets",
    )
    train_datasets = (
        skew_safe_join(train_inputs, schemas, DATASET_KEY, ["run_id"])
        .groupBy(RUN_KEY)
        .agg(*map(expr, aggregates))
    )
    links = expr("collect_set(registered_name || '/' || version_no) AS links")
    model_links = store.version_links().groupBy(MODEL_KEY).agg(links)
    finding = f"""
        CASE WHEN inputs IS NULL THEN 'no_signature'
             WHEN ids IS NULL THEN 'no_dataset'
             WHEN known < size(ids) THEN 'no_schema'
             WHEN sets <> array({normalize_schema("inputs")}) THEN 'mismatch'
             ELSE 'ok' END AS finding"""
    return (
        skew_safe_join(store.model_sources(), train_datasets, RUN_KEY, ["model_id"])
        .join(store.manifests(), MODEL_KEY, "left")
        .join(model_links, MODEL_KEY, "left")
        .selectExpr(
            *MODEL_KEY,
            "run_id",
            "sort_array(coalesce(ids, array())) AS dataset_ids",
            "sort_array(coalesce(links, array())) AS versions",
            finding,
        )
    )


def reconcile_version_links(store: RunStore) -> DataFrame:
    """Report whether each version-to-model link is recorded in the registry, the model or both."""
    link_key = ["registered_name", "version_no", "model_id"]
    registry_links = (
        store.versions()
        .dropna(subset=link_key)
        .selectExpr(*link_key, "'registry' AS side", "stage")
    )
    model_links = store.version_links().selectExpr(*link_key, "'model'", "NULL")
    found_in = expr("IF(min(side) = max(side), min(side), 'both') AS found_in")
    return (
        registry_links.union(model_links)
        .groupBy(link_key)
        .agg(found_in, F.max("stage").alias("stage"))
    )


def artifact_usage(store: RunStore) -> DataFrame:
    """Aggregate artifact storage by experiment, owner kind and lifecycle stage of the source run."""
    usage_by_owner = (
        store.artifacts()
        .groupBy("experiment_id", "owner_kind", "owner_id")
        .agg(
            count("*").alias("file_count"),
            F.sum("size_bytes").alias("total_bytes"),
            expr("min(struct(-size_bytes, file_path)) AS largest"),
        )
        .join(
            store.model_sources().withColumnRenamed("model_id", "owner_id"),
            ["experiment_id", "owner_id"],
            "left",
        )
        .withColumn("run_id", expr("IF(owner_kind = 'run', owner_id, run_id)"))
    )
    return (
        skew_safe_join(
            usage_by_owner,
            store.runs().select(*RUN_KEY, "lifecycle_stage"),
            RUN_KEY,
            ["owner_id"],
        )
        .groupBy(
            "experiment_id",
            "owner_kind",
            expr("coalesce(lifecycle_stage, 'unknown') AS run_state"),
        )
        .agg(
            F.sum("file_count").alias("file_count"),
            F.sum("total_bytes").alias("total_bytes"),
            expr("min(largest).file_path AS largest_path"),
        )
    )
