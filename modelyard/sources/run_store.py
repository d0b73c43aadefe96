"""Parse a file-based run store into typed DataFrames.

The input is a DataFrame of files: ``file_path``, ``size_bytes``, ``modified_at`` and
``file_text``. A path must fully match one of the templates below, so the trash folder,
the registry and artifacts that resemble store files are not misread as runs.
"""

import re
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_
from string import Formatter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    expr,
    from_json,
    inline,
    lit,
    regexp_extract,
    split,
    substring_index,
    try_variant_get,
    when,
)

from modelyard.functions.json_text import parse_json
from modelyard.functions.times import from_epoch_millis
from modelyard.functions.yaml_text import parse_yaml_mapping
from modelyard.runtime.scratch import Scratch, materialize_as_files
from modelyard.runtime.sizing import repartition_if_small
from modelyard.sources.folder_tree import list_files, with_file_text

# Regex for each path template placeholder.
_HEX = "[0-9a-f]{32}"
PATH_PARTS = {
    "experiment_id": "[0-9]+",
    "run_id": _HEX,
    "dataset_id": _HEX,
    "input_id": _HEX,
    "model_id": f"m-{_HEX}",
    "owner": f"{_HEX}|models/m-{_HEX}",
    "kind": "param|tag",
    "name": ".+",
    "registered_name": "[^/]+",
    "version": "[0-9]+",
}

# Path templates for the store layout. Placeholders come from PATH_PARTS and StoreNames.
EXPERIMENT_PATH = "{experiment_id}/meta.yaml"
RUN_PATH = "{experiment_id}/{run_id}/meta.yaml"
RUN_INPUT_PATH = "{experiment_id}/{run_id}/inputs/{input_id}/meta.yaml"
RUN_OUTPUT_PATH = "{experiment_id}/{run_id}/outputs/{model_id}/meta.yaml"
DATASET_PATH = "{experiment_id}/datasets/{dataset_id}/meta.yaml"
MODEL_PATH = "{experiment_id}/models/{model_id}/meta.yaml"
MANIFEST_PATH = "{experiment_id}/models/{model_id}/artifacts/{manifest_file}"
REGISTERED_MODEL_PATH = "models/{registered_name}/meta.yaml"
VERSION_PATH = "models/{registered_name}/version-{version}/meta.yaml"
VALUE_PATH = "{experiment_id}/{owner}/{kind}s/{name}"
VERSION_LINKS_PATH = "{experiment_id}/models/{model_id}/tags/{versions_tag}"
METRIC_PATH = "{experiment_id}/{owner}/metrics/{name}"
ARTIFACT_PATH = "{experiment_id}/{owner}/artifacts/{name}"
DOCUMENT_PATHS = (
    EXPERIMENT_PATH,
    RUN_PATH,
    RUN_INPUT_PATH,
    RUN_OUTPUT_PATH,
    DATASET_PATH,
    MODEL_PATH,
    MANIFEST_PATH,
    REGISTERED_MODEL_PATH,
    VERSION_PATH,
)
_PATHS_BY_FILE_TYPE = {
    "document": DOCUMENT_PATHS,
    "value": (VALUE_PATH, VERSION_LINKS_PATH),
    "metric": (METRIC_PATH,),
}

# Metric line format: timestamp, value, step, run ID (models only), then an optional dataset name and digest.
_INTEGER = "[+-]?[0-9]+"
_NUMBER = rf"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE]{_INTEGER})?|nan|-?inf"
_METRIC_LINE = rf"\A{_INTEGER} (?:{_NUMBER}) {_INTEGER}(?: [^ ]+){{0,3}}\z"


class StoreNames(NamedTuple):
    """File, tag and key names that depend on which tool wrote the store."""

    manifest_file: str = "manifest.yaml"
    versions_tag: str = "model_versions"
    context_tag: str = "context"
    schema_key: str = "colspec"


@dataclass(frozen=True)
class RunStore:
    """Reader that exposes each run store entity as a DataFrame. Unreadable YAML files are skipped."""

    files: DataFrame
    names: StoreNames = StoreNames()
    parsed_lines: DataFrame | None = None

    @classmethod
    def from_folder(
        cls, spark: SparkSession, root: str, names: StoreNames = StoreNames()
    ) -> "RunStore":
        """Read a directory tree once; artifacts other than model manifests are listed but not opened."""
        store = cls(list_files(spark, root), names)
        is_tracking_file = store._path_is(*DOCUMENT_PATHS, VALUE_PATH, METRIC_PATH)
        return cls(
            materialize_as_files(with_file_text(store.files, root, is_tracking_file)),
            names,
        )

    def parsed(self, *templates: str) -> "RunStore":
        """Return a materialized store for reading multiple entities, optionally filtered to ``templates``.

        A single pass parses the YAML files and writes the result partitioned by file type.
        """
        files_df = (
            self.files.where(self._path_is(*templates)) if templates else self.files
        )
        file_type = coalesce(
            *[
                when(self._path_is(*paths), name)
                for name, paths in _PATHS_BY_FILE_TYPE.items()
            ],
            lit("other"),
        )
        classified_df = repartition_if_small(files_df).withColumn("sort", file_type)
        parsed_df = _with_parsed_yaml(
            classified_df, when(col("sort") == "document", col("file_text"))
        )
        return replace(
            self,
            files=Scratch(files_df.sparkSession).store(parsed_df, partition_by="sort"),
        )

    def with_parsed_metrics(self) -> "RunStore":
        """Return a store with materialized metric lines, so reading both valid and invalid lines parses only once."""
        return replace(self, parsed_lines=materialize_as_files(self._metric_lines()))

    def unmatched_names(self) -> list[str]:
        """Return the fields of ``names`` with no match in the store, e.g. because it uses a different spelling."""
        matches = StoreNames(
            self._matching(MANIFEST_PATH),
            self._matching(VERSION_LINKS_PATH),
            self.run_inputs().where("context IS NOT NULL"),
            self.datasets().where("columns IS NOT NULL"),
        )
        return [
            field
            for field, matched_df in matches._asdict().items()
            if matched_df.isEmpty()
        ]

    def experiments(self) -> DataFrame:
        return self._readable(EXPERIMENT_PATH).select(
            "experiment_id",
            col("doc.name").alias("experiment_name"),
            "doc.artifact_location",
            "doc.lifecycle_stage",
            _timestamp_field("creation_time").alias("created_at"),
            _timestamp_field("last_update_time").alias("updated_at"),
        )

    def runs(self) -> DataFrame:
        return self._readable(RUN_PATH).select(
            "experiment_id",
            "run_id",
            "doc.run_name",
            "doc.user_id",
            expr("try_cast(doc.status AS int) AS status"),
            "doc.lifecycle_stage",
            _timestamp_field("start_time").alias("start_time"),
            _timestamp_field("end_time").alias("end_time"),
        )

    def run_inputs(self) -> DataFrame:
        """Return each run's input datasets. The file lists the dataset as both source and destination, so ``run_id`` comes from the path."""
        context = col("doc")[f"tags.{self.names.context_tag}"].alias("context")
        return self._readable(RUN_INPUT_PATH).select(
            "experiment_id",
            "run_id",
            "input_id",
            col("doc.source_id").alias("dataset_id"),
            context,
        )

    def run_outputs(self) -> DataFrame:
        step_expr = "try_cast(doc.step AS bigint) AS step"
        return self._readable(RUN_OUTPUT_PATH).selectExpr(
            "experiment_id", "run_id", "model_id", step_expr
        )

    def datasets(self) -> DataFrame:
        parsed_cols = {
            name: parse_json(col("doc")[name]) for name in ("profile", "schema")
        }
        parsed_cols["schema"] = try_variant_get(
            parsed_cols["schema"], "$", "map<string, variant>"
        )[self.names.schema_key]
        columns_type = "array<struct<name: string, type: string, required: boolean>>"
        return (
            self._readable(DATASET_PATH)
            .withColumns(parsed_cols)
            .selectExpr(
                "experiment_id",
                "dataset_id",
                "doc.name AS dataset_name",
                "doc.digest",
                "try_variant_get(profile, '$.num_rows', 'bigint') AS num_rows",
                "try_variant_get(profile, '$.num_elements', 'bigint') AS num_elements",
                f"try_variant_get(schema, '$', '{columns_type}') AS columns",
            )
        )

    def manifests(self) -> DataFrame:
        """Return each readable manifest's model size and, if its signature is valid, the ``inputs`` names and types."""
        signature = parse_json(col("doc")["signature.inputs"])
        return self._readable(MANIFEST_PATH).select(
            "experiment_id",
            "model_id",
            expr("try_cast(doc.model_size_bytes AS bigint) AS size_bytes"),
            try_variant_get(
                signature, "$", "array<struct<name: string, type: string>>"
            ).alias("inputs"),
        )

    def models(self) -> DataFrame:
        """Return saved models, with the size and input names from the manifest when it is readable."""
        manifests_df = (
            self.manifests()
            .withColumn("input_names", col("inputs.name"))
            .drop("inputs")
        )
        models_df = self._readable(MODEL_PATH).select(
            "experiment_id",
            "model_id",
            col("doc.name").alias("model_name"),
            col("doc.source_run_id").alias("run_id"),
            expr("try_cast(doc.status AS int) AS status"),
            "doc.artifact_location",
            _timestamp_field("creation_timestamp").alias("created_at"),
            _timestamp_field("last_updated_timestamp").alias("updated_at"),
        )
        return models_df.join(manifests_df, ["experiment_id", "model_id"], "left")

    def model_sources(self) -> DataFrame:
        """Return the source run of each saved model."""
        return self._readable(MODEL_PATH).selectExpr(
            "experiment_id", "model_id", "doc.source_run_id AS run_id"
        )

    def versions(self) -> DataFrame:
        return self._readable(VERSION_PATH).select(
            "registered_name",
            expr("try_cast(version AS bigint) AS version_no"),
            "doc.model_id",
            "doc.run_id",
            col("doc.current_stage").alias("stage"),
            "doc.status",
            from_json("doc.aliases", "array<string>").alias("aliases"),
            _timestamp_field("creation_timestamp").alias("created_at"),
            _timestamp_field("last_updated_timestamp").alias("updated_at"),
        )

    def version_links(self) -> DataFrame:
        """Return the registered versions referenced by each model's tags."""
        links = try_variant_get(
            parse_json("file_text"), "$", "array<struct<name: string, version: bigint>>"
        )
        links_df = self._matching(VERSION_LINKS_PATH).select(
            inline(links), "experiment_id", "model_id"
        )
        return links_df.toDF(
            "registered_name", "version_no", "experiment_id", "model_id"
        ).dropna()

    def params_and_tags(self) -> DataFrame:
        """Return run and model parameters and tags, using each file's raw text as the value."""
        return self._owned(VALUE_PATH).selectExpr(
            "experiment_id",
            "owner_kind",
            "owner_id",
            "kind",
            "name AS entry_key",
            "file_text AS entry_value",
        )

    def artifacts(self) -> DataFrame:
        """Return every artifact and its owner. Does not require file contents."""
        return self._owned(ARTIFACT_PATH).selectExpr(
            "file_path",
            "experiment_id",
            "owner_kind",
            "owner_id",
            "name AS artifact_name",
            "size_bytes",
            "modified_at",
        )

    def metric_files(self) -> DataFrame:
        return self._owned(METRIC_PATH)

    def metric_points(self) -> DataFrame:
        """Return valid metric points, deduplicated per file, with the occurrence count in ``copies``."""
        points_df = self._metric_lines().where("point IS NOT NULL").select("point.*")
        return points_df.groupBy(points_df.columns).agg(count("*").alias("copies"))

    def bad_metric_lines(self) -> DataFrame:
        """Return ``file_path``, ``reason`` and ``line`` for invalid non-blank lines and files with null text."""
        return self._metric_lines().where("fault IS NOT NULL").select("fault.*")

    def unreadable_documents(self, *templates: str) -> DataFrame:
        """Return ``file_path`` and ``reason`` for YAML files that cannot be parsed as a mapping."""
        reason_expr = "IF(file_text IS NULL, 'no_text', IF(file_text = '', 'empty', 'no_yaml_mapping')) AS reason"
        return (
            self._documents(*(templates or DOCUMENT_PATHS))
            .where("doc IS NULL")
            .selectExpr("file_path", reason_expr)
        )

    def _pieces(self, template: str) -> list[tuple[str, str | None]]:
        """Split a template into (literal text, placeholder or None) pairs, substituting values from ``names``."""
        names = self.names._asdict()
        tokens = Formatter().parse(template)
        return [
            (text + names[part], None) if part in names else (text, part)
            for text, part, _, _ in tokens
        ]

    def _pattern(self, template: str) -> str:
        fragments = (
            re.escape(text) + (f"({PATH_PARTS[part]})" if part else "")
            for text, part in self._pieces(template)
        )
        return rf"(?s)\A{''.join(fragments)}\z"

    def _path_is(self, *templates: str) -> Column:
        """Check whether ``file_path`` matches any template. A substring check rejects most paths before the regex runs."""

        def matches_template(template: str) -> Column:
            longest_literal = max((text for text, _ in self._pieces(template)), key=len)
            return col("file_path").contains(longest_literal) & col("file_path").rlike(
                self._pattern(template)
            )

        return reduce(or_, map(matches_template, templates))

    def _files_like(self, *templates: str) -> DataFrame:
        files_df = self.files
        file_types = [
            name
            for name, paths in _PATHS_BY_FILE_TYPE.items()
            if set(templates) <= set(paths)
        ]
        if file_types and "sort" in files_df.columns:
            files_df = files_df.where(col("sort") == file_types[0])
        return files_df.where(self._path_is(*templates))

    def _with_path_parts(self, files_df: DataFrame, template: str) -> DataFrame:
        parts = enumerate((part for _, part in self._pieces(template) if part), 1)
        pattern = self._pattern(template)
        return files_df.withColumns(
            {part: regexp_extract("file_path", pattern, group) for group, part in parts}
        )

    def _matching(self, template: str) -> DataFrame:
        return self._with_path_parts(self._files_like(template), template)

    def _owned(self, template: str) -> DataFrame:
        """Return matching files that belong to a run or a model, adding ``owner_kind`` and ``owner_id``."""
        owner_kind_expr = "IF(owner LIKE 'models/%', 'model', 'run') AS owner_kind"
        return self._matching(template).selectExpr(
            "*", owner_kind_expr, "substring_index(owner, '/', -1) AS owner_id"
        )

    def _documents(self, *templates: str) -> DataFrame:
        files_df = self._files_like(*templates)
        return (
            files_df
            if "doc" in files_df.columns
            else _with_parsed_yaml(files_df, col("file_text"))
        )

    def _readable(self, template: str) -> DataFrame:
        return self._with_path_parts(
            self._documents(template).where("doc IS NOT NULL"), template
        )

    def _metric_lines(self) -> DataFrame:
        """Parse each metric line into ``point`` if valid or ``fault`` if invalid; both are null for blank lines."""
        if self.parsed_lines is not None:
            return self.parsed_lines
        lines_df = self.metric_files().withColumn(
            "line", explode_outer(split("file_text", r"\r?\n"))
        )
        derived_cols = {
            "fields": split("line", " "),
            "required": expr("IF(owner_kind = 'run', 3, 4)"),
            "logged_at": from_epoch_millis(substring_index("line", " ", 1)),
        }
        is_valid = col("line").rlike(_METRIC_LINE) & expr(
            """size(fields) - required IN (0, 2)
               AND logged_at IS NOT NULL AND try_cast(get(fields, 2) AS bigint) IS NOT NULL"""
        )
        point_expr = """struct(
            experiment_id, IF(owner_kind = 'run', owner_id, fields[3]) AS run_id,
            IF(owner_kind = 'run', NULL, owner_id) AS model_id, name AS metric, logged_at,
            double(fields[1]) AS metric_value, bigint(fields[2]) AS step,
            get(fields, required) AS dataset_name, get(fields, required + 1) AS dataset_digest)"""
        error_expr = "struct(file_path, IF(line IS NULL, 'no_text', 'bad_metric_line') AS reason, line)"
        select_exprs = (
            f"IF(valid, {point_expr}, NULL) AS point",
            rf"IF(valid OR line NOT RLIKE r'\S', NULL, {error_expr}) AS fault",
        )
        return (
            lines_df.withColumns(derived_cols)
            .withColumn("valid", is_valid)
            .selectExpr(*select_exprs)
        )


def _with_parsed_yaml(files_df: DataFrame, yaml_text: Column) -> DataFrame:
    # The explode blocks predicate pushdown, which would otherwise parse every file twice.
    return files_df.withColumn("doc", explode(array(parse_yaml_mapping(yaml_text))))


def _timestamp_field(key: str) -> Column:
    return from_epoch_millis(col("doc")[key])
