"""Tests for reading a directory-based run store."""

import json
import re
from datetime import datetime, timedelta

import pytest
import yaml
from modelyard.plans import store as queries
from modelyard.sources.folder_tree import list_files
from modelyard.sources.run_store import RunStore
from modelyard.sources.schemas import STORE_FILES, TRAINING_RUNS
from modelyard.storage.table import Table
from tests.support import data_dir, make_table, get_executed_plan, collect_sorted_tuples

E = "([0-9]+)"
H = "([0-9a-f]{32})"
M = "(m-[0-9a-f]{32})"
ARTIFACT_OWNER_PATTERN = f"{E}/(?:{H}|models/{M})"
RUN_ID = "a" * 32
OTHER_RUN_ID = "b" * 32
MODEL_ID = "m-" + "c" * 32


def millis_to_datetime(millis: int | None) -> datetime | None:
    return (
        None
        if millis is None
        else datetime(1970, 1, 1) + timedelta(milliseconds=millis)
    )


def parse_json_or_default(text: str | None, default):
    try:
        return json.loads(text or "")
    except ValueError:
        return default


@pytest.fixture(scope="module")
def odd_folder(spark, tmp_path_factory) -> str:
    """Write tables for a synthetic run store with truncated YAML, malformed JSON and misleading paths."""
    run_dir = f"1/{RUN_ID}"
    model_dir = f"1/models/{MODEL_ID}"
    dataset_id = "d" * 32
    malformed_dataset_id = "e" * 32
    orphan_model_dir = f"1/models/m-{'f' * 32}"
    contents = {
        f"{run_dir}/meta.yaml": "run_name: 'it''s'\nlifecycle_stage: deleted\nstatus: 4\nstart_time: -5\nend_time: 9\n",
        f"{run_dir}/meta.yaml\n": "status: 1\n",
        f"2/{RUN_ID}/meta.yaml": "- a list\n",
        f"1/{RUN_ID.upper()}/meta.yaml": "status: 1\n",
        f"{run_dir}/artifacts/two\nlines": "xx",
        f"{run_dir}/artifacts/params/a": "yy",
        f"2/{RUN_ID}/artifacts/.keep": None,
        f"{run_dir}/tags/metrics/a": None,
        f"{run_dir}/metrics/a/b": "-1 +.5 -2\n1 1. 0\n1 1 0.5\n1  1 0",
        f"{run_dir}/inputs/{'1' * 32}/meta.yaml": f"source_id: {dataset_id}\ntags: {{context: train}}\n",
        f"{run_dir}/inputs/{'2' * 32}/meta.yaml": f"source_id: {dataset_id}\ntags:\n  context: eval\n",
        f"{run_dir}/inputs/{'3' * 32}/meta.yaml": "tags: {context: train}\n",
        f"{run_dir}/inputs/{'4' * 32}/meta.yaml": f"source_id: {malformed_dataset_id}\ntags: []\n",
        f"1/datasets/{dataset_id}/meta.yaml": (
            """digest: '0012'\r\nprofile: '{"num_rows": 3} and more'\r\n"""
            """schema: '{"colspec": [{"name": "petal\r\n  width", "required": false}, {}]}'\r\n"""
        ),
        f"1/datasets/{malformed_dataset_id}/meta.yaml": """profile: '{"num_rows": 3}'\nschema: '{"colspec": [{"name": "a"}'\n""",
        f"{model_dir}/meta.yaml": f"name: model\nsource_run_id: {RUN_ID}\n",
        f"{model_dir}/artifacts/manifest.yaml": "model_size_bytes: 5000000000\nsignature: {inputs: '[]'}\n",
        f"{model_dir}/tags/model_versions": '[{"name": "A", "version": "1"}, {"name": "a", "version": 1}]',
        f"{orphan_model_dir}/meta.yaml": "{}",
        f"{orphan_model_dir}/artifacts/manifest.yaml": "signature: {inputs: '[{\"name\":'}\n",
        f"{orphan_model_dir}/tags/model_versions": '[{"name": "A", "version": 2}',
        "models/A/version-001/meta.yaml": f"model_id: {MODEL_ID}\ncurrent_stage: None\n",
        "models/A/version-2/meta.yaml": f"model_id: {MODEL_ID}\n",
        "models/A/version-3/meta.yaml": "model_id: null\n",
    }
    data_path = tmp_path_factory.mktemp("odd")
    files = [
        (path, len(text or ""), millis_to_datetime(0), text)
        for path, text in contents.items()
    ]
    make_table(spark, STORE_FILES, files).write.parquet(
        f"{data_path}/store_files.parquet"
    )
    runs = make_table(
        spark, TRAINING_RUNS, [{"run_id": RUN_ID, "end_time": millis_to_datetime(9)}]
    )
    runs.write.parquet(f"{data_path}/training_runs.parquet")
    return str(data_path)


def test_parsed_store_does_not_rescan_or_reparse_source(spark, odd_folder):
    store = queries.read_store(spark, odd_folder).parsed().with_parsed_metrics()
    for df in (
        store.models(),
        store.params_and_tags(),
        store.metric_points(),
        store.bad_metric_lines(),
    ):
        assert not re.search("Python|split", get_executed_plan(df))
        assert not any(odd_folder in path for path in df.inputFiles())


@pytest.fixture
def tree(tmp_path) -> str:
    """Create a synthetic run store with deliberately truncated files and partially written lines."""
    run_dir = f"7/{RUN_ID}"
    contents = {
        "7/meta.yaml": "name: Blooms\nlifecycle_stage: active\ncreation_time: 1000\n",
        f"{run_dir}/meta.yaml": "run_name: 'folded\r\n  name'\r\nuser_id: 007\r\nstatus: 3\r\nend_time: null\r\n",
        f"{run_dir}/params/_hidden/meta.yaml": " None\n",
        f"{run_dir}/tags/.empty": "",
        f"{run_dir}/metrics/loss": (
            "5 1.0 0\r\n5 1 0\n\n6 nan 1 data digest\n7 -inf 2\n8 1.0\n9 Infinity 3\n9 1 3 data\n9 1e2 4"
        ),
        f"{run_dir}/artifacts/_SUCCESS": "",
        f"{run_dir}/artifacts/deep/er/résumé 1.gz": b"\xff\xfe",
        f"{run_dir}/artifacts/meta.yaml": "run_name: no run\n",
        f"7/{OTHER_RUN_ID}/meta.yaml": "run_name: 'cut of",
        f"7/models/{MODEL_ID}/meta.yaml": b"\xff",
        f"7/models/{MODEL_ID}/metrics/loss": f"5 0.5 0 {RUN_ID}\n5 0.5 0\n",
        f".trash/7/{OTHER_RUN_ID}/meta.yaml": "run_name: trashed\n",
        "models/Bloom/version-02/meta.yaml": f"model_id: {MODEL_ID}\ncurrent_stage: None\naliases: [best]\n",
    }
    root = tmp_path / "run store é"
    for path, content in contents.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(root)


def test_file_listing_includes_empty_hidden_and_nested_artifacts(spark, tree):
    artifacts = collect_sorted_tuples(
        RunStore(list_files(spark, tree)).artifacts(), "artifact_name", "size_bytes"
    )
    assert artifacts == [("_SUCCESS", 0), ("deep/er/résumé 1.gz", 2), ("meta.yaml", 17)]


def test_empty_or_missing_store_has_no_artifacts(spark, tmp_path):
    for root in (tmp_path, tmp_path / "absent"):
        assert RunStore(list_files(spark, str(root))).artifacts().isEmpty()
