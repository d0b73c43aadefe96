"""End-to-end CLI tests, from argument parsing to stored results."""

import pytest

from modelyard.cli import main
from modelyard.sources.schemas import RUN_METRICS
from modelyard.storage.run_log import RunLog
from modelyard.storage.table import Table
from tests.readings import generate_learnable_readings
from tests.support import INF, NAN, at, data_dir, make_table, collect_sorted_tuples


@pytest.fixture
def run(spark, capsys, output):
    """Provide a CLI runner that returns stdout; @name expands to a test table path and OUT to the output directory."""

    def expand_placeholders(arg: str) -> str:
        return (
            f"{data_dir('sf0.001')}/{arg[1:]}.parquet"
            if arg.startswith("@")
            else arg.replace("OUT", output)
        )

    def run_command(command: str, *extra_args: str) -> str:
        main([*map(expand_placeholders, command.split()), *extra_args])
        return capsys.readouterr().out

    return run_command


@pytest.mark.parametrize(
    ("line", "printed"),
    [
        (
            "prepare-frame --source @meter_readings --keys meter_id --row-id reading_id --output OUT",
            "var6_lag1",
        ),
        ("audit --source @meter_readings --keys meter_id --row-id reading_id", "|ok"),
        (
            "score-requests --requests @scoring_requests --models @logged_models --output OUT",
            "|ok",
        ),
        ("list-runs --runs @training_runs --experiments @experiments", "|place"),
        (
            "search-versions --versions @model_versions --models @logged_models --name BloomClassifier",
            "|READY",
        ),
        (
            "apply-transitions --versions @model_versions --requests @tracking_requests --output OUT",
            "Production",
        ),
        ("list-artifacts --store @store_files --layout table", "/artifacts/"),
        (
            "merge-store-runs --store @store_files --layout table --runs @training_runs --output OUT",
            "inserted",
        ),
        (
            "ensure-experiments --experiments @experiments --requests @tracking_requests --output OUT",
            "|created",
        ),
        (
            "update-baselines --runs @training_runs --metrics @run_metrics --output OUT",
            "source_run_id",
        ),
    ],
)
def test_commands_print_their_result(run, line, printed):
    assert printed in run(line)


def test_stream_command_processes_pending_files(spark, run, output):
    make_table(spark, RUN_METRICS, [("r", "loss", at(0), 0.25, 1, None)]).write.parquet(
        f"{output}/inbox"
    )
    assert "|0.25" in run("stream-metrics --inbox OUT/inbox --output OUT")


def test_query_output_can_be_input_to_another_command(spark, run, output):
    run(
        "query --name registry.search_model_versions --output OUT/found --data-dir",
        data_dir("sf0.001"),
    )
    version = Table(spark, f"{output}/found").read().first()["version_no"]
    version_args = f"--name BloomClassifier --version {version}"
    assert "Archived" in run(
        f"promote --versions OUT/found {version_args} --stage archived --output OUT"
    )


def test_trains_single_series_without_key_or_row_id(spark, run, output):
    rows = [
        (timestamp, power, 0.0, other)
        for _, timestamp, power, other in generate_learnable_readings(1, 200, 0.1)
    ]
    schema = "dt timestamp_ntz, power double, global_intensity double, other double"
    make_table(spark, schema, rows).write.parquet(f"{output}/in")
    force_retrain_args = "--baseline 0 1 0 --tolerance 0 0 0"
    assert "retrained" in run(
        f"train-forecasters --source OUT/in {force_retrain_args} --output OUT --cycle 1"
    )
    assert collect_sorted_tuples(
        RunLog(spark, output).read("models"), "model_name"
    ) == [("initial_model",), ("retrained_model",)]


def test_trained_classifier_serves_predictions_by_model_uri(spark, run, output):
    forest_args = "--features petal_length petal_width --experiment Petals --trees 3"
    assert "Petals v1" in run(
        f"train-classifier --table @specimens {forest_args} --output OUT --cycle 1"
    )
    [(run_id,)] = collect_sorted_tuples(RunLog(spark, output).runs.read(), "run_id")
    records = '[{"petal_length": 1.4, "petal_width": 0.2}]'
    assert "predicted" in run(
        f"classify --log OUT --model-uri runs:/{run_id}/model --records", records
    )

    rows = [(1.4, 0.2), (None, 0.2), (NAN, INF)]
    make_table(spark, "petal_length double, petal_width double", rows).write.parquet(
        f"{output}/in"
    )
    run(
        f"classify-table --log OUT --model-uri runs:/{run_id}/model --table OUT/in --output OUT"
    )
    predictions_df = Table(spark, f"{output}/predictions").read()
    assert (
        predictions_df.count(),
        collect_sorted_tuples(predictions_df.dropna(), "petal_length"),
    ) == (3, [(1.4,)])
