"""DDL schemas for the standard tables."""

METER_READINGS = """
    reading_id bigint, meter_id bigint, dt timestamp_ntz, m1 double, m2 double, m3 double,
    global_intensity double, m4 double, m5 double, m6 double, received_at timestamp_ntz"""

FORECAST_LOG = """
    forecast_id bigint, meter_id bigint, model_id string, target_hour timestamp_ntz, predicted double,
    issued_at timestamp_ntz"""

CLASS_SCORES = """
    score_id bigint, model_id string, specimen_id bigint, context string, predicted bigint,
    probabilities array<double>, scored_at timestamp_ntz"""

SCORING_REQUESTS = (
    "request_id bigint, model_uri string, payload string, requested_at timestamp_ntz"
)

RUN_METRICS = """
    run_id string, metric string, logged_at timestamp_ntz, metric_value double, step bigint, dataset_digest string"""

SPECIMENS = """
    specimen_id bigint, site string, sepal_length double, sepal_width double, petal_length double,
    petal_width double, label bigint"""

EXPERIMENTS = """
    experiment_id string, experiment_name string, artifact_location string, lifecycle_stage string,
    created_at timestamp_ntz, updated_at timestamp_ntz"""

TRAINING_RUNS = """
    run_id string, experiment_id string, parent_run_id string, meter_id bigint, user_id string, status int,
    lifecycle_stage string, start_time timestamp_ntz, end_time timestamp_ntz,
    params array<struct<key: string, value: string>>, tags array<struct<key: string, value: string>>"""

LOGGED_MODELS = """
    model_id string, run_id string, model_name string, artifact_location string, status int, size_bytes bigint,
    created_at timestamp_ntz, signature string,
    forest array<array<struct<feature: int, threshold: double, lo: int, hi: int, label: bigint>>>,
    layers array<array<struct<w_in: array<double>, w_cell: array<double>, w_out: array<double>>>>,
    head array<double>"""

MODEL_VERSIONS = """
    registered_name string, version_no bigint, model_id string, run_id string, stage string, status string,
    aliases array<string>, created_at timestamp_ntz, updated_at timestamp_ntz"""

TRACKING_REQUESTS = """
    request_id bigint, kind string, target_name string, version_no bigint, stage string, model_id string,
    artifact_location string, requested_at timestamp_ntz"""

STORE_FILES = (
    "file_path string, size_bytes bigint, modified_at timestamp_ntz, file_text string"
)

SCHEMAS_BY_TABLE = {
    "meter_readings": METER_READINGS,
    "forecast_log": FORECAST_LOG,
    "class_scores": CLASS_SCORES,
    "scoring_requests": SCORING_REQUESTS,
    "run_metrics": RUN_METRICS,
    "specimens": SPECIMENS,
    "experiments": EXPERIMENTS,
    "training_runs": TRAINING_RUNS,
    "logged_models": LOGGED_MODELS,
    "model_versions": MODEL_VERSIONS,
    "tracking_requests": TRACKING_REQUESTS,
    "store_files": STORE_FILES,
}
