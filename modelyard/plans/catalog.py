"""Column layouts and metadata of the standard tables, as required by the operators."""

from modelyard.operators.framing import feature_names
from modelyard.operators.labeled import LabeledLayout
from modelyard.operators.series import SeriesLayout

METERS = SeriesLayout(
    ("m1", "m2", "m3", "m4", "m5", "m6"),
    time="dt",
    keys=("meter_id",),
    row_id="reading_id",
)
METER_FEATURES = feature_names(METERS)
# Current can be derived from power and voltage, so it is a redundant measure.
EXCLUDED_MEASURE = "global_intensity"

SPECIMENS = LabeledLayout(
    ("sepal_length", "sepal_width", "petal_length", "petal_width"), row_id="specimen_id"
)
# Names of features 0 to 3 in scoring requests.
REQUEST_FEATURES = (
    "sepal length (cm)",
    "sepal width (cm)",
    "petal length (cm)",
    "petal width (cm)",
)

CLASSIFIER_EXPERIMENT = "Random Forest Classifier"
REGISTERED_CLASSIFIER = "BloomClassifier"
