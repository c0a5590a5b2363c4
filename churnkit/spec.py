"""Column roles of the subscriber table and the defaults of the workload.

Everything else in the library is driven by a :class:`ChurnSpec`; the module
level constants are the attrition preset.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The 16 categorical model features, in the order their one-hot blocks appear
# in the feature vector.
CATEGORICAL_FEATURES = (
    "gender",
    "senior_citizen",
    "partner",
    "dependents",
    "phone_service",
    "multiple_lines",
    "internet_service",
    "online_security",
    "online_backup",
    "device_protection",
    "tech_support",
    "streaming_tv",
    "streaming_movies",
    "contract",
    "paperless_billing",
    "payment_method",
)

# The 3 numeric model features, appended after the one-hot blocks.
NUMERIC_FEATURES = ("tenure_months", "monthly_charges", "total_charges")

MODEL_FEATURES = CATEGORICAL_FEATURES + NUMERIC_FEATURES

LABEL = "churn_label"
KEY = "customer_id"
DOC_ID = "_id"
WRITTEN_AT = "written_at"

# Identifier and target-leak columns that training always drops.
FIXED_DROP_COLUMNS = (
    "customer_id",
    "count",
    "country",
    "city",
    "state",
    "zip_code",
    "lat_long",
    "latitude",
    "longitude",
    "churn_value",
    "churn_score",
    "cltv",
    "churn_reason",
    "_id",
)

# The 34 fields the source collection declares (snake-case names).
DECLARED_SOURCE_FIELDS = (
    "_id",
    "customer_id",
    "count",
    "country",
    "state",
    "city",
    "zip_code",
    "lat_long",
    "latitude",
    "longitude",
) + CATEGORICAL_FEATURES + NUMERIC_FEATURES + (
    "churn_label",
    "churn_value",
    "churn_score",
    "cltv",
    "churn_reason",
)

# Title-case column names used in CSV headers of scoring files, by feature.
HEADER_NAMES = {
    "customer_id": "CustomerID",
    "churn_label": "Churn Label",
    "gender": "Gender",
    "senior_citizen": "Senior Citizen",
    "partner": "Partner",
    "dependents": "Dependents",
    "phone_service": "Phone Service",
    "multiple_lines": "Multiple Lines",
    "internet_service": "Internet Service",
    "online_security": "Online Security",
    "online_backup": "Online Backup",
    "device_protection": "Device Protection",
    "tech_support": "Tech Support",
    "streaming_tv": "Streaming TV",
    "streaming_movies": "Streaming Movies",
    "contract": "Contract",
    "paperless_billing": "Paperless Billing",
    "payment_method": "Payment Method",
    "tenure_months": "Tenure Months",
    "monthly_charges": "Monthly Charges",
    "total_charges": "Total Charges",
}

POSITIVE_LABEL = "Yes"
NEGATIVE_LABEL = "No"


@dataclass(frozen=True)
class ChurnSpec:
    """Roles of the columns of one attrition table plus workload defaults.

    The defaults reproduce the original application's settings: a 20% missing
    threshold, Poisson(2.5) oversampling of churners with seed 10, an 80/20
    split with seed 1025, 20 boosting rounds with step 0.1 and a 0.20
    weighted-recall promotion margin. Trees are 3 levels deep rather than
    20: with customers kept on one side of the split, depth-20 trees memorise
    the oversampled churner copies and rank held-out customers barely better
    than chance, while shallow trees generalise.
    """

    key: str = KEY
    doc_id: str = DOC_ID
    label: str = LABEL
    written_at: str = WRITTEN_AT
    positive: str = POSITIVE_LABEL
    negative: str = NEGATIVE_LABEL
    categorical: tuple = CATEGORICAL_FEATURES
    numeric: tuple = NUMERIC_FEATURES
    fixed_drop: tuple = FIXED_DROP_COLUMNS
    declared: tuple = DECLARED_SOURCE_FIELDS
    header_names: dict = field(default_factory=lambda: dict(HEADER_NAMES))
    missing_threshold: float = 0.2
    oversample_mean: float = 2.5
    oversample_seed: int = 10
    train_fraction: float = 0.8
    split_seed: int = 1025
    boost_rounds: int = 20
    max_depth: int = 3
    step_size: float = 0.1
    model_seed: int = 42
    min_gain: float = 0.20

    @property
    def features(self) -> tuple:
        return tuple(self.categorical) + tuple(self.numeric)

    @property
    def model_columns(self) -> tuple:
        return (self.label,) + self.features

    def header_name(self, column: str) -> str:
        return self.header_names[column]


DEFAULT_SPEC = ChurnSpec()
