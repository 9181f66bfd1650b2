"""Column roles and declared schemas of the loan tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The 20 applicant features in file order, then the raw outcome.
FEATURE_ORDER = [
    "checking_status", "duration_months", "credit_history", "purpose",
    "credit_amount", "savings_status", "employment_since", "installment_rate",
    "personal_status_sex", "other_debtors", "residence_since", "property", "age",
    "other_installment_plans", "housing", "existing_credits", "job",
    "num_dependents", "telephone", "foreign_worker",
]
NUMERIC_FEATURES = [
    "duration_months", "credit_amount", "installment_rate", "residence_since",
    "age", "existing_credits", "num_dependents",
]
CATEGORICAL_FEATURES = [c for c in FEATURE_ORDER if c not in NUMERIC_FEATURES]
TARGET_RAW = "target_raw"
LABEL = "default"


@dataclass(frozen=True)
class FeatureSpec:
    """Which columns are the key, the numeric and the categorical features."""

    key: str = "application_id"
    numeric: tuple[str, ...] = tuple(NUMERIC_FEATURES)
    categorical: tuple[str, ...] = tuple(CATEGORICAL_FEATURES)
    label: str = LABEL

    @property
    def features(self) -> list[str]:
        return list(self.numeric) + list(self.categorical)


DEFAULT_SPEC = FeatureSpec()


def _int_features():
    return {"duration_months", "installment_rate", "residence_since", "age",
            "existing_credits", "num_dependents"}


def _feature_fields(numeric_type_of) -> list[T.StructField]:
    fields = []
    for name in FEATURE_ORDER:
        if name in NUMERIC_FEATURES:
            fields.append(T.StructField(name, numeric_type_of(name), True))
        else:
            fields.append(T.StructField(name, T.StringType(), True))
    return fields


# The application feed: one row per delivered application record.
APPLICATION_SCHEMA = T.StructType(
    [
        T.StructField("application_id", T.LongType(), True),
        T.StructField("version", T.IntegerType(), True),
        T.StructField("branch_code", T.StringType(), True),
        T.StructField("channel", T.StringType(), True),
        T.StructField("submitted_at", T.TimestampType(), True),
        T.StructField("received_at", T.TimestampType(), True),
    ]
    + _feature_fields(lambda n: T.IntegerType() if n in _int_features() else T.DoubleType())
    + [
        T.StructField("target_raw", T.IntegerType(), True),
        T.StructField("applicant_note", T.StringType(), True),
    ]
)
APPLICATION_COLUMNS = [f.name for f in APPLICATION_SCHEMA.fields]

# Raw lines of archived intake files.
APPLICATION_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType(), True),
    T.StructField("file_name", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("line", T.StringType(), True),
])

# Saved hold-out scores of past model runs.
PREDICTION_RUNS_SCHEMA = T.StructType([
    T.StructField("prediction_id", T.LongType(), True),
    T.StructField("run_id", T.StringType(), True),
    T.StructField("application_id", T.LongType(), True),
    T.StructField("y_true", T.IntegerType(), True),
    T.StructField("pd_default", T.DoubleType(), True),
])

# A model stored as terms: intercept, numeric, level and fill rows.
SCORECARD_SCHEMA = T.StructType([
    T.StructField("term_id", T.LongType(), True),
    T.StructField("model_id", T.StringType(), True),
    T.StructField("kind", T.StringType(), True),
    T.StructField("feature", T.StringType(), True),
    T.StructField("level", T.StringType(), True),
    T.StructField("coef", T.DoubleType(), True),
    T.StructField("fill_value", T.DoubleType(), True),
    T.StructField("center", T.DoubleType(), True),
    T.StructField("scale", T.DoubleType(), True),
])

CODE_BOOK_SCHEMA = T.StructType([
    T.StructField("code", T.StringType(), True),
    T.StructField("feature", T.StringType(), True),
    T.StructField("meaning", T.StringType(), True),
])

FEATURE_CATALOG_SCHEMA = T.StructType([
    T.StructField("feature", T.StringType(), True),
    T.StructField("position", T.IntegerType(), True),
    T.StructField("role", T.StringType(), True),
    T.StructField("label", T.StringType(), True),
    T.StructField("help", T.StringType(), True),
])

# Training rows: key, the 20 features (numerics as doubles) and the 0/1 label.
TRAINING_SCHEMA = T.StructType(
    [T.StructField("application_id", T.LongType(), True)]
    + _feature_fields(lambda n: T.DoubleType())
    + [T.StructField(LABEL, T.IntegerType(), True)]
)

TABLE_SCHEMAS = {
    "credit_applications": APPLICATION_SCHEMA,
    "application_lines": APPLICATION_LINES_SCHEMA,
    "prediction_runs": PREDICTION_RUNS_SCHEMA,
    "scorecards": SCORECARD_SCHEMA,
    "code_book": CODE_BOOK_SCHEMA,
    "feature_catalog": FEATURE_CATALOG_SCHEMA,
}
