"""Column lists, accepted values and table schemas shared across the library."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql.types import BooleanType, NumericType, StructType

# Encounter feature columns and their stored data types, in export order.
FEATURE_TYPES = {
    "race": "string",
    "gender": "string",
    "age": "string",
    "weight": "string",
    "admission_type_id": "int",
    "discharge_disposition_id": "int",
    "admission_source_id": "int",
    "time_in_hospital": "int",
    "payer_code": "string",
    "medical_specialty": "string",
    "num_lab_procedures": "int",
    "num_procedures": "int",
    "num_medications": "int",
    "number_outpatient": "int",
    "number_emergency": "int",
    "number_inpatient": "int",
    "diag_1": "string",
    "diag_2": "string",
    "diag_3": "string",
    "number_diagnoses": "int",
    "max_glu_serum": "string",
    "a1cresult": "string",
    "metformin": "string",
    "repaglinide": "string",
    "nateglinide": "string",
    "chlorpropamide": "string",
    "glimepiride": "string",
    "acetohexamide": "string",
    "glipizide": "string",
    "glyburide": "string",
    "tolbutamide": "string",
    "pioglitazone": "string",
    "rosiglitazone": "string",
    "acarbose": "string",
    "miglitol": "string",
    "troglitazone": "string",
    "tolazamide": "string",
    "examide": "string",
    "citoglipton": "string",
    "insulin": "string",
    "glyburide_metformin": "string",
    "glipizide_metformin": "string",
    "glimepiride_pioglitazone": "string",
    "metformin_rosiglitazone": "string",
    "metformin_pioglitazone": "string",
    "change": "string",
    "diabetesmed": "string",
}
ENCOUNTER_TYPES = {
    "encounter_id": "bigint",
    "patient_nbr": "bigint",
    **FEATURE_TYPES,
    "readmitted": "string",
}
REQUIRED_ENCOUNTER_COLUMNS = ("encounter_id", "patient_nbr", "readmitted")
DIAGNOSIS_COLUMNS = ("diag_1", "diag_2", "diag_3")

# Source of an ingested encounter. Deduplication keeps the latest record, ordered by these columns.
LINEAGE_COLUMNS = ("delivered_at", "file_id", "line_no")

# Strings that represent a missing value in an encounter export.
MISSING_MARKERS = ("", "?", "NA", "N/A", "NULL", "None", "nan")

# Reserved feature and category names used in prepared features and weight tables.
MISSING = "__MISSING__"
OTHER = "__OTHER__"
VALUE = "__VALUE__"
INTERCEPT = "__INTERCEPT__"

# Accepted values and length limits for the patient, admission and diagnosis tables.
GENDERS = ("M", "F", "Other")
OUTCOMES = ("Recovered", "Readmitted", "Deceased")
MAX_NAME_LENGTH = 50
MAX_HOSPITAL_LENGTH = 100
MAX_CODE_LENGTH = 10

ADMISSION_COLUMNS = (
    "admission_id",
    "patient_id",
    "admission_date",
    "discharge_date",
    "outcome",
    "hospital",
)

RAW_ENCOUNTER_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in ENCOUNTER_TYPES.items()
)
ENCOUNTER_SCHEMA = f"{RAW_ENCOUNTER_SCHEMA}, readmission_30d int, readmission_any int"
LONG_DIAGNOSIS_SCHEMA = (
    "encounter_id bigint, patient_nbr bigint, diag_position int, diag_code string"
)

# Tables with a fixed schema. Timestamps are UTC and stored without a time zone.
TABLE_SCHEMAS = {
    "patients": "patient_id bigint, first_name string, last_name string, birth_date date, gender string",
    "admissions": (
        "admission_id bigint, patient_id bigint, admission_date date, discharge_date date, "
        "outcome string, hospital string"
    ),
    "diagnoses": "diagnosis_id bigint, admission_id bigint, icd_code string, is_primary boolean",
    "admission_feed": (
        "message_id bigint, sent_at timestamp_ntz, admission_id bigint, patient_id bigint, "
        "admission_date string, discharge_date string, outcome string, hospital string"
    ),
    "encounter_lines": "file_id bigint, line_no int, delivered_at timestamp_ntz, line string",
    "risk_scores": "encounter_id bigint, model_name string, scored_at timestamp_ntz, y_proba double, y_true int",
    "scoring_requests": "request_id bigint, received_at timestamp_ntz, body string",
    "form_entries": (
        "entry_id bigint, time_in_hospital double, num_lab_procedures double, num_procedures double, "
        "num_medications double, number_inpatient double, number_emergency double, number_outpatient double, "
        "extra_json string"
    ),
    "model_weights": "feature string, category string, weight double",
}

# The latest message per admission, ordered by these columns, takes precedence, so stored admissions retain them.
MESSAGE_ORDER_COLUMNS = ("sent_at", "message_id")
STORED_ADMISSION_SCHEMA = (
    f"{TABLE_SCHEMAS['admissions']}, sent_at timestamp_ntz, message_id bigint"
)


def column_names(schema: str) -> list[str]:
    """Return the column names of a simple DDL schema string like those above."""
    return [field.split()[0] for field in schema.split(",")]


@dataclass(frozen=True)
class FeatureSet:
    """A model's ordered input features, each either numeric or categorical."""

    names: tuple[str, ...]
    numbers: tuple[str, ...]

    @property
    def texts(self) -> tuple[str, ...]:
        return tuple(name for name in self.names if name not in self.numbers)

    @classmethod
    def from_schema(
        cls, schema: StructType, exclude: Collection[str] = ()
    ) -> FeatureSet:
        """Treat numeric and boolean columns as numeric features, and all others as categorical."""
        fields = [field for field in schema.fields if field.name not in exclude]
        numeric_names = (
            field.name
            for field in fields
            if isinstance(field.dataType, (NumericType, BooleanType))
        )
        return cls(tuple(field.name for field in fields), tuple(numeric_names))

    @classmethod
    def from_json(cls, entries: list[dict[str, str]]) -> FeatureSet:
        numeric_names = (
            entry["name"] for entry in entries if entry["kind"] == "number"
        )
        return cls(tuple(entry["name"] for entry in entries), tuple(numeric_names))

    def to_json(self) -> list[dict[str, str]]:
        return [
            {"name": name, "kind": "number" if name in self.numbers else "text"}
            for name in self.names
        ]


ENCOUNTER_FEATURES = FeatureSet(
    names=tuple(FEATURE_TYPES),
    numbers=tuple(
        name for name, data_type in FEATURE_TYPES.items() if data_type == "int"
    ),
)
