"""Declared schemas and contracts of the hospital extracts and staged tables.

One spec per table drives loading (column names and types, by position),
staging (which columns are trimmed or upper-cased, the key), and the table
contract (string widths, foreign keys) checked before staging is published.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import StructType


@dataclass(frozen=True)
class TableSpec:
    """A raw extract and the staged model built from it."""

    name: str
    columns: tuple[tuple[str, str], ...]
    key: tuple[str, ...]
    trimmed: tuple[str, ...] = ()
    upper: tuple[str, ...] = ()
    staged: tuple[str, ...] | None = None
    widths: dict[str, int] = field(default_factory=dict)

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def staged_columns(self) -> list[str]:
        return list(self.staged) if self.staged is not None else self.column_names

    @property
    def ddl(self) -> str:
        return ", ".join(f"{c} {t}" for c, t in self.columns)

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)


MONEY = "decimal(12,2)"

# The eleven raw extracts, in load order. Widths are the staging contract's
# maximum string lengths in characters.
RAW_TABLES: dict[str, TableSpec] = {
    spec.name: spec
    for spec in (
        TableSpec(
            "cities",
            (("city_id", "bigint"), ("city_name", "string"), ("state_id", "bigint"),
             ("state_name", "string"), ("state_abbr", "string")),
            key=("city_id",),
            trimmed=("city_name",),
            staged=("city_id", "city_name", "state_id"),
            widths={"city_name": 100},
        ),
        TableSpec(
            "addresses",
            (("address_id", "bigint"), ("street_address", "string"), ("city_id", "bigint"), ("zip", "string")),
            key=("address_id",),
            trimmed=("street_address", "zip"),
            widths={"street_address": 200, "zip": 10},
        ),
        TableSpec(
            "hospitals",
            (("hospital_id", "bigint"), ("hospital_name", "string"), ("address_id", "bigint"),
             ("hospital_phone_no", "string")),
            key=("hospital_id",),
            trimmed=("hospital_name", "hospital_phone_no"),
            widths={"hospital_name": 200, "hospital_phone_no": 50},
        ),
        TableSpec(
            "doctors",
            (("doctor_id", "bigint"), ("first_name", "string"), ("last_name", "string"),
             ("hospital_affi", "bigint"), ("specialty", "string"), ("doc_phone_no", "string")),
            key=("doctor_id",),
            trimmed=("first_name", "last_name", "specialty", "doc_phone_no"),
            widths={"first_name": 100, "last_name": 100, "specialty": 100, "doc_phone_no": 50},
        ),
        TableSpec(
            "medications",
            (("medication_id", "bigint"), ("medication_name", "string"), ("pharma_company", "string"),
             ("category", "string"), ("medication_cost", MONEY)),
            key=("medication_id",),
            trimmed=("medication_name", "pharma_company", "category"),
            widths={"medication_name": 200, "pharma_company": 200, "category": 100},
        ),
        TableSpec(
            "procedures",
            (("procedure_id", "bigint"), ("procedure_name", "string"), ("medical_category", "string"),
             ("procedure_charge", MONEY)),
            key=("procedure_id",),
            trimmed=("procedure_name", "medical_category"),
            widths={"procedure_name": 200, "medical_category": 100},
        ),
        TableSpec(
            "insurance_providers",
            (("insurance_provider_id", "bigint"), ("provider_name", "string"), ("plan_type", "string"),
             ("phone_no", "string")),
            key=("insurance_provider_id",),
            trimmed=("provider_name", "plan_type", "phone_no"),
            widths={"provider_name": 200, "plan_type": 100, "phone_no": 50},
        ),
        TableSpec(
            "patients",
            (("patient_id", "bigint"), ("first_name", "string"), ("last_name", "string"), ("dob", "date"),
             ("sex", "string"), ("blood_type", "string")),
            key=("patient_id",),
            trimmed=("first_name", "last_name"),
            upper=("sex", "blood_type"),
            widths={"first_name": 100, "last_name": 100, "sex": 10, "blood_type": 5},
        ),
        TableSpec(
            "patient_insurance",
            (("patient_id", "bigint"), ("insurance_provider_id", "bigint")),
            key=("patient_id", "insurance_provider_id"),
        ),
        TableSpec(
            "prescriptions",
            (("prescription_id", "bigint"), ("patient_id", "bigint"), ("doctor_id", "bigint"),
             ("medication_id", "bigint"), ("quantity", "int"), ("dosage", "string"), ("frequency", "string"),
             ("prescribed_date", "date"), ("refill_allowed", "boolean"), ("refill_count", "int")),
            key=("prescription_id",),
            trimmed=("dosage", "frequency"),
            widths={"dosage": 100, "frequency": 100},
        ),
        TableSpec(
            "hospital_visits",
            (("visit_id", "bigint"), ("admission_date", "date"), ("discharge_date", "date"),
             ("patient_id", "bigint"), ("doctor_id", "bigint"), ("hospital_id", "bigint"),
             ("insurance_provider_id", "bigint"), ("room_no", "string"), ("admission_type", "string"),
             ("procedure_id", "bigint"), ("diagnosis", "string")),
            key=("visit_id",),
            trimmed=("room_no", "admission_type", "diagnosis"),
            widths={"room_no": 20, "admission_type": 50, "diagnosis": 500},
        ),
    )
}

# The state lookup has no extract of its own: it is derived from the city rows.
STATES = TableSpec(
    "states",
    (("state_id", "bigint"), ("state_name", "string"), ("state_abbr", "string")),
    key=("state_id",),
    trimmed=("state_name",),
    upper=("state_abbr",),
    widths={"state_name": 100, "state_abbr": 2},
)

# Staged tables in dependency order, keyed by staged table name.
STAGED_TABLES: dict[str, TableSpec] = {"states": STATES, **RAW_TABLES}

# Money columns that must fit decimal(12,2).
MONEY_COLUMNS: dict[str, tuple[str, ...]] = {
    "medications": ("medication_cost",),
    "procedures": ("procedure_charge",),
}


@dataclass(frozen=True)
class ForeignKey:
    child: str
    column: str
    parent: str
    parent_key: str


# The fourteen foreign keys of the staging layer, child -> parent.
FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("doctors", "hospital_affi", "hospitals", "hospital_id"),
    ForeignKey("hospitals", "address_id", "addresses", "address_id"),
    ForeignKey("addresses", "city_id", "cities", "city_id"),
    ForeignKey("cities", "state_id", "states", "state_id"),
    ForeignKey("patient_insurance", "patient_id", "patients", "patient_id"),
    ForeignKey("patient_insurance", "insurance_provider_id", "insurance_providers", "insurance_provider_id"),
    ForeignKey("prescriptions", "patient_id", "patients", "patient_id"),
    ForeignKey("prescriptions", "doctor_id", "doctors", "doctor_id"),
    ForeignKey("prescriptions", "medication_id", "medications", "medication_id"),
    ForeignKey("hospital_visits", "patient_id", "patients", "patient_id"),
    ForeignKey("hospital_visits", "doctor_id", "doctors", "doctor_id"),
    ForeignKey("hospital_visits", "hospital_id", "hospitals", "hospital_id"),
    ForeignKey("hospital_visits", "insurance_provider_id", "insurance_providers", "insurance_provider_id"),
    ForeignKey("hospital_visits", "procedure_id", "procedures", "procedure_id"),
)

# Schema of one message on the patient-event topic, as the consumer receives it.
EVENT_MESSAGE_DDL = "msg_partition int, msg_offset bigint, received_at timestamp, value string"
