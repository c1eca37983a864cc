"""Schemas and validation rules for the three clinical datasets, shared by all pipeline steps."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Canonical values for the categorical columns.
COMPLETED = "COMPLETED"
CANCELLED = "CANCELLED"
IN_PROGRESS = "IN_PROGRESS"
SCHEDULED = "SCHEDULED"
OUTPATIENT = "OUTPATIENT"
INPATIENT = "INPATIENT"
EMERGENCY = "EMERGENCY"
SURGERY = "SURGERY"
UNKNOWN = "UNKNOWN"
GENDERS = ("M", "F")
INSURANCE_TYPES = ("PRIVATE", "MEDICARE", "MEDICAID", "SELF_PAY")
ENCOUNTER_TYPES = (OUTPATIENT, INPATIENT, EMERGENCY)
HOSPITAL_UNITS = ("CARDIOLOGY", "NEUROLOGY", "ORTHOPEDICS", "GENERAL")
PROCEDURES = ("MRI", "X-RAY", "CT SCAN", "BLOOD TEST", SURGERY)

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True, eq=False)
class Dataset:
    """Schema and validation rules for a dataset.

    Attributes:
        name: Name used for the dataset's tables and directories.
        entity: Singular entity name, used as the prefix for batch IDs and the update feed name.
        types: Column types for Bronze and later layers, in file order. The first column is the primary key.
        unparsed: Columns stored as strings in raw tables.
        statuses: Allowed values for the ``status`` column, if present.
        price: Column that must be positive, if any.
        defaults: Values used to fill nulls in Silver.
        parent: Dataset that every record must reference. The foreign key has the same name as the parent's key.
    """

    name: str
    entity: str
    types: Mapping[str, DataType] = field(repr=False)
    unparsed: tuple[str, ...] = ()
    statuses: tuple[str, ...] = ()
    price: str | None = None
    defaults: Mapping[str, str] = field(default_factory=dict)
    parent: Dataset | None = field(default=None, repr=False)

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, dtype) for name, dtype in self.types.items()]
        )

    @property
    def raw_schema(self) -> StructType:
        return StructType(
            [
                StructField(name, StringType() if name in self.unparsed else dtype)
                for name, dtype in self.types.items()
            ]
        )

    @property
    def text_schema(self) -> StructType:
        return StructType([StructField(name, StringType()) for name in self.types])


PATIENTS = Dataset(
    name="patients",
    entity="patient",
    types={
        "patient_id": LongType(),
        "first_name": StringType(),
        "last_name": StringType(),
        "gender": StringType(),
        "date_of_birth": DateType(),
        "email": StringType(),
        "phone_number": StringType(),
        "insurance_type": StringType(),
        "registration_date": DateType(),
    },
    unparsed=("date_of_birth", "registration_date"),
    defaults={"gender": UNKNOWN, "insurance_type": UNKNOWN},
)

ENCOUNTERS = Dataset(
    name="encounters",
    entity="encounter",
    types={
        "encounter_id": StringType(),
        "patient_id": LongType(),
        "encounter_timestamp": TimestampType(),
        "encounter_type": StringType(),
        "diagnosis": StringType(),
        "doctor_id": StringType(),
        "hospital_unit": StringType(),
        "status": StringType(),
    },
    unparsed=("encounter_timestamp",),
    statuses=(IN_PROGRESS, COMPLETED, CANCELLED),
    parent=PATIENTS,
)

TREATMENTS = Dataset(
    name="treatments",
    entity="treatment",
    types={
        "treatment_id": StringType(),
        "encounter_id": StringType(),
        "procedure_name": StringType(),
        "procedure_date": DateType(),
        "cost": DoubleType(),
        "status": StringType(),
    },
    statuses=(SCHEDULED, COMPLETED, CANCELLED),
    price="cost",
    parent=ENCOUNTERS,
)

# Dependency order (parents before children). Quality gates run in this order.
DATASETS = (PATIENTS, ENCOUNTERS, TREATMENTS)
CHILD_DATASETS = tuple(dataset for dataset in DATASETS if dataset.parent)
