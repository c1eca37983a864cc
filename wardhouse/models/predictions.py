"""Predict cancellations, readmissions and treatment costs.

Each job trains on earlier records, saves its model under ``<output>/models`` and scores later records with the saved
model. The output includes the actual outcome alongside each prediction for evaluation.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.analytics.pathways import (
    READMISSION_DAYS,
    is_inpatient_stay,
    with_adjacent_stays,
)
from wardhouse.catalog import job
from wardhouse.datasets import CANCELLED, COMPLETED, ENCOUNTERS
from wardhouse.functions import utc
from wardhouse.functions.clinical import age_on, decade, has_status, has_billable_cost
from wardhouse.layers.records import CleanedRecords
from wardhouse.models.linear import GAUSSIAN, BINOMIAL, LinearModel, new_version_path
from wardhouse.sources.lake import Lake
from wardhouse.sources.scratch import materialize

SCORING_START_DATE = date(2025, 10, 1)


def _columns_by_name(*names: str) -> dict[str, Column]:
    return {name: F.col(name) for name in names}


def _age_decade(day: Column) -> Column:
    return decade(age_on(day, F.col("date_of_birth")))


def build_cancellation_model() -> LinearModel:
    """Build a logistic model on encounter type, insurance type, hospital unit, age, weekday and time of day."""
    day = utc.date_of("encounter_timestamp")
    features = {
        **_columns_by_name("encounter_type", "insurance_type", "hospital_unit"),
        "age": _age_decade(day),
        "weekday": F.weekday(day),
        "time_of_day": F.pmod(
            utc.time_bucket("encounter_timestamp", 3 * utc.SECONDS_PER_HOUR), 8
        ),
    }
    return LinearModel(BINOMIAL, features, [("encounter_type", "insurance_type")])


def build_readmission_model() -> LinearModel:
    """Build a logistic model on diagnosis, insurance type, age and time since the previous stay."""
    features = {
        **_columns_by_name("diagnosis", "insurance_type"),
        "age": _age_decade(utc.date_of("encounter_timestamp")),
        "since_previous_stay": F.floor(
            F.log2(1 + F.col("seconds_since_previous") / utc.SECONDS_PER_DAY)
        ),
    }
    return LinearModel(BINOMIAL, features)


def build_cost_model() -> LinearModel:
    """Build a linear model of log cost, so that effects are multiplicative and predicted costs stay positive."""
    features = {
        **_columns_by_name("procedure_name", "encounter_type", "hospital_unit"),
        "age": _age_decade(F.col("procedure_date")),
    }
    return LinearModel(GAUSSIAN, features, [("procedure_name", "encounter_type")])


@job
def cancellation_risk_model(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    score_from: date = SCORING_START_DATE,
) -> DataFrame:
    """Predict the probability that each holdout encounter is cancelled rather than completed, from booking data."""
    model = build_cancellation_model()
    path = new_version_path(Lake.at(spark, output), "cancellation_risk")
    encounters = materialize(
        CleanedRecords.open(spark, data_dir)
        .encounters(patient=["insurance_type", "date_of_birth"])
        .filter(F.col("status").isin(COMPLETED, CANCELLED))
        .drop("patient_id", "diagnosis", "doctor_id")
    )
    is_training = utc.date_of("encounter_timestamp") < score_from
    is_cancelled = has_status(CANCELLED)
    model.train(encounters.filter(is_training), is_cancelled, path)
    scored = model.score(encounters.filter(~is_training), path)
    return scored.select(
        "encounter_id",
        is_cancelled.alias("cancelled"),
        F.col("prediction").alias("risk"),
    )


@job
def readmission_risk_model(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    score_from: date = SCORING_START_DATE,
) -> DataFrame:
    """Predict the 30-day readmission probability of each holdout inpatient stay, using only past data.

    Training ends 30 days before scoring starts to prevent leakage: no training label depends on a scored stay.
    """
    model = build_readmission_model()
    path = new_version_path(Lake.at(spark, output), "readmission_risk")
    records = CleanedRecords.open(spark, data_dir)
    stays = records.unique(ENCOUNTERS).filter(is_inpatient_stay())
    stays = with_adjacent_stays(
        stays.select("encounter_id", "patient_id", "encounter_timestamp", "diagnosis")
    )
    stays = materialize(
        records.of_known_patients(
            stays.drop("next_encounter_id"), "insurance_type", "date_of_birth"
        )
    )
    day = utc.date_of("encounter_timestamp")
    model.train(
        stays.filter(day < score_from - timedelta(days=READMISSION_DAYS)),
        F.col("readmitted"),
        path,
    )
    scored = model.score(stays.filter(day >= score_from), path)
    return scored.select(
        "encounter_id", "readmitted", F.col("prediction").alias("risk")
    )


@job
def treatment_cost_model(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    score_from: date = SCORING_START_DATE,
) -> DataFrame:
    """Predict the cost of each later, undated or unpriced treatment, training on earlier priced treatments."""
    model = build_cost_model()
    path = new_version_path(Lake.at(spark, output), "treatment_cost")
    columns = ["treatment_id", "procedure_name", "procedure_date", "cost"]
    treatments = materialize(
        CleanedRecords.open(spark, data_dir).treatments(
            *columns,
            encounter=["encounter_type", "hospital_unit"],
            patient=["date_of_birth"],
        )
    )
    is_training = has_billable_cost() & F.coalesce(
        F.col("procedure_date") < score_from, F.lit(False)
    )
    model.train(treatments.filter(is_training), F.log("cost"), path)
    return model.score(treatments.filter(~is_training), path).select(
        "treatment_id",
        F.when(has_billable_cost(), F.col("cost")).alias("actual_cost"),
        F.exp("prediction").alias("predicted_cost"),
    )
