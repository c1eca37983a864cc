"""Frequent itemset mining for co-occurring diagnoses."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.catalog import job
from wardhouse.datasets import COMPLETED, ENCOUNTERS
from wardhouse.functions.clinical import has_status
from wardhouse.layers.records import CleanedRecords
from wardhouse.operators.frames import create_literal_df
from wardhouse.operators.joins import lookup_join
from wardhouse.sources.scratch import Snapshot, materialize


def find_frequent_itemsets(diagnoses: DataFrame, min_patients: int) -> DataFrame:
    """Return each set of two or more diagnoses (``items``) whose patient count (``freq``) is at least ``min_patients``.

    ``diagnoses`` holds distinct (patient, diagnosis) pairs and is scanned twice. Infrequent diagnoses are dropped
    before collecting per patient, so baskets stay small even for a patient with many free-text diagnoses. FP-growth
    then mines the baskets without enumerating their subsets.
    """
    frequent_diagnoses = materialize(
        diagnoses.groupBy("diagnosis").count().filter(F.col("count") >= min_patients)
    )
    diagnosis_lists = (
        lookup_join(diagnoses, frequent_diagnoses, "diagnosis", "semi")
        .groupBy("patient_id")
        .agg(F.collect_list("diagnosis").alias("items"))
    )
    baskets = Snapshot(
        diagnosis_lists.select("items").filter(F.size("items") > 1), count=F.count("*")
    )
    if baskets.metrics["count"] < min_patients:
        return create_literal_df(
            diagnoses.sparkSession, [], "items array<string>, freq bigint"
        )
    # Spark converts minSupport to a count by rounding up; subtracting 0.5 makes that count exactly min_patients.
    fp_growth = FPGrowth(minSupport=(min_patients - 0.5) / baskets.metrics["count"])
    return fp_growth.fit(baskets.rows).freqItemsets.filter(F.size("items") > 1)


@job
def frequent_diagnosis_sets(
    spark: SparkSession,
    data_dir: str,
    *,
    min_patients: int = 5,
    min_support: Fraction = Fraction(1, 200),
) -> DataFrame:
    """Find sets of diagnoses that frequently co-occur in patients, based on completed encounters."""
    records = CleanedRecords.open(spark, data_dir)
    completed = records.unique(ENCOUNTERS).filter(
        has_status(COMPLETED) & (F.col("diagnosis") != "")
    )
    diagnosed = completed.select("patient_id", "diagnosis").distinct()
    diagnoses = materialize(records.of_known_patients(diagnosed, spread_by="diagnosis"))
    diagnosed = diagnoses.select("patient_id").distinct().count()
    return find_frequent_itemsets(
        diagnoses, max(min_patients, math.ceil(diagnosed * min_support))
    ).select(
        F.array_join(F.array_sort("items"), "|").alias("diagnoses"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("patients"),
        (F.col("freq") / diagnosed).alias("support"),
    )
