"""Identity resolution for people registered under more than one patient id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.catalog import job
from wardhouse.datasets import PATIENTS
from wardhouse.functions.text import normalize_text, normal_email, normal_phone
from wardhouse.layers.bronze import conform_to_schema
from wardhouse.operators.graphs import connected_components
from wardhouse.operators.joins import HotKeys, lookup_join
from wardhouse.sources.extracts import read_extract
from wardhouse.sources.scratch import Snapshot

_MATCH_KEY_COLUMNS = ["kind", "contact", "detail"]


def build_match_keys(patients: DataFrame) -> DataFrame:
    """Build match keys that pair each contact with a personal attribute, since households may share an email or phone."""
    email_key = F.struct(
        F.lit("email"), normal_email("email"), normalize_text("first_name")
    )
    phone_key = F.struct(
        F.lit("phone"),
        normal_phone("phone_number"),
        F.col("date_of_birth").cast("string"),
    )
    keys = F.array(
        *[
            key.cast("struct<kind:string,contact:string,detail:string>")
            for key in (email_key, phone_key)
        ]
    )
    return patients.select("patient_id", F.inline(keys)).dropna()


def cluster_identities(patients: DataFrame) -> DataFrame:
    """Cluster ids transitively by shared match keys, returning each id with its cluster's minimum id and size.

    Ids that share a key are linked to their minimum rather than pairwise, so the edge count is linear in the rows.
    """
    match_keys = Snapshot(build_match_keys(patients))
    shared_keys = (
        match_keys.rows.groupBy(_MATCH_KEY_COLUMNS)
        .agg(F.min("patient_id").alias("dst"), F.max("patient_id").alias("greatest"))
        .filter(F.col("dst") < F.col("greatest"))
    )
    edges = lookup_join(
        match_keys.rows,
        shared_keys,
        _MATCH_KEY_COLUMNS,
        hot=HotKeys.of(match_keys.rows, _MATCH_KEY_COLUMNS, "patient_id"),
    )
    aliases = connected_components(edges.withColumnRenamed("patient_id", "src")).toDF(
        "patient_id", "person_id"
    )
    match_keys.release()

    id_mapping = (
        patients.select("patient_id")
        .dropna()
        .distinct()
        .join(aliases, "patient_id", "left")
        .select("patient_id", F.coalesce("person_id", "patient_id").alias("person_id"))
    )
    hot_keys = HotKeys.of(aliases, "person_id", "patient_id")
    return lookup_join(
        id_mapping,
        aliases.groupBy("person_id").count(),
        "person_id",
        "left",
        hot=hot_keys,
    ).select(
        "patient_id", "person_id", (F.zeroifnull("count") + 1).alias("cluster_size")
    )


@job
def patient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster patient ids that match transitively on email and first name, or on phone and birth date.

    ``person_id`` is the cluster's minimum id and can be used to consolidate a person's history. All raw rows are
    used, since outdated contact details are also evidence of a match.
    """
    return cluster_identities(
        conform_to_schema(read_extract(spark, data_dir, PATIENTS), PATIENTS)
    )
