"""Probabilistic record linkage for patients, tolerant of typos and changed contact details."""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardhouse.catalog import job
from wardhouse.concurrency import run_concurrently
from wardhouse.functions.text import normalize_text, normal_email, normal_phone
from wardhouse.layers.records import CleanedRecords
from wardhouse.models.match_weights import (
    CLASSES,
    CLOSE,
    COINCIDENCES,
    DIFFERENT,
    EQUAL,
    MISSING,
    SAME_PERSON,
    UNRELATED,
    MatchWeights,
    PatternCounts,
    fit_weights,
)
from wardhouse.operators.frames import create_literal_df, union_all
from wardhouse.operators.graphs import connected_components
from wardhouse.operators.joins import HotKeys, lookup_join, with_key_count
from wardhouse.operators.typos import find_fuzzy_pairs
from wardhouse.operators.windows import lag, apply_split_window
from wardhouse.sources.lake import MODELS, Lake
from wardhouse.sources.scratch import Snapshot, materialize

# Maximum edit distance that counts as a typo for each comparison field. Person-specific fields come first.
MAX_EDIT_DISTANCES = {
    "first_name": 2,
    "date_of_birth": 1,
    "last_name": 2,
    "email": 2,
    "phone_number": 1,
}
FIELDS = list(MAX_EDIT_DISTANCES)
HOUSEHOLD_FIELDS = ("last_name", "email", "phone_number")
PERSONAL_FIELDS = tuple(field for field in FIELDS if field not in HOUSEHOLD_FIELDS)
# Blocks larger than this are split by adding fields to the blocking key.
MAX_BLOCK_RECORDS = 32
LEVEL_NAMES = {
    MISSING: "missing",
    DIFFERENT: "different",
    CLOSE: "close",
    EQUAL: "equal",
}

_PAIR = ["patient_id_a", "patient_id_b"]
_RARITIES = ["personal_rarity", "household_rarity"]


def normalize_fields(patients: DataFrame) -> DataFrame:
    """Return the comparison fields as strings, normalizing case, whitespace and phone punctuation."""
    return patients.select(
        "patient_id",
        normalize_text("first_name").alias("first_name"),
        F.col("date_of_birth").cast("string"),
        normalize_text("last_name").alias("last_name"),
        normal_email("email").alias("email"),
        normal_phone("phone_number").alias("phone_number"),
    )


def deduplicate_records(patients: DataFrame, record_count: int) -> DataFrame:
    """Collapse exact duplicates to their minimum id, adding the number of ``copies`` and each value's ``rarity``.

    Rarity measures, in bits, how unlikely an unrelated patient is to share the value among ``record_count`` records.
    """
    records = patients.groupBy(FIELDS).agg(
        F.min("patient_id").alias("patient_id"), F.count("*").alias("copies")
    )
    records = materialize(records)
    values = records.unpivot(
        ["patient_id", "copies"], FIELDS, "field", "value"
    ).dropna()
    frequencies = [
        F.max(F.when(F.col("field") == field, F.col("count"))).alias(field)
        for field in FIELDS
    ]
    common_counts = (
        with_key_count(values, ["field", "value"], "patient_id", weight="copies")
        .filter(F.col("count") > 2)
        .groupBy("patient_id")
        .agg(F.struct(*frequencies).alias("holders"))
    )
    bits = [
        F.log2(
            record_count / (F.coalesce(F.col("holders")[field], F.lit(2)) - 1)
        ).alias(field)
        for field in FIELDS
    ]
    rarity = F.struct(*bits).alias("rarity")
    return records.join(common_counts, "patient_id", "left").select(
        "patient_id", *FIELDS, rarity, "copies"
    )


def _select_pair_ids(pairs: DataFrame) -> DataFrame:
    ids = ["one.patient_id", "other.patient_id"]
    return pairs.select(F.least(*ids), F.greatest(*ids)).toDF(*_PAIR)


def generate_candidate_pairs(
    records: DataFrame, project: Callable[[DataFrame], DataFrame] = _select_pair_ids
) -> DataFrame:
    """Generate candidate pairs of distinct records that agree on at least two fields, returning their ids by default.

    Small blocks yield all their pairs. Oversized blocks, such as a common name, are split on each additional field
    until the sub-blocks are small. Regardless of block size, two records are also paired when an additional field is
    within its ``MAX_EDIT_DISTANCES`` limit. Records with no exact or fuzzy match on any additional field share only
    the common values, and are paired only if they are adjacent in sort order.

    ``project`` builds the output rows from the record structs ``one`` and ``other``, which may be in either order. It
    runs while a block's records are co-located, to avoid shuffling them again for every pair.
    """
    pair_dfs, remaining = [], records
    for num_fields in range(2, len(FIELDS)):
        # Most blocks hold a single record, so filter them out by hash before shuffling any string columns.
        members = remaining.select(
            "patient_id", F.explode(_build_blocking_keys(num_fields)).alias("group")
        ).dropna()
        is_oversized = F.col("count") > MAX_BLOCK_RECORDS
        shared_members = with_key_count(members, "group", "patient_id").filter(
            F.col("count") > 1
        )
        blocks = Snapshot(
            shared_members.join(remaining, "patient_id"), large=F.count_if(is_oversized)
        )
        pair_dfs.append(
            project(
                _pair_within_blocks(blocks.rows.filter(~is_oversized).drop("count"))
            )
        )
        if not blocks.metrics["large"]:
            break
        oversized = blocks.rows.filter(is_oversized)
        remaining = materialize(oversized.select(records.columns).distinct())
        adjacent = apply_split_window(
            oversized, ["group"], FIELDS, other=lag("patient_id")
        )
        id_pairs = (
            adjacent.select("patient_id", "other")
            .dropna()
            .union(find_fuzzy_pairs(oversized, "patient_id", MAX_EDIT_DISTANCES))
        )
        pair_dfs.append(project(_join_records(id_pairs.toDF(*_PAIR), remaining)))
    return union_all(pair_dfs).distinct()


def _build_blocking_keys(num_fields: int) -> Column:
    """Hash each combination of ``num_fields`` fields into a blocking key, which is null if any of them is null."""
    return F.array(
        *[
            F.when(F.concat(*fields).isNotNull(), F.xxhash64(F.lit(index), *fields))
            for index, fields in enumerate(combinations(FIELDS, num_fields))
        ]
    )


def _pair_within_blocks(members: DataFrame) -> DataFrame:
    record = F.struct(*members.drop("group").columns)
    blocks = (
        members.repartition("group")
        .groupBy("group")
        .agg(F.collect_list(record).alias("records"))
    )
    exploded = blocks.select("records", F.posexplode("records").alias("earlier", "one"))
    return exploded.select(
        "one", F.explode(F.slice("records", 1, F.col("earlier"))).alias("other")
    )


def _join_records(pairs: DataFrame, records: DataFrame) -> DataFrame:
    for id_col, side in zip(_PAIR, ["one", "other"]):
        pairs = pairs.join(
            records.select(
                F.col("patient_id").alias(id_col), F.struct("*").alias(side)
            ),
            id_col,
        )
    return pairs


def compare_candidates(patients: DataFrame, records: DataFrame) -> DataFrame:
    """Compute agreement levels for candidate pairs, and for each exact duplicate against its canonical record."""
    canonical = materialize(records.filter(F.col("copies") > 1)).select(
        *FIELDS, _record_struct().alias("one")
    )
    hot_keys = HotKeys.of(patients, FIELDS, "patient_id")
    duplicates = lookup_join(
        patients, canonical, FIELDS, nulls_match=True, hot=hot_keys
    ).filter("patient_id != one.patient_id")
    duplicates = duplicates.withColumn(
        "other", F.col("one").withField("patient_id", F.col("patient_id"))
    )
    return generate_candidate_pairs(records.drop("copies"), _compare_pairs).union(
        _compare_pairs(duplicates)
    )


def compare_random_pairs(records: DataFrame, record_count: int) -> DataFrame:
    """Compute agreement levels for pseudo-random record pairs, to estimate how often fields are close by chance."""
    id_hash = F.xxhash64("one.patient_id")
    window = Window.partitionBy(F.pmod(id_hash, record_count // 1000 + 1)).orderBy(
        id_hash
    )
    return _compare_pairs(
        records.select(_record_struct().alias("one")).withColumn(
            "other", F.lag("one").over(window)
        )
    )


def _record_struct() -> Column:
    return F.struct("patient_id", *FIELDS, "rarity")


def _compare_pairs(pairs: DataFrame) -> DataFrame:
    def agreement_level(field: str) -> Column:
        left = F.col(f"one.{field}")
        right = F.col(f"other.{field}")
        edit_distance = F.levenshtein(left, right, MAX_EDIT_DISTANCES[field])
        is_typo = (edit_distance > 0) & (
            edit_distance * 3 <= F.greatest(F.length(left), F.length(right))
        )
        return (
            F.when(left == right, EQUAL)
            .when(is_typo, CLOSE)
            .when(left != right, DIFFERENT)
            .otherwise(MISSING)
        )

    def rarity(fields: tuple[str, ...]) -> Column:
        bits = [
            F.expr(f"if(one.{field} = other.{field}, one.rarity.{field}, 0)")
            for field in fields
        ]
        return F.round(sum(bits)).cast("int")

    ids = ["one.patient_id", "other.patient_id"]
    columns = [
        F.least(*ids),
        F.greatest(*ids),
        *map(agreement_level, FIELDS),
        rarity(PERSONAL_FIELDS),
        rarity(HOUSEHOLD_FIELDS),
    ]
    return (
        pairs.filter(F.col("other").isNotNull())
        .select(columns)
        .toDF(*_PAIR, *FIELDS, *_RARITIES)
    )


def _count_patterns(pairs: DataFrame) -> PatternCounts:
    return {
        tuple(pattern): count
        for *pattern, count in pairs.groupBy(*FIELDS, *_RARITIES).count().collect()
    }


def score_pairs(pairs: DataFrame, weights: MatchWeights) -> DataFrame:
    """Return each pair's match weight in bits, match probability, match flag and named agreement levels."""
    evidence = [
        sum(
            F.lit(weights.evidence[pair_class, index].tolist())[F.col(field)]
            for index, field in enumerate(FIELDS)
        )
        - sum(
            F.col(rarity) * multiplier
            for rarity, multiplier in zip(_RARITIES, COINCIDENCES[pair_class].tolist())
        )
        for pair_class in CLASSES
    ]
    odds = [
        F.pow(2.0, evidence[pair_class] + float(weights.prior[pair_class]))
        for pair_class in CLASSES
    ]
    probability = odds[SAME_PERSON] / sum(odds)
    return pairs.select(
        *_PAIR,
        (evidence[SAME_PERSON] - evidence[UNRELATED]).alias("match_weight"),
        probability.alias("match_probability"),
        (probability > 0.5).alias("is_match"),
        *[
            F.lit(list(LEVEL_NAMES.values()))[F.col(field)].alias(f"{field}_agreement")
            for field in FIELDS
        ],
    )


def assign_person_ids(links: DataFrame) -> DataFrame:
    """Add ``person_id`` to each match: the minimum patient id in its connected component."""
    components = connected_components(
        links.filter("is_match").select(_PAIR).toDF("src", "dst")
    )
    # Join on the larger id: it is never the component's minimum and has a bounded number of links.
    joined = lookup_join(
        links, components.toDF("patient_id_b", "person_id"), "patient_id_b", "left"
    )
    return joined.withColumn("person_id", F.when(F.col("is_match"), F.col("person_id")))


def build_weight_table(spark: SparkSession, weights: MatchWeights) -> DataFrame:
    """Return the match weight in bits per field and agreement level, excluding the rarity that exact matches add."""
    bits = weights.evidence[SAME_PERSON] - weights.evidence[UNRELATED]
    rows = [
        (field, name, float(bits[index, level]))
        for index, field in enumerate(FIELDS)
        for level, name in LEVEL_NAMES.items()
    ]
    return create_literal_df(
        spark, rows, "field string, agreement string, weight double"
    )


@job
def probabilistic_patient_matching(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    review_from: float = 0.05,
) -> DataFrame:
    """Link likely duplicate patient records using match weights learned from the data, and save the weights.

    Each link includes its match weight in bits, match probability and per-field agreement. Matches for the same person
    share a ``person_id``. Non-matches with a probability of at least ``review_from`` are returned without one for
    manual review. Exact duplicates are linked to their canonical record rather than to each other.
    """
    patients = Snapshot(
        normalize_fields(
            CleanedRecords.open(spark, data_dir).patients("patient_id", *FIELDS)
        ),
        count=F.count("*"),
    )
    record_count = patients.metrics["count"]
    records = materialize(deduplicate_records(patients.rows, record_count))
    candidates, random_patterns = run_concurrently(
        spark,
        lambda: materialize(compare_candidates(patients.rows, records)),
        lambda: _count_patterns(compare_random_pairs(records, record_count)),
    )
    patients.release()
    weights = fit_weights(
        _count_patterns(candidates),
        random_patterns,
        [field in HOUSEHOLD_FIELDS for field in FIELDS],
        record_count,
    )
    Lake.at(spark, output).write(
        MODELS, "match_weights", build_weight_table(spark, weights)
    )
    return assign_person_ids(
        materialize(
            score_pairs(candidates, weights).filter(
                F.col("match_probability") >= review_from
            )
        )
    )
