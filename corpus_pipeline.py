"""Pipeline from raw documents to packed training sequences: filter, deduplicate lines and documents, redact, pack.

Each stage is a function ``(spark, docs, sf_dir)`` that consumes the previous stage's full output. All but the last
preserve the columns of ``docs``, including any extra ones. Every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.llm.corpus import deduplicate_by_id, read
from wardhouse.llm.jaccard import JaccardJoin
from wardhouse.llm.jobs import (
    MIN_QUALITY_SCORE,
    SEQUENCE_TOKENS,
    build_token_pieces,
    with_quality_score,
)
from wardhouse.llm.line_templates import drop_recurring_lines
from wardhouse.llm.packing import pack_pieces
from wardhouse.llm.pii import starter_detector
from wardhouse.llm.stages import run_pending_stages
from wardhouse.sources.scratch import Snapshot, materialize

NEAR_DUPLICATE_PERCENT = 80


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose quality score is below ``MIN_QUALITY_SCORE``.

    Null and blank texts get the average score. Duplicate rows are kept or dropped together.
    If there are no labels, nothing is dropped.
    """
    scored = with_quality_score(_wrap_rows(docs), read(spark, sf_dir, "labels"))
    return scored.filter(F.col("score") >= MIN_QUALITY_SCORE).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring lines from all but the first document containing them, and drop documents left blank.

    An edited copy keeps the lines it shares with its original only if the next stage is guaranteed to drop it.
    Texts that were already null or blank are kept, as are rows with a null id. Rows are deduplicated by id.
    """
    cleaned = drop_recurring_lines(
        _wrap_rows(docs), spare_copies_from=NEAR_DUPLICATE_PERCENT / 100
    )
    return _unwrap_rows(
        cleaned.filter((F.col("n_dropped") == 0) | F.col("text").rlike(r"\S")),
        F.col("text"),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near duplicates.

    Null or blank texts and rows with a null id never match and are kept. Rows are deduplicated by id.
    """
    docs = deduplicate_by_id(docs, "doc_id")
    components = JaccardJoin.of(docs, percent=NEAR_DUPLICATE_PERCENT).components()
    duplicate_ids = materialize(
        components.filter(F.col("doc_id") != F.col("component_id")).select("doc_id")
    )
    return _wrap_rows(docs).join(duplicate_ids, "doc_id", "anti").select("row.*")


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]``. All rows are kept, and null texts remain null."""
    return _unwrap_rows(
        starter_detector().scan(_wrap_rows(docs)), F.coalesce("redacted", "text")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and its position in a packed sequence.

    A null or empty text yields only the end token. Rows are deduplicated by id; rows with a null id are also packed.
    """
    return pack_pieces(build_token_pieces(docs), capacity=SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", drop_repeated_lines),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read(spark, sf_dir, "documents")
    previous_snapshot = None
    for _, stage in STAGES:
        snapshot = Snapshot(stage(spark, docs, sf_dir))
        if previous_snapshot:
            previous_snapshot.release()
        docs, previous_snapshot = snapshot.rows, snapshot
    return docs


def resume(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Like ``run``, but checkpoint each stage's result in ``output`` and skip stages already completed there."""
    return run_pending_stages(spark, STAGES, sf_dir, output)


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest the full row in a ``row`` struct to avoid collisions with added columns."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def _unwrap_rows(wrapped: DataFrame, text: Column) -> DataFrame:
    """Restore the original rows with the new text, recomputing ``n_chars`` (if present) where the text changed."""
    row = F.col("row").withField("text", text)
    if "n_chars" in wrapped.schema["row"].dataType.names:
        is_changed = text != F.col("row.text")
        row = row.withField(
            "n_chars",
            F.when(is_changed, F.length(text)).otherwise(F.col("row.n_chars")),
        )
    return wrapped.select(row.alias("row")).select("row.*")
