"""Jobs that run the corpus operators with production settings over a directory of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.llm import byte_bpe, maxscore, packing
from wardhouse.llm.corpus import read
from wardhouse.llm.jaccard import JaccardJoin
from wardhouse.llm.line_templates import drop_recurring_lines
from wardhouse.llm.pii import starter_detector
from wardhouse.llm.pii_spans import BASE_KINDS
from wardhouse.llm.quality import QualityModel
from wardhouse.llm.vector_duplicates import find_near_duplicate_vectors

MIN_QUALITY_SCORE = 0.3
SEQUENCE_TOKENS, END_OF_DOCUMENT = 1024, 2


def is_held_out() -> Column:
    """Check whether a document is in the 20% holdout set reserved for evaluating the quality model."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def with_quality_score(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Add a ``score`` from a model trained on the ``quality`` labels, excluding the holdout set."""
    train_labels = labels.filter(~is_held_out()).select(
        "doc_id", F.col("quality").alias("label")
    )
    return QualityModel.train(documents, train_labels).score(documents)


def build_token_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents and split them into pieces that fit a sequence, each with its ``ids`` and their checksum."""
    vocabulary = byte_bpe.Vocabulary.load("byte_bpe_50k.json", tokenizer_dir)
    pieces = packing.tokenize_and_split(
        documents, vocabulary, capacity=SEQUENCE_TOKENS, end_id=END_OF_DOCUMENT
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def recurring_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template appears in an earlier document, and report which lines were removed."""
    return drop_recurring_lines(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's matches at a cosine threshold of 0.95, its near-duplicate cluster and a keep flag."""
    return find_near_duplicate_vectors(
        read(spark, data_dir, "embeddings"), threshold=0.95
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, pass/fail prediction and holdout flag."""
    scored = with_quality_score(
        read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Bin-pack document pieces into 1024-token sequences, aiming for the fewest, and return each piece's position."""
    pieces = build_token_pieces(read(spark, data_dir, "documents"), tokenizer_dir)
    return packing.pack_pieces(pieces.drop("ids"), capacity=SEQUENCE_TOKENS)


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the minimum id in its near-duplicate cluster (5-word shingles, Jaccard >= 0.8)."""
    return JaccardJoin.of(
        read(spark, data_dir, "documents"), width=5, percent=80
    ).components()


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest of the rule-based matches."""

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(rule_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    rule_spans = F.filter("spans", lambda span: span.by_rule)
    scanned = starter_detector().scan(read(spark, data_dir, "documents"))
    digest = F.sha2(format_spans(rule_spans), 256).alias("base_sha256")
    return scanned.select(
        "doc_id",
        *map(count_spans, BASE_KINDS),
        digest,
        format_spans("spans").alias("spans"),
    )


def nearest_vectors(
    spark: SparkSession, data_dir: str, *, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the top ``k`` neighbours of each embedding whose id is a multiple of ``query_every``.

    Neighbours exclude the query itself and are ranked by inner product, with vectors quantized in steps of 1/256.
    """
    vectors = read(spark, data_dir, "embeddings").select(
        "vec_id", maxscore.quantize("embedding", 256).alias("terms")
    )
    return maxscore.top_k(
        vectors.filter(F.col("vec_id") % query_every == 0), vectors, k
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and decoded bytes."""
    vocabulary = byte_bpe.Vocabulary.load("byte_bpe_50k.tiktoken", tokenizer_dir)
    digests = [
        F.sha2(column, 256).alias(f"{column}_sha256") for column in ("ids", "decoded")
    ]
    tokenized = byte_bpe.round_trip(read(spark, data_dir, "documents"), vocabulary)
    return tokenized.select("doc_id", "n_tokens", *digests, "n_splits")
