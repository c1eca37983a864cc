import pytest
from pyspark.sql import functions as F

from tests.llm.support import documents, create_test_df, random_text
from tests.support import collect_sorted_rows
from wardhouse.llm import jobs
from wardhouse.llm.corpus import read
from wardhouse.llm.quality import QualityModel


def labels(spark, rows):
    return create_test_df(spark, rows, "doc_id long, label int")


def test_classifies_held_out_documents_without_label_leakage(spark, sample_dir):
    labels_df = read(spark, sample_dir, "labels")
    scored = (
        jobs.quality_scores(spark, sample_dir)
        .join(labels_df, "doc_id", "left")
        .toPandas()
    )
    held_out = scored[scored.held_out].dropna()
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() >= 0.85

    flipped_df = labels_df.withColumn(
        "quality",
        F.when(jobs.is_held_out(), 1 - F.col("quality")).otherwise(F.col("quality")),
    )
    rescored_df = jobs.with_quality_score(
        read(spark, sample_dir, "documents").repartition(3), flipped_df
    )
    assert dict(collect_sorted_rows(rescored_df.select("doc_id", "score"))) == dict(
        zip(scored.doc_id, scored.score)
    )


def test_handles_null_blank_duplicate_and_oversized_rows(spark):
    # Uppercase text with exclamation marks serves as synthetic low-quality data.
    def make_low_quality_text(seed, word_count):
        return random_text(seed, word_count).upper().replace(" ", "!! ")

    examples = [
        (n, random_text(n, 40) if n % 2 else make_low_quality_text(n, 40))
        for n in range(60)
    ]
    label_rows = [
        *[(n, n % 2) for n in range(60)],
        (1, 1),
        (None, 1),
        (60, None),
        (999, 1),
    ]
    model = QualityModel.train(
        documents(spark, examples * 2),
        labels(spark, label_rows),
        max_examples=40,
        neighbours=9,
    )
    assert len(model.labels) == 40

    rows = [
        (1, None),
        (2, " "),
        (3, random_text(99, 900_000)),
        (4, make_low_quality_text(98, 30)),
        (4, make_low_quality_text(98, 30)),
        (None, random_text(97, 30)),
    ]
    scored = collect_sorted_rows(
        model.score(documents(spark, rows)).select("doc_id", "score", "result")
    )
    prior = (model.labels.sum() + 1) / 42
    assert [score for _, score, _ in scored] == pytest.approx(
        [prior, prior, 1, 0, 0, 1], abs=0.15
    )
    assert model.score(documents(spark, [])).isEmpty()


def test_tied_neighbours_all_vote_and_empty_labels_give_neutral_score(spark):
    duplicates_df = documents(spark, [(n, "same text") for n in range(4)])
    for label_rows in ([(0, 0), (1, 0), (2, 1), (3, 1)], []):
        model = QualityModel.train(
            duplicates_df, labels(spark, label_rows), neighbours=1
        )
        assert [
            row.score for row in model.score(duplicates_df).collect()
        ] == pytest.approx([0.5] * 4)
