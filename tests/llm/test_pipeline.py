"""Pipeline tests on a synthetic corpus with a case for each stage. The low-quality text and email address are fake."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import documents, create_test_df, random_text
from tests.support import collect_sorted_rows
from wardhouse.sources.scratch import materialize

NEAR_DUPLICATE_IDS = range(120, 130)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    texts = {
        n: random_text(n, 60) if n < 40 else random_text(n, 60).replace(" ", " | ")
        for n in range(90)
    }
    texts[1] += f"\n{random_text(200, 60)}"
    texts |= {
        **dict.fromkeys(range(110, 115), "follow us"),
        100: f"{random_text(100, 60)}\nfollow us",
        101: f"{random_text(101, 60)}\nfollow us",
        102: texts[0],
        103: f"{random_text(103, 60)}\n{random_text(200, 60)}",
        104: f"{random_text(104, 60)} jo@example.org",
        105: None,
        106: "",
        107: random_text(107, 50_000),
        **{n: f"{random_text(n, 1)} {texts[1]}" for n in NEAR_DUPLICATE_IDS},
    }
    data_dir = tmp_path_factory.mktemp("corpus")
    docs_df = documents(
        spark, [*texts.items(), (2, texts[2]), (None, random_text(108, 60))]
    )
    docs_df.withColumn("n_chars", F.length("text").cast("long")).write.parquet(
        str(data_dir / "documents.parquet")
    )
    labels_df = create_test_df(
        spark, [(n, int(n < 40)) for n in range(90)], "doc_id long, quality int"
    )
    labels_df.write.parquet(str(data_dir / "labels.parquet"))
    return str(data_dir)


def test_each_stage_changes_only_its_target_documents(spark, corpus_dir, monkeypatch):
    stage_inputs = []

    def capture_input(stage):
        def wrapper(spark, docs, sf_dir):
            assert (
                docs.dtypes == spark.read.parquet(f"{sf_dir}/documents.parquet").dtypes
            )
            stage_inputs.append(
                set(
                    collect_sorted_rows(
                        docs.select("doc_id", "text", "n_chars", "score")
                    )
                )
            )
            return stage(spark, docs, sf_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    plan_df = corpus_pipeline.run(spark, corpus_dir)
    changed_ids = [
        {row[0] for row in before - after}
        for before, after in zip(stage_inputs, stage_inputs[1:])
    ]
    assert changed_ids == [
        set(range(40, 90)),
        {101, 102, 103, *range(110, 115)},
        set(NEAR_DUPLICATE_IDS),
        {104},
    ]
    rewritten = {
        101: random_text(101, 60),
        103: random_text(103, 60),
        104: f"{random_text(104, 60)} [EMAIL]",
    }
    assert stage_inputs[-1] - stage_inputs[0] == {
        (n, text, len(text), "extra") for n, text in rewritten.items()
    }
    assert {row.doc_id for row in plan_df.collect()} == {
        row[0] for row in stage_inputs[-1]
    }


def test_line_deduplication_skips_only_documents_later_dropped_as_near_duplicates(
    spark,
):
    def make_templated_line(seed):
        return f"dear reader {random_text(seed, 200)} kind regards"

    quote = random_text(1, 60)
    notice = random_text(2, 400)
    opening = random_text(3, 84)
    texts = {
        # Lines that share only a prefix and a suffix.
        1: [quote, make_templated_line(10)],
        2: [quote, make_templated_line(11)],
        # Similar only because of a boilerplate notice that is removed from both 4 and 5.
        3: [notice, random_text(12, 400)],
        4: [notice, "see also", random_text(13, 20)],
        5: [notice, "see also", random_text(14, 20)],
        # Jaccard similarity to document 6: 80 of 100 shingles for 7, 80 of 101 for 8.
        6: [opening],
        7: [opening, random_text(15, 20)],
        8: [opening, random_text(16, 21)],
        # A duplicate in which no long line keeps its original prefix or suffix.
        9: ["home", random_text(17, 100)],
        10: ["home", random_text(17, 100).upper().replace(" ", "\t")],
    }
    texts = {n: "\n".join(lines) for n, lines in texts.items()}
    cleaned_df = materialize(
        corpus_pipeline.drop_repeated_lines(spark, documents(spark, texts.items()), "")
    )
    rewritten = {
        2: make_templated_line(11),
        4: f"see also\n{random_text(13, 20)}",
        5: random_text(14, 20),
        8: random_text(16, 21),
    }
    assert (
        dict(collect_sorted_rows(cleaned_df.select("doc_id", "text")))
        == texts | rewritten
    )
    deduplicated_df = corpus_pipeline.drop_near_duplicates(spark, cleaned_df, "")
    assert set(texts) - {row.doc_id for row in deduplicated_df.collect()} == {7, 10}


def test_resume_returns_same_output_without_rerunning_stages(
    spark, corpus_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-2:])
    expected = collect_sorted_rows(corpus_pipeline.run(spark, corpus_dir))
    assert (
        collect_sorted_rows(corpus_pipeline.resume(spark, corpus_dir, str(tmp_path)))
        == expected
    )
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert (
        collect_sorted_rows(corpus_pipeline.resume(spark, corpus_dir, str(tmp_path)))
        == expected
    )


def test_every_stage_handles_empty_input(spark, corpus_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, materialize(documents(spark, [])), corpus_dir).isEmpty()
