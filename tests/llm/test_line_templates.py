import pytest

from tests.llm.support import documents, random_text
from tests.support import get_physical_plan, collect_sorted_rows
from wardhouse.llm.line_templates import drop_recurring_lines


def run_line_removal(spark, rows, **options):
    result = drop_recurring_lines(documents(spark, rows), **options)
    return sorted(
        map(tuple, result.select("doc_id", "text", "dropped_lines").collect())
    )


def test_drops_templated_lines_and_keeps_other_lines(spark):
    def make_lines(n, name):
        recurring = [
            f"Page {n} of 12",
            f"Comment posted by {name} in the general discussion forum",
            " Accept   all cookies" if n else "Accept all cookies\r",
            random_text(99, 60),
        ]
        content = [
            f"Comment posted {random_text(n, 7)}",
            f"I like {name}",
            f"{n} 17 4{n} total",
            "",
            *[f"{name}'s refrain"] * 2,
        ]
        return recurring, content

    pages = [make_lines(n, name) for n, name in enumerate(["ana", "bo", "cy"])]
    rows = [
        (n, "\n".join(recurring + content))
        for n, (recurring, content) in enumerate(pages)
    ]
    assert run_line_removal(spark, rows) == [
        (*rows[0], []),
        *[(n, "\n".join(pages[n][1]), [0, 1, 2, 3]) for n in (1, 2)],
    ]


def test_drops_mostly_numeric_log_lines_but_keeps_table_rows(spark):
    # The log lines and numbers are synthetic.
    def make_lines(n, name):
        logs = [
            f"2024-01-0{n + 5} 12:00:0{n} INFO worker-{n} finished in 3{n}ms",
            f"2024-01-0{n + 5} 12:00:0{n} 10.0.0.{n} pid={n} session opened for {name} {n}ms",
        ]
        numbers = " ".join(f"{n}{column}" for column in range(8))
        return logs, [
            numbers,
            f"{numbers} {random_text(n, 3)}",
            f"North East {numbers}",
            f"{n} {n} 0 0 0 0 0",
        ]

    pages = [make_lines(n, name) for n, name in enumerate(["ana", "bo", "cy"])]
    rows = [(n, "\n".join(logs + table)) for n, (logs, table) in enumerate(pages)]
    assert run_line_removal(spark, rows) == [
        (*rows[0], []),
        *[(n, "\n".join(pages[n][1]), [0, 1]) for n in (1, 2)],
    ]


def test_can_drop_first_occurrence_and_threshold_counts_distinct_documents(spark):
    rows = [(1, "menu\ntwice\ntwice"), (2, "menu\ntwice"), (3, "menu")]
    expected = [(1, "twice\ntwice", [0]), (2, "twice", [0]), (3, "", [0])]
    assert run_line_removal(spark, rows, min_documents=3, keep_first=False) == expected


def test_can_exempt_near_duplicates_but_not_quotations_exact_duplicates_or_site_boilerplate(
    spark,
):
    body = [random_text(n, 60) for n in range(5)]
    texts = [
        ["menu", random_text(10, 40)],
        ["menu", *body],
        ["menu", f"indeed {body[0]}", f"{body[1]} indeed", *body[2:]],
        ["menu", *body],
        [body[0], random_text(11, 60)],
        [*body[:4], random_text(12, 60)],
    ]
    rows = [*enumerate(map("\n".join, texts)), (6, None), (7, "")]
    dropped = [
        line_numbers
        for *_, line_numbers in run_line_removal(spark, rows, spare_copies_from=0.8)
    ]
    assert dropped == [[], [0], [0], [0, 1, 2, 3, 4, 5], [0], [0, 1, 2, 3], [], []]
    with pytest.raises(ValueError, match="originals"):
        run_line_removal(spark, rows, spare_copies_from=0.8, keep_first=False)


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(["menu"] * 30_000 + [random_text(1, 100_000)])
    rows = [
        (1, "menu"),
        (1, "menu"),
        (2, None),
        (3, ""),
        (None, "menu"),
        (4, long_text),
        (5, "menu\na"),
        (5, "menu\nb"),
    ]
    result = drop_recurring_lines(
        documents(spark, rows).withColumnRenamed("rank", "n_dropped")
    )
    assert collect_sorted_rows(
        result.select("doc_id", "text", "n_lines", "n_dropped", "lines", "row")
    ) == [
        (*row, "extra", "extra")
        for row in [
            (1, "menu", 1, 0),
            (2, None, 0, 0),
            (3, "", 1, 0),
            (4, random_text(1, 100_000), 30_001, 30_000),
            (5, "a", 2, 1),
            (None, "menu", 1, 0),
        ]
    ]
    assert "Python" not in get_physical_plan(result)
    assert run_line_removal(spark, []) == []
