"""Tell an edited copy of a document from one that only shares some lines with it.

A copy that has lost its unchanged lines no longer resembles its original. A later search for near duplicates then
misses it, and its edited lines stay in the corpus. So a copy keeps those lines, but only if that search is certain to
drop it. Whole texts are compared, on the shingles of ``JaccardJoin``. Everything is done with built-in functions.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.operators.graphs import connected_components
from wardhouse.operators.joins import HotKeys, lookup_join
from wardhouse.sources.scratch import Snapshot, materialize

_PAIR_KEY = ["doc_id", "first_id"]
_SHINGLE_WORDS = 5


def exclude_edited_copies(
    repeats: DataFrame, documents: DataFrame, similarity: float
) -> DataFrame:
    """Of lines ``(doc_id, line_no, first_id)``, those whose document is no edited copy of the document ``first_id``.

    A copy has a line of its own and a Jaccard similarity of ``similarity`` or more with its original. Once all other
    lines are dropped, it must also still be in a group of near duplicates whose least id is no such copy.
    """
    borrowed = materialize(
        repeats.groupBy(_PAIR_KEY).agg(F.collect_list("line_no").alias("numbers"))
    )
    candidates = materialize(_find_candidate_pairs(borrowed, documents, similarity))
    before = Snapshot(_get_pair_texts(candidates, documents))
    copies = materialize(_filter_similar_pairs(candidates, before.rows, similarity))
    after = Snapshot(
        _remove_shared_lines(
            _get_pair_texts(copies, before.rows),
            borrowed.join(copies, _PAIR_KEY, "anti"),
        )
    )
    before.release()
    groups = connected_components(
        _filter_similar_pairs(copies, after.rows, similarity).toDF("src", "dst")
    )
    after.release()
    # A copy that leads its group would not be dropped. It loses its lines, so the links to it no longer hold.
    copy_ids = copies.select(F.col("doc_id").alias("root")).distinct()
    certain = lookup_join(
        groups, copy_ids, "root", "anti", hot=HotKeys.of(groups, "root", "node")
    )
    spared = copies.join(
        certain.select(F.col("node").alias("doc_id")), "doc_id", "semi"
    )
    return borrowed.join(spared, _PAIR_KEY, "anti").select(
        "doc_id", F.explode("numbers").alias("line_no")
    )


def _find_candidate_pairs(
    borrowed: DataFrame, documents: DataFrame, similarity: float
) -> DataFrame:
    """The pairs worth comparing. No two sets are more similar than the ratio of their sizes, so no copy is lost."""
    filled_lines = F.size(
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"\S"))
    ).alias("filled_lines")
    sizes = materialize(
        documents.select(
            "doc_id", F.size(_hash_shingles("text")).alias("size"), filled_lines
        )
    )
    taken = borrowed.groupBy("doc_id").agg(F.sum(F.size("numbers")).alias("taken"))
    edited = taken.join(sizes, "doc_id").filter(F.col("taken") < F.col("filled_lines"))
    sources = sizes.select(
        F.col("doc_id").alias("first_id"), F.col("size").alias("source_size")
    )
    sized = lookup_join(
        borrowed.join(edited, "doc_id"),
        sources,
        "first_id",
        hot=HotKeys.of(borrowed, "first_id", "doc_id"),
    )
    ratio = F.try_divide(
        F.least("size", "source_size"), F.greatest("size", "source_size")
    )
    return sized.filter(ratio >= similarity).select(_PAIR_KEY)


def _get_pair_texts(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    ids = pairs.select(F.explode(F.array(*_PAIR_KEY)).alias("doc_id")).distinct()
    return documents.select("doc_id", "text").join(
        ids.hint("shuffle_hash"), "doc_id", "semi"
    )


def _remove_shared_lines(texts: DataFrame, borrowed: DataFrame) -> DataFrame:
    """What is left of the texts without the lines that have the given ``numbers``."""

    def rest(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "numbers")
        return F.array_join(F.transform(kept, lambda number: lines[number]), "\n")

    dropped = borrowed.groupBy("doc_id").agg(
        F.flatten(F.collect_list("numbers")).alias("numbers")
    )
    text = F.coalesce(_evaluate_once(F.split("text", "\n"), rest), "text")
    return texts.join(dropped, "doc_id", "left").select("doc_id", text.alias("text"))


def _filter_similar_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: float
) -> DataFrame:
    """The pairs whose texts have a Jaccard similarity of ``similarity`` or more."""

    def jaccard(sets: Column) -> Column:
        return F.try_divide(
            F.size(F.array_intersect(sets[0], sets[1])),
            F.size(F.array_union(sets[0], sets[1])),
        )

    hot = HotKeys.of(pairs, "first_id", "doc_id")
    both = lookup_join(
        pairs.join(texts, "doc_id"),
        texts.toDF("first_id", "source"),
        "first_id",
        hot=hot,
    )
    return both.filter(
        _evaluate_once(
            F.array(_hash_shingles("text"), _hash_shingles("source")), jaccard
        )
        >= similarity
    ).select(_PAIR_KEY)


def _hash_shingles(text: str) -> Column:
    """A hash for each distinct run of words, split at ASCII white space and with A-Z lower-cased.

    A shorter text is one run, and a blank one has null.
    """

    def runs(words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - _SHINGLE_WORDS + 1, F.lit(1))
        )
        hashes = F.transform(
            starts, lambda start: F.xxhash64(F.slice(words, start, _SHINGLE_WORDS))
        )
        return F.when(F.size(words) > 0, F.array_distinct(hashes))

    lowered = F.translate(F.make_valid_utf8(text), ascii_uppercase, ascii_lowercase)
    return _evaluate_once(F.array_remove(F.split(lowered, r"\s+"), ""), runs)


def _evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once per row. Inside a lambda it would be computed for every element."""
    return F.transform(F.array(value), use)[0]
