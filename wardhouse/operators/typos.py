"""Fuzzy matching of rows within a group by edit distance, without comparing every pair."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from itertools import groupby
from os.path import commonprefix

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 2048


def find_fuzzy_pairs(
    df: DataFrame, key: str, max_edits: Mapping[str, int], block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return all pairs ``(key, other)`` in the same ``group`` that are within the ``max_edits`` limit of any field.

    Each row must have its group's size in ``count``. Groups larger than ``block_rows`` are split into blocks of about
    that size, and each pair of blocks is compared in a separate tile. A pair is returned once per matching field.
    """
    num_blocks = F.ceil(F.col("count") / block_rows)
    block = F.col("block")
    other_block = F.col("partner")
    tile_keys = ["group", "low", "high"]
    tiles = (
        df.withColumn("block", F.pmod(F.xxhash64(key), num_blocks))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .withColumns(
            {"low": F.least(block, other_block), "high": F.greatest(block, other_block)}
        )
        .repartition(*tile_keys)
        .groupBy(tile_keys)
        .agg(F.collect_list(F.struct(key, "block", *max_edits)).alias("rows"))
    )
    matches = F.concat(
        *[
            _make_edit_distance_matcher(limit)(f"rows.{field}")
            for field, limit in max_edits.items()
        ]
    )
    left = F.col("rows")[F.col("one")]
    right = F.col("rows")[F.col("other")]
    return (
        tiles.select("*", F.inline(matches))
        .withColumn("one", F.explode("ones"))
        .withColumn("other", F.explode("others"))
        .filter((F.col("low") == F.col("high")) | (left["block"] != right["block"]))
        .select(left[key].alias(key), right[key].alias("other"))
    )


def _make_edit_distance_matcher(max_edits: int) -> Callable[[str], Column]:
    """Build a UDF that finds the strings in an array that are within ``max_edits`` of each other.

    The UDF pairs the indices of each string with the indices of its lexicographically greater matches. The helpers are
    nested so that they are pickled by value and can run on executors that do not have this library installed.
    """

    def find_match_groups(
        texts_by_suffix: dict[str, list[str]], remaining_edits: int
    ) -> Iterator[list[str]]:
        """Yield groups of strings whose suffixes are within ``remaining_edits`` of each other.

        An edit can always be deferred to the first mismatch, so edits are only tried where sorted suffixes diverge.
        """
        stack = [sorted(texts_by_suffix)]
        yield from (texts for texts in texts_by_suffix.values() if len(texts) > 1)
        while remaining_edits and stack:
            suffixes = stack.pop()
            prefix_len, edited = len(commonprefix(suffixes)), defaultdict(list)
            for suffix in suffixes:
                edited[suffix[prefix_len:]] += texts_by_suffix[suffix]
                if len(suffix) > prefix_len:
                    edited[suffix[prefix_len + 1 :]] += texts_by_suffix[suffix]
            if remaining_edits > 1 or len(edited) < 2 * len(suffixes):
                yield from find_match_groups(edited, remaining_edits - 1)
            if len(suffixes) > 2:
                branches = (
                    list(branch)
                    for _, branch in groupby(
                        suffixes, lambda suffix: suffix[prefix_len : prefix_len + 1]
                    )
                )
                stack += [branch for branch in branches if len(branch) > 1]

    def find_matching_indices(
        texts: list[str | None],
    ) -> list[tuple[list[int], list[int]]]:
        indices = defaultdict(list)
        matches = defaultdict(set)
        for index, text in enumerate(texts):
            if text is not None:
                indices[text].append(index)
        for group in find_match_groups({text: [text] for text in indices}, max_edits):
            for text in group:
                matches[text].update(other for other in group if other > text)
        return [
            (indices[text], [index for other in others for index in indices[other]])
            for text, others in matches.items()
            if others
        ]

    return F.udf(
        find_matching_indices,
        "array<struct<ones:array<int>,others:array<int>>>",
        useArrow=False,
    )
