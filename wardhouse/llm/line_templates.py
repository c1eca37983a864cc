"""Drop lines whose template recurs across documents: banners, footers, log lines and copied passages.

Templates come from a fixed-depth parse tree, as in Drain (He et al., 2017). Each line is routed to a leaf by its
token count and then its leading tokens, and positions where the lines in a leaf differ become variable fields.
Drain processes lines sequentially, so its templates depend on input order. Here they are derived from counts over
all lines, which Spark can aggregate in any order. Only built-in Spark functions are used.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.llm.corpus import deduplicate_by_id
from wardhouse.llm.edited_copies import exclude_edited_copies
from wardhouse.operators.joins import HotKeys, lookup_join
from wardhouse.session import temporary_defaults
from wardhouse.sources.scratch import Snapshot, materialize

_LINE_KEY = ["doc_id", "line_no"]
_WILDCARD = "<*>"
# A number is any token containing a digit. A word contains a letter and no digits.
_NUMBER = r"(?<!\S)[^ 0-9]*+[0-9]\S*"
_WORD = r"(?<!\S)[^ 0-9\p{L}]*+\p{L}[^ 0-9]*+(?!\S)"
# The line number tables grow with the corpus and must not be broadcast. They are much smaller than the texts they
# are joined to, though, so each partition fits in a hash table, which avoids sorting the texts.
_SHUFFLE_HASH_HINT = "shuffle_hash"
# Joins on hash keys also skip the sort when AQE finds that every partition of the smaller side is within this size.
_SHUFFLE_HASH_JOIN_CONF = {
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"
}


@dataclass(frozen=True)
class TemplateTree:
    """A fixed-depth parse tree that generalises lines to templates.

    Attributes:
        leading_tokens: Number of leading tokens used as tree levels below the token count.
        similarity: Minimum fraction of tokens that must match for distinct lines to share a template.
        min_constants: Minimum number of matching tokens, to avoid false matches between short sentences.
        min_words: Minimum number of matching words in mostly numeric lines, to distinguish logs from table rows.
    """

    leading_tokens: int = 2
    similarity: float = 0.7
    min_constants: int = 5
    min_words: int = 3

    def parse(self, documents: DataFrame) -> Snapshot:
        """Return the ``template`` hash of each non-blank line, keyed by ``(doc_id, line_no)``."""
        lines = documents.select(
            "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
        )
        lines = lines.filter(F.col("doc_id").isNotNull() & F.col("line").rlike(r"\S"))
        index = Snapshot(self._descend(lines).select(*_LINE_KEY, "leaf", "shape"))
        sibling_lines = lines.join(
            _find_sibling_shapes(index.rows).hint(_SHUFFLE_HASH_HINT), _LINE_KEY, "semi"
        )
        siblings = Snapshot(self._cells(self._descend(sibling_lines)))
        templates = materialize(_derive_templates(siblings.rows))
        joined = lookup_join(
            index.rows,
            templates,
            "shape",
            "left",
            hot=HotKeys.of(index.rows, "shape", _LINE_KEY),
        )
        parsed = Snapshot(
            joined.select(*_LINE_KEY, F.coalesce("template", "shape").alias("template"))
        )
        index.release()
        siblings.release()
        return parsed

    def _descend(self, lines: DataFrame) -> DataFrame:
        """Add the ``masked`` line, its hash (``shape``), token count (``width``) and, if tokens may vary, ``leaf``."""
        line, normalized, width, is_plain = map(
            F.col, ["line", "spaced", "width", "is_plain"]
        )
        leaf = F.xxhash64(width, self._leading())
        # Fast path: most lines are single-spaced with no digits, so they need no regex replacement.
        return (
            lines.withColumn(
                "is_plain", ~line.rlike(r"[0-9\t-\r]") & ~line.contains("  ")
            )
            .withColumn(
                "spaced",
                F.trim(
                    F.when(is_plain, line).otherwise(
                        F.regexp_replace(line, r"\s+", " ")
                    )
                ),
            )
            .withColumn(
                "width",
                F.octet_length(normalized)
                - F.octet_length(F.replace(normalized, F.lit(" ")))
                + 1,
            )
            .withColumn(
                "masked",
                F.when(is_plain, normalized).otherwise(
                    _mask_numbers(normalized, width, self.min_words)
                ),
            )
            .withColumns(
                {
                    "leaf": F.when(width > self._constants(), leaf),
                    "shape": F.xxhash64("masked"),
                }
            )
        )

    def _cells(self, masked_lines: DataFrame) -> DataFrame:
        """Return each shape's non-leading ``tokens`` and the number of constant tokens and words they must include."""
        trailing_tokens = F.slice(
            F.split("masked", " "), self.leading_tokens + 1, F.col("width")
        )
        needed = (self._constants() - self.leading_tokens).cast("int")
        is_mostly_numbers = 2 * F.regexp_count(
            "masked", F.lit(re.escape(_WILDCARD))
        ) > F.col("width")
        words_needed = F.when(
            is_mostly_numbers, self.min_words - _count_words(self._leading())
        ).otherwise(0)
        return masked_lines.select(
            "leaf",
            "shape",
            trailing_tokens.alias("tokens"),
            needed.alias("needed"),
            words_needed.alias("words_needed"),
        )

    def _leading(self) -> Column:
        return F.substring_index("masked", " ", self.leading_tokens)

    def _constants(self) -> Column:
        lower_bound = max(self.min_constants, self.leading_tokens + 1)
        return F.greatest(F.ceil(F.col("width") * self.similarity), F.lit(lower_bound))


def _mask_numbers(line: Column, num_tokens: Column, min_words: int) -> Column:
    """Replace numbers with wildcards, except in table rows (mostly numeric lines with under ``min_words`` words)."""
    is_table_row = (2 * F.regexp_count(line, F.lit(_NUMBER)) > num_tokens) & (
        _count_words(line) < min_words
    )
    return F.when(is_table_row, line).otherwise(
        F.regexp_replace(line, _NUMBER, _WILDCARD)
    )


def _count_words(line: Column) -> Column:
    return F.regexp_count(line, F.lit(_WORD))


def _find_sibling_shapes(index: DataFrame) -> DataFrame:
    """Return one line key per shape that shares a leaf with another shape. Only these shapes can be generalised."""
    shapes = index.dropna(subset="leaf").groupBy("leaf", "shape")
    shapes = shapes.agg(
        F.min("doc_id").alias("doc_id"), F.min_by("line_no", "doc_id").alias("line_no")
    )
    leaves = (
        index.groupBy("leaf")
        .agg((F.min("shape") < F.max("shape")).alias("is_shared"))
        .filter("is_shared")
    )
    return lookup_join(
        shapes, leaves, "leaf", "semi", hot=HotKeys.of(index, "leaf", "shape")
    ).select(_LINE_KEY)


def _derive_templates(siblings: DataFrame) -> DataFrame:
    """Derive a ``template`` for each shape that shares enough tokens with other shapes in its leaf.

    A cell is a (leaf, position, token) triple, and its support is the number of shapes that contain it. The reference
    support is the lowest among a shape's top ``needed`` cells, and cells with at most half of it are variable fields.
    The constants must include ``words_needed`` words, or unrelated lines would match on masked numbers alone.
    """
    shape_cols = ["shape", "needed", "words_needed"]
    is_needed_word = (F.col("words_needed") > 0) & F.col("col").rlike(_WORD)
    cells = siblings.select("leaf", *shape_cols, F.posexplode("tokens")).select(
        *shape_cols,
        F.xxhash64("leaf", "pos", "col").alias("cell"),
        is_needed_word.alias("is_word"),
    )
    supports = (
        cells.groupBy("cell")
        .agg(F.count("*").alias("support"))
        .filter(F.col("support") > 1)
    )
    ranked = (
        lookup_join(cells, supports, "cell", hot=HotKeys.of(cells, "cell", "shape"))
        .groupBy(shape_cols)
        .agg(
            F.sort_array(F.collect_list(F.struct("support", "cell")), asc=False).alias(
                "cells"
            ),
            F.collect_list(F.when(F.col("is_word"), F.col("support"))).alias(
                "word_supports"
            ),
        )
        .filter(F.size("cells") >= F.col("needed"))
    )
    reference_support = F.try_element_at("cells", F.col("needed"))["support"]
    constants = F.filter("cells", lambda cell: 2 * cell["support"] > reference_support)
    num_words = F.size(
        F.filter("word_supports", lambda support: 2 * support > reference_support)
    )
    return ranked.filter(num_words >= F.col("words_needed")).select(
        "shape", F.xxhash64(constants).alias("template")
    )


def drop_recurring_lines(
    documents: DataFrame,
    *,
    tree: TemplateTree = TemplateTree(),
    min_documents: int = 2,
    keep_first: bool = True,
    spare_copies_from: float | None = None,
) -> DataFrame:
    """Remove lines from ``text`` whose template occurs in at least ``min_documents`` documents.

    With ``keep_first``, the document with the lowest id keeps these lines so that no content is lost from the corpus.
    If near-duplicate removal runs next, pass its similarity threshold as ``spare_copies_from``. An edited copy of the
    first document containing a line then keeps that line, provided that a Jaccard join on the output is guaranteed to
    drop the entire copy.

    Adds ``n_lines`` (the original line count), ``n_dropped`` and ``dropped_lines`` (0-based line numbers), overwriting
    columns with those names and preserving the rest. Lines are split on ``\\n`` and never truncated. Blank lines and
    lines that repeat only within one document are kept. A null text stays null and has no lines. Rows are deduplicated
    by ``doc_id``, and rows with a null id pass through unchanged. Empty input produces empty output.
    """
    if spare_copies_from is not None and not keep_first:
        raise ValueError(
            "copies can only be spared if their originals keep their lines"
        )
    documents = deduplicate_by_id(documents, "doc_id")
    with temporary_defaults(documents.sparkSession, _SHUFFLE_HASH_JOIN_CONF):
        parsed = tree.parse(documents)
        duplicates = _find_recurring_lines(parsed.rows, min_documents, keep_first)
        if spare_copies_from is not None:
            duplicates = exclude_edited_copies(duplicates, documents, spare_copies_from)
        dropped = materialize(
            duplicates.groupBy("doc_id").agg(
                F.sort_array(F.collect_list("line_no")).alias("dropped")
            )
        )
    parsed.release()
    return _remove_lines(documents, dropped)


def _find_recurring_lines(
    parsed: DataFrame, min_documents: int, keep_first: bool
) -> DataFrame:
    """Return the keys of lines with a recurring template, with the template's lowest ``doc_id`` as ``first_id``."""
    recurring = (
        parsed.groupBy("template")
        .agg(
            F.count_distinct("doc_id").alias("documents"),
            F.min("doc_id").alias("first_id"),
        )
        .filter(F.col("documents") >= min_documents)
    )
    duplicates = lookup_join(
        parsed, recurring, "template", hot=HotKeys.of(parsed, "template", _LINE_KEY)
    )
    return (
        duplicates.filter(F.col("doc_id") != F.col("first_id"))
        if keep_first
        else duplicates
    )


def _remove_lines(documents: DataFrame, dropped: DataFrame) -> DataFrame:
    lines = F.col("lines")
    dropped_indices = F.coalesce("dropped", F.array().cast("array<int>"))
    kept_lines = F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), dropped_indices),
        lambda i: lines[i],
    )
    cleaned = (
        F.col("row")
        .withField(
            "text",
            F.when(F.col("dropped").isNull(), F.col("row.text")).otherwise(
                F.array_join(kept_lines, "\n")
            ),
        )
        .withField("n_lines", F.zeroifnull(F.array_size(lines)))
        .withField("n_dropped", F.size(dropped_indices))
        .withField("dropped_lines", dropped_indices)
    )
    packed = documents.select("doc_id", F.struct("*").alias("row"))
    joined = packed.join(dropped.hint(_SHUFFLE_HASH_HINT), "doc_id", "left")
    return (
        joined.withColumn("lines", F.split("row.text", "\n"))
        .select(cleaned.alias("row"))
        .select("row.*")
    )
