"""Detect each file's licence from its own notice, or inherit it from the nearest licence file up the directory tree.

Notices are matched to templates by the cosine similarity of sparse TF-IDF vectors over unigrams and bigrams, computed
as a join on terms. Inheritance joins each directory's ancestors to the directories that contain a licence file.
Only built-in Spark functions are used.
"""

from __future__ import annotations

import json
import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardhouse.llm.corpus import deduplicate_by_id
from wardhouse.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from wardhouse.operators.joins import HotKeys, lookup_join
from wardhouse.sources.scratch import materialize

# Any line containing one of these stems is treated as part of the licence header, regardless of its position.
LEGAL_STEMS = "licen copyright rights permi warrant distribut software conditions terms domain commons gpl".split()
# Matches LICENSE, MIT-LICENSE, LICENSE-2.0.txt or COPYING.LESSER, but not source files such as license_check.py.
_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((mit|bsd|apache|[al]?gpl)[-_])?((un)?licen[cs]e|copying)[0-9]?([-_][a-z0-9]++|\.[0-9]++)*+"
    r"(\.(lesser|lib|mit|bsd|apache|[al]?gpl)v?[0-9]?)?(\.(txt|md|rst))?$"
)
_SENTENCE_END_PATTERN = r"(?<=\w\w[.!?])\s+|\n\s*\n"
_SPDX_TAG = "spdx-license-identifier:"

Templates = Sequence[tuple[str, str]]


def scan_licenses(
    files: DataFrame,
    *,
    templates: Templates = TEMPLATES,
    threshold: float = 0.6,
    secondary_threshold: float = 0.8,
) -> DataFrame:
    """Return ``license``, ``origin``, ``similarity`` and ``declared_in`` for each file ``(doc_id, path, text)``.

    ``templates`` holds (licence, notice text) pairs. A file's own licence comes from the template with the highest
    cosine similarity, at least ``threshold``, to its header or a header sentence. For files named like ``LICENSE`` or
    ``COPYING``, the whole text is the header. Ties are broken by licence name, and "All rights reserved" is only a
    fallback. ``origin`` is ``own``, ``inherited`` (from the best-matching licence file in the nearest directory that
    has one), or ``none``. Paths are ``/``-separated and should start with the repository name.

    A file may bundle code under several licences. ``other_licenses`` is the sorted list of additional licences in the
    declaring file. Each must be the best match for a sentence or line that names its version, with a similarity of at
    least ``secondary_threshold``. This is stricter because a fragment of one licence often resembles related licences.
    All licences in an SPDX expression are included, whether joined by ``AND`` or ``OR``.

    Texts are scanned in full. A null or empty text declares no licence, and a file without a path inherits none. Rows
    are deduplicated by ``doc_id``, rows with a null id are dropped, and other columns are ignored. Empty input
    produces empty output.
    """
    files = deduplicate_by_id(
        files.select("doc_id", "path", "text").dropna(subset="doc_id"), "doc_id"
    )
    matches = _find_best_matches(_extract_passages(files), templates, threshold)
    declarations = materialize(_aggregate_declarations(matches, secondary_threshold))
    file_dirs = files.select("doc_id", "path", _directory_parts().alias("directory"))
    inherited = _resolve_inherited_licenses(
        file_dirs.select("directory").distinct(),
        declarations.filter(_is_license_file()),
    )
    joined = lookup_join(
        file_dirs,
        inherited,
        "directory",
        "left",
        hot=HotKeys.of(file_dirs, "directory", "doc_id"),
    )

    own_match = F.col("match")
    inherited_match = F.col("inherited")
    is_own = own_match.isNotNull() & (
        (own_match["license"] != ALL_RIGHTS_RESERVED) | inherited_match.isNull()
    )
    origin = (
        F.when(is_own, "own")
        .when(inherited_match.isNotNull(), "inherited")
        .otherwise("none")
    )
    return (
        joined.join(declarations.drop("path"), "doc_id", "left")
        .withColumn("valid", F.when(is_own, own_match).otherwise(inherited_match))
        .withColumns(
            {"origin": origin, "other_licenses": F.coalesce("valid.others", F.array())}
        )
        .select(
            "doc_id",
            "path",
            "valid.license",
            "origin",
            "valid.similarity",
            "valid.declared_in",
            "other_licenses",
        )
    )


def _is_license_file() -> Column:
    return F.coalesce(F.col("path").rlike(_LICENSE_FILE_PATTERN), F.lit(False))


def _has_legal_terms(text: Column) -> Column:
    return reduce(operator.or_, [text.contains(stem) for stem in LEGAL_STEMS])


def _extract_passages(files: DataFrame) -> DataFrame:
    """Return each file's header, if any, and its sentences and lines as rows with a ``passage`` index and ``text``."""
    # Explode the lines so that each text is lower-cased once rather than once per stem.
    headers = (
        files.withColumn("is_whole", _is_license_file())
        .select(
            "doc_id",
            "path",
            "is_whole",
            F.posexplode(F.split(F.lower("text"), "\n")).alias("number", "line"),
        )
        .filter(F.col("is_whole") | _has_legal_terms(F.col("line")))
        .groupBy("doc_id", "path")
        .agg(
            F.array_join(
                F.sort_array(F.collect_list(F.struct("number", "line")))["line"], "\n"
            ).alias("header")
        )
    )
    # A notice may be a multi-line sentence, a line of several sentences, or the last words of a line.
    parts = F.concat(
        *[
            F.split("header", sep)
            for sep in (_SENTENCE_END_PATTERN, "\n", f"{_SENTENCE_END_PATTERN}|\n")
        ]
    )
    passages = F.array_union(
        F.array("header"),
        F.concat(
            F.filter(parts, _has_legal_terms), _split_spdx_expressions(F.col("header"))
        ),
    )
    return headers.select(
        "doc_id", "path", F.posexplode(passages).alias("passage", "text")
    )


def _split_spdx_expressions(header: Column) -> Column:
    """Split SPDX expressions such as ``(GPL-2.0-only WITH an-exception) OR MIT`` into one tag per licence."""
    expressions = F.array_join(
        F.regexp_extract_all(header, F.lit(f"{_SPDX_TAG}(.*)")), " "
    )
    normalized = F.regexp_replace(
        expressions, r"\swith\s+\S+|-only\b|-or-later\b|\s(or|and)\s", " "
    )
    identifiers = F.regexp_extract_all(normalized, F.lit("[a-z0-9][a-z0-9.-]*"), 0)
    return F.transform(
        identifiers, lambda identifier: F.concat(F.lit(f"{_SPDX_TAG} "), identifier)
    )


def _compute_term_frequencies(texts: DataFrame, *keys: str) -> DataFrame:
    """Compute sublinear ``tf`` per ``term`` of each lower-case ``text``. Versions 3, 3.0 and v3 are the same term."""
    normalized = F.regexp_replace("text", r"(?<=[0-9])\.0\b|v(?=[0-9])", " ")
    words = texts.select(
        *keys,
        F.regexp_extract_all(normalized, F.lit(r"\p{L}+|[0-9]+(?:\.[0-9]+)?"), 0).alias(
            "words"
        ),
    )
    bigrams = F.zip_with(
        "words",
        F.slice("words", 2, F.size("words")),
        lambda x, y: F.concat(x, F.lit(" "), y),
    )
    terms = words.select(
        *keys, F.explode(F.concat("words", bigrams)).alias("term")
    ).dropna(subset="term")
    return terms.groupBy(*keys, "term").agg((1 + F.log(F.count("*"))).alias("tf"))


def _normalized_tfidf(idf: Column, *keys: str) -> Column:
    weight = F.col("tf") * idf
    return weight / F.sqrt(F.sum(weight * weight).over(Window.partitionBy(*keys)))


def _build_template_index(
    spark: SparkSession, templates: Templates, num_licenses: int
) -> DataFrame:
    """Build an inverted index of the templates: each ``term`` with its ``idf`` across licences and its ``postings``."""
    records = [
        {"template": n, "license": name, "text": text.lower()}
        for n, (name, text) in enumerate(templates)
    ]
    parsed = F.from_json(
        F.lit(json.dumps(records)),
        "array<struct<template: int, license: string, text: string>>",
    )
    texts = spark.range(1, numPartitions=1).select(F.inline(parsed))
    doc_freq = F.size(F.collect_set("license").over(Window.partitionBy("term")))
    return (
        _compute_term_frequencies(texts, "template", "license")
        .withColumn("idf", 1 + F.log((1 + num_licenses) / (1 + doc_freq)))
        .withColumn("weight", _normalized_tfidf(F.col("idf"), "template"))
        .groupBy("term", "idf")
        .agg(
            F.collect_list(F.struct("template", "license", "weight")).alias("postings")
        )
    )


def _find_best_matches(
    passages: DataFrame, templates: Templates, threshold: float
) -> DataFrame:
    """Return each passage's best ``match``, if any. The templates fit in memory, so their index can be broadcast."""
    num_licenses = len(dict(templates))
    passage_key = ["doc_id", "path", "passage"]
    index = _build_template_index(passages.sparkSession, templates, num_licenses)
    # Out-of-vocabulary terms get the IDF of a term that occurs in one licence.
    idf = F.coalesce("idf", F.lit(1 + math.log((1 + num_licenses) / 2)))
    version = F.regexp_extract("license", r"-([0-9]+(\.[1-9][0-9]*)?)", 1)
    has_version = F.bool_or((version == "") | (version == F.col("term"))).alias(
        "has_version"
    )
    similarities = (
        _compute_term_frequencies(passages, *passage_key)
        .join(F.broadcast(index), "term", "left")
        .withColumn("own_weight", _normalized_tfidf(idf, *passage_key))
        .select(*passage_key, "term", "own_weight", F.inline("postings"))
        .groupBy(*passage_key, "template", "license")
        .agg(
            F.round(F.sum(F.col("own_weight") * F.col("weight")), 9).alias(
                "similarity"
            ),
            has_version,
        )
        .filter(F.col("similarity") >= threshold)
    )
    match = F.struct(
        "license", "similarity", F.col("path").alias("declared_in"), "has_version"
    )
    return (
        similarities.withColumn("match", match)
        .groupBy(passage_key)
        .agg(_best_match_agg().alias("match"))
    )


def _aggregate_declarations(
    matches: DataFrame, secondary_threshold: float
) -> DataFrame:
    """Return each file's best passage ``match``, with its other high-confidence licences in ``others``."""
    match = F.col("match")
    is_confident = (
        (match["similarity"] >= secondary_threshold)
        & match["has_version"]
        & (match["license"] != ALL_RIGHTS_RESERVED)
    )
    declared = F.collect_set(F.when(is_confident, match["license"])).alias("declared")
    other_licenses = F.sort_array(F.array_remove("declared", match["license"]))
    per_file = matches.groupBy("doc_id", "path").agg(
        _best_match_agg().alias("match"), declared
    )
    return per_file.select(
        "doc_id", "path", match.withField("others", other_licenses).alias("match")
    )


def _best_match_agg() -> Column:
    match = F.col("match")
    return F.min_by(
        match,
        F.struct(match["license"] == ALL_RIGHTS_RESERVED, -match["similarity"], match),
    )


def _directory_parts() -> Column:
    """Return the directory components of ``path``, starting at the root."""
    parts = F.split("path", "/")
    return F.filter(
        F.slice(parts, 1, F.size(parts) - 1), lambda part: ~part.isin("", ".")
    )


def _resolve_inherited_licenses(
    directories: DataFrame, license_files: DataFrame
) -> DataFrame:
    """Return the match each ``directory`` inherits from the nearest licence file in it or an ancestor, if any."""
    licensed_dirs = license_files.groupBy(_directory_parts().alias("ancestor")).agg(
        _best_match_agg().alias("match")
    )
    depths = directories.dropna().withColumn(
        "depth", F.explode(F.sequence(F.lit(0), F.size("directory")))
    )
    ancestors = depths.withColumn("ancestor", F.slice("directory", 1, F.col("depth")))
    matched = lookup_join(
        ancestors,
        licensed_dirs,
        "ancestor",
        hot=HotKeys.of(ancestors, "ancestor", "directory"),
    )
    return matched.groupBy("directory").agg(
        F.max_by("match", "depth").alias("inherited")
    )
