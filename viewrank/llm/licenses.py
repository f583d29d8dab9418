"""Detect the license of every file in a directory tree using DataFrame functions.

Passages containing license keywords are matched to templates by cosine similarity of sparse TF-IDF
vectors. A file without its own notice inherits from the nearest license file up the tree.
"""

import math
import re
from collections import Counter
from collections.abc import Mapping, Sequence
from json import dumps

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewrank.functions.columns import evaluate_once
from viewrank.llm.corpus import null_to_empty, split_words
from viewrank.llm.license_templates import (
    FULL_TEXT_DELIMITERS,
    PROPRIETARY,
    LICENSE_TEMPLATES,
)
from viewrank.operators.joins import join_lookup
from viewrank.sources.scratch import materialize

UNKNOWN = "NOASSERTION"

_LICENSE_KEYWORD_PATTERN = (
    r"licen[cs]|copyright|rights reserved|permission|redistribut|public domain"
)
_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][\w.-]+|\.(txt|md|rst|lesser))?\z"
)
_PASSAGE_DELIMITERS = (r"\n", r"\n|\.\s", r"\n[ \t\r#*/]*\n")
_TERM_PATTERN = r"\p{L}+|[0-9]+(?:\.[0-9]+)?"
# Boilerplate words that do not distinguish one license from another.
_STOP_WORDS = (
    "a",
    "distributed",
    "is",
    "licensed",
    "of",
    "released",
    "the",
    "this",
    "under",
    "work",
)

# Maps each license name to its template texts.
LicenseTemplates = Mapping[str, Sequence[str]]


def _full_text_pattern() -> str:
    """Build a regex for full license texts that ignores formatting and never spans a second start."""

    def phrase_to_regex(phrase: str) -> str:
        return r"[\W_]+".join(phrase.split())

    body = f"(?:(?!{'|'.join(map(phrase_to_regex, FULL_TEXT_DELIMITERS))}).)*?"
    patterns = [
        phrase_to_regex(start) + body + phrase_to_regex(end)
        for start, ends in FULL_TEXT_DELIMITERS.items()
        for end in ends
    ]
    return f"(?s){'|'.join(patterns)}"


def _extract_passages(is_license_file: Column) -> Column:
    """Split `text` into sections and return an array of candidate passages for each.

    Each array holds the whole section, then its lines, sentences and paragraphs that contain a
    license keyword. Each full license text is a section. Section 0 is the remaining text, and its
    first passage is the entire file for license files and null otherwise.
    """
    text = F.col("text")
    full_text_pattern = F.lit(_full_text_pattern())

    def filter_by_keyword(fragments: Column) -> Column:
        return F.filter(
            fragments, lambda fragment: fragment.rlike(_LICENSE_KEYWORD_PATTERN)
        )

    def split_section(section: Column, index: Column) -> Column:
        fragments = [
            filter_by_keyword(F.split(section, sep)) for sep in _PASSAGE_DELIMITERS
        ]
        whole_text = F.when(index > 0, section).when(is_license_file, text)
        return F.concat(F.array(whole_text), F.array_distinct(F.concat(*fragments)))

    remainder = F.regexp_replace(text, full_text_pattern, F.lit("\n\n"))
    sections = F.concat(
        F.array(remainder), F.regexp_extract_all(text, full_text_pattern, 0)
    )
    return F.when(
        text.rlike(_LICENSE_KEYWORD_PATTERN), F.transform(sections, split_section)
    )


def _build_inverted_index(
    spark: SparkSession, templates: LicenseTemplates
) -> tuple[DataFrame, float]:
    """Return an inverted index of the templates and the IDF for out-of-vocabulary terms.

    Each row holds a `term`, its `idf` and its weight in each L2-normalized template vector.
    """
    term_counts = [
        (
            name,
            Counter(
                re.findall(_TERM_PATTERN.replace(r"\p{L}", r"[^\W\d_]"), text.lower())
            ),
        )
        for name, texts in templates.items()
        for text in (*texts, f"SPDX-License-Identifier: {name}")
    ]
    doc_freq = Counter(
        term for _, counts in term_counts for term in counts if term not in _STOP_WORDS
    )
    idf = {
        term: 1 + math.log((len(term_counts) + 1) / (count + 1))
        for term, count in doc_freq.items()
    }
    rows = {
        term: {"term": term, "idf": weight, "postings": []}
        for term, weight in idf.items()
    }
    for template_id, (name, counts) in enumerate(term_counts):
        vector = {
            term: (1 + math.log(counts[term])) * idf[term]
            for term in counts
            if term in idf
        }
        norm = math.hypot(*vector.values())
        for term, weight in vector.items():
            posting = {
                "template": template_id,
                "license": name,
                "unit_weight": weight / norm,
            }
            rows[term]["postings"].append(posting)
    posting_type = "struct<template:int,license:string,unit_weight:double>"
    schema = f"array<struct<term:string,idf:double,postings:array<{posting_type}>>>"
    index = spark.range(1).select(
        F.inline(F.from_json(F.lit(dumps([*rows.values()])), schema))
    )
    return index, 1 + math.log(len(term_counts) + 1)


def _best_match(license_name: Column, cosine: Column) -> Column:
    """Build a struct that ranks matches by similarity, with `PROPRIETARY` below all others."""
    grants_rights = (license_name != PROPRIETARY).alias("grants")
    return F.struct(
        grants_rights, cosine.alias("cosine"), license_name.alias("license")
    )


def _drop_full_text_fragments(passages: DataFrame) -> DataFrame:
    """Drop fragments of a matched full text, since they may quote or mention other licenses.

    A fragment is kept if it scores higher and matches a license that the full text does not.
    """
    is_full_text = (F.col("section") > 0) & (F.col("passage") == 0)
    full_match = F.max(F.when(is_full_text, F.struct("match.cosine", "resembled")))
    scores_higher = F.col("match.cosine") > F.col("full.cosine")
    is_other_license = ~F.array_contains("full.resembled", F.col("match.license"))
    annotated = passages.withColumn(
        "full", full_match.over(Window.partitionBy("text_id", "section"))
    )
    return annotated.filter(
        is_full_text | F.col("full").isNull() | (scores_higher & is_other_license)
    )


def _match_texts(
    texts: DataFrame, templates: LicenseTemplates, min_cosine: float
) -> DataFrame:
    """Return the best `match` per `text_id`, and the `licenses` that rank first in its `passages`.

    A match requires a cosine similarity of at least `min_cosine`.
    """
    inverted_index, oov_idf = _build_inverted_index(texts.sparkSession, templates)
    passage_keys = ["text_id", "section", "passage"]
    term_counts = (
        texts.select("text_id", F.posexplode("passages").alias("section", "passages"))
        .select(
            "text_id", "section", F.posexplode("passages").alias("passage", "wording")
        )
        .distinct()
        .select(
            *passage_keys,
            F.explode(split_words("wording", _TERM_PATTERN)).alias("term"),
        )
        .filter(~F.col("term").isin(*_STOP_WORDS))
        .groupBy(*passage_keys, "term")
        .count()
    )
    weight = (1 + F.log("count")) * F.coalesce("idf", F.lit(oov_idf))
    known_term = F.when(
        F.col("idf").isNotNull(), F.struct(weight.alias("weight"), "postings")
    )
    # The template vocabulary bounds both the broadcast index and the terms collected per passage.
    vectors = (
        term_counts.join(F.broadcast(inverted_index), "term", "left")
        .groupBy(*passage_keys)
        .agg(
            F.sqrt(F.sum(weight**2)).alias("norm"),
            F.collect_list(known_term).alias("known"),
        )
    )
    cosine = F.round(F.sum(F.col("weight") * F.col("unit_weight") / F.col("norm")), 9)
    match = _best_match(F.col("license"), F.col("cosine"))
    passage_matches = (
        vectors.select("*", F.inline("known"))
        .select("*", F.inline("postings"))
        .groupBy(*passage_keys, "template", "license")
        .agg(cosine.alias("cosine"))
        .filter(F.col("cosine") >= min_cosine)
        .groupBy(*passage_keys)
        .agg(F.max(match).alias("match"), F.collect_set("license").alias("resembled"))
    )
    # A file with several licenses can resemble an unrelated one, so a whole-file match only counts
    # if it is the best match overall.
    is_excerpt = (F.col("section") > 0) | (F.col("passage") > 0)
    excerpt_licenses = F.collect_set(F.when(is_excerpt, F.col("match.license")))
    licenses = F.array_union(excerpt_licenses, F.array(F.max("match")["license"]))
    return (
        _drop_full_text_fragments(passage_matches)
        .groupBy("text_id")
        .agg(F.max("match").alias("match"), licenses.alias("licenses"))
    )


def _nearest_license_files(files: DataFrame) -> DataFrame:
    """Find the nearest license files at or above each `folder`, and return their best `match`, its
    `path` and all their `licenses` in an `inherited` struct.
    """
    match = F.coalesce("match", _best_match(F.lit(UNKNOWN), F.lit(0.0))).alias("match")
    best_match = F.max(F.struct(match, "path"))
    inherited = best_match.withField("licenses", F.collect_set("license"))
    folder_licenses = materialize(
        files.filter("is_license_file")
        .withColumn(
            "license", F.explode(F.coalesce("licenses", F.array(F.lit(UNKNOWN))))
        )
        .groupBy(F.col("folder").alias("ancestor"))
        .agg(inherited.alias("inherited"))
    )
    ancestors = (
        files.select("folder")
        .distinct()
        .withColumn("depth", F.explode(F.sequence(F.lit(0), F.array_size("folder"))))
        .withColumn("ancestor", F.slice("folder", 1, F.col("depth")))
    )
    candidates = join_lookup(
        ancestors, folder_licenses, ["ancestor"], spread_by=["folder"]
    )
    return candidates.groupBy("folder").agg(
        F.max_by("inherited", "depth").alias("inherited")
    )


def scan_licenses(
    files: DataFrame,
    templates: LicenseTemplates = LICENSE_TEMPLATES,
    min_cosine: float = 0.75,
) -> DataFrame:
    """Detect the license of each file.

    `files` must have `doc_id`, `text` and a slash-separated `path`. The result has `doc_id`,
    `path`, `license`, `cosine`, `origin`, `declared_in` and `licenses`.

    `origin` is `notice` for a match anywhere in the file's own text, `license_file` for a file
    named like LICENSE or COPYING, `inherited` for the nearest such file up the tree, and `none`
    otherwise. The license is `UNKNOWN` if there is no origin or the license file matches no
    template. Ties are broken by license name and then path, both descending.

    `license` is the best match and `declared_in` is the path where it was found. `licenses` is the
    sorted set of licenses matched by the file's own passages, falling back to those of all license
    files in the nearest folder that has any. It is empty if there is no origin.

    Files with null or empty text can still inherit a license; files with a null path cannot. Every
    input row produces a result regardless of its ID. Long texts are not truncated, extra columns
    are ignored, and empty input returns no rows.
    """
    is_license_file = F.col("is_license_file")
    folder = F.array_remove(F.split(F.regexp_extract("path", r"(?s)\A.*/", 0), "/"), "")
    text_id = F.struct(F.unhex(F.md5("text")).alias("digest"), is_license_file)
    scanned = materialize(
        files.select(
            "doc_id",
            "path",
            evaluate_once(F.lower(null_to_empty("text"))).alias("text"),
        )
        .withColumn(
            "is_license_file", null_to_empty("path").rlike(_LICENSE_FILE_PATTERN)
        )
        .withColumn("passages", evaluate_once(_extract_passages(is_license_file)))
        .withColumn("text_id", F.when(F.col("passages").isNotNull(), text_id))
        .withColumn("folder", folder)
        .drop("text")
    )
    matches = materialize(_match_texts(scanned, templates, min_cosine))
    id_cols = ["doc_id", "path"]
    matched = join_lookup(
        scanned.drop("passages"), matches, ["text_id"], "left", spread_by=id_cols
    )
    inherited = materialize(_nearest_license_files(matched))

    has_match = F.col("match").isNotNull()
    source = F.when(has_match, F.struct("match", "path", "licenses")).otherwise(
        F.col("inherited")
    )
    origin = (
        F.when(is_license_file & (source["path"] == F.col("path")), "license_file")
        .when(has_match, "notice")
        .when(source.isNotNull(), "inherited")
    )
    # There are nearly as many folders as files, too many to replicate for a salted join. Both
    # sides are plain shuffles, so AQE can split the skewed partition of a very large folder.
    return matched.join(inherited, "folder", "left").select(
        *id_cols,
        F.coalesce(source["match"]["license"], F.lit(UNKNOWN)).alias("license"),
        source["match"]["cosine"].alias("cosine"),
        origin.otherwise("none").alias("origin"),
        source["path"].alias("declared_in"),
        F.sort_array(F.coalesce(source["licenses"], F.array())).alias("licenses"),
    )
