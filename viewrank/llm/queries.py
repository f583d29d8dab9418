"""Queries that run each operator on the full tables in a data directory and report per document.

Reports replace output text with hashes, so that runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.functions.columns import evaluate_once
from viewrank.llm.corpus import in_fold, read_corpus_table, split_words
from viewrank.llm.decontamination import find_contamination
from viewrank.llm.language import fit_language_model, identify_languages
from viewrank.llm.mixing import MixConfig, schedule_mix
from viewrank.llm.quality import fit_quality_model, evaluate_quality
from viewrank.llm.simhash import near_duplicate_groups
from viewrank.llm.substrings import remove_repeated_windows
from viewrank.llm.suffixes import remove_repeated_strings
from viewrank.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from viewrank.llm.urls import UrlRule, filter_urls, learn_templates
from viewrank.operators.joins import join_lookup

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def _sha256(value: Column) -> Column:
    return F.sha2(value.cast("binary"), 256)


def _is_toxicity_holdout() -> Column:
    return in_fold("doc_id", 5, 0)


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum ID among its near-duplicates."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to learned path templates.

    A page whose path ends in a labeled document's ID uses that document's quality label.
    """
    pages = read_corpus_table(spark, data_dir, "pages")
    labels = read_corpus_table(spark, data_dir, "labels")
    junk_labels = labels.groupBy("doc_id").agg((F.max("quality") == 0).alias("junk"))
    doc_id = F.regexp_extract("url", r"\A[^?#]*/([0-9]+)(?:/|\.html)?(?:[?#]|\z)", 1)
    urls_with_id = pages.select("url", doc_id.try_cast("long").alias("doc_id"))
    labeled = join_lookup(
        urls_with_id, junk_labels, ["doc_id"], "left", spread_by=["url"]
    )
    return filter_urls(pages, learn_templates(labeled), URL_RULES)


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by 10-grams shared with benchmark items."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, items).select(
        "doc_id",
        F.col("n_words").cast("long"),
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _sha256(F.array_join("item_ids", ",")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that pass the base rules and resemble those labeled high quality."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return evaluate_quality(docs, fit_quality_model(docs, labels))


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a training schedule with near-uniform source weights."""
    return schedule_mix(read_corpus_table(spark, data_dir, "documents"), MixConfig())


def train_toxicity_with_holdout(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels in `data_dir`, holding out 20% for testing."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return fit_toxicity_model(docs, labels.filter(~_is_toxicity_holdout()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag those in the holdout set."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_toxicity(docs, train_toxicity_with_holdout(docs, data_dir)).select(
        "doc_id",
        _is_toxicity_holdout().alias("held_out"),
        "score",
        F.col("toxic").cast("int").alias("predicted"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 13-word windows seen in earlier documents."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    deduped = remove_repeated_windows(docs).withColumn(
        "kept", evaluate_once(split_words("text"))
    )
    return deduped.select(
        "doc_id",
        (F.size("kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        _sha256(F.array_join("kept", " ")).alias("kept_sha256"),
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 400-byte substrings that occur more than once."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_strings(docs).select(
        "doc_id",
        (F.length("kept") + F.col("n_removed")).alias("n_bytes"),
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        _sha256(F.col("kept")).alias("kept_sha256"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_holdout = in_fold("doc_id", 4, 2)
    return identify_languages(
        docs, fit_language_model(docs.filter(~is_holdout))
    ).select(
        "doc_id",
        is_holdout.alias("held_out"),
        F.col("nearest").alias("lang_pred"),
        "score",
        "rejected",
    )
