"""Find benchmark passages in documents with a prefix-filtered set join, using DataFrame functions.

Each window of a benchmark item is a set of shingles, all of which a document must contain. At that
threshold, the prefix of the frequency-ordered set is just its rarest shingle, which becomes the
join key (Xiao et al., "Efficient similarity joins for near duplicate detection", 2008).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewrank.functions.columns import evaluate_once
from viewrank.llm.corpus import (
    ROW_KEY,
    attach,
    lower_ascii,
    row_key,
    prefilter_by_hash,
    split_words,
)
from viewrank.llm.spans import total_span_length, merge_spans, spans_or_empty
from viewrank.operators.joins import join_lookup
from viewrank.sources.scratch import materialize

# Matches everything except ASCII control characters, spaces and punctuation. They are listed
# individually because Java matches that several times faster than a negated union of ranges.
_WORD_PATTERN = "[^{}]+".format(
    "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
)


def _lowercase_words() -> Column:
    """Lowercase `words` with Unicode rules, which is cheaper than ASCII-only and only adds candidates."""
    return evaluate_once(F.transform("words", F.lower))


def _shingle_hashes(position: Column, widths: list[int]) -> Column:
    """Hash one shingle per width, starting at `position` in the `folded` word array."""
    words = [F.get("folded", position + offset) for offset in range(max(widths))]
    return F.array(*[F.xxhash64(*words[:width]) for width in widths])


def _window_starts(width: int) -> Column:
    """Explode the start offsets of all `width`-word windows in `words`. Shorter arrays yield only 0."""
    return F.explode(
        F.sequence(F.lit(0), F.greatest(F.size("words") - width, F.lit(0)))
    )


def _item_windows(items: DataFrame, window_words: int) -> DataFrame:
    words = evaluate_once(split_words(lower_ascii("text"), _WORD_PATTERN)).alias(
        "words"
    )
    tokenized = items.select("item_id", words).filter(F.size("words") > 0)
    window = F.slice("words", F.col("position") + 1, window_words).alias("window")
    with_positions = tokenized.withColumn("position", _window_starts(window_words))
    return with_positions.select("item_id", window).distinct()


def _find_window_occurrences(
    docs: DataFrame, windows: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    """Return each occurrence of a `window` in a document, with its `start` and `stop` word offsets."""
    window_shingles = (
        windows.select(F.col("window").alias("words"))
        .distinct()
        .withColumn("folded", _lowercase_words())
        .withColumn("offset", _window_starts(shingle_words))
        .withColumn("shingle", _shingle_hashes(F.col("offset"), [shingle_words])[0])
        .drop("folded")
    )
    # An item shorter than a shingle is treated as a single shingle of its own width.
    short_widths = (
        windows.select(F.size("window"))
        .filter(F.size("window") < shingle_words)
        .distinct()
    )
    widths = [shingle_words, *(width for (width,) in short_widths.collect())]
    doc_shingles = (
        docs.select(evaluate_once(F.struct(*row_key())).alias("key"), "text")
        .select("key", evaluate_once(split_words("text", _WORD_PATTERN)).alias("words"))
        .withColumn("folded", _lowercase_words())
        .withColumn("position", _window_starts(min(widths)))
        .withColumn("shingle", F.explode(_shingle_hashes(F.col("position"), widths)))
    )

    doc_occurrences = prefilter_by_hash(
        doc_shingles, window_shingles, "shingle"
    ).select("shingle")
    occurrences = doc_occurrences.unionByName(window_shingles.select("shingle"))
    shingle_counts = materialize(occurrences.groupBy("shingle").count())
    prefixes = materialize(
        join_lookup(window_shingles, shingle_counts, ["shingle"], spread_by=["words"])
        .groupBy(F.col("words").alias("window"))
        .agg(F.min(F.struct("count", "shingle", "offset")).alias("rarest"))
        .select("window", "rarest.shingle", "rarest.offset")
    )

    # Keep only the words around each candidate, in case the prefix table is too large to broadcast.
    context_start = F.greatest(F.col("position") - window_words, F.lit(0))
    candidates = prefilter_by_hash(doc_shingles, prefixes, "shingle").select(
        "key.*",
        "shingle",
        "position",
        F.size("words").alias("n_words"),
        F.slice("words", context_start + 1, 2 * window_words).alias("context"),
    )
    start, stop = F.col("start"), F.col("stop")
    within_bounds = (start >= 0) & (stop <= F.col("n_words"))
    passage = F.array_join(
        F.slice("context", start - context_start + 1, F.size("window")), " "
    )
    is_match = lower_ascii(passage) == F.array_join("window", " ")
    return (
        join_lookup(
            candidates, prefixes, ["shingle"], spread_by=["row_hash", "position"]
        )
        .withColumn("start", F.col("position") - F.col("offset"))
        .withColumn("stop", start + F.size("window"))
        .filter(F.when(within_bounds, is_match))
        .select(*ROW_KEY, "window", "start", "stop")
    )


def _find_contaminated_spans(
    docs: DataFrame, items: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    """Return the `spans` and `item_ids` of each contaminated document, keyed by `ROW_KEY`."""
    if window_words < 1 or shingle_words < 1:
        raise ValueError("windows and shingles need at least one word")
    windows = materialize(_item_windows(items, window_words))
    matches = materialize(
        _find_window_occurrences(
            docs, windows, window_words, min(shingle_words, window_words)
        )
    )
    item_ids = F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias(
        "item_ids"
    )
    items_by_doc = join_lookup(matches, windows, ["window"], spread_by=ROW_KEY).groupBy(
        *ROW_KEY
    )
    return merge_spans(matches).join(items_by_doc.agg(item_ids), list(ROW_KEY))


def find_contamination(
    docs: DataFrame, items: DataFrame, window_words: int = 10, shingle_words: int = 3
) -> DataFrame:
    """Find benchmark contamination in each document.

    Returns `doc_id`, `n_words`, the contaminated word `spans`, their total length `n_hit`, and the
    matching `item_ids` sorted as strings.

    Text is split on non-alphanumeric ASCII characters, with A to Z lowercased. A word is
    contaminated if it is part of a match of `window_words` consecutive words of an item, or of an
    entire shorter item. `shingle_words` and ties in shingle frequency affect only performance.

    Null and empty texts have no words, in either input. An item with a null id still matches but
    is not listed. Duplicate items count once, and every document row gets a result regardless of
    its id. Long texts are not truncated and other columns are ignored. Empty `docs` produces no
    rows, and empty `items` produces no matches.
    """
    word_counts = docs.select(
        "doc_id",
        *row_key(),
        F.size(split_words("text", _WORD_PATTERN)).alias("n_words"),
    )
    contaminated = materialize(
        _find_contaminated_spans(docs, items, window_words, shingle_words)
    )
    joined = word_counts.join(contaminated, list(ROW_KEY), "left").withColumn(
        "spans", spans_or_empty("spans")
    )
    item_ids = F.coalesce("item_ids", F.array()).alias("item_ids")
    return joined.select(
        "doc_id",
        "n_words",
        "spans",
        total_span_length("spans").alias("n_hit"),
        item_ids,
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, window_words: int = 10, shingle_words: int = 3
) -> DataFrame:
    """Drop the documents in which `find_contamination` finds a match.

    Other columns pass through, except any named `spans` or sharing a name with a `ROW_KEY` column.
    """
    contaminated = materialize(
        _find_contaminated_spans(docs, items, window_words, shingle_words).drop(
            "item_ids"
        )
    )
    return attach(docs, contaminated).filter(F.col("spans").isNull()).drop("spans")
