"""Identify languages by nearest character n-gram TF-IDF centroid, with several centroids per language."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewrank.llm.arrays import iter_chunk_slices, iter_run_slices, find_run_boundaries
from viewrank.llm.corpus import null_to_empty
from viewrank.operators.ranks import top_n

UNDETERMINED = "und"
# Every task holds all centroids in memory, so the number of languages is limited.
MAX_LANGUAGES = 512
# Reject texts below this fraction of the 2nd-percentile cosine similarity of a language's examples.
REJECTION_MARGIN = 0.7

_HASH_BITS = 15
_DIMENSIONS = 1 << _HASH_BITS
_MAX_NGRAM_LENGTH = 3
_KMEANS_ITERATIONS = 8
_CHUNK_BYTES = 2**18
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class Vectors:
    """`count` sparse vectors in COO format, sorted by row. A text without letters has no entries."""

    count: int
    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def of_grams(cls, texts: pa.Array) -> "Vectors":
        """Count the hashed character n-grams of lowercased texts, treating non-letters as spaces."""
        lowered = pc.utf8_lower(texts)
        padded = "".join(f" {text} " for text in lowered.to_pylist())
        code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
        row_offsets = np.arange(len(texts), dtype=np.uint32) << _HASH_BITS
        row_offsets = np.repeat(row_offsets, pc.utf8_length(lowered).to_numpy() + 2)

        letter_lookup = np.bincount(code_points) > 0
        letter_lookup[letter_lookup] = [
            chr(code_point).isalpha() for code_point in np.flatnonzero(letter_lookup)
        ]
        is_letter = letter_lookup[code_points]
        code_points = np.where(is_letter, code_points, np.uint32(ord(" ")))

        hashes = np.ones_like(code_points)
        is_valid = is_letter
        entries = []
        for offset in range(_MAX_NGRAM_LENGTH):
            size = len(code_points) - offset
            hashes = (
                hashes[:size] ^ hashes[:size] >> 13 ^ code_points[offset:]
            ) * _HASH_MULTIPLIER
            if offset:
                # An n-gram stays within one word and its surrounding spaces, so it never spans texts.
                prev_is_letter = is_letter[offset - 1 : -1]
                is_valid = (
                    prev_is_letter | is_letter[1:]
                    if offset == 1
                    else is_valid[:size] & prev_is_letter
                )
            entries.append((row_offsets[:size] | hashes >> 32 - _HASH_BITS)[is_valid])
        sorted_entries = np.sort(np.concatenate(entries))
        first, last = find_run_boundaries(sorted_entries)
        return cls(
            len(texts), *np.divmod(sorted_entries[first], _DIMENSIONS), last - first + 1
        )

    def weighted(self, idf: np.ndarray) -> "Vectors":
        """Convert counts to L2-normalized TF-IDF vectors."""
        values = (1 + np.log(self.values, dtype=np.float32)) * idf[self.features]
        values /= np.sqrt(np.bincount(self.rows, values**2, self.count))[self.rows]
        return Vectors(self.count, self.rows, self.features, values)

    def cosines(self, centroids: np.ndarray) -> np.ndarray:
        """Return each vector's dot product with each column of `centroids`."""
        products = np.zeros((self.count, centroids.shape[1]))
        for entries in iter_run_slices(self.rows):
            centroid_weights = centroids.take(self.features[entries], axis=0)
            products[self.rows[entries.start]] = self.values[entries] @ centroid_weights
        return products

    def sums(self, groups: np.ndarray, num_groups: int) -> np.ndarray:
        """Sum the vectors by group, returning one column per group."""
        flat_indices = self.features * num_groups + groups[self.rows]
        return np.bincount(flat_indices, self.values, _DIMENSIONS * num_groups).reshape(
            -1, num_groups
        )


def _count_ngrams(texts: pa.Array) -> Iterator[Vectors]:
    return (
        Vectors.of_grams(texts[rows]) for rows in iter_chunk_slices(texts, _CHUNK_BYTES)
    )


def _fit_spherical_kmeans(
    chunks: list[Vectors], num_clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return unit centroids as columns, and each vector's cosine similarity to its nearest centroid.

    Clusters are initialized deterministically from quantiles of similarity to the mean.
    """
    chunk_ends = np.cumsum([chunk.count for chunk in chunks])

    def update_centroids(assignments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        assigned_chunks = zip(chunks, np.split(assignments, chunk_ends), strict=False)
        sums = sum(
            chunk.sums(cluster_ids, num_clusters)
            for chunk, cluster_ids in assigned_chunks
        )
        norms = np.linalg.norm(sums, axis=0)
        centroids = np.ascontiguousarray(
            sums[:, norms > 0] / norms[norms > 0], np.float32
        )
        return centroids, np.vstack([chunk.cosines(centroids) for chunk in chunks])

    centroids, cosines = update_centroids(np.zeros(chunk_ends[-1], np.int64))
    assignments = (
        cosines[:, 0].argsort(kind="stable").argsort() * num_clusters // chunk_ends[-1]
    )
    for _ in range(_KMEANS_ITERATIONS):
        centroids, cosines = update_centroids(assignments)
        assignments = cosines.argmax(axis=1)
    return centroids, cosines.max(axis=1)


@dataclass(frozen=True)
class LanguageModel:
    """Unit `centroids` as columns, each with its language and minimum accepted cosine similarity."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: np.ndarray
    floors: np.ndarray

    def classify(self, vectors: Vectors) -> pa.StructArray:
        """Return the `nearest` language, `score` and `rejected` flag for each count vector."""
        cosines = vectors.weighted(self.idf).cosines(self.centroids)
        # Append a fallback column, selected only for texts without letters or an empty model.
        is_blank = np.bincount(vectors.rows, minlength=vectors.count) == 0
        best = np.column_stack([cosines, np.where(is_blank, 1, -1)]).argmax(axis=1)
        scores = cosines.max(axis=1, initial=0).clip(0, 1).round(5)
        nearest = np.append(self.languages, UNDETERMINED)[best]
        columns = [nearest, scores, scores < np.append(self.floors, np.inf)[best]]
        return pa.StructArray.from_arrays(columns, ["nearest", "score", "rejected"])


def _sanitize_text(text_col: str) -> Column:
    return F.make_valid_utf8(null_to_empty(text_col)).alias(text_col)


def _compute_idf(texts: DataFrame, num_docs: int) -> np.ndarray:
    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(_DIMENSIONS, np.int64)
        for batch in batches:
            for vectors in _count_ngrams(batch["text"]):
                doc_counts += np.bincount(vectors.features, minlength=_DIMENSIONS)
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_counts), "docs": doc_counts[doc_counts > 0]}
        )

    counts = (
        texts.mapInArrow(count_doc_frequencies, "feature long, docs long")
        .groupBy("feature")
        .sum("docs")
    )
    frequencies = np.zeros(_DIMENSIONS)
    for feature, doc_count in counts.collect():
        frequencies[feature] = doc_count
    return (1 + np.log((1 + num_docs) / (1 + frequencies))).astype(np.float32)


def fit_language_model(
    docs: DataFrame, num_clusters: int = 4, examples_per_language: int = 1000
) -> LanguageModel:
    """Fit a model on the rows with a non-null `lang` and at least one letter in `text`.

    Document frequencies use all such rows. Each language's centroids are fitted on at most
    `examples_per_language` distinct texts, sampled by hash so that row order does not matter.
    """
    labeled = docs.select("doc_id", "lang", _sanitize_text("text")).filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    lang_counts = dict(
        labeled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    idf = _compute_idf(labeled.select("text"), sum(lang_counts.values()))

    # Downsample each language to a few times `examples_per_language` to avoid shuffling most texts.
    strides = [
        max(1, count // (2 * examples_per_language)) for count in lang_counts.values()
    ]
    stride = F.map_from_arrays(
        F.lit([*lang_counts]).cast("array<string>"), F.lit(strides)
    )[F.col("lang")]
    sampled = labeled.filter(F.pmod(F.xxhash64("doc_id", "text"), stride) == 0)
    deduplicated = sampled.select("lang", "text").distinct()
    examples = top_n(
        deduplicated, ["lang"], [F.xxhash64("text"), "text"], examples_per_language
    )

    def fit_centroids(group: pa.Table) -> pa.Table:
        texts = group.sort_by("rank")["text"].combine_chunks()
        chunks = [chunk.weighted(idf) for chunk in _count_ngrams(texts)]
        centroids, cosines = _fit_spherical_kmeans(chunks, num_clusters)
        threshold = REJECTION_MARGIN * np.quantile(cosines, 0.02)
        num_centroids = centroids.shape[1]
        languages = [group["lang"][0]] * num_centroids
        centroid_bytes = [centroid.tobytes() for centroid in centroids.T]
        return pa.table(
            {
                "lang": languages,
                "floor": [threshold] * num_centroids,
                "centroid": centroid_bytes,
            }
        )

    schema = "lang string, floor double, centroid binary"
    rows = sorted(
        examples.groupBy("lang").applyInArrow(fit_centroids, schema).collect()
    )
    centroids = np.frombuffer(b"".join(row.centroid for row in rows), np.float32)
    return LanguageModel(
        idf,
        np.ascontiguousarray(centroids.reshape(-1, _DIMENSIONS).T),
        np.array([row.lang for row in rows], object),
        np.array([row.floor for row in rows]),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's `doc_id`, `nearest` language, cosine `score`, `rejected` flag and `language`.

    A text much further from its nearest centroid than that language's training examples is
    rejected, and its `language` is `UNDETERMINED`. Ties are broken alphabetically by language.

    Null texts and texts without letters are nearest to `UNDETERMINED` with score 0, as are all
    texts if the model is empty. Prediction uses only the text, without truncation. Every row gets
    a result regardless of its id. Other columns are ignored, and empty input produces no rows.
    """

    @F.arrow_udf("nearest string, score double, rejected boolean")
    def classify(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [model.classify(vectors) for vectors in _count_ngrams(texts)]
        )

    predictions = docs.select(
        "doc_id", classify(_sanitize_text("text")).alias("verdict")
    )
    language = F.when(F.col("rejected"), UNDETERMINED).otherwise(F.col("nearest"))
    return predictions.select("doc_id", "verdict.*").withColumn("language", language)
