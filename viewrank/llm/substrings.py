"""Deduplicate word windows across documents using super-k-mer partitioning.

Consecutive windows with the same minimizer form a super-k-mer. Each super-k-mer is shuffled to its
minimizer's bucket as a single string, where sorting groups identical windows (Deorowicz et al.,
"KMC 2: fast and resource-frugal k-mer counting", 2015).
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import ClassVar, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from viewrank.functions.columns import evaluate_once
from viewrank.llm.arrays import (
    iter_utf8_bytes,
    iter_chunk_slices,
    group_indices,
    find_run_boundaries,
    sliding_min,
)
from viewrank.llm.corpus import ROW_KEY, WORD_PATTERN, attach, split_words
from viewrank.llm.exchange import (
    MinimizerOrder,
    ShuffleBlock,
    find_duplicate_spans,
    estimate_buckets_and_sample,
)
from viewrank.llm.spans import total_span_length, span_gaps, spans_or_empty

_CHUNK_BYTES = 4 * 2**20
_WORD_AND_SPACE = WORD_PATTERN + r"\s*"


class TokenizedLines:
    """Word index over non-empty lines in which every word is followed by a space or newline."""

    def __init__(self, data: bytes):
        byte_values = np.frombuffer(data, np.uint8)
        word_ends = np.flatnonzero(
            (byte_values == ord(" ")) | (byte_values == ord("\n"))
        )
        self._data = data
        self._offsets = np.append(0, word_ends + 1)
        self.word_count = len(word_ends)
        self.first_words = np.append(
            0, np.flatnonzero(byte_values[word_ends] == ord("\n")) + 1
        )

    @staticmethod
    def line_of(text: bytes) -> bytes:
        """Normalize text to one newline-terminated line, or empty bytes if it has no words."""
        normalized = b" ".join(text.split())
        return normalized and normalized + b"\n"

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the line index and starting word index of each `size`-word window in a line."""
        line_ids = np.repeat(
            np.arange(len(self.first_words) - 1), np.diff(self.first_words)
        )
        starts = np.flatnonzero(
            np.arange(self.word_count) + size <= self.first_words[line_ids + 1]
        )
        return line_ids[starts], starts

    def texts(self, starts: np.ndarray, stops: np.ndarray) -> Iterator[bytes]:
        """Iterate over the text of each word range."""
        byte_starts = self._offsets[starts]
        byte_stops = self._offsets[stops] - 1
        data = self._data
        return (
            data[start:stop]
            for start, stop in zip(byte_starts.data, byte_stops.data, strict=True)
        )

    def hashes(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Hash each word range."""
        digests = map(xxh3_64_intdigest, self.texts(starts, stops))
        return np.fromiter(digests, np.uint64, len(starts))

    def gram_hashes(self, size: int) -> np.ndarray:
        """Hash every n-gram of `size` words."""
        starts = np.arange(self.word_count - size + 1)
        return self.hashes(starts, starts + size)

    def seen_earlier(
        self, starts: np.ndarray, stops: np.ndarray, doc_ids: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the word ranges that duplicate a range with a lower document ID.

        Ranges are sorted by hash to rule out unique ones. The rest are sorted by their bytes.
        """
        hashes = self.hashes(starts, stops)
        order = np.argsort(hashes)
        first, last = find_run_boundaries(hashes[order])
        candidates = order[np.repeat(last > first, last - first + 1)]
        texts = pa.array(
            self.texts(starts[candidates], stops[candidates]),
            pa.large_binary(),
            size=len(candidates),
        )
        group_ids = pc.rank(texts, tiebreaker="dense").to_numpy()
        min_doc_ids = np.full(len(candidates) + 1, np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, group_ids, doc_ids[candidates])
        is_duplicate = np.zeros(len(starts), bool)
        is_duplicate[candidates] = doc_ids[candidates] > min_doc_ids[group_ids]
        return is_duplicate


def _unpack_blocks(blocks: list[ShuffleBlock]) -> tuple[np.ndarray, TokenizedLines]:
    metadata = np.hstack([block.numbers for block in blocks])
    return metadata, TokenizedLines(b"".join(block.text for block in blocks))


@dataclass(frozen=True)
class SuperKmers:
    """Map and reduce sides of the super-k-mer shuffle.

    A block holds one line of text, a row key and a start offset for each super-k-mer.
    """

    fields: ClassVar[int] = 3
    window_words: int
    minimiser_words: int
    buckets: int
    order: MinimizerOrder

    def pack(self, batches: Iterator[pa.RecordBatch]) -> Iterator[ShuffleBlock]:
        """Split a partition's documents into super-k-mers and assign them to buckets."""
        for batch in batches:
            for chunk_slice in iter_chunk_slices(batch["text"], _CHUNK_BYTES):
                yield from self._pack_chunk(batch[chunk_slice])

    def _pack_chunk(self, docs: pa.RecordBatch) -> Iterator[ShuffleBlock]:
        keys = np.stack([docs[name].to_numpy() for name in ROW_KEY])
        keys, unique_indices = np.unique(keys, axis=1, return_index=True)
        texts = [
            TokenizedLines.line_of(text)
            for text in iter_utf8_bytes(docs["text"].take(unique_indices))
        ]
        keys = keys[:, list(map(bool, texts))]
        lines = TokenizedLines(b"".join(texts))
        return self._address(keys, np.zeros(keys.shape[1], np.int64), lines)

    def refined(self, blocks: list[ShuffleBlock]) -> Self:
        """Return a copy with whole-window minimizers, so only equal windows must share a bucket."""
        return replace(self, minimiser_words=self.window_words)

    def repack(self, blocks: list[ShuffleBlock]) -> Iterator[ShuffleBlock]:
        """Split and repartition the super-k-mers in `blocks` using this strategy's minimizers."""
        metadata, lines = _unpack_blocks(blocks)
        return self._address(metadata[:-1], metadata[-1], lines)

    def _address(
        self, keys: np.ndarray, offsets: np.ndarray, lines: TokenizedLines
    ) -> Iterator[ShuffleBlock]:
        """Yield shuffle blocks for lines starting at word `offsets` in the rows given by `keys`."""
        ranks = self.order.ranks(lines.gram_hashes(self.minimiser_words))
        line_ids, window_starts = lines.windows(self.window_words)
        minimizers = sliding_min(ranks, self.window_words - self.minimiser_words + 1)[
            window_starts
        ]
        first, last = find_run_boundaries(line_ids, minimizers)
        line_ids = line_ids[first]
        starts = window_starts[first]
        stops = window_starts[last] + self.window_words
        doc_starts = lines.first_words[line_ids] - offsets[line_ids]
        spans = np.vstack([keys[:, line_ids], starts - doc_starts, stops - doc_starts])

        # Deduplicate map-side so a passage shared by many documents is shuffled once per chunk.
        is_duplicate = lines.seen_earlier(starts, stops, spans[0])
        if is_duplicate.any():
            run_first, run_last = find_run_boundaries(line_ids, is_duplicate)
            merged_spans = np.vstack([spans[:-1, run_first], spans[-1, run_last]])
            yield ShuffleBlock(
                int(keys[1, 0] % self.buckets), merged_spans[:, is_duplicate[run_first]]
            )
        shuffle_indices = np.flatnonzero(~is_duplicate)
        for bucket, indices in group_indices(
            minimizers[first[shuffle_indices]] % self.buckets
        ):
            kmer_indices = shuffle_indices[indices]
            text = b"\n".join(
                [*lines.texts(starts[kmer_indices], stops[kmer_indices]), b""]
            )
            yield ShuffleBlock(bucket, spans[:-1, kmer_indices], text)

    def search(self, blocks: list[ShuffleBlock]) -> np.ndarray:
        """Return the spans of a bucket's windows that also occur in a document with a lower ID."""
        (doc_ids, row_hashes, offsets), lines = _unpack_blocks(blocks)
        line_ids, window_starts = lines.windows(self.window_words)
        is_duplicate = lines.seen_earlier(
            window_starts, window_starts + self.window_words, doc_ids[line_ids]
        )
        line_ids = line_ids[is_duplicate]
        window_starts = window_starts[is_duplicate]

        starts = window_starts - lines.first_words[line_ids] + offsets[line_ids]
        first, last = find_run_boundaries(
            line_ids, window_starts - np.arange(len(window_starts))
        )
        span_lines = line_ids[first]
        return np.stack(
            [
                doc_ids[span_lines],
                row_hashes[span_lines],
                starts[first],
                starts[last] + self.window_words,
            ]
        )


def remove_repeated_windows(
    docs: DataFrame, window_words: int = 13, minimiser_words: int = 3
) -> DataFrame:
    """Remove word windows from `text` that also occur in a document with a lower `doc_id`.

    Words are split on ASCII whitespace and compared exactly. Each removed word also loses its
    trailing whitespace, and texts without duplicates are unchanged. Every row is returned with the
    removed word `spans` and their total length, `n_removed`. `minimiser_words` affects only
    performance: longer minimizers reduce skew on large corpora but produce shorter super-k-mers.

    Null texts and texts shorter than a window are unchanged. Rows with the same ID are not
    deduplicated against each other, so duplicate rows get identical results. Rows with null IDs
    are excluded from matching. Long texts are not truncated, and empty input produces empty output.
    Other columns pass through unless their names collide with `words`, an output column or a
    `ROW_KEY` column.
    """
    if window_words < 1 or minimiser_words < 1:
        raise ValueError("windows and minimisers need at least one word")
    minimiser_words = min(minimiser_words, window_words)
    docs_with_id = docs.filter(F.col("doc_id").isNotNull())
    num_buckets, excerpts = estimate_buckets_and_sample(docs_with_id)
    sample = TokenizedLines(b"".join(map(TokenizedLines.line_of, excerpts)))
    order = MinimizerOrder([sample.gram_hashes(minimiser_words)])
    strategy = SuperKmers(window_words, minimiser_words, num_buckets, order)
    docs_with_spans = attach(docs, find_duplicate_spans(docs_with_id, strategy))

    has_duplicates = F.col("spans").isNotNull()
    words = F.col("words")
    retained_words = F.transform(
        span_gaps("spans", F.size(words)),
        lambda gap: F.slice(words, gap["first"], gap["size"]),
    )
    return (
        docs_with_spans.withColumn(
            "words",
            evaluate_once(F.when(has_duplicates, split_words("text", _WORD_AND_SPACE))),
        )
        .withColumn(
            "text",
            F.coalesce(
                F.when(has_duplicates, F.array_join(F.flatten(retained_words), "")),
                "text",
            ),
        )
        .withColumn("spans", spans_or_empty("spans"))
        .withColumn("n_removed", total_span_length("spans"))
        .drop("words")
    )
