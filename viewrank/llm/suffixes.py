"""Remove repeated byte strings using a distributed merge sort of a sparse suffix array.

Map tasks sort suffixes into runs, range-partition the runs at splitters and shuffle them
front-coded. Each range merges its runs with a loser tree, producing its part of the suffix array
and the longest common prefix (LCP) lengths (Bingmann, Sanders and Schimek,
"Communication-efficient string sorting", 2020).

Only suffixes that start at a window's minimizer are sorted. This misses no duplicates, because
identical windows have their minimizers at the same offset. Each suffix is truncated at the end of
its last window and stores its left context back to the start of its first window. Two suffixes
match if their common left context and common prefix together span at least one window.
"""

import math
from bisect import bisect
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import batched, chain
from operator import attrgetter
from typing import ClassVar, NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from viewrank.functions.columns import evaluate_once
from viewrank.llm.arrays import iter_utf8_bytes, find_run_boundaries, sliding_min
from viewrank.llm.corpus import ROW_KEY, attach, null_to_empty
from viewrank.llm.exchange import (
    EXCERPTS,
    MinimizerOrder,
    ShuffleBlock,
    find_duplicate_spans,
    estimate_buckets_and_sample,
)
from viewrank.llm.spans import total_span_length, span_gaps, spans_or_empty
from viewrank.llm.string_merge import (
    MergeEntry,
    common_prefix_length,
    front_code,
    merge_runs,
)

_GRAM_BYTES = 32
_SUFFIXES_PER_RUN = 40_000
# Long texts are scanned in batches of this many windows. The low bits of an n-gram's rank hold its
# position within the batch.
_WINDOWS_PER_BATCH = 2**16
_POSITION_BITS = 20
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class Suffix(NamedTuple):
    """A suffix (`after`) at a position in a row, with its reversed left context (`before`)."""

    before: bytes
    row_id: int
    row_hash: int
    position: int
    after: bytes

    @property
    def text(self) -> bytes:
        """The left context and suffix in their original byte order."""
        return self.before[::-1] + self.after


# Two suffixes and the number of matching bytes before and after their start positions.
Match = tuple[Suffix, Suffix, int, int]


def gram_hashes(data: bytes, size: int) -> np.ndarray:
    """Compute a polynomial hash of every `size`-byte n-gram. `size` must be a power of two."""
    hashes = np.frombuffer(data, np.uint8).astype(np.uint64)
    width = 1
    while width < size:
        hashes = (
            hashes[:-width] * np.uint64(pow(_HASH_MULTIPLIER, width, 2**64))
            + hashes[width:]
        )
        width *= 2
    return hashes * np.uint64(_HASH_MULTIPLIER)


def find_matches(
    sorted_entries: Iterable[MergeEntry], gram_bytes: int, min_bytes: int
) -> Iterator[Match]:
    """Yield matches of at least `min_bytes` in a suffix array, including each suffix's longest.

    LCP intervals are merged small-to-large in descending LCP order, and each is kept sorted by left
    context. The best match is then an adjacent suffix, so a group of n suffixes needs O(n log n)
    comparisons instead of O(n^2).
    """
    stack: list[tuple[int, list[Suffix]]] = []
    merged: list[Suffix] = []
    for lcp, _, next_suffix in chain(sorted_entries, [(0, b"", None)]):
        while stack and stack[-1][0] >= lcp:
            after_len, interval = stack.pop()
            interval, merged = sorted((interval, merged), key=len)
            for suffix in interval:
                insert_idx = bisect(merged, suffix)
                for neighbor in merged[max(insert_idx - 1, 0) : insert_idx + 1]:
                    before_len = common_prefix_length(suffix.before, neighbor.before)
                    if before_len + after_len >= min_bytes:
                        yield suffix, neighbor, before_len, after_len
                merged.insert(insert_idx, suffix)
        if lcp >= gram_bytes:
            stack.append((lcp, merged))
        merged = [next_suffix]


def _matched_spans(matches: Iterable[Match]) -> np.ndarray:
    extents: dict[tuple[int, int, int], tuple[int, int]] = {}
    for *pair, before_len, after_len in matches:
        for suffix in pair:
            location = suffix.row_id, suffix.row_hash, suffix.position
            max_before, max_after = extents.get(location, (0, 0))
            extents[location] = max(max_before, before_len), max(max_after, after_len)
    spans = [
        (*key, pos - max_before, pos + max_after)
        for (*key, pos), (max_before, max_after) in extents.items()
    ]
    return np.array(spans, np.int64).reshape(-1, 4).T


def _find_contained_suffixes(matches: Iterable[Match]) -> Iterator[Suffix]:
    """Yield suffixes fully contained in another, except the last of those with identical bytes."""
    for *pair, before_len, after_len in matches:
        contained = [
            suffix
            for suffix in pair
            if (len(suffix.before), len(suffix.after)) == (before_len, after_len)
        ]
        if contained and pair[0] != pair[1]:
            yield min(contained)


def _encode_run(bucket: int, run: list[Suffix]) -> ShuffleBlock:
    metadata, segments = [], []
    for suffix, (lcp, tail) in zip(
        run, front_code(entry.after for entry in run), strict=True
    ):
        location = suffix.row_id, suffix.row_hash, suffix.position
        metadata.append((lcp, len(suffix.before), len(tail), *location))
        segments += suffix.before[::-1], tail
    return ShuffleBlock(bucket, np.array(metadata, np.int64).T, b"".join(segments))


def _decode_run(block: ShuffleBlock) -> Iterator[MergeEntry]:
    text, after, end = block.text, b"", 0
    for lcp, before_len, tail_len, *location in block.numbers.T.tolist():
        start = end
        tail_start = end + before_len
        end = end + before_len + tail_len
        after = after[:lcp] + text[tail_start:end]
        yield lcp, after, Suffix(text[start:tail_start][::-1], *location, after)


def _unpack_blocks(blocks: list[ShuffleBlock]) -> Iterator[Suffix]:
    return (suffix for block in blocks for _, _, suffix in _decode_run(block))


@dataclass(frozen=True)
class SuffixSort:
    """Map and reduce sides of the distributed suffix sort.

    Splitters have the same length as minimizers, so suffixes that can match always share a bucket.
    If the corpus needs more buckets than the sampled splitters provide, each range is further
    hash-partitioned into `lanes` sub-buckets.
    """

    fields: ClassVar[int] = 6
    min_bytes: int
    gram_bytes: int
    order: MinimizerOrder
    splitters: list[bytes]
    lanes: int

    @classmethod
    def plan(
        cls, min_bytes: int, num_buckets: int, excerpts: list[bytes]
    ) -> "SuffixSort":
        """Derive the minimizer order and evenly spaced splitters from a sample."""
        gram_bytes = min(_GRAM_BYTES, 1 << min_bytes.bit_length() - 1)
        order = MinimizerOrder(gram_hashes(excerpt, gram_bytes) for excerpt in excerpts)
        sample = b"".join(excerpts)
        grams = sorted(
            {
                sample[pos : pos + gram_bytes]
                for pos in range(0, len(sample), _GRAM_BYTES)
            }
        )
        stride = max(len(grams) // num_buckets, 16)
        splitters = grams[stride::stride]
        return cls(
            min_bytes,
            gram_bytes,
            order,
            splitters,
            math.ceil(num_buckets / (len(splitters) + 1)),
        )

    def _sample_suffixes(
        self, row_id: int, row_hash: int, text: bytes
    ) -> Iterator[Suffix]:
        for offset in range(0, len(text) - self.min_bytes + 1, _WINDOWS_PER_BATCH):
            chunk = text[offset : offset + _WINDOWS_PER_BATCH + self.min_bytes - 1]
            ranks = self.order.ranks(gram_hashes(chunk, self.gram_bytes))
            ranks = ranks >> _POSITION_BITS << _POSITION_BITS | np.arange(
                len(ranks), dtype=np.uint64
            )
            minimizers = sliding_min(ranks, self.min_bytes - self.gram_bytes + 1)
            first, last = find_run_boundaries(minimizers)
            positions = minimizers[first] % (1 << _POSITION_BITS)
            for start, pos, end in zip(
                first.data, positions.data, last.data, strict=True
            ):
                before = chunk[start:pos][::-1]
                after = chunk[pos : end + self.min_bytes]
                yield Suffix(before, row_id, row_hash, offset + pos, after)

    def _bucket(self, suffix: Suffix) -> int:
        gram = suffix.after[: self.gram_bytes]
        return (
            bisect(self.splitters, gram) * self.lanes
            + xxh3_64_intdigest(gram) % self.lanes
        )

    def _pack_run(self, suffixes: Iterable[Suffix]) -> Iterator[ShuffleBlock]:
        run = sorted(suffixes, key=attrgetter("after"))
        front_coded = zip(front_code(suffix.after for suffix in run), run, strict=True)
        entries = ((lcp, suffix.after, suffix) for (lcp, _), suffix in front_coded)
        matches = list(find_matches(entries, self.gram_bytes, self.min_bytes))
        if matches:
            spans = _matched_spans(matches)
            yield ShuffleBlock(
                int(spans[1].sum() % ((len(self.splitters) + 1) * self.lanes)), spans
            )

        # Deduplicate map-side so a passage shared by many documents is shuffled once per run.
        processed = set(_find_contained_suffixes(matches))
        suffixes_by_bucket = defaultdict(list)
        for suffix in run:
            if suffix not in processed:
                processed.add(suffix)
                suffixes_by_bucket[self._bucket(suffix)].append(suffix)
        for bucket, bucket_suffixes in suffixes_by_bucket.items():
            yield _encode_run(bucket, bucket_suffixes)

    def pack(self, batches: Iterator[pa.RecordBatch]) -> Iterator[ShuffleBlock]:
        """Sort a partition's suffixes into runs and split them into front-coded shuffle blocks."""

        def iter_suffixes() -> Iterator[Suffix]:
            for batch in batches:
                keys = (batch[name].to_pylist() for name in ROW_KEY)
                for row in zip(*keys, iter_utf8_bytes(batch["text"]), strict=True):
                    yield from self._sample_suffixes(*row)

        for run in batched(iter_suffixes(), _SUFFIXES_PER_RUN):
            yield from self._pack_run(run)

    def refined(self, blocks: list[ShuffleBlock]) -> Self:
        """Return a copy that ranks a skewed bucket's frequent n-grams last.

        The surrounding n-grams then become the minimizers and determine the bucket.
        """
        texts = [suffix.text for suffix in _unpack_blocks(blocks)]
        sample = texts[:: len(texts) // EXCERPTS + 1]
        return replace(
            self,
            order=MinimizerOrder(gram_hashes(text, self.gram_bytes) for text in sample),
        )

    def repack(self, blocks: list[ShuffleBlock]) -> Iterator[ShuffleBlock]:
        """Resample and repartition the suffixes in `blocks` using this strategy's minimizers."""
        suffixes = (
            new._replace(position=old.position - len(old.before) + new.position)
            for old in _unpack_blocks(blocks)
            for new in self._sample_suffixes(old.row_id, old.row_hash, old.text)
        )
        for run in batched(suffixes, _SUFFIXES_PER_RUN):
            yield from self._pack_run(run)

    def search(self, blocks: list[ShuffleBlock]) -> np.ndarray:
        """Merge the runs of one range and return the spans covered by its matches."""
        sorted_entries = merge_runs([_decode_run(block) for block in blocks])
        return _matched_spans(
            find_matches(sorted_entries, self.gram_bytes, self.min_bytes)
        )


def remove_repeated_strings(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Remove every substring of at least `min_bytes` bytes that occurs more than once.

    Texts are compared as UTF-8 bytes. All occurrences are removed, including those that overlap or
    fall within one document. Matches never cross document boundaries. Every row is returned with
    the removed byte `spans`, their total length `n_removed` and the remaining bytes in `kept`,
    which is binary because a span may split a multi-byte character.

    Null texts are treated as empty. IDs do not affect matching and may be null or non-unique.
    Duplicate rows match each other. Long texts are not truncated, and empty input produces empty
    output. Other columns pass through unless their names collide with an output column or a
    `ROW_KEY` column.
    """
    max_window_bytes = (1 << _POSITION_BITS) - _WINDOWS_PER_BATCH
    if not 1 <= min_bytes <= max_window_bytes:
        raise ValueError(f"min_bytes must be from 1 to {max_window_bytes}")
    strategy = SuffixSort.plan(min_bytes, *estimate_buckets_and_sample(docs))
    docs_with_spans = attach(docs, find_duplicate_spans(docs, strategy))

    # array_join only accepts strings. Casting between string and binary preserves the bytes.
    text_bytes = F.col("kept")
    retained_segments = F.transform(
        span_gaps("spans", F.length(text_bytes)),
        lambda gap: F.substring(text_bytes, gap["first"], gap["size"]).cast("string"),
    )
    return (
        docs_with_spans.withColumn("spans", spans_or_empty("spans"))
        .withColumn("n_removed", total_span_length("spans"))
        .withColumn("kept", evaluate_once(null_to_empty("text").cast("binary")))
        .withColumn("kept", F.array_join(retained_segments, "").cast("binary"))
    )
