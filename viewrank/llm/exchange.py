"""The shuffle shared by both passage deduplication methods.

Text windows are bucketed by their minimizer, the lowest-ranked n-gram they contain. Identical
windows therefore land in the same bucket, as do most adjacent windows. Each task packs its data
for a bucket into one compressed block.

A large corpus has phrases that are too rare to appear in a sample but still cause bucket skew. A
skewed bucket is never fully loaded. It is read in chunks and repartitioned by different minimizers.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import ClassVar, Protocol, Self

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewrank.llm.corpus import ROW_KEY, row_key
from viewrank.llm.spans import merge_spans
from viewrank.sources.scratch import materialize, materialize_and_release

# Target amount of input text per bucket. A task holds one bucket in memory at a time.
BYTES_PER_BUCKET = 4 * 2**20
# A bucket is skewed if its blocks hold more text than this. With overlaps, about 12 MiB is typical.
MAX_LOAD_BYTES = 32 * 2**20
# Size of the load-balancing sample. It affects bucket assignment, never the results.
EXCERPTS, EXCERPT_BYTES = 1024, 2048
# An n-gram is common if it occurs at least this many times in the sample.
COMMON_GRAM_MIN_COUNT = 4

_CELL_BITS = 20
_BATCH_BYTES = 2**20
_SPAN_COLUMNS = (*ROW_KEY, "start", "stop")
_SHUFFLE_BLOCK_SCHEMA = pa.schema(
    {"bucket": pa.int64(), "numbers": pa.binary(), "text": pa.binary()}
)
_SHUFFLE_BLOCK_DDL = "bucket long, numbers binary, text binary"


@dataclass(frozen=True)
class ShuffleBlock:
    """Packed `text` for a bucket. `numbers` has one row per field and one column per text segment.

    A block without text holds spans already resolved on the map side, as `ROW_KEY`, start and stop.
    """

    bucket: int
    numbers: np.ndarray
    text: bytes | None = None


class DedupMethod(Protocol):
    """The map and reduce sides of a duplicate search, whose blocks have `fields` rows of `numbers`."""

    fields: ClassVar[int]

    def pack(self, batches: Iterator[pa.RecordBatch]) -> Iterator[ShuffleBlock]:
        """Pack a task's batches of `ROW_KEY` and text into shuffle blocks."""

    def search(self, blocks: list[ShuffleBlock]) -> np.ndarray:
        """Find the duplicate spans in one bucket's blocks."""

    def refined(self, load: list[ShuffleBlock]) -> Self:
        """Return this method with minimizers that split a skewed bucket, given one chunk of it."""

    def repack(self, load: list[ShuffleBlock]) -> Iterator[ShuffleBlock]:
        """Repartition the windows in a chunk of blocks."""


class MinimizerOrder:
    """Ranks n-grams for minimizer selection: by hash, with common n-grams last.

    Otherwise, a phrase found in many documents would send all windows around it to one bucket. This
    way it is chosen only by windows of entirely common n-grams, whose copies are combined map-side.
    """

    def __init__(self, sampled_hashes: Iterable[np.ndarray]):
        sample = np.concatenate([np.empty(0, np.uint64), *sampled_hashes])
        hashes, counts = np.unique(sample, return_counts=True)
        self._is_common = np.zeros(1 << _CELL_BITS, np.uint8)
        self._is_common[self._cells(hashes[counts >= COMMON_GRAM_MIN_COUNT])] = 1

    @staticmethod
    def _cells(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 64 - _CELL_BITS).view(np.int64)

    def ranks(self, hashes: np.ndarray) -> np.ndarray:
        """Return a sort key for each n-gram hash."""
        return (
            self._is_common[self._cells(hashes)].astype(np.uint64) << 63 | hashes >> 1
        )


def estimate_buckets_and_sample(docs: DataFrame) -> tuple[int, list[bytes]]:
    """Return the required bucket count and a sample of at most `2 * EXCERPTS` text excerpts."""
    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shuffle_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    offsets = F.sequence(F.lit(1), F.octet_length("text") + 1, F.lit(EXCERPT_BYTES))
    excerpts = (
        docs.select("text", F.explode(offsets).alias("offset"))
        .sample(min(1.0, EXCERPTS * EXCERPT_BYTES / max(total_bytes, 1)), seed=0)
        .select(
            F.substring(F.col("text").cast("binary"), F.col("offset"), EXCERPT_BYTES)
        )
        .limit(2 * EXCERPTS)
    )
    num_buckets = max(shuffle_partitions, math.ceil(total_bytes / BYTES_PER_BUCKET))
    return num_buckets, [bytes(excerpt) for (excerpt,) in excerpts.collect()]


def _encode_blocks(blocks: Iterable[ShuffleBlock]) -> Iterator[pa.RecordBatch]:
    compress = zstandard.ZstdCompressor().compress
    rows = []
    buffered_bytes = 0
    for block in blocks:
        numbers = compress(block.numbers.astype("<i8").tobytes())
        text = None if block.text is None else compress(block.text)
        rows.append({"bucket": block.bucket, "numbers": numbers, "text": text})
        buffered_bytes += len(numbers) + len(text or b"")
        if buffered_bytes > _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _SHUFFLE_BLOCK_SCHEMA)
            rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _SHUFFLE_BLOCK_SCHEMA)


def _decode_blocks(
    batches: Iterable[pa.RecordBatch], num_fields: int
) -> Iterator[ShuffleBlock]:
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for row in batch.to_pylist():
            numbers = np.frombuffer(decompress(row["numbers"]), "<i8")
            if row["text"] is None:
                yield ShuffleBlock(
                    row["bucket"], numbers.reshape(len(_SPAN_COLUMNS), -1)
                )
            else:
                yield ShuffleBlock(
                    row["bucket"],
                    numbers.reshape(num_fields, -1),
                    decompress(row["text"]),
                )


def process_bucket(
    method: DedupMethod, blocks: Iterable[ShuffleBlock], max_bytes: float
) -> Iterator[ShuffleBlock]:
    """Yield a bucket's duplicate spans, or repartition its windows if its text exceeds `max_bytes`."""
    buffer = []
    buffered_bytes = 0
    refined_method = None
    for block in blocks:
        if block.text is None:
            yield block
            continue
        buffer.append(block)
        buffered_bytes += len(block.text)
        if buffered_bytes > max_bytes:
            refined_method = refined_method or method.refined(buffer)
            yield from refined_method.repack(buffer)
            buffer, buffered_bytes = [], 0
    if buffer and refined_method:
        yield from refined_method.repack(buffer)
    elif buffer:
        yield ShuffleBlock(buffer[0].bucket, method.search(buffer))


def find_duplicate_spans(docs: DataFrame, method: DedupMethod) -> DataFrame:
    """Find duplicate `spans` on the map and reduce sides, merge them per `ROW_KEY` and materialize."""
    max_bytes = MAX_LOAD_BYTES

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _encode_blocks(method.pack(batches))

    def search_or_repartition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from _encode_blocks(
            process_bucket(method, _decode_blocks(batches, method.fields), max_bytes)
        )

    def emit_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for span_block in process_bucket(
            method, _decode_blocks(batches, method.fields), math.inf
        ):
            yield pa.record_batch(list(span_block.numbers), names=_SPAN_COLUMNS)

    packed = docs.select(*row_key(), "text").mapInArrow(
        pack_partition, _SHUFFLE_BLOCK_DDL
    )
    # A retried task may choose different minimizers. Materialize the output to fix one choice.
    first_pass = materialize(
        packed.groupBy("bucket").applyInArrow(search_or_repartition, _SHUFFLE_BLOCK_DDL)
    )
    schema = ", ".join(f"{name} long" for name in _SPAN_COLUMNS)
    return materialize_and_release(
        first_pass,
        merge_spans(first_pass.groupBy("bucket").applyInArrow(emit_spans, schema)),
    )
