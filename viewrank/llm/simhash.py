"""Near-duplicate detection using SimHash fingerprints and Golay-code blocking keys."""

from collections.abc import Iterable, Iterator
from itertools import batched, combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from viewrank.functions.columns import nulls_last_key
from viewrank.llm import golay
from viewrank.llm.arrays import iter_utf8_bytes
from viewrank.operators.graphs import connected_components
from viewrank.operators.joins import join_lookup
from viewrank.sources.scratch import materialize, release

SEED = 42
# Hot keys are detected by sampling. This is the expected sample count at `hot_key_threshold`.
_HOT_KEY_SAMPLE_COUNT = 16
_SHINGLES_PER_BATCH = 2**15
_FINGERPRINTS_PER_BATCH = 1024
_LINKS_PER_BATCH = 10_000


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a signed 64-bit SimHash by bitwise majority vote over XXH64 shingle hashes."""
    words = text.lower().split()
    shifted = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def simhash(text_col: str, shingle_words: int) -> Column:
    """Return the SimHash fingerprint of a text column."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text, shingle_words) for text in iter_utf8_bytes(texts)],
            pa.int64(),
        )

    return fingerprints(text_col)


def _explode_blocking_keys(fingerprints_df: DataFrame) -> DataFrame:
    def generate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            for start in range(0, len(values), _FINGERPRINTS_PER_BATCH):
                keys, fingerprints = golay.generate_blocking_keys(
                    values[start : start + _FINGERPRINTS_PER_BATCH]
                )
                yield pa.record_batch({"key": keys, "fingerprint": fingerprints})

    return fingerprints_df.mapInArrow(generate_keys, "key long, fingerprint long")


def _find_close_pairs(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[tuple[int, int]]:
    """Yield fingerprint pairs that share a blocking key and are within `max_distance` bits.

    Input must be sorted by key. Each pair is emitted only under its canonical key.
    """
    keys = values = np.empty(0, np.int64)
    for batch in batches:
        carryover_mask = keys == keys[-1:]
        keys = np.append(keys[carryover_mask], batch["key"].to_numpy())
        values = np.append(values[carryover_mask], batch["fingerprint"].to_numpy())
        indices = np.arange(carryover_mask.sum(), len(keys))
        lag = 0
        index_pairs = [np.empty((2, 0), np.int64)]
        while len(indices):
            lag += 1
            indices = indices[(indices >= lag) & (keys[indices] == keys[indices - lag])]
            distances = np.bitwise_count(
                (values[indices] ^ values[indices - lag]).view(np.uint64)
            )
            match_indices = indices[distances <= max_distance]
            index_pairs.append(np.stack([match_indices, match_indices - lag]))
        right, left = np.hstack(index_pairs)
        is_canonical = (
            golay.canonical_pair_keys(values[right], values[left]) == keys[right]
        )
        yield from zip(
            values[left[is_canonical]].tolist(),
            values[right[is_canonical]].tolist(),
            strict=True,
        )


def _to_star_edges(pairs: Iterable[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Use union-find to reduce pairs to one edge per non-root node, preserving connectivity."""
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.get(node, node)) != node:
            parents[node] = parents.get(parent, parent)
            node = parents[node]
        return node

    for pair in pairs:
        min_root, max_root = sorted(map(find_root, pair))
        if min_root != max_root:
            parents[max_root] = min_root
    return ((find_root(node), node) for node in parents)


def _build_verified_edges(keyed_df: DataFrame, max_distance: int) -> DataFrame:
    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for edges in batched(
            _to_star_edges(_find_close_pairs(batches, max_distance)), _LINKS_PER_BATCH
        ):
            sources, targets = np.array(edges, np.int64).T
            yield pa.record_batch({"source": sources, "target": targets})

    sorted_df = keyed_df.repartition("key").sortWithinPartitions("key")
    return sorted_df.mapInArrow(verify_candidates, "source long, target long")


def _build_midpoint_edges(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Build edges for dense clusters at a fixed cost per fingerprint, without pairwise comparison.

    Any two fingerprints within `max_distance` share a midpoint in Hamming space. Every fingerprint
    within ceil(max_distance / 2) bits of a midpoint is within `max_distance` of any fingerprint
    within floor(max_distance / 2) bits of that midpoint.
    """
    inner_radius = max_distance // 2
    flip_counts = range(max_distance - inner_radius + 1)
    bit_positions = (
        bits for count in flip_counts for bits in combinations(range(64), count)
    )
    flip_masks = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_positions], np.uint64
    ).view(np.int64)
    midpoints_df = fingerprints_df.withColumn(
        "flip", F.explode(F.lit(flip_masks))
    ).withColumn("midpoint", F.col("fingerprint").bitwiseXOR(F.col("flip")))
    representative = F.min(
        F.when(F.bit_count("flip") <= inner_radius, F.col("fingerprint"))
    )
    edges_df = midpoints_df.select(
        representative.over(Window.partitionBy("midpoint")).alias("source"),
        F.col("fingerprint").alias("target"),
    )
    return edges_df.filter(F.col("source") != F.col("target")).distinct()


def group_fingerprints(
    df: DataFrame, max_distance: int = 4, hot_key_threshold: int = 1024
) -> DataFrame:
    """Add a `component` column identifying the connected component of each `fingerprint`.

    Fingerprints are deduplicated, then connected if they are within `max_distance` bits. Hot keys,
    shared by roughly `hot_key_threshold` or more distinct fingerprints, skip pairwise comparison
    and use midpoint edges instead. Both paths are exact, so the hot-key estimate affects only
    performance.
    """
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {golay.MAX_DISTANCE}")
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct_df = materialize(df.select("fingerprint").distinct())

    sample_modulus = max(1, hot_key_threshold // _HOT_KEY_SAMPLE_COUNT)
    sample_df = distinct_df.filter(
        F.pmod(F.xxhash64("fingerprint"), F.lit(sample_modulus)) == 0
    )
    key_counts_df = _explode_blocking_keys(sample_df).groupBy("key").count()
    hot_keys_df = materialize(
        key_counts_df.filter(
            F.col("count") * sample_modulus >= hot_key_threshold
        ).select("key")
    )

    # Blocking keys are far larger than the input, so increase parallelism before exploding.
    keyed_df = _explode_blocking_keys(
        distinct_df.repartition(num_partitions, "fingerprint")
    )
    sparse_df, dense_df = (
        join_lookup(keyed_df, hot_keys_df, ["key"], how, spread_by=["fingerprint"])
        for how in ("left_anti", "left_semi")
    )
    edges_df = _build_verified_edges(sparse_df, max_distance)
    if not hot_keys_df.isEmpty():
        hot_fingerprints_df = (
            dense_df.select("fingerprint")
            .repartition(num_partitions, "fingerprint")
            .distinct()
        )
        edges_df = edges_df.unionByName(
            _build_midpoint_edges(hot_fingerprints_df, max_distance)
        )
    components_df = connected_components(edges_df).withColumnRenamed(
        "node", "fingerprint"
    )
    release(distinct_df, hot_keys_df)

    spread_by = df.columns
    labeled_df = join_lookup(
        df, components_df, ["fingerprint"], "left", spread_by=spread_by
    )
    return labeled_df.withColumn("component", F.coalesce("component", "fingerprint"))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's `doc_id`, 64-bit `fingerprint` and `component_id` (its group's lowest ID).

    Text is split on ASCII whitespace and only A-Z is lowercased. A text shorter than
    `shingle_words` forms a single shingle. Fingerprints within a Hamming distance of
    `max_distance` are grouped transitively.

    Null and blank texts have fingerprint 0 and are grouped normally. Tied bit votes resolve to 0.
    Duplicate rows each produce an output row. Rows with null IDs are grouped but never supply the
    `component_id`, which is null if the group has only null IDs. Long texts are not truncated,
    other columns are ignored, and empty input produces empty output.
    """
    fingerprint_col = simhash("text", shingle_words).alias("fingerprint")
    grouped_df = group_fingerprints(
        materialize(docs.select("doc_id", fingerprint_col)), max_distance
    )
    component_ids_df = materialize(
        grouped_df.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    )
    labeled_df = join_lookup(
        grouped_df, component_ids_df, ["component"], spread_by=["doc_id"]
    )
    return labeled_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per group from `near_duplicate_groups`, preserving all columns.

    The row with the lowest ID is kept, with nulls ordered last. Ties are broken by the lowest row
    hash. Among rows with the same ID and text, the choice is arbitrary.
    """
    row_hash = F.xxhash64("doc_id", "text").alias("row_hash")
    fingerprint_col = simhash("text", shingle_words).alias("fingerprint")
    fingerprints_df = materialize(docs.select("doc_id", row_hash, fingerprint_col))
    representatives_df = materialize(
        group_fingerprints(fingerprints_df, max_distance)
        .groupBy("component")
        .agg(F.min(nulls_last_key("doc_id", "row_hash")).alias("identity"))
        .select("identity")
    )
    release(fingerprints_df)

    keyed_df = docs.select(F.struct("*").alias("row"), "doc_id", row_hash)
    keyed_df = keyed_df.select(
        "row", nulls_last_key("doc_id", "row_hash").alias("identity")
    )
    row_number = F.row_number().over(Window.partitionBy("identity").orderBy("identity"))
    deduplicated_df = keyed_df.withColumn("copy", row_number).filter(F.col("copy") == 1)
    return deduplicated_df.join(representatives_df, "identity", "left_semi").select(
        "row.*"
    )
