"""Test SimHash grouping against brute-force pairwise comparison."""

from itertools import product
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    make_df_with_conflicting_columns,
    random_words,
    table,
)
from tests.sessions import as_if_large
from viewrank.llm import golay
from viewrank.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    near_duplicate_groups,
)


def _to_signed_int64(value):
    return value - (value >> 63 << 64)


def _reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[pos : pos + 4] for pos in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def _reference_components(fingerprints, max_distance):
    groups = []
    for value in set(fingerprints):
        connected = [
            group
            for group in groups
            if any((value ^ v).bit_count() <= max_distance for v in group)
        ]
        groups = [group for group in groups if group not in connected] + [
            {value}.union(*connected)
        ]
    return groups


@pytest.fixture(scope="module")
def corpus():
    rng = Random(1)
    texts = ["one", "ONE", "a b c d e", "É", "é"]
    for _ in range(6):
        words = random_words(rng, 300)
        for _ in range(12):
            words[rng.randrange(300)] = "edited"
            texts += [" ".join(words)] * rng.choice([1, 1, 3])
    texts.append(" ".join(random_words(rng, 70_000)))
    rows = [*enumerate(texts), (None, texts[9]), *EDGE_CASE_DOCS]
    return [(doc_id, text, _reference_simhash(text)) for doc_id, text in rows]


def _expected_component_ids(corpus):
    min_doc_ids = {}
    for group in _reference_components([value for *_, value in corpus], 4):
        ids = [
            doc_id
            for doc_id, _, value in corpus
            if value in group and doc_id is not None
        ]
        min_doc_ids[frozenset(group)] = min(ids, default=None)
    return min_doc_ids


def test_groups_match_pairwise_comparison(spark, corpus):
    group_ids = {
        value: min_id
        for group, min_id in _expected_component_ids(corpus).items()
        for value in group
    }
    assert len(_expected_component_ids(corpus)) < len(group_ids)
    with as_if_large(spark):
        actual_df = near_duplicate_groups(
            make_df_with_conflicting_columns(spark, [row[:2] for row in corpus])
        )
        assert_same_rows(
            actual_df,
            [(row[0], _to_signed_int64(row[2]), group_ids[row[2]]) for row in corpus],
        )


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark, corpus):
    docs_df = make_df_with_conflicting_columns(spark, [row[:2] for row in corpus])
    deduped = drop_near_duplicates(docs_df).collect()
    assert_same_rows(
        [row[:1] for row in deduped],
        [(min_id,) for min_id in _expected_component_ids(corpus).values()],
    )
    assert set(deduped) <= set(docs_df.collect())


def test_fingerprints_within_hamming_distance_four_share_blocking_key():
    rng = Random(2)
    segments = [range(22), range(22, 43), range(43, 64)]
    flip_distributions = [
        counts for counts in product(range(5), repeat=3) if sum(counts) <= 4
    ]
    for counts in flip_distributions * 30:
        bits = [bit for sampled in map(rng.sample, segments, counts) for bit in sampled]
        value = rng.getrandbits(64)
        left, right = (
            np.array([_to_signed_int64(v)])
            for v in (value, value ^ sum(1 << b for b in bits))
        )
        (key,) = golay.canonical_pair_keys(left, right)
        assert key == golay.canonical_pair_keys(right, left)[0]
        assert (
            key in golay.generate_blocking_keys(left)[0]
            and key in golay.generate_blocking_keys(right)[0]
        )


@pytest.mark.parametrize(("distance", "crowd_size"), [(4, 6), (3, 2)])
def test_hot_keys_do_not_change_connected_components(spark, distance, crowd_size):
    rng = Random(3)
    base_fingerprint = rng.getrandbits(64)
    values = {
        base_fingerprint ^ sum(1 << b for b in rng.sample(range(0, 64, 2), 5))
        for _ in range(60)
    }
    values |= {value ^ 1 << 63 ^ 1 << 1 ^ 1 << 31 for value in sorted(values)[:9]}
    fingerprints_df = table(
        spark, [(_to_signed_int64(value),) for value in values], "fingerprint long"
    )
    actual = {}
    for value, component in group_fingerprints(
        fingerprints_df, distance, crowd_size
    ).collect():
        actual.setdefault(component, set()).add(value % 2**64)
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, _reference_components(values, distance))
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_df_with_conflicting_columns(spark, [])).isEmpty()


def test_rejects_max_distance_unsupported_by_blocking_keys(spark):
    with pytest.raises(ValueError, match="max_distance"):
        group_fingerprints(table(spark, [], "fingerprint long"), max_distance=5)
