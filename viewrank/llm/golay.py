"""Fuzzy hashing of 64-bit fingerprints with the binary Golay code.

The code is perfect: every 23-bit word lies within 3 bits of exactly one of 4,096 codewords.
Decoding a word and its one-bit neighbors gives one or six codeword indices, and two words within
Hamming distance 2 share the index of a word between them (Berkovich and El-Qawasmeh,
"Reversing the error-correction scheme for a fault-tolerant indexing", 2000).

A fingerprint is split into three segments. By the pigeonhole principle, up to 4 differing bits either
leave one segment equal and another within 2 bits, or are distributed as 1, 1 and 2. Each case has a
family of blocking keys of at least 33 bits, so unrelated fingerprints rarely collide.
"""

from itertools import combinations, permutations

import numpy as np

MAX_DISTANCE = 4

_LENGTH = 23
_CHECK_BITS = 11
_INDEX_BITS = 12
_MOST_NEARBY = 6
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
# Each segment's bit offset and width.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
# Hash tables of the first key family: which segment is equal, and which is within 2 bits.
_SEGMENT_PAIRS = tuple(permutations(range(len(_SEGMENTS)), 2))
_NO_INDEX = 1 << _INDEX_BITS


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for bit in reversed(range(_CHECK_BITS, _LENGTH)):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << bit - _CHECK_BITS
        )
    return words


def _build_syndrome_table() -> np.ndarray:
    error_positions = (
        bits for count in range(4) for bits in combinations(range(_LENGTH), count)
    )
    errors = np.array([sum(1 << bit for bit in bits) for bits in error_positions])
    return errors[np.argsort(_compute_syndromes(errors))]


_SYNDROME_TABLE = _build_syndrome_table()


def decode(words: np.ndarray) -> np.ndarray:
    """Return the index of each word's nearest codeword, which is that codeword's 12 highest bits."""
    return (words ^ _SYNDROME_TABLE[_compute_syndromes(words)]) >> _CHECK_BITS


def decode_neighbors(words: np.ndarray) -> np.ndarray:
    """Return the distinct codeword indices of each word and its one-bit neighbors, padded to six."""
    flip_masks = np.array([0, *(1 << bit for bit in range(_LENGTH))])
    errors = _SYNDROME_TABLE[
        _compute_syndromes(words)[:, None] ^ _compute_syndromes(flip_masks)
    ]
    indices = np.sort((words[:, None] ^ flip_masks ^ errors) >> _CHECK_BITS)
    indices[:, 1:][indices[:, 1:] == indices[:, :-1]] = _NO_INDEX
    return np.sort(indices)[:, :_MOST_NEARBY]


def _split_segments(fingerprints: np.ndarray) -> list[np.ndarray]:
    return [fingerprints >> offset & (1 << width) - 1 for offset, width in _SEGMENTS]


def _pair_key(table: int, segment: np.ndarray, index: np.ndarray) -> np.ndarray:
    return (table + 1) << 3 * _INDEX_BITS | segment << _INDEX_BITS | index


def _triple_key(first: np.ndarray, second: np.ndarray, third: np.ndarray) -> np.ndarray:
    return first << 2 * _INDEX_BITS | second << _INDEX_BITS | third


def _broadcast_segments(per_segment: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    first, second, third = per_segment
    return first[:, :, None, None], second[:, None, :, None], third[:, None, None, :]


def generate_blocking_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Generate about 120 blocking keys per fingerprint, as parallel key and fingerprint arrays.

    Words that differ in one bit share the smaller of their two indices. A triple key therefore
    needs an index above the segment's own in at most one segment, the one where 2 bits differ.
    """
    segments = _split_segments(fingerprints)
    indices = [decode_neighbors(segment) for segment in segments]
    is_valid = [neighbors != _NO_INDEX for neighbors in indices]
    is_above = [
        neighbors > decode(segment)[:, None]
        for neighbors, segment in zip(indices, segments, strict=True)
    ]

    shape = (len(fingerprints), _MOST_NEARBY**3)
    keys = [_triple_key(*_broadcast_segments(indices)).reshape(shape)]
    masks = [
        (
            (sum(_broadcast_segments(is_valid)) == 3)
            & (sum(_broadcast_segments(is_above)) <= 1)
        ).reshape(shape)
    ]
    for table, (exact_segment, fuzzy_segment) in enumerate(_SEGMENT_PAIRS):
        keys.append(
            _pair_key(table, segments[exact_segment][:, None], indices[fuzzy_segment])
        )
        masks.append(is_valid[fuzzy_segment])
    key_mask = np.hstack(masks)
    return np.hstack(keys)[key_mask], np.repeat(fingerprints, key_mask.sum(axis=1))


def _shared_index(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    diff_bits = left ^ right
    lowest_bit = diff_bits & -diff_bits
    return np.minimum(decode(left ^ lowest_bit), decode(right ^ lowest_bit))


def canonical_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return one shared blocking key per pair within `MAX_DISTANCE`, independent of argument order."""
    pairs = list(zip(_split_segments(left), _split_segments(right), strict=True))
    distances = [
        np.bitwise_count(left_segment ^ right_segment)
        for left_segment, right_segment in pairs
    ]
    shared_indices = [
        _shared_index(left_segment, right_segment)
        for left_segment, right_segment in pairs
    ]
    keys = _triple_key(*shared_indices)
    for table, (exact_segment, fuzzy_segment) in enumerate(_SEGMENT_PAIRS):
        is_match = (distances[exact_segment] == 0) & (distances[fuzzy_segment] <= 2)
        keys = np.where(
            is_match,
            _pair_key(table, pairs[exact_segment][0], shared_indices[fuzzy_segment]),
            keys,
        )
    return keys
