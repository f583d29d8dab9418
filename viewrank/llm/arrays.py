"""Array helpers for the steps that run inside tasks."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# What a row counts for beside its text, so that a chunk of empty texts is bounded too.
_ROW_BYTES = 256


def iter_chunk_slices(texts: pa.Array, size: int) -> Iterator[slice]:
    """Consecutive ranges of rows that hold about `size` bytes beside their first text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    return iter_run_slices(np.cumsum(lengths + _ROW_BYTES) // size)


def iter_utf8_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Each text in UTF-8, null as empty."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def find_run_boundaries(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first and the last index of each run of rows that agree in all columns."""
    opens = np.ones(len(columns[0]), bool)
    opens[1:] = np.logical_or.reduce([values[1:] != values[:-1] for values in columns])
    first = np.flatnonzero(opens)
    return first, np.append(first, len(opens))[1:] - 1


def iter_run_slices(values: np.ndarray) -> Iterator[slice]:
    """The ranges of equal neighbours."""
    bounds = [*find_run_boundaries(values)[0].tolist(), len(values)]
    return (slice(start, stop) for start, stop in pairwise(bounds))


def group_indices(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each distinct key with the ascending indices at which it stands."""
    order = np.argsort(keys, kind="stable")
    return (
        (int(keys[order[run.start]]), order[run])
        for run in iter_run_slices(keys[order])
    )


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every `width` consecutive values."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = np.minimum(values[:-step], values[step:])
        reach += step
    return values
