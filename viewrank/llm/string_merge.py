"""Front coding and longest common prefix (LCP) aware merging of sorted byte string runs.

The merge follows Bingmann, Eberle and Sanders, "Engineering parallel string sorting", 2017.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import Any

# (LCP length with the previous entry, string, payload)
MergeEntry = tuple[int, bytes, Any]

_EXHAUSTED: MergeEntry = (-1, b"", None)


def common_prefix_length(left: bytes, right: bytes, offset: int = 0) -> int:
    """Return the LCP length. The first `offset` bytes are assumed equal and are not compared."""
    end = min(len(left), len(right))
    if offset == end or left[offset] != right[offset]:
        return offset
    for stop in (min(offset + 8, end), end):
        if diff_bits := int.from_bytes(left[offset:stop]) ^ int.from_bytes(
            right[offset:stop]
        ):
            return stop - (diff_bits.bit_length() + 7) // 8
        offset = stop
    return end


def front_code(strings: Iterable[bytes]) -> Iterator[tuple[int, bytes]]:
    """Encode each string as (LCP length with the previous string, remaining bytes)."""
    previous = b""
    for string in strings:
        lcp = common_prefix_length(previous, string)
        yield lcp, string[lcp:]
        previous = string


def merge_runs(runs: Sequence[Iterator[MergeEntry]]) -> Iterator[MergeEntry]:
    """Merge sorted runs using an LCP-aware loser tree that skips known common prefixes.

    Each node stores the losing run and the LCP length between its head and the winner. Along the
    path from the previous winner's leaf to the root, all LCP lengths refer to the same string, so
    the longer LCP wins without a string comparison. Bytes are compared only on ties, starting at
    the LCP offset.
    """
    num_runs = len(runs)
    heads = [next(run, _EXHAUSTED) for run in runs]
    losers: list[int | None] = [None] * num_runs
    lcps = [0] * num_runs

    def sift_up(run_idx: int) -> tuple[int, int]:
        lcp = heads[run_idx][0]
        node = (num_runs + run_idx) // 2
        while node:
            other_idx, other_lcp = losers[node], lcps[node]
            if other_idx is None:
                losers[node], lcps[node] = run_idx, lcp
                break
            if lcp < other_lcp:
                losers[node], lcps[node], run_idx, lcp = (
                    run_idx,
                    lcp,
                    other_idx,
                    other_lcp,
                )
            elif lcp == other_lcp >= 0:
                left = heads[run_idx][1]
                right = heads[other_idx][1]
                pair_lcp = lcps[node] = common_prefix_length(left, right, lcp)
                if left[pair_lcp : pair_lcp + 1] > right[pair_lcp : pair_lcp + 1]:
                    losers[node], run_idx = run_idx, other_idx
            node //= 2
        return run_idx, lcp

    winner, lcp = 0, -1
    for run_idx in range(num_runs):
        winner, lcp = sift_up(run_idx)
    while lcp >= 0:
        _, string, payload = heads[winner]
        yield lcp, string, payload
        heads[winner] = next(runs[winner], _EXHAUSTED)
        winner, lcp = sift_up(winner)
