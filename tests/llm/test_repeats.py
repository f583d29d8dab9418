"""Test window and substring deduplication against brute-force reference implementations."""

import os
import re
from collections import Counter, defaultdict
from random import Random

import pyarrow as pa
import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    make_df_with_conflicting_columns,
    random_words,
    positions_to_spans,
)
from tests.sessions import as_if_large
from viewrank.llm import exchange
from viewrank.llm.exchange import MinimizerOrder, process_bucket
from viewrank.llm.string_merge import front_code, merge_runs
from viewrank.llm.substrings import TokenizedLines, SuperKmers, remove_repeated_windows
from viewrank.llm.suffixes import SuffixSort, remove_repeated_strings


@pytest.fixture(scope="module")
def rows():
    rng = Random(1)
    passages = [
        random_words(rng, size, "abcdéö") for size in (12, 13, 14, 60, 70, 80, 300)
    ]
    texts = []
    for _ in range(60):
        words = []
        for passage in rng.choices(passages, k=rng.randint(0, 3)):
            words += (
                random_words(rng, rng.randint(0, 20))
                + passage[rng.choice([0, 0, 1, 9]) :]
            )
        texts.append(rng.choice([" ", " ", "\n", " \t"]).join(words))
    repeated_passage = " ".join(random_words(rng, 200))
    texts += [
        f"{repeated_passage} | {repeated_passage}",
        "a" * 400,
        "b" * 401,
        "ha " * 500,
        "ha " * 14,
    ]
    texts += [" ".join(rng.choices("01", k=300)) for _ in range(5)]
    long_text = " ".join(random_words(rng, 30_000))
    texts += [long_text, long_text[65_000:66_500], f"  {texts[3]}\n"]
    duplicate_row = (500, " ".join(random_words(rng, 150)))
    return [
        *enumerate(texts),
        duplicate_row,
        duplicate_row,
        (None, texts[5]),
        (7, texts[8]),
        *EDGE_CASE_DOCS,
    ]


def _brute_force_window_dedup(rows, size):
    def get_windows(text):
        words = tuple((text or "").encode().split())
        return [words[pos : pos + size] for pos in range(len(words) - size + 1)]

    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for window in get_windows(text):
            first_doc_ids.setdefault(window, doc_id)
    for doc_id, text in rows:
        windows = enumerate(get_windows(text) if doc_id is not None else [])
        removed = {
            pos + n
            for pos, window in windows
            if first_doc_ids[window] < doc_id
            for n in range(size)
        }
        tokens = re.findall(r"\S+\s*", text or "", re.ASCII)
        deduped_text = "".join(
            token for pos, token in enumerate(tokens) if pos not in removed
        )
        yield doc_id, deduped_text if removed else text, positions_to_spans(
            removed
        ), len(removed)


def _brute_force_substring_dedup(rows, size):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[pos : pos + size] for text in texts for pos in range(len(text) - size + 1)
    )
    for (doc_id, _), text in zip(rows, texts, strict=True):
        starts = [
            pos
            for pos in range(len(text) - size + 1)
            if counts[text[pos : pos + size]] > 1
        ]
        removed = {
            pos
            for start, stop in positions_to_spans(starts)
            for pos in range(start, stop + size - 1)
        }
        deduped_bytes = bytes(
            byte for pos, byte in enumerate(text) if pos not in removed
        )
        yield doc_id, deduped_bytes, positions_to_spans(removed), len(removed)


@pytest.mark.parametrize("size", [13, 2])
def test_removes_windows_seen_in_earlier_documents(spark, rows, size):
    with as_if_large(spark):
        deduped_df = remove_repeated_windows(
            make_df_with_conflicting_columns(spark, rows), size
        )
        actual_df = deduped_df.select("doc_id", "text", "spans", "n_removed")
        assert_same_rows(actual_df, _brute_force_window_dedup(rows, size))


@pytest.mark.parametrize("size", [400, 50, 7])
def test_removes_duplicate_substrings(spark, rows, size):
    with as_if_large(spark):
        deduped_df = remove_repeated_strings(
            make_df_with_conflicting_columns(spark, rows), size
        )
        actual_df = deduped_df.select("doc_id", "kept", "spans", "n_removed")
        assert_same_rows(actual_df, _brute_force_substring_dedup(rows, size))


def test_oversized_buckets_do_not_change_results(spark, rows, monkeypatch):
    monkeypatch.setattr(exchange, "BYTES_PER_BUCKET", 4000)
    monkeypatch.setattr(exchange, "MAX_LOAD_BYTES", 8000)
    docs_df = make_df_with_conflicting_columns(spark, rows)
    window_dedup_df = remove_repeated_windows(docs_df).select(
        "doc_id", "text", "spans", "n_removed"
    )
    assert_same_rows(window_dedup_df, _brute_force_window_dedup(rows, 13))
    substring_dedup_df = remove_repeated_strings(docs_df).select(
        "doc_id", "kept", "spans", "n_removed"
    )
    assert_same_rows(substring_dedup_df, _brute_force_substring_dedup(rows, 400))


@pytest.mark.parametrize("remove", [remove_repeated_windows, remove_repeated_strings])
@pytest.mark.parametrize("docs", [[], [(1, None), (2, "")]], ids=["no rows", "no text"])
def test_empty_input_is_unchanged(spark, remove, docs):
    assert_same_rows(
        remove(make_df_with_conflicting_columns(spark, docs)).select("doc_id", "text"),
        docs,
    )


@pytest.mark.parametrize("count", [0, 1, 2, 3, 7, 16])
def test_loser_tree_yields_sorted_strings_with_common_prefix_lengths(count):
    rng = Random(count)
    runs = [
        sorted(
            bytes(rng.choices(b"\0\0\0a", k=rng.randint(0, 30))) for _ in range(size)
        )
        for size in rng.choices([0, 1, 40], k=count)
    ]
    encoded_runs = [
        iter(
            [
                (prefix_len, string, None)
                for (prefix_len, _), string in zip(front_code(run), run, strict=True)
            ]
        )
        for run in runs
    ]
    merged = sorted(string for run in runs for string in run)
    pairs = zip([b"", *merged], merged, strict=False)
    assert list(merge_runs(encoded_runs)) == [
        (len(os.path.commonprefix(p)), p[1], None) for p in pairs
    ]


def _bucket_loads(method, texts):
    ids = list(range(len(texts)))
    batch = pa.record_batch({"row_id": ids, "row_hash": ids, "text": texts})
    loads = Counter()
    for message in method.pack(iter([batch])):
        if message.text is not None:
            loads[message.bucket] += message.numbers.shape[1]
    return loads


def _build_dedup_methods(texts):
    samples = [text.encode() for text in texts[:50]]
    order = MinimizerOrder(
        [TokenizedLines(b"".join(map(TokenizedLines.line_of, samples))).gram_hashes(3)]
    )
    return SuperKmers(13, 3, 50, order), SuffixSort.plan(400, 50, samples)


def test_duplicate_texts_are_shuffled_once():
    texts = [" ".join(random_words(Random(2), 300))] * 200
    for method in _build_dedup_methods(texts):
        assert _bucket_loads(method, texts) == _bucket_loads(method, texts[:1])


def test_phrase_in_every_document_does_not_skew_buckets():
    rng = Random(3)
    phrase = random_words(rng, 60)
    texts = [
        " ".join(random_words(rng, 20) + phrase + random_words(rng, 20))
        for _ in range(1500)
    ]
    for method in _build_dedup_methods(texts):
        assert max(_bucket_loads(method, texts).values()) < len(texts) / 2


def test_bucket_skewed_by_unsampled_phrase_is_repartitioned():
    def get_largest_bucket(messages):
        buckets = defaultdict(list)
        for message in messages:
            if message.text is not None:
                buckets[message.bucket].append(message)
        sized_buckets = (
            (sum(msg.numbers.shape[1] for msg in group), group)
            for group in buckets.values()
        )
        return max(sized_buckets, key=lambda bucket: bucket[0])

    rng = Random(4)
    phrase = random_words(rng, 60)
    ids = list(range(1500))
    texts = [
        " ".join(random_words(rng, 20) + phrase + random_words(rng, 20)) for _ in ids
    ]
    batch = pa.record_batch({"row_id": ids, "row_hash": ids, "text": texts})
    for method in _build_dedup_methods([" ".join(random_words(rng, 5000))]):
        packed = (
            msg
            for start in ids[::100]
            for msg in method.pack(iter([batch.slice(start, 100)]))
        )
        load_before, skewed_bucket = get_largest_bucket(packed)
        load_after, _ = get_largest_bucket(
            process_bucket(method, skewed_bucket, 50_000)
        )
        assert load_before > len(texts) / 2 and load_after < load_before / 2
