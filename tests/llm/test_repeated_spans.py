import heapq
import os
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratingflow.llm.kernels.induced_sort import sort_suffixes_descending
from ratingflow.llm.kernels.spill import SpillConfig, DiskQueue
from ratingflow.llm.repeated_spans import remove_repeated_spans
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    Doc,
    corpus,
    replace_random_words,
    generate_text,
)


def brute_force_repeated_spans(docs: list[Doc], min_bytes: int) -> Counter:
    texts = [(doc.text or "").encode() for doc in docs]
    window_counts = Counter(
        hash(text[i : i + min_bytes])
        for text in texts
        for i in range(len(text) - min_bytes + 1)
    )
    results = Counter()
    for doc, text in zip(docs, texts):
        removal_mask = bytearray(len(text))
        for i in range(len(text) - min_bytes + 1):
            if window_counts[hash(text[i : i + min_bytes])] > 1:
                removal_mask[i : i + min_bytes] = b"\1" * min_bytes
        spans = tuple(match.span() for match in re.finditer(b"\1+", removal_mask))
        results[
            doc.doc_id,
            len(text),
            spans,
            bytes(
                byte for byte, is_removed in zip(text, removal_mask) if not is_removed
            ),
        ] += 1
    return results


def run_operator(spark, docs: list[Doc], **options: int) -> Counter:
    rows = remove_repeated_spans(corpus(spark, docs), **options).collect()
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in rows
    )


@settings(max_examples=120, deadline=None)
@given(
    symbols=st.lists(st.integers(0, 3), max_size=70),
    repeats=st.integers(1, 3),
    cap=st.sampled_from([1, 4, 400]),
    block=st.sampled_from([3, 64, 4096]),
)
def test_suffix_and_lcp_arrays_match_naive_sort(symbols, repeats, cap, block):
    text = bytes(symbols) * repeats
    blocks = sort_suffixes_descending(
        np.frombuffer(text, np.uint8), cap, SpillConfig(block=block)
    )
    suffix_array = sorted(range(len(text)), key=lambda i: text[i:], reverse=True)
    lcp_array = [
        min(cap, len(os.path.commonprefix([text[a:], text[b:]])))
        for a, b in zip([len(text), *suffix_array], suffix_array)
    ]
    assert [
        pair for positions, lengths in blocks for pair in zip(positions, lengths)
    ] == list(zip(suffix_array, lcp_array))


def test_disk_queue_is_stable_priority_queue():
    rng = np.random.default_rng(0)
    queue = DiskQueue(SpillConfig(block=16))
    reference_heap = []
    num_pushed = 0
    while num_pushed < 5000 or reference_heap:
        rows = np.column_stack(
            [rng.integers(-20, 20, 9), np.arange(num_pushed, num_pushed + 9)]
        )[: 9 * (num_pushed < 5000)]
        num_pushed += len(rows)
        queue.push(rows)
        for row in rows.tolist():
            heapq.heappush(reference_heap, row)
        popped = queue.peek()[:2].tolist()
        queue.drop(len(popped))
        assert popped and popped == [heapq.heappop(reference_heap) for _ in popped]
    assert not len(queue.peek())


def test_suffix_sort_peak_memory_does_not_scale_with_text_length():
    def measure_peak_bytes(length: int) -> int:
        spill_config = SpillConfig(block=2048)
        text = spill_config.store(
            [np.random.default_rng(0).integers(0, 4, length)], np.uint8
        )
        tracemalloc.start()
        assert (
            sum(
                len(positions)
                for positions, _ in sort_suffixes_descending(text, 400, spill_config)
            )
            == length
        )
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return peak

    assert measure_peak_bytes(160_000) < 2.5 * measure_peak_bytes(20_000)


def test_repeated_spans_match_brute_force(spark):
    base_text = generate_text("base", 500)
    passage = generate_text("passage", 200).encode("ascii", "ignore").decode()
    docs = [
        *EDGE_CASE_DOCS,
        *(Doc(i, replace_random_words(base_text, i, i % 4)) for i in range(8)),
        Doc(20, f"<{passage[:400]}>"),
        Doc(21, f"[{passage[:400]}]"),
        Doc(22, f"<{passage[500:899]}>"),
        Doc(23, f"[{passage[500:899]}]"),
        Doc(24, generate_text("self", 90) + "|" + generate_text("self", 90)),
        Doc(25, "é" * 199 + "è" + "é" * 201),
    ]
    expected = brute_force_repeated_spans(docs, 400)
    assert {key[0]: key[2] for key in expected}.items() >= {
        20: ((1, 401),),
        22: (),
    }.items()
    assert run_operator(spark, docs) == expected


def test_detects_repeated_passage_when_skewed_shard_is_split(spark, many_partitions):
    passage = generate_text("everywhere", 12)
    docs = [
        Doc(i, generate_text(i, 10) + passage[i % 5 :] + generate_text(-i, i % 7))
        for i in range(300)
    ]
    assert run_operator(
        spark, docs, min_bytes=30, shard_bytes=2000
    ) == brute_force_repeated_spans(docs, 30)


def test_handles_empty_corpus_and_rejects_invalid_min_bytes(spark):
    assert not run_operator(spark, [])
    with pytest.raises(ValueError):
        run_operator(spark, [], min_bytes=0)
