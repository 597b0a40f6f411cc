from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import lit

from ratingflow.llm.corpus import to_keyed_texts
from ratingflow.llm.kernels import bloom
from ratingflow.llm.line_dedup import drop_common_lines, build_duplicate_filter
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_DOCS,
    Doc,
    corpus,
    generate_text,
)
from tests.support import to_multiset

DOCS = [
    *EDGE_CASE_DOCS,
    *(
        Doc(
            i,
            f"{generate_text(i, 40)}\n\n{' ' * i}{'In Ten' if i % 2 else 'in TEN'}\t\r\n \n",
        )
        for i in range(10)
    ),
    *(Doc(20 + i, "in nine\n" * 5) for i in range(9)),
    *(Doc(40 + i, "É" if i % 2 else "é") for i in range(12)),
    *(Doc(100 + i, f"footer\n{i}\nfooter") for i in range(200)),
    *[Doc(None, "all of it\nfooter")] * 10,
    Doc(500, "footer\nx\n" * 20_000),
]


def brute_force_line_dedup(docs: list[Doc]) -> list[tuple]:
    def normalize_line(line: str) -> bytes:
        return line.encode().strip().lower()

    doc_lines = [(doc.text or "").split("\n") for doc in docs]
    doc_frequencies = Counter(
        key for lines in doc_lines for key in set(map(normalize_line, lines)) if key
    )
    kept_lines_per_doc = [
        [line for line in lines if doc_frequencies[normalize_line(line)] < 10]
        for lines in doc_lines
    ]
    return [
        (
            *doc._replace(text=doc.text and "\n".join(kept_lines)),
            *CONFLICTING_COLUMN_NAMES,
            len(lines),
            len(lines) - len(kept_lines),
        )
        for doc, lines, kept_lines in zip(docs, doc_lines, kept_lines_per_doc)
    ]


def test_drop_common_lines_matches_brute_force(spark):
    docs_df = corpus(spark, DOCS).withColumn("N_Lines", lit("replaced"))
    assert to_multiset(drop_common_lines(docs_df)) == to_multiset(
        brute_force_line_dedup(DOCS)
    )


def test_undersized_bloom_filter_does_not_change_results(spark, many_partitions):
    assert to_multiset(
        drop_common_lines(corpus(spark, DOCS), max_filter_bytes=8)
    ) == to_multiset(brute_force_line_dedup(DOCS))


def test_keep_first_preserves_first_occurrence(spark):
    docs = [
        Doc(None, "same\nü"),
        Doc(7, "Same\nü\nsame"),
        Doc(3, "x\n SAME\nsame\nü"),
        Doc(4, "x y"),
    ]
    cleaned_df = drop_common_lines(
        corpus(spark, docs), min_documents=2, min_chars=2, keep_first=True
    )
    assert dict(cleaned_df.select("doc_id", "text").collect()) == {
        None: "ü",
        7: "ü",
        3: "x\n SAME\nü",
        4: "x y",
    }


def test_bloom_filter_has_no_false_negatives_and_few_false_positives():
    hashes = np.random.default_rng(0).integers(0, 2**64, 40_000, np.uint64)
    seen_filter, duplicate_filter = np.zeros((2, 10_000), np.uint64)
    bloom.add(seen_filter, duplicate_filter, np.append(hashes[:20_000], hashes[:100]))
    bloom.add(seen_filter, duplicate_filter, hashes[100:200])
    bloom.add(
        seen_filter, duplicate_filter, np.append(hashes[20_000:], hashes[200:300])
    )
    is_candidate = bloom.contains(duplicate_filter, hashes)
    assert is_candidate[:300].all() and is_candidate[300:].mean() < 0.02


@pytest.mark.parametrize("max_bytes", [1000, 1 << 20])
def test_broadcast_filter_needs_capacity_only_for_duplicate_lines(
    spark, many_partitions, max_bytes
):
    lines = [f"line {i}" for i in range(40_000)]
    docs = [
        *(Doc(i, "\n".join(lines[i::200])) for i in range(200)),
        Doc(200, "\n".join(lines[:300])),
    ]
    duplicate_filter = build_duplicate_filter(
        to_keyed_texts(corpus(spark, docs)), 40_300, max_bytes
    )
    is_candidate = bloom.contains(
        duplicate_filter,
        np.array(
            [xxhash.xxh3_64_intdigest(line.encode()) for line in lines], np.uint64
        ),
    )
    assert (
        duplicate_filter.nbytes <= max_bytes
        and is_candidate[:300].all()
        and is_candidate[300:].mean() < 0.02
    )


def test_handles_empty_corpus_and_rejects_invalid_min_documents(spark):
    assert drop_common_lines(corpus(spark, [])).count() == 0
    with pytest.raises(ValueError):
        drop_common_lines(corpus(spark, []), min_documents=1)
