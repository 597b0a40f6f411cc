from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratingflow.llm.host_rules import apply_host_rules, fit_beta_prior
from ratingflow.llm.kernels.words import split_words
from ratingflow.llm.text_statistics import STATISTICS
from tests.llm.corpora import EDGE_CASE_DOCS, Doc, corpus, generate_text, words_of
from tests.support import to_multiset

FRAGMENTS = [b" ", b"\n", b"\x0b", b"\0", b"a", b"A", "É".encode(), b"eightchr"]


def by_brute_force(doc: Doc) -> tuple:
    words = words_of(doc.text)
    lines = [line for line in (doc.text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    num_repeated_words = len(
        {
            i + j
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for j in range(3)
        }
    )
    num_symbols = sum(char in "#*$%&|<>" for char in doc.text or "")
    failed = len(words) < 50 or 2 * num_repeated_words > len(words)
    return (
        doc.doc_id,
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        failed,
    )


def make_distinct_words(count: int) -> str:
    return " ".join(f"w{i}" for i in range(count))


@settings(deadline=None)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map(b"".join), min_size=1))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    result = split_words(pa.array([b"skipped", *texts])[1:], lower_case=True)
    words = [word for text in texts for word in text.lower().split()]
    assert result.counts.tolist() == [len(text.split()) for text in texts]
    assert (
        len(set(zip(words, result.hashes())))
        == len(set(words))
        == len(set(result.hashes()))
    )


def test_statistics_match_brute_force(spark):
    docs = [
        *EDGE_CASE_DOCS,
        Doc(1, make_distinct_words(49)),
        Doc(2, make_distinct_words(50)),
        Doc(3, "x " * 30 + make_distinct_words(30)),
        Doc(4, "x " * 31 + make_distinct_words(30)),
        Doc(5, "a b\n \na b\n \na b \n#*$%&|<>!\na b"),
        Doc(6, "a b"),
        Doc(7, "a b a"),
    ]
    result_df = apply_host_rules(corpus(spark, docs))
    assert to_multiset(
        result_df.select("doc_id", *STATISTICS, "base_failed")
    ) == to_multiset(map(by_brute_force, docs))
    assert result_df.filter("base_failed AND kept").isEmpty()


def test_drops_hosts_with_high_failure_rate_unless_sample_is_small(
    spark, many_partitions
):
    hosts = {f"good{i}": (40, i) for i in range(12)}
    hosts |= {"huge": (400, 20), "farm": (20, 19), None: (20, 18), "tiny": (3, 2)}
    docs = [
        Doc(i, "short" if i < failures else generate_text(i, 60), source=host)
        for host, (size, failures) in hosts.items()
        for i in range(size)
    ]
    kept_counts = Counter(
        row.host
        for row in apply_host_rules(corpus(spark, docs)).filter("kept").collect()
    )
    assert kept_counts == {
        host: size - failures
        for host, (size, failures) in hosts.items()
        if host not in ("farm", None)
    }


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 200, 4000)
    hosts = pa.table(
        {"documents": sizes, "failures": rng.binomial(sizes, rng.beta(3, 17, 4000))}
    )
    assert fit_beta_prior(spark.createDataFrame(hosts)) == pytest.approx(
        (3, 17), rel=0.15
    )


@pytest.mark.parametrize("docs", [[], [Doc(1, make_distinct_words(50))]])
def test_handles_zero_or_one_host(spark, docs):
    assert [row.kept for row in apply_host_rules(corpus(spark, docs)).collect()] == [
        True
    ] * len(docs)
