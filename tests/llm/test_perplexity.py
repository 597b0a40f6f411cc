import math
import random
import string
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from ratingflow.llm import perplexity
from ratingflow.llm.kernels import batches
from ratingflow.llm.kernels.batches import (
    delta_encode,
    pack_small_ints,
    delta_decode,
    unpack_small_ints,
)
from ratingflow.llm.kneser_ney import train_language_model
from ratingflow.llm.perplexity import (
    classify_by_perplexity,
    filter_by_perplexity,
    select_trusted_documents,
)
from ratingflow.llm.queries import load_table
from tests.llm.corpora import EDGE_CASE_DOCS, Doc, corpus, generate_text, words_of
from tests.support import to_multiset, shuffle_bytes_written


class ReferenceKneserNeyModel:
    """Reference implementation of interpolated modified Kneser-Ney. Each n-gram is a ``(fold, *tokens)`` tuple."""

    def __init__(self, grams: list[tuple], order: int, size: int) -> None:
        self.size = size
        self.discounted = defaultdict(float)
        self.totals = Counter()
        self.held_back = Counter()
        counts = Counter(grams)
        for _ in range(order):
            n, discounts = Counter(counts.values()), [0.5, 1, 1.5]
            if n[1] * n[2] * n[3] * n[4]:
                estimates = [
                    k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                    for k in (1, 2, 3)
                ]
                discounts = estimates if min(estimates) > 0 else discounts
            for ngram, count in counts.items():
                self.discounted[ngram] = count - discounts[min(count, 3) - 1]
                self.totals[ngram[:-1]] += count
                self.held_back[ngram[:-1]] += count - self.discounted[ngram]
            counts = Counter((ngram[0], *ngram[2:]) for ngram in counts)

    def probability(self, ngram: tuple) -> float:
        lower_order_prob = (
            self.probability((ngram[0], *ngram[2:]))
            if len(ngram) > 2
            else 1 / self.size
        )
        total = self.totals[ngram[:-1]]
        return (
            (self.discounted[ngram] + self.held_back[ngram[:-1]] * lower_order_prob)
            / total
            if total
            else lower_order_prob
        )


def tokenize_with_repeat_counts(text: str | None) -> list[str | int]:
    """Split text into words, replacing each consecutive repeat with its running repeat count, capped at eight."""
    return [
        min(repeats, 8) or word
        for _, run in groupby(words_of(text))
        for repeats, word in enumerate(run)
    ]


@pytest.mark.parametrize(
    ("order", "grams_per_shard"), [(1, 3000), (3, 3000), (4, 3000), (3, 800)]
)
def test_sharded_scores_match_reference_model(
    spark, many_partitions, order, grams_per_shard
):
    trusted_docs = [Doc(i, generate_text(i, 150)) for i in range(60)] + EDGE_CASE_DOCS[
        :3
    ]
    docs = (
        trusted_docs
        + EDGE_CASE_DOCS[3:]
        + [Doc(100 + i, generate_text(-i, 80), "de") for i in range(1, 20)]
    )
    model = train_language_model(
        corpus(spark, trusted_docs),
        order,
        max_hot_grams=500,
        grams_per_shard=grams_per_shard,
    )
    rows = classify_by_perplexity(corpus(spark, docs), model).collect()
    hashes = dict(corpus(spark, docs).select("text", xxhash64("text")).collect())

    def extract_ngrams(text: str | None, fold: int) -> list[tuple]:
        tokens = [" start"] * (order - 1) + tokenize_with_repeat_counts(text) + [" end"]
        return [
            (fold % 2, *tokens[i : i + order]) for i in range(len(tokens) - order + 1)
        ]

    vocabulary = {
        token for doc in trusted_docs for token in tokenize_with_repeat_counts(doc.text)
    } | {" end", " unseen"}
    vocabulary_size = len(vocabulary)
    reference = ReferenceKneserNeyModel(
        [
            ngram
            for doc in trusted_docs
            for ngram in extract_ngrams(doc.text, hashes[doc.text])
        ],
        order,
        vocabulary_size,
    )
    context = extract_ngrams(trusted_docs[0].text, hashes[trusted_docs[0].text])[5][:-1]
    assert sum(
        reference.probability((*context, token)) for token in vocabulary
    ) == pytest.approx(1)

    assert to_multiset((row.doc_id, row.lang) for row in rows) == to_multiset(
        (doc.doc_id, doc.lang) for doc in docs
    )
    text_by_hash = {text_hash: text for text, text_hash in hashes.items()}
    for row in rows:
        text = text_by_hash[row.doc.text_hash]
        assert row.n_tokens == len(words_of(text)) + 1
        if words_of(text):
            cross_entropy = np.mean(
                [
                    -math.log(reference.probability(ngram))
                    for ngram in extract_ngrams(text, hashes[text] + 1)
                ]
            )
            assert math.log(row.perplexity) == pytest.approx(cross_entropy, abs=5e-4)
        else:
            assert (row.perplexity, row.kept) == (None, False)
    for lang in ("en", "de"):
        lang_rows = [row for row in rows if row.lang == lang and row.perplexity]
        q1, q3 = np.quantile(
            [math.log(row.perplexity) for row in lang_rows], [0.25, 0.75]
        )
        (threshold,) = {row.max_perplexity for row in lang_rows}
        assert math.log(threshold) == pytest.approx(q3 + 1.5 * (q3 - q1), abs=0.01)


def test_drops_low_quality_and_keeps_held_out_high_quality_documents(spark, data_dir):
    docs_df = load_table(spark, data_dir)
    labels_df = load_table(spark, data_dir, "labels")
    is_held_out = col("doc_id") % 3 == 0
    model = train_language_model(
        select_trusted_documents(docs_df, labels_df.filter(~is_held_out))
    )
    filtered_df = filter_by_perplexity(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    eval_df = labels_df.filter(is_held_out | (col("quality") == 0)).join(
        filtered_df, "doc_id", "left"
    )
    retention_rates = dict(
        eval_df.groupBy("quality").agg(F.count("text") / F.count("*")).collect()
    )
    assert retention_rates[1] >= 0.97
    assert retention_rates[0] <= 0.1


def test_random_letters_are_rejected_in_every_language(spark, data_dir):
    docs_df = load_table(spark, data_dir)
    rng = random.Random(1)
    model = train_language_model(
        select_trusted_documents(docs_df, load_table(spark, data_dir, "labels"))
    )
    # Synthetic gibberish generated for this test.
    words = [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
        for _ in range(4000)
    ]
    noise_docs = [
        Doc(-1 - i, " ".join(words[i::20]) + ".", lang)
        for i, lang in enumerate(["en", "de", "fr", "es"] * 5)
    ]
    combined_df = docs_df.unionByName(
        corpus(spark, noise_docs).select(*Doc._fields), allowMissingColumns=True
    )
    result_df = classify_by_perplexity(combined_df, model).filter(col("doc_id") < 0)
    assert [row.kept for row in result_df.collect()] == [False] * 20


def test_rare_word_order_affects_perplexity_with_large_vocabulary(spark):
    phrases = [[f"w{i}x{j}" for j in range(100)] for i in range(700)]
    trusted_docs = [
        Doc(i, " ".join(words) + " " * padding)
        for i, words in enumerate(phrases)
        for padding in range(20)
    ]
    model = train_language_model(corpus(spark, trusted_docs))
    docs = [Doc(step, " ".join(words[::step])) for words in phrases for step in (1, -1)]
    rows = classify_by_perplexity(corpus(spark, docs), model).collect()
    assert max(row.perplexity for row in rows if row.doc_id == 1) < 2
    assert min(row.perplexity for row in rows if row.doc_id == -1) > 70_000
    assert model.vocabulary_size == 70_001


def test_trusted_documents_require_non_conflicting_positive_labels(spark):
    labels = [(1, 1), (1, 1), (2, 1), (2, 0), (3, None), (4, 1), (4, None), (None, 1)]
    docs_df = corpus(spark, [Doc(i, "text") for i in (1, 2, 3, 4, 5, None)])
    trusted_df = select_trusted_documents(
        docs_df, spark.createDataFrame(labels, "doc_id long, quality int")
    )
    assert to_multiset(trusted_df.select("doc_id")) == to_multiset([(1,), (4,)])


def test_empty_training_set_keeps_all_non_blank_documents(spark):
    model = train_language_model(corpus(spark, []))
    non_blank_df = corpus(spark, [doc for doc in EDGE_CASE_DOCS if words_of(doc.text)])
    assert to_multiset(
        filter_by_perplexity(corpus(spark, EDGE_CASE_DOCS), model)
    ) == to_multiset(non_blank_df)
    assert classify_by_perplexity(corpus(spark, []), model).count() == 0


def test_unseen_ngrams_are_not_shuffled(spark):
    model = train_language_model(
        corpus(spark, [Doc(i, generate_text(i, 150)) for i in range(20)])
    )
    # Synthetic gibberish generated for this test.
    words = random.Random(2).choices(
        [a + b for a in string.ascii_uppercase for b in string.digits], k=200_000
    )
    docs_df = corpus(spark, [Doc(i, " ".join(words[i::100])) for i in range(100)])
    bytes_before = shuffle_bytes_written(spark)
    assert classify_by_perplexity(docs_df, model).count() == 100
    assert shuffle_bytes_written(spark) - bytes_before < 10 * len(words)


def test_each_wave_reads_only_documents_scored_by_its_fold(spark, monkeypatch):
    docs_df = corpus(spark, [Doc(i, generate_text(i, 150)) for i in range(20)])
    original_join_wave = perplexity._join_wave
    wave_row_counts = []
    model = train_language_model(
        docs_df, grams_per_shard=4000 // spark.sparkContext.defaultParallelism
    )

    def spy_join_wave(texts_df, *args):
        wave_row_counts.append(texts_df.count())
        return original_join_wave(texts_df, *args)

    monkeypatch.setattr(perplexity, "_join_wave", spy_join_wave)
    assert classify_by_perplexity(docs_df, model).count() == 20
    assert len(wave_row_counts) > 1 and sum(wave_row_counts) == 10 * len(
        wave_row_counts
    )


@pytest.mark.parametrize("count", [0, 1, 5000])
def test_wide_key_sort_respects_low_order_bits(count):
    rng = np.random.default_rng(3)
    keys = rng.choice([-(2**63), -9, 0, 2**63 - 20], count) + rng.integers(
        20, size=count
    )
    assert (
        batches.stable_argsort_wide(keys).tolist()
        == np.argsort(keys, kind="stable").tolist()
    )
    assert all(
        map(
            np.array_equal,
            batches.ranked(keys),
            np.unique(keys, return_index=True, return_inverse=True)[1:],
        )
    )


@pytest.mark.parametrize(
    "values", [[], [0], [-5, -5], [-3, 0, 70_000], [-(2**63), -1, 2**63 - 1]]
)
def test_integer_encodings_round_trip(values):
    values = np.array(values, np.int64)
    assert unpack_small_ints(pack_small_ints(values)).tolist() == values.tolist()
    assert delta_decode(delta_encode(values)).tolist() == values.tolist()
