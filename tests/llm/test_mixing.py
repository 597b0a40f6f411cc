from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql.functions import col, desc, lit, when

from ratingflow.llm.mixing import (
    MixConfig,
    cyclic_weights,
    mix_sources,
    named_weights,
    plan_mix,
)
from ratingflow.llm.prefix_sums import with_exclusive_prefix_sums
from ratingflow.llm.queries import MIX_CONFIG
from tests.llm.corpora import EDGE_CASE_DOCS, Doc, corpus, generate_text, words_of
from tests.support import NAN, to_multiset

SOURCES = ["big"] * 12 + ["Zed", "a", "a", "é", "Ａ", "🙂", "🙂", "🙂", None]
DOCS = [
    *EDGE_CASE_DOCS,
    *(
        Doc(i, generate_text(i, 20 + i % 90), source=SOURCES[i % len(SOURCES)])
        for i in range(800)
    ),
    Doc(-1, "", source="mute"),
]


def compute_expected_targets(sizes: Counter) -> dict[str | None, float]:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([3, 1, 2])
        )
    )
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        budget_per_weight = (1.5 * sizes.total() - sum(capped_targets.values())) / sum(
            uncapped_weights.values()
        )
        targets = {
            source: budget_per_weight * weight
            for source, weight in uncapped_weights.items()
        }
        if not (
            newly_capped := {
                source: 2 * sizes[source]
                for source in uncapped_weights
                if targets[source] > 2 * sizes[source]
            }
        ):
            return targets | capped_targets
        capped_targets |= newly_capped


def test_sources_reach_targets_using_full_epochs_first(spark, request):
    rows = plan_mix(corpus(spark, DOCS), MIX_CONFIG).collect()
    assert to_multiset((row.doc_id, row.size) for row in rows) == to_multiset(
        (doc.doc_id, len(words_of(doc.text))) for doc in DOCS
    )
    sizes = Counter()
    rows_by_source = defaultdict(list)
    for row in rows:
        sizes[row.source] += row.size
        rows_by_source[row.source].append(row)
    for source, target in compute_expected_targets(sizes).items():
        source_rows = rows_by_source[source]
        epochs = int(target / max(sizes[source], 1))
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert all(
            epochs <= row.copies <= min(epochs + 1, 2)
            and row.taken == row.copies * row.size
            for row in source_rows
        )

    request.getfixturevalue("many_partitions")
    mixed_df = mix_sources(corpus(spark, DOCS[::-1]), MIX_CONFIG)
    assert mixed_df.columns == corpus(spark, []).columns
    expected = [(row.doc_id, row.source) for row in rows for _ in range(row.copies)]
    assert to_multiset(mixed_df.select("doc_id", "source")) == to_multiset(expected)


def test_sampling_is_weighted_by_quality(spark):
    docs_df = corpus(
        spark,
        [Doc(i, "a b", source="web" if i < 3000 else "unwanted") for i in range(3100)],
    )
    docs_df = docs_df.withColumn(
        "score", lit([4.0, 1.0, None, NAN, -1.0, 0.0])[(col("doc_id") % 6).cast("int")]
    )
    config = MixConfig(named_weights({"web": 1}), budget_share=0.1, quality="score")
    sampled_rows = plan_mix(docs_df, config).filter("copies > 0").collect()
    bucket_counts = Counter(row.doc_id % 6 for row in sampled_rows)
    assert len(sampled_rows) == 310 and {row.source for row in sampled_rows} == {"web"}
    # The exclusion probability at weight 4 is the fourth power of that at weight 1.
    assert 1 - bucket_counts[0] / 500 == pytest.approx(
        (1 - bucket_counts[1] / 500) ** 4, abs=0.12
    )
    assert bucket_counts[0] + bucket_counts[1] > 305


@pytest.mark.parametrize("docs", [[], [Doc(1, None)]])
def test_handles_empty_corpus_and_null_text(spark, docs):
    plan_df = plan_mix(corpus(spark, docs), MixConfig(cyclic_weights([1])))
    assert [row.taken for row in plan_df.collect()] == [0] * len(docs)


def test_prefix_sums_accumulate_across_partitions(spark, many_partitions):
    df = spark.range(600).select(
        when(col("id") % 3 > 0, "hot").alias("group"), (col("id") % 50).alias("n")
    )
    expected, totals = [], Counter()
    for group, n in sorted(df.collect(), key=lambda row: -row.n):
        expected.append((group, n, totals[group]))
        totals[group] += n
    assert to_multiset(
        with_exclusive_prefix_sums(df, [desc("n")], ["group"], before=col("n"))
    ) == to_multiset(expected)
