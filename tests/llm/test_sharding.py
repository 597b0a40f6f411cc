import random
from collections import Counter, defaultdict

import pytest

from ratingflow.llm.sharding import assign_shards, link_exact_duplicates, write_shards
from tests.llm.corpora import EDGE_CASE_DOCS, Doc, corpus, generate_text
from tests.support import to_multiset

SMALL_GROUPS = [Doc(i, generate_text(i % 40, 30)) for i in range(110)]
DOCS = [
    *EDGE_CASE_DOCS,
    *SMALL_GROUPS,
    *(
        Doc(i, "one third" if i % 5 < 2 else generate_text(i, i % 70))
        for i in range(200, 900)
    ),
]


def run_assign_shards(spark, docs: list[Doc], num_shards: int, **options: object):
    docs_df = corpus(spark, docs)
    return assign_shards(docs_df, link_exact_duplicates(docs_df), num_shards, **options)


def test_balances_row_counts_and_colocates_small_duplicate_groups(
    spark, request, tmp_path
):
    assignment_df = run_assign_shards(spark, DOCS, 7)
    rows = assignment_df.collect()
    expected_sizes = [(doc.doc_id, len((doc.text or "").encode()) + 16) for doc in DOCS]
    assert to_multiset((row.doc_id, row.size) for row in rows) == to_multiset(
        expected_sizes
    )
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert slots_by_shard.keys() == set(range(7)) and {
        len(slots) - len(DOCS) // 7 for slots in slots_by_shard.values()
    } <= {0, 1}
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    shard_by_doc_id = {row.doc_id: row.shard for row in rows}
    assert len({(doc.text, shard_by_doc_id[doc.doc_id]) for doc in SMALL_GROUPS}) == 40

    write_shards(corpus(spark, DOCS), assignment_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert to_multiset(written_df.select("document.*")) == to_multiset(
        corpus(spark, DOCS)
    )
    assert to_multiset(
        written_df.select("document.doc_id", "shard", "slot")
    ) == to_multiset(assignment_df.select("doc_id", "shard", "slot"))

    request.getfixturevalue("many_partitions")
    assert to_multiset(run_assign_shards(spark, DOCS[::-1], 7)) == to_multiset(rows)


def test_balances_shard_bytes_to_within_one_document(spark):
    rows = run_assign_shards(
        spark, DOCS[len(EDGE_CASE_DOCS) :], 7, law="bytes"
    ).collect()
    sizes = Counter()
    for row in rows:
        sizes[row.shard] += row.size
    assert all(
        abs(sizes[shard] - sizes.total() / 7) <= max(row.size for row in rows)
        for shard in range(7)
    )


def test_label_propagation_cuts_far_fewer_links_than_random_assignment(spark):
    rng = random.Random(0)
    pairs = [
        (i, i // 10 * 10 + rng.randrange(10)) for i in range(400) for _ in range(4)
    ]
    links_df = spark.createDataFrame(
        [*pairs, (1, None), (2, 9999)], "doc_id long, other_id long"
    )
    assignment_df = assign_shards(
        corpus(spark, [Doc(i, "") for i in range(400)]), links_df, 4, max_rounds=6
    )
    shard_by_doc_id = dict(assignment_df.select("doc_id", "shard").collect())
    assert set(Counter(shard_by_doc_id.values()).values()) == {100}
    assert sum(shard_by_doc_id[a] != shard_by_doc_id[b] for a, b in pairs) < 0.25 * len(
        pairs
    )


@pytest.mark.parametrize("count", [0, 3])
def test_handles_fewer_documents_than_shards(spark, count):
    assignment_df = run_assign_shards(spark, [Doc(i, "same") for i in range(count)], 40)
    assert to_multiset(assignment_df.select("shard", "slot")) == to_multiset(
        (i, 0) for i in range(count)
    )
