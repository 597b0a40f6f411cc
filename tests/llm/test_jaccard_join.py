import random

import pytest

from ratingflow.llm.jaccard_join import drop_near_duplicates, link_near_duplicates
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    Doc,
    corpus,
    replace_random_words,
    generate_text,
)
from tests.support import to_multiset

COLUMNS = "doc_id", "n_shingles", "component_id", "n_links"


def brute_force_jaccard_components(
    docs: list[Doc], shingle_size: int = 5, threshold_pct: int = 80
) -> list[tuple]:
    def is_similar(a: set, b: set) -> bool:
        overlap = len(a & b)
        return overlap > 0 and 100 * overlap >= threshold_pct * (
            len(a) + len(b) - overlap
        )

    doc_words = [(doc.text or "").encode().lower().split() for doc in docs]
    shingle_sets = [
        {
            b" ".join(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
            if words
        }
        for words in doc_words
    ]
    links = [
        [j for j, b in enumerate(shingle_sets) if i != j and is_similar(a, b)]
        for i, a in enumerate(shingle_sets)
    ]
    components = [{i} for i in range(len(docs))]
    for i, neighbours in enumerate(links):
        merged = components[i].union(*(components[j] for j in neighbours))
        for member in merged:
            components[member] = merged
    component_ids = [
        min(
            (docs[i].doc_id for i in component if docs[i].doc_id is not None),
            default=None,
        )
        for component in components
    ]
    return list(
        zip(
            [doc.doc_id for doc in docs],
            map(len, shingle_sets),
            component_ids,
            map(len, links),
        )
    )


def make_numbered_words(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


def test_links_match_brute_force(spark):
    docs = [
        *EDGE_CASE_DOCS,
        *(
            Doc(100 + i, replace_random_words(generate_text(i % 9, 200), i, i % 7))
            for i in range(70)
        ),
        *(
            Doc(300 - i, make_numbered_words("chain", 8 * i, 8 * i + 100))
            for i in range(25)
        ),
        Doc(1, make_numbered_words("exactly", 0, 84)),
        Doc(2, make_numbered_words("exactly", 0, 104)),
        Doc(3, make_numbered_words("nearly", 0, 83)),
        Doc(4, make_numbered_words("nearly", 0, 104)),
        Doc(5, "É a"),
        Doc(6, "é A"),
    ]
    expected = brute_force_jaccard_components(docs)
    assert {(2, 100, 1, 1), (4, 100, 4, 0), (300, 96, 276, 1)} <= set(expected)
    assert to_multiset(
        link_near_duplicates(corpus(spark, docs)).select(*COLUMNS)
    ) == to_multiset(expected)


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (1, 55)])
def test_tiling_large_groups_preserves_all_links(
    spark, many_partitions, width, percent
):
    rng = random.Random(0)
    docs = [
        Doc(i, replace_random_words(generate_text("hot", 120), i, i % 5))
        for i in range(250)
    ]
    docs += [
        Doc(1000 + i, " ".join(rng.choices("abcdefghijklmnop", k=rng.randrange(9))))
        for i in range(200)
    ]
    result_df = link_near_duplicates(
        corpus(spark, docs), width, percent, tile_rows=40, block_bytes=15_000
    )
    assert to_multiset(result_df.select(*COLUMNS)) == to_multiset(
        brute_force_jaccard_components(docs, width, percent)
    )


def test_keeps_one_row_per_component_with_all_columns(spark):
    duplicates = [Doc(9005, "ONE\n", "", ""), Doc(None, generate_text("nameless", 150))]
    assert to_multiset(
        drop_near_duplicates(corpus(spark, EDGE_CASE_DOCS))
    ) == to_multiset(corpus(spark, set(EDGE_CASE_DOCS) - set(duplicates)))


def test_empty_corpus_returns_no_rows(spark):
    assert link_near_duplicates(corpus(spark, [])).count() == 0
