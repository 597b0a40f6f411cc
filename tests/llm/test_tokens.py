import json
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql.functions import crc32
from tokenizers import Tokenizer

from ratingflow.llm.kernels.encoder import Encoder
from ratingflow.llm.kernels.range_coder import (
    MAX_VOCABULARY,
    CorruptBlock,
    decode_block,
    encode_block,
)
from ratingflow.llm.packing import (
    BestFitPacker,
    Piece,
    assemble_sequences,
    pack_documents,
)
from ratingflow.llm.queries import END_ID, PACKING_TOKENIZER, STORAGE_TOKENIZER
from ratingflow.llm.token_files import read_token_files, write_token_files
from ratingflow.llm.tokenizer import tokenizer_path
from tests.llm.corpora import EDGE_CASE_DOCS, Doc, corpus, generate_text

DOCS = EDGE_CASE_DOCS + [
    Doc(i * 37 % 400, generate_text(i, i * 7 % 130)) for i in range(400)
]

# Includes two combining marks and two non-ASCII whitespace characters.
FRAGMENTS = [
    *" \n\t\r.,!'-#a sAÉéßΣİЖ1\x00\x1c\x85\xa0\xad日🙂",
    *map(chr, (0x301, 0x338, 0x2028, 0x3000)),
]
FRAGMENTS += ["'ll", "word", "  ", "<|endoftext|>"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text()


@cache
def tokenizers_of(name: str) -> tuple[Tokenizer, Encoder]:
    """Return the reference tokenizer and an encoder whose small word cache forces frequent evictions."""
    return Tokenizer.from_file(tokenizer_path(name)), Encoder(
        Path(tokenizer_path(name)).read_text(), slot_bits=5
    )


def plain_ids(name: str, text: str | None) -> list[int]:
    return tokenizers_of(name)[0].encode(text or "", add_special_tokens=False).ids + [
        END_ID
    ]


def token_ids_to_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, STORAGE_TOKENIZER])
@settings(max_examples=400, deadline=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=5))
def test_wordwise_encoding_matches_reference_tokenizer(name, texts):
    encoder = tokenizers_of(name)[1]
    ids, offsets = encoder.encode(pa.array([text.encode() for text in texts]), END_ID)
    assert encoder.wordwise
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        plain_ids(name, text) for text in texts
    ]


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(Path(tokenizer_path(STORAGE_TOKENIZER)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    ids, _ = Encoder(json.dumps(config)).encode(pa.array([b"one, two.\nthree"]), END_ID)
    assert ids.tolist() == Tokenizer.from_str(json.dumps(config)).encode(
        "one, two.\nthree"
    ).ids + [END_ID]


@pytest.mark.parametrize("vocabulary", [1, 2, 50_257, MAX_VOCABULARY])
@pytest.mark.parametrize("count", [0, 1, 385, 20_011])
def test_blocks_round_trip(count, vocabulary):
    rng = np.random.default_rng(count)
    skewed_ids = np.where(rng.random(count) < 0.01, vocabulary - 1, 0)
    for ids in (rng.integers(0, vocabulary, count), skewed_ids):
        assert np.array_equal(decode_block(encode_block(ids, vocabulary)), ids)


def test_each_context_order_improves_compression():
    rng, count = np.random.default_rng(0), 300_000
    order0_ids = rng.integers(0, 16, count)
    # A prime period makes the lanes start at offsets throughout the cycle, so they learn it from each other.
    order1_ids = np.resize(rng.permutation(997), count)
    order2_ids = np.resize(
        np.column_stack([rng.permutation(997) + 1, np.zeros(997, int)]).ravel()[:-1],
        count,
    )
    bits_per_token = [
        8 * len(encode_block(ids, 50_000)) / count
        for ids in (order0_ids, order1_ids, order2_ids)
    ]
    assert (
        bits_per_token[0] < 4.5 and bits_per_token[1] < 0.5 and bits_per_token[2] < 0.6
    )


def test_detects_block_corruption():
    block = encode_block(np.arange(1000), 1000)
    # Simulate corruption with single-bit flips and truncation.
    flipped = [
        block[:i] + bytes([block[i] ^ 1]) + block[i + 1 :]
        for i in range(0, len(block), 7)
    ]
    for corrupted in [*flipped, block[:-1], b""]:
        with pytest.raises(CorruptBlock):
            decode_block(corrupted)
    with pytest.raises(ValueError):
        encode_block(np.array([5]), 5)


def test_token_files_round_trip_in_doc_id_order(spark, many_partitions, tmp_path):
    path = str(tmp_path / "tokens")
    tokenizer = tokenizer_path(STORAGE_TOKENIZER)
    write_token_files(corpus(spark, DOCS), path, tokenizer, END_ID, block_bytes=20_000)
    rows = sorted(read_token_files(spark, path).collect(), key=lambda row: row.start)
    assert [row.doc_id for row in rows] == sorted(
        (doc.doc_id for doc in DOCS), key=lambda i: (i is None, i)
    )
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]
    expected = Counter(
        (doc.doc_id, token_ids_to_bytes(plain_ids(STORAGE_TOKENIZER, doc.text)))
        for doc in DOCS
    )
    assert Counter((row.doc_id, bytes(row.ids)) for row in rows) == expected
    with pytest.raises(AnalysisException):
        write_token_files(corpus(spark, []), path, tokenizer, END_ID)

    blocks = pq.read_table(path).to_pylist()
    assert len(blocks) > 5
    # Simulate corruption by dropping a byte from one block.
    blocks[3]["coded"] = blocks[3]["coded"][:40] + blocks[3]["coded"][41:]
    pq.write_table(pa.Table.from_pylist(blocks), tmp_path / "damaged.parquet")
    with pytest.raises(PythonException, match="CorruptBlock"):
        read_token_files(spark, str(tmp_path / "damaged.parquet")).collect()


def test_best_fit_selects_tightest_window_and_closes_fullest():
    packer = BestFitPacker(capacity=10, limit=2)
    closed = list(
        packer.pack(
            Piece(0, 0, length, length, b"") for length in (5, 7, 2, 6, 10, 4, 3)
        )
    )
    assert [[piece.length for piece in window] for window in closed] == [
        [7, 2],
        [10],
        [6, 4],
    ]
    assert [[piece.length for piece in window] for window in packer.leftovers()] == [
        [5, 3]
    ]


def test_packing_includes_each_token_once_with_little_padding(spark, many_partitions):
    capacity = 512
    pieces = pack_documents(
        corpus(spark, DOCS),
        tokenizer_path(PACKING_TOKENIZER),
        END_ID,
        capacity,
        open_windows=8,
    )
    rows = sorted(pieces.collect(), key=lambda row: row.offset)
    expected = Counter(
        (doc.doc_id, start, len(ids), token_ids_to_bytes(ids[start : start + capacity]))
        for doc in DOCS
        for ids in [plain_ids(PACKING_TOKENIZER, doc.text)]
        for start in range(0, len(ids), capacity)
    )
    assert (
        Counter((row.doc_id, row.start, row.doc_tokens, bytes(row.ids)) for row in rows)
        == expected
    )

    sequences = defaultdict(bytes)
    for row in rows:
        assert (4 * row.offset, 4 * row.length) == (
            len(sequences[row.sequence_id]),
            len(row.ids),
        )
        sequences[row.sequence_id] += row.ids
    assert max(map(len, sequences.values())) == 4 * capacity
    assert sum(row.length for row in rows) > 0.97 * capacity * len(sequences)

    def pad_sequence(ids: bytes) -> bytes:
        return (
            ids
            if len(ids).bit_count() == 1
            else ids + token_ids_to_bytes([7] * (capacity - len(ids) // 4))
        )

    assembled = assemble_sequences(pieces, pad_id=7, capacity=capacity).select(
        "sequence_id", crc32("ids")
    )
    assert dict(assembled.collect()) == {
        key: zlib.crc32(pad_sequence(ids)) for key, ids in sequences.items()
    }


def test_empty_corpus_produces_no_pieces_or_blocks(spark, tmp_path):
    assert (
        pack_documents(
            corpus(spark, []), tokenizer_path(PACKING_TOKENIZER), END_ID
        ).count()
        == 0
    )
    write_token_files(
        corpus(spark, []),
        str(tmp_path / "tokens"),
        tokenizer_path(STORAGE_TOKENIZER),
        END_ID,
    )
    assert read_token_files(spark, str(tmp_path / "tokens")).count() == 0
