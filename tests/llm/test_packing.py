import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from deedmill.llm import tokenizing
from deedmill.llm.packing import (
    Piece,
    assemble_sequences,
    pack_sequences,
    pack_documents,
)
from deedmill.llm.tokenizing import BatchEncoder, is_plain_byte_level_bpe
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, get_physical_plan, prose

FRAGMENTS = [
    *"    \n\t\r.<'7é😀\x00\x1c\x85\xa0 　",
    "the",
    "'s",
    "Zq",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request) -> tuple[BatchEncoder, Tokenizer]:
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text()
    encode_per_word = is_plain_byte_level_bpe(tokenizer_json)
    assert encode_per_word == request.param.startswith("byte")
    return BatchEncoder(tokenizer_json, encode_per_word), Tokenizer.from_str(
        tokenizer_json
    )


def assert_valid_packing(
    pieces: list, rows: list[tuple], tokenizer_file: str, capacity: int
) -> float:
    """Assert each token is packed exactly once, with no gaps or overflow. Return the fill ratio."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = Counter()
    actual = Counter()
    sequence_lengths = defaultdict(int)
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.update((doc_id, len(ids), *token) for token in enumerate(ids))
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        assert (piece.length, piece.offset) == (
            len(ids),
            sequence_lengths[piece.sequence_id],
        )
        sequence_lengths[piece.sequence_id] += piece.length
        actual.update(
            (piece.doc_id, piece.doc_tokens, *token)
            for token in enumerate(ids, piece.start)
        )
    assert actual == expected and max(sequence_lengths.values()) <= capacity
    return sum(sequence_lengths.values()) / (capacity * len(sequence_lengths))


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=15).map("".join), min_size=2)
)
def test_batch_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    expected = [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts[1:]
    ]
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts)[1:])] == expected


def test_encodes_word_once_regardless_of_batch_or_punctuation(
    tokenizer_file, monkeypatch
):
    encoder = BatchEncoder(Path(tokenizer_file).read_text(), True)
    recorded_texts = []
    original_encode = encoder._ids

    def record_and_encode(texts):
        recorded_texts.extend(texts.to_pylist())
        return original_encode(texts)

    monkeypatch.setattr(encoder, "_ids", record_and_encode)
    for text in ("a deed, a deed.\nThe deed\nends", "one more deed"):
        list(encoder.encode(pa.array([text])))
    assert "".join(recorded_texts).count("deed") == 1


def test_cache_eviction_does_not_change_token_ids(encoders, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 2_000)
    (encoder, tokenizer), rng = encoders, random.Random(2)
    for _ in range(100):
        texts = ["".join(rng.choices([*FRAGMENTS, *",;:!?a"], k=40)) for _ in range(5)]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == expected


def test_sequence_of_size_class_k_holds_k_pieces():
    lengths = [600, 400, 300, 500, 260, 340, 1_024] * 3
    pieces = [Piece(n, 0, length, length, b"") for n, length in enumerate(lengths)]
    sequences = [
        [piece.length for piece in sequence]
        for sequence in pack_sequences(pieces, 1_024)
    ]
    assert sequences == [[600], [400, 500], [300, 260, 340], [1_024]] * 3


@pytest.mark.parametrize(("max_slack", "least_fill"), [(32, 0.97), (1_024, 0.75)])
def test_packing_preserves_all_tokens_with_little_padding(
    spark, tokenizer_file, max_slack, least_fill
):
    rng = random.Random(6)
    rows = [(n, prose(rng, int(rng.lognormvariate(5.5, 1)))) for n in range(800)]
    packed_df = pack_documents(
        documents(spark, rows).coalesce(2), tokenizer_file, max_slack=max_slack
    )
    assert "Exchange" not in get_physical_plan(packed_df)
    pieces = packed_df.coalesce(1).collect()
    assert assert_valid_packing(pieces, rows, tokenizer_file, 1_024) > least_fill
    assert all(piece.start % 1_024 == 0 for piece in pieces) == (max_slack == 1_024)


def test_assemble_sequences_concatenates_and_pads_pieces(spark, tokenizer_file):
    docs_df = documents(spark, [(1, "Hello world"), (2, "Hi")]).coalesce(1)
    pieces_df = pack_documents(docs_df, tokenizer_file, capacity=8, end_id=50_256)
    (row,) = assemble_sequences(pieces_df, capacity=8, pad_id=7).collect()
    assert np.frombuffer(row.ids, "<u4").tolist() == [
        15_496,
        995,
        50_256,
        17_250,
        50_256,
        7,
        7,
        7,
    ]
    assert row.piece_lengths == [3, 2]


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs, tokenizer_file):
    pieces = pack_documents(odd_docs, tokenizer_file, capacity=100).collect()
    assert_valid_packing(pieces, EDGE_CASE_DOCUMENTS, tokenizer_file, 100)
    assert pack_documents(no_docs, tokenizer_file).collect() == []
