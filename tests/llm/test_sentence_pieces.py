import hashlib
import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.llm import corpus
from tickloom.llm import arrays, frames, queries, sentence_pieces

MODEL_BYTES = frames.read_vocabulary(queries.PIECE_MODEL)
REFERENCE_TOKENIZER = sentencepiece.SentencePieceProcessor(model_proto=MODEL_BYTES)
MODEL = sentence_pieces.PieceModel(MODEL_BYTES)

fragments = st.sampled_from(
    [
        " ",
        "  ",
        "▁",
        "a",
        "the",
        "ing",
        "=",
        "-",
        "\n",
        "\t",
        "\0",
        "<s>",
        "<0x41>",
        "é",
        "🙂",
        "中",
    ]
)
texts = st.lists(fragments | st.text(max_size=4), max_size=40).map("".join)


@settings(max_examples=400, deadline=None)
@given(st.lists(texts, min_size=1, max_size=5))
@example(
    [
        " " * 1000 + "a",
        "a" * 1001,
        "thering" * 300,
        "=" * 257 + "-" * 255,
        "",
        "ab" * 128,
    ]
)
def test_encode_matches_sentencepiece(batch):
    ids, offsets = MODEL.encode(pa.array(batch).cast(pa.binary()))
    assert [
        ids[start:end].tolist() for start, end in pairwise(offsets)
    ] == REFERENCE_TOKENIZER.encode(batch)


def long_words(rng: random.Random) -> str:
    """Generate a word of random letters and periodic runs, whose tokenization depends on where each run starts."""
    units = ["=", "-", " ", "a", "ab", "the", "ing", "*", ".", "=-", "ana", "_"]
    parts = [rng.choice(units) * rng.randrange(1, 200) for _ in range(rng.randrange(5))]
    parts += [
        "".join(rng.choices("etaoinsr", k=rng.randrange(300)))
        for _ in range(rng.randrange(3))
    ]
    return "".join(rng.sample(parts, len(parts)))


@pytest.mark.parametrize(
    ("window", "overlap"),
    [(sentence_pieces.WINDOW, sentence_pieces.OVERLAP), (21, 2), (9, 6)],
)
def test_long_words_match_sentencepiece_regardless_of_window_boundaries(
    monkeypatch, window, overlap
):
    monkeypatch.setattr(sentence_pieces, "WINDOW", window)
    monkeypatch.setattr(sentence_pieces, "OVERLAP", overlap)
    rng = random.Random(window)
    batch = [long_words(rng) for _ in range(100)]
    ids, offsets = MODEL.encode(pa.array(batch).cast(pa.binary()))
    assert [
        ids[start:end].tolist() for start, end in pairwise(offsets)
    ] == REFERENCE_TOKENIZER.encode(batch)


@pytest.mark.parametrize("unit", ["=", " ", "ana", "thering"])
def test_merge_iterations_do_not_grow_with_periodic_word_length(monkeypatch, unit):
    calls = []
    original_pairs = sentence_pieces.PieceModel._pairs
    monkeypatch.setattr(
        sentence_pieces.PieceModel,
        "_pairs",
        lambda *args: calls.append(1) or original_pairs(*args),
    )
    text = "x" + unit * (100_001 // len(unit))
    assert MODEL.encode(pa.array([text.encode()]))[
        0
    ].tolist() == REFERENCE_TOKENIZER.encode(text)
    assert len(calls) < 20 * sentence_pieces.WINDOW


token_id_strategy = (
    st.sampled_from([0, 1, 2, 35, 198, 172, 259, 264, 28705])
    | st.integers(0, 258)
    | st.integers(0, 31999)
)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.lists(token_id_strategy, max_size=8), min_size=1, max_size=4))
def test_decode_matches_sentencepiece_for_arbitrary_ids(rows):
    flat_ids = np.array([token_id for row in rows for token_id in row], np.uint32)
    assert MODEL.decode(flat_ids, arrays.lengths_to_offsets(list(map(len, rows)))) == [
        REFERENCE_TOKENIZER.decode(row) for row in rows
    ]


def test_edge_case_rows_round_trip(spark):
    rows = corpus.awkward()
    encoded_df = sentence_pieces.encode(corpus.documents(spark, rows), MODEL)
    result = sentence_pieces.decode(
        encoded_df.selectExpr("*", "ids AS copy", "1 AS text"), MODEL
    ).collect()
    actual = [
        (doc_id, np.frombuffer(ids, "<u4").tolist(), text)
        for doc_id, ids, text in result
    ]
    expected = [
        (
            doc_id,
            REFERENCE_TOKENIZER.encode(text or "", add_bos=True, add_eos=True),
            text or "",
        )
        for doc_id, text in rows
    ]
    assert corpus.sorted_rows(actual) == corpus.sorted_rows(expected)


def test_empty_input_returns_no_rows(spark):
    encoded_df = sentence_pieces.encode(corpus.documents(spark, []), MODEL)
    assert sentence_pieces.decode(encoded_df, MODEL).collect() == []


def test_piece_round_trip_query_matches_sentencepiece(spark, data_root):
    data_dir, expected = str(data_root / "sf0.01"), []
    for row in queries.read(spark, data_dir).collect():
        ids = REFERENCE_TOKENIZER.encode(row.text, add_bos=True, add_eos=True)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (np.array(ids, "<u4"), REFERENCE_TOKENIZER.decode(ids).encode())
        )
        expected.append((row.doc_id, len(ids), *digests))
    assert sorted(
        map(tuple, queries.piece_round_trip(spark, data_dir).collect())
    ) == sorted(expected)
