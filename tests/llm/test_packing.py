import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm import corpus
from tickloom.llm import frames, packing, queries


def reference_pieces(rows, vocabulary_name, capacity):
    tokenizer = Tokenizer.from_buffer(frames.read_vocabulary(vocabulary_name))
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece_ids = np.array(token_ids[start : start + capacity], "<u4")
            yield doc_id, piece_index, start, len(piece_ids), piece_ids.tobytes()


def assert_contiguous_packing(packed_rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return len(sequence_lengths)


def test_best_two_fit_replaces_smallest_item_with_tighter_pair():
    # Greedy packing would give 5+4, 4+3+2 and 2.
    assert packing.best_two_fit({5: 1, 4: 2, 3: 1, 2: 2}, 10) == [
        ({5: 1, 3: 1, 2: 1}, 1),
        ({4: 2, 2: 1}, 1),
    ]


@given(st.lists(st.integers(1, 30), max_size=40))
def test_best_two_fit_matches_item_by_item_reference(lengths):
    remaining, expected_bins = sorted(lengths, reverse=True), []
    while remaining:
        bin_items = []
        for length in list(remaining):
            if sum(bin_items) + length <= 30:
                bin_items.append(remaining.pop(remaining.index(length)))
        pairs = [
            pair
            for pair in combinations(remaining, 2)
            if bin_items[-1] < sum(pair) <= 30 - sum(bin_items[:-1])
        ]
        if len(bin_items) > 1 and pairs:
            pair = max(pairs, key=lambda pair: (sum(pair), pair))
            remaining = sorted(
                (
                    Counter(remaining) - Counter(pair) + Counter([bin_items.pop()])
                ).elements(),
                reverse=True,
            )
            bin_items += pair
        expected_bins.append(Counter(bin_items))
    assert [
        pattern
        for pattern, repeats in packing.best_two_fit(Counter(lengths), 30)
        for _ in range(repeats)
    ] == expected_bins


@given(st.dictionaries(st.integers(1, 40), st.integers(1, 10**9)))
def test_plan_assigns_every_item_once_and_has_bounded_size(counts):
    plan = packing.best_two_fit(counts, 40)
    assigned_counts = Counter()
    for pattern, repeats in plan:
        assert repeats > 0 and sum(pattern.elements()) <= 40
        assigned_counts.update({length: n * repeats for length, n in pattern.items()})
    assert assigned_counts == counts and len(plan) <= 4 * 40


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_rows_match_reference_tokenizer_and_pack_contiguously(
    spark, name, by_word
):
    rows = [
        *corpus.awkward(),
        (50, "It's ΟΔΟΣ <|endoftext|>x ́a İ b\x85c"),
        (53, "a ~ b~ ~~ e.g., é., !. x.'s a..b"),
        (51, "a " * 63),
        (52, "a " * 64),
    ]
    pieces_df = packing.tokenize(
        corpus.documents(spark, rows), frames.read_vocabulary(name), 64, by_word=by_word
    )
    packed_df = packing.pack(
        pieces_df.selectExpr("*", "1 AS rank", "2 AS row", "3 AS offset"), 64
    )
    packed_rows = packed_df.collect()
    assert corpus.sorted_rows(
        (*row[:4], bytes(row.ids)) for row in packed_rows
    ) == corpus.sorted_rows(reference_pieces(rows, name, 64))
    assert_contiguous_packing(packed_rows, 64)
    ids_by_sequence = {
        row.sequence_id: row.ids for row in packing.build_sequences(packed_df).collect()
    }
    assert all(
        ids_by_sequence[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed_rows
    )


def test_handles_empty_input_and_rejects_oversized_piece(spark):
    assert queries.pack_documents(corpus.documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        packing.pack(
            spark.createDataFrame([(1, 0, 9)], "doc_id long, piece int, length long"), 8
        )


def test_query_sequence_count_is_near_lower_bound(spark, data_root):
    sf_dir = str(data_root / "sf0.01")
    rows = queries.read(spark, sf_dir).select("doc_id", "text").collect()
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in reference_pieces(rows, queries.PACKING_VOCABULARY, 2048)
    ]
    packed_rows = queries.packed_pieces(spark, sf_dir).collect()
    assert sorted(row[:5] for row in packed_rows) == sorted(expected)
    assert (
        assert_contiguous_packing(packed_rows, 2048)
        <= sum(row.length for row in packed_rows) / 2048 * 1.002 + 1
    )
