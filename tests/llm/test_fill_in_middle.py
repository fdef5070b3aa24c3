"""Test fill-in-the-middle against a Python string-slicing reference. All text is synthetic."""

import hashlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import awkward, documents, sorted_rows
from tickloom.llm import fill_in_middle, queries
from tickloom.llm.fill_in_middle import MultibyteIndex, SentinelTokens

EDGE_CASE_TEXTS = [
    "é",
    "🙂🙂🙂",
    "a<P>b",
    "<S>",
    "x<M>",
    "<S<M<P",
    "S><",
    "M>P>",
    "é 日本 <",
    "ascii only",
]
ROWS = [
    *awkward(),
    *((100 + n, EDGE_CASE_TEXTS[n % len(EDGE_CASE_TEXTS)]) for n in range(300)),
]


def reference_transform(
    doc_id,
    text,
    seed=1,
    percent=90,
    spm_percent=20,
    markers=SentinelTokens(),
    unit="code_points",
):
    text, digest = text or "", hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    first_draw, second_draw, apply_draw, format_draw = (
        int(digest[8 * i :][:8], 16) for i in range(4)
    )
    if (
        doc_id is None
        or not text
        or any(marker in text for marker in markers)
        or apply_draw % 100 >= percent
    ):
        return doc_id, len(text), "plain", None, None, None, None, text
    if unit == "bytes":
        split_points = (
            len(
                text.encode()[: draw % (len(text.encode()) + 1)].decode(errors="ignore")
            )
            for draw in (first_draw, second_draw)
        )
    else:
        split_points = (draw % (len(text) + 1) for draw in (first_draw, second_draw))
    start, end = sorted(split_points)
    prefix, middle = text[:start], text[start:end]
    segments = [markers.prefix + prefix, markers.suffix + text[end:]]
    fim_format, segments = (
        ("spm", segments[::-1])
        if format_draw % 100 < spm_percent
        else ("psm", segments)
    )
    lengths = len(prefix), len(middle), len(prefix.encode()), len(middle.encode())
    return (
        doc_id,
        len(text),
        fim_format,
        *lengths,
        "".join(segments) + markers.middle + middle,
    )


@given(st.text())
def test_index_stores_only_multibyte_chars_and_converts_all_offsets(text):
    data = text.encode()
    index = MultibyteIndex(np.frombuffer(data, np.uint8))
    assert index.char_places.tolist() == [
        offset for offset, char in enumerate(text) if not char.isascii()
    ]
    assert index.to_bytes(np.arange(len(text) + 1)).tolist() == [
        len(text[:n].encode()) for n in range(len(text) + 1)
    ]
    char_offsets = [len(data[:n].decode(errors="ignore")) for n in range(len(data) + 1)]
    assert index.to_chars(np.arange(len(data) + 1)).tolist() == char_offsets


@pytest.mark.parametrize(
    "options",
    [
        {},
        {
            "unit": "bytes",
            "seed": 7,
            "percent": 100,
            "spm_percent": 50,
            "markers": SentinelTokens("«p»", "«suf»", "«m»"),
        },
    ],
)
def test_edge_case_texts_match_reference_and_round_trip(spark, options):
    transformed_df = fill_in_middle.transform(documents(spark, ROWS), **options)
    assert sorted_rows(transformed_df.collect()) == sorted_rows(
        reference_transform(*row, **options) for row in ROWS
    )
    restored_df = transformed_df.select(
        "doc_id",
        fill_in_middle.restore(markers=options.get("markers", SentinelTokens())),
    )
    assert sorted_rows(restored_df.collect()) == sorted_rows(
        (doc_id, text or "") for doc_id, text in ROWS
    )


def test_handles_empty_input_and_invalid_utf8(spark):
    assert fill_in_middle.transform(documents(spark, [])).collect() == []
    invalid_utf8_df = spark.sql(
        "SELECT 1 AS doc_id, CAST(X'61FF62E697' AS STRING) AS text"
    )
    assert tuple(
        fill_in_middle.transform(invalid_utf8_df).first()
    ) == reference_transform(1, "a�b�")


@pytest.mark.parametrize(
    "markers",
    [("<a>", "<a>", "<m>"), ("##", "<s>", "<m>"), ("ab", "bc", "d"), ("", "s", "m")],
)
def test_rejects_overlapping_or_empty_sentinel_tokens(spark, markers):
    with pytest.raises(ValueError, match="overlap"):
        fill_in_middle.transform(documents(spark, []), markers=SentinelTokens(*markers))


def test_query_digests_match_reference_on_sample_documents(spark, data_root):
    table = pq.read_table(data_root / "sf0.01" / "documents.parquet")
    expected = []
    for doc_id, text in zip(table["doc_id"].to_pylist(), table["text"].to_pylist()):
        row = reference_transform(doc_id, text)
        expected.append(
            (
                *row[:5],
                *(
                    hashlib.sha256(part.encode()).hexdigest()
                    for part in (row[-1], text or "")
                ),
            )
        )
    assert sorted_rows(
        queries.middles_moved(spark, str(data_root / "sf0.01")).collect()
    ) == sorted_rows(expected)
