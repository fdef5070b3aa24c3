"""Test token files against the tokenizers library and a reference decoder for the block format. All text is synthetic."""

import struct
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from tests.llm.corpus import awkward, documents, generate_text
from tickloom.llm import frames, patched_blocks, queries, token_files
from tickloom.llm.byte_tokens import TextEncoder
from tickloom.session import scoped_settings

VOCABULARY = frames.read_vocabulary(queries.BYTE_VOCABULARY)
REFERENCE_TOKENIZER = Tokenizer.from_buffer(VOCABULARY)
ENCODE = TextEncoder(VOCABULARY).open()
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    "\r",
    "\x1c",
    "\x85",
    "\xa0",
    " ",
    "　",
    "'s",
    "'",
    "ll",
    "the",
    "É",
    "7",
]
FRAGMENTS += [".", ",", "...", "<", "<|endoftext|>", "日本", "🙂", "—", "\x00"]


def library_ids(text):
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


def reference_decode_block(data: bytes):
    """Decode one block with plain integer arithmetic and return its values, bit width and exception positions."""
    base, width, num_exceptions, high_bytes = struct.unpack_from("<IBBB", data)
    packed = int.from_bytes(data[7 : 7 + 32 * width], "little")
    exception_data = data[7 + 32 * width :]
    values = [
        base + (packed >> position * width) % (1 << width) for position in range(256)
    ]
    assert len(exception_data) == num_exceptions * (1 + high_bytes)
    for i, position in enumerate(exception_data[:num_exceptions]):
        values[position] += (
            int.from_bytes(
                exception_data[num_exceptions + i * high_bytes :][:high_bytes], "little"
            )
            << width
        )
    return values, width, list(exception_data[:num_exceptions])


@pytest.mark.parametrize("percentile", [1, 50, 90, 100])
@pytest.mark.parametrize("count", [0, 1, 255, 256, 257, 70_001])
def test_blocks_match_format_and_support_range_decoding(count, percentile):
    rng = np.random.default_rng(count)
    values = (rng.integers(0, 2**32, count) >> rng.integers(0, 33, count)).astype(
        np.uint32
    )
    values[512:1024], values[1024:1100], values[1280:1536] = (
        77,
        2**32 - 1,
        values[1280:1536] % 9 + 10**9,
    )
    data, index = patched_blocks.encode(values, percentile)
    assert len(index) == -(-count // 256) + 1 and index[-1] == len(data)
    for block, (start, end) in enumerate(zip(index[:12], index[1:])):
        expected = values[256 * block :][:256].tolist()
        actual, width, exceptions = reference_decode_block(data[start:end].tobytes())
        deltas = [value - min(expected) for value in actual]
        assert actual[: len(expected)] == expected
        assert width == sorted(deltas)[-(-percentile * 256 // 100) - 1].bit_length()
        assert exceptions == [
            position for position, delta in enumerate(deltas) if delta >> width
        ]
    for start, stop in [
        (0, count),
        *np.sort(rng.integers(0, count + 1, (20, 2))).tolist(),
    ]:
        assert np.array_equal(
            patched_blocks.decode(data, index, start, stop), values[start:stop]
        )


def test_outliers_do_not_increase_bit_width_and_decode_skips_other_blocks():
    values = (50_000 + np.arange(2560) % 8).astype(np.uint32)
    values[::100] = 4_000_000_000
    data, index = patched_blocks.encode(values)
    assert len(data) < 2560 * 4 / 8
    data[: index[3]], data[index[4] :] = 0xFF, 0xFF
    assert np.array_equal(
        patched_blocks.decode(data, index, 770, 1024), values[770:1024]
    )


@settings(max_examples=1000, deadline=None)
@example(["a\n\n", "", "b"])
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_chunked_encoding_matches_library_encoding_of_whole_texts(texts):
    ids, offsets = ENCODE(pa.array([text.encode() for text in texts], pa.binary()))
    assert [row.tolist() for row in np.split(ids, offsets[1:-1])] == list(
        map(library_ids, texts)
    )


def test_other_vocabulary_types_fall_back_to_whole_text_encoding():
    vocabulary = frames.read_vocabulary(queries.PACKING_VOCABULARY)
    text = generate_text(4, 50)
    ids, _ = TextEncoder(vocabulary).open()(pa.array([text.encode()]))
    assert (
        ids.tolist()
        == Tokenizer.from_buffer(vocabulary).encode(text, add_special_tokens=False).ids
    )


def stored(spark, path, *bounds):
    rows = token_files.read(spark, str(path), *bounds).orderBy("start").collect()
    return [
        (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) for row in rows
    ]


def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path):
    rows = [
        *awkward(),
        (2**63 - 1, "last"),
        (-(2**63), "first"),
        (4, "another text of this id"),
        (50, "=" * 3_000_000),
    ]
    with scoped_settings(spark, NO_COALESCE_CONF):
        token_files.write(
            documents(spark, rows),
            str(tmp_path),
            VOCABULARY,
            end_id=50256,
            segments_per_file=1,
        )
    actual = stored(spark, tmp_path)
    expected = [(doc_id, [*library_ids(text), 50256]) for doc_id, text in rows]
    assert sorted(((doc_id, ids) for doc_id, _, ids in actual), key=repr) == sorted(
        expected, key=repr
    )
    assert [row[0] for row in actual] == [
        *sorted(row[0] for row in rows if row[0] is not None),
        None,
        None,
    ]
    assert [row[1] for row in actual] == list(
        accumulate((len(row[2]) for row in actual[:-1]), initial=0)
    )

    segments = [
        segment
        for path in sorted(tmp_path.glob("data/part-*"))
        for segment in token_files.segments(path.read_bytes())
    ]
    ids_without_spark = np.concatenate(
        [segment.ids(0, len(segment.offsets) - 1) for segment in segments]
    )
    assert ids_without_spark.tolist() == [
        token_id for row in actual for token_id in row[2]
    ]


def test_range_read_prunes_other_files_and_corruption_is_detected(spark, tmp_path):
    with scoped_settings(spark, NO_COALESCE_CONF):
        token_files.write(
            documents(spark, [(n, generate_text(n, 90)) for n in range(200)]),
            str(tmp_path),
            VOCABULARY,
        )
    all_rows = stored(spark, tmp_path)
    last_file = max(tmp_path.glob("data/part-*"))
    corrupted = bytearray(last_file.read_bytes())
    corrupted[-9] ^= 1
    last_file.write_bytes(corrupted)
    Path(last_file.parent, f".{last_file.name}.crc").unlink()
    assert (
        stored(spark, tmp_path, 31, 120) == all_rows[31:121]
        and stored(spark, tmp_path, None, 0) == all_rows[:1]
    )
    assert stored(spark, tmp_path, 500, None) == []
    with pytest.raises(PySparkException, match="damaged"):
        stored(spark, tmp_path)
    with pytest.raises(ValueError, match="cut off"):
        list(token_files.segments(corrupted[:20]))


def test_single_file_is_splittable_at_any_byte_offset(spark, tmp_path):
    rows = [(n, generate_text(n, 40)) for n in range(12)]
    with scoped_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        token_files.write(
            documents(spark, rows), str(tmp_path), VOCABULARY, segment_ids=250
        )
    (content,) = (path.read_bytes() for path in tmp_path.glob("data/part-*"))
    assert all(segment.offsets[-1] <= 250 for segment in token_files.segments(content))
    all_rows = stored(spark, tmp_path)
    marker_pos = content.index((tmp_path / "marker").read_bytes())
    assert [(doc_id, ids) for doc_id, _, ids in all_rows] == [
        (n, [*library_ids(text), 0]) for n, text in rows
    ]
    for split_offset in (
        -300,
        0,
        1,
        16,
        token_files.MARKER_BYTES - 1,
        token_files.MARKER_BYTES,
    ):
        with scoped_settings(
            spark, {"spark.sql.files.maxPartitionBytes": str(marker_pos + split_offset)}
        ):
            split_rows = (
                token_files.read(spark, str(tmp_path))
                .selectExpr("*", "spark_partition_id() AS task")
                .collect()
            )
        assert (
            sorted(
                (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist())
                for row in split_rows
            )
            == all_rows
        )
        assert len({row.task for row in split_rows}) > 3
    with pytest.raises(ValueError, match="damaged"):
        list(
            token_files.segments(
                content[: marker_pos - 1]
                + bytes([content[marker_pos - 1] ^ 1])
                + content[marker_pos:]
            )
        )


def test_write_handles_empty_input_and_invalid_utf8_and_rejects_existing_path(
    spark, tmp_path
):
    token_files.write(documents(spark, []), str(tmp_path / "none"), VOCABULARY)
    assert stored(spark, tmp_path / "none") == []
    invalid_utf8_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    token_files.write(invalid_utf8_df, str(tmp_path / "one"), VOCABULARY)
    with pytest.raises(PySparkException, match="already exists"):
        token_files.write(documents(spark, []), str(tmp_path / "one"), VOCABULARY)
    assert stored(spark, tmp_path / "one") == [(1, 0, [*library_ids("a�b"), 0])]


def test_token_file_round_trip_query_matches_library(spark, data_root):
    table = pq.read_table(data_root / "sf0.01" / "documents.parquet").sort_by("doc_id")
    ids = [
        np.array([*library_ids(text), 0], "<u4") for text in table["text"].to_pylist()
    ]
    sizes = list(map(len, ids))
    expected = zip(
        table["doc_id"].to_pylist(),
        accumulate(sizes, initial=0),
        sizes,
        map(zlib.crc32, ids),
    )
    actual = (
        queries.token_file_round_trip(spark, str(data_root / "sf0.01"))
        .orderBy("doc_id")
        .collect()
    )
    assert list(map(tuple, actual)) == list(expected)
