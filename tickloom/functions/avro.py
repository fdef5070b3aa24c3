"""Column functions for Avro binary encoding and decoding of flat records.

Spark's own Avro functions require an optional package and accept invalid UTF-8. These functions
need no extra JAR. Byte-level encoding and decoding is vectorized over Arrow batches, one field at
a time; type conversion and validation stay in Spark expressions.
"""

from __future__ import annotations

import json
import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.clock import floor_div

# Supported Avro types, mapped to the Spark types used to pass them to and from the Arrow UDFs.
_WIRE_TYPES = {
    "string": "binary",
    "bytes": "binary",
    "boolean": "bigint",
    "int": "bigint",
    "long": "bigint",
    "timestamp-millis": "bigint",
    "timestamp-micros": "bigint",
    "double": "double",
    "float": "float",
}
_FLOAT_TYPES = {"double": np.dtype("<f8"), "float": np.dtype("<f4")}
# Inclusive (min, max) bounds for types with a narrower range than a long.
_RANGES = {
    "int": (-(2**31), 2**31 - 1),
    "timestamp-millis": (-(2**63 // 1000), 2**63 // 1000),
}
_MAX_VARINT_BYTES = 10


class Field(NamedTuple):
    """An Avro record field. For nullable fields, ``null_branch`` is the index of null in the union."""

    name: str
    kind: str
    null_branch: int | None = None


def parse_schema(schema: str) -> list[Field]:
    """Parse a JSON Avro record schema into its fields. Raise ``ValueError`` for unsupported types."""
    record = json.loads(schema)
    if (
        not isinstance(record, dict)
        or record.get("type") != "record"
        or not record.get("fields")
    ):
        raise ValueError("the Avro schema must be a record with at least one field")
    fields = []
    for field in record["fields"]:
        avro_type, null_branch = field["type"], None
        if isinstance(avro_type, list) and len(avro_type) == 2 and "null" in avro_type:
            null_branch = avro_type.index("null")
            avro_type = avro_type[1 - null_branch]
        if isinstance(avro_type, dict):
            avro_type = avro_type.get("logicalType", avro_type["type"])
        if not isinstance(avro_type, str) or avro_type not in _WIRE_TYPES:
            raise ValueError(
                f"field {field['name']!r} has an unsupported Avro type: {field['type']}"
            )
        fields.append(Field(field["name"], avro_type, null_branch))
    return fields


def from_avro(payload: Column, schema: str) -> Column:
    """Decode an Avro payload into a struct, or return null if it does not start with a valid record."""
    fields = parse_schema(schema)
    wire_schema = ", ".join(
        f"`{field.name}` {_WIRE_TYPES[field.kind]}" for field in fields
    )
    decoded = F.arrow_udf(lambda payloads: _decode(payloads, fields), wire_schema)(
        payload
    )

    is_valid, values = decoded.isNotNull(), []
    for field in fields:
        value = decoded[field.name]
        if field.kind == "string":
            value = value.cast("string")
            is_valid &= value.isNull() | F.is_valid_utf8(value)
        elif field.kind == "timestamp-micros":
            value = F.timestamp_micros(value)
        elif field.kind == "boolean":
            value = value == 1
        elif field.kind in _RANGES:
            is_valid &= value.isNull() | value.between(*_RANGES[field.kind])
            value = (
                value.cast("int") if field.kind == "int" else F.timestamp_millis(value)
            )
        values.append(value.alias(field.name))
    return F.when(is_valid, F.struct(*values))


def to_avro(schema: str) -> Column:
    """Encode the columns named in the schema as Avro, or return null if a required field is null."""
    fields = parse_schema(schema)
    return F.arrow_udf(lambda *columns: _encode(columns, fields), "binary")(
        *map(_to_wire_type, fields)
    )


def _to_wire_type(field: Field) -> Column:
    if field.kind.startswith("timestamp"):
        epoch_micros = F.unix_micros(field.name)
        return (
            floor_div(epoch_micros, 1000)
            if field.kind == "timestamp-millis"
            else epoch_micros
        )
    value = (
        F.col(field.name).cast(field.kind)
        if field.kind in ("int", "boolean")
        else F.col(field.name)
    )
    return value.cast(_WIRE_TYPES[field.kind])


class _Reader:
    """Vectorized reader with one cursor per payload. Each method advances the cursors selected by ``row_mask``."""

    def __init__(self, payloads: pa.Array):
        payloads = payloads.cast(pa.large_binary())
        _, offsets, data = payloads.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            payloads.offset : payloads.offset + len(payloads) + 1
        ]
        # Pad the buffer so a read can safely overrun the last payload; the row is marked invalid afterwards.
        self.data = np.concatenate(
            [np.frombuffer(data or b"", np.uint8), np.zeros(16, np.uint8)]
        )
        self.at, self.end = offsets[:-1], offsets[1:]
        self.ok = payloads.is_valid().to_numpy(zero_copy_only=False)

    def _advance(self, row_mask: np.ndarray, num_bytes: np.ndarray | int) -> None:
        self.ok &= ~row_mask | ((num_bytes >= 0) & (num_bytes <= self.end - self.at))
        self.at = self.at + np.where(row_mask & self.ok, num_bytes, 0)

    def long(self, row_mask: np.ndarray) -> np.ndarray:
        zigzag = np.zeros(len(row_mask), np.uint64)
        length = np.zeros(len(row_mask), np.int64)
        has_more = row_mask & self.ok
        for byte_index in range(_MAX_VARINT_BYTES):
            byte = self.data[self.at + byte_index] * has_more
            zigzag |= (byte & 0x7F).astype(np.uint64) << np.uint64(7 * byte_index)
            length += has_more
            has_more = byte >= 0x80
            if not has_more.any():
                break
        self.ok &= (length < _MAX_VARINT_BYTES) | (byte <= 1)
        self._advance(row_mask, length)
        return (zigzag >> np.uint64(1)).view(np.int64) ^ -(zigzag & np.uint64(1)).view(
            np.int64
        )

    def fixed(self, row_mask: np.ndarray, dtype: np.dtype) -> np.ndarray:
        unaligned_view = np.ndarray(
            len(self.data) - dtype.itemsize, dtype, self.data, strides=(1,)
        )
        values = unaligned_view[self.at]
        self._advance(row_mask, dtype.itemsize)
        return values

    def text(self, row_mask: np.ndarray) -> pa.Array:
        length = self.long(row_mask)
        start = self.at
        self._advance(row_mask, length)
        # Split the buffer into alternating values and gaps, then take the even-indexed segments.
        boundaries = np.append(
            np.column_stack([start, self.at]).ravel(), len(self.data)
        )
        segments = _binary_array(boundaries, self.data)
        return segments.take(
            pa.array(np.arange(0, len(segments), 2), mask=~row_mask)
        ).cast(pa.binary())


def _decode(payloads: pa.Array, fields: list[Field]) -> pa.Array:
    reader = _Reader(payloads)
    columns = []
    for field in fields:
        present = np.ones(len(payloads), bool)
        if field.null_branch is not None:
            branch = reader.long(present)
            reader.ok &= (branch == 0) | (branch == 1)
            present = branch != field.null_branch
        if field.kind in ("string", "bytes"):
            columns.append(reader.text(present))
        elif field.kind == "boolean":
            flags = reader.fixed(present, np.dtype("u1")).astype(np.int64)
            reader.ok &= ~present | (flags <= 1)
            columns.append(pa.array(flags, mask=~present))
        elif field.kind in _FLOAT_TYPES:
            columns.append(
                pa.array(reader.fixed(present, _FLOAT_TYPES[field.kind]), mask=~present)
            )
        else:
            columns.append(pa.array(reader.long(present), mask=~present))
    return pa.StructArray.from_arrays(
        columns, [field.name for field in fields], mask=pa.array(~reader.ok)
    )


def _encode(columns: tuple[pa.Array, ...], fields: list[Field]) -> pa.Array:
    encoded_fields = []
    for column, field in zip(columns, fields):
        if field.kind in ("string", "bytes"):
            encoded = _concat(_encode_varints(pc.binary_length(column)), column)
        elif field.kind == "boolean":
            encoded = _binary_array(
                np.arange(len(column) + 1),
                column.fill_null(0).to_numpy().astype(np.uint8),
            )
        elif field.kind in _FLOAT_TYPES:
            encoded = _encode_floats(column, _FLOAT_TYPES[field.kind])
        else:
            encoded = _encode_varints(column)
        encoded = pc.if_else(column.is_valid(), encoded, None)
        if field.null_branch is not None:
            branch = pc.if_else(
                column.is_valid(), 1 - field.null_branch, field.null_branch
            )
            encoded = _concat(_encode_varints(branch), encoded.fill_null(b""))
        encoded_fields.append(encoded)
    return _concat(*encoded_fields).cast(pa.binary())


def _encode_varints(column: pa.Array) -> pa.Array:
    signed = column.fill_null(0).to_numpy().astype(np.int64)
    zigzag = ((signed << 1) ^ (signed >> 63)).view(np.uint64)
    max_bytes = max(1, -(-int(zigzag.max(initial=0)).bit_length() // 7))
    shifted = zigzag[:, None] >> (np.arange(max_bytes, dtype=np.uint64) * np.uint64(7))
    byte_mask = shifted > 0
    byte_mask[:, 0] = True
    varint_bytes = (shifted.astype(np.uint8) & 0x7F) | (
        (shifted > 0x7F).view(np.uint8) << 7
    )
    return _binary_array(
        np.append(0, byte_mask.sum(axis=1).cumsum()), varint_bytes[byte_mask]
    )


def _encode_floats(column: pa.Array, dtype: np.dtype) -> pa.Array:
    values = column.to_numpy(zero_copy_only=False)
    canonical = np.where(np.isnan(values), np.nan, values).astype(dtype)
    return _binary_array(np.arange(len(values) + 1) * dtype.itemsize, canonical)


def _binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _concat(*arrays: pa.Array) -> pa.Array:
    large_arrays = [array.cast(pa.large_binary()) for array in arrays]
    return pc.binary_join_element_wise(*large_arrays, pa.scalar(b"", pa.large_binary()))


# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
