"""Combining network that routes requests from many blocks to each key's bucket and routes responses back.

Requests are batched into compressed messages, one per sender and destination node. If every block wrote to
every bucket, the message count would grow quadratically with the corpus. Each sender therefore has a bounded
fan-out, and more buckets are reached through additional shuffles, as in a butterfly network. Every node
deduplicates its requests, so a hot key requested by all blocks arrives only once from each of a few senders.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from tickloom.llm import arrays, frames
from tickloom.sources.scratch import ScratchDir

FAN_OUT = 8192
TAG_BITS = 32
# A message holds ``count`` of its sender's requests, starting at index ``first``. A reply holds their responses.
MESSAGE_DDL = "node long, sender long, first long, count long, load binary"
MESSAGE_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["node", "sender", "first", "count"], pa.int64()),
        "load": pa.binary(),
    }
)


class RequestType(NamedTuple):
    """Schema and handlers for one type of request. A request's ``key`` is a bucket followed by a ``TAG_BITS`` tag.

    ``merge`` returns the combined requests, sorted by key, and the index of each input request among them.
    ``answer`` returns a uint32 response for each request in a bucket; most responses are expected to be 0.
    """

    schema: pa.Schema
    merge: Callable[[pa.RecordBatch], tuple[pa.RecordBatch, np.ndarray]]
    answer: Callable[[pa.RecordBatch], np.ndarray]


@dataclass(frozen=True)
class CombiningNetwork:
    levels: int
    fan_out: int

    @classmethod
    def reaching(cls, num_buckets: int, max_fan_out: int = FAN_OUT) -> CombiningNetwork:
        """Build the network with the fewest levels, then the smallest fan-out, that covers ``num_buckets``."""
        levels = next(
            levels for levels in count(1) if max_fan_out**levels >= num_buckets
        )
        return cls(
            levels,
            next(fan_out for fan_out in count(1) if fan_out**levels >= num_buckets),
        )

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        hashes = arrays.mix64(hashes)
        tag_bits = np.uint64(TAG_BITS)
        bucket = (hashes >> tag_bits) % np.uint64(self.fan_out**self.levels)
        return (bucket << tag_bits | hashes & (1 << TAG_BITS) - 1).view(np.int64)

    def send(self, sender: int, requests: pa.RecordBatch, level: int = 1) -> pa.Table:
        """Pack ``requests``, which must be sorted by key, into one message per destination node.

        Each level resolves one more digit of the bucket id. The remaining digits are derived from the sender.
        """
        num_lanes = self.fan_out ** (self.levels - level)
        lane = (
            sender if level > 1 else arrays.mix64(np.array([sender], np.uint64)).item()
        ) % num_lanes
        nodes = (requests["key"].to_numpy() >> TAG_BITS) // num_lanes * num_lanes + lane
        bounds = arrays.run_offsets(nodes)
        headers = [
            nodes[bounds[:-1]],
            np.full(len(bounds) - 1, sender),
            bounds[:-1],
            np.diff(bounds),
        ]
        return pa.table(
            [*headers, _serialize_requests(requests, bounds)], schema=MESSAGE_SCHEMA
        )

    def ask(
        self,
        messages: DataFrame,
        request_type: RequestType,
        scratch: ScratchDir,
        level: int = 1,
    ) -> DataFrame:
        """Return replies to ``messages``, with the requester as ``node``. Decode them with ``unpack_responses``."""

        def merge_requests(received: pa.Table) -> tuple[pa.RecordBatch, np.ndarray]:
            return request_type.merge(
                _deserialize_requests(received.sort_by("sender"), request_type.schema)
            )

        def handle_requests(received: pa.Table) -> pa.Table:
            requests, inverse = merge_requests(received)
            return _build_replies(received, request_type.answer(requests)[inverse])

        def forward_requests(received: pa.Table) -> pa.Table:
            return self.send(
                received["node"][0].as_py(), merge_requests(received)[0], level + 1
            )

        def relay_replies(received: pa.Table, replies: pa.Table) -> pa.Table:
            requests, inverse = merge_requests(received)
            return _build_replies(
                received, unpack_responses(replies, len(requests))[inverse]
            )

        if level == self.levels:
            return messages.groupBy("node").applyInArrow(handle_requests, MESSAGE_DDL)
        messages = frames.store(messages, scratch)
        forwarded = messages.groupBy("node").applyInArrow(forward_requests, MESSAGE_DDL)
        replies = frames.store(
            self.ask(forwarded, request_type, scratch, level + 1), scratch
        )
        return (
            messages.groupBy("node")
            .cogroup(replies.groupBy("node"))
            .applyInArrow(relay_replies, MESSAGE_DDL)
        )


def unpack_responses(replies: pa.Table, num_requests: int) -> np.ndarray:
    """Return the response to each of a sender's requests, in the order they were sent."""
    responses = np.zeros(num_requests, np.uint32)
    decompress = zstandard.ZstdDecompressor().decompress
    if len(replies):
        indices = arrays.concat_ranges(
            replies["first"].to_numpy(), replies["count"].to_numpy()
        )
        responses[indices] = np.frombuffer(
            b"".join(map(decompress, replies["load"].to_pylist())), np.uint32
        )
    return responses


def _build_replies(received: pa.Table, responses: np.ndarray) -> pa.Table:
    """Build a reply for each message that has at least one nonzero response."""
    headers = received.drop_columns("load").sort_by("sender")
    bounds = arrays.lengths_to_offsets(headers["count"].to_numpy())
    compress = zstandard.ZstdCompressor(1).compress
    nonzero_rows = np.flatnonzero(arrays.row_sums(responses > 0, bounds))
    payloads = [
        compress(responses[bounds[row] : bounds[row + 1]].astype(np.uint32).tobytes())
        for row in nonzero_rows
    ]
    reply_headers = headers.take(nonzero_rows).select(
        ["sender", "node", "first", "count"]
    )
    return pa.table([*reply_headers.columns, payloads], schema=MESSAGE_SCHEMA)


def _serialize_requests(requests: pa.RecordBatch, bounds: np.ndarray) -> list[bytes]:
    """Serialize requests as byte planes so that constant bytes compress well. A binary column must come last."""
    columns, data, offsets = (
        [],
        np.zeros(0, np.uint8),
        np.zeros(len(requests) + 1, np.int64),
    )
    for column in requests.columns:
        if pa.types.is_binary(column.type):
            data, offsets = arrays.flatten(column)
            column = pa.array(np.diff(offsets), pa.uint16())
        columns.append(
            column.to_numpy().view(np.uint8).reshape(-1, column.type.byte_width).T
        )
    planes = np.vstack(columns)
    compress = zstandard.ZstdCompressor(1).compress
    return [
        compress(planes[:, a:b].tobytes() + data[offsets[a] : offsets[b]].tobytes())
        for a, b in pairwise(bounds)
    ]


def _deserialize_requests(messages: pa.Table, schema: pa.Schema) -> pa.RecordBatch:
    dtypes = [
        np.uint16 if pa.types.is_binary(dtype) else dtype.to_pandas_dtype()
        for dtype in schema.types
    ]
    row_dtype = np.dtype(list(zip(schema.names, dtypes)))
    decompress = zstandard.ZstdDecompressor().decompress
    planes, data = [], []
    for payload, num_rows in zip(
        messages["load"].to_pylist(), messages["count"].to_pylist()
    ):
        numeric, binary_data = np.split(
            np.frombuffer(decompress(payload), np.uint8),
            [num_rows * row_dtype.itemsize],
        )
        planes.append(numeric.reshape(-1, num_rows))
        data.append(binary_data)
    numeric = np.ascontiguousarray(np.hstack(planes).T).view(row_dtype).ravel()
    columns = [np.ascontiguousarray(numeric[name]) for name in schema.names]
    if pa.types.is_binary(schema.types[-1]):
        columns[-1] = arrays.binary(
            np.concatenate(data), arrays.lengths_to_offsets(columns[-1])
        )
    return pa.record_batch(columns, schema=schema)
