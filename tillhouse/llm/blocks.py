"""Look up a corpus-wide aggregate for every word position in every text.

A join would shuffle one row per position twice, then shuffle the texts to join the result back: many times the size
of the corpus. Instead, documents are stored once in compressed, size-limited blocks. Each block sends one request per
distinct key, each key shard aggregates the requests from all blocks, and the responses are shuffled back without their
keys. All requests from one block to one shard are packed into a single row.

A hot key therefore costs one request per block, and no id, source or text can cause skew across blocks.
"""

import math
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import to_binary, from_binary, map_slices
from tillhouse.llm.vectors import expand_groups, sizes_to_offsets
from tillhouse.llm.words import TokenizedTexts
from tillhouse.session import materialize

BLOCK_BYTES = 4 * 2**20

# Takes the shard ids that a block's requests were sent to and returns the responses in request order.
LookupFn = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Answers:
    """Lookup responses: rows of ``block``, ``shard`` and a binary ``answer`` that encodes values of ``dtype``."""

    rows: DataFrame
    dtype: np.dtype

    def stored(self) -> "Answers":
        """Materialize the responses for reuse in later steps."""
        return Answers(materialize(self.rows, "answers"), self.dtype)


def assign_hash_shards(hashes: np.ndarray, shard_count: int) -> np.ndarray:
    """Assign each hash to a shard by its upper 32 bits, using the smallest dtype that fits for fast sorting."""
    return ((hashes >> 32) % shard_count).astype(np.min_scalar_type(shard_count))


def assign_range_shards(hashes: np.ndarray, shard_count: int) -> np.ndarray:
    """Like :func:`assign_hash_shards`, but range-partitioned, so the hashes within a shard are close together."""
    return ((hashes >> 32) * shard_count >> 32).astype(np.min_scalar_type(shard_count))


class BlockStore:
    """Rows with a ``text`` column, materialized in blocks on shared storage so every step reads the same blocks."""

    def __init__(self, rows: DataFrame, block_bytes: int = BLOCK_BYTES):
        serialized = map_slices(
            rows, _serialize_block, "words long, rows binary", block_bytes
        )
        self._table = materialize(
            serialized.withColumn("block", F.monotonically_increasing_id()), "blocks"
        )
        self.word_count = self._table.agg(F.sum("words")).first()[0] or 0

    def shard_count(self, words_per_shard: int) -> int:
        return max(1, math.ceil(self.word_count / words_per_shard))

    def map(
        self, func: Callable[..., dict], schema: str, lookups: Sequence[Answers] = ()
    ) -> DataFrame:
        """Apply ``func`` to each block, passing its rows and one :data:`LookupFn` per entry in ``lookups``."""
        return self._map(lambda _, *args: func(*args), schema, lookups)

    def ask(
        self,
        request_fn: Callable[..., tuple[np.ndarray, dict]],
        request_dtypes: Mapping[str, np.dtype],
        response_fn: Callable[..., np.ndarray],
        response_dtype: np.dtype,
        lookups: Sequence[Answers] = (),
        ascending: Collection[str] = (),
    ) -> Answers:
        """Build lookup requests per block, shuffle them by shard and compute the responses.

        ``request_fn`` is called like ``func`` in :meth:`map` and returns each request's shard id and a dict of request
        arrays. ``response_fn`` takes a whole shard's arrays as keyword arguments and returns one value per request.

        The integer arrays named in ``ascending`` are delta-encoded for the shuffle. The encoding is lossless for any
        order, and compresses better when the values are mostly ascending.
        """

        def build_requests(block_id, *args):
            shards, columns = request_fn(*args)
            order = np.argsort(shards, kind="stable")
            unique_shards, sizes = np.unique(shards, return_counts=True)
            arrays = {
                name: columns[name].astype(dtype)[order]
                for name, dtype in request_dtypes.items()
            }
            arrays |= {name: _delta_encode(arrays[name], sizes) for name in ascending}
            encoded = {
                name: _encode_byte_planes(values, sizes)
                for name, values in arrays.items()
            }
            return {
                "block": np.full(len(unique_shards), block_id),
                "shard": unique_shards.astype(np.int64),
                **encoded,
            }

        def handle_requests(requests: pa.Table) -> pa.Table:
            columns = {
                name: _decode_byte_planes(requests[name], dtype)
                for name, dtype in request_dtypes.items()
            }
            name, dtype = next(iter(request_dtypes.items()))
            sizes = (
                pc.binary_length(requests[name]).to_numpy() // np.dtype(dtype).itemsize
            )
            responses = response_fn(
                **(
                    columns
                    | {name: _delta_decode(columns[name], sizes) for name in ascending}
                )
            )
            return requests.select(["block", "shard"]).append_column(
                "answer", _encode_byte_planes(responses, sizes)
            )

        schema = ", ".join(
            ["block long", "shard long", *(f"{name} binary" for name in request_dtypes)]
        )
        by_shard = self._map(build_requests, schema, lookups).groupBy("shard")
        return Answers(
            by_shard.applyInArrow(
                handle_requests, "block long, shard long, answer binary"
            ),
            response_dtype,
        )

    def _map(
        self, func: Callable[..., dict], schema: str, lookups: Sequence[Answers]
    ) -> DataFrame:
        dtypes = [lookup.dtype for lookup in lookups]

        def map_blocks(batches):
            for batch in batches:
                for block_id, payload in zip(batch["block"], batch["rows"]):
                    yield pa.record_batch(
                        func(block_id.as_py(), _deserialize_block(payload))
                    )

        def map_block_with_lookups(block: pa.Table, responses: pa.Table) -> pa.Table:
            lookup_fns = [
                _make_lookup(responses, index, dtype)
                for index, dtype in enumerate(dtypes)
            ]
            return pa.table(
                func(
                    block["block"][0].as_py(),
                    _deserialize_block(block["rows"][0]),
                    *lookup_fns,
                )
            )

        blocks = self._table.selectExpr("block AS block", "rows AS rows")
        if not lookups:
            return blocks.mapInArrow(map_blocks, schema)
        indexed_responses = [
            lookup.rows.withColumn("number", F.lit(index))
            for index, lookup in enumerate(lookups)
        ]
        by_block = reduce(DataFrame.union, indexed_responses).groupBy("block")
        return (
            blocks.groupBy("block")
            .cogroup(by_block)
            .applyInArrow(map_block_with_lookups, schema)
        )


def _serialize_block(rows: pa.RecordBatch) -> dict:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_batch(rows)
    return {
        "words": [len(TokenizedTexts(rows["text"]).starts)],
        "rows": [sink.getvalue().to_pybytes()],
    }


def _deserialize_block(rows: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        rows.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()


def _delta_encode(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Encode each group as its first value followed by successive differences. Negative deltas wrap around."""
    deltas = values - np.roll(values, 1)
    starts = sizes_to_offsets(sizes)[:-1]
    deltas[starts] = values[starts]
    return deltas


def _delta_decode(deltas: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    sums = np.cumsum(deltas, dtype=deltas.dtype)
    starts = sizes_to_offsets(sizes)[:-1]
    return sums - np.repeat(sums[starts] - deltas[starts], sizes)


def _encode_byte_planes(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Split each group into byte planes: the first byte of every value, then the second, and so on.

    The high bytes of small numbers then form long runs of zeros, which shuffle compression nearly eliminates.
    """
    width = values.itemsize * math.prod(values.shape[1:])
    planes = np.empty(len(values) * width, np.uint8)
    for plane, indices in zip(
        np.frombuffer(values.tobytes(), np.uint8).reshape(-1, width).T,
        _iter_byte_plane_indices(sizes, width),
    ):
        planes[indices] = plane
    return to_binary(planes, sizes_to_offsets(sizes) * width)


def _decode_byte_planes(column: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    planes = from_binary(column, np.uint8)
    width = np.dtype(dtype).itemsize
    sizes = pc.binary_length(column).to_numpy() // width
    return np.frombuffer(
        np.column_stack(
            [planes[indices] for indices in _iter_byte_plane_indices(sizes, width)]
        ).tobytes(),
        dtype,
    )


def _iter_byte_plane_indices(sizes: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """For each byte plane, yield the index of every value's byte in the encoded buffer."""
    group_ids, positions = expand_groups(sizes)
    base_indices = sizes_to_offsets(sizes)[group_ids] * width + positions
    stride = sizes[group_ids]
    return (base_indices + plane * stride for plane in range(width))


def _make_lookup(responses: pa.Table, index: int, dtype: np.dtype) -> LookupFn:
    by_shard = _decode_byte_planes(
        responses.filter(pc.equal(responses["number"], index)).sort_by("shard")[
            "answer"
        ],
        dtype,
    )

    def restore_request_order(shards: np.ndarray) -> np.ndarray:
        ordered = np.empty_like(by_shard)
        ordered[np.argsort(shards, kind="stable")] = by_shard
        return ordered

    return restore_request_order
