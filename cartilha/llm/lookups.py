"""Join every word or n-gram of a corpus with a vocabulary that is too large to broadcast.

Shuffling one row per occurrence would move many times the corpus size, and the most frequent word
would skew one task. Instead, documents are grouped into blocks, and each block sends its
deduplicated keys in one compressed request per vocabulary shard:

    blocks --requests by shard--> shards --responses by block--> reassembly by position
       `---------------------- documents by block -------------------^

Each shard holds only its own partition of the vocabulary and processes requests as a stream. There
is one shard per shuffle partition, so that setting bounds a task's memory.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartilha.llm.arrays import (
    KeySequences,
    offsets_from_lengths,
    to_ragged_bytes,
    release_arrow_memory,
    run_offsets,
)
from cartilha.llm.frames import text_spans, sanitise_text
from cartilha.runtime import choose_num_partitions, materialize_as_parquet

BLOCK_BYTES = 8 << 20

_MESSAGE_SCHEMA = "block long, shard int, payload binary"
_MESSAGE_FIELDS = (
    ("block", pa.int64()),
    ("shard", pa.int32()),
    ("payload", pa.binary()),
)

# A shard processes its buffered requests once they reach this many keys or messages.
_KEYS_PER_BATCH = 500_000
_MESSAGES_PER_BATCH = 10_000

# Return results in small batches, since the JVM buffers each one off-heap.
_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class Lookup:
    """Specification of a sharded lookup from text keys to output columns.

    - `keys` extracts the lookup keys from texts.
    - `route` hashes keys; keys with equal hashes go to the same shard.
    - `open_shard` takes the shard's rows of `table`, or None if it has none. It returns a function
      that maps an array of distinct keys to one value per key.
    - `combine` takes the key sequences and the values for their distinct keys, and returns the
      columns of `schema`.
    """

    keys: Callable[[pa.Array], KeySequences]
    route: Callable[[pa.Array], np.ndarray]
    open_shard: Callable[[pa.RecordBatch | None], Callable[[pa.Array], pa.Array]]
    combine: Callable[[KeySequences, pa.Array], Sequence[np.ndarray | pa.Array]]
    schema: str
    table: DataFrame | None = None


def count_keys(
    docs: DataFrame, extract_keys: Callable[[pa.Array], KeySequences]
) -> DataFrame:
    """Return a materialised table of each `key` and its `count`, pre-aggregated per block before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block in _blocks(batches, BLOCK_BYTES):
            keys = extract_keys(block["text"])
            counts = np.zeros(len(keys.distinct), np.int64)
            np.add.at(counts, keys.indices, 1)
            yield pa.record_batch({"key": keys.distinct, "count": counts})

    key_type = (
        "long"
        if pa.types.is_integer(extract_keys(pa.array([""])).distinct.type)
        else "string"
    )
    counts_df = docs.select(sanitise_text().alias("text")).mapInArrow(
        count_partition, f"key {key_type}, count long"
    )
    return materialize_as_parquet(
        counts_df.groupBy("key").agg(F.sum("count").alias("count"))
    )


def apply_lookups(
    docs: DataFrame, lookups: Sequence[Lookup], block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return `doc_id` and the output columns of all `lookups` for each row of `docs`.

    Null texts are treated as empty. Ids may be null or duplicated, since they are not a join key.
    `docs` is scanned once per lookup plus once more, so it must be deterministic. If it changes
    between scans, the job fails rather than return misaligned results.
    """
    num_partitions = choose_num_partitions(docs)
    # Sort so that a recomputed task produces the same blocks.
    texts = docs.select("doc_id", sanitise_text().alias("text")).sortWithinPartitions(
        "doc_id", "text"
    )
    lookup_fields = [
        field for lookup in lookups for field in StructType.fromDDL(lookup.schema)
    ]
    schema = StructType([texts.schema["doc_id"], *lookup_fields]).toNullable()
    arrow_schema = to_arrow_schema(schema)
    callbacks = [(lookup.keys, lookup.route, lookup.combine) for lookup in lookups]

    def serialise_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, block in _blocks(batches, block_bytes):
            yield _build_message_batch([(block_id, None, block)])

    def join_responses(messages: Iterable[dict]) -> pa.RecordBatch:
        batches_by_lookup = {
            lookup_id: pa.concat_batches(
                [_deserialise_batch(message["payload"]) for message in group]
            )
            for lookup_id, group in groupby(messages, itemgetter("lookup"))
        }
        if len(batches_by_lookup) <= len(callbacks):
            raise RuntimeError("The documents changed between two reads")
        block, *responses = batches_by_lookup.values()
        columns = [block["doc_id"]]
        for (extract_keys, route, combine), response in zip(
            callbacks, responses, strict=True
        ):
            keys = extract_keys(block["text"])
            order, _ = _order_by_shard(keys.distinct, route, num_partitions)
            release_arrow_memory()
            columns += combine(keys, response["answer"].take(np.argsort(order)))
        return pa.record_batch(columns, arrow_schema.names).cast(arrow_schema)

    def reassemble_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, messages in groupby(_iter_rows(batches), itemgetter("block")):
            rows = join_responses(messages)
            release_arrow_memory()
            yield from (
                rows.slice(start, _ROWS_PER_BATCH)
                for start in range(0, len(rows), _ROWS_PER_BATCH)
            )

    blocks_df = texts.mapInArrow(serialise_blocks, _MESSAGE_SCHEMA).withColumn(
        "lookup", lit(None).cast("int")
    )
    response_dfs = [
        _query_shards(texts, lookup, num_partitions, block_bytes).withColumn(
            "lookup", lit(lookup_id)
        )
        for lookup_id, lookup in enumerate(lookups)
    ]
    messages_df = reduce(DataFrame.unionByName, response_dfs, blocks_df).repartition(
        num_partitions, "block"
    )
    return messages_df.sortWithinPartitions("block", "lookup", "shard").mapInArrow(
        reassemble_blocks, schema
    )


def _query_shards(
    texts: DataFrame, lookup: Lookup, num_shards: int, block_bytes: int
) -> DataFrame:
    """Return one response per request. The lookup table is sent to the shards as messages with a null block id."""
    extract_keys = lookup.keys
    route = lookup.route
    open_shard = lookup.open_shard

    def partition_by_shard(
        block_id: int | None, rows: pa.RecordBatch
    ) -> pa.RecordBatch:
        order, shard_ids = _order_by_shard(rows["key"], route, num_shards)
        spans = pairwise(run_offsets(shard_ids).tolist())
        messages = [
            (block_id, int(shard_ids[start]), rows.take(order[start:end]))
            for start, end in spans
        ]
        return _build_message_batch(messages or [(block_id, 0, rows)])

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, block in _blocks(batches, block_bytes):
            yield partition_by_shard(
                block_id, pa.record_batch({"key": extract_keys(block["text"]).distinct})
            )

    def build_table_messages(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches, len):
            yield partition_by_shard(None, pa.concat_batches(chunk))

    def serve_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = None
        for is_table_data, messages in groupby(
            _iter_rows(batches), lambda msg: msg["block"] is None
        ):
            decoded = (
                (msg["block"], msg["shard"], _deserialise_batch(msg["payload"]))
                for msg in messages
            )
            if is_table_data:
                table = pa.concat_batches([rows for _, _, rows in decoded])
                continue
            get_values = open_shard(table)
            for requests in _iter_chunks(decoded, lambda request: len(request[2])):
                keys = pa.concat_arrays(
                    [rows["key"] for _, _, rows in requests]
                ).dictionary_encode()
                values = pa.record_batch({"answer": get_values(keys.dictionary)})
                spans = pairwise(
                    offsets_from_lengths(
                        [len(rows) for _, _, rows in requests]
                    ).tolist()
                )
                yield _build_message_batch(
                    (block_id, shard_id, values.take(keys.indices[start:end]))
                    for (block_id, shard_id, _), (start, end) in zip(
                        requests, spans, strict=True
                    )
                )
        release_arrow_memory()

    messages_df = texts.mapInArrow(build_requests, _MESSAGE_SCHEMA)
    if lookup.table is not None:
        messages_df = messages_df.unionByName(
            lookup.table.mapInArrow(build_table_messages, _MESSAGE_SCHEMA)
        )
    sharded_df = messages_df.repartitionById(
        num_shards, col("shard")
    ).sortWithinPartitions(asc_nulls_first("block"))
    return sharded_df.mapInArrow(serve_requests, _MESSAGE_SCHEMA)


def _blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split a partition into blocks, each identified by a hash of its position and texts."""
    position = TaskContext.get().partitionId() << 32
    for batch in batches:
        for start, end in text_spans(batch["text"], block_bytes):
            block, position = batch[start:end], position + 1
            yield xxhash.xxh3_64_intdigest(
                to_ragged_bytes(block["text"])[0], position
            ) >> 1, block
            release_arrow_memory()


def _order_by_shard(
    keys: pa.Array, route: Callable, num_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort keys by shard (the request and response order) and the sorted shard ids."""
    shard_ids = (route(keys) % np.uint64(num_shards)).astype(np.int32)
    order = np.argsort(shard_ids, kind="stable")
    return order, shard_ids[order]


def _iter_chunks(items: Iterable, get_size: Callable) -> Iterator[list]:
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += get_size(item)
        if chunk_size >= _KEYS_PER_BATCH or len(chunk) >= _MESSAGES_PER_BATCH:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start, end in text_spans(batch["payload"]):
            yield from batch[start:end].to_pylist()


def _build_message_batch(
    messages: Iterable[tuple[int | None, int | None, pa.RecordBatch]],
) -> pa.RecordBatch:
    rows = [
        (block_id, shard_id, _serialise_batch(batch))
        for block_id, shard_id, batch in messages
    ]
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_MESSAGE_FIELDS)))


def _serialise_batch(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialise_batch(payload: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        payload, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()
