"""Pack tokenised documents into training sequences using online, bounded-space bin packing.

Each task keeps a fixed number of open windows (bins) and places each piece by best fit. If a piece
fits in none of them, the fullest window is emitted to free a slot. Windows still open at the end
are merged across tasks, and only these leftovers are shuffled.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass, field
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    desc,
    floor,
    greatest,
    lit,
    rpad,
    shiftright,
    struct,
    when,
)

from cartilha.llm.arrays import release_arrow_memory
from cartilha.llm.frames import SLICE_BYTES, text_spans, sanitise_text
from cartilha.llm.vocabulary import Vocabulary
from cartilha.runtime import materialize_as_parquet

ID_BYTES = 4

_NUMERIC_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_PIECE_SCHEMA = ", ".join(
    [*(f"{name} long" for name in _NUMERIC_COLUMNS), "ids binary"]
)

# A sequence id stores the partition id shifted left by this many bits. The lowest bit is the merged flag.
_TASK_SHIFT = 36

# Number of tasks whose leftovers are merged together. Each merge leaves at most one underfilled sequence.
_TASKS_PER_MERGE = 256

_get_remaining_capacity = attrgetter("room")


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES

    def part(self, start: int, end: int) -> "Piece":
        ids = self.ids[start * ID_BYTES : end * ID_BYTES]
        return Piece(self.doc_id, self.start + start, self.doc_tokens, ids)


@dataclass
class Window:
    room: int
    pieces: list[Piece] = field(default_factory=list)

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.room -= piece.length


class Packer:
    """Best-fit bin packer with at most `open_windows` open windows, sorted by remaining capacity."""

    def __init__(self, capacity: int, open_windows: int, max_padding: int):
        self.capacity = capacity
        self.open_windows = open_windows
        self.max_padding = max_padding
        self.open: list[Window] = []
        self.closed: list[Window] = []

    def add(self, piece: Piece) -> None:
        for start in range(0, piece.length, self.capacity):
            self._place(piece.part(start, start + self.capacity))

    def pour_together(self) -> None:
        """Close all windows, repacking the emptiest into the rest so at most one exceeds `max_padding`."""
        while self.open:
            if len(self.open) == 1 or self.open[0].room <= self.max_padding:
                self.closed.append(self.open.pop(0))
                continue
            emptiest = self.open.pop()
            for piece in emptiest.pieces:
                self._place(piece, may_open=False)

    def take_closed(self) -> list[Window]:
        closed, self.closed = self.closed, []
        return closed

    def _place(self, piece: Piece, may_open: bool = True) -> None:
        max_open = self.open_windows if may_open else 1
        best_index = bisect_left(self.open, piece.length, key=_get_remaining_capacity)
        while best_index == len(self.open) >= max_open and piece.length < self.capacity:
            fullest = self.open.pop(0)
            self.closed.append(fullest)
            if (remaining_capacity := fullest.room) > self.max_padding:
                fullest.add(piece.part(0, remaining_capacity))
                piece = piece.part(remaining_capacity, piece.length)
            best_index = bisect_left(
                self.open, piece.length, key=_get_remaining_capacity
            )
        window = (
            self.open.pop(best_index)
            if best_index < len(self.open)
            else Window(self.capacity)
        )
        window.add(piece)
        if window.room:
            insort(self.open, window, key=_get_remaining_capacity)
        else:
            self.closed.append(window)


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 1024,
    eos_id: int = 0,
    open_windows: int = 64,
    max_padding: int = 8,
) -> DataFrame:
    """Tokenise each document, append `eos_id`, and pack it into sequences of up to `capacity` tokens.

    Returns one row per piece: `doc_id`, `start` (token offset within the document), `length`,
    `doc_tokens`, `sequence_id`, `offset` (within the sequence, contiguous from 0) and `ids`, as
    little-endian 32-bit integers. Sequence ids are unique but not consecutive.

    A document is split if it exceeds the capacity, or if a window would otherwise be emitted with
    more than `max_padding` unused positions. A null or empty text produces one piece containing only
    `eos_id`. Duplicate rows are packed separately, and null document ids are preserved.
    """
    if capacity < 1 or open_windows < 1:
        raise ValueError("Packing needs at least one open window with room for one id")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(capacity, open_windows, max_padding)
        encode = vocabulary.text_encoder()
        sequence_ids = _generate_sequence_ids(merged=False)
        for batch in batches:
            for start, end in text_spans(batch["text"], 4 * SLICE_BYTES):
                ids, offsets = encode(batch["text"][start:end])
                ids_with_eos = np.insert(ids.astype("<u4"), offsets[1:], eos_id)
                ids_per_doc = np.split(
                    ids_with_eos, offsets[1:-1] + np.arange(1, end - start)
                )
                for doc_id, token_ids in zip(
                    batch["doc_id"][start:end].to_pylist(), ids_per_doc, strict=True
                ):
                    packer.add(Piece(doc_id, 0, len(token_ids), token_ids.tobytes()))
                yield _windows_to_batch(
                    packer.take_closed(), sequence_ids, leftover=False
                )
                release_arrow_memory()
        yield _windows_to_batch(packer.open, sequence_ids, leftover=True)

    def merge_leftovers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(capacity, open_windows, max_padding)
        sequence_ids = _generate_sequence_ids(merged=True)
        for batch in batches:
            for row in batch.to_pylist():
                packer.add(Piece(**row))
            yield _windows_to_batch(packer.take_closed(), sequence_ids, leftover=False)
        packer.pour_together()
        yield _windows_to_batch(packer.take_closed(), sequence_ids, leftover=False)

    texts = docs.select(col("doc_id").cast("long"), sanitise_text().alias("text"))
    pieces = materialize_as_parquet(
        texts.mapInArrow(pack_partition, f"{_PIECE_SCHEMA}, leftover int"), ["leftover"]
    )
    merged = (
        pieces.filter(col("leftover") == 1)
        .repartition(floor(shiftright("sequence_id", _TASK_SHIFT) / _TASKS_PER_MERGE))
        .sortWithinPartitions(desc("length"), "sequence_id", "offset")
        .select(*Piece._fields)
        .mapInArrow(merge_leftovers, f"{_PIECE_SCHEMA}, leftover int")
    )
    return (
        pieces.filter(col("leftover") == 0)
        .unionByName(materialize_as_parquet(merged))
        .drop("leftover")
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate the pieces from `pack_documents` into one row per training sequence.

    Returns `sequence_id`, `ids`, `n_tokens` (excluding padding), and the pieces' `doc_ids` and
    `offsets`, which can be used to build attention masks. `ids` is padded to `capacity` unless
    its length is already a power of two. Empty input produces no rows.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("n_tokens")
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    target_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        capacity
    )
    padded_bytes = (greatest(target_length, "n_tokens") * ID_BYTES).cast("int")
    return sequences.select(
        "sequence_id",
        rpad(ids, padded_bytes, lit(pad_id.to_bytes(ID_BYTES, "little"))).alias("ids"),
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def _generate_sequence_ids(merged: bool) -> Iterator[int]:
    partition_id = TaskContext.get().partitionId()
    return iter(
        range(
            (partition_id << _TASK_SHIFT) + merged, (partition_id + 1) << _TASK_SHIFT, 2
        )
    )


def _windows_to_batch(
    windows: list[Window], sequence_ids: Iterator[int], leftover: bool
) -> pa.RecordBatch:
    rows = []
    for window in windows:
        sequence_id, offset = next(sequence_ids), 0
        for piece in window.pieces:
            metadata = (
                piece.doc_id,
                piece.start,
                piece.length,
                piece.doc_tokens,
                sequence_id,
                offset,
            )
            rows.append((*metadata, piece.ids, int(leftover)))
            offset += piece.length
    fields = [
        *((name, pa.int64()) for name in _NUMERIC_COLUMNS),
        ("ids", pa.binary()),
        ("leftover", pa.int32()),
    ]
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(fields)))
