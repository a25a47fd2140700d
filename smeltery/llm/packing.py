"""Pack tokenized documents into training sequences using bounded-space best fit (Csirik and Johnson, 1991)."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import count, pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.llm.corpus import select_id_and_text
from smeltery.llm.tasks import Columns, map_batches, map_groups, slice_text_batches
from smeltery.llm.tokenizer import SLICE_BYTES, broadcast_tokenizer, encoder
from smeltery.storage.scratch import materialize

TOKEN_ID_DTYPE = np.dtype("<u4")
# Number of partitions whose remaining open windows are merged in one task. Each task ends with one partial sequence.
PARTITIONS_PER_MERGE = 8

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_REMAINING_CAPACITY_KEY = attrgetter("room")


def pack_documents(
    docs: DataFrame,
    sequence_length: int = 2048,
    eos_token_id: int = 1,
    open_windows: int = 64,
    max_padding: int = 8,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each row, append `eos_token_id`, and pack the ids into sequences of at most `sequence_length` tokens.

    Returns one row per document piece: `doc_id`, the piece's `start` and `length` within the document's `doc_tokens`
    tokens, its `sequence_id`, its `offset` in that sequence, and its `ids` as little-endian unsigned 32-bit integers.

    Each partition is packed in a streaming pass with up to `open_windows` open sequences. Only those still open at the
    end of the partition are shuffled and merged. A document is split only if it is longer than a sequence, or if a
    sequence would otherwise close with more than `max_padding` unused positions. A null or empty text yields only the
    EOS token. Rows with null or duplicate ids are packed normally. Sequence ids are unique but not consecutive.
    """
    if min(sequence_length, open_windows) < 1:
        raise ValueError("sequence_length and open_windows must be at least 1")
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    eos_bytes = np.array(eos_token_id, TOKEN_ID_DTYPE).tobytes()

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partition_id = TaskContext.get().partitionId()
        packer = BestFitPacker(sequence_length, open_windows, max_padding)
        sequence_ids = count(2 * partition_id << 32)
        for batch in slice_text_batches(batches, SLICE_BYTES):
            ids, offsets = encoder(tokenizer_broadcast.value)(batch["text"])
            ids = ids.astype(TOKEN_ID_DTYPE)
            for doc_id, (start, end) in zip(
                batch["doc_id"].to_pylist(), pairwise(offsets.tolist())
            ):
                packer.place(
                    Piece(
                        doc_id,
                        0,
                        end - start + 1,
                        memoryview(ids[start:end].tobytes() + eos_bytes),
                    )
                )
            yield _build_piece_columns(packer.take_closed(), sequence_ids, None)
        yield _build_piece_columns(
            packer.open, sequence_ids, partition_id // PARTITIONS_PER_MERGE
        )

    def merge_open_windows(table: pa.Table) -> Columns:
        table = table.sort_by(
            [
                ("length", "descending"),
                ("sequence_id", "ascending"),
                ("offset", "ascending"),
            ]
        )
        pieces = [Piece(**row) for row in table.select(Piece._fields).to_pylist()]
        closed = []
        for window_limit in (open_windows, 1):
            packer = BestFitPacker(sequence_length, window_limit, max_padding)
            for piece in pieces:
                packer.place(piece)
            closed += packer.take_closed()
            pieces = [piece for window in packer.open for piece in window.pieces]
        return _build_piece_columns(
            closed + packer.open, count(2 * table["merge"][0].as_py() + 1 << 32)
        )

    # Packing depends on row order, so materialize it to ensure closed and open windows come from the same task attempt.
    packed = materialize(
        map_batches(
            select_id_and_text(docs), pack_partition, f"{_PIECE_SCHEMA}, merge int"
        )
    )
    merged = map_groups(
        packed.where(F.col("merge").isNotNull()),
        "merge",
        merge_open_windows,
        _PIECE_SCHEMA,
    )
    return packed.where(F.col("merge").isNull()).drop("merge").unionByName(merged)


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 2048, padding_id: int = 0
) -> DataFrame:
    """Assemble `pack_documents` output into `sequence_id`, ordered `piece_lengths` and `ids` padded to full length."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded = F.rpad(
        ids,
        sequence_length * TOKEN_ID_DTYPE.itemsize,
        F.lit(np.array(padding_id, TOKEN_ID_DTYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        F.col("pieces.length").alias("piece_lengths"),
        padded.alias("ids"),
    )


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes | memoryview

    @property
    def length(self) -> int:
        return len(self.ids) // TOKEN_ID_DTYPE.itemsize

    def cut(self, length: int) -> tuple[Piece, Piece]:
        num_bytes = length * TOKEN_ID_DTYPE.itemsize
        return self._replace(ids=self.ids[:num_bytes]), self._replace(
            start=self.start + length, ids=self.ids[num_bytes:]
        )


@dataclass
class Window:
    room: int
    pieces: list[Piece] = field(default_factory=list)

    def add(self, piece: Piece) -> Window:
        self.pieces.append(piece._replace(ids=bytes(piece.ids)))
        self.room -= piece.length
        return self


@dataclass
class BestFitPacker:
    """Online best-fit bin packer with at most `limit` open windows, sorted by ascending remaining capacity."""

    capacity: int
    limit: int
    max_padding: int
    open: list[Window] = field(default_factory=list)
    closed: list[Window] = field(default_factory=list)

    def place(self, piece: Piece) -> None:
        while piece.length >= self.capacity:
            head, piece = piece.cut(self.capacity)
            self.closed.append(Window(self.capacity).add(head))
        if len(self.open) == self.limit and self.open[-1].room < piece.length:
            fullest = self.open.pop(0)
            if fullest.room > self.max_padding:
                head, piece = piece.cut(fullest.room)
                fullest.add(head)
            self.closed.append(fullest)
        if piece.length:
            best_index = bisect_left(
                self.open, piece.length, key=_REMAINING_CAPACITY_KEY
            )
            window = (
                self.open.pop(best_index)
                if best_index < len(self.open)
                else Window(self.capacity)
            ).add(piece)
            if window.room:
                insort(self.open, window, key=_REMAINING_CAPACITY_KEY)
            else:
                self.closed.append(window)

    def take_closed(self) -> list[Window]:
        closed, self.closed = self.closed, []
        return closed


def _build_piece_columns(
    windows: Iterable[Window], sequence_ids: Iterator[int], *extra_values: object
) -> Columns:
    rows = []
    for window, sequence_id in zip(windows, sequence_ids):
        offset = 0
        for piece in window.pieces:
            doc_id, start, doc_tokens, ids = piece
            rows.append(
                (
                    doc_id,
                    start,
                    piece.length,
                    doc_tokens,
                    sequence_id,
                    offset,
                    ids,
                    *extra_values,
                )
            )
            offset += piece.length
    return [list(column) for column in zip(*rows)]
