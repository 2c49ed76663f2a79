"""Harmonic packing of documents into training sequences of fixed capacity.

Piece lengths fall into reciprocal-capacity classes: class k holds the lengths
of which exactly k fit into a sequence. Every sequence of class k takes k
pieces, so a worker fills sequences from its own documents alone: there is no
shuffle, no shared state, and a hot source or group of copies costs nothing.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.llm.tokens import word_ids

ID_BYTES = 4
SEQUENCES_PER_TASK = 1 << 40
BATCH_BYTES = 16 << 20


def cut_lengths(total: int, capacity: int, slack: int = 32) -> list[int]:
    """Lengths into which a document of ``total`` ids is cut.

    Full sequences are cut off first. The rest stays whole if its class wastes
    at most 1/``slack`` of it; else the largest length of the next class is cut off.
    """
    lengths = [capacity] * (total // capacity)
    rest = total % capacity
    while rest:
        k = capacity // rest
        if (capacity // k - rest) * slack <= rest:
            lengths.append(rest)
            break
        lengths.append(capacity // (k + 1))
        rest -= lengths[-1]
    return lengths


class _Packer:
    """Sequences of one task. A piece is (row id, start, document length, its ids)."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.sequence = capacity, first_sequence
        self.open: dict[int, list] = defaultdict(list)
        self.rows: list[tuple] = []

    def close(self, pieces: list) -> None:
        offset = 0
        for row_id, start, total, ids in pieces:
            length = len(ids) // ID_BYTES
            self.rows.append((row_id, start, length, ids, total, self.sequence, offset))
            offset += length
        self.sequence += 1

    def add(self, row_id, ids: bytes) -> None:
        total, start = len(ids) // ID_BYTES, 0
        for length in cut_lengths(total, self.capacity):
            k = self.capacity // length
            self.open[k].append((row_id, start, total, ids[start * ID_BYTES:(start + length) * ID_BYTES]))
            start += length
            if len(self.open[k]) == k:
                self.close(self.open.pop(k))

    def finish(self) -> None:
        """Pack what the classes still hold (under one sequence each) without padding.

        The pieces are laid end to end and cut into full sequences; the last ids
        make sequences whose lengths are powers of two, which need no padding.
        """
        pieces = [p for k in sorted(self.open) for p in self.open[k]]
        left = sum(len(p[3]) for p in pieces) // ID_BYTES
        pieces.reverse()
        while left:
            room = size = min(self.capacity, 1 << (left.bit_length() - 1)) if left < self.capacity else self.capacity
            taken = []
            while room:
                row_id, start, total, ids = pieces.pop()
                length = min(room, len(ids) // ID_BYTES)
                taken.append((row_id, start, total, ids[:length * ID_BYTES]))
                if length * ID_BYTES < len(ids):
                    pieces.append((row_id, start + length, total, ids[length * ID_BYTES:]))
                room -= length
            self.close(taken)
            left -= size
        self.open.clear()


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    end_id: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per piece of a document: its ids, where it starts in the document, and where it lies in which sequence.

    Every document is its ids followed by ``end_id``; each id lies in exactly one
    piece. A null or empty text is the end id alone, repeated rows are packed one
    by one, a null id stays null, and an empty table gives no pieces. Other
    columns are not read. ``ids`` holds the piece's ids as little-endian 32-bit
    integers; a sequence is the ids of its pieces in the order of ``offset``.
    Sequence ids are unique, not dense.
    """
    source = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("binary").alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    end = end_id.to_bytes(ID_BYTES, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_ids(tokenizer_file).encode
        packer = _Packer(capacity, TaskContext.get().partitionId() * SEQUENCES_PER_TASK)
        id_type = pa.int64()
        most = max(1, BATCH_BYTES // (ID_BYTES * capacity))  # no piece is longer than a sequence

        def rows() -> Iterator[pa.RecordBatch]:
            done, packer.rows = packer.rows, []
            for i in range(0, len(done), most):
                columns = zip(*done[i:i + most], strict=True)
                kinds = [id_type, pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 3]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)],
                    ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            id_type = batch.column(0).type
            for row_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                packer.add(row_id, encode(text.as_py() or b"") + end)
                if len(packer.rows) >= most:
                    yield from rows()
        packer.finish()
        yield from rows()

    return source.mapInArrow(
        pack, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
