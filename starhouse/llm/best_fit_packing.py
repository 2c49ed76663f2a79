"""Best-fit-decreasing packing into matrices of token ids, ready for a training loader.

Each task packs its documents block by block. Within a block, pieces go from
the longest to the shortest into the sequence with the least room that still
holds them; a segment tree over the amounts of free room finds that sequence.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.llm.tokens import word_ids

SEQUENCES_PER_TASK = 1 << 40


class RoomTree:
    """Counts of open sequences by free room; finds the smallest room of at least some size."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)

    def change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def smallest(self, at_least: int) -> int | None:
        node = at_least + self.leaves
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1  # nothing to the right below this parent
            if node == 1:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        return node - self.leaves


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Indexes of ``lengths`` by sequence; each length is 1 to ``capacity``."""
    tree, by_room, sequences = RoomTree(capacity), {}, []
    for i in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        room = tree.smallest(lengths[i])
        if room is None:
            sequence, room = len(sequences), capacity
            sequences.append([])
        else:
            tree.change(room, -1)
            sequence = by_room[room].pop()
        sequences[sequence].append(i)
        if room > lengths[i]:
            by_room.setdefault(room - lengths[i], []).append(sequence)
            tree.change(room - lengths[i], 1)
    return sequences


def pack_token_matrices(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    end_id: int = 1,
    block_tokens: int = 4_000_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per sequence, a row of the packed id matrix, in the binary form that loaders map.

    ``input_ids`` holds ``capacity`` little-endian 32-bit ids, zero after the last
    segment. ``cumulative_lengths`` are the segment bounds from 0 to the last id.
    ``position_ids`` are little-endian 16-bit positions that restart at 0 with
    each segment. ``doc_ids`` and ``doc_starts`` say which document a segment
    comes from and how many of its ids precede it, so texts over ``capacity``,
    cut into several segments, can be put together again without loss.

    A null or empty text is the end id alone; repeated rows are packed one by
    one; null ids stay null; an empty table gives no sequences. ``block_tokens``
    bounds a task's memory: all documents are packed, block after block.
    """
    source = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("binary").alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    end = end_id.to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_ids(tokenizer_file).encode
        sequence_id = TaskContext.get().partitionId() * SEQUENCES_PER_TASK
        id_type, pieces, held = pa.int64(), [], 0
        counting = np.arange(capacity, dtype="<u2").tobytes()

        def rows() -> pa.RecordBatch:
            nonlocal pieces, held, sequence_id
            sequences = best_fit([len(p[2]) // 4 for p in pieces], capacity)
            out = []
            for members in sequences:
                row_ids, starts, ids = zip(*(pieces[i] for i in members), strict=True)
                bounds = list(accumulate((len(x) // 4 for x in ids), initial=0))
                # A segment has half as many bytes of positions as of ids.
                positions = b"".join(counting[:len(x) // 2] for x in ids)
                out.append((sequence_id, b"".join(ids).ljust(4 * capacity, b"\0"), bounds,
                            positions.ljust(2 * capacity, b"\0"), row_ids, starts))
                sequence_id += 1
            pieces, held = [], 0
            columns = list(zip(*out, strict=True)) or [()] * 6
            kinds = [pa.int64(), pa.binary(), pa.list_(pa.int32()), pa.binary(), pa.list_(id_type), pa.list_(pa.int64())]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                ["sequence_id", "input_ids", "cumulative_lengths", "position_ids", "doc_ids", "doc_starts"])

        for batch in batches:
            id_type = batch.column(0).type
            for row_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encode(text.as_py() or b"") + end
                pieces += [(row_id, at // 4, ids[at:at + 4 * capacity]) for at in range(0, len(ids), 4 * capacity)]
                held += len(ids) // 4
                if held >= block_tokens:
                    yield rows()
        if pieces:
            yield rows()

    return source.mapInArrow(pack, (
        f"sequence_id long, input_ids binary, cumulative_lengths array<int>, position_ids binary, "
        f"doc_ids array<{kind}>, doc_starts array<long>"))
