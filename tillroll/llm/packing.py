"""Packing documents into training sequences of a fixed length.

Each partition keeps a fixed number of open windows. A document's last piece goes into
the window that it fills best; when it fits nowhere, the fullest window is topped up
with the piece's beginning and emitted. What is still open at the end is merged, first
within the partition, then between partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.bpe import TextEncoder, merging_encoder, tokenizer_file
from tillroll.llm.staging import bound_batches, staged

SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, open boolean"
_COLUMNS = [part.split()[0] for part in SCHEMA.split(", ")]
#: Partly filled sequences that are merged by one task: one for each partition before.
MERGED_TOGETHER = 1024
#: Pieces that a task holds before it hands them on; each has one sequence's ids at most.
HELD = 500
_MERGED = 1 << 62


class _Windows:
    """Open windows of one task; ``done`` collects the pieces of finished sequences."""

    def __init__(self, size: int, most: int, number: Callable[[int], int]):
        self.size, self.most, self.number = size, most, number
        self.free: list[int] = []
        self.pieces: list[list[tuple]] = []
        self.done: list[tuple] = []
        self.count = 0

    def _close(self, at: int, still_open: bool = False) -> None:
        sequence, offset = self.number(self.count), 0
        self.count += 1
        self.free.pop(at)
        for doc, start, ids, total in self.pieces.pop(at):
            self.done.append((doc, start, len(ids) // 4, ids, total, sequence, offset, still_open))
            offset += len(ids) // 4

    def _put(self, at: int, doc: int, start: int, ids: bytes, total: int) -> None:
        self.pieces[at].append((doc, start, ids, total))
        self.free[at] -= len(ids) // 4
        if not self.free[at]:
            self._close(at)

    def _open(self, *piece) -> None:
        self.free.append(self.size)
        self.pieces.append([])
        self._put(len(self.free) - 1, *piece)

    def add(self, doc: int, ids: bytes, total: int, start: int = 0) -> None:
        """Places one document's ids, or a piece of them that begins at ``start``."""
        width = 4 * self.size
        whole = len(ids) - len(ids) % width
        for at in range(0, whole, width):
            self._open(doc, start + at // 4, ids[at : at + width], total)
        start, ids = start + whole // 4, ids[whole:]
        if not ids:
            return
        fitting = [(free, at) for at, free in enumerate(self.free) if free >= len(ids) // 4]
        if fitting:
            self._put(min(fitting)[1], doc, start, ids, total)
        elif len(self.free) < self.most:
            self._open(doc, start, ids, total)
        else:
            fullest = min(range(self.most), key=self.free.__getitem__)
            cut = self.free[fullest]
            self._put(fullest, doc, start, ids[: 4 * cut], total)
            self._open(doc, start + cut, ids[4 * cut :], total)

    def merge(self) -> None:
        """Fills the open windows from each other until one at most is not full."""
        left = sorted(zip(self.free, self.pieces), key=lambda w: w[0])
        self.free, self.pieces, self.most = [], [], 1
        for _, pieces in left:
            for doc, start, ids, total in pieces:
                self.add(doc, ids, total, start)
        if self.free:
            self._close(0, still_open=True)

    def take(self) -> pd.DataFrame:
        rows, self.done = self.done, []
        return pd.DataFrame(rows, columns=_COLUMNS)


@lru_cache(maxsize=2)
def _encoder(path: str) -> TextEncoder:
    return TextEncoder(path, merging_encoder)


def pack(
    docs: DataFrame, size: int = 2048, open_windows: int = 32, end_id: int = 1, path: str | None = None
) -> DataFrame:
    """Packs ``doc_id``, ``text`` rows into sequences of ``size`` tokens.

    Every document becomes its token ids followed by ``end_id``. Returns one row per
    piece: ``doc_id``, ``start`` (the document's ids before it), ``length``, ``ids``
    (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset``, gapless
    from 0 in each sequence. All sequences are full but the last of every 1024 partitions.

    A null or empty text is its ``end_id`` alone. Repeated or null ids are packed as they
    come. An empty table gives no rows. Other columns are ignored.
    """

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        base = TaskContext.get().partitionId() << 33
        encoder = _encoder(path or tokenizer_file())
        end = np.array([end_id], "<u4").tobytes()
        windows = _Windows(size, open_windows, lambda n: base | n)
        for batch in batches:
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encoder(text.as_py()) + end
                windows.add(doc, ids, len(ids) // 4)
                if len(windows.done) >= HELD:
                    yield from _batches(windows)
        windows.merge()
        yield from _batches(windows)

    def last(key: tuple, rest: pd.DataFrame) -> pd.DataFrame:
        windows = _Windows(size, 1, lambda n: _MERGED | int(key[0]) << 31 | n)
        for row in rest.sort_values(["sequence_id", "offset"]).itertuples():
            windows.add(None if pd.isna(row.doc_id) else row.doc_id, row.ids, row.doc_tokens, row.start)
        windows.merge()
        return windows.take()

    bound_batches()
    packed = staged(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(first, SCHEMA), "packing")
    group = F.shiftright("sequence_id", 33 + MERGED_TOGETHER.bit_length() - 1)
    merged = packed.where("open").groupBy(group.alias("g")).applyInPandas(last, SCHEMA)
    return packed.where("not open").unionByName(merged).drop("open")


def _batches(windows: _Windows) -> Iterator[pa.RecordBatch]:
    """The finished pieces; one very long document may give many batches."""
    rows, windows.done = windows.done, []
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.bool_()]
    for begin in range(0, len(rows), HELD):
        columns = zip(kinds, zip(*rows[begin : begin + HELD]))
        yield pa.RecordBatch.from_arrays([pa.array(values, kind) for kind, values in columns], _COLUMNS)
