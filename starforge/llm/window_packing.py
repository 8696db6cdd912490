"""Packing documents into context windows of several lengths.

A document first fills whole windows of the greatest length. What is left of it goes to the tier
of the smallest window that holds it. The tiers are packed from the longest down; a gap that a
document leaves in its window is filled from the shorter tiers, whose last piece is cut to fit.
So each window is full, and windows of one length are dealt to steps of equal token counts.
Only a task's last few tokens have no company: they are laid in ever shorter windows.

Packing needs no shuffle: a task packs the documents it reads, a batch at a time.

Nulls and odd rows: a null or empty text holds only the end id; null and repeated document ids
are packed like others; other columns are ignored; an empty table gives no pieces.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.vocabulary import word_ids

PIECE_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids_crc32", pa.int64()),
        ("doc_tokens", pa.int64()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
        ("window", pa.int32()),
        ("step_id", pa.int64()),
    ]
)


class Packer:
    """Packs pieces ``(doc_id, start, ids, doc_tokens)`` into windows of the ``tiers``' lengths."""

    def __init__(self, tiers: tuple[int, ...], step_windows: int, first_id: int) -> None:
        self.tiers = sorted(tiers)
        self.step_tokens = step_windows * self.tiers[-1]
        self.waiting: dict[int, list[tuple]] = {t: [] for t in self.tiers}
        self.next_id, self.first_id = first_id, first_id
        self.windows_of: dict[int, int] = {}
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        """Cut whole windows of the greatest length off a document and queue the rest."""
        top, n = self.tiers[-1], len(ids) // 4
        whole = n // top * top
        for start in range(0, whole, top):
            self._close([(doc_id, start, ids[4 * start : 4 * (start + top)], n)])
        if n > whole:
            self._queue((doc_id, whole, ids[4 * whole :], n))

    def _queue(self, piece: tuple) -> None:
        n = len(piece[2]) // 4
        self.waiting[next(t for t in self.tiers if t >= n)].append(piece)

    def _close(self, pieces: list[tuple]) -> None:
        """Write a full window. Its step gathers windows of the same length to an equal token count."""
        window = sum(len(p[2]) for p in pieces) // 4
        k = self.windows_of.get(window, 0)
        self.windows_of[window] = k + 1
        step = self.first_id + (k * window // self.step_tokens << 13) + window
        offset = 0
        for doc_id, start, ids, total in pieces:
            n = len(ids) // 4
            self.rows.append((doc_id, start, n, zlib.crc32(ids), total, self.next_id, offset, window, step))
            offset += n
        self.next_id += 1

    def _fill(self, pieces: list[tuple], gap: int, tiers: list[int]) -> int:
        """Fill ``gap`` from the longest of the ``tiers`` down; the last piece is cut. Returns what stays open."""
        for tier in reversed(tiers):
            while gap and self.waiting[tier]:
                doc_id, start, ids, total = self.waiting[tier].pop()
                pieces.append((doc_id, start, ids[: 4 * gap], total))
                if len(ids) > 4 * gap:
                    self._queue((doc_id, start + gap, ids[4 * gap :], total))
                gap -= len(pieces[-1][2]) // 4
        return gap

    def pack(self) -> None:
        """Pack each tier while its windows can be filled; the rest waits for more documents."""
        for k in range(len(self.tiers) - 1, -1, -1):
            tier = self.tiers[k]
            while self.waiting[tier]:
                pieces = [self.waiting[tier].pop()]
                gap = self._fill(pieces, tier - len(pieces[0][2]) // 4, self.tiers[:k] or [tier])
                gap = self._fill(pieces, gap, [tier])
                if gap:
                    for piece in pieces:
                        self._queue(piece)
                    break
                self._close(pieces)

    def finish(self) -> None:
        """Lay the last tokens in windows whose lengths are powers of two."""
        while left := sum(len(p[2]) for tier in self.waiting.values() for p in tier) // 4:
            window = min(self.tiers[-1], 1 << left.bit_length() - 1)
            pieces: list[tuple] = []
            self._fill(pieces, window, self.tiers)
            self._close(pieces)

    def taken(self) -> pa.RecordBatch:
        rows, self.rows = self.rows, []
        columns = list(zip(*rows)) if rows else [[] for _ in PIECE_SCHEMA]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, PIECE_SCHEMA)], schema=PIECE_SCHEMA)


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int = 2,
    tiers: tuple[int, ...] = (512, 1024, 2048, 4096),
    step_windows: int = 16,
) -> DataFrame:
    """One row per piece of a document: where it starts there, its window and its place in it.

    ``tiers`` are powers of two. ``step_id`` groups windows of one length whose tokens add up to
    ``step_windows`` windows of the greatest length.
    """

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_ids(tokenizer_file)
        packer = Packer(tiers, step_windows, TaskContext.get().partitionId() << 40)
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                packer.add(doc_id, table.of_text(text, end_id))
            packer.pack()
            yield packer.taken()
        packer.finish()
        yield packer.taken()

    schema = (
        "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
        "window int, step_id long"
    )
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, schema)
