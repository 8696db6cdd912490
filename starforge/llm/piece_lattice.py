"""SentencePiece encoding and decoding over lattices of pieces.

Texts are cut into words, each led by its spaces, which no piece crosses. The pieces found in a word are the edges
of its lattice, and a path through them gives its ids: for unigram models the best-scoring one (Viterbi), for
byte-pair models the one that merging neighbours by rank leads to, so only edges that can still merge are looked up.
Characters that no piece covers become their bytes. The ids of a text are those of its words in turn.

Each task encodes the texts where they lie and remembers the words it has met, so nothing is shuffled.

Nulls and odd rows: a null or empty text has no ids; null and repeated document ids keep their
rows; other columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from itertools import pairwise
from struct import pack

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.vocabulary import id_lists

SPACE = "▁"
# A run of spaces with what follows it; no piece holds a line break.
WORD = re.compile(f"\\n|{SPACE}+[^{SPACE}\\n]*|[^{SPACE}\\n]+")
# Words that a task remembers; beyond that it starts afresh. Longer ones than this many characters hardly ever return.
REMEMBERED_WORDS = 500_000
REMEMBERED_LENGTH = 64


@dataclass(frozen=True)
class PieceModel:
    """``(piece, id, score)`` of ordinary pieces, the id of byte 0, and whether scores are merge ranks."""

    pieces: list[tuple[str, int, float]]
    first_byte: int
    merges: bool

    @staticmethod
    def read(path: str, merges: bool = True) -> "PieceModel":
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(len(model))
        special = lambda i: model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
        pieces = [(model.id_to_piece(i), i, model.get_score(i)) for i in ids if not special(i)]
        return PieceModel(pieces, next((i for i in ids if model.is_byte(i)), 0), merges)

    def table(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.pieces, "piece string, id int, score double")


def merged_path(word: str, pieces: dict[str, tuple[int, float]]) -> list[int]:
    """Where pieces begin and end after merging neighbours by rank, the leftmost first among equal ranks."""
    size = len(word)
    ends, before = list(range(1, size + 1)), list(range(-1, size))  # of the piece that starts at a place
    edges = [(-known[1], i, i + 1, i + 2) for i in range(size - 1) if (known := pieces.get(word[i : i + 2]))]
    heapify(edges)
    while edges:
        _, start, middle, end = heappop(edges)
        if ends[start] != middle or ends[middle] != end:
            continue  # one of the two has merged with another neighbour
        ends[start], ends[middle], before[end] = end, 0, start
        if start and (known := pieces.get(word[before[start] : end])):
            heappush(edges, (-known[1], before[start], start, end))
        if end < size and (known := pieces.get(word[start : ends[end]])):
            heappush(edges, (-known[1], start, end, ends[end]))
    return [0, *filter(None, ends)]


def best_path(word: str, pieces: dict[str, tuple[int, float]]) -> list[int]:
    """Where pieces begin and end on the path with the greatest sum of scores (Viterbi)."""
    longest = max(map(len, pieces), default=1)
    scores, starts = [0.0], [0]
    for end in range(1, len(word) + 1):
        edges = [(pieces[word[i:end]][1], i) for i in range(max(0, end - longest), end) if word[i:end] in pieces]
        if word[end - 1] not in pieces:
            edges.append((-1e9, end - 1))
        score, start = max(((scores[i] + score, i) for score, i in edges), key=lambda reached: reached[0])
        scores.append(score)
        starts.append(start)
    path = [len(word)]
    while path[-1]:
        path.append(starts[path[-1]])
    return path[::-1]


class PieceIds(dict):
    """Maps a word to its ids as little-endian 32-bit integers."""

    def __init__(self, model: PieceModel) -> None:
        super().__init__()
        self.pieces = {piece: (i, score) for piece, i, score in model.pieces}
        self.first_byte, self.path = model.first_byte, merged_path if model.merges else best_path

    def __missing__(self, word: str) -> bytes:
        ids = []
        for start, end in pairwise(self.path(word, self.pieces)):
            known = self.pieces.get(word[start:end])
            ids += [known[0]] if known else [self.first_byte + b for b in word[start:end].encode()]
        packed = pack(f"<{len(ids)}i", *ids)
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = packed
        return packed

    def of_text(self, text: str | None) -> bytes:
        """The ids of a whole text, which has a space put before it."""
        return b"".join(map(self.__getitem__, WORD.findall(SPACE + text.replace(" ", SPACE)))) if text else b""


def encode_documents(documents: DataFrame, model: PieceModel) -> DataFrame:
    """``doc_id`` and the ``ids`` of every whole text."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = PieceIds(model)
        for batch in batches:
            ids = id_lists([words.of_text(text) for text in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], ["doc_id", "ids"])

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(encode, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """``doc_id`` and the ``text`` that the ids stand for."""
    pieces = model.table(encoded.sparkSession).select("id", F.hex(F.encode("piece", "UTF-8")).alias("bytes"))
    single = encoded.sparkSession.range(256).select((F.col("id") + model.first_byte).cast("int").alias("id"), F.lpad(F.hex("id"), 2, "0").alias("bytes"))
    rows = encoded.withColumn("row", F.monotonically_increasing_id())
    parts = rows.select("row", F.posexplode("ids").alias("place", "id")).join(F.broadcast(pieces.unionByName(single)), "id")
    texts = parts.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("place", "bytes"))).alias("parts"))
    whole = F.decode(F.unhex(F.array_join(F.col("parts.bytes"), "")), "UTF-8")
    text = F.substring(F.replace(whole, F.lit(SPACE), F.lit(" ")), 2, 2**31 - 1)
    return rows.select("row", "doc_id").join(texts, "row", "left").select("doc_id", F.coalesce(text, F.lit("")).alias("text"))
