"""Encode whole texts into vocabulary pieces by streaming Viterbi search, and decode them.

The encoder looks for the segmentation with the highest sum of piece scores.
It keeps scores and back pointers only for a window of several times the longest
piece, and commits the ids up to the last boundary that the best paths to all
positions from which later pieces can start have in common.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .batches import read_corpus, text_slices
from .pieces import SPACE, load_pieces

# Distinct chunks whose ids a task remembers before it starts afresh.
REMEMBERED = 200_000
# An unknown character scores this much less than the worst piece.
UNKNOWN_PENALTY = 10.0
UNREACHED = float("-inf")
# Characters searched before the paths are compared, several times the longest piece.
WINDOW = 256
# No ordinary piece holds a space mark after another character, so the best
# path always passes the start of a run of spaces: texts are cut there.
CHUNK = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
# Stands for a space mark that the text itself contains while it is encoded;
# half a surrogate pair, which no text can hold.
LITERAL_MARK = "\ud800"


class PieceCodec:
    """Encoder and decoder over one piece vocabulary."""

    def __init__(self, path: str | None = None):
        self.vocabulary = v = load_pieces(path)
        self.longest = v.longest
        # A tree of the pieces' characters: each node has its children and, if
        # the way to it spells a piece, that piece's score and id.
        self.tree: dict = {}
        for piece, number in v.ids.items():
            children = self.tree
            for char in piece[:-1]:
                children = children.setdefault(char, [{}, UNREACHED, None])[0]
            children.setdefault(piece[-1], [{}, UNREACHED, None])[1:] = v.scores[piece], number
        self.unknown = min(v.scores.values()) - UNKNOWN_PENALTY
        self.known: dict[str, bytes] = {}
        byte_of = {i: b for b, i in enumerate(v.byte_ids)}
        self.raw = [bytes([byte_of[i]]) if i in byte_of else
                    t.replace(SPACE, " ").encode() if t in v.ids else b""
                    for i, t in enumerate(v.texts)]

    def segments(self, text: str) -> Iterator[list[int]]:
        """Ids of ``text`` in order, a list for each committed stretch."""
        base, window = 0, WINDOW
        while base < len(text):
            stretch = text[base:base + window]
            back = self._best_paths(stretch)
            end = len(stretch)
            if base + end < len(text):
                end = self._common(back, end)
                if not end:  # the paths have not met yet
                    window *= 2
                    continue
            yield self._trace(stretch, back, end)
            base, window = base + end, WINDOW

    def _best_paths(self, text: str) -> list[tuple]:
        """For each position, the start and id (None: unknown) of the best last piece."""
        tree, size, unknown = self.tree, len(text), self.unknown
        best, back = [0.0] + [UNREACHED] * size, [(0, None)] * (size + 1)
        for start in range(size):
            here = best[start]
            if here + unknown > best[start + 1]:
                best[start + 1], back[start + 1] = here + unknown, (start, None)
            children, end = tree, start
            for char in text[start:start + self.longest]:
                node = children.get(char)
                if node is None:  # no piece goes on like this
                    break
                children, score, piece = node
                end += 1
                if here + score > best[end]:
                    best[end], back[end] = here + score, (start, piece)
        return back

    def _common(self, back: list[tuple], size: int) -> int:
        """The last boundary on the best paths to all positions that a later piece may start from."""
        paths = []
        for position in range(max(1, size - self.longest + 1), size + 1):
            path = {position}
            while position:
                position = back[position][0]
                path.add(position)
            paths.append(path)
        return max(set.intersection(*paths))

    def _trace(self, text: str, back: list[tuple], position: int) -> list[int]:
        ids: list[int] = []
        while position:
            start, piece = back[position]
            if piece is None:
                char = text[start:position].replace(LITERAL_MARK, SPACE)
                ids += [self.vocabulary.byte_ids[b] for b in reversed(char.encode())]
            else:
                ids.append(piece)
            position = start
        return ids[::-1]

    def encode_bytes(self, text: str) -> bytes:
        """The text's ids as packed 32-bit integers."""
        if not text:
            return b""
        marked = SPACE + text.replace(SPACE, LITERAL_MARK).replace(" ", SPACE)
        chunks, known = CHUNK.findall(marked), self.known
        if len(known) > REMEMBERED:
            known.clear()
        for chunk in set(chunks).difference(known):
            known[chunk] = array("i", chain.from_iterable(self.segments(chunk))).tobytes()
        return b"".join(map(known.__getitem__, chunks))

    def encode(self, text: str | None) -> list[int]:
        """Piece ids of a text; a null or empty text has none."""
        return np.frombuffer(self.encode_bytes(text or ""), np.int32).tolist()

    def decode(self, ids) -> str:
        """The text that was encoded, exactly."""
        return b"".join(map(self.raw.__getitem__, ids))[1:].decode()


@lru_cache(maxsize=1)
def shared_codec(path: str | None) -> PieceCodec:
    """One codec for all tasks of a worker process, which then share what it remembers."""
    return PieceCodec(path)


def encode_texts(docs: DataFrame, vocabulary: str | None = None, checked: bool = False) -> DataFrame:
    """``docs`` with ``piece_ids``, the piece ids of each whole ``text``.

    With ``checked`` each text's ids are also decoded, and ``round_trip`` says
    whether they give exactly that text.  All other columns are kept; input
    columns with these names are replaced.  Null and empty texts get an empty list.
    """
    from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

    rows = docs.drop("piece_ids", *(["round_trip"] if checked else []))
    schema = to_arrow_schema(rows.schema).append(pa.field("piece_ids", pa.list_(pa.int32())))
    schema = schema.append(pa.field("round_trip", pa.bool_())) if checked else schema

    def run(batches):
        codec = shared_codec(vocabulary)
        for batch, texts in text_slices(batches):
            packed = [codec.encode_bytes(t or "") for t in texts]
            offsets = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
            columns = [*batch.columns, pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(packed), np.int32))]
            if checked:
                columns.append(pa.array([codec.decode(np.frombuffer(p, np.int32).tolist()) == (t or "")
                                         for p, t in zip(packed, texts)], pa.bool_()))
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return rows.mapInArrow(run, from_arrow_schema(schema))


def decode_texts(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``encoded`` with ``decoded``, the text that its ``piece_ids`` stand for.

    Null id lists decode to null, empty ones to the empty text.  Replaces an
    input column named ``decoded``.
    """
    from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

    rows = encoded.drop("decoded")
    schema = to_arrow_schema(rows.schema).append(pa.field("decoded", pa.string()))

    def run(batches):
        codec = shared_codec(vocabulary)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [None if ids is None else codec.decode(ids)
                         for ids in part.column("piece_ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())],
                                                 names=schema.names)

    return rows.mapInArrow(run, from_arrow_schema(schema))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's piece ids, and whether decoding them gives its text back."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    return encode_texts(docs, checked=True).select(
        "doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids", "round_trip")


def encode_corpus(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their ``piece_ids``, and in ``round_trip`` whether those decode to the exact text.

    Null and empty texts have no pieces.  Repeated rows are encoded each.  Input
    columns with one of the two names are replaced; all others are kept.
    """
    return encode_texts(docs, checked=True)
