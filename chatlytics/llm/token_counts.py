"""Count byte-pair tokens of whole texts with rank-synchronous array merging.

Texts are normalised and split into pre-tokens as the vocabulary file asks.
The distinct pre-tokens of a slice of texts are held as one ragged array of
symbols.  In every round each sequence applies its own lowest-ranked pair, all
sequences at once, until no pair is left; the surviving symbols are counted.
"""

from __future__ import annotations

import json
import os
import unicodedata

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .batches import map_texts, read_corpus

VOCABULARY = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
# Distinct pre-tokens whose counts a task remembers before it starts afresh.
REMEMBERED = 400_000
NO_RANK = np.iinfo(np.int64).max
# Letters are lowered one by one, so a capital sigma never becomes the word-final
# form.  Python does not know the small forms of the other two yet.
LOWERED = str.maketrans({"Σ": "σ", "\ua7cb": "\u0264", "\ua7dc": "\u019b"})


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the code points from 256 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class PairMerger:
    """Merge tables of one vocabulary and the merging of many sequences at once."""

    def __init__(self, vocabulary: dict[str, int], merges: list, end: str):
        self.size = max(vocabulary.values()) + 1
        symbols = byte_symbols()
        self.inner = np.array([vocabulary[c] for c in symbols], np.int64)
        self.last = np.array([vocabulary[c + end] for c in symbols], np.int64)
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in merges]
        keys = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], NO_RANK)

    def count(self, words: list[bytes]) -> np.ndarray:
        """How many symbols each non-empty word is left with."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        counts = lengths.copy()
        raw = np.frombuffer(b"".join(words), np.uint8)
        symbols = self.inner[raw]
        ends = np.cumsum(lengths) - 1
        symbols[ends] = self.last[raw[ends]]
        owner = np.repeat(np.arange(len(words)), lengths)
        while len(symbols) > 1:
            rank = np.full(len(symbols), NO_RANK)
            inside = np.flatnonzero(owner[1:] == owner[:-1])
            rank[inside] = self.pair_ranks(symbols[inside], symbols[inside + 1])
            first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.r_[first, len(rank)]))
            live = lowest < NO_RANK  # sequences without a pair are finished
            symbols, owner, rank, lowest = symbols[live], owner[live], rank[live], lowest[live]
            chosen = np.flatnonzero(rank == lowest)
            if not len(chosen):
                break
            # Of overlapping pairs (three equal symbols in a row) the leftmost goes first.
            run = np.maximum.accumulate(
                np.where(np.r_[True, np.diff(chosen) > 1], np.arange(len(chosen)), 0))
            chosen = chosen[(np.arange(len(chosen)) - run) % 2 == 0]
            symbols[chosen] = self.merged[rank[chosen]]
            np.subtract.at(counts, owner[chosen], 1)
            stays = np.ones(len(symbols), bool)
            stays[chosen + 1] = False
            symbols, owner = symbols[stays], owner[stays]
        return counts


class TokenCounter:
    """Counts the tokens of texts under one vocabulary file."""

    def __init__(self, path: str):
        import regex

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.merger = PairMerger(spec["model"]["vocab"], spec["model"]["merges"],
                                 spec["model"]["end_of_word_suffix"] or "")
        special = [t["content"] for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"])
        self.known: dict[str, int] = {}

    def pre_tokens(self, text: str) -> tuple[list[str], int]:
        """The text's pre-tokens, and how many special tokens it spells out."""
        parts = self.special.split(text) if self.special and "<|" in text else [text]
        found: list[str] = []
        for part in parts:
            if not part.isascii():
                part = unicodedata.normalize("NFC", part).translate(LOWERED)
            found += self.words.findall(part.lower())
        return found, len(parts) - 1

    def count(self, texts: list) -> np.ndarray:
        split = [self.pre_tokens(t or "") for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list(set().union(*(found for found, _ in split)).difference(self.known))
        if new:
            self.known.update(zip(new, self.merger.count([w.encode() for w in new]).tolist()))
        get = self.known.__getitem__
        return np.array([sum(map(get, found)) + special for found, special in split], np.int64)


def count_tokens(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every whole text of ``docs``.

    ``vocabulary`` is the path of a byte-level pair vocabulary (JSON) that
    every executor can read; it defaults to the file in ``TOKENIZER_DIR``.
    Begin and end tokens are not added, nothing is cut or padded, and a special
    token spelled out in a text counts as one.  A null or empty text has 0
    tokens; repeated rows are counted each; other columns are ignored.
    """
    def make():
        counter = TokenCounter(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
        return lambda texts: {"n_tokens": counter.count(texts)}

    return map_texts(docs, make, "n_tokens long")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds the context."""
    docs = read_corpus(spark, folder, "documents").select(
        "doc_id", "text", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"))

    def make():
        counter = TokenCounter(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
        return lambda texts: {"n_tokens": counter.count(texts)}

    counted = map_texts(docs, make, "n_tokens long", keep=("doc_id", "n_bytes"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
