"""Byte-level BPE encoding and decoding of whole texts.

Texts are encoded and decoded inside the tasks that scan the table, so nothing is
shuffled.  A text is cut at
special tokens, split into pieces by the tokenizer's own byte-level rule, and
each piece is merged with a priority queue of merge ranks over a doubly linked
list of symbols.  Words repeat, so a task keeps the ids of the pieces it met last,
in a cache of bounded size.

Defined results: a null text counts as an empty one and has no tokens; null ids
decode to an empty text; ids outside the vocabulary decode to nothing; bytes that
are not UTF-8 decode to U+FFFD.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotgrid.llm.batches import int_lists, with_computed

CACHED_WORDS = 1 << 18  # entries in each half of a task's caches of words and of pieces
POSITION = (1 << 32) - 1  # a queue entry is rank << 32 | position
SPACE = "\u0120"  # how byte-level BPE writes a space
GONE = -1  # a symbol that was merged into the one before it


class Merges:
    """Merge rules of a vocabulary, applied to single pieces."""

    def __init__(self, pairs: list[tuple[str, str]], vocab: dict[str, int]):
        self.vocab = vocab
        self.rules = [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        self.entries = {a << 32 | b: rank << 32 for rank, (a, b, _) in enumerate(self.rules)}

    def ids(self, piece: str) -> list[int]:
        """Merge the characters of a piece, lowest rank first, then leftmost.

        Symbols form a doubly linked list; a queue entry whose two symbols have
        changed since it was pushed is stale and is skipped.
        """
        symbols, rules, entry_of = [self.vocab[c] for c in piece], self.rules, self.entries.get
        n = len(symbols)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        queue = [rank | i for i in range(n - 1)
                 if (rank := entry_of(symbols[i] << 32 | symbols[i + 1])) is not None]
        heapify(queue)
        while queue:
            entry = heappop(queue)
            i = entry & POSITION
            left, right, merged = rules[entry >> 32]
            j = after[i]
            if j >= n or symbols[i] != left or symbols[j] != right:
                continue
            symbols[i], symbols[j] = merged, GONE
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (rank := entry_of(merged << 32 | symbols[k])) is not None:
                    heappush(queue, rank | i)
            h = before[i]
            if h >= 0 and (rank := entry_of(symbols[h] << 32 | merged)) is not None:
                heappush(queue, rank | h)
        return [s for s in symbols if s != GONE]


class Remembered(dict):
    """Results of a function by argument, in bounded memory.

    When full, the entries become the older half; those still in use return from there.
    """

    def __init__(self, compute):
        super().__init__()
        self.compute, self.older = compute, {}

    def __missing__(self, key: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.older = dict(self)
            self.clear()
        value = self.older.get(key)
        self[key] = value = self.compute(key) if value is None else value
        return value


class ByteBpe:
    """A byte-level BPE tokenizer read from the JSON text of a tokenizer file."""

    def __init__(self, definition: str):
        from tokenizers import pre_tokenizers

        spec = json.loads(definition)
        split, model = spec["pre_tokenizer"], spec["model"]
        plain = not any(t[k] for t in spec["added_tokens"]
                        for k in ("single_word", "lstrip", "rstrip", "normalized"))
        if spec["normalizer"] or split["type"] != "ByteLevel" or split["add_prefix_space"] or not plain:
            raise ValueError("only plain byte-level BPE files are supported")
        self.pieces_of = pre_tokenizers.ByteLevel(add_prefix_space=False,
                                                  use_regex=split["use_regex"]).pre_tokenize_str
        pairs = [tuple(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        merges = Merges(pairs, model["vocab"])
        self.merged = lambda piece: array("i", merges.ids(piece)).tobytes()
        self.piece_ids = Remembered(self.merged)
        self.spaced_word_ids = Remembered(self.spaced_word)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        longest_first = sorted(map(re.escape, self.special), key=len, reverse=True)
        self.special_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        byte_of = byte_alphabet()
        self.strings = [b""] * (1 + max([*model["vocab"].values(), *self.special.values()]))
        for s, i in model["vocab"].items():
            self.strings[i] = bytes(byte_of[c] for c in s)
        for s, i in self.special.items():
            self.strings[i] = s.encode()

    def spaced_word(self, word: str) -> bytes:
        """The ids of a word with a space before it; plain letters are always one piece."""
        return self.merged(SPACE + word) if word.isascii() and word.isalpha() else self.run_ids(" " + word)

    def run_ids(self, text: str) -> bytes:
        return b"".join([self.piece_ids[p] for p, _ in self.pieces_of(text)])

    def plain_ids(self, text: str) -> bytes:
        """Ids of a text without special tokens.

        No piece runs on from other characters into a space, so a text may be cut
        before each single space and its words looked up; only the pieces of a run
        of spaces depend on what follows the run.
        """
        if "  " in text or text.endswith(" "):
            return self.run_ids(text)
        first, *words = text.split(" ")
        return self.run_ids(first) + b"".join(map(self.spaced_word_ids.__getitem__, words))

    def encode(self, text: str) -> bytes:
        """The ids of a text as int32 bytes."""
        return b"".join(np.int32(self.special[part]).tobytes() if k % 2 else self.plain_ids(part)
                        for k, part in enumerate(self.special_pattern.split(text)))

    def decode(self, ids: list[int]) -> str:
        """The vocabulary strings of the ids, concatenated."""
        return b"".join(map(self.strings.__getitem__, ids)).decode("utf-8", "replace")


def byte_alphabet() -> dict[str, int]:
    """Byte-level BPE writes printable Latin-1 bytes as themselves, others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


@lru_cache(maxsize=2)
def tokenizer_of(definition: str) -> ByteBpe:
    """One tokenizer per process, so that its caches last over all batches of a task."""
    return ByteBpe(definition)


class Tokenizer:
    """Encoding and decoding with one tokenizer file, which is sent to each executor once."""

    def __init__(self, spark: SparkSession, path: str):
        with open(path, encoding="utf-8") as f:
            self.definition = spark.sparkContext.broadcast(f.read())

    def _mapped(self, rows: DataFrame, column: str, compute, added: str) -> DataFrame:
        definition = self.definition
        return with_computed(rows, column, lambda values: compute(tokenizer_of(definition.value), values), added)

    def encode(self, rows: DataFrame, text: str = "text") -> DataFrame:
        """Adds ``ids`` (array<int>): the ids of a text column."""
        return self._mapped(rows.withColumn(text, F.make_valid_utf8(text)), text, lambda tokenizer, texts: [
            int_lists([tokenizer.encode(t.as_py() or "") for t in texts])], "ids array<int>")

    def decode(self, rows: DataFrame, ids: str = "ids") -> DataFrame:
        """Adds ``decoded``: the text of an array<int> column."""
        def known(tokenizer: ByteBpe, ids: list[int | None]) -> list[int]:
            return [i for i in ids if i is not None and 0 <= i < len(tokenizer.strings)]

        return self._mapped(rows, ids, lambda tokenizer, lists: [
            pa.array([tokenizer.decode(known(tokenizer, ids.as_py() or [])) for ids in lists], pa.string())], "decoded string")

    def round_trip(self, rows: DataFrame, text: str = "text") -> DataFrame:
        """Adds ``ids`` and ``decoded``, the text that they decode to, in one pass over the texts."""
        def both(tokenizer: ByteBpe, texts: pa.Array) -> list[pa.Array]:
            packed = [tokenizer.encode(t.as_py() or "") for t in texts]
            decoded = [tokenizer.decode(memoryview(ids).cast("i").tolist()) for ids in packed]
            return [int_lists(packed), pa.array(decoded, pa.string())]

        return self._mapped(rows.withColumn(text, F.make_valid_utf8(text)), text, both, "ids array<int>, decoded string")
