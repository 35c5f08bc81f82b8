"""SentencePiece BPE encoding and decoding of whole texts.

A text's spaces become markers, and one more marker stands before the text.  No piece of
the vocabulary runs on from another character into a marker, so a text is a row of
*chunks*, each a run of markers with the word behind it, that are segmented independently.
Each distinct chunk is segmented once and kept in a table, all new ones of a batch
together; the ids of a text are those of its chunks, joined in the order of their positions.
The table belongs to a task: joining one table for all tasks back to the texts would shuffle
every word of the corpus.

Defined results: a null text counts as an empty one, which encodes to the end id alone;
characters outside the vocabulary become bytes; null ids decode to an empty text; ids outside
the vocabulary decode to nothing; every byte that is not UTF-8 decodes to U+FFFD.
"""

from __future__ import annotations

import codecs
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotgrid.llm.batches import int_lists, with_computed

MARKER = "▁"
CHUNK = re.compile(f"{MARKER}*[^{MARKER}]+|{MARKER}+")
CHUNK_START = re.compile(f"(?<!{MARKER}){MARKER}")
PORTION = 1 << 20  # characters that are cut into chunks at once
KEPT_CHUNKS = 1 << 18  # chunks a task keeps
SHORT = 32  # characters of chunks that are segmented together
POSITION = (1 << 32) - 1  # a pair's order is rank << 32 | position
NEVER = np.int64(1 << 62)  # the order of two symbols that do not merge

codecs.register_error("each_byte", lambda e: ("�", e.start + 1))


def portions(marked: str) -> Iterator[str]:
    """Successive parts of a marked text, cut between chunks."""
    start = 0
    while start < len(marked):
        cut = CHUNK_START.search(marked, start + PORTION)
        end = cut.start() if cut else len(marked)
        yield marked[start:end]
        start = end


class PieceModel:
    """A SentencePiece BPE model with byte fallback, read from the bytes of its file."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        library = SentencePieceProcessor(model_proto=model)
        numbers = list(range(library.get_piece_size()))
        names = library.id_to_piece(numbers)
        plain = [i for i in numbers if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))]
        as_is = " \t  AÅﬁ　"  # a model that folds characters or spaces would change it
        if library.normalize(as_is) != MARKER + as_is.replace(" ", MARKER) or any(
                CHUNK_START.search(names[i], 1) or library.is_unused(i) for i in plain):
            raise ValueError("only models that keep every character and never join words are supported")
        self.ids = {names[i]: i for i in plain}
        # Equal scores share a rank, so that the leftmost pair merges first.
        places = {score: k for k, score in enumerate(sorted({library.get_score(i) for i in plain}, reverse=True))}
        self.ranks = {names[i]: places[library.get_score(i)] << 32 for i in plain}
        # The same as arrays: characters to symbols, and pairs of symbols to what they merge into.
        self.other = len(names)  # a character outside the vocabulary
        self.symbol_of = np.full(0x110000, self.other, np.int64)
        for name, i in self.ids.items():
            if len(name) == 1:
                self.symbol_of[ord(name)] = i
        pairs = sorted((a * (self.other + 1) + b, i) for name, i in self.ids.items() for cut in range(1, len(name))
                       if (a := self.ids.get(name[:cut])) is not None and (b := self.ids.get(name[cut:])) is not None)
        self.pairs, self.merged = np.array(pairs, np.int64).T.copy()
        self.orders = np.full(self.other + 1, NEVER)
        self.orders[plain] = [self.ranks[names[i]] for i in plain]
        self.byte_ids = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.end = array("i", [library.eos_id()]).tobytes()
        self.strings = [b""] * len(numbers)
        for name, i in self.ids.items():
            self.strings[i] = name.replace(MARKER, " ").encode()
        for b, i in enumerate(self.byte_ids):
            self.strings[i] = bytes([b])
        self.strings[library.unk_id()] = " ⁇ ".encode()
        self.marked = {i for name, i in self.ids.items() if name.startswith(MARKER)}
        self.table: dict[str, bytes] = {}

    def segment(self, chunk: str) -> bytes:
        """The ids of one chunk of any length: the best-scored neighbours merge first, the leftmost of equals.

        A queue entry whose two symbols have changed since it was pushed is stale and is skipped.
        """
        symbols, rank_of = list(chunk), self.ranks.get
        n = len(symbols)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        ranks = map(rank_of, map(add, symbols, symbols[1:]))
        queue = [rank | i for i, rank in enumerate(ranks) if rank is not None]
        heapify(queue)
        while queue:
            entry = heappop(queue)
            i = entry & POSITION
            j = after[i]
            if not symbols[i] or j >= n or rank_of(merged := symbols[i] + symbols[j]) != entry - i:
                continue
            symbols[i], symbols[j] = merged, ""
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (rank := rank_of(merged + symbols[k])) is not None:
                    heappush(queue, rank | i)
            h = before[i]
            if h >= 0 and (rank := rank_of(symbols[h] + merged)) is not None:
                heappush(queue, rank | h)
        symbols = list(filter(None, symbols))
        ids = list(map(self.ids.get, symbols))
        if None in ids:
            ids = [i for known, symbol in zip(ids, symbols)
                   for i in ([self.byte_ids[b] for b in symbol.encode()] if known is None else [known])]
        return array("i", ids).tobytes()

    def merging(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """What pairs of symbols merge into; ``other`` if they do not."""
        keys = left * (self.other + 1) + right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.merged[at], self.other)

    def segment_all(self, chunks: list[str]) -> list[bytes]:
        """The ids of many short chunks, of which each merges its first pair in every round."""
        if not chunks:
            return []
        symbols = self.symbol_of[np.frombuffer("".join(chunks).encode("utf-32-le"), np.uint32)]
        owner = np.repeat(np.arange(len(chunks)), np.fromiter(map(len, chunks), np.int64, len(chunks)))
        unknown = np.unique(owner[symbols == self.other])
        into = np.append(np.where(owner[:-1] == owner[1:], self.merging(symbols[:-1], symbols[1:]), self.other), self.other)
        while True:
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            first = np.minimum.reduceat(self.orders[into] + np.arange(len(into)), starts)
            at = first[first < NEVER] & POSITION
            if not len(at):
                break
            symbols[at] = into[at]
            stays = np.ones(len(symbols), bool)
            stays[at + 1] = False
            symbols, owner, into = symbols[stays], owner[stays], into[stays]
            at -= np.arange(len(at))  # one symbol went from each chunk before
            for left in (at, at[at > 0] - 1):
                right = np.minimum(left + 1, len(symbols) - 1)
                together = (owner[left] == owner[right]) & (left < right)
                into[left] = np.where(together, self.merging(symbols[left], symbols[right]), self.other)
        ids, ends = symbols.astype(np.int32).tobytes(), (4 * np.append(starts, len(symbols))).tolist()
        found = [ids[start:end] for start, end in zip(ends, ends[1:])]
        for i in unknown.tolist():
            found[i] = self.segment(chunks[i])
        return found

    def joined(self, parts: list[str]) -> list[bytes]:
        """The ids of marked texts, from the table of distinct chunks."""
        lists = [CHUNK.findall(part) for part in parts]
        distinct = set().union(*lists)
        if len(self.table) > KEPT_CHUNKS:
            self.table = {chunk: self.table[chunk] for chunk in distinct & self.table.keys()}
        new = distinct - self.table.keys()
        short = [chunk for chunk in new if len(chunk) <= SHORT]
        self.table.update(zip(short, self.segment_all(short)))
        long = {chunk: self.segment(chunk) for chunk in new if len(chunk) > SHORT}
        self.table |= long
        ids = [b"".join(map(self.table.__getitem__, chunks)) for chunks in lists]
        for chunk in long:
            del self.table[chunk]
        return ids

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text with the end id, as int32 bytes."""
        rows, parts, held, packed = [], [], 0, [[] for _ in texts]
        marked = ((row, part) for row, text in enumerate(texts) if text for part in portions(MARKER + text.replace(" ", MARKER)))
        for row, part in chain(marked, [(0, "")]):
            if parts and (held >= PORTION or not part):
                for own, ids in zip(rows, self.joined(parts)):
                    packed[own].append(ids)
                rows, parts, held = [], [], 0
            rows.append(row)
            parts.append(part)
            held += len(part)
        return [b"".join([*ids, self.end]) for ids in packed]

    def decode(self, ids: list[int]) -> str:
        """The text of the ids, without the marker that stood before it."""
        spoken = [i for i in ids if i is not None and 0 <= i < len(self.strings) and self.strings[i]]
        text = b"".join(map(self.strings.__getitem__, spoken)).decode("utf-8", "each_byte")
        return text[1:] if spoken and spoken[0] in self.marked else text


@lru_cache(maxsize=2)
def model_of(content: bytes) -> PieceModel:
    """One model per process, so that its table lasts over all batches of a task."""
    return PieceModel(content)


class PieceTokenizer:
    """Encoding and decoding with one model file, which is sent to each executor once."""

    def __init__(self, spark: SparkSession, path: str):
        with open(path, "rb") as f:
            self.content = spark.sparkContext.broadcast(f.read())

    def _mapped(self, rows: DataFrame, column: str, compute, added: str) -> DataFrame:
        content = self.content
        return with_computed(rows, column, lambda values: compute(model_of(content.value), values), added)

    def encode(self, rows: DataFrame, text: str = "text") -> DataFrame:
        """Adds ``ids`` (array<int>): the ids of a text column."""
        return self._mapped(rows.withColumn(text, F.make_valid_utf8(text)), text, lambda model, texts: [
            int_lists(model.encode(texts.to_pylist()))], "ids array<int>")

    def decode(self, rows: DataFrame, ids: str = "ids") -> DataFrame:
        """Adds ``decoded``: the text of an array<int> column."""
        return self._mapped(rows, ids, lambda model, lists: [
            pa.array([model.decode(ids.as_py() or []) for ids in lists], pa.string())], "decoded string")

    def round_trip(self, rows: DataFrame, text: str = "text") -> DataFrame:
        """Adds ``ids`` and ``decoded``, the text that they decode to, in one pass over the texts."""
        def both(model: PieceModel, texts: pa.Array) -> list[pa.Array]:
            packed = model.encode(texts.to_pylist())
            decoded = [model.decode(memoryview(ids).cast("i").tolist()) for ids in packed]
            return [int_lists(packed), pa.array(decoded, pa.string())]

        return self._mapped(rows.withColumn(text, F.make_valid_utf8(text)), text, both, "ids array<int>, decoded string")
