"""Mine phrases whose words occur together more often than apart, per language.

Frequent phrases are found by SON partitioning.  Each shard of the documents is mined
completely, at a support lowered in proportion to its share of the text, and fourfold on top:
what shards do not report of a phrase then adds up to less than a quarter of the support.
Phrases whose reported counts pass the other three quarters are candidates, and are then
counted in all shards exactly.

A shard is a bounded part of one task's documents, mined level by level, since a phrase is no
more frequent than its parts.  It reports phrases as sorted hashes, packed by ranges of hashes; a
range's reports meet in one task, and there are as many ranges as shards, so a task reads about
as many phrases as one shard reports.  Candidates reach the second pass as a bitmap of fixed size.  Phrases with
equal hashes and full bitmaps let further phrases through, which their exact counts then drop.

Defined results: null texts count as empty ones; rows without a language have the language
``und``; repeated rows count each; an empty table has no phrases.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spotgrid import session
from spotgrid.llm.batches import ROWS

LONGEST = 4  # words in a phrase
SHARD_BYTES = 8 << 20
SLACK = 4  # one part in so many of the support may go unreported
DIGITS = 40  # binary digits of a reported hash
BITMAP = 26  # a candidate's bit has so many binary digits
BREAK = b"\xff"  # stands between pieces, as it occurs in no text
#: Lower-cases A-Z, turns the characters that end a piece into BREAK and tabs into spaces.
CHARACTERS = bytes(0xFF if b in b".,;:!?\n\x0b\x0c\r" else 0x20 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))
PARTS = 128  # a language's phrases are ranked in so many parts
MIX = np.uint64(0x9E3779B97F4A7C15)  # the golden ratio's bits, for multiplicative hashing


class Shard:
    """The words of documents as numbers, with 0 between pieces.

    Reads no further batch once it has ``most`` bytes of text.
    """

    def __init__(self, batches: Iterator[pa.RecordBatch], most: int):
        number = count(1).__next__
        known: dict[str, dict[bytes, int]] = defaultdict(lambda: defaultdict(number, {BREAK: 0}))
        self.bytes, self.totals, parts = 0, defaultdict(int), [np.zeros(1, np.int32)]
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                text = text.as_buffer().to_pybytes()
                words = (text.translate(CHARACTERS).replace(BREAK, b" \xff ") + b" \xff").split()
                ids = np.fromiter(map(known[lang := lang.as_py()].__getitem__, words), np.int32, len(words))
                parts.append(ids)
                self.bytes += len(text)
                self.totals[lang] += np.count_nonzero(ids)
            if self.bytes >= most:
                break
        self.words = np.concatenate(parts)
        self.names = [b""] * number()
        self.langs = np.zeros(len(self.names), np.int32)
        self.lang_names = list(known)
        self.hashes = np.zeros(len(self.names), np.uint64)
        for k, (lang, numbers) in enumerate(known.items()):
            seed = xxhash.xxh64_intdigest(lang)
            for word, i in numbers.items():
                self.names[i], self.langs[i], self.hashes[i] = word, k, xxhash.xxh64_intdigest(word, seed)

    def phrases(self, kept: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Hashes, counts and words (as numbers) of the kept phrases, from single words to the longest.

        ``kept(hashes, counts)`` must keep all parts of a phrase that it keeps.
        """
        size, at = len(self.names), self.words  # at: the number of the kept phrase that starts at each word
        found, counts, hashes = np.arange(size), np.bincount(at, minlength=size), self.hashes * MIX
        counts[0] = 0  # breaks
        keep = np.flatnonzero(kept(hashes, counts) & (counts > 0))
        spelled, codes, ahead = keep[:, None].astype(np.int32), at, slice(None)
        for length in range(2, LONGEST + 2):
            hashes = hashes[keep]
            yield hashes, counts[keep], spelled
            if length > LONGEST or not len(keep):
                return
            # Kept phrases are numbered from 1 where they occur; 0 stands for all others.
            found = found[keep]
            place = np.minimum(np.searchsorted(found, codes), len(found) - 1)
            numbers = np.zeros(len(self.words), np.int32)
            numbers[ahead] = np.where(found[place] == codes, place + 1, 0)
            ahead = np.flatnonzero((numbers[:-1] > 0) & (numbers[1:] > 0))
            ahead = ahead[ahead + length <= len(self.words)]
            codes = (numbers[ahead] - 1).astype(np.int64) * size + self.words[ahead + length - 1]
            del place, numbers
            found, counts = np.unique(codes, return_counts=True)
            hashes = (hashes[found // size] ^ self.hashes[found % size]) * MIX
            keep = np.flatnonzero(kept(hashes, counts))
            spelled = np.c_[spelled[found[keep] // size], (found[keep] % size).astype(np.int32)]


def shards(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[Shard]:
    parts = (batch.slice(start, ROWS) for batch in batches for start in range(0, batch.num_rows, ROWS))
    for part in parts:
        yield Shard(chain([part], parts), most)


def packed(hashes: np.ndarray, counts: np.ndarray) -> bytes:
    """Sorted hashes and their counts, compressed by the place of each byte in its number."""
    numbers = np.stack([np.diff(hashes, prepend=np.uint64(0)), counts.astype(np.uint64)])
    return pa.compress(numbers.view(np.uint8).reshape(2, -1, 8).transpose(0, 2, 1).tobytes(), codec="zstd", asbytes=True)


def unpacked(report: bytes, size: int) -> tuple[np.ndarray, np.ndarray]:
    places = np.frombuffer(pa.decompress(report, size * 16, codec="zstd", asbytes=True), np.uint8).reshape(2, 8, size)
    steps, counts = np.ascontiguousarray(places.transpose(0, 2, 1)).view(np.uint64)[..., 0]
    return np.cumsum(steps, dtype=np.uint64), counts


def candidate_bits(reports: pa.Table, support: int) -> pa.Table:
    """Bits of the phrases in one range of hashes that may have the support, by cell of 64 bits."""
    pairs = [unpacked(report.as_py(), size.as_py()) for report, size in zip(reports["report"], reports["size"])]
    hashes, at = np.unique(np.concatenate([hashes for hashes, _ in pairs]), return_inverse=True)
    reported = np.bincount(at, np.concatenate([counts for _, counts in pairs]))
    bits = hashes[SLACK * reported > (SLACK - 1) * support] >> np.uint64(DIGITS - BITMAP)
    cells, first = np.unique(bits >> np.uint64(6), return_index=True)
    ones = np.uint64(1) << (bits & np.uint64(63))
    joined = np.bitwise_or.reduceat(ones, first) if len(first) else ones
    return pa.table({"cell": cells.view(np.int64), "bits": joined.view(np.int64)})


def phrase_counts(docs: DataFrame, support: int) -> DataFrame:
    """``lang, phrase, n``: how often each phrase of up to four words occurs, if at least ``support`` times.

    The row without a phrase holds the number of all words of a language.
    """
    folder = session.new_work_dir(docs.sparkSession, "phrases")
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"),
                        F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 1
    ranges, most = -(-size // SHARD_BYTES), 2 * SHARD_BYTES
    texts = texts.coalesce(ranges)

    def report(shard: Shard) -> Iterator[pa.RecordBatch]:
        least = max(1, -(-support * shard.bytes // (SLACK * size)))
        found = [(hashes >> np.uint64(64 - DIGITS), counts) for hashes, counts, _ in
                 shard.phrases(lambda hashes, counts: counts >= least)]
        hashes, counts = (np.concatenate(parts) for parts in zip(*found))
        del found
        order = np.argsort(hashes)
        hashes, counts = hashes[order], counts[order]
        starts = np.array([(k << DIGITS) // ranges for k in range(ranges)], np.uint64)
        ends = [*np.searchsorted(hashes, starts).tolist(), len(hashes)]
        for k, (start, end) in enumerate(zip(ends, ends[1:])):
            if start < end:
                yield pa.RecordBatch.from_pydict({
                    "range": pa.array([k], pa.int64()), "size": pa.array([end - start], pa.int64()),
                    "report": pa.array([packed(hashes[start:end], counts[start:end])], pa.binary())})

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return chain.from_iterable(map(report, shards(batches, most)))  # holds one shard at a time

    cells = (texts.mapInArrow(mine, "range long, size long, report binary").groupBy("range")
             .applyInArrow(lambda reports: candidate_bits(reports, support), "cell long, bits long").toArrow())
    bitmap = np.zeros(1 << BITMAP - 6, np.uint64)
    np.bitwise_or.at(bitmap, cells["cell"].to_numpy(), cells["bits"].to_numpy().view(np.uint64))
    candidates = docs.sparkSession.sparkContext.broadcast(bitmap)

    def count_candidates(shard: Shard) -> Iterator[pa.RecordBatch]:
        bits, columns = candidates.value, ["lang", "phrase", "n"]

        def is_candidate(hashes: np.ndarray, _: np.ndarray) -> np.ndarray:
            at = hashes >> np.uint64(64 - BITMAP)
            return bits[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1) > 0

        yield pa.RecordBatch.from_arrays([pa.array(shard.totals, pa.string()), pa.nulls(len(shard.totals), pa.string()),
                                          pa.array(map(int, shard.totals.values()), pa.int64())], names=columns)
        for _, counts, spelled in shard.phrases(is_candidate):
            for start in range(0, len(counts), 1 << 16):
                some = spelled[start:start + (1 << 16)]
                phrases = [b" ".join(map(shard.names.__getitem__, words)) for words in some.tolist()]
                langs = [shard.lang_names[k] for k in shard.langs[some[:, 0]].tolist()]
                yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(phrases, pa.binary()).cast(pa.string()),
                                                  pa.array(counts[start:start + (1 << 16)])], names=columns)

    def recount(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return chain.from_iterable(map(count_candidates, shards(batches, most)))

    counted = texts.mapInArrow(recount, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return session.materialize(counted.where(F.col("phrase").isNull() | (F.col("n") >= support)), f"{folder}/counts")


def collocations(docs: DataFrame, support: int = 30, scale: int = 2_000_000, covered: int = 80, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of two to four words per language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase that occurs ``a`` times is cut in two parts, which occur ``l`` and ``r`` times, where
    ``scale * a / (l + r)`` is lowest; that is its score.  Phrases go whose words lie within a longer
    phrase that occurs at least ``covered`` percent as often.
    """
    counts = phrase_counts(docs, support)
    words = F.split("phrase", " ")
    phrases = (counts.where("phrase is not null").select("lang", "phrase", F.col("n").alias("a"), words.alias("words"))
               .where(F.size("words") > 1))

    def part(start: int | Column, length: Column) -> Column:
        return F.array_join(F.slice("words", start, length), " ")

    def occurrences(name: str, of: str) -> DataFrame:
        return counts.where("phrase is not null").select("lang", F.col("phrase").alias(of), F.col("n").alias(name))

    cuts = (phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
            .select("lang", "phrase", "a", "k", part(1, F.col("k")).alias("left"), part(F.col("k") + 1, F.size("words")).alias("right"))
            .join(occurrences("l", "left"), ["lang", "left"]).join(occurrences("r", "right"), ["lang", "right"]))
    # Decimals, as the product may pass 64 bits.
    score = F.expr(f"(cast(a as decimal(28,0)) * {scale}) div (cast(l as decimal(28,0)) + r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inside = F.flatten(F.transform(F.sequence(F.lit(2), F.size("words") - 1), lambda n: F.transform(
        F.sequence(F.lit(1), F.size("words") - n + 1), lambda i: part(i, n))))
    longer = (phrases.where(F.size("words") > 2).select("lang", F.explode(inside).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    percent = [F.col(c).cast("decimal(28,0)") * by for c, by in (("longer", 100), ("a", covered))]
    left = scored.join(longer, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (percent[0] < percent[1]))
    # The best of each part of a language first, so that the last window stays small.
    ranked = left.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(PARTS)))
    for keys in (["lang", "part"], ["lang"]):
        order = Window.partitionBy(*keys).orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
        ranked = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    totals = counts.where("phrase is null").select("lang", "n")
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", F.col("cut.score").alias("score"))
