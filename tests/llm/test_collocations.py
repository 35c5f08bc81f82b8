"""Phrase mining against counting every phrase, on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from spotgrid.llm import collocations


def plain_collocations(rows, support, best, scale=2_000_000, covered=80):
    found, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            found[lang].update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    expected = []
    for lang, counts in found.items():
        phrases = {p: a for p, a in counts.items() if len(p) > 1 and a >= support}
        longer = Counter()
        for p, a in phrases.items():
            for inner in {p[i:i + k] for k in range(2, len(p)) for i in range(len(p) - k + 1)}:
                longer[inner] = max(longer[inner], a)
        ranked = []
        for p, a in phrases.items():
            if 100 * longer[p] < covered * a:
                score, k = min((scale * a // (counts[p[:k]] + counts[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        expected += [(lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
                     for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:best], 1)]
    return sorted(expected)


def made_up_texts():
    chance = random.Random(3)
    words = [f"W{i}" for i in range(12)] + ["é", "\x1c", "ÄB", "日本"]
    texts = ["".join(chance.choice(words) + chance.choice([" ", " ", " ", "  ", "\t", ". ", "\n", "\x0b", ","])
                     for _ in range(chance.choice([0, 3, 40, 400]))) for _ in range(150)]
    texts += [None, "", "   ", "?!", "one"] + ["the same text here, THE SAME text"] * 40
    return [(chance.choice(["en", "en", "fr", None, "und"]), text) for text in texts]


@pytest.mark.parametrize("shard_bytes", [100, 20_000, 64 << 20])  # local supports of one, some and all of the support
def test_phrases_are_those_of_a_full_count(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(collocations, "SHARD_BYTES", shard_bytes)
    rows = made_up_texts()
    docs = spark.createDataFrame([(lang, text, "x", 1) for lang, text in rows], "lang string, text string, phrase string, n int")
    found = collocations.collocations(docs.repartition(40), support=12, best=60)
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows, 12, 60)


def test_an_empty_table_has_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).isEmpty()
