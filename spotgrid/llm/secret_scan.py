"""Find credentials in whole texts, and mask them.

An Aho-Corasick automaton finds the keywords that announce a secret; an anchored
regular expression then runs at those hits only.  Runs of hexadecimal digits have
no keyword and are found by their length.  Formats that embed a checksum are
reported only if it is right.  Everything runs inside the tasks that scan the
table.

Kinds: ``assign`` (a credential assigned to a name), ``access`` (cloud access key id),
``hex`` (hexadecimal key), ``signed`` (code host or registry token whose last six
characters hold a CRC-32), ``card`` (announced payment card number with a valid Luhn
digit).

Defined results: a null text counts as empty and has no spans.  Positions are
code points, the end is exclusive.  Spans of one kind never overlap; those of different
kinds may.
"""

from __future__ import annotations

import re
import zlib
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ["assign", "access", "hex", "signed", "card"]
SPAN = "array<struct<kind:string,start:long,end:long>>"
DIGITS62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

#: Keywords in lower case, the expression anchored at them, and where the secret of a match ends, if it is one.
ANNOUNCED = {
    "assign": (["password", "passwd", "secret", "token", "apikey", "api_key"],
               rb"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
               lambda m: len(m[2]) >= 6 and m.end()),
    "access": (["akia"], rb"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20 and m.end()),
    "signed": (["ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"],
               rb"(gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])",
               lambda m: crc62(m[2]) == m[3].decode() and m.end()),
    "card": (["card"], rb"(?i)card[\x20a-z.:#=]{0,20}([0-9](?:[\x20-]?[0-9]){12})", lambda m: card_end(m)),
}
#: Numbers of 19 down to 13 digits that end with a group of digits.
CARD_NUMBERS = [re.compile(rb"[0-9](?:[\x20-]?[0-9]){%d}(?![0-9])" % (n - 1)) for n in range(19, 12, -1)]
HEX = re.compile(rb"[0-9a-f]{24,}")


def crc62(body: bytes) -> str:
    """CRC-32 of a token's random part in six base-62 digits."""
    value, digits = zlib.crc32(body), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = DIGITS62[digit] + digits
    return digits


def luhn(number: bytes) -> bool:
    digits = [int(chr(d)) for d in reversed(number)]
    return sum(digits[::2]) % 10 == -sum(sum(divmod(2 * d, 10)) for d in digits[1::2]) % 10


def card_end(announced: re.Match) -> int | None:
    """Where the longest valid card number ends; other digits, such as an expiry date, may follow it."""
    numbers = (n.match(announced.string, announced.start(1)) for n in CARD_NUMBERS)
    return next((m.end() for m in numbers if m and luhn(re.sub(rb"[^0-9]", b"", m[0]))), None)


@lru_cache(maxsize=1)
def scanner() -> tuple[ahocorasick.Automaton, dict[str, re.Pattern]]:
    keywords = ahocorasick.Automaton()
    for kind, (words, _, _) in ANNOUNCED.items():
        for word in words:
            keywords.add_word(word, (kind, len(word)))
    keywords.make_automaton()
    return keywords, {kind: re.compile(pattern) for kind, (_, pattern, _) in ANNOUNCED.items()}


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every secret in a text, by start, then in the order of KINDS."""
    keywords, patterns = scanner()
    raw = text.encode()
    found = [("hex", *m.span()) for m in HEX.finditer(raw)]
    ends = dict.fromkeys(ANNOUNCED, 0)
    # One character per byte, so that the automaton's positions are those of the expressions.
    for last, (kind, length) in keywords.iter(raw.lower().decode("latin-1")):
        start = last + 1 - length
        if start >= ends[kind] and (m := patterns[kind].match(raw, start)):
            ends[kind] = m.end()
            if end := ANNOUNCED[kind][2](m):
                found.append((kind, start, end))
    found.sort(key=lambda s: (s[1], KINDS.index(s[0])))
    if len(raw) == len(text):
        return found
    points, at, seen = {}, 0, 0
    for byte in sorted({b for _, *span in found for b in span}):
        seen += len(raw[at:byte].decode())
        at, points[byte] = byte, seen
    return [(kind, points[start], points[end]) for kind, start, end in found]


def masked(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with each stretch of overlapping spans replaced by ``[kind]`` of its first."""
    out, at, end = [], 0, 0
    for kind, start, stop in spans:
        if start >= end:
            out += [text[end:start], f"[{kind}]"]
        end = max(end, stop)
    return "".join(out) + text[end:]


def find_secrets(text: Column) -> Column:
    """array<struct<kind, start, end>>: the secrets of a text column."""

    @F.arrow_udf(SPAN)
    def spans(texts: pa.Array) -> pa.Array:
        fields = ("kind", "start", "end")
        return pa.array([[dict(zip(fields, s)) for s in secret_spans(t.as_py() or "")] for t in texts],
                        pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))

    return spans(F.make_valid_utf8(text))


def mask_secrets(text: Column) -> Column:
    """string: a text column with its secrets masked; texts without any stay as they are."""

    @F.arrow_udf("string")
    def clean(texts: pa.Array) -> pa.Array:
        return pa.array([t and masked(t, secret_spans(t)) for t in (x.as_py() for x in texts)], pa.string())

    return clean(F.make_valid_utf8(text))


def scan_digest(docs: DataFrame, base: tuple[str, ...] = ("assign", "access", "hex")) -> DataFrame:
    """Per document the number of spans of each base kind, a digest of these, and all spans."""
    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def of(*kinds: str) -> Column:
        return F.filter("found", lambda s: s.kind.isin(*kinds))

    found = docs.select("doc_id", find_secrets(docs.text).alias("found"))
    return found.select("doc_id", *(F.size(of(k)).cast("long").alias(f"n_{k}") for k in base),
                        F.sha2(written(of(*base)), 256).alias("base_sha256"),
                        written(F.col("found")).alias("spans"))
