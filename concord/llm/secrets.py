"""Secrets in texts: fixed patterns, and strings that compression finds new where secrets are kept.

Assigned passwords and tokens, access keys and long hexadecimal strings are
found by pattern.  Near words such as ``secret`` or ``credential``, every other
string of letters and digits is weighed: zstandard, primed with the words that
usually stand near such words in all the texts, compresses the surrounding text
once without and once with the string.  Names, paths and placeholders repeat
what the dictionary or the surroundings hold and add few bytes.  A generated key
adds about a byte for each character, and is reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concord.llm.tables import with_text_columns

KINDS = ("assign", "access", "hex", "novel")
_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ASSIGNED = ("password", "passwd", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")

_SENSITIVE = re.compile(r"(?ai)passw|passphrase|secret|token|credential|bearer|auth|(?:api|access|private|signing)[_ -]?key")
_STEMS = ("passw", "passphrase", "secret", "token", "credential", "bearer", "auth", "key")
_STRING = re.compile(r"[A-Za-z0-9+/_-]{8,}={0,2}")
# Characters after a sensitive word in which a string counts as near it, and characters before it that surround it.
_NEAR, _AROUND = 120, 256
_PIECE = 48
# A string is new if it adds this many bytes for each of its characters.
NOVELTY = 0.85
DICTIONARY_WORDS = 6000
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def _base_spans(text: str, lower: str) -> list[tuple[int, int, int]]:
    """Start, rank of the kind, and end of each match of the fixed patterns, in order."""
    found = []
    if any(word in lower for word in _ASSIGNED):
        # A match with a short value is dropped, and its characters are not searched again.
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def _stretches(text: str, lower: str) -> Iterator[tuple[int, int]]:
    """Stretches of text at and after sensitive words, in order and apart."""
    if not any(stem in lower for stem in _STEMS):
        return
    start = end = -1
    for word in _SENSITIVE.finditer(text):
        if word.start() > end:
            if end > 0:
                yield start, end
            start = word.start()
        end = word.end() + _NEAR
    if end > 0:
        yield start, min(end, len(text))


def _candidates(text: str, lower: str, base: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """Strings with letters and digits near sensitive words, apart from ``base``."""
    done = at = 0
    for start, end in _stretches(text, lower):
        for found in _STRING.finditer(text, max(start, done), end):
            # The stretch may end within the string.
            done = _STRING.match(text, found.start()).end()
            while at < len(base) and base[at][2] <= found.start():
                at += 1
            if at < len(base) and base[at][0] < done:
                continue
            value = text[found.start():done]
            if sum(map(str.isdigit, value[:64])) >= 2 and sum(map(str.isalpha, value[:64])) >= 2:
                yield found.start(), done


class Novelty:
    """Weighs strings against their surroundings and a dictionary of words."""

    def __init__(self, words: list[str]):
        # Compression reaches the end of the dictionary most cheaply, so the commonest words come last.
        self._dictionary = "\n".join([*reversed(words), ""]).encode()

    def added_bytes(self, value: str, around: str) -> int:
        """How many bytes ``value`` adds to what the dictionary and ``around`` hold."""
        # The same string close by does not make it less of a secret.
        known = self._dictionary + around.replace(value, "").encode()
        primed = zstandard.ZstdCompressionDict(known.rjust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        compress = zstandard.ZstdCompressor(
            level=3, dict_data=primed, write_content_size=False, write_checksum=False, write_dict_id=False).compress
        # In short pieces a new character takes a whole byte, whatever the alphabet.
        pieces = [value[i:i + _PIECE].encode() for i in range(0, len(value), _PIECE)]
        return sum(map(len, map(compress, pieces))) - len(pieces) * len(compress(b""))

    def is_new(self, value: str, around: str) -> bool:
        return self.added_bytes(value, around) >= NOVELTY * len(value)


def usual_words(df: DataFrame, text: str, limit: int = DICTIONARY_WORDS) -> list[str]:
    """The commonest words near sensitive words in all texts, commonest first.

    Each stretch of text counts once however many copies it has.  Only whole words of
    letters count, so no key gets into the dictionary.
    """
    def start():
        def near(texts: list[bytes]) -> list:
            values = [t.decode() for t in texts]
            return [[[v[a:b] for a, b in _stretches(v, v.lower())] for v in values]]
        return near

    stretches = with_text_columns(df.select(text), text, pa.schema([("near", pa.list_(pa.string()))]), start, keep_text=False)
    words = (stretches.select(F.explode("near").alias("near")).distinct()
             .select(F.explode(F.regexp_extract_all("near", F.lit(r"(?<![\p{L}\p{N}])\p{L}{4,24}(?![\p{L}\p{N}])"), F.lit(0))).alias("word")))
    top = words.groupBy("word").count().where("count > 1").orderBy(F.desc("count"), "word").limit(limit)
    return [row.word for row in top.collect()]


def find_secrets(df: DataFrame, text: str) -> DataFrame:
    """``df`` with ``secrets``: arrays ``base`` and ``all`` of structs ``kind``, ``start`` and ``end``, in order.

    Positions count characters from 0, the end exclusive.  A NULL text has no
    secrets.  ``secrets`` replaces a column of that name.
    """
    words = df.sparkSession.sparkContext.broadcast(usual_words(df, text))

    def start():
        novelty = Novelty(words.value)

        def search(raw: bytes) -> tuple[list, list]:
            value = raw.decode()
            lower = value.lower()
            base = _base_spans(value, lower)
            new = [(a, 3, b) for a, b in _candidates(value, lower, base)
                   if novelty.is_new(value[a:b], value[max(0, a - _AROUND):a] + value[b:b + _AROUND // 2])]
            return tuple([(KINDS[rank], a, b) for a, rank, b in spans] for spans in (base, sorted(base + new)))

        return lambda texts: [list(map(search, texts))]

    return with_text_columns(df, text, pa.schema([("secrets", pa.struct([("base", _SPANS), ("all", _SPANS)]))]), start)
