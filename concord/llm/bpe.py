"""Byte-level BPE encoding and decoding with a local rank file.

``tiktoken`` does the merging.  Texts are first cut where a white-space
character follows another character: no match of the split pattern spans such
a place, so the parts encode to the same ids as the whole text, and the
library's regular expression never sees more than one part.  Long runs of white
space, on which that expression overflows its stack, are encoded as the
single pieces that it would have matched.
"""

from __future__ import annotations

import base64
import re
from hashlib import sha256

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from concord.llm.tables import with_text_columns

SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
PART_CHARS = 65_536
LONG_SPACE = 2_000
# What \\s matches in the split pattern; Python's own \\s has four control characters more.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_BOUNDARY = re.compile(f"(?<=[^{_SPACE}])(?=[{_SPACE}])")
_SPACES = re.compile(f"[{_SPACE}]{{{LONG_SPACE},}}")


class Codec:
    """Encodes texts to token ids and ids back to bytes."""

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self._encoding = tiktoken.Encoding("local", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
        self.decimal = [str(i) for i in range(max(table.values(), default=-1) + 1)]

    def encode(self, text: str) -> list[int]:
        if len(text) <= LONG_SPACE:
            return self._encoding.encode_ordinary(text)
        ids: list[int] = []
        at = 0
        for spaces in _SPACES.finditer(text):
            end = spaces.end()
            # Before another character, the last white space is matched apart from the run.
            last = end - (end < len(text))
            ids += self._encode_parts(text[at:spaces.start()])
            ids += self._encoding._encode_single_piece(text[spaces.start():last])
            at = last
        return ids + self._encode_parts(text[at:])

    def _encode_parts(self, text: str) -> list[int]:
        ids: list[int] = []
        at = 0
        while len(text) - at > PART_CHARS:
            cut = _BOUNDARY.search(text, at + PART_CHARS)
            if cut is None:
                break
            ids += self._encoding.encode_ordinary(text[at:cut.start()])
            at = cut.start()
        return ids + self._encoding.encode_ordinary(text[at:])

    def decode(self, ids: list[int]) -> bytes:
        """The raw bytes of the tokens; a part of a text may end inside a character."""
        return self._encoding.decode_bytes(ids)


def read_ranks(path: str) -> bytes:
    """The rank file's contents; about a megabyte, which tasks get with their code."""
    with open(path, "rb") as file:
        return file.read()


def tokenize(df: DataFrame, text: str, ranks: bytes) -> DataFrame:
    """``df`` with ``token_ids`` (array of int); a NULL text has no tokens."""
    shared = df.sparkSession.sparkContext.broadcast(ranks)

    def start():
        encode = Codec(shared.value).encode
        return lambda texts: [[encode(t.decode()) for t in texts]]

    return with_text_columns(df, text, pa.schema([("token_ids", pa.list_(pa.int32()))]), start)


DIGESTS = pa.schema([("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())])


def token_digests(df: DataFrame, text: str, ranks: bytes) -> DataFrame:
    """``df`` without ``text``, with a round trip through the tokens in digest form.

    ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by commas) and
    ``decoded_sha256`` (of the decoded bytes) let a reader check an encoding
    without storing it.  A NULL text counts as empty.
    """
    shared = df.sparkSession.sparkContext.broadcast(ranks)

    def start():
        codec = Codec(shared.value)

        def digest(text: bytes) -> tuple[int, str, str]:
            ids = codec.encode(text.decode())
            decimal = ",".join([codec.decimal[i] for i in ids])
            return len(ids), sha256(decimal.encode()).hexdigest(), sha256(codec.decode(ids)).hexdigest()

        return lambda texts: list(zip(*map(digest, texts))) or [[], [], []]

    return with_text_columns(df, text, DIGESTS, start, keep_text=False)
