"""Find and remove passages of benchmark items in training texts.

Both sides are reduced to lower-case words.  The n-grams of the items are held
in a hash set that every task gets by broadcast; a rolling hash slides over the
training texts, and each window whose hash is in the set is verified against
the n-gram itself before it counts.  Item texts of fewer words than an n-gram
count as one window of their own length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from concord.llm.spans import replace_spans
from concord.llm.tables import column, written

WINDOW_WORDS = 10
# Item text broadcast at once, up to about 100 MB of windows in a task; a larger benchmark takes several passes.
BROADCAST_CHARS = 2_000_000
# Share of a text's words above which the whole text goes.
MOST_HIT = 0.5
BLOCK_BYTES = 2_000_000
_FILTER_BITS = 24
_FILTER_SHIFT = np.uint64(64 - _FILTER_BITS)

# Bytes of words map to themselves in lower case, all others to 0. Every byte of a non-ASCII character is part of a word.
_WORD_BYTES = np.zeros(256, np.uint8)
_WORD_BYTES[ord("0"):ord("9") + 1] = np.arange(ord("0"), ord("9") + 1)
_WORD_BYTES[ord("a"):ord("z") + 1] = _WORD_BYTES[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
_WORD_BYTES[128:] = np.arange(128, 256)

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    if count:
        out[0] = 1
    return np.multiply.accumulate(out)


class Words:
    """The words of several texts: byte ranges in the texts laid end to end, and hashes of windows."""

    def __init__(self, texts: list[bytes]):
        self.raw = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        low = _WORD_BYTES[self.raw]
        inside = np.concatenate(([False], low != 0, [False]))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.start, self.end = edges[::2], edges[1::2]
        # Words with one byte 0 after each: equal windows are equal stretches of it.
        kept = inside[1:-1] | inside[:-2]
        self.text = low[kept]
        length = self.end - self.start
        self.at = np.concatenate(([0], np.cumsum(length + 1)))
        self.sums = np.zeros(len(self.text) + 1, np.uint64)
        np.cumsum(self.text * _powers(_BASE, len(self.text)), out=self.sums[1:])
        self.shift = _powers(_INVERSE, len(self.text) + 1)[self.at]
        self.text_start = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts])))
        self.first_word = np.searchsorted(self.start, self.text_start)

    def hashes(self, n: int) -> np.ndarray:
        """The hash of the n words from each word on; windows may cross texts."""
        first, last = self.at[: max(0, len(self.start) - n + 1)], self.at[n:] - 1
        value = (self.sums[last] - self.sums[first]) * self.shift[: len(first)] * _MIX
        return value ^ (value >> np.uint64(32))

    def window(self, word: int, n: int) -> bytes:
        return self.text[self.at[word]:self.at[word + n] - 1].tobytes()


# Item windows by length: the items that hold each window, and a filter over the windows' hashes.
Windows = dict[int, tuple[dict[bytes, tuple[str, ...]], np.ndarray]]


def item_windows(items: list[tuple[str | None, str | None]], n: int) -> Windows:
    """The windows of ``(item id, text)`` pairs; texts without words have none."""
    found: Windows = {}
    for item_id, text in items:
        words = Words([(text or "").encode()])
        size = min(n, len(words.start))
        if not size:
            continue
        known, bits = found.setdefault(size, ({}, np.zeros(1 << _FILTER_BITS, bool)))
        bits[words.hashes(size) >> _FILTER_SHIFT] = True
        for word in range(len(words.start) - size + 1):
            window = words.window(word, size)
            ids = known.get(window, ())
            known[window] = ids if item_id is None or item_id in ids else (*ids, item_id)
    return found


def _scan(texts: list[bytes], earlier: list[dict | None], windows: Windows) -> Iterator[dict]:
    """The passages of each text: those that ``windows`` finds, merged with those found earlier."""
    words = Words(texts)
    change = np.zeros(len(words.start) + 1, np.int64)
    items = {i: set(known["items"]) for i, known in enumerate(earlier) if known and known["items"]}
    for i, known in enumerate(earlier):
        for span in known["spans"] if known else ():
            change[words.first_word[i] + span["word"]] += 1
            change[words.first_word[i] + span["word"] + span["words"]] -= 1
    for n, (known, bits) in windows.items():
        for word in np.flatnonzero(bits[words.hashes(n) >> _FILTER_SHIFT]).tolist():
            text = int(np.searchsorted(words.first_word, word, "right")) - 1
            if word + n > words.first_word[text + 1]:
                continue
            ids = known.get(words.window(word, n))
            if ids is not None:
                change[word] += 1
                change[word + n] -= 1
                items.setdefault(text, set()).update(ids)
    hit = np.concatenate(([False], np.cumsum(change[:-1]) > 0))
    for i, (first, last) in enumerate(zip(words.first_word[:-1].tolist(), words.first_word[1:].tolist())):
        spans = []
        inside = hit[first + 1:last + 1]
        if inside.any():
            edges = np.flatnonzero(np.diff(np.concatenate(([0], inside.astype(np.int8), [0])))).tolist()
            base = int(words.text_start[i])
            # Positions count characters: continuation bytes do not start one.
            before = np.concatenate(([0], np.cumsum((words.raw[base:base + len(texts[i])] & 0xC0) != 0x80)))
            spans = [{"start": int(before[words.start[first + a] - base]), "end": int(before[words.end[first + b - 1] - base]),
                      "word": a, "words": b - a} for a, b in zip(edges[::2], edges[1::2])]
        yield {"n_words": last - first, "spans": spans, "items": sorted(items.get(i, ()))}


_PASSAGES = pa.struct([
    ("n_words", pa.int64()),
    ("spans", pa.list_(pa.struct([(k, pa.int32()) for k in ("start", "end", "word", "words")]))),
    ("items", pa.list_(pa.string()))])


def _search(df: DataFrame, text: str, windows: Windows, keep_text: bool) -> DataFrame:
    kept = [c for c in df.columns if c != "passages" and (keep_text or c != text)]
    schema = df.select(*[column(c) for c in kept]).schema.add("passages", from_arrow_type(_PASSAGES))
    shared = df.sparkSession.sparkContext.broadcast(windows)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[dict] = []
            block: list[bytes] = []
            texts = batch.column(batch.schema.get_field_index(text)).cast(pa.binary())
            before = batch.schema.get_field_index("passages")
            earlier = batch.column(before).to_pylist() if before >= 0 else [None] * len(batch)
            for i, value in enumerate(texts):
                block.append(value.as_py() or b"")
                if sum(map(len, block)) >= BLOCK_BYTES or i == len(texts) - 1:
                    found += _scan(block, earlier[len(found):i + 1], shared.value)
                    block = []
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(batch.schema.get_field_index(c)) for c in kept], pa.array(found, _PASSAGES)],
                [*kept, "passages"])

    return df.mapInArrow(searched, schema)


def find_passages(df: DataFrame, text: str, benchmark: DataFrame, item_id: str, item_text: str,
                  window_words: int = WINDOW_WORDS, keep_text: bool = True,
                  broadcast_chars: int = BROADCAST_CHARS) -> DataFrame:
    """``df`` with ``passages``: the number of words, the benchmark passages and the items they come from.

    A span gives its characters (``end`` exclusive) and its words; overlapping
    windows are one span.  NULL texts have no words, NULL item ids are not
    listed.  ``passages`` replaces a column of that name.  The benchmark is
    measured first: if it holds more than ``broadcast_chars`` characters, the
    texts are scanned once for each part of that size.
    """
    df = df.select(*[column(c) for c in df.columns if c.lower() != "passages"])
    items = benchmark.where(F.col(column(item_text)).isNotNull()).select(
        F.col(column(item_id)).cast("string").alias("item_id"), F.col(column(item_text)).alias("item_text"))
    size = items.agg(F.sum(F.length("item_text"))).first()[0] or 0
    parts = max(1, -(-size // broadcast_chars))
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_text"), F.lit(parts)) == part).collect()
        last = part == parts - 1
        df = _search(df, text, item_windows([(r.item_id, r.item_text) for r in own], window_words), keep_text or not last)
        if not last:
            df = written(df, "benchmark-passages")
    return df


def hit_words(passages: Column) -> Column:
    """How many words lie in benchmark passages."""
    return F.aggregate(passages["spans"], F.lit(0).cast("bigint"), lambda total, span: total + span["words"])


def remove_passages(df: DataFrame, text: str, benchmark: DataFrame, item_id: str, item_text: str,
                    most: float = MOST_HIT) -> DataFrame:
    """``df`` without benchmark passages: cut out of the texts; texts with over ``most`` of their words hit are dropped."""
    found = find_passages(df, text, benchmark, item_id, item_text)
    hit = hit_words(F.col("passages"))
    clean = replace_spans(F.col(column(text)), F.col("passages.spans"), "")
    return (found.where(hit <= F.lit(most) * F.col("passages.n_words"))
            .select(*[clean.alias(c) if c == text else F.col(column(c)) for c in df.columns if c.lower() != "passages"]))
