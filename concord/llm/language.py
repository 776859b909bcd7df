"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts up to ``ORDER`` bytes long.  A context
predicts the bytes that followed it in training; for any other byte it gives up
some probability (the escape) and leaves the choice to the next shorter context,
among the bytes it has not itself predicted.  The statistics are frozen after
training, so the code length of a byte depends on the bytes before it alone and
can be tabled for all languages at once.  A text gets the language under whose
model its code is shortest.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concord.llm.tables import column, free_name, with_text_columns

ORDER = 3
# Texts sampled per language for training; whole texts, so a few megabytes in all.
TRAINING_TEXTS = 500
# Contexts seen less often, in every language, are left to their shorter suffixes.
LEAST_SEEN = 16
BLOCK_BYTES = 1_000_000
UNDETERMINED = "und"


@dataclass
class Model:
    """Tabled code lengths: ``bits[node * symbols + symbol]`` has one column for each language."""

    languages: list[str]
    symbol: np.ndarray
    symbols: int
    node: np.ndarray
    bits: np.ndarray

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Bits that each language needs for each text; a text starts as if after line ends."""
        gap = b"\n" * ORDER
        s = self.symbol[np.frombuffer(gap + gap.join(texts) + gap, np.uint8)]
        context = np.zeros(len(s) - ORDER, np.int64)
        for k in range(ORDER):
            context *= self.symbols
            context += s[k:k - ORDER]
        found = self.bits[self.node[context] * self.symbols + s[ORDER:]]
        # Each text is followed by a gap, whose bits are summed apart and left out.
        length = np.array([len(t) for t in texts])
        start = np.cumsum(length + ORDER) - length - ORDER
        sums = np.add.reduceat(found, np.column_stack((start, start + length)).ravel(), axis=0, dtype=np.float64)[::2]
        sums[length == 0] = 0
        return sums

    def classify(self, texts: list[bytes]) -> tuple[list[str | None], list[float]]:
        """The language of each text and its probability among the languages, all equally likely before."""
        if not self.languages:
            return [None] * len(texts), [0.0] * len(texts)
        names: list[str | None] = []
        scores: list[float] = []
        block: list[bytes] = []
        for i, text in enumerate(texts):
            block.append(text)
            if sum(map(len, block)) >= BLOCK_BYTES or i == len(texts) - 1:
                bits = self.code_lengths(block)
                best = bits.argmin(1)
                names += [self.languages[b] for b in best]
                scores += (1 / np.exp2(bits.min(1, keepdims=True) - bits).sum(1)).tolist()
                block = []
        return names, scores


def count_contexts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """How often each run of ``ORDER + 1`` bytes occurs, as numbers in base 256."""
    gap = b"\n" * ORDER
    raw = np.frombuffer(gap + gap.join(texts), np.uint8).astype(np.int64)
    run = np.zeros(max(0, len(raw) - ORDER), np.int64)
    for k in range(ORDER + 1):
        run = run * 256 + raw[k:len(raw) - ORDER + k]
    return np.unique(run, return_counts=True)


def build_model(counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> Model:
    """The model of each language from its counted runs."""
    languages = sorted(counts)
    if not languages:
        return Model([], np.zeros(256, np.int64), 1, np.zeros(1, np.int64), np.zeros((1, 0), np.float32))
    runs = np.concatenate([np.zeros(0, np.int64), *[counts[n][0] for n in languages]])
    seen = np.unique(np.concatenate([runs >> 8 * k & 255 for k in range(ORDER + 1)]))
    # Symbol 0 stands for every byte that no training text has.
    symbol = np.zeros(256, np.int64)
    symbol[seen] = np.arange(1, len(seen) + 1)
    size = len(seen) + 1
    node = np.zeros(1, np.int64)
    bits = [np.full((1, size, len(languages)), 1 / 256)]
    nodes = 1
    for order in range(ORDER + 1):
        # Contexts of this length, most recent byte last, and the counts of what followed them.
        codes, followed = [], []
        for name in languages:
            run, n = counts[name]
            code = np.zeros(len(run), np.int64)
            for k in range(order, 0, -1):
                code = code * size + symbol[run >> 8 * k & 255]
            codes.append(code)
            followed.append(np.bincount(code, n, size**order))
        kept = np.flatnonzero(np.max([np.zeros(size**order), *followed], axis=0) >= LEAST_SEEN)
        # Without its oldest byte, a context is the one that is asked next.
        shorter = node[kept % size**max(0, order - 1)]
        earlier = np.concatenate(bits)[shorter]
        place = np.full(size**order, -1)
        place[kept] = np.arange(len(kept))
        own = np.empty_like(earlier)
        for i, name in enumerate(languages):
            run, n = counts[name]
            at = place[codes[i]]
            count = np.bincount((at * size + symbol[run & 255])[at >= 0], n[at >= 0], len(kept) * size).reshape(-1, size)
            total, kinds = count.sum(1, keepdims=True), (count > 0).sum(1, keepdims=True)
            left = np.maximum(1 - (earlier[:, :, i] * (count > 0)).sum(1, keepdims=True), 1e-9)
            escaped = kinds / np.maximum(total + kinds, 1) * earlier[:, :, i] / left
            own[:, :, i] = np.where(total == 0, earlier[:, :, i],
                                    np.where(count > 0, count / np.maximum(total + kinds, 1), escaped))
        node = np.tile(node, size) if order else np.zeros(1, np.int64)
        node[kept] = nodes + np.arange(len(kept))
        nodes += len(kept)
        bits.append(own)
    table = -np.log2(np.maximum(np.concatenate(bits), 1e-30)).astype(np.float32)
    return Model(languages, symbol, size, node, table.reshape(-1, len(languages)))


def train(df: DataFrame, text: str, language: str, texts: int = TRAINING_TEXTS) -> Model:
    """A model of every language in ``language``, from about ``texts`` sampled texts of each."""
    labelled = df.select(F.col(column(language)).alias("language"), F.col(column(text)).alias("text")).where(
        "language is not null and text is not null")
    sizes = {r.language: r["count"] for r in labelled.groupBy("language").count().collect()}
    sample = labelled.sampleBy("language", {k: min(1.0, texts / n) for k, n in sizes.items()}, seed=7)

    def counted(batches):
        for batch in batches:
            for name in batch.column(0).unique().to_pylist():
                own = batch.filter(pa.compute.equal(batch.column(0), name)).column(1).cast(pa.binary()).to_pylist()
                run, n = count_contexts(own)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(run), pa.string()), pa.array(run), pa.array(n)],
                                                 ["language", "run", "n"])

    runs = (sample.mapInArrow(counted, "language string, run bigint, n bigint")
            .groupBy("language", "run").agg(F.sum("n").alias("n")).toArrow())
    names = runs["language"].to_numpy()
    return build_model({name: (runs["run"].to_numpy()[names == name], runs["n"].to_numpy()[names == name])
                        for name in sizes if (names == name).any()})


def identify(df: DataFrame, text: str, model: Model, keep_text: bool = True) -> DataFrame:
    """``df`` with ``lang_pred`` and ``score`` (0 to 1), replacing columns of those names.

    A text that is NULL or has no letters is ``und`` with score 0.  A model
    without languages leaves ``lang_pred`` NULL for the others.
    """
    parts = (model.languages, model.symbol, model.symbols, model.node, model.bits)
    shared = df.sparkSession.sparkContext.broadcast(parts)
    letters = free_name(df, "has_letters")
    lettered = df.withColumn(letters, F.coalesce(F.col(column(text)).rlike(r"\p{L}"), F.lit(False)))

    def start():
        return Model(*shared.value).classify

    found = with_text_columns(lettered, text, pa.schema([("lang_pred", pa.string()), ("score", pa.float64())]), start, keep_text)
    return (found.withColumn("lang_pred", F.when(F.col(letters), F.col("lang_pred")).otherwise(UNDETERMINED))
            .withColumn("score", F.when(F.col(letters), F.col("score")).otherwise(0.0)).drop(letters))
