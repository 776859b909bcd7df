"""Text quality by co-training: two classifiers with separate views teach each other.

One classifier sees a document's text (what kinds of characters and words it is
made of), the other what is recorded about it (its source, language and
length).  Both start from a sample of labelled documents.  In each round, each
classifier labels those of all unlabelled documents that it is surest of, a
larger share each time, and the other one learns from these.  At the end, both
are calibrated on labelled documents kept apart, and every document gets the
combined score.

The features of all documents are written once.  A round reads them a few times
and adds up sums on the executors; the driver gets a fixed number of these,
however many tasks there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from concord.llm.tables import column, free_name, with_text_columns, written

# Labelled documents sampled for training; their features are gathered on the driver, about 12 MB.
SAMPLE_ROWS = 8_000
ROUNDS = 5
# Steps of Newton's method in a round; each reads the features of all unlabelled documents.
ROUND_STEPS = 2
# Pseudo-labels that each classifier adds in a round, as a share of the unlabelled documents, and how sure it must be.
ROUND_SHARE = 0.05
SURE = 0.95
CERTAINTY_STEPS = 600
WORD_SLOTS = 256
META_SLOTS = 64
# Sums that reach the driver in each step, of up to half a megabyte each.
DRIVER_SUMS = 8

# Classes of bytes whose shares describe a text: space, line end, lower case, capital, digit, other letters, and marks.
_CLASSES = np.full(256, 6, np.uint8)
for _i, _bytes in enumerate((b" \t", b"\r\n", bytes(range(97, 123)), bytes(range(65, 91)), bytes(range(48, 58)),
                             bytes(range(128, 256)))):
    _CLASSES[list(_bytes)] = _i
_MARKS = b".,;:!?|*%$#&@<>{}[]()=/\\_-+\"'"
for _i, _byte in enumerate(_MARKS):
    _CLASSES[_byte] = 7 + _i
_KINDS = 7 + len(_MARKS)
TEXT_FEATURES = 2 * _KINDS + 3 + WORD_SLOTS


def text_features(text: bytes) -> np.ndarray:
    """Shares of kinds of characters, length and variety of words, and shares of hashed words; zeros for no text."""
    out = np.zeros(TEXT_FEATURES, np.float32)
    words = text.lower().split()
    if not words:
        return out
    share = np.bincount(_CLASSES[np.frombuffer(text, np.uint8)], minlength=_KINDS) / len(text)
    out[:_KINDS] = np.sqrt(share)
    out[_KINDS:2 * _KINDS] = share > 0
    different = dict.fromkeys(words)
    out[2 * _KINDS:2 * _KINDS + 3] = np.log1p(len(words)) / 10, len(different) / len(words), len(text) / len(words) / 20
    slots = np.array([crc32(w) % WORD_SLOTS for w in different])
    out[2 * _KINDS + 3:] = np.sqrt(np.bincount(slots, minlength=WORD_SLOTS) / len(different))
    return out


def meta_features(values: str) -> np.ndarray:
    """Hashed values of the columns that describe a document."""
    out = np.zeros(META_SLOTS, np.float32)
    for value in values.split("\x1f"):
        out[crc32(value.encode()) % META_SLOTS] = 1
    return out


@dataclass
class Classifier:
    """Logistic regression, with a slope and an offset that calibrate its log-odds."""

    weights: np.ndarray
    offset: float
    slope: float = 1.0
    shift: float = 0.0

    def odds(self, features: np.ndarray) -> np.ndarray:
        return self.slope * (features @ self.weights + self.offset) + self.shift


# Features of the same documents: of their texts, and of what is recorded about them.
Views = tuple[np.ndarray, np.ndarray]
# Adds up what a function makes of parts of the unlabelled documents.
Pool = Callable[[Callable[[Views], np.ndarray]], np.ndarray]


def _slopes(features: np.ndarray, labels: np.ndarray, w: np.ndarray, weight: np.ndarray | float = 1.0) -> np.ndarray:
    """Slope (first row) and curvature (the others) of the negative log-likelihood at ``w``."""
    x = np.column_stack((features, np.ones(len(features)))).astype(np.float64)
    p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
    return np.vstack((x.T @ (weight * (p - labels)), (x * (weight * (p * (1 - p) + 1e-6))[:, None]).T @ x))


def fit(features: np.ndarray, labels: np.ndarray, ridge: float = 1.0, steps: int = 12,
        start: Classifier | None = None, more: np.ndarray | float = 0.0) -> Classifier:
    """Newton's method on the regularised likelihood. ``more`` are slopes of other rows at ``start``, for a single step."""
    penalty = np.full(features.shape[1] + 1, ridge)
    penalty[-1] = 1e-3
    w = np.append(start.weights, start.offset) if start else np.zeros(len(penalty))
    for _ in range(steps):
        sums = _slopes(features, labels, w) + more
        w = w - np.linalg.solve(sums[1:] + np.diag(penalty), sums[0] + penalty * w)
    return Classifier(w[:-1], float(w[-1]))


def calibrate(model: Classifier, features: np.ndarray, labels: np.ndarray) -> Classifier:
    """Scale the log-odds so that they fit labels not used in training; as they are if only one label occurs."""
    if len(np.unique(labels)) < 2:
        return model
    scale = fit(model.odds(features)[:, None], labels, ridge=0.01)
    return Classifier(model.weights, model.offset, max(0.0, float(scale.weights[0])), scale.offset)


def _opinion(model: Classifier, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row, whether the model takes it for good, and the step of certainty; step 0 is not sure enough."""
    odds = model.odds(features)
    above = (np.abs(odds) - np.log(SURE / (1 - SURE))) * 20
    return odds > 0, np.clip(np.floor(above) + 1, 0, CERTAINTY_STEPS - 1).astype(int)


def _certainty(views: Views, models: list[Classifier]) -> np.ndarray:
    """How many rows each model is how sure of."""
    return np.stack([np.bincount(_opinion(m, x)[1], minlength=CERTAINTY_STEPS) for m, x in zip(models, views)]).astype(np.float32)


def _lessons(views: Views, teachers: list[Classifier], weights: list[np.ndarray], pupils: list[Classifier]) -> np.ndarray:
    """Slope and curvature of each pupil's likelihood over the labels that the other view's teacher gives."""
    out = []
    for view, pupil in enumerate(pupils):
        good, step = _opinion(teachers[1 - view], views[1 - view])
        weight = weights[1 - view][step]
        taught = weight > 0
        out.append(_slopes(views[view][taught], good[taught], np.append(pupil.weights, pupil.offset), weight[taught]).ravel())
    return np.concatenate(out).astype(np.float32)


def co_train(views: Views, labels: np.ndarray, rounds: int = ROUNDS, pool: Pool | None = None,
             sample_rows: int = SAMPLE_ROWS) -> tuple[Classifier, Classifier, float]:
    """A classifier for each view, and the log-odds of a good label. ``labels`` are 1, 0, or -1 for unlabelled rows.

    ``pool`` adds up what a function makes of all unlabelled rows; without it,
    these are the unlabelled rows of ``views``.  Their labels weigh as much as
    those of ``sample_rows`` rows would, so that they never drown the given ones.
    """
    known = np.flatnonzero(labels >= 0)
    held, taught = known[::4], np.setdiff1d(known, known[::4])
    if pool is None:
        rest = (views[0][labels < 0], views[1][labels < 0])

        def pool(work):
            return work(rest)

    models = [fit(x[taught], labels[taught]) for x in views]
    for done in range(1, rounds + 1):
        teachers = models
        counts = pool(partial(_certainty, models=teachers))
        rows = counts[0].sum()
        if not rows:
            break
        weights = []
        for count in counts:
            # The surest ones first; where the share ends within a step, all rows of the step weigh less.
            surer = count[::-1].cumsum()[::-1] - count
            weight = np.clip((done * ROUND_SHARE * rows - surer) / np.maximum(count, 1), 0, 1)
            weight[0] = 0
            weights.append(weight * min(1.0, sample_rows / rows))
        for _ in range(ROUND_STEPS):
            sums = pool(partial(_lessons, teachers=teachers, weights=weights, pupils=models))
            ends = np.cumsum([0] + [(x.shape[1] + 1) * (x.shape[1] + 2) for x in views])
            models = [fit(x[taught], labels[taught], steps=1, start=m, more=sums[i:j].reshape(-1, x.shape[1] + 1))
                      for x, m, i, j in zip(views, models, ends, ends[1:])]
    text, meta = (calibrate(m, x[held], labels[held]) for m, x in zip(models, views))
    good = int((labels == 1).sum())
    return text, meta, float(np.log((good + 1) / (len(known) - good + 1)))


Models = tuple[Classifier, Classifier, float]


def _described(meta: list[str]) -> Column:
    """The describing columns as one string."""
    return F.concat_ws("\x1f", *[F.concat(F.lit(f"{i}="), F.translate(
        F.coalesce(F.col(column(c)).cast("string"), F.lit("")), "\x1e\x1f", "")) for i, c in enumerate(meta)])


def _split(values: list[bytes]) -> Views:
    """Both views of documents given as their description and text in one."""
    parts = [v.partition(b"\x1e") for v in values]
    return (np.array([text_features(t) for _, _, t in parts], np.float32).reshape(-1, TEXT_FEATURES),
            np.array([meta_features(m.decode()) for m, _, _ in parts], np.float32).reshape(-1, META_SLOTS))


def _unpacked(features: pa.Array | pa.ChunkedArray) -> Views:
    both = np.frombuffer(b"".join(features.to_pylist()), np.float32).reshape(-1, TEXT_FEATURES + META_SLOTS)
    return both[:, :TEXT_FEATURES], both[:, TEXT_FEATURES:]


def _pool(rows: DataFrame) -> Pool:
    """Adds up what a function makes of the ``features`` of all rows, batch by batch."""
    def total(work: Callable[[Views], np.ndarray]) -> np.ndarray:
        def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            out = None
            for batch in batches:
                if batch.num_rows:
                    part = work(_unpacked(batch.column(0)))
                    out = part if out is None else out + part
            if out is not None:
                yield packed(out, TaskContext.get().partitionId())

        def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            out = None
            for batch in batches:
                for sums, shape in zip(batch.column(1), batch.column(2).to_pylist()):
                    part = np.frombuffer(sums.as_py(), np.float32).reshape(shape)
                    out = part.astype(np.float64) if out is None else out + part
            if out is not None:
                yield packed(out, 0)

        def packed(sums: np.ndarray, task: int) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([task]), pa.array([sums.tobytes()], pa.binary()), pa.array([list(sums.shape)])], ["task", "sums", "shape"])

        fields = "task bigint, sums binary, shape array<bigint>"
        # In order of the tasks, so that sums do not depend on which of them ends first.
        parts = (rows.select("features").mapInArrow(summed, fields).repartition(DRIVER_SUMS, "task").sortWithinPartitions("task")
                 .mapInArrow(added, fields).collect())
        return sum(np.frombuffer(r.sums, np.float64).reshape(r.shape) for r in parts)

    return total


def train(df: DataFrame, text: str, meta: list[str], label: str, sample_rows: int = SAMPLE_ROWS) -> Models | None:
    """The two classifiers, from about ``sample_rows`` labelled (1 or 0) and all unlabelled rows; None without labels."""
    rows = df.select(F.concat(_described(meta), F.lit("\x1e"), F.coalesce(F.col(column(text)), F.lit(""))).alias("text"),
                     F.coalesce(F.col(column(label)).cast("int"), F.lit(-1)).alias("label"))
    fields = pa.schema([("features", pa.binary())])
    rows = written(with_text_columns(
        rows, "text", fields, lambda: lambda texts: [[x.tobytes() for x in np.hstack(_split(texts))]], keep_text=False), "quality-features")
    labelled, unlabelled = rows.where("label >= 0"), rows.where("label < 0")
    count = labelled.count()
    if not count:
        return None
    sample = labelled.sample(min(1.0, sample_rows / count), seed=7).toArrow()
    return co_train(_unpacked(sample["features"]), sample["label"].to_numpy(),
                    pool=_pool(unlabelled) if unlabelled.take(1) else None, sample_rows=sample_rows)


def score(df: DataFrame, text: str, meta: list[str], models: Models | None) -> DataFrame:
    """``df`` without ``text``, with ``text_score``, ``meta_score`` and ``quality_score`` (all 0 to 1).

    The combined score adds the evidence of both views, counting what is usual once.  NULL or
    empty texts are scored as texts without features; without models, all
    scores are NULL.  Columns of the same names are replaced.
    """
    names = ["text_score", "meta_score", "quality_score"]
    if models is None:
        kept = [column(c) for c in df.columns if c != text and c.lower() not in names]
        return df.select(*kept, *[F.lit(None).cast("double").alias(n) for n in names])
    parts = [(m.weights, m.offset, m.slope, m.shift) for m in models[:2]]
    usual = models[2]
    both = free_name(df, "described_text")
    joined = df.withColumn(both, F.concat(_described(meta), F.lit("\x1e"), F.coalesce(F.col(column(text)), F.lit(""))))

    def start():
        of_text, of_meta = (Classifier(*p) for p in parts)

        def scored(values: list[bytes]) -> list:
            odds = [m.odds(x) for m, x in zip((of_text, of_meta), _split(values))]
            odds.append(odds[0] + odds[1] - usual)
            return [1 / (1 + np.exp(-np.clip(o, -30, 30))) for o in odds]

        return scored

    kept = [c for c in joined.columns if c != text]
    return with_text_columns(joined.select(*[column(c) for c in kept]), both,
                             pa.schema([(n, pa.float64()) for n in names]), start, keep_text=False)
