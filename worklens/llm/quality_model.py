"""A quality classifier learned from trusted good texts and unlabelled text alone.

Nobody marks bad texts: the unlabelled ones are a mixture of good and bad in an unknown proportion. A first
classifier tells trusted from unlabelled texts; on rows it has not seen, the best-scored region holds almost
only good texts, so the ratio of unlabelled to trusted texts in it gives the share of good texts (the class
prior). With the prior, the risk of a classifier of good and bad can be written over the two sets at hand:

    prior * E_trusted[loss as good] + max(0, E_unlabelled[loss as bad] - prior * E_trusted[loss as bad])

The second term stands for the risk on bad texts, which cannot be negative. With the logistic loss and a model
that is linear in its weights, the whole is convex. It is the larger of two convex functions, and its least
point also minimises a mixture of them; Newton steps find that point for one mixture, bisection the mixture.

The model is additive: each statistic of a text adds a piecewise linear curve over its own quantiles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worklens.llm import hashing
from worklens.sources.store import save_table

#: What is measured of a text; shares are of its characters or words.
STATISTICS = ("words", "word_length", "upper", "digits", "sentence_marks", "symbols", "other_scripts", "lines",
              "distinct_words", "words_like_the_last", "repeated_triples", "longest_word")
#: Shares of all texts at which the curves of the model may bend.
QUANTILES = (0.0, 0.01, 0.03, 0.1, 0.25, 0.5, 0.75, 0.9, 0.97, 0.99, 1.0)
#: Weight of the penalty on squared weights, and the bins of a score histogram.
PENALTY, BINS = 1e-2, 2000

_KINDS = {"upper": range(65, 91), "lower": range(97, 123), "digits": range(48, 58), "sentence_marks": b".,;:?'\"-()",
          "symbols": b"!#$%&*+/<=>@[\\]^_`{|}~", "lines": b"\n", "other_scripts": range(0xC0, 0x100)}
_MASKS = {kind: np.isin(np.arange(256), list(values)) for kind, values in _KINDS.items()}


def _repeats(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per text, how many codes equal another one counted before."""
    n = np.diff(bounds)
    text = np.repeat(np.arange(len(n), dtype=np.uint64), n)
    keys = np.sort((text << np.uint64(40)) | (codes >> np.uint64(24)))
    same = keys[1:][keys[1:] == keys[:-1]] >> np.uint64(40)
    return np.bincount(same.astype(np.int64), minlength=len(n))


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of :data:`STATISTICS` per text; a NULL or empty text has zeros."""
    rows = []
    for _, data, bounds in hashing.text_chunks(column):
        def count(mask: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(mask[data])])[bounds])

        words = hashing.hash_words(data, bounds)
        triples, cuts = hashing.shingles(words, 3)
        of = {kind: count(mask) for kind, mask in _MASKS.items()}
        n_words, chars = np.diff(words.first), np.maximum(count(~np.isin(np.arange(256), range(0x80, 0xC0))), 1)
        size = words.end - words.start
        text = np.repeat(np.arange(len(n_words)), n_words)
        like_last = np.concatenate([[False], (words.code[1:] == words.code[:-1]) & (text[1:] == text[:-1])])[:len(text)]
        longest = np.zeros(len(n_words))
        np.maximum.at(longest, text, size)
        some = np.maximum(n_words, 1)
        rows.append(np.column_stack([
            np.log1p(n_words), np.bincount(text, size, len(n_words)) / some,
            of["upper"] / np.maximum(of["upper"] + of["lower"], 1), of["digits"] / chars, of["sentence_marks"] / chars,
            of["symbols"] / chars, of["other_scripts"] / chars, of["lines"] / some,
            1 - _repeats(words.code, words.first) / some, np.bincount(text, like_last, len(n_words)) / some,
            _repeats(triples, cuts) / np.maximum(np.diff(cuts), 1), np.log1p(longest)]))
    return np.concatenate(rows).astype(np.float32) if rows else np.zeros((0, len(STATISTICS)), np.float32)


class Curves(NamedTuple):
    """Rising knots per statistic; a text's features are its positions between them."""

    knots: list[np.ndarray]

    @property
    def size(self) -> int:
        return 1 + sum(map(len, self.knots))

    def features(self, stats: np.ndarray) -> np.ndarray:
        """A one, then per statistic a weight for each knot: the two knots around a value share 1."""
        out = np.zeros((len(stats), self.size))
        out[:, 0], first, row = 1, 1, np.arange(len(stats))
        for k, knots in enumerate(self.knots):
            value = np.clip(stats[:, k].astype(np.float64), knots[0], knots[-1])
            at = np.clip(np.searchsorted(knots, value, side="right") - 1, 0, max(len(knots) - 2, 0))
            if len(knots) > 1:
                part = (value - knots[at]) / (knots[at + 1] - knots[at])
                out[row, first + at + 1] = part
                out[row, first + at] = 1 - part
            else:
                out[:, first] = 1
            first += len(knots)
        return out


def _softplus(z: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, z)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -z))


def _stats_of(batch: pa.RecordBatch) -> np.ndarray:
    column = batch.column("stats")
    return column.flatten().to_numpy().reshape(len(column), len(STATISTICS))


def _total(rows: DataFrame, size: int, measure: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all tasks of ``measure(statistics, trusted)``, an array of ``size`` numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            for at in range(0, len(batch), 8192):
                part = batch.slice(at, 8192)
                total += measure(_stats_of(part), part.column("trusted").to_numpy(zero_copy_only=False))
        yield pa.record_batch([pa.array([total])], names=["sums"])

    sums = rows.select("stats", "trusted").mapInArrow(run, "sums array<double>")
    return np.array(sums.agg(vector_to_array(Summarizer.sum(array_to_vector("sums")))).first()[0])


class _Sums(NamedTuple):
    """Means over one set of texts: features, softplus of the score, its gradient and its Hessian."""

    n: float
    mean: np.ndarray
    loss: float
    slope: np.ndarray
    bend: np.ndarray


def _measure(rows: DataFrame, curves: Curves, weights: np.ndarray) -> tuple[_Sums, _Sums]:
    """:class:`_Sums` of the trusted texts and of all texts."""
    d = curves.size

    def sums(x: np.ndarray) -> np.ndarray:
        z = x @ weights
        p = _sigmoid(z)
        return np.concatenate([[len(x), _softplus(z).sum()], x.sum(axis=0), p @ x, ((x * (p * (1 - p))[:, None]).T @ x).ravel()])

    def measure(stats: np.ndarray, trusted: np.ndarray) -> np.ndarray:
        x = curves.features(stats)
        return np.concatenate([sums(x[trusted]), sums(x)])

    both = _total(rows, 2 * (2 + 2 * d + d * d), measure).reshape(2, -1)
    return tuple(_Sums(s[0], s[2:2 + d] / max(s[0], 1), s[1] / max(s[0], 1), s[2 + d:2 + 2 * d] / max(s[0], 1),
                       s[2 + 2 * d:].reshape(d, d) / max(s[0], 1)) for s in both)


def _minimise(rows: DataFrame, curves: Curves, weights: np.ndarray, prior: float, share: float,
              tolerance: float = 1e-7) -> tuple[np.ndarray, float]:
    """Weights that minimise the trusted risk plus ``share`` of the bad risk, and the bad risk there.

    A Newton step that does not lower the convex risk is halved.
    """
    def risk(w: np.ndarray) -> tuple[float, float, _Sums, _Sums]:
        good, every = _measure(rows, curves, w)
        bad = every.loss - prior * good.loss
        # The loss of a trusted text as good is its softplus minus its score.
        return prior * (good.loss - good.mean @ w) + share * bad + PENALTY * (w @ w) / 2, bad, good, every

    now, bad, good, every = risk(weights)
    while True:
        part = prior * (1 - share)
        slope = part * good.slope - prior * good.mean + share * every.slope + PENALTY * weights
        bend = part * good.bend + share * every.bend + PENALTY * np.eye(len(weights))
        step = np.linalg.solve(bend, slope)
        if slope @ step < tolerance:
            return weights, bad
        scale = 1.0
        while True:
            after = risk(weights - scale * step)
            if after[0] <= now - 1e-4 * scale * (slope @ step) or scale < 1e-4:
                break
            scale /= 2
        if after[0] >= now:
            return weights, bad
        weights = weights - scale * step
        now, bad, good, every = after


def fit_weights(rows: DataFrame, curves: Curves, prior: float, tolerance: float = 0.003) -> np.ndarray:
    """Weights whose non-negative risk is at most ``tolerance`` above the least one.

    Where a mixture leaves a bad risk of 0 or more, its least point misses the least risk by no more than that.
    """
    weights, bad = _minimise(rows, curves, np.zeros(curves.size), prior, 1.0)
    if bad >= 0:
        return weights
    weights, low, high = np.zeros(curves.size), 0.0, 1.0
    while high - low > 1e-6:
        middle = (low + high) / 2
        trial, bad = _minimise(rows, curves, weights, prior, middle)
        if bad < 0:
            high = middle
            continue
        low, weights = middle, trial
        if bad <= tolerance:
            break
    return weights


def estimate_prior(trusted: np.ndarray, every: np.ndarray, doubt: float = 0.1) -> float:
    """Share of good texts among all, from histograms of the same score over trusted and all texts.

    For a score that good texts exceed as often in both sets, the ratio of the two shares above it is the
    prior plus what bad texts add. The least ratio counts, where few texts make it uncertain by less.
    """
    above = [np.cumsum(h[::-1]) / max(h.sum(), 1) for h in (trusted, every)]
    margin = sum(np.sqrt(np.log(4 / doubt) / 2 / max(h.sum(), 1)) for h in (trusted, every))
    usable = above[0] > 0
    if not usable.any():
        return 0.0
    good, all_ = above[0][usable], above[1][usable]
    best = np.argmin((all_ + 1.01 * margin) / good)
    return float(min(all_[best] / good[best], 1.0))


def score_quality(documents: DataFrame, trusted: DataFrame, held_out: Column | None = None, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Probability that each text is as good as the trusted ones: ``<id_col>, held_out, score``.

    ``trusted`` lists ids of good texts in ``id_col``. Rows for which ``held_out`` (a condition on the columns
    of ``documents``, NULL counting as false) holds teach the model nothing but the range of the statistics.
    Scores depend on the text alone: repeated rows and copies score alike, and a NULL text scores like an
    empty one. An id that is NULL is never trusted. Without any trusted text to learn from, every score is
    0.5. Further columns are ignored.
    """
    held = F.coalesce(held_out, F.lit(False)) if held_out is not None else F.lit(False)
    texts = documents.select(documents[id_col].alias("_id"), held.alias("held_out"), documents[text_col].cast("string").alias("_text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = text_statistics(batch.column(2))
            lists = pa.ListArray.from_arrays(np.arange(0, stats.size + 1, len(STATISTICS), dtype=np.int32), pa.array(stats.ravel()))
            yield pa.record_batch([batch.column(0), batch.column(1), lists], names=["_id", "held_out", "stats"])

    kind = documents.schema[id_col].dataType.simpleString()
    good = trusted.select(trusted[id_col].alias("_id"), F.lit(True).alias("trusted")).distinct()
    rows = save_table(texts.mapInArrow(measure, f"_id {kind}, held_out boolean, stats array<float>")
                      .join(good, on="_id", how="left").withColumn("trusted", F.coalesce("trusted", F.lit(False))), "text-statistics")
    weights, curves = _learn(rows)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [_sigmoid(curves.features(_stats_of(batch.slice(at, 8192))) @ weights) for at in range(0, len(batch), 8192)]
            yield pa.record_batch([batch.column(0), batch.column(1), np.concatenate(scores or [np.zeros(0)])],
                                  names=[id_col, "held_out", "score"])

    return rows.select("_id", "held_out", "stats").mapInArrow(score, f"`{id_col}` {kind}, held_out boolean, score double")


def _learn(rows: DataFrame) -> tuple[np.ndarray, Curves]:
    """The model for measured texts: weights and curves."""
    ends = rows.agg(*[F.percentile_approx(F.col("stats")[k], list(QUANTILES), 10_000) for k in range(len(STATISTICS))]).first()
    curves = Curves([np.unique(np.array(e if e is not None else [0.0], np.float64)) for e in ends])
    taught = rows.where(~F.col("held_out"))
    weights = np.zeros(curves.size)
    if taught.where("trusted").isEmpty():
        return weights, curves
    # Equal statistics go to the same half, so that copies of a text do not vouch for each other.
    half = F.xxhash64("stats") % 2 == 0
    apart, _ = _minimise(taught.where(half), curves, weights, 0.5, 1.0)

    def histogram(stats: np.ndarray, trusted: np.ndarray) -> np.ndarray:
        place = np.minimum((_sigmoid(curves.features(stats) @ apart) * BINS).astype(int), BINS - 1)
        return np.concatenate([np.bincount(place[trusted], minlength=BINS), np.bincount(place, minlength=BINS)])

    counts = _total(taught.where(~half), 2 * BINS, histogram)
    prior = estimate_prior(counts[:BINS], counts[BINS:])
    return fit_weights(taught, curves, prior), curves
