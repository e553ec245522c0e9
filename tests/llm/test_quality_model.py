"""The classifier of good and unlabelled texts: held-out accuracy, prior, least risk and odd rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from worklens.llm import quality_model
from worklens.llm.quality_model import STATISTICS, Curves, estimate_prior, fit_weights, score_quality, text_statistics

from .conftest import prose


def _junk(seed: int) -> str:
    """Made-up bad text: words with symbols, or one word over and over."""
    return prose(seed, 60).replace(" ", "## ") if seed % 2 else f"{prose(seed, 1)} " * 50


def test_held_out_texts_are_told_apart(spark):
    rows = [(i, _junk(i) if i % 5 == 0 else prose(i, 40 + i % 60), i % 5 != 0) for i in range(1500)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, good boolean")
    held = F.col("doc_id") % 4 == 1
    trusted = documents.where(F.col("good") & ~held & (F.col("doc_id") % 3 == 0)).select("doc_id")
    out = score_quality(documents, trusted, held).toPandas().merge(documents.toPandas(), on="doc_id")
    assert len(out) == 1500 and out.held_out.sum() == 375
    unseen = out[out.held_out]
    assert unseen.score[unseen.good].quantile(0.02) > unseen.score[~unseen.good].max()
    assert (unseen.score >= 0.7)[unseen.good].mean() > 0.9 and (unseen.score < 0.7)[~unseen.good].all()


def test_prior_of_a_known_mixture():
    rng = np.random.default_rng(1)
    good, bad = (np.bincount((rng.beta(a, b, 40_000) * 100).astype(int), minlength=100) for a, b in ((5, 2), (1, 6)))
    assert estimate_prior(good, good * 3 + bad) == pytest.approx(0.75, abs=0.02)
    assert estimate_prior(np.zeros(100, int), good) == 0


def test_weights_have_the_least_non_negative_risk(spark, monkeypatch):
    monkeypatch.setattr(quality_model, "PENALTY", 1e-3)
    rng = np.random.default_rng(2)
    stats = rng.normal(size=(120, len(STATISTICS))).astype(np.float32)
    trusted = np.arange(120) < 50
    rows = spark.createDataFrame([(s.tolist(), bool(t)) for s, t in zip(stats, trusted)], "stats array<float>, trusted boolean")
    curves, prior = Curves([np.array([-1.0, 0.0, 1.0])] * len(STATISTICS)), 0.8
    x = curves.features(stats)

    def risk(w):
        loss = np.logaddexp(0, x @ w)
        return (prior * np.logaddexp(0, -(x @ w))[trusted].mean() + 1e-3 * w @ w / 2
                + max(0.0, loss.mean() - prior * loss[trusted].mean()))

    found = fit_weights(rows, curves, prior)
    for size in (0.02, 0.2, 2.0):
        assert all(risk(found) <= risk(found + size * rng.normal(size=len(found))) + 4e-3 for _ in range(300))


def test_statistics_of_a_text():
    row = dict(zip(STATISTICS, text_statistics(pa.array(["AB cd cd, 12# é\n", None]))[0]))
    assert np.expm1(row["words"]) == pytest.approx(5) and row["upper"] == pytest.approx(2 / 6)
    assert row["digits"] == pytest.approx(2 / 16) and row["symbols"] == pytest.approx(1 / 16)
    assert row["other_scripts"] == pytest.approx(1 / 16) and row["words_like_the_last"] == 0


def test_odd_rows_have_scores(spark, odd_documents):
    trusted = spark.createDataFrame([(7,), (10,), (None,), (7,)], "doc_id long")
    out = [tuple(r) for r in score_quality(odd_documents, trusted).collect()]
    assert len(out) == odd_documents.count() and all(0 <= score <= 1 for _, _, score in out)
    by_id = {i: score for i, _, score in out}
    assert by_id[1] == by_id[2] and len({score for i, _, score in out if i in (7, 8)}) == 1
    assert {r.score for r in score_quality(odd_documents, trusted.limit(0)).collect()} == {0.5}
    assert score_quality(odd_documents.limit(0), trusted).count() == 0
