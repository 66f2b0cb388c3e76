import numpy as np
import pytest

from tagpulse.llm.toxicity import GRAMS, PER_WORD, WINDOW, ToxicityModel, fit_toxicity, score_toxicity, windows


def test_windows_overlap_and_cover_every_word():
    rows, owner = windows([0, 1, 40, 100])
    for text, first, n in ((1, 0, 1), (2, 1, 40), (3, 41, 100)):
        own = rows[owner == text]
        assert set(own[own < 141]) == set(range(first, first + n))
        assert len(own) == 1 or (own[0, WINDOW // 2 :] == own[1, : WINDOW // 2]).all()
    assert windows([0, 0])[0].shape == (0, WINDOW)


def test_gradient():
    model, rng = ToxicityModel(), np.random.default_rng(0)
    model.params = {k: v.astype(np.float64) for k, v in model.params.items()}
    words, grams, labels = rng.integers(0, 5, (4, 6)), rng.integers(0, 5, (4, 6, PER_WORD)), np.array([0, 1, 1, 0])
    grams[:, :, 5:] = GRAMS
    valid = np.ones((4, 6), bool)
    valid[0, 3:] = False
    _, slopes = model.slopes(words, grams, valid, labels)
    for name, slope in slopes.items():
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        model.params[name][at] += 1e-3
        above = model.slopes(words, grams, valid, labels)[0]
        model.params[name][at] -= 2e-3
        below = model.slopes(words, grams, valid, labels)[0]
        model.params[name][at] += 1e-3
        assert (above - below) / 2e-3 == pytest.approx(slope[at], rel=1e-2, abs=1e-5)


def test_held_out_texts_and_odd_rows(spark, sf1, odd_docs, no_docs):
    docs, labels = (spark.read.parquet(f"{sf1}/{t}.parquet") for t in ("documents", "labels"))
    model = fit_toxicity(docs, labels)
    toxic = {r.doc_id: r.toxic for r in labels.collect()}
    rows = score_toxicity(docs.drop("lang", "source"), model).collect()
    assert len(rows) == docs.count()
    held = [r for r in rows if r.held_out and r.doc_id in toxic]
    assert np.mean([r.predicted for r in held if toxic[r.doc_id] == 1]) > 0.7
    assert np.mean([r.predicted for r in held if toxic[r.doc_id] == 0]) < 0.03
    found = score_toxicity(odd_docs.withColumn("score", odd_docs.size), model).collect()
    assert len(found) == odd_docs.count()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in found)
    assert {r.doc_id for r in found if r.score == 0} == {2, 3, 4}
    assert score_toxicity(no_docs, fit_toxicity(no_docs, labels)).collect() == []
