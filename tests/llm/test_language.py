import zlib

import numpy as np
import pytest

from tagpulse.llm.language import LanguageModel, fit_languages, identify_languages, keep_known_languages


def test_gradient():
    model = LanguageModel(["a", "b", "c"])
    model.params = {k: v.astype(np.float64) for k, v in model.params.items()}
    rng = np.random.default_rng(0)
    codes, labels = rng.integers(97, 100, (5, 7)), np.array([0, 1, 2, 0, 1])
    codes[0, 4:] = 256
    _, slopes = model.slopes(codes, labels)
    for name, slope in slopes.items():
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        model.params[name][at] += 1e-3
        above = model.slopes(codes, labels)[0]
        model.params[name][at] -= 2e-3
        below = model.slopes(codes, labels)[0]
        model.params[name][at] += 1e-3
        assert (above - below) / 2e-3 == pytest.approx(slope[at], rel=1e-2, abs=1e-5)


def test_held_out_accuracy_and_odd_rows(spark, sf1, odd_docs, no_docs):
    docs = spark.read.parquet(f"{sf1}/documents.parquet")
    model = fit_languages(docs)
    lang = {r.doc_id: r.lang for r in docs.collect()}
    rows = identify_languages(docs.drop("lang"), model).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows)
    held = [r for r in rows if r.held_out]
    assert sum(r.lang_pred == lang[r.doc_id] for r in held) / len(held) > 0.98
    found = identify_languages(odd_docs.withColumn("score", odd_docs.size), model).collect()
    assert len(found) == odd_docs.count()
    assert {r.doc_id for r in found if r.lang_pred == "und"} == {2, 3, 4}
    assert all(0 <= r.score <= 1 for r in found)
    assert identify_languages(no_docs, model).collect() == []
    signs = docs.sparkSession.createDataFrame([(1, "½ ² _ 7 🎉"), (2, "ª"), (3, "한")], "doc_id long, text string")
    assert {r.doc_id for r in identify_languages(signs, model).collect() if r.lang_pred == "und"} == {1}
    assert {r.lang_pred for r in identify_languages(odd_docs, fit_languages(no_docs)).collect()} == {"und"}


def test_whole_texts_count():
    """Made-up texts: a short start in one language, then a long rest in another."""
    from tagpulse.llm.language import train_language_model

    a, b = "the cat and the dog " * 20, "das ist ein hund und "* 20
    model = train_language_model([a, b], ["en", "de"], steps=60)
    p = model.predict([np.frombuffer((a[:100] + b * 3).encode(), np.uint8)])
    assert model.languages[int(p[0].argmax())] == "de" and p.sum() == pytest.approx(1, abs=1e-3)


def test_rare_languages_are_learnt(spark):
    """Made-up texts: 4 of 2,000 are in the second language."""
    rows = [(i, "das ist ein hund", "de") if i % 500 == 0 else (i, f"the cat and the dog {i}", "en") for i in range(2000)]
    assert fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), rows=20).languages == ["de", "en"]


def test_texts_with_letters_stay_without_languages(spark, odd_docs):
    docs = odd_docs.selectExpr("doc_id", "text", "cast(null as string) as lang")
    kept = keep_known_languages(docs, fit_languages(docs)).collect()
    assert sorted(r.doc_id for r in kept) == [1, 5, 5, 6, 7, 8]
