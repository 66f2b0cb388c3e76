"""The name recogniser is judged on texts it has not learned from."""

import os

import pytest
from pyspark.sql import functions as F

from collected import rows
from tagpulse.operators import recogniser as R
from tagpulse.plans import text
from test_streaming import scratch

SCHEMA = "doc long, text string, spans array<struct<start:int,end:int,kind:string>>"


def f1(labels, found):
    """2 x right / (found + annotated) over all annotated texts, counted one by one."""
    gold = {r.doc: {tuple(s) for s in r.spans if s} for r in labels if r.spans is not None}
    names = {tuple(r[:4]) for r in found if r[0] in gold}
    right = sum((a, b, kind) in gold[doc] for doc, a, b, kind in names)
    return 2 * right / (len(names) + sum(map(len, gold.values())))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_accuracy_on_unseen_texts(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    labels = spark.read.parquet(f"{base}/entity_labels.parquet").collect()
    found = rows(text.entity_recogniser(spark, base))
    texts = {r.doc: r.text for r in labels}
    assert f1(labels, found) > 0.9
    assert all(texts[doc][a:b] == mention and kind in R.KINDS for doc, a, b, kind, mention in found)
    by_text = {}
    for doc in texts:
        own = sorted((a, b, kind) for d, a, b, kind, _ in found if d == doc)
        assert all(x[1] <= y[0] for x, y in zip(own, own[1:]))
        assert by_text.setdefault(texts[doc], own) == own
    overall = text.recogniser_accuracy(spark, base).where("kind is null").first()
    assert abs(overall.f1 - f1(labels, found)) < 1e-9


def test_own_annotations_have_no_effect(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/entity_labels.parquet").where("doc < 300")
    some = [r.text for r in labels.where("spans is not null and size(spans) > 0").orderBy("doc").limit(1).collect()]
    wrong = F.array(F.struct(F.lit(0).alias("start"), F.lit(3).alias("end"), F.lit("ORG").alias("kind")))
    changed = labels.withColumn("spans", F.when(F.col("text").isin(some), wrong).otherwise(F.col("spans")))
    of = lambda table: sorted(rows(R.names_by_unseen_models(table).join(labels.where(F.col("text").isin(some)).select("doc"), "doc")))
    assert of(labels) == of(changed)


def test_odd_rows(spark):
    good = [(i, f"we love {name} sang", [(8, 8 + len(name), "PERSON")]) for i, name in enumerate(f"Na{c}ra Tol{c}" for c in "bcdfghjklmnpqrst")]
    odd = [(90, None, None), (91, "", []), (92, "🎉 we love Zibo sang", None), (93, "x", [None, (0, 9, "LOC"), (None, 1, "LOC"), (0, 1, None), (0, 1, "CAT"), (1, 1, "ORG")]), (94, " \n", [])]
    labels = spark.createDataFrame(good + odd, SCHEMA)
    assert [len(r.spans) for r in R.annotated(labels).where("text = 'x'").collect()] == [0]
    found = rows(R.names_by_unseen_models(labels))
    assert (92, 10, 14, "PERSON", "Zibo") in found and not {r[0] for r in found} & {90, 91, 93, 94}
    assert rows(R.names_by_unseen_models(labels.limit(0))) == []
    assert rows(R.names_by_unseen_models(labels.withColumn("spans", F.lit(None).cast(SCHEMA.split("spans ")[1])))) == []


def test_a_stored_recogniser_reads_other_posts(spark, sf01):
    [model] = R.fit_recognisers(R.annotated(spark.read.parquet(f"{sf01}/entity_labels.parquet")), rows=300)
    path = os.path.join(scratch(), "model")
    R.save_recogniser(spark, model, path)
    posts = spark.createDataFrame([(1, "so proud of Tamzibo Quorrin! love"), (2, None)], "doc long, text string")
    assert rows(R.recognise(posts, [R.load_recogniser(spark, path)])) == [(1, 12, 27, "PERSON", "Tamzibo Quorrin")]
