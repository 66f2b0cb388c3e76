import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tagpulse.llm import words
from tagpulse.llm.repeats import remove_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute(docs, n=13):
    first = {}
    split = [(i if i is not None else 1 << 63, WORD.findall(t or "")) for i, t in docs]
    for i, w in split:
        for a in range(len(w) - n + 1):
            run = tuple(w[a : a + n])
            first[run] = min(i, first.get(run, i))
    out = []
    for (i, w), (doc_id, _) in zip(split, docs, strict=True):
        gone = {a + k for a in range(len(w) - n + 1) if first[tuple(w[a : a + n])] < i for k in range(n)}
        out.append((doc_id, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return sorted(out, key=repr)


def got(df):
    rows = df.collect()
    assert all(r.n_removed == sum(s.length for s in r.spans) for r in rows)
    return sorted(((r.doc_id, r.n_words, r.n_removed, r.kept) for r in rows), key=repr)


def test_matches_brute_force(spark, sf01, odd):
    for folder in (sf01, odd):
        docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
        assert got(remove_repeats(docs)) == brute([tuple(r) for r in docs.collect()])


def test_odd_rows(spark, odd_docs, no_docs):
    long = " ".join(f"w{i}" for i in range(30))
    made = [(20, long), (21, "x " + long + " y"), (None, long), (None, long), (22, long + " " + long), (22, "z")]
    docs = odd_docs.withColumnRenamed("size", "run").unionByName(spark.createDataFrame(made, "doc_id long, text string"), allowMissingColumns=True)
    assert got(remove_repeats(docs)) == brute([(r.doc_id, r.text) for r in docs.collect()])
    assert remove_repeats(no_docs).collect() == []


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text("ab \t\né\x1c", max_size=40)), max_size=12), st.integers(4, 40))
def test_words_are_found_in_blocks_of_any_size(texts, block):
    old, words.BLOCK = words.BLOCK, block
    try:
        hasher = words.WordHasher()
        seen = {}
        for i, data, h, s, e in hasher.texts(pa.array(texts, pa.string())):
            found = [data[a:b].tobytes().decode() for a, b in zip(s, e, strict=True)]
            assert found == WORD.findall(texts[i] or "")
            for word, value in zip(found, h.tolist(), strict=True):
                assert seen.setdefault(word, value) == value
        assert len(set(seen.values())) == len(seen)
    finally:
        words.BLOCK = old


def test_equal_runs_have_equal_hashes():
    a = np.arange(20, dtype=np.uint64)
    assert (words.ngrams(a, 13)[3:] == words.ngrams(a[3:], 13)).all()
    assert words.covered(np.array([1, 2, 9]), 3, 10).tolist() == [False, True, True, True, True, False, False, False, False, True]
