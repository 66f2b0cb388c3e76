"""Text-feature jobs compared with brute-force versions, plus the worked examples."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

import brute as B
from collected import rows
from tagpulse.functions import text as tx
from tagpulse.plans import text

DATASETS = ["sf01", "odd", "sf1"]


@pytest.fixture(params=DATASETS)
def base(request):
    return request.getfixturevalue(request.param)


def test_examples(spark):
    df = spark.createDataFrame(
        [(1, "RT  Hello, big world "), (2, "hello big big day"), (3, "a b"), (4, "   "), (5, "")], "seq long, text string"
    )
    got = {r[0]: r[1] for r in df.select("seq", tx.tokenize(F.col("text"))).collect()}
    assert got[1] == ["rt", "", "hello,", "big", "world"]
    assert got[4] == [] and got[5] == [""]
    tri = {r[0]: r[1] for r in df.select("seq", tx.ngrams(tx.tokenize(F.col("text")), 3)).collect()}
    assert tri[2] == ["hello big big", "big big day"] and tri[3] == []
    assert [B.bucket(w) for w in ("hello", "big", "army", "정국")] == [39, 48, 7, 7]


def test_tokens_and_stopwords(spark, base):
    docs = B.documents(base)
    assert sorted(rows(text.tokenize_text(spark, base))) == sorted((d["seq"], B.tokenize(d["post"]["text"])) for d in docs)
    stops = {r["term"].lower() for r in B.table(base, "stop_terms") if r["profile"] == "text"}
    expect = sorted((d["seq"], [t for t in B.tokenize(d["post"]["text"]) if t.lower() not in stops]) for d in docs)
    assert sorted(rows(text.remove_stop_tokens(spark, base))) == expect


def test_trigrams(spark, base):
    docs = B.documents(base)
    expect = []
    for d in docs:
        toks = B.tokenize(d["post"]["text"])
        expect.append((d["seq"], [" ".join(toks[i:i + 3]) for i in range(len(toks) - 2)]))
    assert sorted(rows(text.trigrams(spark, base))) == sorted(expect)
    c = Counter()
    for d in docs:
        toks = B.tokenize(d["post"]["text"])
        w = B.micros(B.window_end(d["arrived_at"], 10))
        for i in range(len(toks) - 2):
            c[(w, " ".join(toks[i:i + 3]))] += 1
    expect_top = sorted((w, r, g, n) for w, r, g, n in B.rank(c, 1, 10))
    assert sorted(rows(text.top_trigrams(spark, base))) == expect_top


def test_hashed_counts_and_tfidf(spark, base):
    docs = B.documents(base)
    counts = {d["seq"]: B.hashed(d["post"]["text"]) for d in docs}
    expect = sorted((s, b, n) for s, c in counts.items() for b, n in c.items())
    got = sorted(rows(text.hashed_term_counts(spark, base)))
    assert got == expect
    for s, c in counts.items():
        assert sum(c.values()) == len(B.tokenize(next(d for d in docs if d["seq"] == s)["post"]["text"]))

    n_docs = len(docs)
    df = Counter(b for c in counts.values() for b in c)
    expect_w = {(s, b): n * B.idf(n_docs, df[b]) for s, c in counts.items() for b, n in c.items()}
    got_w = rows(text.tf_idf_weights(spark, base))
    assert len(got_w) == len(expect_w)
    for s, b, w in got_w:
        assert math.isclose(w, expect_w[(s, b)], rel_tol=1e-9, abs_tol=1e-12)

    by_window = {}
    for d in docs:
        by_window.setdefault(B.micros(B.window_end(d["arrived_at"], 10)), []).append(d["seq"])
    expect_pw = {}
    for w, seqs in by_window.items():
        dfw = Counter(b for s in seqs for b in counts[s])
        for s in seqs:
            for b, n in counts[s].items():
                expect_pw[(w, s, b)] = n * B.idf(len(seqs), dfw[b])
    got_pw = rows(text.tf_idf_per_window(spark, base))
    assert len(got_pw) == len(expect_pw)
    for w, s, b, x in got_pw:
        assert math.isclose(x, expect_pw[(w, s, b)], rel_tol=1e-9, abs_tol=1e-12)


def test_terms_phrases_vocabulary(spark, base):
    docs = B.documents(base)
    stops = {r["term"] for r in B.table(base, "stop_terms") if r["profile"] == "text"}
    expect_terms = {d["seq"]: sorted({t for t in B.terms(d["post"]["text"]) if t not in stops}) for d in docs}
    assert sorted(rows(text.document_terms(spark, base))) == sorted(expect_terms.items())

    expect_ph = []
    for d in docs:
        ts = B.terms(d["post"]["text"])
        ph = set()
        for n in (1, 2, 3):
            ph |= {" ".join(ts[i:i + n]) for i in range(len(ts) - n + 1)}
        expect_ph.append((d["seq"], sorted(ph)))
    assert sorted(rows(text.document_phrases(spark, base))) == sorted(expect_ph)

    vocab = sorted({t for d in docs for t in B.terms(d["post"]["text"])})
    got_v = sorted(rows(text.term_vocabulary(spark, base)), key=lambda r: r[1])
    assert got_v == [(t, i) for i, t in enumerate(vocab)]

    dfreq = Counter(t for ts in expect_terms.values() for t in ts)
    assert sorted(rows(text.term_document_frequency(spark, base))) == sorted(dfreq.items())

    c = Counter()
    for d in docs:
        w = B.micros(B.window_end(d["arrived_at"], 10))
        for t in set(expect_terms[d["seq"]]):
            c[(w, t)] += 1
    assert sorted(rows(text.trending_terms(spark, base))) == sorted(B.rank(c, 1, 10))


def test_entity_name_counts(spark, base):
    import regex

    docs = B.documents(base)
    expect = []
    for r in B.table(base, "entity_names"):
        words = B.WORD_RE.findall(r["name"].lower())
        pat = regex.compile(r"(?<![\p{L}\p{N}_])" + r"[ \t\n\x0b\f\r]+".join(regex.escape(w) for w in words) + r"(?![\p{L}\p{N}_])")
        n = sum(1 for d in docs if pat.search(d["post"]["text"].lower()))
        expect.append((r["name_id"], r["name"], r["kind"], n))
    assert sorted(rows(text.entity_name_counts(spark, base))) == sorted(expect)


def test_unstated_text_jobs_are_consistent(spark, base):
    toks = rows(text.sentence_tokens(spark, base))
    seqs = {d["seq"] for d in B.documents(base)}
    assert {r[0] for r in toks} <= seqs
    per_doc = {}
    for seq, sent, pos, tok in toks:
        per_doc.setdefault((seq, sent), []).append(pos)
    for positions in per_doc.values():
        assert sorted(positions) == list(range(len(positions)))
    ments = rows(text.entity_mentions(spark, base))
    assert all(m >= d >= 1 for _, _, m, d in ments)
