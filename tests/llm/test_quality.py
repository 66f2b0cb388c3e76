import re
from collections import Counter

from tagpulse.llm.quality import fit_quality, rate_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute(doc_id, text):
    words = WORD.findall(text or "")
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(runs)
    repeated = {i + k for i, r in enumerate(runs) if times[r] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed)


def rated(rows):
    return sorted(((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in rows), key=repr)


def test_statistics_and_held_out_verdicts(spark, sf1):
    docs, labels = (spark.read.parquet(f"{sf1}/{t}.parquet") for t in ("documents", "labels"))
    model = fit_quality(docs, labels.where("doc_id % 3 != 1"))
    rows = rate_quality(docs, model).collect()
    texts = docs.select("doc_id", "text").collect()
    assert rated(rows) == sorted((brute(*r) for r in texts), key=repr)
    judged = {r.doc_id: r.kept for r in rows if not r.base_failed}
    held = [r for r in labels.where("doc_id % 3 = 1 and quality is not null").collect() if r.doc_id in judged]
    assert len(held) > 500
    assert sum(judged[r.doc_id] == (r.quality == 1) for r in held) / len(held) > 0.98
    good = [r for r in held if r.quality == 1]
    assert sum(judged[r.doc_id] for r in good) / len(good) > 0.99


def test_odd_rows(odd_docs, no_docs, spark):
    labels = spark.createDataFrame([(1, 1), (2, 0), (99, 1), (4, None)], "doc_id long, quality int")
    for own in (labels, labels.limit(0)):
        rows = rate_quality(odd_docs, fit_quality(odd_docs, own)).collect()
        assert rated(rows) == sorted((brute(r.doc_id, r.text) for r in odd_docs.collect()), key=repr)
        assert all(0 <= r.score <= 1 for r in rows)
    assert rate_quality(no_docs, fit_quality(no_docs, labels)).collect() == []
