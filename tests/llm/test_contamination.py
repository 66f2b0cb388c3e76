import re

from tagpulse.llm import contamination
from tagpulse.llm.contamination import find_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute(docs, items):
    runs = {}
    for item, text in items:
        w = WORD.findall((text or "").translate(LOWER))
        n = min(10, len(w))
        for a in range(len(w) - n + 1 if n else 0):
            runs.setdefault(tuple(w[a : a + n]), set()).add(str(item) if item is not None else "")
    lengths = {len(r) for r in runs}
    out = []
    for doc, text in docs:
        w = WORD.findall((text or "").translate(LOWER))
        hit, found = set(), set()
        for n in lengths:
            for a in range(len(w) - n + 1):
                if (r := tuple(w[a : a + n])) in runs:
                    found |= runs[r]
                    hit |= set(range(a, a + n))
        out.append((doc, len(w), len(hit), sorted(found)))
    return sorted(out, key=repr)


def got(docs, items):
    return sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in find_contamination(docs, items).collect()), key=repr)


def test_matches_brute_force(spark, sf01, odd):
    for folder in (sf01, odd):
        docs, items = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
        want = brute([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()])
        assert any(w[2] for w in want)
        assert got(docs, items) == want


def test_odd_rows(spark, odd_docs, no_docs, monkeypatch):
    made = [(1, "Alpha-BETA gamma"), (2, None), (3, " , "), (None, "é ü"), (1, "delta"), (4, "word " * 12), (5, "nowhere seen")]
    items = spark.createDataFrame(made, "item_id long, text string").withColumnRenamed("other", "found")
    docs = odd_docs.withColumnRenamed("size", "phrase")
    want = brute([(r.doc_id, r.text) for r in docs.collect()], made)
    assert got(docs, items) == want
    assert find_contamination(no_docs, items).collect() == []
    assert {r.n_hit for r in find_contamination(docs, items.limit(0)).collect()} == {0}
    monkeypatch.setattr(contamination, "MAX_TERMS", 2)
    assert got(docs, items) == want


def test_near_phrases(spark):
    item = "one two three four five six seven eight nine ten"
    docs = [(1, item), (2, item.replace("five", "5")), (3, item.replace("three", "three and then")), (4, "ten nine one")]
    rows = find_contamination(
        spark.createDataFrame([*docs, (5, "one two three and then five")], "doc_id long, text string"),
        spark.createDataFrame([(7, item)], "item_id long, text string"),
    ).collect()
    assert {r.doc_id for r in rows if r["items"]} == {1}
    assert 3 in {r.doc_id for r in rows if r.near_items} and 4 not in {r.doc_id for r in rows if r.near_items}
