import time

from tagpulse.llm.lines import remove_repeated_lines


def brute(docs):
    """Row by row: the first place of each three-line window stays."""
    first, out = {}, []
    order = sorted({(i if i is not None else 1 << 63, t) for i, t in docs if t is not None})
    gone = {}
    for key in order:
        lines = key[1].split("\n")
        gone[key] = set()
        for at in range(len(lines) - 2):
            w = tuple(lines[at : at + 3])
            if any(w) and first.setdefault(w, (key, at)) != (key, at):
                gone[key] |= {at, at + 1, at + 2}
    for i, t in docs:
        cut = gone.get((i if i is not None else 1 << 63, t), set())
        out.append((i, t if not cut else "\n".join(x for n, x in enumerate(t.split("\n")) if n not in cut), len(cut)))
    return sorted(out, key=repr)


def test_matches_brute_force(spark, sf01):
    made = [
        (1, "a\nb\nc\nd"), (2, "x\na\nb\nc\nd\ny"), (3, "a\nb"), (4, "\n\n\n\n"), (5, "\n\n\n\n"), (6, "r\nr\nr\nr\nr"),
        (7, None), (8, ""), (None, "b\nc\nd"), (1, "a\nb\nc\nd"), (9, "a\nb\nc"),
    ]
    given = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()]
    for docs in (made, given):
        got = remove_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"))
        assert sorted(((r.doc_id, r.text, r.n_removed) for r in got.collect()), key=repr) == brute(docs)


def test_odd_rows(odd_docs, no_docs):
    got = remove_repeated_lines(odd_docs.withColumnRenamed("size", "id"))
    assert got.columns == ["doc_id", "text", "lang", "source", "id", "n_lines", "n_removed"]
    assert sorted(map(repr, got.select(odd_docs.columns[:4]).collect())) == sorted(map(repr, odd_docs.select(odd_docs.columns[:4]).collect()))
    assert remove_repeated_lines(no_docs).collect() == []


def test_time_follows_the_length_of_a_text(spark):
    docs = spark.createDataFrame([(1, "\n".join(f"line {i % 50}" for i in range(200_000)))], "doc_id long, text string")
    begun = time.monotonic()
    row = remove_repeated_lines(docs).first()
    assert row.n_removed == 200_000 - 50 and row.text.count("\n") == 49
    assert time.monotonic() - begun < 60  # searching the removed lines for each line takes many minutes
