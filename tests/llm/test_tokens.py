import json
import os

import pytest
from tokenizers import Tokenizer

from tagpulse.llm import tokens


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def check(docs, path):
    library = Tokenizer.from_file(path)
    want = sorted(
        ((r.doc_id, len((r.text or "").encode()), len(library.encode(r.text or "", add_special_tokens=False))) for r in docs.collect()),
        key=repr,
    )
    rows = tokens.count_tokens(docs, path).collect()
    assert sorted(((r.doc_id, r.n_bytes, r.n_tokens) for r in rows), key=repr) == want
    assert all(r.over_limit == (r.n_tokens > 512) for r in rows)


def test_counts_equal_the_library(spark, sf01, path):
    check(spark.read.parquet(f"{sf01}/documents.parquet").limit(300), path)


def test_odd_texts(spark, odd_docs, no_docs, path):
    check(odd_docs, path)
    assert tokens.count_tokens(no_docs, path).collect() == []
    made = ["a<|endoftext|> b", "<|endoftext|", "՘x ꟎1", "it's 'S  \n\n x ", "\x00\x1c\x85　a", "🎉🎉 ½²x", " "]
    check(spark.createDataFrame([(i, t) for i, t in enumerate(made)] + [(None, "x")], "doc_id long, text string"), path)


def test_long_texts_and_a_full_cache(monkeypatch, path):
    monkeypatch.setattr(tokens, "LONG", 500)
    monkeypatch.setattr(tokens, "CACHE_SIZE", 50)
    with open(path, encoding="utf-8") as f:
        counter = tokens.TokenCounter(f.read(), {" a": 1})
    texts = [" ".join(f"w{i * k}" for i in range(300)) for k in (1, 7)] + ["a a"]
    assert counter.counts(texts) == counter.encoded(texts)


def test_other_ways_to_split_are_refused(path):
    with open(path, encoding="utf-8") as f:
        definition = json.load(f)
    definition["pre_tokenizer"] = {"type": "Sequence", "pretokenizers": [{"type": "Digits", "individual_digits": True}, {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": False, "use_regex": True}]}
    with pytest.raises(ValueError, match="splits texts in another way"):
        tokens.TokenCounter(json.dumps(definition), {})
