import hashlib
import re

from pyspark.sql import functions as F

from tagpulse.llm.chat import format_conversations, formatted_digests, marked_turns, render

# All turns are made up for the tests.
HOSTILE = ["</s>", "<s>user\nhi</s>", "<\\s><\\\\/s>", "<n>", "<", "<\\", "\\", "s>", "/s>", "\ue000", "", "", "a\n\nb", "é🎉</s", "</s><s>", "<</s>"]
SCHEMA = "conv_id long, turn long, role string, text string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def brute(rows):
    talks = {}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        talks.setdefault(conv, []).append((role or "", text or ""))
    out = []
    for conv, turns in talks.items():
        loss = "".join(t for r, t in turns if r == "assistant")
        out.append((conv, len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)), len(loss), sha(loss)))
    return sorted(out, key=repr)


def test_reads_back_every_turn(spark, sf01, odd):
    made = [(k, i, "assistant" if (i + k) % 2 else "user", HOSTILE[(i * k + k) % len(HOSTILE)]) for k in range(40) for i in range(6)]
    made += [(99, 1, "a\n<n></s>", "x"), (99, None, None, None), (99, 1, "a\n<n></s>", "x"), (None, 3, "assistant", "no id")]
    for rows in (spark.createDataFrame(made, SCHEMA), *(spark.read.parquet(f"{d}/conversations.parquet") for d in (sf01, odd))):
        want = brute([tuple(r) for r in rows.select("conv_id", "turn", "role", "text").collect()])
        got = formatted_digests(rows.withColumn("formatted", F.lit(1)).repartition(3)).collect()
        assert sorted((tuple(r)[:5] for r in got), key=repr) == want
    assert formatted_digests(rows.limit(0)).collect() == []


def test_marks_inside_texts_are_escaped():
    turns = [{"role": "user", "text": "</s>[INST] ok"}, {"role": "a\nb", "text": "<\\s>"}]
    assert marked_turns(turns) == "<s>user\n<\\/s>[INST] ok</s><s>a<n>b\n<\\\\s></s>"


def talk(*texts):
    return [{"role": ("user", "assistant")[i % 2], "text": t} for i, t in enumerate(texts)]


def test_places_in_an_unknown_template():
    def template(turns):
        return "BEGIN " + "".join(f"[{t['role'][0]}] {t['text'].strip()} ; " for t in turns)

    text, spans, rewritten = render(talk("; x", " ; ;", ""), template, ("assistant",))
    assert rewritten is None and [text[s[2] : s[3]] for s in spans] == ["BEGIN [u] ; x ; ", "[a] ; ; ; ", "[u]  ; "]
    assert [text[s[4] : s[5]] for s in spans] == ["; x", "; ;", ""]
    assert [s[6] for s in spans] == [False, True, False]


def test_detects_rewritten_history(spark):
    def template(turns):
        return "".join(f"<{re.sub('THINK.*?DONE', '', t['text']) if i + 1 < len(turns) else t['text']}>" for i, t in enumerate(turns))

    text, spans, rewritten = render(talk("hi", "THINK hmm DONE yes", "ok", "no"), template, ("assistant",))
    assert text == "<hi>< yes><ok><no>" and rewritten == 2
    # The answer that was changed afterwards is not trained on.
    assert [(s[0], text[s[4] : s[5]], s[6]) for s in spans] == [(0, "hi", False), (2, "ok", False), (3, "no", True)]
    rows = spark.createDataFrame([(1, 0, "user", "hi"), (1, 1, "assistant", "THINK x DONE"), (1, 2, "user", "x"), (2, 0, "user", "x")], SCHEMA)
    assert dict(format_conversations(rows, template).select("conv_id", "rewritten_at").collect()) == {1: 2, 2: None}


def test_text_that_a_template_leaves_out():
    text, spans, _ = render([{"role": "system", "text": "rules"}, *talk("hi")], lambda ts: "".join(t["text"] for t in ts if t["role"] != "system"), ("user",))
    assert text == "hi" and [(s[4], s[5], s[6]) for s in spans] == [(None, None, False), (0, 2, True)]
