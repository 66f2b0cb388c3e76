"""Format conversations with any chat template and find out which characters to train on.

A template is a function from a list of turns to one text; nothing else is
known about it.  It is called with one turn, then with two, and so on.  What a
call adds to the output of the call before is the new turn's span.  The place
of the turn's text in it shows when the text is replaced by a single mark.
Templates that change what they have written before, as those do that drop the
reasoning of earlier answers, are found out by the same comparison.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Turns = list[dict[str, str]]
Template = Callable[[Turns], str]

#: Stands for a turn's text while its place is looked for; a private-use character that no template writes.
MARK = "\ue000"
SPANS = "array<struct<turn:int,role:string,start:int,end:int,text_start:int,text_end:int,trained:boolean>>"


def escape(text: str) -> str:
    """``text`` with one more backslash in everything that looks like a mark of :func:`marked_turns`."""
    return re.sub(r"<(\\*(?:/?s|n)>)", r"<\\\1", text)


def unescaped(text: Column) -> Column:
    """The inverse of :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*(?:/?s|n)>)", "<$1")


def marked_turns(turns: Turns) -> str:
    """A template that writes each turn as ``<s>role``, a line end, the text and ``</s>``; line ends in roles become ``<n>``."""
    return "".join(f"<s>{escape(t['role']).replace('\n', '<n>')}\n{escape(t['text'])}</s>" for t in turns)


def render(turns: Turns, template: Template, trained: Sequence[str]) -> tuple[str, list[tuple], int | None]:
    """The formatted text, its spans, and the first turn that made the template change earlier output.

    A span reaches from the first character that its turn has changed to the
    last that it has added.  Spans whose output a later turn changes are dropped.
    """
    text, spans, rewritten = "", [], None
    for k, turn in enumerate(turns):
        now = template(turns[: k + 1])
        start = len(text)
        if not now.startswith(text):
            start = len(commonprefix([text, now]))
            spans = [s for s in spans if s[3] <= start]
            rewritten = k if rewritten is None else rewritten
        marked = template([*turns[:k], turn | {"text": MARK}])
        at = marked.rfind(MARK, start)
        if at < 0:  # the template leaves this text out, or keeps it for a later turn
            spans.append((k, turn["role"], start, len(now), None, None, False))
        else:
            spans.append((k, turn["role"], start, len(now), at, len(now) - (len(marked) - at - 1), turn["role"] in trained))
        text = now
    return text, spans, rewritten


def format_conversations(turns: DataFrame, template: Template = marked_turns, trained: Sequence[str] = ("assistant",)) -> DataFrame:
    """One formatted text per conversation, with the place of every turn.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Returns ``conv_id``, ``formatted``, ``spans`` and ``rewritten_at``.
    Places count characters from 0, ends exclusive.  A span's text is trained on
    if its role is one of ``trained``.  ``rewritten_at`` is the first turn,
    counted from 0, at which the template changed what it had written for
    earlier ones, else null; texts so changed have no span and aren't trained on.

    Turns are sorted by number, null first, then by role and text; repeated
    rows count each time.  Null roles and texts are empty, and rows with a null
    ``conv_id`` form one conversation.  A conversation is rendered whole, as
    templates ask for it: memory follows the longest one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [render(list(map(dict, x)), template, trained) for x in batch.column("turns").to_pylist()]
            text, spans, rewritten = zip(*out, strict=True) if out else [()] * 3
            names = ("turn", "role", "start", "end", "text_start", "text_end", "trained")
            kinds = [pa.int32(), pa.string(), pa.int32(), pa.int32(), pa.int32(), pa.int32(), pa.bool_()]
            places = pa.array([[dict(zip(names, s, strict=True)) for s in x] for x in spans], pa.list_(pa.struct(list(zip(names, kinds, strict=True)))))
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array(text, pa.string()), places, pa.array(rewritten, pa.int32())],
                names=["conv_id", "formatted", "spans", "rewritten_at"],
            )

    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(row)).alias("turns"))
    only_texts = F.transform("turns", lambda t: F.struct(t.role.alias("role"), t.text.alias("text")))
    kind = turns.schema["conv_id"].dataType.simpleString()
    return whole.select("conv_id", only_texts.alias("turns")).mapInArrow(
        run, f"conv_id {kind}, formatted string, spans {SPANS}, rewritten_at int"
    )


def _digest(text: Column) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def formatted_digests(turns: DataFrame) -> DataFrame:
    """Format conversations with :func:`marked_turns` and read turns and trained texts back from the output.

    Returns per conversation the number of turns, the digest of their roles and
    texts, length and digest of all text that is trained on, and the length of
    the formatted text.
    """
    turn = r"(?s)<s>([^\n]*)\n(.*?)</s>"
    roles, texts = (F.regexp_extract_all("formatted", F.lit(turn), F.lit(i)) for i in (1, 2))
    lines = F.zip_with("roles", "texts", lambda r, t: F.concat(unescaped(F.replace(r, F.lit("<n>"), F.lit("\n"))), F.lit("\n"), unescaped(t), F.lit("\n")))
    trained = F.transform(
        F.filter("spans", lambda s: s.trained),
        lambda s: unescaped(F.substring(F.col("formatted"), s.text_start + 1, s.text_end - s.text_start)),
    )
    found = format_conversations(turns).select("*", roles.alias("roles"), texts.alias("texts"), F.array_join(trained, "").alias("loss"))
    return found.select(
        "conv_id",
        F.size("roles").cast("long").alias("n_turns"),
        _digest(F.array_join(lines, "")).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        _digest(F.col("loss")).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
