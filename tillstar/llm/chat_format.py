"""Conversations as training text whose turns can be read back exactly.

A turn is written ``### role: text</turn>`` and a line end. A text that holds one of
these marks gets its control characters escaped with a backslash, so no text can pose as
a turn. Others are written as they are; the result is parsed again, and a turn that does
not come back the same is escaped too.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "### ", "</turn>\n"
_TURN = re.compile(r"### ((?:\\.|[^\\:])*): (.*?)(?<!\\)((?:\\\\)*)</turn>\n", re.S)
_MARK = re.compile(r"###|(?<!\\)</turn>")
_CONTROL = re.compile(r"[\\<#:]")
_ESCAPED = re.compile(r"\\([\\<#:])")

Turn = tuple[str, str]


def parse(formatted: str) -> list[tuple[str, str, int, int]]:
    """(role, text, start, end) of every turn; start and end delimit the text as written."""
    turns, at = [], 0
    while at < len(formatted):
        match = _TURN.match(formatted, at)
        if match is None:
            raise ValueError(f"no turn at character {at}")
        start, end = match.start(2), match.end(3)
        turns.append((unescape(match[1]), unescape(formatted[start:end]), start, end))
        at = match.end()
    return turns


def escape(text: str) -> str:
    return _CONTROL.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def _comes_back(role: str, text: str, source: Turn) -> bool:
    if _MARK.search(role) or _MARK.search(text):
        return False
    try:
        return [t[:2] for t in parse(f"{OPEN}{role}: {text}{CLOSE}")] == [source]
    except ValueError:
        return False


def render(turns: list[Turn]) -> str:
    """The conversation as one text from which :func:`parse` recovers ``turns``.

    A turn ends at the first unescaped end mark, so turns that come back one by one also
    come back together.
    """
    parts = []
    for role, text in turns:
        written = next(pair for pair in ((role, text), (role, escape(text)), (escape(role), escape(text)))
                       if _comes_back(*pair, (role, text)))
        parts.append(f"{OPEN}{written[0]}: {written[1]}{CLOSE}")
    return "".join(parts)


def format_conversations(conversations: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """(conv_id, formatted, loss_spans): one training text per conversation.

    ``conversations`` has one row per turn (conv_id, turn, role, text). Turns are ordered
    by turn, then role and text; nulls come first. A null role or text counts as empty,
    repeated rows stay. ``loss_spans`` has the start and end, in characters, of each text
    whose role is ``learn_from``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = [], []
            for turns in batch["turns"]:
                source = [(t["role"], t["text"]) for t in turns.as_py()]
                text = render(source)
                read = parse(text)
                if [t[:2] for t in read] != source:
                    raise ValueError("a conversation does not come back from its formatted text")
                texts.append(text)
                spans.append([{"start": a, "end": b} for role, _, a, b in read if role == learn_from])
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], pa.array(texts, pa.string()), pa.array(spans, kind)],
                ["conv_id", "formatted", "loss_spans"])
    turn = F.struct(F.col("turn").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    grouped = (conversations.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("t"))
               .groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns")))
    return grouped.mapInArrow(run, "conv_id long, formatted string, loss_spans array<struct<start: long, end: long>>")


def read_back(formatted: DataFrame, summarize: Callable[[list[Turn], list[str], str], dict], schema: str) -> DataFrame:
    """Apply ``summarize`` to (turns, texts under the loss mask, formatted text) of every row.

    The turns and texts are recovered from the formatted text alone. ``schema`` describes
    the columns that ``summarize`` returns; conv_id is put before them.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv, text, spans in zip(*(batch[c].to_pylist() for c in ("conv_id", "formatted", "loss_spans"))):
                learned = [unescape(text[s["start"]:s["end"]]) for s in spans]
                rows.append({"conv_id": conv} | summarize([t[:2] for t in parse(text)], learned, text))
            if rows:
                yield pa.RecordBatch.from_pylist(rows)
    return formatted.mapInArrow(run, f"conv_id long, {schema}")
