"""Removal of passages that occur more than once in a corpus, exact to the byte.

A passage is a repeat where its suffix, cut at ``length`` bytes, has an equal somewhere
else. In suffix order equal ones stand together, and the smallest position of such a
group is what a longest-previous-factor array points to: the earlier match of all later
copies. One sorted array of all suffixes would hold many times the corpus, so the groups
are found by hashing, and only where they can exist:

1. Every ``length``-byte window picks an anchor, the part of it with the smallest hash.
   Equal windows pick equal anchors, and neighbouring windows mostly share one, so the
   text falls into runs of windows, one per anchor. Runs whose anchor occurs only once
   hold no repeats.
2. Runs whose whole content occurs again repeat as a whole.
3. Only in the others, at the edges of copies, are single windows looked up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm import text_hash as th
from tillstar.llm.bit_filter import build_filter
from tillstar.llm.storage import stage

U64 = np.uint64


class Runs:
    """Runs of windows with a common anchor: their row, first and end start, and two hashes."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, length: int) -> None:
        self.hash, self.length = th.RangeHash(data), length
        spread = 1 << max(0, (length // 3).bit_length() - 1)
        self.part = length - spread + 1
        n = len(data) - length + 1
        self.lo = self.hi = self.row = np.zeros(0, dtype=np.int64)
        self.anchor = self.content = np.zeros(0, dtype=U64)
        if n <= 0:
            return
        m = len(data) - self.part + 1
        least = (self.hash.sums[self.part:] - self.hash.sums[:m]) * self.hash.inverse[:m]
        least *= U64(0x9E3779B97F4A7C15)
        least &= U64(0xFFFFFFFF00000000)
        least |= np.arange(m, dtype=U64)
        step = 1
        while step < spread:
            least = np.minimum(least[:-step], least[step:])
            step *= 2
        inside = np.ones(n, dtype=bool)
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            inside[max(a, b - length + 1):b] = False
        at = (least[:n] & U64(0xFFFFFFFF)).astype(np.int64)
        first = inside.copy()
        first[1:] &= ~inside[:-1] | (at[1:] != at[:-1])
        last = inside.copy()
        last[:-1] &= ~inside[1:] | (at[1:] != at[:-1])
        self.lo, self.hi = np.flatnonzero(first), np.flatnonzero(last) + 1
        place = at[self.lo]
        self.anchor = self.hash(place, place + self.part)
        self.content = th.mix(self.hash(self.lo, self.hi - 1 + length) + (place - self.lo).astype(U64))
        self.row = np.searchsorted(offsets, self.lo, "right") - 1

    def windows(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run, start and hash of every window in the chosen runs."""
        sizes = (self.hi - self.lo)[chosen]
        run = np.repeat(chosen, sizes)
        start = np.arange(len(run)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + self.lo[run]
        return run, start, th.mix(self.hash(start, start + self.length) ^ self.anchor[run])


def _scan(rows: DataFrame, length: int, emit, schema: str) -> DataFrame:
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["row"].to_numpy()
            for first, data, offsets in th.text_chunks(batch["text"]):
                arrays = emit(Runs(data, offsets, length), ids[first:], offsets)
                yield pa.RecordBatch.from_arrays([pa.array(a) for a in arrays], names)
    return rows.select("row", "text").mapInArrow(run, schema)


def repeated_windows(rows: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """(row, lo, hi): ranges of window starts whose window also starts elsewhere.

    With ``keep_first``, without each window's first occurrence by row and position.
    """
    context = rows.sparkSession.sparkContext
    anchors = stage(_scan(rows, length, lambda r, *_: (th.signed(r.anchor),), "anchor long")
                    .groupBy("anchor").count().where("count > 1").select("anchor"))
    may_recur = context.broadcast(build_filter(anchors))

    def run_contents(r: Runs, *_) -> tuple:
        hit = may_recur.value(r.anchor)
        return th.signed(r.anchor[hit]), th.signed(r.content[hit])

    contents = (_scan(rows, length, run_contents, "anchor long, content long").groupBy("anchor", "content")
                .agg((F.count("*") > 1).alias("whole")).join(anchors, "anchor", "left_semi"))
    if keep_first:
        # A window's first occurrence may lie in a run of other content.
        several = contents.groupBy("anchor").count().where("count > 1").select("anchor", F.lit(True).alias("several"))
        contents = contents.join(several, "anchor", "left").select("anchor", "content", (
            F.col("whole") & F.col("several").isNull()).alias("whole"))
    contents = stage(contents)
    whole, split = contents.where("whole").select("content"), contents.where("not whole")
    may_be_whole = context.broadcast(build_filter(whole))
    may_be_split = context.broadcast(build_filter(split.select("content")))
    may_differ = context.broadcast(build_filter(split.select("anchor").distinct()))

    def whole_runs(r: Runs, ids: np.ndarray, offsets: np.ndarray) -> tuple:
        hit = np.flatnonzero(may_be_whole.value(r.content))
        row = r.row[hit]
        return th.signed(r.content[hit]), ids[row], r.lo[hit] - offsets[row], r.hi[hit] - offsets[row]

    def single_windows(r: Runs, *_) -> tuple:
        return (th.signed(r.windows(np.flatnonzero(may_differ.value(r.anchor)))[2]),)

    repeated = stage(_scan(rows, length, single_windows, "group long").groupBy("group").count()
                     .where("count > 1").select("group"))
    may_repeat = context.broadcast(build_filter(repeated))

    def repeated_single_windows(r: Runs, ids: np.ndarray, offsets: np.ndarray) -> tuple:
        run, start, content = r.windows(np.flatnonzero(may_be_split.value(r.content)))
        hit = may_repeat.value(content)
        row = r.row[run[hit]]
        return th.signed(content[hit]), ids[row], start[hit] - offsets[row]

    runs = _scan(rows, length, whole_runs, "group long, row long, lo long, hi long").join(
        whole.withColumnRenamed("content", "group"), "group")
    windows = _scan(rows, length, repeated_single_windows, "group long, row long, lo long")
    windows = windows.join(repeated, "group").withColumn("hi", F.col("lo") + 1)
    found = runs.unionByName(windows)
    if keep_first:
        found = stage(found)
        first = found.groupBy("group").agg(F.min(F.struct("row", "lo")).alias("first"))
        found = found.join(first, "group").where(F.struct("row", "lo") != F.col("first"))
    return found.select("row", "lo", "hi")


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text, ranges in zip(batch["doc_id"].to_pylist(), batch["text"], batch["ranges"]):
                data = (text.as_py() or "").encode()
                kept, at, removed, spans = [], 0, 0, 0
                if ranges.is_valid and len(ranges):
                    pairs = ranges.values.flatten()
                    lo, hi = (p.to_numpy() for p in pairs)
                    order = np.argsort(lo, kind="stable")
                    lo, end = lo[order], np.maximum.accumulate(hi[order] - 1 + length)
                    new = np.flatnonzero(np.concatenate([[True], lo[1:] > end[:-1]]))
                    spans = len(new)
                    for a, b in zip(lo[new].tolist(), end[np.append(new[1:], len(lo)) - 1].tolist()):
                        kept.append(data[at:a])
                        removed, at = removed + b - a, b
                out.append((doc_id, len(data), removed, spans, b"".join(kept) + data[at:]))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out) if out else [()] * 5, kinds)],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
    return run


def remove_repeats(docs: DataFrame, length: int = 200, keep_first: bool = True) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept): every row of ``docs`` without repeats.

    Texts are taken as UTF-8 bytes; a null text is empty. A byte is removed if a string of
    ``length`` bytes that covers it also starts elsewhere, in the same text or another one;
    with ``keep_first`` the first occurrence stays. Matches never cross texts and are
    judged on the input. ``n_spans`` counts the removed stretches, ``kept`` holds the other
    bytes; a cut may fall inside a character.
    """
    rows = stage(docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text"))
    ranges = (repeated_windows(rows, length, keep_first)
              .groupBy("row").agg(F.collect_list(F.struct("lo", "hi")).alias("ranges")))
    return (rows.join(ranges, "row", "left").select("doc_id", "text", "ranges")
            .mapInArrow(_cut(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))
