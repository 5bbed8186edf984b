"""Benchmark items inside documents, found by size-partitioned MinHash.

An item is far smaller than a document, so their plain similarity says little. Items
are partitioned by size into bands [2**k, 2**(k+1)) of word shingles, and for each band
every document is covered by overlapping windows of a fitting size. An item that lies
in a document then resembles one of its windows closely enough for some of
``N_HASHES`` minima to agree. Candidates are verified by exact containment of the
item's shingles in the whole document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm import text_hash as th
from tillstar.llm.bit_filter import build_filter
from tillstar.llm.jaccard_join import word_shingle_set
from tillstar.llm.storage import release, stage

U64 = np.uint64
N_HASHES = 32
MULTIPLIERS = th.mix(np.arange(1, N_HASHES + 1, dtype=U64)) | U64(1)


def _tag(band: int, j: int) -> np.uint64:
    return th.mix(np.array([band * N_HASHES + j + 1], dtype=U64))[0]


def _bands(n_shingles: np.ndarray) -> np.ndarray:
    return np.floor(np.log2(np.maximum(n_shingles, 1))).astype(np.int64)


def item_keys(items: DataFrame, width: int) -> DataFrame:
    """(item_id, band, key): the minima of every item with at least one word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in th.text_chunks(batch["text"]):
                hashes, bounds = th.shingle_hashes(data, offsets, width)
                rows = np.flatnonzero(np.diff(bounds))
                if not len(rows):
                    continue
                bands = _bands(np.diff(bounds)[rows])
                keys = [np.minimum.reduceat(hashes * a, bounds[rows]) for a in MULTIPLIERS]
                tags = np.array([[_tag(b, j) for b in range(bands.max() + 1)] for j in range(N_HASHES)])
                keys = th.mix(np.stack(keys) ^ tags[:, bands])
                ids = batch["item_id"].cast(pa.int64()).take(pa.array(np.tile(rows + first, N_HASHES)))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(np.tile(bands, N_HASHES)), pa.array(th.signed(keys.ravel()))],
                    ["item_id", "band", "key"])
    return items.select("item_id", "text").mapInArrow(run, "item_id long, band long, key long")


def window_keys(hashes: np.ndarray, bounds: np.ndarray, bands: list[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Minima of every window of every row, band by band, each with its row.

    A band's windows are three blocks of 2**band shingles long and start at every block,
    so a passage shorter than two blocks lies inside one of them.
    """
    sizes = np.diff(bounds)
    block = 1 << min(bands)
    n_blocks = -(-sizes // block)
    row = np.repeat(np.arange(len(sizes)), n_blocks)
    firsts = np.concatenate([[0], np.cumsum(n_blocks)])[:-1]
    within = np.arange(len(row)) - firsts[row]
    start = bounds[row] + within * block
    if not len(start):
        return
    for j, a in enumerate(MULTIPLIERS):
        fine = np.minimum.reduceat(hashes * a, start)
        for band in bands:
            coarse = np.flatnonzero(within % (1 << (band - min(bands))) == 0)
            least, of = np.minimum.reduceat(fine, coarse), row[coarse]
            window = least.copy()
            for ahead in (1, 2):
                same = of[ahead:] == of[:-ahead]
                window[:-ahead][same] = np.minimum(window[:-ahead][same], least[ahead:][same])
            yield th.mix(window ^ _tag(band, j)), of


def _contained(width: int, share: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, shingles = None, set()
        for batch in batches:
            out = []
            for i, row in enumerate(batch["row"].to_pylist()):
                if row != last:
                    last, shingles = row, word_shingle_set(batch["text"][i].as_py(), width)
                wanted = word_shingle_set(batch["item_text"][i].as_py(), width)
                out.append(len(wanted & shingles) / len(wanted))
            found = pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["item_id"], pa.array(out, pa.float64())], ["doc_id", "item_id", "containment"])
            yield found.filter(pa.array([x >= share for x in out], pa.bool_()))
    return run


def contained_items(docs: DataFrame, items: DataFrame, width: int = 5, share: float = 0.8) -> DataFrame:
    """(doc_id, item_id, containment) where a document holds ``share`` or more of an item's shingles.

    ``docs`` has columns doc_id and text, ``items`` item_id and text; others are ignored.
    Null and blank texts hold and are nothing. An item shorter than ``width`` words is
    only found in documents that consist of the same words. Repeated rows are reported
    as often as they occur in ``docs``.
    """
    context = docs.sparkSession.sparkContext
    items = items.where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    keys = stage(item_keys(items, width))
    bands = sorted(r["band"] for r in keys.select("band").distinct().collect())
    wanted = context.broadcast(build_filter(keys.select("key").distinct()))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in th.text_chunks(batch["text"]):
                hit_keys, hit_rows = [np.zeros(0, U64)], [np.zeros(0, np.int64)]
                for key, row in window_keys(*th.shingle_hashes(data, offsets, width), bands) if bands else ():
                    hit = np.flatnonzero(wanted.value(key))
                    hit_keys.append(key[hit])
                    hit_rows.append(row[hit])
                key, row = np.concatenate(hit_keys), np.concatenate(hit_rows)
                order = np.argsort(row, kind="stable")
                rows, starts = np.unique(row[order], return_index=True)
                found = pa.ListArray.from_arrays(pa.array(np.append(starts, len(row)), pa.int32()),
                                                 pa.array(th.signed(key[order])))
                part = batch.select(["doc_id", "text"]).take(pa.array(rows + first))
                yield pa.RecordBatch.from_arrays([part["doc_id"].cast(pa.int64()), part["text"].cast(pa.string()), found],
                                                 ["doc_id", "text", "keys"])

    hits = stage(docs.select("doc_id", "text").mapInArrow(search, "doc_id long, text string, keys array<long>")
                 .withColumn("row", F.monotonically_increasing_id()))
    pairs = (hits.select("row", F.explode(F.array_distinct("keys")).alias("key")).join(keys, "key")
             .select("row", "item_id").distinct())
    candidates = (pairs.join(hits.select("row", "doc_id", "text"), "row")
                  .join(items.select("item_id", F.col("text").alias("item_text")), "item_id"))
    found = stage(candidates.select("row", "doc_id", "text", "item_id", "item_text")
                  .mapInArrow(_contained(width, share), "doc_id long, item_id long, containment double"))
    release(keys, hits)
    return found
