"""Phrases whose words occur together more often than chance.

Phrases are counted size by size; a longer one is only counted where its shorter parts
are frequent. The frequent counts are then read as sorted streams: in prefix order a
phrase lies next to its first words, in suffix order next to its last ones. Merge joins of
these streams give, in one step each, the counts left and right of every cut and tell
which phrases mostly occur inside a longer one.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.bit_filter import BitFilter, build_filter
from tillstar.llm.storage import release, stage

NO_LANGUAGE = "und"
BLOCK_BYTES = 2 << 20
ROWS_AT_ONCE = 200
BREAK = b"."
# Lower-cases A to Z and turns every character that ends a piece into BREAK.
NORMALISED = bytes(BREAK[0] if c in b".,;:!?\n\v\f\r" else ord(chr(c).lower()) if c < 128 else c for c in range(256))

# Exact for counts below 10**15.
CUTS = """array_min(transform(lefts, (l, i) -> struct(
    (cast(1000000 as decimal(7,0)) * cast(n as decimal(15,0)) * cast(n as decimal(15,0)))
        div (cast(l as decimal(19,0)) * cast(rights[i] as decimal(19,0))) as score,
    i as cut, l, rights[i] as r)))"""


def phrase_counts(texts: list[bytes], size: int, is_frequent: Callable[[pa.Array], np.ndarray]) -> tuple[pa.Array, np.ndarray]:
    """Distinct phrases of ``size`` words in ``texts`` and their occurrences, overlaps included.

    ``is_frequent`` tells which shorter phrases are worth extending; others end there.
    """
    breaks = b" " + BREAK + b" "
    words = breaks.join([*texts, b""]).translate(NORMALISED).replace(BREAK, breaks).split()
    encoded = pa.array(words, pa.binary()).dictionary_encode()
    codes, words = encoded.indices.to_numpy(), encoded.dictionary.cast(pa.string())
    at, keys = np.arange(len(codes)), codes.astype(np.int64)
    at = at[codes != (pc.index(words, BREAK.decode()).as_py() if len(words) else -1)]
    keys = keys[at]
    for length in range(1, size + 1):
        _, first, ids, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
        starts = at[first]
        phrases = pc.binary_join_element_wise(*(words.take(pa.array(codes[starts + i])) for i in range(length)), " ")
        if length == size:
            return phrases, counts
        extended = np.full(len(codes) + 1, -1)
        extended[at] = np.where(is_frequent(phrases)[ids], ids, -1) if len(ids) else ids
        at = np.flatnonzero((extended[:-1] >= 0) & (extended[1:] >= 0))
        keys = extended[at] * len(counts) + extended[at + 1]
    raise ValueError("size must be 1 or more")


def count_phrases(docs: DataFrame, size: int, frequent: DataFrame | None) -> DataFrame:
    """(lang, phrase, n) of all phrases of ``size`` words whose shorter parts may be in ``frequent``."""
    known = docs.sparkSession.sparkContext.broadcast(
        build_filter(frequent.select(F.xxhash64("lang", "phrase").alias("hash"))) if frequent is not None else None)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            for lang, texts in block.items():
                phrases, counts = phrase_counts(texts, size, _membership(known.value, lang))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(phrases), pa.string()), phrases, pa.array(counts, pa.int64())],
                    ["lang", "phrase", "n"])
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"),
                        F.coalesce("text", F.lit("")).alias("text"))
    return (texts.mapInArrow(count, "lang string, phrase string, n long")
            .groupBy("lang", "phrase").agg(F.sum("n").alias("n")))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, list[bytes]]]:
    """Texts by language, about ``BLOCK_BYTES`` at a time."""
    block, held = defaultdict(list), 0
    for batch in batches:
        for first in range(0, len(batch), ROWS_AT_ONCE):
            rows = batch.slice(first, ROWS_AT_ONCE)
            for lang, text in zip(rows["lang"].to_pylist(), rows["text"].cast(pa.binary()).to_pylist()):
                block[lang].append(text)
                held += len(text)
                if held >= BLOCK_BYTES:
                    yield block
                    block, held = defaultdict(list), 0
    yield block


def _membership(known: BitFilter, lang: str) -> Callable[[pa.Array], np.ndarray]:
    """Tests phrases by the hash that Spark's xxhash64 gives to a language and a phrase."""
    seed = xxhash.xxh64_intdigest(lang.encode(), 42)

    def test(phrases: pa.Array) -> np.ndarray:
        return known(np.array([xxhash.xxh64_intdigest(p, seed) for p in phrases.cast(pa.binary()).to_pylist()], np.uint64))
    return test


def with_neighbours(phrases: DataFrame, shorter: DataFrame, size: int) -> DataFrame:
    """``phrases`` of ``size`` words with the counts of their parts, from the phrases one word shorter.

    lefts[i] counts the first i + 1 words and rights[i] the rest. The two joins run over
    streams sorted by first and by last words.
    """
    def part(name: str) -> DataFrame:
        return shorter.hint("merge").select("lang", F.col("phrase").alias(name), F.col("n").alias(f"{name}_n"),
                                            F.col("lefts" if name == "prefix" else "rights").alias(f"{name}_counts"))
    return (phrases.withColumns({"prefix": F.substring_index("phrase", " ", size - 1),
                                 "suffix": F.substring_index("phrase", " ", 1 - size)})
            .join(part("prefix"), ["lang", "prefix"]).join(part("suffix"), ["lang", "suffix"])
            .select("lang", "phrase", "n", "prefix", "prefix_n", "suffix", "suffix_n",
                    F.concat("prefix_counts", F.array("prefix_n")).alias("lefts"),
                    F.concat(F.array("suffix_n"), "suffix_counts").alias("rights")))


def mine_phrases(docs: DataFrame, max_words: int = 3, min_count: int = 10, covered_percent: int = 50,
                 best: int = 2000) -> DataFrame:
    """The ``best`` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    ``docs`` has columns text and lang (null counts as ``und``); others are ignored. Texts are
    lower-cased (A to Z) and end a piece at ``.,;:!?`` and line breaks; phrases of 2 to
    ``max_words`` words lie within a piece. a is the phrase's count, n that of all words of its
    language. Of the ways to cut the phrase in two parts, counted l and r, the one with the
    lowest score 1000000 * a * a / (l * r) counts, rounded down. Left out are phrases with
    a < ``min_count`` and those of which a longer phrase covers ``covered_percent`` or more.
    Null and empty texts have no words; repeated rows count again.
    """
    words = stage(count_phrases(docs, 1, None))
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    none = F.array().cast("array<long>")
    levels = [words.where(F.col("n") >= min_count).select("lang", "phrase", "n", none.alias("lefts"), none.alias("rights"))]
    frequent = levels[0].select("lang", "phrase")
    covered = []
    for size in range(2, max_words + 1):
        counted = stage(count_phrases(docs, size, frequent).where(F.col("n") >= min_count))
        level = stage(with_neighbours(counted, levels[-1], size))
        release(counted)
        if size > 2:
            covered += [level.where(100 * F.col("n") >= covered_percent * F.col(f"{part}_n"))
                        .select("lang", F.col(part).alias("phrase")) for part in ("prefix", "suffix")]
        levels.append(level.select(*levels[0].columns))
        frequent = frequent.union(level.select("lang", "phrase"))
    candidates = reduce(DataFrame.union, levels[1:])
    if covered:
        candidates = candidates.join(reduce(DataFrame.union, covered), ["lang", "phrase"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("c.score"), F.desc("n"), "phrase"))
    return (candidates.withColumn("c", F.expr(CUTS))
            .withColumn("rank", rank).where(F.col("rank") <= best).join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("n").alias("a"), "c.l", "c.r",
                    F.col("total").alias("n"), "c.score"))
