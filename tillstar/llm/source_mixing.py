"""Interleaving of sources to target weights by proportionate-fair scheduling.

Every source's documents are cut into blocks of about equal text. With weight w, the
source's i-th block is released at time i / w and due at (i + 1) / w; taking the released
block with the earliest deadline at every step keeps each source within one block of
its target share after any number of blocks.

Releases and deadlines follow from the weights themselves, so no source drifts from its
target however long the corpus is. Each place depends on those before it: the driver finds
them in turn, one for every block, and writes them to a table piece by piece.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.llm.storage import stage

PIECE = 1_000_000
BUCKETS = 1024


def schedule(weights: Sequence[float], blocks: Sequence[int]) -> Iterator[tuple[int, int, bool]]:
    """(source, turn, on_target) of every slot: earliest deadline first among the released blocks.

    Sources are numbered as in ``weights``; ``blocks`` says how many each has. ``on_target``
    ends when a source that has run out would be next. From then on time leaps to the next
    release whenever no block is left to take.
    """
    total = sum(weights)
    parts = [max(1, round(w / total * 2**60)) for w in weights]
    whole = sum(parts)
    waiting = [(0, s, 0) for s in range(len(parts))]
    released: list[tuple[int, int, int]] = []
    now, on_target = 0, True
    while waiting or released:
        if not released:
            now = max(now, waiting[0][0])
        while waiting and waiting[0][0] <= now:
            _, source, turn = heapq.heappop(waiting)
            heapq.heappush(released, (-(-(turn + 1) * whole // parts[source]), source, turn))
        _, source, turn = heapq.heappop(released)
        if turn == blocks[source]:
            on_target = False
            continue
        yield source, turn, on_target
        heapq.heappush(waiting, ((turn + 1) * whole // parts[source], source, turn + 1))
        now += 1


def _places(spark: SparkSession, sources: pa.Array, weights: Sequence[float], blocks: Sequence[int]) -> DataFrame:
    """The schedule as a staged table (_source, source_block, slot, on_target)."""
    slots, pieces, first = schedule(weights, blocks), [], 0
    row = np.dtype([("source", np.int64), ("turn", np.int64), ("on_target", np.bool_)])
    while len(piece := np.fromiter(islice(slots, PIECE), row)):
        pieces.append(stage(spark.createDataFrame(pa.table({
            "_source": sources.take(pa.array(piece["source"])), "source_block": pa.array(piece["turn"]),
            "slot": pa.array(np.arange(first, first + len(piece))), "on_target": pa.array(piece["on_target"])}))))
        first += len(piece)
    return reduce(DataFrame.union, pieces)


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, power: float = 0.5,
                block_chars: int = 20_000) -> DataFrame:
    """All rows of ``docs`` with their place in the mixture: source_block, slot and on_target.

    ``docs`` has columns doc_id, text and source. Reading by ``slot``, then doc_id, gives
    each source its weight to within one block as long as ``on_target`` holds, that is
    until the first source runs out; the rest follows in the same pattern, and no row is
    dropped. ``weights`` maps sources to target weights; each source it leaves out gets
    the smallest of them. Without it a source weighs its amount of text to the given power.
    A null source is a source; null and empty texts count as one character. Columns named
    like the new ones are replaced.
    """
    new = ("source_block", "slot", "on_target")
    docs = docs.drop(*new)
    keyed = docs.select(
        F.struct(*docs.columns).alias("document"), "doc_id",
        F.greatest(F.coalesce(F.length("text"), F.lit(1)), F.lit(1)).cast("long").alias("_size"),
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("-")).alias("_source"),
        F.xxhash64("doc_id", "text").alias("_order"))
    keyed = keyed.withColumn("_bucket", F.pmod("_order", F.lit(BUCKETS)))

    sums = stage(keyed.groupBy("_source", "_bucket").agg(F.sum("_size").alias("_sum")))
    sources = sums.groupBy("_source").agg(F.sum("_sum").alias("size")).orderBy("_source").toArrow()
    if not len(sources):
        return docs.withColumns({"source_block": F.lit(0).cast("long"), "slot": F.lit(0).cast("long"),
                                 "on_target": F.lit(True)})
    names, amounts = sources["_source"].combine_chunks(), sources["size"].to_pylist()
    if weights is None:
        wanted = [size ** power for size in amounts]
    else:
        least = min(weights.values())
        wanted = [weights.get(s[1:] if s != "-" else None, least) for s in names.to_pylist()]
    places = _places(docs.sparkSession, names, wanted, [-(-size // block_chars) for size in amounts])

    earlier = Window.partitionBy("_source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("_source", "_bucket", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    within = (Window.partitionBy("_source", "_bucket").orderBy("_order", "doc_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    start = F.col("_before") + F.coalesce(F.sum("_size").over(within), F.lit(0))
    return (keyed.join(offsets, ["_source", "_bucket"])
            .withColumn("source_block", F.floor(start / block_chars))
            .join(places, ["_source", "source_block"])
            .select("document.*", *new))
