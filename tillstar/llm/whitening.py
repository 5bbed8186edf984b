"""Whitening of embedding vectors: uncorrelated components of variance one.

Components become whole numbers, so copies of a vector are equal and are grouped first.
Each distinct vector then counts with its number of copies (or once) in a weighted,
centred covariance, is whitened a single time, and is joined back to the rows that hold
it. Only sums over components and the covariance matrix reach Spark's driver; their size
depends on the vectors' length alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.storage import stage

LARGEST_ENTRY = 2 ** 40
# A vector held by more than this share of all rows is joined back by broadcast: there are at most 1,000 such vectors.
HEAVY_SHARE = 0.001
SUM_GROUPS = 64
NO_VARIANCE = 1e-12

OUTPUT = ("vec_id long, n long, deviation decimal(38,0), whitened array<double>, explained array<double>, "
          "identity_error double")


def whole_numbers(vector: Column, scale: int, offset: int) -> Column:
    """floor(scale * c) + offset for every entry c; null if the vector or an entry is null, not finite or too large."""
    entries = vector.cast("array<double>")
    usable = F.forall(entries, lambda c: F.coalesce(F.abs(c) * scale < LARGEST_ENTRY, F.lit(False)))
    return F.when(usable, F.transform(entries, lambda c: F.floor(c * scale).cast("long") + offset))


def _matrix(vectors: pa.Array, dtype: type = np.float64) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1).astype(dtype)


def weighted_sums(table: DataFrame, column: str) -> list:
    """Sum of weight times value for every position of the vectors in ``column``; exact for whole numbers."""
    entries = table.select("weight", F.posexplode(column).alias("position", "value"))
    return [row["total"] for row in entries.groupBy("position").agg(F.sum(F.col("weight") * F.col("value")).alias("total"))
            .orderBy("position").collect()]


def weighted_covariance(table: DataFrame, column: str, mean: np.ndarray, total: int) -> np.ndarray:
    """Covariance of the vectors in ``column`` around ``mean``, with column weight, divided by ``total``."""
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((len(mean), len(mean)))
        for batch in batches:
            if len(batch):
                centred = _matrix(batch[column]) - mean
                products += (centred * batch["weight"].to_numpy()[:, None]).T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(range(len(mean)), pa.int32()), pa.array(list(products))],
                                         ["line", "products"])
    parts = (table.select(column, "weight").mapInArrow(multiply, "line int, products array<double>")
             .withColumn("part", F.spark_partition_id() % SUM_GROUPS))
    zeros = F.array_repeat(F.lit(0.0), len(mean))
    for keys in (["line", "part"], ["line"]):
        added = F.aggregate(F.collect_list("products"), zeros,
                            lambda total, more: F.zip_with(total, more, lambda a, b: a + b))
        parts = parts.groupBy(*keys).agg(added.alias("products"))
    return np.array([row["products"] for row in parts.orderBy("line").collect()]) / total


def squared_deviation(vectors: np.ndarray, sums: list[int], total: int) -> list[int]:
    """Sum over components of (total * x - sum)^2 for every row of whole numbers x, exact at any size."""
    largest = max(int(np.abs(vectors).max(initial=0)) * total, *map(abs, sums))
    spread = max(abs(int(side) * total - s) for sides in (vectors.min(axis=0), vectors.max(axis=0))
                 for side, s in zip(sides, sums))
    exact = np.int64 if max(largest, spread ** 2 * len(sums)) < 2 ** 62 else object
    return ((vectors.astype(exact) * total - np.array(sums, dtype=exact)) ** 2).sum(axis=1).tolist()


def whiten(vectors: DataFrame, components: int = 32, scale: int = 64, offset: int = 1_000_000,
           count_copies: bool = True) -> DataFrame:
    """One row per usable row of ``vectors`` (columns vec_id and embedding; others are ignored).

    An entry c counts as x = floor(scale * c) + offset. Returned are vec_id; n, the summed fit
    weights; deviation, the sum over entries of (n * x - sum)^2; whitened, the vector's place on
    the ``components`` directions of largest variance, over its deviation; explained, their
    shares of all variance; and identity_error, how far the covariance of all whitened vectors
    is from the identity at most.

    With ``count_copies`` every row has weight one in the fit, else every distinct vector.
    Left out are rows whose vector is null or empty, holds a null, a non-finite entry or one
    beyond 2**40 / scale, or has another length than most. Directions without variance have no
    component, so a table of equal vectors gives empty lists; an empty table gives no rows.
    Repeated rows and ids each keep their row.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                          whole_numbers(F.col("embedding"), scale, offset).alias("x")).where(F.size("x") > 0)
    distinct = stage(rows.groupBy("x").agg(F.count("*").alias("copies"))
                     .withColumn("weight", F.col("copies") if count_copies else F.lit(1).cast("long")))
    length = (distinct.groupBy(F.size("x").alias("length")).agg(F.sum("copies").alias("rows"), F.sum("weight").alias("n"))
              .orderBy(F.desc("rows"), F.desc("length")).first())
    if length is None:
        return spark.createDataFrame([], OUTPUT)
    distinct, n = distinct.where(F.size("x") == length["length"]), length["n"]

    sums = weighted_sums(distinct, "x")
    mean = np.array([total / n for total in sums])
    covariance = weighted_covariance(distinct, "x", mean, n)
    variances, directions = np.linalg.eigh(covariance)
    strongest = [i for i in np.argsort(-variances)[:components] if variances[i] > NO_VARIANCE * max(variances.max(), 1)]
    basis = directions[:, strongest] / np.sqrt(variances[strongest])
    explained = (variances[strongest] / max(np.trace(covariance), NO_VARIANCE)).tolist()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = _matrix(batch["x"], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch["x"], batch["copies"], batch["weight"],
                     pa.array(squared_deviation(x, sums, n), pa.decimal128(38)),
                     pa.array(list((x - mean) @ basis), pa.list_(pa.float64()))],
                    ["x", "copies", "weight", "deviation", "whitened"])
    whitened = stage(distinct.mapInArrow(
        project, "x array<long>, copies long, weight long, deviation decimal(38,0), whitened array<double>"))
    error = 0.0
    if strongest:
        centre = np.array(weighted_sums(whitened, "whitened")) / n
        error = float(np.abs(weighted_covariance(whitened, "whitened", centre, n) - np.eye(len(strongest))).max())

    results = whitened.select("x", "deviation", "whitened", (F.col("copies") > HEAVY_SHARE * length["rows"]).alias("heavy"))
    heavy = F.broadcast(results.where("heavy"))
    joined = (rows.join(heavy, "x").unionByName(
        rows.join(heavy.select("x"), "x", "left_anti").join(results.where("not heavy"), "x")))
    return joined.select("vec_id", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                         F.lit(explained).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"))
