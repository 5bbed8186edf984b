"""Secrets in texts, told from widely copied examples by how many owners share them.

Three kinds of secrets are found by their form alone: assignments to a password-like
name (``assign``), access key ids (``access``) and long hexadecimal strings (``hex``).
Other long tokens that mix digits with upper and lower case may be credentials or
harmless identifiers. For each of them the corpus is asked how many sources (owners) hold
it: a value kept by few owners looks live and is reported as ``live``, however many of
their documents repeat it; one that many owners share is an example. The same count marks
the first three kinds, which are always reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.storage import stage

ASSIGN = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
PATTERNS = {"assign": ASSIGN, "access": "AKIA[A-Z0-9]{16,}", "hex": "[0-9a-f]{24,}",
            "live": r"(?<![A-Za-z0-9+/_=-])(?=[a-z+/_=-]*[A-Z0-9])[A-Za-z0-9+/_=-]{24,}"}
KINDS = ("assign", "access", "hex")


def pieces(text: Column, kind: str) -> Column:
    """A kind's leftmost matches in order: each value, and how many characters lie between it and the one before."""
    pattern = PATTERNS[kind]
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    found = F.arrays_zip(gaps.alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    return F.when(text.rlike(pattern), F.filter(found, lambda p: p["value"].isNotNull())).otherwise(
        F.array().cast("array<struct<gap: int, value: string>>"))


def _placed(scanned: DataFrame) -> DataFrame:
    """(row, owner, kind, value, start, end, covered) of every secret, in characters, end exclusive.

    ``covered`` marks values of kind ``live`` that overlap a secret of another kind.
    """
    found = (scanned.select("row", "owner", F.explode("kinds").alias("k"))
             .select("row", "owner", "k.kind", F.posexplode("k.found").alias("at", "piece"))
             .repartition("row").select("row", "owner", "kind", "at", "piece.gap", "piece.value"))
    so_far = Window.partitionBy("row", "kind").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    value, kind = F.col("value"), F.col("kind")
    secrets = (found.withColumn("end", F.sum(F.col("gap") + F.length("value")).over(so_far).cast("int"))
               .withColumn("start", F.col("end") - F.length("value"))
               .where((kind != "assign") | (F.length(F.regexp_extract(value, ASSIGN, 2)) >= 6))
               .where((kind != "live") | (value.rlike("[0-9]") & value.rlike("[A-Z]") & value.rlike("[a-z]"))))
    is_live = kind == "live"
    begun = (Window.partitionBy("row").orderBy(F.when(is_live, F.col("end")).otherwise(F.col("start")))
             .rangeBetween(Window.unboundedPreceding, -1))
    reach = F.max(F.when(~is_live, F.col("end"))).over(begun)
    return secrets.withColumn("covered", is_live & F.coalesce(reach > F.col("start"), F.lit(False)))


def find_secrets(docs: DataFrame, live_owners: int = 2) -> DataFrame:
    """(doc_id, spans): one row per row of ``docs`` with all its secrets in order.

    ``docs`` has columns doc_id, text and source; others are ignored. A span has start,
    end, kind, n_docs and n_owners (how many documents and sources hold the value) and
    ``is_example``: held by more than ``live_owners`` sources. Tokens of kind ``live`` are
    only returned if they are no example and overlap no other span. A null text has no secrets; a null source is one owner.
    """
    text = F.coalesce("text", F.lit(""))
    kinds = F.array(*(F.struct(F.lit(kind).alias("kind"), pieces(text, kind).alias("found")) for kind in PATTERNS))
    scanned = stage(docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                                F.coalesce(F.col("source").cast("string"), F.lit("")).alias("owner"), kinds.alias("kinds")))
    value = F.when(F.col("kind") == "assign", F.regexp_extract("value", ASSIGN, 2)).otherwise(F.col("value"))
    candidates = stage(_placed(scanned).select("row", "owner", "start", "end", "kind", "covered", F.sha2(value, 256).alias("secret")))
    counts = (candidates.groupBy("secret", "owner", "row").agg(F.lit(1).alias("one"))
              .groupBy("secret", "owner").agg(F.count("*").alias("n"))
              .groupBy("secret").agg(F.sum("n").alias("n_docs"), F.count("*").alias("n_owners")))
    judged = (candidates.join(counts, "secret")
              .withColumn("is_example", F.col("n_owners") > live_owners)
              .where("kind <> 'live' or not (is_example or covered)")
              .groupBy("row").agg(F.sort_array(F.collect_list(F.struct(
                  "start", F.expr("array_position(array('assign', 'access', 'hex', 'live'), kind)").alias("order"),
                  "end", "kind", "n_docs", "n_owners", "is_example"))).alias("spans")))
    return (scanned.select("row", "doc_id").join(judged, "row", "left")
            .select("doc_id", F.coalesce("spans", F.expr(
                "cast(array() as array<struct<start: int, order: bigint, end: int, kind: string, n_docs: bigint, "
                "n_owners: bigint, is_example: boolean>>)")).alias("spans")))
