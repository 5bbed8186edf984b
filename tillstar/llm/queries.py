"""The operators applied to the tables of a folder."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm import (chat_format, collocations, decontaminate, jaccard_join, line_dedup, personal_data, secret_scan,
                          source_mixing, substring_dedup, token_counts, toxicity, vector_search, whitening)

TOKENIZER_MODEL = "piece_bpe_32k.model"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that resemble an earlier one."""
    return line_dedup.deduplicate_lines(_table(spark, folder, "documents")).select("doc_id", "n_lines", "n_removed", "text")


def secrets_by_document(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, places and spread of the secrets in every document."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(test) -> Column:
        return F.size(F.filter("spans", test)).cast("long")

    def of_kind(kind: str) -> Column:
        return count(lambda s: s["kind"] == kind)
    found = secret_scan.find_secrets(_table(spark, folder, "documents"))
    return found.select(
        "doc_id", *(of_kind(kind).alias(f"n_{kind}") for kind in secret_scan.KINDS),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "live")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"), count(lambda s: s["is_example"]).alias("n_examples"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 200-byte passages that occur more than once."""
    found = substring_dedup.remove_repeats(_table(spark, folder, "documents"), keep_first=False)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Digests of every conversation as read back from its formatted text."""
    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    def summary(turns: list[chat_format.Turn], learned: list[str], formatted: str) -> dict:
        loss = "".join(learned)
        return {"n_turns": len(turns), "turns_sha256": sha256("".join(f"{role}\n{text}\n" for role, text in turns)),
                "loss_chars": len(loss), "loss_sha256": sha256(loss), "formatted_chars": len(formatted)}
    return chat_format.read_back(
        chat_format.format_conversations(conversations), summary,
        "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share four fifths of their word shingles."""
    return jaccard_join.similar_documents(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all vectors."""
    vectors = _table(spark, folder, "embeddings")
    return vector_search.top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document under a tagger fitted on four fifths of the labels."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit(docs, labels.where(~held_out))
    return toxicity.score(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted", "spans")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in a mixture weighted by the square root of each source's size."""
    return source_mixing.mix_sources(_table(spark, folder, "documents")).select(
        "doc_id", "source", "source_block", "slot", "on_target")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents contain."""
    return decontaminate.contained_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every document; ``tokenizers`` is the folder of the tokenizer's model file."""
    model = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER_MODEL)
    return token_counts.token_counts(_table(spark, folder, "documents"), token_counts.load_pieces(model))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's first 32 whitened components, one row each."""
    whitened = whitening.whiten(_table(spark, folder, "embeddings"))
    return whitened.select(
        "vec_id", "n", F.col("deviation").cast("long").alias("deviation"), "identity_error",
        F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "c")).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "c.whitened", "c.explained", "identity_error")


def collocated_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's phrases whose words belong together most."""
    return collocations.mine_phrases(_table(spark, folder, "documents"))


def personal_data_by_document(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["exact"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}")
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))
    return found.select("doc_id", *map(count, personal_data.EXACT_KINDS),
                        F.sha2(listed(F.filter("spans", lambda s: s["exact"])), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
