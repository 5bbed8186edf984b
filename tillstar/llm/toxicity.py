"""Toxic spans and document scores from a linear-chain conditional random field.

Words are tagged clean or toxic. The evidence for a word is its association, or that of
its stem, with toxic documents among the labelled ones; the field adds how toxic words follow each other.
Words without an association all weigh the same, so stretches of them are passed in one
step, by a power of the 2 x 2 step matrix, and forward-backward marginals are exact over
whole texts at the cost of their few suspicious words. The marginals give the offending
offsets, and their sum a document's score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.llm import text_hash as th
from tillstar.llm.storage import release, stage

U64 = np.uint64
MAX_LABELLED = 20_000
MIN_GROUPS = 4
MIN_ASSOCIATION = 1.0
STANDARD_ERRORS = 2.5
STEM_BYTES = 6
STEM = U64(0x632BE59BD9B4E019)
SEPARATORS = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])


@dataclass
class Chains:
    """Suspicious words of many texts: row, word position, association and place in the text's bytes."""

    row: np.ndarray
    position: np.ndarray
    association: np.ndarray
    start: np.ndarray
    end: np.ndarray
    n_words: np.ndarray


@dataclass
class Model:
    features: np.ndarray
    associations: np.ndarray
    field: np.ndarray
    document: np.ndarray


def _features(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every word and of its stem, its first ``STEM_BYTES`` bytes."""
    hashes = th.RangeHash(data, th.LOWER)
    return hashes(start, end), hashes(start, np.minimum(end, start + STEM_BYTES)) ^ STEM


def _suspicious(data: np.ndarray, offsets: np.ndarray, features: np.ndarray, associations: np.ndarray) -> Chains:
    start, end = th.word_spans(data, offsets, SEPARATORS)
    association = np.zeros(len(start))
    for found in _features(data, start, end) if len(features) else ():
        at = np.minimum(np.searchsorted(features, found), len(features) - 1)
        association = np.maximum(association, np.where(features[at] == found, associations[at], 0))
    bounds, hit = np.searchsorted(start, offsets), np.flatnonzero(association)
    row = np.searchsorted(bounds, hit, "right") - 1
    return Chains(row, hit - bounds[row], association[hit], start[hit] - offsets[row], end[hit] - offsets[row], np.diff(bounds))


def _passes(chains: Chains, field: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marginal probability of a toxic tag for each suspicious word, and each text's log partition.

    ``field`` holds the bias of the toxic tag, the weight of the association, and the
    weights of entering and of staying in a toxic stretch.
    """
    bias, weight, enter, stay = field
    step = np.exp(np.array([[0.0, enter], [0.0, stay]]))
    neutral = step * np.exp([0.0, bias])
    values, vectors = np.linalg.eig(neutral)
    order = np.argsort(-values.real)
    values, vectors = values.real[order], vectors.real[:, order]
    inverse = np.linalg.inv(vectors)
    parts = [np.outer(vectors[:, i], inverse[i]) for i in (0, 1)]
    top, ratio = np.log(values[0]), values[1] / values[0]

    def stretch(n: np.ndarray) -> np.ndarray:
        return parts[0] + (ratio ** n)[:, None, None] * parts[1]

    rows, first, count = np.unique(chains.row, return_index=True, return_counts=True)
    log_z = np.log(stretch(chains.n_words)[:, 0].sum(axis=1)) + top * chains.n_words
    marginal = np.zeros(len(chains.row))
    if not len(rows):
        return marginal, log_z
    by_count = np.argsort(-count, kind="stable")
    rows, first, count = rows[by_count], first[by_count], count[by_count]
    emission = np.exp(bias + weight * chains.association)
    gap = chains.position.copy()
    gap[1:] -= np.where(chains.row[1:] == chains.row[:-1], chains.position[:-1] + 1, 0)
    into = stretch(gap) @ step
    into[:, :, 1] *= emission[:, None]
    forward, scale = np.zeros((len(gap), 2)), np.zeros(len(rows))
    state = np.tile([1.0, 0.0], (len(rows), 1))
    for k in range(count[0]):
        n = np.searchsorted(-count, -k, "left")
        at = first[:n] + k
        state = np.einsum("ni,nij->nj", state[:n], into[at])
        total = state.sum(axis=1, keepdims=True)
        state /= total
        scale[:n] += np.log(total[:, 0]) + top * gap[at]
        forward[at] = state
    last = first + count - 1
    rest = chains.n_words[rows] - chains.position[last] - 1
    backward = np.zeros((len(gap), 2))
    backward[last] = stretch(rest).sum(axis=2)
    log_z[rows] = scale + np.log((forward[last] * backward[last]).sum(axis=1)) + top * rest
    for k in range(count[0] - 2, -1, -1):
        at = first[:np.searchsorted(-count, -(k + 1), "left")] + k
        back = np.einsum("nij,nj->ni", into[at + 1], backward[at + 1])
        backward[at] = back / back.sum(axis=1, keepdims=True)
    both = forward * backward
    return both[:, 1] / both.sum(axis=1), log_z


def _likelihood(chains: Chains, tags: np.ndarray) -> Callable[[np.ndarray], float]:
    follows = np.zeros(len(tags), dtype=bool)
    follows[1:] = (chains.row[1:] == chains.row[:-1]) & (chains.position[1:] == chains.position[:-1] + 1) & tags[:-1]
    facts = np.array([tags.sum(), chains.association[tags].sum(), (tags & ~follows).sum(), (tags & follows).sum()])
    return lambda field: (field @ facts - _passes(chains, field)[1].sum()) / len(chains.n_words) - 1e-3 * field @ field


def _climb(value: Callable[[np.ndarray], float], start: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Newton steps with finite differences and halving, for a concave function of few parameters."""
    x, eye, h = start, np.eye(len(start)), 1e-3
    for _ in range(rounds):
        here = value(x)
        up, down = (np.array([value(x + s * h * e) for e in eye]) for s in (1, -1))
        slope, curve = (up - down) / (2 * h), np.diag((up + down - 2 * here) / h ** 2)
        for i in range(len(x)):
            for j in range(i):
                curve[i, j] = curve[j, i] = (value(x + h * (eye[i] + eye[j])) - up[i] - up[j] + here) / h ** 2
        step = np.linalg.solve(curve - 1e-6 * eye, -slope)
        size = 1.0
        while size > 1e-4 and not value(x + size * step) > here:
            size /= 2
        if size <= 1e-4 or np.abs(size * step).max() < 1e-4:
            break
        x = x + size * step
    return x


def _labelled_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words and stems of every text, with the text's label and a hash that near copies mostly share."""
    for batch in batches:
        toxic = batch["toxic"].to_numpy()
        for first, data, offsets in th.text_chunks(batch["text"]):
            start, end = th.word_spans(data, offsets, SEPARATORS)
            bounds, (words, stems) = np.searchsorted(start, offsets), _features(data, start, end)
            shingles, parts = th.shingle_hashes(data, offsets, 5)
            for i in np.flatnonzero(np.diff(parts)):
                own = slice(bounds[i], bounds[i + 1])
                features = np.unique(np.concatenate([words[own], stems[own]]))
                group = th.signed(shingles[parts[i]:parts[i + 1]].min(keepdims=True))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(th.signed(features)), pa.array(np.repeat(group, len(features))),
                     pa.array(np.repeat(toxic[first + i], len(features)))], ["word", "copies", "toxic"])


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit the tagger on at most ``MAX_LABELLED`` labelled documents, chosen by a hash of their id.

    ``docs`` has columns doc_id and text, ``labels`` doc_id and toxic (0 or 1; others and
    nulls are left out; of several labels the highest counts). Copies of a text count once
    for a word's association, which is the log ratio of its rates in toxic and clean texts,
    less ``STANDARD_ERRORS`` of them. Every word of these documents whose association is
    sure enough is kept, so only the sample bounds the size of the model.
    """
    chosen = (labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("long").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED))
    sample = stage(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"))
    words = stage(sample.mapInArrow(_labelled_words, "word long, copies long, toxic long"))
    groups = {r["toxic"]: r["n"] for r in words.groupBy("toxic").agg(F.countDistinct("copies").alias("n")).collect()}
    held = (words.distinct().groupBy("word").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c"))
            .withColumn("association", F.log((F.col("t") + 0.5) / (groups.get(1, 0) + 1))
                        - F.log((F.col("c") + 0.5) / (groups.get(0, 0) + 1))
                        - STANDARD_ERRORS * F.sqrt(1 / (F.col("t") + 0.5) + 1 / (F.col("c") + 0.5)))
            .where((F.col("t") >= MIN_GROUPS) & (F.col("association") >= MIN_ASSOCIATION))
            .select("word", "association").toArrow())
    known = held["word"].to_numpy().view(U64)
    order = np.argsort(known)
    known, associations = known[order], held["association"].to_numpy()[order]

    def chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in th.text_chunks(batch["text"]):
                c = _suspicious(data, offsets, known, associations)
                cuts = pa.array(np.searchsorted(c.row, np.arange(len(offsets))), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch["toxic"].slice(first, len(offsets) - 1), pa.array(c.n_words),
                     pa.ListArray.from_arrays(cuts, pa.array(c.position)),
                     pa.ListArray.from_arrays(cuts, pa.array(c.association))], ["toxic", "n", "at", "association"])
    found = sample.mapInArrow(chains, "toxic long, n long, at array<long>, association array<double>").toArrow().combine_chunks()
    release(words, sample)
    toxic, counts = found["toxic"].to_numpy(), np.array([len(x) for x in found["at"]], dtype=np.int64)
    row = np.repeat(np.arange(len(toxic)), counts)
    at = found["at"].combine_chunks().flatten().to_numpy()
    sample_chains = Chains(row, at, found["association"].combine_chunks().flatten().to_numpy(), at, at, found["n"].to_numpy())
    start = np.array([-4.0, 1.0, -1.0, 0.0])
    field = _climb(_likelihood(sample_chains, toxic[row] == 1), start) if len(row) else start
    amount = _amounts(sample_chains, _passes(sample_chains, field)[0])

    def fit_of_documents(x: np.ndarray) -> float:
        z = x[0] + x[1] * amount
        return float(np.mean(toxic * z - np.logaddexp(0, z))) - 1e-4 * x @ x
    return Model(known, associations, field, _climb(fit_of_documents, np.zeros(2)) if len(toxic) else np.zeros(2))


def _amounts(chains: Chains, marginal: np.ndarray) -> np.ndarray:
    return np.log1p(10 * np.bincount(chains.row, marginal, minlength=len(chains.n_words)))


def score(docs: DataFrame, model: Model, carried: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``carried`` columns of every row of ``docs``, with score, predicted and spans from its whole text.

    ``score`` lies between 0 and 1, ``predicted`` is 1 from 0.5 up. ``spans`` has start and
    end, in characters, of each word that is more likely toxic than not. A null or empty
    text has no suspicious words and gets the score of such texts.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    docs = docs.select(*carried, F.col("text").alias("_text"))
    new = T.StructType.fromDDL("score double, predicted int, spans array<struct<start: long, end: long>>")
    schema = T.StructType([f for f in docs.schema if f.name != "_text"] + new.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        for batch in batches:
            for first, data, offsets in th.text_chunks(batch["_text"]):
                chains = _suspicious(data, offsets, model.features, model.associations)
                marginal, _ = _passes(chains, model.field)
                z = model.document[0] + model.document[1] * _amounts(chains, marginal)
                scores = 1 / (1 + np.exp(-z))
                spans: list[list[dict]] = [[] for _ in scores]
                for i in np.flatnonzero(marginal >= 0.5):
                    row = chains.row[i]
                    text = data[offsets[row]:offsets[row + 1]]
                    before, inside = (int(np.count_nonzero((part & 0xC0) != 0x80)) for part in (
                        text[:chains.start[i]], text[chains.start[i]:chains.end[i]]))
                    spans[row].append({"start": before, "end": before + inside})
                own = batch.slice(first, len(scores)).select(list(carried))
                yield pa.RecordBatch.from_arrays(
                    [*own.columns, pa.array(scores), pa.array((scores >= 0.5).astype(np.int32)), pa.array(spans, spans_type)],
                    [*carried, "score", "predicted", "spans"])
    return docs.mapInArrow(run, schema)
