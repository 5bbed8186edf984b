"""Token counts under a unigram tokenizer, without building the tokens.

An Aho-Corasick automaton enumerates every vocabulary piece inside a stretch of text;
dynamic programming over character positions carries only the best score and the number
of pieces on the best path. Ties keep the path found first, with piece starts taken in
ascending order, as unigram tokenizers do. A character that no piece covers costs the
lowest score less ten and counts one token per UTF-8 byte (byte fallback).

No piece reaches across the start of a word or a line end, so the best path of a text
is the best paths of its words, and each word's count is remembered.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
REMEMBERED_WORDS = 1 << 19


def load_pieces(model_path: str) -> list[tuple[str, float]]:
    """Text pieces and scores of a SentencePiece model file on the driver."""
    model = SentencePieceProcessor(model_file=model_path)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.vocab_size())
            if not (model.is_byte(i) or model.is_unknown(i) or model.is_control(i) or model.is_unused(i))]


class PieceCounter:
    """Counts the pieces of a text's best segmentation."""

    def __init__(self, pieces: list[tuple[str, float]], lowest: float | None = None) -> None:
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min([s for _, s in pieces] if lowest is None else [lowest]) - UNKNOWN_PENALTY
        crossing = any("\n" in p or re.search(f"[^{SPACE}]{SPACE}", p) for p, _ in pieces)
        self.units = re.compile(r"(?s).+" if crossing else f"\n|{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+")
        self.remembered: dict[str, int] = {}

    def _best_path(self, text: str) -> int:
        n = len(text)
        scores, counts = [0.0] + [-math.inf] * n, [0] * (n + 1)

        def unknown_character(end: int) -> None:
            score = scores[end - 1] + self.unknown
            if score > scores[end]:
                scores[end], counts[end] = score, counts[end - 1] + len(text[end - 1].encode())

        final = 0
        for last, (length, score) in self.automaton.iter(text):  # by end, longest piece first
            while final < last:
                final += 1
                unknown_character(final)
            start = last + 1 - length
            score += scores[start]
            if score > scores[last + 1]:
                scores[last + 1], counts[last + 1] = score, counts[start] + 1
            if length == 1:
                final = last + 1
        for end in range(final + 1, n + 1):
            unknown_character(end)
        return counts[n]

    def __call__(self, text: str | None) -> int:
        """Tokens of ``text``, whose spaces are marked and which gets one in front; 0 if null or empty."""
        if not text:
            return 0
        total, known = 0, self.remembered
        for unit in self.units.findall(SPACE + text.replace(" ", SPACE)):
            count = known.get(unit)
            if count is None:
                count = self._best_path(unit)
                if len(known) >= REMEMBERED_WORDS:
                    known.clear()
                if len(unit) <= 64:
                    known[unit] = count
            total += count
        return total


@lru_cache(maxsize=2)
def _counter(pieces: tuple[tuple[str, float], ...]) -> PieceCounter:
    return PieceCounter(list(pieces))


def token_counts(docs: DataFrame, pieces: list[tuple[str, float]]) -> DataFrame:
    """(doc_id, n_tokens) of every row of ``docs``, over its whole text."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(tuple(pieces))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(vocabulary.value)
        for batch in batches:
            counts = pa.array([count(text.as_py()) for text in batch["text"]], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), counts], ["doc_id", "n_tokens"])
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long")
