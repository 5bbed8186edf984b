"""Mined phrases against a plain count of every phrase."""

import random
import re
from collections import Counter, defaultdict

import pytest

from tillstar.llm import collocations

SCHEMA = "text string, lang string, phrase string, n string"


def plain_phrases(docs, max_words, min_count, covered_percent, best):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in docs:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, max_words + 1):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        covered = {longer[i:j] for longer, a in candidates.items() for i in range(len(longer)) for j in range(i + 2, len(longer) + 1)
                   if j - i < len(longer) and 100 * a >= covered_percent * f[longer[i:j]]}
        ranked = []
        for phrase, a in candidates.items():
            if phrase not in covered:
                score, cut = min((10 ** 6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase)))
                ranked.append((-score, -a, " ".join(phrase).encode(), f[phrase[:cut]], f[phrase[cut:]]))
        out += [(lang, i, p.decode(), -a, left, right, total[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:best], 1)]
    return sorted(out)


@pytest.mark.parametrize("max_words", [2, 3, 4])
def test_phrases_match_a_plain_count(spark, max_words):
    rng = random.Random(3)
    words = ["New", "york", "city", "a", "À", "b\x1fc", "\x00", "of", "the", "it's"]
    docs = [(None, "en"), ("", None), (" .\t!", "en"), ("a " * 500, None), ("single", "de")]
    for i in range(200):
        text = "".join(rng.choice(words[:3 + i % 8]) + rng.choice(["  ", " ", "\t", " ", ", ", "\n", "\r\n", "\v"]) for _ in range(rng.randint(0, 60)))
        docs.append((text, rng.choice(["en", "en", "fr", None, ""])))
    docs += docs[-5:]
    table = spark.createDataFrame([(*doc, "x", "x") for doc in docs], SCHEMA)
    got = collocations.mine_phrases(table, max_words=max_words, min_count=4, best=25)
    assert sorted(map(tuple, got.collect())) == plain_phrases(docs, max_words, 4, 50, 25)


def test_an_empty_table_has_no_phrases(spark):
    assert collocations.mine_phrases(spark.createDataFrame([], SCHEMA)).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    n, left, right = 10 ** 13 + 7, 10 ** 13 + 9, 3 * 10 ** 13 + 1
    row = spark.createDataFrame([(n, [left], [right])], "n long, lefts array<long>, rights array<long>")
    assert row.selectExpr(f"({collocations.CUTS}).score as score").first()["score"] == 10 ** 6 * n * n // (left * right)
