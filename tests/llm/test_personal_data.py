"""Exact forms of personal data against plain patterns, and the classifier on made-up spans."""

import random
import re

from tillstar.llm import personal_data

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    def valid(kind, value):
        digits = re.sub("[^0-9]", "", value)
        if kind == "card":
            doubled = sum(int(c) for i, d in enumerate(reversed(digits)) for c in str(int(d) * (1 + i % 2)))
            return 13 <= len(digits) <= 19 and doubled % 10 == 0
        return kind == "email" or (9 <= len(digits) <= 15 if kind == "phone" else all(int(p) <= 255 for p in value.split(".")))
    return [(kind, *m.span()) for kind, pattern in PATTERNS.items() for m in re.finditer(pattern, text) if valid(kind, m[0])]


def test_exact_forms_match_plain_patterns():
    rng = random.Random(1)
    # Made up: pieces that combine to valid and broken personal data.
    pieces = ["a", "b.", "@", ".", "1", "12", "+", "-", " ", "(", "4111111111111111", "256", "0001", ")", "é", "\n"]
    for _ in range(20_000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 25)))
        assert personal_data.exact_spans(text) == plain_spans(text), text


def test_long_texts_take_linear_time():
    for text in ["a" * 300_000, "1" * 300_000, "a@" * 100_000, "+1" * 100_000, "1." * 100_000, "Ab " * 100_000, "ab at " * 50_000]:
        personal_data.loose_spans(text, personal_data.exact_spans(text))


def test_looser_forms_are_judged_by_their_surroundings(spark):
    # Made up: contact data with cue words, and numbers that name something else.
    rng = random.Random(2)
    texts = [None, "", "nothing here", "Anna " * 2000]
    personal, other = [], []
    for i in range(120):
        local = f"{rng.randint(100, 999)} {rng.randint(100, 999)} {rng.randint(1000, 9999)}"
        texts.append(f"Please call phone {local} or +1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)} today.")
        personal.append(len(texts) - 1)
        texts.append(f"See order id={rng.randint(100, 999)}-{rng.randint(100, 999)}-{rng.randint(1000, 9999)}/x for details.")
        other.append(len(texts) - 1)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(4, texts[4], "x")], "doc_id long, text string, spans string")
    found = personal_data.find_personal_data(docs).collect()
    assert len(found) == len(texts) + 1
    spans = {r["doc_id"]: r["spans"] for r in found}
    for i, text in enumerate(texts):
        assert [(s["kind"], s["start"], s["end"]) for s in spans[i] if s["exact"]] == plain_spans(text or "")
    assert spans[0] == spans[1] == spans[2] == []
    assert sum(len(spans[i]) == 2 for i in personal) > 0.95 * len(personal)
    assert sum(len(spans[i]) == 0 for i in other) > 0.95 * len(other)


def test_reliabilities_are_recovered():
    rng = random.Random(4)
    rates = [(0.9, 0.1), (0.8, 0.3), (0.7, 0.2), (0.95, 0.4), (0.85, 0.15)]
    counts, truth = {}, {}
    for _ in range(40_000):
        is_personal = rng.random() < 0.4
        votes = "".join("0" if rng.random() < 0.2 else "+" if rng.random() < rate[not is_personal] else "-" for rate in rates)
        counts[votes] = counts.get(votes, 0) + 1
        truth[votes] = truth.get(votes, 0) + is_personal
    probabilities, says_yes = personal_data.estimate_reliabilities([("phone", v, n) for v, n in counts.items()])
    for i, rate in enumerate(rates):
        assert abs(says_yes[0][i] - rate[0]) < 0.05 and abs(says_yes[1][i] - rate[1]) < 0.05
    right = sum(truth[v] if probabilities["phone", v] >= 0.5 else n - truth[v] for v, n in counts.items())
    assert right > 0.88 * sum(counts.values())


def test_an_empty_table(spark):
    assert personal_data.find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
