"""Personal data in texts, found by rules and by a classifier that rules of thumb train.

Exact forms of e-mail addresses, IP addresses, card and phone numbers are always
reported. Beyond them, looser forms and names are candidates: a number next to another, an
address written with "at", a first name before a capitalised word. No labelled spans are
needed to judge them. Several labelers, each looking at the form, at a check digit, at
short lists of known values, at the words before or at the characters around, vote yes, no
or not at all. Expectation-maximisation over the counts of all vote patterns estimates how
reliable each labeler is, and its verdicts train a classifier of the span, its votes and
the words around it, which decides about every candidate.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.storage import stage

EXACT_KINDS = ("email", "ip", "card", "phone")
KINDS = (*EXACT_KINDS, "name")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
EXACT = {"ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
         "card": re.compile(r"[0-9](?:[ -]?[0-9])+"),
         "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]")}

# First names that are common in English, German, French and Spanish.
FIRST_NAMES = frozenset("""alexander alice andrea andreas anna antonio barbara camille carlos carmen caroline catherine
charlotte christian christine claudia daniel david elena elizabeth emily emma francisco hannah isabel jacques james
javier jennifer jessica johannes john jonathan joseph julia laura linda lucas manuel margaret maria martin mary matthew
michael nicolas patricia pedro philippe pierre rafael richard robert sarah sebastian sophie stefan susan teresa thomas
william wolfgang""".split())
TITLES = frozenset("mr mrs ms dr prof herr frau señor señora don doña monsieur madame mme".split())
DOMAIN_ENDS = frozenset("com org net edu gov info io eu uk us de at ch fr be es mx ar".split())
CARD_ISSUERS = re.compile(r"4|5[1-5]|2[2-7]|3[47]|6011|65|35")
# Country calling codes of one and two digits, and the first two digits of those of three.
CALLING_CODES = re.compile(r"\+(?:[17]|2[01234-79]|3[0-9]|4[0-9]|5[0-9]|6[0-9]|8[0-8]|9[0-9])")
CUES = {"email": "mail email contact kontakt correo contacto courriel write",
        "ip": "ip address adresse server host client",
        "card": "card visa mastercard karte kreditkarte tarjeta carte",
        "phone": "phone tel telephone call mobile fax telefon handy teléfono móvil téléphone portable",
        "name": "name dear contact by von de señor liebe lieber cher chère estimado estimada"}
CUES = {kind: frozenset(words.split()) for kind, words in CUES.items()}
OTHER_NUMBERS = frozenset("id order version isbn page nr no serial token hash bestellung pedido commande seite".split())

LOOSE = {"email": re.compile(r"(?<![\w.-])[\w.+-]{2,64}(?: ?(?:\[at\]|\(at\)) ?[A-Za-z0-9-]{2,63}(?: ?(?:\[dot\]|\(dot\)|\.) ?[A-Za-z]{2,12}){1,4}"
                             r"| at [A-Za-z0-9-]{2,63}(?: dot [A-Za-z]{2,12}){1,4})\b"),
         "ip": re.compile(r"(?<![\w:])(?:[0-9a-f]{1,4}:){7}[0-9a-f]{1,4}(?![\w:])"),
         "card": re.compile(r"(?<![0-9.-])(?:[0-9]{13,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{1,7})(?![0-9])"),
         "phone": re.compile(r"(?<![\w+.])(?:\+?[0-9]{1,3}[ .-]?)?\(?[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-][0-9]{3,4}(?![\w.-]?[0-9])"),
         "name": re.compile(r"\b[^\W\d_a-zß-ÿ][^\W\d_]{2,19} [^\W\d_a-zß-ÿ][^\W\d_]{1,29}\b")}

LABELERS = ("form", "check", "gazetteer", "context", "surroundings")
TRAINING_SPANS = 20_000
WEIGHTS = 1 << 14
CANDIDATE = "struct<kind: string, start: int, end: int, exact: boolean, votes: string, features: array<int>>"
SPANS = "array<struct<kind: string, start: int, end: int, exact: boolean, confidence: double>>"


def passes_check_digit(digits: str) -> bool:
    """Luhn's test of card numbers."""
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2]) % 10 == -sum(sum(divmod(2 * v, 10)) for v in values[1::2]) % 10


def _digits(text: str) -> str:
    return "".join(re.findall("[0-9]", text))


def has_valid_digits(kind: str, value: str) -> bool:
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in value.split("."))
    digits = _digits(value)
    return 13 <= len(digits) <= 19 and passes_check_digit(digits) if kind == "card" else 9 <= len(digits) <= 15


def exact_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the exact forms: leftmost matches that don't overlap within their kind."""
    spans, last = [], 0
    for match in DOMAIN.finditer(text) if "@" in text else ():
        start = match.start()
        while start > last and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < match.start():
            last = match.end()
            spans.append(("email", start, last))
    for kind, pattern in EXACT.items():
        spans += [(kind, *m.span()) for m in pattern.finditer(text) if has_valid_digits(kind, m[0])]
    return spans


def loose_spans(text: str, exact: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """(kind, start, end) of further candidates that overlap no exact form."""
    taken = sorted((start, end) for _, start, end in exact)
    starts = [start for start, _ in taken]
    reach = np.maximum.accumulate([end for _, end in taken]) if taken else ()
    found = []
    for kind, pattern in LOOSE.items():
        if kind == "email" and "at" not in text:
            continue
        for match in pattern.finditer(text):
            start, end = match.span()
            before = int(np.searchsorted(starts, end))
            if before and reach[before - 1] > start:
                continue
            first = match[0].lower().split(" ")[0]
            if kind != "name" or first in FIRST_NAMES or first in TITLES:
                found.append((kind, start, end))
    return found


def describe(text: str, kind: str, start: int, end: int, exact: bool) -> tuple[str, list[str]]:
    """The labelers' votes about a span (+, - or 0 each) and the features of its classifier."""
    value, before, after = text[start:end], text[max(0, start - 48):start].lower(), text[end:end + 24].lower()
    words = re.findall(r"[^\W\d_]+", before)[-3:]
    following = re.findall(r"[^\W\d_]+", after)[:1]
    known = {"email": lambda: re.split(r"\W+", value.lower())[-1] in DOMAIN_ENDS,
             "ip": lambda: not re.match(r"(?:0|127|255)\.", value),
             "card": lambda: CARD_ISSUERS.match(value) is not None,
             "phone": lambda: CALLING_CODES.match(value) is not None if value[0] == "+" else None,
             "name": lambda: value.split(" ")[0].lower() in FIRST_NAMES}[kind]()
    check = has_valid_digits(kind, value) if kind in ("card", "phone") or kind == "ip" and exact else None
    cue = True if CUES[kind].intersection(words) else False if OTHER_NUMBERS.intersection(words) else None
    around = text[max(0, start - 1):start] + text[end:end + 1]
    alone = not re.search(r"[\w=/#+-]", around)
    votes = "".join("0" if vote is None else "+" if vote else "-" for vote in (True if exact else None, check, known, cue, alone))
    shape = re.sub("[^\\W\\d_]+", "a", re.sub("[0-9]", "9", value))[:24]
    return votes, [kind, f"{kind} {shape}", *(f"{kind} {name} {vote}" for name, vote in zip(LABELERS, votes)),
                   *(f"{kind} after {w}" for w in words[-1:]), *(f"{kind} before {w}" for w in following)]


def _candidates(texts: list[str]) -> list[list[dict]]:
    out = []
    for text in texts:
        exact = exact_spans(text)
        spans = [(*span, True) for span in exact] + [(*span, False) for span in loose_spans(text, exact)]
        rows = []
        for kind, start, end, is_exact in spans:
            votes, features = describe(text, kind, start, end, is_exact)
            rows.append({"kind": kind, "start": start, "end": end, "exact": is_exact, "votes": votes,
                         "features": sorted({crc32(f.encode()) % WEIGHTS for f in features})})
        out.append(rows)
    return out


def estimate_reliabilities(patterns: list[tuple[str, str, int]], rounds: int = 60) -> tuple[dict, np.ndarray]:
    """Probability of being personal data for every (kind, votes), by expectation-maximisation.

    ``patterns`` holds (kind, votes, count). Returns also how often each labeler votes yes on
    personal data and on other spans. Labelers start as mostly right, which a few imagined
    votes keep up, so that the two classes can't change places.
    """
    votes = np.array([[{"+": 1, "-": -1, "0": 0}[v] for v in pattern] for _, pattern, _ in patterns])
    counts = np.array([count for *_, count in patterns], float)
    kinds = np.array([KINDS.index(kind) for kind, *_ in patterns])
    says_yes = np.tile([[0.9], [0.3]], (1, votes.shape[1]))
    share = np.full(len(KINDS), 0.5)
    for _ in range(rounds):
        scores = [np.log(p) + (votes > 0) @ np.log(yes) + (votes < 0) @ np.log(1 - yes)
                  for p, yes in zip((share[kinds], 1 - share[kinds]), says_yes)]
        personal = 1 / (1 + np.exp(np.clip(scores[1] - scores[0], -500, 500)))
        for i, (weight, imagined) in enumerate(((personal * counts, (9, 1)), ((1 - personal) * counts, (3, 7)))):
            yes, no = weight @ (votes > 0) + imagined[0], weight @ (votes < 0) + imagined[1]
            says_yes[i] = yes / (yes + no)
        share = ((np.bincount(kinds, personal * counts, len(KINDS)) + 1) / (np.bincount(kinds, counts, len(KINDS)) + 2))
    return {(kind, pattern): float(p) for (kind, pattern, _), p in zip(patterns, personal)}, says_yes


def train(features: list[list[int]], targets: np.ndarray, rounds: int = 300, rate: float = 0.5, decay: float = 1e-4) -> np.ndarray:
    """Weights of a logistic regression on sets of features, for targets between 0 and 1."""
    sizes = np.array([len(f) for f in features])
    flat, rows = np.concatenate([np.array(f, np.int64) for f in features]), np.repeat(np.arange(len(features)), sizes)
    seen = np.bincount(flat, minlength=WEIGHTS) + 1.0
    weights = np.zeros(WEIGHTS)
    for _ in range(rounds):
        predicted = 1 / (1 + np.exp(-np.bincount(rows, weights[flat], len(features))))
        weights += rate * (np.bincount(flat, (targets - predicted)[rows], WEIGHTS) / seen - decay * weights)
    return weights


def _judged(weights: np.ndarray, threshold: float, candidates: list[dict]) -> list[dict]:
    """Exact forms and accepted candidates by kind and start; of overlapping ones the surer stays."""
    scored = [{**c, "confidence": float(1 / (1 + np.exp(-weights[c["features"]].sum())))} for c in candidates]
    kept = [c for c in scored if c["exact"]]
    ends = 0
    best: list[dict] = []
    for c in sorted((c for c in scored if not c["exact"] and c["confidence"] >= threshold), key=lambda c: (c["start"], -c["end"])):
        if c["start"] >= ends:
            best.append(c)
        elif c["confidence"] > best[-1]["confidence"]:
            best[-1] = c
        ends = best[-1]["end"]
    return [{key: c[key] for key in ("kind", "start", "end", "exact", "confidence")}
            for c in sorted(kept + best, key=lambda c: (KINDS.index(c["kind"]), c["start"]))]


def find_personal_data(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """(doc_id, spans): one row per row of ``docs`` with its personal data.

    ``docs`` has columns doc_id and text; others are ignored. Spans are ordered by kind
    (email, ip, card, phone, name) and start; they have start and end in characters, end
    exclusive, ``exact`` for the exact forms and the classifier's ``confidence``. Exact forms
    are always kept; other candidates overlap none of them and reach ``threshold``. Null and
    empty texts have no spans; repeated rows are judged alike.

    Reliabilities are estimated from the votes on all candidates; the classifier is trained on
    at most ``TRAINING_SPANS`` of them, those with the smallest hash.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("exact", pa.bool_()),
                          ("votes", pa.string()), ("features", pa.list_(pa.int32()))])
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(_candidates(batch["text"].to_pylist()), pa.list_(kind))],
                                             ["doc_id", "candidates"])
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    scanned = stage(texts.mapInArrow(scan, f"doc_id long, candidates array<{CANDIDATE}>"))
    single = scanned.select(F.explode("candidates").alias("c")).select("c.*")
    patterns = [tuple(r) for r in single.groupBy("kind", "votes").count().orderBy("kind", "votes").collect()]
    weights = np.zeros(WEIGHTS)
    if patterns:
        probabilities, _ = estimate_reliabilities(patterns)
        sample = single.orderBy(F.xxhash64("features", "start"), "start", "features").limit(TRAINING_SPANS).collect()
        weights = train([r["features"] for r in sample], np.array([probabilities[r["kind"], r["votes"]] for r in sample]))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("exact", pa.bool_()),
                          ("confidence", pa.float64())])
        for batch in batches:
            spans = [_judged(weights, threshold, c) for c in batch["candidates"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, pa.list_(kind))], ["doc_id", "spans"])
    return scanned.mapInArrow(judge, f"doc_id long, spans {SPANS}")
