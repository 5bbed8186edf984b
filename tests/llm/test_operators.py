"""Every corpus operator against a plain version, on small made-up rows with odd ones among them."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tillstar.llm import (chat_format, decontaminate, jaccard_join, line_dedup, linking, secret_scan, source_mixing, storage,
                          substring_dedup, token_counts, toxicity, vector_search)

SCHEMA = "doc_id long, text string, source string, score string, slot string, n_lines string, bucket string"


def documents(spark, texts, sources=None):
    """Documents with extra columns whose names clash with those the operators make."""
    rows = [(i, t, sources[i] if sources else "s", "x", "x", "x", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Random texts, edited and exact copies, a common passage, a null, an empty and a long text."""
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(300)]
    passage = " ".join(rng.choices(words, k=60))
    out = [None, "", "  \n ", "one two", "ONE two", "one two three", " ".join(rng.choices(words, k=6000))]
    for i in range(40):
        own = rng.choices(words, k=rng.randint(5, 150))
        out.append(" ".join(own))
        for _ in range(i % 4):
            copy = list(own)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            out.append(" ".join(copy))
        if i % 3 == 0:
            out.append(" ".join(own[:30]) + "\n" + passage + "\n" + " ".join(own[30:40]))
    return out


def test_similar_documents_finds_every_link(spark, texts):
    sets = [jaccard_join.word_shingle_set(t or "", 5) for t in texts]
    parent = list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for i in range(len(sets)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in
             jaccard_join.similar_documents(documents(spark, texts)).collect()}
    assert found == {i: (len(s), root(i)) for i, s in enumerate(sets)}


def test_sets_at_the_threshold_share_a_key():
    rng = np.random.default_rng(3)
    for size in [4, 5, 8, 9, 13, 40, 200, 900]:
        for _ in range(40):
            base = rng.integers(0, 2**63, 2 * size).astype(np.uint64)
            cut = size // 9
            sides = [np.unique(base[:size]), np.unique(np.concatenate([base[cut:size], base[size:size + cut]]))]
            common = len(np.intersect1d(*sides))
            if common < 0.8 * (len(sides[0]) + len(sides[1]) - common):
                continue
            widespread = np.sort(rng.choice(base, size // 2))
            keys, rows = jaccard_join.set_keys(np.concatenate(sides), np.array([0, len(sides[0]), len(sides[0]) + len(sides[1])]),
                                               0.8, widespread)
            assert set(keys[rows == 0].tolist()) & set(keys[rows == 1].tolist()), size


@pytest.mark.parametrize("keep_first", [False, True])
def test_repeats_are_removed_to_the_byte(spark, texts, keep_first):
    length, data = 60, [(t or "").encode() for t in texts]
    places = defaultdict(list)
    for d, text in enumerate(data):
        for i in range(len(text) - length + 1):
            places[text[i:i + length]].append((d, i))
    gone = [bytearray(len(t)) for t in data]
    for found in places.values():
        for d, i in found[1:] if keep_first else found if len(found) > 1 else []:
            gone[d][i:i + length] = b"\1" * length
    found = {r["doc_id"]: r for r in substring_dedup.remove_repeats(documents(spark, texts).coalesce(1), length, keep_first).collect()}
    for d, text in enumerate(data):
        spans = len(re.findall(b"\1+", bytes(gone[d])))
        kept = bytes(b for b, g in zip(text, gone[d]) if not g)
        assert (found[d]["n_removed"], found[d]["n_spans"], bytes(found[d]["kept"])) == (sum(gone[d]), spans, kept)


def test_lines_keep_one_of_each_group(spark):
    line = "The quick brown fox jumps over the lazy dog near the old mill by the river every single morning"
    docs = documents(spark, [None, "", f"{line}\n\nown text of the second one", f"{line}!\nanother line here", line, "x", "x"])
    got = {r["doc_id"]: (r["text"], r["n_removed"]) for r in line_dedup.deduplicate_lines(docs).collect()}
    assert got == {0: (None, 0), 1: ("", 0), 2: (f"{line}\n\nown text of the second one", 0),
                   3: ("another line here", 1), 4: ("", 1), 5: ("x", 0), 6: ("", 1)}


def test_lines_equal_a_plain_comparison_of_all_pairs(spark):
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(2, 9))) for _ in range(400)]
    lines = ["", "  ", "ab", "ab", "日本語の文章です" * 6, "日本語の文章です" * 6 + "。", "x" * 5000, "x" * 4999]
    for i in range(60):
        own = rng.choices(words, k=rng.randint(1, 40))
        lines += [" ".join(own), " ".join(own) + rng.choice([".", "", " end"]), " ".join(own[:-1] + rng.choices(words))]
    rng.shuffle(lines)
    sets = [{x.encode()[i:i + 8] for i in range(max(1, len(x.encode()) - 7))} for x in lines]
    first = list(range(len(lines)))
    for i in range(len(lines)):
        for j in range(i):
            a, b = sets[i], sets[j]
            if lines[i].strip() and lines[j].strip() and len(a & b) >= 0.8 * len(a | b):
                old, new = max(first[i], first[j]), min(first[i], first[j])
                first = [new if f == old else f for f in first]
    kept = [x for i, x in enumerate(lines) if first[i] == i]
    docs = documents(spark, ["\n".join(lines[i:i + 5]) for i in range(0, len(lines), 5)])
    rows = line_dedup.deduplicate_lines(docs).orderBy("doc_id").collect()
    assert sum(r["n_removed"] for r in rows) == len(lines) - len(kept)
    assert [x for r in rows for x in r["text"].split("\n") if x] == [x for x in kept if x]


def test_linking_tests_no_more_pairs_than_there_are_members(spark):
    # Nodes 1 to 60 are alike; 100 shares buckets with more nodes than they do but resembles none.
    rows = [(1, node) for node in (*range(1, 61), 100)] + [(2, node) for node in range(1, 61)]
    rows += [(node, other) for node in range(101, 141) for other in (100, node)]
    sketches = spark.range(1, 141).select(F.col("id").alias("node"), F.lit(1).cast("long").alias("size"),
                                          *(F.lit(0).cast("long").alias(name) for name in linking.PARITIES))
    tested = []

    def linked(pairs):
        tested.append(pairs.count())
        return pairs.where("a < 100 and b < 100")
    found = linking.link_buckets(spark.createDataFrame(rows, "bucket long, node long"), sketches, linked, 0.8).collect()
    of = {r["node"]: r["component"] for r in found}
    assert len(found) == len(of) == 101
    assert {of[node] for node in range(1, 61)} == {1} and all(of[node] == node for node in range(100, 141))
    assert sum(tested) <= len(rows)


def test_linking_keeps_one_copy_of_the_bucket_members(spark):
    members = storage.stage(spark.createDataFrame([(1, 1), (1, 2), (2, 3)], "bucket long, node long"))
    path = members._staged_path.removeprefix("file:")
    assert os.path.exists(path)
    sketches = spark.range(1, 4).select(F.col("id").alias("node"), F.lit(1).cast("long").alias("size"),
                                        *(F.lit(0).cast("long").alias(name) for name in linking.PARITIES))
    of = {r["node"]: r["component"] for r in linking.link_buckets(members, sketches, lambda pairs: pairs, 0.8).collect()}
    assert of[1] == of[2] != of[3]
    assert not os.path.exists(path)


def test_short_lines_and_lines_with_changed_letters_are_found(spark):
    def similar(*lines):
        a, b = ({x.encode()[i:i + 8] for i in range(len(x.encode()) - 7)} for x in lines)
        return len(a & b) >= 0.8 * len(a | b)
    rng = random.Random(12)
    pairs = [("Read more...", "Read more.."), ("Next page >>", "Next page >")]
    while len(pairs) < 402:
        line = " ".join("".join(rng.choices("абвгдежзиклмнопрст", k=rng.randint(3, 9))) for _ in range(16))
        at = rng.sample(range(len(line)), 2)
        pairs.append((line, "".join("ю" if i in at else x for i, x in enumerate(line))))
        if not similar(*pairs[-1]):
            pairs.pop()
    assert all(similar(*pair) for pair in pairs[:2])
    docs = documents(spark, ["\n".join(pair) for pair in pairs])
    found = {r["doc_id"] for r in line_dedup.deduplicate_lines(docs).collect() if r["text"] == pairs[r["doc_id"]][0]}
    assert {0, 1} <= found and len(found) >= 0.99 * len(pairs), len(found)


def test_secrets_stand_where_a_plain_search_finds_them(spark):
    # Made-up credentials.
    token = "aB3" + "xY9z" * 7
    texts = [None, "", 'é password = "hunter22", token=short', "token=api_key:abcdefgh secret: é", f"AKIA{'Q7' * 9} x {'0af' * 9}",
             f"id {token}", "API_KEY : abcdef token=token:abcdefgh"]
    assign = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    found = secret_scan.find_secrets(documents(spark, texts)).collect()
    for row in found:
        text = texts[row["doc_id"]] or ""
        want = [(m.start(), m.end(), "assign") for m in assign.finditer(text) if len(m[1]) >= 6]
        want += [(m.start(), m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        want += [(m.start(), m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert sorted(want) == sorted((s["start"], s["end"], s["kind"]) for s in row["spans"] if s["kind"] != "live")
        assert [s["kind"] for s in row["spans"]].count("live") == (row["doc_id"] == 5)
    copied = documents(spark, [f"id {token}"] * 4, ["a", "b", "c", None])
    assert all(not r["spans"] for r in secret_scan.find_secrets(copied).collect())


def test_a_credential_stays_live_however_often_its_owner_repeats_it(spark):
    # Made-up credential.
    held = documents(spark, ["id aB3" + "xY9z" * 7] * 50, ["a", "b"] * 25)
    for row in secret_scan.find_secrets(held).collect():
        assert [(s["kind"], s["n_docs"], s["n_owners"], s["is_example"]) for s in row["spans"]] == [("live", 50, 2, False)]


def test_chat_turns_come_back(spark):
    # Made-up turns that imitate the template's marks.
    rng = random.Random(1)
    parts = ["\\", "###", " ", "</turn>", "\n", "<", ":", "### user: ", "a", "</turn>\n", "\\<"]
    for _ in range(5000):
        turns = [(rng.choice(["user", "a: b", "", "\\"]), "".join(rng.choices(parts, k=rng.randint(0, 6)))) for _ in range(3)]
        assert [t[:2] for t in chat_format.parse(chat_format.render(turns))] == turns
    rows = spark.createDataFrame([(1, 1, "assistant", "b</turn>\n"), (1, 0, "user", None), (1, None, None, "z"), (1, 0, "user", None)],
                                 "conv_id long, turn long, role string, text string")
    (got,) = chat_format.format_conversations(rows).collect()
    assert [t[:2] for t in chat_format.parse(got["formatted"])] == [("", "z"), ("user", ""), ("user", ""), ("assistant", "b</turn>\n")]
    assert [chat_format.unescape(got["formatted"][s["start"]:s["end"]]) for s in got["loss_spans"]] == ["b</turn>\n"]


def test_top_k_equals_all_products(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(300, 12)).round(1)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (950, [None] * 12), (1000, [float("nan")] * 12), (None, [1.0] * 12)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    whole = np.floor(256 * vectors.astype(np.float32).astype(np.float64))
    got = defaultdict(list)
    for r in vector_search.top_k(df, df.where("vec_id % 50 = 0"), 5).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["vec_id"], r["score"]))
    scores = whole @ whole.T
    assert got == {q: [(i, s) for s, i in sorted(((int(scores[q, i]), i) for i in range(300) if i != q),
                                                 key=lambda x: (-x[0], x[1]))[:5]] for q in range(0, 300, 50)}


def test_mixture_stays_within_a_block_of_its_weights(spark):
    rng = random.Random(8)
    for weights in ([5, 3, 0.7, 0.001], [1 / 3] + [rng.random() ** 3 / 20 for _ in range(40)]):
        total, placed, kept = sum(weights), Counter(), 0
        for slot, (source, turn, on_target) in enumerate(source_mixing.schedule(weights, [int(60_000 * w / total) + 1 for w in weights])):
            assert placed[source] == turn
            placed[source] += 1
            kept += on_target
            assert not on_target or all(abs(placed[s] - w / total * (slot + 1)) < 1 for s, w in enumerate(weights))
        assert kept > 50_000 and placed == {s: int(60_000 * w / total) + 1 for s, w in enumerate(weights)}
    texts = ["word " * (i % 50) for i in range(300)] + [None, ""]
    docs = documents(spark, texts, [["a", "b", None][i % 7 % 3] for i in range(302)])
    mixed = source_mixing.mix_sources(docs, block_chars=500).collect()
    assert sorted(r["doc_id"] for r in mixed) == list(range(302))
    blocks = defaultdict(set)
    for r in mixed:
        blocks[r["slot"]].add(r["source"])
    assert all(len(s) == 1 for s in blocks.values())


def test_every_source_of_many_keeps_its_weight(spark):
    names = [f"s{i:03}" for i in range(600)]
    docs = documents(spark, ["x" * 10] * 2400, [names[i % 600] for i in range(2400)])
    weights = {s: 1.0 for s in names} | {"s599": 3.0}
    mixed = source_mixing.mix_sources(docs, weights, block_chars=10).where("on_target").collect()
    total, last = sum(weights.values()), max(r["slot"] for r in mixed)
    assert last > 600
    for source, weight in weights.items():
        slots = sorted({r["slot"] for r in mixed if r["source"] == source})
        assert all(abs(i - weight / total * slot) < 1 and abs(i + 1 - weight / total * (slot + 1)) < 1
                   for i, slot in enumerate(slots)), source


def test_items_inside_long_documents_are_found(spark, texts):
    rng = random.Random(2)
    items = [" ".join("".join(rng.choices("vwxyz", k=5)) for _ in range(n)) for n in [5, 7, 12, 30, 64, 200]]
    held = [f"{texts[6]} {item.upper()} {texts[6]}" for item in items]
    bench = spark.createDataFrame(list(enumerate(items)) + [(50, None), (51, "")], "item_id long, text string")
    found = decontaminate.contained_items(documents(spark, texts + held), bench).collect()
    assert {(r["doc_id"] - len(texts), r["item_id"]) for r in found} == {(i, i) for i in range(len(items))}


def test_token_counts_equal_the_tokenizer(spark, texts):
    from tokenizers import Tokenizer, models
    from sentencepiece import SentencePieceProcessor
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    exact = Tokenizer(models.Unigram([(model.id_to_piece(i), model.get_score(i)) for i in range(model.vocab_size())], 0, True))
    texts = texts[:30] + ["  a  b ", "\n\n x", "日本語 🙂🙂 ok", "▁", "a" * 500]
    got = {r["doc_id"]: r["n_tokens"] for r in token_counts.token_counts(documents(spark, texts), token_counts.load_pieces(path)).collect()}
    assert got == {i: len(exact.encode("▁" + t.replace(" ", "▁")).ids) if t else 0 for i, t in enumerate(texts)}


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(4)
    plain, bad = [f"w{''.join(rng.choices('abcdefgh', k=5))}" for _ in range(400)], ["blarg", "snurf", "grotz"]
    toxic = [i % 4 == 0 for i in range(400)]
    texts = [" ".join(rng.choices(plain, k=50) + rng.choices(bad, k=3) * t + rng.choices(plain, k=9)) for t in toxic]
    docs = documents(spark, texts + [None, ""])
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic) if i % 5] + [(3, None)], "doc_id long, toxic int")
    rows = {r["doc_id"]: r for r in toxicity.score(docs, toxicity.fit(docs, labels)).collect()}
    held = range(0, 400, 5)
    assert sum(rows[i]["predicted"] == toxic[i] for i in held) >= 0.95 * len(held)
    assert {texts[0][s["start"]:s["end"]] for s in rows[0]["spans"]} <= set(bad) and rows[0]["spans"]
    assert rows[400]["predicted"] == rows[401]["predicted"] == 0


def test_empty_tables(spark):
    none = documents(spark, [])
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    for result in (jaccard_join.similar_documents(none), substring_dedup.remove_repeats(none), line_dedup.deduplicate_lines(none),
                   secret_scan.find_secrets(none), source_mixing.mix_sources(none), decontaminate.contained_items(none, items),
                   toxicity.score(none, toxicity.fit(none, labels)), token_counts.token_counts(none, [("a", 0.0)]),
                   vector_search.top_k(vectors, vectors), chat_format.format_conversations(turns)):
        assert result.count() == 0
