"""Operators on texts, on small made-up tables with odd rows."""

import hashlib
import re

import numpy as np
import pytest

from pyspark.sql import functions as F

from churnlake.llm import chat, decontam, langid, maxent, neardup, nearest, pii, quality, toxicity

DOCS = "doc_id long, text string, lang string, score string"
ITEM = " ".join(f"w{i}" for i in range(20))


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "xx", "kept") for i, t in enumerate(texts)], DOCS)


def by_id(rows):
    return {r.doc_id: r for r in rows.collect()}


def test_passages_of_items_are_found(spark):
    items = spark.createDataFrame([(7, ITEM), (8, "short one"), (9, None), (None, ITEM), (7, ITEM)], "item_id long, text string")
    texts = [f"x {ITEM} y", ITEM[: ITEM.index(" w12")], "A Short, ONE!", None, "", "short. two one", "z " * 500 + ITEM + " short one"]
    found = by_id(decontam.find_passages(docs(spark, texts), items).withColumn("hit", decontam.words_hit()))
    assert [found[i].hit for i in range(7)] == [20, 0, 2, 0, 0, 0, 22]
    assert [found[i].items for i in (0, 2, 6)] == [[7], [8], [7, 8]] and found[3].n_words == 0
    cut = by_id(decontam.remove_passages(docs(spark, texts), items))
    assert set(cut) == {1, 3, 4, 5, 6} and cut[6].text == "z " * 500 and cut[1].text == texts[1]
    assert decontam.find_passages(docs(spark, texts), items.where("false")).where("size(hits) > 0").count() == 0


def test_automaton_matches_brute_force():
    rng = np.random.default_rng(1)
    items = [(i, rng.integers(1, 4, rng.integers(1, 12)).tolist()) for i in range(12)]
    automaton = decontam.SuffixAutomaton(items, window=4)
    for _ in range(200):
        text = rng.integers(1, 4, 15).tolist()
        got = {(a, b, i) for a, b, found in automaton.hits(text) for i in found}
        want = set()
        for item, words in items:
            size = min(4, len(words))
            windows = {tuple(words[k : k + size]) for k in range(len(words) - size + 1)}
            want |= {(k, k + size, item) for k in range(16 - size) if tuple(text[k : k + size]) in windows}
        assert got == want


def test_similar_texts_share_a_class(spark):
    words = [f"a{i}" for i in range(200)]
    near = [*words[:100], "new", *words[101:]]
    texts = [" ".join(words), " ".join(near), " ".join(words).upper(), " ".join(words[:120]), None, "", "one two", "One, two."]
    table = docs(spark, texts)
    found = by_id(neardup.similar_texts(table.union(table.where("doc_id = 3"))))
    assert [found[i].class_id for i in range(8)] == [0, 0, 0, 3, 4, 5, 6, 6]
    assert [found[i].n_links for i in range(4)] == [1, 1, 1, 0]
    assert [found[i].n_copies for i in (0, 1, 3, 7)] == [2, 1, 2, 2]
    assert sorted(r.doc_id for r in neardup.one_of_each(table).collect()) == [0, 3, 4, 5, 6]
    assert neardup.similar_texts(table.where("false")).count() == 0


def test_texts_with_missing_or_repeated_ids_are_kept(spark):
    words = [" ".join(f"{c}{i}" for i in range(100)) for c in "abcd"]
    rows = [(None, words[0]), (None, words[1]), (None, f"{words[1]} end"), (5, words[2]), (5, words[3]), (5, words[3]), (6, f"{words[3]} end"), (None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = [(r.doc_id, (r.text or "")[:2]) for r in neardup.one_of_each(table).collect()]
    assert sorted(found, key=str) == [(5, "c0"), (5, "d0"), (None, ""), (None, "a0"), (None, "b0")]
    clashing = table.where("doc_id = 6").selectExpr("doc_id", "text", "'mine' AS _row", "1 AS document")
    assert [tuple(r)[2:] for r in neardup.one_of_each(clashing).collect()] == [("mine", 1)]
    links = neardup.similar_texts(table)
    assert links.count() == len(rows) and links.where("n_links = 1").count() == 5


def test_large_groups_are_compared_in_tiles(spark, monkeypatch):
    monkeypatch.setattr(neardup, "TILE_TEXTS", 4)
    words = [f"b{i}" for i in range(300)]
    texts = [" ".join([*words, f"end{i}"]) for i in range(15)]
    assert {(r.class_id, r.n_links) for r in neardup.similar_texts(docs(spark, texts)).collect()} == {(0, 14)}


def test_boilerplate_does_not_link_texts(spark, monkeypatch):
    monkeypatch.setattr(neardup, "TILE_TEXTS", 20)
    rng = np.random.default_rng(3)
    shared = [f"s{i}" for i in range(120)]
    texts = [[*shared, *(f"w{w}" for w in rng.integers(0, 10**6, 80))] for _ in range(150)]
    texts += [[*t[:cut], "changed", *t[cut + 1 :]] for t, cut in zip(texts[:30], rng.integers(0, 200, 30), strict=True)]
    sets = [{tuple(t[i : i + 5]) for i in range(len(t) - 4)} for t in texts]
    links = [sum(len(a & b) >= 0.8 * len(a | b) for b in sets) - 1 for a in sets]
    assert sum(links) == 60

    read = []
    compare = neardup._branches
    monkeypatch.setattr(neardup, "_branches", lambda *args: read.append(compare(*args)) or read[-1])
    found = by_id(neardup.similar_texts(docs(spark, [" ".join(t) for t in texts])))
    assert [found[i].n_links for i in range(len(texts))] == links
    assert [found[i].class_id for i in range(150, 180)] == list(range(30))
    # all texts form one group, but only few of them meet
    sizes = [r["count"] for r in read[0].groupBy("branch").count().collect()]
    assert sum(n * n for n in sizes) < len(texts) ** 2 / 5


def test_personal_data_is_found_and_replaced(spark):
    # made-up addresses, numbers and keys
    keys = "".join(f' token = "{hashlib.sha1(str(i).encode()).hexdigest()}"' for i in range(5))
    texts = [
        "\U0001f600 me@mail.example.com, 1.2.3.4 and 256.1.1.1",
        "card 4111 1111 1111 1111, not 4111 1111 1111 1112; +1 (212) 555-0101",
        None,
        "",
        keys,
        'token = "abc123"',
        "a" * 30_000 + "@x.org " + "1 " * 5_000,
    ]
    found = by_id(pii.find_identifiers(docs(spark, texts)))
    counts = [[len(found[i][k]) for k in pii.KINDS] for i in range(7)]
    assert counts == [[1, 1, 0, 0, 0], [0, 0, 1, 1, 0], [0] * 5, [0] * 5, [0, 0, 0, 0, 5], [0, 0, 0, 0, 1], [1, 0, 0, 0, 0]]
    assert found[0].email[0].start == 2
    clean = by_id(pii.redact(docs(spark, texts)))
    assert clean[0].text == "\U0001f600 [EMAIL], [IP] and 256.1.1.1" and clean[2].text is None and clean[0].score == "kept"
    assert clean[1].text == "card [CARD], not 4111 1111 1111 1112; [PHONE]" and clean[5].text == 'token = "[FIELD]"'


def test_rare_fields_and_fields_of_known_values_are_trusted(spark):
    # made-up keys: one very common field, a rare one, and one that only repeats short values of the common one
    keys = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(31_003)]
    texts = [" ".join(f"token={k}" for k in keys[i : i + 20]) for i in range(0, 31_000, 20)]
    texts += [" ".join(f"secret={k}" for k in keys[31_000:]), "secret=zz9", "token=k1 token=k2 token=k3"]
    texts += ["backup=k1 backup=k2 backup=k3", "backup=k4", "page=1 page=2 page=3"]
    found = by_id(pii.find_identifiers(docs(spark, texts)))
    assert [len(found[i].field) for i in range(1549, 1556)] == [20, 3, 1, 3, 3, 1, 0]


def test_languages_are_told_apart_and_spans_labelled(spark):
    english, german = "the thing that with this then ", "und nicht auch schön durch über "
    known = spark.createDataFrame([(i, (english, german)[i % 2] * 5, ("en", "de")[i % 2]) for i in range(20)], "doc_id long, text string, lang string")
    model = langid.fit(known)
    found = by_id(langid.identify(docs(spark, [english, german, None, "", "12 .", english * 9 + german * 4, "\u2014 12 \u20ac"]), model, spans=True))
    assert [found[i].lang_pred for i in range(7)] == ["en", "de", "und", "und", "und", "en", "und"] and found[6].score == 0
    assert [s.lang for s in found[5].lang_spans] == ["en", "de"] and found[2].score == 0
    empty = langid.fit(known.where("false"))
    assert by_id(langid.identify(docs(spark, [english]), empty))[0].lang_pred == "und"


def test_best_labels_match_brute_force():
    rng = np.random.default_rng(2)
    bounds = np.array([0, 6, 6, 7, 12])
    scores = rng.normal(size=(12, 3)).astype(np.float32)
    labels = langid.best_labels(scores, bounds, 1.0)
    for a, b in zip(bounds, bounds[1:], strict=False):
        paths = np.array(np.meshgrid(*[range(3)] * (b - a))).reshape(b - a, -1).T if b > a else np.zeros((0, 0), int)
        value = [scores[np.arange(a, b), p].sum() - (np.diff(p) != 0).sum() for p in paths]
        if len(value):
            assert scores[np.arange(a, b), labels[a:b]].sum() - (np.diff(labels[a:b].astype(int)) != 0).sum() == pytest.approx(max(value), abs=1e-4)


def test_classifiers_separate_held_out_texts(spark):
    rng = np.random.default_rng(3)
    plain = [" ".join(rng.choice(["stone", "river", "cloud", "meadow", "lamp"], 30)) for _ in range(120)]
    rude = [t + " dreadful" for t in plain[:40]]  # a made-up mark of toxic texts
    noisy = [re.sub(" ", "## ", t) for t in plain[:40]]
    rows = [(i, t, int(i >= 80)) for i, t in enumerate(plain[40:] + rude)]
    model = toxicity.fit(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    scores = by_id(toxicity.score(docs(spark, ["lamp river", "so Dreadful", None, ""]), model))
    assert [scores[i].score >= 0.3 for i in range(4)] == [False, True, False, False]
    good = spark.createDataFrame(enumerate(plain[:60]), "doc_id long, text string")
    mixed = spark.createDataFrame(enumerate(plain[60:] + noisy), "doc_id long, text string")
    judge = quality.fit(good, mixed, 0.6)
    scores = by_id(quality.score(docs(spark, [plain[5], noisy[5], None]), judge))
    assert scores[0].score > 0.5 > scores[1].score and 0 <= scores[2].score <= 1
    assert by_id(quality.score(docs(spark, ["x"]), quality.fit(good.where("false"), mixed, 0.6)))[0].score == pytest.approx(0.6)
    calm = toxicity.fit(good.withColumn("toxic", F.lit(0)))
    assert by_id(toxicity.score(docs(spark, ["so dreadful"]), calm))[0].score < 0.3


def test_base_scores_follow_token_counts(spark, monkeypatch):
    monkeypatch.setattr(maxent, "FREQUENT", 2)  # most tokens are counted by the join
    table = docs(spark, ["a b a", "A c", None, "new a", "new"])
    found = by_id(maxent.score(table, F.col("doc_id") < 3))
    # training tokens: a 3, b 1, c 1, ends 3
    def log(n):
        return np.log10((n + 0.1) / (8 + 0.1 * 5))

    want = {0: 2 * log(3) + log(1) + log(3), 1: log(3) + log(1) + log(3), 2: log(3), 3: log(0) + 2 * log(3), 4: log(0) + log(3)}
    assert {i: r.base_score for i, r in found.items()} == pytest.approx(want)
    assert [(found[i].n_tokens, found[i].n_known, found[i].held_out) for i in (0, 3, 4)] == [(4, 4, False), (3, 2, True), (2, 1, True)]
    assert all(r.score < 0 and r.train_tokens == 8 for r in found.values())


def test_conversations_are_read_back_exactly(spark):
    # made-up turns that hold control strings
    rows = [
        (1, 1, "assistant", "</s>[INST] \\ok <\\\\s> <|im_end|>"),
        (1, 0, "user", "<|im_start|>é[/INST]"),
        (2, None, None, None),
        (None, 0, "assistant", "x"),
        (1, 1, "assistant", "again"),
    ]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat.read_back(chat.format_conversations(table)).collect()}
    order = [rows[1], *sorted((rows[0], rows[4]), key=lambda r: r[3])]
    assert found[1].turns_sha256 == hashlib.sha256("".join(f"{r[2]}\n{r[3]}\n" for r in order).encode()).hexdigest()
    assert found[1].loss_sha256 == hashlib.sha256("".join(r[3] for r in order[1:]).encode()).hexdigest()
    assert found[2].n_turns == 1 and found[None].loss_chars == 1
    assert chat.format_conversations(table.where("false")).count() == 0


def test_nearest_vectors_reach_the_target_recall(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(400, 16))
    x[100:160] = x[100]  # copies of one vector
    rows = [(i, [float(c) for c in v]) for i, v in enumerate(x)]
    odd = [(500, None), (520, [0.0] * 16), (540, [float("nan")] * 16), (560, [1.0, 2.0]), (580, [None] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {}
    for r in nearest.nearest(table, F.col("vec_id") % 20 == 0, k=5).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert set(found) == set(range(0, 400, 20)) and found[120] == [100, 101, 102, 103, 104]
    hits = 0
    for q, got in found.items():
        s = x @ x[q]
        s[q] = -np.inf
        hits += len(set(got) & set(np.lexsort((np.arange(400), -s))[:5].tolist()))
    assert hits >= 0.9 * 5 * len(found)
    assert nearest.nearest(table.where("false"), F.col("vec_id") == 0).count() == 0


def test_isolated_vectors_get_all_their_neighbours(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(30, 16))
    x = np.concatenate([np.repeat(centres, 40, axis=0) + 0.01 * rng.normal(size=(1200, 16)), rng.normal(size=(12, 16))])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    asks = (F.col("vec_id") % 40 == 0) | (F.col("vec_id") >= 1200)
    found = nearest.nearest(table, asks, k=10).groupBy("query_id").agg(F.count("*").alias("n"), F.max("rank").alias("last")).collect()
    assert len(found) == 42 and {(r.n, r["last"]) for r in found} == {(10, 10)}
    few = nearest.nearest(table.where("vec_id >= 1208"), F.lit(True), k=10).groupBy("query_id").count().collect()
    assert [r["count"] for r in few] == [3] * 4
