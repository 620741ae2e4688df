"""Corpus operators against brute-force versions and round trips, odd rows included.

All texts, credentials and chat turns here are made up for the tests.
"""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tracefold.llm import chat, contamination, neighbours, packing, personal, repeats, secrets, simhash, toxicity, wordpiece

DOCS = "doc_id long, text string, lang string, score double, spans string"


def documents(spark, texts):
    """Documents with null and extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, None, 0.5, "x") for i, t in enumerate(texts)], DOCS)


def prose(n, seed=1):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(n))


ODD = [None, "", "  \n ", "one", "é ü ñ " * 40]


def test_near_duplicates_match_all_pairs(spark):
    base = prose(400)
    texts = [*ODD, base, base, base + " end", base.replace(" a", " b", 1), prose(400, 2)]
    got = {r["doc_id"]: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    prints = [int(got[i]["fingerprint"], 16) for i in range(len(texts))]
    assert prints[:3] == [0, 0, 0]
    label = list(range(len(texts)))
    for _ in texts:
        for i in label:
            label = [min(label[i], x) if (prints[i] ^ prints[j]).bit_count() <= 2 else x for j, x in enumerate(label)]
    assert [got[i]["component_id"] for i in range(len(texts))] == label
    assert simhash.near_duplicates(documents(spark, [])).count() == 0


def test_an_id_with_two_texts_loses_only_the_duplicate(spark):
    a, b, c = prose(400, 31), prose(400, 32), prose(400, 33)
    # Ids 5 and 6 each hold a copy of an earlier document and a text that is new.
    rows = [(1, a), (2, b), (5, a), (5, c), (6, b), (6, prose(400, 34)), (7, c), (None, a)]
    docs = (spark.createDataFrame(rows, "doc_id long, text string")
            .withColumn("other_id", F.lit(1)).withColumn("other_print", F.lit("x")))
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert {(r["doc_id"], r["text"]) for r in kept} == {rows[i] for i in (0, 1, 3, 5, 7)}
    assert len(kept) == 5


def test_trie_links_match_brute_force():
    draw = np.random.default_rng(0)
    centre = draw.integers(0, 1 << 63, dtype=np.uint64)
    flips = (np.uint64(1) << draw.integers(0, 63, (200, 2)).astype(np.uint64))
    prints = np.unique(centre ^ flips[:, 0] ^ flips[:, 1])
    left, right = simhash.trie_links(prints, np.zeros(len(prints), int), 2)
    close = np.bitwise_count(prints[:, None] ^ prints) <= 2
    assert set(zip(left.tolist(), right.tolist())) == {(i, j) for i, j in np.argwhere(close).tolist() if i < j}


def test_repeats_match_all_windows(spark):
    shared, more = prose(70, 5), prose(60, 6)
    texts = [*ODD, f"{prose(30, 7)} {shared} {more}", f"{shared} {prose(20, 8)}", f"{prose(9, 9)} {more} x {shared}", "a " * 300, "a " * 80]
    got = {r["doc_id"]: r for r in repeats.without_repeats(documents(spark, texts)).collect()}
    first = {}
    for i, text in enumerate(texts):
        words = (text or "").split()
        gone = set()
        for j in range(len(words) - 49):
            if first.setdefault(tuple(words[j:j + 50]), i) < i:
                gone.update(range(j, j + 50))
        assert got[i]["kept_text"] == " ".join(w for j, w in enumerate(words) if j not in gone)
        assert got[i]["n_removed"] == len(gone)


def test_an_id_with_two_texts_keeps_the_new_one(spark):
    a, c = prose(120, 41), prose(120, 42)
    rows = [(1, a), (2, a), (2, c), (2, prose(60, 43)), (3, prose(10, 44) + " " + c), (None, a)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(r["n_removed"] for r in repeats.without_repeats(docs).collect() if r["doc_id"] == 2)
    assert got == [0, 0, 120]
    others = {r["doc_id"]: r["n_removed"] for r in repeats.without_repeats(docs).collect() if r["doc_id"] != 2}
    assert others == {1: 0, 3: 120, None: 0}


def test_a_passage_in_most_documents_is_removed_from_all_but_the_first(spark):
    passage = prose(80, 45)
    docs = documents(spark, [f"{prose(30, 100 + i)} a{i} {passage} z{i} {prose(30, 200 + i)}" for i in range(200)])
    assert [r["n_removed"] for r in repeats.without_repeats(docs).orderBy("doc_id").collect()] == [0] + [80] * 199


def test_large_ids_stay_exact_beside_null_ids(spark):
    large = 2**60 + 1
    docs = spark.createDataFrame([(large, "a b"), (None, "c")], "doc_id long, text string").coalesce(1)
    turns = spark.createDataFrame([(large, 0, "user", "a"), (None, 0, "user", "b")],
                                  "conv_id long, turn long, role string, text string").coalesce(1)
    results = [wordpiece.token_counts(docs, [b" a"]), repeats.without_repeats(docs),
               chat.conversation_digests(chat.format_conversations(turns))]
    assert [{r[0] for r in result.collect()} for result in results] == [{large, None}] * 3


def test_nearest_neighbours_match_brute_force(spark):
    draw = np.random.default_rng(1)
    vectors = [v.tolist() for v in draw.standard_normal((300, 12))] + [[1.0] * 12] * 40
    odd = [None, [0.0] * 12, [float("nan")] * 12, [None] * 12, [1.0]]
    rows = [(i, v, i % 20 == 0) for i, v in enumerate(vectors + odd)]
    got = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, vector array<double>, is_query boolean"), 5)
    found = {}
    for r in got.orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    m = np.array(vectors)
    for q in range(0, len(vectors), 20):
        scores = (m * m[q]).sum(axis=1)
        assert found[q] == [i for i in np.lexsort((np.arange(len(m)), -scores)).tolist() if i != q][:5]
    assert len(found) == len(range(0, len(vectors), 20))


def test_rows_that_repeat_an_id_count_once(spark):
    draw = np.random.default_rng(3)
    rows = [(i, v, i % 20 == 0) for i, v in enumerate(draw.standard_normal((60, 8)).tolist())]
    schema = "vec_id long, vector array<double>, is_query boolean"
    ranked = lambda rows: [tuple(r) for r in neighbours.nearest_neighbours(
        spark.createDataFrame(rows, schema), 5).orderBy("query_id", "rank").collect()]
    once = ranked(rows)
    assert len(once) == 15 and ranked(rows + rows[:30] + rows[:30]) == once


def test_clustered_vectors_have_all_neighbours(spark):
    draw = np.random.default_rng(2)
    m = np.repeat(draw.standard_normal((20, 64)), 300, axis=0) + 0.05 * draw.standard_normal((6000, 64))
    m = (m / np.linalg.norm(m, axis=1, keepdims=True))[draw.permutation(6000)]
    df = spark.createDataFrame([(i, v, i % 5 == 0) for i, v in enumerate(m.tolist())],
                               "vec_id long, vector array<double>, is_query boolean")
    # Kept apart, the partitions of the orderings end in blocks of many sizes.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = {}
        for r in neighbours.nearest_neighbours(df, 20).collect():
            found.setdefault(r["query_id"], set()).add(r["vec_id"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    scores = m[::5] @ m.T
    scores[np.arange(1200), np.arange(0, 6000, 5)] = -np.inf
    best = np.argsort(-scores, axis=1)[:, :20]
    short = [q for q in range(1200) if found[5 * q] != set(best[q].tolist())]
    assert not short, f"{len(short)} of 1200 queries lack neighbours"


def test_secrets_known_formats_and_random_strings(spark):
    draw = random.Random(4)
    token = lambda: "".join(draw.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=39)) + "7"
    texts = [*ODD, 'x password = "hunter22" y', "Token: abc", "AKIA" + "Z9" * 8, "id " + "0f" * 12,
             *[f"see {token()} now" for _ in range(60)], "z" * 39 + "1"]
    got = {r["doc_id"]: r for r in secrets.secret_digests(secrets.find_secrets(documents(spark, texts))).collect()}
    assert [got[i]["spans"] for i in range(9)] == ["", "", "", "", "", "assign:2:22", "", "access:0:20", "hex:3:27"]
    assert sum(got[i]["spans"] == "random:4:44" for i in range(9, 69)) >= 50
    assert got[69]["spans"] == ""
    masked = {r["doc_id"]: r for r in secrets.mask_secrets(documents(spark, texts)).collect()}
    assert masked[5]["text"] == 'x [secret]" y' and masked[0]["text"] is None and masked[3]["text"] == "one"
    assert masked[5]["spans"] == "x"


def test_secrets_after_equals_signs_and_without_digits(spark):
    draw = random.Random(9)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
    token = lambda alphabet: "".join(draw.choices(alphabet, k=36))
    # Made-up values in the forms that settings files and links have.
    forms = ["SERVICE_CREDENTIAL={}", "see https://example.org/a?sig={}&x=1", "SERVICE_CREDENTIAL_OF_STAGING={}", "see {} now"]
    texts = [form.format(token(letters + ("" if form == forms[3] else "0123456789"))) for form in forms for _ in range(40)]
    words = ["counterrevolutionaries", "some/path/to/a/folder/of/notes", "aVeryLongNameOfAnInternalFunction", "-" * 60]
    got = {r["doc_id"]: r["spans"] for r in secrets.secret_digests(
        secrets.find_secrets(documents(spark, texts + words))).collect()}
    for k, form in enumerate(forms):
        start = form.index("{")
        assert sum(got[i] == f"random:{start}:{start + 36}" for i in range(40 * k, 40 * k + 40)) >= 34, form
    assert [got[i] for i in range(160, 164)] == [""] * 4
    masked = {r["doc_id"]: r["text"] for r in secrets.mask_secrets(documents(spark, texts + words)).collect()}
    assert sum(masked[i] == "SERVICE_CREDENTIAL=[secret]" for i in range(40)) >= 34


def test_personal_data_spans(spark):
    texts = [*ODD, "mail a.b@c-d.org, 10.0.0.256 1.2.3.4", "4111 1111 1111 1111 or +1 (823) 555-7388"]
    got = {r["doc_id"]: r["spans"] for r in personal.personal_data_digests(
        personal.find_personal_data(documents(spark, texts))).collect()}
    assert [got[i] for i in range(7)] == ["", "", "", "", "", "email:5:16,ip:29:36", "card:0:19,phone:23:40"]


def test_reliable_labelers_outvote_a_random_one():
    patterns = np.array([[a, b, c] for a in (0, 1) for b in (0, 1) for c in (0, 1)], float)
    # The first two labelers agree nearly always, the third votes by chance.
    counts = np.array([450, 450, 25, 25, 25, 25, 450, 450], float)
    truth = personal.labeler_reliability(patterns, counts)
    assert truth[0] < 0.1 and truth[1] < 0.1 and truth[6] > 0.9 and truth[7] > 0.9


def test_token_counts_match_greedy_cutting():
    draw = random.Random(2)
    for _ in range(300):
        vocabulary = {bytes(draw.choices(b"ab", k=draw.randint(1, 5))) for _ in range(6)} | {b"a", b"b"}
        text = bytes(draw.choices(b"ab", k=14))
        tokens = at = 0
        while at < len(text):
            at = next(e for e in range(len(text), at, -1) if text[at:e] in vocabulary)
            tokens += 1
        assert wordpiece.LongestMatchCounter(list(vocabulary)).count(text) == tokens


def test_cutting_stock_places_every_piece_once():
    draw = random.Random(3)
    demand = {size: draw.randint(0, 40) for size in range(1, 65)}
    plan = packing.cutting_stock(demand, 64)
    placed = {s: sum(pattern.get(s, 0) * n for pattern, n in plan) for s in demand}
    assert placed == demand
    assert all(sum(s * n for s, n in pattern.items()) <= 64 for pattern, _ in plan)
    assert sum(n for _, n in plan) <= sum(s * n for s, n in demand.items()) / 64 * 1.02 + 2
    assert packing.cutting_stock({}, 64) == []


def test_benchmark_items_with_few_edits(spark):
    item, other = prose(30, 11), prose(30, 12)
    edited = item[:40] + "X" + item[41:90] + item[92:]
    texts = [*ODD, f"{prose(50)} {item.upper()}  {prose(9)}", f"{prose(50)} {edited}", prose(90, 13), item[:60]]
    benchmark = spark.createDataFrame([(1, item), (2, other), (3, None), (4, "short")], "item_id long, text string")
    found = contamination.contaminated_documents(documents(spark, texts), benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"], r["edits"]) for r in found) == [(5, 1, 0), (6, 1, 3)]
    kept = contamination.without_benchmark_passages(documents(spark, texts), benchmark)
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1, 2, 3, 4, 7, 8]


def test_benchmark_items_are_found_at_every_place(spark):
    item = prose(30, 11)
    edited = item[:40] + "X" + item[41:]
    parts = [prose(20, 21), item, prose(9, 22), edited, item, prose(5, 23)]
    starts = [len(" ".join(parts[:i])) + 1 for i in (1, 3, 4)]
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = contamination.contaminated_documents(documents(spark, [" ".join(parts)]), benchmark).collect()
    assert sorted((r["start"], r["end"], r["edits"]) for r in found) == [
        (s, s + len(item), e) for s, e in zip(starts, (0, 1, 0))]


def test_conversations_survive_formatting(spark):
    turns = [(1, 0, "user", f"a{chat.END}b{chat.ESCAPE}1"), (1, 1, "assistant", f"{chat.TURN}ok{chat.BODY}"),
             (2, None, None, None), (3, 0, "assistant", "x"), (3, 0, "assistant", "x")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in chat.conversation_digests(chat.format_conversations(df)).collect()}
    digest = lambda s: sha256(s.encode()).hexdigest()
    assert got[1]["turns_sha256"] == digest("".join(f"{r}\n{t}\n" for _, _, r, t in turns[:2]))
    assert got[1]["loss_sha256"] == digest(turns[1][3]) and got[3]["loss_chars"] == 2
    assert got[2]["n_turns"] == 1 and got[2]["turns_sha256"] == digest("\n\n")


def test_templates_fold_constants_and_reject_unknown_names():
    assert chat.fold(chat.parse("{{ 'a' + 'b' }}{% if 1 == 2 %}x{% else %}y{% endif %}")) == [("text", "aby")]
    with pytest.raises(chat.TemplateError):
        chat.parse("{{ message.__class__ }}")


def test_toxicity_on_held_out_texts(spark):
    draw = random.Random(6)
    words = prose(300, 14).split()
    def text(insult):
        chosen = draw.choices(words, k=30)
        if insult:
            chosen[draw.randrange(30)] = draw.choice(["blockhead", "nitwitted"])
        return " ".join(chosen)
    texts = [text(i % 4 == 0) for i in range(400)] + [text(False) + " blockheed", None]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    docs = documents(spark, texts)
    model = toxicity.fit_toxicity(docs, labels)
    assert set(model.words) == {"blockhead", "nitwitted"}
    scores = {r[0]: r[1] for r in docs.select("doc_id", toxicity.toxicity_score(F.col("text"), model)).collect()}
    assert all((scores[i] >= 0.3) == (i % 4 == 0) for i in range(300, 400))
    assert scores[401] < 0.3
    assert toxicity.LexiconAutomaton(model.words, []).match("blockheed") == 1
    assert toxicity.fit_toxicity(docs, labels.where("false")).words == []


def test_root_words_hit_beside_their_inflected_forms():
    def lexicon(forms, clean_counts):
        texts = [toxicity._terms(f"{chr(97 + i // 8)}{chr(97 + i % 8)} {forms[i % len(forms)]}") for i in range(60)]
        return toxicity.LexiconAutomaton(*toxicity.choose_terms(texts, clean_counts, 60))

    short = lexicon(["dumb", "dumber", "dumbly"], {})
    assert [short.match(w) for w in ("dumb", "dumber", "dumbness", "dum", "number")] == [2, 2, 2, 0, 0]
    long = lexicon(["stupid", "stupidly", "stupider"], {})
    assert [long.match(w) for w in ("stupid", "stupidity", "stupod")] == [2, 2, 1]
    # The shorter beginning is common in clean texts, the root word is not.
    apart = lexicon(["dumb", "dumber", "dumbest"], {"dumb*": 50})
    assert [apart.match(w) for w in ("dumb", "dumbest", "dumbo")] == [2, 2, 0]
