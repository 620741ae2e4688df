"""Phrase mining against counting every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

from tracefold.llm import phrases

SCHEMA = "doc_id long, text string, lang string, phrase string, count long"


def expected(rows, min_count, top):
    counts, words = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", text):
            found = re.findall("[^ \t]+", piece)
            words[lang] += len(found)
            counts.update((lang, *found[i:i + n]) for n in range(1, 6) for i in range(len(found) - n + 1))
    frequent = {p: a for p, a in counts.items() if len(p) > 2 and a >= min_count}
    absorbed = {(p[0], *p[i:j]) for p, a in frequent.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
                if j - i < len(p) - 1 and counts[(p[0], *p[i:j])] <= a}
    rows = []
    for (lang, *p), a in frequent.items():
        if (lang, *p) not in absorbed:
            parts = [(counts[(lang, *p[:k])], counts[(lang, *p[k:])]) for k in range(1, len(p))]
            score, _, (left, right) = min((1000 * a * words[lang] // (x * y), k, (x, y)) for k, (x, y) in enumerate(parts))
            rows.append((lang, -score, -a, " ".join(p).encode(), left, right, words[lang]))
    out, rank = [], Counter()
    for lang, score, a, phrase, left, right, n in sorted(rows):
        rank[lang] += 1
        if rank[lang] <= top:
            out.append((lang, rank[lang], phrase.decode(), -a, left, right, n, -score))
    return out


def texts(seed=5):
    draw = random.Random(seed)
    rows = []
    for _ in range(120):
        words = draw.choices(["an", "An", "old", "red", "Été", "été", "x-1", "of", "the"], k=draw.randint(0, 60))
        rows.append(("".join(w + draw.choice([" ", "  ", "\t", ", ", "\n", " ", " "]) for w in words), draw.choice(["en", "fr", None])))
    return [*rows, *rows[:30], (None, "en"), ("", "de"), (" .,\n ", None), ("of the old red the " * 40, "en")]


def test_phrases_match_plain_counting(spark):
    rows = texts()
    table = spark.createDataFrame([(i, t, lang, "x", 1) for i, (t, lang) in enumerate(rows)], SCHEMA)
    got = phrases.collocations(phrases.count_phrases(table, min_count=9), top=40).collect()
    assert sorted(map(tuple, got)) == expected(rows, 9, 40)


def test_coinciding_fingerprints_and_bits_change_no_count(spark):
    rows = texts(6)
    table = spark.createDataFrame([(i, t, lang, "x", 1) for i, (t, lang) in enumerate(rows)], SCHEMA)
    found = [sorted(map(tuple, phrases.count_phrases(table, min_count=9, table_bits=bits, width=width).collect()))
             for bits, width in ((20, 64), (12, 64), (12, 9))]
    assert found[0] == found[1] == found[2] and len(found[0]) > 50


def test_chunks_end_between_pieces(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(phrases, "CHUNK", 16)
    text = b"some words here. " * 9 + b"a piece that is longer than any chunk, and an end"
    batch = pa.record_batch([pa.array(["en"]), pa.array([text])], ["lang", "text"])
    chunks = [c.text for c in phrases._chunks([batch])]
    assert b"".join(chunks) == text.translate(phrases.PLAIN) and len(chunks) > 9
    assert all(c.endswith(b"\n") for c in chunks[:-1])


def test_an_empty_table_has_no_phrases(spark):
    assert phrases.collocations(phrases.count_phrases(spark.createDataFrame([], SCHEMA))).collect() == []
