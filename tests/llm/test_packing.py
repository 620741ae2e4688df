"""Packed documents against tokenising each text whole."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tracefold.llm.packing import pack_documents


@pytest.fixture(scope="module")
def spec():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


@pytest.mark.parametrize("keep_ids", [True, False])
def test_every_id_lies_in_one_piece(spark, spec, keep_ids):
    draw = random.Random(8)
    words = ["The", "cat", "sat.", "naïve", "x=1;", "<|end|>", "\n", "Été,", "12:30", "unbelievable"]
    texts = {i: " ".join(draw.choices(words, k=draw.choice([1, 20, 300, 900]))) for i in range(40)}
    texts |= {2**60 + 1: "one large id", None: "no id", 50: None, 51: "", 52: " \n "}
    docs = spark.createDataFrame([(i, t, "x", 7) for i, t in texts.items()], "doc_id long, text string, size string, rank int")
    rows = pack_documents(docs.coalesce(2), spec, length=512, keep_ids=keep_ids).collect()
    plain = Tokenizer.from_str(spec)
    expected = {i: [*plain.encode(t or "", add_special_tokens=False).ids, 1] for i, t in texts.items()}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.array(expected[r["doc_id"]][r["start"]:r["start"] + r["length"]], "<u4").tobytes()
        assert r["ids_crc32"] == zlib.crc32(ids) and r["doc_tokens"] == len(expected[r["doc_id"]])
        assert r["ids"] == (ids if keep_ids else None)
        pieces[r["doc_id"]].append((r["start"], r["length"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts, wanted in ((pieces, {i: len(ids) for i, ids in expected.items()}), (sequences, None)):
        for key, spans in parts.items():
            ends = [0, *np.cumsum([n for _, n in sorted(spans)]).tolist()]
            assert [at for at, _ in sorted(spans)] == ends[:-1]
            assert ends[-1] == wanted[key] if wanted else ends[-1] <= 512
    assert pieces.keys() == expected.keys()
