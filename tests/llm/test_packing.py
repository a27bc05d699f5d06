"""Packed sequences give every document back and waste little."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from pitwall.llm import packing

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def made_up_texts():
    rng = random.Random(3)
    words = ["Tiger's", "don't", "42nd", "naïve", "été", "ΣΑΣ", "a\tb", "x y", "́mark", "été,", "🙂🙂", "...", "I'll"]
    words += ["".join(rng.choices("abcdefghij", k=rng.randint(1, 9))) for _ in range(200)]
    texts = [rng.choice([" ", "\n", "  "]).join(rng.choices(words, k=rng.choice([1, 3, 30, 300, 900]))) for _ in range(150)]
    return texts + [None, "", "  \n", "same", "same", " ".join(rng.choices(words, k=9000))]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_ids_equal_whole_text_ids(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        encoder = packing.WordEncoder(f.read())
    assert encoder.by_word == name.startswith("word")
    for text in filter(None, made_up_texts()):
        whole = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.ids(text), "<u4").tolist() == whole


def test_sequences_hold_all_tokens(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i if i % 50 else None, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    rows = packing.packed_documents(docs, FILE).collect()
    tokenizer, expected = Tokenizer.from_file(FILE), []
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        expected += [(str(i if i % 50 else None), n, s, len(ids[s:s + 2048]), zlib.crc32(ids[s:s + 2048].tobytes()))
                     for n, s in enumerate(range(0, len(ids), 2048))]
    assert sorted((str(r.doc_id), r.piece, r.start, r.length, r.ids_crc32) for r in rows) == sorted(expected)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for placed in sequences.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        assert at <= 2048


def test_best_fit_respects_every_capacity():
    rng = np.random.default_rng(1)
    lengths = np.sort(rng.integers(1, 2049, 3000))[::-1]
    for capacity in ([2048, 2048, 2048**2], [2048, 3, 2048**2], [2048, 2048, 2_500_000]):
        sequence, _ = packing.best_fit(lengths, np.array(capacity, float))
        assert np.bincount(sequence, lengths).max() <= capacity[0]
        assert np.bincount(sequence).max() <= capacity[1]
        several = np.bincount(sequence) > 1
        assert np.bincount(sequence, lengths.astype(float) ** 2)[several].max() <= capacity[2]
        if capacity == [2048, 2048, 2048**2]:
            assert sequence.max() + 1 <= 1.02 * max(lengths.sum() / 2048, (lengths > 1024).sum())


def test_empty_table(spark):
    assert packing.packed_documents(spark.createDataFrame([], "doc_id long, text string"), FILE).count() == 0
