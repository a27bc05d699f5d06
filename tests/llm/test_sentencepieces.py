"""Ids equal those of the SentencePiece library and decode to its text."""

import hashlib
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from pitwall.llm import sentencepieces as s

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
# Made-up texts with runs of spaces, signs outside the vocabulary and very long words.
TEXTS = ["Hello  world", " a\tb\n\nc ", "x▁y", "ﬁ ½ é 　 q", "\0a", "a  ", " " * 70 + "x", "🙂 漢字​", "1234,5",
         "a" * 5000, "the" * 3000, "ab " * 40_000, "", None, "same text", "same text"]


@pytest.fixture(scope="module")
def encoder():
    with open(FILE, "rb") as f:
        return s.PieceEncoder(f.read())


@settings(max_examples=400, deadline=None)
@given(st.text(st.one_of(st.sampled_from("  \n▁etaoin shrdlu.,-=0123456789"), st.characters(exclude_categories=["Cs"])), max_size=60))
def test_any_text(encoder, text):
    assert encoder.encode(text) == encoder.library.encode(text)


def test_whole_texts_as_one_word(encoder):
    """Without splitting at words the table gives the same ids."""
    for text in filter(None, TEXTS):
        if len(text) < 10_000:
            assert encoder.word_ids(encoder.library.normalize(text)) == encoder.library.encode(text)


def test_tables(spark):
    library = SentencePieceProcessor(model_file=FILE)
    docs = spark.createDataFrame([(i if i else None, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")
    encoded = s.encode_texts(docs, FILE)
    assert [r.ids for r in encoded.collect()] == [library.encode(t or "", add_eos=True) for t in TEXTS]
    assert [r.text for r in s.decode_ids(encoded.drop("text"), FILE).collect()] == [library.decode(library.encode(t or "")) for t in TEXTS]
    sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
    for row, text in zip(s.token_digests(docs, FILE).collect(), TEXTS):
        ids = library.encode(text or "", add_eos=True)
        assert tuple(row)[1:] == (len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids)))
    assert s.token_digests(docs.limit(0), FILE).count() == 0
