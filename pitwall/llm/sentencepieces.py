"""SentencePiece ids by a table of last tokens.

A merge vocabulary splits every prefix of a text in one way, so each prefix has one
last token. The table is filled from left to right: an automaton names the pieces that
end at a character, and the one that belongs there is the one that stays apart from the
last token of what precedes it when the two are merged alone. Ids are then read
backwards from the end. This takes time in proportion to the text, whatever its
length, and which pairs stay apart is remembered.

Most words repeat, and where no piece reaches from one word or run of signs into
the next, each distinct one needs its table only once.
"""

from __future__ import annotations

import hashlib
import heapq
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

SPACE = "▁"
LATIN = "A-Za-zÀ-ÖØ-öø-ʯ"
# Ways to cut a text, finest first: Latin letters and other signs with the spaces before them, words, or not at all.
CUTS = (rf"{SPACE}*[{LATIN}]+|{SPACE}*[^{LATIN}\d{SPACE}\n]+|{SPACE}+|\d|\n", rf"{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+|\n", r"(?s).+")
# Distinct words a worker remembers, twice over: a full memory stays readable until the next is full. The longest such word.
REMEMBERED, LONGEST = 400_000, 64


class PieceEncoder:
    """Encodes text like the SentencePiece library does, for merge (BPE) vocabularies with byte pieces."""

    def __init__(self, model: bytes) -> None:
        definition = sentencepiece_model_pb2.ModelProto.FromString(model)
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        trained = definition.trainer_spec
        if trained.model_type != trained.BPE or not trained.byte_fallback or any(
                p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in definition.pieces):
            raise ValueError("needs a BPE model with byte pieces, without user-defined and unused ones")
        self.library = SentencePieceProcessor(model_proto=model)
        self.scores = {p.piece: p.score for p in definition.pieces if p.type == kinds.NORMAL}
        self.end = self.library.eos_id()
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(definition.pieces) if p.type == kinds.BYTE}
        # Tokens by number: the pieces, then characters that only occur within pieces.
        self.texts = [p.piece if p.type == kinds.NORMAL else "" for p in definition.pieces]
        self.texts += sorted({c for piece in self.scores for c in piece} - self.scores.keys())
        self.pieces = len(definition.pieces)
        self.automaton = ahocorasick.Automaton()
        for number, text in enumerate(self.texts):
            if text:
                self.automaton.add_word(text, (len(text), number))
        self.automaton.make_automaton()
        self.words = next(cut for cut in map(re.compile, CUTS) if all(map(cut.fullmatch, self.scores)))
        self.recent: dict[str, list[int]] = {}
        self.older: dict[str, list[int]] = {}
        # For each token those that may follow it or not, as far as known; last, what may stand where nothing joins.
        self.follows: list[dict[int, bool]] = [{} for _ in range(len(self.texts) + 1)]

    def merged(self, text: str) -> list[str]:
        """Tokens by the merge rules: the best-scored neighbours join first, from the left."""
        parts: list[str] = list(text)
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        waiting: list[tuple[float, int, str]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(parts) and (joined := parts[i] + parts[after[i]]) in self.scores:
                heapq.heappush(waiting, (-self.scores[joined], i, joined))

        for i in range(len(parts)):
            offer(i)
        while waiting:
            _, i, joined = heapq.heappop(waiting)
            if parts[i] and after[i] < len(parts) and parts[i] + parts[after[i]] == joined:
                gone = after[i]
                parts[i], parts[gone], after[i] = joined, "", after[gone]
                if after[i] < len(parts):
                    before[after[i]] = i
                offer(before[i])
                offer(i)
        return [p for p in parts if p]

    def apart(self, left: int, right: int) -> bool:
        """Whether two tokens stay as they are side by side; ``left`` is -1 where nothing could join."""
        tokens = [self.texts[t] for t in (left, right) if t >= 0]
        self.follows[left][right] = self.merged("".join(tokens)) == tokens
        return self.follows[left][right]

    def word_ids(self, word: str) -> list[int]:
        """Ids of a text from the last token of each of its prefixes."""
        # A character in no piece joins nothing. The place after the last one stands for the start.
        last, follows, filled = [-1] * (len(word) + 1), [self.follows[-1]] * (len(word) + 1), -1
        for at, (length, token) in self.automaton.iter(word):
            if at != filled:
                fits = follows[at - length].get(token)
                if self.apart(last[at - length], token) if fits is None else fits:
                    last[at], follows[at], filled = token, self.follows[token], at
        found, at = [], len(word) - 1
        while at >= 0:
            token = last[at]
            if 0 <= token < self.pieces:
                found.append(token)
                at -= len(self.texts[token])
            else:
                found.extend(self.bytes[b] for b in reversed(word[at].encode()))
                at -= 1
        found.reverse()
        return found

    def _remembered(self, word: str) -> list[int]:
        """Ids of a word that is not in the recent memory, put there."""
        found = self.older.get(word) or self.word_ids(word)
        if len(word) <= LONGEST:
            if len(self.recent) > REMEMBERED:
                self.older, self.recent = self.recent, {}
            self.recent[word] = found
        return found

    def encode(self, text: str) -> list[int]:
        """Ids of a text, without an end id."""
        ids: list[int] = []
        for word in self.words.findall(self.library.normalize(text)):
            ids += self.recent.get(word) or self._remembered(word)
        return ids


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def _model(model_file: str) -> bytes:
    with open(model_file, "rb") as f:
        return f.read()


def encode_texts(docs: DataFrame, model_file: str, text_column: str = "text", ids_column: str = "ids") -> DataFrame:
    """``docs`` with the ids of each whole text and an end id, as ``array<int>``.

    A NULL or empty text has the end id alone. Rows, their order and all other columns stay; a column named like the
    new one is replaced.
    """
    model = _model(model_file)

    @F.pandas_udf("array<int>")
    def encode(texts):
        encoder = _encoder(model)
        return texts.map(lambda text: [*encoder.encode(text or ""), encoder.end])

    return docs.withColumn(ids_column, encode(F.col(text_column)))


def decode_ids(rows: DataFrame, model_file: str, ids_column: str = "ids", text_column: str = "text") -> DataFrame:
    """``rows`` with the text that each list of ids stands for; NULL gives an empty text."""
    model = _model(model_file)

    @F.pandas_udf("string")
    def decode(lists):
        library = _encoder(model).library
        return lists.map(lambda ids: "" if ids is None else library.decode([int(i) for i in ids]))

    return rows.withColumn(text_column, decode(F.col(ids_column)))


def token_digests(docs: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``, to check an encoded corpus without storing it twice.

    The first digest is of the decimal ids with a space between, the second of the
    text that the ids decode to. Texts are handled one by one, so only the longest must fit in memory.
    """
    model = _model(model_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        sha = lambda text: hashlib.sha256(text.encode("utf-8", "replace")).hexdigest()
        for batch in batches:
            counts, digests, decoded = [], [], []
            for text in batch.column(1):
                ids = encoder.encode(text.as_py() or "")
                ids.append(encoder.end)
                counts.append(len(ids))
                digests.append(sha(" ".join(map(str, ids))))
                decoded.append(sha(encoder.library.decode(ids)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(digests, pa.string()),
                                              pa.array(decoded, pa.string())], ["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        run, f"id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string").withColumnRenamed("id", id_column)
