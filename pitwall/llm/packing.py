"""Packing tokenised documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents and attention cost (the sum
of squared lengths, as documents in one sequence attend only to themselves).
Pieces are placed from the longest to the shortest, each into the open sequence
that is left with the smallest weighted norm of residual capacities, among those
where it fits under every capacity. Pieces are dealt to tasks of bounded size
and packed there, so one sequence at most per task stays badly filled.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from pitwall.llm.common import store

# Pieces that one task packs.
PIECES_PER_TASK = 1 << 13
# Distinct words whose ids a worker remembers, twice over: a full memory stays readable until the next is full.
REMEMBERED_WORDS = 500_000
# How much leftover tokens, documents and attention cost count when a sequence is chosen.
WEIGHTS = (1.0, 0.001, 0.001)


class _ByteLetters(dict):
    """How a byte-level vocabulary spells each character, by code point; filled on first use."""

    def __missing__(self, code: int) -> str:
        self[code] = "".join(w for w, _ in ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(code)))
        return self[code]


class WordEncoder:
    """Token ids of a text, encoding each distinct word once.

    Where the tokenizer drops white space, a text's ids are those of its words in
    order, and most words repeat. If it also lower-cases and separates letters
    from other signs, a new word of Latin letters goes straight to the merge
    rules. Both traits are tested on samples; other tokenizers get whole texts.
    """

    SAMPLES = ("Rain's one", "Été, naïve", "42nd don't", "x,y ...", "ÅÆ\nſtraße.")

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.letters = _ByteLetters()
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        words = [w for text in self.SAMPLES for w in text.split()]
        self.by_word = all(self._whole(t) == b"".join(map(self._whole, t.split())) for t in self.SAMPLES)
        self.by_letters = self.by_word and all(
            self._whole(w) == self._merged(w) for w in words if w.isalpha()) and self._whole("One.") == (
            self._merged("One") + self._whole("."))

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _merged(self, word: str) -> bytes:
        word = word.lower()
        spelled = word if word.isascii() else word.translate(self.letters)
        return array("I", [t.id for t in self.model.tokenize(spelled)]).tobytes()

    def _word(self, word: str) -> bytes:
        """Ids of a word that is not in the recent memory, put there."""
        ids = self.older.get(word)
        if ids is None:
            core = word.rstrip(".,")
            if self.by_letters and core.isalpha() and max(core) < "\u0250":
                plain = core.lower()
                ids = self._merged(plain) if plain == word else self._known(plain) + self._known(word[len(core):])
            else:
                ids = self._whole(word)
        self.recent[word] = ids
        return ids

    def _known(self, word: str) -> bytes:
        return (self.recent.get(word) or self._word(word)) if word else b""

    def ids(self, text: str) -> bytes:
        """The ids as unsigned 32-bit integers in the machine's (little-endian) order."""
        if not self.by_word:
            return self._whole(text)
        if len(self.recent) > REMEMBERED_WORDS:
            self.older, self.recent = self.recent, {}
        known, word = self.recent.get, self._word
        return b"".join([known(w) or word(w) for w in text.replace("\n", " ").split(" ") if w])


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def token_pieces(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text",
                 max_tokens: int = 2048, end_id: int = 0) -> DataFrame:
    """Each document's ids plus ``end_id``, cut into pieces of ``max_tokens`` where longer.

    Returns the id, ``piece`` (from 0), ``start``, ``length``, ``ids`` (little-endian
    unsigned 32-bit) and ``ids_crc32``. A NULL or empty text has the end id alone.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _encoder(definition), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows: list[tuple] = []
                part = batch.slice(at, 256)
                for doc, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    ids = encoder.ids(text or "") + end
                    for i, start in enumerate(range(0, len(ids), 4 * max_tokens)):
                        piece = ids[start:start + 4 * max_tokens]
                        rows.append((doc, i, start // 4, len(piece) // 4, piece, zlib.crc32(piece)))
                types = [part.schema[0].type, pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                                 ["id", "piece", "start", "length", "ids", "ids_crc32"])

    kind = docs.schema[id_column].dataType.simpleString()
    pieces = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        run, f"id {kind}, piece int, start bigint, length bigint, ids binary, ids_crc32 bigint")
    return pieces.withColumnRenamed("id", id_column)


def best_fit(lengths: np.ndarray, capacity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece; ``lengths`` must not increase.

    ``capacity`` has the tokens, documents and attention cost of a sequence. A
    piece over a capacity by itself gets a sequence of its own.
    """
    weights = np.array(WEIGHTS) / capacity ** 2
    left = np.empty((len(lengths), 3))
    open_ids = np.empty(len(lengths), np.int64)
    sequence, offset = np.empty(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    shortest, opened, used = lengths[-1] if len(lengths) else 0, 0, 0
    for i, length in enumerate(lengths.tolist()):
        need = np.array([length, 1, length * length], float)
        after = left[:used] - need
        fits = (after >= 0).all(axis=1)
        if fits.any():
            at = int(np.where(fits, after ** 2 @ weights, np.inf).argmin())
            sequence[i], offset[i] = open_ids[at], capacity[0] - left[at, 0]
            left[at] = after[at]
        else:
            at, used = used, used + 1
            sequence[i], open_ids[at], left[at] = opened, opened, capacity - need
            opened += 1
        if left[at, 0] < shortest or left[at, 1] < 1:  # full: the last open one takes its place
            used -= 1
            left[at], open_ids[at] = left[used], open_ids[used]
    return sequence, offset


def pack(pieces: DataFrame, id_column: str = "doc_id", max_tokens: int = 2048, max_documents: int | None = None,
         max_attention: int | None = None) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, in sequences within every capacity.

    Needs the columns of :func:`token_pieces`; others are kept. Without
    ``max_documents`` and ``max_attention`` these capacities are as large as the
    tokens allow and never open a sequence more. Equal lengths are placed in the
    order of id, piece and checksum, so a repeated task packs the same way.
    """
    capacity = np.array([max_tokens, max_documents or max_tokens, max_attention or max_tokens ** 2], float)
    keys = ["length", id_column, "piece", "ids_crc32"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = [b for b in batches if b.num_rows]
        if not got:
            return
        table = pa.Table.from_batches(got).sort_by([(k, "descending") for k in keys])
        sequence, offset = best_fit(table.column("length").to_numpy(), capacity)
        sequence += TaskContext.get().partitionId() << 33
        table = table.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))
        yield from table.to_batches(max_chunksize=10_000)

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    tasks = -(-pieces.count() // PIECES_PER_TASK) or 1
    return pieces.repartition(tasks).mapInArrow(run, f"{kinds}, sequence_id bigint, offset bigint")


def packed_documents(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text",
                     max_tokens: int = 2048) -> DataFrame:
    """Where each piece of each document lies: id, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``.

    Every row gives at least one piece: NULL and empty texts have the end id
    alone, repeated rows and ids are packed as often as they occur, and an empty
    table gives no rows. The ids themselves come from :func:`token_pieces`, which
    is cheap to join on when sequences are written.
    """
    pieces = token_pieces(docs, tokenizer_file, id_column, text_column, max_tokens).drop("ids")
    return pack(store(pieces, "pieces"), id_column, max_tokens)
