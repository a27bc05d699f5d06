"""Phrases whose words stand together more often than chance, counted in quotient filters.

A phrase is packed into one number: that of its beginning, itself a frequent phrase,
and that of its last word. An invertible permutation spreads these numbers evenly; the
high bits of the result, the quotient, only say how many entries each slot of a filter
has, the other bits are stored in full as remainders next to their counts. So a filter takes few
bytes a phrase and loses none. Filters are sorted; those of all parts of the corpus are merged range by range.

Phrases grow by one word at a time. A phrase is counted only where the phrases
one word shorter at both ends are frequent, as no other can be frequent itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.common import Stored, as_bytes, pack, store, unpack

# Words of one block of texts; a longer text is a block of its own.
BLOCK_WORDS = 2_000_000
# Distinct words or phrases of blocks that one task merges, at most and about.
MERGED_AT_ONCE = 2_000_000
# Signs and line ends that no phrase reaches across.
BREAKS = b".,;:!?\n\x0b\x0c\r"
_SPLIT = bytes.maketrans(BREAKS + b"\t", b"\n" * len(BREAKS) + b" ")


@dataclass(frozen=True)
class Permutation:
    """An invertible mix of whole numbers of ``bits`` bits."""

    bits: int
    FACTOR = 0x9E3779B97F4A7C15

    def __post_init__(self) -> None:
        if self.bits > 64:
            raise OverflowError("too many frequent words and phrases to pack into 64 bits")

    def _times(self, x: np.ndarray, factor: int) -> np.ndarray:
        return (x * np.uint64(factor % (1 << 64))) & np.uint64((1 << self.bits) - 1)

    def mix(self, x: np.ndarray) -> np.ndarray:
        half = np.uint64((self.bits + 1) // 2)  # at least half, so that the shift undoes itself
        x = self._times(x, self.FACTOR)
        return self._times(x ^ (x >> half), self.FACTOR)

    def unmix(self, x: np.ndarray) -> np.ndarray:
        half, inverse = np.uint64((self.bits + 1) // 2), pow(self.FACTOR, -1, 1 << 64)
        x = self._times(x, inverse)
        return self._times(x ^ (x >> half), inverse)


@dataclass
class QuotientFilter:
    """Counts of distinct numbers below ``2**bits``, in sorted order."""

    keys: np.ndarray
    counts: np.ndarray

    def pack(self, bits: int) -> list[bytes]:
        """Entries per quotient, remainders and counts."""
        remainder_bits = max(0, bits - max(1, len(self.keys)).bit_length())
        slots = np.bincount((self.keys >> np.uint64(remainder_bits)).astype(np.int64))
        return [bytes([remainder_bits]) + pack(slots), pack(self.keys & np.uint64((1 << remainder_bits) - 1)), pack(self.counts)]

    @classmethod
    def unpack(cls, slots: bytes, remainders: bytes, counts: bytes) -> QuotientFilter:
        entries = unpack(slots[1:]).astype(np.int64)
        quotients = np.repeat(np.arange(len(entries), dtype=np.uint64), entries)
        return cls(quotients << np.uint64(slots[0]) | unpack(remainders), unpack(counts))

    @staticmethod
    def merge(filters: list[QuotientFilter]) -> tuple[QuotientFilter, np.ndarray]:
        """All filters in one, and the place in it of every entry of each in turn."""
        keys, where = np.unique(np.concatenate([f.keys for f in filters]), return_inverse=True)
        counts = np.bincount(where, np.concatenate([f.counts for f in filters]), len(keys))
        return QuotientFilter(keys, counts.astype(np.int64)), where


def split_words(text: bytes) -> list[bytes]:
    """Lower-cased (A-Z) words, with a line end for each break and empty strings to pass over."""
    return text.lower().translate(_SPLIT).replace(b"\n", b" \n ").split(b" ")


class _Codes(dict):
    """Numbers for the words of one language, in the order of their first use in a block."""

    def __init__(self, names: list[bytes], lang: str) -> None:
        super().__init__({b"": -1, b"\n": 0})
        self.names, self.prefix = names, lang.encode() + b" "

    def __missing__(self, word: bytes) -> int:
        self.names.append(self.prefix + word)  # a word has no space, so the last one ends the language
        self[word] = len(self.names)
        return self[word]


def _hashes(names: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, names), np.uint64, len(names))


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as word codes, and the names of the words (language and word) with their counts, by hash."""
    number, size, runs, names, langs = 0, 0, [], [], {}

    def close() -> pa.RecordBatch:
        codes, order = np.concatenate(runs), np.argsort(_hashes(names), kind="stable")
        place = np.zeros(len(names) + 1, np.int64)
        place[order + 1] = np.arange(1, len(names) + 1)
        codes = place[codes]
        counts = np.bincount(codes, minlength=len(names) + 1)[1:]
        totals = {lang: int(counts[place[[c for c in known.values() if c > 0]] - 1].sum()) for lang, known in langs.items()}
        name = f"{TaskContext.get().partitionId()}-{number}-{xxhash.xxh64_hexdigest(codes.tobytes())}"
        return pa.RecordBatch.from_arrays(
            [pa.array([name]), pa.array([len(names)]), pa.array([int(np.count_nonzero(codes))]), pa.array([pack(codes)], pa.binary()),
             pa.array([[names[i] for i in order.tolist()]], pa.list_(pa.binary())), pa.array([pack(counts)], pa.binary()),
             pa.array([list(totals.items())], pa.map_(pa.string(), pa.int64()))],
            ["block", "n_names", "n_words", "codes", "names", "counts", "totals"])

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), as_bytes(batch.column(1))):
            parts = split_words(text)
            if runs and size + len(parts) > BLOCK_WORDS:
                yield close()
                number, size, runs, names, langs = number + 1, 0, [], [], {}
            if lang not in langs:
                langs[lang] = _Codes(names, lang)
            codes = np.fromiter(map(langs[lang].__getitem__, parts), np.int32, len(parts))
            runs += [codes[codes >= 0], np.zeros(1, np.int32)]
            size += len(parts)
    if runs:
        yield close()


def _ask_words(ranges: int):
    """The words of each block and their counts, cut into ranges of the hash."""
    bounds = np.array([(i << 64) // ranges for i in range(1, ranges)], np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                names, counts = batch.column(1)[row].as_py(), unpack(batch.column(2)[row].as_py())
                ends = np.searchsorted(_hashes(names), bounds).tolist()
                for part, (i, j) in enumerate(zip([0, *ends], [*ends, len(names)])):
                    if i < j:
                        own = names[i:j]
                        lengths, text = np.fromiter(map(len, own), np.int64, len(own)), zstandard.compress(b"".join(own), 1)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([part], pa.int32()), batch.column(0).slice(row, 1), pa.array([pack(lengths)], pa.binary()),
                             pa.array([text], pa.binary()), pa.array([pack(counts[i:j])], pa.binary())],
                            ["part", "block", "lengths", "names", "counts"])
    return run


def _merge_words(ranges: int, least: int):
    """Add up a range of words. Each block gets the numbers of its frequent ones; a row without a block names them."""
    def run(table: pa.Table) -> pa.Table:
        part, rows = table.column("part")[0].as_py(), table.num_rows
        lengths = [unpack(x) for x in table.column("lengths").to_pylist()]
        ends = np.cumsum([0, *map(len, lengths)]).tolist()
        offsets = np.concatenate(([0], np.cumsum(np.concatenate(lengths)))).astype(np.int64)
        text = b"".join(map(zstandard.decompress, table.column("names").to_pylist()))
        names = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(text)])
        coded = names.dictionary_encode()
        where = coded.indices.to_numpy()
        counts = np.bincount(where, np.concatenate([unpack(x) for x in table.column("counts").to_pylist()])).astype(np.int64)
        frequent = counts >= least
        numbers = np.where(frequent, np.cumsum(frequent) * ranges + part, 0).astype(np.uint64)
        known = coded.dictionary.filter(pa.array(frequent)).to_pylist()
        known = [(n, *name.rsplit(b" ", 1), c) for n, name, c in zip(numbers[frequent].tolist(), known, counts[frequent].tolist())]
        found = [(n, lang.decode(), word.decode(), c) for n, lang, word, c in known]
        kind = pa.list_(pa.struct([("number", pa.int64()), ("lang", pa.string()), ("word", pa.string()), ("n", pa.int64())]))
        return pa.table({
            "part": pa.array([part] * (rows + 1), pa.int32()), "block": pa.array([*table.column("block").to_pylist(), None], pa.string()),
            "numbers": pa.array([pack(numbers[where[i:j]]) for i, j in zip(ends, ends[1:])] + [None], pa.binary()),
            "words": pa.array([None] * rows + [[dict(zip(("number", "lang", "word", "n"), x)) for x in found]], kind)})
    return run


def _number(own: pa.Table, told: pa.Table) -> pa.Table:
    """Numbers of frequent words in place of the codes of a block."""
    if not own.num_rows:
        return pa.table({"block": own.column("block"), "words": pa.array([], pa.binary()), "phrases": pa.array([], pa.binary())})
    codes = unpack(own.column("codes")[0].as_py()).astype(np.int64)
    numbers = np.concatenate([np.zeros(1, np.uint64), *map(unpack, told.sort_by("part").column("numbers").to_pylist())])[codes]
    return Texts(numbers, numbers).pack(own.column("block"), 2)


@dataclass
class Texts:
    """Numbers of the frequent words of a block and of the frequent phrases that begin at each, 0 for none."""

    words: np.ndarray
    phrases: np.ndarray

    def longer(self, size: int, word_bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Where phrases of ``size`` words may be frequent, and what they are packed into."""
        at = np.flatnonzero(self.phrases[:max(0, len(self.phrases) - size + 1)])
        at = at[(self.phrases[at + 1] > 0) & (self.words[at + size - 1] > 0)]
        return at, self.phrases[at] << np.uint64(word_bits) | self.words[at + size - 1]

    def pack(self, block: pa.ChunkedArray, size: int) -> pa.Table:
        """A row with what phrases of ``size`` words and more need; the rest is blanked, which leaves little to store."""
        at, _ = self.longer(size, 0)
        words, phrases = np.zeros((2, len(self.words)), np.uint64)
        words[at + size - 1] = self.words[at + size - 1]
        phrases[at], phrases[at + 1] = self.phrases[at], self.phrases[at + 1]
        # Phrases of one word are the words themselves.
        return pa.table({"block": block, "words": pa.array([pack(words) if size > 2 else None], pa.binary()),
                         "phrases": pa.array([pack(phrases)], pa.binary())})

    @classmethod
    def unpack(cls, words: bytes | None, phrases: bytes) -> Texts:
        begun = unpack(phrases)
        return cls(begun if words is None else unpack(words), begun)


def _ask(size: int, word_bits: int, mixed: Permutation, ranges: int):
    """The filter of each block, cut into ranges of quotients."""
    bounds = [(i << mixed.bits) // ranges for i in range(ranges + 1)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            _, packed = Texts.unpack(row["words"], row["phrases"]).longer(size, word_bits)
            keys, counts = np.unique(mixed.mix(packed), return_counts=True)
            ends = np.searchsorted(keys, np.array(bounds[1:-1], np.uint64)).tolist()
            for part, (i, j) in enumerate(zip([0, *ends], [*ends, len(keys)])):
                if i < j:
                    entries = QuotientFilter(keys[i:j] - np.uint64(bounds[part]), counts[i:j])
                    columns = entries.pack((bounds[part + 1] - bounds[part] - 1).bit_length())
                    yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([row["block"]]), *(
                        pa.array([c], pa.binary()) for c in columns)], ["part", "block", "slots", "remainders", "counts"])
    return run


def _merge(mixed: Permutation, ranges: int, least: int):
    """Add up a range. Each block gets the numbers of its frequent phrases; a row without a block has what they stand for."""
    def run(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        filters = [QuotientFilter.unpack(r["slots"], r["remainders"], r["counts"]) for r in rows]
        total, where = QuotientFilter.merge(filters)
        part, frequent = rows[0]["part"], total.counts >= least
        numbers = np.where(frequent, np.cumsum(frequent) * ranges + part, 0).astype(np.uint64)
        ends = np.cumsum([0, *(len(f.keys) for f in filters)]).tolist()
        first = np.uint64((part << mixed.bits) // ranges)
        found = [pack(numbers[where[i:j]]) for i, j in zip(ends, ends[1:])]
        return pa.table({
            "part": pa.array([part] * (len(rows) + 1), pa.int32()), "block": pa.array([r["block"] for r in rows] + [None], pa.string()),
            "numbers": pa.array(found + [pack(numbers[frequent])], pa.binary()),
            "packed": pa.array([None] * len(rows) + [pack(mixed.unmix(total.keys[frequent] + first))], pa.binary()),
            "counts": pa.array([None] * len(rows) + [pack(total.counts[frequent])], pa.binary()),
            "largest": pa.array([0] * len(rows) + [int(numbers.max(initial=0))], pa.int64())})
    return run


def _unfold(word_bits: int):
    """One row per frequent phrase: number, beginning, last word and count."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            numbers, packed, counts = (unpack(row[c]) for c in ("numbers", "packed", "counts"))
            columns = [numbers, packed >> np.uint64(word_bits), packed & np.uint64((1 << word_bits) - 1), counts]
            for at in range(0, len(numbers), 50_000):
                yield pa.RecordBatch.from_arrays([pa.array(c[at:at + 50_000].astype(np.int64)) for c in columns],
                                                 ["number", "beginning", "last", "n"])
    return run


def _grow(size: int, word_bits: int, mixed: Permutation):
    """Put the numbers of frequent phrases of ``size`` words in place of those one word shorter."""
    def run(own: pa.Table, told: pa.Table) -> pa.Table:
        if not own.num_rows:
            return own
        texts = Texts.unpack(*(own.column(c)[0].as_py() for c in ("words", "phrases")))
        at, packed = texts.longer(size, word_bits)
        found = np.zeros(len(texts.words), np.uint64)
        if len(at):
            _, where = np.unique(mixed.mix(packed), return_inverse=True)
            numbers = np.concatenate([unpack(x) for x in told.sort_by("part").column("numbers").to_pylist()])
            found[at] = numbers[where]
        return Texts(texts.words, found).pack(own.column("block"), size + 1)
    return run


def frequent_phrases(docs: DataFrame, least: int = 100, longest: int = 5, text_column: str = "text",
                     lang_column: str = "lang") -> tuple[DataFrame, DataFrame]:
    """Every phrase of up to ``longest`` words that occurs ``least`` times, and the number of words per language.

    Returns ``(lang, words, n)`` with the words as an array, and ``(lang, total)``.
    """
    texts = docs.select(F.coalesce(F.col(lang_column).cast("string"), F.lit("und")).alias("lang"), F.col(text_column).alias("text"))
    raw = Stored(texts.mapInArrow(_read_blocks, "block string, n_names bigint, n_words bigint, codes binary, names array<binary>, "
                                                "counts binary, totals map<string, bigint>"), "texts")
    totals = store(raw.rows.select(F.explode("totals").alias("lang", "total")).groupBy("lang").agg(F.sum("total").alias("total")), "totals")
    n_names, n_words = (n or 0 for n in raw.rows.agg(F.sum("n_names"), F.sum("n_words")).first())
    ranges = n_names // MERGED_AT_ONCE + 1
    asked = raw.rows.select("block", "names", "counts").mapInArrow(
        _ask_words(ranges), "part int, block string, lengths binary, names binary, counts binary")
    merged = store(asked.groupBy("part").applyInArrow(
        _merge_words(ranges, least), "part int, block string, numbers binary, words array<struct<number bigint, lang string, word string, n bigint>>"), "merged")
    words = store(merged.where("block IS NULL").select(F.inline("words")), "words")
    largest = words.agg(F.max("number")).first()[0] or 1
    ranges, word_bits = n_words // MERGED_AT_ONCE + 1, largest.bit_length()
    told = merged.where("block IS NOT NULL").select("block", "part", "numbers")
    state = "block string, words binary, phrases binary"
    blocks = Stored(raw.rows.select("block", "codes").groupBy("block").cogroup(told.groupBy("block")).applyInArrow(_number, state), "numbers")
    raw.remove()

    phrases = [words.select("number", "lang", F.array("word").alias("words"), "n")]
    for size in range(2, longest + 1):
        mixed = Permutation(word_bits + largest.bit_length())
        asked = blocks.rows.mapInArrow(_ask(size, word_bits, mixed, ranges), "part int, block string, slots binary, remainders binary, counts binary")
        merged = store(asked.groupBy("part").applyInArrow(
            _merge(mixed, ranges, least), "part int, block string, numbers binary, packed binary, counts binary, largest bigint"), "merged")
        longer = merged.where("block IS NULL").mapInArrow(_unfold(word_bits), "number bigint, beginning bigint, last bigint, n bigint")
        begin = phrases[-1].select(F.col("number").alias("beginning"), "lang", "words")
        last = words.select(F.col("number").alias("last"), "word")
        phrases.append(store(longer.join(begin, "beginning").join(last, "last").select(
            "number", "lang", F.array_append("words", F.col("word")).alias("words"), "n"), "phrases"))
        largest = merged.agg(F.max("largest")).first()[0] or 0
        if size == longest or not largest:
            break

        told = merged.where("block IS NOT NULL").select("block", "part", "numbers")
        grown = Stored(blocks.rows.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(_grow(size, word_bits, mixed), state), "numbers")
        blocks.remove()
        blocks = grown
    found = phrases[0].drop("number")
    for table in phrases[1:]:
        found = found.unionByName(table.drop("number"))
    return found, totals


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, best: int = 2000, covered_percent: int = 100,
                 text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """The ``best`` phrases of each language by how far their words attract each other.

    Cut into two parts that occur ``l`` and ``r`` times, a phrase seen ``a`` times among
    ``n`` words scores ``1000 * a * n / (l * r)``, rounded down; its weakest cut counts. Left out are
    phrases within a longer one that occurs at least ``covered_percent`` of their times. Ties go to
    the more frequent phrase, then to the first in byte order. Returns ``lang``, ``rank``,
    ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    A NULL or empty text has no words, a NULL language is ``und``, repeated rows count as often as they
    occur, and a table without frequent phrases gives no rows. Counts and scores are exact.
    """
    found, totals = frequent_phrases(docs, least, longest, text_column, lang_column)
    text = lambda words: F.array_join(words, " ")
    known = store(found.select("lang", text("words").alias("phrase"), "words", "n"), "phrases")
    candidates = known.where(F.size("words") > 1).withColumnRenamed("n", "a")
    size = F.size("words")
    parts = candidates.where(size > 2).select("lang", "a", "words", F.explode(F.sequence(F.lit(2), size - 1)).alias("length")).select(
        "lang", "a", "words", "length", F.explode(F.sequence(F.lit(1), size - F.col("length") + 1)).alias("start"))
    covered = parts.groupBy("lang", text(F.slice("words", F.col("start"), F.col("length"))).alias("phrase")).agg(F.max("a").alias("within"))
    open_ones = candidates.join(covered, ["lang", "phrase"], "left").where(
        F.col("within").isNull() | (100 * F.col("within") < covered_percent * F.col("a"))).drop("within")
    cuts = open_ones.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", text(F.slice("words", F.lit(1), F.col("k"))).alias("left"),
        text(F.slice("words", F.col("k") + 1, size - F.col("k"))).alias("right"))
    scored = (cuts.join(known.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
              .join(known.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
              .join(totals.withColumnRenamed("total", "n"), "lang"))
    exact = {c: F.col(c).cast("decimal(19,0)") for c in "alnr"}
    scored = scored.withColumns({"above": exact["a"] * exact["n"] * 1000, "below": exact["l"] * exact["r"]})
    weakest = scored.withColumn("score", F.expr("above div below")).groupBy("lang", "phrase").agg(
        F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.col("cut.score").desc(), F.col("cut.a").desc(), "phrase")
    return weakest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "cut.a", "cut.l", "cut.r", "cut.n", "cut.score")
