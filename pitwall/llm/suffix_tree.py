"""Scoring texts with a probabilistic suffix tree over words.

A state of the tree is a context: the last words before a token. A context is
kept where what follows it diverges from what follows the next shorter one: if
its occurrences are predicted better by each other than by the shorter context,
down to the words' own frequencies. Kept states smooth their counts with the
distribution of the next shorter kept context, and each token is scored by its
longest kept one.

The tree grows by one word of context at a time: kept contexts that occur again
with the word before them are extended, until none is left. The counts are too many to send
anywhere whole. Documents are kept in blocks; a block asks for the counts of just
the contexts it contains, packed by ranges of their hashes; one task per range
adds up what all blocks have, decides which contexts to keep and answers each
block. Each block asks for a word once, so no frequent word weighs on one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.common import Stored, as_bytes, pack, store, unpack

# Tokens of one block; a longer document is a block of its own.
BLOCK_TOKENS = 1_000_000
# Tokens whose contexts one task counts, about.
COUNTED_AT_ONCE = 2_000_000
# A key has the hash of the context above and that of the next word below.
NEXT_BITS = 24
ADDED = 0.1
# Weight of the shorter context in a state, in tokens.
SMOOTHING = 0.5
# Log10 by which a kept context predicts its own occurrences better than the shorter one, on average.
DIVERGENCE = 0.1
# Steps per power of ten in which blocks tell how likely a word is after the shorter context.
CHANCE_STEPS = 256
# The same in what a block keeps for itself.
KEPT_STEPS = 4096
END = b" "


class _Codes(dict):
    """Numbers for words in the order of their first use."""

    def __missing__(self, word: bytes) -> int:
        self[word] = len(self)
        return self[word]


def _numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and the place of each key among them.

    Sorts values with their places in the low bits, which is much faster than sorting places; a second pass settles the low bits.
    """
    low = np.uint64(len(keys).bit_length())
    rough = np.sort(keys >> low << low | np.arange(len(keys), dtype=np.uint64)) & ((np.uint64(1) << low) - np.uint64(1))
    order = rough.astype(np.int64)
    order = order[np.argsort(keys[order], kind="stable")]
    ordered = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    where = np.empty(len(keys), np.int64)
    where[order] = np.cumsum(new) - 1
    return ordered[new], where


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


@dataclass
class Block:
    """Documents as one run of token codes, each document closed by an end token (code 0)."""

    codes: np.ndarray
    lengths: np.ndarray
    learn: np.ndarray
    hashes: np.ndarray

    def places(self) -> np.ndarray:
        """Number of words before each token in its document."""
        return np.arange(len(self.codes)) - np.repeat(np.cumsum(self.lengths) - self.lengths, self.lengths)

    def keys(self, tokens: np.ndarray, depth: int) -> np.ndarray:
        """Key of each of the tokens with the ``depth`` words before it; the end token before a document is one of them."""
        own = self.hashes[self.codes]
        if not depth:
            return own[tokens]
        context = np.zeros(len(tokens), np.uint64)
        for back in range(1, depth + 1):
            context = _mixed(context + own[tokens - back])
        return context >> np.uint64(NEXT_BITS) << np.uint64(NEXT_BITS) | own[tokens] >> np.uint64(64 - NEXT_BITS)


def _context_of(keys: np.ndarray) -> np.ndarray:
    """Number of the context of each sorted key, from 0."""
    return np.concatenate(([0], np.cumsum(np.diff(keys >> np.uint64(NEXT_BITS)) != 0)))


def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array, Block]]:
    """Name, ids and tokens of each block of ``(id, text, learn)`` rows; the same rows give the same blocks."""
    number, ids, learn, runs, lengths, codes, kind = 0, [], [], [], [], _Codes({END: 0}), None

    def close() -> tuple[str, pa.Array, Block]:
        hashes = np.fromiter((xxhash.xxh64_intdigest(w) for w in codes), np.uint64, len(codes))
        name = f"{TaskContext.get().partitionId()}-{number}-{xxhash.xxh64_hexdigest(repr(ids))}"
        return name, pa.array(ids, kind), Block(np.concatenate(runs), np.array(lengths), np.array(learn, bool), hashes)

    for batch in batches:
        kind = batch.schema[0].type
        for doc, text, known in zip(batch.column(0).to_pylist(), as_bytes(batch.column(1)), batch.column(2).to_pylist()):
            words = text.lower().split()
            words.append(END)
            if runs and sum(lengths) + len(words) > BLOCK_TOKENS:
                yield close()
                number, ids, learn, runs, lengths, codes = number + 1, [], [], [], [], _Codes({END: 0})
            ids.append(doc)
            learn.append(bool(known))
            lengths.append(len(words))
            runs.append(np.fromiter(map(codes.__getitem__, words), np.int32, len(words)))
    if runs:
        yield close()


@dataclass
class Growth:
    """How far the tree has grown over a block.

    ``open`` are the tokens whose context may get longer, with their ``chance`` so
    far. ``repeated`` tells for every token whether it may occur twice with the
    words before it, which a longer context needs. ``known``, ``base`` and
    ``score`` are sums per document; ``score`` lacks the open tokens.
    """

    block: Block
    open: np.ndarray
    repeated: np.ndarray
    chance: np.ndarray
    known: np.ndarray
    base: np.ndarray
    score: np.ndarray

    SCHEMA = ("n_open bigint, lengths binary, learn binary, codes binary, hashes binary, marks binary, chance binary, "
              "known binary, base binary, score binary")

    @classmethod
    def start(cls, block: Block) -> Growth:
        n, none = len(block.codes), np.zeros(len(block.lengths))
        return cls(block, np.arange(n), np.ones(n, bool), np.ones(n), none, none, none)

    def pack(self, depth: int) -> list[pa.Array]:
        """Columns of :attr:`SCHEMA`, to be counted at ``depth`` next; at first the chances go by word, not by token."""
        chance = self.chance
        if depth < 2:
            chance = np.ones(len(self.block.hashes))
            chance[self.block.codes[self.open]] = self.chance
        marks = self.repeated.astype(np.uint64)
        marks[self.open] += np.uint64(2)
        whole = (self.block.lengths, self.block.learn, self.block.codes, self.block.hashes, marks,
                 np.clip(np.round(-KEPT_STEPS * np.log10(chance)), 0, 0xFFFF).astype(np.uint64), self.known, self.base.view(np.uint64), self.score.view(np.uint64))
        return [pa.array([len(self.open)], pa.int64()), *(pa.array([pack(x)], pa.binary()) for x in whole)]

    @classmethod
    def unpack(cls, row: dict, depth: int) -> Growth:
        get = lambda name: unpack(row[name])
        block = Block(get("codes").astype(np.int64), get("lengths").astype(np.int64), get("learn").astype(bool), get("hashes"))
        marks, chance = get("marks"), 10.0 ** (get("chance") / -KEPT_STEPS)
        tokens = np.flatnonzero(marks > 1)
        return cls(block, tokens, marks % 2 > 0, chance[block.codes[tokens]] if depth < 2 else chance,
                   get("known").astype(float), get("base").view(float), get("score").view(float))

    def grow(self, depth: int, totals: np.ndarray, sizes: np.ndarray, corpus: Corpus) -> Growth:
        """Take in the totals of this depth's keys and the sizes of its contexts (0: not kept), both in the order of the keys."""
        block, chance = self.block, self.chance
        keys, where = _numbered(block.keys(self.open, depth))
        total, known, base = totals[where].astype(float), self.known, self.base
        per_document = lambda tokens, x: np.bincount(np.repeat(np.arange(len(block.lengths)), block.lengths)[tokens], x, len(block.lengths))
        if depth:
            size = sizes[_context_of(keys)][where].astype(float)
            kept = size > 0
            chance = np.where(kept, (total + SMOOTHING * chance) / (size + SMOOTHING), chance)
        else:
            kept = np.ones(len(total), bool)
            chance = (total + ADDED) / (corpus.tokens + ADDED * (corpus.words + 1))
            known, base = per_document(self.open, total > 0), per_document(self.open, np.log10(chance))
        repeated = self.repeated & np.roll(self.repeated, 1)
        repeated[self.open] = total > 1
        # Before the first word of a document there is nothing more to add to a context.
        longer = kept & repeated[self.open - 1] & (block.places()[self.open] >= depth)
        score = self.score + per_document(self.open[~longer], np.log10(chance[~longer]))
        # Words that no longer context can contain are blanked, which leaves little to store.
        ahead = np.concatenate(([0], np.cumsum(repeated)))
        needed = ahead[np.minimum(np.arange(len(repeated)) + depth + 1, len(repeated))] > ahead[:-1]
        needed[self.open[longer]] = True
        codes = np.where(needed, block.codes, 0)
        used = np.bincount(codes, minlength=len(block.hashes)) > 0
        used[0] = True
        return Growth(Block(codes, block.lengths, block.learn, np.where(used, block.hashes, np.uint64(0))),
                      self.open[longer], repeated, chance[longer], known, base, score)


def _ask(depth: int, slices: int):
    """What each block needs to know: keys, own learning counts and chances so far, by range of the key."""
    bounds = np.array([(i << 64) // slices for i in range(1, slices)], np.uint64)
    # A range ends between two contexts, not within one.
    bounds = bounds >> np.uint64(NEXT_BITS) << np.uint64(NEXT_BITS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            if not row["n_open"]:
                continue
            grown = Growth.unpack(row, depth)
            keys, where = _numbered(grown.block.keys(grown.open, depth))
            weight = np.repeat(grown.block.learn, grown.block.lengths)[grown.open].astype(float)
            chance = np.ones(len(keys))
            chance[where] = grown.chance
            rare = np.clip(np.round(-CHANCE_STEPS * np.log10(chance)), 0, 0xFFFF).astype(np.uint64)
            counts = np.bincount(where, weight, len(keys)).astype(np.uint64) << np.uint64(16) | rare
            ends = np.searchsorted(keys, bounds).tolist()
            for part, (i, j) in enumerate(zip([0, *ends], [*ends, len(keys)])):
                if i < j:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([part], pa.int32()), pa.array([row["block"]]),
                         pa.array([pack(np.diff(keys[i:j], prepend=np.uint64(0)))], pa.binary()),
                         pa.array([pack(counts[i:j])], pa.binary())], ["part", "block", "keys", "counts"])
    return run


def kept_sizes(context: np.ndarray, totals: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Occurrences of each context, or 0 if it is not kept.

    ``totals`` says how often each word follows its ``context`` and ``shorter``
    the log10 chance of that word after the next shorter kept context. Each
    occurrence is predicted from all others.
    """
    size = np.bincount(context, totals)
    others = np.log10(np.maximum(totals - 1, 0) + SMOOTHING * 10.0 ** shorter) - shorter
    others = np.where(totals > 1, others, np.log10(SMOOTHING))
    gain = np.bincount(context, totals * others) / np.maximum(size, 1) - np.log10(np.maximum(size - 1, 0) + SMOOTHING)
    return np.where((size > 1) & (gain >= DIVERGENCE), size, 0)


def _answer(depth: int):
    """Add up a range and tell each block the totals of its keys and the sizes of its kept contexts."""
    def run(table: pa.Table) -> pa.Table:
        keys = [np.cumsum(unpack(k), dtype=np.uint64) for k in table.column("keys").to_pylist()]
        ends = np.cumsum([len(k) for k in keys]).tolist()
        known, where = _numbered(np.concatenate(keys))
        del keys
        counts = np.concatenate([unpack(c) for c in table.column("counts").to_pylist()])
        totals = np.bincount(where, counts >> np.uint64(16), len(known))
        spans = [where[i:j] for i, j in zip([0, *ends], ends)]
        sizes = [b""] * len(spans)
        if depth:
            shorter = np.zeros(len(known))
            shorter[where] = (counts & np.uint64(0xFFFF)) / -CHANCE_STEPS
            context = _context_of(known)
            size = kept_sizes(context, totals, shorter)
            sizes = [pack(size[c[np.diff(c, prepend=-1) != 0]]) for c in (context[s] for s in spans)]
        own = lambda x: pa.array([float(x)] + [0.0] * (len(spans) - 1), pa.float64())
        return pa.table({"block": table.column("block"), "part": table.column("part"), "sizes": pa.array(sizes, pa.binary()),
                         "totals": pa.array([pack(totals[s]) for s in spans], pa.binary()),
                         "tokens": own(totals.sum()), "words": own((totals > 0).sum())})
    return run


@dataclass(frozen=True)
class Corpus:
    """Tokens learnt from, and distinct words among them."""

    tokens: float
    words: float


def _grow(stored: Stored, depth: int, corpus: Corpus | None = None) -> tuple[Stored, Corpus]:
    """Blocks after contexts of ``depth`` words are counted, in place of those before."""
    blocks = stored.rows
    ranges = (blocks.agg(F.sum("n_open")).first()[0] or 0) // COUNTED_AT_ONCE + 1
    asked = blocks.drop("ids").mapInArrow(_ask(depth, ranges), "part int, block string, keys binary, counts binary")
    answers = asked.groupBy("part").applyInArrow(
        _answer(depth), "block string, part int, sizes binary, totals binary, tokens double, words double")
    if corpus is None:
        answers = store(answers, "counts")
        corpus = Corpus(*(x or 0.0 for x in answers.agg(F.sum("tokens"), F.sum("words")).first()))

    def grow(own: pa.Table, told: pa.Table) -> pa.Table:
        if not told.num_rows:
            return own
        told = told.sort_by("part")
        whole = lambda name: np.concatenate([unpack(x) for x in told.column(name).to_pylist()])
        grown = Growth.unpack(own.drop_columns("ids").to_pylist()[0], depth)
        grown = grown.grow(depth, whole("totals"), whole("sizes") if depth else None, corpus)
        return pa.Table.from_arrays([own.column("block"), own.column("ids"), *grown.pack(depth + 1)], own.column_names)

    told = answers.select("block", "part", "sizes", "totals")
    grown = Stored(blocks.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(grow, blocks.schema), "contexts", "block")
    stored.remove()
    return grown, corpus


def score_texts(docs: DataFrame, learn: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log10 probabilities of all texts under counts of the documents where ``learn`` is true.

    Returns per row the id, ``held_out``, ``n_tokens``, ``n_known`` (seen in
    learning), ``train_tokens``, ``base_score`` (single words) and ``score`` (the
    tree). A NULL or empty text is its end token alone; a NULL ``learn`` counts as
    held out; repeated rows are scored alike. With nothing to learn from every
    token has the same probability.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    kind = docs.schema[id_column].dataType.simpleString()
    columns = ["block", "ids", *(x.split()[0] for x in Growth.SCHEMA.split(", "))]

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, ids, block in read_blocks(batches):
            of_block = pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids)
            yield pa.RecordBatch.from_arrays([pa.array([name]), of_block, *Growth.start(block).pack(0)], columns)

    blocks = Stored(rows.mapInArrow(pack_blocks, f"block string, ids array<{kind}>, {Growth.SCHEMA}"), "blocks", "block")
    blocks, corpus = _grow(blocks, 0)
    depth = 0
    while blocks.rows.where("n_open > 0").take(1):
        depth += 1
        blocks, _ = _grow(blocks, depth, corpus)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, row in enumerate(batch.drop_columns("ids").to_pylist()):
                grown = Growth.unpack(row, depth + 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("ids").slice(i, 1).flatten(), pa.array(~grown.block.learn), pa.array(grown.block.lengths),
                     pa.array(grown.known.astype(np.int64)), pa.array(grown.base), pa.array(grown.score)],
                    ["id", "held_out", "n_tokens", "n_known", "base_score", "score"])

    scored = blocks.rows.mapInArrow(read, f"id {kind}, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double")
    return scored.select(F.col("id").alias(id_column), "held_out", "n_tokens", "n_known",
                         F.lit(int(corpus.tokens)).cast("long").alias("train_tokens"), "base_score", "score")
