"""Training documents that contain test items of a benchmark.

The test items are indexed, the documents are the queries: every passage of every
document is searched in a BM25 inverted index of the items. Scores are shares of
what an item scores against itself, so one threshold suits long and short items.
Block-max WAND skips items that cannot reach it: postings are cut into blocks of
items, the largest weight of a term in each block is known, and a block whose
maxima do not add up is passed over unread. Every item above the threshold is
then verified word by word: the passage must hold both its question and its answer.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from pitwall.llm.common import store

WORD = re.compile(r"\w+")
K1, B = 1.2, 0.75
LEAST_SCORE = 0.75
SHINGLE_WORDS = 5
LEAST_OVERLAP = 0.8
# Items in one block of postings, and in one index that is sent to all tasks; more items take more passes.
BLOCK_ITEMS = 4
INDEX_ITEMS = 2048


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def shingles(words: list[str]) -> set[tuple[str, ...]]:
    """Runs of five words; a shorter text is one run."""
    return {tuple(words[i:i + SHINGLE_WORDS]) for i in range(max(1, len(words) - SHINGLE_WORDS + 1))} if words else set()


class ItemIndex:
    """BM25 postings of test items, with the largest weight per term and block of items."""

    def __init__(self, items: list[tuple], total: int | None = None, mean: float | None = None,
                 holders: dict[str, int] | None = None) -> None:
        """``items`` has ``(id, question, answer)``; items without words cannot be found.

        Where they are part of more items, ``total``, ``mean`` and ``holders`` are the number of all items, their mean
        length and how many hold each word.
        """
        split = [(i, words_of(q), words_of(a)) for i, q, a in items]
        self.items = [(i, q, a) for i, q, a in split if q or a]
        lengths = [len(q) + len(a) for _, q, a in self.items]
        counts = [Counter(q + a) for _, q, a in self.items]
        if holders is None:
            total, mean, holders = len(counts), sum(lengths) / max(1, len(lengths)), Counter(t for c in counts for t in c)
        self.postings: dict[str, list[tuple[int, float]]] = defaultdict(list)
        for at, (count, length) in enumerate(zip(counts, lengths)):
            weight = {t: math.log(1 + (total - holders[t] + 0.5) / (holders[t] + 0.5))
                      * n * (K1 + 1) / (n + K1 * (1 - B + B * length / mean)) for t, n in count.items()}
            own = sum(weight.values())
            for term, w in weight.items():
                self.postings[term].append((at, w / own))
        self.terms = {t: i for i, t in enumerate(self.postings)}
        self.names = list(self.postings)
        blocks = -(-len(self.items) // BLOCK_ITEMS)
        self.maxima = np.zeros((len(self.terms), blocks), np.float32)
        for term, held in self.postings.items():
            for at, w in held:
                row = self.maxima[self.terms[term]]
                row[at // BLOCK_ITEMS] = max(row[at // BLOCK_ITEMS], w * 1.0001)
        # A passage must hold the longest item whole, wherever the item begins.
        self.stride = max(lengths, default=1)

    def search(self, terms: list[int], least: float) -> list[int]:
        """All items that score at least ``least`` against the distinct ``terms`` (block-max WAND)."""
        lists = [[self.postings[self.names[t]], 0, float(self.maxima[t].max()), self.maxima[t]] for t in terms]
        found = []
        while lists:
            lists.sort(key=lambda x: x[0][x[1]][0])
            bound, pivot = 0.0, None
            for i, entry in enumerate(lists):
                bound += entry[2]
                if bound >= least:
                    pivot = i
                    break
            if pivot is None:
                break
            item = lists[pivot][0][lists[pivot][1]][0]
            block = item // BLOCK_ITEMS
            # Lists at the same item as the pivot take part; those before it may still reach its block.
            while pivot + 1 < len(lists) and lists[pivot + 1][0][lists[pivot + 1][1]][0] == item:
                pivot += 1
            if sum(entry[3][block] for entry in lists[:pivot + 1]) < least:
                target = (block + 1) * BLOCK_ITEMS
                if pivot + 1 < len(lists):
                    target = min(target, lists[pivot + 1][0][lists[pivot + 1][1]][0])
            elif lists[0][0][lists[0][1]][0] == item:
                if sum(entry[0][entry[1]][1] for entry in lists[:pivot + 1]) >= least:
                    found.append(item)
                target = item + 1
            else:
                target = item
            for entry in lists[:pivot + 1]:
                entry[1] = bisect_left(entry[0], (target,), entry[1])
            lists = [entry for entry in lists if entry[1] < len(entry[0])]
        return found

    def matches(self, text: str | None) -> list[tuple[int, float, float]]:
        """``(item, question overlap, answer overlap)`` of every item that the text contains."""
        words = words_of(text)
        if not words or not self.items:
            return []
        codes = np.fromiter(map(self.terms.get, words, repeat(len(self.terms))), np.int64, len(words))
        place = np.flatnonzero(codes < len(self.terms))
        found: dict[int, tuple[float, float]] = {}
        # Passages are two strides long and begin at every stride: first the even ones, then the odd ones.
        for shift in (0, self.stride) if len(words) > self.stride else (0,):
            inside = place[place >= shift]
            once = np.unique((inside - shift) // (2 * self.stride) * len(self.terms) + codes[inside])
            passage, terms = np.divmod(once, len(self.terms))
            if not len(once):
                continue
            starts = np.concatenate(([0], np.flatnonzero(passage[1:] != passage[:-1]) + 1))
            reach = np.add.reduceat(self.maxima[terms], starts, axis=0).max(axis=1) >= LEAST_SCORE
            ends = np.append(starts[1:], len(terms))
            for i in np.flatnonzero(reach).tolist():
                begin = shift + int(passage[starts[i]]) * 2 * self.stride
                self._verify(self.search(terms[starts[i]:ends[i]].tolist(), LEAST_SCORE),
                             words[begin:begin + 2 * self.stride], found)
        return [(item, *overlaps) for item, overlaps in found.items()]

    def _verify(self, items: list[int], passage: list[str], found: dict[int, tuple[float, float]]) -> None:
        """Note the items of which the passage has both question and answer."""
        held = shingles(passage) if items else set()
        for item in items:
            overlaps = tuple(self._overlap(part, passage, held) for part in self.items[item][1:])
            if min(overlaps) >= LEAST_OVERLAP and overlaps > found.get(item, (0.0, 0.0)):
                found[item] = overlaps

    @staticmethod
    def _overlap(part: list[str], passage: list[str], held: set[tuple[str, ...]]) -> float:
        """Share of the runs of a question or answer that the passage has; 1 for an empty part."""
        if len(part) < SHINGLE_WORDS:
            n = len(part)
            return float(any(passage[i:i + n] == part for i in range(len(passage) - n + 1)))
        own = shingles(part)
        return len(own & held) / len(own)


def question_and_answer(items: DataFrame, id_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """``(id, question, answer)`` of items kept as one text: the answer is the last sentence, if there are several."""
    text = F.trim(F.coalesce(F.col(text_column), F.lit("")))
    answer = F.regexp_extract(text, r"(?s)[.?!\n]\s*([^.?!\n]+[.?!]*)$", 1)
    return items.select(F.col(id_column), F.substring(text, F.lit(1), F.length(text) - F.length(answer)).alias("question"),
                        answer.alias("answer"))


def contained_items(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document and test item found in it: both ids and how much of question and answer it has.

    ``items`` has an id, a question and an answer. They are indexed in parts of
    ``INDEX_ITEMS``, each of which all documents are searched against; words are weighed over all items. NULL and
    empty texts contain nothing, items without words are never found, rows that
    repeat are reported as often as they occur, and empty tables give no rows.
    """
    item_id, question, answer = items.columns
    kinds = [docs.schema[id_column].dataType.simpleString(), items.schema[item_id].dataType.simpleString()]
    id_type = to_arrow_type(items.schema[item_id].dataType)
    narrow = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    # Parts by hash keep every index near its intended size; only one part at a time is on the driver.
    items = items.distinct()
    parts = -(-items.count() // INDEX_ITEMS) or 1
    words = F.udf(lambda q, a: words_of(q) + words_of(a), "array<string>")
    texts = items.select(F.pmod(F.xxhash64(item_id, question), F.lit(parts)).alias("part"), words(question, answer).alias("words"))
    total, mean = texts.where("size(words) > 0").agg(F.count("*"), F.avg(F.size("words"))).first()
    held = store(texts.select("part", F.explode(F.array_distinct("words")).alias("word")).groupBy("word").agg(
        F.count("*").alias("holders"), F.collect_set("part").alias("parts")), "item-words")
    found = None
    for part in range(parts):
        chosen = items.where(F.pmod(F.xxhash64(item_id, question), F.lit(parts)) == part)
        holders = dict(map(tuple, held.where(F.array_contains("parts", F.lit(part).cast("long"))).select("word", "holders").collect()))
        index = docs.sparkSession.sparkContext.broadcast(
            ItemIndex([tuple(r) for r in chosen.orderBy(item_id, question, answer).collect()], total, mean, holders))

        def run(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(i, index.value.items[item][0], q, a) for i, text in enumerate(batch.column(1).to_pylist())
                        for item, q, a in index.value.matches(text)]
                at, ids, q, a = zip(*rows) if rows else ((), (), (), ())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(at, pa.int64())), pa.array(ids, id_type), pa.array(q, pa.float64()), pa.array(a, pa.float64())],
                    ["id", "item", "question_overlap", "answer_overlap"])

        rows = narrow.mapInArrow(run, f"id {kinds[0]}, item {kinds[1]}, question_overlap double, answer_overlap double")
        found = rows if found is None else found.union(rows)
    return found.withColumnsRenamed({"id": id_column, "item": item_id})


def without_items(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` without those that contain a test item; a document's id decides for all its rows.

    Documents with a NULL id stay only if no such document contains an item.
    """
    leaked = contained_items(docs, items, id_column, text_column).select(F.col(id_column).alias("_leaked")).distinct()
    return docs.join(leaked, docs[id_column].eqNullSafe(leaked["_leaked"]), "left_anti")
