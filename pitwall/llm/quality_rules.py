"""Quality rules for documents, in DataFrame functions only.

Counts of words, signs and repeats reject plain junk. What passes is compared
with text that is known to be good: words and pairs of neighbouring word shapes
are hashed into buckets, one multinomial over the buckets is fitted to trusted
documents and one to the whole corpus, and a document's score is the mean
log-likelihood ratio of its features. The mean does not depend on length, and a
fixed threshold decides every document the same way each time.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.common import SPACE_CLASS

BUCKETS = 1 << 12
WINDOW = 5
# Trusted documents that the target is fitted to: their ids are sent to all tasks.
MAX_TRUSTED = 20_000
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
LEAST_SCORE = -0.25


def with_words(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with ``_text`` (NULL as empty) and ``_words``."""
    texts = docs.withColumn("_text", F.coalesce(F.col(text_column), F.lit("")))
    return texts.withColumn("_words", F.filter(F.split("_text", SPACE_CLASS), lambda w: w != ""))


def _with_next(array: Column | str, following: int = 1) -> Column:
    """Each element beside those after it, as fields ``0``, ``1`` and so on; NULL past the end.

    Lambdas over this need no other column, so no rewrite of the plan can make
    them compute a whole array per element.
    """
    shifted = [F.slice(array, k + 1, F.greatest(F.size(array), F.lit(0))).alias(str(k)) for k in range(following + 1)]
    return F.arrays_zip(*shifted)


def _sorted_windows(hashes: str) -> Column:
    """Hash and place of each window in the order of the hashes; NULL where no hash repeats."""
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes),
                  F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.cast("long").alias("i")))))


def _repeated_starts(windows: str) -> Column:
    """Places of the windows that have an equal one, in text order."""
    equal = F.filter(_with_next(windows), lambda x: x["0"]["h"] == x["1"]["h"])
    both = F.flatten(F.transform(equal, lambda x: F.array(x["0"]["i"], x["1"]["i"])))
    return F.sort_array(F.array_distinct(both))


def _covered_words(starts: str) -> Column:
    """Words that lie in at least one window with the given starts."""
    begin = F.struct(F.lit(-WINDOW).cast("long").alias("last"), F.lit(0).cast("long").alias("n"))
    covered = F.aggregate(starts, begin, lambda sofar, i: F.struct(
        i.alias("last"), (sofar["n"] + F.least(F.lit(WINDOW), i - sofar["last"])).alias("n")), lambda sofar: sofar["n"])
    return F.coalesce(covered, F.lit(0).cast("long"))


def with_counts(docs: DataFrame) -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.

    Needs the columns of :func:`with_words`. A line counts as repeated if it has
    a word and equals an earlier line; a word counts as repeated if it lies in a
    window of five words that the text has twice or more.
    """
    lines = F.filter(F.split("_text", "\n"), lambda x: F.regexp_replace(x, SPACE_CLASS, "") != "")
    windows = F.transform(F.slice(_with_next("_words", WINDOW - 1), 1, F.greatest(F.size("_words") - WINDOW + 1, F.lit(0))),
                          lambda x: F.xxhash64(*[x[str(k)] for k in range(WINDOW)]))
    counted = docs.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.regexp_replace("_text", SPACE_CLASS, "")).cast("long"),
        "n_symbols": (F.length("_text") - F.length(F.translate("_text", "#*$%&|<>", ""))).cast("long"),
        "_lines": lines,
        "_windows": windows,
    }).withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
    found = counted.withColumn("_sorted", _sorted_windows("_windows")).withColumn("_starts", _repeated_starts("_sorted"))
    return found.withColumn("n_repeat_words", _covered_words("_starts")).drop("_lines", "_windows", "_sorted", "_starts")


def with_buckets(docs: DataFrame) -> DataFrame:
    """Add ``_buckets``: the hashed words and pairs of neighbouring word shapes of ``_text``.

    A shape writes a run of capitals, of other letters or of digits as one sign
    and keeps the rest, so mark-up, shouting and tables stand out in any language.
    """
    shaped = reduce(lambda text, rule: F.regexp_replace(text, *rule),
                    [("\\p{Lu}{2,}+", "^"), ("\\p{L}++", "a"), ("\\p{N}++", "0")], F.col("_text"))
    shapes = docs.withColumn("_shapes", F.filter(F.split(shaped, SPACE_CLASS), lambda w: w != ""))
    bucket = lambda *parts: F.pmod(F.xxhash64(*parts), F.lit(BUCKETS)).cast("int")
    return shapes.withColumn("_buckets", F.concat(
        F.transform("_words", lambda w: bucket(F.lower(w))),
        F.transform(_with_next("_shapes"), lambda s: bucket(s["0"], s["1"]) + BUCKETS))).drop("_shapes")


def log_ratios(docs: DataFrame, trusted_ids: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> list[float]:
    """Log-likelihood ratio of trusted to corpus text for each bucket.

    The corpus counts cover all documents. Of ``trusted_ids`` (one column) at
    most ``MAX_TRUSTED`` take part, chosen by hash. Without trusted documents all
    ratios are zero.
    """
    ids = trusted_ids.toDF("_trusted").where("_trusted IS NOT NULL").distinct()
    ids = F.broadcast(ids.orderBy(F.xxhash64("_trusted"), "_trusted").limit(MAX_TRUSTED))
    marked = docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_raw")).join(
        ids, F.col("_id") == F.col("_trusted"), "left")
    found = with_buckets(with_words(marked, "_raw")).select("_trusted", F.explode_outer("_buckets").alias("bucket"))
    counts = found.groupBy("bucket").agg(F.count("*").alias("corpus"), F.count("_trusted").alias("target")).where("bucket IS NOT NULL").collect()
    corpus, target = [0.5] * (2 * BUCKETS), [0.5] * (2 * BUCKETS)
    for row in counts:
        corpus[row.bucket] += row.corpus
        target[row.bucket] += row.target
    if sum(r.target for r in counts) == 0:
        return [0.0] * (2 * BUCKETS)
    share = math.log(sum(corpus) / sum(target))
    return [math.log(t / c) + share for t, c in zip(target, corpus)]


def judged(docs: DataFrame, ratios: list[float], text_column: str = "text", least_score: float = LEAST_SCORE) -> DataFrame:
    """``docs`` with the counts of :func:`with_counts`, ``base_failed``, ``score`` and ``kept``.

    A document fails the base rules with fewer than ten words or with over a
    fifth of them repeated. A text without words (NULL, empty, white space)
    scores zero and fails. Columns of ``docs`` with these names are replaced.
    """
    table = F.split(F.lit(",".join(f"{x:.6g}" for x in ratios)), ",").cast("array<double>")
    total = F.aggregate("_buckets", F.lit(0.0), lambda sofar, b: sofar + F.get(table, b))
    counted = with_counts(with_buckets(with_words(docs, text_column)))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return counted.withColumns({
        "base_failed": failed, "score": total / F.greatest(F.size("_buckets"), F.lit(1)),
    }).withColumn("kept", ~F.col("base_failed") & (F.col("score") >= least_score)).drop("_text", "_words", "_buckets")
