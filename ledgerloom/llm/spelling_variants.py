"""Grouping of spelling variants: words that differ by one character, led by the more frequent form.

An FM-index lists the suffixes of a vocabulary, each word closed by a delimiter, in sorted order.  The
suffixes that begin with a given string are an interval of ranks, and the interval of the string with one
more character before it follows from two binary searches.  With a second index over the reversed words
a match can grow in either direction.

Two words that differ by one character share either their first or their last half.  So one search matches
the first half and extends to the right, the other matches the last half and extends to the left, and both
allow one error in the rest.  Replaced and deleted characters are searched for; an inserted one is the same
pair seen from the other word.

Words that share a half meet in the same shard, so each word is looked up in a few shards however large the
vocabulary is.  A half shared by very many words is split into a grid of shards.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.common import read_table
from ledgerloom.session import stored

SHARD_WORDS = 50_000
MIN_LENGTH = 5
MIN_COUNT = 3
WORD = "[A-Za-z\\u00C0-\\u00FF]+"
TYPO_ONE_IN = 97
_QUERIES = 4096


class SuffixRanks:
    """An FM-index over words given as rows of character codes from 1 on, padded with 0."""

    def __init__(self, codes: list[np.ndarray]):
        lengths = np.array([len(c) + 1 for c in codes])
        text = np.concatenate([np.append(c, 0) for c in codes]).astype(np.int64)
        self._n = n = len(text)
        starts = np.cumsum(lengths) - lengths
        place, ends = np.arange(n), np.repeat(starts + lengths - 1, lengths)
        rank, step, base = text, 1, max(n, text.max()) + 1
        while step < lengths.max():  # each round orders the suffixes by twice as many characters
            rank = np.unique(rank * base + rank[np.minimum(place + step, ends)], return_inverse=True)[1]
            step *= 2
        before = np.concatenate([[0], text[:-1]])[np.argsort(rank, kind="stable")]
        self._before = before
        self._keys = np.sort(before * n + place)
        self.words = np.argsort(rank[starts], kind="stable")  # the words in sorted order

    def word_ends(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The interval of the delimiter, where a match begins, n times."""
        return np.zeros(n, np.int64), np.full(n, len(self.words))

    def extend(self, low: np.ndarray, high: np.ndarray, code: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """The intervals of the strings with ``code`` before them."""
        return np.searchsorted(self._keys, code * self._n + low), np.searchsorted(self._keys, code * self._n + high)

    def codes_before(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The characters that can come before each interval's suffixes: place of the interval, code.

        A short interval is read; for a long one every code is returned, whether it occurs there or not.
        """
        place, size, top = np.arange(len(low)), high - low, self._before.max() + 1
        short = size <= top
        rows = np.repeat(low[short], size[short]) + _counting(size[short])
        owner, code = np.divmod(np.unique(np.repeat(place[short], size[short]) * top + self._before[rows]), top)
        long = place[~short]
        return np.concatenate([owner, np.repeat(long, top)]), np.concatenate([code, np.tile(np.arange(top), len(long))])


def _counting(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each size in turn."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def search(index: SuffixRanks, words: np.ndarray, exact: int, delete: bool) -> tuple[np.ndarray, np.ndarray]:
    """Indexed words that differ by one error: places in ``words``, places in the index.

    ``words`` holds words of one length as rows of codes, in the order in which they are matched.  The first
    ``exact`` characters must match; one of the others is deleted or else replaced.
    """
    who = np.arange(len(words))
    low, high = index.word_ends(len(words))
    wrong = [np.empty(0, np.int64)] * 3  # matches with an error so far: word, interval
    for at in range(words.shape[1]):
        following = words[wrong[0], at]
        grown = [wrong[0], *index.extend(wrong[1], wrong[2], following)]
        if at >= exact:
            if delete:
                new = [who, low, high]
            else:
                owner, code = index.codes_before(low, high)
                other = (code != 0) & (code != words[who[owner], at])
                owner, code = owner[other], code[other]
                new = [who[owner], *index.extend(low[owner], high[owner], code)]
            grown = [np.concatenate(both) for both in zip(grown, new)]
        alive = grown[2] > grown[1]
        wrong = [part[alive] for part in grown]
        low, high = index.extend(low, high, words[who, at])
        alive = high > low
        who, low, high = who[alive], low[alive], high[alive]
    low, high = index.extend(wrong[1], wrong[2], 0)
    return wrong[0][high > low], index.words[low[high > low]]


def near_in_shard(rows: pd.DataFrame) -> pd.DataFrame:
    """Near words of one shard's queries among its indexed words.

    ``rows`` has ``word``, ``of_length`` (the length of the words looked for), ``from_start`` (which half must
    match), and ``indexed`` (whether the row is a word to index or to look up).
    """
    letters = np.unique(np.frombuffer("".join(rows["word"]).encode("utf-32-le"), np.uint32))
    rows["codes"] = [np.searchsorted(letters, np.frombuffer(w.encode("utf-32-le"), np.uint32)) + 1 for w in rows["word"]]
    found = [pd.DataFrame({"word": [], "near": []}, dtype=object)]
    for from_start, side in rows.groupby("from_start"):
        indexed, looked_up = side[side["indexed"]].drop_duplicates("word"), side[~side["indexed"]]
        if indexed.empty:
            continue
        reading = 1 if from_start else -1  # a match grows to the left in the index, so to the right in reversed words
        index = SuffixRanks([codes[::-reading] for codes in indexed["codes"]])
        targets = indexed["word"].to_numpy()
        for (length, of_length), group in looked_up.groupby([looked_up["word"].str.len(), "of_length"]):
            exact = of_length // 2 if from_start else of_length - of_length // 2
            for start in range(0, len(group), _QUERIES):
                part = group.iloc[start:start + _QUERIES]
                words = np.stack(part["codes"].to_numpy())[:, ::reading]
                word, near = search(index, words, exact, delete=length > of_length)
                found.append(pd.DataFrame({"word": part["word"].to_numpy()[word], "near": targets[near]}))
    return pd.concat(found)


def near_words(words: DataFrame, shard_words: int = SHARD_WORDS) -> DataFrame:
    """All pairs (``word``, ``near``) that differ by one inserted, deleted or replaced character, both ways round.

    ``words`` has a column ``word``; nulls, repeated and empty words are ignored.  Words of one character have
    no half to share and are not compared.
    """
    words = words.select("word").where("length(word) > 1").distinct()
    length = F.length("word")
    half = F.floor(F.col("of_length") / 2).cast("int")
    # A word is looked for among those of its own length (a replaced character) and one less (a deleted one).
    rows = (words.withColumn("role", F.explode(F.expr("array(named_struct('of_length', length(word), 'indexed', true),"
                                                      " named_struct('of_length', length(word), 'indexed', false),"
                                                      " named_struct('of_length', length(word) - 1, 'indexed', false))")))
            .select("word", "role.*").where("of_length > 1")
            .withColumn("from_start", F.explode(F.array(F.lit(True), F.lit(False))))
            .withColumn("half", F.xxhash64("of_length", "from_start", F.when(F.col("from_start"), F.substring("word", F.lit(1), half))
                                           .otherwise(F.substring("word", length - F.col("of_length") + half + 1, length)))))
    rows = stored(rows, "halves")
    crowded = F.broadcast(rows.groupBy("half").count().where(F.col("count") > shard_words)  # few: each holds many rows
                          .select("half", F.ceil(F.col("count") / shard_words).cast("int").alias("parts")))
    shards = F.lit(max(1, -(-rows.count() // shard_words)))
    own, every = F.array(F.pmod(F.xxhash64("word"), "parts").cast("int")), F.sequence(F.lit(0), F.col("parts") - 1)
    dealt = (rows.join(crowded, "half", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
             .withColumn("row", F.explode(F.when(F.col("indexed"), own).otherwise(every)))
             .withColumn("column", F.explode(F.when(F.col("indexed"), every).otherwise(own)))
             .withColumn("shard", F.when(F.col("parts") == 1, F.pmod("half", shards)).otherwise(F.xxhash64("half", "row", "column"))))
    found = (dealt.select("shard", "word", "of_length", "from_start", "indexed").groupBy("shard")
             .applyInPandas(near_in_shard, "word string, near string"))
    mirrored = F.when(F.length("word") != F.length("near"), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    return (found.withColumn("mirrored", F.explode(mirrored))
            .select(F.when(F.col("mirrored"), F.col("near")).otherwise(F.col("word")).alias("word"),
                    F.when(F.col("mirrored"), F.col("word")).otherwise(F.col("near")).alias("near")).distinct())


def variant_groups(counts: DataFrame) -> DataFrame:
    """Each word's more frequent form: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    ``counts`` has different words and how often each occurs (``word``, ``n``).  A word's form is its near word of
    largest ``n`` (of equal ones the first in code-point order) if that is at least twice its own, else null.
    ``root`` is the last word reached by following forms, the word itself if it has none.  ``n_near`` counts
    near words.  An empty table gives an empty result.
    """
    counts = stored(counts.select("word", "n"), "word-counts")
    of_near = counts.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = (near_words(counts).join(of_near, "near").groupBy("word")
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")))
    is_form = -F.col("best.order") >= 2 * F.col("n")
    words = stored(counts.join(best, "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, -F.col("best.order")).alias("form_n")), "forms")
    # Each step at least doubles n, so a chain has at most 63 steps, and each round doubles the steps taken.
    roots = words.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return (words.join(roots.select("word", "root"), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def word_counts(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """How often each word of Latin letters occurs in ``docs``, with typing errors added: (``word``, ``n``).

    The capital letters A to Z are lowered.  One in TYPO_ONE_IN words, chosen by a hash of document and word, loses
    one character, so that the table holds known variants.  Null texts have no words; a null id counts as empty.
    Only words of at least ``min_length`` characters that occur at least ``min_count`` times are returned.
    """
    run = F.translate("run", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("run")).select("doc_id", run.alias("run"))
    chosen = F.crc32(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), F.col("run")))
    at = (F.col("chosen") % F.length("run")).cast("int")
    word = F.when(F.col("chosen") % TYPO_ONE_IN == 0, F.concat(F.substring("run", F.lit(1), at), F.substring("run", at + 2, F.length("run")))).otherwise(F.col("run"))
    return (runs.withColumn("chosen", chosen).select(word.alias("word")).where(F.length("word") >= min_length)
            .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count))


def document_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return variant_groups(word_counts(read_table(spark, folder, "documents", "doc_id", "text")))
