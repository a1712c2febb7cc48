"""Language identification by rank-order profiles.

A language's profile is its most frequent character n-grams in order.  A document goes to the
language whose profile puts the document's own most frequent n-grams least out of place.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.common import bound_batches, in_fold, read_table
from ledgerloom.session import stored

MAX_GRAM = 3  # code points take 21 bits, so three fit into one integer
PROFILE_GRAMS = 400
TRAINING_DOCS = 20_000
UNKNOWN = "und"
_BITS = np.int64(21)


@dataclass(frozen=True)
class Profiles:
    """``ranks[i, j]``: place of n-gram ``grams[j]`` in the profile of ``languages[i]``."""
    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter(map(str.isalpha, map(chr, range(sys.maxunicode + 1))), bool, sys.maxunicode + 1)


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The lower-cased text's n-grams of letters, with one blank around each word, and their counts."""
    codes = np.frombuffer(text.lower().encode("utf-32-le"), np.int32).astype(np.int64)
    codes = np.concatenate([[32], np.where(_letters()[codes], codes, 32), [32]])
    codes = codes[np.concatenate([[True], (codes[1:] != 32) | (codes[:-1] != 32)])]
    grams, of_size = [codes[codes != 32]], codes
    for n in range(1, MAX_GRAM):
        of_size = (of_size[:-1] << _BITS) | codes[n:]
        grams.append(of_size)
    return np.unique(np.concatenate(grams), return_counts=True)


def top_grams(text: str) -> np.ndarray:
    """The document's most frequent n-grams, ties in n-gram order; none if it has no letter."""
    grams, counts = gram_counts(text)
    if len(grams) > PROFILE_GRAMS:
        least = np.partition(counts, -PROFILE_GRAMS)[-PROFILE_GRAMS]
        grams, counts = grams[counts >= least], counts[counts >= least]
    return grams[np.argsort(-counts, kind="stable")][:PROFILE_GRAMS]


def learn_profiles(docs: DataFrame, text_column: str = "text", language_column: str = "lang",
                   key_column: str = "doc_id", max_docs: int = TRAINING_DOCS) -> Profiles:
    """Profiles from labelled documents; rows without text or label are left out.

    Fitted on a sample of at most about ``max_docs`` documents, chosen by a hash of the key so that
    reruns agree.  Each language has an equal part of it, and a rarer one all of its documents, so
    none is lost in a large table.  The driver receives PROFILE_GRAMS rows a language.
    """
    bound_batches(docs.sparkSession)
    labelled = docs.select(F.col(key_column).cast("string").alias("key"), F.col(text_column).alias("text"),
                           F.col(language_column).alias("lang")).dropna(subset=["text", "lang"])
    sizes = stored(labelled.groupBy("lang").agg(F.count("*").alias("docs")), "languages")
    of_each = max_docs / max(1, sizes.count())
    draw = F.pmod(F.xxhash64("key"), F.lit(1 << 40)) / float(1 << 40)
    sample = labelled.join(sizes, "lang").where(draw * F.col("docs") < of_each)

    def count_grams(batches):
        for batch in batches:
            for (lang, _), texts in batch.groupby(["lang", np.arange(len(batch)) // 50])["text"]:
                grams, counts = gram_counts("\n".join(texts))
                yield pd.DataFrame({"lang": lang, "gram": grams, "n": counts})

    totals = sample.select("lang", "text").mapInPandas(count_grams, "lang string, gram long, n long")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = (totals.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
           .withColumn("place", place).where(F.col("place") <= PROFILE_GRAMS).select("lang", "gram", "place").toPandas())
    languages, grams = sorted(top["lang"].unique()), np.unique(top["gram"].to_numpy(np.int64))
    ranks = np.full((len(languages), len(grams) + 1), PROFILE_GRAMS, np.int32)  # last column: in no profile
    ranks[np.searchsorted(languages, top["lang"]), np.searchsorted(grams, top["gram"])] = top["place"] - 1
    return Profiles(languages, grams, ranks)


def closest(text: str | None, profiles: Profiles) -> tuple[str, float]:
    """The best language and how well its profile fits, from 0 (nothing in common) to 1."""
    own = top_grams(text or "")
    if not len(own) or not profiles.languages:
        return UNKNOWN, 0.0
    at = np.minimum(np.searchsorted(profiles.grams, own), len(profiles.grams) - 1)
    at = np.where(profiles.grams[at] == own, at, len(profiles.grams))
    ranks = profiles.ranks[:, at]
    distance = np.where(ranks < PROFILE_GRAMS, np.abs(ranks - np.arange(len(own))), PROFILE_GRAMS).sum(axis=1)
    best = int(distance.argmin())
    return profiles.languages[best], 1 - float(distance[best]) / (PROFILE_GRAMS * len(own))


def identify(docs: DataFrame, profiles: Profiles, text_column: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, from the whole text and nothing else.

    A text that is null or has no letter gets ``und`` with score 0; of equally close languages
    the first by name wins.  Columns of these names in ``docs`` are replaced.
    """
    bound_batches(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast(profiles)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([closest(t, model.value) for t in texts], columns=["lang", "score"])

    return (docs.withColumn("_language", predict(F.col(text_column)))
            .withColumns({"lang_pred": F.col("_language.lang"), "score": F.col("_language.score")}).drop("_language"))


def held_out() -> Column:
    """One document in five, which no profile is learned from."""
    return in_fold("doc_id", 5, 0)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, folder, "documents", "doc_id", "text", "lang")
    profiles = learn_profiles(docs.where(~held_out()))
    return (identify(docs.select("doc_id", "text"), profiles)
            .select("doc_id", held_out().alias("held_out"), "lang_pred", "score"))
