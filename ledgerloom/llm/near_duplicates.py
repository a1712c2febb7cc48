"""Near-duplicate documents by order MinHash and banded alignment.

A text is the sequence of its five-word shingles, each labelled with how often it has occurred
before.  A sketch takes the labelled shingles with the smallest hashes and keeps them in text
order, so texts share a sketch when they have the same content in the same order.  Documents that
share one are compared by aligning their shingles inside a band.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.common import RangeHash, bound_batches, chunks, mix, read_table, sifted, words
from ledgerloom.llm.components import components
from ledgerloom.session import stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
SKETCHES = 12  # two texts at the threshold share none of them in 2 of 10,000 cases
SKETCH_SHINGLES = 3
BLOCK_TEXTS = 1024  # fuller buckets are compared in blocks of about so many texts
BLOCK_CHARS = 1 << 23  # and characters
_FACTORS = mix(np.arange(1, 1 + SHINGLE_WORDS, dtype=np.uint64)) | np.uint64(1)
_ORDERS = mix(np.arange(100, 100 + SKETCHES, dtype=np.uint64)) | np.uint64(1)


def labelled_shingles(texts: list[str | None]) -> list[np.ndarray]:
    """For each text, a hash of every shingle and its occurrence number, in text order.

    A text of fewer words than a shingle has is one shingle; a text without words has none.
    """
    out = []
    for _, data, offsets in chunks(texts):
        starts, ends = words(data)
        hashes = RangeHash(data)(starts, ends)
        first = np.searchsorted(starts, offsets)  # each text's first word
        last = np.repeat(first[1:], np.diff(first))  # the end of each word's text
        at = np.arange(len(starts))
        whole = at + SHINGLE_WORDS <= last
        whole[first[:-1][np.diff(first) > 0]] = True
        shingles = np.zeros(len(starts), np.uint64)
        for k, factor in enumerate(_FACTORS):
            shingles += np.where(at + k < last, hashes[np.minimum(at + k, len(at) - 1)], np.uint64(0)) * factor
        out += (label_occurrences(mix(shingles[a:b][whole[a:b]])) for a, b in zip(first[:-1], first[1:]))
    return out


def label_occurrences(shingles: np.ndarray) -> np.ndarray:
    order = np.argsort(shingles, kind="stable")
    ordered = shingles[order]
    new = np.concatenate([[True], ordered[1:] != ordered[:-1]])[:len(ordered)]
    if new.all():
        return shingles
    at = np.arange(len(ordered))
    occurrence = np.empty(len(ordered), np.uint64)
    occurrence[order] = at - np.maximum.accumulate(np.where(new, at, 0))
    return np.where(occurrence > 0, mix(shingles + occurrence * _FACTORS[0]), shingles)


def sketches(shingles: np.ndarray) -> np.ndarray:
    """One key for each sketch: its smallest labelled shingles, hashed in text order."""
    if not len(shingles):
        return np.empty(0, np.int64)
    keys = np.empty(SKETCHES, np.uint64)
    for i, factor in enumerate(_ORDERS):
        ranked = shingles * factor
        chosen = np.argpartition(ranked, SKETCH_SHINGLES)[:SKETCH_SHINGLES] if len(ranked) > SKETCH_SHINGLES else np.arange(len(ranked))
        chosen.sort()
        keys[i] = (shingles[chosen] * _FACTORS[:len(chosen)]).sum()
    return mix(keys + _ORDERS).view(np.int64)


def longest_increasing(values: np.ndarray) -> int:
    if (values[1:] > values[:-1]).all():
        return len(values)
    tails: list[int] = []
    for v in values.tolist():
        at = bisect_left(tails, v)
        tails[at:at + 1] = [v]
    return len(tails)


def aligned_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shingles aligned in order, over all shingles of both texts; 0 if below the threshold.

    Labelled shingles are unique within a text, so the best alignment is the longest increasing
    run of matching places.  Places further apart than the band can't be part of an alignment
    that reaches the threshold.
    """
    least = SIMILARITY / (1 + SIMILARITY) * (len(a) + len(b))
    if min(len(a), len(b)) < least or not len(a):
        return 0.0
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(at_a - at_b) <= len(a) + len(b) - 2 * least
    if near.sum() < least - 1e-9:
        return 0.0
    matches = longest_increasing(at_b[near][np.argsort(at_a[near])])
    similarity = matches / (len(a) + len(b) - matches)
    return similarity if similarity >= SIMILARITY else 0.0


def similar_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Compare the texts of each pair (``a``, ``b``) and add ``linked``.

    Before texts are shuffled, a filter of fixed size drops most that are in no pair.
    """
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id"))
    needed = sifted(texts, ids).select("id", "text")

    def compare(batches):
        for batch in batches:
            of_b = batch.drop_duplicates("b")
            left = labelled_shingles(batch["text_a"].tolist())
            right = dict(zip(of_b["b"], labelled_shingles(of_b["text_b"].tolist())))
            yield pd.DataFrame({"a": batch["a"], "b": batch["b"],
                                "linked": [aligned_similarity(x, right[b]) > 0 for x, b in zip(left, batch["b"])]})

    return (pairs.join(needed.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(needed.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
            .mapInPandas(compare, "a long, b long, linked boolean"))


def with_leaders(buckets: DataFrame) -> DataFrame:
    """Pair every member of a bucket with one leader: the member that shares most buckets with others.

    An original shares more with its edited copies than they share with each other.
    """
    sizes = buckets.groupBy("key").count().where("count > 1")
    shared = stored(buckets.join(sizes, "key"), "buckets")
    company = shared.groupBy("id").agg(F.sum("count").alias("company"))
    leaders = (shared.select("key", "id").join(company, "id")
               .groupBy("key").agg(F.max(F.struct("company", (-F.col("id")).alias("b"))).alias("leader")).select("key", (-F.col("leader.b")).alias("b")))
    return shared.join(leaders, "key").where("id != b").select(F.col("id").alias("a"), "b").distinct()


def joining_links(own: pd.DataFrame, others: pd.DataFrame) -> list[tuple[int, int]]:
    """Compare ``own`` with ``others``, except texts whose classes are joined already; the links that join classes."""
    shingles = [np.frombuffer(s, np.uint64) for s in others["shingles"]]
    known, codes = np.unique(np.concatenate(shingles), return_inverse=True)
    sizes = np.array([len(s) for s in shingles])
    starts, ids = np.cumsum(sizes) - sizes, others["id"].to_numpy()
    class_of_own, class_of_other = own["class_id"].to_numpy(copy=True), others["class_id"].to_numpy(copy=True)
    links = []
    for i, (a, raw) in enumerate(zip(own["id"], own["shingles"])):
        text = np.frombuffer(raw, np.uint64)
        at = np.minimum(np.searchsorted(known, text), len(known) - 1)
        has = np.zeros(len(known), np.int32)
        has[at[known[at] == text]] = 1
        enough = np.add.reduceat(has[codes], starts) >= SIMILARITY / (1 + SIMILARITY) * (len(text) + sizes) - 1e-9
        for j in np.flatnonzero(enough & (class_of_other != class_of_own[i])):
            joined, kept = class_of_other[j], class_of_own[i]
            if joined != kept and aligned_similarity(text, shingles[j]):
                links.append((a, ids[j]))
                class_of_own[class_of_own == joined] = kept
                class_of_other[class_of_other == joined] = kept
    return links


def links_between_classes(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that join classes which meet in a bucket.

    ``members`` has ``key``, ``id``, ``class_id`` and ``size``, the text's length.  Two members of
    different classes are never both in the bucket's largest class, so all members outside it are
    compared with all members, in blocks of bounded size.
    """
    several = members.groupBy("key").agg(F.min("class_id").alias("least"), F.max("class_id").alias("most")).where("least != most").select("key")
    members = stored(members.join(several, "key", "left_semi"), "members")

    def parts(n: str, size: str):
        return F.ceil(F.greatest(F.col(n) / BLOCK_TEXTS, F.col(size) / BLOCK_CHARS)).cast("int")

    buckets = (members.groupBy("key", "class_id").agg(F.count("*").alias("n"), F.sum("size").alias("size"))
               .groupBy("key").agg(F.max(F.struct("n", "size", "class_id")).alias("largest"), F.sum("n").alias("n"), F.sum("size").alias("size"))
               .withColumns({"n_own": F.col("n") - F.col("largest.n"), "size_own": F.col("size") - F.col("largest.size")})
               .select("key", F.col("largest.class_id").alias("largest"), parts("n_own", "size_own").alias("rows"), parts("n", "size").alias("columns")))
    row, column = (F.pmod(F.xxhash64("id"), F.col(c)).cast("int") for c in ("rows", "columns"))
    as_other = F.transform(F.sequence(F.lit(0), F.col("rows") - 1), lambda i: F.struct(i.alias("row"), column.alias("column"), F.lit(False).alias("own")))
    as_own = F.transform(F.sequence(F.lit(0), F.col("columns") - 1), lambda i: F.struct(row.alias("row"), i.alias("column"), F.lit(True).alias("own")))
    dealt = (members.join(buckets, "key")
             .withColumn("to", F.explode(F.when(F.col("class_id") == F.col("largest"), as_other).otherwise(F.concat(as_other, as_own))))
             .select("key", "id", "class_id", "to.*"))

    @F.pandas_udf("binary")
    def shingles_of(column: pd.Series) -> pd.Series:
        return pd.Series([s.tobytes() for s in labelled_shingles(column.tolist())])

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        own, others = block[block["own"]], block[~block["own"]]
        return pd.DataFrame(joining_links(own, others) if len(own) and len(others) else [], columns=["a", "b"])

    needed = sifted(texts, members.select("id")).join(members.select("id").distinct(), "id", "left_semi")
    return (dealt.join(needed.select("id", shingles_of("text").alias("shingles")), "id")
            .groupBy("key", "row", "column").applyInPandas(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, ``class_id``): the smallest id among the documents that near copies connect to it.

    Ids must be unique whole numbers.  Equal texts are always in one class; a null text is alone.
    Members of a bucket are compared with its leader first.  Where that leaves several classes in a
    bucket, their members are compared with each other.
    """
    bound_batches(docs.sparkSession)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("text is not null")

    @F.pandas_udf("array<long>")
    def keys_of(column: pd.Series) -> pd.Series:
        return pd.Series([sketches(s) for s in labelled_shingles(column.tolist())])

    sketched = stored(texts.select("id", F.md5("text").alias("digest"), F.length("text").cast("long").alias("size"), keys_of("text").alias("keys")), "sketches")
    copies = stored(sketched.groupBy("digest").agg(F.min(F.struct("id", "size", "keys")).alias("first")).select("digest", "first.*"), "copies")
    met = stored(with_leaders(copies.select("id", F.explode("keys").alias("key"))), "pairs")
    led = components(similar_pairs(met, texts).where("linked").select("a", "b"))

    members = (copies.join(led.withColumnRenamed("node", "id"), "id", "left")
               .select("id", F.coalesce("component", "id").alias("class_id"), "size", F.explode("keys").alias("key")))
    more = stored(links_between_classes(members, texts), "links")
    classes = components(led.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more)).withColumnRenamed("node", "id")
    of_copies = copies.select("digest", "id").join(classes, "id", "left").select("digest", F.coalesce("component", "id").alias("class_id"))
    with_text = sketched.select("id", "digest").join(of_copies, "digest").select("id", "class_id")
    without = docs.where(F.col(text_column).isNull()).select(F.col(id_column).alias("id"), F.col(id_column).alias("class_id"))
    return with_text.unionByName(without).withColumnRenamed("id", id_column)


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates(read_table(spark, folder, "documents", "doc_id", "text"))
