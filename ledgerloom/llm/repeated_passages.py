"""Remove passages that occur more than once, byte for byte, by suffix arrays.

A byte goes if a string of SPAN bytes that covers it also starts anywhere else.  Only text that can
be repeated is sorted: every such string holds an anchor, the smallest hash among its shorter
substrings, which its copies share.  Texts with repeated anchors are dealt to shards, relatives
together.  Each shard sorts its suffixes by Larsson-Sadakane refinement and finds repeats by Kasai's
rule on common prefixes.  Strings whose anchors also occur in other shards are then looked up there,
in sorted order, by binary search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.common import RangeHash, bound_batches, chunks, mix, read_table, sifted
from ledgerloom.session import stored

SPAN = 400
ANCHOR = 200
REACH = SPAN - ANCHOR  # a string's anchor starts at most this far into it
BUFFER_BYTES = 1 << 17
SHARD_BYTES = 1 << 21


def sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """The least or greatest of each value and those after it, ``width`` in all (fewer at the end)."""
    out, done = values.copy(), 1
    while done < width:
        step = min(done, width - done)
        out[:-step] = best(out[:-step], out[step:])
        done += step
    return out


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of all anchors in a buffer of texts: each string of SPAN bytes has one."""
    if len(data) < SPAN:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    hashes = RangeHash(data).rolling(ANCHOR)
    least = sliding(hashes, REACH + 1, np.minimum)
    starts = np.arange(len(hashes))
    least[starts + SPAN >= np.repeat(offsets[1:], np.diff(offsets))[:len(hashes)]] = 0  # not inside one text
    chosen = np.flatnonzero(sliding(least[::-1], REACH + 1, np.maximum)[::-1] == hashes)
    return chosen, hashes[chosen]


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Larsson-Sadakane: sort by the first 8 bytes, then double the length, for unsorted groups only."""
    n = len(data)
    key = np.zeros(n, np.uint64)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    for i in range(8):
        key = (key << np.uint64(8)) | padded[i:n + i]
    order = np.argsort(key, kind="stable")
    rank = np.empty(n, np.int64)  # a group's number is the place of its first member
    first = np.concatenate([[True], key[order][1:] != key[order][:-1]])[:n]
    rank[order] = np.maximum.accumulate(np.where(first, np.arange(n), 0))
    length, places = 8, np.flatnonzero(~(first & np.append(first[1:], True)))
    while len(places):
        members = order[places]
        after = members + length
        then = np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        group = rank[members]
        members = members[again := np.argsort(group * (n + 1) + then)]
        then, group = then[again], group[again]
        order[places] = members
        first = np.concatenate([[True], (group[1:] != group[:-1]) | (then[1:] != then[:-1])])
        rank[members] = np.maximum.accumulate(np.where(first, places, 0))
        places = places[~(first & np.append(first[1:], True))]
        length *= 2
    return order


def repeated_starts(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Whether the SPAN bytes from each place on also start elsewhere.

    By Kasai's rule the common prefix with the suffix before it in order is one byte shorter than at
    the place before, unless the bytes in front of the two differ; only there is it measured.
    """
    n, hashes = len(data), RangeHash(data)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    at = np.arange(n)
    follows = (at > 0) & (before > 0)
    follows[follows] = data[at[follows] - 1] == data[before[follows] - 1]
    measured = np.flatnonzero(~follows & (before >= 0) & (np.maximum(at, before) + SPAN <= n))
    other = before[measured]
    measured = measured[hashes(measured, measured + SPAN) == hashes(other, other + SPAN)]
    least, most = np.full(len(measured), SPAN), n - np.maximum(measured, before[measured])
    while (open_ := least < most).any():
        middle = (least + most + 1) // 2
        same = hashes(measured, measured + middle) == hashes(before[measured], before[measured] + middle)
        least, most = np.where(open_ & same, middle, least), np.where(open_ & ~same, middle - 1, most)
    end = np.where(follows, 0, at)  # where the common prefix ends; shorter ones than SPAN count as none
    end[measured] += least
    long = np.maximum.accumulate(end) - at >= SPAN
    out = long.copy()
    out[before[long]] = True
    return out


def runs(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.concatenate([[False], marked, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def covered(length: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    change = np.zeros(length + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, ends, -1)
    return np.cumsum(change[:-1]) > 0


def repeated_anchors(texts: DataFrame, shards: int) -> DataFrame:
    """Rows (``id``, ``at``, ``anchor``) for the anchors that occur more than once."""
    def find(batches) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = batch["id"].to_numpy(np.int64)
            for first, data, offsets in chunks(batch["text"].tolist(), BUFFER_BYTES):
                at, found = anchors(data, offsets)
                text = np.searchsorted(offsets, at, "right") - 1
                shard = (mix(found) % np.uint64(shards)).astype(np.int32)
                order = np.argsort(shard, kind="stable")
                cuts = np.searchsorted(shard[order], np.arange(shards + 1))
                rows = [(i, ids[first + text[part]].tobytes(), (at - offsets[text])[part].astype(np.int32).tobytes(), found[part].tobytes())
                        for i in np.flatnonzero(np.diff(cuts)) for part in [order[cuts[i]:cuts[i + 1]]]]
                yield pd.DataFrame(rows, columns=["shard", "ids", "places", "anchors"])

    def repeated(shard: pd.DataFrame) -> pd.DataFrame:
        found = np.frombuffer(b"".join(shard["anchors"]), np.uint64)
        _, which, count = np.unique(found, return_inverse=True, return_counts=True)
        kept = count[which] > 1
        return pd.DataFrame({"id": np.frombuffer(b"".join(shard["ids"]), np.int64)[kept],
                             "at": np.frombuffer(b"".join(shard["places"]), np.int32)[kept], "anchor": found[kept].view(np.int64)})

    return (texts.mapInPandas(find, "shard int, ids binary, places binary, anchors binary")
            .groupBy("shard").applyInPandas(repeated, "id long, at int, anchor long"))


def meeting_place(hashes: RangeHash) -> np.ndarray:
    """A number for the string at each place, which equal strings share and most neighbours too.

    It is made of the string's anchor and, in steps, how far into the string the anchor starts.
    """
    of_anchors = hashes.rolling(ANCHOR)
    place = np.arange(len(of_anchors), dtype=np.uint64)
    low = np.uint64(28)
    first = sliding((of_anchors >> low << low) | place, REACH + 1, np.minimum)
    step = ((first & np.uint64((1 << 28) - 1)) - place) >> np.uint64(4)
    return (mix((first >> low << low) + step) >> np.uint64(1)).astype(np.int64)


def search_shard(docs: pd.DataFrame, shards: int) -> pd.DataFrame:
    """Repeats inside one shard (by document), and the strings to look up in other shards."""
    parts, origin, crossing, size = [], [], [], 0
    for doc, text, places, crosses in docs[["id", "text", "places", "crosses"]].itertuples(index=False):
        data = np.frombuffer(text.encode(), np.uint8)
        places, last = np.asarray(places), len(data) - SPAN + 1
        ends = np.minimum(places + 1, last)
        starts = np.minimum(np.maximum(places - REACH, 0), ends)
        candidate = covered(last, starts, ends)
        abroad = covered(last, starts[crosses], ends[crosses])
        for a, b in zip(*runs(candidate)):
            piece = np.append(data[a:b + SPAN - 1], np.uint8(255))  # UTF-8 has no such byte, nor 248 below
            parts.append(piece)
            origin.append((size, doc, a, b - a))
            crossing.append(np.concatenate([abroad[a:b], np.zeros(SPAN, bool)]))
            size += len(piece)
    columns = ["shard", "ids", "starts", "ends", "strings"]
    if not parts:
        return pd.DataFrame(columns=columns)
    data, crossing = np.concatenate(parts), np.concatenate(crossing)
    data[data == 0] = 248  # zeros stand for the end of the text
    begin, ids, shift, candidates = (np.array(x, np.int64) for x in zip(*origin))
    here = repeated_starts(data, suffix_array(data)) & covered(len(data), begin, begin + candidates)
    a, b = runs(here)
    piece = np.searchsorted(begin, a, "right") - 1
    rows = [(-1, ids[piece].tobytes(), (a - begin[piece] + shift[piece]).tobytes(), (b - begin[piece] + shift[piece] + SPAN - 1).tobytes(), b"")]
    hashes, at = RangeHash(data), np.flatnonzero(crossing)
    strings, group = hashes(at, at + SPAN), meeting_place(hashes)[at] if len(at) else at
    strings, one = np.unique(strings, return_index=True)  # of strings repeated here, one copy tells the other shards
    at, shard = at[one], (group[one] % shards).astype(np.int32)
    piece = np.searchsorted(begin, at, "right") - 1
    start = (at - begin[piece] + shift[piece]).astype(np.int64)
    for i in np.unique(shard):
        own = shard == i
        rows.append((i, ids[piece[own]].tobytes(), start[own].tobytes(), (start[own] + SPAN).tobytes(), strings[own].tobytes()))
    return pd.DataFrame(rows, columns=columns)


def merge_shards(lists: pd.DataFrame) -> pd.DataFrame:
    """Look every shard's sorted strings up among all shards': what is there twice is repeated."""
    every = np.sort(np.frombuffer(b"".join(lists["strings"]), np.uint64))
    out = []
    for row in lists.itertuples():
        own = np.frombuffer(row.strings, np.uint64)
        twice = np.searchsorted(every, own, "right") - np.searchsorted(every, own, "left") > 1
        out.append(pd.DataFrame({"id": np.frombuffer(row.ids, np.int64)[twice], "start": np.frombuffer(row.starts, np.int64)[twice],
                                 "end": np.frombuffer(row.ends, np.int64)[twice]}))
    return joined_runs(pd.concat(out))


def joined_runs(spans: pd.DataFrame) -> pd.DataFrame:
    """Spans of each document that overlap or touch, as one."""
    spans = spans.sort_values(["id", "start"])
    ids, start, end = (spans[c].to_numpy(np.int64) for c in ("id", "start", "end"))
    if not len(ids):
        return pd.DataFrame({"id": ids, "start": start, "end": end})
    reach = spans.groupby("id")["end"].cummax().to_numpy(np.int64)
    new = np.flatnonzero(np.concatenate([[True], (ids[1:] != ids[:-1]) | (start[1:] > reach[:-1])]))
    return pd.DataFrame({"id": ids[new], "start": start[new], "end": np.maximum.reduceat(end, new)})


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept``): each text without its repeated passages.

    ``kept`` is binary, since a repeat may begin or end inside a character.  A null text is empty.
    Ids must be unique whole numbers.  Only one of each set of equal texts is searched.
    """
    bound_batches(docs.sparkSession)
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    long = texts.where(F.octet_length("text") >= SPAN)
    described = stored(long.select("id", F.md5("text").alias("digest"), F.octet_length("text").cast("long").alias("size")), "texts")
    copies = stored(described.groupBy("digest").agg(F.min("id").alias("id"), F.count("*").alias("n"), F.first("size").alias("size")), "copies")
    shards = max(8, (copies.agg(F.sum("size")).first()[0] or 0) // (16 * SHARD_BYTES))

    of_firsts = stored(repeated_anchors(long, shards).join(copies.select("id", "size"), "id"), "anchors")
    twice = of_firsts.groupBy("anchor").count().where("count > 1")
    found = stored(of_firsts.join(twice, "anchor", "left_semi"), "anchors")
    family = found.groupBy("id").agg(F.min("anchor").alias("family"), F.first("size").alias("size"))
    pieces = family.groupBy("family").agg(F.ceil(F.sum("size") / SHARD_BYTES).alias("pieces"))
    total = family.agg(F.sum("size")).first()[0] or 0
    home = F.pmod(F.xxhash64("family", F.pmod(F.xxhash64("id"), F.col("pieces"))), F.lit(max(1, 2 * total // SHARD_BYTES)))
    dealt = stored(family.join(pieces, "family").select("id", home.alias("home")), "homes")
    placed = found.join(dealt, "id")
    abroad = placed.groupBy("anchor").agg((F.min("home") != F.max("home")).alias("crosses"))
    wanted = stored(placed.join(abroad, "anchor").groupBy("id", "home").agg(F.collect_list(F.struct("at", "crosses")).alias("found"))
                    .select("id", "home", F.col("found.at").alias("places"), F.col("found.crosses").alias("crosses")), "wanted")

    columns = "shard int, ids binary, starts binary, ends binary, strings binary"
    searched = stored(sifted(long, wanted).join(wanted, "id").groupBy("home")
                      .applyInPandas(lambda shard: search_shard(shard, shards), columns), "searched")

    def unpack(batches):
        for batch in batches:
            yield joined_runs(pd.DataFrame({"id": np.frombuffer(b"".join(batch["ids"]), np.int64), "start": np.frombuffer(b"".join(batch["starts"]), np.int64),
                                            "end": np.frombuffer(b"".join(batch["ends"]), np.int64)}))

    spans = "id long, start long, end long"
    here = searched.where("shard < 0").select("ids", "starts", "ends").mapInPandas(unpack, spans)
    elsewhere = searched.where("shard >= 0").groupBy("shard").applyInPandas(merge_shards, spans)
    whole = (described.join(copies.where("n > 1").select("digest"), "digest", "left_semi")
             .select("id", F.lit(0).cast("long").alias("start"), F.col("size").alias("end")))
    removed = stored(here.unionByName(elsewhere).unionByName(whole).groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans")), "spans")

    @F.pandas_udf("n_removed long, n_spans long, kept binary")
    def without(column: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, own in zip(column, spans):
            data, own = np.frombuffer(text.encode(), np.uint8), [] if own is None else own
            gone = covered(len(data), *(np.array([s[c] for s in own], np.int64) for c in ("start", "end")))
            rows.append((int(gone.sum()), len(runs(gone)[0]), data[~gone].tobytes()))
        return pd.DataFrame(rows, columns=["n_removed", "n_spans", "kept"])

    size, none = F.octet_length("text").cast("long").alias("n_bytes"), F.lit(0).cast("long")
    cut = sifted(texts, removed).join(removed, "id", "left").select("id", size, without("text", "spans").alias("cut"))
    intact = sifted(texts, removed, "left_anti").select(
        "id", size, none.alias("n_removed"), none.alias("n_spans"), F.col("text").cast("binary").alias("kept"))
    return cut.select("id", "n_bytes", "cut.*").unionByName(intact).withColumnRenamed("id", id_column)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document, as a digest, when passages found elsewhere are gone."""
    kept = remove_repeats(read_table(spark, folder, "documents", "doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
