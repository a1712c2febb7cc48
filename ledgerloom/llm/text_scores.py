"""Score texts with an n-gram language model in compact tries.

The model predicts each byte of a text from the bytes before it, with interpolated Witten-Bell
smoothing over n-grams of every length, none of which is left out.  A trie holds contexts, the nearest byte
first, so that one walk finds a context and all shorter ones.  Every context has two lists in order: the longer
contexts and the bytes that follow it.  Pointers to the lists' starts rise, and Elias-Fano coding stores them in a
few bits each; a successor search within a context's list finds a byte.  Probabilities are quantised to one
byte.  Tasks map the levels from a file.

The model grows with the corpus, so it is dealt into shards by the nearest bytes of the context: each
shard can score its contexts alone.  The shortest n-grams, whose number is bounded, belong to all shards.  Most
n-grams of a text are among the few that make up a fixed share of all text; a trie of those goes to every task, and
only the others are sent to the shards.

Words are counted over the whole training text too, and every text also gets the score of a plain
word-frequency model.  They are dealt in the same way.
"""

from __future__ import annotations

import io
import tempfile
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.common import RangeHash, bound_batches, chunks, in_fold, mix, read_table, words
from ledgerloom.session import stored

ORDER = 6
EDGE = 255  # stands before and after every text; UTF-8 has no such byte
SHARED = 3  # n-grams of up to so many bytes are in every shard: at most 2**24
MOST_FREQUENT_GRAMS = 1 << 21  # n-grams at least as frequent as one in so many bytes go to every task
MOST_FREQUENT_WORDS = 1 << 16  # words at least as frequent as one in so many go to every task
STEP = 1 / 32  # of the quantised base-10 logarithms
SHARD_BYTES = 1 << 24
BUFFER_BYTES = 1 << 21
BUFFER_TOKENS = 1 << 20  # words or n-grams that a task gathers before it sends them to their shards
WORDS, GRAMS = 0, 1
SUMS = {"tokens": np.int64, "known": np.int64, "base": np.float64, "score": np.float64}  # of each text
BYTE = np.uint64(255)
END = mix(np.zeros(1, np.uint64))  # the token that ends each text; no word has this hash


def lower(data: np.ndarray) -> np.ndarray:
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)


def word_tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in a buffer, and the first word of each text (and the end)."""
    starts, ends = words(data)
    return RangeHash(data)(starts, ends), np.searchsorted(starts, offsets)


def byte_grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each byte of each text and at its end, and each text's first one.

    An n-gram is a number: the bytes before its last one, the nearest first, then the last one.
    """
    sizes = np.diff(offsets)  # with the newline that the edge takes the place of
    padded = np.full(len(data) + (ORDER - 1) * len(sizes), EDGE, np.uint8)
    at = np.arange(len(data)) + np.repeat(np.arange(1, len(sizes) + 1) * (ORDER - 1), sizes)
    padded[at] = data
    padded[at[offsets[1:] - 1]] = EDGE
    grams = np.zeros(len(padded) - ORDER + 1, np.uint64)  # of all places, also between texts
    for i in [*range(ORDER - 2, -1, -1), ORDER - 1]:
        grams <<= np.uint64(8)
        grams |= padded[i:i + len(grams)]
    return grams[at - ORDER + 1], offsets[:-1]


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def shortened(grams: np.ndarray, size: int, to: int) -> np.ndarray:
    """N-grams of ``size`` bytes without the farthest ones, so that ``to`` are left."""
    return ((grams >> np.uint64(8 * (size - to + 1))) << np.uint64(8)) | (grams & BYTE)


def pointers(sizes: np.ndarray) -> dict[str, np.ndarray]:
    """The starts of lists of these sizes, and the end of the last, in Elias-Fano coding.

    ``low`` has each number's last bits.  ``high`` has a one for each number, behind as many zeros as its other bits say.
    ``ones`` counts the ones before each 64 bits of it.
    """
    starts = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    shift = max(0, min(8, int(np.log2(max(1, starts[-1] / len(starts))))))
    bits = np.zeros(-(-((starts[-1] >> shift) + len(starts)) // 64) * 64, np.uint8)
    bits[(starts >> shift) + np.arange(len(starts))] = 1
    high = np.packbits(bits, bitorder="little").view("<u8")
    return {"shift": np.array([shift]), "low": (starts & ((1 << shift) - 1)).astype(np.uint8)[:len(starts) if shift else 0],
            "high": high, "ones": np.cumsum(np.concatenate([[0], np.bitwise_count(high[:-1])]), dtype=np.int64)}


def place_of_one(bits: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The place of the one that has ``n`` ones before it, in each number of 64 bits."""
    place, n = np.zeros(len(bits), np.int64), n.copy()
    for width in (32, 16, 8, 4, 2, 1):
        ones = np.bitwise_count(bits & np.uint64((1 << width) - 1))
        behind = n >= ones
        n -= ones * behind
        place += width * behind
        bits = bits >> (behind * np.uint64(width))
    return place


class Trie:
    """Levels 0 to ORDER - 1, by the number of bytes in a context.

    Level ``k`` has the lists ``longer{k}`` of contexts with one more byte and ``next{k}`` of bytes that follow, with
    their log-probabilities ``p{k}``, and the contexts' back-off weights ``backoff{k}``.
    """

    def __init__(self, arrays: dict[str, np.ndarray]):
        self._arrays = arrays

    def _pointer(self, name: str, i: np.ndarray) -> np.ndarray:
        high, ones, low, shift = (self._arrays[f"{name}.{part}"] for part in ("high", "ones", "low", "shift"))
        word = np.searchsorted(ones, i, "right") - 1
        value = word * 64 + place_of_one(high[word], i - ones[word]) - i
        return (value << int(shift[0])) | low[i] if shift[0] else value

    def _successor(self, name: str, context: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Places of the wanted bytes in the contexts' lists; -1 for unknown contexts and bytes."""
        out, known = np.full(len(context), -1), np.flatnonzero(context >= 0)
        symbols = self._arrays[f"{name}.symbols"]
        if not len(known) or not len(symbols):
            return out
        context, wanted = context[known], wanted[known].astype(np.uint8)
        at, end = self._pointer(name, context), self._pointer(name, context + 1)
        last = end
        while (unsure := at < last).any():
            middle = (at + last) >> 1
            before = unsure & (symbols[np.minimum(middle, len(symbols) - 1)] < wanted)
            at, last = np.where(before, middle + 1, at), np.where(before, last, middle)
        out[known] = np.where((at < end) & (symbols[np.minimum(at, len(symbols) - 1)] == wanted), at, -1)
        return out

    def _contexts(self, grams: np.ndarray) -> list[np.ndarray]:
        """Places of the contexts of each length; each context is looked up once, as the n-grams are in order."""
        places = [np.zeros(len(grams), np.int64)]
        for k in range(1, ORDER):
            context = grams >> np.uint64(8 * (ORDER - k))
            first = np.flatnonzero(np.concatenate([[True], context[1:] != context[:-1]])[:len(context)])
            at = self._successor(f"longer{k - 1}", places[-1][first], context[first] & BYTE)
            places.append(np.repeat(at, np.diff(first, append=len(grams))))
        return places

    def stored(self, grams: np.ndarray) -> np.ndarray:
        """Log-probabilities of n-grams in ascending order; NaN for those that are not in the trie in full length."""
        at = self._successor(f"next{ORDER - 1}", self._contexts(grams)[-1], grams & BYTE)
        return np.where(at < 0, np.nan, -STEP * self._arrays[f"p{ORDER - 1}"][at]) if (at >= 0).any() else np.full(len(grams), np.nan)

    def log10(self, grams: np.ndarray) -> np.ndarray:
        """Log-probabilities of the last bytes of n-grams in ascending order, given those before.

        That of the longest n-gram known, with the back-off weights of the longer contexts.  All bytes are equally
        probable if nothing was learned.
        """
        places, out, left = self._contexts(grams), np.zeros(len(grams)), np.arange(len(grams))
        for k in reversed(range(ORDER)):
            context = places[k][left]
            at = self._successor(f"next{k}", context, grams[left] & BYTE)
            found = at >= 0
            out[left[found]] -= STEP * self._arrays[f"p{k}"][at[found]]
            left, context = left[~found], context[~found]
            known = context >= 0
            out[left[known]] -= STEP * self._arrays[f"backoff{k}"][context[known]]
        out[left] -= np.log10(256)
        return out


def quantised(logs: np.ndarray) -> np.ndarray:
    return np.clip(np.round(-logs / STEP), 0, 255).astype(np.uint8)


def lists(name: str, above: np.ndarray, keys: np.ndarray) -> dict[str, np.ndarray]:
    """The last bytes of ``keys``, in a list for each of the contexts ``above``; both are in order."""
    owners = np.searchsorted(above, keys >> np.uint64(8))
    arrays = pointers(np.bincount(owners, minlength=len(above))) | {"symbols": (keys & BYTE).astype(np.uint8)}
    return {f"{name}.{part}": array for part, array in arrays.items()}


def build_trie(grams: np.ndarray, counts: np.ndarray, shared: tuple[np.ndarray, np.ndarray]) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """A shard's trie, and the quantised log-probabilities of its n-grams of full length.

    ``grams`` are all n-grams of the shard's contexts in order, ``shared`` all n-grams of SHARED bytes and their counts.
    """
    arrays, above = {}, np.zeros(1, np.uint64)
    for k in range(ORDER):
        keys, n = (summed(shortened(shared[0], SHARED, k + 1), shared[1]) if k < SHARED else
                   summed(shortened(grams, ORDER, k + 1), counts))
        contexts = np.unique(keys >> np.uint64(8)) if k else above
        parent = np.searchsorted(contexts, keys >> np.uint64(8))
        total, kinds = np.bincount(parent, n, len(contexts)), np.bincount(parent, minlength=len(contexts))
        backoff = kinds / np.maximum(total + kinds, 1)
        shorter = p[np.searchsorted(known, shortened(keys, k + 1, k))] if k else 1 / 256
        p = n / (total + kinds)[parent] + backoff[parent] * shorter
        if k:
            arrays |= lists(f"longer{k - 1}", above, contexts)
        arrays |= lists(f"next{k}", contexts, keys) | {
            f"p{k}": quantised(np.log10(p)), f"backoff{k}": quantised(np.log10(np.where(total > 0, backoff, 1)))}
        above, known = contexts, keys
    return arrays, arrays[f"p{ORDER - 1}"]


def build_index(grams: np.ndarray, logs: np.ndarray) -> dict[str, np.ndarray]:
    """A trie of n-grams of full length in order, with their quantised log-probabilities, and of no shorter ones."""
    arrays, above = {f"p{ORDER - 1}": logs}, np.zeros(1, np.uint64)
    for k in range(1, ORDER):
        contexts = np.unique(grams >> np.uint64(8 * (ORDER - k)))
        arrays |= lists(f"longer{k - 1}", above, contexts)
        above = contexts
    return arrays | lists(f"next{ORDER - 1}", above, grams)


def packed(arrays: dict[str, np.ndarray]) -> bytes:
    out = io.BytesIO()
    np.savez(out, **arrays)
    return out.getvalue()


@lru_cache(maxsize=2)
def mapped(model: bytes) -> Trie:
    """Write the levels to a file of no name, which goes with the process, and map them."""
    arrays, file = np.load(io.BytesIO(model)), tempfile.TemporaryFile()
    places = {}
    for name in arrays.files:
        places[name] = file.tell(), arrays[name].dtype, arrays[name].shape
        file.write(arrays[name].tobytes())
        file.write(bytes(-file.tell() % 8))
    file.flush()
    return Trie({n: np.memmap(file, kind, "r", at, shape) for n, (at, kind, shape) in places.items()})


def shard_of(kind: int, keys: np.ndarray, shards: int) -> np.ndarray:
    """N-grams whose contexts have the nearest SHARED bytes in common are in one shard."""
    return (mix(keys >> np.uint64(8 * (ORDER - SHARED)) if kind == GRAMS else keys) % np.uint64(shards)).astype(np.int32)


def dealt(shard: np.ndarray, columns: dict[str, np.ndarray]) -> pd.DataFrame:
    """A row for each shard in use, with the bytes of its values of every column."""
    order = np.argsort(shard, kind="stable")
    used, first = np.unique(shard[order], return_index=True)
    ends = np.append(first[1:], len(order))
    parts = {name: values[order] for name, values in columns.items()}
    return pd.DataFrame({"shard": used} | {name: [v[a:b].tobytes() for a, b in zip(first, ends)] for name, v in parts.items()})


def count_table(texts: DataFrame, shards: int) -> DataFrame:
    """All words and n-grams with their counts, in rows (``kind``, ``shard``, ``keys``, ``counts``)."""
    def rows(kind: int, keys: np.ndarray, counts: np.ndarray) -> Iterator[pd.DataFrame]:
        shard = shard_of(kind, keys, shards)
        order = np.argsort(shard, kind="stable")
        cuts = np.searchsorted(shard[order], np.arange(shards + 1))
        for i in np.flatnonzero(np.diff(cuts)):
            part = order[cuts[i]:cuts[i + 1]]
            yield pd.DataFrame({"kind": [kind], "shard": [i], "keys": [keys[part].tobytes()], "counts": [counts[part].astype(np.int64).tobytes()]})

    def count(batches):
        held = {WORDS: [], GRAMS: []}
        for batch in batches:
            for _, data, offsets in chunks(batch["text"].tolist(), BUFFER_BYTES):
                data = lower(data)
                ends = np.full(len(offsets) - 1, END[0])
                held[WORDS].append(np.unique(np.concatenate([word_tokens(data, offsets)[0], ends]), return_counts=True))
                held[GRAMS].append(np.unique(byte_grams(data, offsets)[0], return_counts=True))
                for kind, parts in held.items():
                    if sum(len(k) for k, _ in parts[1:]) > 1_000_000:
                        held[kind] = [summed(*map(np.concatenate, zip(*parts)))]
                        if len(held[kind][0][0]) > 4_000_000:
                            yield from rows(kind, *held[kind].pop())
        for kind, parts in held.items():
            if parts:
                yield from rows(kind, *summed(*map(np.concatenate, zip(*parts))))

    def merge(part: pd.DataFrame) -> pd.DataFrame:
        keys, counts = summed(np.frombuffer(b"".join(part["keys"]), np.uint64), np.frombuffer(b"".join(part["counts"]), np.int64))
        return pd.DataFrame({"kind": part["kind"].iloc[:1], "shard": part["shard"].iloc[:1], "keys": [keys.tobytes()],
                             "counts": [counts.tobytes()], "n": [counts.sum()], "distinct": [len(keys)]})

    schema = "kind int, shard int, keys binary, counts binary"
    return stored(texts.select("text").mapInPandas(count, schema).groupBy("kind", "shard")
                  .applyInPandas(merge, f"{schema}, n long, distinct long"), "counts")


def unpacked(column, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column), kind)


def frequent_words(counts: DataFrame, total: int) -> tuple[np.ndarray, np.ndarray]:
    """Words that make up at least one part in MOST_FREQUENT_WORDS of the total: at most so many reach the driver."""
    def select(batches):
        for batch in batches:
            for keys, n in zip(batch["keys"], batch["counts"]):
                kept = (n := np.frombuffer(n, np.int64)) * MOST_FREQUENT_WORDS >= total
                yield pd.DataFrame({"keys": [np.frombuffer(keys, np.uint64)[kept].tobytes()], "counts": [n[kept].tobytes()]})

    rows = counts.where(F.col("kind") == WORDS).select("keys", "counts").mapInPandas(select, "keys binary, counts binary").collect()
    return summed(unpacked((r["keys"] for r in rows), np.uint64), unpacked((r["counts"] for r in rows), np.int64))


def shared_grams(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of SHARED bytes with their counts: at most 2**24."""
    def shorten(batches):
        for batch in batches:
            for keys, n in zip(batch["keys"], batch["counts"]):
                keys, n = summed(shortened(np.frombuffer(keys, np.uint64), ORDER, SHARED), np.frombuffer(n, np.int64))
                yield pd.DataFrame({"gram": keys.astype(np.int64), "n": n})

    found = (counts.where(F.col("kind") == GRAMS).select("keys", "counts").mapInPandas(shorten, "gram long, n long")
             .groupBy("gram").agg(F.sum("n").alias("n")).toArrow())
    return summed(found["gram"].to_numpy().astype(np.uint64), found["n"].to_numpy())


def shard_tries(counts: DataFrame, total: int, shared: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Each shard's ``trie``, and its n-grams that make up at least one part in MOST_FREQUENT_GRAMS of the total."""
    of_all = counts.sparkSession.sparkContext.broadcast(shared)

    def build(batches):
        for batch in batches:
            for shard, keys, n in zip(batch["shard"], batch["keys"], batch["counts"]):
                keys, n = np.frombuffer(keys, np.uint64), np.frombuffer(n, np.int64)
                arrays, logs = build_trie(keys, n, of_all.value)
                kept = n * MOST_FREQUENT_GRAMS >= total
                yield pd.DataFrame({"shard": [shard], "trie": [packed(arrays)], "frequent": [keys[kept].tobytes()], "logs": [logs[kept].tobytes()]})

    return stored(counts.where(F.col("kind") == GRAMS).select("shard", "keys", "counts")
                  .mapInPandas(build, "shard int, trie binary, frequent binary, logs binary"), "tries")


def score(texts: DataFrame, counts: DataFrame, shards: int) -> DataFrame:
    """(``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score``) for each row of ``texts``.

    A null text is empty: it has one token, its end.  Ids must be unique whole numbers.
    """
    bound_batches(texts.sparkSession)
    totals = {r["kind"]: (r["n"], r["v"]) for r in counts.groupBy("kind").agg(F.sum("n").alias("n"), F.sum("distinct").alias("v")).collect()}
    n, distinct = totals.get(WORDS, (0, 0))
    shared = shared_grams(counts)
    tries = shard_tries(counts, totals.get(GRAMS, (0, 0))[0], shared)
    rows = tries.select("frequent", "logs").collect()
    grams, logs = unpacked((r["frequent"] for r in rows), np.uint64), unpacked((r["logs"] for r in rows), np.uint8)
    order = np.argsort(grams)
    send = texts.sparkSession.sparkContext.broadcast
    model = send((packed(build_index(grams[order], logs[order])), *frequent_words(counts, n)))
    nothing = np.empty(0, np.uint64), np.empty(0, np.int64)
    short = send(packed(build_trie(*nothing, shared)[0]))  # for shards that learned nothing

    def look_up(batches):
        """Score each text as far as possible here; rows of other words and n-grams go to their shards."""
        blob, keys, found = model.value
        trie, logs = mapped(blob), np.log10(found + 1.0)

        held = {WORDS: [], GRAMS: []}

        def elsewhere(least: int) -> Iterator[pd.DataFrame]:
            for kind, parts in held.items():
                if sum(len(ids) for ids, _ in parts) >= least:
                    ids, wanted = map(np.concatenate, zip(*parts))
                    parts.clear()
                    rows = dealt(shard_of(kind, wanted, shards), {"ids": ids, "wanted": wanted})
                    rows.insert(1, "kind", kind)
                    yield rows.assign(tokens=None, known=None, base=None, score=None)

        for batch in batches:
            ids = batch["doc_id"].to_numpy(np.int64)
            for first, data, offsets in chunks(batch["text"].tolist(), BUFFER_BYTES):
                data, size = lower(data), len(offsets) - 1
                tokens, begin = word_tokens(data, offsets)
                text = np.concatenate([np.repeat(np.arange(size), np.diff(begin)), np.arange(size)])
                tokens = np.concatenate([tokens, np.full(size, END[0])])
                at = np.minimum(np.searchsorted(keys, tokens), max(0, len(keys) - 1))
                here = keys[at] == tokens if len(keys) else np.zeros(len(tokens), bool)
                grams, starts = byte_grams(data, offsets)
                code, distinct_grams = pd.factorize(grams)
                order = np.argsort(distinct_grams)
                p = np.empty(len(order))
                p[order] = trie.stored(distinct_grams[order])
                p = p[code]
                rare = np.flatnonzero(np.isnan(p))
                p[rare] = 0
                own = ids[first:first + size]
                yield pd.DataFrame({
                    "shard": int(own[0]) % shards, "kind": None, "ids": [own.tobytes()], "wanted": [None],
                    "tokens": [np.bincount(text, minlength=size).tobytes()],
                    "known": [np.bincount(text[here], minlength=size).tobytes()],
                    "base": [np.bincount(text[here], logs[at[here]], size).tobytes()],
                    "score": [np.add.reduceat(p, starts).tobytes()]})
                held[WORDS].append((own[text[~here]], tokens[~here]))
                held[GRAMS].append((own[np.searchsorted(starts, rare, "right") - 1], grams[rare]))
                yield from elsewhere(BUFFER_TOKENS)
        yield from elsewhere(1)

    def add_rare(rows: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        """Sums for each text, packed by the group of texts that they go to."""
        def packed_sums(ids: np.ndarray, **sums: np.ndarray) -> pd.DataFrame:
            return dealt(shard_of(WORDS, ids.astype(np.uint64), shards), {"ids": ids} | sums).assign(**dict.fromkeys(SUMS.keys() - sums.keys()))[columns]

        columns = ["shard", "ids", *SUMS]
        own = rows[rows["kind"].isna()]
        out = [packed_sums(unpacked(own["ids"], np.int64), **{name: unpacked(own[name], kind) for name, kind in SUMS.items()})] if len(own) else []
        learned = shard[shard["trie"].isna()]
        keys, found = unpacked(learned["keys"], np.uint64), unpacked(learned["counts"], np.int64)
        words = rows[rows["kind"] == WORDS]
        wanted, ids = unpacked(words["wanted"], np.uint64), unpacked(words["ids"], np.int64)
        if len(keys) and len(wanted):
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            known = keys[at] == wanted
            ids, place = np.unique(ids[known], return_inverse=True)
            out.append(packed_sums(ids, known=np.bincount(place, minlength=len(ids)),
                                   base=np.bincount(place, np.log10(found[at[known]] + 1.0), len(ids))))
        grams = rows[rows["kind"] == GRAMS]
        if len(grams):
            trie = mapped(next(iter(shard["trie"].dropna()), short.value))
            wanted, code = np.unique(unpacked(grams["wanted"], np.uint64), return_inverse=True)
            ids, place = np.unique(unpacked(grams["ids"], np.int64), return_inverse=True)
            out.append(packed_sums(ids, score=np.bincount(place, trie.log10(wanted)[code], len(ids))))
        return pd.concat(out) if out else pd.DataFrame(columns=columns)

    def add_up(rows: pd.DataFrame) -> pd.DataFrame:
        ids = np.unique(unpacked(rows["ids"], np.int64))
        sums = {"doc_id": ids}
        for name, kind in SUMS.items():
            given = rows[rows[name].notna()]
            place = np.searchsorted(ids, unpacked(given["ids"], np.int64))
            sums[name] = np.bincount(place, unpacked(given[name], kind), len(ids)).astype(kind)
        return pd.DataFrame(sums)

    looked_up = texts.select("doc_id", "text").mapInPandas(
        look_up, "shard int, kind int, ids binary, wanted binary, tokens binary, known binary, base binary, score binary")
    learned = (counts.where(F.col("kind") == WORDS).select("shard", "keys", "counts")
               .unionByName(tries.select("shard", "trie"), allowMissingColumns=True))
    parts = (looked_up.groupBy("shard").cogroup(learned.groupBy("shard"))
             .applyInPandas(add_rare, "shard int, ids binary, tokens binary, known binary, base binary, score binary"))
    sums = parts.groupBy("shard").applyInPandas(add_up, "doc_id long, tokens long, known long, base double, score double")
    return sums.select("doc_id", F.col("tokens").alias("n_tokens"), F.col("known").alias("n_known"), F.lit(n).cast("long").alias("train_tokens"),
                       (F.col("base") - F.col("tokens") * float(np.log10(n + distinct + 1))).alias("base_score"), "score")


def held_out() -> Column:
    """One document in seven, which the model doesn't learn from."""
    return in_fold("doc_id", 7, 2)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document, with counts from six sevenths of them.

    A null text is empty.  If none is left to learn from, no word is known and all bytes are equally probable.
    """
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(8, size // SHARD_BYTES)
    scored = score(docs, count_table(docs.where(~held_out()), shards), shards)
    return scored.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
