"""Fingerprints of documents from their improbable features.

Every window of 64 bytes is ranked by its entropy: windows of unusually high entropy are rare in
ordinary text.  A window that is the rarest among its neighbours often enough is a feature.  The
features go into a chain of Bloom filters, and two fingerprints are as alike as the filters' set
bits overlap beyond what chance explains.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.common import RangeHash, bound_batches, chunks, read_table

WINDOW = 64
LEAST_WINS = 16  # of the WINDOW neighbourhoods that a window is in
FILTER_BITS = 2048
FILTER_FEATURES = 160
HASHES = 5
CHANCE = 0.3  # overlap counts from this far between the expected and the greatest possible one
ROWS_PER_SLICE = 5_000
BUFFER_BYTES = 1 << 17  # small enough for the processor's cache
_WEIGHTS = np.round(np.arange(WINDOW + 1) * np.log2(np.maximum(np.arange(WINDOW + 1), 1)) * (1 << 20)).astype(np.int64)


def window_entropies(data: np.ndarray) -> np.ndarray:
    """The entropy of the bytes in each window, in steps of 1/64 bit."""
    ahead, behind = np.ones(len(data), np.uint8), np.ones(len(data), np.uint8)
    for d in range(1, WINDOW):  # how often each byte occurs in the window it starts, and in the one it ends
        same = data[:-d] == data[d:]
        ahead[:-d] += same
        behind[d:] += same
    gain = _WEIGHTS[1:] - _WEIGHTS[:-1]
    sums = np.empty(len(data) - WINDOW + 1, np.int64)
    sums[0] = _WEIGHTS[np.bincount(data[:WINDOW])].sum()
    sums[1:] = gain[behind[WINDOW:] - 1] - gain[ahead[:-WINDOW] - 1]
    return ((6 << 26) - np.cumsum(sums)) >> 20


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the selected windows of all texts in a buffer, and the text each is in."""
    if len(data) < WINDOW:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    entropy = window_entropies(data)
    at = np.arange(len(entropy))
    text = np.searchsorted(offsets, at, "right") - 1
    inside = at + WINDOW < offsets[text + 1]  # a newline ends each text
    rarest = np.where(inside, (entropy << 32) | (len(at) - at), -1)  # the leftmost of equals
    for width in (1, 2, 4, 8, 16, 32):
        rarest[:-width] = np.maximum(rarest[:-width], rarest[width:])
    winner = len(at) - (rarest[inside] & 0xFFFFFFFF)
    chosen = np.flatnonzero(np.bincount(winner, minlength=1) >= LEAST_WINS)
    return chosen, text[chosen]


def fingerprints(texts: list[str | None]) -> list[bytes]:
    """Chained Bloom filters of each text; a text without a feature is one itself, an empty one has none."""
    out = []
    for _, data, offsets in chunks(texts, BUFFER_BYTES):
        starts, of_text = features(data, offsets)
        found = np.bincount(of_text, minlength=len(offsets) - 1)
        whole = np.flatnonzero((found == 0) & (np.diff(offsets) > 1))
        begin = np.concatenate([starts, offsets[whole]])
        end = np.concatenate([starts + WINDOW, offsets[whole + 1] - 1])
        of_text = np.concatenate([of_text, whole])
        order = np.argsort(of_text, kind="stable")
        hashes, of_text = RangeHash(data)(begin[order], end[order]), of_text[order]
        found[whole] = 1
        filters = -(-found // FILTER_FEATURES)
        first = np.cumsum([0, *filters])
        place = np.arange(len(of_text)) - np.repeat(np.cumsum(found) - found, found)
        filter_no = first[of_text] + place // FILTER_FEATURES
        bits = np.zeros((first[-1], FILTER_BITS), bool)
        for i in range(HASHES):
            bits[filter_no, (hashes >> np.uint64(11 * i)) & np.uint64(FILTER_BITS - 1)] = True
        packed = np.packbits(bits, axis=1)
        out += (packed[a:b].tobytes() for a, b in zip(first[:-1], first[1:]))
    return out


def likeness(a: bytes, b: bytes) -> float:
    """From 0 (no more in common than chance gives) to 1 (the same features)."""
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    fewer, more = (np.frombuffer(x, np.uint64).reshape(-1, FILTER_BITS // 64) for x in sorted((a, b), key=lambda x: (len(x), x)))
    common = np.bitwise_count(fewer[:, None] & more[None]).sum(axis=2, dtype=np.int64)
    of_fewer, of_more = (np.bitwise_count(x).sum(axis=1, dtype=np.int64) for x in (fewer, more))
    greatest = np.minimum(of_fewer[:, None], of_more[None])
    expected = of_fewer[:, None] * of_more[None] / FILTER_BITS
    floor = expected + CHANCE * (greatest - expected)
    score = np.where(greatest > floor, (common - floor) / np.maximum(greatest - floor, 1e-9), 0)
    return float(np.clip(score.max(axis=1), 0, 1).mean())


def in_slices(docs: DataFrame) -> tuple[DataFrame, int]:
    """Deal documents out by ranges of ids, each range followed by the first document of the next.

    Adds ``slice`` and ``borrowed``; after the last range comes the very first document.  The
    driver receives two numbers for each slice.
    """
    count = max(1, docs.count() // ROWS_PER_SLICE)
    cuts = np.unique(docs.approxQuantile("doc_id", [i / count for i in range(1, count)], 0.1 / count)) if count > 1 else np.empty(0)

    @F.pandas_udf("long")
    def slice_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, ids, "right"))

    firsts = sorted(tuple(r) for r in docs.groupBy(slice_of("doc_id").alias("slice")).agg(F.min("doc_id")).collect())
    lender = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}

    @F.pandas_udf("array<long>")
    def slices_of(ids: pd.Series) -> pd.Series:
        return pd.Series([[s, lender[i]] if i in lender else [s] for s, i in zip(np.searchsorted(cuts, ids, "right"), ids)])

    dealt = docs.select("*", F.posexplode(slices_of("doc_id")).alias("borrowed", "slice"))
    return dealt, max(1, len(firsts))


def edited_and_next(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document, and compare it with an edited version of itself and with the next document.

    The edited version ends with the start of the next document, by id, instead of its own last quarter.  A null text
    is empty; no documents give no rows.
    """
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    bound_batches(spark)
    dealt, slices = in_slices(docs)

    def compare(batches):
        held = None  # the last row so far, which waits for its successor
        for batch in batches:
            rows = list(zip(batch["slice"], batch["borrowed"], batch["doc_id"], (t or "" for t in batch["text"]),
                            fingerprints(batch["text"].tolist())))
            rows = [held, *rows] if held else rows
            pairs = [(a, b) for a, b in zip(rows, rows[1:]) if not a[1]]
            kept = [len(a[3]) - len(a[3]) // 4 for a, _ in pairs]
            edited = [a[3][:k] + b[3][:len(a[3]) - k] for k, (a, b) in zip(kept, pairs)]
            held = rows[-1]
            yield pd.DataFrame([
                (a[2], len(a[3]), text, a[4].hex(), other.hex(), likeness(a[4], other), likeness(a[4], b[4]))
                for (a, b), text, other in zip(pairs, edited, fingerprints(edited))],
                columns=["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    compared = (dealt.repartition(slices, "slice").sortWithinPartitions("slice", "borrowed", "doc_id")
                .select("slice", "borrowed", "doc_id", "text")
                .mapInPandas(compare, "doc_id long, n_chars long, edited string, fingerprint string, "
                                      "edited_fingerprint string, near_edited double, near_next double"))
    return compared.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint",
                           "edited_fingerprint", "near_edited", "near_next")
