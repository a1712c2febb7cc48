"""Alignment of two tokenizers: which tokens of both cover the same bytes.

Each tokenizer's tokens end at certain bytes of the text.  Where tokens of both end, the text can be
cut, so each cut closes a group of tokens that stand for the same bytes.  The ends of all tokens of a
piece of text are compared at once, as arrays.

Neither tokenizer lets a token cross a space between two other characters, so a long text is cut at such spaces
and aligned piece by piece.

How often two tokens are linked over all documents comes from blocks of documents: each block stores
its distinct pairs once, so that only they are shuffled and counted, not each link of each document.
"""

from __future__ import annotations

import base64
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.byte_bpe import SPLIT_PATTERN, read_ranks
from ledgerloom.llm.common import bound_batches, read_table
from ledgerloom.session import stored

BLOCK_CHARS = 1 << 22
RUN_CHARS = 1 << 16
RUN_EDGE = re.compile(r"(?<=\S) (?=\S)")
SPACE = "▁"


class Run(NamedTuple):
    """The aligned tokens of a piece of text.

    ``n_pairs`` counts the pairs of tokens within a group.  ``groups`` is ``a1,a2|b1;a3|b2,b3``: the ids of both
    tokenizers in order.  ``links`` holds the tokens that end together, the first id times 2**32 plus the second.
    """
    n_a: int
    n_b: int
    n_pairs: int
    groups: str
    links: np.ndarray


def read_pieces(path: str | None = None) -> bytes:
    """The second tokenizer's file (about 500 kB).

    By default piece_bpe_32k.model in the folder that TOKENIZER_DIR names.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as f:
        return f.read()


def common_ends(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which tokens of each side end where one of the other side ends.

    The sizes are those of all tokens of the same bytes, in order; none is 0.
    """
    a_ends, b_ends = np.cumsum(a_sizes), np.cumsum(b_sizes)
    at_a, at_b = np.zeros((2, a_ends[-1] + 1), bool)
    at_a[a_ends] = at_b[b_ends] = True
    return at_b[a_ends], at_a[b_ends]


def cut_text(text: str, chars: int = RUN_CHARS) -> Iterator[str]:
    """Pieces of about ``chars`` characters, cut at spaces between two other characters, without those spaces."""
    start = 0
    while len(text) - start > chars and (edge := RUN_EDGE.search(text, start + chars)):
        yield text[start:edge.start()]
        start = edge.end()
    yield text[start:]


class Aligner:
    """Aligns the tokens of a byte-level vocabulary with those of a vocabulary of pieces."""

    def __init__(self, ranks: bytes, pieces: bytes):
        tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self._encode_a = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=tokens, special_tokens={}).encode_to_numpy
        self._sizes_a = np.zeros(max(tokens.values()) + 1, np.int64)
        self._sizes_a[list(tokens.values())] = list(map(len, tokens))
        model = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self._encode_b = model.encode
        names = [model.id_to_piece(i) for i in range(model.vocab_size())]
        if any(SPACE in name.lstrip(SPACE) for name in names):
            raise ValueError("a piece crosses a space, so that texts cannot be cut at spaces")
        self._bytes_b = [bytes([int(name[1:-1], 16)]) if model.is_byte(i) else name.replace(SPACE, " ").encode()
                         for i, name in enumerate(names)]
        self._sizes_b = np.array(list(map(len, self._bytes_b)))
        # Every id as text, followed by what comes after it within a group, after the first and after the second side.
        self._n_ids = max(len(self._sizes_a), len(names))
        self._written = np.array([f"{i}{mark}" for mark in ",|;" for i in range(self._n_ids)], object)

    def _align_run(self, run: str) -> Run | None:
        raw, b = (" " + run).encode(), self._encode_b(run)
        if b"".join(map(self._bytes_b.__getitem__, b)) != raw:
            return None
        a, b = self._encode_a(" " + run, disallowed_special=()).astype(np.int64), np.array(b)
        if self._sizes_a[a].sum() != len(raw):  # its tokens are parts of the text in order, so only a gap can differ
            return None
        a_last, b_last = common_ends(self._sizes_a[a], self._sizes_b[b])
        a_ends, b_ends = np.flatnonzero(a_last), np.flatnonzero(b_last)
        # A group's first ids come after all earlier groups, its second ids after its first ones.
        written = np.empty(len(a) + len(b), np.int64)
        written[np.arange(len(a)) + np.append(0, b_ends + 1)[np.cumsum(a_last) - a_last]] = a + self._n_ids * a_last
        written[np.arange(len(b)) + a_ends[np.cumsum(b_last) - b_last] + 1] = b + 2 * self._n_ids * b_last
        groups = "".join(self._written[written].tolist())[:-1]
        n_pairs = int(np.diff(a_ends, prepend=-1) @ np.diff(b_ends, prepend=-1))
        return Run(len(a), len(b), n_pairs, groups, (a[a_ends] << 32) + b[b_ends])

    def align(self, text: str | None) -> list[Run]:
        """The text's runs in order; none if it is null or empty, or either tokenizer changes its bytes."""
        runs = [self._align_run(run) for run in cut_text(text)] if text else []
        return [] if any(run is None for run in runs) else runs


@lru_cache(maxsize=1)
def _loaded(ranks: bytes, pieces: bytes) -> Aligner:
    return Aligner(ranks, pieces)


def token_groups(docs: DataFrame, ranks: bytes, pieces: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each text's aligned ids: one row (id, ``groups``) for each row of ``docs``.

    ``groups`` reads ``a1,a2|b1;a3|b2,b3``.  It is empty for texts that are null or empty, or that one of
    the tokenizers changes.  Repeated rows and null ids are kept; other columns are ignored.
    """
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast((ranks, pieces))

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = _loaded(*shared.value)
        for batch in batches:
            groups = [";".join(run.groups for run in aligner.align(text)) for text in batch[text_column]]
            yield pd.DataFrame({id_column: batch[id_column], "groups": groups})

    ids = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInPandas(align, f"`{id_column}` {ids}, groups string")


def _blocks(docs: DataFrame, ranks: bytes, pieces: bytes) -> DataFrame:
    """Documents with their links, and a row for each block of documents with the links' distinct pairs.

    ``links`` are places in the ``pairs`` of the document's block.
    """
    shared = docs.sparkSession.sparkContext.broadcast((ranks, pieces))
    types = {"block": pa.int64(), "n_a": pa.int64(), "n_b": pa.int64(), "n_pairs": pa.int64(), "groups_sha256": pa.string(),
             "links": pa.list_(pa.int32()), "pairs": pa.list_(pa.int64()), "n": pa.list_(pa.int64())}

    def rows(number: int, columns: dict) -> pa.RecordBatch:
        n = len(next(iter(columns.values())))
        columns["block"] = [number] * n
        return pa.RecordBatch.from_pydict({name: pa.array(columns[name], kind) if name in columns else pa.nulls(n, kind)
                                           for name, kind in types.items()})

    def block(number: int, texts: dict[str, list]) -> Iterator[pa.RecordBatch]:
        links = texts["links"]
        places, pairs = pd.factorize(np.concatenate(links))
        yield rows(number, texts | {"links": np.split(places.astype(np.int32), np.cumsum([*map(len, links)])[:-1])})
        yield rows(number, {"pairs": [pairs], "n": [np.bincount(places, minlength=len(pairs))]})

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _loaded(*shared.value)
        number, texts, size = TaskContext.get().partitionId() << 32, defaultdict(list), 0
        for batch in batches:
            types["id"] = batch.schema.field("id").type
            for key, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist()):
                runs = aligner.align(text)
                texts["id"].append(key)
                for name in ("n_a", "n_b", "n_pairs"):
                    texts[name].append(sum(getattr(run, name) for run in runs))
                texts["groups_sha256"].append(sha256(";".join(run.groups for run in runs).encode()).hexdigest() if runs else "")
                texts["links"].append(np.concatenate([np.empty(0, np.int64), *(run.links for run in runs)]))
                size += len(text or "")
                if size >= BLOCK_CHARS:
                    yield from block(number, texts)
                    number, texts, size = number + 1, defaultdict(list), 0
        if texts:
            yield from block(number, texts)

    key = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(align, "block long, n_a long, n_b long, n_pairs long, groups_sha256 string, links array<int>, "
                                  f"pairs array<long>, n array<long>, id {key}")


def link_counts(docs: DataFrame, ranks: bytes, pieces: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How each text's tokens align, and how common its links are over all of ``docs``.

    A link is a pair of tokens, one of each tokenizer, that end together; its count is the number of links
    between the same two ids in all texts.  One row for each row of ``docs``: the id, ``n_a`` and ``n_b`` (tokens),
    ``n_groups``, ``n_links``, ``n_best`` (links whose count is the highest of their second id), ``count_sum``,
    ``groups_sha256`` (of the text that :func:`token_groups` gives) and ``n_pairs`` (pairs of tokens within a group).
    Texts that are null or empty, or that a tokenizer changes, have zeros and an empty digest.
    """
    bound_batches(docs.sparkSession)
    blocks = stored(_blocks(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")), ranks, pieces), "aligned")
    pairs = (blocks.where("pairs is not null").select("block", F.posexplode(F.arrays_zip("pairs", "n")).alias("place", "of"))
             .select("block", "place", F.col("of.pairs").alias("pair"), F.col("of.n").alias("n")))
    counts = stored(pairs.groupBy("pair").agg(F.sum("n").alias("total")).withColumn("b", F.expr("pair & 4294967295")), "pair-counts")
    highest = F.broadcast(counts.groupBy("b").agg(F.max("total").alias("highest")))  # a row for each id at most
    of_blocks = (pairs.join(counts.join(highest, "b"), "pair")
                 .select(F.col("block").alias("of_block"), "place", "total", (F.col("total") == F.col("highest")).alias("is_best")))

    def count(texts: pd.DataFrame, pairs: pd.DataFrame) -> pd.DataFrame:
        pairs = pairs.sort_values("place")
        ends = np.cumsum([0, *map(len, texts["links"])])
        links = np.concatenate([*texts["links"], np.empty(0, np.int32)]).astype(np.int64)

        def sums(values: pd.Series) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(values.to_numpy(np.int64)[links])])[ends])

        n_links = np.diff(ends)
        return texts.drop(columns=["block", "links"]).assign(
            n_groups=n_links, n_links=n_links, n_best=sums(pairs["is_best"]), count_sum=sums(pairs["total"]))

    texts = blocks.where("pairs is null").select("block", "id", "n_a", "n_b", "n_pairs", "groups_sha256", "links")
    key = blocks.schema["id"].dataType.simpleString()
    counted = texts.groupBy("block").cogroup(of_blocks.groupBy("of_block")).applyInPandas(
        count, f"id {key}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string, n_pairs long")
    return counted.withColumnRenamed("id", id_column)


def aligned_documents(spark: SparkSession, folder: str, ranks_path: str | None = None, pieces_path: str | None = None) -> DataFrame:
    """Align two tokenizers on every document and count their links."""
    return link_counts(read_table(spark, folder, "documents"), read_ranks(ranks_path), read_pieces(pieces_path))
