"""Byte-level BPE encoding and decoding of whole documents.

Texts longer than a chunk are cut into overlapping chunks that many tasks pre-tokenise at the
same time.  Where the pre-token boundaries of two neighbours meet again inside their overlap,
both scans agree from there on, so the text can be cut there and the pieces encoded apart.
Decoding concatenates the raw bytes of the tokens.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.common import bound_batches, read_table

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 1 << 10
SLICE_ROWS = 256
_LOOKAHEAD = 3  # no alternative of the pattern reads further than this past a short match


def read_ranks(path: str | None = None) -> bytes:
    """The vocabulary file: one base64 token and its rank a line (under 1 MB for 50,000 tokens).

    By default byte_bpe_50k.tiktoken in the folder that TOKENIZER_DIR names.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        return f.read()


@lru_cache(maxsize=2)
def _vocabulary(ranks: bytes) -> tuple[tiktoken.Encoding, dict[int, bytes]]:
    tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=tokens, special_tokens={})
    return encoding, {rank: token for token, rank in tokens.items()}


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A few rows at a time: lists of token ids take many times the room of their text."""
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS)


def boundaries(text: str, at_end: bool) -> list[int]:
    """Places where a cut leaves the pre-tokens on both sides as they are.

    A place right after white space is left out, because the pattern looks one character past
    white space.  Unless the text ends here, so are places that unread text could move.
    """
    last = len(text) if at_end else len(text) - _LOOKAHEAD
    return [m.end() for m in regex.finditer(SPLIT_PATTERN, text)
            if m.end() < last and not m.group()[-1].isspace()]


def stitch(parts: list[tuple[int, str, list[int]]]) -> Iterator[str]:
    """Cut one text into pieces that can be encoded apart.

    ``parts`` are its overlapping chunks in order: start, text, boundaries (from the chunk's
    start).  Where two neighbours share no boundary, they are scanned again as one.
    """
    start, text, cuts = parts[0]
    begin = start
    for next_start, next_text, next_cuts in parts[1:]:
        shared = {start + c for c in cuts}.intersection(next_start + c for c in next_cuts)
        if shared:
            cut = min(shared)
            yield text[begin - start:cut - start]
            begin, start, text, cuts = cut, next_start, next_text, [c for c in next_cuts if next_start + c >= cut]
        else:
            text = text[begin - start:next_start - start] + next_text
            start, cuts = begin, boundaries(text, at_end=False)
    yield text[begin - start:]


def encode(docs: DataFrame, ranks: bytes, id_column: str = "doc_id", text_column: str = "text",
           chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """Token ids of every whole text: one row (id, ``token_ids``) for each row of ``docs``.

    A null text counts as empty and has no ids.  Repeated rows and null ids are kept as they
    are; other columns are ignored.
    """
    bound_batches(docs.sparkSession)
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    ids = docs.select(id_column).schema[0].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode_batches(batches):
        encoding, _ = _vocabulary(shared.value)
        for batch in slices(batches):
            found = [np.array(encoding.encode_ordinary(t.as_py()), np.int32) for t in batch.column("text")]
            lists = pa.ListArray.from_arrays(np.cumsum([0, *map(len, found)], dtype=np.int32), np.concatenate(found))
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in batch.schema.names if n != "text"), lists],
                                             [*(n for n in batch.schema.names if n != "text"), "token_ids"])

    def pretokenise(batches):
        for batch in batches:
            batch["cuts"] = [boundaries(t, last) for t, last in zip(batch["chunk"], batch["is_last"])]
            yield batch.drop(columns="is_last")

    def stitch_document(chunks: pd.DataFrame) -> pd.DataFrame:
        chunks = chunks.sort_values("start")
        pieces = list(stitch(list(zip(chunks["start"], chunks["chunk"], chunks["cuts"]))))
        return pd.DataFrame({"id": chunks["id"].iloc[0], "row": chunks["row"].iloc[0], "piece": range(len(pieces)),
                             "text": pieces})

    short = rows.where(F.length("text") <= chunk_chars).mapInArrow(encode_batches, f"id {ids}, token_ids array<int>")
    last_start = F.floor((F.length("text") - 1) / chunk_chars) * chunk_chars
    chunks = (rows.where(F.length("text") > chunk_chars)
              .withColumn("row", F.monotonically_increasing_id())
              .withColumn("start", F.explode(F.sequence(F.lit(0).cast("long"), last_start, F.lit(chunk_chars).cast("long"))))
              .select("id", "row", "start", (F.col("start") == last_start).alias("is_last"),
                      F.col("text").substr((F.col("start") + 1).cast("int"), F.lit(chunk_chars + overlap_chars)).alias("chunk"))
              .repartition("row", "start"))
    pieces = (chunks.mapInPandas(pretokenise, f"id {ids}, row long, start long, chunk string, cuts array<int>")
              .groupBy("row").applyInPandas(stitch_document, f"id {ids}, row long, piece int, text string")
              .repartition("row", "piece")
              .mapInArrow(encode_batches, f"id {ids}, row long, piece int, token_ids array<int>"))
    long = (pieces.groupBy("row").agg(F.first("id").alias("id"),
                                      F.array_sort(F.collect_list(F.struct("piece", "token_ids"))).alias("pieces"))
            .select("id", F.flatten("pieces.token_ids").alias("token_ids")))
    return short.unionByName(long).withColumnRenamed("id", id_column)


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Add ``decoded``, the raw bytes that each row's ``token_ids`` stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def decode_batches(batches):
        token_bytes = _vocabulary(shared.value)[1].__getitem__
        for batch in slices(batches):
            decoded = pa.array([b"".join(map(token_bytes, ids.as_py())) for ids in batch.column("token_ids")], pa.binary())
            yield batch.append_column("decoded", decoded)

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(decode_batches, f"{columns}, decoded binary")


def round_trip(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and digest both."""
    ranks = read_ranks(ranks_path)
    decoded = decode(encode(read_table(spark, folder, "documents", "doc_id", "text"), ranks), ranks)
    return decoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
