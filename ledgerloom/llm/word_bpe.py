"""BPE encoding and decoding with a vocabulary of word pieces, where the last piece of a word is marked.

The symbols of a word are a doubly linked list, and a priority queue holds its mergeable neighbours by
merge rank.  Entries whose symbols have changed since are skipped when they come up.  A word of n
symbols so takes about n log n steps, however long it is.  Decoding joins the tokens' strings.

The ids of short words are remembered.  Text beyond the Latin letters goes through the tokenizer file's own
normaliser, run by run between spaces, which no token crosses.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerloom.llm.byte_bpe import slices
from ledgerloom.llm.common import Remembered, bound_batches, read_table

REMEMBERED = 1 << 19
NOT_LATIN = re.compile("[^\0-\u024F]")  # normalising text without a match only lowers its case


def read_vocabulary(path: str | None = None) -> str:
    """The tokenizer file: JSON with normaliser, splitting rule, vocabulary and merges (about 3 MB).

    By default word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        return f.read()


# The vocabulary writes bytes as characters: printable ones as themselves, the others from U+0100 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_OTHERS = {byte: 256 + i for i, byte in enumerate(b for b in range(256) if b not in _PRINTABLE)}


def byte_level(word: str) -> str:
    return word.encode().decode("latin-1").translate(_OTHERS)


def merge(symbols: list[int], ranks: dict[tuple[int, int], int], joined: list[int]) -> list[int]:
    """Join neighbouring symbols, always the pair of lowest rank, the leftmost of equal ones.

    ``ranks`` holds the rank of each pair that can be joined, ``joined`` the new symbol by rank.
    """
    n = len(symbols)
    symbols = [*symbols, -1]  # the end, which joins with nothing
    before, after = list(range(-1, n)), list(range(1, n + 2))
    rank_of = ranks.get
    queue = [(rank << 32) + i for i, pair in enumerate(zip(symbols, symbols[1:])) if (rank := rank_of(pair)) is not None]
    heapify(queue)
    while queue:
        entry = heappop(queue)
        i, rank = entry & 0xFFFFFFFF, entry >> 32
        j = after[i]
        if rank_of((symbols[i], symbols[j])) != rank:
            continue  # stale: one of both has been joined since
        symbols[i], symbols[j] = now, _ = joined[rank], -1
        after[i] = j = after[j]
        before[j] = i
        if (rank := rank_of((now, symbols[j]))) is not None:
            heappush(queue, (rank << 32) + i)
        if (k := before[i]) >= 0 and (rank := rank_of((symbols[k], now))) is not None:
            heappush(queue, (rank << 32) + k)
    return [s for s in symbols if s >= 0]


class WordBPE:
    """Encodes and decodes texts by one tokenizer file."""

    def __init__(self, spec: str):
        fields, rules = json.loads(spec), Tokenizer.from_str(spec)
        model = fields["model"]
        self._normalize, self._split = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str
        self._split_latin = regex.compile(fields["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self._ids, self._word_end = model["vocab"], model["end_of_word_suffix"]
        self._ranks = {(self._ids[a], self._ids[b]): rank for rank, (a, b) in enumerate(model["merges"])}
        self._joined = [self._ids[a + b] for a, b in model["merges"]]
        self._special = {t["content"]: t["id"] for t in fields["added_tokens"]}
        self._split_special = re.compile("(" + "|".join(sorted(map(re.escape, self._special), key=len, reverse=True)) + ")").split
        strings = {i: s for s, i in [*self._ids.items(), *self._special.items()]}
        self._strings = np.array([strings.get(i) for i in range(max(strings) + 1)], object)
        self._of_run, self._of_word = Remembered(self._encode_run, REMEMBERED), Remembered(self._encode_latin, REMEMBERED)

    def _encode_word(self, word: str) -> list[int]:
        symbols = [*word[:-1], word[-1] + self._word_end]
        return merge([self._ids[s] for s in symbols if s in self._ids], self._ranks, self._joined)

    def _encode_latin(self, word: str) -> list[int]:
        return self._encode_word(byte_level(word))

    def _encode_run(self, run: str) -> list[int]:
        return [i for word, _ in self._split(self._normalize(run)) for i in self._encode_word(word)]

    def encode(self, text: str | None) -> np.ndarray:
        found: list[Iterable[list[int]]] = []
        for part in self._split_special(text or ""):
            if part in self._special:
                found.append([[self._special[part]]])
            elif NOT_LATIN.search(part):
                found.append(map(self._of_run.__getitem__, part.split(" ")))
            else:  # the same, in fewer steps
                found.append(map(self._of_word.__getitem__, self._split_latin(part.lower())))
        return np.fromiter(chain.from_iterable(chain.from_iterable(found)), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return " ".join(self._strings[ids])


@lru_cache(maxsize=1)
def _loaded(spec: str) -> WordBPE:
    return WordBPE(spec)


def encode(docs: DataFrame, spec: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids of every whole text: one row (id, ``token_ids``) for each row of ``docs``.

    A null text counts as empty and has no ids.  Repeated rows and null ids are kept as they are; other
    columns are ignored.  The strings of special tokens inside a text become those tokens.
    """
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    def encode_batches(batches):
        bpe = _loaded(shared.value)
        for batch in slices(batches):
            found = [bpe.encode(t.as_py()) for t in batch.column(1)]
            lists = pa.ListArray.from_arrays(np.cumsum([0, *map(len, found)], dtype=np.int32), np.concatenate(found))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], [id_column, "token_ids"])

    ids = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(encode_batches, f"`{id_column}` {ids}, token_ids array<int>")


def decode(encoded: DataFrame, spec: str) -> DataFrame:
    """Add ``decoded``, the strings of each row's ``token_ids`` with a space between them."""
    shared = encoded.sparkSession.sparkContext.broadcast(spec)

    def decode_batches(batches):
        bpe = _loaded(shared.value)
        for batch in slices(batches):
            lists = batch.column("token_ids")
            texts = map(bpe.decode, np.split(lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().to_numpy())[:-1]))
            yield batch.append_column("decoded", pa.array(texts, pa.string()))

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(decode_batches, f"{columns}, decoded string")


def word_piece_round_trip(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and digest both."""
    spec = read_vocabulary(path)
    decoded = decode(encode(read_table(spark, folder, "documents"), spec), spec)
    return decoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
