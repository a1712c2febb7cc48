"""Spelling variants, word-piece BPE and token alignment against brute force on hand-made rows."""

import collections
import hashlib
import os
from itertools import accumulate

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from ledgerloom.llm import spelling_variants, token_alignment, word_bpe

TEXTS = [
    None, "", " ", "a", "Hello world's end", "Hello   world \n\n end\t", "x" * 3000 + "!" * 500, "naïve café ΣΑΣ 你好 \U0001f600",
    "é é İx", "a<|endoftext|>b <|startoftext|>", "tab\x1cseparated and\u0085other", "piece▁mark", "\0 <0x41> </s>",
    "the same text twice", "the same text twice", "1234567 3.14159 ²½",
]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(i, t, "clash", 7) for i, t in enumerate(TEXTS)], "doc_id long, text string, id string, block int")


def _file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_word_pieces_equal_the_library_and_decode(documents):
    library, spec = Tokenizer.from_file(_file("word_bpe_49k.json")), word_bpe.read_vocabulary()
    rows = word_bpe.decode(word_bpe.encode(documents, spec), spec).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        ids = library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert row.token_ids == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_merging_takes_the_lowest_rank_first_and_skips_stale_entries():
    # a b c: "bc" ranks first, so "ab" is stale when it comes up; then "a" + "bc".
    ranks, joined = {(1, 2): 1, (2, 3): 0, (1, 4): 2}, [4, 5, 6]
    assert word_bpe.merge([1, 2, 3], ranks, joined) == [6]
    assert word_bpe.merge([1, 2, 2, 3], ranks, joined) == [5, 4]
    assert word_bpe.merge([], ranks, joined) == []


def _aligned(text, a, b):
    """Groups and links of one text, by comparing every pair of ends."""
    encoded = a.encode(" " + text, add_special_tokens=False)
    ids_b = b.encode(text)
    ends_a = [len((" " + text)[:end].encode()) for _, end in encoded.offsets]
    pieces = [bytes(1) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
    ends_b = list(accumulate(map(len, pieces)))
    links = [(x, y) for x, i in zip(encoded.ids, ends_a) for y, j in zip(ids_b, ends_b) if i == j]
    groups, left, right = [], 0, 0
    for end in sorted(set(ends_a) & set(ends_b)):
        i, j = ends_a.index(end) + 1, ends_b.index(end) + 1
        groups.append(",".join(map(str, encoded.ids[left:i])) + "|" + ",".join(map(str, ids_b[right:j])))
        left, right = i, j
    return len(encoded.ids), len(ids_b), ";".join(groups), links


@pytest.mark.parametrize("block_chars", [1, 1 << 22])
def test_alignment_and_link_counts_equal_brute_force(spark, monkeypatch, block_chars):
    monkeypatch.setattr(token_alignment, "BLOCK_CHARS", block_chars)
    texts = ["The unbelievable story of tokenization", "the story, the story", "  two  spaces\nand lines ", "1234567 tokens!!"] * 2
    a, b = Tokenizer.from_file(_file("byte_bpe_50k.json")), sentencepiece.SentencePieceProcessor(model_file=_file("piece_bpe_32k.model"))
    expected = [_aligned(text, a, b) for text in texts]
    counts = collections.Counter(link for *_, links in expected for link in links)
    best = {second: max(n for (_, s), n in counts.items() if s == second) for _, second in counts}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ranks, pieces = token_alignment.read_ranks(), token_alignment.read_pieces()
    rows = {r.doc_id: r for r in token_alignment.link_counts(docs, ranks, pieces).collect()}
    groups = {r.doc_id: r.groups for r in token_alignment.token_groups(docs, ranks, pieces).collect()}
    for i, (n_a, n_b, text_groups, links) in enumerate(expected):
        assert groups[i] == text_groups
        assert (rows[i].n_a, rows[i].n_b, rows[i].n_links) == (n_a, n_b, len(links))
        assert rows[i].count_sum == sum(counts[link] for link in links)
        assert rows[i].n_best == sum(counts[link] == best[link[1]] for link in links)
        assert rows[i].groups_sha256 == hashlib.sha256(text_groups.encode()).hexdigest()


def test_tokens_that_end_together_are_found_at_once():
    # Ends at 1, 3, 6, 7 and at 3, 4, 5, 7.
    a_last, b_last = token_alignment.common_ends(np.array([1, 2, 3, 1]), np.array([3, 1, 1, 2]))
    assert a_last.tolist() == [False, True, False, True]
    assert b_last.tolist() == [True, False, False, True]


def test_alignment_of_odd_texts(documents):
    rows = token_alignment.link_counts(documents, token_alignment.read_ranks(), token_alignment.read_pieces()).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(TEXTS)))
    without = {TEXTS[r.doc_id] for r in rows if r.n_a == 0}
    assert without == {None, "", "piece▁mark"}
    assert all(r.groups_sha256 == "" and r.count_sum == 0 for r in rows if r.n_a == 0)


def _near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


@pytest.mark.parametrize("shard_words", [3, 50_000])
def test_near_words_equal_all_pairs(spark, shard_words):
    words = {"a", "ab", "ba", "abc", "aab", "abb", "abcd", "abcde", "abcdf", "xbcde", "abccde", "abcdee", "hello", "hallo", "hell", "helloo",
             "hlelo", "école", "ecole", "你好", "你好吗", "\U0001f600\U0001f601", "\U0001f600b", "z" * 500, "z" * 501}
    table = spark.createDataFrame([(w, 1) for w in [*words, "hello", None, ""]], "word string, near int")
    found = spelling_variants.near_words(table, shard_words).collect()
    expected = {(a, b) for a in words for b in words if len(a) > 1 and len(b) > 1 and _near(a, b)}
    assert len(found) == len(expected)
    assert {(r.word, r.near) for r in found} == expected


def test_forms_lead_to_the_root(spark):
    counts = [("house", 100), ("housee", 50), ("houseee", 25), ("mouse", 100), ("louse", 99), ("plant", 3), ("plane", 5), ("alone", 1)]
    rows = {r.word: r for r in spelling_variants.variant_groups(spark.createDataFrame(counts, "word string, n long")).collect()}
    assert len(rows) == len(counts)
    assert (rows["houseee"].form, rows["houseee"].root, rows["houseee"].form_n) == ("housee", "house", 50)
    assert (rows["house"].form, rows["house"].root, rows["house"].n_near, rows["house"].form_n) == (None, "house", 3, None)
    assert rows["plant"].form is None and rows["plant"].n_near == 1  # 5 is not twice 3
    assert rows["alone"].n_near == 0


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert spelling_variants.document_spelling_variants(spark, str(tmp_path)).count() == 0
    assert word_bpe.word_piece_round_trip(spark, str(tmp_path)).count() == 0
    assert token_alignment.aligned_documents(spark, str(tmp_path)).count() == 0
