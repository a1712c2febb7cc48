"""Corpus operators against brute force, round trips and held-out accuracy, on rows made up here.

Every operator also gets odd rows: null and empty texts, very long ones, repeated rows, empty tables,
and extra columns whose names clash with results.
"""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerloom.llm import (
    byte_bpe,
    embedding_links,
    fingerprints,
    language_id,
    near_duplicates,
    personal_data,
    repeated_passages,
    source_mix,
    text_scores,
    web_archives,
)
from ledgerloom.llm.components import components

SYLLABLES = {"aa": "ka lo mi ta re su".split(), "bb": "gor zup xen quil brod fli".split()}


def prose(seed, n_words, lang="aa"):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n_words))


def documents(spark, texts):
    """Texts with ids from 0 on, and columns that clash with names the operators use."""
    rows = [(i, t, "aa", "s1", 7, "x", 1.5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, id int, spans string, score double")


ODD = [None, "", " \n\t", "a", "\x00  é🙂 x", "word " * 5000, "z" * 70000]


def test_bpe_equals_the_tokenizer_at_any_chunk_size(spark):
    ranks = byte_bpe.read_ranks()
    encoding, _ = byte_bpe._vocabulary(ranks)
    texts = ODD + [prose(1, 400), "I'll we've 'r'e  \n\n x 12 345!!" * 30, " " * 900 + "end", "don't" * 200]
    for size, overlap in ((1 << 16, 1 << 10), (100, 20), (37, 9)):
        encoded = byte_bpe.encode(documents(spark, texts[:5] + texts[7:]), ranks, chunk_chars=size, overlap_chars=overlap)
        for row in byte_bpe.decode(encoded, ranks).collect():
            text = (texts[:5] + texts[7:])[row.doc_id] or ""
            assert row.token_ids == encoding.encode_ordinary(text)
            assert bytes(row.decoded).decode() == text
    assert byte_bpe.encode(documents(spark, []), ranks).count() == 0


def test_the_pipeline_decodes_what_it_encodes(spark):
    texts = [*ODD[1:5], prose(1, 50)]
    rows = corpus_pipeline.encode_tokens(spark, documents(spark, texts), "").collect()
    assert {r.doc_id: bytes(r.decoded).decode() for r in rows} == dict(enumerate(texts))


def test_language_of_texts_not_learned_from(spark):
    docs = spark.createDataFrame([(i, prose(i, 30, lang), lang) for i in range(80) for lang in ("aa", "bb")],
                                 "doc_id long, text string, lang string")
    profiles = language_id.learn_profiles(docs)
    new = spark.createDataFrame([(prose(1000 + i, 25, lang), lang) for i in range(20) for lang in ("aa", "bb")], "text string, lang string")
    found = language_id.identify(new, profiles)
    assert found.where("lang != lang_pred").count() == 0 and found.where("score <= 0 or score > 1").count() == 0
    odd = language_id.identify(documents(spark, ODD), profiles).orderBy("doc_id").collect()
    assert [r.lang_pred == "und" for r in odd] == [True, True, True, False, False, False, False]
    nothing = language_id.learn_profiles(docs.limit(0))
    assert {r.lang_pred for r in language_id.identify(new, nothing).collect()} == {"und"}


def test_a_rare_language_is_learned_from_a_small_sample(spark):
    docs = spark.createDataFrame([(i, prose(i, 30, "bb" if i < 3 else "aa"), "bb" if i < 3 else "aa") for i in range(2000)],
                                 "doc_id long, text string, lang string")
    profiles = language_id.learn_profiles(docs, max_docs=20)
    assert language_id.identify(docs, profiles).where("lang != lang_pred").count() == 0


BASE = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    out = []
    for kind, pattern in BASE.items():
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in re.sub("[^0-9]", "", m.group())]
            luhn = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
            if {"email": True, "ip": all(int(p) < 256 for p in m.group().split(".")) if kind == "ip" else 0,
                    "card": 14 <= len(digits) <= 19 and luhn, "phone": 10 <= len(digits) <= 15}[kind]:
                out.append((m.start(), list(BASE).index(kind), m.end()))
    return [(s, e, list(BASE)[k]) for s, k, e in sorted(out)]


def test_exact_personal_data_equals_the_patterns():
    rng = random.Random(4)  # made-up fragments, no one's data
    parts = ["a.b@c.de", "@", "x@y", "..", "1.2.3.4", ".5", "300.1.1.1", "+1 (279) 555-0024", "4111 1111 1111 1111", "-", " ", "7", "+", "é"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 9)))
        assert personal_data.exact_spans(text) == plain_spans(text), text


def test_look_alikes_are_learned_and_redacted(spark):
    # Made-up contact lines: valid numbers, one with a mistyped digit, and numbers inside longer tokens.
    texts = [f"{prose(i, 8)} 4111111111111111 {prose(i + 1, 8)} +1 (279) 555-{i:04d} id x4242424242424241y" for i in range(60)]
    docs = documents(spark, [*texts, f"{prose(77, 8)} 4111111111111112 {prose(78, 8)}", *ODD])
    model = personal_data.learn(docs)
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs, model).collect()}
    assert [s.kind for s in found[0].exact] == ["card", "phone"]
    assert not found[60].exact and [s.kind for s in found[60].spans] == ["card"]
    redacted = {r.doc_id: r.text for r in personal_data.redact(docs, model).collect()}
    assert "555" not in redacted[0] and "<phone>" in redacted[0] and redacted[61] is None
    assert not personal_data.learn(docs.limit(0)).thresholds


def test_examples_of_all_texts_are_learned(spark, monkeypatch):
    # Made-up numbers, one in each of many short texts.
    docs = spark.range(45_000).select(F.format_string("id x%014dy", "id").alias("text"))
    learned_from = []
    monkeypatch.setattr(personal_data, "stored", lambda df, label: learned_from.append(df.count()) or df.limit(0))
    personal_data.learn(docs)
    assert learned_from == [45_000 * 2]


def test_copies_of_a_text_do_not_change_what_is_learned(spark, monkeypatch):
    # Made-up contact lines, one of them in many copies.
    texts = [f"{prose(i, 8)} 4111111111111111 {prose(i + 1, 8)} +1 (279) 555-{i:04d} id x4242424242424241y" for i in range(30)]
    learned_from = []
    monkeypatch.setattr(personal_data, "stored", lambda df, label: learned_from.append(df.count()) or df.limit(0))
    for copies in (0, 500):
        personal_data.learn(documents(spark, texts + texts[:1] * copies))
    assert learned_from[0] == learned_from[1] > 0


def test_mix_comes_near_its_targets(spark):
    docs = spark.createDataFrame([(i, prose(i, i % 40), s) for i, s in enumerate(["hot"] * 300 + ["b"] * 60 + [None] * 40)] + [(999, None, "b")],
                                 "doc_id long, text string, source string")
    sized = source_mix.with_sizes(docs, "doc_id")
    shares = source_mix.source_shares(sized)
    assert [s.source for s in shares] == ["b", "hot", None]
    assert math.isclose(sum(s.target for s in shares), 1.5 * sum(s.size for s in shares))
    taken = source_mix.mix(sized.withColumnRenamed("doc_id", "row"), shares)
    assert sorted(taken.collect()) == sorted(source_mix.mix(sized.withColumnRenamed("doc_id", "row").repartition(5), shares).collect())
    by_row = {r.row: r.n for r in taken.groupBy("row").agg(F.sum("n_words").alias("n")).collect()}
    sizes = {r.doc_id: r for r in sized.collect()}
    assert all(n <= 2 * sizes[row]["size"] for row, n in by_row.items())
    for share in shares:
        total = sum(n for row, n in by_row.items() if sizes[row].source == share.source)
        assert abs(total - share.target) <= 0.02 * share.target
    assert source_mix.mix(source_mix.with_sizes(docs.limit(0), "doc_id").withColumnRenamed("doc_id", "row"), []).count() == 0


def test_targets_stop_at_their_limit():
    assert source_mix.targets([10, 100, 100], [3, 1, 2], 315, 2) == pytest.approx([20, 295 / 3, 590 / 3])
    assert source_mix.targets([0, 0], [3, 1], 0, 2) == [0, 0]


def test_near_copies_share_a_class_and_others_do_not(spark):
    texts = ODD + [prose(i, 120) for i in range(10)]
    copy = texts[8].split()
    copy[60] = "changed"
    texts += [texts[7], " ".join(copy), " ".join(texts[9].split()[60:] + texts[9].split()[:60]), "", "short text", "short text"]
    classes = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(documents(spark, texts)).collect()}
    expected = {i: i for i in range(len(texts))} | {17: 7, 18: 8, 20: 1, 22: 21}
    expected[19] = classes[19] if classes[19] in (9, 19) else None  # halves swapped: aligned in part only
    assert classes == expected
    assert near_duplicates.near_duplicates(documents(spark, [])).count() == 0


def edited(text, seed, n_edits):
    words, rng = text.split(), random.Random(seed)
    for at in rng.sample(range(5, len(words) - 5, 5), n_edits):
        words[at] = f"edit{seed}"
    return " ".join(words)


def test_copies_like_their_original_but_not_like_each_other_share_its_class(spark):
    original = prose(5, 150)
    texts = [original if i == 700 else edited(original, i, 2) for i in range(1400)]
    found = near_duplicates.near_duplicates(documents(spark, texts))
    assert found.where("class_id = 0").count() == 1400


def test_all_similar_members_of_a_bucket_are_joined(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 16)
    texts = [edited(prose(i % 6, 120), i, i % 4) for i in range(90)]
    shingles = near_duplicates.labelled_shingles(texts)
    similar = [(i, j) for i in range(90) for j in range(i, 90) if near_duplicates.aligned_similarity(shingles[i], shingles[j])]
    docs = documents(spark, texts).select(F.col("doc_id").alias("id"), "text")
    members = docs.select(F.lit(1).alias("key"), "id", F.col("id").alias("class_id"), F.length("text").alias("size"))
    links = near_duplicates.links_between_classes(members, docs)
    assert {tuple(r) for r in components(links).collect()} == {
        tuple(r) for r in components(spark.createDataFrame(similar, "a long, b long")).collect()}


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 150)] + [(7, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 150)}


def test_repeated_passages_equal_brute_force(spark):
    passage = prose(50, 120)
    texts = ODD + [prose(1, 90) + passage + prose(2, 30), passage[:450] + prose(3, 90), prose(4, 200), "é" * 300 + passage[5:410], prose(4, 200)]
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + 400] for d in data for i in range(len(d) - 399))
    got = {r.doc_id: r for r in repeated_passages.remove_repeats(documents(spark, texts)).collect()}
    for i, d in enumerate(data):
        gone = np.zeros(len(d) + 1, bool)
        for at in range(len(d) - 399):
            if seen[d[at:at + 400]] > 1:
                gone[at:at + 400] = True
        assert bytes(got[i].kept) == bytes(b for b, g in zip(d, gone) if not g), i
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans) == (len(d), gone.sum(), (np.diff(gone.astype(int), prepend=0) == 1).sum())
    assert repeated_passages.remove_repeats(documents(spark, [])).count() == 0


def test_suffix_array_is_in_order():
    data = bytes(random.Random(1).choices(b"ab", k=400)) * 3 + b"\xff"
    assert repeated_passages.suffix_array(np.frombuffer(data, np.uint8)).tolist() == sorted(range(len(data)), key=lambda i: data[i:])


def test_scores_and_word_counts(spark):
    texts = ODD + [prose(i, 60) for i in range(60)]
    docs = documents(spark, texts)
    counts = text_scores.count_table(docs.where("doc_id < 50"), 8)
    rows = {r.doc_id: r for r in text_scores.score(docs, counts, 8).collect()}
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None] for t in texts]
    seen = Counter(w for t in tokens[:50] for w in t)
    for i, own in enumerate(tokens):
        assert (rows[i].n_tokens, rows[i].n_known) == (len(own), sum(w in seen for w in own))
        assert rows[i].base_score == pytest.approx(sum(math.log10((seen[w] + 1) / (seen.total() + len(seen) + 1)) for w in own))
        assert rows[i].score < 0
    foreign = text_scores.score(documents(spark, [prose(500, 60), prose(501, 60, "bb")]), counts, 8).orderBy("doc_id").collect()
    assert foreign[0].score / len(prose(500, 60)) > foreign[1].score / len(prose(501, 60, "bb")) + 0.5


def test_values_go_to_each_shard_in_one_row():
    """So the rows don't grow with the number of texts times the number of shards."""
    shard, ids = np.array([7, 2, 7, 2, 7], np.int32), np.arange(5)
    rows = text_scores.dealt(shard, {"ids": ids, "sums": ids / 2})
    assert rows["shard"].tolist() == [2, 7]
    assert [np.frombuffer(r, np.int64).tolist() for r in rows["ids"]] == [[1, 3], [0, 2, 4]]
    assert np.frombuffer(rows["sums"][1]).tolist() == [0, 1, 2]


def n_gram(context: bytes, last: int) -> int:
    return int.from_bytes(context[::-1] + bytes([last]))


def test_model_probabilities_sum_to_one(spark):
    counts = text_scores.count_table(documents(spark, [prose(i, 80) for i in range(20)]), 1)
    found = counts.where("kind = 1").first()
    trie = text_scores.mapped(text_scores.packed(text_scores.build_trie(
        np.frombuffer(found["keys"], np.uint64), np.frombuffer(found["counts"], np.int64), text_scores.shared_grams(counts))[0]))
    for context in (b"kalom", b"\xff\xff\xff\xff\xff", b"zzzzz"):
        grams = np.array([n_gram(context, b) for b in range(256)], np.uint64)
        assert (10 ** trie.log10(grams)).sum() == pytest.approx(1, abs=0.05)  # quantised


@pytest.mark.parametrize("most_frequent", [1, 300, 1 << 21])
def test_scores_equal_plain_smoothing(spark, monkeypatch, most_frequent):
    """However many n-grams go to every task, the scores are those of counts in dictionaries."""
    monkeypatch.setattr(text_scores, "MOST_FREQUENT_GRAMS", most_frequent)
    texts = ODD + [prose(i, 30) for i in range(40)]
    padded = [b"\xff" * 5 + re.sub("[A-Z]", lambda m: m[0].lower(), t or "").encode() + b"\xff" for t in texts]
    seen, follow = Counter(), {}
    for t in padded[:30]:
        for i in range(5, len(t)):
            for k in range(6):
                seen[t[i - k:i], t[i]] += 1
                follow.setdefault(t[i - k:i], Counter())[t[i]] += 1

    def p(context: bytes, last: int) -> float:
        shorter = p(context[1:], last) if context else 1 / 256
        n = follow.get(context)
        return (n[last] + len(n) * shorter) / (n.total() + len(n)) if n else shorter

    docs = documents(spark, texts)
    rows = {r.doc_id: r.score for r in text_scores.score(docs, text_scores.count_table(docs.where("doc_id < 30"), 8), 8).collect()}
    for i, t in enumerate(padded):
        wanted = sum(math.log10(p(t[j - 5:j], t[j])) for j in range(5, len(t)))
        assert rows[i] == pytest.approx(wanted, abs=text_scores.STEP * (len(t) - 5))


def test_fingerprints_of_equal_similar_and_other_texts():
    texts = [*ODD, prose(1, 900), prose(1, 900), prose(1, 700) + prose(2, 200), prose(3, 900, "bb")]
    found = fingerprints.fingerprints(texts)
    assert found[0] == found[1] == b"" and found[7] == found[8] and len(set(found[2:8])) == 6
    assert fingerprints.likeness(found[7], found[8]) == 1 > fingerprints.likeness(found[7], found[9]) > 0.4
    assert fingerprints.likeness(found[7], found[10]) < 0.1 and fingerprints.likeness(found[0], found[7]) == 0


def test_each_vector_is_sent_once_for_each_part(spark, monkeypatch):
    """With several parts too, every link is found, and few bytes are stored on the way."""
    rng = np.random.default_rng(4)
    vectors = np.repeat(rng.standard_normal((30, 24)), 10, axis=0) + 0.06 * rng.standard_normal((300, 24))
    whole = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    stored_rows = []
    monkeypatch.setattr(embedding_links, "PART_ROWS", 70)
    monkeypatch.setattr(embedding_links, "stored", lambda df, label: stored_rows.append((kept := df.localCheckpoint()).count()) or kept)
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r.n_links for r in embedding_links.similarity_links(table).collect()}
    assert [got[i] for i in range(300)] == ((whole @ whole.T >= 0.98).sum(axis=1) - 1).tolist()
    assert max(stored_rows) <= 300 * 5


def test_repeated_rows_of_embeddings_link_as_copies(spark):
    rows = [(1, [1.0, 0.0], 0), (1, [1.0, 0.0], 0), (2, [1.0, 0.01], 0), (3, [0.0, 1.0], 0)]
    got = embedding_links.similarity_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert sorted((r.vec_id, r.n_links) for r in got) == [(1, 2), (1, 2), (2, 2), (3, 0)]


def test_embedding_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((12, 24))
    vectors = [(centres[i % 12] + 0.03 * (i % 7) * rng.standard_normal(24)).tolist() for i in range(240)]
    rows = [(i, v, i % 2 if i % 12 else 0) for i, v in enumerate(vectors)]
    rows += [(300, vectors[0], 0), (301, vectors[0], None), (302, None, 0), (303, [0.0] * 24, 0), (304, [math.nan] + vectors[0][1:], 0),
             (305, [None] + vectors[0][1:], 0), (306, [], 0)]
    got = {r.vec_id: r for r in embedding_links.similarity_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    sound = {i: (np.array(v) / np.linalg.norm(v), label) for i, v, label in rows if i < 301}
    links = {i: [j for j, (w, m) in sound.items() if j != i and label == m and v @ w >= 0.98] for i, (v, label) in sound.items()}
    for i, _, _ in rows:
        reached, todo = {i}, [i]
        while todo:
            new = set(links.get(todo.pop(), ())) - reached
            reached |= new
            todo += new
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (len(links.get(i, ())), min(reached), i == min(reached))


def test_arc_files_of_both_versions_become_warc(spark, tmp_path):
    page = "<p>" + "made up " * 20 + "</p>"

    def record(fields, url, second, body):
        return f"{url} 192.0.2.1 2001020304050{second} text/html{fields} {len(body.encode())}\n{body}\n"

    old, new = "URL IP-address Archive-date Content-type Archive-length", \
        "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"
    blocks = [f"filedesc://a 0.0.0.0 20010101000000 text/plain {len(f) + 7}\n{v} 0 x\n{f}\n\n" for v, f in ((1, old), (2, new))]
    head, more = "HTTP/1.1 200 OK\r\nServer: x\r\n\r\n", " 200 - - 0 a"
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc" / "a.arc").write_text(
        blocks[0] + record("", "http://a/2", 2, head + page) + record("", "http://a/1", 1, head + page + "é")
        + "not a header\n" + blocks[1] + record(more, "http://a/0", 0, head + page) + record(more, "http://a/3", 3, "") + record(more, "http://a/4", 4, ""),
        newline="")
    web_archives.arc_to_warc(spark, str(tmp_path / "arc"), str(tmp_path / "warc"))
    got = {r.uri[-1]: r for r in web_archives.read_warc(spark, str(tmp_path / "warc")).collect()}
    assert {k: r.record_type for k, r in got.items()} == {"0": "response", "1": "response", "2": "revisit", "3": "response", "4": "response"}
    assert got["2"].refers_to == got["0"].record_id and got["2"].refers_to_date == "2001-02-03T04:05:00Z"
    assert got["2"].payload_bytes == len(page) and got["2"].payload_digest == hashlib.sha256(page.encode()).hexdigest()
    assert got["1"].payload_digest == hashlib.sha256((page + "é").encode()).hexdigest() and got["3"].payload_bytes == 0
