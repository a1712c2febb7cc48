"""Scores and fingerprints of tables without documents, or without any to learn from."""

import math
import zlib

import pytest

from ledgerloom.llm import fingerprints, text_scores

HELD_OUT = [i for i in range(60) if zlib.crc32(str(i).encode()) % 7 == 2][:3]


def stored(spark, path, rows):
    spark.createDataFrame(rows, "doc_id long, text string, score string").write.parquet(f"{path}/documents.parquet")
    return str(path)


@pytest.mark.parametrize("query", [text_scores.document_scores, fingerprints.edited_and_next])
def test_no_documents_give_no_rows(spark, tmp_path, query):
    assert query(spark, stored(spark, tmp_path, [])).count() == 0


def test_scores_without_anything_to_learn_from(spark, tmp_path):
    texts = dict(zip(HELD_OUT, ["some words", "", None]))
    rows = text_scores.document_scores(spark, stored(spark, tmp_path, [(i, t, "clash") for i, t in texts.items()])).collect()
    assert {r.doc_id: (r.held_out, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in rows} == {
        i: (True, len((t or "").split()) + 1, 0, 0, 0.0) for i, t in texts.items()}
    assert all(r.score < 0 and math.isfinite(r.score) for r in rows)
