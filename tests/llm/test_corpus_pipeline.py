"""Stages of the corpus pipeline on small tables that are made up for the tests."""

from __future__ import annotations

import os
import random
import re

import pytest
import sentencepiece

import corpus_pipeline

DOCUMENT = "doc_id bigint, text string, lang string, source string, n_chars bigint"
# Columns that come along, some named like those that the stages add.
EXTRA = {c: f"'{c} of the input'" for c in ("found", "row_key", "key", "copy", "copies", "chosen", "taken", "col", "document", "clean", "row", "score", "slots")}


def prose(rng: random.Random, n: int) -> str:
    return " ".join(str(rng.randrange(10**6)) for _ in range(n))


def frame(spark, rows):
    return spark.createDataFrame(rows, DOCUMENT).selectExpr("*", *(f"{v} AS {c}" for c, v in EXTRA.items()))


def store_labels(spark, labels, folder):
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(f"{folder}/labels.parquet")


def corpus(n: int) -> list[tuple]:
    rng = random.Random(n)
    rows = [(i, ("vile slur " if i % 4 == 0 else "kind word ") * 5 + prose(rng, 60), "en", f"s{i % 3}", 0) for i in range(n)]
    return [(*r[:4], len(r[1])) for r in rows]


@pytest.mark.parametrize("labels", [[], [(999, 1)], [(1, 1)], [(i, 1) for i in range(5)], [(i, 0) for i in range(5)], [(1, None), (2, 1)]])
def test_all_documents_stay_without_labels_of_both_kinds(spark, tmp_path, labels):
    store_labels(spark, labels, tmp_path)
    kept = corpus_pipeline.drop_toxic(spark, frame(spark, corpus(12) + [(50, None, None, None, None)]), str(tmp_path))
    assert kept.count() == 13


def test_toxic_documents_go(spark, tmp_path):
    docs = frame(spark, corpus(120))
    store_labels(spark, [(i, int(i % 4 == 0)) for i in range(80)], tmp_path)
    kept = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i in range(120) if i % 4}


def test_one_document_of_each_group_whatever_its_id(spark, tmp_path):
    rng = random.Random(4)
    one, two, three, four = (prose(rng, 80) for _ in range(4))
    rows = [(1, one), (1, two), (5, three), (4, three), (None, three), (None, four), (None, four)]
    docs = frame(spark, [(*r, None, None, None) for r in rows])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and {r.found for r in kept.collect()} == {"found of the input"}
    assert sorted((tuple(r)[:2] for r in kept.collect()), key=str) == sorted([(1, one), (1, two), (4, three), (None, four)], key=str)


def test_credentials_are_redacted_and_lengths_follow(spark, tmp_path):
    # The credential is made up for the test.
    docs = frame(spark, [(1, "my password = hunter2hunter2 ok", "en", "a", 31), (2, "nothing here", "en", "a", 12), (3, None, None, None, None)])
    clean = {r.doc_id: r for r in corpus_pipeline.redact_credentials(spark, docs, str(tmp_path)).collect()}
    assert "hunter2" not in clean[1].text and clean[1].text.endswith(" ok") and clean[1].n_chars == len(clean[1].text)
    assert clean[2].text == "nothing here" and clean[2].n_chars == 12 and clean[2].found == "found of the input"
    assert len(clean) == 3


def test_sources_are_mixed_by_whole_documents(spark, tmp_path):
    docs = frame(spark, corpus(60))
    mixed = corpus_pipeline.mix_sources(spark, docs, str(tmp_path))
    assert mixed.columns == docs.columns
    taken = [(r.doc_id, r.text, r.copies) for r in mixed.collect()]
    assert {t[:2] for t in taken} <= {r[:2] for r in corpus(60)} and max(map(taken.count, taken)) <= 2
    assert abs(len(taken) - 90) <= 3 and all(t[2] == "copies of the input" for t in taken)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder of tokenizer models")
def test_all_stages_together(spark, tmp_path):
    rows = corpus(100) + [(200 + i, corpus(100)[1][1], "en", "s1", 0) for i in range(10)] + [(300, None, None, None, None), (301, "", "en", "s1", 0)]
    frame(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    store_labels(spark, [(i, int(i % 4 == 0)) for i in range(80)], tmp_path)
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = {r[0]: r[1] or "" for r in rows}
    assert out and all(r.pieces == model.encode(texts[r.doc_id]) for r in out)
    assert not {r.doc_id for r in out} & ({i for i in range(0, 100, 4)} | set(range(200, 210)))
    assert all(re.match("kind", texts[r.doc_id]) or not texts[r.doc_id] for r in out)
