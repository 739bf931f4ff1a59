"""The corpus pipeline end to end. All texts are made up for the test."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from radtrack.llm import bpe
from radtrack.session import fresh_path


def test_each_stage_takes_effect(spark, documents):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    say = lambda seed, n=80: " ".join(f"w{seed * 7919 % 97}x{seed * k * k % 1009}" for k in range(n)) + "."
    item = "which of these seven words answers the question best"
    good = {k: say(k) for k in range(1, 20)}
    rows = [*good.items(), (30, good[3]), (31, f"{say(31)} {item} {say(32)}"), (32, "too short"), (33, None),
            (34, f"{say(34)} write to someone@mail.example now {say(35)}"), (35, "### $$$ *** " * 60)]
    folder = fresh_path(spark, "corpus")
    documents(rows).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, 1), (2, 1), (35, 0)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    encoded = corpus_pipeline.run(spark, folder)
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE)
    texts = {r.doc_id: r.text for r in bpe.decode(spark, encoded, path).collect()}
    assert texts == {**good, 34: f"{say(34)} write to <email> now {say(35)}"}


def test_empty_tables_and_null_ids(spark, documents):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    text = " ".join(f"word{k * k % 977}" for k in range(90)) + "."
    for rows, kept in (([(None, text), (None, text), (1, text), (1, text), (2, None)], [None, None, 1]), ([], [])):
        folder = fresh_path(spark, "corpus")
        documents([*rows, (9, "")]).where("doc_id IS NULL OR doc_id < 9").write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
        spark.createDataFrame([], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
        assert sorted((r.doc_id for r in corpus_pipeline.run(spark, folder).collect()), key=str, reverse=True) == kept
