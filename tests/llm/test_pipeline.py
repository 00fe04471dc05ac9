"""The stages from raw documents to tokens: what each keeps, and that its decisions take effect."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from equiaudit.llm import jobs, simhash


def test_each_stage_hands_on_whole_documents(spark, small_dir, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    columns = ["doc_id", "text", "lang", "source", "n_chars"]
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    before, results = {r.doc_id: r for r in docs.collect()}, {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, small_dir).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        after = {r.doc_id: r for r in docs.collect()}
        assert set(after) <= set(before) and len(after) == docs.count() > 0
        assert docs.columns == columns or name == "tokens"
        results[name], before = (before, after), after
    given, kept = results["toxicity"]
    toxic = {r.doc_id for r in jobs.document_toxicity(spark, small_dir).where("predicted = 1").collect()}
    assert set(given) - set(kept) == toxic and all(kept[i] == given[i] for i in kept)
    given, kept = results["line dedup"]
    assert set(given) == set(kept) and all(r.n_chars == len(r.text) for r in kept.values())
    holders = defaultdict(set)
    for r in kept.values():
        for line in r.text.split("\n"):
            if len(line.strip()) >= 10:
                holders[line.strip(" \t\r\v\f").encode().lower()].add(r.doc_id)
    assert max(map(len, holders.values())) == 1
    given, kept = results["near duplicates"]
    groups = simhash.near_duplicate_groups(spark.createDataFrame(list(given.values()))).collect()
    assert set(kept) == {r.component_id for r in groups} and all(kept[i] == given[i] for i in kept)
    given, kept = results["source mix"]
    assert 0.3 * sum(r.n_chars for r in given.values()) < sum(r.n_chars for r in kept.values())
    given, kept = results["tokens"]
    assert set(given) == set(kept) and all(r.exact for r in kept.values())
    model = jobs.piece_model()
    assert all(model.decode(kept[i].token_ids) == given[i].text for i in list(kept)[:20])


def test_stages_of_an_empty_table(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").where(F.lit(False))
    for _, stage in corpus_pipeline.STAGES[1:4]:
        assert stage(spark, docs, small_dir).count() == 0
