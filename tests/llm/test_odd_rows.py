"""Nulls, repeats, shared ids, very long texts, clashing columns and empty tables."""

import os

import corpus_pipeline
from pyspark.sql import functions as F

from tessera.llm import (decontamination, importance, licenses, near_duplicates, packing, personal_data, repeats,
                         repetition, sharding, toxicity)


def operators(spark):
    items = spark.createDataFrame([(1, None), (2, "too short"), (3, "alder1 birch2 cedar3 fir4 elm5 oak6 pine7 ivy8 neem9")],
                                  "item_id long, text string")
    labelled = spark.createDataFrame([("fine words here", 0, 1), ("nasty words here", 1, 2), (None, None, 3)],
                                     "text string, toxic int, fold long")
    return {
        "repeats": lambda d: repeats.remove_repeats(d),
        "toxicity": lambda d: toxicity.score_toxicity(d, labelled),
        "personal data": personal_data.find_personal_data,
        "redaction": personal_data.redact_personal_data,
        "near duplicates": near_duplicates.near_duplicate_groups,
        "licenses": licenses.scan_licenses,
        "repetition": repetition.measure_repetition,
        "leaks": lambda d: decontamination.find_leaks(d, items),
        "shards": lambda d: sharding.shuffle_into_shards(d.select("doc_id", F.crc32("text").alias("crc")),
                                                         [F.col("doc_id"), F.col("crc")], 3),
        "importance": lambda d: importance.importance(d, d.where("doc_id = 1")),
    }


def test_every_row_gets_a_result(spark, odd_documents):
    want = sorted(str(r.doc_id) for r in odd_documents.select("doc_id").collect())
    for name, apply in operators(spark).items():
        assert sorted(str(r.doc_id) for r in apply(odd_documents).collect()) == want, name


def test_empty_tables_give_empty_results(spark, no_documents):
    for name, apply in operators(spark).items():
        assert apply(no_documents).count() == 0, name
    assert packing.pack_documents(no_documents).count() == 0


def test_rows_equal_in_id_and_text_are_one_place(spark, odd_documents):
    rows = repeats.remove_repeats(odd_documents).where("doc_id IN (1, 2)").collect()
    assert sorted((r.doc_id, r.n_removed == r.n_bytes) for r in rows) == [(1, False), (2, True), (2, True)]


def test_one_row_of_each_class_stays_with_all_columns(odd_documents):
    kept = near_duplicates.drop_near_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns
    ids = sorted(r.doc_id for r in kept.collect() if r.doc_id is not None)
    assert ids == [1, 3, 4, 5, 6, 7, 7, 8, 10, 11]


def test_short_texts_differ_by_word_order(spark):
    rows = [(1, "dog bites man"), (2, "man bites dog"), (3, "Dog bites man!")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates.near_duplicate_groups(docs).collect()
    assert sorted((r.doc_id, r.class_id, r.n_links) for r in found) == [(1, 1, 1), (2, 2, 0), (3, 1, 1)]


def test_packing_odd_rows(odd_documents):
    rows = packing.pack_documents(odd_documents).collect()
    assert {r.length for r in rows if r.doc_id in (3, 4, 10)} == {1}
    assert sum(r.doc_id == 5 for r in rows) > 1


def test_pipeline_stages_keep_the_columns(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, sf001).columns == docs.columns, name
    assert corpus_pipeline.run(spark, sf001).count() > 0
