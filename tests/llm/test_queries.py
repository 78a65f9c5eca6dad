"""Test the corpus queries on the sample dataset against reference SQL or held-out rows."""

import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from graincast.llm import queries, statements
from tests.llm.test_importance import ranks_by_brute_force
from tests.support.tables import Tables, assert_same_rows


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.mark.parametrize(
    ("run", "sql"),
    [
        (queries.url_verdicts, statements.URL_VERDICTS_SQL),
        (queries.exact_copy_groups, statements.EXACT_COPY_GROUPS_SQL),
        (queries.conversation_digests, statements.CONVERSATION_DIGESTS_SQL),
        (queries.repeated_passages, statements.REPEATED_PASSAGES_SQL),
        (queries.training_triplets, statements.TRAINING_TRIPLETS_SQL),
    ],
    ids=["urls", "copies", "chats", "passages", "triplets"],
)
def test_query_matches_reference_sql(spark, sample, run, sql):
    assert_same_rows(run(spark, sample.folder), sample.sql(sql))


def test_importance_ranks_match_brute_force(spark, sample):
    targets = [row.text for row in sample.sql("SELECT text FROM benchmark")]
    expected = ranks_by_brute_force(
        sample.sql("SELECT doc_id, text FROM documents"), targets
    )
    assert_same_rows(queries.importance_ranks(spark, sample.folder), expected)


def test_zero_distance_leaks_match_verbatim_benchmark_quotations(spark, sample):
    leaks_df = queries.benchmark_leaks(spark, sample.folder).filter(
        "least_distance = 0"
    )
    sql = "SELECT DISTINCT doc_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    assert_same_rows(leaks_df.filter("contaminated").select("doc_id"), sample.sql(sql))


def test_predicts_held_out_languages_without_leakage(spark, sample, tmp_path):
    true_langs = dict(sample.sql("SELECT doc_id, lang FROM documents"))
    rows = queries.document_languages(spark, sample.folder).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        n: assign_fold(n, 4) == 2 for n in true_langs
    }
    correct = [row.lang_pred == true_langs[row.doc_id] for row in rows if row.held_out]
    assert sum(correct) >= 0.95 * len(correct)

    corrupted_lang = F.expr("IF(crc32(string(doc_id)) % 4 = 2, 'xx', lang)")
    docs = queries.read_table(spark, sample.folder, "documents").withColumn(
        "lang", corrupted_lang
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(queries.document_languages(spark, str(tmp_path)), rows)


def test_toxicity_has_high_held_out_recall_and_precision(spark, sample):
    larger_sample = Tables(sample.path.parent / "sf0.1")
    true_labels = dict(larger_sample.sql("SELECT doc_id, toxic FROM labels"))
    rows = (
        queries.toxicity_scores(spark, larger_sample.folder)
        .filter("held_out")
        .collect()
    )
    confusion = Counter((true_labels.get(row.doc_id), row.predicted) for row in rows)
    assert confusion[1, 1] > 50
    assert (
        confusion[1, 1] >= 9 * confusion[1, 0]
        and confusion[1, 1] >= 19 * confusion[0, 1]
    )


@pytest.mark.parametrize(
    ("run", "label", "folds", "fold"),
    [
        (queries.toxicity_scores, "toxic", 5, 0),
        (queries.quality_scores, "quality", 4, 2),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, sample, tmp_path, run, label, folds, fold
):
    true_labels = dict(sample.sql(f"SELECT doc_id, {label} FROM labels"))
    flipped_labels = [
        (n, value ^ (assign_fold(n, folds) == fold)) for n, value in true_labels.items()
    ]
    labels_df = spark.createDataFrame(flipped_labels, f"doc_id bigint, {label} int")
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(sample.path / "documents.parquet")

    rows = run(spark, sample.folder).collect()
    assert_same_rows(run(spark, str(tmp_path)), rows)
    assert all(row.held_out == (assign_fold(row.doc_id, folds) == fold) for row in rows)
    correct = [
        r.predicted == true_labels[r.doc_id]
        for r in rows
        if r.held_out and r.doc_id in true_labels
    ]
    assert sum(correct) >= 0.9 * len(correct)


def test_assigns_each_document_to_one_shard(spark, sample):
    rows = queries.document_shards(spark, sample.folder).collect()
    texts = {
        n: text.encode() for n, text in sample.sql("SELECT doc_id, text FROM documents")
    }
    expected = [
        (n, len(text) + 8, zlib.crc32(text), "bytes") for n, text in texts.items()
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert {row.shard for row in rows} == set(range(24))
