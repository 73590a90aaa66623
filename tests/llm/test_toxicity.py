import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orderlake.llm import queries, text_cnn
from orderlake.llm.corpus import Corpus
from orderlake.llm.sampling import labelled_sample
from orderlake.llm.text_cnn import TextCNNConfig, fit_network
from orderlake.llm.toxicity import (
    calibrate_thresholds,
    fit_toxicity_model,
    classify_toxicity,
)
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_nulls_last,
    generate_text,
    write_tables,
)
from tests.support import collect_dicts, create_df, read_rows, collect_sorted_tuples


def create_labels_df(spark, rows):
    return create_df(spark, rows, "doc_id long, toxic int")


def test_wider_convolution_filters_learn_word_order(monkeypatch):
    rng, labels = random.Random(0), np.arange(500) % 2
    fillers = [" ".join(rng.choices("abcdefgh", k=6)) for _ in range(501)]
    phrases = ["lost get", "get lost"]
    texts = pa.array(
        [
            f"{fillers[i]} {phrases[label]} {fillers[i + 1]}"
            for i, label in enumerate(labels)
        ]
    )
    model = fit_network([pa.record_batch({"text": texts[:400], "label": labels[:400]})])
    scores = model.score(texts[400:])
    assert np.mean((scores >= 0.5) == labels[400:]) > 0.95
    monkeypatch.setattr(text_cnn, "_POSITIONS_AT_ONCE", 7)
    assert model.score(texts[400:]) == pytest.approx(scores, abs=1e-4)


def test_accepts_edge_case_rows_and_detects_insult_at_end_of_long_text(spark):
    train_rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 30)} {'Snarf, you grobble!' * (doc_id % 4 == 0)}",
        )
        for doc_id in range(200, 400)
    ]
    labels_df = create_labels_df(
        spark,
        [
            *[(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in train_rows],
            (None, 1),
            (3, None),
            (5, 0),
            (5, 0),
        ],
    )
    model = fit_toxicity_model(
        create_documents_df(spark, train_rows + EDGE_CASE_ROWS),
        labels_df,
        shape=TextCNNConfig(steps=100),
    )
    classified_df = classify_toxicity(
        create_documents_df(
            spark, [*EDGE_CASE_ROWS, (8, f"{LONG_TEXT} SNARF you «grobbles»")]
        ),
        model,
        labels_df,
    )
    assert collect_sorted_tuples(
        classified_df, "doc_id", "rejected"
    ) == sort_nulls_last(
        [*[(doc_id, False) for doc_id, _ in EDGE_CASE_ROWS], (8, True)]
    )


def test_no_labels_rejects_nothing_and_empty_input_returns_no_rows(spark):
    empty_documents_df = create_documents_df(spark, [])
    empty_labels_df = create_labels_df(spark, [])
    model = fit_toxicity_model(empty_documents_df, empty_labels_df)
    classified_df = classify_toxicity(
        create_documents_df(spark, [(1, "text")]), model, empty_labels_df
    )
    assert collect_sorted_tuples(classified_df, "threshold", "rejected") == [
        (0.5, False)
    ]
    assert (
        collect_sorted_tuples(
            classify_toxicity(empty_documents_df, model, empty_labels_df)
        )
        == []
    )


def test_calibrates_threshold_per_language_given_enough_labels(spark):
    cases = [
        ("low", 0.31, 1),
        ("low", 0.1, 0),
        (None, 0.72, 0),
        (None, 0.9, 1),
    ] * 10 + [("rare", 0.2, 1)]
    rows = [(doc_id, *case[:2]) for doc_id, case in enumerate(cases)]
    scores_df = create_df(spark, rows, "doc_id long, lang string, score double")
    labels_df = create_labels_df(
        spark, [(doc_id, case[2]) for doc_id, case in enumerate(cases)]
    )
    assert collect_sorted_tuples(calibrate_thresholds(scores_df, labels_df)) == [
        ("low", 0.3),
        ("rare", 0.5),
        (None, 0.75),
    ]


@pytest.mark.parametrize(
    ("max_rows", "max_bytes", "expected"), [(30, 10_000, 30), (150, 1000, 100)]
)
def test_labelled_sample_respects_row_and_byte_limits(
    spark, max_rows, max_bytes, expected
):
    documents_df = create_df(
        spark,
        [(doc_id, "ten bytes.") for doc_id in range(200)],
        "doc_id long, text string",
    )
    labels_df = create_labels_df(spark, [(doc_id, 0) for doc_id in range(200)])
    assert (
        labelled_sample(documents_df, labels_df, max_rows, max_bytes).count()
        == expected
    )


def test_held_out_sample_has_high_recall_and_low_false_positive_rate(spark, data_root):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_rows(data_root / "sf0.1", "labels")
    }
    rows = collect_dicts(queries.toxicity_scores(spark, data_root / "sf0.1"))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in rows
    )
    held_out_results = [
        (labels.get(row["doc_id"]), row["predicted"]) for row in rows if row["held_out"]
    ]
    clean_predictions, toxic_predictions = (
        [predicted for label, predicted in held_out_results if label == target_label]
        for target_label in (0, 1)
    )
    assert np.mean(toxic_predictions) > 0.85 and np.mean(clean_predictions) < 0.01


def test_scores_are_independent_of_held_out_labels_language_and_source(
    spark, data_root, tmp_path
):
    corpus = Corpus(spark, data_root / "sf0.001")
    flipped_labels_df = corpus.table("labels").withColumn(
        "toxic", F.abs(corpus.held_out().cast("int") - F.col("toxic"))
    )
    masked_documents_df = corpus.table("documents").withColumns(
        {"lang": F.lit("xx"), "source": F.lit("other")}
    )
    folders = (
        corpus.folder,
        write_tables(tmp_path, documents=masked_documents_df, labels=flipped_labels_df),
    )
    before, after = (
        collect_sorted_tuples(queries.toxicity_scores(spark, folder), "doc_id", "score")
        for folder in folders
    )
    assert before == after
