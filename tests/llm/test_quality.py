"""Tests for the quality classifier: held-out accuracy, scoring and data leakage."""

from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import col

from spokehouse.llm import queries
from spokehouse.llm.quality import (
    TrainingConfig,
    drop_low_quality,
    score_quality,
    train_quality_model,
)
from spokehouse.llm.tables import read_corpus_table
from tests.helpers import sort_rows
from tests.llm.corpus import generate_text, read_rows, read_document_texts, write_corpus


def in_test_fold(doc_id: int | None) -> bool:
    return doc_id is not None and crc32(str(doc_id).encode()) % 5 == 0


def test_classifies_held_out_documents_accurately(spark, sample_dir):
    labels = dict(read_rows(sample_dir, "labels", "doc_id", "quality"))
    scores = queries.quality_scores(spark, sample_dir).collect()
    held_out_rows = [row for row in scores if row.held_out and row.doc_id in labels]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in held_out_rows
                    if labels[row.doc_id] == label
                ]
            )
            >= 0.9
        )


def test_every_row_has_a_score(spark, corpus_dir):
    result_df = queries.quality_scores(spark, corpus_dir)
    assert result_df.dtypes == [
        ("doc_id", "bigint"),
        ("held_out", "boolean"),
        ("score", "double"),
        ("predicted", "int"),
    ]
    rows = result_df.collect()
    assert sort_rows(row[:2] for row in rows) == sort_rows(
        (doc_id, in_test_fold(doc_id)) for doc_id, _ in read_document_texts(corpus_dir)
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )


def test_held_out_labels_and_metadata_do_not_affect_scores(spark, tmp_path_factory):
    def compute_scores(perturb: bool):
        texts = {
            doc_id: (
                generate_text(30, doc_id).upper()
                if doc_id % 3
                else generate_text(30, doc_id)
            )
            for doc_id in range(60)
        }
        tables = {
            "documents": [
                (doc_id, text, str(perturb), str(perturb), int(perturb))
                for doc_id, text in texts.items()
            ],
            "labels": [
                (
                    doc_id,
                    int((doc_id % 3 == 0) != (perturb and in_test_fold(doc_id))),
                    0,
                )
                for doc_id in texts
            ],
        }
        return sort_rows(
            queries.quality_scores(
                spark, write_corpus(tmp_path_factory.mktemp("labelled"), tables)
            )
        )

    assert compute_scores(perturb=False) == compute_scores(perturb=True)


def test_score_matches_softmax_of_full_text_mean_embedding(spark, sample_dir, docs):
    model = queries.default_quality_model(spark, sample_dir)
    clean_text = (
        drop_low_quality(read_corpus_table(spark, sample_dir, "documents"), model, 0.99)
        .first()
        .text
    )
    texts = [
        clean_text,
        f"{clean_text} {clean_text.upper().replace(' ', '!! ') * 20}",
        "é",
        "",
        None,
    ]
    scores = [
        row.score
        for row in score_quality(docs(*enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    ]
    for text, score in zip(texts, scores):
        (features,) = model.subwords.shares([text])
        exp_logits = np.exp(
            model.output @ (features["shares"] @ model.embeddings[features["rows"]])
            + model.bias
        )
        assert score == pytest.approx(exp_logits[1] / exp_logits.sum(), abs=1e-5)
    assert scores[1] < 0.3 < scores[0]


@pytest.mark.parametrize(
    "training", [TrainingConfig(max_rows=3), TrainingConfig(max_bytes=11)]
)
def test_training_sample_respects_row_and_byte_limits(docs, training):
    docs_df = docs(*((doc_id, chr(0x4E00 + doc_id)) for doc_id in range(50)))
    model = train_quality_model(
        docs_df, docs_df.withColumn("quality", col("doc_id") % 2), training
    )
    features = model.subwords.shares([row.text for row in docs_df.collect()])
    assert (
        sum(model.embeddings[doc_features["rows"]].all() for doc_features in features)
        == 3
    )


def test_scores_default_to_half_without_valid_labels(docs, table):
    docs_df = docs((1, "one text"), (2, "another"))
    model = train_quality_model(
        docs_df,
        table("doc_id bigint, quality int", (1, 0), (1, 1), (2, None), (2, 7), (3, 1)),
    )
    assert (
        sort_rows(score_quality(docs_df, model).select("score", "predicted"))
        == [(0.5, 1)] * 2
    )
