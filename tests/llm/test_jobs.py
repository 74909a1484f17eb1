"""Test the jobs on the sample tables against reference SQL, the tokenizer libraries and held-out labels."""

import math
import zlib

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from signalyard.llm import jobs, sql
from tests.llm.corpus import split_words
from tests.llm.test_packing import assert_contiguous
from tests.llm.test_tokens import PIECES, WORDS, reference_token_ids
from tests.support import assert_matches_sql, assert_rows_equal, rows


@pytest.fixture(scope="module")
def documents(sample_dir):
    return (
        pq.read_table(f"{sample_dir}/documents.parquet")
        .to_pandas()
        .fillna({"text": ""})
        .set_index("doc_id")
    )


def to_pandas_by_doc_id(df):
    return df.toArrow().to_pandas().set_index("doc_id")


@pytest.mark.parametrize(
    "job", [jobs.url_verdicts, jobs.repeated_passages, jobs.document_duplicates]
)
def test_job_matches_reference_sql(spark, sample_dir, job):
    assert_matches_sql(
        job(spark, sample_dir), getattr(sql, job.__name__.upper()), sample_dir
    )


def test_identical_documents_have_identical_fingerprints(spark, sample_dir, documents):
    result = documents.join(
        to_pandas_by_doc_id(jobs.document_fingerprints(spark, sample_dir))
    )
    assert (
        result.groupby("text").fingerprint.nunique() == 1
    ).all() and result.fingerprint.nunique() > 0.9 * len(result)


def test_source_mix_meets_target_volume_within_epoch_cap(spark, sample_dir, documents):
    mix = to_pandas_by_doc_id(jobs.source_mix(spark, sample_dir)).loc[documents.index]
    sources = mix.groupby("source", dropna=False).agg(
        {"target": "max", "taken": "sum", "size": "max"}
    )
    assert mix["size"].tolist() == [len(split_words(text)) for text in documents.text]
    assert (
        sources.target.sum() == pytest.approx(1.5 * mix["size"].sum())
        and (mix.taken <= 2 * mix["size"]).all()
    )
    assert ((sources.taken - sources.target).abs() <= sources["size"] / 2).all()


def test_token_counts_match_reference_tokenizer(spark, sample_dir, documents):
    counts = zip(
        documents.index,
        documents.text,
        map(len, reference_token_ids(PIECES, documents.text.tolist())),
    )
    expected = [
        (doc_id, len(text.encode()), count, count > 4096)
        for doc_id, text, count in counts
    ]
    assert_rows_equal(jobs.document_token_counts(spark, sample_dir), expected)


def test_detects_injected_duplicate_embeddings(spark, sample_dir, data):
    originals = pq.read_table(f"{sample_dir}/embeddings.parquet").to_pylist()
    duplicates = [
        {
            **row,
            "vec_id": row["vec_id"] + 10**6,
            "embedding": [2 * x for x in row["embedding"]],
        }
        for row in originals[:9]
    ]
    result_df = jobs.embedding_duplicates(
        spark, data.add("embeddings", originals + duplicates)
    )
    assert_rows_equal(
        result_df.where("NOT kept"),
        [(row["vec_id"], 1, row["vec_id"] - 10**6, False) for row in duplicates],
    )


def test_predicts_held_out_languages_without_label_leakage(spark, data, documents):
    is_held_out = np.array(
        [zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in documents.index]
    )
    data.add(
        "documents",
        zip(
            documents.index,
            documents.text,
            np.where(is_held_out, "hidden", documents.lang),
        ),
    )
    predictions = to_pandas_by_doc_id(jobs.document_languages(spark, data.path)).loc[
        documents.index
    ]
    assert (predictions.held_out == is_held_out).all() and predictions.score.between(
        0, 1
    ).all()
    assert (
        "hidden" not in set(predictions.lang_pred)
        and (predictions.lang_pred == documents.lang)[is_held_out].mean() > 0.97
    )


def test_flags_held_out_toxic_documents_with_few_false_positives(
    spark, sample_dir, data
):
    labels = pq.read_table(f"{sample_dir}/labels.parquet")
    is_held_out = pc.equal(pc.bit_wise_and(labels["doc_id"], 3), 0)
    data.add("documents", pq.read_table(f"{sample_dir}/documents.parquet"))
    predictions = to_pandas_by_doc_id(
        jobs.document_toxicity(
            spark, data.add("labels", labels.filter(pc.invert(is_held_out)))
        )
    )
    true_labels = labels.filter(is_held_out).to_pandas().set_index("doc_id").toxic
    flag_rates = predictions.toxic[true_labels.index].groupby(true_labels).mean()
    assert flag_rates[0] < 0.03 and flag_rates[1] > 0.7


def test_packed_pieces_match_reference_token_ids_and_fill_sequences(
    spark, sample_dir, documents
):
    expected = []
    for doc_id, ids in zip(
        documents.index, reference_token_ids(WORDS, documents.text.tolist())
    ):
        pieces = np.split(np.array([*ids, 1], "<u4"), range(4096, len(ids) + 1, 4096))
        expected += [
            (doc_id, n, 4096 * n, len(piece), zlib.crc32(piece))
            for n, piece in enumerate(pieces)
        ]
    actual = rows(jobs.packed_pieces(spark, sample_dir))
    assert_rows_equal([row[:5] for row in actual], expected)
    assert_contiguous(
        [
            (sequence_id, offset, length)
            for *_, length, _, sequence_id, offset in actual
        ],
        4096,
    )
    assert (
        len({row[5] for row in actual})
        <= math.ceil(sum(row[3] for row in actual) / 4096) + 1
    )
