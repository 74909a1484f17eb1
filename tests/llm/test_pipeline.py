from pathlib import Path

import pytest

import corpus_pipeline
from signalyard.workspace import get_shared_dir
from tests.llm.corpus import DOCUMENTS_SCHEMA, generate_text
from tests.llm.test_packing import assert_contiguous
from tests.support import assert_rows_equal, make_df, rows, stored


def test_each_stage_consumes_previous_stage_output(spark, data, out):
    clean_docs = {
        n: (generate_text(120, n, lang), lang)
        for n, lang in enumerate(["en", "de"] * 10)
    }
    passage = generate_text(60, "passage")
    edge_cases = {
        20: (None, "en"),
        21: ("12 34", None),
        22: clean_docs[0],
        23: (f"{clean_docs[1][0]} schung", "de"),
        24: (f"{generate_text(80, 24)}\n{passage}", None),
        25: (f"{passage}\n{generate_text(80, 25)}", "en"),
        26: (passage, "en"),
        None: (generate_text(60_000, "long"), "en"),
    }
    records = [
        (doc_id, text, lang, lang, None)
        for doc_id, (text, lang) in (clean_docs | edge_cases).items()
    ]
    shared_dir = Path(get_shared_dir(spark).removeprefix("file:"))
    files_before = set(shared_dir.glob("*/*.parquet"))
    pieces = corpus_pipeline.run(
        spark, data.add("documents", [*records, records[2]]), out
    )
    assert set(shared_dir.glob("*/*.parquet")) == files_before
    assert_rows_equal(
        stored(spark, f"{out}/rejected", "doc_id", "rejection"),
        [(20, "undetermined"), (21, "undetermined")],
    )

    def read_stage_output(stage, *columns):
        assert spark.read.parquet(f"{out}/{stage}").columns == list(
            corpus_pipeline.COLUMNS
        )
        return stored(spark, f"{out}/{stage}", "doc_id", *columns)

    assert_rows_equal(
        read_stage_output("language_id"),
        [(n,) for n in [*clean_docs, 2, 22, 23, 24, 25, 26, None]],
    )
    assert_rows_equal(
        read_stage_output("near_duplicates"),
        [(n,) for n in [*clean_docs, 24, 25, 26, None]],
    )
    unchanged = [
        (n, text, None)
        for n, (text, _) in [*clean_docs.items(), (None, edge_cases[None])]
    ]
    shortened = [(n, generate_text(80, n), len(generate_text(80, n))) for n in (24, 25)]
    assert_rows_equal(
        read_stage_output("substring_dedup", "text", "n_chars"), unchanged + shortened
    )
    mixed = read_stage_output("source_mixing")
    assert mixed.count((1,)) == mixed.count((24,)) == 2 and 23 < len(mixed) < 46
    assert_rows_equal(pieces.filter("piece = 0").select("doc_id"), mixed)
    assert_contiguous(rows(pieces, "sequence_id", "offset", "length"), 4096)


@pytest.mark.parametrize(
    "records", [[], [(None,) * 5, (None,) * 5]], ids=["empty", "all_null"]
)
@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input_null_rows_and_column_name_collisions(
    spark, name, stage, records
):
    docs = make_df(
        spark,
        f"{DOCUMENTS_SCHEMA}, row int, score int, key_id int, n_words int, copies int, length int",
        records,
    )
    expected_counts = {
        "language_id": 0,
        "near_duplicates": 1,
        "substring_dedup": 2,
        "source_mixing": 0,
        "packing": 2,
    }
    assert len(rows(stage(spark, docs, "unused"))) == (
        expected_counts[name] if records else 0
    )
