import pytest

from corpus_pipeline import STAGES, run
from millrace.session import materialize
from tests.builders import make_df
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture
def folder_with(spark, tmp_path):
    def write_tables(docs_df, label_rows, benchmark_rows):
        docs_df.write.parquet(str(tmp_path / "documents.parquet"))
        make_df(spark, "doc_id bigint, toxic int", label_rows).write.parquet(
            str(tmp_path / "labels.parquet")
        )
        make_df(spark, "item_id bigint, text string", benchmark_rows).write.parquet(
            str(tmp_path / "benchmark.parquet")
        )
        return str(tmp_path)

    return write_tables


def test_each_stage_processes_output_of_previous_stage(spark, folder_with, library_ids):
    # The toxic terms and the email address are synthetic test data.
    benchmark_text = generate_text("item", 30)
    toxic_texts = [f"zorg {generate_text(-n, 40)} quax" for n in range(1, 41)]
    texts = [
        *map(generate_text, range(100)),
        *toxic_texts,
        generate_text(0),
        f"{generate_text('leak')} {benchmark_text}",
        "Write to ann@clinic.example",
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*make_document_rows(texts), *make_edge_case_rows()])
    )
    input_dir = folder_with(
        docs_df, [(n, int(n >= 100)) for n in range(135)], [(1, benchmark_text)]
    )
    dropped_ids_by_stage = [
        [*range(100, 140)],
        [140, None, 9002, 9003, 9005],
        [141],
        [],
    ]

    expected_ids = [row.doc_id for row in docs_df.select("doc_id").collect()]
    expected_dtypes = docs_df.dtypes
    for (_, stage), dropped_ids in zip(STAGES, dropped_ids_by_stage, strict=False):
        docs_df = materialize(stage(spark, docs_df, input_dir))
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        assert_rows_equal(docs_df.select("doc_id"), zip(expected_ids))
        assert docs_df.dtypes == expected_dtypes
    assert_conflicting_columns_preserved(docs_df)
    assert_rows_equal(
        docs_df.where("doc_id IN (142, 9001)").select("text", "n_chars"),
        [("Write to [EMAIL]", 16), (None, None)],
    )
    expected_token_count = sum(
        len(library_ids(row.text)) + 1 for row in docs_df.collect()
    )
    assert (
        STAGES[-1][1](spark, docs_df, input_dir).groupBy().sum("length").first()[0]
        == expected_token_count
    )


def test_empty_tables_produce_no_sequences(spark, folder_with):
    assert run(spark, folder_with(make_documents_df(spark, []), [], [])).isEmpty()
