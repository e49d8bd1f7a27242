"""Test the pipeline stages in sequence on a corpus with known defects. The credential used here is fake."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, sort_rows, prose
from tests.llm.test_packing import reference_pieces
from tests.support import collect_sorted_tuples
from venuecast.llm.documents import materialize_parquet, tokenizer_path
from venuecast.llm.queries import PACKING_TOKENIZER

LONG_TEXT = prose(21, 6000)
INPUT_DOCUMENTS = [
    (1, prose(20)),
    (2, prose(20)),
    (3, LONG_TEXT),
    (4, f"{LONG_TEXT} appended"),
    (5, prose(22).upper()),
    (6, f"{prose(23)} password=hunter2hunter2 end"),
    (7, prose(22)),
]
EXPECTED_DOCUMENTS = [
    (1, prose(20)),
    (3, LONG_TEXT),
    (6, f"{prose(23)} [REDACTED] end"),
    (7, prose(22)),
]
PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "ids_crc32")


def test_each_stage_processes_previous_stage_output(spark):
    docs = documents(spark, [*INPUT_DOCUMENTS, *EDGE_CASE_DOCUMENTS])
    input_dtypes, row_counts = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize_parquet(stage(spark, docs, ""), name)
        assert docs.dtypes == input_dtypes
        row_counts.append(docs.count())
    retained_edge_cases = [
        EDGE_CASE_DOCUMENTS[16],
        *zip([2000, 2001, 2001, None, -(2**63)], map(prose, range(1, 6))),
    ]
    assert row_counts == [14, 10, 10]
    assert collect_sorted_tuples(docs, "doc_id", "text") == sort_rows(
        [*EXPECTED_DOCUMENTS, *retained_edge_cases]
    )
    expected = reference_pieces(
        [*EXPECTED_DOCUMENTS, *retained_edge_cases],
        tokenizer_path(PACKING_TOKENIZER),
        2048,
    )
    assert collect_sorted_tuples(
        corpus_pipeline.STAGES[-1][1](spark, docs, ""), *PIECE_COLUMNS
    ) == sort_rows(expected)


def run_pipeline_on_rows(spark, input_dir, rows):
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pq.write_table(table, input_dir / "documents.parquet")
    return collect_sorted_tuples(
        corpus_pipeline.run_pipeline(spark, str(input_dir)), *PIECE_COLUMNS
    )


def test_pipeline_packs_cleaned_documents(spark, tmp_path):
    expected = reference_pieces(
        EXPECTED_DOCUMENTS, tokenizer_path(PACKING_TOKENIZER), 2048
    )
    assert run_pipeline_on_rows(spark, tmp_path, INPUT_DOCUMENTS) == sort_rows(expected)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert run_pipeline_on_rows(spark, tmp_path, []) == []
