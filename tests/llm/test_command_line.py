"""End-to-end test of the CLI jobs, each reading an earlier job's output. The credential used here is fake."""

from tests.llm.support import documents, prose
from tests.support import column, collect_sorted_tuples
from venuecast.llm import queries
from venuecast.llm.__main__ import main
from venuecast.llm.documents import tokenizer_path


def test_jobs_chain_from_raw_documents_to_shards_and_sequences(spark, tmp_path):
    def run_job(job, source, *options):
        main(
            [
                job,
                "--documents",
                str(tmp_path / source),
                "--output",
                str(tmp_path / job),
                *options,
            ],
            spark,
        )
        return spark.read.parquet(str(tmp_path / job))

    rows = [
        (1, prose(1)),
        (2, prose(1)),
        (3, "short"),
        (4, f"{prose(2)} api_key=abcdef123456"),
    ]
    documents(spark, rows, clashing=False).write.parquet(str(tmp_path / "raw"))
    run_job("filter", "raw")
    run_job("deduplicate", "filter")
    expected = [(1, prose(1)), (4, f"{prose(2)} [REDACTED]")]
    assert collect_sorted_tuples(run_job("redact-secrets", "deduplicate")) == expected
    assert (
        collect_sorted_tuples(
            run_job("shard", "redact-secrets", "--max-bytes", "1200"), "doc_id", "text"
        )
        == expected
    )
    assert column(
        spark.read.parquet(f"{tmp_path}/shard/_manifest/shards").select("n_docs")
    ) == [1, 1]

    tokenizer_args = ("--tokenizer", tokenizer_path(queries.PACKING_TOKENIZER))
    [sequence] = run_job("pack", "shard", *tokenizer_args).collect()
    token_counts = dict(
        collect_sorted_tuples(
            run_job("count-tokens", "shard", *tokenizer_args), "doc_id", "n_tokens"
        )
    )
    assert sequence.lengths == [token_counts[doc_id] + 1 for doc_id in sequence.doc_ids]
    assert (
        run_job(
            "encode", "shard", "--model", tokenizer_path(queries.PIECE_MODEL)
        ).count()
        == 2
    )
