"""Small test corpora and helpers. All text, credentials and personal data in these tests are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from itertools import accumulate

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Document = tuple[int | None, str | None]

# Column names that the operators use themselves, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = """
    _key _salt chunk component_id copy count depth fingerprint format_spans hash ids kept key length n n_bytes n_tokens
    new offset old piece prefix rejected_by row score sequence_id shard slot spans start stays token a.b
""".split()

_SYLLABLES = "ka lo mi ne su ta ri po ve da é ü ñ ch st".split()
_VOCABULARY = [
    "".join(random.Random(seed).choices(_SYLLABLES, k=1 + seed.bit_length() // 3))
    for seed in range(3000)
]
_CUMULATIVE_WEIGHTS = list(
    accumulate(1 / (rank + 10) for rank in range(len(_VOCABULARY)))
)


def prose(seed: int, n_words: int = 120) -> str:
    """Generate synthetic text with a long-tailed word distribution and twelve words per line."""
    words = random.Random(seed).choices(
        _VOCABULARY, cum_weights=_CUMULATIVE_WEIGHTS, k=n_words
    )
    return "\n".join(
        " ".join(words[i : i + 12]).capitalize() + "." for i in range(0, n_words, 12)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "  leading and   inner    and trailing  ",
    "ÀÉÎ İstanbul ΟΔΟΣ ß é ́ Kelvin",
    "no break   wide  　space   x\x85y  z \x1c w",
    "😀 emoji 👩‍👩‍👧 and 漢字 かな \U0010ffff",
    "nul\x00byte � and ﻿ mark",
    "marker▁inside ▁▁ and ▁ alone ▁",
    "special <|endoftext|> and<|startoftext|>glued <|ENDOFTEXT|> <s> </s> <unk> <0x41>",
    "it's we'll I'M 12345 3.14 a-b\r\nline\n\n  indented\n\n\n" + " " * 40 + "far",
    "same same same same same same",
    "x" * 30_000,
    prose(99, 40_000),
]

# Edge-case texts, followed by a duplicate row, an ID with two different texts, null IDs and int64 boundary IDs.
EDGE_CASE_DOCUMENTS: list[Document] = [
    *enumerate(EDGE_CASE_TEXTS, start=1000),
    (2000, prose(1)),
    (2000, prose(1)),
    (2001, prose(2)),
    (2001, prose(3)),
    (None, prose(4)),
    (None, None),
    (-(2**63), prose(5)),
    (2**63 - 1, prose(5)),
]


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def documents(
    spark: SparkSession, rows: Sequence[Document], clashing: bool = True
) -> DataFrame:
    """Create a three-partition DataFrame of `doc_id` and `text`, adding `CONFLICTING_COLUMN_NAMES` by default."""
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    docs = spark.createDataFrame(pa.table({"doc_id": ids, "text": texts})).repartition(
        3
    )
    return docs.select(
        "*",
        *(lit("other").alias(name) for name in CONFLICTING_COLUMN_NAMES if clashing),
    )


def load_documents(sf_dir: str) -> list[Document]:
    """Read the documents table in `sf_dir` as `(doc_id, text)` tuples."""
    table = pq.read_table(f"{sf_dir}/documents.parquet")
    return list(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


def run_sql(statement: str, sf_dir: str) -> pa.Table:
    """Run a DuckDB statement against the embeddings table in `sf_dir`."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sf_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        return pa.table(connection.sql(statement))


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows as tuples with nulls first, matching `tests.support.collect_sorted_tuples`."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
