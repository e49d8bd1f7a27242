"""Evaluate learned word lists on held-out documents. The "insults" here are made-up words."""

import random

import pytest

from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, prose
from tests.support import column, data_dir
from venuecast.core.staging import create_local_df
from venuecast.llm import quality, queries
from venuecast.llm.__main__ import main
from venuecast.llm.quality_rules import TextMetrics
from venuecast.llm.word_lists import learn_word_list_rule

INSULTS = ["zorg", "grüx", "blix", "quox"]
CLEAN_DOCUMENTS = [(doc_id, prose(doc_id)) for doc_id in range(200)]


def make_toxic_text(seed):
    first, second = random.Random(seed).sample(INSULTS, 2)
    return f"{first.capitalize()}! {prose(seed)} {second}"


TOXIC_DOCUMENTS = [(doc_id, make_toxic_text(doc_id)) for doc_id in range(200, 220)]
TOXICITY_LABELS = [
    *((doc_id, 0) for doc_id, _ in CLEAN_DOCUMENTS),
    *((doc_id, 1) for doc_id, _ in TOXIC_DOCUMENTS),
]


def labels(spark, label_rows):
    return create_local_df(
        spark,
        [(*row, "other") for row in label_rows],
        "doc_id long, toxic int, text string",
    )


def learn(spark, doc_rows, label_rows, **options):
    rule = learn_word_list_rule(
        documents(spark, doc_rows), labels(spark, label_rows), "toxic", **options
    )
    return lambda text: rule.rejects(TextMetrics(text=text or ""))


def test_rejects_unseen_toxic_texts_and_tolerates_edge_case_rows(spark):
    edge_case_labels = [
        *((doc_id, 0) for doc_id, _ in EDGE_CASE_DOCUMENTS),
        (None, 1),
        (3, None),
        (200, 0),
        (201, 1),
        (777, 1),
    ]
    rejects = learn(
        spark,
        [*CLEAN_DOCUMENTS, *TOXIC_DOCUMENTS, *EDGE_CASE_DOCUMENTS],
        [*TOXICITY_LABELS, *edge_case_labels],
    )
    assert all(rejects(make_toxic_text(seed)) for seed in range(500, 600))
    assert not any(rejects(prose(seed)) for seed in range(500, 600))
    assert not any(rejects(text) for _, text in EDGE_CASE_DOCUMENTS)
    assert not rejects("one zorg alone")


def test_toxic_near_duplicates_do_not_inflate_false_positives(spark):
    near_duplicates = [
        (doc_id, f"{make_toxic_text(300)} copy{doc_id}") for doc_id in range(300, 420)
    ]
    rejects = learn(
        spark,
        [*CLEAN_DOCUMENTS, *TOXIC_DOCUMENTS, *near_duplicates],
        [*TOXICITY_LABELS, *((doc_id, 1) for doc_id, _ in near_duplicates)],
    )
    assert rejects(make_toxic_text(300))
    assert sum(rejects(prose(seed)) for seed in range(500, 1000)) <= 10


@pytest.mark.parametrize(
    ("rows", "flags", "max_rows"),
    [
        ([], TOXICITY_LABELS, 500),
        (CLEAN_DOCUMENTS, [], 500),
        (CLEAN_DOCUMENTS, TOXICITY_LABELS, 500),
        (TOXIC_DOCUMENTS, TOXICITY_LABELS, 500),
        ([*CLEAN_DOCUMENTS, *TOXIC_DOCUMENTS], TOXICITY_LABELS, 2),
    ],
    ids=["no documents", "no labels", "none flagged", "all flagged", "tiny sample"],
)
def test_rejects_nothing_with_insufficient_training_data(spark, rows, flags, max_rows):
    assert not learn(spark, rows, flags, max_rows=max_rows)(" ".join(INSULTS))


def test_detects_held_out_toxic_documents_in_every_language(spark):
    input_dir = data_dir("sf0.1")
    docs_df = queries.read_documents(spark, input_dir)
    labels_df = spark.read.parquet(f"{input_dir}/labels.parquet")
    rule = learn_word_list_rule(docs_df, labels_df.where("doc_id % 4 > 0"), "toxic")
    held_out_df = docs_df.join(
        labels_df.where("doc_id % 4 = 0 AND quality = 1"), "doc_id"
    )
    quality_df = quality.evaluate_quality(
        held_out_df, [quality.CascadeStep(rule, 0, 0)], ["n_words"]
    ).where("n_words >= 50")
    predictions = (
        quality_df.join(held_out_df, "doc_id")
        .selectExpr("lang", "toxic", "rejected_by IS NOT NULL AS gone")
        .toPandas()
    )
    assert predictions.query("toxic == 0")["gone"].mean() <= 0.005
    assert predictions.query("toxic == 1")["gone"].mean() >= 0.95
    assert predictions.query("toxic == 1").groupby("lang")["gone"].mean().min() >= 0.5


def test_filter_job_learns_from_labels(spark, tmp_path):
    unlabelled = [(900, make_toxic_text(900)), (901, prose(901))]
    documents(
        spark, [*CLEAN_DOCUMENTS, *TOXIC_DOCUMENTS, *unlabelled], clashing=False
    ).write.parquet(f"{tmp_path}/documents")
    labels(spark, TOXICITY_LABELS).write.parquet(f"{tmp_path}/labels")
    main(
        [
            "filter",
            *(
                f"--{name}={tmp_path}/{name}"
                for name in ("documents", "labels", "output")
            ),
        ],
        spark,
    )
    assert sorted(
        column(spark.read.parquet(f"{tmp_path}/output").select("doc_id"))
    ) == [*range(200), 901]
