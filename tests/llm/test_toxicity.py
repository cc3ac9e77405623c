import random

import pyarrow as pa
import pytest

from fleetgauge.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    documents,
    preserves_conflicting_columns,
    prose,
    with_conflicting_columns,
)

# Synthetic toxic vocabulary for the tests.
TOXIC_WORDS = ["grub", "Snollygoster", "mumpsimus,", "blätherskite", "nit!"]


def rude(seed, words):
    rng = random.Random(seed)
    tokens = prose(seed, words).split()
    for _ in range(2 + words // 60):
        tokens.insert(rng.randrange(len(tokens)), rng.choice(TOXIC_WORDS))
    return " ".join(tokens)


def corpus(doc_ids):
    """Build a test corpus in which documents with IDs divisible by four are toxic."""
    return documents(
        (n, (prose if n % 4 else rude)(n, 20 + n * 37 % 400)) for n in doc_ids
    )


def labels(spark, rows):
    schema = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


@pytest.fixture(
    scope="module", params=[32 << 10, 1 << 10], ids=["plain content", "trained"]
)
def model(request, spark):
    label_rows = [(n, int(n % 4 == 0)) for n in range(800)] + [
        (None, 1),
        (1, None),
        (0, 0),
        (5000, 1),
    ]
    docs_df = with_conflicting_columns(
        corpus([*range(800), 0, 1]).union(documents([(None, "nit"), (3, None)]))
    )
    return fit_toxicity(
        docs_df,
        labels(spark, label_rows),
        sample_rows=400,
        dictionary_bytes=request.param,
    )


def test_held_out_accuracy(model):
    scores = score_toxicity(corpus(range(1000, 1400)), model).collect()
    assert sum((row.score >= 0.5) != (row.doc_id % 4 == 0) for row in scores) <= 2


def test_scores_edge_case_and_long_texts_without_truncation(model):
    non_toxic_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, prose(1, 100_000)),
        (3, "one"),
    ]
    docs_df = documents([*non_toxic_rows, (50, f"{prose(2, 3000)} {rude(3, 6000)}")])
    docs_df = with_conflicting_columns(docs_df).selectExpr("*", "'mine' AS score")
    assert (
        score_toxicity(docs_df, model).filter("score BETWEEN 0 AND 1").count()
        == len(non_toxic_rows) + 1
    )
    filtered_df = drop_toxic(docs_df, model)
    assert collect_row_counts(filtered_df, "doc_id", "text") == collect_row_counts(
        documents(non_toxic_rows), "doc_id", "text"
    )
    assert (
        preserves_conflicting_columns(filtered_df)
        and filtered_df.first().score == "mine"
    )


def test_trains_on_few_long_toxic_examples(spark):
    docs_df = documents(
        (n, prose(n, 30) + f" {' '.join(TOXIC_WORDS)}" * (3000 if n < 4 else 0))
        for n in range(200)
    )
    model = fit_toxicity(docs_df, labels(spark, [(n, int(n < 4)) for n in range(200)]))
    assert sorted(row.doc_id for row in drop_toxic(docs_df, model).collect()) == list(
        range(4, 200)
    )


def test_model_is_independent_of_partitioning(spark):
    labels_df = labels(spark, [(n, int(n % 4 == 0)) for n in range(300)])
    model_a, model_b = (
        fit_toxicity(corpus(range(300)).repartition(n), labels_df, sample_bytes=90_000)
        for n in (1, 5)
    )
    assert model_a == model_b


@pytest.mark.parametrize(
    "marks", [[], [(1, 0), (2, 0)]], ids=["no labels", "no toxic labels"]
)
def test_keeps_all_rows_when_trained_without_toxic_examples(spark, marks):
    model = fit_toxicity(corpus(range(8)), labels(spark, marks))
    assert drop_toxic(corpus(range(8)), model).count() == 8
    assert drop_toxic(documents([]), model).count() == 0
