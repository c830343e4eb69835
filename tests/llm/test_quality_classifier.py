import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from martforge.llm import queries
from martforge.llm.network import Network
from martforge.llm.quality_classifier import QualityClassifier
from martforge.llm.random_indexing import WordVectors
from martforge.llm.tasks import TextBlock
from tests.llm.corpus import (
    document,
    documents,
    labels,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import to_multiset, read_records


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_predicts_held_out_labels_without_leakage(spark, medium_dir, tmp_path):
    all_labels = read_records(medium_dir, "labels")
    rows = {
        row.doc_id: row for row in queries.quality_scores(spark, medium_dir).collect()
    }
    assert len(rows) == len(read_records(medium_dir, "documents"))
    assert all(row.held_out == is_held_out(row.doc_id) for row in rows.values())
    held_out = [label for label in all_labels if is_held_out(label["doc_id"])]
    assert (
        np.mean(
            [rows[label["doc_id"]].predicted == label["quality"] for label in held_out]
        )
        > 0.97
    )

    for label in held_out:
        label["quality"] = 1 - label["quality"]
    pq.write_table(pa.Table.from_pylist(all_labels), tmp_path / "labels.parquet")
    text_table = pq.read_table(
        f"{medium_dir}/documents.parquet", columns=["doc_id", "text"]
    )
    pq.write_table(text_table, tmp_path / "documents.parquet")
    assert to_multiset(queries.quality_scores(spark, str(tmp_path))) == to_multiset(
        rows.values()
    )


def test_words_with_the_same_context_get_similar_vectors(spark):
    texts = ["the cat sleeps", "the dog sleeps", "buy coins now"] * 5
    vectors = WordVectors.learn(
        documents(spark, [document(*pair) for pair in enumerate(texts)])
    )
    cat, dog, coins = vectors.pool(TextBlock.of(pa.array(["cat", "dog", "coins"])))[
        :, :64
    ]
    assert cat @ dog > cat @ coins + 0.3


def test_classifier_separates_classes_by_vocabulary_alone(spark):
    def make_text(n: int) -> str:
        return (
            prose(n, lang="en" if n % 2 else "de").replace("ü", "u").replace("ä", "a")
        )

    docs = documents(spark, [document(n, make_text(n)) for n in range(600)])
    model = QualityClassifier.fit(
        docs, labels(spark, [(n, n % 2) for n in range(300)]), 200
    )
    predictions = model.score(docs.filter("doc_id >= 300")).collect()
    assert np.mean([round(row.score) == row.doc_id % 2 for row in predictions]) > 0.95


def test_network_learns_a_nonlinear_rule_with_calibrated_probabilities():
    rng = np.random.default_rng(3)
    features = rng.normal(size=(6000, 6))
    targets = (features[:, 0] * features[:, 1] > 0) ^ (rng.random(6000) < 0.1)
    uncalibrated = Network.fit(features[:500], targets[:500] * 1.0)
    network = uncalibrated.calibrated(features[500:2000], targets[500:2000] * 1.0)
    probabilities = network.probabilities(features[2000:])
    targets = targets[2000:]
    accuracy = np.mean((probabilities > 0.5) == targets)
    assert accuracy > 0.72 and network.temperature > 1
    assert np.maximum(probabilities, 1 - probabilities).mean() == pytest.approx(
        accuracy, abs=0.05
    )


def test_scores_all_edge_case_rows_with_missing_or_conflicting_labels(spark):
    records = make_edge_case_documents()
    docs = with_conflicting_columns(documents(spark, records))
    unlabelled_model = QualityClassifier.fit(
        docs, labels(spark, [(None, 1), (2, None), (99, 1)])
    )
    expected = [
        (record["doc_id"], 0.5 if words(record["text"]) else 0.0) for record in records
    ]
    assert to_multiset(unlabelled_model.score(docs)) == to_multiset(expected)

    conflicting_labels = labels(spark, [(1, 1), (1, 0), (3, 1)])
    rows = QualityClassifier.fit(docs, conflicting_labels).score(docs).collect()
    assert len(rows) == len(records) and all(0 <= row.score <= 1 for row in rows)
