"""Score text quality using pooled random-indexing word vectors and a small neural network.

The word vectors are learned from the whole corpus without labels. Only the network is fitted on
a sample. A score depends only on the full text, so identical texts get the same score and other
columns are ignored. Empty input returns no rows.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, min_by, xxhash64

from martforge.llm.corpus import document_id, document_key
from martforge.llm.network import Network
from martforge.llm.random_indexing import WordVectors
from martforge.llm.tasks import TextBlock, to_list_array, map_texts
from martforge.sources.scratch import materialize

# Every Nth row of the sample is held out from training for temperature calibration.
_CALIBRATION_STRIDE = 5


@dataclass(frozen=True)
class QualityClassifier:
    """A text quality classifier over word vectors. ``network`` is None if no text was labelled."""

    vectors: WordVectors
    network: Network | None

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000
    ) -> "QualityClassifier":
        """Train on ``labels``, whose ``quality`` is 1 for a good ``doc_id`` and 0 for a bad one.

        At most ``max_labelled`` documents, sampled by id hash, are collected to the driver to train
        the network, at about a kilobyte each. Null labels and labels for null or unknown ids are
        ignored. Labels for the same id are averaged, and one representative row is used per id.
        """
        vectors = WordVectors.learn(docs)
        sample = (
            _sample_labelled_documents(docs, labels, vectors, max_labelled)
            .toArrow()
            .sort_by("draw")
        )
        if not sample.num_rows:
            return cls(vectors, None)
        features = np.stack(sample["features"].to_numpy())
        quality = sample["quality"].to_numpy()
        is_holdout = np.arange(1, len(quality) + 1) % _CALIBRATION_STRIDE == 0
        network = Network.fit(features[~is_holdout], quality[~is_holdout])
        return cls(
            vectors, network.calibrated(features[is_holdout], quality[is_holdout])
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``, the probability of being labelled good.

        Texts without words score 0. If there was no labelled data, all other texts score 0.5.
        """
        return map_texts(
            docs, col("text"), [document_id()], self._scores, "score double"
        )

    def _scores(self, texts: TextBlock) -> pa.Array:
        features = self.vectors.pool(texts)
        scores = self.network.probabilities(features) if self.network else 0.5
        return pa.array(np.where(features.any(axis=1), scores, 0.0))


def _sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, vectors: WordVectors, max_labelled: int
) -> DataFrame:
    def embed_texts(texts: TextBlock) -> pa.Array:
        return to_list_array(vectors.pool(texts))

    quality = col("quality").cast("double")
    sampled_labels_df = materialize(
        labels.filter(quality.isin(0, 1))
        .groupBy(document_id())
        .agg(avg(quality).alias("quality"))
        .join(docs.select(document_id()).distinct(), "doc_id", "left_semi")
        .withColumn("draw", xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_labelled)
    )
    texts_df = docs.select(document_id(), document_key(), "text").join(
        broadcast(sampled_labels_df), "doc_id"
    )
    passthrough_columns = ["draw", "quality", "key.content"]
    features_df = map_texts(
        texts_df,
        col("text"),
        passthrough_columns,
        embed_texts,
        "features array<double>",
    )
    return features_df.groupBy("draw", "quality").agg(
        min_by("features", "content").alias("features")
    )
