"""Quality scores of documents, learnt from labelled ones."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.llm.batches import process_memory, small_batches, texts_of
from tradelake.llm.quality_model import (
    Network,
    WordBuckets,
    add_contexts,
    index_vectors,
    pooled,
    train_network,
    word_vectors,
)

PARTS = 64
SUMS = "part long, sums binary"


def _shared_buckets(number: int) -> WordBuckets:
    """The process's word buckets, which keep their known words from task to task."""
    return process_memory(("word buckets", number), lambda: WordBuckets(number))


@dataclass
class QualityModel:
    """Word vectors of the corpus and the network that judges their pooled values."""

    vectors: np.ndarray
    network: Network | None

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability that each text is of good quality."""
        buckets = _shared_buckets(len(self.vectors))
        features = np.array([pooled(buckets.of(text), self.vectors) for text in texts])
        return self.network.probability(features) if len(texts) else np.empty(0)


def corpus_vectors(documents: DataFrame, buckets: int = 8192, size: int = 32, text_col: str = "text") -> np.ndarray:
    """Random-indexing vectors of all words of all documents, by hashed bucket.

    Each task adds up the index vectors of the neighbours of its words; the sums
    are cut into parts, and the tasks' sums of a part are added as a stream. The
    driver gets one matrix of fixed size.
    """
    places, signs = index_vectors(buckets, size)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, total = _shared_buckets(buckets), np.zeros((buckets, size))
        for batch in small_batches(batches):
            tokens = [words.of(text) for text in texts_of(batch.column(0))]
            if sum(map(len, tokens)) > 1:
                add_contexts(total, np.concatenate(tokens), places, signs)
        sums = [part.astype("<f4").tobytes() for part in np.array_split(total, PARTS)]
        yield pa.RecordBatch.from_arrays([pa.array(range(PARTS), pa.int64()), pa.array(sums, pa.binary())], ["part", "sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, total = None, np.empty(0)
        for row in (row for batch in batches for row in batch.to_pylist()):
            sums = np.frombuffer(row["sums"], "<f4").astype(np.float64)
            if part is not None and part != row["part"]:
                yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([total.tobytes()])], ["part", "sums"])
                total = np.zeros(len(sums))
            part, total = row["part"], total + sums if len(total) else sums
        if part is not None:
            yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([total.tobytes()])], ["part", "sums"])

    parts = documents.select(text_col).mapInArrow(gather, SUMS).repartition("part").sortWithinPartitions("part").mapInArrow(add, SUMS)
    rows = sorted(parts.collect(), key=lambda row: row.part)
    contexts = np.concatenate([np.frombuffer(row.sums).reshape(-1, size) for row in rows]) if rows else np.zeros((buckets, size))
    return word_vectors(contexts, places, signs)


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_labelled: int = 20_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Learn from ``labels`` (``id_col`` and a 0/1 column) to tell good documents from poor ones.

    Word vectors come from all documents. The network is trained on the driver
    on at most ``max_labelled`` labelled documents, chosen by a hash of their ids.
    Labels that are NULL or belong to no document are not used. Without
    labelled documents of both kinds, the model has no network and scores are NULL.
    """
    spark = documents.sparkSession
    model = QualityModel(corpus_vectors(documents, text_col=text_col), None)
    vectors = spark.sparkContext.broadcast(model.vectors)

    @F.arrow_udf("binary")
    def features(texts: pa.Array) -> pa.Array:
        words = _shared_buckets(len(vectors.value))
        return pa.array([pooled(words.of(text), vectors.value).tobytes() for text in texts_of(texts)], pa.binary())

    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
    chosen = known.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).orderBy(F.xxhash64("id"), "id").limit(max_labelled)
    texts = documents.select(F.col(id_col).alias("id"), text_col)
    rows = texts.join(F.broadcast(chosen), "id").select("id", "label", features(text_col).alias("features")).collect()
    rows.sort(key=lambda row: (row.id, row.label, row.features))
    if len({row.label for row in rows}) == 2:
        inputs = np.array([np.frombuffer(row.features, np.float32) for row in rows])
        model.network = train_network(inputs, np.array([row.label for row in rows]))
    return model


def quality_score(documents: DataFrame, model: QualityModel, text_col: str = "text") -> Column:
    """The model's probability that each whole text is good; NULL texts count as empty. NULL if the model has learnt nothing."""
    if model.network is None:
        return F.lit(None).cast("double")
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(texts_of(texts)), pa.float64())

    return scored(text_col)
