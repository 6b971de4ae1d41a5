"""Token counts, encoding and decoding of documents by a SentencePiece vocabulary."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tradelake.llm.batches import texts_of
from tradelake.llm.unigram import shared_vocabulary


def _model(spark: SparkSession, path: str):
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def token_count(spark: SparkSession, text: str | Column, model_path: str) -> Column:
    """Number of unigram pieces of each whole text, found without building the pieces. NULL counts as empty: 0."""
    model = _model(spark, model_path)

    @F.arrow_udf("long")
    def counted(texts: pa.Array) -> pa.Array:
        vocabulary = shared_vocabulary(model.value)
        return pa.array(map(vocabulary.count, texts_of(texts)), pa.int64())

    return counted(text)


def encode_pieces(spark: SparkSession, text: str | Column, model_path: str) -> Column:
    """Unigram piece ids of each whole text, as an array. NULL and empty texts have none."""
    model = _model(spark, model_path)

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        vocabulary = shared_vocabulary(model.value)
        ids = [vocabulary.encode(text) for text in texts_of(texts)]
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *ids]), pa.int32()))

    # So marked, the ids are computed once even where another column is made from them.
    return encoded.asNondeterministic()(text)


def decode_pieces(spark: SparkSession, ids: str | Column, model_path: str) -> Column:
    """The text that an array of piece ids spells. NULL arrays and arrays with NULL ids have no text."""
    model = _model(spark, model_path)

    @F.arrow_udf("string")
    def decoded(column: pa.Array) -> pa.Array:
        vocabulary = shared_vocabulary(model.value)
        known = [row.values if row.is_valid and not row.values.null_count else None for row in column]
        return pa.array([None if v is None else vocabulary.decode(v.to_numpy()) for v in known], pa.string())

    return decoded(ids)
