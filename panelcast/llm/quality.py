"""Quality scores of documents, learnt from trusted positives and unlabelled texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import positive_unlabelled
from .quality_features import N_FEATURES, text_features
from .tables import read_table

KEPT_FROM = 0.7


def held_out_ids(column: str = "doc_id"):
    """True for the quarter of ids whose labels are left for evaluation."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % 4 == 2, F.lit(False))


def _features(docs: DataFrame) -> DataFrame:
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = pa.array(text_features(batch.column("text")).ravel())
            yield pa.RecordBatch.from_arrays([batch.column("trusted"), pa.FixedSizeListArray.from_arrays(flat, N_FEATURES).cast(pa.list_(pa.float32()))], ["trusted", "features"])

    return docs.mapInArrow(describe, "trusted boolean, features array<float>")


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = 15_000):
    """Fit the classifier on texts outside the held-out quarter; None without positives.

    ``labels`` holds ``doc_id, quality``, 1 for texts known to be good. The
    share of 1 among all labelled ids is the estimated prior. At most
    ``sample`` trusted positives and as many of all texts, whatever their label,
    as unlabelled ones take part, those with the smallest hashes of their ids. A label without a value or
    without a text counts for nothing; an id labelled both ways counts as 0.
    """
    labels = labels.where("doc_id is not null and quality is not null").where(~held_out_ids()).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    prior = labels.agg(F.avg(F.col("quality").cast("double"))).first()[0]
    if not prior:
        return None
    ids = docs.select("doc_id").where("doc_id is not null").where(~held_out_ids()).join(labels, "doc_id", "left")
    part = lambda rows, trusted: rows.select("doc_id", F.lit(trusted).alias("trusted"), F.xxhash64("doc_id").alias("order")).distinct().orderBy("order").limit(sample)
    chosen = F.broadcast(part(ids.where("quality = 1"), True).unionByName(part(ids, False)).select("doc_id", "trusted"))  # two samples of bounded size
    rows = _features(docs.join(chosen, "doc_id").select("trusted", F.coalesce("text", F.lit("")).alias("text"))).toPandas()
    trusted = rows["trusted"].to_numpy(bool)
    features = np.stack(rows["features"].to_numpy()) if len(rows) else np.empty((0, N_FEATURES), dtype=np.float32)
    if not trusted.any():
        return None
    return positive_unlabelled.fit(features[trusted], features[~trusted], prior)


def score_quality(docs: DataFrame, labels: DataFrame, text_column: str = "text", score_column: str = "score") -> DataFrame:
    """Add a quality score from 0 to 1 to every row of ``docs``.

    Only the text is looked at. Null texts are scored like empty ones, and all
    columns, repeated rows and null ids are passed on; a column that has the
    score's name is replaced. Without any trusted positive every score is 1,
    so that nothing is rejected for want of labels.
    """
    sources = docs.select("doc_id", F.col(text_column).alias("text"))
    model = docs.sparkSession.sparkContext.broadcast(fit_quality(sources, labels))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        if model.value is None:
            return pa.array(np.ones(len(texts)))
        return pa.array(positive_unlabelled.predict(text_features(texts), model.value))

    return docs.withColumn(score_column, score(F.coalesce(F.col(text_column), F.lit(""))))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of ``documents``, with the ids whose labels were not learnt from marked."""
    scored = score_quality(read_table(spark, root, "documents").select("doc_id", "text"), read_table(spark, root, "labels"))
    return scored.select("doc_id", held_out_ids().alias("held_out"), "score", (F.col("score") >= KEPT_FROM).cast("int").alias("predicted"))
