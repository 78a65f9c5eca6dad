"""Training data sampling for classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from graincast.errors import InputError
from graincast.llm.frames import unit_hash
from graincast.sources.literals import create_literal_df

MAX_CLASSES = 200


def in_fold(n_folds: int, fold: int) -> Column:
    """Test fold membership by the CRC-32 of ``doc_id`` as a string. False for a null id."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % n_folds).eqNullSafe(fold)


def logistic(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def labelled_sample(
    docs: DataFrame, labels: DataFrame, value: Column, per_class: int
) -> DataFrame:
    """Draw a stratified sample of at most ``per_class`` documents per label, by a hash of their id.

    ``labels`` has ``doc_id`` and ``label``. The result has ``label``, ``rank`` (zero-based within
    the label), ``weight`` (the number of labelled rows the document represents) and ``value``,
    which is computed from ``text`` for the sampled documents only.

    Null ids, null labels and labels without a matching document are dropped. Duplicate ids count
    once per label, keeping the smallest value. More than ``MAX_CLASSES`` labels raise an error.
    """
    sampled_ids = _sample_by_class(labels.select("doc_id", "label").dropna(), per_class)
    # At most MAX_CLASSES * per_class ids are broadcast.
    examples = docs.select("doc_id", "text").join(F.broadcast(sampled_ids), "doc_id")
    projected = examples.select("label", "rank", "weight", value.alias("value"))
    return projected.groupBy("label", "rank", "weight").agg(
        F.min("value").alias("value")
    )


def _sample_by_class(labels: DataFrame, per_class: int) -> DataFrame:
    """Downsample each class to about ``per_class`` on the executors, then cap it on the driver."""
    spark = labels.sparkSession
    counts = labels.groupBy("label").count()
    sizes = dict(counts.orderBy("label").limit(MAX_CLASSES + 1).collect())
    if len(sizes) > MAX_CLASSES:
        raise InputError(f"A classifier can learn at most {MAX_CLASSES} labels.")

    with_counts = labels.join(
        F.broadcast(create_literal_df(spark, sizes.items(), counts.schema)), "label"
    )
    expected_rank = unit_hash("doc_id", F.lit("sample")) * F.col("count")
    candidates = with_counts.select("label", expected_rank.alias("place"), "doc_id")
    candidates = candidates.filter(F.col("place") < per_class).distinct()
    sample = (
        candidates.orderBy("place", "doc_id")
        .limit(2 * per_class * len(sizes))
        .toArrow()
    )

    ids_by_label = {label: [] for label in sizes}
    for label, doc_id in zip(
        sample["label"].to_pylist(), sample["doc_id"].to_pylist(), strict=True
    ):
        if len(ids_by_label[label]) < per_class:
            ids_by_label[label].append(doc_id)
    rows = (
        (doc_id, label, rank, sizes[label] / len(doc_ids))
        for label, doc_ids in ids_by_label.items()
        for rank, doc_id in enumerate(doc_ids)
    )
    schema = (
        StructType(list(labels.schema)).add("rank", "integer").add("weight", "double")
    )
    return create_literal_df(spark, rows, schema)
