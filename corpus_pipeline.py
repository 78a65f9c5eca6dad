"""Build training shards from raw documents: ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``.

Each stage takes a session, the previous stage's output, and the data directory containing the
labels and benchmark. Its output is materialized to shared storage and read back, so no stage is
recomputed and losing an executor only reruns its in-flight tasks.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graincast.errors import OutputError
from graincast.llm.decontamination import drop_contaminated
from graincast.llm.mixing import mix_sources, repetition_rates
from graincast.llm.near_dedup import SimHash, drop_near_duplicates
from graincast.llm.queries import (
    NUM_SHARDS,
    TOXICITY_THRESHOLD,
    read_table,
    toxicity_classifier,
)
from graincast.llm.sharding import shard_in_order, write_shards
from graincast.session import start_session
from graincast.sources.filesystem import Location, join_path
from graincast.sources.publishing import is_published, publish_table
from graincast.sources.scratch import scratch_folder, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity classifier trained on the data in ``sf_dir``.

    Texts are scored without truncation, null and empty texts are kept, and duplicate rows get the
    same result. All columns pass through unchanged, regardless of their names or null values.
    Empty input produces empty output.
    """
    return toxicity_classifier(spark, sf_dir).drop_toxic(docs, TOXICITY_THRESHOLD)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest ID in each group (nulls last).

    Texts are not truncated, texts with no words form one group, and duplicate rows collapse to one.
    All columns pass through unchanged, regardless of their names or null values. Empty input
    produces empty output.
    """
    return drop_near_duplicates(docs, SimHash(shingle_words=4, max_distance=4))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, however short the item is.

    Texts are searched without truncation, null and empty texts are kept, and duplicate rows get the
    same result. All columns pass through unchanged, regardless of their names or null values.
    Empty input produces empty output.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources, weighted by the square root of their byte size, and shuffle the row order.

    Null counts as a source. Upsampled rows are exact copies, and duplicate input rows get the same
    number of copies. Null, empty and long texts pass through unchanged, as do all other columns,
    regardless of their names. Empty input produces empty output.
    """
    packed_df = docs.select("doc_id", "text", "source", F.struct("*").alias("whole"))
    return mix_sources(packed_df, repetition_rates(docs)).select("whole.*")


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the shuffled rows into shards of equal byte size, so each reflects the full source mix.

    Every row gets a unique slot, including duplicates and rows with null, empty or long text.
    Existing ``shard`` and ``slot`` columns are overwritten and all others are preserved. Empty
    input produces no shards.
    """
    return shard_in_order(docs, shards=NUM_SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", balance_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all pipeline stages on the documents in ``sf_dir``.

    Scratch space is freed as soon as a stage's output is written, so it holds at most two versions
    of the corpus. If ``work_dir`` is set, each output is instead checkpointed there under its stage
    name, and an interrupted job resumes after the last completed stage. Use a new ``work_dir``
    whenever the input data changes.

    Raises:
        OutputError: If ``work_dir`` was initialized for a different data directory.
    """
    if work_dir is not None:
        _validate_work_dir(spark, work_dir, sf_dir)

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_table(spark, sf_dir, "documents")
        *upstream_stages, (name, stage) = stages
        path = join_path(work_dir or scratch_folder(spark), name)
        if not is_published(spark, path):
            with scratch_scope():
                publish_table(stage(spark, run_stages(upstream_stages), sf_dir), path)
        return spark.read.parquet(path)

    return run_stages(STAGES)


def _validate_work_dir(spark: SparkSession, work_dir: str, sf_dir: str) -> None:
    """Record the input path on first use of ``work_dir``, and raise if a later run uses another."""
    marker = Location(spark, join_path(work_dir, "input.txt"))
    input_path = str(Location(spark, sf_dir))
    if not marker.exists():
        marker.write_text(input_path)
    if (recorded_path := marker.read_text()) != input_path:
        raise OutputError(
            f"{work_dir} holds the results for {recorded_path}, not for {input_path}."
        )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "data_dir", help="the folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="a new folder for the shards")
    parser.add_argument(
        "--work-dir", help="keep each stage's result here, and resume from them"
    )
    arguments = parser.parse_args()
    write_shards(
        run(start_session(), arguments.data_dir, arguments.work_dir),
        arguments.output_dir,
    )
