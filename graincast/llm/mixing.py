"""Mix sources to target weights by Poisson resampling, using only native Spark expressions.

A source's repetition rate is its target size divided by its actual size. Each document's copy count
is drawn from a Poisson distribution with that mean, by evaluating the inverse CDF at a hash of its
id. As a result, no source is ever ranked or collected, the target shares hold in expectation, and
reruns and task retries produce the same mixture in the same order.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graincast.errors import InputError
from graincast.llm.frames import (
    constant_table,
    skew_aware_inner_join,
    unique_column_name,
    text_bytes,
    unit_hash,
)
from graincast.sources.scratch import materialize

# Above this repetition rate, a document's copies are generated in batches across multiple tasks.
COPIES_PER_RUN = 64

# Tail probabilities beyond this many standard deviations are too small for a 53-bit draw to reach.
_TAIL_DEVIATIONS = 9
# At or above this mean, exp(-mean) nears underflow, so the sum starts at the lower tail, not at 0.
_LARGE_MEAN = 500


def repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Return the total ``size``, target ``share`` and repetition ``rate`` of each ``source``.

    ``weights`` are relative. A source without a weight gets a share of 0, and the weight of a
    missing or empty source is redistributed to the others. If ``weights`` is omitted, each source
    is weighted by ``size ** (1 / temperature)``. A null source is treated like any other.

    ``size`` is the expression for a document's size and defaults to its text length in bytes. The
    full mixture is ``epochs`` times the size of ``docs``.

    Raises:
        InputError: If ``weights`` would exclude the whole corpus, e.g. due to mistyped names.
    """
    values_to_check = [epochs, *(weights or {}).values()]
    if temperature <= 0 or not all(
        math.isfinite(value) and value >= 0 for value in values_to_check
    ):
        raise ValueError(
            "Need finite, not negative weights and epochs, and a temperature over 0."
        )
    doc_size = text_bytes() if size is None else F.greatest(size, F.lit(0))
    source_sizes = materialize(
        docs.groupBy("source").agg(F.sum(doc_size).alias("size"))
    )
    if weights is None:
        weighted = source_sizes.withColumn("weight", F.pow("size", 1 / temperature))
    else:
        weights_df = constant_table(
            docs.sparkSession, weights.items(), "name string, weight double"
        )
        weighted = source_sizes.join(
            weights_df, F.expr("string(source) <=> name"), "left"
        )
    weight = F.when((F.col("size") > 0) & (F.col("weight") > 0), F.col("weight"))
    total_size, total_weight = weighted.agg(F.sum("size"), F.sum(weight)).first()
    if total_size and not total_weight:
        raise InputError(
            f"None of the weighted sources {list(weights)} has any documents."
        )
    share = weight / F.lit(total_weight).cast("double")
    rate = share * (epochs * (total_size or 0)) / F.nullif("size", F.lit(0))
    rates = weighted.select("source", "size", share.alias("share"), rate.alias("rate"))
    return rates.fillna(0.0, ["share", "rate"])


def poisson_quantile(mean: Column, probability: Column) -> Column:
    """Return the smallest count at which the Poisson CDF exceeds ``probability``."""
    half_width = _TAIL_DEVIATIONS * F.sqrt(mean)
    lower = F.when(mean < _LARGE_MEAN, 0).otherwise(F.floor(mean - half_width))
    upper = F.ceil(mean + half_width) + 2 * _TAIL_DEVIATIONS
    # Approximate log(lower!) with Stirling's series.
    stirling = (
        lower * (F.log(mean / lower) + 1)
        - F.log(math.tau * lower) / 2
        - 1 / (12 * lower)
    )
    initial_mass = F.exp(F.when(lower > 0, stirling).otherwise(0) - mean)

    def build_state(count: Column, mass: Column, total: Column) -> Column:
        return F.struct(count.alias("count"), mass.alias("mass"), total.alias("total"))

    def accumulate_cdf(acc: Column, count: Column) -> Column:
        mass = acc["mass"] * mean / count
        next_state = build_state(count, mass, acc["total"] + mass)
        return F.when(acc["total"] > probability, acc).otherwise(next_state)

    initial_state = build_state(lower, initial_mass, initial_mass)
    return F.aggregate(F.sequence(lower + 1, upper), initial_state, accumulate_cdf)[
        "count"
    ]


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Replicate each document at its source's rate and shuffle all copies into a random order.

    ``rates`` has one ``rate`` per ``source``, as returned by :func:`repetition_rates`. Sources with
    no rate are dropped. The result has the columns of ``docs`` plus ``copies``, ``copy_no``
    (zero-based) and ``shuffle_key``, which overwrite columns of the same name. It is globally
    sorted by ``shuffle_key``.

    Texts pass through unchanged, including null, empty and long ones. Rows with the same id get the
    same copy count and keys, so their copies sort next to each other. Rows with a null id are
    hashed by their text. Empty input produces an empty result.
    """
    source_col, rate_col, batch_col = (
        unique_column_name(docs, prefix) for prefix in ("source", "rate", "run")
    )
    positive_rates = materialize(
        rates.filter("rate > 0").select("source", "rate").toDF(source_col, rate_col)
    )
    hash_inputs = (
        F.lit(seed),
        F.col("doc_id"),
        F.when(F.isnull("doc_id"), F.col("text")),
    )
    with_rates = skew_aware_inner_join(
        docs, F.col("source"), positive_rates, spread=F.xxhash64(*hash_inputs)
    )

    with_counts = with_rates.withColumn(
        "copies", poisson_quantile(F.col(rate_col), unit_hash(*hash_inputs))
    )
    copies = F.col("copies")
    batch_starts = F.when(
        copies > 0, F.sequence(F.lit(0), copies - 1, F.lit(COPIES_PER_RUN))
    )
    batches = with_counts.withColumn(batch_col, F.explode(batch_starts))

    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if not positive_rates.filter(F.col(rate_col) > COPIES_PER_RUN).isEmpty():
        batches = batches.repartition(n_partitions, F.xxhash64(*hash_inputs, batch_col))
    copy_numbers = F.sequence(
        F.col(batch_col), F.least(F.col(batch_col) + COPIES_PER_RUN, copies) - 1
    )
    replicated = batches.withColumn("copy_no", F.explode(copy_numbers)).drop(
        source_col, rate_col, batch_col
    )

    # The key is uniform, so range partition bounds are known without a global sort's sampling pass.
    with_keys = replicated.withColumn("shuffle_key", unit_hash(*hash_inputs, "copy_no"))
    partition_id = F.floor(F.col("shuffle_key") * n_partitions).cast("int")
    return with_keys.repartitionById(n_partitions, partition_id).sortWithinPartitions(
        "shuffle_key"
    )
