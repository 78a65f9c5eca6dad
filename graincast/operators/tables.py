"""General-purpose DataFrame helpers shared by the other operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def stack(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_tag(tag_col: str, dfs_by_tag: Mapping[object, DataFrame]) -> DataFrame:
    """Union DataFrames, adding each one's mapping key as the leading column ``tag_col``."""
    return stack(
        *(df.select(F.lit(tag).alias(tag_col), "*") for tag, df in dfs_by_tag.items())
    )


def with_membership_flag(
    df: DataFrame, key: Column, lookup_df: DataFrame, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether ``key`` appears in ``lookup_df``.

    ``lookup_df`` must have a single column of unique values.
    """
    lookup_key = F.col("_listed")
    joined_df = df.join(lookup_df.toDF("_listed"), key == lookup_key, "left")
    return joined_df.withColumn(flag_col, lookup_key.isNotNull()).drop("_listed")


def expand_by_weeks(df: DataFrame, weeks: Sequence[date]) -> DataFrame:
    """Explode each row into one row per ``week_start``. Intended for a short list of weeks."""
    return df.withColumn("week_start", F.explode(F.lit(list(weeks))))


def aggregate_to_rows(df: DataFrame, agg_structs: Iterable[Column]) -> DataFrame:
    """Return one row per struct of global aggregates in a single pass, even for empty input."""
    return df.agg(F.array(*agg_structs).alias("results")).select(F.inline("results"))
