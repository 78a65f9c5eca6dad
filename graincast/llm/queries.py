"""Queries that run each corpus operator on a directory of tables with production parameters.

The directory contains ``documents``, ``labels``, ``benchmark``, ``pages``, ``conversations`` and
``embeddings``, each stored as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graincast.llm.chat import audit_formatted, format_conversations
from graincast.llm.decontamination import mark_leaks
from graincast.llm.exact_dedup import mark_exact_duplicates
from graincast.llm.hard_negatives import mine_hard_negatives
from graincast.llm.importance import fit_importance_model, rank_by_importance
from graincast.llm.language_id import fit_language_identifier
from graincast.llm.mixing import mix_sources, repetition_rates
from graincast.llm.near_dedup import mark_near_duplicates
from graincast.llm.quality import fit_quality_classifier
from graincast.llm.sharding import record_size, shard_documents, text_dimensions
from graincast.llm.substring_dedup import remove_repeats, with_word_digest
from graincast.llm.toxicity import ToxicityClassifier, fit_toxicity_classifier
from graincast.llm.training import in_fold
from graincast.llm.url_filter import ALLOW, BLOCK, evaluate_url_rules, build_rule_table
from graincast.sources.filesystem import join_path
from graincast.sources.scratch import materialize

NUM_SHARDS = 24
TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.7
ANCHOR_INTERVAL = 100
URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``sf_dir``."""
    return spark.read.parquet(join_path(sf_dir, f"{name}.parquet"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the benchmark items in each document, allowing an edit distance of up to 10%."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return mark_leaks(docs, benchmark).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.col("leaks.item_id").alias("item_ids"),
        F.array_min("leaks.distance").alias("least_distance"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding 25% of the documents out of training."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = in_fold(4, 2)
    predictions = fit_language_identifier(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "family"
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to 24 shards of roughly equal byte size, co-locating identical texts."""
    # Shard only the metadata to avoid shuffling the text.
    records = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        record_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.array(*text_dimensions()).alias("shape"),
    )
    records = materialize(records)
    dimensions = [F.col("shape")[axis] for axis in range(len(text_dimensions()))]
    sharded = shard_documents(
        records, dimensions, shards=NUM_SHARDS, size=F.col("size"), group="text_crc32"
    )
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the allow/block verdict and the matching rule for each page's URL."""
    return evaluate_url_rules(
        read_table(spark, sf_dir, "pages"), build_rule_table(spark, URL_RULES)
    ).drop("url")


def toxicity_classifier(spark: SparkSession, sf_dir: str) -> ToxicityClassifier:
    """Train a toxicity classifier on the documents in ``sf_dir`` and 80% of their labels."""
    labels = read_table(spark, sf_dir, "labels").filter(~in_fold(5, 0))
    return fit_toxicity_classifier(read_table(spark, sf_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity, holding 20% of the labels out of training."""
    score = toxicity_classifier(spark, sf_dir).score()
    return _score_documents(
        read_table(spark, sf_dir, "documents"), in_fold(5, 0), score, TOXICITY_THRESHOLD
    )


def near_copy_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash and connected component, linking at Hamming distance <= 4."""
    return mark_near_duplicates(read_table(spark, sf_dir, "documents"))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a shuffled corpus of the same byte size, weighting each source by sqrt(size)."""
    docs = read_table(spark, sf_dir, "documents")
    return mix_sources(docs, repetition_rates(docs))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality, holding 25% of the labels out of training."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = in_fold(4, 2)
    classifier = fit_quality_classifier(
        docs, read_table(spark, sf_dir, "labels").filter(~held_out)
    )
    return _score_documents(docs, held_out, classifier.score(), QUALITY_THRESHOLD)


def exact_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication keeps it."""
    return mark_exact_duplicates(read_table(spark, sf_dir, "documents"))


def conversation_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format each conversation for training, then parse it back and compute its digests."""
    return audit_formatted(
        format_conversations(read_table(spark, sf_dir, "conversations"))
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 50-word spans found in an earlier document and return word counts and a digest."""
    deduped = remove_repeats(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    n_removed = F.aggregate(
        "repeats.length", F.lit(0).cast("long"), lambda total, n: total + n
    )
    return with_word_digest(deduped).select(
        "doc_id",
        (F.col("n_words") + n_removed).alias("n_words"),
        n_removed.alias("n_removed"),
        F.col("words_sha256").alias("kept_sha256"),
    )


def importance_ranks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's similarity to the benchmark and rank the 5% that are sampled."""
    docs, target = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    ranked = rank_by_importance(docs, fit_importance_model(docs, target))
    return ranked.select("row.doc_id", "n_features", "weight", "score", "rank")


def training_triplets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run :func:`build_triplets` on the embeddings in ``sf_dir``."""
    return build_triplets(read_table(spark, sf_dir, "embeddings"))


def build_triplets(embeddings: DataFrame) -> DataFrame:
    """Mine five positives for every 100th vector, and the five hardest negatives per positive."""
    return mine_hard_negatives(embeddings, F.col("vec_id") % ANCHOR_INTERVAL == 0)


def _score_documents(
    docs: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
