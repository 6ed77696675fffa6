"""Queries that run each corpus operator with its production settings on a directory of corpus tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finmart.llm.columns import hex_digits
from finmart.llm.decontamination import find_contamination
from finmart.llm.licenses import scan_licenses
from finmart.llm.mixing import Recipe, plan_mix
from finmart.llm.near_duplicates import near_duplicate_groups
from finmart.llm.quality import document_statistics, fit_quality_model, score_quality
from finmart.llm.suffix_dedup import find_repeats
from finmart.llm.tables import read_corpus
from finmart.llm.token_counts import count_tokens
from finmart.llm.tokenizer import Tokenizer
from finmart.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from finmart.storage.scratch import Scratch

TRAINING_MIX = Recipe(weights=(1, 2, 3), share=1.0, max_epochs=3)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and hash the list of matching benchmark items."""
    docs = read_corpus(spark, data_dir, "documents")
    benchmark = read_corpus(spark, data_dir, "benchmark")
    return find_contamination(
        docs, benchmark, Scratch(spark, "contamination")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "contaminated",
        "bigint(size(near_items)) AS n_near_items",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality. One fifth of the labels is held out for evaluation."""
    is_held_out = _in_fold(0, of=5)
    docs = read_corpus(spark, data_dir, "documents").select(
        "doc_id", document_statistics().alias("statistics")
    )
    stats_df = Scratch(spark, "statistics").store(docs)
    statistics = F.col("statistics")
    model = fit_quality_model(
        stats_df,
        read_corpus(spark, data_dir, "labels").filter(~is_held_out),
        statistics,
    )
    scored_df = score_quality(stats_df, model, statistics=statistics)
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate group."""
    groups_df = near_duplicate_groups(
        read_corpus(spark, data_dir, "documents"), Scratch(spark, "near-duplicates")
    )
    return groups_df.withColumn("fingerprint", hex_digits("fingerprint"))


def tokens_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total and per-line token counts for each document."""
    return count_tokens(
        read_corpus(spark, data_dir, "documents"), Tokenizer()
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "n_crossing",
        "bigint(size(sections)) AS n_lines",
        "sections.n_tokens AS line_tokens",
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents, holding out one quarter of them."""
    train_labels = read_corpus(spark, data_dir, "labels").filter(
        ~_in_toxicity_holdout()
    )
    return fit_toxicity_model(read_corpus(spark, data_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic and whether its label was held out."""
    scored_df = score_toxicity(
        read_corpus(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    return scored_df.select(
        "doc_id", _in_toxicity_holdout().alias("held_out"), "score", "predicted"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents. Return removal counts and a hash of each remaining text."""
    return find_repeats(
        read_corpus(spark, data_dir, "documents"), Scratch(spark, "repeats")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses mentioned in each document and the match positions of the three base phrases."""
    return scan_licenses(read_corpus(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base_places)) AS n_base",
        "bigint(array_min(base_places.start)) AS first_word",
        "bigint(array_max(base_places.start)) AS last_word",
        "array_join(sort_array(array_distinct(base_places.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return plan_mix(
        read_corpus(spark, data_dir, "documents"), TRAINING_MIX, Scratch(spark, "mix")
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``, given ``of`` folds in total. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _in_toxicity_holdout() -> Column:
    return _in_fold(2, of=4)
