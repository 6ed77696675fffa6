"""Schemas and reader for the corpus tables, stored in one directory as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from finmart.sources.exports import export_path

CORPUS_TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(CORPUS_TABLES[table_name]).parquet(
        export_path(data_dir, table_name)
    )
