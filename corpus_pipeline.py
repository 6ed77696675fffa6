"""Build a training mix from raw documents: ``spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER``.

Each stage consumes the previous stage's output, and all but the last preserve the input columns. Handling of
nulls, empty tables and duplicate rows follows the underlying operators. Stages that modify the text recompute
``n_chars`` if the column is present. ``scratch`` holds the intermediate files that back a stage's result.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finmart.llm.decontamination import drop_contaminated
from finmart.llm.mixing import mix_documents
from finmart.llm.near_duplicates import drop_near_duplicates
from finmart.llm.queries import TRAINING_MIX, toxicity_model
from finmart.llm.shuffles import releasing_shuffles
from finmart.llm.suffix_dedup import remove_repeats
from finmart.llm.tables import read_corpus
from finmart.llm.toxicity import drop_toxic
from finmart.session import get_session
from finmart.storage.scratch import Scratch, temporary


def without_toxic(
    spark: SparkSession, docs: DataFrame, sf_dir: str, scratch: Scratch | None = None
) -> DataFrame:
    """Drop documents flagged by a toxicity classifier trained on the corpus labels."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str, scratch: Scratch | None = None
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster. Documents with no words form a single cluster."""
    return drop_near_duplicates(
        docs,
        scratch or Scratch(spark, "near-duplicates"),
        shingle_words=3,
        max_distance=2,
    )


def without_repeats(
    spark: SparkSession, docs: DataFrame, sf_dir: str, scratch: Scratch | None = None
) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents left empty."""
    return _recompute_n_chars(
        remove_repeats(docs, scratch or Scratch(spark, "repeats"))
    )


def without_benchmark(
    spark: SparkSession, docs: DataFrame, sf_dir: str, scratch: Scratch | None = None
) -> DataFrame:
    """Decontaminate the corpus by dropping documents that overlap with its benchmark."""
    return drop_contaminated(
        docs,
        read_corpus(spark, sf_dir, "benchmark"),
        scratch or Scratch(spark, "contamination"),
    )


def mixed(
    spark: SparkSession, docs: DataFrame, sf_dir: str, scratch: Scratch | None = None
) -> DataFrame:
    """Sample each source to its weighted word budget. Return one row per document and ``epoch``, with ``n_words``."""
    return _recompute_n_chars(
        mix_documents(docs, TRAINING_MIX, scratch or Scratch(spark, "mix"))
    )


STAGES = [
    ("toxicity", without_toxic),
    ("simhash_near_dedup", without_near_duplicates),
    ("suffix_array_dedup", without_repeats),
    ("benchmark_decontamination", without_benchmark),
    ("source_mixing", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the ``STAGES`` to the documents in ``sf_dir``.

    Each stage's output is written as Parquet to the session's checkpoint directory and read back, so losing an
    executor only recomputes the current stage. The output is deleted once the next stage has been written.
    """
    docs = read_corpus(spark, sf_dir, "documents")
    previous_output = None
    for name, stage in STAGES:
        output = Scratch(spark, name)
        with temporary(spark, "stage") as stage_scratch:
            result = stage(spark, docs, sf_dir, stage_scratch)
            with releasing_shuffles(spark):
                docs = output.store(result)
        if previous_output:
            previous_output.discard()
        previous_output = output
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "corpus",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the mix")
    args = parser.parse_args()
    run(get_session("corpus-pipeline"), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
