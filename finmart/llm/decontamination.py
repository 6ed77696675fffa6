"""Detect and remove training documents that contain benchmark text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finmart.llm.columns import bind, row_key, unique_column_name, text_or_empty, words
from finmart.llm.postings import build_index, indexed_documents, search_phrases
from finmart.operators.merge import select_keys
from finmart.storage.scratch import Scratch, temporary

WINDOW_WORDS = 10


def benchmark_windows(
    benchmark: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Return each item's distinct word n-grams as phrase queries.

    An item with fewer than ``window_size`` words yields a single phrase; an empty item yields none.
    """

    def build_ngrams(tokens: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(tokens) - window_size + 1, F.lit(1))
        )
        return F.transform(starts, lambda start: F.slice(tokens, start, window_size))

    terms = F.explode(bind(words(text_or_empty()), build_ngrams)).alias("terms")
    return (
        benchmark.select(F.col("item_id").alias("query_id"), terms)
        .filter("size(terms) > 0")
        .distinct()
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    scratch: Scratch,
    window_size: int = WINDOW_WORDS,
    slop: int = 2,
) -> DataFrame:
    """Report the n-gram overlap between each row of ``docs`` and ``benchmark`` (``item_id``, ``text``).

    The documents are indexed and each n-gram is run as a phrase query. The result has ``doc_id``, ``n_words`` and:

    * ``n_hit``, the number of words covered by exact matches, and ``spans``, their ranges (``start``, ``end``);
    * ``items``, the sorted string IDs of the items with an exact match, and the ``contaminated`` flag;
    * ``near_items``, the items that match only when words may shift by up to ``slop`` positions.

    Null or empty text has no words and is never contaminated. Rows with a null or duplicate ``doc_id`` are each
    evaluated on their own text. Items that share an ID are listed once; an item with a null ID counts toward the
    matched words but is not listed.
    """
    return _compute_contamination(docs, benchmark, scratch, window_size, slop).drop(
        "key"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    scratch: Scratch,
    window_size: int = WINDOW_WORDS,
) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_contamination`` flags as contaminated, leaving the rest unchanged.

    Contaminated keys are counted first. If there are few enough to broadcast, no document text is shuffled.
    """
    key_col = unique_column_name(docs, "key")
    with temporary(docs.sparkSession, "matches") as temp_dir:
        contaminated_docs = _compute_contamination(
            docs, benchmark, temp_dir, window_size, slop=0
        ).filter("contaminated")
        keys, n_keys = scratch.store_counted(
            contaminated_docs.select(F.col("key").alias(key_col)).distinct()
        )
    return (
        docs.withColumn(key_col, row_key())
        .join(select_keys(keys, [key_col], n_keys), key_col, "left_anti")
        .drop(key_col)
    )


def _compute_contamination(
    docs: DataFrame, benchmark: DataFrame, scratch: Scratch, window_size: int, slop: int
) -> DataFrame:
    with temporary(docs.sparkSession, "index") as temp_dir:
        ngrams = temp_dir.store(benchmark_windows(benchmark, window_size))
        index = build_index(
            docs, temp_dir, ngrams.select(F.explode("terms").alias("term"))
        )
        matches = (
            search_phrases(index, ngrams, temp_dir, slop)
            .groupBy("segment", "ordinal")
            .agg(
                F.expr(
                    "collect_set(IF(distance = 0, struct(start, end), NULL)) AS places"
                ),
                F.expr(
                    "sort_array(collect_set(IF(distance = 0, query_id, NULL))) AS items"
                ),
                F.expr("sort_array(collect_set(query_id)) AS any_items"),
            )
        )
        matched_positions = "flatten(transform(coalesce(places, array()), place -> sequence(place.start, place.end - 1)))"
        span_starts = "filter(hit, (word, n) -> NOT get(hit, n - 1) <=> word - 1)"
        span_ends_inclusive = (
            "filter(hit, (word, n) -> NOT get(hit, n + 1) <=> word + 1)"
        )
        return scratch.store(
            indexed_documents(index)
            .join(matches, ["segment", "ordinal"], "left")
            .withColumn(
                "hit", F.expr(f"sort_array(array_distinct({matched_positions}))")
            )
            .selectExpr(
                "key",
                "key.doc_id",
                "bigint(n_words) AS n_words",
                "bigint(size(hit)) AS n_hit",
                f"zip_with({span_starts}, {span_ends_inclusive}, (a, b) -> named_struct('start', a, 'end', b + 1)) AS spans",
                "coalesce(items, array()) AS items",
                "coalesce(array_except(any_items, items), array()) AS near_items",
                "size(hit) > 0 AS contaminated",
            )
        )
