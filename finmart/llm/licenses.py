"""License notice detection with ordered signature rules, using built-in Spark SQL functions.

The scan is a single projection with no shuffle. Most documents contain no rule keywords and are only tokenized.
The rest are matched only against the regexes whose keywords they contain.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finmart.llm.columns import (
    bind,
    lowercase_words,
    text_or_empty,
    with_struct_fields,
    words,
)
from finmart.llm.license_rules import RULES, TOP_PRIORITY, Rule

_RULE_TABLE = "array<struct<order: int, label: string, priority: int, base: boolean, keywords: array<string>, regex: string>>"


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Match ``rules`` against the full ``text`` of each row and add the results as columns.

    A rule matches consecutive words, ignoring case and punctuation. A match is suppressed by an overlapping match
    of higher priority, or by an enclosing match of equal priority. For identical spans of equal priority, the
    earlier rule wins. The added columns are:

    * ``n_words``: the word count;
    * ``detections``: unsuppressed matches as (``start``, ``end``, ``label``, ``priority``), in 0-based word offsets;
    * ``base_places``: all base rule matches, including suppressed ones, with the same schema;
    * ``labels``: the sorted, distinct labels from both arrays;
    * ``score``: the highest matched priority as a fraction of ``TOP_PRIORITY``.

    Null or empty text has no words, no labels and a score of 0. Rows are scanned independently, regardless of id.
    """
    keywords = sorted({keyword for rule in rules for keyword in rule.keywords})

    def scan(terms: Column) -> Column:
        # Case-folding all letters is safe: it can only add false positives to the prefilter.
        keyword_hits = F.array_distinct(
            F.filter(terms, lambda term: term.isin(keywords))
        )
        matches = bind(
            keyword_hits,
            lambda hits: F.when(F.size(hits) > 0, _find_matches(hits, rules)).otherwise(
                F.array()
            ),
        )
        return bind(
            matches,
            lambda bound_matches: _summarize_matches(F.size(terms), bound_matches),
        )

    return with_struct_fields(docs, bind(lowercase_words(text_or_empty()), scan))


def _build_rule_table(rules: Sequence[Rule]) -> Column:
    records = [
        {
            "order": order,
            **rule._asdict(),
            "regex": f"(?<![^ ])(?:{rule.pattern})(?![^ ])",
        }
        for order, rule in enumerate(rules)
    ]
    return F.from_json(F.lit(json.dumps(records)), _RULE_TABLE)


def _find_matches(keywords: Column, rules: Sequence[Rule]) -> Column:
    """Return all matches of the rules that list any of ``keywords``, sorted by start offset."""
    candidate_rules = F.filter(
        _build_rule_table(rules),
        lambda rule: F.arrays_overlap(rule["keywords"], keywords),
    )

    def apply_rules(text: Column) -> Column:
        matching_rules = F.filter(
            candidate_rules, lambda rule: F.regexp_like(text, rule["regex"])
        )
        return F.sort_array(
            F.flatten(
                F.transform(matching_rules, lambda rule: _match_positions(text, rule))
            )
        )

    return bind(F.array_join(words(text_or_empty()), " "), apply_rules)


def _match_positions(text: Column, rule: Column) -> Column:
    """Find the word offsets of a rule's matches by marking them with angle brackets, which never occur in words."""

    def extract_spans(marked_words: Column) -> Column:
        starts = F.array_compact(
            F.transform(marked_words, lambda word, i: F.when(word.startswith("<"), i))
        )
        ends = F.array_compact(
            F.transform(marked_words, lambda word, i: F.when(word.endswith(">"), i + 1))
        )
        rule_fields = [
            rule[name].alias(name) for name in ("label", "priority", "order", "base")
        ]
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.struct(
                start.alias("start"), end.alias("end"), *rule_fields
            ),
        )

    return bind(
        F.split(F.regexp_replace(text, rule["regex"], "<$0>"), " "), extract_spans
    )


def _suppresses(other: Column, match: Column) -> Column:
    overlaps = (other["start"] < match["end"]) & (match["start"] < other["end"])
    contains = (other["start"] <= match["start"]) & (match["end"] <= other["end"])
    is_longer = other["end"] - other["start"] > match["end"] - match["start"]
    wins_tiebreak = (
        (other["priority"] == match["priority"])
        & contains
        & (is_longer | (other["order"] < match["order"]))
    )
    return (overlaps & (other["priority"] > match["priority"])) | wins_tiebreak


def _drop_suppressed(matches: Column) -> Column:
    """Drop suppressed matches, comparing only neighbours in sort order so the cost stays linear in the match count.

    The window is bounded because the starts of overlapping matches differ by less than the maximum match length,
    and each rule has at most one match starting at any word.
    """
    max_length = F.array_max(
        F.transform(matches, lambda match: match["end"] - match["start"])
    )

    def filter_matches(radius: Column) -> Column:
        def is_unsuppressed(match: Column, i: Column) -> Column:
            neighbour_indices = F.sequence(
                F.greatest(i - radius, F.lit(0)),
                F.least(i + radius, F.size(matches) - 1),
            )
            return ~F.exists(
                neighbour_indices, lambda j: _suppresses(matches[j], match)
            )

        return F.filter(matches, is_unsuppressed)

    return bind(max_length * F.size(F.array_distinct(matches["order"])), filter_matches)


def _summarize_matches(n_words: Column, matches: Column) -> Column:
    def drop_internal_fields(match_array: Column) -> Column:
        return F.transform(match_array, lambda match: match.dropFields("order", "base"))

    def build_summary(detections: Column) -> Column:
        base_matches = F.filter(matches, lambda match: match["base"])
        return F.struct(
            n_words.cast("long").alias("n_words"),
            drop_internal_fields(detections).alias("detections"),
            drop_internal_fields(base_matches).alias("base_places"),
            F.sort_array(
                F.array_union(detections["label"], base_matches["label"])
            ).alias("labels"),
            (
                F.coalesce(F.array_max(matches["priority"]), F.lit(0)) / TOP_PRIORITY
            ).alias("score"),
        )

    return bind(_drop_suppressed(matches), build_summary)
