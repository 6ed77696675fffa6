import random
import re

from hypothesis import find, settings
from hypothesis import strategies as st

from finmart.llm.license_rules import RULES, Rule
from finmart.llm.licenses import scan_licenses
from finmart.llm.queries import license_notices
from tests.llm.corpus import (
    make_documents,
    preserves_conflicting_columns,
    split_words,
    get_physical_plan,
    read_corpus_table,
    with_conflicting_columns,
)
from tests.support import to_multiset, export_dir

# Synthetic license notices mapped to their expected labels.
NOTICES = {
    "Licensed under CC BY-NC 4.0.": "cc-by cc-by-nc-4.0",
    "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International": "cc-by-nc-sa-4.0",
    "GNU General Public License, version 3.": "gpl gpl-3.0",
    "the GNU Lesser General Public License v2.1 or (at your option) any later version": "gpl lgpl-2.1-or-later",
    "Released under the MIT License.": "mit",
    "// SPDX-License-Identifier: Apache-2.0 WITH LLVM-exception": "apache-2.0-llvm",
    "Copyright (c) 2031 Nobody. ALL\nRIGHTS -- RESERVED": "copyright reserved",
    "Tous droits réservés": "reserved",
    "Der Hund geht mit, under a general licence; acc by, cc bye": "",
    "Kelvin, general publİc license": "",
}


def match_licenses_brute_force(text, rules=RULES):
    """Apply every rule to the text without prefiltering, then resolve overlapping matches pairwise."""
    normalized = " ".join(split_words(text))
    matches = [
        (
            normalized.count(" ", 0, m.start()),
            normalized.count(" ", 0, m.end()) + 1,
            rule.label,
            rule.priority,
            order,
        )
        for order, rule in enumerate(rules)
        for m in re.finditer(f"(?<![^ ])(?:{rule.pattern})(?![^ ])", normalized)
    ]

    def suppresses(other, match):
        if other[3] != match[3]:
            return other[3] > match[3] and other[0] < match[1] and match[0] < other[1]
        return (
            other[4] < match[4]
            if other[:2] == match[:2]
            else other[0] <= match[0] and match[1] <= other[1]
        )

    return sorted(
        match[:4]
        for match in matches
        if not any(suppresses(other, match) for other in matches)
    )


def test_labels_common_license_notices(spark):
    result_df = scan_licenses(make_documents(spark, list(enumerate(NOTICES))))
    assert {row.text: " ".join(row.labels) for row in result_df.collect()} == NOTICES
    assert "Python" not in get_physical_plan(result_df)


def test_generated_rule_examples_pass_prefilter_and_match_brute_force(spark):
    rng = random.Random(0)
    search_settings = settings(database=None, max_examples=3, phases=["generate"])
    examples = []
    for rule in RULES:
        samples = []
        strategy = st.from_regex(rule.pattern, fullmatch=True)
        find(
            st.tuples(strategy, st.integers()),
            lambda x: samples.append(x[0]) or len(samples) > 2,
            settings=search_settings,
        )
        assert all(
            set(example.split()) & set(rule.keywords) for example in samples
        ), rule
        examples += set(samples)
    texts = [*examples, *(" ".join(rng.choices(examples, k=8)) for _ in range(50))]
    for row in scan_licenses(make_documents(spark, list(enumerate(texts)))).collect():
        assert (
            [tuple(detection) for detection in row.detections]
            == match_licenses_brute_force(row.text)
            != []
        )


def test_resolves_overlaps_by_priority_containment_and_rule_order(spark):
    rules = [
        Rule("first", 50, ("b",), "a b"),
        Rule("same-words", 50, ("b",), "a b"),
        Rule("inside", 50, ("b",), "b"),
        Rule("overlapping", 50, ("c",), "b c"),
        Rule("long-but-weak", 10, ("d",), "c d e f", base=True),
    ]
    row = scan_licenses(make_documents(spark, [(1, "a b c d e f b")]), rules).first()
    assert [detection[:3] for detection in row.detections] == [
        (0, 2, "first"),
        (1, 3, "overlapping"),
        (6, 7, "inside"),
    ]
    assert (row.labels, row.score) == (
        ["first", "inside", "long-but-weak", "overlapping"],
        0.5,
    )


def test_scan_licenses_handles_edge_cases(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "cc by"),
        (3, "cc by"),
        (3, "cc by"),
        (4, "CC BY-SA 4.0, " * 20_000),
    ]
    actual = scan_licenses(
        with_conflicting_columns(make_documents(spark, rows)).selectExpr(
            "*", "1 AS labels"
        )
    ).collect()
    summary = [
        (row.doc_id, row.n_words, len(row.base_places), len(row.detections), row.score)
        for row in actual
    ]
    expected_short = [
        (1, 0, 0, 0, 0),
        (2, 0, 0, 0, 0),
        (None, 2, 1, 1, 0.3),
        (3, 2, 1, 1, 0.3),
        (3, 2, 1, 1, 0.3),
    ]
    assert to_multiset(summary) == to_multiset(
        [*expected_short, (4, 100_000, 20_000, 20_000, 0.8)]
    ) and preserves_conflicting_columns(actual)
    assert scan_licenses(make_documents(spark, [])).collect() == []


def test_query_reports_all_base_rule_match_positions(spark):
    phrases = {
        "cc by": "cc-by",
        "general public license": "gpl",
        "all rights reserved": "reserved",
    }
    expected = []
    for doc in read_corpus_table("documents"):
        terms = split_words(doc["text"])
        ngrams = (
            (offset, " ".join(terms[offset : offset + n]))
            for offset in range(len(terms))
            for n in (2, 3)
        )
        matches = {
            offset: phrases[ngram] for offset, ngram in ngrams if ngram in phrases
        }
        bounds = (min(matches, default=None), max(matches, default=None))
        labels = ",".join(sorted(set(matches.values())))
        expected.append((doc["doc_id"], len(terms), len(matches), *bounds, labels))
    actual = license_notices(spark, export_dir("sf0.01")).collect()
    assert to_multiset([row[:6] for row in actual]) == to_multiset(expected)
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        for row in actual
    )
