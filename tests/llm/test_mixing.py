import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from finmart.llm.mixing import Recipe, mix_documents, plan_mix, source_targets
from finmart.llm.prefix_sums import with_prefix_sums
from finmart.llm.queries import source_mix
from finmart.operators.skew import DEFAULT_LIMITS, SkewLimits
from tests.llm.corpus import (
    preserves_conflicting_columns,
    get_physical_plan,
    generate_text,
    read_corpus_table,
    with_conflicting_columns,
)
from tests.support import to_multiset, export_dir, make_df

SCHEMA = "doc_id long, text string, source string"


def size(text):
    return len((text or "").encode().split())


def compute_capped_targets(sizes):
    """Compute targets for weights 1, 2, 3, capping each source at 3x its size and redistributing the excess."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: i % 3 + 1 for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped_sources = [
            source
            for source, weight in weights.items()
            if scale * weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: scale * weight for source, weight in weights.items()
            }
        targets |= {source: 3 * sizes[source] for source in capped_sources}
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_sources
        }


def assert_plan_is_exact(plan, rows):
    sizes, sampled_words = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += size(text)
    targets = compute_capped_targets(sizes)
    assert to_multiset([(row.doc_id, row.size) for row in plan]) == to_multiset(
        [(doc_id, size(text)) for doc_id, text, _ in rows]
    )
    for row in plan:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        epochs = round(row.target) // max(row.source_size, 1)
        assert epochs * row.size <= row.taken <= min(epochs + 1, 3) * row.size
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )
    assert (
        max(
            Counter(
                row.source for row in plan if row.size and row.taken % row.size
            ).values()
        )
        == 1
    )


def test_mix_matches_plan_on_edge_cases_after_repartitioning(spark, scratch):
    sources = ["hot"] * 12 + ["Zed", "été", "mid", "mid", "mid", None]
    rows = [
        (doc_id, generate_text(doc_id, 5 + doc_id % 40), sources[doc_id % 18])
        for doc_id in range(300)
    ]
    rows += [
        rows[0],
        (None, " no id\x0bhere ", "tiny"),
        (301, None, "hot"),
        (302, "", "empty"),
    ]
    rows.append((303, "x " * 9000, "hot"))
    docs_df = with_conflicting_columns(make_df(spark, SCHEMA, rows))
    recipe = Recipe((1, 2, 3))
    plan_df = plan_mix(docs_df, recipe, scratch)
    plan = plan_df.collect()
    assert_plan_is_exact(plan, rows)

    mix_df = mix_documents(docs_df.repartition(7), recipe, scratch)
    mix_rows = mix_df.collect()
    text_by_id = {doc_id: text for doc_id, text, _ in rows}
    assert all(
        row.n_words == size(row.text) and text_by_id[row.doc_id].startswith(row.text)
        for row in mix_rows
    )
    assert sum(
        (Counter({row.doc_id: row.n_words}) for row in mix_rows), Counter()
    ) == sum((Counter({row.doc_id: row.taken}) for row in plan), Counter())
    assert {row.epoch for row in mix_rows} == {
        0,
        1,
        2,
    } and preserves_conflicting_columns(mix_rows)
    assert "Python" not in get_physical_plan(plan_df) + get_physical_plan(mix_df)


@pytest.mark.parametrize(
    "recipe, targets",
    [
        (Recipe({"a": 1, None: 3}, share=0.5), {"a": 125, "b": 0, None: 30}),
        (
            Recipe({"a": 1, "b": 1, None: 1}, share=9, max_epochs=2),
            {"a": 200, "b": 400, None: 20},
        ),
        (Recipe({None: 0}), {"a": 0, "b": 0, None: 0}),
    ],
)
def test_source_targets_with_named_weights_and_infeasible_budgets(
    spark, scratch, recipe, targets
):
    sources_df = make_df(
        spark, "source string, source_size long", [("a", 100), ("b", 200), (None, 10)]
    )
    assert {
        row.source: row.target
        for row in source_targets(sources_df, recipe, scratch).collect()
    } == targets


def test_assigns_weights_in_source_order_across_partitions(spark, scratch):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    sizes = {
        f"{'aZé'[n % 3]}{n}": 100_000 // (1 + n * 7 % 2000) for n in range(2000)
    } | {None: 50, "empty": 0}
    sources_df = make_df(session, "source string, source_size long", [*sizes.items()])
    targets = source_targets(sources_df, Recipe((1, 2, 3)), scratch).collect()
    assert {row.source: row.target for row in targets} == pytest.approx(
        compute_capped_targets(sizes)
    )


def test_prefix_sum_window_is_partitioned_by_block(spark, scratch):
    rows = [(["hot", "hot", None][n % 3], n, n % 7) for n in range(300)]
    df = make_df(spark, "g string, n int, v int", rows)
    result_df = with_prefix_sums(
        df, df["v"], scratch, group=df["g"], block=F.expr("n DIV 16"), order=df["n"]
    )
    assert to_multiset(result_df) == to_multiset(
        [(g, n, v, sum(w for h, m, w in rows if h == g and m < n)) for g, n, v in rows]
    )
    assert (
        re.findall(r"windowspecdefinition\((\w+)#", get_physical_plan(result_df))[0]
        == "block"
    )


@pytest.mark.parametrize(
    "limits", [DEFAULT_LIMITS, SkewLimits(rows_per_part=3, broadcast_rows=0)]
)
@pytest.mark.parametrize(
    "share, whole, cut", [(1.55, 15, ["a b"]), (0.5, 5, []), (2, 20, [])]
)
def test_budget_cutoff_within_duplicate_rows(spark, scratch, limits, share, whole, cut):
    docs_df = make_df(
        spark, SCHEMA, [(1, "a b c d", None)] * 10 + [(2, "", None)]
    ).repartition(3)
    mix_df = mix_documents(docs_df, Recipe([1], share=share), scratch, limits)
    assert sorted(row.text for row in mix_df.collect()) == cut + ["a b c d"] * whole


def test_shuffles_only_texts_at_budget_cutoffs(spark, scratch):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    mix_df = mix_documents(
        make_df(session, SCHEMA, [(n, "a b", "xy"[n % 2]) for n in range(20)]),
        Recipe([1]),
        scratch,
    )
    unshuffled_plan, shuffled_plan = get_physical_plan(mix_df).split(
        "Exchange hashpartitioning", 1
    )
    assert "LocalTableScan" in unshuffled_plan and "LocalTableScan" not in shuffled_plan
    materialized_df = session.read.schema("row struct<text: string>").parquet(
        *mix_df.inputFiles()
    )
    assert materialized_df.filter("row IS NOT NULL").count() == 2


def test_truncates_long_text_to_budget(spark, scratch):
    docs_df = make_df(spark, SCHEMA, [(1, "word " * 400_000, "a")])
    (row,) = mix_documents(docs_df, Recipe([1], share=0.75), scratch).collect()
    assert row.text == " ".join(["word"] * 300_000)


def test_empty_table_and_invalid_recipes(spark, scratch):
    assert (
        mix_documents(make_df(spark, SCHEMA, []), Recipe([1]), scratch).collect() == []
    )
    for weights in ([], [-1]):
        with pytest.raises(ValueError):
            Recipe(weights)


def test_query_meets_every_target(spark):
    rows = [
        (doc["doc_id"], doc["text"], doc["source"])
        for doc in read_corpus_table("documents")
    ]
    assert_plan_is_exact(source_mix(spark, export_dir("sf0.01")).collect(), rows)
