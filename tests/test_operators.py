import math
import random
import uuid
from collections import defaultdict
from datetime import date, datetime
from decimal import Decimal
from itertools import accumulate, combinations
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from orderlake.operators import gates
from orderlake.operators.calendar import (
    build_calendar,
    date_bounds,
    date_spine,
    fill_gaps,
)
from orderlake.operators.checkpoints import get_shared_dir
from orderlake.operators.cleaning import (
    coerce_dates,
    map_values_from_table,
    normalize_headers,
)
from orderlake.operators.components import connected_components
from orderlake.operators.joins import join_on, skew_aware_left_join
from orderlake.operators.lineage import Run, stamp_lineage
from orderlake.operators.quantiles import lower_median
from orderlake.operators.ranking import rank_descending, rank_rows
from orderlake.operators.similarity import (
    SHORT_TEXT_LENGTH,
    candidate_pairs,
    near_duplicates,
)
from orderlake.operators.versions import latest_per_key, drop_superseded
from tests.support import edit_distance, create_df, settings, collect_sorted_tuples


def test_normalizes_headers_and_rejects_collisions(spark):
    df = create_df(spark, [], "a int, b int")
    assert normalize_headers(df.toDF(" Unit Cost ", "P.O.  No")).columns == [
        "unit_cost",
        "p.o.__no",
    ]
    with pytest.raises(ValueError, match="unit_cost"):
        normalize_headers(df.toDF("Unit Cost", "unit_cost"))


def test_coerce_dates_casts_date_columns_to_timestamp(spark):
    dates_df = create_df(spark, [(date(2024, 1, 2),)], "day date")
    assert collect_sorted_tuples(coerce_dates(dates_df, ["day"])) == [
        (datetime(2024, 1, 2),)
    ]


@pytest.mark.parametrize(
    ("limit", "strategy"), [(10_000, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_mapping_table_is_broadcast_only_within_size_limit(
    spark, capsys, limit, strategy
):
    schema = "field_name string, variant_text string, canonical_text string"
    mapping_df = create_df(spark, [("mode", "Truck", "Road")], schema)
    result_df = map_values_from_table(
        create_df(spark, [("Truck",), ("Air",), (None,)], "mode string"),
        mapping_df,
        limit,
    )
    result_df.explain()
    assert strategy in capsys.readouterr().out
    assert collect_sorted_tuples(result_df) == [("Air",), ("Road",), (None,)]


def test_lineage_is_constant_per_run_or_per_load(spark):
    df = create_df(spark, [(1,), (1,), (2,)], "load long")
    run = Run("batch", datetime(2024, 3, 10, 2, 30))
    assert set(collect_sorted_tuples(stamp_lineage(df, run).drop("load"))) == {
        ("batch", run.processed_at)
    }
    per_load_ids = collect_sorted_tuples(
        stamp_lineage(df, run, per="load"), "etl_batch_id"
    )
    assert per_load_ids == collect_sorted_tuples(
        stamp_lineage(df.repartition(3), run, per="load"), "etl_batch_id"
    )
    assert [uuid.UUID(batch_id).version for (batch_id,) in set(per_load_ids)] == [4, 4]


def test_require_columns_reports_all_missing_columns(spark):
    with pytest.raises(gates.QualityGateError, match="lacks the columns b, c"):
        gates.require_columns(create_df(spark, [], "a int"), ["a", "b", "c"])


def test_require_not_null_reports_first_column_with_nulls(spark):
    df = create_df(spark, [(1, 1, None), (1, None, None)], "a int, b int, c int")
    gates.require_not_null(df, ["a"])
    with pytest.raises(gates.QualityGateError, match="^b is null on 1 row"):
        gates.require_not_null(df, ["a", "b", "c"])


def test_require_unique_allows_at_most_one_null_key(spark):
    gates.require_unique(create_df(spark, [("a",), (None,)], "id string"), "id")
    with pytest.raises(gates.QualityGateError, match="id is not unique"):
        gates.require_unique(create_df(spark, [(None,), (None,)], "id string"), "id")


def test_grain_report_counts_duplicate_null_keys(spark):
    ids_df = create_df(spark, [("A",), ("A",), (None,), (None,)], "id string")
    assert collect_sorted_tuples(gates.grain_report(ids_df, "id")) == [(4, 1, 2)]


def test_calendar_uses_calendar_year_with_iso_week(spark):
    timestamps_df = create_df(
        spark, [(None, datetime(2021, 1, 1, 23))], "a timestamp_ntz, b timestamp_ntz"
    )
    calendar_df = build_calendar(date_spine(date_bounds(timestamps_df, ["a", "b"])))
    assert collect_sorted_tuples(calendar_df) == [
        (20210101, date(2021, 1, 1), 2021, "Q1", 1, "January", 53, 1, "Friday")
    ]
    assert collect_sorted_tuples(date_spine(date_bounds(timestamps_df, ["a"]))) == []


def test_gaps_are_filled_for_every_group(spark):
    series_df = create_df(
        spark,
        [("a", 1, 5), ("a", 3, 7), (None, None, None)],
        "name string, step int, amount long",
    )
    expected = [
        ("a", 1, 5),
        ("a", 2, 0),
        ("a", 3, 7),
        (None, 1, 0),
        (None, 2, 0),
        (None, 3, 0),
    ]
    assert collect_sorted_tuples(fill_gaps(series_df, ["name"], "step")) == expected


def test_keeps_latest_version_per_key_and_drops_superseded_rows(spark):
    schema = "id string, at int, note string"
    incoming_df = create_df(
        spark, [("a", None, "x"), ("a", 2, None), ("b", 1, "y"), ("c", 1, "z")], schema
    )
    existing_df = create_df(
        spark, [("a", 2, ""), ("a", 1, ""), ("b", None, "")], schema
    )
    assert collect_sorted_tuples(
        latest_per_key(incoming_df, ["id"], ["at"], ["note"])
    ) == [("a", 2, None), ("b", 1, "y"), ("c", 1, "z")]
    assert collect_sorted_tuples(
        drop_superseded(incoming_df, existing_df, ["id"], ["at"]), "id"
    ) == [("b",), ("c",)]
    assert collect_sorted_tuples(
        drop_superseded(incoming_df, existing_df, ["id"], ["at"], keep_ties=True), "id"
    ) == [("a",), ("b",), ("c",)]


def test_ranking_and_running_totals_span_many_partitions(spark):
    rng = random.Random(1)
    rows = [
        (row_id, Decimal(rng.randrange(50) * 10**24 + 1).scaleb(-4))
        for row_id in range(3000)
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        amounts_df = create_df(spark, rows, "id int, amount decimal(38,4)")
        ranked_df = rank_rows(amounts_df, [F.desc("amount"), F.asc("id")], "amount")
        result = collect_sorted_tuples(
            ranked_df, "ranking", "id", "running_total", "grand_total"
        )
    rows.sort(key=lambda row: (-row[1], row[0]))
    running_totals = [
        Decimal(f"{unscaled}E-4")
        for unscaled in accumulate(int(amount.scaleb(4)) for _, amount in rows)
    ]
    assert result == [
        (i + 1, rows[i][0], running_totals[i], running_totals[-1])
        for i in range(len(rows))
    ]


def test_ranking_sorts_nulls_last_and_supports_top_n(spark):
    df = create_df(
        spark, [(None, 5), ("b", 5), ("a", None), ("c", 9)], "name string, score int"
    )
    ranked_df = rank_descending(df, F.col("score"), "name")
    assert collect_sorted_tuples(ranked_df, "ranking", "name") == [
        (1, "c"),
        (2, "b"),
        (3, None),
        (4, "a"),
    ]
    assert collect_sorted_tuples(
        rank_descending(df, F.col("score"), "name", top=2), "ranking", "name"
    ) == [(1, "c"), (2, "b")]


def test_lower_median_within_and_across_buckets(spark):
    rng = random.Random(2)
    base_values = [1, 10**6, 10**6, 10**17]
    groups = {
        size: [
            Decimal(rng.choice(base_values) + rng.randrange(900)).scaleb(-4)
            for _ in range(size)
        ]
        for size in range(1, 60)
    }
    df = create_df(
        spark,
        [(size, price) for size in groups for price in groups[size]],
        "id int, price decimal(18,4)",
    )
    expected = [
        (size, size, sorted(prices)[math.ceil(size / 2) - 1])
        for size, prices in groups.items()
    ]
    assert collect_sorted_tuples(lower_median(df, ["id"], "price")) == expected


@pytest.mark.parametrize("hot_key", [7, -1, None])
def test_skew_aware_join_balances_partitions_for_matched_and_unmatched_hot_keys(
    spark, hot_key
):
    skewed_key = F.when(F.col("id") % 2 == 0, F.lit(hot_key)).otherwise(F.col("id"))
    skewed_df = spark.range(24_000, numPartitions=8).withColumn("key", skewed_key)
    lookup_df = create_df(
        spark,
        [(None, 0), *[(key, -key) for key in range(1, 20_000, 3)]],
        "key int, value long",
    )
    with settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        joined_df = skew_aware_left_join(skewed_df, lookup_df, ["key"])
        assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
            join_on(skewed_df, lookup_df, ["key"], "left")
        )
        assert (
            max(
                count
                for _, count in collect_sorted_tuples(
                    joined_df.groupBy(F.spark_partition_id()).count()
                )
            )
            <= 3_000
        )
        assert (
            collect_sorted_tuples(
                skew_aware_left_join(skewed_df.limit(0), lookup_df, ["key"])
            )
            == []
        )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(4)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *[(1500, leaf) for leaf in range(1000, 2000)],
        (5000, 5000),
        (5001, None),
    ]
    edges += [
        (rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(250)
    ]
    component_by_node = defaultdict(set)
    for src, dst in edges[:-251] + edges[-250:]:
        merged = component_by_node[src] | component_by_node[dst] | {src, dst}
        component_by_node.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    )
    assert (
        collect_sorted_tuples(
            connected_components(create_df(spark, edges, "a int, b int"), "a", "b")
        )
        == expected
    )


@pytest.mark.parametrize("length", [2, 12, SHORT_TEXT_LENGTH, 150])
def test_near_duplicates_match_brute_force(spark, length):
    rng = random.Random(length)
    texts = {"".join(rng.choices("ab é👍", k=length))}
    while len(texts) < 90:
        text = rng.choice(sorted(texts))
        edit_pos = rng.choice(
            [0, len(text), rng.randrange(len(text) + 1), rng.randrange(len(text) + 1)]
        )
        texts.add(
            text[:edit_pos]
            + rng.choice(["", "a", "z", "👍"])
            + text[edit_pos + rng.randrange(2) :]
        )
    distances = [
        (left, right, edit_distance(left, right))
        for left, right in combinations(sorted(texts), 2)
    ]
    pairs_df = near_duplicates(
        create_df(spark, [(text,) for text in texts], "name string"), "name"
    )
    result = collect_sorted_tuples(
        pairs_df.select(
            F.col("a.name").alias("one"),
            F.col("b.name").alias("other"),
            "edit_distance",
        )
    )
    assert result == [pair for pair in distances if pair[2] <= 2]


def test_candidate_pairs_stay_bounded_for_long_names_with_common_suffix(spark):
    rng = random.Random(1)
    suffix = " manufacturing and trading company of the northern provinces, private limited by shares"
    prefixes = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=8)) for _ in range(300)
    ]
    names = [
        prefix + suffix
        for prefix in (*prefixes, prefixes[0][1:], f"x{prefixes[1][1:7]}y")
    ] + [prefixes[2] + suffix[:-2]]
    texts_df = create_df(spark, list(enumerate(names)), "id long, text string")
    assert {(0, 300), (1, 301), (2, 302)} <= set(
        pairs := collect_sorted_tuples(candidate_pairs(texts_df))
    )
    assert len(pairs) < len(names)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_get_shared_dir_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
