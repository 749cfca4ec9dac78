"""Test the generic operators against plain Python reference implementations."""

import math
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from hirescope.operators import daily, ordered
from hirescope.operators.cards import combine_single_rows
from hirescope.operators.checks import ConstraintError, filter_valid_rows, enforce_rules
from hirescope.operators.graph import find_connected_components, find_forest_roots
from hirescope.operators.lookups import skew_aware_join
from hirescope.operators.merge import with_merge_action
from hirescope.operators.percentiles import weighted_percentiles
from hirescope.operators.ranking import top_with_share
from hirescope.session import session_settings
from tests.builders import day, make_df, collect_sorted_rows


@pytest.fixture(params=["whole keys", "split keys"])
def either_way(request):
    if request.param == "split keys":
        request.getfixturevalue("as_if_large")


def test_only_keys_above_threshold_are_hot(spark, as_if_large):
    df = make_df(spark, "key string", [("a",)] * 6 + [("b",)] * 5)
    assert ordered.find_hot_keys(df, ["key"]).hashes.count() == 1
    assert ordered.find_hot_keys(df.filter("key = 'b'"), ["key"]).hashes is None


def test_ordered_scan(spark, either_way):
    rng = Random(1)
    keys = ["hot"] * 20 + [None] * 10 + [f"k{i}" for i in range(30)]
    data = [
        (rng.choice(keys), position, rng.choice([None, *range(5)]))
        for position in range(200)
    ]
    value = F.col("value")
    scanned_df = ordered.ordered_scan(
        make_df(spark, "key string, place int, value int", data),
        ["key"],
        ["place"],
        previous=ordered.lag_value(value),
        following=ordered.lead_value(value),
        greatest=ordered.prefix_max(value),
        least=ordered.prefix_min(value),
        sum=ordered.prefix_sum(value),
        rows=ordered.prefix_count(),
        total=ordered.total(value),
    )

    expected = []
    for key, position, _ in data:
        before = [v for k, p, v in data if k == key and p < position]
        after = [v for k, p, v in data if k == key and p > position]
        non_null_before = [v for v in before if v is not None]
        group_values = [v for k, _, v in data if k == key and v is not None]
        lag_lead = (before[-1] if before else None, after[0] if after else None)
        extremes = (
            max(non_null_before, default=None),
            min(non_null_before, default=None),
        )
        totals = (
            sum(non_null_before),
            len(before),
            sum(group_values) if group_values else None,
        )
        expected.append((position, *lag_lead, *extremes, *totals))
    assert collect_sorted_rows(scanned_df.drop("key", "value")) == expected


def test_weighted_percentiles_are_exact(spark, either_way):
    rng = Random(2)
    amounts = [Decimal(rng.randrange(10**14)) / 100 for _ in range(60)]
    data = [("many", amount, rng.randrange(4)) for amount in amounts]
    data += [("many", None, 9), ("one", Decimal(7), 1), ("none", None, 2)]
    data += [("two", Decimal("0.01"), 1), ("two", Decimal("0.02"), 1)]
    percents = {f"p{percent}": percent for percent in (0, 25, 50, 90, 100)}
    df = make_df(spark, "key string, amount decimal(14,2), copies int", data)
    result = collect_sorted_rows(
        weighted_percentiles(df, ["key"], "amount", "copies", percents)
    )

    def compute_percentile(values, percent):
        position = Fraction(percent, 100) * (len(values) - 1)
        lower, upper = (Fraction(values[f(position)]) for f in (math.floor, math.ceil))
        return lower + (upper - lower) * (position % 1)

    assert len(result) == 4
    for key, count, *actual in result:
        values = sorted(
            v for k, v, weight in data if k == key and v for _ in range(weight)
        )
        assert count == len(values)
        assert actual == [
            compute_percentile(values, p) if values else None for p in percents.values()
        ]


@pytest.fixture
def random_spans(spark):
    rng = Random(3)
    data = []
    for _ in range(40):
        start = rng.randrange(30)
        data.append(
            (rng.choice("ab"), rng.choice("xyz"), start, start + rng.randrange(4))
        )
    schema = "key string, member string, first_day date, last_day date"
    return data, make_df(
        spark, schema, [(k, m, day(start), day(end)) for k, m, start, end in data]
    )


@pytest.mark.parametrize("since", [0, 11])
def test_daily_levels_match_brute_force_counts(random_spans, since):
    data, spans_df = random_spans
    deltas_df = daily.spans_to_deltas(
        spans_df, ["key"], {"open": F.lit(1)}, {"started": F.lit(1)}
    )
    levels_df = daily.accumulate_daily_levels(
        deltas_df, ["key"], ["open"], ["started"], through=day(25), since=day(since)
    )
    open_counts = Counter(
        (n, key) for key, _, start, end in data for n in range(start, end + 1)
    )
    start_counts = Counter((start, key) for key, _, start, _ in data)
    expected = [
        (day(n), k, open_counts[n, k], start_counts[n, k])
        for n, k in open_counts
        if since <= n <= 25
    ]
    assert collect_sorted_rows(levels_df.filter("open > 0")) == sorted(expected)


def test_daily_distinct_counts_match_brute_force_counts(random_spans):
    data, spans_df = random_spans
    deltas_df = daily.distinct_count_deltas(spans_df, ["key"], "member", "members")
    levels_df = daily.accumulate_daily_levels(
        deltas_df, ["key"], ["members"], through=day(40)
    )
    members_by_group = defaultdict(set)
    for key, member, start, end in data:
        for day_number in range(start, end + 1):
            members_by_group[day(day_number), key].add(member)
    expected = sorted(
        (*group, len(members)) for group, members in members_by_group.items()
    )
    assert collect_sorted_rows(levels_df.filter("members > 0")) == expected


def test_calendar_gaps_are_filled_with_zero(spark):
    series_df = make_df(spark, "dt date, n int", [(day(1), 5), (day(4), 7)])
    filled = collect_sorted_rows(daily.fill_calendar(series_df, ["n"]))
    assert filled == [(day(1), 5), (day(2), 0), (day(3), 0), (day(4), 7)]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_aware_join_distributes_hot_keys_and_matches_plain_join(
    spark, as_if_large, how
):
    keys = ["hot"] * 1200 + [None] * 400 + ["unknown"] * 400 + ["rare", "missing"]
    df = make_df(spark, "id int, key string", list(enumerate(keys)))
    lookup_df = make_df(
        spark, "key string, value int", [("hot", 1), ("rare", 2), (None, 3), ("x", 4)]
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        actual = (
            skew_aware_join(df, lookup_df, "key", how)
            .select("*", F.spark_partition_id())
            .collect()
        )
    assert Counter(row[:-1] for row in actual) == Counter(
        df.join(lookup_df, "key", how).collect()
    )
    assert max(Counter(row[-1] for row in actual if row.key == "hot").values()) < 300


def test_skew_aware_join_distributes_duplicate_rows_across_partitions(
    spark, as_if_large
):
    duplicates_df = spark.range(1600, numPartitions=16).selectExpr("id div 1600 as key")
    lookup_df = make_df(spark, "key bigint, value int", [(0, 7), (1, 8)])
    with session_settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        joined_df = skew_aware_join(
            duplicates_df, lookup_df, "key", spread_by=F.spark_partition_id()
        )
        partition_counts = Counter(
            map(tuple, joined_df.select("value", F.spark_partition_id()).collect())
        )
    assert {value for value, _ in partition_counts} == {7}
    assert partition_counts.total() == 1600 and max(partition_counts.values()) <= 400


def test_forest_roots_of_long_chain_and_wide_star(spark, either_way):
    chain = [(node, node - 1) for node in range(1, 300)]
    star = [(node, 1000) for node in range(1001, 1200)]
    roots_df = find_forest_roots(make_df(spark, "node int, parent int", chain + star))
    expected = [(node, 0, node) for node, _ in chain] + [
        (node, 1000, 1) for node, _ in star
    ]
    assert collect_sorted_rows(roots_df) == expected


def test_connected_components_of_shuffled_chain_cycle_and_star(spark, either_way):
    nodes = Random(4).sample(range(1000), 160)
    chain = nodes[:100]
    cycle = nodes[100:120]
    leaves = nodes[120:]
    edges = [
        *pairwise(chain),
        *pairwise(cycle + cycle[:1]),
        *((2000, leaf) for leaf in leaves),
    ]
    edges += [(b, a) for a, b in edges[::3]] + [(3000, 3000)]
    components_df = find_connected_components(make_df(spark, "a int, b int", edges))
    components = (chain, cycle, [*leaves, 2000])
    expected = [
        (node, min(component))
        for component in components
        for node in component
        if node != min(component)
    ]
    assert collect_sorted_rows(components_df, "node", "group") == sorted(expected)


def test_merge_updates_only_when_incoming_row_is_strictly_newer(spark):
    schema = "key string, time int, note string"
    stored_df = make_df(
        spark,
        schema,
        [(key, 5, "stored") for key in ("older", "tied", "newer", "idle")],
    )
    incoming_rows = [("older", 4), ("tied", 5), ("newer", 6), ("unseen", 1)]
    incoming_df = make_df(spark, schema, [(*row, "incoming") for row in incoming_rows])
    actions_df = with_merge_action(
        incoming_df, stored_df, ["key"], ["time"], keep=["note"]
    )
    assert collect_sorted_rows(actions_df, "key", "merge_action", "note") == [
        ("newer", "updated", "stored"),
        ("older", "kept", "stored"),
        ("tied", "kept", "stored"),
        ("unseen", "inserted", "incoming"),
    ]


def test_top_with_share_breaks_ties_by_name_and_uses_grand_total(spark):
    df = make_df(spark, "name string, n int", [("b", 3), ("a", 1), ("a", 2), ("c", 2)])
    expected_share_pct = Decimal("37.50")
    top_rows = collect_sorted_rows(top_with_share(df, ["name"], ["n"], 2))
    assert top_rows == [
        (1, "a", 3, expected_share_pct),
        (2, "b", 3, expected_share_pct),
    ]
    zero_total_df = top_with_share(df.withColumn("n", F.lit(0)), ["name"], ["n"], 1)
    assert collect_sorted_rows(zero_total_df) == [(1, "a", 0, None)]


def test_combine_single_rows_returns_one_row_when_an_input_is_empty(spark):
    card_df = combine_single_rows(
        make_df(spark, "a int", [(1,)]), make_df(spark, "b string", [])
    )
    assert collect_sorted_rows(card_df) == [(1, None)]


def test_nulls_do_not_violate_constraints(spark):
    df = make_df(spark, "n int", [(1,), (-1,), (None,)])
    rules = {"positive": F.col("n") < 0}
    assert enforce_rules(filter_valid_rows(df, rules), rules).total_rows == 2
    with pytest.raises(ConstraintError, match=r"positive \(1 rows\)"):
        enforce_rules(df, rules)
