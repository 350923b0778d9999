"""Tests comparing the generic operators with brute-force results on adversarial inputs."""

import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate, combinations, pairwise
from statistics import median_low

import pytest

from duebook.operators.budget import select_within_budget
from duebook.operators.components import linked_components
from duebook.operators.edit_distance import find_edit_distance_pairs
from duebook.operators.grouping import SkewAwareGrouping, join_lookup, join_many_to_many
from duebook.operators.hierarchy import find_roots
from duebook.operators.ordered import OrderedGroups, sort_evenly, with_cumulative_sum
from duebook.operators.predecessor import with_predecessor
from duebook.operators.trigram_similarity import find_similar_pairs
from duebook.schema import MONEY_TYPE
from duebook.sizing import is_small, row_spreader
from duebook.sources.scratch import materialize
from tests.builders import create_df, values
from tests.comparison import assert_same_rows


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.fixture
def skewed(spark, rng):
    """Return 600 rows ordered by ``turn`` and a DataFrame of the same rows in random order.

    The ``hot`` key and the null key each account for about a third of the rows.
    """
    keys = [rng.choice(["hot", None, f"k{rng.randrange(60)}"]) for _ in range(600)]
    rows = [
        (key, turn, rng.choice([None, None, turn % 9])) for turn, key in enumerate(keys)
    ]
    schema = {"key": "string", "turn": "int", "value": "int"}
    return rows, create_df(spark, schema, rng.sample(rows, len(rows)))


def largest_share_of_a_task(rows):
    sizes = Counter(
        row.task for row in rows.selectExpr("*", "spark_partition_id() task").collect()
    )
    return max(sizes.values()) / sizes.total()


def test_only_frequent_keys_are_hot(skewed, as_if_large):
    rows, df = skewed
    grouping = SkewAwareGrouping.measure(df, "key")
    assert set(values(df.where(grouping.is_hot), "key")) == {"hot", None}
    assert grouping.hot_rows == sum(key in ("hot", None) for key, _, _ in rows)


def test_small_inputs_have_no_hot_keys(skewed):
    assert not SkewAwareGrouping.measure(skewed[1], "key").hot


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, as_if_large, how):
    labels = [("hot", 1), ("hot", 2), ("k1", 3), (None, 4), ("absent", 5)]
    df = skewed[1]
    lookup = create_df(spark, {"key": "string", "label": "int"}, labels)
    expected = df.join(lookup, "key", how).collect()
    assert_same_rows(join_lookup(df, lookup, ["key"], how).collect(), expected)


def test_salt_count_scales_with_key_frequency(spark, as_if_large):
    key_expr = "IF(id < 1200, -1, IF(id < 1500, -2, id)) AS key"
    df = materialize(spark.range(2000).selectExpr(key_expr))
    lookup = spark.range(-2, 2000).toDF("key")
    grouping = SkewAwareGrouping.measure(df, "key")
    assert sorted(grouping.hot.values()) == [1.2, 4.8]
    assert_same_rows(grouping.join(df, lookup).collect(), df.collect())


def test_window_functions(skewed, at_either_size):
    rows, df = skewed
    result = (
        OrderedGroups.of(df, SkewAwareGrouping.measure(df, "key"), "turn")
        .with_previous(previous="value")
        .with_next(following="value")
        .with_running_sums(so_far="value")
        .with_running_minimums(least="value")
        .with_group_sums(overall="value")
        .reordered("value")
        .with_lower_median("median", weight="int(value IS NOT NULL)")
    )

    def expected_row(key, turn, value):
        group = {t: v for k, t, v in rows if k == key and v is not None}
        prefix = [v for t, v in group.items() if t <= turn]
        ordered = sorted(group.values())
        previous = next((v for t, v in reversed(group.items()) if t < turn), None)
        following = next((v for t, v in group.items() if t > turn), None)
        running = (sum(prefix), min(prefix)) if prefix else (None, None)
        group_sum, median = (
            (sum(ordered), median_low(ordered)) if group else (None, None)
        )
        return (
            key,
            turn,
            value,
            previous,
            following,
            *running,
            group_sum,
            len(group),
            median,
        )

    assert_same_rows(result.rows.collect(), [expected_row(*row) for row in rows])


def test_ties_share_a_cumulative_sum(skewed, at_either_size):
    rows, df = skewed

    def expected_sum(key, bound):
        in_frame = [
            t
            for k, t, v in rows
            if k == key and (bound is None or v in range(bound + 1))
        ]
        return sum(in_frame)

    result = with_cumulative_sum(
        df, SkewAwareGrouping.measure(df, "key"), order="value", value="turn"
    )
    expected = [
        (k, t, v, expected_sum(k, v), expected_sum(k, None)) for k, t, v in rows
    ]
    assert_same_rows(result.collect(), expected)


@pytest.mark.parametrize("run_length", [1, 4, 1000])
def test_predecessors_across_partition_boundaries_and_ties(
    skewed, as_if_large, run_length
):
    rows, df = skewed
    df = df.selectExpr("*", f"turn div {run_length} AS run")
    result = with_predecessor(df, "key", ["run"], ["turn"], "struct(turn)")
    expected = [
        (turn, max((t for k, t, _ in rows if k == key and t < turn), default=None))
        for key, turn, _ in rows
    ]
    assert_same_rows(values(result, "turn", "_before.turn"), expected)


def test_hot_key_is_split_across_partitions(spark, as_if_large):
    single_key_df = spark.range(4000, numPartitions=16).selectExpr(
        "id", "int(id < 0) AS key"
    )
    duplicates_df = single_key_df.selectExpr("key", "key AS id")
    grouping = SkewAwareGrouping.measure(single_key_df, "key")
    results = [
        OrderedGroups.of(duplicates_df, grouping, "id")
        .with_running_sums(turn="1")
        .rows,
        with_predecessor(single_key_df, "key", ["id"], [], "struct(id)"),
        with_predecessor(duplicates_df, "key", ["id"], [], "struct(id)"),
        with_cumulative_sum(duplicates_df, grouping, order="id", value="1"),
        grouping.with_aggregates(single_key_df, size="count(*)"),
    ]
    assert max(map(largest_share_of_a_task, results)) < 0.45


def test_duplicates_in_single_file_are_split_across_partitions(spark, as_if_large):
    duplicates_df = materialize(
        spark.range(4000, numPartitions=1).selectExpr("7 AS key", "1 AS id")
    )
    grouping = SkewAwareGrouping.measure(duplicates_df, "key")
    results = [
        OrderedGroups.of(duplicates_df, grouping, "id")
        .with_running_sums(turn="1")
        .rows,
        grouping.with_aggregates(duplicates_df, size="count(*)"),
        sort_evenly(duplicates_df, "id"),
    ]
    assert max(map(largest_share_of_a_task, results)) < 0.45


def test_hot_key_is_detected_in_highly_compressed_input(spark):
    df = materialize(spark.range(600_000).selectExpr("IF(id < 9, id, -1) AS vendor"))
    assert not is_small(df) and len(SkewAwareGrouping.measure(df, "vendor").hot) == 1
    assert is_small(materialize(spark.range(9)))


def test_many_to_many_join_handles_skew_on_either_side(spark, as_if_large):
    left = materialize(
        spark.range(402).selectExpr("IF(id < 400, 'L', 'R') AS key", "id AS a")
    )
    right = materialize(
        spark.range(402).selectExpr("IF(id < 400, 'R', 'L') AS key", "id AS b")
    )
    pairs = values(
        join_many_to_many(left, right, ["key"]).selectExpr("*", "spark_partition_id()")
    )
    assert len({pair[:3] for pair in pairs}) == len(pairs) == 1600
    assert (
        max(Counter((key, partition_id) for key, _, _, partition_id in pairs).values())
        < 400
    )


def test_row_spreader_uses_row_ids_only_when_order_is_deterministic(spark, as_if_large):
    df = materialize(spark.range(100))
    nondeterministic_dfs = [df.repartition(2), df.distinct(), df.union(df.rdd.toDF())]
    assert row_spreader(df.where("id > 5")) == "monotonically_increasing_id()"
    assert set(map(row_spreader, nondeterministic_dfs)) == {"spark_partition_id()"}


def test_budget_selection_matches_sequential_greedy_algorithm(
    spark, rng, at_either_size
):
    costs = {
        "random": [rng.randint(1, 2 ** rng.randint(1, 9)) for _ in range(150)],
        None: [cost for step in range(40) for cost in (1, 100 - step)],
        "exact": [60, 41, 40, 1],
    }
    budgets = {"random": 1500, None: 100, "exact": 100}
    items, expected = [], []
    for key, remaining in budgets.items():
        for turn, cost in enumerate(costs[key]):
            items.append((key, turn, cost, budgets[key]))
            fits = cost <= remaining
            remaining -= cost * fits
            expected.append((*items[-1], fits, remaining))
    df = create_df(
        spark,
        {"key": "string", "turn": "int", "cost": MONEY_TYPE, "budget": MONEY_TYPE},
        items,
    )
    result = select_within_budget(df, SkewAwareGrouping.measure(df, "key"), ["turn"])
    assert_same_rows(values(result), expected)


def test_connected_components_on_chain_ring_and_star_graphs(spark, rng, at_either_size):
    chain = range(60)
    ring = rng.sample(range(100, 130), 30)
    star = range(200, 300)
    memberships = [(node, f"{pair}") for pair in pairwise(chain) for node in pair]
    memberships += [
        (node, f"{pair}") for pair in pairwise(ring + ring[:1]) for node in pair
    ]
    memberships += [(node, "star") for node in star] + [(900, "alone"), (900, "alone")]
    result = linked_components(
        create_df(spark, {"node": "int", "link": "string"}, memberships)
    )
    expected = [
        (node, min(nodes), len(nodes))
        for nodes in (chain, ring, star)
        for node in nodes
    ]
    assert_same_rows(result.collect(), expected)


def test_find_roots_handles_deep_chains_cycles_and_missing_parents(
    spark, rng, at_either_size
):
    parents = {node: node + 1 for node in range(70)} | {70: 62}
    parents |= {node: rng.choice([None, *range(100, 205)]) for node in range(100, 200)}
    parents |= {300: 300} | dict.fromkeys(range(301, 400), 3)

    def expected_row(node):
        path = [node]
        while (parent := parents[path[-1]]) in parents and parent not in path:
            path.append(parent)
        root = min(path[path.index(parent) :]) if parent in path else path[-1]
        return node, root, path.index(root)

    result = find_roots(
        create_df(spark, {"node": "int", "parent": "int"}, parents.items())
    )
    assert_same_rows(result.collect(), map(expected_row, parents))


def apply_random_edits(rng, text, num_edits):
    for _ in range(num_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos] + rng.choice(["", *"ABC123"]) + text[pos + rng.randint(0, 1) :]
        )
    return text


def random_text(rng, length):
    return "".join(rng.choices("ABCDEFGH123", k=length))


def test_edit_distance_pairs_match_brute_force_across_block_sizes(
    spark, rng, at_either_size
):
    rows = []
    for size in (12, 120, 900, 2100):
        lengths = [1, 2, 3, 5, 12, 13, 14, 40, 300]
        originals = [random_text(rng, rng.choice(lengths)) for _ in range(size // 6)]
        texts = [
            apply_random_edits(rng, rng.choice(originals), rng.randint(0, 3))
            for _ in range(size)
        ]
        rows += [
            (size, size * 10 + rng.randrange(size), text or None) for text in texts
        ]
    df = create_df(spark, {"block": "int", "id": "int", "text": "string"}, rows)
    all_pairs = spark.sql(
        "SELECT a.id, b.id, min(nullif(levenshtein(a.text, b.text, 2), -1)) AS distance"
        " FROM {rows} a JOIN {rows} b ON a.block = b.block AND a.id < b.id GROUP BY ALL",
        rows=df,
    )
    expected = all_pairs.where("distance IS NOT NULL").collect()
    assert_same_rows(find_edit_distance_pairs(df, ["block"]).collect(), expected)


@pytest.mark.parametrize("threshold", [Fraction(7, 10), Fraction(1, 3)])
def test_trigram_similarity_matches_brute_force_across_name_lengths(
    spark, rng, threshold
):
    names = set()
    for length in (3, 4, 5, 6, 9, 20, 38, 42, 46, 57, 120):
        original = random_text(rng, length)
        names |= set(
            accumulate(
                range(12),
                lambda name, _: apply_random_edits(rng, name, 1),
                initial=original,
            )
        )
    names = sorted(
        name for name in names | {"AAA", "AAAA", "ABAB", "BABA"} if len(name) >= 3
    )
    trigrams = {name: {name[i : i + 3] for i in range(len(name) - 2)} for name in names}
    similarities = {
        (a, b): Fraction(len(trigrams[a] & trigrams[b]), len(trigrams[a] | trigrams[b]))
        for a, b in combinations(names, 2)
    }
    actual = find_similar_pairs(
        create_df(spark, {"name": "string"}, zip(names)), threshold
    ).collect()
    assert_same_rows(
        [(*sorted(row[:2]), row.similarity) for row in actual],
        [
            (*pair, float(value))
            for pair, value in similarities.items()
            if value >= threshold
        ],
    )
