"""Compare generic operators with brute-force results on data with nulls, ties and skewed keys."""

import math
import random
import statistics
from collections import Counter, defaultdict
from itertools import accumulate, combinations
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, desc, lit

from marketmart.operators import graph
from marketmart.operators.graph import (
    to_bidirectional_arcs,
    connected_components,
    pagerank,
)
from marketmart.operators.itemsets import frequent_itemsets
from marketmart.operators.keys import (
    lookup_surrogate_key,
    add_row_numbers,
    add_surrogate_keys,
)
from marketmart.operators.kmeans import weighted_kmeans
from marketmart.operators.pairs import count_cooccurring_pairs
from marketmart.operators.quantiles import medians, nearest_rank, order_statistics
from marketmart.operators.ranking import first_per_group
from marketmart.operators.running import add_range_slices, sorted_running_sums
from marketmart.operators.sampling import stratified_sample
from tests.support import (
    assert_numbered_from_one,
    assert_same_rows,
    get_final_plan,
    collect_rows,
)

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def draw():
    return random.Random(3)


def group_rows(rows):
    groups = defaultdict(list)
    for group, value in rows:
        groups[group].append(value)
    return groups


def make_basket_items(spark, baskets):
    rows = [
        (f"b{n}", f"i{item}") for n, basket in enumerate(baskets) for item in basket
    ]
    return spark.createDataFrame(rows, "basket string, item string")


def count_subsets(baskets, size):
    sorted_baskets = (sorted(f"i{item}" for item in basket) for basket in baskets)
    return Counter(
        subset for basket in sorted_baskets for subset in combinations(basket, size)
    )


def test_running_sums_accumulate_across_range_slices(spark, draw):
    rows = [
        (draw.choice(["hot", "hot", None, f"g{n % 9}"]), n) for n in range(-200, 400)
    ]
    result_df = sorted_running_sums(
        spark.createDataFrame(rows, "grp string, n int"),
        {"s": col("n")},
        [desc("n")],
        ["grp"],
    )
    expected = [
        (group, n, running_sum, sum(values))
        for group, values in group_rows(rows).items()
        for n, running_sum in zip(values[::-1], accumulate(values[::-1]))
    ]
    assert_same_rows(
        collect_rows(result_df.select("grp", "n", "s", "s_total")), expected
    )


def test_skewed_group_is_split_into_balanced_range_slices(spark):
    df = spark.range(8000).withColumn("grp", lit("hot"))
    slice_sizes_df = (
        add_range_slices(df, ["grp", "id"], "slice").groupBy("slice").count()
    )
    assert max(row["count"] for row in slice_sizes_df.collect()) < 2000


def test_quantiles_are_exact(spark, draw):
    values = [None, 5, 5, 5, *range(-4, 40)]
    rows = [
        (draw.choice(["hot", "hot", None, "a"]), draw.choice(values))
        for _ in range(501)
    ]
    rows += [("single", 1), ("pair", 1), ("pair", 4), ("void", None)]
    df = spark.createDataFrame(rows, "grp string, v int")
    values_by_group = {
        g: sorted(vs)
        for g, vs in group_rows(row for row in rows if row[1] is not None).items()
    }
    percentiles = (1, 50, 99, 100)

    result_df = order_statistics(
        df, ["grp"], "v", {f"p{p}": nearest_rank(p) for p in percentiles}
    )
    assert_same_rows(
        collect_rows(result_df),
        [
            (
                group,
                len(vs),
                *(vs[math.ceil(p * len(vs) / 100) - 1] for p in percentiles),
            )
            for group, vs in values_by_group.items()
        ],
    )
    assert_same_rows(
        collect_rows(medians(df, ["grp"], "v")),
        [
            (group, len(vs), float(statistics.median(vs)))
            for group, vs in values_by_group.items()
        ],
    )


def test_surrogate_keys_do_not_depend_on_partitioning(spark):
    members_df = spark.range(9000).select(col("id").cast("string"))
    keys = dict(collect_rows(add_surrogate_keys(members_df, "id", "key")))
    assert_numbered_from_one(keys)
    repartitioned_df = members_df.repartition(13).sortWithinPartitions(desc("id"))
    assert dict(collect_rows(add_surrogate_keys(repartitioned_df, "id", "key"))) == keys


def test_duplicate_rows_get_unique_row_numbers_without_shuffle(spark):
    numbered_df = add_row_numbers(
        spark.range(0, 5000, numPartitions=7).select(lit("same")), "number"
    )
    assert_numbered_from_one(row["number"] for row in numbered_df.collect())
    assert "Exchange hashpartitioning" not in get_final_plan(numbered_df)


@pytest.mark.parametrize(
    ("required", "expected"),
    [(True, [("a", 7)]), (False, [("a", 7), ("b", None), (None, None)])],
)
def test_lookup_drops_unmatched_rows_only_if_required(spark, required, expected):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "code string")
    dimension_df = spark.createDataFrame([(7, "a")], "key int, code string")
    result_df = lookup_surrogate_key(
        df,
        col("code"),
        dimension_df,
        natural_key="code",
        surrogate_key="key",
        name="found",
        required=required,
    )
    assert_same_rows(collect_rows(result_df), expected)


def test_first_per_group_applies_group_limit_before_shuffle(spark):
    df = spark.range(1000).withColumn("grp", col("id") % 2)
    result_df = first_per_group(df, ["grp"], [desc("id")])
    assert sorted(collect_rows(result_df)) == [(998, 0), (999, 1)]
    assert "row_number(), 1, Partial" in get_final_plan(result_df)


def test_stratified_sample_has_exact_sizes_and_is_deterministic(spark):
    sizes = {"hot": 3001, None: 11, "ten": 10, "one": 1}
    rows = [
        (f"{stratum}{n}", stratum)
        for stratum, size in sizes.items()
        for n in range(size)
    ]
    df = spark.createDataFrame(rows, "id string, stratum string")
    sample = set(collect_rows(stratified_sample(df, "id", "stratum", 10, seed=1)))
    assert Counter(stratum for _, stratum in sample) == {
        "hot": 301,
        None: 2,
        "ten": 1,
        "one": 1,
    }
    assert (
        set(collect_rows(stratified_sample(df.repartition(3), "id", "stratum", 10, 1)))
        == sample
    )
    assert (
        len(
            set(collect_rows(stratified_sample(df, "id", "stratum", 10, seed=2)))
            & sample
        )
        < 70
    )


@pytest.mark.parametrize("ordinary_size", [1, 3, 8, 100])
def test_pair_counts_are_exact_for_any_basket_size(spark, draw, ordinary_size):
    sizes = [draw.choice([1, 2, 3, 4, 9]) for _ in range(60)] + [25, 25, 40]
    baskets = [draw.sample(range(50), size) for size in sizes]
    baskets.append(baskets[-2])
    expected = [(*pair, n) for pair, n in count_subsets(baskets, 2).items() if n >= 2]
    pairs_df = count_cooccurring_pairs(make_basket_items(spark, baskets), ordinary_size)
    assert_same_rows(collect_rows(pairs_df), expected)


def test_large_baskets_generate_pairs_only_for_shared_items(spark):
    """Enumerating all twenty billion pairs in these baskets would be infeasible."""

    def make_basket(name, start, end):
        return spark.range(start, end).select(lit(name), "id").toDF("basket", "item")

    items_df = (
        make_basket("a", 0, 150_000)
        .union(make_basket("b", 149_997, 300_000))
        .union(make_basket("c", 0, 2))
    )
    assert sorted(collect_rows(count_cooccurring_pairs(items_df))) == [
        (0, 1, 2),
        (149_997, 149_998, 2),
        (149_997, 149_999, 2),
        (149_998, 149_999, 2),
    ]


def test_frequent_itemsets(spark, draw):
    baskets = [draw.sample(range(14), draw.choice([1, 2, 3, 6])) for _ in range(150)]
    baskets += [list(range(5, 30))] * 3
    expected = [
        (list(itemset), n)
        for size in (1, 2, 3, 4)
        for itemset, n in count_subsets(baskets, size).items()
        if n >= 4
    ]
    assert_same_rows(
        collect_rows(frequent_itemsets(make_basket_items(spark, baskets), 4, 4)),
        expected,
    )


def test_connected_components_on_path_star_and_single_edge(spark):
    path_edges = [(n, n + 1) for n in range(1500)]
    star_edges = [(2000, leaf) for leaf in range(2001, 2400)]
    edges_df = spark.createDataFrame(
        [*path_edges, *star_edges, (3000, 3001)], "a int, b int"
    )
    labels = collect_rows(
        connected_components(to_bidirectional_arcs(edges_df, "a", "b"))
    )
    components = group_rows((component, node) for node, component in labels).values()
    assert sorted(map(sorted, components)) == [
        list(range(1501)),
        list(range(2000, 2400)),
        [3000, 3001],
    ]


def test_large_star_graph_contracts_within_three_iterations(spark, monkeypatch):
    neighbours_spy = Mock(wraps=graph._lowest_neighbours)
    monkeypatch.setattr(graph, "_lowest_neighbours", neighbours_spy)
    edges_df = spark.range(1, 20_000).selectExpr("0L AS hub", "id AS leaf")
    labels_df = connected_components(to_bidirectional_arcs(edges_df, "hub", "leaf"))
    assert collect_rows(labels_df.groupBy("component").count().drop("component")) == [
        (20_000,)
    ]
    assert neighbours_spy.call_count <= 3


def test_pagerank_is_unchanged_by_hub_sharding(spark, draw):
    edges = {(0, leaf): draw.randint(1, 9) for leaf in range(1, 40)} | {
        (1, 2): 4,
        (50, 51): 2,
    }
    weights = edges | {(b, a): weight for (a, b), weight in edges.items()}
    out_weights = {
        a: sum(ws)
        for a, ws in group_rows((a, w) for (a, _), w in weights.items()).items()
    }
    scores = dict.fromkeys(out_weights, 1 / len(out_weights))
    for _ in range(7):
        contribs = group_rows(
            (b, scores[a] * w / out_weights[a]) for (a, b), w in weights.items()
        )
        scores = {
            node: 0.15 / len(out_weights) + 0.85 * sum(contribs[node])
            for node in out_weights
        }

    edges_df = spark.createDataFrame(
        [(*edge, w) for edge, w in edges.items()], ["a", "b", "weight"]
    )
    ranks_df = pagerank(
        to_bidirectional_arcs(edges_df, "a", "b"), iterations=7, arcs_per_shard=4
    )
    assert dict(collect_rows(ranks_df.select("node", "score"))) == pytest.approx(
        scores, rel=1e-12
    )


def test_kmeans_applies_weights_and_preserves_empty_cluster_centroid(spark):
    points_df = spark.createDataFrame(
        [(0.0, 3), (4.0, 1), (100.0, 2)], "x double, w int"
    )
    centroids = weighted_kmeans(
        points_df, ["x"], "w", [(0.0,), (100.0,), (100.0,)], iterations=10
    )
    assert centroids == [(1.0,), (100.0,), (100.0,)]
