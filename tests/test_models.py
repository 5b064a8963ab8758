"""Tests for model accuracy on held-out data, data leakage and output completeness."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import islice, permutations

import numpy as np
import pandas as pd
import pytest

from marketmart.models import (
    demand,
    freight,
    queries,
    recommendations,
    sentiment,
    topics,
)
from marketmart.views_sql import VIEWS
from tests.rough_data import generate_edge_case_tables
from tests.shop import line, order, review, shop_tables
from tests.support import (
    assert_same_rows,
    make_dataframe,
    make_dataframes,
    collect_rows,
    get_sample_folder,
    fetch_sql_rows,
    write_tables,
)

PURCHASES = f"""{VIEWS}
SELECT DISTINCT customer_unique_id, order_id, product_id, purchase_day < '2024-03-01'
FROM order_items JOIN buyer_orders USING (order_id) WHERE product_id IS NOT NULL"""


def area_under_roc(labeled_scores: list[tuple[bool, float]]) -> float:
    labels, scores = map(np.array, zip(*labeled_scores))
    ranks = pd.Series(scores).rank().to_numpy()
    positives = labels.sum()
    return (ranks[labels].mean() - (positives + 1) / 2) / (len(labels) - positives)


def test_late_delivery_model_meets_auc_and_calibration_thresholds(spark):
    rows = collect_rows(queries.late_delivery_model(spark, get_sample_folder("sf0.1")))
    labeled_scores = [
        (late, probability) for _, late, probability in rows if late is not None
    ]
    assert area_under_roc(labeled_scores) >= 0.78
    late_rate, mean_probability = np.mean(labeled_scores, axis=0)
    assert mean_probability == pytest.approx(late_rate, abs=0.04)


def test_late_delivery_model_scores_all_holdout_orders_without_leakage(
    spark, rough, tmp_path
):
    predictions = collect_rows(queries.late_delivery_model(spark, rough))
    expected_sql = f"""{VIEWS} SELECT order_id, late_flag FROM dated_orders
        WHERE purchase_day >= '2024-03-01'"""
    assert_same_rows(
        [row[:2] for row in predictions], fetch_sql_rows(rough, expected_sql)
    )
    assert all(0 <= probability <= 1 for *_, probability in predictions)

    tables = generate_edge_case_tables()
    probabilities = {row[0]: row[2] for row in predictions}
    for row in tables["market_orders"]:
        if row["order_id"] in probabilities:
            row["order_status"] = row["order_approved_at"] = None
            row["order_delivered_carrier_date"] = datetime(2030, 1, 1)
            row["order_delivered_customer_date"] = datetime(2023, 6, 1)
    rescored_rows = collect_rows(
        queries.late_delivery_model(spark, write_tables(tmp_path, tables))
    )
    assert {row[0]: row[2] for row in rescored_rows} == pytest.approx(
        probabilities, abs=1e-9
    )


def test_freight_tariff_matches_least_squares_fit(spark, folder):
    predictions = collect_rows(queries.freight_cost_model(spark, folder))
    lines = fetch_sql_rows(
        folder,
        f"""{VIEWS} SELECT order_id, order_item_id, freight_value, product_weight_g / 1000 AS kg,
            product_length_cm::DOUBLE * product_height_cm * product_width_cm / 1000 AS litres,
            seller_state <> customer_state AS crosses
        FROM order_items JOIN customer_orders USING (order_id) JOIN sellers USING (seller_id)
        JOIN products USING (product_id)
        WHERE freight_value > 0 AND kg + litres + crosses::INT IS NOT NULL""",
    )
    design = np.array([(1, *row[3:]) for row in lines], float)
    design /= np.linalg.norm(design, axis=0)
    coefs = np.linalg.lstsq(design, np.array([row[2] for row in lines], float))[0]
    assert_same_rows(
        predictions, [(*row, fit) for row, fit in zip(lines, (design @ coefs).tolist())]
    )


def test_freight_tariff_with_constant_and_collinear_features(spark):
    rows = [
        (kg, 0.3 * kg, True, cost) for kg, cost in [(1.0, 4.0), (2.0, 9.0), (3.0, 8.0)]
    ]
    lines_df = spark.createDataFrame(rows, [*freight.FEATURES, "freight_value"])
    prices = [
        row[0]
        for row in lines_df.select(freight.fit_tariff(lines_df).price()).collect()
    ]
    assert prices == pytest.approx([5, 7, 9])


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_sentiment_model_meets_auc_threshold(spark, scale):
    rows = collect_rows(queries.review_sentiment_model(spark, get_sample_folder(scale)))
    assert area_under_roc([row[1:] for row in rows]) >= 0.85


def test_sentiment_model_scores_all_holdout_reviews(spark, rough):
    predictions = collect_rows(queries.review_sentiment_model(spark, rough))
    expected_sql = f"""{VIEWS} SELECT review_id, review_score <= 2 FROM latest_reviews
        WHERE review_score BETWEEN 1 AND 5 AND review_comment_message IS NOT NULL
        AND review_creation_date >= '2024-03-01'"""
    assert_same_rows(
        [row[:2] for row in predictions], fetch_sql_rows(rough, expected_sql)
    )
    assert all(0 <= probability <= 1 for *_, probability in predictions)


@pytest.mark.parametrize("earlier_scores", [(1, 5), (5, 5), ()])
def test_sentiment_prediction_depends_only_on_message_text(spark, earlier_scores):
    # These review comments are synthetic test data.
    train_examples = zip("xy", earlier_scores, ["veio com defeito", "veio sem defeito"])
    rows = [
        review(key, "o", score, "01-01", None, text)
        for key, score, text in train_examples
    ]
    rows += [
        review("a", "o", 1, "2024-03-01", None, "Não veio"),
        review("b", None, 5, "2024-08-01", None, "NÃO VEIO"),
    ]
    predictions_df = sentiment.predict_bad_reviews(
        make_dataframe(spark, "order_reviews", rows)
    )
    first, second = (row["bad_probability"] for row in predictions_df.collect())
    assert 0 <= first == second <= 1


@pytest.mark.parametrize(
    ("sizes", "rare_words"),
    [([40] * 5, 0), ([120, 20, 20, 20, 20], 0), ([40] * 3, 0), ([3600] * 3, 2)],
    ids=["even", "dominant", "three", "large vocabulary"],
)
def test_topic_model_recovers_synthetic_topics(spark, sizes, rare_words):
    # These review comments are synthetic test data.
    themes = [
        "entrega atrasada demorada",
        "caixa amassada molhada",
        "preço abusivo cobrado",
        "suporte grosseiro ausente",
        "material frágil quebrado",
    ]
    noise_tokens = map("".join, permutations("bcdfghjklmnpqrst", 4))
    rows = [
        review(
            f"{theme}/{n}",
            None,
            1,
            None,
            None,
            " a ".join([words, *islice(noise_tokens, rare_words)]),
        )
        for theme, (words, size) in enumerate(zip(themes, sizes))
        for n in range(size)
    ]
    rows += [
        review("silent", None, 2, None, None),
        review("glad", None, 5, None, None, themes[0]),
    ]
    assignments = topics.assign_complaint_topics(
        make_dataframe(spark, "order_reviews", rows), len(sizes)
    ).collect()

    topics_by_theme = defaultdict(set)
    for row in assignments:
        topics_by_theme[row["review_id"].partition("/")[0]].add(
            (row["topic"], row["topic_terms"])
        )
    assert topics_by_theme.pop("silent") == {(None, None)}
    assert len(assignments) == sum(sizes) + 1 and len(
        set.union(*topics_by_theme.values())
    ) == len(sizes)
    for theme, ((_, terms),) in topics_by_theme.items():
        assert set(terms.split(", ")[:3]) == set(themes[int(theme)].split())


def test_topic_is_null_only_for_reviews_without_words(spark):
    rows = [
        review(text, None, 1, None, None, text)
        for text in ["a", "não foi", "único", "?! 12"]
    ]
    assignments = topics.assign_complaint_topics(
        make_dataframe(spark, "order_reviews", rows)
    ).collect()
    assert [row["review_id"] for row in assignments if row["topic"] is None] == [
        "?! 12"
    ]


def test_topic_model_separates_delay_packaging_price_and_service_complaints(spark):
    folder = get_sample_folder("sf0.1")
    topic_by_review = dict(
        collect_rows(queries.review_topics(spark, folder).select("review_id", "topic"))
    )
    dominant_topics = set()
    for word in ("atrasada", "amassada", "abusivo", "grosseiro"):
        short_complaints_sql = f"""{VIEWS} SELECT review_id FROM latest_reviews
            WHERE review_score IN (1, 2)
            AND review_comment_message SIMILAR TO '.{{0,25}}{word}.?'"""
        topic_counts = Counter(
            topic_by_review[key]
            for (key,) in fetch_sql_rows(folder, short_complaints_sql)
        )
        ((topic, count),) = topic_counts.most_common(1)
        assert count > 0.8 * topic_counts.total()
        dominant_topics.add(topic)
    assert len(dominant_topics) == 4


def test_topic_model_returns_one_row_per_bad_review(spark, folder):
    expected_sql = f"""{VIEWS} SELECT review_id, order_id, review_score FROM latest_reviews
        WHERE review_score IN (1, 2)"""
    assignments = collect_rows(queries.review_topics(spark, folder))
    assert_same_rows(
        [row[:3] for row in assignments], fetch_sql_rows(folder, expected_sql)
    )


def weekly_units(folder: str) -> Counter:
    query = f"""{VIEWS} SELECT category, date_trunc('week', purchase_day)::DATE, count(*)
        FROM category_lines JOIN dated_orders USING (order_id)
        WHERE purchase_day IS NOT NULL GROUP BY ALL"""
    return Counter(
        {
            (category, week): units
            for category, week, units in fetch_sql_rows(folder, query)
        }
    )


def test_forecast_covers_categories_sold_before_cutoff(spark, folder):
    units = weekly_units(folder)
    weeks = [demand.CUTOFF + timedelta(weeks=offset) for offset in range(8)]
    categories = {category for category, week in units if week < demand.CUTOFF}
    forecast = collect_rows(queries.category_demand_forecast(spark, folder))
    assert_same_rows(
        [row[:3] for row in forecast],
        [
            (category, week, units[category, week])
            for category in categories
            for week in weeks
        ],
    )
    assert all(0 <= row[3] < np.inf for row in forecast)


def test_forecast_outperforms_naive_baseline(spark):
    folder = get_sample_folder("sf0.1")
    units = weekly_units(folder)
    last_week = demand.CUTOFF - timedelta(weeks=1)
    rows = collect_rows(queries.category_demand_forecast(spark, folder))
    error = sum(abs(forecast - actual) for *_, actual, forecast in rows)
    assert error < sum(
        abs(units[category, last_week] - actual) for category, _, actual, _ in rows
    )


@pytest.mark.parametrize("past", [[2], [3, 0, 4, 1, 0, 5, 2, 6], [60, *[0, 4] * 40]])
def test_forecast_fits_full_history_and_ignores_post_cutoff_sales(spark, past):
    cutoff = date(2018, 7, 2)
    sales = dict(enumerate([*past, 500], start=-len(past)))
    tables = shop_tables() | {
        "market_orders": [
            order(f"o{week}", None, None, str(cutoff + timedelta(weeks=week)))
            for week in sales
        ],
        "order_items": [
            line(f"o{week}", item_id, "p1", None, None, 1, 1)
            for week, units in sales.items()
            for item_id in range(units)
        ],
    }
    forecast_df = demand.category_demand_forecast(
        make_dataframes(spark, tables), cutoff, weeks=2
    )
    weeks = np.arange(-len(past), 0)
    sqrt_weights = np.sqrt(2 ** (weeks / demand.HALF_LIFE_WEEKS))
    design = [
        *np.column_stack([sqrt_weights, sqrt_weights * weeks]),
        [0, np.sqrt(demand.SLOPE_PENALTY)],
    ]
    trend = np.polynomial.Polynomial(
        np.linalg.lstsq(design, [*sqrt_weights * past, 0])[0]
    )
    assert [row[3] for row in sorted(collect_rows(forecast_df))] == pytest.approx(
        [trend(0), trend(1)]
    )


def earlier_and_later_products(folder: str) -> tuple[dict[str, set], dict[str, set]]:
    train = defaultdict(set)
    holdout = defaultdict(set)
    for buyer, _, product, is_train in fetch_sql_rows(folder, PURCHASES):
        (train if is_train else holdout)[buyer].add(product)
    return train, holdout


def test_recommendations_outperform_bestseller_baseline(spark):
    folder = get_sample_folder("sf0.1")
    train, holdout = earlier_and_later_products(folder)
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    bestsellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    bestseller_hits = sum(
        not holdout[buyer].isdisjoint(
            [p for p in bestsellers[: 10 + len(purchased)] if p not in purchased][:10]
        )
        for buyer, purchased in train.items()
    )
    recs = collect_rows(queries.product_recommendations(spark, folder))
    assert (
        len({buyer for buyer, _, item, _ in recs if item in holdout[buyer]})
        > bestseller_hits
    )


def test_recommendations_match_brute_force_scoring(spark, folder):
    baskets = defaultdict(set)
    for _, order_id, product, is_train in fetch_sql_rows(folder, PURCHASES):
        if is_train:
            baskets[order_id].add(product)
    order_counts = Counter(product for basket in baskets.values() for product in basket)
    pair_counts = Counter(
        pair for basket in baskets.values() for pair in permutations(basket, 2)
    )
    prior = recommendations.PRIOR_ORDERS

    def score(purchased: set, product: str) -> float:
        confidences = [
            pair_counts[item, product] / (order_counts[item] + prior)
            for item in purchased
        ]
        rule_scores = [
            confidence
            for item, confidence in zip(purchased, confidences)
            if pair_counts[item, product] >= 2
        ]
        return max([order_counts[product] / (len(baskets) + prior), *rule_scores])

    expected = []
    for buyer, purchased in earlier_and_later_products(folder)[0].items():
        top_k = sorted(
            (-score(purchased, product), product)
            for product in set(order_counts) - purchased
        )[:10]
        expected += [
            (buyer, rank, item, -neg_score)
            for rank, (neg_score, item) in enumerate(top_k, 1)
        ]
    assert_same_rows(
        collect_rows(queries.product_recommendations(spark, folder)), expected
    )
