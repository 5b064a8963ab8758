"""Test analytics queries on the four-order shop dataset against hand-computed values."""

from marketmart.analytics import queries
from marketmart.incremental.queries import gmv_restatement
from marketmart.star.queries import order_payment_rollup
from tests.rough_data import unicode_variants
from tests.shop import at, line, line_update, payment, shop_tables, update
from tests.support import collect_as_strings, write_tables


def test_payment_rollup(spark, tmp_path):
    tables = shop_tables()
    tables["order_payments"].append({"order_id": "o4", "payment_sequential": 1})
    assert sorted(
        collect_as_strings(order_payment_rollup(spark, write_tables(tmp_path, tables)))
    ) == [
        "o1 2 204.00 2 credit_card",
        "o2 2 88.00 1 boleto",
        "o3 1 44.00 0 None",
        "o4 1 0.00 0 None",
    ]


def test_cube_counts_distinct_orders_at_every_level(spark, tmp_path):
    cube_df = queries.gmv_cube(spark, write_tables(tmp_path, shop_tables()))
    assert cube_df.count() == 20
    assert sorted(
        collect_as_strings(cube_df.filter("rolled_up >= 5").drop("purchase_month"))
    ) == [
        "5 None None 1 1 80.00 8.00",
        "5 books None 3 2 190.00 19.00",
        "5 jogos None 1 1 30.00 9.00",
        "6 None RJ 2 2 120.00 12.00",
        "6 None SP 3 1 180.00 24.00",
        "7 None None 5 3 300.00 36.00",
    ]


def test_rfm_scores_count_strictly_lower_ranked_buyers(spark, tmp_path):
    tables = shop_tables()
    for customer in tables["customers"]:
        customer["customer_unique_id"] = customer["customer_id"]
    assert sorted(
        collect_as_strings(
            queries.buyer_rfm_scores(spark, write_tables(tmp_path, tables))
        )
    ) == [
        "c1 28 1 180.00 1 1 4",
        "c2 8 2 120.00 2 4 2",
        "c3 0 1 0.00 4 1 1",
    ]


def test_first_installment_includes_rounding_remainder(spark, tmp_path):
    payments = [
        payment("o1", 1, "card", 100) | {"payment_installments": 3},
        payment("o4", 1, "card", "0.01") | {"payment_installments": 2},
        payment("o4", 2, None, 5) | {"payment_installments": 121},
        payment("o4", 3, None, 0),
    ]
    folder = write_tables(tmp_path, shop_tables() | {"order_payments": payments})
    assert sorted(collect_as_strings(queries.installment_schedule(spark, folder))) == [
        "2018-01-01 card 1 33.34",
        "2018-02-01 None 1 5.00",
        "2018-02-01 card 2 33.34",
        "2018-03-01 card 2 33.33",
    ]


def test_open_order_backlog(spark, tmp_path):
    daily_rows = sorted(
        collect_as_strings(
            queries.open_order_backlog(spark, write_tables(tmp_path, shop_tables()))
        )
    )
    assert (daily_rows[0][:10], daily_rows[-1][:10]) == ("2018-01-05", "2018-02-02")
    assert [row[11:] for row in daily_rows] == [
        *["1 1 0", *["0 1 0"] * 4, *["0 0 0"] * 10],
        *["1 1 0", *["0 1 0"] * 12, "1 2 1"],
    ]


def test_seller_scorecard(spark, tmp_path):
    tables = shop_tables()
    tables["sellers"].append({"seller_id": "s3"})
    tables["market_orders"][0]["order_delivered_carrier_date"] = at("01-08 00:01")
    tables["order_items"][2]["shipping_limit_date"] = at("01-08 00:01")
    assert sorted(
        collect_as_strings(
            queries.seller_scorecard(spark, write_tables(tmp_path, tables))
        )
    ) == [
        "s1 230.00 2 0 1 0.5000 3.0000",
        "s2 70.00 2 1 0 0.0000 5.0000",
        "s3 0.00 0 0 0 None None",
    ]


def test_payments_are_allocated_to_the_cent(spark, tmp_path):
    weights_by_order = {"even": [1, 1, 1], "tilted": [-5, 1, 2], "free": [0, 0]}
    amounts_by_order = {
        "even": "0.05",
        "tilted": "-1.00",
        "free": "0.03",
        "no lines": "7.00",
    }
    tables = {
        "order_items": [
            line(order_id, order_item_id, None, None, None, weight, 0)
            for order_id, line_weights in weights_by_order.items()
            for order_item_id, weight in enumerate(line_weights, 1)
        ],
        "order_payments": [
            payment(order_id, 1, None, amount)
            for order_id, amount in amounts_by_order.items()
        ],
    }
    allocated_df = queries.payment_allocation(spark, write_tables(tmp_path, tables))
    assert sorted(
        collect_as_strings(
            allocated_df.select("order_id", "order_item_id", "allocated_value")
        )
    ) == [
        *["even 1 0.02", "even 2 0.02", "even 3 0.01", "free 1 0.02", "free 2 0.01"],
        *["no lines None 7.00", "tilted 1 0.00", "tilted 2 -0.33", "tilted 3 -0.67"],
    ]


def test_city_names_are_standardized_to_most_frequent_spelling(spark, tmp_path):
    composed, decomposed = unicode_variants("São João")
    locations = [
        ("SP", composed),
        ("sp", composed),
        ("SP", decomposed),
        ("SP", " SAO-JOAO, SP"),
    ]
    locations += [(None, "sao joao"), ("SP", " , x"), ("SP", None)]
    rows = [
        {"geolocation_state": state, "geolocation_city": city}
        for state, city in locations
    ]
    folder = write_tables(tmp_path, {"geolocation": rows})
    standardized_df = queries.city_name_standardization(spark, folder)
    assert {row[:2]: row[2:] for row in standardized_df.collect()} == {
        **dict.fromkeys(locations[:4], (1, "sao joao", composed)),
        (None, "sao joao"): (1, "sao joao", "sao joao"),
        ("SP", " , x"): (1, None, None),
    }


def test_gmv_restatement(spark, tmp_path):
    """o2 changes month and price, o1 loses a line, o3's purchase time is nulled, o4 gains a line."""
    feeds = {
        "order_updates": [
            update(1, "03-01", "o2", None, None, "02-20"),
            update(2, "03-01", "o3", None, None, None),
        ],
        "order_item_updates": [
            line_update(1, "03-01", "o2", 1, None, None, None, 85, 0),
            line_update(2, "03-01", "o1", 3, None, None, None, 30, 0, removed=True),
            line_update(3, "03-01", "o4", 1, None, None, None, 7, 0),
        ],
    }
    restated_df = gmv_restatement(spark, write_tables(tmp_path, shop_tables() | feeds))
    assert sorted(collect_as_strings(restated_df)) == [
        "2018-01-01 300.00 0.00 70.00 0.00 80.00 0.00 150.00",
        "2018-02-01 0.00 7.00 0.00 80.00 0.00 5.00 92.00",
    ]
