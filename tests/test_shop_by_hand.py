"""Check the star schema and all twenty reports against hand-computed values for four orders."""

from decimal import Decimal

import pytest

from marketmart.plans.publish import REPORT_BUILDERS, publish_reports
from marketmart.reports import from_base
from marketmart.schema.star import F_ORDER, STAR_TABLES
from marketmart.sources.warehouse import Warehouse
from marketmart.star.dimensions import DIMENSION_BUILDERS, dim_date
from marketmart.star.facts import FACT_BUILDERS, fact_order, with_natural_keys
from marketmart.star.storage import store_star_tables
from tests.shop import line, order, review, shop_tables
from tests.support import collect_as_strings, make_dataframe, make_dataframes, settings

EXPECTED_COMMON_RESULTS = {
    "top_categories": ["books 190.00 2 95.00", "jogos 30.00 1 30.00"],
    "freight_ratio": ["jogos 9.00 30.00 0.3000", "books 19.00 190.00 0.1000"],
    "seller_state_sla": ["SP 10.50 0.5000 2", "MG 5.00 0.0000 2"],
    "top_routes": ["SP SP 150.00 1", "SP RJ 80.00 1", "MG RJ 40.00 1", "MG SP 30.00 1"],
    "seller_share": ["s1 230.00 76.6667", "s2 70.00 23.3333"],
    "review_by_lateness": ["late 1 1.0000", "on_time 1 5.0000"],
    "cancel_rate": ["2018-01-01 books 2 1 0.5000", "2018-01-01 jogos 1 0 0.0000"],
    "state_reviews": ["SP 1 1.0000 5.0000", "RJ 2 0.5000 1.0000"],
}
ON_BASE = EXPECTED_COMMON_RESULTS | {
    "monthly_gmv": ["2018-01-01 3 300.00"],
    "payment_mix": ["mixed 2 124.00 248.00", "boleto 1 88.00 88.00"],
}
ON_STAR = EXPECTED_COMMON_RESULTS | {
    "monthly_gmv": ["2018-01-01 3 300.00", "2018-02-01 1 0.00"],
    "payment_mix": [
        "not_defined 2 22.00 44.00",
        "mixed 1 204.00 204.00",
        "boleto 1 88.00 88.00",
    ],
}


@pytest.fixture(scope="module")
def base(spark):
    return make_dataframes(spark, shop_tables())


@pytest.fixture(scope="module")
def star(spark, base):
    warehouse = Warehouse(spark)
    store_star_tables(base, warehouse)
    return warehouse


@pytest.mark.parametrize("question", REPORT_BUILDERS)
def test_reports_match_expected_results(base, star, question):
    build_base_report, build_star_report = REPORT_BUILDERS[question]
    assert collect_as_strings(build_base_report(base)) == ON_BASE[question]
    assert collect_as_strings(build_star_report(star)) == ON_STAR[question]


def test_republishing_overwrites_results(spark, base, star, tmp_path):
    output = Warehouse(spark, str(tmp_path))
    publish_reports(
        base | {"order_items": make_dataframe(spark, "order_items", [])}, star, output
    )
    comparison_df = publish_reports(base, star, output)
    assert sorted(collect_as_strings(comparison_df.filter("NOT agree"))) == [
        "monthly_gmv 1 2 0 1 False",
        "payment_mix 2 3 1 2 False",
    ]
    assert len(list(tmp_path.glob("*.parquet"))) == 20


def test_order_fact_matches_expected_rows(star):
    assert collect_as_strings(with_natural_keys(star, F_ORDER).orderBy("order_id")) == [
        "o1 c1 20180105 20180110 20180110 delivered 3 180.00 24.00 204.00 mixed True 5 5 False",
        "o2 c2 20180120 20180205 20180201 delivered 1 80.00 8.00 88.00 boleto True 1 16 True",
        "o3 c2 20180125 None 20180215 canceled 1 40.00 4.00 44.00 not_defined False None None None",
        "o4 c3 20180202 None None created 0 0.00 0.00 0.00 not_defined False None None None",
    ]


def test_shipping_limit_outside_calendar_has_null_date_key(star):
    assert collect_as_strings(
        star["d_date"].selectExpr("count(*)", "min(date_key)", "max(date_key)")
    ) == ["42 20180105 20180215"]
    null_key_df = star["f_order_item"].filter("shipping_limit_date_key IS NULL")
    assert collect_as_strings(null_key_df.select("order_id")) == ["o2"]


@pytest.mark.parametrize("spec", STAR_TABLES, ids=lambda spec: spec.name)
def test_builder_output_matches_declared_schema(base, star, spec):
    if spec.name in FACT_BUILDERS:
        result_df = FACT_BUILDERS[spec.name](base, star)
    else:
        result_df = DIMENSION_BUILDERS[spec.name](base)
    assert dict(result_df.dtypes) == spec.columns


def test_calendar_uses_iso_weeks(spark):
    base = make_dataframes(
        spark, {"market_orders": [order("o", "c", None, "2017-01-01")]}
    )
    assert collect_as_strings(dim_date(base)) == [
        "20170101 2017-01-01 2017 1 1 January Sunday 52 1 7 True"
    ]


def test_calendar_includes_dates_skipped_by_session_time_zone(spark):
    base = make_dataframes(
        spark, {"market_orders": [order("o", "c", None, "2011-12-30 10:00")]}
    )
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Apia"}):
        assert collect_as_strings(dim_date(base).select("date_key", "day_name")) == [
            "20111230 Friday"
        ]


def test_null_revenue_ranks_first_and_has_no_freight_ratio(spark):
    tables = shop_tables()
    tables["order_items"][2]["price"] = None
    base = make_dataframes(spark, tables)
    assert collect_as_strings(from_base.top_categories(base, limit=1)) == [
        "jogos None 1 None"
    ]
    assert collect_as_strings(from_base.freight_ratio(base)) == [
        "books 19.00 190.00 0.1000"
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("table", "rows", "column"),
    [
        ("order_reviews", [review("r", "o1", 40_000, None, None)], "review_score"),
        (
            "order_items",
            [
                line("o1", n, "p1", "s1", None, Decimal("99999999.99"), 0)
                for n in range(101)
            ],
            "gmv_items",
        ),
    ],
)
def test_order_fact_raises_on_overflow(spark, base, star, ansi, table, rows, column):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        with pytest.raises(Exception, match=f"{column} does not fit"):
            fact_order(
                base | {table: make_dataframe(spark, table, rows)}, star
            ).collect()
