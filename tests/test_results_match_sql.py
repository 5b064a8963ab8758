"""Compare each deterministic query with its DuckDB reference SQL."""

import re
from importlib import import_module

import pytest

from marketmart.cli import QUERIES
from marketmart.concurrency import map_concurrently
from marketmart.errors import EmptyCalendarError
from marketmart.star import queries_sql as star_sql
from tests.support import (
    assert_matches_sql,
    assert_numbered_from_one,
    get_final_plan,
    get_sample_folder,
)


def get_reference_sql(name: str) -> str | None:
    module = QUERIES[name].__module__
    if module == "marketmart.models.queries":
        return None
    return getattr(import_module(f"{module}_sql"), name.upper(), None)


QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]
CALENDAR_DEPENDENT_QUERIES = ["calendar_bounds", "dim_date", "star_layer_build"]

# Reference SQL for each dimension's members; surrogate key assignment order is unspecified.
DIMENSIONS = {
    "dim_customer": star_sql.CUSTOMER_MEMBERS,
    "dim_seller": star_sql.SELLER_MEMBERS,
    "dim_product": star_sql.PRODUCT_MEMBERS,
    "dim_payment_type": star_sql.PAYMENT_TYPE_MEMBERS,
}

UNSCALABLE_OPERATORS = re.compile("CartesianProduct|BroadcastNestedLoopJoin|EvalPython")


@pytest.fixture
def folders(name, rough, empty) -> list[str]:
    return [
        rough,
        get_sample_folder("sf0.01"),
        *([] if name in CALENDAR_DEPENDENT_QUERIES else [empty]),
    ]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, folders, name):
    def check_query(folder: str) -> None:
        result_df = QUERIES[name](spark, folder)
        is_sorted_report = name.endswith(("_base", "_star"))
        assert_matches_sql(result_df, folder, get_reference_sql(name), is_sorted_report)
        assert not UNSCALABLE_OPERATORS.search(get_final_plan(result_df))

    map_concurrently(spark, check_query, folders)


@pytest.mark.parametrize("name", DIMENSIONS)
def test_dimension_members_have_sequential_surrogate_keys(spark, folders, name):
    def check_dimension(folder: str) -> None:
        dimension_df = QUERIES[name](spark, folder)
        surrogate_key = dimension_df.columns[0]
        assert_matches_sql(dimension_df.drop(surrogate_key), folder, DIMENSIONS[name])
        assert_numbered_from_one(row[surrogate_key] for row in dimension_df.collect())

    map_concurrently(spark, check_dimension, folders)


@pytest.mark.parametrize("name", CALENDAR_DEPENDENT_QUERIES)
def test_calendar_queries_raise_without_orders(spark, empty, name):
    with pytest.raises(EmptyCalendarError):
        QUERIES[name](spark, empty)


@pytest.mark.parametrize(
    "name", sorted(set(QUERIES) - {*QUERIES_WITH_SQL, *DIMENSIONS})
)
def test_estimates_and_models_return_no_rows_for_empty_input(spark, empty, name):
    assert QUERIES[name](spark, empty).collect() == []
