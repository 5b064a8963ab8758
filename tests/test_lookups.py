"""Point lookups must return all matching rows while scanning only a fraction of the table."""

import pytest

from marketmart.plans.lookups import (
    MEMBER_KINDS,
    LOOKUP_TABLES,
    lookup_member_lines,
    write_lookup_tables,
)
from marketmart.schema.star import F_ORDER_ITEM
from marketmart.sources.warehouse import Warehouse
from marketmart.star.queries_sql import FACT_ORDER_ITEM
from marketmart.star.storage import build_partial_star
from marketmart.views_sql import LATEST_REVIEWS
from tests.support import (
    assert_matches_sql,
    count_scanned_rows,
    get_sample_folder,
    fetch_sql_rows,
)


@pytest.fixture(scope="module")
def sample() -> str:
    return get_sample_folder("sf0.1")


@pytest.fixture(scope="module")
def arranged(spark, sample):
    target = Warehouse(spark)
    write_lookup_tables(Warehouse(spark, sample), target)
    return target


@pytest.fixture(scope="module")
def star(spark, sample):
    return build_partial_star(spark, sample, F_ORDER_ITEM)


def get_rarest_value_and_row_count(
    folder: str, source_sql: str, key: str
) -> tuple[str, int]:
    return fetch_sql_rows(
        folder,
        f"""SELECT {key}, sum(count(*)) OVER () FROM ({source_sql}) WHERE {key} IS NOT NULL
        GROUP BY {key} ORDER BY count(*), md5({key}) LIMIT 1""",
    )[0]


@pytest.mark.parametrize(
    ("spec", "key"),
    [
        pytest.param(t, key, id=f"{t.name}.{key}")
        for t in LOOKUP_TABLES
        for key in t.lookup_by
    ],
)
def test_selective_lookup_avoids_full_table_scan(sample, arranged, spec, key):
    source_sql = LATEST_REVIEWS if spec.name == "order_reviews" else f"FROM {spec.name}"
    value, row_count = get_rarest_value_and_row_count(sample, source_sql, key)
    result_df = arranged.find(spec, key, value)
    assert 0 < count_scanned_rows(result_df, spec.name) < row_count / 5
    assert_matches_sql(
        result_df, sample, f"FROM ({source_sql}) WHERE {key} = '{value}'"
    )


@pytest.mark.parametrize("kind", MEMBER_KINDS)
def test_selective_member_lookup_avoids_full_fact_scan(sample, star, kind):
    value, row_count = get_rarest_value_and_row_count(
        sample, FACT_ORDER_ITEM, f"{kind}_id"
    )
    result_df = lookup_member_lines(star, kind, value)
    assert 0 < count_scanned_rows(result_df, "f_order_item") < row_count / 5
    assert_matches_sql(
        result_df, sample, f"FROM ({FACT_ORDER_ITEM}) WHERE {kind}_id = '{value}'"
    )
    assert lookup_member_lines(star, kind, "unknown").collect() == []
