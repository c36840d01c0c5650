"""Test every exact query against its SQL or brute-force reference."""

import pytest

from tests.queries import QUERIES_WITH_REFERENCE, QUERIES, assert_matches_reference
from tests.sessions import started_early

# These queries return estimates or model output, so they are tested for accuracy instead.
APPROXIMATE_QUERIES = {
    "approx_assortment_size",
    "approx_price_quantiles",
    "category_prediction",
    "comparable_product_groups",
    "sale_forecast",
    "shop_price_zones",
}


@pytest.fixture(scope="module")
def compared(request, spark, data_dir, awkward_dir, empty_dir):
    dataset_dirs = {"exported": data_dir, "awkward": awkward_dir, "empty": empty_dir}

    def check_query(tables: str, name: str) -> None:
        assert_matches_reference(spark, dataset_dirs[tables], name)

    with started_early(request, check_query) as get_result:
        yield get_result


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE)
@pytest.mark.parametrize("tables", ["awkward", "exported", "empty"])
def test_result_matches_reference(compared, tables, name):
    compared(tables=tables, name=name)


def test_every_exact_query_has_a_reference():
    assert QUERIES.keys() - QUERIES_WITH_REFERENCE == APPROXIMATE_QUERIES


@pytest.mark.parametrize(
    "name", sorted(APPROXIMATE_QUERIES - {"approx_assortment_size"})
)
def test_approximate_query_returns_no_rows_for_empty_input(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
