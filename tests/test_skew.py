"""Check that skew handling distributes hot keys across tasks without changing results."""

import pytest
from pyspark.sql.functions import spark_partition_id

from shelfledger.operators import similarity, skew
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.queries import QUERIES, assert_matches_reference, expected_rows
from tests.sessions import changed_settings, started_early
from tests.tables import append_landed_rows, line, price, product, write_tables

SALTED_QUERIES = (
    "barcode_families",
    "basket_cheapest_store",
    "file_availability",
    "latest_available_files",
    "product_name_search",
    "product_pages",
    "scan_price_lookup",
    "similar_product_names",
    "sitemap_crawl",
    "store_price_levels",
    "unbarcoded_line_matching",
)

ROWS = 6_000


@pytest.fixture(scope="module", autouse=True)
def as_on_a_large_table(spark):
    """Simulate large tables: disable automatic broadcasts and make hot keys exceed MAX_HOT_KEYS."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with pytest.MonkeyPatch.context() as patch, changed_settings(spark, settings):
        patch.setattr(skew, "ROWS_PER_SALT", 1)
        patch.setattr(skew, "MAX_HOT_KEYS", 3)
        patch.setattr(similarity, "COMMON_WORDS", 3)
        yield


@pytest.fixture(scope="module")
def compared(request, spark, awkward_dir):
    def check_query(name: str) -> None:
        assert_matches_reference(spark, awkward_dir, name)

    with started_early(request, check_query) as get_result:
        yield get_result


@pytest.mark.parametrize("name", SALTED_QUERIES)
def test_salted_query_matches_reference(compared, name):
    compared(name=name)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and all other keys are unique."""
    return spark.range(ROWS).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")


def _max_rows_per_task(df) -> int:
    partition_ids = [
        partition_id
        for *_, partition_id in df.withColumn("task", spark_partition_id()).collect()
    ]
    return max(map(partition_ids.count, set(partition_ids)))


def test_salted_join_balances_partitions_and_matches_unsalted_join(skewed):
    counts_df = skewed.groupBy("key").count().filter("key != 1")
    unsalted_df = skewed.join(counts_df, "key", "left")
    salted_df = skew.salted_join(skewed, counts_df, ["key"], ["id"], "left")
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(unsalted_df)
    assert (
        _max_rows_per_task(salted_df)
        < ROWS / 6
        < ROWS / 3
        < _max_rows_per_task(unsalted_df)
    )


def test_group_aggregates_are_correct_and_partitions_are_balanced(skewed):
    result_df = skew.with_group_aggregates(
        skewed, ["key"], ["id"], size="count(*)", last="max(id)"
    )
    hot_key_rows = [(row_id, 0, ROWS // 3, ROWS - 3) for row_id in range(0, ROWS, 3)]
    unique_key_rows = [
        (row_id, row_id, 1, row_id) for row_id in range(ROWS) if row_id % 3
    ]
    assert collect_sorted_rows(result_df) == sorted(hot_key_rows + unique_key_rows)
    assert _max_rows_per_task(result_df) < ROWS / 6


@pytest.fixture(scope="module")
def one_hot_barcode(spark, tmp_path_factory):
    """Write store prices and price rows for a single barcode across several files, with one outlier."""
    rows_by_table = {
        "master_products": [product("hot")],
        "price_rows": [line("hot", "100")],
    }
    tables = write_tables(spark, tmp_path_factory.mktemp("hot"), rows_by_table)
    for file_index in range(4):
        append_landed_rows(
            tables,
            "store_prices",
            [
                price("hot", f"{file_index} {store_index}", 0, 1)
                for store_index in range(500)
            ],
        )
        append_landed_rows(tables, "price_rows", [line("hot", "1") for _ in range(500)])
    return tables.folder


@pytest.mark.parametrize(
    "name", ["today_prices", "latest_prices", "chained_price_index", "price_outliers"]
)
def test_aqe_splits_skewed_partitions_in_unsalted_joins(
    spark, spark_settings, one_hot_barcode, capsys, name
):
    spark_settings(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    result_df = QUERIES[name](spark, one_hot_barcode)
    assert_same_rows(result_df, expected_rows(one_hot_barcode, name))
    result_df.explain()
    assert "skew=true" in capsys.readouterr().out
