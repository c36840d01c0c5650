"""Check physical plans for the expected pruning, predicate pushdown and JVM-only execution."""

import re
from functools import partial

import pytest
from shelfledger.operators import offers, scans
from shelfledger.sources.price_lists import read_any, read_delimited
from shelfledger.sources.tables import Tables
from shelfledger.storage.scratch import materialize
from tests.queries import QUERIES
from tests.tables import TODAY


@pytest.fixture
def plan_of(spark, awkward_dir, capsys):
    """Return a function that gets the physical plan of a DataFrame or named query."""

    def get_physical_plan(query) -> str:
        df = QUERIES[query](spark, awkward_dir) if isinstance(query, str) else query
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


@pytest.fixture
def steps_of_reader(spark, awkward_dir, plan_of):
    """Return a function that lists the plan operators a reader uses to stage the landed files."""

    def get_reader_operators(reader) -> list[str]:
        operators = []

        def stage(df):
            operators.extend(_parse_plan_operators(plan_of(df)))
            return materialize(df)

        reader(Tables(spark, awkward_dir)["price_files"], stage=stage)
        return operators

    return get_reader_operators


def _parse_plan_operators(plan: str) -> list[str]:
    return re.findall(r"(?m)^\(\d+\) (\w+)", plan)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("file_name_fields", 0),
        ("clean_price_rows", 1),
        ("product_master_build", 1),
        ("cheapest_today", 1),
        ("price_changes", 1),
        ("sale_episodes", 1),
        ("daily_price_rollup", 2),
        ("cheapest_by_day", 3),
    ],
)
def test_core_queries_avoid_unnecessary_shuffles(plan_of, name, shuffles):
    plan = plan_of(name)
    assert _parse_plan_operators(plan).count("Exchange") == shuffles
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)


@pytest.mark.parametrize(
    "name", ["file_name_fields", "file_availability", "latest_available_files"]
)
def test_file_name_queries_prune_content_column(plan_of, name):
    assert "content" not in " ".join(re.findall("ReadSchema: .*", plan_of(name)))


@pytest.mark.parametrize(
    "name", ["today_prices", "cheapest_today", "unit_price_ranking"]
)
def test_date_filter_is_pushed_down_to_scan(plan_of, name):
    assert f"EqualTo(price_date,{TODAY})" in plan_of(name)


@pytest.mark.parametrize("name", ["file_preview", "unit_price_ranking"])
def test_window_group_limit_runs_before_shuffle(plan_of, name):
    operators = _parse_plan_operators(plan_of(name))
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_delimited_files_are_read_without_python_or_a_shuffle(steps_of_reader):
    assert set(steps_of_reader(read_delimited)) <= {
        "Scan",
        "ColumnarToRow",
        "Project",
        "Generate",
    }


def test_python_udfs_run_once_and_only_for_archives_and_xml(steps_of_reader):
    operators = steps_of_reader(partial(read_any, xml_chains=["lumbrek"]))
    python_operators = [operator for operator in operators if "Arrow" in operator]
    assert python_operators == ["MapInArrow", "ArrowEvalPython"]
    plain_file_operators = operators[
        operators.index("Scan", 1) : operators.index("Union")
    ]
    assert plain_file_operators and not set(plain_file_operators) & set(
        python_operators
    )


def test_lowest_30d_check_pushes_down_date_lower_bound(plan_of):
    assert "GreaterThanOrEqual(price_date" in plan_of("lowest_30d_check")


def test_only_small_tables_are_repartitioned_for_parallelism(
    spark, awkward_dir, plan_of, monkeypatch
):
    tables = Tables(spark, awkward_dir)
    assert "Exchange" in _parse_plan_operators(plan_of(tables.spread("price_files")))
    monkeypatch.setattr("shelfledger.sources.tables.ROW_GROUP_BYTES", 1)
    assert "Exchange" not in _parse_plan_operators(
        plan_of(tables.spread("price_files"))
    )


@pytest.mark.parametrize(
    "name", ["manifest_files", "feed_chain_list", "sitemap_csv_links"]
)
def test_page_queries_evaluate_python_udf_once(plan_of, name):
    assert _parse_plan_operators(plan_of(name)).count("ArrowEvalPython") == 1


def test_price_table_reads_prune_date_partitions(
    spark, awkward_dir, warehouse, plan_of
):
    tables = Tables(spark, awkward_dir)
    warehouse.prices.replace(tables["store_prices"])
    prices = warehouse.prices.read()
    assert re.search(
        f"PartitionFilters: .*{TODAY}",
        plan_of(offers.find_cheapest_stores(prices, TODAY)),
    )
    enriched_scans = scans.enrich_scans(
        tables["app_lookups"], tables["master_products"], prices
    )
    assert re.search("PartitionFilters: .* IN ", plan_of(enriched_scans))
