"""Built-in queries and, where available, their independent reference implementations."""

import inspect

from shelfledger.plans import all_queries
from tests.brute_force import archives, files, loads, sites
from tests.comparing import assert_same_rows, run_sql

QUERIES = all_queries()

REFERENCE_SQL = {
    name: getattr(inspect.getmodule(query), f"{name.upper()}_SQL")
    for name, query in QUERIES.items()
    if hasattr(inspect.getmodule(query), f"{name.upper()}_SQL")
}

BRUTE_FORCE = {
    name: getattr(module, name)
    for module in (archives, files, loads, sites)
    for name in QUERIES
    if hasattr(module, name)
}

QUERIES_WITH_REFERENCE = sorted(REFERENCE_SQL | BRUTE_FORCE)


def expected_rows(data_dir: str, query_name: str) -> list[dict]:
    return (
        run_sql(data_dir, REFERENCE_SQL[query_name])
        if query_name in REFERENCE_SQL
        else list(BRUTE_FORCE[query_name](data_dir))
    )


def assert_matches_reference(spark, data_dir: str, query_name: str) -> None:
    result_df = QUERIES[query_name](spark, data_dir)
    if query_name == "file_outcomes":
        result_df = result_df.selectExpr(
            "* EXCEPT (message)", "message IS NOT NULL AS has_message"
        )
    if query_name == "daily_run_progress":
        result_df = result_df.drop("lists_loaded", "errors")
    assert_same_rows(result_df, expected_rows(data_dir, query_name))
