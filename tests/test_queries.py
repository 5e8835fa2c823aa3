"""Check that every query with reference SQL matches that SQL on sample, edge-case and empty data."""

import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pyarrow as pa
import pytest

from tests.awkward import generate_edge_case_rows
from tests.helpers import run_sql, write_extracts
from tillhouse.operators import ranges, skew
from tillhouse.plans.dimensions import LEVELS
from tillhouse.queries import discover_queries

NONDETERMINISTIC_COLUMNS = {"previous_id", *(level.key for level in LEVELS)}

# The edge-case ("awkward") dataset exercises the large-data code paths, with non-recommended session settings.
SETTINGS = {
    "sample": {},
    "awkward": {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.ansi.enabled": "false",
    },
    "empty": {},
}


def queries_with_sql():
    for name, query in discover_queries().items():
        if sql := getattr(
            import_module(query.__module__), f"{query.__name__.upper()}_SQL", None
        ):
            yield pytest.param(query, sql, id=name)


@pytest.fixture(scope="module")
def data_dirs(sample_dir, tmp_path_factory):
    return {
        "sample": sample_dir,
        "awkward": write_extracts(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_rows()
        ),
        "empty": write_extracts(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="module")
def results(request, application, data_dirs):
    """Run the selected queries concurrently ahead of their tests, since small queries leave most cores idle."""
    sessions = {dataset: application.newSession() for dataset in SETTINGS}
    for dataset, session in sessions.items():
        for key, value in SETTINGS[dataset].items():
            session.conf.set(key, value)

    def run_query(query, dataset):
        return query(sessions[dataset], data_dirs[dataset]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(5) as pool:
        patch.setattr(skew, "PROBE_FRACTION", 1.0)
        patch.setattr(ranges, "MIN_ROWS_PER_BOUND", 1)
        yield {
            (case["query"], case["data"]): pool.submit(
                run_query, case["query"], case["data"]
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


def to_comparable_rows(table, columns):
    """Return the given columns as row tuples, formatting doubles to 12 significant digits for comparison."""
    values = (table[column].to_pylist() for column in columns)
    return [
        tuple(f"{value:.12g}" if isinstance(value, float) else value for value in row)
        for row in zip(*values)
    ]


@pytest.mark.parametrize(("query", "sql"), list(queries_with_sql()))
@pytest.mark.parametrize("data", SETTINGS)
def test_query_matches_reference_sql(results, data_dirs, query, sql, data):
    expected = run_sql(data_dirs[data], sql)
    query_result = results[query, data].result()

    actual = query_result.drop_columns(
        [
            column
            for column in query_result.column_names
            if column in NONDETERMINISTIC_COLUMNS
        ]
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == [
        pa.string() if "string" in str(data_type) else data_type
        for data_type in expected.schema.types
    ]
    assert Counter(to_comparable_rows(actual, actual.column_names)) == Counter(
        to_comparable_rows(expected, actual.column_names)
    )

    if order_by_match := re.search(r"ORDER BY (min\(\w+\)|[^()]*)$", sql):
        sort_keys = [
            token
            for token in re.findall(r"\w+", order_by_match[1])
            if token in actual.column_names
        ] or actual.column_names
        assert to_comparable_rows(actual, sort_keys) == to_comparable_rows(
            expected, sort_keys
        )
