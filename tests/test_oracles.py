"""Queries agree with the DuckDB SQL that states their results."""

import duckdb
import pytest

from helpers import data_root, assert_same
from sensorlake.plans import line_queries, meter_queries, sensor_queries, text_queries
from sensorlake.plans.oracles import oracle_queries

FUNCTIONS = {
    **{n: getattr(sensor_queries, n) for n in dir(sensor_queries) if not n.startswith("_")},
    **{n: getattr(line_queries, n) for n in dir(line_queries) if not n.startswith("_")},
    **{n: getattr(meter_queries, n) for n in dir(meter_queries) if not n.startswith("_")},
    **{n: getattr(text_queries, n) for n in dir(text_queries) if not n.startswith("_")},
}
TABLES = ["sensor_records", "line_records", "meter_rows", "socket_lines"]


def duckdb_rows(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, row)) for row in cur.fetchall()]


@pytest.mark.parametrize("name", sorted(oracle_queries()))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_query_matches_duckdb(spark, name, scale):
    folder = f"{data_root()}/{scale}"
    expected = duckdb_rows(folder, oracle_queries()[name])
    df = FUNCTIONS[name](spark, folder)
    assert_same(df, expected, list(expected[0].keys()) if expected else df.columns)
