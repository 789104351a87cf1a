"""Every job with a SQL statement returns exactly the rows DuckDB computes from the raw tables."""
import os

import duckdb
import pytest

from compare import same_rows
from meterwise.plans import oracles, queries

TABLES = ("meter_readings", "meter_roster", "feeder_supply", "fault_cohorts", "saved_reports")
JOBS = sorted(oracles.oracle_statements())


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("job", JOBS)
def test_job_matches_sql_statement(spark, data_root, folder_name, job):
    folder = os.path.join(data_root, folder_name)
    if not os.path.exists(os.path.join(folder, "meter_readings.parquet")):
        pytest.skip("no tables in " + folder)
    want = _duck(folder).execute(oracles.statement(job)).fetchall()
    got = getattr(queries, job)(spark, folder).collect()
    ok, why = same_rows(want, got)
    assert ok, why
