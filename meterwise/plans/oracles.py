"""DuckDB statements that state exactly what some jobs return.

Each ``sql/<job>.sql`` file holds the final SELECT of one job and names the
shared building blocks it needs (``-- needs: readings filled ...``); the
blocks (``sql/_<block>.sql``) are common table expressions over the raw
tables ``meter_readings``, ``meter_roster``, ``feeder_supply`` and
``fault_cohorts``.  Tests run these statements in DuckDB and compare them
with the Spark jobs.
"""
from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")
# Building blocks in dependency order.
BLOCKS = ("readings", "roster", "supply", "filled", "hourly", "alerts", "votes", "onsets")


def _read(name: str) -> str:
    with open(os.path.join(SQL_DIR, name), encoding="utf-8") as f:
        return f.read()


def statement(job: str) -> str:
    body = _read(f"{job}.sql")
    first, _, rest = body.partition("\n")
    needs = set(first.replace("-- needs:", "").split()) if first.startswith("-- needs:") else set()
    if "votes" in needs:
        needs |= {"roster", "hourly", "alerts"}
    if "alerts" in needs:
        needs.add("filled")
    if "hourly" in needs:
        needs |= {"readings", "supply", "filled"}
    if "filled" in needs:
        needs.add("readings")
    ctes = [_read(f"_{b}.sql").strip() for b in BLOCKS if b in needs]
    head = ("WITH " + ",\n".join(ctes) + "\n") if ctes else ""
    return head + rest.strip()


def oracle_statements() -> dict[str, str]:
    jobs = sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql") and not f.startswith("_"))
    return {job: statement(job) for job in jobs}
