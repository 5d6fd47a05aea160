"""Reference SQL of the jobs, for DuckDB.

Each ``<job>.sql`` file beside a job's code states in plain SQL what the job
returns, over the tables registered as views under their names.  Tests run it
with DuckDB and compare the rows with the Spark job's.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGES = ("operators", "plans", "streaming")

# Failures and distinct failing rows per table and rule.
VIOLATION_SUMMARY = """
SELECT table_name, rule, count(*) AS failures, count(DISTINCT row_key) AS rows
FROM ({violations}) AS v GROUP BY table_name, rule
"""


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text."""
    root = Path(__file__).resolve().parent
    out: dict[str, str] = {}
    for package in _PACKAGES:
        for path in sorted((root / package).glob("*.sql")):
            out[path.stem] = path.read_text()
    out["reload_registry"] = out["load_registry"]
    out["violation_summary"] = VIOLATION_SUMMARY.format(violations=out["validate_registry"].rstrip().rstrip(";"))
    return out
