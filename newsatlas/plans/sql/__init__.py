"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<name>.sql`` file computes one job's result over views named after the input
tables. Tests run it in DuckDB and compare with the Spark job's rows.
"""

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def available():
    return sorted(p.stem for p in _HERE.glob("*.sql"))
