"""Reference SQL of the queries whose results SQL can state exactly.

Each ``sql/<name>.sql`` file is plain SQL over the landing tables
(``borrowers``, ``loans``, ``monthly_performance`` and the ``ecl_*``
parameter tables, registered as views under those names) computing what
the operator of the same name returns.  The test suite runs them on an
embedded SQL engine and compares the results with the Spark operators.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file shipped beside the operators."""
    folder = resources.files("loanlens.operators") / "sql"
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return out
