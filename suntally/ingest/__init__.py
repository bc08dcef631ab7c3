"""Parse raw captures into readings.

Invalid input never raises an error. Each row gets a ``verdict``: ``'ok'``, or the name of the first failed check.
"""

OK = "ok"
ACCEPTED_SQL = f"verdict = '{OK}'"
REJECTED_SQL = f"verdict <> '{OK}'"


def first_failure_sql(checks: dict[str, str]) -> str:
    """Build SQL that returns the name of the first check whose failure condition is true, otherwise ``'ok'``."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in checks.items()
    )
    return f"CASE {when_clauses} ELSE '{OK}' END"


def chained_verdict_sql(checks: dict[str, str]) -> str:
    """Build SQL that applies ``checks`` to accepted rows and preserves the verdict of rejected rows."""
    return f"IF({REJECTED_SQL}, verdict, {first_failure_sql(checks)})"
