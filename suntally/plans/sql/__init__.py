"""Reference DuckDB queries over the fleet's tables. Tests compare each plan's output with its query's result.

The queries favour readability over scalability and share no code with the plans. ``${name}`` includes another
file as a subquery; an enclosing ``WITH`` clause can override the tables that it reads.
"""

import re
from importlib.resources import files


def load_sql(name: str) -> str:
    """Load ``<name>.sql`` and recursively expand its includes."""
    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_sql(match[1])})", template)
