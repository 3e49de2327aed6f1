"""Reference DuckDB SQL that defines each query's expected result, without regard for scale.

The statements are stored in the ``sql`` directory of the package that implements them, read the
input tables as views of the same names, and return UTC timestamps. The tests validate the Spark
jobs against them.
"""

from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def statement(name: str) -> str:
    """Load the named SQL statement with its subqueries expanded."""
    return expand_subqueries(_SQL_FILES[name].read_text(encoding="utf-8"))


def has_statement(name: str) -> bool:
    """Return whether a query has reference SQL; estimates and fitted models do not."""
    return name in _SQL_FILES


def expand_subqueries(sql: str) -> str:
    """Replace every ``${name}`` placeholder with the named statement, as a subquery."""
    template = Template(sql)
    subqueries = {name: f"(\n{statement(name)})" for name in template.get_identifiers()}
    return template.safe_substitute(subqueries)
