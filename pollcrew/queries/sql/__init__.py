"""DuckDB reference implementations that the tests compare query results against.

Each file is a single SELECT, written for clarity rather than speed. It may read the input tables
and any other definitions listed by file name on its `-- uses:` line.
"""

from importlib.resources import files
from string import Template

_WHITESPACE_PATTERN = r"[\s\v\x85\pZ]+"

# Patterns shared by the SQL templates.
_CONSTANTS = {
    "space": f"'{_WHITESPACE_PATTERN}'",
    "outer_space": f"'^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$'",
    "time_formats": "['%m/%d/%Y %H:%M', '%m/%d/%Y %I:%M %p', '%Y-%m-%d %H:%M:%S']",
}

_DEPENDENCY_PREFIX = "-- uses:"


def build_statement(name: str, roster: str | None = None) -> str:
    """Build a self-contained statement for the named definition, with its dependencies as CTEs.

    The needs report scores the saved roster, unless `roster` names a definition to score instead.
    """
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files(__package__).joinpath(f"{cte_name}.sql").read_text(encoding="utf-8")
        for line in sql.splitlines():
            if line.startswith(_DEPENDENCY_PREFIX):
                for dependency in line.removeprefix(_DEPENDENCY_PREFIX).split():
                    add_cte(dependency)
        ctes.setdefault(
            cte_name,
            Template(sql).safe_substitute(_CONSTANTS, roster=roster or "saved_roster"),
        )

    if roster:
        add_cte(roster)
    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
