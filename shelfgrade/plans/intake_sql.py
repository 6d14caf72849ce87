"""Expected results of the input validation job, in DuckDB SQL."""

from shelfgrade.sources.schemas import TABLE_CONSTRAINTS, TableConstraints


def _build_violations_query(name: str, constraints: TableConstraints) -> str:
    rows_sql = (
        f"SELECT {'DISTINCT' if constraints.copies_allowed else ''} * FROM {name}"
    )
    duplicate_keys_sql = f"SELECT 1 FROM ({rows_sql}) GROUP BY {', '.join(constraints.key)} HAVING count(*) > 1"
    return f"""
    SELECT '{name}' AS input, count(*) AS rows,
        count(*) FILTER ({" OR ".join(f"{column} IS NULL" for column in constraints.required)}) AS incomplete_rows,
        {f"(SELECT count(*) FROM ({duplicate_keys_sql}))" if constraints.key else 0} AS ambiguous_keys
    FROM {name}"""


CHECK_INPUTS = " UNION ALL ".join(
    _build_violations_query(name, rules) for name, rules in TABLE_CONSTRAINTS.items()
)
