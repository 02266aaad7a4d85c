"""Reference SQL (DuckDB dialect) for the audits, used by the tests."""

from starmart.schemas import STAGING


def _pk(table: str, key: str) -> str:
    return f"""
SELECT '{table}' AS table_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS row_count,
       CAST(coalesce(sum(n) FILTER (WHERE k IS NULL), 0) AS BIGINT) AS null_keys,
       CAST(count(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS BIGINT) AS duplicate_values,
       CAST(coalesce(sum(n - 1) FILTER (WHERE k IS NOT NULL AND n > 1), 0) AS BIGINT)
         AS excess_rows
FROM (SELECT {key} AS k, count(*) AS n FROM {table} GROUP BY {key})"""


PRIMARY_KEY_AUDIT_SQL = " UNION ALL ".join(_pk(s.name, s.key) for s in STAGING)


def _fk(child: str, column: str, parent: str, key: str) -> str:
    return f"""
SELECT '{child}.{column}' AS child, '{parent}.{key}' AS parent,
       CAST(count(*) FILTER (WHERE c.{column} IS NULL) AS BIGINT) AS null_rows,
       CAST(count(*) FILTER (WHERE c.{column} IS NOT NULL AND c.{column} NOT IN
            (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL)) AS BIGINT) AS orphan_rows,
       CAST(count(DISTINCT c.{column}) FILTER (WHERE c.{column} IS NOT NULL AND c.{column}
            NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL)) AS BIGINT)
         AS orphan_values
FROM {child} c"""


FOREIGN_KEY_AUDIT_SQL = " UNION ALL ".join(
    _fk(s.name, col, parent, key) for s in STAGING for col, parent, key in s.foreign_keys)


def _violations(table: str, key: str, column: str, max_length: int) -> str:
    return f"""
SELECT '{table}' AS table_name, {key} AS row_key, '{column}' AS column_name,
       CAST(length({column}) AS INTEGER) AS length, {max_length} AS max_length
FROM {table} WHERE length({column}) > {max_length}"""


STAGING_QUARANTINE_SQL = " UNION ALL ".join(
    _violations(s.name, s.key, c.name, c.max_length) for s in STAGING for c in s.bounded)
