"""Plain SQL statements of what the core tables hold, kept beside the Spark code.

They state results in DuckDB's SQL dialect over the same Parquet tables, so the
Spark plans can be checked against an independent formulation.
"""

from __future__ import annotations

from importlib import resources


def _text(package: str, name: str) -> str:
    return resources.files(package).joinpath(name).read_text(encoding="utf-8")


def harmonized_lines_sql() -> str:
    """Harmonized report lines; reads report_rows and report_files."""
    return _text("casestar.sources", "harmonized_lines.sql")


def named_statements(package: str, file_name: str) -> dict[str, str]:
    """The statements of a SQL file, each introduced by a '-- name: <name>' line."""
    out: dict[str, str] = {}
    name, lines = None, []
    for line in _text(package, file_name).splitlines():
        if line.startswith("-- name:"):
            if name:
                out[name] = "\n".join(lines).strip().rstrip(";")
            name, lines = line.split(":", 1)[1].strip(), []
        else:
            lines.append(line)
    if name:
        out[name] = "\n".join(lines).strip().rstrip(";")
    return out


def clean_rows_sql() -> dict[str, str]:
    """``standardized`` (reads ``harmonized``) and ``clean`` (reads ``standardized``)."""
    return named_statements("casestar.operators", "clean_rows.sql")


def star_table_sql() -> dict[str, str]:
    """dim_location, dim_date, fact_cases and daily_new_by_country statements by name."""
    return named_statements("casestar.operators", "star_tables.sql")


def derived_query_sql() -> dict[str, str]:
    """Statements of the roll-ups, series and audits, over the core views."""
    return named_statements("casestar.operators", "derived_queries.sql")


def with_views(final: str, views: list[tuple[str, str]]) -> str:
    """One statement: ``final`` preceded by the named views as common table expressions."""
    ctes = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in views)
    return f"WITH {ctes}\nSELECT * FROM (\n{final}\n) AS result"


def core_views() -> list[tuple[str, str]]:
    """The chain harmonized -> standardized -> clean -> dimensions -> fact -> daily."""
    star = star_table_sql()
    clean = clean_rows_sql()
    return [
        ("harmonized", harmonized_lines_sql()),
        ("standardized", clean["standardized"]),
        ("clean", clean["clean"]),
        ("dim_location", star["dim_location"]),
        ("dim_date", star["dim_date"]),
        ("fact_cases", star["fact_cases"]),
        ("daily", star["daily_new_by_country"]),
        ("compat_staging", _text("casestar.plans", "compat_staging.sql").strip().rstrip(";")),
    ]


def job_result_sql() -> dict[str, str]:
    """Statements of what the table-writing jobs leave behind, over the core views."""
    return named_statements("casestar.plans", "job_results.sql")
