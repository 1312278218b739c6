"""DuckDB expressions shared by the reference SQL of the jobs (lenient casts and missing values)."""


def lenient_int_sql(col: str) -> str:
    """DuckDB form of the lenient integer cast."""
    t = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    return (
        f"CASE WHEN regexp_matches({t}, '^[+-]?(\\d+\\.?\\d*|\\.\\d+)$') "
        f"THEN TRY_CAST(regexp_replace({t}, '^([+-]?)(\\d*)(\\.\\d*)?$', '\\10\\2') AS INTEGER) END"
    )


def lenient_double_sql(col: str) -> str:
    """DuckDB form of the lenient double cast."""
    t = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    return (
        f"CASE WHEN regexp_matches({t}, '^[+-]?((\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?|(?i:nan|inf|infinity))$') "
        f"THEN TRY_CAST({t} AS DOUBLE) END"
    )


def present_sql(col: str, is_float: bool) -> str:
    return f"({col} IS NOT NULL AND NOT isnan({col}))" if is_float else f"({col} IS NOT NULL)"
