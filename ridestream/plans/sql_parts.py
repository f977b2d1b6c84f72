"""Pieces of the DuckDB statements: permissive JSON field access and event-time parsing.

Field access reads column ``js``: the payload text when it is a well-formed
JSON object, else null (so malformed text never reaches a JSON function).

They mirror Spark's ``from_json`` rules (strings verbatim, numbers as text,
doubles from numbers or the NaN/Infinity strings, anything else null) and the
event-time rules of ``ridestream.functions.event_time``.
"""

from __future__ import annotations

OBJ = "is_obj"
NUMBER_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"


def text(path: str) -> str:
    return (
        f"CASE WHEN {OBJ} THEN CASE json_type(js, '{path}') "
        f"WHEN 'VARCHAR' THEN json_extract_string(js, '{path}') "
        f"WHEN 'BIGINT' THEN CAST(json_extract(js, '{path}') AS VARCHAR) "
        f"WHEN 'UBIGINT' THEN CAST(json_extract(js, '{path}') AS VARCHAR) END END"
    )


def double(path: str) -> str:
    return (
        f"CASE WHEN {OBJ} THEN CASE WHEN json_type(js, '{path}') IN {NUMBER_TYPES} "
        f"THEN CAST(json_extract(js, '{path}') AS DOUBLE) "
        f"WHEN json_type(js, '{path}') = 'VARCHAR' THEN CASE json_extract_string(js, '{path}') "
        "WHEN 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN '+NaN' THEN CAST('NaN' AS DOUBLE) WHEN '-NaN' THEN CAST('NaN' AS DOUBLE) "
        "WHEN 'Infinity' THEN CAST('Infinity' AS DOUBLE) WHEN '+Infinity' THEN CAST('Infinity' AS DOUBLE) "
        "WHEN '+INF' THEN CAST('Infinity' AS DOUBLE) WHEN '-Infinity' THEN CAST('-Infinity' AS DOUBLE) "
        "WHEN '-INF' THEN CAST('-Infinity' AS DOUBLE) END END END"
    )


ISO = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(?:\.(\d{1,9}))?(Z|[+-]\d{2}:\d{2})?$"


def event_time(col: str) -> str:
    t = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"

    def g(i: int) -> str:
        return f"regexp_extract({t}, '{ISO}', {i})"

    local = f"try_strptime({g(1)} || ' ' || {g(2)} || '.' || substr(rpad({g(3)}, 6, '0'), 1, 6), '%Y-%m-%d %H:%M:%S.%f')"
    zone = g(4)
    offset_min = (
        f"CASE WHEN {zone} IN ('', 'Z') THEN 0 ELSE (CASE WHEN substr({zone}, 1, 1) = '-' THEN -1 ELSE 1 END) * "
        f"(CAST(substr({zone}, 2, 2) AS INTEGER) * 60 + CAST(substr({zone}, 5, 2) AS INTEGER)) END"
    )
    return (
        f"CASE WHEN regexp_matches({t}, '{ISO}') THEN {local} - to_minutes(CAST({offset_min} AS BIGINT)) "
        f"WHEN regexp_matches({t}, '^\\d{{1,15}}$') THEN make_timestamp(CAST({t} AS BIGINT) * 1000) END"
    )




def payload(col: str = "value") -> str:
    """Payload bytes as text; a 0xFF byte (never valid UTF-8) becomes U+FFFD, as in Spark."""
    fixed = f"unhex(regexp_replace(hex({col}), '((?:[0-9A-F]{{2}})*?)FF', '\\1EFBFBD', 'g'))"
    return f"CASE WHEN {col} IS NULL THEN NULL WHEN try(decode({col})) IS NOT NULL THEN decode({col}) ELSE try(decode({fixed})) END"


def finite_positive(col: str) -> str:
    return f"({col} IS NOT NULL AND NOT isnan({col}) AND {col} > 0 AND {col} < CAST('Infinity' AS DOUBLE))"
