"""DuckDB SQL fragments shared by the ``*_sql`` modules.

Those modules hold reference queries written for simplicity rather than scale. They share no code
with the Spark operators, so they provide an independent check of the results.
"""

AS_OF = "TIMESTAMPTZ '2025-06-10 12:00:00+00'"
MONTH_AGO = "TIMESTAMPTZ '2025-05-11 12:00:00+00'"
TODAY = "DATE '2025-06-10'"
RANGES = "(VALUES ('week', 7), ('month', 30), ('quarter', 90)) ranges(time_range, range_days)"
KEY = "user_id, ts, data_type, metric_name"


def utc_date(ts: str = "ts") -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"make_timestamp(epoch_us({ts}))::DATE"


def utc_midnight(day: str) -> str:
    """Return SQL for the timestamp at midnight UTC on a date."""
    return f"make_timestamptz(epoch_us({day}::TIMESTAMP))"


def try_parse_json(text: str = "value_json") -> str:
    """Return SQL that parses text as JSON, yielding null if it is malformed."""
    return f"try_cast({text} AS JSON)"


def decoded(text: str = "value_json") -> str:
    """Return SQL that parses JSON, treating a top-level string as double-encoded JSON."""
    value = try_parse_json(text)
    return f"if(json_type({value}) = 'VARCHAR', try_cast({value} ->> '$' AS JSON), {value})"


def kind(value: str) -> str:
    """Return SQL for the type name of a JSON value."""
    return f"""CASE WHEN json_type({value}) IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN 'number'
        WHEN json_type({value}) = 'VARCHAR' THEN 'string' ELSE lower(json_type({value})) END"""


def number(value: str, *, text: bool = False, boolean: bool = False) -> str:
    """Return SQL casting JSON numbers, and optionally numeric strings and booleans, to double."""
    content = f"(({value}) ->> '$')"
    return rf"""CASE {kind(value)}
        WHEN 'number' THEN try_cast({content} AS DOUBLE)
        WHEN 'string' THEN if(
            {text} AND regexp_full_match({content}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'),
            try_cast({content} AS DOUBLE), NULL)
        WHEN 'boolean' THEN if({boolean}, ({content} = 'true')::INT, NULL) END"""


def string(value: str) -> str:
    """Return SQL that unquotes a JSON string, yielding null for other types."""
    return f"if(json_type({value}) = 'VARCHAR', ({value}) ->> '$', NULL)"


def single_numeric_member(text: str = "value_json") -> str:
    """Return SQL for a JSON object's numeric field, yielding null unless it has exactly one."""
    numbers = f"list_filter(json_extract({try_parse_json(text)}, '$.*'), lambda m: {kind('m')} = 'number')"
    return f"if(len({numbers}) = 1, try_cast({numbers}[1] AS DOUBLE), NULL)"


def normalize_json(value: str) -> str:
    """Return SQL that serializes JSON to match Spark: compact, with sorted keys and no ``.0``."""
    string_or_whole_number = r"""("(?:[^"\\]|\\.)*")|(\d)\.0($|[,\]}])"""
    text = f"json_normalize({value})::VARCHAR"
    return rf"regexp_replace({text}, '{string_or_whole_number}', '\1\2\3', 'g')"


def snap_to_zero(value: str) -> str:
    """Return SQL that replaces near-zero values with zero."""
    return f"if(abs({value}) < 1e-6, 0, {value})::DOUBLE"


def pearson(x: str, y: str, min_pairs: int) -> str:
    """Return a SQL aggregate for Pearson's r over non-null pairs.

    The result is null if there are fewer than ``min_pairs`` pairs or either input is constant.
    """
    return f"""if(regr_count({x}, {y}) >= {min_pairs}
        AND count(DISTINCT {x}) FILTER ({y} IS NOT NULL) > 1
        AND count(DISTINCT {y}) FILTER ({x} IS NOT NULL) > 1,
        {snap_to_zero(f"corr({x}, {y})")}, NULL)"""
