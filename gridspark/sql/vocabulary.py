"""Mappings from DuckDB types, functions and time format directives to their Spark equivalents."""

from __future__ import annotations

TYPE_NAMES = {
    **dict.fromkeys(["VARCHAR", "TEXT", "CHAR", "BPCHAR", "UUID", "JSON"], "STRING"),
    **dict.fromkeys(["TIMESTAMP", "DATETIME"], "TIMESTAMP_NTZ"),
    **dict.fromkeys(["DECIMAL", "NUMERIC"], "DECIMAL(18,3)"),
    **dict.fromkeys(["BLOB", "BYTEA"], "BINARY"),
    "TIMESTAMPTZ": "TIMESTAMP",
    "HUGEINT": "DECIMAL(38,0)",
    "UBIGINT": "DECIMAL(20,0)",
    "UINTEGER": "BIGINT",
    "INT8": "BIGINT",
    "INT4": "INT",
    "INT2": "SMALLINT",
    "FLOAT8": "DOUBLE",
    "FLOAT4": "FLOAT",
    "BOOL": "BOOLEAN",
}

# DuckDB rounds to the nearest integer when casting to these types. Floats round half to even;
# other types round half away from zero, as in Spark's casts to decimals.
INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "INTEGER", "BIGINT")
ROUND_TO_INTEGER = (
    "if(typeof({0}) IN ('double', 'float'), {cast}(rint(double({0})) AS DECIMAL(38,0)), "
    "{cast}({0} AS DECIMAL(38,0)))"
)

# DuckDB formats floats from 0.0001 up to 1e16 without scientific notation.
CAST_TO_STRING = """if(typeof({0}) <> 'double', string({0}), get(transform(array(string({0})), n -> CASE
    WHEN n NOT LIKE '%E%' THEN replace(lower(n), 'infinity', 'inf')
    WHEN n RLIKE 'E(-4|[7-9]|1[0-5])$' THEN format_number(double(n), '0.0####################')
    ELSE regexp_replace(n, '([.]0)?E.*', 'e') || format_string('%+03d', int(split_part(n, 'E', 2)))
    END), 0))"""

# DuckDB uses floating-point division, so dividing by zero returns infinity or NaN.
DIVISION = "coalesce(try_divide(({0}) * 1D, double({1})), ({0}) * power({1}, -1))"

FULL_MATCH = r"'\\A(?:' || {} || ')\\z'"

# Spark has functions with these names but different semantics.
UNSUPPORTED_FUNCTIONS = ("date_sub", "decode", "encode", "hash", "typeof")

RENAMED_FUNCTIONS = {
    "approx_quantile": "approx_percentile",
    "array_length": "array_size",
    "array_to_string": "array_join",
    "ends_with": "endswith",
    "json_keys": "json_object_keys",
    "list_append": "array_append",
    "list_max": "array_max",
    "list_min": "array_min",
    "list_reverse": "reverse",
    "list_sort": "array_sort",
    "list_value": "array",
    "quantile_cont": "percentile",
    "regexp_matches": "regexp_like",
    "regexp_split_to_array": "split",
    "starts_with": "startswith",
    "strlen": "octet_length",
    "strpos": "instr",
    "today": "current_date",
    "unnest": "explode",
    "week": "weekofyear",
}

# Templates for aggregating {value} with ORDER BY {key}, as (ascending, descending) pairs.
_LIST_AGGREGATE = "if(count(*){over} > 0, (%s).item, NULL)"
_SORTED_LIST_AGGREGATE = (
    _LIST_AGGREGATE
    % "sort_array(collect_list({distinct} struct({key}, {value} AS item)){over}, %s)"
)
ORDERED_AGGREGATES = {
    "first": ("min_by({value}, {key}){over}", "max_by({value}, {key}){over}"),
    "last": ("max_by({value}, {key}){over}", "min_by({value}, {key}){over}"),
    "list": (_SORTED_LIST_AGGREGATE % "true", _SORTED_LIST_AGGREGATE % "false"),
    "array_agg": (_SORTED_LIST_AGGREGATE % "true", _SORTED_LIST_AGGREGATE % "false"),
}

# Spark drops nulls in collect_list, and only provides population skewness and kurtosis.
_LIST_WITH_NULLS = (
    _LIST_AGGREGATE % "collect_list({distinct} struct({0} AS item)){over}"
)
_SAMPLE_SIZE = "double(count({0}){over})"
_SKEWNESS = f"try_divide(skewness({{0}}){{over}} * sqrt({_SAMPLE_SIZE} * ({_SAMPLE_SIZE} - 1)), {_SAMPLE_SIZE} - 2)"
_KURTOSIS = f"try_divide((({_SAMPLE_SIZE} + 1) * kurtosis({{0}}){{over}} + 6) * ({_SAMPLE_SIZE} - 1), ({_SAMPLE_SIZE} - 2) * ({_SAMPLE_SIZE} - 3))"

# Spark stops parsing JSON after the first value, so wrap the input to detect trailing content.
JSON_VALID = (
    """(CASE WHEN ({0}) IS NOT NULL THEN map_values(transform_values(from_json("""
    """concat('{{"value":[', {0}, '],"end of text":[]}}'), 'map<string,array<string>>', """
    """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')), """
    """(key, items) -> size(items))) <=> array(1, 0) END)"""
)
JSON_LENGTH = (
    "get(transform(array({0}), j -> nvl2(j, nvl(json_array_length(j), 0), NULL)), 0)"
)
JSON_TYPE = """get(transform(array({0}), json -> CASE
    WHEN json LIKE '{{%' THEN 'OBJECT' WHEN json LIKE '[%' THEN 'ARRAY'
    WHEN json LIKE '"%' THEN 'VARCHAR' WHEN json IN ('true', 'false') THEN 'BOOLEAN'
    WHEN json = 'null' THEN 'NULL' WHEN json RLIKE '^[0-9]+$' THEN 'UBIGINT'
    WHEN json RLIKE '^-[0-9]+$' THEN 'BIGINT' WHEN json IS NOT NULL THEN 'DOUBLE' END), 0)"""


def _with_type_guard(guard_expr: str, template: str) -> str:
    """Restrict `template` to the types that `guard_expr` accepts. The guard is never evaluated."""
    return f"if(typeof({guard_expr}) IS NULL, NULL, {template})"


def _series(start: str, stop: str, step: str) -> str:
    """Build SQL for an inclusive sequence, which is empty if `step` moves away from `stop`."""
    is_nonempty = f"({start}) = ({stop}) OR (({start}) + ({step}) > ({start})) = (({stop}) > ({start}))"
    sequence_expr = f"sequence({start}, {stop}, {step})"
    return f"(CASE {is_nonempty} WHEN true THEN {sequence_expr} WHEN false THEN array() END)"


def _build_slice_template(slice_func: str, size: str, first: str, last: str) -> str:
    """Build a template that slices {0} from `first` to `last`, inclusive.

    Indexes are 1-based; negative indexes count from the end.
    """
    start = f"greatest(if({first} < 0, {size} + {first} + 1, {first}), 1)"
    length = f"if({last} < 0, {size} + {last} + 1, {last}) - {start} + 1"
    return (
        f"{slice_func}({{0}}, {start} + 0 * ({first} + {last}), greatest({length}, 0))"
    )


def _build_time_bucket_overloads(origin: str, month_origin: str) -> list[str]:
    """Build overloads that return the start of the bucket of width {0} containing {1}.

    Covers day-time and year-month intervals, each with date and timestamp inputs.
    """
    timestamp = "CAST({1} AS TIMESTAMP_NTZ)"
    origin = f"CAST({origin} AS TIMESTAMP_NTZ)"
    width_seconds = "CAST({0} + INTERVAL '0' SECOND AS DECIMAL(18,6))"
    offset_seconds = (
        f"pmod(CAST({timestamp} - {origin} AS DECIMAL(18,6)), {width_seconds})"
    )
    width_months = "CAST({0} + INTERVAL '0' MONTH AS INT)"
    month = "trunc(date({1}), 'month')"
    first_month = f"trunc(date({month_origin}), 'month')"
    offset_months = f"pmod(int(months_between({month}, {first_month})), {width_months})"
    starts = (
        f"({timestamp} - {offset_seconds} * INTERVAL '1' SECOND)",
        f"add_months({month}, -{offset_months})",
    )
    templates = (
        _with_type_guard("unix_date({1})", "date(%s)"),
        "CAST(%s AS TIMESTAMP_NTZ)",
    )
    return [template % start for start in starts for template in templates]


_SERIES_ARGS_BY_ARITY = {
    1: ("0", "{0}", "1"),
    2: ("{0}", "{1}", "1"),
    3: ("{0}", "{1}", "{2}"),
}
_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"
_EPOCH_SECONDS = f"CAST(CAST({{0}} AS TIMESTAMP_NTZ) - {_EPOCH} AS DECIMAL(18,6))"

# In DuckDB's `substr`, position 0 precedes the string, and a negative length counts backwards.
_SUBSTRING_POSITION = "if(({1}) < 0, length({0}) + ({1}) + 1, {1})"
_SUBSTRING_START = f"greatest({_SUBSTRING_POSITION} + least({{2}}, 0), 1)"
_SUBSTRING = (
    f"substr({{0}}, {_SUBSTRING_START}, "
    f"{_SUBSTRING_POSITION} + if(({{2}}) < 0, 0, {{2}}) - {_SUBSTRING_START})"
)

# Candidate templates that `overloads` tries for each expression, most specific first.
OVERLOADS = {
    # Spark would convert floats to bigint and NaN to 0, and round on the decimal representation.
    "ceil": [
        _with_type_guard("({0}) DIV 1", "ceil({0})"),
        "if(abs({0}) < 5e15, ceil({0}), {0})",
    ],
    "floor": [
        _with_type_guard("({0}) DIV 1", "floor({0})"),
        "if(abs({0}) < 5e15, floor({0}), {0})",
    ],
    "round": [
        _with_type_guard("({0}) DIV 1", "round({0}, {1})"),
        "if(abs({0}) < 1e290, round(({0}) * power(10, {1})) / power(10, {1}), {0})",
    ],
    # Adding an interval promotes a date to a timestamp.
    "moment": [_with_type_guard("unix_date({0})", "CAST({0} AS TIMESTAMP_NTZ)"), "{0}"],
    "concat": ["flatten(array_compact({0}))", "{1}"],
    "difference": ["bigint(unix_date({0}) - unix_date({1}))", "{0} - {1}"],
    "element": [
        _with_type_guard("array_size({0})", "try_element_at({0}, nullif(int({1}), 0))"),
        "try_element_at({0}, {1})",
        _build_slice_template("substr", "length({0})", "({1})", "({1})"),
    ],
    "epoch": ["double(CAST(({0}) * 1 AS DECIMAL(18,6)))", f"double({_EPOCH_SECONDS})"],
    "epoch_ms": [
        f"timestampadd(MILLISECOND, ({{0}}) | 0L, {_EPOCH})",
        f"bigint(round({_EPOCH_SECONDS} * 1000))",
    ],
    "floor_division": ["((({0}) | 0) DIV (({1}) | 0))", DIVISION],
    "summand": ["positive({0})", _with_type_guard("NOT ({0})", "int({0})")],
    "length": ["bigint(array_size({0}))", "bigint(length({0}))"],
    "slice": [
        _build_slice_template("slice", "array_size({0})", "({1})", "({2})"),
        _build_slice_template("substr", "length({0})", "({1})", "({2})"),
    ],
    "time_bucket": _build_time_bucket_overloads("'2000-01-03'", "'2000-01-01'"),
    "time_bucket_from": _build_time_bucket_overloads("{2}", "{2}"),
}
OVERLOADED_FUNCTIONS = {
    ("array_slice", 3): "slice",
    ("ceil", 1): "ceil",
    ("epoch", 1): "epoch",
    ("epoch_ms", 1): "epoch_ms",
    ("floor", 1): "floor",
    ("len", 1): "length",
    ("length", 1): "length",
    ("list_extract", 2): "element",
    ("list_slice", 3): "slice",
    ("round", 2): "round",
    ("time_bucket", 2): "time_bucket",
    ("time_bucket", 3): "time_bucket_from",
}

_SPLIT = r"split({0}, '\\Q' || {1} || '\\E')"
_DATE_DIFF = "timestampdiff({unit}, date_trunc({0}, {1}), date_trunc({0}, {2}))"
_DAYS_SINCE_SUNDAY = "(dayofweek({0}) - 1)"
_DISCRETE_QUANTILE = "percentile_disc({1}) WITHIN GROUP (ORDER BY {0})"

# DuckDB writes backreferences in a replacement as \1; Spark expects $1.
_REPLACEMENT = r"regexp_replace(replace({2}, '$', '\\$'), '\\\\(\\d)', '\\$$1')"
REPLACE_ALL = "regexp_replace({0}, {1}, " + _REPLACEMENT + ")"
REPLACE_FIRST = (
    "regexp_replace({0}, '(?:' || {1} || ')(?<rest>(?s:.*))', "
    + _REPLACEMENT
    + " || '$' || '{{rest}}')"
)

# Templates for calls that need more than a rename, keyed by (name, arity). {over} is the
# placeholder for an aggregate's FILTER and OVER clauses.
REWRITTEN_FUNCTIONS = {
    **{
        ("generate_series", n): _series(*args)
        for n, args in _SERIES_ARGS_BY_ARITY.items()
    },
    **{
        ("range", n): f"array_remove({_series(*args)}, {args[1]})"
        for n, args in _SERIES_ARGS_BY_ARITY.items()
    },
    ("any_value", 1): "any_value({0}, true)",
    ("arg_max", 2): "max_by({0}, nvl2({0}, {1}, NULL))",
    ("arg_min", 2): "min_by({0}, nvl2({0}, {1}, NULL))",
    ("array_agg", 1): _LIST_WITH_NULLS,
    ("array_position", 2): "nullif(array_position({0}, {1}), 0)",
    ("avg", 1): "avg({distinct} ({0}) * 1D)",
    ("chr", 1): "decode(unhex(lpad(hex({0}), 8, '0')), 'UTF-32')",
    ("count", 0): "count(*)",
    ("date_add", 2): "(({0}) + ({1}))",
    ("date_diff", 3): _DATE_DIFF,
    ("date_trunc", 2): "CAST(date_trunc({0}, {1}) AS TIMESTAMP_NTZ)",
    ("dayname", 1): "date_format({0}, 'EEEE')",
    ("dayofweek", 1): _DAYS_SINCE_SUNDAY,
    ("dow", 1): _DAYS_SINCE_SUNDAY,
    ("flatten", 1): "flatten(array_compact({0}))",
    ("isfinite", 1): "(abs({0}) < double('inf'))",
    ("isinf", 1): "(abs({0}) = double('inf'))",
    ("isnan", 1): "(({0}) = double('nan'))",
    ("isodow", 1): "(weekday({0}) + 1)",
    ("isoyear", 1): "extract(YEAROFWEEK FROM {0})",
    ("json_valid", 1): JSON_VALID,
    ("kurtosis", 1): _KURTOSIS,
    ("left", 2): "left({0}, if(({1}) < 0, length({0}) + ({1}), {1}))",
    ("list", 1): _LIST_WITH_NULLS,
    ("list_contains", 2): "(array_position({0}, {1}) > 0)",
    ("list_distinct", 1): "array_distinct(array_compact({0}))",
    (
        "list_sort",
        2,
    ): "if(upper({1}) = 'DESC', sort_array({0}, false), array_sort({0}))",
    ("log", 1): "log10({0})",
    ("ltrim", 2): "trim(LEADING {1} FROM {0})",
    ("map", 2): "map_from_arrays({0}, {1})",
    ("microsecond", 1): "bigint(extract(SECOND FROM {0}) * 1000000)",
    ("millisecond", 1): "bigint(extract(SECOND FROM {0}) * 1000)",
    ("monthname", 1): "date_format({0}, 'MMMM')",
    ("quantile", 2): _DISCRETE_QUANTILE,
    ("quantile_disc", 2): _DISCRETE_QUANTILE,
    ("regexp_extract", 2): "regexp_extract({0}, {1}, 0)",
    ("regexp_extract_all", 2): "regexp_extract_all({0}, {1}, 0)",
    ("regexp_full_match", 2): f"regexp_like({{0}}, {FULL_MATCH.format('{1}')})",
    ("regexp_replace", 3): REPLACE_FIRST,
    ("right", 2): "right({0}, if(({1}) < 0, length({0}) + ({1}), {1}))",
    ("rtrim", 2): "trim(TRAILING {1} FROM {0})",
    ("second", 1): "bigint(extract(SECOND FROM {0}))",
    ("sha256", 1): "sha2({0}, 256)",
    ("skewness", 1): _SKEWNESS,
    ("split", 2): _SPLIT,
    ("string_agg", 1): "string_agg({0}, ',')",
    ("string_split", 2): _SPLIT,
    ("struct_extract", 2): "({0})[{1}]",
    ("substr", 3): _SUBSTRING,
    ("trim", 2): "btrim({0}, {1})",
    ("trunc", 1): "(({0}) - ({0}) % 1)",
    ("weekday", 1): _DAYS_SINCE_SUNDAY,
}

# Aliases for the functions above.
FUNCTION_ALIASES = {
    "argmax": "arg_max",
    "argmin": "arg_min",
    "array_contains": "list_contains",
    "array_distinct": "list_distinct",
    "ceiling": "ceil",
    "datediff": "date_diff",
    "datepart": "date_part",
    "group_concat": "string_agg",
    "list_concat": "concat",
    "list_position": "array_position",
    "listagg": "string_agg",
    "max_by": "arg_max",
    "mean": "avg",
    "min_by": "arg_min",
    "seconds": "second",
    "str_split": "string_split",
    "string_to_array": "string_split",
    "substring": "substr",
}

TIME_PARSERS = {
    "strptime": "to_timestamp_ntz({0}, {1})",
    "try_strptime": "CAST(try_to_timestamp({0}, {1}) AS TIMESTAMP_NTZ)",
}

# strftime directives mapped to Spark datetime patterns.
TIME_DIRECTIVES = {
    "%Y": "yyyy",
    "%y": "yy",
    "%m": "MM",
    "%-m": "M",
    "%b": "MMM",
    "%B": "MMMM",
    "%d": "dd",
    "%-d": "d",
    "%j": "DDD",
    "%a": "EEE",
    "%A": "EEEE",
    "%H": "HH",
    "%-H": "H",
    "%I": "hh",
    "%-I": "h",
    "%p": "a",
    "%M": "mm",
    "%-M": "m",
    "%S": "ss",
    "%-S": "s",
    "%f": "SSSSSS",
    "%%": "%",
}
COMPUTED_DIRECTIVES = {
    "%W": "lpad(string((dayofyear({0}) + 6 - weekday({0})) DIV 7), 2, '0')",
    "%U": "lpad(string((dayofyear({0}) + 7 - dayofweek({0})) DIV 7), 2, '0')",
    "%V": "lpad(string(weekofyear({0})), 2, '0')",
    "%G": "string(extract(YEAROFWEEK FROM {0}))",
    "%u": "string(weekday({0}) + 1)",
    "%w": "string(dayofweek({0}) - 1)",
}
