"""Strict, typed parsing of JSON fields using only built-in expressions.

Fields are parsed from their raw text, whether encoded as JSON strings or numbers, so the phone number
``555.10`` keeps its trailing zero and monetary values are never cast to double. A non-null value that
cannot be parsed as its column's type is invalid and becomes null.

``with_parsed_json`` works around four limitations of ``from_json``:

* It ignores trailing content after the first value. The input is therefore parsed as an array element
  followed by a sentinel, which is the second element only if the input is exactly one value.
* It recovers from some syntax errors the same way as from type mismatches. The few records that
  trigger either are reparsed with a schema that accepts any field.
* It reformats numbers (``12345678.90`` becomes ``1.23456789E7``). Such numbers are quoted before parsing.
* It does not distinguish the string ``"true"`` from the boolean ``true``, or ``"[]"`` from ``[]``. Such
  strings are escaped with a leading colon, which the string parser strips.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from keyferry.functions.expressions import epoch_micros, timestamp_literal

FIELD_MAP = "map<string,string>"

_SENTINEL = "kf#9c41"
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_REFORMATTED_NUMBER = (
    r"(?:-?+(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][+-]?\d++)?|-0)\s*+[,}]"
)
_AMBIGUOUS_STRING = r'"(?:[\[{:]|true"|false"|[a-z]*+\\u00(?:3[aA]|[5-7]))'
# A quote after a word character always closes a string, so the matched colon is never inside a string.
_VALUE_TO_ESCAPE = (
    rf'"(?<=\w")\s*+:(?=\s*+(?:{_AMBIGUOUS_STRING}|{_REFORMATTED_NUMBER}))'
    rf'(?:(?=\s*+")(?<=(:))\s*+"({_STRING_BODY})"|\s*+([-+.eE\d]++))'
)
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    f" 'maxStringLen', '{2**31 - 1}', 'maxNumLen', '{2**31 - 1}', 'maxNestingDepth', '{2**31 - 1}',"
    " 'columnNameOfCorruptRecord', 'rejected')"
)

_INTEGER = r"^-?\d++\z"
_MONEY = r"^-?\d++(?:\.\d++)?\z"
_DATE_AND_TIME = r"^(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_ZONED_TIME = _DATE_AND_TIME + r"(?:Z|[+-]\d\d:\d\d)\z"
_UNZONED_TIME = _DATE_AND_TIME + r"\z"
_MIN_EPOCH_MICROS = epoch_micros(datetime.min)
_MAX_EPOCH_MICROS = epoch_micros(datetime.max)


def with_parsed_json(
    df: DataFrame,
    json_expr: str,
    output_col: str,
    fields: str | None = None,
    keep_spelling: bool = True,
) -> DataFrame:
    """Parse ``json_expr`` into ``output_col``, which is null unless the input is exactly one well-formed object.

    The result is a ``FIELD_MAP``, or a struct of the declared ``fields``. Leaf values are raw strings to pass
    to ``parse_as``. Callers that read no string or decimal fields can disable ``keep_spelling`` to skip
    a regex pass over the input.
    """
    if keep_spelling:
        json_expr = (
            f"""regexp_replace({json_expr}, r'{_VALUE_TO_ESCAPE}', '":"$1$2$3"')"""
        )
    element_schema = f"struct<{fields},seal:string>" if fields else FIELD_MAP
    array_parts = f"""'[', {json_expr}, ',{{"seal":"{_SENTINEL}"}}]'"""
    schema = f"struct<`{_SENTINEL}`:array<{element_schema}>,rejected:string>"
    parsed = f"""from_json(concat('{{"{_SENTINEL}":', {array_parts}, '}}'), '{schema}', {_STRICT_JSON_OPTIONS})"""
    is_well_formed = f"from_json(concat({array_parts}), 'array<{FIELD_MAP}>', {_STRICT_JSON_OPTIONS}) IS NOT NULL"
    elements = f"parsed['{_SENTINEL}']"
    is_valid = f"get({elements}, 1)['seal'] = '{_SENTINEL}' AND (parsed.rejected IS NULL OR {is_well_formed})"
    result = (
        f"transform(array({parsed}), parsed -> IF({is_valid}, {elements}[0], NULL))"
    )
    # The generator blocks predicate pushdown, so the JSON is parsed only once regardless of how the result is used.
    return df.selectExpr("*", f"explode({result}) AS {output_col}")


def parse_as(raw: str, column_type: str) -> str:
    """Parse a raw value as ``column_type`` (string, timestamp, int, bigint or decimal); null if invalid."""
    if column_type == "string":
        return _parse_string(raw)
    if column_type == "timestamp":
        # The lambda excludes the projection from whole-stage codegen, which would inline every column's parser
        # into one method too large for the JVM to compile. Avoiding this halves the cost of parsing values.
        return f"transform(array({raw}), text -> {_parse_timestamp('text')})[0]"
    pattern = _MONEY if column_type.startswith("decimal") else _INTEGER
    return f"IF({raw} RLIKE r'{pattern}', try_cast({raw} AS {column_type}), NULL)"


def from_epoch_millis(millis: str) -> str:
    """Convert epoch milliseconds to a timestamp; null outside the years 1 to 9999."""
    in_range = f"{millis} >= {_MIN_EPOCH_MICROS // 1000} AND {millis} <= {_MAX_EPOCH_MICROS // 1000}"
    return f"IF({in_range}, timestamp_millis({millis}), NULL)"


def blank_strings(json_expr: str) -> str:
    """Replace every string field value with an empty string. Parse the result for use with ``json_type``."""
    key_value_pattern = rf'("{_STRING_BODY}")(?:(\s*+:\s*+)("){_STRING_BODY}")?'
    return f"regexp_replace({json_expr}, r'{key_value_pattern}', '$1$2$3$3')"


def json_type(blanked_raw: str) -> str:
    """Classify a raw value parsed from ``blank_strings`` output as ``null``, ``string``, ``number`` or ``other``."""
    return (
        f"CASE WHEN {blanked_raw} IS NULL THEN 'null' WHEN {blanked_raw} = '' THEN 'string'"
        f" WHEN {_is_structure_or_boolean(blanked_raw)} THEN 'other' ELSE 'number' END"
    )


def _is_structure_or_boolean(raw: str) -> str:
    return f"(startswith({raw}, '[') OR startswith({raw}, '{{') OR {raw} IN ('true', 'false'))"


def _parse_string(raw: str) -> str:
    return f"IF({_is_structure_or_boolean(raw)}, NULL, substr({raw}, IF(startswith({raw}, ':'), 2, 1)))"


def _parse_timestamp(raw: str) -> str:
    """Parse epoch microseconds or an ISO timestamp (UTC by default) within the years 1 to 9999."""
    zoned_ts = f"try_cast({raw} AS timestamp)"
    micros = f"try_cast({raw} AS bigint)"
    # A UTC offset can only push the timestamp out of range on the first or last supported day.
    zoned_in_range = (
        f"({raw} > '0001-01-02' OR {zoned_ts} >= {timestamp_literal(datetime.min)})"
        f" AND ({raw} < '9999-12-31' OR {zoned_ts} <= {timestamp_literal(datetime.max)})"
    )
    return (
        f"CASE WHEN {raw} RLIKE r'{_ZONED_TIME}' AND {zoned_in_range} THEN {zoned_ts}"
        f" WHEN {raw} RLIKE r'{_INTEGER}' AND {micros} >= {_MIN_EPOCH_MICROS} AND {micros} <= {_MAX_EPOCH_MICROS}"
        f" THEN timestamp_micros({micros})"
        f" WHEN {raw} RLIKE r'{_UNZONED_TIME}' THEN try_cast(concat({raw}, 'Z') AS timestamp) END"
    )
