"""Strict parsing of JSON lines, each of which must contain exactly one object."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    concat,
    element_at,
    from_json,
    get,
    isnotnull,
    lit,
    map_keys,
    map_values,
    regexp_replace,
    replace,
    reverse,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, MapType, StructType

from orderloom.schemas import STRING, build_schema

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNumLen": str(2**31 - 1),
}
_SENTINEL_FIELD = "_seal"
_JSON_STRING_PATTERN = r'"((?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+)"'
_NEXT_STRING_PATTERN = rf'\G([^"]*+){_JSON_STRING_PATTERN}'
_ESCAPE_OR_CONTROL_PATTERN = r"[\\\x00-\x1f]"
_VALID_STRINGS_PATTERN = rf'\A(?:[^"]++|{_JSON_STRING_PATTERN})*+\z'

_UTC_OFFSET_PATTERN = r"Z|[+-]\d\d(?::?\d\d)?"
_FULL_TIMESTAMP_PATTERN = (
    rf"\A\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:{_UTC_OFFSET_PATTERN})\z"
)
# A date without dashes must include a time, otherwise any eight-digit number would match.
_DATE_PATTERN = r"(?=\d{4}-\d\d-|\d{8}T)(\d{4})-?(\d\d)-?(\d\d)"
_TIME_PATTERN = r"(\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?"
_ISO_TIMESTAMP_PATTERN = (
    rf"\A{_DATE_PATTERN}(?:[T ]{_TIME_PATTERN}({_UTC_OFFSET_PATTERN})?)?\z"
)


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only ASCII whitespace."""
    return ~line.rlike(r"\S")


def with_json_record(
    df: DataFrame, line: Column, schema: StructType, output_col: str
) -> DataFrame:
    """Add a struct column with the fields of ``schema``, null unless the line is one JSON object.

    Extra fields are ignored, and a type mismatch nulls only the affected field.
    """
    # Spark treats an invalid escape or a control character as a bad value and keeps parsing.
    valid_record = when(
        ~line.rlike(_ESCAPE_OR_CONTROL_PATTERN) | line.rlike(_VALID_STRINGS_PATTERN),
        col(output_col),
    )
    parsed = _with_parsed_object(
        df, line, build_schema(schema, **{_SENTINEL_FIELD: STRING}), output_col
    )
    return parsed.withColumn(output_col, valid_record)


def with_json_shape(df: DataFrame, line: Column, output_col: str) -> DataFrame:
    """Add a column with the line's shape, null unless the line is one JSON object.

    A shape is the top-level field names and value types; read it with :func:`parse_shape_fields`.
    Spark returns ``"1"`` and ``1`` as the same text, so every string is prefixed with a space
    before parsing.
    """
    # Without escapes every quote is a string delimiter, so adding a space after each one is safe.
    fast_path = when(~line.contains("\\"), replace(line, lit('"'), lit('" ')))
    padded_line = fast_path.otherwise(
        regexp_replace(line, _NEXT_STRING_PATTERN, '$1" $2"')
    )
    parsed = _with_parsed_object(
        df.withColumn(output_col, padded_line),
        col(output_col),
        MapType(STRING, STRING),
        output_col,
    )
    kinds = transform(map_values(output_col), _kind)
    shape = struct(map_keys(output_col).alias("names"), kinds.alias("kinds"))
    return parsed.withColumn(output_col, when(isnotnull(output_col), shape))


def parse_shape_fields(shape_col: str) -> Column:
    """Convert a shape to an array of (``name``, ``kind``). Duplicate keys use their last value."""
    names = col(shape_col)["names"]
    kinds = col(shape_col)["kinds"]

    def build_field(name: Column) -> Column:
        last_kind = element_at(kinds, -array_position(reverse(names), name).cast("int"))
        return struct(substr(name, lit(2)).alias("name"), last_kind.alias("kind"))

    return transform(array_distinct(names), build_field)


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Return null if invalid.

    A plain cast would also accept ``2025`` or ``10:15``, and would apply the session time zone.
    """
    expanded = regexp_replace(text, _ISO_TIMESTAMP_PATTERN, "$1-$2-$3T$4:$5:$6.$7$8")
    # Default missing time components to zero and a missing offset to UTC.
    zero_filled = regexp_replace(expanded, r"(?<=[T:.])(?!\d)", "00")
    normalised = when(
        text.rlike(_ISO_TIMESTAMP_PATTERN),
        regexp_replace(zero_filled, r"(\.\d+)\z", "$1Z"),
    )
    return (
        when(text.rlike(_FULL_TIMESTAMP_PATTERN), text)
        .otherwise(normalised)
        .try_cast("timestamp")
    )


def _with_parsed_object(
    df: DataFrame, line: Column, object_type: StructType | MapType, output_col: str
) -> DataFrame:
    """Parse a line as exactly one JSON object, rejecting trailing content.

    ``from_json`` stops after the first value and ignores trailing content. The line is therefore
    parsed as the first element of an array whose second element is a sentinel with the line's hash:
    the parser reaches the sentinel only if nothing follows the object. The array is a separate
    column, so the line is parsed only once however often the result is referenced.
    """
    line_hash = xxhash64(line).cast("string")
    wrapped_line = concat(
        lit("["), line, lit(f',{{"{_SENTINEL_FIELD}":"'), line_hash, lit('"}]')
    )
    return (
        df.withColumn(
            "_pair", from_json(wrapped_line, ArrayType(object_type), _STRICT_JSON)
        )
        .withColumn(
            output_col,
            when(get("_pair", 1)[_SENTINEL_FIELD] == line_hash, get("_pair", 0)),
        )
        .drop("_pair")
    )


def _kind(value: Column) -> Column:
    # The parser serialises every float with a decimal point, or in quotes if it overflows.
    return (
        when(value.isNull(), "null")
        .when(value.startswith(" "), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value.contains(".") | value.startswith('"'), "fraction")
        .otherwise("integer")
    )
