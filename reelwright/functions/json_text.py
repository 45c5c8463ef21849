"""Strict JSON parsing.

Spark's parsers stop after the first value and ignore trailing content. To detect it, the input is
wrapped in an array with its own hash appended as a checksum. The checksum is parsed as the second
element only if the input is exactly one JSON value.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    length,
    lit,
    regexp_count,
    regexp_replace,
    schema_of_variant,
    struct,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from reelwright.functions.common import with_bound_value

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Spark parses numbers with a fraction or exponent as doubles. To preserve precision, they are quoted
# and prefixed with this marker before parsing, then restored afterwards.
NUMBER_MARK = "number-5f0c1d7e9b:"
NEXT_FLOAT_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++|-?[0-9]++(?![.eE]))*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*+[,}\]])"
)


def json_fields(text: Column, field_names: Sequence[str]) -> Column:
    """Extract top-level fields into a struct, or return null unless the text is one well-formed JSON object.

    Strings are returned as is. Other values are returned as compact JSON with full numeric precision.
    """

    def restore_numbers(fields: Column, name: str) -> Column:
        restored = regexp_replace(
            fields[name], rf'"{NUMBER_MARK}([-+.0-9eE]+)"|\A{NUMBER_MARK}', "$1"
        )
        return (
            when(fields[name].contains(NUMBER_MARK), restored)
            .otherwise(fields[name])
            .alias(name)
        )

    def extract_if_valid(parsed: Column) -> Column:
        fields = get(parsed, 0)
        is_valid = (get(parsed, 1)["json_seal"] == checksum) & fields.isNotNull()
        return when(
            is_valid, struct(*[restore_numbers(fields, name) for name in field_names])
        )

    schema = f"ARRAY<STRUCT<{''.join(f'`{name}`: STRING, ' for name in field_names)}json_seal: STRING>>"
    checksum = xxhash64(text).cast("string")
    marked_json = regexp_replace(text, NEXT_FLOAT_PATTERN, f'$1"{NUMBER_MARK}$2"')
    wrapped_json = concat(
        lit("["), marked_json, lit(',{"json_seal":'), checksum, lit("}]")
    )
    return with_bound_value(
        from_json(wrapped_json, schema, STRICT_JSON), extract_if_valid
    )


def parse_json_variant(text: Column) -> Column:
    """Parse the text as a variant, or return null unless it is one well-formed JSON value."""
    checksum = xxhash64(text)
    parsed_array = try_parse_json(
        concat(lit("["), text, lit(","), checksum.cast("string"), lit("]"))
    )
    return with_bound_value(
        parsed_array,
        lambda parsed: when(
            try_variant_get(parsed, "$[1]", "bigint") == checksum,
            try_variant_get(parsed, "$[0]", "variant"),
        ),
    )


def json_object(text: Column) -> Column:
    """Parse the text as a variant, or return null unless it is one well-formed JSON object."""
    return when(text.rlike(r"\A\s*\{"), parse_json_variant(text))


def get_json_field(variant: Column, name: str) -> Column:
    """Return a field of a variant object, or null if it is missing."""
    return try_variant_get(variant, f"$.{name}", "variant")


def members(variant: Column) -> Column:
    """Convert a variant object to a map. Return null for any other type."""
    return try_variant_get(variant, "$", "map<string, variant>")


def as_string(variant: Column) -> Column:
    """Cast a variant holding a JSON string to a string. Return null for any other type."""
    return when(schema_of_variant(variant) == "STRING", variant.cast("string"))


def as_number(variant: Column) -> Column:
    """Cast a variant holding a JSON number to a double. Return null for any other type, including quoted numbers."""
    return when(
        schema_of_variant(variant).rlike("^(BIGINT|DECIMAL|DOUBLE)"),
        variant.try_cast("double"),
    )


def escaped_length(text: Column) -> Column:
    """Return the length of JSON text with each non-ASCII UTF-16 code unit counted as a six-character escape."""
    non_ascii_count = length(regexp_replace(text, r"[\x00-\x7F]+", ""))
    surrogate_pair_count = regexp_count(text, lit(r"[\x{10000}-\x{10FFFF}]"))
    return length(text) + 5 * non_ascii_count + 6 * surrogate_pair_count
