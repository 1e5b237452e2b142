"""Schemaless JSON attributes, parsed as VARIANT to preserve the type of each value.

These expressions avoid higher-order functions so that they remain eligible for code generation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    explode,
    isnull,
    lit,
    octet_length,
    parse_json,
    regexp_extract_all,
    replace,
    schema_of_variant,
    substring,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)

from stowkeep.functions.json_scan import ALWAYS_PARSED_BYTES, scan_object
from stowkeep.workers import Rows, map_partitions

# Possessive quantifiers prevent a stack overflow on very long strings.
STRING_TOKEN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_ANY_TOKEN = STRING_TOKEN + r"|[\[\]{}]|[^\[\]{},:\s]++"

_END_SENTINEL = "end-of-text-7c1f0e52"

# Matches the start of a number that a VARIANT may not represent exactly.
_INEXACT_NUMBER = r"[:,\[]\s*+(?:-0|-?[0-9.]++[eE]|-?[0-9.]{38})"


def with_json_fields(
    df: DataFrame, json_col: str = "attributes", exact_numbers: bool = False
) -> DataFrame:
    """Parse `json_col` into a `map<string,variant>` column `fields`, null if not a JSON object.

    Long documents that Spark's parser rejects fall back to a Python scanner with no depth limit.
    For those rows, `fields` holds an outline (see `scan_object`) and `written` maps each key to
    its raw JSON value. With `exact_numbers`, documents whose numbers might be rounded also use
    the fallback.
    """
    may_need_fallback = octet_length(json_col) >= ALWAYS_PARSED_BYTES
    needs_fallback = may_need_fallback & isnull("fields")
    if exact_numbers:
        is_inexact = col(json_col).rlike(_INEXACT_NUMBER)
        needs_fallback = needs_fallback | is_inexact
        may_need_fallback = may_need_fallback | is_inexact

    def scan_partition(rows: Rows) -> Rows:
        for row in rows:
            yield row | dict(
                zip(("outline", "written"), scan_object(row[json_col]) or ())
            )

    fallback_df = (
        _parse_json_strict(df.where(may_need_fallback), json_col)
        .where(needs_fallback)
        .drop("fields")
    )
    schema = (
        f"{df.schema.toNullable().toDDL()}, outline string, written map<string,string>"
    )
    scanned_df = _parse_json_strict(
        map_partitions(fallback_df, scan_partition, schema), "outline"
    ).drop("outline")
    parsed_df = _parse_json_strict(df, json_col).where(~needs_fallback.eqNullSafe(True))
    return parsed_df.unionByName(scanned_df, allowMissingColumns=True)


def _parse_json_strict(df: DataFrame, json_col: str) -> DataFrame:
    """Parse `json_col` into `fields`, which is null if the JSON has trailing content.

    Spark's parser ignores anything after the first value. To detect this, the input is wrapped
    in a list with a sentinel, which is the second element only if there is no trailing content.
    """
    wrapped = try_parse_json(concat(lit("["), json_col, lit(f',"{_END_SENTINEL}"]')))
    is_fully_parsed = try_variant_get("fields", "$[1]", "string") == _END_SENTINEL
    fields = when(
        is_fully_parsed, try_variant_get("fields", "$[0]", "map<string,variant>")
    )
    # The optimizer doesn't inline through a generator, so each step is evaluated exactly once.
    for step in (wrapped, fields):
        df = df.withColumn("fields", explode(array(step)))
    return df


def json_type(json_text: Column) -> Column:
    """Return the type of a JSON value or token: string, number, boolean, null, list or object."""
    first_char = substring(json_text, 1, 1)
    return (
        when(first_char == '"', "string")
        .when(first_char == "[", "list")
        .when(first_char == "{", "object")
        .when(first_char == "n", "null")
        .when(first_char.isin("t", "f"), "boolean")
        .when(first_char.isNotNull(), "number")
    )


def string_value(value: Column) -> Column:
    """Return the decoded text of a VARIANT string, or null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def field(value: Column, key: str, data_type: str = "variant") -> Column:
    """Return a field of a VARIANT object, or null if it is missing or `value` is not an object."""
    return try_variant_get(value, f"$.{key}", data_type)


def tokenize_json(json_text: Column) -> Column:
    """Split valid JSON into brackets, braces, keys and scalars, in document order."""
    return regexp_extract_all(json_text, lit(_ANY_TOKEN), 0)


def nested_strings(value: Column) -> Column:
    """Return a VARIANT list's strings at any depth, plus placeholders starting with `0` or `[`.

    Removing all square brackets flattens nested lists in one step. Object braces are rewritten
    as brackets, so object contents stay nested and appear only as placeholders.
    """
    tokens = regexp_extract_all(to_json(value), lit(STRING_TOKEN + "|[{}]"), 0)
    # JSON strings can't contain raw newlines, so a brace after a newline is never inside a string.
    flattened = concat_ws(",\n", lit("[0"), tokens, lit("0]"))
    flattened = replace(
        replace(flattened, lit("\n{"), lit("[0")), lit("\n}"), lit("0]")
    )
    return parse_json(flattened).cast("array<string>")
