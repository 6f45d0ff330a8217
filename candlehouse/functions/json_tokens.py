"""Strict JSON parsing on top of ``from_json``.

On its own, ``from_json`` ignores trailing text, cannot distinguish a missing key from a null value, and does not
report whether ``1.5`` was quoted. A single regex replacement therefore marks the text before parsing: strings get
a leading colon, and unquoted null, NaN and Infinity literals become strings with a trailing colon. Each value is
then parsed as a *token*, a string whose first character identifies its JSON type. A missing key is parsed as null:

    "5m" -> :5m        1.5 -> 1.5        null -> null:        NaN -> NaN:        true -> true
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from candlehouse.schemas import STRING, build_schema

MARKER = ":"

# Possessive quantifiers and an optional closing quote keep matching linear, even for truncated messages.
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_TOKEN_TO_MARK_PATTERN = rf'"({_STRING_BODY})"?|(null|NaN|-?Infinity)(?!\s*+:)'
# Matches the inserted markers inside an object or array token, or at the end of a marked literal.
_MARKED_TOKEN_PATTERN = rf'("):({_STRING_BODY}")|"([-\w]+):"|:\z'
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

ANY_KEYS_SCHEMA = MapType(STRING, STRING)


def schema_for_keys(*keys: str) -> StructType:
    """Build a schema that reads only the given keys. For duplicate JSON keys, the last value is used."""
    return build_schema(**{MARKER + key: STRING for key in keys}, guard=STRING)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once no matter how often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def parse_single_object(text: Column, schema: DataType) -> Column:
    """Parse ``text`` into tokens by marked key, or return null unless it is exactly one JSON object.

    A sentinel ``guard`` object is appended before parsing. Its key is unmarked, so the input cannot
    spoof it, and it is the second element only if exactly one value precedes it.
    """

    def extract_if_valid(parsed: Column) -> Column:
        values = parsed["values"]
        return F.when(
            parsed["error"].isNull() & F.get(values, 1)["guard"].isNotNull(), values[0]
        )

    marked = F.regexp_replace(text, _TOKEN_TO_MARK_PATTERN, '"$2:$1"')
    wrapped = F.concat(F.lit('{"values":['), marked, F.lit(',{"guard":1}]}'))
    return let(
        F.from_json(
            wrapped, build_schema(values=ArrayType(schema), error=STRING), _JSON_OPTIONS
        ),
        extract_if_valid,
    )


def parse_nested_object(token: Column, schema: DataType) -> Column:
    """Parse an object token into its nested tokens. Return null for any other token type."""
    return F.from_json(F.when(token.startswith("{"), token), schema)


def json_type(token: Column) -> Column:
    """Return 'string', 'null', 'boolean', 'object', 'array' or 'number'. NaN and infinities count as numbers."""
    return (
        F.when(token.startswith(MARKER), "string")
        .when(token.startswith("n"), "null")
        .when(token.isin("true", "false"), "boolean")
        .when(token.startswith("{"), "object")
        .when(token.startswith("["), "array")
        .otherwise("number")
    )


def is_number_or_null(token: Column) -> Column:
    """Check that a token's first character does not indicate a string, boolean, object or array."""
    return ~token.rlike(r"\A[:tf{\[]")


def as_text(token: Column) -> Column:
    """Return the contents of a string token, null for a JSON null, and the JSON text for any other type."""
    return F.when(token.startswith(MARKER), F.substr(token, F.lit(2))).when(
        token != "null:", F.regexp_replace(token, _MARKED_TOKEN_PATTERN, "$1$2$3")
    )


def as_number(token: Column) -> Column:
    """Cast a numeric token to double; other types give null. Spark itself quotes numbers that overflow a double."""
    return F.when(
        is_number_or_null(token), F.btrim(token, F.lit(':"')).try_cast("double")
    )
