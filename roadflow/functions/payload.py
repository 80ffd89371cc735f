"""The wire format of a reading: ``{"monitor_id":"0117","speed":"081"}``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    concat,
    element_at,
    from_json,
    get,
    length,
    lit,
    lpad,
    md5,
    regexp_replace,
    struct,
    substring_index,
    to_json,
    transform,
    when,
)

from roadflow.functions.columns import ColumnOrName, to_column

# Producers pad IDs to four characters and speeds to three digits.
ID_WIDTH = 4
SPEED_WIDTH = 3

_CANONICAL_PAYLOAD_PATTERN = r'\A\{"monitor_id":"[0-9]+","speed":"[0-9]+"\}\z'
_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_JSON_KEY_PATTERN = "|".join(
    "".join(rf"(?:{letter}|\\u(?i:{ord(letter):04x}))" for letter in key)
    for key in ("monitor_id", "speed")
)
_NUMBER_FIELD = rf'("(?:{_JSON_KEY_PATTERN})"\s*:\s*)({_JSON_NUMBER})(?=\s*[,}}])'
_WRAPPER_SCHEMA = (
    "values array<struct<monitor_id: string, speed: string>>, _corrupt string"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_corrupt",
}


def encode_payload(monitor_id: ColumnOrName, speed: ColumnOrName) -> Column:
    """Encode a reading as a JSON payload. Values are zero-padded but never truncated."""
    return to_json(
        struct(
            _zero_pad(to_column(monitor_id), ID_WIDTH).alias("monitor_id"),
            _zero_pad(to_column(speed).cast("string"), SPEED_WIDTH).alias("speed"),
        )
    )


def decode_payload(payload: ColumnOrName) -> Column:
    """Decode to a struct of ``monitor_id`` and ``speed`` strings, or null if not a JSON object.

    Nearly all payloads are in canonical form and take a fast path that splits on quotes. Only the
    rest fall back to the slower JSON parser.
    """
    payload = to_column(payload)
    fast_path = struct(
        substring_index(substring_index(payload, '"', 4), '"', -1).alias("monitor_id"),
        substring_index(substring_index(payload, '"', -2), '"', 1).alias("speed"),
    )
    return when(payload.rlike(_CANONICAL_PAYLOAD_PATTERN), fast_path).otherwise(
        _parse_json_object(payload)
    )


def parse_speed(text: ColumnOrName) -> Column:
    """Parse ASCII digits with an optional plus sign as an int; null on other input or overflow."""
    text = to_column(text)
    return when(text.rlike(r"\A\+?[0-9]+\z"), text.try_cast("int"))


def _zero_pad(text: Column, width: int) -> Column:
    return when(length(text) < width, lpad(text, width, "0")).otherwise(text)


def _parse_json_object(payload: Column) -> Column:
    """Parse a payload that must be exactly one JSON object.

    ``from_json`` stops after the first value and would accept trailing garbage. To detect this, the
    payload is wrapped in an array, followed by a sentinel containing its digest. The sentinel is
    parsed as the second element only if the payload was a single well-formed value.

    The parser would normalize numbers (``-0`` to ``0``), so they are read from a copy in which they
    are quoted. Quoting corrupts nested values, so those are read from the original payload.
    """
    sentinel = md5(payload)

    def parse_with_sentinel(text: Column) -> Column:
        wrapped = concat(
            lit('{"values":['), text, lit(',{"speed":"'), sentinel, lit('"}]}')
        )
        return from_json(wrapped, _WRAPPER_SCHEMA, _STRICT_JSON_OPTIONS)

    def unwrap_if_valid(parsed: Column) -> Column:
        is_valid = parsed["_corrupt"].isNull() & (
            get(parsed["values"], 1)["speed"] == sentinel
        )
        return when(is_valid, get(parsed["values"], 0))

    def merge_variants(readings: Column) -> Column:
        quoted = readings[0]
        original = element_at(readings, -1)
        is_nested = original["monitor_id"].rlike(r"\A[\[{]")
        monitor_id = when(is_nested, original["monitor_id"]).otherwise(
            quoted["monitor_id"]
        )
        return quoted.withField("monitor_id", monitor_id)

    variants = array_distinct(
        array(regexp_replace(payload, _NUMBER_FIELD, '$1"$2"'), payload)
    )
    return transform(
        array(transform(transform(variants, parse_with_sentinel), unwrap_if_valid)),
        merge_variants,
    )[0]
