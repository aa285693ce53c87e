"""JSON parsing with strict syntax validation and per-field tolerance of type mismatches.

On its own, `from_json` ignores content after the first value, returns the same struct for `{}`
and malformed input, drops a whole array for one invalid element, and keeps the earlier value of
a duplicate key when the last has the wrong type. These expressions handle those cases.
"""

import secrets
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_MISFIT, _SEAL = "_misfit", "_seal"
# Randomized to prevent injection: with a known key, input could close the envelope and open another.
_ENVELOPE = f"_{secrets.token_hex(8)}"
_STRING_MARKER = "'"
_STRING_BODY_PATTERN = r'[^"\\]*+(?:\\.[^"\\]*+)*+'


def is_object(text: Column) -> Column:
    """Check whether `text` is exactly one complete JSON object. Never null."""
    entries = F.from_json(
        _wrap_with_checksum(text), f"array<struct<{_SEAL}:string>>", _STRICT
    )
    return _evaluate_once(entries, lambda parsed: _has_valid_checksum(parsed, text))


def decode(text: Column, schema: StructType) -> Column:
    """Parse a single JSON object into a struct, returning null for any other input.

    Keys are case-sensitive, unknown keys are ignored and duplicate keys use the last value. A type
    mismatch, such as a quoted number, nulls only that field. An object that matches the schema is
    validated and typed in one parse; only other inputs use the slower field-by-field fallback.
    """
    entries_type = ArrayType(
        StructType([*schema.fields, StructField(_SEAL, StringType())])
    )
    envelope_schema = StructType(
        [StructField(_ENVELOPE, entries_type), StructField(_MISFIT, StringType())]
    )
    wrapped = F.concat(
        F.lit(f'{{"{_ENVELOPE}":'), _wrap_with_checksum(text), F.lit("}")
    )
    envelope = F.from_json(
        wrapped, envelope_schema, {**_STRICT, "columnNameOfCorruptRecord": _MISFIT}
    )

    def unwrap_or_reparse(parsed: Column) -> Column:
        is_valid = parsed[_MISFIT].isNull() & _has_valid_checksum(
            parsed[_ENVELOPE], text
        )
        value = F.get(parsed[_ENVELOPE], 0).dropFields(_SEAL)
        return F.when(is_valid, value).when(
            is_object(text), _convert(mark_strings(text), schema)
        )

    return _evaluate_once(envelope, unwrap_or_reparse)


def shape(text: Column) -> Column:
    """Replace each string value and digit sequence in valid JSON with zero, preserving keys."""
    prefix_pattern = rf'\G(?<before>(?:[^"\d-]++|"{_STRING_BODY_PATTERN}"\s*+:)*+)'
    value_pattern = rf'(?:(?<quote>"){_STRING_BODY_PATTERN}"|-?\d++)'
    return F.regexp_replace(
        text, prefix_pattern + value_pattern, "${before}${quote}0${quote}"
    )


def mark_strings(text: Column) -> Column:
    """Prefix every JSON string with a marker so that `"7"` and `7` differ when read as text."""
    trimmed = F.ltrim(text, F.lit(" \t\r\n"))
    return F.regexp_replace(
        trimmed, f'"({_STRING_BODY_PATTERN})"', f'"{_STRING_MARKER}$1"'
    )


def members(marked_json: Column) -> Column:
    """Return the `key` and marked `value` of each member of a marked object; null for non-objects."""

    def deduplicate_keys(entries: Column) -> Column:
        unique_entries = F.filter(
            entries, lambda e, i: F.array_position(entries["key"], e["key"]) == i + 1
        )
        return F.transform(
            unique_entries, lambda e: e.withField("key", F.substr(e["key"], F.lit(2)))
        )

    parsed = _parse_container(marked_json, "{", "map<string,string>")
    return _evaluate_once(F.reverse(F.map_entries(parsed)), deduplicate_keys)


def kind(marked_json: Column) -> Column:
    """Return a marked value's type: string, object, array, boolean, integer, fraction or null."""
    return (
        F.when(marked_json.isNull(), "null")
        .when(marked_json.startswith(_STRING_MARKER), "string")
        .when(marked_json.startswith("{"), "object")
        .when(marked_json.startswith("["), "array")
        .when(marked_json.isin("true", "false"), "boolean")
        .when(marked_json.rlike(r"^-?\d+$"), "integer")
        .otherwise("fraction")
    )


def _wrap_with_checksum(text: Column) -> Column:
    """Wrap the text in a JSON array, followed by an entry containing its checksum.

    That entry parses as the second element only if the text is complete with no trailing content.
    """
    checksum = F.xxhash64(text).cast("string")
    return F.concat(F.lit("["), text, F.lit(f',{{"{_SEAL}":'), checksum, F.lit("}]"))


def _has_valid_checksum(entries: Column, text: Column) -> Column:
    checksum = F.xxhash64(text).cast("string")
    return F.get(entries, 0).isNotNull() & F.get(entries, 1)[_SEAL].eqNullSafe(checksum)


def _convert(marked_json: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        string_schema = StructType(
            [
                StructField(_STRING_MARKER + name, StringType())
                for name in data_type.names
            ]
        )

        def build_struct(parsed: Column) -> Column:
            fields = [
                _convert(parsed[_STRING_MARKER + f.name], f.dataType).alias(f.name)
                for f in data_type
            ]
            return F.when(parsed.isNotNull(), F.struct(*fields))

        return _evaluate_once(
            _parse_container(marked_json, "{", string_schema), build_struct
        )
    if isinstance(data_type, ArrayType):
        entries = _parse_container(marked_json, "[", "array<string>")
        return F.transform(
            entries, lambda entry: _convert(entry, data_type.elementType)
        )
    if isinstance(data_type, StringType):
        unmarked_json = F.regexp_replace(
            marked_json, f'"{_STRING_MARKER}({_STRING_BODY_PATTERN})"', '"$1"'
        )
        return F.when(
            marked_json.startswith(_STRING_MARKER), F.substr(marked_json, F.lit(2))
        ).otherwise(unmarked_json)
    return marked_json.try_cast(data_type)


def _parse_container(
    marked_json: Column, bracket: str, schema: StructType | str
) -> Column:
    return F.from_json(
        F.when(marked_json.startswith(bracket), marked_json), schema, _STRICT
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive expression once, regardless of how often `func` references it."""
    return F.transform(F.array(value), func)[0]
