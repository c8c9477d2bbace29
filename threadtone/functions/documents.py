"""JSON parsing and serialization."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    map_keys,
    map_values,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_JSON_EXPORT_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
}


def parse_json_object(line: Column, fields: str) -> Column:
    """Parse a line into a struct of ``fields``; return null unless it is exactly one matching JSON object.

    Spark's parser ignores anything after the first value. To detect trailing content, the line is
    wrapped as the first entry of a map with two sentinel keys derived from its own hash. The line
    cannot forge them, so the map has exactly those keys only if the line contains a single value.
    """
    start_key, end_key = (
        concat(lit(prefix), xxhash64(line).cast("string")) for prefix in "<>"
    )
    envelope = concat(
        lit('{"sealed":{"'),
        start_key,
        lit('":'),
        line,
        lit(',"'),
        end_key,
        lit('":null}}'),
    )
    parsed = from_json(
        envelope,
        f"sealed map<string, struct<{fields}>>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap(record: Column) -> Column:
        is_valid = record["corrupt"].isNull() & (
            map_keys(record["sealed"]) == array(start_key, end_key)
        )
        return when(is_valid, get(map_values(record["sealed"]), 0))

    # Binding the envelope to a lambda variable parses it once rather than once per field.
    return transform(array(parsed), unwrap)[0]


def to_document(*columns: Column | str) -> Column:
    """Serialize columns as a compact JSON object with explicit nulls and UTC timestamps."""
    return to_json(struct(*columns), _JSON_EXPORT_OPTIONS)
