"""Strict JSON parsing for string columns."""

# Disable the two non-standard JSON extensions that Spark accepts by default.
_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    " 'columnNameOfCorruptRecord', '_mismatch')"
)


def parse_json(column: str, schema: str) -> str:
    """Return a SQL expression that parses a JSON column with the given schema.

    If the schema has a string field ``_mismatch``, it is non-null for records that don't match the schema.
    """
    return f"from_json({column}, '{schema}', {_JSON_OPTIONS})"


def is_single_json_value(column: str) -> str:
    """Return a SQL predicate for text that is exactly one JSON value; ``from_json`` ignores trailing content.

    The text is wrapped in an array, followed by its own hash as a sentinel. The sentinel is the second element
    only if the text is a single value, and the text cannot spoof it by closing the array early with its own hash.
    """
    sentinel = f"string(xxhash64({column}))"
    return f"(get_json_object('[' || {column} || ',' || {sentinel} || ']', '$[1]') <=> {sentinel})"
