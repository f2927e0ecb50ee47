"""Encode and decode collection change payloads: ``{"ids": [[set code, card, amount], ...]}``.

The set code and card are JSON strings. The amount is an optional minus sign followed by one to
nine digits, quoted or unquoted.
"""

from cardlake.functions.json_text import is_single_json_value, parse_json

# Values are parsed as variants because a string schema would coerce the number 17 to "17".
_ENTRY_IS_WELL_FORMED = r"""
    size(entry) = 3
    AND schema_of_variant(get(entry, 0)) = 'STRING'
    AND schema_of_variant(get(entry, 1)) = 'STRING'
    AND schema_of_variant(get(entry, 2)) IN ('BIGINT', 'STRING')
    AND string(get(entry, 2)) RLIKE r'\A-?[0-9]{1,9}\z'
"""

# Fast path for the format clients nearly always send. A regex match is far cheaper than validating each value.
_FAST_PATH_ENTRY_PATTERN = r'\["[^"\\]*+", ?"[^"\\]*+", ?-?[0-9]{1,9}\]'
_FAST_PATH_PAYLOAD_PATTERN = rf'\A\{{"ids": ?\[{_FAST_PATH_ENTRY_PATTERN}(?:, ?{_FAST_PATH_ENTRY_PATTERN})*+\]\}}\z'


def decode_payload(payload: str) -> str:
    """Return a SQL expression for a payload's entries, each an array of three strings, or null if malformed."""
    variant_payload = parse_json(payload, "ids array<array<variant>>")
    is_well_formed = f"""
        {payload} RLIKE r'{_FAST_PATH_PAYLOAD_PATTERN}'
        OR ({is_single_json_value(payload)} AND forall({variant_payload}.ids, entry -> {_ENTRY_IS_WELL_FORMED}))
    """
    return f"IF({is_well_formed}, {parse_json(payload, 'ids array<array<string>>')}.ids, NULL)"


def entry_columns(entry: str) -> list[str]:
    """Return SQL expressions that project a decoded entry to ``set_code, card_ref, amount``."""
    return [
        f"{entry}[0] AS set_code",
        f"{entry}[1] AS card_ref",
        f"bigint({entry}[2]) AS amount",
    ]


def encode_entry(set_code: str, card_ref: str, amount: str) -> str:
    """Return a SQL expression that serializes one entry as JSON."""
    return f"trim(TRAILING ']' FROM to_json(array({set_code}, {card_ref}))) || ',' || {amount} || ']'"


def encode_payload(entries: str) -> str:
    """Return a SQL expression that builds a payload from an array of encoded entries."""
    return f"""'{{"ids":[' || array_join({entries}, ',') || ']}}'"""
