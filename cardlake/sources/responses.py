"""Parse saved upstream API responses: set lists and card pages.

A response is readable if its status is 200 and its body is a JSON object with a ``data`` array.
"""

from pyspark.sql import DataFrame

from cardlake.functions.json_text import is_single_json_value, parse_json
from cardlake.functions.sql import named_exprs, evaluate_once
from cardlake.operators.dedupe import first_per_key
from cardlake.schemas import (
    CARD_FIELDS,
    SET_ENTRY_FIELDS,
    Fields,
    to_upstream_fields,
    to_struct_type,
)

_REQUEST_COLUMNS = ("response_id", "uri", "set_code", "fetched_at", "status_code")

_PARSE_ERROR_REASON = f"""
    CASE WHEN page.data IS NOT NULL THEN NULL
         WHEN status_code IS NULL THEN 'no_answer'
         WHEN status_code <> 200 THEN 'error_status'
         WHEN {is_single_json_value("body")} AND try_parse_json(body) IS NOT NULL THEN 'no_data'
         ELSE 'not_json' END
"""

_RELEASE_DATE_EXPR = r"""
    IF(released_at RLIKE r'\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z', try_cast(released_at AS date), NULL)
"""


def parse_responses(responses_df: DataFrame, element_type: str) -> DataFrame:
    """Parse response bodies into ``has_more``, ``next_page`` and ``data``, an array of ``element_type``.

    Unreadable responses get a ``reason`` instead, and only they retain their ``body``. A body with
    a type mismatch is reparsed element by element, so that one bad document does not invalidate
    the whole page.
    """
    envelope_schema = "has_more boolean, next_page string, data array<{}>"
    typed_expr = parse_json(
        "body", envelope_schema.format(element_type) + ", _mismatch string"
    )
    untyped_expr = parse_json("body", envelope_schema.format("string"))
    # Parsing as string cannot distinguish a JSON string element from an object; parsing as variant can.
    variants_expr = (
        f"coalesce({parse_json('body', 'data array<variant>')}.data, array())"
    )
    element_expr = f"IF(schema_of_variant(kind) <=> 'STRING', NULL, {parse_json('raw', element_type)})"
    page_expr = f"""
        IF(typed._mismatch IS NULL,
           struct(typed.has_more AS has_more, typed.next_page AS next_page, typed.data AS data),
           struct({untyped_expr}.has_more AS has_more, {untyped_expr}.next_page AS next_page,
                  zip_with({untyped_expr}.data, {variants_expr}, (raw, kind) -> {element_expr}) AS data))
    """
    first_pass_expr = (
        f"IF(status_code = 200 AND {is_single_json_value('body')}, {typed_expr}, NULL)"
    )
    return (
        responses_df.selectExpr("*", f"{evaluate_once(first_pass_expr)} AS typed")
        .selectExpr(*_REQUEST_COLUMNS, "body", f"{evaluate_once(page_expr)} AS page")
        .select(
            *_REQUEST_COLUMNS,
            "page.*",
            *named_exprs(
                reason=_PARSE_ERROR_REASON, body="IF(page.data IS NULL, body, NULL)"
            ),
        )
    )


def parse_set_lists(responses_df: DataFrame) -> DataFrame:
    """Parse the responses to set list requests."""
    return parse_responses(
        responses_df.filter("set_code IS NULL"), to_struct_type(SET_ENTRY_FIELDS)
    )


def parse_card_pages(
    responses_df: DataFrame, fields: Fields = CARD_FIELDS
) -> DataFrame:
    """Parse the responses to card page requests. Passing fewer ``fields`` speeds up parsing."""
    return parse_responses(
        responses_df.filter("set_code IS NOT NULL"),
        to_struct_type(to_upstream_fields(fields)),
    )


def explode_documents(parsed_df: DataFrame) -> DataFrame:
    """Explode ``data`` into one row per document with a non-null id, with ``response_id, fetched_at, position``."""
    return (
        parsed_df.selectExpr(
            "response_id", "fetched_at", "posexplode(data) AS (position, document)"
        )
        .filter("document.id IS NOT NULL")
        .select("response_id", "fetched_at", "position", "document.*")
        .withColumnRenamed("set", "set_code")
    )


def newest_documents(sightings: DataFrame) -> DataFrame:
    """Return the latest whole document for each id, with the id's occurrence count as ``n_seen``.

    If the input already has an ``n_seen`` column, it is summed, so partial results can be merged.
    """
    value_columns = [name for name in sightings.columns if name not in ("id", "n_seen")]
    latest_expr = (
        f"max_by(struct({', '.join(value_columns)}), struct(response_id, position))"
    )
    n_seen = "sum(n_seen)" if "n_seen" in sightings.columns else "count(*)"
    return (
        sightings.groupBy("id")
        .agg(*named_exprs(newest=latest_expr, n_seen=n_seen))
        .select("id", "newest.*", "n_seen")
    )


def build_set_catalog(set_lists_df: DataFrame) -> DataFrame:
    """Return the latest upstream entry for each set id, without filling nulls from older entries."""
    latest_df = first_per_key(
        explode_documents(set_lists_df), ["id"], ["response_id DESC", "position DESC"]
    )
    return latest_df.selectExpr(
        *[
            f"{_RELEASE_DATE_EXPR} AS {name}" if name == "released_at" else name
            for name in SET_ENTRY_FIELDS
        ]
    )
