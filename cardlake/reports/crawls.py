"""Reports on the completeness of saved crawls and on changes to upstream documents between crawls."""

from pyspark.sql import DataFrame

from cardlake.functions.sql import named_exprs
from cardlake.functions.times import utc_day
from cardlake.operators.chains import reachable_along_chains
from cardlake.operators.dedupe import first_per_key
from cardlake.operators.joins import skew_join
from cardlake.operators.ordering import scan_in_order
from cardlake.schemas import CARD_FIELDS, to_upstream_fields, text
from cardlake.sources import responses as saved
from cardlake.sources.scratch import materialize
from cardlake.tables import Table

VERSIONED_FIELDS = ("name", "oracle_text", "type_line", "rarity")

CARD_HISTORY = Table(
    "card_history",
    {
        "id": "string",
        "version_no": "bigint",
        **text(*VERSIONED_FIELDS),
        "valid_from": "timestamp",
        "valid_to": "timestamp",
        "n_seen": "bigint",
    },
)

# A traversal that never reaches a last page either contains a cycle or ends at a missing page.
_WALK_OUTCOME_EXPR = """
    CASE WHEN count(n_documents) = 0 THEN 'not_saved'
         WHEN bool_or(is_last) THEN 'complete'
         WHEN count(n_documents) = count(*) THEN 'loop'
         ELSE 'broken' END
"""


def parse_response_envelopes(responses: DataFrame) -> DataFrame:
    """Parse each response's failure reason, document count and pagination fields, dropping the payload."""
    parsed = saved.parse_responses(responses, "struct<id string>")
    return parsed.selectExpr("* EXCEPT (data, body)", "array_size(data) AS n_documents")


def crawl_health(responses: DataFrame) -> DataFrame:
    """Count responses, distinct URIs and documents per UTC day, request kind and outcome."""
    group_keys = named_exprs(
        day=utc_day("fetched_at"),
        kind="IF(set_code IS NULL, 'set_list', 'card_page')",
        outcome="coalesce(reason, 'readable')",
    )
    agg_exprs = named_exprs(
        n_responses="count(*)",
        n_uris="count(DISTINCT uri)",
        n_documents="coalesce(sum(n_documents), 0)",
    )
    return parse_response_envelopes(responses).groupBy(*group_keys).agg(*agg_exprs)


def page_chain_gaps(envelopes: DataFrame) -> DataFrame:
    """Return the ``next_page`` URIs referenced by card pages that have no readable response in any crawl."""
    next_page_refs = (
        envelopes.filter("set_code IS NOT NULL AND reason IS NULL AND has_more")
        .groupBy("set_code", *named_exprs(missing_uri="next_page"))
        .agg(*named_exprs(n_referrers="count(*)"))
    )
    fetch_attempts = envelopes.groupBy(*named_exprs(missing_uri="uri")).agg(
        *named_exprs(
            n="count(*)",
            is_saved="bool_or(reason IS NULL)",
            last_status="max_by(status_code, response_id)",
        )
    )
    return (
        skew_join(next_page_refs, fetch_attempts, "missing_uri", "left")
        .filter("is_saved IS NOT TRUE")
        .selectExpr(
            "set_code",
            "missing_uri",
            "n_referrers",
            "coalesce(n, 0) AS n_failed",
            "last_status",
        )
    )


def page_schema_drift(responses: DataFrame) -> DataFrame:
    """Profile each top-level field of the crawled documents: counts, first and last seen, and whether it is loaded."""
    pages = saved.parse_responses(
        responses.filter("set_code IS NOT NULL"), "map<string, string>"
    )
    loaded_fields_sql = ", ".join(
        f"'{name}'" for name in to_upstream_fields(CARD_FIELDS)
    )
    return (
        pages.selectExpr("fetched_at", "explode(data) AS document")
        .selectExpr("fetched_at", "explode(document) AS (field, value)")
        .groupBy("field")
        .agg(
            *named_exprs(
                n_documents="count(*)",
                n_null="count_if(value IS NULL)",
                first_seen="min(fetched_at)",
                last_seen="max(fetched_at)",
            )
        )
        .selectExpr("*", f"field IN ({loaded_fields_sql}) AS is_loaded")
    )


def walk_page_chains(catalog: DataFrame, responses: DataFrame) -> DataFrame:
    """Traverse each set's pagination links using the latest readable response per page, and report the outcome."""
    readable = parse_response_envelopes(responses).filter(
        "set_code IS NOT NULL AND reason IS NULL"
    )
    pages = readable.selectExpr(
        "struct(set_code, uri) AS node",
        "struct(set_code, next_page AS uri) AS next_node",
        "has_more IS NOT TRUE AS is_last",
        "n_documents",
        "response_id",
    )
    pages = materialize(first_per_key(pages, ["node"], ["response_id DESC"]))
    sets = materialize(
        catalog.filter("card_count > 0").selectExpr(
            "id",
            "code",
            "card_count",
            "struct(code AS set_code, search_uri AS uri) AS origin",
        )
    )
    traversals = (
        reachable_along_chains(
            sets.selectExpr("origin AS node"), pages.filter("NOT is_last")
        )
        .join(pages, "node", "left")
        .groupBy("origin")
        .agg(
            *named_exprs(
                outcome=_WALK_OUTCOME_EXPR,
                n_pages="count(n_documents)",
                n_documents="coalesce(sum(n_documents), 0)",
            )
        )
    )
    return skew_join(sets, traversals, "origin").drop("origin")


def card_version_history(responses: DataFrame) -> DataFrame:
    """Build an SCD Type 2 card history, with one row per run of observations with unchanged ``VERSIONED_FIELDS``."""
    observations = saved.explode_documents(
        saved.parse_card_pages(responses, text("id", *VERSIONED_FIELDS))
    ).selectExpr(
        "id",
        "fetched_at",
        "response_id",
        "position",
        f"struct({', '.join(VERSIONED_FIELDS)}) AS content",
    )
    observations = scan_in_order(
        observations,
        ["id"],
        ["fetched_at", "response_id", "position"],
        number="sighting_no",
        size="n_sightings",
        previous={"earlier_content": "content"},
    )
    version_starts = observations.filter("NOT content <=> earlier_content").drop(
        "earlier_content"
    )
    newest_first = scan_in_order(
        version_starts,
        ["id"],
        ["-sighting_no"],
        number="age",
        size="n_versions",
        previous={"valid_to": "fetched_at", "next_opening": "sighting_no"},
    )
    return newest_first.selectExpr(
        "id",
        "n_versions - age + 1 AS version_no",
        "content.*",
        "fetched_at AS valid_from",
        "valid_to",
        "coalesce(next_opening, n_sightings + 1) - sighting_no AS n_seen",
    )
