"""Map each query with an exactly reproducible result to its equivalent DuckDB SQL."""

from cardlake.queries import (
    accounts,
    accounts_sql,
    collections,
    collections_sql,
    crawls,
    crawls_sql,
    feed,
    feed_sql,
    loads,
    loads_sql,
    upkeep,
    upkeep_sql,
)

SQL_EQUIVALENTS = {
    loads.initial_load: loads_sql.INITIAL_CARDS,
    loads.full_load: loads_sql.LOAD_ROW_COUNTS,
    loads.resume_full_load: loads_sql.CHILD_COUNTS_AFTER_LOAD,
    loads.incremental_sync: loads_sql.SYNC_OUTCOMES,
    loads.resume_incremental_sync: loads_sql.CHILD_COUNTS_AFTER_SYNC,
    loads.run_loader: loads_sql.SETS_AFTER_LOAD_AND_SYNC,
    loads.stream_feed_load: loads_sql.CHILD_COUNTS_OF_NEW_CARDS,
    loads.load_dimensions: loads_sql.NEW_NAMES,
    loads.load_sets: loads_sql.NEW_FEED_SETS,
    loads.load_catalog_sets: loads_sql.NEW_CATALOG_SETS,
    loads.backfill_sets: loads_sql.BACKFILLED_SETS,
    loads.resolve_card_keys: loads_sql.RESOLVED_CARD_KEYS,
    loads.assign_card_keys: loads_sql.CARD_KEYS,
    loads.load_cards: loads_sql.NEW_CARDS,
    loads.load_rejections: loads_sql.REJECTIONS,
    loads.load_faces: loads_sql.NEW_FACES,
    loads.load_links: loads_sql.NEW_LINKS,
    loads.load_type_lines: loads_sql.NEW_TYPE_LINES,
    loads.upsert_cards: loads_sql.MERGED_CARDS,
    feed.scan_bulk_json: feed_sql.CONFORMED_DOCUMENTS,
    feed.land_snapshot: feed_sql.CONTROL_TOTALS,
    feed.normalise_feed: feed_sql.STAGING_ROW_COUNTS,
    feed.project_cards: feed_sql.FLAT_CARDS,
    feed.flatten_faces: feed_sql.FLAT_FACES,
    feed.flatten_links: feed_sql.FLAT_LINKS,
    feed.type_tokens: feed_sql.TYPE_TOKENS,
    feed.conform_sets: feed_sql.CONFORMED_SETS,
    feed.dimension_values: feed_sql.DIMENSION_VALUES,
    feed.feed_profile: feed_sql.FEED_PROFILE,
    feed.feed_conflicts: feed_sql.FEED_CONFLICTS,
    crawls.scan_set_catalog: crawls_sql.SET_CATALOG,
    crawls.scan_card_pages: crawls_sql.CARDS_OF_STALE_SETS,
    crawls.page_chain_gaps: crawls_sql.PAGE_CHAIN_GAPS,
    crawls.crawl_health: crawls_sql.CRAWL_HEALTH,
    crawls.page_schema_drift: crawls_sql.PAGE_SCHEMA_DRIFT,
    crawls.walk_page_chains: crawls_sql.PAGE_WALKS,
    crawls.card_version_history: crawls_sql.CARD_VERSION_HISTORY,
    crawls.stream_card_pages: crawls_sql.NEWEST_DOCUMENTS,
    upkeep.stale_sets: upkeep_sql.STALE_SETS,
    upkeep.cards_per_set: upkeep_sql.CARDS_PER_SET,
    upkeep.incomplete_sets: upkeep_sql.INCOMPLETE_SETS,
    upkeep.withdrawn_cards: upkeep_sql.WITHDRAWN_CARDS,
    upkeep.set_membership_drift: upkeep_sql.SET_MEMBERSHIP_DRIFT,
    upkeep.link_drift: upkeep_sql.LINK_DRIFT,
    upkeep.type_line_drift: upkeep_sql.TYPE_LINE_DRIFT,
    upkeep.card_field_drift: upkeep_sql.CARD_FIELD_DRIFT,
    upkeep.warehouse_audit: upkeep_sql.AUDIT_TOTALS,
    upkeep.compact_links: upkeep_sql.COMPACTED_LINKS,
    upkeep.repair_type_lines: upkeep_sql.REPAIRED_TYPE_LINES,
    upkeep.merge_duplicate_keys: upkeep_sql.MERGED_KEYS,
    collections.collection_listing: collections_sql.COLLECTION_LISTING,
    collections.export_collection_payloads: collections_sql.COLLECTION_PAYLOADS,
    collections.set_completion: collections_sql.SET_COMPLETION,
    collections.want_list_offers: collections_sql.WANT_LIST_OFFERS,
    collections.missing_tokens: collections_sql.MISSING_TOKENS,
    collections.collection_value: collections_sql.COLLECTION_VALUES,
    collections.top_cards_per_set: collections_sql.TOP_CARDS_PER_SET,
    collections.cards_held_together: collections_sql.CARDS_HELD_TOGETHER,
    collections.similar_collections: collections_sql.SIMILAR_COLLECTIONS,
    accounts.validate_accounts: accounts_sql.SIGNUP_STATUSES,
    accounts.register_accounts: accounts_sql.NEW_ACCOUNTS,
    accounts.lookup_accounts: accounts_sql.ACCOUNT_LOOKUPS,
    accounts.stream_signups: accounts_sql.SIGNUP_STATUSES,
}
