"""Reports on collection contents, gaps and overlap. A user holds a stored card if its quantity is above 0."""

from fractions import Fraction

from pyspark.sql import DataFrame

from cardlake.functions.cards import PRICE_USD
from cardlake.functions.sql import named_exprs
from cardlake.operators.cooccurrence import top_partners
from cardlake.operators.dedupe import top_per_key
from cardlake.operators.joins import fan_out_join, skew_join
from cardlake.operators.keys import join_parent_columns
from cardlake.operators.ordering import nulls_last, scan_in_order
from cardlake.operators.similarity import similar_baskets
from cardlake.sources.scratch import materialize

# 2^13 registers give distinct counts a standard error of about 1.2%.
HLL_PRECISION = 13


def held_cards(holdings: DataFrame, cards: DataFrame, *card_columns: str) -> DataFrame:
    """Return ``user_id, card_id, quantity`` for every held card, plus the requested ``card_columns``."""
    column_mapping = {name: name for name in card_columns}
    return join_parent_columns(
        holdings.filter("quantity > 0"), "card_id", cards, "inner", **column_mapping
    )


def collection_listing(
    holdings: DataFrame,
    cards: DataFrame,
    sets: DataFrame,
    lookups: DataFrame,
    accounts: DataFrame,
    page_size: int = 50,
) -> DataFrame:
    """List each account's held cards with line and page numbers, ordered by set code, name and card id."""
    enriched_cards = join_parent_columns(
        cards, "card_set_id", sets, shorthand="shorthand"
    )
    enriched_cards = join_parent_columns(
        enriched_cards, "rarity_id", lookups, rarity="name"
    )
    card_columns = ("name", "shorthand", "collector_number", "rarity")
    listing = join_parent_columns(
        held_cards(holdings, enriched_cards, *card_columns),
        "user_id",
        accounts,
        "inner",
        username="username",
    )
    order_by = [*nulls_last("shorthand"), *nulls_last("name"), "card_id"]
    return scan_in_order(listing, ["user_id"], order_by, number="line_no").selectExpr(
        *("user_id", "card_id", "username", *card_columns, "quantity", "line_no"),
        f"(line_no - 1) div {page_size:d} + 1 AS page_no",
    )


def set_completion(holdings: DataFrame, cards: DataFrame) -> DataFrame:
    """Compute each user's completion ratio for every set in which they hold at least one card."""
    set_sizes = cards.groupBy("card_set_id").agg(*named_exprs(set_size="count(*)"))
    held_counts = (
        held_cards(holdings, cards, "card_set_id")
        .groupBy("user_id", "card_set_id")
        .agg(*named_exprs(n_held="count(*)", n_copies="sum(quantity)"))
    )
    return skew_join(held_counts, set_sizes, "card_set_id").selectExpr(
        "user_id",
        "card_set_id",
        "n_held",
        "n_copies",
        "set_size",
        "n_held / set_size AS completion",
    )


def want_list_offers(
    holdings: DataFrame, cards: DataFrame, min_completion: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Return the cards missing from each user's nearly complete sets, with the supply of spare copies."""
    nearly_complete = set_completion(holdings, cards).filter(
        f"n_held < set_size AND n_held * {min_completion.denominator} >= set_size * {min_completion.numerator}"
    )
    nearly_complete = materialize(nearly_complete.select("user_id", "card_set_id"))
    candidate_cards = fan_out_join(
        nearly_complete, cards.selectExpr("card_set_id", "id AS card_id"), "card_set_id"
    )
    missing_cards = candidate_cards.join(
        holdings.filter("quantity > 0"), ["user_id", "card_id"], "anti"
    )
    supply = (
        holdings.filter("quantity >= 2")
        .groupBy("card_id")
        .agg(
            *named_exprs(
                n_sellers="count(*)",
                n_spare="sum(quantity - 1)",
                best_seller="min(struct(-quantity, user_id)).user_id",
            )
        )
    )
    return (
        skew_join(missing_cards, supply, "card_id", "left")
        .fillna({"n_sellers": 0, "n_spare": 0})
        .select(
            "user_id", "card_id", "card_set_id", "n_sellers", "n_spare", "best_seller"
        )
    )


def missing_tokens(
    holdings: DataFrame, cards: DataFrame, links: DataFrame
) -> DataFrame:
    """Return the token cards that a user's cards link to but that the user doesn't hold."""
    required_tokens = (
        join_parent_columns(
            links.filter("component = 'token'"),
            "card_id",
            cards,
            "inner",
            source_id="source_id",
        )
        .filter("related_card <> source_id")
        .select("card_id", "related_card")
        .distinct()
        .join(
            cards.selectExpr("source_id AS related_card", "id AS token_card_id"),
            "related_card",
            "left",
        )
    )
    held = holdings.filter("quantity > 0")
    return (
        fan_out_join(held.select("user_id", "card_id"), required_tokens, "card_id")
        .groupBy("user_id", "related_card", "token_card_id")
        .agg(*named_exprs(n_cards="count(*)"))
        .join(
            held.selectExpr("user_id", "card_id AS token_card_id"),
            ["user_id", "token_card_id"],
            "anti",
        )
        .select("user_id", "related_card", "token_card_id", "n_cards")
    )


def collection_value(
    holdings: DataFrame, cards: DataFrame, documents: DataFrame
) -> DataFrame:
    """Compute each collection's exact value from the prices in ``documents``, which must have one row per card."""
    priced_cards = cards.join(
        documents.selectExpr("id AS source_id", f"{PRICE_USD} AS price"),
        "source_id",
        "left",
    )
    return (
        held_cards(holdings, priced_cards, "price")
        .groupBy("user_id")
        .agg(
            *named_exprs(
                n_cards="count(*)",
                n_unpriced="count_if(price IS NULL)",
                value_usd="CAST(coalesce(sum(quantity * price), 0) AS decimal(38, 2))",
                top_card_id="(min(struct(-price, card_id)) FILTER (WHERE price IS NOT NULL)).card_id",
            )
        )
    )


def card_demand(holdings: DataFrame) -> DataFrame:
    """Count the holders and total copies of each held card."""
    agg_exprs = named_exprs(n_holders="count(*)", n_copies="sum(quantity)")
    return holdings.filter("quantity > 0").groupBy("card_id").agg(*agg_exprs)


def top_cards_per_set(
    holdings: DataFrame, cards: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` cards of each set by number of holders."""
    demand = join_parent_columns(
        card_demand(holdings),
        "card_id",
        cards,
        "inner",
        card_set_id="card_set_id",
        name="name",
    )
    top_cards = top_per_key(
        demand, ["card_set_id"], ["n_holders DESC", "n_copies DESC", "card_id"], top_n
    )
    return top_cards.select(
        "card_set_id", "place", "card_id", "name", "n_holders", "n_copies"
    )


def _to_basket_items(holdings: DataFrame, cards: DataFrame) -> DataFrame:
    return held_cards(holdings, cards).selectExpr(
        "user_id AS basket", "card_id AS item"
    )


def cards_held_together(
    holdings: DataFrame, cards: DataFrame, top_n: int = 5, min_holders: int = 3
) -> DataFrame:
    """Return the ``top_n`` cards that most often co-occur with each card, counting all users' collections."""
    return top_partners(
        _to_basket_items(holdings, cards), top_n, min_holders
    ).selectExpr(
        "item AS card_id",
        "place",
        "partner AS partner_id",
        "n_both",
        "n_both / n_item AS confidence",
    )


def similar_collections(
    holdings: DataFrame,
    cards: DataFrame,
    threshold: Fraction = Fraction(4, 5),
    min_cards: int = 10,
) -> DataFrame:
    """Return all pairs of users whose collections have a Jaccard similarity of at least ``threshold``."""
    similar_pairs = similar_baskets(
        _to_basket_items(holdings, cards), threshold, min_cards
    )
    return similar_pairs.withColumnsRenamed(
        {"basket_a": "user_a", "basket_b": "user_b"}
    )


def approx_collectors_per_set(
    holdings: DataFrame, cards: DataFrame, sets: DataFrame
) -> DataFrame:
    """Estimate distinct collectors per set, per set type and overall by rolling up per-set HLL sketches."""
    set_sketches = (
        held_cards(holdings, cards, "card_set_id")
        .groupBy("card_set_id")
        .agg(
            *named_exprs(
                n="count(*)", users=f"hll_sketch_agg(user_id, {HLL_PRECISION})"
            )
        )
    )
    return (
        join_parent_columns(
            set_sketches, "card_set_id", sets, "inner", set_type_id="set_type_id"
        )
        .rollup("set_type_id", "card_set_id")
        .agg(
            *named_exprs(
                level="CASE grouping_id() WHEN 0 THEN 'set' WHEN 1 THEN 'set_type' ELSE 'all' END",
                n_holdings="sum(n)",
                n_collectors="hll_sketch_estimate(hll_union_agg(users))",
            )
        )
        .select("level", "set_type_id", "card_set_id", "n_holdings", "n_collectors")
    )


def approx_collection_sizes(holdings: DataFrame, cards: DataFrame) -> DataFrame:
    """Estimate percentiles of copies held per user for each rarity, with a rank error of at most 0.01%."""
    return (
        held_cards(holdings, cards, "rarity_id")
        .groupBy("rarity_id", "user_id")
        .agg(*named_exprs(size="sum(quantity)"))
        .groupBy("rarity_id")
        .agg(
            *named_exprs(
                n_users="count(*)",
                sizes="percentile_approx(size, array(0.5, 0.9, 0.99), 10000)",
            )
        )
        .select(
            "rarity_id",
            "n_users",
            *named_exprs(p50="sizes[0]", p90="sizes[1]", p99="sizes[2]"),
        )
    )
