"""Set similarity join over baskets, computed from distinct integer ``basket, item`` pairs.

Similar baskets must share one of their rarest items (the prefix filter of Chaudhuri, Ganti and
Kaushik, ICDE 2006). The result is therefore exact, while frequent items generate very few candidates.
"""

from fractions import Fraction

from pyspark.sql import DataFrame

from cardlake.functions.sql import named_exprs
from cardlake.operators.joins import fan_out_join, skew_join, tiled_self_join
from cardlake.operators.ordering import scan_in_order
from cardlake.sources.scratch import materialize


def similar_baskets(pairs: DataFrame, threshold: Fraction, min_size: int) -> DataFrame:
    """Return ``basket_a, basket_b, n_shared, similarity`` where Jaccard similarity is at least ``threshold``.

    Identical baskets are deduplicated by a 128-bit fingerprint and compared through one canonical
    basket, so duplicates add only the cost of their output rows.
    """
    baskets = materialize(_with_canonical_basket(pairs, min_size))
    canonical_baskets = baskets.filter("basket = original").select("basket", "size")
    basket_items = materialize(pairs.join(canonical_baskets, "basket"))

    candidates = materialize(_generate_candidate_pairs(basket_items, threshold))
    similar_pairs = materialize(
        fan_out_join(
            candidates,
            basket_items.selectExpr("basket AS basket_a", "item"),
            "basket_a",
        )
        .join(
            basket_items.selectExpr("basket AS basket_b", "item"),
            ["basket_b", "item"],
            "semi",
        )
        .groupBy("basket_a", "basket_b")
        .agg(
            *named_exprs(
                n_shared="count(*)", n_either="max(size_a + size_b) - count(*)"
            )
        )
        .filter(
            f"n_shared * {threshold.denominator} >= n_either * {threshold.numerator}"
        )
    )
    similar_pairs = fan_out_join(
        similar_pairs,
        baskets.selectExpr("original AS basket_a", "basket AS one"),
        "basket_a",
    )
    similar_pairs = fan_out_join(
        similar_pairs,
        baskets.selectExpr("original AS basket_b", "basket AS other"),
        "basket_b",
    )
    similar_pairs = similar_pairs.selectExpr(
        "least(one, other)", "greatest(one, other)", "n_shared", "n_shared / n_either"
    )
    identical_pairs = tiled_self_join(baskets, "original", "basket").filter(
        "basket_a < basket_b"
    )
    return identical_pairs.selectExpr(
        "basket_a", "basket_b", "size_a AS n_shared", "1D AS similarity"
    ).union(similar_pairs)


def _with_canonical_basket(pairs: DataFrame, min_size: int) -> DataFrame:
    """Return ``basket, size, original``, where ``original`` is the lowest basket id with the same items."""
    fingerprints = (
        pairs.groupBy("basket")
        .agg(
            *named_exprs(
                size="count(*)",
                high="bit_xor(xxhash64(1, item))",
                low="bit_xor(xxhash64(2, item))",
            )
        )
        .filter(f"size >= {min_size}")
    )
    fingerprint_columns = ["size", "high", "low"]
    canonical_baskets = fingerprints.groupBy(*fingerprint_columns).agg(
        *named_exprs(original="min(basket)")
    )
    return skew_join(fingerprints, canonical_baskets, fingerprint_columns).select(
        "basket", "size", "original"
    )


def _generate_candidate_pairs(
    basket_items: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return pairs of similarly sized baskets that share a prefix item, with the smaller basket first."""
    numerator = threshold.numerator
    denominator = threshold.denominator
    frequencies = basket_items.groupBy("item").agg(*named_exprs(frequency="count(*)"))
    ranked = scan_in_order(
        skew_join(basket_items, frequencies, "item"),
        ["basket"],
        ["frequency", "item"],
        number="rank",
    )
    # The overlap of two baskets is bounded by the number of items from their rarest shared item onwards.
    ranked = ranked.selectExpr("item", "basket", "size", "size - rank + 1 AS rest")
    prefixes = materialize(ranked.filter(f"rest * {denominator} >= size * {numerator}"))
    return (
        tiled_self_join(prefixes, "item", "basket")
        .filter("size_a < size_b OR (size_a = size_b AND basket_a < basket_b)")
        .filter(
            f"least(rest_a, rest_b) * {numerator + denominator} >= (size_a + size_b) * {numerator}"
        )
        # Implied by the two predicates above, but this one can be pushed down below the join.
        .filter(f"rest_a * {numerator + denominator} >= 2 * size_a * {numerator}")
        .select("basket_a", "basket_b", "size_a", "size_b")
        .distinct()
    )
