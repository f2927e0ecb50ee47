"""The items that most often share a basket, from distinct ``basket, item`` pairs of integers.

Pairing up the items of every basket takes the square of the largest. The result here is exact
without that:

- Large baskets pair nothing up. Each item has a bit mask of these giants, however many there are,
  so what they add to a pair is a count of common bits. Items with equal masks are compared once.
- Two items are paired only if hashed bitmaps of their baskets allow for enough shared ones
  (Sandes, Teodoro and Melo, Information Systems 2020).
- Items bring their masks and bitmaps to their baskets, so one shuffle of the pairs gives their full
  counts. Pairs far outnumber the input's rows, and nothing is joined to them.
"""

import math

from pyspark.sql import DataFrame

from cardlake.functions.sql import named_exprs
from cardlake.operators.dedupe import top_per_key
from cardlake.operators.joins import (
    fan_out_join,
    skew_join,
    repartition_for_fan_out,
    tiled_self_join,
)
from cardlake.operators.ordering import number_rows
from cardlake.sources.scratch import materialize, materialize_with_metrics

# The 64-bit words of an item's bitmap.
_BITMAP_WORD_INDEXES = range(4)

_PARTNER_ORDER = ("n_both DESC", "partner")

# How many possible partners a mask is compared with in one step.
_BLOCK_SIZE = 1024

# The most items of a basket that one task pairs up.
_TILE_SIZE = 256


def top_partners(
    pairs: DataFrame, top: int, min_support: int, n_giants: int | None = None
) -> DataFrame:
    """``item, place, partner, n_both, n_item`` for the ``top`` items that share most baskets with each.

    Partners share at least ``min_support`` baskets, and ties go to the lower one. ``n_item``
    counts the item's own baskets. By default the giants are the baskets that alone would form more
    pairs than the input has rows; ``n_giants`` doesn't change the result.
    """
    pairs, total, _ = materialize_with_metrics(pairs.select("basket", "item").dropna())
    sizes = pairs.groupBy("basket").agg(*named_exprs(size="count(*)"))
    is_giant = (
        f"size > {math.isqrt(2 * total)}" if n_giants is None else f"rank < {n_giants}"
    )
    ranked = number_rows(sizes, ["-size", "-basket"], "rank", 0).rows.filter(
        f"{is_giant} OR size > {_TILE_SIZE}"
    )
    large = ranked.selectExpr(
        "basket", "size", f"IF({is_giant}, int(rank), NULL) AS giant"
    )
    large, _, figures = materialize_with_metrics(large, giants="count(giant)")
    pairs = pairs.join(large, "basket", "left").selectExpr(
        "basket", "item", "giant", "size IS NOT NULL AS is_large"
    )
    mask_words = range(figures["giants"] // 64 + 1)
    items = materialize(_find_frequent_items(pairs, min_support, mask_words))

    both_ways = _count_pairs_in_regular_baskets(
        pairs, items, min_support, mask_words
    ).selectExpr(
        "stack(2, item_a, item_b, item_b, item_a) AS (item, partner)", "n_both"
    )
    counted = top_per_key(both_ways, ["item"], _PARTNER_ORDER, top).drop("place")
    # A count through giants alone is too low only for a pair that was counted in full above.
    merged = (
        counted.unionByName(
            _top_partners_in_large_baskets(items, top, min_support, mask_words)
        )
        .groupBy("item", "partner")
        .agg(*named_exprs(n_both="max(n_both)"))
    )
    best = top_per_key(merged, ["item"], _PARTNER_ORDER, top).join(items, "item")
    return best.selectExpr("item", "place", "partner", "n_both", "n AS n_item")


def _bitmap_aggregates(number: str, words: range) -> list[str]:
    """Aggregates for the words of a bitmap in which each row sets the bit ``number``."""
    return [
        f"bit_or(IF({number} div 64 = {word}, shiftleft(1L, {number} % 64), 0L))"
        for word in words
    ]


def _count_common_bits(one: str, other: str, words: range) -> str:
    if len(words) > len(_BITMAP_WORD_INDEXES):
        return f"aggregate(zip_with({one}, {other}, (x, y) -> bit_count(x & y)), 0, (total, n) -> total + n)"
    return " + ".join(f"bit_count({one}[{word}] & {other}[{word}])" for word in words)


def _find_frequent_items(
    pairs: DataFrame, min_support: int, mask_words: range
) -> DataFrame:
    """Per item: its ``n`` baskets, the mask of the giants among them and the bitmap of the others."""
    words = _bitmap_aggregates("slot", _BITMAP_WORD_INDEXES)
    slot = f"IF(giant IS NULL, int(pmod(xxhash64(basket), {64 * len(_BITMAP_WORD_INDEXES)})), NULL)"
    return (
        pairs.selectExpr("item", "giant", f"{slot} AS slot")
        .groupBy("item")
        .agg(
            *named_exprs(
                n="count(*)",
                mask=f"array({', '.join(_bitmap_aggregates('giant', mask_words))})",
                bitmap=f"array({', '.join(words)})",
                collisions=" - ".join(
                    ["count(slot)", *[f"bit_count({word})" for word in words]]
                ),
            )
        )
        .filter(f"n >= {min_support}")
    )


def _count_pairs_in_regular_baskets(
    pairs: DataFrame, items: DataFrame, min_support: int, mask_words: range
) -> DataFrame:
    """The frequent pairs that share a basket other than a giant, with all their shared baskets counted.

    Whether two items are paired depends on them alone, so either all their baskets pair them or none does.
    """
    carried = ["item", "mask", "bitmap", "collisions"]
    probes = materialize(
        pairs.filter("giant IS NULL")
        .join(items, "item")
        .select("basket", "is_large", *carried)
    )
    # The probes compress so well that their files could pass for small enough to broadcast.
    small = repartition_for_fan_out(probes.filter("NOT is_large"), ["basket"]).hint(
        "merge"
    )
    one, other = (
        small.selectExpr("basket", *[f"{name} AS {name}_{side}" for name in carried])
        for side in "ab"
    )
    in_tiles = tiled_self_join(
        probes.filter("is_large").drop("is_large"), "basket", "item", _TILE_SIZE
    )
    at_most = f"in_giants + {_count_common_bits('bitmap_a', 'bitmap_b', _BITMAP_WORD_INDEXES)} + least(collisions_a, collisions_b)"
    return (
        one.join(other, "basket")
        .unionByName(in_tiles)
        .filter("item_a < item_b")
        .selectExpr(
            "*", f"{_count_common_bits('mask_a', 'mask_b', mask_words)} AS in_giants"
        )
        .filter(f"{at_most} >= {min_support}")
        .groupBy("item_a", "item_b", "in_giants")
        .agg(*named_exprs(n_both="in_giants + count(*)"))
        .filter(f"n_both >= {min_support}")
    )


def _top_partners_in_large_baskets(
    items: DataFrame, top: int, min_support: int, mask_words: range
) -> DataFrame:
    """Each item's best partners if only the giants counted.

    These are the same for all items with one mask, and are among the lowest items of each mask.
    One more than ``top`` is kept because an item may find itself. Those offers are packed into
    blocks, fullest masks first, and a mask meets a block within one row, of which only its best
    come out. After the first block, it meets only those that could beat the worst it has kept.
    """
    eligible = items.selectExpr(
        "*", f"{_count_common_bits('mask', 'mask', mask_words)} AS weight"
    )
    eligible = eligible.filter(f"weight >= {min_support}").select(
        "item", "mask", "weight"
    )
    offers = number_rows(
        top_per_key(eligible, ["mask"], ["item"], top + 1),
        ["-weight", "item"],
        "rank",
        0,
    ).rows
    blocks, n_blocks, _ = materialize_with_metrics(
        offers.groupBy(*named_exprs(block=f"rank div {_BLOCK_SIZE}")).agg(
            *named_exprs(
                offers="sort_array(collect_list(struct(item, mask)))",
                fullest="max(weight)",
                lowest="min(item)",
            )
        )
    )
    masks = offers.filter("place = 1").select("mask", "weight")
    opening = materialize(
        _top_partners_per_block(
            masks.selectExpr("mask", "0L AS block"), blocks, top + 1, mask_words
        )
    )

    worst = opening.groupBy("mask").agg(
        *named_exprs(worst="max(struct(-n_both AS deficit, partner))")
    )
    later = skew_join(masks, worst, "mask").selectExpr(
        "*", f"explode(sequence(1L, {max(n_blocks - 1, 1)}L)) AS block"
    )
    hope = (
        "struct(bigint(-least(weight, fullest)) AS deficit, lowest AS partner) < worst"
    )
    promising = materialize(
        later.join(blocks.drop("offers"), "block").filter(hope).select("mask", "block")
    )
    found = opening.union(
        _top_partners_per_block(promising, blocks, top + 1, mask_words)
    ).filter(f"n_both >= {min_support}")
    best = skew_join(
        eligible, top_per_key(found, ["mask"], _PARTNER_ORDER, top + 1), "mask"
    )
    return best.filter("item <> partner").select("item", "partner", "n_both")


def _top_partners_per_block(
    meetings: DataFrame, blocks: DataFrame, keep: int, mask_words: range
) -> DataFrame:
    """``mask, partner, n_both`` for the best offers of each ``mask, block``.

    A count and a place in the block are packed into one integer, which sorts far faster than a struct.
    """
    packed = f"transform(offers, (offer, at) -> at - {_BLOCK_SIZE}L * ({_count_common_bits('mask', 'offer.mask', mask_words)}))"
    at = f"int(pmod(key, {_BLOCK_SIZE}))"
    unpacked = f"struct(offers[{at}].item AS partner, ({at} - key) div {_BLOCK_SIZE} AS n_both)"
    best = (
        f"inline(transform(slice(sort_array({packed}), 1, {keep}), key -> {unpacked}))"
    )
    return fan_out_join(meetings, blocks.select("block", "offers"), "block").selectExpr(
        "mask", best
    )
