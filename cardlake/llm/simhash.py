"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and sharded BK-trees.

1. Fingerprints are deduplicated before any shuffle, so a group of exact duplicates becomes one value.
2. Fingerprints within the Hamming radius match on entire blocks of bits (Manku et al., 2007). Each
   combination of blocks defines a bucket key, and only fingerprints that share a bucket are compared.
   Oversized buckets are split recursively in the same way, on the bits that vary among their members.
3. Each bucket is divided into shards of bounded size, and each shard is indexed as a BK-tree and probed
   with its own values. A hot bucket's trees are also broadcast to its other shards to spread the work
   across many tasks. If they are too large to broadcast, a shuffle join replicates them instead.
4. The resulting edges are merged into connected components.

Only ids and fingerprints are shuffled to find the groups.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, count, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, expr, struct
from xxhash import xxh64_intdigest

from cardlake.errors import SettingsError
from cardlake.functions.sql import named_exprs
from cardlake.llm.bk_tree import BKForest, find_spanning_edges
from cardlake.llm.columns import Text, null_to_empty, unique_column_name
from cardlake.llm.workers import cut, apply_per_row, apply_per_shard, ship_library
from cardlake.operators.dedupe import first_per_key
from cardlake.operators.graph import connected_components
from cardlake.operators.joins import skew_join, repartition_for_fan_out
from cardlake.sources.scratch import (
    MaterializedResult,
    materialize,
    materialize_with_metrics,
    release,
)

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SHARD_SIZE = 512

# Broadcast the trees of all hot buckets if their estimated total size is within this limit.
MAX_BROADCAST_BYTES = 16 * 2**20

_SEED = 42

# A bucket with more shards than this is oversized. It is split if that leaves at most this fraction of its pairs.
_HOT_BUCKET_SHARDS = 16
_MAX_SPLIT_COST_RATIO = 0.75

_TREE_STATS = {
    "hot_bytes": "coalesce(sum(IF(n_shards > 1, 100L + 12L * size(members), 0)), 0)",
    "is_crowded": f"bool_or(n_shards > {_HOT_BUCKET_SHARDS})",
}

# Number of shingle hashes processed per chunk when counting set bits.
_VOTE_CHUNK_SIZE = 2**16

# Bucket keys are widened until the average bucket is this small, or more than ``_MAX_TABLES`` would be needed.
_BUCKET_SIZE = 64
_MAX_TABLES = 64


def fingerprint(text: Text, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of the full text as a signed 64-bit integer.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A bit is set if it is set in
    the XXH64 hash of more than half of the shingles, including duplicates. A text shorter than
    ``shingle_words`` words is a single shingle. Null text, or text with no words, has fingerprint 0.
    """
    return apply_per_row(
        partial(_compute_simhash, shingle_words=shingle_words),
        "bigint",
        null_to_empty(text).cast("binary"),
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id, component_size`` for each row.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. ``component_id``
    is the smallest id in the component, and ``component_size`` is its row count. Null and empty texts share
    fingerprint 0 and are matched like any other. Duplicate rows each get a result. ``component_id`` is null
    only if every id in the component is null. Only the ``doc_id`` and ``text`` columns are read.
    """
    fingerprints = materialize(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint"))
    )
    members = _with_component(fingerprints, max_distance)
    components = members.groupBy("component").agg(
        *named_exprs(component_id="min(doc_id)", component_size="count(*)")
    )
    return skew_join(members, components, "component").select(
        "doc_id", "fingerprint", "component_id", "component_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per ``near_duplicate_groups`` component, with all its columns unchanged.

    The row with the smallest id is kept, with nulls last. Ties are broken by the lowest text hash,
    then by the sort order of the row's JSON representation.
    """
    row_key = expr("struct(doc_id IS NULL AS unnamed, doc_id, xxhash64(text) AS hash)")
    fingerprints = materialize(
        docs.select(
            row_key.alias("key"),
            fingerprint("text", shingle_words).alias("fingerprint"),
        )
    )
    members = _with_component(fingerprints, max_distance)
    canonical_keys = members.groupBy("component").agg(*named_exprs(keeper="min(key)"))
    duplicate_keys, _, metrics = materialize_with_metrics(
        skew_join(
            members.groupBy("component", "key").count(), canonical_keys, "component"
        )
        .filter("key <> keeper OR count > 1")
        .selectExpr("key", "key = keeper AS stays_once"),
        has_repeats="bool_or(stays_once)",
    )

    key_col = unique_column_name(docs, "key")
    unique_docs = (
        docs.withColumn(key_col, row_key)
        .join(duplicate_keys.selectExpr(f"key AS {key_col}"), key_col, "anti")
        .drop(key_col)
    )
    if not metrics["has_repeats"]:
        return unique_docs
    keyed_docs = docs.select(row_key.alias("key"), struct("*").alias("document"))
    tied_docs = keyed_docs.join(duplicate_keys.filter("stays_once"), "key", "semi")
    return unique_docs.union(
        first_per_key(tied_docs, ["key"], ["to_json(document)"]).select("document.*")
    )


def fingerprint_components(
    fingerprints: DataFrame,
    max_distance: int,
    shard_size: int = SHARD_SIZE,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return ``fingerprint, component`` for each distinct fingerprint with a neighbour within ``max_distance``.

    ``shard_size`` is the mean size of a full tree. Neither it nor ``max_broadcast_bytes`` affects the result.
    """
    if not 0 <= max_distance < 64:
        raise SettingsError(
            "the distance between fingerprints lies between 0 and 63 bits"
        )
    distinct = materialize_with_metrics(
        fingerprints.select("fingerprint").dropna().distinct()
    )
    levels = build_bk_trees(distinct, max_distance, shard_size)
    trees, _, metrics = levels[-1]

    single_shard_trees = [level.rows.filter("n_shards = 1") for level in levels[:-1]]
    searches = reduce(DataFrame.union, single_shard_trees, trees).selectExpr(
        "members", "parents", "members AS probes"
    )
    if metrics["hot_bytes"]:
        cross_shard_searches = _join_later_shards(
            trees.filter("n_shards > 1"), metrics["hot_bytes"] <= max_broadcast_bytes
        )
        searches = searches.union(cross_shard_searches.select(*searches.columns))
    components = connected_components(_search_trees(searches, max_distance))
    release(distinct.rows, *[level.rows for level in levels])
    return components.selectExpr("node AS fingerprint", "component")


def build_bk_trees(
    distinct: MaterializedResult, max_distance: int, shard_size: int
) -> list[MaterializedResult]:
    """Bucket the distinct fingerprints and build their BK-trees, returning one table per split level.

    A single-shard bucket stays in the level where it first appears. Multi-shard buckets carry over to the
    next level, split or intact, and should be read only from the last. Every split reduces the number of
    candidate pairs, so the loop terminates.
    """
    masks = key_masks(distinct.count, max_distance)
    bucket_keys = [
        f"xxhash64({table}, fingerprint & {_to_signed_int64(mask)}L)"
        for table, mask in enumerate(masks)
    ]
    entries = distinct.rows.selectExpr(
        "fingerprint", f"explode(array({', '.join(bucket_keys)})) AS bucket"
    )
    levels = [
        materialize_with_metrics(_build_shard_trees(entries, shard_size), **_TREE_STATS)
    ]
    while levels[-1].figures["is_crowded"]:
        hot_trees = levels[-1].rows.filter("n_shards > 1")
        oversized = hot_trees.filter(f"n_shards > {_HOT_BUCKET_SHARDS}").selectExpr(
            "bucket", "explode(members) AS fingerprint"
        )
        splits = materialize_with_metrics(
            _plan_bucket_splits(oversized, max_distance + 1)
        )
        if splits.count:
            sub_buckets = _split_buckets(oversized, splits.rows).selectExpr(
                "fingerprint", "part AS bucket"
            )
            trees = _build_shard_trees(sub_buckets, shard_size).unionByName(
                hot_trees.join(splits.rows, "bucket", "anti")
            )
            levels.append(materialize_with_metrics(trees, **_TREE_STATS))
        release(splits.rows)
        if not splits.count:
            break
    return levels


def key_masks(n_values: int, max_distance: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``max_distance`` match under at least one.

    The differing bits fall in at most ``max_distance`` blocks, so all other blocks match. Larger
    inputs use more blocks, and therefore wider keys, to keep the buckets small.
    """
    for n_key_blocks in count(1):
        n_blocks = max_distance + n_key_blocks
        is_wide_enough = n_values <= _BUCKET_SIZE * 2 ** (64 * n_key_blocks // n_blocks)
        if is_wide_enough or math.comb(n_blocks + 1, n_key_blocks + 1) > _MAX_TABLES:
            break
    blocks = [
        sum(1 << bit for bit in range(block, 64, n_blocks)) for block in range(n_blocks)
    ]
    return [sum(key_blocks) for key_blocks in combinations(blocks, n_key_blocks)]


def _plan_bucket_splits(entries: DataFrame, n_blocks: int) -> DataFrame:
    """Return ``bucket, size, blocks`` for buckets where splitting eliminates enough candidate pairs.

    Each bucket's varying bits are assigned round-robin to the masks in ``blocks``.
    """
    bits_expr = "filter(transform(sequence(0, 63), n -> shiftleft(1L, n)), bit -> varying & bit <> 0)"
    mask_expr = f"aggregate(filter(bits, (bit, n) -> n % {n_blocks} = block), 0L, (mask, bit) -> mask | bit)"
    splits = (
        entries.groupBy("bucket")
        .agg(
            *named_exprs(
                size="count(*)", varying="bit_or(fingerprint) ^ bit_and(fingerprint)"
            )
        )
        .selectExpr("bucket", "size", f"{bits_expr} AS bits")
        .selectExpr(
            "bucket",
            "size",
            f"transform(sequence(0, {n_blocks - 1}), block -> {mask_expr}) AS blocks",
        )
    )
    sub_bucket_sizes = (
        _split_buckets(entries, splits).groupBy(*splits.columns, "part").count()
    )
    cost_ratios = sub_bucket_sizes.groupBy(*splits.columns).agg(
        *named_exprs(pair_share="sum(pow(count / size, 2))")
    )
    return cost_ratios.filter(f"pair_share <= {_MAX_SPLIT_COST_RATIO}").drop(
        "pair_share"
    )


def _split_buckets(entries: DataFrame, splits: DataFrame) -> DataFrame:
    """Explode each entry of a split bucket into one row per block, with its sub-bucket key in ``part``.

    Near-duplicate fingerprints match on at least one block, so they share a ``part``.
    """
    keys_expr = "transform(blocks, (mask, block) -> xxhash64(bucket, block, fingerprint & mask))"
    return skew_join(entries, splits, "bucket").selectExpr(
        "*", f"explode({keys_expr}) AS part"
    )


def _build_shard_trees(entries: DataFrame, shard_size: int) -> DataFrame:
    """Build one BK-tree per shard from ``fingerprint, bucket`` rows, skipping single-entry buckets."""
    sizes = entries.groupBy("bucket").count().filter("count > 1")
    sized_entries = skew_join(
        entries,
        sizes.selectExpr("bucket", f"ceil(count / {shard_size}) AS n_shards"),
        "bucket",
    )
    shards = sized_entries.groupBy(
        "bucket",
        "n_shards",
        *named_exprs(shard="pmod(xxhash64(fingerprint), n_shards)"),
    ).agg(*named_exprs(members="sort_array(collect_set(fingerprint))"))
    return shards.withColumn(
        "parents",
        apply_per_shard(
            lambda members: BKForest(members).parents(), "array<int>", "members"
        ),
    )


def _join_later_shards(trees: DataFrame, can_broadcast: bool) -> DataFrame:
    """Join each tree to every higher-numbered shard in its bucket, with that shard's members as ``probes``."""
    tree_side = trees.withColumnRenamed("shard", "tree").filter("tree < n_shards - 1")
    probe_side = trees.selectExpr("bucket", "shard", "members AS probes").filter(
        "shard > 0"
    )
    if can_broadcast:
        return (
            repartition_for_fan_out(probe_side, ["bucket", "shard"])
            .join(broadcast(tree_side), "bucket")
            .filter("tree < shard")
        )
    join_keys = ["bucket", "tree", "shard"]
    tree_side = repartition_for_fan_out(
        tree_side.selectExpr("*", "explode(sequence(tree + 1, n_shards - 1)) AS shard"),
        join_keys,
    )
    return tree_side.join(
        probe_side.selectExpr("*", "explode(sequence(0L, shard - 1)) AS tree").hint(
            "merge"
        ),
        join_keys,
    )


def _search_trees(searches: DataFrame, max_distance: int) -> DataFrame:
    """Search each tree (``members, parents``) for its ``probes`` and return the ``src, dst`` edges."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in cut(batch.num_rows, batch.nbytes):
                members, parents, probes = batch[row_slice].columns
                yield find_spanning_edges(
                    BKForest(members, parents), probes, max_distance
                )

    ship_library(searches.sparkSession)
    return searches.mapInArrow(search_partition, "src bigint, dst bigint")


def _with_component(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add ``component``, the smallest connected fingerprint. Materializes the result and releases the input."""
    joined = skew_join(
        fingerprints,
        fingerprint_components(fingerprints, max_distance),
        "fingerprint",
        "left",
    )
    members = materialize(
        joined.withColumn("component", coalesce("component", "fingerprint"))
    )
    release(fingerprints)
    return members


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*[words[offset:] for offset in range(min(shingle_words, len(words)))]),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(chunk := np.fromiter(islice(hashes, _VOTE_CHUNK_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(chunk)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "little", signed=True
    )


def _to_signed_int64(value: int) -> int:
    return value - 2**64 if value >= 2**63 else value
