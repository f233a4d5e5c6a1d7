"""Exact Jaccard similarity self-join of documents on word shingles, using prefix trees.

Two sets can meet the threshold only if they share one of their rarest few shingles, their *prefix*.
The join uses this prefix filter to limit which sets are compared in a trie:

1. Documents with identical sets are deduplicated into one equivalence class.
2. Shingle frequencies are counted over all documents. A set with no shared prefix shingle cannot match and is pruned.
3. Each shared shingle is assigned to a *block*, keyed by the smallest id of a document containing it, and each set
   is sent to the blocks of its prefix. The shingles of a near-duplicate group have the same blocking key, so a set
   is shuffled roughly once instead of once per shingle.
4. Large blocks are split into tiles of bounded size. Each tile indexes its sets in a :class:`PrefixTree`, in
   hash order, and emits link counts and a spanning forest instead of the matching pairs.
5. Jaccard distance is a metric, so all sets within half the maximum distance of a large block's centre match each
   other. Such a *core* is counted like a class of duplicates, and the tries compare it only with sets outside it.

Shingles are compared by 64-bit hashes. Exact duplicates and cores take time linear in their size. Each remaining
set in a block is compared with the whole block, using as many additional tasks as needed.
"""

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from paywarden.llm.batches import (
    to_list_array,
    to_struct_array,
    counts_to_offsets,
    concat_ranges,
    text_udf,
    flatten_lists,
)
from paywarden.llm.components import (
    group_exact_duplicates,
    find_local_roots,
    with_duplicate_groups,
)
from paywarden.llm.lookups import (
    materialize_lookup,
    filter_by_ids,
    exclude_ids,
    materialize_parquet,
)
from paywarden.llm.prefix_tree import PrefixTree
from paywarden.llm.words import hash_shingles, split_words
from paywarden.session import materialize

MAX_TILE_SETS = 2048
MAX_TILE_SHINGLES = 2**20

# The join is exact under any consistent global ordering, so frequencies are counted only for the low end of the hash
# range, the *head* of each set. The head covers the prefix fraction plus this margin to select rare shingles from.
_HEAD_MARGIN = 0.2

# For parallelism, a block is split into up to this many small stripes before stripes grow towards their size limit.
_EARLY_STRIPES, _EARLY_STRIPE_SETS = 32, 64

_FIELD_TYPES = {
    "fingerprint": "binary",
    "n_shingles": "bigint",
    "prefix_size": "bigint",
    "head_size": "bigint",
    "head": "array<bigint>",
    "tokens": "array<bigint>",
}
_IDENTITY_COLUMNS = ("fingerprint", "n_shingles", "prefix_size", "head_size")


def find_jaccard_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_sets: int = MAX_TILE_SETS,
) -> DataFrame:
    """Link all documents whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``n_links`` (number of other rows linked directly),
    ``component_id`` (smallest id in the connected component) and ``kept`` (whether that is the row's own id).

    ASCII letters are lowercased and texts are never truncated. A text with fewer than ``shingle_words`` words has one
    shingle. A null or wordless text has none and is never linked. The threshold is inclusive. Each row is a separate
    document, so repeated rows are duplicates of each other. A row with a null id is linked normally but never
    supplies the component id. Other columns are ignored, and empty input returns an empty result.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError("The threshold must lie in (0, 1], and a shingle needs a word")
    shingler = _ShingleSets(shingle_words, Fraction(threshold).limit_denominator(10**6))
    texts = documents.select(col("doc_id").cast("bigint"), "text")
    fingerprints = materialize(shingler.describe(texts, *_IDENTITY_COLUMNS))
    classes = group_exact_duplicates(
        fingerprints.filter(col("n_shingles") > 0), _IDENTITY_COLUMNS, "doc_id"
    )

    # Frequency counting tolerates collisions, so shuffle only as many hash bits as the corpus size requires.
    total_shingles = fingerprints.agg(F.sum("n_shingles")).first()[0] or 0
    truncated_token = shiftright(
        "token", max(63 - total_shingles.bit_length() - 6, 0)
    ).alias("token")
    texts = texts.fillna({"doc_id": 0})
    ids = fingerprints.select("doc_id").fillna(0)
    shingle_counts = _count_shingles(shingler.describe(texts, "head"), truncated_token)
    candidates = _build_candidate_sets(texts, shingler, ids, classes, shingle_counts)
    assignments = _assign_blocks(candidates, shingle_counts, truncated_token)
    cores = _find_cores(candidates, assignments, shingler.threshold, tile_sets)
    link_counts = materialize(
        _cut_into_tiles(
            candidates,
            assignments.join(cores.drop("copies"), "class_id", "left"),
            tile_sets,
        )
        .groupBy("block", "low", "high")
        .applyInArrow(
            lambda tile: _join_tile(tile, shingler.threshold),
            "class_id bigint, links bigint, root bigint",
        )
        .unionByName(_count_core_links(cores))
    )
    degrees = link_counts.groupBy("class_id").agg(F.sum("links").alias("links"))
    doc_metadata = fingerprints.select("doc_id", "n_shingles", "fingerprint")
    return with_duplicate_groups(
        doc_metadata, "doc_id", classes, degrees, link_counts.select("class_id", "root")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each :func:`find_jaccard_groups` group, preserving all columns.

    Rows with the same id and text are deduplicated. Different texts that share an id are all kept if any one is.
    Rows with a null id cannot be joined to a result and are always kept.
    """
    groups = find_jaccard_groups(documents, shingle_words, threshold).filter(
        col("doc_id").isNotNull()
    )
    status_by_id = groups.groupBy("doc_id").agg(
        F.max("kept").alias("kept"), count("*").alias("rows")
    )
    duplicate_ids = materialize_lookup(
        status_by_id.filter(~col("kept") | (col("rows") > 1))
    )
    deduplicated = filter_by_ids(
        documents, duplicate_ids.filter("kept")
    ).dropDuplicates(["doc_id", "text"])
    return exclude_ids(documents, duplicate_ids).union(deduplicated)


class _ShingleSets:
    """Computes each text's sorted set of shingle hashes. Recomputing the sets is cheaper than materializing them."""

    def __init__(self, shingle_words: int, threshold: Fraction):
        self.shingle_words = shingle_words
        self.threshold = threshold

    def describe(self, texts: DataFrame, *fields: str) -> DataFrame:
        """Return ``doc_id`` and the requested ``fields`` from ``_FIELD_TYPES``."""

        def compute_shingle_sets(batch: pa.Array) -> pa.Array:
            columns = self._describe(batch)
            return to_struct_array(**{name: columns[name] for name in fields})

        result_schema = ", ".join(f"{name} {_FIELD_TYPES[name]}" for name in fields)
        with_sets = texts.select(
            "doc_id", text_udf(compute_shingle_sets, result_schema)("text").alias("set")
        )
        return with_sets.select("doc_id", "set.*")

    def _describe(self, texts: pa.Array) -> dict:
        hashes, offsets = hash_shingles(
            split_words(pc.ascii_lower(texts)), self.shingle_words, short_as_one=True
        )
        tokens = (hashes >> 1).view(np.int64)
        for start, stop in pairwise(offsets):
            tokens[start:stop].sort()
        is_new = np.diff(tokens, prepend=-1, append=-1) != 0
        is_new[offsets] = True
        tokens, offsets = tokens[is_new[:-1]], counts_to_offsets(is_new)[offsets]
        sizes = np.diff(offsets)
        max_distance = 1 - self.threshold
        prefix_sizes = np.minimum(
            sizes * max_distance.numerator // max_distance.denominator + 1, sizes
        )
        head_limit = int(min(max_distance + Fraction(_HEAD_MARGIN), 1) * (2**63 - 1))
        head_sizes = np.maximum(
            np.diff(counts_to_offsets(tokens <= head_limit)[offsets]), prefix_sizes
        )
        digests = [
            xxhash.xxh3_128_digest(tokens[start:stop])
            for start, stop in pairwise(offsets)
        ]
        return {
            "fingerprint": pa.array(digests, pa.binary()),
            "n_shingles": sizes,
            "prefix_size": prefix_sizes,
            "head_size": head_sizes,
            "head": to_list_array(
                tokens[concat_ranges(offsets[:-1], head_sizes)],
                counts_to_offsets(head_sizes),
            ),
            "tokens": to_list_array(tokens, offsets),
        }


def _count_shingles(heads: DataFrame, truncated_token: Column) -> DataFrame:
    """Return each shared ``token`` with its ``frequency`` and smallest ``doc_id``. Rows with a null token hold the
    ``count`` of shingles unique to each document."""
    frequencies = (
        heads.select("doc_id", explode("head").alias("token"))
        .groupBy(truncated_token)
        .agg(count("*").alias("frequency"), F.min("doc_id").alias("doc_id"))
    )
    shared_token = when(col("frequency") > 1, col("token")).alias("token")
    return materialize(frequencies.groupBy("doc_id", "frequency", shared_token).count())


def _build_candidate_sets(
    texts: DataFrame,
    shingler: _ShingleSets,
    ids: DataFrame,
    classes: DataFrame,
    shingle_counts: DataFrame,
) -> DataFrame:
    """Return the ``tokens`` of classes with prefix slots (``open_places``) not filled by unique shingles."""
    duplicate_ids = ids.groupBy("doc_id").count().filter(col("count") > 1)
    unique_counts = exclude_ids(
        shingle_counts.filter(col("token").isNull()).select("doc_id", "count"),
        duplicate_ids,
    )
    eligible = materialize_lookup(
        classes.withColumn("doc_id", coalesce("first_id", lit(0)))
        .join(unique_counts, "doc_id", "left")
        .withColumn("open_places", col("prefix_size") - coalesce("count", lit(0)))
        .filter(col("open_places") > 0)
        .drop("first_id", "prefix_size", "count")
    )
    candidates = shingler.describe(
        filter_by_ids(texts, eligible), "fingerprint", "tokens"
    ).join(eligible, ["doc_id", "fingerprint"])
    return materialize(
        candidates.drop("doc_id", "fingerprint").dropDuplicates(["class_id"])
    )


def _assign_blocks(
    candidates: DataFrame, shingle_counts: DataFrame, truncated_token: Column
) -> DataFrame:
    """Return the ``blocks`` of each class: the smallest ``doc_id`` for each of its rarest shared shingles."""
    keys = ["class_id", "n_shingles", "open_places"]
    heads = candidates.select(
        *keys,
        explode(F.slice("tokens", 1, col("head_size").cast("int"))).alias("token"),
    )
    rarest_first = sort_array(collect_list(struct("frequency", "token", "doc_id")))
    prefix = F.slice(rarest_first, 1, col("open_places").cast("int"))
    shared_tokens = heads.select(*keys, truncated_token).join(shingle_counts, "token")
    return materialize_parquet(
        shared_tokens.groupBy(*keys).agg(
            array_distinct(prefix["doc_id"]).alias("blocks")
        )
    )


def _count_stripes(n_sets: Column, tokens: Column, tile_sets: int) -> Column:
    """Return the number of stripes (hash partitions of a block) needed for the given set and token counts."""
    min_stripes = least(ceil(n_sets / _EARLY_STRIPE_SETS), lit(_EARLY_STRIPES))
    return greatest(
        min_stripes,
        ceil(n_sets / tile_sets),
        least(ceil(tokens / MAX_TILE_SHINGLES), n_sets),
    )


def _assign_stripe(stripe_count_col: str) -> Column:
    return pmod(xxhash64("class_id"), col(stripe_count_col))


def _find_cores(
    candidates: DataFrame, placed: DataFrame, threshold: Fraction, tile_sets: int
) -> DataFrame:
    """Return ``class_id`` and ``copies`` for the sets in the ``core`` of their largest block.

    The choice of centre does not affect the resulting links, so it is computed from a single stripe.
    """
    block_members = placed.select(
        "class_id", "n_shingles", explode("blocks").alias("core")
    )
    n_sets = count("*")
    large_blocks = materialize_lookup(
        block_members.groupBy("core")
        .agg(
            n_sets.alias("sets"),
            _count_stripes(n_sets, F.sum("n_shingles"), tile_sets).alias("stripes"),
        )
        .filter(col("stripes") > 1)
    )
    largest = F.max(struct("sets", "core", "stripes")).alias("largest")
    primary_blocks = materialize_lookup(
        block_members.join(large_blocks, "core")
        .groupBy("class_id")
        .agg(largest)
        .select("class_id", "largest.*")
    )
    core_candidates = candidates.join(primary_blocks, "class_id")
    first_stripe = core_candidates.filter(_assign_stripe("stripes") == 0).select(
        "core", "tokens"
    )
    centres = materialize_parquet(
        first_stripe.groupBy("core").applyInArrow(
            _compute_centre, "core bigint, centre array<bigint>"
        )
    )
    union_size = size("tokens") + size("centre") - col("shared")
    min_similarity = (1 + threshold) / 2
    return materialize_parquet(
        core_candidates.join(centres, "core")
        .withColumn("shared", size(array_intersect("tokens", "centre")).cast("bigint"))
        .filter(
            col("shared") * min_similarity.denominator
            >= union_size * min_similarity.numerator
        )
        .select("class_id", "copies", "core")
    )


def _compute_centre(stripe: pa.Table) -> pa.Table:
    """Return the tokens that occur in more than half of the stripe's sets."""
    tokens, counts = np.unique(
        pc.list_flatten(stripe["tokens"]).to_numpy(), return_counts=True
    )
    centre = tokens[2 * counts > len(stripe)]
    return pa.table(
        {
            "core": stripe["core"][:1],
            "centre": to_list_array(centre, counts_to_offsets([len(centre)])),
        }
    )


def _count_core_links(cores: DataFrame) -> DataFrame:
    """Count each member's ``links`` to the rest of its core, using the smallest class id as the common ``root``."""
    totals = materialize_lookup(
        cores.groupBy("core").agg(
            F.sum("copies").alias("rows"), F.min("class_id").alias("root")
        )
    )
    links = (col("rows") - col("copies")).alias("links")
    return (
        cores.join(totals, "core")
        .select("class_id", links, "root")
        .filter(col("links") > 0)
    )


def _cut_into_tiles(
    candidates: DataFrame, placed: DataFrame, tile_sets: int
) -> DataFrame:
    """Hash-partition each block's sets into stripes. Tile ``(low, high)`` compares two stripes, or one with itself.

    A block's largest core goes in ``inner`` stripes, which are compared only with the ``outer`` ones holding the rest.
    """
    n_sets, n_tokens = col("sets"), col("tokens")
    n_core_sets, n_core_tokens = (
        coalesce(f"main.{name}", lit(0)) for name in ("sets", "tokens")
    )
    largest_core = F.max(
        when(col("core").isNotNull(), struct("sets", "tokens", "core"))
    )
    blocks = materialize_lookup(
        placed.select("n_shingles", "core", explode("blocks").alias("block"))
        .groupBy("block", "core")
        .agg(count("*").alias("sets"), F.sum("n_shingles").alias("tokens"))
        .groupBy("block")
        .agg(
            F.sum(n_sets).alias("sets"),
            F.sum(n_tokens).alias("tokens"),
            largest_core.alias("main"),
        )
        .filter(n_sets > greatest(n_core_sets, lit(1)))
        .select(
            "block",
            col("main.core").alias("main_core"),
            _count_stripes(n_core_sets, n_core_tokens, tile_sets).alias("inner"),
            _count_stripes(
                n_sets - n_core_sets, n_tokens - n_core_tokens, tile_sets
            ).alias("outer"),
        )
    )
    is_inner = col("core") == col("main_core")
    n_outer = col("outer")
    stripe = when(is_inner, n_outer + _assign_stripe("inner")).otherwise(
        _assign_stripe("outer")
    )
    n_paired_stripes = when(is_inner, n_outer).otherwise(n_outer + col("inner"))
    return (
        candidates.join(placed, "class_id")
        .select(
            "class_id",
            "copies",
            "tokens",
            "core",
            "blocks",
            explode("blocks").alias("block"),
        )
        .join(blocks, "block")
        .withColumn("stripe", stripe)
        .withColumn("other", explode(sequence(lit(0), n_paired_stripes - 1)))
        .withColumns(
            {"low": least("stripe", "other"), "high": greatest("stripe", "other")}
        )
        .drop("main_core", "inner", "outer", "other")
    )


def _join_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Count a tile's links. A pair counts only in its lowest shared block; same-core pairs are counted separately."""
    block, low, high = (tile[name][0].as_py() for name in ("block", "low", "high"))
    class_ids, copies, stripes = (
        tile[name].to_numpy() for name in ("class_id", "copies", "stripe")
    )
    tokens, offsets = flatten_lists(tile["tokens"].combine_chunks())
    sets = np.split(tokens.to_numpy(), offsets[1:-1])
    dedup_keys = [
        {other for other in blocks if other < block}
        | (set() if core is None else {("core", core)})
        for blocks, core in zip(tile["blocks"].to_pylist(), tile["core"].to_pylist())
    ]
    build_rows = np.flatnonzero(stripes == low)
    probe_rows = np.flatnonzero(stripes == high)

    adjacency = np.zeros((len(build_rows), len(sets)), bool)
    if len(build_rows) and not set.intersection(*dedup_keys):
        tree = PrefixTree([sets[row] for row in build_rows])
        for set_id, matches in tree.join(
            [sets[row] for row in probe_rows], threshold, earlier_only=low == high
        ):
            matched_rows = probe_rows[matches]
            if build_keys := dedup_keys[build_rows[set_id]]:
                matched_rows = [
                    row
                    for row in matched_rows
                    if build_keys.isdisjoint(dedup_keys[row])
                ]
            adjacency[set_id, matched_rows] = True
    left, right = np.nonzero(adjacency)
    left = build_rows[left]
    links = np.bincount(left, copies[right], len(sets)) + np.bincount(
        right, copies[left], len(sets)
    )
    roots = class_ids[find_local_roots(len(sets), left, right)]
    return pa.table(
        {"class_id": class_ids, "links": links.astype(np.int64), "root": roots}
    ).filter(links > 0)
