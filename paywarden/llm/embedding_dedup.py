"""Near-duplicate detection for embeddings using sorted random-hyperplane LSH keys (Charikar, 2002).

Each pass assigns every vector a 63-bit key, sorts the vectors by key, and compares each with the next ``window``
vectors. The links are the union, over all passes, of the pairs whose exact cosine similarity meets the threshold.

Only keys are sorted. Windows are compared in blocks of consecutive ranks that overlap by one window, so tasks stay
balanced regardless of skew, and the result does not depend on partitioning. Each block is first screened using
32-byte sketches, and full vectors are joined only for candidates whose sketch is close to another.

A *hot bucket* is a set of keys with a common prefix that is too large for one window. All its pairs are compared in
tiles of bounded size, which emit link counts and a spanning forest. A pair is counted in its first shared hot bucket.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    array_sort,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    greatest,
    least,
    lit,
    map_from_entries,
    pmod,
    posexplode_outer,
    sequence,
    shiftright,
    size,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from paywarden.llm.batches import to_list_array, counts_to_offsets
from paywarden.llm.components import (
    group_exact_duplicates,
    find_local_roots,
    with_duplicate_groups,
)
from paywarden.llm.lookups import materialize_lookup
from paywarden.operators.ordering import with_running_totals
from paywarden.session import materialize

KEY_BITS = 63
MIN_PASSES = 8
WINDOWS_PER_BLOCK = 8
TILE_ROWS = 1024

# A sketch consists of SKETCH_KEYS extra keys. Two sketches are close if their Hamming distance is at most
# SKETCH_DEVIATIONS standard deviations above the mean for a pair at the threshold, which misses fewer than
# one such pair in 10,000.
SKETCH_KEYS = 4
SKETCH_DEVIATIONS = 4

_BLOCK_KEYS = ("dimensions", "pass", "block")
_BUCKET_KEYS = ("dimensions", "pass", "prefix")


def compute_prefix_bits(num_vectors: int, window: int) -> int:
    """Return the key prefix length that splits uniformly distributed vectors into buckets of at most half a window."""
    return math.ceil(math.log2(max(num_vectors / window, 1))) + 1


def compute_num_passes(
    num_vectors: int, threshold: float, window: int, recall: float
) -> int:
    """Return the number of passes needed to find a pair at the threshold with probability ``recall``.

    This holds for any distribution of vectors: a pair is compared, in a window or in a hot bucket, whenever its keys
    agree on the first :func:`compute_prefix_bits` bits.
    """
    bit_match_probability = 1 - math.acos(threshold) / math.pi
    recall_per_pass = min(
        bit_match_probability ** compute_prefix_bits(num_vectors, window), recall
    )
    return max(
        math.ceil(math.log1p(-recall) / math.log1p(-recall_per_pass)), MIN_PASSES
    )


class EmbeddingNearDuplicates:
    """Finds pairs of rows whose ``embedding`` values have a cosine similarity of at least ``threshold``.

    Every link is verified in double precision, and the threshold is inclusive. The search is approximate:
    ``passes`` defaults to the result of :func:`compute_num_passes` for the target ``recall``. Identical vectors are
    always linked. The number of links per vector is unbounded, and the runtime for a dense cluster is quadratic
    in its size.

    Vectors that are null, empty or zero, or contain a null or non-finite component, are never linked, nor are vectors
    of different lengths. Each row counts as a separate vector, so repeated rows are duplicates of each other. A row
    with a null ``vec_id`` is linked normally but does not determine its group's id. Other columns are ignored, and
    empty input produces empty results.
    """

    def __init__(
        self,
        embeddings: DataFrame,
        threshold: float = 0.9,
        window: int = 256,
        recall: float = 0.99,
        passes: int | None = None,
        seed: int = 42,
    ):
        if not 0 < threshold <= 1 or not 0 < recall < 1 or window < 1:
            raise ValueError(
                "The threshold must lie in (0, 1], the recall in (0, 1), and a window needs a vector"
            )
        vector = col("embedding")
        fingerprint = struct(
            xxhash64(vector).alias("low"), xxhash64(size(vector), vector).alias("high")
        )
        self._rows = embeddings.select(
            col("vec_id").cast("bigint"), vector, fingerprint.alias("fingerprint")
        )
        self._rows = self._rows.withColumn(
            "fingerprint", when(_is_finite_nonzero(vector), col("fingerprint"))
        )
        valid_rows = self._rows.filter(col("fingerprint").isNotNull())
        self._classes = group_exact_duplicates(
            valid_rows, ["fingerprint", "embedding"], "vec_id"
        )
        num_distinct = self._classes.count()
        self.passes = passes or compute_num_passes(
            num_distinct, threshold, window, recall
        )
        ranked_keys = _rank_lsh_keys(self._classes, self.passes, seed)
        bucket_members = materialize(
            _get_hot_bucket_members(
                ranked_keys, compute_prefix_bits(num_distinct, window), window
            )
        )
        vectors = _with_hot_buckets(
            self._classes.select("class_id", "copies", "embedding"),
            bucket_members,
            self.passes,
        )
        self._threshold = threshold
        self._tiles = _replicate_to_tiles(
            bucket_members.join(vectors, "class_id")
        ).groupBy(*_BUCKET_KEYS, "low", "high")
        self._counted = materialize(
            self._tiles.applyInArrow(
                lambda tile: _count_tile_links(tile, threshold),
                "class_id bigint, root bigint, links bigint",
            )
        )
        self._found = materialize(
            _assign_sketches_to_blocks(
                self._classes, ranked_keys, self.passes, window, seed
            )
            .groupBy(*_BLOCK_KEYS)
            .applyInArrow(
                lambda block: _screen_windows(block, threshold, window),
                "class_id bigint, dimensions int, pass int, rank bigint, block bigint",
            )
            .join(vectors, "class_id")
            .groupBy(*_BLOCK_KEYS)
            .applyInArrow(
                lambda block: _verify_windows(block, threshold, window),
                "class_id bigint, root bigint, partners array<bigint>, partner_copies array<bigint>",
            )
        )

    def groups(self) -> DataFrame:
        """Return one row per input row: ``vec_id``, ``n_links`` (number of directly linked rows), ``component_id``
        (smallest id in the connected component) and ``kept`` (whether ``vec_id`` equals ``component_id``).
        """
        aggregations = [
            flatten(collect_list(name)).alias(name)
            for name in ("partners", "partner_copies")
        ]
        link_count = arrow_udf(_sum_distinct_partner_counts, "bigint")(
            "partners", "partner_copies"
        )
        degrees = (
            self._found.groupBy("class_id")
            .agg(*aggregations)
            .select("class_id", link_count.alias("links"))
        )
        degrees = (
            degrees.union(self._counted.drop("root"))
            .groupBy("class_id")
            .agg(F.sum("links").alias("links"))
        )
        edges = self._found.select("class_id", "root").union(
            self._counted.drop("links")
        )
        return with_duplicate_groups(
            self._rows.drop("embedding"), "vec_id", self._classes, degrees, edges
        )

    def pairs(self) -> DataFrame:
        """Return each link between distinct vectors once, with ``vec_id`` less than ``other_id``. Identical
        vectors are represented by their smallest id."""
        ids = self._classes.select("class_id", "first_id")
        threshold = self._threshold
        hot_bucket_pairs = self._tiles.applyInArrow(
            lambda tile: _list_tile_links(tile, threshold),
            "class_id bigint, partner bigint",
        )
        return (
            self._found.select("class_id", explode("partners").alias("partner"))
            .filter(col("class_id") < col("partner"))
            .distinct()
            .union(hot_bucket_pairs)
            .join(ids, "class_id")
            .join(ids.toDF("partner", "partner_id"), "partner")
            .select(array_sort(array("first_id", "partner_id")).alias("ids"))
            .select(col("ids")[0].alias("vec_id"), col("ids")[1].alias("other_id"))
        )


def _is_finite_nonzero(vector: Column) -> Column:
    """Check that all components are finite and at least one is nonzero. Spark orders NaN above infinity."""
    max_abs = greatest(array_max(vector), -array_min(vector))
    return (
        (max_abs > 0)
        & (max_abs < math.inf)
        & (size(array_compact(vector)) == size(vector))
    )


def _rank_lsh_keys(classes: DataFrame, passes: int, seed: int) -> DataFrame:
    """Compute each vector's LSH ``key`` per ``pass``, a tie-breaking hash (``tie``), and its ``rank`` by both."""
    keys = classes.select(
        "class_id",
        "fingerprint",
        size("embedding").alias("dimensions"),
        posexplode_outer(_projection_keys(range(passes), seed)).alias("pass", "key"),
    )
    keys = keys.withColumns(
        {"tie": xxhash64("pass", "fingerprint"), "vectors": lit(1)}
    ).drop("fingerprint")
    ranked_keys = with_running_totals(
        keys, ["dimensions", "pass"], struct("key", "tie"), ["vectors"]
    )
    return ranked_keys.select(
        "class_id",
        "dimensions",
        "pass",
        "key",
        "tie",
        (col("running_vectors") - 1).alias("rank"),
    )


def _get_hot_bucket_members(
    ranked_keys: DataFrame, prefix_bits: int, window: int
) -> DataFrame:
    """Return the members of each hot bucket, hash-partitioned into ``parts`` of up to roughly ``TILE_ROWS`` rows."""
    keys = ranked_keys.withColumn("prefix", shiftright("key", KEY_BITS - prefix_bits))
    hot_buckets = keys.groupBy(*_BUCKET_KEYS).count().filter(col("count") > window + 1)
    hot_buckets = materialize_lookup(
        hot_buckets.select(*_BUCKET_KEYS, ceil(col("count") / TILE_ROWS).alias("parts"))
    )
    return keys.join(hot_buckets, list(_BUCKET_KEYS)).select(
        "class_id", *_BUCKET_KEYS, "parts", pmod("tie", "parts").alias("part")
    )


def _with_hot_buckets(
    vectors: DataFrame, bucket_members: DataFrame, passes: int
) -> DataFrame:
    """Add ``crowds``, an array with the vector's hot bucket prefix for each pass, or -1 if it is in no hot bucket."""
    prefixes = map_from_entries(collect_list(struct("pass", "prefix"))).alias(
        "prefixes"
    )
    hot_buckets = array(
        *(
            coalesce(try_element_at("prefixes", lit(pass_index)), lit(-1))
            for pass_index in range(passes)
        )
    )
    joined = vectors.join(
        bucket_members.groupBy("class_id").agg(prefixes), "class_id", "left"
    )
    return joined.select(*vectors.columns, hot_buckets.alias("crowds"))


def _replicate_to_tiles(bucket_members: DataFrame) -> DataFrame:
    """Replicate each member to every tile of its part. A tile compares parts ``low`` and ``high`` of a hot bucket."""
    replicated = bucket_members.withColumn(
        "other", explode(sequence(lit(0), col("parts") - 1))
    )
    tile_columns = {"low": least("part", "other"), "high": greatest("part", "other")}
    return replicated.withColumns(tile_columns).drop("parts", "other")


def _assign_sketches_to_blocks(
    classes: DataFrame, ranked_keys: DataFrame, passes: int, window: int, seed: int
) -> DataFrame:
    """Assign sketches to a ``block`` by ``rank`` in each ``pass``. A block's first window is also in the previous one."""
    sketch = _projection_keys(range(passes, passes + SKETCH_KEYS), seed)
    rank = col("rank")
    block_rows = WINDOWS_PER_BLOCK * window
    blocks = sequence(
        floor(greatest(rank - window, lit(0)) / block_rows), floor(rank / block_rows)
    )
    return (
        ranked_keys.select("class_id", "dimensions", "pass", "rank")
        .join(classes.select("class_id", sketch.alias("sketch")), "class_id")
        .withColumn("block", explode(blocks))
    )


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack equal-length vectors as float64, scaling each by a power of two, which is exact and prevents overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _projection_keys(key_indices: range, seed: int) -> Column:
    """Compute one LSH key per index. Each bit records which side of a random hyperplane the ``embedding`` lies on."""

    @arrow_udf("array<bigint>")
    def projection_keys(vectors: pa.Array) -> pa.Array:
        lengths = vectors.value_lengths().to_numpy()
        keys = np.empty((len(vectors), len(key_indices)), np.int64)
        bit_values = 1 << np.arange(KEY_BITS)[::-1]
        for dimensions in np.unique(lengths):
            row_indices = np.flatnonzero(lengths == dimensions)
            matrix = _to_scaled_matrix(vectors.take(row_indices))
            for column_index, key_index in enumerate(key_indices):
                hyperplanes = np.random.default_rng([seed, key_index]).standard_normal(
                    (dimensions, KEY_BITS)
                )
                keys[row_indices, column_index] = (
                    matrix @ hyperplanes > 0
                ) @ bit_values
        return to_list_array(
            keys.ravel(), np.arange(len(vectors) + 1) * len(key_indices)
        )

    return projection_keys("embedding")


def _find_window_pairs(
    num_rows: int, window: int, are_close: Callable[[slice, slice], np.ndarray]
) -> np.ndarray:
    """Return the index pairs of close rows at most ``window`` apart. ``are_close`` compares two row slices pairwise."""
    slices = (
        (slice(start, start + window), slice(start, start + 2 * window))
        for start in range(0, num_rows, window)
    )
    pairs = np.concatenate(
        [
            left_rows.start + np.argwhere(are_close(left_rows, right_rows))
            for left_rows, right_rows in slices
        ]
    )
    gaps = pairs[:, 1] - pairs[:, 0]
    return pairs[(gaps > 0) & (gaps <= window)]


def _screen_windows(block: pa.Table, threshold: float, window: int) -> pa.Table:
    """Filter a block to candidate rows whose sketch is close in Hamming distance to another within their window."""
    block = block.sort_by("rank")
    sketches = (
        block["sketch"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .view(np.uint64)
        .reshape(-1, SKETCH_KEYS)
        .T.copy()
    )
    num_bits = SKETCH_KEYS * KEY_BITS
    mismatch_rate = math.acos(threshold) / math.pi
    max_distance = math.ceil(
        num_bits * mismatch_rate
        + SKETCH_DEVIATIONS * math.sqrt(num_bits * mismatch_rate * (1 - mismatch_rate))
    )

    def are_close(left_rows: slice, right_rows: slice) -> np.ndarray:
        return (
            sum(
                (
                    np.bitwise_count(keys[left_rows, None] ^ keys[right_rows])
                    for keys in sketches
                ),
                np.uint16(0),
            )
            <= max_distance
        )

    return block.drop_columns("sketch").take(
        np.unique(_find_window_pairs(len(block), window, are_close))
    )


def _hot_buckets_by_pass(table: pa.Table) -> np.ndarray:
    return (
        table["crowds"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(table), -1)
        .T.copy()
    )


def _find_new_links(
    matrix: np.ndarray,
    hot_buckets: np.ndarray,
    left_rows: slice,
    right_rows: slice,
    threshold: float,
) -> np.ndarray:
    """Return a mask of the pairs from two row slices that meet the cosine threshold and share none of ``hot_buckets``."""
    squared_norms = (
        np.einsum("ij,ij->i", matrix[rows], matrix[rows])
        for rows in (left_rows, right_rows)
    )
    is_linked = (
        matrix[left_rows] @ matrix[right_rows].T / np.sqrt(np.outer(*squared_norms))
        >= threshold
    )
    for prefixes in hot_buckets[(hot_buckets[:, left_rows] >= 0).any(axis=1)]:
        is_linked &= prefixes[left_rows, None] != np.where(
            prefixes[right_rows] < 0, -2, prefixes[right_rows]
        )
    return is_linked


def _find_tile_links(tile: pa.Table, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Return each linked pair of rows in a tile once, excluding pairs that shared a hot bucket in an earlier pass."""
    pass_index, low, high = (tile[name][0].as_py() for name in ("pass", "low", "high"))
    parts = tile["part"].to_numpy()
    order = np.argsort(parts)
    split_index = np.count_nonzero(parts == low)
    matrix = _to_scaled_matrix(tile["embedding"].combine_chunks())[order]
    earlier_buckets = _hot_buckets_by_pass(tile)[:pass_index].take(order, 1)
    right_start = 0 if low == high else split_index
    is_linked = _find_new_links(
        matrix, earlier_buckets, slice(split_index), slice(right_start, None), threshold
    )
    left, right = np.nonzero(np.triu(is_linked, 1) if low == high else is_linked)
    return order[left], order[right_start + right]


def _count_tile_links(tile: pa.Table, threshold: float) -> pa.Table:
    left, right = _find_tile_links(tile, threshold)
    class_ids = tile["class_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    link_counts = np.bincount(left, copies[right], len(tile)) + np.bincount(
        right, copies[left], len(tile)
    )
    roots = class_ids[find_local_roots(len(tile), left, right)]
    return pa.table(
        {"class_id": class_ids, "root": roots, "links": link_counts.astype(np.int64)}
    ).filter(link_counts > 0)


def _list_tile_links(tile: pa.Table, threshold: float) -> pa.Table:
    return pa.table(
        [
            tile["class_id"].take(row_indices)
            for row_indices in _find_tile_links(tile, threshold)
        ],
        ["class_id", "partner"],
    )


def _verify_windows(block: pa.Table, threshold: float, window: int) -> pa.Table:
    block = block.sort_by("rank")
    matrix = _to_scaled_matrix(block["embedding"].combine_chunks())
    hot_buckets = _hot_buckets_by_pass(block)

    def are_close(left_rows: slice, right_rows: slice) -> np.ndarray:
        return _find_new_links(matrix, hot_buckets, left_rows, right_rows, threshold)

    left, right = _find_window_pairs(len(block), window, are_close).T
    sources = np.concatenate([left, right])
    partners = np.concatenate([right, left])
    partners = partners[np.argsort(sources, kind="stable")]
    linked_rows, counts = np.unique(sources, return_counts=True)
    class_ids = block["class_id"].to_numpy()
    return pa.table(
        {
            "class_id": class_ids[linked_rows],
            "root": class_ids[find_local_roots(len(matrix), left, right)[linked_rows]],
            "partners": to_list_array(class_ids[partners], counts_to_offsets(counts)),
            "partner_copies": to_list_array(
                block["copies"].to_numpy()[partners], counts_to_offsets(counts)
            ),
        }
    )


def _sum_distinct_partner_counts(partners: pa.Array, copies: pa.Array) -> pa.Array:
    """Sum the row counts of each vector's partners, deduplicating partners found in multiple passes."""
    totals = [
        counts.values.to_numpy()[
            np.unique(partner_ids.values.to_numpy(), return_index=True)[1]
        ].sum()
        for partner_ids, counts in zip(partners, copies)
    ]
    return pa.array(totals, pa.int64())
