"""Remove exact and near-duplicate passages across documents using compact windows.

A text's tokens are its word shingles, and a *window* is the tokens of ``min_words`` consecutive words.

1. For each of a few hash functions, a Cartesian tree groups all windows with the same min-hash into one compact window.
2. Each compact window is paired with the earliest one that has the same min-hash, so a passage shared by a million
   documents produces a million rows rather than one row per pair.
3. An interval join within each document keeps the windows for which enough hash functions agree on the source.
4. These candidates are verified against the source's tokens.
5. The earliest document with a min-hash may share only a phrase, masking a later true source. Windows whose min-hashes
   are all shared but that were not verified as exact duplicates are therefore regrouped by content hash.
6. That document may also mask the source of a near duplicate. If nearly all tokens of a retained window occur in
   earlier documents, it is verified against a growing number of postings of its rarest tokens, until it is removed
   or the postings are exhausted. If even those tokens are common, it is compared only with texts that contain its
   first and last tokens about one window apart.

Every exact duplicate is found. A near duplicate is found if enough min-hashes agree: with the defaults, recall is 97%
for isolated windows at the threshold, and higher for longer or more similar passages.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    arrow_udf,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from paywarden.llm import lookups
from paywarden.llm.batches import (
    to_list_array,
    to_struct_array,
    counts_to_offsets,
    offsets_to_parent_indices,
    get_utf8_buffers,
    concat_ranges,
    split_batch_by_bytes,
    text_udf,
    flatten_lists,
)
from paywarden.llm.compact_windows import (
    build_compact_windows,
    compare_windows,
    find_covered_intervals,
    find_near_duplicate_windows,
    overlaps_any,
)
from paywarden.llm.words import rehash, hash_shingles, split_words
from paywarden.operators.ordering import with_running_totals
from paywarden.session import materialize

# A compact window's position is packed into one integer to keep the largest shuffle small: its centre, plus two
# 16-bit offsets from the centre back to the starts of its first and last windows.
_FIELD_BITS = 16
_LINE_BITS = 32

# The search for later sources starts with a few postings, and each round multiplies the limit by the growth factor.
_INITIAL_POSTINGS = 2
_POSTINGS_GROWTH_FACTOR = 8
_COMMON_TOKEN_FREQUENCY = 16
# Occurrences of a signature within the same 256-token block of a text are merged into one probe or one posting.
_BLOCK_BITS = 8
_WINDOW_BATCH_SIZE = 4096
_PAIRS_PER_TASK = 20_000

# Bit flags for a probe token's roles: looked up on its own, as a window's last token (tail), or as its first (head).
# A head's bit is chosen by its tail modulo _HEAD_BITS, so that texts emit few head/tail pairs that no probe needs.
_ALONE, _TAIL = 1, 2
_HEAD_SHIFT, _HEAD_BITS = 2, 61

_SIGNATURES_SCHEMA = "signature bigint, doc_id bigint, place bigint, occurrence int"
_RANGE_FIELDS = "first: bigint, stop: bigint"
_PLANS_SCHEMA = f"""doc_id bigint, suspects array<struct<{_RANGE_FIELDS}>>, similar array<struct<{_RANGE_FIELDS}>>,
    candidates array<struct<{_RANGE_FIELDS}, source: bigint, shift: bigint>>"""
_VERIFIED_SCHEMA = f"""doc_id bigint, text_hash bigint, passages array<struct<{_RANGE_FIELDS}, source: bigint>>,
    unsettled array<struct<{_RANGE_FIELDS}>>, stretches array<struct<{_RANGE_FIELDS}>>, tokens array<bigint>"""
_TOKENS_SCHEMA = "signature bigint, doc_id bigint, place bigint"
_TOKEN_COUNTS_SCHEMA = (
    "signature bigint, first_id bigint, holders bigint, askers array<bigint>"
)
_PROBES_SCHEMA = "doc_id bigint, signature bigint, head bigint, tail bigint, first bigint, own array<int>"
_POSTINGS_SCHEMA = "signature bigint, source bigint, place bigint, last_place bigint"
_PASSAGES_SCHEMA = (
    f"doc_id bigint, passages array<struct<{_RANGE_FIELDS}, source: bigint>>"
)
_REMOVAL_SCHEMA = "text string, n_removed_words bigint, removed array<struct<start: bigint, end: bigint>>"


@dataclass(frozen=True)
class PassageSearchConfig:
    """Passages of at least ``min_words`` words are duplicates if each window's shingles meet the Jaccard ``similarity``
    threshold. A candidate is verified if at least ``agreeing`` of the ``hashes`` min-hashes match the same source.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hashes: int = 4
    agreeing: int = 2

    def __post_init__(self):
        if not (
            1 <= self.shingle_words <= self.min_words < 2**_FIELD_BITS
            and 1 <= self.agreeing <= self.hashes
        ):
            raise ValueError(
                "A passage must hold a shingle, and no more hashes can agree than there are"
            )

    @property
    def width(self) -> int:
        """Number of tokens in a window."""
        return self.min_words - self.shingle_words + 1

    @property
    def drift(self) -> int:
        """Maximum number of a window's tokens that can be missing from a near duplicate."""
        return math.floor(
            self.width * (1 - self.similarity) / (1 + self.similarity) + 1e-9
        )

    def tokens(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return hash_shingles(split_words(pc.ascii_lower(texts)), self.shingle_words)


def remove_repeated_passages(
    documents: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Remove passages from each ``text`` that also appear in a document with a smaller ``doc_id``.

    Adds ``n_removed_words``, the ``removed`` spans as ``(start, end)`` code point offsets into the original text, and
    the ``source_ids`` of the earlier documents. Matching ignores ASCII case and whitespace differences. Texts of any
    length are searched in full, and duplicates within a single document are kept.

    Null, empty and short texts are unchanged. Duplicate rows count as one document and get the same result. Rows with
    a null id are neither searched nor modified, and if different texts share an id, only the smallest is processed.
    Other columns pass through, existing output columns are overwritten, and empty input gives empty output.
    """
    return _apply_passage_removal(
        documents.drop("n_removed_words", "removed", "source_ids"), search
    ).select(
        "row.*",
        "cut.n_removed_words",
        "cut.removed",
        coalesce("source_ids", array()).alias("source_ids"),
    )


def deduplicate_passages(
    documents: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Remove duplicate passages as :func:`remove_repeated_passages` does, returning only the input columns.

    Documents whose words were all removed are dropped. An ``n_chars`` column, if present, is updated for modified texts.
    """
    has_removals = col("passages").isNotNull()
    deduplicated = _apply_passage_removal(documents, search).filter(
        ~has_removals | col("cut.text").rlike(r"\S")
    )
    if "n_chars" in documents.columns:
        length = F.length("cut.text").cast(documents.schema["n_chars"].dataType)
        n_chars = when(has_removals, length).otherwise(col("row.n_chars"))
        deduplicated = deduplicated.withColumn(
            "row", col("row").withField("n_chars", n_chars)
        )
    return deduplicated.select("row.*")


def _apply_passage_removal(
    documents: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Return each document as a ``row`` with updated text, its ``passages`` (or null) and removal details in ``cut``."""
    removals = materialize(
        _find_repeated_passages(_deduplicate_by_id(documents), search)
    )
    if (
        removals.agg(F.sum(size("passages") + size("source_ids"))).first()[0] or 0
    ) <= lookups.MAX_BROADCAST_ROWS:
        removals = broadcast(removals)
    text = col("row.text")
    has_removals = col("passages").isNotNull()
    return (
        documents.select(struct("*").alias("row"))
        .join(
            removals,
            (col("row.doc_id") == col("doc_id")) & (xxhash64(text) == col("text_hash")),
            "left",
        )
        .withColumn(
            "cut",
            text_udf(_cut_passages, _REMOVAL_SCHEMA)(
                when(has_removals, text), "passages"
            ),
        )
        .withColumn(
            "row",
            col("row").withField(
                "text", when(has_removals, col("cut.text")).otherwise(text)
            ),
        )
    )


def _deduplicate_by_id(documents: DataFrame) -> DataFrame:
    texts = documents.select(col("doc_id").cast("bigint"), "text").filter(
        col("doc_id").isNotNull()
    )
    duplicate_ids = lookups.materialize_lookup(
        texts.groupBy("doc_id").count().filter(col("count") > 1)
    )
    if duplicate_ids.isEmpty():
        return texts
    canonical_texts = (
        lookups.filter_by_ids(texts, duplicate_ids).groupBy("doc_id").agg(F.min("text"))
    )
    return lookups.exclude_ids(texts, duplicate_ids).union(canonical_texts)


def _find_repeated_passages(texts: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, duplicate ``passages`` as sorted disjoint word ranges, and ``source_ids``."""
    # Occurrences are numbered per batch, so a retried task must get the same batches.
    windows = texts.sortWithinPartitions("doc_id").mapInArrow(
        lambda batches: (
            _compute_window_signatures(batch, search) for batch in batches
        ),
        _SIGNATURES_SCHEMA,
    )
    plans = materialize(
        _with_earliest_source(windows)
        .groupBy("doc_id")
        .agg(collect_list(struct("place", "source", "source_place")).alias("windows"))
        .mapInArrow(
            lambda batches: (_join_intervals(batch, search) for batch in batches),
            _PLANS_SCHEMA,
        )
    )
    verified = materialize(
        lookups.filter_by_ids(texts, lookups.materialize_lookup(plans.select("doc_id")))
        .join(plans.select("doc_id", "suspects", "similar"), "doc_id")
        .join(_with_excerpts(plans, texts, search), "doc_id", "left")
        .withColumn("text_hash", xxhash64("text"))
        .mapInArrow(lambda batches: _verify(batches, search), _VERIFIED_SCHEMA)
    )
    unresolved = verified.filter(size("unsettled") > 0).select(
        "doc_id", "unsettled", "stretches", "tokens"
    )
    content_signatures = _map_batches(
        unresolved, _compute_content_signatures, search, _SIGNATURES_SCHEMA
    )
    window = struct(
        col("place").alias("first"),
        (col("place") + search.min_words).alias("stop"),
        "source",
    )
    content_matches = _with_earliest_source(content_signatures).filter(
        col("source") < col("doc_id")
    )
    matches = verified.select("doc_id", "text_hash", "passages").unionByName(
        materialize(content_matches.select("doc_id", array(window).alias("passages"))),
        allowMissingColumns=True,
    )
    if search.drift:
        matches = _add_missed_near_duplicates(matches, verified, texts, search)
    return (
        matches.groupBy("doc_id")
        .agg(
            F.max("text_hash").alias("text_hash"),
            flatten(collect_list("passages")).alias("passages"),
        )
        .filter(size("passages") > 0)
        .withColumn("source_ids", sort_array(array_distinct("passages.source")))
        .withColumn(
            "passages",
            arrow_udf(_merge_ranges, f"array<struct<{_RANGE_FIELDS}>>")("passages"),
        )
    )


def _map_batches(
    df: DataFrame, kernel: Callable, search: PassageSearchConfig, schema: str
) -> DataFrame:
    return df.mapInArrow(
        lambda batches: (kernel(batch, search) for batch in batches), schema
    )


def _add_missed_near_duplicates(
    matches: DataFrame,
    verified: DataFrame,
    texts: DataFrame,
    search: PassageSearchConfig,
) -> DataFrame:
    """Extend ``matches`` with near duplicates whose source is not the earliest document with their min-hashes.

    A *probe* is a signature together with the windows to verify against its postings. Exact duplicates are not indexed
    because their original is. The earliest postings are tried first to avoid comparing all pairs in a large cluster.
    """
    spans = verified.filter(size("tokens") > 0).select(
        "doc_id", "stretches", "tokens", "passages"
    )
    removed = materialize(_removed_ranges(matches))
    probe_docs = (
        spans.drop("passages")
        .join(_find_seen_tokens(spans, search), "doc_id")
        .join(removed, "doc_id", "left")
    )
    probes = lookups.materialize_parquet(
        _map_batches(probe_docs, _build_probes, search, _PROBES_SCHEMA)
    )
    if probes.isEmpty():
        return matches
    postings = lookups.materialize_parquet(
        _rank_postings(probes, spans.drop("passages"), search)
    )
    sources = lookups.materialize_parquet(_source_tokens(postings, texts, search))
    resolved = lookups.materialize_parquet(
        lookups.filter_by_ids(
            removed, lookups.materialize_lookup(probes.select("doc_id"))
        )
    )
    margin = search.width + 2 * search.drift
    start = greatest(col("place") - margin, lit(0))
    excerpt = F.slice(
        "tokens",
        (start + 1).cast("int"),
        (col("last_place") + margin - start).cast("int"),
    )
    stop = col("first") + size("own") + search.shingle_words - 1
    first_retained_word = aggregate(
        "removed",
        col("first"),
        lambda pos, span: when(
            pos.between(span["first"], span["stop"]), span["stop"]
        ).otherwise(pos),
    )
    new_ranges = transform("passages", lambda passage: passage.dropFields("source"))
    sorted_ranges = sort_array(flatten(collect_set("removed"))).alias("removed")
    rank = col("running_holders")
    last_checked_rank = 0
    max_rank = _INITIAL_POSTINGS
    while num_probes := probes.count():
        num_partitions = max(
            num_probes * (max_rank - last_checked_rank) // _PAIRS_PER_TASK,
            probes.sparkSession.sparkContext.defaultParallelism,
        )
        pairs = (
            probes.join(
                postings.filter(rank.between(last_checked_rank + 1, max_rank)),
                "signature",
            )
            .filter(col("source") < col("doc_id"))
            .join(sources, "source")
            .select(
                "doc_id", "source", "first", "head", "own", excerpt.alias("excerpt")
            )
            .coalesce(num_partitions)
        )
        passages = lookups.materialize_parquet(
            _map_batches(pairs, _verify_probes, search, _PASSAGES_SCHEMA)
        )
        matches = matches.unionByName(passages, allowMissingColumns=True)
        resolved = resolved.union(passages.select("doc_id", new_ranges))
        last_checked_rank = max_rank
        max_rank = max_rank * _POSTINGS_GROWTH_FACTOR
        probes = lookups.materialize_parquet(
            probes.join(postings.filter(rank == last_checked_rank + 1), "signature")
            .filter(col("source") < col("doc_id"))
            .join(resolved.groupBy("doc_id").agg(sorted_ranges), "doc_id", "left")
            .filter(coalesce(first_retained_word, "first") < stop)
            .select(probes.columns)
            .coalesce(num_partitions)
        )
    return matches


def _find_seen_tokens(spans: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Per document, collect the tokens of retained windows ``seen`` in an earlier document, with their frequencies.

    Tokens are pre-aggregated per batch to limit skew: a hot token shuffles only one row per batch.
    """
    signature_window = Window.partitionBy("signature")
    totals = {
        "first_id": F.min("first_id").over(signature_window),
        "holders": F.sum("holders").over(signature_window),
    }
    return (
        _map_batches(spans, _count_tokens, search, _TOKEN_COUNTS_SCHEMA)
        .withColumns(totals)
        .filter(col("first_id") < array_max("askers"))
        .withColumn("doc_id", explode("askers"))
        .filter(col("first_id") < col("doc_id"))
        .groupBy("doc_id")
        .agg(collect_list(struct("signature", "holders")).alias("seen"))
    )


def _rank_postings(
    probes: DataFrame, spans: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Return the postings that precede each signature's last probe, ranked earliest first in ``running_holders``."""
    is_pair = col("signature") != col("head")
    last_id = F.max("doc_id").alias("last_id")
    head_role = expr(f"shiftleft(1L, {_HEAD_SHIFT} + pmod(tail, {_HEAD_BITS}))")
    heads = probes.select("head", "doc_id", when(is_pair, head_role).otherwise(_ALONE))
    tails = probes.filter(is_pair).select("tail", "doc_id", lit(_TAIL))
    probe_tokens = (
        heads.union(tails).toDF("signature", "doc_id", "role").groupBy("signature")
    )
    tagged_tokens = (
        _map_batches(spans, _build_token_rows, search, _TOKENS_SCHEMA)
        .join(
            lookups.materialize_lookup(
                probe_tokens.agg(bit_or("role").alias("roles"), last_id)
            ),
            "signature",
        )
        .filter(col("doc_id") < col("last_id"))
        .groupBy("doc_id")
        .agg(
            sort_array(collect_list(struct("place", "signature", "roles"))).alias(
                "marks"
            )
        )
    )
    postings = (
        _map_batches(tagged_tokens, _build_postings, search, _POSTINGS_SCHEMA)
        .join(
            lookups.materialize_lookup(probes.groupBy("signature").agg(last_id)),
            "signature",
        )
        .filter(col("source") < col("last_id"))
        .select("signature", "source", "place", "last_place", lit(1).alias("holders"))
    )
    return with_running_totals(
        lookups.materialize_parquet(postings),
        ["signature"],
        struct("source", "place"),
        ["holders"],
    )


def _removed_ranges(matches: DataFrame) -> DataFrame:
    """Merge each document's passages matched so far into disjoint ``removed`` word ranges."""
    passages = flatten(collect_list("passages")).alias("passages")
    merged = arrow_udf(_merge_ranges, f"array<struct<{_RANGE_FIELDS}>>")("passages")
    return (
        matches.filter(size("passages") > 0)
        .groupBy("doc_id")
        .agg(passages)
        .select("doc_id", merged.alias("removed"))
    )


def _with_earliest_source(signatures: DataFrame) -> DataFrame:
    """Keep rows whose signature occurs in multiple documents, adding the earliest as ``source`` and ``source_place``.

    Most signatures are unique and are filtered out in one shuffle. Only each batch's first ``occurrence`` of a
    signature has to be co-located for this, which limits skew: a hot signature sends a task one row per batch.
    """
    peer_count = count("*").over(
        Window.partitionBy("signature", greatest("occurrence", lit(1)))
    )
    is_shared = (col("occurrence") > 0) | (col("peers") > 1)
    shared = materialize(
        signatures.withColumn("peers", peer_count)
        .filter(is_shared)
        .drop("peers", "occurrence")
    )
    source_cols = col("first.doc_id").alias("source"), col("first.place").alias(
        "source_place"
    )
    earliest = materialize(
        shared.groupBy("signature")
        .agg(
            F.min(struct("doc_id", "place")).alias("first"),
            F.max("doc_id").alias("last_id"),
        )
        .filter(col("first.doc_id") < col("last_id"))
        .select("signature", *source_cols)
    )
    return shared.join(earliest, "signature")


def _source_tokens(
    df: DataFrame, texts: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Return the ``tokens``, truncated to 32 bits, of each ``source`` document referenced in ``df``."""

    def tokenize_to_int32(text_batch: pa.Array) -> pa.Array:
        tokens, offsets = search.tokens(text_batch)
        return to_list_array(tokens.astype(np.int32), offsets)

    source_ids = lookups.materialize_lookup(
        df.select(col("source").alias("doc_id")).distinct()
    )
    return lookups.filter_by_ids(texts, source_ids).select(
        col("doc_id").alias("source"),
        text_udf(tokenize_to_int32, "array<int>")("text").alias("tokens"),
    )


def _with_excerpts(
    plans: DataFrame, texts: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Return each document's ``candidates`` with an ``excerpt`` of source tokens and their offset in it (``lead``)."""
    candidates = plans.select("doc_id", inline("candidates"))
    sources = _source_tokens(candidates, texts, search)
    aligned_start = col("first") + col("shift")
    start = greatest(aligned_start - search.drift, lit(0))
    stop = col("stop") + col("shift") + search.width - 1 + search.drift
    excerpt = F.slice("tokens", (start + 1).cast("int"), (stop - start).cast("int"))
    candidate = struct(
        "first",
        "stop",
        "source",
        (aligned_start - start).alias("lead"),
        excerpt.alias("excerpt"),
    )
    return (
        candidates.join(sources, "source")
        .groupBy("doc_id")
        .agg(collect_list(candidate).alias("candidates"))
    )


def _compute_window_signatures(
    batch: pa.RecordBatch, search: PassageSearchConfig
) -> pa.RecordBatch:
    results = []
    for texts, doc_ids in split_batch_by_bytes(batch["text"], batch["doc_id"]):
        tokens, offsets = search.tokens(texts)
        for hash_index in range(search.hashes):
            hashes = rehash(tokens, hash_index)
            left, centre, right = build_compact_windows(hashes, offsets, search.width)
            rows = np.searchsorted(offsets, centre, "right") - 1
            first_offset = np.minimum(centre - left, search.width - 1)
            last_offset = np.maximum(centre + search.width - right, 0)
            positions = (
                (centre - offsets[rows]) << 2 * _FIELD_BITS
                | first_offset << _FIELD_BITS
                | last_offset
            )
            results.append(
                (hashes[centre].view(np.int64), doc_ids.to_numpy()[rows], positions)
            )
    signatures, doc_ids, positions = map(np.concatenate, zip(*results))
    doc_order = np.argsort(doc_ids, kind="stable")
    return _build_signature_rows(
        signatures[doc_order], doc_ids[doc_order], positions[doc_order]
    )


def _compute_content_signatures(
    batch: pa.RecordBatch, search: PassageSearchConfig
) -> pa.RecordBatch:
    """Compute a content hash of the words in each ``unsettled`` window."""
    positions, tokens = _flatten_span_tokens(batch)
    starts = _expand_ranges(*_to_global_ranges(batch["unsettled"]))
    start_indices = np.searchsorted(positions, starts)
    shingle_offsets = [
        *range(0, search.width - 1, search.shingle_words),
        search.width - 1,
    ]
    content_hashes = sum(
        rehash(tokens[start_indices + offset].view(np.uint64), offset)
        for offset in shingle_offsets
    )
    return _build_signature_rows(
        content_hashes.view(np.int64), *_to_local_positions(starts, batch)
    )


def _build_signature_rows(signatures: np.ndarray, doc_ids, positions) -> pa.RecordBatch:
    """Build signature rows with occurrences numbered from 1. A signature that is unique in the batch gets 0."""
    order = np.argsort(signatures)
    _, first_indices, counts = np.unique(
        signatures[order], return_index=True, return_counts=True
    )
    occurrences = np.empty(len(order), np.int32)
    occurrences[order] = np.arange(len(order)) - np.repeat(
        first_indices - (counts > 1), counts
    )
    return pa.record_batch(
        {
            "signature": signatures,
            "doc_id": doc_ids,
            "place": positions,
            "occurrence": occurrences,
        }
    )


def _join_intervals(
    batch: pa.RecordBatch, search: PassageSearchConfig
) -> pa.RecordBatch:
    """Compute ranges of window starts per document: ``suspects`` (all min-hashes shared), ``similar`` (enough shared)
    and ``candidates`` (enough agree on an earlier ``source``, where the match starts ``shift`` tokens later).
    """
    windows, offsets = flatten_lists(batch["windows"])
    positions, sources, source_positions = (
        field.to_numpy() for field in windows.flatten()
    )
    rows = offsets_to_parent_indices(offsets)
    centres = positions >> 2 * _FIELD_BITS
    mask = 2**_FIELD_BITS - 1
    ranges = np.stack(
        [centres - (positions >> _FIELD_BITS & mask), centres - (positions & mask) + 1]
    )
    suspects = np.stack(
        find_covered_intervals(*(ranges + (rows << _LINE_BITS)), search.hashes)
    )
    similar = np.stack(
        find_covered_intervals(*(ranges + (rows << _LINE_BITS)), search.agreeing)
    )

    has_earlier_source = sources < batch["doc_id"].to_numpy()[rows]
    keys = np.stack([rows, sources, (source_positions >> 2 * _FIELD_BITS) - centres])[
        :, has_earlier_source
    ]
    order = np.lexsort(keys[::-1])
    keys = keys[:, order]
    ranges = ranges[:, has_earlier_source][:, order]
    key_changes = np.diff(keys, prepend=-1) != 0
    by_source = ranges + (np.cumsum(key_changes[:2].any(axis=0)) << _LINE_BITS)
    is_candidate = overlaps_any(
        *by_source, *find_covered_intervals(*by_source, search.agreeing)
    )
    by_shift = ranges + (np.cumsum(key_changes.any(axis=0)) - 1 << _LINE_BITS)
    candidates = np.stack(find_covered_intervals(*by_shift[:, is_candidate]))
    candidate_rows, sources, shifts = keys[:, key_changes.any(axis=0)][
        :, candidates[0] >> _LINE_BITS
    ]

    plans = {
        "doc_id": batch["doc_id"],
        "suspects": _group_ranges_by_row(
            suspects[0] >> _LINE_BITS, len(batch), suspects
        ),
        "similar": _group_ranges_by_row(similar[0] >> _LINE_BITS, len(batch), similar),
        "candidates": _group_ranges_by_row(
            candidate_rows, len(batch), candidates, source=sources, shift=shifts
        ),
    }
    return pa.record_batch(plans).take(
        np.union1d(similar[0] >> _LINE_BITS, candidate_rows)
    )


def _verify(
    batches: Iterator[pa.RecordBatch], search: PassageSearchConfig
) -> Iterator[pa.RecordBatch]:
    """Yield each document's verified ``passages``, its unresolved suspect windows (``unsettled``), and the spans
    (``stretches``) and ``tokens`` of its similar windows that are not exact duplicates.
    """
    for batch in batches:
        for texts, plans in split_batch_by_bytes(batch["text"], batch):
            tokens, token_offsets = search.tokens(texts)
            flat_candidates, candidate_offsets = flatten_lists(plans["candidates"])
            *fields, excerpts = flat_candidates.flatten()
            excerpt_tokens, excerpt_offsets = flatten_lists(excerpts)
            excerpts = np.split(excerpt_tokens.to_numpy(), excerpt_offsets[1:-1])
            candidates = list(zip(*(field.to_pylist() for field in fields), excerpts))
            results = [
                _verify_document(
                    doc_tokens, suspects, similar, candidates[start:stop], search
                )
                for doc_tokens, suspects, similar, (start, stop) in zip(
                    np.split(tokens, token_offsets[1:-1]),
                    plans["suspects"].to_pylist(),
                    plans["similar"].to_pylist(),
                    pairwise(candidate_offsets),
                )
            ]
            passage_type = pa.struct(
                [(name, pa.int64()) for name in ("first", "stop", "source")]
            )
            span_type = pa.struct(passage_type.fields[:2])
            types = map(pa.list_, [passage_type, span_type, span_type, pa.int64()])
            columns = map(pa.array, zip(*results), types)
            names = [
                "doc_id",
                "text_hash",
                "passages",
                "unsettled",
                "stretches",
                "tokens",
            ]
            yield pa.record_batch(
                [plans["doc_id"], plans["text_hash"], *columns], names
            )


def _verify_document(
    tokens: np.ndarray,
    suspects: list[dict],
    similar: list[dict],
    candidates: list[tuple],
    search: PassageSearchConfig,
) -> tuple:
    width, drift = search.width, search.drift
    passages = []
    is_exact_duplicate = np.zeros(len(tokens), bool)
    for first, stop, source, excerpt_offset, excerpt in candidates:
        near_mask, exact_mask = compare_windows(
            tokens[first : stop + width - 1].astype(np.int32),
            excerpt,
            excerpt_offset,
            width,
            drift,
        )
        if near_mask.any():
            is_exact_duplicate[first:stop] |= exact_mask
            starts = first + np.flatnonzero(near_mask)
            passages += [
                (*word_range, source)
                for word_range in zip(
                    *find_covered_intervals(starts, starts + search.min_words)
                )
            ]
    starts = np.flatnonzero(
        _ranges_to_mask(suspects, len(tokens)) & ~is_exact_duplicate
    )
    similar_starts = np.flatnonzero(
        _ranges_to_mask(similar, len(tokens)) & ~is_exact_duplicate
    )
    span_starts, span_stops = find_covered_intervals(
        similar_starts, similar_starts + width
    )
    unresolved = list(zip(*find_covered_intervals(starts, starts + 1)))
    return (
        passages,
        unresolved,
        list(zip(span_starts, span_stops)),
        tokens[_expand_ranges(span_starts, span_stops)].view(np.int64),
    )


def _ranges_to_mask(ranges: list[dict], length: int) -> np.ndarray:
    mask = np.zeros(length, bool)
    for span in ranges:
        mask[span["first"] : span["stop"]] = True
    return mask


def _flatten_span_tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the global positions and the tokens of all spans (``stretches``) in a batch."""
    return (
        _expand_ranges(*_to_global_ranges(batch["stretches"])),
        batch["tokens"].flatten().to_numpy(),
    )


def _build_token_rows(
    batch: pa.RecordBatch, search: PassageSearchConfig
) -> pa.RecordBatch:
    positions, tokens = _flatten_span_tokens(batch)
    return pa.record_batch(
        [tokens, *_to_local_positions(positions, batch)],
        ["signature", "doc_id", "place"],
    )


def _find_retained_windows(
    positions: np.ndarray, removed: pa.Array, search: PassageSearchConfig
) -> np.ndarray:
    """Return the start indices in ``positions`` of complete windows with at least one word that is not ``removed``."""
    end_positions = positions[search.width - 1 :]
    starts = np.flatnonzero(
        end_positions - positions[: len(end_positions)] == search.width - 1
    )
    removed_starts, removed_stops = find_covered_intervals(*_to_global_ranges(removed))
    return starts[
        ~overlaps_any(
            positions[starts],
            positions[starts] + 1,
            removed_starts,
            removed_stops - search.min_words + 1,
        )
    ]


def _count_tokens(batch: pa.RecordBatch, search: PassageSearchConfig) -> pa.RecordBatch:
    """Aggregate a batch by token: earliest document, count, and documents with it in a retained window (``askers``)."""
    positions, tokens = _flatten_span_tokens(batch)
    doc_ids, _ = _to_local_positions(positions, batch)
    signatures, first_indices, inverse, counts = np.unique(
        tokens, return_index=True, return_inverse=True, return_counts=True
    )
    first_ids = doc_ids[first_indices]
    np.minimum.at(first_ids, inverse, doc_ids)
    starts = _find_retained_windows(positions, batch["passages"], search)
    retained = _expand_ranges(*find_covered_intervals(starts, starts + search.width))
    retained = retained[
        np.unique(
            inverse[retained] << _LINE_BITS | positions[retained] >> _LINE_BITS,
            return_index=True,
        )[1]
    ]
    probe_doc_ids = to_list_array(
        doc_ids[retained],
        counts_to_offsets(np.bincount(inverse[retained], minlength=len(signatures))),
    )
    token_counts = pa.record_batch(
        {
            "signature": signatures,
            "first_id": first_ids,
            "holders": counts,
            "askers": probe_doc_ids,
        }
    )
    # Emit rows in text order so that adjacent rows share ids, which improves shuffle compression.
    return token_counts.take(np.argsort(first_indices))


def _build_probes(batch: pa.RecordBatch, search: PassageSearchConfig) -> pa.RecordBatch:
    """Build probes, each with the tokens of its windows (``own``) and their start position (``first``).

    The signature is either a single token, stored as both ``head`` and ``tail``, or a hash of these two window endpoints.
    """
    positions, tokens = _flatten_span_tokens(batch)
    seen, offsets = flatten_lists(batch["seen"])
    signatures, counts = (field.to_numpy() for field in seen.flatten())
    seen_indices = pc.index_in(
        _pair_hash(positions >> _LINE_BITS, tokens),
        pa.array(_pair_hash(offsets_to_parent_indices(offsets), signatures)),
    )
    frequencies = pa.array(counts).take(seen_indices).fill_null(0).to_numpy()

    starts = _find_retained_windows(positions, batch["removed"], search)
    seen_prefix_sums = counts_to_offsets(frequencies > 0)
    has_enough_seen = (
        seen_prefix_sums[starts + search.width] - seen_prefix_sums[starts]
        >= search.width - search.drift
    )
    starts = starts[
        has_enough_seen
        & (frequencies[starts] > 0)
        & (frequencies[starts + search.width - 1] > 0)
    ]
    starts, heads, tails = np.concatenate(
        list(_select_probe_tokens(starts, tokens, frequencies, search)), axis=1
    )
    signatures = np.where(
        heads == tails, tokens[heads], _pair_hash(tokens[heads], tokens[tails])
    )
    first_indices, last_indices = _block_ends(signatures, positions[starts])
    lengths = starts[last_indices] - starts[first_indices] + search.width
    window_tokens = to_list_array(
        tokens[concat_ranges(starts[first_indices], lengths)].astype(np.int32),
        counts_to_offsets(lengths),
    )
    doc_ids, first = _to_local_positions(positions[starts[first_indices]], batch)
    columns = [
        doc_ids,
        signatures[first_indices],
        tokens[heads[first_indices]],
        tokens[tails[first_indices]],
        first,
        window_tokens,
    ]
    return pa.record_batch(
        columns, ["doc_id", "signature", "head", "tail", "first", "own"]
    )


def _select_probe_tokens(
    starts: np.ndarray,
    tokens: np.ndarray,
    holders: np.ndarray,
    search: PassageSearchConfig,
) -> Iterator[np.ndarray]:
    """Yield window starts with a head and tail to look up. ``holders`` is each token's frequency, or 0 if no earlier
    document contains it.

    Uses prefix filtering: a source lacks at most ``drift`` tokens of a window, so it contains one of the ``drift + 1``
    rarest. It also contains both endpoints, which are more selective as a pair when even the rarest tokens are common,
    as in boilerplate or a run of one repeated word.
    """
    frequency_order = np.lexsort([tokens, holders])
    ranks = sliding_window_view(np.argsort(frequency_order), search.width)
    for batch_starts in np.split(
        starts, range(_WINDOW_BATCH_SIZE, len(starts), _WINDOW_BATCH_SIZE)
    ):
        rarest = frequency_order[np.sort(ranks[batch_starts])[:, : search.drift + 1]]
        batch_ends = batch_starts + search.width - 1
        counts = holders[rarest]
        min_endpoint_count = np.minimum(holders[batch_starts], holders[batch_ends])
        use_endpoints = (
            counts[:, -1] >= np.maximum(min_endpoint_count, _COMMON_TOKEN_FREQUENCY)
        ) & (counts.sum(axis=1) > min_endpoint_count)
        yield np.stack([batch_starts, batch_starts, batch_ends])[:, use_endpoints]
        use_single_token = (counts > 0) & ~use_endpoints[:, None]
        yield np.stack(
            [
                np.repeat(batch_starts, use_single_token.sum(axis=1)),
                rarest[use_single_token],
                rarest[use_single_token],
            ]
        )


def _build_postings(
    batch: pa.RecordBatch, search: PassageSearchConfig
) -> pa.RecordBatch:
    """Build each document's postings for single probe tokens and for head/tail pairs about one window apart."""
    tagged_tokens, offsets = flatten_lists(batch["marks"])
    columns = (
        np.split(field.to_numpy(), offsets[1:-1]) for field in tagged_tokens.flatten()
    )
    postings = []
    for doc_id, positions, tokens, roles in zip(batch["doc_id"].to_numpy(), *columns):
        singles, heads, tails = map(
            np.flatnonzero, (roles & _ALONE, roles >> _HEAD_SHIFT, roles & _TAIL)
        )
        tail_starts = np.searchsorted(
            positions[tails], positions[heads] + search.width - 1 - 2 * search.drift
        )
        counts = (
            np.searchsorted(
                positions[tails], positions[heads] + search.width + 2 * search.drift
            )
            - tail_starts
        )
        heads = np.repeat(heads, counts)
        tails = tails[concat_ranges(tail_starts, counts)]
        matching_pairs = np.flatnonzero(
            roles[heads] >> (_HEAD_SHIFT + tokens[tails] % _HEAD_BITS) & 1
        )
        heads = heads[matching_pairs]
        tails = tails[matching_pairs]
        signatures = np.append(
            tokens[singles], _pair_hash(tokens[heads], tokens[tails])
        )
        positions = positions[np.append(singles, heads)]
        first_indices, last_indices = _block_ends(signatures, positions)
        postings.append(
            np.stack(
                [
                    signatures[first_indices],
                    np.full(len(first_indices), doc_id),
                    positions[first_indices],
                    positions[last_indices],
                ]
            )
        )
    return pa.record_batch(
        list(np.concatenate(postings, axis=1)),
        ["signature", "source", "place", "last_place"],
    )


def _pair_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return rehash(first.view(np.uint64), 0).view(np.int64) + second


def _block_ends(
    signatures: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each signature's first and last occurrence in each block of positions."""
    order = np.lexsort([positions, signatures])
    boundaries = np.flatnonzero(
        np.diff(signatures[order]) | np.diff(positions[order] >> _BLOCK_BITS)
    )
    return np.append(order[:1], order[boundaries + 1]), np.append(
        order[boundaries], order[-1:]
    )


def _verify_probes(
    batch: pa.RecordBatch, search: PassageSearchConfig
) -> pa.RecordBatch:
    """Verify each probe's windows against a source ``excerpt`` and return the near-duplicate passages."""
    matches = set()
    scalar_columns = (batch[name].to_pylist() for name in ("doc_id", "source", "first"))
    heads = batch["head"].to_numpy().astype(np.int32)
    for doc_id, source, first, head, window_tokens, excerpt in zip(
        *scalar_columns, heads, batch["own"], batch["excerpt"]
    ):
        near_mask = find_near_duplicate_windows(
            window_tokens.values.to_numpy(),
            excerpt.values.to_numpy(),
            head,
            search.width,
            search.drift,
        )
        if near_mask.any():
            starts = first + np.flatnonzero(near_mask)
            matches.update(
                (doc_id, *word_range, source)
                for word_range in zip(
                    *find_covered_intervals(starts, starts + search.min_words)
                )
            )
    doc_ids, first, stop, source = np.array(list(matches), np.int64).reshape(-1, 4).T
    passages = to_list_array(
        to_struct_array(first=first, stop=stop, source=source),
        np.arange(len(matches) + 1),
    )
    return pa.record_batch({"doc_id": doc_ids, "passages": passages})


def _merge_ranges(passages: pa.Array) -> pa.Array:
    merged = np.stack(find_covered_intervals(*_to_global_ranges(passages)))
    return _group_ranges_by_row(merged[0] >> _LINE_BITS, len(passages), merged)


def _to_global_ranges(range_lists: pa.Array) -> list[np.ndarray]:
    """Return all range starts and stops as global positions, which encode the batch row index in the high bits."""
    ranges, offsets = flatten_lists(range_lists)
    return [
        ranges.field(name).to_numpy()
        + (offsets_to_parent_indices(offsets) << _LINE_BITS)
        for name in ("first", "stop")
    ]


def _to_local_positions(
    positions: np.ndarray, batch: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Convert global positions to document ids and positions within those documents."""
    return (
        batch["doc_id"].to_numpy()[positions >> _LINE_BITS],
        positions % 2**_LINE_BITS,
    )


def _expand_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    return concat_ranges(starts, stops - starts)


def _group_ranges_by_row(
    row_indices: np.ndarray, num_rows: int, ranges: np.ndarray, **extra_fields
) -> pa.Array:
    """Convert global ranges to local positions and group them into one list per row."""
    first, stop = ranges % 2**_LINE_BITS
    return to_list_array(
        to_struct_array(first=first, stop=stop, **extra_fields),
        np.searchsorted(row_indices, np.arange(num_rows + 1)),
    )


def _cut_passages(texts: pa.Array, passages: pa.Array) -> pa.Array:
    """Remove each passage, from its first word to the start of the next retained word or the end of the text."""
    data, text_offsets = get_utf8_buffers(texts)
    words = split_words(texts)
    ranges, range_offsets = flatten_lists(passages)
    starts, stops = (field.to_numpy() for field in ranges.flatten())
    cleaned_texts = [None] * len(texts)
    removed_word_counts = np.zeros(len(texts), np.int64)
    spans = [[]] * len(texts)
    for row in np.flatnonzero(np.diff(range_offsets)):
        row_slice = slice(range_offsets[row], range_offsets[row + 1])
        first, stop = starts[row_slice], stops[row_slice]
        word_starts = np.append(
            words.starts[words.bounds[row] : words.bounds[row + 1]],
            text_offsets[row + 1],
        )
        split_points = [
            text_offsets[row],
            *word_starts[np.column_stack([first, stop]).ravel()],
            text_offsets[row + 1],
        ]
        segments = [
            data[start:end].tobytes().decode(errors="replace")
            for start, end in pairwise(split_points)
        ]
        char_offsets = counts_to_offsets(
            [len(segment) for segment in segments]
        ).tolist()
        cleaned_texts[row], removed_word_counts[row] = (
            "".join(segments[::2]),
            (stop - first).sum(),
        )
        spans[row] = list(zip(char_offsets[1::2], char_offsets[2::2]))
    span_type = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    return to_struct_array(
        text=pa.array(cleaned_texts, pa.string()),
        n_removed_words=removed_word_counts,
        removed=pa.array(spans, pa.list_(span_type)),
    )
