"""Order-preserving packing of documents into training sequences, using dynamic programming.

Document tokens are concatenated in ``doc_id`` order. The stream is cut into sequences at the positions that minimize
padding plus the penalties for splitting a document or sentence. It is partitioned into *runs* of a few megabytes of
text, which are packed in parallel. Each run leaves its last sequence partly filled, costing about 0.1% of all tokens.
"""

import math
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    floor,
    lit,
    octet_length,
)

from paywarden.llm.batches import (
    to_binary_array,
    counts_to_offsets,
    cache_per_worker,
    release_memory,
    concat_ranges,
)
from paywarden.llm.tokenizing import TokenizedBatch, WordTokenizer, check_tokenizer
from paywarden.operators.ordering import with_running_totals
from paywarden.session import materialize

MAX_RANGES = 2**20

_SEQUENCE_BITS = 32
_PIECES_SCHEMA = """doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint,
    offset bigint"""


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings, with penalties measured in padding tokens. A cut at a document boundary is free, and one at a
    sentence boundary within a document costs ``document_penalty``. A sentence longer than ``long_sentence`` tokens
    may also be cut every ``forced_step`` tokens, at a cost of ``sentence_penalty``."""

    sequence_length: int = 2048
    end_id: int = 1
    document_penalty: int = 24
    sentence_penalty: int = 96
    long_sentence: int = 128
    forced_step: int = 16
    run_bytes: int = 3 * 2**20


def pack_documents(
    documents: DataFrame, tokenizer_path: str, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize each full text, append ``end_id`` and pack into sequences. Text is shuffled once; token ids never are.

    Returns one row per document segment: ``doc_id``, ``start`` (token offset in the document), ``length``, ``ids``
    (little-endian uint32), ``doc_tokens``, ``sequence_id`` and ``offset`` within that sequence. Sequence ids increase
    monotonically, with gaps between runs. The result does not depend on partitioning.

    A null text is treated as empty and yields only ``end_id``. Long texts span multiple sequences. Null ids sort
    first, rows with the same id are ordered by text, and duplicate rows are each packed. Ties between cuts go to the
    later position. Other columns are ignored, and empty input returns an empty result.
    """
    spark = documents.sparkSession
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    check_tokenizer(tokenizer_json)
    get_tokenizer = cache_per_worker(spark, WordTokenizer, tokenizer_json)
    texts = documents.select(
        col("doc_id").cast("bigint"), coalesce("text", lit("")).alias("text")
    )
    broadcast_ranges = spark.sparkContext.broadcast(
        _compute_id_ranges(texts, config.run_bytes)
    )

    @arrow_udf("bigint")
    def assign_range(doc_ids: pa.Array) -> pa.Array:
        first_ids, _ = broadcast_ranges.value
        return pa.array(
            np.searchsorted(first_ids, doc_ids.fill_null(-(2**63)).to_numpy(), "right")
            - 1
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, run_offsets = broadcast_ranges.value
        for run, parts in groupby(
            _split_into_runs(batches, run_offsets, config.run_bytes),
            lambda part: part[0],
        ):
            run_batch = pa.concat_batches([batch for _, batch in parts])
            tokens = get_tokenizer().tokenize(run_batch["text"].cast(pa.large_string()))
            yield _pack_run(run, run_batch["doc_id"], tokens, config)
            release_memory()

    partitioned = texts.withColumn("range", assign_range("doc_id")).repartition("range")
    return partitioned.sortWithinPartitions("range", "doc_id", "text").mapInArrow(
        pack_partition, _PIECES_SCHEMA
    )


def find_optimal_cuts(
    positions: list[int], penalties: list[int], sequence_length: int
) -> list[int]:
    """Return the cut positions that minimize padding plus penalties, including the first and last position.

    A cut at ``j`` after one at ``i`` costs ``cost[i] + positions[i]`` plus terms that depend only on ``j``. The best
    ``i`` is therefore a sliding-window minimum, which a monotonic queue finds in amortized constant time.
    """
    predecessors = [0]
    queue = deque([(positions[0], positions[0], 0)])
    for j in range(1, len(positions)):
        position = positions[j]
        while position - queue[0][1] > sequence_length:
            queue.popleft()
        cost, _, best_index = queue[0]
        predecessors.append(best_index)
        cost += sequence_length + penalties[j]
        while queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position, j))
    cut_indices = [len(positions) - 1]
    while cut_indices[-1]:
        cut_indices.append(predecessors[cut_indices[-1]])
    return [positions[i] for i in reversed(cut_indices)]


def _compute_id_ranges(
    texts: DataFrame, run_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Partition the ids into ranges of equal byte size, returning each range's first id and first run index.

    Each range covers one run unless that would exceed ``MAX_RANGES``, which caps the data collected to the driver.
    """
    key = coalesce("doc_id", lit(-(2**63))).alias("key")
    sizes = materialize(
        texts.groupBy(key).agg(F.sum(octet_length("text") + 1).alias("bytes"))
    )
    range_bytes = run_bytes * ceil(col("total_bytes") / (run_bytes * MAX_RANGES))
    ranges = (
        with_running_totals(
            sizes.withColumn("corpus", lit(0)), ["corpus"], col("key"), ["bytes"]
        )
        .groupBy(floor((col("running_bytes") - col("bytes")) / range_bytes))
        .agg(
            F.min("key").alias("first_id"),
            ceil(F.sum("bytes") / run_bytes).alias("runs"),
        )
        .select("first_id", "runs")
        .toArrow()
        .sort_by("first_id")
    )
    return ranges["first_id"].to_numpy(), counts_to_offsets(ranges["runs"].to_numpy())


def _split_into_runs(
    batches: Iterator[pa.RecordBatch], run_offsets: np.ndarray, run_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split sorted batches at run boundaries, yielding each slice with its run index."""
    current_range, byte_offset = None, 0
    for batch in batches:
        run_ids = []
        for range_id, size in zip(
            batch["range"].to_pylist(), pc.binary_length(batch["text"]).to_pylist()
        ):
            if range_id != current_range:
                current_range, byte_offset = range_id, 0
            run_ids.append(int(run_offsets[range_id]) + byte_offset // run_bytes)
            byte_offset += size + 1
        for start, stop in pairwise(
            np.flatnonzero(np.diff(run_ids, prepend=-1, append=-1))
        ):
            yield run_ids[start], batch[start:stop]


def _get_candidate_cuts(
    doc_offsets: np.ndarray, sentence_ends: np.ndarray, config: PackingConfig
) -> tuple[list[int], list[int]]:
    boundaries = np.union1d(doc_offsets, sentence_ends)
    gaps = np.diff(boundaries)
    step = math.gcd(config.forced_step, config.sequence_length)
    counts = np.where(
        gaps > min(config.long_sentence, config.sequence_length), (gaps - 1) // step, 0
    )
    forced_cuts = np.repeat(boundaries[:-1], counts) + step * concat_ranges(
        np.ones_like(counts), counts
    )
    positions = np.sort(np.concatenate([boundaries, forced_cuts]))
    penalties = np.full(len(positions), config.document_penalty)
    penalties[np.searchsorted(positions, forced_cuts)] = config.sentence_penalty
    penalties[np.searchsorted(positions, doc_offsets)] = 0
    return positions.tolist(), penalties.tolist()


def _pack_run(
    run: int, doc_ids: pa.Array, tokens: TokenizedBatch, config: PackingConfig
) -> pa.RecordBatch:
    token_ids = np.insert(tokens.ids, tokens.bounds[1:], config.end_id).astype(
        "<u4", copy=False
    )
    doc_offsets = tokens.bounds + np.arange(len(tokens.bounds))
    sentence_ends = tokens.sentence_ends + np.searchsorted(
        tokens.bounds[1:], tokens.sentence_ends, "right"
    )
    cuts = np.array(
        find_optimal_cuts(
            *_get_candidate_cuts(doc_offsets, sentence_ends, config),
            config.sequence_length
        )
    )
    segment_offsets = np.union1d(cuts, doc_offsets)
    starts = segment_offsets[:-1]
    doc_indices, sequence_indices = (
        np.searchsorted(offsets, starts, "right") - 1 for offsets in (doc_offsets, cuts)
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts - doc_offsets[doc_indices],
            "length": np.diff(segment_offsets),
            "ids": to_binary_array(token_ids, segment_offsets),
            "doc_tokens": np.diff(doc_offsets)[doc_indices],
            "sequence_id": (run << _SEQUENCE_BITS) + sequence_indices,
            "offset": starts - cuts[sequence_indices],
        }
    )
