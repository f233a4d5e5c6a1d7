"""Helpers for running vectorized kernels on Arrow batches with bounded memory."""

import gc
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

PART_BYTES = 2**20

_LARGE_BATCH_BYTES = 2**23


def text_udf(
    kernel: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``kernel(texts, *other_columns)`` on chunks of about 1 MB of text."""

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(*chunk) for chunk in split_batch_by_bytes(*columns)]
        )

    apply.__name__ = kernel.__name__
    # Spark copies a deterministic UDF into each inferred filter, which would run the kernel twice.
    return arrow_udf(apply, return_type).asNondeterministic()


def split_batch_by_bytes(
    texts: pa.Array, *others: pa.Array, part_bytes: int = PART_BYTES
) -> Iterator[list[pa.Array]]:
    """Split aligned columns into chunks of whole rows by the byte size of ``texts``. Null texts become empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets = get_utf8_buffers(texts)
    if offsets[-1] > _LARGE_BATCH_BYTES:
        gc.collect()
        release_memory()
    split_indices = np.flatnonzero(np.diff(offsets[:-1] // part_bytes)) + 1
    for start, stop in pairwise([0, *split_indices.tolist(), len(texts)]):
        yield [column[start:stop] for column in (texts, *others)]


def release_memory() -> None:
    """Release unused memory to the OS. Workers are reused across stages and would otherwise retain each one's peak."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def cache_per_worker(spark: SparkSession, factory: Callable, *args) -> Callable:
    """Return a getter that calls ``factory(*args)`` once per Python worker and caches the result across tasks.

    The arguments are broadcast, so they must be plain data of a bounded size, such as a vocabulary.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create():
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create


def get_utf8_buffers(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the UTF-8 bytes of all texts, and the offsets that delimit each text."""
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def counts_to_offsets(counts) -> np.ndarray:
    """Convert segment lengths to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + count)``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def to_list_array(values, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array holding the bytes of each segment of ``values``."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


def flatten_lists(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened elements and the offsets that delimit each list. Null lists are treated as empty."""
    return lists.flatten(), counts_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )
