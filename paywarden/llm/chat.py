r"""Format conversations for training and parse them back, using only native Spark expressions.

Consecutive turns with the same role are merged into one message::

    <|im_start|>role\nfirst text<|im_sep|>second text<|im_end|>\n

In roles and texts, ``\`` is escaped as ``\\`` and ``<|`` as ``<\|``, so input text cannot inject a marker.
In a role, a line feed is escaped as ``\n``.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    get,
    length,
    lit,
    replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"

# F.aggregate copies its accumulator at every step, so long messages are aggregated in batches of this many turns.
_TURNS_PER_FOLD = 32


def format_conversations(
    turns: DataFrame, trained_role: str = "assistant", turns_per_part: int | None = None
) -> DataFrame:
    """Aggregate rows of ``conv_id``, ``turn``, ``role`` and ``text`` into conversations, using a single shuffle.

    Returns ``conv_id``, ``part``, ``n_messages``, the formatted ``text``, and the same text as ``segments`` of
    ``(text, trained)``. The segments define the loss mask, which covers ``trained_role`` texts and excludes markers.

    By default, each conversation becomes one row with ``part`` 0. For unbounded conversations, ``turns_per_part``
    splits each at multiples of that turn number, which limits row size and distributes the work across tasks.

    Null texts and roles are treated as empty. Ties on turn number are broken by role and text, null turn numbers sort
    last, and duplicate rows become repeated turns. Rows with a null ``conv_id`` form one conversation. Texts are never
    truncated, other columns are ignored, and empty input produces an empty result.
    """
    part = (
        floor(col("turn") / turns_per_part) if turns_per_part else lit(0).cast("bigint")
    )
    turn = struct(
        col("turn").isNull().alias("unnumbered"),
        "turn",
        coalesce("role", lit("")).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    return (
        turns.select("conv_id", part.alias("part"), turn.alias("turn"))
        .groupBy("conv_id", "part")
        .agg(sort_array(collect_list("turn")).alias("turns"))
        .withColumn("starts", _find_message_starts(col("turns")))
        .withColumn("messages", _group_turns_into_messages(col("turns"), col("starts")))
        .withColumn(
            "segments",
            flatten(
                transform(
                    "messages", lambda message: _build_segments(message, trained_role)
                )
            ),
        )
        .select(
            "conv_id",
            "part",
            size("starts").cast("bigint").alias("n_messages"),
            array_join("segments.text", "").alias("text"),
            "segments",
        )
    )


def compute_round_trip_digests(conversations: DataFrame) -> DataFrame:
    """Compute digests from the formatted output alone, for verifying that formatting preserved the input.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of each role and text, both followed by a line feed),
    ``loss_chars`` and ``loss_sha256`` (both of :func:`extract_trained_text`), ``formatted_chars`` and ``n_messages``.
    """
    parsed = conversations.withColumns(
        {
            "turns": parse_turns(col("text")),
            "loss": extract_trained_text(col("segments")),
        }
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss").cast("bigint").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        length("text").cast("bigint").alias("formatted_chars"),
        "n_messages",
    )


def parse_turns(formatted_text: Column) -> Column:
    """Parse a formatted conversation into an array of ``(role, text)`` structs, one per original turn."""

    def parse_message(role_and_body: Column) -> Column:
        texts = split(substring_index(role_and_body[1], END, 1), re.escape(SEPARATOR))
        role = unescape(role_and_body[0]).alias("role")
        return transform(texts, lambda text: struct(role, unescape(text).alias("text")))

    messages = array_remove(split(formatted_text, re.escape(START)), "")
    return flatten(
        transform(
            transform(messages, lambda message: split(message, "\n", 2)), parse_message
        )
    )


def extract_trained_text(segments: Column) -> Column:
    """Unescape the segments selected by the loss mask and concatenate them without a separator."""
    trained_segments = F.filter(segments, lambda segment: segment["trained"])
    return array_join(
        transform(trained_segments, lambda segment: unescape(segment["text"])), ""
    )


def escape(text: Column) -> Column:
    return _replace(_replace(text, "\\", "\\\\"), "<|", "<\\|")


def unescape(text: Column) -> Column:
    """Decode escapes. Splitting on escaped backslashes first ensures every remaining backslash starts an escape."""
    parts = split(text, re.escape("\\\\"))
    return array_join(
        transform(
            parts, lambda part: _replace(_replace(part, "\\|", "|"), "\\n", "\n")
        ),
        "\\",
    )


def _replace(text: Column, old: str, new: str) -> Column:
    return replace(text, lit(old), lit(new))


def _find_message_starts(turns: Column) -> Column:
    """Return the zero-based indices of the first turn and of each turn where the role changes."""
    role_changes = transform(
        turns,
        lambda turn, i: when(~turn["role"].eqNullSafe(get(turns, i - 1)["role"]), i),
    )
    return array_compact(role_changes)


def _group_turns_into_messages(turns: Column, starts: Column) -> Column:
    """Group consecutive turns with the same role into messages."""
    return transform(
        starts,
        lambda start, i: F.slice(
            turns, start + 1, coalesce(get(starts, i + 1), size(turns)) - start
        ),
    )


def _build_segments(message: Column, trained_role: str) -> Column:
    """Build a message's segments: a header, the turn texts with separators between them, and an end marker."""

    def make_segment(text: Column, is_trained: Column = lit(False)) -> Column:
        return array(struct(text.alias("text"), is_trained.alias("trained")))

    def append_turn(acc: Column, turn: Column) -> Column:
        return concat(
            acc,
            make_segment(lit(SEPARATOR)),
            make_segment(escape(turn["text"]), turn["role"] == trained_role),
        )

    def aggregate_batch(start: Column) -> Column:
        empty_segments = array().cast("array<struct<text: string, trained: boolean>>")
        return aggregate(
            F.slice(message, start, _TURNS_PER_FOLD), empty_segments, append_turn
        )

    header = make_segment(
        concat(lit(START), _replace(escape(message[0]["role"]), "\n", "\\n"), lit("\n"))
    )
    body = flatten(
        transform(
            sequence(lit(1), size(message), lit(_TURNS_PER_FOLD)), aggregate_batch
        )
    )
    return concat(
        header, F.slice(body, 2, 2 * size(message) - 1), make_segment(lit(END))
    )
