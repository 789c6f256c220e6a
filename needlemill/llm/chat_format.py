"""Format conversations as training text with a loss mask, and parse that text back into turns."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_replace,
    split,
    struct,
    substring_index,
    transform,
)

from needlemill.functions.ragged import (
    bounded_slices,
    list_array,
    offsets_from_lengths,
    find_segment_indices,
    ranges,
)
from needlemill.llm.buffers import binary_array, text_bytes
from needlemill.llm.frames import BATCH_BYTES, sanitize_text, rebatch_by_key
from needlemill.plans.joins import hint_join_by_size
from needlemill.plans.ordered import with_row_number
from needlemill.plans.partitioning import range_bucket_id
from needlemill.plans.storage import checkpointed

FORMATTED_SCHEMA = "conv_id long, part long, text string, loss_spans array<struct<start: int, end: int>>"
TURN_ORDER = ["turn", "role", "text"]
CONTENT_SEGMENT = 3


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``turn_start``, the role, ``role_end``, the text and ``turn_end``.

    Within roles and texts, ``escape`` is doubled and also inserted after the first character of
    every control string. This prevents injection of turns or special tokens. Replacing each escape
    sequence with its second character restores the original text.

    Attributes:
        reserved: additional strings that a model may interpret as control tokens.
        trained_role: the role whose texts the loss mask covers.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    escape: str = "\\"
    trained_role: str = "assistant"

    def __post_init__(self):
        if len(self.escape) != 1 or any(
            len(c) < 2 or self.escape in c for c in self.controls
        ):
            raise ValueError(
                "Need one escape character, and longer control strings without it"
            )
        for (i, left), (j, right) in product(enumerate(self.controls), repeat=2):
            overlaps = any(
                right.startswith(left[offset:]) for offset in range(1, len(left))
            )
            if overlaps or (i != j and left in right):
                raise ValueError(
                    f"The control strings {left!r} and {right!r} can overlap"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        """All delimiters and reserved strings. These never occur in escaped text."""
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def escaped(self, texts: pa.Array) -> pa.Array:
        """Escape the control strings in a text column."""
        texts = pc.replace_substring(texts, self.escape, 2 * self.escape)
        for control in self.controls:
            texts = pc.replace_substring(
                texts, control, control[0] + self.escape + control[1:]
            )
        return texts

    def unescaped(self, text: Column) -> Column:
        """Reverse the escaping applied by :meth:`escaped`."""
        return regexp_replace(text, rf"(?s)\x{{{ord(self.escape):x}}}(.)", "$1")


def format_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), *, part_turns: int = 256
) -> DataFrame:
    """Apply the chat template and concatenate each conversation's turns in order.

    Args:
        turns: ``(conv_id, turn, role, text)``. Null roles and texts default to empty strings, and
            a null turn to 0. Turns with duplicate numbers are all kept, ordered by role and text.
            Rows with a null ``conv_id`` are dropped. Other columns are ignored, and empty input
            produces no rows.
        part_turns: maximum number of turns per part. Longer conversations are split into
            consecutive parts, one per row, so that no task has to hold them in full.

    Returns:
        ``conv_id``, ``part``, ``text`` and ``loss_spans``. Each span is the ``[start, end)`` code
        point range in ``text`` of the escaped content of one turn by the trained role.
    """
    if part_turns < 1:
        raise ValueError(f"part_turns must be at least 1, not {part_turns}")

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _format_batch(*grouped, template)
            for grouped in rebatch_by_key(batches, ["conv_id", "part"])
        )

    turn = coalesce(col("turn").cast("long"), lit(0)).alias("turn")
    clean_df = turns.select(
        col("conv_id").cast("long"), turn, sanitize_text("role"), sanitize_text("text")
    )
    parts_df = _with_parts(clean_df.dropna(subset="conv_id"), part_turns).repartition(
        "conv_id", "part"
    )
    sorted_df = parts_df.sortWithinPartitions("conv_id", "part", *TURN_ORDER)
    return sorted_df.mapInArrow(format_partition, FORMATTED_SCHEMA)


def parse_turns(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse formatted text into an array of ``(role, text)`` structs."""

    def parse_turn(turn: Column) -> Column:
        body = substring_index(turn, template.turn_end, 1)
        role, content = (
            substring_index(body, template.role_end, side) for side in (1, -1)
        )
        fields = template.unescaped(role).alias("role"), template.unescaped(
            content
        ).alias("text")
        return struct(*fields)

    start_pattern = "".join(
        rf"\x{{{ord(character):x}}}" for character in template.turn_start
    )
    return transform(
        F.filter(split(text, start_pattern), lambda _, i: i > 0), parse_turn
    )


def extract_loss_text(
    text: Column, spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the unescaped text covered by each span of a loss mask."""
    return transform(
        spans,
        lambda span: template.unescaped(
            text.substr(span.start + 1, span.end - span.start)
        ),
    )


def _with_parts(turns: DataFrame, part_turns: int) -> DataFrame:
    """Assign a ``part`` by turn rank, skipping the ranking for single-part conversations."""
    single_part_df = turns.withColumn("part", lit(0).cast("long"))
    turn_counts = turns.groupBy("conv_id").count()
    long_conv_ids = checkpointed(
        turn_counts.where(col("count") > part_turns).select("conv_id")
    )
    if long_conv_ids.count() == 0:
        return single_part_df
    long_conv_ids = hint_join_by_size(long_conv_ids)
    long_conv_df = turns.join(long_conv_ids, "conv_id", "left_semi")
    ranked_df = with_row_number(long_conv_df, ["conv_id"], TURN_ORDER, "part")
    multi_part_df = ranked_df.withColumn(
        "part", range_bucket_id(col("part") - 1, part_turns)
    )
    return single_part_df.join(long_conv_ids, "conv_id", "left_anti").unionByName(
        multi_part_df
    )


def _format_batch(
    turns: pa.RecordBatch, part_offsets: np.ndarray, template: ChatTemplate
) -> pa.RecordBatch:
    """Write the five segments of every turn into one buffer that backs the output text column."""
    segments = [
        pa.repeat(template.turn_start, len(turns)),
        template.escaped(turns["role"]),
        pa.repeat(template.role_end, len(turns)),
        template.escaped(turns["text"]),
        pa.repeat(template.turn_end, len(turns)),
    ]
    n_bytes = np.column_stack([pc.binary_length(segment) for segment in segments])
    byte_offsets = offsets_from_lengths(n_bytes.ravel())
    output = np.frombuffer(pa.allocate_buffer(byte_offsets[-1]), np.uint8)
    for i, segment in enumerate(segments):
        lengths = n_bytes[:, i]
        destinations = byte_offsets[i : -1 : len(segments)]
        for rows in bounded_slices(lengths, BATCH_BYTES):
            output[ranges(destinations[rows], lengths[rows])] = text_bytes(
                segment[rows]
            )[0]

    char_offsets = offsets_from_lengths(
        np.column_stack([pc.utf8_length(s) for s in segments]).ravel()
    )
    trained_rows = np.flatnonzero(pc.equal(turns["role"], template.trained_role))
    part_indices = find_segment_indices(trained_rows, part_offsets)
    content_indices = len(segments) * trained_rows + CONTENT_SEGMENT
    part_starts = char_offsets[len(segments) * part_offsets[part_indices]]
    bounds = [
        (char_offsets[content_indices + side] - part_starts).astype(np.int32)
        for side in (0, 1)
    ]
    spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
    return pa.record_batch(
        {
            "conv_id": turns["conv_id"].take(part_offsets[:-1]),
            "part": turns["part"].take(part_offsets[:-1]),
            "text": binary_array(
                output, byte_offsets[len(segments) * part_offsets]
            ).view(pa.string()),
            "loss_spans": list_array(spans, part_indices, len(part_offsets) - 1),
        }
    )
