"""Format conversation turns as training texts with a loss mask, using columnar byte assembly.

A batch of turns has five segment columns: opening marker, role, separator, content and closing marker.
Their lengths give cumulative offsets, and each column is scattered into one preallocated buffer,
which backs the output Arrow string array without another copy.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from itertools import batched, groupby, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tillwise.llm.arrays import (
    lengths_to_offsets,
    get_string_buffers,
    list_array,
    list_sums,
    chunk_ranges,
    concat_ranges,
    string_array,
)
from tillwise.operators.joins import broadcast_if_small
from tillwise.operators.ranking import with_running_aggregates
from tillwise.sources.scratch import materialize

MAX_PART_BYTES = 4 << 20

_BUFFER_BYTES = 4 << 20
_TURN_OVERHEAD = 32
_SUMMARIES_PER_BATCH = 1_000
# Order by turn number, role and text, using a prefix and a hash to keep long texts out of the sort key.
_TURN_ORDER = ["turn IS NULL", "turn", "role", "left(text, 100)", "md5(text)"]
_PARTS_SCHEMA = "conv_id long, part long, text string, loss_spans array<struct<start: long, end: long>>"
_SUMMARIES_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as ``opening + role + separator + content + closing``.

    Roles and contents are escaped: backslashes are doubled, and a backslash is inserted after the first
    character of each marker and ``reserved`` control string. This prevents turn injection and is reversible.
    """

    opening: str = "<s>"
    separator: str = "<|says|>"
    closing: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        for control, other in product(self.controls, repeat=2):
            if (
                len(control) < 2
                or "\\" in control
                or other[0] in control[1:]
                or (control != other and control.startswith(other))
            ):
                raise ValueError(
                    f"The control strings {control!r} and {other!r} cannot be told apart in every text"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings, which must not appear unescaped in a role or content."""
        return self.opening, self.separator, self.closing, *self.reserved

    def escape(self, texts: pa.Array) -> pa.Array:
        """Escape backslashes and control strings in each text."""
        texts = pc.replace_substring(texts, "\\", "\\\\")
        for control in self.controls:
            texts = pc.replace_substring(texts, control, f"{control[0]}\\{control[1:]}")
        return texts

    @staticmethod
    def unescape(text: str) -> str:
        """Restore an escaped text to its original form."""
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def read_turns(self, text: str) -> list[tuple[str, str]]:
        """Parse a formatted text into ``(role, content)`` pairs."""
        turns = [
            turn.removeprefix(self.opening).split(self.separator)
            for turn in text.split(self.closing)[:-1]
        ]
        return [
            (self.unescape(role), self.unescape(content)) for role, content in turns
        ]


def _assemble_parts(parts: pa.RecordBatch, template: ChatTemplate) -> pa.RecordBatch:
    turns = parts["turns"].flatten()
    turn_offsets = lengths_to_offsets(parts["turns"].value_lengths().to_numpy())
    roles = template.escape(turns.field("role"))
    contents = template.escape(turns.field("text"))
    opening, separator, closing = (
        pa.repeat(marker, len(turns)) for marker in template.controls[:3]
    )
    columns = [opening, roles, separator, contents, closing]

    lengths = np.column_stack([pc.binary_length(column) for column in columns])
    byte_offsets = lengths_to_offsets(lengths.ravel())
    buffer = pa.allocate_buffer(byte_offsets[-1])
    for i, column in enumerate(columns):
        scatter_idx = concat_ranges(byte_offsets[i : -1 : len(columns)], lengths[:, i])
        np.frombuffer(buffer, np.uint8)[scatter_idx] = get_string_buffers(column)[0]

    char_offsets = lengths_to_offsets(
        np.column_stack([pc.utf8_length(column) for column in columns]).ravel()
    )
    part_starts = np.repeat(
        char_offsets[len(columns) * turn_offsets[:-1]], np.diff(turn_offsets)
    )
    starts = char_offsets[:-1].reshape(-1, len(columns)) - part_starts[:, None]
    is_trained = np.asarray(
        pc.is_in(turns.field("role"), pa.array(template.trained_roles, pa.string()))
    )
    spans = pa.StructArray.from_arrays(
        [starts[is_trained, -2], starts[is_trained, -1]], ["start", "end"]
    )
    return pa.record_batch(
        {
            "conv_id": parts["conv_id"],
            "part": parts["part"],
            "text": string_array(buffer, byte_offsets[len(columns) * turn_offsets]),
            "loss_spans": list_array(
                spans, lengths_to_offsets(list_sums(is_trained, turn_offsets))
            ),
        }
    )


def _assemble_batches(
    batches: Iterable[pa.RecordBatch], template: ChatTemplate
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in chunk_ranges(
            lengths_to_offsets(batch["size"].to_numpy()), _BUFFER_BYTES
        ):
            yield _assemble_parts(batch.slice(start, end - start), template)


def _format_turns(
    turns_df: DataFrame, template: ChatTemplate, is_whole: bool
) -> DataFrame:
    sorted_expr = f"sort_array(collect_list(struct(struct({', '.join(_TURN_ORDER)}) AS place, role, text)))"
    parts_df = turns_df.groupBy("conv_id", "part").agg(
        expr("sum(size) AS size"),
        expr(
            f"transform({sorted_expr}, turn -> struct(turn.role, turn.text)) AS turns"
        ),
    )
    return parts_df.mapInArrow(
        partial(_assemble_batches, template=template), _PARTS_SCHEMA
    ).withColumn("whole", lit(is_whole))


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    max_part_bytes: int = MAX_PART_BYTES,
) -> DataFrame:
    """Format each conversation as ``text``, with ``loss_spans`` giving the code point ranges to train on.

    A conversation yields a single row with ``whole`` set unless it exceeds ``max_part_bytes``. It is then
    split at turn boundaries into rows of about that size; concatenate them by ``part`` for the full text.

    A null role or text is treated as empty. Null turn numbers sort last, and ties are broken by role and
    text. Duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one conversation.
    """
    turns_df = turns_df.selectExpr(
        "bigint(conv_id) AS conv_id",
        "turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    ).withColumn(
        "size", expr(f"octet_length(role) + octet_length(text) + {_TURN_OVERHEAD}L")
    )
    sizes_df = turns_df.groupBy(col("conv_id").alias("long_id")).agg(
        expr("sum(size) AS total")
    )
    long_ids_df = materialize(
        sizes_df.filter(col("total") > max_part_bytes).select("long_id"),
        "long-conversations",
    )
    if long_ids_df.isEmpty():
        return _format_turns(
            turns_df.withColumn("part", expr("0L")), template, is_whole=True
        )

    long_ids_df = broadcast_if_small(long_ids_df)
    join_condition = expr("conv_id <=> long_id")
    short_df = turns_df.join(long_ids_df, join_condition, "left_anti").withColumn(
        "part", expr("0L")
    )
    long_df = materialize(
        turns_df.join(long_ids_df, join_condition, "left_semi"), "long-turns"
    )
    long_df = with_running_aggregates(
        long_df, _TURN_ORDER, {"so_far": "size"}, by=["conv_id"]
    )
    long_df = long_df.withColumn("part", expr(f"(so_far - size) DIV {max_part_bytes}"))
    return _format_turns(short_df, template, is_whole=True).union(
        _format_turns(long_df, template, is_whole=False)
    )


def _summarise_conversation(
    conv_id: int | None, parts: Iterable[dict], template: ChatTemplate
) -> tuple:
    n_turns = loss_chars = formatted_chars = 0
    turns_hash, loss_hash = sha256(), sha256()
    for part in parts:
        formatted_chars += len(part["text"])
        for role, content in template.read_turns(part["text"]):
            n_turns += 1
            turns_hash.update(f"{role}\n{content}\n".encode())
        for span in part["loss_spans"]:
            content = template.unescape(part["text"][span["start"] : span["end"]])
            loss_chars += len(content)
            loss_hash.update(content.encode())
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def _summarise_batches(
    batches: Iterable[pa.RecordBatch], template: ChatTemplate
) -> Iterator[pa.RecordBatch]:
    parts = (part.as_py() for batch in batches for part in batch.to_struct_array())
    summaries = (
        _summarise_conversation(conv_id, group, template)
        for conv_id, group in groupby(parts, lambda part: part["conv_id"])
    )
    for rows in batched(summaries, _SUMMARIES_PER_BATCH):
        conv_ids, *summary_columns = zip(*rows, strict=True)
        yield pa.record_batch(
            [pa.array(conv_ids, pa.int64()), *map(pa.array, summary_columns)],
            _SUMMARIES_SCHEMA.split()[::2],
        )


def parse_and_summarise(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted conversations and return counts and checksums for reconciling them with the source.

    ``turns_sha256`` covers the role, newline, content and newline of each turn, and ``loss_sha256`` covers
    all unescaped text in the loss spans. The parts of a long conversation are hashed incrementally, in order.
    """
    split_df = (
        formatted_df.filter("NOT whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    summarise = partial(_summarise_batches, template=template)
    return (
        formatted_df.filter("whole")
        .mapInArrow(summarise, _SUMMARIES_SCHEMA)
        .union(split_df.mapInArrow(summarise, _SUMMARIES_SCHEMA))
    )
