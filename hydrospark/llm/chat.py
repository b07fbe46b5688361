"""Convert conversations to training examples using prefix-target expansion.

Each assistant turn becomes a separate example: all preceding turns are the context, and the loss
mask covers only that reply. The implementation uses only built-in Spark functions.

Turns are concatenated into *parts* with a bounded number of turns, and an example has one row for
each part it spans. A typical conversation fits in a single part; a long one is never collected
into a single row.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    array_repeat,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    inline,
    least,
    left,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substr,
    substring,
    transform,
    try_element_at,
    when,
)

from hydrospark.distributed.joins import (
    dispatch_by_group_size,
    repartition_evenly,
    fan_out_join,
    join_aggregate,
)
from hydrospark.functions import prevent_pushdown
from hydrospark.llm.frames import materialize_parquet

TURNS_PER_PART = 512
ASSISTANT = "assistant"

_REPLIES_PER_TASK = 16
_OUTPUT_COLUMNS = (
    "conversation.conv_id",
    "example",
    "whole",
    "part",
    "text",
    "loss_start",
    "loss_end",
)


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as ``start``, role, ``separator``, text and ``end``.

    These delimiters and the ``reserved`` strings are escaped in roles and texts by inserting a
    backslash after their first character. If backslashes are already present there, one more is
    added, so escaping is always reversible. All other text is unchanged.
    """

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = (
        "<|endoftext|>",
        "<s>",
        "</s>",
        "<unk>",
        "[INST]",
        "[/INST]",
    )

    def __post_init__(self) -> None:
        special_chars = {"\\", *(control[:1] for control in self._controls)}
        if any(
            len(c) < 2 or c[0] == "\\" or special_chars & set(c[1:])
            for c in self._controls
        ):
            raise ValueError(
                "a control string needs a first character that occurs nowhere else"
            )

    def escape(self, text: Column) -> Column:
        """The text without any control string."""
        return regexp_replace(text, self._pattern(""), r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Reverse `escape` to restore the original text."""
        return regexp_replace(text, self._pattern(r"\\"), "$1")

    def opening(self, role: Column) -> Column:
        """Build the header that precedes a turn's text."""
        return concat(lit(self.start), self.escape(role), lit(self.separator))

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of turns with ``role`` and ``text`` fields."""

        def parse_turn(turn: Column) -> Column:
            fields = split(
                substr(turn, lit(len(self.start) + 1)), re.escape(self.separator)
            )
            role = self.unescape(fields[0])
            text = self.unescape(fields[1])
            return struct(role.alias("role"), text.alias("text"))

        return transform(
            array_remove(split(formatted, re.escape(self.end)), ""), parse_turn
        )

    @property
    def _controls(self) -> tuple[str, ...]:
        return (self.start, self.separator, self.end, *self.reserved)

    def _pattern(self, suffix: str) -> str:
        """Matches the first character of a control string, escaped or not, and then ``mark``."""
        alternatives = (
            rf"{re.escape(c[0])}(?=\\*+{re.escape(c[1:])})" for c in self._controls
        )
        first_chars = re.escape(
            "".join(sorted({control[0] for control in self._controls}))
        )
        return f"(?=[{first_chars}])({'|'.join(alternatives)}){suffix}"


def expand_examples(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    keep_unanswered: bool = False,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Expand rows of ``conv_id``, ``turn``, ``role`` and ``text`` into training examples.

    The output columns are ``conv_id``, ``example``, ``whole``, ``part``, ``text``, ``loss_start``
    and ``loss_end``. ``example`` increases within a conversation, and ``whole`` is true if the
    example includes every turn. Concatenating an example's rows in ``part`` order gives its full
    text. A part has at most ``turns_per_part`` turns, regardless of how they are numbered. The loss
    mask covers the zero-based code point range ``[loss_start, loss_end)`` of a row's text.

    Turns after the last reply provide no training signal and are dropped. With ``keep_unanswered``
    they end an extra example with an empty mask, so every conversation has a ``whole`` example.

    Null texts and roles are treated as empty. Null turn numbers sort last, and null ids form one
    conversation. Rows with the same turn number are all kept, ordered by role and text. Other
    columns are ignored, and empty input returns no rows.
    """

    def expand_single_part(df: DataFrame) -> DataFrame:
        assigned_df = df.withColumns(
            {"part": lit(0).cast("long"), "is_last": lit(True)}
        )
        return _build_reply_rows(_render_parts(assigned_df, template, keep_unanswered))

    def expand_multi_part(df: DataFrame) -> DataFrame:
        parts = materialize_parquet(
            _render_parts(_assign_parts(df, turns_per_part), template, keep_unanswered),
            "parts",
        )
        return _build_reply_rows(parts).union(_build_context_rows(parts))

    keyed_df = _add_turn_keys(turns)
    return dispatch_by_group_size(
        keyed_df,
        ["conversation"],
        expand_single_part,
        expand_multi_part,
        turns_per_part,
    )


def extract_loss_text(template: ChatTemplate = ChatTemplate()) -> Column:
    """Extract and unescape the reply covered by the loss mask of an `expand_examples` row."""
    start = col("loss_start").cast("int")
    end = col("loss_end").cast("int")
    return template.unescape(substring("text", start + 1, end - start))


def _make_split_point(loss_start: Column, loss_end: Column, stop: Column) -> Column:
    return struct(
        loss_start.alias("loss_start"), loss_end.alias("loss_end"), stop.alias("stop")
    )


def _explode_examples(parts: DataFrame) -> DataFrame:
    """Return one row per split point, identifying each example by its last part and end offset."""
    return parts.select("*", inline("cuts")).withColumns(
        {"example": struct("part", "stop"), "whole": col("stop").eqNullSafe(col("end"))}
    )


def _build_reply_rows(parts: DataFrame) -> DataFrame:
    """Build each example's final row: its last part, truncated after the reply."""
    # Spread parts with many turns across tasks first, so no single task makes all copies of a part.
    is_large = col("n_turns") > 2 * _REPLIES_PER_TASK
    batch_starts = sequence(
        lit(1), greatest(size("cuts"), lit(1)), lit(_REPLIES_PER_TASK)
    )
    split_batches = transform(
        batch_starts, lambda start: F.slice("cuts", start, _REPLIES_PER_TASK)
    )
    repartitioned_df = repartition_evenly(
        parts.filter(is_large).withColumn("cuts", explode(split_batches))
    )
    examples_df = _explode_examples(parts.filter(~is_large).union(repartitioned_df))
    return examples_df.withColumn("text", left("text", col("stop").cast("int"))).select(
        *_OUTPUT_COLUMNS
    )


def _build_context_rows(parts: DataFrame) -> DataFrame:
    """Build each example's context rows: the full parts preceding the one with its reply."""
    examples_df = _explode_examples(parts.filter("part > 0")).select(
        "conversation", "example", "whole"
    )
    context_df = parts.filter(col("end").isNull()).select(
        "conversation", "part", "text"
    )
    return (
        fan_out_join(examples_df, context_df, "conversation", "example")
        .filter(col("part") < col("example.part"))
        .withColumns(dict.fromkeys(("loss_start", "loss_end"), lit(0).cast("long")))
        .select(*_OUTPUT_COLUMNS)
    )


def _add_turn_keys(turns: DataFrame) -> DataFrame:
    """Convert each row to a non-null ``conversation`` key and a sortable ``turn`` struct."""
    turn_number = col("turn").cast("long")
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    turn = struct(
        turn_number.isNull().alias("unnumbered"),
        turn_number.alias("number"),
        role,
        text,
    )
    return turns.select(struct("conv_id").alias("conversation"), turn.alias("turn"))


def _assign_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Assign each turn to a ``part`` by rank, and flag the final part with ``is_last``.

    Duplicates are counted, and the distinct turns are sorted across partitions. A turn's rank is
    its conversation's turn count in earlier partitions plus its rank within its own partition.
    """
    distinct_df = turns.groupBy("conversation", "turn").agg(count("*").alias("n"))
    sorted_df = distinct_df.orderBy("conversation", "turn").withColumn(
        "task", spark_partition_id()
    )
    sorted_df = materialize_parquet(sorted_df, "turns")
    group_keys = ["conversation", "task"]
    conversation_window = Window.partitionBy("conversation")
    counts_df = sorted_df.groupBy(*group_keys).agg(F.sum("n").alias("n"))
    offsets_df = counts_df.select(
        *group_keys,
        (F.sum("n").over(conversation_window.orderBy("task")) - col("n")).alias(
            "offset"
        ),
        F.sum("n").over(conversation_window).alias("total"),
    )
    running_count = F.sum("n").over(Window.partitionBy(*group_keys).orderBy("turn"))
    ranked_df = join_aggregate(sorted_df, offsets_df, group_keys).withColumn(
        "stop", col("offset") + running_count
    )

    start = col("stop") - col("n")
    stop = col("stop")
    first_part, last_part = (
        call_function("div", rank, lit(turns_per_part)) for rank in (start, stop - 1)
    )
    part_start = col("part") * turns_per_part
    part_stop = (col("part") + 1) * turns_per_part
    num_copies = (least(stop, part_stop) - greatest(start, part_start)).cast("int")
    return (
        ranked_df.withColumn("part", explode(sequence(first_part, last_part)))
        .repartition("conversation", "part")
        .select(
            "conversation",
            "part",
            (part_stop >= col("total")).alias("is_last"),
            explode(array_repeat("turn", num_copies)).alias("turn"),
        )
    )


def _render_parts(
    assigned_df: DataFrame, template: ChatTemplate, keep_unanswered: bool
) -> DataFrame:
    """Render each part's ``text`` and compute the split points (``cuts``) after its replies.

    ``end`` is null for all but the last part of a conversation.
    """
    grouped_df = assigned_df.groupBy("conversation", "part", "is_last").agg(
        sort_array(collect_list("turn")).alias("turns")
    )

    def render_turn(turn: Column) -> Column:
        return struct(
            template.opening(turn["role"]).alias("opening"),
            template.escape(turn["text"]).alias("body"),
            (turn["role"] == ASSISTANT).alias("trains"),
        )

    def accumulate_offsets(acc: Column, turn: Column) -> Column:
        start = acc["stop"] + F.length(turn["opening"])
        end = start + F.length(turn["body"])
        stop = end + len(template.end)
        split_points = when(
            turn["trains"],
            array_append(acc["cuts"], _make_split_point(start, end, stop)),
        )
        return struct(
            stop.alias("stop"), split_points.otherwise(acc["cuts"]).alias("cuts")
        )

    empty_split_points = array().cast(
        "array<struct<loss_start: long, loss_end: long, stop: long>>"
    )
    initial_acc = struct(
        lit(0).cast("long").alias("stop"), empty_split_points.alias("cuts")
    )
    turn_texts = transform(
        "turns", lambda t: concat(t["opening"], t["body"], lit(template.end))
    )
    split_points, length, is_last = (
        col("layout.cuts"),
        col("layout.stop"),
        col("is_last"),
    )
    if keep_unanswered:
        is_unanswered = is_last & ~try_element_at(split_points, lit(-1))[
            "stop"
        ].eqNullSafe(length)
        with_final_split = array_append(
            split_points, _make_split_point(length, length, length)
        )
        split_points = when(is_unanswered, with_final_split).otherwise(split_points)
    return (
        grouped_df.withColumn("n_turns", size("turns"))
        .withColumn("turns", transform("turns", render_turn))
        .withColumn(
            "layout",
            prevent_pushdown(aggregate("turns", initial_acc, accumulate_offsets)),
        )
        .select(
            "conversation",
            "part",
            "n_turns",
            array_join(turn_texts, "").alias("text"),
            when(is_last, length).alias("end"),
            split_points.alias("cuts"),
        )
    )
