"""Format preference pairs as a shared prompt and two completions with loss masks, using only column expressions."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    length,
    lit,
    regexp_replace,
    row_number,
    sha2,
    size,
    sort_array,
    struct,
    when,
)

from quillgauge.operators.ranking import with_row_number
from quillgauge.operators.relational import skew_join, union_all

TURNS_PER_PART = 1024

_PROMPT, _SIDES = "prompt", ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Chat template that renders a turn as `start`, role, `after_role`, text, `end` and `after_turn`.

    Defaults to ChatML. The loss mask covers the text and `end` marker of turns whose role is `trained_role`.
    """

    start: str = "<|im_start|>"
    after_role: str = "\n"
    end: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_role: str = "assistant"
    missing_role: str = "unknown"

    def header(self, role: Column) -> Column:
        return concat(lit(self.start), role, lit(self.after_role))

    def defuse(self, text: Column) -> Column:
        """Escape turn markers in the text with a zero-width space to prevent turn injection."""
        for marker in (self.start, self.end):
            if len(marker) > 1:
                text = regexp_replace(
                    text,
                    f"{re.escape(marker[0])}(?={re.escape(marker[1:])})",
                    "$0\u200b",
                )
        return text


def format_preferences(
    chosen: DataFrame, rejected: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return one preference pair per `conv_id` from two tables with `conv_id`, `turn`, `role` and `text` columns.

    Each side is sorted by its own turn numbers, then the two are compared by position. The common prefix is rendered
    once as `prompt`, with its turn count in `n_prompt_turns`. The remaining turns are rendered as `chosen` and
    `rejected`. `chosen_mask` and `rejected_mask` hold the zero-based code point ranges included in the loss, and
    `is_trainable` is true when both masks are non-empty.

    Null text is treated as empty, and null roles default to the template's `missing_role`. Null turn numbers sort
    last, and rows with a null id are dropped. Rows are deduplicated, and ties on turn number are broken by role and
    text. Identical conversations go entirely into the prompt; if one side is missing, the other goes entirely into its
    completion. Empty input gives empty output, and other columns are ignored.

    Text is never truncated, and turns are shuffled once. For pairs too large for one row, see `format_preference_parts`.
    """
    turns = _union_turns(chosen, rejected, template).repartition("conv_id").distinct()
    indexed = turns.withColumn(
        "position",
        row_number().over(
            Window.partitionBy("conv_id", "side").orderBy(*_turn_sort_keys())
        ),
    )
    n_sides = count("*").over(Window.partitionBy("conv_id", "position", "role", "text"))
    compared = indexed.withColumn("fork", when(n_sides == 1, col("position")))
    return _render_turns(
        compared.withColumn("fork", F.min("fork").over(Window.partitionBy("conv_id"))),
        template,
    )


def format_preference_parts(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Skew-tolerant variant of `format_preferences` that splits long conversations across multiple rows.

    Each row covers `turns_per_part` positions and has a zero-based `part` index out of the pair's `n_parts`.
    Concatenating the parts gives the text of the full pair, and mask offsets are relative to each part. Parts of a
    multi-part pair aren't standalone examples, so their `is_trainable` is false. All other behaviour is the same.
    """
    numbered = with_row_number(
        _union_turns(chosen, rejected, template).distinct(),
        "conv_id",
        "side",
        *_turn_sort_keys(),
    )
    offsets = numbered.groupBy("conv_id", "side").agg(
        F.min("place").alias("first_place")
    )
    indexed = skew_join(numbered, offsets, ["conv_id", "side"]).withColumn(
        "position", expr("place - first_place")
    )
    # Compare the sides by hash to avoid shuffling the full text.
    turn_counts = indexed.groupBy(
        "conv_id", "position", "role", sha2("text", 256)
    ).count()
    pair_stats = turn_counts.groupBy("conv_id").agg(
        F.min(when(col("count") == 1, col("position"))).alias("fork"),
        expr(f"max(position) div {turns_per_part} + 1").alias("n_parts"),
    )
    chunked = skew_join(indexed, pair_stats, "conv_id").withColumn(
        "part", expr(f"position div {turns_per_part}")
    )
    parts = _render_turns(
        chunked.repartition("conv_id", "part"), template, "part", "n_parts"
    )
    return parts.withColumn("is_trainable", expr("is_trainable AND n_parts = 1"))


def _union_turns(
    chosen: DataFrame, rejected: DataFrame, template: ChatTemplate
) -> DataFrame:
    role = template.defuse(coalesce("role", lit(template.missing_role))).alias("role")
    text = template.defuse(coalesce("text", lit(""))).alias("text")
    return union_all(
        df.where(col("conv_id").isNotNull()).select(
            "conv_id", lit(side).alias("side"), "turn", role, text
        )
        for side, df in zip(_SIDES, (chosen, rejected))
    )


def _turn_sort_keys() -> list[Column | str]:
    return [asc_nulls_last("turn"), "role", "text"]


def _render_turns(
    turns: DataFrame, template: ChatTemplate, *extra_keys: str
) -> DataFrame:
    """Aggregate turns into prompt, chosen and rejected sections by `position` and `fork` (the divergence point)."""
    keys = ["conv_id", *extra_keys]
    header = template.header(col("role"))
    section = when(col("position") >= col("fork"), col("side")).when(
        col("side") == _SIDES[0], _PROMPT
    )
    turn_text = concat(header, "text", lit(template.end + template.after_turn))
    rendered = turns.withColumns({"section": section, "rendering": turn_text}).where(
        col("section").isNotNull()
    )
    turn_end = F.sum(length("rendering")).over(
        Window.partitionBy(*keys, "section").orderBy("position")
    )
    start = turn_end - length("rendering") + length(header)
    end = turn_end - len(template.after_turn)
    span = when(
        col("role") == template.trained_role,
        struct(start.alias("start"), end.alias("end")),
    )

    def collect_section(name: str, value: Column) -> Column:
        return sort_array(collect_list(when(col("section") == name, value)))

    texts = {
        name: collect_section(name, struct("position", "rendering"))["rendering"]
        for name in (_PROMPT, *_SIDES)
    }
    grouped = rendered.withColumn("span", span).groupBy(*keys)
    pairs = grouped.agg(
        count_if(col("section") == _PROMPT).cast("int").alias("n_prompt_turns"),
        *(array_join(turn_texts, "").alias(name) for name, turn_texts in texts.items()),
        *(collect_section(side, col("span")).alias(f"{side}_mask") for side in _SIDES),
    )
    return pairs.withColumn(
        "is_trainable", (size("chosen_mask") > 0) & (size("rejected_mask") > 0)
    )
