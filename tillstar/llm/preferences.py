"""Format preference pairs for training, using only built-in Spark functions.

Chosen and rejected conversations usually share their first turns. The longest common prefix is rendered once, as the
prompt. The remaining turns on each side form its completion, with a mask that restricts the loss to assistant text.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    char_length,
    coalesce,
    col,
    concat,
    expr,
    greatest,
    lit,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from tillstar.functions.columns import named_columns

SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as `opening`, role, `after_role`, text, `closing`, `separator`. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    separator: str = "\n"
    trained_role: str = "assistant"
    missing_role: str = "unknown"

    def header(self, turn: Column) -> Column:
        return concat(lit(self.opening), turn["role"], lit(self.after_role))

    def render(self, turns: Column) -> Column:
        suffix = lit(self.closing + self.separator)
        return array_join(
            transform(
                turns, lambda turn: concat(self.header(turn), turn["text"], suffix)
            ),
            "",
        )


def collect_turns(turns: DataFrame) -> DataFrame:
    """Aggregate rows of `conv_id`, `turn`, `role` and `text` into one row per `conv_id` with a sorted `turns` array.

    Duplicate rows are removed. Null turn numbers sort first, and ties are broken by role and text.
    Rows with a null `conv_id` are dropped.
    """
    return (
        turns.where("conv_id IS NOT NULL")
        .groupBy("conv_id")
        .agg(*named_columns(turns="sort_array(collect_set(struct(turn, role, text)))"))
    )


def format_preferences(
    pairs: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render `chosen` and `rejected`, arrays of turns with `role` and `text`, as a prompt and two completions.

    They are replaced by `prompt`, `n_prompt_turns`, `is_tie`, and for each side `<side>_completion` and
    `<side>_mask`. A mask lists the 0-based character spans (`start`, `end`) of a completion that contribute to the
    loss: the text and closing marker of each `trained_role` turn. Markup inside a text does not affect the spans.

    Null conversations and texts are treated as empty, and null roles default to the template's `missing_role`.
    Identical conversations are a tie: all turns go in the prompt and both completions are empty. If one is a prefix
    of the other, its completion is empty. All rows are preserved, including duplicates, and existing columns with an
    output name are overwritten. Empty input produces empty output. Requires no shuffle.
    """
    filled = pairs.withColumns(
        {side: _fill_null_turns(side, template) for side in SIDES}
    )
    with_prefix_length = filled.withColumn(
        "n_prompt_turns", _common_prefix_length(*SIDES)
    )
    prefix_length = col("n_prompt_turns")
    columns = {
        "prompt": template.render(F.slice("chosen", 1, prefix_length)),
        "is_tie": greatest(*map(size, SIDES)) == prefix_length,
    }
    for side in SIDES:
        suffix = F.slice(side, prefix_length + 1, size(side) - prefix_length)
        columns |= {
            f"{side}_completion": template.render(suffix),
            f"{side}_mask": _loss_spans(suffix, template),
        }
    return with_prefix_length.withColumns(columns).drop(*SIDES)


def _fill_null_turns(side: str, template: ChatTemplate) -> Column:
    def fill_nulls(turn: Column) -> Column:
        role = coalesce(turn["role"], lit(template.missing_role))
        text = coalesce(turn["text"], lit(""))
        return struct(role.alias("role"), text.alias("text"))

    return coalesce(transform(side, fill_nulls), array())


def _common_prefix_length(left: str, right: str) -> Column:
    matches = array_append(zip_with(left, right, lambda x, y: x.eqNullSafe(y)), False)
    return (array_position(matches, False) - 1).cast("int")


def _loss_spans(turns: Column, template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["length"] + char_length(template.header(turn))
        end = start + char_length(turn["text"]) + len(template.closing)
        appended = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn["role"] == template.trained_role, appended).otherwise(
            acc["spans"]
        )
        return struct(
            (end + len(template.separator)).alias("length"), spans.alias("spans")
        )

    initial = expr(
        "CAST(struct(0, array()) AS struct<length: int, spans: array<struct<start: int, end: int>>>)"
    )
    return aggregate(turns, initial, accumulate_spans, lambda acc: acc["spans"])
