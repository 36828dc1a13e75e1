"""Format conversation pairs for preference training.

The common prefix of a chosen and a rejected conversation is rendered once, as the prompt. The
remaining turns on each side form a completion, with a character-level loss mask. Only native Spark
expressions are used. Text is shuffled once, except for conversations too long for one part, which
first need a distributed sort and prefix sum to assign turn positions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    array_position,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    floor,
    greatest,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from ratecraft.operators.joins import lookup_join, union_with_label
from ratecraft.operators.ordering import with_prefix_sums
from ratecraft.sources.scratch import materialize

SIDES = ("chosen", "rejected")
UNKNOWN_ROLE = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters for a turn's role and text, and the roles included in the training loss."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_roles: tuple[str, ...] = ("assistant",)

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""
        texts = transform(
            turns, lambda turn: concat(self._head(turn), self._body(turn))
        )
        return array_join(texts, "")

    def mask(self, turns: Column) -> Column:
        """Return the loss mask as zero-based ``[start, end)`` code point spans of the rendered turns.
        Spans cover trained roles' text and closing delimiters. Embedded delimiters do not shift them.
        """

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc["length"] + length(self._head(turn))
            end = start + length(self._body(turn))
            span = struct(start.alias("start"), end.alias("end"))
            prev_spans = acc["spans"]
            spans = when(
                self.is_trained(turn), array_append(prev_spans, span)
            ).otherwise(prev_spans)
            return struct(end.alias("length"), spans.alias("spans"))

        empty_spans = array().cast("array<struct<start: int, end: int>>")
        initial_state = struct(lit(0).alias("length"), empty_spans.alias("spans"))
        return aggregate(turns, initial_state, accumulate_spans)["spans"]

    def is_trained(self, turn: Column) -> Column:
        """Return whether a turn contributes to the loss."""
        return turn["role"].isin(*self.trained_roles)

    def _head(self, turn: Column) -> Column:
        return concat(lit(self.before_role), turn["role"], lit(self.after_role))

    def _body(self, turn: Column) -> Column:
        return concat(turn["text"], lit(self.after_text))


CHAT_ML = ChatTemplate()


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = CHAT_ML,
    part_turns: int = 512,
) -> DataFrame:
    """Build preference pairs from rows of ``conv_id, turn, role, text``, matched on ``conv_id``.

    The result has ``conv_id``, ``part``, the number of ``shared_turns``, the texts ``prompt``,
    ``chosen`` and ``rejected``, and ``chosen_mask`` and ``rejected_mask``. A pair is ``usable`` if
    both completions have a trained turn; identical or one-sided pairs are returned as unusable.

    Each side's first ``part_turns`` turns form part 0, so a conversation is normally one row.
    Longer conversations continue in parts 1, 2 and so on, which are never collected into a single
    task; concatenate the parts to get each full text.

    Turns are ordered by number (nulls first), then by role and text. The sides are compared by
    position in that order, so their turn numbers need not match. Rows are deduplicated. A null role
    becomes ``unknown`` and null text becomes empty. Rows with a null id and extra columns are ignored.
    """
    columns = ["conv_id", "turn", "role", "text"]
    turns_df = union_with_label(
        "side", {"chosen": chosen.select(columns), "rejected": rejected.select(columns)}
    )
    turns_df = turns_df.dropna(subset="conv_id").fillna(
        {"role": UNKNOWN_ROLE, "text": ""}
    )
    turn_struct = struct("turn", "role", "text")

    def collect_turns(side: str) -> Column:
        sorted_turns = sort_array(collect_set(when(col("side") == side, turn_struct)))
        return transform(sorted_turns, lambda turn: turn.dropFields("turn")).alias(side)

    parts_df = (
        _with_part(turns_df, part_turns)
        .groupBy("conv_id", "part")
        .agg(*map(collect_turns, SIDES))
    )

    shared_turns = col("shared_turns")
    completions = {side: F.slice(side, shared_turns + 1, size(side)) for side in SIDES}
    return parts_df.join(
        _find_branch_points(parts_df, template), ["conv_id", "part"]
    ).select(
        "conv_id",
        "part",
        shared_turns,
        template.render(F.slice("chosen", 1, shared_turns)).alias("prompt"),
        *(template.render(turns).alias(side) for side, turns in completions.items()),
        *(
            template.mask(turns).alias(f"{side}_mask")
            for side, turns in completions.items()
        ),
        "usable",
    )


def _with_part(turns_df: DataFrame, part_turns: int) -> DataFrame:
    """Add ``part``: a turn's index among its side's distinct turns, floor-divided by ``part_turns``."""
    # Sides that fit in one part need no positions. A hash collision only computes them needlessly.
    keyed_df = turns_df.withColumn("key", xxhash64("conv_id", "side"))
    oversized_keys_df = materialize(
        keyed_df.groupBy("key").count().filter(col("count") > part_turns)
    )
    joined_df = lookup_join(keyed_df, oversized_keys_df, "key", "left")
    short_df = joined_df.filter(col("count").isNull()).select(turns_df.columns)
    long_df = (
        joined_df.filter(col("count").isNotNull()).select(turns_df.columns).distinct()
    )

    long_df = long_df.withColumn("conversation", struct("conv_id", "side"))
    indexed_df = with_prefix_sums(
        long_df, "conversation", ["turn", "role", "text"], position=lit(1)
    )
    chunked_df = indexed_df.select(
        *turns_df.columns, floor(col("position") / part_turns).alias("part")
    )
    return chunked_df.unionByName(short_df.withColumn("part", lit(0)))


def _find_branch_points(parts_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Compute each part's ``shared_turns`` and ``usable`` from small per-part summaries."""

    def last_trained_index(side: str) -> Column:
        indices = transform(
            side, lambda turn, index: when(template.is_trained(turn), index)
        )
        return coalesce(array_max(indices), lit(-1)).alias(side)

    turn_matches = zip_with(*SIDES, lambda left, right: left.eqNullSafe(right))
    summary_df = parts_df.select(
        "conv_id",
        "part",
        (array_position(array_append(turn_matches, False), False) - 1)
        .cast("int")
        .alias("common"),
        greatest(*map(size, SIDES)).alias("turns"),
        *map(last_trained_index, SIDES),
    )
    conv_window = Window.partitionBy("conv_id")
    first_divergent_part = F.min(when(col("common") < col("turns"), col("part"))).over(
        conv_window
    )
    shared_turns = when(col("part") > first_divergent_part, 0).otherwise(col("common"))
    has_trained_turn = [
        bool_or(col(side) >= col("shared_turns")).over(conv_window) for side in SIDES
    ]
    return summary_df.withColumn("shared_turns", shared_turns).select(
        "conv_id",
        "part",
        "shared_turns",
        (has_trained_turn[0] & has_trained_turn[1]).alias("usable"),
    )
