"""Resample a corpus to target token shares by source, language, topic or any other columns.

Documents with the same values in those columns form a *cell*. Iterative proportional fitting, or
raking, scales the cell weights to each column's targets in turn until all targets are met. A
cell's weight is then the sampling rate of its documents.

Only DataFrame operations are used. The corpus is scanned twice, and raking runs on the table of
cell totals, so skewed cell sizes do not matter. If the cells fit in one task, they are raked
there. Otherwise marginals use a salted aggregation, so one value can safely cover most cells.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from contextvars import copy_context
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_repeat,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    lower,
    map_from_arrays,
    pmod,
    regexp_count,
    struct,
    try_divide,
    when,
    xxhash64,
)

from ratecraft.llm.frames import (
    WORD_PATTERN,
    hash_uniform,
    unique_column_name,
    with_group_totals,
)
from ratecraft.session import shuffle_partitions
from ratecraft.sources.scratch import (
    materialize,
    materialize_and_measure,
    release,
    short_lived_intermediates,
)

CELLS_PER_TASK = 250_000
MAX_BROADCAST_CELLS = 250_000
SWEEPS_PER_JOB = 3
# Without a cap, the weight of a cell with too few tokens for its target would grow unbounded.
MAX_WEIGHT = 1e12

# Keywords used to infer a topic for corpora without topic labels.
TOPIC_KEYWORDS = {
    "legal": ("license", "copyright", "rights reserved"),
    "technical": ("http", "password", "token", "function"),
    "contact": ("@", "phone", "address"),
}

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TemperedTarget:
    """Targets proportional to each value's ``tokens**exponent``: 1 keeps the mix, 0 is uniform."""

    exponent: float


Target = TemperedTarget | Mapping[str | None, float]
# Adds a named column to cells: the sum of an expression over cells that match in the N-th column.
MarginalFn = Callable[[DataFrame, str, Column, int], DataFrame]


def with_topic(
    docs: DataFrame, keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS
) -> DataFrame:
    """Add or replace ``topic`` with the one that has the most keywords in the lowercased ``text``.
    Ties go to the first topic; a text that is null or matches no keyword gets ``general``.
    """
    lower_col = unique_column_name(docs, "lowered")
    hit_counts = [
        sum((col(lower_col).contains(word).cast("int") for word in words), lit(0))
        for words in ((), *keywords.values())
    ]
    candidates = (
        struct(
            count.alias("hits"),
            lit(-index).alias("precedence"),
            lit(name).alias("name"),
        )
        for index, (name, count) in enumerate(zip(("general", *keywords), hit_counts))
    )
    docs = docs.withColumn(lower_col, lower(coalesce("text", lit(""))))
    return docs.withColumn("topic", array_max(array(*candidates))["name"]).drop(
        lower_col
    )


def word_count(text: Column | str = "text") -> Column:
    """Count the words in a text, as a proxy when token counts are unavailable."""
    return regexp_count(coalesce(text, lit("")), lit(WORD_PATTERN)).cast("long")


@dataclass(frozen=True)
class Mixture:
    """Materialized sampling rates: ``cells`` rows of ``cell``, ``docs``, ``tokens`` and ``rate``.

    A cell is an array of the values of ``columns``, cast to strings. Null is a regular value.
    """

    columns: tuple[str, ...]
    rates: DataFrame
    cells: int

    @classmethod
    def rake(
        cls,
        docs: DataFrame,
        targets: Mapping[str, Target],
        tokens: Column | str,
        budget: float = 0.5,
        max_copies: float = 1.0,
        tolerance: float = 1e-3,
        max_sweeps: int = 90,
    ) -> "Mixture":
        """Fit rates that sample ``budget`` times the corpus's tokens, in the target shares.

        Explicit targets are relative weights; a value without one is not sampled. A document counts
        as at least one token. Rates are capped at ``max_copies``: a value with too few tokens is
        sampled at the cap, and the others fill the remaining budget. Raking stops when a sweep's
        relative rate changes are all within ``tolerance``, or with a warning after ``max_sweeps``.
        """
        totals = docs.groupBy(_cell_key(targets).alias("cell")).agg(
            F.count("*").alias("docs"), F.sum(greatest(tokens, lit(1))).alias("tokens")
        )
        state, counts = materialize_and_measure(
            totals, cells=F.count("*"), tokens=F.sum("tokens")
        )
        num_partitions = counts["cells"] // CELLS_PER_TASK + 1
        marginal_fn = (
            _with_local_marginal if num_partitions == 1 else _with_salted_marginal
        )
        token_budget = budget * (counts["tokens"] or 0)
        cells = _with_token_targets(
            state.coalesce(num_partitions),
            targets,
            token_budget,
            max_copies,
            marginal_fn,
        )
        cells = cells.withColumn("weight", lit(float(budget)))

        rate = least("weight", lit(float(max_copies)))
        change = try_divide(F.abs(rate - col("earlier")), greatest(rate, "earlier"))
        outer_context = copy_context()
        for _ in range(0, max_sweeps, SWEEPS_PER_JOB):
            previous_state = state
            with short_lived_intermediates(docs.sparkSession):
                for _ in range(SWEEPS_PER_JOB):
                    cells = _run_raking_sweep(cells, len(targets), rate, marginal_fn)
                state, metrics = outer_context.run(
                    materialize_and_measure, cells, most=F.max(change)
                )
            release(previous_state)
            cells = state.coalesce(num_partitions)
            if (metrics["most"] or 0) <= tolerance:
                break
        else:
            logger.warning(
                "The targets conflict: rates still move by %.2g", metrics["most"]
            )
        rates = state.select("cell", "docs", "tokens", rate.alias("rate"))
        return cls(tuple(targets), rates, counts["cells"])

    def sample(
        self, docs: DataFrame, seed: int = 0, rate_column: str | None = None
    ) -> DataFrame:
        """Return the sampled rows, unchanged except for their rate in ``rate_column``, if given.

        A rate of 2.3 gives two copies of a row and a third with probability 0.3. The random draw
        depends only on the seed and ``doc_id``, so duplicate rows share a draw, as do rows with a
        null id. Rows in cells not seen during raking are dropped.
        """
        cell, salt, rate, copy = (
            unique_column_name(docs, x) for x in ("cell", "salt", "rate", "copy")
        )
        keyed = docs.withColumn(cell, _cell_key(self.columns))
        rates = self.rates.select(col("cell").alias(cell), col("rate").alias(rate))
        if self.cells <= MAX_BROADCAST_CELLS:
            joined = keyed.join(broadcast(rates), cell)
        else:
            num_salts = lit(shuffle_partitions(docs.sparkSession))
            keyed = keyed.withColumn(salt, pmod(xxhash64("doc_id"), num_salts))
            joined = keyed.join(
                keyed.select(cell, salt).distinct().join(rates, cell), [cell, salt]
            )
        num_copies = ceil(col(rate) - hash_uniform(lit(seed), "doc_id")).cast("int")
        sampled = joined.withColumn(copy, explode(array_repeat(lit(0), num_copies)))
        if rate_column is not None:
            sampled = sampled.withColumn(rate_column, col(rate))
        return sampled.drop(*{cell, salt, rate, copy} - {rate_column})


def _cell_key(columns: Sequence[str] | Mapping[str, Target]) -> Column:
    return array(*(col(name).cast("string") for name in columns))


def _with_local_marginal(
    cells: DataFrame, name: str, value: Column, number: int
) -> DataFrame:
    return cells.withColumn(
        name, F.sum(value).over(Window.partitionBy(col("cell")[number]))
    )


def _with_salted_marginal(
    cells: DataFrame, name: str, value: Column, number: int
) -> DataFrame:
    # Wrap the join key in an array to make the join null-safe.
    keyed = materialize(cells.withColumn("margin", F.slice("cell", number + 1, 1)))
    return with_group_totals(keyed, "margin", "cell", **{name: (F.sum, value)}).drop(
        "margin"
    )


def _target_weight(target: Target, value: Column, available_tokens: Column) -> Column:
    if isinstance(target, TemperedTarget):
        return F.pow(available_tokens, target.exponent)
    if min(target.values(), default=-1) < 0:
        raise ValueError("a column needs target weights, and none may be negative")
    lookup = {
        str(key): float(weight) for key, weight in target.items() if key is not None
    }
    weights = map_from_arrays(
        lit(list(lookup)).cast("array<string>"),
        lit(list(lookup.values())).cast("array<double>"),
    )
    null_weight = when(value.isNull(), float(target.get(None, 0)))
    return coalesce(null_weight, weights[value], lit(0.0))


def _with_token_targets(
    cells: DataFrame,
    targets: Mapping[str, Target],
    budget: float,
    max_copies: float,
    marginal_fn: MarginalFn,
) -> DataFrame:
    """Add ``goal_N``, the target token count for the cell's value in the N-th column.

    Each column's targets are scaled up to fill the budget, with rates capped at ``max_copies``.
    """
    marginals = []
    for index in range(len(targets)):
        cells = marginal_fn(cells, f"supply_{index}", col("tokens"), index)
        marginals.append(col(f"supply_{index}"))
    base_rates = {
        f"goal_{index}": _target_weight(target, col("cell")[index], marginal) / marginal
        for index, (target, marginal) in enumerate(zip(targets.values(), marginals))
    }
    cells = cells.withColumns(base_rates)
    scales, previous_capped = dict.fromkeys(base_rates, 0.0), None
    while True:
        aggs = []
        for name, scale in scales.items():
            is_capped = col(name) * scale >= max_copies
            capped = F.sum(when(is_capped, col("tokens")).otherwise(0))
            uncapped_weight = F.sum(when(~is_capped, col("tokens") * col(name)))
            new_scale = greatest(
                try_divide(budget - capped * max_copies, uncapped_weight), lit(scale)
            )
            aggs.append(struct(capped, new_scale))
        current_capped, new_scales = zip(*cells.agg(*aggs).first())
        if current_capped == previous_capped:
            break
        scales, previous_capped = dict(zip(base_rates, new_scales)), current_capped
    return cells.withColumns(
        {
            name: least(col(name) * scale, lit(max_copies)) * marginal
            for (name, scale), marginal in zip(scales.items(), marginals)
        }
    )


def _run_raking_sweep(
    cells: DataFrame, num_columns: int, rate: Column, marginal_fn: MarginalFn
) -> DataFrame:
    """Save each rate as ``earlier``, then scale the weights to each column's targets in turn."""
    cells = cells.withColumn("earlier", rate)
    for index in range(num_columns):
        cells = marginal_fn(cells, "drawn", col("tokens") * rate, index)
        factor = coalesce(try_divide(f"goal_{index}", "drawn"), lit(0.0))
        weight = least(col("weight") * factor, lit(MAX_WEIGHT))
        cells = cells.withColumn("weight", weight).drop("drawn")
    return cells
