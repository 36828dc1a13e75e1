"""Filter documents on text statistics using two fixed base rules and a learned decision list.

Statistics and rules are row-level Spark expressions, so applying them takes a single scan with no
shuffle or Python UDF. Words are runs of characters other than ASCII whitespace.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from ratecraft.llm.decision_list import DecisionList, Example
from ratecraft.llm.frames import (
    SAMPLE_ORDER,
    WORD_PATTERN,
    bounded_sample,
    unique_column_name,
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
WINDOW_WORDS = 3
SYMBOL_PATTERN = r"[#*$%&|<>]"


def with_text_counts(docs: DataFrame) -> DataFrame:
    """Add or replace the following counts over the full ``text``. All are 0 for null or empty text.

    - ``n_words`` and ``word_chars``: words and their total length in code points;
    - ``n_symbols``: characters in ``#*$%&|<>``;
    - ``n_capitals`` and ``n_digits``: ASCII uppercase letters and digits;
    - ``n_lines`` and ``n_dup_lines``: non-blank lines and those that duplicate an earlier line;
    - ``n_repeat_words``: words in any trigram that occurs more than once.
    """
    text = coalesce("text", lit(""))
    temp_columns = [
        unique_column_name(docs, name)
        for name in ("words", "lines", "marks", "windows", "starts")
    ]
    words, lines, matched_chars, ngrams, repeat_starts = map(col, temp_columns)
    temp_exprs = [
        regexp_extract_all(text, lit(WORD_PATTERN), 0),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        array_join(
            regexp_extract_all(text, lit(f"[A-Z0-9{SYMBOL_PATTERN[1:-1]}]+"), 0), ""
        ),
        _sorted_windows(words),
        _repeated_window_starts(ngrams),
    ]
    for name, expr in zip(temp_columns, temp_exprs):
        docs = docs.withColumn(name, expr)

    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(matched_chars, lit(SYMBOL_PATTERN)),
        "n_capitals": regexp_count(matched_chars, lit("[A-Z]")),
        "n_digits": regexp_count(matched_chars, lit("[0-9]")),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_covered_words(repeat_starts),
    }
    counts_struct = struct(
        *(count.cast("long").alias(name) for name, count in counts.items())
    )
    # The generator blocks predicate pushdown. Otherwise, a filter on the counts would inline each
    # intermediate expression at every reference, even inside higher-order functions over the words.
    counts_column = unique_column_name(docs, "counts")
    docs = docs.withColumn(counts_column, explode(array(counts_struct)))
    return docs.withColumns({name: col(counts_column)[name] for name in counts}).drop(
        counts_column, *temp_columns
    )


def rule_statistics() -> dict[str, Column]:
    """Return the features available to learned rules, as expressions over the count columns."""

    def ratio(numerator: str, denominator: str) -> Column:
        return col(numerator) / greatest(denominator, lit(1))

    return {
        "n_words": col("n_words").cast("double"),
        "mean_word_length": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
        "dup_line_share": ratio("n_dup_lines", "n_lines"),
        "repeat_word_share": ratio("n_repeat_words", "n_words"),
    }


def learn_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 5000
) -> DecisionList:
    """Learn rules that separate ``quality`` 0 from 1, using at most ``max_examples`` labels.

    Other label values, labels without a document and documents that fail a base rule are ignored.
    With no low-quality examples, the decision list is empty and only the base rules apply.
    """
    labels = labels.select("doc_id", "quality").filter(col("quality").isin(0, 1))
    sample_df = bounded_sample(labels, ["doc_id"], max_examples).distinct()
    counts_df = with_text_counts(
        docs.select("doc_id", "text").join(broadcast(sample_df), "doc_id")
    )
    statistics = struct(
        *(value.alias(name) for name, value in rule_statistics().items())
    )
    rows = counts_df.filter(~_fails_base_rules()).select(
        SAMPLE_ORDER, "quality", statistics.alias("values")
    )
    rows = rows.orderBy(rows.columns).limit(max_examples).collect()
    return DecisionList.learn(
        [Example(row["values"].asDict(), row.quality == 0) for row in rows]
    )


def apply_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add or replace the text counts and rule results on every row.

    ``base_failed``: under 50 words, or over half of them repeated. ``rule``: the first learned
    rule that rejects the row, or null. ``kept``: the row passes all base and learned rules.
    """
    result_columns = {
        "base_failed": _fails_base_rules(),
        "rule": rules.reason(rule_statistics()),
    }
    evaluated_df = with_text_counts(docs).withColumns(result_columns)
    return evaluated_df.withColumn("kept", ~col("base_failed") & col("rule").isNull())


def filter_by_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows that pass all rules, unchanged."""
    evaluated_df = apply_rules(docs.select(struct("*").alias("row"), "text"), rules)
    return evaluated_df.filter("kept").select("row.*")


def _fails_base_rules() -> Column:
    num_words = col("n_words")
    return (num_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * num_words
    )


def _sorted_windows(words: Column) -> Column:
    """Return each n-gram's 64-bit hash and start index, sorted so that duplicates are adjacent."""

    def hash_ngram(first_word: Column, start: Column) -> Column:
        next_words = (get(words, start + offset) for offset in range(1, WINDOW_WORDS))
        return struct(
            xxhash64(first_word, *next_words).alias("hash"), start.alias("start")
        )

    first_words = F.slice(words, 1, greatest(size(words) - (WINDOW_WORDS - 1), lit(0)))
    return sort_array(transform(first_words, hash_ngram))


def _repeated_window_starts(ngrams: Column) -> Column:
    def is_duplicate(ngram: Column, index: Column) -> Column:
        prev_hash, next_hash = (
            get(ngrams, index + offset)["hash"] for offset in (-1, 1)
        )
        return (ngram["hash"] == prev_hash) | (ngram["hash"] == next_hash)

    return sort_array(
        transform(F.filter(ngrams, is_duplicate), lambda ngram: ngram["start"])
    )


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the n-grams at the sorted ``starts``, counting overlaps once."""
    gaps = transform(starts, lambda start, index: get(starts, index + 1) - start)
    return aggregate(gaps, lit(0), lambda acc, gap: acc + least(gap, lit(WINDOW_WORDS)))
