import random
import re
from collections import Counter

from ratecraft.llm import quality_rules, queries
from ratecraft.llm.decision_list import Condition, DecisionList, Example
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, make_df, get_physical_plan

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def brute_force_quality_metrics(text):
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, t in enumerate(trigrams)
            if trigram_counts[t] > 1
            for offset in range(3)
        }
    )
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def rejects(rules, example):
    return any(
        all(condition.test(example.statistics) for condition in rule)
        for rule in rules.rules
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(3)
    numbers = " ".join(map(str, range(15)))
    random_texts = [
        "".join(rng.choices("aab#é  \n\r", k=rng.randrange(300))) for _ in range(150)
    ]
    half_repeated = f"{numbers} {' '.join(map(str, range(100, 130)))} {numbers}"
    boundary_cases = [
        "a a a",
        "a a a a",
        "x\nx\nx \n\n\n",
        half_repeated,
        generate_text(1, 49),
        generate_text(1, 50),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *boundary_cases,
        generate_text(2, 60_000) * 2,
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts), "words", "Lines", "counts", "n_words", "kept"
    )
    result = quality_rules.apply_rules(docs, DecisionList())
    expected = [
        (n, "mine", "mine", *brute_force_quality_metrics(text))
        for n, text in enumerate(texts)
    ]
    assert_same_rows(
        result.select("doc_id", "words", "Lines", *METRIC_COLUMNS), expected
    )


def test_learns_conjunctions_despite_label_noise():
    rng = random.Random(5)

    def generate_example(noise_rate: float) -> Example:
        features = {name: rng.random() for name in "abcd"}
        is_bad = (features["a"] > 0.7 and features["b"] <= 0.4) or features["c"] > 0.9
        return Example(features, is_bad != (rng.random() < noise_rate))

    rules = DecisionList.learn([generate_example(noise_rate=0.03) for _ in range(2000)])
    held_out = [generate_example(noise_rate=0) for _ in range(2000)]
    assert sum(rejects(rules, example) == example.bad for example in held_out) >= 1970
    assert len(rules.rules) <= 4


def test_learns_no_rules_from_conflicting_or_missing_examples():
    conflicting_examples = [
        Example({"a": 1.0}, is_bad) for is_bad in [True, False] * 10
    ]
    assert (
        DecisionList.learn(conflicting_examples)
        == DecisionList.learn([])
        == DecisionList()
    )


def test_query_matches_labels(spark, data_dir):
    quality_labels = {
        row["doc_id"]: row["quality"] for row in read_rows(data_dir, "labels")
    }
    rows = queries.rule_verdicts(spark, data_dir).collect()
    expected = [
        (x["doc_id"], *brute_force_quality_metrics(x["text"]))
        for x in read_rows(data_dir, "documents")
    ]
    assert_same_rows([row[:7] for row in rows], expected)
    assert not any(row.kept for row in rows if row.base_failed)
    eval_rows = [
        row for row in rows if row.doc_id in quality_labels and not row.base_failed
    ]
    assert any(row.rule for row in eval_rows)
    assert sum(
        row.kept == quality_labels[row.doc_id] for row in eval_rows
    ) >= 0.97 * len(eval_rows)


def test_filter_is_one_native_pass_that_splits_each_text_once(spark):
    rules = DecisionList(((Condition("symbols_per_word", True, 0.5),),))
    texts = [generate_text(1, 50_000), generate_text(2, 80).replace(" ", "## "), None]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts), "kept", "row"
    ).coalesce(1)
    filtered = quality_rules.filter_by_rules(docs, rules)
    assert [(row.doc_id, row.kept) for row in filtered.collect()] == [(0, "mine")]
    plan = get_physical_plan(filtered)
    assert plan.count("xxhash64") == 1 and not re.search("Python|Arrow|Exchange", plan)


def test_learns_no_rules_from_invalid_or_unmatched_labels(spark):
    rows = [(0, None), (None, 0), (1, 0), (1, 0), (99, 0)]
    labels = make_df(spark, rows, "doc_id long, quality int")
    for docs in (
        make_documents_df(spark, EDGE_CASE_TEXTS),
        make_documents_df(spark, []),
    ):
        assert quality_rules.learn_rules(docs, labels) == DecisionList()
