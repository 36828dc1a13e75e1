import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from ratecraft.llm import jaccard_join, queries
from ratecraft.llm.components import connected_components
from ratecraft.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    run_sql,
    with_conflicting_columns,
    split_words,
)
from tests.support import NO_BROADCAST, assert_same_rows, make_df


def brute_force_jaccard_join(texts, width, percent):
    """Return each text's shingle count and component, and the similar pairs of distinct shingle sets."""
    shingle_sets = []
    for text in texts:
        words = [word.encode().lower() for word in split_words(text)]
        starts = range(max(len(words) - width + 1, 1)) if words else []
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    component_ids, pairs = list(range(len(shingle_sets))), []
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= percent * len(left | right):
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = [low if label == high else label for label in component_ids]
            if shingle_sets.index(left) == a and shingle_sets.index(right) == b:
                pairs.append((a, b, len(left & right) / len(left | right)))
    return [
        (n, len(shingle_sets[n]), label) for n, label in enumerate(component_ids)
    ], pairs


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = rng.choices(
            "xyz", k=rng.randint(0, 1)
        )
    return " ".join(words)


def generate_text_variants():
    rng = random.Random(4)
    numbers = [str(number) for number in range(200)]
    large_cluster = [
        apply_random_edits(rng, generate_text(0, 90), rng.randint(0, 3))
        for _ in range(120)
    ]
    small_clusters = [
        apply_random_edits(rng, generate_text(n % 20 + 1, 20 + 4 * (n % 20)), n % 3)
        for n in range(80)
    ]
    chain = [" ".join(numbers[start : start + 60]) for start in range(0, 140, 5)]
    supersets = [f"{generate_text(0, 90)} {generate_text(n, n)}" for n in range(15, 45)]
    at_threshold = [" ".join("abcdefghijklmn"[:length]) for length in (14, 12, 9, 8, 4)]
    short_texts = [
        "A  b",
        "a\nB",
        "a b c",
        "É",
        "é",
        "a" * 30 + "b",
        "a" * 30 + "c",
        "ab",
        "a b " * 9,
    ]
    texts = (
        large_cluster
        + small_clusters
        + chain
        + supersets
        + at_threshold
        + short_texts
        + EDGE_CASE_TEXTS * 2
    )
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize("width, percent, chunk_sets", [(5, 80, 16), (2, 65, 1024)])
def test_join_matches_brute_force(
    spark, monkeypatch, configure, width, percent, chunk_sets
):
    configure(NO_BROADCAST)
    monkeypatch.setattr(jaccard_join, "CHUNK_SETS", chunk_sets)
    texts = generate_text_variants()
    docs = with_conflicting_columns(
        make_documents_df(spark, texts), "batch", "component_id"
    )
    join = JaccardJoin.of(docs, width, percent)
    expected_components, expected_pairs = brute_force_jaccard_join(
        texts, width, percent
    )
    assert join.has_crowds == (chunk_sets == 16)
    assert_same_rows(join.components(), expected_components)
    assert_same_rows(join.pairs(), expected_pairs)


def test_query_matches_sql(spark, data_dir):
    expected = run_sql(queries.NEAR_DUPLICATE_COMPONENTS_SQL, data_dir)
    assert_same_rows(queries.near_duplicate_components(spark, data_dir), expected)


def test_comparison_count_is_linear_for_large_near_duplicate_cluster(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "CHUNK_SETS", 128)
    original_compare = JaccardJoin._compare
    comparison_counts = []

    def compare_spy(join, tiles, *args):
        comparison_counts.append(tiles.agg(F.sum(size("partners"))).first()[0])
        return original_compare(join, tiles, *args)

    monkeypatch.setattr(JaccardJoin, "_compare", compare_spy)
    docs = make_documents_df(
        spark, [f"{generate_text(0, 60)} {number}" for number in range(4000)]
    )
    assert JaccardJoin.of(docs).components().filter("component_id = 0").count() == 4000
    assert sum(comparison_counts) < 2 * 4000


def test_deduplication_keeps_one_unchanged_row_per_component(spark):
    long_text = generate_text(1, 80_000)
    rows = [
        (5, long_text),
        (2, f"{long_text} more"),
        (2, f"{long_text} more"),
        (7, long_text[: len(long_text) // 2]),
    ]
    rows += [(8, None), (9, None), (None, "no id"), (-1, "a"), (2**62, "A")]
    docs = with_conflicting_columns(
        make_df(spark, rows, "doc_id bigint, text string"), "place", "component_id"
    )
    deduplicated = drop_near_duplicates(docs.select(docs.columns[::-1]))
    assert deduplicated.columns == docs.columns[::-1]
    assert_same_rows(
        deduplicated.select("doc_id", "place"), [(n, "mine") for n in (-1, 2, 7, 8, 9)]
    )


def test_empty_table(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 400)),
        (7, 7),
        (500, 500),
    ]
    expected = [(n, 0) for n in range(1, 40)] + [
        (n, 100) for n in [*range(101, 400), 999]
    ]
    assert_same_rows(
        connected_components(make_df(spark, edges, "node long, other long")), expected
    )
