import zlib

import numpy as np

from ratecraft.llm import quality_ranker, queries
from ratecraft.llm.quality_ranker import StrengthDistribution
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, make_df


def is_held_out(doc_id):
    return zlib.crc32(b"%d" % doc_id) % 5 == 0


def test_predicts_held_out_labels_without_leakage(spark, data_dir, tmp_path):
    quality_labels = {
        row["doc_id"]: row["quality"] for row in read_rows(data_dir, "labels")
    }
    rows = queries.quality_scores(spark, data_dir).collect()
    assert all(row.held_out == is_held_out(row.doc_id) for row in rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    held_out_rows = [
        row for row in rows if row.held_out and row.doc_id in quality_labels
    ]
    assert (
        np.mean([row.predicted == quality_labels[row.doc_id] for row in held_out_rows])
        >= 0.9
    )

    docs = [tuple(row.values()) for row in read_rows(data_dir, "documents")]
    flipped_labels = [
        (doc_id, label ^ is_held_out(doc_id), 0)
        for doc_id, label in quality_labels.items()
    ]
    folder = write_corpus(tmp_path, {"documents": docs, "labels": flipped_labels})
    assert_same_rows(queries.quality_scores(spark, folder), rows)


def test_pairwise_ranker_orders_unseen_texts_by_noise_level(spark):
    def generate_noisy_text(seed, noise_level):
        # Synthetic text, deliberately corrupted with more symbols at each noise level.
        return generate_text(seed, 200).replace(" ", "$$ ", 60 * noise_level)

    docs = make_documents_df(
        spark, [generate_noisy_text(doc_id, doc_id % 4) for doc_id in range(80)]
    )
    pairs = [(a, b) for a in range(40) for b in range(40) if a % 4 + 1 == b % 4]
    pairs = make_df(
        spark, [*pairs, (None, 1), (1, 999), (2, 2)], "winner_id long, loser_id long"
    )
    weights = quality_ranker.fit_ranker(docs.union(docs), pairs, max_pairs=200)
    rows = quality_ranker.with_strength(docs.filter("doc_id >= 40"), weights).collect()
    noise_levels = [
        row.doc_id % 4 for row in sorted(rows, key=lambda row: -row.strength)
    ]
    assert noise_levels == sorted(noise_levels)


def test_thresholds_use_quantiles_of_all_rows(spark):
    strengths = [-3.0] * 10 + [-2.5] * 10 + [n / 10 for n in range(80)]
    ranked = make_df(spark, enumerate(strengths), "doc_id long, strength double")
    labels = make_df(
        spark, [(0, 0), (0, 0), (30, 1), (90, 1), (5, None)], "doc_id long, quality int"
    )
    assert StrengthDistribution.of(ranked, labels).best_quantile() == 0.2
    distribution = StrengthDistribution.of(ranked)
    for quantile, expected_count in [(0, 100), (0.12, 90), (0.5, 50), (1, 0)]:
        classified = quality_ranker.classify(ranked, distribution.threshold(quantile))
        assert classified.filter("predicted = 1").count() == expected_count


def test_computes_strength_for_edge_case_and_long_texts(spark):
    clean_text = generate_text(1, 50_000)
    docs = with_conflicting_columns(
        make_documents_df(spark, [*EDGE_CASE_TEXTS, clean_text, f"{clean_text} ###"]),
        "strength",
    )
    rows = quality_ranker.with_strength(
        docs, np.ones(quality_ranker.NUM_FEATURES)
    ).collect()
    assert all((row.strength > 0) == bool((row.text or "").split()) for row in rows)
    assert rows[-1].strength > rows[-2].strength


def test_all_documents_pass_without_labels(spark, tmp_path):
    docs = [
        (doc_id, text, None, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows = queries.quality_scores(
        spark, write_corpus(tmp_path, {"documents": docs})
    ).collect()
    assert [row.predicted for row in rows] == [1] * len(docs)
    assert queries.quality_scores(spark, write_corpus(tmp_path, {})).collect() == []
