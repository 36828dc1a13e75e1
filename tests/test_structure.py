"""Tests for k-core, greedy max coverage and taste groups against Python reference implementations."""

import json
from collections import Counter
from statistics import fmean

import pytest

from ratecraft.jobs import curating
from ratecraft.operators.screening import RATING_COLUMNS
from ratecraft.plans.inputs import load_training_ratings
from ratecraft.sources.stores import read_published
from ratecraft.sources.tables import SCHEMAS
from tests.brute_force import group_by_key
from tests.support import assert_same_rows, collect_sorted_rows


def test_taste_groups_match_reported_modularity(spark, data_dir, tmp_path):
    ratings_df = load_training_ratings(spark, data_dir).select(RATING_COLUMNS)
    members = collect_sorted_rows(
        curating.publish_taste_groups(ratings_df, str(tmp_path))
    )
    ratings = collect_sorted_rows(ratings_df)
    labels = {(entity, key): label for entity, key, label, _, _ in members}
    edges = {(("user", user), ("item", item)) for user, item, _ in ratings}
    intra_group_flags = group_by_key(
        (node, labels[edge[0]] == labels[edge[1]]) for edge in edges for node in edge
    )
    assert_same_rows(
        members,
        [
            (*node, labels[node], len(flags), sum(flags))
            for node, flags in intra_group_flags.items()
        ],
    )

    user_degree_sums, item_degree_sums = (
        Counter(labels[edge[side]] for edge in edges) for side in (0, 1)
    )
    expected_fraction = (
        sum(
            user_degree_sums[label] * item_degree_sums[label]
            for label in user_degree_sums
        )
        / len(edges) ** 2
    )
    modularity = (
        fmean(labels[user] == labels[item] for user, item in edges) - expected_fraction
    )
    assert modularity >= 0.25
    assert json.loads((tmp_path / "report.json").read_text())[
        "quality"
    ] == pytest.approx(modularity)

    sizes = Counter((entity, label) for (entity, _), label in labels.items())
    ratings_by_group_pair = group_by_key(
        ((labels["user", u], labels["item", i]), rating) for u, i, rating in ratings
    )
    means = {
        a: fmean(values) for (a, b), values in ratings_by_group_pair.items() if a == b
    }
    expected = [
        (g, sizes["user", g], sizes["item", g], means.get(g))
        for g in set(labels.values())
    ]
    assert_same_rows(read_published(spark, f"{tmp_path}/groups"), expected)
