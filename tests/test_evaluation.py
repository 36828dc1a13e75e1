"""Tests for validation, sampling and tuning against full refits and exhaustive searches."""

import math
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import col

from ratecraft.functions.methods import UNSMOOTHED_METHODS
from ratecraft.operators.baseline import BaselineModel
from ratecraft.operators.screening import RATING_COLUMNS
from ratecraft.operators.tuning import fit_blend, tune_smoothing
from ratecraft.operators.validation import assign_train_test_split, leave_one_out
from ratecraft.plans.inputs import held_out, load_training_ratings
from tests.brute_force import ReferenceModel, group_by_key
from tests.support import (
    TINY_TEST,
    TINY_TRAIN,
    assert_same_rows,
    make_df,
    random_ratings,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def sets(spark, data_dir):
    sample_train = collect_sorted_rows(
        load_training_ratings(spark, data_dir).select(RATING_COLUMNS)
    )
    return {
        "tiny": (TINY_TRAIN, TINY_TEST),
        "random": (random_ratings(1, 900, 400, 60), random_ratings(2, 60, 450, 70)),
        "sample": (sample_train, collect_sorted_rows(held_out(spark, data_dir))),
    }


def test_leave_one_out_matches_refit_per_pair(spark):
    ratings = random_ratings(3, 80, 15, 25) + [(90, 1, 2.0), (90, 1, 4.0), (1, 90, 5.0)]
    errors = []
    for user, item, rating in ratings:
        reference = ReferenceModel([row for row in ratings if row[:2] != (user, item)])
        if user in reference.user_means:
            errors += [
                (m, abs(reference.predict(m, user, item) - rating))
                for m in UNSMOOTHED_METHODS
            ]
    expected = [
        (method, len(values), fmean(values))
        for method, values in group_by_key(errors).items()
    ]
    assert_same_rows(leave_one_out(make_df(spark, ratings)), expected)


def test_split_is_unbiased_keeps_pairs_together_and_ignores_partitioning(spark):
    ratings = random_ratings(4, 6000, 3000, 3000)
    split = collect_sorted_rows(assign_train_test_split(make_df(spark, ratings)))
    assert (
        collect_sorted_rows(
            assign_train_test_split(make_df(spark, ratings[::-1]).repartition(5))
        )
        == split
    )
    assert (
        collect_sorted_rows(assign_train_test_split(make_df(spark, ratings), seed=6))
        != split
    )

    labels_by_pair = group_by_key(
        ((user, item), label) for user, item, _, label in split
    )
    assert all(len(set(labels)) == 1 for labels in labels_by_pair.values())
    for pairs in (
        labels_by_pair,
        [p for p in labels_by_pair if p[0] == 0],
        [p for p in labels_by_pair if p[1] == 0],
    ):
        test_fraction = fmean(labels_by_pair[pair][0] == "test" for pair in pairs)
        assert abs(test_fraction - 0.2) < 2.5 / math.sqrt(len(pairs))


@pytest.mark.parametrize("name", ["tiny", "random", "sample"])
def test_tuning_reaches_grid_search_minimum_mae(spark, sets, name):
    train, test = sets[name]
    reference = ReferenceModel(train)
    scored = [
        (
            rating,
            reference.user_means[user],
            sum(values := reference.deviations.get(item, [])),
            len(values),
        )
        for user, item, rating in test
        if user in reference.user_means
    ]
    ratings, means, sums, counts = np.array(scored).T

    def compute_mae(smoothing):
        deviations = (sums + smoothing) / (
            np.maximum(counts, 1) + smoothing * len(reference.user_means)
        )
        predicted = means + deviations * np.where(deviations > 0, 5 - means, means - 1)
        return np.abs(
            np.where(counts > 0, predicted, reference.global_mean) - ratings
        ).mean()

    tuned = tune_smoothing(
        BaselineModel.fit(make_df(spark, train)), make_df(spark, test)
    ).first()
    assert 0 <= tuned.smoothing <= 0.1
    assert tuned[1:] == pytest.approx(
        [compute_mae(tuned.smoothing), compute_mae(0.0013), compute_mae(0)]
    )
    assert (
        tuned.best_mae
        <= min(map(compute_mae, np.linspace(0, 1, 5000) ** 3 / 10)) + 1e-5
    )


@pytest.mark.parametrize("name", ["tiny", "random", "sample"])
def test_blend_matches_ridge_regression_solution(spark, sets, name):
    train, test = sets[name]
    reference = ReferenceModel(train)

    def build_features_and_labels(parity):
        rows = [
            [
                1,
                *(
                    reference.predict(m, user, item)
                    for m in ("user", "item", "baseline")
                ),
                rating,
            ]
            for user, item, rating in test
            if user in reference.user_means and user % 2 == parity
        ]
        return np.array(rows)[:, :-1], np.array(rows)[:, -1]

    (x, y), (x_val, y_val) = build_features_and_labels(0), build_features_and_labels(1)
    coefficients = np.linalg.solve(x.T @ x + np.diag([0, 1, 1, 1]), x.T @ y)
    maes = [
        np.abs(predicted - y_val).mean()
        for predicted in (x_val @ coefficients, x_val[:, 3])
    ]

    model = BaselineModel.fit(make_df(spark, train))
    blended = fit_blend(model, make_df(spark, test), col("user_id") % 2 == 0)
    assert_same_rows(blended, [(len(y), len(y_val), *coefficients, *maes)])
