"""Test statistics, predictors and data quality checks on a dataset small enough to verify by hand."""

import pytest

from ratecraft.errors import DataQualityError
from ratecraft.functions.scale import DEFAULT_SMOOTHING
from ratecraft.operators import checks, predictors
from ratecraft.operators.baseline import BaselineModel, normalized_ratings
from ratecraft.operators.statistics import rating_spread
from tests.support import (
    TINY_TEST,
    TINY_TRAIN,
    assert_same_rows,
    make_df,
    random_ratings,
    collect_sorted_rows,
)

COLD_USER_ROWS = [(9, 10, 4.0), (9, 99, 4.0)]


@pytest.fixture(scope="module")
def train(spark):
    return make_df(spark, TINY_TRAIN)


@pytest.fixture(scope="module")
def held_out(spark):
    return make_df(spark, TINY_TEST + COLD_USER_ROWS)


@pytest.fixture(scope="module")
def model(train):
    return BaselineModel.fit(train)


def with_predictions(predictions):
    return [
        (*row, value) for row, value in zip(TINY_TEST + COLD_USER_ROWS, predictions)
    ]


def test_spread_of_user_and_item_means(train):
    assert_same_rows(
        rating_spread(train),
        [
            ("user", 4, 3.2, 2.0, 4.0, 3.125, False, False, 0.5),
            ("item", 4, 3.2, 1.5, 5.0, 3.125, False, False, 0.25),
        ],
    )


def test_all_means_can_be_close_while_individual_ratings_are_not(train):
    flags = rating_spread(train, threshold=2.0).select(
        "all_means_close", "all_ratings_close"
    )
    assert collect_sorted_rows(flags) == [(True, False)] * 2


def test_item_deviations(model):
    deviations = model.item_features().select("item_id", "item_deviation")
    assert_same_rows(deviations, [(10, 1.0), (20, 1 / 4), (30, -1 / 2), (40, -7 / 15)])


def test_equal_ratings_have_zero_deviation_despite_floating_point_error(spark):
    normalized = normalized_ratings(
        make_df(spark, [(1, item, 3.3) for item in range(3)])
    )
    assert (
        collect_sorted_rows(normalized.select("user_mean", "scale", "deviation"))
        == [(3.3, 1.0, 0.0)] * 3
    )


def test_global_and_item_mean_predictors_score_cold_users(train, held_out):
    assert_same_rows(
        predictors.predict_global_mean(train, held_out), with_predictions([3.2] * 7)
    )
    expected = with_predictions([2.5, 1.5, 5.0, 1.5, 3.2, 5.0, 3.2])
    assert_same_rows(predictors.predict_item_mean(train, held_out), expected)


def test_user_mean(train, held_out):
    scored = predictors.predict_user_mean(train, held_out)
    assert_same_rows(scored.rows, with_predictions([3.0, 4.0, 2.0, 3.5, 2.0]))
    assert_same_rows(scored.cold_user_rows, COLD_USER_ROWS)


def test_baseline_falls_back_to_global_mean_for_cold_item(model, held_out):
    scored = predictors.predict_baseline(model, held_out)
    assert_same_rows(scored.rows, with_predictions([31 / 15, 2.5, 5.0, 2.25, 3.2]))
    assert_same_rows(scored.cold_user_rows, COLD_USER_ROWS)


def test_smoothed_baseline(model, held_out):
    scored = predictors.predict_baseline(model, held_out, DEFAULT_SMOOTHING)
    expected = with_predictions([2.070384, 2.505835, 4.994165, 2.254862, 3.2])
    assert_same_rows(scored.rows, expected, tolerance=1e-6)


@pytest.mark.parametrize(
    "score",
    [
        predictors.predict_user_mean,
        predictors.predict_baseline,
        predictors.baseline_features,
    ],
)
def test_strict_mode_raises_on_cold_user_even_with_cold_item(
    spark, train, model, score
):
    train_or_model = train if score is predictors.predict_user_mean else model
    assert score(
        train_or_model, make_df(spark, TINY_TEST), strict=True
    ).rows.count() == len(TINY_TEST)
    with pytest.raises(DataQualityError, match="user 9"):
        score(train_or_model, make_df(spark, [*TINY_TEST, (9, 99, 4.0)]), strict=True)


def test_incremental_update_matches_full_refit(spark):
    old_ratings = random_ratings(1, 200, 30, 20)
    new_ratings = random_ratings(2, 15, 40, 25)
    history = make_df(spark, old_ratings)
    updated_model = BaselineModel.fit(history).with_ratings(
        make_df(spark, new_ratings), history
    )
    assert_same_rows(
        updated_model.describe(),
        BaselineModel.fit(make_df(spark, old_ratings + new_ratings)).describe(),
    )


@pytest.mark.parametrize(
    ("check", "spoiler"),
    [
        (lambda train, _: checks.find_duplicate_pairs(train), [(1, 10, 5.0)]),
        (lambda train, _: checks.deviation_range(train), [(3, 10, 9.0)]),
        (
            lambda train, _: checks.check_normalization_completeness(train),
            [(1, 50, None)],
        ),
        (checks.prediction_range, [(4, 10, 7.0)]),
        (checks.train_test_overlap, [(1, 40, 2.0)]),
    ],
)
def test_checks_fail_on_invalid_training_rows(spark, train, check, spoiler):
    held_out = make_df(spark, TINY_TEST)
    checks.enforce_checks(check(train, held_out))
    with pytest.raises(DataQualityError):
        checks.enforce_checks(check(make_df(spark, TINY_TRAIN + spoiler), held_out))


@pytest.mark.parametrize("check", [checks.uncovered_users, checks.cold_item_accounting])
def test_checks_fail_on_cold_user(spark, train, held_out, check):
    checks.enforce_checks(check(train, make_df(spark, TINY_TEST)))
    with pytest.raises(DataQualityError):
        checks.enforce_checks(check(train, held_out))
