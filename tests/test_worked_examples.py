"""Tests for built-in queries on tables small enough to verify by hand or in plain Python."""

from datetime import UTC, date, datetime
from statistics import fmean

import pytest

from ratecraft.operators import checks
from ratecraft.operators.baseline import normalized_ratings
from ratecraft.plans.index import all_queries
from tests.brute_force import ReferenceModel, group_by_key
from tests.support import (
    TINY_TEST,
    TINY_TRAIN,
    assert_same_rows,
    random_ratings,
    write_tables,
)

METHODS = ("global", "user", "item", "baseline")
JANUARY, APRIL, JULY = (datetime(2023, month, 1, tzinfo=UTC) for month in (1, 4, 7))
TIMINGS = [
    (1, "baseline", 1, micros) for micros in (2.0, 4.0, 4.0, 4.0, 5.0, 5.0, 7.0, 9.0)
]
TIMINGS += [(1, "global", 1, 2.0), (1, "Global", 1, None), (2, "global", 1, 0.0)]
TIMINGS += [(2, "baseline", 1, 3.0), (2, "baseline", 2, float("nan"))]


def with_timestamp(ratings, timestamp=None):
    return [(*row, timestamp) for row in ratings]


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: all_queries()[name].run(
        spark, write_tables(tmp_path, tables)
    )


def test_measurements_use_population_stddev(run):
    expected = [
        (1, "baseline", 8, 2.0, 9.0, 5.0, 2.0),
        (1, "global", 1, 2.0, 2.0, 2.0, 0.0),
        (1, "Global", 0, None, None, None, None),
        (2, "baseline", 1, 3.0, 3.0, 3.0, 0.0),
        (2, "global", 1, 0.0, 0.0, 0.0, 0.0),
    ]
    assert_same_rows(run("measurement_summary", timings=TIMINGS), expected)
    expected_ratios = [(1, 5.0, 2.0, 2.5), (2, 3.0, 0.0, None)]
    assert_same_rows(run("measurement_ratio", timings=TIMINGS), expected_ratios)


def test_close_to_global_mean_threshold_is_exclusive(run):
    ratings = with_timestamp(
        [(1, 10, 3.5), (2, 10, 2.5), (3, 20, 3.25), (4, 30, 1.0), (4, 40, 4.75)]
    )
    expected = [("user", 3, 3.25, 3.0), ("user", 4, 2.875, 3.0)]
    expected += [("item", 10, 3.0, 3.0), ("item", 20, 3.25, 3.0)]
    assert_same_rows(run("close_to_global", ratings=ratings), expected)
    assert_same_rows(
        run("rating_matrix_summary", ratings=ratings * 2), [(10, 4, 4, 5, 3, 1, 4.75)]
    )


def test_top_k_items_breaks_ties_by_ascending_id(run):
    ratings = with_timestamp([(1, item, 5.0) for item in range(7)] + [(1, 7, 1.0)])
    top_items = run(
        "top_k_items", ratings=ratings, movies=[(item, "x") for item in range(1, 8)]
    )
    scores = {"mean": 5.0, "deviation": 1.0, "smoothed": 1.0}
    assert_same_rows(
        top_items,
        [(metric, n, n, "x", scores[metric]) for metric in scores for n in range(1, 6)],
    )


def test_deduplication_keeps_latest_valid_rating(run):
    ratings = with_timestamp([(1, 1, 5.0)]) + with_timestamp(
        [(1, 1, 2.0), (1, 1, 3.0)], APRIL
    )
    ratings += with_timestamp([(1, 1, 4.0)], JANUARY) + with_timestamp(
        [(1, 1, 9.0)], JULY
    )
    assert_same_rows(run("latest_ratings", ratings=ratings), [(1, 1, 3.0, APRIL, 4)])


def test_backtest_fits_on_earlier_quarters_only(run):
    quarters = {
        start: random_ratings(start.month, 60, 25, 15)
        for start in (JANUARY, APRIL, JULY)
    }
    expected = []
    for start in (APRIL, JULY):
        reference = ReferenceModel(
            [
                row
                for quarter, rows in quarters.items()
                if quarter < start
                for row in rows
            ]
        )
        scored = [row for row in quarters[start] if row[0] in reference.user_means]
        for method in METHODS:
            mae = fmean(
                abs(reference.predict(method, u, i) - rating) for u, i, rating in scored
            )
            expected.append((date(2023, start.month, 1), method, len(scored), mae))
    ratings = [
        row for start, rows in quarters.items() for row in with_timestamp(rows, start)
    ]
    assert_same_rows(run("temporal_backtest", ratings=ratings), expected)


def test_best_method_per_user_selects_lowest_mae(run):
    reference = ReferenceModel(TINY_TRAIN)
    expected = []
    for user, rows in group_by_key((u, (i, r)) for u, i, r in TINY_TEST).items():
        maes = {
            m: fmean(abs(reference.predict(m, user, i) - r) for i, r in rows)
            for m in METHODS
        }
        best_method = min(METHODS, key=lambda method: round(maes[method], 9))
        expected.append((user, len(rows), *maes.values(), best_method))
    tables = {
        "ratings": with_timestamp(TINY_TRAIN),
        "test_ratings": with_timestamp(TINY_TEST),
    }
    assert_same_rows(run("best_method_per_user", **tables), expected)


def test_leading_byte_order_mark_is_invalid_even_on_first_line(run):
    lines = [(1, 1, "train", "\ufeff1\t2\t3"), (2, 1, "train", "4\t5\t1")]
    assert_same_rows(
        run("ratings_tsv_scan", rating_lines=lines), [("train", 4, 5, 1.0)]
    )
    assert_same_rows(
        run("quarantine_rating_lines", rating_lines=lines).select("line_id"), [(1,)]
    )
    personal_lines = [(1, "\ufeff7,Seven"), (2, "8,Eight")]
    assert_same_rows(
        run("personal_csv_scan", personal_lines=personal_lines), [(8, "Eight", None)]
    )


@pytest.mark.parametrize(
    ("fault", "rows_pass", "items_pass"),
    [
        (lambda df: df, True, True),
        (lambda df: df.filter("item_id != 10"), False, False),
        (lambda df: df.union(df.filter("item_id = 10")), False, True),
    ],
    ids=["sound", "loses", "doubles"],
)
def test_preservation_checks_detect_join_faults_and_ignore_invalid_rows(
    run, monkeypatch, fault, rows_pass, items_pass
):
    monkeypatch.setattr(
        checks, "normalized_ratings", lambda df: fault(normalized_ratings(df))
    )
    ratings = with_timestamp([*TINY_TRAIN, (1, 77, 9.0), (None, 10, 3.0)])
    assert run("check_rows_preserved", ratings=ratings).first().passed == rows_pass
    assert run("check_items_preserved", ratings=ratings).first().passed == items_pass
