"""Tests that batch jobs produce the same tables after crashes, reruns and out-of-order input."""

import json
import random
from dataclasses import replace

import pytest
from ratecraft.jobs import loading
from ratecraft.jobs.merging import CurrentRatingsTable
from ratecraft.jobs.training import IncrementalBaseline
from ratecraft.operators.baseline import BaselineModel
from ratecraft.operators.screening import RATING_COLUMNS, get_rate_events
from ratecraft.plans.ingestion import LOAD_COMPLETE_FILES_SQL, MERGE_RATING_FEED_SQL
from ratecraft.plans.inputs import load_training_ratings
from ratecraft.sources.stores import read_published
from ratecraft.sources.tables import SCHEMAS, read_table
from tests.awkward_tables import make_edge_case_feed
from tests.support import (
    TINY_TRAIN,
    SimulatedCrash,
    assert_same_rows,
    make_df,
    collect_sorted_rows,
    run_sql,
)


def test_loader_loads_each_file_exactly_once(
    spark, awkward_dir, tmp_path, stop_before_commit
):
    lines = read_table(spark, awkward_dir, "rating_lines")
    manifest = read_table(spark, awkward_dir, "rating_files")
    loader = loading.FileLoader(spark, str(tmp_path))

    loader.load(lines.filter("file_id = 0 OR file_id = 1 AND line_id > 1"), manifest)
    assert collect_sorted_rows(loader.loaded_files().select("file_id")) == [(0,)]
    assert collect_sorted_rows(loader.held_back_files().select("file_id")) == [(1,)]

    stop_before_commit("run-")
    with pytest.raises(SimulatedCrash):
        loader.load(lines, manifest)
    assert collect_sorted_rows(loader.ratings().select("file_id").distinct()) == [(0,)]

    for _ in range(2):
        loading.FileLoader(spark, str(tmp_path)).load(lines, manifest)
    assert_same_rows(loader.summary(), run_sql(LOAD_COMPLETE_FILES_SQL, awkward_dir))
    assert collect_sorted_rows(loader.held_back_files().select("file_id")) == [
        (4,),
        (5,),
        (6,),
    ]


def test_merge_is_order_independent_idempotent_and_atomic(
    spark, awkward_dir, tmp_path, stop_before_commit
):
    events = make_edge_case_feed()
    random.Random(1).shuffle(events)
    batches = [
        make_df(spark, events[start::3], SCHEMAS["rating_feed"]) for start in range(3)
    ]
    table = CurrentRatingsTable(spark, str(tmp_path))
    table.merge_feed(batches[2])
    table.merge_history(load_training_ratings(spark, awkward_dir))

    rows_before_crash = collect_sorted_rows(table.read())
    stop_before_commit("changes-")
    with pytest.raises(SimulatedCrash):
        table.merge_feed(batches[0])
    assert collect_sorted_rows(table.read()) == rows_before_crash

    for batch in batches:
        CurrentRatingsTable(spark, str(tmp_path)).merge_feed(batch)
    assert_same_rows(table.read(), run_sql(MERGE_RATING_FEED_SQL, awkward_dir))


def test_new_user_ratings_are_appended_exactly_once(
    spark, tmp_path, stop_before_commit
):
    ratings = make_df(spark, TINY_TRAIN)
    new_ratings = make_df(
        spark, [TINY_TRAIN[0], (7, 10, 2.0), (7, 10, 2.0), (7, 20, None)]
    )
    stop_before_commit("batch=newcomers")
    with pytest.raises(SimulatedCrash):
        loading.extend_training_set(ratings, new_ratings, str(tmp_path))
    for _ in range(2):
        stored = loading.extend_training_set(ratings, new_ratings, str(tmp_path))
        assert_same_rows(
            stored, [*TINY_TRAIN, TINY_TRAIN[0], (7, 10, 2.0), (7, 10, 2.0)]
        )


def test_quarantine_writes_are_idempotent(spark, tmp_path):
    # The malformed line is synthetic test data.
    lines = make_df(
        spark, [(1, 1, "a", "1\t2\t3"), (2, 1, "a", "1\t2")], SCHEMAS["rating_lines"]
    )
    ratings = make_df(spark, [(1, 1, 3.0), (1, 2, 9.0), (1, 2, 9.0)])
    for _ in range(2):
        loading.quarantine_lines(lines, f"{tmp_path}/lines")
        loading.quarantine_ratings({"train": ratings}, f"{tmp_path}/ratings")
    assert collect_sorted_rows(read_published(spark, f"{tmp_path}/lines")) == [
        (2, 1, "short", "1\t2")
    ]
    stored = collect_sorted_rows(read_published(spark, f"{tmp_path}/ratings"))
    assert stored == [("train", 1, 2, 9.0, "above_range")] * 2


def test_refresh_counts_each_event_exactly_once(
    spark, awkward_dir, tmp_path, stop_before_commit
):
    ratings = load_training_ratings(spark, awkward_dir)
    feed = read_table(spark, awkward_dir, "rating_feed")
    baseline = IncrementalBaseline(spark, str(tmp_path))
    baseline.initialize(ratings)
    partial_model = baseline.refresh(feed.filter("event_id > 5000"))

    stop_before_commit("version-")
    with pytest.raises(SimulatedCrash):
        baseline.refresh(feed)
    assert baseline.initialize(ratings).totals == partial_model.totals

    baseline.refresh(feed)
    all_ratings = ratings.select(RATING_COLUMNS).union(
        get_rate_events(feed).select(RATING_COLUMNS)
    )
    assert_same_rows(
        baseline.refresh(feed).describe(), BaselineModel.fit(all_ratings).describe()
    )
