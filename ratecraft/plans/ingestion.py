"""Queries that load, clean, merge and split ratings, and return the persisted results."""

from pyspark.sql import DataFrame, SparkSession

from ratecraft.jobs import loading
from ratecraft.jobs.merging import CurrentRatingsTable
from ratecraft.operators import history as versions
from ratecraft.plans.inputs import (
    PERSONAL_LINES_CTES,
    RATING_LINES_CTES,
    TRAIN_CTE,
    VALID_RATING_SQL,
    load_training_ratings,
)
from ratecraft.sources import replay
from ratecraft.sources.scratch import new_output_folder
from ratecraft.sources.tables import read_table
from ratecraft.sources.text import LineChecks, read_personal_list

CHANGES = f"""
changes AS (
    FROM rating_feed
    WHERE action = 'rate' AND {VALID_RATING_SQL}
       OR action = 'retract' AND user_id IS NOT NULL AND item_id IS NOT NULL)"""


def ratings_tsv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid lines of the TSV rating files into a typed table."""
    output_dir = new_output_folder(spark, "ratings_tsv_scan")
    folders = replay.restore_folders(
        read_table(spark, data_dir, "rating_lines"), f"{output_dir}/files"
    )
    checks = LineChecks(rejects_path=f"{output_dir}/rejects")
    return loading.load_rating_folders(spark, folders, f"{output_dir}/ratings", checks)


RATINGS_TSV_SCAN_SQL = f"""WITH {RATING_LINES_CTES}
SELECT folder, user_id, item_id, rating FROM valid_lines"""


def personal_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid lines of the personal list CSV; unrated movies have a null rating."""
    output_dir = new_output_folder(spark, "personal_csv_scan")
    line_count = replay.restore_lines(
        read_table(spark, data_dir, "personal_lines"), f"{output_dir}/files"
    )
    return read_personal_list(
        spark, f"{output_dir}/files", LineChecks(line_count, f"{output_dir}/rejects")
    )


PERSONAL_CSV_SCAN_SQL = f"WITH {PERSONAL_LINES_CTES} FROM personal"


def quarantine_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the lines that would fail a ratings load, with the rejection reason for repair."""
    lines = read_table(spark, data_dir, "rating_lines")
    return loading.quarantine_lines(
        lines, new_output_folder(spark, "quarantined_lines")
    )


QUARANTINE_RATING_LINES_SQL = f"""WITH {RATING_LINES_CTES}
SELECT line_id, file_id,
       CASE WHEN array_to_string(f, '') = '' THEN 'blank' WHEN len(f) < 3 THEN 'short'
            WHEN user_id IS NULL THEN 'user' WHEN item_id IS NULL THEN 'item'
            WHEN rating IS NULL THEN 'rating' ELSE 'range' END AS reason,
       line
FROM parsed ANTI JOIN valid_lines USING (line_id)"""


def load_complete_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load files whose line count matches the manifest, in two runs, and summarize each file."""
    lines = read_table(spark, data_dir, "rating_lines")
    manifest = read_table(spark, data_dir, "rating_files")
    loader = loading.FileLoader(spark, new_output_folder(spark, "loaded_files"))
    loader.load(lines, manifest, share=0.5)
    loader.load(lines, manifest)
    return loader.summary()


LOAD_COMPLETE_FILES_SQL = f"""WITH {RATING_LINES_CTES}
SELECT file_id, file_name, count(*) FILTER ({VALID_RATING_SQL}) AS loaded_rows,
       count(*) - loaded_rows AS rejected_rows,
       coalesce(sum(rating) FILTER ({VALID_RATING_SQL}), 0) AS rating_sum
FROM parsed JOIN rating_files USING (file_id)
GROUP BY file_id, file_name, declared_lines HAVING count(*) = declared_lines"""


def add_user_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the new users' ratings to the training set and return the persisted result."""
    personal_lists = read_table(spark, data_dir, "personal_lists")
    path = new_output_folder(spark, "training_set")
    return loading.extend_training_set(
        load_training_ratings(spark, data_dir), personal_lists, path
    )


ADD_USER_RATINGS_SQL = f"""
SELECT user_id, item_id, rating
FROM (FROM ratings UNION ALL BY NAME FROM personal_lists) WHERE {VALID_RATING_SQL}"""


def latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the rating history, keeping the latest rating for each user-item pair."""
    return versions.latest_ratings(load_training_ratings(spark, data_dir))


LATEST_RATINGS_SQL = f"""WITH {TRAIN_CTE}
SELECT user_id, item_id, rating, rated_at, count(*) OVER pair AS versions
FROM train WINDOW pair AS (PARTITION BY user_id, item_id)
QUALIFY row_number() OVER (pair ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1"""


def merge_rating_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the current ratings table in batches and return the result."""
    table = CurrentRatingsTable(spark, new_output_folder(spark, "current_ratings"))
    table.merge_history(load_training_ratings(spark, data_dir))
    feed = read_table(spark, data_dir, "rating_feed")
    batch_col = replay.delivery_number(feed, "received_at")
    for batch_id in range(replay.DELIVERIES):
        table.merge_feed(feed.filter(batch_col == batch_id))
    return table.read()


MERGE_RATING_FEED_SQL = f"""WITH {TRAIN_CTE}, {CHANGES},
winners AS (
    FROM (FROM train UNION ALL BY NAME FROM changes)
    QUALIFY row_number() OVER (
        PARTITION BY user_id, item_id
        ORDER BY rated_at DESC NULLS LAST, event_id DESC NULLS LAST, rating DESC) = 1)
SELECT user_id, item_id, rating, rated_at, if(event_id IS NULL, 'stored', 'feed') AS origin
FROM winners WHERE action IS DISTINCT FROM 'retract'"""


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the ratings deterministically into 80% training and 20% test files."""
    return loading.export_split(
        load_training_ratings(spark, data_dir), new_output_folder(spark, "split")
    )


TRAIN_TEST_SPLIT_SQL = f"""WITH {TRAIN_CTE}
SELECT user_id, item_id, rating,
       if(('0x' || md5('5:' || user_id || ':' || item_id)[:8])::BIGINT < 0.2 * 2 ** 32,
          'test', 'train') AS side
FROM train"""
