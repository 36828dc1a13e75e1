"""Jobs that train, save and incrementally update models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ratecraft.functions.comparison import TIE_WIDTH
from ratecraft.operators.baseline import BaselineModel
from ratecraft.operators.checks import enforce_checks
from ratecraft.operators.screening import RATING_COLUMNS, get_rate_events
from ratecraft.sources.models import load_model, save_model, write_model
from ratecraft.sources.stores import VersionedOutput, read_folders
from ratecraft.sources.tables import RATING_SCHEMA

APPLIED_RATINGS_SCHEMA = f"{RATING_SCHEMA}, event_id bigint"


def train_baseline(ratings: DataFrame, path: str) -> BaselineModel:
    """Fit and validate the baseline model, publish it to ``path`` and return the saved model."""
    return save_model(BaselineModel.fit(ratings), path, check=check_deviations)


def check_deviations(model: BaselineModel) -> None:
    """Raise if any item deviation is null or outside [-1, 1]."""
    deviations = model.item_features().select("item_id", "item_deviation")
    in_range = F.abs("item_deviation") <= 1 + TIE_WIDTH
    enforce_checks(deviations.withColumn("passed", in_range.eqNullSafe(True)))


class IncrementalBaseline:
    """A persisted baseline model whose incremental updates are equivalent to a full refit.

    Each version contains the model and its newly applied ratings, committed together with a single
    rename. An event is therefore applied if and only if a published version contains it.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self._versions = VersionedOutput(spark, path)

    def model(self) -> BaselineModel:
        """Load the latest published model."""
        return load_model(self._spark, self._path, BaselineModel)

    def initialize(self, ratings: DataFrame) -> BaselineModel:
        """Fit and publish the first version if none exists, and return the current model."""
        if not self._versions.paths():
            with self._versions.publishing() as staging_dir:
                ratings.select(RATING_COLUMNS).write.parquet(f"{staging_dir}/counted")
                check_deviations(
                    write_model(
                        BaselineModel.fit(self._counted([staging_dir])), staging_dir
                    )
                )
        return self.model()

    def refresh(self, feed: DataFrame) -> BaselineModel:
        """Apply unprocessed rating events from a raw feed and publish a new model version."""
        applied_ratings = self._counted(self._versions.paths())
        applied_events = applied_ratings.filter(col("event_id").isNotNull())
        new_events = get_rate_events(feed).join(applied_events, "event_id", "left_anti")
        with self._versions.publishing() as staging_dir:
            new_events.select(*RATING_COLUMNS, "event_id").write.parquet(
                f"{staging_dir}/counted"
            )
            updated_model = self.model().with_ratings(
                self._counted([staging_dir]), applied_ratings
            )
            check_deviations(write_model(updated_model, staging_dir))
        return self.model()

    def _counted(self, version_dirs: list[str]) -> DataFrame:
        return read_folders(
            self._spark, [f"{v}/counted" for v in version_dirs], APPLIED_RATINGS_SCHEMA
        )
