"""Stage landing files as they arrive."""

from pyspark.sql import DataFrame, SparkSession

from reelhouse.operators.staging import to_narrow_schema
from reelhouse.plans.snapshot_store import SnapshotStore
from reelhouse.schemas import SNAPSHOT_KEY
from reelhouse.streaming.job import StreamJob


class StageLandingFiles(StreamJob):
    """Stages each snapshot's latest valid file in the narrow schema, quarantining invalid files."""

    inputs = ("landing_files",)

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(root)
        self.store = SnapshotStore(
            spark,
            root,
            lambda records: to_narrow_schema(
                records, "file_id", "record_no", *SNAPSHOT_KEY
            ),
        )

    def plan(self, files: DataFrame) -> DataFrame:
        return files

    def write(self, batch: DataFrame, batch_id: int) -> None:
        self.store.load(batch)

    def read(self) -> DataFrame:
        return self.store.read()
