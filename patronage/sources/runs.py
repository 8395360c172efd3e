"""Training run tracking: settings, metrics and saved models."""

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from patronage.sources.outputs import OutputFolder

RUNS = "runs"
RUN_MODELS = "run_models"

# Common run metadata, followed by churn model metrics and lifetime value model metrics.
RUN_SCHEMA = (
    "run_id string, run_number int, finished_at timestamp, run_name string, model string,"
    " settings map<string,string>, features array<string>, model_path string,"
    " test_customers bigint, true_positives bigint, false_positives bigint, false_negatives bigint,"
    " true_negatives bigint, accuracy double, churn_recall double, roc_auc double,"
    " observed_until timestamp, customers bigint, returning_customers bigint,"
    " purchase_objective double, spend_objective double"
)


class Run(NamedTuple):
    """A training run. Save its models first, then call ``record`` to add it to the history."""

    folder: OutputFolder
    run_id: str

    @classmethod
    def begin(cls, folder: OutputFolder) -> "Run":
        """Create a run with a unique ID for the history in ``folder``."""
        return cls(folder, uuid.uuid4().hex)

    @property
    def models(self) -> OutputFolder:
        """The output folder reserved for this run's models."""
        return self.folder.subfolder(f"{RUN_MODELS}/{self.run_id}")

    def record(self, run_name: str, results: DataFrame) -> None:
        """Append one row per model, each with the applicable ``RUN_SCHEMA`` columns."""
        last_run_number = (
            read_runs(self.folder).agg(F.zeroifnull(F.max("run_number"))).first()[0]
        )
        metadata = {
            "run_id": self.run_id,
            "run_number": last_run_number + 1,
            "run_name": run_name,
        }
        run_df = results.withColumns(
            {name: F.lit(value) for name, value in metadata.items()}
        )
        timestamped_df = run_df.withColumn("finished_at", F.current_timestamp())
        self.folder.append(RUNS, timestamped_df.to(StructType.fromDDL(RUN_SCHEMA)))


def read_runs(folder: OutputFolder) -> DataFrame:
    """Read all recorded runs."""
    return folder.read(RUNS, RUN_SCHEMA)
