"""Input splits bound the rows per deduplication task, regardless of total input size."""

import pytest

from patronage import cli
from patronage.operators import cleaning
from patronage.sources.tables import INVOICE_LINES
from tests.samples import make_line
from tests.support import make_input_df

JOBS = [
    "repeated_lines",
    "cleaning_funnel",
    "top_countries",
    "top_products",
    "monthly_revenue",
    "basic_facts",
    "action_backtest",
    "action_counts",
    "action_matrix",
    "action_matrix_approx",
    "assign_centers",
    "bgnbd_loglik",
    "build_lifetime_value",
    "churn_features",
    "classification_report",
    "compare_churn_models",
    "customer_lifetime_value",
]

FILES, LINES_PER_FILE = 24, 10
SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"


@pytest.fixture(scope="module")
def history_dir(spark, make_data_dir):
    """Write synthetic lines to many files. At Spark's 4 MB open cost per file, four fill a split."""
    data_dir = make_data_dir({})
    lines = [make_line(invoice=str(i)) for i in range(FILES * LINES_PER_FILE)]
    writer = make_input_df(spark, INVOICE_LINES, lines).coalesce(1).write
    writer.option("maxRecordsPerFile", LINES_PER_FILE).parquet(
        INVOICE_LINES.path(data_dir)
    )
    return data_dir


@pytest.fixture(autouse=True)
def full_splits(spark):
    """Fill every input split, as Spark does once there are more splits than cores."""
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    yield
    spark.conf.unset("spark.sql.files.minPartitionNum")
    spark.conf.unset(SPLIT_SETTING)


def count_rows_per_task(df):
    counts_df = df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    return [count for _, count in counts_df.collect()]


@pytest.mark.parametrize("job", JOBS)
def test_dedup_input_partitions_are_bounded_by_split_size(
    spark, history_dir, monkeypatch, job
):
    partition_sizes = []

    def record_sizes_and_abort(lines_df, *_):
        partition_sizes.extend(count_rows_per_task(lines_df))
        raise InterruptedError

    monkeypatch.setattr(cleaning, "_count_copies", record_sizes_and_abort)
    with pytest.raises(InterruptedError):
        cli.JOBS[job](spark, history_dir)

    assert sum(partition_sizes) == FILES * LINES_PER_FILE
    assert max(partition_sizes) <= 4 * LINES_PER_FILE


@pytest.mark.parametrize(("size", "files"), [("1GB", 4), ("8m", 2), ("4194304", 1)])
def test_read_preserves_session_config_and_respects_smaller_split_size(
    spark, history_dir, size, files
):
    spark.conf.set(SPLIT_SETTING, size)

    lines_df = INVOICE_LINES.read(spark, history_dir)

    assert max(count_rows_per_task(lines_df)) == files * LINES_PER_FILE
    assert lines_df.sparkSession is spark
    assert spark.conf.get(SPLIT_SETTING) == size
