"""Streaming jobs that serve scoring and lookup requests and track rate limit violations.

When given a ``build_dir``, a job serves only from that build and does not read the sales history.
Otherwise it reads the history on its first run only and saves what it needs beside its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from patronage.models.churn import TreeEnsemble
from patronage.operators.joins import prefilter_by_keys
from patronage.operators.requests import parse_messages
from patronage.operators.scoring import Scorer, score_lookup_batch, score_request_batch
from patronage.operators.traffic import RATE_LIMIT_KEY, rate_limit_violations
from patronage.plans.startup import resume_lookups, resume_scorer
from patronage.runtime import cached
from patronage.sources.outputs import BatchedTable, OutputFolder
from patronage.sources.tables import LOOKUP_REQUESTS, REQUEST_MESSAGES, SCORE_REQUESTS
from patronage.streaming.feeds import (
    run_available_now,
    deduplicate_stream,
    read_table_stream,
    build_upsert_writer,
)

ANSWERS = BatchedTable(
    "answers",
    "message_id bigint, error string, frequency bigint, monetary double, predicted_ltv double,"
    " ltv_source string, churn_probability double, action_code string, action_label string",
)
REJECTED_MESSAGES = BatchedTable(
    "quarantine/rejected_messages", f"{REQUEST_MESSAGES.schema}, error string"
)
LOOKUP_ANSWERS = BatchedTable(
    "lookup_answers",
    "lookup_id bigint, customer_id bigint, error string, segment string, predicted_ltv double,"
    " churn_probability double, action string, action_code string",
)
RATE_LIMIT_VIOLATIONS = BatchedTable(
    "exceeded_minutes",
    "client_address string, minute_start timestamp, requests bigint, refused bigint",
    keys=RATE_LIMIT_KEY,
)


def predict_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    build_dir: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Score the JSON messages received since the last run and return all responses."""
    folder = OutputFolder(spark, output_dir).subfolder("predict_stream")
    scorer = resume_scorer(folder, data_dir, build_dir)
    messages = read_table_stream(REQUEST_MESSAGES, data_dir, folder)
    run_available_now(
        answer_new_messages(messages, scorer, folder), folder, state_partitions
    )
    return ANSWERS.read(folder)


def lookup_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    build_dir: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Process the lookups received since the last run and return all responses."""
    folder = OutputFolder(spark, output_dir).subfolder("lookup_stream")
    matrix, trees = resume_lookups(folder, data_dir, build_dir)
    lookups = read_table_stream(LOOKUP_REQUESTS, data_dir, folder)
    run_available_now(
        answer_new_lookups(lookups, matrix, trees, folder), folder, state_partitions
    )
    return LOOKUP_ANSWERS.read(folder)


def rate_limit_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Count the requests received since the last run and return all rate limit violations."""
    folder = OutputFolder(spark, output_dir).subfolder("rate_limit_stream")
    requests = read_table_stream(SCORE_REQUESTS, data_dir, folder)
    run_available_now(
        upsert_rate_limit_violations(requests, folder), folder, state_partitions
    )
    return RATE_LIMIT_VIOLATIONS.read(folder)


def answer_new_messages(
    messages: DataFrame, scorer: Scorer, folder: OutputFolder
) -> DataStreamWriter:
    """Build a writer that scores new messages into ``ANSWERS`` and quarantines rejected ones."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            ANSWERS.write(folder, batch, batch_id)
            REJECTED_MESSAGES.write(
                folder, batch.filter(F.isnotnull("error")), batch_id
            )

    requests = parse_messages(deduplicate_stream(messages, "message_id"))
    return score_request_batch(requests, scorer).writeStream.foreachBatch(write_batch)


def answer_new_lookups(
    lookups: DataFrame, matrix: DataFrame, trees: TreeEnsemble, folder: OutputFolder
) -> DataStreamWriter:
    """Build a writer that appends the response to each new lookup to ``LOOKUP_ANSWERS``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            customers = prefilter_by_keys(matrix, batch, ["customer_id"], batch.count())
            LOOKUP_ANSWERS.write(
                folder, score_lookup_batch(batch, customers, trees), batch_id
            )

    return deduplicate_stream(lookups, "lookup_id").writeStream.foreachBatch(
        write_batch
    )


def upsert_rate_limit_violations(
    requests: DataFrame, folder: OutputFolder
) -> DataStreamWriter:
    """Build a writer that upserts into ``RATE_LIMIT_VIOLATIONS`` by client and minute."""
    events = requests.select("request_id", "received_at", "client_address")
    violations = rate_limit_violations(deduplicate_stream(events, "request_id"))
    return build_upsert_writer(violations, RATE_LIMIT_VIOLATIONS, folder)
