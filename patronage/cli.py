"""Command-line interface that exposes each job as a subcommand and its parameters as arguments."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from patronage.errors import PatronageError
from patronage.functions.parsing import TIMESTAMP_FORMATS
from patronage.operators.cleaning import DEFAULT_RULES, CleaningRules
from patronage.plans import (
    backtests,
    churn,
    dashboard,
    decisions,
    exploration,
    ingest,
    inquiries,
    lifetime,
    merging,
    segmentation,
    serving,
    training,
)
from patronage.runtime import CHECKPOINT_SETTING
from patronage.session import build_session
from patronage.sources.exports import CSV_DIALECT
from patronage.streaming import sales, service

_JOB_MODULES = (
    decisions,
    ingest,
    merging,
    exploration,
    segmentation,
    lifetime,
    churn,
    training,
    backtests,
    dashboard,
    serving,
    inquiries,
    sales,
    service,
)

# Job registry: every public function in these modules with a ``spark`` parameter, keyed by name.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
    if "spark" in inspect.signature(job).parameters
}

_ARGUMENTS = {
    "data_dir": {"help": "folder of the input tables"},
    "build_dir": {"help": "output folder of build_decision_matrix"},
    "model_dir": {"help": "folder of the model tables or of a build, if not data_dir"},
    "state_partitions": {
        "type": int,
        "help": "number of state stores, fixed by the first run",
    },
    "output_dir": {"help": "folder for the tables that the job writes"},
    "from_csv": {"action": "store_true", "help": "data_dir holds CSV exports"},
    "customer_id": {"type": int},
    "first_purchase_date": {"help": "YYYY-MM-DD"},
    "last_purchase_date": {"help": "YYYY-MM-DD"},
    "total_orders": {"type": int},
    "total_spent": {"type": float},
}
# CLI options used to build a job's ``rules`` argument.
_CLEANING_RULE_ARGUMENTS = {
    "date_format": {
        "choices": list(TIMESTAMP_FORMATS),
        "help": "3/7/24 9:05 or 2024-03-07 09:05:00",
    },
    "junk_codes": {
        "type": lambda codes: tuple(codes.split(",")),
        "help": "stock codes that are no products, joined by commas",
    },
    "gift_prefix": {"help": "how the stock codes of vouchers begin"},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the selected job, show or save its result, and return the exit code."""
    options = vars(_parser().parse_args(argv))
    job = JOBS[options.pop("job")]
    master, result_path, result_format = map(
        options.pop, ("master", "result", "format")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger = logging.getLogger("patronage")
    logger.setLevel(logging.INFO)
    if "date_format" in options:
        options["rules"] = CleaningRules(
            **{name: options.pop(name) for name in _CLEANING_RULE_ARGUMENTS}
        )
    spark = build_session(master)
    if options.get("output_dir", "") is None and not spark.conf.get(
        CHECKPOINT_SETTING, None
    ):
        logger.warning(
            "without --output-dir, the job's tables are removed when it ends"
        )
    try:
        result_df = job(spark, **options)
    except PatronageError as error:
        logger.error("%s", error)
        return 1
    if result_path:
        result_df.write.options(header=True, **CSV_DIALECT).save(
            result_path, result_format
        )
    else:
        result_df.show(truncate=40)
    return 0


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "patronage", description="Customer value and churn analytics."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.partition("\n")[0], description=doc
        )
        for key, parameter in inspect.signature(job).parameters.items():
            if key in _ARGUMENTS:
                required = parameter.default is parameter.empty
                subparser.add_argument(
                    key if required else _to_cli_flag(key), **_ARGUMENTS[key]
                )
            elif key == "rules":
                for rule, arg_spec in _CLEANING_RULE_ARGUMENTS.items():
                    default = getattr(DEFAULT_RULES, rule)
                    subparser.add_argument(
                        _to_cli_flag(rule), default=default, **arg_spec
                    )
        subparser.add_argument("--result", help="save the result to this new path")
        subparser.add_argument(
            "--format", choices=("parquet", "csv", "json"), default="parquet"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit has set one"
        )
    return parser


def _to_cli_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"
