"""Run the procurement lake's jobs. The exit status is 1 if a quality gate blocks publishing."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderlake.jobs import dimensions, gold, merge, reports, silver
from orderlake.operators.gates import QualityGateError
from orderlake.queries.catalog import QUERIES
from orderlake.rules import LEGACY_RULES, STANDARD_RULES
from orderlake.session import build_session
from orderlake.sources.lake import Lake
from orderlake.streaming import updates, uploads, workbooks
from orderlake.streaming.runner import TriggerConfig


def run_query(
    spark: SparkSession, query: str, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a predefined query on a folder of raw tables, print its first rows, and optionally write the full result."""
    result = QUERIES[query](spark, data_dir)
    if output is None:
        return result
    result.write.parquet(output)
    return spark.read.parquet(output)


def list_tables(spark: SparkSession, root: str) -> dict[str, str]:
    """List the published tables and their data folders."""
    return {
        table: "\n".join(folders)
        for table, folders in sorted(Lake(spark, root).draft().folders().items())
    }


def list_unused(spark: SparkSession, root: str) -> str:
    """List the folders that no published table references. They can be deleted once no job or reader is running."""
    return "\n".join(Lake(spark, root).unused_folders())


def show_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Print the first rows of a published table."""
    return Lake(spark, root).read(table)


def compact_table(spark: SparkSession, root: str, table: str) -> None:
    """Compact each table partition fragmented by streaming writes into a single folder."""
    Lake(spark, root).compact(table)


# Each command's arguments come from its function's signature, and its help text from the docstring.
COMMANDS: dict[str, Callable] = {
    "refresh": gold.refresh_lake,
    "silver": silver.load_silver,
    "workbooks": silver.load_workbooks,
    "backfill": gold.backfill,
    "gold": gold.refresh_gold,
    "dimensions": gold.publish_dimensions,
    "fact": gold.publish_fact,
    "aggregations": gold.publish_aggregations,
    "sketches": gold.publish_sketches,
    "seed-fact": merge.seed_fact,
    "merge": merge.merge_updates,
    "refresh-incrementally": merge.refresh_incrementally,
    "seed-dimensions": dimensions.seed_dimensions,
    "merge-dimensions": dimensions.merge_dimensions,
    "seed-history": dimensions.seed_history,
    "merge-history": dimensions.merge_history,
    "report": reports.publish_reports,
    "predict": reports.publish_prediction,
    "stream-workbooks": workbooks.ingest_workbooks,
    "stream-notices": uploads.dispatch_uploads,
    "stream-triggers": uploads.request_gold_refreshes,
    "stream-outcomes": uploads.track_upload_outcomes,
    "stream-append": updates.append_to_silver,
    "stream-merge": updates.merge_arriving_updates,
    "stream-quality": updates.monitor_daily_quality,
    "stream-checks": updates.check_arriving_rows,
    "bucket-silver": workbooks.bucket_silver_status,
    "bucket-gold": workbooks.bucket_gold_status,
    "corrections": workbooks.workbook_corrections,
    "query": run_query,
    "tables": list_tables,
    "unused": list_unused,
    "show": show_table,
    "compact": compact_table,
}

_COMMAND_ARGUMENTS = {
    "root": {"root": {"help": "the lake's root folder"}},
    "table": {"table": {"help": "a published table, such as silver_orders"}},
    "bronze_path": {"bronze_path": {"help": "Parquet table of raw order rows"}},
    "updates_path": {"updates_path": {"help": "Parquet table of follow-up sheet rows"}},
    "notices_path": {"notices_path": {"help": "Parquet table of upload notices"}},
    "events_path": {"events_path": {"help": "Parquet table of job events"}},
    "source": {
        "source": {
            "help": "an .xlsx file, a folder of them, or a Parquet table of uploads"
        }
    },
    "landing": {
        "landing": {
            "help": "a folder with one subfolder of .xlsx files per bucket, or a Parquet table"
        }
    },
    "workbooks_path": {
        "workbooks_path": {"help": "the uploads that the notices announce"}
    },
    "names": {
        "names": {
            "nargs": "+",
            "choices": reports.REPORTS,
            "metavar": "report",
            "help": "%(choices)s",
        }
    },
    "name": {"name": {"choices": reports.PREDICTIONS}},
    "query": {"query": {"choices": QUERIES, "metavar": "query", "help": "%(choices)s"}},
    "data_dir": {
        "data_dir": {
            "help": "the folder that holds the raw tables, each as <name>.parquet"
        }
    },
    "output": {"--output": {"help": "a new folder for the whole result, as Parquet"}},
    "aliases_path": {
        "--aliases": {
            "dest": "aliases_path",
            "help": "Parquet table of spellings to replace",
        }
    },
    "cutoff": {
        "cutoff": {
            "type": date.fromisoformat,
            "help": "the first day to predict, as yyyy-mm-dd",
        }
    },
    "gold": {
        "--gold": {
            "action": "store_true",
            "help": "refresh each bucket's Gold after its Silver",
        }
    },
    "corrections": {
        "--corrections": {
            "action": "store_true",
            "help": "log what each upload changes in its file",
        }
    },
    "job_name": {
        "--job-name": {
            "default": argparse.SUPPRESS,
            "help": "the Silver job's name on the event bus",
        }
    },
    "rules": {
        "--legacy-rules": {
            "dest": "rules",
            "action": "store_const",
            "const": LEGACY_RULES,
            "default": STANDARD_RULES,
            "help": "reproduce the faults of legacy Silver tables",
        }
    },
    "pace": {
        "--interval": {
            "help": "keep running, with a batch this often, such as '1 minute'; by default stop when idle"
        },
        "--max-files": {"type": int, "help": "the most files that one batch may read"},
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="orderlake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in inspect.signature(job).parameters:
            for argument, options in _COMMAND_ARGUMENTS.get(parameter, {}).items():
                subparser.add_argument(argument, **options)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print its result and return the exit status."""
    args = vars(build_parser().parse_args(argv))
    command = args.pop("command")
    if "interval" in args:
        args["pace"] = TriggerConfig(args.pop("interval"), args.pop("max_files"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("orderlake").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(f"orderlake {command}")
    try:
        _display_result(COMMANDS[command](spark, **args))
    except QualityGateError as error:
        print(f"Not published: {error}", file=sys.stderr)
        return 1
    return 0


def _display_result(result: object) -> None:
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, gold.JobResult):
        _display_result(result.report)
        result.raise_if_blocked()
    elif isinstance(result, DataFrame):
        result.show(truncate=40)
    elif isinstance(result, dict):
        for title, value in result.items():
            print(title)
            _display_result(value)
    elif result is not None:
        print(result)
