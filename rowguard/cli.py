"""Load, protect, verify and query patient tables on Spark."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from rowguard.errors import RowguardError
from rowguard.governance.sql import register_access_function
from rowguard.jobs.seed import SEEDED_TABLES, seed_from_csv
from rowguard.jobs.settings import JobSettings
from rowguard.jobs.verify import PROBE_PATIENT, seed_and_verify, verify_schema
from rowguard.operators.tags import PROTECTED_TABLE_TAG, SUBJECT_COLUMN_TAG, Tag
from rowguard.plans.registry import Plan, all_plans
from rowguard.schemas import CROSSWALK
from rowguard.session import open_session

ReportSections = dict[str, DataFrame]


def _build_settings(args: argparse.Namespace) -> JobSettings:
    return JobSettings(
        args.catalog,
        args.schema,
        args.identity,
        args.location,
        Tag(args.table_tag_key, args.table_tag_value),
        Tag(args.column_tag_key, args.column_tag_value),
    )


def _seed(spark: SparkSession, args: argparse.Namespace) -> ReportSections:
    seed_result = seed_from_csv(spark, _build_settings(args), args.csv_dir)
    return {
        "loaded_counts": seed_result.row_counts(),
        "protected_copies": seed_result.copy_states(),
    }


def _verify(spark: SparkSession, args: argparse.Namespace) -> ReportSections:
    return verify_schema(spark, _build_settings(args), args.patient).sections()


def _seed_and_verify(spark: SparkSession, args: argparse.Namespace) -> ReportSections:
    return seed_and_verify(
        spark,
        _build_settings(args),
        args.csv_dir,
        args.report_dir,
        patient_id=args.patient,
    )


def _run_sql_command(spark: SparkSession, args: argparse.Namespace) -> ReportSections:
    settings = _build_settings(args)
    schema = settings.open_schema(spark)
    user = settings.user(spark)
    register_access_function(spark, schema.source.qualified(CROSSWALK.name), user)
    return {"result": schema.sql(args.query, SEEDED_TABLES, user)}


def _run_plan(spark: SparkSession, args: argparse.Namespace) -> ReportSections:
    options = {name: getattr(args, name) for name in _get_plan_options(args.plan)}
    result_df = args.plan(spark, args.data_dir, **options)
    if args.save_to:
        result_df.write.parquet(args.save_to)
        result_df = spark.read.parquet(args.save_to)
    return {"result": result_df}


def _get_plan_options(plan: Plan) -> dict[str, object]:
    return inspect.getfullargspec(plan).kwonlydefaults or {}


def _add_plan_subcommands(
    run_parser: argparse.ArgumentParser, common_parser: argparse.ArgumentParser
) -> None:
    """Add one subcommand per plan, with an option for each of its keyword-only parameters."""
    subparsers = run_parser.add_subparsers(required=True, metavar="PLAN")
    for name, plan in all_plans().items():
        doc = inspect.getdoc(plan)
        summary = doc.partition("\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, parents=[common_parser], help=summary, description=doc
        )
        subparser.add_argument(
            "--data-dir", required=True, help="folder of <table>.parquet"
        )
        subparser.add_argument(
            "--save-to", help="a new folder for the whole result, as Parquet"
        )
        for option, default in _get_plan_options(plan).items():
            subparser.add_argument(
                "--" + option.replace("_", "-"),
                default=default,
                nargs="+" if isinstance(default, tuple) else None,
                type=type(default) if isinstance(default, (int, float)) else str,
                help="default: %(default)s",
            )
        subparser.set_defaults(action=_run_plan, plan=plan)


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--master", help="Spark master, if spark-submit does not give one"
    )
    common_parser.add_argument(
        "--show", type=int, default=20, help="rows to print of each result"
    )

    schema_parser = argparse.ArgumentParser(add_help=False, parents=[common_parser])
    schema_parser.add_argument(
        "--catalog", required=True, help="an existing one, such as spark_catalog"
    )
    schema_parser.add_argument("--schema", required=True)
    schema_parser.add_argument(
        "--location", help="the schema's folder, if no metastore knows it"
    )
    schema_parser.add_argument(
        "--identity", help="the user's email; default: the session's user"
    )
    for kind, tag in (("table", PROTECTED_TABLE_TAG), ("column", SUBJECT_COLUMN_TAG)):
        schema_parser.add_argument(
            f"--{kind}-tag-key", default=tag.key, help="default: %(default)s"
        )
        schema_parser.add_argument(
            f"--{kind}-tag-value",
            default=tag.value,
            help="default: %(default)s; blank: key only",
        )

    seed_parser = argparse.ArgumentParser(add_help=False)
    seed_parser.add_argument(
        "--csv-dir", required=True, help="folder of the three <table>.csv"
    )
    verify_parser = argparse.ArgumentParser(add_help=False)
    verify_parser.add_argument(
        "--patient", default=PROBE_PATIENT, help="the patient to look up"
    )

    parser = argparse.ArgumentParser(prog="rowguard", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name, action, summary, *parents) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        subparser.set_defaults(action=action)
        return subparser

    add_command(
        "seed",
        _seed,
        "load the CSV files and protect two copies",
        schema_parser,
        seed_parser,
    )
    add_command(
        "verify",
        _verify,
        "compare the base tables with their protected copies",
        schema_parser,
        verify_parser,
    )
    seed_and_verify_parser = add_command(
        "seed-and-verify",
        _seed_and_verify,
        "load, then verify",
        schema_parser,
        seed_parser,
        verify_parser,
    )
    seed_and_verify_parser.add_argument(
        "--report-dir", required=True, help="folder to store the results in"
    )
    add_command(
        "sql", _run_sql_command, "query a loaded schema as one user", schema_parser
    ).add_argument("query")
    _add_plan_subcommands(
        add_command(
            "run", _run_plan, "run a ready-made plan on a folder of Parquet tables"
        ),
        common_parser,
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and print its results.

    On a rowguard or Spark analysis error, print a one-line message and return exit code 1.
    """
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("rowguard").setLevel(logging.INFO)
    try:
        for title, df in args.action(open_session(args.master), args).items():
            print(title)
            df.show(args.show, truncate=60)
    except (RowguardError, AnalysisException) as error:
        print("rowguard:", str(error).strip().partition("\n")[0], file=sys.stderr)
        return 1
    return 0
