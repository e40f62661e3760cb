"""The command line: run or resume the study, redo one of its steps, or run any other job."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from wardspan.config import CHAIN_MODES, EARLY_DEATH_RULES, PROTOCOL_CONFIG, StudyConfig
from wardspan.plans.resume import STAGES, resume_study
from wardspan.plans.study import DEFAULT_NAMESPACE, StepFailed, Study
from wardspan.session import build_session
from wardspan.sources import files
from wardspan.sources.csv_files import write_csv
from wardspan.sources.jdbc import Database
from wardspan.sources.scratch import materialize
from wardspan.sources.tables import Namespace, Source

logger = logging.getLogger(__name__)

# Read the secret from the environment, since command-line arguments are visible in process lists.
PSEUDONYM_KEY_ENV_VAR = "PSEUDONYM_KEY"

_JOB_PACKAGES = (
    "plans",
    "vocabulary",
    "stays",
    "glucose",
    "cohort",
    "exports",
    "reports",
    "quality",
    "updates",
    "streaming",
    "models",
)
_SOURCE_HELP = "a folder of Parquet tables, catalog:NAMESPACE, or database (set in the environment)"
_CONFIG_OPTIONS = {
    "gap_hours": {"type": float, "help": "longest pause within a stay"},
    "rate_min_threshold": {
        "type": float,
        "help": "charted minutes per hour that mean ICU care",
    },
    "rate_raw_threshold": {
        "type": float,
        "help": "measurement rows per hour that mean ICU care",
    },
    "min_types_threshold": {
        "type": int,
        "help": "distinct measurement codes that both rates need",
    },
    "chain_mode": {
        "choices": CHAIN_MODES,
        "help": "which earlier end a visit is compared with",
    },
    "count_measurements_once": {
        "action": "store_true",
        "help": "don't multiply rows by visits",
    },
    "early_death": {
        "choices": EARLY_DEATH_RULES,
        "help": "survival time of a death before index",
    },
}


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover all jobs that run directly against a source, keyed by name."""
    modules = (
        import_module(f"wardspan.{package}.queries") for package in _JOB_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def parse_source(value: str) -> Source:
    """Parse a ``--source`` argument into a database, catalog namespace or directory path."""
    if value == "database":
        return Database.from_environment()
    if value.startswith("catalog:"):
        return Namespace(value.removeprefix("catalog:"))
    return value


def _config(arguments: argparse.Namespace) -> StudyConfig:
    return StudyConfig(**{name: getattr(arguments, name) for name in _CONFIG_OPTIONS})


def _create_study(spark: SparkSession, arguments: argparse.Namespace) -> Study:
    source = parse_source(arguments.source) if arguments.source else None
    return Study(spark, source, _config(arguments), arguments.output, arguments.chains)


def _run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    study = _create_study(spark, arguments)
    if arguments.resume:
        resume_study(
            study, [name for name in STAGES if arguments.cohort or name != "icu_cohort"]
        )
        study.publish(arguments.publish)
    else:
        study.run(arguments.cohort, arguments.publish).show(truncate=False)


def _step(spark: SparkSession, arguments: argparse.Namespace) -> None:
    STAGES[arguments.name].build(_create_study(spark, arguments))


def _publish(spark: SparkSession, arguments: argparse.Namespace) -> None:
    study = Study(spark, None, output=arguments.output, chain_file=arguments.chains)
    if arguments.database:
        study.publish_to_database(Database.from_environment(), arguments.namespace)
    else:
        study.publish(arguments.namespace)


def _job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job = jobs()[arguments.name]
    output_dir = files.join(arguments.output, arguments.name)
    options = {
        "config": _config(arguments),
        "output": output_dir,
        "chain_file": arguments.chains,
        "key": os.environ.get(PSEUDONYM_KEY_ENV_VAR),
    }
    kwargs = {
        name: options[name]
        for name in options.keys() & inspect.signature(job).parameters
    }
    result = job(spark, parse_source(arguments.source), **kwargs)
    result_path = files.join(output_dir, "result")
    write_csv(materialize(result), result_path)
    logger.info("Wrote %s", result_path)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="wardspan", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=help_text, formatter_class=argparse.ArgumentDefaultsHelpFormatter
        )
        command_parser.set_defaults(handler=handler)
        command_parser.add_argument(
            "--output", required=True, help="folder of the outputs"
        )
        command_parser.add_argument(
            "--chains", metavar="CSV", help="a chain table that was made elsewhere"
        )
        return command_parser

    run = add_command("run", _run, "run the whole study")
    run.add_argument(
        "--cohort",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="build the cohort",
    )
    run.add_argument(
        "--publish", metavar="NAMESPACE", help="also publish the chain table"
    )
    run.add_argument(
        "--resume", action="store_true", help="keep outputs that are up to date"
    )
    step = add_command("step", _step, "redo one step from the outputs before it")
    step.add_argument("name", choices=STAGES)
    job = add_command("job", _job, "run any job and write CSV to OUTPUT/NAME/result")
    job.add_argument(
        "name", choices=jobs(), metavar="NAME", help="as listed by the jobs command"
    )
    for subparser in (run, step, job):
        subparser.add_argument(
            "--source", required=subparser is not step, help=_SOURCE_HELP
        )
        for name, options in _CONFIG_OPTIONS.items():
            flag = "--" + name.replace("_", "-")
            subparser.add_argument(
                flag, default=getattr(PROTOCOL_CONFIG, name), **options
            )
    publish = add_command("publish", _publish, "publish a written chain table")
    publish.add_argument("--namespace", default=DEFAULT_NAMESPACE)
    publish.add_argument(
        "--database", action="store_true", help="in place of Spark's catalog"
    )
    subparsers.add_parser("jobs", help="list the jobs")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit status."""
    arguments = build_parser().parse_args(argv)
    if arguments.command == "jobs":
        for name, job in jobs().items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("wardspan").setLevel(logging.INFO)
    try:
        arguments.handler(SparkSession.getActiveSession() or build_session(), arguments)
    except StepFailed as error:
        logger.error("%s", error)
        return 1
    return 0
