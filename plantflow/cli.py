"""Run the manufacturing lakehouse's pipeline, jobs, reports and streams."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from plantflow.config import ConfigError, PipelineConfig, load_config
from plantflow.jobs import LAKEHOUSE_JOBS, REPORTS, STREAMS, WAREHOUSE_JOBS, Job
from plantflow.monitoring.runs import run_history
from plantflow.operators.frames import row_counts
from plantflow.plans.exports import RunExports
from plantflow.plans.feeds import FedLayers
from plantflow.plans.medallion import Medallion, RunSuperseded, StageFailed
from plantflow.plans.silver import recent_rule_counts
from plantflow.session import build_session
from plantflow.sources.exports import read_export_files
from plantflow.sources.folder import FolderSource
from plantflow.storage.compaction import compact_files
from plantflow.storage.tables import stored_row_counts
from plantflow.storage.versions import unused_folders
from plantflow.streaming.landing import CheckpointLost, Landing
from plantflow.streaming.upserts import UpsertStream

# String parsers for job parameters, keyed by the type of the parameter's default value.
_PARAMETER_PARSERS = {int: int, float: float, date: date.fromisoformat}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return the process exit code."""
    arguments = _build_parser().parse_args(argv)
    if arguments.action is _list:
        _list()
        return 0

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("plantflow").setLevel(logging.INFO)
    spark = build_session(arguments.master, dict(arguments.conf))
    try:
        result_df = arguments.action(spark, arguments)
    except (CheckpointLost, ConfigError, RunSuperseded) as error:
        print(error, file=sys.stderr)
        return 2
    except StageFailed as failure:
        logging.getLogger(__name__).exception(
            "%s; continue it with --resume %s", failure, failure.run_id
        )
        return 1

    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(
            arguments.rows, truncate=0 if arguments.action is _unused else 40
        )
    return 0


def _list() -> None:
    """List the available jobs and reports."""
    for command, jobs in (
        ("job", LAKEHOUSE_JOBS | WAREHOUSE_JOBS),
        ("report", REPORTS),
    ):
        for name, job in jobs.items():
            defaults = "".join(
                f" [{parameter}={default}]"
                for parameter, default in _get_job_defaults(job).items()
            )
            print(f"{command} {name}{defaults}\n    {job.__doc__.splitlines()[0]}")


def _run(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Run the pipeline from the source through bronze, silver and gold to the warehouse."""
    medallion = Medallion(spark, load_config(arguments.config))
    return medallion.log(medallion.run(arguments.resume, arguments.date)).orderBy(
        "ended_at"
    )


def _bronze(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Load bronze and archive its expired rows, without building the other layers."""
    return stored_row_counts(
        Medallion(spark, load_config(arguments.config)).load_bronze(arguments.date)
    )


def _compact(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Compact the batches of a stream's keyed table or the small files of a partitioned table."""
    config = load_config(arguments.config)
    lake = config.open_lakehouse(spark)
    stream = (
        STREAMS[arguments.name](lake, _open_stored_layers(spark, config))
        if arguments.name in STREAMS
        else None
    )
    if isinstance(stream, UpsertStream):
        stream.table.compact()
        return stored_row_counts([stream.table.batches])
    table = lake.table(arguments.name)
    table.register()
    columns = spark.catalog.listColumns(table.qualified_name) if table.exists() else []
    if not (partition_by := [column.name for column in columns if column.isPartition]):
        raise ConfigError(
            f"{arguments.name} is neither a stream with a keyed table nor a partitioned table"
        )
    return compact_files(
        lake.table(table.name, partition_by), arguments.file_megabytes * 2**20
    )


def _unused(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """List the folders of superseded table versions, which are safe to delete while no job is running."""
    config = load_config(arguments.config)
    storage_configs = filter(None, (config.lakehouse, config.warehouse))
    folders = [
        (folder,)
        for storage in storage_configs
        for folder in unused_folders(spark, storage.location)
    ]
    return spark.createDataFrame(folders, "folder string")


def _history(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Show the pipeline run history and the status of each run."""
    return run_history(load_config(arguments.config).open_lakehouse(spark))


def _rules(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Show the latest validation rule counts alongside those of the previous run."""
    return recent_rule_counts(
        load_config(arguments.config).open_lakehouse(spark), arguments.rows
    )


def _exports(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Load text files exported by offline terminals."""
    exports = RunExports(load_config(arguments.config).open_lakehouse(spark))
    exports.load(read_export_files(spark, arguments.files))
    return row_counts(
        {"loaded": exports.loaded.read(), "rejected": exports.rejected.read()}
    )


def _job(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Run one job on the lakehouse or the warehouse."""
    config = load_config(arguments.config)
    job = (LAKEHOUSE_JOBS | WAREHOUSE_JOBS)[arguments.name]
    target = (
        config.open_warehouse(spark)
        if arguments.name in WAREHOUSE_JOBS
        else config.open_lakehouse(spark)
    )
    parameters = _parse_job_parameters(job, arguments.set)
    if "quarantine_undecided" in inspect.signature(job).parameters:
        parameters["quarantine_undecided"] = config.quarantine_undecided
    return job(spark, _open_stored_layers(spark, config), target, **parameters)


def _report(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Compute a report from a lakehouse or directly from a source folder."""
    if arguments.source:
        data = FolderSource(spark, arguments.source)
    else:
        data = _open_stored_layers(spark, load_config(arguments.config))
    report = REPORTS[arguments.name]
    return report(spark, data, **_parse_job_parameters(report, arguments.set))


def _stream(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Incrementally update a table from files arriving in a landing folder."""
    config = load_config(arguments.config)
    stream = STREAMS[arguments.name](
        config.open_lakehouse(spark), _open_stored_layers(spark, config)
    )
    stream.start(Landing(arguments.landing, arguments.interval)).awaitTermination()
    return stream.read()


def _open_stored_layers(spark: SparkSession, config: PipelineConfig) -> FedLayers:
    return FedLayers(
        config.open_lakehouse(spark), config.open_source(spark), config.feeds
    )


def _get_job_defaults(job: Job) -> dict[str, object]:
    parameters = inspect.signature(job).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if type(parameter.default) in _PARAMETER_PARSERS
    }


def _parse_job_parameters(
    job: Job, overrides: Sequence[tuple[str, str]]
) -> dict[str, object]:
    defaults = _get_job_defaults(job)
    try:
        return {
            name: _PARAMETER_PARSERS[type(defaults[name])](text)
            for name, text in overrides
        }
    except (KeyError, ValueError) as error:
        raise ConfigError(
            f"{job.__name__} cannot take {error}; its parameters are {list(defaults)}"
        ) from error


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )
    common.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        help="a Spark setting as KEY=VALUE",
    )
    common.add_argument(
        "--output", help="write the whole result as Parquet to this new folder"
    )
    common.add_argument(
        "--rows", type=int, default=20, help="how many rows to show without --output"
    )

    parser = argparse.ArgumentParser(prog="plantflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help=_list.__doc__).set_defaults(action=_list)

    def add_command(
        name: str, action: Job, needs_config: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__, parents=[common]
        )
        subparser.set_defaults(action=action)
        if needs_config:
            subparser.add_argument(
                "--config", required=True, help="the pipeline's JSON configuration file"
            )
        return subparser

    run_parser = add_command("run", _run)
    compact_parser = add_command("compact", _compact)
    run_parser.add_argument(
        "--resume", metavar="RUN_ID", help="finish this run instead of starting one"
    )
    for load_parser in (run_parser, add_command("bronze", _bronze)):
        load_parser.add_argument(
            "--date",
            type=date.fromisoformat,
            default=date.today(),
            help="the day of retention's count",
        )
    compact_parser.add_argument("name", help="a stream or a table of the lakehouse")
    compact_parser.add_argument(
        "--file-megabytes",
        type=int,
        default=128,
        help="the size that merged files aim at",
    )
    add_command("unused", _unused)
    add_command("history", _history)
    add_command("rules", _rules)
    add_command("exports", _exports).add_argument(
        "files", help="a file, a folder or a pattern"
    )

    job_parser = add_command("job", _job)
    report_parser = add_command("report", _report, needs_config=False)
    for command_parser, choices in (
        (job_parser, LAKEHOUSE_JOBS | WAREHOUSE_JOBS),
        (report_parser, REPORTS),
    ):
        command_parser.add_argument(
            "name",
            choices=choices,
            metavar="NAME",
            help="one of those that `list` shows",
        )
        command_parser.add_argument(
            "--set",
            type=_setting,
            action="append",
            default=[],
            help="a parameter as NAME=VALUE",
        )
    source_group = report_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--config", help="read the lakehouse that this configuration file names"
    )
    source_group.add_argument(
        "--source", help="read this folder of Parquet source tables"
    )

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--landing",
        required=True,
        help="the folder with one subfolder of files per table",
    )
    stream_parser.add_argument(
        "--interval",
        help="such as '1 minute'; without it, take what has arrived and stop",
    )
    return parser


def _setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form KEY=VALUE")
    return name, value
