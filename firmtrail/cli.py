"""Command-line interface with one command per job or step, for scheduled or manual runs.

Every command is safe to rerun and exits with status 1 on failure, so a scheduler can alert.
"""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date, datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from firmtrail.catalog import QUERIES, STREAMS
from firmtrail.jobs.deliveries import ingest_deliveries
from firmtrail.jobs.refresh import RECORD_TABLES, refresh_in_steps, table_changes
from firmtrail.jobs.runs import RunStatus, Workspace
from firmtrail.jobs.warehouse import SERVED_LAYERS, table_sizes
from firmtrail.reporting import Report, build_report
from firmtrail.serving import dashboard
from firmtrail.session import get_session
from firmtrail.sources.discovery import discover_links
from firmtrail.sources.families import FAMILY_BY_NAME, Family
from firmtrail.sources.landing import read_declared_files, read_landed_files
from firmtrail.sources.tables import read_table, read_table_at, read_tables
from firmtrail.storage.scratch import materialize
from firmtrail.streaming.ingest import DownloadStream

MAX_DISPLAY_ROWS = 50

# Each option is passed to the query as the keyword argument named by `dest`.
QUERY_OPTIONS = {
    "--term": {
        "dest": "terms",
        "action": "append",
        "help": "a code or a piece of a name to find",
    },
    "--region": {"dest": "regions", "action": "append", "help": "only this region"},
    "--quarter": {
        "dest": "year_quarter",
        "type": int,
        "help": "year and quarter, such as 20262",
    },
    "--year": {"dest": "fiscal_year", "type": int, "help": "the fiscal year"},
    "--company": {"dest": "registry_code", "help": "only the company with this code"},
    "--date": {
        "dest": "dates",
        "action": "append",
        "type": date.fromisoformat,
        "help": "a day",
    },
    "--now": {
        "dest": "now",
        "type": datetime.fromisoformat,
        "help": "UTC time to take ages at",
    },
    "--cutoff": {
        "dest": "cutoffs",
        "action": "append",
        "type": datetime.fromisoformat,
        "help": "first take only the records retrieved before this UTC time",
    },
}
ARGUMENTS = {
    **QUERY_OPTIONS,
    "--root": {
        "required": True,
        "help": "shared folder that holds everything the jobs keep",
    },
    "--earlier": {
        "help": "folder with the manifest, stored files and check log of earlier times"
    },
    "--header-names": {
        "type": Path,
        "help": "JSON file that maps publishers' headers to fields",
    },
    "--downloads": {
        "required": True,
        "help": "Parquet table, or folder of <source>/<file>",
    },
    "--declarations": {
        "help": "Parquet table of what the downloader says of each landed file"
    },
    "--sections": {"required": True, "help": "the sector list, as Parquet or CSV"},
    "--family": {
        "action": "append",
        "choices": FAMILY_BY_NAME,
        "help": "only this family",
    },
    "--source": {"action": "append", "help": "only this source"},
    "--years": {
        "nargs": "+",
        "type": int,
        "help": "only these fiscal years' element files",
    },
    "--force": {"action": "store_true", "help": "convert finished snapshots again"},
    "--strict": {"action": "store_true", "help": "fail on a rejected row"},
    "--in-full": {
        "action": "store_true",
        "help": "keep no table from the previous build",
    },
    "--keep-going": {
        "action": "store_true",
        "help": "go on after an incomplete download",
    },
    "--take-over": {
        "action": "store_true",
        "help": "start although a killed run holds the lease",
    },
    "--despite-checks": {
        "action": "store_true",
        "help": "serve a build that failed its checks",
    },
    "--keep": {"type": int, "default": 2, "help": "how many versions stay readable"},
    "--interval": {
        "help": "keep running, with a batch this often, such as '5 minutes'"
    },
    "--files-per-batch": {
        "type": int,
        "help": "work off a backlog in batches of this size",
    },
    "--out": {"help": "new folder to write the result to, as Parquet"},
    "pages": {"help": "Parquet table of fetched publisher pages"},
    "family": {"choices": FAMILY_BY_NAME},
    "query": {"choices": QUERIES, "metavar": "QUERY", "help": "one of: %(choices)s"},
    "stream": {"choices": STREAMS},
    "folder": {},
}


def discover(spark: SparkSession, args: Namespace) -> bool:
    """Find the current download links on the publishers' pages."""
    links = discover_links(
        read_table_at(spark, args.pages, "publisher_pages"), args.years
    )
    return _output_report(
        build_report(links, "Required links that pages lack", "is_missing"), args.out
    )


def register(spark: SparkSession, args: Namespace) -> bool:
    """Store new file versions and log every download."""
    report = _create_workspace(spark, args).register(
        _read_downloads(spark, args), _resolve_families(args), args.years
    )
    outcomes = report.rows.selectExpr(
        "outcome", "content_length IS NOT NULL AS has_declared_length"
    )
    return _output_report(
        Report(outcomes.groupBy(outcomes.columns).count(), report.n_failures)
    )


def ingest(spark: SparkSession, args: Namespace) -> bool:
    """Register, verify, convert and catalogue deliveries, and report the outcome of each."""
    workspace = _create_workspace(spark, args)
    downloads = _read_downloads(spark, args)
    return _output_report(
        ingest_deliveries(workspace, downloads, _resolve_families(args), args.years),
        args.out,
    )


def verify(spark: SparkSession, args: Namespace) -> bool:
    """Verify the checksums of stored files against the manifest."""
    return _output_report(_create_workspace(spark, args).verify(), args.out)


def convert(spark: SparkSession, args: Namespace) -> bool:
    """Convert pending snapshots and write them to the lake."""
    workspace = _create_workspace(spark, args)
    workspace.convert(sources=args.source, force=args.force)
    return _output_skipped_files(workspace.lake.file_audit(), args.out)


def convert_folder(spark: SparkSession, args: Namespace) -> bool:
    """Register and convert files directly from <folder>/<source>/<snapshot>/<file>."""
    workspace = _create_workspace(spark, args)
    family = FAMILY_BY_NAME[args.family]
    return _output_skipped_files(
        workspace.convert_folder(args.folder, family, force=args.force), args.out
    )


def build(spark: SparkSession, args: Namespace) -> bool:
    """Build and validate all models from the lake."""
    build_result = _create_workspace(spark, args).build(
        _read_sections(spark, args), args.strict, args.in_full
    )
    build_result.checks().show(truncate=False)
    return build_result.is_sound


def publish(spark: SparkSession, args: Namespace) -> bool:
    """Publish the marts from the latest build to the serving layer."""
    serving_version = _create_workspace(spark, args).publish(args.despite_checks)
    return _output_report(Report(table_sizes(serving_version, SERVED_LAYERS)))


def refresh(spark: SparkSession, args: Namespace) -> bool:
    """Refresh the warehouse from a folder of input tables and report change counts."""
    read_input = partial(read_table, spark, args.folder)
    build_result = refresh_in_steps(
        Workspace(spark, args.root), read_input, args.cutoffs or ()
    )
    return (
        _output_report(Report(table_changes(build_result)), args.out)
        and build_result.is_sound
    )


def export(spark: SparkSession, args: Namespace) -> bool:
    """Export all dashboard panels using only the published marts."""
    workspace = Workspace(spark, args.root)
    filters = dashboard.Choices(
        args.regions or (), args.year_quarter, args.fiscal_year, args.terms or ()
    )
    panels = dashboard.export_panels(
        workspace.serving.current(), filters, workspace.exports
    )
    return _output_report(Report(dashboard.unpivot_panels(panels)), args.out)


def audit_privacy(spark: SparkSession, args: Namespace) -> bool:
    """Scan the lake and warehouse for private individuals in a folder of unfiltered records."""
    records = read_tables(spark, args.folder, *RECORD_TABLES)
    return _output_report(Workspace(spark, args.root).audit_privacy(records), args.out)


def freshness(spark: SparkSession, args: Namespace) -> bool:
    """Report how recently each source was checked and changed."""
    return _output_report(_create_workspace(spark, args).freshness(args.now), args.out)


def run(spark: SparkSession, args: Namespace) -> bool:
    """Register, verify, convert, build, publish and report freshness."""
    status = _create_workspace(spark, args).run(
        _read_downloads(spark, args),
        _read_sections(spark, args),
        families=_resolve_families(args),
        years=args.years,
        keep_going=args.keep_going,
        strict=args.strict,
        take_over=args.take_over,
    )
    return _output_run_status(status, args.out)


def rebuild(spark: SparkSession, args: Namespace) -> bool:
    """Reconvert every stored file and rebuild all tables."""
    status = _create_workspace(spark, args).rebuild(
        _read_sections(spark, args), args.take_over
    )
    return _output_run_status(status, args.out)


def unused(spark: SparkSession, args: Namespace) -> bool:
    """List folders from old versions and aborted attempts that are safe to delete."""
    for folder in _create_workspace(spark, args).unused_folders(args.keep):
        print(folder)
    return True


def stream(spark: SparkSession, args: Namespace) -> bool:
    """Stream Parquet files from a landing folder into a table."""
    if STREAMS[args.stream] is DownloadStream:
        streaming_job = DownloadStream(
            spark, args.root, _earlier(spark, args), _header_names(args)
        )
    else:
        streaming_job = STREAMS[args.stream](spark, args.root)
    streaming_job.start(
        args.folder, args.files_per_batch, args.interval
    ).awaitTermination()
    return True


def query(spark: SparkSession, args: Namespace) -> bool:
    """Run one query on the input tables or the published marts in a folder."""
    param_names = (option["dest"] for option in QUERY_OPTIONS.values())
    kwargs = {
        name: getattr(args, name)
        for name in param_names
        if getattr(args, name) is not None
    }
    try:
        inspect.signature(QUERIES[args.query]).bind(spark, args.folder, **kwargs)
    except TypeError as error:
        raise SystemExit(f"{args.query}: {error}") from error
    return _output_report(
        Report(QUERIES[args.query](spark, args.folder, **kwargs)), args.out
    )


WORKSPACE_OPTIONS = ("--root", "--earlier", "--header-names")
DOWNLOAD_OPTIONS = ("--downloads", "--declarations", "--family", "--years")
COMMANDS = {
    discover: ("pages", "--years", "--out"),
    register: (*WORKSPACE_OPTIONS, *DOWNLOAD_OPTIONS),
    ingest: (*WORKSPACE_OPTIONS, *DOWNLOAD_OPTIONS, "--out"),
    verify: (*WORKSPACE_OPTIONS, "--out"),
    convert: (*WORKSPACE_OPTIONS, "--source", "--force", "--out"),
    convert_folder: (*WORKSPACE_OPTIONS, "family", "folder", "--force", "--out"),
    build: (*WORKSPACE_OPTIONS, "--sections", "--strict", "--in-full"),
    publish: (*WORKSPACE_OPTIONS, "--despite-checks"),
    refresh: ("--root", "folder", "--cutoff", "--out"),
    export: ("--root", "--region", "--quarter", "--year", "--term", "--out"),
    audit_privacy: ("--root", "folder", "--out"),
    freshness: (*WORKSPACE_OPTIONS, "--now", "--out"),
    run: (
        *WORKSPACE_OPTIONS,
        *DOWNLOAD_OPTIONS,
        "--sections",
        "--keep-going",
        "--strict",
        "--take-over",
        "--out",
    ),
    rebuild: (*WORKSPACE_OPTIONS, "--sections", "--take-over", "--out"),
    unused: (*WORKSPACE_OPTIONS, "--keep"),
    stream: (*WORKSPACE_OPTIONS, "stream", "folder", "--files-per-batch", "--interval"),
    query: ("query", "folder", *QUERY_OPTIONS, "--out"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    parser = ArgumentParser(prog="firmtrail", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, arguments in COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("firmtrail").setLevel(logging.INFO)
    return (
        0 if args.command(SparkSession.getActiveSession() or get_session(), args) else 1
    )


def _create_workspace(spark: SparkSession, args: Namespace) -> Workspace:
    return Workspace(spark, args.root, _earlier(spark, args), _header_names(args))


def _earlier(spark: SparkSession, args: Namespace) -> dict[str, DataFrame]:
    table_names = ("manifest", "stored_files", "check_log") if args.earlier else ()
    return read_tables(spark, args.earlier, *table_names)


def _header_names(args: Namespace) -> dict[str, str] | None:
    return json.loads(args.header_names.read_bytes()) if args.header_names else None


def _read_downloads(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.downloads.rstrip("/").endswith(".parquet"):
        return read_table_at(spark, args.downloads, "downloads")
    if args.declarations:
        return read_declared_files(
            args.downloads, spark.read.parquet(args.declarations)
        )
    return read_landed_files(spark, args.downloads)


def _read_sections(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_table_at(spark, args.sections, "sections")


def _resolve_families(args: Namespace) -> list[Family] | None:
    return [FAMILY_BY_NAME[name] for name in args.family] if args.family else None


def _output_report(report: Report, output_path: str | None = None) -> bool:
    """Write the report to Parquet or show a preview. Return True if it has no failures."""
    if output_path:
        report.rows.write.parquet(output_path)
    else:
        df = materialize(report.rows)
        df.show(MAX_DISPLAY_ROWS, truncate=False)
        if (n_rows := df.count()) > MAX_DISPLAY_ROWS:
            print(f"There are {n_rows} rows; --out writes them all.")
    return not report.n_failures


def _output_skipped_files(audit: DataFrame, output_path: str | None) -> bool:
    skipped_files = audit.filter("file_status <> 'ok'").select(
        "local_path", "file_status"
    )
    return _output_report(build_report(skipped_files, "Unreadable files"), output_path)


def _output_run_status(status: RunStatus, output_path: str | None) -> bool:
    print("Published." if status.is_published else "Not published.")
    return _output_report(status.failures, output_path)
