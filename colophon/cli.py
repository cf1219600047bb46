"""Command-line interface: one subcommand per job, plus ``report`` for the predefined reports."""

import inspect
from argparse import ArgumentParser, Namespace, _SubParsersAction
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from colophon import schema
from colophon.functions import rules
from colophon.functions.timetable import Timetable
from colophon.jobs import (
    backfill,
    compaction,
    drop_stores,
    history,
    load,
    quarantine,
    revisions,
    scheduled,
    screening,
    summaries,
    upkeep,
    withdrawal,
)
from colophon.jobs.ledgered_table import LedgeredTable
from colophon.operators import sketches
from colophon.operators.questions import DEFAULT_PHRASE, QUESTIONS, sort_answers
from colophon.plans import get_all_reports
from colophon.sources.books_table import (
    add_columns,
    attach_books_table,
    query_books,
    get_table_location,
)
from colophon.sources.catalogue import read_table
from colophon.sources.dump import read_dump
from colophon.streaming import feeds, totals
from colophon.streaming.files import stream_records
from colophon.streaming.summaries import read_drop_summaries, update_drop_summaries

Command = Callable[[SparkSession, Namespace], DataFrame | None]

_OPTION_HELP = {
    "dump": "JSON-lines files: a file, a folder or a pattern",
    "records": "Parquet files of landed records",
    "lines": "Parquet files of archived lines",
    "drops": "Parquet listing of the landing folder",
    "phrases": "Parquet files of watched phrases",
    "landing": "folder in which dump files land",
    "table": "name of the books table, such as library.books",
    "location": "folder of the table's files",
    "new-table": "name of the table to create",
    "new-location": "folder under which to write it",
    "into": "new folder for what this job writes",
    "target": "folder that this job keeps up to date",
    "checkpoint": "folder in which the stream notes how far it has come",
    "state": "folder for the ledger of loaded drops",
    "holding": "folder for the records of the drops that are held back",
    "side": "folder for the rows that are taken out of the table",
    "fields": "names and types, such as 'subjects array<string>, in_print boolean'",
    "retired": "folder, outside the store, for the files that are no longer needed",
    "dump-name": "name by which a retry recognises these records",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand. The master and all Spark settings come from ``spark-submit``."""
    parser = build_parser()
    options = parser.parse_args(argv)
    builder = SparkSession.builder.appName(f"colophon {options.name}")
    spark = (
        builder.enableHiveSupport() if options.metastore else builder
    ).getOrCreate()
    try:
        result_df = options.command(spark, options)
        if result_df is not None:
            _write_or_show(result_df, options)
    except (AnalysisException, FileExistsError, FileNotFoundError, ValueError) as exc:
        parser.exit(1, f"{parser.prog} {options.name}: {str(exc).splitlines()[0]}\n")


def _write_or_show(result_df: DataFrame, options: Namespace) -> None:
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.rows, truncate=False)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="colophon", description="Load, check and analyse book dumps."
    )
    parser.add_argument(
        "--metastore", action="store_true", help="keep tables in the Hive metastore"
    )
    commands = parser.add_subparsers(dest="name", required=True, metavar="COMMAND")

    command = _add_subcommand(
        commands, _load, "dump", "table", "location", cleanses=True
    )
    command.add_argument(
        "--merge", action="store_true", help="add only books that the table lacks"
    )

    command = _add_subcommand(commands, _answer, cleanses=True, prints=True)
    source_group = command.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--dump", help=_OPTION_HELP["dump"])
    source_group.add_argument("--table", help=_OPTION_HELP["table"])
    _add_optional_location_arg(command)
    command.add_argument(
        "--questions", type=int, nargs="+", choices=QUESTIONS, default=QUESTIONS
    )
    command.add_argument(
        "--phrase", default=DEFAULT_PHRASE, help="what question 1 looks for"
    )
    command.add_argument(
        "--cut-ties", action="store_true", help="one book, five authors and genres"
    )

    command = _add_subcommand(commands, _sql, "table", prints=True)
    _add_optional_location_arg(command)
    command.add_argument(
        "--view", default="books", help="what the statement calls the table"
    )
    command.add_argument("statement")

    command = _add_subcommand(commands, _report, prints=True)
    command.add_argument(
        "report", choices=sorted(get_all_reports()), metavar="NAME", help="%(choices)s"
    )
    command.add_argument(
        "--catalogue", required=True, help="folder of the five Parquet tables"
    )

    scheduled_args = ("records", "drops", "table", "location", "state")
    command = _add_subcommand(
        commands, _scheduled_load, *scheduled_args, cleanses=True, prints=True
    )
    command.add_argument(
        "--run-time", type=datetime.fromisoformat, help="UTC; by default, now"
    )
    _add_schedule_args(command)

    ledger_args = ("table", "location", "state")
    command = _add_subcommand(
        commands,
        _screened_load,
        "records",
        *ledger_args,
        "holding",
        cleanses=True,
        prints=True,
    )
    command.add_argument(
        "--max-resent-share", type=float, default=screening.MAX_RESENT_SHARE
    )
    command.add_argument(
        "--min-yield-ratio", type=float, default=screening.MIN_YIELD_RATIO
    )

    command = _add_subcommand(
        commands, _withdraw, "records", *ledger_args, cleanses=True
    )
    command.add_argument("--drop-ids", type=int, nargs="+", required=True)

    command = _add_subcommand(commands, _backfill, "records", *ledger_args, "side")
    limit_kwargs = {
        "type": int,
        "nargs": 3,
        "metavar": ("PAGE_THRESHOLD", "FIRST_YEAR", "LAST_YEAR"),
    }
    command.add_argument(
        "--old-limits", default=(), help="by default, the usual ones", **limit_kwargs
    )
    command.add_argument("--new-limits", required=True, **limit_kwargs)

    _add_optional_location_arg(_add_subcommand(commands, _widen, "table", "fields"))
    _add_file_size_args(_add_subcommand(commands, _upkeep, *ledger_args))
    _add_file_size_args(_add_subcommand(commands, _update_stores, "records", "target"))
    command = _add_subcommand(commands, _store_upkeep, "target", "retired")
    command.add_argument("--kind", choices=list(upkeep.STORE_KINDS), required=True)
    _add_file_size_args(command)

    _add_subcommand(commands, _merge_history, "records", "target")
    _add_subcommand(commands, _as_of, "target", prints=True).add_argument(
        "--drop-id", type=int, required=True
    )

    _add_optional_location_arg(
        _add_subcommand(commands, _compact, "table", "new-table", "new-location")
    )
    _add_subcommand(commands, _upsert, "records", "target")
    _add_optional_location_arg(
        _add_subcommand(
            commands,
            _refresh_summary,
            "records",
            "dump-name",
            "table",
            "target",
            cleanses=True,
        )
    )
    _add_subcommand(commands, _quarantine, "dump", "into", cleanses=True)
    _add_subcommand(commands, _audit_lines, "lines", "drops", "into", prints=True)

    stream_args = ("records", "target", "checkpoint")
    _add_subcommand(commands, _ingest, "landing", "target", "checkpoint", cleanses=True)
    _add_subcommand(commands, _title_alerts, *stream_args, "phrases", cleanses=True)
    _add_subcommand(commands, _first_deliveries, *stream_args)
    _add_subcommand(commands, _sketch_drops, *stream_args, prints=True)
    command = _add_subcommand(commands, _distinct_values, "target", prints=True)
    command.add_argument(
        "--drop-range", type=int, nargs=2, required=True, metavar=("FIRST", "LAST")
    )
    _add_subcommand(commands, _author_counts, *stream_args, cleanses=True, prints=True)
    _add_subcommand(commands, _yearly_report, *stream_args, cleanses=True, prints=True)
    _add_schedule_args(
        _add_subcommand(commands, _edit_windows, *stream_args, "drops", prints=True)
    )
    return parser


def _add_subcommand(
    commands: _SubParsersAction,
    handler: Command,
    *required_options: str,
    cleanses: bool = False,
    prints: bool = False,
) -> ArgumentParser:
    """Add a subcommand, deriving its name and help text from the handler's name and docstring."""
    name = handler.__name__[1:].replace("_", "-")
    summary = inspect.getdoc(handler)
    parser = commands.add_parser(name, help=summary, description=summary)
    parser.set_defaults(command=handler)
    for option in required_options:
        parser.add_argument(f"--{option}", required=True, help=_OPTION_HELP[option])
    if cleanses:
        group = parser.add_argument_group("cleansing")
        group.add_argument(
            "--rules", nargs="+", choices=rules.RULE_NAMES, default=rules.RULE_NAMES
        )
        group.add_argument("--page-threshold", type=int, default=rules.PAGE_THRESHOLD)
        group.add_argument("--first-year", type=int, default=rules.FIRST_YEAR)
        group.add_argument("--last-year", type=int, default=rules.LAST_YEAR)
    if prints:
        group = parser.add_argument_group("result")
        group.add_argument(
            "--rows", type=int, default=200, help="how many rows to print"
        )
        group.add_argument(
            "--output", help="write all rows to this new Parquet folder instead"
        )
    return parser


def _add_optional_location_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--location", help="the table's folder, if no metastore knows it"
    )


def _add_file_size_args(parser: ArgumentParser) -> None:
    parser.add_argument("--small-file-bytes", type=int, default=upkeep.SMALL_FILE_BYTES)
    parser.add_argument(
        "--target-file-bytes", type=int, default=upkeep.TARGET_FILE_BYTES
    )


def _add_schedule_args(parser: ArgumentParser) -> None:
    defaults = Timetable()
    parser.add_argument(
        "--first-run", type=datetime.fromisoformat, default=defaults.first_run
    )
    parser.add_argument(
        "--interval-hours", type=float, default=defaults.interval / timedelta(hours=1)
    )


def _rules(options: Namespace) -> rules.Rules:
    return rules.book_rules(
        options.rules, options.page_threshold, options.first_year, options.last_year
    )


def _build_schedule(options: Namespace) -> Timetable:
    return Timetable(options.first_run, timedelta(hours=options.interval_hours))


def _get_file_sizes(options: Namespace) -> tuple[int, int]:
    return options.small_file_bytes, options.target_file_bytes


def _resolve_table(spark: SparkSession, options: Namespace) -> str:
    """Return the table name, first registering the table if a location was given."""
    if options.location:
        attach_books_table(spark, options.table, options.location)
    return options.table


def _read_records(spark: SparkSession, options: Namespace) -> DataFrame:
    return read_table(spark, options.records, schema.RECORDS_SCHEMA)


def _read_drops(spark: SparkSession, options: Namespace) -> DataFrame:
    return read_table(spark, options.drops, schema.DROPS_SCHEMA)


def _open_ledgered_table(spark: SparkSession, options: Namespace) -> LedgeredTable:
    return LedgeredTable(spark, options.table, options.location, options.state)


def _load(spark: SparkSession, options: Namespace) -> None:
    """Cleanse dump files and append their books to the table."""
    job = load.merge_records if options.merge else load.load_records
    table_args = (options.table, options.location)
    job(
        load.read_dump_for_table(spark, options.dump, *table_args),
        *table_args,
        _rules(options),
    )


def _answer(spark: SparkSession, options: Namespace) -> DataFrame:
    """Answer the six catalogue questions, or some of them, from dump files or from the table."""
    question_args = (options.questions, options.phrase, not options.cut_ties)
    if options.dump:
        answers = load.answer_from_dump(
            spark, options.dump, *question_args, _rules(options)
        )
    else:
        answers = load.answer_from_table(
            spark, _resolve_table(spark, options), *question_args
        )
    return answers if options.output else sort_answers(answers)


def _sql(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a SQL statement against the books table."""
    return query_books(
        spark.table(_resolve_table(spark, options)), options.statement, options.view
    )


def _report(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a predefined report on a catalogue directory."""
    return get_all_reports()[options.report](spark, options.catalogue)


def _scheduled_load(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load the listed drops that are due and not yet loaded, and print the run history."""
    scheduled.load_due_drops(
        _read_records(spark, options),
        _read_drops(spark, options),
        options.table,
        options.location,
        options.state,
        options.run_time or datetime.now(UTC),
        _build_schedule(options),
        _rules(options),
    )
    return scheduled.build_run_report(spark, options.state)


def _screened_load(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load new drops that pass quality checks, quarantine the rest, and print all verdicts."""
    screening.screen_and_load_drops(
        _open_ledgered_table(spark, options),
        _read_records(spark, options),
        options.holding,
        options.max_resent_share,
        options.min_yield_ratio,
        _rules(options),
    )
    return screening.read_drop_verdicts(spark, options.state)


def _withdraw(spark: SparkSession, options: Namespace) -> None:
    """Roll back loaded drops by removing their books from the table."""
    table = _open_ledgered_table(spark, options)
    records = _read_records(spark, options)
    withdrawal.withdraw_drops(table, records, options.drop_ids, _rules(options))


def _upkeep(spark: SparkSession, options: Namespace) -> None:
    """Compact the table's small files and its ledger, and retire superseded files."""
    _resolve_table(spark, options)
    print(
        upkeep.maintain_table(
            _open_ledgered_table(spark, options), *_get_file_sizes(options)
        )
    )


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Backfill books that pass the new thresholds, and quarantine rows that now fail them."""
    _resolve_table(spark, options)
    table = _open_ledgered_table(spark, options)
    records = _read_records(spark, options)
    old_limits = backfill.Limits(*options.old_limits)
    new_limits = backfill.Limits(*options.new_limits)
    backfill.backfill_table(table, records, old_limits, new_limits, options.side)


def _widen(spark: SparkSession, options: Namespace) -> None:
    """Add dump fields to the table schema as new columns, which later loads populate."""
    add_columns(spark, _resolve_table(spark, options), options.fields)


def _update_stores(spark: SparkSession, options: Namespace) -> None:
    """Add new drops to the first-drop, history, summary and totals stores, and run maintenance."""
    drop_stores.update_stores(_read_records(spark, options), options.target)
    reports = upkeep.maintain_stores(spark, options.target, *_get_file_sizes(options))
    for store_name, report in reports.items():
        print(f"{store_name}: {report}")


def _store_upkeep(spark: SparkSession, options: Namespace) -> None:
    """Compact the small files in one job's target, and retire obsolete files."""
    store_args = (options.target, options.kind, options.retired)
    print(upkeep.maintain_store(spark, *store_args, *_get_file_sizes(options)))


def _merge_history(spark: SparkSession, options: Namespace) -> None:
    """Merge records into the version history."""
    history.merge_history(_read_records(spark, options), options.target)


def _as_of(spark: SparkSession, options: Namespace) -> DataFrame:
    """Read the catalogue from its version history as of a given drop."""
    return history.read_records_as_of(spark, options.target, options.drop_id)


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Write the table's distinct rows to a new table partitioned by year."""
    table = _resolve_table(spark, options)
    compaction.compact_books_table(
        spark, table, options.new_table, options.new_location
    )
    print(f"{options.new_table} is at {get_table_location(spark, options.new_table)}")


def _upsert(spark: SparkSession, options: Namespace) -> None:
    """Upsert records into the table of current record versions."""
    revisions.upsert_revisions(_read_records(spark, options), options.target)


def _refresh_summary(spark: SparkSession, options: Namespace) -> None:
    """Add new records to the per-author summary, initialising it from the table if needed."""
    summaries.create_author_summary(
        spark.table(_resolve_table(spark, options)), options.target
    )
    summaries.refresh_author_summary(
        _read_records(spark, options),
        options.target,
        options.dump_name,
        _rules(options),
    )


def _sketch_drops(spark: SparkSession, options: Namespace) -> DataFrame:
    """Update the per-drop sketches with newly landed records, and print estimated author growth."""
    update_drop_summaries(
        stream_records(spark, options.records), options.target, options.checkpoint
    )
    return sketches.estimate_author_growth(read_drop_summaries(spark, options.target))


def _distinct_values(spark: SparkSession, options: Namespace) -> DataFrame:
    """Estimate the distinct keys, titles and authors in a range of drops, from their sketches."""
    return sketches.estimate_distinct_between(
        read_drop_summaries(spark, options.target), *options.drop_range
    )


def _quarantine(spark: SparkSession, options: Namespace) -> None:
    """Split dump files into books and rejected records with their reasons."""
    quarantine.quarantine_records(
        read_dump(spark, options.dump), options.into, _rules(options)
    )


def _audit_lines(spark: SparkSession, options: Namespace) -> DataFrame:
    """Quarantine lines that are malformed or have type mismatches, and print per-drop counts."""
    lines = read_table(spark, options.lines, schema.LINES_SCHEMA)
    return quarantine.audit_lines(lines, _read_drops(spark, options), options.into)


def _ingest(spark: SparkSession, options: Namespace) -> None:
    """Load each dump file that has landed since the last run, exactly once."""
    feeds.ingest_new_drops(
        spark, options.landing, options.target, options.checkpoint, _rules(options)
    )


def _title_alerts(spark: SparkSession, options: Namespace) -> None:
    """Raise alerts for the watched phrases in newly landed books."""
    records = stream_records(spark, options.records)
    phrases = read_table(spark, options.phrases, schema.PHRASES_SCHEMA)
    feeds.append_title_alerts(
        records, phrases, options.target, options.checkpoint, _rules(options)
    )


def _first_deliveries(spark: SparkSession, options: Namespace) -> None:
    """Deduplicate newly landed revisions, appending only those not seen before."""
    records = stream_records(spark, options.records)
    feeds.append_deduplicated_records(records, options.target, options.checkpoint)


def _author_counts(spark: SparkSession, options: Namespace) -> DataFrame:
    """Update the book counts per author with newly landed records."""
    records = stream_records(spark, options.records)
    totals.update_author_counts(
        records, options.target, options.checkpoint, _rules(options)
    )
    return totals.author_counts(spark, options.target)


def _yearly_report(spark: SparkSession, options: Namespace) -> DataFrame:
    """Update the yearly aggregates with newly landed records."""
    records = stream_records(spark, options.records)
    totals.update_yearly_report(
        records, options.target, options.checkpoint, _rules(options)
    )
    return totals.yearly_report(spark, options.target)


def _edit_windows(spark: SparkSession, options: Namespace) -> DataFrame:
    """Update the counts of edits and late edits per time window with newly landed records."""
    records = stream_records(spark, options.records)
    drops = _read_drops(spark, options)
    totals.update_edit_windows(
        records, drops, options.target, options.checkpoint, _build_schedule(options)
    )
    return totals.edit_windows(spark, options.target)
