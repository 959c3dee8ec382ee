"""Collect, enrich and report on app-store reviews."""

import argparse
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from starsift.enrichment.live import ChatEndpoint, LiveModel
from starsift.enrichment.model import Model
from starsift.enrichment.recorded import RecordedModel
from starsift.enrichment.schedule import RetrySchedule
from starsift.functions.dates import END_SLACK_DAYS
from starsift.ingest import upkeep
from starsift.ingest.backfill import (
    backfill,
    import_documents,
    merge_dump,
    rewrite_store,
)
from starsift.ingest.current import CurrentReviews
from starsift.ingest.cycle import run_cycle
from starsift.ingest.daily import Ingest
from starsift.ingest.mended import reingest_quarantined_files
from starsift.ingest.outages import DeferringRun, read_scheduled_retries, read_tasks
from starsift.ingest.repairs import DeferringRepair
from starsift.plans.catalog import all_queries
from starsift.reports import listings, lists
from starsift.reports.dashboard import build_report
from starsift.reports.restatements import restatements
from starsift.reports.rollup import DailyRollup
from starsift.session import build_session
from starsift.sources import schemas
from starsift.sources.call_logs import find_invalid_calls, parse_valid_calls
from starsift.sources.fetch_files import (
    FetchQuarantine,
    read_lines,
    readable_records,
    stream_lines,
)
from starsift.sources.held_parts import DeliveryBuffer
from starsift.sources.landed import (
    filter_by_locale,
    read_landing_files,
    stream_landing_files,
)
from starsift.sources.legacy import DOCUMENTS_PER_FILE, export_enriched, read_dump
from starsift.sources.marker import RefreshMarker
from starsift.sources.parquet_files import list_files, stream_files
from starsift.sources.store import ReviewStore
from starsift.streaming.complaints import (
    ComplaintBursts,
    TopicBoard,
    UnansweredComplaints,
)
from starsift.streaming.ingest import (
    follow_feed,
    follow_files,
    follow_lines,
    start_streaming_ingest,
)
from starsift.streaming.model_calls import EnrichmentLag, ModelHealth
from starsift.streaming.ratings import LiveDailyRatings
from starsift.streaming.withdrawals import RevisableView, TakingBack
from starsift.vocabulary import (
    HOME_COUNTRY,
    HOME_LANG,
    LANGUAGES,
    PERIODS,
    SENTIMENTS,
    TOPICS,
)

Options = argparse.Namespace

# The tables that `watch` can keep, and the options that name their inputs.
LIVE_TABLES = {
    "daily-ratings": (LiveDailyRatings, ["feed"]),
    "unanswered-complaints": (UnansweredComplaints, ["feed"]),
    "topic-board": (TopicBoard, ["store"]),
    "complaint-bursts": (ComplaintBursts, ["store"]),
    "model-health": (ModelHealth, ["calls"]),
    "enrichment-lag": (EnrichmentLag, ["feed", "calls"]),
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command that the arguments name."""
    options = _build_parser().parse_args(arguments)
    options.run(
        SparkSession.getActiveSession() or build_session(options.master), options
    )


def _backfill(spark: SparkSession, options: Options) -> None:
    """Load a full-history export into a store, setting unreadable lines aside."""
    backfill(spark, options.lines, options.store, options.format)


def _import(spark: SparkSession, options: Options) -> None:
    """Add the documents that a store lacks from a legacy collection, or from a dump of it."""

    def read(path: str) -> DataFrame:
        if options.format == "json" or options.dump_of:
            return read_dump(spark, path, options.dump_of)
        return read_landing_files(spark, path, schemas.LEGACY_DOCUMENT)

    load = import_documents if options.whole else merge_dump
    load(ReviewStore(spark, options.store), *map(read, options.documents))


def _ingest(spark: SparkSession, options: Options) -> None:
    """Append the new reviews of landed fetches to a store, translated and labelled."""
    ingest = _build_ingest_job(spark, options)
    feed = _read_feed_with_quarantine(spark, options)
    if options.rule == "id":
        ingest.by_id(feed)
    else:
        ingest.by_id_or_name(feed)


def _cycle(spark: SparkSession, options: Options) -> None:
    """Fill in a store's history, ingest by the id-or-name rule, and write the report."""
    lines = read_landing_files(
        spark, options.lines, schemas.HISTORY_LINE, options.format
    )
    pages = read_landing_files(spark, options.listings, schemas.LISTING, options.format)
    ingest = _build_ingest_job(spark, options)
    feed = _read_feed_with_quarantine(spark, options)
    run_cycle(ingest, lines, feed, pages, options.today, options.output)


def _follow(spark: SparkSession, options: Options) -> None:
    """Ingest as a restartable stream, which reads each landed file once."""
    ingest = _build_ingest_job(spark, options)
    quarantine = FetchQuarantine(spark, options.store)
    if options.format == "json":
        follow = follow_lines
        sift = quarantine.sift
        feed = stream_lines(spark, options.feed)
    elif options.skip_damaged:
        follow = follow_files
        sift = quarantine.sift_files
        feed = stream_files(spark, options.feed)
    else:
        follow = follow_feed
        sift = None
        feed = stream_landing_files(spark, options.feed, schemas.FEED)
    if options.rule == "id":
        query = follow(ingest, feed, f"{options.store}/progress", options.every)
    else:
        query = start_streaming_ingest(
            ingest, feed, f"{options.store}/parts", options.every, sift
        )
    query.awaitTermination()


def _damaged(spark: SparkSession, options: Options) -> None:
    """List what a store's ingest set aside, or the broken lines of call logs, with the reasons."""
    if options.calls:
        _write_or_show(find_invalid_calls(read_lines(spark, options.calls)), options)
    else:
        _write_or_show(
            FetchQuarantine(spark, options.store).read(options.mended), options
        )


def _readmit(spark: SparkSession, options: Options) -> None:
    """Read the fetch files with damage again, and append by id what they now hold."""
    reingest_quarantined_files(_build_ingest_job(spark, options))


def _resume(spark: SparkSession, options: Options) -> None:
    """Ask again about the tasks that ingests deferred, and list those that are still open."""
    store = _store(spark, options)
    DeferringRun(store, _model(spark, options), *_patience(options)).finish()
    _write_or_show(read_tasks(store).filter("status = 'deferred'"), options)


def _postponed(spark: SparkSession, options: Options) -> None:
    """List the complaints that a working model left open, and when each is next asked about."""
    _write_or_show(read_scheduled_retries(_store(spark, options)), options)


def _enrich(spark: SparkSession, options: Options) -> None:
    """Translate and label the stored complaints that never were."""
    store = _store(spark, options)
    model = _model(spark, options)
    if _should_defer(options):
        upkeep.enrich_or_defer_backlog(store, model, *_patience(options))
    else:
        upkeep.enrich_backlog(store, model)


def _repair(spark: SparkSession, options: Options) -> None:
    """Replace a store's malformed translations."""
    store = _store(spark, options)
    model = _model(spark, options)
    if _should_defer(options) or options.fallbacks:
        repair = DeferringRepair(store, options.fallbacks)
        repair.run(model, *_patience(options))
        _write_or_show(repair.read(), options)
    else:
        _write_or_show(upkeep.repair_store(store, model), options)


def _reindex(spark: SparkSession, options: Options) -> None:
    """Bucket a large store's review ids, so that ingests needn't scan or shuffle its history."""
    _store(spark, options).reindex(options.buckets)


def _consolidate(spark: SparkSession, options: Options) -> None:
    """Merge a store's small batches in place."""
    before, after = _store(spark, options).consolidate()
    print(f"Files that a read opens: {before} before, {after} now.")


def _superseded(spark: SparkSession, options: Options) -> None:
    """List a store's folders that may go once running reads have ended and streams caught up."""
    parts = DeliveryBuffer(spark, f"{options.store}/parts").superseded(
        options.complete_before
    )
    for folder in _store(spark, options).superseded() + parts:
        print(folder)


def _rewrite(spark: SparkSession, options: Options) -> None:
    """Copy a store into a new one, with its batches merged and later enrichment written in."""
    rewrite_store(_store(spark, options), ReviewStore(spark, options.target))


def _compact(spark: SparkSession, options: Options) -> None:
    """Copy a legacy document collection without the rows that were inserted twice."""
    documents = read_landing_files(spark, options.documents, schemas.LEGACY_DOCUMENT)
    _write_or_show(upkeep.compact(documents, options.table), options)


def _current(spark: SparkSession, options: Options) -> None:
    """Merge fetched edits and replies into a table of every review's current state."""
    current = CurrentReviews(spark, options.table)
    if not current.table.exists():
        current.seed(_store(spark, options).read())
    current.merge(_read_storefront_feed(spark, options))
    _write_or_show(current.read(), options)


def _rollup(spark: SparkSession, options: Options) -> None:
    """Add newly fetched reviews to a table of daily rating totals."""
    rollup = DailyRollup(spark, options.table)
    rollup.refresh(
        _store(spark, options).read_as_written(), _read_storefront_feed(spark, options)
    )
    _write_or_show(rollup.read(), options)


def _watch(spark: SparkSession, options: Options) -> None:
    """Keep a live table up to date as files land, from where the last run left off."""
    kind, inputs = LIVE_TABLES[options.name]
    if missing := [f"--{name}" for name in inputs if getattr(options, name) is None]:
        raise SystemExit(f"{options.name} needs {' and '.join(missing)}.")
    if options.skip_damaged and options.format != "json":
        raise SystemExit("Live tables can pass over broken JSON lines only.")
    if not options.take_back:
        table = kind(spark, options.table)
    elif issubclass(kind, RevisableView):
        # In a folder of its own, as it can't go on from a table that was kept without a ledger.
        path = f"{options.table}/revised"
        table, inputs = TakingBack(spark, path, kind(spark, path)), [
            *inputs,
            "withdrawals",
        ]
    else:
        raise SystemExit(
            f"{options.name} doesn't follow a store, and has nothing to take back."
        )

    def stream(name: str) -> DataFrame:
        if name == "withdrawals":
            return ReviewStore(spark, options.store).withdrawals()
        if name == "store":
            return ReviewStore(spark, options.store).stream(table.start_note)
        if name == "feed" and options.format == "json":
            return readable_records(stream_lines(spark, options.feed))
        if options.skip_damaged:
            return parse_valid_calls(stream_lines(spark, options.calls))
        layout = schemas.FEED if name == "feed" else schemas.MODEL_CALL
        return stream_landing_files(
            spark, getattr(options, name), layout, options.format
        )

    table.follow(*map(stream, inputs), every=options.every).awaitTermination()
    _write_or_show(table.read(), options)


def _report(spark: SparkSession, options: Options) -> None:
    """Write the sections of the review report as tables."""
    pages = read_landing_files(spark, options.listings, schemas.LISTING, options.format)
    report = build_report(
        _read_selected_reviews(spark, options),
        filter_by_locale(pages, options.lang, options.country),
        _get_refresh_marker(spark, options).read(),
        today=options.today,
        periods=options.period,
        language=options.language,
        start=options.start,
        end=options.end,
        row_limit=options.row_limit,
        end_slack_days=options.end_slack_days,
    )
    report.publish(options.output)


def _restatements(spark: SparkSession, options: Options) -> None:
    """Show how each run of the ingest changed the daily counts and ratings."""
    _write_or_show(restatements(_store(spark, options)), options)


def _reviews(spark: SparkSession, options: Options) -> None:
    """List the cleaned reviews of a date range, newest first."""
    choices = (
        options.start,
        options.end,
        options.sentiment,
        options.topic,
        options.end_slack_days,
    )
    _write_or_show(
        lists.review_rows(_read_selected_reviews(spark, options), *choices), options
    )


def _preview(spark: SparkSession, options: Options) -> None:
    """List each app's newest stored reviews."""
    _write_or_show(
        lists.newest_reviews(_read_selected_reviews(spark, options), options.rows),
        options,
    )


def _apps(spark: SparkSession, options: Options) -> None:
    """Show some apps' latest store pages side by side."""
    pages = read_landing_files(spark, options.listings, schemas.LISTING, options.format)
    apps = spark.createDataFrame([(app_id,) for app_id in options.app], "app_id string")
    profiles = listings.app_profiles(pages, apps, options.lang, options.country)
    _write_or_show(
        listings.pivot_profiles(listings.profile_sheet(profiles), options.app), options
    )


def _export(spark: SparkSession, options: Options) -> None:
    """Write a store's reviews, with their translations and topics, as legacy JSON documents."""
    export_enriched(_store(spark, options).read(), options.output, options.batch_size)


def _query(spark: SparkSession, options: Options) -> None:
    """Run a ready-made query over a data folder."""
    _write_or_show(all_queries()[options.name](spark, options.data), options)


def _store(spark: SparkSession, options: Options) -> ReviewStore:
    legacy = (
        read_landing_files(spark, options.legacy, schemas.LEGACY_DOCUMENT)
        if options.legacy
        else None
    )
    return ReviewStore(spark, options.store, legacy)


def _read_selected_reviews(spark: SparkSession, options: Options) -> DataFrame:
    store = _store(spark, options)
    stored = store.read_before(options.before) if options.before else store.read()
    return stored.filter(stored.app_id.isin(options.app)) if options.app else stored


def _feed(spark: SparkSession, options: Options, take_lines: Callable) -> DataFrame:
    if options.format == "json":
        return take_lines(read_lines(spark, options.feed))
    return read_landing_files(spark, options.feed, schemas.FEED)


def _read_feed_with_quarantine(spark: SparkSession, options: Options) -> DataFrame:
    quarantine = FetchQuarantine(spark, options.store)
    if options.skip_damaged and options.format == "parquet":
        return quarantine.sift_files(list_files(spark, options.feed))
    return _feed(spark, options, quarantine.sift)


def _read_storefront_feed(spark: SparkSession, options: Options) -> DataFrame:
    return filter_by_locale(
        _feed(spark, options, readable_records), options.lang, options.country
    )


def _get_refresh_marker(spark: SparkSession, options: Options) -> RefreshMarker:
    return RefreshMarker(spark, f"{options.store}/marker")


def _build_ingest_job(spark: SparkSession, options: Options) -> Ingest:
    parts = (
        _store(spark, options),
        _get_refresh_marker(spark, options),
        _model(spark, options),
    )
    return Ingest(
        *parts,
        options.lang,
        options.country,
        _should_defer(options),
        *_patience(options),
    )


def _should_defer(options: Options) -> bool:
    return options.defer or _patience(options) != (None, None)


def _patience(options: Options) -> tuple[int | None, RetrySchedule | None]:
    hours = options.retry_after
    return options.max_failures, (
        None if hours is None else RetrySchedule(timedelta(hours=hours))
    )


def _model(spark: SparkSession, options: Options) -> Model:
    if options.replay:
        return RecordedModel(
            read_landing_files(spark, options.replay, schemas.MODEL_CALL)
        )
    endpoint = ChatEndpoint(*options.model, key_variable=options.key_variable)
    limits = ("workers", "calls_per_second", "max_asks", "rows_per_save")
    return LiveModel(endpoint, **{name: getattr(options, name) for name in limits})


def _write_or_show(result: DataFrame, options: Options) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starsift", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit doesn't set it"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *shared: Callable) -> Callable:
        """Add a function as a command with some shared options, and return its `add_argument`."""
        name = run.__name__.strip("_")
        purpose = run.__doc__
        sub = commands.add_parser(name, help=purpose, description=purpose)
        sub.set_defaults(run=run)
        for add_options in shared:
            add_options(sub)
        return sub.add_argument

    for add_commands in (
        _loading_commands,
        _upkeep_commands,
        _table_commands,
        _reading_commands,
    ):
        add_commands(command)
    return parser


def _loading_commands(command: Callable) -> None:
    add = command(_backfill, _format_option)
    add("--lines", required=True, help="the landed export lines")
    add("--store", required=True, help="the store's folder")

    add = command(_import, _format_option)
    add(
        "--documents",
        required=True,
        nargs="+",
        help="the parts of one dump, in either layout",
    )
    add(
        "--dump-of",
        metavar="APP",
        help="the dump is raw JSON, of this app unless it names one",
    )
    add(
        "--whole",
        action="store_true",
        help="a separate collection: equal documents count anew",
    )
    add("--store", required=True, help="the store's folder")

    ingest_options = _store_options, _deferral_options, _locale_options, _fetch_options
    add = command(_ingest, *ingest_options, _rule_option)
    add("--feed", required=True, help="the landed fetches")

    add = command(_cycle, *ingest_options)
    add("--lines", required=True, help="the landed export lines")
    add("--feed", required=True, help="the landed fetches")
    add("--listings", required=True, help="the landed store-page snapshots")
    add("--output", required=True, help="a new folder for the report's sections")
    add("--today", type=date.fromisoformat, default=date.today())

    add = command(_follow, *ingest_options, _rule_option, _every_option)
    add("--feed", required=True, help="the folder that fetches land in")


def _upkeep_commands(command: Callable) -> None:
    command(_readmit, _store_options, _deferral_options, _locale_options)
    command(_enrich, _store_options, _deferral_options)
    command(_resume, _store_options, _model_options, _patience_options, _output_option)
    command(_postponed, _store_options, _output_option)
    command(_consolidate, _store_options)

    add = command(_superseded, _store_options)
    purpose = "no more parts will land of fetches from before this day"
    add("--complete-before", type=date.fromisoformat, default=date.min, help=purpose)

    add = command(_repair, _store_options, _deferral_options, _output_option)
    add(
        "--fallbacks",
        action="store_true",
        help="also replace stored fallbacks; implies --defer",
    )

    add = command(_reindex, _store_options)
    add("--buckets", type=int, required=True, help="about one per ten million reviews")

    add = command(_rewrite, _store_options)
    add("--target", required=True, help="the new store's folder")

    add = command(_compact, _table_options)
    add("--documents", required=True, help="a Parquet folder in either legacy layout")


def _table_commands(command: Callable) -> None:
    for run in (_current, _rollup):
        add = command(
            run, _table_options, _store_options, _locale_options, _format_option
        )
        add("--feed", required=True, help="the landed fetches")

    add = command(_watch, _table_options, _format_option, _every_option)
    add("name", choices=list(LIVE_TABLES))
    add("--feed", help="the folder that fetches land in")
    add("--calls", help="the folder that the model's call logs land in")
    add("--store", help="the store's folder")
    add(
        "--skip-damaged",
        action="store_true",
        help="pass over broken lines of JSON call logs",
    )
    add(
        "--take-back",
        action="store_true",
        help="drop rows that the store withdraws later",
    )


def _reading_commands(command: Callable) -> None:
    range_options = _store_options, _choice_options, _range_option
    add = command(_report, *range_options, _locale_options, _format_option)
    add("--listings", required=True, help="the landed store-page snapshots")
    add("--output", required=True, help="a new folder for the sections")
    add("--today", type=date.fromisoformat, default=date.today())
    add("--period", choices=PERIODS, nargs="+", default=PERIODS)
    add("--language", choices=LANGUAGES, default=LANGUAGES[0])
    add(
        "--start",
        type=date.fromisoformat,
        help="by default 30 days, 12 weeks or 6 months back",
    )
    add("--end", type=date.fromisoformat, help="by default today")
    add("--row-limit", type=int, help="rows per topic table")

    add = command(_reviews, *range_options, _output_option)
    add("--start", type=date.fromisoformat, required=True)
    add("--end", type=date.fromisoformat, required=True)
    add("--sentiment", choices=SENTIMENTS)
    add("--topic", choices=TOPICS)

    command(_restatements, _store_options, _output_option)

    add = command(_damaged, _damage_options, _output_option)
    add("--mended", action="store_true", help="list what readmit found mended instead")

    add = command(_preview, _store_options, _choice_options, _output_option)
    add("--rows", type=int, default=5, help="rows per app")

    add = command(_apps, _locale_options, _format_option, _output_option)
    add("--listings", required=True, help="the landed store-page snapshots")
    add("--app", required=True, nargs="+", help="app ids")

    add = command(_export, _store_options)
    add("--output", required=True, help="a new folder for the documents")
    add(
        "--batch-size",
        type=int,
        default=DOCUMENTS_PER_FILE,
        help="documents per file at most",
    )

    add = command(_query, _output_option)
    add("name", choices=list(all_queries()), metavar="name", help="one of: %(choices)s")
    add("--data", required=True, help="the data folder")


def _store_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--store", required=True, help="the store's folder")
    parser.add_argument(
        "--legacy", help="a document collection that the store continues"
    )


def _damage_options(parser: argparse.ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--store", help="the store's folder")
    source.add_argument("--calls", help="a folder of call logs in JSON lines")


def _choice_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--app", nargs="+", help="app ids; by default all")
    purpose = "read the store as it stood before the fetch of this time"
    parser.add_argument("--before", type=datetime.fromisoformat, help=purpose)


def _model_options(parser: argparse.ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--model", nargs=2, metavar=("URL", "NAME"), help="a chat endpoint"
    )
    source.add_argument("--replay", help="a call log to answer from instead")
    parser.add_argument(
        "--key-variable", help="the executors' variable that holds the access key"
    )
    parser.add_argument(
        "--workers", type=int, default=LiveModel.workers, help="tasks that call it"
    )
    parser.add_argument(
        "--calls-per-second", type=float, help="the limit for all tasks together"
    )
    parser.add_argument(
        "--max-asks", type=int, help="stop repairing a reply after so many asks"
    )
    saving = {
        "default": LiveModel.rows_per_save,
        "help": "save paid replies this often",
    }
    parser.add_argument("--rows-per-save", type=int, **saving)


def _deferral_options(parser: argparse.ArgumentParser) -> None:
    _model_options(parser)
    purpose = "leave what the model doesn't answer to later runs, instead of storing fallbacks"
    parser.add_argument("--defer", action="store_true", help=purpose)
    _patience_options(parser)


def _patience_options(parser: argparse.ArgumentParser) -> None:
    purpose = "defer the rest unasked after so many failed calls in a row"
    parser.add_argument("--max-failures", type=int, help=purpose)
    purpose = (
        "let what a working model leaves open wait so long, and twice as long each time"
    )
    parser.add_argument("--retry-after", type=float, metavar="HOURS", help=purpose)


def _range_option(parser: argparse.ArgumentParser) -> None:
    purpose = "days after the end date to take in; 0 stops on it"
    parser.add_argument(
        "--end-slack-days", type=int, default=END_SLACK_DAYS, help=purpose
    )


def _locale_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--lang", default=HOME_LANG)
    parser.add_argument("--country", default=HOME_COUNTRY)


def _format_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--format", choices=["parquet", "json"], default="parquet")


def _fetch_options(parser: argparse.ArgumentParser) -> None:
    _format_option(parser)
    purpose = (
        "set broken Parquet fetch files aside, as is always done with broken JSON lines"
    )
    parser.add_argument("--skip-damaged", action="store_true", help=purpose)


def _rule_option(parser: argparse.ArgumentParser) -> None:
    purpose = "how to spot known reviews"
    parser.add_argument(
        "--rule", choices=["id", "id-or-name"], default="id", help=purpose
    )


def _every_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--every", help="keep running, looking for files this often: '10 minutes'"
    )


def _table_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--table", required=True, help="the table's folder, the same in every run"
    )
    _output_option(parser)


def _output_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="a new Parquet folder; without it, some rows are shown"
    )
