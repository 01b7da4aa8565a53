"""The command line. Its exit status is 1 if a job or check failed and 2 for a bad request."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from brandtally.catalog import BUILT_IN
from brandtally.choices import ChoiceNeeded
from brandtally.dates import COMPARISON_MODES, PRESETS, resolve_range
from brandtally.facts import CORE
from brandtally.operators import coverage, health, reconcile
from brandtally.operators.funnels import Step, account_funnel
from brandtally.plans.adhoc import web_report
from brandtally.plans.backfill import backfill
from brandtally.plans.healing import heal_gaps
from brandtally.plans.metric_query import query_metrics
from brandtally.plans.onboarding import add_accounts, load_new_accounts
from brandtally.plans.repair import repair_facts
from brandtally.plans.saved_exports import (
    ExportOutcome,
    read_saved_exports,
    refresh_exports,
)
from brandtally.plans.sync import sync_sources
from brandtally.queries import all_jobs
from brandtally.sources.directory import listed_accounts
from brandtally.sources.feeds import ExtractFeed, Feed, LineFeed, PageFeed
from brandtally.sources.layouts import LAYOUTS
from brandtally.sources.paging import PageSupplier, fetched_pages, landed_pages
from brandtally.sources.platform import Platform
from brandtally.sources.tables import Tables
from brandtally.storage.run_log import Run
from brandtally.storage.warehouse import Warehouse


@dataclass(frozen=True)
class Commands:
    """Each public method is a command, and returns whether all went well."""

    tables: Tables
    warehouse: Warehouse
    options: argparse.Namespace

    def init(self) -> bool:
        """Start the warehouse from the stored facts, settings and load log in the tables folder."""
        if self.warehouse.facts.release:
            raise ValueError(f"{self.warehouse.path} already holds facts")
        self.warehouse.facts.load(self.tables["daily_facts"])
        self.warehouse.settings.load(self.tables["account_settings"])
        self.warehouse.runs.import_history(self.tables["sync_runs"])
        return True

    def sync(self) -> bool:
        """Restate the rolling window of some sources or all, then rewrite the saved exports."""
        options = self.options
        sources = options.sources or [
            s.name for s in self.warehouse.catalog if s.reports
        ]
        outcome = sync_sources(
            self.warehouse,
            {source: self._feed(source) for source in sources},
            options.today,
            windows={source: int(days) for source, days in options.windows},
            window_days=options.window_days,
            reports=dict.fromkeys(sources, options.reports),
            strict=options.strict,
            exports=read_saved_exports(self.tables["saved_exports"]),
        )
        # A broken export is reported, but is no reason for a scheduler to load the data again.
        self._print_exports(outcome.exports)
        return self._print_runs([each.run for each in outcome.sources.values()])

    def backfill(self) -> bool:
        """Load a source's history in chunks, oldest first."""
        options = self.options
        runs = backfill(
            self.warehouse,
            self._feed(options.source),
            options.source,
            options.date_from,
            options.date_to,
            today=options.today,
            reports=options.reports,
            resume=options.resume,
            strict=options.strict,
        )
        return self._print_runs(runs)

    def heal(self) -> bool:
        """Fetch what fills the holes in tracked accounts' histories, and list those that remain."""
        warehouse, (supplier, loads) = self.warehouse, self._supply()
        sources = [warehouse.catalog.source(name).name for name in self.options.sources]
        healing = heal_gaps(
            warehouse, supplier, self._settings(), loads, sources=sources
        )
        went_well = self._print_runs(healing.runs)
        return (
            self._show_findings(healing.after, "no account has missing days")
            and went_well
        )

    def failures(self) -> bool:
        """List the calls to the platforms that failed, in one run or in any."""
        failed = self.warehouse.extracts.failed_calls(self.options.run)
        return self._show_findings(failed, "no call failed")

    def collect(self) -> bool:
        """Add the raw web events in the tables folder to the warehouse, stored by user."""
        self.warehouse.events.append(self.tables["web_events"])
        return True

    def web(self) -> bool:
        """Answer a web report that no stored shape covers, from raw events."""
        options = self.options
        dates = resolve_range(
            options.today, options.preset, options.date_from, options.date_to
        )
        question = self._events(), options.by, options.metrics, dates
        whose = {"account_id": options.account, "brand": options.brand}
        self._show_or_export(web_report(*question, settings=self._settings(), **whose))
        return True

    def onboard(self) -> bool:
        """Track the requested accounts, and load their past from raw events and impressions."""
        options = self.options
        tables = self.tables
        warehouse = self.warehouse
        dates = resolve_range(options.today, "ytd", options.date_from, options.date_to)
        if not warehouse.settings.exist:
            warehouse.settings.load(tables["account_settings"])
        listed = listed_accounts(tables["directory_pages"])
        self._show(add_accounts(warehouse, tables["account_requests"], listed))
        runs = load_new_accounts(warehouse, self._events(), tables["search_log"], dates)
        return self._print_runs(runs)

    def repair(self) -> bool:
        """Move overflow rows and repeated rows to the quarantine, then check history again."""
        warehouse = self.warehouse
        delivery = f"repair-{warehouse.facts.release}"
        repair = repair_facts(
            warehouse.facts, warehouse.quarantine, delivery, warehouse.catalog
        )
        self._show(repair.removed.groupBy("source", "reject_reason").sum("copies"))
        return self._show_findings(
            repair.check.findings, "no breakdown exceeds its core total"
        )

    def funnel(self) -> bool:
        """Count the users of one web account who did some steps in order."""
        options = self.options
        dates = resolve_range(
            options.today, options.preset, options.date_from, options.date_to
        )
        question = self._events(), self._settings(), options.steps, dates
        self._show_or_export(account_funnel(*question, options.account, options.brand))
        return True

    def query(self) -> bool:
        """Answer a question on the fact table or a live platform, on screen or as an export."""
        options = self.options
        result = query_metrics(
            self._platform(options.live) if options.live else self.warehouse.facts,
            options.fields,
            today=options.today,
            report=options.report,
            date_preset=options.preset,
            date_from=options.date_from,
            date_to=options.date_to,
            sources=options.sources,
            filters=dict(options.filters),
            brand=options.brand,
            compare=options.compare,
            catalog=self.warehouse.catalog,
        )
        print(
            " against ".join(str(r) for r in (result.dates, result.previous_dates) if r)
        )
        self._show_or_export(result.ordered())
        if warning := result.warning():
            print(warning)
        return True

    def export(self) -> bool:
        """Rewrite one saved export or all."""
        warehouse = self.warehouse
        outcomes = refresh_exports(
            warehouse.facts.scan,
            warehouse.exports,
            read_saved_exports(self.tables["saved_exports"]),
            self.options.today,
            warehouse.catalog,
            name=self.options.name,
        )
        return self._print_exports(outcomes)

    def status(self) -> bool:
        """Show the freshness and last run of every source, or of every account."""
        warehouse = self.warehouse
        settings = self._settings()
        view = health.account_health if self.options.accounts else health.source_status
        facts = warehouse.facts.coverage(reports=[CORE])
        runs = warehouse.runs.read()
        self._show(view(facts, runs, settings, self.options.today, warehouse.catalog))
        return True

    def validate(self) -> bool:
        """Check all history for breakdowns that exceed the core totals."""
        options, warehouse = self.options, self.warehouse
        check = reconcile.validate_history(
            warehouse.facts.scan(), options.source, options.tolerance, warehouse.catalog
        )
        return self._show_findings(
            check.findings, "no breakdown exceeds its core total"
        )

    def gaps(self) -> bool:
        """Check every account's history for missing days."""
        source = self.options.source
        warehouse = self.warehouse
        sources = [warehouse.catalog.source(source).name] if source else []
        holes = coverage.history_gaps(warehouse.facts.coverage(sources, [CORE]))
        return self._show_findings(holes, "no account has missing days")

    def reports(self) -> bool:
        """List every report with its fields, beside the rows and dates that are loaded."""
        warehouse = self.warehouse
        sources = self.options.sources
        self._show(
            health.report_catalog(
                warehouse.facts.coverage(), sources, warehouse.catalog
            )
        )
        return True

    def fields(self) -> bool:
        """List the fields of a report, with the platform's own names for them."""
        options, warehouse = self.options, self.warehouse
        self._show(
            health.report_fields(
                warehouse.spark, options.source, options.report, warehouse.catalog
            )
        )
        return True

    def job(self) -> bool:
        """Run a ready-made job on the tables folder, or list the jobs."""
        jobs, name = all_jobs(), self.options.name
        if name is None:
            for known, job in jobs.items():
                print(f"{known}: {job.__doc__.splitlines()[0]}")
            return True
        if name not in jobs:
            raise ValueError(f"unknown job {name!r}; leave the name out to list them")
        offered = {
            "today": self.options.today,
            "quality": self.warehouse.quality_of(name),
        }
        parameters = inspect.signature(jobs[name]).parameters
        taken = {key: value for key, value in offered.items() if key in parameters}
        self._show_or_export(jobs[name](self.tables.spark, self.tables.folder, **taken))
        if "quality" in taken:
            self._show(taken["quality"].read())
        return True

    def _settings(self) -> DataFrame:
        """The warehouse's own settings, or those in the tables folder while it has none."""
        stored = self.warehouse.settings
        return stored.read() if stored.exist else self.tables["account_settings"]

    def _events(self) -> DataFrame:
        """The warehouse's own events, or those in the tables folder while it has none."""
        stored = self.warehouse.events
        return stored.read() if stored.exists else self.tables["web_events"]

    def _feed(self, source: str) -> Feed:
        tables = self.tables
        fetcher = self.options.fetcher
        if source not in LAYOUTS:
            return LineFeed(tables["connector_rows"])
        mode = self.options.on_failure or ("spare" if fetcher else "load")
        if mode != "load":
            supplier, loads = self._supply()
            return ExtractFeed(supplier, self._settings(), loads, mode == "stop")
        if fetcher:
            raise ValueError("with a fetcher, --on-failure must be spare or stop")
        return PageFeed(
            tables["report_loads"], tables["report_pages"], self._settings()
        )

    def _supply(self) -> tuple[PageSupplier, DataFrame | None]:
        """The fetcher, which answers for any range, or else the landed pages and their loads."""
        if self.options.fetcher:
            return fetched_pages(self.options.fetcher, self.options.attempts), None
        return landed_pages(self.tables["report_pages"]), self.tables["report_loads"]

    def _platform(self, source: str) -> Platform:
        fetcher = self.options.fetcher
        attempts = self.options.attempts
        if not fetcher:
            raise ValueError("a live query needs a --fetcher")
        return Platform(LAYOUTS[source], fetcher, self._settings(), attempts=attempts)

    def _show(self, rows: DataFrame) -> None:
        rows.show(self.options.show, truncate=False)

    def _show_or_export(self, rows: DataFrame) -> None:
        if name := self.options.export:
            file_format = "json" if name.endswith(".json") else "csv"
            print(self.warehouse.exports.write(name, rows, file_format).folder)
        else:
            self._show(rows)

    def _show_findings(self, findings: DataFrame, all_clear: str) -> bool:
        if findings.isEmpty():
            print(all_clear)
            return True
        self._show(findings)
        return False

    @staticmethod
    def _print_runs(runs: Sequence[Run]) -> bool:
        for run in runs:
            detail = (
                run.error_message
                or f"{run.rows_written} rows, {run.rows_rejected} refused"
            )
            print(
                f"{run.source} {run.date_from} to {run.date_to}: {run.status}, {detail}"
            )
        return all(run.succeeded for run in runs)

    @staticmethod
    def _print_exports(outcomes: Sequence[ExportOutcome]) -> bool:
        for outcome in outcomes:
            detail = (
                outcome.written.folder
                if outcome.written
                else f"failed, {outcome.error}"
            )
            print(f"export {outcome.export.name}: {detail}")
        return all(outcome.written for outcome in outcomes)


def _pair(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"write NAME=VALUE, not {text!r}")
    return name, value


def _step(text: str) -> Step:
    event, _, page = text.partition("=")
    return Step(text, event, page=page or None)


def _build_parser() -> argparse.ArgumentParser:
    day = date.fromisoformat
    parser = argparse.ArgumentParser(prog="brandtally", description=__doc__)
    parser.add_argument("--tables", required=True, help="folder of the input tables")
    parser.add_argument(
        "--warehouse", required=True, help="folder that the jobs write to"
    )
    parser.add_argument(
        "--today", type=day, default=date.today(), help="the reporting day"
    )
    parser.add_argument("--show", type=int, default=50, help="how many rows to print")
    parser.add_argument(
        "--catalog",
        type=pkgutil.resolve_name,
        default=BUILT_IN,
        help="a Catalog as module:name",
    )
    parser.add_argument(
        "--fetcher",
        type=pkgutil.resolve_name,
        help="a page fetcher as module:name, to ask the platforms instead of using landed pages",
    )
    parser.add_argument(
        "--attempts", type=int, default=3, help="how often to try each call"
    )
    commands = parser.add_subparsers(required=True)

    def command(method: Callable[[Commands], bool]) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            method.__name__, help=method.__doc__, description=method.__doc__
        )
        sub.set_defaults(command=method)
        return sub

    command(Commands.init)

    sync = command(Commands.sync)
    sync.add_argument("sources", nargs="*")
    sync.add_argument(
        "--windows", nargs="+", type=_pair, default=[], metavar="SOURCE=DAYS"
    )
    sync.add_argument(
        "--window-days", type=int, help="one length for all, overriding --windows"
    )

    history = command(Commands.backfill)
    history.add_argument("source")
    history.add_argument("--from", dest="date_from", type=day, required=True)
    history.add_argument("--to", dest="date_to", type=day)
    history.add_argument(
        "--resume", action="store_true", help="skip chunks that have finished"
    )

    for loading in (sync, history):
        loading.add_argument("--reports", nargs="+")
        loading.add_argument(
            "--strict", action="store_true", help="fail on any bad record"
        )
        loading.add_argument(
            "--on-failure",
            choices=("load", "spare", "stop"),
            help="if an account's pages break off: load what landed (the default), spare its stored"
            " rows (the default with a fetcher), or stop before its report",
        )

    query = command(Commands.query)
    query.add_argument("fields", nargs="+")
    query.add_argument("--report", default=CORE)
    query.add_argument("--sources", nargs="+")
    query.add_argument(
        "--filters", nargs="+", type=_pair, default=[], metavar="FIELD=VALUE"
    )
    query.add_argument("--compare", choices=COMPARISON_MODES)
    query.add_argument(
        "--live", choices=LAYOUTS, help="ask this platform, and store nothing"
    )

    funnel = command(Commands.funnel)
    funnel.add_argument("steps", nargs="+", type=_step, metavar="EVENT[=PAGE]")

    web = command(Commands.web)
    web.add_argument("metrics", nargs="+")
    web.add_argument("--by", nargs="+", default=[], metavar="DIMENSION")

    for of_events in (funnel, web):
        of_events.add_argument("--account")

    for asking in (query, funnel, web):
        asking.add_argument("--brand")
        asking.add_argument("--preset", choices=PRESETS)

    for dated in (query, funnel, web, command(Commands.onboard)):
        dated.add_argument("--from", dest="date_from", type=day)
        dated.add_argument("--to", dest="date_to", type=day)

    job = command(Commands.job)
    job.add_argument("name", nargs="?")

    for asking in (query, funnel, web, job):
        asking.add_argument(
            "--export", metavar="NAME", help="write CSV, or JSON for a .json name"
        )

    fields = command(Commands.fields)
    fields.add_argument("source")
    fields.add_argument("report", nargs="?", default=CORE)

    command(Commands.collect)
    command(Commands.repair)
    command(Commands.heal).add_argument("sources", nargs="*")
    command(Commands.reports).add_argument("sources", nargs="*")
    command(Commands.failures).add_argument("run", nargs="?", type=int)
    command(Commands.export).add_argument("name", nargs="?")
    command(Commands.status).add_argument("--accounts", action="store_true")
    command(Commands.gaps).add_argument("source", nargs="?")

    validate = command(Commands.validate)
    validate.add_argument("source", nargs="?")
    validate.add_argument("--tolerance", type=float, default=reconcile.TOLERANCE)
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command on the active Spark session, or on a new one."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    builder = SparkSession.builder.appName("brandtally").config(
        "spark.ui.enabled", "false"
    )
    spark = SparkSession.getActiveSession() or builder.getOrCreate()
    warehouse = Warehouse(spark, options.warehouse, options.catalog)
    try:
        went_well = options.command(
            Commands(Tables(spark, options.tables), warehouse, options)
        )
    except ValueError as refusal:
        print(f"brandtally: {refusal}", file=sys.stderr)
        if isinstance(refusal, ChoiceNeeded):
            for choice in refusal.choices.toLocalIterator():
                print(*(value or "" for value in choice), sep="\t")
        return 2
    return 0 if went_well else 1
