"""Command-line interface for the jobs. See ``python -m fleetgauge --help``."""

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.config import RISK_CLASSES, Limits, RiskFractions, Scoring, Weights
from fleetgauge.operators.cohorts import Filter
from fleetgauge.plans import (
    archive,
    dashboard,
    etl,
    exports,
    inquiries,
    maintenance,
    metrics,
    pipeline,
    refresh,
)
from fleetgauge.queries.catalog import discover_queries
from fleetgauge.runtime import build_session
from fleetgauge.sources.files import escape_glob_path
from fleetgauge.sources.raw_folders import RawFolders, read_uploads, scan_raw_folders
from fleetgauge.sources.store import Store
from fleetgauge.sources.tables import DataFolder, Tables, stream_table
from fleetgauge.streaming import failures, health, incidents, ingest

# Streaming jobs and their input tables. All inputs except flight_register are read as streams.
_STREAMS = {
    "raw-logs": (ingest.ingest_raw_logs, "log_files"),
    "telemetry": (ingest.upsert_telemetry, "telemetry"),
    "scores": (health.track_session_scores, "telemetry"),
    "health": (health.track_fleet_health, "telemetry", "flight_register"),
    "alerts": (failures.raise_failure_alerts, "telemetry"),
    "context": (failures.attach_failure_context, "telemetry", "failure_reports"),
    "bursts": (incidents.track_warning_bursts, "telemetry"),
    "silences": (incidents.track_signal_loss, "telemetry"),
}

_MAX_PRINTED_LINES = 500


def _scoring(text: str) -> Scoring:
    sections = {"limits": Limits, "weights": Weights, "fractions": RiskFractions}
    try:
        return Scoring(
            **{
                name: sections[name](**values)
                for name, values in json.loads(text).items()
            }
        )
    except (KeyError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(repr(error)) from error


_ARGUMENTS = {
    "raw": {
        "help": "a raw folder, a tree of them, or a data folder with log_files and manifests"
    },
    "data": {"help": "a data folder with the input tables as <name>.parquet"},
    "source": {"help": "a store or data folder that holds telemetry"},
    "store": {"help": "the store that receives or holds the results"},
    "job": {"choices": sorted(_STREAMS)},
    "name": {},
    "cutoff": {"help": "rows received before this time may be rolled up"},
    "--scoring": {
        "type": _scoring,
        "default": Scoring(),
        "help": 'JSON such as {"limits": {"temp_c": 80}, "fractions": {"high": 0.1}}',
    },
    "--strict": {
        "action": "store_true",
        "help": "fail, and change nothing, if a folder is refused",
    },
    "--cutoff": {"help": "count only rows received before this time"},
    "--span": {
        "type": int,
        "default": 60,
        "help": "seconds to each side of the failure",
    },
    "--sessions": {
        "nargs": "+",
        "metavar": "ID",
        "help": "which sessions; all by default",
    },
    "--folder": {
        "help": "the raw folder of those sessions, if the store holds several"
    },
    "--start": {"type": int, "help": "the first second of the window"},
    "--end": {"type": int, "help": "the last second of the window"},
    "--focus": {
        "type": int,
        "nargs": "?",
        "const": 60,
        "metavar": "SPAN",
        "help": "autofocus",
    },
    "--classes": {"nargs": "*", "choices": RISK_CLASSES, "default": RISK_CLASSES},
    "--min-score": {"type": float},
    "--max-score": {"type": float},
    "--failed-only": {"action": "store_true"},
    "--reasons": {"nargs": "+", "default": (), "help": "the failure reasons to keep"},
    "--all-rows": {"action": "store_true", "help": "keep the rows labelled OK"},
    "--generated-at": {"help": "the batch time for the manifest; now by default"},
    "--every": {"help": "keep running at this interval, such as '1 minute'"},
    "--out": {
        "help": "write all rows to this new Parquet folder instead of showing the first"
    },
}


class Commands:
    """Subcommand handlers, one method each. ``_COMMANDS`` lists their arguments."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace) -> None:
        self.spark = spark
        self.options = options

    def run(self) -> None:
        """Load, score and report, skipping the stages that are up to date."""
        pipeline.run_pipeline(self._raw, self._store, self.options.scoring)
        self._print_report()

    def load(self) -> None:
        """Replace the stored telemetry and sessions with the valid raw folders."""
        print(etl.run_etl(self._raw, self._store, self.options.strict))

    def score(self) -> None:
        """Score and class all sessions, and export the metrics as CSV."""
        metrics.run_metrics(self._source, self._store, self.options.scoring)
        print(self._store.location("metrics_csv"))

    def report(self) -> None:
        """Write and print the fleet report from the exported metrics."""
        metrics.run_report(
            metrics.read_exported_metrics(self._store.snapshot()), self._store
        )
        self._print_report()

    def dashboard(self) -> None:
        """Rebuild the panels of every saved filter from the exported metrics."""
        filters = self._data.read("cohort_filters")
        dashboard.refresh_dashboard(
            self._source, self._store, filters, self._store
        ).show()

    def drilldown(self) -> None:
        """Write the card, timeline, charts, event counts and rows of chosen sessions."""
        options = self.options
        view = inquiries.View(
            options.sessions,
            options.start,
            options.end,
            options.focus,
            not options.all_rows,
            options.folder,
        )
        inquiries.drill_down(
            self._source, self._store, self._store, view, options.scoring.limits
        )
        self._store.read("drilldown_cards").show()
        self._store.read("drilldown_events").orderBy("session_id", "count_rank").show()

    def filter(self) -> None:
        """List the exported sessions that pass a filter, worst first, with their KPIs."""
        options = self.options
        score_range = options.min_score, options.max_score
        cohort_filter = Filter(
            options.classes, *score_range, options.failed_only, options.reasons
        )
        inquiries.run_filter(self._store, self._store, cohort_filter).select(
            "item", "shown"
        ).show()
        self._store.read("filter_sessions").orderBy("worst_rank").show()

    def history(self) -> None:
        """Work out which risk class each session held in every past month."""
        archive.backfill_risk_history(self._source, self._store, self.options.scoring)

    def retain(self) -> None:
        """Keep recent rows and focus windows in full, and the rest as minute summaries."""
        options = self.options
        archive.apply_retention(
            self._source,
            options.cutoff,
            self._store,
            options.span,
            options.scoring.limits,
        )

    def rebuild(self) -> None:
        """Store delivered telemetry with each second once, setting surplus rows aside."""
        maintenance.rebuild_store(self._data.read("telemetry"), self._store)

    def upsert(self) -> None:
        """Merge raw folders into a rebuilt store."""
        maintenance.upsert_uploads(self._raw, self._store)

    def refresh(self) -> None:
        """Add newly received rows to the stored session metrics."""
        options = self.options
        changes = refresh.refresh_metrics(
            self._data, self._store, options.cutoff, options.scoring
        )
        changes.groupBy("outcome").count().show()

    def correct(self) -> None:
        """Store the telemetry as corrected by sensor offsets and failure reports."""
        inputs = map(
            self._data.read, ("telemetry", "sensor_offsets", "failure_reports")
        )
        maintenance.write_corrected_telemetry(
            *inputs, self._store, self.options.scoring.limits
        )

    def export_windows(self) -> None:
        """Export every requested time window as CSV."""
        exports.export_windows(
            self._source, self._data.read("window_requests"), self._store
        )
        print(self._store.location("window_exports"))

    def export_focus(self) -> None:
        """Export the rows around each session's failure, or its last ones, as CSV."""
        span = self.options.span
        important_only = not self.options.all_rows
        exports.export_focus_windows(self._source, self._store, span, important_only)
        print(self._store.location("focus_exports"))

    def publish(self) -> None:
        """Write telemetry as a raw folder: a log per session and a manifest."""
        generated_at = self.options.generated_at or datetime.now().isoformat()
        exports.publish_raw_folder(self._source, self._store, generated_at)
        print(self._store.location("raw_folder"))

    def stream(self) -> None:
        """Run a streaming job until it has caught up, or for good with --every."""
        job, *tables = _STREAMS[self.options.job]
        if tables == ["log_files"] and "log_files" not in self._data:
            job = ingest.ingest_raw_folders
            inputs = [self.options.data]
        else:
            inputs = map(self._arriving, tables)
        job(*inputs, self._store, self.options.every).awaitTermination()

    def query(self) -> None:
        """Run a ready-made query."""
        queries = discover_queries()
        if self.options.name not in queries:
            raise ValueError(f"no such query; choose from {', '.join(sorted(queries))}")
        self._deliver(queries[self.options.name](self.spark, self.options.data))

    def show(self) -> None:
        """Read a stored table."""
        self._deliver(self._store.read(self.options.name))

    def superseded(self) -> None:
        """List the folders of a store that no current table uses."""
        for folder in self._store.superseded():
            print(folder)

    @property
    def _store(self) -> Store:
        return Store(self.spark, self.options.store)

    @property
    def _data(self) -> DataFolder:
        return DataFolder(self.spark, self.options.data)

    @property
    def _source(self) -> Tables:
        folder = DataFolder(self.spark, self.options.source)
        return (
            folder
            if "telemetry" in folder
            else Store(self.spark, folder.path).snapshot()
        )

    @property
    def _raw(self) -> RawFolders:
        has_log_files = "log_files" in DataFolder(self.spark, self.options.raw)
        return (read_uploads if has_log_files else scan_raw_folders)(
            self.spark, self.options.raw
        )

    def _arriving(self, table: str) -> DataFrame:
        if table == "flight_register":
            return self._data.read(table)
        return stream_table(self.spark, self.options.data, table)

    def _deliver(self, df: DataFrame) -> None:
        if self.options.out:
            df.write.parquet(self.options.out)
        else:
            df.show(truncate=40)

    def _print_report(self) -> None:
        location = self._store.location("report")
        lines = self.spark.read.text(escape_glob_path(location)).take(
            _MAX_PRINTED_LINES + 1
        )
        print("\n".join(line.value for line in lines[:_MAX_PRINTED_LINES]))
        if len(lines) > _MAX_PRINTED_LINES:
            print(f"... the whole report is in {location}")


_COMMANDS: dict[Callable[[Commands], None], str] = {
    Commands.run: "raw store --scoring",
    Commands.load: "raw store --strict",
    Commands.score: "source store --scoring",
    Commands.report: "store",
    Commands.dashboard: "source data store",
    Commands.drilldown: (
        "source store --sessions --folder --start --end --focus --all-rows --scoring"
    ),
    Commands.filter: "store --classes --min-score --max-score --failed-only --reasons",
    Commands.history: "source store --scoring",
    Commands.retain: "source cutoff store --span --scoring",
    Commands.rebuild: "data store",
    Commands.upsert: "raw store",
    Commands.refresh: "data store --cutoff --scoring",
    Commands.correct: "data store --scoring",
    Commands.export_windows: "source data store",
    Commands.export_focus: "source store --span --all-rows",
    Commands.publish: "source store --generated-at",
    Commands.stream: "job data store --every",
    Commands.query: "name data --out",
    Commands.show: "store name --out",
    Commands.superseded: "store",
}


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(
        "fleetgauge", description="Flight telemetry reliability jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for method, arg_names in _COMMANDS.items():
        subparser = subparsers.add_parser(
            method.__name__.replace("_", "-"), help=method.__doc__
        )
        subparser.set_defaults(method=method)
        for name in arg_names.split():
            subparser.add_argument(name, **_ARGUMENTS[name])
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("fleetgauge").setLevel(logging.INFO)
    try:
        options.method(
            Commands(SparkSession.getActiveSession() or build_session(), options)
        )
    except (FileNotFoundError, ValueError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0
