"""The command line: one command for each flow, merge, stream and report."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from reelkit import schemas, tables
from reelkit.operators import blocks, curate, explorer
from reelkit.operators.lexicon import Lexicon
from reelkit.plans import merges
from reelkit.plans.everything import build_warehouse
from reelkit.plans.explorer import load_page
from reelkit.plans.flow import Flow
from reelkit.plans.playlists import build_playlists_flow, verify_predictions
from reelkit.plans.ratings import (
    RATINGS_FLOW,
    quarantine_ratings,
    read_nf_titles,
    row_counts,
)
from reelkit.queries import all_queries
from reelkit.session import build_session
from reelkit.sources import headed_csv
from reelkit.sources.files import FileLayout, RawFiles, stable_splits
from reelkit.sources.scratch import materialize
from reelkit.sources.warehouse import Warehouse
from reelkit.streaming import catalog as catalog_streams
from reelkit.streaming import ratings as rating_streams
from reelkit.streaming.runner import Inbox

ROWS_SHOWN = 50
STREAMS = (
    "unified-ratings",
    "monthly-ratings",
    "nf-totals",
    "mood-playlists",
    "predictions",
)


class Commands:
    """The commands, each a method that reads its options from the parsed arguments."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace) -> None:
        self.spark, self.args = spark, args

    def build(self) -> None:
        """Run every stage of both flows, and show how many rows each has stored."""
        inputs = self._inputs
        counts = build_warehouse(
            self.spark,
            inputs.folders,
            self.args.warehouse,
            inputs.layout,
            self.args.resume,
        )
        _show_report(counts.orderBy("output_name", "group_name"))

    def ratings(self) -> None:
        """Ingest both rating sources, link their catalogs and unify their ratings."""
        self._run(RATINGS_FLOW)
        if not self.args.stage:
            _show_report(row_counts(self._warehouse))

    def playlists(self) -> None:
        """Score the catalog, cluster it, and publish playlists and the explorer's predictions."""
        self._run(build_playlists_flow(self._inputs))

    def check(self) -> None:
        """Set invalid ratings aside, and audit the blocks of the NF rating files."""
        with stable_splits(self.spark):
            lines = materialize(blocks.number_lines(self._inputs.nf_rating_lines()))
        quarantine_ratings(self._inputs.ml_ratings(), lines, self._warehouse)
        self._warehouse.replace(
            tables.BLOCK_AUDIT, blocks.audit_blocks(lines, read_nf_titles(self._inputs))
        )
        _show_report(
            self._warehouse.read(tables.QUARANTINE)
            .groupBy("source", "reason")
            .count()
            .orderBy("source", "reason")
        )

    def verify(self) -> None:
        """Show the columns, first assignments and cluster sizes of the stored predictions."""
        _show_report(verify_predictions(self._warehouse).orderBy("cluster"))

    def explore(self) -> None:
        """Show the genre menu, and the list, headline figures and histograms of one selection."""
        args = self.args
        request = explorer.build_selection(
            self.spark,
            args.genre,
            (args.from_year, args.to_year),
            args.search,
            args.top,
        )
        listed = materialize(
            load_page(self._warehouse, requests=request, literal=args.literal)
        )
        _show_report(
            explorer.genre_facets(
                explorer.build_explorer_base(self._warehouse.read(tables.PREDICTIONS))
            )
        )
        _show_report(
            listed.orderBy("list_rank").drop("request_id"), explorer.LONGEST_LIST
        )
        for histogram in (explorer.sentiment_histogram, explorer.year_histogram):
            _show_report(histogram(listed).orderBy("bin_lo").drop("request_id"))

    def merge(self) -> None:
        """Merge a delivery into the current ratings, the bridge or the scored catalog."""
        spark = self.spark
        path = self.args.delivery
        warehouse = self._warehouse
        span_lines = self._inputs.layout.span_lines
        match self.args.kind:
            case "ratings":
                raw = headed_csv.ML_RATINGS.read(
                    spark, path, span_lines.get("ml_ratings")
                )
                merges.merge_ratings(curate.curate_ratings(raw), warehouse)
            case "movies":
                delivered = curate.curate_movies(
                    headed_csv.ML_MOVIES.read(spark, path, span_lines.get("ml_movies"))
                )
                movies = curate.curate_movies(self._inputs.ml_movies()).unionByName(
                    delivered
                )
                merges.refresh_bridge(
                    warehouse.read(tables.NF_TITLES), movies, delivered, warehouse
                )
            case "revisions":
                revisions = spark.read.schema(schemas.TITLE_REVISIONS).parquet(path)
                merges.merge_revisions(revisions, self._lexicon, warehouse)

    def stream(self) -> None:
        """Keep a table current from the files that arrive in a folder."""
        args, warehouse = self.args, self._warehouse
        inbox = Inbox(args.inbox, args.max_files, args.every)
        multi_line = "ml_ratings" in args.multi_line
        match args.name:
            case "unified-ratings":
                bridge = warehouse.read(tables.BRIDGE)
                query = rating_streams.append_unified_ratings(
                    inbox, bridge, warehouse, multi_line
                )
            case "monthly-ratings":
                query = rating_streams.maintain_monthly_ratings(
                    inbox, warehouse, multi_line
                )
            case "nf-totals":
                query = rating_streams.maintain_nf_totals(inbox, warehouse)
            case "mood-playlists":
                query = catalog_streams.maintain_mood_playlists(
                    inbox, self._lexicon, warehouse
                )
            case "predictions":
                centres = self.spark.read.parquet(
                    args.centres or warehouse.path(tables.CLUSTER_MODEL)
                )
                multi_line = "ml_movies" not in args.single_line
                query = catalog_streams.append_predictions(
                    inbox, self._lexicon, centres, warehouse, multi_line
                )
        query.awaitTermination()

    def query(self) -> None:
        """Run a ready-made query over a folder of landing tables."""
        result = all_queries()[self.args.name](self.spark, self.args.tables)
        if self.args.output:
            result.write.parquet(self.args.output)
        else:
            _show_report(result)

    @property
    def _warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.args.warehouse)

    @property
    def _inputs(self) -> RawFiles:
        layout = FileLayout(
            **dict(pattern.split("=", 1) for pattern in self.args.pattern),
            span_lines=dict.fromkeys(self.args.single_line, False)
            | dict.fromkeys(self.args.multi_line, True),
            title_metadata_columns=self.args.metadata_columns,
        )
        return RawFiles(self.spark, self.args.input or ["."], layout)

    @property
    def _lexicon(self) -> Lexicon:
        return Lexicon(self._inputs.sentiment_lexicon())

    def _run(self, flow: Flow) -> None:
        if self.args.stage:
            flow.stage(self.args.stage).run(self._inputs, self._warehouse)
        else:
            flow.run(self._inputs, self._warehouse, self.args.resume)


def build_parser() -> argparse.ArgumentParser:
    """The parser for all commands."""
    stored = argparse.ArgumentParser(add_help=False)
    stored.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )
    raw = argparse.ArgumentParser(add_help=False, parents=[stored])
    raw.add_argument(
        "--input",
        action="append",
        help="folder of raw exports; repeat it to name fallbacks",
    )
    raw.add_argument(
        "--pattern",
        action="append",
        default=[],
        metavar="EXPORT=GLOB",
        help="where one export lies",
    )
    for option, meaning in (
        ("--single-line", "has a record per line"),
        ("--multi-line", "has line breaks in fields"),
    ):
        raw.add_argument(
            option,
            action="append",
            default=[],
            metavar="EXPORT",
            help=f"this CSV export {meaning}",
        )
    raw.add_argument(
        "--metadata-columns",
        nargs=6,
        metavar=("ID", "TYPE", "TITLE", "DESCRIPTION", "CATEGORIES", "YEAR"),
        help="header names, for a metadata export with other headings",
    )

    parser = argparse.ArgumentParser(prog="reelkit", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add(
        command: Callable[[Commands], None], *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        summary = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(command=command)
        return subparser

    resume = {
        "action": "store_true",
        "help": "skip the stages that an interrupted run finished",
    }
    add(Commands.build, raw).add_argument("--resume", **resume)
    for flow in (Commands.ratings, Commands.playlists):
        part = add(flow, raw).add_mutually_exclusive_group()
        part.add_argument("--stage", help="run only this stage")
        part.add_argument("--resume", **resume)
    add(Commands.check, raw)
    add(Commands.verify, stored)

    explore = add(Commands.explore, stored)
    explore.add_argument("--genre")
    explore.add_argument("--from-year", type=int)
    explore.add_argument("--to-year", type=int)
    explore.add_argument("--search", help="a regular expression to find in titles")
    explore.add_argument(
        "--literal", action="store_true", help="take the search as plain text"
    )
    explore.add_argument("--top", type=int, help="list length, from 10 to 500")

    merge = add(Commands.merge, raw)
    merge.add_argument("kind", choices=("ratings", "movies", "revisions"))
    merge.add_argument("delivery", help="the delivered files")

    stream = add(Commands.stream, raw)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument("inbox", help="folder in which the files arrive")
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="poll at this interval, such as '1 minute'; else run once",
    )
    stream.add_argument("--max-files", type=int, help="files per batch")
    stream.add_argument(
        "--centres",
        help="Parquet table of centres; by default the stored cluster model",
    )

    query = add(Commands.query)
    query.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query.add_argument("--tables", required=True, help="folder of landing tables")
    query.add_argument(
        "--output",
        help="new folder for the result as Parquet; by default its first rows are shown",
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("reelkit").setLevel(logging.INFO)
    args.command(Commands(spark or build_session(), args))


def _show_report(report: DataFrame, rows: int = ROWS_SHOWN) -> None:
    report.show(rows, truncate=60)
