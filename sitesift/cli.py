"""Crawl, index and search from the command line. Inputs are Parquet paths; outputs are stores."""

import argparse
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from sitesift import limits
from sitesift.functions.bm25 import Bm25
from sitesift.functions.pages import page_text, readable_text
from sitesift.operators.records import truncate_fields, limit_per_domain
from sitesift.operators.visits import start_urls
from sitesift.plans import (
    crawling,
    end_to_end,
    indexing,
    page_store,
    purging,
    searching,
)
from sitesift.queries.catalog import get_all_queries
from sitesift.session import build_session
from sitesift.sources.domain_report import read_domain_report
from sitesift.sources.record_folders import list_record_folder, read_record_folder
from sitesift.sources.store import NothingPublished, Store
from sitesift.sources.tables import read_table, stream_table
from sitesift.streaming import crawling as crawl_streams
from sitesift.streaming import searching as search_streams
from sitesift.streaming.indexing import stream_index

_MAX_DISPLAY_ROWS = 50


def _count_or_all(text: str) -> int | None:
    if text == "all":
        return None
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError(f'need a number from 1 or "all", not {text!r}')
    return int(text)


_OPTIONS = {
    "name": dict(choices=get_all_queries(), metavar="name", help="one of: %(choices)s"),
    "--conf": dict(
        action="append", default=[], metavar="KEY=VALUE", help="a Spark setting"
    ),
    "--budget": dict(
        type=int, default=limits.MAX_VISITS_PER_HOST, help="visits per host"
    ),
    "--crawler": dict(
        default=limits.CRAWLER_NAME, help="the crawler's name in robots files"
    ),
    "--site": dict(
        action="append", default=[], help="crawl only this site; may be repeated"
    ),
    "--keep": dict(help="a SQL condition on url and host that pages must meet"),
    "--readable": dict(
        action="store_true", help="leave scripts and menus out of the text"
    ),
    "--folder": dict(
        action="store_true", help="the input is a folder per domain, not a table"
    ),
    "--sites": dict(help="a site list, whose hosts are reported even without pages"),
    "--max-pages": dict(
        type=int, default=limits.MAX_PAGES_PER_DOMAIN, help="pages per domain"
    ),
    "--title-bytes": dict(type=int, default=limits.TITLE_BYTES),
    "--body-bytes": dict(type=int, default=limits.BODY_BYTES),
    "--table": dict(
        action="store_true", help="the query is the path of a table of queries"
    ),
    "--syntax": dict(
        action="store_true", help="honour quotes, signs, brackets and fields"
    ),
    "--expansions": dict(
        type=_count_or_all,
        default=limits.PREFIX_EXPANSIONS,
        help='terms per begun word, or "all"',
    ),
    "-k": dict(type=int, default=limits.RESULTS_PER_QUERY, help="results per query"),
    "--k1": dict(type=float, default=Bm25.k1),
    "--b": dict(type=float, default=Bm25.b),
    "--output": dict(
        help="publish the results in this store instead of showing the first"
    ),
    "--stage": dict(
        action="append", choices=end_to_end.STAGES, help="run only this stage"
    ),
    "--every": dict(help='keep running, with a batch this often, such as "5 minutes"'),
}

_Command = Callable[[SparkSession, Namespace], object]
_COMMANDS: dict[_Command, list[str]] = {}


def _register_command(arguments: str) -> Callable[[_Command], _Command]:
    def register(command: _Command) -> _Command:
        _COMMANDS[command] = arguments.split()
        return command

    return register


@_register_command("fetches store --budget --keep --readable")
def ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest a log of fetched responses into a page store."""
    crawling.ingest_fetches(
        read_table(spark, args.fetches, "fetches", spread=True),
        Store(spark, args.store),
        args.budget,
        keep=expr(args.keep) if args.keep else None,
        extract=readable_text if args.readable else page_text,
    )


@_register_command("sites fetches robots store --site --budget --crawler")
def crawl(spark: SparkSession, args: Namespace) -> None:
    """Crawl recorded responses from the seed sites and write a page store."""
    tables = args.sites, args.fetches, args.robots
    crawling.crawl_sites(
        *tables, Store(spark, args.store), args.site, args.budget, args.crawler
    )


@_register_command("sites fetches robots store --budget --crawler")
def next_batch(spark: SparkSession, args: Namespace) -> None:
    """Publish the list of URLs to fetch next."""
    crawling.publish_fetch_list(
        read_table(spark, args.sites, "start_sites"),
        read_table(spark, args.fetches, "fetches", spread=True),
        read_table(spark, args.robots, "robots_files"),
        Store(spark, args.store),
        args.budget,
        args.crawler,
    )


@_register_command("records store")
def save_pages(spark: SparkSession, args: Namespace) -> None:
    """Build a page store from pages whose text is already extracted."""
    page_store.save_pages(
        read_table(spark, args.records, "page_records"), Store(spark, args.store)
    )


@_register_command("changes store")
def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge a recrawl's changes into a page store."""
    changes = read_table(spark, args.changes, "recrawl_records")
    page_store.merge_recrawl(changes, Store(spark, args.store))


@_register_command("fetches store changes")
def recrawl(spark: SparkSession, args: Namespace) -> None:
    """Compare new responses with a page store, publish the changes, and merge them into it."""
    fetches = read_table(spark, args.fetches, "fetches", spread=True)
    store = Store(spark, args.store)
    output = Store(spark, args.changes)
    changes_version = page_store.publish_changes(
        fetches, store.open().read("pages"), output
    )
    page_store.merge_recrawl(changes_version.read("changes"), store)


@_register_command("changes store folder index --title-bytes --body-bytes")
def hand_over(spark: SparkSession, args: Namespace) -> None:
    """Merge changes into a page store, then update and index its exported record files."""
    end_to_end.hand_over_recrawl(
        read_table(spark, args.changes, "recrawl_records"),
        Store(spark, args.store),
        args.folder,
        Store(spark, args.index),
        title_bytes=args.title_bytes,
        body_bytes=args.body_bytes,
    )


@_register_command("store host --output")
def host_pages(spark: SparkSession, args: Namespace) -> None:
    """Read one host's pages from a page store."""
    _write_or_show(
        page_store.host_pages(Store(spark, args.store).open(), args.host), args.output
    )


@_register_command("store index sites robots --crawler")
def purge(spark: SparkSession, args: Namespace) -> None:
    """Remove pages now disallowed by the seed list or robots.txt from a store and its index."""
    purging.purge_barred_pages(
        Store(spark, args.store),
        Store(spark, args.index),
        read_table(spark, args.sites, "start_sites"),
        read_table(spark, args.robots, "robots_files"),
        args.crawler,
    )


@_register_command("store")
def unused(spark: SparkSession, args: Namespace) -> None:
    """List the folders in a store that its two latest versions do not reference."""
    print(*Store(spark, args.store).unused_folders(), sep="\n")


@_register_command("store folder")
def export_records(spark: SparkSession, args: Namespace) -> None:
    """Write a page store as record files, one folder per host."""
    page_store.export_pages(Store(spark, args.store).open().read("pages"), args.folder)


@_register_command("files store --folder")
def import_records(spark: SparkSession, args: Namespace) -> None:
    """Load record files into a page store."""
    if args.folder:
        files = read_record_folder(args.files, list_record_folder(spark, args.files))
    else:
        files = read_table(spark, args.files, "record_files")
    indexing.import_record_files(files, Store(spark, args.store))


@_register_command("files index --folder --max-pages --title-bytes --body-bytes")
def index_records(spark: SparkSession, args: Namespace) -> None:
    """Build an index from record files."""
    caps = dict(
        max_pages=args.max_pages,
        title_bytes=args.title_bytes,
        body_bytes=args.body_bytes,
    )
    if args.folder:
        indexing.index_record_folder(args.files, Store(spark, args.index), **caps)
    else:
        files = read_table(spark, args.files, "record_files", spread=True)
        indexing.index_record_files(files, Store(spark, args.index), **caps)


@_register_command("store index --sites --max-pages --title-bytes --body-bytes")
def index(spark: SparkSession, args: Namespace) -> None:
    """Build an index from a page store."""
    pages = limit_per_domain(
        Store(spark, args.store).open().read("pages"), args.max_pages
    )
    seed_urls = (
        start_urls(read_table(spark, args.sites, "start_sites")) if args.sites else None
    )
    docs = truncate_fields(pages, args.title_bytes, args.body_bytes)
    indexing.build_index(docs, Store(spark, args.index), seed_urls)


@_register_command("changes index --title-bytes --body-bytes")
def update_index(spark: SparkSession, args: Namespace) -> None:
    """Apply a recrawl's changes to an index."""
    changes = read_table(spark, args.changes, "recrawl_records")
    truncated_changes = truncate_fields(changes, args.title_bytes, args.body_bytes)
    indexing.apply_recrawl(truncated_changes, Store(spark, args.index))


@_register_command("index query --table --syntax --expansions -k --k1 --b --output")
def search(spark: SparkSession, args: Namespace) -> None:
    """Search an index with a single query or a table of queries."""
    queries = (
        read_table(spark, args.query, "saved_queries") if args.table else args.query
    )
    store = Store(spark, args.index)
    bm25 = Bm25(args.k1, args.b)
    results = searching.search_index(
        store, queries, args.k, bm25, args.syntax, args.expansions
    )
    _write_or_show(results, args.output)


@_register_command("index clauses store -k")
def search_clauses(spark: SparkSession, args: Namespace) -> None:
    """Run a table of structured queries."""
    opened_index = indexing.open_index(Store(spark, args.index))
    clauses = read_table(spark, args.clauses, "query_clauses")
    searching.run_structured_searches(
        opened_index, clauses, Store(spark, args.store), args.k
    )


@_register_command("index requests store --expansions")
def answer(spark: SparkSession, args: Namespace) -> None:
    """Process a log of raw front-end search requests."""
    requests = read_table(spark, args.requests, "search_requests", spread=True)
    index_store = Store(spark, args.index)
    output = Store(spark, args.store)
    searching.serve_requests(index_store, requests, output, args.expansions)


@_register_command("index --output")
def domains(spark: SparkSession, args: Namespace) -> None:
    """Report the pages indexed per domain."""
    report_path = indexing.domain_report_path(Store(spark, args.index).open())
    _write_or_show(read_domain_report(spark, report_path).orderBy("place"), args.output)


@_register_command(
    "fetches queries store --stage --budget --title-bytes --body-bytes -k"
)
def run(spark: SparkSession, args: Namespace) -> None:
    """Run the ingest, index and search stages, skipping those that are up to date."""
    store = Store(spark, args.store)
    stages = args.stage or end_to_end.STAGES
    caps = args.budget, args.title_bytes, args.body_bytes, args.k
    end_to_end.fetch_to_search(args.fetches, args.queries, store, stages, *caps)


@_register_command("fetches store --every")
def stream_ingest(spark: SparkSession, args: Namespace) -> None:
    """Stream fetched responses into a page store as new files arrive."""
    fetches = stream_table(spark, args.fetches, "fetches")
    crawl_streams.stream_ingest(
        fetches, Store(spark, args.store), args.every
    ).awaitTermination()


@_register_command("changes store --every")
def stream_merge(spark: SparkSession, args: Namespace) -> None:
    """Merge recrawl changes into a page store as new files arrive."""
    changes = stream_table(spark, args.changes, "recrawl_records")
    crawl_streams.stream_recrawl(
        changes, Store(spark, args.store), args.every
    ).awaitTermination()


@_register_command("files index --every")
def stream_records(spark: SparkSession, args: Namespace) -> None:
    """Incrementally index tables of record files as they arrive."""
    files = stream_table(spark, args.files, "record_files")
    stream_index(files, Store(spark, args.index), args.every).awaitTermination()


@_register_command("index requests store --syntax --expansions -k --every")
def stream_search(spark: SparkSession, args: Namespace) -> None:
    """Process search requests as new files arrive."""
    requests = stream_table(spark, args.requests, "search_requests")
    stores = Store(spark, args.index), Store(spark, args.store)
    options = args.k, args.every, args.syntax, args.expansions
    search_streams.stream_search(requests, *stores, *options).awaitTermination()


@_register_command("name data_dir --output")
def query(spark: SparkSession, args: Namespace) -> None:
    """Run any named query on a folder of input tables."""
    _write_or_show(get_all_queries()[args.name](spark, args.data_dir), args.output)


def _write_or_show(results: DataFrame, output: str | None) -> None:
    if output:
        Store(results.sparkSession, output).publish(results=results)
        return
    if "rank" in results.columns:
        results = results.orderBy(results.columns[0], "rank")
    results.show(_MAX_DISPLAY_ROWS, truncate=200)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected subcommand."""
    parser = argparse.ArgumentParser(prog="sitesift", description=__doc__)
    parser.add_argument("--conf", **_OPTIONS["--conf"])
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arguments in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **_OPTIONS.get(argument, {}))
    args = parser.parse_args(argv)
    spark = build_session(dict(setting.partition("=")[::2] for setting in args.conf))
    try:
        args.command(spark, args)
    except NothingPublished as error:
        parser.exit(1, f"sitesift: {error}\n")
