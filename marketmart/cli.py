"""Load, build, update and query a marketplace warehouse."""

import argparse
import inspect
import logging
from collections.abc import Callable, Iterable, Sequence
from functools import partial
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from marketmart.analytics import queries as analytics
from marketmart.errors import ConstraintError, MissingInputError, WarehouseError
from marketmart.incremental import queries as incremental
from marketmart.incremental.dimensions import extend_dimensions
from marketmart.incremental.refresh import apply_updates
from marketmart.models import queries as models
from marketmart.operators.frames import create_literal_df
from marketmart.plans import queries as plans
from marketmart.plans.base_load import LoadResult, load_base_layer
from marketmart.plans.extract import extract_sample
from marketmart.plans.lookups import MEMBER_KINDS, lookup_member_lines
from marketmart.plans.refresh import build_inventory, refresh_warehouse
from marketmart.plans.star_build import StarResult, build_star_layer
from marketmart.quality import queries as quality
from marketmart.reports import queries as reports
from marketmart.schema import SPECS
from marketmart.schema.base import BASE_TABLES, CATEGORY_TRANSLATION
from marketmart.schema.star import F_ORDER_ITEM
from marketmart.session import create_session
from marketmart.sources.catalog import CatalogWarehouse
from marketmart.sources.warehouse import Warehouse, open_base
from marketmart.star import queries as star
from marketmart.star.freshness import changed_sources
from marketmart.star.storage import open_star
from marketmart.streaming import alerts, ingest, sales, status_board
from marketmart.streaming.runner import StreamOptions, read_file_stream
from marketmart.uploads import queries as uploads

log = logging.getLogger(__name__)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries(modules: Iterable[ModuleType]) -> dict[str, Query]:
    """Return the public functions defined in the given ``queries`` modules, keyed by name."""
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


QUERIES = discover_queries(
    [reports, star, quality, plans, uploads, incremental, analytics, models]
)

# Streaming job name -> (start function, streaming source tables, whether it reads base tables).
STREAMS = {
    "csv-ingest": (ingest.start_csv_ingest, ["csv_records"], False),
    "reviews-upsert": (ingest.start_reviews_upsert, ["order_reviews"], False),
    "monthly-gmv": (sales.start_monthly_gmv, ["order_items"], True),
    "purchase-windows": (sales.start_purchase_windows, ["market_orders"], True),
    "status-board": (status_board.start_status_board, ["order_updates"], True),
    "review-alerts": (
        alerts.start_review_alerts,
        ["market_orders", "order_reviews"],
        False,
    ),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return 0 on success, or 1 on a data or warehouse state error."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("marketmart").setLevel(logging.INFO)
    try:
        args.run(args)
    except WarehouseError as error:
        log.error("%s", error)
        return 1
    return 0


def _load(args: argparse.Namespace) -> None:
    """Overwrite the nine base tables with validated CSV exports."""
    _show_load(load_base_layer(args.source, _open_warehouse(args), dict(args.file)))


def _build_star(args: argparse.Namespace) -> None:
    """Rebuild the star layer from the base tables, then validate and reconcile it."""
    _show_star(build_star_layer(_base(args), _open_warehouse(args, args.buckets)))


def _refresh(args: argparse.Namespace) -> None:
    """Load the base tables, then build and reconcile the star layer. Rerun if interrupted."""
    warehouse = _open_warehouse(args, args.buckets)
    result = refresh_warehouse(args.source, warehouse, dict(args.file))
    if result.load:
        _show_load(result.load)
    _show_star(result.star)
    _show(build_inventory(warehouse))


def _apply_updates(args: argparse.Namespace) -> None:
    """Merge order and order item updates into the stored tables, then reconcile them."""
    warehouse = _open_warehouse(args)
    batch = Warehouse(warehouse.spark, args.folder)
    names = ("order_updates", "order_item_updates")
    if not any(name in batch for name in names):
        raise MissingInputError(f"{args.folder} holds neither {' nor '.join(names)}")
    feeds = (
        (
            batch[name]
            if name in batch
            else create_literal_df(batch.spark, [], SPECS[name].ddl)
        )
        for name in names
    )
    if (checks := apply_updates(warehouse, *feeds)) is not None:
        _show(checks)


def _extend_dimensions(args: argparse.Namespace) -> None:
    """Append new members and dates to the dimensions, preserving existing keys."""
    warehouse = _open_warehouse(args)
    warehouse.require_readable("star")
    extend_dimensions(_base(args), warehouse)


def _stream(args: argparse.Namespace) -> None:
    """Run a streaming job on the Parquet files that arrive under INBOX/<table>."""
    start_stream, tables, reads_base = STREAMS[args.job]
    warehouse = _open_warehouse(args)
    spark = warehouse.spark
    inputs = [
        read_file_stream(spark, SPECS[table], f"{args.inbox}/{table}")
        for table in tables
    ]
    if reads_base:
        inputs.append(_base(args))
    options = StreamOptions(every=args.every, key_shards=args.key_shards)
    start_stream(*inputs, warehouse, options).awaitTermination()


def _fold_reviews(args: argparse.Namespace) -> None:
    """Compact pending changes from the review stream into the review table."""
    ingest.compact_review_changes(_open_warehouse(args))


def _gate_uploads(args: argparse.Namespace) -> None:
    """Validate a folder's CSV records, storing valid uploads and rejecting the rest."""
    results = uploads.csv_upload_gate(create_session(), args.folder, args.output)
    _show(results.groupBy("verdict").count())


def _publish(args: argparse.Namespace) -> None:
    """Write the ten business reports for both layers and show any mismatches."""
    _show(plans.business_reports_publish(create_session(), args.folder, args.output))


def _extract(args: argparse.Namespace) -> None:
    """Write a consistent sample of orders and all their related records."""
    spark = create_session()
    base = open_base(spark, args.folder)
    target = Warehouse(spark, args.output)
    extract_sample(base, target, args.percent, args.seed)
    target.replace(CATEGORY_TRANSLATION, base.read(CATEGORY_TRANSLATION))
    _show(build_inventory(target))


def _query(args: argparse.Namespace) -> None:
    """Show or save the result of a named query."""
    query = QUERIES[args.name]
    if args.target:
        if "target" not in inspect.signature(query).parameters:
            raise WarehouseError(
                f"{args.name} stores no tables; use --save for its result"
            )
        query = partial(query, target=args.target)
    _write_or_show(query(create_session(), args.folder), args.save)


def _sql(args: argparse.Namespace) -> None:
    """Show or save the result of a Spark SQL query over the base and star tables in a folder."""
    warehouse = CatalogWarehouse(create_session(), args.folder)
    warehouse.require_readable("base", "star")
    if warehouse.is_complete("star") and (changed_tables := changed_sources(warehouse)):
        log.warning("The star tables lag behind %s", ", ".join(changed_tables))
    for table in SPECS:
        if table in warehouse:
            warehouse[table].createOrReplaceTempView(table)
    _write_or_show(warehouse.spark.sql(args.statement), args.save)


def _find(args: argparse.Namespace) -> None:
    """Show or save the rows of a base table that match a lookup key value."""
    spec = SPECS[args.table]
    if args.key not in spec.lookup_by:
        raise WarehouseError(f"{spec.name} is searched by {', '.join(spec.lookup_by)}")
    _write_or_show(
        open_base(create_session(), args.folder).find(spec, args.key, args.value),
        args.save,
    )


def _sales_of(args: argparse.Namespace) -> None:
    """Show or save the sales lines for a seller, product or customer."""
    star_tables = open_star(create_session(), args.folder, F_ORDER_ITEM)
    _write_or_show(lookup_member_lines(star_tables, args.kind, args.value), args.save)


def _list(_: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in QUERIES.items():
        print(f"{name:34} {inspect.getdoc(query).splitlines()[0]}")


def _open_warehouse(
    args: argparse.Namespace, num_buckets: int | None = None
) -> CatalogWarehouse:
    return CatalogWarehouse(
        create_session(), args.warehouse, args.database, num_buckets
    )


def _base(args: argparse.Namespace) -> Warehouse:
    return open_base(create_session(), args.base or args.warehouse)


def _show(*reports: DataFrame) -> None:
    for report in reports:
        report.show(100, truncate=False)


def _write_or_show(result: DataFrame, path: str | None) -> None:
    if path:
        result.write.parquet(path)
    else:
        _show(result)


def _show_load(result: LoadResult) -> None:
    _show(result.report)
    if not result.published:
        raise ConstraintError("base", result.broken_constraints)


def _show_star(result: StarResult) -> None:
    _show(result.row_counts, result.reconciliation)


def _file_name(text: str) -> tuple[str, str]:
    table, _, file_name = text.partition("=")
    tables = [spec.name for spec in BASE_TABLES]
    if table not in tables or not file_name:
        raise argparse.ArgumentTypeError(
            f"expected TABLE=NAME with one of {', '.join(tables)}"
        )
    return table, file_name


_ARGUMENTS = {
    "source": dict(help="folder of CSV exports"),
    "warehouse": dict(help="folder of the warehouse to change"),
    "folder": dict(help="folder of tables to read, each called <table>.parquet"),
    "output": dict(help="folder to store the resulting tables in"),
    "inbox": dict(help="folder with one subfolder of arriving files per table"),
    "job": dict(choices=STREAMS),
    "name": dict(choices=QUERIES, metavar="name", help="see the command 'list'"),
    "table": dict(choices=[spec.name for spec in BASE_TABLES if spec.lookup_by]),
    "key": dict(help="the column to search"),
    "kind": dict(choices=MEMBER_KINDS),
    "value": dict(help="the id or name to look for"),
    "statement": dict(help="a query, in which tables go by their plain names"),
    "--file": dict(
        type=_file_name,
        action="append",
        default=[],
        metavar="TABLE=NAME",
        help="the name of an export that is not called <table>.csv",
    ),
    "--base": dict(help="folder of the base tables, if they are not in the warehouse"),
    "--database": dict(help="the warehouse's name in Spark's catalog"),
    "--buckets": dict(
        type=int, help="bucket both facts by order id, into this many buckets"
    ),
    "--every": dict(
        help="keep running, with a batch at this interval, such as '1 minute'"
    ),
    "--key-shards": dict(
        type=int,
        default=StreamOptions.key_shards,
        help="tasks per key in a join of two streams",
    ),
    "--percent": dict(type=int, default=10, help="share of the orders to draw"),
    "--seed": dict(type=int, default=0, help="the same seed draws the same orders"),
    "--target": dict(help="folder in which to keep the tables that the query stores"),
    "--save": dict(
        metavar="PATH", help="write the whole result to this new Parquet folder"
    ),
}

_COMMANDS = {
    "load": (_load, ["source", "warehouse", "--file", "--database"]),
    "build-star": (_build_star, ["warehouse", "--base", "--buckets", "--database"]),
    "refresh": (_refresh, ["source", "warehouse", "--file", "--buckets", "--database"]),
    "apply-updates": (_apply_updates, ["folder", "warehouse", "--database"]),
    "extend-dimensions": (_extend_dimensions, ["warehouse", "--base", "--database"]),
    "stream": (
        _stream,
        [
            "job",
            "inbox",
            "warehouse",
            "--base",
            "--every",
            "--key-shards",
            "--database",
        ],
    ),
    "fold-reviews": (_fold_reviews, ["warehouse", "--database"]),
    "gate-uploads": (_gate_uploads, ["folder", "output"]),
    "publish": (_publish, ["folder", "output"]),
    "extract": (_extract, ["folder", "output", "--percent", "--seed"]),
    "query": (_query, ["name", "folder", "--save", "--target"]),
    "sql": (_sql, ["statement", "folder", "--save"]),
    "find": (_find, ["table", "key", "value", "folder", "--save"]),
    "sales-of": (_sales_of, ["kind", "value", "folder", "--save"]),
    "list": (_list, []),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="marketmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser
