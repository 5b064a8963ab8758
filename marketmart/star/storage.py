"""Write star schema tables in dependency order and open them for reading."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from marketmart.concurrency import map_concurrently
from marketmart.errors import WarehouseError
from marketmart.incremental.dimensions import extend_dimension
from marketmart.schema import Tables, TableSpec
from marketmart.schema.star import DIMENSIONS, FACTS, STAR_TABLES
from marketmart.scratch import Staging
from marketmart.sources.catalog import CatalogWarehouse
from marketmart.sources.warehouse import Warehouse, open_base
from marketmart.star.dimensions import DIMENSION_BUILDERS
from marketmart.star.facts import FACT_BUILDERS, keyed_orders
from marketmart.star.freshness import require_current_star


def store_star_tables(
    base: Tables, star: Warehouse, specs: Sequence[TableSpec] = STAR_TABLES
) -> None:
    """Overwrite the requested tables and the dimensions they reference.

    Dimensions are written first so facts can look up the persisted surrogate keys. A dimension
    referenced by another stored fact is only extended, since new keys would corrupt that fact.
    """
    store_dimensions(base, star, specs)
    store_facts(base, star, specs)


def store_dimensions(base: Tables, star: Warehouse, specs: Sequence[TableSpec]) -> None:
    """Write the requested and referenced dimensions. See :func:`store_star_tables`."""
    names = {spec.name for spec in specs} | _get_referenced_dimensions(specs)
    in_use = _get_referenced_dimensions(
        fact for fact in FACTS if fact not in specs and fact.name in star
    )

    def store_dimension(spec: TableSpec) -> None:
        if spec.name in in_use:
            extend_dimension(base, star, spec)
        else:
            star.replace(spec, DIMENSION_BUILDERS[spec.name](base))

    map_concurrently(
        star.spark, store_dimension, [d for d in DIMENSIONS if d.name in names]
    )


def store_facts(base: Tables, star: Warehouse, specs: Sequence[TableSpec]) -> None:
    """Overwrite the requested fact tables, computing their shared order-customer join once."""
    facts = [spec for spec in specs if spec.name in FACT_BUILDERS]
    with Staging(star.spark, "keyed-orders") as staging:
        orders = staging.store(keyed_orders(base, star)) if len(facts) > 1 else None

        def store_fact(spec: TableSpec) -> None:
            star.replace(spec, FACT_BUILDERS[spec.name](base, star, orders))

        map_concurrently(star.spark, store_fact, facts)


def build_partial_star(
    spark: SparkSession, folder: str, *specs: TableSpec, target: str | None = None
) -> Warehouse:
    """Build the requested star tables from ``folder`` into ``target`` (default: scratch space).

    Rejects a target that holds a complete star schema, whose tables are validated and replaced
    together.
    """
    star = Warehouse(spark, target)
    if star.is_complete("star"):
        raise WarehouseError(
            f"{star.root} holds a whole star, which can only be rebuilt whole"
        )
    store_star_tables(open_base(spark, folder), star, specs)
    return star


def open_star(
    spark: SparkSession, folder: str, *specs: TableSpec, arranged: bool = False
) -> Warehouse:
    """Open the star layer in ``folder``, or build the requested tables in scratch space if absent.

    Scratch tables use their declared storage layout only if ``arranged`` is set, since it is not
    worth the cost for a single scan.

    Raises:
        StaleStarError: If base tables have changed since the stored star was last refreshed.
    """
    star = open_star_for_audit(spark, folder, *specs, arranged=arranged)
    if star.is_complete("star"):
        require_current_star(star)
    return star


def open_star_for_audit(
    spark: SparkSession, folder: str, *specs: TableSpec, arranged: bool = False
) -> Warehouse:
    """Like :func:`open_star`, but skip the freshness check so a stale star can be audited."""
    warehouse = CatalogWarehouse(spark, folder)
    warehouse.require_readable("star")
    if warehouse.is_complete("star"):
        return warehouse
    star = Warehouse(spark) if arranged else _NoLayoutWarehouse(spark)
    store_star_tables(open_base(spark, folder), star, specs)
    return star


class _NoLayoutWarehouse(Warehouse):
    """A warehouse that writes tables without repartitioning or sorting."""

    def replace(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        return super().replace(TableSpec(spec.name, spec.columns), df)


def _get_referenced_dimensions(specs: Iterable[TableSpec]) -> set[str]:
    return {key.parent for spec in specs for key in spec.foreign_keys}
