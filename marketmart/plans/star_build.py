"""Rebuild the star layer from the base layer and validate it."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from marketmart.concurrency import map_concurrently, run_concurrently
from marketmart.errors import ConstraintError
from marketmart.quality.audits import null_keys
from marketmart.quality.constraints import broken_constraints
from marketmart.quality.profile import row_counts
from marketmart.quality.reconcile import reconcile
from marketmart.schema import Tables
from marketmart.schema.star import STAR_TABLES
from marketmart.sources.catalog import CatalogWarehouse
from marketmart.sources.warehouse import Warehouse
from marketmart.star.dimensions import require_purchase_times
from marketmart.star.freshness import (
    has_current_dimensions,
    record_dimensions,
    record_sources,
)
from marketmart.star.storage import store_dimensions, store_facts

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StarResult:
    """Row counts and reconciliation results for the tables written by a star build."""

    row_counts: DataFrame
    reconciliation: DataFrame


def build_star_layer(
    base: Tables, target: CatalogWarehouse, resume: bool = False
) -> StarResult:
    """Overwrite the five dimension and two fact tables; base tables are not modified.

    Surrogate keys are regenerated, so old facts do not match new dimensions. The layer is therefore
    marked incomplete until all seven tables are written and validated; rerun an interrupted job.
    Null counts of the facts' foreign keys are logged, and reconciliation mismatches as warnings.

    With ``resume``, the dimensions of an interrupted build are reused if all were written and the
    library has not modified them or any base table since.

    Raises:
        EmptyCalendarError: If no order has a purchase timestamp. Raised before any write.
        ConstraintError: If a stored key is null, duplicated or has no matching dimension row.
    """
    require_purchase_times(base["market_orders"])
    replace_star(base, target, resume)
    reconciliation, null_counts, _ = run_concurrently(
        target.spark,
        lambda: reconcile(base, target),
        lambda: null_keys(target).collect(),
        lambda: refresh_statistics(target),
    )
    for row in null_counts:
        log.info(
            "%s.%s is null in %s rows",
            row["fact_table"],
            row["key_column"],
            row["null_keys"],
        )
    return StarResult(row_counts(target, STAR_TABLES), reconciliation)


def replace_star(base: Tables, target: Warehouse, resume: bool = False) -> None:
    """Write all seven tables and mark the layer complete only if its key constraints pass."""
    with target.rebuilding("star"):
        if not (resume and has_current_dimensions(target)):
            record_sources(target, base)
            store_dimensions(base, target, STAR_TABLES)
            record_dimensions(target)
        store_facts(base, target, STAR_TABLES)
        violations = broken_constraints(target, STAR_TABLES)
        if violations:
            raise ConstraintError("star", violations)


def refresh_statistics(star: CatalogWarehouse) -> None:
    """Recompute optimizer statistics for the seven star tables."""
    map_concurrently(star.spark, star.analyze, STAR_TABLES)
