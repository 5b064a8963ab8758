"""Track whether a stored star schema is up to date with its base tables."""

import json
from collections.abc import Collection

from marketmart.errors import StaleStarError
from marketmart.schema import Tables
from marketmart.schema.base import BASE_TABLES, GEOLOCATION
from marketmart.schema.star import DIMENSIONS
from marketmart.sources.warehouse import Warehouse

_SOURCES = [spec.name for spec in BASE_TABLES if spec is not GEOLOCATION]
# Metadata key for the base table versions and their folder, if it differs from the star's root.
_NOTE = "star_sources"
# Metadata key for the dimension versions and the source metadata as of the last dimension write.
_DIMENSIONS_NOTE = "star_dimensions"


def record_sources(
    star: Warehouse, base: Tables, catching_up: Collection[str] = ()
) -> None:
    """Record the current ``base`` table versions, marking tables in ``catching_up`` as pending."""
    source = base if isinstance(base, Warehouse) else star
    versions = {
        name: None if name in catching_up else source.version(name) for name in _SOURCES
    }
    folder = None if source.root == star.root else source.root
    star.write_note(_NOTE, json.dumps({"folder": folder, "versions": versions}))


def changed_sources(star: Warehouse, count_catching_up: bool = True) -> list[str]:
    """Return the names of base tables with changes not yet applied to the star schema."""
    metadata = json.loads(star.read_note(_NOTE) or "{}")
    base = Warehouse(star.spark, metadata.get("folder") or star.root)
    versions = metadata.get("versions") or dict.fromkeys(_SOURCES, "")
    return [
        name
        for name, version in versions.items()
        if (count_catching_up if version is None else version != base.version(name))
    ]


def record_dimensions(star: Warehouse) -> None:
    """Record that all dimensions have been built from the recorded source versions."""
    star.write_note(_DIMENSIONS_NOTE, _dimension_state(star))


def has_current_dimensions(star: Warehouse) -> bool:
    """Return True if no dimension or base table has changed since :func:`record_dimensions`."""
    return star.read_note(_DIMENSIONS_NOTE) == _dimension_state(
        star
    ) and not changed_sources(star)


def _dimension_state(star: Warehouse) -> str:
    return json.dumps(
        [star.read_note(_NOTE), *(star.version(spec.name) for spec in DIMENSIONS)]
    )


def require_current_star(star: Warehouse) -> None:
    if changed_tables := changed_sources(star):
        raise StaleStarError(
            f"The star in {star.root} lags behind {', '.join(changed_tables)}; "
            "finish applying the updates, or rebuild it"
        )
