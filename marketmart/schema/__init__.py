"""Explicit schema definitions for all warehouse tables. Schemas are never inferred."""

from marketmart.schema.base import BASE_TABLES, FEEDS
from marketmart.schema.spec import ForeignKey, Tables, TableSpec
from marketmart.schema.star import F_ORDER_SELLER, STAR_TABLES

SPECS = {
    spec.name: spec for spec in (*BASE_TABLES, *STAR_TABLES, F_ORDER_SELLER, *FEEDS)
}

__all__ = ["SPECS", "ForeignKey", "TableSpec", "Tables"]
