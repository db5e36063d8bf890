"""Sources (input tables, file catalogs, series selection) and sinks."""

from fleetgold.sources.tables import InputTables

__all__ = ["InputTables"]
