"""Schemas, readers and validation for the agency's source tables."""

from duebook.sources.reader import SchemaError, Source, Sources
from duebook.sources.schemas import BUILD_SOURCES, SCHEMAS

__all__ = ["BUILD_SOURCES", "SCHEMAS", "SchemaError", "Source", "Sources"]
