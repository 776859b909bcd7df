"""Reading landed source tables and keeping the workflow's own tables."""

from concord.sources.catalog import (
    DECLARED_SCHEMAS,
    SOURCE_TABLES,
    Sources,
    load_sources,
    load_table,
    source_scan,
)

__all__ = ["DECLARED_SCHEMAS", "SOURCE_TABLES", "Sources", "load_sources", "load_table", "source_scan"]
