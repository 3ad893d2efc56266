"""Source table readers, output storage, and scratch space for intermediate tables."""

from shelfrank.sources.readers import (
    CatalogSource,
    FileSource,
    JdbcSource,
    MixedSource,
    Source,
    SourceLike,
)
from shelfrank.sources.scratch import scratch_scope
from shelfrank.sources.store import Bundle, StoredTable

__all__ = [
    "Bundle",
    "CatalogSource",
    "FileSource",
    "JdbcSource",
    "MixedSource",
    "Source",
    "SourceLike",
    "StoredTable",
    "scratch_scope",
]
