"""Reading sources and writing tables."""

from martcube.sources.raw import read_sources, read_store_listings, scan_jdbc, scan_source
from martcube.sources.storage import TableStore

__all__ = ["TableStore", "read_sources", "read_store_listings", "scan_jdbc", "scan_source"]
