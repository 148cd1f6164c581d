"""Declared input schemas, readers and the versioned table store."""

from ledgerline.sources.schemas import FEED_SCHEMAS
from ledgerline.sources.readers import load_csv, read_feed, read_feeds
from ledgerline.sources.store import TableStore, shared_root

__all__ = ["FEED_SCHEMAS", "load_csv", "read_feed", "read_feeds", "TableStore", "shared_root"]
