"""Table access, feed typing and committed layer storage."""

from ledgerflow.sources.feed import (
    accepted_orders,
    feed_null_profile,
    reject_unparseable,
    typed_orders,
)
from ledgerflow.sources.storage import LayerStore, run_dir, shared_dir
from ledgerflow.sources.tables import read_table

__all__ = [
    "accepted_orders",
    "feed_null_profile",
    "reject_unparseable",
    "typed_orders",
    "LayerStore",
    "run_dir",
    "shared_dir",
    "read_table",
]
