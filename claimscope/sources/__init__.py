"""Sources: raw landing tables, claim-feed conformance and file readers."""
from claimscope.sources.feeds import (
    load_claims, load_damage_claims, load_shortage_claims, map_aliases, unify_claims,
)
from claimscope.sources.tables import read_table, scan_or_empty

__all__ = ["load_claims", "load_damage_claims", "load_shortage_claims",
           "map_aliases", "read_table", "scan_or_empty", "unify_claims"]
