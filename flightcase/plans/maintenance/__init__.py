"""Maintenance of a populated warehouse: appends, merges and incremental refreshes."""
