"""Writers for individual tables, atomically committed table sets and published JSON results."""
