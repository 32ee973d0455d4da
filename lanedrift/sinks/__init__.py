"""Writers of the audit's outputs: CSV exports, message and summary tables, published snapshots."""
