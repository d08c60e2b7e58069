"""Writers of report tables, bounded and streaming."""
