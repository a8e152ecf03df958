"""Data sources and sinks: loaded tables, unloaded dump lines, snapshots, report files."""
