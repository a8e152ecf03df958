"""Table-level operators: lookups, matching, copy summaries, report assembly, audits."""
