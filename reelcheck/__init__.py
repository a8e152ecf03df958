"""reelcheck: Spark jobs that audit video recordings across capture servers.

Capture servers keep an embedded database per server whose tables are unloaded
to pipe-delimited text. reelcheck ingests those unloads (or tables loaded from
them), links each recorded file to its planned task and capture job, classifies
its stored copies by quality tier and produces one report row per file, plus
audits for misrouted, lost and inconsistent recordings.
"""
