"""The recording report: one row per recorded file id.

Plan, per scope (everything, or one server):

    files -> first row per id ---- join copy summary on id (both sides grouped by id)
          -> GUID task / title task (left joins to tasks unique per key)
          -> last job status (left join to jobs unique per id)
          -> labels

Files are deduplicated and copies are aggregated *before* any join, so no
join fans out, and status and duration only depend on each id's first row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcheck.functions import duration_label, size_label
from reelcheck.functions.paths import DEFAULT_TIERS, TierRules
from reelcheck.operators.keys import left_join
from reelcheck.operators.locations import summary_lookup
from reelcheck.operators.lookups import dedupe_files
from reelcheck.operators.matching import with_job_status, with_task_match

# Report column names (snake case) and the headers a written report carries.
REPORT_COLUMNS = (
    "id",
    "nome_do_arquivo",
    "local_alta_qualidade",
    "local_baixa_qualidade",
    "tamanho",
    "duracao",
    "status",
)
REPORT_HEADERS = (
    "ID",
    "NOME DO ARQUIVO",
    "LOCAL ALTA QUALIDADE",
    "LOCAL BAIXA QUALIDADE",
    "TAMANHO",
    "DURAÇÃO",
    "STATUS",
)

ASSEMBLED_COLUMNS = (
    "id",
    "file_name",
    "alta_path",
    "baixa_path",
    "size_bytes",
    "duration_s",
    "status",
)


def assemble_report(
    files: DataFrame,
    locations: DataFrame,
    jobs: DataFrame,
    tasks: DataFrame,
    scope: Sequence[str] = (),
    keep: Sequence[str] = (),
    tiers: TierRules = DEFAULT_TIERS,
) -> DataFrame:
    """Per file id: name, status, duration in seconds, tier paths and largest size.

    ``keep`` names extra columns of the first file row (or of the match) to
    carry along, for analyses built on the report; ``tiers`` are the quality
    tier rules.
    """
    first = dedupe_files(files, scope)
    # The deduplicated side has one row per id (one NULL row at most), so the
    # plain key is safe here and reuses the grouping's partitioning.
    copies = summary_lookup(locations, scope, tiers)
    with_copies = left_join(first, copies, "id", "loc_file_id", scope)
    matched = with_job_status(with_task_match(with_copies, tasks, scope), jobs, scope)
    return matched.select(
        *scope,
        "id",
        "file_name",
        F.col("loc_alta_path").alias("alta_path"),
        F.col("loc_baixa_path").alias("baixa_path"),
        F.coalesce(F.col("loc_size_bytes"), F.lit(0.0)).alias("size_bytes"),
        "duration_s",
        "status",
        *keep,
    )


def report_columns(assembled: DataFrame, scope: Sequence[str] = (), keep: Sequence[str] = ()) -> DataFrame:
    """The seven report columns, in order, with formatted size and duration, then ``keep``."""
    return assembled.select(
        *scope,
        "id",
        F.col("file_name").alias("nome_do_arquivo"),
        F.col("alta_path").alias("local_alta_qualidade"),
        F.col("baixa_path").alias("local_baixa_qualidade"),
        size_label("size_bytes").alias("tamanho"),
        duration_label("duration_s").alias("duracao"),
        "status",
        *keep,
    )


def recording_report(
    files: DataFrame,
    locations: DataFrame,
    jobs: DataFrame,
    tasks: DataFrame,
    scope: Sequence[str] = (),
    tiers: TierRules = DEFAULT_TIERS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """For each recorded file: copies by tier, size, planned duration and status."""
    return report_columns(assemble_report(files, locations, jobs, tasks, scope, keep, tiers), scope, keep)


def with_headers(report: DataFrame) -> DataFrame:
    """Rename the seven report columns to the written headers."""
    return report.select(
        *[F.col(c).alias(h) for c, h in zip(REPORT_COLUMNS, REPORT_HEADERS, strict=True)]
    )
