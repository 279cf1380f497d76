"""Curate the raw zone into the stage zone."""

from curbledger.operators.curate import (
    STANDARD_CURATION,
    CurationOptions,
    CurationRules,
    curate,
)
from curbledger.sinks.folders import Zone
from curbledger.sources.zones import read_raw


class EmptyCurationError(RuntimeError):
    """Raised when every raw row is incomplete, e.g. because the source stopped sending a field."""


def build_stage(
    raw_path: str,
    stage_zone: Zone,
    rules: CurationRules,
    options: CurationOptions = STANDARD_CURATION,
    num_files: int | None = None,
    allow_empty: bool = False,
) -> None:
    """Overwrite ``stage_zone`` with the curated rows from ``raw_path``, a folder or glob pattern.

    Args:
        num_files: Number of output files, for consumers that need a single file. Setting it
            triggers a shuffle; by default each task writes its own file.
        allow_empty: Overwrite an existing stage zone even if all raw rows were dropped.
    """
    raw_df = read_raw(stage_zone.spark, raw_path)
    curated_df = curate(raw_df, rules, options)
    if (
        not allow_empty
        and stage_zone.is_loaded()
        and curated_df.isEmpty()
        and not raw_df.isEmpty()
    ):
        raise EmptyCurationError(
            f"no row of {raw_path} is complete; the stage zone was kept"
        )
    stage_zone.replace(
        curated_df if num_files is None else curated_df.repartition(num_files)
    )
