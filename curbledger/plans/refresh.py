"""Weekly full refresh of the main table from the feed."""

from curbledger.operators.curate import (
    STANDARD_CURATION,
    CurationOptions,
    CurationRules,
)
from curbledger.plans.ingest import ingest
from curbledger.plans.landing import ExtractOptions
from curbledger.plans.layout import Layout
from curbledger.plans.publish import publish
from curbledger.plans.stage import build_stage
from curbledger.retry import RetryPolicy
from curbledger.sources.endpoints import Endpoint
from curbledger.storage import temporary_folder

STAGE_RETRY = RetryPolicy(attempts=3, delay_seconds=300)


def full_refresh(
    endpoint: Endpoint,
    layout: Layout,
    rules: CurationRules,
    extract_options: ExtractOptions = ExtractOptions(),
    curation_options: CurationOptions = STANDARD_CURATION,
    retry: RetryPolicy = STAGE_RETRY,
) -> None:
    """Ingest, curate and publish, starting each step only after the previous one succeeds.

    Failed steps are retried, and a retried ingest reuses the pages already landed. The main table
    serves the previous load until the new one is complete.
    """
    raw_zone, stage_zone = layout.raw, layout.stage
    with temporary_folder(raw_zone.spark, "landing") as landing_dir:
        retry.run(
            "ingest",
            lambda: ingest(
                endpoint, landing_dir, raw_zone, layout.quarantine, extract_options
            ),
        )
    retry.run(
        "curate",
        lambda: build_stage(raw_zone.current(), stage_zone, rules, curation_options),
    )
    retry.run(
        "publish",
        lambda: publish(stage_zone.current(), layout.stage_table, layout.main),
    )
