"""Test that multi-stage operators return the same rows despite repeated shuffle output loss."""

import pytest

from curbledger.llm import queries
from tests.support import settings


@pytest.mark.parametrize(
    "job", [queries.similar_documents, queries.source_mix], ids=lambda job: job.__name__
)
def test_results_are_unchanged_after_executor_loss(spark, sample_dir, request, job):
    expected = sorted(job(spark, sample_dir).collect())
    request.getfixturevalue("executor_losses")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        assert sorted(job(spark, sample_dir).collect()) == expected
