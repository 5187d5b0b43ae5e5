"""Partitioning of timeline facts as the document count grows."""

from chartloom.operators import skew
from chartloom.plans.stages import Stages
from tests.compare import assert_rows_equal


def test_partition_count_scales_with_document_count(spark, site, expected, monkeypatch):
    stages = Stages(spark, site)
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(skew, "TASK_ROWS", stages.documents.count() / (cores + 4.5))
    assert stages.timeline.rdd.getNumPartitions() == cores + 5
    assert_rows_equal(stages.timeline, expected.daily_timeline)
