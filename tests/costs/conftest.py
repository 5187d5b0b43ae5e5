"""Fixtures for measuring a job's cost from the metrics of its executed plans."""

import pytest
from pyspark.sql import DataFrameWriter


def _iter_plan_nodes(node):
    node_type = node.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec":
        yield from _iter_plan_nodes(node.executedPlan())
    elif node_type.endswith("QueryStageExec"):
        yield from _iter_plan_nodes(node.plan())
    elif node_type != "ReusedExchangeExec":
        yield node_type, node.metrics()
        children = node.children()
        for index in range(children.size()):
            yield from _iter_plan_nodes(children.apply(index))


class PlanMetrics:
    """Plan node metrics for the given DataFrames; ``rows`` holds the last DataFrame's result."""

    def __init__(self, frames):
        self.nodes = []
        for df in frames:
            self.rows = df.collect()
            self.nodes += _iter_plan_nodes(df._jdf.queryExecution().executedPlan())

    def of(self, metric, node_prefix=""):
        """Return the metric's values, where present, for node types starting with the prefix."""
        node_metrics = (
            metrics for name, metrics in self.nodes if name.startswith(node_prefix)
        )
        return [
            metrics.apply(metric).value()
            for metrics in node_metrics
            if metrics.contains(metric)
        ]

    @property
    def most_rows(self):
        return max(self.of("numOutputRows"))

    @property
    def shuffled_bytes(self):
        return sum(self.of("dataSize", "ShuffleExchange"))


@pytest.fixture
def cost_of():
    """Collect plan metrics for a job's result and all of its intermediate Parquet writes."""

    def measure(job):
        written_dfs = []
        original_write = DataFrameWriter.parquet

        def record_write(writer, *args, **kwargs):
            written_dfs.append(writer._df)
            original_write(writer, *args, **kwargs)

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(DataFrameWriter, "parquet", record_write)
            result = job()
        return PlanMetrics([*written_dfs, result])

    return measure


@pytest.fixture
def no_broadcasts(configure):
    """Disable automatic broadcast joins to simulate plans for large tables."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
