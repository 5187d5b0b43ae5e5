"""Job entry points, each taking a Spark session and the location of a site's tables.

``source`` is a folder of Parquet tables, or ``catalog:<database>``. Jobs that write results also
take an ``output`` folder, which defaults to scratch space that lasts until the application exits.
"""

from pyspark.sql import SparkSession

from chartloom.sources.scratch import scratch_path
from chartloom.sources.store import Store


def resolve_output_path(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if set, otherwise a new scratch path."""
    return output or scratch_path(spark, "output")


def open_store(spark: SparkSession, output: str | None) -> Store:
    """Open the store at ``output`` if set, otherwise at a new scratch path."""
    return Store(spark, resolve_output_path(spark, output))
