"""Export document rows to CSV for a single encounter or for all encounters."""

import logging
import math
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartloom.operators.documents import filter_encounters
from chartloom.operators.skew import large_group_rows, find_large_groups, lookup
from chartloom.sources.csv_files import read_documents_csv, write_documents_csv
from chartloom.sources.files import Folder
from chartloom.sources.schemas import EXPORT_COLUMNS, require_columns
from chartloom.sources.store import Store

log = logging.getLogger(__name__)

MIN_SHARED_FOLDERS = 8
MAX_SHARED_FOLDERS = 65_536
REJECTS_FOLDER = "rejects"
# Salt buckets are hashed to tasks, so the load only balances if each task gets several.
_BUCKETS_PER_TASK = 8


@dataclass(frozen=True)
class ExportResult:
    """An export's location (``None`` if nothing was written), row count and rows read back."""

    location: str | None
    row_count: int
    rows: DataFrame


def export_encounter(
    documents: DataFrame, encounter_id: str, output: str
) -> ExportResult:
    """Write an encounter's rows, including old versions, to ``encounter_<id>_data.csv``.

    The folder appears in ``output`` only once it is complete, replacing any previous export of
    the encounter. Nothing is written if no row matches.
    """
    spark = documents.sparkSession
    require_columns(documents, EXPORT_COLUMNS, "documents")
    encounter_df = filter_encounters(documents, [encounter_id])
    row_count = encounter_df.count()
    if row_count == 0:
        log.warning("No rows for encounter %r; nothing was exported", encounter_id)
        return ExportResult(None, 0, encounter_df)

    name = f"encounter_{quote(encounter_id, safe='')}_data.csv"
    with Folder(spark, output).superseding(name) as staging_path:
        write_documents_csv(encounter_df.hint("rebalance"), staging_path)
    location = f"{output}/{name}"
    log.info(
        "Exported %d rows with columns %s to %s",
        row_count,
        encounter_df.columns,
        location,
    )
    return ExportResult(
        location, row_count, read_documents_csv(spark, location, encounter_df.schema)
    )


def _partition_by_folder(documents: DataFrame) -> DataFrame:
    """Add a ``folder`` column and repartition to balance the write across tasks.

    One folder per encounter would create billions of small files, so regular encounters are
    hashed into shared folders. A large encounter gets its own folder and is salted across tasks.
    """
    encounter_id = F.col("encounter_id")
    rows_per_task = large_group_rows(documents)
    num_tasks = math.ceil(documents.count() / rows_per_task)
    num_folders = min(max(num_tasks, MIN_SHARED_FOLDERS), MAX_SHARED_FOLDERS)
    large_groups = find_large_groups(documents, ["encounter_id"], rows_per_task)
    if large_groups is None:
        with_sizes = documents.withColumn("group_rows", F.lit(None).cast("long"))
    else:
        with_sizes = lookup(documents, large_groups, ["encounter_id"])
    folder = (
        F.when(encounter_id.isNull() | (encounter_id == ""), REJECTS_FOLDER)
        .when(
            F.col("group_rows").isNotNull(),
            F.concat(F.lit("own-"), F.md5(encounter_id)),
        )
        .otherwise(
            F.format_string(
                "shared-%d", F.pmod(F.xxhash64(encounter_id), F.lit(num_folders))
            )
        )
    )
    num_buckets = F.ceil(F.col("group_rows") * _BUCKETS_PER_TASK / rows_per_task)
    salt = F.pmod(F.xxhash64("document_id"), num_buckets)
    return (
        with_sizes.withColumn("folder", folder)
        .repartition("folder", salt)
        .drop("group_rows")
    )


def _build_manifest(exported: DataFrame, root: str) -> DataFrame:
    chunks = F.coalesce(F.array_compact("content"), F.array())
    per_document = exported.groupBy("encounter_id", "folder", "document_id").agg(
        F.count("*").alias("row_count"),
        F.sum(F.size(chunks)).alias("chunks"),
        F.sum(F.length(F.concat_ws("", "content"))).alias("chars"),
    )
    return (
        per_document.groupBy("encounter_id", "folder")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count("*").alias("documents"),
            F.sum("chunks").alias("chunks"),
            F.sum("chars").alias("chars"),
        )
        .withColumn("location", F.concat(F.lit(f"{root}/folder="), "folder"))
        .drop("folder")
    )


def export_all_encounters(documents: DataFrame, output: str) -> DataFrame:
    """Write all rows to CSV and return a manifest of each encounter's location and counts.

    Counts are computed from the written files. Rows without an encounter go to the rejects folder
    and are listed under a null ID. The files and manifest are committed in one transaction, so an
    interrupted run is safe to retry.
    """
    spark = documents.sparkSession
    partitioned = _partition_by_folder(
        require_columns(documents, EXPORT_COLUMNS, "documents")
    )
    with Store(spark, output).transaction(schema=documents.schema.jsonValue()) as txn:
        root = txn.new_folder("documents")
        write_documents_csv(partitioned, root, "folder")
        manifest = _build_manifest(
            read_documents_csv(spark, root, partitioned.schema), root
        )
        return txn.replace("manifest", manifest.sortWithinPartitions("encounter_id"))


def read_all_encounters(spark: SparkSession, output: str) -> DataFrame:
    """Read all rows written by ``export_all_encounters``, including rejects."""
    store = Store(spark, output)
    return read_documents_csv(
        spark, store.folder("documents"), _get_stored_schema(store)
    ).drop("folder")


def fetch_encounter(spark: SparkSession, output: str, encounter_id: str) -> DataFrame:
    """Read one encounter from the output of ``export_all_encounters``, scanning only its folder."""
    store = Store(spark, output)
    entry = filter_encounters(store.read("manifest"), [encounter_id]).first()
    if entry is None:
        return spark.createDataFrame([], _get_stored_schema(store))
    return filter_encounters(
        read_documents_csv(spark, entry.location, _get_stored_schema(store)),
        [encounter_id],
    )


def _get_stored_schema(store: Store) -> StructType:
    return StructType.fromJson(store.properties["schema"])
