"""Exact deduplication against a persistent index of all texts seen so far."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.text import or_empty
from chartloom.llm.rows import row_key
from chartloom.operators.skew import salted_join, salts, with_salt
from chartloom.sources.files import Folder
from chartloom.sources.fingerprints import compute_fingerprints
from chartloom.sources.scratch import materialize

_ASCII_WHITESPACE = " \t\n\v\f\r"
_LAYOUT_FILE = "_layout.json"


def text_digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of the text with ASCII whitespace removed."""
    text = or_empty(text)
    for char in _ASCII_WHITESPACE:
        text = F.replace(text, F.lit(char))
    return F.unhex(F.sha2(text, 256))


class DigestIndex:
    """A Parquet table with one entry per distinct text, bucketed and sorted by digest.

    Each incoming batch is shuffled into the index's buckets and merged with them, so the index
    itself is never shuffled or rewritten, regardless of its size. The number of ``buckets`` is
    fixed when the directory is first used and defaults to ``spark.sql.shuffle.partitions``.
    Concurrent writes to the same index are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self._spark = spark
        self._folder = Folder(spark, path)
        if _LAYOUT_FILE not in self._folder.names():
            num_buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            self._folder.publish_text(
                _LAYOUT_FILE, json.dumps({"buckets": num_buckets})
            )
        self.buckets = int(json.loads(self._folder.read_text(_LAYOUT_FILE))["buckets"])
        if buckets not in (None, self.buckets):
            raise ValueError(
                f"the index at {path} has {self.buckets} buckets, not {buckets}"
            )

    @contextmanager
    def _table(self) -> Iterator[str]:
        """Temporarily register the files as a table, as Spark reads bucketing from the catalog."""
        name = f"digest_index_{uuid.uuid4().hex}"
        self._spark.sql(
            f"""CREATE TABLE {name} (digest BINARY, keep_id BIGINT, delivery STRING) USING parquet
            CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION :path""",
            {"path": self._folder.address},
        )
        try:
            yield name
        finally:
            self._spark.sql(f"DROP TABLE {name}")

    def entries(self) -> DataFrame:
        """Return each ``digest``, its retained document (``keep_id``) and batch (``delivery``)."""
        with self._table() as name:
            return self._spark.table(name)

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return rows with an unindexed ``digest``, by sort-merge anti-join (a task per bucket)."""
        bucketed = df.repartition(self.buckets, "digest")
        return bucketed.join(self.entries().hint("merge"), "digest", "left_anti")

    def _enter(self, entries: DataFrame) -> None:
        new_entries = self.unseen(entries)
        with self._table() as name:
            new_entries.write.insertInto(name)

    def copy_to(self, path: str, buckets: int | None = None) -> "DigestIndex":
        """Copy all entries to the index at ``path`` and return it, leaving this index unchanged.

        Every batch adds a file to each bucket. Copying to a new directory compacts the index to one
        file per bucket, and can increase ``buckets`` if the corpus has outgrown the current count.
        Existing entries in the target take precedence, so an interrupted copy is safe to rerun.
        """
        target = DigestIndex(self._spark, path, buckets or self.buckets)
        target._enter(self.entries())
        return target

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Add the batch's new texts to the index and flag whether each row is kept.

        Texts are compared with ASCII whitespace removed; null and blank texts form one group. If an
        earlier batch contains the text, that batch's document is retained. Otherwise the row with
        the most characters is kept, with ties broken by lowest id, nulls last; only one of several
        identical rows is kept. Long texts are hashed in full, other columns are ignored, and empty
        input adds nothing.

        Returns ``doc_id``, ``keep_id``, ``group_size`` (within this batch), ``kept``, ``digest``
        and ``row_key``. A batch is identified by the checksum of its rows, so this is idempotent:
        a rerun, e.g. after a crash, adds only missing entries and returns the same result.
        """
        digests = docs.select(
            F.col("doc_id").cast("long"),
            row_key(),
            text_digest("text").alias("digest"),
            F.length(or_empty("text")).alias("characters"),
            F.monotonically_increasing_id().alias("row"),
        )
        salted = with_salt(materialize(digests), "row")
        (batch_id,) = compute_fingerprints(salted.select("row_key"))
        sort_key = F.struct(
            -F.col("characters"), F.isnull("doc_id"), "doc_id", "row_key", "row"
        )
        best = F.min(sort_key)
        groups = materialize(
            salted.groupBy("digest").agg(
                best["doc_id"].alias("best_id"),
                best["row"].alias("best_row"),
                F.count("*").alias("group_size"),
                salts(),
            )
        )
        self._enter(groups.select("digest", "best_id", F.lit(batch_id)))

        indexed_groups = groups.repartition(self.buckets, "digest").join(
            self.entries().hint("merge"), "digest"
        )
        is_kept = (F.col("delivery") == batch_id) & (F.col("row") == F.col("best_row"))
        return salted_join(salted, indexed_groups, ["digest"]).select(
            "doc_id",
            "keep_id",
            "group_size",
            is_kept.alias("kept"),
            "digest",
            "row_key",
        )
