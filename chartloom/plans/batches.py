"""Incremental loading of dated batches into a store, with one commit per batch."""

import datetime
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.functions.dates import moment
from chartloom.sources.fingerprints import compute_fingerprints
from chartloom.sources.store import Store, Transaction

Batches = Mapping[datetime.date, DataFrame]


def split_by_quarter(df: DataFrame, column: str) -> Batches:
    """Split rows into one backfill batch per calendar quarter, keyed by its start date."""
    quarters = df.select(
        F.trunc(F.col(column).cast("date"), "quarter").alias("start")
    ).distinct()
    date_ranges = quarters.select("start", F.add_months("start", 3)).collect()
    return {
        start: df.filter(
            (F.col(column) >= moment(str(start))) & (F.col(column) < moment(str(end)))
        )
        for start, end in sorted(date_ranges)
    }


def apply_batches_in_order(
    store: Store,
    batches: Batches,
    key_columns: Sequence[str],
    apply_batch: Callable[[Transaction, DataFrame, datetime.date], object],
) -> None:
    """Commit the batches in date order, skipping those already applied with the same rows.

    Rows are identified by ``key_columns``. A batch with late-arriving rows is reapplied in full,
    so ``apply_batch`` must ignore rows it has already processed.
    """
    batch_dates = sorted(batches)
    for batch_date, fingerprint in zip(
        batch_dates,
        compute_fingerprints(*(batches[d].select(*key_columns) for d in batch_dates)),
    ):
        applied = store.properties.get("batches", {})
        if applied.get(str(batch_date)) != fingerprint:
            with store.transaction(
                batches=applied | {str(batch_date): fingerprint}
            ) as txn:
                apply_batch(txn, batches[batch_date], batch_date)
