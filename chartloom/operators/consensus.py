"""Resolve header fields by weighted vote of an encounter's documents instead of last-write-wins.

A *claim* is a document's value for a field. A value's *confidence* is its share of the total trust
of all claims on that field, and a document's *trust* is the mean confidence of its claims. Updating
the two iteratively down-weights a misfiled document on every field, because it disagrees on many.

Documents with identical claims always have the same trust, so they are grouped into one *witness*.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartloom.operators.documents import filter_encounters, exclude_encounters
from chartloom.operators.header import build_header_from_values, header_values
from chartloom.operators.skew import large_group_rows, find_large_groups, lookup
from chartloom.operators.whole_groups import (
    map_whole_groups,
    factorize,
    factorize_pairs,
)
from chartloom.sources.scratch import materialize

ROUNDS = 10
# Confidences within this tolerance of the maximum are treated as ties.
TIE_MARGIN = 1e-6

_FIELD_KEY = ["encounter_id", "field"]
_VALUE_KEY = [*_FIELD_KEY, "value"]
_WITNESS_KEY = ["encounter_id", "witness"]


def _extract_witness_claims(current_documents: DataFrame) -> DataFrame:
    """Return one row per ``witness`` and claim; ``documents`` is the witness's document count."""
    return (
        header_values(current_documents)
        .dropna(subset="value")
        .groupBy("document_id", "encounter_id", "filed_at")
        .agg(F.sort_array(F.collect_set(F.struct("field", "value"))).alias("claims"))
        .groupBy("encounter_id", "claims")
        .agg(
            F.min("document_id").alias("witness"),
            F.count("*").alias("documents"),
            F.max("filed_at").alias("last_filed_at"),
        )
        .select(*_WITNESS_KEY, "documents", "last_filed_at", F.inline("claims"))
        .withColumn("trust", F.lit(1.0))
    )


def _compute_confidences(claims: DataFrame) -> DataFrame:
    """Compute each value's ``confidence`` from the current trust scores."""
    value_support = claims.groupBy(*_VALUE_KEY).agg(
        F.sum(F.col("documents") * F.col("trust")).alias("support"),
        F.sum("documents").alias("documents"),
        F.max("last_filed_at").alias("last_filed_at"),
    )
    field_totals = value_support.groupBy(*_FIELD_KEY).agg(
        F.sum("support").alias("total")
    )
    with_totals = lookup(value_support, field_totals, _FIELD_KEY, "inner")
    return with_totals.withColumn("confidence", F.col("support") / F.col("total"))


def _update_trust_in_arrays(claims: DataFrame, iterations: int) -> DataFrame:
    """Update trust scores in NumPy arrays, so all iterations share one shuffle and one sort."""

    def update_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        encounter = factorize(batch["encounter_id"])
        field, witness = (
            factorize_pairs(encounter, factorize(batch[n]))
            for n in ("field", "witness")
        )
        value = factorize_pairs(field, factorize(batch["value"]))
        document_counts = batch["documents"].to_numpy()
        trust = batch["trust"].to_numpy()
        for _ in range(iterations):
            support = document_counts * trust
            confidence = (
                np.bincount(value, support)[value] / np.bincount(field, support)[field]
            )
            trust = (np.bincount(witness, confidence) / np.bincount(witness))[witness]
        return batch.set_column(
            batch.schema.get_field_index("trust"), "trust", pa.array(trust)
        )

    # Floating-point sums depend on row order, so sort on the full key for deterministic results.
    sorted_claims = claims.repartition("encounter_id").sortWithinPartitions(
        *_VALUE_KEY, "witness"
    )
    return map_whole_groups(sorted_claims, "encounter_id", update_batch, claims.schema)


def _update_trust_distributed(claims: DataFrame, iterations: int) -> DataFrame:
    """Update trust scores with aggregations and joins, for encounters too large for one task."""
    for _ in range(iterations):
        claims = materialize(claims)
        confidences = _compute_confidences(claims).select(*_VALUE_KEY, "confidence")
        trust = F.avg("confidence").over(Window.partitionBy(*_WITNESS_KEY))
        claims = (
            lookup(claims, confidences, _VALUE_KEY)
            .withColumn("trust", trust)
            .drop("confidence")
        )
    return claims


def header_consensus(current_documents: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Return the ``value`` with the highest ``confidence`` for each encounter and populated field.

    Ties are flagged as ``unclear`` and broken by latest filing time, then by greatest value.
    ``overrules`` is true when the result differs from the last-write-wins case header.
    """
    if rounds < 1:
        raise ValueError("it takes at least one round to get confidences")
    claims = materialize(_extract_witness_claims(current_documents))
    large_groups = find_large_groups(claims, ["encounter_id"], large_group_rows(claims))
    if large_groups is None:
        weighted = _update_trust_in_arrays(claims, rounds - 1)
    else:
        weighted = _update_trust_in_arrays(
            exclude_encounters(claims, large_groups), rounds - 1
        ).unionByName(
            _update_trust_distributed(
                filter_encounters(claims, large_groups), rounds - 1
            )
        )
    confidences = materialize(_compute_confidences(materialize(weighted)))
    max_confidences = confidences.groupBy(*_FIELD_KEY).agg(
        F.max("confidence").alias("greatest")
    )
    is_top_candidate = F.col("greatest") - F.col("confidence") <= TIE_MARGIN
    ranking_key = F.struct("last_filed_at", "value", "confidence", "documents")
    resolved_fields = (
        lookup(confidences, max_confidences, _FIELD_KEY, "inner")
        .groupBy(*_FIELD_KEY)
        .agg(
            F.max(F.when(is_top_candidate, ranking_key)).alias("chosen"),
            F.max(ranking_key).alias("last"),
            (F.count("*") - 1).alias("rivals"),
            (F.count_if(is_top_candidate) > 1).alias("unclear"),
        )
    )
    overrules = (F.col("chosen.value") != F.col("last.value")).alias("overrules")
    chosen_columns = (f"chosen.{name}" for name in ("value", "confidence", "documents"))
    return resolved_fields.select(
        *_FIELD_KEY, *chosen_columns, "rivals", "unclear", overrules
    )


def build_consensus_header(consensus: DataFrame, encounters: DataFrame) -> DataFrame:
    """Build the ``case_header`` for all ``encounters`` from the consensus values."""
    values = encounters.join(consensus, "encounter_id", "left")
    return build_header_from_values(
        values.withColumn("filed_at", F.lit(None).cast("timestamp_ntz"))
    )
