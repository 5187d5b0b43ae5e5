"""Evaluate vector search quality without labels, using term overlap as a proxy for relevance.

A passage is *relevant* to a question about its encounter if both mention the same term. The metrics
need only the ranks of relevant passages, which come from counting higher-ranked candidates. Counts
are computed independently per tile of questions and candidates, so no full ranking is materialized.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.functions.numbers import quantized_sort_key
from chartloom.functions.vectors import dot, unit
from chartloom.operators.documents import with_encounter
from chartloom.operators.skew import lookup, number_within
from chartloom.operators.terms import with_term_matches
from chartloom.operators.tiles import tiles
from chartloom.operators.vector_search import HITS_PER_QUESTION, TIE_DECIMALS, unit_rows
from chartloom.sources.scratch import materialize

# Probes and candidates per tile. A probe is a question with a bounded number of relevant passages.
TILE_SHAPE = (256, 16_384)
PROBE_PASSAGES = 1024

_PAIR_KEY = ["request_id", "record_id"]


def find_relevant_pairs(
    requests: DataFrame, passages: DataFrame, terms: DataFrame
) -> DataFrame:
    """Return the distinct request-passage pairs that share an encounter and a term."""

    def extract_terms(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
        matched = with_term_matches(
            df.select(id_col, "encounter_id", text_col), text_col, terms
        )
        term = F.explode(F.array_distinct("matches.phrase")).alias("term")
        return with_encounter(matched).select(id_col, "encounter_id", term)

    join_sides = extract_terms(requests, "request_id", "question"), extract_terms(
        passages, "record_id", "passage"
    )
    return (
        lookup(*join_sides, ["encounter_id", "term"], "inner")
        .select(*_PAIR_KEY)
        .distinct()
    )


def _count_higher_ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the candidates in a tile that rank above each relevant passage of its probes."""
    for batch in batches:
        for probes, candidates in zip(batch["query"], batch["record"]):
            record_ids, vectors = candidates.values.flatten()
            probe_ids, probe_values = probes.values.flatten()
            query_vectors, relevant = probe_values.flatten()
            positions, quantized_distances, relevant_ids = relevant.flatten().flatten()
            probe_indices = relevant.value_parent_indices().to_numpy()

            # Pack the quantized distance and the ID's rank (the tiebreaker) into an int64 sort key.
            id_ranks = pc.rank(
                pa.concat_arrays([record_ids, relevant_ids]), tiebreaker="dense"
            )
            record_id_ranks, relevant_id_ranks = np.split(
                id_ranks.to_numpy().astype(np.int64), [len(record_ids)]
            )
            keys_by_probe = np.split(
                quantized_distances.to_numpy() << 32 | relevant_id_ranks,
                np.flatnonzero(np.diff(probe_indices)) + 1,
            )
            record_vectors = unit_rows(vectors)
            higher_ranked_counts = []
            for query_vector, relevant_keys in zip(
                unit_rows(query_vectors), keys_by_probe
            ):
                distances = np.floor(
                    (1 - record_vectors @ query_vector) * 10**TIE_DECIMALS + 0.5
                )
                sorted_keys = np.sort(
                    distances.astype(np.int64) << 32 | record_id_ranks
                )
                higher_ranked_counts.append(np.searchsorted(sorted_keys, relevant_keys))
            columns = [
                probe_ids.field("request_id").take(probe_indices),
                positions,
                np.concatenate(higher_ranked_counts),
            ]
            yield pa.record_batch(columns, ["request_id", "place", "ahead"])


def score_requests(
    requests: DataFrame,
    passages: DataFrame,
    relevant_pairs: DataFrame,
    count: int = HITS_PER_QUESTION,
    tile_shape: tuple[int, int] = TILE_SHAPE,
    passages_per_probe: int = PROBE_PASSAGES,
) -> DataFrame:
    """Compute ranking metrics for each request that has a passage in ``relevant_pairs``.

    All inputs should be materialized. Candidates are ranked as in ``search_by_encounter``.
    ``found`` is the number of relevant passages in the top ``count``.
    """

    def select_unit_vectors(df: DataFrame, id_col: str) -> DataFrame:
        return df.select(id_col, unit(F.col("embedding")).alias(f"{id_col}_vector"))

    distance = 1 - dot(F.col("request_id_vector"), F.col("record_id_vector"))
    pair_distances = (
        lookup(
            relevant_pairs,
            select_unit_vectors(passages, "record_id"),
            ["record_id"],
            "inner",
        )
        .transform(
            lookup, select_unit_vectors(requests, "request_id"), ["request_id"], "inner"
        )
        .select(*_PAIR_KEY, quantized_sort_key(distance, TIE_DECIMALS).alias("steps"))
    )
    probes = materialize(
        number_within(pair_distances, ["request_id"], ["steps", "record_id"], "place")
        .groupBy(
            "request_id", F.ceil(F.col("place") / passages_per_probe).alias("part")
        )
        .agg(F.collect_list(F.struct("place", "steps", "record_id")).alias("relevant"))
        .join(requests, "request_id")
        .select(
            "encounter_id",
            F.struct("request_id", "part").alias("probe_id"),
            F.struct("embedding", "relevant").alias("probe"),
        )
    )
    candidates = passages.select("encounter_id", "record_id", "embedding")
    rank = F.col("rank")
    request_metrics = (
        tiles(probes, candidates, tile_shape)
        .mapInArrow(_count_higher_ranked, "request_id long, place long, ahead long")
        .groupBy("request_id", "place")
        .agg((F.sum("ahead") + 1).alias("rank"))
        .groupBy("request_id")
        .agg(
            F.count("*").alias("relevant"),
            F.min(rank).alias("first_rank"),
            F.count_if(rank <= count).cast("int").alias("found"),
            F.avg(F.col("place") / rank).alias("average_precision"),
        )
    )
    candidate_counts = passages.groupBy("encounter_id").agg(
        F.count("*").alias("candidates")
    )
    with_counts = lookup(
        requests.select("request_id", "encounter_id"),
        candidate_counts,
        ["encounter_id"],
        "inner",
    )
    return with_counts.join(request_metrics, "request_id")


def build_retrieval_report(request_metrics: DataFrame) -> DataFrame:
    """Compute hit rate, mean average precision and mean reciprocal rank per ``embedder``."""

    def mean(value: Column, name: str) -> Column:
        return F.avg(value.cast("double")).alias(name)

    return request_metrics.groupBy("embedder").agg(
        F.count("*").alias("requests"),
        mean(F.col("found") > 0, "found_share"),
        mean(F.col("average_precision"), "mean_average_precision"),
        mean(1 / F.col("first_rank"), "mean_reciprocal_rank"),
    )
