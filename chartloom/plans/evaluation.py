"""Compare the retrieval quality of embedders on a site's own questions and passages."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.models.embedders import Embedder
from chartloom.operators.retrieval_quality import (
    score_requests,
    find_relevant_pairs,
    build_retrieval_report,
)
from chartloom.operators.vector_search import HITS_PER_QUESTION
from chartloom.sources.scratch import materialize, materialize_all
from chartloom.sources.store import Store

log = logging.getLogger(__name__)

PRECOMPUTED_EMBEDDER = "given vectors"


def compare_embedders(
    store: Store,
    requests: DataFrame,
    passages: DataFrame,
    terms: DataFrame,
    embedders: Mapping[str, tuple[Embedder, Embedder]],
    count: int = HITS_PER_QUESTION,
) -> DataFrame:
    """Store and return ``ratings`` per request and ``embedder``, and store a summary ``report``.

    The input rows' existing vectors are scored as ``PRECOMPUTED_EMBEDDER``. ``embedders`` maps each
    name to a (question, passage) embedder pair, scored on the same requests and candidates.
    """
    for name, (question_embedder, passage_embedder) in embedders.items():
        if (
            name == PRECOMPUTED_EMBEDDER
            or question_embedder.dimension != passage_embedder.dimension
        ):
            raise ValueError(
                f"{name} needs a name of its own, and equally long vectors"
            )
    requests, passages = materialize_all(requests, passages)
    relevant_pairs = materialize(find_relevant_pairs(requests, passages, terms))

    def score_embedder(name: str, *embedded_dfs: DataFrame) -> DataFrame:
        return score_requests(*embedded_dfs, relevant_pairs, count).withColumn(
            "embedder", F.lit(name)
        )

    scores = score_embedder(PRECOMPUTED_EMBEDDER, requests, passages)
    for name, (question_embedder, passage_embedder) in embedders.items():
        embedded_dfs = materialize_all(
            question_embedder.embed(
                requests.join(relevant_pairs, "request_id", "left_semi"), "question"
            ),
            passage_embedder.embed(passages, "passage"),
        )
        scores = scores.union(score_embedder(name, *embedded_dfs))
    with store.transaction() as txn:
        scores = txn.replace("ratings", scores)
        report = txn.replace("report", build_retrieval_report(scores))
    for row in report.collect():
        log.info("Retrieval: %s", row.asDict())
    return scores
