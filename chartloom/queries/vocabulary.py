"""Detect out-of-vocabulary diagnoses and procedures in a site's documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.segments import DEFAULT_YEARS, Years
from chartloom.operators import frames, misspellings, slips, terms
from chartloom.operators.skew import lookup
from chartloom.plans.stages import Stages
from chartloom.queries import open_store
from chartloom.session import run_concurrently
from chartloom.sources.scratch import materialize
from chartloom.sources.store import Transaction


def _store_proposals(
    stages: Stages, txn: Transaction, min_frames: int
) -> tuple[DataFrame, DataFrame]:
    """Write ``frames``, then write and return the classified ``proposals`` and ``spellings``."""

    def build_proposals() -> DataFrame:
        fillers = materialize(frames.extract_frame_fillers(stages.copies, stages.terms))
        evaluated_frames = txn.replace(
            "frames", frames.evaluate_frames(fillers, stages.terms)
        )
        return materialize(frames.propose_terms(fillers, evaluated_frames))

    def classify_spellings() -> DataFrame:
        nearest_terms = misspellings.find_nearest_terms(stages.copies, stages.terms)
        return txn.replace("spellings", slips.judge_spellings(nearest_terms))

    proposals, spellings = run_concurrently(
        stages.spark, build_proposals, classify_spellings
    )
    classified = frames.classify_proposals(
        proposals, stages.lexicon, spellings, min_frames
    )
    return (
        txn.replace("proposals", classified.withColumnRenamed("place", "fact_no")),
        spellings,
    )


def unlisted_terms(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    years: Years = DEFAULT_YEARS,
    min_frames: int = frames.MIN_FRAMES,
) -> DataFrame:
    """Find out-of-vocabulary phrases in contexts typical of known terms, each with an example."""
    stages = Stages(spark, source, years).numbered()
    with open_store(spark, output).transaction() as txn:
        return _store_proposals(stages, txn, min_frames)[0]


def open_vocabulary_findings(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    years: Years = DEFAULT_YEARS,
    min_frames: int = frames.MIN_FRAMES,
) -> DataFrame:
    """Compare encounter findings that include misspelled and unlisted terms with exact matches."""
    stages = Stages(spark, source, years).numbered()
    known_terms = terms.vocabulary(stages.terms).withColumn("listed", F.lit(True))
    with open_store(spark, output).transaction() as txn:
        proposals, spellings = _store_proposals(stages, txn, min_frames)
        lexicon = frames.extend_lexicon(stages.lexicon, proposals)
        annotated = materialize(
            slips.annotate_with_misspellings(
                stages.copies, lexicon, spellings, distinct=True
            )
        )
        corrected = slips.righted_mentions(annotated, spellings, stages.terms)
        findings = lookup(
            slips.compare_with_exact_findings(annotated, corrected),
            known_terms,
            ["kind", "term"],
        )
        return txn.replace("findings", findings.fillna({"listed": False}))
