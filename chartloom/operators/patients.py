"""Link medical record numbers (MRNs) that share encounters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.operators.documents import with_encounter
from chartloom.operators.graphs import connected_components
from chartloom.operators.skew import lookup
from chartloom.sources.scratch import materialize


def link_patient_numbers(current_documents: DataFrame) -> DataFrame:
    """Return each ``mrn`` with its linked group's minimum MRN, size and encounter count.

    An encounter's MRNs are linked to its minimum MRN rather than pairwise, and the encounter is
    counted once, under that MRN.
    """
    mrn_encounters = materialize(
        current_documents.filter(F.col("mrn") != "")
        .select("mrn", F.nullif("encounter_id", F.lit("")).alias("encounter_id"))
        .distinct()
    )
    min_mrns = (
        with_encounter(mrn_encounters)
        .groupBy("encounter_id")
        .agg(F.min("mrn").alias("target"))
    )
    edges = lookup(mrn_encounters, min_mrns, ["encounter_id"]).withColumnRenamed(
        "mrn", "source"
    )
    nodes = edges.groupBy(F.col("source").alias("node")).agg(
        F.count_if(F.col("source") == F.col("target")).alias("encounters")
    )
    members = nodes.join(connected_components(edges), "node", "left").select(
        F.col("node").alias("mrn"),
        F.coalesce("root", "node").alias("group_mrn"),
        "encounters",
    )
    groups = members.groupBy("group_mrn").agg(
        F.count("*").alias("group_size"), F.sum("encounters").alias("group_encounters")
    )
    return lookup(members.drop("encounters"), groups, ["group_mrn"], "inner")
