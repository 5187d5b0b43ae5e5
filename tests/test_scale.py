"""Scalability tests for large and skewed data: large-group code paths and query plans."""

import random
import re

import pytest
from pyspark.sql import functions as F

from chartloom.cli import discover_jobs
from chartloom.operators import corpus, graphs, requests, skew
from chartloom.operators.documents import filter_encounters, find_large_encounters
from chartloom.plans.stages import Stages
from chartloom.queries import chronology
from tests.awkward import make_document_rows
from tests.compare import assert_rows_equal

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def test_large_group_row_numbers_are_exact_across_partitions(spark, configure):
    configure({skew.LARGE_GROUP_SETTING: "1000", **NO_COALESCE_CONF})
    df = spark.range(20_000).select(
        F.when(F.col("id") % 10 == 0, F.col("id") % 700).alias("key"),
        (-F.col("id")).alias("value"),
    )
    numbered_df = skew.number_within(df, ["key"], ["value"], "n", previous="value")
    window_spec = "(PARTITION BY key ORDER BY value)"
    expected_df = df.selectExpr(
        "*", f"row_number() OVER {window_spec}", f"lag(value) OVER {window_spec}"
    )
    assert set(numbered_df.collect()) == set(expected_df.collect())
    partition_sizes_df = (
        numbered_df.where("key IS NULL").groupBy(F.spark_partition_id()).count()
    )
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 9000


def test_encounter_with_few_large_documents_is_numbered_across_partitions(
    spark, site_of, configure
):
    configure({skew.LARGE_GROUP_SETTING: "500", **NO_COALESCE_CONF})
    # Synthetic data: two 2,000-line monitor logs and twenty short notes.
    logs = [
        "".join(f"Monitor {m} took reading {n}.\n" for n in range(2000)) for m in "AB"
    ]
    site = site_of(
        encounter_documents=make_document_rows(logs)
        + make_document_rows(["Seen."] * 20, "F")
    )
    for stages in (
        Stages(spark, site.folder),
        Stages(spark, site.folder).keep("records"),
    ):
        assert_rows_equal(stages.timeline, site.daily_timeline)
        partition_sizes_df = stages.timeline.groupBy(F.spark_partition_id()).count()
        assert partition_sizes_df.agg(F.max("count")).first()[0] < 2000
    assert [
        row.encounter_id for row in find_large_encounters(stages.documents).collect()
    ] == ["E"]


def test_largest_encounter_is_flagged_only_with_small_task_config(spark, site, request):
    documents_df = Stages(spark, site).documents
    assert find_large_encounters(documents_df) is None
    request.getfixturevalue("small_tasks")
    largest_encounter_id = (
        documents_df.groupBy("encounter_id").count().orderBy(F.desc("count")).first()[0]
    )
    assert largest_encounter_id in {
        row.encounter_id for row in find_large_encounters(documents_df).collect()
    }


def test_chained_lookups_against_aggregates_use_aqe_skew_joins(
    spark, configure, capsys
):
    aqe_conf = {
        "advisoryPartitionSizeInBytes": "10k",
        "skewJoin.skewedPartitionThresholdInBytes": "10k",
        # Simulate a session without the recommended settings.
        "forceOptimizeSkewedJoin": "false",
    }
    configure(
        NO_BROADCAST_CONF
        | {f"spark.sql.adaptive.{name}": value for name, value in aqe_conf.items()}
    )
    df = spark.range(0, 100_000, 1, 8).withColumn(
        "key", F.greatest(F.col("id") - 99_000, F.lit(0))
    )
    with_counts_df = skew.lookup(df, df.groupBy("key").count(), ["key"])
    joined_df = skew.lookup(with_counts_df, df.groupBy("key").max("id"), ["key"])
    assert len(joined_df.collect()) == 100_000
    assert get_query_plan(joined_df, capsys).count("skew=true") == 2


def test_salted_join_spreads_hot_key_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    configure({"spark.sql.shuffle.partitions": "32"})
    salted_df = skew.with_salt(
        spark.range(6000).withColumn("key", F.greatest("id", F.lit(5990))), "id"
    )
    joined_df = skew.salted_join(
        salted_df, salted_df.groupBy("key").agg(skew.salts()), ["key"]
    )
    partition_sizes = [
        count
        for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 6000 and max(partition_sizes) < 1200


def test_lookup_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="bigint"):
        skew.lookup(spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"])


def test_coding_works_with_auto_broadcast_disabled(spark, site, expected, configure):
    configure(NO_BROADCAST_CONF)
    assert_rows_equal(Stages(spark, site).coded, expected.code_sheet)


def test_long_sentence_is_not_duplicated_per_term_mention(spark, site, table):
    # Synthetic data: a scanned document with no punctuation.
    text = "acute heart failure and flu " * 3000 + "so no biopsy"
    stages = Stages(spark, site)
    stages.documents = table("encounter_documents", [("1", "P", "E", [text], None, 0)])
    findings = stages.findings.select(
        "term", "mentions", F.col("evidence") == text
    ).collect()
    assert sorted(findings) == [
        ("acute heart failure", 3000, True),
        ("flu", 3000, True),
    ]


def test_connected_components_converges_quickly_on_path_and_star_graphs(
    spark, monkeypatch
):
    calls, materialize = [], graphs.materialize
    monkeypatch.setattr(
        graphs, "materialize", lambda df: calls.append(1) or materialize(df)
    )
    path_nodes = random.Random(0).sample(range(1000), 1000)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((5000, leaf) for leaf in range(1000, 3000)),
    ]
    roots_df = graphs.connected_components(
        spark.createDataFrame(edges, "source int, target int")
    )
    expected_roots = dict.fromkeys(range(1, 1000), 0) | dict.fromkeys(
        [*range(1001, 3000), 5000], 1000
    )
    assert sorted(roots_df.collect()) == sorted(expected_roots.items())
    assert len(calls) <= 14


def test_transitive_closure_of_long_cycle_has_shortest_path_depths(spark):
    nodes_df = spark.range(40).toDF("node")
    edges_df = nodes_df.selectExpr("node AS source", "(node + 1) % 40 AS target")
    paths = graphs.compute_transitive_closure(nodes_df, edges_df).collect()
    assert sorted(paths) == [(a, b, (b - a) % 40) for a in range(40) for b in range(40)]


def test_coding_plan_stays_in_jvm_and_scans_each_text_once(spark, site, capsys):
    plan = get_query_plan(Stages(spark, site).coded, capsys)
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)
    assert plan.count("$0") == 1


def test_chronology_records_require_one_shuffle(spark, site, capsys):
    assert (
        get_query_plan(chronology.chronology_records(spark, site), capsys).count(
            "Exchange"
        )
        == 1
    )


def count_content_shuffles(spark, action):
    """Count the shuffles of document content in the plans executed by ``action``."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    spark.range(1).collect()
    listener_bus.waitUntilEmpty()
    baseline_id = status_store.executionsList().last().executionId()
    action()
    listener_bus.waitUntilEmpty()
    execution_ids = range(
        baseline_id + 1, status_store.executionsList().last().executionId() + 1
    )
    plans = (
        status_store.execution(n).get().physicalPlanDescription() for n in execution_ids
    )
    shuffle_pattern = r"\+- Exchange hashpartitioning\(document_id.*\n(?:(?!.*Exchange).*\n)*?.*content#"
    return sum(
        len(re.findall(shuffle_pattern, plan.split("== Initial Plan ==")[0]))
        for plan in plans
    )


@pytest.mark.parametrize(
    "name", ["code_sheet", "discharge_packet", "case_mix", "write_reports"]
)
def test_document_content_is_shuffled_once(spark, site, configure, name):
    configure({"spark.sql.ui.explainMode": "simple"})
    assert (
        count_content_shuffles(
            spark, lambda: discover_jobs()[name](spark, site).collect()
        )
        == 1
    )


def test_table_bucketed_by_document_id_avoids_shuffle(spark, site, output, capsys):
    writer = Stages(spark, site).documents.write.bucketBy(4, "document_id")
    writer.saveAsTable("encounter_documents", path=output)
    records_df = chronology.chronology_records(spark, "catalog:default")
    assert "Exchange" not in get_query_plan(records_df, capsys)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, site, capsys):
    stages = Stages(spark, site)
    assert "EqualTo(encounter_id,7)" in get_query_plan(
        filter_encounters(stages.documents, ["7"]), capsys
    )
    assert "content" not in get_query_plan(stages.encounters, capsys)


def test_versions_are_pruned_before_shuffle(spark, site, capsys):
    assert re.search(
        "WindowGroupLimit.*Partial", get_query_plan(Stages(spark, site).current, capsys)
    )
