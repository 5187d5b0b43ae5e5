"""Shuffle cost of model-generated timelines. All facts are synthetic."""

from chartloom.assisted.reports import generate_timelines


def test_facts_are_shuffled_once(spark, cost_of, no_broadcasts, output):
    timeline = spark.range(1, 101, 1, 1).selectExpr(
        "'E' AS encounter_id",
        "if(id <= 50, date '2024-03-05', NULL) AS day",
        "id AS fact_no",
        "concat(id, repeat('x', 2000)) AS fact",
    )
    cost = cost_of(lambda: generate_timelines(timeline, output, facts_per_prompt=40))
    heading_flags = sorted((row.piece_no, "\n## " in row.markdown) for row in cost.rows)
    assert heading_flags == [(1, True), (41, False), (51, True), (81, False)]
    assert cost.shuffled_bytes < 1.5 * 100 * 2000
