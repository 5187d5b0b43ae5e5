"""Shuffle cost of the timeline audit. All facts are synthetic."""

from chartloom.operators.audits import audit_timeline_statements


def test_unmatched_facts_are_shuffled_once(spark, cost_of, no_broadcasts):
    timeline = spark.range(0, 300, 1, 1).selectExpr(
        "if(id < 200, 'quiet', 'busy') AS encounter_id",
        "date_add('2024-03-05', int(id % 100 = 99)) AS day",
        "id AS fact_no",
        "concat('Fact ', id, repeat('x', if(id < 200, 4000, 1))) AS fact",
    )
    reported_facts = timeline.filter("fact_no = 0 OR fact_no BETWEEN 200 AND 289")
    statements = reported_facts.toDF(
        "encounter_id", "stated_day", "statement_id", "statement_text"
    )
    records = reported_facts.selectExpr(
        "encounter_id",
        "cast(day AS timestamp_ntz) AS timestamp",
        "'D' AS document_id",
        "fact_no AS segment_no",
        "fact AS content",
    )
    cost = cost_of(lambda: audit_timeline_statements(statements, records, timeline))
    assert sorted((row.item_no, row.problem) for row in cost.rows) == [
        (n, "omitted_day" if n % 100 == 99 else "omitted_fact")
        for n in (*range(1, 200), *range(290, 300))
    ]
    assert cost.shuffled_bytes < 2 * 200 * 4000
