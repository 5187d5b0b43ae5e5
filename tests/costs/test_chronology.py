"""Cost of document segmentation when building a chronology. All notes are synthetic."""

from chartloom.operators import chronology


def test_documents_are_segmented_once_with_skewed_encounter(
    spark, cost_of, small_tasks
):
    encounter_ids = ["long"] * 50 + [f"short {i}" for i in range(10)]
    rows = [
        (str(n), encounter_id, ["1/3/2024 Calm. 2/3/2024 Awake."])
        for n, encounter_id in enumerate(encounter_ids)
    ]
    schema = "document_id string, encounter_id string, content array<string>"
    documents = spark.createDataFrame(rows, schema)
    cost = cost_of(
        lambda: chronology.with_positions_skew_aware(
            chronology.segment_documents(documents), documents
        )
    )
    positions = sorted(row.position for row in cost.rows if row.encounter_id == "long")
    assert positions == list(range(1, 101))
    assert sum(cost.of("numOutputRows", "Generate")) == len(cost.rows) == 120
