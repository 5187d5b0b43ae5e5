"""Cost of copied-text detection. All notes are synthetic."""

from chartloom.operators.copied_text import copied_passages
from chartloom.operators.documents import with_text
from tests.awkward import make_document_rows


def test_unskewed_encounters_do_not_explode_word_windows(table, configure, cost_of):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    note = " ".join(f"w{n}" for n in range(500))
    rows = [
        row
        for encounter_id in "EFG"
        for row in make_document_rows([note, "", f"Again {note}"], encounter_id)
    ]
    cost = cost_of(
        lambda: copied_passages(with_text(table("encounter_documents", rows)))
    )
    actual = sorted(
        (r.document_id, r.word_no, r.words, r.source_document_id) for r in cost.rows
    )
    assert actual == [
        (f"{encounter_id}2", 2, 500, f"{encounter_id}0") for encounter_id in "EFG"
    ]
    assert cost.most_rows <= len(rows)
