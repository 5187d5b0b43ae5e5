"""Tests for exact deduplication within a batch and across batches."""

from collections import defaultdict
from hashlib import sha256

import pytest

from chartloom.llm.digest_index import DigestIndex, text_digest
from chartloom.llm.rows import filter_kept_documents
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    id_order,
    sort_rows,
    collect_sorted_tuples,
    split_words,
)

DECISION_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_deduplicates_edge_case_rows(spark, odd_docs, output):
    groups = defaultdict(list)
    for doc_id, text, _ in EDGE_CASE_ROWS:
        groups[sha256("".join(split_words(text)).encode()).digest()].append(
            (doc_id, text)
        )
    for rows in groups.values():
        rows.sort(key=lambda row: (-len(row[1] or ""), id_order(row[0])))
    expected = [
        (doc_id, rows[0][0], len(rows), rank == 0, digest)
        for digest, rows in groups.items()
        for rank, (doc_id, _) in enumerate(rows)
    ]
    decisions = DigestIndex(spark, output).deduplicate(odd_docs)
    assert collect_sorted_tuples(decisions, *DECISION_COLUMNS, "digest") == sort_rows(
        expected
    )

    deduplicated_docs = filter_kept_documents(odd_docs, decisions)
    assert deduplicated_docs.columns == odd_docs.columns
    assert collect_sorted_tuples(deduplicated_docs, "doc_id", "text") == sort_rows(
        rows[0] for rows in groups.values()
    )


def test_incremental_deduplication_prefers_earlier_batches_and_is_idempotent(
    spark, stored, output
):
    first_batch = stored([(1, "a b", "s"), (2, "c", "s")])
    second_batch = stored(
        [(0, "a   b", "s"), (2, "c", "s"), (3, "d", "s"), (4, "d ", "s")]
    )
    DigestIndex(spark, output, buckets=3).deduplicate(first_batch)
    expected = [(0, 1, 1, False), (2, 2, 1, False), (3, 4, 2, False), (4, 4, 2, True)]
    for _ in range(2):
        index = DigestIndex(spark, output)
        assert (
            collect_sorted_tuples(index.deduplicate(second_batch), *DECISION_COLUMNS)
            == expected
        )
        assert collect_sorted_tuples(index.entries(), "keep_id") == [(1,), (2,), (4,)]
    assert not spark.catalog.listTables(pattern="digest_index*")
    with pytest.raises(ValueError, match="3 buckets"):
        DigestIndex(spark, output, buckets=5)


@pytest.mark.parametrize("buckets, files", [(None, 2), (5, 5)])
def test_copy_compacts_all_entries_into_one_file_per_bucket(
    spark, stored, tmp_path, buckets, files
):
    index = DigestIndex(spark, str(tmp_path / "grown"), buckets=2)
    for start_id in (0, 40):
        index.deduplicate(
            stored([(n, f"text {n}", "s") for n in range(start_id, start_id + 50)])
        )
    for _ in range(2):
        compacted = index.copy_to(str(tmp_path / "compact"), buckets)
        assert collect_sorted_tuples(compacted.entries(), "*") == collect_sorted_tuples(
            index.entries(), "*"
        )
        assert [
            len(digest_index.entries().inputFiles())
            for digest_index in (index, compacted)
        ] == [4, files]
    decisions = compacted.deduplicate(stored([(100, "text45", "s"), (101, "new", "s")]))
    assert collect_sorted_tuples(decisions, *DECISION_COLUMNS) == [
        (100, 45, 1, False),
        (101, 101, 1, True),
    ]


def test_anti_join_does_not_shuffle_bucketed_index(spark, odd_docs, output, capsys):
    index = DigestIndex(spark, output, buckets=3)
    index.unseen(odd_docs.select(text_digest("text").alias("digest"))).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1


def test_empty_input(spark, no_docs, output):
    assert DigestIndex(spark, output).deduplicate(no_docs).isEmpty()
