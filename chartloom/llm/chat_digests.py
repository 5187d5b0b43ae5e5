"""Checksums computed from formatted conversations, for verifying the output against the input."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from chartloom.llm.chat import extract_loss_text
from chartloom.llm.chat_template import INSTRUCTION_TEMPLATE, ChatTemplate

_OUTPUT_SCHEMA = (
    "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, n_violations long, complete boolean"
)
_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars", "n_violations")
_BATCH_ROWS = 256


def _digest(chunks: Iterable[dict]) -> dict:
    hashers = {name: hashlib.sha256() for name in ("turns", "loss")}
    row = dict.fromkeys(_COUNT_COLUMNS, 0)
    for chunk in chunks:
        for name, hasher in hashers.items():
            hasher.update(chunk[name])
        row |= {name: row[name] + chunk[name] for name in _COUNT_COLUMNS}
        row |= {name: chunk[name] for name in ("conv_id", "complete")}
    return row | {
        f"{name}_sha256": hasher.hexdigest() for name, hasher in hashers.items()
    }


def conversation_digests(
    formatted: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Return one row per conversation, with SHA-256 digests of its turns and its loss text.

    Turns are parsed from the formatted text and hashed as role, newline, text, newline. SHA-256
    must be computed sequentially, so the chunks of a long conversation are streamed in order
    through one task, in small batches. Single-chunk conversations are not shuffled.
    """
    schema = StructType(
        [formatted.schema["conv_id"], *DataType.fromDDL(_OUTPUT_SCHEMA)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for start in range(0, len(batch), _BATCH_ROWS)
            for row in batch.slice(start, _BATCH_ROWS).to_pylist()
        )
        digests = (
            _digest(chunks) for _, chunks in groupby(rows, itemgetter("conv_id"))
        )
        for digest_batch in batched(digests, _BATCH_ROWS):
            yield pa.RecordBatch.from_pylist(list(digest_batch), arrow_schema)

    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    parsed = formatted.withColumns(
        {
            "turns": template.read_turns(F.col("text")),
            "loss": extract_loss_text(template),
        }
    ).select(
        *("conv_id", "piece_no", "pieces", "complete"),
        F.size("turns").alias("n_turns"),
        F.array_join(lines, "").cast("binary").alias("turns"),
        F.length("loss").alias("loss_chars"),
        F.col("loss").cast("binary"),
        F.length("text").alias("formatted_chars"),
        F.size("violations").alias("n_violations"),
    )
    single_chunk = parsed.where("pieces = 1")
    multi_chunk = parsed.where("pieces > 1")
    sorted_chunks = multi_chunk.repartition("conv_id").sortWithinPartitions(
        "conv_id", "piece_no"
    )
    return single_chunk.mapInArrow(hash_batches, schema).union(
        sorted_chunks.mapInArrow(hash_batches, schema)
    )
