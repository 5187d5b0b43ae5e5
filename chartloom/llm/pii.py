"""PII detection and redaction.

Well-formed emails, IP addresses, card numbers and phone numbers are always redacted. Loose patterns
generate many more candidate spans. Boosted trees score each candidate from its format and context,
and a calibrated threshold per PII kind determines whether it is accepted.
"""

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.functions.text import or_empty
from chartloom.llm.boosting import BoostedTrees, fit_trees
from chartloom.llm.calibration import Calibration, fit_calibration
from chartloom.llm.pii_candidates import KINDS, Span, candidates, strict_spans
from chartloom.llm.tasks import with_text_annotations, share

MAX_CANDIDATES = 50_000
MIN_PRECISION = 0.97

_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"


@dataclass(frozen=True)
class SpanModel:
    """Boosted-tree span classifier with probability calibration and per-kind thresholds."""

    trees: BoostedTrees
    calibration: Calibration
    thresholds: dict[str, float]

    def accepted(self, texts: pa.Array) -> list[list[Span]]:
        """Return each text's candidates that meet their threshold, by descending probability."""
        spans_by_row = [[] for _ in range(len(texts))]
        if candidate_rows := list(candidates(texts)):
            rows, spans, features = zip(*candidate_rows)
            probabilities = self.calibration(
                self.trees.margins(np.array(features, float))
            )
            for i in np.argsort(-probabilities, kind="stable"):
                if probabilities[i] >= self.thresholds[spans[i].kind]:
                    spans_by_row[rows[i]].append(spans[i])
        return spans_by_row


def _label_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label a candidate positive if over half of it overlaps an annotated span of the same kind."""
    for batch in batches:
        annotations, passage_ids = (
            batch["spans"].to_pylist(),
            batch["passage"].to_pylist(),
        )
        rows = [
            {
                "passage": passage_ids[row],
                "kind": kind,
                "label": any(
                    2 * (min(end, annotation["end"]) - max(start, annotation["start"]))
                    > end - start
                    for annotation in annotations[row] or ()
                    if annotation["kind"] == kind
                ),
                "features": list(map(float, features)),
            }
            for row, (kind, start, end), features in candidates(batch["text"])
        ]
        if rows:
            yield pa.RecordBatch.from_pylist(rows)


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    """Return the lowest threshold from 0.5 up that achieves ``min_precision``, capped at 0.99."""
    for threshold in np.arange(0.5, 0.99, 0.01):
        accepted_labels = labels[probabilities >= threshold]
        if accepted_labels.sum() >= min_precision * len(accepted_labels):
            return float(threshold)
    return 0.99


def fit_span_model(
    passages: DataFrame,
    max_candidates: int = MAX_CANDIDATES,
    min_precision: float = MIN_PRECISION,
) -> SpanModel:
    """Fit a span classifier on passages with ``text`` and ground-truth ``spans``.

    Uses at most ``max_candidates`` candidates. Three quarters of the passages train the trees. The
    rest are held out to calibrate probabilities and tune each kind's threshold for
    ``min_precision``. Spans with a null field are ignored.
    """
    valid_spans = F.filter(
        "spans", lambda s: s["kind"].isNotNull() & (s["start"] < s["end"])
    )
    annotated_df = passages.select(
        or_empty("text").alias("text"), valid_spans.alias("spans")
    )
    candidates_df = annotated_df.withColumn("passage", F.xxhash64("text")).mapInArrow(
        _label_candidates,
        "passage long, kind string, label boolean, features array<double>",
    )
    sample = (
        candidates_df.orderBy(candidates_df.columns).limit(max_candidates).toArrow()
    )
    is_held_out = sample["passage"].to_numpy() % 4 == 0
    if is_held_out.all() or not is_held_out.any():
        raise ValueError("the passages hold too few candidates to learn from")
    features = np.stack(sample["features"].to_numpy())
    kinds, labels = sample["kind"].to_numpy(), sample["label"].to_numpy()

    trees = fit_trees(features[~is_held_out], labels[~is_held_out])
    margins, kinds, labels = (
        trees.margins(features[is_held_out]),
        kinds[is_held_out],
        labels[is_held_out],
    )
    calibration = fit_calibration(margins, labels)
    thresholds = {
        kind: _select_threshold(
            calibration(margins[kinds == kind]), labels[kinds == kind], min_precision
        )
        for kind in KINDS
    }
    return SpanModel(trees, calibration, thresholds)


def _merge_spans(strict: Sequence[Span], accepted: Sequence[Span]) -> list[Span]:
    """Return all strict spans plus accepted spans not nested in another, sorted by kind and start."""
    sorted_strict = sorted(strict, key=lambda span: span.start)
    strict_max_ends = [0, *accumulate((span.end for span in sorted_strict), max)]
    spans, max_end = list(strict), 0
    for span in sorted(accepted, key=lambda span: (span.start, -span.end)):
        num_preceding = bisect_right(
            sorted_strict, span.start, key=lambda other: other.start
        )
        if span.end > max(max_end, strict_max_ends[num_preceding]):
            spans.append(span)
            max_end = span.end
    return sorted(
        spans, key=lambda span: (KINDS.index(span.kind), span.start, span.end)
    )


def _redact(text: str, spans: Sequence[Span]) -> str:
    """Replace each group of overlapping spans with a placeholder such as ``[EMAIL]``."""
    parts, max_end = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span.start):
        if start >= max_end:
            parts += [text[max_end:start], f"[{kind.upper()}]"]
        max_end = max(max_end, end)
    return "".join([*parts, text[max_end:]])


def detect_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add ``strict_spans``, ``spans`` (strict and predicted) and ``redacted_text``. No shuffle.

    Spans are sorted by kind, then start, and offsets are in code points. When candidates cover the
    same range, the most probable one is kept. Null or empty text yields no spans and an empty
    ``redacted_text``. Long texts, duplicate rows and null ids get no special handling, and empty
    input gives empty output. Existing columns with the output names are overwritten.
    """
    broadcast_model = share(docs.sparkSession, model)

    def annotate_batch(texts: pa.Array) -> list[tuple]:
        results = []
        for text, strict, accepted in zip(
            texts, strict_spans(texts), broadcast_model.value.accepted(texts)
        ):
            spans = _merge_spans(strict, accepted)
            results.append(
                (strict, spans, _redact(text.as_py(), spans) if spans else None)
            )
        return results

    # The Python worker returns null for texts without spans to avoid sending them back unchanged.
    annotated_df = with_text_annotations(
        docs,
        annotate_batch,
        f"strict_spans {_SPANS_SCHEMA}, spans {_SPANS_SCHEMA}, redacted_text string",
    )
    return annotated_df.withColumn(
        "redacted_text", F.coalesce("redacted_text", or_empty("text"))
    )
