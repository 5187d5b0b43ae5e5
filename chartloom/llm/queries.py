"""Jobs that run each corpus operator on the full tables of a ``source`` and return a short report.

The tables are ``documents``, ``labels`` (``doc_id``, ``quality``, ``toxic``), ``pages`` and
``conversations``.
"""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.llm.alignment import (
    Alignments,
    align_tokens,
    map_alignments,
    serialize_groups,
)
from chartloom.llm.chat import validate_conversations, format_conversations
from chartloom.llm.chat_template import INSTRUCTION_TEMPLATE, ChatTemplate
from chartloom.llm.curriculum import (
    sort_by_position,
    plan_curriculum,
    assign_schedules_round_robin,
)
from chartloom.llm.digest_index import DigestIndex
from chartloom.llm.divergence import (
    MIN_DOCUMENTS,
    TOP_TERMS,
    audit_sources,
    compare_sources_to_baseline,
)
from chartloom.llm.examples import held_out, training_labels
from chartloom.llm.language import fit_text_model, identify_languages
from chartloom.llm.licenses import scan_licenses
from chartloom.llm.line_frequency import remove_frequent_lines
from chartloom.llm.packing import pack_documents, explode_sequence_pieces
from chartloom.llm.pii import detect_pii, fit_span_model
from chartloom.llm.pii_candidates import STRICT_KINDS
from chartloom.llm.pii_examples import generate_synthetic_passages
from chartloom.llm.quality import MIN_SCORE, fit_quality_model, score_quality
from chartloom.llm.simhash import find_near_duplicates
from chartloom.llm.text_rules import apply_text_rules
from chartloom.llm.token_bytes import ByteLevelTokenizer, SentencePieceTokenizer
from chartloom.llm.token_pairs import count_token_pairs, score_links
from chartloom.llm.tokens import TextEncoder
from chartloom.llm.toxicity import TOXIC_SCORE, fit_toxicity_model, score_toxicity
from chartloom.queries import resolve_output_path, open_store
from chartloom.sources.tables import read_table


def packed_pieces(spark: SparkSession, source: str, tokenizer: str = "") -> DataFrame:
    """Pack all documents into 1024-token sequences and return the position of each piece."""
    sequences = pack_documents(
        read_table(spark, source, "documents"), TextEncoder(tokenizer)
    )
    return explode_sequence_pieces(sequences).drop("shard", "ids")


EXACT_DUPLICATES_SQL = r"""
WITH digests AS (
    SELECT doc_id, length(coalesce(text, '')) AS characters,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER by_merit AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       row_number() OVER by_merit = 1 AS kept, text_sha256
FROM digests
WINDOW by_merit AS (PARTITION BY text_sha256 ORDER BY characters DESC, doc_id NULLS LAST)
"""


def find_exact_duplicates(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Select the document to keep in each exact-duplicate group and index the new digests."""
    index = DigestIndex(spark, resolve_output_path(spark, output))
    decisions = index.deduplicate(read_table(spark, source, "documents"))
    text_sha256 = F.lower(F.hex("digest")).alias("text_sha256")
    return decisions.select("doc_id", "keep_id", "group_size", "kept", text_sha256)


def line_quality_rules(spark: SparkSession, source: str) -> DataFrame:
    """Flag documents that are short, repetitive, or mostly boilerplate from their source."""
    flagged_df = remove_frequent_lines(
        apply_text_rules(read_table(spark, source, "documents"))
    )
    return flagged_df.select(
        "doc_id",
        *(
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
        ),
        (~F.col("base_failed") & ~F.col("depleted")).alias("kept"),
        *("n_removed_lines", "removed_share", "depleted"),
    )


def license_notices(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's license notices and permitted usage."""
    scanned_df = scan_licenses(read_table(spark, source, "documents"))
    return scanned_df.select("doc_id", "licenses", "usage", "notices")


def _format_spans(spans: str) -> Column:
    entries = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(entries, ",")


def _count_strict_spans(kind: str) -> Column:
    matching_spans = F.filter("strict_spans", lambda span: span["kind"] == kind)
    return F.size(matching_spans).cast("long").alias(f"n_{kind}")


def personal_data_spans(spark: SparkSession, source: str) -> DataFrame:
    """Return PII counts and span offsets for each document, without exposing the values."""
    model = fit_span_model(generate_synthetic_passages(spark))
    return detect_pii(read_table(spark, source, "documents"), model).select(
        "doc_id",
        *map(_count_strict_spans, STRICT_KINDS),
        F.sha2(_format_spans("strict_spans"), 256).alias("base_sha256"),
        _format_spans("spans").alias("spans"),
    )


def _select_predictions(
    scored_df: DataFrame, threshold: float, *extra_cols: str
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", held_out().alias("held_out"), "score", predicted, *extra_cols
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's toxicity with a model trained on three quarters of the labels."""
    docs, labels = (read_table(spark, source, name) for name in ("documents", "labels"))
    model = fit_toxicity_model(docs, training_labels(labels, "toxic"))
    return _select_predictions(score_toxicity(docs, model), TOXIC_SCORE, "evidence")


def page_languages(spark: SparkSession, source: str) -> DataFrame:
    """Identify each web page's language with a model trained on the documents."""
    model = fit_text_model(read_table(spark, source, "documents"))
    return identify_languages(read_table(spark, source, "pages"), model)


def curriculum_mix(spark: SparkSession, source: str) -> DataFrame:
    """Mix sources according to weight schedules and sort documents by their first position."""
    docs = read_table(spark, source, "documents")
    plan = plan_curriculum(docs, assign_schedules_round_robin(docs))
    return sort_by_position(plan.withColumn("position", F.get("positions", 0))).drop(
        "row_key"
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's quality with a model trained on three quarters of the labels."""
    docs, labels = (read_table(spark, source, name) for name in ("documents", "labels"))
    model = fit_quality_model(docs, training_labels(labels, "quality"))
    return _select_predictions(score_quality(docs, model), MIN_SCORE)


def simhash_components(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id among its near duplicates."""
    components_df = find_near_duplicates(read_table(spark, source, "documents")).drop(
        "row_key"
    )
    return components_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def _hash_alignment_groups(part: Alignments) -> list[str]:
    return [
        hashlib.sha256(text).hexdigest() if text else ""
        for text in serialize_groups(part)
    ]


def build_token_alignments(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    byte_level: str = "",
    sentence_piece: str = "",
) -> DataFrame:
    """Write two tokenizers' per-document alignments and global pair counts; return link metrics."""
    docs = read_table(spark, source, "documents")
    tokenizers = ByteLevelTokenizer(byte_level), SentencePieceTokenizer(sentence_piece)
    with open_store(spark, output).transaction() as txn:
        alignments_df = txn.replace("alignments", align_tokens(docs, *tokenizers))
        pair_counts_df = txn.replace("pairs", count_token_pairs(alignments_df))
    hashed_df = alignments_df.withColumn(
        "groups_sha256", map_alignments(_hash_alignment_groups, "string")
    )
    return score_links(hashed_df, pair_counts_df).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS doc_no, coalesce(lang, '') AS lang,
           coalesce(source, '') AS source,
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), words AS MATERIALIZED (
    SELECT doc_no, lang, source,
           unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM docs
), kept AS (
    SELECT lang, term FROM words GROUP BY ALL HAVING count(DISTINCT doc_no) >= 10
), sources AS (
    SELECT DISTINCT lang, source FROM docs
), counts AS (
    SELECT lang, source, term, count(doc_no)::HUGEINT AS n
    FROM sources JOIN kept USING (lang) LEFT JOIN words USING (lang, source, term)
    GROUP BY GROUPING SETS ((lang, source, term), (lang, term))
), shares AS (
    SELECT *, 1 + 1000000000 * (n + 2) // sum(n + 2) OVER (PARTITION BY lang, source) AS p
    FROM counts
), compared AS (
    SELECT lang, term, a.source, b.source AS other, a.n > 0 AND a.p > b.p AS typical,
           (a.p - b.p) * (a.p - b.p) // (a.p + b.p) AS f
    FROM shares a JOIN shares b USING (lang, term)
    WHERE a.source IS NOT NULL
), items AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(sum(f), 0) AS value
    FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN compared c ON c.lang = a.lang AND c.source = a.source AND c.other = b.source
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, f FROM compared WHERE other IS NULL AND typical
)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM items
QUALIFY part = 'pair' OR rank <= 10
"""


def rank_source_divergence(
    spark: SparkSession,
    source: str,
    *,
    min_documents: int = MIN_DOCUMENTS,
    top_terms: int = TOP_TERMS,
) -> DataFrame:
    """Rank source pairs by divergence within each language, and each source's distinctive terms."""
    return audit_sources(
        read_table(spark, source, "documents"), min_documents, top_terms
    )


def source_contrast(spark: SparkSession, source: str, baseline: str = "") -> DataFrame:
    """Rank the terms that distinguish each source from a trusted baseline in the same language."""
    return compare_sources_to_baseline(read_table(spark, source, "documents"), baseline)


def format_training_conversations(
    spark: SparkSession, source: str, template: str = ""
) -> DataFrame:
    """Format all conversations for training as segments with loss flags."""
    chat_template = ChatTemplate.read(template) if template else INSTRUCTION_TEMPLATE
    return format_conversations(
        read_table(spark, source, "conversations"), chat_template
    )


def validate_turn_order(
    spark: SparkSession, source: str, template: str = ""
) -> DataFrame:
    """Flag conversations that have out-of-order turns or end without a reply."""
    return validate_conversations(
        format_training_conversations(spark, source, template)
    )
