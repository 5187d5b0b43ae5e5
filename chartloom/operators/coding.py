"""Assign diagnosis and procedure codes to findings and compare them with human-assigned codes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartloom.functions.text import jaccard, signature, word_set
from chartloom.operators.documents import encounter_ids, filter_encounters
from chartloom.operators.findings import category_order
from chartloom.operators.graphs import compute_transitive_closure
from chartloom.operators.skew import first_per_group, lookup, top_n_per_group
from chartloom.operators.terms import vocabulary

CODES_PER_FINDING = 3
MIN_CODE_SCORE = 0.5
MAX_EDITS = 2


def code_system(kind_or_category: str) -> Column:
    """Return the code system: ACHI for procedures and ICD for everything else."""
    return F.when(F.col(kind_or_category) == "procedure", "achi").otherwise("icd")


def match_terms_to_codes(
    terms: DataFrame,
    codes: DataFrame,
    count: int = CODES_PER_FINDING,
    min_score: float = MIN_CODE_SCORE,
) -> DataFrame:
    """Return the top ``count`` codes per vocabulary term by Jaccard similarity to the description.

    The result is independent of the encounters, so it is computed once. The join uses prefix
    filtering: a description that reaches ``min_score`` must contain at least one of the term's
    rarest words, so only those are used as join keys.
    """
    if not 0 < min_score <= 1:
        raise ValueError("min_score must be above 0 and at most 1")
    term_key = ["code_system", "term"]
    word_key = ["code_system", "word"]
    tokenized_codes = codes.select(
        "code_system",
        "code",
        "description",
        word_set("description").alias("code_words"),
    )
    postings = tokenized_codes.withColumn("word", F.explode("code_words"))
    vocab_terms = vocabulary(terms).select(
        code_system("kind").alias("code_system"), "term"
    )
    tokenized_terms = (
        vocab_terms.withColumn("word", F.explode(F.split("term", " ")))
        .join(postings.groupBy(*word_key).count(), word_key, "left")
        .groupBy(*term_key)
        .agg(
            F.sort_array(F.collect_set(F.struct("count", "word")))["word"].alias(
                "term_words"
            )
        )
    )
    term_size = F.size("term_words")
    min_overlap = F.ceil(F.round(term_size * min_score, 9)).cast("int")
    prefix = F.slice("term_words", 1, term_size - min_overlap + 1)
    # Positional filter: words rarer than a pair's rarest shared word cannot add to the overlap.
    max_overlap = F.least(term_size - F.col("rarer"), F.size("code_words"))
    overlap = F.size(F.array_intersect("term_words", "code_words"))
    scored = (
        tokenized_terms.select("*", F.posexplode(prefix).alias("rarer", "word"))
        .join(postings, word_key)
        .filter(jaccard(max_overlap, term_size, F.size("code_words")) >= min_score)
        .withColumn("score", jaccard(overlap, term_size, F.size("code_words")))
        .select(*term_key, "code", "description", "score")
        .distinct()
    )
    top_matches = top_n_per_group(scored, term_key, [F.desc("score"), "code"], count)
    return top_matches.filter(F.col("score") >= min_score)


def candidate_codes(findings: DataFrame, coded_terms: DataFrame) -> DataFrame:
    """Join findings to the output of ``match_terms_to_codes``; unmatched findings keep one row."""
    with_system = findings.withColumn("code_system", code_system("category"))
    return lookup(with_system, coded_terms, ["code_system", "term"]).fillna({"rank": 1})


def with_best_codes(findings: DataFrame, coded_terms: DataFrame) -> DataFrame:
    """Add the top-ranked code to each finding, or null if there is no match."""
    return candidate_codes(findings, coded_terms.filter(F.col("rank") == 1))


def justification() -> Column:
    """Build two sentences giving a finding's evidence and why its code fits, or that none does."""
    code_rationale = F.when(
        F.col("code").isNull(),
        F.format_string('No %s code fits "%s".', F.upper("code_system"), "term"),
    ).otherwise(
        F.format_string(
            'Code %s fits because its description and "%s" share %d%% of their words.',
            "code",
            "term",
            F.round(F.col("score") * 100).cast("int"),
        )
    )
    return F.format_string(
        'The finding rests on "%s" in the record. %s', "evidence", code_rationale
    )


def code_sheet(
    coded_findings: DataFrame, header: DataFrame, *extra_columns: str
) -> DataFrame:
    """Build code sheet lines, with justifications, from the output of ``with_best_codes``."""
    line_window = Window.partitionBy("encounter_id").orderBy(category_order(), "term")
    case_details = header.select(
        "encounter_id", "mrn", "admission_date", "discharge_date"
    )
    return coded_findings.join(case_details, "encounter_id", "left").select(
        "encounter_id",
        F.row_number().over(line_window).alias("line_no"),
        *case_details.columns[1:],
        "category",
        "term",
        "code_system",
        "code",
        "description",
        justification().alias("justification"),
        *extra_columns,
    )


def _split_signatures(signatures: DataFrame, max_edits: int, slack: int) -> DataFrame:
    """Split signatures into ``max_edits + 1`` parts at the boundaries for a string of ``length``.

    A nonzero ``slack`` also emits every length and part shift within that tolerance.
    """
    actual_length = F.length("signature")
    length = F.col("length")
    part_no = F.col("part_no")
    shift = F.col("shift")

    def part_offset(index: Column) -> Column:
        return F.floor(length * index / (max_edits + 1)).cast("int")

    candidate_lengths = F.sequence(actual_length - slack, actual_length + slack)
    start = part_offset(part_no) + shift
    within_slack = F.abs(shift) + F.abs(actual_length - length - shift) <= slack
    return (
        signatures.withColumn("length", F.explode(candidate_lengths))
        .withColumn("part_no", F.explode(F.sequence(F.lit(0), F.lit(max_edits))))
        .withColumn("shift", F.explode(F.sequence(F.lit(-slack), F.lit(slack))))
        .filter((length > 0) & (start >= 0) & within_slack)
        .withColumn(
            "part",
            F.substr(
                "signature", start + 1, part_offset(part_no + 1) - part_offset(part_no)
            ),
        )
        .drop("shift")
    )


def find_nearest_codes(
    drafts: DataFrame, codes: DataFrame, max_edits: int = MAX_EDITS
) -> DataFrame:
    """Fuzzy-match free-text findings to the nearest code by Levenshtein distance on sorted words.

    Up to ``max_edits`` edits leave at least one of a description's ``max_edits + 1`` parts intact,
    so an equi-join on the parts finds all candidate pairs. Each distinct signature is matched once.
    """
    signature_key = ["code_system", "signature"]
    findings = drafts.select(
        "finding_id",
        code_system("category").alias("code_system"),
        signature("description").alias("signature"),
    ).distinct()
    code_parts = (
        codes.groupBy("code_system", signature("description").alias("signature"))
        .agg(
            F.min(F.struct("code", "description")).alias("entry"),
            F.count("*").alias("codes"),
        )
        .transform(_split_signatures, max_edits, slack=0)
        .withColumnRenamed("signature", "listed")
    )
    edit_distance = F.levenshtein("signature", "listed", max_edits)
    matches = (
        findings.select(*signature_key)
        .filter(F.col("signature") != "")
        .distinct()
        .transform(_split_signatures, max_edits, slack=max_edits)
        .join(code_parts, ["code_system", "length", "part_no", "part"])
        .select(*signature_key, "entry", "codes", edit_distance.alias("edits"))
        .filter(F.col("edits") >= 0)
        .distinct()
        .groupBy(*signature_key, "edits")
        .agg(F.min("entry").alias("entry"), F.sum("codes").cast("int").alias("tied"))
    )
    return lookup(
        findings, first_per_group(matches, signature_key, ["edits"]), signature_key
    ).select(
        "finding_id",
        "code_system",
        "entry.code",
        F.col("entry.description").alias("code_description"),
        "edits",
        F.coalesce("tied", F.lit(0)).alias("tied"),
    )


def final_codes(assignments: DataFrame, codes: DataFrame) -> DataFrame:
    """Return each encounter's distinct valid assigned codes, keeping only the latest principal."""
    valid_assignments = assignments.join(codes, "code", "left_semi")
    dedup_key = F.when(F.col("category") != "principal", F.col("code")).alias("slot")
    return (
        valid_assignments.groupBy("encounter_id", "category", dedup_key)
        .agg(F.max_by("code", F.struct("coded_at", "assignment_id")).alias("code"))
        .drop("slot")
    )


def compute_coding_agreement(
    coded: DataFrame, assigned: DataFrame, encounters: DataFrame
) -> DataFrame:
    """Compute proposed-code precision and recall by category and code over coded ``encounters``."""
    match_key = ["encounter_id", "category", "code"]
    proposed = filter_encounters(
        coded.select(*match_key).dropna(), encounter_ids(assigned)
    )
    combined = proposed.withColumn("ours", F.lit(True)).unionByName(
        filter_encounters(assigned, encounters).withColumn("ours", F.lit(False))
    )
    compared = combined.groupBy(*match_key).agg(
        F.bool_or("ours").alias("proposed"), F.bool_or(~F.col("ours")).alias("coded")
    )
    true_positives = F.count_if(F.col("proposed") & F.col("coded"))
    return compared.groupBy("category", "code").agg(
        true_positives.alias("agreed"),
        F.count_if(~F.col("coded")).alias("only_proposed"),
        F.count_if(~F.col("proposed")).alias("only_coded"),
        F.try_divide(true_positives, F.count_if("proposed")).alias("precision"),
        F.try_divide(true_positives, F.count_if("coded")).alias("recall"),
    )


def build_code_ancestry(codes: DataFrame) -> DataFrame:
    """Pair each code (``source``) with itself and each of its ancestors (``target``)."""
    return compute_transitive_closure(
        codes.select(F.col("code").alias("node")),
        codes.select(
            F.col("code").alias("source"), F.col("parent_code").alias("target")
        ),
    )


def roll_up_code_hierarchy(assigned: DataFrame, codes: DataFrame) -> DataFrame:
    """Return each code's depth, root code and counts of the encounters coded at or below it."""
    ancestry = build_code_ancestry(codes)
    hierarchy = ancestry.groupBy(F.col("source").alias("code")).agg(
        F.max("depth").alias("depth"), F.max_by("target", "depth").alias("top_code")
    )
    per_encounter = (
        assigned.join(ancestry, F.col("code") == F.col("source"))
        .groupBy("encounter_id", F.col("target").alias("code"))
        .agg(
            F.bool_or(F.col("depth") == 0).alias("direct"),
            F.bool_or(F.col("category") == "principal").alias("principal"),
        )
    )
    counts = per_encounter.groupBy("code").agg(
        F.count_if("direct").alias("direct_encounters"),
        F.count("*").alias("encounters"),
        F.count_if("principal").alias("principal_encounters"),
    )
    all_codes = codes.select("code", "code_system").join(hierarchy, "code")
    return all_codes.join(counts, "code", "left").fillna(0, counts.columns[1:])
