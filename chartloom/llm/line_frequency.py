"""Boilerplate removal based on the document frequency of each line within a host."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.functions.arrays import bind
from chartloom.functions.text import or_empty
from chartloom.llm.rows import with_row_key, row_key
from chartloom.operators.skew import lookup, salted_join, salts, with_salt
from chartloom.sources.scratch import materialize

MAX_DOCUMENTS = 3
MAX_HOST_SHARE = 0.002
MAX_REMOVED_SHARE = 0.5
# Lines of up to this many characters (a word or two) can repeat by chance on a large host.
MAX_SHORT_LENGTH = 14


def _line_digests(text: Column | str) -> Column:
    """Return the line ``number`` and the normalized hash and length of each non-blank line."""
    normalized = F.regexp_replace(
        F.lower(or_empty(text)), r"[ \t\x0B\f\r]{2,}+|[\t\x0B\f\r]", " "
    )
    lines = F.split(F.regexp_replace(normalized, "[0-9]++", "0"), "\n")
    digests = F.transform(
        F.transform(lines, lambda line: F.trim(line)),
        lambda line, index: F.struct(
            index.alias("number"),
            F.xxhash64(line).alias("line"),
            F.length(line).alias("length"),
        ),
    )
    return F.filter(digests, lambda digest: digest["length"] > 0)


def _drop_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return F.when(line_numbers.isNull(), text).otherwise(
        bind(F.split(text, "\n"), join_remaining_lines)
    )


def _find_lines_to_remove(
    digests_df: DataFrame,
    max_documents: int,
    max_host_share: float,
    max_short_length: int,
) -> DataFrame:
    """Return the line ``numbers`` to remove and their ``share`` of the text per affected ``row_key``."""
    total_length = F.aggregate(
        "lines", F.lit(0).cast("long"), lambda acc, line: acc + line["length"]
    )
    lines_df = with_salt(digests_df, "row_key").withColumn("total", total_length)
    lines_df = lines_df.select(
        "row_key", "salt", "host", "content", "total", F.inline("lines")
    )

    is_short = (F.col("length") <= max_short_length).alias("short")
    per_content_df = lines_df.groupBy("host", "line", is_short, "content").agg(salts())
    per_content_df = per_content_df.select(
        "host", "line", "short", F.posexplode("salts").alias("nth", "salt")
    )
    line_counts_df = per_content_df.groupBy("host", "line", "short").agg(
        F.count_if(F.col("nth") == 0).alias("documents"), salts().alias("line_salts")
    )
    repeated_df = with_salt(
        materialize(line_counts_df.filter(F.col("documents") > max_documents)), "line"
    )
    host_counts_df = digests_df.groupBy("host").agg(
        F.count_distinct("content").alias("host_documents")
    )
    host_counts_df = host_counts_df.join(
        repeated_df.groupBy("host").agg(salts()), "host"
    )
    frequent_df = (
        salted_join(repeated_df, host_counts_df, ["host"])
        .filter(
            ~F.col("short")
            | (F.col("documents") > max_host_share * F.col("host_documents"))
        )
        .select("host", "line", F.col("line_salts").alias("salts"))
    )
    return (
        salted_join(lines_df, frequent_df, ["host", "line"])
        .groupBy("row_key")
        .agg(
            F.collect_list("number").alias("numbers"),
            (F.sum("length") / F.max("total")).alias("share"),
        )
    )


def remove_frequent_lines(
    docs: DataFrame,
    host_col: str = "source",
    max_documents: int = MAX_DOCUMENTS,
    max_host_share: float = MAX_HOST_SHARE,
    max_removed_share: float = MAX_REMOVED_SHARE,
    max_short_length: int = MAX_SHORT_LENGTH,
) -> DataFrame:
    """Add ``clean_text``, ``n_removed_lines``, ``removed_share`` and ``depleted``.

    Lines are compared after lowercasing and normalizing numbers and whitespace. A line is removed
    if it occurs in more than ``max_documents`` documents with the same ``host_col`` value,
    regardless of host size. Lines of at most ``max_short_length`` characters can repeat by chance,
    so they must also occur in more than ``max_host_share`` of the host's documents. Documents with
    identical lines are counted once, so duplicates are not mistaken for boilerplate.

    ``depleted`` is true if more than ``max_removed_share`` of the characters are removed. Blank
    lines are always kept, so nothing is removed from an empty or null text. Null hosts form their
    own group. Long texts, duplicate rows and missing ids get no special handling, and empty input
    returns no rows. Existing columns with the same names as the outputs are overwritten.
    """
    digests_df = docs.select(
        row_key(host_col),
        F.xxhash64(host_col).alias("host"),
        _line_digests("text").alias("lines"),
    )
    deduplicated_df = materialize(
        digests_df.distinct().withColumn("content", F.xxhash64("lines.line"))
    )
    removals_df = materialize(
        _find_lines_to_remove(
            deduplicated_df, max_documents, max_host_share, max_short_length
        )
    )
    joined_df = lookup(with_row_key(docs, row_key(host_col)), removals_df, ["row_key"])

    removed_share = F.coalesce("share", F.lit(0.0))
    output_columns = {
        "clean_text": _drop_lines(or_empty("document.text"), F.col("numbers")),
        "n_removed_lines": F.coalesce(F.array_size("numbers"), F.lit(0)).cast("long"),
        "removed_share": removed_share,
        "depleted": removed_share > max_removed_share,
    }
    passthrough_columns = (
        name for name in docs.columns if name.lower() not in output_columns
    )
    return joined_df.select(
        *(F.col("document")[name].alias(name) for name in passthrough_columns),
        *(value.alias(name) for name, value in output_columns.items()),
    )
