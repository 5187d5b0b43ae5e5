"""Bayesian language identification for web pages.

    P(language | page)  ∝  P(language | host) · P(declared | language) · P(text | language)

The text model is naive Bayes over byte n-grams. The other two factors are estimated from its
predictions on all other pages (leave-one-out): the reliability of each declared language, and each
host's language distribution, smoothed hierarchically towards its domain, TLD and the whole crawl.

An extra class, "und", covers all languages the text model was not trained on. When it scores
highest, the declared language or the TLD is used as a fallback where possible.
"""

import re
from bisect import bisect
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from html import unescape

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.functions.arrays import bind
from chartloom.functions.text import or_empty
from chartloom.llm.tasks import to_utf8_bytes, map_texts, share, iter_text_slices
from chartloom.llm.terms import normalize_lowercase
from chartloom.operators.skew import salted_join, salts, with_salt
from chartloom.sources.scratch import materialize

MAX_LANGUAGES = 256
UNKNOWN = "und"

# Country-code TLDs mapped to the predominant language of their sites.
SUFFIX_LANGUAGES = {
    **dict.fromkeys(["uk", "us", "au", "nz", "ie"], "en"),
    **dict.fromkeys(["es", "mx", "ar", "cl", "pe"], "es"),
    **{
        "at": "de",
        "br": "pt",
        "cn": "zh",
        "jp": "ja",
        "kr": "ko",
        "se": "sv",
        "cz": "cs",
    },
    **{
        code: code
        for code in ("de", "fr", "it", "nl", "pl", "pt", "ru", "tr", "fi", "hu", "ro")
    },
}

_NGRAM_BYTES = 4
_HASH_BITS = 17
_NGRAM_BATCH_SIZE = 1 << 20
_BLANK = ord(" ")
_LETTERS_ONLY = bytes(b if b > 127 or chr(b).isalpha() else _BLANK for b in range(256))
# Smoothing weight of the background distribution in each language's n-gram distribution.
_FOREIGN_SHARE = 0.01
# Prior strength: the number of pages at which a hierarchy level has the same weight as its parent.
_PRIOR_PAGES = 10.0
# Prior probability that a TLD or declared language is correct, before observing any pages.
_HINT_RELIABILITY = 0.7

# Matches the end of a tag name, unless the tag is self-closing.
_TAG_NAME_END = r"(?=[\s>])(?![^<>]*+(?<=/)>)"
# As in a browser, an unclosed comment, script or style extends to the end of the page.
_HIDDEN_CONTENT = (
    rf"(?is)<!--.*?(?:-->|\z)|<(script|style){_TAG_NAME_END}.*?(?:</\1\s*>|\z)"
)
_BOILERPLATE_TAG = re.compile(rf"(?ai)<(/?)(nav|footer|aside){_TAG_NAME_END}")
_MARKUP = re.compile(r"<[^<>]*+>")
_HTML_ENTITY = re.compile(r"(?a)&#?\w{1,32};")
_LANG_DECLARATIONS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*?content-language)[^<>]*?\scontent\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
)
_HOST = r"^\s*(?:[a-z][a-z0-9+.-]*+:(?=//))?(?://)?(?:[^/?#@]*+@)?([^/?#:\s]*)"
_DOMAIN = r"(?<![^.])[^.]++\.(?:(?:com?|org|net|ac|edu|gov)\.[a-z]{2}|[^.]++)$"


def _hash_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and hash slots of n-grams with a letter, treating non-letters as spaces."""
    encoded = to_utf8_bytes(normalize_lowercase(texts))
    separator = b" " * _NGRAM_BYTES
    offsets = np.cumsum([0, *(len(text) + _NGRAM_BYTES for text in encoded)])
    data = separator.join([b"", *encoded, b""]).translate(_LETTERS_ONLY)
    for start in range(0, offsets[-1], _NGRAM_BATCH_SIZE):
        end = min(start + _NGRAM_BATCH_SIZE, offsets[-1])
        ngrams = np.ndarray(end - start, "<u4", data, start, strides=1).copy()
        rows = np.repeat(np.arange(len(encoded)), np.diff(offsets.clip(start, end)))
        has_letter = ngrams != int.from_bytes(separator)
        yield rows[has_letter], (ngrams[has_letter] * np.uint32(0x9E3779B1)) >> (
            32 - _HASH_BITS
        )


@dataclass(frozen=True)
class TextModel:
    """Log-probabilities of the n-gram hash slots, with one row per language and "und" last."""

    languages: Sequence[str]
    log_chances: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return a row of log-likelihoods per text, scaled down to correct for n-gram overlap."""
        sums = np.zeros((len(self.languages), len(texts)))
        for rows, slots in _hash_ngrams(texts):
            sums += [
                np.bincount(rows, log_probs.take(slots), len(texts))
                for log_probs in self.log_chances
            ]
        return sums.T / _NGRAM_BYTES


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(lambda: np.zeros(1 << _HASH_BITS, np.int64))
    for batch in batches:
        for language in pc.unique(batch["language"]).to_pylist():
            for texts in iter_text_slices(
                batch["text"].filter(pc.equal(batch["language"], language))
            ):
                for _, slots in _hash_ngrams(texts):
                    totals[language] += np.bincount(slots, minlength=1 << _HASH_BITS)
    for language, counts in totals.items():
        slots = np.flatnonzero(counts)
        columns = np.full(len(slots), language), slots, counts[slots]
        yield pa.record_batch(list(columns), ["language", "slot", "grams"])


def fit_text_model(docs: DataFrame, max_languages: int = MAX_LANGUAGES) -> TextModel:
    """Fit the text model from n-gram counts per ``lang``, skipping unlabeled documents.

    "und" is modeled as an equal mixture of the trained languages' mean and a uniform distribution.
    The model uses 0.5 MB per language; more than ``max_languages`` raises ``ValueError``.
    """
    labeled_df = docs.select(F.lower("lang").alias("lang"), "text")
    labeled_df = labeled_df.filter(~F.col("lang").isin("", UNKNOWN))
    languages_df = labeled_df.select("lang").distinct().limit(max_languages + 1)
    languages = sorted(row.lang for row in languages_df.collect())
    if len(languages) > max_languages:
        raise ValueError(f"the documents have more than {max_languages} languages")
    language_index = (
        F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
    )
    partial_counts_df = labeled_df.select(
        language_index.alias("language"), "text"
    ).mapInArrow(_count_ngrams, "language long, slot long, grams long")
    totals_df = partial_counts_df.groupBy("language", "slot").agg(
        F.sum("grams").alias("grams")
    )
    downcast_df = totals_df.selectExpr(
        "smallint(language)", "int(slot)", "float(grams)"
    )
    language_indices, slots, counts = downcast_df.toArrow().columns
    probs = np.zeros((len(languages), 1 << _HASH_BITS), np.float32)
    probs[language_indices, slots] = counts
    probs /= np.maximum(probs.sum(axis=1, keepdims=True), 1)
    background = probs.sum(axis=0) / max(1, len(languages)) + 2.0**-_HASH_BITS
    smoothed = (1 - _FOREIGN_SHARE) * probs + _FOREIGN_SHARE * background
    return TextModel(
        [*languages, UNKNOWN], np.log([*smoothed, background / background.sum()])
    )


def _normalize_weights(weights: Column) -> Column:
    """Normalize an array of weights to sum to 1."""

    def normalize(values: Column) -> Column:
        total = F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)
        return bind(
            total,
            lambda denominator: F.transform(values, lambda value: value / denominator),
        )

    return bind(weights, normalize)


def _sum_language_votes(languages: Sequence[str]) -> Column:
    """Aggregate the expected page count per language, based on the text model alone."""
    sums = (F.sum(F.col("vote")[k]) for k in range(len(languages)))
    return F.array(*(F.coalesce(total, F.lit(0.0)) for total in sums)).cast(
        "array<double>"
    )


def _with_leave_one_out_votes(
    df: DataFrame, features_df: DataFrame, key: str, vote_sums: Column
) -> DataFrame:
    """Add ``others``: the summed votes of all pages with the same ``key``, minus the row's own."""
    group_votes_df = features_df.groupBy(key).agg(vote_sums.alias("others"), salts())
    other_votes = F.zip_with(
        "others", "vote", lambda total, own: F.greatest(total - own, F.lit(0.0))
    )
    return salted_join(df.drop("others"), group_votes_df, [key]).withColumn(
        "others", other_votes
    )


def _smooth_toward_parent(parent: Column) -> Column:
    """Return the language distribution of ``others``, smoothed with ``parent`` as the prior."""
    return _normalize_weights(
        F.zip_with("others", parent, lambda count, prior: count + _PRIOR_PAGES * prior)
    )


def _extract_main_text(html: str) -> str:
    """Extract the text outside nav, footer and aside elements at any depth; keep unclosed ones."""
    parts = []
    open_tags = defaultdict(list)
    position = 0
    for tag in _BOILERPLATE_TAG.finditer(html):
        parts.append(html[position : tag.start()])
        position = tag.start()
        is_closing = tag[1]
        name = tag[2].lower()
        if not is_closing:
            open_tags[name].append(len(parts))
        elif open_tags[name]:
            del parts[open_tags[name].pop() :]
            # Closing an element implicitly closes any unclosed elements inside it.
            for starts in open_tags.values():
                del starts[bisect(starts, len(parts)) :]
    text = _MARKUP.sub(" ", "".join([*parts, html[position:]]))
    return _HTML_ENTITY.sub(lambda entity: unescape(entity[0]), text)


def _extract_page_features(pages: DataFrame, model: TextModel) -> DataFrame:
    """Extract the per-page features needed for classification and drop the HTML."""
    shared_model = share(pages.sparkSession, model)

    def predict_from_text(markup: pa.Array) -> list[tuple]:
        texts = pa.array(map(_extract_main_text, markup.to_pylist()), markup.type)
        scores = shared_model.value.log_likelihoods(texts)
        likelihoods = np.exp(scores - scores.max(axis=1, keepdims=True))
        return list(
            zip(
                likelihoods / likelihoods.sum(axis=1, keepdims=True),
                scores.any(axis=1).tolist(),
            )
        )

    html = or_empty("html")
    visible_html = F.regexp_replace(html, _HIDDEN_CONTENT, " ")
    prediction = map_texts(
        predict_from_text, "chances array<double>, has_text boolean", visible_html
    )
    declared_langs = (
        F.nullif(F.regexp_extract(html, pattern, 1), F.lit(""))
        for pattern in _LANG_DECLARATIONS
    )
    host = F.btrim(F.regexp_extract(F.lower(or_empty("url")), _HOST, 1), F.lit("."))
    features_df = materialize(
        pages.select(
            "page_id",
            host.alias("host"),
            F.lower(F.coalesce(*declared_langs, F.lit(""))).alias("declared"),
            prediction["chances"].alias("by_text"),
            prediction["has_text"].alias("has_text"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    domain = F.nullif(F.regexp_extract("host", _DOMAIN, 0), F.lit(""))
    return with_salt(features_df, "row").withColumns(
        {
            "domain": F.coalesce(domain, "host"),
            "suffix": F.substring_index("host", ".", -1),
            "vote": F.transform(
                "by_text", lambda prob: prob * F.col("has_text").cast("int")
            ),
        }
    )


def identify_languages(pages: DataFrame, model: TextModel) -> DataFrame:
    """Identify the language of each page from ``page_id``, ``url`` and ``html`` columns.

    Returns ``page_id``, ``lang``, its posterior probability as ``confidence``, ``host``, and the
    prediction from each signal alone: ``text_lang``, ``declared_lang`` and ``host_lang``. The HTML
    is read once and never shuffled; navigation, footers and scripts are excluded from the text.

    A page with no text (e.g. null HTML) is classified by its declared language and URL. Pages with
    no URL are grouped under the empty host. Duplicate rows are each counted and each get a result.
    Ties are broken alphabetically, with "und" last. Long pages are not truncated, other columns
    are ignored, and empty input returns no rows.
    """
    features_df = _extract_page_features(pages, model)
    vote_sums = _sum_language_votes(model.languages)
    languages = F.lit(list(model.languages))
    totals = np.array(features_df.agg(vote_sums).first()[0]) + 1
    global_prior = F.lit((totals / totals.sum()).tolist())

    def keep_if_untrained(language: Column) -> Column:
        return F.when(~language.isin("", *model.languages), language)

    def build_hint_prior(language: Column) -> Column:
        hint = F.when(keep_if_untrained(language).isNull(), language).otherwise(UNKNOWN)

        def compute_weight(candidate: Column, base_rate: Column) -> Column:
            return (1 - _HINT_RELIABILITY) * base_rate + F.when(
                candidate == hint, _HINT_RELIABILITY
            ).otherwise(0.0)

        return _normalize_weights(F.zip_with(languages, global_prior, compute_weight))

    def argmax_language(probs_col: str) -> Column:
        return languages[F.array_position(probs_col, F.array_max(probs_col)) - 1]

    suffix_map = F.create_map(
        *(F.lit(part) for pair in SUFFIX_LANGUAGES.items() for part in pair)
    )
    suffix_lang = F.try_element_at(suffix_map, "suffix")
    df = features_df.withColumn("prior", build_hint_prior(suffix_lang))
    for level in ("suffix", "domain", "host"):
        df = _with_leave_one_out_votes(df, features_df, level, vote_sums)
        df = df.withColumn("prior", _smooth_toward_parent(F.col("prior")))

    # P(declared | language) is proportional to P(language | declared) / P(language).
    df = _with_leave_one_out_votes(df, features_df, "declared", vote_sums)
    declared_likelihood = F.zip_with(
        _smooth_toward_parent(build_hint_prior(F.col("declared"))),
        global_prior,
        lambda a, b: a / b,
    )
    likelihood = F.zip_with(declared_likelihood, "by_text", lambda a, b: a * b)
    posterior = _normalize_weights(F.zip_with("prior", likelihood, lambda a, b: a * b))
    predicted_lang = F.nullif(argmax_language("posterior"), F.lit(UNKNOWN))
    fallback_langs = (
        keep_if_untrained(language) for language in (F.col("declared"), suffix_lang)
    )
    return df.withColumn("posterior", posterior).select(
        "page_id",
        F.coalesce(predicted_lang, *fallback_langs, F.lit(UNKNOWN)).alias("lang"),
        F.round(F.array_max("posterior"), 9).alias("confidence"),
        "host",
        F.when(F.col("has_text"), argmax_language("by_text")).alias("text_lang"),
        F.nullif("declared", F.lit("")).alias("declared_lang"),
        argmax_language("prior").alias("host_lang"),
    )
