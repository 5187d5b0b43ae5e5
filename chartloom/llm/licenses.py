"""License notice detection using conditional compression.

The text around license keywords (cues) is split into blocks. A block containing a notice compresses
much better when that notice's template is used as a raw zstandard dictionary, so templates are
ranked by bytes saved. The top candidate is verified with a word-level diff. If it is rejected, e.g.
for a negation or a version mismatch, the remaining candidates are tried in rank order.
"""

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from functools import cached_property
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from chartloom.llm.license_templates import TEMPLATES, USAGES, LicenseTemplate
from chartloom.llm.tasks import map_texts, share

MIN_SIMILARITY = 0.9

# Every template must contain a cue, and all of its text must be within _CUE_RADIUS of one.
_CUE_PATTERN = (
    r"(?i)licen[cs]|copyright|rights\W+reserved|permi(?:ssion|t)|redistribut|public\W+domain"
    r"|(?:released|distributed|published|available)\W+under|\bcc\W+by\b|creative\W+commons"
)
_CUE_RADIUS = 320
# Words of context on each side of a match, included when re-ranking to distinguish similar licenses.
_MARGIN = 4
_COMPRESSION_LEVEL = 5
# zstandard leaves a block uncompressed unless the gain is large enough, which would hide small savings.
_PADDING = bytes(1024)

# Canonical tokens and the patterns matching their single- or multi-word variants.
_COMPOUNDS = {
    "license_label": r"spdx-license-identifier|licen[cs]e(?= ?:)",
    "not": r"cannot|[a-z]{2,6}n['’]t",
    "noncommercial": r"non\W{0,3}commercial",
    "noderivatives": r"no\W{0,3}deriv(?:ative)?s?(?:\W{1,3}works)?",
    "sharealike": r"share\W{0,3}alike",
}
_WORD = re.compile(
    "".join(rf"(?P<{word}>{pattern})\b|" for word, pattern in _COMPOUNDS.items())
    + r"(?:v(?:ersion)?\W{0,4}(?=\d))?(?P<plain>[al]?gpl|[^\W\d_]+|\d+(?:\.\d+)*)"
    + r"(?:(?<=\d)-(?:only|or-later))?",
    re.IGNORECASE,
)
# The SPDX expression following a license label; each operator introduces another license.
_SPDX_EXPRESSION = re.compile(r" ?:[ (]*[\w.+-]+(?:[ )]+(?:AND|OR|WITH)[ (]+[\w.+-]+)*")
_SENTENCE_END = re.compile(r"(?<!\bv)[.!?]\s|\n\W*\n|\n\W*(?=[A-Z][a-z])")
# Map synonyms to a canonical form and stop words to the empty string.
_CANONICAL_SPELLINGS = {
    "license_label": "license licensed under",
    "license_operator": "licensed under",
    "licence": "license",
    **dict.fromkeys(
        ["licenced", "released", "distributed", "published", "available"], "licensed"
    ),
    **dict.fromkeys(["a", "an", "the", "of", "terms"], ""),
}
# Words that change which license a notice grants when added or removed.
_NEGATIONS = {"not", "never", "longer"}
_RESTRICTIONS = {"nc", "nd", "sa", "noncommercial", "noderivatives", "sharealike"}
_CRITICAL_WORDS = (
    _NEGATIONS | _RESTRICTIONS | {"no", "only", "commercial", "lesser", "affero"}
)
# Words that restrict a grant in the same sentence, mapped to the resulting usage category.
_USAGE_BY_RESTRICTION = {
    **dict.fromkeys(["nc", "noncommercial", "nonprofit"], "non_commercial"),
    **dict.fromkeys(["nd", "noderivatives"], "no_derivatives"),
    **dict.fromkeys(
        "only except unless provided prohibited forbidden commercial proprietary".split(),
        "conditional",
    ),
}
_NOTICES_SCHEMA = """array<struct<start: long, end: long, license: string, usage: string,
    reduction: double, similarity: double, missing: array<string>, added: array<string>>>"""


class _TemplateDiff(NamedTuple):
    """Word-level diff between a template and a block's words ``first`` through ``last``."""

    first: int
    last: int
    matched: int
    missing: list[str]
    added: list[str]

    @property
    def similarity(self) -> float:
        return (
            2 * self.matched / (2 * self.matched + len(self.missing) + len(self.added))
        )


_BestMatch = tuple[LicenseTemplate, float, _TemplateDiff]


class _Notice(NamedTuple):
    """A verified license notice. See ``scan_licenses`` for the fields."""

    start: int
    end: int
    license: str
    usage: str
    reduction: float
    similarity: float
    missing: list[str]
    added: list[str]


def _words(text: str, start: int, end: int) -> list[tuple[str, int, int]]:
    """Tokenize ``text[start:end]`` into normalized words with their character offsets."""
    words, expression_end = [], 0
    for match in _WORD.finditer(text, start, end):
        word = (match["plain"] or match.lastgroup).lower()
        if word == "license_label" and (
            expression := _SPDX_EXPRESSION.match(text, match.end())
        ):
            expression_end = expression.end()
        elif match[0] in ("AND", "OR") and match.end() < expression_end:
            word = "license_operator"
        canonical = _CANONICAL_SPELLINGS.get(word, word.removesuffix(".0"))
        words += [(part, *match.span()) for part in canonical.split()]
    return words


def _encode_words(words: Sequence[str]) -> bytes:
    """Hash each word to eight bytes, so short tokens like "NC" or a version get equal weight."""
    return b"".join(xxh64_digest(word.encode()) for word in words)


def _apply_sentence_context(text: str, notices: Sequence[_Notice]) -> Iterator[_Notice]:
    """Drop notices negated by their sentence and apply its restrictions to the rest."""
    starts = [notice.start for notice in notices]

    def get_context_words(start: int, end: int) -> list[str]:
        tokens = (
            (word, offset, bisect_right(starts, offset))
            for word, offset, _ in _words(text, start, end)
        )
        return [
            word
            for word, offset, n_started in tokens
            if not n_started or notices[n_started - 1].end <= offset
        ]

    for notice in notices:
        sentence_start, sentence_end = (
            max(0, notice.start - _CUE_RADIUS),
            notice.end + _CUE_RADIUS,
        )
        for boundary in _SENTENCE_END.finditer(text, sentence_start, notice.start + 2):
            sentence_start = boundary.end()
        sentence_end = next(
            (m.start() for m in _SENTENCE_END.finditer(text, notice.end, sentence_end)),
            sentence_end,
        )
        preceding, context = get_context_words(
            sentence_start, notice.start
        ), get_context_words(sentence_start, sentence_end)
        if notice.usage == "reserved" or _NEGATIONS.isdisjoint(preceding):
            restrictions = [
                _USAGE_BY_RESTRICTION[word]
                for word in context
                if word in _USAGE_BY_RESTRICTION
            ]
            # A trailing negation or an additional unrecognized license also needs manual review.
            if {"licensed", "under"} <= set(context) or _NEGATIONS.intersection(
                context
            ):
                restrictions.append("conditional")
            yield notice._replace(
                usage=max([notice.usage, *restrictions], key=USAGES.index)
            )


def _align_template(
    template: Sequence[str], block: Sequence[str], start: int, end: int
) -> _TemplateDiff:
    """Diff the template against its highest-scoring local alignment in ``block[start:end]``."""
    best_run, run, best_score, score = [], [], 0, 0
    matcher = SequenceMatcher(None, template, block[start:end], autojunk=False)
    for match in matcher.get_matching_blocks()[:-1]:
        score -= match.b - run[-1].b - run[-1].size if run else 0
        run, score = (
            ([*run, match], score + match.size) if score >= 0 else ([match], match.size)
        )
        if score >= best_score:
            best_run, best_score = run, score
    template_indices = {match.a + k for match in best_run for k in range(match.size)}
    block_indices = {
        start + match.b + k for match in best_run for k in range(match.size)
    }
    first, last = min(block_indices, default=0), max(block_indices, default=-1)
    # Extend the span to include a negation just before it or an extra restriction just after it.
    if first and block[first - 1] in _NEGATIONS:
        first -= 1
    if template[-1] in _RESTRICTIONS | {"by", "attribution"}:
        last += not _RESTRICTIONS.isdisjoint(block[last + 1 : last + 2])
    missing = [word for k, word in enumerate(template) if k not in template_indices]
    added = [block[k] for k in range(first, last + 1) if k not in block_indices]
    return _TemplateDiff(first, last, len(block_indices), missing, added)


class _LicenseScanner:
    def __init__(self, templates: Sequence[LicenseTemplate], min_similarity: float):
        self._templates = templates
        self._wordings = [
            [w for w, *_ in _words(t.text, 0, len(t.text))] for t in templates
        ]
        self._counts = [Counter(words) for words in self._wordings]
        self._overlap = 2 * max(map(len, self._wordings))
        self._min_similarity = min_similarity

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        """A baseline compressor with a dummy dictionary, followed by one per template."""
        contents = [_encode_words(["", " "]), *map(_encode_words, self._wordings)]
        dictionaries = (
            zstandard.ZstdCompressionDict(c, zstandard.DICT_TYPE_RAWCONTENT)
            for c in contents
        )
        return [
            zstandard.ZstdCompressor(_COMPRESSION_LEVEL, dict_data=dictionary)
            for dictionary in dictionaries
        ]

    def _savings(self, words: Sequence[str]) -> list[int]:
        data = _encode_words(words) + _PADDING
        baseline_size, *sizes = (
            len(compressor.compress(data)) for compressor in self._compressors
        )
        return [baseline_size - size for size in sizes]

    @cached_property
    def _own_savings(self) -> list[int]:
        return [
            max(1, self._savings(words)[k]) for k, words in enumerate(self._wordings)
        ]

    def _blocks(self, text: str) -> Iterator[list[tuple[str, int, int]]]:
        """Yield the words near cues in blocks that overlap enough for each notice to fit in one."""
        spans: list[list[int]] = []
        for cue in re.finditer(_CUE_PATTERN, text):
            if not spans or cue.start() - _CUE_RADIUS > spans[-1][1]:
                spans.append([max(0, cue.start() - _CUE_RADIUS), 0])
            spans[-1][1] = cue.end() + _CUE_RADIUS
        for start, end in spans:
            words = _words(text, start, end)
            for block_start in range(
                0, max(1, len(words) - self._overlap), self._overlap
            ):
                yield words[block_start : block_start + 2 * self._overlap]

    def _may_match(self, template_index: int, word_counts: Counter[str]) -> bool:
        """Check whether the bag-of-words upper bound on similarity reaches the threshold."""
        n_common = (self._counts[template_index] & word_counts).total()
        upper_bound = 2 * n_common / (n_common + len(self._wordings[template_index]))
        return n_common > 0 and upper_bound >= self._min_similarity

    def _confirmed(
        self, template_index: int, words: Sequence[str]
    ) -> _TemplateDiff | None:
        """Find a span that matches the template, searching on both sides of any near miss."""
        template = self._wordings[template_index]
        spans = [(0, len(words))]
        while spans:
            start, end = spans.pop()
            if not self._may_match(template_index, Counter(words[start:end])):
                continue
            diff = _align_template(template, words, start, end)
            number_missing, number_added = (
                any(w[0].isdigit() for w in ws) for ws in (diff.missing, diff.added)
            )
            version_mismatch = number_missing and (
                number_added or diff.missing[-1] == template[-1]
            )
            has_critical_change = version_mismatch or not _CRITICAL_WORDS.isdisjoint(
                diff.missing + diff.added
            )
            if diff.similarity >= self._min_similarity and not has_critical_change:
                return diff
            spans += [(diff.last + 1, end), (start, diff.first)]
        return None

    def _ranking(self, words: Sequence[str]) -> list[tuple[int, float]]:
        """Return (template index, reduction) pairs for the block, best candidate first."""
        savings = self._savings(words)
        reductions = [
            saved / self_saved for saved, self_saved in zip(savings, self._own_savings)
        ]
        # Bytes alone would favour partial matches of long templates, and ratios alone short templates.
        return sorted(
            enumerate(reductions), key=lambda entry: -savings[entry[0]] * abs(entry[1])
        )

    def _first_confirmed(self, words: Sequence[str]) -> _BestMatch | None:
        """Return the highest-ranked template that passes diff verification."""
        word_counts = Counter(words)
        for template_index, reduction in self._ranking(words):
            if self._may_match(template_index, word_counts) and (
                diff := self._confirmed(template_index, words)
            ):
                return self._templates[template_index], reduction, diff
        return None

    def _winner(self, words: Sequence[str]) -> _BestMatch | None:
        """Find the best match, re-ranking on its span since other notices distort the savings."""
        if not (initial_match := self._first_confirmed(words)):
            return None
        start = max(0, initial_match[2].first - _MARGIN)
        end = initial_match[2].last + 1 + _MARGIN
        template, reduction, diff = (
            self._first_confirmed(words[start:end]) or initial_match
        )
        offset = 0 if diff is initial_match[2] else start
        shifted_diff = diff._replace(first=diff.first + offset, last=diff.last + offset)
        return template, reduction, shifted_diff

    def notices(self, text: str) -> list[_Notice]:
        """Return the verified notices in text order, excluding any nested inside another."""
        candidates, blocks = [], list(self._blocks(text))
        while blocks:
            block = blocks.pop()
            if block and (best_match := self._winner([word for word, *_ in block])):
                (name, usage, _), reduction, diff = best_match
                span = block[diff.first][1], block[diff.last][2]
                diff_fields = diff.similarity, diff.missing, diff.added
                candidates.append(
                    _Notice(*span, name, usage, round(reduction, 3), *diff_fields)
                )
                remainders = block[: diff.first], block[diff.last + 1 :]
                blocks += [
                    part
                    for part in remainders
                    if re.search(_CUE_PATTERN, " ".join(w[0] for w in part))
                ]
        outermost = []
        for notice in sorted(
            candidates, key=lambda notice: (notice.start, -notice.end)
        ):
            if not outermost or notice.end > outermost[-1].end:
                outermost.append(notice)
        return list(_apply_sentence_context(text, outermost))


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Add ``notices``, their distinct ``licenses`` and the resulting ``usage``, without a shuffle.

    Each notice has its offsets, its ``reduction`` (bytes saved by the template, relative to the
    bytes it saves when compressing itself) and its ``missing`` and ``added`` words. A match must
    reach ``min_similarity`` and must not differ in version, negation or restriction. Compression
    ties are broken by template order. A notice is dropped if its sentence negates it, and its
    ``usage`` is tightened if the sentence adds a restriction.

    ``usage`` is the most restrictive category among the granted licenses, or "reserved" if the text
    only reserves rights. Texts with no notice, including empty or null ones, get a null ``usage``
    and empty arrays. Long texts, duplicate rows and missing ids get no special handling, and empty
    input returns no rows. Existing columns with the same names as the outputs are overwritten.
    """
    for template in templates:
        if template.usage not in USAGES or not re.search(_CUE_PATTERN, template.text):
            raise ValueError(
                f"the template for {template.license} lacks a usage or a legal word"
            )
    shared_scanner = share(
        docs.sparkSession, _LicenseScanner(templates, min_similarity)
    )

    def scan_batch(texts: pa.Array) -> list[list[tuple]]:
        cue_mask = pc.match_substring_regex(texts, _CUE_PATTERN).to_pylist()
        return [
            shared_scanner.value.notices(text.as_py()) if has_cue else []
            for text, has_cue in zip(texts, cue_mask)
        ]

    *granted_usages, reserved_usage = USAGES
    usages_by_priority = (
        F.when(F.array_contains("notices.usage", usage), usage)
        for usage in (*reversed(granted_usages), reserved_usage)
    )
    licenses = F.sort_array(F.array_distinct("notices.license"))
    scanned_df = docs.withColumn("notices", map_texts(scan_batch, _NOTICES_SCHEMA))
    return scanned_df.withColumns(
        {"licenses": licenses, "usage": F.coalesce(*usages_by_priority)}
    )
