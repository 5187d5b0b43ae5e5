"""DuckDB reference queries for the jobs that can be expressed in plain SQL.

Each public constant reimplements the corresponding job against views named after the input tables.
The tests compare the results of the two implementations.
"""

_WHITESPACE_PATTERN = r"[\t-\r\x85\pZ]"


def _strip(text: str) -> str:
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


_CURRENT_DOCUMENTS_SQL = """
SELECT * FROM encounter_documents
QUALIFY row_number() OVER (PARTITION BY document_id ORDER BY filed_at DESC) = 1
"""
_VALID_EMBEDDING_PREDICATE = """
len(embedding) = 64
AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
AND len(list_filter(embedding, lambda x: x <> 0)) > 0
"""

FLATTEN_CONTENT_SQL = f"""
SELECT * EXCLUDE (content), coalesce(array_to_string(content, ' '), '') AS text FROM ({_CURRENT_DOCUMENTS_SQL})
"""

SELECT_TEXT_COLUMNS_SQL = (
    "SELECT filename_encounter_id, history, findings FROM discharge_summaries"
)

NONBLANK_CELLS_SQL = f"""
SELECT DISTINCT filename_encounter_id AS encounter_id, row_id,
       CASE column_name WHEN 'history' THEN 1 ELSE 2 END AS column_no, column_name,
       {_strip("cell")} AS text
FROM discharge_summaries UNPIVOT (cell FOR column_name IN (history, findings))
WHERE encounter_id IS NOT NULL AND text <> ''
"""

COMBINE_ENCOUNTER_TEXT_SQL = f"""
SELECT encounter_id, string_agg(text, ' ' ORDER BY row_id, column_no) AS text
FROM ({NONBLANK_CELLS_SQL}) GROUP BY encounter_id
"""

INDEX_RECORDS_SQL = (
    f"SELECT 'doc_' || encounter_id AS id, * FROM ({COMBINE_ENCOUNTER_TEXT_SQL})"
)

DISTINCT_ENCOUNTERS_SQL = """
SELECT DISTINCT filename_encounter_id AS encounter_id FROM discharge_summaries
"""

LIST_ENCOUNTERS_SQL = f"""
SELECT (row_number() OVER (ORDER BY encounter_id NULLS LAST))::INT AS position, encounter_id,
       count(*) OVER () AS total, greatest(count(*) OVER () - 10, 0) AS remaining
FROM ({DISTINCT_ENCOUNTERS_SQL}) QUALIFY position <= 10
"""

_REQUESTS_SQL = f"""
SELECT DISTINCT request_id,
       coalesce({_strip("encounter_id")}, '') AS encounter_id,
       coalesce({_strip("question")}, '') AS question
FROM question_requests
"""
_KNOWN_ENCOUNTER_PREDICATE = "coalesce(encounter_id IN (SELECT filename_encounter_id FROM discharge_summaries), false)"

CLEAN_REQUESTS_SQL = f"""
SELECT *, CASE WHEN encounter_id = '' THEN 'blank_id'
               WHEN question = '' THEN 'blank_question' ELSE 'valid' END AS status
FROM ({_REQUESTS_SQL})
"""

VALIDATE_ENCOUNTER_IDS_SQL = f"""
SELECT request_id, encounter_id, {_KNOWN_ENCOUNTER_PREDICATE} AS known FROM ({_REQUESTS_SQL})
"""

VALIDATE_REQUESTS_SQL = f"""
SELECT *, CASE WHEN encounter_id = '' THEN 'blank_id' WHEN NOT {_KNOWN_ENCOUNTER_PREDICATE} THEN 'unknown_id'
               WHEN question = '' THEN 'blank_question' ELSE 'valid' END AS status
FROM ({_REQUESTS_SQL})
"""

FILTER_ENCOUNTERS_SQL = f"""
SELECT * FROM encounter_documents
WHERE encounter_id <> '' AND encounter_id IN (SELECT encounter_id FROM ({_REQUESTS_SQL}))
"""

ENCOUNTER_BACKLOG_SQL = f"""
WITH written AS (
    SELECT filename_encounter_id AS encounter_id, count(DISTINCT row_id) AS summary_rows,
           max(updated_at) FILTER (row_id IN (SELECT row_id FROM ({NONBLANK_CELLS_SQL})))
               AS last_summary_at
    FROM discharge_summaries GROUP BY 1
), filed AS (
    SELECT encounter_id, count(*) AS documents,
           count(*) FILTER (last_summary_at IS NULL OR filed_at > last_summary_at) AS since
    FROM ({_CURRENT_DOCUMENTS_SQL}) LEFT JOIN written USING (encounter_id) GROUP BY 1
), asked AS (SELECT encounter_id, count(*) AS requests FROM ({_REQUESTS_SQL})
             WHERE encounter_id <> '' GROUP BY 1)
SELECT encounter_id, coalesce(filed.documents, 0) AS documents,
       coalesce(written.summary_rows, 0) AS summary_rows, last_summary_at,
       coalesce(since, 0) AS documents_since, coalesce(asked.requests, 0) AS requests,
       CASE WHEN filed.documents IS NULL THEN 'no_documents'
            WHEN written.summary_rows IS NULL THEN 'no_summary'
            WHEN last_summary_at IS NULL THEN 'blank_summary'
            WHEN since > 0 THEN 'stale' ELSE 'current' END AS state
FROM filed FULL JOIN written USING (encounter_id) LEFT JOIN asked USING (encounter_id)
WHERE encounter_id IS NOT NULL
"""

_RANKED_PASSAGES_SQL = f"""
WITH stored AS (
    SELECT * FROM passage_vectors
    WHERE encounter_id IS NOT NULL AND passage IS NOT NULL AND {_VALID_EMBEDDING_PREDICATE}
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY added_at) = 1
), asked AS (
    SELECT DISTINCT request_id, {_strip("encounter_id")} AS encounter_id, embedding
    FROM question_requests WHERE {_VALID_EMBEDDING_PREDICATE}
), scored AS (
    SELECT request_id, encounter_id, record_id, passage,
           list_cosine_distance(asked.embedding::DOUBLE[], stored.embedding::DOUBLE[]) AS distance
    FROM asked JOIN stored USING (encounter_id)
)
SELECT request_id, (row_number() OVER nearest)::INT AS rank, * EXCLUDE (request_id) FROM scored
WINDOW nearest AS (PARTITION BY request_id ORDER BY round(distance, 6), record_id)
"""

SEARCH_BY_ENCOUNTER_SQL = f"{_RANKED_PASSAGES_SQL} QUALIFY rank <= 3"

ASSEMBLE_CONTEXT_SQL = f"""
SELECT request_id, encounter_id, question, count(*)::INT AS hits,
       string_agg(passage, chr(10) ORDER BY rank) AS context
FROM ({SEARCH_BY_ENCOUNTER_SQL}) JOIN ({_REQUESTS_SQL}) USING (request_id, encounter_id) GROUP BY ALL
"""

LINK_PATIENT_NUMBERS_SQL = f"""
WITH RECURSIVE seen AS (
    SELECT DISTINCT mrn, nullif(encounter_id, '') AS stay FROM ({_CURRENT_DOCUMENTS_SQL}) WHERE mrn <> ''
), linked(mrn, other) AS (
    SELECT mrn, mrn FROM seen
    UNION
    SELECT linked.mrn, b.mrn FROM linked JOIN seen a ON a.mrn = other JOIN seen b ON b.stay = a.stay
)
SELECT linked.mrn, min(other) AS group_mrn, count(DISTINCT other) AS group_size,
       count(DISTINCT stay) AS group_encounters
FROM linked JOIN seen ON seen.mrn = other GROUP BY 1
"""

CODE_HIERARCHY_ROLLUP_SQL = """
WITH RECURSIVE walk(code, ancestor, path) AS (
    SELECT code, code, [code] FROM code_list
    UNION ALL
    SELECT walk.code, parent.code, list_append(path, parent.code)
    FROM walk JOIN code_list child ON child.code = ancestor
    JOIN code_list parent ON parent.code = child.parent_code
    WHERE NOT list_contains(path, parent.code)
), final AS (
    SELECT * FROM coder_assignments WHERE code IN (SELECT code FROM code_list)
    QUALIFY category <> 'principal' OR row_number() OVER (
        PARTITION BY encounter_id, category ORDER BY coded_at DESC, assignment_id DESC) = 1
), places AS (
    SELECT code, (max(len(path)) - 1)::INT AS depth, arg_max(ancestor, len(path)) AS top_code
    FROM walk GROUP BY code
), below AS (
    SELECT ancestor, code AS given, encounter_id, category FROM final JOIN walk USING (code)
)
SELECT code, code_system, depth, top_code,
       count(DISTINCT encounter_id) FILTER (given = code) AS direct_encounters,
       count(DISTINCT encounter_id) AS encounters,
       count(DISTINCT encounter_id) FILTER (category = 'principal') AS principal_encounters
FROM code_list JOIN places USING (code) LEFT JOIN below ON ancestor = code GROUP BY ALL
"""

# The free-text jobs share the CTEs below. RE2 has no lookahead, so timestamps are matched against
# a lowercase copy of the text in which AM and PM are masked when followed by a letter.
_N = "[0-9]{1,2}"
_YEAR = "[0-9]{4}"
_COLON = f"{_WHITESPACE_PATTERN}*:{_WHITESPACE_PATTERN}*"
_TIME_PATTERN = f"{_N}:{_N}(?::{_N})?(?:{_WHITESPACE_PATTERN}*[ap]m)?"
_FULL_TIMESTAMP_PATTERN = (
    rf"{_YEAR}/{_N}/{_N}(?:{_WHITESPACE_PATTERN}+{_N}:{_N}:{_N}(?:\.[0-9]+)?)?"
)
_TIMESTAMP_PATTERN = "|".join(
    [
        f"(?:date of (?:admission|discharge){_COLON})?{_FULL_TIMESTAMP_PATTERN}",
        f"(?:date of visit[^:]*{_COLON})?{_N}/{_N}/{_YEAR}(?:{_WHITESPACE_PATTERN}+{_TIME_PATTERN})?",
        f"date{_COLON}{_YEAR}-{_N}-{_N}(?:{_WHITESPACE_PATTERN}+time{_COLON}{_TIME_PATTERN})?",
        f"(?:time of admission{_COLON})?{_N}:{_N}{_WHITESPACE_PATTERN}*[ap]m",
        f"time{_COLON}{_TIME_PATTERN}",
        f"order date{_WHITESPACE_PATTERN}+{_N}-{_N}-{_YEAR}-{_N}:{_N}",
        f"(?:collection|receiving|validation){_COLON}{_N}/{_N}/{_YEAR}{_WHITESPACE_PATTERN}+{_TIME_PATTERN}",
        f"{_N}-{_N}-{_YEAR}",
    ]
)
_WORD_PATTERN = r"[\pL\pN]+"


def _lower(word: str) -> str:
    """Return SQL that lowercases a word, handling Unicode final sigma and dotted capital I."""
    return rf"lower(regexp_replace(replace({word}, 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))"


def _words(text: str) -> str:
    return (
        f"[{_lower('word')} FOR word IN regexp_extract_all({text}, '{_WORD_PATTERN}')]"
    )


def _parse_date(numbers: str) -> str:
    """Return SQL that parses a date from struct fields ``a``, ``b`` and ``c``, in source order."""
    a, b, c = (f"nullif(try_cast({numbers}.{name} AS INT), 0)" for name in "abc")
    year_last_expr = (
        f"coalesce(try(make_date({c}, {b}, {a})), try(make_date({c}, {a}, {b})))"
    )
    return (
        f"if(length({numbers}.a) = 4, try(make_date({a}, {b}, {c})), {year_last_expr})"
    )


def _build_chronology_ctes(date_predicate: str) -> str:
    """Build the chronology CTEs: ``texts``, ``mentions``, ``timed`` and ``records``.

    Mentions that include a date must satisfy ``date_predicate`` to appear in ``timed``.
    """
    return rf"""
texts AS MATERIALIZED (
    SELECT *, regexp_replace(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '([ap])m(\pL)', '\1_\2', 'g') AS shadow
    FROM ({FLATTEN_CONTENT_SQL})
), stamps AS (
    SELECT document_id, generate_subscripts(found, 1) AS mention_no, unnest(found) AS raw,
           unnest(gaps[:-2]) AS ahead, unnest(gaps[2:]) AS behind
    FROM (SELECT document_id, regexp_extract_all(shadow, '{_TIMESTAMP_PATTERN}') AS found,
                 regexp_split_to_array(shadow, '{_TIMESTAMP_PATTERN}') AS gaps FROM texts)
), parsed AS (
    SELECT * EXCLUDE (ahead), (sum(length(ahead || raw))
               OVER (PARTITION BY document_id ORDER BY mention_no))::INT AS end_offset,
           regexp_replace(raw, '^date of visit[^:]*', '') AS stated,
           regexp_extract(stated, '(\d+)[-/](\d+)[-/](\d+)', ['a', 'b', 'c']) AS numbers,
           regexp_extract(stated, '(\d+):(\d+):?(\d*)[^ap]*([ap]?)', ['h', 'm', 's', 'half']) AS c
    FROM stamps
), mentions AS MATERIALIZED (
    SELECT *, end_offset - length(raw) AS start_offset,
           try_cast(c.h AS INT) AS h, try_cast(c.m AS INT) AS m, ('0' || c.s)::INT AS s,
           CASE WHEN h IS NULL THEN 0 WHEN h < 24 AND m < 60 AND s < 60 THEN s + 60 * m + 3600 *
               CASE c.half WHEN '' THEN h WHEN 'a' THEN if(h <= 12, h % 12, NULL)
                           ELSE if(h >= 1, h % 12 + 12, NULL) END END AS seconds,
           {_parse_date("numbers")} AS stated_date
    FROM parsed
), timed AS MATERIALIZED (
    SELECT *, coalesce(last(stated_date IGNORE NULLS) OVER in_text,
                       arg_min(stated_date, mention_no) OVER (PARTITION BY document_id))
              + to_seconds(seconds) AS timestamp
    FROM mentions JOIN (SELECT document_id, filed_at FROM texts) USING (document_id)
    WHERE seconds IS NOT NULL AND (numbers.a = '' OR {date_predicate})
      AND NOT (h IS NULL AND regexp_matches(raw, '^\d')
               AND regexp_matches(behind, '^{_WHITESPACE_PATTERN}*age(\PL|$)'))
    WINDOW in_text AS (PARTITION BY document_id ORDER BY mention_no)
    QUALIFY timestamp IS NOT NULL
), cuts AS (
    SELECT document_id, timestamp, (row_number() OVER in_text)::INT AS segment_no,
           if(segment_no = 1, 0, start_offset) AS cut, lead(start_offset) OVER in_text AS next_cut
    FROM texts LEFT JOIN timed USING (document_id)
    WINDOW in_text AS (PARTITION BY document_id ORDER BY mention_no)
), records AS MATERIALIZED (
    SELECT *, row_number() OVER (
        PARTITION BY encounter_id ORDER BY timestamp, document_id, segment_no) AS position
    FROM (SELECT document_id, segment_no, mrn, encounter_id, timestamp,
                 text[cut + 1:coalesce(next_cut, -1)] AS content
          FROM cuts JOIN texts USING (document_id))
)"""


_CHRONOLOGY_CTES = _build_chronology_ctes("year(stated_date) = 2024")

_TIMELINE_CTES = rf"""{_CHRONOLOGY_CTES}, sentences AS (
    SELECT * EXCLUDE (content, pieces), generate_subscripts(pieces, 1) AS piece_no,
           unnest(pieces) AS piece
    FROM (SELECT *, regexp_extract_all(content, '(?s).*?(?:[.!?]{_WHITESPACE_PATTERN}|[\r\n]|$)') AS pieces
          FROM records WHERE encounter_id IS NOT NULL)
), copies AS (
    SELECT *, timestamp::DATE AS day, {_strip("piece")} AS fact, sum(length(piece))
              OVER (PARTITION BY document_id ORDER BY segment_no, piece_no) AS piece_end
    FROM sentences
    QUALIFY fact <> '' AND row_number() OVER (
        PARTITION BY encounter_id, day, fact ORDER BY position, piece_no) = 1
), facts AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY encounter_id ORDER BY position, piece_no) AS fact_no
    FROM copies
)"""


def _words_with_offsets(texts_sql: str) -> str:
    """Return SQL that explodes a query's ``text`` into words.

    Each row includes the source ``text_id``, the ``word_no`` and the word's offsets.
    """
    return rf"""
    SELECT text_id, word_no::INT AS word_no, regexp_extract(piece, '{_WORD_PATTERN}') AS written,
           {_lower("written")} AS word,
           (sum(length(piece)) OVER (PARTITION BY text_id ORDER BY word_no))::INT AS end_offset,
           (end_offset - length(written))::INT AS start_offset
    FROM (SELECT text_id, generate_subscripts(pieces, 1) AS word_no, unnest(pieces) AS piece
          FROM (SELECT text_id, regexp_extract_all(text, '[^\pL\pN]*{_WORD_PATTERN}') AS pieces
                FROM ({texts_sql})))"""


def _spans(texts_sql: str) -> str:
    """Build CTEs for the normalized ``terms`` and candidate ``spans`` in a query's ``text``."""
    return f"""
terms AS MATERIALIZED (
    SELECT DISTINCT array_to_string({_words("term")}, ' ') AS term, kind FROM clinical_terms
), spans AS MATERIALIZED (
    SELECT text_id, word_no, size, start_offset, ends[size] AS end_offset,
           array_to_string(run[:size], ' ') AS span
    FROM (SELECT *, list(word) OVER ahead AS run, list(end_offset) OVER ahead AS ends
          FROM ({_words_with_offsets(f"SELECT DISTINCT md5(text) AS text_id, text FROM ({texts_sql})")}),
               (SELECT max(len(string_split(term, ' '))) AS reach FROM terms)
          WINDOW ahead AS (PARTITION BY text_id ORDER BY word_no
                           ROWS BETWEEN CURRENT ROW AND reach FOLLOWING)),
         unnest(generate_series(1, len(run))) AS sizes(size)
)"""


# Greedily select non-overlapping spans from ``fitting``, left to right. At each position, prefer
# the longest span, then the fewest edits.
_MATCHES_CTE = """
matches AS (
    (SELECT * FROM fitting QUALIFY row_number() OVER (
         PARTITION BY text_id ORDER BY word_no, size DESC, edits, term) = 1)
    UNION ALL
    (SELECT f.* FROM matches m JOIN fitting f
         ON f.text_id = m.text_id AND f.word_no >= m.word_no + m.size
     QUALIFY row_number() OVER (
         PARTITION BY f.text_id ORDER BY f.word_no, f.size DESC, f.edits, f.term) = 1)
)"""
_EXACT_MATCHES_SQL = "SELECT *, span AS term, 0 AS edits FROM spans WHERE span IN (SELECT term FROM terms)"

BUILD_CHRONOLOGY_SQL = f"WITH {_CHRONOLOGY_CTES} FROM records"

DAILY_TIMELINE_SQL = f"""
WITH {_TIMELINE_CTES}
SELECT encounter_id, fact_no, day, fact, timestamp, document_id, segment_no FROM facts
"""

_ASSERTIONS_SQL = f"""
WITH RECURSIVE {_MATCHES_CTE}, cued AS (
    SELECT text_id, meaning, min(word_no + size) AS applies
    FROM spans JOIN cue_phrases ON span = array_to_string({_words("cue")}, ' ')
    WHERE meaning IN ('negated', 'uncertain', 'historical') GROUP BY ALL
)
SELECT encounter_id, fact_no, word_no, kind, term, coalesce((
           SELECT arg_min(meaning, list_position(['negated', 'uncertain', 'historical'], meaning))
           FROM cued WHERE cued.text_id = matches.text_id AND applies <= word_no
       ), 'affirmed') AS assertion,
       day, edits, start_offset, end_offset, fact[start_offset + 1:end_offset] AS written
FROM matches JOIN terms USING (term) JOIN facts ON md5(fact) = text_id
"""

TERM_MENTIONS_SQL = f"""
WITH {_TIMELINE_CTES}, {_spans("SELECT fact AS text FROM facts")}, fitting AS MATERIALIZED ({_EXACT_MATCHES_SQL})
SELECT encounter_id, fact_no, word_no, kind, term, assertion, day FROM ({_ASSERTIONS_SQL})
"""


def _build_findings_sql(mentions: str) -> str:
    """Return SQL that aggregates a query's term mentions into encounter findings."""
    return f"""
SELECT encounter_id, kind, term, CASE WHEN kind = 'procedure' THEN kind
           WHEN assertion = 'historical' THEN 'supplemental'
           WHEN row_number() OVER (PARTITION BY encounter_id, kind
                                   ORDER BY assertion, mentions DESC, place) = 1 THEN 'principal'
           ELSE 'additional' END AS category, mentions, timestamp AS first_seen, fact AS evidence
FROM (SELECT encounter_id, kind, term, assertion, count(*) AS mentions, min(fact_no) AS fact_no,
             min((fact_no, word_no)) AS place
      FROM ({mentions})
      WHERE assertion = 'affirmed' AND kind = 'procedure'
         OR assertion IN ('affirmed', 'historical') AND kind = 'diagnosis'
      GROUP BY 1, 2, 3, 4
      QUALIFY row_number() OVER (PARTITION BY encounter_id, kind, term ORDER BY assertion) = 1)
JOIN facts USING (encounter_id, fact_no)"""


ENCOUNTER_FINDINGS_SQL = f"""
WITH {_TIMELINE_CTES}, {_spans("SELECT fact AS text FROM facts")}, fitting AS MATERIALIZED ({_EXACT_MATCHES_SQL})
SELECT encounter_id, category, term, mentions, first_seen, evidence FROM ({_build_findings_sql(_ASSERTIONS_SQL)})
"""

_MISSPELLINGS_CTES = rf"""{_TIMELINE_CTES}, {_spans("SELECT fact AS text FROM facts")}, alike AS (
    -- One edit leaves the first or the last four code points of a long term as they are.
    SELECT span, term FROM (SELECT DISTINCT span FROM spans) JOIN terms ON span[:4] = term[:4]
    UNION
    SELECT span, term FROM (SELECT DISTINCT span FROM spans) JOIN terms ON span[-4:] = term[-4:]
), slips AS (
    SELECT span, term, greatest(length(span), length(term)) AS longer FROM alike
    WHERE span <> term AND length(term) >= 8 AND abs(length(span) - length(term)) <= 1
      AND regexp_replace(span, '\D', '', 'g') = regexp_replace(term, '\D', '', 'g')
      AND list_bool_or([left(span, n) = left(term, n)
          AND right(span, longer - n - 1) = right(term, longer - n - 1) FOR n IN range(longer)])
)"""

MISSPELT_TERM_MENTIONS_SQL = f"""
WITH {_MISSPELLINGS_CTES}, strictly AS (
    WITH fitting AS MATERIALIZED ({_EXACT_MATCHES_SQL})
    SELECT DISTINCT encounter_id, kind, term, assertion, false AS is_new FROM ({_ASSERTIONS_SQL})
), tolerantly AS (
    WITH fitting AS MATERIALIZED (
        {_EXACT_MATCHES_SQL} UNION ALL SELECT spans.*, term, 1 FROM spans JOIN slips USING (span))
    SELECT * EXCLUDE (day) FROM ({_ASSERTIONS_SQL}) WHERE edits > 0
)
SELECT * REPLACE (coalesce(is_new, true) AS is_new)
FROM tolerantly LEFT JOIN strictly USING (encounter_id, kind, term, assertion)
"""

_CORRECTIONS_CTES = f"""{_MISSPELLINGS_CTES}, uses AS MATERIALIZED (
    SELECT span, count(*) AS uses FROM spans JOIN facts ON md5(fact) = text_id
    WHERE span IN (SELECT unnest([span, term]) FROM slips) GROUP BY span
), meanings AS MATERIALIZED (
    SELECT slips.span, term, coalesce(theirs.uses, 0) AS term_uses
    FROM slips JOIN uses own USING (span) LEFT JOIN uses theirs ON theirs.span = term
    WHERE slips.span NOT IN (SELECT term FROM terms) AND (own.uses < 3 OR own.uses <= term_uses)
)"""


def _build_findings_comparison_sql(known: str) -> str:
    """Build the final CTEs and query that compare fuzzy-match and exact-match findings.

    Fuzzy matching covers the terms from the ``known`` query plus corrected misspellings.
    """
    return f"""with_slips AS (
    {known} UNION SELECT span, 'slip' FROM meanings
), written AS MATERIALIZED (
    WITH terms AS (FROM with_slips), fitting AS MATERIALIZED ({_EXACT_MATCHES_SQL}) FROM ({_ASSERTIONS_SQL})
), said AS (
    SELECT DISTINCT encounter_id, term, count(*) AS own_uses FROM written GROUP BY 1, 2, kind
), meant AS (
    FROM (SELECT encounter_id, term AS span FROM said) JOIN meanings USING (span)
    LEFT JOIN said USING (encounter_id, term)
    QUALIFY row_number() OVER (
        PARTITION BY encounter_id, span ORDER BY own_uses DESC, term_uses DESC, term) = 1
), righted AS (
    FROM written WHERE kind <> 'slip'
    UNION ALL BY NAME
    SELECT written.encounter_id, fact_no, word_no, assertion, terms.*
    FROM written JOIN meant ON meant.encounter_id = written.encounter_id AND span = written.term
    JOIN terms ON terms.term = meant.term
), exact AS (
    WITH fitting AS MATERIALIZED ({_EXACT_MATCHES_SQL})
    SELECT encounter_id, kind, term, category AS exact_category FROM ({_build_findings_sql(_ASSERTIONS_SQL)})
)
FROM exact FULL JOIN ({_build_findings_sql("FROM righted")}) USING (encounter_id, kind, term)"""


TOLERANT_FINDINGS_SQL = (
    f"WITH {_CORRECTIONS_CTES}, {_build_findings_comparison_sql('FROM terms')}"
)

_PROPOSALS_CTES = f"""{_CORRECTIONS_CTES}, matched AS MATERIALIZED (
    WITH RECURSIVE fitting AS MATERIALIZED ({_EXACT_MATCHES_SQL}), {_MATCHES_CTE} FROM matches
), units AS (
    SELECT text_id, word_no, term AS unit, '*' AS shape FROM matched
    UNION ALL
    SELECT text_id, word_no, span, regexp_replace(span, '[0-9]+', '#', 'g')
    FROM spans ANTI JOIN (SELECT text_id, unnest(range(word_no, word_no + size)) AS word_no
                          FROM matched) USING (text_id, word_no)
    WHERE size = 1
), sided AS MATERIALIZED (
    SELECT *, row_number() OVER fact AS unit_no, lead(shape, 1, '$') OVER fact AS behind,
           lag(shape, 2, '^') OVER fact || ' ' || lag(shape, 1, '^') OVER fact AS before
    FROM units WINDOW fact AS (PARTITION BY text_id ORDER BY word_no)
), framed AS MATERIALIZED (
    FROM (SELECT text_id, unit_no, size, before, behinds[size] AS behind,
                 array_to_string(run[:size], ' ') AS term, size = 1 AND shape = '*' AS listed
          FROM (SELECT *, list(unit) OVER ahead AS run, list(behind) OVER ahead AS behinds
                FROM sided WINDOW ahead AS (PARTITION BY text_id ORDER BY unit_no
                                            ROWS BETWEEN CURRENT ROW AND 6 FOLLOWING)),
               unnest(generate_series(1, len(run))) AS sizes(size))
    SEMI JOIN (SELECT before, behind FROM sided WHERE shape = '*'
               GROUP BY ALL HAVING count(DISTINCT unit) >= 5) USING (before, behind)
), fillers AS MATERIALIZED (
    FROM framed o WHERE NOT EXISTS (
        FROM framed i WHERE i.text_id = o.text_id AND i.size < o.size
                        AND i.unit_no BETWEEN o.unit_no AND o.unit_no + o.size - i.size)
), reliable AS (
    SELECT before, behind, kind FROM fillers JOIN terms USING (term)
    SEMI JOIN (SELECT before, behind FROM fillers GROUP BY ALL
               HAVING 5 * count(DISTINCT term) FILTER (listed) >= 3 * count(DISTINCT term))
        USING (before, behind)
    GROUP BY 1, 2, 3 QUALIFY row_number() OVER (
        PARTITION BY before, behind ORDER BY count(DISTINCT term) DESC, kind) = 1
), proposed AS MATERIALIZED (
    SELECT term, count(DISTINCT (before, behind)) AS frames, count(*) AS mentions,
           count(DISTINCT encounter_id) AS encounters,
           min(struct_pack(encounter_id, fact_no)) AS example
    FROM fillers JOIN reliable USING (before, behind) JOIN facts ON md5(fact) = text_id
    WHERE NOT listed GROUP BY term
), voted AS (
    SELECT term, kind FROM fillers JOIN reliable USING (before, behind) GROUP BY 1, 2
    QUALIFY row_number() OVER (
        PARTITION BY term ORDER BY count(DISTINCT (before, behind)) DESC, kind) = 1
), statements AS (
    WITH RECURSIVE {_spans("SELECT term AS text FROM proposed")},
                   fitting AS MATERIALIZED ({_EXACT_MATCHES_SQL}), {_MATCHES_CTE}
    SELECT text_id FROM matches GROUP BY text_id HAVING count(*) > 1
    UNION
    SELECT text_id FROM spans JOIN cue_phrases ON span = array_to_string({_words("cue")}, ' ')
    WHERE meaning IN ('negated', 'uncertain', 'historical')
), proposals AS MATERIALIZED (
    SELECT term, kind, frames, mentions, encounters, example.*,
           CASE WHEN slip_for IS NOT NULL THEN 'slip'
                WHEN (SELECT count(DISTINCT term) >= 10 FROM terms
                      WHERE starts_with(terms.term, proposed.term || ' ')) THEN 'fragment'
                WHEN md5(term) IN (FROM statements) THEN 'statement'
                WHEN frames >= 2 THEN 'accepted' ELSE 'doubtful' END AS verdict, slip_for
    FROM proposed JOIN voted USING (term)
    LEFT JOIN (SELECT span, min(term) AS slip_for FROM meanings GROUP BY span) ON span = term
)"""

UNLISTED_TERMS_SQL = f"WITH {_PROPOSALS_CTES} FROM proposals"

_EXTENDED_TERMS_SQL = (
    "FROM terms UNION SELECT term, kind FROM proposals WHERE verdict = 'accepted'"
)
OPEN_VOCABULARY_FINDINGS_SQL = f"""
WITH {_PROPOSALS_CTES}
SELECT *, EXISTS (FROM terms WHERE terms.term = found.term AND terms.kind = found.kind) AS listed
FROM (WITH {_build_findings_comparison_sql(_EXTENDED_TERMS_SQL)}) AS found
"""

_RESOLVED_TIMESTAMPS_SQL = """
WITH RECURSIVE steps AS MATERIALIZED (
    SELECT document_id, mention_no, timestamp, filed_at, own, swap,
           count(*) FILTER (begun) OVER in_text AS step_no, lag(timestamp) OVER in_text AS previous
    FROM (SELECT *, stated_date IS NOT NULL AS own,
                 bool_or(own) OVER (PARTITION BY document_id ORDER BY mention_no) AS begun,
                 if(length(numbers.c) = 4, try(make_date(
                     year(stated_date), day(stated_date), month(stated_date))) - stated_date,
                    NULL) AS swap
          FROM timed)
    WINDOW in_text AS (PARTITION BY document_id ORDER BY mention_no)
), readings AS (
    SELECT DISTINCT document_id, 0::BIGINT AS step_no, []::BIGINT[] AS shifts, 0::BIGINT AS cost
    FROM steps
    UNION ALL
    (SELECT document_id, step_no, list_append(shifts, shift), total
     FROM (SELECT s.*, shifts, moves,
                  CASE WHEN own THEN if(moves, swap, 0) ELSE shifts[-1] + moves::INT END AS shift,
                  timestamp + to_days(shift::INT) AS chosen,
                  cost + if(own AND moves, 14 * 86400000000, 0) + coalesce(abs(
                      epoch_us(chosen) - epoch_us(previous + to_days(shifts[-1]::INT))), 0) AS total
           FROM readings r JOIN steps s
                ON s.document_id = r.document_id AND s.step_no = r.step_no + 1,
                (VALUES (false), (true)) AS ways(moves))
     WHERE NOT moves OR chosen <= filed_at AND if(own, swap <> 0, timestamp < previous)
     QUALIFY row_number() OVER (PARTITION BY document_id, shift ORDER BY total, shifts) = 1)
), cheapest AS (
    SELECT document_id, shifts FROM readings JOIN steps USING (document_id, step_no)
    QUALIFY row_number() OVER (PARTITION BY document_id ORDER BY step_no DESC, cost + abs(
        epoch_us(timestamp + to_days(shifts[-1]::INT)) - epoch_us(filed_at)), shifts) = 1
)
SELECT document_id, mention_no::INT AS mention_no, timestamp + to_days(days_moved) AS timestamp,
       CASE WHEN own THEN if(days_moved = 0, 'kept', 'swapped')
            WHEN step_no > 0 AND days_moved <> shifts[step_no - 1] THEN 'rolled'
            ELSE 'carried' END AS choice, days_moved
FROM (SELECT *, shifts[greatest(step_no, 1)]::INT AS days_moved
      FROM steps JOIN cheapest USING (document_id))
"""

RESOLVE_STAMP_DATES_SQL = f"WITH {_CHRONOLOGY_CTES} FROM ({_RESOLVED_TIMESTAMPS_SQL})"


def _build_window_ctes(size: int) -> str:
    """Build CTEs for the current ``texts`` and their sliding ``windows`` of ``size`` words."""
    return f"""texts AS MATERIALIZED ({FLATTEN_CONTENT_SQL}), windows AS (
    SELECT text_id AS document_id, word_no, start_offset, max(end_offset) OVER run AS window_end,
           string_agg(word, ' ') OVER run AS wording
    FROM ({_words_with_offsets("SELECT document_id AS text_id, text FROM texts")})
    WINDOW run AS (PARTITION BY text_id ORDER BY word_no
                   ROWS BETWEEN CURRENT ROW AND {size - 1} FOLLOWING)
    QUALIFY count(*) OVER run = {size}
)"""


COPIED_PASSAGES_SQL = f"""
WITH {_build_window_ctes(10)}, copied AS (
    SELECT windows.*, encounter_id, first(document_id) OVER (
        PARTITION BY encounter_id, wording ORDER BY filed_at, document_id) AS source_document_id
    FROM windows JOIN texts USING (document_id) WHERE encounter_id IS NOT NULL
    QUALIFY source_document_id <> document_id
), passages AS (
    SELECT document_id, min(word_no) AS word_no, encounter_id, (count(*) + 9)::INT AS words,
           min(start_offset) AS start_offset, max(window_end) AS end_offset, source_document_id
    FROM (SELECT *, word_no - row_number() OVER (
              PARTITION BY document_id, source_document_id ORDER BY word_no) AS run FROM copied)
    GROUP BY document_id, encounter_id, source_document_id, run
)
SELECT passages.* EXCLUDE (source_document_id), text[start_offset + 1:end_offset] AS passage,
       source_document_id
FROM passages JOIN texts USING (document_id)
"""

CLONED_PASSAGES_SQL = f"""
WITH {_build_window_ctes(20)}, cloned AS (
    SELECT windows.*, count(DISTINCT encounter_id) OVER alike AS encounters,
           min(struct_pack(filed_at, document_id, encounter_id, mrn)) OVER alike AS source
    FROM windows JOIN texts USING (document_id) WHERE encounter_id IS NOT NULL
    WINDOW alike AS (PARTITION BY wording) QUALIFY source['encounter_id'] <> encounter_id
), passages AS (
    SELECT document_id, source, min(word_no) AS word_no, (count(*) + 19)::INT AS words,
           min(start_offset) AS start_offset, max(window_end) AS end_offset,
           min(encounters) AS encounters
    FROM (SELECT *, word_no - row_number() OVER (
              PARTITION BY document_id, source ORDER BY word_no) AS run FROM cloned)
    GROUP BY document_id, source, run
)
SELECT document_id, word_no, encounter_id, words, start_offset, end_offset,
       text[start_offset + 1:end_offset] AS passage, source.document_id AS source_document_id,
       source.encounter_id AS source_encounter_id, encounters,
       CASE WHEN encounters > 5 THEN 'template'
            WHEN '' IN (coalesce(mrn, ''), coalesce(source.mrn, '')) THEN 'unknown_patient'
            WHEN mrn = source.mrn THEN 'same_patient' ELSE 'other_patient' END AS origin
FROM passages JOIN texts USING (document_id)
"""

_DECIMAL_PATTERN = r"([0-9]+(?:\.[0-9]+)?)"
_LAB_RESULT_PATTERN = rf"^([^=]+) = {_DECIMAL_PATTERN} ([^\t-\r\x85\pZ]+)(?: \({_DECIMAL_PATTERN}-{_DECIMAL_PATTERN}\))?$"
DAILY_DEVELOPMENTS_SQL = rf"""
WITH {_TIMELINE_CTES}, {_spans("SELECT fact AS text FROM facts")}, fitting AS MATERIALIZED ({_EXACT_MATCHES_SQL}),
fresh AS MATERIALIZED (
    FROM facts WHERE day IS NOT NULL AND NOT EXISTS (
        FROM ({COPIED_PASSAGES_SQL}) AS copied WHERE copied.document_id = facts.document_id
         AND start_offset <= piece_end - length(regexp_replace(piece, '^[^\pL\pN]*', ''))
         AND end_offset >= piece_end - length(regexp_extract(piece, '[^\pL\pN]*$')))
), observed AS (
    SELECT encounter_id, fact_no, word_no, kind, term AS subject, assertion AS state
    FROM ({_ASSERTIONS_SQL}) WHERE assertion <> 'historical'
    UNION ALL
    SELECT encounter_id, fact_no, 1, 'result', {_lower("r.test")} || ' (' || r.unit || ')',
           CASE WHEN r.value::DOUBLE > r.high::DOUBLE THEN 'high'
                WHEN r.value::DOUBLE < r.low::DOUBLE THEN 'low' ELSE 'normal' END
    FROM (SELECT *, regexp_extract(fact, '{_LAB_RESULT_PATTERN}', ['test', 'value', 'unit', 'low', 'high']) AS r
          FROM facts)
    WHERE r.low <> ''
), days AS (
    SELECT encounter_id, kind, subject, day, state, fact_no, fact
    FROM observed JOIN fresh USING (encounter_id, fact_no)
    QUALIFY row_number() OVER (
        PARTITION BY encounter_id, kind, subject, day ORDER BY fact_no DESC, word_no DESC) = 1
)
SELECT * EXCLUDE (fact_no, fact), lag(state) OVER course AS previous_state,
       lag(day) OVER course AS previous_day, fact_no, fact
FROM days WINDOW course AS (PARTITION BY encounter_id, kind, subject ORDER BY day)
QUALIFY coalesce(state <> previous_state, state NOT IN ('negated', 'normal'))
"""

_PLACED_DOCUMENTS_SQL = """
WITH filings AS (
    SELECT document_id, texts.encounter_id, filed_at, count(timestamp) = 0 AS undated,
           max(timestamp) FILTER (timestamp <= filed_at AND texts.encounter_id <> '') AS time,
           if(time IS NULL, NULL, document_id) AS anchor_id
    FROM texts JOIN records USING (document_id) GROUP BY 1, 2, 3
)
SELECT document_id, encounter_id,
       last(anchor_id IGNORE NULLS) OVER earlier AS previous_document_id,
       last(anchor_id IGNORE NULLS) OVER later AS next_document_id,
       coalesce(min(time) OVER earlier, filed_at - INTERVAL 30 DAY) AS earliest,
       greatest(earliest, least(filed_at, coalesce(
           last(time IGNORE NULLS) OVER earlier, last(time IGNORE NULLS) OVER later))) AS placed_at,
       filed_at AS latest
FROM filings
WINDOW earlier AS (PARTITION BY encounter_id ORDER BY filed_at, document_id),
       later AS (PARTITION BY encounter_id ORDER BY filed_at DESC, document_id DESC)
QUALIFY undated
"""

PLACE_UNDATED_RECORDS_SQL = f"WITH {_CHRONOLOGY_CTES} FROM ({_PLACED_DOCUMENTS_SQL})"


def _normalize_text(text: str) -> str:
    return _lower(
        f"trim(regexp_replace({text}, '{_WHITESPACE_PATTERN}+', ' ', 'g'), ' ')"
    )


def _tokenize(text: str) -> str:
    token_pattern = r"(?:\d(?:\.\d)+|[\pL\pN])+"
    return f"[{_lower('token')} FOR token IN regexp_extract_all({text}, '{token_pattern}')]"


def _common_prefix_length(left: str, right: str) -> str:
    match_flags = f"[{left}[n] = {right}[n] FOR n IN generate_series(1, least(len({left}), len({right})))]"
    return f"list_position(list_append({match_flags}, false), false) - 1"


# Each token is encoded as one ASCII character for comparison, so this query only supports
# statements of up to 95 tokens.
CORRECT_WRITTEN_TIMELINES_SQL = f"""
WITH {_TIMELINE_CTES}, failed AS MATERIALIZED (
    SELECT DISTINCT statement_id, encounter_id, stated_day, {_tokenize("statement_text")} AS claim
    FROM (SELECT *, {_normalize_text("statement_text")} AS quote FROM draft_statements) s
    WHERE quote <> '' AND NOT EXISTS (
        FROM (SELECT *, {_normalize_text("content")} AS folded FROM records) r
        WHERE r.encounter_id = s.encounter_id AND timestamp::DATE IS NOT DISTINCT FROM stated_day
          AND contains(folded, quote))
), spelt AS MATERIALIZED (
    SELECT statement_id, fact_no, tokens, day IS NOT DISTINCT FROM stated_day AS same_day,
           if(same_day, len(claim) // 3, 0) AS allowed,
           array_to_string([chr(32 + list_position(claim, t)) FOR t IN claim], '') AS said,
           array_to_string([chr(32 + ifnull(list_position(claim, t), 0)) FOR t IN tokens], '')
               AS written
    FROM failed JOIN (SELECT *, {_tokenize("fact")} AS tokens FROM facts) USING (encounter_id)
    WHERE same_day OR contains(written, said)
), best AS (
    SELECT statement_id, fact_no, same_day, at_token, size,
           levenshtein(said, substr(written, at_token, size))::INT AS edits
    FROM spelt, unnest(generate_series(length(said) - allowed, length(said) + allowed)) s(size),
         unnest(generate_series(1, length(written) - size + 1)) AS starts(at_token)
    WHERE edits <= allowed AND size > 0
    QUALIFY row_number() OVER (
        PARTITION BY statement_id ORDER BY edits, NOT same_day, fact_no, size DESC, at_token) = 1
), compared AS (
    SELECT *, tokens[at_token:at_token + size - 1] AS run, {_common_prefix_length("claim", "run")} AS head,
           list_reverse(claim[head + 1:]) AS a, list_reverse(run[head + 1:]) AS b
    FROM best JOIN (SELECT statement_id, fact_no, tokens FROM spelt) USING (statement_id, fact_no)
              JOIN failed USING (statement_id)
), differing AS (
    SELECT statement_id, fact_no, same_day, edits, {_common_prefix_length("a", "b")} AS tail,
           ifnull(array_to_string(list_reverse(a[tail + 1:]), ' '), '') AS stated,
           ifnull(array_to_string(list_reverse(b[tail + 1:]), ' '), '') AS documented
    FROM compared
)
SELECT statement_id, encounter_id,
       CASE WHEN edits IS NULL THEN 'no_match' WHEN NOT same_day THEN 'wrong_day'
            WHEN edits = 0 THEN 'punctuation'
            WHEN regexp_replace(stated, '[0-9.]+', '#', 'g')
                 = regexp_replace(documented, '[0-9.]+', '#', 'g') THEN 'wrong_figure'
            ELSE 'wrong_words' END AS verdict,
       edits, stated, documented, fact_no, day, fact
FROM failed LEFT JOIN differing USING (statement_id) LEFT JOIN facts USING (encounter_id, fact_no)
"""

HEADER_CONSENSUS_SQL = rf"""
WITH RECURSIVE labels(label, field) AS (
    VALUES ('name', 'name'), ('mrn', 'mrn'), ('gender', 'gender'), ('dob', 'dob'),
           ('id no', 'id_no'), ('nationality', 'nationality'), ('dept/unit', 'unit'),
           ('date of admission', 'admission_date'), ('date of discharge', 'discharge_date'),
           ('treating physician', 'physician')
), pieces AS (
    SELECT encounter_id, document_id, filed_at,
           lower({_strip("split_part(piece, ':', 1)")}) AS label,
           {_strip("regexp_extract(piece, '(?s):(.*)', 1)")} AS stated,
           regexp_extract(regexp_extract(stated,
               '^({_YEAR}/{_N}/{_N}|{_N}/{_N}/{_YEAR}|{_N}-{_N}-{_YEAR})'),
               '(\d+)\D(\d+)\D(\d+)', ['a', 'b', 'c']) AS numbers
    FROM (SELECT *, unnest(regexp_split_to_array(array_to_string(content, '|'), '[\r\n|]')) AS piece
          FROM ({_CURRENT_DOCUMENTS_SQL}) WHERE encounter_id IS NOT NULL)
), claims AS (
    SELECT DISTINCT encounter_id, document_id, filed_at, field,
           if(field = 'dob' OR field LIKE '%date', ({_parse_date("numbers")})::TEXT, stated) AS value
    FROM pieces JOIN labels USING (label) WHERE value <> ''
), rounds AS (
    SELECT *, 0 AS done, 1::DOUBLE AS confidence FROM claims
    UNION ALL
    SELECT * EXCLUDE (done, confidence, trust), done + 1,
           sum(trust) OVER (PARTITION BY encounter_id, field, value)
           / sum(trust) OVER (PARTITION BY encounter_id, field)
    FROM (SELECT *, avg(confidence) OVER (PARTITION BY document_id) AS trust FROM rounds)
    WHERE done < 10
), weighed AS (
    SELECT encounter_id, field, value, max(confidence) AS share, count(*) AS documents,
           (max(filed_at), value) AS standing,
           max(max(confidence)) OVER (PARTITION BY encounter_id, field) - share <= 1e-6 AS leads
    FROM rounds WHERE done = 10 GROUP BY 1, 2, 3
)
SELECT encounter_id, field, value, share AS confidence, documents,
       count(*) OVER rivalry - 1 AS rivals, count(*) FILTER (leads) OVER rivalry > 1 AS unclear,
       standing <> max(standing) OVER rivalry AS overrules
FROM weighed WINDOW rivalry AS (PARTITION BY encounter_id, field)
QUALIFY row_number() OVER (PARTITION BY encounter_id, field ORDER BY leads DESC, standing DESC) = 1
"""

SEARCH_PHRASES_SQL = f"""
WITH RECURSIVE {_CHRONOLOGY_CTES}, {_spans(f"SELECT question AS text FROM ({_REQUESTS_SQL})")},
fitting AS MATERIALIZED ({_EXACT_MATCHES_SQL}), {_MATCHES_CTE}, phrases AS MATERIALIZED (
    SELECT text_id, term AS phrase FROM matches
    UNION
    SELECT text_id, span FROM spans s WHERE size = 1 AND NOT EXISTS (
        FROM matches m
        WHERE m.text_id = s.text_id AND s.word_no - m.word_no BETWEEN 0 AND m.size - 1)
), sized AS MATERIALIZED (
    SELECT * EXCLUDE (content), md5(content) AS text_id, len({_words("content")}) AS words,
           count(*) OVER () AS total, avg(words) OVER () AS mean_words
    FROM records
), held AS (
    WITH {_spans("SELECT content AS text FROM records")}
    SELECT text_id, span AS phrase, count(*) AS tf FROM spans
    WHERE span IN (SELECT phrase FROM phrases) GROUP BY ALL
), weights AS (
    SELECT * EXCLUDE (text_id), count(*) OVER (PARTITION BY phrase) AS n,
           ln(1 + (total - n + 0.5) / (n + 0.5)) * 2.2 * tf
           / (tf + 1.2 * (0.25 + 0.75 * words / mean_words)) AS weight
    FROM held JOIN sized USING (text_id)
), scored AS (
    SELECT request_id, encounter_id, document_id, segment_no, timestamp, position,
           sum(weight ORDER BY phrase) AS score, list(phrase ORDER BY phrase) AS phrases
    FROM ({_REQUESTS_SQL}) JOIN phrases ON md5(question) = text_id
    JOIN weights USING (encounter_id, phrase) WHERE encounter_id <> '' GROUP BY ALL
)
SELECT request_id, (row_number() OVER best)::INT AS rank, * EXCLUDE (request_id, position)
FROM scored WINDOW best AS (PARTITION BY request_id ORDER BY round(score, 6) DESC, position)
QUALIFY rank <= 3
"""

_UNKNOWN_CHAINS_SQL = rf"""
WITH gaps AS (
    SELECT document_id, lag(end_offset, 1, 0) OVER in_text AS gap_start, start_offset AS gap_end
    FROM (SELECT document_id, mention_no, start_offset, end_offset FROM mentions
          UNION ALL SELECT document_id, NULL, length(text), NULL FROM texts)
    WINDOW in_text AS (PARTITION BY document_id ORDER BY mention_no)
), lines AS MATERIALIZED (
    SELECT *, row_number() OVER () AS line_id
    FROM (SELECT document_id,
                 unnest(regexp_split_to_array(text[gap_start + 1:gap_end], '[\r\n]')) AS line
          FROM gaps JOIN texts USING (document_id))
), runs AS MATERIALIZED (
    SELECT *, (sum(length(run)) OVER (PARTITION BY line_id ORDER BY run_no))::INT AS run_end,
           run_end - length(run) AS run_start,
           CASE WHEN run SIMILAR TO '(19|20)\d\d' THEN 'YYYY' WHEN run SIMILAR TO '\d+' THEN 'N'
                WHEN run SIMILAR TO '[A-Za-z]+' AND lower(run) IN (
                    SELECT lower(monthname(make_date(2000, month, 1)))[:unnest([3, 9])]
                    FROM generate_series(1, 12) AS months(month)) THEN 'MON' END AS mask
    FROM (SELECT line_id, generate_subscripts(found, 1) AS run_no, unnest(found) AS run
          FROM (SELECT line_id, regexp_extract_all(line, '\d+|\pL+|[^\d\pL]+') AS found FROM lines))
), atoms AS (
    SELECT *, count(*) FILTER (gap > 3) OVER (PARTITION BY line_id ORDER BY run_no) AS chain_no
    FROM (SELECT *, run_start - lag(run_end) OVER (PARTITION BY line_id ORDER BY run_no) AS gap
          FROM runs WHERE mask IS NOT NULL)
), chains AS (
    SELECT line_id, min(run_start) AS chain_start, max(run_end) AS chain_end,
           string_agg(if(gap <= 3, line[run_start - gap + 1:run_start], '') || mask, ''
                      ORDER BY run_no) AS layout
    FROM atoms JOIN lines USING (line_id) GROUP BY line_id, chain_no HAVING count(*) > 1
       AND bool_or(mask <> 'N' OR gap = 1 AND line[run_start] = ':')
)
SELECT {_lower(rf"regexp_extract(line[:chain_start], '({_WORD_PATTERN})[^\pL\pN]*$', 1)")} AS lead, layout,
       document_id, line[chain_start + 1:chain_end] AS chain
FROM chains JOIN lines USING (line_id)
"""

DISCOVER_STAMP_LAYOUTS_SQL = f"""
WITH {_CHRONOLOGY_CTES}
SELECT lead, layout, count(*) AS occurrences, count(DISTINCT document_id) AS documents,
       count(DISTINCT document_id) FILTER (document_id NOT IN (SELECT document_id FROM timed))
           AS undated_documents,
       min(chain) AS example
FROM ({_UNKNOWN_CHAINS_SQL}) GROUP BY 1, 2
"""

_TIME_OF_DAY_PATTERN = r"(?:^|\D)([01]?\d|2[0-3]):([0-5]\d)(?::([0-5]\d))?(?:\D|$)"
_LEARNED_LAYOUTS_CTES = rf"""
fields AS (
    SELECT *, regexp_extract(chain, '{_TIME_OF_DAY_PATTERN}', ['h', 'm', 's']) AS clock,
           [lower(monthname(make_date(2000, n, 1))) FOR n IN range(1, 13)] AS names,
           [atom FOR atom IN regexp_extract_all(
                lower(regexp_replace(chain, '{_TIME_OF_DAY_PATTERN}', ' ', 'g')), '\d+|\pL+')
            IF atom SIMILAR TO '\d+' OR atom IN names || [name[:3] FOR name IN names]] AS atoms,
           atoms[instr(field_order, 'D')] AS d, atoms[instr(field_order, 'M')] AS m,
           atoms[instr(field_order, 'Y')] AS y
    FROM ({_UNKNOWN_CHAINS_SQL}), unnest(['DMY', 'MDY', 'YMD']) AS orders(field_order)
), layout_readings AS MATERIALIZED (
    SELECT document_id, lead, layout, field_order,
           max(moment) FILTER (moment <= filed_at AND filed_at::DATE - moment::DATE <= 90) AS moment
    FROM (SELECT *, try(make_date(
              CASE length(y) WHEN 4 THEN y::INT WHEN 2 THEN y::INT + 2000 END,
              if(length(m) < 3, m::INT, list_position([name[:3] FOR name IN names], m[:3])),
              if(length(d) < 3, d::INT, NULL)
          )) + to_seconds(('0' || clock.h)::INT * 3600 + ('0' || clock.m)::INT * 60
                          + ('0' || clock.s)::INT) AS moment
          FROM fields JOIN texts USING (document_id) WHERE len(atoms) = 3)
    GROUP BY ALL
), learned AS (
    SELECT *, lead(credible) OVER merit AS runner_up,
           documents >= 5 AND 100 * credible >= 80 * documents AND credible > runner_up AS trusted
    FROM (SELECT lead, layout, field_order, count(*) AS documents, count(moment) AS credible
          FROM layout_readings GROUP BY ALL)
    WINDOW merit AS (PARTITION BY lead, layout ORDER BY credible DESC, field_order)
    QUALIFY row_number() OVER merit = 1
)"""

LEARN_STAMP_LAYOUTS_SQL = (
    f"WITH {_CHRONOLOGY_CTES}, {_LEARNED_LAYOUTS_CTES} FROM learned"
)

COMPLETE_CHRONOLOGY_SQL = f"""
WITH {_build_chronology_ctes("year(stated_date) = 2024 OR filed_at::DATE - stated_date BETWEEN 0 AND 90")},
{_LEARNED_LAYOUTS_CTES}, by_layout AS (
    SELECT document_id, max(moment) AS moment FROM layout_readings NATURAL JOIN learned
    WHERE trusted GROUP BY ALL
), resolved AS (
    SELECT *, row_number() OVER (PARTITION BY document_id ORDER BY mention_no) AS segment_no
    FROM ({_RESOLVED_TIMESTAMPS_SQL})
), stated AS MATERIALIZED (
    SELECT document_id, segment_no::INT AS segment_no, mrn, encounter_id,
           coalesce(resolved.timestamp, moment) AS timestamp, content,
           coalesce(choice, if(moment IS NULL, 'placed', 'layout')) AS basis
    FROM records LEFT JOIN resolved USING (document_id, segment_no)
    LEFT JOIN by_layout USING (document_id)
), filled AS (
    SELECT stated.* REPLACE (coalesce(timestamp, placed_at) AS timestamp), earliest, latest
    FROM stated LEFT JOIN (WITH records AS (FROM stated) FROM ({_PLACED_DOCUMENTS_SQL})) USING (document_id)
)
SELECT *, row_number() OVER (
    PARTITION BY encounter_id ORDER BY timestamp, document_id, segment_no) AS position
FROM filled
"""

EVALUATE_RETRIEVAL_SQL = f"""
WITH RECURSIVE ranked AS MATERIALIZED (
    SELECT * FROM ({_RANKED_PASSAGES_SQL}) JOIN ({_REQUESTS_SQL}) USING (request_id, encounter_id)
), {_spans("SELECT unnest([question, passage]) AS text FROM ranked")},
fitting AS MATERIALIZED ({_EXACT_MATCHES_SQL}), {_MATCHES_CTE}, judged AS (
    SELECT *, count(*) OVER (PARTITION BY request_id) AS candidates, EXISTS (
        FROM matches asked JOIN matches named USING (term)
        WHERE asked.text_id = md5(question) AND named.text_id = md5(passage)) AS is_relevant
    FROM ranked
)
SELECT request_id, encounter_id, candidates, count(*) AS relevant, min(rank)::BIGINT AS first_rank,
       (count(*) FILTER (rank <= 3))::INT AS found, avg(place / rank) AS average_precision
FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY rank) AS place
      FROM judged WHERE is_relevant)
GROUP BY ALL
"""
