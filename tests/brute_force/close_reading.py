"""Brute-force expected results for text analysis: typos, ambiguous dates, copies and conflicts."""

import calendar
import datetime
import math
import re
from functools import cache, cached_property
from itertools import groupby, pairwise, product
from statistics import fmean

import regex

from tests.brute_force import text
from tests.brute_force.cases import NUMBER_PATTERN, get_term_kind
from tests.brute_force.documents import group_rows, once, values
from tests.brute_force.retrieval import Retrieval, cosine_distance

MONTH_NAMES = {
    name.lower() for name in (*calendar.month_name[1:], *calendar.month_abbr[1:])
}
SECTIONS = {"history", "results", "discharge_status", "recommendations"}


def find_word_spans(content):
    return [match.span() for match in regex.finditer(r"[\p{L}\p{N}]+", content)]


def tokens(content):
    pattern = r"(?:[\p{L}\p{N}]|(?<=[0-9])\.(?=[0-9]))+"
    return [token.lower() for token in regex.findall(pattern, content)]


def filing(document):
    return document["filed_at"], document["document_id"]


def choices(event, previous, filed_at):
    """Yield a mention's candidate (timestamp, label) pairs, given the ``previous`` timestamp."""
    timestamp = event["timestamp"]
    if event["date_source"] == "own":
        yield timestamp, "kept"
        swapped = text.make_date_or_none(timestamp.year, timestamp.day, timestamp.month)
        can_swap = (
            len(event["numbers"][2]) == 4 and swapped and swapped != timestamp.date()
        )
        alternative = can_swap and (
            datetime.datetime.combine(swapped, timestamp.time()),
            "swapped",
        )
    else:
        timestamp = datetime.datetime.combine(previous.date(), timestamp.time())
        yield timestamp, "carried"
        alternative = timestamp < previous and (
            timestamp + datetime.timedelta(1),
            "rolled",
        )
    if alternative and alternative[0] <= filed_at:
        yield alternative


def find_min_cost_timestamps(events, filed_at, swap_penalty_days=14, exhaustive=True):
    """Return the minimum-cost sequence of (timestamp, label) pairs for the events.

    Unless ``exhaustive``, keep only the cheapest path to each timestamp at every step.
    """
    path_events = [event for event in events if event["date_source"] != "first"]
    paths = [(datetime.timedelta(), [])]
    for event in path_events:
        paths = [
            (
                cost
                + abs(timestamp - (path[-1][0] if path else timestamp))
                + datetime.timedelta(swap_penalty_days * (choice == "swapped")),
                [*path, (timestamp, choice)],
            )
            for cost, path in paths
            for timestamp, choice in choices(event, path and path[-1][0], filed_at)
        ]
        if not exhaustive:
            paths = {
                entry[1][-1][0]: entry for entry in sorted(paths, reverse=True)
            }.values()
    _, best_path = min(
        (cost + abs(path[-1][0] - filed_at), path) for cost, path in paths
    )
    leading_times = (
        event["timestamp"].time() for event in events[: len(events) - len(path_events)]
    )
    return [
        (datetime.datetime.combine(best_path[0][0], time), "carried")
        for time in leading_times
    ] + best_path


def find_token_chains(line):
    """Return chains of two or more nearby number or month tokens, each as (start, end, mask)."""
    chains = []
    for match in regex.finditer(r"[0-9]+|\p{L}+", line):
        if match[0].isascii() and (
            match[0].isdigit() or match[0].lower() in MONTH_NAMES
        ):
            is_year = len(match[0]) == 4 and "1900" <= match[0] <= "2099"
            if not chains or match.start() - chains[-1][-1][1] > 3:
                chains.append([])
            mask = "YYYY" if is_year else "N" if match[0].isdigit() else "MON"
            chains[-1].append((*match.span(), mask))
    return [chain for chain in chains if len(chain) > 1]


class TextAnalysisReference(Retrieval):
    @cached_property
    def spelt_terms(self):
        return {" ".join(words): kinds for words, kinds in self.kinds.items() if words}

    def fitting(self, max_edits):
        """Return a fuzzy matcher mapping a span to (edit distance, term) pairs, closest first."""
        terms = self.spelt_terms
        blocking_index = group_rows(
            [
                {"term": t, "length": len(t), "digits": re.sub("[^0-9]", "", t)}
                for t in terms
            ],
            "length",
            "digits",
        )

        @cache
        def match_terms(span):
            lengths = range(max(8, len(span) - max_edits), len(span) + max_edits + 1)
            digits = re.sub("[^0-9]", "", span)
            chars = set(span)
            block_terms = [
                t
                for n in lengths
                for t in values(blocking_index.get((n, digits), ()), "term")
            ]
            candidates = [
                t for t in block_terms if len(chars.difference(t)) <= max_edits
            ]
            matches = [(text.edit_distance(span, t), t) for t in candidates] + [
                (0, span)
            ] * (span in terms)
            return sorted(match for match in matches if match[0] <= max_edits)

        return match_terms

    def misspelt_mentions(self, max_edits):
        terms = self.spelt_terms
        match_terms = self.fitting(max_edits)
        key_columns = ("encounter_id", "kind", "term", "assertion")
        exact_mentions = group_rows(self.term_mentions, *key_columns)
        fuzzy_mentions = []
        for fact in self.daily_timeline:
            words, word_spans, pos = (
                text.words(fact["fact"]),
                find_word_spans(fact["fact"]),
                0,
            )
            while pos < len(words):
                ends = range(
                    min(len(words), pos + self.longest_term + max_edits), pos, -1
                )
                end = next(
                    (end for end in ends if match_terms(" ".join(words[pos:end]))),
                    pos + 1,
                )
                edits, term = min(
                    match_terms(" ".join(words[pos:end])), default=(0, None)
                )
                for kind in terms[term] if edits else ():
                    prefix_meanings = self.meanings_in(words[:pos]) | {"affirmed"}
                    precedence = ("negated", "uncertain", "historical", "affirmed")
                    start = word_spans[pos][0]
                    stop = word_spans[end - 1][1]
                    row = fact | {
                        "word_no": pos + 1,
                        "kind": kind,
                        "term": term,
                        "edits": edits,
                    }
                    row["assertion"] = next(
                        meaning for meaning in precedence if meaning in prefix_meanings
                    )
                    row |= {"start_offset": start, "end_offset": stop}
                    row["is_new"] = (
                        tuple(row[name] for name in key_columns) not in exact_mentions
                    )
                    fuzzy_mentions.append(row | {"written": fact["fact"][start:stop]})
                pos = end
        return fuzzy_mentions

    @cached_property
    def misspelt_term_mentions(self):
        return self.misspelt_mentions(1)

    @cached_property
    def key_points(self):
        """Map each (encounter_id, fact_no) to the key points that the fact covers."""
        coverage = {
            (f["encounter_id"], f["fact_no"]): set() for f in self.daily_timeline
        }
        mention_index = group_rows(
            self.term_mentions, "encounter_id", "kind", "term", "assertion"
        )
        for finding in self.encounter_representation:
            encounter_id, category, term = (
                finding[n] for n in ("encounter_id", "category", "term")
            )
            assertion = "historical" if category == "supplemental" else "affirmed"
            for mention in mention_index[
                encounter_id, get_term_kind(category), term, assertion
            ]:
                coverage[encounter_id, mention["fact_no"]].add((category, term))
        lab_pattern = re.compile(
            rf"([^=]+) = {NUMBER_PATTERN} ([^{text.WHITESPACE_CHARS}]+) \({NUMBER_PATTERN}-{NUMBER_PATTERN}\)"
        )
        for fact in self.daily_timeline:
            points = coverage[fact["encounter_id"], fact["fact_no"]]
            points |= {
                (name, "")
                for name in self.meanings_in(text.words(fact["fact"])) & SECTIONS
            }
            lab = lab_pattern.fullmatch(fact["fact"])
            if lab and not float(lab[4]) <= float(lab[2]) <= float(lab[5]):
                points.add(("lab", f"{lab[1].lower()} ({lab[3]})"))
        return coverage

    @cached_property
    def resolve_stamp_dates(self):
        resolved = []
        timestamped_events = [
            event for event in self.attach_date_context if event["timestamp"]
        ]
        for events in group_rows(timestamped_events, "document_id").values():
            best_path = find_min_cost_timestamps(
                events, events[0]["filed_at"], exhaustive=len(events) <= 12
            )
            for event, (timestamp, choice) in zip(events, best_path, strict=True):
                days_moved = (timestamp - event["timestamp"]).days
                resolved.append(
                    event
                    | {
                        "timestamp": timestamp,
                        "choice": choice,
                        "days_moved": days_moved,
                    }
                )
        return resolved

    def passages(self, shingle_size):
        passages, shingle_sources = [], {}
        for document in sorted(self.current, key=filing):
            words, word_spans = text.words(document["text"]), find_word_spans(
                document["text"]
            )
            document_id, encounter_id = (
                document["document_id"],
                document["encounter_id"],
            )
            starts = (
                range(len(words) - shingle_size + 1) if encounter_id is not None else ()
            )
            source_ids = [
                shingle_sources.setdefault(
                    (encounter_id, *words[pos : pos + shingle_size]), document_id
                )
                for pos in starts
            ]
            for source_id, run in groupby(starts, source_ids.__getitem__):
                first, *rest = run
                start = word_spans[first][0]
                end = word_spans[first + len(rest) + shingle_size - 1][1]
                row = {"word_no": first + 1, "words": len(rest) + shingle_size}
                row |= {
                    "start_offset": start,
                    "end_offset": end,
                    "source_document_id": source_id,
                }
                if source_id != document_id:
                    passages.append(
                        document | row | {"passage": document["text"][start:end]}
                    )
        return passages

    @cached_property
    def copied_passages(self):
        return self.passages(10)

    def marked_facts(self, passages):
        records_by_doc, passages_by_doc = (
            group_rows(r, "document_id") for r in (self.build_chronology, passages)
        )
        for fact in self.daily_timeline:
            records = records_by_doc[fact["document_id"]]
            start = sum(
                len(r["content"])
                for r in records
                if r["segment_no"] < fact["segment_no"]
            )
            for sentence in text.sentences(fact["content"]):
                start = fact["text"].index(sentence, start)
                if sentence == fact["fact"]:
                    break
                start += len(sentence)
            offsets = [
                start + offset
                for span in find_word_spans(fact["fact"])
                for offset in span
            ]
            enclosing_passages = [
                (passage["end_offset"], passage["source_document_id"])
                for passage in passages_by_doc.get(fact["document_id"], ())
                if offsets
                and passage["start_offset"] <= offsets[0]
                and offsets[-1] <= passage["end_offset"]
            ]
            _, source_id = max(enclosing_passages, default=(0, None))
            yield fact | {
                "copied": bool(enclosing_passages),
                "source_document_id": source_id,
            }

    @cached_property
    def placements(self):
        """Estimate each document's timestamp from the other dated documents in its encounter."""
        documents = []
        for records in group_rows(self.build_chronology, "document_id").values():
            document, timestamps = records[0], values(records, "timestamp")
            valid_timestamps = [
                ts
                for ts in timestamps
                if ts <= document["filed_at"] and document["encounter_id"]
            ]
            anchor_time = max(valid_timestamps, default=None)
            documents.append(
                document | {"time": anchor_time, "undated": not timestamps}
            )
        anchors = group_rows(
            [d for d in sorted(documents, key=filing) if d["time"]], "encounter_id"
        )
        placements = []
        for document in documents:
            encounter_anchors, latest = (
                anchors.get(document["encounter_id"], ()),
                document["filed_at"],
            )
            preceding = [
                anchor
                for anchor in encounter_anchors
                if filing(anchor) < filing(document)
            ]
            following = [
                anchor
                for anchor in encounter_anchors
                if filing(anchor) > filing(document)
            ]
            earliest = min(
                values(preceding, "time"), default=latest - datetime.timedelta(30)
            )
            estimate, *_ = *values(preceding[-1:] + following[:1], "time"), latest
            placements.append(
                document
                | {
                    "previous_document_id": (
                        preceding[-1]["document_id"] if preceding else None
                    )
                }
                | {
                    "next_document_id": (
                        following[0]["document_id"] if following else None
                    )
                }
                | {"earliest": earliest, "latest": latest}
                | {"placed_at": sorted([earliest, estimate, latest])[1]}
            )
        return placements

    @cached_property
    def place_undated_records(self):
        return [document for document in self.placements if document["undated"]]

    @cached_property
    def correct_written_timelines(self):
        def iter_matches(claim, day, facts):
            for fact in facts:
                is_other_day = fact["day"] != day
                max_edits = 0 if is_other_day else len(claim) // 3
                sizes = range(
                    max(1, len(claim) - max_edits), len(claim) + max_edits + 1
                )
                for size, start in product(sizes, range(len(fact["tokens"]))):
                    ngram = fact["tokens"][start : start + size]
                    if (
                        len(ngram) == size
                        and len(set(claim).difference(ngram)) <= max_edits
                    ):
                        if (edits := text.edit_distance(claim, ngram)) <= max_edits:
                            yield edits, is_other_day, fact[
                                "fact_no"
                            ], -size, start, ngram, fact

        timeline = [
            fact | {"tokens": tokens(fact["fact"])} for fact in self.daily_timeline
        ]
        facts_by_encounter = group_rows(timeline, "encounter_id")
        corrections = []
        for row in self.verify_timeline:
            if row["verdict"] not in ("unsupported", "no_records"):
                continue
            claim, encounter_facts = tokens(
                row["statement_text"]
            ), facts_by_encounter.get(row["encounter_id"], ())
            if not (
                best_match := min(
                    iter_matches(claim, row["stated_day"], encounter_facts),
                    default=None,
                )
            ):
                null_fields = dict.fromkeys(
                    ("edits", "stated", "documented", "fact_no", "day", "fact")
                )
                corrections.append(row | null_fields | {"verdict": "no_match"})
                continue
            edits, is_other_day, *_, ngram, fact = best_match
            for end in (0, -1):
                while claim and ngram and claim[end] == ngram[end]:
                    del claim[end], ngram[end]
            diff = {"stated": " ".join(claim), "documented": " ".join(ngram)}
            only_numbers_differ = (
                len({re.sub("[0-9.]+", "#", side) for side in diff.values()}) == 1
            )
            conditions = {
                "wrong_day": is_other_day,
                "punctuation": not edits,
                "wrong_figure": only_numbers_differ,
            }
            verdict = next(
                (name for name, applies in conditions.items() if applies), "wrong_words"
            )
            corrections.append(row | fact | diff | {"verdict": verdict, "edits": edits})
        return corrections

    def consensus(self, iterations):
        all_claims = [
            claim for claims in self.header_values.values() for claim in claims
        ]
        claims = [
            claim | {"trust": 1}
            for claim in once(all_claims, "document_id", "field", "value")
        ]
        by_field = group_rows(claims, "encounter_id", "field")
        by_document = group_rows(claims, "document_id")
        for _ in range(iterations):
            for field_claims in by_field.values():
                total_trust = sum(values(field_claims, "trust"))
                for value_claims in group_rows(field_claims, "value").values():
                    confidence = sum(values(value_claims, "trust")) / total_trust
                    for claim in value_claims:
                        claim.update(confidence=confidence, documents=len(value_claims))
            for document_claims in by_document.values():
                for claim in document_claims:
                    claim["trust"] = fmean(values(document_claims, "confidence"))
        resolved = []
        for field_key, field_claims in by_field.items():
            max_confidence = max(values(field_claims, "confidence"))
            top_claims = [
                claim
                for claim in field_claims
                if max_confidence - claim["confidence"] <= 1e-6
            ]
            chosen = max(
                top_claims, key=lambda claim: (claim["filed_at"], claim["value"])
            )
            resolved.append(
                chosen
                | {
                    "value": str(chosen["value"]),
                    "rivals": len(once(field_claims, "value")) - 1,
                }
                | {"unclear": len(once(top_claims, "value")) > 1}
                | {"overrules": chosen["value"] != self.chosen_value(*field_key)}
            )
        return resolved

    @cached_property
    def header_consensus(self):
        return self.consensus(10)

    @cached_property
    def best_records(self):
        """Return a function that ranks an encounter's records matching any phrase by BM25 score."""
        records = [
            r | {"words": text.words(r["content"])} for r in self.build_chronology
        ]
        padded_texts = [f" {' '.join(record['words'])} " for record in records]
        avg_length = fmean(len(record["words"]) for record in records) if records else 0

        @cache
        def compute_weights(phrase):
            find_matches = re.compile(f"(?= {re.escape(phrase)} )").findall
            postings = [
                (r, len(find_matches(s)))
                for r, s in zip(records, padded_texts)
                if f" {phrase} " in s
            ]
            idf = math.log(
                1 + (len(records) - len(postings) + 0.5) / (len(postings) + 0.5)
            )
            postings_with_norms = [
                (r, tf, 1.2 * (0.25 + 0.75 * len(r["words"]) / avg_length))
                for r, tf in postings
            ]
            rows = [
                r | {"weight": idf * 2.2 * tf / (tf + k)}
                for r, tf, k in postings_with_norms
            ]
            return group_rows(
                [row | {"phrase": phrase} for row in rows], "encounter_id"
            )

        def search(encounter_id, phrases):
            matches = [
                row
                for phrase in sorted(set(phrases))
                for row in compute_weights(phrase).get(encounter_id, ())
            ]
            scored = [
                rows[0]
                | {
                    "score": sum(values(rows, "weight")),
                    "phrases": values(rows, "phrase"),
                }
                for rows in group_rows(matches, "position").values()
            ]
            scored.sort(key=lambda hit: (-round(hit["score"], 6), hit["position"]))
            return [hit | {"rank": rank} for rank, hit in enumerate(scored, 1)]

        return search

    @cached_property
    def search_phrases(self):
        hits = []
        for request in self.validate_requests:
            phrases = text.words(request["question"])
            for mention in self.terms_in(request["question"]):
                start = mention["word_no"] - 1
                length = len(mention["term"].split(" "))
                phrases[start : start + length] = [mention["term"]] * length
            top_hits = self.best_records(request["encounter_id"], phrases)[:3]
            hits += [request | hit for hit in top_hits if request["encounter_id"]]
        return hits

    @cached_property
    def unknown_chains(self):
        chain_rows = []
        mentions_by_doc = group_rows(self.extract_mentions, "document_id")
        for document in self.current:
            mentions = mentions_by_doc.get(document["document_id"], ())
            gaps = zip(
                [0, *values(mentions, "end_offset")],
                [*values(mentions, "start_offset"), None],
            )
            for line in re.split(
                "[\r\n]", "\n".join(document["text"][a:b] for a, b in gaps)
            ):
                for chain_tokens in find_token_chains(line):
                    chain = line[chain_tokens[0][0] : chain_tokens[-1][1]]
                    if any(mask != "N" for *_, mask in chain_tokens) or re.search(
                        "[0-9]:[0-9]", chain
                    ):
                        layout_suffix = "".join(
                            line[a[1] : b[0]] + b[2] for a, b in pairwise(chain_tokens)
                        )
                        *_, preceding_word = "", *text.words(line[: chain_tokens[0][0]])
                        row = {
                            "lead": preceding_word,
                            "layout": chain_tokens[0][2] + layout_suffix,
                            "chain": chain,
                        }
                        chain_rows.append(document | row)
        return chain_rows

    @cached_property
    def discover_stamp_layouts(self):
        undated_ids = set(values(self.undated_records, "document_id"))
        return [
            rows[0]
            | {"occurrences": len(rows), "documents": len(once(rows, "document_id"))}
            | {
                "undated_documents": len(
                    undated_ids.intersection(values(rows, "document_id"))
                )
            }
            | {"example": min(values(rows, "chain"))}
            for rows in group_rows(self.unknown_chains, "lead", "layout").values()
        ]

    def ratings(self, get_vector):
        extract_terms = cache(
            lambda content: set(values(self.terms_in(content), "term"))
        )
        passages = group_rows(self.load_vector_collection, "encounter_id")
        metrics = []
        for request in self.embedded_requests:
            candidates = (
                passages.get(request["encounter_id"], ()) if request["has_id"] else ()
            )
            query_vector = get_vector(request, "question")
            distances = [
                round(cosine_distance(query_vector, get_vector(p, "passage")), 6)
                for p in candidates
            ]
            ranking = sorted(
                zip(
                    distances,
                    values(candidates, "record_id"),
                    values(candidates, "passage"),
                )
            )
            query_terms = extract_terms(request["question"])
            if ranks := [
                rank
                for rank, hit in enumerate(ranking, 1)
                if extract_terms(hit[2]) & query_terms
            ]:
                metrics.append(
                    request
                    | {
                        "candidates": len(candidates),
                        "relevant": len(ranks),
                        "first_rank": ranks[0],
                    }
                    | {"found": sum(rank <= 3 for rank in ranks)}
                    | {
                        "average_precision": fmean(
                            n / rank for n, rank in enumerate(ranks, 1)
                        )
                    }
                )
        return metrics

    @cached_property
    def evaluate_retrieval(self):
        return self.ratings(lambda row, _: row["embedding"])
