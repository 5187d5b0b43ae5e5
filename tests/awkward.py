"""Edge-case test data for a small site.

All data is synthetic, including names, patient IDs, clinical text and malformed cells. Texts are
randomly assembled from fragments that exercise boundary conditions, and the data is skewed so that
one encounter holds about a third of the rows.
"""

import datetime
import random

import pyarrow as pa
import pyarrow.parquet as pq

STRINGS = pa.list_(pa.string())
VECTOR = pa.list_(pa.float32())
MOMENT = pa.timestamp("us")
ID_FIELDS = {"document_id": "string", "mrn": "string", "encounter_id": "string"}
SCHEMAS = {
    "encounter_documents": ID_FIELDS
    | {"content": STRINGS, "doc_type": "string", "filed_at": MOMENT},
    "exported_documents": ID_FIELDS | {"content": "string"},
    "discharge_summaries": {"row_id": "int64", "filename_encounter_id": "string"}
    | dict.fromkeys(("history", "findings", "provider_notes", "created_by"), "string")
    | {"page_count": "int32", "updated_at": MOMENT},
    "passage_vectors": dict.fromkeys(("record_id", "encounter_id", "passage"), "string")
    | {"embedding": VECTOR, "added_at": MOMENT},
    "question_requests": {
        "request_id": "int64",
        "encounter_id": "string",
        "question": "string",
    }
    | {"embedding": VECTOR, "asked_at": MOMENT},
    "draft_statements": {"statement_id": "int64", "encounter_id": "string"}
    | {"stated_day": "date32", "statement_text": "string"},
    "draft_findings": {"finding_id": "int64"}
    | dict.fromkeys(("encounter_id", "category", "description"), "string"),
    "coder_assignments": {"assignment_id": "int64"}
    | dict.fromkeys(("encounter_id", "category", "code"), "string")
    | {"coded_at": MOMENT},
    "clinical_terms": {"term": "string", "kind": "string"},
    "code_list": dict.fromkeys(
        ("code", "code_system", "description", "parent_code"), "string"
    ),
    "coding_rules": {"rule_id": "string", "rule_text": "string", "see_also": STRINGS},
    "cue_phrases": {"cue": "string", "meaning": "string"},
}

LONG_STAY_ENCOUNTER_ID = "4000017"
ENCOUNTER_IDS = [
    None,
    "",
    "7",
    "07",
    "7 ",
    "10",
    "9/2",
    'a,"b"\r\nc',
    "%41",
    "\xe9\U0001f642",
    "\uff21",
]
PATIENT_IDS = [None, "", "7", "P1", "P2", "P3", "p3", "P4"]

TIMESTAMP_SAMPLES = """
Date: 2024-03-05 Time: 14:30;date\xa0:2024-3-6;Date: 2024-03-10\rTIME : 2:30:00;Date: 2024-02-30
Date: 2024-03-05 Age;Time: 10:30;time:7:5:3 pm;Time: 24:00;Time: 9:15 PMs;Time: 9:15 AM\xe9;9:15PM
12:00 AM;12:00 pm;0:10 AM;0:10 PM;14:30 PM;13:00 AM;123:45 pm;7:60 AM;2024/03/05 08:15:30.250
2024/3/7 8:15;2024/03/06 23:59:60;12024/03/051;2024/03/15 Age 0;2024/03/15 agent;0000/01/01
5/3/2024;3/5/2024 1:00 AM;3/25/2024 22:10;13/13/2024;29/2/2024;29/2/2023;5/3/2023;1/1/0001
5/3/2024\u2003AGE:;5/3/2024 9:00 Age;05-03-2024;6-3-2024age;1-2-3-2024;2024-03-05;3/11/2024 1:30
Order Date 05-03-2024-09:45;order date\t9-3-2024-25:00;Order Date 05-03-2024;Validation: 5/3/2024
Collection: 5/3/2024 10:28AM;Collection : 4/3/2024 1:00;Receiving:10/3/2024 03:55:19AM
Validation: 10/3/2024 1:21;Date of visit on 1/1/2024 (dd/mm): 7/3/2024 9:00 pm;Date of visit
Time of Admission: 9:40PM;Time of Admission: 9:40;Date of Discharge: 2024/03/09 10:00:00
"""
HEADER_FIELD_SAMPLES = """
Name: Ann Example;NAME : ann example;Name:;Name: \xa0;Surname: X;MRN:P1;mrn: P2: old;Gender: F
DOB: 29/2/2000 Age 24;dob:2000/02/29;DOB: 1-3-2000;DOB: 31/31/2000;DOB: 1/1/2025;ID No: Z1
Nationality:\tNowhere;Dept/Unit: Ward A;Dept/Unit: \U0001f642;Dept/Unit: \uff21
Date of Admission: 2024/03/04;Date of Admission: 4/3/2024;Date of Admission: 2024/02/28
Date of Admission: 2024/03/20;Date of Discharge: 2024/03/09;Date of Discharge: 2024/03/25
Date of Discharge: soon;Treating Physician: Dr Example;Rx: Abcin 20 mg daily for 7 days;rx: Solo
Rx: Defol 2.5mcg for 12345 days;Rx: Abcin 5 mLs;Rx:  ;Rx: Two  5 mg;Na = 140 mmol/L (135-145)
NA = 150.5 mmol/L (135-145);Na = 4,2 mmol/L;Na = 130 mmol/L;K = 3 % (4-2);a = b = 1 x;K  = 1 (1-2)
"""
SENTENCES = """
Acute heart failure.;No heart failure!;Possible failure to thrive?;History of heart-failure
heart failure to thrive;No signs of flu but heart block.;Flu, no biopsy.;Influenza.;FLU flu Flu.
Previous stent, possible no flu;Brought in with S\xd6R syndrome.
\u0130x pain.;\u039f\u0394\u039f\u03a3.
Biopsy done.;Stent placed.;H/O heart block.;H/O biopsy.;Block heart.;No no-reflow.;Level was 4.2.
Discharged home.;Follow-up in 2 weeks;Culture sent.\u2028;Said "it's 50% {ok}" \\n;# Heading;\u200b
e\u0301 \U0001f642;...;?
"""
TERMS = {
    "diagnosis": "heart failure;Acute heart failure;HEART-FAILURE;failure to thrive;heart;flu;"
    "stent;heart block;block heart;S\xf6r syndrome;no reflow;"
    "\u0130x pain;\u03bf\u03b4\u03bf\u03c2;--;flu flu",
    "procedure": "biopsy;stent;biopsy ",
}
CUES = {
    "negated": "no;NO;no signs of",
    "uncertain": "possible;?",
    "historical": "history of;H/O;previous",
    "history": "history of;brought in;flu",
    "results": "level was;culture;mmol/L",
    "discharge_status": "discharged",
    "recommendations": "follow up;Rx",
}
CODES = [
    ("H", "icd", "Heart", None),
    ("H1", "icd", "Failure, heart", "H"),
    ("H10", "icd", "Heart failure", "H1"),
    ("H11", "icd", "Acute heart failure, acute", "H1"),
    ("H2", "icd", "Heart block", "H"),
    ("F", "icd", "Flu", "missing"),
    ("F1", "icd", "Fly", "F"),
    ("X1", "icd", None, "X2"),
    ("X2", "icd", "?", "X3"),
    ("X3", "icd", "a", "X1"),
    ("X4", "icd", "\u0130x pain", "X4"),
    ("B", "achi", "Biopsy of skin", None),
    ("S", "achi", "Stent placement", "X1"),
]
RULES = [
    ("R1", "Code heart failure first. Heart heart.", ["R2", "R2", None, "gone"]),
    ("R2", None, ["R3"]),
    ("R3", "Code flu.", ["R1", "R3", "R4"]),
    ("R4", "Code a stent or biopsy once.", None),
    ("R10", "Code FLU", []),
    ("R5", "Code acute block.", ["R6"]),
    ("R6", "Code pain to thrive, heart.", ["R1"]),
    ("R7", "Code no syndrome.", ["R5"]),
]
MALFORMED_CELLS = r"""
[];[ ];[,];[;];[1, 2];[None];['a', None];[['a']];[see 5/3/2024];['a''b'];['a',];['a',,];['open]
[b'a'];['\x4'];['\u12'];['\U00110000'];['\N{NO SUCH}'];['\N{DEGREE SIGN}\101\q\xe9\U0001f642']
 ['a'];['a'] ['b'];["it's" , '"'];NULL;['\\'];['\\\'']
"""


def _split_samples(samples):
    return samples.strip("\n").replace("\n", ";").split(";")


class _SiteGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.topics = [[self.random.gauss(0, 1) for _ in range(64)] for _ in range(5)]

    def encounter(self):
        regular_id = f"E{self.random.randrange(12)}"
        return self.pick([LONG_STAY_ENCOUNTER_ID, self.pick(ENCOUNTER_IDS), regular_id])

    def moment(self):
        """Return a random timestamp. Many are exactly a day apart, and some fall in a DST gap."""
        start = self.pick(
            [
                (2023, 12, 31),
                (2024, 3, 9, 2, 30),
                (2024, 7, 1),
                (2024, 9, 29),
                (2024, 11, 2),
            ]
        )
        offset = datetime.timedelta(
            days=self.random.randrange(4), microseconds=self.pick([0, 0, 1])
        )
        return datetime.datetime(*start) + offset

    def text(
        self, pools=(TIMESTAMP_SAMPLES, HEADER_FIELD_SAMPLES, SENTENCES, SENTENCES)
    ):
        separators = [
            " ",
            " ",
            " ",
            "\n",
            "\n",
            "\n",
            "\r\n",
            " | ",
            "",
            "\xa0",
            ". ",
            "\x0c",
        ]
        count = self.random.randrange(9)
        return "".join(
            self.pick(_split_samples(self.pick(pools))) + self.pick(separators)
            for _ in range(count)
        )

    def prose(self):
        return self.pick([None, " \u3000", *(self.text([SENTENCES]) for _ in range(5))])

    def vector(self):
        topic = self.pick(self.topics)
        invalid_vectors = [None, [], topic[:63], [0.0] * 64, [-0.0] * 64]
        invalid_vectors += [
            [value, *topic[1:]]
            for value in (None, float("nan"), float("inf"), -float("inf"))
        ]
        noisy_vectors = [
            [x + self.random.gauss(0, 0.5) for x in topic] for _ in range(5)
        ]
        return self.pick(
            [self.pick(invalid_vectors), topic, [2 * x for x in topic], *noisy_vectors]
        )

    def repeated(self, rows):
        """Given rows with unique keys, duplicate 10% of them and shuffle the result."""
        rows = [*rows, *self.random.sample(rows, len(rows) // 10)]
        return self.random.sample(rows, len(rows))

    def documents(self):
        rows = []
        for i in range(150):
            for filed_at in sorted(
                {self.moment() for _ in range(self.pick([1, 1, 1, 3]))}
            ):
                chunks = [
                    self.pick([None, "", *(self.text() for _ in range(6))])
                    for _ in range(3)
                ]
                content = self.pick([None, [], [" \n"], chunks[:1], *[chunks] * 12])
                doc_type = self.pick([None, "", "lab", "note"])
                mrn = self.pick([self.pick(PATIENT_IDS), f"Q{i // 2}"])
                rows.append(
                    (str(i), mrn, self.encounter(), content, doc_type, filed_at)
                )
        early_ts = datetime.datetime(2024, 3, 5)
        late_ts = datetime.datetime(2024, 10, 1)
        rows.append(("moved", "P9", "emptied", ["5/3/2024 Flu."], "note", early_ts))
        rows.append(("moved", "P9", "filled", ["5/3/2024 Flu."], "note", late_ts))
        for i in range(12):
            report = f"Order Date 9-3-2024-{i}:00 Collection: 9/3/2024 3:00 "
            report += f"Receiving: 10/3/2024 {i}:30 Validation: 11/3/2024 0:{i}"
            rows.append((f"lab{i}", "P1", "E2", [report], "lab", early_ts))
        long_sentence = "brought in with flu and heart block then " * 20 + "no stent"
        long_sentence = long_sentence.replace("heart block", "heart blick", 1)
        rows += [
            (document_id, None, "E1", [long_sentence], None, early_ts)
            for document_id in ("endless", "again")
        ]
        rows.append(("quiet", None, "silent", None, None, early_ts))
        return self.repeated(rows)

    def export(self, document):
        document_id, mrn, encounter_id, content = document[:4]
        chunks = [chunk for chunk in content or () if chunk is not None]
        space_separated = f"[{' '.join(map(ascii, chunks))}]"
        cells = [
            repr(chunks),
            repr(chunks),
            repr(content),
            space_separated,
            repr(chunks)[:-3] + "]",
        ]
        cell = self.pick(
            [
                *cells,
                self.text(),
                None,
                *self.random.sample(_split_samples(MALFORMED_CELLS), 4),
            ]
        )
        return (
            self.pick([None, "withdrawn", *[document_id] * 12]),
            mrn,
            encounter_id,
            cell,
        )

    def statement(self, statement_id, document):
        document_text = " ".join(filter(None, document[3] or ()))
        start = self.random.randrange(len(document_text) + 1)
        excerpt = document_text[start : start + self.pick([1, 2, 5, 12, 30])]
        statement_text = self.pick(
            [excerpt, excerpt, excerpt.upper(), f" {excerpt}\t", "%", ".*", "_", None]
        )
        day = self.pick(
            [None, *(datetime.date(2024, 3, day) for day in (4, 5, 5, 5, 9))]
        )
        return statement_id, document[2], day, statement_text

    def tables(self):
        documents = self.documents()
        categories = ["principal", "additional", "supplemental", "procedure"]
        descriptions = [
            *";".join(TERMS.values()).split(";"),
            "Failure, HEART",
            "hart failur",
            "b",
            None,
        ]
        codes = [*(code for code, *_ in CODES), "h1", None]
        passages = {
            (f"p{self.random.randrange(400)}", self.moment()): (
                self.encounter(),
                self.prose(),
                self.vector(),
            )
            for _ in range(600)
        }
        return {
            "encounter_documents": documents,
            "exported_documents": self.repeated(
                [self.export(row) for row in documents[:200]]
            ),
            "discharge_summaries": self.repeated(
                [
                    (
                        (n - 3) * 5000,
                        self.encounter(),
                        self.prose(),
                        self.prose(),
                        "note",
                        None,
                        1,
                        self.moment(),
                    )
                    for n in range(40)
                ]
                + [(99, "blank", " ", None, "note", "x", None, self.moment())]
            ),
            "passage_vectors": self.repeated(
                [
                    (record_id, *row, added_at)
                    for (record_id, added_at), row in passages.items()
                ]
            ),
            "question_requests": self.repeated(
                [
                    (
                        n,
                        self.pick(
                            [
                                self.encounter(),
                                self.encounter(),
                                f"\u2003{LONG_STAY_ENCOUNTER_ID}\n",
                                "blank",
                            ]
                        ),
                        self.pick(
                            [self.prose(), self.text(), "Any flu?", "why " * 200]
                        ),
                        self.vector(),
                        self.moment(),
                    )
                    for n in range(150)
                ]
            ),
            "draft_statements": self.repeated(
                [self.statement(n, self.pick(documents)) for n in range(1500)]
            ),
            "draft_findings": self.repeated(
                [
                    (
                        n,
                        self.encounter(),
                        self.pick([*categories, "Other", None]),
                        self.pick(descriptions),
                    )
                    for n in range(150)
                ]
            ),
            "coder_assignments": self.repeated(
                [
                    (
                        n,
                        self.encounter() or "gone",
                        self.pick(categories),
                        self.pick(codes),
                        self.moment(),
                    )
                    for n in range(80)
                ]
            ),
            "clinical_terms": [
                (term, kind) for kind in TERMS for term in TERMS[kind].split(";")
            ],
            "code_list": CODES,
            "coding_rules": RULES,
            "cue_phrases": [
                (cue, meaning) for meaning in CUES for cue in CUES[meaning].split(";")
            ],
        }


def build_arrow_table(name, rows):
    """Convert tuples to an Arrow table using the schema of the named input table."""
    schema = pa.schema(SCHEMAS[name].items())
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_site(output_dir, tables):
    """Write all input tables as Parquet. Tables missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            build_arrow_table(name, tables.get(name, ())),
            f"{output_dir}/{name}.parquet",
        )
    return str(output_dir)


def generate_edge_case_tables(seed=0):
    return _SiteGenerator(seed).tables()


def make_document_rows(texts, encounter_id="E", start=datetime.datetime(2024, 12, 1)):
    """Build one document row per text, filed a minute apart, with IDs prefixed by the encounter."""
    return [
        (
            f"{encounter_id}{n}",
            "P",
            encounter_id,
            [text],
            None,
            start + datetime.timedelta(minutes=n),
        )
        for n, text in enumerate(texts)
    ]
