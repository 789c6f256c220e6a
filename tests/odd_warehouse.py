"""Generate a small test warehouse of edge-case rows.

All data is synthetic, including the chat turns and corrupted files.
Texts are built from a small set of fragments to produce overlapping, nested and adjacent matches.
"""

import json
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from needlemill.sources.tables import SCHEMAS

BOM = "\N{BYTE ORDER MARK}"
ACCENT = "\N{COMBINING ACUTE ACCENT}"
ASTRAL = "\N{COMPASS}"
NO_BREAK = "\N{NO-BREAK SPACE}"
LINE_SEPARATOR = "\N{LINE SEPARATOR}"
LARGE_ID = 2**40

DNA = ["A", "C", "G", "T", "TA", "TATATA", "CAGCAG", "CCTG", "ACGT", "AAAA"]
INVALID_DNA_FRAGMENTS = ["N", "acgt", "\r\n", "ß"]
PROSE = [
    *[
        "the",
        "he",
        "tion",
        "enen",
        ".D",
        ".Th",
        ".",
        "T",
        "retry, ",
        " WARN ",
        "Q",
        "QQQQQ",
    ],
    *[
        " ",
        "\n",
        "_",
        "7",
        "é",
        f"e{ACCENT}",
        ASTRAL,
        'a,"b"',
        "\\",
        "null",
        "\0",
        "[[",
        "a.b",
    ],
]
MOTIFS = {
    "dna": [
        "TA",
        "TATA",
        "ATAT",
        "AA",
        "AAAAA",
        "ACGT",
        "CAGCAGCAG",
        "GC",
        "AN",
        "acgt",
        "TA\n",
    ],
    "prose": [
        "he",
        "the",
        "e",
        " ",
        ".\n",
        "\n ",
        ASTRAL,
        'a,"b"',
        "\\",
        "null",
        "\0",
        "a.b",
    ],
    None: [None, "", "TA", "\r\n", "retry, retry", "never to be found here"],
}
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<float>": pa.list_(pa.float32()),
}
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "[]",
    '{"algorithm": "kmp"}',
    '{"dfa": {"transitions": {"0": {"a": 1}}',
    '{"dfa": {"transitions": {}}} trailing',
    '{"dfa": {"transitions": {}}}, {"dfa": {"transitions": {}}}',
    '[{"dfa": {"transitions": {}}}]',
    "{'dfa': {'transitions': {}}}",
    '{"dfa": {"transitions": []}}',
    '{"dfa": {"transitions": {"zero": {}}}}',
    '{"dfa": {"transitions": {"0": {"a": "1"}}}}',
    '{"dfa": {"transitions": {}, "states": 1.5}}',
    '{"dfa": {"transitions": {}, "transition_types": {"0": {"a": 1}}}}',
    '{"algorithm": 7, "dfa": {"transitions": {}}}',
    '{"patterns": [["TA"]], "dfa": {"transitions": {}}}',
    BOM + '{"dfa": {"transitions": {}}}',
]
UNUSUAL_BODIES = [
    '{"dfa": {"transitions": {}}}',
    '{"patterns": [], "pattern": "TA", "dfa": {"states": 0, "transitions": {"0": null}}}',
    '{"pattern_map": {"1": "x", "1": "T"}, "other": [{}], "dfa": {"states": 9, "states": 2, '
    '"transitions": {"0": {"A": 2}, "0": {"T": 2, "T": 1, "C": 1, "C": null}, "1": {"A": 2}}, '
    '"transition_types": {"0": {"T": "failure", "T": "success"}, "7": {"A": "success"}}, '
    '"accepting_states": [1, 1, null], "alphabets": ["T", "T", null], "initial_state": 0}}',
]


def write_table(path, name, rows):
    columns = (column.split() for column in SCHEMAS[name].split(", "))
    schema = pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in columns])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_warehouse(folder, seed=1):
    generator = EdgeCaseRowGenerator(seed)
    for name in SCHEMAS:
        rows = list(getattr(generator, name)())
        generator.shuffle(rows)
        write_table(f"{folder}/{name}.parquet", name, rows)


class EdgeCaseRowGenerator(random.Random):
    """Seeded row generator with one method for each table in SCHEMAS."""

    SET_IDS = [1, 2, 3, 4, 5, 6, 7, 8, -9, LARGE_ID]

    def text(self, fragments, max_fragments=25):
        return "".join(self.choices(fragments, k=self.randint(0, max_fragments)))

    def any_text(self, max_fragments=25):
        return self.text(
            self.choice([DNA, DNA, DNA + INVALID_DNA_FRAGMENTS, PROSE]), max_fragments
        )

    def or_null(self, value, null_probability=0.1):
        return None if self.random() < null_probability else value

    def time(self, max_intervals=40):
        """Return a random timestamp at 15-minute granularity to force ties; some hit a DST gap."""
        return datetime(2025, 3, 9) + timedelta(
            minutes=15 * self.randint(0, max_intervals)
        )

    def motifs(self):
        entries = (
            (kind, pattern) for kind, patterns in MOTIFS.items() for pattern in patterns
        )
        return [(motif_id, *motif) for motif_id, motif in enumerate(entries)]

    def pattern_sets(self):
        return [
            (1, "panel", "ACGTN", "aho-corasick", False),
            (2, "panel", "", None, None),
            (3, "single", "TTACG", "kmp", True),
            (4, None, None, "kmp", False),
            (5, "narrow", "AT", None, True),
            (6, "prose", None, "KMP", None),
            (7, "holes", None, None, False),
            (10, "no entries", "AC", "kmp", None),
            (11, "nothing at all", None, None, None),
            (LARGE_ID, "single", None, "kmp", None),
        ]

    def patterns(self):
        patterns_by_set = {
            1: [*(f"TA{self.text(DNA, 3)}" for _ in range(12)), "TA" * 9, "TA" * 20],
            2: ["CAGCAG", "AGCA", "CAG", "CAG"],
            3: ["TTGTTT", None, "xyz", "TATA"],
            4: ["AACAAA", "CA"],
            5: ["TA", "CAG", "AT"],
            6: ["the", "he", " ", f"e{ACCENT}", ASTRAL],
            7: ["A", None, "", "AA", "T"],
            8: ["", None],
            -9: ["GTCA", "TCT", "TC"],
            LARGE_ID: [None, "TA"],
        }
        entries = (
            (set_id, pattern)
            for set_id, patterns in patterns_by_set.items()
            for pattern in patterns
        )
        return [(i * 3 - 20, *entry) for i, entry in enumerate(entries)]

    def pattern_edits(self):
        patterns = ["TA", "A", "CAG", "AGC", "TAT", "he", "N", "", None]
        edits = [
            (edit_id, self.choice([*self.SET_IDS[:7], 99]), self.choice(patterns))
            + (self.random() < 0.5, self.time(400))
            for edit_id in range(70)
        ]
        ties = [(70 + i, 7, "T", bool(i), datetime(2025, 3, 10)) for i in (0, 1)]
        return edits + ties + self.sample(edits, 8)

    def pattern_files(self):
        lines = [*DNA[3:], "", "\t", f"{NO_BREAK}the\x1f", "# he", 'a,"b"', "\\"]
        lines += [f"{BOM}TA", ASTRAL, f"a{LINE_SEPARATOR}b", "he\fhe", "\x85e "]
        fragments = [line + end for line in lines for end in ("\n", "\r\n", "\r")]
        contents = [None, "", " \r\n\n", "TA", 'a,"b"\r\\\re\r\0', "A\nC\nG\nT"]
        contents += [self.text(fragments, 12) for _ in range(5)]
        return [(i, f"lists/{i}.txt", content) for i, content in enumerate(contents)]

    def texts(self):
        fragments_by_kind = {
            "dna": [DNA, DNA, DNA + INVALID_DNA_FRAGMENTS],
            "prose": [PROSE],
            None: [PROSE + DNA],
        }
        samples = [
            ("dna", text)
            for text in (None, "", "A" * 90, "TA" * 45, "TA" * 45, "GTCATCT")
        ]
        for kind in self.choices(list(fragments_by_kind), [5, 3, 1], k=60):
            samples.append((kind, self.text(self.choice(fragments_by_kind[kind]))))
        for i, (kind, text) in enumerate(samples):
            yield (
                i - 3 if i < 50 else LARGE_ID + i,
                (
                    1
                    if i == 3
                    else self.or_null(self.choice([*self.SET_IDS, 7, 5, 10, 11, 99]))
                ),
                kind,
                self.choice(["intake", "intake", "Intake", "", None]),
                text,
                self.or_null(
                    "amber" if kind == "dna" else self.choice(["jade", "cobalt"]), 0.3
                ),
                self.or_null(self.time()),
                self.time(900) if i % 7 else datetime(2025, 3, 10),
            )

    def text_files(self):
        fasta_fragments = [*DNA, "\n", "\r\n", "\r", "\n>TA he\n", "\n>\n", ">"]
        contents = [
            None,
            b"",
            b"TA\xff",
            b"TA\xc0\x80",
            b"TA\xed\xa0\x80",
            b"TA\xe2\x82",
            b"",
        ]
        contents += [
            f"{BOM}>first\nTAT\nATA\n>last".encode(),
            f"{BOM * 2}>TA\r\r\nA".encode(),
        ]
        contents += [
            self.text(self.choice([fasta_fragments, PROSE, DNA]), 40).encode()
            for _ in range(15)
        ]
        self.shuffle(contents)
        paths = ["a b.fa", "ü.fa", "c.fa", "d.txt", "D.txt", "e.fa.gz", "f.fa", "g.log"]
        return [
            (n, self.choice(paths), content, self.time(3))
            for n, content in enumerate(contents)
        ]

    def chunks(self):
        stream_texts = {stream_id: self.any_text(40) for stream_id in range(6)}
        stream_texts |= {
            6: "",
            7: "TA" * 12 + "CAG" * 5 + "CCTG" * 4 + "Q" * 9 + "A" * 30,
        }
        stream_texts[LARGE_ID] = "".join(self.choices(DNA + ["N" * 60], k=260))
        rows = []
        for stream_id, text in stream_texts.items():
            offsets = sorted(
                self.choices(range(len(text) + 1), k=min(len(text) // 2, 30))
            )
            for seq, (start, end) in enumerate(
                zip([0, *offsets], [*offsets, len(text)])
            ):
                if (stream_id, seq) not in [(0, 0), (1, 7), (1, 8), (1, 15)]:
                    rows.append(
                        (
                            stream_id,
                            seq,
                            text[start:end] or self.or_null("", 0.5),
                            self.time(),
                        )
                    )
        rows += [(8, seq, "TAT", self.time()) for seq in (-5, -1, 0, 1, LARGE_ID)]
        return rows + self.sample(rows, 10)

    def automaton(self):
        n_states = self.randint(1, 7)
        symbols = ["A", "C", "G", "T", " ", ASTRAL]
        states = [*range(n_states)] * 6 + [-1, n_states]
        transitions = {
            str(state): {
                symbol: self.choice(states) for symbol in symbols if self.random() < 0.7
            }
            for state in sorted(set(self.choices(states, k=12)))
        }
        kinds = ["success"] * 5 + ["failure"] * 5 + ["other", None]
        document = {
            "algorithm": self.choice(["kmp", "aho-corasick", "KMP", None]),
            "pattern": self.or_null("TA", 0.7),
            "patterns": self.or_null(["TATA", "AT", "AT", "", None, "he"], 0.7),
            "dfa": {
                "states": self.or_null(n_states - 1),
                "alphabets": self.or_null(self.sample(symbols, 5)),
                "transitions": transitions,
                "transition_types": self.or_null(
                    {
                        state: {s: self.choice(kinds) for s in row}
                        for state, row in transitions.items()
                    }
                ),
                "initial_state": self.or_null(self.choice(states)),
                "accepting_states": self.or_null(self.choices(states, k=2)),
            },
            "fail_functions": self.or_null(
                self.choices([0, 0, 1], k=self.randint(0, 8)), 0.3
            ),
            "pattern_map": self.or_null(
                {str(n): self.choice(DNA) for n in range(4)}, 0.3
            ),
        }
        return json.dumps(
            document, indent=self.choice([None, 2]), ensure_ascii=self.random() < 0.5
        )

    def saved_automata(self):
        bodies = [
            *(self.automaton() for _ in range(14)),
            *UNUSUAL_BODIES,
            *MALFORMED_BODIES,
        ]
        return [(i, f"automata/{i}.json", body) for i, body in enumerate(bodies)]

    def automaton_calls(self):
        for call_id in range(600):
            yield (
                call_id,
                self.choice([0, 1, self.randint(0, 19), self.randint(-1, 16)]),
                self.choice(["lookup", "add_edge", "add_edge", "mark", "unmark"]),
                self.or_null(self.choice([0, 1, self.randint(-1, 7)])),
                self.choice(["A", "C", "G", "T", " ", ASTRAL, "a", "AC", "", None]),
                self.or_null(self.choice([0, self.randint(-1, 7)])),
                self.choice([None, "success", "failure"]),
            )

    def search_requests(self):
        pattern_lists = [
            ["TA", "ATA", "TA"],
            ["CAG", "T"],
            ["he", "the", ASTRAL],
            [],
            ["TA", None],
            [""],
        ]
        for request_id in range(160):
            pattern_sources = [
                self.choice(pattern_lists),
                self.randint(0, 11),
                self.randint(0, 19),
            ]
            text_sources = [
                self.any_text(),
                self.choice([3, self.randint(0, 24)]),
                self.randint(0, 9),
            ]
            for sources in (pattern_sources, text_sources):
                selected = self.sample(range(3), self.choices([0, 1, 2], [1, 20, 2])[0])
                sources[:] = [
                    value if n in selected else None for n, value in enumerate(sources)
                ]
            yield (
                request_id,
                *pattern_sources,
                *text_sources,
                self.choices([None, "kmp", "aho-corasick", ""], [9, 5, 5, 1])[0],
                self.choice(
                    [
                        None,
                        "",
                        "AT",
                        "ACGT",
                        *["".join(DNA + INVALID_DNA_FRAGMENTS + PROSE) + ">"] * 3,
                    ]
                ),
                self.choices([None, "text", "csv", "CSV"], [5, 5, 9, 1])[0],
            )

    def documents(self):
        texts = [
            None,
            "",
            "the the the the\nend",
            *(self.text(PROSE[:12], 60) for _ in range(8)),
        ]
        return [
            (doc_id, text, "en", "web", len(text or ""))
            for doc_id, text in enumerate(texts)
        ]

    def labels(self):
        return []

    def embeddings(self):
        return []

    def benchmark(self):
        return enumerate(
            ["the the", "the the", "the\nend", "enenenen", "", None, "absent"]
        )

    def pages(self):
        tags = [
            "<p>",
            "<pre>",
            "</p>",
            "<P>",
            "<a ",
            "<a>",
            "<script",
            "<!--",
            ASTRAL,
            "<",
        ]
        pages = [None, "", *(self.text(tags) for _ in range(5))]
        return [
            (page_id, f"page-{page_id}", html) for page_id, html in enumerate(pages)
        ]

    def conversations(self):
        turns = [
            (self.choice([0, 0, 1, 2]), self.or_null(self.randint(0, 12)))
            + (
                self.choice(["user", "assistant"]),
                self.or_null(self.text([*"then.DT", "en"], 4)),
            )
            for _ in range(150)
        ]
        return turns + self.sample(turns, 10)
