"""Generate small study datasets for tests. All patients, values and malformed text are synthetic."""

from __future__ import annotations

import datetime
import random
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from prodrome import FIBROSIS_STUDY

TARGET_COLUMNS = (
    "i420 j841 j849 k501 k509 k746 k758 l905 l910 m349 n182 n183 n184 n185 n189".split()
)
# Deliberately unsorted, of varying length, and too numerous to fit in a single bitmask word.
NON_TARGET_COLUMNS = [
    "z9",
    "n19",
    "n180",
    "i421",
    "k050",
    *(f"{letter}{n:03d}" for letter in "dcba" for n in range(1, 17)),
]
INDICATORS = NON_TARGET_COLUMNS[:30] + TARGET_COLUMNS + NON_TARGET_COLUMNS[30:]
POPULATION_COLUMNS = "f_31_0_0 f_21022_0_0 f_21022_10_0 f_21022_2_0 f_6142_0_1 f_6142_0_10 f_6142_0_2 f_7_0_0".split()
STATIC_COLUMNS = ["f_31_0_0", "f_21022_0_0", "f_6142_0_1", "f_7_0_0"]

HOT_PATIENT = "100"
EDGE_CASE_IDS = [
    *(
        " 7",
        "7 ",
        "07",
        "7.0",
        "7",
        "NA",
        "#1",
        " ",
        "a,b",
        'say "x"',
        "two\nlines",
        "cr\rlf\r\n",
        "null",
        "back\\",
    ),
    *(
        "P",
        "p",
        "\t",
        '"',
        "\N{LATIN SMALL LETTER E WITH ACUTE}",
        "e\N{COMBINING ACUTE ACCENT}",
    ),
    *("\N{HALFWIDTH WHITE CIRCLE}", "\N{GRINNING FACE}", "\N{BYTE ORDER MARK}7"),
]
EDGE_CASE_DATES = [
    *(
        None,
        "",
        "NA",
        "2015",
        "2015-3",
        " 2015-3-4 ",
        "\t2015-03-04",
        "2015-03-04\n",
        "2015-02-29",
        "2016-2-29",
    ),
    *(
        "0000-01-01",
        "0001-01-01",
        "0999-1-1",
        "1582-10-10",
        "9999-12-31",
        "02015-03-04",
        "12015-3-04",
        "+2015-03-04",
    ),
    *(
        "2015-03-04 10:11:12",
        "2015-03-04T23:59:59",
        "2015-03-04T24:00:00",
        "2015-03-04T10:11",
        " 04/03/2015 ",
    ),
    *(
        "31/04/2015",
        "4/3/2015",
        "20150304",
        "00000101",
        "２０１５-03-04",
        "2015–03–04",
        'illegible, see "card"\n2',
    ),
]
EDGE_CASE_FLAGS = [
    *(
        None,
        "",
        "NA",
        "yes",
        "inf",
        "nan",
        "1.0",
        " 1 ",
        "+1",
        "1.",
        ".9",
        "1.9",
        "-0.9",
        "-1",
        "2",
        "1e0",
        "10E-1",
    ),
    *(
        "1f",
        "1d",
        "0x1",
        "\t1",
        "1\r",
        "1e400",
        "2147483647",
        "2147483648",
        "-2147483648",
        "\N{FULLWIDTH DIGIT ONE}",
    ),
]
EDGE_CASE_NUMBERS = [
    None,
    float("nan"),
    float("inf"),
    float("-inf"),
    -0.0,
    0.0,
    -1.0,
    -7.0,
    0.1,
    1e-7,
    12345678.9,
]

_KEY_FIELDS = [("eid", pa.string()), ("event_dt", pa.string())]
_FLAG_FIELDS = [(flag, pa.string()) for flag in FIBROSIS_STUDY.flags]
_CODE_FIELDS = [(name, pa.int8()) for name in INDICATORS]
_LINE_FIELDS = [
    ("file_name", pa.string()),
    ("line_no", pa.int64()),
    ("line_text", pa.string()),
]
SCHEMAS = {
    "visits": [
        *_KEY_FIELDS,
        *_CODE_FIELDS,
        *((name, pa.float64()) for name in STATIC_COLUMNS),
    ],
    "new_visits": [*_KEY_FIELDS, ("batch_no", pa.int32()), *_CODE_FIELDS],
    "outcomes": [("row_seq", pa.int64()), *_KEY_FIELDS, *_FLAG_FIELDS],
    "new_outcomes": [
        ("row_seq", pa.int64()),
        ("batch_no", pa.int32()),
        *_KEY_FIELDS,
        *_FLAG_FIELDS,
    ],
    "population": [
        ("population_id", pa.string()),
        *((name, pa.float64()) for name in POPULATION_COLUMNS),
    ],
    "visit_csv": _LINE_FIELDS,
    "outcome_csv": _LINE_FIELDS,
    "disease_codes": [
        ("list_name", pa.string()),
        ("disease", pa.string()),
        ("icd_code", pa.string()),
    ],
}


def write_study(folder: Path, **tables: list[tuple]) -> str:
    """Write the study tables as Parquet files. Omitted tables are written empty."""
    for name, fields in SCHEMAS.items():
        schema = pa.schema(fields)
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema),
            folder / f"{name}.parquet",
            row_group_size=200,
        )
    return str(folder)


def write_edge_case_study(folder: Path, seed: int = 0) -> str:
    """Write a study with edge-case IDs, dates, flags and numbers, skewed so one patient has a third of the visits."""
    generator = _EdgeCaseRowGenerator(seed)
    visits = [
        (*row, *generator.static_on_visit(row[0])) for row in generator.visits(900)
    ]
    return write_study(
        folder,
        visits=visits + visits[:40] + [visits[-1]] * 150,
        new_visits=[
            (eid, event_dt, generator.random.randint(1, 4), *codes)
            for eid, event_dt, *codes in generator.visits(200)
        ]
        * 2,
        outcomes=[
            (-1, HOT_PATIENT, "2019-01-01", *"0010000"),
            *generator.outcomes(260),
        ],
        new_outcomes=[
            (row_seq, generator.random.randint(1, 4), *rest)
            for row_seq, *rest in generator.outcomes(60)
        ],
        population=[
            (eid, *values)
            for eid, values in generator.population.items()
            if generator.random.random() < 0.85
        ],
        visit_csv=generator.visit_files(),
        outcome_csv=generator.outcome_files(),
        disease_codes=[
            *(
                ("main", "CKD", code)
                for code in (
                    "N18.2",
                    "N18.2",
                    "N182",
                    "N18",
                    "n18.3",
                    "N18.4 ",
                    "A.0.0.1",
                )
            ),
            *(
                ("broad", disease, code)
                for disease in ("CKD", "MASH")
                for code in ("Z9", "N19", "N18.0", "K74.6")
            ),
            ("unmatched", "MASH", ""),
        ],
    )


class _EdgeCaseRowGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.ids = [str(number) for number in range(8, 100)] + EDGE_CASE_IDS
        start = datetime.date(2015, 1, 1)
        self.days = [
            start + datetime.timedelta(offset)
            for offset in (*range(0, 2555, 73), 1460, 1461, 1490, 1640)
        ]
        self.population = {
            eid: [
                *(
                    self._rarely(EDGE_CASE_NUMBERS, self.random.gauss(50, 9), 0.4)
                    for _ in POPULATION_COLUMNS[1:]
                ),
                None,
            ]
            for eid in (*self.ids, HOT_PATIENT, "", "only here")
        }

    def visits(self, n_rows: int) -> list[tuple]:
        ids = [self._id() for _ in range(n_rows)] + [HOT_PATIENT] * (n_rows // 3)
        return [(eid, self._date(self.days[:-8]), *self._indicators()) for eid in ids]

    def static_on_visit(self, eid: str | None) -> list[float | None]:
        values = dict(zip(POPULATION_COLUMNS, self.population.get(eid, ())))
        return [
            self._rarely(EDGE_CASE_NUMBERS, values.get(name), 0.03)
            for name in STATIC_COLUMNS
        ]

    def outcomes(self, n_rows: int) -> list[tuple]:
        row_seqs = self.random.sample(range(n_rows), n_rows)
        return [
            (row_seq, self._id(), self._date(self.days[18:26]), *self._flags())
            for row_seq in row_seqs
        ]

    def visit_files(self) -> list[tuple]:
        default_header = "eid,event_dt,B002,A001,N182,I421,31.0.0,6142.0.1"
        headers = {
            "a": default_header,
            "a.csv": "6142.0.1,\tA001 , event_dt,N18,n182,a001,site,,disease,line_no,it's `odd`,31.0.0,eid",
            "sub/é 1%.csv": default_header,
            "keys only": "event_dt,eid",
            "twice": default_header + ", A001,A001,31.0.0",
            "wrong case": "EID,event_dt,A001",
            "blank header": "",
            "null header": None,
        }
        return self._files(
            headers,
            lambda: self._rarely(EDGE_CASE_FLAGS, self.random.choice("001"), 0.2),
        )

    def outcome_files(self) -> list[tuple]:
        default_header = ",".join(["eid", "event_dt", *FIBROSIS_STUDY.names])
        headers = {
            "b": default_header,
            "b.csv": " , ".join(reversed(default_header.split(","))),
            "": default_header + ",site,ckd",
            "lower": default_header.lower(),
            "short": "eid,event_dt,MASH,MASH",
        }
        return self._files(
            headers,
            lambda: self._rarely(EDGE_CASE_FLAGS, self.random.choice("0000001"), 0.05),
        )

    def _files(
        self, headers: dict[str, str | None], generate_value: Callable[[], str | None]
    ) -> list[tuple]:
        lines = [("no header", 2, "eid,event_dt"), ("no header", 3, "8,2015-01-01")]
        for file_name, header in headers.items():
            lines.append((file_name, 1, header))
            for line_no in (*range(2, 60), 64, 25_000, 25_001, 25_003):
                eid = self.random.choice([*self.ids[:25], *EDGE_CASE_IDS[:10], ""])
                keys = {"eid": eid, "event_dt": self._date(self.days[:5])}
                fields = [
                    keys.get(name.strip(), generate_value())
                    for name in (header or "").split(",")
                ]
                text = ",".join(field or "" for field in fields).replace("\n", "")
                malformed_lines = [None, "", " ", text[:-4], text + ",", header]
                lines.append(
                    (file_name, line_no, self._rarely(malformed_lines, text, 0.1))
                )
        return self.random.sample(lines, len(lines))

    def _id(self) -> str | None:
        return self._rarely([None, ""], self.random.choice(self.ids), 0.03)

    def _date(self, dates: list[datetime.date]) -> str | None:
        return self._rarely(
            EDGE_CASE_DATES, self.random.choice(dates).isoformat(), 0.12
        )

    def _flags(self) -> list[str | None]:
        flags = ["0"] * len(FIBROSIS_STUDY.flags)
        # Never select the last disease here, so its dataset has controls but almost no cases.
        flags[self.random.randrange(len(flags) - 1)] = self._rarely(
            EDGE_CASE_FLAGS, "1", 0.15
        )
        if self.random.random() < 0.05:
            flags[:3] = self.random.choice(
                [("2", "-1", "0"), ("1", "1", "-1"), ("1", "0", "1")]
            )
        return [self._rarely(EDGE_CASE_FLAGS, flag, 0.02) for flag in flags]

    def _indicators(self) -> list[int | None]:
        common_codes = self.random.sample(INDICATORS[:8], self.random.randrange(3))
        active_codes = {
            *common_codes,
            *self.random.sample(INDICATORS, self.random.choice([0, 0, 1, 2])),
        }
        return [
            self._rarely([None, 2, -1], int(name in active_codes), 0.003)
            for name in INDICATORS
        ]

    def _rarely(self, edge_cases: list, default, probability: float):
        return (
            self.random.choice(edge_cases)
            if self.random.random() < probability
            else default
        )
