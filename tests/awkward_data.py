"""Small synthetic tables with many ties, duplicates, nulls, malformed values and boundary cases."""

from __future__ import annotations

import csv
import io
import random
from datetime import UTC, date, datetime, timedelta

from wardhouse.datasets import DATASETS

SKEWED_PATIENT_ID = 1001
SKEWED_ENCOUNTER_ID = "ENC7"
PATIENT_IDS = [*range(1001, 1070), 2**40, -5]
INVALID_DATES = [
    "",
    "0000-01-01",
    "2023-02-29",
    "2020-1-5",
    " 2020-01-05",
    "2020-01-05\n",
    "2020-01-05 00:00:00",
    None,
]
INVALID_TIMESTAMPS = [
    "",
    "2025-03-01",
    "2025-03-01T08:00:00",
    "2025-03-01 24:00:00",
    "2025-03-01 23:59:60",
    "soon",
    None,
]
BOUNDARY_TIMESTAMPS = [
    "0001-01-01 00:00:00",
    "1969-12-31 23:59:59",
    "2025-03-09 02:30:00",
    "9999-12-31 23:59:59",
]
DIAGNOSES = (
    ["Asthma"] * 4
    + ["Burn"] * 3
    + ["Gout"] * 3
    + ["asthma", "Ödem", "\U0001f9b4", "\uff21", "", None]
)
SPECIAL_CHARS_NOTE = 'said "no",\tthen\\left\nearly '
UNITS = ["GENERAL"] * 4 + ["NEUROLOGY"] * 2 + [" GENERAL ", "Neuro-logy", "", None]
EDGE_CASE_COSTS = [
    None,
    float("nan"),
    float("inf"),
    float("-inf"),
    0.0,
    -9000.0,
    0.004,
    250_000.0,
]
FEED_START = datetime(2026, 1, 1, tzinfo=UTC)


class EdgeCaseData:
    """Row generator for all seven tables, deterministic for a given seed."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def tables(self) -> dict[str, list[tuple]]:
        return {
            "patients": self.with_repeats([self.patient() for _ in range(130)]),
            "encounters": self.with_repeats(
                [self.encounter(datetime(2025, 8, 20), 260) for _ in range(1500)]
            ),
            "treatments": self.with_repeats([self.treatment() for _ in range(1200)]),
            "patient_updates": self.feed([self.patient() for _ in range(250)]),
            "encounter_updates": self.feed(
                [self.encounter(datetime(2025, 12, 31), 14, 120) for _ in range(350)]
            ),
            "treatment_updates": self.feed([self.treatment(120) for _ in range(350)]),
            "csv_lines": self.archive(),
        }

    def mostly(
        self, default: object, edge_cases: list, edge_case_rate: float = 0.12
    ) -> object:
        return (
            self.pick(edge_cases) if self.random.random() < edge_case_rate else default
        )

    def with_repeats(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.random.choices(rows, k=len(rows) // 10)
        self.random.shuffle(rows)
        return rows

    def patient(self) -> tuple:
        contact_id = self.random.randrange(25)
        return (
            self.mostly(self.pick(PATIENT_IDS), [SKEWED_PATIENT_ID] * 5 + [None], 0.25),
            self.pick(["Ana", " ANA ", "Bo", "Émi", "émi", "", None]),
            self.pick(["Oak", "Elm, Jr.", None]),
            self.pick(["M", "F", "F", "female", " m ", "U", "", None]),
            self.mostly(
                self.pick(
                    [
                        "1980-02-29",
                        "1986-01-01",
                        "1986-01-02",
                        "2026-01-01",
                        "2026-01-02",
                    ]
                ),
                INVALID_DATES,
            ),
            self.mostly(
                f"p{contact_id}@example.org",
                [f" P{contact_id}@Example.org", "n/a", "", None],
                0.4,
            ),
            self.mostly(
                f"555-010-{contact_id:04}",
                [f"+1 (555) 010 {contact_id:04} X12", "0", None],
                0.4,
            ),
            self.pick(
                ["PRIVATE", "PRIVATE", "MEDICARE", "self pay", "UNKNOWN", "", None]
            ),
            self.mostly(
                str(date(2025, 7, 1) + timedelta(days=self.random.randrange(120))),
                INVALID_DATES,
            ),
        )

    def encounter_id(self, num_ids: int) -> str:
        return f"ENC{self.random.randrange(num_ids)}"

    def encounter(self, start: datetime, half_days: int, num_ids: int = 1200) -> tuple:
        timestamp = start + timedelta(
            hours=12 * self.random.randrange(half_days),
            seconds=self.pick([0, 0, 0, 1, -1]),
        )
        return (
            self.mostly(
                self.encounter_id(num_ids), [SKEWED_ENCOUNTER_ID] * 6 + ["", None]
            ),
            self.mostly(
                self.pick(PATIENT_IDS), [SKEWED_PATIENT_ID] * 12 + [None, 9999], 0.4
            ),
            self.mostly(str(timestamp), INVALID_TIMESTAMPS + BOUNDARY_TIMESTAMPS, 0.08),
            self.mostly(
                self.pick(["INPATIENT", "EMERGENCY", "OUTPATIENT"]), ["inpatient", None]
            ),
            self.mostly(self.pick(DIAGNOSES), ["COVID-19", SPECIAL_CHARS_NOTE], 0.02),
            self.mostly(f"DR{self.random.randrange(9)}", ["dr1", "", None]),
            self.pick(UNITS),
            self.mostly(
                self.pick(["COMPLETED"] * 3 + ["IN_PROGRESS"] * 2 + ["CANCELLED"]),
                ["Canceled", "", None],
            ),
        )

    def treatment(self, num_ids: int = 1200) -> tuple:
        day = date(2025, 8, 20) + timedelta(
            days=self.mostly(self.random.randrange(150), [10, 11], 0.4)
        )
        return (
            self.mostly(
                f"TRT{self.random.randrange(num_ids)}", ["TRT1"] * 4 + ["", None]
            ),
            self.mostly(
                self.encounter_id(num_ids),
                [SKEWED_ENCOUNTER_ID] * 9 + ["enc7", "", None],
                0.4,
            ),
            self.mostly(self.pick(["SURGERY", "SURGERY", "MRI"]), ["x ray", None]),
            self.mostly(day, [None]),
            self.mostly(
                self.mostly(self.random.randrange(20_000, 90_000) / 100, [500.0], 0.4),
                EDGE_CASE_COSTS,
            ),
            self.mostly(
                self.pick(["COMPLETED"] * 3 + ["SCHEDULED"] * 2 + ["CANCELLED"]),
                ["IN_PROGRESS", "", None],
            ),
        )

    def feed(self, records: list[tuple]) -> list[tuple]:
        messages = []
        for update_id, record in enumerate(records, start=1):
            changed_at = FEED_START + timedelta(
                hours=12 * self.random.randrange(14), microseconds=self.pick([0, 0, 1])
            )
            delay = timedelta(seconds=self.pick([0, 5, 3600, 3600.5, 4 * 86_400]))
            messages.append((update_id, changed_at, changed_at + delay, *record))
        return self.with_repeats(messages)

    def archive(self) -> list[tuple]:
        """Generate CSV lines for four deliveries: valid, invalid keys, patients only, and an orphaned treatment."""
        invalid_lines_by_day = {
            1: {},
            2: {
                "patients": ["1.0,Bad", " 7,Id", "9" * 20, ",,,"],
                "encounters": ["E1,1", "#E1,1,x", " \t"],
            },
            4: {},
            7: {"treatments": ["T900,e1,MRI"]},
        }
        lines = [
            (date(2026, 1, 1), "doctors", "doctors.csv", line_no, "DR1")
            for line_no in (1, 2)
        ]
        for day, invalid_lines in invalid_lines_by_day.items():
            for dataset in DATASETS[:1] if day == 4 else DATASETS:
                records = [
                    self.line(self.delivered(dataset.name, record_id))
                    for record_id in range(1, 18 + day)
                ]
                header = ",".join(dataset.columns)
                lines_by_file = {
                    "_a b+ü=%41.csv": [
                        header,
                        *records[:8],
                        "",
                        "  ",
                        *invalid_lines.get(dataset.name, []),
                    ],
                    "0001": [self.pick(["", header.upper()]), *records[8:14]],
                    "headless.csv": [None, *records[14:]],
                    "empty.csv": [header],
                }
                for file_name, texts in lines_by_file.items():
                    numbered = [
                        (line_no, text)
                        for line_no, text in enumerate(texts, start=1)
                        if text is not None
                    ]
                    lines += [
                        (date(2026, 1, day), dataset.name, file_name, *line)
                        for line in numbered
                    ]
        self.random.shuffle(lines)
        return lines

    def delivered(self, dataset: str, record_id: int) -> list[str]:
        day = self.mostly(
            "2025-03-09", ["2025-3-9", "2025-02-30", "2025-03-09 ", ""], 0.2
        )
        if dataset == "patients":
            return [
                self.mostly(f"{record_id}", [f"+0{record_id}"]),
                " Ana ",
                "Elm, Jr.",
                "",
                day,
                "#",
                "\\",
                "PRIVATE",
                day,
            ]
        if dataset == "encounters":
            return [
                f"E{record_id}",
                "1",
                f"{day} 02:30:00",
                "INPATIENT",
                'a,\t"b"',
                "DR1",
                "GENERAL",
                "COMPLETED",
            ]
        cost = self.mostly(
            "10.5",
            ["1e3", "+.5", "7.", "NaN", "tbd", "$1,200.00", "1d", "0x10", ""],
            0.5,
        )
        return [
            f"T{record_id}",
            f"E{record_id}",
            "MRI",
            day,
            cost,
            ["COMPLETED", "CANCELLED", ""][record_id % 3],
        ]

    def line(self, fields: list[str]) -> str:
        buffer = io.StringIO()
        quoting = self.mostly(csv.QUOTE_MINIMAL, [csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting).writerow(
            self.mostly(fields, [fields[:2], [*fields, "extra", ""]])
        )
        return buffer.getvalue().rstrip("\r\n")
