"""Builders for small test deliveries. All subjects, records and malformed text are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cohortloom.domains.encounters import FOLLOW_UP_QUESTION, INTENSIVE_CARE
from cohortloom.domains.lab_results import ADMISSION_CATEGORY, LAB_LIMITS
from cohortloom.domains.symptoms import (
    ACUTE_ILLNESS_CATEGORY,
    AT_ADMISSION,
    CLINICAL_DIAGNOSIS,
    HISTORY_CATEGORY,
)
from cohortloom.domains.vital_signs import ADMISSION_CATEGORIES, VITAL_LIMITS
from cohortloom.operators import joins
from cohortloom.sources.schemas import SCHEMAS

HOT_SUBJECT_ID = "STZANOR-000-00000000"

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def force_large_data_paths(monkeypatch) -> None:
    """Disable broadcast joins, treat keys with over ten rows as hot and force bitmap collisions."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 10)
    monkeypatch.setattr(joins, "FILTER_WORDS", 8)


def write_table(path: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Write rows as Parquet, with defaults for omitted record, rule and study IDs and entry time."""
    records = [
        {
            "rec_id": row_number,
            "rule_id": row_number,
            "studyid": row.get("usubjid", "")[:7].upper(),
            "entered_at": datetime(2021, 1, 1),
            **row,
        }
        for row_number, row in enumerate(rows, 1)
    ]
    schema = pa.schema(
        [(column, _ARROW_TYPES[dtype]) for column, dtype in SCHEMAS[table].items()]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_delivery(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write a complete delivery, creating empty tables for any that are not provided."""
    for table in SCHEMAS:
        write_table(folder / f"{table}.parquet", table, tables.get(table, ()))
    return str(folder)


def rules(vocabulary: str, *entries: tuple[int, str, str, str, str]) -> list[dict]:
    """Build rule table rows from (pass_no, tested, match_kind, pattern, label) tuples."""
    columns = ("pass_no", "tested", "match_kind", "pattern", "label")
    return [
        {"vocabulary": vocabulary, **dict(zip(columns, entry))} for entry in entries
    ]


EDGE_CASE_RULES = rules(
    "SA",
    (7, "term", "exact", "PING", "PONG"),
    (7, "term", "exact", "PONG", "PING"),
    (1, "term", "regex", "FI.VRE|^PYREX", "FEVER"),
    (1, "term", "regex", "PYREXIA", "SHADOWED"),
    (2, "term", "regex", "HIV", "AIDS/HIV"),
    (3, "category", "regex", "^COMPLIC", "LATE (ANY)"),
    (3, "term", "exact", "FEVER", "Fièvre - high"),
    (3, "term", "exact", "DÉMENCE", "DEMENTIA"),
) + rules(
    "IN",
    (1, "category", "exact", "TUBE", "IMV"),
    (2, "term", "exact", "IMV", "INVASIVE VENTILATION"),
    (2, "term", "regex", "NIV", "NON-INVASIVE VENTILATION"),
    (2, "term", "regex", "O[2X]( ?MASK)?", "OXYGEN THERAPY"),
    (5, "category", "regex", "DRUG", "I.V. DRUGS, 'OTHER'"),
)

_ANSWERS = ["Y"] * 5 + ["N"] * 5 + ["U", "", None, "y", "N "]
_DAYS = [None, None, -3.0, 0.0, 1.0, 1.0, 1.0, 2.0, 3.0, 4.0, 5.0, 7.0, 8.0, 4000.0]
_MALFORMED_NUMBERS = [
    None,
    "",
    " ",
    "<5",
    "37,5",
    "99F",
    "NaN",
    "Inf",
    "1e999",
    "7.",
    "-0",
    "5\n",
    ".",
]
_ETHNICITIES = [
    "Véloran (x)",
    "A - B / C",
    "a /b,c-d",
    "N/A",
    "NA",
    "",
    None,
    "Sørvik",
    "(a(b))",
]
_EDGE_CASE_OUTCOMES = [
    "Death on discharge",
    "Transferred to another unit",
    "Died ",
    "Unknown",
    "",
    None,
]
_PERIODS = ["STAY", "", "AT HOSPITAL ADMISSION"] * 3 + [
    "BEFORE HOSPITAL ADMISSION",
    None,
]
_ILLNESSES = ["Asthma", "a.b `c`, ${d}", "Pregnancy", "(aside only)"]
_SYMPTOMS = [
    "pyrexia",
    "Sore throat",
    "Ear pain",
    "Asymptomatic",
    "Shivers",
    "it's; a\\b",
    "Ping",
]
_RARE_TERMS = [
    None,
    "",
    "fièvre",
    "fièvre",
    "démense",
    "dementai",
    "COVID-19 symptoms",
    "山地",
]
_TREATMENTS = [
    "IMV",
    "niv",
    "Knives",
    "O2",
    "Tracheostomy",
    "Zinc / iron-rich",
    "",
    None,
    "IMV ",
]


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all twelve tables for 400 subjects; in most, one hot key has a third of the rows."""
    rng = random.Random(seed)
    choice = rng.choice
    studies = ["STARVEL"] * 6 + ["STBOMIK", "STBOMIK", "STDELVO", "stbomik"]
    subjects = [
        f"{choice(studies)}-001-{i:04d}{choice(['', '', ' '])}" for i in range(397)
    ]
    subjects += ["", "ST", HOT_SUBJECT_ID]

    def make_rows(subject_ids: Sequence[str], **column_values: Sequence) -> list[dict]:
        rec_ids = rng.sample(
            range(-len(subject_ids), len(subject_ids)), len(subject_ids)
        )
        rows = [
            {
                "rec_id": rec_id,
                "usubjid": usubjid,
                "entered_at": datetime(2021, 1, 1)
                + timedelta(hours=rng.randrange(17_000)),
                **{column: choice(values) for column, values in column_values.items()},
            }
            for rec_id, usubjid in zip(rec_ids, subject_ids)
        ]
        return rows + rng.sample(rows, len(rows) // 25)

    def make_skewed_ids(n_rows: int) -> list[str]:
        return [
            HOT_SUBJECT_ID if i % 3 == 0 else choice(subjects) for i in range(n_rows)
        ]

    def make_numeric_strings(*boundary_values: float) -> list[str | None]:
        typical_values = [f"{rng.uniform(0, 130):.1f}" for _ in range(60)]
        return [
            *typical_values,
            *(f" {value} " for value in boundary_values),
            *_MALFORMED_NUMBERS,
        ]

    dates = [
        date(2019, 12, 27) + timedelta(days)
        for days in (*range(8), 35, 371, 736, 1096, 1097)
    ]
    terms = (
        [(term, HISTORY_CATEGORY) for term in _ILLNESSES] * 12
        + [(term, AT_ADMISSION) for term in _SYMPTOMS] * 12
        + [
            (term, category)
            for term in (
                *_SYMPTOMS[:3],
                *_RARE_TERMS,
                CLINICAL_DIAGNOSIS,
                'a "long"\nnote ' * 40,
            )
            for category in (
                HISTORY_CATEGORY,
                AT_ADMISSION,
                ACUTE_ILLNESS_CATEGORY,
                choice([None, "COMPLICATIONS"]),
            )
        ]
    )
    symptom_history = make_rows(
        make_skewed_ids(13_000),
        term=terms,
        samodify=[""] * 20 + [None, "FEVER", "Ear pain"],
        sapresp=["Y", "", None],
        saoccur=_ANSWERS,
        sastdy=_DAYS,
        satpt=["ADMISSION", "FOLLOW-UP", "", None],
    )
    return {
        "demographics": make_rows(
            subjects[20:] + subjects[-15:-5],
            rfstdtc=[*dates, None, date(2023, 1, 8), date(2031, 1, 1)],
            age=[
                None,
                float("nan"),
                -1,
                0,
                4.99,
                9.99,
                10,
                45,
                64,
                64.5,
                65,
                90,
                119.9,
                120,
                121,
            ],
            ageu=["YEARS"] * 9 + ["MONTHS", "DAYS", "years", None],
            sex=["M", "F", "M", "F", "m", None],
            ethnic=_ETHNICITIES,
            country=["XAA", "XBB", "XCC", "XDD", "ZZZ", "", None],
        ),
        "microbiology": make_rows(
            make_skewed_ids(900),
            mbtstdtl=["DETECTION", "DETECTION", "IDENTIFICATION", None],
            mbtestcd=["CRONAVIR", "SARSCOV2", "FLUA", None],
            mbstresc=["POSITIVE", "NEGATIVE", "NO", "CORONAVIRIDAE", "positive", None],
        ),
        "reproductive": make_rows(
            make_skewed_ids(200), rptestcd=["PREGIND", None], rpstresc=_ANSWERS
        ),
        "vital_signs": make_rows(
            make_skewed_ids(9_000),
            vstestcd=[*VITAL_LIMITS, "OTHER", None],
            vscat=[*ADMISSION_CATEGORIES * 3, "DAILY", None],
            vsstresn=make_numeric_strings(
                -1, 0, 1, 3, 5, 18.5, 20.4, 30, 44, 60, 100, 250, 300, 301
            ),
            vso2src=["", None, "Room Air", "OXYGEN THERAPY", "unknown", "ROOM_AIR"],
            vsdy=_DAYS,
        ),
        "lab_results": make_rows(
            make_skewed_ids(5_000),
            lbdy=_DAYS,
            lbtestcd=[*LAB_LIMITS, "crp", None],
            lbcat=[ADMISSION_CATEGORY, "DAILY", None],
            lborres=make_numeric_strings(
                -1, 0, 100, 100.1, 105, 500, 2000, 2001, 100_000, 100_001
            ),
        ),
        "dispositions": make_rows(
            subjects[:-30] + subjects[:10],
            dsterm=["Death", "DIED", "Discharged", "alive"] * 3 + _EDGE_CASE_OUTCOMES,
            dsstdy=_DAYS,
        ),
        "encounters": make_rows(
            make_skewed_ids(1_300),
            hoterm=[FOLLOW_UP_QUESTION, "Ward stay", None],
            hodecod=[INTENSIVE_CARE] * 4 + ["HOSPITAL", None],
            hooccur=_ANSWERS,
            hody=_DAYS,
            hostdy=_DAYS,
            hoendy=_DAYS,
        ),
        "symptom_history": [
            {**row, "saterm": row["term"][0], "sacat": row["term"][1]}
            for row in symptom_history
        ],
        "interventions": make_rows(
            make_skewed_ids(7_000),
            intrt=_TREATMENTS * 20 + [f"rarity {i}" for i in range(40)],
            inpresp=["Y"] * 8 + ["", None],
            inevintx=_PERIODS,
            inoccur=_ANSWERS,
            incat=["", None] * 6 + ["TUBE", "OLD DRUGS", HISTORY_CATEGORY],
            inmodify=["", None] * 6 + ["Steroids"],
            indur=[None, "", "P3D", "ca. 4 d.", "P1DT12H", "-2", "0.5", ".", "ongoing"],
            instdy=_DAYS,
            inendy=_DAYS,
            indy=_DAYS,
        ),
        "country_names": [
            {"alpha_3": "XAA", "name": "Tavu People's Maritime Republic"},
            {"alpha_3": "XBB", "name": "Republic of Bebe", "common_name": "Bebe"},
            {"alpha_3": "XCC", "name": "Bebe"},
            {"alpha_3": "XDD", "name": "Dedeland", "common_name": ""},
        ],
        "country_indicators": [
            {"iso3c": "XAA", "income": "Low income", "region": "North"},
            {"iso3c": "XBB", "income": "High income", "region": None},
            {"iso3c": "XCC", "income": "Aggregates", "region": "Aggregates"},
            {"iso3c": "ZZZ", "income": "Low income", "region": "South"},
        ],
        "term_rules": EDGE_CASE_RULES,
        "chart_terms": make_rows(
            make_skewed_ids(300),
            vocabulary=["SA", "SA", "IN", "IN", "other"],
            category=["", None, "NSAIDS", "INVASIVE VENTILATION "],
            term=[
                "Anosmia",
                "Anosmai",
                "Remdesivr",
                "Tuberculossis",
                "Zinc",
                *_RARE_TERMS,
            ],
        ),
    }
