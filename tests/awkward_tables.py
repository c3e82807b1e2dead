"""Extend the smallest tables with edge cases: boundary values, nulls, ties and a hot key with a third of the rows.

All patients, texts and corrupted files in this module are synthetic test data.
"""

from datetime import UTC, datetime, timedelta
from itertools import cycle

import pyarrow as pa
import pyarrow.parquet as pq

NAN, INF = float("nan"), float("inf")
NOON = datetime(2025, 3, 1, 12, tzinfo=UTC)
REQUIRED = "KTAS_expert;Chief_complain;Diagnosis in ED"

NUMERIC_CELLS = [
    "12,5",
    " 12 ",
    ",5",
    "5.",
    "1e2",
    "+7",
    "-0",
    "02",
    "2,0",
    "\t3\x0b\n",
    "1.234,5",
    "10d",
    "0x1F",
    "nan",
]
NUMERIC_CELLS += [
    "inf",
    "1e400",
    "1e-400",
    "１２",
    "",
    " ",
    ".",
    "e5",
    "1_0",
    "3 ",
    "4\x00",
    None,
    "6,5",
    "1",
]
TEXTS = [
    "- Chest Pain!",
    "CHEST PAIN",
    "chest  pain",
    " fever　",
    "FİT Knee",
    "fièvre",
    "NA",
    "",
]
TEXTS += [
    None,
    " \t\n",
    "!!!",
    "a\r\nb ",
    "pain " * 3000 + "chest pain",
    "myocardial",
    "\u0085x\u0085",
    "복통",
]

FILE_CONTENTS = [
    b"",
    b"\xef\xbb\xbf",
    b"\n\r\n\n",
    REQUIRED.encode(),
    f"\n\r\n{REQUIRED}\r\n\r\n3;cough;cold".encode(),
    f"﻿{REQUIRED}\n2;true � mark;x\n{REQUIRED}\n".encode(),
    f"{REQUIRED};Age\n1;fièvre chest pain;grippe;77\n".encode("latin-1"),
    b"\xef\xbb\xbf" + f"{REQUIRED}\n1;caf\xe9;x\n".encode("latin-1"),
    f'{REQUIRED}\n"4";"a;b";"say ""ah"""\n5;"NA";""\n5; NA;None\n;;\n \n4\n4;a;b;c\n4;a;b;\n'.encode(),
    f"{REQUIRED}\n1;2;3;4\n".encode(),
    b'"KTAS_expert";"Chief_complain";"Diagnosis in ED";"odd;name"\n9;a;b;1e3\n2,5;a;b; -4 \n',
    b"ktas_expert;Chief_complain;Diagnosis in ED\n1;a;b\n",
    b"KTAS_expert;Age\n1;1e400\n2,0;3\n",
    f"{REQUIRED};SBP;Saturation;HR;RR;Age\n1;a;b;80;;;45;3\n2;a;b;;;;;2\n3;a;b;85;;;;40\n".encode(),
    f"{REQUIRED};SBP;HR;RR;Age\n1;a;b;80;150;45;3\n".encode(),
    (
        f"{REQUIRED};NRS_pain\n"
        + "".join(f"{n % 7};sore arm;sprain;{n % 11}\n" for n in range(400))
    ).encode(),
]

PROBS = [
    [0.2] * 5,
    [0.0] * 5,
    [-0.0, 0.0, 0, 0, 0],
    [0.1, 0.3, 0.6, 0.7, 1.0],
    [0.1, 0.1, 0.1, 0.35, 0.35],
    None,
]
PROBS += [
    [],
    [0.5, 0.5],
    [0.1] * 6,
    [0.1, None, 0.2, 0.3, 0.4],
    [NAN, 0, 0, 0, 1],
    [1.1, 0, 0, 0, 0],
    [INF] * 5,
]


def _extra_visits(base):
    cells, texts = cycle(NUMERIC_CELLS), cycle(TEXTS)
    numeric_columns = [
        "sex",
        "mental",
        "pain",
        "age",
        "nrs_pain",
        "sbp",
        "hr",
        "rr",
        "bt",
        "ktas_rn",
        "disposition",
    ]
    for n in range(500):
        yield {
            "record_id": 10**12 + n,
            "visit_id": None if n % 50 == 0 else 7,
            "site_id": None if n % 4 == 0 else 999,
            "updated_at": None if n % 3 == 0 else NOON + timedelta(days=100 + n % 2),
            "ktas_expert": next(cells) if n % 5 == 0 else str(n % 7),
            "chief_complain": next(texts),
            "diagnosis": TEXTS[n % 15],
            **{name: next(cells) for name in numeric_columns},
        }
    yield {"record_id": -1}
    yield base[0] | {
        "record_id": -2,
        "ktas_expert": "9",
        "updated_at": NOON + timedelta(days=400),
    }


def _extra_files(base):
    for n, content in enumerate([*FILE_CONTENTS, base[0]["content"]]):
        yield {
            "file_id": -n,
            "file_name": "same.csv",
            "delivered_at": NOON,
            "content": content,
        }


def _extra_requests(base):
    overrides = [
        {name: None} for name in base[0] if name not in ("request_id", "submitted_at")
    ]
    overrides += [{"bt": value} for value in (NAN, 25.0, 45.0, 45.01, 35.0, 39.0)]
    overrides += [{"chief_complain": text, "diagnosis": text} for text in TEXTS]
    overrides += [
        {"model_name": name}
        for name in ("with_text", "too_wide", "damaged", "tied", "huge", "General", "")
    ]
    overrides += [
        {"arrival_mode": "Other"},
        {"sex": "male"},
        {"sex": ""},
        {"pain": "No", "nrs_pain": 9},
    ]
    overrides += [
        {"age": 2**31 - 1},
        {"age": 4, "rr": 41},
        {"age": 120, "sbp": 0, "saturation": 100},
    ]
    for n, override in enumerate(overrides):
        yield base[n] | override | {"request_id": -1 - n}
    yield from [base[1]] * 200


def _extra_model_outputs(base):
    probs = cycle(PROBS)
    labels = cycle([None, 0, 1, 4, 5, 6, -3])
    for n in range(400):
        yield {
            "record_id": base[0]["record_id"] if n % 4 else 10**12 + n * 3,
            "model_name": ["forest", "forest", "a/b=c %20 é", "", "007"][n % 5],
            "scored_at": (
                datetime(1969, 12, 31, 23, 59, 59, 999999, UTC) if n % 9 == 0 else NOON
            ),
            "true_level": [1, 2, 3, 5, None, 0, 9, 2][n % 8],
            "probs": next(probs),
            "raw_label": next(labels),
        }
    for name, true_level, label in [
        ("one cell", 3, 3),
        ("never", 3, None),
        ("chance", 1, 4),
        ("chance", 4, 4),
    ]:
        yield {
            "record_id": -77,
            "model_name": name,
            "scored_at": NOON,
            "true_level": true_level,
            "raw_label": label,
        }


def _extra_feature_rows(base):
    for n in range(100):
        yield {"row_id": -1 - n * 10**15, "level": 2, "features": base[0]["features"]}
    yield {
        "row_id": 2**63 - 1,
        "level": 5,
        "features": [1e6 * value for value in base[1]["features"]],
    }


def _extra_trials(base):
    scores = [
        (1, 0.9),
        (1, 0.9),
        (1, NAN),
        (1, None),
        (2, 0.0),
        (2, -1.0),
        (3, None),
    ] + [(4, 0.5)] * 40
    for n, (search_id, score) in enumerate(scores):
        seconds = [1.5, NAN, None, INF][n % 4]
        yield base[0] | {
            "trial_id": -n,
            "search_id": -search_id,
            "f1_macro": score,
            "run_seconds": seconds,
        }


def _extra_curves(base):
    def make_point(trial_id, fold, round_no, value):
        return {
            "trial_id": trial_id,
            "fold": fold,
            "round_no": round_no,
            "log_loss": value,
            "error_rate": value,
        }

    for n in range(1, 9000, 7):
        yield make_point(-1, 0, n, 0.01 if n > 8900 else 1 / min(n, 8180))
    for n in range(1, 80):
        yield from (make_point(-2, fold, n, 0.1) for fold in (0, 1, 1, 2))
    yield from (
        make_point(-3, 0, 1, 0.5),
        make_point(-3, 0, 200, 0.4),
        make_point(-3, 0, 249, 0.4),
    )
    yield from (
        make_point(-4, 0, 1, 0.5),
        make_point(-4, 1, 1, NAN),
        make_point(-4, 0, 2, None),
        make_point(-5, 0, 1, INF),
    )


def _extra_models(base):
    def make_entry(key, weights, bias=(0.0,) * 5):
        return {"entry_key": key, "weights": weights, "bias": bias}

    entries_by_model = {
        "tied": [
            None,
            make_entry("model", [[1.0]] * 4 + [None]),
            make_entry("x", [[0.5, 1.0]] * 5),
            make_entry(None, [[1.0]] * 5),
        ],
        "huge": [make_entry("classifier", [[1e6 * level, -1e6] for level in range(5)])],
        "hollow": [
            make_entry("model", [[]] * 5),
            make_entry("model", []),
            make_entry("model", [[1.0]] * 5, [0.0]),
        ],
        "it's ${x}": [make_entry("model", [[float(level)] * 64 for level in range(5)])],
    }
    for n, (name, entries) in enumerate(entries_by_model.items()):
        yield {
            "artifact_id": 2**40 + n,
            "model_name": name,
            "saved_at": NOON,
            "entries": entries,
        }


def _extra_slots(base):
    latest_prep_id = max(slot["prep_id"] for slot in base)
    edge_cases = [
        ("numeric", "complaint_clean", None, 0.0, 1.0, 1.0),
        ("numeric", "age", None, None, 1.0, 0.0),
        ("numeric", "sbp", None, 1.0, None, 1.0),
        ("numeric", "hr", None, 1.0, 1.0, None),
        ("categorical", "sex", None, None, None, None),
        ("categorical", "age", "30", None, None, None),
        ("categorical", "diagnosis_clean", "", None, None, None),
        ("categorical", "sex", "it's \\ ${x}", None, None, None),
        ("embedding", "complaint_clean", None, None, None, None),
    ]
    columns = ("block", "source_column", "category", "fill_value", "center", "spread")
    for n, values in enumerate(edge_cases):
        yield {
            "prep_id": latest_prep_id,
            "slot": 48 + n,
            **dict(zip(columns, values, strict=True)),
        }


def _extra_codes(base):
    yield {"field": "mental", "code": 7, "label": "Agitated"}
    yield {"field": "sex", "code": 12, "label": "Won't say \\ ${x}"}


def _extra_thesaurus_rows(base):
    for lemma in ("PAIN", "Pain", "dull_ache", "dull ache", "knee"):
        yield {"sense_id": -1, "word_class": "n", "lemma": lemma}


EDGE_CASE_GENERATORS = {
    "ed_visits": _extra_visits,
    "visit_files": _extra_files,
    "triage_requests": _extra_requests,
    "model_outputs": _extra_model_outputs,
    "feature_rows": _extra_feature_rows,
    "search_trials": _extra_trials,
    "trial_rounds": _extra_curves,
    "saved_models": _extra_models,
    "saved_slots": _extra_slots,
    "code_labels": _extra_codes,
    "thesaurus": _extra_thesaurus_rows,
    "critical_cases": lambda base: [
        {"case_id": -1, "case_name": "all blank", "expected_level": 1}
    ],
}


def write_edge_case_tables(source_dir, target_dir):
    for name, generate_rows in EDGE_CASE_GENERATORS.items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = table.to_pylist()
        rows = [*generate_rows(rows), *rows]
        if name == "ed_visits":
            rows = [
                row | {"stay_min": None, "patients_per_hour": "0,1"} for row in rows
            ]
        interleaved = rows[::3] + rows[1::3] + rows[2::3]
        pq.write_table(
            pa.Table.from_pylist(interleaved, table.schema),
            f"{target_dir}/{name}.parquet",
        )
