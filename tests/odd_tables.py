"""Small test tables of edge-case rows. All patients and malformed lines are synthetic."""

import math
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa

from rarecast.settings import BOOSTING, FAMILIES, FOREST, LOGISTIC
from rarecast.sources.tables import COLUMN_TYPES, FEATURE_TYPES, RECORD_TYPES

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}
NULL_AND_NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]
# The last two values sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_WORK_TYPES = [
    "Other",
    'a "b", c.d',
    "tick`s\\",
    "two\r\nlines",
    "",
    "N/A",
    None,
    "ﬁ",
    "\U0001f69c",
]
HEADER = ",".join(RECORD_TYPES)


def table(rows, column_types):
    """Build an Arrow table from dict or tuple rows."""
    records = [
        row if isinstance(row, dict) else dict(zip(column_types, row)) for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema({name: ARROW_TYPES[dtype] for name, dtype in column_types.items()}),
    )


def make_patient(key, **overrides):
    """Return a default patient record with ``overrides`` applied."""
    defaults = [
        key,
        "Female",
        50.0,
        0,
        0,
        "Yes",
        "Office",
        "Urban",
        100.0,
        25.0,
        "never",
        0,
        1,
    ]
    return {**dict(zip(COLUMN_TYPES["patients"], defaults)), **overrides}


def patients_table(rows):
    return table(rows, COLUMN_TYPES["patients"])


def lines_table(files):
    """Build an export lines table from {file_id: lines}. A None entry skips that line number."""
    rows = [
        (file_id, line_no, line, file_id % 3)
        for file_id, lines in files.items()
        for line_no, line in enumerate(lines, 1)
        if line is not None
    ]
    column_types = {
        "file_id": "bigint",
        "line_no": "bigint",
        "line": "string",
        "clinic_id": "bigint",
    }
    return table(rows, column_types)


def _random_patient(rng, key):
    def sample_value(typical, edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.12 else typical

    age = rng.randrange(1, 95)
    return make_patient(
        key,
        gender=sample_value(
            rng.choice(["Male", "Female"]), ["Other", None, "male", "other"]
        ),
        age=sample_value(
            float(age),
            [-1.0, 0.0, 18.0, 45.0, 65.0, 99.9, 100.0, *NULL_AND_NON_FINITE_VALUES],
        ),
        hypertension=int(rng.random() < 0.2),
        heart_disease=int(rng.random() < 0.1),
        ever_married=sample_value(rng.choice(["Yes", "No"]), ["yes", "YES", None]),
        work_type=rng.choice(EDGE_CASE_WORK_TYPES) if rng.random() < 0.3 else "Office",
        residence_type=sample_value(
            rng.choice(["Urban", "Rural"]), ["Urban ", " Urban", None]
        ),
        avg_glucose_level=sample_value(
            round(rng.lognormvariate(4.6, 0.3), 2), [900.0, *NULL_AND_NON_FINITE_VALUES]
        ),
        bmi=sample_value(
            round(rng.gauss(28, 6), 1), [0.0, 97.6, *NULL_AND_NON_FINITE_VALUES]
        ),
        smoking_status=sample_value(
            rng.choice(["never", "current", "Unknown"]), ["Never", None]
        ),
        stroke=int(rng.random() < (age / 115) ** 2),
        clinic_id=rng.choice([1, 1, 1, 2, 3, 4, rng.randrange(5, 40)]),
    )


def _generate_patients(rng):
    keys = [-(2**63), -5, 0, 2**53 + 1, 2**53 + 2, 2**63 - 1, *range(100, 1000, 3)]
    duplicate_feature_rows = [
        make_patient(key, age=70.0, stroke=int(key % 5 == 0))
        for key in range(2000, 2150)
    ]
    null_measures_row = make_patient(
        3000, age=None, avg_glucose_level=None, bmi=None, clinic_id=99
    )
    rows = [
        *(_random_patient(rng, key) for key in keys),
        *duplicate_feature_rows,
        null_measures_row,
    ]
    rng.shuffle(rows)
    return rows


def _generate_export_files(rng):
    def make_line(key, columns=RECORD_TYPES):
        patient = {
            **_random_patient(rng, key),
            "work_type": rng.choice(["Office", '"a ""b"", c"']),
        }
        return ",".join(
            "" if patient[name] is None else str(patient[name]) for name in columns
        )

    valid_line = "7,Male,61,0,1,Yes,Office,Urban,202.21,N/A,never,1"
    mutations = [
        ("7,", "007,"),
        ("7,", "-7,"),
        ("7,", " 7,"),
        ("7,", "1234567890123456789,"),
        ("7,", "٧,"),
        ("Male", 'Ma"le'),
        ("Male", '"Male'),
        ("Male", '"Ma"le'),
        ("Male", '""'),
        ("Male", '"NULL"'),
        ("Male", '""""'),
        ("Office", "Office, night"),
        ("Office", '"' + 'x,""' * 3000 + '"'),
        ("61", "sixty"),
        ("61", "61."),
        ("61", "6e1"),
        ("61", '"-0.50"'),
        ("0,1,Yes", "2,1,Yes"),
        ("0,1,Yes", "0,,Yes"),
        ("never,1", "never,1.0"),
        (",never,1", ""),
    ]
    reversed_columns = list(RECORD_TYPES)[::-1]
    return {
        1: [HEADER, *[make_line(key) for key in range(300)]],
        2: [
            HEADER,
            valid_line,
            valid_line,
            "",
            HEADER,
            ",",
            " ",
            *[valid_line.replace(*pair) for pair in mutations],
        ],
        3: [
            ",".join(reversed_columns).upper(),
            *[make_line(key, reversed_columns) for key in range(40)],
        ],
        4: [
            '"stroke","ID",hypertension,heart_disease,id,age,note',
            "1,5,0,0,x",
            "0,6,1,1,7,8,hi",
        ],
        5: [HEADER.replace(",stroke", ""), valid_line[:-2], valid_line],
        6: [HEADER],
        7: [""],
        8: ["", valid_line],
        9: [None, valid_line, '"'],
        10: ['id,"gender', valid_line],
        11: [HEADER.replace("stroke", "stro\N{KELVIN SIGN}e"), valid_line],
        12: ["\N{BYTE ORDER MARK}" + HEADER, valid_line],
    }


def _generate_requests(rng):
    start = datetime(2024, 2, 28, tzinfo=UTC)
    rows = []
    for request_id in range(150):
        patient = _random_patient(rng, 0)
        requested_at = start + timedelta(
            hours=6 * rng.randrange(12), microseconds=-rng.randrange(2)
        )
        rows.append(
            {
                **{name: patient[name] for name in FEATURE_TYPES},
                "request_id": request_id,
                "patient_id": rng.choice([None, 100, rng.randrange(40)]),
                "clinic_id": patient["clinic_id"],
                "requested_at": requested_at,
                "received_at": requested_at + timedelta(days=rng.choice([0, 0, 9])),
                "hypertension": rng.choice([0, 1, None]),
                "smoking_status": rng.choice(
                    ["never", "current", "", "vapes", "z" * 3000]
                ),
            }
        )
    rows += rows[:20] + rows[:1] * 80
    rng.shuffle(rows)
    return rows


def _generate_holdout_scores(rng):
    def make_scores(run_id, family, count, score_fn, labels=(0, 0, 1)):
        sampled_labels = [rng.choice(labels) for _ in range(count)]
        patient_ids = [
            rng.choice([100, 7, rng.randrange(100, 1000, 3)]) for _ in sampled_labels
        ]
        return [
            (run_id, family, patient_id, label, score_fn(label))
            for patient_id, label in zip(patient_ids, sampled_labels)
        ]

    def sample_score(label):
        return min(1.0, 0.2 * label + rng.random() * 0.9)

    tied_rows = make_scores(3, BOOSTING, 30, sample_score)
    return [
        *make_scores(1, LOGISTIC, 200, sample_score),
        *make_scores(1, FOREST, 150, lambda label: round(sample_score(label), 1)) * 2,
        *make_scores(
            1,
            BOOSTING,
            40,
            lambda label: rng.choice([sample_score(label), None, math.nan, 0.0]),
        ),
        *make_scores(2, LOGISTIC, 40, lambda _: 0.5),
        *make_scores(2, FOREST, 5, lambda _: None),
        *tied_rows,
        *[(3, FOREST, *rest) for _, _, *rest in tied_rows],
        *make_scores(4, LOGISTIC, 30, sample_score, labels=[0]),
        *make_scores(4, FOREST, 1, sample_score, labels=[1]),
        *make_scores(5, BOOSTING, 20, lambda label: 1.0 - label),
        *make_scores(6, LOGISTIC, 3, lambda _: math.nan),
    ]


def _generate_fold_scores(rng):
    def make_scores(candidate_id, folds):
        rows = [(fold, key, key % 2) for fold in folds for key in range(20)]
        return [(candidate_id, *row, round(rng.random(), 2)) for row in rows]

    tied_rows = make_scores(1, range(5))
    return [
        *tied_rows,
        *[(2, *rest) for _, *rest in tied_rows],
        *make_scores(3, range(5)),
        (3, 2, 0, 1, math.nan),
        *make_scores(4, range(4)),
        (4, 4, 0, 1, 0.3),
        *make_scores(5, range(5)) * 2,
        *[(6, fold, 0, 1, None) for fold in range(5)],
        *make_scores(99, range(5)),
    ]


def _build_saved_models():
    terms = [
        ("intercept", "intercept", "", "", 0.0, 1.0, -0.4),
        ("age", "number", "age", "", 45.0, 20.0, 1.1),
        ("bmi", "number", "bmi", "", 28.0, 7.0, 0.1),
        ("hypertension", "number", "hypertension", "", 0.2, 0.4, 0.3),
        ("senior", "indicator", "age_group", "Senior", 0.0, 1.0, 0.2),
        ("female", "indicator", "gender", "Female", 0.0, 1.0, -0.1),
        ("no answer", "indicator", "smoking_status", "", 0.0, 1.0, 0.05),
    ]
    nodes = [
        (FOREST, 3, 1, "age", 0.0, 0.0),
        (FOREST, 3, 2, "", 0.0, 0.25),
        (FOREST, 3, 3, "senior", 0.5, 0.0),
        (FOREST, 3, 6, "", 0.0, 0.5),
        (FOREST, 3, 7, "", 0.0, 1.0),
        (FOREST, 8, 1, "", 0.0, 0.5),
    ]
    left_spine = ["intercept", "bmi", "female", "hypertension", "age", "no answer"]
    for depth, term in enumerate(left_spine):
        nodes.append((BOOSTING, 0, 2**depth, term, 1.0 - depth / 5, 0.0))
        nodes.append((BOOSTING, 0, 2 ** (depth + 1) + 1, "", 0.0, depth / 3 - 1))
    nodes.append((BOOSTING, 0, 64, "", 0.0, -2.0))
    term_types = dict.fromkeys(
        ["term", "kind", "source_column", "source_value"], "string"
    )
    term_types |= dict.fromkeys(["center", "spread", "weight"], "double")
    node_types = {
        "node_id": "bigint",
        "model_family": "string",
        "tree_no": "int",
        "node_no": "int",
    }
    node_types |= {"term": "string", "threshold": "double", "leaf_value": "double"}
    return {
        "saved_terms": table(terms, term_types),
        "saved_nodes": table(
            [(node_id, *node) for node_id, node in enumerate(nodes)], node_types
        ),
    }


def build_tables():
    rng = random.Random(7)
    fold_types = {
        "candidate_id": "bigint",
        "fold": "int",
        "patient_id": "bigint",
        "label": "int",
    }
    grid_types = {
        "candidate_id": "bigint",
        "model_family": "string",
        "settings": "string",
    }
    return {
        "patients": patients_table(_generate_patients(rng)),
        "export_lines": lines_table(_generate_export_files(rng)),
        "score_requests": table(
            _generate_requests(rng), COLUMN_TYPES["score_requests"]
        ),
        "holdout_scores": table(
            _generate_holdout_scores(rng), COLUMN_TYPES["holdout_scores"]
        ),
        "fold_scores": table(
            _generate_fold_scores(rng), {**fold_types, "score": "double"}
        ),
        "grid_candidates": table(
            [(n, FAMILIES[n // 3], f"n={n}") for n in range(8)], grid_types
        ),
        **_build_saved_models(),
    }
