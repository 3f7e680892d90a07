"""Small versions of the insurer's tables that cover edge cases. All values are synthetic."""

import math
import random
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from tabsift.queries.inputs import MEMBER_COLUMNS, QUESTION_COLUMNS, LAB_READING_COLUMNS

_LARGE_ID = 5_000_000_000
_NODES = ["north", "north", "north", "süd", "", None, "a/b=c"]


def write_edge_case_tables(output_dir):
    """Write tables with nulls, blanks, padding, duplicates, ties, 64-bit IDs and hot keys holding a third of the rows."""
    for name, table in _build_tables().items():
        pq.write_table(table, output_dir / f"{name}.parquet", row_group_size=50)
    return str(output_dir)


def write_empty_tables(output_dir):
    """Write the growing tables with no rows, and the fixed-size tables as in `write_edge_case_tables`."""
    for name, table in _build_tables().items():
        is_fixed_size = name in ("job_requests", "personas", "watch_patterns")
        pq.write_table(
            table if is_fixed_size else table.slice(0, 0),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _build_tables():
    rng = random.Random(7)
    rows_by_table = {
        "members": [_make_member(rng, i) for i in range(120)],
        "member_updates": _with_duplicates(
            rng, [_make_member_update(rng, i) for i in range(90)]
        ),
        "claims": _with_duplicates(rng, [_make_claim(rng, i) for i in range(240)]),
        "surveys": [_make_survey(rng, i) for i in range(100)],
        "lab_panels": [_make_lab_panel(rng, i) for i in range(120)],
        "csv_lines": _make_csv_lines(rng),
        "job_requests": _make_job_requests(),
        "personas": _make_personas(),
        "watch_patterns": _patterns(),
    }
    return {
        name: pa.Table.from_pylist(rng.sample(rows, len(rows)))
        for name, rows in rows_by_table.items()
    }


def _make_noisy_value(rng, *clean_values):
    value = rng.choice(clean_values)
    dirty_values = [
        None,
        "",
        " \t",
        f" {value}\x1f",
        value.upper(),
        f"{value}\u00a0",
        "\U0001f600",
        "\uff5e",
    ]
    return rng.choice(dirty_values) if rng.random() < 0.15 else value


def _make_timestamp(rng):
    return datetime(2025, 1, 31, 23, 59) + timedelta(
        days=rng.choice([0, 1, 1, 40, 130])
    )


def _with_duplicates(rng, rows):
    return rows + rng.sample(rows, 10) + [rows[1]] * (len(rows) // 2)


def _cells(rng):
    return {
        "age": rng.choice([str(rng.randrange(18, 80))] * 6 + [" 40\t", "4e1"]),
        "gender": _make_noisy_value(rng, "man", "woman"),
        "bmi": rng.choice([f"{rng.uniform(17, 40):.1f}"] * 9 + ["-0.5"]),
        "blood_pressure": rng.choice(
            [str(rng.randrange(110, 130))] * 30 + [None, "", "n/a", "NaN", "1e999"]
        ),
        "diabetic": _make_noisy_value(rng, "y", "n"),
        "children": rng.choice(["2", "2.0", "+2"]),
        "smoker": rng.choice(["0", "1"]),
        "region": _make_noisy_value(rng, "coast", "süderau", "su\u0308derau"),
        "premium": f"{rng.uniform(900, 9000):.2f}",
    }


def _make_member(rng, index):
    occupations = [
        None,
        "",
        " smith ",
        'a "b", c',
        "two\nlines",
        "cr\r\nlf\r",
        "back\\",
        "#1",
        "x" * 20_000,
    ]
    occupation = rng.choice(occupations)
    return {
        "member_id": _LARGE_ID + index,
        "node_name": rng.choice(_NODES),
        **_cells(rng),
        "occupation": occupation,
    }


def _make_member_update(rng, index):
    return {
        "update_id": _LARGE_ID + index,
        "member_id": _LARGE_ID + rng.randrange(95, 135),
        "changed_at": rng.choice([None, _make_timestamp(rng), _make_timestamp(rng)]),
        "received_at": _make_timestamp(rng),
        **_cells(rng),
        **rng.choice(
            [
                {},
                {},
                {},
                {"region": "moon"},
                {"premium": "99999"},
                {"bmi": "27,5"},
                {"children": "7"},
            ]
        ),
    }


def _make_claim(rng, index):
    services = [
        _make_noisy_value(rng, code)
        for code in rng.choice(["abc", "abcd", "ae", "efg", "a", "hijklmn", "aab"])
    ]
    return {
        "claim_id": _LARGE_ID + index,
        "member_id": rng.choice(
            [_LARGE_ID, _LARGE_ID, None, 3, *[_LARGE_ID + rng.randrange(120)] * 3]
        ),
        "provider_id": rng.choice([1, 1, 2, None, _LARGE_ID + index]),
        "node_name": rng.choice(_NODES),
        "served_at": rng.choice([None, *[_make_timestamp(rng)] * 9]),
        "received_at": _make_timestamp(rng),
        "care_type": (
            _make_noisy_value(rng, "dental", "inpatient") if index % 40 else None
        ),
        "channel": (
            _make_noisy_value(rng, "app", "paper", "paper") if index % 40 else ""
        ),
        "network": _make_noisy_value(rng, "inside") if index % 40 else " ",
        "diagnosis": (
            _make_noisy_value(rng, "DX1", "DX1 b", f"DX{index}") if index % 40 else None
        ),
        "outcome": (
            _make_noisy_value(rng, "paid", "paid", "denied") if index % 40 else None
        ),
        "amount": rng.choice(
            [None, Decimal("-9999999999.99"), Decimal(rng.randrange(10**5)).scaleb(-2)]
        ),
        "services": rng.choice([None, [], *[services] * 8]),
        "remark": rng.choice([None, None, 'see "note", please']),
    }


def _make_survey(rng, index):
    answers = {
        name: _make_noisy_value(rng, "yes, a lot", '"no"', *"abcdefghij")
        for name in QUESTION_COLUMNS
    }
    overrides = {"q01": "yn"[index % 2], "q09": answers["q04"], "q20": "agreed"}
    return {
        "survey_id": _LARGE_ID + index,
        "sleep_hours": rng.choice(["6", " 7.5", "9"]),
        **answers,
        **overrides,
    }


def _make_lab_panel(rng, index):
    readings = {
        name: 1.0 if index % 3 == 0 else round(rng.gauss(0, 1), 2)
        for name in LAB_READING_COLUMNS
    }
    invalid = (
        {
            rng.choice(LAB_READING_COLUMNS): rng.choice(
                [None, math.nan, math.inf, -math.inf]
            )
        }
        if index % 10 == 1
        else {}
    )
    return {
        "panel_id": _LARGE_ID + index,
        **readings,
        "bone_score": readings["glucose"] - 9,
        "dilution": 2.0,
        **invalid,
    }


def _make_csv_lines(rng):
    header = ",".join(MEMBER_COLUMNS)
    policies = [
        ",".join(cell or "" for cell in _cells(rng).values()) for _ in range(70)
    ]
    visits = [
        "ref,care,care_level,wait.min,cost, ward,referred,comment",
        'v1,level_high,high,5,"1,5", a ,y,"x ""y"""',
    ]
    visits += [
        "",
        " \t",
        "v2",
        ",,,,,,,,,,",
        'v3,a\\,"b\\",5,6,"",n,c,extra',
        visits[0].upper(),
        visits[0] + " ",
    ]
    files = {
        ("policies.csv", "b.csv"): [
            header,
            *policies[:40],
            header,
            *[policies[0]] * 30,
        ],
        ("policies.csv", "a.csv"): [header, *policies[40:]],
        ("visits.v2.csv", "a.csv"): visits
        + [f"v{i},care,low,{i},1,w,n," for i in range(90)],
        ("lifestyle.csv", "a.csv"): ["shift,steps,diet"]
        + [
            f"{rng.choice(['day', 'night'])},{i},{_make_noisy_value(rng, *'abc') or ''}"
            for i in range(60)
        ],
        ("wide.csv", "a.csv"): ["code", *[f"c{i}" for i in range(1001)]],
        ("twins.csv", "a.csv"): ["x,x,,cluster", "1,1,a,b", "1,2,a,b", "1,1,a,b"],
        ("twins.csv", "b.csv"): ["x,x,,cluster,more", "1,1,a,b,c"],
        ("headers.csv", "a.csv"): ["a,b", "a,b"],
        ("", ""): ["n", "-3", "-1"],
    }
    rows = [
        (dataset, file_name, line)
        for (dataset, file_name), lines in files.items()
        for line in lines
    ]
    columns = ("line_id", "dataset_path", "file_name", "line_text")
    return [dict(zip(columns, (_LARGE_ID + i, *row))) for i, row in enumerate(rows)]


def _make_job_requests():
    targets = [
        ("policies.csv", "book.2025.csv", "reports"),
        ("twins.csv", "book.2025.csv", "reports"),
        ("Policies.csv", "book.2025.csv", "reports"),
        ("wide.csv", "a:b [1]", "../outside"),
        ("headers.csv", "{x}", "/reports//weekly"),
        ("", "", ""),
    ]
    columns = (
        "request_id",
        "node_name",
        "algorithm",
        "service",
        "dataset_path",
        "dataset_name",
        "output_path",
    )
    requests = [
        (service, *target)
        for target in targets
        for service in ("cluster", "mine", "Mine")
    ]
    return [
        dict(zip(columns, (i, "fjäll", "", *request)))
        for i, request in enumerate(requests)
    ]


def _make_personas():
    rows = [
        (24, "man", Decimal("22.0"), 112, "n", 0, "0", " coast", Decimal("1810.00")),
        (95, "woman", Decimal("25.5"), 119, "y", 3, "1", "nowhere", Decimal("3475.00")),
        (24, "man", Decimal("22.0"), 112, "n", 0, "0", "süderau", Decimal("1810.00")),
        (24, "man", Decimal("22.0"), 112, "n", 0, "0", "coast", Decimal("1810.00")),
        (50, "", Decimal("31.0"), 125, "y", 2, "1", "coast", Decimal("8000.00")),
    ]
    ids = [-1, 0, 7, 9, _LARGE_ID]
    return [
        {"persona_id": persona_id, **dict(zip(MEMBER_COLUMNS, row))}
        for persona_id, row in zip(ids, rows)
    ]


def _patterns():
    itemsets = [
        None,
        [],
        [None],
        ["outcome_paid"],
        ["outcome_paid"],
        ["outcome_denied", "channel_paper", "outcome_denied", None],
        ["outcome_paid", "outcome_denied"],
        [" outcome_paid"],
        [""],
    ]
    return [{"pattern_id": i, "wanted": items} for i, items in enumerate(itemsets)]
