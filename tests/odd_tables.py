"""A small dataset of edge-case rows. All payments, notes and malformed lines are synthetic."""

from __future__ import annotations

import json
import math
import random
from collections.abc import Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from riskloom.sources.schemas import SCHEMAS, table_path
from tests.support import arrow_table

# Daylight saving time starts in New York on this date, skipping an hour.
START_TIME = datetime(2025, 3, 9)
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "unknown",
    "B",
    "a",
    "café",
    "cafe\u0301",
    "\uff5e",
    "\U0001f600",
    'Stall "9", \\ east\nside',
    "# it's \\",
    "long " * 600,
]
STATUSES = ["open", "investigating", "confirmed_fraud", "false_positive", "dismissed"]
FACTORS = [[], ["x"], ["x", "x", "y"], ["y", "z é", "x", "w"]]


def build() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    return {
        "transactions": _make_transactions(rng),
        "new_transactions": _make_new_transactions(rng),
        "score_requests": _requests(rng),
        "upload_lines": _make_uploads(),
        "card_transactions": _make_cards(rng),
        "model_outputs": _outputs(rng),
        "alerts": _make_alerts(rng),
        "alert_feedback": _make_feedback(rng),
        "feed_lines": _make_feed(rng),
        "risk_policies": [
            ("default", None, None, None, None, None, None),
            ("it's upside down", 0.9, 0.6, 0.3, 0.0, 2.0, -0.5),
            ("forest", None, None, 1.0, None, 1.0, 0.0),
        ],
    }


def write(folder: Path, tables: Mapping[str, list[tuple]]) -> str:
    """Write each table as three Parquet files. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        path = Path(table_path(str(folder), name))
        path.mkdir(parents=True)
        for part in range(3):
            part_table = arrow_table(tables.get(name, [])[part::3], schema)
            pq.write_table(part_table, path / f"part-{part}.parquet")
    return str(folder)


def _make_payment(
    rng: random.Random, transaction_id: str, extra_values: list[str]
) -> list:
    customer = rng.choice(
        ["heavy"] * 4 + [None, "steady", "", "a", "A", f"once-{transaction_id}"]
    )
    category = rng.choice(
        ["food", "fuel", "free", *EDGE_CASE_STRINGS[:10], *extra_values]
    )
    amount = rng.choice(
        [None, math.nan, 0.0, -200.0, 300.0, 9.99]
        + [round(rng.lognormvariate(3, 1.5), 2)] * 14
    )
    if category == "free":
        amount = 0.0
    if customer == "steady":
        category, amount = "food", 0.1
    timestamp = (
        None
        if rng.random() < 0.1
        else START_TIME + timedelta(minutes=30 * rng.randrange(200))
    )
    locations = ["home"] * 10 + EDGE_CASE_STRINGS + extra_values
    type_and_channel = [
        rng.choice(["sale", "Sale", None, *extra_values]),
        rng.choice(["web", "", None]),
    ]
    return [
        transaction_id,
        customer,
        amount,
        timestamp,
        category,
        *type_and_channel,
        rng.choice(locations),
    ]


def _make_transactions(rng: random.Random) -> list[tuple]:
    rows = [
        (*_make_payment(rng, f"T{n}", []), int(rng.random() < 0.2)) for n in range(260)
    ]
    duplicate_row = (
        "T-copied",
        "heavy",
        42.0,
        START_TIME,
        "food",
        "sale",
        "web",
        "home",
        0,
    )
    return rows + rows[:9] + [duplicate_row] * 120


def _make_new_transactions(rng: random.Random) -> list[tuple]:
    rows = [
        (
            3 * n,
            rng.choice([-4, 2, 2, 2, 5, 9]),
            *_make_payment(rng, f"N{n % 280}", ["unseen"]),
        )
        for n in range(450)
    ]
    categoricals = ("food", "sale", "web", "home")
    return rows + [
        (1, 20, "lone", "heavy", 5.0, START_TIME, *categoricals),
        (4, 21, "blank-1", "a", None, START_TIME, *categoricals),
        (7, 21, "blank-2", "A", math.nan, None, *categoricals),
        (10, 22, "equal-1", "a", 0.1, START_TIME, *categoricals),
        (13, 22, "equal-2", "a", 0.1, START_TIME, *categoricals),
    ]


def _requests(rng: random.Random) -> list[tuple]:
    keys = """transaction_id customer_id amount timestamp merchant_category transaction_type
        channel location""".split()
    payloads = [
        None,
        "",
        "null",
        "7",
        "{}",
        ' {"amount": 100} ',
        '{"amount": 1e3, "Amount": "x", "extra": {"amount": "x", "location": "y"}}',
        '{"amount": "5"}',
        '{"amount": true}',
        '{"amount": [5]}',
        '{"amount": {"value": 5}}',
        '[{"amount": 5}]',
        '{"amount": 5',
        '{"amount": 5} trailing',
        '{"amount": 5}]}',
        '{"amount": 5},{"amount": 6}',
        "{'amount': 5}",
        '{"location": "bad \\q escape"}',
        '{"timestamp": "2025-02-30T01:00:00"}',
        '{"timestamp": "2025-03-09T24:00:00"}',
        '{"timestamp": "2025-03-09T02:30:00Z"}',
        '{"timestamp": "2025-03-09 02:30:00.1234567"}',
        '{"timestamp": "2025-03-09"}',
        '{"timestamp": 17, "transaction_id": null}',
    ]
    for n in range(120):
        values = dict(zip(keys, _make_payment(rng, f"R{n}", ["unseen"])))
        if values["amount"] is not None and math.isnan(values["amount"]):
            del values["amount"]
        sampled_fields = {
            key: value for key, value in values.items() if rng.random() < 0.85
        }
        payloads.append(json.dumps(sampled_fields, default=datetime.isoformat))
    rows = [
        (n, START_TIME + timedelta(hours=rng.randrange(99)), p)
        for n, p in enumerate(payloads)
    ]
    return rows + rows[::7] + [rows[-1]] * 60


def _make_uploads() -> list[tuple]:
    card_header = ",".join(
        ["Class", "Time", *(f'"V{n}"' for n in range(1, 12)), "Amount", "V1"]
    )
    files = {
        "plain.csv": [
            "transaction_id,customer_id,amount,timestamp,location,is_fraud,amount",
            'U1,c,-1.50,2025-03-09T02:30:00.5,"a ""b"", c\\",1,7',
            ',"",1e3,2025-02-30 01:00:00, padded ,2',
            "",
            "U2,c,.5",
            'U3,c,"cut off',
            "U4,c,1,,,0,1,too many",
            f'U5,c,NaN,never,"{"wide, " * 3000}",0',
        ],
        "no ids.csv": ["is_fraud,customer_id"]
        + ["0,c", "", '1,"open', "1,d", "0,c,x"] * 20,
        "cards.csv": [
            card_header,
            "1,5,-1e-3,+2.,Infinity,0x1,1d",
            card_header,
            '0,"7',
        ],
        "semicolons.csv": ["customer_id;is_fraud", "c;1"],
        "lower case.csv": [card_header.lower(), "1,5"],
        "header only.csv": ["customer_id,is_fraud"],
        "blank header.csv": ["", "customer_id,is_fraud"],
    }
    rows = [
        (name, n, line) for name, lines in files.items() for n, line in enumerate(lines)
    ]
    return rows + [("no header.csv", 4, "c,1")]


def _make_cards(rng: random.Random) -> list[tuple]:
    def random_component() -> float | None:
        return (
            rng.choice([None, math.nan, math.inf])
            if rng.random() < 0.02
            else rng.gauss(0, 1)
        )

    rows = [
        (
            rng.choice([None, -30.0] + [9e4] * 4 + [float(rng.randrange(100_000))] * 6),
            *(random_component() for _ in range(28)),
            rng.choice([None, -3.0, 0.0, round(rng.uniform(1, 500), 2)]),
            int(rng.random() < 0.3),
        )
        for _ in range(130)
    ]
    duplicate_fraud_row = (1.0, *[0.5] * 28, 12.0, 1)
    return [
        (1000 - 7 * n, *row) for n, row in enumerate(rows + [duplicate_fraud_row] * 21)
    ]


def _outputs(rng: random.Random) -> list[tuple]:
    rows = [
        (
            2 * n,
            rng.choice([1, 1, 1, 3, 8, 9]),
            f"M{n % 180}",
            START_TIME + timedelta(minutes=rng.randrange(300), microseconds=n),
            rng.choice(
                [0.0, 0.0, 0.5, 1.0, 0.03125, 0.12345, rng.random(), rng.random()]
            ),
            rng.uniform(-0.2, 0.2),
            rng.choice(FACTORS),
            rng.choice([0, 0, 0, 1, None]),
        )
        for n in range(200)
    ]
    return rows + [
        (1, 4, "lone", START_TIME, 0.0, 0.1, [], 0),
        (3, 5, "equal-1", START_TIME, 0.2, -0.3, [], 1),
        (5, 5, "equal-2", START_TIME, 0.9, -0.3, [], None),
    ]


def _make_alerts(rng: random.Random) -> list[tuple]:
    return [
        (
            f"ALT-{alert_number:06d}",
            f"T{rng.randrange(300)}",
            rng.choice(["low", "high", "critical"]),
            rng.choice([0.99, 0.53125, rng.random()]),
            rng.choice(FACTORS),
            START_TIME + timedelta(minutes=rng.randrange(300), microseconds=1),
            rng.choice(STATUSES),
            rng.choice(EDGE_CASE_STRINGS[1:]),
        )
        for alert_number in [7, *range(999_970, 1_000_020, 2)]
    ]


def _make_feedback(rng: random.Random) -> list[tuple]:
    alert_ids = ["ALT-000007"] * 8 + [
        "alt-000007",
        "ALT-000007 ",
        "ALT-7",
        "ALT-1000020",
    ]
    alert_ids += [f"ALT-{alert_number}" for alert_number in range(999_990, 1_000_006)]
    rows = [
        (
            5 * n,
            rng.choice(alert_ids),
            rng.choice(STATUSES),
            rng.choice([None, "", "", *EDGE_CASE_STRINGS]),
            START_TIME + timedelta(hours=rng.randrange(150)),
        )
        for n in range(120)
    ]
    return rows + rows[::9]


def _make_feed(rng: random.Random) -> list[tuple]:
    fields = {
        "transaction_id": ["F1", "F2", ""],
        "customer_id": ["heavy", "heavy", "heavy", "steady", "a", "nobody", ""],
        "amount": ["9.99", "300", "-200", "5000", "21.5", "", "Infinity", "12d"],
        "timestamp": [
            "2025-03-09T02:30:00",
            "2025-03-10 14:00:00",
            "2025-03-11T23:10:00",
            "2025",
        ],
        "merchant_category": ["food", "fuel", "unheard of", ""],
        "transaction_type": ["a", "B", ""],
        "channel": ["a", "B", '""'],
        "location": ["café", "a", '"far, far"', ""],
        "note": ["extra"],
    }
    missing_columns_by_file = {
        "whole.csv": [],
        "Z.csv": ["transaction_id", "transaction_type", "channel"],
        "é.csv": ["transaction_id", "customer_id", "location"],
        "timeless.csv": ["timestamp", "merchant_category", "location"],
        "free.csv": ["amount", "transaction_id"],
        "other.csv": list(fields)[:-1],
    }
    rows = [("headless.csv", 3, "1,2"), ("empty.csv", 0, "amount")]
    for name, missing_columns in missing_columns_by_file.items():
        shuffled_columns = rng.sample(list(fields), len(fields))
        header = [
            column for column in shuffled_columns if column not in missing_columns
        ]
        lines = [
            ",".join(rng.choice(fields[column]) for column in header) for _ in range(40)
        ]
        lines[5:5] = ["", '"cut off', ",".join(header), "," * 12, "short"]
        rows += [
            (name, 2 * n, line) for n, line in enumerate([",".join(header), *lines])
        ]
    return rows
