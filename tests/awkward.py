"""Generate a small edge-case dataset full of ties, boundary values, nulls and malformed records.

All cards, people, merchants and corrupted text are synthetic test data.
"""

import csv
import io
import json
import math
import random
from datetime import datetime, timedelta

from tillwatch.schemas import EXPORT_HEADER_NAMES, TRANSACTION

START_TIME = datetime(2023, 12, 29)
MERCHANTS = ["Hot Spot"] * 6 + [
    "Café Ünal",
    "CAFÉ ÜNAL",
    " Hot Spot ",
    "Cafe\u0301 U\u0308nal",
]
MERCHANTS += [
    'Quote "Me", Ltd',
    "",
    "Unlisted",
    "\U0001f600 Toys",
    "～ Tilde",
    "back\\slash",
]
FEED_MERCHANT_NAMES = ["Hot Spot"] * 4 + [
    "Café Ünal",
    "café ünal",
    "hot spot",
    'Quote "Me", Ltd',
    "",
]
FEED_MERCHANT_NAMES += ["\U0001f600 Toys", "～ Tilde", "Feed Only"]
CARDS = ["4000000000000001"] * 12 + ["9000000000000000019", "0400 0000 0002", ""]
CARDS += [f"51000000000000{index:02d}" for index in range(20)]
AMOUNTS = [
    200.0,
    200.01,
    0.0,
    -0.0,
    -0.01,
    -950.5,
    1.0,
    1.01,
    0.1,
    0.2,
    3.3,
    7.77,
    12.5,
    19.99,
] * 3
AMOUNTS += [5000.0, 98765432.1, math.nan, math.inf, -math.inf]
BIRTH_DATES = [
    "2015-01-01",
    "1998-02-01",
    "1998-01-31",
    "1988-02-01",
    "1973-01-01",
    "1958-06-01",
]
BIRTH_DATES += [
    "1958-01-01",
    "2030-01-01",
    "1985-02-30",
    "1990-1-1",
    "1990-01-01 ",
    "",
    "1990",
]
INVALID_TIMESTAMPS = [
    "",
    "unknown",
    "2023-11-31 10:15:00",
    "2024-01-01",
    "2024-01-01 24:00:00",
]
INVALID_TIMESTAMPS += [
    "2024-01-01 10:00:00\n",
    " 2024-01-01 10:00:00",
    "2024-01-01T10:00:00Z",
]
INVALID_TIMESTAMPS += ["0000-00-00 00:00:00", "2024-01-01 10:00:60", "01/15/2024 09:30"]
MALFORMED_JSON = [None, "", " ", "heartbeat", "null", "7", '"text"', "[]", "{}"]
MALFORMED_JSON += ['{"merchant": "x"} y']


def generate_edge_case_tables(seed=7):
    """Return the six input tables as lists of row dicts, keyed by table name."""
    rng = random.Random(seed)
    history = [
        _random_transaction(rng) | {"batch_id": rng.randrange(60)} for _ in range(600)
    ]
    history += [
        row | {"batch_id": rng.randrange(60)} for row in rng.sample(history, 40)
    ]
    history += [dict(history[0]) for _ in range(15)] + [
        {"batch_id": 3} for _ in range(4)
    ]
    replayed_events = [
        {name: row.get(name) for name in TRANSACTION.names} for row in history[:25]
    ]
    events = [
        _random_transaction(rng, cards=CARDS + ["6011"]) for _ in range(200)
    ] + replayed_events
    events[0] |= {"merchant": "Newcomer", "transaction_id": "new"}
    return {
        "card_transactions": history,
        "merchant_updates": [
            _inject_nulls(rng, _random_merchant(rng)) for _ in range(160)
        ],
        "txn_messages": _build_messages(
            rng, [_random_transaction_json(rng, event) for event in events]
        ),
        "merchant_messages": _build_messages(
            rng, [_random_merchant_json(rng) for _ in range(60)]
        ),
        "export_files": [
            {
                "file_path": f"{split}/part {index}.csv",
                "file_text": _random_csv_export(rng, num_rows),
            }
            for split in ("train", "test")
            for index, num_rows in enumerate((0, 1, 30, 120))
        ],
        "merchant_files": [
            {
                "file_path": f"{prefix}feed_{index}.json",
                "file_text": _random_merchant_json(rng) or "",
            }
            for prefix in ("drop/", "drop/.deep/er/", "drop/.", "drop/_")
            for index in range(12)
        ],
    }


def _random_timestamp(rng):
    """Return a timestamp within one second of a 15-minute boundary, biased towards midnight."""
    quarter_hours = rng.choice([rng.randrange(-6, 6), rng.randrange(96)])
    return START_TIME + timedelta(
        rng.choice([0, 1, 2, 3, 4, 12]), 900 * quarter_hours + rng.randint(-1, 1)
    )


def _random_transaction(rng, cards=CARDS):
    card = rng.choice(cards)
    customer_rng = random.Random(card + "moved" * (rng.random() < 0.2))
    timestamp = _random_timestamp(rng).isoformat(rng.choice("  T"))
    return _inject_nulls(
        rng,
        {
            "transaction_id": f"t{rng.randrange(2500)}",
            "event_timestamp": (
                timestamp if rng.random() < 0.9 else rng.choice(INVALID_TIMESTAMPS)
            ),
            "cc_num": card,
            "merchant": rng.choice(MERCHANTS),
            "category": rng.choice(["fuel", "Fuel", "games", ""]),
            "amt": rng.choice(AMOUNTS),
            "customer_first_name": customer_rng.choice(
                ["Ann", "Ann Lee", "", "  ", "Zoë\nMarie"]
            ),
            "customer_last_name": customer_rng.choice(["Lee Roe", "Roe", ""]),
            "gender": customer_rng.choice(["F", "M", "f", ""]),
            "street": customer_rng.choice(
                ["", "Flat 2\r\n\r\nRoad", "#" + "x" * 5000, *"abcdefgh"]
            ),
            "city": customer_rng.choice(["Sampleton", " Sampleton", "Lone\rReturn"]),
            "state": customer_rng.choice(["XA", "XB"]),
            "zip": customer_rng.choice(["00501", "501", "77001", ""]),
            "lat": rng.choice([40.0, 40.0, 90.0, -90.0, 90.5, math.nan]),
            "long": rng.choice([-75.0, -75.0, 180.0, -180.5]),
            "city_pop": rng.choice([0, 82, 2**31 - 1, -(2**31)]),
            "job": customer_rng.choice(
                ["Tester", "Tester, senior", 'So-called "expert"']
            ),
            "dob": customer_rng.choice(BIRTH_DATES),
            "merch_lat": rng.choice([40.0, -40.0, 40.5, rng.uniform(-90, 90)]),
            "merch_long": rng.choice([-75.0, 105.0, -180.0, rng.uniform(-1e-9, 1e-9)]),
            "is_fraud": rng.choices([0, 1, 2], [90, 8, 2])[0],
        },
    )


def _random_merchant(rng):
    timestamp = _random_timestamp(rng).isoformat() + rng.choice(
        ["", "", ".000000", ".5", ".000001", ".999999"]
    )
    return {
        "merchant": rng.choice(FEED_MERCHANT_NAMES),
        "risk_score": rng.choice([70, 70, 70, 69, 71, -5, 24, 25, 49, 50, 74, 75, 150]),
        "is_blacklisted": rng.random() < 0.3,
        "last_flagged_date": rng.choice([None, "2023-06-01"]),
        "compliance_status": rng.choice(["clear", "clear", "flagged"]),
        "last_updated": (
            timestamp if rng.random() < 0.95 else rng.choice(INVALID_TIMESTAMPS)
        ),
    }


def _inject_nulls(rng, row):
    return {name: None if rng.random() < 0.05 else value for name, value in row.items()}


def _build_messages(rng, payloads):
    offsets = rng.sample(range(10**6), len(payloads))
    return [
        {"msg_offset": offset, "batch_id": rng.randrange(58, 70), "msg_value": payload}
        for offset, payload in zip(offsets, payloads, strict=True)
    ]


def _maybe_corrupt_json(rng, text):
    return rng.choices(
        [text, text[: len(text) // 2], rng.choice(MALFORMED_JSON)], [85, 5, 10]
    )[0]


def _perturb_fields(rng, fields, invalid_values):
    """Shuffle the fields, occasionally uppercasing a key or injecting a null or mistyped value."""
    fields = dict(rng.sample(list(fields.items()), len(fields)))
    name = rng.choice(list(invalid_values))
    random_draw = rng.random()
    if random_draw < 0.2:
        fields[name] = rng.choice(invalid_values[name])
    elif random_draw < 0.3:
        fields[name.upper()] = fields.pop(name)
    return fields


def _random_transaction_json(rng, event):
    invalid_values = {
        "amt": ["12.5", "NaN", True, [1], 250],
        "city_pop": ["many", "12", 1.5, 2**31],
        "cc_num": [9000000000000000019, 4000000000000001],
        "zip": [501],
    }
    return _maybe_corrupt_json(
        rng, json.dumps(_perturb_fields(rng, event, invalid_values))
    )


def _random_merchant_json(rng):
    invalid_values = {
        "merchant": [None, 7],
        "risk_score": ["85", 85.0, 2**31, -(2**31), None, True],
        "is_blacklisted": ["true", 1, None],
        "last_flagged_date": [20240105, False],
        "compliance_status": [2, None],
        "last_updated": [None],
    }
    records = [
        _perturb_fields(rng, _random_merchant(rng), invalid_values)
        for _ in range(rng.randint(1, 5))
    ]
    if rng.random() < 0.15:
        records[0]["merchant"] = "Unlisted"
    if rng.random() < 0.2:
        records.insert(
            1, rng.choice([None, 7, "withdrawn", [], json.dumps(records[0])])
        )
    return _maybe_corrupt_json(
        rng, json.dumps(records if rng.random() < 0.8 else records[0], indent=2)
    )


def _random_csv_export(rng, num_rows):
    raw_names = {canonical: raw for raw, canonical in EXPORT_HEADER_NAMES.items()}
    columns = rng.sample(TRANSACTION.names, len(TRANSACTION.names))
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"]))
    writer.writerow(["", *(raw_names.get(name, name) for name in columns)])
    for index in range(num_rows):
        row = _random_transaction(rng)
        if rng.random() < 0.1:
            row[rng.choice(["amt", "city_pop"])] = rng.choice(
                ["12,50", "many", "1.5", "3d", "1e2"]
            )
        fields = [index, *(row[name] for name in columns)]
        writer.writerow(
            rng.choices([fields, fields[:9], [*fields, "extra"], []], [85, 5, 5, 5])[0]
        )
    return buffer.getvalue()
