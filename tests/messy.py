"""Randomly generated raw test tables. Low-cardinality columns make nulls, ties and conflicts common."""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from urllib.parse import quote_plus

from orderlake.queries.inputs import (
    ALIASES,
    EVENTS,
    NOTICES,
    ORDERS,
    UPDATES,
    WORKBOOKS,
)
from orderlake.schemas import DATE_COLUMNS, TEXT_COLUMNS

_CHOICES = {
    "supplier_id": ["S1", "S1", "S2", "s2", "S3", "S4", "S5", "S6", "S7", "", None],
    "supplier_name": [
        "abc pvt ltd",
        "ABC Private Limited",
        "o'neil-café",
        "Oneil Café",
        "---",
        "",
        None,
    ],
    "supplier_country": ["India", "India", "INDIA", None],
    "product_id": ["P1", "P1", "P2", "P3", " P3", None],
    "product_name": ["bolt m8x20", "nut", None],
    "category": ["it hardware", "Épices", "all", "", None],
    "warehouse_id": ["W1", "W2", None],
    "warehouse_city": ["mumbai wh", "Mumbai", "delhi wh", "Delhi Warehouse", None],
    "quantity_ordered": [0, 10, 10, 10, 500, None],
    "quantity_received": [-2, 0, 7, 10, 10, None],
    "unit_cost": [
        Decimal(text)
        for text in ("-1", "0", "1.9999", "2", "10", "10", "10", "50", "50.0001")
    ]
    + [None],
    "shipping_cost": [
        Decimal("-0.0001"),
        Decimal(0),
        Decimal(0),
        Decimal("12.5"),
        None,
        None,
    ],
    "defect_count": [0, 0, 3, 40, None],
    "carrier": ["unknown", "swift haul", None],
    "transport_mode": ["truck", "Road", "sea", "lorry", None],
    "order_status": ["cancelled", "in-transit", "in transit", "delivered", None],
    "payment_terms": ["net30days", None],
    "buyer_name": ["иван петров", "d'arcy", None],
    "priority": ["1-urgent", "low", None],
    "inspection_status": ["rejected", "rejection", "passed", "passed", "pending", None],
    "remarks": ["no remarks", "nan", "two\nlines", "外箱ok 👍", "", None],
}
# Daylight saving in New York: the second timestamp is nonexistent and the third is ambiguous.
_EDGE_CASE_DATES = [
    "2020-12-31",
    "2024-03-10 02:30:00",
    "2023-11-05 01:30:00",
    "2024-02-30",
    " 2024-01-01",
    "",
    "TBD",
    None,
]
_START = datetime(2025, 3, 9)


def _generate_date(rng: random.Random) -> str | None:
    timestamp = datetime(2023, 11, 1) + timedelta(hours=rng.randrange(4000))
    valid_dates = [
        f"{timestamp:%Y-%m-%d}",
        f"{timestamp:%Y-%m-%d %H:%M:%S}",
        f"{timestamp.month}/{timestamp.day}/{timestamp.year}",
    ]
    return rng.choice(valid_dates if rng.random() < 0.85 else _EDGE_CASE_DATES)


def _generate_order_line(rng: random.Random) -> dict:
    values = {name: rng.choice(options) for name, options in _CHOICES.items()}
    order_id = rng.choice([None, "PO0", *[f"PO{rng.randrange(400)}"] * 12])
    return {
        "order_id": order_id,
        **{name: _generate_date(rng) for name in DATE_COLUMNS},
        **values,
    }


def _vary_case_and_whitespace(row: dict, rng: random.Random) -> dict:
    non_null_columns = [name for name in TEXT_COLUMNS if row[name] is not None]
    return row | {
        name: rng.choice(" \t\xa0") + row[name].upper() + rng.choice(" \n")
        for name in non_null_columns
    }


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all six raw tables. The workbooks are empty files referenced only by the S3 notifications."""
    rng = random.Random(seed)
    orders = [_generate_order_line(rng) for _ in range(900)]
    orders += (
        [dict.fromkeys(orders[0])] * 2
        + orders[:30]
        + [_vary_case_and_whitespace(row, rng) for row in orders[20:80]]
    )

    updates = []
    for upload_id in range(60):
        resent_order_id = rng.choice(orders)["order_id"]
        lines = [
            _vary_case_and_whitespace(row, rng)
            for row in orders
            if row["order_id"] == resent_order_id
        ][:6]
        lines += [_generate_order_line(rng) for _ in range(rng.randrange(4))]
        lines += [
            {
                **lines[-1],
                "order_id": f"NEW{upload_id % 9}",
                "supplier_id": "S9",
                "order_date": "2025-01-02",
            }
        ] * 2
        uploaded_at = datetime(2024, 4, 1) + timedelta(hours=8 * rng.randrange(9))
        for row_number, row in enumerate(lines[upload_id % 3 :], 2):
            updates.append(
                {
                    "upload_id": upload_id,
                    "uploaded_at": uploaded_at,
                    "sheet_row": row_number,
                    **row,
                }
            )
    updates += updates[10:40]

    def generate_timestamp() -> datetime:
        return _START + timedelta(
            minutes=20 * rng.randrange(30), microseconds=rng.choice([0, 0, 0, 1, -1])
        )

    s3_objects = [
        (bucket, key) for bucket in ("east", "East") for key in ("a b+é.xlsx", "c.xlsx")
    ]
    uploads = [(*rng.choice(s3_objects), generate_timestamp()) for _ in range(80)]
    workbooks = [
        {
            "workbook_id": workbook_id,
            "bucket_name": bucket,
            "object_key": key,
            "uploaded_at": timestamp,
            "file_bytes": b"",
        }
        for workbook_id, (bucket, key, timestamp) in enumerate(
            uploads[:60] + uploads[:5]
        )
    ]
    notifications = []
    for notice_id in range(90):
        records = [
            {
                "eventTime": f"{timestamp.isoformat()}Z",
                "s3": {"bucket": {"name": bucket}, "object": {"key": quote_plus(key)}},
            }
            for bucket, key, timestamp in rng.choices(uploads, k=rng.randrange(4))
        ]
        payload = json.dumps({"Records": records + records[:1] + [{"s3": {}}]})
        received_at = generate_timestamp()
        truncate_at = rng.choice([None] * 5 + [-1])
        notifications.append(
            {
                "notice_id": notice_id,
                "received_at": received_at,
                "payload": payload[:truncate_at],
            }
        )
    events = [
        {
            "event_id": f"E{index}",
            "event_time": generate_timestamp(),
            "event_source": rng.choice(["aws.glue"] * 9 + ["AWS.glue"]),
            "detail_type": "Glue Job State Change",
            "detail": {
                "job_name": rng.choice(
                    ["Orders-Silver-ETL"] * 8 + ["Orders-Silver-ETL ", None]
                ),
                "run_id": rng.choice(["R1", "R2", "R3", None]),
                "run_state": rng.choice(
                    ["RUNNING", "RUNNING", "RUNNING", "SUCCEEDED", "TIMEOUT", None]
                ),
                **dict(
                    zip(
                        ("bucket_name", "object_key"),
                        rng.choice([*s3_objects, (None, None)]),
                    )
                ),
            },
        }
        for index in range(160)
    ]
    events += events[:40] + [{**events[0], "event_id": "bare", "detail": None}]

    old_timestamp = datetime(2023, 1, 1)
    new_timestamp = datetime(2024, 1, 1)
    aliases = [
        ("transport_mode", "LORRY ", "Truck", old_timestamp),
        ("transport_mode", "truck", "Road", old_timestamp),
        ("transport_mode", "truck", "Road", old_timestamp),
        ("carrier", "swift haul", "older", None),
        ("carrier", "Swift Haul", "swift B", new_timestamp),
        ("carrier", "SWIFT HAUL", "Swift A", new_timestamp),
        ("carrier", "unknown", "Nobody", old_timestamp),
        ("remarks", " ", "(blank)", old_timestamp),
        ("priority", "low", None, new_timestamp),
        ("priority", None, "High", new_timestamp),
        ("supplier_country", "India", "Bharat", new_timestamp),
        ("Category", "all", "Everything", new_timestamp),
        (None, "sea", "Ocean", new_timestamp),
    ]
    rng.shuffle(updates)
    rng.shuffle(events)
    return {
        ORDERS: orders,
        UPDATES: updates,
        WORKBOOKS: workbooks,
        NOTICES: notifications,
        EVENTS: events,
        ALIASES: aliases,
    }
