"""Synthetic shop datasets for tests, each a dict mapping table names to rows."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal

from tests.support.tables import day, make_event, make_line
from tests.support.workbooks import HEADER, build_workbook
from tillwise.policy import SEGMENTS

# The last two codes sort in opposite orders by code point and by UTF-16 code unit.
STOCK_CODES = [
    "A",
    "B",
    "C1",
    "a",
    "b ",
    "É",
    *[f"P{i}" for i in range(18)],
    "\uff21",
    "\U0001f455",
]
TRADE_CUSTOMER_ID = 7


def _maybe(
    rng: random.Random, default: object, *alternatives: object, chance: float = 0.06
) -> object:
    return rng.choice(alternatives) if rng.random() < chance else default


def _random_timestamp(
    rng: random.Random, first_day: int = 0, last_day: int = 730
) -> datetime:
    """Return a random timestamp, usually on a five-day grid so that many gaps are exactly 30, 90 or 365 days."""
    jitter = _maybe(
        rng,
        timedelta(),
        timedelta(microseconds=1),
        timedelta(hours=-9.5),
        timedelta(1),
        chance=0.3,
    )
    return day(rng.randrange(first_day, last_day + 1, 5) - 365) + jitter


def _generate_invoice(
    rng: random.Random, customer_id: int | None, invoice_no: int, timestamp: datetime
) -> list[dict]:
    prefix = _maybe(rng, "", "C", "C", "C", "c", " C", chance=0.2)
    country = _maybe(
        rng,
        ["Norvale", "Ulmira"][(customer_id or 0) % 2],
        "norvale",
        "Zürnau ",
        "",
        None,
        chance=0.3,
    )
    codes = rng.choice([STOCK_CODES[:3], STOCK_CODES[6:10], [], []]) + rng.sample(
        STOCK_CODES, rng.randint(1, 2)
    )
    return [
        make_line(
            customer_id,
            _maybe(rng, f"{prefix}{invoice_no}", None, "1"),
            _maybe(rng, code, None, "post", "POST ", "M", "unlisted"),
            _maybe(
                rng, rng.choice([1, 2]) * (-1 if prefix == "C" else 1), None, 0, -3, 40
            ),
            _maybe(rng, rng.choice(["25", "12.5", "1.005"]), None, "0", "-4", "0.0001"),
            _maybe(
                rng,
                timestamp,
                None,
                timestamp + timedelta(minutes=3),
                timestamp - timedelta(45),
            ),
            country=country,
            description=rng.choice([None, "shirt", "shirt "]),
            loaded_on=timestamp.date()
            + timedelta(_maybe(rng, 0, 1, 2, 7, 8, 300, -200, chance=0.25)),
        )
        for code in codes
    ]


def _generate_lines(rng: random.Random, customer_ids: list[int]) -> list[dict]:
    orders = [(TRADE_CUSTOMER_ID, _random_timestamp(rng)) for _ in range(160)] + [
        (None, _random_timestamp(rng)) for _ in range(9)
    ]
    for customer_id in customer_ids:
        first_day = rng.randrange(0, 730, 5)
        last_day = min(first_day + rng.choice([0, 30, 90, 700]), 730)
        orders += [
            (customer_id, _random_timestamp(rng, first_day, last_day))
            for _ in range(rng.choice([1, 1, 1, 2, 2, 3, 5, 14]))
        ]
    lines = [
        row
        for i, (customer_id, timestamp) in enumerate(orders)
        for row in _generate_invoice(rng, customer_id, i, timestamp)
    ]
    for i in range(4):
        codes = [
            *rng.sample(STOCK_CODES, 8),
            *[f"W{code}" for code in range(i * 25, i * 25 + 205)],
        ]
        lines += [
            make_line(TRADE_CUSTOMER_ID, f"wholesale {i}", code) for code in codes
        ]
    lines += [
        make_line(customer_id, "twin", invoice_date=day(100))
        for customer_id in range(500, 512)
    ]
    lines += [
        make_line(900, invoice_date=None),
        make_line(901, unit_price=None),
        make_line(902, invoice_no=None),
        make_line(903, "C9", quantity=-1),
        make_line(904, stock_code="POST"),
        make_line(905, invoice_date=datetime(2011, 3, 13, 2, 30)),
        make_line(906, invoice_date=datetime(2010, 8, 31, 23, 59)),
    ]
    return lines + rng.sample(lines, 60)


def _generate_events(rng: random.Random, customer_ids: list[int]) -> list[dict]:
    events = []
    for message_id in range(400):
        customer_id = _maybe(
            rng, rng.choice([*customer_ids, 999]), TRADE_CUSTOMER_ID, chance=0.3
        )
        campaign = rng.choice(["Hello", "hello", "Come back"])
        timestamp = _random_timestamp(rng)
        follow_up_types = rng.sample(
            ["sent", "opened", "opened", "bounced", "Opened"], rng.randint(0, 2)
        )
        for event_type in [
            _maybe(rng, rng.choice(["sent", "sent", "held_out"]), "unsubscribed"),
            *follow_up_types,
        ]:
            events.append(
                make_event(
                    len(events),
                    message_id,
                    event_type,
                    _maybe(rng, timestamp + timedelta(rng.choice([0, 0, 5, -5])), None),
                    _maybe(rng, customer_id, None, TRADE_CUSTOMER_ID),
                    _maybe(rng, campaign, None),
                    send_cost=_maybe(
                        rng,
                        Decimal("0.03") if event_type == "sent" else None,
                        None,
                        Decimal("1.5"),
                    ),
                    logged_on=timestamp.date()
                    + timedelta(_maybe(rng, 0, 10, 300, chance=0.2)),
                )
            )
    return events + rng.sample(events, 40)


def _build_playbook_tables() -> dict[str, list[dict]]:
    campaign = {"title": "First look", "description": "Open each range | early"}
    campaign_lists = [
        [campaign, None, campaign, {"title": None, "description": "untitled"}],
        [],
        None,
        [campaign],
    ]
    segments = [*SEGMENTS[:4], "promising", *SEGMENTS[5:7], "Lost"]
    return {
        "playbook": [
            {
                "segment": name,
                "playbook_order": 9 - i,
                "campaigns": campaign_lists[i % 4],
                "urgency": [None, "", "low"][i % 3],
            }
            for i, name in enumerate(segments)
        ],
        "plan_steps": [
            {
                "plan_name": "recommendation",
                "step_no": 2,
                "segments": ["Lost", "Lost", None],
                "timing": "week 1",
            },
            {
                "plan_name": "recommendation",
                "step_no": 1,
                "segments": list(SEGMENTS),
                "action_text": "Say thanks",
            },
            {"plan_name": "Recommendation", "step_no": 1, "segments": []},
            {"plan_name": "sunset", "step_no": 1, "segments": None},
        ],
        "segment_rules": [
            {
                "rule_set": "draft",
                "rule_no": 5,
                "segment": "Champions",
                "r_min": 3,
                "m_max": 4,
            },
            {
                "rule_set": "draft",
                "rule_no": -1,
                "segment": "Big",
                "m_min": 4,
                "m_max": 99,
            },
            {
                "rule_set": "nobody",
                "rule_no": 1,
                "segment": "Lost",
                "f_min": 4,
                "f_max": 2,
            },
            {"rule_set": "Draft", "rule_no": 1, "segment": "Lost"},
        ],
    }


def awkward(seed: int = 1) -> dict[str, list[dict]]:
    """Build a dataset with nulls, ties, duplicates, boundary values, late-arriving lines, large baskets and customer skew."""
    rng = random.Random(seed)
    customer_ids = [-(2**63), -5, 0, *range(10, 150), 2**63 - 2, 2**63 - 1]
    products = [
        {
            "stock_code": code,
            "category": rng.choice(["coats", "Coats", "hats", "hats", None]),
            "price_tier": rng.choice(["premium", "premium", "Premium", None]),
            "launched_on": _maybe(
                rng, day(rng.choice([-400, 0, 366, 367, 368])).date(), None
            ),
        }
        for code in [*STOCK_CODES, "never sold", "W100"]
    ]
    lines = _generate_lines(rng, customer_ids)
    events = _generate_events(rng, customer_ids)
    return {
        "invoice_lines": lines,
        "campaign_events": events,
        "products": products,
    } | _build_playbook_tables()


def single_sale() -> dict[str, list[dict]]:
    """Build a dataset with one sale and one campaign message."""
    workbook_bytes = build_workbook(
        {"Sheet1": [HEADER, [1, "A", 1, 40544.5, 10, 1, "Norvale"]]}
    )
    return {
        "invoice_lines": [make_line()],
        "campaign_events": [make_event(1, 1, event_time=day(-30))],
        "products": [{"stock_code": "A"}],
        "workbooks": [{"file_name": "only.xlsx", "file_bytes": workbook_bytes}],
    } | _build_playbook_tables()


def undated() -> dict[str, list[dict]]:
    """Build a dataset whose invoice lines have a null date, price and invoice number."""
    lines = [
        make_line(customer_id, None, unit_price=None, invoice_date=None)
        for customer_id in range(7)
    ]
    return single_sale() | {"invoice_lines": lines}


SHOP_SCENARIOS = {
    "awkward": awkward,
    "single_sale": single_sale,
    "undated": undated,
    "empty": dict,
}
