"""Test data generator for a small company whose exports cover the edge cases their schemas allow.

All names and values are synthetic, and the malformed text is intentional. Nulls, ties, duplicates, orphan records
and window boundary dates are far more common than in real data. The data is also skewed: one account owns about a
third of the rows in each table.
"""

import random
from datetime import date, datetime, timedelta

from recurra.business import DEFAULT_AS_OF_DATE

LABELS = [
    *(
        "Retail",
        "RETAIL",
        " retail\t",
        "\u00a0e-COMMERCE\u2003",
        "kal'derun",
        "3d  printing",
        "ÉCOLE élémentaire",
    ),
    *("NAN", " nan ", "", "  ", "Unknown", "中文abc", "a\nb", None),
]
NAMES = [
    "Plain",
    'Quote "and", comma',
    "Two\nlines",
    "Back\\slash\\",
    " padded ",
    "Бюро 😀",
    "",
    "NA",
    None,
]
TIERS = [
    "Starter",
    "Starter",
    "Growth",
    "Growth",
    "Enterprise",
    "Legacy",
    "growth",
    "Free",
    None,
]
PRICES = [
    "49.00",
    "49.00",
    "39.20",
    "39.22",
    "159.30",
    "199.00",
    "899.00",
    "-49.00",
    "0.00",
    "9999999999.99",
    None,
]
AMOUNTS = [
    *(
        "49.0",
        "49.0",
        "$49.00",
        "199",
        "899.00",
        "USD 1,234.565",
        "-5",
        ".5",
        "5.",
        "0",
        "1e3",
        "٤٩",
    ),
    *(
        "49.0.0",
        ".",
        "",
        "tbd",
        "9999999999.994",
        "9999999999.995",
        "0" * 50 + "7",
        "9" * 50,
        "1." + "4" * 60,
        None,
    ),
]
COUNTS = [0, 0, 1, 2, 3, 7, 7, 10, 10, 14, 21, 40, -1, 2**31 - 1, -(2**31), None]
BOUNDARY_AGES = [
    -20,
    -6,
    -1,
    0,
    1,
    14,
    15,
    30,
    31,
    55,
    56,
    57,
    59,
    60,
    61,
    89,
    90,
    91,
    111,
    112,
    113,
]
EDGE_CASE_DATES = [
    date(2023, 12, 31),
    date(2024, 1, 30),
    date(2024, 2, 29),
    date(2024, 7, 31),
    date(2025, 3, 1),
]

# Values substituted for one field of an otherwise valid billing line.
MALFORMED_FIELDS = [
    *(
        "",
        "NA",
        '"null"',
        "none",
        '""',
        '"a,""b"""',
        '"open',
        'in"side',
        '"x" ',
        "a,b",
        " 1",
        "1\n",
        "x" * 20_000,
    ),
    *("2026-02-30", "0000-01-01", "2026-1-5", "20260105", "invoice_id"),
    *("-0.005", "12345678901", "999.95", "1000", "1."),
]


def generate_messy_company(seed: int, num_accounts: int = 60) -> dict[str, list[dict]]:
    """Generate rows for all ten exports, keyed by export name."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_date() -> date:
        ages = [
            choice(BOUNDARY_AGES),
            rng.randrange(130),
            rng.randrange(130),
            rng.randrange(800),
            7 * rng.randrange(70),
        ]
        return choice(
            [
                *(DEFAULT_AS_OF_DATE - timedelta(age) for age in ages),
                choice(EDGE_CASE_DATES),
            ]
        )

    def sample_foreign_key(ids: list[str]) -> str | None:
        return rng.choices(
            [
                ids[0],
                choice(ids),
                choice([None, "nobody", ids[1].lower(), ids[1] + " "]),
            ],
            [33, 61, 6],
        )[0]

    def make_subscription(subscription_id: str) -> dict:
        start = random_date()
        return {
            "subscription_id": subscription_id,
            "customer_id": sample_foreign_key(customer_ids),
            "plan_tier": choice(TIERS),
            "start_date": start,
            "end_date": choice(
                [
                    None,
                    None,
                    None,
                    start,
                    random_date(),
                    start + timedelta(rng.randrange(400)),
                ]
            ),
            "billing_cycle": choice(["Monthly", "Annual", None]),
            "mrr_amount": choice(PRICES),
            "status": choice(
                [
                    "Active",
                    "Active",
                    "Active",
                    "Cancelled",
                    "Cancelled",
                    "Paused",
                    "active",
                    None,
                ]
            ),
            "change_type": choice(
                ["New", "Upgrade", "Downgrade", "Reactivation", None]
            ),
        }

    def make_billing_line() -> str:
        fields = [
            f"I{rng.randrange(20 * num_accounts)}",
            sample_foreign_key(subscription_ids) or "",
            str(random_date()),
            f'"{choice(AMOUNTS)}"',
        ]
        fields += [
            choice(["49.0", "-1.005", "NaN"]),
            choice(["Paid", "Failed", ""]),
            choice(["0.0", "12.25", ""]),
        ]
        if rng.random() < 0.5:
            fields[rng.randrange(len(fields))] = choice(MALFORMED_FIELDS)
        return choice([",".join(fields)] * 18 + [",".join(fields[:-1]), ""])

    customer_ids = [f"C{n}" for n in range(num_accounts)] + ["", "Cé", "C😀", "C￮"]
    subscription_ids = [f"S{n}" for n in range(4 * num_accounts)] + ["S😀", "S￮"]
    raw_customer_ids = (
        customer_ids
        + customer_ids[:1] * (num_accounts // 2)
        + rng.sample(customer_ids, 8)
    )
    invoices = [
        {
            "invoice_id": f"I{rng.randrange(15 * num_accounts)}",
            "subscription_id": sample_foreign_key(subscription_ids),
            "invoice_date": random_date(),
            "amount_due": choice(AMOUNTS),
            "amount_paid": choice(PRICES),
            "payment_status": choice(
                ["Paid", "Paid", "Failed", "Failed", "Refunded", "failed", None]
            ),
            "discount_pct": choice(["0.0", "20.0", None]),
        }
        for _ in range(20 * num_accounts)
    ]
    reformatted_invoices = [
        {**row, "amount_due": f"${row['amount_due']}"}
        for row in rng.sample(invoices, num_accounts)
    ]
    updates = [
        {
            "update_id": update_id,
            "updated_at": datetime(
                2026, 1, rng.randint(1, 4), microsecond=rng.randrange(2)
            ),
            "is_deleted": rng.random() < 0.2,
            **make_subscription(sample_foreign_key(subscription_ids) or "new"),
        }
        for update_id in range(-3, 4 * num_accounts)
    ]
    exports = {
        "customers": [
            {
                "line_no": line_no,
                "customer_id": customer_id,
                "company_name": choice(NAMES),
                "industry": choice(LABELS),
                "company_size_band": choice(["SMB", "Mid-Market", "Enterprise", None]),
                "country": choice(LABELS),
                "signup_date": random_date(),
                "acquisition_channel": choice(
                    ["Organic", "Outbound Sales", "Outbound Sales", "", None]
                ),
                "assigned_csm": choice(["Manager A", "Manager B", "", None, None]),
            }
            for customer_id, line_no in zip(
                raw_customer_ids,
                rng.sample(range(10 * num_accounts), len(raw_customer_ids)),
            )
        ],
        "subscriptions": [
            make_subscription(subscription_id) for subscription_id in subscription_ids
        ],
        "invoices": invoices
        + reformatted_invoices
        + rng.choices(invoices, k=num_accounts)
        + invoices[:1] * (2 * num_accounts),
        "usage_events": [
            {
                "event_id": f"E{n}",
                "customer_id": sample_foreign_key(customer_ids),
                "event_date": random_date(),
                "feature_used": choice(
                    [
                        "Forms",
                        "Forms",
                        "forms",
                        "Timelines",
                        "Webhooks",
                        "",
                        "Unspecified",
                        None,
                    ]
                ),
                "active_users_count": choice(COUNTS),
                "login_count": choice(COUNTS[:-3] * 9 + COUNTS),
                "received_date": random_date(),
            }
            for n in range(40 * num_accounts)
        ],
        "support_tickets": [
            {
                "ticket_id": f"T{n}",
                "customer_id": sample_foreign_key(customer_ids),
                "created_date": random_date(),
                "priority": choice(["Low", "Medium", "High", "Urgent", "high", None]),
                "category": choice(NAMES),
                "resolution_hours": choice(COUNTS),
                "csat_score": choice([1, 2, 3, 3, 4, 5, 0, 6, None]),
            }
            for n in range(15 * num_accounts)
        ],
        "plan_prices": [
            {"plan_tier": tier, "list_price": price}
            for tier, price in {
                "Starter": 49,
                "Growth": 199,
                "Enterprise": 899,
                "Free": 0,
                "growth": -1,
            }.items()
        ],
        "subscription_updates": updates + rng.sample(updates, num_accounts // 2),
        "billing_export_lines": [
            {
                "line_id": n,
                "file_name": f"week{n % 3}.csv",
                "line_text": make_billing_line(),
            }
            for n in range(10 * num_accounts)
        ],
    }
    attempts = [
        {
            "attempt_id": n,
            "invoice_id": sample_foreign_key([row["invoice_id"] for row in invoices]),
            "attempt_date": random_date(),
            "amount": choice(PRICES),
            "result": choice(
                [
                    "Succeeded",
                    "Succeeded",
                    "Succeeded",
                    "Declined",
                    "Refunded",
                    "succeeded",
                    None,
                ]
            ),
        }
        for n in range(40 * num_accounts)
    ]
    actions = [
        {
            "action_id": n,
            "customer_id": sample_foreign_key(customer_ids),
            "action_date": random_date(),
            "action_type": choice(NAMES),
        }
        for n in range(10 * num_accounts)
    ]
    return exports | {
        "payment_attempts": attempts + rng.sample(attempts, num_accounts),
        "retention_actions": actions,
    }
