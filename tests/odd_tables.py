"""A full set of small input tables covering the edge cases their key constraints allow.

All data is synthetic, including names, document numbers and malformed lines. Timestamps are drawn
from a few fixed offsets, so that ties and exact window boundaries are common.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from settlebook.instants import DAY, HOUR, MINUTE, SECOND, TICK, UTC
from settlebook.plans.migration.replication import KEY_COLUMNS
from settlebook.plans.migration.transfer import PRIMARY_KEYS
from tests.building import make_account, line, payment, version

# The last day of a 31-day month, so that subtracting six months requires month-end clamping.
END_TIME = datetime(2025, 10, 31, 17, tzinfo=UTC)
MAX_AMOUNT = "9999999999999999.99"

INSTITUTION_CODES = ["001", "001", "001", "002", "003", "004", "005", "1", ""]
ACCOUNT_IDS = ["a0"] * 6 + [f"a{n}" for n in range(1, 12)] + [None, "unknown"]
AMOUNTS = ["10.00"] * 8 + [
    "0.01",
    "0.05",
    "99.99",
    "1234.56",
    "0.00",
    "-5.25",
    MAX_AMOUNT,
]
STATUSES = (
    ["settled"] * 9
    + ["pending"] * 3
    + ["failed", "reversed", " Settled ", "", "settled\t"]
)
TYPES = ["pix"] * 9 + ["ted", "boleto", "card", "card", "PIX ", "PİX", "cheque"]
LATENCIES = [
    None,
    -3 * SECOND,
    0 * SECOND,
    50_000 * TICK,
    1_250_000 * TICK,
    7 * HOUR,
    2 * DAY,
]
METADATA = [
    "{}",
    '{"channel": "app"}',
    '{"cpf": "000", "split": [1, 2.50, null], "note": "a,b}"}',
    '{"cpf": null}',
    '{"cpf": 1, "k": 1, "k": 2, "cpf": 2}',
    '{"CPF": "000", "holder_name": "Fulano", "😀": 1, "～": 2}',
    '{"payer": [{"Holder_Name": "Fulano"}]}',
    '{"\\u0063pf": "000", "": 0}',
    '{"memo": "x, \\"cpf\\": y", "cpf_checked": true}',
    ' { "incident_demo" : true } ',
    '{"incident_demo": "true"}',
    '{"drill": {"incident_demo": true}, "Incident_Demo": true}',
    '{"incident_demo": true, "cpf": 1} trailing',
    '{"incident_demo": true, "cpf": ',
    "{'cpf': 1}",
    '[{"cpf": 1}]',
    "null",
    "",
]
FEE_SCHEDULES = {
    "001": '{"pix": 0.03, "ted": 4, "boleto": "1.50", "card_pct": 1.5e-2}',
    "002": '{"pix": null, "ted": {"flat": 1}, "card": 0.5, "boleto": -1}',
    "003": "[0.5]",
    "004": '{"pix": 0.1',
    "006": "{}",
}
FIELD_VARIANTS = [
    [
        "0.00",
        "-1.00",
        "1.5",
        ".50",
        " 1.00",
        "1e3",
        "１.００",
        "1.00\n",
        MAX_AMOUNT,
        "1" + MAX_AMOUNT,
        "007.10",
    ],
    ["Settled", "settled ", "", "pending"],
    ["PIX", "", "card"],
    ["", "é"],
    ["", "é"],
    ["", '"quoted"'],
    ["", "\\n"],
    [
        "2025-02-30T10:00:00+00",
        "2024-02-29T23:59:59-14",
        "2025-01-31T24:00:00+00",
        "2025-01-31T10:00:60+00",
        "2025-01-31T10:00:00+15",
        "2025-01-31T10:00:00Z",
        "2025-01-31 10:00:00+00",
        "2025-01-31T10:00:00+00:00",
        "1969-12-31T23:59:59+14",
        "",
    ],
    [
        "2025-13-01T00:00:00+00",
        "2025-01-31T10:00:00-00",
        "2025-01-31T10:00:00+00\r",
        "",
    ],
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate the rows of every input table, keyed by table name."""
    rng = Random(seed)
    payments = _generate_payments(rng)
    tables = {
        "payments": payments,
        "payment_versions": _generate_payment_versions(rng, payments),
        "payment_files": _generate_file_rows(),
        "reconciliation_lines": _generate_reconciliation_lines(rng, payments),
        "accounts": _generate_accounts(rng),
        "job_runs": _generate_job_runs(rng),
        "sync_watermarks": _generate_watermarks(payments),
        **_generate_legacy_tables(rng),
    }
    return {
        **tables,
        "legacy_changes": _generate_change_events(rng, tables),
        "fraud_reports": [
            {**line(n, rng.choice(payments)), "id": n, "verdict": verdict}
            for n, verdict in enumerate(["confirmed", "confirmed", "dismissed"] * 60)
        ],
    }


def _generate_change_events(rng: Random, tables: dict[str, list[dict]]) -> list[dict]:
    """Generate out-of-order CDC events with duplicates, using few keys so each changes often."""
    changes = []
    for position in range(400):
        table_name = rng.choice(list(KEY_COLUMNS))
        key = rng.choice(
            [None, *(row[PRIMARY_KEYS[table_name]] for row in tables[table_name][:25])]
        )
        changes.append(
            {
                **rng.choice(tables[table_name]),
                KEY_COLUMNS[table_name]: key,
                "position": (position - 50) * 10**12,
                "origin": "old" if position < 300 else "new",
                "table_name": rng.choice([table_name] * 20 + ["audit"]),
                "operation": rng.choice(
                    ["insert", "update", "update", "delete", "truncate"]
                ),
            }
        )
    return rng.sample(changes, len(changes)) + rng.sample(changes, 40)


def _generate_timestamp(rng: Random) -> datetime:
    days = rng.choice(
        [0] * 8 + [1, 1, 1, 2, 2, 3, 4, 6, 7, 8, 30, 90, 91, 184, 185, 730, 731]
    )
    minutes = rng.choice(
        [0, 0, 5, 5, 10, 15, 25, 60, 65, 120, 180, 300, 540, 1_020, 1_025]
    )
    return (
        END_TIME
        - days * DAY
        - minutes * MINUTE
        - rng.choice([0, 0, 0, 1, 999_999]) * TICK
    )


def _generate_payments(rng: Random) -> list[dict]:
    ids = [f"p{n}" for n in range(400)] + ["", "P1", "😀", "～"]
    keys = {(rng.choice(ids), _generate_timestamp(rng)) for _ in range(700)} | {
        ("last", END_TIME)
    }
    rows = []
    for payment_id, created_at in sorted(keys):
        latency = rng.choice(LATENCIES)
        rows.append(
            payment(
                payment_id,
                created_at,
                rng.choice(AMOUNTS),
                external_id=f"e{rng.randrange(300)}",
                status=rng.choice(STATUSES),
                type=rng.choice(TYPES),
                source_institution=rng.choice(INSTITUTION_CODES),
                destination_institution=rng.choice(INSTITUTION_CODES[:5] + ["999"]),
                source_account_id=rng.choice(ACCOUNT_IDS),
                destination_account_id=rng.choice(ACCOUNT_IDS),
                settled_at=None if latency is None else created_at + latency,
                metadata=rng.choice(METADATA),
            )
        )
    isolated_drill_payment = payment(
        "drill", END_TIME - 50 * DAY, metadata='{"incident_demo":true}'
    )
    max_settled_at_payment = payment(
        "never", END_TIME - DAY, settled_at=datetime.max.replace(tzinfo=UTC)
    )
    return [*rows, isolated_drill_payment, max_settled_at_payment]


def _generate_payment_versions(rng: Random, payments: list[dict]) -> list[dict]:
    rows = [version(payment("vanished", END_TIME - 60 * DAY))]
    overrides = [
        {},
        {},
        {"status": "pending", "settled_at": None},
        {"status": "failed", "settled_at": None},
        {"status": "reversed", "settled_at": END_TIME + 9 * DAY},
        {"type": "ted", "amount": Decimal("3.33"), "source_institution": "002"},
        {"source_account_id": None},
    ]
    delays = [SECOND, HOUR, HOUR + TICK, DAY, 36 * HOUR, 3 * DAY, 7 * DAY, 20 * DAY]
    for row in payments:
        if row["created_at"] <= END_TIME - HOUR:
            load_delays = rng.sample(delays, rng.randrange(4))
            for loaded_at in sorted(
                {min(row["created_at"] + delay, END_TIME) for delay in load_delays}
            ):
                version_row = version(row, loaded_at, **rng.choice(overrides))
                rows += [version_row] * rng.choice([1, 1, 3])
    rng.shuffle(rows)
    return rows


def _generate_file_rows() -> list[dict]:
    valid_fields = "12.50 settled pix 001 002 a1 a2 2025-01-31T23:59:59-03 2025-02-01T03:00:05+00".split()
    lines = [
        "",
        "\t" * 8,
        "\t".join(valid_fields[:8]),
        "\t".join([*valid_fields, ""]),
        "\t".join(valid_fields * 3),
    ]
    lines += ["\t".join(valid_fields)] * 2
    for index, variants in enumerate(FIELD_VARIANTS):
        lines += [
            "\t".join([*valid_fields[:index], v, *valid_fields[index + 1 :]])
            for v in [*variants, "\\N"]
        ]
    rows = [
        {"file_name": f"part {n % 2}.tsv", "line_no": n // 2 + 1, "line": text}
        for n, text in enumerate(lines)
    ]
    return rows + rows[::3]


def _generate_reconciliation_lines(rng: Random, payments: list[dict]) -> list[dict]:
    matched_payments = rng.choices(payments, k=400) + [payments[0]] * 40
    unmatched_payments = [
        {**row, "created_at": row["created_at"] - 7 * TICK} for row in payments[:10]
    ]
    rows = []
    for n, row in enumerate(matched_payments + unmatched_payments):
        shortfall = Decimal(rng.choice(["0", "0", "0", "0.01", "0.02", "7.00"]))
        received_amount = rng.choice(
            [row["amount"] - shortfall] * 6 + [0, -row["amount"]]
        )
        delay = rng.choice([-TICK, timedelta(0), HOUR, HOUR, DAY, DAY + TICK, 9 * DAY])
        rows.append(
            line(f"l{n}", row, received_amount, reconciled_at=row["created_at"] + delay)
        )
    return rows


def _generate_accounts(rng: Random) -> list[dict]:
    return [
        make_account(
            f"a{n}",
            account_number=str(n % 10),
            institution_code="999" if n == 12 else "001",
            holder_name=rng.choice([" FULANO ", "José", ""]),
            account_type=rng.choice(["checking", "savings", "Checking"]),
            status={3: "blocked", 4: "blocked", 5: "closed", 6: "Blocked"}.get(
                n, "active"
            ),
            erasure_requested_at=END_TIME if n in (0, 1, 13) else None,
        )
        for n in range(14)
    ]


def _generate_job_runs(rng: Random) -> list[dict]:
    jobs = ["fact_sync"] * 6 + [
        "ref_sync",
        "Fact_Sync",
        "backup_source",
        "backup_legacy",
    ]
    rows = []
    for n in range(160):
        started_at = _generate_timestamp(rng) + rng.choice([0, 0, 1]) * MINUTE
        failed = n % 5 == 0
        rows.append(
            {
                "run_id": f"r{n}",
                "job": rng.choice(jobs),
                "started_at": started_at,
                "finished_at": started_at + rng.choice([0, 1]) * MINUTE,
                "rows_read": rng.randrange(50),
                "rows_written": rng.randrange(50),
                "lag_seconds": rng.choice(
                    [0.0, 300.0, 300.5, 900.0, float("nan"), -1.0]
                ),
                "duration_ms": rng.randrange(1_000),
                "status": "error" if failed else "ok",
                "error": "first line\nsecond line" if failed else "",
            }
        )
    return rows + rows[::4]


def _generate_watermarks(payments: list[dict]) -> list[dict]:
    tied_ids = sorted(
        row["id"] for row in payments if row["settled_at"] == END_TIME - 5 * MINUTE
    )
    watermarks = [
        ("insert", END_TIME + DAY, "", END_TIME - HOUR),
        ("insert", END_TIME - 3 * HOUR, "", END_TIME),
        ("insert", END_TIME - HOUR, "", END_TIME),
        ("mutate", END_TIME - 5 * MINUTE, "", END_TIME),
        ("mutate", END_TIME - 5 * MINUTE, tied_ids[len(tied_ids) // 2], END_TIME),
        ("other", END_TIME, "", END_TIME),
    ]
    columns = ("sync_pass", "last_value", "last_id", "committed_at")
    return [
        {**dict(zip(columns, watermark)), "rows_committed": 1}
        for watermark in watermarks
    ] * 2


def _generate_identifiers(rng: Random, index: int) -> dict:
    """Generate a user's document number and email.

    The first 40 users form a single chain, linked alternately by document number and email.
    """
    if index < 40:
        email = f"user{(index + 1) // 2}@example.invalid"
        if index % 2:
            return {"document": f"00{index // 2}", "email": email}
        return {"document": f"0.0-{index // 2}", "email": f" {email.upper()} "}
    emails = [
        "",
        " ",
        "7",
        "É@example.invalid",
        "é@example.invalid",
        f"{index}@example.invalid",
    ]
    return {
        "document": rng.choice(["n/d", "n/d", "7", "٧"]),
        "email": rng.choice(emails),
    }


def _generate_legacy_tables(rng: Random) -> dict[str, list[dict]]:
    def generate_audit_timestamps() -> dict:
        return {
            "created_at": END_TIME - rng.choice([900, 100, 10]) * DAY,
            "updated_at": END_TIME,
        }

    def generate_amount() -> Decimal:
        return Decimal(
            rng.choice(
                ["0.00", "-0.05", "10.00", "10.00", "20.00", "5000.01", MAX_AMOUNT]
            )
        )

    institutions = [
        {
            "institution_code": code,
            "institution_name": "" if code == "003" else "Banco Igual",
            "short_name": f"B{code}",
            "type": "bank",
            "settlement_window": {"002": "D+0", "003": "D+2", "004": "D+x"}.get(
                code, "D+1"
            ),
            "fee_schedule": schedule,
            "max_tx_per_day": 20,
            "supports_pix": code != "003",
            "active": code != "002",
            **generate_audit_timestamps(),
        }
        for code, schedule in FEE_SCHEDULES.items()
    ]
    partners = [
        {
            "id": n,
            "institution_code": rng.choice(INSTITUTION_CODES),
            "partner_name": f"Partner {n}",
            "partnership_type": rng.choice(
                ["acquirer", "acquirer", "issuer", "Acquirer"]
            ),
            "contract_status": rng.choice(
                ["active", "active", "active", "terminated", ""]
            ),
            "fee_share": Decimal(rng.choice(["0", "0.1234", "1", "1.5", "-0.1"])),
            "since": generate_audit_timestamps()["created_at"].date(),
        }
        for n in range(30)
    ]
    user_ids = rng.sample(range(-5, 500), 59) + [2**62]
    users = [
        {
            "id": user_id,
            "full_name": f"User {n}",
            **_generate_identifiers(rng, n),
            "status": rng.choice(["active", "suspended"]),
            **generate_audit_timestamps(),
        }
        for n, user_id in enumerate(user_ids)
    ]
    accounts = [
        {
            "id": 3 * n,
            "user_id": rng.choice([user_ids[0]] * 20 + user_ids + [777]),
            "institution_code": rng.choice(INSTITUTION_CODES),
            "account_number": str(rng.randrange(9)),
            "account_type": rng.choice(["checking", "savings", ""]),
            "status": rng.choice(["active"] * 5 + ["closed", "Active"]),
            "balance": generate_amount(),
            **generate_audit_timestamps(),
        }
        for n in range(300)
    ]
    limits = [
        {
            "account_id": 3 * n,
            **{
                column: generate_amount()
                for column in ("daily_limit", "monthly_limit", "per_tx_limit")
            },
            **generate_audit_timestamps(),
        }
        for n in rng.sample(range(310), 250)
    ]
    return {
        "institutions": institutions,
        "institution_partners": partners,
        "legacy_users": users,
        "legacy_accounts": accounts,
        "account_limits": limits,
    }
