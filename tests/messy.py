"""Synthetic dirty tables that satisfy only the constraints guaranteed by the real ones.

Values are sampled from small pools, so keys collide, timestamps tie or fall exactly on a boundary, and every nullable
column has nulls. The data is skewed: one business, buyer, customer and message each account for a large share of rows.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from tests.tables import OTHER_SHOP, SHOP, ShopDataset, at, make_cpf, make_tenant

BUSINESSES = [SHOP] * 5 + [OTHER_SHOP] * 2 + ["", "12.345/0001-ç "]
ACCOUNTS = {
    "t1": SHOP,
    "t2": SHOP,
    "007": OTHER_SHOP,
    "a/b=é": BUSINESSES[-1],
    "": SHOP,
    "t6": None,
    "t7": "",
    "t8": " ",
}
CAMPAIGNS = [
    "birthday",
    "welcome",
    "reactivation",
    "reactivation",
    "loyalty",
    "loyalty",
    "promo",
    "Birthday",
    "verão",
]
STATUSES = [
    "pending",
    "sent",
    "delivered",
    "failed",
    "failed",
    "read",
    "SENT",
    "",
    None,
]
IDS = [*range(90), -5, 2**53 + 1, 2**63 - 1]
EDGE_CASE_CPFS = [
    None,
    "",
    "0" * 11,
    "000.000.000-03",
    "abc",
    f"{make_cpf(4)}\n",
    "１２３４５６７８９０１",
]
EDGE_CASE_PHONES = [
    None,
    "",
    "90000-0001",
    "sem telefone",
    "0" * 11,
    "011 90000-0001",
    "55 3000-0001",
    "９" * 11,
    "1" * 22,
]
NAMES = [
    None,
    "",
    "  ",
    "Ana",
    "ana ",
    "Anna",
    "Âna",
    'Zoë "Z"\t😀',
    "Ａ",
    "İpek\nLima",
    "Beatriz",
    "Beatris",
]
AMOUNTS = [None, "0.00", "-3.50", "17.90", "17.90", "21.35", "9999999999999999.99"]
MIDNIGHT = at("2025-03-15 03:00")


class _RandomDataGenerator(Random):
    def instant(self) -> datetime:
        """Return a random timestamp at or near a local-midnight boundary, or at a fixed offset from one."""
        if self.random() < 0.05:
            return at(
                self.choice(
                    [
                        "2018-01-15 02:30",
                        "2018-02-18 02:30",
                        "2018-11-04 03:00",
                        "2018-11-04 02:59:59",
                    ]
                )
            )
        days = self.choice(
            [
                -1,
                0,
                1,
                2,
                7,
                8,
                14,
                29,
                30,
                31,
                89,
                90,
                91,
                104,
                105,
                self.randrange(-40, 300),
            ]
        )
        offset = self.choice(
            [
                0,
                0,
                -1,
                1,
                2 * 3600 * 10**6,
                4 * 3600 * 10**6 + 1,
                23400 * 10**6,
                50_000_123_456,
            ]
        )
        return MIDNIGHT - timedelta(days=days) + timedelta(microseconds=offset)

    def maybe(self, value):
        return None if self.random() < 0.1 else value

    def number(self) -> int:
        return 3 if self.random() < 0.25 else self.choice(IDS)

    def cpf(self, number: int) -> str | None:
        return (
            self.choice(EDGE_CASE_CPFS)
            if self.random() < 0.15
            else make_cpf(number % 80)
        )

    def customer_id(self) -> str | None:
        return (
            self.choice([None, "", "007", "7 ", "000", "x", "999"])
            if self.random() < 0.15
            else str(self.number())
        )

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 5) + rows[:1] * 12
        self.shuffle(rows)
        return rows


def write_messy_tables(shop: ShopDataset, seed: int) -> ShopDataset:
    dice = _RandomDataGenerator(seed)
    targets = {
        (row["tenant_id"], row["campaign_type"], row["customer_id"]): row
        for row in map(_make_target, [dice] * 200)
    }
    return shop.add(
        tenants=[make_tenant(*account) for account in ACCOUNTS.items()],
        run_requests=[_make_request(dice, request_id) for request_id in range(150)],
        shop_customers=dice.with_repeats([_make_customer(dice) for _ in range(400)]),
        shop_sales=dice.with_repeats([_make_sale(dice) for _ in range(2500)]),
        message_history=dice.with_repeats(
            [_make_history_row(dice) for _ in range(600)]
        ),
        message_feed=dice.with_repeats(
            [_event(dice, event_id) for event_id in range(500)]
        ),
        stored_targets=targets.values(),
        holdout_log=[_make_draw(dice, draw_id) for draw_id in range(400)],
        sales_feed=_make_deliveries(dice),
    )


def _make_request(dice: _RandomDataGenerator, request_id: int) -> dict:
    return {
        "request_id": request_id,
        "tenant_id": dice.choice([*ACCOUNTS, "t1", "007", None, "T1", "t1 "]),
        "campaign_type": dice.choice([*CAMPAIGNS, "all"]),
        "requested_at": dice.choice([MIDNIGHT, *(dice.instant() for _ in range(6))]),
    }


def _make_draw(dice: _RandomDataGenerator, draw_id: int) -> dict:
    return {
        "draw_id": draw_id,
        "cnpj": dice.choice(BUSINESSES),
        "campaign_type": dice.choice(CAMPAIGNS),
        "customer_id": dice.customer_id() or "",
        "drawn_at": dice.instant(),
        "held_out": dice.random() < 0.5,
    }


def _make_customer(dice: _RandomDataGenerator) -> dict:
    customer_id = dice.number()
    phone_suffix = dice.randrange(400)
    phones = [
        f"(11) 90000-{phone_suffix:04}",
        f"+55 11 90000-{phone_suffix:04}",
        f"(21) 3000-{phone_suffix:04}",
        dice.choice(EDGE_CASE_PHONES),
    ]
    birth_dates = [
        "1950-03-15 23:59:59.999999",
        "1990-03-15",
        "1990-03-16 01:00",
        "1992-02-29",
        "1970-01-01",
        "1985-03-01",
    ]
    return {
        "cnpj": dice.choice(BUSINESSES),
        "id": dice.maybe(customer_id),
        "name": dice.choice(NAMES),
        "cpf": dice.cpf(customer_id if dice.random() < 0.9 else dice.number()),
        "phone": dice.choice(phones),
        "birth_ts": dice.maybe(at(dice.choice(birth_dates))),
        "registered_ts": dice.maybe(dice.instant()),
    }


def _make_sale(dice: _RandomDataGenerator) -> dict:
    customer_id = dice.number()
    inactivity_offset = timedelta(days=91 if customer_id % 3 == 1 else 0)
    return {
        "cnpj": dice.choice(BUSINESSES),
        "cpf": dice.cpf(customer_id),
        "sold_at": dice.maybe(dice.instant() - inactivity_offset),
        "amount": (amount := dice.choice(AMOUNTS)) and Decimal(amount),
        "status": dice.choice(
            ["SUCESSO"] * 12 + ["FALHA", "sucesso", "SUCESSO ", None]
        ),
        "payment_type": dice.choice(["PIX"] * 8 + ["VOUCHER", "voucher", None]),
    }


def _make_deliveries(dice: _RandomDataGenerator) -> list[dict]:
    sales = dice.with_repeats([_make_sale(dice) for _ in range(100)])
    deliveries = dice.with_repeats(
        [{**sale, "sale_id": sale_id} for sale_id, sale in enumerate(sales)]
    )
    return [
        {**sale, "delivery_id": delivery_id, "received_at": dice.instant()}
        for delivery_id, sale in enumerate(deliveries)
    ]


def _make_history_row(dice: _RandomDataGenerator) -> dict:
    source = dice.choice(["cloud-function", "status-update"])
    return {
        "cnpj": dice.choice(BUSINESSES),
        "customer_id": dice.customer_id(),
        "campaign_type": dice.choice([*CAMPAIGNS, ""]),
        "sent_at": dice.maybe(dice.instant()),
        "status": dice.choice(STATUSES),
        "previous_status": dice.choice(STATUSES),
        "message_content": dice.choice(["", "Olá!", None]),
        "phone": dice.choice(
            [None, "", *(f"551190000000{digit}" for digit in range(8))]
        ),
        "created_at": dice.maybe(dice.instant()),
        "updated_at": dice.instant() if source == "status-update" else None,
        "metadata": dice.maybe(
            {
                "message_id": dice.maybe(f"m{dice.number() % 20}"),
                "source": dice.maybe(source),
            }
        ),
    }


def _event(dice: _RandomDataGenerator, event_id: int) -> dict:
    def make_snapshot() -> dict | None:
        fields = {
            "customer_id": dice.customer_id(),
            "sent_at": dice.maybe(dice.instant()),
        }
        return dice.maybe(
            {
                **fields,
                "status": dice.choice(STATUSES),
                "content": dice.maybe("Olá!"),
                "phone": None,
            }
        )

    segment = dice.choice(
        [*BUSINESSES, SHOP, f"CNPJ_{SHOP}", f"{SHOP}\n", "t1", "t7", "nobody"]
    )
    path = f"users/{segment}/campaigns/{dice.choice(CAMPAIGNS)}/messages/m{dice.number() % 20}"
    invalid_paths = [
        f"{path}/receipts/1",
        f"archive/{path}",
        f"{path}/",
        path.replace("messages", "targets"),
    ]
    changed_at = dice.instant()
    return {
        "event_id": event_id,
        "op": dice.choice(["create"] * 4 + ["update"] * 4 + ["delete", "CREATE"]),
        "path": dice.choice(invalid_paths) if dice.random() < 0.1 else path,
        "before": make_snapshot(),
        "after": make_snapshot(),
        "changed_at": changed_at,
        "received_at": changed_at + timedelta(hours=dice.choice([0, 1, 1.0001, 9000])),
    }


def _make_target(dice: _RandomDataGenerator) -> dict:
    birth_date = dice.maybe("1990-03-15T00:00:00.000Z")
    payload = {
        "birth_date": birth_date,
        "purchase_count": 7,
        "total_spent": Decimal("0.10"),
    }
    return {
        "tenant_id": dice.choice([*ACCOUNTS, "t1", "t1", "gone"]),
        "campaign_type": dice.choice([*CAMPAIGNS[:7], ""]),
        "customer_id": dice.customer_id() or "",
        "name": dice.choice(NAMES),
        "phone": dice.maybe("5511900000001"),
        "data": dice.maybe(payload),
        "created_at": dice.instant(),
        "status": dice.choice(["pending", "pending", *STATUSES]),
        "attempts": dice.maybe(dice.randrange(3)),
    }
