"""Helpers for building small input tables. All people, tax IDs and phone numbers in the tests are fictitious."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from washline.sources.inputs import TABLE_LAYOUTS

SHOP = "00000000000001"
OTHER_SHOP = "00000000000002"


class ShopDataset:
    """A directory of Parquet input tables. Each append to a table writes a new part file."""

    def __init__(self, folder: Path) -> None:
        self.folder = folder
        self.rows = {name: [] for name in TABLE_LAYOUTS}
        for name in TABLE_LAYOUTS:
            self.path(name).mkdir(parents=True)
            self.add(**{name: []})

    def __fspath__(self) -> str:
        return str(self.folder)

    def path(self, name: str) -> Path:
        return self.folder / f"{name}.parquet"

    def add(self, **tables: Iterable[dict]) -> ShopDataset:
        for name, rows in tables.items():
            rows = list(rows)
            self.rows[name] += rows
            part_path = (
                self.path(name)
                / f"part-{len(list(self.path(name).iterdir())):04}.parquet"
            )
            # Write to a temporary file and rename it so that a running stream never reads a partial file.
            temp_path = part_path.with_name(f"_{part_path.name}")
            pq.write_table(
                pa.Table.from_pylist(rows, to_arrow_schema(TABLE_LAYOUTS[name][0])),
                temp_path,
            )
            temp_path.rename(part_path)
        return self


def at(value: str | datetime | None) -> datetime | None:
    """Parse an ISO string representing a UTC timestamp. Other values are returned unchanged."""
    return datetime.fromisoformat(value) if isinstance(value, str) else value


def make_cpf(number: int) -> str:
    return f"{number:011}"


def make_tenant(tenant_id: str = "t1", cnpj: str | None = SHOP) -> dict:
    return {"tenant_id": tenant_id, "cnpj": cnpj}


def make_request(
    number: int, tenant_id: str | None, campaign: str, when: str = "2025-03-15 09:00"
) -> dict:
    return {
        "request_id": number,
        "tenant_id": tenant_id,
        "campaign_type": campaign,
        "requested_at": at(when),
    }


def customer(
    number: int | None, born="1990-06-01", registered="2024-01-10 12:00", **changes
) -> dict:
    row = {
        "cnpj": SHOP,
        "id": number,
        "name": f"Cliente {number}",
        "cpf": make_cpf(number or 0),
    }
    return {
        **row,
        "phone": "(11) 90000-0001",
        "birth_ts": at(born),
        "registered_ts": at(registered),
        **changes,
    }


def make_sale(number: int, when, amount: str | None = "10.00", **changes) -> dict:
    row = {
        "cnpj": SHOP,
        "cpf": make_cpf(number),
        "sold_at": at(when),
        "amount": amount and Decimal(amount),
    }
    return {**row, "status": "SUCESSO", "payment_type": "CARTAO", **changes}


def make_log_entry(
    number: int,
    campaign: str,
    when,
    status: str | None = "sent",
    message_id=None,
    **changes,
) -> dict:
    row = {
        "cnpj": SHOP,
        "customer_id": str(number),
        "campaign_type": campaign,
        "sent_at": at(when),
        "status": status,
    }
    metadata = message_id and {"message_id": message_id, "source": "cloud-function"}
    return {**row, "created_at": at(when), "metadata": metadata, **changes}


def target(tenant_id: str, campaign: str, number: int, **changes) -> dict:
    row = {
        "tenant_id": tenant_id,
        "campaign_type": campaign,
        "customer_id": str(number),
        "name": f"Cliente {number}",
    }
    send_state = {
        "created_at": at("2025-03-14 09:30"),
        "status": "pending",
        "attempts": 0,
    }
    return {**row, "phone": "5511900000001", **send_state, **changes}


def draw(
    number: int,
    customer_number: int,
    held_out: bool,
    when="2025-03-01 09:30",
    **changes,
) -> dict:
    row = {
        "draw_id": number,
        "cnpj": SHOP,
        "campaign_type": "loyalty",
        "customer_id": str(customer_number),
    }
    return {**row, "drawn_at": at(when), "held_out": held_out, **changes}


def document(
    status: str | None = "sent",
    customer_id: str | None = "1",
    when="2025-03-14 12:00",
    **changes,
) -> dict:
    return {
        "customer_id": customer_id,
        "sent_at": at(when),
        "status": status,
        **changes,
    }


def make_change_event(
    number: int,
    op: str,
    before=None,
    after=None,
    when="2025-03-14 12:00",
    message="m1",
    campaign="loyalty",
    **changes,
) -> dict:
    row = {
        "event_id": number,
        "op": op,
        "path": f"users/{SHOP}/campaigns/{campaign}/messages/{message}",
    }
    return {
        **row,
        "before": before,
        "after": after,
        "changed_at": at(when),
        "received_at": at(when),
        **changes,
    }
