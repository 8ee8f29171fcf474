"""Campaign definitions shared by the daily run, reports and replays over other dates."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from enum import Enum, auto
from functools import partial

from pyspark.sql import Column

from washline.operators.contacts import has_birthday, has_registered
from washline.operators.purchases import (
    INACTIVE_DAYS,
    LOYALTY_PURCHASES,
    VOUCHER_DAYS,
    is_frequent,
    is_inactive,
)
from washline.operators.suppression import Cooldowns

COOLDOWN_DAYS = 30


class SalesScope(Enum):
    """The range of sales history that a campaign's rule requires."""

    NONE = auto()
    PERIOD = auto()
    ALL_TIME = auto()


@dataclass(frozen=True)
class Campaign:
    """A customer selection rule and its suppression settings.

    Attributes:
        name: The ``campaign_type`` of its targets and messages.
        rule: Builds a predicate over a contact, ``today`` and, if it needs sales, the contact's purchase profile.
            To support replay over a date range, a rule that needs sales must depend only on the profile.
        payload: Maps each payload field to its source column.
        cooldown_days: A message at most this many days old suppresses another. ``None`` suppresses permanently.
        voucher_days: A voucher payment at most this many days old excludes the buyer. ``None`` disables the check.
        sales: The sales history the rule requires. Campaigns that require any only target customers with a purchase.
    """

    name: str
    rule: Callable[[], Column]
    payload: Mapping[str, str]
    cooldown_days: int | None
    voucher_days: int | None = None
    sales: SalesScope = SalesScope.NONE

    def __post_init__(self) -> None:
        if self.voucher_days is not None and not self.needs_sales:
            raise ValueError(
                f"campaign {self.name!r} cannot exclude voucher users without reading sales"
            )

    @property
    def needs_sales(self) -> bool:
        return self.sales is not SalesScope.NONE


def birthday() -> Campaign:
    """Target customers on their birthday, at most once that day."""
    payload = {"birth_date": "birth_ts", "registration_date": "registered_ts"}
    return Campaign("birthday", has_birthday, payload, cooldown_days=0)


def welcome(days: int = 1) -> Campaign:
    """Target customers only once, ``days`` after registration. Missed run dates are not backfilled."""
    payload = {"registration_date": "registered_ts"}
    return Campaign(
        "welcome", partial(has_registered, days), payload, cooldown_days=None
    )


def reactivation(
    min_days: int = INACTIVE_DAYS,
    cooldown_days: int = COOLDOWN_DAYS,
    voucher_days: int = VOUCHER_DAYS,
) -> Campaign:
    """Target inactive buyers. The voucher exclusion only has an effect when ``voucher_days >= min_days``."""
    payload = {
        "last_purchase_date": "last_purchase_ts",
        "days_since_last_purchase": "days_since_last_purchase",
    }
    rule = partial(is_inactive, min_days)
    return Campaign(
        "reactivation", rule, payload, cooldown_days, voucher_days, SalesScope.ALL_TIME
    )


def loyalty(
    min_purchases: int = LOYALTY_PURCHASES,
    cooldown_days: int = COOLDOWN_DAYS,
    voucher_days: int = VOUCHER_DAYS,
) -> Campaign:
    """Target frequent buyers, excluding those who recently paid with a voucher."""
    payload = {
        "last_purchase_date": "period_last_ts",
        "purchase_count": "purchase_count",
        "total_spent": "total_spent",
    }
    rule = partial(is_frequent, min_purchases)
    return Campaign(
        "loyalty", rule, payload, cooldown_days, voucher_days, SalesScope.PERIOD
    )


STANDARD_CAMPAIGNS = (birthday(), welcome(), reactivation(), loyalty())


def names(campaigns: Iterable[Campaign] = STANDARD_CAMPAIGNS) -> list[str]:
    """Return the ``campaign_type`` of each campaign, in priority order."""
    return [campaign.name for campaign in campaigns]


def cooldowns_by_campaign(
    campaigns: Iterable[Campaign] = STANDARD_CAMPAIGNS,
) -> Cooldowns:
    """Map each campaign name to its cooldown in days."""
    return {campaign.name: campaign.cooldown_days for campaign in campaigns}


def select_campaigns(name: str) -> tuple[Campaign, ...]:
    """Return the standard campaign with the given name, or all four for ``all``."""
    selected = tuple(
        campaign for campaign in STANDARD_CAMPAIGNS if name in ("all", campaign.name)
    )
    if not selected:
        raise ValueError(f"unknown campaign {name!r}; choose 'all' or one of {names()}")
    return selected
