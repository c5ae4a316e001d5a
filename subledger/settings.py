"""The reference time and business settings shared across jobs.

A threshold that only one job uses is a parameter of that job instead.
"""

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

# Payment methods that count towards income.
INCOME_GATEWAYS = (
    "telegram_stars",
    "tribute",
    "yookassa",
    "cryptobot",
    "heleket",
    "mulenpay",
    "pal24",
    "wata",
    "platega",
    "cloudpayments",
    "freekassa",
    "kassa_ai",
    "riopay",
    "severpay",
)


@dataclass(frozen=True)
class Settings:
    """The reference time (``as_of``, truncated to seconds) and the shop's business settings. Amounts are in kopeks.

    No job reads the wall clock, so reruns, task retries and backfills are deterministic for a given ``as_of``.
    """

    as_of: datetime = datetime(2024, 1, 30, 23, 59, 59, tzinfo=UTC)
    income_gateways: tuple[str, ...] = INCOME_GATEWAYS
    default_device_kopeks: int = 5_000
    default_commission_percent: int = 25
    first_topup_minimum_kopeks: int = 10_000
    invitee_bonus_kopeks: int = 10_000
    inviter_bonus_kopeks: int = 10_000
    webhook_guard_seconds: int = 60

    def __post_init__(self) -> None:
        if self.as_of.tzinfo is None:
            raise ValueError("as_of needs a time zone")
        object.__setattr__(
            self, "as_of", self.as_of.astimezone(UTC).replace(microsecond=0)
        )
        object.__setattr__(self, "income_gateways", tuple(self.income_gateways))

    def ago(self, **duration: float) -> datetime:
        """Return ``as_of`` minus ``duration``, given as ``timedelta`` keyword arguments."""
        return self.as_of - timedelta(**duration)

    def ahead(self, **duration: float) -> datetime:
        """Return ``as_of`` plus ``duration``, given as ``timedelta`` keyword arguments."""
        return self.as_of + timedelta(**duration)

    def midnight(self, days_ago: int = 0) -> datetime:
        """Return the start of the UTC day ``days_ago`` days before ``as_of``."""
        return self.ago(days=days_ago).replace(
            hour=0, minute=0, second=0, microsecond=0
        )


DEFAULTS = Settings()
