"""Status codes, keys and parameters for out-of-stock detection."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, fields
from enum import Enum

IN_STOCK = 1
OUT_OF_STOCK = 2
UNRATED = 3

ITEM_DAY = ("item_key", "retailer_key", "day_key")
STORE_ITEM = ("venue_key", "item_key", "retailer_key")
FACT_KEY = ("venue_key", "item_key", "retailer_key", "day_key")

# Seed for pseudorandom tie-breaking between clusters and between stores.
TIE_BREAK_SEED = 20200501

# The retailer keys to process; ``None`` selects all retailers.
Retailers = Collection[int] | None


class Hierarchy(Enum):
    """The item dimension column that holds an item's subcategory."""

    CURRENT = "subcategory_key"
    HISTORY = "history_subcategory_key"


class _RequiredFieldsMixin:
    def __post_init__(self) -> None:
        missing = [f.name for f in fields(self) if getattr(self, f.name) is None]
        if missing:
            raise ValueError(f"missing parameter: {', '.join(missing)}")


@dataclass(frozen=True, kw_only=True)
class Rules(_RequiredFieldsMixin):
    """Parameters for deriving a stock status from a sales gap.

    Attributes:
        min_gap: gaps shorter than this many days are always labelled in stock.
        history_limit: items with a longer gap are treated as delisted and excluded.
        spike_duration: number of days a demand spike remains fully active after its reset.
        threshold_factor: fraction of its threshold at which an item is labelled out of stock.
    """

    min_gap: int
    history_limit: int
    spike_duration: int
    threshold_factor: float


STANDARD_RULES = Rules(
    min_gap=3, history_limit=60, spike_duration=5, threshold_factor=0.75
)


@dataclass(frozen=True, kw_only=True)
class LookupDays(_RequiredFieldsMixin):
    """A day to label and the lookup table versions to use for it, all as day keys.

    Versions must match exactly; a missing version never falls back to another day.
    """

    day: int
    threshold_day: int
    velocity_base_day: int
    velocity_current_day: int
    spike_day: int
    reset_day: int

    @property
    def weekly_versions(self) -> tuple[int, int, int]:
        """The versions that usually change weekly: threshold, base velocity, current velocity."""
        return self.threshold_day, self.velocity_base_day, self.velocity_current_day

    @staticmethod
    def weekly(day: int) -> "LookupDays":
        """Return the defaults: last Saturday, a baseline 52 weeks earlier and same-day signals."""
        return Schedule().on(day)


@dataclass(frozen=True, kw_only=True)
class Schedule:
    """Resolves the lookup versions for any day of a backfill or stream.

    Threshold and velocity lags are relative to the last Saturday; spike and reset lags are relative
    to the day itself. ``pinned`` overrides ``LookupDays`` fields with a fixed version for all days.
    """

    threshold_lag: int = 0
    velocity_base_lag: int = 364
    velocity_current_lag: int = 0
    spike_lag: int = 0
    reset_lag: int = 0
    pinned: Mapping[str, int] = field(default_factory=dict)

    def on(self, day: int) -> LookupDays:
        saturday = day - day % 7
        versions = {
            "threshold_day": saturday - self.threshold_lag,
            "velocity_base_day": saturday - self.velocity_base_lag,
            "velocity_current_day": saturday - self.velocity_current_lag,
            "spike_day": day - self.spike_lag,
            "reset_day": day - self.reset_lag,
        }
        return LookupDays(day=day, **versions | dict(self.pinned))


def day_range(first_day: int, last_day: int) -> range:
    """Return the day keys from ``first_day`` to ``last_day``, inclusive."""
    if last_day < first_day:
        raise ValueError(f"the range from day {first_day} to day {last_day} is empty")
    return range(first_day, last_day + 1)
