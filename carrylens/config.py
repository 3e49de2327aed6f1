"""Job configuration: thresholds, trading costs and storage paths."""

import tomllib
from dataclasses import dataclass
from pathlib import Path

MAX_AGE_MIN = 5
MAX_AGE_LIMITS_MIN = (1, 720)
POLL_INTERVAL_S = 45
EXTREME_APY = 0.5
WIDE_SPREAD_APY = 0.5
ALERT_MAX_EPOCHS = 3


def validate_max_age(minutes: float) -> float:
    """Return ``minutes``, or raise ValueError if it is outside ``MAX_AGE_LIMITS_MIN``."""
    lower, upper = MAX_AGE_LIMITS_MIN
    if not lower <= minutes <= upper:
        raise ValueError(f"max_age_min must be from {lower} to {upper}, not {minutes}")
    return minutes


@dataclass(frozen=True)
class AnomalyRule:
    """Anomaly detection thresholds.

    A series is anomalous while its last ``persistence`` fresh rows meet both the absolute APY
    and the volume threshold.
    """

    abs_apy: float = EXTREME_APY
    min_volume_usd: float = 2_000_000
    persistence: int = 3

    def __post_init__(self) -> None:
        if self.persistence < 1:
            raise ValueError(f"persistence must be at least 1, not {self.persistence}")


@dataclass(frozen=True)
class SpreadThresholds:
    """Minimum thresholds for each leg and for the spread between legs. 0 disables a threshold."""

    min_volume_usd: float = 2_000_000
    min_open_interest_usd: float = 1_000_000
    min_abs_apy: float = 0.3
    min_delta_apy: float = WIDE_SPREAD_APY


@dataclass(frozen=True)
class TradingCosts:
    """Default trading costs, used when a venue or pair has no override."""

    taker_fee: float = 0.0005
    basis_bps: float = 5.0

    @property
    def round_trip(self) -> float:
        """Cost to open and close both legs, as a fraction of notional: four fills plus basis."""
        return self.taker_fee * 4 + self.basis_bps / 10_000


@dataclass(frozen=True)
class Config:
    """Deployment configuration: the root directory for all tables, the venues and thresholds.

    The last three fields hold the rows of the lookup tables with the same names.
    """

    data_dir: str
    venues: tuple[str, ...] = ()
    poll_interval_s: float = POLL_INTERVAL_S
    max_age_min: float = MAX_AGE_MIN
    alert_max_epochs: float = ALERT_MAX_EPOCHS
    anomaly: AnomalyRule = AnomalyRule()
    gates: SpreadThresholds = SpreadThresholds()
    costs: TradingCosts = TradingCosts()
    venue_fees: tuple[tuple[str, float], ...] = ()
    pair_costs: tuple[tuple[str, str, float], ...] = ()
    interval_overrides: tuple[tuple[str, str, int], ...] = ()

    def __post_init__(self) -> None:
        validate_max_age(self.max_age_min)
        if self.poll_interval_s <= 0:
            raise ValueError(
                f"poll_interval_s must be positive, not {self.poll_interval_s}"
            )

    @classmethod
    def from_toml(cls, path: str | Path) -> "Config":
        """Load the config from a TOML file whose keys and sections match this class's fields."""
        settings = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        venues = settings.pop("venues", None)
        if not venues or not isinstance(venues, list):
            raise ValueError(
                "venues must list at least one venue, or every poll would be ignored"
            )
        fees, costs, overrides = (
            settings.pop(name, {}).items()
            for name in ("venue_fees", "pair_costs", "interval_overrides")
        )
        return cls(
            venues=tuple(venues),
            anomaly=AnomalyRule(**settings.pop("anomaly", {})),
            gates=SpreadThresholds(**settings.pop("gates", {})),
            costs=TradingCosts(**settings.pop("costs", {})),
            venue_fees=tuple((venue, float(fee)) for venue, fee in fees),
            pair_costs=tuple(
                (short, long, float(bps))
                for short, longs in costs
                for long, bps in longs.items()
            ),
            interval_overrides=tuple(
                _parse_override(venue, **fields) for venue, fields in overrides
            ),
            **settings,
        )

    def path(self, name: str) -> str:
        """Return the directory of the named table or checkpoint under ``data_dir``."""
        return f"{self.data_dir.rstrip('/')}/{name}"

    @property
    def history_dir(self) -> str:
        """Directory of the day-partitioned funding history."""
        return self.path("funding")

    @property
    def outbox_dir(self) -> str:
        """Directory of the alert outbox written by the cycle job."""
        return self.path("outbox")

    @property
    def receipts_dir(self) -> str:
        """Directory of the alert delivery receipts."""
        return self.path("receipts")


def _parse_override(
    venue: str, info_key: str, units_per_hour: int
) -> tuple[str, str, int]:
    return venue, info_key, int(units_per_hour)
