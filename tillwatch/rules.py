"""Configurable thresholds and weights for the fraud detector."""

import tomllib
from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class Rules:
    """Signal thresholds, signal weights and the minimum score for flagging a transaction.

    `age_as_of` is the reference date for cardholder ages; `None` uses the run date.
    """

    high_amount_above: float = 200.0
    high_velocity_from: int = 3
    high_risk_from: int = 70

    amount_weight: int = 25
    velocity_weight: int = 30
    risky_merchant_weight: int = 25
    blacklist_weight: int = 20

    flag_from: int = 50
    age_as_of: date | None = None

    @classmethod
    def from_toml(cls, path: str) -> "Rules":
        """Load rules from a TOML file, using defaults for omitted fields."""
        with open(path, "rb") as file:
            return cls(**tomllib.load(file))

    @property
    def weights(self) -> dict[str, int]:
        """Mapping from each signal column to its weight in the risk score."""
        return {
            "high_amount_flag": self.amount_weight,
            "high_velocity_flag": self.velocity_weight,
            "high_risk_merchant_flag": self.risky_merchant_weight,
            "blacklisted_merchant_flag": self.blacklist_weight,
        }


DEFAULT_RULES = Rules()
