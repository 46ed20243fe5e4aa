"""Scoring model parameters and the physical ranges of the sensors."""

from dataclasses import dataclass

# Inclusive valid range of each sensor, in telemetry column order.
VALID_RANGES = {
    "voltage_v": (12.0, 16.8),
    "current_a": (5.0, 35.0),
    "temp_c": (20.0, 110.0),
    "cpu_load_pct": (10.0, 95.0),
    "link_q": (0.0, 1.0),
}
SENSORS = tuple(VALID_RANGES)

# Sensors that have a warning threshold and a chart in the drilldown.
MONITORED_SENSORS = ("voltage_v", "temp_c", "link_q")

# Event labels and failure reasons expected in aircraft logs.
KNOWN_EVENTS = ("OK", "WARN_BATTERY", "WARN_LINK", "WARN_TEMP", "FAIL")
KNOWN_REASONS = ("battery_sag", "link_drop", "overheat", "sensor_glitch", "unknown")

RISK_CLASSES = ("HIGH", "MEDIUM", "LOW")


@dataclass(frozen=True)
class Limits:
    """Warning thresholds: voltage and link breach strictly below, temperature strictly above."""

    voltage_v: float = 13.2
    link_q: float = 0.45
    temp_c: float = 85.0


@dataclass(frozen=True)
class Weights:
    """Penalty points, out of 100, for a session's failure and for each ratio at its maximum."""

    fail: float = 60.0
    warning: float = 40.0
    battery: float = 20.0
    link: float = 15.0
    temperature: float = 15.0


@dataclass(frozen=True)
class RiskFractions:
    """Fractions of a fleet's sessions, ranked worst first, classified as HIGH and MEDIUM risk."""

    high: float = 0.2
    medium: float = 0.3

    def __post_init__(self) -> None:
        if not (self.high > 0 and self.medium > 0 and self.high + self.medium < 1):
            raise ValueError(
                "each risk fraction must be above 0 and together they must stay below 1, "
                f"got {self.high} and {self.medium}"
            )


@dataclass(frozen=True)
class Scoring:
    """Configuration that determines a session's score and risk class."""

    limits: Limits = Limits()
    weights: Weights = Weights()
    fractions: RiskFractions = RiskFractions()
