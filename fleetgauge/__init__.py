"""Reliability analytics for per-second flight telemetry, on Apache Spark."""

from fleetgauge.config import Limits, RiskFractions, Scoring, Weights
from fleetgauge.runtime import build_session

__all__ = ["Limits", "RiskFractions", "Scoring", "Weights", "build_session"]
