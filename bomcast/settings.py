"""Forecast run settings, with argument parsing and validation."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

# Reports default to a fixed date for reproducibility. Jobs default to today.
REPORT_DATE = date(2024, 7, 1)

DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
UNSIGNED_INT_PATTERN = r"[0-9]+"
MAX_INT32 = 2**31 - 1


@dataclass(frozen=True)
class ForecastSettings:
    """User-supplied parameters for one forecast run.

    ``step_size`` and ``iterations`` control gradient descent, and ``predict_days`` is the forecast
    horizon. ``avg_coefficient`` scales two weeks of sales into the baseline forecast.
    ``task_id`` tags the published rows.
    """

    step_size: float = 0.1
    iterations: int = 60
    avg_coefficient: float = 0.5
    predict_days: int = 7
    task_id: str = "9001"

    def __post_init__(self) -> None:
        if not (math.isfinite(self.step_size) and self.step_size > 0):
            raise ValueError(
                f"step size must be finite and above 0, not {self.step_size}"
            )
        if not math.isfinite(self.avg_coefficient):
            raise ValueError(f"coefficient must be finite, not {self.avg_coefficient}")
        for name, value in (
            ("iterations", self.iterations),
            ("days", self.predict_days),
        ):
            if not (isinstance(value, int) and 1 <= value <= MAX_INT32):
                raise ValueError(
                    f"{name} must be an integer from 1 to {MAX_INT32}, not {value}"
                )
        if not isinstance(self.task_id, str):
            raise ValueError(f"task id must be a text, not {self.task_id!r}")

    @classmethod
    def parse(cls, args: Sequence[str]) -> ForecastSettings:
        """Parse step size, iterations, coefficient, days and task id; ignore extra arguments."""
        if len(args) < 5:
            raise ValueError(
                "expected step size, iterations, coefficient, days and task id"
            )
        return cls(
            step_size=float(_require_match(args[0], DECIMAL_PATTERN, "step size")),
            iterations=int(_require_match(args[1], UNSIGNED_INT_PATTERN, "iterations")),
            avg_coefficient=float(
                _require_match(args[2], DECIMAL_PATTERN, "coefficient")
            ),
            predict_days=int(_require_match(args[3], UNSIGNED_INT_PATTERN, "days")),
            task_id=args[4],
        )


def _require_match(text: str | None, pattern: str, name: str) -> str:
    if text is None or not re.fullmatch(pattern, text):
        raise ValueError(f"unreadable {name}: {text!r}")
    return text


DEFAULT_SETTINGS = ForecastSettings()
