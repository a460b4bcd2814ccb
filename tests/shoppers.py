"""Synthetic purchases drawn from known distributions, for testing that the models recover the true parameters."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal
from random import Random

from tests.support import at

# Distribution parameters for the customers' daily purchase rates (gamma) and dropout probabilities (beta).
TRUE_PARAMETERS = {"r": 1.2, "alpha": 40.0, "a": 0.9, "b": 7.0}

_FIRST_DAY = at("2023-01-01")
_JOINING_DAYS = 640
_ALL_DAYS = 1830


def purchases(num_customers: int = 1500, seed: int = 1) -> list[dict]:
    """Generate five years of purchases, so that forecasts made at the end of 2024 can be backtested."""
    rng, rows = Random(seed), []
    r, alpha, a, b = TRUE_PARAMETERS.values()
    for customer_id in range(1000, 1000 + num_customers):
        purchase_rate = rng.gammavariate(r, 1 / alpha)
        dropout_prob = rng.betavariate(a, b)
        mean_log_amount = rng.gauss(3.5, 0.5)
        day = first_purchase_day = rng.uniform(0, _JOINING_DAYS)
        while day < _ALL_DAYS:
            timestamp = _FIRST_DAY + timedelta(day)
            amount = Decimal(f"{rng.lognormvariate(mean_log_amount, 0.4):.2f}")
            sale = {
                "customer_id": customer_id,
                "tranx_date": timestamp,
                "gross_amount": amount,
            }
            rows.append({"line_id": 10_000 + len(rows), "loaded_at": timestamp, **sale})
            if day > first_purchase_day and rng.random() < dropout_prob:
                break
            day += rng.expovariate(purchase_rate)
    return rows
