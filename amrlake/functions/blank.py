"""Measure arithmetic with the 'blank' conventions of the reporting layer.

A reporting measure over no rows is blank rather than zero, and blank behaves
differently from SQL NULL in a few places. These helpers keep those rules in
one spot so every measure applies them the same way:

* sums and means over nothing are NULL (Spark does that natively);
* a ratio is NULL for a NULL numerator or a NULL or zero denominator;
* in a weighted sum, a NULL part adds nothing, and the sum is NULL only when
  every part is NULL;
* comparisons against a positive limit treat NULL as 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reliability score weights: implementation, AST completeness, capped testing density.
SCORE_WEIGHTS = (0.4, 0.4, 0.2)
# Testing density (BCIs per million) that earns full volume credit in the score.
FULL_DENSITY = 500.0
# A strict trend is shown only where the reliability score reaches this value.
RELIABILITY_LIMIT = 40.0
# Surveillance-gap thresholds: testing density and AST completeness.
GAP_DENSITY_LIMIT = 50.0
GAP_COMPLETENESS_LIMIT = 0.5
# Map colours for flagged and unflagged countries.
GAP_COLOUR = "#D32F2F"
NO_GAP_COLOUR = "#E0E0E0"


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, NULL for a NULL or zero denominator."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def capped_scale(value: Column, full: float = FULL_DENSITY) -> Column:
    """value / full, capped at 1; NULL stays NULL (never full credit)."""
    return F.when(value.isNotNull(), F.least(value / F.lit(full), F.lit(1.0)))


def weighted_index(parts: list[Column], weights: tuple[float, ...]) -> Column:
    """100 * sum(weight * part), NULL parts adding nothing; NULL if all parts are NULL."""
    total = None
    for part, weight in zip(parts, weights):
        term = F.lit(weight) * F.coalesce(part, F.lit(0.0))
        total = term if total is None else total + term
    return F.when(F.coalesce(*parts).isNotNull(), F.lit(100.0) * total)


def reliability_score(implementation: Column, completeness: Column, density: Column) -> Column:
    """100 * (0.4*S + 0.4*A + 0.2*min(D/500, 1)) with the blank rules."""
    return weighted_index([implementation, completeness, capped_scale(density)], SCORE_WEIGHTS)


def mask_below(value: Column, score: Column, limit: float = RELIABILITY_LIMIT) -> Column:
    """value where score >= limit, else NULL (a NULL score hides the value)."""
    return F.when(F.coalesce(score, F.lit(0.0)) >= F.lit(limit), value)


def blank_difference(current: Column, prior: Column) -> Column:
    """current - prior with a NULL side as 0; NULL when both are NULL."""
    return F.when(
        F.coalesce(current, prior).isNotNull(),
        F.coalesce(current, F.lit(0.0)) - F.coalesce(prior, F.lit(0.0)),
    )


def gap_flag(density: Column, completeness: Column) -> Column:
    """True when density < 50 and completeness < 0.5, NULL counting as 0."""
    return (F.coalesce(density, F.lit(0.0)) < F.lit(GAP_DENSITY_LIMIT)) & (
        F.coalesce(completeness, F.lit(0.0)) < F.lit(GAP_COMPLETENESS_LIMIT)
    )


def gap_colour(flagged: Column) -> Column:
    return F.when(flagged, F.lit(GAP_COLOUR)).otherwise(F.lit(NO_GAP_COLOUR))
