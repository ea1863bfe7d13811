"""Demand-tier and adjust-type expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from banqueteer.config import ABS_SYNONYMS, HIGH_KEYWORDS, PCT_SYNONYMS

_KEYWORDS = "|".join(HIGH_KEYWORDS)


def tier_rank(tier: Column | str) -> Column:
    """HIGH 3, NORMAL 2, anything else (NULL included) 1.

    The tier text must never be maximised directly: 'NORMAL' > 'HIGH' as strings.
    """
    t = F.col(tier) if isinstance(tier, str) else tier
    return F.when(t == "HIGH", F.lit(3)).when(t == "NORMAL", F.lit(2)).otherwise(F.lit(1))


def tier_from_rank(rank: Column | str) -> Column:
    r = F.col(rank) if isinstance(rank, str) else rank
    return F.when(r == 3, F.lit("HIGH")).when(r == 2, F.lit("NORMAL")).otherwise(F.lit("LOW"))


def canonical_adjust_type(raw: Column | str) -> Column:
    """Trimmed, upper-cased synonyms mapped to PCT or ABS; anything else NULL."""
    r = F.upper(F.trim(F.col(raw) if isinstance(raw, str) else raw))
    return F.when(r.isin(*PCT_SYNONYMS), F.lit("PCT")).when(r.isin(*ABS_SYNONYMS), F.lit("ABS"))


def _priority_tier(priority: Column) -> Column:
    return (
        F.when(priority >= 8, F.lit("HIGH"))
        .when(priority.between(5, 7), F.lit("NORMAL"))
        .otherwise(F.lit("LOW"))
    )


def _has_keyword(text: Column) -> Column:
    return F.coalesce(F.lower(text).rlike(_KEYWORDS), F.lit(False))


def code_tier(is_blackout: Column, priority_raw: Column, priority: Column) -> Column:
    """The tier rule of the upsert: blackout, then keywords in the priority text, then the number."""
    return (
        F.when(F.coalesce(is_blackout, F.lit(False)), F.lit("HIGH"))
        .when(_has_keyword(priority_raw), F.lit("HIGH"))
        .otherwise(_priority_tier(priority))
    )


def readme_tier(priority_raw: Column, timing: Column, event_name: Column, priority: Column) -> Column:
    """The documented rule: keywords in priority, timing or name, then the number; no blackout."""
    hit = _has_keyword(priority_raw) | _has_keyword(timing) | _has_keyword(event_name)
    return F.when(hit, F.lit("HIGH")).otherwise(_priority_tier(priority))
