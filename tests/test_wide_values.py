"""Large amounts, over-wide numbers and unreadable logs are priced, reported or raised, never dropped."""

from __future__ import annotations

from decimal import Decimal

import pytest

from banqueteer.functions import parsing
from banqueteer.operators import quotes
from banqueteer.streaming.state import VersionedState


@pytest.mark.parametrize(("base", "kind", "value", "discount", "quote"), [
    ("100.0000", "ABS", "100000000.0000", None, "100000100.0000"),
    ("100000000000.0000", None, None, None, "100000000000.0000"),
    ("99999999999999.0000", "PCT", "-50.0000", None, "49999999999999.5000"),
    ("200.0000", "PCT", "10.0000", "1000.0000", "-1980.0000"),
    ("0.3333", "PCT", "33.3333", "12.5000", "0.3888"),
])
def test_large_amounts_are_priced_exactly(spark, base, kind, value, discount, quote):
    def number(x):
        return None if x is None else Decimal(x)

    tiers = spark.sql("SELECT 1L AS request_id, 2L AS hotel_id, DATE '2026-01-01' AS event_date, false AS is_blackout, "
                      "true AS allow_bot_discount")
    paired = spark.createDataFrame(
        [(2, kind, number(value), None, None)],
        "hotel_id long, fnb_adjust_type string, fnb_adjust_value decimal(18,4), hall_adjust_type string, "
        "hall_adjust_value decimal(18,4)").selectExpr("*", "DATE '2026-01-01' AS event_date")
    requests = spark.createDataFrame([(1, number(base), Decimal(0), number(discount))],
                                     "request_id long, fnb_base decimal(18,4), hall_base decimal(18,4), discount_pct decimal(18,4)")
    assert quotes.price_quotes(tiers, paired, requests).first()["fnb_quote"] == Decimal(quote)


def test_numbers_too_wide_for_their_column_are_rejected(spark):
    rows = spark.createDataFrame([("123456789012345",), ("12.5\n",), ("12.5",), (" ",)], "v string")
    assert [r[0] for r in rows.select(parsing.valid_decimal_text("v")).collect()] == [False, False, True, True]


def test_only_a_missing_commit_log_is_empty(spark, tmp_path):
    assert VersionedState(spark, str(tmp_path / "new")).committed() == []
    (tmp_path / "_commits").mkdir()
    (tmp_path / "_commits" / "part-0.parquet").write_text("not a table")
    with pytest.raises(Exception, match="(?i)parquet|footer|read"):
        VersionedState(spark, str(tmp_path)).committed()
