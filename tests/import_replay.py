"""A brute-force replay of the staging import: batch by batch, with UPDATE and INSERT in DuckDB.

It applies one batch at a time, as a database would, and serves as an
independent check of the single-pass Spark import.
"""

from __future__ import annotations

import re

from banqueteer.plans.reference_sql import compose

PAYLOAD = ("event_name", "start_date", "end_date", "timing", "priority", "priority_raw",
           "fnb_adjust_type", "fnb_adjust_value", "hall_adjust_type", "hall_adjust_value",
           "allow_bot_discount", "is_blackout", "demand_tier", "notes")


TYPES = {"PCT": "PCT", "PERCENT": "PCT", "PERCENTAGE": "PCT", "%": "PCT",
         "ABS": "ABS", "FLAT": "ABS", "FIXED": "ABS", "AMOUNT": "ABS"}
CLASSIFIED = ("source_file", "line_no", "batch_id", "hotel_id", "event_code", *PAYLOAD)


def _tier(blackout: bool, priority_text: str | None, priority: int | None) -> str:
    loud = any(word in (priority_text or "").lower() for word in ("high", "peak", "wedding"))
    if blackout or loud or (priority or 0) >= 8:
        return "HIGH"
    return "NORMAL" if (priority or 0) >= 5 else "LOW"


def classify(con) -> list[tuple]:
    """Accepted staging lines with their hotel, keys, priority and tier, one by one; the last field marks an overflow."""
    by_code, by_name = {}, {}
    for hotel_id, code, name in con.execute("SELECT id, code, name FROM hotels").fetchall():
        by_code.setdefault(code, []).append(hotel_id)
        by_name.setdefault(name, []).append(hotel_id)
    cursor = con.execute(compose("-- uses: accepted_staging\nSELECT * FROM accepted_staging"))
    names, out = [d[0] for d in cursor.description], []
    for line in cursor.fetchall():
        row = dict(zip(names, line, strict=True))
        text = {c: (row[c] or "").strip(" ") or None
                for c in ("hotel_code", "hotel_name", "event_name", "event_code", "timing", "priority")}
        hotels = by_code.get(text["hotel_code"], []) if text["hotel_code"] else by_name.get(text["hotel_name"], [])
        code = text["event_code"]
        if code is None and text["event_name"]:
            code = re.sub("[^a-z0-9]+", "-", text["event_name"].lower())
        digits = "".join(c for c in text["priority"] or "" if c in "0123456789")
        overflow = bool(digits) and int(digits) > 2147483647
        priority = int(digits) if digits and not overflow else None
        kinds = [TYPES.get((row[c] or "").strip(" ").upper()) for c in ("fnb_adjust_type", "hall_adjust_type")]
        blackout = bool(row["is_blackout"])
        out += [(row["source_file"], row["line_no"], row["batch_id"], hotel, code, text["event_name"], row["start_date"],
                 row["end_date"], text["timing"], priority, text["priority"], kinds[0], row["fnb_adjust_value"], kinds[1],
                 row["hall_adjust_value"], bool(row["allow_bot_discount"]), blackout,
                 _tier(blackout, text["priority"], priority), row["notes"], overflow) for hotel in hotels]
    return out


def replay(con) -> dict[int, dict]:
    """Apply every batch to a copy of demand_events named ``ev``; return per-batch outcomes."""
    kinds = ("VARCHAR, INTEGER, BIGINT, BIGINT, VARCHAR, VARCHAR, DATE, DATE, VARCHAR, INTEGER, VARCHAR, VARCHAR, "
             "DECIMAL(18,4), VARCHAR, DECIMAL(18,4), BOOLEAN, BOOLEAN, VARCHAR, VARCHAR, BOOLEAN").split(", ")
    columns = ", ".join(f"{c} {k}" for c, k in zip((*CLASSIFIED, "priority_overflow"), kinds, strict=True))
    con.execute(f"CREATE TEMP TABLE cls ({columns})")
    con.executemany(f"INSERT INTO cls VALUES ({', '.join('?' * len(kinds))})", classify(con))
    con.execute("CREATE TEMP TABLE ev AS SELECT * FROM demand_events")
    batches = con.execute(
        "SELECT batch_id, min(loaded_at) AS first, max(loaded_at) AS now FROM demand_staging "
        "GROUP BY batch_id ORDER BY first, batch_id").fetchall()
    out: dict[int, dict] = {}
    sets = ", ".join(f"{c} = b.{c}" for c in PAYLOAD)
    cols = ", ".join(PAYLOAD)
    for batch_id, _, now in batches:
        con.execute("CREATE OR REPLACE TEMP TABLE b AS SELECT * FROM cls WHERE batch_id = ?", [batch_id])
        dup = con.execute("SELECT count(*) FROM (SELECT 1 FROM b WHERE event_code IS NOT NULL "
                          "GROUP BY hotel_id, event_code HAVING count(*) > 1)").fetchone()[0]
        nul = con.execute("SELECT count(*) FROM b WHERE event_code IS NULL OR event_name IS NULL "
                          "OR start_date IS NULL OR end_date IS NULL").fetchone()[0]
        ovf = con.execute("SELECT count(*) FROM b WHERE priority_overflow").fetchone()[0]
        reason = "duplicate_key" if dup else "null_required" if nul else "priority_overflow" if ovf else None
        if reason:
            out[batch_id] = {"status": "rejected", "reason": reason, "new_keys": 0, "updated_keys": 0}
            continue
        keys = con.execute("SELECT count(*) FROM b").fetchone()[0]
        new = con.execute("SELECT count(*) FROM b WHERE NOT EXISTS (SELECT 1 FROM ev WHERE ev.hotel_id = b.hotel_id "
                          "AND ev.event_code = b.event_code)").fetchone()[0]
        m = con.execute("SELECT COALESCE(max(id), 0) FROM ev").fetchone()[0]
        con.execute(f"UPDATE ev SET {sets}, updated_at = ? FROM b WHERE ev.hotel_id = b.hotel_id "
                    "AND ev.event_code = b.event_code", [now])
        con.execute(
            f"INSERT INTO ev (id, hotel_id, event_code, {cols}, created_at, updated_at) "
            f"SELECT ? + row_number() OVER (ORDER BY hotel_id, event_code), hotel_id, event_code, {cols}, ?, ? "
            "FROM b WHERE NOT EXISTS (SELECT 1 FROM ev WHERE ev.hotel_id = b.hotel_id AND ev.event_code = b.event_code)",
            [m, now, now])
        out[batch_id] = {"status": "applied", "reason": None, "new_keys": new, "updated_keys": keys - new}
    return out
