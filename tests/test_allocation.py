"""Hall allocation, other dates and proposals against plain Python over small tables."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from banqueteer.operators import calendar, quotes
from banqueteer.plans import booking
from banqueteer.sources.tables import Tables


def _rooms(t):
    rooms = defaultdict(list)
    for h in quotes.distinct_halls(t.halls).filter("capacity is not null").collect():
        rooms[h.hotel_id].append((h.capacity, h.hall_id, h.outlet, h.seating_style))
    return rooms


def test_halls_and_other_dates_match_a_plain_run(spark, sf0001):
    t = Tables(spark, sf0001)
    rooms, ids = _rooms(t), {h.code: h.id for h in t.hotels.collect()}
    requests = [r for r in quotes.latest_requests(t.booking_requests).collect()
                if r.hotel_code in ids and None not in (r.event_date, r.seating_style, r.pax)]
    taken, seated, offers = set(), {}, set()

    def fitting(r):
        return sorted(x for x in rooms[ids[r.hotel_code]] if x[3] == r.seating_style and x[0] >= r.pax)

    def free(r, day):
        return next((x for x in fitting(r) if (ids[r.hotel_code], day, x[2]) not in taken), None)

    for r in sorted((r for r in requests if r.outcome == "confirmed"), key=lambda r: (r.received_at, r.request_id)):
        room = free(r, r.event_date)
        if room:
            taken.add((ids[r.hotel_code], r.event_date, room[2]))
        seated[r.request_id] = (room and room[1], "seated" if room else "overbooked" if fitting(r) else "no_hall")
    got = booking.hall_day_allocation(spark, sf0001).collect()
    assert {r.request_id: (r.hall_id, r.status) for r in got} == seated and len(got) == len(seated)

    closed = {(d.hotel_id, d.event_date)
              for d in calendar.refresh_calendar(t.demand_events, t.hotels).filter("is_blackout").collect()}
    for r in (r for r in requests if r.outcome is None):
        def hall(day, r=r):
            return None if (ids[r.hotel_code], day) in closed else free(r, day)
        if not hall(r.event_date):
            days = sorted((abs(n), r.event_date + dt.timedelta(n)) for n in range(-30, 31))
            found = [(d, hall(d)[1]) for _, d in days if d >= r.request_date and hall(d)][:3]
            offers |= {(r.request_id, i + 1, *x) for i, x in enumerate(found)}
    got = booking.alternate_date_offers(spark, sf0001).collect()
    assert {(r.request_id, r.rank, r.offered_date, r.hall_id) for r in got} == offers and len(got) == len(offers) > 0


def test_every_quoted_request_gets_a_proposal(spark, sf0001):
    got = booking.booking_proposals(spark, sf0001)
    quoted = booking.booking_quotes(spark, sf0001).filter("status = 'quoted'").select("request_id")
    assert got.select("request_id").distinct().exceptAll(quoted).isEmpty()
    assert quoted.exceptAll(got.select("request_id").distinct()).isEmpty()
    assert got.filter("option is null and (complete or size(dish_ids) > 0)").isEmpty()
    assert got.groupBy("request_id", "option").count().filter("count > 1").isEmpty()
