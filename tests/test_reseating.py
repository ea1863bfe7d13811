"""Moving requests between rooms against trying every plan of a small hotel day."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import product

from banqueteer.operators.allocation import HotelDay
from banqueteer.plans import booking


def _plans(requests: dict[int, set]) -> list[dict]:
    """Every way to give each request a room of its own."""
    rooms = [sorted(r) for r in requests.values()]
    return [dict(zip(requests, p, strict=True)) for p in product(*rooms) if len(set(p)) == len(p)]


def test_as_many_seats_and_as_few_moves_as_any_plan():
    rng = random.Random(4)
    gained = 0
    for _ in range(300):
        rooms = "ABCD"[:rng.randint(1, 4)]
        fits = {i: set(rng.sample(rooms, rng.randint(1, len(rooms)))) for i in range(rng.randint(1, 6))}
        day, old, waiting = HotelDay(), {}, []
        for i, choice in fits.items():
            room = next((r for r in sorted(choice) if r not in old.values()), None)
            if room:
                old[i] = room
                day.keep(i, room, dict.fromkeys(choice, 1))
            else:
                waiting.append(i)
        seated = list(old)
        for i in waiting:
            possible = bool(_plans({j: fits[j] for j in [*seated, i]}))
            assert day.add(i, dict.fromkeys(fits[i], 1)) == possible
            seated += [i] * possible
            gained += possible
        plans = _plans({j: fits[j] for j in seated})
        moves = [sum(plan[i] != room for i, room in old.items()) for plan in plans]
        assert day.room_of in plans and sum(day.room_of[i] != room for i, room in old.items()) == min(moves)
    assert gained


def test_reseating_keeps_every_request_and_seat(spark, sf001):
    before = {r.request_id: r for r in booking.hall_day_allocation(spark, sf001).collect()}
    after = booking.room_reseating(spark, sf001).collect()
    assert sorted(before) == sorted(r.request_id for r in after)
    taken, gained = set(), defaultdict(int)
    for r in after:
        old = before[r.request_id]
        assert (r.hotel_id, r.event_date, r.old_outlet) == (old.hotel_id, old.event_date, old.outlet)
        assert (r.status == "seated") == (r.outlet is not None) == (r.hall_id is not None)
        assert r.status == old.status or (old.status, r.status) == ("overbooked", "seated")
        gained[r.hotel_id, r.event_date] += r.status != old.status
        if r.outlet:
            assert (r.hotel_id, r.event_date, r.outlet) not in taken
            taken.add((r.hotel_id, r.event_date, r.outlet))
    assert sum(gained.values()) > 0
    assert all((r.outlet, r.hall_id) == (before[r.request_id].outlet, before[r.request_id].hall_id)
               for r in after if not gained[r.hotel_id, r.event_date])
