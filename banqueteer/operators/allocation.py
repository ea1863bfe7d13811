"""Which hall each confirmed request gets, and other dates for requests whose day is full."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from banqueteer.operators.quotes import distinct_halls, matchable_requests

_SEATED = "request_id long, hotel_id long, event_date date, hall_id long, outlet string, status string"


def _with_rooms(requests: DataFrame, halls: DataFrame) -> DataFrame:
    """Requests with the seatings of their hotel, a short list per hotel."""
    seating = F.struct("capacity", "hall_id", "outlet", "seating_style")
    rooms = distinct_halls(halls).filter(F.col("capacity").isNotNull()).groupBy("hotel_id").agg(
        F.collect_list(seating).alias("rooms"))
    return requests.join(rooms, "hotel_id", "left")


def _fitting() -> Column:
    return F.filter("rooms", lambda r: (r["seating_style"] == F.col("seating_style")) & (r["capacity"] >= F.col("pax")))


def _seat(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Serve requests in the order they come; only the rooms taken on the current hotel day are remembered."""
    day, taken = None, set()
    for batch in batches:
        rows = []
        for request_id, hotel_id, date, fits in zip(*(batch[c] for c in batch.columns), strict=True):
            if day != (hotel_id, date):
                day, taken = (hotel_id, date), set()
            fits = [] if fits is None else list(fits)
            room = next((r for r in fits if r["outlet"] not in taken), None)
            if room is None:
                rows.append((request_id, hotel_id, date, None, None, "overbooked" if fits else "no_hall"))
            else:
                taken.add(room["outlet"])
                rows.append((request_id, hotel_id, date, room["hall_id"], room["outlet"], "seated"))
        out = pd.DataFrame(rows, columns=["request_id", "hotel_id", "event_date", "hall_id", "outlet", "status"])
        yield out.astype({"hall_id": "Int64"})


def allocate_halls(requests: DataFrame, hotels: DataFrame, halls: DataFrame) -> DataFrame:
    """Seat confirmed requests, first come first served; a room takes one request a day.

    ``requests`` holds one row per request_id. Each request gets the smallest free
    seating that fits. Who gets a room depends on all earlier requests of that
    hotel and day, so these pass through one task, sorted, without being gathered.
    """
    confirmed = matchable_requests(requests.filter(F.col("outcome") == "confirmed"), hotels).filter(
        F.col("event_date").isNotNull())
    ready = _with_rooms(confirmed, halls).withColumn("fits", F.array_sort(_fitting()))
    served = ready.select("hotel_id", "event_date", "received_at", "request_id", "fits").repartition(
        "hotel_id", "event_date").sortWithinPartitions("hotel_id", "event_date", "received_at", "request_id")
    return served.select("request_id", "hotel_id", "event_date", "fits").mapInPandas(_seat, _SEATED)


class HotelDay:
    """Who sits in which room on one hotel day, with room for more wherever moving others makes some."""

    def __init__(self):
        self.room_of: dict[int, str] = {}
        self.guest_of: dict[str, int] = {}
        self.old_room: dict[int, str] = {}
        self.fits: dict[int, dict[str, int]] = {}

    def keep(self, request_id: int, room: str, fits: dict[str, int]) -> None:
        """A request seated from the start."""
        self.fits[request_id], self.old_room[request_id] = fits, room
        self.room_of[request_id], self.guest_of[room] = room, request_id

    def _change(self, request_id: int, room: str) -> int:
        return int(self.old_room.get(request_id, room) != room)

    def add(self, request_id: int, fits: dict[str, int]) -> bool:
        """Seat one more request if that is possible, with as few others away from their old room as can be.

        The cheapest chain of moves that ends in a free room is found by relaxing
        all moves until nothing gets cheaper; there are never more chains to weigh
        than the hotel has rooms.
        """
        if all(room in self.guest_of for room in {r for f in (fits, *self.fits.values()) for r in f}):
            return False
        self.fits[request_id] = fits
        cost = {room: self._change(request_id, room) for room in fits}
        mover, todo = dict.fromkeys(fits, request_id), list(fits)
        while todo:
            room = todo.pop(0)
            guest = self.guest_of.get(room)
            if guest is None:
                continue
            for other in self.fits[guest]:
                through = cost[room] - self._change(guest, room) + self._change(guest, other)
                if other != room and through < cost.get(other, len(self.fits) + 1):
                    cost[other], mover[other] = through, guest
                    todo.append(other)
        free = [(c, room) for room, c in cost.items() if room not in self.guest_of]
        if not free:
            del self.fits[request_id]
            return False
        room = min(free)[1]
        while True:
            guest = mover[room]
            left = self.room_of.get(guest)
            self.room_of[guest], self.guest_of[room] = room, guest
            if guest == request_id:
                return True
            room = left


def _reseat(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Take in the seated requests of a hotel day, then each overbooked one; only the seated are remembered."""
    columns = ["request_id", "hotel_id", "event_date", "old_outlet", "outlet", "hall_id", "status"]

    def table(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=columns).astype({"hall_id": "Int64"})

    def seated(key: tuple, day: HotelDay) -> list[tuple]:
        return [(r, *key, day.old_room.get(r), room, day.fits[r][room], "seated") for r, room in day.room_of.items()]

    key, day = None, HotelDay()
    for batch in batches:
        rows = []
        for request_id, hotel_id, date, old, status, fits in zip(*(batch[c] for c in batch.columns), strict=True):
            if key != (hotel_id, date):
                rows += seated(key, day)
                key, day = (hotel_id, date), HotelDay()
            best: dict[str, int] = {}
            for seat in () if fits is None else fits:  # smallest capacity first
                best.setdefault(seat["outlet"], seat["hall_id"])
            if status == "seated":
                day.keep(request_id, old, best)
            elif not best or not day.add(request_id, best):
                rows.append((request_id, hotel_id, date, None, None, None, status))
        yield table(rows)
    yield table(seated(key, day))


def reseat_halls(requests: DataFrame, hotels: DataFrame, halls: DataFrame, seated: DataFrame) -> DataFrame:
    """Find room for overbooked requests by moving seated ones to other rooms that fit them.

    ``seated`` is what ``allocate_halls`` returns. All it seats stay seated; then
    each overbooked request is seated, first come first served, if some plan has
    room for it and all before. As many requests get a room as can, and as few
    as possible move. A hotel day passes through one task, but of its requests
    only the seated ones, at most one a room, are held at a time.
    """
    wanted = seated.select("request_id", F.col("outlet").alias("old_outlet"), "status")
    confirmed = matchable_requests(requests, hotels).join(wanted, "request_id")
    ready = _with_rooms(confirmed, halls).withColumn("fits", F.array_sort(_fitting()))
    served = (
        ready.select("request_id", "hotel_id", "event_date", "old_outlet", "status", "fits", "received_at")
        .repartition("hotel_id", "event_date")
        .sortWithinPartitions("hotel_id", "event_date", F.desc(F.col("status") == "seated"), "received_at", "request_id")
    )
    return served.drop("received_at").mapInPandas(
        _reseat, "request_id long, hotel_id long, event_date date, old_outlet string, outlet string, hall_id long, status string")


def alternate_dates(requests: DataFrame, hotels: DataFrame, halls: DataFrame, seated: DataFrame,
                    calendar: DataFrame, reach: int = 30, offers: int = 3) -> DataFrame:
    """For open requests that can't have their date, the nearest dates with a fitting free hall.

    Dates lie at most ``reach`` days away and not before the request; the earlier
    of two equally near dates comes first.
    """
    taken = seated.filter(F.col("status") == "seated").groupBy("hotel_id", "event_date").agg(
        F.collect_set("outlet").alias("taken"))
    closed = calendar.filter("is_blackout").select("hotel_id", "event_date", F.lit(True).alias("closed"))
    busy = taken.join(closed, ["hotel_id", "event_date"], "full").withColumnRenamed("event_date", "day")
    is_free = F.filter(_fitting(), lambda r: F.col("taken").isNull() | ~F.array_contains("taken", r["outlet"]))
    hall = F.when(F.col("closed").isNull(), F.array_min(is_free)["hall_id"]).alias("hall_id")
    open_requests = matchable_requests(requests.filter(F.col("outcome").isNull()), hotels).filter(
        F.col("event_date").isNotNull()).select(
        "request_id", "hotel_id", "event_date", "request_date", "seating_style", "pax")

    def halls_on(rows: DataFrame) -> DataFrame:
        return _with_rooms(rows.join(busy, ["hotel_id", "day"], "left"), halls).select(*rows.columns, hall)

    asked = halls_on(open_requests.withColumn("day", F.col("event_date")))
    stuck = asked.filter(F.col("hall_id").isNull()).drop("hall_id", "day")
    days = F.sequence(F.date_sub("event_date", reach), F.date_add("event_date", reach))
    near = stuck.withColumn("day", F.explode(days)).filter(F.col("day") >= F.col("request_date"))
    away = F.abs(F.datediff("day", "event_date")).alias("away")
    best = halls_on(near).filter(F.col("hall_id").isNotNull()).groupBy("request_id", "hotel_id", "event_date").agg(
        F.slice(F.array_sort(F.collect_list(F.struct(away, "day", "hall_id"))), 1, offers).alias("best"))
    return best.select("request_id", "hotel_id", "event_date", F.posexplode("best").alias("pos", "offer")).select(
        "request_id", (F.col("pos") + 1).alias("rank"), "hotel_id", "event_date",
        F.col("offer.day").alias("offered_date"), "offer.hall_id")
