"""Batch quoting over a whole table of booking requests.

The booking flow for one caller (find a hall, read the day's demand, pick the
SLA window and hold timer, price the quote) becomes joins over all requests:

- requests deduplicate by request_id with one grouped aggregate (no window), so
  a heavily repeated id is pre-aggregated map-side; every step below takes the
  deduplicated requests, which the jobs build once;
- the hotel lookup and the SLA tables are small dimensions, which Spark
  broadcasts when their measured size is under the broadcast threshold;
- halls join on (hotel_id, seating_style), the calendar on (hotel_id, date),
  and adaptive execution splits the partitions of a flagship hotel that draws
  a large share of requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from banqueteer.config import INTAKE_LATENESS_HOURS, TIERS
from banqueteer.functions import tier_from_rank, tier_rank
from banqueteer.operators import calendar
from banqueteer.schemas import BOOKING_REQUESTS

REQUEST_COLUMNS = tuple(f.name for f in BOOKING_REQUESTS.fields)
#: What decides which halls can host a request.
HALL_COLUMNS = ("request_id", "hotel_code", "seating_style", "pax")


def latest_requests(requests: DataFrame, columns: tuple[str, ...] = REQUEST_COLUMNS) -> DataFrame:
    """One row per request_id: the copy with the latest ingested_at (ties: largest row).

    With fewer ``columns``, those are taken from the same copy. Rows compare column by
    column, so what follows the last column asked for can't change it and isn't shuffled.
    """
    others = [c for c in REQUEST_COLUMNS if c not in ("request_id", "ingested_at")]
    compared = others[:1 + max((others.index(c) for c in columns if c in others), default=-1)]
    latest = requests.groupBy("request_id").agg(F.max(F.struct("ingested_at", *compared)).alias("_r"))
    return latest.select([F.col(c if c == "request_id" else f"_r.{c}").alias(c) for c in columns])


def with_hotel(requests: DataFrame, hotels: DataFrame, how: str = "inner") -> DataFrame:
    """Attach hotel_id and city by exact code match."""
    h = hotels.select(F.col("id").alias("hotel_id"), F.col("code").alias("hotel_code"),
                      F.col("city").alias("hotel_city"))
    return requests.join(h, "hotel_code", how)


def distinct_halls(halls: DataFrame) -> DataFrame:
    """Halls exported twice are identical rows; keep one per hall_id."""
    return halls.dropDuplicates(["hall_id"])


def _qualifying(reqs: DataFrame, halls: DataFrame, on_city: bool) -> DataFrame:
    h = halls.filter(F.col("capacity").isNotNull())
    if on_city:
        h = h.select("hall_id", F.col("hotel_id").alias("hall_hotel_id"), "outlet", "capacity",
                     F.col("seating_style").alias("_style"), F.col("hotel_city").alias("_city"))
        cond = [reqs["seating_style"] == h["_style"], reqs["hotel_city"] == h["_city"],
                h["hall_hotel_id"] != reqs["hotel_id"], h["capacity"] >= reqs["pax"]]
    else:
        h = h.select("hall_id", F.col("hotel_id").alias("hall_hotel_id"), "outlet", "capacity",
                     F.col("seating_style").alias("_style"))
        cond = [reqs["hotel_id"] == h["hall_hotel_id"], reqs["seating_style"] == h["_style"],
                h["capacity"] >= reqs["pax"]]
    return reqs.join(h, cond).select(
        "request_id", "hall_id", F.col("hall_hotel_id").alias("hotel_id"), "outlet", "capacity")


def matchable_requests(requests: DataFrame, hotels: DataFrame) -> DataFrame:
    return with_hotel(requests, hotels).filter(
        F.col("seating_style").isNotNull() & F.col("pax").isNotNull())


def _too_large_for(requests: DataFrame, largest: DataFrame) -> DataFrame:
    """Requests that exceed the ``largest`` capacity of their hotel code and seating style, or have none."""
    most = largest.groupBy("hotel_code", "seating_style").agg(F.max("capacity").alias("_most"))
    too_large = F.coalesce(F.col("pax") > F.col("_most"), F.lit(True))
    return requests.join(most, ["hotel_code", "seating_style"], "left").filter(too_large).drop("_most")


def _own_capacities(hotels: DataFrame, halls: DataFrame) -> DataFrame:
    codes = hotels.select(F.col("id").alias("hotel_id"), F.col("code").alias("hotel_code"))
    return distinct_halls(halls).join(codes, "hotel_id").select("hotel_code", "seating_style", "capacity")


def _city_capacities(hotels: DataFrame, halls: DataFrame) -> DataFrame:
    """The largest hall of each style in a hotel's city, for every hotel code."""
    cities = hotels.select(F.col("id").alias("hotel_id"), F.col("code").alias("hotel_code"), "city")
    largest = distinct_halls(halls).join(cities, "hotel_id").groupBy("city", "seating_style").agg(
        F.max("capacity").alias("capacity"))
    return cities.join(largest, "city").select("hotel_code", "seating_style", "capacity")


def match_halls(requests: DataFrame, hotels: DataFrame, halls: DataFrame) -> DataFrame:
    """Own-hotel halls with the style that hold the party; else same-city halls of other hotels.

    Whether the own hotel has a hall follows from its largest one, so requests aren't
    compared with their matches again.
    """
    reqs = matchable_requests(requests, hotels).select("request_id", "hotel_code", "hotel_id", "hotel_city",
                                                        "seating_style", "pax")
    hs = distinct_halls(halls)
    own = _qualifying(reqs, hs, on_city=False)
    rest = _too_large_for(reqs.filter(F.col("hotel_city").isNotNull()), _own_capacities(hotels, halls))
    city_halls = hs.join(hotels.select(F.col("id").alias("hotel_id"), F.col("city").alias(
        "hotel_city")), "hotel_id").filter(F.col("hotel_city").isNotNull())
    other = _qualifying(rest, city_halls, on_city=True)
    return own.withColumn("fallback", F.lit(False)).unionByName(
        other.withColumn("fallback", F.lit(True)))


def unplaceable_requests(requests: DataFrame, hotels: DataFrame, halls: DataFrame) -> DataFrame:
    """Requests without a row in ``match_halls``: those larger than any hall of their hotel and its city.

    The largest halls decide, as matches grow with requests times the halls of a city.
    """
    reqs = matchable_requests(requests, hotels)
    capacities = _own_capacities(hotels, halls).unionByName(_city_capacities(hotels, halls))
    hs = distinct_halls(halls).filter(F.col("capacity").isNotNull())
    own_max = hs.groupBy("hotel_id", "seating_style").agg(F.max("capacity").alias("own_max_capacity"))
    return (
        _too_large_for(reqs, capacities)
        .join(own_max, ["hotel_id", "seating_style"], "left")
        .select("request_id", "hotel_id", "seating_style", "pax", "own_max_capacity")
    )


def lookup_demand_tier(requests: DataFrame, hotels: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each request's tier and flags for its hotel and event date; an uncovered day is LOW."""
    reqs = with_hotel(requests, hotels).filter(F.col("event_date").isNotNull())
    cal = calendar.select("hotel_id", "event_date", "demand_tier", "is_blackout",
                          "allow_bot_discount", F.lit(True).alias("_hit"))
    j = reqs.select("request_id", "hotel_id", "event_date").join(cal, ["hotel_id", "event_date"],
                                                                 "left")
    hit = F.col("_hit").isNotNull()
    return j.select(
        "request_id", "hotel_id", "event_date",
        F.when(hit, F.col("demand_tier")).otherwise(F.lit("LOW")).alias("demand_tier"),
        F.when(hit, F.col("is_blackout")).otherwise(F.lit(False)).alias("is_blackout"),
        F.when(hit, F.col("allow_bot_discount")).otherwise(F.lit(False)).alias("allow_bot_discount"),
        hit.alias("covered"),
    )


def assign_sla_window(requests: DataFrame, windows: DataFrame) -> DataFrame:
    """Days from request to event and the SLA window whose bounds hold it.

    The range condition becomes an equi-join on the day count: each window is
    clipped to the lead times that occur among the requests (a scalar subquery
    gives their bounds) and expanded to one row per day. That side holds at
    most (windows x span of lead days) rows whatever the number of requests, so
    Spark broadcasts it when its measured size allows and shuffle-joins on the
    day count otherwise; there is no nested-loop join and no unchecked hint.
    Of several windows that hold a day, the one with the smallest bounds counts
    (then the smallest code), so each request gets one row.
    """
    days = F.datediff("event_date", "request_date").cast("int")
    reqs = requests.select("request_id", days.alias("days_to_event"))
    span = reqs.select(F.struct(F.min("days_to_event").alias("lo"),
                                F.max("days_to_event").alias("hi"))).scalar()
    lo, hi = span.getField("lo"), span.getField("hi")
    # greatest and least skip NULLs, so a window with a missing bound, or a run
    # with no day counts at all, is dropped before clipping: it holds no day.
    bounded = windows.filter(F.col("min_days").isNotNull() & F.col("max_days").isNotNull()
                             & lo.isNotNull())
    clipped = bounded.select(
        "window_code", "min_days", "max_days", F.greatest("min_days", lo).alias("_lo"), F.least("max_days", hi).alias("_hi"),
    ).filter(F.col("_lo") <= F.col("_hi"))
    per_day = clipped.withColumn("days_to_event", F.explode(F.sequence("_lo", "_hi"))).groupBy("days_to_event").agg(
        F.min(F.struct("min_days", "max_days", "window_code"))["window_code"].alias("window_code"))
    return reqs.join(per_day, "days_to_event", "left").select("request_id", "days_to_event", "window_code")


def best_policies(policies: DataFrame) -> DataFrame:
    """One policy per (hotel_code, tier, window): the smallest hold_hours, NULLs last."""
    key = ("hotel_code", "demand_tier", "window_code")
    pick = F.min(F.struct(F.col("hold_hours").isNull().alias("_n"), "hold_hours", "extension_hours",
                          "approval_hours")).alias("_p")
    return policies.groupBy(*key).agg(pick).select(
        *key, "_p.hold_hours", "_p.extension_hours", "_p.approval_hours")


def attach_sla_policy(tiers: DataFrame, windows: DataFrame, requests: DataFrame, hotels: DataFrame,
                      policies: DataFrame) -> DataFrame:
    """Timers by hotel, tier and window, with the hold's expiry after received_at."""
    reqs = requests.select("request_id", "received_at")
    codes = hotels.select(F.col("id").alias("hotel_id"), F.col("code").alias("hotel_code"))
    base = tiers.join(windows.select("request_id", "window_code"), "request_id", "left").join(
        codes, "hotel_id").join(reqs, "request_id")
    j = base.join(best_policies(policies), ["hotel_code", "demand_tier", "window_code"], "left")
    expires = F.when(F.col("hold_hours").isNotNull(),
                     F.timestamp_add("HOUR", F.col("hold_hours"), F.col("received_at")))
    return j.select("request_id", "demand_tier", "window_code", "hold_hours", "extension_hours",
                    "approval_hours", expires.alias("hold_expires_at"))


# Amounts keep the full width of their columns. Any quote that fits its column passes through
# the product below without rounding; one that can't fit raises an error instead of turning NULL.
_AMOUNT = "decimal(18,4)"
_PRODUCT = "decimal(26,8)"
_DISC = "decimal(11,4)"


def _adjusted_x100(base: Column, adj_type: Column, adj_value: Column) -> Column:
    """100 x the adjusted amount, exact."""
    b = base.cast(_AMOUNT)
    v = adj_value.cast(_AMOUNT)
    adjusted = (
        F.when((adj_type == "PCT") & v.isNotNull(), b * (F.lit(100) + v))
        .when((adj_type == "ABS") & v.isNotNull(), (b + v) * F.lit(100))
        .otherwise(b * F.lit(100))
    )
    return adjusted.cast(_PRODUCT)


def _round4(x100: Column, disc_x100: Column) -> Column:
    """round(x100 * disc_x100 / 10^4, 4), half away from zero, done on the integer scale."""
    scaled = F.round(x100 * disc_x100, 0)
    return (scaled / F.lit(10000)).cast("decimal(18,4)")


def price_quotes(tiers: DataFrame, paired: DataFrame, requests: DataFrame) -> DataFrame:
    """Food and hall prices adjusted by the day's paired adjustments, discounted where allowed."""
    reqs = requests.select("request_id", "fnb_base", "hall_base", "discount_pct")
    j = tiers.join(reqs, "request_id").join(paired, ["hotel_id", "event_date"], "left")
    blackout = F.coalesce(F.col("is_blackout"), F.lit(False))
    discount = (F.coalesce(F.col("allow_bot_discount"), F.lit(False)) & ~blackout
                & F.col("discount_pct").isNotNull())
    disc = F.when(discount, (F.lit(100) - F.col("discount_pct")).cast(_DISC)).otherwise(
        F.lit(100).cast(_DISC))
    fnb = _round4(_adjusted_x100(F.col("fnb_base"), F.col("fnb_adjust_type"),
                                 F.col("fnb_adjust_value")), disc)
    hall = _round4(_adjusted_x100(F.col("hall_base"), F.col("hall_adjust_type"),
                                  F.col("hall_adjust_value")), disc)
    return j.select(
        "request_id", (~blackout).alias("bookable"), fnb.alias("fnb_quote"), hall.alias("hall_quote"),
        discount.alias("discount_applied"),
    ).withColumn("total_quote", (F.col("fnb_quote") + F.col("hall_quote")).cast("decimal(18,4)"))


def booking_quotes(requests: DataFrame, hotels: DataFrame, halls: DataFrame, tiers: DataFrame,
                   windows: DataFrame, policy: DataFrame, prices: DataFrame,
                   matches: DataFrame) -> DataFrame:
    """One row per request with its hall, tier, window, hold expiry, quote and status."""
    reqs = with_hotel(requests, hotels, "left")
    own = matches.filter(~F.col("fallback")).groupBy("request_id").agg(
        F.min(F.struct("capacity", "hall_id")).alias("_h"))
    j = (
        reqs.select("request_id", "hotel_id", "event_date", "pax", "seating_style")
        .join(own, "request_id", "left")
        .join(tiers.select("request_id", "demand_tier", "is_blackout"), "request_id", "left")
        .join(windows.select("request_id", "window_code"), "request_id", "left")
        .join(policy.select("request_id", "hold_expires_at"), "request_id", "left")
        .join(prices.select("request_id", "total_quote"), "request_id", "left")
    )
    status = (
        F.when(F.col("hotel_id").isNull(), F.lit("unknown_hotel"))
        .when(F.col("event_date").isNull() | F.col("pax").isNull() | F.col("seating_style").isNull(),
              F.lit("incomplete"))
        .when(F.col("_h").isNull(), F.lit("no_hall"))
        .when(F.coalesce(F.col("is_blackout"), F.lit(False)), F.lit("blackout"))
        .otherwise(F.lit("quoted"))
    )
    return j.select("request_id", "hotel_id", F.col("_h.hall_id").alias("hall_id"), "demand_tier",
                    "window_code", "hold_expires_at", "total_quote", status.alias("status"))


def blackout_conflicts(tiers: DataFrame, requests: DataFrame) -> DataFrame:
    reqs = requests.select("request_id", "pax")
    return tiers.filter(F.col("is_blackout") == F.lit(True)).join(reqs, "request_id").groupBy(
        "hotel_id", "event_date").agg(
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum("pax"), F.lit(0)).cast("bigint").alias("pax"),
    )


def tier_window_mix(tiers: DataFrame, windows: DataFrame, requests: DataFrame) -> DataFrame:
    reqs = requests.select("request_id", "request_date", "outcome")
    return (
        tiers.join(windows.select("request_id", "window_code"), "request_id", "left")
        .join(reqs, "request_id")
        .groupBy("hotel_id", F.trunc("request_date", "month").alias("month"), "demand_tier",
                 "window_code")
        .agg(F.count(F.lit(1)).alias("requests"),
             F.count_if(F.col("outcome") == "confirmed").alias("confirmed"))
    )


def quote_value_by_month(prices: DataFrame, tiers: DataFrame, requests: DataFrame) -> DataFrame:
    reqs = requests.select("request_id", "outcome")
    rows = prices.filter("bookable").join(tiers.select("request_id", "hotel_id", "event_date"),
                                          "request_id").join(reqs, "request_id")
    return rows.groupBy("hotel_id", F.trunc("event_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("quotes"),
        F.sum("total_quote").cast("decimal(28,4)").alias("total_value"),
        F.coalesce(F.sum(F.when(F.col("outcome") == "confirmed", F.col("total_quote"))),
                   F.lit(0)).cast("decimal(28,4)").alias("confirmed_value"),
    )


def sla_window_coverage(windows: DataFrame, lo: int = 0, hi: int = 9999) -> DataFrame:
    """Runs of day counts lo..hi covered by a number of windows other than one.

    A sweep over the window bounds: +1 at each clipped start, -1 after each
    clipped end. Coverage is constant between consecutive bounds, so the work
    grows with the number of windows, not with the day range.
    """
    from pyspark.sql import Window

    w = windows.select(F.greatest("min_days", F.lit(lo)).alias("s"),
                       F.least("max_days", F.lit(hi)).alias("e")).filter(F.col("s") <= F.col("e"))
    deltas = w.select(F.col("s").alias("p"), F.lit(1).alias("d")).unionByName(
        w.select((F.col("e") + 1).alias("p"), F.lit(-1).alias("d")))
    # A global aggregate always yields one row, which carries the two range ends.
    ends = windows.agg(F.count(F.lit(1)).alias("_n")).select(
        F.explode(F.array(F.lit(lo), F.lit(hi + 1))).alias("p"), F.lit(0).alias("d"))
    # A handful of bounds per window: global windows over them stay tiny.
    points = deltas.unionByName(ends).groupBy("p").agg(F.sum("d").alias("d"))
    order = Window.orderBy("p")
    seg = points.withColumns({
        "cov": F.sum("d").over(order.rowsBetween(Window.unboundedPreceding, 0)),
        "next_p": F.lead("p").over(order),
    }).filter(F.col("next_p").isNotNull() & (F.col("p") <= hi))
    seg = seg.select(F.col("p").alias("range_start"), (F.col("next_p") - 1).alias("range_end"),
                     F.col("cov").cast("int").alias("windows"))
    seg = seg.withColumn("_new", F.coalesce(F.lag("windows").over(Window.orderBy("range_start"))
                                            != F.col("windows"), F.lit(True)))
    seg = seg.withColumn("_grp", F.sum(F.col("_new").cast("int")).over(
        Window.orderBy("range_start").rowsBetween(Window.unboundedPreceding, 0)))
    return (
        seg.groupBy("_grp", "windows").agg(F.min("range_start").alias("range_start"),
                                           F.max("range_end").alias("range_end"))
        .filter(F.col("windows") != 1)
        .select(F.col("range_start").cast("int"), F.col("range_end").cast("int"), "windows")
    )


def sla_policy_gaps(hotels: DataFrame, windows: DataFrame, policies: DataFrame) -> DataFrame:
    """Hotel x tier x window combinations whose policy is missing, conflicting or lacks a hold."""
    # The window codes travel as one array from a scalar subquery, so each hotel
    # row expands into its combinations in place, without a join.
    codes = windows.select(F.array_sort(F.collect_set("window_code"))).scalar()
    tiers = F.array(*[F.lit(t) for t in TIERS])
    combos = hotels.select(F.col("code").alias("hotel_code"), F.explode(tiers).alias("demand_tier"))
    combos = combos.select("hotel_code", "demand_tier", F.explode(codes).alias("window_code"))
    key = ["hotel_code", "demand_tier", "window_code"]
    timers = F.struct("hold_hours", "extension_hours", "approval_hours")
    stats = policies.groupBy(*key).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(timers).alias("_lo"),
        F.max(timers).alias("_hi"),
        F.count_if(F.col("hold_hours").isNull()).alias("_null_hold"),
    )
    j = combos.join(stats, key, "left")
    problem = (
        F.when(F.col("_n").isNull(), F.lit("missing"))
        .when(~F.col("_lo").eqNullSafe(F.col("_hi")), F.lit("conflicting"))
        .when(F.col("_null_hold") > 0, F.lit("null_hold"))
    )
    return j.select(*key, problem.alias("problem")).filter(F.col("problem").isNotNull())


def lead_time_quantiles(requests: DataFrame, hotels: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of lead days per hotel, from a mergeable sketch."""
    reqs = with_hotel(requests, hotels).withColumn(
        "days", F.datediff("event_date", "request_date")).filter(F.col("days") >= 0)
    return reqs.groupBy("hotel_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.percentile_approx("days", [0.5, 0.9], accuracy).alias("_q"),
    ).select("hotel_id", "requests", F.col("_q")[0].cast("int").alias("p50_days"),
             F.col("_q")[1].cast("int").alias("p90_days"))


def approx_organizers(requests: DataFrame, hotels: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct organisers per hotel and month with HyperLogLog++ (relative error ~1%)."""
    rows = with_hotel(requests, hotels)
    return rows.groupBy("hotel_id", F.trunc("request_date", "month").alias("month")).agg(
        F.approx_count_distinct("organizer_id", rsd).alias("organizers"))


def intake_filter(requests: DataFrame, hours: int = INTAKE_LATENESS_HOURS) -> DataFrame:
    """Rows that landed at most ``hours`` after they were received."""
    return requests.filter(
        F.col("ingested_at") <= F.timestamp_add("HOUR", F.lit(hours), F.col("received_at")))


# Request fields whose change between re-sent copies matters for quoting.
RESEND_FIELDS = ("hotel_code", "organizer_id", "request_date", "event_date", "seating_style", "pax",
                 "meal_period", "package", "fnb_base", "hall_base", "discount_pct")


def resend_conflicts(requests: DataFrame) -> DataFrame:
    """Request ids sent more than once whose copies disagree on a quoting field.

    One grouped aggregate per request_id: a field differs when its smallest and
    largest values differ, or when some copies have it and others do not. The
    aggregate is partial per partition, so a much-repeated id never gathers its
    rows in one place.
    """
    aggs = [F.count(F.lit(1)).alias("copies")]
    for c in RESEND_FIELDS:
        col = F.col(c)
        aggs += [F.min(col).alias(f"_lo_{c}"), F.max(col).alias(f"_hi_{c}"),
                 F.count(col).alias(f"_n_{c}")]
    g = requests.groupBy("request_id").agg(*aggs).filter(F.col("copies") > 1)
    changed = F.array_compact(F.array(*[
        F.when((F.col(f"_lo_{c}") != F.col(f"_hi_{c}"))
               | ((F.col(f"_n_{c}") > 0) & (F.col(f"_n_{c}") < F.col("copies"))), F.lit(c))
        for c in RESEND_FIELDS]))
    return g.select("request_id", "copies", changed.alias("fields_changed")).filter(
        F.size("fields_changed") > 0)


def blackout_quote_loss(prices: DataFrame, tiers: DataFrame) -> DataFrame:
    """Per hotel and event month: requests priced on blacked-out days, and their quoted value."""
    rows = prices.filter(~F.col("bookable")).join(
        tiers.select("request_id", "hotel_id", "event_date"), "request_id")
    return rows.groupBy("hotel_id", F.trunc("event_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("blocked_requests"),
        F.sum("total_quote").cast("decimal(28,4)").alias("blocked_value"),
    )


def quote_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Requests whose status, tier, hold expiry or total differs between two runs of the booking flow."""
    told = {"status": "status", "demand_tier": "tier", "hold_expires_at": "hold_expires_at",
            "total_quote": "total_quote"}
    before = old.select("request_id", "hotel_id", *[F.col(c).alias(f"old_{n}") for c, n in told.items()])
    now = new.select("request_id", *[F.col(c).alias(f"new_{n}") for c, n in told.items()])
    same = F.lit(True)
    for n in told.values():
        same = same & F.col(f"old_{n}").eqNullSafe(F.col(f"new_{n}"))
    return before.join(now, "request_id").filter(~same).select(
        "request_id", "hotel_id", *[f"{side}_{n}" for n in told.values() for side in ("old", "new")])


def tiers_at_receipt(requests: DataFrame, hotels: DataFrame, history: DataFrame, now: DataFrame) -> DataFrame:
    """Each request's demand tier and blackout when it was received, beside those of the calendar ``now``."""
    current = lookup_demand_tier(requests, hotels, now).select(
        "request_id", "hotel_id", "event_date", F.col("demand_tier").alias("tier_now"),
        F.col("is_blackout").alias("blackout_now"))
    days = calendar.expand_event_days(calendar.events_of_known_hotels(history, hotels)).select(
        "hotel_id", "event_date", "demand_tier", "is_blackout", "valid_from", "valid_to", F.lit(True).alias("hit"))
    received = F.col("received_at")
    covering = current.join(requests.select("request_id", "received_at"), "request_id").join(
        days, ["hotel_id", "event_date"])
    in_force = covering.filter((F.col("valid_from").isNull() | (F.col("valid_from") <= received))
                               & (F.col("valid_to").isNull() | (F.col("valid_to") > received)))
    then = in_force.groupBy("request_id").agg(
        tier_from_rank(F.max(tier_rank("demand_tier"))).alias("tier"), F.bool_or("is_blackout").alias("blackout"),
        F.first("hit").alias("hit"))
    return current.join(then, "request_id", "left").select(
        "request_id", "hotel_id", "event_date",
        F.when(F.col("hit"), F.col("tier")).otherwise("LOW").alias("tier_then"),
        F.when(F.col("hit"), F.col("blackout")).otherwise(False).alias("blackout_then"), "tier_now", "blackout_now")


def proposals(quoted: DataFrame, requests: DataFrame, halls: DataFrame, picks: DataFrame,
              shortfalls: DataFrame) -> DataFrame:
    """Quoted requests with each menu option of their hall, meal period and package.

    A request without any option keeps one row, with no dishes.
    """
    menu = ["hotel_code", "outlet", "meal_period", "package"]
    dishes = F.array_sort(F.collect_list(F.struct("display_order", "category", "dish_id")))
    options = picks.groupBy(*menu, "option").agg(F.transform(dishes, lambda d: d["dish_id"]).alias("dish_ids"))
    short = shortfalls.select(*menu).distinct().withColumn("short", F.lit(True))
    offers = quoted.filter(F.col("status") == "quoted").join(
        requests.select("request_id", "hotel_code", "meal_period", "package"), "request_id").join(
        distinct_halls(halls).select("hall_id", "outlet"), "hall_id")
    return offers.join(options, menu, "left").join(short, menu, "left").select(
        "request_id", "option", "hall_id", "outlet", "total_quote", "hold_expires_at",
        F.coalesce("dish_ids", F.array().cast("array<string>")).alias("dish_ids"),
        (F.col("option").isNotNull() & F.col("short").isNull()).alias("complete"))
