"""Booking jobs over a folder of tables: hall matching, demand lookup, SLA timers and quotes."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from banqueteer.config import TIERS
from banqueteer.operators import allocation, calendar, events, menus, quotes
from banqueteer.sources.sinks import cut_lineage, write_outputs
from banqueteer.sources.tables import Tables


class QuoteInputs:
    """The quoting inputs of one run, each derived table built once.

    Requests are deduplicated once and the per-request demand lookup is
    materialised once, because most reports read them several times.
    """

    def __init__(self, requests: DataFrame, hotels: DataFrame, halls: DataFrame,
                 events: DataFrame, windows: DataFrame, policies: DataFrame):
        self.raw_requests = requests
        self.hotels, self.halls, self.events = hotels, halls, events
        self.windows, self.policies = windows, policies

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str, requests: DataFrame | None = None):
        t = Tables(spark, data_dir)
        return cls(requests if requests is not None else t.booking_requests, t.hotels, t.halls,
                   t.demand_events, t.sla_windows, t.sla_policies)

    @cached_property
    def requests(self) -> DataFrame:
        return cut_lineage(quotes.latest_requests(self.raw_requests))

    def calendar(self) -> DataFrame:
        return calendar.refresh_calendar(self.events, self.hotels)

    def paired(self) -> DataFrame:
        days = calendar.expand_event_days(calendar.events_of_known_hotels(self.events, self.hotels))
        return calendar.paired_adjustments(days)

    @cached_property
    def tiers(self) -> DataFrame:
        return cut_lineage(quotes.lookup_demand_tier(self.requests, self.hotels, self.calendar()))

    @cached_property
    def window_of(self) -> DataFrame:
        return quotes.assign_sla_window(self.requests, self.windows)

    @cached_property
    def policy(self) -> DataFrame:
        return quotes.attach_sla_policy(self.tiers, self.window_of, self.requests, self.hotels,
                                        self.policies)

    @cached_property
    def prices(self) -> DataFrame:
        return quotes.price_quotes(self.tiers, self.paired(), self.requests)

    @cached_property
    def matches(self) -> DataFrame:
        return quotes.match_halls(self.requests, self.hotels, self.halls)

    def quotes(self) -> DataFrame:
        return quotes.booking_quotes(self.requests, self.hotels, self.halls, self.tiers,
                                     self.window_of, self.policy, self.prices, self.matches)


def match_halls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Halls that can host each request at its hotel, or else in its city."""
    t = Tables(spark, data_dir)
    requests = cut_lineage(quotes.latest_requests(t.booking_requests, quotes.HALL_COLUMNS))
    return quotes.match_halls(requests, t.hotels, t.halls)


def unplaceable_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests no hall can host, at their hotel or elsewhere in the city."""
    t = Tables(spark, data_dir)
    requests = cut_lineage(quotes.latest_requests(t.booking_requests, quotes.HALL_COLUMNS))
    return quotes.unplaceable_requests(requests, t.hotels, t.halls)


def lookup_demand_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's demand tier and flags for its hotel and event date."""
    return QuoteInputs.of(spark, data_dir).tiers


def assign_sla_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's days to event and SLA window."""
    return QuoteInputs.of(spark, data_dir).window_of


def attach_sla_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold, extension and approval timers per request, with the hold's expiry."""
    return QuoteInputs.of(spark, data_dir).policy


def price_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Food and hall prices adjusted by the day's policy, discounted where allowed."""
    return QuoteInputs.of(spark, data_dir).prices


def booking_quotes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The booking flow over all requests: hotel, hall, tier, window, hold expiry, quote, status.

    Writes the quotes and, as a report, the requests that name no known hotel.
    """
    q = QuoteInputs.of(spark, data_dir)
    unknown = q.requests.join(q.hotels.select(F.col("code").alias("hotel_code")), "hotel_code", "left_anti")
    outputs = {"quotes": q.quotes(), "unknown_hotels": unknown.select("request_id", "hotel_code")}
    return write_outputs(spark, "quotes", outputs, out_dir)["quotes"]


def requotes_after_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open requests whose status, tier, hold or total changes with the events of the latest imports."""
    t = Tables(spark, data_dir)
    is_open = cut_lineage(quotes.latest_requests(t.booking_requests).filter(F.col("outcome").isNull()))
    after = cut_lineage(events.plan_import(t.demand_staging, t.demand_events, t.hotels).events)
    old, new = (QuoteInputs(is_open, t.hotels, t.halls, evs, t.sla_windows, t.sla_policies).quotes()
                for evs in (t.demand_events, after))
    return quotes.quote_changes(old, new)


def request_tier_at_receipt(spark: SparkSession, data_dir: str) -> DataFrame:
    """The demand tier and blackout in force when each request arrived, beside today's."""
    t = Tables(spark, data_dir)
    plan = events.plan_import(t.demand_staging, t.demand_events, t.hotels)
    now = calendar.refresh_calendar(plan.events, t.hotels)
    requests = cut_lineage(quotes.latest_requests(t.booking_requests))
    return quotes.tiers_at_receipt(requests, t.hotels, events.event_history(t.demand_events, plan), now)


def hall_day_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hall of each confirmed request, one event per room and day, and who is overbooked."""
    t = Tables(spark, data_dir)
    return allocation.allocate_halls(quotes.latest_requests(t.booking_requests), t.hotels, t.halls)


def room_reseating(spark: SparkSession, data_dir: str) -> DataFrame:
    """A plan for each hotel day that seats as many confirmed requests as its rooms allow, with the fewest moves."""
    t = Tables(spark, data_dir)
    requests = cut_lineage(quotes.latest_requests(t.booking_requests).filter(F.col("outcome") == "confirmed"))
    seated = allocation.allocate_halls(requests, t.hotels, t.halls)
    return allocation.reseat_halls(requests, t.hotels, t.halls, seated)


def kitchen_day_plan(spark: SparkSession, data_dir: str, option: str = "A", out_dir: str | None = None) -> DataFrame:
    """How much of every dish each hotel's kitchen prepares per day for its confirmed, seated events.

    Every event is served one menu option. Writes the plan and, as a report, the
    seated requests that have no menu.
    """
    t = Tables(spark, data_dir)
    requests = cut_lineage(quotes.latest_requests(t.booking_requests).filter(F.col("outcome") == "confirmed"))
    seated = allocation.allocate_halls(requests, t.hotels, t.halls)
    picks = menus.compose_options(t.menu_catalog, t.package_constructs, t.menu_items, t.dishes_master,
                                  options=ord(option) - ord("A") + 1).filter(F.col("option") == option)
    served = cut_lineage(menus.served_menus(seated, requests, picks))
    without = served.filter(F.col("dishes").isNull()).select(
        "request_id", "hotel_id", "event_date", "outlet", "meal_period", "package")
    outputs = {"kitchen_plan": menus.kitchen_plan(served, t.dishes_master), "without_menu": without}
    return write_outputs(spark, "kitchen-plan", outputs, out_dir)["kitchen_plan"]


def alternate_date_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to three near dates with a free hall for open requests whose own date is full or closed."""
    q = QuoteInputs.of(spark, data_dir)
    seated = allocation.allocate_halls(q.requests, q.hotels, q.halls)
    return allocation.alternate_dates(q.requests, q.hotels, q.halls, seated, q.calendar())


def booking_proposals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """What each quoted request is offered: hall, price, hold and the menu options of its package.

    Writes the proposals and, as a report, the quoted requests without a menu.
    """
    t, q = Tables(spark, data_dir), QuoteInputs.of(spark, data_dir)
    tables = (t.menu_catalog, t.package_constructs, t.menu_items, t.dishes_master)
    proposals = quotes.proposals(q.quotes(), q.requests, q.halls, menus.compose_options(*tables),
                                 menus.pool_shortfalls(*tables))
    out = write_outputs(spark, "proposals", {"proposals": proposals}, out_dir)["proposals"]
    without = out.filter(F.col("option").isNull()).select("request_id")
    write_outputs(spark, "proposals", {"without_menu": without}, out_dir)
    return out


def blackout_request_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hotel and day: requests for a blacked-out date and their guests."""
    q = QuoteInputs.of(spark, data_dir)
    return quotes.blackout_conflicts(q.tiers, q.requests)


def request_tier_window_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and confirmations per hotel, request month, tier and SLA window."""
    q = QuoteInputs.of(spark, data_dir)
    return quotes.tier_window_mix(q.tiers, q.window_of, q.requests)


def quote_value_by_hotel_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quoted value of bookable requests per hotel and event month, and the confirmed part."""
    q = QuoteInputs.of(spark, data_dir)
    return quotes.quote_value_by_month(q.prices, q.tiers, q.requests)


def sla_window_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-count ranges 0..9999 covered by no SLA window or by several."""
    return quotes.sla_window_coverage(Tables(spark, data_dir).sla_windows)


def sla_policy_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hotel, tier and window combinations whose policy is missing, conflicting or lacks a hold."""
    t = Tables(spark, data_dir)
    return quotes.sla_policy_gaps(t.hotels, t.sla_windows, t.sla_policies)


def request_lead_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of lead days per hotel."""
    t = Tables(spark, data_dir)
    return quotes.lead_time_quantiles(quotes.latest_requests(t.booking_requests), t.hotels)


def approx_organizers_by_hotel_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct organisers per hotel and request month."""
    t = Tables(spark, data_dir)
    return quotes.approx_organizers(t.booking_requests, t.hotels)


def hotel_readiness_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hotel: events, horizon days, halls, available items, SLA combinations and readiness."""
    from banqueteer.plans.demand import horizon_calendar

    t = Tables(spark, data_dir)
    h = t.hotels.select(F.col("id").alias("hotel_id"), F.col("code").alias("hotel_code"))
    evs = t.demand_events.groupBy("hotel_id").agg(F.count(F.lit(1)).alias("events"))
    days = horizon_calendar(t).groupBy("hotel_id").agg(F.count(F.lit(1)).alias("horizon_days"))
    halls = quotes.distinct_halls(t.halls).groupBy("hotel_id").agg(
        F.count(F.lit(1)).alias("halls"), F.max("capacity").alias("max_capacity"))
    items = t.menu_items.filter(F.col("is_available") == F.lit(True)).groupBy("hotel_code").agg(
        F.count(F.lit(1)).alias("available_items"))
    combos = (
        t.sla_policies.filter(F.col("demand_tier").isin(*TIERS))
        .join(t.sla_windows.select("window_code"), "window_code", "left_semi")
        .select("hotel_code", "demand_tier", "window_code").distinct()
        .groupBy("hotel_code").agg(F.count(F.lit(1)).alias("policy_combos"))
    )
    # A complete set has every tier for every window code: a scalar subquery over the windows.
    full = t.sla_windows.select(F.countDistinct("window_code") * len(TIERS)).scalar()
    out = (h.join(evs, "hotel_id", "left").join(days, "hotel_id", "left")
           .join(halls, "hotel_id", "left").join(items, "hotel_code", "left")
           .join(combos, "hotel_code", "left"))
    zero = F.lit(0).cast("bigint")
    out = out.select(
        "hotel_id", "hotel_code",
        F.coalesce("events", zero).alias("events"),
        F.coalesce("horizon_days", zero).alias("horizon_days"),
        F.coalesce("halls", zero).alias("halls"),
        "max_capacity",
        F.coalesce("available_items", zero).alias("available_items"),
        F.coalesce("policy_combos", zero).alias("policy_combos"),
    )
    return out.withColumn("ready", (F.col("halls") > 0) & (F.col("available_items") > 0)
                          & (F.col("policy_combos") == full))


def request_resend_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request ids sent more than once with different content, and which fields changed."""
    return quotes.resend_conflicts(Tables(spark, data_dir).booking_requests)


def blackout_quote_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hotel and event month: requests that fall on blacked-out days and their quoted value."""
    q = QuoteInputs.of(spark, data_dir)
    return quotes.blackout_quote_loss(q.prices, q.tiers)
