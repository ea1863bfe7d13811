"""Staging to canonical events: classify, resolve hotels, and upsert by batch.

The whole import is one declarative plan, however many batches staging holds:

1. Each accepted staging row is cleaned, matched to its hotel (by code, or by
   name only when the code is NULL), keyed and classified into a demand tier.
2. A batch fails whole on a repeated key, a missing required value or a
   priority beyond 32-bit range. These tests read the batch alone, so every
   batch's fate is known up front, without applying earlier batches first.
3. Applying the surviving batches in order is then a grouping per event key:
   the last batch that carries a key supplies its payload and ``updated_at``,
   the first supplies ``created_at``, and new keys are numbered by a running
   count over batches and hotels.

So no batch loop runs on the driver: the import is joins, aggregates and
windows whose partitions are keyed by (batch, hotel) or by event key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from banqueteer.functions import (
    blank_to_null,
    canonical_adjust_type,
    code_tier,
    digits_of,
    digits_overflow_int,
    readme_tier,
    slug,
)
from banqueteer.operators.staging import ROW_KEY, rejected_rows, typed_staging
from banqueteer.schemas import EVENT_COLUMNS, EVENT_PAYLOAD
from banqueteer.sources.sinks import cut_lineage

EVENT_KEY = ("hotel_id", "event_code")
# What makes one row of a batch later than another.
LOAD_ORDER = ("loaded_at", "source_file", "line_no")

CLASSIFIED_COLUMNS = (
    "source_file", "line_no", "batch_id", "hotel_id", "event_code", "event_name",
    "start_date", "end_date", "timing", "priority", "priority_raw",
    "fnb_adjust_type", "fnb_adjust_value", "hall_adjust_type", "hall_adjust_value",
    "allow_bot_discount", "is_blackout", "demand_tier", "notes",
)


def clean_staging(staging: DataFrame) -> DataFrame:
    """Accepted rows, typed, with text fields trimmed (blank to NULL) and flags defaulted."""
    return typed_staging(staging).select(
        *ROW_KEY,
        "loaded_at",
        blank_to_null("hotel_code").alias("hotel_code"),
        blank_to_null("hotel_name").alias("hotel_name"),
        blank_to_null("event_name").alias("event_name"),
        blank_to_null("event_code").alias("event_code_raw"),
        "start_date",
        "end_date",
        blank_to_null("timing").alias("timing"),
        blank_to_null("priority").alias("priority_raw"),
        F.col("fnb_adjust_type").alias("fnb_adjust_type_raw"),
        "fnb_adjust_value",
        F.col("hall_adjust_type").alias("hall_adjust_type_raw"),
        "hall_adjust_value",
        F.coalesce("allow_bot_discount", F.lit(False)).alias("allow_bot_discount"),
        F.coalesce("is_blackout", F.lit(False)).alias("is_blackout"),
        "notes",
    )


def _resolution(cleaned: DataFrame, hotels: DataFrame) -> DataFrame:
    """Every accepted row with the hotel it resolves to (NULL when none), in one pipeline.

    Two left equi-joins: by code, then by name only where the code is NULL.
    Each is a hash join on ``hotels``, which Spark broadcasts when its measured
    size is under the broadcast threshold. A shared name yields one row per
    hotel, as an inner match would; a wrong code never falls back to the name.
    """
    by_code = hotels.select(F.col("id").alias("_code_id"), F.col("code").alias("_code"))
    by_name = hotels.select(F.col("id").alias("_name_id"), F.col("name").alias("_name"))
    j = cleaned.join(by_code, cleaned["hotel_code"] == by_code["_code"], "left")
    j = j.join(by_name, F.col("hotel_code").isNull() & (F.col("hotel_name") == by_name["_name"]), "left")
    return j.withColumn("hotel_id", F.coalesce("_code_id", "_name_id")).drop(
        "_code", "_code_id", "_name", "_name_id")


def resolve_hotels(cleaned: DataFrame, hotels: DataFrame) -> DataFrame:
    """Rows matched to a hotel by code, or by name only when the code is NULL; unmatched rows drop."""
    return _resolution(cleaned, hotels).filter(F.col("hotel_id").isNotNull())


def unresolved_hotels(cleaned: DataFrame, hotels: DataFrame) -> DataFrame:
    """The accepted rows that hotel resolution drops, with the reason."""
    reason = (
        F.when(F.col("hotel_code").isNotNull(), F.lit("unknown_code"))
        .when(F.col("hotel_name").isNotNull(), F.lit("unknown_name"))
        .otherwise(F.lit("no_reference"))
    )
    return _resolution(cleaned, hotels).filter(F.col("hotel_id").isNull()).select(
        *ROW_KEY, "hotel_code", "hotel_name", reason.alias("reason"))


def _priority(priority_raw: Column) -> Column:
    return F.when(~digits_overflow_int(priority_raw), digits_of(priority_raw).try_cast("int"))


def classify(resolved: DataFrame) -> DataFrame:
    """Derive event code, numeric priority, canonical adjust types and the demand tier."""
    priority = _priority(F.col("priority_raw"))
    out = resolved.withColumns(
        {
            "event_code": F.coalesce(F.col("event_code_raw"), slug("event_name")),
            "priority": priority,
            "priority_overflow": F.coalesce(digits_overflow_int("priority_raw"), F.lit(False)),
            "fnb_adjust_type": canonical_adjust_type("fnb_adjust_type_raw"),
            "hall_adjust_type": canonical_adjust_type("hall_adjust_type_raw"),
        }
    )
    return out.withColumn(
        "demand_tier", code_tier(F.col("is_blackout"), F.col("priority_raw"), F.col("priority"))
    )


def classified_events(staging: DataFrame, hotels: DataFrame) -> DataFrame:
    """Accepted staging rows, resolved and classified, with the fields the upsert needs."""
    return classify(resolve_hotels(clean_staging(staging), hotels)).select(
        *CLASSIFIED_COLUMNS, "priority_overflow", "loaded_at"
    )


def tier_rule_differences(staging: DataFrame, hotels: DataFrame) -> DataFrame:
    """Classified rows whose documented-rule tier differs from the shipped-code tier."""
    rows = classify(resolve_hotels(clean_staging(staging), hotels))
    doc = readme_tier(F.col("priority_raw"), F.col("timing"), F.col("event_name"), F.col("priority"))
    return (
        rows.select(
            *ROW_KEY, "hotel_id", "event_code",
            F.col("demand_tier").alias("code_tier"), doc.alias("readme_tier"),
        )
        .filter(F.col("code_tier") != F.col("readme_tier"))
    )


def duplicate_keys(classified: DataFrame) -> DataFrame:
    """Event keys repeated inside one batch; each makes that batch fail whole."""
    return (
        classified.filter(F.col("event_code").isNotNull())
        .groupBy("batch_id", *EVENT_KEY)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .filter(F.col("row_count") > 1)
    )


def batch_clock(staging: DataFrame) -> DataFrame:
    """One row per batch: its order (earliest load, then id), its clock (latest load) and size."""
    per_batch = staging.groupBy("batch_id").agg(
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("now"),
        F.count(F.lit(1)).alias("rows_read"),
    )
    # One row per import run: a window over it is small at any data size.
    order = Window.orderBy("first_loaded_at", "batch_id")
    return per_batch.withColumn("ord", F.row_number().over(order))


def batch_status(staging: DataFrame, classified: DataFrame, on_duplicate: str = "reject") -> DataFrame:
    """Per batch: classified rows, whether it is applied, and the first failing test.

    A key repeated in a batch is a fault unless ``on_duplicate`` is ``"last"``.
    """
    if on_duplicate not in ("reject", "last"):
        raise ValueError(f"on_duplicate must be 'reject' or 'last', not {on_duplicate!r}")
    faults = classified.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows_classified"),
        F.bool_or(
            F.col("event_code").isNull() | F.col("event_name").isNull()
            | F.col("start_date").isNull() | F.col("end_date").isNull()
        ).alias("null_required"),
        F.bool_or("priority_overflow").alias("priority_overflow"),
    )
    dups = duplicate_keys(classified).select("batch_id").distinct().withColumn(
        "duplicate_key", F.lit(True)
    )
    reason = (
        F.when(F.col("duplicate_key") & F.lit(on_duplicate == "reject"), F.lit("duplicate_key"))
        .when(F.col("null_required"), F.lit("null_required"))
        .when(F.col("priority_overflow"), F.lit("priority_overflow"))
    )
    return (
        batch_clock(staging)
        .join(faults, "batch_id", "left")
        .join(dups, "batch_id", "left")
        .select(
            "batch_id", "ord", "first_loaded_at", "now", "rows_read",
            F.coalesce("rows_classified", F.lit(0)).alias("rows_classified"),
            reason.alias("reason"),
        )
        .withColumn("applied", F.col("reason").isNull())
    )


@dataclass
class ImportPlan:
    """The pieces of one import, shared by the events table and the batch report."""

    classified: DataFrame
    status: DataFrame
    per_key: DataFrame
    events: DataFrame


def plan_import(staging: DataFrame, target: DataFrame, hotels: DataFrame,
                max_id: int | None = None, classified: DataFrame | None = None,
                status: DataFrame | None = None, on_duplicate: str = "reject") -> ImportPlan:
    """Apply every staging batch, in order, to ``target`` with upsert semantics.

    ``max_id`` is the largest id already used, when ``target`` holds only part of
    the events table (as in the bucketed stream state); by default it is the
    largest id of ``target``. A caller that has already materialised the
    classified rows and batch status of ``staging`` passes them in.

    With ``on_duplicate="last"`` a key repeated inside a batch doesn't reject it:
    the row loaded last counts (then the greatest file name and line number).
    """
    # Both are read by several branches below; materialise them once.
    if classified is None:
        classified = cut_lineage(classified_events(staging, hotels))
    if status is None:
        status = cut_lineage(batch_status(staging, classified, on_duplicate))
    applied_batches = status.filter("applied").select("batch_id", "ord", "now")
    applied = classified.join(applied_batches, "batch_id")

    payload = [F.col(c) for c in EVENT_PAYLOAD]
    per_key = applied.groupBy(*EVENT_KEY).agg(
        # The struct maximum is the last row of the last batch that carries the key.
        F.max(F.struct("ord", *LOAD_ORDER, "now", *payload)).alias("last"),
        F.min(F.struct(F.col("ord"), F.col("now"))).alias("first"),
    )

    # The import's keys are usually few next to the events table. Matching them
    # with an inner join and an anti join (not a full outer join) lets Spark
    # broadcast them when their measured size allows, so the events table is
    # streamed through once per side without being shuffled; larger imports
    # fall back to a sort-merge join. Rows with a NULL key never match.
    per_key = cut_lineage(per_key)
    key_cols = list(EVENT_KEY)
    kept = target.join(per_key.select(*key_cols), key_cols, "left_anti").select(*EVENT_COLUMNS)
    updated = target.join(per_key, key_cols).select(
        "id", *EVENT_KEY, *[F.col(f"last.{c}").alias(c) for c in EVENT_PAYLOAD],
        "created_at", F.col("last.now").alias("updated_at"),
    )
    matched_keys = updated.select(*key_cols).distinct().withColumn("in_target", F.lit(True))
    key_kinds = per_key.join(matched_keys, key_cols, "left").select(
        *EVENT_KEY, "last", F.col("first.ord").alias("first_ord"),
        F.col("first.now").alias("first_now"),
        F.coalesce("in_target", F.lit(False)).alias("in_target"),
    )
    key_kinds = cut_lineage(key_kinds)
    fresh = _number_new_keys(key_kinds.filter(~F.col("in_target")), target, max_id).select(
        "id", *EVENT_KEY, *[F.col(f"last.{c}").alias(c) for c in EVENT_PAYLOAD],
        F.col("first_now").alias("created_at"), F.col("last.now").alias("updated_at"),
    )
    events = kept.unionByName(updated.select(*EVENT_COLUMNS)).unionByName(fresh.select(*EVENT_COLUMNS))
    return ImportPlan(classified=classified, status=status,
                      per_key=key_kinds.select(*EVENT_KEY, "first_ord", "in_target"), events=events)


# monotonically_increasing_id puts the partition index above bit 33 and the
# row's position inside the partition below it.
_POSITION_BITS = 33


def rank_in_groups(df: DataFrame, group: list[str], order: str) -> DataFrame:
    """Add ``_rank``, each row's 1-based position in its group by ``order``.

    Equal to ``row_number()`` over ``partitionBy(group).orderBy(order)``, but a
    group is never sorted by one task. Rows are range-partitioned on
    (group, order), so Spark's sampled bounds split a large group across
    partitions; a row's position inside its sorted partition, plus the group's
    row counts in earlier partitions (a table of at most one row per partition
    and group), gives its rank. ``order`` must be unique within a group.
    """
    keys = [*group, order]
    # No partition count is fixed, so adaptive execution can merge small
    # neighbouring ranges; positions are taken after that, in the final layout.
    # Materialised so that both reads below see the same placement of rows.
    placed = cut_lineage(
        df.repartitionByRange(*keys).sortWithinPartitions(*keys)
        .withColumn("_mid", F.monotonically_increasing_id())
    ).withColumns({
        "_part": F.shiftright("_mid", _POSITION_BITS),
        "_pos": F.col("_mid").bitwiseAND((1 << _POSITION_BITS) - 1),
    })
    pieces = placed.groupBy("_part", *group).agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    return (
        placed.join(pieces.select("_part", *group, "_first", "_before"), ["_part", *group])
        .withColumn("_rank", F.col("_pos") - F.col("_first") + F.col("_before") + 1)
        .drop("_mid", "_part", "_pos", "_first", "_before")
    )


def _number_new_keys(fresh: DataFrame, target: DataFrame, known_max: int | None = None) -> DataFrame:
    """id = largest id before the batch + the key's rank among that batch's new keys.

    The rank runs over (hotel_id, event_code) within a batch. It is built from
    each key's rank inside its (batch, hotel) group, which ``rank_in_groups``
    spreads over many tasks, plus running counts over the small per-batch and
    per-(batch, hotel) count tables, so no sort spans a whole batch, a hot
    hotel or the whole table.
    """
    if known_max is not None:
        max_id = F.lit(known_max).cast("bigint")
    else:
        max_id = F.coalesce(target.select(F.max("id")).scalar(), F.lit(0).cast("bigint"))
    per_hotel = fresh.groupBy("first_ord", "hotel_id").agg(F.count(F.lit(1)).alias("n"))
    earlier_hotels = (
        Window.partitionBy("first_ord").orderBy("hotel_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    per_hotel = per_hotel.withColumn(
        "hotel_offset", F.coalesce(F.sum("n").over(earlier_hotels), F.lit(0))
    )
    # One row per batch with new keys, so this running count is small at any scale.
    earlier_batches = Window.orderBy("first_ord").rowsBetween(Window.unboundedPreceding, -1)
    per_batch = per_hotel.groupBy("first_ord").agg(F.sum("n").alias("batch_new"))
    per_batch = per_batch.withColumn(
        "batch_offset", F.coalesce(F.sum("batch_new").over(earlier_batches), F.lit(0))
    )
    offsets = per_hotel.join(per_batch, "first_ord").select(
        "first_ord", "hotel_id", (F.col("batch_offset") + F.col("hotel_offset")).alias("offset")
    )
    return (
        rank_in_groups(fresh, ["first_ord", "hotel_id"], "event_code")
        .join(offsets, ["first_ord", "hotel_id"])
        .withColumn("id", (max_id + F.col("offset") + F.col("_rank")).cast("bigint"))
    )


def batch_report(staging: DataFrame, target: DataFrame, hotels: DataFrame,
                 plan: ImportPlan | None = None) -> DataFrame:
    """One line per import batch: rows read, rejected, unresolved, classified, and its fate."""
    plan = plan or plan_import(staging, target, hotels)
    rejected = rejected_rows(staging).groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows_rejected"))
    unresolved = unresolved_hotels(clean_staging(staging), hotels).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows_unresolved")
    )
    keys = plan.per_key.groupBy("first_ord").agg(
        F.count_if(~F.col("in_target")).alias("new_first")
    )
    applied_keys = plan.classified.join(plan.status.select("batch_id", "ord", "applied"), "batch_id")
    applied_keys = applied_keys.filter("applied").groupBy("batch_id", "ord").agg(
        F.count(F.lit(1)).alias("keys")
    )
    counts = applied_keys.join(keys, applied_keys["ord"] == keys["first_ord"], "left").select(
        "batch_id", "keys", F.coalesce("new_first", F.lit(0)).alias("new_keys")
    )
    status = plan.status
    return (
        status.join(rejected, "batch_id", "left")
        .join(unresolved, "batch_id", "left")
        .join(counts, "batch_id", "left")
        .select(
            "batch_id",
            F.col("rows_read").cast("bigint").alias("rows_read"),
            F.coalesce("rows_rejected", F.lit(0)).cast("bigint").alias("rows_rejected"),
            F.coalesce("rows_unresolved", F.lit(0)).cast("bigint").alias("rows_unresolved"),
            F.col("rows_classified").cast("bigint").alias("rows_classified"),
            F.when(F.col("applied"), F.lit("applied")).otherwise(F.lit("rejected")).alias("status"),
            "reason",
            F.coalesce("new_keys", F.lit(0)).cast("bigint").alias("new_keys"),
            F.coalesce(F.col("keys") - F.col("new_keys"), F.lit(0)).cast("bigint").alias(
                "updated_keys"),
        )
    )


def change_log(before: DataFrame, after: DataFrame) -> DataFrame:
    """For each event after an import: inserted, updated (a payload column differs) or unchanged."""
    b = before.select(
        "id", F.lit(True).alias("_seen"), *[F.col(c).alias(f"_b_{c}") for c in EVENT_PAYLOAD]
    )
    joined = after.join(b, "id", "left")
    differs = F.lit(False)
    for c in EVENT_PAYLOAD:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"_b_{c}"))
    change = (
        F.when(F.col("_seen").isNull(), F.lit("inserted"))
        .when(differs, F.lit("updated"))
        .otherwise(F.lit("unchanged"))
    )
    return joined.select("id", *EVENT_KEY, change.alias("change"))


def superseded_rows(plan: ImportPlan) -> DataFrame:
    """Rows of applied batches that a later row of the same batch and key replaced."""
    key = ["batch_id", *EVENT_KEY]
    rows = plan.classified.join(plan.status.filter("applied").select("batch_id"), "batch_id", "left_semi")
    last = rows.groupBy(*key).agg(F.max(F.struct(*LOAD_ORDER)).alias("_last"))
    return rows.join(last, key).filter(F.struct(*LOAD_ORDER) < F.col("_last")).select(*ROW_KEY, *EVENT_KEY)


def event_history(target: DataFrame, plan: ImportPlan) -> DataFrame:
    """Every state each event has had: as exported, then after each import that changed it.

    An event has at most one state per import batch, so the windows over an
    event's states stay small however many events there are.
    """
    batches = plan.status.filter("applied").select("batch_id", "ord", F.col("first_loaded_at").alias("valid_from"))
    ids = plan.events.select("id", *EVENT_KEY)
    imported = plan.classified.join(batches, "batch_id").join(ids, list(EVENT_KEY))
    columns = ["id", "ord", "batch_id", "valid_from", *EVENT_KEY, *EVENT_PAYLOAD]
    exported = target.withColumns({"ord": F.lit(0), "batch_id": F.lit(None).cast("bigint"),
                                   "valid_from": F.lit(None).cast("timestamp")})
    states = exported.select(*columns).unionByName(imported.select(*columns))
    order = Window.partitionBy("id").orderBy("ord")
    state = F.struct(*EVENT_PAYLOAD)
    first = F.row_number().over(order) == 1
    changes = states.withColumn("_new", first | ~state.eqNullSafe(F.lag(state).over(order))).filter("_new")
    return changes.select(
        "id", F.row_number().over(order).alias("version"), "batch_id", "valid_from",
        F.lead("valid_from").over(order).alias("valid_to"), *EVENT_KEY, *EVENT_PAYLOAD)
