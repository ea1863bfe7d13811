"""Business constants and default parameters.

The jobs take every clock and business list as an argument; these are only the
defaults that callers get when they pass nothing.
"""

import datetime as _dt

# Demand tiers, lowest first. Any other value ranks as LOW.
TIERS = ("LOW", "NORMAL", "HIGH")

# Keywords in a priority text that force a HIGH tier.
HIGH_KEYWORDS = ("high", "peak", "wedding")

# Adjust-type synonyms and the canonical code each maps to.
PCT_SYNONYMS = ("PCT", "PERCENT", "PERCENTAGE", "%")
ABS_SYNONYMS = ("ABS", "FLAT", "FIXED", "AMOUNT")
ADJUST_TYPES = ("ABS", "PCT")

# Spellings accepted for boolean flags in the import files, ignoring case.
TRUE_WORDS = ("true", "t", "yes", "y", "on", "1")
FALSE_WORDS = ("false", "f", "no", "n", "off", "0")

# Timings an event may carry, compared after upper-casing.
ALLOWED_TIMINGS = ("BREAKFAST", "DAY", "EVENING")

# Priority bounds of the audits and the optional staging clamp.
PRIORITY_LO = 0
PRIORITY_HI = 10

# Largest 32-bit integer; longer digit strings are an overflow.
INT_MAX = 2147483647

# Audit horizon: as_of to as_of + HORIZON_DAYS inclusive.
AS_OF = _dt.date(2026, 1, 1)
HORIZON_DAYS = 730

# Menu rules.
MEAL_PERIODS = ("DayDelegate", "Evening", "BreakfastMeeting")
PACKAGES = ("Silver", "Gold", "Platinum")
DIET_LABELS = ("Veg", "Non-Veg")
VEG_ONLY_CITIES = ("Kumbakonam", "Guruvayur")
EGG_CITY = "Bengaluru"
MENU_OPTIONS = ("A", "B", "C")
DISH_POOL = ("Lotus", "Evening", "Appetizers")

# Audits whose findings block a release of the calendar.
CRITICAL_SECTIONS = (
    "A1_events_bad_ranges",
    "A2_events_missing_hotel",
    "A6_events_overlaps",
    "B2_calendar_flagged_without_source",
    "B4_calendar_blackout_allows_discount",
    "B5_calendar_completeness",
)

# Hours a request may land after it was received and still count in intake.
INTAKE_LATENESS_HOURS = 72

# Requests received from this day on are held out to score the outcome model.
OUTCOME_HOLDOUT_FROM = _dt.date(2026, 7, 1)
