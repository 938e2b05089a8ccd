"""Classification rules for readings and messages. The first matching rule takes precedence."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from emberline.functions.values import (
    ColumnOrName,
    to_column,
    finite_or_null,
    first_match,
)

# Inclusive temperature range that a working sensor can report, in degrees Celsius.
PLAUSIBLE_RANGE = (-50.0, 100.0)

# Inclusive temperature range that raises no alert.
SAFE_RANGE = (18.0, 30.0)

# Validation failure reasons, in the order they are checked.
VIOLATIONS = ("missing_id", "missing_temperature", "out_of_range")

# Sensors assigned to each area of the site leaderboard; all others default to south.
SITE_AREAS = {"east": ("sensor_1", "sensor_2"), "west": ("sensor_3", "sensor_4")}

# Keyword-to-topic routing; unmatched messages go to the info topic.
TOPIC_KEYWORDS = {"error": "error-topic", "warning": "warning-topic"}


def is_plausible(temperature: ColumnOrName) -> Column:
    return to_column(temperature).between(*PLAUSIBLE_RANGE)


def get_first_violation(sensor_id: ColumnOrName, temperature: ColumnOrName) -> Column:
    """Return the first of `VIOLATIONS` that applies to a reading, or null if it is valid."""
    sensor_id = to_column(sensor_id)
    checks = (
        sensor_id.isNull() | (sensor_id == ""),
        finite_or_null(temperature).isNull(),
        ~is_plausible(temperature),
    )
    return first_match(zip(checks, VIOLATIONS, strict=True))


def level(
    temperature: ColumnOrName, low_threshold: float = 20, high_threshold: float = 30
) -> Column:
    """Classify as 'low', 'normal' or 'high'. Missing values map to 'high' so they get noticed."""
    value = to_column(temperature)
    return first_match(
        [(value < low_threshold, "low"), (value < high_threshold, "normal")], "high"
    )


def categorise_temperature(
    temperature: ColumnOrName, abnormal_below: float = 0
) -> Column:
    """Like `level`, but classify temperatures under `abnormal_below` as 'abnormal'."""
    return first_match(
        [(to_column(temperature) < abnormal_below, "abnormal")], level(temperature)
    )


def alert_level(
    temperature: ColumnOrName,
    safe_range: tuple[float, float] = SAFE_RANGE,
    tolerable_range: tuple[float, float] = (15, 35),
) -> Column:
    """Return critical outside `tolerable_range`, warning outside `safe_range`, otherwise null."""
    value = to_column(temperature)
    return first_match(
        [
            (value > tolerable_range[1], "critical_high"),
            (value < tolerable_range[0], "critical_low"),
            (value > safe_range[1], "warning_high"),
            (value < safe_range[0], "warning_low"),
        ]
    )


def range_route(
    temperature: ColumnOrName, normal_range: tuple[float, float] = (20, 25)
) -> Column:
    """Return 'low', 'normal' (bounds inclusive) or 'high', or null for a null temperature."""
    value = to_column(temperature)
    return first_match(
        [
            (value < normal_range[0], "low"),
            (value > normal_range[1], "high"),
            (value.isNotNull(), "normal"),
        ]
    )


def severity(
    temperature: ColumnOrName,
    ideal_range: tuple[float, float] = (21, 25),
    acceptable_range: tuple[float, float] = (20, 27),
    critical_below: float = 18,
) -> Column:
    """Return a struct of `severity` and `reason`; both are null for a null temperature."""
    value = to_column(temperature)
    severity_level = first_match(
        [
            (value < critical_below, "critical"),
            (~value.between(*acceptable_range), "error"),
            (~value.between(*ideal_range), "warning"),
            (value.isNotNull(), "info"),
        ]
    )
    reason = first_match(
        [(value < ideal_range[0], "too_cold"), (value > ideal_range[1], "too_warm")]
    )
    return F.struct(severity_level.alias("severity"), reason.alias("reason"))


def id_route(
    sensor_id: ColumnOrName,
    dedicated_ids: Sequence[str] = ("sensor_1", "sensor_2"),
    known_prefix: str = "sensor_",
) -> Column:
    """Return the id if it is in `dedicated_ids`, 'other' if it has `known_prefix`, or 'unknown'."""
    sensor_id = to_column(sensor_id)
    return first_match(
        [
            (sensor_id.isin(*dedicated_ids), sensor_id),
            (sensor_id.startswith(known_prefix), "other"),
        ],
        "unknown",
    )


def get_site_area(
    sensor_id: ColumnOrName,
    areas: Mapping[str, Sequence[str]] = SITE_AREAS,
    default: str = "south",
) -> Column:
    return first_match(
        [
            (to_column(sensor_id).isin(*sensors), area)
            for area, sensors in areas.items()
        ],
        default,
    )


def get_calibration_factor(
    temperature: ColumnOrName,
    accurate_range: tuple[float, float] = (20, 25),
    cold_factor: float = 1.02,
    warm_factor: float = 0.98,
) -> Column:
    """Return the correction factor for a reading, which is 1.0 within `accurate_range`."""
    value = to_column(temperature)
    return first_match(
        [
            (value < accurate_range[0], cold_factor),
            (value > accurate_range[1], warm_factor),
            (value.isNotNull(), 1.0),
        ]
    )


def get_topic_by_content(
    payload: ColumnOrName,
    keywords: Mapping[str, str] = TOPIC_KEYWORDS,
    default: str = "info-topic",
) -> Column:
    """Return the topic for the first of `keywords` that the payload contains (case-sensitive)."""
    return first_match(
        [
            (to_column(payload).contains(keyword), topic)
            for keyword, topic in keywords.items()
        ],
        default,
    )
