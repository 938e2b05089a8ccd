"""Per-sensor running statistics, with one output row per reading."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions.times import HOUR, MINUTE, get_elapsed_ms, floor_to_seconds
from emberline.functions.values import ColumnOrName, to_column, named, column_or_default
from emberline.operators.readings import (
    EVENT_ORDER,
    READING_COLUMNS,
    nullify_non_finite,
    has_key_and_timestamp,
    sensor_timeline,
)
from emberline.plans.timeline import Timeline, before, max_fold, total, trailing

# The output columns that `running_state` needs to resume from a previous result.
RESUMABLE_STATE = (
    "previous_1",
    "running_max",
    "running_sum",
    "n_low",
    "n_mid",
    "n_high",
    "spell_start_ms",
    "spell_n",
    "spell_sum",
)


@dataclass(frozen=True)
class StateThresholds:
    """Thresholds for the running state. Each band's lower bound is inclusive."""

    band_edges: tuple[float, float] = (20, 25)
    notable_change: float = 1.0
    change_expiry_ms: int = HOUR
    spell_expiry_ms: int = 10 * MINUTE

    def band_shares(self) -> dict[str, Column]:
        """Return a 0/1 indicator for each temperature band, keyed by its count column."""
        is_low = F.col("temperature") < self.band_edges[0]
        is_high = F.col("temperature") >= self.band_edges[1]
        bands = {"n_low": is_low, "n_mid": ~is_low & ~is_high, "n_high": is_high}
        return {name: is_in_band.cast("int") for name, is_in_band in bands.items()}

    def change_alert(self) -> Column:
        change = F.col("temperature") - F.col("previous_1")
        is_recent = get_elapsed_ms("_previous_ms", "ts_ms") < self.change_expiry_ms
        return F.when(is_recent & (F.abs(change) > self.notable_change), change)

    def spell_start(self) -> Column:
        """Return the reading's timestamp if it starts a new session, otherwise null."""
        is_same_session = get_elapsed_ms("_previous_ms", "ts_ms") < self.spell_expiry_ms
        return F.when(is_same_session, None).otherwise(F.col("ts_ms"))


DEFAULT_THRESHOLDS = StateThresholds()


def running_stats(readings: DataFrame, order: Sequence[str] = EVENT_ORDER) -> DataFrame:
    """Add `running_n`, `running_mean`, `running_max` and `max_ts_ms`.

    `max_ts_ms` is when the maximum was first reached. A row with a `weight` counts as that many
    readings.
    """
    weight = column_or_default(readings, "weight", F.lit(1))
    tiebreakers = [F.bitwise_not(name).alias(f"not_{name}") for name in order]
    timeline = sensor_timeline(readings, order).running(
        running_n=total(weight),
        _sum=total(weight * F.col("temperature")),
        _hottest=max_fold(F.struct("temperature", *tiebreakers, "ts_ms")),
    )
    return timeline.rows.select(
        *readings.columns,
        "running_n",
        *named(
            running_mean=F.col("_sum") / F.col("running_n"),
            running_max="_hottest.temperature",
            max_ts_ms="_hottest.ts_ms",
        ),
    )


def with_recent_temperatures(readings: DataFrame, n: int = 3) -> DataFrame:
    """Add `recent`: the sensor's last `n` temperatures, oldest first, including the current row."""
    timeline = sensor_timeline(readings)
    return timeline.neighbours(recent=trailing(F.collect_list("temperature"), n)).rows


def trend(readings: DataFrame) -> DataFrame:
    """Add `prev_temp`, `temp_change` and `change_rate` (a percentage, 0 if `prev_temp` is null).

    Readings with a missing temperature are not skipped, so the next row gets a null `prev_temp`.
    """
    timeline = Timeline.of(
        nullify_non_finite(readings),
        ["sensor_id"],
        EVENT_ORDER,
        has_key_and_timestamp(),
    )
    change = F.col("temperature") - F.col("prev_temp")
    pct_change = F.when(F.isnull("prev_temp"), 0.0).otherwise(
        F.try_divide(change, "prev_temp") * 100
    )
    lagged = timeline.neighbours(prev_temp=before("temperature")).rows
    return lagged.withColumns({"temp_change": change, "change_rate": pct_change})


def change_alerts(
    readings: DataFrame, thresholds: StateThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return readings that differ from the previous one by more than `notable_change`.

    `change_alert` holds the difference. The readings must be less than `change_expiry_ms` apart.
    """
    timeline = sensor_timeline(readings).neighbours(
        previous_1=before("temperature"), _previous_ms=before("ts_ms")
    )
    alerts = timeline.rows.select(
        *readings.columns, thresholds.change_alert().alias("change_alert")
    )
    return alerts.dropna(subset="change_alert")


def running_histogram(
    readings: DataFrame, thresholds: StateThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add `n_low`, `n_mid` and `n_high`: the sensor's running count for each temperature band."""
    counts = {
        name: total(indicator) for name, indicator in thresholds.band_shares().items()
    }
    return sensor_timeline(readings).running(**counts).rows


def expiring_stats(
    readings: DataFrame, thresholds: StateThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add `spell_n`, `spell_mean` and `spell_seconds`, which reset after each inactivity gap."""
    timeline = (
        sensor_timeline(readings)
        .neighbours(_previous_ms=before("ts_ms"))
        .with_hot_rows_stored()
        .running(spell_start_ms=max_fold(thresholds.spell_start()))
        .within("spell_start_ms")
        .running(spell_n=total(F.lit(1)), spell_sum=total("temperature"))
    )
    return timeline.rows.select(*readings.columns, "spell_n", *_spell_stats())


def running_state(
    readings: DataFrame, thresholds: StateThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute change alerts, band counts and session statistics for every reading in one pass.

    Also adds `running_max`, `running_mean`, and the temperatures at lags 1 and 2 as `previous_1`
    and `previous_2`. To resume from a previous result, apply `to_state_snapshot` to each sensor's
    last row and include the snapshots in `readings`.
    """

    def get_saved_or_default(name: str, default: ColumnOrName) -> Column:
        """Return the saved state for a snapshot row, or `default` for a regular reading."""
        return column_or_default(readings, f"saved_{name}", to_column(default))

    timeline = (
        sensor_timeline(readings)
        .neighbours(
            previous_1=before("temperature"),
            previous_2=before("temperature", 2),
            _saved_2=before(
                get_saved_or_default("previous_1", F.lit(None).cast("double"))
            ),
            _previous_ms=before("ts_ms"),
        )
        .with_hot_rows_stored()
        .running(
            running_max=max_fold(get_saved_or_default("running_max", "temperature")),
            running_sum=total(get_saved_or_default("running_sum", "temperature")),
            spell_start_ms=max_fold(
                get_saved_or_default("spell_start_ms", thresholds.spell_start())
            ),
            **{
                name: total(get_saved_or_default(name, indicator))
                for name, indicator in thresholds.band_shares().items()
            },
        )
        .within("spell_start_ms")
        .running(
            spell_n=total(get_saved_or_default("spell_n", F.lit(1))),
            spell_sum=total(get_saved_or_default("spell_sum", "temperature")),
        )
        .with_columns(previous_1=get_saved_or_default("previous_1", "previous_1"))
    )
    return timeline.rows.select(
        *READING_COLUMNS,
        *RESUMABLE_STATE,
        *named(
            previous_2=F.coalesce("previous_2", "_saved_2"),
            running_mean=F.col("running_sum")
            / (F.col("n_low") + F.col("n_mid") + F.col("n_high")),
            change_alert=thresholds.change_alert(),
        ),
        *_spell_stats(),
    )


def to_state_snapshot(state: DataFrame) -> DataFrame:
    """Convert `running_state` rows into snapshot readings that carry the accumulated state."""
    saved_cols = [F.col(name).alias(f"saved_{name}") for name in RESUMABLE_STATE]
    return state.select(*READING_COLUMNS, *saved_cols)


def band_histogram() -> Column:
    """Return the band counts from `running_state` as a map, omitting zero counts."""
    counts = F.create_map(
        *[
            item
            for band in ("low", "mid", "high")
            for item in (F.lit(band), f"n_{band}")
        ]
    )
    return F.map_filter(counts, lambda _, count: count > 0)


def _spell_stats() -> list[Column]:
    return named(
        spell_mean=F.col("spell_sum") / F.col("spell_n"),
        spell_seconds=floor_to_seconds(get_elapsed_ms("spell_start_ms", "ts_ms")),
    )
