"""Column expressions: null markers, name joining, time parsing."""

from pitwall.functions.columns import (
    NULL_MARKER,
    clean_markers,
    drop_midnight,
    duration_ms,
    full_name,
    lap_time_ms,
    load_clock,
    marker_to_null,
    race_timestamp,
)
