"""Column names and schemas for the input tables and derived features."""

import re
from collections.abc import Iterable

USER_ID_COL = "usrid"
FLAG = "flag"
EVENT_LABEL_COL = "evt_lbl"
EVENT_TIME_COL = "occ_tim"
CHANNEL_COL = "tch_typ"
SIDE_COL = "side"
FEATURES_COL = "features"
TARGET_COL = "target"

UNLABELLED = -1

# Default profile columns. Scoring jobs use whichever profile columns the input contains.
PROFILE_COLUMNS = tuple(f"v{number}" for number in range(1, 31))
EVENT_COLUMNS = (USER_ID_COL, EVENT_LABEL_COL, EVENT_TIME_COL, CHANNEL_COL)

# Maps feature name to channel code for the app, website and mobile web (H5) channels.
CHANNELS = {"app": 0, "web": 1, "h5": 2}

# Levels of the event label hierarchy: module, page and action.
LEVELS = (1, 2, 3)


def profile_columns(names: Iterable[str]) -> tuple[str, ...]:
    """Return the names matching ``v<number>``, lowercased and in their original order."""
    return tuple(name.lower() for name in names if re.fullmatch("[vV][0-9]+", name))


def profile_schema(columns: Iterable[str]) -> str:
    """Build the DDL schema for a profile table with the given columns."""
    return ", ".join([f"{USER_ID_COL} bigint", *(f"{name} double" for name in columns)])


def summary_names(prefix: str) -> tuple[str, ...]:
    """Return the mean, std, min and max column names for ``prefix``."""
    return tuple(f"{prefix}_{statistic}" for statistic in ("mean", "std", "min", "max"))


EVENT_COUNTS = ("evt_lbl_len", "evt_lbl_set_len")
TEXT_FEATURES = tuple(f"evt_lbl_{level}_max_accur" for level in LEVELS)
GAP_FEATURES = summary_names("next_time")
LOG_FEATURES = (
    "evt_lbl_len",
    *(name for level in LEVELS for name in summary_names(f"evt_lbl_{level}")),
    *TEXT_FEATURES,
    "evt_lbl_set_len",
    "max_accur",
    *GAP_FEATURES,
    *CHANNELS,
    *summary_names("day"),
    *summary_names("hour"),
    *summary_names("minute"),
)
NUMERIC_FEATURES = PROFILE_COLUMNS + tuple(
    n for n in LOG_FEATURES if n not in TEXT_FEATURES
)

PROFILE_SCHEMA = profile_schema(PROFILE_COLUMNS)
FLAG_SCHEMA = f"{USER_ID_COL} bigint, {FLAG} int"
EVENT_SCHEMA = f"{USER_ID_COL} bigint, {EVENT_LABEL_COL} string, {EVENT_TIME_COL} timestamp_ntz, {CHANNEL_COL} int"
LINE_SCHEMA = "file_name string, line_no bigint, raw_line string"

INPUT_SCHEMAS = {
    "train_agg": PROFILE_SCHEMA,
    "test_agg": PROFILE_SCHEMA,
    "train_flg": FLAG_SCHEMA,
    "train_log": EVENT_SCHEMA,
    "test_log": EVENT_SCHEMA,
    "log_delta": f"{EVENT_SCHEMA}, batch_day date",
    "past_scores": f"{USER_ID_COL} bigint, run_name string, score double",
    "log_lines": LINE_SCHEMA,
    "agg_lines": LINE_SCHEMA,
    "flg_lines": LINE_SCHEMA,
    "corr_lines": LINE_SCHEMA,
    "tagged_text": "text_id bigint, tagged string",
}
