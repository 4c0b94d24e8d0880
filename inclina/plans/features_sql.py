"""DuckDB SQL for the feature tables."""

from inclina.plans.datasets_sql import (
    ALL_FILLED_FEATURES,
    ALL_PROFILES,
    BASELINE,
    SELECTED_FEATURES,
    CROSSES,
    FILLED_PROFILE,
    PRODUCTS,
    compact_feature_table,
    expand_template,
    log_features,
)
from inclina.schema import (
    CHANNELS,
    GAP_FEATURES,
    LOG_FEATURES,
    PROFILE_COLUMNS,
    TEXT_FEATURES,
)

TRAIN_FEATURE_TABLE = compact_feature_table(
    "train_flg LEFT JOIN train_agg USING (usrid)", "usrid, flag", "FROM train_log"
)

TEST_FEATURE_TABLE = compact_feature_table("test_agg", "usrid", "FROM test_log")

_BASE_INPUTS = [
    (
        f"CASE WHEN regexp_full_match({name}, '[0-9]{{1,9}}') THEN {name}::DOUBLE ELSE 0 END"
        if name in TEXT_FEATURES
        else name
    )
    for name in PROFILE_COLUMNS + LOG_FEATURES
    if name not in ("v3", "v14", "v21", "app")
]

DESIGN_MATRIX = f"""
    SELECT side, usrid, flag, [{expand_template("#", [*_BASE_INPUTS, *CROSSES.values()])}] AS features
    FROM ({ALL_FILLED_FEATURES})"""

BASELINE_FEATURE_TABLE = BASELINE

BASELINE_PRODUCTS = f"""
    SELECT usrid, flag, {SELECTED_FEATURES}, [{expand_template("#", PRODUCTS.values())}] AS products FROM ({BASELINE})"""

INTERACTION_TABLE = f"""
    SELECT * EXCLUDE (v3, v14, v21, v25, v27), v9 * v10 AS v9_v10 FROM ({BASELINE})"""

PROFILE_CROSSES = f"""
    SELECT side, usrid,
           [{expand_template("#", list(CROSSES.values())[0::3])}] AS sums,
           [{expand_template("#", list(CROSSES.values())[1::3])}] AS differences,
           [{expand_template("#", list(CROSSES.values())[2::3])}] AS products
    FROM ({ALL_PROFILES})"""

STACKED_POPULATION = f"""
    SELECT usrid, {FILLED_PROFILE}, coalesce(flag, 0) AS flag
    FROM train_agg LEFT JOIN train_flg USING (usrid)
    UNION ALL SELECT usrid, {FILLED_PROFILE}, -1 FROM test_agg"""

BUCKETED_COLUMNS = (
    *("evt_lbl_len", "evt_lbl_set_len", "max_accur", *GAP_FEATURES, *CHANNELS),
    *("day", "day_count", "hour", "hour_count", "minute", "minute_count"),
)


def _bucketed_features_sql(side: str, label_expr: str, users_table: str) -> str:
    join_template = f"""LEFT JOIN (SELECT usrid, #(occ_tim)::INT AS "#", count(*) AS #_count
                  FROM {side}_log WHERE occ_tim IS NOT NULL GROUP BY ALL) USING (usrid)"""
    return f"""
    SELECT '{side}' AS side, usrid, {label_expr} AS flag,
           {expand_template('coalesce("#", 0) AS "#"', BUCKETED_COLUMNS)}
    FROM {users_table} LEFT JOIN ({log_features(f"FROM {side}_log")}) USING (usrid)
    {expand_template(join_template, ("day", "hour", "minute"), " ")}"""


BUCKETED_TRAINING_ROWS = _bucketed_features_sql("train", "flag", "train_flg")

BUCKETED_FEATURE_TABLE = f"""
    {BUCKETED_TRAINING_ROWS} UNION ALL {_bucketed_features_sql("test", "NULL", "test_agg")}"""
