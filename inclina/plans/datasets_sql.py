"""DuckDB reference SQL for the shared datasets, written for readability rather than speed."""

from collections.abc import Iterable
from itertools import combinations

from inclina.schema import (
    LOG_FEATURES,
    NUMERIC_FEATURES,
    PROFILE_COLUMNS,
    TEXT_FEATURES,
)


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``#`` in the template and join the results with ``separator``."""
    return separator.join(template.replace("#", name) for name in names)


def correlation(x: str, y: str) -> str:
    """Build a Pearson correlation expression that is null if either column is constant."""
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )


def _stats_join_sql(prefix: str, subquery: str) -> str:
    return f"""LEFT JOIN (
        SELECT usrid, avg(x) AS {prefix}_mean, stddev_samp(x) AS {prefix}_std,
               min(x) AS {prefix}_min, max(x) AS {prefix}_max
        FROM ({subquery}) GROUP BY usrid) USING (usrid)"""


def _value_counts_sql(log_sql: str, value_expr: str) -> str:
    return f"""SELECT usrid, {value_expr} AS code, count(*) AS x
               FROM ({log_sql}) WHERE code IS NOT NULL GROUP BY ALL"""


def log_features(log_sql: str) -> str:
    """Build a query for the 37 per-user features of the events returned by ``log_sql``."""
    level_queries = {
        k: _value_counts_sql(log_sql, f"string_split(evt_lbl, '-')[{k}]")
        for k in (1, 2, 3)
    }
    level_joins = " ".join(
        f"""{_stats_join_sql(f"evt_lbl_{k}", subquery)}
        LEFT JOIN (SELECT usrid, first(code ORDER BY x DESC, code) AS evt_lbl_{k}_max_accur
                   FROM ({subquery}) GROUP BY usrid) USING (usrid)"""
        for k, subquery in level_queries.items()
    )
    time_gaps_sql = f"""
        SELECT usrid, epoch(lead(occ_tim) OVER (PARTITION BY usrid ORDER BY occ_tim))
                      - epoch(occ_tim) AS x
        FROM ({log_sql}) WHERE occ_tim IS NOT NULL"""
    return f"""
    SELECT usrid, {expand_template("#", LOG_FEATURES)} FROM (
        SELECT *, coalesce(commonest, 0) AS max_accur
        FROM (SELECT usrid, count(*) AS evt_lbl_len, count(DISTINCT evt_lbl) AS evt_lbl_set_len,
                     count(*) FILTER (tch_typ = 0) AS app, count(*) FILTER (tch_typ = 1) AS web,
                     count(*) FILTER (tch_typ = 2) AS h5
              FROM ({log_sql}) GROUP BY usrid)
        LEFT JOIN (SELECT usrid, max(x) AS commonest
                   FROM ({_value_counts_sql(log_sql, "evt_lbl")}) GROUP BY usrid) USING (usrid)
        {level_joins}
        {_stats_join_sql("next_time", time_gaps_sql)}
        {_stats_join_sql("day", _value_counts_sql(log_sql, "day(occ_tim)"))}
        {_stats_join_sql("hour", _value_counts_sql(log_sql, "strftime(occ_tim, '%d %H')"))}
        {_stats_join_sql("minute", _value_counts_sql(log_sql, "minute(occ_tim)"))})"""


def compact_feature_table(users_sql: str, keys: str, log_sql: str) -> str:
    """Build a feature table query with ``profile`` and ``channels`` as list columns."""
    features = expand_template("#", LOG_FEATURES).replace(
        "app, web, h5", "[app, web, h5] AS channels"
    )
    return f"""
    SELECT {keys}, [{expand_template("if(isnan(#), NULL, #)", PROFILE_COLUMNS)}] AS profile, {features}
    FROM {users_sql} LEFT JOIN ({log_features(log_sql)}) USING (usrid)"""


PROFILE = expand_template("#", PROFILE_COLUMNS)
NULLABLE_PROFILE = expand_template("if(isnan(#), NULL, #) AS #", PROFILE_COLUMNS)
FILLED_PROFILE = expand_template(
    "coalesce(if(isnan(#), NULL, #), 0) AS #", PROFILE_COLUMNS
)
FILLED_FEATURES = f"""{expand_template("coalesce(#, 0) AS #", NUMERIC_FEATURES)},
        {expand_template("coalesce(#, '0') AS #", TEXT_FEATURES)}"""

CROSSES = {
    f"{a}_{b}_{name}": f"{a} {op} {b}"
    for a, b in combinations(PROFILE_COLUMNS, 2)
    for name, op in (("plus", "+"), ("sub", "-"), ("mul", "*"))
}
PRODUCTS = {
    f"{a}_{b}": f"{a} * {b}"
    for a, b in combinations([*PROFILE_COLUMNS, "evt_lbl_len"], 2)
}
SELECTED_FEATURES = "v7, v9, v10, v12, evt_lbl_len, evt_lbl_set_len"

LABELLED_PROFILES = f"""
    SELECT usrid, flag, {FILLED_PROFILE} FROM train_flg LEFT JOIN train_agg USING (usrid)"""

ALL_PROFILES = f"""
    SELECT 'train' AS side, usrid, {FILLED_PROFILE} FROM train_agg
    UNION ALL SELECT 'test', usrid, {FILLED_PROFILE} FROM test_agg"""

BASELINE = f"""
    SELECT p.*, coalesce(events, 0) AS evt_lbl_len, coalesce(labels, 0) AS evt_lbl_set_len
    FROM ({LABELLED_PROFILES}) p
    LEFT JOIN (SELECT usrid, count(*) AS events, count(DISTINCT evt_lbl) AS labels
               FROM train_log GROUP BY usrid) USING (usrid)"""

TRAINING_FEATURES = f"""
    SELECT usrid, flag, {NULLABLE_PROFILE}, {expand_template("#", LOG_FEATURES)}
    FROM train_flg LEFT JOIN train_agg USING (usrid)
    LEFT JOIN ({log_features("FROM train_log")}) USING (usrid)"""

SCORING_FEATURES = f"""
    SELECT usrid, {NULLABLE_PROFILE}, {expand_template("#", LOG_FEATURES)}
    FROM test_agg LEFT JOIN ({log_features("FROM test_log")}) USING (usrid)"""

ALL_FILLED_FEATURES = f"""
    SELECT 'train' AS side, usrid, flag, {FILLED_FEATURES} FROM ({TRAINING_FEATURES})
    UNION ALL SELECT 'test', usrid, NULL, {FILLED_FEATURES} FROM ({SCORING_FEATURES})"""


def unpivot_sql(
    subquery: str, keys: str, features: dict[str, str] | Iterable[str]
) -> str:
    """Build a query that unpivots columns or named expressions to ``(keys, place, feature, x)``."""
    expressions = (
        features if isinstance(features, dict) else {name: name for name in features}
    )
    return f"""
    SELECT {keys}, unnest(range({len(expressions)})) AS place,
           unnest([{expand_template("'#'", expressions)}]) AS feature,
           unnest([{expand_template("(#)::DOUBLE", expressions.values())}]) AS x
    FROM ({subquery})"""
