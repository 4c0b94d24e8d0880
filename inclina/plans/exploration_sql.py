"""DuckDB SQL for the exploratory data analysis jobs."""

from collections.abc import Iterable

from inclina.plans.datasets_sql import (
    BASELINE,
    SELECTED_FEATURES,
    FILLED_FEATURES,
    PRODUCTS,
    SCORING_FEATURES,
    TRAINING_FEATURES,
    correlation,
    expand_template,
    unpivot_sql,
)
from inclina.plans.features_sql import BUCKETED_COLUMNS, BUCKETED_TRAINING_ROWS
from inclina.schema import EVENT_COUNTS, LOG_FEATURES, NUMERIC_FEATURES, PROFILE_COLUMNS


def _audit_sql(table: str, column_count: int, missing_condition: str) -> str:
    side = table.partition("_")[0]
    tables = ("train_flg", "train_agg", "train_log", "test_agg", "test_log")
    other_side_tables = [name for name in tables if not name.startswith(side)]
    user_count = "count(DISTINCT usrid)"
    unlabelled_count = (
        f"{user_count} FILTER (usrid NOT IN (SELECT usrid FROM train_flg))"
    )
    return f"""
    SELECT '{table}' AS table_name, count(*) AS row_count, {column_count} AS column_count,
           {user_count} AS users,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows,
           count(*) FILTER ({missing_condition}) AS incomplete_rows,
           {user_count} FILTER (usrid NOT IN (SELECT usrid FROM {side}_agg)) AS without_profile,
           {user_count} FILTER (usrid NOT IN (SELECT usrid FROM {side}_log)) AS without_events,
           {unlabelled_count if side == "train" else "NULL"} AS without_label,
           {user_count} FILTER (usrid IN ({expand_template("SELECT usrid FROM #", other_side_tables, " UNION ")}))
               AS on_both_sides
    FROM {table}"""


_PROFILE_HAS_MISSING = expand_template("# IS NULL OR isnan(#)", PROFILE_COLUMNS, " OR ")
_EVENT_HAS_MISSING = "evt_lbl IS NULL OR occ_tim IS NULL OR tch_typ IS NULL"

INPUT_AUDIT = " UNION ALL ".join(
    [
        _audit_sql("train_flg", 2, "flag IS NULL"),
        _audit_sql("train_agg", 31, _PROFILE_HAS_MISSING),
        _audit_sql("train_log", 4, _EVENT_HAS_MISSING),
        _audit_sql("test_agg", 31, _PROFILE_HAS_MISSING),
        _audit_sql("test_log", 4, _EVENT_HAS_MISSING),
    ]
)

CLASS_PREVIEW = f"""
    SELECT flag, (row_number() OVER (PARTITION BY flag ORDER BY usrid))::INT AS row_no,
           usrid, {SELECTED_FEATURES}
    FROM ({BASELINE}) QUALIFY row_no <= 10"""

PRODUCT_VALUES = unpivot_sql(
    BASELINE, "flag", {**{n: n for n in SELECTED_FEATURES.split(", ")}, **PRODUCTS}
)

CLASS_PROFILES = f"""
    SELECT flag, feature, count(*) AS users, avg(x) AS mean_value, stddev_samp(x) AS std_value,
           min(x) AS min_value, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50,
           quantile_cont(x, 0.75) AS q75, max(x) AS max_value
    FROM ({PRODUCT_VALUES}) GROUP BY ALL"""

ROUNDED_COLUMNS = {
    name: (
        f"round({name}::DECIMAL(38, 12), 6)"
        if name.endswith(("_mean", "_std"))
        else name
    )
    for name in PROFILE_COLUMNS + LOG_FEATURES
}

CATEGORICAL_COLUMNS = f"""
    SELECT *, distinct_values < 10 AS under_ten, distinct_values <= 10 AS at_most_ten
    FROM (SELECT unnest([{expand_template("'#'", ROUNDED_COLUMNS)}]) AS feature,
                 unnest([{expand_template("count(DISTINCT #)", ROUNDED_COLUMNS.values())}]) AS distinct_values
          FROM (SELECT {FILLED_FEATURES} FROM ({TRAINING_FEATURES})))"""

_TRAIN_TEST_FEATURES = f"""
    SELECT 'train' AS side, * FROM ({TRAINING_FEATURES})
    UNION ALL BY NAME SELECT 'test' AS side, * FROM ({SCORING_FEATURES})"""

TRAIN_TEST_DRIFT = f"""
    WITH cells AS (
        SELECT side, feature, (x IS NULL)::INT AS missing, coalesce(x, 0) AS value,
               if(regexp_matches(feature, '_(mean|std)$'),
                  round(value::DECIMAL(38, 12), 6)::DOUBLE, value) AS rounded
        FROM ({unpivot_sql(_TRAIN_TEST_FEATURES, "side", NUMERIC_FEATURES)})
    ), shares AS (
        SELECT *, {expand_template("count(*) FILTER (side = '#') OVER up_to"
                        " / nullif(count(*) FILTER (side = '#') OVER whole, 0) AS #",
                        ("train", "test"))}
        FROM cells WINDOW whole AS (PARTITION BY feature), up_to AS (whole ORDER BY rounded)
    )
    SELECT feature, {expand_template("avg(missing) FILTER (side = '#') AS #_missing", ("train", "test"))},
           {expand_template("avg(value) FILTER (side = '#') AS #_mean", ("train", "test"))},
           max(abs(train - test)) AS distance
    FROM shares GROUP BY feature"""


def _correlations_sql(source_sql: str, columns: Iterable[str]) -> str:
    names, values = expand_template("'#'", columns), expand_template(
        '"#"::DOUBLE', columns
    )
    return f"""
    SELECT col_a, col_b, count(a + b) AS users,
           {correlation("a + 0 * b", "b + 0 * a")} AS correlation
    FROM (SELECT col_a, a, unnest([{names}]) AS col_b, unnest(row_values) AS b
          FROM (SELECT row_values, unnest([{names}]) AS col_a, unnest(row_values) AS a
                FROM (SELECT [{values}] AS row_values FROM ({source_sql}))))
    GROUP BY ALL"""


BASELINE_CORRELATION_MATRIX = f"""
    SELECT * EXCLUDE (users)
    FROM ({_correlations_sql(BASELINE, ("flag", *PROFILE_COLUMNS, *EVENT_COUNTS))})"""

BASELINE_LABEL_CORRELATION = f"""
    SELECT feature, {correlation("x", "flag")} AS corr_flag
    FROM ({unpivot_sql(BASELINE, "flag", PROFILE_COLUMNS + EVENT_COUNTS)}) GROUP BY feature"""

FEATURE_CORRELATION_MATRIX = _correlations_sql(
    TRAINING_FEATURES, ("flag", *NUMERIC_FEATURES)
)

BUCKETED_FEATURE_CORRELATION = f"""
    SELECT * EXCLUDE (users)
    FROM ({_correlations_sql(BUCKETED_TRAINING_ROWS, ("flag", *BUCKETED_COLUMNS))})"""
