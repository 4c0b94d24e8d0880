"""DuckDB SQL for the final tables of the incremental and streaming jobs."""

from inclina.plans.datasets_sql import log_features
from inclina.plans.features_sql import TEST_FEATURE_TABLE
from inclina.plans.ingestion_sql import INGEST_EVENT_LOG

LOG_FEATURES_REFRESH = f"""
    SELECT *
    FROM ({log_features("FROM train_log UNION ALL SELECT * EXCLUDE (batch_day) FROM log_delta")})
    LEFT JOIN (SELECT usrid, max(batch_day) AS last_batch_day FROM log_delta GROUP BY usrid)
        USING (usrid)"""

STREAM_LOG_INGEST = (
    f"SELECT * EXCLUDE (status) FROM ({INGEST_EVENT_LOG}) WHERE status = 'ok'"
)

STREAM_USER_ACTIVITY = f"""
    SELECT usrid, evt_lbl_len, evt_lbl_set_len, max_accur, app, web, h5
    FROM ({log_features("FROM train_log")})"""

STREAM_HOURLY_ACTIVITY = """
    SELECT usrid, date_trunc('hour', occ_tim) AS hour_start, count(*) AS events
    FROM train_log WHERE occ_tim IS NOT NULL GROUP BY ALL"""

STREAM_GAP_STATS = f"""
    SELECT usrid, evt_lbl_len - 1 AS gaps,
           next_time_mean, next_time_std, next_time_min, next_time_max
    FROM ({log_features("FROM train_log WHERE occ_tim IS NOT NULL")})"""

STREAM_FEATURE_TABLE = TEST_FEATURE_TABLE
