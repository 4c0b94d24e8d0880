"""Per-user feature tables for model training and exploratory analysis."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    inline,
    lit,
    size,
    struct,
    transform,
)

from inclina.operators.columns import cast_codes_to_numeric, fill_missing, nan_as_null
from inclina.operators.crosses import (
    FeatureCross,
    Feature,
    get_feature_names,
    pairwise_crosses,
    pairwise_products,
)
from inclina.operators.events import event_counts
from inclina.operators.log_features import (
    CALENDAR_GRAINS,
    bucket_features,
    user_log_features,
)
from inclina.operators.population import join_features, join_profiles
from inclina.schema import (
    EVENT_COUNTS,
    FLAG,
    LOG_FEATURES,
    PROFILE_COLUMNS,
    TEXT_FEATURES,
    profile_columns,
)
from inclina.session import spread
from inclina.sources.expanded import ExplodedTable, explode_arrays

# Manual feature selection: the columns excluded from each table, and those used for exploration.
DROPPED_FROM_DESIGN = ("v3", "v14", "v21", "app")
DROPPED_FROM_BUCKETED = ("v3", "v9", "v14", "v21")
DROPPED_FROM_INTERACTION = ("v3", "v14", "v21", "v25", "v27")
SELECTED_FEATURES = ("v7", "v9", "v10", "v12", "evt_lbl_len", "evt_lbl_set_len")

PROFILE_CROSSES = tuple(pairwise_crosses(PROFILE_COLUMNS))
BASELINE_PRODUCTS = tuple(pairwise_products([*PROFILE_COLUMNS, "evt_lbl_len"]))

BASELINE_INPUTS = PROFILE_COLUMNS + EVENT_COUNTS


def get_profile_crosses(users: DataFrame) -> list[FeatureCross]:
    """Return all pairwise crosses of the profile columns in ``users``."""
    return pairwise_crosses(profile_columns(users.columns))


def get_model_inputs(
    users: DataFrame, drop: Collection[str] | None = None
) -> list[Feature]:
    """Return the main model's inputs: the profile columns of ``users``, log features and crosses.

    Features named in ``drop`` are excluded, and unknown names raise ``ValueError``. By default,
    any features in ``DROPPED_FROM_DESIGN`` are excluded. Dropped columns are still used in crosses.
    """
    features = [
        *profile_columns(users.columns),
        *LOG_FEATURES,
        *get_profile_crosses(users),
    ]
    if unknown := sorted(set(drop or ()) - set(get_feature_names(features))):
        raise ValueError(f"Cannot drop inputs that do not exist: {', '.join(unknown)}")
    drop = DROPPED_FROM_DESIGN if drop is None else drop
    return [
        feature
        for feature, name in zip(features, get_feature_names(features))
        if name not in drop
    ]


def build_feature_table(
    profiles: DataFrame, log: DataFrame, labels: DataFrame | None = None
) -> DataFrame:
    """Join profiles and all log features into one row per user.

    Covers every labelled user, or every profile if ``labels`` is omitted. Missing values stay null.
    """
    return join_features(_users(nan_as_null(profiles), labels), user_log_features(log))


def build_baseline_table(
    profiles: DataFrame, log: DataFrame, labels: DataFrame | None = None
) -> DataFrame:
    """Build a zero-filled variant of :func:`build_feature_table` with only the two event counts."""
    return fill_missing(join_features(_users(profiles, labels), event_counts(log)))


def prepare_model_features(features: DataFrame) -> DataFrame:
    """Fill missing features and cast codes to numbers in a :func:`build_feature_table` result."""
    filled = fill_missing(
        features, columns=profile_columns(features.columns) + LOG_FEATURES
    )
    return cast_codes_to_numeric(filled, TEXT_FEATURES)


def with_bucket_lists(users: DataFrame, log: DataFrame) -> DataFrame:
    """Add zero-filled bucket features. Users without timestamped events get one all-zero bucket."""

    def buckets_or_default(grain: str) -> Column:
        zero_bucket = struct(
            lit(0).alias(grain), lit(0).cast("bigint").alias(f"{grain}_count")
        )
        return coalesce(f"{grain}s", array(zero_bucket))

    joined = join_features(users, bucket_features(log))
    filled = fill_missing(
        joined, columns=[name for name in joined.columns if name != FLAG]
    )
    return filled.withColumns(
        {f"{grain}s": buckets_or_default(grain) for grain in CALENDAR_GRAINS}
    )


def explode_buckets(
    user_buckets: DataFrame, output_path: str | None = None
) -> DataFrame:
    """Explode the bucket arrays to one row per user and combination of active day, hour and minute.

    This yields at most 31 * 24 * 60 rows per user and runs after the last shuffle. If
    ``output_path`` is set, rows are written there as they are generated and the stored table is
    returned.
    """
    users = spread(user_buckets)
    array_cols = [f"{grain}s" for grain in CALENDAR_GRAINS]
    if output_path is None:
        return explode_arrays(users, array_cols)
    return ExplodedTable(user_buckets.sparkSession, output_path, array_cols).store(
        users
    )


def build_weighted_buckets(user_buckets: DataFrame) -> DataFrame:
    """Build compact weighted rows with the same sums and cross products as :func:`explode_buckets`.

    Day, hour and minute are independent within a user's exploded rows, so each array can be
    exploded separately with the other two held at their means. This counts the all-means row three
    times, so a correction row with negative weight subtracts it twice.
    """
    sizes = {grain: size(f"{grain}s").cast("double") for grain in CALENDAR_GRAINS}
    num_combinations = sizes["day"] * sizes["hour"] * sizes["minute"]
    field_grains = {
        name: grain for grain in CALENDAR_GRAINS for name in (grain, f"{grain}_count")
    }
    means = {
        name: aggregate(col(f"{grain}s")[name], lit(0.0), lambda acc, x: acc + x)
        / sizes[grain]
        for name, grain in field_grains.items()
    }

    def build_grain_rows(grain: str) -> Column:
        def to_weighted_row(bucket: Column) -> Column:
            values = {
                n: bucket[n] if g == grain else col(n) for n, g in field_grains.items()
            }
            values["weight"] = num_combinations / sizes[grain]
            return struct(
                *(value.cast("double").alias(n) for n, value in values.items())
            )

        return transform(f"{grain}s", to_weighted_row)

    correction = array(struct(*field_grains, (-2 * num_combinations).alias("weight")))
    passthrough_cols = user_buckets.drop(
        *(f"{grain}s" for grain in CALENDAR_GRAINS)
    ).columns
    weighted_rows = concat(*map(build_grain_rows, CALENDAR_GRAINS), correction)
    return user_buckets.withColumns(means).select(
        *passthrough_cols, inline(weighted_rows)
    )


def _users(profiles: DataFrame, labels: DataFrame | None) -> DataFrame:
    return profiles if labels is None else join_profiles(labels, profiles)
