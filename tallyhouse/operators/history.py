"""Type 2 slowly changing dimensions (SCD2): one row per version, valid until the next version starts."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import timestamp_ntz_literal
from tallyhouse.operators.joins import lookup_join, anti_join
from tallyhouse.operators.ordered import (
    OrderedRows,
    lead,
    has_hot_key,
    last_non_null,
    lag,
)
from tallyhouse.operators.ranking import with_unique_keys
from tallyhouse.storage.scratch import checkpoint, checkpoint_and_count

VALID_FROM = "_valid_from"
VALID_TO = "_valid_to"
IS_CURRENT = "_is_current"
MERGE_ACTION_COL = "merge_action"

MAX_JOINED_VERSIONS_SETTING = "spark.tallyhouse.maxJoinedVersions"
DEFAULT_MAX_JOINED_VERSIONS = 128


@dataclass(frozen=True)
class Scd2Spec:
    """Definition of an SCD2 dimension: business key (``id``), surrogate key (``key``) and tracked attributes."""

    name: str
    id: str
    key: str
    tracked: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return [self.key, self.id, *self.tracked, VALID_FROM, VALID_TO, IS_CURRENT]


def build_scd2_versions(
    df: DataFrame, key: str, time_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Collapse each key's consecutive unchanged records into one version with a half-open validity interval."""
    skewed = has_hot_key([key], df)
    changes_df = (
        _find_change_points(df, key, time_col, tracked_cols, skewed)
        .add(**{VALID_TO: lead(time_col)})
        .rows
    )
    is_current = F.col(VALID_TO).isNull().alias(IS_CURRENT)
    return changes_df.select(
        key, *tracked_cols, F.col(time_col).alias(VALID_FROM), VALID_TO, is_current
    )


def build_state_transitions(
    df: DataFrame, key: str, time_col: str, state_col: str, skewed: bool = True
) -> DataFrame:
    """Return one row per state transition. ``from_state`` was entered at ``entered_at`` and left at ``left_at``."""
    changes_df = (
        _find_change_points(df, key, time_col, [state_col], skewed)
        .add(entered_at=lag(time_col))
        .rows
    )
    return changes_df.where(F.col("_before").isNotNull()).select(
        key,
        F.col("_before")[state_col].alias("from_state"),
        F.col(state_col).alias("to_state"),
        "entered_at",
        F.col(time_col).alias("left_at"),
    )


def compute_scd2_changes(
    current_df: DataFrame, snapshot_df: DataFrame, spec: Scd2Spec, as_of: datetime
) -> DataFrame:
    """Return the versions to upsert so that a dimension reflects a snapshot (one row per id) from ``as_of`` onward.

    ``merge_action`` is 'closed' for a current version that expires, 'changed' for its successor and 'new' for
    the first version of an id; the last two have no surrogate key yet. It is 'late' for a changed record that
    cannot be applied because the current version starts at or after ``as_of``.
    """
    effective_ts = timestamp_ntz_literal(as_of)
    null_ts = F.lit(None).cast("timestamp_ntz")
    stored = F.col("_stored")

    def build_version(
        key: Column, values: list[Column], start: Column, end: Column, action: Column
    ) -> Column:
        fields = [key, F.col(spec.id), *values, start, end, end.isNull(), action]
        return F.struct(
            *(
                value.alias(name)
                for value, name in zip(fields, [*spec.columns, MERGE_ACTION_COL])
            )
        )

    old_values = [stored[name].alias(name) for name in spec.tracked]
    new_values = [F.col(name) for name in spec.tracked]
    snapshot_is_newer = stored[VALID_FROM] < effective_ts
    action = (
        F.when(stored.isNull(), "new")
        .when(snapshot_is_newer, "changed")
        .otherwise("late")
    )
    new_version = build_version(
        F.lit(None).cast("bigint"), new_values, effective_ts, null_ts, action
    )
    closed_version = build_version(
        stored[spec.key], old_values, stored[VALID_FROM], effective_ts, F.lit("closed")
    )
    return (
        lookup_join(
            snapshot_df,
            current_df.select(spec.id, F.struct("*").alias("_stored")),
            [spec.id],
        )
        .where(stored.isNull() | (F.struct(*old_values) != F.struct(*new_values)))
        .select(
            F.inline(
                F.when(
                    snapshot_is_newer, F.array(closed_version, new_version)
                ).otherwise(F.array(new_version))
            )
        )
    )


def with_existing_surrogate_keys(
    versions_df: DataFrame, existing_df: DataFrame, spec: Scd2Spec
) -> DataFrame:
    """Add each version's surrogate key from the existing dimension, or null if there is no match."""
    join_keys = [spec.id, VALID_FROM]
    return lookup_join(versions_df, existing_df.select(*join_keys, spec.key), join_keys)


def assign_missing_surrogate_keys(
    versions_df: DataFrame, spec: Scd2Spec, after: int
) -> DataFrame:
    """Assign surrogate keys greater than ``after`` to versions that have none."""
    keyed_df = with_unique_keys(versions_df, [spec.id, VALID_FROM], "_new_key", after)
    return keyed_df.withColumn(spec.key, F.coalesce(spec.key, "_new_key")).drop(
        "_new_key"
    )


def join_as_of(
    df: DataFrame, versions_df: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Add the attributes of the version of ``key`` valid at each row's ``time_col``, or nulls if there is none.

    A key's versions must not overlap. Short histories use an equi-join with a validity range condition.
    That is quadratic for long histories, so those keys union their rows and versions and forward-fill instead.
    """
    attributes = [
        name
        for name in versions_df.columns
        if name not in (key, VALID_FROM, VALID_TO, IS_CURRENT)
    ]
    version = F.struct(VALID_FROM, VALID_TO, *attributes).alias("_version")
    versions_df = checkpoint(versions_df.select(key, version))
    start = F.col("_version")[VALID_FROM]
    end = F.col("_version")[VALID_TO]
    is_valid = (start <= F.col(time_col)) & (end.isNull() | (F.col(time_col) < end))

    limit = int(
        df.sparkSession.conf.get(
            MAX_JOINED_VERSIONS_SETTING, str(DEFAULT_MAX_JOINED_VERSIONS)
        )
    )
    hot_keys_df, num_hot_keys = checkpoint_and_count(
        versions_df.groupBy(key).count().where(F.col("count") > limit).select(key)
    )
    if not num_hot_keys:
        matched_df = lookup_join(df, versions_df, [key], is_valid)
    else:
        flagged_df = checkpoint(
            lookup_join(df, hot_keys_df.withColumn("_is_row", F.lit(True)), [key])
        )
        version_starts_df = versions_df.join(hot_keys_df, key, "left_semi").select(
            key,
            start.alias(time_col),
            F.col("_version").alias("_opened"),
            F.lit(False).alias("_is_row"),
        )
        timeline_df = flagged_df.where("_is_row").unionByName(
            version_starts_df, allowMissingColumns=True
        )
        filled_df = (
            OrderedRows.of(timeline_df, [key], [time_col, "_is_row"])
            .add(_version=last_non_null("_opened"))
            .rows
        )
        joined_df = lookup_join(
            flagged_df.where(F.isnull("_is_row")),
            anti_join(versions_df, hot_keys_df, [key]),
            [key],
            is_valid,
        )
        matched_df = joined_df.unionByName(filled_df.where("_is_row").drop("_opened"))
    return matched_df.select(
        *df.columns,
        *(F.when(is_valid, F.col("_version")[a]).alias(a) for a in attributes)
    )


def _find_change_points(
    df: DataFrame, key: str, time_col: str, tracked_cols: Sequence[str], skewed: bool
) -> OrderedRows:
    """Keep each key's first record and those that differ from the previous one, using null-safe comparison."""
    state = F.struct(*tracked_cols)
    ordered = OrderedRows.of(
        df.select(key, time_col, *tracked_cols), [key], [time_col], skewed
    )
    return ordered.add(_before=lag(state)).where(~state.eqNullSafe(F.col("_before")))
