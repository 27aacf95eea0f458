"""Change tracking: snapshot diffs, dimension upserts and SCD Type 2 history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.keys import with_surrogate_key
from starloom.operators.slices import SLOT_COLUMN, slice_id, materialize_slices
from starloom.sources.scratch import materialize, materialize_with_metrics


def diff_snapshots(
    old_df: DataFrame, new_df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return the keys that were 'added', 'removed' or 'changed' in ``columns``.

    The comparison is null-safe. Each compared column appears twice, prefixed ``old_`` and ``new_``.
    """
    before_df = old_df.select(key, F.struct(*columns).alias("old"))
    after_df = new_df.select(key, F.struct(*columns).alias("new"))
    diff_df = before_df.join(after_df, key, "full").filter("old IS DISTINCT FROM new")
    change_expr = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END"
    return diff_df.select(
        key,
        F.expr(change_expr).alias("change"),
        *(
            F.col(side)[name].alias(f"{side}_{name}")
            for name in columns
            for side in ("old", "new")
        ),
    )


def latest_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the latest row for each key according to ``order_by``.

    Uses an aggregate instead of a window so that hot keys are reduced map-side before the shuffle.
    """
    value_cols = [name for name in df.columns if name != key and name not in order_by]
    latest_df = df.groupBy(key).agg(
        F.max(F.struct(*order_by, *value_cols)).alias("_latest")
    )
    return latest_df.select(key, "_latest.*").select(*df.columns)


def upsert_dimension(
    dimension_df: DataFrame, changes_df: DataFrame, natural_key: str, surrogate_key: str
) -> DataFrame:
    """Upsert changes into a dimension, preserving its surrogate keys.

    Expects at most one change per member. Non-null incoming values overwrite existing ones, and new
    members get keys following the current maximum. Returns the full dimension plus ``previous_key``
    and an ``action`` of 'inserted', 'updated' or 'unchanged'.
    """
    update_cols = [name for name in changes_df.columns if name != natural_key]
    incoming_df = changes_df.select(
        natural_key, F.struct(*update_cols).alias("_change")
    )
    merged_values = {
        name: F.coalesce(F.col("_change")[name], name) for name in update_cols
    }
    is_unchanged = F.struct(
        *(value.alias(name) for name, value in merged_values.items())
    ) == F.struct(*update_cols)
    action = (
        F.when(F.col(surrogate_key).isNull(), "inserted")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )

    joined_df = dimension_df.join(incoming_df, natural_key, "full")
    updated_df = joined_df.withColumns(
        {**merged_values, "previous_key": F.col(surrogate_key), "action": action}
    )
    merged_df, metrics = materialize_with_metrics(
        updated_df.drop("_change"),
        highest_key=F.max(surrogate_key),
        inserted=F.count_if(F.col(surrogate_key).isNull()),
    )
    members_df = merged_df.filter(F.col(surrogate_key).isNotNull())
    if metrics["inserted"]:
        inserts_df = merged_df.filter(F.col(surrogate_key).isNull()).drop(surrogate_key)
        next_key = (metrics["highest_key"] or 0) + 1
        members_df = members_df.unionByName(
            with_surrogate_key(inserts_df, surrogate_key, start=next_key)
        )
    return members_df.select(*dimension_df.columns, "previous_key", "action")


def build_scd2_history(
    events_df: DataFrame,
    key: str,
    time_col: str,
    tiebreak_col: str,
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Build SCD Type 2 history, with one version per run of events with equal ``tracked_cols``.

    The result has the key, a 1-based ``version``, the tracked columns, ``valid_from``, ``valid_to``
    (null for the current version) and ``event_count``. Keys and event times must not be null.

    A key's events may span many slices. Runs are detected within each slice, and a run that
    crosses a slice boundary is then assigned the same version number in both slices.
    """
    materialized_df = materialize_slices(events_df, [key, time_col, tiebreak_col])
    states_df = materialized_df.select(
        key,
        time_col,
        SLOT_COLUMN,
        slice_id().alias("_slice"),
        F.struct(*tracked_cols).alias("_state"),
    )
    slice_window = Window.partitionBy(key, "_slice").orderBy(SLOT_COLUMN)
    is_run_start = ~F.col("_state").eqNullSafe(F.lag("_state").over(slice_window))
    runs_df = materialize(
        states_df.withColumn("_starts", is_run_start)
        .withColumn("_run", F.count_if("_starts").over(slice_window))
        .groupBy(key, "_slice", "_run", "_state")
        .agg(F.min(time_col).alias("valid_from"), F.count("*").alias("event_count"))
    )

    slice_boundaries_df = runs_df.groupBy(key, "_slice").agg(
        F.min_by("_state", "_run").alias("_first"),
        F.max_by("_state", "_run").alias("_last"),
        F.count("*").alias("_runs"),
    )
    key_window = Window.partitionBy(key).orderBy("_slice")
    continues_run = F.col("_first").eqNullSafe(F.lag("_last").over(key_window))
    offsets_df = slice_boundaries_df.withColumn(
        "_new_runs", F.col("_runs") - continues_run.cast("int")
    ).select(
        key,
        "_slice",
        (F.sum("_new_runs").over(key_window) - F.col("_runs")).alias("_offset"),
    )

    # Emit each run twice: for its own version, and to supply the previous version's valid_to.
    versioned_runs_df = runs_df.join(offsets_df, [key, "_slice"], "left").selectExpr(
        "*",
        "stack(2, _offset + _run, true, _offset + _run - 1, false) AS (version, _own)",
    )
    versions_df = (
        versioned_runs_df.filter("version > 0")
        .groupBy(key, "version")
        .agg(
            F.expr("first(_state) FILTER (WHERE _own) AS _state"),
            F.expr("min(valid_from) FILTER (WHERE _own) AS valid_from"),
            F.expr("min(valid_from) FILTER (WHERE NOT _own) AS valid_to"),
            F.expr("sum(event_count) FILTER (WHERE _own) AS event_count"),
        )
    )
    return versions_df.select(
        key,
        F.col("version").cast("int"),
        "_state.*",
        "valid_from",
        "valid_to",
        "event_count",
    )
