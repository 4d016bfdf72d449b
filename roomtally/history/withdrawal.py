"""Roll back a faulty snapshot from the history."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from roomtally.history.deliveries import (
    IS_MERGED,
    PRECEDENCE_COLUMNS,
    WITHDRAWN_SNAPSHOTS_KEY,
    delivered_rows,
    extract_payload,
)
from roomtally.operators.keyed import REPLACED, max_row_per_key
from roomtally.operators.upsert import DELETED, apply_changes
from roomtally.schema import CALENDAR_KEY, CALENDAR_PAYLOAD, CALENDARS_SCHEMA
from roomtally.sources.versioned import POSITION_COLUMNS, VersionedTable
from roomtally.workspace import materialize

RESTORED = "restored"


def _build_rollback_rows(affected_rows: DataFrame, prior_rows: DataFrame) -> DataFrame:
    """Revert each affected row to its highest-precedence prior row, or else mark it deleted."""
    fallbacks = max_row_per_key(
        prior_rows, CALENDAR_KEY, PRECEDENCE_COLUMNS
    ).withColumn("found", lit(True))
    affected_rows = affected_rows.select(
        *CALENDAR_KEY, struct(*PRECEDENCE_COLUMNS).alias("stored"), *POSITION_COLUMNS
    )
    # Rows written by a later merge keep their payload and only lose the snapshot's precedence.
    was_merged = col("stored")[IS_MERGED].eqNullSafe(True)
    resolved_columns = {
        name: when(was_merged, col("stored")[name]).otherwise(col(name))
        for name in (IS_MERGED, *CALENDAR_PAYLOAD)
    }
    change_type = when(col("found") | was_merged, REPLACED).otherwise(DELETED)
    joined = affected_rows.join(fallbacks, list(CALENDAR_KEY), "left")
    return joined.withColumns(resolved_columns | {"change": change_type}).drop("found")


def withdraw_snapshot(
    history: VersionedTable,
    snapshot_no: int,
    feed: DataFrame,
    calendars: DataFrame,
    before_commit: Callable[[], None] | None = None,
) -> DataFrame:
    """Roll back a snapshot as if it had never been delivered, and return the changed keys.

    Only rows still attributed to the snapshot are written. Each reverts to the latest earlier
    record in ``feed``, falling back to its row in the imported ``calendars``, or is deleted if
    neither exists. The rollback is one atomic commit, so an interruption loses no data.
    Late-arriving records of the snapshot are ignored, and withdrawing an already withdrawn or
    unknown snapshot is a no-op.
    """
    base_version = history.version()
    deliveries = delivered_rows(feed, base_version)
    base_version = base_version.widened(deliveries.schema)
    is_withdrawn = col("snapshot_no") == snapshot_no
    affected_rows = history.read(base_version, positions=True).filter(is_withdrawn)
    months = [
        month
        for (month,) in affected_rows.select(history.partition).distinct().collect()
    ]
    prior_rows = deliveries.filter(col("snapshot_no") < snapshot_no).unionByName(
        calendars.select(CALENDARS_SCHEMA.names), allowMissingColumns=True
    )
    rollback_rows = _build_rollback_rows(
        affected_rows, prior_rows.filter(history.partition.isin(months))
    )
    rollback_rows = materialize(rollback_rows, "withdrawal")
    if months or not deliveries.filter(is_withdrawn).isEmpty():
        notes = {
            WITHDRAWN_SNAPSHOTS_KEY: [
                *base_version.notes.get(WITHDRAWN_SNAPSHOTS_KEY, []),
                snapshot_no,
            ]
        }
        apply_changes(
            history,
            base_version,
            rollback_rows,
            CALENDAR_KEY,
            notes=notes,
            before_commit=before_commit,
        )

    is_deleted = col("change") == DELETED
    payload_changed = struct(*CALENDAR_PAYLOAD) != extract_payload(col("stored"))
    change_type = when(is_deleted, DELETED).otherwise(RESTORED).alias("change")
    return rollback_rows.filter(is_deleted | payload_changed).select(
        *CALENDARS_SCHEMA.names, change_type
    )
