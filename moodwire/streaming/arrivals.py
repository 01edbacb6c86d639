"""Streaming jobs that process object store arrival notifications.

Both jobs persist their events in a time-partitioned table, and each micro-batch recomputes only
the affected days. Notifications can therefore arrive arbitrarily late.
"""

from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
)

from moodwire.functions.times import utc_date
from moodwire.operators.arrivals import (
    BURST_GAP,
    MAX_LANDING_DELAY,
    sessionize_arrivals,
    extract_arrivals,
    landing_delays,
)
from moodwire.operators.grouping import any_of, broadcast_if_small, get_latest_rows
from moodwire.operators.messages import with_object_key
from moodwire.schemas import OBJECT_KEY
from moodwire.session import cached
from moodwire.sources.change_tables import ChangeTable
from moodwire.sources.result_tables import AppendTable
from moodwire.streaming.runner import StreamStage, StreamJob, for_each_batch

_BURST_SCHEMA = """bucket string, first_at timestamp, last_at timestamp, n_arrivals bigint,
    n_objects bigint, first_day date, last_day date, version bigint, is_live boolean"""
_ARRIVAL_SCHEMA = "notice_id bigint, record_no int, raised_at timestamp, bucket string, object_key string"
_OBJECT_EVENT_SCHEMA = "bucket string, object_key string, is_notice boolean, notice_id bigint, at timestamp"
_OBJECT_EVENT_KEY = (*OBJECT_KEY, "is_notice", "notice_id")
_DELAY_SCHEMA = (
    "object_key string, notice_id bigint, appended_at timestamp, delay_micros bigint"
)


class ArrivalBursts(StreamJob):
    """Sessionizes each routed bucket's arrivals into bursts, one per ingestion run of a topic."""

    @cached_property
    def bursts(self) -> ChangeTable:
        return ChangeTable(
            self.spark,
            f"{self.out}/bursts",
            _BURST_SCHEMA,
            lambda changes: get_latest_rows(
                changes, ["bucket", "first_at"], "version", "is_live"
            ),
            lambda df: df.filter("is_live").drop(
                "first_day", "last_day", "version", "is_live"
            ),
        )

    def run(self, notifications: DataFrame, routes: DataFrame) -> None:
        arrivals = extract_arrivals(notifications).join(
            broadcast_if_small(routes), "bucket", "left_semi"
        )
        self._run([StreamStage("bursts", for_each_batch(arrivals, self._update))])

    def _update(self, batch_df: DataFrame) -> None:
        """Tombstone and recompute the bursts that overlap the affected days."""
        arrivals_table = AppendTable(
            self.spark,
            f"{self.out}/arrivals",
            _ARRIVAL_SCHEMA,
            ["notice_id", "record_no"],
            "raised_at",
        )
        if not (
            days := _append_and_get_affected_days(
                batch_df, arrivals_table, reach=BURST_GAP
            )
        ):
            return
        is_affected = any_of(
            [
                (col("last_day") >= start) & (col("first_day") <= end)
                for start, end in _get_consecutive_date_ranges(days)
            ]
        )
        version = self.bursts.version()

        def to_change_records(bursts: DataFrame, is_live: bool) -> DataFrame:
            date_cols = {
                "first_day": utc_date(col("first_at")),
                "last_day": utc_date(col("last_at")),
            }
            change_cols = {
                "version": lit(version).cast("bigint"),
                "is_live": lit(is_live),
            }
            return bursts.withColumns(date_cols | change_cols)

        tombstones = to_change_records(self.bursts.read(is_affected), is_live=False)
        burst_days = (
            _collect_spanned_days(tombstones, col("first_at"), col("last_at"))
            if version
            else []
        )
        # These days fully cover all affected bursts. Others may be truncated but are filtered out.
        recomputed_df = to_change_records(
            sessionize_arrivals(arrivals_table.on_days({*days, *burst_days})),
            is_live=True,
        )
        self.bursts.add(recomputed_df.filter(is_affected).unionByName(tombstones))


class LandingDelays(StreamJob):
    """Joins messages to their arrival notifications, regardless of which side arrives first."""

    @property
    def matches(self) -> AppendTable:
        keys = ["object_key", "notice_id"]
        return AppendTable(
            self.spark, f"{self.out}/landing_delays", _DELAY_SCHEMA, keys, "appended_at"
        )

    def run(self, messages: DataFrame, notifications: DataFrame) -> None:
        message_events = with_object_key(messages).withColumns(
            {"is_notice": lit(False), "notice_id": lit(0), "at": col("appended_at")}
        )
        arrival_events = extract_arrivals(notifications).withColumns(
            {"is_notice": lit(True), "at": col("raised_at")}
        )
        events = message_events.select(*_OBJECT_EVENT_KEY, "at").union(
            arrival_events.select(*_OBJECT_EVENT_KEY, "at")
        )
        self._run([StreamStage("landing-delays", for_each_batch(events, self._update))])

    def _update(self, batch_df: DataFrame) -> None:
        events_table = AppendTable(
            self.spark,
            f"{self.out}/sightings",
            _OBJECT_EVENT_SCHEMA,
            _OBJECT_EVENT_KEY,
            "at",
        )
        if not (
            days := _append_and_get_affected_days(
                batch_df, events_table, reach=MAX_LANDING_DELAY
            )
        ):
            return
        events = events_table.on_days(days)
        objects = events.filter(~col("is_notice")).drop("notice_id")
        arrivals = events.filter("is_notice").withColumnRenamed("at", "raised_at")
        self.matches.add(
            landing_delays(objects.withColumnRenamed("at", "appended_at"), arrivals)
        )


def _append_and_get_affected_days(
    batch_df: DataFrame, table: AppendTable, reach: timedelta
) -> list[date]:
    """Append a micro-batch to `table` and return the UTC days within `reach` of its event times."""
    reach_micros = reach // timedelta(microseconds=1)
    event_micros = unix_micros(table.time_column)
    with cached(batch_df):
        table.add(batch_df)
        return _collect_spanned_days(
            batch_df,
            timestamp_micros(event_micros - reach_micros),
            timestamp_micros(event_micros + reach_micros),
        )


def _collect_spanned_days(df: DataFrame, start: Column, end: Column) -> list[date]:
    """Return the sorted UTC days spanned by any row. Distinct days are few enough to collect."""
    days_df = df.select(explode(sequence(utc_date(start), utc_date(end))).alias("day"))
    return sorted(days_df.agg(collect_set("day")).first()[0])


def _get_consecutive_date_ranges(days: list[date]) -> list[tuple[date, date]]:
    """Group sorted days into inclusive (start, end) ranges of consecutive days."""
    day_set, one_day = set(days), timedelta(days=1)
    starts = (day for day in days if day - one_day not in day_set)
    return list(
        zip(starts, (day for day in days if day + one_day not in day_set), strict=True)
    )
