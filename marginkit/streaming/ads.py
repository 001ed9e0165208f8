"""Streaming jobs for validated ad event ingestion and click attribution."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginkit.assumptions import DEFAULT_COSTS, CostModel
from marginkit.functions.dates import day_of, time_bucket
from marginkit.functions.money import ESTIMATE_TYPE
from marginkit.operators.combine import lookup, union_all
from marginkit.operators.days import Days
from marginkit.operators.sliced_window import PrecedingMax, SlicedWindow
from marginkit.sources.schema import AD_IMPRESSION, USER
from marginkit.sources.scratch import staged
from marginkit.sources.store import Layout, Snapshot, Transaction
from marginkit.sources.tables import Source, open_tables
from marginkit.streaming.base import DerivedTable, Journal, StreamJob
from marginkit.views.monthly import is_impression
from marginkit.warehouse.admission import (
    EVENT_DAY,
    REASONS,
    append_or_quarantine,
    create_with_quarantine,
    newcomers,
    quarantine_of,
    validate_constraints,
)

CLICK_WINDOW = timedelta(minutes=10)


class AdEventIngest(StreamJob):
    """Ingest ad events into the warehouse, quarantining those with an unknown user or event type.

    Accounts are reloaded from `accounts` for each micro-batch.
    """

    name = AD_IMPRESSION.name
    events = AD_IMPRESSION

    def __init__(
        self,
        spark: SparkSession,
        accounts: Source,
        target: str | None = None,
        costs: CostModel = DEFAULT_COSTS,
    ):
        super().__init__(spark, target)
        self.accounts = accounts
        self.costs = costs

    def declare(self, transaction: Transaction) -> None:
        create_with_quarantine(transaction, self.events)

    def apply(self, transaction: Transaction, batch_df: DataFrame) -> None:
        parent_tables = open_tables(self.spark, self.accounts)
        with (
            newcomers(batch_df, self.events, transaction) as new_df,
            validate_constraints(new_df, self.events, parent_tables) as validated_df,
        ):
            append_or_quarantine(transaction, self.events, validated_df, like=new_df)

    def present(self, snapshot: Snapshot) -> DataFrame:
        accepted_df = snapshot.read(self.name).select("impression_date", "event_type")
        rejected_df = snapshot.read(quarantine_of(self.events)).select(
            "impression_date", REASONS
        )
        return (
            union_all([accepted_df, rejected_df])
            .groupBy(day_of("impression_date").alias("event_date"))
            .agg(
                F.count_if(is_impression()).alias("impressions"),
                F.count_if(F.col("event_type") == "click").alias("clicks"),
                F.count(REASONS).alias("rejected_events"),
            )
            .withColumn(
                "ad_revenue", self.costs.ad_revenue("impressions").cast(ESTIMATE_TYPE)
            )
        )


class _AttributionJournal(Journal):
    """A journal that keeps the entry with the latest impression for each click.

    Additional events can only move a click's attribution to a later impression.
    """

    def fold(self, entries: DataFrame) -> DataFrame:
        latest = F.max(F.struct("impression_time", "impression_id"))
        return entries.groupBy(*self.key).agg(
            *[latest[name].alias(name) for name in self.values]
        )


_ATTRIBUTION_JOURNAL = _AttributionJournal(
    "click_attribution",
    {"click_id": "bigint", USER: "bigint", "click_time": "timestamp_ntz"},
    {"impression_id": "bigint", "impression_time": "timestamp_ntz"},
    Layout("click_time"),
)


class ClickAttribution(DerivedTable):
    """Attribute each click to the user's latest impression within the preceding `window`, if any.

    Only ledger events close in time to a new event from the same user are reprocessed.
    """

    journals = [_ATTRIBUTION_JOURNAL]
    events = AD_IMPRESSION
    ledger_columns = (USER, "event_type")

    def __init__(
        self,
        spark: SparkSession,
        target: str | None = None,
        window: timedelta = CLICK_WINDOW,
    ):
        super().__init__(spark, target)
        self.window = window

    def update(self, transaction: Transaction, new_df: DataFrame) -> None:
        affected_days = Days.around(new_df, "impression_date", self.window)
        slot = time_bucket("impression_date", self.window)
        ledger_df = (
            transaction.read(self.ledger, affected_days.months)
            .where(affected_days.touch(EVENT_DAY))
            .withColumns({"slot": slot, "is_click": F.col("event_type") == "click"})
        )
        slots_df = new_df.select(
            USER, F.explode(F.array(slot - 1, slot, slot + 1)).alias("slot")
        )
        with (
            staged(slots_df.distinct()) as affected_slots_df,
            staged(
                lookup(ledger_df, affected_slots_df, [USER, "slot"], "left_semi")
            ) as events,
        ):
            _ATTRIBUTION_JOURNAL.record(transaction, self._match(events))

    def _match(self, events: DataFrame) -> DataFrame:
        """Match clicks to impressions in `events`. Impressions sort first on timestamp ties."""
        timeline = SlicedWindow(
            events, [USER], ["impression_date", "is_click", "ad_impression_id"]
        )
        impression = F.when(
            is_impression(), F.struct("impression_date", "ad_impression_id")
        )
        in_window = F.col("shown.impression_date") >= F.col("impression_date") - F.lit(
            self.window
        )
        return (
            timeline.scan(events, shown=PrecedingMax(impression))
            .where("is_click")
            .withColumn("shown", F.when(in_window, F.col("shown")))
            .selectExpr(
                "ad_impression_id AS click_id",
                USER,
                "impression_date AS click_time",
                "shown.ad_impression_id AS impression_id",
                "shown.impression_date AS impression_time",
            )
        )


def stream_ingest_ad_events(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Deduplicate and ingest available ad events, and return the store's daily counts and revenue."""
    return AdEventIngest(spark, accounts=source, target=target).catch_up(source)


def stream_click_attribution(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Attribute each available click to its preceding impression, keeping unattributed clicks."""
    return ClickAttribution(spark, target).catch_up(source)
