"""Streaming tables derived from AI requests: monthly cost, budget alerts and sessions."""

from collections.abc import Sequence
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginkit.assumptions import DEFAULT_COSTS, CostModel
from marginkit.functions.dates import day_of, month_of
from marginkit.functions.money import EXACT_COST_TYPE
from marginkit.operators.combine import lookup, union_all
from marginkit.operators.days import Days
from marginkit.operators.sessions import sessionize
from marginkit.operators.sliced_window import RunningTotal, SlicedWindow
from marginkit.sources.schema import AI_REQUEST, USER
from marginkit.sources.scratch import staged
from marginkit.sources.store import Layout, Snapshot, Transaction
from marginkit.streaming.base import DerivedTable, Journal
from marginkit.views.monthly import USER_MONTH, published_ai_cost, sum_by_user_month
from marginkit.warehouse.admission import EVENT_DAY

# The highest budget equals the full monthly subscription fee.
BUDGETS = (Decimal("1.00"), Decimal("5.00"), Decimal("13.99"))
SESSION_GAP = timedelta(minutes=30)

_MONTH_KEY = {USER: "bigint", "month_ref": "date"}
_SESSION_KEY = {
    USER: "bigint",
    "session_start": "timestamp_ntz",
    "session_end": "timestamp_ntz",
}
_USAGE_COLUMNS = {"requests": "bigint", "characters": "bigint"}
_BUDGET_CROSSING_COLUMNS = {
    "ai_request_id": "bigint",
    "request_time": "timestamp_ntz",
    "requests_so_far": "bigint",
    "cost_so_far": EXACT_COST_TYPE,
}

_MONTHLY_USAGE_JOURNAL = Journal(
    "monthly_ai_usage", _MONTH_KEY, _USAGE_COLUMNS, Layout("month_ref")
)
_BUDGET_USAGE_JOURNAL = Journal(
    "ai_budget_usage", _MONTH_KEY, _USAGE_COLUMNS, Layout("month_ref")
)
_ALERT_JOURNAL = Journal(
    "ai_budget_alert",
    {**_MONTH_KEY, "budget": "decimal(10,2)", **_BUDGET_CROSSING_COLUMNS},
    {"raised": "bigint"},
    Layout("month_ref"),
)
_SESSION_JOURNAL = Journal(
    "ai_session",
    _SESSION_KEY,
    {"requests": "bigint", "documents": "bigint", "ai_cost": EXACT_COST_TYPE},
    Layout("session_end"),
)
_SESSION_DOCUMENT_JOURNAL = Journal(
    "ai_session_document",
    {
        **_SESSION_KEY,
        "first_day": "date",
        "last_day": "date",
        "document_metadata_id": "bigint",
    },
    _USAGE_COLUMNS,
    Layout("session_end", ["session_end", USER, "document_metadata_id"]),
)


class MonthlyAiCost(DerivedTable):
    """Incrementally aggregates request and character counts per user and month."""

    journals = [_MONTHLY_USAGE_JOURNAL]
    events = AI_REQUEST
    ledger_columns = (USER, "context_length")

    def __init__(
        self,
        spark: SparkSession,
        target: str | None = None,
        costs: CostModel = DEFAULT_COSTS,
    ):
        super().__init__(spark, target)
        self.costs = costs

    def update(self, transaction: Transaction, new_events: DataFrame) -> None:
        _MONTHLY_USAGE_JOURNAL.record(transaction, _with_usage(new_events))

    def present(self, snapshot: Snapshot) -> DataFrame:
        return published_ai_cost(super().present(snapshot), self.costs)


class BudgetAlerts(DerivedTable):
    """Tracks the first request at which a user's cumulative monthly cost reaches each budget.

    A late-arriving request changes all subsequent running totals, so each affected user-month is
    replayed from its earliest new request. The opening totals are the monthly totals minus the
    replayed requests.
    """

    journals = [_ALERT_JOURNAL, _BUDGET_USAGE_JOURNAL]
    events = AI_REQUEST
    ledger_columns = (USER, "context_length")

    def __init__(
        self,
        spark: SparkSession,
        target: str | None = None,
        budgets: Sequence[Decimal] = BUDGETS,
        costs: CostModel = DEFAULT_COSTS,
    ):
        super().__init__(spark, target)
        self.budgets = budgets
        self.costs = costs

    def update(self, transaction: Transaction, new_events: DataFrame) -> None:
        _BUDGET_USAGE_JOURNAL.record(transaction, _with_usage(new_events))
        affected_days = Days.around(new_events, "request_time").to_month_ends()
        ledger = transaction.read(self.ledger, affected_days.months).where(
            affected_days.touch(EVENT_DAY)
        )
        replay_starts = (
            _with_usage(new_events)
            .groupBy(*USER_MONTH)
            .agg(F.min("request_time").alias("since"))
        )
        with staged(replay_starts) as affected_user_months:
            totals, existing_alerts = (
                journal.fold(transaction.read(journal.name, affected_days.months)).join(
                    affected_user_months, USER_MONTH
                )
                for journal in (_BUDGET_USAGE_JOURNAL, _ALERT_JOURNAL)
            )
            unaffected_alerts = existing_alerts.where("request_time < since")
            alerts = (
                union_all(
                    [unaffected_alerts, self._over_budget(_with_usage(ledger), totals)]
                )
                .groupBy(*USER_MONTH, "budget")
                .agg(
                    *[
                        F.min_by(name, "requests_so_far").alias(name)
                        for name in _BUDGET_CROSSING_COLUMNS
                    ]
                )
            )
            _ALERT_JOURNAL.record(
                transaction,
                alerts.withColumn("raised", F.lit(1)),
                withdrawn=existing_alerts,
            )

    def present(self, snapshot: Snapshot) -> DataFrame:
        return super().present(snapshot).drop("raised")

    def _over_budget(self, ledger: DataFrame, totals: DataFrame) -> DataFrame:
        """Return one row per replayed request and `budget` reached by its cumulative cost."""
        replayed = lookup(ledger, totals.drop(*_USAGE_COLUMNS), USER_MONTH).where(
            "request_time >= since"
        )
        negated_usage = replayed.select(
            *USER_MONTH, *[(-F.col(name)).alias(name) for name in _USAGE_COLUMNS]
        )
        opening_totals = sum_by_user_month(totals.drop("since"), negated_usage)
        # The opening totals have a null request_time, so they sort first.
        running_totals = SlicedWindow(
            ledger, USER_MONTH, ["request_time", "ai_request_id"]
        ).scan(
            union_all([replayed, opening_totals]),
            requests_so_far=RunningTotal("requests"),
            characters_so_far=RunningTotal("characters"),
        )
        cost = self.costs.ai_cost("requests_so_far", "characters_so_far").cast(
            EXACT_COST_TYPE
        )
        budgets = F.lit(list(self.budgets)).cast("array<decimal(10,2)>")
        return (
            running_totals.withColumn("cost_so_far", cost)
            .withColumn("budget", F.explode(budgets))
            .where("request_time IS NOT NULL AND cost_so_far >= budget")
        )


class AiSessions(DerivedTable):
    """Sessionizes each user's requests, starting a new session when inactivity exceeds `gap`.

    Each session is also stored as per-document partial aggregates. New requests are merged with
    those aggregates, so even a long-running bot session is extended without rescanning its past
    requests.
    """

    journals = [_SESSION_JOURNAL, _SESSION_DOCUMENT_JOURNAL]
    events = AI_REQUEST
    ledger_columns = (USER, "document_metadata_id", "context_length")

    def __init__(
        self,
        spark: SparkSession,
        target: str | None = None,
        gap: timedelta = SESSION_GAP,
        costs: CostModel = DEFAULT_COSTS,
    ):
        super().__init__(spark, target)
        self.gap = gap
        self.costs = costs

    def update(self, transaction: Transaction, new_events: DataFrame) -> None:
        affected_days = Days.around(new_events, "request_time", self.gap)
        request_time = F.col("request_time")
        day_bounds = {
            "first_day": day_of("session_start"),
            "last_day": day_of("session_end"),
        }
        new_partials = (
            _with_usage(new_events.where(F.col(USER).isNotNull()))
            .withColumns({"session_start": request_time, "session_end": request_time})
            .withColumns(day_bounds)
            .select(*_SESSION_DOCUMENT_JOURNAL.key, *_USAGE_COLUMNS)
        )
        # A session that overlaps the affected days may end in any later month.
        months = transaction.months(
            _SESSION_DOCUMENT_JOURNAL.name,
            since=min(affected_days.months, default=date.max),
        )
        candidate_entries = (
            transaction.read(_SESSION_DOCUMENT_JOURNAL.name, months)
            .where(affected_days.touch("first_day", "last_day"))
            .transform(lookup, new_partials.select(USER).distinct(), USER, "left_semi")
        )
        with staged(
            _SESSION_DOCUMENT_JOURNAL.fold(candidate_entries)
        ) as existing_partials:
            intervals = new_partials.unionByName(existing_partials)
            sessionized = sessionize(
                intervals, USER, "session_start", "session_end", self.gap
            )
            with staged(
                _SESSION_DOCUMENT_JOURNAL.fold(sessionized.withColumns(day_bounds))
            ) as merged_partials:
                _SESSION_DOCUMENT_JOURNAL.record(
                    transaction, merged_partials, withdrawn=existing_partials
                )
                _SESSION_JOURNAL.record(
                    transaction,
                    self._sessions(merged_partials),
                    withdrawn=self._sessions(existing_partials),
                )

    def _sessions(self, partials: DataFrame) -> DataFrame:
        cost = self.costs.ai_cost(F.sum("requests"), F.sum("characters")).cast(
            EXACT_COST_TYPE
        )
        return partials.groupBy(*_SESSION_KEY).agg(
            F.sum("requests").alias("requests"),
            F.count("document_metadata_id").alias("documents"),
            cost.alias("ai_cost"),
        )


def stream_monthly_ai_cost(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Process available requests and return monthly AI cost per user, matching the batch view."""
    return MonthlyAiCost(spark, target).catch_up(source)


def stream_ai_budget_alerts(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Process available requests and return one alert per user, month and budget reached."""
    return BudgetAlerts(spark, target).catch_up(source)


def stream_ai_sessions(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Process available requests and return user sessions, including those still open."""
    return AiSessions(spark, target).catch_up(source)


def _with_usage(requests: DataFrame) -> DataFrame:
    usage = {"requests": F.lit(1), "characters": F.col("context_length")}
    return requests.withColumns({"month_ref": month_of("request_time"), **usage})
