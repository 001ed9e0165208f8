"""Generate synthetic documents, AI requests and ad events for existing accounts, for load tests.

Row counts per account and table are sampled first. Running totals over the accounts then reserve
an ID range for each account, so the much larger activity tables get their IDs without a sort.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marginkit.assumptions import DEFAULT_AS_OF, DEFAULT_COSTS, DEFAULT_SEED, SEGMENTS
from marginkit.functions.columns import first_match, sequence_from_one
from marginkit.functions.dates import timestamp_literal, plus_days
from marginkit.functions.draws import KeyedRandom
from marginkit.functions.money import total
from marginkit.operators.combine import broadcast_if_small, union_all
from marginkit.operators.sliced_window import RunningTotal, SlicedWindow
from marginkit.seeding.accounts import assign_user_profile, write_generated_tables
from marginkit.seeding.catalog import ACTIVITY_PREREQUISITES, require_prerequisites
from marginkit.sources.schema import USER
from marginkit.sources.scratch import materialize
from marginkit.sources.store import Snapshot, Store
from marginkit.sources.tables import Source, open_tables

# Inclusive ranges for the light, moderate and heavy usage segments.
DOCUMENTS_PER_ACCOUNT = ((1, 2), (3, 5), (6, 10))
WORDS_PER_DOCUMENT = ((200, 1_499), (800, 3_999), (2_000, 10_999))
REQUESTS_PER_DOCUMENT = ((0, 2), (1, 4), (3, 8))
CHARACTERS_PER_REQUEST = ((300, 1_999), (1_000, 9_999), (6_000, 23_999))

# Activity distributions shared by all usage segments.
DOCUMENT_AGE_DAYS = (1, 180)
DAYS_UNTIL_MODIFIED = (1, 12)
REQUEST_TYPES = {"feedback": 0.34, "suggestion": 0.4422, "rewrite": 0.2178}
AD_EVENTS_PER_ACCOUNT = (40, 60)
AD_HISTORY_DAYS = 30
AD_EVENT_TYPES = {"impression": 0.96, "click": 0.04}


def seed_activity(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    seed: int = DEFAULT_SEED,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Overwrite the three activity tables at `target` with synthetic data for the source accounts.

    Only paid accounts make AI requests, and only free accounts without an ad blocker see ads. No
    other table is modified. Returns each account's profile with its totals from the written tables.
    """
    tables = open_tables(spark, source)
    as_of_ts = timestamp_literal(as_of)
    require_prerequisites(tables, ACTIVITY_PREREQUISITES)
    accounts = materialize(
        _reserve_ids(materialize(assign_user_profile(spark, tables)), seed)
    )
    documents = _generate_documents(accounts, seed, as_of_ts)
    table_dfs = {
        "document_metadata": _assign_document_setting(
            documents, tables.rows("document_setting"), seed
        ),
        "ai_request": _generate_requests(documents, seed, as_of_ts),
        "ad_impression": _generate_ad_events(accounts, seed, as_of_ts),
    }
    with Store(spark, target).transaction() as transaction:
        write_generated_tables(transaction, table_dfs)
    profiles = accounts.select(USER, "usage_segment", "plan_tier")
    return profiles.join(_totals_per_account(transaction), USER, "left").fillna(0)


def _random_int_by_segment(
    rng: KeyedRandom, purpose: str, ranges: Sequence[tuple[int, int]]
) -> Column:
    segment_conditions = [
        F.col("usage_segment") == segment for segment in SEGMENTS[:-1]
    ]
    return rng.integer(
        purpose, *[first_match(segment_conditions, bounds) for bounds in zip(*ranges)]
    )


def _array_sum(array_col: Column | str) -> Column:
    return F.aggregate(array_col, F.lit(0), lambda acc, x: acc + x)


def _reserve_ids(profiles: DataFrame, seed: int) -> DataFrame:
    """Add per-account row counts and `<entity>_before` ID offsets (totals of earlier accounts)."""
    rng = KeyedRandom(seed, USER)
    is_free = F.col("plan_tier") == "free"

    def sample_request_count(doc_number: Column) -> Column:
        count = _random_int_by_segment(
            KeyedRandom(seed, USER, doc_number), "requests", REQUESTS_PER_DOCUMENT
        )
        return F.when(is_free, 0).otherwise(count)

    sees_ads = is_free & ~rng.chance(
        "ad blocker", float(DEFAULT_COSTS.ad_blocker_share)
    )
    ad_event_count = F.when(
        sees_ads, rng.integer("ad events", *AD_EVENTS_PER_ACCOUNT)
    ).otherwise(0)
    counts_df = (
        profiles.withColumn(
            "documents", _random_int_by_segment(rng, "documents", DOCUMENTS_PER_ACCOUNT)
        )
        .withColumn(
            "requests_per_document",
            F.transform(sequence_from_one("documents"), sample_request_count),
        )
        .withColumns(
            {
                "requests": _array_sum("requests_per_document"),
                "ad_events": ad_event_count,
            }
        )
    )
    entities = ("documents", "requests", "ad_events")
    running_totals = {f"{entity}_so_far": RunningTotal(entity) for entity in entities}
    return (
        SlicedWindow(profiles, [], [USER])
        .scan(counts_df, **running_totals)
        .withColumns(
            {
                f"{entity}_before": F.col(f"{entity}_so_far") - F.col(entity)
                for entity in entities
            }
        )
        .drop(*running_totals)
    )


def _generate_documents(accounts: DataFrame, seed: int, as_of_ts: Column) -> DataFrame:
    rng = KeyedRandom(seed, "document_metadata_id")
    doc_number = F.col("nth")
    created_at = plus_days(as_of_ts, -rng.integer("document age", *DOCUMENT_AGE_DAYS))
    modified_at = plus_days(created_at, rng.integer("modified", *DAYS_UNTIL_MODIFIED))
    request_offset = _array_sum(F.slice("requests_per_document", 1, doc_number - 1))
    return (
        accounts.withColumn("nth", F.explode(sequence_from_one("documents")))
        .withColumn("document_metadata_id", F.col("documents_before") + doc_number)
        .withColumns(
            {
                "created_date": created_at,
                "last_modified_date": modified_at,
                "word_count": _random_int_by_segment(rng, "words", WORDS_PER_DOCUMENT),
                "requests": F.get("requests_per_document", doc_number - 1),
                "requests_before": F.col("requests_before") + request_offset,
            }
        )
    )


def _assign_document_setting(
    documents: DataFrame, settings: DataFrame, seed: int
) -> DataFrame:
    """Assign each document a random catalog setting. Setting IDs need not be contiguous."""
    row_number = F.row_number().over(Window.orderBy("document_setting_id"))
    lookup_df = settings.select("document_setting_id", row_number.alias("setting"))
    random_index = KeyedRandom(seed, "document_metadata_id").integer(
        "setting", 1, settings.count()
    )
    return documents.withColumn("setting", random_index).join(
        broadcast_if_small(lookup_df), "setting"
    )


def _generate_requests(documents: DataFrame, seed: int, as_of_ts: Column) -> DataFrame:
    rng = KeyedRandom(seed, "ai_request_id")
    return (
        documents.withColumn("nth", F.explode(sequence_from_one("requests")))
        .withColumn("ai_request_id", F.col("requests_before") + F.col("nth"))
        .withColumns(
            {
                "request_type": rng.choice("request type", REQUEST_TYPES),
                "context_length": _random_int_by_segment(
                    rng, "characters", CHARACTERS_PER_REQUEST
                ),
                "request_time": rng.moment(
                    "request time", F.col("created_date"), as_of_ts
                ),
            }
        )
    )


def _generate_ad_events(accounts: DataFrame, seed: int, as_of_ts: Column) -> DataFrame:
    rng = KeyedRandom(seed, "ad_impression_id")
    start_ts = plus_days(as_of_ts, F.lit(-AD_HISTORY_DAYS))
    return (
        accounts.withColumn("nth", F.explode(sequence_from_one("ad_events")))
        .withColumn("ad_impression_id", F.col("ad_events_before") + F.col("nth"))
        .withColumn("event_type", rng.choice("event type", AD_EVENT_TYPES))
        .withColumn("impression_date", rng.moment("event time", start_ts, as_of_ts))
    )


def _totals_per_account(snapshot: Snapshot) -> DataFrame:
    measures = {
        "document_metadata": ["1 AS documents", "word_count AS total_words"],
        "ai_request": [
            "1 AS requests",
            "int(request_type = 'feedback') AS feedback_requests",
            "context_length AS total_context_length",
        ],
        "ad_impression": ["1 AS ad_events", "int(event_type = 'click') AS clicks"],
    }
    df = union_all(
        snapshot.read(name).selectExpr(USER, *exprs) for name, exprs in measures.items()
    )
    return df.groupBy(USER).agg(
        *[total(column).alias(column) for column in df.columns[1:]]
    )
