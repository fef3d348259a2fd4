"""What users of the behaviour topic do: searches and views before a purchase, reach and dwell time of pages.

Messages whose value is the same byte for byte are one event, sent again by its producer.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsift.functions.text import tokens
from logsift.operators import summaries
from logsift.operators.keyed import session_starts
from logsift.operators.overlap import common_members
from logsift.operators.search import answered
from logsift.operators.timelines import as_of_join, interval_join
from logsift.plans.search import POST_TOKENS_SQL, SQL_TOKEN
from logsift.sources.sinks import publish
from logsift.sources.tables import read_table
from logsift.streaming.topics import decode_behaviour

ACTIONS = ("page_view", "search", "click", "add_to_cart", "purchase", "stay")

#: Events of the topic as the view ``e``, to be followed by a SELECT.
EVENTS_SQL = """
WITH j AS (SELECT CASE WHEN json_valid(t) THEN CAST(t AS JSON) END AS j FROM (SELECT DISTINCT TRY(decode(value)) AS t FROM behaviour_messages)),
e AS (SELECT CAST(j->>'$.user_id' AS BIGINT) AS user_id, make_timestamp(1000 * CAST(j->>'$.ts' AS BIGINT)) AS event_time,
        CASE WHEN json_type(j, '$.action') = 'VARCHAR' THEN j->>'$.action' END AS action,
        CASE WHEN json_type(j, '$.page') = 'VARCHAR' THEN j->>'$.page' END AS page,
        CASE WHEN json_type(j, '$.query') = 'VARCHAR' THEN j->>'$.query' END AS query,
        CASE WHEN json_type(j, '$.dwell_ms') IN ('UBIGINT', 'BIGINT') THEN CAST(j->>'$.dwell_ms' AS BIGINT) END AS dwell_ms
      FROM j WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.user_id') IN ('UBIGINT', 'BIGINT') AND json_type(j, '$.ts') IN ('UBIGINT', 'BIGINT'))
"""


def distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_behaviour(read_table(spark, data_dir, "behaviour_messages").dropDuplicates(["value"]))[0]


def purchases_with_last_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each buyer was looking for: every purchase with the user's last search before it, however long ago."""
    return last_searches(distinct_events(spark, data_dir))


def last_searches(events: DataFrame) -> DataFrame:
    purchases = events.where("action = 'purchase'").select("user_id", F.col("event_time").alias("purchase_time"), "page")
    searches = events.where("query IS NOT NULL").select("user_id", F.col("event_time").alias("search_time"), "query")
    return as_of_join(purchases, searches, "user_id", "purchase_time", "search_time", ["query"])


PURCHASES_WITH_LAST_SEARCH_SQL = EVENTS_SQL + """
, p AS (SELECT row_number() OVER () AS i, * FROM e WHERE action = 'purchase')
SELECT p.user_id, p.event_time AS purchase_time, any_value(p.page) AS page, max(s.event_time) AS search_time,
       arg_max(s.query, (s.event_time, s.query)) AS query
FROM p LEFT JOIN e s ON s.user_id = p.user_id AND s.query IS NOT NULL AND s.event_time < p.event_time GROUP BY i, p.user_id, p.event_time
"""


def views_before_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """What buyers looked at just before buying: purchases with the page views of the ten minutes before them."""
    purchases, views = purchases_and_views(distinct_events(spark, data_dir))
    pairs = interval_join(purchases, views, "user_id", "purchase_time", "view_time", timedelta(minutes=10))
    return pairs.select("user_id", "purchase_time", "purchase_page", "view_time", "view_page", "dwell_ms")


def purchases_and_views(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    named = lambda kind, *more: events.where(F.col("action") == {"purchase": "purchase", "view": "page_view"}[kind]).select(
        "user_id", F.col("event_time").alias(f"{kind}_time"), F.col("page").alias(f"{kind}_page"), *more
    )
    return named("purchase"), named("view", "dwell_ms")


VIEWS_BEFORE_PURCHASE_SQL = EVENTS_SQL + """
SELECT p.user_id, p.event_time AS purchase_time, p.page AS purchase_page, v.event_time AS view_time, v.page AS view_page, v.dwell_ms
FROM e p JOIN e v ON v.user_id = p.user_id AND v.event_time < p.event_time AND v.event_time >= p.event_time - INTERVAL 10 MINUTE
WHERE p.action = 'purchase' AND v.action = 'page_view'
"""


def page_weekly_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many different users each page had in the seven days up to every day, from its stored daily summaries."""
    events = distinct_events(spark, data_dir).where("page IS NOT NULL")
    days = summaries.store_by_day(spark, events, "page", "event_time", summaries.distinct_values("user_id"), "page_users_by_day")
    weeks = summaries.over_last_days(days, "page", 7, summaries.merged_distinct("summary"))
    return weeks.select("page", "day", F.hll_sketch_estimate("summary").alias("users"))


def page_dwell_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long users stay on each page: median, 95th and 99th percentile, merged from its daily summaries."""
    events = distinct_events(spark, data_dir).where("page IS NOT NULL AND dwell_ms IS NOT NULL")
    days = summaries.store_by_day(spark, events, "page", "event_time", summaries.value_ranks("dwell_ms"), "page_dwell_by_day")
    pages = days.groupBy("page").agg(F.sum("n").alias("events"), summaries.merged_ranks("summary").alias("summary"))
    return pages.select("page", "events", *summaries.percentiles("summary", {"p50": 0.5, "p95": 0.95, "p99": 0.99}))


def user_action_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per user with the number of events of each kind side by side; unknown kinds count as other."""
    kind = F.when(F.col("action").isin(*ACTIONS), F.col("action")).otherwise("other")
    kinds = [*ACTIONS, "other"]
    counts = distinct_events(spark, data_dir).select("user_id", kind.alias("kind")).groupBy("user_id").pivot("kind", kinds).count()
    return counts.na.fill(0, kinds)


USER_ACTION_TABLE_SQL = EVENTS_SQL + "SELECT user_id, " + ", ".join(
    f"count(*) FILTER (action = '{a}') AS {a}" for a in ACTIONS
) + f", count(*) FILTER (action IS NULL OR action NOT IN {ACTIONS}) AS other FROM e GROUP BY user_id"


def visit_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, how many visits begin, and how many of them view a page, then fill a cart, then purchase."""
    return funnel(distinct_events(spark, data_dir))


def funnel(events: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """Visits by the day they start on, and how many reach each step in strictly ascending time.

    A visit's first view and last purchase say whether a cart lies between them, so the order of all its
    events is never needed.
    """
    visit = ["user_id", "session_start"]
    actions = publish(events.sparkSession, session_starts(events, "user_id", "event_time", pause_minutes).select(*visit, "event_time", "action"), "visit_actions")
    time_of = lambda action: F.when(F.col("action") == action, F.col("event_time"))
    visits = actions.groupBy(*visit).agg(
        F.min(time_of("page_view")).alias("view"), F.max(time_of("add_to_cart")).alias("cart"), F.max(time_of("purchase")).alias("purchase")
    )
    carts = actions.where("action = 'add_to_cart'").select(*visit, "event_time")
    between = carts.join(visits.where("view < purchase"), visit).where("view < event_time AND event_time < purchase")
    reached = visits.join(between.select(*visit).distinct().withColumn("purchased", F.lit(True)), visit, "left")
    return reached.groupBy(F.col("session_start").cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("visits"), F.count("view").alias("viewed"), F.count_if(F.col("cart") > F.col("view")).alias("carted"),
        F.count("purchased").alias("purchased"),
    )


VISIT_FUNNEL_SQL = EVENTS_SQL + """
, n AS (SELECT *, coalesce(event_time > lag(event_time) OVER w + INTERVAL 30 MINUTE, true) AS starts FROM e WINDOW w AS (PARTITION BY user_id ORDER BY event_time)),
s AS (SELECT *, sum(starts :: INTEGER) OVER (PARTITION BY user_id ORDER BY event_time) AS visit FROM n),
v AS (SELECT min(event_time) AS start, coalesce(list(event_time) FILTER (action = 'page_view'), []) AS views,
        coalesce(list(event_time) FILTER (action = 'add_to_cart'), []) AS carts, coalesce(list(event_time) FILTER (action = 'purchase'), []) AS purchases
      FROM s GROUP BY user_id, visit),
f AS (SELECT *, list_filter(carts, lambda c: c > list_min(views)) AS later FROM v)
SELECT CAST(start AS DATE) AS day, count(*) AS visits, count(*) FILTER (len(views) > 0) AS viewed, count(*) FILTER (len(later) > 0) AS carted,
       count(*) FILTER (len(list_filter(purchases, lambda p: p > list_min(later))) > 0) AS purchased
FROM f GROUP BY day
"""


def searches_without_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """What users look for and do not find: the sets of terms that no post holds, with their searches and users."""
    return unanswered_searches(distinct_events(spark, data_dir), read_table(spark, data_dir, "posts"))


def unanswered_searches(events: DataFrame, posts: DataFrame) -> DataFrame:
    spark = events.sparkSession
    terms = F.array_sort(F.array_distinct(tokens("query"))).alias("terms")
    made = events.where("query IS NOT NULL").select(terms, "user_id").where("size(terms) > 0").groupBy("terms")
    searches = publish(spark, made.agg(F.count(F.lit(1)).alias("searches"), F.count_distinct("user_id").alias("users")), "searches_made")
    held = publish(spark, posts.select(F.array_distinct(tokens("contents")).alias("held")), "post_terms")
    missed = searches.join(answered(searches.select("terms"), held), "terms", "left_anti")
    return missed.select(F.array_join("terms", " ").alias("terms"), "searches", "users")


SEARCHES_WITHOUT_HITS_SQL = EVENTS_SQL + f"""
, q AS (SELECT list_sort(list_distinct(regexp_extract_all(lower(query), {SQL_TOKEN}))) AS terms, user_id FROM e WHERE query IS NOT NULL),
s AS (SELECT terms, count(*) AS searches, count(DISTINCT user_id) AS users FROM q WHERE len(terms) > 0 GROUP BY terms)
SELECT array_to_string(terms, ' ') AS terms, searches, users FROM s
WHERE NOT EXISTS (SELECT 1 FROM ({POST_TOKENS_SQL}) p WHERE list_has_all(p.tokens, s.terms))
"""


def related_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every page, the five other pages that most of its visitors have also viewed."""
    views = distinct_events(spark, data_dir).where("action = 'page_view'")
    order = Window.partitionBy("page").orderBy(F.desc("common"), "other")
    ranked = common_members(views, "page", "user_id").withColumn("rank", F.row_number().over(order)).where("rank <= 5")
    return ranked.select("page", "rank", F.col("other").alias("other_page"), F.col("common").alias("common_users"))


RELATED_PAGES_SQL = EVENTS_SQL + """
, v AS (SELECT DISTINCT user_id, page FROM e WHERE action = 'page_view' AND page IS NOT NULL),
c AS (SELECT a.page, b.page AS other_page, count(*) AS common_users FROM v a JOIN v b USING (user_id) WHERE a.page != b.page GROUP BY ALL)
SELECT page, row_number() OVER (PARTITION BY page ORDER BY common_users DESC, other_page) AS rank, other_page, common_users FROM c
QUALIFY rank <= 5
"""
