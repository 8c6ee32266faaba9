"""Marketing warehouse: platform exports to typed facts, the campaign
dimension, web-session fact and the marketing marts.

Landed exports hold one JSON record per row.  Malformed payloads are set
aside; a record restated by a later load replaces the earlier one (latest
ingest_date wins, ties by lowest payload text).  Marts aggregate each feed to
its grain first and then union the unlike feeds with missing measures as 0.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql import types as T

from strata.functions.dates import parse_local_timestamp, timestamp_ntz_literal, weekday_sunday0
from strata.functions.jsonx import is_json_object
from strata.functions.keys import surrogate_key
from strata.functions.ratios import ratio
from strata.operators.versioning import latest_per_key
from strata.plans.brands import brand_tier
from strata.plans.marketing_feeds import (CAMPAIGN_TYPE_RULES, CHANNEL_GROUPING_RULES, FEED_CHANNELS,
                                          FEED_SCHEMAS, GOOGLE_CHANNEL_GROUPS, GOOGLE_DEFAULT_GROUP,
                                          MARKETING_CHANNELS, UTM_SOURCES)
from strata.settings import DEFAULT_RUN_TS
from strata.sources.sinks import publish
from strata.sources.tables import read_table

FACT_KEYS = {
    "meta": ["campaign_id", "date_nk", "publisher_platform", "brand"],
    "google": ["ad_id", "date_nk", "device", "brand"],
    "tiktok": ["ad_id", "date_nk", "brand"],
    "email": ["campaign_id", "date_nk", "brand"],
    "influencer": ["post_id", "brand"],
}


def _dec(c, p=20, s=0) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast(f"decimal({p},{s})")


def _date_parts() -> list[Column]:
    return [F.year("date_nk").alias("year"), F.month("date_nk").alias("month")]


# ---------------------------------------------------------------- landing and validation

def valid_records(feed_rows: DataFrame) -> DataFrame:
    """Rows whose payload parses as a JSON object."""
    return feed_rows.where(is_json_object("payload"))


def quarantined_records(feed_rows: DataFrame) -> DataFrame:
    """Rows whose payload is not a JSON object, unchanged."""
    return feed_rows.where(~is_json_object("payload"))


def quarantine_summary(feed_rows: DataFrame) -> DataFrame:
    """Total, valid and quarantined rows per feed and ingest date."""
    ok = is_json_object("payload")
    return (feed_rows.groupBy("feed", "ingest_date")
                     .agg(F.count(F.lit(1)).alias("total_rows"), F.count_if(ok).alias("valid_rows"),
                          F.count_if(~ok).alias("quarantined_rows")))


def feed_records(feed_rows: DataFrame, feed: str) -> DataFrame:
    """Valid records of one feed, payload parsed into its declared schema,
    restatements resolved to one row per fact key."""
    rows = valid_records(feed_rows.where(F.col("feed") == feed))
    # Counts may be written as 12.0 or 1e3, so they are read as decimals first.
    fields = FEED_SCHEMAS[feed].fields
    written = T.StructType([T.StructField(f.name, T.DecimalType(38, 6) if f.dataType == T.LongType() else f.dataType)
                            for f in fields])
    parsed = rows.select("brand", "date_nk", "ingest_date", "payload", F.from_json("payload", written).alias("_r")).select(
        "brand", "date_nk", "ingest_date", "payload",
        *[F.col(f"_r.{f.name}").try_cast(f.dataType).alias(f.name) for f in fields])
    latest = latest_per_key(parsed, FACT_KEYS[feed], [F.col("ingest_date").desc(), F.col("payload").asc()])
    return latest.drop("payload")


# ---------------------------------------------------------------- campaign dimension

def campaign_type(name: Column) -> Column:
    expr = None
    for needle, label in CAMPAIGN_TYPE_RULES:
        cond = name.contains(needle)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.coalesce(expr.otherwise("Other"), F.lit("Other"))


def dim_campaigns(feed_rows: DataFrame, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """One row per (campaign, platform, brand): lowest name, then lowest objective."""
    rows = valid_records(feed_rows.where(F.col("feed").isin("meta", "google", "tiktok")))
    # One parse per row for all five fields.
    fields = ["campaign_id", "ad_id", "campaign_name", "objective", "channel_type"]
    rows = rows.select("feed", "brand", F.json_tuple("payload", *fields).alias(*fields))
    tiktok_nk = F.array_join(F.slice(F.split(F.col("ad_id"), "-"), 1, 3), "-")
    nk = F.when(F.col("feed") == "tiktok", tiktok_nk).otherwise(F.col("campaign_id"))
    objective = F.when(F.col("feed") == "google", F.col("channel_type")).otherwise(F.col("objective"))
    platform = (F.when(F.col("feed") == "meta", "Meta Ads").when(F.col("feed") == "google", "Google Ads")
                 .otherwise("TikTok Ads"))
    campaigns = rows.select(nk.alias("campaign_nk"), platform.alias("platform"), "brand", "campaign_name",
                            objective.alias("objective"))
    best = (campaigns.groupBy("campaign_nk", "platform", "brand")
                     .agg(F.min(F.struct(F.col("campaign_name").isNull().alias("_nn"), "campaign_name",
                                         F.col("objective").isNull().alias("_on"), "objective")).alias("_b")))
    return best.select(
        surrogate_key("campaign_nk", "platform", "brand").alias("campaign_sk"),
        "campaign_nk", F.col("_b.campaign_name").alias("campaign_name"), F.col("_b.objective").alias("objective"),
        "platform", campaign_type(F.col("_b.campaign_name")).alias("campaign_type"), "brand",
        timestamp_ntz_literal(run_ts).alias("dwh_created_at"))


def _campaign_lookup(dim: DataFrame, platform: str) -> DataFrame:
    return dim.where(F.col("platform") == platform).select(
        F.col("campaign_nk").alias("_campaign_nk"), F.col("brand").alias("_campaign_brand"),
        "campaign_sk", F.col("campaign_type").alias("_campaign_type"))


# ---------------------------------------------------------------- facts

def fact_meta_campaign_insights(feed_rows: DataFrame, dim: DataFrame, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    m = feed_records(feed_rows, "meta")
    lookup = _campaign_lookup(dim, "Meta Ads")
    j = m.join(lookup, (m.campaign_id == lookup._campaign_nk) & (m.brand == lookup._campaign_brand), "left")
    return j.select(
        surrogate_key("campaign_id", "date_nk", "publisher_platform", "brand").alias("meta_insight_sk"),
        "campaign_sk", "campaign_id", "campaign_name", F.col("_campaign_type").alias("campaign_type"),
        "objective", "account_id", "publisher_platform", "date_nk", *_date_parts(), "brand",
        brand_tier().alias("brand_tier"),
        "spend", "frequency", "cpc", "cpm", "ctr", "outbound_clicks_ctr", "impressions", "clicks", "reach",
        "outbound_clicks", "video_p25_watched", "video_p50_watched", "video_p75_watched", "video_p100_watched",
        "ingest_date", timestamp_ntz_literal(run_ts).alias("dwh_created_at"))


def google_channel_group(channel_type: Column, name: Column) -> Column:
    expr = None
    for ctype, needle, group in GOOGLE_CHANNEL_GROUPS:
        cond = F.lit(True)
        if ctype is not None:
            cond = cond & (channel_type == ctype)
        if needle is not None:
            cond = cond & name.contains(needle)
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, group) if expr is None else expr.when(cond, group)
    return expr.otherwise(GOOGLE_DEFAULT_GROUP)


def fact_google_ads_performance(feed_rows: DataFrame, dim: DataFrame, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    g = feed_records(feed_rows, "google")
    lookup = _campaign_lookup(dim, "Google Ads")
    j = g.join(lookup, (g.campaign_id == lookup._campaign_nk) & (g.brand == lookup._campaign_brand), "left")
    return j.select(
        surrogate_key("ad_id", "date_nk", "device", "brand").alias("google_ad_sk"),
        "campaign_sk", "customer_id", "customer_name", "campaign_id",
        F.col("campaign_name").alias("google_ads_campaign_name"), "campaign_status", "channel_type",
        google_channel_group(F.col("channel_type"), F.col("campaign_name")).alias("channel_group"),
        "ad_group_id", "ad_id", "device", "ad_network_type", "date_nk", *_date_parts(), "brand",
        brand_tier().alias("brand_tier"),
        "cost_micros", "impressions", "clicks", "interactions", "spend", "conversions", "conversions_value",
        "all_conversions", "all_conversions_value",
        "ingest_date", timestamp_ntz_literal(run_ts).alias("dwh_created_at"))


def fact_tiktok_ad_insights(feed_rows: DataFrame, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    t = feed_records(feed_rows, "tiktok")
    return t.select(
        surrogate_key("ad_id", "date_nk", "brand").alias("tiktok_ad_sk"),
        "ad_id", "advertiser_id", "campaign_name", "objective", "date_nk", *_date_parts(), "brand",
        brand_tier().alias("brand_tier"),
        "spend", "frequency", "ctr", "cpc", "cpm", "conversion_rate", "cost_per_conversion",
        "impressions", "clicks", "reach", "conversion", "purchase", "video_play_actions", "video_watched_2s",
        "video_watched_6s", "video_views_p25", "video_views_p50", "video_views_p75", "video_views_p100",
        "ingest_date", timestamp_ntz_literal(run_ts).alias("dwh_created_at"))


def fact_email_engagement(feed_rows: DataFrame, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    e = feed_records(feed_rows, "email")
    return e.select(
        surrogate_key("campaign_id", "date_nk", "brand").alias("email_sk"),
        "campaign_id", "campaign_name", "campaign_type", "subject_line",
        parse_local_timestamp("send_timestamp").alias("send_timestamp"),
        "date_nk", *_date_parts(), "brand", brand_tier().alias("brand_tier"),
        "list_size", "delivered", "opened", "unique_opens", "clicked", "unique_clicks", "unsubscribed", "bounced",
        "spam_complaints", "converted", "revenue",
        ratio(_dec("delivered"), _dec("list_size"), 2, 100, "decimal(10,2)").alias("delivery_rate"),
        "open_rate", "click_rate", "click_to_open_rate", "conversion_rate", "revenue_per_email",
        "ingest_date", timestamp_ntz_literal(run_ts).alias("dwh_created_at"))


def fact_influencer_performance(feed_rows: DataFrame, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    i = feed_records(feed_rows, "influencer")
    cost = F.col("cost")
    return i.select(
        surrogate_key("post_id", "brand").alias("influencer_post_sk"),
        "post_id", "creator_handle", "creator_name", "creator_tier", "platform", "content_type", "post_url",
        "category_promoted", "promo_code", "date_nk", *_date_parts(), "brand", brand_tier().alias("brand_tier"),
        "creator_followers", "reach", "impressions", "likes", "comments", "shares", "saves", "total_engagement",
        "link_clicks", "conversions", "cost", "revenue_attributed", "emv", "engagement_rate",
        ratio(cost, _dec("total_engagement"), 4, None, "decimal(18,4)").alias("cost_per_engagement"),
        ratio(cost, _dec("link_clicks"), 2, None, "decimal(18,2)").alias("cost_per_click"),
        ratio(cost, _dec("conversions"), 2, None, "decimal(18,2)").alias("cost_per_conversion"),
        ratio("revenue_attributed", cost, 2, None, "decimal(18,2)").alias("roi"),
        ratio("emv", cost, 2, None, "decimal(18,2)").alias("emv_ratio"),
        "ingest_date", timestamp_ntz_literal(run_ts).alias("dwh_created_at"))


def utm_map(spark: SparkSession) -> DataFrame:
    """The fixed (source, medium) map as a 13-row table."""
    return spark.createDataFrame(UTM_SOURCES, "_source string, _medium string, _l1 string, _l2 string")


def fact_web_sessions(sessions: DataFrame, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """One row per (session_id, brand), latest load winning, with traffic levels."""
    latest = latest_per_key(sessions, ["session_id", "brand"],
                            [F.col("ingest_date").desc(), F.col("session_timestamp").desc(),
                             F.col("user_pseudo_id").asc()])
    # The map is a fixed 13-row literal: broadcasting it is bounded by construction.
    m = F.broadcast(utm_map(sessions.sparkSession))
    j = latest.join(m, (latest.source == m._source) & (latest.medium == m._medium), "left")
    return j.select(
        surrogate_key("session_id", "brand").alias("session_sk"),
        "session_id", "user_pseudo_id", "brand", "date_nk", "session_timestamp",
        weekday_sunday0("date_nk").alias("session_day_of_week"),
        "source", "medium", "channel_group",
        F.coalesce("_l1", "channel_group").alias("traffic_source_l1"),
        F.coalesce("_l2", "source").alias("traffic_source_l2"),
        "utm_campaign", "device_category", "country", "landing_page", "page_views", "session_duration_seconds",
        "transactions", "add_to_carts", "checkouts", "is_bounced", "is_engaged_session", "is_new_user", "revenue",
        "ingest_date", timestamp_ntz_literal(run_ts).alias("dwh_created_at"))


# ---------------------------------------------------------------- marts

class MarketingFacts:
    """The five feed facts and the session fact over one set of landed tables.

    Facts that a build has already written go into ``written`` by method name
    and are then read instead of derived again."""

    def __init__(self, feed_rows: DataFrame, sessions: DataFrame | None = None, run_ts=DEFAULT_RUN_TS):
        self.feed_rows, self.sessions, self.run_ts = feed_rows, sessions, run_ts
        self.written: dict[str, DataFrame] = {}
        self._dim = None

    @property
    def dim(self) -> DataFrame:
        if self._dim is None:
            self._dim = dim_campaigns(self.feed_rows, self.run_ts)
        return self._dim

    def _fact(self, name: str, build: Callable[..., DataFrame], *inputs: DataFrame) -> DataFrame:
        return self.written[name] if name in self.written else build(*inputs, self.run_ts)

    def meta(self):
        return self._fact("meta", fact_meta_campaign_insights, self.feed_rows, self.dim)

    def google(self):
        return self._fact("google", fact_google_ads_performance, self.feed_rows, self.dim)

    def tiktok(self):
        return self._fact("tiktok", fact_tiktok_ad_insights, self.feed_rows)

    def email(self):
        return self._fact("email", fact_email_engagement, self.feed_rows)

    def influencer(self):
        return self._fact("influencer", fact_influencer_performance, self.feed_rows)

    def web(self):
        return self._fact("web", fact_web_sessions, self.sessions)


def _zero_count() -> Column:
    return F.lit(0).cast("bigint")


MEASURES = {"spend": "decimal(18,4)", "impressions": "bigint", "clicks": "bigint", "reach": "bigint",
            "conversions": "decimal(20,2)", "revenue": "decimal(18,2)"}


def _read_as(text: Column, data_type: T.DataType) -> Column:
    """A JSON number's text as a warehouse type; counts may be written as 12.0 or 1e3."""
    return (text.try_cast("decimal(38,6)") if data_type == T.LongType() else text).try_cast(data_type)


def feed_measures(feed_rows: DataFrame) -> DataFrame:
    """Feed, date, brand and the common measures of all feeds' current records.

    All feeds are read in one scan, and restatements of all are resolved in one
    shuffle, by a key that each feed fills with its own fields."""
    fields = sorted({field for feed, channel in FEED_CHANNELS.items() for field in (*channel.measures.values(), *FACT_KEYS[feed])}
                    - {"brand", "date_nk"})
    parsed = valid_records(feed_rows.where(F.col("feed").isin(*FEED_CHANNELS))).select(
        "feed", "brand", "date_nk", "ingest_date", "payload",
        F.from_json("payload", T.StructType([T.StructField(field, T.StringType()) for field in fields])).alias("_r"))

    def by_feed(of_feed: Callable[[str], Column | None]) -> Column:
        """Each feed's own expression; null for feeds without one."""
        cases = [F.when(F.col("feed") == feed, value) for feed in FEED_CHANNELS if (value := of_feed(feed)) is not None]
        return F.coalesce(*cases)

    def measure(name: str) -> Callable[[str], Column | None]:
        def of_feed(feed: str) -> Column | None:
            field = FEED_CHANNELS[feed].measures.get(name)
            return None if field is None else _read_as(F.col(f"_r.{field}"), FEED_SCHEMAS[feed][field].dataType)
        return of_feed

    key = by_feed(lambda feed: F.array(*[
        F.col(field).cast("string") if field == "date_nk" else F.col(f"_r.{field}")
        for field in FACT_KEYS[feed] if field != "brand"]))
    keyed = parsed.select("feed", "brand", "date_nk", "ingest_date", "payload", key.alias("_key"), *[
        by_feed(measure(name)).cast(data_type).alias(name) for name, data_type in MEASURES.items()])
    latest = latest_per_key(keyed, ["feed", "brand", "_key"], [F.col("ingest_date").desc(), F.col("payload").asc()])
    return latest.select("feed", "date_nk", "brand", *MEASURES)


def written_measures(written: dict[str, DataFrame]) -> DataFrame:
    """The same from the facts that a build has already written."""
    return reduce(DataFrame.unionByName, [
        written[feed].select(F.lit(feed).alias("feed"), "date_nk", "brand", *[
            (F.col(channel.measures[name]) if name in channel.measures else F.lit(None)).cast(data_type).alias(name)
            for name, data_type in MEASURES.items()])
        for feed, channel in FEED_CHANNELS.items()])


def channel_daily(facts: MarketingFacts, owned_types: bool, with_website: bool) -> DataFrame:
    """Per (date_nk, brand, channel) measures of every feed; missing ones are 0.

    ``owned_types`` selects the channel types Owned/Earned for email and
    influencer (else Email/Influencer, and email impressions 0)."""
    whole = facts.written.keys() >= FEED_CHANNELS.keys()
    rows = written_measures(facts.written) if whole else feed_measures(facts.feed_rows)
    if owned_types:  # what was delivered was seen
        rows = rows.withColumn("impressions", F.when(F.col("feed") == "email", F.col("reach")).otherwise(F.col("impressions")))

    def named(values: dict[str, str]) -> Column:
        return F.create_map(*[F.lit(part) for pair in values.items() for part in pair])[F.col("feed")]

    sums = {"spend": "decimal(28,4)", "impressions": "bigint", "clicks": "bigint", "reach": "bigint",
            "conversions": "bigint", "revenue": "decimal(28,2)"}
    daily = rows.groupBy("date_nk", "brand", "feed").agg(*[
        F.coalesce(F.round(F.sum(name)) if name == "conversions" else F.sum(name), F.lit(0)).cast(data_type).alias(name)
        for name, data_type in sums.items()]).select(
        "date_nk", "brand", named({feed: channel.name for feed, channel in FEED_CHANNELS.items()}).alias("channel"),
        named({feed: channel.owned_type if owned_types else channel.type for feed, channel in FEED_CHANNELS.items()})
        .alias("channel_type"), *sums, _zero_count().alias("sessions"))
    if not with_website:
        return daily
    web = facts.web().groupBy("date_nk", "brand").agg(
        F.coalesce(F.sum("transactions"), F.lit(0)).cast("bigint").alias("conversions"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(28,2)").alias("revenue"), F.count(F.lit(1)).alias("sessions"))
    return daily.unionByName(web.select(
        "date_nk", "brand", F.lit("Website (GA4)").alias("channel"), F.lit("All Traffic").alias("channel_type"),
        F.lit(0).cast("decimal(28,4)").alias("spend"), *[_zero_count().alias(c) for c in ("impressions", "clicks", "reach")],
        "conversions", "revenue", "sessions"))


def _kpis(spend="spend", impressions="impressions", clicks="clicks") -> list[Column]:
    return [
        ratio(spend, _dec(impressions), 2, 1000, "decimal(18,2)").alias("cpm"),
        ratio(spend, _dec(clicks), 2, None, "decimal(18,2)").alias("cpc"),
        ratio(_dec(clicks), _dec(impressions), 4, 100, "decimal(18,4)").alias("ctr"),
    ]


def marketing_spend_daily(facts: MarketingFacts) -> DataFrame:
    """Daily spend, impressions, clicks and reach per brand and channel with
    CPM, CPC, CTR and 7- and 28-row spend averages."""
    daily = channel_daily(facts, owned_types=False, with_website=False)
    w = Window.partitionBy("brand", "channel").orderBy("date_nk")
    avg7 = F.avg("spend").over(w.rowsBetween(-6, 0))
    avg28 = F.avg("spend").over(w.rowsBetween(-27, 0))
    return daily.select(
        "date_nk", *_date_parts(), weekday_sunday0("date_nk").alias("day_of_week"), "brand",
        brand_tier().alias("brand_tier"), "channel", "channel_type", "spend", "impressions", "clicks", "reach",
        *_kpis(),
        F.round(avg7, 2).cast("decimal(18,2)").alias("spend_7d_avg"),
        F.round(avg28, 2).cast("decimal(18,2)").alias("spend_28d_avg"))


def channel_performance(facts: MarketingFacts) -> DataFrame:
    """Daily performance per brand and channel across six sources with six KPIs."""
    daily = channel_daily(facts, owned_types=True, with_website=True)
    return daily.select(
        "date_nk", *_date_parts(), "brand", brand_tier().alias("brand_tier"), "channel", "channel_type",
        "spend", "impressions", "clicks", "reach", "conversions", "revenue", "sessions", *_kpis(),
        ratio(_dec("conversions"), _dec("clicks"), 2, 100, "decimal(18,2)").alias("conversion_rate"),
        ratio("spend", _dec("conversions"), 2, None, "decimal(18,2)").alias("cost_per_conversion"),
        ratio("revenue", "spend", 2, None, "decimal(18,2)").alias("roas"))


CAMPAIGN_KEYS = ["date_nk", "brand", "campaign_name", "campaign_type", "channel", "objective"]


def campaign_performance(facts: MarketingFacts) -> DataFrame:
    """Daily paid-media performance per campaign name, type, channel and objective."""
    def agg(df, channel, name, ctype, objective, reach, conversions, value):
        keyed = df.select("date_nk", "brand", name.alias("campaign_name"), ctype.alias("campaign_type"),
                          F.lit(channel).alias("channel"), objective.alias("objective"), "spend", "impressions",
                          "clicks", reach.alias("_reach"), conversions.alias("_conv"), value.alias("_value"))
        return keyed.groupBy(*CAMPAIGN_KEYS).agg(
            F.sum("spend").cast("decimal(28,4)").alias("spend"),
            F.sum("impressions").cast("bigint").alias("impressions"),
            F.sum("clicks").cast("bigint").alias("clicks"),
            F.sum("_reach").cast("bigint").alias("reach"),
            F.round(F.sum("_conv")).cast("bigint").alias("conversions"),
            F.sum("_value").cast("decimal(28,2)").alias("conversions_value"))
    parts = [
        agg(facts.meta(), "Meta Ads", F.col("campaign_name"), F.col("campaign_type"), F.col("objective"),
            F.col("reach"), _zero_count(), F.lit(0)),
        agg(facts.google(), "Google Ads", F.col("google_ads_campaign_name"), F.col("channel_group"),
            F.col("channel_type"), _zero_count(), F.col("conversions"), F.col("conversions_value")),
        agg(facts.tiktok(), "TikTok Ads", F.col("campaign_name"), F.lit("TikTok"), F.col("objective"),
            F.col("reach"), F.col("conversion"), F.lit(0)),
    ]
    u = reduce(DataFrame.unionByName, parts)
    return u.select(
        "date_nk", *_date_parts(), "brand", brand_tier().alias("brand_tier"), "campaign_name", "campaign_type",
        "channel", "objective", "spend", "impressions", "clicks", "reach", "conversions", "conversions_value",
        *_kpis(),
        ratio(_dec("conversions"), _dec("clicks"), 2, 100, "decimal(18,2)").alias("conversion_rate"),
        ratio("spend", _dec("conversions"), 2, None, "decimal(18,2)").alias("cost_per_conversion"),
        ratio("conversions_value", "spend", 2, None, "decimal(18,2)").alias("roas"))


PAID_SPEND_TYPES = ["Paid Social", "Paid Search"]
PAID_SESSION_TYPES = ["Paid Search", "Paid Social", "Paid Shopping"]
JOIN_KEYS = ["date_nk", "brand", "channel"]


def _paid_sides(facts: MarketingFacts, spend_daily: DataFrame):
    spend = spend_daily.where(F.col("channel_type").isin(*PAID_SPEND_TYPES)).select(
        *JOIN_KEYS, F.col("channel_type").alias("_s_type"), "brand_tier", "spend", "impressions", "clicks",
        F.lit(True).alias("_has_spend"))
    web = facts.web().where(F.col("traffic_source_l1").isin(*PAID_SESSION_TYPES))
    sessions = web.groupBy("date_nk", "brand", F.col("traffic_source_l2").alias("channel"),
                           F.col("traffic_source_l1").alias("_w_type")).agg(
        F.sum("revenue").cast("decimal(28,2)").alias("_revenue"),
        F.sum("transactions").cast("bigint").alias("_orders"),
        F.count("session_id").alias("_sessions"),
        F.count(F.when(F.col("transactions") > 0, F.col("session_id"))).alias("_converting"),
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("is_engaged_session")).alias("_engaged"),
        F.sum("add_to_carts").cast("bigint").alias("_carts"),
        F.sum("checkouts").cast("bigint").alias("_checkouts"),
        F.lit(True).alias("_has_sessions"))
    return spend.join(sessions, JOIN_KEYS, "full")


def marketing_roas(facts: MarketingFacts, spend_daily: DataFrame | None = None) -> DataFrame:
    """Paid spend per day, brand and channel against revenue of paid sessions
    from the same channel."""
    j = _paid_sides(facts, spend_daily if spend_daily is not None else marketing_spend_daily(facts))
    spend = F.coalesce("spend", F.lit(0).cast("decimal(28,4)"))
    revenue = F.coalesce("_revenue", F.lit(0).cast("decimal(28,2)"))
    orders = F.coalesce("_orders", _zero_count())
    clicks = F.coalesce("clicks", _zero_count())
    return j.select(
        "date_nk", *_date_parts(), "brand", F.coalesce("brand_tier", F.lit("")).alias("brand_tier"), "channel",
        F.coalesce("_s_type", "_w_type").alias("channel_type"),
        spend.alias("spend"), clicks.alias("ad_clicks"),
        F.coalesce("_sessions", _zero_count()).alias("sessions"), revenue.alias("revenue_attributed"),
        orders.alias("orders"), F.coalesce("_converting", _zero_count()).alias("converting_sessions"),
        ratio(revenue, F.col("spend"), 2, None, "decimal(18,2)").alias("roas"),
        ratio(spend, _dec("_orders"), 2, None, "decimal(18,2)").alias("cost_per_acquisition"),
        ratio(spend, _dec("clicks"), 2, None, "decimal(18,2)").alias("cost_per_click"),
        ratio(revenue, _dec("_orders"), 2, None, "decimal(18,2)").alias("avg_order_value"),
        ratio(_dec(F.coalesce("_converting", _zero_count())), _dec("_sessions"), 2, 100, "double")
        .alias("session_conversion_rate"))


def funnel_metrics(facts: MarketingFacts, spend_daily: DataFrame | None = None) -> DataFrame:
    """Eight-stage paid funnel per day, brand and channel, with stage rates."""
    j = _paid_sides(facts, spend_daily if spend_daily is not None else marketing_spend_daily(facts))

    def stage(c, t="bigint"):
        return F.coalesce(F.col(c), F.lit(0).cast(t))
    f1, f2 = stage("impressions"), stage("clicks")
    f3, f4, f5 = stage("_rows"), stage("_engaged"), stage("_carts")
    f6, f7 = stage("_checkouts"), stage("_orders")
    return j.select(
        "date_nk", *_date_parts(), "brand", "channel", F.coalesce("_s_type", "_w_type").alias("channel_type"),
        f1.alias("f1_impressions"), f2.alias("f2_ad_clicks"), f3.alias("f3_sessions"),
        f4.alias("f4_engaged_sessions"), f5.alias("f5_add_to_carts"), f6.alias("f6_checkouts"),
        f7.alias("f7_purchases"), stage("_revenue", "decimal(28,2)").alias("f8_revenue"),
        stage("spend", "decimal(28,4)").alias("spend"),
        ratio(_dec(f2), _dec("impressions"), 2, 100).alias("click_through_rate"),
        ratio(_dec(f3), _dec("clicks"), 2, 100).alias("click_to_session_rate"),
        ratio(_dec(f5), _dec("_rows"), 2, 100).alias("session_to_cart_rate"),
        ratio(_dec(f6), _dec("_carts"), 2, 100).alias("cart_to_checkout_rate"),
        ratio(_dec(f7), _dec("_checkouts"), 2, 100).alias("checkout_to_purchase_rate"),
        ratio(_dec(f7), _dec("impressions"), 4, 100).alias("overall_conversion_rate"))


def marketing_summary(facts: MarketingFacts) -> DataFrame:
    """Monthly spend by channel, channel mix, blended KPIs and month-over-month growth per brand."""
    daily = channel_daily(facts, owned_types=False, with_website=False)
    month = F.trunc("date_nk", "month").alias("month_start")

    def channel_spend(name):
        return F.sum(F.when(F.col("channel") == name, F.col("spend")).otherwise(F.lit(0))).cast("decimal(28,4)")
    spend = daily.groupBy(month, "brand").agg(
        F.sum("spend").cast("decimal(28,4)").alias("total_spend"),
        F.sum("impressions").cast("bigint").alias("total_impressions"),
        F.sum("clicks").cast("bigint").alias("total_clicks"),
        channel_spend("Meta Ads").alias("meta_spend"), channel_spend("Google Ads").alias("google_spend"),
        channel_spend("TikTok Ads").alias("tiktok_spend"), channel_spend("Email").alias("email_spend"),
        channel_spend("Influencer").alias("influencer_spend"),
        F.sum(F.when(F.col("channel") == "Email", F.col("reach"))).cast("bigint").alias("_delivered"),
        F.sum(F.when(F.col("channel") == "Email", F.col("revenue"))).cast("decimal(28,2)").alias("_email_revenue"))
    web = facts.web().groupBy(F.trunc("date_nk", "month").alias("month_start"), "brand").agg(
        F.sum("revenue").cast("decimal(28,2)").alias("_revenue"),
        F.sum("transactions").cast("bigint").alias("_orders"),
        F.count("session_id").alias("_sessions"),
        F.countDistinct("user_pseudo_id").alias("_visitors"),
        F.count(F.when(F.col("transactions") > 0, F.col("session_id"))).alias("_converting"))
    j = spend.join(web, ["month_start", "brand"], "left")
    revenue = F.coalesce("_revenue", F.lit(0).cast("decimal(28,2)"))
    orders = F.coalesce("_orders", _zero_count())
    sessions = F.coalesce("_sessions", _zero_count())
    converting = F.coalesce("_converting", _zero_count())

    def mix(c):
        return ratio(c, "total_spend", 1, 100)
    base = j.select(
        "month_start", F.year("month_start").alias("year"), F.month("month_start").alias("month"), "brand",
        brand_tier().alias("brand_tier"), "total_spend", "total_impressions", "total_clicks",
        revenue.alias("total_revenue"), orders.alias("total_orders"), sessions.alias("total_sessions"),
        F.coalesce("_visitors", _zero_count()).alias("unique_visitors"),
        F.coalesce("_email_revenue", F.lit(0).cast("decimal(28,2)")).alias("email_revenue"),
        F.coalesce("_delivered", _zero_count()).alias("emails_delivered"),
        "meta_spend", "google_spend", "tiktok_spend", "email_spend", "influencer_spend",
        mix("meta_spend").alias("meta_mix_pct"), mix("google_spend").alias("google_mix_pct"),
        mix("tiktok_spend").alias("tiktok_mix_pct"), mix("influencer_spend").alias("influencer_mix_pct"),
        ratio(revenue, "total_spend", 2).alias("blended_roas"),
        ratio("total_spend", _dec(orders), 2).alias("customer_acquisition_cost"),
        ratio(revenue, _dec(orders), 2).alias("avg_order_value"),
        ratio(_dec("total_clicks"), _dec("total_impressions"), 2, 100).alias("blended_ctr"),
        ratio("total_spend", _dec("total_clicks"), 2).alias("blended_cpc"),
        ratio(_dec(converting), _dec(sessions), 2, 100).alias("site_conversion_rate"))
    w = Window.partitionBy("brand").orderBy("month_start")

    def growth(c):
        prev = F.lag(c).over(w)
        return F.round(F.try_divide((F.col(c) - prev) * 100, F.when(prev != 0, prev)), 1).cast("double")
    return base.select("*", growth("total_spend").alias("spend_mom_growth_pct"),
                       growth("total_revenue").alias("revenue_mom_growth_pct"),
                       growth("blended_roas").alias("roas_mom_growth_pct"))


def email_performance(email_fact: DataFrame) -> DataFrame:
    """Per send: the fact's rates plus unsubscribe, bounce and spam rates and revenue per order and click."""
    return email_fact.select(
        "date_nk", "year", "month", "brand", "brand_tier", "campaign_type", "campaign_name", "subject_line",
        "list_size", "delivered", "opened", "unique_opens", "clicked", "unique_clicks", "unsubscribed", "bounced",
        "spam_complaints", "converted", "revenue", "delivery_rate", "open_rate", "click_rate",
        "click_to_open_rate", "conversion_rate", "revenue_per_email",
        ratio(_dec("unsubscribed"), _dec("delivered"), 4, 100).alias("unsubscribe_rate"),
        ratio(_dec("bounced"), _dec("list_size"), 4, 100).alias("bounce_rate"),
        ratio(_dec("spam_complaints"), _dec("delivered"), 4, 100).alias("spam_rate"),
        ratio("revenue", _dec("converted"), 2).alias("avg_order_value"),
        ratio("revenue", _dec("clicked"), 2).alias("revenue_per_click"),
        "campaign_id")


def influencer_roi(influencer_fact: DataFrame) -> DataFrame:
    """Per post: follower engagement, revenue per thousand reach and link click rate."""
    return influencer_fact.select(
        "post_id", "date_nk", "year", "month", "brand", "brand_tier", "creator_handle", "creator_name",
        "creator_tier", "creator_followers", "platform", "content_type", "category_promoted", "promo_code", "cost",
        "reach", "impressions", "likes", "comments", "shares", "saves", "total_engagement", "engagement_rate",
        "link_clicks", "conversions", "revenue_attributed", "cost_per_engagement", "cost_per_click",
        "cost_per_conversion", "roi", "emv", "emv_ratio",
        ratio(_dec("total_engagement"), _dec("creator_followers"), 2, 100).alias("follower_engagement_rate"),
        ratio("revenue_attributed", _dec("reach"), 2, 1000).alias("revenue_per_1k_reach"),
        ratio(_dec("link_clicks"), _dec("impressions"), 2, 100).alias("link_click_rate"))


def apply_channel_grouping_rules(google_fact: DataFrame, rules=CHANNEL_GROUPING_RULES) -> DataFrame:
    """The rule table applied to Google rows: first rule whose channel type
    equals and whose LIKE pattern matches the campaign name gives the group
    (null when none matches)."""
    group, priority = None, None
    for i, (ctype, pattern, label) in enumerate(rules, start=1):
        cond = F.coalesce((F.col("channel_type") == ctype) & F.col("google_ads_campaign_name").like(pattern),
                          F.lit(False))
        group = F.when(cond, label) if group is None else group.when(cond, label)
        priority = F.when(cond, i) if priority is None else priority.when(cond, i)
    return google_fact.select("google_ad_sk", "ad_id", "date_nk", "device", "brand", "channel_type",
                              "google_ads_campaign_name", group.alias("rule_channel_group"),
                              priority.alias("rule_priority"), F.col("channel_group").alias("fact_channel_group"))


def marketing_channel_usage(facts: MarketingFacts) -> DataFrame:
    """The three-level channel hierarchy flattened to nodes with parents, each
    node carrying the web sessions attributed to it (by level-1 and level-2
    traffic source) and the ad spend of its platform."""
    from strata.operators.hierarchy import flatten_hierarchy

    spark = facts.feed_rows.sparkSession
    levels = spark.createDataFrame(MARKETING_CHANNELS, "channel_l1 string, channel_l2 string, channel_l3 string, "
                                                       "source_system string")
    nodes = flatten_hierarchy(levels, ["channel_l1", "channel_l2", "channel_l3"])
    web = facts.web()
    l1 = web.groupBy(F.lit(1).alias("level"), F.col("traffic_source_l1").alias("name")).agg(
        F.count(F.lit(1)).alias("sessions"))
    l2 = web.groupBy(F.lit(2).alias("level"), F.col("traffic_source_l2").alias("name")).agg(
        F.count(F.lit(1)).alias("sessions"))
    spend = channel_daily(facts, owned_types=False, with_website=False).groupBy(
        F.lit(2).alias("level"), F.col("channel").alias("name")).agg(F.sum("spend").alias("spend"))
    usage = l1.unionByName(l2)
    return (nodes.join(usage, ["level", "name"], "left")
                 .join(spend, ["level", "name"], "left")
                 .select("node_id", "level", "name", "parent_id", "path",
                         F.coalesce("sessions", _zero_count()).alias("sessions"),
                         F.coalesce("spend", F.lit(0).cast("decimal(28,4)")).alias("spend")))


def channel_tree_totals(facts: MarketingFacts) -> DataFrame:
    """Monthly sessions, orders, revenue and spend per brand for every node of the channel tree.

    Sessions hang on their two traffic levels, spend on its platform's branch;
    each node holds the total of all below it, and level 0 that of everything.
    Names that are in no declared hierarchy get nodes too."""
    money = F.lit(0).cast("decimal(18,4)")

    def third(name: str) -> Column:
        return F.replace(F.lower(name), F.lit("_"), F.lit(" "))

    spend_rows = [
        (facts.meta(), "Paid Social", "Meta Ads", third("publisher_platform"), "spend"),
        (facts.google(), "Paid Search", "Google Ads", third("channel_type"), "spend"),
        (facts.tiktok(), "Paid Social", "TikTok Ads", F.lit(None).cast("string"), "spend"),
        (facts.influencer(), "Influencer", "Influencer", third("platform"), "cost"),
    ]
    rows = facts.web().select(
        "date_nk", "brand", F.col("traffic_source_l1").alias("channel_l1"), F.col("traffic_source_l2").alias("channel_l2"),
        F.lit(None).cast("string").alias("channel_l3"), F.lit(1).cast("bigint").alias("sessions"),
        F.col("transactions").alias("orders"), F.col("revenue").cast("decimal(18,2)").alias("revenue"), money.alias("spend"))
    for fact, l1, l2, l3, spend in spend_rows:
        rows = rows.unionByName(fact.select(
            "date_nk", "brand", F.lit(l1).alias("channel_l1"), F.lit(l2).alias("channel_l2"), l3.alias("channel_l3"),
            _zero_count().alias("sessions"), _zero_count().alias("orders"), F.lit(0).cast("decimal(18,2)").alias("revenue"),
            F.col(spend).cast("decimal(18,4)").alias("spend")))
    totals = {"sessions": "bigint", "orders": "bigint", "revenue": "decimal(28,2)", "spend": "decimal(28,4)"}
    names = ["channel_l1", "channel_l2", "channel_l3"]

    def summed() -> list[Column]:
        return [F.coalesce(F.sum(name), F.lit(0)).cast(data_type).alias(name) for name, data_type in totals.items()]

    # Paths are summed first, so only these few rows multiply by the levels they count for.
    paths = rows.groupBy(F.trunc("date_nk", "month").alias("month_start"), "brand", *names).agg(*summed())
    deepest = F.when(F.col("channel_l3").isNull(), 2).otherwise(3)
    at_level = paths.select("*", F.explode(F.sequence(F.lit(0), deepest)).alias("level"))
    nodes = [F.when(F.col("level") > n, F.col(name)).alias(name) for n, name in enumerate(names)]
    return at_level.select("month_start", "brand", "level", *nodes, *totals).groupBy(
        "month_start", "brand", "level", *names).agg(*summed())


# ---------------------------------------------------------------- jobs over landed tables

def _facts(spark: SparkSession, folder: str, run_ts=DEFAULT_RUN_TS) -> MarketingFacts:
    return MarketingFacts(read_table(spark, folder, "marketing_feed"), read_table(spark, folder, "web_sessions"),
                          run_ts)


def dim_campaigns_query(spark, folder):
    return _facts(spark, folder).dim


def fact_meta_query(spark, folder):
    return _facts(spark, folder).meta()


def fact_google_query(spark, folder):
    return _facts(spark, folder).google()


def fact_tiktok_query(spark, folder):
    return _facts(spark, folder).tiktok()


def fact_email_query(spark, folder):
    return _facts(spark, folder).email()


def fact_influencer_query(spark, folder):
    return _facts(spark, folder).influencer()


def fact_web_sessions_query(spark, folder):
    return _facts(spark, folder).web()


def marketing_spend_daily_job(spark, folder, out: str | None = None):
    """Build the spend mart and write it."""
    return publish(marketing_spend_daily(_facts(spark, folder)), "marketing_spend_daily", out)


def channel_performance_query(spark, folder):
    return channel_performance(_facts(spark, folder))


def campaign_performance_query(spark, folder):
    return campaign_performance(_facts(spark, folder))


def marketing_roas_query(spark, folder):
    return marketing_roas(_facts(spark, folder))


def funnel_metrics_query(spark, folder):
    return funnel_metrics(_facts(spark, folder))


def marketing_summary_query(spark, folder):
    return marketing_summary(_facts(spark, folder))


def email_performance_query(spark, folder):
    return email_performance(_facts(spark, folder).email())


def influencer_roi_query(spark, folder):
    return influencer_roi(_facts(spark, folder).influencer())


def channel_grouping_rules_query(spark, folder):
    return apply_channel_grouping_rules(_facts(spark, folder).google())


def marketing_channels_query(spark, folder):
    return marketing_channel_usage(_facts(spark, folder))


def channel_tree_totals_query(spark, folder):
    return channel_tree_totals(_facts(spark, folder))


def marketing_feed_quarantine_job(spark, folder, out: str | None = None):
    """Write invalid records unchanged to the quarantine table and report
    total, valid and quarantined rows per feed and ingest date."""
    rows = read_table(spark, folder, "marketing_feed")
    publish(quarantined_records(rows), "marketing_feed_quarantine", out)
    return quarantine_summary(rows)


# ---------------------------------------------------------------- reference SQL
# The same results stated in plain SQL (DuckDB dialect) over the landed tables
# registered as views under their names; the tests compare the jobs with them.

VALID_FEED_SQL = """
SELECT feed, brand, date_nk, ingest_date, payload FROM marketing_feed
WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
"""

# Campaign dimension at the default run time 2026-06-30 06:00:00.
DIM_CAMPAIGNS_SQL = f"""
WITH c AS (
  SELECT CASE feed WHEN 'tiktok' THEN array_to_string(string_split(payload->>'$.ad_id', '-')[1:3], '-')
                   ELSE payload->>'$.campaign_id' END AS campaign_nk,
         CASE feed WHEN 'meta' THEN 'Meta Ads' WHEN 'google' THEN 'Google Ads' ELSE 'TikTok Ads' END AS platform,
         brand, payload->>'$.campaign_name' AS campaign_name,
         CASE feed WHEN 'google' THEN payload->>'$.channel_type' ELSE payload->>'$.objective' END AS objective
  FROM ({VALID_FEED_SQL}) WHERE feed IN ('meta', 'google', 'tiktok')),
b AS (
  SELECT *, row_number() OVER (PARTITION BY campaign_nk, platform, brand
                               ORDER BY campaign_name ASC NULLS LAST, objective ASC NULLS LAST) AS rn
  FROM c)
SELECT md5(campaign_nk || '|' || platform || '|' || brand) AS campaign_sk, campaign_nk, campaign_name, objective,
       platform,
       CASE WHEN contains(campaign_name, 'Branded') THEN 'Brand'
            WHEN contains(campaign_name, 'Generic') THEN 'Generic'
            WHEN contains(campaign_name, 'NonBranded') THEN 'Generic'
            WHEN contains(campaign_name, 'Shopping') THEN 'Shopping'
            WHEN contains(campaign_name, 'PMax') THEN 'Performance Max'
            WHEN contains(campaign_name, 'DPA') THEN 'Dynamic Product Ads'
            WHEN contains(campaign_name, 'Retargeting') THEN 'Retargeting'
            WHEN contains(campaign_name, 'Lookalike') THEN 'Prospecting'
            WHEN contains(campaign_name, 'Prospecting') THEN 'Prospecting'
            WHEN contains(campaign_name, 'Awareness') THEN 'Awareness'
            WHEN contains(campaign_name, 'Video') THEN 'Video'
            WHEN contains(campaign_name, 'DemandGen') THEN 'Demand Gen'
            WHEN contains(campaign_name, 'Engagement') THEN 'Engagement'
            WHEN contains(campaign_name, 'SparkAds') THEN 'Spark Ads'
            WHEN contains(campaign_name, 'BlackFriday') THEN 'Promotional'
            WHEN contains(campaign_name, 'Sale') THEN 'Promotional'
            WHEN contains(campaign_name, 'Payday') THEN 'Promotional'
            ELSE 'Other' END AS campaign_type,
       brand, TIMESTAMP '2026-06-30 06:00:00' AS dwh_created_at
FROM b WHERE rn = 1
"""

# Email fact at the default run time 2026-06-30 06:00:00.
EMAIL_FACT_SQL = f"""
WITH e AS (
  SELECT *, payload->>'$.campaign_id' AS campaign_id,
         row_number() OVER (PARTITION BY payload->>'$.campaign_id', date_nk, brand
                            ORDER BY ingest_date DESC, payload ASC) AS rn
  FROM ({VALID_FEED_SQL}) WHERE feed = 'email')
SELECT md5(campaign_id || '|' || strftime(date_nk, '%Y-%m-%d') || '|' || brand) AS email_sk,
       campaign_id, payload->>'$.campaign_name' AS campaign_name, payload->>'$.campaign_type' AS campaign_type,
       payload->>'$.subject_line' AS subject_line,
       TRY_CAST(payload->>'$.send_timestamp' AS TIMESTAMP) AS send_timestamp,
       date_nk, CAST(year(date_nk) AS INTEGER) AS year, CAST(month(date_nk) AS INTEGER) AS month, brand,
       CASE brand WHEN 'Velmora' THEN 'Value' WHEN 'Velmora Man' THEN 'Value' WHEN 'Quillette' THEN 'Value'
            WHEN 'Marrowby' THEN 'Mid' WHEN 'Ashcombe' THEN 'Premium' WHEN 'Tidewell' THEN 'Premium'
            WHEN 'Brackenhurst' THEN 'Mid' END AS brand_tier,
       TRY_CAST(payload->>'$.list_size' AS BIGINT) AS list_size,
       TRY_CAST(payload->>'$.delivered' AS BIGINT) AS delivered,
       TRY_CAST(payload->>'$.opened' AS BIGINT) AS opened,
       TRY_CAST(payload->>'$.unique_opens' AS BIGINT) AS unique_opens,
       TRY_CAST(payload->>'$.clicked' AS BIGINT) AS clicked,
       TRY_CAST(payload->>'$.unique_clicks' AS BIGINT) AS unique_clicks,
       TRY_CAST(payload->>'$.unsubscribed' AS BIGINT) AS unsubscribed,
       TRY_CAST(payload->>'$.bounced' AS BIGINT) AS bounced,
       TRY_CAST(payload->>'$.spam_complaints' AS BIGINT) AS spam_complaints,
       TRY_CAST(payload->>'$.converted' AS BIGINT) AS converted,
       TRY_CAST(payload->>'$.revenue' AS DECIMAL(18, 2)) AS revenue,
       CAST((2 * TRY_CAST(payload->>'$.delivered' AS HUGEINT) * 10000
             + nullif(TRY_CAST(payload->>'$.list_size' AS HUGEINT), 0))
            // (2 * nullif(TRY_CAST(payload->>'$.list_size' AS HUGEINT), 0)) / 100.0 AS DECIMAL(10, 2))
         AS delivery_rate,
       TRY_CAST(payload->>'$.open_rate' AS DOUBLE) AS open_rate,
       TRY_CAST(payload->>'$.click_rate' AS DOUBLE) AS click_rate,
       TRY_CAST(payload->>'$.click_to_open_rate' AS DOUBLE) AS click_to_open_rate,
       TRY_CAST(payload->>'$.conversion_rate' AS DOUBLE) AS conversion_rate,
       TRY_CAST(payload->>'$.revenue_per_email' AS DOUBLE) AS revenue_per_email,
       ingest_date, TIMESTAMP '2026-06-30 06:00:00' AS dwh_created_at
FROM e WHERE rn = 1
"""


def _half_up_sql(num: str, den: str, places: int, precision: int = 18) -> str:
    """SQL for round(num / den, places), half away from zero, on exact integers;
    null when den is null or zero."""
    scale = 10 ** places
    return (f"CAST(sign({num}) * sign({den}) * ((2 * abs({num}) * {scale} + abs({den}))"
            f" // (2 * abs(nullif({den}, 0)))) / {scale}.0 AS DECIMAL({precision}, {places}))")


def _latest_sql(feed: str, keys: str) -> str:
    return f"""(SELECT * FROM (
      SELECT *, row_number() OVER (PARTITION BY {keys}, date_nk, brand ORDER BY ingest_date DESC, payload ASC) AS rn
      FROM (SELECT *, payload->>'$.campaign_id' AS campaign_id, payload->>'$.ad_id' AS ad_id,
                   payload->>'$.publisher_platform' AS publisher_platform, payload->>'$.device' AS device,
                   payload->>'$.post_id' AS post_id
            FROM ({VALID_FEED_SQL}) WHERE feed = '{feed}')) WHERE rn = 1)"""


_SPEND_UNITS = "CAST(sum(spend) OVER w{n} * 10000 AS HUGEINT)"

MARKETING_SPEND_DAILY_SQL = f"""
WITH summed AS (
  SELECT date_nk, brand, 'Meta Ads' AS channel, 'Paid Social' AS channel_type,
         CAST(sum(TRY_CAST(payload->>'$.spend' AS DECIMAL(18, 4))) AS DECIMAL(28, 4)) AS spend,
         sum(TRY_CAST(payload->>'$.impressions' AS BIGINT)) AS impressions,
         sum(TRY_CAST(payload->>'$.clicks' AS BIGINT)) AS clicks,
         sum(TRY_CAST(payload->>'$.reach' AS BIGINT)) AS reach
  FROM {_latest_sql('meta', 'campaign_id, publisher_platform')} GROUP BY date_nk, brand
  UNION ALL
  SELECT date_nk, brand, 'Google Ads', 'Paid Search',
         CAST(sum(TRY_CAST(payload->>'$.spend' AS DECIMAL(18, 2))) AS DECIMAL(28, 4)),
         sum(TRY_CAST(payload->>'$.impressions' AS BIGINT)), sum(TRY_CAST(payload->>'$.clicks' AS BIGINT)), 0
  FROM {_latest_sql('google', 'ad_id, device')} GROUP BY date_nk, brand
  UNION ALL
  SELECT date_nk, brand, 'TikTok Ads', 'Paid Social',
         CAST(sum(TRY_CAST(payload->>'$.spend' AS DECIMAL(18, 4))) AS DECIMAL(28, 4)),
         sum(TRY_CAST(payload->>'$.impressions' AS BIGINT)), sum(TRY_CAST(payload->>'$.clicks' AS BIGINT)),
         sum(TRY_CAST(payload->>'$.reach' AS BIGINT))
  FROM {_latest_sql('tiktok', 'ad_id')} GROUP BY date_nk, brand
  UNION ALL
  SELECT date_nk, brand, 'Email', 'Email', CAST(0 AS DECIMAL(28, 4)), 0,
         sum(TRY_CAST(payload->>'$.clicked' AS BIGINT)), sum(TRY_CAST(payload->>'$.delivered' AS BIGINT))
  FROM {_latest_sql('email', 'campaign_id')} GROUP BY date_nk, brand
  UNION ALL
  SELECT date_nk, brand, 'Influencer', 'Influencer',
         CAST(sum(TRY_CAST(payload->>'$.cost' AS DECIMAL(18, 2))) AS DECIMAL(28, 4)),
         sum(TRY_CAST(payload->>'$.impressions' AS BIGINT)), sum(TRY_CAST(payload->>'$.link_clicks' AS BIGINT)),
         sum(TRY_CAST(payload->>'$.reach' AS BIGINT))
  FROM (SELECT * FROM (
          SELECT *, row_number() OVER (PARTITION BY payload->>'$.post_id', brand
                                       ORDER BY ingest_date DESC, payload ASC) AS rn
          FROM ({VALID_FEED_SQL}) WHERE feed = 'influencer') WHERE rn = 1)
  GROUP BY date_nk, brand),
ch AS (SELECT * REPLACE (coalesce(spend, 0) AS spend, coalesce(impressions, 0) AS impressions,
                         coalesce(clicks, 0) AS clicks, coalesce(reach, 0) AS reach) FROM summed)
SELECT date_nk, CAST(year(date_nk) AS INTEGER) AS year, CAST(month(date_nk) AS INTEGER) AS month,
       CAST(dayofweek(date_nk) AS INTEGER) AS day_of_week, brand,
       CASE brand WHEN 'Velmora' THEN 'Value' WHEN 'Velmora Man' THEN 'Value' WHEN 'Quillette' THEN 'Value'
            WHEN 'Marrowby' THEN 'Mid' WHEN 'Ashcombe' THEN 'Premium' WHEN 'Tidewell' THEN 'Premium'
            WHEN 'Brackenhurst' THEN 'Mid' END AS brand_tier,
       channel, channel_type, spend, CAST(impressions AS BIGINT) AS impressions, CAST(clicks AS BIGINT) AS clicks,
       CAST(reach AS BIGINT) AS reach,
       {_half_up_sql("CAST(spend * 10000 AS HUGEINT) * 1000", "CAST(impressions AS HUGEINT) * 10000", 2)} AS cpm,
       {_half_up_sql("CAST(spend * 10000 AS HUGEINT)", "CAST(clicks AS HUGEINT) * 10000", 2)} AS cpc,
       {_half_up_sql("CAST(clicks AS HUGEINT) * 100", "CAST(impressions AS HUGEINT)", 4)} AS ctr,
       {_half_up_sql(_SPEND_UNITS.format(n=7), "count(spend) OVER w7 * 10000", 2)} AS spend_7d_avg,
       {_half_up_sql(_SPEND_UNITS.format(n=28), "count(spend) OVER w28 * 10000", 2)} AS spend_28d_avg
FROM ch
WINDOW w7 AS (PARTITION BY brand, channel ORDER BY date_nk ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
       w28 AS (PARTITION BY brand, channel ORDER BY date_nk ROWS BETWEEN 27 PRECEDING AND CURRENT ROW)
"""

_BRAND_TIER_SQL = """CASE brand WHEN 'Velmora' THEN 'Value' WHEN 'Velmora Man' THEN 'Value'
            WHEN 'Quillette' THEN 'Value' WHEN 'Marrowby' THEN 'Mid' WHEN 'Ashcombe' THEN 'Premium'
            WHEN 'Tidewell' THEN 'Premium' WHEN 'Brackenhurst' THEN 'Mid' END"""


def _json_cols_sql(fields: list[str], sql_type: str) -> str:
    return ", ".join(f"TRY_CAST(payload->>'$.{f}' AS {sql_type}) AS {f}" for f in fields)


def _json_text_sql(fields: list[str]) -> str:
    return ", ".join(f"payload->>'$.{f}' AS {f}" for f in fields)


# TikTok fact at the default run time 2026-06-30 06:00:00.
TIKTOK_FACT_SQL = f"""
SELECT md5(ad_id || '|' || strftime(date_nk, '%Y-%m-%d') || '|' || brand) AS tiktok_ad_sk, ad_id,
       {_json_text_sql(["advertiser_id", "campaign_name", "objective"])},
       date_nk, CAST(year(date_nk) AS INTEGER) AS year, CAST(month(date_nk) AS INTEGER) AS month, brand,
       {_BRAND_TIER_SQL} AS brand_tier,
       {_json_cols_sql(["spend", "frequency", "ctr", "cpc", "cpm", "conversion_rate", "cost_per_conversion"],
                       "DECIMAL(18, 4)")},
       {_json_cols_sql(["impressions", "clicks", "reach", "conversion", "purchase", "video_play_actions",
                        "video_watched_2s", "video_watched_6s", "video_views_p25", "video_views_p50",
                        "video_views_p75", "video_views_p100"], "BIGINT")},
       ingest_date, TIMESTAMP '2026-06-30 06:00:00' AS dwh_created_at
FROM {_latest_sql('tiktok', 'ad_id')}
"""

# Influencer fact at the default run time 2026-06-30 06:00:00.
INFLUENCER_FACT_SQL = f"""
WITH i AS (
  SELECT post_id, {_json_text_sql(["creator_handle", "creator_name", "creator_tier", "platform", "content_type",
                                   "post_url", "category_promoted", "promo_code"])},
         date_nk, brand,
         {_json_cols_sql(["creator_followers", "reach", "impressions", "likes", "comments", "shares", "saves",
                          "total_engagement", "link_clicks", "conversions"], "BIGINT")},
         {_json_cols_sql(["cost", "revenue_attributed", "emv"], "DECIMAL(18, 2)")},
         TRY_CAST(payload->>'$.engagement_rate' AS DOUBLE) AS engagement_rate, ingest_date
  FROM (SELECT * FROM (
          SELECT *, payload->>'$.post_id' AS post_id,
                 row_number() OVER (PARTITION BY payload->>'$.post_id', brand
                                    ORDER BY ingest_date DESC, payload ASC) AS rn
          FROM ({VALID_FEED_SQL}) WHERE feed = 'influencer') WHERE rn = 1))
SELECT md5(post_id || '|' || brand) AS influencer_post_sk, post_id, creator_handle, creator_name, creator_tier,
       platform, content_type, post_url, category_promoted, promo_code, date_nk,
       CAST(year(date_nk) AS INTEGER) AS year, CAST(month(date_nk) AS INTEGER) AS month, brand,
       {_BRAND_TIER_SQL} AS brand_tier, creator_followers, reach, impressions, likes, comments, shares, saves,
       total_engagement, link_clicks, conversions, cost, revenue_attributed, emv, engagement_rate,
       {_half_up_sql("CAST(cost * 100 AS HUGEINT)", "CAST(total_engagement AS HUGEINT) * 100", 4)}
         AS cost_per_engagement,
       {_half_up_sql("CAST(cost * 100 AS HUGEINT)", "CAST(link_clicks AS HUGEINT) * 100", 2)} AS cost_per_click,
       {_half_up_sql("CAST(cost * 100 AS HUGEINT)", "CAST(conversions AS HUGEINT) * 100", 2)} AS cost_per_conversion,
       {_half_up_sql("CAST(revenue_attributed * 100 AS HUGEINT)", "CAST(cost * 100 AS HUGEINT)", 2)} AS roi,
       {_half_up_sql("CAST(emv * 100 AS HUGEINT)", "CAST(cost * 100 AS HUGEINT)", 2)} AS emv_ratio,
       ingest_date, TIMESTAMP '2026-06-30 06:00:00' AS dwh_created_at
FROM i
"""

# Web session fact at the default run time 2026-06-30 06:00:00.
WEB_SESSIONS_FACT_SQL = f"""
WITH s AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY session_id, brand
                                              ORDER BY ingest_date DESC, session_timestamp DESC,
                                                       user_pseudo_id ASC) AS rn
                 FROM web_sessions) WHERE rn = 1),
m AS (
  SELECT * FROM (VALUES
    ('google', 'cpc', 'Paid Search', 'Google Ads'), ('google', 'organic', 'Organic Search', 'Google Organic'),
    ('google', 'shopping', 'Paid Shopping', 'Google Shopping'), ('bing', 'cpc', 'Paid Search', 'Microsoft Ads'),
    ('facebook', 'cpc', 'Paid Social', 'Meta Ads'), ('instagram', 'cpc', 'Paid Social', 'Meta Ads'),
    ('tiktok', 'cpc', 'Paid Social', 'TikTok Ads'), ('email', 'email', 'Email', 'Email / CRM'),
    ('(direct)', '(none)', 'Direct', 'Direct'), ('affiliate', 'referral', 'Affiliates', 'Affiliate Partners'),
    ('pinterest', 'referral', 'Organic Social', 'Pinterest'), ('youtube', 'video', 'Video', 'YouTube'),
    ('influencer', 'referral', 'Influencer', 'Influencer')) AS t(src, med, l1, l2))
SELECT md5(session_id || '|' || brand) AS session_sk, session_id, user_pseudo_id, brand, date_nk, session_timestamp,
       CAST(dayofweek(date_nk) AS INTEGER) AS session_day_of_week, source, medium, channel_group,
       coalesce(m.l1, channel_group) AS traffic_source_l1, coalesce(m.l2, source) AS traffic_source_l2,
       utm_campaign, device_category, country, landing_page, page_views, session_duration_seconds, transactions,
       add_to_carts, checkouts, is_bounced, is_engaged_session, is_new_user, revenue, ingest_date,
       TIMESTAMP '2026-06-30 06:00:00' AS dwh_created_at
FROM s LEFT JOIN m ON s.source = m.src AND s.medium = m.med
"""

EMAIL_PERFORMANCE_SQL = f"""
SELECT date_nk, year, month, brand, brand_tier, campaign_type, campaign_name, subject_line, list_size, delivered,
       opened, unique_opens, clicked, unique_clicks, unsubscribed, bounced, spam_complaints, converted, revenue,
       delivery_rate, open_rate, click_rate, click_to_open_rate, conversion_rate, revenue_per_email,
       CAST({_half_up_sql("CAST(unsubscribed AS HUGEINT) * 100", "CAST(delivered AS HUGEINT)", 4)} AS DOUBLE)
         AS unsubscribe_rate,
       CAST({_half_up_sql("CAST(bounced AS HUGEINT) * 100", "CAST(list_size AS HUGEINT)", 4)} AS DOUBLE) AS bounce_rate,
       CAST({_half_up_sql("CAST(spam_complaints AS HUGEINT) * 100", "CAST(delivered AS HUGEINT)", 4)} AS DOUBLE)
         AS spam_rate,
       CAST({_half_up_sql("CAST(revenue * 100 AS HUGEINT)", "CAST(converted AS HUGEINT) * 100", 2)} AS DOUBLE)
         AS avg_order_value,
       CAST({_half_up_sql("CAST(revenue * 100 AS HUGEINT)", "CAST(clicked AS HUGEINT) * 100", 2)} AS DOUBLE)
         AS revenue_per_click,
       campaign_id
FROM ({EMAIL_FACT_SQL})
"""

INFLUENCER_ROI_SQL = f"""
SELECT post_id, date_nk, year, month, brand, brand_tier, creator_handle, creator_name, creator_tier,
       creator_followers, platform, content_type, category_promoted, promo_code, cost, reach, impressions, likes,
       comments, shares, saves, total_engagement, engagement_rate, link_clicks, conversions, revenue_attributed,
       cost_per_engagement, cost_per_click, cost_per_conversion, roi, emv, emv_ratio,
       CAST({_half_up_sql("CAST(total_engagement AS HUGEINT) * 100", "CAST(creator_followers AS HUGEINT)", 2)}
            AS DOUBLE) AS follower_engagement_rate,
       CAST({_half_up_sql("CAST(revenue_attributed * 100 AS HUGEINT) * 1000", "CAST(reach AS HUGEINT) * 100", 2)}
            AS DOUBLE) AS revenue_per_1k_reach,
       CAST({_half_up_sql("CAST(link_clicks AS HUGEINT) * 100", "CAST(impressions AS HUGEINT)", 2)} AS DOUBLE)
         AS link_click_rate
FROM ({INFLUENCER_FACT_SQL})
"""

_PAID_SIDES_SQL = f"""
WITH sp AS (
  SELECT date_nk, brand, channel, channel_type AS s_type, brand_tier, spend, impressions, clicks
  FROM ({MARKETING_SPEND_DAILY_SQL}) WHERE channel_type IN ('Paid Social', 'Paid Search')),
se AS (
  SELECT date_nk, brand, traffic_source_l2 AS channel, traffic_source_l1 AS w_type,
         CAST(sum(revenue) AS DECIMAL(28, 2)) AS w_revenue, CAST(sum(transactions) AS BIGINT) AS w_orders,
         count(DISTINCT session_id) AS w_sessions,
         count(DISTINCT CASE WHEN transactions > 0 THEN session_id END) AS w_converting,
         count(*) AS w_rows, count(*) FILTER (WHERE is_engaged_session) AS w_engaged,
         CAST(sum(add_to_carts) AS BIGINT) AS w_carts, CAST(sum(checkouts) AS BIGINT) AS w_checkouts
  FROM ({WEB_SESSIONS_FACT_SQL})
  WHERE traffic_source_l1 IN ('Paid Search', 'Paid Social', 'Paid Shopping')
  GROUP BY date_nk, brand, traffic_source_l2, traffic_source_l1)
SELECT coalesce(sp.date_nk, se.date_nk) AS date_nk, coalesce(sp.brand, se.brand) AS brand,
       coalesce(sp.channel, se.channel) AS channel, coalesce(sp.s_type, se.w_type) AS channel_type, sp.brand_tier,
       sp.spend, sp.impressions, sp.clicks, se.*
FROM sp FULL OUTER JOIN se ON sp.date_nk = se.date_nk AND sp.brand = se.brand AND sp.channel = se.channel
"""

MARKETING_ROAS_SQL = f"""
WITH j AS ({_PAID_SIDES_SQL})
SELECT date_nk, CAST(year(date_nk) AS INTEGER) AS year, CAST(month(date_nk) AS INTEGER) AS month, brand,
       coalesce(brand_tier, '') AS brand_tier, channel, channel_type,
       coalesce(spend, CAST(0 AS DECIMAL(28, 4))) AS spend, coalesce(clicks, 0) AS ad_clicks,
       coalesce(w_sessions, 0) AS sessions, coalesce(w_revenue, CAST(0 AS DECIMAL(28, 2))) AS revenue_attributed,
       coalesce(w_orders, 0) AS orders, coalesce(w_converting, 0) AS converting_sessions,
       {_half_up_sql("CAST(coalesce(w_revenue, 0) * 100 AS HUGEINT) * 100", "CAST(spend * 10000 AS HUGEINT)", 2)}
         AS roas,
       {_half_up_sql("CAST(coalesce(spend, 0) * 10000 AS HUGEINT)", "CAST(w_orders AS HUGEINT) * 10000", 2)}
         AS cost_per_acquisition,
       {_half_up_sql("CAST(coalesce(spend, 0) * 10000 AS HUGEINT)", "CAST(clicks AS HUGEINT) * 10000", 2)}
         AS cost_per_click,
       {_half_up_sql("CAST(coalesce(w_revenue, 0) * 100 AS HUGEINT)", "CAST(w_orders AS HUGEINT) * 100", 2)}
         AS avg_order_value,
       CAST({_half_up_sql("CAST(coalesce(w_converting, 0) AS HUGEINT) * 100", "CAST(w_sessions AS HUGEINT)", 2)}
            AS DOUBLE) AS session_conversion_rate
FROM j
"""

FUNNEL_METRICS_SQL = f"""
WITH j AS ({_PAID_SIDES_SQL})
SELECT date_nk, CAST(year(date_nk) AS INTEGER) AS year, CAST(month(date_nk) AS INTEGER) AS month, brand, channel,
       channel_type, CAST(coalesce(impressions, 0) AS BIGINT) AS f1_impressions,
       CAST(coalesce(clicks, 0) AS BIGINT) AS f2_ad_clicks, coalesce(w_rows, 0) AS f3_sessions,
       coalesce(w_engaged, 0) AS f4_engaged_sessions, coalesce(w_carts, 0) AS f5_add_to_carts,
       coalesce(w_checkouts, 0) AS f6_checkouts, coalesce(w_orders, 0) AS f7_purchases,
       coalesce(w_revenue, CAST(0 AS DECIMAL(28, 2))) AS f8_revenue,
       coalesce(spend, CAST(0 AS DECIMAL(28, 4))) AS spend,
       CAST({_half_up_sql("CAST(coalesce(clicks, 0) AS HUGEINT) * 100", "CAST(impressions AS HUGEINT)", 2)} AS DOUBLE)
         AS click_through_rate,
       CAST({_half_up_sql("CAST(coalesce(w_rows, 0) AS HUGEINT) * 100", "CAST(clicks AS HUGEINT)", 2)} AS DOUBLE)
         AS click_to_session_rate,
       CAST({_half_up_sql("CAST(coalesce(w_carts, 0) AS HUGEINT) * 100", "CAST(w_rows AS HUGEINT)", 2)} AS DOUBLE)
         AS session_to_cart_rate,
       CAST({_half_up_sql("CAST(coalesce(w_checkouts, 0) AS HUGEINT) * 100", "CAST(w_carts AS HUGEINT)", 2)}
            AS DOUBLE) AS cart_to_checkout_rate,
       CAST({_half_up_sql("CAST(coalesce(w_orders, 0) AS HUGEINT) * 100", "CAST(w_checkouts AS HUGEINT)", 2)}
            AS DOUBLE) AS checkout_to_purchase_rate,
       CAST({_half_up_sql("CAST(coalesce(w_orders, 0) AS HUGEINT) * 100", "CAST(impressions AS HUGEINT)", 4)}
            AS DOUBLE) AS overall_conversion_rate
FROM j
"""

# Meta fact at the default run time 2026-06-30 06:00:00.
META_FACT_SQL = f"""
WITH d AS (SELECT campaign_nk, brand AS d_brand, campaign_sk, campaign_type
           FROM ({DIM_CAMPAIGNS_SQL}) WHERE platform = 'Meta Ads')
SELECT md5(campaign_id || '|' || strftime(date_nk, '%Y-%m-%d') || '|' || publisher_platform || '|' || brand)
         AS meta_insight_sk,
       d.campaign_sk, campaign_id, payload->>'$.campaign_name' AS campaign_name, d.campaign_type,
       {_json_text_sql(["objective", "account_id"])}, publisher_platform, date_nk,
       CAST(year(date_nk) AS INTEGER) AS year, CAST(month(date_nk) AS INTEGER) AS month, brand,
       {_BRAND_TIER_SQL} AS brand_tier,
       {_json_cols_sql(["spend", "frequency", "cpc", "cpm", "ctr", "outbound_clicks_ctr"], "DECIMAL(18, 4)")},
       {_json_cols_sql(["impressions", "clicks", "reach", "outbound_clicks", "video_p25_watched",
                        "video_p50_watched", "video_p75_watched", "video_p100_watched"], "BIGINT")},
       ingest_date, TIMESTAMP '2026-06-30 06:00:00' AS dwh_created_at
FROM {_latest_sql('meta', 'campaign_id, publisher_platform')} m
LEFT JOIN d ON m.campaign_id = d.campaign_nk AND m.brand = d.d_brand
"""

# Google fact at the default run time 2026-06-30 06:00:00.
GOOGLE_FACT_SQL = f"""
WITH d AS (SELECT campaign_nk, brand AS d_brand, campaign_sk
           FROM ({DIM_CAMPAIGNS_SQL}) WHERE platform = 'Google Ads'),
g AS (SELECT *, payload->>'$.campaign_name' AS cname, payload->>'$.channel_type' AS ctype
      FROM {_latest_sql('google', 'ad_id, device')})
SELECT md5(ad_id || '|' || strftime(date_nk, '%Y-%m-%d') || '|' || device || '|' || brand) AS google_ad_sk,
       d.campaign_sk, {_json_text_sql(["customer_id", "customer_name"])}, campaign_id,
       cname AS google_ads_campaign_name, payload->>'$.campaign_status' AS campaign_status, ctype AS channel_type,
       CASE WHEN ctype = 'PERFORMANCE_MAX' THEN 'Performance Max'
            WHEN ctype = 'DEMAND_GEN' THEN 'Demand Gen'
            WHEN ctype = 'VIDEO' THEN 'Video / YouTube'
            WHEN ctype = 'SHOPPING' AND contains(cname, 'Smart') THEN 'Smart Shopping'
            WHEN ctype = 'SHOPPING' THEN 'Shopping'
            WHEN contains(cname, 'Branded') THEN 'Branded Search'
            WHEN contains(cname, 'Generic') OR contains(cname, 'NonBranded') THEN 'Generic Search'
            WHEN contains(cname, 'Competitor') THEN 'Competitor Search'
            ELSE 'Other Search' END AS channel_group,
       payload->>'$.ad_group_id' AS ad_group_id, ad_id, device, payload->>'$.ad_network_type' AS ad_network_type,
       date_nk, CAST(year(date_nk) AS INTEGER) AS year, CAST(month(date_nk) AS INTEGER) AS month, brand,
       {_BRAND_TIER_SQL} AS brand_tier,
       {_json_cols_sql(["cost_micros", "impressions", "clicks", "interactions"], "BIGINT")},
       {_json_cols_sql(["spend", "conversions", "conversions_value", "all_conversions", "all_conversions_value"],
                       "DECIMAL(18, 2)")},
       ingest_date, TIMESTAMP '2026-06-30 06:00:00' AS dwh_created_at
FROM g LEFT JOIN d ON g.campaign_id = d.campaign_nk AND g.brand = d.d_brand
"""

_CHANNEL_ROWS_SQL = f"""
  SELECT date_nk, brand, 'Meta Ads' AS channel, 'Paid Social' AS channel_type,
         CAST(sum(TRY_CAST(payload->>'$.spend' AS DECIMAL(18, 4))) AS DECIMAL(28, 4)) AS spend,
         sum(TRY_CAST(payload->>'$.impressions' AS BIGINT)) AS impressions,
         sum(TRY_CAST(payload->>'$.clicks' AS BIGINT)) AS clicks,
         sum(TRY_CAST(payload->>'$.reach' AS BIGINT)) AS reach, 0 AS conversions,
         CAST(0 AS DECIMAL(28, 2)) AS revenue, 0 AS sessions
  FROM {_latest_sql('meta', 'campaign_id, publisher_platform')} GROUP BY date_nk, brand
  UNION ALL
  SELECT date_nk, brand, 'Google Ads', 'Paid Search',
         CAST(sum(TRY_CAST(payload->>'$.spend' AS DECIMAL(18, 2))) AS DECIMAL(28, 4)),
         sum(TRY_CAST(payload->>'$.impressions' AS BIGINT)), sum(TRY_CAST(payload->>'$.clicks' AS BIGINT)), 0,
         CAST({_half_up_sql("CAST(sum(TRY_CAST(payload->>'$.conversions' AS DECIMAL(18, 2))) * 100 AS HUGEINT)",
                            "100", 0)} AS BIGINT),
         CAST(sum(TRY_CAST(payload->>'$.conversions_value' AS DECIMAL(18, 2))) AS DECIMAL(28, 2)), 0
  FROM {_latest_sql('google', 'ad_id, device')} GROUP BY date_nk, brand
  UNION ALL
  SELECT date_nk, brand, 'TikTok Ads', 'Paid Social',
         CAST(sum(TRY_CAST(payload->>'$.spend' AS DECIMAL(18, 4))) AS DECIMAL(28, 4)),
         sum(TRY_CAST(payload->>'$.impressions' AS BIGINT)), sum(TRY_CAST(payload->>'$.clicks' AS BIGINT)),
         sum(TRY_CAST(payload->>'$.reach' AS BIGINT)), sum(TRY_CAST(payload->>'$.conversion' AS BIGINT)),
         CAST(0 AS DECIMAL(28, 2)), 0
  FROM {_latest_sql('tiktok', 'ad_id')} GROUP BY date_nk, brand
  UNION ALL
  SELECT date_nk, brand, 'Email', 'Owned', CAST(0 AS DECIMAL(28, 4)),
         sum(TRY_CAST(payload->>'$.delivered' AS BIGINT)), sum(TRY_CAST(payload->>'$.clicked' AS BIGINT)),
         sum(TRY_CAST(payload->>'$.delivered' AS BIGINT)), sum(TRY_CAST(payload->>'$.converted' AS BIGINT)),
         CAST(sum(TRY_CAST(payload->>'$.revenue' AS DECIMAL(18, 2))) AS DECIMAL(28, 2)), 0
  FROM {_latest_sql('email', 'campaign_id')} GROUP BY date_nk, brand
  UNION ALL
  SELECT date_nk, brand, 'Influencer', 'Earned',
         CAST(sum(TRY_CAST(payload->>'$.cost' AS DECIMAL(18, 2))) AS DECIMAL(28, 4)),
         sum(TRY_CAST(payload->>'$.impressions' AS BIGINT)), sum(TRY_CAST(payload->>'$.link_clicks' AS BIGINT)),
         sum(TRY_CAST(payload->>'$.reach' AS BIGINT)), sum(TRY_CAST(payload->>'$.conversions' AS BIGINT)),
         CAST(sum(TRY_CAST(payload->>'$.revenue_attributed' AS DECIMAL(18, 2))) AS DECIMAL(28, 2)), 0
  FROM (SELECT * FROM (
          SELECT *, row_number() OVER (PARTITION BY payload->>'$.post_id', brand
                                       ORDER BY ingest_date DESC, payload ASC) AS rn
          FROM ({VALID_FEED_SQL}) WHERE feed = 'influencer') WHERE rn = 1)
  GROUP BY date_nk, brand
  UNION ALL
  SELECT date_nk, brand, 'Website (GA4)', 'All Traffic', CAST(0 AS DECIMAL(28, 4)), 0, 0, 0,
         sum(transactions), CAST(sum(revenue) AS DECIMAL(28, 2)), count(*)
  FROM ({WEB_SESSIONS_FACT_SQL}) GROUP BY date_nk, brand
"""

CHANNEL_PERFORMANCE_SQL = f"""
WITH ch AS (SELECT * REPLACE (coalesce(spend, 0) AS spend, coalesce(impressions, 0) AS impressions,
                              coalesce(clicks, 0) AS clicks, coalesce(reach, 0) AS reach,
                              coalesce(conversions, 0) AS conversions, coalesce(revenue, 0) AS revenue)
            FROM ({_CHANNEL_ROWS_SQL}))
SELECT date_nk, CAST(year(date_nk) AS INTEGER) AS year, CAST(month(date_nk) AS INTEGER) AS month, brand,
       {_BRAND_TIER_SQL} AS brand_tier, channel, channel_type, spend,
       CAST(impressions AS BIGINT) AS impressions, CAST(clicks AS BIGINT) AS clicks, CAST(reach AS BIGINT) AS reach,
       CAST(conversions AS BIGINT) AS conversions, revenue, CAST(sessions AS BIGINT) AS sessions,
       {_half_up_sql("CAST(spend * 10000 AS HUGEINT) * 1000", "CAST(impressions AS HUGEINT) * 10000", 2)} AS cpm,
       {_half_up_sql("CAST(spend * 10000 AS HUGEINT)", "CAST(clicks AS HUGEINT) * 10000", 2)} AS cpc,
       {_half_up_sql("CAST(clicks AS HUGEINT) * 100", "CAST(impressions AS HUGEINT)", 4)} AS ctr,
       {_half_up_sql("CAST(conversions AS HUGEINT) * 100", "CAST(clicks AS HUGEINT)", 2)} AS conversion_rate,
       {_half_up_sql("CAST(spend * 10000 AS HUGEINT)", "CAST(conversions AS HUGEINT) * 10000", 2)}
         AS cost_per_conversion,
       {_half_up_sql("CAST(revenue * 100 AS HUGEINT) * 100", "CAST(spend * 10000 AS HUGEINT)", 2)} AS roas
FROM ch
"""

CAMPAIGN_PERFORMANCE_SQL = f"""
WITH u AS (
  SELECT date_nk, brand, campaign_name, campaign_type, 'Meta Ads' AS channel, objective, spend, impressions,
         clicks, reach, CAST(0 AS DECIMAL(28, 2)) AS conv, CAST(0 AS DECIMAL(28, 2)) AS value
  FROM ({META_FACT_SQL})
  UNION ALL
  SELECT date_nk, brand, google_ads_campaign_name, channel_group, 'Google Ads', channel_type, spend, impressions,
         clicks, 0, conversions, conversions_value
  FROM ({GOOGLE_FACT_SQL})
  UNION ALL
  SELECT date_nk, brand, campaign_name, 'TikTok', 'TikTok Ads', objective, spend, impressions, clicks, reach,
         conversion, 0
  FROM ({TIKTOK_FACT_SQL})),
g AS (
  SELECT date_nk, brand, campaign_name, campaign_type, channel, objective,
         CAST(sum(spend) AS DECIMAL(28, 4)) AS spend, CAST(sum(impressions) AS BIGINT) AS impressions,
         CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(reach) AS BIGINT) AS reach,
         CAST({_half_up_sql("CAST(sum(conv) * 100 AS HUGEINT)", "100", 0)} AS BIGINT) AS conversions,
         CAST(sum(value) AS DECIMAL(28, 2)) AS conversions_value
  FROM u GROUP BY date_nk, brand, campaign_name, campaign_type, channel, objective)
SELECT date_nk, CAST(year(date_nk) AS INTEGER) AS year, CAST(month(date_nk) AS INTEGER) AS month, brand,
       {_BRAND_TIER_SQL} AS brand_tier, campaign_name, campaign_type, channel, objective, spend, impressions,
       clicks, reach, conversions, conversions_value,
       {_half_up_sql("CAST(spend * 10000 AS HUGEINT) * 1000", "CAST(impressions AS HUGEINT) * 10000", 2)} AS cpm,
       {_half_up_sql("CAST(spend * 10000 AS HUGEINT)", "CAST(clicks AS HUGEINT) * 10000", 2)} AS cpc,
       {_half_up_sql("CAST(clicks AS HUGEINT) * 100", "CAST(impressions AS HUGEINT)", 4)} AS ctr,
       {_half_up_sql("CAST(conversions AS HUGEINT) * 100", "CAST(clicks AS HUGEINT)", 2)} AS conversion_rate,
       {_half_up_sql("CAST(spend * 10000 AS HUGEINT)", "CAST(conversions AS HUGEINT) * 10000", 2)}
         AS cost_per_conversion,
       {_half_up_sql("CAST(conversions_value * 100 AS HUGEINT) * 100", "CAST(spend * 10000 AS HUGEINT)", 2)}
         AS roas
FROM g
"""

MARKETING_SUMMARY_SQL = f"""
WITH sp AS (
  SELECT date_trunc('month', date_nk) AS month_start, brand,
         CAST(sum(spend) AS DECIMAL(28, 4)) AS total_spend, CAST(sum(impressions) AS BIGINT) AS total_impressions,
         CAST(sum(clicks) AS BIGINT) AS total_clicks,
         CAST(sum(CASE WHEN channel = 'Meta Ads' THEN spend ELSE 0 END) AS DECIMAL(28, 4)) AS meta_spend,
         CAST(sum(CASE WHEN channel = 'Google Ads' THEN spend ELSE 0 END) AS DECIMAL(28, 4)) AS google_spend,
         CAST(sum(CASE WHEN channel = 'TikTok Ads' THEN spend ELSE 0 END) AS DECIMAL(28, 4)) AS tiktok_spend,
         CAST(sum(CASE WHEN channel = 'Email' THEN spend ELSE 0 END) AS DECIMAL(28, 4)) AS email_spend,
         CAST(sum(CASE WHEN channel = 'Influencer' THEN spend ELSE 0 END) AS DECIMAL(28, 4)) AS influencer_spend
  FROM ({MARKETING_SPEND_DAILY_SQL}) GROUP BY 1, 2),
we AS (
  SELECT date_trunc('month', date_nk) AS month_start, brand, CAST(sum(revenue) AS DECIMAL(28, 2)) AS w_revenue,
         CAST(sum(transactions) AS BIGINT) AS w_orders, count(DISTINCT session_id) AS w_sessions,
         count(DISTINCT user_pseudo_id) AS w_visitors,
         count(DISTINCT CASE WHEN transactions > 0 THEN session_id END) AS w_converting
  FROM ({WEB_SESSIONS_FACT_SQL}) GROUP BY 1, 2),
em AS (
  SELECT date_trunc('month', date_nk) AS month_start, brand, CAST(sum(revenue) AS DECIMAL(28, 2)) AS e_revenue,
         CAST(sum(delivered) AS BIGINT) AS e_delivered
  FROM ({EMAIL_FACT_SQL}) GROUP BY 1, 2),
b AS (
  SELECT CAST(sp.month_start AS DATE) AS month_start, sp.brand, sp.total_spend, sp.total_impressions,
         sp.total_clicks, coalesce(we.w_revenue, 0) AS total_revenue, coalesce(we.w_orders, 0) AS total_orders,
         coalesce(we.w_sessions, 0) AS total_sessions, coalesce(we.w_visitors, 0) AS unique_visitors,
         coalesce(em.e_revenue, 0) AS email_revenue, coalesce(em.e_delivered, 0) AS emails_delivered,
         sp.meta_spend, sp.google_spend, sp.tiktok_spend, sp.email_spend, sp.influencer_spend,
         coalesce(we.w_converting, 0) AS converting,
         {_half_up_sql("CAST(coalesce(we.w_revenue, 0) * 100 AS HUGEINT) * 100",
                       "CAST(sp.total_spend * 10000 AS HUGEINT)", 2)} AS roas_dec
  FROM sp LEFT JOIN we ON sp.month_start = we.month_start AND sp.brand = we.brand
          LEFT JOIN em ON sp.month_start = em.month_start AND sp.brand = em.brand)
SELECT month_start, CAST(year(month_start) AS INTEGER) AS year, CAST(month(month_start) AS INTEGER) AS month,
       brand, {_BRAND_TIER_SQL} AS brand_tier, total_spend, total_impressions, total_clicks,
       CAST(total_revenue AS DECIMAL(28, 2)) AS total_revenue, CAST(total_orders AS BIGINT) AS total_orders,
       CAST(total_sessions AS BIGINT) AS total_sessions, CAST(unique_visitors AS BIGINT) AS unique_visitors,
       CAST(email_revenue AS DECIMAL(28, 2)) AS email_revenue, CAST(emails_delivered AS BIGINT) AS emails_delivered,
       meta_spend, google_spend, tiktok_spend, email_spend, influencer_spend,
       CAST({_half_up_sql("CAST(meta_spend * 10000 AS HUGEINT) * 100", "CAST(total_spend * 10000 AS HUGEINT)", 1)}
            AS DOUBLE) AS meta_mix_pct,
       CAST({_half_up_sql("CAST(google_spend * 10000 AS HUGEINT) * 100", "CAST(total_spend * 10000 AS HUGEINT)", 1)}
            AS DOUBLE) AS google_mix_pct,
       CAST({_half_up_sql("CAST(tiktok_spend * 10000 AS HUGEINT) * 100", "CAST(total_spend * 10000 AS HUGEINT)", 1)}
            AS DOUBLE) AS tiktok_mix_pct,
       CAST({_half_up_sql("CAST(influencer_spend * 10000 AS HUGEINT) * 100",
                          "CAST(total_spend * 10000 AS HUGEINT)", 1)} AS DOUBLE) AS influencer_mix_pct,
       CAST(roas_dec AS DOUBLE) AS blended_roas,
       CAST({_half_up_sql("CAST(total_spend * 10000 AS HUGEINT)", "CAST(total_orders AS HUGEINT) * 10000", 2)}
            AS DOUBLE) AS customer_acquisition_cost,
       CAST({_half_up_sql("CAST(total_revenue * 100 AS HUGEINT)", "CAST(total_orders AS HUGEINT) * 100", 2)}
            AS DOUBLE) AS avg_order_value,
       CAST({_half_up_sql("CAST(total_clicks AS HUGEINT) * 100", "CAST(total_impressions AS HUGEINT)", 2)}
            AS DOUBLE) AS blended_ctr,
       CAST({_half_up_sql("CAST(total_spend * 10000 AS HUGEINT)", "CAST(total_clicks AS HUGEINT) * 10000", 2)}
            AS DOUBLE) AS blended_cpc,
       CAST({_half_up_sql("CAST(converting AS HUGEINT) * 100", "CAST(total_sessions AS HUGEINT)", 2)}
            AS DOUBLE) AS site_conversion_rate,
       CAST({_half_up_sql("(CAST(total_spend * 10000 AS HUGEINT) - CAST(lag(total_spend) OVER w * 10000 AS HUGEINT))"
                          " * 100", "CAST(lag(total_spend) OVER w * 10000 AS HUGEINT)", 1)} AS DOUBLE)
         AS spend_mom_growth_pct,
       CAST({_half_up_sql("(CAST(total_revenue * 100 AS HUGEINT) - CAST(lag(total_revenue) OVER w * 100 AS HUGEINT))"
                          " * 100", "CAST(lag(total_revenue) OVER w * 100 AS HUGEINT)", 1)} AS DOUBLE)
         AS revenue_mom_growth_pct,
       CAST({_half_up_sql("(CAST(roas_dec * 100 AS HUGEINT) - CAST(lag(roas_dec) OVER w * 100 AS HUGEINT)) * 100",
                          "CAST(lag(roas_dec) OVER w * 100 AS HUGEINT)", 1)} AS DOUBLE) AS roas_mom_growth_pct
FROM b
WINDOW w AS (PARTITION BY brand ORDER BY month_start)
"""

QUARANTINE_SUMMARY_SQL = """
SELECT feed, ingest_date, count(*) AS total_rows,
       count(*) FILTER (WHERE coalesce(json_valid(payload) AND json_type(payload) = 'OBJECT', false)) AS valid_rows,
       count(*) FILTER (WHERE NOT coalesce(json_valid(payload) AND json_type(payload) = 'OBJECT', false))
         AS quarantined_rows
FROM marketing_feed GROUP BY feed, ingest_date
"""

CHANNEL_GROUPING_RULES_SQL = f"""
WITH g AS ({GOOGLE_FACT_SQL}),
r AS (
  SELECT *, CASE
    WHEN channel_type = 'SEARCH' AND google_ads_campaign_name LIKE '%Branded%' THEN 1
    WHEN channel_type = 'SEARCH' AND google_ads_campaign_name LIKE '%Generic%' THEN 2
    WHEN channel_type = 'SEARCH' AND google_ads_campaign_name LIKE '%NonBranded%' THEN 3
    WHEN channel_type = 'SEARCH' AND google_ads_campaign_name LIKE '%Competitor%' THEN 4
    WHEN channel_type = 'SHOPPING' AND google_ads_campaign_name LIKE '%Standard%' THEN 5
    WHEN channel_type = 'SHOPPING' AND google_ads_campaign_name LIKE '%Smart%' THEN 6
    WHEN channel_type = 'PERFORMANCE_MAX' AND google_ads_campaign_name LIKE '%PMax%' THEN 7
    WHEN channel_type = 'DEMAND_GEN' AND google_ads_campaign_name LIKE '%DemandGen%' THEN 8
    WHEN channel_type = 'VIDEO' AND google_ads_campaign_name LIKE '%Video%' THEN 9
    WHEN channel_type = 'VIDEO' AND google_ads_campaign_name LIKE '%YT%' THEN 10 END AS rule_priority
  FROM g)
SELECT google_ad_sk, ad_id, date_nk, device, brand, channel_type, google_ads_campaign_name,
       ['Branded Search', 'Generic Search', 'Generic Search', 'Competitor Search', 'Shopping', 'Smart Shopping',
        'Performance Max', 'Demand Gen', 'Video / YouTube', 'Video / YouTube'][rule_priority] AS rule_channel_group,
       rule_priority, channel_group AS fact_channel_group
FROM r
"""

CHANNEL_TREE_TOTALS_SQL = f"""
WITH r AS (
  SELECT date_nk, brand, traffic_source_l1 AS l1, traffic_source_l2 AS l2, NULL AS l3, 1 AS sessions,
         transactions AS orders, revenue, 0 AS spend
  FROM ({WEB_SESSIONS_FACT_SQL})
  UNION ALL
  SELECT date_nk, brand, 'Paid Social', 'Meta Ads', replace(lower(publisher_platform), '_', ' '), 0, 0, 0, spend
  FROM ({META_FACT_SQL})
  UNION ALL
  SELECT date_nk, brand, 'Paid Search', 'Google Ads', replace(lower(channel_type), '_', ' '), 0, 0, 0, spend
  FROM ({GOOGLE_FACT_SQL})
  UNION ALL
  SELECT date_nk, brand, 'Paid Social', 'TikTok Ads', NULL, 0, 0, 0, spend FROM ({TIKTOK_FACT_SQL})
  UNION ALL
  SELECT date_nk, brand, 'Influencer', 'Influencer', replace(lower(platform), '_', ' '), 0, 0, 0, cost
  FROM ({INFLUENCER_FACT_SQL})),
n AS (
  SELECT 0 AS level, date_nk, brand, NULL AS l1, NULL AS l2, NULL AS l3, sessions, orders, revenue, spend FROM r
  UNION ALL SELECT 1, date_nk, brand, l1, NULL, NULL, sessions, orders, revenue, spend FROM r
  UNION ALL SELECT 2, date_nk, brand, l1, l2, NULL, sessions, orders, revenue, spend FROM r
  UNION ALL SELECT 3, date_nk, brand, l1, l2, l3, sessions, orders, revenue, spend FROM r WHERE l3 IS NOT NULL)
SELECT CAST(date_trunc('month', date_nk) AS DATE) AS month_start, brand, level, l1 AS channel_l1, l2 AS channel_l2,
       l3 AS channel_l3, CAST(sum(sessions) AS BIGINT) AS sessions, CAST(coalesce(sum(orders), 0) AS BIGINT) AS orders,
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(28,2)) AS revenue,
       CAST(coalesce(sum(spend), 0) AS DECIMAL(28,4)) AS spend
FROM n GROUP BY ALL
"""
