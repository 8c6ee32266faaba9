"""Declared payload schemas of the marketing platform exports.

Numbers are read straight from the JSON into their warehouse types: money and
rates as decimals, counts as bigint, ids and names as text.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import types as T

S, L, D = T.StringType(), T.LongType(), T.DoubleType()
D4, D2 = T.DecimalType(18, 4), T.DecimalType(18, 2)


def _schema(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


META = _schema([
    ("campaign_id", S), ("campaign_name", S), ("objective", S), ("account_id", S), ("publisher_platform", S),
    ("spend", D4), ("frequency", D4), ("cpc", D4), ("cpm", D4), ("ctr", D4), ("outbound_clicks_ctr", D4),
    ("impressions", L), ("clicks", L), ("reach", L), ("outbound_clicks", L),
    ("video_p25_watched", L), ("video_p50_watched", L), ("video_p75_watched", L), ("video_p100_watched", L),
])

GOOGLE = _schema([
    ("customer_id", S), ("customer_name", S), ("campaign_id", S), ("campaign_name", S), ("campaign_status", S),
    ("channel_type", S), ("ad_group_id", S), ("ad_id", S), ("device", S), ("ad_network_type", S),
    ("cost_micros", L), ("impressions", L), ("clicks", L), ("interactions", L),
    ("spend", D2), ("conversions", D2), ("conversions_value", D2), ("all_conversions", D2),
    ("all_conversions_value", D2),
    ("video_quartile_p25_rate", D2), ("video_quartile_p50_rate", D2), ("video_quartile_p75_rate", D2),
    ("video_quartile_p100_rate", D2),
])

TIKTOK = _schema([
    ("ad_id", S), ("advertiser_id", S), ("campaign_name", S), ("objective", S),
    ("spend", D4), ("frequency", D4), ("ctr", D4), ("cpc", D4), ("cpm", D4), ("conversion_rate", D4),
    ("cost_per_conversion", D4),
    ("impressions", L), ("clicks", L), ("reach", L), ("conversion", L), ("purchase", L),
    ("video_play_actions", L), ("video_watched_2s", L), ("video_watched_6s", L),
    ("video_views_p25", L), ("video_views_p50", L), ("video_views_p75", L), ("video_views_p100", L),
])

EMAIL = _schema([
    ("campaign_id", S), ("campaign_name", S), ("campaign_type", S), ("subject_line", S), ("send_timestamp", S),
    ("list_size", L), ("delivered", L), ("opened", L), ("unique_opens", L), ("clicked", L), ("unique_clicks", L),
    ("unsubscribed", L), ("bounced", L), ("spam_complaints", L), ("converted", L),
    ("revenue", D2), ("open_rate", D), ("click_rate", D), ("click_to_open_rate", D), ("conversion_rate", D),
    ("revenue_per_email", D),
])

INFLUENCER = _schema([
    ("post_id", S), ("creator_handle", S), ("creator_name", S), ("creator_tier", S), ("platform", S),
    ("content_type", S), ("post_url", S), ("category_promoted", S), ("promo_code", S),
    ("creator_followers", L), ("reach", L), ("impressions", L), ("likes", L), ("comments", L), ("shares", L),
    ("saves", L), ("total_engagement", L), ("link_clicks", L), ("conversions", L),
    ("cost", D2), ("revenue_attributed", D2), ("emv", D2), ("engagement_rate", D),
])

FEED_SCHEMAS = {"meta": META, "google": GOOGLE, "tiktok": TIKTOK, "email": EMAIL, "influencer": INFLUENCER}



class FeedChannel(NamedTuple):
    """The channel a feed reports on, its type in spend and in performance reports,
    and which of the feed's fields hold the measures common to all channels."""
    name: str
    type: str
    owned_type: str
    measures: dict[str, str]


FEED_CHANNELS = {
    "meta": FeedChannel("Meta Ads", "Paid Social", "Paid Social", {
        "spend": "spend", "impressions": "impressions", "clicks": "clicks", "reach": "reach"}),
    "google": FeedChannel("Google Ads", "Paid Search", "Paid Search", {
        "spend": "spend", "impressions": "impressions", "clicks": "clicks", "conversions": "conversions",
        "revenue": "conversions_value"}),
    "tiktok": FeedChannel("TikTok Ads", "Paid Social", "Paid Social", {
        "spend": "spend", "impressions": "impressions", "clicks": "clicks", "reach": "reach",
        "conversions": "conversion"}),
    "email": FeedChannel("Email", "Email", "Owned", {
        "clicks": "clicked", "reach": "delivered", "conversions": "converted", "revenue": "revenue"}),
    "influencer": FeedChannel("Influencer", "Influencer", "Earned", {
        "spend": "cost", "impressions": "impressions", "clicks": "link_clicks", "reach": "reach",
        "conversions": "conversions", "revenue": "revenue_attributed"}),
}

# Campaign type from the campaign name: first case-sensitive substring match, in order.
CAMPAIGN_TYPE_RULES = [
    ("Branded", "Brand"), ("Generic", "Generic"), ("NonBranded", "Generic"), ("Shopping", "Shopping"),
    ("PMax", "Performance Max"), ("DPA", "Dynamic Product Ads"), ("Retargeting", "Retargeting"),
    ("Lookalike", "Prospecting"), ("Prospecting", "Prospecting"), ("Awareness", "Awareness"),
    ("Video", "Video"), ("DemandGen", "Demand Gen"), ("Engagement", "Engagement"), ("SparkAds", "Spark Ads"),
    ("BlackFriday", "Promotional"), ("Sale", "Promotional"), ("Payday", "Promotional"),
]

# Google channel group, first match: (channel_type or None, name substring or None, group).
GOOGLE_CHANNEL_GROUPS = [
    ("PERFORMANCE_MAX", None, "Performance Max"),
    ("DEMAND_GEN", None, "Demand Gen"),
    ("VIDEO", None, "Video / YouTube"),
    ("SHOPPING", "Smart", "Smart Shopping"),
    ("SHOPPING", None, "Shopping"),
    (None, "Branded", "Branded Search"),
    (None, "Generic", "Generic Search"),
    (None, "NonBranded", "Generic Search"),
    (None, "Competitor", "Competitor Search"),
]
GOOGLE_DEFAULT_GROUP = "Other Search"

# Channel-grouping rule table for Google rows: (channel_type, LIKE pattern, group), first match wins.
CHANNEL_GROUPING_RULES = [
    ("SEARCH", "%Branded%", "Branded Search"),
    ("SEARCH", "%Generic%", "Generic Search"),
    ("SEARCH", "%NonBranded%", "Generic Search"),
    ("SEARCH", "%Competitor%", "Competitor Search"),
    ("SHOPPING", "%Standard%", "Shopping"),
    ("SHOPPING", "%Smart%", "Smart Shopping"),
    ("PERFORMANCE_MAX", "%PMax%", "Performance Max"),
    ("DEMAND_GEN", "%DemandGen%", "Demand Gen"),
    ("VIDEO", "%Video%", "Video / YouTube"),
    ("VIDEO", "%YT%", "Video / YouTube"),
]

# Marketing channel hierarchy: (level 1 channel type, level 2 platform, level 3 sub-channel, source system).
MARKETING_CHANNELS = [
    ("Paid Social", "Meta Ads", "Facebook", "meta_ads"),
    ("Paid Social", "Meta Ads", "Instagram", "meta_ads"),
    ("Paid Social", "Meta Ads", "Audience Network", "meta_ads"),
    ("Paid Social", "TikTok Ads", "TikTok", "tiktok_ads"),
    ("Paid Search", "Google Ads", "Search", "google_ads"),
    ("Paid Search", "Google Ads", "Shopping", "google_ads"),
    ("Paid Search", "Google Ads", "Performance Max", "google_ads"),
    ("Paid Search", "Google Ads", "Demand Gen", "google_ads"),
    ("Paid Search", "Google Ads", "Video", "google_ads"),
    ("Paid Search", "Google Ads", "Display", "google_ads"),
    ("Email", "Email / CRM", "Promotional", "email"),
    ("Email", "Email / CRM", "Automated", "email"),
    ("Email", "Email / CRM", "Transactional", "email"),
    ("Influencer", "Influencer", "Instagram", "influencer"),
    ("Influencer", "Influencer", "TikTok", "influencer"),
    ("Influencer", "Influencer", "YouTube", "influencer"),
    ("Organic Search", "Google Organic", "SEO", "ga4"),
    ("Direct", "Direct", "Direct", "ga4"),
    ("Referral", "Affiliates", "Affiliate", "ga4"),
    ("Organic Social", "Social Organic", "Pinterest", "ga4"),
]

# Web traffic (source, medium) to (level 1, level 2).
UTM_SOURCES = [
    ("google", "cpc", "Paid Search", "Google Ads"),
    ("google", "organic", "Organic Search", "Google Organic"),
    ("google", "shopping", "Paid Shopping", "Google Shopping"),
    ("bing", "cpc", "Paid Search", "Microsoft Ads"),
    ("facebook", "cpc", "Paid Social", "Meta Ads"),
    ("instagram", "cpc", "Paid Social", "Meta Ads"),
    ("tiktok", "cpc", "Paid Social", "TikTok Ads"),
    ("email", "email", "Email", "Email / CRM"),
    ("(direct)", "(none)", "Direct", "Direct"),
    ("affiliate", "referral", "Affiliates", "Affiliate Partners"),
    ("pinterest", "referral", "Organic Social", "Pinterest"),
    ("youtube", "video", "Video", "YouTube"),
    ("influencer", "referral", "Influencer", "Influencer"),
]
