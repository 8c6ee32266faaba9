import os

import pytest

from strata.plans import marketing
from tests.oracle import assert_same

CASES = [
    (marketing.dim_campaigns_query, marketing.DIM_CAMPAIGNS_SQL),
    (marketing.fact_email_query, marketing.EMAIL_FACT_SQL),
    (marketing.marketing_spend_daily_job, marketing.MARKETING_SPEND_DAILY_SQL),
    (marketing.fact_tiktok_query, marketing.TIKTOK_FACT_SQL),
    (marketing.fact_influencer_query, marketing.INFLUENCER_FACT_SQL),
    (marketing.fact_web_sessions_query, marketing.WEB_SESSIONS_FACT_SQL),
    (marketing.email_performance_query, marketing.EMAIL_PERFORMANCE_SQL),
    (marketing.influencer_roi_query, marketing.INFLUENCER_ROI_SQL),
    (marketing.marketing_roas_query, marketing.MARKETING_ROAS_SQL),
    (marketing.funnel_metrics_query, marketing.FUNNEL_METRICS_SQL),
    (marketing.fact_meta_query, marketing.META_FACT_SQL),
    (marketing.fact_google_query, marketing.GOOGLE_FACT_SQL),
    (marketing.channel_performance_query, marketing.CHANNEL_PERFORMANCE_SQL),
    (marketing.campaign_performance_query, marketing.CAMPAIGN_PERFORMANCE_SQL),
    (marketing.marketing_summary_query, marketing.MARKETING_SUMMARY_SQL),
    (marketing.marketing_feed_quarantine_job, marketing.QUARANTINE_SUMMARY_SQL),
    (marketing.channel_grouping_rules_query, marketing.CHANNEL_GROUPING_RULES_SQL),
    (marketing.channel_tree_totals_query, marketing.CHANNEL_TREE_TOTALS_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, data_dir, tables, query, sql):
    folder = os.path.join(data_dir, tables)
    assert_same(query(spark, folder), folder, sql)


@pytest.mark.parametrize("mart", [marketing.marketing_spend_daily, marketing.channel_performance, marketing.marketing_roas,
                                  marketing.funnel_metrics, marketing.marketing_summary])
def test_marts_read_the_feed_table_once(spark, sf0001, mart):
    plan = mart(marketing._facts(spark, sf0001))._jdf.queryExecution().executedPlan().toString()
    assert sum("Scan parquet" in line and "payload" in line for line in plan.splitlines()) == 1


def test_channel_levels_add_up(spark, sf0001):
    facts = marketing._facts(spark, sf0001)
    totals = marketing.channel_tree_totals(facts).groupBy("level").sum("sessions", "spend").collect()
    by_level = {row.level: tuple(row)[1:] for row in totals}
    spend = facts.meta().select("spend").union(facts.google().select("spend")).union(facts.tiktok().select("spend")).union(
        facts.influencer().select("cost")).groupBy().sum("spend").first()[0]
    assert by_level[0] == by_level[1] == by_level[2] == (facts.web().count(), spend)
