"""Reference SQL (DuckDB dialect) stating what the jobs return, used by the tests.

The statements read the landed tables as views named after them (ad_rows, holidays,
web_rows, budget_requests, analyst_questions) and restate each job's definition
independently of the Spark code.  Only jobs whose result SQL can state exactly are
here; model-based, text and side-effect jobs are tested by laws and fixtures instead.
"""

# Shared steps: the clean ad fact (latest fetch per grain) and the holiday dimension.
AD_FACT_CTE = r"""
cleaned AS (
  SELECT fetched_at,
    CASE WHEN regexp_full_match(segment_date, '\d{4}-\d{2}-\d{2}')
         THEN CAST(try_strptime(segment_date, '%Y-%m-%d') AS DATE) END AS Date,
    coalesce(campaign_id, 0) AS CampaignId,
    CASE WHEN campaign_name IS NULL OR campaign_name = '' THEN 'UNKNOWN' ELSE campaign_name END AS Campaign,
    CASE WHEN channel_type IS NULL OR channel_type = '' THEN 'UNKNOWN' ELSE channel_type END AS Channel,
    coalesce(ad_group_id, 0) AS AdGroupId,
    CASE WHEN ad_group_name IS NULL OR ad_group_name = '' THEN 'UNKNOWN' ELSE ad_group_name END AS AdGroup,
    coalesce(impressions, 0) AS Impressions, coalesce(clicks, 0) AS Clicks,
    coalesce(conversions, 0.0) AS Conversions, coalesce(conversions_value, 0.0) AS ConversionValue,
    coalesce(cost_micros, 0) / 1e6 AS Spend
  FROM ad_rows),
latest AS (
  SELECT * FROM cleaned WHERE Date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY Date, CampaignId, AdGroupId
      ORDER BY fetched_at DESC, Campaign DESC, Channel DESC, AdGroup DESC, Impressions DESC, Clicks DESC,
               Conversions DESC, ConversionValue DESC, Spend DESC) = 1),
named AS (
  SELECT *, regexp_replace(AdGroup, '^\s+|\s+$', '', 'g') AS n, lower(Campaign) AS lc FROM latest),
fact AS (
  SELECT Date, CampaignId, Campaign, Channel, AdGroupId, AdGroup, Impressions, Clicks, Conversions,
    ConversionValue, Spend,
    CASE WHEN n = '' THEN 'UNKNOWN'
         WHEN strpos(n, '|') > 0 THEN regexp_replace(split_part(n, '|', 1), '^\s+|\s+$', '', 'g')
         ELSE regexp_extract(n, '^(\S+)', 1) END AS Category,
    CASE WHEN n = '' THEN 'UNKNOWN'
         WHEN strpos(n, '|') > 0 THEN regexp_replace(substr(n, strpos(n, '|') + 1), '^\s+|\s+$', '', 'g')
         ELSE n END AS ProductGroup,
    CASE WHEN contains(lc, 'brand') OR contains(lc, 'marka') OR contains(lc, 'branded') THEN 'Brand'
         WHEN contains(lc, 'shopping') OR contains(lc, 'pla') OR contains(lc, 'alisveris')
              OR contains(lc, 'alışveriş') THEN 'Shopping'
         WHEN contains(lc, 'pmax') OR contains(lc, 'performance max') OR contains(lc, 'performans max')
              THEN 'Performance Max'
         ELSE 'Generic' END AS CampaignType
  FROM named)"""

HOLIDAY_CTE = r"""
hol AS (
  SELECT holiday_date AS HolidayDate, holiday_name AS HolidayName FROM holidays
  QUALIFY row_number() OVER (PARTITION BY holiday_date ORDER BY priority DESC, holiday_name ASC) = 1),
days AS (SELECT DISTINCT Date FROM fact),
cal AS (
  SELECT d.Date,
    CAST(isodow(d.Date) - 1 AS INT) AS DayOfWeek, CAST(dayofmonth(d.Date) AS INT) AS DayOfMonth,
    CAST(month(d.Date) AS INT) AS MonthNum, CAST(weekofyear(d.Date) AS INT) AS WeekOfYear,
    CASE WHEN isodow(d.Date) >= 6 THEN 1 ELSE 0 END AS IsWeekend, CAST(quarter(d.Date) AS INT) AS Quarter,
    CAST(year(d.Date) AS INT) AS Year,
    CASE WHEN h.HolidayDate IS NOT NULL THEN 1 ELSE 0 END AS IsHoliday,
    coalesce(h.HolidayName, '') AS HolidayName,
    CASE WHEN h.HolidayDate IS NOT NULL THEN 0 ELSE coalesce((SELECT min(datediff('day', d.Date, x.HolidayDate))
         FROM hol x WHERE x.HolidayDate > d.Date AND x.HolidayDate <= d.Date + 7), 0) END AS DaysToHoliday,
    CASE WHEN h.HolidayDate IS NOT NULL THEN 0 ELSE coalesce((SELECT min(datediff('day', x.HolidayDate, d.Date))
         FROM hol x WHERE x.HolidayDate < d.Date AND x.HolidayDate >= d.Date - 2), 0) END AS DaysAfterHoliday,
    CASE WHEN month(d.Date) IN (12, 1, 2) THEN 'Winter' WHEN month(d.Date) IN (3, 4, 5) THEN 'Spring'
         WHEN month(d.Date) IN (6, 7, 8) THEN 'Summer' ELSE 'Autumn' END AS Season
  FROM days d LEFT JOIN hol h ON h.HolidayDate = d.Date),
calx AS (
  SELECT *, CASE WHEN DaysToHoliday > 0 THEN 1 ELSE 0 END AS IsPreHoliday,
    CASE WHEN DaysAfterHoliday > 0 THEN 1 ELSE 0 END AS IsPostHoliday,
    CASE Season WHEN 'Winter' THEN 1.15 WHEN 'Spring' THEN 1.05 WHEN 'Summer' THEN 0.95 ELSE 1.10 END
      AS SeasonROASMultiplier
  FROM cal),
calendar AS (
  SELECT *, SeasonROASMultiplier * CASE WHEN IsHoliday = 1 THEN 1.20 WHEN IsPreHoliday = 1 THEN 1.20
      WHEN IsPostHoliday = 1 THEN 0.95 ELSE 1.0 END AS ExpectedROASMultiplier FROM calx),
fcal AS (SELECT f.*, c.* EXCLUDE (Date) FROM fact f JOIN calendar c USING (Date))"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


def _kpis(prefix: str = "") -> str:
    return f"""
    CASE WHEN {prefix}Impressions = 0 THEN 0.0 ELSE {prefix}Clicks / {prefix}Impressions END AS CTR,
    CASE WHEN {prefix}Clicks = 0 THEN 0.0 ELSE {prefix}Spend / {prefix}Clicks END AS CPC,
    CASE WHEN {prefix}Clicks = 0 THEN 0.0 ELSE {prefix}Conversions / {prefix}Clicks END AS ConvRate,
    CASE WHEN {prefix}Conversions = 0 THEN 0.0 ELSE {prefix}Spend / {prefix}Conversions END AS CPA,
    CASE WHEN {prefix}Spend = 0 THEN 0.0 ELSE {prefix}ConversionValue / {prefix}Spend END AS ROAS,
    {prefix}ConversionValue - {prefix}Spend AS Profit"""


def _summary(keys: str, source: str = "fact") -> str:
    return f"""
SELECT {keys}, Impressions, Clicks, Spend, Conversions, ConversionValue, {_kpis()}
FROM (SELECT {keys}, sum(Impressions) AS Impressions, sum(Clicks) AS Clicks, sum(Spend) AS Spend,
             sum(Conversions) AS Conversions, sum(ConversionValue) AS ConversionValue
      FROM {source} GROUP BY ALL)"""


ADS_FACT_LOAD_SQL = _with(AD_FACT_CTE) + " SELECT * FROM fact"

ADGROUP_SPLIT_SQL = r"""
WITH names AS (SELECT DISTINCT CASE WHEN ad_group_name IS NULL OR ad_group_name = '' THEN 'UNKNOWN'
                                    ELSE ad_group_name END AS AdGroup FROM ad_rows),
n AS (SELECT AdGroup, regexp_replace(AdGroup, '^\s+|\s+$', '', 'g') AS n FROM names)
SELECT AdGroup,
  CASE WHEN n = '' THEN 'UNKNOWN' WHEN strpos(n, '|') > 0
       THEN regexp_replace(split_part(n, '|', 1), '^\s+|\s+$', '', 'g') ELSE regexp_extract(n, '^(\S+)', 1) END
    AS Category,
  CASE WHEN n = '' THEN 'UNKNOWN' WHEN strpos(n, '|') > 0
       THEN regexp_replace(substr(n, strpos(n, '|') + 1), '^\s+|\s+$', '', 'g') ELSE n END AS ProductGroup
FROM n"""

CAMPAIGN_TYPE_SQL = r"""
WITH names AS (SELECT DISTINCT CASE WHEN campaign_name IS NULL OR campaign_name = '' THEN 'UNKNOWN'
                                    ELSE campaign_name END AS Campaign FROM ad_rows)
SELECT Campaign,
  CASE WHEN contains(lower(Campaign), 'brand') OR contains(lower(Campaign), 'marka') THEN 'Brand'
       WHEN contains(lower(Campaign), 'shopping') OR contains(lower(Campaign), 'pla')
            OR contains(lower(Campaign), 'alisveris') OR contains(lower(Campaign), 'alışveriş') THEN 'Shopping'
       WHEN contains(lower(Campaign), 'pmax') OR contains(lower(Campaign), 'performance max')
            OR contains(lower(Campaign), 'performans max') THEN 'Performance Max'
       ELSE 'Generic' END AS CampaignType
FROM names"""

HOLIDAY_CALENDAR_SQL = """
SELECT holiday_date AS HolidayDate, holiday_name AS HolidayName FROM holidays
QUALIFY row_number() OVER (PARTITION BY holiday_date ORDER BY priority DESC, holiday_name ASC) = 1"""

WEB_ANALYTICS_LOAD_SQL = r"""
WITH t AS (
  SELECT CASE WHEN regexp_full_match(report_date, '\d{8}') THEN CAST(try_strptime(report_date, '%Y%m%d') AS DATE)
         END AS Date,
    CASE WHEN s1 IS NULL OR s1 = '' OR lower(s1) = '(not set)' THEN 'UNKNOWN' ELSE s1 END AS Campaign,
    CASE WHEN s2 IS NULL OR s2 = '' OR lower(s2) = '(not set)' THEN 'UNKNOWN' ELSE s2 END AS SourceMedium,
    n1 AS Sessions, n2 AS TotalUsers, n3 AS EngagedSessions, n4 AS Purchases, n5 AS PurchaseRevenue
  FROM (SELECT report_date,
          regexp_replace(session_campaign_name, '^\s+|\s+$', '', 'g') AS s1,
          regexp_replace(session_source_medium, '^\s+|\s+$', '', 'g') AS s2,
          coalesce(CASE WHEN isfinite(TRY_CAST(trim(sessions) AS DOUBLE)) THEN TRY_CAST(trim(sessions) AS DOUBLE) END, 0) AS n1,
          coalesce(CASE WHEN isfinite(TRY_CAST(trim(total_users) AS DOUBLE)) THEN TRY_CAST(trim(total_users) AS DOUBLE) END, 0) AS n2,
          coalesce(CASE WHEN isfinite(TRY_CAST(trim(engaged_sessions) AS DOUBLE)) THEN TRY_CAST(trim(engaged_sessions) AS DOUBLE) END, 0) AS n3,
          coalesce(CASE WHEN isfinite(TRY_CAST(trim(ecommerce_purchases) AS DOUBLE)) THEN TRY_CAST(trim(ecommerce_purchases) AS DOUBLE) END, 0) AS n4,
          coalesce(CASE WHEN isfinite(TRY_CAST(trim(purchase_revenue) AS DOUBLE)) THEN TRY_CAST(trim(purchase_revenue) AS DOUBLE) END, 0) AS n5
        FROM web_rows))
SELECT Date, Campaign, SourceMedium, sum(Sessions) AS Sessions, sum(TotalUsers) AS TotalUsers,
  sum(EngagedSessions) AS EngagedSessions, sum(Purchases) AS Purchases, sum(PurchaseRevenue) AS PurchaseRevenue,
  CASE WHEN sum(Sessions) > 0 THEN sum(Purchases) / sum(Sessions) ELSE 0.0 END AS GA4ConversionRate,
  CASE WHEN sum(Sessions) > 0 THEN sum(PurchaseRevenue) / sum(Sessions) ELSE 0.0 END AS GA4RevenuePerSession,
  CASE WHEN sum(Sessions) > 0 THEN sum(EngagedSessions) / sum(Sessions) ELSE 0.0 END AS EngagementRate
FROM t WHERE Date IS NOT NULL GROUP BY Date, Campaign, SourceMedium"""

AD_ROWS_QUALITY_SQL = r"""
WITH d AS (SELECT *, CASE WHEN regexp_full_match(segment_date, '\d{4}-\d{2}-\d{2}')
                          THEN CAST(try_strptime(segment_date, '%Y-%m-%d') AS DATE) END AS _d FROM ad_rows),
g AS (SELECT count(*) - 1 AS extra FROM ad_rows GROUP BY fetched_at, segment_date, campaign_id, campaign_name,
        channel_type, ad_group_id, ad_group_name, impressions, clicks, conversions, conversions_value, cost_micros),
k AS (SELECT fetched_at, max(fetched_at) OVER (PARTITION BY _d, coalesce(campaign_id, 0), coalesce(ad_group_id, 0))
             AS latest FROM d WHERE _d IS NOT NULL)
SELECT * FROM (VALUES
  ('invalid_date', (SELECT count(*) FROM d WHERE _d IS NULL)),
  ('missing_campaign_id', (SELECT count(*) FROM ad_rows WHERE campaign_id IS NULL)),
  ('missing_ad_group_id', (SELECT count(*) FROM ad_rows WHERE ad_group_id IS NULL)),
  ('missing_campaign_name', (SELECT count(*) FROM ad_rows WHERE campaign_name IS NULL OR campaign_name = '')),
  ('missing_measure', (SELECT count(*) FROM ad_rows WHERE impressions IS NULL OR clicks IS NULL
       OR conversions IS NULL OR conversions_value IS NULL OR cost_micros IS NULL)),
  ('repeated_row', (SELECT coalesce(sum(extra), 0) FROM g)),
  ('superseded', (SELECT count(*) FROM k WHERE fetched_at < latest))) AS t(Problem, Rows)"""

CALENDAR_FEATURES_SQL = _with(AD_FACT_CTE, HOLIDAY_CTE) + " SELECT * FROM calendar"

KPI_FEATURES_SQL = _with(AD_FACT_CTE) + f" SELECT Date, CampaignId, AdGroupId, {_kpis()} FROM fact"

CATEGORY_SUMMARY_SQL = _with(AD_FACT_CTE, HOLIDAY_CTE) + _summary("Category, Season", "fcal")

PRODUCT_SUMMARY_SQL = _with(AD_FACT_CTE) + _summary("Category, ProductGroup, Campaign")

HOLIDAY_IMPACT_SQL = _with(AD_FACT_CTE, HOLIDAY_CTE) + """
SELECT IsHoliday, IsPreHoliday, Spend, Conversions, ConversionValue, DayCount,
  CASE WHEN DayCount = 0 THEN NULL ELSE Spend / DayCount END AS AvgDailySpend,
  CASE WHEN DayCount = 0 THEN NULL ELSE ConversionValue / DayCount END AS AvgDailyRevenue,
  CASE WHEN Spend = 0 THEN NULL ELSE ConversionValue / Spend END AS ROAS,
  CASE WHEN IsHoliday = 1 THEN 'Holiday' WHEN IsPreHoliday = 1 THEN 'Pre-Holiday' ELSE 'Normal Day' END AS PeriodLabel
FROM (SELECT IsHoliday, IsPreHoliday, sum(Spend) AS Spend, sum(Conversions) AS Conversions,
        sum(ConversionValue) AS ConversionValue, count(DISTINCT Date) AS DayCount FROM fcal GROUP BY ALL)"""

DAILY_REPORT_SQL = _with(AD_FACT_CTE, HOLIDAY_CTE) + """
SELECT s.*, (SELECT strftime(min(Date), '%Y-%m-%d') FROM fact) AS AnalysisStartDate,
  (SELECT strftime(max(Date), '%Y-%m-%d') FROM fact) AS AnalysisEndDate
FROM (""" + _summary("Date, Campaign, Channel, Category, IsHoliday, HolidayName, Season", "fcal") + ") s"

WEEKLY_REPORT_SQL = _with(AD_FACT_CTE, HOLIDAY_CTE) + ", wk AS (SELECT *, strftime(Date - CAST(isodow(Date) - 1 AS INT), '%Y-%m-%d') || '/' || strftime(Date - CAST(isodow(Date) - 1 AS INT) + 6, '%Y-%m-%d') AS Week FROM fcal)" + _summary(
    "Week, Campaign, Channel, Category, Season", "wk")

MONTHLY_REPORT_SQL = _with(AD_FACT_CTE, HOLIDAY_CTE) + ", mo AS (SELECT *, strftime(Date, '%Y-%m') AS Month FROM fcal)" + _summary(
    "Month, Campaign, Channel, Category, Season", "mo")

ZERO_ACTIVITY_REPORT_SQL = _with(AD_FACT_CTE) + """
SELECT *, CASE WHEN TotalImpressions = 0 THEN 'Zero Impressions' ELSE 'Zero Clicks' END AS IssueType,
  'Review campaign targeting, bids, and ad approvals.' AS Recommendation
FROM (SELECT CampaignId, Campaign, Channel, sum(Impressions) AS TotalImpressions, sum(Clicks) AS TotalClicks,
        sum(Spend) AS TotalSpend, sum(Conversions) AS TotalConversions FROM fact GROUP BY ALL)
WHERE TotalImpressions = 0 OR TotalClicks = 0"""

RULE_BASED_FALLBACK_SQL = _with(AD_FACT_CTE) + """,
g AS (SELECT CampaignId, Campaign, Channel, Category, ProductGroup, sum(Spend) AS Spend,
        sum(Conversions) AS Conversions, sum(ConversionValue) AS ConversionValue FROM fact GROUP BY ALL),
k AS (SELECT *, CASE WHEN Spend = 0 THEN 0.0 ELSE ConversionValue / Spend END AS ROAS,
        CASE WHEN Spend = 0 THEN 0.0 ELSE ConversionValue - Spend END AS Profit FROM g)
SELECT *, CASE WHEN Spend <= 0 THEN 'Review' WHEN Conversions <= 0 THEN 'Pause / Review'
    WHEN ROAS >= 1.1 * 3.0 AND Profit > 0 THEN 'Maintain / Slight Increase'
    WHEN ROAS < 0.9 * 3.0 OR Profit < 0 THEN 'Reduce Budget' ELSE 'Maintain' END AS RecommendedAction,
  Spend AS CurrentSpend, Spend AS RecommendedBudget, 'Low' AS ConfidenceLevel,
  'Rule-based fallback' AS DecisionBasis
FROM k"""

REFERENCE_BENCHMARKS_SQL = _with(AD_FACT_CTE) + """,
g AS (SELECT CampaignType, Channel, Category, ProductGroup, sum(Spend) AS TotalSpend, sum(Clicks) AS TotalClicks,
        sum(Conversions) AS TotalConversions, sum(ConversionValue) AS TotalRevenue,
        count(DISTINCT Date) AS DataDays FROM fact GROUP BY ALL),
k AS (SELECT *, CASE WHEN TotalSpend = 0 THEN 0.0 ELSE TotalRevenue / TotalSpend END AS ROAS,
        CASE WHEN TotalConversions = 0 THEN 0.0 ELSE TotalSpend / TotalConversions END AS CPA,
        CASE WHEN TotalClicks = 0 THEN 0.0 ELSE TotalConversions / TotalClicks END AS ConversionRate,
        CASE WHEN DataDays = 0 THEN 0.0 ELSE TotalSpend / DataDays END AS AverageDailySpend FROM g)
SELECT *, 0.45 * ROAS + 0.30 * ln(1 + TotalRevenue) + 0.15 * ln(1 + TotalConversions) + 0.10 * ln(1 + DataDays)
  AS ReferenceScore FROM k"""

CAMPAIGN_NAME_CONFLICTS_SQL = _with(AD_FACT_CTE) + """
SELECT Campaign, count(DISTINCT CampaignId) AS IdCount, count(*) AS Rows FROM fact GROUP BY Campaign
HAVING count(DISTINCT CampaignId) >= 2"""

CHANNEL_LABELS_SQL = _with(AD_FACT_CTE) + """
SELECT Channel,
  CASE Channel WHEN '2' THEN 'Google Search (2)' WHEN '3' THEN 'Google Display Network (3)'
    WHEN '6' THEN 'YouTube (6)' ELSE Channel END AS Label,
  CASE Channel WHEN '2' THEN 'Google Arama (2)' WHEN '3' THEN 'Google Görüntülü Reklam Ağı (3)'
    WHEN '6' THEN 'YouTube (6)' ELSE Channel END AS LabelTr
FROM (SELECT DISTINCT Channel FROM fact)"""

FILTER_OPTIONS_SQL = _with(AD_FACT_CTE) + """,
v AS (SELECT DISTINCT 'Campaign' AS Dimension, Campaign AS Value FROM fact
      UNION SELECT DISTINCT 'Category', Category FROM fact
      UNION SELECT DISTINCT 'Channel', Channel FROM fact)
SELECT Dimension, Value, CAST(row_number() OVER (PARTITION BY Dimension ORDER BY Value) AS INT)
  AS Position FROM v WHERE Value IS NOT NULL"""

KPI_TOTALS_SQL = _with(AD_FACT_CTE) + """
SELECT Spend, Revenue, Conversions, Revenue - Spend AS Profit, Clicks, Impressions,
  CASE WHEN Spend = 0 THEN 0.0 ELSE Revenue / Spend END AS ROAS,
  CASE WHEN Conversions = 0 THEN 0.0 ELSE Spend / Conversions END AS CPA,
  CASE WHEN Clicks = 0 THEN 0.0 ELSE Conversions / Clicks END AS ConversionRate,
  CASE WHEN Impressions = 0 THEN 0.0 ELSE Clicks / Impressions END AS CTR
FROM (SELECT sum(Spend) AS Spend, sum(ConversionValue) AS Revenue, sum(Conversions) AS Conversions,
        sum(Clicks) AS Clicks, sum(Impressions) AS Impressions FROM fact)"""

DAILY_TREND_SQL = _with(AD_FACT_CTE) + """,
d AS (SELECT Date, sum(Spend) AS Spend, sum(ConversionValue) AS Revenue, sum(Conversions) AS Conversions,
        sum(Clicks) AS Clicks, sum(Impressions) AS Impressions FROM fact GROUP BY Date)
SELECT Date, Spend, Revenue, Conversions, Clicks, Impressions, Revenue - Spend AS Profit,
  CASE WHEN Spend = 0 THEN 0.0 ELSE Revenue / Spend END AS ROAS,
  CASE WHEN Conversions = 0 THEN 0.0 ELSE Spend / Conversions END AS CPA,
  CASE WHEN Clicks = 0 THEN 0.0 ELSE Conversions / Clicks END AS ConversionRate,
  CASE WHEN Impressions = 0 THEN 0.0 ELSE Clicks / Impressions END AS CTR,
  avg(Revenue) OVER w7 AS RevenueMA7, avg(Spend) OVER w7 AS SpendMA7,
  avg(Revenue) OVER w30 AS RevenueMA30, avg(Spend) OVER w30 AS SpendMA30,
  CASE WHEN sum(Spend) OVER w7 > 0 THEN sum(Revenue) OVER w7 / sum(Spend) OVER w7 ELSE 0.0 END AS ROASMA7,
  CASE WHEN sum(Spend) OVER w30 > 0 THEN sum(Revenue) OVER w30 / sum(Spend) OVER w30 ELSE 0.0 END AS ROASMA30
FROM d WINDOW w7 AS (ORDER BY Date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
              w30 AS (ORDER BY Date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)"""


def _campaign_aggregate(where: str = "TRUE") -> str:
    return f"""
ca_src AS (SELECT * FROM fact WHERE {where}),
ca_tot AS (SELECT Campaign, sum(Spend) AS Spend, sum(ConversionValue) AS Revenue, sum(Conversions) AS Conversions,
             sum(Clicks) AS Clicks, sum(Impressions) AS Impressions FROM ca_src GROUP BY Campaign),
ca_ch AS (SELECT Campaign, Channel FROM (SELECT Campaign, Channel, sum(Spend) AS s FROM ca_src GROUP BY ALL)
          QUALIFY row_number() OVER (PARTITION BY Campaign ORDER BY s DESC, Channel ASC) = 1),
ca_cat AS (SELECT Campaign, Category FROM (SELECT Campaign, Category, sum(Spend) AS s FROM ca_src GROUP BY ALL)
           QUALIFY row_number() OVER (PARTITION BY Campaign ORDER BY s DESC, Category ASC) = 1),
ca AS (SELECT t.*, t.Revenue - t.Spend AS Profit, ch.Channel, cat.Category,
         CASE WHEN t.Spend = 0 THEN 0.0 ELSE t.Revenue / t.Spend END AS ROAS,
         CASE WHEN t.Conversions = 0 THEN 0.0 ELSE t.Spend / t.Conversions END AS CPA,
         CASE WHEN t.Impressions = 0 THEN 0.0 ELSE t.Clicks / t.Impressions END AS CTR
       FROM ca_tot t JOIN ca_ch ch USING (Campaign) JOIN ca_cat cat USING (Campaign))"""


CAMPAIGN_AGGREGATE_SQL = _with(AD_FACT_CTE, _campaign_aggregate()) + """
SELECT Campaign, Spend, Revenue, Conversions, Clicks, Impressions, Profit, Channel, Category, ROAS, CPA, CTR,
  ROAS - 3.0 AS ROASGap,
  CASE WHEN ROAS > 1.10 * 3.0 THEN 'Above Target' WHEN ROAS >= 0.90 * 3.0 THEN 'On Target' ELSE 'Below Target' END
    AS TargetStatus
FROM ca"""

ROAS_TARGET_GAP_SQL = _with(AD_FACT_CTE) + """
SELECT CampaignId, ROAS, 3.0 AS TargetROAS, ROAS - 3.0 AS ROASGap, (ROAS - 3.0) / 3.0 * 100 AS ROASGapPct,
  CASE WHEN ROAS >= 1.10 * 3.0 THEN 'Above Target' WHEN ROAS >= 0.90 * 3.0 THEN 'On Target' ELSE 'Below Target' END
    AS ROASStatus
FROM (SELECT CampaignId, CASE WHEN sum(Spend) = 0 THEN 0.0 ELSE sum(ConversionValue) / sum(Spend) END AS ROAS
      FROM fact GROUP BY CampaignId)"""

DATA_COVERAGE_SQL = _with(AD_FACT_CTE) + """
SELECT min(Date) AS FirstDate, max(Date) AS LastDate, count(DISTINCT Date) AS DataDays,
  CAST(181 AS BIGINT) AS SelectedDays,
  count(DISTINCT Date) FILTER (WHERE Date BETWEEN DATE '2026-01-01' AND DATE '2026-06-30') AS AvailableDays,
  least(greatest(count(DISTINCT Date) FILTER (WHERE Date BETWEEN DATE '2026-01-01' AND DATE '2026-06-30') / 181.0,
    0.0), 1.0) AS Coverage,
  least(greatest(count(DISTINCT Date) FILTER (WHERE Date BETWEEN DATE '2026-01-01' AND DATE '2026-06-30') / 181.0,
    0.0), 1.0) >= 0.80 AS Sufficient,
  CAST(greatest(datediff('day', max(Date), DATE '2026-07-15'), 0) AS BIGINT) AS DataAgeDays
FROM fact"""

CAMPAIGN_PERIOD_COMPARISON_SQL = _with(AD_FACT_CTE) + """,
c AS (SELECT CampaignId, Campaign, sum(Spend) AS CurrentSpend, sum(Conversions) AS CurrentConversions,
        sum(ConversionValue) AS CurrentRevenue FROM fact
      WHERE Date BETWEEN DATE '2026-04-01' AND DATE '2026-06-30' GROUP BY ALL),
p AS (SELECT CampaignId, Campaign, sum(Spend) AS PreviousSpend, sum(Conversions) AS PreviousConversions,
        sum(ConversionValue) AS PreviousRevenue FROM fact
      WHERE Date BETWEEN DATE '2026-01-01' AND DATE '2026-03-31' GROUP BY ALL),
j AS (SELECT c.*, coalesce(p.PreviousSpend, 0.0) AS PreviousSpend,
        coalesce(p.PreviousConversions, 0.0) AS PreviousConversions,
        coalesce(p.PreviousRevenue, 0.0) AS PreviousRevenue
      FROM c LEFT JOIN p USING (CampaignId, Campaign))
SELECT CampaignId, Campaign, CurrentSpend, CurrentConversions, CurrentRevenue,
  CASE WHEN CurrentSpend = 0 THEN 0.0 ELSE CurrentRevenue / CurrentSpend END AS CurrentROAS,
  PreviousSpend, PreviousConversions, PreviousRevenue,
  CASE WHEN PreviousSpend = 0 THEN 0.0 ELSE PreviousRevenue / PreviousSpend END AS PreviousROAS,
  CASE WHEN PreviousSpend = 0 THEN 0.0 ELSE (CurrentSpend - PreviousSpend) / abs(PreviousSpend) * 100 END
    AS SpendChangePct,
  CASE WHEN PreviousRevenue = 0 THEN 0.0 ELSE (CurrentRevenue - PreviousRevenue) / abs(PreviousRevenue) * 100 END
    AS RevenueChangePct
FROM j"""

_SEQ = """
seq AS (SELECT *, row_number() OVER (PARTITION BY CampaignId ORDER BY Date, AdGroupId) AS pos,
          CASE WHEN Impressions = 0 THEN 0.0 ELSE Clicks / Impressions END AS CTR,
          CASE WHEN Conversions = 0 THEN 0.0 ELSE Spend / Conversions END AS CPA,
          CASE WHEN Clicks = 0 THEN 0.0 ELSE Conversions / Clicks END AS ConvRate,
          CASE WHEN Spend = 0 THEN 0.0 ELSE ConversionValue / Spend END AS ROAS FROM fact)"""

LAG_FEATURES_SQL = _with(AD_FACT_CTE, _SEQ) + """
SELECT Date, CampaignId, AdGroupId,
  CAST(coalesce(lag(Spend) OVER w, 0) AS DOUBLE) AS Spend_lag_1,
  CAST(coalesce(lag(Clicks) OVER w, 0) AS DOUBLE) AS Clicks_lag_1,
  CAST(coalesce(lag(Conversions) OVER w, 0) AS DOUBLE) AS Conversions_lag_1,
  CAST(coalesce(lag(ConversionValue) OVER w, 0) AS DOUBLE) AS ConversionValue_lag_1,
  CAST(coalesce(lag(ROAS) OVER w, 0) AS DOUBLE) AS ROAS_lag_1,
  CAST(coalesce(lag(CPA) OVER w, 0) AS DOUBLE) AS CPA_lag_1,
  CAST(coalesce(lag(CTR) OVER w, 0) AS DOUBLE) AS CTR_lag_1,
  CAST(coalesce(lag(ConvRate) OVER w, 0) AS DOUBLE) AS ConvRate_lag_1,
  avg(Spend) OVER w7 AS Spend_lag_7_avg, avg(Clicks) OVER w7 AS Clicks_lag_7_avg,
  avg(Conversions) OVER w7 AS Conversions_lag_7_avg, avg(ConversionValue) OVER w7 AS ConversionValue_lag_7_avg
FROM seq WINDOW w AS (PARTITION BY CampaignId ORDER BY pos),
  w7 AS (PARTITION BY CampaignId ORDER BY pos ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"""

TRAINING_TARGETS_SQL = _with(AD_FACT_CTE, _SEQ) + """
SELECT * FROM (SELECT Date, CampaignId, AdGroupId,
  lead(Conversions) OVER w AS Target_Conversions_Next, lead(ConversionValue) OVER w AS Target_Revenue_Next
  FROM seq WINDOW w AS (PARTITION BY CampaignId ORDER BY pos)) WHERE Target_Conversions_Next IS NOT NULL"""

LATEST_CAMPAIGN_STATE_SQL = _with(AD_FACT_CTE, _SEQ) + """,
tr AS (SELECT * FROM (SELECT *, lead(Conversions) OVER (PARTITION BY CampaignId ORDER BY pos) AS nxt FROM seq)
       WHERE nxt IS NOT NULL)
SELECT CampaignId, Campaign, Channel, Date, AdGroupId FROM tr
QUALIFY row_number() OVER (PARTITION BY CampaignId, Campaign, Channel ORDER BY Date DESC, AdGroupId DESC) = 1"""

_NAIVE = """
hist AS (SELECT CampaignId, arg_min(Campaign, (-epoch(Date), Campaign)) AS Campaign,
           count(DISTINCT Date) AS D, sum(CAST(round(Spend * 1e6) AS BIGINT)) / 1e6 AS S, sum(Conversions) AS C,
           sum(ConversionValue) AS R
         FROM fact GROUP BY CampaignId),
typed AS (SELECT *, CASE WHEN contains(lower(Campaign), 'brand') OR contains(lower(Campaign), 'marka') THEN 'Brand'
       WHEN contains(lower(Campaign), 'shopping') OR contains(lower(Campaign), 'pla')
            OR contains(lower(Campaign), 'alisveris') OR contains(lower(Campaign), 'alışveriş') THEN 'Shopping'
       WHEN contains(lower(Campaign), 'pmax') OR contains(lower(Campaign), 'performance max')
            OR contains(lower(Campaign), 'performans max') THEN 'Performance Max'
       ELSE 'Generic' END AS CampaignType FROM hist),
factors AS (SELECT * FROM (VALUES
  ('Brand', 0.75), ('Brand', 0.90), ('Brand', 1.0), ('Brand', 1.10), ('Brand', 1.25),
  ('Shopping', 0.5), ('Shopping', 0.75), ('Shopping', 1.0), ('Shopping', 1.2), ('Shopping', 1.5),
  ('Generic', 0.5), ('Generic', 0.75), ('Generic', 1.0), ('Generic', 1.2), ('Generic', 1.5),
  ('Performance Max', 0.6), ('Performance Max', 0.8), ('Performance Max', 1.0), ('Performance Max', 1.25),
  ('Performance Max', 1.5)) AS f(CampaignType, ScenarioFactor)),
grid AS (SELECT t.CampaignId, t.Campaign, t.CampaignType, CAST(f.ScenarioFactor AS DOUBLE) AS ScenarioFactor,
           t.S / t.D AS CurrentSpend, t.S / t.D * f.ScenarioFactor AS ScenarioSpend,
           t.C / t.D AS c0, t.R / t.D AS r0
         FROM typed t JOIN factors f USING (CampaignType)),
scen AS (SELECT CampaignId, Campaign, CampaignType, ScenarioFactor, CurrentSpend, ScenarioSpend,
           CASE WHEN ScenarioSpend > 0 THEN c0 * pow(ScenarioFactor, 0.8) ELSE 0.0 END AS PredictedConversions,
           CASE WHEN ScenarioSpend > 0 THEN r0 * pow(ScenarioFactor, 0.8) ELSE 0.0 END AS PredictedRevenue
         FROM grid),
naive AS (SELECT *, CASE WHEN ScenarioSpend > 0 THEN PredictedRevenue - ScenarioSpend ELSE 0.0 END AS PredictedProfit,
            CASE WHEN ScenarioSpend > 0 THEN PredictedRevenue / ScenarioSpend ELSE 0.0 END AS PredictedROAS
          FROM scen),
best AS (SELECT *, 0.45 * PredictedRevenue + 0.35 * PredictedProfit + 20 * PredictedROAS AS Score FROM naive
         QUALIFY row_number() OVER (PARTITION BY CampaignId ORDER BY
           0.45 * PredictedRevenue + 0.35 * PredictedProfit + 20 * PredictedROAS DESC, ScenarioFactor ASC) = 1),
actions AS (SELECT CampaignId, CurrentSpend, ScenarioSpend AS RecommendedBudget, PredictedROAS, PredictedConversions,
    CASE WHEN CurrentSpend <= 0 THEN 'Review'
         WHEN PredictedConversions <= 0 AND ScenarioSpend < CurrentSpend THEN 'Pause / Review'
         WHEN ScenarioSpend / CurrentSpend >= 1.15 AND PredictedROAS >= 0.9 * 3.0 THEN 'Increase Budget'
         WHEN ScenarioSpend / CurrentSpend >= 1.15 THEN 'Increase Budget With ROAS Risk'
         WHEN ScenarioSpend / CurrentSpend <= 0.85 THEN 'Reduce Budget' ELSE 'Maintain' END AS RecommendedAction,
    ScenarioSpend - CurrentSpend AS BudgetChange,
    CASE WHEN CurrentSpend > 0 THEN (ScenarioSpend - CurrentSpend) / CurrentSpend * 100 ELSE 0.0 END
      AS BudgetChangePct
  FROM best)"""

NAIVE_BUDGET_SCENARIOS_SQL = _with(AD_FACT_CTE, _NAIVE) + " SELECT * FROM naive"

BEST_SCENARIO_SQL = _with(AD_FACT_CTE, _NAIVE) + " SELECT * FROM best"

BUDGET_ACTIONS_SQL = _with(AD_FACT_CTE, _NAIVE) + " SELECT * FROM actions"

BUDGET_SPIKE_FLAG_SQL = _with(AD_FACT_CTE, _NAIVE) + """
SELECT CampaignId, r AS BudgetChangeRatio, r > 0.50 + 1e-9 AS BudgetSpike
FROM (SELECT CampaignId, CASE WHEN CurrentSpend > 0 THEN (RecommendedBudget - CurrentSpend) / CurrentSpend ELSE 0.0
        END AS r FROM actions)"""

BUDGET_CLAMP_SQL = _with(AD_FACT_CTE, _NAIVE) + """
SELECT CampaignId, CurrentSpend, RecommendedBudget AS OriginalBudget, g AS GuardedBudget,
  abs(g - RecommendedBudget) > 0.01 AS BudgetGuardrailApplied
FROM (SELECT *, CASE WHEN CurrentSpend > 0 THEN least(greatest(RecommendedBudget, 0.5 * CurrentSpend),
        1.5 * CurrentSpend) ELSE 0.0 END AS g FROM actions)"""

MODEL_CONFIDENCE_SQL = _with(AD_FACT_CTE) + """
SELECT CampaignId, CAST(count(*) - 1 AS BIGINT) AS HistoryRows, 0.75 AS ModelR2,
  CASE WHEN count(*) - 1 >= 20 THEN 'High' WHEN count(*) - 1 >= 10 THEN 'Medium' ELSE 'Low' END AS ConfidenceLevel
FROM fact GROUP BY CampaignId"""

QUESTION_LANGUAGE_SQL = """
SELECT question_id,
  CASE WHEN regexp_matches(coalesce(question_text, ''), '[çğıöşüÇĞİÖŞÜ]') THEN 'Turkish'
       WHEN list_bool_or([contains(lower(coalesce(question_text, '')), w) FOR w IN [
         'neden', 'hangi', 'bütçe', 'kampanya', 'artır', 'arttır', 'azalt', 'özet', 'özetle', 'performans',
         'gelir', 'harcama', 'öneri', 'önerilen', 'tahmini', 'güven', 'aksiyon', 'daha fazla', 'daha az',
         'en iyi', 'en kötü', 'risk', 'riskli', 'koru', 'ölçekle', 'kâr', 'kar', 'dönüşüm', 'incele', 'hedef',
         'altında', 'üzerinde']]) THEN 'Turkish'
       ELSE 'English' END AS Language
FROM analyst_questions"""

BY_QUERY: dict[str, str] = {
    "ads_fact_load": ADS_FACT_LOAD_SQL,
    "adgroup_split": ADGROUP_SPLIT_SQL,
    "campaign_type": CAMPAIGN_TYPE_SQL,
    "holiday_calendar": HOLIDAY_CALENDAR_SQL,
    "web_analytics_load": WEB_ANALYTICS_LOAD_SQL,
    "ad_rows_quality": AD_ROWS_QUALITY_SQL,
    "calendar_features": CALENDAR_FEATURES_SQL,
    "kpi_features": KPI_FEATURES_SQL,
    "category_summary": CATEGORY_SUMMARY_SQL,
    "product_summary": PRODUCT_SUMMARY_SQL,
    "holiday_impact": HOLIDAY_IMPACT_SQL,
    "daily_report": DAILY_REPORT_SQL,
    "weekly_report": WEEKLY_REPORT_SQL,
    "monthly_report": MONTHLY_REPORT_SQL,
    "zero_activity_report": ZERO_ACTIVITY_REPORT_SQL,
    "rule_based_fallback": RULE_BASED_FALLBACK_SQL,
    "reference_benchmarks": REFERENCE_BENCHMARKS_SQL,
    "campaign_name_conflicts": CAMPAIGN_NAME_CONFLICTS_SQL,
    "channel_labels": CHANNEL_LABELS_SQL,
    "filter_options": FILTER_OPTIONS_SQL,
    "kpi_totals": KPI_TOTALS_SQL,
    "daily_trend": DAILY_TREND_SQL,
    "campaign_aggregate": CAMPAIGN_AGGREGATE_SQL,
    "roas_target_gap": ROAS_TARGET_GAP_SQL,
    "data_coverage": DATA_COVERAGE_SQL,
    "campaign_period_comparison": CAMPAIGN_PERIOD_COMPARISON_SQL,
    "lag_features": LAG_FEATURES_SQL,
    "training_targets": TRAINING_TARGETS_SQL,
    "latest_campaign_state": LATEST_CAMPAIGN_STATE_SQL,
    "naive_budget_scenarios": NAIVE_BUDGET_SCENARIOS_SQL,
    "best_scenario": BEST_SCENARIO_SQL,
    "budget_actions": BUDGET_ACTIONS_SQL,
    "budget_clamp": BUDGET_CLAMP_SQL,
    "budget_spike_flag": BUDGET_SPIKE_FLAG_SQL,
    "model_confidence": MODEL_CONFIDENCE_SQL,
    "question_language": QUESTION_LANGUAGE_SQL,
}

# --- Decision chain over the naive grid ----------------------------------------------------

_DECISIONS = _NAIVE + """,
base AS (SELECT CampaignId, arg_min(PredictedRevenue, ScenarioFactor) AS BaselinePredictedRevenue,
           arg_min(PredictedProfit, ScenarioFactor) AS BaselinePredictedProfit,
           arg_min(PredictedConversions, ScenarioFactor) AS BaselinePredictedConversions
         FROM naive WHERE round(ScenarioFactor, 4) = 1.0 GROUP BY CampaignId),
uplift AS (SELECT b.CampaignId, b.ScenarioFactor,
    coalesce(x.BaselinePredictedRevenue, 0.0) AS BaselinePredictedRevenue,
    coalesce(x.BaselinePredictedProfit, 0.0) AS BaselinePredictedProfit,
    coalesce(x.BaselinePredictedConversions, 0.0) AS BaselinePredictedConversions,
    b.PredictedRevenue - coalesce(x.BaselinePredictedRevenue, 0.0) AS RevenueUplift,
    b.PredictedProfit - coalesce(x.BaselinePredictedProfit, 0.0) AS ProfitUplift,
    b.PredictedConversions - coalesce(x.BaselinePredictedConversions, 0.0) AS ConversionUplift,
    CASE WHEN coalesce(x.BaselinePredictedRevenue, 0.0) > 0 THEN round_even((b.PredictedRevenue
      - x.BaselinePredictedRevenue) / x.BaselinePredictedRevenue * 100, 2) ELSE 0.0 END AS RevenueUpliftPct
  FROM best b LEFT JOIN base x USING (CampaignId)),
conf AS (SELECT CampaignId, count(*) - 1 AS HistoryRows,
    CASE WHEN count(*) - 1 >= 20 THEN 'High' WHEN count(*) - 1 >= 10 THEN 'Medium' ELSE 'Low' END AS ConfidenceLevel
  FROM fact GROUP BY CampaignId),
guard AS (SELECT a.CampaignId, c.ConfidenceLevel, a.RecommendedAction AS ModelRecommendedAction,
    CASE WHEN c.ConfidenceLevel <> 'Low' THEN a.RecommendedAction
         WHEN a.CurrentSpend <= 0 THEN 'Review'
         WHEN a.PredictedConversions <= 0 THEN 'Pause / Review'
         WHEN a.RecommendedAction IN ('Reduce Budget', 'Maintain', 'Pause / Review', 'Review') THEN a.RecommendedAction
         WHEN starts_with(a.RecommendedAction, 'Increase') THEN
           CASE WHEN a.PredictedROAS >= 1.10 * 3.0 AND a.RecommendedBudget / a.CurrentSpend <= 1.25
                THEN 'Increase Budget' ELSE 'Maintain' END
         ELSE 'Review' END AS RecommendedAction,
    a.RecommendedBudget, c.ConfidenceLevel = 'Low' AS GuardrailApplied
  FROM actions a JOIN conf c USING (CampaignId)),
rowsd AS (SELECT g.*, a.CurrentSpend, a.PredictedROAS, a.BudgetChangePct, u.RevenueUplift, u.ProfitUplift,
    u.ConversionUplift FROM guard g JOIN actions a USING (CampaignId) JOIN uplift u USING (CampaignId)),
classes AS (SELECT *, CASE WHEN Class = 'review' THEN 'LOW' WHEN PriorityPoints >= 6 THEN 'HIGH'
      WHEN PriorityPoints >= 3 THEN 'MEDIUM' ELSE 'LOW' END AS Priority
  FROM (SELECT *, CAST((CASE ConfidenceLevel WHEN 'High' THEN 2 WHEN 'Medium' THEN 1 ELSE 0 END)
      + (CASE WHEN abs(BudgetChangePct) >= 25 THEN 2 WHEN abs(BudgetChangePct) >= 10 THEN 1 ELSE 0 END)
      + (CASE WHEN RevenueUplift > 0 THEN 1 ELSE 0 END) + (CASE WHEN ProfitUplift > 0 THEN 1 ELSE 0 END)
      + (CASE Class WHEN 'safe' THEN 2 WHEN 'risky' THEN -1 ELSE 0 END) AS INT) AS PriorityPoints
    FROM (SELECT *, CASE WHEN contains(lower(RecommendedAction), 'review') THEN 'review'
        WHEN contains(lower(RecommendedAction), 'reduce') THEN 'decrease'
        WHEN contains(lower(RecommendedAction), 'maintain') THEN 'maintain'
        WHEN contains(lower(RecommendedAction), 'increase') OR BudgetChangePct > 0 THEN
          CASE WHEN PredictedROAS >= 3.0 THEN 'safe' ELSE 'risky' END
        WHEN BudgetChangePct < 0 THEN 'decrease' ELSE 'maintain' END AS Class FROM rowsd))),
alloc_in AS (SELECT g.CampaignId, a.CurrentSpend, g.RecommendedBudget,
    sum(a.CurrentSpend) OVER () AS TC, sum(g.RecommendedBudget) OVER () AS TR
  FROM guard g JOIN actions a USING (CampaignId)),
alloc_r AS (SELECT *, CASE WHEN TC <= 0 THEN 0.0 WHEN TR <= 0 THEN round_even(CurrentSpend, 2)
    ELSE round_even(RecommendedBudget / TR * TC, 2) END AS r FROM alloc_in),
alloc_fix AS (SELECT *, CASE WHEN TC > 0 THEN round_even(TC - sum(r) OVER (), 2) ELSE 0.0 END AS resid,
    row_number() OVER (ORDER BY r DESC, CampaignId ASC) AS top FROM alloc_r),
alloc AS (SELECT CampaignId, CurrentSpend, RecommendedBudget,
    CASE WHEN top = 1 THEN round_even(r + resid, 2) ELSE r END AS OptimizedPortfolioBudget FROM alloc_fix),
portfolio AS (SELECT *, OptimizedPortfolioBudget - CurrentSpend AS PortfolioBudgetChange,
    CASE WHEN CurrentSpend > 0 THEN round_even((OptimizedPortfolioBudget - CurrentSpend) / CurrentSpend * 100, 2)
         ELSE 0.0 END AS PortfolioBudgetChangePct FROM alloc)"""

BASELINE_UPLIFT_SQL = _with(AD_FACT_CTE, _DECISIONS) + " SELECT * FROM uplift"
CONFIDENCE_GUARDRAIL_SQL = _with(AD_FACT_CTE, _DECISIONS) + " SELECT * FROM guard"
PORTFOLIO_ALLOCATION_SQL = _with(AD_FACT_CTE, _DECISIONS) + " SELECT * FROM portfolio"
RECOMMENDATION_CLASSES_SQL = _with(AD_FACT_CTE, _DECISIONS) + \
    " SELECT CampaignId, Class, PriorityPoints, Priority FROM classes"
CLASS_TOTALS_SQL = _with(AD_FACT_CTE, _DECISIONS) + """
SELECT Class, count(*) AS Campaigns, sum(coalesce(RevenueUplift, 0.0)) AS RevenueUplift,
  sum(coalesce(ProfitUplift, 0.0)) AS ProfitUplift, sum(coalesce(ConversionUplift, 0.0)) AS ConversionUplift
FROM classes GROUP BY Class"""
METRIC_RANKING_SQL = _with(AD_FACT_CTE, _DECISIONS) + """,
m AS (SELECT 'revenue_uplift' AS Metric, CampaignId, coalesce(RevenueUplift, 0.0) AS Value, 1 AS d FROM rowsd
      UNION ALL SELECT 'profit_uplift', CampaignId, coalesce(ProfitUplift, 0.0), 1 FROM rowsd
      UNION ALL SELECT 'conversion_uplift', CampaignId, coalesce(ConversionUplift, 0.0), 1 FROM rowsd
      UNION ALL SELECT 'roas_best', CampaignId, coalesce(PredictedROAS, 0.0), 1 FROM rowsd
      UNION ALL SELECT 'roas_worst', CampaignId, coalesce(PredictedROAS, 0.0), -1 FROM rowsd)
SELECT Metric, CAST(r AS INT) AS Rank, CampaignId, Value FROM (
  SELECT *, row_number() OVER (PARTITION BY Metric ORDER BY d * Value DESC, CampaignId ASC) AS r FROM m)
WHERE r <= 10"""

_PLAN = _DECISIONS + """,
req AS (SELECT DISTINCT request_id, plan_mode, total_budget, unnest(campaign_filter) AS Campaign
        FROM budget_requests WHERE len(campaign_filter) > 0),
pj AS (SELECT r.request_id, r.plan_mode, r.total_budget, p.*, b.Campaign
       FROM req r JOIN best b ON b.Campaign = r.Campaign JOIN portfolio p ON p.CampaignId = b.CampaignId),
pw AS (SELECT *, sum(greatest(OptimizedPortfolioBudget, 0)) OVER w AS so, sum(greatest(CurrentSpend, 0)) OVER w AS sc,
         count(*) OVER w AS n FROM pj WINDOW w AS (PARTITION BY request_id)),
plan AS (SELECT request_id, CampaignId, CurrentSpend, greatest(CASE plan_mode
      WHEN 'model' THEN RecommendedBudget WHEN 'portfolio' THEN OptimizedPortfolioBudget
      ELSE (CASE WHEN so > 0 THEN greatest(OptimizedPortfolioBudget, 0) / so
                 WHEN sc > 0 THEN greatest(CurrentSpend, 0) / sc ELSE 1.0 / n END)
           * greatest(coalesce(total_budget, 0.0), 0.0) END, 0.0) AS PlannedBudget FROM pw),
planx AS (SELECT *, PlannedBudget - CurrentSpend AS PlannedBudgetChange,
    CASE WHEN CurrentSpend > 0 THEN (PlannedBudget - CurrentSpend) / CurrentSpend * 100 ELSE 0.0 END
      AS PlannedBudgetChangePct FROM plan),
pts AS (SELECT CampaignId, ScenarioSpend AS s,
    CASE WHEN ScenarioSpend > 0 THEN PredictedRevenue ELSE 0.0 END AS r,
    CASE WHEN ScenarioSpend > 0 THEN PredictedConversions ELSE 0.0 END AS c FROM naive
    QUALIFY row_number() OVER (PARTITION BY CampaignId, ScenarioSpend ORDER BY ScenarioFactor DESC) = 1),
seg AS (SELECT *, lead(s) OVER w AS s2, lead(r) OVER w AS r2, lead(c) OVER w AS c2
        FROM pts WINDOW w AS (PARTITION BY CampaignId ORDER BY s)),
bounds AS (SELECT CampaignId, min(s) AS lo, max(s) AS hi, arg_min(r, s) AS rlo, arg_min(c, s) AS clo,
             arg_max(r, s) AS rhi, arg_max(c, s) AS chi FROM pts GROUP BY CampaignId),
interp AS (SELECT p.request_id, p.CampaignId, p.PlannedBudget AS pb,
    CASE WHEN p.PlannedBudget <= 0 OR b.CampaignId IS NULL THEN 0.0
         WHEN p.PlannedBudget <= b.lo THEN b.rlo WHEN p.PlannedBudget >= b.hi THEN b.rhi
         ELSE (SELECT r + (r2 - r) * (p.PlannedBudget - s) / (s2 - s) FROM seg x WHERE x.CampaignId = p.CampaignId
               AND x.s2 IS NOT NULL AND x.s <= p.PlannedBudget AND p.PlannedBudget <= x.s2 ORDER BY x.s LIMIT 1)
    END AS rv,
    CASE WHEN p.PlannedBudget <= 0 OR b.CampaignId IS NULL THEN 0.0
         WHEN p.PlannedBudget <= b.lo THEN b.clo WHEN p.PlannedBudget >= b.hi THEN b.chi
         ELSE (SELECT c + (c2 - c) * (p.PlannedBudget - s) / (s2 - s) FROM seg x WHERE x.CampaignId = p.CampaignId
               AND x.s2 IS NOT NULL AND x.s <= p.PlannedBudget AND p.PlannedBudget <= x.s2 ORDER BY x.s LIMIT 1)
    END AS cv,
    CASE WHEN b.CampaignId IS NULL THEN FALSE ELSE p.PlannedBudget < 0.9 * b.lo OR p.PlannedBudget > 1.1 * b.hi END
      AS OutsideRange
  FROM planx p LEFT JOIN bounds b USING (CampaignId)),
interpx AS (SELECT request_id, CampaignId, pb AS PlannedBudget, rv AS PlannedRevenue, cv AS PlannedConversions,
    CASE WHEN pb > 0 THEN rv / pb ELSE 0.0 END AS PlannedROAS, OutsideRange FROM interp)"""

BUDGET_PLAN_SQL = _with(AD_FACT_CTE, _PLAN) + " SELECT * FROM planx"
PLAN_INTERPOLATION_SQL = _with(AD_FACT_CTE, _PLAN) + " SELECT * FROM interpx"
PLAN_TOTALS_SQL = _with(AD_FACT_CTE, _PLAN) + """
SELECT request_id, TotalCurrent, TotalPlanned, TotalRevenue, TotalConversions,
  CASE WHEN TotalPlanned > 0 THEN TotalRevenue / TotalPlanned ELSE 0.0 END AS PortfolioROAS,
  CASE WHEN TotalCurrent > 0 THEN (TotalPlanned - TotalCurrent) / TotalCurrent * 100 ELSE 0.0 END AS BudgetChangePct,
  OutsideCount
FROM (SELECT i.request_id, sum(p.CurrentSpend) AS TotalCurrent, sum(i.PlannedBudget) AS TotalPlanned,
        sum(i.PlannedRevenue) AS TotalRevenue, sum(i.PlannedConversions) AS TotalConversions,
        count(*) FILTER (WHERE i.OutsideRange) AS OutsideCount
      FROM interpx i JOIN planx p USING (request_id, CampaignId) GROUP BY i.request_id)"""

NEW_CAMPAIGN_PROPOSALS_SQL = _with(AD_FACT_CTE) + """,
n AS (SELECT count(DISTINCT Date) AS N FROM fact),
seg AS (SELECT Channel, Category, ProductGroup, sum(Spend) AS Spend, sum(Conversions) AS Conversions,
          sum(ConversionValue) AS Revenue, count(DISTINCT Date) AS HistoryDays,
          count(DISTINCT Campaign) AS SourceCampaignCount FROM fact GROUP BY ALL),
el AS (SELECT s.*, n.N, s.Revenue / s.Spend AS HistoricalROAS, least(s.Revenue / s.Spend, 9.0) AS rr
       FROM seg s, n WHERE s.Spend > 0 AND s.Conversions > 0 AND s.HistoryDays >= greatest(4, least(14, n.N // 2))),
mx AS (SELECT max(Revenue) AS mrev, max(Conversions) AS mconv, max(rr) AS mr, max(HistoryDays) AS md FROM el),
sc AS (SELECT el.*, 100 * (0.40 * CASE WHEN mrev > 0 THEN Revenue / mrev ELSE 0 END
         + 0.25 * CASE WHEN mconv > 0 THEN Conversions / mconv ELSE 0 END
         + 0.20 * CASE WHEN mr > 0 THEN rr / mr ELSE 0 END
         + 0.15 * CASE WHEN md > 0 THEN HistoryDays / md ELSE 0 END) AS OpportunityScore FROM el, mx),
top AS (SELECT *, CAST(row_number() OVER (ORDER BY OpportunityScore DESC, Revenue DESC, Channel, Category,
          ProductGroup) AS INT) AS ProposalId FROM sc QUALIFY ProposalId <= 5),
b AS (SELECT *, least(greatest(0.20 * Spend / N, 10.0), 500.0) AS SuggestedDailyBudget,
        least(greatest(0.0, 0.75 * HistoricalROAS), 7.5) AS ExpectedROAS FROM top)
SELECT ProposalId, Channel, Category, ProductGroup, SuggestedDailyBudget,
  greatest(5.0, 0.75 * SuggestedDailyBudget) AS MinimumDailyBudget, 1.25 * SuggestedDailyBudget AS MaximumDailyBudget,
  ExpectedROAS, SuggestedDailyBudget * ExpectedROAS AS ExpectedDailyRevenue,
  SuggestedDailyBudget * ExpectedROAS / (Revenue / Conversions) AS ExpectedDailyConversions,
  OpportunityScore, HistoryDays, SourceCampaignCount, HistoricalROAS,
  CASE WHEN HistoryDays >= 30 AND SourceCampaignCount >= 2 AND Conversions >= 10 THEN 'High'
       WHEN HistoryDays >= 14 AND Conversions >= 3 THEN 'Medium' ELSE 'Low' END AS ConfidenceLevel
FROM b"""

CAMPAIGN_TOP_LISTS_SQL = _with(AD_FACT_CTE, _campaign_aggregate()) + """
SELECT * FROM (
  SELECT 'opportunity' AS List, CAST(row_number() OVER (ORDER BY Profit DESC, Revenue DESC, ROAS DESC, Campaign)
    AS INT) AS Rank, Campaign, Spend, Revenue, Profit, ROAS FROM ca WHERE Spend > 0 AND ROAS >= 3.0
  UNION ALL
  SELECT 'risk', CAST(row_number() OVER (ORDER BY ROAS - 3.0 ASC, Spend DESC, Campaign) AS INT), Campaign, Spend,
    Revenue, Profit, ROAS FROM ca WHERE Spend > 0 AND ROAS < 3.0) WHERE Rank <= 5"""

CAMPAIGN_COMPARISON_SQL = _with(
    AD_FACT_CTE,
    _campaign_aggregate("Date BETWEEN DATE '2026-03-01' AND DATE '2026-03-31'").replace("ca_", "cur_").replace(
        "ca AS", "cur AS"),
    _campaign_aggregate("Date BETWEEN DATE '2026-02-01' AND DATE '2026-02-28'").replace("ca_", "prv_").replace(
        "ca AS", "prv AS")) + """,
cov AS (SELECT count(DISTINCT Date) FILTER (WHERE Date BETWEEN DATE '2026-03-01' AND DATE '2026-03-31') / 31.0 >= 0.8
          AND count(DISTINCT Date) FILTER (WHERE Date BETWEEN DATE '2026-02-01' AND DATE '2026-02-28') / 28.0 >= 0.8
          AS ok FROM fact)
SELECT c.Campaign, c.Spend, c.Revenue, c.ROAS,
  CASE WHEN cov.ok THEN p.Spend END AS PreviousSpend, CASE WHEN cov.ok THEN p.Revenue END AS PreviousRevenue,
  CASE WHEN cov.ok THEN p.ROAS END AS PreviousROAS,
  CASE WHEN cov.ok AND p.Spend <> 0 THEN (c.Spend - p.Spend) / abs(p.Spend) * 100 END AS SpendChangePct,
  CASE WHEN cov.ok AND p.Revenue <> 0 THEN (c.Revenue - p.Revenue) / abs(p.Revenue) * 100 END AS RevenueChangePct
FROM cur c LEFT JOIN prv p USING (Campaign), cov"""

ANONYMIZE_OUTPUTS_SQL = r"""
WITH web AS (SELECT regexp_replace(session_campaign_name, '^\s+|\s+$', '', 'g') AS s FROM web_rows
             WHERE regexp_full_match(report_date, '\d{8}') AND try_strptime(report_date, '%Y%m%d') IS NOT NULL),
""" + AD_FACT_CTE.lstrip() + r""",
v AS (SELECT 'Campaign' AS Kind, Campaign AS Value FROM fact UNION SELECT 'Category', Category FROM fact
      UNION SELECT 'Channel', Channel FROM fact UNION SELECT 'Product', ProductGroup FROM fact
      UNION SELECT 'Campaign', CASE WHEN s IS NULL OR s = '' OR lower(s) = '(not set)' THEN 'UNKNOWN' ELSE s END
      FROM web),
t AS (SELECT DISTINCT Kind, regexp_replace(Value, '^\s+|\s+$', '', 'g') AS Value FROM v)
SELECT Kind, Value, printf('%s %03d', CASE Kind WHEN 'Campaign' THEN 'Demo Campaign' WHEN 'Category' THEN 'Demo Category'
    WHEN 'Channel' THEN 'Demo Channel' ELSE 'Demo Product' END,
  row_number() OVER (PARTITION BY Kind ORDER BY Value)) AS Pseudonym
FROM t WHERE Value IS NOT NULL AND Value <> ''"""

BY_QUERY.update({
    "baseline_uplift": BASELINE_UPLIFT_SQL,
    "confidence_guardrail": CONFIDENCE_GUARDRAIL_SQL,
    "portfolio_allocation": PORTFOLIO_ALLOCATION_SQL,
    "recommendation_classes": RECOMMENDATION_CLASSES_SQL,
    "class_totals": CLASS_TOTALS_SQL,
    "metric_ranking": METRIC_RANKING_SQL,
    "budget_plan": BUDGET_PLAN_SQL,
    "plan_interpolation": PLAN_INTERPOLATION_SQL,
    "plan_totals": PLAN_TOTALS_SQL,
    "new_campaign_proposals": NEW_CAMPAIGN_PROPOSALS_SQL,
    "campaign_top_lists": CAMPAIGN_TOP_LISTS_SQL,
    "campaign_comparison": CAMPAIGN_COMPARISON_SQL,
    "anonymize_outputs": ANONYMIZE_OUTPUTS_SQL,
})

_RISK = _DECISIONS + """,
spk AS (SELECT CampaignId, CASE WHEN CurrentSpend > 0 THEN (RecommendedBudget - CurrentSpend) / CurrentSpend
          ELSE 0.0 END > 0.50 + 1e-9 AS BudgetSpike FROM actions),
risk0 AS (SELECT g.CampaignId, g.RecommendedAction, g.ConfidenceLevel, a.PredictedROAS, a.CurrentSpend, s.BudgetSpike,
    c.HistoryRows, CASE g.ConfidenceLevel WHEN 'High' THEN 0.90 WHEN 'Medium' THEN 0.65 WHEN 'Low' THEN 0.35 END
      AS Confidence,
    coalesce(a.CurrentSpend > 0 AND a.PredictedROAS > 0 AND c.HistoryRows > 0, FALSE) AS active
  FROM guard g JOIN actions a USING (CampaignId) JOIN spk s USING (CampaignId) JOIN conf c USING (CampaignId)),
risk AS (SELECT CampaignId, Confidence,
    CASE WHEN NOT active THEN 'insufficient'
         WHEN PredictedROAS < 0.8 * 3.0 OR Confidence < 0.5 OR BudgetSpike THEN 'high'
         WHEN PredictedROAS >= 3.0 THEN 'low' ELSE 'medium' END AS RiskLevel,
    CASE WHEN active THEN greatest(0.0, (3.0 - PredictedROAS) / 3.0) * 100 + CASE WHEN BudgetSpike THEN 25.0 ELSE 0.0 END
      + 20 * (1 - Confidence) ELSE 0.0 END AS RiskScore,
    CASE WHEN contains(lower(RecommendedAction), 'increase') THEN 'increase'
         WHEN contains(lower(RecommendedAction), 'reduce') THEN 'reduce'
         WHEN contains(lower(RecommendedAction), 'maintain') THEN 'maintain'
         WHEN contains(lower(RecommendedAction), 'review') THEN 'review' ELSE 'unknown' END AS ActionCanonical,
    PredictedROAS
  FROM risk0),
pts AS (SELECT r.CampaignId, r.RecommendedAction,
    least(35, CAST(floor(greatest(0.0, (3.0 - r.PredictedROAS) / 3.0 * 100)) AS INT)) AS p1,
    CASE WHEN a.BudgetChangePct >= 50 THEN 25 WHEN a.BudgetChangePct >= 25 THEN 15 ELSE 0 END AS p2,
    CASE WHEN r.BudgetSpike THEN 15 ELSE 0 END AS p3,
    CASE r.ConfidenceLevel WHEN 'Low' THEN 20 WHEN 'Medium' THEN 10 ELSE 0 END AS p4,
    CASE WHEN r.CurrentSpend <= 0 THEN 15 ELSE 0 END AS p5,
    CASE WHEN contains(lower(r.RecommendedAction), 'risk') THEN 15 ELSE 0 END AS p6,
    CASE WHEN u.RevenueUplift < 0 THEN 15 ELSE 0 END AS p7, CASE WHEN u.ProfitUplift < 0 THEN 15 ELSE 0 END AS p8
  FROM risk0 r JOIN actions a USING (CampaignId) JOIN uplift u USING (CampaignId)),
points AS (SELECT CampaignId, CAST(least(p1 + p2 + p3 + p4 + p5 + p6 + p7 + p8, 100) AS INT) AS RiskScore100,
    list_filter(['roas_gap', 'budget_change', 'spike', 'confidence', 'no_spend', 'risk_action', 'revenue_drop',
      'profit_drop'], lambda x, i: [p1, p2, p3, p4, p5, p6, p7, p8][i] <> 0) AS Reasons FROM pts)"""

RECOMMENDATION_RISK_SQL = _with(AD_FACT_CTE, _RISK) + \
    " SELECT CampaignId, Confidence, RiskLevel, RiskScore, ActionCanonical FROM risk"
ACTION_SUMMARY_SQL = _with(AD_FACT_CTE, _RISK) + """
SELECT count(*) AS Campaigns, count(*) FILTER (WHERE ActionCanonical = 'increase') AS IncreaseCount,
  count(*) FILTER (WHERE ActionCanonical = 'reduce') AS ReduceCount,
  count(*) FILTER (WHERE ActionCanonical = 'maintain') AS MaintainCount,
  count(*) FILTER (WHERE ActionCanonical = 'review') AS ReviewCount,
  count(*) FILTER (WHERE RiskLevel = 'high') AS HighRiskCount,
  count(*) FILTER (WHERE RiskLevel = 'medium') AS MediumRiskCount,
  count(*) FILTER (WHERE Confidence >= 0.80) AS HighConfidenceCount,
  CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE Confidence >= 0.80) / count(*) ELSE 0.0 END
    AS HighConfidenceShare
FROM risk"""
TOP_RISKS_SQL = _with(AD_FACT_CTE, _RISK) + """
SELECT CAST(row_number() OVER (ORDER BY RiskScore DESC, PredictedROAS ASC, CampaignId ASC) AS INT) AS Rank,
  CampaignId, RiskScore, PredictedROAS, RiskLevel
FROM risk WHERE RiskLevel <> 'insufficient' QUALIFY Rank <= 3"""
RECOMMENDATION_RISK_POINTS_SQL = _with(AD_FACT_CTE, _RISK) + " SELECT * FROM points"
RISK_RANKING_SQL = _with(AD_FACT_CTE, _RISK) + """
SELECT CAST(row_number() OVER (ORDER BY p.RiskScore100 DESC, abs(a.BudgetChangePct) DESC, p.CampaignId ASC) AS INT)
  AS Rank, p.CampaignId, p.RiskScore100, a.BudgetChangePct, c.Class
FROM points p JOIN actions a USING (CampaignId) JOIN classes c USING (CampaignId)
WHERE p.RiskScore100 > 0 QUALIFY Rank <= 10"""
PORTFOLIO_TOTALS_SQL = _with(AD_FACT_CTE, HOLIDAY_CTE.replace("days AS", "cdays AS").replace(
    "FROM days d", "FROM cdays d"), _RISK) + """,
catsum AS (""" + _summary("Category, Season", "fcal") + """),
topcat AS (SELECT Category, Season FROM catsum ORDER BY ROAS DESC, Category, Season LIMIT 1)
SELECT count(*) AS Campaigns, sum(p.CurrentSpend) AS TotalCurrentSpend, sum(p.OptimizedPortfolioBudget) AS TotalAllocated,
  sum(b.PredictedRevenue) AS TotalPredictedRevenue,
  CASE WHEN sum(p.RecommendedBudget) <> 0 THEN sum(b.PredictedRevenue) / sum(p.RecommendedBudget) ELSE 0.0 END
    AS PortfolioROAS,
  count(*) FILTER (WHERE starts_with(g.RecommendedAction, 'Increase')) AS IncreaseActions,
  count(*) FILTER (WHERE g.RecommendedAction = 'Reduce Budget') AS ReduceActions,
  count(*) FILTER (WHERE g.ConfidenceLevel = 'High') AS HighConfidence,
  count(*) FILTER (WHERE g.ConfidenceLevel = 'Low') AS LowConfidence,
  count(*) FILTER (WHERE s.BudgetSpike) AS Spikes,
  (SELECT Category FROM topcat) AS TopCategory, (SELECT Season FROM topcat) AS TopSeason
FROM portfolio p JOIN guard g USING (CampaignId) JOIN spk s USING (CampaignId) JOIN best b USING (CampaignId)"""

_PERIODS = r"""
pr AS (SELECT *, coalesce(try_strptime(custom_start, '%Y-%m-%d'), try_strptime(custom_start, '%d.%m.%Y'),
          try_strptime(custom_start, '%d/%m/%Y'), try_strptime(custom_start, '%m/%d/%Y'),
          try_strptime(custom_start, '%Y/%m/%d'))::DATE AS cs,
        coalesce(try_strptime(custom_end, '%Y-%m-%d'), try_strptime(custom_end, '%d.%m.%Y'),
          try_strptime(custom_end, '%d/%m/%Y'), try_strptime(custom_end, '%m/%d/%Y'),
          try_strptime(custom_end, '%Y/%m/%d'))::DATE AS ce,
        as_of_date AS d, date_trunc('month', as_of_date)::DATE AS ms, date_trunc('quarter', as_of_date)::DATE AS qs,
        date_trunc('year', as_of_date)::DATE AS ys, (as_of_date - CAST(isodow(as_of_date) - 1 AS INT)) AS mon
      FROM budget_requests),
pp AS (SELECT *, CASE preset
    WHEN 'today' THEN d WHEN 'yesterday' THEN d - 1 WHEN 'this_week' THEN mon WHEN 'last_week' THEN mon - 7
    WHEN 'last_7_days' THEN d - 6 WHEN 'last_30_days' THEN d - 29 WHEN 'last_60_days' THEN d - 59
    WHEN 'last_90_days' THEN d - 89 WHEN 'this_month' THEN ms WHEN 'this_quarter' THEN qs WHEN 'this_year' THEN ys
    WHEN 'last_month' THEN (ms - INTERVAL 1 MONTH)::DATE WHEN 'last_quarter' THEN (qs - INTERVAL 3 MONTH)::DATE
    WHEN 'last_year' THEN (ys - INTERVAL 1 YEAR)::DATE
    WHEN 'custom_range' THEN CASE WHEN cs IS NOT NULL AND ce IS NOT NULL THEN least(cs, ce) ELSE d - 29 END
    ELSE d - 29 END AS StartDate,
  CASE preset
    WHEN 'today' THEN d WHEN 'yesterday' THEN d - 1 WHEN 'last_week' THEN mon - 1
    WHEN 'last_month' THEN ms - 1 WHEN 'last_quarter' THEN qs - 1 WHEN 'last_year' THEN ys - 1
    WHEN 'custom_range' THEN CASE WHEN cs IS NOT NULL AND ce IS NOT NULL THEN greatest(cs, ce) ELSE d END
    ELSE d END AS EndDate,
  NOT (preset IN ('today', 'yesterday', 'this_week', 'last_week', 'last_7_days', 'last_30_days', 'last_60_days',
       'last_90_days', 'this_month', 'this_quarter', 'this_year', 'last_month', 'last_quarter', 'last_year')
       OR (preset = 'custom_range' AND cs IS NOT NULL AND ce IS NOT NULL)) AS IsFallback
  FROM pr),
pc AS (SELECT *, CASE WHEN regexp_full_match(compare_start, '\d{4}-\d{2}-\d{2}')
          THEN try_strptime(compare_start, '%Y-%m-%d')::DATE END AS ks,
        CASE WHEN regexp_full_match(compare_end, '\d{4}-\d{2}-\d{2}')
          THEN try_strptime(compare_end, '%Y-%m-%d')::DATE END AS ke,
        date_trunc('month', StartDate)::DATE AS sm, date_trunc('quarter', StartDate)::DATE AS sq FROM pp),
cmp AS (SELECT *, CASE comparison
    WHEN 'previous_period' THEN StartDate - CAST(EndDate - StartDate + 1 AS INT)
    WHEN 'previous_month' THEN (sm - INTERVAL 1 MONTH)::DATE WHEN 'previous_quarter' THEN (sq - INTERVAL 3 MONTH)::DATE
    WHEN 'previous_year' THEN (StartDate - INTERVAL 1 YEAR)::DATE WHEN 'previous_year_ytd' THEN (StartDate - INTERVAL 1 YEAR)::DATE
    WHEN 'custom_comparison' THEN CASE WHEN ks IS NOT NULL AND ke IS NOT NULL THEN least(ks, ke) END END AS CompareStart,
  CASE comparison
    WHEN 'previous_period' THEN StartDate - 1 WHEN 'previous_month' THEN sm - 1 WHEN 'previous_quarter' THEN sq - 1
    WHEN 'previous_year' THEN (EndDate - INTERVAL 1 YEAR)::DATE WHEN 'previous_year_ytd' THEN (EndDate - INTERVAL 1 YEAR)::DATE
    WHEN 'custom_comparison' THEN CASE WHEN ks IS NOT NULL AND ke IS NOT NULL THEN greatest(ks, ke) END END AS CompareEnd
  FROM pc)"""

DATE_PRESETS_SQL = "WITH " + _PERIODS.strip() + " SELECT request_id, StartDate, EndDate, IsFallback FROM pp"
COMPARISON_RANGES_SQL = "WITH " + _PERIODS.strip() + """
SELECT request_id, CompareStart, CompareEnd,
  coalesce(CompareStart IS NOT NULL AND CompareEnd IS NOT NULL
           AND CompareEnd - CompareStart = EndDate - StartDate, FALSE) AS SameLength FROM cmp"""
REQUEST_PERIOD_KPIS_SQL = _with(AD_FACT_CTE, _PERIODS) + """,
tot AS (SELECT c.request_id,
    sum(f.Spend) FILTER (WHERE f.Date BETWEEN c.StartDate AND c.EndDate) AS Spend,
    sum(f.ConversionValue) FILTER (WHERE f.Date BETWEEN c.StartDate AND c.EndDate) AS Revenue,
    sum(f.Conversions) FILTER (WHERE f.Date BETWEEN c.StartDate AND c.EndDate) AS Conversions,
    count(DISTINCT f.Date) FILTER (WHERE f.Date BETWEEN c.StartDate AND c.EndDate) AS days,
    sum(f.Spend) FILTER (WHERE f.Date BETWEEN c.CompareStart AND c.CompareEnd) AS PSpend,
    sum(f.ConversionValue) FILTER (WHERE f.Date BETWEEN c.CompareStart AND c.CompareEnd) AS PRevenue,
    sum(f.Conversions) FILTER (WHERE f.Date BETWEEN c.CompareStart AND c.CompareEnd) AS PConversions,
    count(DISTINCT f.Date) FILTER (WHERE f.Date BETWEEN c.CompareStart AND c.CompareEnd) AS pdays
  FROM cmp c LEFT JOIN fact f
    ON (len(c.campaign_filter) = 0 OR list_contains(c.campaign_filter, f.Campaign))
   AND (len(c.channel_filter) = 0 OR list_contains(c.channel_filter, f.Channel))
   AND (f.Date BETWEEN c.StartDate AND c.EndDate OR f.Date BETWEEN c.CompareStart AND c.CompareEnd)
  GROUP BY c.request_id),
k AS (SELECT c.request_id, coalesce(t.Spend, 0.0) AS Spend, coalesce(t.Revenue, 0.0) AS Revenue,
    coalesce(t.Conversions, 0.0) AS Conversions,
    least(greatest(coalesce(t.days, 0) / (c.EndDate - c.StartDate + 1), 0.0), 1.0) AS Coverage,
    CASE WHEN c.CompareStart IS NOT NULL THEN coalesce(t.PSpend, 0.0) END AS PrevSpend,
    CASE WHEN c.CompareStart IS NOT NULL THEN coalesce(t.PRevenue, 0.0) END AS PrevRevenue,
    CASE WHEN c.CompareStart IS NOT NULL THEN coalesce(t.PConversions, 0.0) END AS PrevConversions,
    CASE WHEN c.CompareStart IS NOT NULL THEN
      least(greatest(coalesce(t.pdays, 0) / (c.CompareEnd - c.CompareStart + 1), 0.0), 1.0) END AS PrevCoverage
  FROM cmp c LEFT JOIN tot t USING (request_id)),
r AS (SELECT *, CASE WHEN Spend = 0 THEN 0.0 ELSE Revenue / Spend END AS ROAS,
    CASE WHEN PrevSpend IS NULL THEN NULL WHEN PrevSpend = 0 THEN 0.0 ELSE PrevRevenue / PrevSpend END AS PrevROAS
  FROM k)
SELECT request_id, Spend, Revenue, Conversions, ROAS, Coverage, PrevSpend, PrevRevenue, PrevConversions, PrevROAS,
  PrevCoverage,
  CASE WHEN Coverage >= 0.8 AND PrevCoverage >= 0.8 AND PrevSpend <> 0 THEN (Spend - PrevSpend) / abs(PrevSpend) * 100 END
    AS SpendChangePct,
  CASE WHEN Coverage >= 0.8 AND PrevCoverage >= 0.8 AND PrevRevenue <> 0 THEN (Revenue - PrevRevenue) / abs(PrevRevenue) * 100 END
    AS RevenueChangePct,
  CASE WHEN Coverage >= 0.8 AND PrevCoverage >= 0.8 AND PrevROAS <> 0 THEN (ROAS - PrevROAS) / abs(PrevROAS) * 100 END
    AS ROASChangePct
FROM r"""

BY_QUERY.update({
    "recommendation_risk": RECOMMENDATION_RISK_SQL,
    "action_summary": ACTION_SUMMARY_SQL,
    "top_risks": TOP_RISKS_SQL,
    "recommendation_risk_points": RECOMMENDATION_RISK_POINTS_SQL,
    "risk_ranking": RISK_RANKING_SQL,
    "portfolio_totals": PORTFOLIO_TOTALS_SQL,
    "date_presets": DATE_PRESETS_SQL,
    "comparison_ranges": COMPARISON_RANGES_SQL,
    "request_period_kpis": REQUEST_PERIOD_KPIS_SQL,
})

# Merging later fetches into a stored fact, in one batch or as a stream, ends in the same fact.
BY_QUERY.update({"ads_fact_upsert": ADS_FACT_LOAD_SQL, "ads_stream_ingest": ADS_FACT_LOAD_SQL})

_EXPORTED = ["category_summary", "product_summary", "holiday_impact", "daily_report", "weekly_report",
             "monthly_report", "zero_activity_report"]

# Both exports report every report table with its row count; only non-empty ones are written.
REPORT_EXPORT_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS TableName, count(*) AS RowCount, count(*) > 0 AS Written FROM ({BY_QUERY[name]})"
    for name in _EXPORTED)

BY_QUERY.update({"csv_export": REPORT_EXPORT_SQL, "jdbc_export": REPORT_EXPORT_SQL})

REQUEST_TOP_CAMPAIGNS_SQL = _with(AD_FACT_CTE, _PERIODS) + """,
sums AS (SELECT p.request_id, f.Campaign, sum(f.ConversionValue) AS Revenue, sum(f.Spend) AS Spend,
    sum(f.ConversionValue) - sum(f.Spend) AS Profit,
    CASE WHEN sum(f.Spend) = 0 THEN 0.0 ELSE sum(f.ConversionValue) / sum(f.Spend) END AS ROAS,
    sum(f.Conversions) AS Conversions
  FROM pp p JOIN fact f ON f.Date BETWEEN p.StartDate AND p.EndDate
   AND (len(p.campaign_filter) = 0 OR list_contains(p.campaign_filter, f.Campaign))
   AND (len(p.channel_filter) = 0 OR list_contains(p.channel_filter, f.Channel))
  GROUP BY ALL),
long AS (SELECT request_id, Campaign, ROAS, unnest(['Revenue', 'Spend', 'Profit', 'ROAS', 'Conversions']) AS Metric,
    unnest([Revenue, Spend, Profit, ROAS, Conversions]) AS Value FROM sums)
SELECT request_id, Metric, row_number() OVER (PARTITION BY request_id, Metric ORDER BY round(Value, 6) DESC, Campaign) AS Rank,
  Campaign, Value, ROAS FROM long QUALIFY Rank <= 12"""

# DuckDB drops the dot of a lower-cased capital I with dot; full Unicode case mapping keeps it.
_CAMPAIGN_KEY = r"""coalesce(nullif(lower(replace(regexp_replace(upper(Campaign), '^\s+|\s+$', '', 'g'), 'İ', 'i̇')), ''), 'unknown')"""

ADS_WEB_RECONCILIATION_SQL = _with(AD_FACT_CTE) + f""",
web AS ({WEB_ANALYTICS_LOAD_SQL}),
ad_days AS (SELECT Date, {_CAMPAIGN_KEY} AS k, sum(Spend) AS s, sum(Conversions) AS c, sum(ConversionValue) AS r
  FROM fact GROUP BY ALL),
web_days AS (SELECT Date, {_CAMPAIGN_KEY} AS k, sum(Sessions) AS s, sum(Purchases) AS c, sum(PurchaseRevenue) AS r
  FROM web GROUP BY ALL)
SELECT Date, k AS CampaignKey, CASE WHEN k = 'unknown' THEN 'unattributed' WHEN w.s IS NULL THEN 'ads_only'
    WHEN a.s IS NULL THEN 'web_only' ELSE 'both' END AS Status,
  coalesce(a.s, 0.0) AS AdSpend, coalesce(a.c, 0.0) AS AdConversions, coalesce(a.r, 0.0) AS AdRevenue,
  coalesce(w.s, 0.0) AS Sessions, coalesce(w.c, 0.0) AS Purchases, coalesce(w.r, 0.0) AS WebRevenue,
  CASE WHEN coalesce(a.s, 0.0) = 0 THEN 0.0 ELSE coalesce(w.r, 0.0) / a.s END AS WebROAS
FROM ad_days a FULL JOIN web_days w USING (Date, k)"""

METRIC_RANKING_BY_CLASS_SQL = f"""
WITH classes AS ({RECOMMENDATION_CLASSES_SQL}), uplifts AS ({BASELINE_UPLIFT_SQL}), acts AS ({BUDGET_ACTIONS_SQL}),
long AS (SELECT Class, CampaignId,
    unnest(['revenue_uplift', 'profit_uplift', 'conversion_uplift', 'roas_best', 'roas_worst']) AS Metric,
    unnest([RevenueUplift, ProfitUplift, ConversionUplift, PredictedROAS, PredictedROAS]) AS v
  FROM classes JOIN uplifts USING (CampaignId) JOIN acts USING (CampaignId))
SELECT Class, Metric, row_number() OVER (PARTITION BY Class, Metric
    ORDER BY round(coalesce(v, 0.0), 6) * CASE Metric WHEN 'roas_worst' THEN 1 ELSE -1 END, CampaignId) AS Rank,
  CampaignId, coalesce(v, 0.0) AS Value FROM long"""

BUDGET_REQUEST_PLAN_CURVE_SQL = f"""
WITH planned AS ({PLAN_INTERPOLATION_SQL}), plans AS ({BUDGET_PLAN_SQL}), points AS ({NAIVE_BUDGET_SCENARIOS_SQL})
SELECT p.request_id, p.CampaignId, s.ScenarioFactor, s.ScenarioSpend, s.PredictedConversions, s.PredictedRevenue,
  s.PredictedProfit, s.PredictedROAS, b.CurrentSpend, p.PlannedBudget, p.PlannedConversions, p.PlannedRevenue,
  p.PlannedRevenue - p.PlannedBudget AS PlannedProfit, p.PlannedROAS, p.OutsideRange
FROM planned p JOIN plans b USING (request_id, CampaignId) JOIN points s USING (CampaignId)"""

SPEND_ALERTS_SQL = _with(AD_FACT_CTE) + """,
spent AS (SELECT CampaignId, Date, sum(CAST(round(Spend * 1e6) AS BIGINT)) AS m FROM fact GROUP BY ALL),
usual AS (SELECT *, sum(m) OVER w AS s, count(*) OVER w AS n FROM spent
  WINDOW w AS (PARTITION BY CampaignId ORDER BY Date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
SELECT CampaignId, Date, m / 1e6 AS Spend, s / n / 1e6 AS UsualSpend FROM usual WHERE s > 0 AND 2 * m * n > 3 * s"""

BY_QUERY.update({
    "request_top_campaigns": REQUEST_TOP_CAMPAIGNS_SQL,
    "ads_web_reconciliation": ADS_WEB_RECONCILIATION_SQL,
    "metric_ranking_by_class": METRIC_RANKING_BY_CLASS_SQL,
    "budget_request_plan_curve": BUDGET_REQUEST_PLAN_CURVE_SQL,
    "live_spend_alerts": SPEND_ALERTS_SQL,
})

CAMPAIGN_NAME_HISTORY_SQL = _with(AD_FACT_CTE) + r""",
counted AS (SELECT CampaignId, Date, Campaign, CampaignType, count(*) AS n FROM fact
  WHERE CampaignId <> 0 AND Campaign <> 'UNKNOWN' AND regexp_matches(Campaign, '\S') GROUP BY ALL),
daily AS (SELECT * FROM counted QUALIFY row_number() OVER (PARTITION BY CampaignId, Date ORDER BY n DESC, Campaign) = 1),
runs AS (SELECT * FROM daily QUALIFY lag(Campaign) OVER (PARTITION BY CampaignId ORDER BY Date) IS DISTINCT FROM Campaign)
SELECT CampaignId, row_number() OVER w AS Version, Campaign, CampaignType, Date AS ValidFrom, lead(Date) OVER w - 1 AS ValidTo
FROM runs WINDOW w AS (PARTITION BY CampaignId ORDER BY Date)"""

_REPORT_SUMS = """ SELECT Date, Campaign, Channel, Category, sum(Impressions) AS Impressions, sum(Clicks) AS Clicks,
  sum(Spend) AS Spend, sum(Conversions) AS Conversions, sum(ConversionValue) AS ConversionValue FROM fact GROUP BY ALL"""

DAILY_REPORT_CHANGES_SQL = f"""
WITH before AS (WITH ad_rows AS (SELECT * FROM main.ad_rows WHERE fetched_at < '2026-01-01'), {AD_FACT_CTE} {_REPORT_SUMS}),
after AS (WITH {AD_FACT_CTE} {_REPORT_SUMS})
SELECT Date, Campaign, Channel, Category,
  CASE WHEN b.Spend IS NULL THEN 'added' WHEN a.Spend IS NULL THEN 'removed' ELSE 'changed' END AS Change,
  a.Impressions, a.Clicks, a.Spend, a.Conversions, a.ConversionValue
FROM before b FULL JOIN after a USING (Date, Campaign, Channel, Category)
WHERE a.Spend IS NULL OR b.Spend IS NULL OR greatest(abs(a.Impressions - b.Impressions), abs(a.Clicks - b.Clicks),
  abs(a.Spend - b.Spend), abs(a.Conversions - b.Conversions), abs(a.ConversionValue - b.ConversionValue)) > 1e-6"""

REQUEST_RESTATEMENTS_SQL = _with(AD_FACT_CTE, _PERIODS) + """,
seen AS (SELECT p.request_id, c.* FROM pp p JOIN cleaned c ON c.fetched_at <= p.requested_at AND c.Date BETWEEN p.StartDate AND p.EndDate
  QUALIFY row_number() OVER (PARTITION BY request_id, Date, CampaignId, AdGroupId
      ORDER BY fetched_at DESC, Campaign DESC, Channel DESC, AdGroup DESC, Impressions DESC, Clicks DESC,
               Conversions DESC, ConversionValue DESC, Spend DESC) = 1),
today AS (SELECT p.request_id, f.* FROM pp p JOIN fact f ON f.Date BETWEEN p.StartDate AND p.EndDate),
both_states AS (SELECT request_id, s.Spend AS ss, s.ConversionValue AS sr, s.Conversions AS sc, n.Spend AS ns, n.ConversionValue AS nr,
    n.Conversions AS nc, s.Spend IS NOT NULL AS was, n.Spend IS NOT NULL AS is_now,
    coalesce((len(campaign_filter) = 0 OR list_contains(campaign_filter, s.Campaign))
      AND (len(channel_filter) = 0 OR list_contains(channel_filter, s.Channel)) AND s.Spend IS NOT NULL, false) AS s_in,
    coalesce((len(campaign_filter) = 0 OR list_contains(campaign_filter, n.Campaign))
      AND (len(channel_filter) = 0 OR list_contains(channel_filter, n.Channel)) AND n.Spend IS NOT NULL, false) AS n_in
  FROM today n FULL JOIN seen s USING (request_id, Date, CampaignId, AdGroupId) JOIN pp USING (request_id))
SELECT p.request_id, coalesce(sum(ss) FILTER (s_in), 0.0) AS SeenSpend, coalesce(sum(sr) FILTER (s_in), 0.0) AS SeenRevenue,
  coalesce(sum(sc) FILTER (s_in), 0.0) AS SeenConversions, coalesce(sum(ns) FILTER (n_in), 0.0) AS Spend,
  coalesce(sum(nr) FILTER (n_in), 0.0) AS Revenue, coalesce(sum(nc) FILTER (n_in), 0.0) AS Conversions,
  count(*) FILTER (n_in AND NOT was) AS LateRows,
  count(*) FILTER (was AND is_now AND (s_in OR n_in) AND (ss <> ns OR sr <> nr OR sc <> nc)) AS RestatedRows
FROM pp p LEFT JOIN both_states b USING (request_id) GROUP BY p.request_id"""

BY_QUERY.update({
    "campaign_name_history": CAMPAIGN_NAME_HISTORY_SQL,
    "daily_report_changes": DAILY_REPORT_CHANGES_SQL,
    "request_restatements": REQUEST_RESTATEMENTS_SQL,
})
