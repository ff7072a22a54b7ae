"""Plain-SQL statements (DuckDB dialect) of the scoring, report and holdout jobs.

Each constant is a complete query over the warehouse tables registered as
views under their own names, restating the Spark jobs in plain SQL so tests
can compare both. Deciles use ``rank()`` over the whole population, which is
fine for small test tables but is exactly what the Spark jobs avoid.
"""

# Fixed-model scores, deciles, sub-deciles and shares of every feature row.
# Means of rounded values are taken over exact integer units (millionths of a
# score, tenths of a share), as the Spark jobs do, so ties round the same way.
SCORED_CTES = """
feats AS (
  SELECT *,
    CASE WHEN isnan(base_propensity_score) THEN NULL ELSE base_propensity_score END::DOUBLE AS x0,
    purchased_same_period_1yr_ago::DOUBLE AS x1,
    purchased_same_period_2yr_ago::DOUBLE AS x2,
    purchased_month_minus_1::DOUBLE AS x3,
    purchased_month_minus_2::DOUBLE AS x4,
    purchased_month_minus_3::DOUBLE AS x5
  FROM customer_features
),
terms AS (
  SELECT *,
    (x0 IS NULL OR x1 IS NULL OR x2 IS NULL OR x3 IS NULL OR x4 IS NULL OR x5 IS NULL) AS missing,
    0.0068::DOUBLE * x0 + 1.037::DOUBLE * x1 + 0.704::DOUBLE * x2 + 0.821::DOUBLE * x3
      + 0.560::DOUBLE * x4 + 0.463::DOUBLE * x5 + (-3.784)::DOUBLE AS z,
    0.0068::DOUBLE * x0 AS cb,
    1.037::DOUBLE * x1 + 0.704::DOUBLE * x2 AS cs,
    0.821::DOUBLE * x3 + 0.560::DOUBLE * x4 + 0.463::DOUBLE * x5 AS cm
  FROM feats
),
probs AS (
  SELECT *, abs(cb) + abs(cs) + abs(cm) AS tot,
    CASE WHEN missing THEN NULL
         ELSE round_even(1.0 / (1.0 + exp(-z)) * 1000000.0, 0) / 1000000.0 END AS predicted_score
  FROM terms
),
shares AS (
  SELECT *,
    CASE WHEN missing THEN NULL WHEN tot = 0 THEN 0.0
         ELSE round_even(abs(cb) * 100.0 / tot * 10.0, 0) / 10.0 END AS base_score_contribution_pct,
    CASE WHEN missing THEN NULL WHEN tot = 0 THEN 0.0
         ELSE round_even(abs(cs) * 100.0 / tot * 10.0, 0) / 10.0 END AS recent_behavior_contribution_pct,
    CASE WHEN missing THEN NULL WHEN tot = 0 THEN 0.0
         ELSE round_even(abs(cm) * 100.0 / tot * 10.0, 0) / 10.0 END AS momentum_contribution_pct
  FROM probs
),
deciled AS (
  SELECT *,
    CASE WHEN predicted_score IS NULL THEN NULL
         WHEN count(predicted_score) OVER () = 1 THEN 10
         ELSE 11 - greatest(1, ceil(10.0 * (rank() OVER (ORDER BY predicted_score NULLS LAST) - 1)
                                    / (count(predicted_score) OVER () - 1)))
    END::INTEGER AS model_decile,
    round(predicted_score * 1000000.0)::BIGINT AS u
  FROM shares
),
ordered AS (
  SELECT model_decile AS d, u,
    row_number() OVER (PARTITION BY model_decile ORDER BY u) - 1 AS idx,
    count(*) OVER (PARTITION BY model_decile) AS m
  FROM deciled WHERE model_decile IS NOT NULL
),
sizes AS (SELECT DISTINCT d, m FROM ordered WHERE m >= 10),
steps AS (
  SELECT d, m, k, ((m - 1) * k) // 10 AS j, ((m - 1) * k) % 10 AS f
  FROM sizes CROSS JOIN range(0, 11) t(k)
),
edges AS (
  SELECT s.d, 10 * a.u + s.f * (b.u - a.u) AS e
  FROM steps s
  JOIN ordered a ON a.d = s.d AND a.idx = s.j
  JOIN ordered b ON b.d = s.d AND b.idx = least(s.j + 1, s.m - 1)
),
dedges AS (SELECT DISTINCT d, e FROM edges),
ebounds AS (SELECT d, min(e) AS lo, max(e) AS hi FROM dedges GROUP BY d),
interior AS (
  SELECT x.d, x.e FROM dedges x JOIN ebounds b ON x.d = b.d WHERE x.e > b.lo AND x.e < b.hi
),
scored AS (
  SELECT c.*,
    CASE WHEN c.model_decile IS NULL THEN NULL
         ELSE c.model_decile::VARCHAR || '_' || (1 + (
           SELECT count(*) FROM interior i WHERE i.d = c.model_decile AND i.e >= 10 * c.u
         ))::VARCHAR END AS model_subdecile
  FROM deciled c
),
report AS (
  SELECT customer_id, predicted_score, model_decile, model_subdecile,
    base_score_contribution_pct, recent_behavior_contribution_pct, momentum_contribution_pct,
    CASE WHEN model_decile = 1 THEN 'Priority'
         WHEN model_decile IN (2, 3) THEN 'High Reach'
         WHEN model_decile IN (4, 5, 6) THEN 'Broad Reach'
         WHEN model_decile BETWEEN 7 AND 10 THEN 'Suppress' END AS campaign_tier,
    purchased_in_campaign
  FROM scored
),
tiers AS (
  SELECT * FROM (VALUES ('Priority', 1), ('High Reach', 2), ('Broad Reach', 3), ('Suppress', 4))
    t(campaign_tier, tier_rank)
),
outcomes AS (
  SELECT customer_id, max(purchased_in_campaign) AS purchased_in_campaign
  FROM campaign_outcomes GROUP BY customer_id
)"""

# Exact stratified split: quotas by largest remainder, order by the seeded key.
_SPLIT_CTES = """
eligible AS (
  SELECT * FROM customer_features
  WHERE purchased_in_campaign IS NOT NULL
    AND base_propensity_score IS NOT NULL AND NOT isnan(base_propensity_score)
    AND purchased_same_period_1yr_ago IS NOT NULL AND purchased_same_period_2yr_ago IS NOT NULL
    AND purchased_month_minus_1 IS NOT NULL AND purchased_month_minus_2 IS NOT NULL
    AND purchased_month_minus_3 IS NOT NULL
),
class_sizes AS (
  SELECT purchased_in_campaign AS c, count(*) AS nc FROM eligible GROUP BY 1
),
quota_base AS (
  SELECT c, nc, nc // 5 AS fl, nc % 5 AS rem,
    (SELECT (sum(nc) + 4) // 5 FROM class_sizes) - (SELECT sum(nc // 5) FROM class_sizes) AS leftover,
    row_number() OVER (ORDER BY nc % 5 DESC, c) AS pos
  FROM class_sizes
),
quotas AS (SELECT c, fl + CASE WHEN pos <= leftover THEN 1 ELSE 0 END AS q FROM quota_base),
split AS (
  SELECT e.*,
    CASE WHEN row_number() OVER (
      PARTITION BY e.purchased_in_campaign
      ORDER BY md5('42:split:' || e.customer_id), e.customer_id, e.base_propensity_score,
        e.purchased_same_period_1yr_ago, e.purchased_same_period_2yr_ago, e.purchased_month_minus_1,
        e.purchased_month_minus_2, e.purchased_month_minus_3, e.birthday_occasion_flag,
        e.anniversary_occasion_flag, e.total_orders_lifetime, e.lifetime_value,
        e.days_since_last_order) <= q.q THEN 'holdout' ELSE 'train' END AS split
  FROM eligible e JOIN quotas q ON q.c = e.purchased_in_campaign
),
holdout AS (
  SELECT customer_id, purchased_in_campaign,
    0.0068::DOUBLE * base_propensity_score + 1.037::DOUBLE * purchased_same_period_1yr_ago
      + 0.704::DOUBLE * purchased_same_period_2yr_ago + 0.821::DOUBLE * purchased_month_minus_1
      + 0.560::DOUBLE * purchased_month_minus_2 + 0.463::DOUBLE * purchased_month_minus_3 AS zf
  FROM split WHERE split = 'holdout'
),
holdout_scored AS (
  SELECT *, 1.0 / (1.0 + exp(-(zf + (-3.784)::DOUBLE))) AS score, zf + (-2.0)::DOUBLE AS z2
  FROM holdout
),
holdout_deciled AS (
  SELECT *,
    CASE WHEN count(score) OVER () = 1 THEN 10
         ELSE 11 - greatest(1, ceil(10.0 * (rank() OVER (ORDER BY score) - 1)
                                    / (count(score) OVER () - 1))) END::INTEGER AS decile
  FROM holdout_scored
)"""


def _with(body: str, split: bool = False) -> str:
    ctes = SCORED_CTES + ("," + _SPLIT_CTES if split else "")
    return f"WITH {ctes}\n{body}"


_SHARES = "base_score_contribution_pct, recent_behavior_contribution_pct, momentum_contribution_pct"
_FEATURES = "x0 AS base_propensity_score, x1 AS purchased_same_period_1yr_ago, " \
    "x2 AS purchased_same_period_2yr_ago, x3 AS purchased_month_minus_1, " \
    "x4 AS purchased_month_minus_2, x5 AS purchased_month_minus_3"

SCORE_CUSTOMERS = _with(
    f"SELECT customer_id, predicted_score, model_decile, model_subdecile, {_SHARES}, {_FEATURES} "
    "FROM scored"
)
CAMPAIGN_REPORT = _with("SELECT * FROM report")
SCORE_DECILES = _with("SELECT customer_id, predicted_score, model_decile FROM scored")
SCORE_SUBDECILES = _with(
    "SELECT customer_id, predicted_score, model_decile, model_subdecile FROM scored"
)
SCORE_ATTRIBUTION = _with(
    f"""SELECT customer_id,
  CASE WHEN missing THEN NULL ELSE cb END AS base_contribution,
  CASE WHEN missing THEN NULL ELSE cs END AS seasonal_contribution,
  CASE WHEN missing THEN NULL ELSE cm END AS momentum_contribution,
  {_SHARES} FROM scored"""
)
PREDICT_CLASS = _with(
    """SELECT customer_id,
  CASE WHEN missing THEN NULL ELSE z - (-3.784)::DOUBLE + (-2.0)::DOUBLE END AS linear_score,
  CASE WHEN missing THEN NULL WHEN z - (-3.784)::DOUBLE + (-2.0)::DOUBLE > 0 THEN 1 ELSE 0 END
    AS predicted_class
FROM scored"""
)
CAMPAIGN_TIER = _with("SELECT customer_id, model_decile, campaign_tier FROM report")
DECILE_PROFILE = _with(
    """SELECT model_decile, count(*)::BIGINT AS n_customers,
  round_even(sum(u) / (count(u) * 1000000.0) * 1000, 0) / 1000 AS avg_score,
  round_even(sum(round(base_score_contribution_pct * 10)::BIGINT)
             / (count(base_score_contribution_pct) * 10.0) * 1000, 0) / 1000 AS avg_base_contrib,
  round_even(sum(round(recent_behavior_contribution_pct * 10)::BIGINT)
             / (count(recent_behavior_contribution_pct) * 10.0) * 1000, 0) / 1000 AS avg_recency_contrib,
  round_even(sum(round(momentum_contribution_pct * 10)::BIGINT)
             / (count(momentum_contribution_pct) * 10.0) * 1000, 0) / 1000 AS avg_momentum_contrib
FROM scored WHERE model_decile IS NOT NULL GROUP BY model_decile ORDER BY model_decile"""
)
LIFT_TABLE = _with(
    """SELECT model_decile, n_customers, n_converters, avg_predicted_score,
  n_converters / n_customers AS conversion_rate,
  CASE WHEN pop = 0 THEN NULL ELSE (n_converters / n_customers) / pop END AS lift_vs_baseline,
  pop AS population_rate
FROM (
  SELECT model_decile, count(*)::BIGINT AS n_customers,
    sum(purchased_in_campaign)::BIGINT AS n_converters,
    avg(predicted_score) AS avg_predicted_score,
    sum(sum(purchased_in_campaign)) OVER () / sum(count(*)) OVER () AS pop
  FROM report WHERE model_decile IS NOT NULL GROUP BY model_decile
) ORDER BY model_decile"""
)
LIFT_HEADLINE = _with(
    """, lt AS (
  SELECT model_decile, n_converters, n_converters / n_customers AS conversion_rate, pop,
    CASE WHEN pop = 0 THEN NULL ELSE (n_converters / n_customers) / pop END AS lift
  FROM (SELECT model_decile, count(*) AS n_customers, sum(purchased_in_campaign) AS n_converters,
          sum(sum(purchased_in_campaign)) OVER () / sum(count(*)) OVER () AS pop
        FROM report WHERE model_decile IS NOT NULL GROUP BY model_decile)
)
SELECT
  CASE WHEN max(CASE WHEN model_decile = 1 THEN 1 END) IS NULL OR sum(n_converters) = 0 THEN NULL
       ELSE sum(CASE WHEN model_decile = 1 THEN n_converters END) / sum(n_converters) END
    AS decile_1_converter_share,
  max(CASE WHEN model_decile = 1 THEN conversion_rate END) AS decile_1_conversion_rate,
  max(pop) AS population_rate,
  max(CASE WHEN model_decile = 1 THEN lift END) AS decile_1_lift
FROM lt"""
)
DECILE_CONVERSION = _with(
    """SELECT model_decile, conversion_rate, overall_rate, conversion_rate / 0.073 AS lift_ratio,
  CASE WHEN conversion_rate / 0.073 >= 1.05 THEN 'above'
       WHEN conversion_rate / 0.073 <= 0.95 THEN 'below' ELSE 'neutral' END AS lift_band
FROM (
  SELECT model_decile, avg(purchased_in_campaign) AS conversion_rate,
    (SELECT avg(purchased_in_campaign) FROM report) AS overall_rate
  FROM report WHERE model_decile IS NOT NULL GROUP BY model_decile
) ORDER BY model_decile"""
)
LIFT_BAND = _with(
    """SELECT model_decile, conversion_rate, conversion_rate / 0.073 AS lift_ratio,
  CASE WHEN conversion_rate / 0.073 >= 1.05 THEN 'above'
       WHEN conversion_rate / 0.073 <= 0.95 THEN 'below' ELSE 'neutral' END AS lift_band
FROM (SELECT model_decile, avg(purchased_in_campaign) AS conversion_rate
      FROM report WHERE model_decile IS NOT NULL GROUP BY model_decile)
ORDER BY model_decile"""
)
TIER_SUMMARY = _with(
    """SELECT r.campaign_tier, t.tier_rank, count(*)::BIGINT AS customers,
  coalesce(sum(purchased_in_campaign), 0)::BIGINT AS converters,
  avg(purchased_in_campaign) AS conversion_rate,
  avg(purchased_in_campaign) / 0.073 AS lift_ratio,
  CASE WHEN avg(purchased_in_campaign) / 0.073 >= 1.05 THEN 'above'
       WHEN avg(purchased_in_campaign) / 0.073 <= 0.95 THEN 'below'
       WHEN avg(purchased_in_campaign) IS NOT NULL THEN 'neutral' END AS lift_band,
  avg(base_score_contribution_pct) AS avg_health,
  avg(recent_behavior_contribution_pct) AS avg_seasonal,
  avg(momentum_contribution_pct) AS avg_activity
FROM report r JOIN tiers t ON t.campaign_tier = r.campaign_tier
GROUP BY r.campaign_tier, t.tier_rank ORDER BY t.tier_rank"""
)
DRIVER_MIX = _with(
    f"""SELECT t.campaign_tier, t.tier_rank,
  avg(r.base_score_contribution_pct) AS base_score_contribution_pct,
  avg(r.recent_behavior_contribution_pct) AS recent_behavior_contribution_pct,
  avg(r.momentum_contribution_pct) AS momentum_contribution_pct
FROM tiers t LEFT JOIN report r ON r.campaign_tier = t.campaign_tier
GROUP BY t.campaign_tier, t.tier_rank ORDER BY t.tier_rank"""
)
TIER_ORDER = _with(
    """SELECT DISTINCT r.campaign_tier, t.tier_rank FROM report r
JOIN tiers t ON t.campaign_tier = r.campaign_tier ORDER BY t.tier_rank"""
)
CAMPAIGN_KPIS = _with(
    """SELECT count(*)::BIGINT AS customers_scored,
  count(*) FILTER (WHERE model_decile = 1)::BIGINT AS priority_customers,
  count(*) FILTER (WHERE model_decile = 1) / count(*) AS priority_share,
  CASE WHEN avg(predicted_score) FILTER (WHERE model_decile = 1) IS NULL THEN NULL
       WHEN avg(predicted_score) IS NULL OR avg(predicted_score) <= 0 THEN 0.0
       ELSE avg(predicted_score) FILTER (WHERE model_decile = 1) / avg(predicted_score) END
    AS score_lift
FROM report"""
)
TOP_TIER_DRIVER = _with(
    """SELECT
  CASE WHEN b IS NULL THEN NULL
       WHEN b >= s AND b >= m THEN 'Customer Health Score'
       WHEN s >= m THEN 'Seasonal Return Signal' ELSE 'Recent Activity Signal' END AS driver_name,
  greatest(b, s, m) AS driver_value
FROM (SELECT avg(base_score_contribution_pct) AS b, avg(recent_behavior_contribution_pct) AS s,
        avg(momentum_contribution_pct) AS m FROM report WHERE model_decile = 1)"""
)
BUDGET_EFFICIENCY = _with(
    """SELECT 100.0 * count(*) FILTER (WHERE campaign_tier IN ('Priority', 'High Reach', 'Broad Reach'))
         / count(*) AS top_tiers_list_pct,
  CASE WHEN count(*) FILTER (WHERE predicted_score >= t) = 0 THEN 0.0
       ELSE 100.0 * count(*) FILTER (WHERE predicted_score >= t
                                     AND campaign_tier IN ('Priority', 'High Reach', 'Broad Reach'))
            / count(*) FILTER (WHERE predicted_score >= t) END AS buyer_capture_pct,
  count(*) FILTER (WHERE campaign_tier = 'Suppress')::BIGINT AS suppress_count,
  100.0 * count(*) FILTER (WHERE campaign_tier = 'Suppress') / count(*) AS suppress_pct
FROM report, (SELECT quantile_cont(predicted_score, 0.8) AS t FROM report)"""
)
DOMINANT_DRIVER_FILTER = _with(
    """SELECT * FROM report
WHERE recent_behavior_contribution_pct >= base_score_contribution_pct
  AND recent_behavior_contribution_pct >= momentum_contribution_pct"""
)
SEGMENT_FILTER = _with(
    """SELECT customer_id, model_subdecile AS subdecile, campaign_tier,
  predicted_score AS propensity_score, purchased_in_campaign AS converted,
  base_score_contribution_pct AS health_score_pct, recent_behavior_contribution_pct AS seasonal_signal_pct,
  momentum_contribution_pct AS activity_signal_pct
FROM report WHERE campaign_tier IN ('Priority', 'High Reach')
  AND predicted_score >= (SELECT min(predicted_score) FROM report)
ORDER BY propensity_score DESC"""
)
SEGMENT_SUMMARY = _with(
    """SELECT count(*) FILTER (WHERE seg)::BIGINT AS n_rows,
  avg(base_score_contribution_pct) FILTER (WHERE seg) AS avg_health,
  avg(recent_behavior_contribution_pct) FILTER (WHERE seg) AS avg_seasonal,
  avg(momentum_contribution_pct) FILTER (WHERE seg) AS avg_activity,
  min(predicted_score) AS min_score, max(predicted_score) AS max_score
FROM (SELECT *, coalesce(campaign_tier IN ('Priority', 'High Reach') AND predicted_score IS NOT NULL,
                         false) AS seg FROM report)"""
)
SCORED_EXPORT = _with(
    """SELECT customer_id, predicted_score AS conversion_likelihood, campaign_tier,
  model_decile AS decile, model_subdecile AS subdecile,
  base_score_contribution_pct AS customer_health_score_pct,
  recent_behavior_contribution_pct AS seasonal_return_signal_pct,
  momentum_contribution_pct AS recent_activity_signal_pct
FROM report"""
)
RANKED_CUSTOMERS = _with(
    """SELECT customer_id, model_decile, predicted_score,
  row_number() OVER (ORDER BY model_decile ASC NULLS LAST, predicted_score DESC NULLS LAST,
                     customer_id)::BIGINT AS list_position
FROM scored"""
)
TOP_CUSTOMERS = _with(
    """SELECT customer_id, predicted_score AS conversion_likelihood, campaign_tier,
  model_decile AS decile, model_subdecile AS subdecile,
  base_score_contribution_pct AS customer_health_score_pct,
  recent_behavior_contribution_pct AS seasonal_return_signal_pct,
  momentum_contribution_pct AS recent_activity_signal_pct
FROM report ORDER BY model_decile ASC NULLS LAST, predicted_score DESC NULLS LAST, customer_id
LIMIT 100"""
)
JOIN_OUTCOMES = _with(
    """SELECT s.customer_id, s.model_decile, s.predicted_score, o.purchased_in_campaign
FROM scored s JOIN outcomes o ON o.customer_id = s.customer_id"""
)
ATTACH_OUTCOMES = _with(
    """SELECT s.customer_id, s.model_decile, s.predicted_score, o.purchased_in_campaign
FROM scored s LEFT JOIN outcomes o ON o.customer_id = s.customer_id"""
)
VALIDATE_CAMPAIGN = _with(
    """SELECT model_decile, n_customers, n_converters, avg_predicted_score,
  n_converters / n_customers AS conversion_rate,
  CASE WHEN pop = 0 THEN NULL ELSE (n_converters / n_customers) / pop END AS lift_vs_baseline,
  pop AS population_rate
FROM (
  SELECT s.model_decile, count(*)::BIGINT AS n_customers,
    sum(o.purchased_in_campaign)::BIGINT AS n_converters,
    avg(s.predicted_score) AS avg_predicted_score,
    sum(sum(o.purchased_in_campaign)) OVER () / sum(count(*)) OVER () AS pop
  FROM scored s JOIN outcomes o ON o.customer_id = s.customer_id
  WHERE s.model_decile IS NOT NULL GROUP BY s.model_decile
) ORDER BY model_decile"""
)
_BOUNDS = """SELECT feature, lower, upper, coalesce(lower = 0 AND upper = 1, false) AS is_binary
FROM (
  SELECT 'base_propensity_score' AS feature, quantile_cont(x0, 0.02) AS lower, quantile_cont(x0, 0.98) AS upper, 1 AS o FROM feats
  UNION ALL SELECT 'purchased_same_period_1yr_ago', quantile_cont(x1, 0.02), quantile_cont(x1, 0.98), 2 FROM feats
  UNION ALL SELECT 'purchased_same_period_2yr_ago', quantile_cont(x2, 0.02), quantile_cont(x2, 0.98), 3 FROM feats
  UNION ALL SELECT 'purchased_month_minus_1', quantile_cont(x3, 0.02), quantile_cont(x3, 0.98), 4 FROM feats
  UNION ALL SELECT 'purchased_month_minus_2', quantile_cont(x4, 0.02), quantile_cont(x4, 0.98), 5 FROM feats
  UNION ALL SELECT 'purchased_month_minus_3', quantile_cont(x5, 0.02), quantile_cont(x5, 0.98), 6 FROM feats
) ORDER BY o"""
WINSOR_BOUNDS = _with(_BOUNDS)
_CLIP = """, b AS (SELECT
    max(CASE WHEN feature = 'base_propensity_score' THEN lower END) AS l0,
    max(CASE WHEN feature = 'base_propensity_score' THEN upper END) AS u0,
    max(CASE WHEN feature = 'purchased_same_period_1yr_ago' THEN lower END) AS l1,
    max(CASE WHEN feature = 'purchased_same_period_1yr_ago' THEN upper END) AS u1,
    max(CASE WHEN feature = 'purchased_same_period_2yr_ago' THEN lower END) AS l2,
    max(CASE WHEN feature = 'purchased_same_period_2yr_ago' THEN upper END) AS u2,
    max(CASE WHEN feature = 'purchased_month_minus_1' THEN lower END) AS l3,
    max(CASE WHEN feature = 'purchased_month_minus_1' THEN upper END) AS u3,
    max(CASE WHEN feature = 'purchased_month_minus_2' THEN lower END) AS l4,
    max(CASE WHEN feature = 'purchased_month_minus_2' THEN upper END) AS u4,
    max(CASE WHEN feature = 'purchased_month_minus_3' THEN lower END) AS l5,
    max(CASE WHEN feature = 'purchased_month_minus_3' THEN upper END) AS u5
  FROM (""" + _BOUNDS + """)
),
clipped AS (
  SELECT customer_id,
    CASE WHEN x0 < l0 THEN l0 WHEN x0 > u0 THEN u0 ELSE x0 END AS c0,
    CASE WHEN x1 < l1 THEN l1 WHEN x1 > u1 THEN u1 ELSE x1 END AS c1,
    CASE WHEN x2 < l2 THEN l2 WHEN x2 > u2 THEN u2 ELSE x2 END AS c2,
    CASE WHEN x3 < l3 THEN l3 WHEN x3 > u3 THEN u3 ELSE x3 END AS c3,
    CASE WHEN x4 < l4 THEN l4 WHEN x4 > u4 THEN u4 ELSE x4 END AS c4,
    CASE WHEN x5 < l5 THEN l5 WHEN x5 > u5 THEN u5 ELSE x5 END AS c5
  FROM feats, b
)"""
WINSORIZE = _with(
    _CLIP
    + """
SELECT customer_id, c0 AS base_propensity_score, c1 AS purchased_same_period_1yr_ago,
  c2 AS purchased_same_period_2yr_ago, c3 AS purchased_month_minus_1,
  c4 AS purchased_month_minus_2, c5 AS purchased_month_minus_3 FROM clipped"""
)
PREDICT_SCORE = _with(
    _CLIP
    + """, lin AS (
  SELECT customer_id, 0.0068::DOUBLE * c0 + 1.037::DOUBLE * c1 + 0.704::DOUBLE * c2
    + 0.821::DOUBLE * c3 + 0.560::DOUBLE * c4 + 0.463::DOUBLE * c5 + (-3.784)::DOUBLE AS z
  FROM clipped
)
SELECT customer_id, z AS linear_score, 1.0 / (1.0 + exp(-z)) AS score_raw,
  round_even(1.0 / (1.0 + exp(-z)) * 1000000.0, 0) / 1000000.0 AS predicted_score
FROM lin"""
)
STRATIFIED_SPLIT = _with(
    "SELECT customer_id, purchased_in_campaign, split FROM split", split=True
)
CLASS_BALANCE = _with(
    """SELECT split, rows, converters, converters / rows AS conversion_rate FROM (
  SELECT 'all' AS split, count(*)::BIGINT AS rows, sum(purchased_in_campaign)::BIGINT AS converters, 1 AS o
  FROM customer_features
  UNION ALL SELECT 'train', count(*)::BIGINT, coalesce(sum(purchased_in_campaign), 0)::BIGINT, 2
  FROM split WHERE split = 'train'
  UNION ALL SELECT 'holdout', count(*)::BIGINT, coalesce(sum(purchased_in_campaign), 0)::BIGINT, 3
  FROM split WHERE split = 'holdout'
) ORDER BY o""",
    split=True,
)
CLASS_WEIGHTS = _with(
    """SELECT purchased_in_campaign, count(*)::BIGINT AS n_rows,
  sum(count(*)) OVER () / (2.0 * count(*)) AS weight
FROM split WHERE split = 'train' GROUP BY purchased_in_campaign ORDER BY purchased_in_campaign""",
    split=True,
)
TOP_DECILE_LIFT = _with(
    """SELECT
  CASE WHEN sum(purchased_in_campaign) > 0
       THEN coalesce(sum(purchased_in_campaign) FILTER (WHERE decile = 1), 0) / sum(purchased_in_campaign)
  END AS decile_1_converter_share,
  coalesce(sum(purchased_in_campaign) FILTER (WHERE decile = 1), 0)
    / nullif(count(*) FILTER (WHERE decile = 1), 0) AS decile_1_conversion_rate,
  sum(purchased_in_campaign) / count(*) AS population_conversion_rate,
  CASE WHEN sum(purchased_in_campaign) / count(*) = 0 THEN 0.0
       ELSE (coalesce(sum(purchased_in_campaign) FILTER (WHERE decile = 1), 0)
             / nullif(count(*) FILTER (WHERE decile = 1), 0))
            / (sum(purchased_in_campaign) / count(*)) END AS lift_multiplier
FROM holdout_deciled""",
    split=True,
)
HOLDOUT_DECILE_TABLE = _with(
    """SELECT decile, count(*)::BIGINT AS n_customers, sum(purchased_in_campaign)::BIGINT AS n_converters,
  sum(purchased_in_campaign) / count(*) AS conversion_rate
FROM holdout_deciled GROUP BY decile ORDER BY decile""",
    split=True,
)
ROC_AUC = _with(
    """SELECT n_pos, n_neg,
  CASE WHEN n_pos > 0 AND n_neg > 0 THEN twice / (2.0 * n_pos * n_neg) END AS auc
FROM (
  SELECT (SELECT count(*) FROM holdout_scored WHERE purchased_in_campaign = 1)::BIGINT AS n_pos,
         (SELECT count(*) FROM holdout_scored WHERE purchased_in_campaign = 0)::BIGINT AS n_neg,
         (SELECT coalesce(sum(CASE WHEN p.score > n.score THEN 2 WHEN p.score = n.score THEN 1 ELSE 0 END), 0)
          FROM holdout_scored p JOIN holdout_scored n
            ON p.purchased_in_campaign = 1 AND n.purchased_in_campaign = 0)::DOUBLE AS twice
)""",
    split=True,
)
CLASSIFICATION_REPORT = _with(
    """, cm AS (
  SELECT count(*) AS total,
    count(*) FILTER (WHERE z2 <= 0) AS pred0, count(*) FILTER (WHERE z2 > 0) AS pred1,
    count(*) FILTER (WHERE purchased_in_campaign = 0) AS sup0,
    count(*) FILTER (WHERE purchased_in_campaign = 1) AS sup1,
    count(*) FILTER (WHERE purchased_in_campaign = 0 AND z2 <= 0) AS hit0,
    count(*) FILTER (WHERE purchased_in_campaign = 1 AND z2 > 0) AS hit1
  FROM holdout_scored
),
pr AS (
  SELECT *,
    CASE WHEN pred0 = 0 THEN 0.0 ELSE hit0 / pred0 END AS p0,
    CASE WHEN pred1 = 0 THEN 0.0 ELSE hit1 / pred1 END AS p1,
    CASE WHEN sup0 = 0 THEN 0.0 ELSE hit0 / sup0 END AS r0,
    CASE WHEN sup1 = 0 THEN 0.0 ELSE hit1 / sup1 END AS r1
  FROM cm
),
f AS (
  SELECT *,
    CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2.0 * p0 * r0 / (p0 + r0) END AS f0,
    CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2.0 * p1 * r1 / (p1 + r1) END AS f1
  FROM pr
)
SELECT '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1_score, sup0::BIGINT AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, sup1::BIGINT FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, CASE WHEN total = 0 THEN 0.0 ELSE (hit0 + hit1) / total END,
  total::BIGINT FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, total::BIGINT FROM f
UNION ALL SELECT 'weighted avg',
  CASE WHEN total = 0 THEN 0.0 ELSE (p0 * sup0 + p1 * sup1) / total END,
  CASE WHEN total = 0 THEN 0.0 ELSE (r0 * sup0 + r1 * sup1) / total END,
  CASE WHEN total = 0 THEN 0.0 ELSE (f0 * sup0 + f1 * sup1) / total END,
  total::BIGINT FROM f""",
    split=True,
)
COEFFICIENT_RANKING = """SELECT feature, coefficient,
  row_number() OVER (ORDER BY coefficient DESC, feature)::INTEGER AS coefficient_rank
FROM (VALUES ('base_propensity_score', 0.0068::DOUBLE), ('purchased_same_period_1yr_ago', 1.037::DOUBLE),
             ('purchased_same_period_2yr_ago', 0.704::DOUBLE), ('purchased_month_minus_1', 0.821::DOUBLE),
             ('purchased_month_minus_2', 0.560::DOUBLE), ('purchased_month_minus_3', 0.463::DOUBLE))
  t(feature, coefficient)
ORDER BY coefficient_rank"""
_PROFILE_COLUMNS = (
    "base_propensity_score", "purchased_same_period_1yr_ago", "purchased_same_period_2yr_ago",
    "purchased_month_minus_1", "purchased_month_minus_2", "purchased_month_minus_3",
    "birthday_occasion_flag", "anniversary_occasion_flag", "total_orders_lifetime",
    "lifetime_value", "days_since_last_order", "purchased_in_campaign",
)


def _profile_sql() -> str:
    parts = []
    for i, c in enumerate(_PROFILE_COLUMNS):
        v = f"CASE WHEN isnan({c}::DOUBLE) THEN NULL ELSE {c}::DOUBLE END"
        parts.append(
            f"SELECT '{c}' AS column_name, count({v})::BIGINT AS n, avg({v}) AS mean, "
            f"stddev_samp({v}) AS std, min({v}) AS min, quantile_cont({v}, 0.25) AS q25, "
            f"quantile_cont({v}, 0.5) AS median, quantile_cont({v}, 0.75) AS q75, "
            f"max({v}) AS max, {i} AS o FROM customer_features"
        )
    body = "\nUNION ALL ".join(parts)
    stats = ", ".join(
        f"round_even({s} * 1000, 0) / 1000 AS {s}"
        for s in ("mean", "std", "min", "q25", "median", "q75", "max")
    )
    return f"SELECT column_name, n, {stats} FROM (\n{body}\n) ORDER BY o"


FEATURE_PROFILE = _profile_sql()
SUBDECILE_PROFILE = _with(
    """SELECT model_decile, model_subdecile, count(*)::BIGINT AS n_customers,
  min(predicted_score) AS min_score, max(predicted_score) AS max_score
FROM scored WHERE model_subdecile IS NOT NULL
GROUP BY model_decile, model_subdecile
ORDER BY model_decile, split_part(model_subdecile, '_', 2)::INTEGER"""
)
