"""Plain-SQL statements (DuckDB dialect) of the order-history and ingest jobs, used by tests."""

from tierwise.plans.scoring_sql import SCORED_CTES

# One row per order: the load with the greatest loaded_at.
CURRENT_ORDERS = """SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS rn
  FROM order_headers) WHERE rn = 1"""

# Daily distinct orders and value of their latest on-time loads (30-day limit, UTC).
DAILY_ORDERS = """WITH ok AS (
  SELECT * FROM order_headers
  WHERE order_date IS NOT NULL
    AND epoch(loaded_at) < (epoch(order_date::TIMESTAMP) + 31 * 86400)
), latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_date, order_id ORDER BY loaded_at DESC) AS rn
    FROM ok) WHERE rn = 1
)
SELECT order_date, count(*)::BIGINT AS n_orders,
  coalesce(sum(merchandise_amount + shipping_amount), 0)::DECIMAL(23, 2) AS order_value
FROM latest GROUP BY order_date"""

# Purchase flags, lifetime figures and the label for the April 2026 campaign window.
PURCHASE_FEATURES = """WITH dated AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS rn
    FROM order_headers WHERE order_date IS NOT NULL) WHERE rn = 1
), per AS (
  SELECT enterprise_id,
    max(CASE WHEN order_date BETWEEN DATE '2025-04-01' AND DATE '2025-04-30' THEN 1 ELSE 0 END) AS y1,
    max(CASE WHEN order_date BETWEEN DATE '2024-04-01' AND DATE '2024-04-30' THEN 1 ELSE 0 END) AS y2,
    max(CASE WHEN order_date BETWEEN DATE '2026-03-01' AND DATE '2026-03-31' THEN 1 ELSE 0 END) AS m1,
    max(CASE WHEN order_date BETWEEN DATE '2026-02-01' AND DATE '2026-02-28' THEN 1 ELSE 0 END) AS m2,
    max(CASE WHEN order_date BETWEEN DATE '2026-01-01' AND DATE '2026-01-31' THEN 1 ELSE 0 END) AS m3,
    count(*) FILTER (WHERE order_date < DATE '2026-04-01') AS n,
    sum(merchandise_amount + shipping_amount) FILTER (WHERE order_date < DATE '2026-04-01') AS v,
    max(order_date) FILTER (WHERE order_date < DATE '2026-04-01') AS last_before,
    max(CASE WHEN order_date BETWEEN DATE '2026-04-01' AND DATE '2026-04-30' THEN 1 ELSE 0 END) AS label
  FROM dated GROUP BY enterprise_id
)
SELECT c.enterprise_id,
  coalesce(y1, 0)::INTEGER AS purchased_same_period_1yr_ago,
  coalesce(y2, 0)::INTEGER AS purchased_same_period_2yr_ago,
  coalesce(m1, 0)::INTEGER AS purchased_month_minus_1,
  coalesce(m2, 0)::INTEGER AS purchased_month_minus_2,
  coalesce(m3, 0)::INTEGER AS purchased_month_minus_3,
  coalesce(n, 0)::BIGINT AS total_orders_lifetime,
  v::DECIMAL(23, 2) AS lifetime_value,
  (DATE '2026-04-01' - last_before)::INTEGER AS days_since_last_order,
  coalesce(label, 0)::INTEGER AS purchased_in_campaign
FROM (SELECT DISTINCT enterprise_id FROM customer_versions WHERE enterprise_id IS NOT NULL) c
LEFT JOIN per USING (enterprise_id)"""

# Clean feature rows: customers with exactly one distinct valid row.
CLEAN_CUSTOMER_FEATURES = """WITH marked AS (
  SELECT *, coalesce(
    customer_id IS NOT NULL AND trim(customer_id, ' ') <> ''
    AND base_propensity_score IS NOT NULL AND NOT isnan(base_propensity_score)
    AND base_propensity_score BETWEEN 0 AND 10
    AND purchased_same_period_1yr_ago IN (0, 1) AND purchased_same_period_2yr_ago IN (0, 1)
    AND purchased_month_minus_1 IN (0, 1) AND purchased_month_minus_2 IN (0, 1)
    AND purchased_month_minus_3 IN (0, 1) AND purchased_in_campaign IN (0, 1), false) AS ok
  FROM customer_features
), valid AS (SELECT DISTINCT * EXCLUDE (ok) FROM marked WHERE ok),
single AS (SELECT customer_id FROM valid GROUP BY customer_id HAVING count(*) = 1)
SELECT valid.* FROM valid JOIN single USING (customer_id)"""

# Feature rows per ingest outcome: clean customers, invalid rows, conflicting rows.
QUARANTINE_REPORT = CLEAN_CUSTOMER_FEATURES.split("), valid AS")[0] + """),
valid AS (SELECT DISTINCT * EXCLUDE (ok) FROM marked WHERE ok),
per AS (SELECT customer_id, count(*) AS n FROM valid GROUP BY customer_id)
SELECT reason, rows FROM (
  SELECT 'clean' AS reason, count(*)::BIGINT AS rows, 1 AS o FROM per WHERE n = 1
  UNION ALL SELECT 'invalid', count(*)::BIGINT, 2 FROM marked WHERE NOT ok
  UNION ALL SELECT 'conflicting', count(*)::BIGINT, 3 FROM marked
    WHERE ok AND customer_id IN (SELECT customer_id FROM per WHERE n > 1)
) ORDER BY o"""

# Row-level scores and driver shares, without deciles.
STREAMED_SCORES = (
    "WITH "
    + SCORED_CTES
    + """
SELECT customer_id, predicted_score, base_score_contribution_pct,
  recent_behavior_contribution_pct, momentum_contribution_pct FROM shares"""
)
