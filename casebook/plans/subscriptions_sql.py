"""Reference SQL (DuckDB dialect) for the subscription questions, over tables registered
as views under their own names.  Tests compare each question with its query."""

NEXT_CTE = """
WITH nx AS (
  SELECT *, LEAD(plan_id) OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) AS next_plan,
            LEAD(start_date) OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) AS next_date
  FROM plan_events)
"""

PAIRS_CTE = """
WITH pairs AS (
  SELECT (a.start_date - t.start_date)::BIGINT AS days
  FROM plan_events t JOIN plan_events a ON t.customer_id = a.customer_id
  WHERE t.plan_id = 0 AND a.plan_id = 3)
"""

CUSTOMERS_SQL = "SELECT COUNT(DISTINCT customer_id)::BIGINT AS customer_count FROM plan_events"

TRIALS_BY_MONTH_SQL = """
SELECT month(start_date)::INTEGER AS month, COUNT(*)::BIGINT AS dist_of_trial
FROM plan_events WHERE plan_id = 0 GROUP BY month(start_date)"""

STARTS_AFTER_SQL = """
SELECT c.plan_name, COUNT(*)::BIGINT AS dist_of_plan
FROM plan_events e JOIN plan_catalog c ON e.plan_id = c.plan_id
WHERE e.start_date > DATE '2019-12-31' GROUP BY c.plan_name"""

CHURN_RATE_SQL = """
SELECT COUNT(*) FILTER (WHERE plan_id = 4)::BIGINT AS churn,
       round(COUNT(*) FILTER (WHERE plan_id = 4)::DOUBLE / NULLIF(COUNT(DISTINCT customer_id), 0) * 100, 2)
         AS percent_churned
FROM plan_events"""

TRIAL_CHURN_SQL = NEXT_CTE + """
SELECT COUNT(*) FILTER (WHERE plan_id = 0 AND next_plan = 4)::BIGINT AS direct_churn,
       COUNT(*) FILTER (WHERE plan_id = 0 AND next_plan = 4)::DOUBLE / COUNT(*) * 100 AS direct_churn_percentage,
       COUNT(*) FILTER (WHERE plan_id = 0 AND next_plan = 4)::DOUBLE / COUNT(DISTINCT customer_id) * 100
         AS pct_of_customers
FROM nx"""

TRIAL_CONVERSION_SQL = NEXT_CTE + """
SELECT next_plan, COUNT(*)::BIGINT AS converted_customers,
       COUNT(*)::DOUBLE / (SELECT COUNT(*) FROM plan_events) * 100 AS conversion_percentage,
       COUNT(*)::DOUBLE / (SELECT COUNT(DISTINCT customer_id) FROM plan_events) * 100 AS pct_of_customers
FROM nx WHERE plan_id = 0 GROUP BY next_plan"""

PLAN_SNAPSHOT_SQL = """
WITH held AS (
  SELECT customer_id, plan_id FROM plan_events WHERE start_date <= DATE '2020-12-31'
  QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY start_date DESC, plan_id DESC) = 1)
SELECT plan_id, COUNT(DISTINCT customer_id)::BIGINT AS customers,
       round(100.0 * COUNT(DISTINCT customer_id) / (SELECT COUNT(DISTINCT customer_id) FROM plan_events), 1)
         AS percentage
FROM held GROUP BY plan_id"""

ANNUAL_UPGRADES_SQL = NEXT_CTE + """
SELECT COUNT(*) FILTER (WHERE next_plan = 3 AND year(start_date) = 2020)::BIGINT AS annual_plan_count,
       COUNT(*) FILTER (WHERE next_plan = 3 AND year(next_date) = 2020)::BIGINT AS upgrades_in_year
FROM nx"""

DAYS_TO_ANNUAL_SQL = PAIRS_CTE + """
SELECT (SUM(days) // COUNT(days))::BIGINT AS avg_days_to_upgrade FROM pairs"""

UPGRADE_HISTOGRAM_SQL = PAIRS_CTE + """
SELECT CASE WHEN days BETWEEN 0 AND 30 THEN '0-30' WHEN days BETWEEN 31 AND 60 THEN '30-60'
            WHEN days BETWEEN 61 AND 90 THEN '60-90' WHEN days BETWEEN 91 AND 120 THEN '90-120'
            WHEN days BETWEEN 121 AND 150 THEN '120-150' WHEN days BETWEEN 151 AND 180 THEN '150-180'
            WHEN days BETWEEN 181 AND 210 THEN '180-210' WHEN days BETWEEN 211 AND 240 THEN '210-240'
            WHEN days BETWEEN 241 AND 270 THEN '240-270' WHEN days BETWEEN 271 AND 300 THEN '270-300'
            WHEN days BETWEEN 301 AND 330 THEN '300-330' ELSE '230-350' END AS classification,
       COUNT(*)::BIGINT AS dist
FROM pairs GROUP BY classification"""

DOWNGRADES_SQL = """
WITH y AS (
  SELECT *, LEAD(plan_id) OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) AS next_plan
  FROM plan_events WHERE year(start_date) = 2020),
a AS (
  SELECT *, LEAD(plan_id) OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) AS next_plan,
            LEAD(start_date) OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) AS next_date
  FROM plan_events)
SELECT (SELECT COUNT(*) FROM y WHERE plan_id = 2 AND next_plan = 1)::BIGINT AS down_graded_count,
       (SELECT COUNT(*) FROM a WHERE plan_id = 2 AND next_plan = 1 AND year(next_date) = 2020)::BIGINT
         AS downgrades_in_year"""

CUSTOMER_JOURNEY_SQL = """
WITH e AS (SELECT DISTINCT * FROM plan_events WHERE plan_id IS NOT NULL AND start_date IS NOT NULL),
g AS (
  SELECT customer_id,
         MIN(start_date) FILTER (WHERE plan_id = 0) AS trial_date,
         arg_min(plan_id, (start_date, plan_id)) FILTER (WHERE plan_id IN (1, 2, 3)) AS first_paid_plan,
         MIN(start_date) FILTER (WHERE plan_id IN (1, 2, 3)) AS first_paid_date,
         MIN(start_date) FILTER (WHERE plan_id = 3) AS annual_date,
         MIN(start_date) FILTER (WHERE plan_id = 4) AS churn_date,
         COUNT(*)::BIGINT AS changes
  FROM e GROUP BY customer_id)
SELECT customer_id, trial_date, first_paid_plan, first_paid_date, annual_date, churn_date,
       (annual_date - trial_date)::INTEGER AS days_to_annual, changes
FROM g"""

EVENTS_LOAD_SQL = """
SELECT DISTINCT e.customer_id, e.plan_id, c.plan_name, e.start_date
FROM plan_events e JOIN plan_catalog c ON e.plan_id = c.plan_id
WHERE e.customer_id IS NOT NULL AND e.start_date IS NOT NULL"""
