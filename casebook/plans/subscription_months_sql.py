"""Reference SQL (DuckDB dialect) for the monthly subscription figures.  They look up every
customer's plan at every month end."""

PAYMENTS_SQL = """
WITH starts AS (SELECT customer_id, start_date, max(plan_id) AS plan_id FROM plan_events GROUP BY ALL),
held AS (
    SELECT *, least(coalesce(lead(start_date) OVER (PARTITION BY customer_id ORDER BY start_date) - 1, DATE '2021-12-31'),
                    DATE '2021-12-31') AS last
    FROM starts),
charges AS (
    SELECT customer_id, plan_id, last, (start_date + to_months(n::INT))::DATE AS payment_date
    FROM held, range(0, 1200) r(n)
    WHERE plan_id IN (1, 2) OR plan_id = 3 AND n % 12 = 0)
SELECT c.customer_id, row_number() OVER (PARTITION BY c.customer_id ORDER BY payment_date)::INT AS payment_no,
       payment_date, c.plan_id, p.plan_name, p.price AS amount
FROM charges c JOIN plan_catalog p ON p.plan_id = c.plan_id
WHERE payment_date <= last AND p.price IS NOT NULL"""

RETENTION_COHORTS_SQL = """
WITH cohort AS (
    SELECT customer_id, date_trunc('month', min(start_date))::DATE AS cohort_month
    FROM plan_events WHERE plan_id = 0 GROUP BY customer_id),
months AS (
    SELECT cohort_month, customer_id,
           unnest(generate_series(cohort_month, (SELECT max(start_date) FROM plan_events), INTERVAL 1 MONTH))::DATE AS month_start
    FROM cohort),
held AS (
    SELECT m.cohort_month, m.month_start, m.customer_id, arg_max(e.plan_id, (e.start_date, e.plan_id)) AS plan_id
    FROM months m JOIN plan_events e ON e.customer_id = m.customer_id AND e.start_date <= last_day(m.month_start)
    GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, month_start)::INT AS months_since, count(*) AS customers,
       count(*) FILTER (plan_id <> 4) AS retained, count(*) FILTER (plan_id IN (1, 2, 3)) AS paying,
       100.0::DOUBLE * count(*) FILTER (plan_id <> 4) / count(*) AS retained_pct
FROM held GROUP BY cohort_month, month_start"""

PLAN_CALENDAR_SQL = """
WITH events AS (SELECT DISTINCT e.* FROM plan_events e JOIN plan_catalog USING (plan_id)),
months AS (
    SELECT unnest(generate_series(date_trunc('month', min(start_date)), max(start_date)::TIMESTAMP, INTERVAL 1 MONTH))::DATE AS month_start
    FROM events),
held AS (
    SELECT month_start, customer_id, arg_max(plan_id, (start_date, plan_id)) AS plan_id
    FROM months JOIN events ON start_date <= last_day(month_start) GROUP BY ALL)
SELECT m.month_start, p.plan_id, p.plan_name,
       (SELECT count(*) FROM events e WHERE e.plan_id = p.plan_id AND date_trunc('month', e.start_date) = m.month_start) AS starts,
       (SELECT count(*) FROM held h WHERE h.plan_id = p.plan_id AND h.month_start = m.month_start) AS holders,
       100.0::DOUBLE * (SELECT count(*) FROM held h WHERE h.plan_id = p.plan_id AND h.month_start = m.month_start)
           / (SELECT count(*) FROM held h WHERE h.month_start = m.month_start) AS holder_pct
FROM months m, plan_catalog p"""
