"""Reference SQL (DuckDB dialect) for the final tables of the incremental jobs, computed
in one batch over the whole source.  Tests compare each job's table with its query."""

DAILY_REVENUE_SQL = """
SELECT branch, date, COUNT(*)::BIGINT AS sales, SUM(quantity)::BIGINT AS units, SUM(total) AS revenue
FROM till_receipts GROUP BY branch, date"""

MONTH_BALANCES_SQL = """
WITH m AS (
  SELECT customer_id, date_trunc('month', txn_date)::DATE AS month_start,
         SUM(CASE WHEN lower(rtrim(txn_type)) = 'deposit' THEN txn_amount::BIGINT ELSE -txn_amount::BIGINT END)
           AS net_amount
  FROM ledger_entries GROUP BY 1, 2)
SELECT customer_id, month_start, net_amount::BIGINT AS net_amount,
       SUM(net_amount) OVER (PARTITION BY customer_id ORDER BY month_start
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS balance
FROM m"""

CURRENT_PLANS_SQL = """
WITH e AS (SELECT DISTINCT customer_id, plan_id, start_date FROM plan_events
           WHERE customer_id IS NOT NULL AND plan_id IS NOT NULL AND start_date IS NOT NULL)
SELECT customer_id, arg_max(plan_id, (start_date, plan_id)) AS current_plan_id,
       MAX(start_date) AS since_date, COUNT(*)::BIGINT AS changes
FROM e GROUP BY customer_id"""
