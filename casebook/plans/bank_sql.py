"""Reference SQL (DuckDB dialect) for the bank questions, over tables registered as views
under their own names.  Tests compare each question with its query."""

NODE_COUNT_SQL = "SELECT COUNT(DISTINCT node_id)::BIGINT AS node_count FROM node_assignments"

NODES_BY_REGION_SQL = """
SELECT n.region_id, r.region_name, COUNT(n.node_id)::BIGINT AS node_count,
       COUNT(DISTINCT n.node_id)::BIGINT AS distinct_nodes
FROM node_assignments n JOIN bank_regions r ON n.region_id = r.region_id
GROUP BY n.region_id, r.region_name"""

CUSTOMERS_BY_REGION_SQL = """
SELECT n.region_id, r.region_name, COUNT(DISTINCT n.customer_id)::BIGINT AS customer_count
FROM node_assignments n JOIN bank_regions r ON n.region_id = r.region_id
GROUP BY n.region_id, r.region_name"""

REALLOCATION_DAYS_SQL = """
SELECT (SUM(end_date - start_date) // COUNT(end_date - start_date))::BIGINT AS avg_change_node_days
FROM node_assignments WHERE end_date <> DATE '9999-12-31'"""

REALLOCATION_PERCENTILES_SQL = """
WITH f AS (SELECT customer_id, region_id, node_id, MIN(start_date) AS first_date
           FROM node_assignments GROUP BY customer_id, region_id, node_id),
m AS (SELECT region_id,
             LEAD(first_date) OVER (PARTITION BY customer_id ORDER BY first_date, region_id, node_id)
               - first_date AS moving_days
      FROM f)
SELECT m.region_id, r.region_name,
       quantile_cont(moving_days, 0.5)::DOUBLE AS median,
       quantile_cont(moving_days, 0.8)::DOUBLE AS percentile_80,
       quantile_cont(moving_days, 0.95)::DOUBLE AS percentile_95
FROM m JOIN bank_regions r ON m.region_id = r.region_id
WHERE moving_days IS NOT NULL
GROUP BY m.region_id, r.region_name"""

TXN_SUMMARY_SQL = """
SELECT lower(rtrim(txn_type)) AS txn_type, COUNT(*)::BIGINT AS unique_count,
       SUM(txn_amount)::BIGINT AS total_amount
FROM ledger_entries GROUP BY lower(rtrim(txn_type))"""

AVERAGE_DEPOSITS_SQL = """
WITH p AS (SELECT customer_id, COUNT(*) AS n, SUM(txn_amount) AS amount FROM ledger_entries
           WHERE lower(rtrim(txn_type)) = 'deposit' GROUP BY customer_id)
SELECT (SUM(n) // COUNT(*))::BIGINT AS avg_deposit_count, (SUM(amount) // COUNT(*))::BIGINT AS avg_deposit_amount
FROM p"""

ACTIVE_CUSTOMERS_SQL = """
WITH p AS (
  SELECT customer_id, month(txn_date) AS month,
         SUM(CASE WHEN lower(rtrim(txn_type)) = 'deposit' THEN 1 ELSE 0 END) AS dep,
         SUM(CASE WHEN lower(rtrim(txn_type)) = 'purchase' THEN 1 ELSE 0 END) AS pur,
         SUM(CASE WHEN lower(rtrim(txn_type)) = 'withdrawl' THEN 1 ELSE 0 END) AS wdl,
         SUM(CASE WHEN lower(rtrim(txn_type)) = 'withdrawal' THEN 1 ELSE 0 END) AS wd
  FROM ledger_entries GROUP BY customer_id, month(txn_date)),
g AS (
  SELECT month::INTEGER AS month,
         COUNT(*) FILTER (WHERE dep > 1 AND (pur = 1 OR wdl = 1))::BIGINT AS customer_count,
         COUNT(*) FILTER (WHERE dep > 1 AND (pur = 1 OR wd = 1))::BIGINT AS count_with_withdrawals
  FROM p GROUP BY month)
SELECT * FROM g WHERE customer_count > 0 OR count_with_withdrawals > 0"""

CLOSING_BALANCE_SQL = """
WITH g AS (
  SELECT customer_id, month(txn_date)::INTEGER AS txn_month, txn_amount,
         SUM(CASE WHEN lower(rtrim(txn_type)) = 'deposit' THEN txn_amount::BIGINT ELSE -txn_amount::BIGINT END)
           AS net_transaction_amt
  FROM ledger_entries GROUP BY customer_id, month(txn_date), txn_amount)
SELECT customer_id, txn_month, txn_amount, net_transaction_amt::BIGINT AS net_transaction_amt,
       SUM(net_transaction_amt) OVER (PARTITION BY customer_id ORDER BY txn_month, txn_amount NULLS FIRST
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS closing_balance,
       SUM(net_transaction_amt) OVER (PARTITION BY customer_id ORDER BY txn_month
                                      RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS month_end_balance
FROM g"""

CUSTOMER_PROFILE_SQL = """
WITH a AS (
  SELECT customer_id,
         arg_max(region_id, (start_date, -region_id)) AS region_id,
         arg_max(node_id, (start_date, -node_id)) FILTER (WHERE end_date = DATE '9999-12-31') AS current_node,
         COUNT(DISTINCT (region_id, node_id, start_date, end_date)) AS allocations
  FROM node_assignments GROUP BY customer_id),
t AS (
  SELECT customer_id,
         COUNT(*) FILTER (WHERE lower(rtrim(txn_type)) = 'deposit') AS deposits,
         COUNT(*) FILTER (WHERE lower(rtrim(txn_type)) = 'withdrawal') AS withdrawals,
         COALESCE(SUM(CASE WHEN lower(rtrim(txn_type)) = 'deposit' THEN txn_amount ELSE -txn_amount END), 0)
           AS balance
  FROM ledger_entries GROUP BY customer_id),
c AS (SELECT customer_id FROM a UNION SELECT customer_id FROM t)
SELECT c.customer_id, a.region_id, r.region_name, a.current_node, a.allocations::BIGINT AS allocations,
       COALESCE(t.deposits, 0)::BIGINT AS deposits, COALESCE(t.withdrawals, 0)::BIGINT AS withdrawals,
       COALESCE(t.balance, 0)::BIGINT AS balance
FROM c LEFT JOIN a ON c.customer_id = a.customer_id LEFT JOIN t ON c.customer_id = t.customer_id
LEFT JOIN bank_regions r ON a.region_id = r.region_id"""

TYPED_LOAD_SQL = """
SELECT customer_id, txn_date, lower(trim(txn_type)) AS txn_type, txn_amount,
       CASE WHEN lower(trim(txn_type)) = 'deposit' THEN txn_amount::BIGINT ELSE -txn_amount::BIGINT END
         AS signed_amount, loaded_at
FROM ledger_entries
WHERE customer_id IS NOT NULL AND txn_date IS NOT NULL
  AND lower(trim(txn_type)) IN ('deposit', 'purchase', 'withdrawal')
  AND txn_amount IS NOT NULL AND txn_amount > 0"""

BALANCE_RANGE_SQL = """
WITH d AS (
  SELECT customer_id, txn_date,
         COALESCE(SUM(CASE WHEN lower(rtrim(txn_type)) = 'deposit' THEN txn_amount::BIGINT
                           ELSE -txn_amount::BIGINT END), 0) AS net
  FROM ledger_entries GROUP BY customer_id, txn_date),
b AS (SELECT customer_id, SUM(net) OVER (PARTITION BY customer_id ORDER BY txn_date
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS balance FROM d)
SELECT customer_id, COUNT(*)::BIGINT AS days, MIN(balance)::BIGINT AS min_balance, AVG(balance)::DOUBLE AS avg_balance,
       MAX(balance)::BIGINT AS max_balance
FROM b GROUP BY customer_id"""
