"""Reference SQL (DuckDB dialect) for the bank's monthly figures."""

MONTHLY_STATEMENTS_SQL = """
WITH entries AS (
    SELECT customer_id, date_trunc('month', txn_date)::DATE AS month_start, lower(rtrim(txn_type)) AS kind,
           coalesce(txn_amount, 0)::BIGINT AS amount
    FROM ledger_entries),
months AS (
    SELECT customer_id,
           unnest(generate_series(min(month_start), (SELECT max(month_start) FROM entries), INTERVAL 1 MONTH))::DATE AS month_start
    FROM entries GROUP BY customer_id),
moved AS (
    SELECT m.customer_id, m.month_start,
           coalesce(sum(amount) FILTER (kind = 'deposit'), 0)::BIGINT AS deposits,
           coalesce(sum(amount) FILTER (kind = 'purchase'), 0)::BIGINT AS purchases,
           coalesce(sum(amount) FILTER (kind NOT IN ('deposit', 'purchase')), 0)::BIGINT AS withdrawals,
           count(*) FILTER (kind = 'deposit') AS deposit_count,
           count(*) FILTER (kind = 'purchase') AS purchase_count,
           count(*) FILTER (kind NOT IN ('deposit', 'purchase')) AS withdrawal_count
    FROM months m LEFT JOIN entries e ON e.customer_id = m.customer_id AND e.month_start = m.month_start
    GROUP BY m.customer_id, m.month_start),
closed AS (
    SELECT *, sum(deposits - purchases - withdrawals)
              OVER (PARTITION BY customer_id ORDER BY month_start)::BIGINT AS closing_balance
    FROM moved)
SELECT customer_id, month_start, closing_balance - deposits + purchases + withdrawals AS opening_balance,
       deposits, purchases, withdrawals, deposit_count, purchase_count, withdrawal_count, closing_balance
FROM closed"""

NODE_HOLDINGS_SQL = """
WITH ends AS (
    SELECT last_day(m::DATE) AS month_end
    FROM (SELECT unnest(generate_series(date_trunc('month', min(txn_date)), max(txn_date)::TIMESTAMP, INTERVAL 1 MONTH)) AS m
          FROM ledger_entries)),
placed AS (
    SELECT month_end, customer_id, region_id, node_id
    FROM ends JOIN node_assignments ON month_end BETWEEN start_date AND end_date
    QUALIFY row_number() OVER (PARTITION BY month_end, customer_id ORDER BY start_date DESC, region_id, node_id) = 1),
net AS (
    SELECT customer_id, last_day(txn_date) AS month_end,
           sum(CASE WHEN lower(rtrim(txn_type)) = 'deposit' THEN txn_amount ELSE -txn_amount END) AS net
    FROM ledger_entries GROUP BY ALL),
held AS (
    SELECT p.month_end, p.region_id, p.node_id, p.customer_id, coalesce(sum(n.net), 0) AS balance
    FROM placed p LEFT JOIN net n ON n.customer_id = p.customer_id AND n.month_end <= p.month_end
    GROUP BY ALL)
SELECT h.month_end, h.region_id, h.node_id, r.region_name, count(*) AS customers,
       count(*) FILTER (balance < 0) AS overdrawn, sum(balance)::BIGINT AS total_balance
FROM held h LEFT JOIN bank_regions r ON r.region_id = h.region_id
GROUP BY ALL"""
