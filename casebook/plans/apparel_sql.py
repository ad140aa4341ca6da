"""Reference SQL (DuckDB dialect) for the apparel reports, over tables registered as views
under their own names.  Tests compare each report with its query."""

PRODUCTS_CTE = """
WITH products AS (
  SELECT sp.product_id, sp.price,
         st.level_text || ' ' || sg.level_text || ' - ' || ct.level_text AS product_name,
         ct.id AS category_id, sg.id AS segment_id, st.id AS style_id,
         ct.level_text AS category_name, sg.level_text AS segment_name, st.level_text AS style_name
  FROM style_prices sp
  JOIN product_tree st ON sp.id = st.id
  JOIN product_tree sg ON st.parent_id = sg.id
  JOIN product_tree ct ON sg.parent_id = ct.id),
sales AS (
  SELECT b.*, p.product_name, p.segment_name, p.category_name
  FROM basket_lines b JOIN products p ON b.prod_id = p.product_id)
"""

PRODUCT_DETAILS_SQL = PRODUCTS_CTE + "SELECT * FROM products"

PRODUCT_TOTALS_SQL = PRODUCTS_CTE + """
SELECT product_name, SUM(qty)::BIGINT AS total_qty, SUM(qty::BIGINT * price)::BIGINT AS revenue,
       (SUM(qty::BIGINT * price * discount) // 100)::BIGINT AS discount_amount
FROM sales GROUP BY product_name"""

TRANSACTIONS_SQL = "SELECT COUNT(DISTINCT txn_id)::BIGINT AS trans_num FROM basket_lines"

BASKET_SIZE_SQL = """
SELECT (SUM(n) // COUNT(*))::BIGINT AS avg_prod_num
FROM (SELECT txn_id, COUNT(DISTINCT prod_id) AS n FROM basket_lines GROUP BY txn_id)"""

BASKET_QUARTILES_SQL = """
SELECT quantile_cont(rev, 0.25)::DOUBLE AS median_25th, quantile_cont(rev, 0.5)::DOUBLE AS median_50th,
       quantile_cont(rev, 0.75)::DOUBLE AS median_75th
FROM (SELECT txn_id, SUM(qty::BIGINT * price)::DOUBLE AS rev FROM basket_lines GROUP BY txn_id)"""

BASKET_DISCOUNT_SQL = """
SELECT (SUM(d) // COUNT(d))::BIGINT AS avg_discount_amount
FROM (SELECT txn_id, SUM(qty::BIGINT * price * discount) // 100 AS d FROM basket_lines GROUP BY txn_id)"""

MEMBER_SPLIT_SQL = """
WITH g AS (SELECT member, COUNT(txn_id) AS trans_num, COUNT(DISTINCT txn_id) AS baskets
           FROM basket_lines GROUP BY member)
SELECT member, trans_num::BIGINT AS trans_num,
       100.0 * trans_num::DOUBLE / (SELECT SUM(trans_num) FROM g)::DOUBLE AS trans_pct,
       baskets::BIGINT AS baskets,
       100.0 * baskets::DOUBLE / (SELECT SUM(baskets) FROM g)::DOUBLE AS basket_pct
FROM g"""

MEMBER_REVENUE_SQL = """
SELECT member, (SUM(rev) // COUNT(*))::BIGINT AS avg_revenue
FROM (SELECT txn_id, member, SUM(qty::BIGINT * price) AS rev FROM basket_lines GROUP BY txn_id, member)
GROUP BY member"""

TOP_PRODUCTS_SQL = PRODUCTS_CTE + """
SELECT product_name, SUM(qty::BIGINT * price)::BIGINT AS revenue_before_discount
FROM sales GROUP BY product_name ORDER BY revenue_before_discount DESC, product_name LIMIT 3"""

SEGMENT_TOTALS_SQL = PRODUCTS_CTE + """
SELECT segment_name, SUM(qty)::BIGINT AS quantity, SUM(qty::BIGINT * price)::BIGINT AS revenue,
       (SUM(qty::BIGINT * price * discount) // 100)::BIGINT AS discount
FROM sales GROUP BY segment_name"""

CATEGORY_TOTALS_SQL = PRODUCTS_CTE + """
SELECT category_name, SUM(qty)::BIGINT AS quantity, SUM(qty::BIGINT * price)::BIGINT AS revenue,
       (SUM(qty::BIGINT * price * discount) // 100)::BIGINT AS discount
FROM sales GROUP BY category_name"""

SEGMENT_LEADERS_SQL = PRODUCTS_CTE + """,
r AS (SELECT segment_name, product_name, SUM(qty::BIGINT * price) AS rev FROM sales
      GROUP BY segment_name, product_name)
SELECT r.segment_name, r.product_name, r.rev::BIGINT AS max_revenue
FROM r JOIN (SELECT segment_name, MAX(rev) AS m FROM r GROUP BY segment_name) x
  ON r.segment_name = x.segment_name AND r.rev = x.m"""

CATEGORY_LEADERS_SQL = PRODUCTS_CTE + """,
r AS (SELECT category_name, product_name, SUM(qty::BIGINT * price) AS rev FROM sales
      GROUP BY category_name, product_name)
SELECT r.category_name, r.product_name, r.rev::BIGINT AS max_revenue
FROM r JOIN (SELECT category_name, MAX(rev) AS m FROM r GROUP BY category_name) x
  ON r.category_name = x.category_name AND r.rev = x.m"""

PRODUCT_SHARE_SQL = PRODUCTS_CTE + """,
pr AS (SELECT prod_id, SUM(qty::BIGINT * price) AS prod_revenue FROM basket_lines GROUP BY prod_id),
j AS (SELECT pr.prod_id, p.segment_name, pr.prod_revenue FROM pr JOIN products p ON pr.prod_id = p.product_id)
SELECT prod_id, segment_name, prod_revenue::BIGINT AS prod_revenue,
       (prod_revenue * 100 // SUM(prod_revenue) OVER (PARTITION BY segment_name))::BIGINT AS revenue_pct
FROM j"""

SEGMENT_SHARE_SQL = PRODUCTS_CTE + """,
s AS (SELECT segment_name, category_name, SUM(qty::BIGINT * price) AS seg_revenue FROM sales
      GROUP BY segment_name, category_name)
SELECT segment_name, category_name, seg_revenue::BIGINT AS seg_revenue,
       (100 * seg_revenue // SUM(seg_revenue) OVER (PARTITION BY category_name))::BIGINT AS revenue_pct
FROM s"""

CATEGORY_SHARE_SQL = PRODUCTS_CTE + """,
c AS (SELECT category_name, SUM(qty::BIGINT * price) AS revenue FROM sales GROUP BY category_name)
SELECT category_name, revenue::BIGINT AS revenue,
       (100 * revenue // (SELECT SUM(revenue) FROM c))::BIGINT AS revenue_pct
FROM c"""

PENETRATION_SQL = PRODUCTS_CTE + """,
t AS (SELECT COUNT(DISTINCT txn_id) AS n FROM basket_lines)
SELECT product_name, (100 * COUNT(prod_id) // (SELECT n FROM t))::BIGINT AS penetration,
       100.0 * COUNT(DISTINCT txn_id)::DOUBLE / (SELECT n FROM t)::DOUBLE AS basket_penetration
FROM sales GROUP BY product_name"""

MONTH_REPORT_SQL = """
WITH products AS (
  SELECT sp.product_id, st.level_text || ' ' || sg.level_text || ' - ' || ct.level_text AS product_name,
         ct.level_text AS category_name, sg.level_text AS segment_name
  FROM style_prices sp JOIN product_tree st ON sp.id = st.id
  JOIN product_tree sg ON st.parent_id = sg.id JOIN product_tree ct ON sg.parent_id = ct.id),
m AS (SELECT * FROM basket_lines
      WHERE start_txn_time >= TIMESTAMP '2023-12-01' AND start_txn_time < TIMESTAMP '2024-01-01'),
t AS (SELECT COUNT(DISTINCT txn_id) AS n FROM m),
g AS (SELECT p.product_name, p.segment_name, p.category_name, SUM(m.qty)::BIGINT AS quantity,
             SUM(m.qty::BIGINT * m.price) AS revenue, SUM(m.qty::BIGINT * m.price * m.discount) // 100 AS discount,
             COUNT(DISTINCT m.txn_id) AS nb
      FROM m JOIN products p ON m.prod_id = p.product_id
      GROUP BY p.product_name, p.segment_name, p.category_name)
SELECT product_name, segment_name, category_name, quantity, revenue::BIGINT AS revenue, discount::BIGINT AS discount,
       (revenue * 100 // SUM(revenue) OVER (PARTITION BY segment_name))::BIGINT AS revenue_pct,
       100.0 * nb::DOUBLE / (SELECT n FROM t)::DOUBLE AS penetration
FROM g"""

TREE_PATHS_SQL = """
WITH RECURSIVE walk(id, cur, depth, path) AS (
  SELECT id, id, 0, level_text FROM product_tree
  UNION ALL
  SELECT w.id, p.id, w.depth + 1, p.level_text || ' > ' || w.path
  FROM walk w JOIN product_tree c ON c.id = w.cur JOIN product_tree p ON p.id = c.parent_id
  WHERE w.depth < 101),
ends AS (
  SELECT w.id, w.cur, w.depth, w.path FROM walk w JOIN product_tree c ON c.id = w.cur
  WHERE (c.parent_id IS NULL OR c.parent_id NOT IN (SELECT id FROM product_tree)) AND w.depth <= 100)
SELECT t.id, t.level_name, e.cur AS root_id, e.depth::INTEGER AS depth, e.path,
       t.id NOT IN (SELECT parent_id FROM product_tree WHERE parent_id IS NOT NULL) AS leaf
FROM product_tree t LEFT JOIN ends e ON e.id = t.id"""
