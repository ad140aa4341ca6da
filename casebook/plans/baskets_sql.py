"""Reference SQL (DuckDB dialect) for products bought together: baskets joined with themselves."""

PRODUCT_TRIPLES_SQL = """
WITH products AS (
    SELECT p.product_id, min(st.level_text || ' ' || sg.level_text || ' - ' || ca.level_text) AS product_name
    FROM style_prices p JOIN product_tree st ON st.id = p.id JOIN product_tree sg ON sg.id = st.parent_id
    JOIN product_tree ca ON ca.id = sg.parent_id
    GROUP BY p.product_id),
held AS (SELECT DISTINCT txn_id, prod_id AS id, product_name AS name
         FROM basket_lines JOIN products ON product_id = prod_id WHERE qty >= 1),
triples AS (
    SELECT a.id AS product_id_1, b.id AS product_id_2, c.id AS product_id_3,
           a.name AS product_name_1, b.name AS product_name_2, c.name AS product_name_3, count(*) AS baskets
    FROM held a JOIN held b ON a.txn_id = b.txn_id AND a.id < b.id JOIN held c ON b.txn_id = c.txn_id AND b.id < c.id
    GROUP BY ALL)
SELECT *, 100.0::DOUBLE * baskets / (SELECT count(DISTINCT txn_id) FROM basket_lines) AS basket_pct,
       rank() OVER (ORDER BY baskets DESC)::INT AS ranking
FROM triples"""
