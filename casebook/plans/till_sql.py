"""Reference SQL (DuckDB dialect) for the till-sales questions, over tables registered as
views under their own names.  Tests compare each question with its query."""

DAY_PART = """CASE WHEN time BETWEEN '00:00:00' AND '12:00:00' THEN 'Morning'
     WHEN time BETWEEN '12:01:00' AND '17:00:00' THEN 'Afternoon' ELSE 'Evening' END"""

RECEIPTS_ENRICH_SQL = f"""
SELECT invoice_id, branch, city, customer_type, gender, product_line, unit_price, quantity, total, date, time,
       payment, cogs, gross_income, rating, {DAY_PART} AS time_of_day, dayname(date) AS day_of_week,
       monthname(date) AS month_name, cogs * 0.05 AS tax,
       CASE WHEN total <> 0 THEN gross_income / total * 100 END AS gross_margin_pct
FROM till_receipts"""

BRANCH_CITIES_SQL = "SELECT branch, city, COUNT(*)::BIGINT AS sales FROM till_receipts GROUP BY branch, city"

PAYMENT_COUNTS_SQL = """
SELECT payment, COUNT(payment)::BIGINT AS payment_count FROM till_receipts GROUP BY payment"""

LINE_COUNTS_SQL = """
SELECT rtrim(product_line) AS product_line, COUNT(product_line)::BIGINT AS selling
FROM till_receipts GROUP BY rtrim(product_line)"""

MONTHLY_REVENUE_SQL = """
SELECT monthname(date) AS month_name, SUM(total) AS revenue FROM till_receipts GROUP BY monthname(date)"""

TOP_COGS_MONTH_SQL = """
WITH m AS (SELECT monthname(date) AS month_name, SUM(cogs) AS max_cog FROM till_receipts
           WHERE date IS NOT NULL GROUP BY monthname(date))
SELECT * FROM m WHERE round(max_cog, 2) = (SELECT MAX(round(max_cog, 2)) FROM m)"""

TOP_LINE_SQL = """
WITH m AS (SELECT rtrim(product_line) AS product_line, SUM(total) AS max_revenue FROM till_receipts
           WHERE product_line IS NOT NULL GROUP BY rtrim(product_line))
SELECT * FROM m WHERE round(max_revenue, 4) = (SELECT MAX(round(max_revenue, 4)) FROM m)"""

TOP_CITY_SQL = """
WITH m AS (SELECT city, SUM(total) AS max_revenue FROM till_receipts WHERE city IS NOT NULL GROUP BY city)
SELECT * FROM m WHERE round(max_revenue, 4) = (SELECT MAX(round(max_revenue, 4)) FROM m)"""

TOP_TAX_LINE_SQL = """
WITH m AS (SELECT rtrim(product_line) AS product_line, SUM(cogs * 0.05) AS max_tax FROM till_receipts
           WHERE product_line IS NOT NULL GROUP BY rtrim(product_line))
SELECT * FROM m WHERE round(max_tax, 4) = (SELECT MAX(round(max_tax, 4)) FROM m)"""

LINE_EVALUATION_SQL = """
WITH l AS (SELECT rtrim(product_line) AS product_line, SUM(total) AS sales_by_product_line
           FROM till_receipts GROUP BY rtrim(product_line)),
a AS (SELECT AVG(total) AS avg_sales FROM till_receipts)
SELECT product_line, sales_by_product_line, (SELECT avg_sales FROM a) AS avg_sales,
       CASE WHEN sales_by_product_line > (SELECT avg_sales FROM a) THEN 'Good' ELSE 'Bad' END
         AS product_line_evaluation,
       CASE WHEN sales_by_product_line > (SELECT AVG(sales_by_product_line) FROM l) THEN 'Good' ELSE 'Bad' END
         AS evaluation_vs_lines
FROM l"""

BUSY_BRANCHES_SQL = """
WITH b AS (SELECT branch, SUM(quantity)::BIGINT AS qty_branch FROM till_receipts GROUP BY branch)
SELECT * FROM b WHERE qty_branch > (SELECT AVG(qty_branch) FROM b)"""

LINE_BY_GENDER_SQL = """
WITH c AS (SELECT rtrim(product_line) AS line, gender, COUNT(*) AS n FROM till_receipts
           WHERE gender IS NOT NULL AND product_line IS NOT NULL GROUP BY rtrim(product_line), gender),
b AS (SELECT gender, line, n FROM c
      QUALIFY ROW_NUMBER() OVER (PARTITION BY gender ORDER BY n DESC, line) = 1)
SELECT (SELECT MAX(n) FROM b WHERE gender = 'Male')::BIGINT AS max_qty_male,
       (SELECT MAX(n) FROM b WHERE gender = 'Female')::BIGINT AS max_qty_female,
       (SELECT MAX(line) FROM b WHERE gender = 'Male') AS top_line_male,
       (SELECT MAX(line) FROM b WHERE gender = 'Female') AS top_line_female"""

RATING_BY_LINE_SQL = """
SELECT rtrim(product_line) AS product_line, AVG(rating) AS avg_rating FROM till_receipts
GROUP BY rtrim(product_line)"""

SALES_BY_TIME_SQL = "SELECT time, COUNT(invoice_id)::BIGINT AS sales FROM till_receipts GROUP BY time"

REVENUE_TAX_BY_TYPE_SQL = """
SELECT customer_type, SUM(total) AS revenue, SUM(cogs * 0.05) AS tax FROM till_receipts GROUP BY customer_type"""

TYPE_COUNTS_SQL = """
SELECT customer_type, COUNT(invoice_id)::BIGINT AS qty FROM till_receipts GROUP BY customer_type"""

GENDER_COUNTS_SQL = """
SELECT branch, gender, COUNT(invoice_id)::BIGINT AS qty_per_branch_gender,
       SUM(COUNT(invoice_id)) OVER (PARTITION BY gender)::BIGINT AS qty_gender
FROM till_receipts GROUP BY branch, gender"""

RATING_BY_DAYPART_SQL = f"""
WITH t AS (SELECT {DAY_PART} AS time_of_day, branch, rating FROM till_receipts)
SELECT time_of_day, branch, AVG(rating) AS avg_rating FROM t WHERE branch IS NOT NULL GROUP BY time_of_day, branch
UNION ALL
SELECT time_of_day, NULL, AVG(rating) FROM t GROUP BY time_of_day"""

RATING_BY_WEEKDAY_SQL = """
WITH t AS (SELECT dayname(date) AS day_of_week, branch, rating FROM till_receipts WHERE date IS NOT NULL)
SELECT day_of_week, branch, AVG(rating) AS avg_rating FROM t WHERE branch IS NOT NULL GROUP BY day_of_week, branch
UNION ALL
SELECT day_of_week, NULL, AVG(rating) FROM t GROUP BY day_of_week"""

BRANCH_MONTH_SUMMARY_SQL = """
WITH r AS (SELECT *, date_trunc('month', date)::DATE AS month_start, rtrim(product_line) AS line
           FROM till_receipts WHERE date IS NOT NULL),
g AS (SELECT branch, month_start, COUNT(*)::BIGINT AS sales, SUM(quantity)::BIGINT AS units,
             SUM(total) AS revenue, AVG(rating) AS avg_rating
      FROM r GROUP BY branch, month_start),
l AS (SELECT branch, month_start, line, SUM(total) AS rev FROM r WHERE line IS NOT NULL
      GROUP BY branch, month_start, line),
t AS (SELECT branch, month_start, line FROM l WHERE rev IS NOT NULL
      QUALIFY ROW_NUMBER() OVER (PARTITION BY branch, month_start ORDER BY round(rev, 4) DESC, line) = 1)
SELECT g.*, t.line AS top_line FROM g LEFT JOIN t
  ON g.branch IS NOT DISTINCT FROM t.branch AND g.month_start = t.month_start"""

CITIES_SQL = "SELECT DISTINCT city FROM till_receipts"

PRODUCT_LINES_SQL = "SELECT DISTINCT rtrim(product_line) AS product_line FROM till_receipts"

CUSTOMER_TYPES_SQL = "SELECT DISTINCT customer_type FROM till_receipts"

PAYMENT_METHODS_SQL = "SELECT DISTINCT payment FROM till_receipts"

SALES_BY_GENDER_SQL = "SELECT gender, COUNT(invoice_id)::BIGINT AS qty FROM till_receipts GROUP BY gender"
