"""Reference SQL (DuckDB dialect) for the property-sales jobs, over tables registered as
views under their own names.  Tests compare each job with its query."""

SALES_CLEAN_SQL = """
WITH donors AS (
  SELECT parcel_id, MIN(property_address) AS fill FROM property_sales
  WHERE parcel_id IS NOT NULL AND property_address IS NOT NULL GROUP BY parcel_id),
filled AS (
  SELECT s.* REPLACE (COALESCE(s.property_address, d.fill) AS property_address)
  FROM property_sales s LEFT JOIN donors d ON s.parcel_id = d.parcel_id),
kept AS (
  SELECT * FROM filled
  QUALIFY ROW_NUMBER() OVER (PARTITION BY parcel_id, property_address, sale_price, sale_date, legal_reference
                             ORDER BY unique_id) = 1),
parts AS (
  SELECT *, string_split(replace(owner_address, ',', '.'), '.') AS op FROM kept)
SELECT unique_id, parcel_id, land_use, sale_price, legal_reference,
       CASE WHEN lower(rtrim(sold_as_vacant)) = 'y' THEN 'Yes'
            WHEN lower(rtrim(sold_as_vacant)) = 'n' THEN 'No' ELSE sold_as_vacant END AS sold_as_vacant,
       owner_name, acreage, land_value, building_value, total_value, year_built, bedrooms,
       sale_date::DATE AS sale_date_converted,
       CASE WHEN strpos(property_address, ',') > 0
            THEN substr(property_address, 1, strpos(property_address, ',') - 1) ELSE property_address END
         AS property_split_address,
       CASE WHEN strpos(property_address, ',') > 0
            THEN substr(property_address, strpos(property_address, ',') + 1) END AS property_split_city,
       CASE WHEN len(op) <= 4 AND len(op) >= 3 THEN op[len(op) - 2] END AS owner_split_address,
       CASE WHEN len(op) <= 4 AND len(op) >= 2 THEN op[len(op) - 1] END AS owner_split_city,
       CASE WHEN len(op) <= 4 AND len(op) >= 1 THEN op[len(op)] END AS owner_split_state
FROM parts"""

ADDRESS_DONORS_SQL = """
SELECT a.parcel_id, a.property_address, b.parcel_id AS donor_parcel_id, b.property_address AS donor_address
FROM property_sales a JOIN property_sales b ON a.parcel_id = b.parcel_id AND a.unique_id <> b.unique_id
WHERE a.property_address IS NULL"""

VACANT_SPELLINGS_SQL = """
SELECT sold_as_vacant, COUNT(*)::BIGINT AS sales FROM property_sales GROUP BY sold_as_vacant"""

PARCEL_FILL_AUDIT_SQL = """
SELECT parcel_id, COUNT(*) FILTER (WHERE property_address IS NULL)::BIGINT AS missing,
       COUNT(DISTINCT property_address)::BIGINT AS donors, MIN(property_address) AS fill_address,
       CASE WHEN COUNT(DISTINCT property_address) = 0 THEN 'unfillable'
            WHEN COUNT(DISTINCT property_address) > 1 THEN 'conflicting' ELSE 'fillable' END AS status
FROM property_sales WHERE parcel_id IS NOT NULL
GROUP BY parcel_id HAVING COUNT(*) FILTER (WHERE property_address IS NULL) > 0"""

SALE_DATE_SQL = "SELECT sale_date, sale_date::DATE AS sale_date_converted FROM property_sales"

FILL_ADDRESS_SQL = """
WITH donors AS (
  SELECT parcel_id, MIN(property_address) AS fill FROM property_sales
  WHERE parcel_id IS NOT NULL AND property_address IS NOT NULL GROUP BY parcel_id)
SELECT s.* REPLACE (COALESCE(s.property_address, d.fill) AS property_address)
FROM property_sales s LEFT JOIN donors d ON s.parcel_id = d.parcel_id"""

SPLIT_PROPERTY_SQL = """
SELECT *,
       CASE WHEN strpos(property_address, ',') > 0
            THEN substr(property_address, 1, strpos(property_address, ',') - 1) ELSE property_address END
         AS property_split_address,
       CASE WHEN strpos(property_address, ',') > 0
            THEN substr(property_address, strpos(property_address, ',') + 1) END AS property_split_city
FROM property_sales"""

SPLIT_OWNER_SQL = """
WITH p AS (SELECT *, string_split(replace(owner_address, ',', '.'), '.') AS op FROM property_sales)
SELECT * EXCLUDE (op),
       CASE WHEN len(op) <= 4 AND len(op) >= 3 THEN op[len(op) - 2] END AS owner_split_address,
       CASE WHEN len(op) <= 4 AND len(op) >= 2 THEN op[len(op) - 1] END AS owner_split_city,
       CASE WHEN len(op) <= 4 AND len(op) >= 1 THEN op[len(op)] END AS owner_split_state
FROM p"""

RECODE_VACANT_SQL = """
SELECT * REPLACE (CASE WHEN lower(rtrim(sold_as_vacant)) = 'y' THEN 'Yes'
                       WHEN lower(rtrim(sold_as_vacant)) = 'n' THEN 'No' ELSE sold_as_vacant END AS sold_as_vacant)
FROM property_sales"""

DEDUPLICATE_SQL = """
SELECT * FROM property_sales
QUALIFY ROW_NUMBER() OVER (PARTITION BY parcel_id, property_address, sale_price, sale_date, legal_reference
                           ORDER BY unique_id) = 1"""
