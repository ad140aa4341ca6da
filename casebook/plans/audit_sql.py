"""Reference SQL (DuckDB dialect) for the audit of raw tables."""

from casebook.sources.schemas import SCHEMAS

# Rows that refer to nothing, by table.
_ORPHANS = {
    "plan_events": "plan_id IS NOT NULL AND plan_id NOT IN (SELECT plan_id FROM plan_catalog WHERE plan_id IS NOT NULL)",
    "node_assignments": "region_id IS NOT NULL AND region_id NOT IN (SELECT region_id FROM bank_regions WHERE region_id IS NOT NULL)",
    "ledger_entries": "customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM node_assignments WHERE customer_id IS NOT NULL)",
    "product_tree": "parent_id IS NOT NULL AND parent_id NOT IN (SELECT id FROM product_tree WHERE id IS NOT NULL)",
    "style_prices": "id IS NOT NULL AND id NOT IN (SELECT id FROM product_tree WHERE id IS NOT NULL)",
    "basket_lines": "prod_id IS NOT NULL AND prod_id NOT IN (SELECT product_id FROM style_prices WHERE product_id IS NOT NULL)",
    "vaccination_reports": """location IS NOT NULL AND date IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM case_reports c WHERE c.location = t.location AND c.date = t.date)""",
}


def _row(name: str) -> str:
    missing = " OR ".join(f"{column} IS NULL" for column in SCHEMAS[name].names)
    compared = "* EXCLUDE (unique_id)" if name == "property_sales" else "*"
    return f"""
SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS rows,
       (SELECT count(*) FROM {name}) - (SELECT count(*) FROM (SELECT DISTINCT {compared} FROM {name})) AS repeated_rows,
       (SELECT count(*) FROM {name} WHERE {missing}) AS incomplete_rows,
       (SELECT count(*) FROM {name} t WHERE {_ORPHANS.get(name, 'false')}) AS orphan_rows"""


RAW_TABLES_SQL = " UNION ALL ".join(_row(name) for name in (
    "property_sales", "till_receipts", "case_reports", "vaccination_reports", "plan_catalog", "plan_events", "bank_regions",
    "node_assignments", "ledger_entries", "product_tree", "style_prices", "basket_lines"))
