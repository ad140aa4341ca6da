"""Reference SQL (DuckDB dialect) for the epidemic questions, over tables registered as
views under their own names.  Tests compare each question with its query."""

# The panel with text measures read as numbers; unreadable text is NULL.
CASES_CTE = r"""
WITH cases AS (
  SELECT iso_code, continent, location, date, population,
    CASE WHEN regexp_full_match(total_cases, '\s*[+-]?[0-9]+(\.[0-9]*)?\s*')
         THEN regexp_replace(total_cases, '^\s+|\s+$', '', 'g')::DOUBLE END AS total_cases,
    CASE WHEN regexp_full_match(new_cases, '\s*[+-]?[0-9]+(\.[0-9]*)?\s*')
         THEN regexp_replace(new_cases, '^\s+|\s+$', '', 'g')::DOUBLE END AS new_cases,
    CASE WHEN regexp_full_match(total_deaths, '\s*[+-]?[0-9]+(\.[0-9]*)?\s*')
         THEN regexp_replace(total_deaths, '^\s+|\s+$', '', 'g')::DOUBLE END AS total_deaths,
    CASE WHEN regexp_full_match(new_deaths, '\s*[+-]?[0-9]+(\.[0-9]*)?\s*')
         THEN regexp_replace(new_deaths, '^\s+|\s+$', '', 'g')::DOUBLE END AS new_deaths
  FROM case_reports)
"""

VACC_CTE = """,
vacc AS (
  SELECT c.continent, c.location, v.date, c.population, v.new_vaccinations,
         SUM(v.new_vaccinations) OVER (PARTITION BY c.location ORDER BY v.date
             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rolling_people_vaccinated
  FROM case_reports c JOIN vaccination_reports v ON c.location = v.location AND c.date = v.date),
rate AS (
  SELECT *, CASE WHEN population <> 0 THEN rolling_people_vaccinated / population::DOUBLE * 100 END
              AS vaccinated_pct
  FROM vacc)
"""

CASE_RETYPE_SQL = CASES_CTE + "SELECT * FROM cases"

DEATH_RATE_SQL = CASES_CTE + """
SELECT location, date, total_cases, total_deaths,
       CASE WHEN total_cases <> 0 THEN total_deaths / total_cases * 100 END AS death_percentage
FROM cases WHERE location ILIKE '%state%' ORDER BY location, date"""

INFECTION_RATE_SQL = CASES_CTE + """
SELECT location, date, population, total_cases,
       CASE WHEN population <> 0 THEN total_cases / population::DOUBLE * 100 END AS population_percentage
FROM cases WHERE location ILIKE '%state%'"""

PEAK_INFECTION_SQL = CASES_CTE + """
SELECT location, population, MAX(total_cases) AS highest_infection,
       MAX(CASE WHEN population <> 0 THEN total_cases / population::DOUBLE END) * 100 AS population_percentage_infected
FROM cases GROUP BY location, population"""

DEATHS_BY_LOCATION_SQL = CASES_CTE + """
SELECT location, MAX(total_deaths) AS max_total_death FROM cases GROUP BY location"""

DEATHS_BY_CONTINENT_SQL = CASES_CTE + """
SELECT continent, MAX(total_deaths) AS max_total_death FROM cases GROUP BY continent"""

GLOBAL_DAILY_SQL = CASES_CTE + """
SELECT date, tc AS total_cases, td AS total_deaths,
       CASE WHEN tc = 0 THEN 0.0 WHEN tc IS NULL OR td IS NULL THEN NULL ELSE td / tc * 100 END AS death_percentage
FROM (SELECT date, SUM(new_cases) AS tc, SUM(new_deaths) AS td FROM cases GROUP BY date)"""

VACCINATION_RATE_SQL = CASES_CTE + VACC_CTE + "SELECT * FROM rate"

VACCINATION_PUBLISH_SQL = VACCINATION_RATE_SQL

LOCATION_SUMMARY_SQL = CASES_CTE + VACC_CTE + """,
last AS (
  SELECT location, MAX(date) AS last_date FROM cases
  WHERE total_cases IS NOT NULL AND total_deaths IS NOT NULL GROUP BY location),
fat AS (
  SELECT c.location, l.last_date,
         MAX(CASE WHEN c.total_cases <> 0 THEN c.total_deaths / c.total_cases * 100 END) AS fatality_pct
  FROM cases c JOIN last l ON c.location = l.location AND c.date = l.last_date
  WHERE c.total_cases IS NOT NULL AND c.total_deaths IS NOT NULL
  GROUP BY c.location, l.last_date),
peak AS (SELECT location, MAX(total_cases) AS peak_cases, MAX(total_deaths) AS peak_deaths
         FROM cases GROUP BY location),
pv AS (SELECT location, MAX(vaccinated_pct) AS peak_vaccinated_pct FROM rate GROUP BY location)
SELECT p.location, p.peak_cases, p.peak_deaths, f.last_date, f.fatality_pct, pv.peak_vaccinated_pct
FROM peak p LEFT JOIN fat f ON p.location = f.location LEFT JOIN pv ON p.location = pv.location"""

SERIES_SQL = CASES_CTE + """
SELECT location, date, total_cases, new_cases, total_deaths, population FROM cases ORDER BY location, date"""

JOINED_SQL = CASES_CTE + """
SELECT c.location, c.date, c.iso_code, c.continent, c.population, c.total_cases, c.new_cases, c.total_deaths,
       c.new_deaths, v.iso_code AS vacc_iso_code, v.continent AS vacc_continent, v.new_vaccinations,
       v.people_fully_vaccinated
FROM cases c JOIN vaccination_reports v ON c.location = v.location AND c.date = v.date"""
