"""Reference SQL (DuckDB dialect) for the weekly epidemic figures."""

WEEKLY_BULLETIN_SQL = r"""
WITH typed AS (
    SELECT location, date, population,
           CASE WHEN regexp_full_match(new_cases, '\s*[+-]?[0-9]+(\.[0-9]*)?\s*') THEN trim(new_cases)::DOUBLE END AS new_cases,
           CASE WHEN regexp_full_match(new_deaths, '\s*[+-]?[0-9]+(\.[0-9]*)?\s*') THEN trim(new_deaths)::DOUBLE END AS new_deaths
    FROM case_reports),
days AS (SELECT location, date, max(population) AS population, max(new_cases) AS new_cases, max(new_deaths) AS new_deaths
         FROM typed GROUP BY location, date),
shots AS (SELECT location, date, max(new_vaccinations) AS n FROM vaccination_reports GROUP BY location, date),
weeks AS (SELECT location, date_trunc('week', date)::DATE AS week_start, sum(new_cases) AS new_cases, sum(new_deaths) AS new_deaths,
                 max(population) AS population
          FROM days GROUP BY ALL)
SELECT w.location, w.week_start, w.new_cases, w.new_deaths,
       (SELECT sum(n) FROM shots s WHERE s.location = w.location AND s.date BETWEEN w.week_start AND w.week_start + 6) AS doses,
       w.new_cases / nullif(w.population, 0) * 100000 AS cases_per_100k,
       CASE WHEN p.new_cases > 0 THEN 100.0::DOUBLE * (w.new_cases - p.new_cases) / p.new_cases END AS change_pct
FROM weeks w LEFT JOIN weeks p ON p.location = w.location AND p.week_start = w.week_start - 7"""
