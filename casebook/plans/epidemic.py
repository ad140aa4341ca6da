"""Epidemic panel: daily case and death reports per location, and vaccination reports.

Measures arrive as text (``123``, ``123.0``, empty, NULL); every question reads them
through ``retype_cases``, which turns unreadable text into NULL.  Per-location running
figures are windows partitioned by location over day-grain rows, so each task holds at
most one location's days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.functions.arith import ratio_pct
from casebook.operators.cleaning import retype
from casebook.operators.temporal import running_total
from casebook.session import lasting_folder
from casebook.sources.schemas import declare
from casebook.sources.store import publish
from casebook.sources.tables import read_table

MEASURES = ("total_cases", "new_cases", "total_deaths", "new_deaths")
DEFAULT_PATTERN = "%state%"

VACCINATION_SCHEMA = declare(
    ("continent", "string"), ("location", "string"), ("date", "date"), ("population", "bigint"),
    ("new_vaccinations", "double"), ("rolling_people_vaccinated", "double"),
)


def retype_cases(cases: DataFrame) -> DataFrame:
    """The panel with its four text measures as doubles (unreadable text is NULL)."""
    return retype(cases, {m: "double" for m in MEASURES}, on_error="null")


def series(cases: DataFrame) -> DataFrame:
    """The base daily series per location with numeric measures, by location and date."""
    return retype_cases(cases).select("location", "date", "total_cases", "new_cases", "total_deaths",
                                      "population").orderBy("location", "date")


def joined_reports(cases: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Case and vaccination reports of the same location and day (every matching pair),
    with the join keys once."""
    v = vaccinations.select("location", "date", *[F.col(c).alias(f"vacc_{c}") for c in ("iso_code", "continent")],
                            "new_vaccinations", "people_fully_vaccinated")
    return retype_cases(cases).join(v, ["location", "date"], "inner")


def death_rate(cases: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Deaths per hundred cases per day for locations matching ``pattern`` (case ignored)."""
    c = retype_cases(cases).where(F.col("location").ilike(pattern))
    return (c.select("location", "date", "total_cases", "total_deaths",
                     ratio_pct("total_deaths", "total_cases").alias("death_percentage"))
             .orderBy("location", "date"))


def infection_rate(cases: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Share of population infected per day for locations matching ``pattern``."""
    c = retype_cases(cases).where(F.col("location").ilike(pattern))
    return c.select("location", "date", "population", "total_cases",
                    ratio_pct("total_cases", "population").alias("population_percentage"))


def peak_infection(cases: DataFrame) -> DataFrame:
    c = retype_cases(cases)
    share = F.when(F.col("population") != 0, F.col("total_cases") / F.col("population").cast("double"))
    return c.groupBy("location", "population").agg(
        F.max("total_cases").alias("highest_infection"),
        (F.max(share) * 100.0).alias("population_percentage_infected")).orderBy(
        F.col("population_percentage_infected").desc_nulls_last())


def deaths_by_location(cases: DataFrame) -> DataFrame:
    return retype_cases(cases).groupBy("location").agg(F.max("total_deaths").alias("max_total_death")).orderBy(
        F.col("max_total_death").desc_nulls_last())


def deaths_by_continent(cases: DataFrame) -> DataFrame:
    return retype_cases(cases).groupBy("continent").agg(F.max("total_deaths").alias("max_total_death")).orderBy(
        F.col("max_total_death").desc_nulls_last())


def global_daily(cases: DataFrame) -> DataFrame:
    daily = retype_cases(cases).groupBy("date").agg(F.sum("new_cases").alias("total_cases"),
                                                   F.sum("new_deaths").alias("total_deaths"))
    rate = (F.when(F.col("total_cases") == 0, F.lit(0.0))
             .when(F.col("total_cases").isNull() | F.col("total_deaths").isNull(), F.lit(None))
             .otherwise(F.col("total_deaths") / F.col("total_cases") * 100.0))
    return daily.withColumn("death_percentage", rate).orderBy(F.col("date").desc())


def vaccination_rows(cases: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Days present in both reports with running doses per location.

    Every matching pair is a row.  Rows of one date share the same running sum; it is NULL
    until a dose count has been seen.
    """
    c = cases.select("continent", "location", "date", "population")
    v = vaccinations.select("location", "date", "new_vaccinations")
    # Rows are gathered by day, so the window reads one row per day and the reports are joined once.
    days = c.join(v, ["location", "date"], "inner").groupBy("location", "date").agg(
        F.sum("new_vaccinations").alias("doses"),
        F.collect_list(F.struct("continent", "population", "new_vaccinations")).alias("pairs"))
    joined = running_total(days, ["location"], ["date"], "doses", "rolling_people_vaccinated").select(
        "location", "date", "rolling_people_vaccinated", F.inline("pairs"))
    return joined.select("continent", "location", "date", "population", "new_vaccinations",
                         "rolling_people_vaccinated")


def with_vaccinated_pct(rows: DataFrame) -> DataFrame:
    return rows.withColumn("vaccinated_pct", ratio_pct("rolling_people_vaccinated", "population"))


def vaccination_rate(cases: DataFrame, vaccinations: DataFrame) -> DataFrame:
    return with_vaccinated_pct(vaccination_rows(cases, vaccinations))


def vaccination_publish(cases: DataFrame, vaccinations: DataFrame, path: str,
                        view: str = "people_vaccinated") -> DataFrame:
    """Store the joined rows with running doses under a declared schema, expose the
    stored rows as a view (without the rate), and return them read back with the rate."""
    stored = publish(vaccination_rows(cases, vaccinations), path, VACCINATION_SCHEMA, view=view)
    return with_vaccinated_pct(stored)


def location_summary(cases: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Per location: peak cases and deaths, fatality at the last complete report, and the
    highest vaccinated share reached."""
    c = retype_cases(cases)
    complete = F.col("total_cases").isNotNull() & F.col("total_deaths").isNotNull()
    fatality = F.when(F.col("total_cases") != 0, F.col("total_deaths") / F.col("total_cases") * 100.0)
    last = F.max(F.when(complete, F.struct(F.col("date").alias("d"), fatality.alias("f"))))
    per = c.groupBy("location").agg(F.max("total_cases").alias("peak_cases"),
                                    F.max("total_deaths").alias("peak_deaths"), last.alias("__last"))
    vacc = (vaccination_rate(cases, vaccinations).groupBy("location")
            .agg(F.max("vaccinated_pct").alias("peak_vaccinated_pct")))
    return per.join(vacc, "location", "left").select(
        "location", "peak_cases", "peak_deaths", F.col("__last.d").alias("last_date"),
        F.col("__last.f").alias("fatality_pct"), "peak_vaccinated_pct")


def peak_share_approx(cases: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of daily new cases per continent."""
    c = retype_cases(cases).where(F.col("new_cases").isNotNull())
    return c.groupBy("continent").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("new_cases", [0.5, 0.9], accuracy).alias("__p")).select(
        "continent", "rows", F.col("__p")[0].alias("p50_new_cases"), F.col("__p")[1].alias("p90_new_cases"))


# ---------------------------------------------------------------- jobs (spark, base folder)

def _both(spark, base):
    return read_table(spark, base, "case_reports"), read_table(spark, base, "vaccination_reports")


def case_retype_job(spark, base):
    return retype_cases(read_table(spark, base, "case_reports"))


def series_job(spark, base):
    return series(read_table(spark, base, "case_reports"))


def joined_job(spark, base):
    return joined_reports(*_both(spark, base))


def death_rate_job(spark, base, pattern: str = DEFAULT_PATTERN):
    return death_rate(read_table(spark, base, "case_reports"), pattern)


def infection_rate_job(spark, base, pattern: str = DEFAULT_PATTERN):
    return infection_rate(read_table(spark, base, "case_reports"), pattern)


def peak_infection_job(spark, base):
    return peak_infection(read_table(spark, base, "case_reports"))


def deaths_by_location_job(spark, base):
    return deaths_by_location(read_table(spark, base, "case_reports"))


def deaths_by_continent_job(spark, base):
    return deaths_by_continent(read_table(spark, base, "case_reports"))


def global_daily_job(spark, base):
    return global_daily(read_table(spark, base, "case_reports"))


def vaccination_rate_job(spark, base):
    return vaccination_rate(*_both(spark, base))


def vaccination_publish_job(spark, base, path: str | None = None):
    return vaccination_publish(*_both(spark, base), path or lasting_folder(spark, "people_vaccinated", base))


def location_summary_job(spark, base):
    return location_summary(*_both(spark, base))


def peak_share_approx_job(spark, base):
    return peak_share_approx(read_table(spark, base, "case_reports"))
