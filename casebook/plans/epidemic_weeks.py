"""Weekly epidemic figures per location, from daily reports that may have been sent several times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casebook.plans.epidemic import retype_cases
from casebook.sources.tables import read_table


def corrected(reports: DataFrame, measures: list[str]) -> DataFrame:
    """One row per location and date: of repeated reports each measure's largest value counts."""
    return reports.groupBy("location", "date").agg(*(F.max(m).alias(m) for m in measures))


def week_start(day: str) -> Column:
    """The Monday of a date's week."""
    return F.trunc(day, "week")


def weekly_bulletin(cases: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """New cases, deaths and vaccine doses of each location and week with a case report.

    ``change_pct`` compares the cases with exactly the week before, and is NULL where that week has
    no report or no positive number.  Doses count on days without a case report too.  Days are
    reduced to weeks before the tables meet.
    """
    weeks = (corrected(retype_cases(cases), ["new_cases", "new_deaths", "population"])
             .groupBy("location", week_start("date").alias("week_start"))
             .agg(F.sum("new_cases").alias("new_cases"), F.sum("new_deaths").alias("new_deaths"), F.max("population").alias("population")))
    doses = (corrected(vaccinations, ["new_vaccinations"]).groupBy("location", week_start("date").alias("week_start"))
             .agg(F.sum("new_vaccinations").alias("doses")))
    order = Window.partitionBy("location").orderBy("week_start")
    before = F.when(F.lag("week_start").over(order) == F.date_sub("week_start", 7), F.lag("new_cases").over(order))
    weeks = weeks.withColumn("before", before).join(doses, ["location", "week_start"], "left")
    per_person = F.when(F.col("population") != 0, F.col("new_cases") / F.col("population") * 100000)
    change = F.when(F.col("before") > 0, F.lit(100.0) * (F.col("new_cases") - F.col("before")) / F.col("before"))
    return weeks.select("location", "week_start", "new_cases", "new_deaths", "doses", per_person.alias("cases_per_100k"),
                        change.alias("change_pct"))


def weekly_bulletin_job(spark, base):
    return weekly_bulletin(read_table(spark, base, "case_reports"), read_table(spark, base, "vaccination_reports"))
