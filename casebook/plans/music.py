"""Music store: rankings over employees, invoices, invoice lines, tracks, artists and
genres.

Inputs (all DataFrames):

* ``employees``: title, last_name, first_name, levels
* ``customers``: customer_id, first_name, last_name, phone, email, country
* ``invoices``: invoice_id, customer_id, billing_country, billing_city, total
* ``lines``: invoice_id, track_id, unit_price, quantity
* ``tracks``: track_id, name, milliseconds, genre_id, genre, artist_id, artist_name

Lines are the large fact table; they are aggregated to the grain of each question
(artist, customer, country and genre) before any join to the dimensions.  Ties on
money sums are decided after rounding to cents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.functions.arith import exact_sum
from casebook.operators.ranking import above_average, extreme_rows, first_per_group, top_k
from casebook.plans._report import stack_report

DEFAULT_GENRE = "PROMO"


def seniority(employees: DataFrame) -> DataFrame:
    return employees.select("title", "last_name", "first_name", "levels").orderBy(F.col("levels").desc())


def top_country(invoices: DataFrame) -> DataFrame:
    per = invoices.groupBy("billing_country").agg(F.count(F.lit(1)).alias("invoice_qty"))
    return extreme_rows(per, "invoice_qty").select("invoice_qty", "billing_country")


def top_invoices(invoices: DataFrame, k: int = 3) -> DataFrame:
    return top_k(invoices.select("invoice_id", "total"), [F.col("total").desc(), F.col("invoice_id").asc()], k,
                 rank_name="ranking")


def top_city(invoices: DataFrame) -> DataFrame:
    per = invoices.groupBy("billing_city").agg(exact_sum("total").alias("total"))
    return extreme_rows(per, "total", round_to=2).select("total", "billing_city")


def best_customer(invoices: DataFrame, customers: DataFrame) -> DataFrame:
    per = invoices.groupBy("customer_id").agg(exact_sum("total").alias("spent"))
    best = extreme_rows(per, "spent", round_to=2)
    return best.join(customers, "customer_id", "inner").select("customer_id", "first_name", "last_name", "phone",
                                                               "email")


def genre_listeners(invoices: DataFrame, lines: DataFrame, tracks: DataFrame, customers: DataFrame,
                    genre: str = DEFAULT_GENRE) -> DataFrame:
    """Customers who bought any track of ``genre``, by email.  A chain of semi-joins:
    nothing is multiplied by how many such tracks a customer bought."""
    genre_tracks = tracks.where(F.col("genre") == genre).select("track_id")
    bought = lines.join(genre_tracks, "track_id", "left_semi").select("invoice_id")
    buyers = invoices.join(bought, "invoice_id", "left_semi").select("customer_id")
    return (customers.join(buyers, "customer_id", "left_semi")
                     .select("email", "first_name", "last_name").distinct().orderBy("email"))


def top_artists(tracks: DataFrame, genre: str = DEFAULT_GENRE, k: int = 10) -> DataFrame:
    per = tracks.where(F.col("genre") == genre).groupBy("artist_id", "artist_name").agg(
        F.count(F.lit(1)).alias("song_number"))
    top = top_k(per, [F.col("song_number").desc(), F.col("artist_id").asc()], k)
    return top.select("artist_id", F.col("artist_name").alias("name"), "song_number")


def long_tracks(tracks: DataFrame) -> DataFrame:
    return above_average(tracks, "milliseconds").select("name", "milliseconds").orderBy(
        F.col("milliseconds").desc())


def _line_amount():
    return F.col("unit_price") * F.col("quantity")


def top_artist_spend(invoices: DataFrame, lines: DataFrame, tracks: DataFrame, customers: DataFrame) -> DataFrame:
    """Each customer's spending on the single best-selling artist (ties: lowest id)."""
    per_track = lines.groupBy("track_id").agg(F.sum(_line_amount()).alias("amount"))
    per_artist = (per_track.join(tracks.select("track_id", "artist_id", "artist_name"), "track_id", "inner")
                           .groupBy("artist_id", "artist_name").agg(F.sum("amount").alias("amount")))
    best = top_k(per_artist, [F.round("amount", 2).desc(), F.col("artist_id").asc()], 1)
    # The name comes along with the id, so both are of the artist chosen once.
    best_tracks = tracks.select("track_id", "artist_id").distinct().join(best.select("artist_id", "artist_name"), "artist_id")
    per_invoice = (lines.join(best_tracks.select("track_id", "artist_name"), "track_id", "inner")
                        .groupBy("invoice_id", "artist_name").agg(F.sum(_line_amount()).alias("amount")))
    per_customer = (per_invoice.join(invoices.select("invoice_id", "customer_id"), "invoice_id", "inner")
                               .groupBy("customer_id", "artist_name").agg(F.sum("amount").alias("amount_spent")))
    return (per_customer.join(customers, "customer_id", "inner")
            .select("customer_id", "first_name", "last_name", "artist_name", "amount_spent")
            .orderBy("amount_spent"))


def genre_by_country(invoices: DataFrame, lines: DataFrame, tracks: DataFrame, customers: DataFrame) -> DataFrame:
    """The most purchased genre (by invoice lines) per customer country; ties to the
    lowest genre id."""
    # Invoices get their country first, so the lines are grouped once, to few rows.
    countries = invoices.select("invoice_id", "customer_id").join(customers.select("customer_id", "country"), "customer_id", "inner")
    per_country = (lines.join(countries.select("invoice_id", "country"), "invoice_id", "inner")
                        .join(tracks.select("track_id", "genre_id", "genre"), "track_id", "inner")
                        .groupBy("country", "genre_id", "genre").agg(F.count(F.lit(1)).alias("purchases")))
    best = first_per_group(per_country, ["country"], [F.col("purchases").desc(), F.col("genre_id").asc_nulls_last()],
                           rank_name="ranking")
    return best.select("purchases", "country", F.col("genre").alias("name"), "genre_id", "ranking")


def customer_by_country(invoices: DataFrame, customers: DataFrame) -> DataFrame:
    """The top-spending customer per billing country; ties to the lowest customer id."""
    per = invoices.groupBy("billing_country", "customer_id").agg(F.sum("total").alias("total_spending"))
    best = first_per_group(per, ["billing_country"],
                           [F.round("total_spending", 2).desc(), F.col("customer_id").asc()], rank_name="ranking")
    return best.join(customers, "customer_id", "inner").select(
        "customer_id", "first_name", "last_name", "billing_country", "total_spending", "ranking")


def store_report(employees: DataFrame, customers: DataFrame, invoices: DataFrame, lines: DataFrame,
                 tracks: DataFrame, genre: str = DEFAULT_GENRE) -> DataFrame:
    """The whole music-store question set as one long table."""
    return stack_report({
        "seniority": (seniority(employees), ["last_name"]),
        "top_country": (top_country(invoices), ["billing_country"]),
        "top_invoices": (top_invoices(invoices), ["ranking"]),
        "top_city": (top_city(invoices), ["billing_city"]),
        "best_customer": (best_customer(invoices, customers), ["customer_id"]),
        "genre_listeners": (genre_listeners(invoices, lines, tracks, customers, genre), ["email"]),
        "top_artists": (top_artists(tracks, genre), ["artist_id"]),
        "long_tracks": (long_tracks(tracks).groupBy("name", "milliseconds").agg(F.count(F.lit(1)).alias("tracks")),
                        ["name", "milliseconds"]),
        "top_artist_spend": (top_artist_spend(invoices, lines, tracks, customers), ["customer_id"]),
        "genre_by_country": (genre_by_country(invoices, lines, tracks, customers), ["country"]),
        "customer_by_country": (customer_by_country(invoices, customers), ["billing_country"]),
    })
