"""Reproducible synthetic customer change events, generated in parallel.

Every value is a function of ``(seed, row number, field)`` drawn from an MD5
digest, so the output is the same at any partition count and survives task
retries; no Python runs per row.  Names, streets and towns are composed from
short syllable lists by rule rather than taken from a fixed name table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.timeparse import format_month_first

# Syllables that names, streets and towns are built from.
NAME_HEADS = ["Al", "Be", "Cor", "Da", "El", "Fen", "Gar", "Hal", "Is", "Jor", "Kel", "Lin", "Mar", "Nor", "Ol", "Per"]
NAME_TAILS = ["a", "an", "ar", "by", "el", "en", "ia", "in", "is", "o", "on", "us"]
FAMILY_TAILS = ["berg", "dal", "ford", "holm", "ley", "mann", "ski", "son", "ton", "wick"]
STREET_KINDS = ["St", "Ave", "Rd", "Ln", "Way", "Ct", "Pl", "Blvd"]
MAIL_DOMAINS = ["example.com", "example.org", "example.net", "mail.example.com"]

# Operation labels with their relative weights (normalised over their sum).
OPERATION_WEIGHTS = [("APPEND", 0.5), ("DELETE", 0.1), ("UPDATE", 0.3), (None, 0.01)]
ID_NULL_RATE = 0.02


def draw(seed: int, key: Column, field: str) -> Column:
    """A uniform integer in ``[0, 2**32)`` fixed by ``(seed, key, field)``."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), key.cast("string"), F.lit(field)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def _pick(options: list[str], seed: int, key: Column, field: str) -> Column:
    arr = F.array(*[F.lit(o) for o in options])
    return F.element_at(arr, (F.pmod(draw(seed, key, field), F.lit(len(options))) + 1).cast("int"))


def _fraction(seed: int, key: Column, field: str) -> Column:
    return draw(seed, key, field) / F.lit(float(2**32))


def synthetic_person(seed: int, key: Column) -> dict[str, Column]:
    """First name, last name, email and address columns for row ``key``."""
    first = F.concat(_pick(NAME_HEADS, seed, key, "first_head"), _pick(NAME_TAILS, seed, key, "first_tail"))
    last = F.concat(_pick(NAME_HEADS, seed, key, "last_head"), _pick(FAMILY_TAILS, seed, key, "last_tail"))
    email = F.lower(F.concat(first, F.lit("."), last, F.lit("@"), _pick(MAIL_DOMAINS, seed, key, "domain")))
    number = (F.pmod(draw(seed, key, "house"), F.lit(9999)) + 1).cast("string")
    street = F.concat(_pick(NAME_HEADS, seed, key, "street"), _pick(FAMILY_TAILS, seed, key, "street_tail"))
    town = F.concat(_pick(NAME_HEADS, seed, key, "town"), _pick(NAME_TAILS, seed, key, "town_tail"), F.lit("ville"))
    zipcode = F.lpad(F.pmod(draw(seed, key, "zip"), F.lit(100000)).cast("string"), 5, "0")
    address = F.concat(number, F.lit(" "), street, F.lit(" "), _pick(STREET_KINDS, seed, key, "kind"),
                       F.lit("\n"), town, F.lit(", ZZ "), zipcode)
    return {"firstname": first, "lastname": last, "email": email, "address": address}


def weighted_choice(seed: int, key: Column, field: str, weights: list[tuple]) -> Column:
    """One label per row, drawn with the given relative weights."""
    total = sum(w for _, w in weights)
    u = _fraction(seed, key, field)
    expr = None
    cumulative = 0.0
    for label, w in weights:
        cumulative += w / total
        value = F.lit(label).cast("string")
        expr = F.when(u < cumulative, value) if expr is None else expr.when(u < cumulative, value)
    return expr.otherwise(F.lit(weights[-1][0]).cast("string"))


def nullable_id(seed: int, key: Column, null_rate: float = ID_NULL_RATE) -> Column:
    """A UUID-shaped id, NULL for about ``null_rate`` of rows."""
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), key.cast("string"), F.lit("id")))
    uuid_text = F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                            F.substring(h, 17, 4), F.substring(h, 21, 12))
    return F.when(_fraction(seed, key, "id_null") >= null_rate, uuid_text)


def generate_changes(
    spark: SparkSession,
    n: int,
    seed: int,
    month_start: datetime,
    at: datetime | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """``n`` customer change events: id, names, email, address, operation, event time text, load time.

    Event times fall in the 28 days from ``month_start``; ``load_ts`` is ``at``
    or the query's start time.
    """
    rows = spark.range(0, n, 1, partitions) if partitions else spark.range(n)
    key = F.col("id")
    person = synthetic_person(seed, key)
    seconds = F.pmod(draw(seed, key, "event_time"), F.lit(28 * 24 * 3600))
    event_time = F.lit(month_start).cast("timestamp") + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))
    load_ts = F.lit(at).cast("timestamp") if at is not None else F.current_timestamp()
    return rows.select(
        nullable_id(seed, key).alias("id"),
        person["firstname"].alias("firstname"),
        person["lastname"].alias("lastname"),
        person["email"].alias("email"),
        person["address"].alias("address"),
        weighted_choice(seed, key, "operation", OPERATION_WEIGHTS).alias("operation"),
        format_month_first(event_time).alias("operation_date"),
        load_ts.alias("load_ts"),
    )
