"""Which sold cars will probably come to the workshop in the next half-year."""

from __future__ import annotations

import datetime as _dt
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumbung.operators.dedupe import desc_nulls_last, latest_per_key
from lumbung.functions.parsing import parse_date
from lumbung.plans.silver import SALES_ORDER, typed_sales
from lumbung.sources.tables import read_raw

# Ages count in steps of a quarter, up to 25 years; visits of the last year up to 4.
STEP_DAYS, MOST_STEPS, MOST_VISITS = 91, 100, 4
# A group's rate counts like that of this many further cars of the same age.
PRIOR_CARS = 20


def _sold_cars(sales: DataFrame) -> DataFrame:
    """`car, sold`: the earliest date of VINs that differ only in letter case, each by its newest row."""
    newest = latest_per_key(sales, ["vin"], desc_nulls_last(*SALES_ORDER)).where(F.col("invoice_date").isNotNull())
    return newest.groupBy(F.upper("vin").alias("car")).agg(F.min("invoice_date").alias("sold"))


def _half_year(start: _dt.date, number: int) -> Column:
    return F.add_months(F.lit(start), 6 * number)


def return_rates(cells: list[tuple[int, int, int, int]]) -> dict[tuple[int, int], float]:
    """The share of cars that return, by age and visits, from `age, visits, cars, returned`.

    Rates of small groups lean on all cars of their age; an age without any takes the rate of the next younger one.
    """
    groups, ages = {(a, v): (n, back) for a, v, n, back in cells}, defaultdict(lambda: (0, 0))
    for a, _, n, back in cells:
        ages[a] = ages[a][0] + n, ages[a][1] + back
    rate = (sum(c[3] for c in cells) + 1) / (sum(c[2] for c in cells) + 2)
    rates = {}
    for age in range(MOST_STEPS + 1):
        n, back = ages[age]
        rate = (back + PRIOR_CARS * rate) / (n + PRIOR_CARS)
        for visits in range(MOST_VISITS + 1):
            n, back = groups.get((age, visits), (0, 0))
            rates[age, visits] = (back + PRIOR_CARS * rate) / (n + PRIOR_CARS)
    return rates


def returning_cars(sales_raw: DataFrame, after_sales_raw: DataFrame, start: _dt.date) -> DataFrame:
    """`vin, returned, score` of each car sold before `start`.

    `returned` tells whether the car has a ticket in the half-year from `start`, `score` the
    chance of it. Chances are rates of the two half-years before, by age of the car and its
    tickets of the last year. They come from counts over all cars, so they don't depend on
    the order of rows, and only from sales and tickets dated before `start`.
    """
    sales = typed_sales(sales_raw)
    halves = (-2, -1, 0)
    day = F.col("day")
    visits = after_sales_raw.select(F.trim(F.upper("vin")).alias("visitor"), parse_date("service_date").alias("day"))
    visits = visits.where(day.isNotNull() & F.col("visitor").isNotNull()).groupBy("visitor").agg(*[
        F.struct(
            F.count_if((day >= _half_year(start, i - 2)) & (day < _half_year(start, i))).alias("visits"),
            F.max((day >= _half_year(start, i)) & (day < _half_year(start, i + 1))).alias("back"),
        ).alias(f"half{i + 2}") for i in halves
    ])
    known = _sold_cars(sales.where(F.col("invoice_date") < F.lit(start)))
    seen = known.join(visits, F.col("car") == F.col("visitor"), "left").select("car", F.explode(F.array(*[
        F.struct(
            F.lit(i).alias("half"),
            F.least(F.floor(F.date_diff(_half_year(start, i), "sold") / STEP_DAYS), F.lit(MOST_STEPS)).cast("int").alias("age"),
            F.least(F.coalesce(f"half{i + 2}.visits", F.lit(0)), F.lit(MOST_VISITS)).cast("int").alias("visits"),
            F.coalesce(f"half{i + 2}.back", F.lit(False)).cast("int").alias("back"),
        ) for i in halves
    ])).alias("at")).select("car", "at.*").where("age >= 0")
    cells = seen.where("half < 0").groupBy("age", "visits").agg(F.count("*").alias("cars"), F.sum("back").alias("returned"))
    # At most one row for each pair of age and visits.
    rates = return_rates([tuple(row) for row in cells.collect()])
    score = F.element_at(F.array(*[F.lit(rates[key]) for key in sorted(rates)]), F.col("age") * (MOST_VISITS + 1) + F.col("visits") + 1)
    scored = seen.where("half = 0").select("car", F.col("back").alias("returned"), score.alias("score"))
    listed = _sold_cars(sales).where(F.col("sold") < F.lit(start)).select("car")
    return listed.join(scored, "car").select(F.col("car").alias("vin"), "returned", "score")


def predict_returning_cars(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions for the first half of 2026."""
    return returning_cars(
        read_raw(spark, folder, "sales_raw"), read_raw(spark, folder, "after_sales_raw"), _dt.date(2026, 1, 1)
    )
