"""The arrivals model refreshed week by week, and its visitor report in SQL over named tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.functions.dates import SAS_EPOCH, sas_days_to_date
from starloom.models import arrivals as m
from starloom.plans._common import open_inputs
from starloom.plans.views import query_views
from starloom.schemas import INPUT_SCHEMAS
from starloom.session import run_dir
from starloom.sinks.parts import PartedTable

WEEK = dt.timedelta(days=7)
#: Each report's code column in the fact.
REPORT_CODES = {"country": "CoC", "airline": "airline", "port": "PoE", "visa_post": "visa_issued_in", "state": "landing_state"}
_SCHEMAS = {
    "weekly_code_counts": "report string, code string, week_start date, visitors bigint",
    "dim_countries": "code int, country string", "dim_ports": "code string, citystate string, city string, state string",
    "dim_airlines": "code string, description string", "dim_visa_posts": "location string, code string",
    "dim_states": "code string, state string",
}

WEEKLY_VISITORS = """
WITH labels AS (
    SELECT 'country' AS report, CAST(code AS STRING) AS code, country AS label FROM dim_countries
    UNION SELECT 'airline', code, description FROM dim_airlines
    UNION SELECT 'port', code, city FROM dim_ports
    UNION SELECT 'visa_post', code, location FROM dim_visa_posts
    UNION SELECT 'state', code, state FROM dim_states
), counted AS (
    SELECT report, label, week_start, sum(visitors) AS visitors
    FROM weekly_code_counts JOIN labels USING (report, code)
    WHERE label IS NOT NULL
    GROUP BY report, label, week_start
), grid AS (
    SELECT report, label, explode(sequence((SELECT min(week_start) FROM weekly_code_counts),
                                           (SELECT max(week_start) FROM weekly_code_counts), INTERVAL 7 DAYS)) AS week_start
    FROM (SELECT DISTINCT report, label FROM counted)
), filled AS (
    SELECT report, label, week_start, coalesce(visitors, 0) AS visitors
    FROM grid LEFT JOIN counted USING (report, label, week_start)
)
SELECT report, label, week_start, visitors,
       visitors - lag(visitors) OVER (PARTITION BY report, label ORDER BY week_start) AS change
FROM filled
"""


def week_start(day: Column | str) -> Column:
    """The Monday on or before a date."""
    return F.date_trunc("week", day).cast("date")


def model_tables(spark: SparkSession, root: str) -> dict[str, PartedTable]:
    """The stored tables of the model by name; fact and counts have a part per arrival week."""
    facts = m.fact_arrivals(spark.createDataFrame([], INPUT_SCHEMAS["arrivals"])).schema
    return {"fact_arrivals": PartedTable(spark, f"{root}/fact_arrivals", facts)} | {
        name: PartedTable(spark, f"{root}/{name}", StructType.fromDDL(ddl)) for name, ddl in _SCHEMAS.items()}


def arrival_weeks(arrivals: DataFrame) -> list[dt.date]:
    """The weeks in which anyone arrived, in order; a calendar bounds their number."""
    weeks = arrivals.select(week_start(sas_days_to_date("arrdate")).alias("week")).where("week is not null").distinct()
    return sorted(r.week for r in weeks.collect())


def refresh_weeks(spark: SparkSession, inputs, root: str, weeks: list[dt.date]) -> None:
    """Load the arrivals of the given weeks and the code lists into the model below ``root``.

    Only records that arrived from the first of the weeks to the last are read, and each of the weeks is replaced
    whole, so loading one again adds nothing twice. Other weeks stay untouched.
    Arrivals without a date belong to no week and are left out.
    """
    tables = model_tables(spark, root)
    first, last = ((day - SAS_EPOCH).days for day in (min(weeks), max(weeks) + WEEK))
    names = ("label_book", "visa_types", "airports", "intl_airports", "airline_codes", "visa_posts", "us_states")
    # The plain range reaches the scan; the exact week is checked on the date.
    model = m.ArrivalsModel({name: inputs[name] for name in names} | {
        "arrivals": inputs["arrivals"].where(F.col("arrdate").between(first - 1, last + 1))})
    for name, rows in {"dim_countries": model.countries, "dim_ports": model.ports,
                       "dim_airlines": m.dim_airlines(inputs["airline_codes"]),
                       "dim_visa_posts": m.dim_visa_posts(inputs["visa_posts"]),
                       "dim_states": m.dim_states(inputs["us_states"]).select("code", "state")}.items():
        tables[name].replace(rows, F.lit("all"), ["all"])
    named = [str(week) for week in weeks]
    week = week_start("arrival_dt")
    tables["fact_arrivals"].replace(model.fact.where(week.isin(weeks)), week, named)
    codes = F.explode(F.array(*[F.struct(F.lit(report).alias("report"), F.col(column).cast("string").alias("code"))
                                for report, column in REPORT_CODES.items()]))
    counts = tables["fact_arrivals"].read(named).select(week.alias("week_start"), codes.alias("c")).groupBy(
        "c.report", "c.code", "week_start").agg(F.count(F.lit(1)).alias("visitors"))
    tables["weekly_code_counts"].replace(counts, F.col("week_start"), named)


def refresh_new_weeks(spark: SparkSession, inputs, root: str, until: dt.date | None = None) -> list[dt.date]:
    """Load every week that is not stored yet, up to ``until``, and the newest stored one again, since it may have grown."""
    stored = sorted(model_tables(spark, root)["weekly_code_counts"].parts())
    weeks = [w for w in arrival_weeks(inputs["arrivals"])
             if (until is None or w <= until) and (str(w) not in stored or str(w) == stored[-1])]
    if weeks:
        refresh_weeks(spark, inputs, root, weeks)
    return weeks


def query_model(spark: SparkSession, root: str, sql: str, args: dict | None = None) -> DataFrame:
    """Run SQL over the model, its tables open under their names."""
    return query_views(spark, {name: table.read() for name, table in model_tables(spark, root).items()}, sql, args)


def arrivals_weekly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors per week and country, airline, port city, visa post and state, with the change from the week before.

    The model is first filled up to the week before the newest, then refreshed with that one.
    """
    inputs = open_inputs(spark, data_dir)
    root = run_dir(spark, "arrivals_weekly")
    weeks = arrival_weeks(inputs["arrivals"])
    for until in weeks[-2:]:
        refresh_new_weeks(spark, inputs, root, until)
    return query_model(spark, root, WEEKLY_VISITORS)
