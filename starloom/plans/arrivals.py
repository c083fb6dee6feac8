"""Arrivals warehouse jobs: dimensions, validated fact, reports, loads and gates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.models import arrivals as m
from starloom.operators.quality import enforce, row_count_report
from starloom.plans._common import open_inputs
from starloom.session import run_dir
from starloom.sinks.files import write_parquet
from starloom.sinks.parts import PartedTable

# Student and visitor visa types the country reports select.
STUDENT_VISAS = ("F1", "F2", "F3")
VISITOR_VISAS = ("B1", "B2")


def dim_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country dimension from the citizenship code book."""
    return m.dim_countries(open_inputs(spark, data_dir)["label_book"])


def dim_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Port-of-entry dimension: city and two-letter state of each US port."""
    return m.dim_ports(open_inputs(spark, data_dir)["label_book"])


def dim_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport dimension: US airports on the international list."""
    t = open_inputs(spark, data_dir)
    return m.dim_airports(t["airports"], t["intl_airports"])


def dim_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature dimension: US city readings, one per date, city and country."""
    return m.dim_temperatures(open_inputs(spark, data_dir)["city_temperatures"])


def dim_visa_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visa-type dimension, stored partitioned by visa type and read back."""
    dim = m.dim_visa_types(open_inputs(spark, data_dir)["visa_types"])
    path = write_parquet(dim, f"{run_dir(spark, 'dim_visa_types')}/dim_visa_types", partition_by=["visatype"])
    return spark.read.schema(dim.schema).parquet(path).select("visatype", "description")


def dim_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """US state dimension named by position."""
    return m.dim_states(open_inputs(spark, data_dir)["us_states"])


def dim_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airline dimension named by position."""
    return m.dim_airlines(open_inputs(spark, data_dir)["airline_codes"])


def dim_visa_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visa-issuing posts as read."""
    return m.dim_visa_posts(open_inputs(spark, data_dir)["visa_posts"])


def label_book_dictionary(spark: SparkSession, data_dir: str, section: str = "i94addr") -> DataFrame:
    """Plain (code, label) rows of one code-book section (the state codes by default)."""
    return m.label_book_section(open_inputs(spark, data_dir)["label_book"], section)


def _model(spark: SparkSession, data_dir: str) -> m.ArrivalsModel:
    return m.ArrivalsModel(open_inputs(spark, data_dir))


def _valid(t) -> DataFrame:
    return m.ArrivalsModel(t).valid


def arrivals_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival records passing every validity rule."""
    return _valid(open_inputs(spark, data_dir))


def fact_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 21-column arrivals fact."""
    return m.fact_arrivals(_valid(open_inputs(spark, data_dir)))


def arrivals_rule_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many arrival records fail each validity rule."""
    t = open_inputs(spark, data_dir)
    return m.arrivals_rule_drops(t["arrivals"], t["visa_types"], t["label_book"], t["airports"], t["intl_airports"])


def orphan_fact_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Port codes used by arrivals that the port dimension lacks."""
    t = open_inputs(spark, data_dir)
    return m.orphan_fact_codes(t["arrivals"], t["label_book"])


def top_student_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten countries sending the most student-visa arrivals."""
    model = _model(spark, data_dir)
    return m.top_countries(model.fact, model.countries, STUDENT_VISAS)


def top_tourist_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten countries sending the most business or pleasure visitor-visa arrivals."""
    model = _model(spark, data_dir)
    return m.top_countries(model.fact, model.countries, VISITOR_VISAS)


def top_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten airlines carrying the most arrivals."""
    model = _model(spark, data_dir)
    return m.top_airlines(model.fact, model.inputs["airline_codes"])


def top_entry_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten port cities where the most travellers arrived."""
    model = _model(spark, data_dir)
    return m.top_entry_ports(model.fact, model.ports)


def top_visa_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten visa posts whose visas brought the most arrivals."""
    model = _model(spark, data_dir)
    return m.top_visa_posts(model.fact, model.inputs["visa_posts"])


def top_visited_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten destination states named by the most travellers."""
    model = _model(spark, data_dir)
    return m.top_visited_states(model.fact, model.inputs["us_states"])


def top_airport_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten states with the most international-list airports."""
    t = open_inputs(spark, data_dir)
    return m.top_airport_states(m.dim_airports(t["airports"], t["intl_airports"]), t["us_states"])


def city_temperature_trend(spark: SparkSession, data_dir: str, city: str | None = None) -> DataFrame:
    """Yearly mean temperature of one city (default: the first US city in the readings file)."""
    t = open_inputs(spark, data_dir)
    temps = t["city_temperatures"]
    if city is None:
        first = (temps.where(F.col("Country") == "United States")
                 .orderBy("line_no").select("City").limit(1).collect())
        if not first:
            return spark.createDataFrame([], "year int, avg_temperature double")
        city = first[0]["City"]
    return m.city_temperature_trend(m.dim_temperatures(temps), t["zip_codes"], city)


def state_name_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each arrival's destination state name, 'Other' when unknown."""
    t = open_inputs(spark, data_dir)
    return m.state_name_lookup(t["arrivals"], t["us_states"])


def city_fuzzy_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best-matching ZIP-table city for each US airport town, with a 0-100 score."""
    t = open_inputs(spark, data_dir)
    return m.city_fuzzy_match(t["airports"], t["zip_codes"])


def filing_month() -> F.Column:
    """The month an arrival record was filed in, as 'yyyy-MM' (its load batch)."""
    return F.format_string("%04d-%02d", F.col("i94yr").cast("int"), F.col("i94mon").cast("int"))


def append_months(fact: DataFrame, table: PartedTable, months: list[str] | None = None) -> list[str]:
    """Add fact rows (with a ``load_month`` column) to the stored dataset, all months in one pass.

    Each month is a part with folders per port. It is replaced whole: a rerun
    leaves none of its old rows, also at ports that have none any more, and other
    months stay as they are. ``months`` names months to replace that may have no rows now.
    """
    return table.replace(fact, F.col("load_month"), months)


def arrivals_monthly_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the month's fact rows twice (as after a stop); the stored rows appear once."""
    t = open_inputs(spark, data_dir)
    valid = _valid(t).withColumn("load_month", filing_month())
    fact = m.fact_arrivals(valid, carry=("load_month",))
    table = PartedTable(spark, f"{run_dir(spark, 'arrivals_monthly_append')}/fact_arrivals",
                        fact.drop("load_month").schema, partition_by=("PoE",))
    for _ in range(2):
        append_months(fact, table)
    return table.read()


# Tables of the arrivals warehouse, in the order they are written and checked.
WAREHOUSE_TABLES = ("fact_arrivals", "dim_visa_types", "dim_airports", "dim_ports", "dim_zip_codes",
                    "dim_temperatures", "dim_airlines", "dim_states", "dim_visa_posts", "dim_countries")


def warehouse_tables(t) -> dict[str, tuple[DataFrame, list[str] | None]]:
    """Every warehouse table's rows and partition columns, built from the inputs."""
    model = m.ArrivalsModel(t)
    return {
        "fact_arrivals": (model.fact, ["PoE"]),
        "dim_visa_types": (m.dim_visa_types(t["visa_types"]), ["visatype"]),
        "dim_airports": (model.airports, None),
        "dim_ports": (model.ports, None),
        "dim_zip_codes": (t["zip_codes"], None),
        "dim_temperatures": (m.dim_temperatures(t["city_temperatures"]), None),
        "dim_airlines": (m.dim_airlines(t["airline_codes"]), None),
        "dim_states": (m.dim_states(t["us_states"]), None),
        "dim_visa_posts": (m.dim_visa_posts(t["visa_posts"]), None),
        "dim_countries": (model.countries, None),
    }


def check_tables_loaded(spark: SparkSession, root: str, names=WAREHOUSE_TABLES) -> DataFrame:
    """(table_name, row_count, passed) for each stored table; fails the run if any is missing or empty."""
    from starloom.sinks.storage import open_stored
    return enforce(row_count_report(spark, {name: open_stored(spark, f"{root}/{name}") for name in names}))


def run_arrivals_warehouse(spark: SparkSession, t, root: str) -> tuple[DataFrame, DataFrame]:
    """Clean the inputs, validate arrivals, write the fact and nine dimensions, check them.

    Returns the stored fact and the check report. The fact is partitioned by
    port of entry and the visa types by visa type.
    """
    tables = warehouse_tables(t)
    for name, (df, by) in tables.items():
        write_parquet(df, f"{root}/{name}", mode="overwrite", partition_by=by)
    report = check_tables_loaded(spark, root)
    fact_schema = tables["fact_arrivals"][0].schema
    return spark.read.schema(fact_schema).parquet(f"{root}/fact_arrivals").select(*m.FACT_COLUMNS), report


def arrivals_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full arrivals warehouse load; returns the stored fact."""
    fact, _ = run_arrivals_warehouse(spark, open_inputs(spark, data_dir), run_dir(spark, "arrivals_warehouse"))
    return fact


def tables_loaded_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the arrivals warehouse and report that every table exists and has rows."""
    _, report = run_arrivals_warehouse(spark, open_inputs(spark, data_dir), run_dir(spark, "arrivals_warehouse"))
    return report


def arrivals_stay_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length of stay of departed travellers by visit purpose and arrival mode."""
    return m.stay_length(m.fact_arrivals(_valid(open_inputs(spark, data_dir))))
