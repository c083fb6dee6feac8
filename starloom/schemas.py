"""Declared schemas of the raw inputs, so reads skip schema inference."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType, IntegerType, LongType, StringType, StructField, StructType,
)

_TYPES = {"string": StringType(), "int": IntegerType(), "bigint": LongType(), "double": DoubleType()}


def _ddl(text: str) -> StructType:
    """A schema from 'name type, name type, ...' (types: string, int, bigint, double)."""
    fields = []
    for part in text.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name]))
    return StructType(fields)


INPUT_SCHEMAS: dict[str, StructType] = {
    "song_files": _ddl(
        "song_id string, num_songs int, title string, artist_id string, artist_name string, "
        "artist_location string, artist_latitude double, artist_longitude double, duration double, year int, "
        "song_file string"),
    "listen_log": _ddl(
        "artist string, auth string, firstName string, gender string, itemInSession int, lastName string, "
        "length double, level string, location string, method string, page string, registration double, "
        "sessionId bigint, song string, status int, ts bigint, userAgent string, userId string, log_file string"),
    "arrivals": _ddl(
        "cicid bigint, i94yr double, i94mon double, i94cit double, i94res double, i94port string, "
        "arrdate double, i94mode double, i94addr string, depdate double, i94bir double, i94visa double, "
        "count double, dtadfile string, visapost string, occup string, entdepa string, entdepd string, "
        "entdepu string, matflag string, biryear double, dtaddto string, gender string, insnum string, "
        "airline string, admnum double, fltno string, visatype string"),
    "city_temperatures": _ddl(
        "line_no bigint, dt string, AverageTemperature double, AverageTemperatureUncertainty double, "
        "City string, Country string, Latitude string, Longitude string"),
    "label_book": _ddl("section string, code string, label string"),
    "visa_types": _ddl("visatype string, description string"),
    "visa_posts": _ddl("location string, code string"),
    "us_states": _ddl("code string, state string, status string, _c3 string"),
    "airline_codes": _ddl("code string, description string"),
    "airports": _ddl(
        "ident string, type string, name string, elevation_ft double, continent string, iso_country string, "
        "iso_region string, municipality string, gps_code string, iata_code string, local_code string, "
        "coordinates string"),
    "intl_airports": _ddl("iata string, airport_name string, city string, country string"),
    "zip_codes": _ddl(
        "zip bigint, lat double, lng double, city string, state_id string, state_name string, "
        "population bigint, density double, county_fips bigint, county_name string"),
}
