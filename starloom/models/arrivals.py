"""Traveller-arrivals warehouse: code-book dimensions, validity rules, the fact and reports.

Inputs are the raw monthly arrival records plus their code books (a label
book with country, port, state, mode and visa sections; visa types, visa
posts, US states, airlines; airports, the international-airport list, ZIP
codes and city temperatures). Every builder is ``DataFrame -> DataFrame``.

Scale: the arrival records and the city temperature readings grow with the
data. Every other input is a code list bounded by its code space (hundreds
to tens of thousands of rows), so joins against them are planned by Spark's
size check as broadcast hash joins and the arrival records are never
shuffled for them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions import (
    int_text,
    number_text,
    parse_date_digits,
    round_half_even,
    sas_days_to_date,
    split_last,
    strip,
    truncate_or_zero,
)
from starloom.functions.similarity import char_masks, chars, highest_score, lcs_score, letter_pairs, normalize_for_match
from starloom.operators.dedup import first_per_key
from starloom.operators.reports import top_k

# Country labels holding any of these markers (any case) are junk, not countries.
COUNTRY_JUNK_MARKERS = ("invalid", "no country", "collapsed")
# Port cities holding any of these markers (any case) are not real ports.
PORT_JUNK_MARKERS = ("collapsed", "no port", "unknown", "identifi")
# Airport types that can receive arrivals.
AIRPORT_TYPES = ("small_airport", "medium_airport", "large_airport")
# Arrival mode codes (i94mode) and their labels.
ARRIVAL_MODES = {1: "Air", 2: "Sea", 3: "Land", 9: "Not reported"}
# Visit purpose codes (i94visa) and their labels.
VISIT_PURPOSES = {1: "Business", 2: "Pleasure", 3: "Student"}
# Modes an arrival record must have to be valid.
VALID_MODES = (1, 2, 3)

FACT_COLUMNS = ["CoC", "CoR", "PoE", "landing_state", "age", "visa_issued_in", "occup", "biryear",
                "gender", "airline", "admnum", "fltno", "visatype", "arrival_mode", "visit_purpose",
                "arrival_dt", "departure_dt", "DaysinUS", "added_to_i94", "allowed_until", "entry_exit"]


def code_list(df: DataFrame) -> DataFrame:
    """A code list in one task.

    Code lists are bounded by their code space, not by the data, so one task
    builds them; their de-duplication and aggregation then need no shuffle.
    """
    return df.coalesce(1)


def _contains_any(c: Column, markers) -> Column:
    lowered = F.lower(c)
    out = None
    for m in markers:
        hit = lowered.contains(m)
        out = hit if out is None else out | hit
    return out


def _decode(c: Column, mapping: dict) -> Column:
    out = None
    for code, label in mapping.items():
        out = F.when(c == code, F.lit(label)) if out is None else out.when(c == code, F.lit(label))
    return out


def label_book_section(label_book: DataFrame, section: str) -> DataFrame:
    """(code, label) rows of one code-book section, exactly as stored."""
    return label_book.where(F.col("section") == section).select("code", "label")


def _country_rows(label_book: DataFrame) -> DataFrame:
    rows = code_list(label_book).where(F.col("section") == "i94cit").select(
        strip("code").alias("code_text"), strip("label").alias("label"))
    country = F.when(F.col("label").startswith("MEXICO "), F.lit("MEXICO")).otherwise(F.col("label"))
    kept = rows.where(~_contains_any(F.col("label"), COUNTRY_JUNK_MARKERS)).select(
        int_text("code_text").alias("code"), country.alias("country"))
    return kept.where(F.col("code").isNotNull())


def country_codes(label_book: DataFrame) -> DataFrame:
    """The valid country codes (may repeat), for membership tests."""
    return _country_rows(label_book).select("code")


def dim_countries(label_book: DataFrame) -> DataFrame:
    """(code int, country): citizenship codes with junk labels dropped, Mexico shortened.

    Two labels for one code (such as a code stored with a trailing space)
    keep the least label text.
    """
    return _country_rows(label_book).groupBy("code").agg(F.min("country").alias("country"))


def dim_ports(label_book: DataFrame, strip_after_suffix: bool = True) -> DataFrame:
    """(code, citystate, city, state): US ports of entry with two-letter states.

    The label is split at its last comma. The state loses a final '(...)'
    part and '#ARPT'/'#INTL', is stripped again (``strip_after_suffix``), and
    'WASHINGTON' / 'MX' are rewritten to 'WA' / 'MEXICO' (so Mexican ports fail
    the two-letter test). The city loses airport suffixes; junk ports drop.
    """
    rows = code_list(label_book).where(F.col("section") == "i94port").select(
        strip("code").alias("code"), strip("label").alias("citystate"))
    city_raw, state_raw = split_last(F.col("citystate"), ",")
    state = F.regexp_replace(strip(state_raw), r"\(.*\)$", "")
    for suffix in ("#ARPT", "#INTL"):
        state = F.replace(state, F.lit(suffix), F.lit(""))
    if strip_after_suffix:
        state = strip(state)
    state = F.replace(F.replace(state, F.lit("WASHINGTON"), F.lit("WA")), F.lit("MX"), F.lit("MEXICO"))
    city = strip(city_raw)
    for suffix in ("#ARPT", "-ARPT", "ARPT", "INTL"):
        city = F.replace(city, F.lit(suffix), F.lit(""))
    city = strip(city)
    split = rows.select("code", "citystate", city.alias("city"), state.alias("state"))
    return split.where(F.col("city").isNotNull()
                       & ~_contains_any(F.col("city"), PORT_JUNK_MARKERS)
                       & (F.length("state") == 2))


def dim_airports(airports: DataFrame, intl_airports: DataFrame) -> DataFrame:
    """US airports on the international list, with coordinates split, state and customs flag."""
    intl = code_list(intl_airports).select(F.col("iata").alias("_iata"))
    kept = code_list(airports).where((F.col("iso_country") == "US")
                          & F.col("type").isin(*AIRPORT_TYPES)
                          & ~F.col("name").contains("uplicate"))
    kept = kept.join(intl, kept["iata_code"] == intl["_iata"], "left_semi")
    coords = F.col("coordinates")
    has_sep = F.instr(coords, ", ") > 0
    longitude = number_text(F.substring_index(coords, ", ", 1))
    latitude = number_text(F.when(has_sep, F.expr("substr(coordinates, instr(coordinates, ', ') + 2)")))
    return kept.select(*airports.columns, longitude.alias("longitude"), latitude.alias("latitude"),
                       F.expr("substr(iso_region, 4)").alias("state"), F.lit("CI").alias("facilities"))


def dim_temperatures(city_temperatures: DataFrame) -> DataFrame:
    """United States monthly readings, rounded to 3 places, one row per (dt, City, Country).

    NULL readings are dropped before choosing; the row with the least
    ``line_no`` (file position) wins.
    """
    readings = city_temperatures.where((F.col("Country") == "United States")
                                       & F.col("AverageTemperature").isNotNull())
    readings = readings.withColumn("AverageTemperature", round_half_even("AverageTemperature", 3))
    keep = ["AverageTemperature", "AverageTemperatureUncertainty", "Latitude", "Longitude"]
    first = first_per_key(readings, ["dt", "City", "Country"], ["line_no"], keep=keep)
    return first.select(F.try_to_date("dt", "yyyy-MM-dd").alias("dt"), "AverageTemperature",
                        "AverageTemperatureUncertainty", "City", "Country", "Latitude", "Longitude")


def dim_visa_types(visa_types: DataFrame) -> DataFrame:
    """Distinct (visatype, description) with padding stripped; quotes and case kept."""
    return code_list(visa_types).select(strip("visatype").alias("visatype"),
                                        strip("description").alias("description")).distinct()


def dim_states(us_states: DataFrame) -> DataFrame:
    """US states list named by position: code, state, status, Unnamed_3; values as read."""
    return us_states.select(us_states.columns[:4]).toDF("code", "state", "status", "Unnamed_3")


def dim_airlines(airline_codes: DataFrame) -> DataFrame:
    """Airline code list named by position: code, description; values as read."""
    return airline_codes.select(airline_codes.columns[:2]).toDF("code", "description")


def dim_visa_posts(visa_posts: DataFrame) -> DataFrame:
    """Visa-issuing posts as read: location, code."""
    return visa_posts.select("location", "code")


class ArrivalsModel:
    """The arrivals warehouse over one set of inputs; each table is built once, on first use.

    ``inputs`` maps input names (``arrivals``, ``label_book``, ``visa_types``,
    ``airports``, ``intl_airports`` ...) to DataFrames. Reports that need
    the fact and a dimension share one plan of each instead of rebuilding
    the cleaned code lists.
    """

    def __init__(self, inputs):
        self.inputs = inputs

    @cached_property
    def country_rows(self) -> DataFrame:
        return _country_rows(self.inputs["label_book"])

    @cached_property
    def countries(self) -> DataFrame:
        return self.country_rows.groupBy("code").agg(F.min("country").alias("country"))

    @cached_property
    def ports(self) -> DataFrame:
        return dim_ports(self.inputs["label_book"])

    @cached_property
    def airports(self) -> DataFrame:
        return dim_airports(self.inputs["airports"], self.inputs["intl_airports"])

    @cached_property
    def valid_port_codes(self) -> DataFrame:
        """Port codes whose state has at least one international-list airport."""
        return self.ports.join(self.airports.select("state"), "state", "left_semi").select("code")

    @cached_property
    def valid(self) -> DataFrame:
        """Arrival records passing every validity rule, all columns unchanged.

        Rules: matflag and gender present; stripped visatype is a known type;
        i94mode is 1, 2 or 3; i94cit and i94res are both country codes; i94port
        is a port code whose state has an international-list airport. All code
        checks are semi joins, so a NULL fails only its own row.
        """
        types = code_list(self.inputs["visa_types"]).select(strip("visatype").alias("_vt"))
        countries = self.country_rows.select(F.col("code").cast("double").alias("_cc"))
        ports = self.valid_port_codes.select(F.col("code").alias("_pc"))
        a = self.inputs["arrivals"]
        a = a.where(F.col("matflag").isNotNull() & F.col("gender").isNotNull()
                    & F.col("i94mode").isin(*[float(m) for m in VALID_MODES]))
        a = a.join(types, strip(a["visatype"]) == types["_vt"], "left_semi")
        a = a.join(countries, a["i94cit"] == countries["_cc"], "left_semi")
        a = a.join(countries, a["i94res"] == countries["_cc"], "left_semi")
        return a.join(ports, a["i94port"] == ports["_pc"], "left_semi")

    @cached_property
    def fact(self) -> DataFrame:
        return fact_arrivals(self.valid)


def arrivals_valid(arrivals: DataFrame, visa_types: DataFrame, label_book: DataFrame,
                   airports: DataFrame, intl_airports: DataFrame) -> DataFrame:
    """Arrival records passing every validity rule (see ``ArrivalsModel.valid``)."""
    return ArrivalsModel({"arrivals": arrivals, "visa_types": visa_types, "label_book": label_book,
                          "airports": airports, "intl_airports": intl_airports}).valid


def fact_arrivals(valid: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """The 21-column fact from valid records: typed, decoded, dated and renamed.

    ``carry`` names extra input columns passed through after the 21 (such as
    the filing month a load partitions by).
    """
    v = valid.where(F.col("i94visa").isin(*[float(k) for k in VISIT_PURPOSES])
                    & F.col("i94mode").isin(*[float(k) for k in ARRIVAL_MODES]))
    arrival_dt = sas_days_to_date("arrdate")
    departure_dt = sas_days_to_date("depdate")
    dated = v.select(
        "*", arrival_dt.alias("arrival_dt"), departure_dt.alias("departure_dt"))
    return dated.select(
        truncate_or_zero("i94cit").alias("CoC"),
        truncate_or_zero("i94res").alias("CoR"),
        F.col("i94port").alias("PoE"),
        F.col("i94addr").alias("landing_state"),
        truncate_or_zero("i94bir").alias("age"),
        F.col("visapost").alias("visa_issued_in"),
        "occup",
        truncate_or_zero("biryear").alias("biryear"),
        F.when(F.col("gender") == "X", F.lit("O")).otherwise(F.col("gender")).alias("gender"),
        "airline",
        truncate_or_zero("admnum", "bigint").alias("admnum"),
        "fltno",
        "visatype",
        _decode(F.col("i94mode"), ARRIVAL_MODES).alias("arrival_mode"),
        _decode(F.col("i94visa"), VISIT_PURPOSES).alias("visit_purpose"),
        "arrival_dt",
        "departure_dt",
        F.datediff("departure_dt", "arrival_dt").alias("DaysinUS"),
        parse_date_digits("dtadfile", "yyyyMMdd").alias("added_to_i94"),
        parse_date_digits("dtaddto", "MMddyyyy").alias("allowed_until"),
        F.when(F.col("departure_dt").isNull(), F.lit("entry")).otherwise(F.lit("exit")).alias("entry_exit"),
        *carry,
    )


def arrivals_rule_drops(arrivals: DataFrame, visa_types: DataFrame, label_book: DataFrame,
                        airports: DataFrame, intl_airports: DataFrame) -> DataFrame:
    """(rule, failing): how many records fail each validity rule, plus 'passed_all'.

    One pass over the records: each code check is a left join to a code list
    that is unique per code (so no row fans out), the rules become flags and
    one aggregate counts them all.
    """
    types = code_list(visa_types).select(strip("visatype").alias("_vt")).distinct() \
        .withColumn("_vt_ok", F.lit(True))
    countries = country_codes(label_book).distinct().select(F.col("code").cast("double").alias("_cc"))
    cit = countries.select(F.col("_cc").alias("_cit"), F.lit(True).alias("_cit_ok"))
    res = countries.select(F.col("_cc").alias("_res"), F.lit(True).alias("_res_ok"))
    airport_states = dim_airports(airports, intl_airports).select("state").distinct() \
        .withColumn("_has_airport", F.lit(True))
    # One row per port code: a code is fine when any of its states has an airport.
    ports = dim_ports(label_book).join(airport_states, "state", "left") \
        .groupBy(F.col("code").alias("_pc")) \
        .agg(F.lit(True).alias("_port_ok"), F.max(F.coalesce("_has_airport", F.lit(False))).alias("_state_ok"))
    a = arrivals.select("matflag", "gender", "visatype", "i94mode", "i94cit", "i94res", "i94port")
    a = a.join(types, strip(a["visatype"]) == types["_vt"], "left")
    a = a.join(cit, a["i94cit"] == cit["_cit"], "left")
    a = a.join(res, a["i94res"] == res["_res"], "left")
    a = a.join(ports, a["i94port"] == ports["_pc"], "left")
    rules = {
        "matflag_null": F.col("matflag").isNull(),
        "gender_null": F.col("gender").isNull(),
        "visatype_unknown": F.col("_vt_ok").isNull(),
        "mode_invalid": ~F.coalesce(F.col("i94mode").isin(*[float(m) for m in VALID_MODES]), F.lit(False)),
        "country_invalid": F.col("_cit_ok").isNull() | F.col("_res_ok").isNull(),
        "port_invalid": F.col("_port_ok").isNull(),
        "port_state_without_airport": F.col("_port_ok").isNotNull() & ~F.col("_state_ok"),
    }
    any_fail = None
    for cond in rules.values():
        any_fail = cond if any_fail is None else any_fail | cond
    counts = a.agg(*[F.count_if(cond).alias(name) for name, cond in rules.items()],
                   F.count_if(~any_fail).alias("passed_all"))
    names = list(rules) + ["passed_all"]
    stacked = ", ".join(f"'{n}', `{n}`" for n in names)
    return counts.select(F.expr(f"stack({len(names)}, {stacked}) as (rule, failing)")) \
                 .select("rule", F.col("failing").cast("bigint"))


def orphan_fact_codes(arrivals: DataFrame, label_book: DataFrame) -> DataFrame:
    """(port, rows): port codes used by arrivals that the port dimension lacks.

    Records are counted per port code first (partial aggregation), so the
    anti join only sees one row per distinct code.
    """
    per_port = (arrivals.where(F.col("i94port").isNotNull())
                .groupBy(F.col("i94port").alias("port")).agg(F.count(F.lit(1)).alias("rows")))
    ports = dim_ports(label_book).select(F.col("code").alias("port"))
    return per_port.join(ports, "port", "left_anti")


def top_countries(fact: DataFrame, countries: DataFrame, visatypes, k: int = 10) -> DataFrame:
    """(country, visitors): citizenship countries with the most arrivals of the given visa types."""
    f = fact.where(F.col("visatype").isin(*visatypes)).select("CoC")
    joined = f.join(countries, f["CoC"] == countries["code"])
    return top_k(joined, "country", "visitors", k)


def top_airlines(fact: DataFrame, airline_codes: DataFrame, k: int = 10) -> DataFrame:
    """(airline, visitors) by airline description; a code with two descriptions counts under each."""
    codes = dim_airlines(airline_codes).select(F.col("code").alias("_code"), F.col("description").alias("airline"))
    f = fact.select("airline").withColumnRenamed("airline", "_fact_airline")
    joined = f.join(codes, f["_fact_airline"] == codes["_code"])
    return top_k(joined, "airline", "visitors", k)


def top_entry_ports(fact: DataFrame, ports: DataFrame, k: int = 10) -> DataFrame:
    """(city, visitors) by port city; two codes with one city count together."""
    f = fact.select("PoE")
    joined = f.join(ports.select("code", "city"), f["PoE"] == F.col("code"))
    return top_k(joined, "city", "visitors", k)


def top_visa_posts(fact: DataFrame, visa_posts: DataFrame, k: int = 10) -> DataFrame:
    """(location, visitors) by the post that issued the visa."""
    f = fact.select("visa_issued_in")
    posts = visa_posts.select(F.col("code").alias("_code"), "location")
    joined = f.join(posts, f["visa_issued_in"] == posts["_code"])
    return top_k(joined, "location", "visitors", k)


def top_visited_states(fact: DataFrame, us_states: DataFrame, k: int = 10) -> DataFrame:
    """(state, visitors) by the destination state the travellers named."""
    f = fact.select("landing_state")
    states = dim_states(us_states).select(F.col("code").alias("_code"), "state")
    joined = f.join(states, f["landing_state"] == states["_code"])
    return top_k(joined, "state", "visitors", k)


def top_airport_states(airports_dim: DataFrame, us_states: DataFrame, k: int = 10) -> DataFrame:
    """(state, airports): states with the most international-list airports (IATA codes counted)."""
    a = airports_dim.select(F.col("state").alias("_state"), "iata_code")
    states = dim_states(us_states).select(F.col("code").alias("_code"), "state")
    joined = a.join(states, a["_state"] == states["_code"])
    return top_k(joined, "state", "airports", k, count_col="iata_code")


def city_temperature_trend(temperatures_dim: DataFrame, zip_codes: DataFrame, city: str) -> DataFrame:
    """(year, avg_temperature) for one city, only when the ZIP table lists the city.

    The ZIP table is a semi join, so repeated ZIP rows never weight the mean.
    """
    t = temperatures_dim.where(F.col("City") == city)
    listed = zip_codes.where(F.col("city") == city).select(F.col("city").alias("_city"))
    t = t.join(listed, t["City"] == listed["_city"], "left_semi")
    return (t.groupBy(F.year("dt").alias("year"))
             .agg(F.avg("AverageTemperature").alias("avg_temperature"))
             .orderBy("year"))


def state_name_lookup(arrivals: DataFrame, us_states: DataFrame, default: str = "Other") -> DataFrame:
    """(cicid, i94addr, state_name): destination code decoded, unknown codes to ``default``.

    The dictionary is cut to one name per code (the least), so every arrival
    keeps exactly one row.
    """
    names = code_list(us_states).groupBy(F.col("code").alias("_code")).agg(F.min("state").alias("_name"))
    a = arrivals.select("cicid", "i94addr")
    joined = a.join(names, a["i94addr"] == names["_code"], "left")
    return joined.select("cicid", "i94addr", F.coalesce("_name", F.lit(default)).alias("state_name"))


# Below this many characters, a score of 100 needs identical normalized text:
# round(200 * L / (la + lb)) >= 99.5 forces lb == la and L == la while la < 100.
EXACT_SHORTCUT_MAX_LENGTH = 99


def city_fuzzy_match(airports: DataFrame, zip_codes: DataFrame) -> DataFrame:
    """(city, state, match, score): each US airport town's most similar ZIP city in its state.

    Candidates are blocked by state: the distinct ZIP-table (city, state)
    list is bounded by geography (tens of thousands of places), so it is
    joined by Spark's size check as a broadcast and the towns are never
    shuffled for it.

    Towns whose normalized name (1 to 99 characters) equals a candidate's
    are settled by an equi-join on (state, normalized name): only identical
    normalized text can reach the top score of 100, so no other candidate
    needs scoring. For the remaining towns see ``_pairs_to_score``: each pair
    scored costs one 64-bit update per character, and the best pair per town is
    a ``min_by`` aggregate that combines within the task producing the pairs.
    """
    towns = (airports.where((F.col("iso_country") == "US") & F.col("municipality").isNotNull())
             .select(F.col("municipality").alias("city"), F.expr("substr(iso_region, 4)").alias("state"))
             .distinct()
             .withColumn("_na", normalize_for_match("city")))
    cands = (code_list(zip_codes).select(F.col("city").alias("match"), F.col("state_id").alias("_state")).distinct()
             .withColumn("_nb", normalize_for_match("match")))

    exact = (towns.where(F.length("_na").between(1, EXACT_SHORTCUT_MAX_LENGTH))
             .join(cands, (towns["state"] == cands["_state"]) & (towns["_na"] == cands["_nb"]))
             .groupBy("city", "state").agg(F.min("match").alias("match"))
             .select("city", "state", "match", F.lit(100).alias("score")))

    rest = towns.join(exact.select("city", "state"), ["city", "state"], "left_anti") \
                .select("city", "state", chars("_na").alias("_a"))
    cands = cands.where("match is not null").select("match", "_state", chars("_nb").alias("_b")) \
                 .withColumn("_masks", char_masks("_b"))
    scored = _pairs_to_score(rest, cands).withColumn("score", lcs_score("_a", "_b", "_masks"))
    best = scored.groupBy("city", "state").agg(
        F.min_by(F.struct("match", "score"), F.struct(-F.col("score"), F.col("match"))).alias("_best"))
    scored_best = rest.select("city", "state").join(best, ["city", "state"], "left").select(
        "city", "state", F.col("_best.match").alias("match"), F.col("_best.score").alias("score"))
    return exact.unionByName(scored_best)


def _pairs_to_score(towns: DataFrame, cands: DataFrame) -> DataFrame:
    """(city, state, _a, match, _b, _masks): the pairs among which every town's best match in its state is.

    An index of letter pairs counts what a town shares with each candidate,
    which bounds their score from above (``highest_score``). The candidate
    with the highest bound is scored first; another one is worth scoring only
    if its bound reaches that score. Candidates that share no letter pair are
    looked at only for towns whose first score they could reach.
    """
    index = cands.select("_state", "match", "_b", "_masks", F.explode(letter_pairs("_b")).alias("_pair"))
    asked = towns.select("city", "state", "_a", F.explode(letter_pairs("_a")).alias("_asked"))
    shared = (asked.join(index, (asked["state"] == index["_state"]) & (asked["_asked"] == index["_pair"]))
              .groupBy("city", "state", "match").agg(F.count(F.lit(1)).alias("_shared"), F.first("_a").alias("_a"),
                                                     F.first("_b").alias("_b"), F.first("_masks").alias("_masks"))
              .withColumn("_bound", highest_score("_shared", F.size("_a"), F.size("_b"))))
    first = (shared.groupBy("city", "state").agg(F.max_by(F.struct("_a", "_b", "_masks"), "_bound").alias("_first"))
             .select("city", "state", lcs_score("_first._a", "_first._b", "_first._masks").alias("_reached")))
    likely = shared.join(first, ["city", "state"]).where(F.col("_bound") >= F.col("_reached"))

    # With no pair shared, the bound is highest for the shortest candidate.
    reached = F.coalesce("_reached", F.lit(0))
    open_towns = towns.join(first, ["city", "state"], "left").where(
        F.ceil(F.lit(200.0) * (F.size("_a") + 2) / (3 * (F.size("_a") + 1))) >= reached)
    unlikely = open_towns.join(cands, (open_towns["state"] == cands["_state"]) & (
        highest_score(F.lit(0), F.size("_a"), F.size("_b")) >= reached))
    columns = ["city", "state", "_a", "match", "_b", "_masks"]
    return likely.select(*columns).union(unlikely.select(*columns))


def stay_length(fact: DataFrame) -> DataFrame:
    """(visit_purpose, arrival_mode, travellers, avg_days, min_days, max_days) of departed travellers."""
    departed = fact.where(F.col("DaysinUS").isNotNull())
    return departed.groupBy("visit_purpose", "arrival_mode").agg(
        F.count(F.lit(1)).alias("travellers"), F.avg("DaysinUS").alias("avg_days"),
        F.min("DaysinUS").alias("min_days"), F.max("DaysinUS").alias("max_days"))
