"""Reference SQL (DuckDB dialect) for the arrivals jobs.

Each constant is one statement over the input tables registered as views
under their own names (``arrivals``, ``label_book``, ``airports`` ...), and
returns what the job of the same name returns. Tests run both and compare.
"""

from starloom.functions.dates import SAS_MAX_DAYS, SAS_MIN_DAYS

# Leading or trailing white space, Unicode spaces included (RE2 syntax).
_STRIP = r"'^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$'"


def strip(expr: str) -> str:
    return f"regexp_replace({expr}, {_STRIP}, '', 'g')"


def int_text(expr: str, type_name: str = "INTEGER") -> str:
    return f"(CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS {type_name}) END)"


def number_text(expr: str) -> str:
    return (f"(CASE WHEN regexp_full_match({expr}, "
            f"'\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*') "
            f"THEN TRY_CAST({expr} AS DOUBLE) END)")


def _replace_all(expr: str, olds) -> str:
    for old in olds:
        expr = f"replace({expr}, '{old}', '')"
    return expr


_PORT_STATE = strip(_replace_all(
    f"regexp_replace({strip('state_raw')}, '\\(.*\\)$', '')", ["#ARPT", "#INTL"]))
_PORT_CITY = strip(_replace_all(strip("city_raw"), ["#ARPT", "-ARPT", "ARPT", "INTL"]))

BASE = f"""
WITH country_rows AS (
  SELECT {int_text('code_text')} AS code,
         CASE WHEN starts_with(label, 'MEXICO ') THEN 'MEXICO' ELSE label END AS country
  FROM (SELECT {strip('code')} AS code_text, {strip('label')} AS label FROM label_book WHERE section = 'i94cit')
  WHERE NOT (lower(label) LIKE '%invalid%' OR lower(label) LIKE '%no country%' OR lower(label) LIKE '%collapsed%')
),
dim_countries AS (
  SELECT code, min(country) AS country FROM country_rows WHERE code IS NOT NULL GROUP BY code
),
port_split AS (
  SELECT code, citystate,
         CASE WHEN strpos(citystate, ',') > 0 THEN regexp_extract(citystate, '(?s)^(.*),', 1) END AS city_raw,
         CASE WHEN strpos(citystate, ',') > 0 THEN regexp_extract(citystate, '(?s),([^,]*)$', 1) END AS state_raw
  FROM (SELECT {strip('code')} AS code, {strip('label')} AS citystate FROM label_book WHERE section = 'i94port')
),
dim_ports AS (
  SELECT code, citystate, city, state FROM (
    SELECT code, citystate, {_PORT_CITY} AS city,
           replace(replace({_PORT_STATE}, 'WASHINGTON', 'WA'), 'MX', 'MEXICO') AS state
    FROM port_split)
  WHERE city IS NOT NULL
    AND NOT (lower(city) LIKE '%collapsed%' OR lower(city) LIKE '%no port%' OR lower(city) LIKE '%unknown%'
             OR lower(city) LIKE '%identifi%')
    AND length(state) = 2
),
dim_airports AS (
  SELECT a.*,
         {number_text("CASE WHEN strpos(coordinates, ', ') > 0 THEN substr(coordinates, 1, strpos(coordinates, ', ') - 1) ELSE coordinates END")}
           AS longitude,
         {number_text("CASE WHEN strpos(coordinates, ', ') > 0 THEN substr(coordinates, strpos(coordinates, ', ') + 2) END")}
           AS latitude,
         substr(iso_region, 4) AS state,
         'CI' AS facilities
  FROM airports a
  WHERE iso_country = 'US' AND type IN ('small_airport', 'medium_airport', 'large_airport')
    AND NOT contains(name, 'uplicate')
    AND EXISTS (SELECT 1 FROM intl_airports i WHERE i.iata = a.iata_code)
),
valid_ports AS (
  SELECT code FROM dim_ports WHERE state IN (SELECT state FROM dim_airports)
),
arrivals_valid AS (
  SELECT a.* FROM arrivals a
  WHERE matflag IS NOT NULL AND gender IS NOT NULL AND i94mode IN (1, 2, 3)
    AND EXISTS (SELECT 1 FROM visa_types v WHERE {strip('v.visatype')} = {strip('a.visatype')})
    AND EXISTS (SELECT 1 FROM country_rows c WHERE c.code = a.i94cit)
    AND EXISTS (SELECT 1 FROM country_rows c WHERE c.code = a.i94res)
    AND EXISTS (SELECT 1 FROM valid_ports p WHERE p.code = a.i94port)
),
fact_dated AS (
  SELECT *,
    CASE WHEN arrdate IS NOT NULL AND arrdate <> 0 AND arrdate BETWEEN {SAS_MIN_DAYS} AND {SAS_MAX_DAYS}
         THEN DATE '1960-01-01' + CAST(trunc(arrdate) AS INTEGER) END AS arrival_dt,
    CASE WHEN depdate IS NOT NULL AND depdate <> 0 AND depdate BETWEEN {SAS_MIN_DAYS} AND {SAS_MAX_DAYS}
         THEN DATE '1960-01-01' + CAST(trunc(depdate) AS INTEGER) END AS departure_dt
  FROM arrivals_valid WHERE i94visa IN (1, 2, 3) AND i94mode IN (1, 2, 3, 9)
),
fact_arrivals AS (
  SELECT
    TRY_CAST(trunc(coalesce(i94cit, 0)) AS INTEGER) AS CoC,
    TRY_CAST(trunc(coalesce(i94res, 0)) AS INTEGER) AS CoR,
    i94port AS PoE,
    i94addr AS landing_state,
    TRY_CAST(trunc(coalesce(i94bir, 0)) AS INTEGER) AS age,
    visapost AS visa_issued_in,
    occup,
    TRY_CAST(trunc(coalesce(biryear, 0)) AS INTEGER) AS biryear,
    CASE WHEN gender = 'X' THEN 'O' ELSE gender END AS gender,
    airline,
    TRY_CAST(trunc(coalesce(admnum, 0)) AS BIGINT) AS admnum,
    fltno,
    visatype,
    CASE i94mode WHEN 1 THEN 'Air' WHEN 2 THEN 'Sea' WHEN 3 THEN 'Land' WHEN 9 THEN 'Not reported' END
      AS arrival_mode,
    CASE i94visa WHEN 1 THEN 'Business' WHEN 2 THEN 'Pleasure' WHEN 3 THEN 'Student' END AS visit_purpose,
    arrival_dt,
    departure_dt,
    CAST(departure_dt - arrival_dt AS INTEGER) AS DaysinUS,
    CASE WHEN regexp_full_match(dtadfile, '[0-9]{{8}}') THEN CAST(try_strptime(dtadfile, '%Y%m%d') AS DATE) END
      AS added_to_i94,
    CASE WHEN regexp_full_match(dtaddto, '[0-9]{{8}}') THEN CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) END
      AS allowed_until,
    CASE WHEN departure_dt IS NULL THEN 'entry' ELSE 'exit' END AS entry_exit
  FROM fact_dated
),
dim_temperatures AS (
  SELECT CAST(try_strptime(dt, '%Y-%m-%d') AS DATE) AS dt, AverageTemperature, AverageTemperatureUncertainty,
         City, Country, Latitude, Longitude
  FROM (
    SELECT *, row_number() OVER (PARTITION BY dt, City, Country ORDER BY line_no) AS rn
    FROM (SELECT * REPLACE (round_even(AverageTemperature * 1000, 0) / 1000 AS AverageTemperature)
          FROM city_temperatures
          WHERE Country = 'United States' AND AverageTemperature IS NOT NULL))
  WHERE rn = 1
)
"""

DIM_COUNTRIES = BASE + "SELECT code, country FROM dim_countries"
DIM_PORTS = BASE + "SELECT code, citystate, city, state FROM dim_ports"
DIM_AIRPORTS = BASE + "SELECT * FROM dim_airports"
DIM_TEMPERATURES = BASE + "SELECT * FROM dim_temperatures"
DIM_VISA_TYPES = f"SELECT DISTINCT {strip('visatype')} AS visatype, {strip('description')} AS description FROM visa_types"
DIM_STATES = "SELECT code, state, status, _c3 AS Unnamed_3 FROM us_states"
DIM_AIRLINES = "SELECT code, description FROM airline_codes"
DIM_VISA_POSTS = "SELECT location, code FROM visa_posts"
LABEL_BOOK_DICTIONARY = "SELECT code, label FROM label_book WHERE section = 'i94addr'"
ARRIVALS_VALID = BASE + "SELECT * FROM arrivals_valid"
FACT_ARRIVALS = BASE + "SELECT * FROM fact_arrivals"
ARRIVALS_MONTHLY_APPEND = FACT_ARRIVALS
ARRIVALS_WAREHOUSE_LOAD = FACT_ARRIVALS

ARRIVALS_RULE_DROPS = BASE + f"""
, flags AS (
  SELECT matflag IS NULL AS matflag_null,
         gender IS NULL AS gender_null,
         NOT EXISTS (SELECT 1 FROM visa_types v WHERE {strip('v.visatype')} = {strip('a.visatype')}) AS visatype_unknown,
         NOT coalesce(i94mode IN (1, 2, 3), false) AS mode_invalid,
         NOT EXISTS (SELECT 1 FROM country_rows c WHERE c.code = a.i94cit)
           OR NOT EXISTS (SELECT 1 FROM country_rows c WHERE c.code = a.i94res) AS country_invalid,
         NOT EXISTS (SELECT 1 FROM dim_ports p WHERE p.code = a.i94port) AS port_invalid,
         EXISTS (SELECT 1 FROM dim_ports p WHERE p.code = a.i94port)
           AND NOT EXISTS (SELECT 1 FROM valid_ports p WHERE p.code = a.i94port) AS port_state_without_airport
  FROM arrivals a
)
SELECT * FROM (
  SELECT 'matflag_null' AS rule, count(*) FILTER (WHERE matflag_null) AS failing FROM flags
  UNION ALL SELECT 'gender_null', count(*) FILTER (WHERE gender_null) FROM flags
  UNION ALL SELECT 'visatype_unknown', count(*) FILTER (WHERE visatype_unknown) FROM flags
  UNION ALL SELECT 'mode_invalid', count(*) FILTER (WHERE mode_invalid) FROM flags
  UNION ALL SELECT 'country_invalid', count(*) FILTER (WHERE country_invalid) FROM flags
  UNION ALL SELECT 'port_invalid', count(*) FILTER (WHERE port_invalid) FROM flags
  UNION ALL SELECT 'port_state_without_airport', count(*) FILTER (WHERE port_state_without_airport) FROM flags
  UNION ALL SELECT 'passed_all', count(*) FILTER (WHERE NOT (matflag_null OR gender_null OR visatype_unknown
      OR mode_invalid OR country_invalid OR port_invalid OR port_state_without_airport)) FROM flags
)
"""

ORPHAN_FACT_CODES = BASE + """
SELECT i94port AS port, count(*) AS rows FROM arrivals a
WHERE i94port IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_ports p WHERE p.code = a.i94port)
GROUP BY i94port
"""


def _top(label: str, count_name: str, source: str) -> str:
    return (BASE + f"SELECT {label}, count(*) AS {count_name} FROM {source} GROUP BY {label} "
            f"ORDER BY {count_name} DESC, {label} ASC LIMIT 10")


TOP_STUDENT_COUNTRIES = _top("country", "visitors", "fact_arrivals f JOIN dim_countries c ON f.CoC = c.code "
                                                    "WHERE f.visatype IN ('F1', 'F2', 'F3')")
TOP_TOURIST_COUNTRIES = _top("country", "visitors", "fact_arrivals f JOIN dim_countries c ON f.CoC = c.code "
                                                    "WHERE f.visatype IN ('B1', 'B2')")
TOP_AIRLINES = BASE + """
SELECT description AS airline, count(*) AS visitors
FROM fact_arrivals f JOIN airline_codes c ON f.airline = c.code
GROUP BY description ORDER BY visitors DESC, airline ASC LIMIT 10
"""
TOP_ENTRY_PORTS = _top("city", "visitors", "fact_arrivals f JOIN dim_ports p ON f.PoE = p.code")
TOP_VISA_POSTS = _top("location", "visitors", "fact_arrivals f JOIN visa_posts p ON f.visa_issued_in = p.code")
TOP_VISITED_STATES = _top("state", "visitors", "fact_arrivals f JOIN us_states s ON f.landing_state = s.code")
TOP_AIRPORT_STATES = BASE + """
SELECT s.state AS state, count(a.iata_code) AS airports
FROM dim_airports a JOIN us_states s ON a.state = s.code
GROUP BY s.state ORDER BY airports DESC, state ASC LIMIT 10
"""

CITY_TEMPERATURE_TREND = BASE + """
, chosen AS (
  SELECT City FROM city_temperatures WHERE Country = 'United States' ORDER BY line_no LIMIT 1
)
SELECT CAST(year(dt) AS INTEGER) AS year, avg(AverageTemperature) AS avg_temperature
FROM dim_temperatures t
WHERE t.City = (SELECT City FROM chosen) AND EXISTS (SELECT 1 FROM zip_codes z WHERE z.city = t.City)
GROUP BY 1 ORDER BY 1
"""

STATE_NAME_LOOKUP = """
SELECT a.cicid, a.i94addr, coalesce(s.state_name, 'Other') AS state_name
FROM arrivals a
LEFT JOIN (SELECT code, min(state) AS state_name FROM us_states GROUP BY code) s ON a.i94addr = s.code
"""

_WAREHOUSE_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {source}) AS row_count"
    for name, source in [
        ("fact_arrivals", "fact_arrivals"), ("dim_visa_types", f"(SELECT DISTINCT {strip('visatype')}, "
                                                               f"{strip('description')} FROM visa_types)"),
        ("dim_airports", "dim_airports"), ("dim_ports", "dim_ports"), ("dim_zip_codes", "zip_codes"),
        ("dim_temperatures", "dim_temperatures"), ("dim_airlines", "airline_codes"), ("dim_states", "us_states"),
        ("dim_visa_posts", "visa_posts"), ("dim_countries", "dim_countries")])
TABLES_LOADED_CHECK = BASE + f"SELECT table_name, row_count, row_count > 0 AS passed FROM ({_WAREHOUSE_COUNTS})"

ARRIVALS_STAY_LENGTH = BASE + """
SELECT visit_purpose, arrival_mode, count(*) AS travellers, avg(DaysinUS) AS avg_days, min(DaysinUS) AS min_days,
       max(DaysinUS) AS max_days
FROM fact_arrivals WHERE DaysinUS IS NOT NULL GROUP BY visit_purpose, arrival_mode
"""

ARRIVALS_WEEKLY_REPORT = BASE + """
, labels AS (
  SELECT DISTINCT 'country' AS report, CAST(code AS VARCHAR) AS code, country AS label FROM dim_countries
  UNION SELECT 'airline', code, description FROM airline_codes
  UNION SELECT 'port', code, city FROM dim_ports
  UNION SELECT 'visa_post', code, location FROM visa_posts
  UNION SELECT 'state', code, state FROM us_states
),
dated AS (SELECT *, CAST(date_trunc('week', arrival_dt) AS DATE) AS week_start FROM fact_arrivals WHERE arrival_dt IS NOT NULL),
coded AS (
  SELECT 'country' AS report, CAST(CoC AS VARCHAR) AS code, week_start FROM dated
  UNION ALL SELECT 'airline', airline, week_start FROM dated
  UNION ALL SELECT 'port', PoE, week_start FROM dated
  UNION ALL SELECT 'visa_post', visa_issued_in, week_start FROM dated
  UNION ALL SELECT 'state', landing_state, week_start FROM dated
),
counted AS (SELECT report, label, week_start, count(*) AS visitors FROM coded JOIN labels USING (report, code) GROUP BY ALL),
weeks AS (SELECT unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE AS week_start FROM dated),
filled AS (
  SELECT report, label, w.week_start, coalesce(visitors, 0) AS visitors
  FROM (SELECT DISTINCT report, label FROM counted) CROSS JOIN weeks w LEFT JOIN counted USING (report, label, week_start)
)
SELECT report, label, week_start, visitors,
       visitors - lag(visitors) OVER (PARTITION BY report, label ORDER BY week_start) AS change
FROM filled
"""
