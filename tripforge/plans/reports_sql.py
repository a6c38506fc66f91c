"""Reference SQL (DuckDB dialect) stating what the report jobs return.

Each constant is a complete query over the input tables, registered as views
under their table names. The typed-trips prelude restates the typing rules
in SQL, so every trip report can be checked against an independent
formulation. Tests run these in DuckDB and compare with the Spark jobs.
"""

from __future__ import annotations

# Typing rules: trimmed decimal text truncated to 32-bit ids, duration as
# double, day-first times with optional seconds, empty cells as NULL.
TYPED_TRIPS = r"""
WITH raw AS (
  SELECT
    regexp_replace(NULLIF(rental_id, ''), '^\s+|\s+$', '', 'g') AS rid,
    regexp_replace(NULLIF(duration, ''), '^\s+|\s+$', '', 'g') AS dur,
    regexp_replace(NULLIF(bike_id, ''), '^\s+|\s+$', '', 'g') AS bid,
    regexp_replace(NULLIF(end_date, ''), '^\s+|\s+$', '', 'g') AS edt,
    regexp_replace(NULLIF(endstation_id, ''), '^\s+|\s+$', '', 'g') AS esid,
    NULLIF(endstation_name, '') AS esname,
    regexp_replace(NULLIF(start_date, ''), '^\s+|\s+$', '', 'g') AS sdt,
    regexp_replace(NULLIF(startstation_id, ''), '^\s+|\s+$', '', 'g') AS ssid,
    NULLIF(startstation_name, '') AS ssname,
    endstation_name AS raw_end_name,
    startstation_name AS raw_start_name,
    end_date AS end_text,
    start_date AS start_text,
    extract_key
  FROM trip_lines
),
trips AS (
  SELECT
    CASE WHEN regexp_full_match(rid, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trunc(TRY_CAST(rid AS DOUBLE)) AS INTEGER) END AS rental_id,
    CASE WHEN regexp_full_match(dur, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         AND isfinite(TRY_CAST(dur AS DOUBLE)) THEN TRY_CAST(dur AS DOUBLE) END AS duration,
    CASE WHEN regexp_full_match(bid, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trunc(TRY_CAST(bid AS DOUBLE)) AS INTEGER) END AS bike_id,
    CASE WHEN regexp_full_match(edt, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?')
         THEN COALESCE(try_strptime(edt, '%d/%m/%Y %H:%M'), try_strptime(edt, '%d/%m/%Y %H:%M:%S')) END AS end_date,
    CASE WHEN regexp_full_match(esid, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trunc(TRY_CAST(esid AS DOUBLE)) AS INTEGER) END AS endstation_id,
    esname AS endstation_name,
    CASE WHEN regexp_full_match(sdt, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?')
         THEN COALESCE(try_strptime(sdt, '%d/%m/%Y %H:%M'), try_strptime(sdt, '%d/%m/%Y %H:%M:%S')) END AS start_date,
    CASE WHEN regexp_full_match(ssid, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trunc(TRY_CAST(ssid AS DOUBLE)) AS INTEGER) END AS startstation_id,
    ssname AS startstation_name,
    raw_end_name,
    raw_start_name,
    end_text,
    start_text,
    extract_key
  FROM raw
)
"""

TRIP_COLUMNS = (
    "rental_id, duration, bike_id, end_date, endstation_id, endstation_name, "
    "start_date, startstation_id, startstation_name"
)

TYPED_TRIPS_SQL = TYPED_TRIPS + f"SELECT {TRIP_COLUMNS} FROM trips"

FILTER_YEAR_SQL = TYPED_TRIPS + f"""
SELECT {TRIP_COLUMNS} FROM trips
WHERE end_date >= TIMESTAMP '2015-01-01 00:00:00' AND end_date < TIMESTAMP '2016-01-01 00:00:00'
"""

FILTER_DATE_RANGE_SQL = TYPED_TRIPS + f"""
SELECT {TRIP_COLUMNS} FROM trips
WHERE start_date >= TIMESTAMP '2016-01-01 00:00:00' AND start_date < TIMESTAMP '2021-01-01 00:00:00'
"""

FILTER_STATION_SQL = TYPED_TRIPS + f"""
SELECT {TRIP_COLUMNS} FROM trips
WHERE startstation_name IN ('Meridian Terminus, Central Quarter', 'Zoë Square, Eastbury')
"""

TABLE_SHAPE_SQL = TYPED_TRIPS + "SELECT count(*) AS rows, 9 AS columns FROM trips"

EXTRACT_DATE_PART_SQL = TYPED_TRIPS + "SELECT end_date, CAST(year(end_date) AS INTEGER) AS end_year FROM trips"

SQL_VIEW_SQL = TYPED_TRIPS + """
SELECT startstation_id AS station_id, count(*) AS trips FROM trips GROUP BY startstation_id
"""

DATE_BUCKET_USAGE_SQL = TYPED_TRIPS + """
SELECT date_trunc('week', start_date)::TIMESTAMP AS bucket, count(*) AS trips, sum(duration) AS total_duration
FROM trips WHERE start_date IS NOT NULL GROUP BY 1
"""

USAGE_DASHBOARD_SQL = TYPED_TRIPS + """
SELECT date_trunc('month', start_date)::TIMESTAMP AS bucket, count(*) AS trips, sum(duration) AS total_duration
FROM trips
WHERE start_date >= TIMESTAMP '2016-01-01 00:00:00' AND start_date < TIMESTAMP '2021-01-01 00:00:00'
  AND startstation_name IN ('Meridian Terminus, Central Quarter')
GROUP BY 1
"""

USAGE_BY_START_STATION_SQL = TYPED_TRIPS + """
SELECT startstation_id AS station_id, count(*) AS trips, sum(duration) AS total_duration,
       avg(duration) AS mean_duration, count(DISTINCT bike_id) AS bikes
FROM trips WHERE startstation_id IS NOT NULL GROUP BY 1
"""

TOP_START_STATIONS_SQL = TYPED_TRIPS + """
SELECT CAST(row_number() OVER (ORDER BY trips DESC, station_id) AS INTEGER) AS rank, station_id, trips
FROM (SELECT startstation_id AS station_id, count(*) AS trips FROM trips
      WHERE startstation_id IS NOT NULL GROUP BY 1)
ORDER BY trips DESC, station_id LIMIT 10
"""

STATION_PAIR_FLOWS_SQL = TYPED_TRIPS + """
SELECT startstation_id AS start_id, endstation_id AS end_id, count(*) AS trips, sum(duration) AS total_duration
FROM trips WHERE startstation_id IS NOT NULL AND endstation_id IS NOT NULL GROUP BY 1, 2
"""

STATION_DAILY_NET_FLOW_SQL = TYPED_TRIPS + """
, moves AS (
  SELECT startstation_id AS station_id, CAST(start_date AS DATE) AS day, 1 AS dep, 0 AS arr FROM trips
  WHERE startstation_id IS NOT NULL AND start_date IS NOT NULL
  UNION ALL
  SELECT endstation_id, CAST(end_date AS DATE), 0, 1 FROM trips
  WHERE endstation_id IS NOT NULL AND end_date IS NOT NULL
)
SELECT station_id, day, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
       CAST(sum(arr) - sum(dep) AS BIGINT) AS net
FROM moves GROUP BY 1, 2
"""

USAGE_BY_HOUR_OF_DAY_SQL = TYPED_TRIPS + """
SELECT CAST(hour(start_date) AS INTEGER) AS hour, count(*) AS trips, avg(duration) AS mean_duration
FROM trips WHERE start_date IS NOT NULL GROUP BY 1
"""

USAGE_BY_WEEKDAY_SQL = TYPED_TRIPS + """
SELECT CAST(isodow(start_date) AS INTEGER) AS weekday, count(*) AS trips, sum(duration) AS total_duration
FROM trips WHERE start_date IS NOT NULL GROUP BY 1
"""

ROUND_TRIP_SHARE_SQL = TYPED_TRIPS + """
SELECT CAST(date_trunc('month', start_date) AS DATE) AS month, count(*) AS trips,
       count(*) FILTER (WHERE startstation_id = endstation_id) AS round_trips,
       (count(*) FILTER (WHERE startstation_id = endstation_id)) / count(*) AS share
FROM trips WHERE start_date IS NOT NULL GROUP BY 1
"""

YEARLY_TRIP_TOTALS_SQL = TYPED_TRIPS + """
, yearly AS (
  SELECT CAST(year(start_date) AS INTEGER) AS year, count(*) AS trips, sum(duration) AS total_duration
  FROM trips WHERE start_date IS NOT NULL GROUP BY 1
)
SELECT y.year, y.trips, y.total_duration, y.trips - p.trips AS change
FROM yearly y LEFT JOIN yearly p ON p.year = y.year - 1
"""

ROLLING_7DAY_USAGE_SQL = TYPED_TRIPS + """
, daily AS (
  SELECT CAST(start_date AS DATE) AS day, count(*) AS trips FROM trips
  WHERE start_date IS NOT NULL GROUP BY 1
)
SELECT d.day, d.trips, (SELECT sum(e.trips) FROM daily e WHERE e.day BETWEEN d.day - 6 AND d.day)::BIGINT AS trips_7d
FROM daily d
"""

STATION_HOURLY_IMBALANCE_SQL = TYPED_TRIPS + """
, moves AS (
  SELECT startstation_id AS station_id, CAST(hour(start_date) AS INTEGER) AS hour, 1 AS dep, 0 AS arr FROM trips
  WHERE startstation_id IS NOT NULL AND start_date IS NOT NULL
  UNION ALL
  SELECT endstation_id, CAST(hour(end_date) AS INTEGER), 0, 1 FROM trips
  WHERE endstation_id IS NOT NULL AND end_date IS NOT NULL
)
SELECT station_id, hour, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
       CAST(sum(arr) - sum(dep) AS BIGINT) AS net
FROM moves GROUP BY 1, 2
"""

COMMUTE_PEAK_SHARE_SQL = TYPED_TRIPS + """
SELECT CAST(date_trunc('month', start_date) AS DATE) AS month, count(*) AS trips,
       count(*) FILTER (WHERE isodow(start_date) <= 5 AND hour(start_date) IN (7, 8, 9, 16, 17, 18)) AS peak_trips,
       (count(*) FILTER (WHERE isodow(start_date) <= 5 AND hour(start_date) IN (7, 8, 9, 16, 17, 18))) / count(*)
         AS share
FROM trips WHERE start_date IS NOT NULL GROUP BY 1
"""

BUSIEST_HOUR_PER_STATION_SQL = TYPED_TRIPS + """
, per_hour AS (
  SELECT startstation_id AS station_id, CAST(hour(start_date) AS INTEGER) AS hour, count(*) AS trips
  FROM trips WHERE startstation_id IS NOT NULL AND start_date IS NOT NULL GROUP BY 1, 2
)
SELECT station_id, hour, trips FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY trips DESC, hour) AS rn FROM per_hour
) WHERE rn = 1
"""

DASHBOARD_STATION_PICKLIST_SQL = TYPED_TRIPS + """
SELECT startstation_name AS name, count(*) AS trips FROM trips
WHERE startstation_name IS NOT NULL GROUP BY 1
"""

BIKE_USAGE_SUMMARY_SQL = TYPED_TRIPS + """
SELECT bike_id, count(*) AS trips, sum(duration) AS total_duration, min(start_date) AS first_hire,
       max(start_date) AS last_hire, count(DISTINCT startstation_id) AS stations
FROM trips WHERE bike_id IS NOT NULL GROUP BY 1
"""

MONTHLY_ACTIVE_BIKES_SQL = TYPED_TRIPS + """
SELECT CAST(date_trunc('month', start_date) AS DATE) AS month, count(DISTINCT bike_id) AS bikes
FROM trips WHERE start_date IS NOT NULL AND bike_id IS NOT NULL GROUP BY 1
"""

STATION_NAME_HISTORY_SQL = TYPED_TRIPS + """
, sightings AS (
  SELECT startstation_id AS station_id, startstation_name AS name, start_date AS seen FROM trips
  UNION ALL
  SELECT endstation_id, endstation_name, end_date FROM trips
)
SELECT station_id, name, min(seen) AS first_seen, max(seen) AS last_seen, count(*) AS sightings
FROM sightings WHERE station_id IS NOT NULL AND name IS NOT NULL GROUP BY 1, 2
"""

TRIP_ANOMALIES_SQL = TYPED_TRIPS + """
SELECT 'missing_end' AS anomaly, count(*) FILTER (WHERE end_date IS NULL) AS trips FROM trips
UNION ALL SELECT 'end_before_start', count(*) FILTER (WHERE end_date < start_date) FROM trips
UNION ALL SELECT 'non_positive_duration', count(*) FILTER (WHERE duration <= 0) FROM trips
UNION ALL SELECT 'over_24h', count(*) FILTER (WHERE duration > 86400) FROM trips
"""

EXTRACT_WEEK_COVERAGE_SQL = TYPED_TRIPS + """
SELECT extract_key, count(*) AS lines, min(start_date) AS first_start, max(start_date) AS last_start,
       count(*) FILTER (WHERE start_date IS NULL) AS null_start
FROM trips GROUP BY 1
"""

DURATION_CONSISTENCY_CHECK_SQL = TYPED_TRIPS + """
SELECT extract_key,
  count(*) FILTER (WHERE duration IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL) AS checked,
  count(*) FILTER (WHERE duration IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL
                   AND abs(duration - date_diff('second', start_date, end_date)) >= 60) AS inconsistent
FROM trips GROUP BY 1
"""

RENTAL_ID_DUPLICATES_SQL = TYPED_TRIPS + f"""
SELECT rental_id, count(*) AS occurrences,
       count(DISTINCT ({TRIP_COLUMNS})) AS distinct_rows,
       count(DISTINCT extract_key) AS extracts
FROM trips WHERE rental_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""

# Manifest reports over `source_objects` (and friends).

FILTER_SUFFIX_SQL = r"""
SELECT key, size, modified FROM source_objects
WHERE regexp_extract(regexp_extract(key, '[^/]*$'), '^.+(\.[^.]*)$', 1) IN ('.csv', '.xlsx')
"""

NORMALIZE_NAME_SQL = """
SELECT key, replace(replace(key, 'usage-stats/', ''), ' ', '') AS name FROM source_objects
"""

PATH_PARTS_SQL = r"""
SELECT key, regexp_extract(key, '[^/]*$') AS base_name,
       regexp_extract(regexp_extract(key, '[^/]*$'), '^.+(\.[^.]*)$', 1) AS suffix
FROM source_objects
"""

FILTER_NONEMPTY_SQL = """
SELECT key, name FROM (
  SELECT key, replace(replace(key, 'usage-stats/', ''), ' ', '') AS name FROM source_objects
) WHERE length(name) > 0
"""

BUILD_URL_SQL = """
SELECT key, 'https://downloads.example.org/usage-stats/' || name AS url FROM (
  SELECT key, replace(replace(key, 'usage-stats/', ''), ' ', '') AS name FROM source_objects
) WHERE length(name) > 0
"""

_SELECTED = """
WITH named AS (
  SELECT key, replace(replace(key, 'usage-stats/', ''), ' ', '') AS name FROM source_objects
), numbered AS (
  SELECT key, name, TRY_CAST(NULLIF(regexp_extract(name, '^([1-9][0-9]*)JourneyDataExtract', 1), '') AS INTEGER) AS seq
  FROM named WHERE length(name) > 0
), selected AS (
  SELECT key, name, seq FROM numbered WHERE seq BETWEEN 14 AND 352 AND suffix(name, '.csv')
)
"""

FILTER_SEQUENCE_RANGE_SQL = _SELECTED + "SELECT key, name, seq FROM selected"

FIRST_N_FILES_SQL = _SELECTED + "SELECT name FROM selected ORDER BY name LIMIT 8"

SEQUENCE_COMPLETENESS_SQL = _SELECTED + """
SELECT CAST(r.seq AS INTEGER) AS seq, count(s.key) AS files
FROM range(14, 353) r(seq) LEFT JOIN selected s ON s.seq = r.seq
GROUP BY 1 HAVING count(s.key) <> 1
"""

SYNC_PLAN_SQL = """
SELECT s.key,
       CASE WHEN d.key IS NULL THEN 'missing'
            WHEN s.size IS DISTINCT FROM d.size THEN 'size differs'
            ELSE 'source newer' END AS reason
FROM source_objects s LEFT JOIN landed_objects d ON d.key = s.key
WHERE s.key LIKE '%.csv'
  AND (d.key IS NULL OR s.size IS DISTINCT FROM d.size OR s.modified > d.modified)
"""

SUBSTITUTE_FILE_SQL = """
SELECT s.key, COALESCE(r.replacement_path, s.key) AS source_path,
       COALESCE(r.replacement_key, s.key) AS target_key, r.key IS NOT NULL AS replaced
FROM source_objects s LEFT JOIN file_replacements r ON r.key = s.key
"""

LISTING_PARSE_SQL = r"""
SELECT regexp_extract(line, '^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}) +([0-9]+) (.+)$', 3) AS key,
       TRY_CAST(regexp_extract(line, '^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}) +([0-9]+) (.+)$', 2) AS BIGINT) AS size,
       try_strptime(regexp_extract(line, '^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}) +([0-9]+) (.+)$', 1), '%Y-%m-%d %H:%M:%S') AS modified
FROM listing_lines
WHERE regexp_full_match(line, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} +[0-9]+ .+')
"""

LISTING_SNAPSHOT_DIFF_SQL = r"""
WITH saved AS (
  SELECT regexp_extract(line, '^[0-9-]{10} [0-9:]{8} +[0-9]+ (.+)$', 1) AS name,
         max(TRY_CAST(regexp_extract(line, '^[0-9-]{10} [0-9:]{8} +([0-9]+) ', 1) AS BIGINT)) AS saved_size
  FROM listing_lines
  WHERE regexp_full_match(line, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} +[0-9]+ .+')
  GROUP BY 1
), cur AS (
  SELECT substr(key, 13) AS name, max(size) AS current_size FROM source_objects
  WHERE starts_with(key, 'usage-stats/') AND length(key) > 12 AND strpos(substr(key, 13), '/') = 0
  GROUP BY 1
)
SELECT COALESCE(s.name, c.name) AS name,
       CASE WHEN s.name IS NULL THEN 'added' WHEN c.name IS NULL THEN 'removed' ELSE 'resized' END AS change,
       s.saved_size, c.current_size
FROM saved s FULL OUTER JOIN cur c ON c.name = s.name
WHERE s.name IS NULL OR c.name IS NULL OR s.saved_size IS DISTINCT FROM c.current_size
"""

# Line-level checks over raw text: a value is bad when it is not blank but
# does not type. Built from one expression per kind of field.
_NUMBER_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_DATE_RE = r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?"


def _trimmed(col: str) -> str:
    return rf"regexp_replace({col}, '^\s+|\s+$', '', 'g')"


def _blank(col: str) -> str:
    return rf"({col} IS NULL OR regexp_full_match({col}, '\s*'))"


def _bad_id(col: str) -> str:
    t = _trimmed(col)
    typed = f"CASE WHEN regexp_full_match({t}, '{_NUMBER_RE}') THEN TRY_CAST(trunc(TRY_CAST({t} AS DOUBLE)) AS INTEGER) END"
    return f"(NOT {_blank(col)} AND ({typed}) IS NULL)"


def _bad_duration(col: str) -> str:
    t = _trimmed(col)
    typed = f"CASE WHEN regexp_full_match({t}, '{_NUMBER_RE}') AND isfinite(TRY_CAST({t} AS DOUBLE)) THEN 1 END"
    return f"(NOT {_blank(col)} AND ({typed}) IS NULL)"


def _bad_date(col: str) -> str:
    t = _trimmed(col)
    typed = (
        f"CASE WHEN regexp_full_match({t}, '{_DATE_RE}') THEN "
        f"COALESCE(try_strptime({t}, '%d/%m/%Y %H:%M'), try_strptime({t}, '%d/%m/%Y %H:%M:%S')) END"
    )
    return f"(NOT {_blank(col)} AND ({typed}) IS NULL)"


_ID_FIELDS = ("rental_id", "bike_id", "endstation_id", "startstation_id")
_RAW_FIELDS = (
    "rental_id, duration, bike_id, end_date, endstation_id, endstation_name, "
    "start_date, startstation_id, startstation_name"
)

EXTRACT_QUALITY_REPORT_SQL = f"""
SELECT extract_key,
  count(*) AS lines,
  CAST(sum({" + ".join(f"CAST({_bad_id(c)} AS INTEGER)" for c in _ID_FIELDS)}) AS BIGINT) AS bad_ids,
  count(*) FILTER (WHERE {_bad_duration("duration")}) AS bad_duration,
  CAST(sum(CAST({_bad_date("end_date")} AS INTEGER) + CAST({_bad_date("start_date")} AS INTEGER)) AS BIGINT)
    AS bad_dates,
  count(*) FILTER (WHERE {_blank("end_date")}) AS blank_end,
  count(*) - count(DISTINCT ({_RAW_FIELDS})) AS repeated_lines
FROM trip_lines GROUP BY extract_key
"""

# Header names of the raw fields, in header order, as quarantine reasons.
_REASONS = (
    ("rental_id", "Rental Id", _bad_id),
    ("duration", "Duration", _bad_duration),
    ("bike_id", "Bike Id", _bad_id),
    ("end_date", "End Date", _bad_date),
    ("endstation_id", "EndStation Id", _bad_id),
    ("start_date", "Start Date", _bad_date),
    ("startstation_id", "StartStation Id", _bad_id),
)

QUARANTINE_BAD_LINES_SQL = f"""
SELECT * FROM (
  SELECT {_RAW_FIELDS}, extract_key,
    CASE {" ".join(f"WHEN {check(col)} THEN '{name}'" for col, name, check in _REASONS)} END AS reason
  FROM trip_lines
) WHERE reason IS NOT NULL
"""

CAST_COLUMNS_SQL = TYPED_TRIPS + """
SELECT rental_id, duration, bike_id, end_text AS end_date, endstation_id, raw_end_name AS endstation_name,
       start_text AS start_date, startstation_id, raw_start_name AS startstation_name
FROM trips
"""

PARSE_TIMESTAMP_MULTI_SQL = TYPED_TRIPS + """
SELECT start_text AS start_date, start_date AS start_parsed, end_text AS end_date, end_date AS end_parsed FROM trips
"""

PARSE_TIMESTAMP_FIXED_SQL = r"""
SELECT start_date,
       CASE WHEN regexp_full_match(start_date, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}')
            THEN try_strptime(start_date, '%d/%m/%Y %H:%M') END AS start_parsed
FROM trip_lines
"""

PREVIEW_ROWS_SQL = TYPED_TRIPS + f"""
SELECT {TRIP_COLUMNS} FROM trips
ORDER BY rental_id NULLS LAST, duration NULLS LAST, bike_id NULLS LAST, end_date NULLS LAST,
         endstation_id NULLS LAST, endstation_name NULLS LAST, start_date NULLS LAST,
         startstation_id NULLS LAST, startstation_name NULLS LAST
LIMIT 10
"""

COLUMN_PROFILE_SQL = TYPED_TRIPS + """
SELECT * FROM (VALUES
  (0, 'Rental Id', 'int', (SELECT count(rental_id) FROM trips)),
  (1, 'Duration', 'double', (SELECT count(duration) FROM trips)),
  (2, 'Bike Id', 'int', (SELECT count(bike_id) FROM trips)),
  (3, 'End Date', 'timestamp', (SELECT count(end_date) FROM trips)),
  (4, 'EndStation Id', 'int', (SELECT count(endstation_id) FROM trips)),
  (5, 'EndStation Name', 'string', (SELECT count(endstation_name) FROM trips)),
  (6, 'Start Date', 'timestamp', (SELECT count(start_date) FROM trips)),
  (7, 'StartStation Id', 'int', (SELECT count(startstation_id) FROM trips)),
  (8, 'StartStation Name', 'string', (SELECT count(startstation_name) FROM trips))
) AS t(position, column_name, type, non_null)
"""

FILTER_GLOBS_SQL = r"""
SELECT key, size, modified FROM source_objects
WHERE starts_with(key, 'usage-stats/')
  AND (regexp_full_match(substr(key, 13), '(?s).*\.csv') OR regexp_full_match(substr(key, 13), '(?s).*\.xlsx'))
"""

LATE_LINES_BY_EXTRACT_SQL = TYPED_TRIPS + r"""
, weeks AS (
  SELECT DISTINCT extract_key,
    try_strptime(NULLIF(regexp_extract(regexp_replace(extract_key, '\.[^./]*$', ''),
      '^.*([0-9]{2}(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[0-9]{4})-([0-9]{2}(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[0-9]{4})', 1), ''),
      '%d%b%Y')::DATE AS week_start,
    try_strptime(NULLIF(regexp_extract(regexp_replace(extract_key, '\.[^./]*$', ''),
      '^.*([0-9]{2}(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[0-9]{4})-([0-9]{2}(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[0-9]{4})', 2), ''),
      '%d%b%Y')::DATE AS week_end
  FROM trips
)
SELECT t.extract_key, w.week_start, w.week_end, count(*) AS lines,
  CASE WHEN w.week_start IS NOT NULL AND w.week_end IS NOT NULL
       THEN count(*) FILTER (WHERE CAST(t.start_date AS DATE) < w.week_start) END AS late,
  CASE WHEN w.week_start IS NOT NULL AND w.week_end IS NOT NULL
       THEN count(*) FILTER (WHERE CAST(t.start_date AS DATE) > w.week_end) END AS after
FROM trips t JOIN weeks w USING (extract_key)
GROUP BY 1, 2, 3
"""

STATION_ID_NAME_CONFLICTS_SQL = TYPED_TRIPS + r"""
, sightings AS (
  SELECT startstation_id AS station_id, startstation_name AS name FROM trips
  UNION ALL SELECT endstation_id, endstation_name FROM trips
), keyed AS (
  SELECT DISTINCT lower(trim(regexp_replace(name, '\s+', ' ', 'g'))) AS name_key, station_id
  FROM sightings WHERE station_id IS NOT NULL AND name IS NOT NULL
)
SELECT name_key, count(*) AS station_ids, to_json(list(station_id ORDER BY station_id))::VARCHAR AS ids
FROM keyed GROUP BY 1 HAVING count(*) >= 2
"""

DUPLICATE_EXTRACT_COPIES_SQL = """
WITH per_line AS (
  SELECT extract_key,
         to_json(struct_pack(rental_id, duration, bike_id, end_date, endstation_id, endstation_name,
                             start_date, startstation_id, startstation_name, n := count(*)))::VARCHAR AS j,
         count(*) AS n
  FROM trip_lines
  GROUP BY extract_key, rental_id, duration, bike_id, end_date, endstation_id, endstation_name,
           start_date, startstation_id, startstation_name
), files AS (
  SELECT extract_key, sum(n) AS lines, list(j ORDER BY j) AS content FROM per_line GROUP BY extract_key
)
SELECT a.extract_key AS key_a, b.extract_key AS key_b, CAST(a.lines AS BIGINT) AS lines
FROM files a JOIN files b ON a.extract_key < b.extract_key AND a.content = b.content
"""

BIKE_RELOCATION_GAPS_SQL = TYPED_TRIPS + f"""
, distinct_trips AS (
  SELECT DISTINCT {TRIP_COLUMNS} FROM trips WHERE bike_id IS NOT NULL AND start_date IS NOT NULL
), ordered AS (
  SELECT *,
    lag(endstation_id) OVER w AS prev_end_station,
    lag(rental_id) OVER w AS prev_rental,
    lag(end_date) OVER w AS prev_end
  FROM distinct_trips
  WINDOW w AS (PARTITION BY bike_id ORDER BY start_date NULLS LAST, rental_id NULLS LAST, duration NULLS LAST,
               bike_id NULLS LAST, end_date NULLS LAST, endstation_id NULLS LAST, endstation_name NULLS LAST,
               startstation_id NULLS LAST, startstation_name NULLS LAST)
)
SELECT bike_id, prev_rental AS prev_rental_id, rental_id AS next_rental_id, prev_end_station AS from_station,
       startstation_id AS to_station, prev_end AS moved_after, start_date AS moved_before
FROM ordered
WHERE prev_end_station IS NOT NULL AND startstation_id IS NOT NULL AND prev_end_station <> startstation_id
"""

CONCURRENT_RENTALS_PEAK_SQL = TYPED_TRIPS + f"""
, spans AS (
  SELECT DISTINCT {TRIP_COLUMNS} FROM trips
  WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND end_date > start_date
), events AS (
  SELECT start_date AS ts, 1 AS delta FROM spans
  UNION ALL SELECT end_date, -1 FROM spans
), bounds AS (
  SELECT min(CAST(ts AS DATE)) AS lo, max(CAST(ts AS DATE)) AS hi FROM events
), marks AS (
  SELECT unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS ts, 0 AS delta
  FROM bounds
), instants AS (
  SELECT ts, sum(delta) AS delta FROM (SELECT * FROM events UNION ALL SELECT * FROM marks) GROUP BY ts
), levels AS (
  SELECT ts, sum(delta) OVER (ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS level FROM instants
)
SELECT CAST(ts AS DATE) AS day, CAST(max(level) AS BIGINT) AS peak FROM levels GROUP BY 1 HAVING max(level) > 0
"""
