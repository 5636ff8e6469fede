"""Strict CSV and JSON parsing in DuckDB SQL, shared by the jobs' ``*_SQL`` constants."""

from spokehouse.sources.feeds import CSV_LAYOUTS

_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^,"][^,]*|)'
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_HOUR_MINUTE_PATTERN = r"([01]\d|2[0-3]):[0-5]\d"
_CSV_TYPE_PATTERNS = {
    "string": "(?s).+",
    "int": r"-?\d+",
    "bigint": r"-?\d+",
    "decimal(10,2)": r"-?\d+(\.\d+)?",
    "date": _DATE_PATTERN,
    "timestamp": rf"{_DATE_PATTERN} {_HOUR_MINUTE_PATTERN}:[0-5]\d",
}


def csv_fields(line: str) -> str:
    """Build an expression that splits a CSV line into a list of fields, or null if the line is malformed."""
    return f"""CASE WHEN regexp_full_match({line}, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN list_transform(
        regexp_extract_all({line} || ',', '{_CSV_FIELD_PATTERN},', 1),
        lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END) END"""


def csv_value(text: str, type_name: str) -> str:
    pattern = _CSV_TYPE_PATTERNS[type_name]
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast({text} AS {type_name}) END"


def csv_feed(feed: str) -> str:
    """Build a query for every record in a CSV feed, with file metadata, typed fields and a ``well_formed`` flag."""
    fields = [field.split() for field in CSV_LAYOUTS[feed].split(", ")]
    cast_exprs = (
        f"{csv_value(f'texts[{i}]', type_name)} AS {name}"
        for i, (name, type_name) in enumerate(fields, 1)
    )
    type_checks = (
        f"(texts[{i}] = '' OR {name} IS NOT NULL)"
        for i, (name, _) in enumerate(fields, 1)
    )
    return rf"""
        SELECT * EXCLUDE (texts), coalesce(len(texts) = {len(fields)} AND {" AND ".join(type_checks)}, false) AS well_formed
        FROM (
            SELECT file_path, landed_at, {csv_fields("line")} AS texts, {", ".join(cast_exprs)}
            FROM (
                SELECT file_path, landed_at, unnest(regexp_split_to_array(body, '\r?\n')[2:]) AS line
                FROM landed_files WHERE feed = '{feed}'
            ) WHERE line <> ''
        )"""


def json_document(text: str) -> str:
    return f"CASE WHEN json_valid({text}) THEN {text} END::JSON"


def json_feed(feed: str) -> str:
    """Build a query that parses every file in a JSON feed into ``doc``, which is null if the file is malformed."""
    return f"SELECT file_path, landed_at, {json_document('body')} AS doc FROM landed_files WHERE feed = '{feed}'"


def json_text(value: str) -> str:
    return f"CASE WHEN json_type({value}) = 'VARCHAR' THEN ({value}) ->> '$' END"


def json_number(value: str, type_name: str) -> str:
    allowed_types = (
        "'BIGINT', 'UBIGINT'"
        if type_name == "bigint"
        else "'BIGINT', 'UBIGINT', 'DOUBLE'"
    )
    return f"CASE WHEN json_type({value}) IN ({allowed_types}) THEN try_cast(({value}) ->> '$' AS {type_name}) END"


def json_list(value: str, element_expr: str = "e") -> str:
    """Build an expression that applies ``element_expr`` to each element ``e`` of a JSON array; null for non-arrays."""
    return f"CASE WHEN json_type({value}) = 'ARRAY' THEN list_transform(({value})::JSON[], lambda e: {element_expr}) END"


def json_minute(value: str) -> str:
    text = json_text(value)
    return f"CASE WHEN regexp_full_match({text}, '{_DATE_PATTERN}T{_HOUR_MINUTE_PATTERN}') THEN try_cast({text} || ':00' AS TIMESTAMP) END"


_TS = json_text("doc['ts']")

# Deduplicated topic records, with the fields of both topics.
EVENTS_SQL = rf"""
    SELECT * EXCLUDE (doc),
        CASE WHEN regexp_full_match({_TS}, '{_DATE_PATTERN}T{_HOUR_MINUTE_PATTERN}:[0-5]\d\.\d{{3}}Z')
            THEN try_cast({_TS} AS TIMESTAMP) END AS ts,
        {json_text("doc['symbol']")} AS symbol,
        {json_number("doc['price']", "decimal(10,2)")} AS price,
        {json_number("doc['volume']", "bigint")} AS volume,
        {json_text("doc['sensor_id']")} AS sensor_id,
        {json_text("doc['district']")} AS district,
        {json_text("doc['kind']")} AS kind,
        {json_number("doc['reading']", "decimal(10,1)")} AS reading
    FROM (
        SELECT topic, topic_partition, record_offset, record_key, timezone('UTC', arrived_at) AS arrived_at,
            {json_document("record_value")} AS doc
        FROM (SELECT DISTINCT * FROM topic_records)
    )
"""

# One row per rate entry in each exchange rate file.
RATE_ENTRIES_SQL = f"""
    SELECT file_path, landed_at, {json_number("doc['timestamp']", "bigint")} AS seconds,
        {json_text("doc['base']")} AS base, entry.key AS currency,
        {json_number("entry.value", "decimal(18,6)")} AS rate
    FROM ({json_feed("fx_rates")}), json_each(doc['rates']) AS entry
    WHERE json_type(doc['rates']) = 'OBJECT'
"""

# One row per forecast, with its hourly arrays.
FORECASTS_SQL = f"""
    SELECT file_path, landed_at, {json_text("doc['location']")} AS location,
        {json_list("doc['hourly']['time']", json_minute("e"))} AS times,
        {json_list("doc['hourly']['temperature']", json_number("e", "decimal(5,1)"))} AS temperatures,
        {json_list("doc['hourly']['precipitation']", json_number("e", "decimal(5,1)"))} AS precipitation
    FROM ({json_feed("weather")})
"""

# One row per element of each company profile array.
PROFILES_SQL = f"""
    SELECT file_path, landed_at, {json_text("profile['symbol']")} AS symbol,
        {json_text("profile['company_name']")} AS company_name,
        {json_number("profile['price']", "decimal(10,2)")} AS price,
        {json_number("profile['market_cap']", "bigint")} AS market_cap
    FROM (SELECT *, unnest({json_list("doc")}) AS profile FROM ({json_feed("company_profiles")}))
"""
