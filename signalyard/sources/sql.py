"""DuckDB SQL fragments that mirror the source readers, shared by the ``sql`` modules next to the jobs.

Those modules are reference implementations that define each job's expected output, without regard
for performance. The tests run them.
"""


def json_object(text: str) -> str:
    """Return SQL that yields ``text`` if it is a valid JSON object, and null otherwise."""
    return f"CASE WHEN json_valid({text}) THEN CASE WHEN json_type({text}) = 'OBJECT' THEN {text} END END"


def _extract_typed(doc: str, path: str, json_types: str, sql_type: str) -> str:
    json_args = f"{doc}, '${'.' if path else ''}{path}'"
    return f"CASE WHEN json_type({json_args}) IN ({json_types}) THEN try_cast(json_extract_string({json_args}) AS {sql_type}) END"


def string(doc: str, path: str = "") -> str:
    return _extract_typed(doc, path, "'VARCHAR'", "VARCHAR")


def integer(doc: str, path: str = "") -> str:
    return _extract_typed(doc, path, "'BIGINT', 'UBIGINT'", "BIGINT")


def number(doc: str, path: str = "") -> str:
    return _extract_typed(doc, path, "'BIGINT', 'UBIGINT', 'DOUBLE'", "DOUBLE")


def boolean(doc: str, path: str = "") -> str:
    return _extract_typed(doc, path, "'BOOLEAN'", "BOOLEAN")


def array_elements(doc: str, path: str = "") -> str:
    json_path = f"${'.' if path else ''}{path}"
    return f"CASE WHEN json_type({doc}, '{json_path}') = 'ARRAY' THEN json_extract({doc}, '{json_path}[*]') END"


def iso_timestamp(text: str) -> str:
    pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?"
    with_seconds = rf"regexp_replace({text}, '(T\d\d:\d\d)([Z+-]|$)', '\1:00\2')"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast({with_seconds} AS TIMESTAMPTZ) END"


def iso_date(text: str) -> str:
    return rf"CASE WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d') THEN try_cast({text} AS DATE) END"


def bin_start(time: str, seconds: int | str) -> str:
    return f"to_timestamp(floor(epoch({time}) / {seconds}) * {seconds})"


def tokens(text: str) -> str:
    return rf"regexp_extract_all(lower(coalesce({text}, '')), '[\p{{L}}\p{{N}}]+')"


def upper(text: str) -> str:
    return f"upper(replace({text}, 'ß', 'SS'))"


def json_log_events(group_pattern: str) -> str:
    """Return a subquery of deduplicated JSON events in log groups ``LIKE group_pattern``, with the object in ``j``."""
    return f"""(
    SELECT * FROM (SELECT DISTINCT *, {json_object("message")} AS j FROM log_events WHERE log_group LIKE '{group_pattern}')
    WHERE j IS NOT NULL)"""


def topic(name: str) -> str:
    """Return a subquery of a topic's deduplicated records, with the payload in ``j`` if it is a JSON object."""
    return f"(SELECT DISTINCT *, {json_object('payload')} AS j FROM topic_records WHERE topic = '{name}')"


USER_EVENTS = f"""user_events AS (
    SELECT * FROM (
        SELECT partition_id, record_offset, ts, {iso_timestamp(string("j", "timestamp"))} AS event_time,
               {integer("j", "user_id")} AS user_id, {string("j", "event_type")} AS event_type,
               {number("j", "value")} AS value, {string("j", "product")} AS product,
               {string("j", "metadata.source")} AS source
        FROM {topic("user-events")})
    WHERE event_time IS NOT NULL)"""

LABEL_TEXT = """coalesce(array_to_string(list_transform(list_sort(map_entries(label_set)),
                                           lambda e: e.key || '=' || coalesce(e.value, '')), ','), '')"""


def series(predicate: str, table: str = "metric_samples") -> str:
    """Return a subquery of the maximum finite reading per series and timestamp, filtered by ``predicate``."""
    return f"""(
    SELECT metric, address, {LABEL_TEXT} AS label_text, any_value(label_set) AS labels, ts, max(reading) AS reading
    FROM {table} WHERE isfinite(reading) AND ({predicate}) GROUP BY ALL)"""


def windows(
    predicate: str, window_s: int = 300, step_s: int = 15, table: str = "metric_samples"
) -> str:
    """Return a subquery of each series' latest value, increase and rates over the lookback window of each step."""
    return f"""(
    SELECT metric, address, label_text, labels, to_timestamp(step) AS step_ts, readings[-1] AS latest,
           list_sum(gains) AS increase,
           list_sum(gains) / ((times[-1] - times[1]) / 1e6) AS rate,
           gains[-1] / ((times[-1] - times[-2]) / 1e6) AS instant_rate
    FROM (
        SELECT *, [CASE WHEN readings[i] < readings[i - 1] THEN readings[i] ELSE readings[i] - readings[i - 1] END
                   FOR i IN range(2, len(readings) + 1)] AS gains
        FROM (
            SELECT metric, address, label_text, step, any_value(labels) AS labels,
                   list(reading ORDER BY ts) AS readings, list(epoch_us(ts) ORDER BY ts) AS times
            FROM (SELECT *, unnest(range(ceil(epoch(ts) / {step_s})::BIGINT * {step_s},
                                         ceil(epoch(ts))::BIGINT + {window_s}, {step_s})) AS step
                  FROM {series(predicate, table)})
            GROUP BY metric, address, label_text, step)))"""
