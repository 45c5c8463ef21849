"""Parse container logs (proxy access logs and service JSON logs) and derive events and reports from them.

The log shipper may deliver a line twice. Deduplication runs after column pruning
to avoid shuffling full messages.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    split,
    to_date,
    try_variant_get,
    when,
)

from reelwright.functions.common import evaluate_once
from reelwright.functions.ids import UUID_PATTERN, link_click_id
from reelwright.functions.json_text import (
    as_number,
    as_string,
    json_object,
    get_json_field,
)
from reelwright.functions.times import parse_access_time
from reelwright.functions.urls import url_parameter, url_path

PROXY_CONTAINER = "edge-proxy"
LINK_PATH = "/email/click"
FILM_PATH = "/api/films/"
SEARCH_PATH = "/api/films/search"
DEFAULT_PAGING_PARAMS = {"page_size": "50", "page_number": "1"}
THROTTLED_STATUS = 429

ACCESS_LOG_PATTERN = (
    r'([^ ]+) - ([^\[\]]*) \[([^\[\]]*)\] "([A-Za-z]+) ([^ "]+) HTTP/([0-9.]+)" ([0-9]{3}) ([0-9]{1,18})'
    r' "([^"]*)" "([^"]*)" "([^"]*)" ([^ ]+) ([^ ]+)'
)
# Names and types of the capture groups in ACCESS_LOG_PATTERN, in order.
ACCESS_LOG_GROUP_TYPES = {
    "remote_addr": "string",
    "remote_user": "string",
    "time": "string",
    "method": "string",
    "uri": "string",
    "http_version": "string",
    "status": "int",
    "body_bytes": "bigint",
    "referer": "string",
    "user_agent": "string",
    "forwarded_for": "string",
    "request_id": "string",
    "limit_status": "string",
}
ACCESS_FIELDS = [name for name in ACCESS_LOG_GROUP_TYPES if name != "time"]


def with_access_fields(logs: DataFrame) -> DataFrame:
    """Add ``parsed``, the twelve access log fields and ``event_time``, which falls back to ``read_at``."""
    # Extract all groups in one regex match, joined by a three-character delimiter that no field can contain.
    # Malformed lines match the second alternative and yield empty groups.
    delimited_groups = regexp_replace(
        when(col("container_name") == PROXY_CONTAINER, col("message")),
        rf"\A(?:{ACCESS_LOG_PATTERN}\z|(?s:.*))",
        '"] '.join(
            f"${number}" for number in range(1, len(ACCESS_LOG_GROUP_TYPES) + 1)
        ),
    )
    fields = [
        f"if(groups[0] != '', CAST(groups[{index}] AS {data_type}), NULL) AS {name}"
        for index, (name, data_type) in enumerate(ACCESS_LOG_GROUP_TYPES.items())
    ]
    return (
        logs.withColumn("groups", evaluate_once(split(delimited_groups, '"] ')))
        .selectExpr("*", "coalesce(groups[0] != '', false) AS parsed", *fields)
        .withColumn("event_time", coalesce(parse_access_time(col("time")), "read_at"))
        .drop("groups", "time")
    )


def parse_access_logs(logs: DataFrame) -> DataFrame:
    """Deduplicate and parse the proxy's log lines, keeping those that fail to parse."""
    lines = (
        logs.filter(col("container_name") == PROXY_CONTAINER)
        .drop("log_stream")
        .distinct()
    )
    return with_access_fields(lines).select(
        "line_id", "parsed", "event_time", *ACCESS_FIELDS
    )


def requests(logs: DataFrame, path_prefix: str = "") -> DataFrame:
    """Return the parsed access log lines under ``path_prefix``, adding ``path``. Does not deduplicate."""
    candidates = logs.filter(
        (col("container_name") == PROXY_CONTAINER)
        & col("message").contains(path_prefix)
    )
    parsed = (
        with_access_fields(candidates)
        .filter("parsed")
        .withColumn("path", url_path("uri"))
    )
    return parsed.filter(col("path").startswith(path_prefix))


def parse_container_logs(logs: DataFrame) -> DataFrame:
    """Tag each line with its service and format, keeping the raw message alongside all parsed fields."""
    lines = with_access_fields(logs).withColumn(
        "json", evaluate_once(json_object(expr("if(parsed, NULL, message)")))
    )
    return lines.select(
        "line_id",
        col("container_name").alias("service"),
        expr(
            "CASE WHEN parsed THEN 'access' WHEN json IS NOT NULL THEN 'json' ELSE 'text' END AS line_kind"
        ),
        "event_time",
        to_date("event_time").alias("log_date"),
        as_string(get_json_field(col("json"), "level")).alias("log_level"),
        (col("container_name").eqNullSafe(PROXY_CONTAINER) & ~col("parsed")).alias(
            "parse_failed"
        ),
        *ACCESS_FIELDS,
        try_variant_get("json", "$", "map<string, string>").alias("json_fields"),
        "read_at",
        "log_stream",
        "message",
    )


def extract_unique_link_hits(logs: DataFrame) -> DataFrame:
    """Return deduplicated email link hits with their query parameters and a ``rejection`` reason, null if valid."""
    return extract_link_requests(logs).drop("read_at").distinct()


def extract_link_requests(logs: DataFrame) -> DataFrame:
    """Return link hits as ``extract_unique_link_hits`` does, but with ``read_at`` and without deduplication."""
    hits = requests(logs, LINK_PATH).filter(
        (col("method") == "GET") & (col("path") == LINK_PATH)
    )
    rejection = expr(
        r"""
        CASE WHEN coalesce(rule_code, '') = '' THEN 'missing_rule'
             WHEN NOT coalesce(replace(user_id, '-', '') RLIKE r'\A[0-9a-fA-F]{32}\z', false) THEN 'bad_user' END"""
    )
    query_params = {
        "rule_code": url_parameter("uri", "rule"),
        "run_id": coalesce(url_parameter("uri", "run"), lit("")),
        "user_id": url_parameter("uri", "user"),
    }
    hits_with_params = hits.select(
        "line_id", "read_at", "event_time", "uri"
    ).withColumns(query_params)
    return hits_with_params.withColumn("rejection", rejection)


def link_clicks(hits: DataFrame) -> DataFrame:
    """Aggregate valid hits into one click per link, timestamped with the latest hit."""
    return (
        hits.filter("rejection IS NULL")
        .groupBy(link_click_id("rule_code", "run_id", "user_id").alias("request_id"))
        .agg(
            expr("max(struct(event_time, line_id, rule_code, run_id, user_id)) AS hit"),
            count("*").alias("hits"),
        )
        .selectExpr(
            "request_id",
            "hit.rule_code",
            "hit.run_id",
            "hit.user_id",
            "'clicked' AS action",
            "hit.event_time AS client_time",
            "hits",
        )
    )


def click_events(clicks: DataFrame) -> DataFrame:
    """Convert link clicks to recommendation events. Links carry no message id, so that column is omitted."""
    return clicks.selectExpr(
        "request_id",
        "'recommendation' AS event_type",
        "user_id",
        "client_time",
        "client_time AS server_time",
        "rule_code",
        "action",
    )


def count_film_requests(logs: DataFrame) -> DataFrame:
    """Count film detail page requests per lowercased film id."""
    return (
        requests(logs, FILM_PATH)
        .select(
            "line_id",
            lower(regexp_extract("path", rf"\A{FILM_PATH}({UUID_PATTERN})\z", 1)).alias(
                "film_id"
            ),
        )
        .filter("film_id != ''")
        .groupBy("film_id")
        .agg(count_distinct("line_id").alias("requests"))
    )


def extract_search_phrases(logs: DataFrame) -> DataFrame:
    """Return the distinct search phrases."""
    return _parse_search_uris(logs).select("phrase").distinct()


def extract_search_requests(logs: DataFrame) -> DataFrame:
    """Return the distinct searches with their raw paging parameters, using defaults for missing ones."""
    paging = [
        coalesce(url_parameter("uri", name), lit(value)).alias(name)
        for name, value in DEFAULT_PAGING_PARAMS.items()
    ]
    return _parse_search_uris(logs).select("phrase", *paging).distinct()


def build_throttling_report(logs: DataFrame) -> DataFrame:
    """Count total and throttled requests by date, top-level path and the proxy's rate limiter status."""
    lines = requests(logs).selectExpr(
        "line_id",
        "to_date(event_time) AS log_date",
        "substring_index(path, '/', 2) AS area",
        "limit_status",
        f"if(status = {THROTTLED_STATUS}, remote_addr, NULL) AS throttled_client",
    )
    return (
        lines.distinct()
        .groupBy("log_date", "area", "limit_status")
        .agg(
            count("*").alias("requests"),
            count("throttled_client").alias("throttled"),
            count_distinct("throttled_client").alias("throttled_clients"),
        )
    )


def extract_response_times(logs: DataFrame) -> DataFrame:
    """Return one row per distinct JSON log line that has both a ``route`` and a ``duration_ms``."""
    json_line = col("json")
    return (
        logs.select(
            "line_id",
            "container_name",
            evaluate_once(json_object(col("message"))).alias("json"),
        )
        .select(
            "line_id",
            col("container_name").alias("service"),
            as_string(get_json_field(json_line, "route")).alias("route"),
            as_number(get_json_field(json_line, "duration_ms")).alias("duration_ms"),
        )
        .filter("route IS NOT NULL AND duration_ms IS NOT NULL")
        .distinct()
        .drop("line_id")
    )


def _parse_search_uris(logs: DataFrame) -> DataFrame:
    searches = requests(logs, SEARCH_PATH).filter(col("path") == SEARCH_PATH)
    return searches.select(
        "uri", evaluate_once(url_parameter("uri", "query")).alias("phrase")
    ).dropna()
