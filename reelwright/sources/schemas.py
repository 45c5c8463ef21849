"""DDL schemas for the source tables."""

TEMPLATE_STRUCT = """STRUCT<code: STRING, subject: STRING, body: STRING, body_format: STRING,
    is_active: BOOLEAN, updated_at: TIMESTAMP>"""

LOGIN_STRUCT = "STRUCT<login_id: STRING, ip_address: STRING, user_agent: STRING, created_at: TIMESTAMP>"

RUN_STRUCT = """STRUCT<run_id: STRING, started_at: TIMESTAMP, status: STRING, is_dry_run: BOOLEAN,
    duration_ms: INT, matched_users: INT, after_cap_users: INT, dispatched_users: INT, error_text: STRING>"""

SCHEMAS = {
    "user_events": """
        request_id STRING, event_type STRING, user_id STRING, client_time TIMESTAMP, server_time TIMESTAMP,
        ingestion_time TIMESTAMP, film_id STRING, progress_seconds INT, element_id STRING, page STRING,
        custom_event_type STRING, rule_code STRING, notification_message_id STRING, action STRING,
        payload STRING""",
    "topic_records": """
        topic STRING, partition_no INT, offset_no BIGINT, appended_at TIMESTAMP, record_key STRING,
        record_value STRING""",
    "accounts": f"""
        user_id STRING, login STRING, email STRING, first_name STRING, last_name STRING, gender STRING,
        age INT, country STRING, is_superuser BOOLEAN, is_demo BOOLEAN, created_at TIMESTAMP,
        role_names ARRAY<STRING>, logins ARRAY<{LOGIN_STRUCT}>""",
    "films": """
        film_id STRING, title STRING, description STRING, creation_date DATE, rating DOUBLE,
        film_type STRING, created TIMESTAMP, modified TIMESTAMP""",
    "film_links": "film_id STRING, link_role STRING, target_id STRING, target_name STRING, created TIMESTAMP",
    "alert_rules": f"""
        rule_id STRING, rule_code STRING, sql_query STRING, cron_expression STRING, channel STRING,
        frequency_cap STRING, max_users INT, is_enabled BOOLEAN, status STRING, msg_template {TEMPLATE_STRUCT},
        runs ARRAY<{RUN_STRUCT}>""",
    "dispatch_history": "dispatch_id BIGINT, rule_id STRING, user_id STRING, channel STRING, sent_at TIMESTAMP",
    "notify_tasks": f"""
        task_id STRING, task_name STRING, channel STRING, audience STRING, params STRING,
        msg_template {TEMPLATE_STRUCT}, cron_expression STRING, start_at TIMESTAMP, end_at TIMESTAMP,
        is_enabled BOOLEAN, last_run_at TIMESTAMP, next_run_at TIMESTAMP, idempotency_key STRING,
        created_at TIMESTAMP""",
    "outbox_messages": """
        message_id STRING, task_id STRING, run_at TIMESTAMP, user_id STRING, channel STRING,
        recipient_address STRING, subject STRING, body STRING, body_format STRING, status STRING,
        attempts INT, last_error STRING, next_attempt_at TIMESTAMP, created_at TIMESTAMP,
        queued_at TIMESTAMP, sent_at TIMESTAMP""",
    "worker_log": """
        log_id BIGINT, worker_id STRING, operation STRING, message_id STRING, note STRING,
        created_at TIMESTAMP""",
    "community_calls": """
        call_id BIGINT, called_at TIMESTAMP, kind STRING, user_id STRING, film_id STRING, review_id STRING,
        score INT, title STRING, review_text STRING""",
    "container_logs": "line_id BIGINT, read_at TIMESTAMP, container_name STRING, log_stream STRING, message STRING",
}
