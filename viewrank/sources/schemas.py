"""Input table schemas. All timestamps are timezone-naive and share the same implicit time zone."""

SCHEMAS: dict[str, dict[str, str]] = {
    "playback_log": {
        "device_id": "string",
        "session_id": "string",
        "content_id": "bigint",
        "event_type_id": "int",
        "playback_start": "timestamp_ntz",
        "playback_seconds": "double",
        "device_ip": "string",
        "dma_id": "bigint",
        "platform_id": "bigint",
        "loaded_at": "timestamp_ntz",
    },
    "show_catalog": {
        "content_id": "bigint",
        "show_id": "bigint",
        "show_title": "string",
        "item_type": "string",
    },
    "excluded_ips": {"ip_address": "string"},
    "catalog_commands": {
        "command_seq": "bigint",
        "issued_at": "timestamp_ntz",
        "verb": "string",
        "content_id": "bigint",
        "show_id": "bigint",
        "show_title": "string",
        "item_type": "string",
    },
    "ranking_jobs": {
        "job_seq": "bigint",
        "run_id": "string",
        "submitted_at": "timestamp_ntz",
        "start_date": "string",
        "end_date": "string",
        "dma_id": "bigint",
        "item_count": "int",
    },
    "curated_requests": {
        "request_id": "bigint",
        "requested_at": "timestamp_ntz",
        "content_type": "string",
        "start_date": "string",
        "end_date": "string",
        "dma_id": "bigint",
        "item_limit": "int",
    },
    "context_requests": {
        "request_id": "bigint",
        "requested_at": "timestamp_ntz",
        "device_id": "string",
        "is_localized": "boolean",
        "latitude": "double",
        "longitude": "double",
        "dma_id": "bigint",
        "platform_id": "bigint",
    },
    "api_calls": {
        "call_id": "bigint",
        "received_at": "timestamp_ntz",
        "url_path": "string",
        "body": "string",
    },
    "stored_payloads": {"result_key": "string", "payload": "string"},
    "store_entries": {
        "store_key": "string",
        "kind": "string",
        "field_name": "string",
        "list_index": "int",
        "entry_value": "string",
        "score": "double",
    },
    "key_commands": {
        "command_id": "bigint",
        "issued_at": "timestamp_ntz",
        "verb": "string",
        "key_text": "string",
        "key_limit": "int",
    },
}

LOG_COLUMNS = tuple(SCHEMAS["playback_log"])
# Deduplication key: log rows that match on these columns are deliveries of the same event.
EVENT_COLUMNS = tuple(name for name in LOG_COLUMNS if name != "loaded_at")


def schema_ddl(table: str) -> str:
    """Return a table's declared schema as a DDL string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in SCHEMAS[table].items())
