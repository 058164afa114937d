"""Explicit schemas for the input tables. Jobs never rely on schema inference."""

from collections.abc import Mapping

SURVEY_ANSWERS = {
    "finish1": "string",
    "finish2": "string",
    "finish3": "string",
    "condition_status": "string",
}

HEALTH = {"step": "double", "heart_rate": "double", **SURVEY_ANSWERS}

DAILY_VALUES = {
    "career": "string",
    "height": "double",
    "weight": "double",
    "steps": "int",
    "avg_hr": "int",
    "work_hours": "double",
    "deliveries": "int",
    **SURVEY_ANSWERS,
    "capacity_label": "int",
}

HISTORY_DAY = {"driver_id": "bigint", "work_date": "date", **DAILY_VALUES}

PROFILE = {
    "height": "double",
    "weight": "double",
    "career": "string",
    "work_duration_minutes": "double",
    "regions": "array<string>",
    "residence": "string",
}

# The header of a history file, in the column order of HISTORY_DAY.
HISTORY_HEADER = (
    "driverId",
    "date",
    "career",
    "height",
    "weight",
    "steps",
    "avg_hr",
    "work_hours",
    "deliveries",
    "finish1",
    "finish2",
    "finish3",
    "conditionStatus",
    "capacity_label",
)

# Maps parcel columns to their field names in workbook headers and create requests.
PARCEL_HEADERS = {
    "product_name": "productName",
    "recipient_name": "recipientName",
    "recipient_phone_number": "recipientPhoneNumber",
    "address": "address",
    "detail_address": "detailAddress",
    "postal_code": "postalCode",
}

PARCEL = dict.fromkeys(PARCEL_HEADERS, "string")

TABLES = {
    "driver_history": {
        "record_id": "bigint",
        **HISTORY_DAY,
        "received_at": "timestamp_ntz",
    },
    "history_files": {
        "file_id": "bigint",
        "file_name": "string",
        "uploaded_at": "timestamp_ntz",
        "csv_text": "string",
    },
    "roster": {
        "roster_seq": "bigint",
        "driver_id": "bigint",
        "career": "string",
        "regions": "array<string>",
        "residence": "string",
    },
    "driver_profiles": {"driver_id": "bigint", **PROFILE},
    "driver_health": {"driver_id": "bigint", **HEALTH, "reported_at": "timestamp_ntz"},
    "health_reports": {
        "report_id": "bigint",
        "driver_id": "bigint",
        **HEALTH,
        "reported_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
    },
    "unassigned_products": {
        "product_seq": "bigint",
        "product_id": "bigint",
        **PARCEL,
        "created_at": "timestamp_ntz",
    },
    "product_workbooks": {
        "workbook_id": "bigint",
        "file_name": "string",
        "uploaded_at": "timestamp_ntz",
        "xlsx": "binary",
    },
    "workbook_rows": {
        "row_id": "bigint",
        "upload_id": "bigint",
        **PARCEL,
        "uploaded_at": "timestamp_ntz",
    },
    "api_responses": {
        "response_id": "bigint",
        "run_id": "bigint",
        "endpoint": "string",
        "page_no": "int",
        "driver_id": "bigint",
        "http_status": "int",
        "body": "string",
        "fetched_at": "timestamp_ntz",
    },
    "api_receipts": {
        "receipt_id": "bigint",
        "endpoint": "string",
        "row_id": "bigint",
        "plan_date": "date",
        "product_id": "bigint",
        "driver_id": "bigint",
        "http_status": "int",
        "body": "string",
        "sent_at": "timestamp_ntz",
    },
}


def ddl(columns: Mapping[str, str]) -> str:
    """Render a mapping of column names to types as a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
