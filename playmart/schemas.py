"""Schemas for the catalog and log feeds. Schemas are declared, never inferred, and all columns are nullable."""

from collections.abc import Mapping

Columns = Mapping[str, str]
"""Ordered mapping of column names to Spark SQL types."""

# Fields of a record in the song catalog files.
CATALOG: Columns = {
    "artist_id": "string",
    "artist_latitude": "double",
    "artist_location": "string",
    "artist_longitude": "double",
    "artist_name": "string",
    "duration": "double",
    "song_id": "string",
    "title": "string",
    "year": "int",
}

# Fields of an event in the activity log files. JSON keys are case-sensitive.
LOG_JSON: Columns = {
    "artist": "string",
    "auth": "string",
    "firstName": "string",
    "gender": "string",
    "itemInSession": "bigint",
    "lastName": "string",
    "length": "double",
    "level": "string",
    "location": "string",
    "method": "string",
    "page": "string",
    "registration": "double",
    "sessionId": "bigint",
    "song": "string",
    "status": "int",
    "ts": "bigint",
    "userAgent": "string",
    "userId": "string",
}

JSON_SCHEMAS: Mapping[str, Columns] = {"catalog": CATALOG, "log": LOG_JSON}

# Event field names are lowercased on read.
EVENT: Columns = {key.lower(): sql_type for key, sql_type in LOG_JSON.items()}

DELIVERED_EVENT: Columns = {**EVENT, "file_date": "date"}
DELIVERED_CATALOG: Columns = {**CATALOG, "file_date": "date"}
ARCHIVED_LINE: Columns = {
    "file_path": "string",
    "line_no": "bigint",
    "line_text": "string",
}


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())
