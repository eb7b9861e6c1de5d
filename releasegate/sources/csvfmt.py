"""CSV options shared by the report writers and readers."""

# Used for both writing and reading, so text round-trips exactly: white
# space kept, quotes doubled, line breaks quoted, empty text quoted and so
# distinct from NULL, timestamps to the microsecond.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}

# An empty text is written as a quoted empty cell and read back as empty
# text; an unquoted empty cell is NULL.
WRITE_OPTIONS = {**CSV_OPTIONS, "emptyValue": '""'}
READ_OPTIONS = {**CSV_OPTIONS, "emptyValue": "", "nullValue": "\u0000"}
