"""Sources and sinks: catalog tables, file datasets, the users CSV feed and the birthday text table."""

from memberlens.sources.birthday_text import (
    BIRTHDAY_TABLE,
    BIRTHDAY_TABLE_COMMENT,
    birthday_rows,
    malformed_birthday_lines,
    read_birthday_table,
    register_birthday_table,
)
from memberlens.sources.catalog import (
    create_table_if_absent,
    export_csv,
    overwrite_table,
    read_csv_export,
    read_path,
    read_table,
)
from memberlens.sources.feed_files import feed_files, read_feed_files
from memberlens.sources.lines import number_lines, read_numbered_lines, read_text_lines
from memberlens.sources.workspace import new_database, new_location, shared_root

__all__ = [
    "BIRTHDAY_TABLE",
    "BIRTHDAY_TABLE_COMMENT",
    "birthday_rows",
    "create_table_if_absent",
    "export_csv",
    "feed_files",
    "malformed_birthday_lines",
    "new_database",
    "new_location",
    "number_lines",
    "overwrite_table",
    "read_birthday_table",
    "read_csv_export",
    "read_feed_files",
    "read_numbered_lines",
    "read_path",
    "read_table",
    "read_text_lines",
    "register_birthday_table",
    "shared_root",
]
