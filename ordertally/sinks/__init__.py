"""Writers: per-micro-batch sinks for ``foreachBatch`` and table writers."""
from ordertally.sinks.days import read_days, replace_days
from ordertally.sinks.tables import (
    append_jdbc,
    replace_days_jdbc,
    replace_keys_jdbc,
    write_text,
    write_topic,
    write_topic_files,
)

__all__ = [
    "append_jdbc",
    "read_days",
    "replace_days",
    "replace_days_jdbc",
    "replace_keys_jdbc",
    "write_text",
    "write_topic",
    "write_topic_files",
]
