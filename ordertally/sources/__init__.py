"""Where order data comes from: catalog tables, topics and landed files."""

from ordertally.sources.catalog import register_table, scan_table
from ordertally.sources.topic import read_record_files, read_topic, topic_records

__all__ = [
    "read_record_files",
    "read_topic",
    "register_table",
    "scan_table",
    "topic_records",
]
