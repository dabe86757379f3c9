"""DataFrame to DataFrame steps shared by batch queries and streams."""
from ordertally.operators.records import decode_records, outcome_counts, rejected_records
from ordertally.operators.sequence import with_sequence_number
from ordertally.operators.totals import bucket_totals, minute_totals, preview, row_count

__all__ = [
    "bucket_totals",
    "decode_records",
    "minute_totals",
    "outcome_counts",
    "preview",
    "rejected_records",
    "row_count",
    "with_sequence_number",
]
