"""Reference SQL for DuckDB, gathered by report name.

Each statement lives as a constant beside the code of the report it describes and states the
report's result independently, over the tables registered as views under their own names.
Approximate reports have none: their results are checked against error bounds instead. Jobs
that rewrite an existing archive or read a live store have none here either: their SQL depends
on the starting state a caller brings.
"""

from __future__ import annotations

from starshelf.operators import archive, inspection, planning, steps
from starshelf.plans import audit, load, merge, writes

REFERENCE_SQL: dict[str, str] = {
    "archive_summary": archive.ARCHIVE_SUMMARY_SQL,
    "star_history": archive.STAR_HISTORY_SQL,
    "archive_duplicates": archive.ARCHIVE_DUPLICATES_SQL,
    "rows_per_image": archive.ROWS_PER_IMAGE_SQL,
    "rows_per_night": archive.ROWS_PER_NIGHT_SQL,
    "new_stars": archive.NEW_STARS_SQL,
    "stars_per_ccd": planning.STARS_PER_CCD_SQL,
    "bucket_members": planning.BUCKET_MEMBERS_SQL,
    "bucket_occupancy": planning.BUCKET_OCCUPANCY_SQL,
    "bucket_path": planning.BUCKET_PATH_SQL,
    "number_buckets": planning.NUMBER_BUCKETS_SQL,
    "chunk_buckets": planning.CHUNK_BUCKETS_SQL,
    "chunk_sizes": planning.CHUNK_SIZES_SQL,
    "chunk_row_counts": planning.CHUNK_ROW_COUNTS_SQL,
    "flush_batches": planning.FLUSH_BATCHES_SQL,
    "validate_records": inspection.VALIDATE_RECORDS_SQL,
    "bad_keys": inspection.BAD_KEYS_SQL,
    "key_census": inspection.KEY_CENSUS_SQL,
    "key_record_mismatch": inspection.KEY_RECORD_MISMATCH_SQL,
    "reject_summary": inspection.REJECT_SUMMARY_SQL,
    "same_star_keys": inspection.SAME_STAR_KEYS_SQL,
    "repeated_records": inspection.REPEATED_RECORDS_SQL,
    "out_of_order_records": inspection.OUT_OF_ORDER_RECORDS_SQL,
    "scan_keys": inspection.SCAN_KEYS_SQL,
    "scan_single_list": inspection.SCAN_SINGLE_LIST_SQL,
    "tag_with_key": inspection.TAG_WITH_KEY_SQL,
    "union_star_lists": inspection.UNION_STAR_LISTS_SQL,
    "ingest": load.INGEST_SQL,
    "ingest_quarantine": load.INGEST_QUARANTINE_SQL,
    "ingest_ccd": load.INGEST_CCD_SQL,
    "ingest_feed": load.INGEST_FEED_SQL,
    "ingest_feed_since": load.INGEST_FEED_SINCE_SQL,
    "ingest_bare": load.INGEST_BARE_SQL,
    "consolidate_archive": merge.CONSOLIDATE_ARCHIVE_SQL,
    "repair_rejects": merge.REPAIR_REJECTS_SQL,
    "cell_audit": audit.CELL_AUDIT_SQL,
    "load_completion": audit.LOAD_COMPLETION_SQL,
    "ccd_completion": audit.CCD_COMPLETION_SQL,
    "filter_ccd_range": steps.FILTER_CCD_RANGE_SQL,
    "parse_star_key": steps.PARSE_STAR_KEY_SQL,
    "assign_bucket": steps.ASSIGN_BUCKET_SQL,
    "scan_lists": steps.SCAN_LISTS_SQL,
    "tokenize_records": steps.TOKENIZE_RECORDS_SQL,
    "parse_records": steps.PARSE_RECORDS_SQL,
    "append_parquet": writes.APPEND_PARQUET_SQL,
    "write_partitioned": writes.WRITE_PARTITIONED_SQL,
}
