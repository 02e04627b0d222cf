"""starshelf: load per-star measurement lists into a partitioned Parquet archive with Spark.

A key-value store holds one list of text records per star key ``{prefix}_{ccd}_{star_no}``.
The library reads such lists (from a live store or a Parquet snapshot of one), validates and
parses each record against the fixed 25-field measurement layout, places every star in a
camera-bucket cell, and appends the rows to an archive partitioned by ``ccd`` and ``bucket``.
Around the load it offers planning, validation, audit, maintenance and streaming jobs.

Everything is expressed as DataFrame plans over built-in Spark SQL expressions, so Catalyst
prunes columns, pushes filters into Parquet scans and keeps the work inside whole-stage codegen.
"""

from starshelf.params import LoadParams

__all__ = ["LoadParams"]
