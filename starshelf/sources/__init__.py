"""Sources: Parquet snapshots of the store, the long-form feed, the archive, and a live store reader."""
