"""Load parameters, checked before any data is read."""

from __future__ import annotations

import re
from dataclasses import dataclass


@dataclass(frozen=True)
class LoadParams:
    """Parameters of a load.

    prefix       first key token; keys look like ``{prefix}_{ccd}_{star_no}``
    num_ccds     cameras 1..num_ccds are loaded; all other camera tokens are ignored
    num_buckets  a star goes to bucket ``star_no mod num_buckets``
    chunk_keys   target keys per write chunk; a cell of n keys has max(n div chunk_keys, 1)
                 chunks, so a chunk holds up to 2 * chunk_keys - 1 keys; None means one chunk
    write_slices at most this many data files per chunk and cell in one load
    flush_length batches of the older loader hold max(flush_length + 1, 2) keys
    """

    prefix: str = "ref"
    num_ccds: int = 4
    num_buckets: int = 6
    chunk_keys: int | None = 100
    write_slices: int = 2
    flush_length: int = 3

    def __post_init__(self) -> None:
        self.validate()

    def validate(self) -> None:
        if not isinstance(self.prefix, str) or not self.prefix or "_" in self.prefix:
            raise ValueError(f"prefix must be a non-empty string without '_': {self.prefix!r}")
        if re.search(r"[\s]", self.prefix):
            raise ValueError(f"prefix must not contain whitespace: {self.prefix!r}")
        for name in ("num_ccds", "num_buckets", "write_slices"):
            value = getattr(self, name)
            if not isinstance(value, int) or isinstance(value, bool) or value < 1:
                raise ValueError(f"{name} must be a positive integer, got {value!r}")
        if self.chunk_keys is not None and (
            not isinstance(self.chunk_keys, int) or isinstance(self.chunk_keys, bool) or self.chunk_keys < 1
        ):
            raise ValueError(f"chunk_keys must be a positive integer or None, got {self.chunk_keys!r}")
        if not isinstance(self.flush_length, int) or isinstance(self.flush_length, bool) or self.flush_length < 0:
            raise ValueError(f"flush_length must be a non-negative integer, got {self.flush_length!r}")

    @property
    def grid_cells(self) -> int:
        return self.num_ccds * self.num_buckets

    @property
    def flush_batch_size(self) -> int:
        return max(self.flush_length + 1, 2)
