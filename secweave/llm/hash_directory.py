"""The directory of an extendible hash index (Fagin et al., 1979). Maps prefixes to buckets without storing keys."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

# Cap the directory at about a million slots to bound memory and broadcast size. Buckets at this depth never split.
MAX_DEPTH = 20


class Bucket(NamedTuple):
    """The range of all keys whose first `depth` bits are `prefix`."""

    depth: int
    prefix: int

    @classmethod
    def numbered(cls, bucket_id: int) -> Bucket:
        depth = bucket_id.bit_length() - 1
        return cls(depth, bucket_id - (1 << depth))

    @property
    def number(self) -> int:
        """The bucket id: the prefix with a leading 1 bit, which makes it unique across depths."""
        return 1 << self.depth | self.prefix

    def halves(self) -> tuple[Bucket, Bucket]:
        return Bucket(self.depth + 1, 2 * self.prefix), Bucket(
            self.depth + 1, 2 * self.prefix + 1
        )

    def span(self, depth: int) -> slice:
        """Return the slice of prefixes that this bucket covers at a greater depth."""
        return slice(
            self.prefix << depth - self.depth, self.prefix + 1 << depth - self.depth
        )


class HashDirectory:
    """A directory with one slot per `depth`-bit prefix. Buckets with a lower local depth span adjacent slots."""

    def __init__(self, buckets: Iterable[Bucket] = (Bucket(0, 0),)):
        buckets = list(buckets)
        self.depth = max(bucket.depth for bucket in buckets)
        self.slots = [buckets[0]] * (1 << self.depth)
        for bucket in buckets:
            self._point_at(bucket)

    def buckets(self) -> list[Bucket]:
        """Return the distinct buckets in key order."""
        return list(dict.fromkeys(self.slots))

    def split(self, bucket: Bucket) -> None:
        """Split a bucket in two, first doubling the directory if it has only one slot. Other buckets are unchanged."""
        if bucket.depth == self.depth:
            self.slots = [slot for slot in self.slots for _ in range(2)]
            self.depth += 1
        for child in bucket.halves():
            self._point_at(child)

    def split_while(
        self, bucket: Bucket, should_split: Callable[[Bucket], bool]
    ) -> list[Bucket]:
        """Recursively split a bucket while `should_split` is true, and return the resulting buckets."""
        if not should_split(bucket):
            return [bucket]
        self.split(bucket)
        return [
            leaf
            for child in bucket.halves()
            for leaf in self.split_while(child, should_split)
        ]

    def _point_at(self, bucket: Bucket) -> None:
        self.slots[bucket.span(self.depth)] = [bucket] * (
            1 << self.depth - bucket.depth
        )
