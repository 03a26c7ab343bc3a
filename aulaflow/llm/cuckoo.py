"""A cuckoo filter over the keys of a bucketed store.

The filter keeps a short tag of each live key in one of two buckets of four
slots; the store keeps the key itself beside its slot.  A tag that matches is
only a hint: the full key stored in that slot decides.  Keys can be removed.
When an insertion finds no free slot after ``MAX_KICKS`` moves, the number of
buckets doubles and the filter is filled again from the stored keys.
"""

from __future__ import annotations

from collections.abc import Iterator

SLOTS = 4
MAX_KICKS = 64
_TAG_MASK = 0xFFFF
_MIX = 0x5BD1E9955BD1E995


class CuckooIndex:
    """Maps live digests (bytes, 16 or more, uniformly distributed) to values."""

    def __init__(self, buckets: int = 256):
        if buckets < 2 or buckets & (buckets - 1):
            raise ValueError("the number of buckets must be a power of two, 2 at least")
        self._live = 0
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self.buckets = buckets
        self._tags: list[list[int]] = [[] for _ in range(buckets)]
        self._rows: list[list[list]] = [[] for _ in range(buckets)]

    def __len__(self) -> int:
        return self._live

    def _place(self, key: bytes) -> tuple[int, int]:
        """The tag of a key and its first bucket."""
        return (int.from_bytes(key[:2], "little") or 1,
                int.from_bytes(key[2:10], "little") & (self.buckets - 1))

    def _other(self, bucket: int, tag: int) -> int:
        """The second bucket, found from either bucket and the tag alone."""
        return bucket ^ ((tag * _MIX >> 16) & (self.buckets - 1))

    def _find(self, key: bytes) -> tuple[int, int] | None:
        tag, bucket = self._place(key)
        for b in (bucket, self._other(bucket, tag)):
            if tag in self._tags[b]:  # a hit of the filter; the stored key decides
                for slot, row in enumerate(self._rows[b]):
                    if row[0] == key:
                        return b, slot
        return None

    def may_contain(self, key: bytes) -> bool:
        """What the filter alone says: never False for a live key."""
        tag, bucket = self._place(key)
        return tag in self._tags[bucket] or tag in self._tags[self._other(bucket, tag)]

    def get(self, key: bytes):
        at = self._find(key)
        return None if at is None else self._rows[at[0]][at[1]][1]

    def put(self, key: bytes, value) -> None:
        """Insert a key, or replace the value of a live one."""
        at = self._find(key)
        if at is not None:
            self._rows[at[0]][at[1]][1] = value
            return
        self._live += 1
        self._insert([key, value])

    def _insert(self, row: list) -> None:
        homeless = self._settle(row)
        while homeless is not None:  # overflow: resize from the stored keys
            rows = [r for bucket in self._rows for r in bucket] + [homeless]
            self._clear(2 * self.buckets)
            homeless = None
            for i, r in enumerate(rows):
                homeless = self._settle(r)
                if homeless is not None:
                    # put the rest where the next, larger round collects it
                    self._rows[0].extend(rows[i + 1:])
                    break

    def _settle(self, row: list) -> list | None:
        """Find a slot for a row; returns the row left without one, if any."""
        tag, bucket = self._place(row[0])
        other = self._other(bucket, tag)
        if len(self._tags[bucket]) >= SLOTS and len(self._tags[other]) < SLOTS:
            bucket = other
        for kick in range(MAX_KICKS):
            tags, rows = self._tags[bucket], self._rows[bucket]
            if len(tags) < SLOTS:
                tags.append(tag)
                rows.append(row)
                return None
            slot = kick % SLOTS
            tags[slot], tag = tag, tags[slot]
            rows[slot], row = row, rows[slot]
            bucket = self._other(bucket, tag)
        return row

    def remove(self, key: bytes) -> bool:
        """Delete a live key; False if it is not there."""
        at = self._find(key)
        if at is None:
            return False
        b, slot = at
        del self._tags[b][slot], self._rows[b][slot]
        self._live -= 1
        return True

    def items(self) -> Iterator[tuple[bytes, object]]:
        for bucket in self._rows:
            for key, value in bucket:
                yield key, value
