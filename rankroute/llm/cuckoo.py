"""Cuckoo filter (Fan et al., 2014) over digests. Allows false positives but no false negatives."""

from array import array
from collections.abc import Collection

SLOTS = 4
MAX_KICKS = 500
INITIAL_ROWS = 8
_EMPTY = 0


class CuckooFilter:
    """Filter with four 16-bit fingerprints per row and a false positive rate of about 1 in 8,000.

    Digests must be uniformly random and at least ten bytes long. Each fingerprint has two candidate
    rows. Either can be derived from the other and the fingerprint, so relocation needs no digest.
    """

    def __init__(self, table: bytes = bytes(2 * SLOTS * INITIAL_ROWS)):
        self._tags = array("H", table)
        self.n_rows = len(self._tags) // SLOTS

    @classmethod
    def of(
        cls, digests: Collection[bytes], n_rows: int = INITIAL_ROWS
    ) -> "CuckooFilter":
        """Build a filter, doubling ``n_rows`` (a power of two) until all ``digests`` fit."""
        while True:
            cuckoo_filter = cls(bytes(2 * SLOTS * n_rows))
            if len(digests) <= SLOTS * n_rows and all(map(cuckoo_filter.add, digests)):
                return cuckoo_filter
            n_rows *= 2

    def __bytes__(self) -> bytes:
        return self._tags.tobytes()

    def __contains__(self, digest: bytes) -> bool:
        fingerprint, rows = self._locate(digest)
        return self._find(fingerprint, rows) is not None

    def add(self, digest: bytes) -> bool:
        """Insert a digest. Return False on overflow, which drops an entry and needs a rebuild."""
        fingerprint, rows = self._locate(digest)
        for kick in range(MAX_KICKS):
            free_slot = self._find(_EMPTY, rows)
            if free_slot is not None:
                self._tags[free_slot] = fingerprint
                return True
            victim_slot = rows[0] * SLOTS + (fingerprint + kick) % SLOTS
            fingerprint, self._tags[victim_slot] = self._tags[victim_slot], fingerprint
            rows = (self._other_row(rows[0], fingerprint),)
        return False

    def remove(self, digest: bytes) -> None:
        """Delete a digest. If it was never added, this may remove another digest's fingerprint."""
        slot = self._find(*self._locate(digest))
        if slot is None:
            raise KeyError(digest.hex())
        self._tags[slot] = _EMPTY

    def _locate(self, digest: bytes) -> tuple[int, tuple[int, ...]]:
        fingerprint = int.from_bytes(digest[:2]) or 1
        row = int.from_bytes(digest[2:10]) % self.n_rows
        return fingerprint, (row, self._other_row(row, fingerprint))

    def _other_row(self, row: int, fingerprint: int) -> int:
        return (row ^ (fingerprint * 0x9E3779B1 >> 8)) % self.n_rows

    def _find(self, fingerprint: int, rows: tuple[int, ...]) -> int | None:
        for row in rows:
            fingerprints = self._tags[row * SLOTS : (row + 1) * SLOTS]
            if fingerprint in fingerprints:
                return row * SLOTS + fingerprints.index(fingerprint)
        return None
