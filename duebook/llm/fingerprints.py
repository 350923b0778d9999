"""Compact MinHash fingerprints for estimating the Jaccard similarity of two texts.

Each shingle is hashed once. The top bits of the hash select a bin, and each bin keeps its minimum
hash (one-permutation hashing; Li, Owen and Zhang, 2012). An empty bin copies the first non-empty
bin in its own random probe order (optimal densification; Shrivastava, 2017). Only the low bits of
each bin are stored, and the estimate corrects for chance collisions (Li and König, 2010).

All steps are row-level built-in expressions, so fingerprinting needs no shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from duebook.functions.expressions import aliased_columns
from duebook.llm.corpus import let

_WORDS = r"regexp_extract_all(lower(coalesce({text}, '')), '[^\\x20\\x09-\\x0D]+', 0)"
# Number of random probes for an empty bin before falling back to ranking all non-empty bins.
_PROBES = 6


@dataclass(frozen=True)
class Fingerprinter:
    """Builds b-bit MinHash fingerprints. Only those built with the same parameters are comparable.

    Attributes:
        bins: Number of bins, a power of two. The standard error is at most about 0.5 / sqrt(bins).
        bits: Bits stored per bin: 1, 2, 4, 8, 16 or 32.
        shingle_words: Words per shingle. A shorter text, even an empty one, is a single shingle.
    """

    bins: int = 128
    bits: int = 8
    shingle_words: int = 5

    def __post_init__(self):
        if self.bins.bit_count() != 1 or self.bits not in (1, 2, 4, 8, 16, 32):
            raise ValueError(
                "bins and bits must be powers of two, and bits at most 32."
            )
        if self.bins * self.bits < 64 or self.shingle_words < 1:
            raise ValueError(
                "A fingerprint needs at least 64 bits, and a shingle one word."
            )

    def fingerprints(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and the ``fingerprint`` of the full text for each row.

        Rows are processed independently, including duplicates and rows with a null id. Null and
        empty texts have the same fingerprint. Other columns are ignored, and an empty corpus
        returns no rows.
        """
        return docs.select(
            "doc_id", *aliased_columns(fingerprint=self.fingerprint("text"))
        )

    def fingerprint(self, text: str) -> str:
        """Build the SQL expression for a text's fingerprint, an array of 64-bit integers.

        Case and whitespace are normalised. Null is treated as an empty string.
        """
        shingle_hashes = let("words", _WORDS.format(text=text), self._shingle_hashes())
        min_hashes = let(
            "sorted", f"sort_array({shingle_hashes})", self._least_per_bin()
        )
        return let("dense", let("least", min_hashes, self._densified()), self._packed())

    def likeness(self, fingerprint: str, other: str) -> str:
        """Build a SQL expression estimating Jaccard similarity (0 to 1) from two fingerprints."""
        any_bit_set = " | ".join(
            f"shiftrightunsigned(difference, {bit})" for bit in range(self.bits)
        )
        lowest_bits = sum(1 << shift for shift in range(0, 64, self.bits))
        mask = int.from_bytes(lowest_bits.to_bytes(8), signed=True)
        mismatch_count = (
            f"aggregate(zip_with({fingerprint}, {other}, (ours, theirs) -> ours ^ theirs), 0, "
            f"(sum, difference) -> sum + bit_count(({any_bit_set}) & {mask}L))"
        )
        mismatches_if_disjoint = self.bins * (1 - 2.0**-self.bits)
        estimate = f"1 - {mismatch_count} / {mismatches_if_disjoint}D"
        return let("estimate", estimate, "IF(estimate < 0, 0, estimate)")

    @property
    def _bits_below_bin(self) -> int:
        return 64 - (self.bins - 1).bit_length()

    def _bin(self, hash_expr: str) -> str:
        """Build the SQL expression for a hash's bin index, which increases with the hash value."""
        return (
            f"int(shiftright({hash_expr}, {self._bits_below_bin}) + {self.bins // 2})"
        )

    def _shingle_hashes(self) -> str:
        shingle = ", ".join(
            f"words[start + {offset}]" for offset in range(self.shingle_words)
        )
        starts = f"sequence(0, size(words) - {self.shingle_words})"
        return (
            f"IF(size(words) < {self.shingle_words}, array(xxhash64(words)), "
            f"transform({starts}, start -> xxhash64({shingle})))"
        )

    def _least_per_bin(self) -> str:
        is_new_bin = (
            f"shiftrightunsigned(hash ^ sorted[place - 1], {self._bits_below_bin}) != 0"
        )
        return f"filter(sorted, (hash, place) -> place = 0 OR {is_new_bin})"

    def _densified(self) -> str:
        """Fill empty bins from non-empty ones. Each bin's probe order is the same for all texts."""
        probes = [
            f"sparse[hash(bin, {attempt}) & {self.bins - 1}]"
            for attempt in range(_PROBES)
        ]
        rank = f"xxhash64(bin, {self._bin('value')})"
        ranked = f"transform(least, value -> struct({rank} AS rank, value AS value))"
        bin_value = f"coalesce(own, {', '.join(probes)}, array_min({ranked}).value)"

        def repeat_null(count: str) -> str:
            return f"array_repeat(CAST(NULL AS long), {count})"

        gap_size = f"{self._bin('value')} - IF(place = 0, 0, {self._bin('least[place - 1]')} + 1)"
        padded_values = f"transform(least, (value, place) -> {repeat_null(gap_size)} || array(value))"
        trailing_nulls = repeat_null(
            f"{self.bins - 1} - {self._bin('element_at(least, -1)')}"
        )
        densified = let(
            "sparse",
            f"flatten({padded_values}) || {trailing_nulls}",
            f"transform(sparse, (own, bin) -> {bin_value})",
        )
        return f"IF(size(least) = {self.bins}, least, {densified})"

    def _packed(self) -> str:
        """Bit-pack the bins, hashing each value with its index so collisions are independent."""
        bins_per_long = 64 // self.bits
        bit_fields = " | ".join(
            f"shiftleft(xxhash64(dense[first + {offset}], first + {offset}) "
            f"& {(1 << self.bits) - 1}L, {offset * self.bits})"
            for offset in range(bins_per_long)
        )
        return f"transform(sequence(0, {self.bins - 1}, {bins_per_long}), first -> {bit_fields})"


def as_hex(fingerprint: str) -> str:
    """Build a SQL expression that formats a fingerprint as a lowercase hex string."""
    return f"lower(array_join(transform({fingerprint}, word -> lpad(hex(word), 16, '0')), ''))"
