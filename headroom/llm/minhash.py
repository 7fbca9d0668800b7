"""Compact document fingerprints using one-permutation MinHash, implemented as native column expressions.

See Li, Owen and Zhang, "One Permutation Hashing", 2012; Shrivastava, "Optimal Densification for Fast and Accurate
Minwise Hashing", 2017; and Li and König, "b-Bit Minwise Hashing", 2010.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headroom.llm.ranges import long_array
from headroom.llm.text import once, shingle_hashes

# After this many misses, most bins are likely empty, so sampling from the non-empty ones is cheaper than more probing.
_PROBES = 12


@dataclass(frozen=True)
class MinHash:
    """Fingerprints of ``bins`` values of ``bits`` bits each, over shingles of ``shingle_words`` lowercased words.

    Texts with the same shingle set have the same fingerprint. A text with fewer words forms a single shingle, so null,
    empty and blank texts match only each other. Texts are processed in full, without a shuffle.
    """

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8, 16, 32)
            or self.bins.bit_count() != 1
            or self.bins * self.bits < 64
        ):
            raise ValueError(
                "bins and bits must be powers of two that fill 64 bits, with at most 32 bits per bin"
            )
        if self.shingle_words < 1:
            raise ValueError("shingle_words must be at least 1")

    def with_fingerprint(
        self,
        docs: DataFrame,
        text_column: str = "text",
        output_column: str = "fingerprint",
    ) -> DataFrame:
        """Add the fingerprint as an array of 64-bit words, overwriting ``output_column`` if it exists.

        The fingerprint depends only on the text. All rows are returned, including duplicates; empty input stays empty.
        """
        minima = self._bin_minima(shingle_hashes(text_column, self.shingle_words))
        return docs.withColumn(
            output_column, once(once(minima, self._densified), self._packed)
        )

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two fingerprints' shingle sets; null if either is null.

        Corrects for the bias from b-bit values colliding by chance, with probability ``1 / 2 ** bits``.
        """
        low_bit_mask = sum(1 << shift for shift in range(0, 64, self.bits))

        def count_mismatched_bins(xor_word: Column) -> Column:
            folded = reduce(
                Column.bitwiseOR,
                (F.shiftrightunsigned(xor_word, shift) for shift in range(self.bits)),
            )
            return F.bit_count(
                folded if self.bits == 1 else folded.bitwiseAND(low_bit_mask)
            )

        xor_words = F.zip_with(left, right, lambda x, y: x.bitwiseXOR(y))
        num_mismatches = F.aggregate(
            xor_words, F.lit(0), lambda acc, word: acc + count_mismatched_bins(word)
        )
        estimate = 1 - num_mismatches / (self.bins * (1 - 2.0**-self.bits))
        return once(estimate, lambda value: F.when(value < 0, 0.0).otherwise(value))

    @property
    def _bin_shift(self) -> int:
        return 64 - self.bins.bit_length()

    def _bin_minima(self, hashes: Column) -> Column:
        """Return the minimum hash per bin, or null if empty. The leading bits select the bin, so one sort is enough.

        Hashes are made even and non-negative, and each bin is terminated by an odd sentinel.
        """
        even_hashes = F.transform(hashes, lambda value: value.bitwiseAND(2**63 - 2))
        sentinels = long_array(
            [((bin_idx + 1) << self._bin_shift) - 1 for bin_idx in range(self.bins)]
        )

        def get_first_per_bin(sorted_hashes: Column) -> Column:
            return F.filter(
                sorted_hashes,
                lambda _, i: (i == 0)
                | (F.get(sorted_hashes, i - 1).bitwiseAND(1) == 1),
            )

        first_in_bin = once(
            F.sort_array(F.concat(even_hashes, sentinels)), get_first_per_bin
        )
        return F.transform(
            first_in_bin, lambda value: F.when(value.bitwiseAND(1) == 0, value)
        )

    def _densified(self, minima: Column) -> Column:
        """Fill each empty bin from the first non-empty bin in its own random probe sequence, shared by all texts."""

        def get_fill_value(empty_bin: Column, non_null_minima: Column) -> Column:
            probes = (
                F.hash(empty_bin, F.lit(attempt)).bitwiseAND(self.bins - 1)
                for attempt in range(_PROBES)
            )

            def with_sort_key(value: Column) -> Column:
                return F.struct(
                    F.xxhash64(empty_bin, F.shiftright(value, self._bin_shift)),
                    value.alias("value"),
                )

            fallback = F.array_min(F.transform(non_null_minima, with_sort_key))["value"]
            return F.coalesce(*(minima[probe] for probe in probes), fallback)

        return once(
            F.array_compact(minima),
            lambda non_null_minima: F.transform(
                minima,
                lambda value, i: F.coalesce(value, get_fill_value(i, non_null_minima)),
            ),
        )

    def _packed(self, values: Column) -> Column:
        """Pack each value's low bits, rehashing with the bin index to decorrelate bins filled from the same source."""
        bins_per_word = 64 // self.bits

        def pack_word(first_bin: Column) -> Column:
            low_bits = (
                F.xxhash64(values[first_bin + i], first_bin + i).bitwiseAND(
                    2**self.bits - 1
                )
                for i in range(bins_per_word)
            )
            return reduce(
                Column.bitwiseOR,
                (F.shiftleft(bits, i * self.bits) for i, bits in enumerate(low_bits)),
            )

        return F.transform(
            F.sequence(F.lit(0), F.lit(self.bins - 1), F.lit(bins_per_word)), pack_word
        )


def as_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    return F.lower(
        F.array_join(
            F.transform(fingerprint, lambda word: F.lpad(F.hex(word), 16, "0")), ""
        )
    )
