"""Short fingerprints that tell how alike two texts are, by one-permutation MinHash. Built-in functions only.

Each shingle is hashed once; the top bits choose a bin, which keeps its smallest hash (Li, Owen and Zhang, 2012). An
empty bin borrows from the first filled bin on a random path of its own (optimal densification; Shrivastava, 2017).
Only a few low-order bits of each bin are stored, and estimates are corrected for chance agreement (Li and König, 2010).
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_min,
    bit_count,
    coalesce,
    col,
    concat,
    conv,
    get,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from shelfrank.functions.sampling import bucket, seeded_hash
from shelfrank.llm.frames import bind_once

_WORD_BITS = 32
_WORD_DIGITS = _WORD_BITS // 4
_INDEPENDENT_PROBES = 8


@dataclass(frozen=True)
class Fingerprinter:
    """Makes and compares fingerprints. Only those made with the same attributes can be compared.

    Attributes:
        bins: A power of two, at least 32. The error of a similarity falls with its square root.
        bits: Bits stored per bin: 1, 2, 4, 8 or 16.
        shingle_words: Words per shingle. Words lie between white space and are put in lower case.
        seed: Seed of all hashes.
    """

    bins: int = 128
    bits: int = 4
    shingle_words: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if self.bins < _WORD_BITS or self.bins.bit_count() != 1:
            raise ValueError("bins must be a power of two, at least 32")
        if self.bits not in (1, 2, 4, 8, 16) or self.shingle_words < 1:
            raise ValueError(
                "bits must be 1, 2, 4, 8 or 16, and shingle_words at least 1"
            )

    def add_fingerprints(self, docs: DataFrame) -> DataFrame:
        """Every row, repeated or not, with the ``fingerprint`` of its ``text``, in place of any column of that name."""
        return docs.withColumn("fingerprint", self.fingerprint(col("text")))

    def fingerprint(self, text: Column) -> Column:
        """The packed bins of a whole text as hexadecimal digits, never null.

        A text shorter than a shingle is one shingle. Null, empty and blank texts share one fingerprint.
        """
        words = regexp_extract_all(lower(coalesce(text, lit(""))), lit(r"\S+"), 0)
        return bind_once(
            bind_once(
                self._bin_minima(bind_once(words, self._shingle_hashes)), self._densify
            ),
            self._pack,
        )

    def similarity(self, left: Column, right: Column) -> Column:
        """The estimated Jaccard similarity, from 0 to 1, of the shingles behind two fingerprints; null if one is."""
        lowest_bits = sum(1 << place for place in range(0, _WORD_BITS, self.bits))

        def unequal_bins(one: Column, other: Column) -> Column:
            changed = [
                shiftright(one.bitwiseXOR(other), place) for place in range(self.bits)
            ]
            return bit_count(
                reduce(lambda a, b: a.bitwiseOR(b), changed).bitwiseAND(lowest_bits)
            )

        per_word = zip_with(
            bind_once(left, self._unpack), bind_once(right, self._unpack), unequal_bins
        )
        disagreement = (
            aggregate(per_word, lit(0), lambda total, count: total + count) / self.bins
        )
        # Bins with different minima still agree in their stored bits once in 2 ** bits times.
        return bind_once(
            1 - disagreement / (1 - 2.0**-self.bits),
            lambda value: when(value < 0, 0.0).otherwise(value),
        )

    def _shingle_hashes(self, words: Column) -> Column:
        firsts = sequence(lit(0), greatest(size(words) - self.shingle_words, lit(0)))
        shifts = range(self.shingle_words)
        return transform(
            firsts,
            lambda first: seeded_hash(
                self.seed, *(get(words, first + shift) for shift in shifts)
            ),
        )

    def _bin_minima(self, hashes: Column) -> Column:
        """The smallest hash of each bin, or null. Sorted behind a bin's hashes stands its largest possible value."""
        shift = 65 - self.bins.bit_length()
        top = (1 << shift) - 1
        stops = transform(
            _numbers(self.bins),
            lambda number: shiftleft(number.cast("long"), shift).bitwiseOR(top),
        )

        def leaders(ordered: Column) -> Column:
            return F.filter(
                ordered,
                lambda _, at: (at == 0) | (get(ordered, at - 1).bitwiseAND(top) == top),
            )

        minima = bind_once(sort_array(concat(hashes, stops)), leaders)
        return transform(
            minima, lambda value: when(value.bitwiseAND(top) != top, value)
        )

    def _densify(self, minima: Column) -> Column:
        """A bin's path is a few independent probes and then all bins in a random order, so it always ends."""

        def value_for(own: Column, number: Column, filled: Column) -> Column:
            probes = [
                bucket(self.bins, self.seed, number, lit(-turn))
                for turn in range(1, _INDEPENDENT_PROBES + 1)
            ]
            ranked = transform(
                filled,
                lambda donor: struct(
                    seeded_hash(self.seed, number, donor), donor.alias("donor")
                ),
            )
            return coalesce(
                own, *(minima[donor] for donor in [*probes, array_min(ranked)["donor"]])
            )

        return bind_once(
            F.filter(_numbers(self.bins), lambda number: minima[number].isNotNull()),
            lambda filled: transform(
                minima, lambda own, number: value_for(own, number, filled)
            ),
        )

    def _pack(self, values: Column) -> Column:
        """Values are hashed with their bin's number, so that bins with one donor agree by chance independently."""
        per_word = _WORD_BITS // self.bits
        mask = (1 << self.bits) - 1

        def digits(word: Column) -> Column:
            packed = aggregate(
                sequence(word * per_word, word * per_word + (per_word - 1)),
                lit(0).cast("long"),
                lambda bits, at: shiftleft(bits, self.bits).bitwiseOR(
                    xxhash64(at, values[at]).bitwiseAND(mask)
                ),
            )
            return lpad(F.hex(packed), _WORD_DIGITS, "0")

        return lower(array_join(transform(self._word_numbers, digits), ""))

    def _unpack(self, fingerprint: Column) -> Column:
        return transform(
            self._word_numbers,
            lambda word: conv(
                substring(fingerprint, word * _WORD_DIGITS + 1, _WORD_DIGITS), 16, 10
            ).cast("long"),
        )

    @property
    def _word_numbers(self) -> Column:
        return _numbers(self.bins * self.bits // _WORD_BITS)


def _numbers(count: int) -> Column:
    return sequence(lit(0), lit(count - 1))
