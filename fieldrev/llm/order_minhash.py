"""Order MinHash fingerprints of texts, with DataFrame functions only.

A text becomes the set of its word k-mers, each numbered by occurrence, so
repeats count.  Every k-mer is hashed once onto a ring.  Each of the
fingerprint's positions starts at its own point of the ring and takes the
next two k-mers from there, lists them in the order in which the text has
them, and hashes that pair.  Two texts agree in a position only if they
share the k-mers and their order, so the share of equal positions follows
the edit distance rather than the plain overlap of words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldrev.llm.common import words_of

#: Positions of a fingerprint, and hexadecimal digits of each.
POSITIONS, DIGITS = 64, 4

# A k-mer is one long: its hash above, its place in the text in the low 28 bits.
_PLACE_BITS = 28
_PLACES = (1 << _PLACE_BITS) - 1
_HASHES = (1 << 63) - 1 - _PLACES
_ARC_BITS = 63 - 6


def _at(array: str, i: Column) -> Column:
    return F.get(F.col(array), i)


def _run_starts(array: str, group) -> Column:
    """Indexes at which ``group`` of a sorted array's element differs from the element before."""
    indexes = F.sequence(F.lit(0), F.size(array) - 1)
    return F.filter(indexes, lambda i: (i == 0) | (group(_at(array, i)) != group(_at(array, i - 1))))


def add_fingerprint(df: DataFrame, text: str, to: str = "fingerprint", k: int = 2) -> DataFrame:
    """Add column ``to``: the Order MinHash of ``text`` as ``POSITIONS * DIGITS`` hexadecimal digits.

    Equal texts get equal fingerprints.  A text of fewer than ``k`` words is
    one k-mer; one without words, or null, gets all zeros.
    """
    kept = [c for c in df.columns if c != to]
    words = df.withColumn("_words", words_of(F.col(text)))
    count = F.greatest(F.size("_words") - (k - 1), F.least(F.size("_words"), F.lit(1)))
    kmers = words.withColumn(
        "_kmers",
        F.when(
            count > 0,
            F.sort_array(
                F.transform(
                    F.sequence(F.lit(0), count - 1),
                    lambda i: F.xxhash64(*[_at("_words", i + j) for j in range(k)])
                    .bitwiseAND(F.lit(_HASHES))
                    .bitwiseOR(i.cast("long")),
                )
            ),
        ),
    ).drop("_words")
    starts = kmers.withColumn("_runs", _run_starts("_kmers", lambda x: x.bitwiseAND(F.lit(_HASHES))))
    # Equal k-mers stand together in text order: their number within the run is their occurrence.
    run_end = lambda r: F.coalesce(_at("_runs", r + 1), F.size("_kmers"))
    ring = starts.withColumn(
        "_ring",
        F.sort_array(
            F.flatten(
                F.transform(
                    "_runs",
                    lambda start, r: F.transform(
                        F.slice("_kmers", start + 1, run_end(r) - start),
                        lambda x, n: F.xxhash64(x.bitwiseAND(F.lit(_HASHES)), n)
                        .bitwiseAND(F.lit(_HASHES))
                        .bitwiseOR(x.bitwiseAND(F.lit(_PLACES))),
                    ),
                )
            )
        ),
    ).drop("_kmers", "_runs")
    arc = lambda x: F.shiftright(x, _ARC_BITS).cast("int")
    arcs = ring.withColumn("_arcs", _run_starts("_ring", arc))

    def digits(i: Column) -> Column:
        a, b = _at("_ring", i), _at("_ring", (i + 1) % F.size("_ring"))
        in_order = a.bitwiseAND(F.lit(_PLACES)) <= b.bitwiseAND(F.lit(_PLACES))
        hashed = F.xxhash64(
            F.when(in_order, a).otherwise(b).bitwiseAND(F.lit(_HASHES)),
            F.when(in_order, b).otherwise(a).bitwiseAND(F.lit(_HASHES)),
        )
        return F.lower(F.right(F.lpad(F.hex(hashed), 16, "0"), F.lit(DIGITS)))

    # An arc without k-mers takes those of the next arc that has some; past the last one the ring goes on at its start.
    first = lambda r: arc(_at("_ring", _at("_arcs", r)))
    parts = F.transform(
        "_arcs",
        lambda i, r: F.repeat(digits(i), F.when(r == 0, first(r) + 1).otherwise(first(r) - first(r - 1))),
    )
    rest = F.repeat(digits(F.lit(0)), F.lit(POSITIONS - 1) - first(F.size("_arcs") - 1))
    whole = F.concat(F.array_join(parts, ""), rest)
    return arcs.withColumn(to, F.coalesce(whole, F.lit("0" * POSITIONS * DIGITS))).select(*kept, to)


def likeness(a: Column, b: Column) -> Column:
    """Share of equal positions of two fingerprints, 0 to 1; null if one is null."""
    equal = F.filter(
        F.sequence(F.lit(0), F.lit(POSITIONS - 1)),
        lambda i: F.substr(a, i * DIGITS + 1, F.lit(DIGITS)) == F.substr(b, i * DIGITS + 1, F.lit(DIGITS)),
    )
    return F.when(a.isNotNull() & b.isNotNull(), F.size(equal) / F.lit(float(POSITIONS)))
