"""Document fingerprints by winnowing.

Every run of ``k`` words has a hash; of each ``window`` consecutive hashes the
smallest is kept, the rightmost of equal ones.  Any passage of at least
``window + k - 1`` words that two texts share therefore leaves a common hash in
both, and no shared passage of fewer than ``k`` words does.  At both ends of a text
shorter windows count too, down to a single run, so ``k`` common words at the
beginning or at the end suffice and short texts keep several hashes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.expressions import computed_once

GRAM_WORDS = 2
WINDOW = 8
_PLACES = 2**31
_SPACE = r"\t-\r "
#: Thai to Burmese, Khmer, Chinese, Japanese and Yi: scripts that put no spaces between words.
_UNSPACED = r"\u0E00-\u109F\u1780-\u17FF\u2E80-\uA4CF\uF900-\uFAFF\uFF66-\uFF9F\x{20000}-\x{3FFFF}"
_BETWEEN_WORDS = rf"[{_SPACE}]+|(?<=[{_UNSPACED}])(?=[^{_SPACE}])|(?<=[^{_SPACE}])(?=[{_UNSPACED}])"


def _marked_runs(words: Column, k: int) -> Column:
    """For each run of ``k`` words its hash and place in one number (see :func:`winnow`)."""

    def runs(hashes: Column) -> Column:
        def marked(place: Column) -> Column:
            run = F.xxhash64(*[F.get(hashes, place + i) for i in range(k)])
            return F.shiftrightunsigned(run, 32) * F.lit(_PLACES) + (F.lit(_PLACES - 1) - place)

        return F.transform(F.sequence(F.lit(0), F.greatest(F.size(hashes) - k, F.lit(0))), marked)

    return computed_once(F.transform(words, lambda word: F.xxhash64(word)), runs)


def _widened(reach: int) -> Callable[[Column], Column]:
    """Doubles the stretch of ``reach`` runs whose minimum each element holds."""

    def widen(runs: Column) -> Column:
        return F.zip_with(runs, F.slice(runs, F.lit(reach + 1), F.lit(2**30)), lambda a, b: F.least(a, b))

    return widen


def winnow(text: Column, k: int = GRAM_WORDS, window: int = WINDOW) -> Column:
    """The fingerprint of a text: an array of ``hash * 2**31 + mark`` in text order.

    ``hash`` has 32 bits.  ``mark`` is ``2**31 - 1`` less the place of the run's first
    word, so of two numbers the smaller has the smaller hash or, if these are
    equal, stands further right.  Words are parted by ASCII white space; in scripts
    written without spaces each character is a word.  A text of fewer than ``k``
    words is one run, and so is an empty or null text.  ``window`` is a power of two.
    """
    runs = _marked_runs(F.split(F.coalesce(text, F.lit("")), _BETWEEN_WORDS), k)
    # Nulls never are the least, so windows that reach over an end hold the runs inside.
    least = F.concat(F.array_repeat(F.lit(None).cast("long"), window - 1), runs)
    reach = 1
    while reach < window:
        least = computed_once(least, _widened(reach))
        reach *= 2
    return F.array_distinct(least)


def written(fingerprint: Column) -> Column:
    """A fingerprint as text: each hash in hexadecimal with the place of its first word."""

    def one(number: Column) -> Column:
        place = F.lit(_PLACES - 1) - F.pmod(number, F.lit(_PLACES))
        return F.concat(F.lower(F.hex(F.shiftright(number, 31))), F.lit("@"), place.cast("string"))

    return F.array_join(F.transform(fingerprint, one), " ")


def likeness(left: Column, right: Column) -> Column:
    """Shared hashes of two fingerprints as a share of all their hashes, from 0 to 1."""

    def hashes(fingerprint: Column) -> Column:
        return F.array_distinct(F.transform(fingerprint, lambda number: F.shiftright(number, 31)))

    def share(pair: Column) -> Column:
        common = F.size(F.array_intersect(pair["a"], pair["b"]))
        return common / (F.size(pair["a"]) + F.size(pair["b"]) - common)

    return computed_once(F.struct(hashes(left).alias("a"), hashes(right).alias("b")), share)


def compare_versions(versions: DataFrame) -> DataFrame:
    """How much an edit changes the fingerprints of documents.

    ``versions`` has ``doc_id, text``, its ``fingerprint``, the ``edited`` text and
    ``other``, the fingerprint of a different document to compare with.
    """
    prints = versions.select(
        "doc_id",
        F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
        F.sha2(F.coalesce("edited", F.lit("")), 256).alias("edited_sha256"),
        "fingerprint",
        winnow(F.col("edited")).alias("edited"),
        "other",
    )
    return prints.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        written(F.col("fingerprint")).alias("fingerprint"),
        written(F.col("edited")).alias("edited_fingerprint"),
        likeness(F.col("fingerprint"), F.col("edited")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("other")).alias("near_next"),
    )
