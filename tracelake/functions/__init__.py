"""Column-level helpers shared by every operator.

Each function takes and returns a ``Column`` built only from Spark's own
expressions, so everything stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator placed between two activity names when a transition is shown as text.
TRANSITION_SEPARATOR = " ➡️ "

# A decimal number with a point separator, an optional sign and an optional exponent.
_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c) -> Column:
    """Removes white space (spaces, tabs, line breaks) around a text."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def is_number_text(c) -> Column:
    """True when the trimmed text is a plain decimal number (NaN, commas and suffixes are not)."""
    return strip_space(c).rlike(_NUMBER_PATTERN)


def coerce_numeric(c) -> Column:
    """Reads amount text as a double; empty, NaN, comma-separated or suffixed text gives null.

    Works on text and on numeric columns alike; a numeric NaN also becomes null.
    """
    text = strip_space(_col(c).cast("string"))
    value = F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))
    return F.nanvl(value, F.lit(None).cast("double"))


def fill_missing(c, value=0) -> Column:
    """Replaces null by a constant."""
    return F.coalesce(_col(c), F.lit(value))


def epoch_micros(c) -> Column:
    """Microseconds since the epoch of a timestamp; null stays null."""
    return F.unix_micros(_col(c))


def days_between(start, end) -> Column:
    """Elapsed days from start to end, with the fraction kept; null if either is null.

    Subtracts epoch microseconds, so clock changes never distort a gap.
    """
    return (epoch_micros(end) - epoch_micros(start)) / F.lit(float(MICROS_PER_DAY))


def transition_name(a, b, sep: str = TRANSITION_SEPARATOR) -> Column:
    """Joins two activity names with the arrow separator; null if either is null."""
    return F.concat(_col(a), F.lit(sep), _col(b))


def pad_sequence(arr, k: int, value: int = 0) -> Column:
    """Pads an array on the right with ``value`` and cuts it to exactly k elements."""
    return F.slice(F.concat(_col(arr), F.array_repeat(F.lit(value), k)), 1, k)


def sigmoid(logit) -> Column:
    """Turns a logit into a probability."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-_col(logit)))


def threshold_label(p, cut: float = 0.5, strict: bool = False) -> Column:
    """1 when the probability reaches the cut (or exceeds it when ``strict``), else 0."""
    cond = (_col(p) > F.lit(cut)) if strict else (_col(p) >= F.lit(cut))
    return F.when(_col(p).isNull(), F.lit(None).cast("int")).otherwise(cond.cast("int"))


def synthetic_case_id(i) -> Column:
    """``SYNTH_1``, ``SYNTH_2`` ... from a 0-based index."""
    return F.format_string("SYNTH_%d", _col(i) + F.lit(1))


def seeded_hash(seed: int, purpose: str, key) -> Column:
    """Reproducible pseudo-random 32-bit number for a key.

    The first eight hex digits of ``md5("<seed>:<purpose>:<key>")`` as a bigint. It depends
    only on the key, never on partitioning, so samples and splits repeat exactly.
    """
    text = F.concat(F.lit(f"{seed}:{purpose}:"), _col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def seeded_uniform(seed: int, purpose: str, key) -> Column:
    """A reproducible draw in [0, 1) for a key, from :func:`seeded_hash`."""
    return seeded_hash(seed, purpose, key) / F.lit(float(2**32))
