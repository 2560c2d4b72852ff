"""Document fingerprints from prefix polynomial hashes.

The prefix array of a text holds, for each length, the polynomial hash of that prefix under two
prime moduli. The difference of two entries is the hash of the span between them, so equal spans are
recognised wherever they stand, and the longest common extension of two positions is found by
binary search. A fingerprint keeps the length, the hash of the whole text, the hashes of up to
``MARKS`` evenly spaced prefixes and suffixes, and a sample of spans from the whole text: it is cut where a
few neighbouring characters ask for it, so equal passages are cut alike wherever they stand, and the
``SPANS`` smallest hashes stay. Two fingerprints tell how much of the longer text the two have in common.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from orefleet.functions.tasks import ship_by_value

ship_by_value(__name__)

#: Prime moduli below 2**31, whose products fit into 64 bits, and the base of the polynomial.
PRIMES = (2147483647, 2147483629)
BASE = 1000003
#: Most prefixes and suffixes that a fingerprint keeps; spacing is a power of two.
MARKS = 32
#: Spans that a fingerprint keeps, and their mean length in characters.
SPANS, SPAN_CHARS = 32, 16
#: What is taken off the estimated share of common spans, so that chance does not make texts alike.
ERROR = 0.1
#: Characters hashed at a time, which bounds the memory that a long text takes.
CHUNK = 1 << 20


class Powers:
    """Powers of a base under one prime, extended as longer texts come."""

    def __init__(self, base: int, prime: int):
        self.prime = np.uint64(prime)
        self.base = base
        self.known = np.ones(1, np.uint64)

    def upto(self, count: int) -> np.ndarray:
        while len(self.known) < count:
            step = np.uint64(pow(self.base, len(self.known), int(self.prime)))
            self.known = np.concatenate([self.known, self.known * step % self.prime])
        return self.known[:count]


_POWERS = [(Powers(BASE, p), Powers(pow(BASE, -1, p), p)) for p in PRIMES]
#: Powers of the inverse base in steps of ``STEP``; with the single ones below that, they give any power.
STEP = 1 << 12
_STEPS = [Powers(pow(BASE, -STEP, p), p) for p in PRIMES]


class PrefixHashes:
    """Prefix arrays of a text, which answer questions about any of its spans."""

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        self.codes, self.length = codes, len(codes)
        self.sums = [np.zeros(self.length + 1, np.uint64) for _ in PRIMES]
        for (powers, _), sums in zip(_POWERS, self.sums):
            for start in range(0, self.length, CHUNK):
                part = codes[start : start + CHUNK].astype(np.uint64) + np.uint64(1)
                part *= powers.upto(len(part))
                part %= powers.prime
                np.cumsum(part, out=part)
                part %= powers.prime
                shift = np.uint64(pow(BASE, start, int(powers.prime)))
                part = (part * shift + sums[start]) % powers.prime
                sums[start + 1 : start + 1 + len(part)] = part

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the spans between code points ``starts`` and ``ends``; equal spans agree."""
        both = []
        for (_, inverse), steps, sums in zip(_POWERS, _STEPS, self.sums):
            p, far = inverse.prime, self.length // STEP + 1
            shift = inverse.upto(STEP)[starts % STEP] * steps.upto(far)[starts // STEP] % p
            both.append((sums[ends] + p - sums[starts]) % p * shift % p)
        return both[0] << np.uint64(31) | both[1]

    def cuts(self) -> np.ndarray:
        """Where the text is cut: its ends, and behind every four characters that ask for it."""
        c = self.codes
        mixed = ((c[:-3] * np.uint32(31) + c[1:-2]) * np.uint32(31) + c[2:-1]) * np.uint32(31) + c[3:]
        mixed *= np.uint32(0x9E3779B1)
        chosen = np.flatnonzero(mixed >> np.uint32(32 - SPAN_CHARS.bit_length() + 1) == 0) + 4
        return np.unique(np.concatenate([[0], chosen, [self.length]]))

    def extension(self, start: int, other: PrefixHashes, at: int) -> int:
        """Length of the longest common extension from ``start`` here and ``at`` in ``other``."""
        low, high = 0, min(self.length - start, other.length - at)
        while low < high:
            middle = (low + high + 1) // 2
            here = self.spans(np.array([start]), np.array([start + middle]))
            if here[0] == other.spans(np.array([at]), np.array([at + middle]))[0]:
                low = middle
            else:
                high = middle - 1
        return low


def spacing(length: int) -> int:
    """Distance of the marks in a text of this length: at most ``MARKS`` of them fit."""
    return 1 << max(0, (max(length, 1) // MARKS).bit_length() - (length < MARKS))


def fingerprint(text: str) -> str:
    """``length:whole:prefixes:suffixes:number of different spans:spans``, hashes in hex. Marks are cut to
    24 bits each, and spans to 32."""
    hashes = PrefixHashes(text)
    n = hashes.length
    marks = np.arange(spacing(n), n + 1, spacing(n))
    zero = np.zeros(len(marks), np.int64)
    whole = hashes.spans(np.array([0]), np.array([n]))[0]
    heads = hashes.spans(zero, marks) & np.uint64(0xFFFFFF)
    tails = hashes.spans(n - marks, zero + n) & np.uint64(0xFFFFFF)
    cuts = hashes.cuts()
    spans = hashes.spans(cuts[:-1], cuts[1:]) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
    spans = np.unique(spans)
    marks = ":".join("".join(f"{h:06x}" for h in x) for x in (heads, tails))
    return f"{n}:{whole:016x}:{marks}:{len(spans)}:" + "".join(f"{h:08x}" for h in spans[:SPANS])


def _common(one: str, other: str, step_one: int, step_other: int, step: int) -> int:
    """Longest common mark of two mark lists, by binary search, in characters."""
    low, high = 0, min(len(one) // 6 * step_one, len(other) // 6 * step_other) // step
    while low < high:
        middle = (low + high + 1) // 2
        i, j = middle * step // step_one * 6, middle * step // step_other * 6
        if one[i - 6 : i] == other[j - 6 : j]:
            low = middle
        else:
            high = middle - 1
    return low * step


def _same_spans(one: str, other: str) -> float:
    """Share of the spans of two texts that both hold, from the smallest ones of their union."""
    sets = [{x[i : i + 8] for i in range(0, len(x), 8)} for x in (one, other)]
    union = sorted(sets[0] | sets[1])[:SPANS]
    return sum(x in sets[0] and x in sets[1] for x in union) / max(len(union), 1)


def likeness(one: str, other: str) -> float:
    """How much of the longer text the two have in common, from 0 to 1.

    The figure is the greater of two: the common beginning and end, exact up to ``2 / MARKS``, and an
    estimate from the sampled spans, which finds common passages anywhere and is rather too low than too
    high. Equal texts give 1.
    """
    if one == other:
        return 1.0
    n, _, heads, tails, count, spans = one.split(":")
    m, _, other_heads, other_tails, other_count, other_spans = other.split(":")
    n, m, count, other_count = int(n), int(m), int(count), int(other_count)
    steps = spacing(n), spacing(m), max(spacing(n), spacing(m))
    ends = _common(heads, other_heads, *steps) + _common(tails, other_tails, *steps)
    same = max(0.0, _same_spans(spans, other_spans) - ERROR)
    # A span that repeats, or a long run without a cut, counts once.
    chars = min(n / max(count, 1), m / max(other_count, 1))
    passages = same / (1 + same) * (count + other_count) * chars
    return min(max(ends, passages), min(n, m)) / max(n, m, 1)


@F.pandas_udf(StringType())
def fingerprint_of(text: pd.Series) -> pd.Series:
    """Fingerprint of a text column; a null text counts as empty."""
    return text.fillna("").map(fingerprint)


@F.pandas_udf(DoubleType())
def likeness_of(one: pd.Series, other: pd.Series) -> pd.Series:
    """Likeness of two fingerprint columns; null where either is null."""
    return pd.Series(
        [likeness(a, b) if a is not None and b is not None else None for a, b in zip(one, other)],
        dtype="float64",
    )
