"""Secret scanning for known credential formats and high-entropy strings.

Uses only built-in expressions and requires no shuffle.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    concat,
    exists,
    least,
    length,
    lit,
    overlay,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)

from vitrine.functions.arrays import evaluate_once
from vitrine.llm.corpus import matches, text_or_empty
from vitrine.llm.spans import Detector, find_spans, redact

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]+)"""

SECRET_DETECTORS = (
    Detector(
        "assign",
        _ASSIGNMENT_PATTERN,
        lambda value: length(regexp_extract(value, _ASSIGNMENT_PATTERN, 2)) >= 6,
    ),
    Detector("access", "AKIA[A-Z0-9]{16,}"),
    Detector("hex", "[0-9a-f]{24,}"),
)


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet and the entropy threshold, in bits per character, at which a window counts as random."""

    characters: str
    min_entropy: float


# Hex, base32 and base64. Each threshold is about two standard deviations below the mean for 20 random characters.
CHARACTER_CLASSES = (
    CharacterClass("0-9A-Fa-f", 3.0),
    CharacterClass("A-Z2-7", 3.45),
    CharacterClass("A-Za-z0-9+/_-", 3.75),
)

ALLOW_LIST = (
    # Plain words and numbers, alone or joined into paths and slugs.
    r"^[-_/+]*+(?:(?:[A-Z]?[a-z]++|[A-Z]++|[0-9]++)(?:[-_/+=]++|$))++$",
    # Identifiers in camel case.
    r"^[A-Za-z][a-z]++(?:[A-Z][a-z]{2,}+)++$",
    # UUIDs.
    r"(?i)^[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    # Published integrity digests.
    r"^sha(?:1|256|384|512)-",
    # Placeholders and sequential characters.
    r"(?i)example|placeholder|changeme|abcdefgh|01234567",
)

_ASCII_CODES = 127
_FILLER = 1


@dataclass(frozen=True)
class EntropyRules:
    """Flags a candidate string as a secret if it has a high-entropy window and matches no `allow_list` pattern."""

    window: int = 20
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allow_list: Sequence[str] = ALLOW_LIST

    def accepts(self, candidate: Column) -> Column:
        def has_high_entropy(alphabet: CharacterClass) -> Column:
            substrings = matches(
                candidate, f"[{alphabet.characters}]{{{self.window},}}"
            )
            return exists(
                substrings,
                lambda text: max_window_entropy(text, self.window)
                >= alphabet.min_entropy,
            )

        is_allowed = reduce(or_, map(candidate.rlike, self.allow_list), lit(False))
        return ~is_allowed & reduce(
            or_, map(has_high_entropy, self.classes), lit(False)
        )


def max_window_entropy(text: Column, window: int) -> Column:
    """Return the maximum sliding-window Shannon entropy of an ASCII string in bits per character; null if too short.

    The entropy is log2(window) - mass / window, where mass is the sum of c * log2(c) over the character counts c.
    Each step changes two counts, and so two terms. The counts are stored as the characters of a string,
    which Spark can update at one position without looping over it. The window initially contains only padding.
    """
    if not 2 <= window <= _ASCII_CODES:
        raise ValueError(f"window must be between 2 and {_ASCII_CODES}")
    mass_by_count = [0.0, *(count * math.log2(count) for count in range(1, window + 1))]
    mass_deltas = lit(
        [current - previous for previous, current in pairwise(mass_by_count)]
    )

    def build_state(counts: Column, mass: Column, min_mass: Column) -> Column:
        return struct(
            counts.alias("counts"), mass.alias("mass"), min_mass.alias("lowest")
        )

    def slide_window(
        state: Column, incoming: Column, outgoing: Column, is_full: Column
    ) -> Column:
        n_incoming, n_outgoing = (
            F.ascii(substring(state["counts"], code, 1))
            for code in (incoming, outgoing)
        )
        counts = overlay(state["counts"], F.char(n_incoming + 1), incoming)
        counts = overlay(counts, F.char(n_outgoing - 1), outgoing)
        mass = state["mass"] + mass_deltas[n_incoming] - mass_deltas[n_outgoing - 1]
        next_state = build_state(
            counts, mass, when(is_full, least(state["lowest"], mass))
        )
        return when(incoming == outgoing, state).otherwise(next_state)

    def scan_windows(codes: Column) -> Column:
        initial_state = build_state(
            lit(chr(window).ljust(_ASCII_CODES, "\0")),
            lit(mass_by_count[-1]),
            lit(None).cast("double"),
        )
        offsets = sequence(lit(0), size(codes) - window - 1)
        return aggregate(
            offsets,
            initial_state,
            lambda acc, i: slide_window(
                acc, codes[i + window], codes[i], i >= window - 1
            ),
        )

    padded_codes = concat(
        array_repeat(lit(_FILLER), window),
        transform(split(text, ""), lambda char: F.ascii(char)),
    )
    return when(
        length(text) >= window,
        math.log2(window)
        - evaluate_once(padded_codes, scan_windows)["lowest"] / window,
    )


def _find_secret_spans(rules: EntropyRules) -> Column:
    entropy_detector = Detector(
        "entropy", f"[A-Za-z0-9+/_-]{{{rules.window},}}={{0,2}}", rules.accepts
    )
    return find_spans(text_or_empty(), SECRET_DETECTORS, otherwise=entropy_detector)


def scan_secrets(docs_df: DataFrame, rules: EntropyRules = EntropyRules()) -> DataFrame:
    """Add a `secrets` column with spans for known formats, and `entropy` spans for high-entropy strings outside them.

    The allow-list never suppresses a known format. Each row is scanned independently and in full, so null ids
    and duplicate rows need no special handling, and empty input returns no rows. A null or empty text has no spans.
    Spans with the same start are ordered by kind. Other columns are preserved; an existing `secrets` is replaced.
    """
    return docs_df.withColumn("secrets", _find_secret_spans(rules))


def redact_secrets(
    docs_df: DataFrame, rules: EntropyRules = EntropyRules()
) -> DataFrame:
    """Redact `scan_secrets` spans in `text`, preserving all rows, other columns and clean or null texts."""
    return docs_df.withColumn(
        "text", redact(col("text").cast("string"), _find_secret_spans(rules))
    )
