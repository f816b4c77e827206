"""Finding, combining and masking spans of a text with built-in expressions.

A span is a struct of `start`, `rank`, `end`, `kind` and `value`. Offsets count code points from 0 and
the end is exclusive. Arrays of spans are sorted by start, then by the rank of their kind. No function
here takes more than n log n steps for a text with n spans.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    concat,
    exists,
    floor,
    get,
    greatest,
    length,
    lit,
    log2,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from vitrine.functions.arrays import evaluate_once
from vitrine.llm.corpus import matches

MASK = "[REDACTED]"


@dataclass(frozen=True)
class Detector:
    """A kind of span: the leftmost, non-overlapping matches of a pattern, less those that fail a check."""

    kind: str
    pattern: str
    accepts: Callable[[Column], Column] = lambda value: lit(True)


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each value combined with all before it, in passes that double their reach."""

    def widen(partial: Column, reach: Column) -> Column:
        return transform(
            partial,
            lambda one, i: when(i >= reach, combine(partial[i - reach], one)).otherwise(
                one
            ),
        )

    def scan(items: Column) -> Column:
        passes = sequence(lit(0), floor(log2(greatest(size(items), lit(1)))))
        return aggregate(
            transform(passes, lambda number: F.pow(2, number).cast("int")), items, widen
        )

    return evaluate_once(values, scan)


def _detect_spans(text: Column, detector: Detector, rank: int) -> Column:
    def span(value: Column, end: Column) -> Column:
        fields = {
            "start": end - length(value),
            "rank": lit(rank),
            "end": end,
            "kind": lit(detector.kind),
        }
        return struct(
            *(field.alias(name) for name, field in fields.items()), value.alias("value")
        )

    def locate(values: Column) -> Column:
        gaps = F.slice(F.split(text, detector.pattern), 1, size(values))
        ends = running(
            zip_with(gaps, values, lambda gap, value: length(gap) + length(value)), add
        )
        accepted = F.filter(
            zip_with(values, ends, span), lambda found: detector.accepts(found["value"])
        )
        return when(
            exists(values, lambda value: detector.accepts(value)), accepted
        ).otherwise(array())

    return evaluate_once(matches(text, detector.pattern), locate)


def find_spans(
    text: Column, detectors: Sequence[Detector], otherwise: Detector
) -> Column:
    """All spans of the detectors, and those of `otherwise` that lie within none of them."""
    found = concat(
        *(
            _detect_spans(text, detector, rank)
            for rank, detector in enumerate([*detectors, otherwise])
        )
    )
    keyed = transform(
        found, lambda span: struct(span["start"], -span["end"], span.alias("span"))
    )

    def drop_enclosed(spans: Column) -> Column:
        def kept(reach: Column) -> Column:
            return F.filter(
                spans,
                lambda span, i: (span["kind"] != otherwise.kind)
                | (i == 0)
                | (span["end"] > get(reach, i - 1)),
            )

        return evaluate_once(running(spans["end"], greatest), kept)

    return sort_array(evaluate_once(sort_array(keyed)["span"], drop_enclosed))


def merge_ranges(spans: Column) -> Column:
    """The maximal (`start`, `end`) ranges that spans, sorted by start, cover together."""

    def merged(starts: Column, reach: Column) -> Column:
        firsts = F.filter(
            starts, lambda start, i: (i == 0) | (start > get(reach, i - 1))
        )
        lasts = F.filter(
            reach, lambda end, i: coalesce(get(starts, i + 1) > end, lit(True))
        )
        return zip_with(
            firsts,
            lasts,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    reaches = running(spans["end"], greatest)
    return evaluate_once(
        spans["start"],
        lambda starts: evaluate_once(reaches, lambda reach: merged(starts, reach)),
    )


def cut(characters: Column, start: Column, end: Column) -> Column:
    """A range of a text that was split into characters. Unlike `substring`, it need not walk to `start`."""
    return array_join(F.slice(characters, start + 1, end - start), "")


def redact(text: Column, spans: Column, mask: str = MASK) -> Column:
    """The text with one mask in place of each stretch that the spans cover."""

    def masked(ranges: Column, characters: Column) -> Column:
        starts = array_prepend(ranges["end"], 0)
        ends = array_append(ranges["start"], size(characters))
        return array_join(
            zip_with(starts, ends, lambda start, end: cut(characters, start, end)), mask
        )

    def apply(found: Column) -> Column:
        changed = evaluate_once(
            merge_ranges(found),
            lambda ranges: evaluate_once(
                F.split(text, ""), lambda split: masked(ranges, split)
            ),
        )
        return when(size(found) > 0, changed).otherwise(text)

    return evaluate_once(spans, apply)
