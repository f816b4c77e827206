"""Personal data (PII) detection using validated formats, plus further identifiers discovered from their context.

The validated matches seed a graph of lexical patterns and the identifiers seen in them, which is scored
iteratively following Agichtein and Gravano, "Snowball" (2000). If nearly all values after "call me at" are phone
numbers, the rest are assumed to be too, whatever their format. The graph stores hashes, never raw identifiers.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    forall,
    greatest,
    inline,
    length,
    lit,
    lower,
    max_by,
    product,
    regexp_replace,
    regexp_substr,
    reverse,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    try_element_at,
    unhex,
    when,
)

from vitrine.functions.arrays import evaluate_once
from vitrine.llm.corpus import matches, row_key, text_or_empty
from vitrine.llm.spans import Detector, cut, find_spans, redact
from vitrine.operators.joins import broadcast_if_small, broadcast_or_skew_join
from vitrine.operators.rows import keep_last, union_by_name
from vitrine.sources.scratch import Workspace, working_table

_CONTEXT_CHARACTERS = 48


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def compute_luhn_term(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 1, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    terms = transform(split(reverse(_extract_digits(value)), ""), compute_luhn_term)
    checksum = aggregate(terms, lit(0), lambda acc, term: acc + term)
    return length(_extract_digits(value)).between(12, 19) & (checksum % 10 == 0)


# Lookbehinds and possessive quantifiers don't change the matches. They keep time linear and the stack flat on long runs.
SEED_DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    Detector("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip_address),
    Detector("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    Detector(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(9, 15),
    ),
)

# Anything that could be an identifier: groups of digits, or one token with a digit or an at sign.
_CANDIDATE_DETECTOR = Detector(
    "candidate",
    r"(?<![\w@%+.-])(?:[+(]?[0-9][\x20().0-9-]{4,30}[0-9](?![\w@])|[A-Za-z_%+.-]*+[0-9@](?:[.-]?[\w@%+]++)*+)",
    lambda value: length(value) >= 6,
)


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for discovering identifiers by bootstrapping.

    A pattern's confidence in a kind is the summed confidence of its distinct identifiers of that kind,
    divided by its total identifier count plus the smoothing term `doubt`. It is trusted at `min_confidence` or above.
    """

    rounds: int = 3
    min_confidence: float = 0.7
    doubt: float = 2.0


def _extract_context_patterns(characters: Column, span: Column) -> Column:
    """Return a mention's lexical patterns: the preceding word, the two preceding words, and one word on each side."""
    left_context = cut(
        characters, greatest(span["start"] - _CONTEXT_CHARACTERS, lit(0)), span["start"]
    )
    right_context = cut(characters, span["end"], span["end"] + _CONTEXT_CHARACTERS)
    next_word = regexp_substr(lower(right_context), lit(r"\p{L}+"))

    def build_patterns(words: Column) -> Column:
        last, second_last = (try_element_at(words, lit(-offset)) for offset in (1, 2))
        base_pattern = concat(last, lit(" _"))
        return array(
            base_pattern,
            concat(second_last, lit(" "), base_pattern),
            concat(base_pattern, lit(" "), next_word),
        )

    return array_compact(
        evaluate_once(matches(lower(left_context), r"\p{L}+"), build_patterns)
    )


def _extract_mentions(text: Column) -> Column:
    def build_mention(characters: Column, span: Column) -> Column:
        value_hash = unhex(sha2(span["value"], 256)).alias("instance")
        return struct(
            span.dropFields("value").alias("span"),
            value_hash,
            _extract_context_patterns(characters, span).alias("patterns"),
        )

    def build_mentions(spans: Column) -> Column:
        characters = when(size(spans) > 0, split(text, ""))
        return evaluate_once(
            characters,
            lambda chars: transform(spans, lambda span: build_mention(chars, span)),
        )

    return evaluate_once(
        find_spans(text, SEED_DETECTORS, otherwise=_CANDIDATE_DETECTOR), build_mentions
    )


def _select_trusted_patterns(
    edges_df: DataFrame, known_df: DataFrame, config: BootstrapConfig
) -> DataFrame:
    labelled_edges_df = broadcast_or_skew_join(
        edges_df, known_df, ["instance"], "left", spread_by=["pattern"]
    )
    support_df = labelled_edges_df.groupBy("pattern", "kind").agg(
        count("*").alias("n"), F.sum("confidence").alias("support")
    )
    confidence = F.round(F.max("support") / (F.sum("n") + config.doubt), 9)
    patterns_df = support_df.groupBy("pattern").agg(
        max_by("kind", struct("support", "kind")).alias("kind"),
        confidence.alias("confidence"),
    )
    return patterns_df.filter(col("confidence") >= config.min_confidence)


def _bootstrap_identifiers(
    mentions_df: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return the `kind` and `confidence` of each `instance` that is a seed or occurs in a trusted pattern."""
    workspace = Workspace(mentions_df.sparkSession)
    edges_df = workspace.table(
        mentions_df.select(explode("patterns").alias("pattern"), "instance").distinct()
    )
    validated_groups = mentions_df.filter(
        col("span.kind") != _CANDIDATE_DETECTOR.kind
    ).groupBy("instance")
    known_df = seeds_df = workspace.table(
        validated_groups.agg(
            F.min("span.kind").alias("kind"), lit(1.0).alias("confidence")
        )
    )
    n_known = known_df.count()
    for _ in range(config.rounds):
        trusted_df = workspace.table(
            _select_trusted_patterns(edges_df, known_df, config)
        )
        matched_df = broadcast_or_skew_join(
            edges_df, trusted_df, ["pattern"], "inner", spread_by=["instance"]
        )
        discovered_df = matched_df.groupBy("instance", "kind").agg(
            (1 - product(1 - col("confidence"))).alias("confidence")
        )
        known_df = workspace.table(
            keep_last(
                union_by_name([seeds_df, discovered_df]),
                ["instance"],
                ["confidence", "kind"],
            )
        )
        workspace.keep_only(edges_df, seeds_df, known_df)
        n_previous, n_known = n_known, known_df.count()
        if n_known == n_previous:
            break
    workspace.keep_only(known_df)
    return known_df


def find_personal_data(
    docs_df: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return `doc_id`, `row_key` and personal data `spans` of (`start`, `rank`, `end`, `kind`) for each input row.

    Validated matches have the kinds of `SEED_DETECTORS`. A discovered identifier has the kind
    `likely_<kind>` wherever it occurs; confidence ties resolve to the alphabetically last kind.

    Texts are read once, in full, and never shuffled. A null or empty text has no spans. Null ids and duplicate
    rows are preserved, and duplicates add no evidence. Empty input returns no rows, and other columns
    are ignored.
    """
    scanned_df = Workspace(docs_df.sparkSession).table(
        docs_df.select(row_key(), _extract_mentions(text_or_empty()).alias("mentions"))
    )
    mentions_df = scanned_df.select("row_key", inline("mentions"))
    candidates_df = mentions_df.filter(col("span.kind") == _CANDIDATE_DETECTOR.kind)
    classified_df = broadcast_or_skew_join(
        candidates_df,
        _bootstrap_identifiers(mentions_df, config),
        ["instance"],
        "inner",
        ["row_key"],
    )
    discovered_span = col("span").withField("kind", concat(lit("likely_"), "kind"))
    discovered_df = classified_df.groupBy("row_key").agg(
        collect_set(discovered_span).alias("discovered")
    )

    validated_spans = F.filter(
        "mentions.span", lambda span: span["kind"] != _CANDIDATE_DETECTOR.kind
    )
    spans = sort_array(concat(validated_spans, coalesce("discovered", array())))
    return scanned_df.join(discovered_df, "row_key", "left").select(
        "row_key.doc_id", "row_key", spans.alias("spans")
    )


def redact_personal_data(
    docs_df: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Redact `find_personal_data` spans in `text`, preserving all rows, other columns and clean or null texts."""
    spans_df = (
        find_personal_data(docs_df, config)
        .filter(size("spans") > 0)
        .select("row_key", "spans")
        .distinct()
    )
    spans_df = broadcast_if_small(working_table(spans_df))
    joined_df = docs_df.join(spans_df, row_key() == spans_df["row_key"], "left")
    redacted_df = joined_df.withColumn(
        "text", redact(col("text").cast("string"), spans_df["spans"])
    )
    return redacted_df.drop(spans_df["row_key"], spans_df["spans"])
