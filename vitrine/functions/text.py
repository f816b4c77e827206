"""Text cleaning functions for titles, opening hours, notices and HTML descriptions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    translate,
    trim,
    try_element_at,
)

from vitrine.functions.arrays import evaluate_once

# Character classes: whitespace (including the ideographic space) and decorative symbols.
_SPACE = r"[ \t\n\r\f\x0B\u3000]"
_ORNAMENTS = "▶◆◇■□●○★☆△▲▽▼◀►▷"

# Regex patterns for content to remove from stored text.
_MARKUP = r"<[^>]+>|&[a-z0-9#]+;"
_TITLE_TAG = rf"^{_SPACE}*[\[［【〔][^\]］】〕]*[\]］】〕]{_SPACE}*"
_REMARK = r"[\[［【〔(（][^\]］】〕)）]*[\]］】〕)）]"
_UP_TO_HOURS_HEADING = rf"(?s)^.*(?:관람시간|운영{_SPACE}*시간|관람일정){_SPACE}*[\[\]【】〔〕：:）]*{_SPACE}*"
_HOURS_BULLET = rf"(?:^|(?<!{_SPACE}){_SPACE}++)[-·*•,]+{_SPACE}*"
_HOURS_FOOTNOTE = rf"(?s){_SPACE}*※.*"
_HOURS_DECORATION = rf"[{_ORNAMENTS}\[\]【】〔〕（）｛｝［］]"
_NOTICE_HEADING = rf"(?i)^About{_SPACE}*[｜|]{_SPACE}*Exhibition"
_NOTICE_TAG = "［[^］]+］"
_NOTICE_DECORATION = f"[※{_ORNAMENTS}*·,：:]+"

# A cleaning step is a (pattern, replacement) pair or `_TRIM`. The Column and SQL implementations share these steps.
CleaningStep = tuple[str, str] | None
_TRIM = None
_COLLAPSE_WHITESPACE = [(_SPACE + "{2,}", " "), _TRIM]
_HTML_STEPS = [(_MARKUP, " ")]
TITLE_STEPS = [(_TITLE_TAG, "")]
HOURS_STEPS = [
    *_HTML_STEPS,
    (_UP_TO_HOURS_HEADING, ""),
    (_HOURS_BULLET, " "),
    *_COLLAPSE_WHITESPACE,
    (_HOURS_FOOTNOTE, ""),
    (_HOURS_DECORATION, " "),
    *_COLLAPSE_WHITESPACE,
]
NOTICE_STEPS = [
    *_HTML_STEPS,
    (_NOTICE_HEADING, " "),
    (_NOTICE_TAG, " "),
    (_NOTICE_DECORATION, " "),
    _TRIM,
]

# Parts of an HTML description: boilerplate headings and the opening hours line.
_DESCRIPTION_HEADINGS = ("[전시개요]", "[티켓사용 안내]")
_DESCRIPTION_HOURS = r"(?U)^관람시간\s*[:：]?\s*(.+)"
_STRIPPED_LINE = r"(?U)\S(?:\V*\S)?"


def non_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def _apply_cleaning_steps(text: Column, steps: Sequence[CleaningStep]) -> Column:
    for step in steps:
        text = trim(text) if step is _TRIM else regexp_replace(text, *step)
    return text


def cleaning_sql(text: str, steps: Sequence[CleaningStep]) -> str:
    """Build a SQL expression that applies the cleaning steps to the SQL expression `text`."""
    for step in steps:
        text = (
            f"trim({text})"
            if step is _TRIM
            else f"regexp_replace({text}, r'{step[0]}', '{step[1]}')"
        )
    return text


def strip_html(text: Column) -> Column:
    """Replace each HTML tag and entity with a space."""
    return _apply_cleaning_steps(text, _HTML_STEPS)


def clean_title(title: Column) -> Column:
    """Remove one leading bracketed tag, such as an early-bird label."""
    return _apply_cleaning_steps(title, TITLE_STEPS)


def strip_bracketed_text(title: Column) -> Column:
    """Replace every bracketed substring with a space."""
    return regexp_replace(title, _REMARK, " ")


def title_key(title: Column) -> Column:
    """Normalize a title for matching: remove the leading tag and whitespace, and lowercase ASCII letters."""
    without_whitespace = regexp_replace(clean_title(title), _SPACE, "")
    return translate(
        without_whitespace, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )


def clean_hours(hours: Column) -> Column:
    """Extract opening hours from free text by removing markup, headings, bullets, footnotes and decorative symbols."""
    return _apply_cleaning_steps(hours, HOURS_STEPS)


def clean_notice(notice: Column) -> Column:
    """Replace markup, the boilerplate heading, bracketed tags and symbols with spaces, keeping inner whitespace."""
    return _apply_cleaning_steps(notice, NOTICE_STEPS)


def split_blurb(html: Column) -> Column:
    """Split an HTML description into a struct of `hours` (the last hours line) and `notice` (the remaining text)."""
    plain_text = regexp_replace(
        regexp_replace(html, r"(?U)<br\s*/?>", "\n"), "<[^>]+>", ""
    )

    def parse_lines(lines: Column) -> Column:
        hours_line = try_element_at(
            F.filter(lines, lambda line: line.rlike(_DESCRIPTION_HOURS)), lit(-1)
        )
        notice_lines = F.filter(
            lines,
            lambda line: ~(
                line.isin(*_DESCRIPTION_HEADINGS) | line.rlike(_DESCRIPTION_HOURS)
            ),
        )
        return struct(
            regexp_extract(hours_line, _DESCRIPTION_HOURS, 1).alias("hours"),
            non_empty(array_join(notice_lines, "\n")).alias("notice"),
        )

    return evaluate_once(
        regexp_extract_all(plain_text, lit(_STRIPPED_LINE), 0), parse_lines
    )


def words(text: Column) -> Column:
    """Tokenize text into lowercase words, ignoring markup and numbers. Null input yields an empty array."""
    normalized = lower(strip_html(coalesce(text, lit(""))))
    return regexp_extract_all(normalized, lit(r"[\p{L}\p{M}]+"), 0)
