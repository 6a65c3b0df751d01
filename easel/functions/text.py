"""Text expressions: handles, description fields, HTML bodies, title case and transliteration.

Regular expressions run in the JVM (Java syntax). Two differences from other regex dialects
matter here: Java's ``\\w`` is ASCII-only, so word runs are written ``[\\p{L}\\p{N}_]`` to keep
Cyrillic titles; and Java's ``.`` does not match ``\\r``, so "to the end of the line" is written
``[^\\n]*``, which keeps a ``\\r`` before the line feed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of Unicode letters, digits and underscore: the words of a handle.
HANDLE_WORD = r"[\p{L}\p{N}_]+"
# Runs of Unicode letters and digits: the words compared by title similarity.
TITLE_WORD = r"[\p{L}\p{N}]+"

# The five labelled fields of a lot description, in the order the body lists them.
LABELS = ("TITLE", "SIZE", "MEDIUM", "HAND PAINTED", "CONDITION")

# Default first line of a product body.
DEFAULT_HEADING = "*** ABOUT THIS PAINTING ***"

# Russian letters to Latin for upload file names (lower case; capitals map to the capitalised
# result). Every other character passes unchanged.
TRANSLIT = {
    "а": "a", "б": "b", "в": "v", "г": "g", "д": "d", "е": "e", "ё": "e", "ж": "zh", "з": "z",
    "и": "i", "й": "j", "к": "k", "л": "l", "м": "m", "н": "n", "о": "o", "п": "p", "р": "r",
    "с": "s", "т": "t", "у": "u", "ф": "f", "х": "h", "ц": "ts", "ч": "ch", "ш": "sh", "щ": "sch",
    "ъ": "'", "ы": "y", "ь": "'", "э": "e", "ю": "ju", "я": "ja",
}


def _text(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def slug(title: Column | str) -> Column:
    """Lower-cased title reduced to its word runs joined by ``-``; null or punctuation gives ''."""
    lowered = F.lower(F.coalesce(_text(title), F.lit("")))
    return F.array_join(F.regexp_extract_all(lowered, F.lit(HANDLE_WORD), 0), "-")


def word_set(title: Column | str) -> Column:
    """Distinct, sorted letter-and-digit runs of the lower-cased title."""
    lowered = F.lower(F.coalesce(_text(title), F.lit("")))
    return F.array_sort(F.array_distinct(F.regexp_extract_all(lowered, F.lit(TITLE_WORD), 0)))


def description_field(description: Column | str, label: str) -> Column:
    """From the label's first occurrence (case-sensitive, anywhere) to the line end; null if absent."""
    return F.regexp_substr(_text(description), F.lit(label + r"[^\n]*"))


def body_html(fields: list[Column], heading: str = DEFAULT_HEADING, footer: str = "") -> Column:
    """Render the five fields as an HTML paragraph, in label order, without escaping.

    A non-empty ``footer`` is appended as a second paragraph after a space.
    """
    parts: list[Column] = [F.lit("<p>" + heading)]
    for field in fields:
        parts += [F.lit("<br> * "), field]
    parts.append(F.lit("</p>" + (f" <p>{footer}</p>" if footer else "")))
    return F.concat(*parts)


def title_case(text: Column | str) -> Column:
    """Upper-case the first letter of each run of letters and lower-case the rest of the run.

    Unlike ``initcap``, a letter after a hyphen or digit starts a new run: ``still-life`` gives
    ``Still-Life`` and ``20th century`` gives ``20Th Century``. Nothing is trimmed.
    """
    runs = F.regexp_extract_all(_text(text), F.lit(r"\p{L}+|\P{L}+"), 0)
    cased = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(r, 1, 1)), F.lower(r.substr(F.lit(2), F.length(r)))),
        ).otherwise(r),
    )
    return F.array_join(cased, "")


def transliterate(text: Column | str) -> Column:
    """Replace Russian letters by their Latin spelling, keeping every other character."""
    out = _text(text)
    singles_from, singles_to = [], []
    for ru, lat in TRANSLIT.items():
        upper_ru, upper_lat = ru.upper(), lat[:1].upper() + lat[1:]
        if len(lat) > 1:
            out = F.replace(F.replace(out, F.lit(ru), F.lit(lat)), F.lit(upper_ru), F.lit(upper_lat))
        else:
            singles_from += [ru, upper_ru]
            singles_to += [lat, upper_lat]
    return F.translate(out, "".join(singles_from), "".join(singles_to))


def typed_price(price: Column | str) -> tuple[Column, Column]:
    """An asking price as typed, read as an amount of money, and what is wrong where it can't be.

    White space and one leading ``$`` don't count. The rest is up to 18 digits, and one or two more after a
    point or comma. Anything else is ``unreadable``, and white space alone ``missing``; ``1,500`` could mean
    two different amounts, so it is unreadable too.
    """
    bare = F.regexp_replace(F.coalesce(_text(price), F.lit("")), r"\p{IsWhite_Space}+", "")
    number = F.regexp_replace(bare, r"\A\$", "")
    readable = number.rlike(r"\A[0-9]{1,18}([.,][0-9]{1,2})?\z")
    amount = F.when(readable, F.replace(number, F.lit(","), F.lit(".")).try_cast("decimal(20,2)"))
    problem = F.when(bare == "", F.lit("missing")).when(~readable, F.lit("unreadable"))
    return amount, problem


def restored_label(description: Column, label: str) -> Column:
    """``description`` with the first ``label`` that is typed in other letter case put into capitals.

    Only a label that starts a word and is followed by a colon or hyphen counts; spaces may come before these.
    """
    first = rf"(?s)\A(.*?)(?<![\p{{L}}\p{{Nd}}])(?i:{label})(?= *[:-])"
    return F.regexp_replace(description, first, "$1" + label)
