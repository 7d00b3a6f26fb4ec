"""Commit-message expressions: heads, subjects, words and fix predicates.

The *head* of a message is the text the analyses read by default: the message
lower-cased and cut before the first two-character sequence backslash + ``n``.
A real line feed does not cut it, so message bodies count.  The *subject* is
the real first line (cut at the first line feed).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Literal backslash followed by 'n' (two characters), the head delimiter.
ESCAPED_NEWLINE = "\\n"

# Substrings that make a commit a fix in the bugspots report.  'fi' is matched
# anywhere, so 'config', 'first' and 'file' count too.
REPORT_FIX_KEYWORDS = ("fi", "close", "revert")

# Substrings that make a commit a fix in the export ('prefix' counts).
EXPORT_FIX_KEYWORDS = ("fix", "close", "revert")

# Whole words that make a commit a fix in the opt-in (changed files) mode.
WORD_FIX_KEYWORDS = ("fix", "fixes", "fixed", "close", "closes", "closed", "revert", "reverts", "reverted")

# Words left out of the tag (frequent word) reports.
STOP_WORDS = (
    "a", "and", "be", "by", "for", "from", "have", "i", "in", "is",
    "of", "on", "remove", "stories", "t", "that", "the", "this", "to", "user",
)

WORD_PATTERN = "[a-z]+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lower_each(text: Column) -> Column:
    """Lower case character by character: the two letters whose lower case depends on context
    or takes two characters are replaced first."""
    return F.lower(F.translate(text, "\u0130\u03a3", "i\u03c3"))


def message_head(message: str | Column = "message") -> Column:
    """Lower-cased message cut before the first backslash-n pair; NULL stays NULL."""
    return F.substring_index(lower_each(_col(message)), ESCAPED_NEWLINE, 1)


def message_subject(message: str | Column = "message") -> Column:
    """Lower-cased message cut before the first real line feed."""
    return F.substring_index(lower_each(_col(message)), "\n", 1)


def message_text(message: str | Column = "message", scope: str = "message") -> Column:
    """The text an analysis reads: ``scope`` is 'message' (head) or 'subject'."""
    if scope == "message":
        return message_head(message)
    if scope == "subject":
        return message_subject(message)
    raise ValueError(f"scope must be 'message' or 'subject', not {scope!r}")


def words(text: str | Column) -> Column:
    """Array of the maximal runs of ASCII letters a-z in ``text`` (no empties)."""
    return F.regexp_extract_all(_col(text), F.lit(WORD_PATTERN), 0)


def contains_any(text: str | Column, keywords: Iterable[str]) -> Column:
    """True when any keyword occurs in ``text``; false (not NULL) for NULL text."""
    kws = [k for k in keywords]
    if not kws:
        return F.lit(False)
    cond = None
    t = _col(text)
    for k in kws:
        c = t.contains(k)
        cond = c if cond is None else (cond | c)
    return F.coalesce(cond, F.lit(False))


def has_word(text: str | Column, keywords: Iterable[str]) -> Column:
    """True when a maximal run of a-z in ``text`` equals one of ``keywords``."""
    kws = [k for k in keywords]
    if not kws:
        return F.lit(False)
    return F.coalesce(F.arrays_overlap(words(text), F.array(*[F.lit(k) for k in kws])), F.lit(False))


def fix_predicate(
    message: str | Column = "message",
    keywords: Iterable[str] | None = None,
    match: str = "substring",
    scope: str = "message",
) -> Column:
    """Whether a commit message marks a fix.

    ``keywords`` are lower-cased before use; ``match`` is 'substring' (a keyword
    anywhere) or 'word' (a keyword equals a whole run of a-z); ``scope`` picks the
    head or the subject.  A NULL message is never a fix.
    """
    kws = [k.lower() for k in (REPORT_FIX_KEYWORDS if keywords is None else keywords)]
    text = message_text(message, scope)
    if match == "substring":
        return contains_any(text, kws)
    if match == "word":
        return has_word(text, kws)
    raise ValueError(f"match must be 'substring' or 'word', not {match!r}")


def report_fix(message: str | Column = "message") -> Column:
    return fix_predicate(message, REPORT_FIX_KEYWORDS)


def export_fix(message: str | Column = "message") -> Column:
    return fix_predicate(message, EXPORT_FIX_KEYWORDS)


def opt_in_fix(message: str | Column = "message") -> Column:
    return fix_predicate(message, WORD_FIX_KEYWORDS, match="word", scope="subject")
