"""Text normalisation shared by every cleaner.

Labels in the raw extract differ by case, outer spaces, tabs and no-break
spaces. ``strip`` removes every Unicode white-space character at both ends
(the same set that Python's ``str.strip`` removes), and ``title_case`` upper-
cases the first letter of each maximal run of letters and lower-cases the rest,
so any non-letter (space, hyphen, apostrophe, digit, ampersand) starts a new
word: ``it's 3m a&b`` becomes ``It'S 3M A&B``. Both are JVM-side expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace() sees it: ASCII controls \t \n \v \f \r,
# the file/group/record/unit separators 0x1c-0x1f, space, NEL, no-break space
# and the Unicode space separators. Written with \x{...} so that Java's regex
# engine and RE2 read the same class.
WHITESPACE_CLASS = (
    r"[\x{0009}-\x{000d}\x{001c}-\x{0020}\x{0085}\x{00a0}\x{1680}"
    r"\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
OUTER_WHITESPACE = rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"
LETTER_RUNS = r"(\p{L}+|\P{L}+)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove Unicode white space at both ends; NULL stays NULL."""
    return F.regexp_replace(_col(c), OUTER_WHITESPACE, "")


def title_case(c: str | Column) -> Column:
    """Title-case each run of letters (no stripping)."""
    runs = F.regexp_extract_all(_col(c), F.lit(LETTER_RUNS), 1)
    words = F.transform(
        runs,
        lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.lower(F.substring(w, 2, 1 << 30))),
    )
    return F.when(_col(c).isNotNull(), F.array_join(words, ""))


def strip_title(c: str | Column) -> Column:
    return title_case(strip(c))


def strip_upper(c: str | Column) -> Column:
    return F.upper(strip(c))


def strip_lower(c: str | Column) -> Column:
    return F.lower(strip(c))


# DuckDB spellings of the same rules, used by the DuckDB statement of each query.
def sql_strip(expr: str) -> str:
    return f"regexp_replace({expr}, '{OUTER_WHITESPACE}', '', 'g')"


def sql_title(expr: str) -> str:
    return (
        f"array_to_string(list_transform(regexp_extract_all({expr}, '{LETTER_RUNS}'), "
        "lambda w: upper(w[1]) || lower(w[2:])), '')"
    )


def sql_strip_title(expr: str) -> str:
    return sql_title(sql_strip(expr))
