"""Text tidying expressions: key codes, title case, trimming and column-name normalisation.

Every function takes and returns a Column and is built only from Spark's built-in
expressions, so it stays inside the JVM and is evaluated per row without Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of Unicode letters and digits; everything between words is kept as is.
WORD_OR_GAP = r"[\p{L}\p{N}]+|[^\p{L}\p{N}]+"

# Pieces of the header-name rule: a lower-case letter or digit followed by an upper-case letter
# gets an underscore between them; any run of other characters becomes one underscore.
CAMEL_BOUNDARY = r"([\p{Ll}\p{N}])(\p{Lu})"
NON_WORD_RUN = r"[^\p{L}\p{N}]+"
EDGE_UNDERSCORES = r"^_+|_+$"


def to_text(col: Column) -> Column:
    """Cast to text without any other change."""
    return col.cast("string")


def normalize_code(col: Column) -> Column:
    """Upper-case a key or code, then strip the spaces around it (``' c1 '`` -> ``'C1'``)."""
    return F.trim(F.upper(to_text(col)))


def trim_text(col: Column) -> Column:
    """Strip leading and trailing spaces and keep the case."""
    return F.trim(to_text(col))


def title_case(col: Column) -> Column:
    """Trim, then start every run of letters and digits upper-case and lower-case the rest.

    Unlike ``initcap``, a word also starts after a hyphen or apostrophe:
    ``'self-employed'`` -> ``'Self-Employed'``, ``"o'KEEFE"`` -> ``"O'Keefe"``.
    """
    runs = F.regexp_extract_all(F.trim(to_text(col)), F.lit(WORD_OR_GAP), F.lit(0))
    return F.array_join(
        F.transform(
            runs,
            lambda run: F.concat(F.upper(F.substring(run, 1, 1)), F.lower(F.substring(run, 2, 1 << 30))),
        ),
        "",
    )


def snake_case_name(col: Column) -> Column:
    """Normalise a raw header name to the snake_case column name the models use.

    ``'Loan_ID'``, ``'Loan Id'`` and ``'LoanId'`` all give ``'loan_id'``; applying it twice
    changes nothing.
    """
    split_camel = F.regexp_replace(to_text(col), CAMEL_BOUNDARY, "$1_$2")
    underscored = F.regexp_replace(F.lower(split_camel), NON_WORD_RUN, "_")
    return F.regexp_replace(underscored, EDGE_UNDERSCORES, "")


def is_blank(col: Column) -> Column:
    """True when the value is NULL or only spaces (empty included)."""
    return col.isNull() | (F.trim(to_text(col)) == "")
