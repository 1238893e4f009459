"""Column expressions over text: word splitting, campaign-text merging, tokenizing.

All are native Spark SQL expressions evaluated in the JVM; rows never go to
Python. Splits, lower-casing and concatenation are code-generated; the array
higher-order functions (``filter``, ``transform``) are evaluated per row by the
interpreter, still inside the same task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def space_words(c: ColumnOrName) -> Column:
    """Split at every single space, keeping empty words: ``'a  b '`` -> ``a, '', b, ''``.

    A value with n spaces gives n + 1 words; ``''`` gives one empty word.
    """
    return F.split(_col(c), " ", -1)


def space_words_trimmed(c: ColumnOrName) -> Column:
    """Split at single spaces, then drop the empty words at the end of the list.

    This is the classic map-and-reduce split: ``'a  b '`` -> ``a, '', b``;
    ``' a'`` -> ``'', a``; ``''`` -> one empty word; a value of only spaces -> no words.
    """
    c = _col(c)
    trimmed = F.rtrim(c)
    return F.when((c != F.lit("")) & (trimmed == F.lit("")), F.array().cast("array<string>")).otherwise(
        F.split(trimmed, " ", -1)
    )


def merge_text(name: ColumnOrName, desc: ColumnOrName, keywords: ColumnOrName) -> Column:
    """Lower-cased ``name desc keywords`` joined by one space; null when any part is null."""
    return F.concat(
        F.lower(_col(name)), F.lit(" "), F.lower(_col(desc)), F.lit(" "), F.lower(_col(keywords))
    )


def merge_text_skip_nulls(name: ColumnOrName, desc: ColumnOrName, keywords: ColumnOrName) -> Column:
    """Lower-cased non-null parts joined by one space; ``''`` when all parts are null."""
    return F.concat_ws(" ", F.lower(_col(name)), F.lower(_col(desc)), F.lower(_col(keywords)))


# Characters that are not ASCII letters, digits or underscore separate tokens,
# the same class as Java's \W without Unicode character classes.
NON_WORD_RUN = "[^A-Za-z0-9_]+"


def word_tokens(c: ColumnOrName) -> Column:
    """Lower-case, split at runs of non-word characters and drop empty tokens.

    Null text counts as ``''`` and gives an empty list. Non-ASCII letters
    separate tokens: ``'Café'`` -> ``caf``.
    """
    parts = F.split(F.lower(F.coalesce(_col(c), F.lit(""))), NON_WORD_RUN, -1)
    return F.filter(parts, lambda t: t != F.lit(""))


def term_frequencies(tokens: ColumnOrName) -> Column:
    """The distinct tokens of each row with their counts, as ``array<struct<term, count>>`` in term order.

    The tokens are sorted once and runs of equal values are measured: O(n log n)
    per row inside the JVM, so counting terms per document needs no shuffle. The
    sorted list and the run starts are bound to lambda variables (each wrapped in
    a one-element array), so the optimizer cannot copy the sort into every
    element's evaluation. An empty or null token list gives an empty list.
    """
    no_tokens = F.array().cast("array<string>")

    def runs(s: Column) -> Column:
        n = F.size(s)
        starts = F.when(
            n > F.lit(0),
            F.filter(F.sequence(F.lit(0), n - F.lit(1)), lambda i: (i == F.lit(0)) | (F.get(s, i) != F.get(s, i - 1))),
        ).otherwise(F.array().cast("array<int>"))

        def counted(st: Column) -> Column:
            return F.transform(
                st,
                lambda p, j: F.struct(
                    F.get(s, p).alias("term"), (F.coalesce(F.get(st, j + 1), n) - p).cast("bigint").alias("count")
                ),
            )

        return F.transform(F.array(starts), counted)[0]

    return F.transform(F.array(F.sort_array(F.coalesce(_col(tokens), no_tokens))), runs)[0]


def with_term_frequencies(df: DataFrame, tokens: str, out: str) -> DataFrame:
    """Add ``out``: the ``term_frequencies`` of the ``tokens`` column."""
    return df.withColumn(out, term_frequencies(tokens))
