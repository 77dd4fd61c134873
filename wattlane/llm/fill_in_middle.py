"""Documents rearranged for fill-in-the-middle training, by one regular expression match a row.

A text is a row of units, code points unless told otherwise. Counting them gives the places where it
may be cut, and a hash of the document's id chooses two. A pattern made for the row then takes exactly
so many units for the prefix and for the middle. Its quantifiers are counted and possessive, so the
match never backtracks, and one replacement writes the parts in their new order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CODE_POINT = "(?s:.)"
BLOCK = 1000  # units counted at once; bounds the matches that are held for a very long text


@dataclass(frozen=True)
class Marks:
    """What stands before the prefix, the suffix and the middle. No mark may be part of another."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def all(self) -> list[str]:
        return [self.prefix, self.suffix, self.middle]


def _quoted(text: str) -> str:
    r"""``text`` as itself within a pattern."""
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def _literal(text: str) -> str:
    """``text`` as itself within a replacement."""
    return text.replace("\\", "\\\\").replace("$", "\\$")


def count_units(text: Column, unit: str = CODE_POINT) -> Column:
    """How many units a text has. Whole blocks are counted first, then what they leave over."""
    block = F.lit(f"(?:{unit}){{{BLOCK}}}+")
    return (F.regexp_count(text, block).cast("long") * BLOCK
            + F.regexp_count(F.regexp_replace(text, block, F.lit("")), F.lit(unit)))


def _draws(doc_id: Column, seed: int) -> list[Column]:
    """Four whole numbers below 2^32 that depend on the seed and the id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4)]


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20,
                   marks: Marks = Marks(), unit: str = CODE_POINT, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Cut every text in three and move its middle to the end.

    Returns ``doc_id``, ``n`` (units of the text), ``form``, ``prefix_units``, ``middle_units`` and
    ``text``. The form is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or
    ``plain``: the text as it was, with null lengths. ``plain_percent`` of the documents stay plain,
    and ``suffix_first_percent`` of the others are ``spm``.

    A null text counts as empty. Empty texts and those that hold a mark stay plain, so the original
    always comes back exactly (see ``restore_order``). Rows that share an id are cut at the same
    draws, repeated rows stay repeated, and an id that is null draws like an empty one. A text may
    have up to 2^31 units. Other columns are ignored. ``unit`` must match any text without gaps.
    """
    first, second, stay, turn = _draws(F.col("doc_id"), seed)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    counted = rows.withColumn("n", count_units(F.col("text"), unit))
    places = [F.pmod(h, F.col("n") + 1) for h in (first, second)]
    marked = F.lit(False)
    for mark in marks.all():
        marked = marked | F.contains("text", F.lit(mark))
    cut = counted.select(
        "doc_id", "text", "n", F.least(*places).alias("a"), F.greatest(*places).alias("b"),
        F.when((F.col("text") == "") | marked | (stay % 100 >= 100 - plain_percent), "plain")
        .when(turn % 100 < suffix_first_percent, "spm").otherwise("psm").alias("form"))
    pattern = F.concat(F.lit(f"(?s)\\A((?:{unit}){{"), F.col("a").cast("string"), F.lit(f"}}+)((?:{unit}){{"),
                       (F.col("b") - F.col("a")).cast("string"), F.lit("}+)(.*+)\\z"))
    p, s, m = map(_literal, marks.all())
    order = F.when(F.col("form") == "psm", f"{p}$1{s}$3{m}$2").otherwise(f"{s}$3{p}$1{m}$2")
    moved = F.col("form") != "plain"
    return cut.select("doc_id", "n", "form", F.when(moved, F.col("a")).alias("prefix_units"),
                      F.when(moved, F.col("b") - F.col("a")).alias("middle_units"),
                      F.when(moved, F.regexp_replace("text", pattern, order)).otherwise(F.col("text")).alias("text"))


def restore_order(text: Column, form: Column, marks: Marks = Marks()) -> Column:
    """The original text, from a rearranged one and its form alone."""
    p, s, m = map(_quoted, marks.all())
    psm = F.regexp_replace(text, F.lit(f"(?s)\\A{p}(.*?){s}(.*?){m}(.*+)\\z"), F.lit("$1$3$2"))
    spm = F.regexp_replace(text, F.lit(f"(?s)\\A{s}(.*?){p}(.*?){m}(.*+)\\z"), F.lit("$2$3$1"))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(text)
