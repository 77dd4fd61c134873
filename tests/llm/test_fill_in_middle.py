"""Fill-in-the-middle texts against plain slicing, and the way back to the original."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from wattlane.llm.fill_in_middle import BLOCK, Marks, count_units, fill_in_middle, restore_order

ODD = [None, "", " ", "a", "\r\n", "😀é漢\x00字" * 40, "x" * BLOCK, "y" * (3 * BLOCK + 7), "$1 \\2 \\E(.*)[", "ends with <S", "<P",
       "holds a <M> mark", "<P>first", "line\n \u0085next"]


def sliced(doc_id, text: str) -> tuple:
    """The expected row, from Python's own slicing."""
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[k:k + 8], 16) for k in range(0, 32, 8)]
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return len(text), "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_equals_slicing_and_comes_back(spark):
    pick = random.Random(3)
    texts = {i: "".join(pick.choices("ab <PSM>$\\\n漢😀", k=pick.randrange(300))) for i in range(300)}
    texts |= {1000 + 100 * k + i: t for i, t in enumerate(ODD) for k in range(8)}
    rows = [(i, t, 7, "n") for i, t in texts.items()] + [(5, texts[5], 8, "form")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int, form string")
    found = fill_in_middle(docs).withColumn("back", restore_order(F.col("text"), F.col("form"))).collect()
    assert len(found) == len(rows) and {r.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        text = texts[r.doc_id] or ""
        assert (r.n, r.form, r.prefix_units, r.middle_units, r.text) == sliced(r.doc_id, text)
        assert r.back == text


def test_other_units_and_marks(spark):
    marks = Marks("$\\", "\\E[", "(?")
    docs = spark.createDataFrame([(i, "one\ntwo\n\nfour" + "\nmore" * i) for i in range(40)] + [(None, "a\nb")], "key long, body string")
    found = fill_in_middle(docs, plain_percent=0, marks=marks, unit=r"(?:[^\n]*+\n|[^\n]++)", id_col="key", text_col="body") \
        .withColumn("back", restore_order(F.col("text"), F.col("form"), marks)).collect()
    assert {r.back for r in found} == {r.body for r in docs.collect()}
    assert all(r.n == (2 if r.doc_id is None else 4 + r.doc_id) for r in found)
    for r in found:  # every part ends where a line ends
        prefix = r.text.split(marks.prefix)[1].split(marks.suffix if r.form == "psm" else marks.middle)[0]
        assert len(prefix.splitlines()) == r.prefix_units


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert fill_in_middle(docs).count() == 0 and docs.select(count_units(F.col("text"))).count() == 0
