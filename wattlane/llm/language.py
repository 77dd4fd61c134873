"""Language identification by compression.

Text compresses best with a dictionary of its own language. Each language's dictionary is raw text;
a document is compressed with every one, and the language with the smallest result wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEVEL = 6
BLOCK = 4096  # bytes compressed at once: a long text must not become its own dictionary


def letters(texts: pa.Array) -> pa.Array:
    """Texts in small letters, with one space for everything between letters; null is empty."""
    small = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    return pc.utf8_trim(pc.replace_substring_regex(small, pattern=r"\PL+", replacement=" "), " ")


def equal_share(lengths: list[int], size: int) -> int:
    """The most bytes that every text may give so that all fit into ``size``, each with a space."""
    left = size
    for k, length in enumerate(sorted(lengths)):
        share = left // (len(lengths) - k) - 1
        if length > share:
            return max(0, share)
        left -= length + 1
    return max(lengths, default=0)


def language_dictionaries(docs: DataFrame, size: int = 100_000, documents: int = 300) -> dict[str, bytes]:
    """A raw-content dictionary of at most ``size`` bytes for each ``lang``.

    About ``documents`` texts a language are drawn evenly by a hash of their ids, and an equal share
    of the dictionary is cut from each, at a place that a hash chooses within the whole text.
    """
    known = docs.filter("lang is not null and text is not null")
    counts = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return {}
    wanted = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, documents / n))])
    place, start = (F.pmod(F.xxhash64("doc_id", F.lit(salt)), F.lit(1 << 30)) / (1 << 30) for salt in (11, 12))
    # A piece is several times a text's share, as letters may be few in it.
    pieces = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, 6 * size // min(n, documents) + 1)])
    piece = pieces[F.col("lang")]
    begin = (start * F.greatest(F.length("text") - piece, F.lit(0))).cast("int") + 1
    rows = known.filter(place < wanted[F.col("lang")]) \
        .select("lang", F.col("text").substr(begin, piece.cast("int")).alias("text"), place.alias("place"), start.alias("start")).collect()
    found: dict[str, bytes] = {}
    for lang in sorted(counts):
        own = sorted((r for r in rows if r["lang"] == lang), key=lambda r: r["place"])
        texts = [t.encode() for t in letters(pa.array([r["text"] for r in own], pa.string())).to_pylist()]
        share = equal_share([len(t) for t in texts], size)
        begins = [int(r["start"] * max(0, len(t) - share)) for r, t in zip(own, texts)]
        found[lang] = b" ".join(t[b:b + share] for t, b in zip(texts, begins))
    return found


@cache
def _compressors(dictionaries: tuple[bytes, ...]) -> list[zstandard.ZstdCompressor]:
    made = []
    for content in dictionaries:
        # Settings for small inputs find short matches in the dictionary, which short texts need.
        settings = zstandard.ZstdCompressionParameters.from_level(LEVEL, source_size=BLOCK, dict_size=len(content))
        # Too short a dictionary is ignored by the library.
        data = zstandard.ZstdCompressionDict(content.ljust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        data.precompute_compress(compression_params=settings)
        made.append(zstandard.ZstdCompressor(dict_data=data, compression_params=settings))
    return made


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = 0.01) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``reliable`` of every document's whole text.

    ``lang_pred`` is the language whose dictionary compresses the text's letters best (the first in
    the alphabet on a tie), or ``und`` if it has none. ``reliable`` is false where the second best
    is less than ``min_margin`` larger: treat such a text as of no certain language. ``score`` is
    the winner's share when every language counts the less the larger its result.
    """
    names = sorted(dictionaries)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = _compressors(tuple(dictionaries[n] for n in names))
        for batch in batches:
            out = []
            for text in letters(batch.column(1)):
                data = memoryview(text.as_buffer())
                if not len(data) or not names:
                    out.append(("und", 0.0, False))
                    continue
                parts = [data[i:i + BLOCK] for i in range(0, len(data), BLOCK)]
                sizes = np.array([sum(len(c.compress(p)) for p in parts) for c in compressors], float)
                best = int(sizes.argmin())
                gap = sizes / sizes[best] - 1
                second = np.delete(gap, best).min() if len(names) > 1 else 1.0
                out.append((names[best], float(1 / np.exp(-gap / 0.02).sum()), bool(second >= min_margin)))
            lang, score, reliable = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(reliable, pa.bool_())],
                names=["doc_id", "lang_pred", "score", "reliable"])

    return docs.select("doc_id", F.col("text").cast("string")) \
        .mapInArrow(predict, "doc_id long, lang_pred string, score double, reliable boolean")
