"""Language identification by compression against a dictionary per language."""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Text a language's dictionary holds, at most, and documents it is drawn from.
DICTIONARY_BYTES = 96 * 1024
DICTIONARY_DOCUMENTS = 200
_PARTS = 64
#: Texts are compressed in pieces, so that the dictionary and not the text's own past supplies the matches.
PIECE_BYTES = 4096
#: By how much smaller the best size must be than the next for the answer to count as certain.
LEAST_MARGIN = 0.01


def fit_dictionaries(
    labelled: DataFrame, text_column: str = "text", language_column: str = "lang"
) -> dict[str, bytes]:
    """Raw dictionary content per language, from a bounded sample of labelled texts.

    Takes up to DICTIONARY_DOCUMENTS distinct texts per language in the order
    of their hashes, and of each an excerpt from a place that its hash chooses.
    Excerpts are equal numbers of bytes, DICTIONARY_BYTES in all. Rows without a
    text or language are left out, repeated texts are taken once, and an empty
    table gives no dictionary.
    """
    rows = labelled.select(
        F.col(language_column).alias("lang"), F.col(text_column).alias("text"), F.xxhash64(text_column).alias("hash")
    ).filter("lang is not null and text is not null")
    place, most = F.pmod("hash", F.lit(1 << 30)), 1 << 30
    # Only texts with small hashes can be among the first; leaving out the others moves few rows.
    sizes = rows.groupBy("lang").agg((4 * DICTIONARY_DOCUMENTS / F.approx_count_distinct("hash") * most).alias("limit"))
    near = rows.join(sizes, "lang").filter(place <= F.col("limit"))
    size = DICTIONARY_BYTES // DICTIONARY_DOCUMENTS - 1
    data = F.encode(F.lower("text"), "utf-8")
    start = F.pmod("hash", F.greatest(F.length("data") - size, F.lit(0)) + 1).cast("int") + 1
    chosen = near.select("lang", "hash", data.alias("data")).select("lang", "hash", F.substring("data", start, F.lit(size)).alias("excerpt"))
    chosen = chosen.distinct().withColumn("part", F.pmod("hash", F.lit(_PARTS)))
    # The first of each part, then the first of those: no task gets every task's candidates for a language.
    for keys in (["lang", "part"], ["lang"]):
        order = Window.partitionBy(*keys).orderBy(F.pmod("hash", F.lit(most)), "hash", "excerpt")
        chosen = chosen.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= DICTIONARY_DOCUMENTS)
    found: dict[str, list[bytes]] = {}
    for row in chosen.select("lang", "excerpt").collect():
        found.setdefault(row["lang"], []).append(bytes(row["excerpt"]))
    return {lang: b"\n".join(sorted(excerpts)) for lang, excerpts in sorted(found.items())}


@lru_cache(maxsize=1)
def _compressors(dictionaries: tuple[tuple[str, bytes], ...]) -> list[zstandard.ZstdCompressor]:
    made = []
    for _, content in dictionaries:
        known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        known.precompute_compress(level=3)
        made.append(zstandard.ZstdCompressor(dict_data=known, write_checksum=False, write_content_size=False))
    return made


def _identified(text: Column, dictionaries: dict[str, bytes]) -> Column:
    known = tuple(sorted(dictionaries.items()))

    @F.pandas_udf("guess string, margin double")
    def smallest(texts: pd.Series) -> pd.DataFrame:
        compressors = _compressors(known)
        found = []
        for text in texts:
            data = (text or "").lower().encode("utf-8", "replace")
            pieces = [data[i : i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
            sizes = sorted(
                (sum(len(compressor.compress(piece)) for piece in pieces), name)
                for compressor, (name, _) in zip(compressors, known, strict=True)
            )
            if not sizes or not pieces:
                found.append((None, 0.0))
            else:
                found.append((sizes[0][1], 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0))
        return pd.DataFrame(found, columns=["guess", "margin"])

    return smallest(text)


def identify_language(
    docs: DataFrame, dictionaries: dict[str, bytes], text_column: str = "text", least_margin: float = LEAST_MARGIN
) -> DataFrame:
    """Add ``language_guess``, ``language_margin`` and ``language``, the guess where it is certain.

    The guess is the language whose dictionary compresses the whole text
    smallest, in lower case, ties to the first name; the margin is the share by which the next
    one is larger. ``language`` is null when the margin is below
    ``least_margin``. A text that is null or has no letter has neither guess nor
    language, and margin 0. Existing columns of these names are replaced.
    """
    # Only texts with a letter reach the compressors.
    text = F.when(F.col(text_column).rlike(r"\p{L}"), F.col(text_column))
    found = docs.withColumn("_found", _identified(text, dictionaries))
    return (
        found.withColumn("language_guess", F.col("_found.guess"))
        .withColumn("language_margin", F.col("_found.margin"))
        .withColumn("language", F.when(F.col("_found.margin") >= least_margin, F.col("_found.guess")))
        .drop("_found")
    )
