"""Removal of boilerplate lines that are spread over many distinct sites.

How far a line is spread is counted in mergeable HyperLogLog sketches, one per
line hash. Only lines whose estimate is too near the threshold to be sure of
get an exact distinct count. The document with the smallest id keeps a spread
line, so no text leaves the corpus altogether; all others lose it.

Short lines recur by chance, so they count together with as many neighbouring
lines as make a passage of enough words. A short line goes where a passage
around it is spread.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from marquee.llm.staging import staged
from marquee.tables import read_table

#: Sites on which a line must be seen to count as boilerplate.
MIN_SITES = 10
#: Words that a line must have to count alone; shorter ones recur by chance.
MIN_WORDS = 3
#: One word. Scripts without spaces count by characters: about two to a word in Chinese and Japanese, four in Thai and its neighbours.
_DENSE, _LONG = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}", r"\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
_WORD = rf"(?:(?:[{_DENSE}]{{1,2}}+|[{_LONG}]{{1,4}}+)[\u3001-\u301f\uff01-\uff0f\uff1a-\uff1f]*+|[^\s{_DENSE}{_LONG}]++)"
#: Sketches have two to this power of registers.
SKETCH_POWER = 9


def _pieces(text: F.Column) -> F.Column:
    """Each line that has text, with the blank lines after it; blank lines at the start are a piece of their own."""
    return F.split(text, r"\n(?=[^\S\n]*+\S)")


def _lines_of(pieces: F.Column) -> F.Column:
    return F.transform(pieces, lambda p: F.trim(F.substring_index(p, "\n", 1)))


def _keys(lines: str, min_words: int) -> F.Column:
    """For each of the array ``lines``, the hashes by which it counts: its own, or those of the shortest passages around it."""
    def enough(text: F.Column) -> F.Column:
        return text.rlike(rf"^\s*+(?:{_WORD}\s*+){{{min_words}}}")

    def passage(number: F.Column, before: int, after: int) -> F.Column:
        parts = [F.when(number + k >= 0, F.get(lines, number + k)) for k in range(-before, after + 1)]
        return F.concat(*[x for part in parts for x in (F.lit("\n"), part)])

    def around(number: F.Column) -> F.Column:
        found = []
        for before in range(min_words):
            for after in range(min_words - before):
                if before + after:
                    smaller = [passage(number, before - 1, after)] * (before > 0) + [passage(number, before, after - 1)] * (after > 0)
                    shortest = enough(passage(number, before, after))
                    for text in smaller:
                        shortest &= ~enough(text)
                    # The place of the line tells it from the others of its passage.
                    found.append(F.when(shortest, F.xxhash64(passage(number, before, after), F.lit(before))))
        return F.array_compact(F.array(*found)) if found else F.array().cast("array<long>")

    return F.transform(lines, lambda line, number: F.when(enough(line), F.array(F.xxhash64(line)))
                       .when(line.rlike(r"\S"), around(number)).otherwise(F.array().cast("array<long>")))


def _lines(docs: DataFrame, min_words: int) -> DataFrame:
    """(doc_id, site, line) of every line or passage that counts, once for each row; site and line are hashes."""
    lines = docs.select("doc_id", F.xxhash64("site").alias("site"), _lines_of(_pieces(F.col("text"))).alias("lines"))
    return lines.select("doc_id", "site", F.explode(F.array_distinct(F.flatten(_keys("lines", min_words)))).alias("line"))


def spread_lines(docs: DataFrame, min_sites: int, min_words: int, power: int = SKETCH_POWER) -> DataFrame:
    """Lines and passages (hashes) seen on ``min_sites`` sites or more, and the smallest id of a document that has them."""
    lines = _lines(docs, min_words)
    error = 3 * 1.04 / 2 ** (power / 2)
    seen = staged(lines.groupBy("line").agg(F.hll_sketch_agg("site", F.lit(power)).alias("sites"), F.min("doc_id").alias("first"))
                  .withColumn("sites", F.hll_sketch_estimate("sites")).where(F.col("sites") >= min_sites * (1 - error)),
                  "spread-lines")
    sure = F.col("sites") > min_sites * (1 + error)
    exact = (lines.join(seen.where(~sure).select("line"), "line", "left_semi")
             .groupBy("line", "site").count().groupBy("line").count().where(F.col("count") >= min_sites).select("line"))
    return seen.where(sure).select("line", "first").unionAll(seen.where(~sure).select("line", "first").join(exact, "line"))


def drop_spread_lines(docs: DataFrame, min_sites: int = MIN_SITES, min_words: int = MIN_WORDS, id_col: str = "doc_id",
                      text_col: str = "text", site_col: str = "source") -> DataFrame:
    """``docs`` without the lines that ``min_sites`` distinct sites share, but for their first document.

    Returns the columns of ``docs`` and every row: a text that loses all its
    lines becomes empty, a null text stays null, a null site counts as no site.
    Lines compare without the space around them; those below ``min_words``
    words go only with spread neighbours. Rows that repeat an id, or
    have none, share their verdict. An empty table gives no rows.
    """
    plain = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(site_col).alias("site"))
    spread = staged(spread_lines(plain.where("site IS NOT NULL"), min_sites, min_words), "boilerplate")
    lost = (_lines(plain, min_words).join(spread, "line").where(~F.col("doc_id").eqNullSafe(F.col("first")))
            .groupBy("doc_id").agg(F.collect_set("line").alias("lost")))
    # These lists grow with the corpus, so they are never broadcast.
    lost = lost.select(F.col("doc_id").alias("lost_by"), "lost").hint("merge")
    # The row travels as one column, so no name in it can clash.
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = rows.join(lost, F.col("id").eqNullSafe(F.col("lost_by")), "left")
    pieces = _pieces(F.col("text"))
    rows = rows.select("row", "text", "lost", F.when(F.col("lost").isNotNull(), pieces).alias("pieces"))
    rows = rows.select("*", _lines_of(F.col("pieces")).alias("lines"))
    rows = rows.select("row", "text", "lost", F.arrays_zip("pieces", _keys("lines", min_words).alias("keys")).alias("pieces"))
    # Blank lines after a lost line stay.
    kept = F.array_join(F.transform("pieces", lambda p: F.when(~F.arrays_overlap(p["keys"], "lost"), p["pieces"]).when(
        p["pieces"].contains("\n"), F.regexp_replace(p["pieces"], r"^[^\n]*+\n", ""))), "\n")
    text = F.when(F.col("lost").isNull(), F.col("text")).otherwise(kept)
    return rows.select(*[text.alias(c) if c.lower() == text_col.lower() else F.col("row")[c].alias(c) for c in docs.columns])


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """``documents`` without the lines that ten or more sources share."""
    return drop_spread_lines(read_table(spark, folder, "documents"))
