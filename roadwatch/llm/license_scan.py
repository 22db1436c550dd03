"""Find licence notices in texts.

Texts and licence templates are cut into pairs of neighbouring words. Pairs that
no template has cannot take part in a match and are left out early. The rest of
each text is read in overlapping windows, long ones for long templates. MinHash values of a window, one per
band, retrieve templates that share a value; templates that are really there
are then confirmed by the exact share of their word pairs in the window.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roadwatch.llm.common import Scratch, let
from roadwatch.llm.license_texts import HEADERS, NOTICES, SHORT_TEXTS, long_texts, parts

#: Bands of one MinHash value each. A window that holds 80 % of a template's pairs, and else only pairs of other
#: templates, has a similarity of 0.19 at least: 1 - 0.81 ** 40 finds it in 99.98 % of cases.
BANDS = 40
#: Least share of a template's word pairs in a window.
CONTAINED = 0.8


@dataclass(frozen=True)
class LicenseTemplate:
    """A licence's short name and the wording of its notice."""

    name: str
    text: str


TEMPLATES = [LicenseTemplate(name, text) for name, text in [*NOTICES, *HEADERS, *SHORT_TEXTS]]
TEMPLATES += [LicenseTemplate(name, part) for name, text in long_texts() for part in parts(text)]
TEMPLATES += [LicenseTemplate(name, f"SPDX-License-Identifier: {name}") for name in sorted({t.name for t in TEMPLATES} - {"proprietary"})]


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _pairs(words: Column) -> Column:
    return F.transform(F.slice(words, F.lit(1), F.size(words) - 1), lambda w, i: F.xxhash64(w, F.get(words, i + 1)))


def _least(pairs: Column, band: int) -> Column:
    """The band's MinHash value; each band orders the hashes by a seed of its own."""
    return F.array_min(F.transform(pairs, lambda h: F.xxhash64(h, F.lit(band))))


def _banded(sets: DataFrame) -> DataFrame:
    """``sets`` (.., pairs) with a row per band and its value."""
    return sets.select("*", F.posexplode(F.array(*[_least(F.col("pairs"), band) for band in range(BANDS)])).alias("band", "value"))


def scan_licenses(spark: SparkSession, docs: DataFrame, templates: list[LicenseTemplate] = TEMPLATES) -> DataFrame:
    """(doc_id, licenses) per row of ``docs`` (doc_id, text).

    ``licenses`` lists (name, share, start), start being the word where the
    window with the largest share begins, by name. Upper and lower case and
    punctuation do not matter. A licence may have several templates. Where others
    explain most of the words that its templates match, and more words in all, as
    for versions of one licence, it is not listed. Null and empty texts have none;
    repeated rows stay.
    """
    scratch = Scratch(spark)
    table = spark.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(k).alias("template_id"), F.lit(t.name).alias("name"), F.lit(t.text).alias("text")) for k, t in enumerate(templates)])))
    table = table.withColumn("words", _words(F.col("text")))
    # Windows are two steps long and overlap by half, so each match lies whole in one. A step is the template's length, rounded up to a power of two.
    step = F.expr("shiftleft(1, length(bin(size(words) - 1)))")
    table = table.select("template_id", "name", step.alias("step"), F.array_distinct(_pairs(F.col("words"))).alias("template"))
    hashes = [row["pair"] for row in table.select(F.explode("template").alias("pair")).distinct().collect()]
    enough = F.min(F.ceil(F.size("template") * CONTAINED)).over(Window.partitionBy("step"))
    steps = table.withColumn("enough", enough).select("step", "enough", F.explode("template").alias("pair")).distinct()

    def places(words: Column) -> Column:
        found = F.transform(words, lambda w, i: F.when(F.xxhash64(w, F.get(words, i + 1)).isin(hashes), F.struct(
            i.alias("at"), F.xxhash64(w, F.get(words, i + 1)).alias("pair"))))
        return F.filter(found, lambda f: f.isNotNull())

    seen = scratch.keep(docs.select("doc_id", let(_words(F.coalesce("text", F.lit(""))), places).alias("seen"))
                        .withColumn("row", F.monotonically_increasing_id()))
    nth = F.floor(F.col("at") / F.col("step"))
    windows = (seen.where(F.size("seen") > 0).select("row", F.inline("seen")).join(F.broadcast(steps), "pair")
               .withColumn("window", F.explode(F.array(nth, nth - 1)))
               .groupBy("row", "step", "window", "enough").agg(F.collect_list(F.struct("at", "pair")).alias("places"))
               .withColumn("pairs", F.array_distinct("places.pair")).where(F.size("pairs") >= F.col("enough")))
    index = _banded(table.withColumn("pairs", F.col("template"))).drop("pairs")
    both = F.size(F.array_intersect("pairs", "template"))
    matches = (_banded(windows).join(F.broadcast(index), ["step", "band", "value"])
               .withColumn("score", F.struct(both.alias("n"), (both / F.size("template")).alias("share")))
               .where(F.col("score.share") >= CONTAINED)
               .select("row", "step", "window", "template_id", "name", "score", F.filter(
                   "places", lambda p: F.array_contains("template", p["pair"]))["at"].alias("at"))
               .dropDuplicates(["row", "window", "template_id"]))
    # Each word goes to the licence that explains most; one stays unless others take more than half of its words.
    start = F.greatest(F.col("window") * F.col("step"), F.lit(0))
    named = (matches.groupBy("row", "name").agg(F.array_distinct(F.flatten(F.collect_list("at"))).alias("at"),
                                                F.max(F.struct("score.share", (-start).alias("before"))).alias("m"))
             .withColumn("score", F.struct(F.size("at").alias("n"), "m.share")))
    words = named.withColumn("at", F.explode("at")).withColumn("best", F.max("score").over(Window.partitionBy("row", "at")))
    own = F.avg((F.col("score") == F.col("best")).cast("int"))
    listed = (words.groupBy("row", "name", "m").agg(own.alias("own")).where("own >= 0.5")
              .groupBy("row").agg(F.sort_array(F.collect_list(F.struct(
                  "name", F.col("m.share").alias("share"), (-F.col("m.before")).alias("start")))).alias("licenses")))
    none = F.array().cast("array<struct<name:string,share:double,start:bigint>>")
    return scratch.finish(seen.select("row", "doc_id").join(listed, "row", "left").select(
        "doc_id", F.coalesce("licenses", none).alias("licenses")))
