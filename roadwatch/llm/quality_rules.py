"""Rule-based document quality: fixed limits, then robust outliers per language and source.

Each document gets a few counts. Documents with hardly any words or mostly
repeated passages fail outright. For the rest the counts become a vector of
shares, and each (lang, source) group gets a minimum-covariance-determinant
estimate: its centre and covariance come from the half of its documents that
lie closest together, so that junk cannot shape them while it is the smaller
part of a group. Several starts each move to the half nearest to them, step by
step, and the one whose covariance ends with the smallest determinant counts. Documents far from their group's
centre, by Mahalanobis distance, are rejected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm.common import Scratch, let

WORD_GAP = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
#: Share of a group that its estimate rests on.
CORE_SHARE = 0.5
#: Makes the covariance of the closest half that of all, for four normal dimensions.
CORE_SPREAD = 2.109
#: Squared distance beyond which a document is an outlier.
MAX_DISTANCE = 35.0
STEPS = 3
#: Quantiles, the same in all dimensions, at which the search for a group's closest half starts.
STARTS = [0.5, 0.25, 0.75]
GROUP = ["lang", "source"]

#: Name: (expression, least standard deviation to tell from none).
FEATURES = {
    "word_length": ("ln((word_chars + 100) / (n_words + 20))", 0.08),
    "symbols": ("ln(1 + 20 * n_symbols / (n_words + 20))", 0.25),
    "repeated_lines": ("sqrt(n_dup_lines / (n_lines + 10))", 0.12),
    "repeated_words": ("sqrt(n_repeat_words / (n_words + 20))", 0.12),
}


def _repeated_words(words: Column) -> Column:
    """Words covered by five-word windows that occur twice or more in the text."""
    def covered(windows: Column) -> Column:
        def marked(ranked: Column) -> Column:
            at = F.transform(ranked, lambda e, i: F.when(
                (F.get(ranked, i - 1)["g"] == e["g"]) | (F.get(ranked, i + 1)["g"] == e["g"]), e["i"]))
            return let(F.sort_array(F.filter(at, lambda i: i.isNotNull())), lambda p: F.aggregate(
                F.zip_with(p, F.slice(p, 2, F.size(p)), lambda a, b: F.least(F.lit(5), F.coalesce(b - a, F.lit(5)))),
                F.lit(0), lambda total, n: total + n))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
            let(F.sort_array(F.transform(windows, lambda g, i: F.struct(g.alias("g"), i.alias("i")))), marked))

    def windows(hashes: Column) -> Column:
        return F.transform(F.slice(hashes, 1, F.size(hashes) - 4), lambda h, i: F.xxhash64(
            h, F.get(hashes, i + 1), F.get(hashes, i + 2), F.get(hashes, i + 3), F.get(hashes, i + 4)))

    return F.when(F.size(words) < 5, 0).otherwise(
        let(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: let(windows(hashes), covered)))


def text_statistics(text: Column) -> Column:
    """Counts of one text as a struct; a null text counts as empty.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_lines`` (lines with a word), ``n_dup_lines`` (those equal to an earlier
    one) and ``n_repeat_words``.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, WORD_GAP), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    of_words = let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeated_words(w).cast("long").alias("n_repeat_words")))
    of_lines = let(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    return F.struct(of_words.alias("w"), of_lines.alias("l"), F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"))


def _factor_table(groups: DataFrame) -> DataFrame:
    """Add each group's Cholesky factor column by column, so that no expression repeats another."""
    names = list(FEATURES)
    for i in range(len(names)):
        for j in range(i + 1):
            rest = F.col(f"c{i}{j}")
            for k in range(j):
                rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            low = F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j else rest / F.col(f"l{j}{j}")
            groups = groups.withColumn(f"l{i}{j}", low)
    return groups.select(*GROUP, "start", *[f"m{i}" for i in range(len(names))],
                         *[f"l{i}{j}" for i in range(len(names)) for j in range(i + 1)])


def _distances(vectors: DataFrame, groups: DataFrame) -> DataFrame:
    """``vectors`` with ``start`` and ``distance``: the squared Mahalanobis distance to each of their group's centres."""
    g = groups.select(*[F.col(c).alias(f"g_{c}") if c in GROUP else F.col(c) for c in groups.columns])
    joined = vectors.join(g, [vectors[c].eqNullSafe(g[f"g_{c}"]) for c in GROUP])
    for i, name in enumerate(FEATURES):
        rest = F.col(name) - F.col(f"m{i}")
        for k in range(i):
            rest = rest - F.col(f"l{i}{k}") * F.col(f"z{k}")
        joined = joined.withColumn(f"z{i}", rest / F.col(f"l{i}{i}"))
    total = sum((F.col(f"z{i}") * F.col(f"z{i}") for i in range(len(FEATURES))), F.lit(0.0))
    return joined.select(*[vectors[c] for c in vectors.columns], "start", total.alias("distance"))


def robust_estimates(scratch: Scratch, vectors: DataFrame) -> DataFrame:
    """Centre (m0..) and Cholesky factor (l00..) per group, from its closest half.

    Each step's estimates, a few rows per group, are written before the next
    step uses them, so the work grows evenly with the steps.
    """
    names = list(FEATURES)
    floors = [floor for _, floor in FEATURES.values()]
    places = vectors.groupBy(*GROUP).agg(*[F.percentile_approx(c, STARTS, 1000).alias(f"q{i}") for i, c in enumerate(names)])
    estimates = places.withColumn("start", F.explode(F.sequence(F.lit(0), F.lit(len(STARTS) - 1)))).select(
        *GROUP, "start", *[F.get(f"q{i}", "start").alias(f"m{i}") for i in range(len(names))],
        *[F.lit(floors[i] if i == j else 0.0).alias(f"l{i}{j}") for i in range(len(names)) for j in range(i + 1)])
    for _ in range(STEPS):
        placed = _distances(vectors, scratch.keep(estimates))
        limits = placed.groupBy(*GROUP, "start").agg(F.percentile_approx("distance", CORE_SHARE, 1000).alias("limit"))
        limits = scratch.keep(limits.select(*[F.col(c).alias(f"q_{c}") for c in [*GROUP, "start"]], "limit"))
        core = placed.join(limits, [placed[c].eqNullSafe(limits[f"q_{c}"]) for c in [*GROUP, "start"]]).where("distance <= limit")
        moments = core.groupBy(*GROUP, "start").agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(names)], *[
            (F.covar_pop(names[i], names[j]) * CORE_SPREAD + (floors[i] ** 2 if i == j else 0.0)).alias(f"c{i}{j}")
            for i in range(len(names)) for j in range(i + 1)])
        estimates = _factor_table(moments)
    # The determinant is the square of the diagonal's product; of equal ones the first start counts.
    size = F.struct(reduce(lambda a, b: a * b, [F.col(f"l{i}{i}") for i in range(len(names))]), F.col("start"))
    best = estimates.groupBy(*GROUP).agg(F.min_by(F.struct(*[c for c in estimates.columns if c not in GROUP]), size).alias("best"))
    return scratch.keep(best.select(*GROUP, "best.*"))


def quality_rules(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Counts and verdict per row of ``docs`` (doc_id, text, lang, source).

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, distance and kept. ``base_failed``: fewer than
    10 words, or over 20 % of them in repeated five-word windows. ``distance``
    is null for those; the others are kept up to ``MAX_DISTANCE``. Null texts
    count as empty and fail; null languages or sources form groups of their
    own. Repeated rows are judged alike, and an empty table gives no rows.
    """
    scratch = Scratch(spark)
    counted = docs.select("doc_id", *GROUP, text_statistics(F.col("text")).alias("s")).select(
        "doc_id", *GROUP, "s.w.*", "s.l.*", "s.n_symbols")
    failed = F.expr(f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words")
    counted = scratch.keep(counted.withColumn("base_failed", failed))
    vectors = counted.where("NOT base_failed").select("*", *[F.expr(e).alias(c) for c, (e, _) in FEATURES.items()])
    judged = _distances(vectors, robust_estimates(scratch, vectors))
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return scratch.finish(judged.select(*columns, "distance", (F.col("distance") <= MAX_DISTANCE).alias("kept")).unionByName(
        counted.where("base_failed").select(*columns, F.lit(None).cast("double").alias("distance"), F.lit(False).alias("kept"))))


def keep_good(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose doc_id the rules reject; rows without an id stay."""
    rejected = quality_rules(spark, docs).where("NOT kept").select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti")
