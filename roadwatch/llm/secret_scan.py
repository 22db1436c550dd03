"""Find credentials in texts and tell live ones from widely copied examples.

Patterns find candidates with their exact places. Each candidate's hash is then
counted over the whole corpus by distinct repositories and owners: a value that
many owners have is an example that was copied from one to the next. One that
few have looks live, since a real key also turns up where its text is mirrored
or quoted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roadwatch.llm.common import Scratch, let

_KEY = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
#: Kind: (pattern, least length, cheap test that any text with a match passes). In reporting order.
BASE_KINDS = {
    "assign": (_KEY + r"[A-Za-z0-9+/_.=-]+", 6, r"[:=]"),
    "access": (r"AKIA[A-Z0-9]+", 20, r"AKIA"),
    "hex": (r"[0-9a-f]{24,}", 24, r"[0-9a-f]{24}"),
}
_OPAQUE = "[A-Za-z0-9_+/-]"
ADDED_KINDS = {"opaque": (rf"(?<!{_OPAQUE}){_OPAQUE}{{24,}}", 24, rf"{_OPAQUE}{{24}}")}
KINDS = [*BASE_KINDS, *ADDED_KINDS]
#: More owners than this have a value only if it is a widely copied example.
LIVE_OWNERS = 9
MASK = "[secret]"
_MATCHES = "array<struct<kind:int,gap:int,size:int,hash:string>>"
_LISTED = "array<struct<start:int,kind:string,end:int,hash:string,repositories:bigint,owners:bigint,live:boolean>>"
#: Code points in the blocks that a text is cut into for masking.
_BLOCK = 1_000


def _matches(text: Column, kind: str) -> Column:
    """All leftmost matches of a kind: the text before each since the last one, its length, and its secret's hash.

    The hash is null for matches that do not count.
    """
    pattern, least, test = (BASE_KINDS | ADDED_KINDS)[kind]

    def entry(gap: Column, match: Column) -> Column:
        secret = F.regexp_replace(match, "^" + _KEY, "") if kind == "assign" else match
        good = F.length(secret) >= least
        if kind == "opaque":
            good = good & match.rlike("[A-Z]") & match.rlike("[a-z]") & match.rlike("[0-9]")
        return F.struct(F.lit(KINDS.index(kind)).alias("kind"), F.length(gap).alias("gap"), F.length(match).alias("size"),
                        F.when(good, F.sha2(secret, 256)).alias("hash"))

    def found(matches: Column) -> Column:
        # The text after the last match is a gap without a match.
        return F.when(F.size(matches) > 0, F.zip_with(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches)), matches, entry))

    return F.coalesce(F.when(text.rlike(test), let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), found)), F.array().cast(_MATCHES))


def _findings(scratch: Scratch, docs: DataFrame, repository: Column, owner: Column) -> tuple[DataFrame, DataFrame]:
    """The rows of ``docs`` as (row, doc_id), and a row per finding: row, start, kind (a number), end, hash, repositories, owners, live.

    Places are running sums over a text's matches, and overlaps show in running
    extremes of their ends, so the work grows evenly with the findings of a text.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = scratch.keep(docs.select(
        "doc_id", F.coalesce(repository, F.lit("")).alias("repository"), F.coalesce(owner, F.lit("")).alias("owner"),
        F.concat(*[_matches(text, kind) for kind in KINDS]).alias("matches")).withColumn("row", F.monotonically_increasing_id()))
    matches = rows.where(F.size("matches") > 0).select("row", "repository", "owner", F.posexplode("matches").alias("place", "match"))
    in_text = Window.partitionBy("row", "kind").orderBy("place")
    placed = (matches.select("row", "repository", "owner", "place", "match.*")
              .withColumn("end", F.sum(F.col("gap") + F.col("size")).over(in_text).cast("int"))
              .withColumn("start", F.col("end") - F.col("size")).where("hash IS NOT NULL")
              .select("row", "repository", "owner", "start", "kind", "end", "hash"))
    spread = (placed.groupBy("hash", "owner", "repository").agg(F.lit(1).alias("n"))
              .groupBy("hash", "owner").agg(F.count("n").alias("n"))
              .groupBy("hash").agg(F.sum("n").alias("repositories"), F.count("n").alias("owners")))
    # An opaque token that a finding of another kind overlaps is part of it.
    opaque = F.col("kind") == KINDS.index("opaque")
    upward = Window.partitionBy("row").orderBy("start").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    downward = Window.partitionBy("row").orderBy(F.desc("start")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    own = (placed.withColumn("reached", F.max(F.when(~opaque, F.col("end"))).over(upward))
           .withColumn("following", F.min(F.when(~opaque, F.col("start"))).over(downward))
           .where(~opaque | ~F.coalesce((F.col("reached") > F.col("start")) | (F.col("following") < F.col("end")), F.lit(False))))
    listed = own.join(spread, "hash").select("row", "start", "kind", "end", "hash", "repositories", "owners", (F.col("owners") <= LIVE_OWNERS).alias("live"))
    return rows.select("row", "doc_id"), listed


def secret_findings(spark: SparkSession, docs: DataFrame, repository: Column, owner: Column) -> DataFrame:
    """(doc_id, findings) for every row of ``docs`` (doc_id, text and what the two columns use).

    ``findings`` lists (start, kind, end, hash, repositories, owners, live) by
    start and kind, places in code points with the end exclusive. ``live``
    values belong to ``LIVE_OWNERS`` owners at most. Opaque tokens that overlap
    another kind of finding are part of it and not listed again. Null texts
    count as empty, a null repository or owner as one of its own. Repeated rows
    stay, each with its findings.
    """
    scratch = Scratch(spark)
    rows, listed = _findings(scratch, docs, repository, owner)
    found = listed.groupBy("row").agg(F.sort_array(F.collect_list(F.struct(
        "start", "kind", "end", "hash", "repositories", "owners", "live"))).alias("all"))
    named = F.transform("all", lambda f: f.withField("kind", F.get(F.array(*map(F.lit, KINDS)), f["kind"])))
    out = rows.join(found.select("row", named.cast(_LISTED).alias("findings")), "row", "left")
    return scratch.finish(out.select("doc_id", F.coalesce("findings", F.array().cast(_LISTED)).alias("findings")))


def masked_text(text: Column, spans: Column) -> Column:
    """``text`` with a mark for each of ``spans`` (clear, start, end), which lists them by start.

    ``clear`` is where the text before a span begins to be free of earlier
    spans. Spans that overlap earlier ones share their mark.
    """
    def masked(blocks: Column) -> Column:
        def part(start: Column, end: Column) -> Column:
            # Counting code points starts at a block, not at the start of the text.
            first = F.floor(start / _BLOCK).cast("int")
            near = F.slice(blocks, first + 1, F.ceil(end / _BLOCK).cast("int") - first)
            return F.array_join(near, "").substr(start - first * _BLOCK + 1, end - start)

        marked = F.transform(spans, lambda s: F.when(s["start"] > s["clear"], F.concat(part(s["clear"], s["start"]), F.lit(MASK)))
                             .when((s["start"] == s["clear"]), F.lit(MASK)).otherwise(F.lit("")))
        last = F.array_max(F.transform(spans, lambda s: s["end"]))
        length = F.length(text)
        return F.concat(F.array_join(marked, ""), F.when(last < length, part(last, length)).otherwise(F.lit("")))

    return let(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK}}}"), F.lit(0)), masked)


def mask_secrets(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, lang, source, n_chars) with secrets masked and ``n_chars`` brought up to date.

    Only opaque tokens that are widely copied examples stay. A source stands
    for an owner, and its texts in one language for a repository. Null and
    empty texts, repeated rows and rows without an id stay.
    """
    scratch = Scratch(spark)
    # Equal texts have equal secrets, so id and text digest find a row's own, with or without an id.
    key = F.struct("doc_id", F.sha2("text", 256).alias("text"))
    keyed = docs.where("text IS NOT NULL").select(key.alias("doc_id"), "text", "source", "lang")
    rows, listed = _findings(scratch, keyed, F.concat_ws("/", "source", "lang"), F.col("source"))
    secret = listed.where((F.col("kind") != KINDS.index("opaque")) | F.col("live"))
    before = Window.partitionBy("row").orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, -1)
    spans = (secret.withColumn("clear", F.coalesce(F.max("end").over(before), F.lit(0)))
             .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end", "clear"))).alias("spans")))
    found = (rows.join(spans, "row").groupBy("doc_id").agg(F.first("spans").alias("spans"))
             .select(F.col("doc_id.doc_id").alias("found_id"), F.col("doc_id.text").alias("found_text"), "spans"))
    joined = docs.join(found, F.col("found_id").eqNullSafe(docs["doc_id"]) & (F.col("found_text") == F.sha2(docs["text"], 256)), "left")
    hit = found["spans"].isNotNull()
    masked = let(F.when(hit, masked_text(docs["text"], found["spans"])),
                 lambda text: F.struct(text.alias("text"), F.length(text).cast("long").alias("n_chars")))
    both = joined.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), hit.alias("hit"), masked.alias("masked"))
    return both.select(*[F.when(F.col("hit"), F.col(f"masked.{c}")).otherwise(F.col(f"doc.{c}")).alias(c) if c in ("text", "n_chars")
                         else F.col("doc").getField(c).alias(c) for c in docs.columns])
