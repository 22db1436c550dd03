"""Judge urls by pattern rules that are indexed by their rarest token.

A rule's text yields the tokens that any matching url must contain whole. The
one that fewest urls have becomes the rule's key. Each url then looks up the
rules under its own tokens, and only these run their regular expression.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roadwatch.llm.url_rules import WORD_RULES


@dataclass(frozen=True)
class UrlRule:
    """``block`` or ``allow`` urls that fit ``text``.

    ``host/path`` fits the host and its subdomains where the path begins so. In
    a text with ``*``, which stands for any characters, the whole of host and
    path must fit.

    With ``part`` ``host`` or ``path`` the text is words instead, which fit where
    they follow each other there, in upper or lower case. They stand whole, except
    that ``*`` at an end of the text lets the name go on.
    """

    verdict: str
    text: str
    part: str = ""

    @property
    def pattern(self) -> str:
        """The rule as a regular expression over host and path."""
        if self.part:
            before = "" if self.text.startswith("*") else "(?<![a-z0-9])"
            after = "" if self.text.endswith("*") else "(?![a-z0-9])"
            words = "[^a-z0-9/]+".join(map(re.escape, self.text.strip("*").split()))
            return f"(?si)^[^/]*{'/.*' if self.part == 'path' else ''}{before}{words}{after}"
        if "*" in self.text:
            return "(?s)^" + ".*".join(map(re.escape, self.text.split("*"))) + "$"
        host, slash, path = self.text.partition("/")
        return rf"(?s)^(?:[^/]*\.)?{re.escape(host)}{re.escape(slash + path)}"

    @property
    def tokens(self) -> list[str]:
        """Runs of letters and digits that stand whole in every url that fits."""
        ends_open = "*" not in self.text and not self.part
        return [m[0] for m in re.finditer(r"[A-Za-z0-9]+", self.text)
                if self.text[m.start() - 1:m.start()] != "*" and self.text[m.end():m.end() + 1] != "*"
                and not (ends_open and "/" in self.text and m.end() == len(self.text))]


#: Top-level rules of the crawl.
SITE_RULES = [UrlRule("block", "net/"), UrlRule("allow", "example.net/en/"), UrlRule("block", "example.com/de/"), UrlRule("allow", "org/fr/")]
#: Rules for pages of unwanted kinds, whatever the site.
PATTERN_RULES = [UrlRule(verdict, text.strip(), part) for part, verdict, texts in WORD_RULES for text in texts.split(",")]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, A-Z lower-cased, and path; both empty for a null url or one without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)://(.*)", 1), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def _rule_table(df: DataFrame, rules: list[UrlRule], fixed: int) -> DataFrame:
    rows = [F.struct(F.lit(i).alias("rule_id"), F.lit(r.verdict).alias("rule_verdict"), F.lit(r.text).alias("rule_text"),
                     F.lit(r.pattern).alias("pattern"), F.lit(i < fixed).alias("site_rule"),
                     (F.array(*[F.lit(t.lower()) for t in r.tokens]) if r.tokens else F.array(F.lit(""))).alias("tokens"))
            for i, r in enumerate(rules)]
    return df.sparkSession.range(1).select(F.inline(F.array(*rows)))


def judge_urls(pages: DataFrame, site_rules: list[UrlRule] = SITE_RULES, pattern_rules: list[UrlRule] = PATTERN_RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict, pattern_rule) per row of ``pages`` (page_id, url).

    The longest fitting site rule decides. Without one, ``rule`` is null and the
    longest fitting pattern rule decides; without that too the url is allowed.
    Rules of equal length: the earlier one. Repeated rows stay. The rules are
    arguments, so their table is as small as the lists and goes to every task.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("target", F.concat("host", "path"))
    rules = _rule_table(pages, [*site_rules, *pattern_rules], len(site_rules))
    # Every target also has the empty token, under which rules without a whole token are kept.
    tokens = urls.select("target").distinct().select("target", F.explode(F.array_distinct(F.concat(
        F.array(F.lit("")), F.split(F.lower("target"), "[^a-z0-9]+")))).alias("token"))
    wanted = rules.select("rule_id", F.explode("tokens").alias("token"))
    common = tokens.join(F.broadcast(wanted.select("token").distinct()), "token").groupBy("token").count()
    rarest = Window.partitionBy("rule_id").orderBy(F.coalesce("count", F.lit(0)), "token")
    index = (wanted.join(common, "token", "left").withColumn("n", F.row_number().over(rarest)).where("n = 1")
             .join(rules.drop("tokens"), "rule_id").drop("count", "n"))
    fits = tokens.join(F.broadcast(index), "token").where("target RLIKE pattern")
    order = F.struct("site_rule", F.length("rule_text"), -F.col("rule_id"))
    best = fits.groupBy("target").agg(F.max_by(F.struct("rule_text", "rule_verdict", "site_rule"), order).alias("best"))
    site = F.col("best.site_rule")
    return urls.join(best, "target", "left").select(
        "page_id", "host", "path", F.when(site, F.col("best.rule_text")).alias("rule"),
        F.coalesce("best.rule_verdict", F.lit("allow")).alias("verdict"), F.when(~site, F.col("best.rule_text")).alias("pattern_rule"))
