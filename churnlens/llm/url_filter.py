"""Verdicts on URLs by allow and block rules, before their pages enter a corpus.

A rule list may be long, and most of its rules share no word with a given URL. Each rule is therefore kept under its
rarest literal token, rarest among the URLs at hand. The tokens of a URL fetch its candidate rules, and only those run
their regular expressions. Rules that have no token of their own are tried on every URL.

Two kinds of rule exist. A site rule such as `example.net/en/` covers the host, all its subdomains, and every path that
starts alike; the longest fitting one decides. A pattern such as `^casino^` is looked for in the whole URL when no site
rule fits: `^` stands for an end of the URL or a character that is no letter or digit, `*` for any characters.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.documents import map_texts
from churnlens.sources.tables import table_path

#: Every task holds all rules, so a list may have this many characters at most.
MOST_RULE_CHARACTERS = 50_000_000

_PARTS = re.compile(r"://([^/?#]*)([^?#]*)")
_TOKEN = re.compile(r"[a-z0-9]+")


class Rule(NamedTuple):
    text: str
    action: str  # allow or block


#: Sites that a crawl of the example domains takes or leaves.
SITE_RULES = [Rule("net/", "block"), Rule("example.net/en/", "allow"), Rule("example.com/de/", "block"), Rule("org/fr/", "allow")]
#: Words that mark gambling, pharmacy, adult, advertising and spam sites.
JUNK_PATTERNS = [Rule(f"^{word}^", "block") for word in ["ads", "adult", "bets", "casino", "pills", "spam"]]


def _lower(text: str) -> str:
    """The text with A-Z, and no other letters, in lower case."""
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def is_pattern(rule: Rule) -> bool:
    return "^" in rule.text or "*" in rule.text


def split_url(url: str) -> tuple[str, str]:
    """Host in lower case and path; both are empty without `://`."""
    found = _PARTS.search(url)
    return (_lower(found[1]), found[2]) if found else ("", "")


def compile_rule(rule: Rule) -> re.Pattern:
    """What a URL must match from its start: host and path for a site rule, all of it in lower case for a pattern."""
    if is_pattern(rule):
        pieces = ["".join(r"(?:\A|\Z|[^a-z0-9])" if c == "^" else re.escape(c) for c in part) for part in _lower(rule.text).split("*")]
        # The first place that fits leaves the most for the rest, so no piece is ever tried again.
        return re.compile("".join(f"(?>.*?{piece})" for piece in pieces), re.DOTALL)
    host, slash, path = rule.text.partition("/")
    if not host or not slash:
        raise ValueError(f"a site rule needs a host and a slash: {rule.text!r}")
    return re.compile(rf"(?:[^/]*\.)?{re.escape(_lower(host))}/{re.escape(path)}", re.DOTALL)


def whole_tokens(rule: Rule) -> list[str]:
    """Runs of letters and digits that every fitting URL has as whole runs, too."""
    text = _lower(rule.text)
    start_is_edge = not is_pattern(rule)  # a dot or nothing precedes a site rule's host
    return [
        m[0]
        for m in _TOKEN.finditer(text)
        if (text[m.start() - 1] != "*" if m.start() else start_is_edge) and m.end() < len(text) and text[m.end()] != "*"
    ]


class RuleIndex:
    """Compiled rules under their rarest tokens; `counts` says in how many URLs a token occurs."""

    def __init__(self, rules: list[Rule], counts: dict[str, int]):
        self.by_token: dict[str, list] = {}
        self.always: list = []
        for rule in dict.fromkeys(rules):
            tokens = whole_tokens(rule)
            place = self.by_token.setdefault(min(tokens, key=lambda t: (counts.get(t, 0), t)), []) if tokens else self.always
            place.append((is_pattern(rule), -len(rule.text), rule, compile_rule(rule)))

    def judge(self, url: str) -> tuple[str, str, Rule | None]:
        """Host, path and the rule that decides: the longest site rule, else the longest pattern.

        Rules of equal length rank by text, and `allow` before `block` for the same text.
        """
        host, path = split_url(url)
        low, place = _lower(url), host + path
        candidates = [*self.always, *(r for token in set(_TOKEN.findall(low)) for r in self.by_token.get(token, ()))]
        for pattern, _, rule, expression in sorted(candidates, key=lambda r: r[:3]):
            if expression.match(low if pattern else place):
                return host, path, rule
        return host, path, None


def count_tokens(urls: DataFrame, tokens: list[str]) -> dict[str, int]:
    """In how many of all rows the column `text` has each of these tokens; one number per token reaches the driver."""
    if not tokens:
        return {}
    wanted = urls.sparkSession.createDataFrame([(t,) for t in tokens], "token string")
    present = urls.select(F.explode(F.array_distinct(F.split(F.lower("text"), "[^a-z0-9]+"))).alias("token"))
    return dict(present.join(F.broadcast(wanted), "token").groupBy("token").count().collect())


def judge_urls(pages: DataFrame, rules: list[Rule], key: str = "page_id", default: str = "allow") -> DataFrame:
    """One row per page: `key`, `host`, `path`, the fitting site `rule`, the fitting `pattern`, and the `verdict`.

    A NULL URL counts as empty and gets the default verdict, as does any URL that no rule fits. Repeated rows are judged
    alike; other columns of the input are ignored.
    """
    if sum(len(r.text) for r in rules) > MOST_RULE_CHARACTERS:
        raise ValueError(f"the rules have more than {MOST_RULE_CHARACTERS:,} characters; judge the pages by parts of the list")
    urls = pages.select(F.col(key).alias("doc_id"), F.col("url").alias("text"))
    index = RuleIndex(rules, count_tokens(urls, sorted({t for r in rules for t in whole_tokens(r)})))

    def work(texts: list[str]) -> dict[str, list]:
        hosts, paths, found = zip(*map(index.judge, texts))
        return {
            "host": list(hosts),
            "path": list(paths),
            "rule": [r.text if r and not is_pattern(r) else None for r in found],
            "verdict": [r.action if r else default for r in found],
            "pattern": [r.text if r and is_pattern(r) else None for r in found],
        }

    judged = map_texts(urls, work, "host string, path string, rule string, verdict string, pattern string")
    return judged.withColumnRenamed("doc_id", key)


def page_verdicts(spark: SparkSession, source: str, rules: list[Rule] = SITE_RULES + JUNK_PATTERNS) -> DataFrame:
    """Verdict on every page of the table `pages` in the folder `source`."""
    return judge_urls(spark.read.parquet(table_path(source, "pages")).select("page_id", "url"), rules)
