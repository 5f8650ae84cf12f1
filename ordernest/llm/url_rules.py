"""Allow or block urls by rules that are looked up through their rarest token.

Two kinds of rules share one index. A *site rule* like ``example.net/en/`` fits a
host with all its subdomains and a path prefix; the longest fitting one decides.
A *pattern* is text that may stand anywhere in host and path, whatever its case;
patterns block what no site rule decides. In a pattern ``*`` stands for anything and
``^`` for a separator or the end; ``|`` at either end ties it to that end of the
address, and ``||`` in front to the start of a part of the host. Each rule is filed under that of its words (runs of letters
and digits) which the urls themselves hold least often. A url fetches the rules
filed under its own words, and only those run their regular expression, so the
cost of a url hardly depends on the number of rules.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordernest.sources.tables import read_table

SITE_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
# Addresses of adverts, trackers, link farms and adult or gambling sites.
BLOCKED_PATTERNS = [
    "||ads.", "||ad.", "||adserver.", "||adservice.", "||banners.", "/ads/", "/adserver/", "/adverts/", "/banners/", "/popunder/",
    "/popup/ad", "/sponsored-links/",
    "||tracker.", "||tracking.", "||pixel.", "/tracking/*pixel", "/pixel.gif|", "/beacon.gif|", "/webbug.",
    "/link-exchange^", "/linkfarm^", "/free-backlinks^",
    "||casino.", ".casino/", "/casino/", "/online-casino^", "/sports-betting^", "/slot-machines^", ".bet/", ".poker/",
    "||porn.", "||xxx.", ".porn/", ".xxx/", ".adult/", ".sex/", "/porn/", "/xxx/", "/sex-videos^", "/escorts^",
]

_UPPER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
_WORD = re.compile("[a-z0-9]+")


def rule_words(rule: str, site: bool) -> list[str]:
    """Words that every url fitting the rule holds as whole words: those with a
    literal character other than a letter or digit, or the host's start, on both sides."""
    text = rule.translate(_UPPER)
    return [m[0] for m in _WORD.finditer(text)
            if (m.start() > 0 and text[m.start() - 1] != "*" or m.start() == 0 and site)
            and m.end() < len(text) and text[m.end()] != "*"]


def count_words(urls: DataFrame, words: Sequence[str]) -> dict[str, int]:
    """How many urls hold each of ``words``: a table no longer than the rules."""
    known = F.broadcast(urls.sparkSession.createDataFrame([(w,) for w in words], "word string"))
    held = urls.select(F.explode(F.array_distinct(F.split(F.lower("url"), "[^a-z0-9]+"))).alias("word"))
    return {r["word"]: r["count"] for r in held.join(known, "word").groupBy("word").count().collect()}


@cache
def rule_regex(rule: str, site: bool) -> re.Pattern:
    """What a rule's address (a pattern's in lower case) must match from its start."""
    if site:
        host, slash, path = rule.partition("/")
        return re.compile(r"(?:[^/]*\.)?" + re.escape(host.translate(_UPPER) + slash + path))
    text, start, end = rule.translate(_UPPER), ".*?", ""
    if text.startswith("||"):
        text, start = text[2:], r"(?:[^/]*\.)?"
    elif text.startswith("|"):
        text, start = text[1:], ""
    if text.endswith("|"):
        text, end = text[:-1], r"\Z"
    special = {"*": ".*?", "^": r"(?:[^a-z0-9_.%-]|\Z)"}
    return re.compile(start + "".join(special.get(c) or re.escape(c) for c in text) + end, re.DOTALL)


class RuleIndex:
    """Rules by their rarest word; rules without a usable word are tried on every url."""

    def __init__(self, site_rules: Mapping[str, str], patterns: Sequence[str], counts: Mapping[str, int]):
        self.by_word: dict[str, list[tuple[str, bool]]] = defaultdict(list)
        self.always: list[tuple[str, bool]] = []
        for site, rules in ((True, site_rules), (False, patterns)):
            for rule in rules:
                words = rule_words(rule, site)
                if words:
                    self.by_word[min(words, key=lambda w: (counts.get(w, 0), -len(w), w))].append((rule, site))
                else:
                    self.always.append((rule, site))

    def fitting(self, host: str, path: str) -> tuple[str | None, str | None]:
        """The longest site rule and the first pattern that fit, or None."""
        address = host + path
        lower = address.translate(_UPPER)
        rules = [*self.always]
        for word in set(_WORD.findall(lower)):
            rules += self.by_word.get(word, ())
        fits = [(site, rule) for rule, site in rules if rule_regex(rule, site).match(address if site else lower)]
        return (max((r for site, r in fits if site), key=lambda r: (len(r), r), default=None),
                min((r for site, r in fits if not site), default=None))


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z as a-z) and path; both empty for None and without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    host = re.match("[^/?#]*", rest)[0]
    return host.translate(_UPPER), re.match("[^?#]*", rest[len(host):])[0]


def judge_urls(pages: DataFrame, site_rules: Mapping[str, str] = SITE_RULES,
               patterns: Sequence[str] = tuple(BLOCKED_PATTERNS)) -> DataFrame:
    """Per row of ``pages`` (``page_id, url``): ``page_id, host, path, rule``
    (the deciding site rule, else NULL), ``verdict`` (``allow`` or ``block``) and
    ``pattern`` (the pattern that blocks it where no site rule decides).

    A url that nothing fits, a NULL url and one without ``://`` are allowed.
    Repeated rows are judged once each; other columns are ignored. The rules
    are lists given by the caller and sent to every task.
    """
    words = sorted({w for site, rules in ((True, site_rules), (False, patterns)) for r in rules for w in rule_words(r, site)})
    index = RuleIndex(site_rules, patterns, count_words(pages, words) if words else {})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for url in batch.column("url").to_pylist():
                host, path = split_url(url)
                rule, pattern = index.fitting(host, path)
                verdict = site_rules[rule] if rule else "block" if pattern else "allow"
                rows.append((host, path, rule, verdict, None if rule else pattern))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), *(pa.array(c, pa.string()) for c in columns)],
                                             names=["page_id", "host", "path", "rule", "verdict", "pattern"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string")).mapInArrow(
        run, "page_id long, host string, path string, rule string, verdict string, pattern string")


def judge_urls_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Judge every url of the ``pages`` table."""
    return judge_urls(read_table(spark, source_dir, "pages"))
