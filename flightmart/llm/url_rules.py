"""Allow and block rules for URLs by a sort-merge range join.

A host becomes a key with its labels reversed, so a rule's host and all its
subdomains are one interval of keys.  The pages are dealt and sorted by key; each
task sweeps its pages once beside the sorted rules and keeps a stack of the
nested hosts that cover the current key.  Pages of one large host may spread
over tasks, since the key ends with the page's own path.

Odd input: a URL that is NULL or lacks ``://`` has an empty host and path and
gets the default verdict; so does one without a path, since rules start with /.
"""

from __future__ import annotations

from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: (verdict, host, path): a rule holds for the host, its subdomains and longer paths.
CRAWL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def host_and_path(url: Column | str) -> tuple[Column, Column]:
    url = F.col(url) if isinstance(url, str) else url
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def _key(host: str) -> str:
    return ".".join(reversed(host.split("."))) + "."


def _sweep(rules):
    """Walk over pages sorted by key, beside the rules sorted by key."""
    by_host = []
    for key, own in groupby(sorted((_key(host), path, host, verdict) for verdict, host, path in rules),
                            key=lambda r: r[0]):
        paths = {path: (host + path, verdict) for _, path, host, verdict in own}
        by_host.append((key, paths, sorted({len(p) for p in paths}, reverse=True)))

    def judge(stack, path):
        for _, paths, lengths in reversed(stack):
            for n in lengths:
                if path[:n] in paths and len(path) >= n:
                    return paths[path[:n]]
        return None, None

    def sweep(batches):
        coming, stack = 0, []
        for batch in batches:
            keys, paths = batch.column("_key").to_pylist(), batch.column("path").to_pylist()
            found = []
            for key, path in zip(keys, paths):
                while coming < len(by_host) and by_host[coming][0] <= key:
                    while stack and not by_host[coming][0].startswith(stack[-1][0]):
                        stack.pop()
                    stack.append(by_host[coming])
                    coming += 1
                while stack and not key.startswith(stack[-1][0]):
                    stack.pop()
                found.append(judge(stack, path))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("page_id", "host", "path")),
                 pa.array([r for r, _ in found], pa.string()), pa.array([v for _, v in found], pa.string())],
                names=["page_id", "host", "path", "rule", "verdict"])
    return sweep


def judge_urls(pages: DataFrame, rules=CRAWL_RULES, default: str = "allow", page_id: str = "page_id",
               url: str = "url") -> DataFrame:
    """Per page: host, path, the longest rule that fits, and the verdict.

    ``rules`` is a list in the caller's memory and travels to every task.  The
    rule with the longest host wins, then the one with the longest path.
    """
    pages = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("_url"))
    host, path = host_and_path("_url")
    key = F.concat(F.array_join(F.reverse(F.split("host", r"\.")), "."), F.lit("."))
    keyed = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("_key", key)
    kind = dict(keyed.dtypes)["page_id"]
    return (keyed.repartitionByRange("_key", "path", "page_id").sortWithinPartitions("_key")
            .mapInArrow(_sweep(rules), f"page_id {kind}, host string, path string, rule string, verdict string")
            .withColumn("verdict", F.coalesce("verdict", F.lit(default))))
