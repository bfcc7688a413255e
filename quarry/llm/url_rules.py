"""Allow and block rules for URLs, looked up in a cascade of Bloom filters.

A Bloom filter may report a key that it does not hold. The keys that a corpus
can ask for are known in full, so a second filter holds the wrongly reported
ones, a third holds the listed keys that the second reports wrongly, and so on
until a level makes no error. For the keys of that corpus the cascade then
answers exactly. Its size follows the number of listed keys, and a lookup is an
expression on the row itself: no join, no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import stored

LATER_ERROR = 1 / 16
MAX_BITS = 1 << 27


@dataclass(frozen=True)
class Level:
    """One Bloom filter: its bits, their number, and how many of them each key sets."""

    bits: bytes
    size: int
    hashes: int
    salt: int

    def places(self, key: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(self.hashes - 1)), lambda i: F.pmod(F.xxhash64(F.lit(self.salt), i, key), F.lit(self.size)))

    def reports(self, key: Column) -> Column:
        byte = lambda at: F.conv(F.hex(F.substring(F.lit(self.bits), (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        return F.forall(self.places(key), lambda at: F.getbit(byte(at), (at % 8).cast("int")) == 1)


def _level(keys: DataFrame, count: int, error: float, salt: int) -> Level:
    hashes = max(1, round(math.log2(1 / error)))
    size = 8 * max(1, math.ceil(count * hashes * 1.4427 / 8))
    if size > MAX_BITS:
        raise ValueError(f"{count} keys need a filter of {size} bits; at most {MAX_BITS} are sent to every task")
    empty = Level(b"", size, hashes, salt)
    places = keys.select(F.explode(empty.places(F.col("key"))).alias("at"))
    marks = places.groupBy((F.col("at") / 8).cast("long").alias("id")).agg(F.bit_or(F.pow(2.0, F.col("at") % 8).cast("int")).alias("byte"))
    rows = keys.sparkSession.range(size // 8).join(marks, "id", "left")
    parts = F.array_sort(F.collect_list(F.struct("id", F.lpad(F.hex(F.coalesce("byte", F.lit(0))), 2, "0").alias("text"))))
    return Level(bytes(rows.agg(F.unhex(F.concat_ws("", F.transform(parts, lambda p: p["text"])))).first()[0]), size, hashes, salt)


@dataclass(frozen=True)
class Cascade:
    """Exact membership in a list, for every key of the universe that it was built over."""

    levels: tuple[Level, ...]

    def lists(self, key: Column) -> Column:
        answer = F.lit(True)
        for level in reversed(self.levels[1:]):
            answer = ~(level.reports(key) & answer)
        return self.levels[0].reports(key) & answer if self.levels else F.lit(False)


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """A cascade that tells the ``key`` rows of ``listed`` from all others of ``universe``.

    The keys of ``universe`` are distinct. Null keys are in neither.
    """
    inside = stored(listed.where("key is not null").select("key").distinct(), "listed")
    outside = stored(universe.where("key is not null").select("key").join(inside, "key", "left_anti"), "others")
    count, rest = inside.count(), outside.count()
    levels: list[Level] = []
    while count:
        error = LATER_ERROR if levels else min(0.5, count / max(rest, 1))
        levels.append(_level(inside, count, error, len(levels)))
        wrong = stored(outside.where(levels[-1].reports(F.col("key"))), "reported")
        inside, outside, count = wrong, inside, wrong.count()
    return Cascade(tuple(levels))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host after the first ``://`` with A-Z in lower case, and the path up to ``?`` or ``#``; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages`` (``page_id, url``).

    ``rules`` are (host, path, ``allow`` or ``block``). A rule fits its host and
    all subdomains where the path starts with the rule's. The longest rule that
    fits decides; a URL that no rule fits is on no list and is allowed. A null
    URL, or one without ``://``, has an empty host and path. Repeated rows are
    judged each for itself, and other columns are ignored.
    """
    pages = pages.select("page_id", "url")
    host, path = host_and_path(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    labels = F.split("host", r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    lengths = F.array(*(F.lit(n) for n in sorted({len(path) for _, path, _ in rules})))
    starts = F.transform(F.filter(lengths, lambda n: n <= F.length("path")), lambda n: F.substring(F.col("path"), F.lit(1), n))
    keys = F.flatten(F.transform(hosts, lambda h: F.transform(starts, lambda p: F.concat(h, p))))

    universe = stored(pages.select(F.explode(keys).alias("key")).distinct(), "url-keys")
    cascades = {}
    for verdict in ("block", "allow"):
        names = [F.lit(host + path) for host, path, what in rules if what == verdict]
        listed = pages.sparkSession.range(1).select(F.explode(F.array(*names).cast("array<string>")).alias("key"))
        cascades[verdict] = build_cascade(listed, universe)
    known = F.transform(
        keys, lambda k: F.struct(F.length(k).alias("length"), k.alias("rule"), F.when(cascades["block"].lists(k), "block").when(cascades["allow"].lists(k), "allow").alias("verdict"))
    )
    best = F.array_max(F.filter(known, lambda k: k["verdict"].isNotNull()))
    return pages.withColumn("best", best).select("page_id", "host", "path", F.col("best.rule"), F.coalesce("best.verdict", F.lit("allow")).alias("verdict"))
