"""Social accounts and message feeds: follow graphs, newest messages, parts of day, copies, time zones.

``accounts`` holds one row per account with the list of account ids it
follows; exploding the lists gives the follow edges, which are joined to the
accounts table to name the followees. Popular accounts are followed from
everywhere, so that join has hot keys; adaptive execution splits skewed
partitions. ``posts`` is a feed with redelivered identical copies and late
arrivals; every job that counts messages first reduces it to one row per
``msg_id``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.times import parse_feed_time, utc_to_zone
from quarry.session import run_folder, stored
from quarry.streaming.feed import (
    DEFAULT_BOX,
    append_to_folder,
    count_hourly,
    hourly_counts,
    in_bbox,
    parse_messages,
    read_feed,
    take_first,
)
from quarry.operators.influence import influence
from quarry.operators.ordering import row_positions
from quarry.operators.relational import count_copies, top_n_per_group
from quarry.sources.tables import read_table

# Hours (UTC, inclusive) that make a morning and an afternoon; the rest is night.
MORNING_HOURS = (4, 11)
AFTERNOON_HOURS = (12, 19)
DEFAULT_ZONE = "Europe/Madrid"


def accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "accounts")


def posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posts")


def follow_edges(accts: DataFrame) -> DataFrame:
    """Distinct (account_id, followee_id) pairs from the follow lists of distinct accounts, NULL ids left out."""
    edges = accts.select("account_id", F.explode(F.array_distinct("friend_ids")).alias("followee_id"))
    return edges.filter(F.col("followee_id").isNotNull())


def known_followees(followers: DataFrame, accts: DataFrame) -> DataFrame:
    """Follow edges of ``followers`` whose followee is in ``accts``, with its name and follower count."""
    people = accts.select(
        F.col("account_id").alias("followee_id"),
        F.col("screen_name").alias("followee_name"),
        F.col("followers_count").alias("followee_followers"),
    )
    return follow_edges(followers).join(people, "followee_id")


def followee_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: distinct followed ids and how many of them are known accounts."""
    accts = accounts(spark, data_dir)
    ids = accts.select(F.col("account_id").alias("followee_id")).withColumn("_known", F.lit(1))
    edges = follow_edges(accts).join(ids, "followee_id", "left")
    per = edges.groupBy("account_id").agg(F.count(F.lit(1)).alias("_n"), F.count("_known").alias("_k"))
    out = accts.select("account_id", "screen_name", "friend_ids").join(per, "account_id", "left")
    listed = F.col("friend_ids").isNotNull()
    return out.select(
        "account_id",
        "screen_name",
        F.when(listed, F.coalesce("_n", F.lit(0))).alias("n_followees"),
        F.when(listed, F.coalesce("_k", F.lit(0))).alias("n_known"),
    )


FOLLOWEE_COUNTS_SQL = """
WITH e AS (SELECT DISTINCT account_id, f AS followee_id FROM (SELECT account_id, unnest(friend_ids) AS f FROM accounts) WHERE f IS NOT NULL),
k AS (SELECT e.account_id, count(*) AS n, count(a.account_id) AS kn FROM e LEFT JOIN accounts a ON a.account_id = e.followee_id GROUP BY e.account_id)
SELECT a.account_id, a.screen_name, CASE WHEN a.friend_ids IS NOT NULL THEN coalesce(k.n, 0) END AS n_followees,
       CASE WHEN a.friend_ids IS NOT NULL THEN coalesce(k.kn, 0) END AS n_known
FROM accounts a LEFT JOIN k USING (account_id)
"""


def followees_by_name(spark: SparkSession, data_dir: str, handle: str = "Zenoblisfenmikor") -> DataFrame:
    """The known accounts followed by ``handle`` (matched ignoring case), most followed first.

    Positions come from a distributed ranking, so a very long follow list is
    never sorted in one task.
    """
    accts = accounts(spark, data_dir)
    me = accts.filter(F.lower("screen_name") == handle.lower())
    rows = known_followees(me, accts).select("followee_id", "followee_name", "followee_followers").distinct()
    ranked = row_positions(rows, "followee_followers", tiebreak=["followee_id"], name="_pos", descending=True)
    return ranked.select(
        "followee_id", "followee_name", "followee_followers", (F.col("_pos") + 1).cast("int").alias("position")
    )


FOLLOWEES_BY_NAME_SQL = """
WITH me AS (SELECT friend_ids FROM accounts WHERE lower(screen_name) = lower('Zenoblisfenmikor')),
f AS (SELECT DISTINCT unnest(friend_ids) AS followee_id FROM me)
SELECT a.account_id AS followee_id, a.screen_name AS followee_name, a.followers_count AS followee_followers,
       CAST(row_number() OVER (ORDER BY a.followers_count DESC, a.account_id) AS INTEGER) AS position
FROM f JOIN accounts a ON a.account_id = f.followee_id
"""


def top_followee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account, the known followee with most followers (ties to the smaller id)."""
    accts = accounts(spark, data_dir)
    edges = known_followees(accts, accts)
    best = F.min(F.struct(-F.col("followee_followers"), F.col("followee_id"), F.col("followee_name"), F.col("followee_followers")))
    picked = edges.groupBy("account_id").agg(best.alias("_b"))
    return picked.select(
        "account_id",
        F.col("_b.followee_id").alias("top_followee_id"),
        F.col("_b.followee_name").alias("top_followee_name"),
        F.col("_b.followee_followers").alias("top_followee_followers"),
    )


TOP_FOLLOWEE_SQL = """
WITH e AS (SELECT DISTINCT account_id, unnest(friend_ids) AS followee_id FROM accounts),
k AS (SELECT e.account_id, a.account_id AS fid, a.screen_name AS fname, a.followers_count AS ff
      FROM e JOIN accounts a ON a.account_id = e.followee_id)
SELECT account_id, fid AS top_followee_id, fname AS top_followee_name, ff AS top_followee_followers FROM k
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY ff DESC, fid) = 1
"""


def account_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: how many known accounts follow it, and its influence in the follow graph.

    Influence is PageRank over the accounts of the table: being followed by
    influential accounts counts more, most of all if they follow few others.
    Unknown ids and an account's own id in its list do not count.
    """
    accts = accounts(spark, data_dir)
    known = accts.select(F.col("account_id").alias("followee_id"))
    edges = stored(follow_edges(accts).where("account_id <> followee_id").join(known, "followee_id"), "follow-edges")
    lists = edges.groupBy("account_id").agg(F.collect_list("followee_id").alias("targets"))
    lists = stored(accts.select("account_id").join(lists, "account_id", "left").select(F.col("account_id").alias("id"), "targets"), "follow-lists")
    followers = edges.groupBy(F.col("followee_id").alias("account_id")).agg(F.count("*").alias("n_followers"))
    found = influence(lists).withColumnRenamed("id", "account_id")
    return accts.select("account_id", "screen_name").join(followers, "account_id", "left").join(found, "account_id").select(
        "account_id", "screen_name", F.coalesce("n_followers", F.lit(0)).cast("long").alias("n_followers"), "influence"
    )


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per msg_id (redelivered copies are identical) with the parsed UTC time."""
    return posts(spark, data_dir).dropDuplicates(["msg_id"]).withColumn("created_ts", parse_feed_time(F.col("created_at")))


def latest_per_author(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` newest messages of every author by message time, then msg_id, both descending."""
    rows = messages(spark, data_dir).select(F.col("user.id").alias("user_id"), "msg_id", "created_ts", "text")
    ranked = top_n_per_group(rows, ["user_id"], [F.desc_nulls_last("created_ts"), F.desc("msg_id")], n)
    return ranked.select("user_id", "msg_id", "created_ts", "text", F.col("rank").cast("int"))


_FEED_TS_SQL = "CAST(strptime(regexp_replace(trim(created_at), '^\\S+\\s+', ''), '%b %d %H:%M:%S +0000 %Y') AS TIMESTAMP)"

LATEST_PER_AUTHOR_SQL = f"""
WITH m AS (SELECT DISTINCT ON (msg_id) * FROM posts),
r AS (SELECT user.id AS user_id, msg_id, {_FEED_TS_SQL} AS created_ts, text FROM m)
SELECT user_id, msg_id, created_ts, text,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY created_ts DESC NULLS LAST, msg_id DESC) AS INTEGER) AS rank
FROM r QUALIFY rank <= 5
"""


def part_of_day_label(hour) -> F.Column:
    """'morning', 'afternoon' or 'night' for an hour of the day."""
    return (
        F.when(hour.between(*MORNING_HOURS), "morning").when(hour.between(*AFTERNOON_HOURS), "afternoon").otherwise("night")
    )


def part_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct messages per part of the day (UTC hours) and their share of all timed messages."""
    timed = messages(spark, data_dir).filter(F.col("created_ts").isNotNull())
    counts = timed.groupBy(part_of_day_label(F.hour("created_ts")).alias("part_of_day")).agg(
        F.count(F.lit(1)).alias("n_messages")
    )
    total = counts.select(F.sum("n_messages")).scalar()
    return counts.withColumn("share", F.col("n_messages") / total)


PART_OF_DAY_SQL = f"""
WITH m AS (SELECT DISTINCT ON (msg_id) * FROM posts),
h AS (SELECT hour({_FEED_TS_SQL}) AS hr FROM m WHERE {_FEED_TS_SQL} IS NOT NULL),
p AS (SELECT CASE WHEN hr BETWEEN 4 AND 11 THEN 'morning' WHEN hr BETWEEN 12 AND 19 THEN 'afternoon' ELSE 'night' END AS part_of_day FROM h)
SELECT part_of_day, count(*) AS n_messages, count(*) / (SELECT count(*) FROM p) AS share FROM p GROUP BY part_of_day
"""


def dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct delivered row, with how many times it was delivered."""
    return count_copies(posts(spark, data_dir), "n_copies")


def dst_shift(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Local time in ``zone`` plus one calendar day, and plus 24 elapsed hours."""
    rows = messages(spark, data_dir).select("msg_id", "created_ts")
    local = utc_to_zone(F.col("created_ts"), zone)
    return rows.select(
        "msg_id",
        local.alias("local_ts"),
        (local + F.expr("INTERVAL 1 DAY")).alias("wall_plus_24h"),
        utc_to_zone(F.col("created_ts") + F.expr("INTERVAL 24 HOURS"), zone).alias("elapsed_plus_24h"),
    )


def stream_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the parse stream over the feed into a fresh folder and return what it appended."""
    out, ckpt = run_folder(spark, "feed-parse"), run_folder(spark, "feed-parse-checkpoint")
    append_to_folder(parse_messages(read_feed(spark, _feed_path(data_dir))), out, ckpt).awaitTermination()
    return spark.read.parquet(out)


def stream_bbox(spark: SparkSession, data_dir: str, box: tuple[float, float, float, float] = DEFAULT_BOX) -> DataFrame:
    """Run the bounding-box stream over the feed into a fresh folder and return what it appended."""
    out, ckpt = run_folder(spark, "feed-bbox"), run_folder(spark, "feed-bbox-checkpoint")
    append_to_folder(in_bbox(read_feed(spark, _feed_path(data_dir)), box), out, ckpt).awaitTermination()
    return spark.read.parquet(out)


def stream_take(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Take the first ``n`` parsed messages of the feed stream into a fresh folder and return them."""
    out, ckpt = run_folder(spark, "feed-take"), run_folder(spark, "feed-take-checkpoint")
    take_first(spark, parse_messages(read_feed(spark, _feed_path(data_dir))), n, out, ckpt)
    try:
        return spark.read.parquet(out).drop("batch_id")
    except AnalysisException:
        return spark.createDataFrame([], "msg_id bigint, created_ts timestamp_ntz, screen_name string, text string")


def _feed_path(data_dir: str) -> str:
    """A file pattern naming the feed file; a file stream source watches patterns or folders, not files."""
    return f"{data_dir.rstrip('/')}/posts[.]parquet"


def account_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages, retweets and times retweeted of every account, silent ones included."""
    sent = messages(spark, data_dir).select(F.col("user.id").alias("account_id"), "msg_id", "retweeted_id", "created_ts")
    echoes = sent.where("retweeted_id is not null").groupBy(F.col("retweeted_id").alias("msg_id")).agg(F.count("*").alias("echoes"))
    totals = sent.join(echoes, "msg_id", "left").groupBy("account_id").agg(
        F.count("*").alias("n_messages"), F.count("retweeted_id").alias("n_retweets"), F.sum("echoes").alias("n_times_retweeted"),
        F.min("created_ts").alias("first_ts"), F.max("created_ts").alias("last_ts"),
    )
    counts = ["n_messages", "n_retweets", "n_times_retweeted"]
    return accounts(spark, data_dir).select("account_id").join(totals, "account_id", "left").fillna(0, subset=counts)


ACCOUNT_ACTIVITY_SQL = f"""
WITH m AS (SELECT DISTINCT ON (msg_id) * FROM posts),
e AS (SELECT retweeted_id AS msg_id, count(*) AS echoes FROM m WHERE retweeted_id IS NOT NULL GROUP BY 1),
t AS (SELECT m.user.id AS account_id, count(*) AS n_messages, count(retweeted_id) AS n_retweets, sum(echoes) AS n_times_retweeted,
             min({_FEED_TS_SQL}) AS first_ts, max({_FEED_TS_SQL}) AS last_ts FROM m LEFT JOIN e USING (msg_id) GROUP BY 1)
SELECT a.account_id, coalesce(n_messages, 0) AS n_messages, coalesce(n_retweets, 0) AS n_retweets,
       CAST(coalesce(n_times_retweeted, 0) AS BIGINT) AS n_times_retweeted, first_ts, last_ts
FROM accounts a LEFT JOIN t USING (account_id)
"""


#: Accounts that get a follow list together, and accounts whose suggestions one task counts.
ACCOUNTS_PER_BLOCK = 100
ACCOUNTS_PER_TASK = 500


def follow_suggestions(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """For every account the ``n`` accounts it does not follow that most of those it follows do, ties by id.

    Whoever follows a popular account needs its follow list. The accounts are
    divided into small blocks, and each block gets one copy of every list that it
    needs. Paths are only formed in the task that counts those of the block.
    """
    accts = accounts(spark, data_dir).select("account_id", "friend_ids").where("account_id is not null")
    own = F.filter(F.array_distinct("friend_ids"), lambda x: x.isNotNull() & (x != F.col("account_id")))
    follows = accts.select("account_id", own.alias("ids")).where(F.size("ids") > 0)

    size = follows.count()
    block = F.pmod(F.xxhash64("account_id"), F.lit(size // ACCOUNTS_PER_BLOCK + 1)).alias("block")
    edges = follows.select("account_id", block, F.explode("ids").alias("via"))
    readers = edges.groupBy("via", "block").agg(F.collect_list("account_id").alias("readers"))
    lists = readers.join(follows.withColumnRenamed("account_id", "via"), "via").select("block", "readers", "ids", F.lit(1).alias("path"))
    followed = follows.select(block, F.array("account_id").alias("readers"), "ids", F.lit(None).cast("int").alias("path"))
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // ACCOUNTS_PER_TASK)
    dealt = lists.unionByName(followed).repartition(tasks, "block")
    paths = dealt.select("block", F.explode("readers").alias("account_id"), "ids", "path").select("block", "account_id", F.explode("ids").alias("suggested_id"), "path")
    common = paths.where("suggested_id <> account_id").groupBy("block", "account_id", "suggested_id")
    open_ = common.agg(F.count("path").alias("n_common"), F.count("*").alias("rows")).where("n_common = rows")
    ranked = top_n_per_group(open_, ["block", "account_id"], [F.desc("n_common"), "suggested_id"], n)
    return ranked.select("account_id", "rank", "suggested_id", "n_common")


FOLLOW_SUGGESTIONS_SQL = """
WITH e AS (SELECT DISTINCT account_id AS a, f AS b FROM (SELECT account_id, unnest(friend_ids) AS f FROM accounts) WHERE f IS NOT NULL AND f <> account_id),
p AS (SELECT x.a, y.b AS c, count(*) AS n FROM e x JOIN e y ON x.b = y.a WHERE x.a <> y.b GROUP BY ALL)
SELECT a AS account_id, CAST(row_number() OVER (PARTITION BY a ORDER BY n DESC, c) AS INTEGER) AS rank, c AS suggested_id, n AS n_common
FROM p ANTI JOIN e ON p.a = e.a AND p.c = e.b QUALIFY rank <= 5
"""


def stream_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed by hour and language into a fresh folder, each message once, and return the counts."""
    store, ckpt = run_folder(spark, "feed-hourly"), run_folder(spark, "feed-hourly-checkpoint")
    count_hourly(read_feed(spark, _feed_path(data_dir)), store, ckpt).awaitTermination()
    return hourly_counts(spark, store)


STREAM_HOURLY_SQL = f"""
WITH m AS (SELECT DISTINCT ON (msg_id) *, {_FEED_TS_SQL} AS sent FROM posts)
SELECT date_trunc('hour', sent) AS hour_start, lang, count(*) AS n_messages, count(retweeted_id) AS n_retweets
FROM m WHERE sent IS NOT NULL GROUP BY ALL
"""


#: A '#' that no word character precedes, and the word characters after it: letters and marks of any script, digits, '_'.
HASHTAG = r"(?<![\p{L}\p{M}\p{Nd}_])#([\p{L}\p{M}\p{Nd}_]+)"


def daily_hashtags(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` hashtags that most accounts used each day, with the accounts that used them the day before."""
    tags = F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(HASHTAG), F.lit(1)), F.lower))
    used = messages(spark, data_dir).select(F.to_date("created_ts").alias("day"), F.col("user.id").alias("account"), F.explode(tags).alias("hashtag"))
    by_account = used.where("day is not null").groupBy("day", "hashtag", "account").agg(F.count("*").alias("n"))
    counts = by_account.groupBy("day", "hashtag").agg(F.count("account").alias("n_accounts"), F.sum("n").alias("n_messages"))
    last = Window.partitionBy("hashtag").orderBy("day")
    before = F.when(F.lag("day").over(last) == F.date_sub("day", 1), F.lag("n_accounts").over(last))
    counts = counts.withColumn("n_accounts_before", F.coalesce(before, F.lit(0))).where("n_accounts > 0")
    ranked = top_n_per_group(counts, ["day"], [F.desc("n_accounts"), "hashtag"], n)
    return ranked.select("day", "rank", "hashtag", "n_accounts", "n_messages", "n_accounts_before")


def retweet_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message that retweets lead back to, with the size, depth and accounts of its cascade.

    Each retweet points to the message it repeats. In every round all pointers
    jump to where their targets point, so chains of any length end after as many
    rounds as their length has binary digits. What still moves then runs in a circle.
    """
    sent = stored(messages(spark, data_dir).select("msg_id", "retweeted_id", F.col("user.id").alias("account")), "messages")
    retweets = sent.where("retweeted_id is not null")
    ways = stored(retweets.select("msg_id", F.col("retweeted_id").alias("at"), F.lit(1).cast("long").alias("steps"), F.lit(True).alias("open")), "ways")
    for _ in range(ways.count().bit_length() + 1):
        if ways.where("open").isEmpty():
            break
        ahead = ways.select(F.col("msg_id").alias("at"), F.col("at").alias("next"), F.col("steps").alias("more"))
        moved = ways.where("open").join(ahead, "at", "left").select(
            "msg_id", F.coalesce("next", "at").alias("at"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"), F.col("next").isNotNull().alias("open")
        )
        ways = stored(moved.unionByName(ways.where("not open")), "ways")
    ended = ways.where("not open").join(retweets, "msg_id").withColumn("direct", F.col("steps") == 1)
    by_account = ended.groupBy("at", "account").agg(F.count("*").alias("n"), F.count_if("direct").alias("direct"), F.max("steps").alias("depth"))
    cascades = by_account.groupBy(F.col("at").alias("root_id")).agg(
        F.sum("n").alias("n_retweets"), F.sum("direct").alias("n_direct"), F.max("depth").cast("int").alias("depth"), F.count("account").alias("n_accounts")
    )
    known = sent.select(F.col("msg_id").alias("root_id"), F.lit(True).alias("known"))
    return cascades.join(known, "root_id", "left").select(
        "root_id", F.coalesce("known", F.lit(False)).alias("root_delivered"), "n_retweets", "n_direct", "depth", "n_accounts"
    )
