"""The contact network: its cores, its triangles and its most influential users.

Two users are contacts if a direct message went between them. A few accounts have contacts
in the millions, so nothing here gathers one user's neighbours or pairs them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geomarts.operators.social import direct_messages
from geomarts.sources.layout import checkpointed, stored


def contact_arcs(events: DataFrame) -> DataFrame:
    """Each pair of contacts in both directions: ``v, w``."""
    sent = direct_messages(events).select(F.col("event.message_from").alias("a"), F.col("event.message_to").alias("b")).where("a != b")
    ends = F.array(F.struct(F.col("a").alias("v"), F.col("b").alias("w")), F.struct(F.col("b").alias("v"), F.col("a").alias("w")))
    return sent.distinct().select(F.inline(ends)).distinct()


def contact_cores(arcs: DataFrame) -> DataFrame:
    """Each user's number of contacts and core number.

    The core number is the greatest k for which the user belongs to a group whose members all
    have k contacts within it. Every user starts with their number of contacts and takes, round
    by round, the greatest k for which k contacts still have k or more. These values only fall
    and come to rest at the core numbers, after as many rounds as the longest chain of
    dependence needs. Contacts are counted by value, so a round never gathers a neighbourhood.

    ``arcs`` is what :func:`contact_arcs` returns. Columns: ``user_id, contacts, core_number``.
    """
    arcs = stored(arcs)
    contacts = stored(arcs.groupBy("v").agg(F.count(F.lit(1)).alias("contacts")))
    arcs = stored(arcs.join(contacts, "v"))
    cores, total = contacts.select("v", F.col("contacts").alias("core")), None
    falling = Window.partitionBy("v").orderBy(F.col("_value").desc())
    while True:
        left = cores.agg(F.sum("core")).first()[0]
        if left == total:
            break
        total = left
        theirs = cores.select(F.col("v").alias("w"), F.col("core").alias("_value"))
        # What a contact has beyond the user's number of contacts changes nothing.
        value = F.least("_value", "contacts").alias("_value")
        values = arcs.join(theirs.hint("merge"), "w").groupBy("v", value).agg(F.count(F.lit(1)).alias("_n"))
        reached = values.select("v", F.least("_value", F.sum("_n").over(falling)).alias("_k"))
        cores = stored(reached.groupBy("v").agg(F.max("_k").alias("core")))
    return contacts.join(cores, "v").select(F.col("v").cast("string").alias("user_id"), "contacts", F.col("core").cast("int").alias("core_number"))


def contact_triangles(arcs: DataFrame) -> DataFrame:
    """Each user's number of contacts, and how many pairs of these are contacts of each other.

    Every pair of contacts is directed from the user with fewer contacts to the one with more.
    Then even an account that knows everybody has few outgoing arcs, and each triangle
    is found once, from the member with the fewest contacts.

    ``arcs`` is what :func:`contact_arcs` returns. Columns: ``user_id, contacts, triangles,
    clustering``, the last being the share of all pairs of contacts, NULL for a single contact.
    """
    arcs = checkpointed(arcs)
    contacts = checkpointed(arcs.groupBy("v").agg(F.count(F.lit(1)).alias("contacts")))
    known = arcs.join(contacts, "v").join(contacts.select(F.col("v").alias("w"), F.col("contacts").alias("_theirs")), "w")
    upward = checkpointed(known.where(F.struct("contacts", "v") < F.struct("_theirs", "w")).select("v", "w", "_theirs"))
    first = upward.select("v", F.col("w").alias("a"), F.struct("_theirs", "w").alias("_a"))
    second = upward.select("v", F.col("w").alias("b"), F.struct("_theirs", "w").alias("_b"))
    corners = first.join(second, "v").where("_a < _b").select("v", "a", "b")
    closed = corners.join(upward.select(F.col("v").alias("a"), F.col("w").alias("b")), ["a", "b"])
    counts = closed.select(F.explode(F.array("v", "a", "b")).alias("v")).groupBy("v").agg(F.count(F.lit(1)).alias("_triangles"))
    triangles, pairs = F.coalesce("_triangles", F.lit(0)), F.col("contacts") * (F.col("contacts") - 1) / 2
    return contacts.join(counts, "v", "left").select(
        F.col("v").cast("string").alias("user_id"), "contacts", triangles.alias("triangles"), F.when(F.col("contacts") > 1, triangles / pairs).alias("clustering")
    )


def contact_rank(events: DataFrame, damping: float = 0.85, tolerance: float = 1e-5) -> DataFrame:
    """PageRank of the users of the direct-message network: ``user_id, score``.

    A user passes the share ``damping`` of their score on to those they wrote to, in equal
    parts; who wrote to nobody passes it on to all. Rounds end when no score changes by more
    than the share ``tolerance``; the scores add up to 1.
    """
    sent = direct_messages(events).select(F.col("event.message_from").alias("v"), F.col("event.message_to").alias("w")).where("v != w")
    arcs = sent.distinct()
    arcs = stored(arcs.join(arcs.groupBy("v").agg(F.count(F.lit(1)).alias("_out")), "v"))
    writers = arcs.select("v", F.lit(True).alias("writes")).distinct()
    users = stored(arcs.select("v").union(arcs.select("w")).distinct().join(writers, "v", "left"))
    n, silent = users.agg(F.count(F.lit(1)), F.count_if(F.col("writes").isNull())).first()
    scores, silent, change = users.select("v", "writes", F.lit(1.0 / max(n, 1)).alias("score")), silent / max(n, 1), 1.0
    unheard = F.coalesce(F.sum(F.when(F.col("writes").isNull(), F.col("score"))), F.lit(0.0))
    while n and change > tolerance:
        # Merge joins: broadcasting all scores would send them through the driver in every round.
        passed = arcs.join(scores.select("v", "score").hint("merge"), "v").groupBy(F.col("w").alias("v")).agg(F.sum(F.col("score") / F.col("_out")).alias("_got"))
        score = (1 - damping) / n + damping * (F.coalesce("_got", F.lit(0.0)) + silent / n)
        after = stored(scores.join(passed.hint("merge"), "v", "left").select("v", "writes", score.alias("score"), F.abs(score / F.col("score") - 1).alias("_change")))
        silent, change = after.agg(unheard, F.max("_change")).first()
        scores = after.drop("_change")
    return scores.select(F.col("v").cast("string").alias("user_id"), "score")
