"""Social graph: channel sets, direct-message contacts, nearby pairs, recommendations.

The radius join is an equi-join on grid cells, never a pairing of all users
of a zone: users are placed in cubes whose edge is the radius (in 3-D
kilometres), every pair within the radius lies in neighbouring cubes, and the
exact haversine distance is a residual filter on the join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geomarts.functions.geo import EARTH_RADIUS_KM, haversine_km, unit_vector_km
from geomarts.operators.partitioning import spread
from geomarts.sources.layout import stored

# A cube's own place and one of every two opposite neighbours.
NEIGHBOUR_OFFSETS = [(a, b, c) for a in (-1, 0, 1) for b in (-1, 0, 1) for c in (-1, 0, 1) if (a, b, c) >= (0, 0, 0)]


def user_channels(events: DataFrame) -> DataFrame:
    """Distinct channel ids of each subscriber, ascending, from every subscription.

    Located or not; NULL subscribers and NULL channels are ignored. Columns:
    ``user_id, channels, channel_count``.
    """
    subs = events.where(
        (F.col("event_type") == "subscription")
        & F.col("event.user").isNotNull()
        & F.col("event.subscription_channel").isNotNull()
    ).select(F.col("event.user").alias("user_id"), F.col("event.subscription_channel").alias("channel"))
    # De-duplicate (user, channel) first: a map-side partial step, then small sets.
    return (
        subs.distinct()
        .groupBy("user_id")
        .agg(F.array_sort(F.collect_list("channel")).alias("channels"), F.count(F.lit(1)).alias("channel_count"))
    )


def direct_messages(events: DataFrame) -> DataFrame:
    """Messages with both a sender and a recipient, located or not."""
    return events.where(
        (F.col("event_type") == "message")
        & F.col("event.message_from").isNotNull()
        & F.col("event.message_to").isNotNull()
    )


def contact_edges(events: DataFrame) -> DataFrame:
    """Symmetric edge list ``u1, u2`` (decimal text) of users who exchanged a direct message.

    Each message yields both directions in one pass (no union of two scans),
    then one ``distinct``. A message to oneself gives the single row (u, u).
    """
    dm = direct_messages(events).select(
        F.col("event.message_from").cast("string").alias("a"), F.col("event.message_to").cast("string").alias("b")
    )
    both = F.array(F.struct(F.col("a").alias("u1"), F.col("b").alias("u2")), F.struct(F.col("b").alias("u1"), F.col("a").alias("u2")))
    return dm.select(F.inline(both)).distinct()


def contact_degree(events: DataFrame) -> DataFrame:
    """Per user: distinct contacts (oneself excluded), direct messages sent and received.

    Copies sharing a non-NULL ``message_id`` count once, as the copy with the lowest
    sender, then recipient; NULL-id rows each count.
    """
    dm = direct_messages(events).select(
        F.col("event.message_id").alias("message_id"),
        F.col("event.message_from").alias("src"),
        F.col("event.message_to").alias("dst"),
    )
    once = dm.where(F.col("message_id").isNotNull()).groupBy("message_id").agg(F.min(F.struct("src", "dst")).alias("_m"))
    counted = once.select("_m.src", "_m.dst").unionByName(dm.where(F.col("message_id").isNull()).select("src", "dst"))
    ends = counted.select(
        F.inline(
            F.array(
                F.struct(F.col("src").alias("user"), F.col("dst").alias("other"), F.lit(1).alias("s"), F.lit(0).alias("r")),
                F.struct(F.col("dst").alias("user"), F.col("src").alias("other"), F.lit(0).alias("s"), F.lit(1).alias("r")),
            )
        )
    )
    msgs = ends.groupBy("user").agg(F.sum("s").alias("sent"), F.sum("r").alias("received"))
    partners = (
        ends.where(F.col("user") != F.col("other"))
        .select("user", "other")
        .distinct()
        .groupBy("user")
        .agg(F.count(F.lit(1)).alias("contacts"))
    )
    return msgs.join(partners, "user", "left").select(
        F.col("user").cast("string").alias("user_id"),
        F.coalesce("contacts", F.lit(0)).cast("bigint").alias("contacts"),
        F.col("sent").cast("bigint").alias("sent"),
        F.col("received").cast("bigint").alias("received"),
    )


def _cells(df: DataFrame, size_km: float) -> DataFrame:
    x, y, z = unit_vector_km(F.col("lat"), F.col("lon"))
    s = F.lit(size_km)
    return df.withColumn("_at", F.array(x, y, z)).withColumn("_cx", F.floor(x / s)).withColumn("_cy", F.floor(y / s)).withColumn("_cz", F.floor(z / s))


def _in_reach(size_km: float) -> Column:
    """Whether the cube ``_kx, _ky, _kz`` holds ground that is at most ``size_km`` from the position ``_at``.

    A cube high above the ground or deep below it has no users, and most corners are too far.
    """
    gap, low, high = F.lit(0.0), F.lit(0.0), F.lit(0.0)
    for axis, cube in enumerate(("_kx", "_ky", "_kz")):
        near, far, at = F.col(cube) * size_km, (F.col(cube) + 1) * size_km, F.col("_at")[axis]
        gap += F.greatest(near - at, at - far, F.lit(0.0)) ** 2
        low += F.greatest(near, -far, F.lit(0.0)) ** 2
        high += F.greatest(F.abs(near), F.abs(far)) ** 2
    slack = 1e-6
    return (gap <= (size_km + slack) ** 2) & (low <= (EARTH_RADIUS_KM + slack) ** 2) & (high >= (EARTH_RADIUS_KM - slack) ** 2)


def _salt_hot_cells(left: DataFrame, right: DataFrame, keys: list[str], hot_users: int):
    """Split crowded join keys over several tasks.

    A key (grid cell) holding more than ``hot_users`` users gets
    ``ceil(users / hot_users)`` salts: each probing row goes to one salt by a
    hash of its user, and the cell's own rows are copied to every salt, so the
    cell's pairs are produced by several tasks instead of one. The crowded cells
    stay a table, however many there are.
    """
    counts = right.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > hot_users)
    table = stored(counts.select(*keys, F.ceil(F.col("_n") / hot_users).cast("int").alias("_salts")))
    left = left.join(table, keys, "left").withColumn(
        "_salt", F.when(F.col("_salts").isNull(), F.lit(0)).otherwise(F.pmod(F.xxhash64("_a.user_id"), F.col("_salts")))
    ).drop("_salts")
    right = right.join(table, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1))
    ).drop("_salts")
    return left, right


def nearby_pairs(
    locations: DataFrame,
    radius_km: float = 1.0,
    same_zone: bool = True,
    carry: list[str] | None = None,
    hot_cell_users: int = 2000,
) -> DataFrame:
    """Unordered pairs of users at most ``radius_km`` apart (haversine, inclusive).

    ``locations`` has one row per user: ``user_id, lat, lon, zone_id`` and any
    columns named in ``carry``, which come out as ``l_<name>`` and
    ``r_<name>``. ``user_left < user_right`` compares the ids as text. With
    ``same_zone`` both users must be in one zone; otherwise ``zone_id`` is the
    left user's.

    Each user probes its own cube and those in reach among half of the 26 around it, so two
    users meet in one direction only and every pair is produced exactly once. Crowded cubes
    (more than ``hot_cell_users`` users) are salted so that their pairs are
    spread over several tasks.

    Columns: ``user_left, user_right, zone_id, distance_km`` plus carried ones.
    """
    carry = carry or []
    cells = _cells(locations.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()), radius_km)
    offsets = F.array(
        *[F.struct(F.lit(a).alias("dx"), F.lit(b).alias("dy"), F.lit(c).alias("dz")) for a, b, c in NEIGHBOUR_OFFSETS]
    )
    user = F.struct(*dict.fromkeys(["user_id", "lat", "lon", "zone_id", *carry]))
    left = cells.select(user.alias("_a"), "_at", "_cx", "_cy", "_cz", F.explode(offsets).alias("_o")).select(
        "_a",
        "_at",
        (F.col("_cx") + F.col("_o.dx")).alias("_kx"),
        (F.col("_cy") + F.col("_o.dy")).alias("_ky"),
        (F.col("_cz") + F.col("_o.dz")).alias("_kz"),
        ((F.col("_o.dx") == 0) & (F.col("_o.dy") == 0) & (F.col("_o.dz") == 0)).alias("_own"),
    )
    left = left.where(F.col("_own") | _in_reach(radius_km)).drop("_at")
    right = cells.select(user.alias("_b"), F.col("_cx").alias("_kx"), F.col("_cy").alias("_ky"), F.col("_cz").alias("_kz"))
    keys = ["_kx", "_ky", "_kz"]
    if same_zone:
        left = left.withColumn("_kzone", F.col("_a.zone_id"))
        right = right.withColumn("_kzone", F.col("_b.zone_id"))
        keys.append("_kzone")
    left, right = _salt_hot_cells(left, right, keys, hot_cell_users)
    in_order = F.col("_a.user_id") < F.col("_b.user_id")
    pairs = (
        left.join(right, keys + ["_salt"])
        .where(~F.col("_own") | in_order)
        .withColumn("distance_km", haversine_km(F.col("_a.lat"), F.col("_a.lon"), F.col("_b.lat"), F.col("_b.lon")))
        .where(F.col("distance_km") <= F.lit(radius_km))
        .select("distance_km", F.when(in_order, F.col("_a")).otherwise(F.col("_b")).alias("_l"), F.when(in_order, F.col("_b")).otherwise(F.col("_a")).alias("_r"))
    )
    return pairs.select(
        F.col("_l.user_id").alias("user_left"),
        F.col("_r.user_id").alias("user_right"),
        F.col("_l.zone_id").alias("zone_id"),
        "distance_km",
        *[F.col(f"_l.{c}").alias(f"l_{c}") for c in carry],
        *[F.col(f"_r.{c}").alias(f"r_{c}") for c in carry],
    )


def with_shared_channels(pairs: DataFrame) -> DataFrame:
    """Add ``shared_channels``, the number of channels both users of a pair subscribe to, 0 for none.

    ``pairs`` comes from :func:`nearby_pairs` with ``channels`` carried. Nearby pairs can be far
    more than users, so lists travel with the users and pairs are decided where they are found.
    """
    common = F.size(F.array_intersect("l_channels", "r_channels"))
    return pairs.withColumn("shared_channels", F.when(common > 0, common).otherwise(0).cast("bigint")).drop("l_channels", "r_channels")


def nearby_contacts(edges: DataFrame, locations: DataFrame, radius_km: float) -> DataFrame:
    """The contacts ``u1 < u2`` within the radius of each other.

    They are few even where contacts and nearby pairs are many, so pairs can be
    compared with them without being moved.
    """
    end = lambda user, at: locations.select(F.col("user_id").alias(user), F.struct("lat", "lon").alias(at))
    placed = edges.where("u1 < u2").join(end("u1", "_p"), "u1").join(end("u2", "_q"), "u2")
    return stored(placed.where(haversine_km("_p.lat", "_p.lon", "_q.lat", "_q.lon") <= radius_km * (1 + 1e-6) + 1e-6).select("u1", "u2"))


def recommendation_candidates(
    locations: DataFrame, channels: DataFrame, radius_km: float = 1.0, same_zone: bool = True
) -> DataFrame:
    """Nearby pairs that share at least one channel.

    Users without a channel take no part in the radius join. Columns: ``user_left,
    user_right, zone_id, distance_km, shared_channels`` and the left user's
    ``city_timezone`` when ``locations`` has it.
    """
    carry = ["city_timezone"] if "city_timezone" in locations.columns else []
    subscribed = stored(locations.join(channels.select("user_id", "channels"), "user_id"))
    pairs = with_shared_channels(nearby_pairs(subscribed, radius_km, same_zone, carry=[*carry, "channels"]))
    cols = ["user_left", "user_right", "zone_id", "distance_km", "shared_channels"]
    return pairs.where("shared_channels > 0").select(*cols, *[F.col(f"l_{c}").alias(c) for c in carry])


def exclude_contacts(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """Drop pairs that exchanged a direct message in either direction (anti join).

    ``edges`` is symmetric, so matching ``(user_left, user_right)`` on
    ``(u1, u2)`` covers both directions.
    """
    e = edges.select(F.col("u1").alias("user_left"), F.col("u2").alias("user_right"))
    return pairs.join(e, ["user_left", "user_right"], "left_anti")


def as_of_instant(as_of) -> dt.datetime:
    """One UTC instant for a run, as an aware ``datetime``; default now."""
    if as_of is None:
        return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    if isinstance(as_of, dt.date) and not isinstance(as_of, dt.datetime):
        as_of = dt.datetime(as_of.year, as_of.month, as_of.day)
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return as_of.astimezone(dt.timezone.utc)


def stamp_processing_time(pairs: DataFrame, as_of=None, tz_col: str = "city_timezone") -> DataFrame:
    """Add ``processed_dttm`` (the run's instant) and ``local_time`` (that instant on
    the zone's clock, or in UTC when the zone has no time zone).

    The instant is taken once per run, so every row and every action of the run
    carry the same time, whatever the session time zone.
    """
    inst = as_of_instant(as_of)
    micros = int((inst - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))
    utc_wall = F.lit(inst.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")
    tz: Column = F.coalesce(F.col(tz_col), F.lit("UTC"))
    return pairs.withColumn("processed_dttm", F.timestamp_micros(F.lit(micros))).withColumn(
        "local_time", F.convert_timezone(F.lit("UTC"), tz, utc_wall)
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph by min-label propagation.

    ``edges`` has ``src, dst`` (bigint). Each round every vertex takes the
    smallest label among itself and its neighbours, then jumps to its label's
    label (pointer doubling), which shortens long chains. Rounds go on until no
    label changes, which ends because labels only fall. Each round's labels are written to the
    session's work folder, so plans stay small and a lost executor
    recomputes one round at most. A vertex of very high degree is a hot join
    key; the neighbour minimum is a partial aggregate, and adaptive execution
    splits the skewed join partition.

    Returns ``user_id, component_id, component_size``, ``component_id`` being the
    smallest vertex id of the component.
    """
    und = stored(edges.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct())
    links = und.where(F.col("a") != F.col("b"))
    arcs = stored(links.select(F.col("a").alias("v"), F.col("b").alias("w")).unionByName(links.select(F.col("b").alias("v"), F.col("a").alias("w"))))
    vertices = und.select(F.col("a").alias("v")).unionByName(und.select(F.col("b").alias("v"))).distinct()
    labels = stored(vertices.withColumn("label", F.col("v")))
    changed = True
    while changed:
        nbr = arcs.join(labels, "v").groupBy(F.col("w").alias("v")).agg(F.min("label").alias("nbr"))
        step = labels.join(nbr, "v", "left").select("v", F.least("label", F.coalesce("nbr", "label")).alias("label"))
        hop = step.select(F.col("v").alias("label"), F.col("label").alias("hop"))
        jumped = step.join(hop, "label", "left").select("v", F.least("label", F.coalesce("hop", "label")).alias("label"))
        new = stored(jumped)
        changed = not new.join(labels.withColumnRenamed("label", "old"), "v").where(F.col("label") != F.col("old")).isEmpty()
        labels = new
    # Both sides of this join are written rows, so adaptive execution can split a giant component.
    sizes = stored(labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size")))
    return labels.join(sizes, "label").select(
        F.col("v").alias("user_id"), F.col("label").alias("component_id"), "component_size"
    )


def channel_recommendations(events: DataFrame, k: int = 10, hubs: int = 20) -> DataFrame:
    """For each user the ``k`` channels that most of their contacts subscribe to and they don't.

    Contacts exchanged a direct message; ties go to the lower channel id. Columns:
    ``user_id, rank, subscription_channel, contacts``.

    A few accounts have both very many contacts and very many channels, and listing all
    these channels for all these contacts is most of the work. For ``hubs`` such accounts (30 at most)
    a user and a channel only note, in one bit each, which of them they know. Users who know the
    same hubs share one ranking of the hubs' channels. Of it a user needs the first ``k`` and
    one more for each own channel; every other channel comes from contacts who are no hubs.
    """
    subs = stored(events.where(
        (F.col("event_type") == "subscription")
        & F.col("event.user").isNotNull()
        & F.col("event.subscription_channel").isNotNull()
    ).select(F.col("event.user").alias("user_id"), F.col("event.subscription_channel").alias("subscription_channel")).distinct())
    contacts = stored(contact_edges(events).where(F.col("u1") != F.col("u2")))
    own = subs.groupBy("user_id").agg(F.count(F.lit(1)).alias("_own"))
    load = contacts.groupBy(F.col("u2").alias("user_id")).agg(F.count(F.lit(1)).alias("_contacts")).join(own, "user_id")
    largest = load.orderBy((F.col("_contacts") * F.col("_own")).desc(), "user_id").limit(hubs).collect()
    bits = events.sparkSession.createDataFrame([(r["user_id"], 1 << i) for i, r in enumerate(largest)], "u2 string, _bit int")

    known = contacts.join(F.broadcast(bits), "u2").groupBy(F.col("u1").alias("user_id")).agg(F.bit_or("_bit").alias("_known"))
    known = stored(known.join(own, "user_id", "left"))
    taken = subs.withColumnRenamed("user_id", "u2").join(F.broadcast(bits), "u2").groupBy("subscription_channel").agg(F.bit_or("_bit").alias("_taken"))
    taken = stored(taken)
    in_both = F.bit_count(F.coalesce(F.col("_known"), F.lit(0)).bitwiseAND(F.coalesce(F.col("_taken"), F.lit(0)))).alias("_hubs")

    sets = known.groupBy("_known").agg((F.max(F.coalesce("_own", F.lit(0))) + k).alias("_needed"))
    of_hubs = spread(stored(sets), "_known").crossJoin(taken).select("_known", "_needed", "subscription_channel", in_both).where("_hubs > 0")
    order = Window.partitionBy("_known").orderBy(F.col("_hubs").desc(), "subscription_channel")
    of_hubs = of_hubs.withColumn("_place", F.row_number().over(order)).where("_place <= _needed").drop("_needed")
    places = F.explode(F.sequence(F.lit(1), (F.coalesce("_own", F.lit(0)) + k).cast("int"))).alias("_place")
    first = known.select("user_id", "_known", places).join(of_hubs, ["_known", "_place"]).select("user_id", "subscription_channel", "_hubs", F.lit(0).alias("_others"), F.lit(False).alias("_mine"))

    others = contacts.join(F.broadcast(bits), "u2", "left_anti").join(known.select(F.col("user_id").alias("u1"), "_known"), "u1", "left")
    theirs = subs.withColumnRenamed("user_id", "u2").join(taken, "subscription_channel", "left")
    listed = others.join(theirs, "u2").select("u1", "subscription_channel", in_both, F.lit(1), F.lit(False))
    mine = subs.select("user_id", "subscription_channel", F.lit(0), F.lit(0), F.lit(True))
    found = first.union(listed).union(mine).groupBy("user_id", "subscription_channel")
    fresh = found.agg((F.sum("_others") + F.max("_hubs")).alias("contacts"), F.bool_or("_mine").alias("_mine")).where("NOT _mine")
    best = Window.partitionBy("user_id").orderBy(F.col("contacts").desc(), "subscription_channel")
    ranked = fresh.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("user_id", "rank", "subscription_channel", "contacts")
