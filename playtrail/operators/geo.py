"""IP-range joins between events and a geolocation range table.

A bare range condition would plan as a nested-loop join.  Ranges are filed
under the /16 network of their start (``join_key``); many ranges can share
one /16, so equality on the /16 alone would still test every range of a busy
network against every event in it.  The join therefore splits each range
into the /24 blocks it covers (inside its own /16, so at most 256 rows per
range) and equi-joins on the event's /24 block, with the /16 equality and
the inclusive range test as residual conditions.  Each event then meets only
the one or two ranges of its block, and a hot /16 spreads over 256 keys when
the join has to shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrail.functions.ip import NETWORK_SIZE, ip_to_int, network_of
from playtrail.operators.broadcast import BROADCAST_BYTES, broadcast_if_small
from playtrail.tables import GEO_COLUMNS

_IP = "_ip_int"
_NET = "_ip_net"
_BLOCK = "_ip_block"
BLOCK_BITS = 8


def with_ip_value(events: DataFrame, ip_col: str = "ip_address") -> DataFrame:
    """Add the address value, its /16 network and its /24 block; NULL for invalid text.

    The value comes from a generator, so that filters on it read the value
    instead of taking the text apart again.
    """
    return (events.withColumn(_IP, F.explode_outer(F.array(ip_to_int(F.col(ip_col)))))
            .withColumn(_NET, network_of(F.col(_IP)))
            .withColumn(_BLOCK, F.shiftright(F.col(_IP), BLOCK_BITS)))


def explode_networks(geo: DataFrame, key_col: str = "join_key") -> DataFrame:
    """One row per range and /16 network it touches, with ``key_col`` that network.

    The rest of the row is unchanged; a range inside one network gives one row.
    """
    first = F.floor(F.col("start_ip_int") / NETWORK_SIZE)
    last = F.floor(F.col("end_ip_int") / NETWORK_SIZE)
    nets = F.sequence(first.cast("bigint"), last.cast("bigint"))
    return geo.withColumn(key_col, F.explode(F.transform(nets, lambda n: n * F.lit(NETWORK_SIZE))))


def _explode_blocks(geo: DataFrame, lo, hi) -> DataFrame:
    blocks = F.sequence(F.shiftright(lo, BLOCK_BITS), F.shiftright(hi, BLOCK_BITS))
    return geo.where(lo <= hi).withColumn(_BLOCK, F.explode(blocks))


def _blocks_in_own_network(geo: DataFrame) -> DataFrame:
    lo = F.greatest(F.col("start_ip_int"), F.col("join_key"))
    hi = F.least(F.col("end_ip_int"), F.col("join_key") + F.lit(NETWORK_SIZE - 1))
    return _explode_blocks(geo.select(*GEO_COLUMNS), lo, hi)


def _join(ev: DataFrame, g: DataFrame, how: str, same_network: bool) -> DataFrame:
    cond = (ev[_BLOCK] == g[_BLOCK]) & ev[_IP].between(g["start_ip_int"], g["end_ip_int"])
    if same_network:
        cond = cond & (ev[_NET] == g["join_key"])
    out = ev.join(g, cond, how)
    drop = [ev[_IP], ev[_NET], ev[_BLOCK]]
    if how == "inner":
        drop.append(g[_BLOCK])
    for c in drop:
        out = out.drop(c)
    return out


def ip_range_join(events: DataFrame, geo: DataFrame, ip_col: str = "ip_address",
                  how: str = "inner", broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Pair each event with every range of its /16 network that contains its address.

    ``how`` may be ``inner``, ``left_semi`` or ``left_anti``.  Invalid or NULL
    addresses never match.  Overlapping ranges give one row each; a range's
    addresses beyond its own /16 network never match.
    """
    ev = with_ip_value(events, ip_col)
    if how == "inner":
        ev = ev.where(F.col(_IP).isNotNull())
    g = broadcast_if_small(_blocks_in_own_network(geo), broadcast_bytes)
    return _join(ev, g, how, same_network=True)


def ip_range_join_all_networks(events: DataFrame, geo: DataFrame, ip_col: str = "ip_address",
                               broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Pair each event with every range containing its address, whatever its ``join_key``.

    The output keeps the range's stored ``join_key``.
    """
    ev = with_ip_value(events, ip_col).where(F.col(_IP).isNotNull())
    g = _explode_blocks(geo.select(*GEO_COLUMNS), F.col("start_ip_int"), F.col("end_ip_int"))
    g = broadcast_if_small(g, broadcast_bytes)
    return _join(ev, g, "inner", same_network=False)
