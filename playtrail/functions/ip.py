"""Strict dotted-decimal IPv4 handling.

An address is valid only as four dot-separated decimal numbers 0..255 with
no leading zeros (a lone ``0`` is fine), signs or white space anywhere.
Anything else - IPv6, hexadecimal, three or five parts, padded or empty
text - has no value.  The value is unsigned 32-bit, so it is a ``bigint``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four decimal numbers 0..255 without leading zeros.
# \A and \z anchor to the whole text; Java's $ would also accept a final line break.
_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4_SHAPE = r"\A(?:" + _OCTET + r"\.){3}" + _OCTET + r"\z"

NETWORK_BITS = 16
NETWORK_SIZE = 1 << NETWORK_BITS
NETWORK_MASK = 0xFFFFFFFF ^ (NETWORK_SIZE - 1)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_ipv4(ip: Column | str) -> Column:
    """True for strict dotted-decimal IPv4 text, false otherwise, NULL for NULL."""
    return _col(ip).rlike(IPV4_SHAPE)


def ip_to_int(ip: Column | str) -> Column:
    """Unsigned 32-bit value of a valid address; NULL for invalid or NULL text.

    The text is split once.  Four octets that each split it again would make
    the code Spark generates too long for Java to compile, and so far slower.
    """
    ip = _col(ip)
    value = F.aggregate(F.split(ip, r"\."), F.lit(0).cast("bigint"), lambda v, octet: v * 256 + octet.try_cast("bigint"))
    return F.when(is_valid_ipv4(ip), value)


def ip_join_key(ip: Column | str) -> Column:
    """The address's /16 network number: its value with the low 16 bits zeroed."""
    return network_of(ip_to_int(ip))


def network_of(value: Column | str) -> Column:
    """Zero the low 16 bits of an address value."""
    return _col(value).bitwiseAND(F.lit(NETWORK_MASK))


def network_text(join_key: Column | str) -> Column:
    """Render a /16 network number as ``a.b.0.0/16``."""
    k = _col(join_key)
    a = F.shiftright(k, 24).bitwiseAND(F.lit(255))
    b = F.shiftright(k, 16).bitwiseAND(F.lit(255))
    return F.concat_ws(".", a.cast("string"), b.cast("string"), F.lit("0"), F.lit("0/16"))


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _hex_groups(half: Column) -> Column:
    return F.when(half == "", F.array().cast("array<string>")).otherwise(F.split(half, ":"))


def _key_of_groups(groups: Column) -> Column:
    """The key of an address given as the groups before and after its ``::`` and whether it has one."""
    missing = 8 - F.size(groups["first"]) - F.size(groups["second"])
    complete = F.when(groups["halves"] == 1, missing == 0).otherwise((groups["halves"] == 2) & (missing >= 1))
    valid = complete & F.forall(F.concat(groups["first"], groups["second"]), lambda g: g.rlike(r"\A[0-9a-f]{1,4}\z"))
    digits = lambda side: F.array_join(F.transform(side, lambda g: F.lpad(g, 4, "0")), "")
    return F.when(valid, F.concat(digits(groups["first"]), F.repeat(F.lit("0000"), missing), digits(groups["second"])))


def address_key(ip: Column | str) -> Column:
    """A valid IPv4 or IPv6 address as 32 hexadecimal digits, which sort like the addresses; NULL for other text.

    An IPv6 address may be written in any way: short or long, in either case,
    with its last 32 bits as an IPv4 address.  An IPv4 address gets the key of
    the IPv6 address it is mapped to (``::ffff:a.b.c.d``).
    """

    def with_groups_for(ending: Column) -> Column:
        """The text with its IPv4 ending, if any, as two more groups."""
        digits = F.lpad(F.lower(F.hex(ip_to_int(ending))), 8, "0")
        start = F.when(text == ending, F.lit("::ffff:")).otherwise(F.left(text, F.length(text) - F.length(ending)))
        return let(digits, lambda d: F.concat(start, d.substr(1, 4), F.lit(":"), d.substr(5, 4)))

    text = F.lower(_col(ip))
    plain = F.when(text.contains("."), let(F.regexp_extract(text, r"\A(?:.*:)?([0-9.]+)\z", 1), with_groups_for)).otherwise(text)
    groups = lambda halves: F.struct(
        F.size(halves).alias("halves"), _hex_groups(F.get(halves, F.lit(0))).alias("first"),
        _hex_groups(F.coalesce(F.get(halves, F.lit(1)), F.lit(""))).alias("second"))
    return let(let(F.split(plain, "::"), groups), _key_of_groups)
