"""Column expressions for IPv4 addresses and CIDR ranges."""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from ipaddress import IPv4Network
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# RFC 1918 private address ranges.
PRIVATE_RANGES = ("10.0.0.0/8", "172.16.0.0/12", "192.168.0.0/16")

_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_IPV4_PATTERN = (
    rf"{_OCTET_PATTERN}\.{_OCTET_PATTERN}\.{_OCTET_PATTERN}\.{_OCTET_PATTERN}"
)


def is_ipv4(address: Column) -> Column:
    """Check whether a string is a dotted-decimal IPv4 address with no leading zeros or whitespace."""
    return address.rlike(rf"\A{_IPV4_PATTERN}\z")


def is_ipv4_cidr(cidr: Column) -> Column:
    """Check whether a string is valid IPv4 CIDR notation, with a prefix length from 0 to 32."""
    return cidr.rlike(rf"\A{_IPV4_PATTERN}/(?:3[0-2]|[12]?\d)\z")


def in_ranges(address: Column, ranges: Sequence[str] = PRIVATE_RANGES) -> Column:
    """Check whether a valid IPv4 address is in any of the given CIDR ranges.

    Valid addresses have a canonical form, so each range expands to a set of octet prefixes: ``172.16.0.0/12`` becomes
    ``172.16`` to ``172.31``. The check therefore needs at most four set lookups and no numeric parsing.
    """
    prefixes_by_length = defaultdict(set)
    for network in (IPv4Network(cidr, strict=False) for cidr in ranges):
        num_octets = max(1, -(-network.prefixlen // 8))
        for subnet in network.subnets(new_prefix=8 * num_octets):
            prefixes_by_length[num_octets].add(
                ".".join(str(subnet.network_address).split(".")[:num_octets])
            )
    conditions = [
        F.substring_index(address, ".", n).isin(sorted(prefixes))
        for n, prefixes in prefixes_by_length.items()
    ]
    return reduce(or_, conditions, F.lit(False))


def is_private(address: Column, ranges: Sequence[str] = PRIVATE_RANGES) -> Column:
    """Check whether a string is a valid IPv4 address inside ``ranges``."""
    return in_ranges(address, ranges) & is_ipv4(address)


def is_public(address: Column, ranges: Sequence[str] = PRIVATE_RANGES) -> Column:
    """Check whether a string is a valid IPv4 address outside ``ranges``."""
    return ~in_ranges(address, ranges) & is_ipv4(address)


def address_class(address: Column) -> Column:
    """Classify an address as ``private``, ``public`` or ``unknown`` (null, malformed or IPv6)."""
    classification = F.when(in_ranges(address), "private").otherwise("public")
    return F.when(is_ipv4(address), classification).otherwise("unknown")


def ipv4_to_long(address: Column) -> Column:
    """Convert a valid IPv4 address to a long from 0 to 2**32 - 1."""
    address_long = F.lit(0).cast("long")
    for position in (1, 2, 3, 4):
        octet = F.substring_index(F.substring_index(address, ".", position), ".", -1)
        address_long = address_long * 256 + octet.try_cast("short")
    return address_long


def long_to_ipv4(address_long: Column) -> Column:
    """Convert a long to a dotted-decimal IPv4 address. Inverse of :func:`ipv4_to_long`."""
    octets = [
        F.shiftright(address_long, bits).bitwiseAND(255).cast("string")
        for bits in (24, 16, 8, 0)
    ]
    return F.when(address_long.isNotNull(), F.concat_ws(".", *octets))


def cidr_bounds(cidr: Column) -> tuple[Column, Column]:
    """Return the first and last addresses of a valid CIDR range as longs. Host bits are ignored."""
    size = F.pow(2, 32 - F.substring_index(cidr, "/", -1).try_cast("byte")).try_cast(
        "long"
    )
    address_long = ipv4_to_long(F.substring_index(cidr, "/", 1))
    network_address = address_long.bitwiseAND(-size)
    return network_address, network_address + size - 1
