"""Column functions for IP addresses and CIDR ranges."""

from __future__ import annotations

from collections.abc import Mapping
from ipaddress import IPv4Network

from pyspark.sql import Column
from pyspark.sql import functions as F

from signalyard.functions.columns import ColumnOrName, bind_once, to_column, first_match
from signalyard.functions.patterns import is_full_match

_IPV4_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV6_GROUPS = r"(\p{XDigit}{1,4}(:\p{XDigit}{1,4}){0,7})?"


def ipv4_to_long(address: ColumnOrName) -> Column:
    """Convert a dotted-decimal IPv4 address to a long. Returns null for IPv6 or malformed input."""
    octets = F.split(address, r"\.").cast("array<bigint>")
    ip_long = F.aggregate(
        octets, F.lit(0).cast("bigint"), lambda acc, octet: acc * 256 + octet
    )
    return F.when(
        is_full_match(address, rf"{_IPV4_OCTET}(\.{_IPV4_OCTET}){{3}}"), ip_long
    )


def _ipv4_to_hex(address: ColumnOrName) -> Column:
    return F.lpad(F.hex(ipv4_to_long(address)), 8, "0")


def _ipv6_to_hex(address: Column) -> Column:
    def groups_to_hex(groups: Column) -> Column:
        return F.array_join(
            F.transform(
                F.array_remove(F.split(groups, ":"), ""),
                lambda group: F.lpad(group, 4, "0"),
            ),
            "",
        )

    def expand_zeros(parts: Column) -> Column:
        head, tail = parts[0], F.get(parts, 1)
        head_width = 32 - F.length(tail)
        uncompressed_case = F.when(tail.isNull() & (F.length(head) == 32), head)
        return uncompressed_case.when(
            F.length(head) < head_width, F.concat(F.rpad(head, head_width, "0"), tail)
        )

    def parse_address(text: Column) -> Column:
        parts = F.transform(F.split(text, "::"), groups_to_hex)
        return F.when(
            is_full_match(text, f"{_IPV6_GROUPS}(::{_IPV6_GROUPS})?"),
            bind_once(parts, expand_zeros),
        )

    ipv4_suffix_hex = F.overlay(
        _ipv4_to_hex(F.substring_index(address, ":", -1)), F.lit(":"), 5, 0
    )
    return bind_once(
        F.coalesce(
            F.regexp_replace(address, F.lit(r"[^:]++\z"), ipv4_suffix_hex), address
        ),
        parse_address,
    )


def ip_to_hex(address: ColumnOrName) -> Column:
    """Convert an IP address to 8 (IPv4) or 32 (IPv6) hex digits. Returns null for malformed input."""
    address = to_column(address)
    return F.when(address.contains(":"), F.upper(_ipv6_to_hex(address))).otherwise(
        _ipv4_to_hex(address)
    )


def hex_to_ip(ip_hex: ColumnOrName) -> Column:
    """Convert the output of :func:`ip_to_hex` back to an address, compressing trailing IPv6 zero groups to ``::``."""
    octets = (F.conv(F.substring(ip_hex, pos, 2), 16, 10) for pos in range(1, 8, 2))
    groups = F.regexp_replace(
        F.regexp_replace(ip_hex, r"(....)(?!\z)", "$1:"), r"\b0{1,3}", ""
    )
    compressed = F.lower(F.regexp_replace(groups, r"(\A|:)0(:0)+\z", "::"))
    return F.when(F.length(ip_hex) == 8, F.concat_ws(".", *octets)).otherwise(
        compressed
    )


def longest_prefix_label(
    address: ColumnOrName, cidr_labels: Mapping[str, str], default: str | None
) -> Column:
    """Return the label of the longest-prefix IPv4 match for ``address``, or ``default`` if no range matches.

    Intended for a small number of ranges. For a lookup table of ranges, use ``signalyard.operators.networks``.
    """
    networks = sorted(
        ((IPv4Network(cidr), label) for cidr, label in cidr_labels.items()),
        key=lambda entry: entry[0].num_addresses,
    )
    return bind_once(
        ipv4_to_long(address),
        lambda ip_long: first_match(
            (
                (ip_long.between(int(network[0]), int(network[-1])), label)
                for network, label in networks
            ),
            default,
        ),
    )
