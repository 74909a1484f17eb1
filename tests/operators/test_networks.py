"""Tests for IP parsing and longest-prefix matching, using synthetic addresses and ranges."""

import random
from ipaddress import (
    IPv4Address,
    IPv4Network,
    IPv6Address,
    IPv6Network,
    ip_address,
    ip_network,
)

import pytest

from signalyard.functions.network import ip_to_hex
from signalyard.operators.networks import (
    find_malformed_ranges,
    with_longest_prefix_match,
)
from tests.support import (
    assert_rows_equal,
    evaluate_expression,
    make_df,
    physical_plan,
    rows,
)

RANGES_SCHEMA = "network string, owner int"


def make_addresses_df(spark, ips):
    return make_df(spark, "ip string", [(ip,) for ip in ips])


def test_ip_to_hex_matches_standard_library(spark):
    def get_expected_hex(ip):
        try:
            return ip_address(ip).packed.hex().upper()
        except ValueError:
            return None

    rng = random.Random(0)
    groups = [
        "0",
        "1",
        "fF",
        "00a0",
        "abcd",
        "abcd",
        "",
        "12345",
        "g",
        "1.2.3.4",
        "1.2.3.04",
    ]
    ips = [
        ":".join(rng.choices(groups, [9] * 7 + [1] * 4, k=rng.randint(1, 10)))
        for _ in range(5000)
    ]
    ips += ["::", "::ffff:10.0.0.1", "0.0.0.0", "255.255.255.255"]
    ips += ["256.1.1.1", "1.2.3", " 1.2.3.4", "1.2.3.4\n", None]
    assert evaluate_expression(spark, ip_to_hex("x"), ips) == [
        get_expected_hex(ip) for ip in ips
    ]
    assert sum(get_expected_hex(ip) is not None for ip in ips) > 500


def test_matches_longest_prefix_and_reports_malformed_ranges(spark):
    ranges = [
        ("0.0.0.0/0", 0),
        ("10.0.0.0/8", 1),
        ("10.8.7.9/22", 3),
        ("10.8.4.0/22", 2),
        ("10.8.4.1", None),
    ]
    ranges += [("2001:DB8::/32", 6), ("::1/128", 7)]
    malformed = [
        ("10.0.0.0/33", 9),
        ("10.0.0/8", 9),
        ("10.0.0.0/", 9),
        ("10.0.0.0/8/8", 9),
        (None, 9),
    ]
    expected = [
        ("10.8.3.255", "10.0.0.0/8", 1),
        ("10.8.4.0", "10.8.4.0/22", 2),
        ("10.8.4.1", "10.8.4.1/32", None),
        ("10.8.7.255", "10.8.4.0/22", 2),
        ("10.8.7.255", "10.8.4.0/22", 2),
        ("255.255.255.255", "0.0.0.0/0", 0),
        ("2001:db8:5::9", "2001:db8::/32", 6),
        ("::1", "0:0:0:0:0:0:0:1/128", 7),
        *((ip, None, None) for ip in ("a00::", "10.08.4.0", "", None)),
    ]
    ranges_df = make_df(spark, RANGES_SCHEMA, ranges + malformed)
    addresses_df = make_addresses_df(spark, [row[0] for row in expected])
    assert_rows_equal(
        with_longest_prefix_match(addresses_df, "ip", ranges_df, ["owner"]), expected
    )
    assert_rows_equal(find_malformed_ranges(ranges_df), malformed)


@pytest.mark.usefixtures("as_if_large")
def test_100k_nested_ranges_match_brute_force_using_equi_joins(spark):
    rng, networks, addresses = random.Random(1), [], []
    for network_cls, address_cls, bits, count in (
        (IPv4Network, IPv4Address, 32, 90_000),
        (IPv6Network, IPv6Address, 128, 10_000),
    ):
        centres = [rng.getrandbits(bits) for _ in range(300)]
        nearby_ips = [
            rng.choice(centres) ^ rng.getrandbits(rng.randint(1, bits))
            for _ in range(count)
        ]
        networks += [
            network_cls((ip_int, rng.randint(12, bits)), strict=False)
            for ip_int in nearby_ips
        ]
        boundary_ips = [
            int(network[index]) + offset
            for network in networks[-20:]
            for index, offset in ((0, -1), (0, 0), (-1, 0))
        ]
        addresses += map(
            address_cls,
            [
                *nearby_ips[:60],
                *boundary_ips,
                *(rng.getrandbits(bits) for _ in range(20)),
            ],
        )
    spans = [
        (network.version, int(network[0]), int(network[-1]), -network.prefixlen, owner)
        for owner, network in enumerate(networks)
    ]

    def get_expected_owner(address):
        version, ip_int = address.version, int(address)
        matches = (
            span[3:]
            for span in spans
            if span[1] <= ip_int <= span[2] and span[0] == version
        )
        return min(matches, default=(0, None))[1]

    ranges_df = make_df(
        spark,
        RANGES_SCHEMA,
        [(str(network), owner) for owner, network in enumerate(networks)],
    )
    result_df = with_longest_prefix_match(
        make_addresses_df(spark, map(str, addresses + addresses[:1] * 200)),
        "ip",
        ranges_df,
        ["owner"],
    )
    assert not any(
        join in physical_plan(result_df) for join in ("NestedLoop", "Cartesian")
    )
    results = rows(result_df)
    expected_owners = {
        str(address): get_expected_owner(address) for address in addresses
    }
    assert len(results) == len(addresses) + 200 and None in expected_owners.values()
    for ip, cidr, owner in results:
        assert owner == expected_owners[ip] and (
            owner is None or ip_network(cidr) == networks[owner]
        )


def test_empty_ranges_leave_addresses_unmatched(spark):
    result_df = with_longest_prefix_match(
        make_addresses_df(spark, ["10.0.0.1"]), "ip", make_df(spark, RANGES_SCHEMA, [])
    )
    assert rows(result_df) == [("10.0.0.1", None, None)]
