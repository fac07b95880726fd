"""Column expressions for normalizing IP addresses and deriving their network prefixes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    lit,
    regexp_count,
    regexp_replace,
    repeat,
    replace,
    upper,
    when,
)

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_HEXTET = "[0-9A-F]{1,4}"
# Match a full address and capture the network prefix, which typically belongs to a single household or office.
_IPV4 = rf"\A((?:{_OCTET}\.){{3}}){_OCTET}\z"
_IPV6 = rf"\A((?:{_HEXTET}:){{4}})(?:{_HEXTET}:){{3}}{_HEXTET}\z"
_COMPRESSED_IPV6 = (
    rf"\A(?:{_HEXTET}(?::{_HEXTET}){{0,6}})?::(?:{_HEXTET}(?::{_HEXTET}){{0,6}})?\z"
)


def normalize_ip_address(text: Column) -> Column:
    """Normalize an IP address, or return null if invalid. IPv6 uses eight uppercase groups without leading zeros."""
    uppercased = upper(text)
    num_omitted_groups = 8 - regexp_count(uppercased, lit(_HEXTET))
    zero_groups = concat(repeat(lit(":0"), num_omitted_groups), lit(":"))
    expanded = btrim(replace(uppercased, lit("::"), zero_groups), lit(":"))
    full_address = when(
        uppercased.rlike(_COMPRESSED_IPV6) & (num_omitted_groups > 0), expanded
    )
    return regexp_replace(
        full_address.when(uppercased.rlike(f"{_IPV4}|{_IPV6}"), uppercased),
        r"\b0+\B",
        "",
    )


def get_network_prefix(address: Column) -> Column:
    """Return the /24 (IPv4) or /64 (IPv6) prefix of an address normalized by :func:`normalize_ip_address`."""
    return regexp_replace(regexp_replace(address, _IPV4, r"$1\0/24"), _IPV6, "$1:/64")
