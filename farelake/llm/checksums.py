"""Validate the checksums embedded in credentials to filter out false positives."""

import hashlib
import string
import zlib
from functools import reduce

# The alphabet of each encoding, ordered by digit value.
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
# Bech32 checksum generator constants from BIP 173.
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


def has_crc32_suffix(token: str) -> bool:
    """Return whether ``<prefix>_<body><six digits>`` ends with the base62-encoded CRC-32 of its body."""
    payload = token.partition("_")[2]
    return _decode_base_n(payload[-6:], BASE62) == zlib.crc32(payload[:-6].encode())


def is_base58check(text: str) -> bool:
    """Return whether ``text`` decodes to a payload followed by the first four bytes of its double SHA-256."""
    number = _decode_base_n(text, BASE58)
    raw = bytes(len(text) - len(text.lstrip(BASE58[0]))) + number.to_bytes(
        (number.bit_length() + 7) // 8
    )
    return hashlib.sha256(hashlib.sha256(raw[:-4]).digest()).digest()[:4] == raw[-4:]


def is_bech32(text: str) -> bool:
    """Return whether ``<prefix>1<data>`` has a valid Bech32 checksum."""
    prefix, _, data = text.lower().rpartition("1")
    codes = prefix.encode()
    remainder = 1
    for value in (
        *(code >> 5 for code in codes),
        0,
        *(code & 31 for code in codes),
        *map(BECH32.index, data),
    ):
        overflow, remainder = divmod(remainder << 5 | value, 1 << 30)
        for bit, term in enumerate(_BECH32_GENERATOR):
            remainder ^= term * (overflow >> bit & 1)
    return remainder == 1


def passes_luhn(number: str) -> bool:
    """Return whether ``number`` has a valid Luhn check digit, ignoring non-digit characters."""
    digits = [int(digit) for digit in reversed(number) if digit.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def _decode_base_n(text: str, alphabet: str) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), text, 0
    )
