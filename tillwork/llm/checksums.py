"""Checksum and header validation for credential formats, used to rule out false positives."""

import base64
import binascii
import hashlib
import json
import zlib
from string import ascii_lowercase, ascii_uppercase, digits

# Standard encoding alphabets and the Bech32 checksum generator (BIP 173).
BASE62 = digits + ascii_uppercase + ascii_lowercase
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


def has_crc32_suffix(token: str) -> bool:
    """Check whether the last six Base62 digits encode the CRC-32 of the preceding 30 characters."""
    return zlib.crc32(token[-36:-6].encode()) == _decode_base_n(token[-6:], BASE62)


def is_base58check(token: str) -> bool:
    """Check whether the last four decoded bytes match the payload's double SHA-256 prefix."""
    number = _decode_base_n(token, BASE58)
    raw = number.to_bytes((number.bit_length() + 7) // 8, "big")
    return hashlib.sha256(hashlib.sha256(raw[:-4]).digest()).digest()[:4] == raw[-4:]


def is_bech32(token: str) -> bool:
    """Check whether the prefix and the data after the last ``1`` satisfy the Bech32 checksum."""
    prefix, _, data = token.lower().rpartition("1")
    expanded_prefix = [
        *(ord(c) >> 5 for c in prefix),
        0,
        *(ord(c) & 31 for c in prefix),
    ]
    checksum = 1
    for value in [*expanded_prefix, *map(BECH32.index, data)]:
        high_bits = checksum >> 25
        checksum = (checksum & 0x1FFFFFF) << 5 ^ value
        for bit, term in enumerate(_BECH32_GENERATOR):
            checksum ^= term * (high_bits >> bit & 1)
    return checksum == 1


def has_signing_header(token: str) -> bool:
    """Check whether a JWT header decodes to a JSON object with an ``alg`` field."""
    try:
        return "alg" in json.loads(
            base64.urlsafe_b64decode(token.partition(".")[0] + "==")
        )
    except (binascii.Error, ValueError, RecursionError):
        return False


def _decode_base_n(encoded: str, alphabet: str) -> int:
    number = 0
    for digit in encoded:
        number = number * len(alphabet) + alphabet.index(digit)
    return number
