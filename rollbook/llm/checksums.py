"""Checksum validators for credential formats, used to rule out false positives."""

import hashlib
import string
import zlib

# The Base62, Base58 and Bech32 alphabets, and the Bech32 checksum generator (BIP 173).
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "".join(digit for digit in BASE62 if digit not in "0OIl")
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


def ends_in_crc32(token: str) -> bool:
    """Check that the payload after the last underscore is followed by its 6-digit Base62 CRC-32."""
    body = token.rpartition("_")[2]
    return _decode_base_n(body[-6:], BASE62) == zlib.crc32(body[:-6].encode())


def is_base58check(text: str) -> bool:
    """Check that the last four decoded bytes match the start of the payload's double SHA-256."""
    number = _decode_base_n(text, BASE58)
    leading_zeros = len(text) - len(text.lstrip(BASE58[0]))
    decoded = number.to_bytes(leading_zeros + (number.bit_length() + 7) // 8)
    return (
        hashlib.sha256(hashlib.sha256(decoded[:-4]).digest()).digest()[:4]
        == decoded[-4:]
    )


def is_bech32(text: str) -> bool:
    """Check that the data after the last `1` ends in a valid Bech32 checksum for the whole text."""
    prefix, _, digits = text.lower().rpartition("1")
    if not set(digits) <= set(BECH32):
        return False
    expanded_prefix = [
        *(ord(char) >> 5 for char in prefix),
        0,
        *(ord(char) & 31 for char in prefix),
    ]
    remainder = 1
    for value in (*expanded_prefix, *map(BECH32.index, digits)):
        overflow = remainder >> 25
        remainder = (remainder & 0x1FFFFFF) << 5 ^ value
        for bit, generator in enumerate(_BECH32_GENERATOR):
            remainder ^= generator * (overflow >> bit & 1)
    return remainder == 1


def _decode_base_n(digits: str, alphabet: str) -> int:
    value = 0
    for digit in digits:
        value = value * len(alphabet) + alphabet.index(digit)
    return value
