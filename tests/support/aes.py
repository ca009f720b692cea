"""Pure-Python AES-128 decryption, following FIPS 197. Slow and intended for tests only."""

from functools import cache, reduce
from operator import xor

_INVERSE_MIX = (14, 11, 13, 9)


@cache
def _gf_multiply(a, b):
    """Multiply two bytes in the AES finite field, GF(2^8)."""
    return (
        0
        if not b
        else (a if b & 1 else 0)
        ^ _gf_multiply((a << 1) ^ (0x11B if a & 0x80 else 0), b >> 1)
    )


def _compute_sbox_entry(byte):
    inverse = next(
        (candidate for candidate in range(256) if _gf_multiply(byte, candidate) == 1), 0
    )
    return reduce(
        xor,
        ((inverse << shift | inverse >> 8 - shift) & 0xFF for shift in range(5)),
        0x63,
    )


_SBOX = [_compute_sbox_entry(byte) for byte in range(256)]
_INVERSE_SBOX = [_SBOX.index(byte) for byte in range(256)]


@cache
def _expand_key(key):
    words = [list(key[start : start + 4]) for start in range(0, 16, 4)]
    round_constant = 1
    while len(words) < 44:
        word = words[-1]
        if len(words) % 4 == 0:
            word = [_SBOX[byte] for byte in word[1:] + word[:1]]
            word[0], round_constant = word[0] ^ round_constant, _gf_multiply(
                round_constant, 2
            )
        words.append(list(map(xor, words[-4], word)))
    return [sum(words[start : start + 4], []) for start in range(0, 44, 4)]


def decrypt_ecb(key, ciphertext):
    plaintext = []
    for start in range(0, len(ciphertext), 16):
        state = list(map(xor, ciphertext[start : start + 16], _expand_key(key)[10]))
        for round_no in reversed(range(10)):
            state = [
                _INVERSE_SBOX[state[(i - 4 * (i % 4)) % 16]]
                ^ _expand_key(key)[round_no][i]
                for i in range(16)
            ]
            if round_no:
                state = [
                    reduce(
                        xor,
                        (
                            _gf_multiply(
                                state[i // 4 * 4 + (i + j) % 4], _INVERSE_MIX[j]
                            )
                            for j in range(4)
                        ),
                    )
                    for i in range(16)
                ]
        plaintext += state
    return bytes(plaintext)
