"""Request signing and URL decryption for the export service.

SHA-1 and ECB are used only for compatibility with the service. Do not use them to protect new data.
Pass secrets as columns, because literals show up in query plans.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reportsync.functions.cells import as_column, matches_pattern

AES_BLOCK_BYTES = 16

# The SHA-1 block size and the HMAC ipad/opad bytes (RFC 2104), each repeated to fill a 32-bit word.
SHA1_BLOCK_BYTES = 64
INNER_PAD = 0x36363636
OUTER_PAD = 0x5C5C5C5C

_BASE64_PATTERN = r"[A-Za-z0-9+/]++={0,2}"
_ASCII_BEFORE_PADDING = r"\A(?=[\x00-\x7F]*+\z)(?s:.*[^\x00-\x20])?"


def sha1_digest(value: Column | str) -> Column:
    """Return the SHA-1 digest as raw bytes."""
    return F.unhex(F.sha1(value))


def seeded_key(seed: Column | str) -> Column:
    """Derive an AES-128 key from the first 16 bytes of the seed's double SHA-1 digest."""
    return F.substring(sha1_digest(sha1_digest(seed)), 1, AES_BLOCK_BYTES)


def decrypt_text(encoded: Column | str, key: Column) -> Column:
    """Decrypt Base64 AES-ECB ciphertext to ASCII text and strip any padding. Return null for malformed input.

    Spark always removes PKCS padding in ECB mode. Blocks are independent, so appending one
    encrypted block of padding makes it return the original blocks unchanged.
    """
    encoded = as_column(encoded)
    is_base64 = matches_pattern(encoded, _BASE64_PATTERN) & (F.length(encoded) % 4 == 0)
    ciphertext = F.when(is_base64, F.try_to_binary(encoded, F.lit("base64")))
    mode, padding = F.lit("ECB"), F.lit("PKCS")
    padded = F.concat(
        F.when(F.length(ciphertext) % AES_BLOCK_BYTES == 0, ciphertext),
        F.aes_encrypt(F.lit(b""), key, mode, padding),
    )
    plaintext = F.decode(F.try_aes_decrypt(padded, key, mode, padding), "ISO-8859-1")
    return F.get(F.regexp_extract_all(plaintext, F.lit(_ASCII_BEFORE_PADDING), 0), 0)


def hmac_pads(secret: Column | str) -> Column:
    """Return the inner and outer HMAC-SHA1 key blocks. Compute them once per secret, not per message."""
    secret = as_column(secret).cast("binary")
    key = F.when(F.length(secret) > SHA1_BLOCK_BYTES, sha1_digest(secret)).otherwise(
        secret
    )
    words = F.regexp_extract_all(
        F.rpad(F.hex(key), 2 * SHA1_BLOCK_BYTES, "0"), F.lit(".{8}"), 0
    )

    def xor_key_with(pad: int) -> Column:
        xored_words = F.transform(
            words,
            lambda word: F.lpad(
                F.hex(F.conv(word, 16, 10).cast("bigint").bitwiseXOR(pad)), 8, "0"
            ),
        )
        return F.unhex(F.array_join(xored_words, ""))

    return F.struct(
        xor_key_with(INNER_PAD).alias("inner"), xor_key_with(OUTER_PAD).alias("outer")
    )


def hmac_sha1(message: Column | str, pads: Column) -> Column:
    """Compute a message's HMAC-SHA1 as uppercase hex, using the key blocks from :func:`hmac_pads`."""
    inner_digest = sha1_digest(
        F.concat(pads["inner"], as_column(message).cast("binary"))
    )
    return F.hex(sha1_digest(F.concat(pads["outer"], inner_digest)))
