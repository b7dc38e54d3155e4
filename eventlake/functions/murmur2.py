"""Keyed-producer partitioning: 32-bit murmur2 of the key bytes, on the JVM.

A keyed producer's default partitioner hashes the key bytes with murmur2
(seed 0x9747b28c), clears the sign bit and takes the result modulo the
partition count. Spark has no murmur2 built in (``hash`` is murmur3), so the
hash is written with higher-order functions over 32-bit words kept as
non-negative ``bigint`` values; every product stays below 2^63, so no step
overflows under ANSI mode.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# murmur2 constants: seed, multiplier and shift of the keyed-producer partitioner.
SEED = 0x9747B28C
MULTIPLIER = 0x5BD1E995
SHIFT = 24
MASK32 = 0xFFFFFFFF
SIGN_CLEAR = 0x7FFFFFFF


def _byte_at(hex_col: Column, index: Column) -> Column:
    """Unsigned value of byte ``index`` (0-based) from the upper-case hex text of the bytes."""
    return F.conv(F.substring(hex_col, index * 2 + 1, 2), 16, 10).cast("bigint")


def _mul(col: Column) -> Column:
    return (col * F.lit(MULTIPLIER)).bitwiseAND(F.lit(MASK32))


def murmur2_columns(df: DataFrame, key: str, out: str) -> DataFrame:
    """Add ``out``: the unsigned 32-bit murmur2 hash of binary column ``key``.

    Null keys give null.
    """
    hx, n, n4 = f"__{out}_hex", f"__{out}_len", f"__{out}_words"
    words = f"__{out}_w"
    df = (
        df.withColumn(hx, F.hex(F.col(key)))
        .withColumn(n, F.octet_length(F.col(key)).cast("bigint"))
        .withColumn(n4, F.floor(F.col(n) / 4))
    )
    # Little-endian 32-bit words.
    word_index = F.when(F.col(n4) > 0, F.sequence(F.lit(0).cast("bigint"), F.col(n4) - 1)).otherwise(
        F.array().cast("array<bigint>")
    )
    df = df.withColumn(
        words,
        F.transform(
            word_index,
            lambda i: F.conv(
                F.concat(
                    F.substring(F.col(hx), (i * 8 + 7).cast("int"), 2),
                    F.substring(F.col(hx), (i * 8 + 5).cast("int"), 2),
                    F.substring(F.col(hx), (i * 8 + 3).cast("int"), 2),
                    F.substring(F.col(hx), (i * 8 + 1).cast("int"), 2),
                ),
                16,
                10,
            ).cast("bigint"),
        ),
    )
    df = df.withColumn(words, F.transform(F.col(words), _mul))
    df = df.withColumn(words, F.transform(F.col(words), lambda k: k.bitwiseXOR(F.shiftright(k, SHIFT))))
    df = df.withColumn(words, F.transform(F.col(words), _mul))
    h0 = F.lit(SEED).cast("bigint").bitwiseXOR(F.col(n))
    body = F.aggregate(F.col(words), h0, lambda h, k: _mul(h).bitwiseXOR(k))
    tail_len = F.col(n) % 4
    base = F.col(n4) * 4
    tail = (
        F.when(tail_len >= 3, F.shiftleft(_byte_at(F.col(hx), base + 2), 16)).otherwise(F.lit(0))
        .bitwiseXOR(F.when(tail_len >= 2, F.shiftleft(_byte_at(F.col(hx), base + 1), 8)).otherwise(F.lit(0)))
        .bitwiseXOR(F.when(tail_len >= 1, _byte_at(F.col(hx), base)).otherwise(F.lit(0)))
    )
    h = f"__{out}_h"
    df = df.withColumn(h, body.bitwiseXOR(tail))
    df = df.withColumn(h, F.when(tail_len >= 1, _mul(F.col(h))).otherwise(F.col(h)))
    df = df.withColumn(h, F.col(h).bitwiseXOR(F.shiftright(F.col(h), 13)))
    df = df.withColumn(h, _mul(F.col(h)))
    df = df.withColumn(h, F.col(h).bitwiseXOR(F.shiftright(F.col(h), 15)))
    df = df.withColumn(out, F.when(F.col(key).isNotNull(), F.col(h)))
    return df.drop(hx, n, n4, words, h)


def kafka_partition(df: DataFrame, key: str, partitions: int, out: str) -> DataFrame:
    """Add ``out``: the partition a keyed producer picks among ``partitions`` for ``key``."""
    tmp = f"__{out}_murmur2"
    df = murmur2_columns(df, key, tmp)
    return df.withColumn(
        out, (F.col(tmp).bitwiseAND(F.lit(SIGN_CLEAR)) % F.lit(partitions)).cast("int")
    ).drop(tmp)
