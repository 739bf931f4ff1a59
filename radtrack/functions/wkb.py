"""Decode hex WKB / EWKB points into latitude and longitude with column expressions.

Layout of the text (hex, any letter case): one byte of byte order (``00`` big
endian, ``01`` little endian), a 4-byte geometry type, a 4-byte SRID when the
type carries flag 0x20000000, then x and y as 8-byte IEEE doubles followed by
Z and/or M doubles, which are skipped.  x is longitude and y latitude.

Everything stays in JVM expressions (substring, conv, bit arithmetic) so the
decode runs inside whole-stage code generation, never in Python.  The decode
is staged through named columns, one ``select`` per step, so each
intermediate value (byte order, type word, offsets, raw bits) is computed
once per row instead of being repeated inside every expression that uses it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Flags on the geometry type word (EWKB) and the ISO point type codes
# (point, point Z, point M, point ZM).
FLAG_Z = 0x80000000
FLAG_M = 0x40000000
FLAG_SRID = 0x20000000
POINT_TYPES = (1, 1001, 2001, 3001)

_P = "__wkb_"


def _c(name: str) -> Column:
    return F.col(_P + name)


def _swap32(v: Column) -> Column:
    """Reverse the four bytes of an unsigned 32-bit value held in a long."""
    return (F.shiftleft(v.bitwiseAND(F.lit(0xFF)), 24)
            .bitwiseOR(F.shiftleft(v.bitwiseAND(F.lit(0xFF00)), 8))
            .bitwiseOR(F.shiftright(v, 8).bitwiseAND(F.lit(0xFF00)))
            .bitwiseOR(F.shiftright(v, 24).bitwiseAND(F.lit(0xFF))))


# Byte masks of the three exchange steps that reverse the bytes of a 64-bit word.
_SWAP_STEPS = ((8, 0x00FF00FF00FF00FF), (16, 0x0000FFFF0000FFFF), (32, 0x00000000FFFFFFFF))


def _swap64_step(v: Column, shift: int, mask: int) -> Column:
    m = F.lit(mask - (1 << 64) if mask >= 1 << 63 else mask)
    return F.shiftrightunsigned(v, shift).bitwiseAND(m).bitwiseOR(F.shiftleft(v.bitwiseAND(m), shift))


def _bits_to_double(bits: Column) -> Column:
    """IEEE-754 double from its 64 bits held in a long; NULL for NaN and infinities."""
    exponent = F.shiftright(bits, 52).bitwiseAND(F.lit(0x7FF))
    mantissa = bits.bitwiseAND(F.lit(0xFFFFFFFFFFFFF))
    magnitude = (
        F.when(exponent == 0, mantissa.cast("double") * F.lit(2.0 ** -1074))
        .otherwise((mantissa + F.lit(1 << 52)).cast("double") * F.pow(F.lit(2.0), exponent - 1075))
    )
    return F.when(exponent != 0x7FF, F.when(bits < 0, -magnitude).otherwise(magnitude))


def with_point(df: DataFrame, location: str = "location") -> DataFrame:
    """Add the decoded point of ``location``.

    Columns added: ``latitude``, ``longitude``, ``srid``, ``location_valid``,
    ``byte_order`` ('little' or 'big'), ``has_srid`` and ``has_z``.
    ``location_valid`` is false, and the others NULL, when the text is NULL,
    not hex, of a length its type does not imply, not a point, has a bad
    byte order, non-finite x or y, |y| > 90 or |x| > 180.
    """
    keep = [F.col(f"`{c}`") for c in df.columns]
    s1 = df.select(*keep, F.col(location).alias(_P + "h"))
    s2 = s1.select(
        *keep, _c("h"),
        F.coalesce(_c("h").rlike("^[0-9a-fA-F]+$") & (F.length(_c("h")) >= 10), F.lit(False)).alias(_P + "hex"),
        F.substring(_c("h"), 1, 2).alias(_P + "order"),
    )
    little = _c("order") == "01"
    s3a = s2.select(
        *keep, _c("h"), _c("hex"), _c("order"), little.alias(_P + "little"),
        F.conv(F.substring(_c("h"), 3, 8), 16, 10).cast("long").alias(_P + "type_raw"),
    )
    s3 = s3a.select(
        *keep, _c("h"), _c("hex"), _c("order"), _c("little"),
        F.when(_c("little"), _swap32(_c("type_raw"))).otherwise(_c("type_raw")).alias(_P + "type"),
    )
    t = _c("type")
    base = t.bitwiseAND(F.lit(0x1FFFFFFF))
    has_z = (t.bitwiseAND(F.lit(FLAG_Z)) != 0) | base.isin(1001, 3001)
    has_m = (t.bitwiseAND(F.lit(FLAG_M)) != 0) | base.isin(2001, 3001)
    has_srid = t.bitwiseAND(F.lit(FLAG_SRID)) != 0
    s4 = s3.select(
        *keep, _c("h"), _c("hex"), _c("order"), _c("little"),
        base.isin(*POINT_TYPES).alias(_P + "point"),
        has_z.alias(_P + "z"), has_srid.alias(_P + "srid_flag"),
        (F.lit(10) + F.when(has_srid, 8).otherwise(0)).alias(_P + "header"),
        (F.lit(2) + has_z.cast("int") + has_m.cast("int")).alias(_P + "dims"),
    )
    shaped = (_c("hex") & _c("order").isin("00", "01") & _c("point")
              & (F.length(_c("h")) == _c("header") + _c("dims") * 16))
    s5 = s4.select(
        *keep, _c("little"), _c("z"), _c("srid_flag"),
        F.coalesce(shaped, F.lit(False)).alias(_P + "shaped"),
        _c("h").substr(_c("header") + 1, F.lit(16)).alias(_P + "xh"),
        _c("h").substr(_c("header") + 17, F.lit(16)).alias(_P + "yh"),
        F.substring(_c("h"), 11, 8).alias(_P + "sh"),
    )
    s6 = s5.select(
        *keep, _c("little"), _c("z"), _c("srid_flag"), _c("shaped"),
        F.when(_c("shaped"), F.conv(_c("xh"), 16, -10).cast("long")).alias(_P + "xb"),
        F.when(_c("shaped"), F.conv(_c("yh"), 16, -10).cast("long")).alias(_P + "yb"),
        F.when(_c("shaped") & _c("srid_flag"), F.conv(_c("sh"), 16, 10).cast("long")).alias(_P + "sr"),
    )
    # Little-endian words arrive byte-reversed: swap them back with bit operations,
    # one staged step at a time.
    common = [*keep, _c("little"), _c("z"), _c("srid_flag"), _c("shaped")]
    s6 = s6.select(*common, _c("xb"), _c("yb"),
                   F.when(_c("little"), _swap32(_c("sr"))).otherwise(_c("sr")).alias(_P + "sb"))
    for shift, mask in _SWAP_STEPS:
        s6 = s6.select(*common, _c("sb"),
                       F.when(_c("little"), _swap64_step(_c("xb"), shift, mask)).otherwise(_c("xb")).alias(_P + "xb"),
                       F.when(_c("little"), _swap64_step(_c("yb"), shift, mask)).otherwise(_c("yb")).alias(_P + "yb"))
    s7 = s6.select(
        *keep, _c("little"), _c("z"), _c("srid_flag"), _c("shaped"), _c("sb"),
        _bits_to_double(_c("xb")).alias(_P + "x"), _bits_to_double(_c("yb")).alias(_P + "y"),
    )
    x, y = _c("x"), _c("y")
    valid = _c("shaped") & F.coalesce((F.abs(y) <= 90) & (F.abs(x) <= 180), F.lit(False))
    s8 = s7.select(*keep, _c("little"), _c("z"), _c("srid_flag"), _c("sb"), x, y, valid.alias(_P + "valid"))
    v = _c("valid")
    srid = F.when(_c("sb") >= 1 << 31, _c("sb") - (1 << 32)).otherwise(_c("sb")).cast("int")
    return s8.select(
        *keep,
        F.when(v, y).alias("latitude"),
        F.when(v, x).alias("longitude"),
        F.when(v & _c("srid_flag"), srid).alias("srid"),
        v.alias("location_valid"),
        F.when(v, F.when(_c("little"), F.lit("little")).otherwise(F.lit("big"))).alias("byte_order"),
        F.when(v, _c("srid_flag")).alias("has_srid"),
        F.when(v, _c("z")).alias("has_z"),
    )


def rows_where(df: DataFrame, flag: str) -> DataFrame:
    """Rows of ``df`` whose boolean column ``flag`` is true, as a generator step.

    A plain ``where`` on a decoded flag is pushed below the staged
    projections, and Catalyst then inlines every intermediate column into
    the filter, which multiplies the decode's size.  Selecting through
    ``explode`` (one element when the flag is true, none otherwise) keeps the
    decode staged and computed once per row.
    """
    return df.withColumn("__keep", F.explode(F.when(F.col(flag), F.array(F.lit(True))))).drop("__keep")
