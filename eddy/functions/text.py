"""Text parsing and rendering as Spark column expressions (JVM side, whole-stage codegen)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

IPV4_MAX = 4294967295


def fields(text: Column | str, sep: str) -> Column:
    """Split at a literal separator, keeping empty and trailing fields."""
    pattern = "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
    return F.split(F.col(text) if isinstance(text, str) else text, pattern, -1)


def field(parts: Column, position: int) -> Column:
    """Field ``position`` (from 1) of a split, or null when the split is shorter."""
    return F.get(parts, position - 1)


def is_digits(text: Column) -> Column:
    """Only decimal digits: no sign, no spaces, at least one digit."""
    return F.coalesce(text.rlike(r"^[0-9]+\z"), F.lit(False))


def unsigned_up_to(text: Column, limit: int) -> Column:
    """The value of a digits-only text when it is at most ``limit``, else null.

    Leading zeros are removed before the cast so an overlong but small value still parses
    and an overlong large one cannot overflow.
    """
    stripped = F.regexp_replace(text, "^0+(?=[0-9])", "")
    value = stripped.try_cast("decimal(38,0)")
    return (F.when(is_digits(text) & (F.length(stripped) <= 38) & (value <= F.lit(limit)),
                   value.cast("bigint")))


def ipv4_number(text: Column) -> Column:
    """An IPv4 address written as one decimal number (0 to 4294967295), else null."""
    return unsigned_up_to(text, IPV4_MAX)


def int_text(text: Column) -> Column:
    """An optional '-' and digits within the 32-bit range as an int, else null."""
    return F.when(text.rlike(r"^-?[0-9]+\z"), text.try_cast("int"))


def decimal_text(text: Column) -> Column:
    """A plain decimal number without spaces or exponent as a double, else null."""
    ok = F.coalesce(text.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"), F.lit(False))
    return F.when(ok, text.try_cast("double"))


def utc_time(text: Column, pattern: str, digits: int | None = None) -> Column:
    """A real calendar time written in ``pattern``, read in the session's UTC clock."""
    parsed = F.try_to_timestamp(text, F.lit(pattern))
    if digits is not None:
        parsed = F.when(F.coalesce(text.rlike(rf"^[0-9]{{{digits}}}\z"), F.lit(False)), parsed)
    return parsed


def double_text(value: Column) -> Column:
    """Shortest decimal text that reads back as the same double, with a digit after the point.

    The JVM renders magnitudes outside [1e-3, 1e7) in scientific notation; those are
    rewritten as plain decimals by moving the point. Null stays null.
    """
    text = value.cast("string")
    sci = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"
    sign = F.regexp_extract(text, sci, 1)
    frac = F.regexp_extract(text, sci, 3)
    digits = F.concat(F.regexp_extract(text, sci, 2),
                      F.when(frac == "0", F.lit("")).otherwise(frac))
    exp = F.regexp_extract(text, sci, 4).try_cast("int")
    n = F.length(digits)
    # exponent >= 0: the point moves right; pad with zeros when the digits run out
    int_part = F.rpad(digits, F.greatest(exp + 1, n), "0")
    big = F.concat(sign, F.substring(int_part, F.lit(1), exp + 1), F.lit("."),
                   F.when(n > exp + 1, F.substring(digits, exp + 2, n)).otherwise(F.lit("0")))
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    return (F.when(~text.rlike(sci), text)
            .when(exp >= 0, big)
            .otherwise(small))


def render_reading(sensor_id: Column, ts_ms: Column, temperature: Column) -> Column:
    """``SensorReading(id,ts,temperature)`` with 'null' for a missing temperature."""
    return F.concat(F.lit("SensorReading("), sensor_id, F.lit(","), ts_ms.cast("string"),
                    F.lit(","), F.coalesce(double_text(temperature), F.lit("null")),
                    F.lit(")"))


def url_decode_lenient(text: Column) -> Column:
    """Form decoding: '+' is a space, '%XX' a byte, any other '%' stays; bytes are UTF-8.

    A '%' that does not start an escape is first escaped itself, so the JVM decoder never
    meets a malformed sequence.
    """
    return F.url_decode(F.regexp_replace(text, "%(?![0-9A-Fa-f]{2})", "%25"))


def url_encode_strict(text: Column) -> Column:
    """UTF-8 percent-encoding keeping only letters, digits and - _ . ~; space becomes '+'.

    The JVM form encoder differs from that set in two characters: it keeps '*' and
    escapes '~'.
    """
    return F.replace(F.replace(F.url_encode(text), F.lit("*"), F.lit("%2A")),
                     F.lit("%7E"), F.lit("~"))


def words(line: Column) -> Column:
    """Words of a line: split at every U+0020, empty pieces dropped, all else kept."""
    return F.filter(F.split(line, " ", -1), lambda w: w != "")
