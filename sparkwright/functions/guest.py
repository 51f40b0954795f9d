"""Rules that derive profile attributes from hotel guest registration fields.

The 18-character resident ID carries a 6-digit district code, the birth date
``yyyyMMdd`` at characters 7-14 and a sequence digit at character 17 whose
parity gives the gender. All rules are plain column expressions, so they run
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from sparkwright.functions.time import parse_wall_clock

UNKNOWN = "未知"

# Zodiac sign per inclusive range of the birthday's month-and-day read as the
# integer MMdd. Dates are not validated (0231 falls in Pisces); the Capricorn
# label keeps its customary spelling in these reports.
ZODIAC_RANGES = [
    (120, 219, "水瓶座"),
    (220, 320, "双鱼座"),
    (321, 420, "白羊座"),
    (421, 521, "金牛座"),
    (522, 621, "双子座"),
    (622, 722, "巨蟹座"),
    (723, 823, "狮子座"),
    (824, 923, "处女座"),
    (924, 1023, "天秤座"),
    (1024, 1122, "天蝎座"),
    (1123, 1222, "射手座"),
    (1223, 1231, "摩蝎座"),
    (101, 119, "摩蝎座"),
]

# Two-digit province prefixes a resident ID may start with.
PROVINCE_CODES = [
    "11", "12", "13", "14", "15",
    "21", "22", "23",
    "31", "32", "33", "34", "35", "36", "37",
    "41", "42", "43", "44", "45", "46",
    "50", "51", "52", "53", "54",
    "61", "62", "63", "64", "65",
    "71", "81", "82", "91",
]

# Shapes of ID numbers and e-mail addresses accepted by the format checks.
ID18_PATTERN = r"^[0-9]{17}[0-9Xx]\z"
ID_PATTERN = r"^([0-9]{15}|[0-9]{17}[0-9Xx])\z"
EMAIL_PATTERN = r"^[A-Za-z0-9_-]+(\.[A-Za-z0-9_-]+)*@[A-Za-z0-9_-]+(\.[A-Za-z0-9_-]+)+\z"

# Integer text as a JVM integer parser accepts it: optional sign, then digits.
_INT_TEXT = r"^[+-]?[0-9]+\z"

# Check-in times are written with unpadded fields, e.g. 2016-3-4 7:05:03.
CHECKIN_FORMAT = "yyyy-M-d H:m:s"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def gender_from_id(id_number: Column | str, even: str = "F",
                   declared: Column | str | None = None) -> Column:
    """``even``/other letter by the parity of character 17 of an 18-character ID.

    Anything else gives ``未知``. With ``declared``, a one-character declared
    value takes precedence over the derived one.
    """
    odd = "M" if even == "F" else "F"
    idn = _col(id_number)
    digit = F.substring(idn, 17, 1)
    derived = (F.when((F.length(idn) == 18) & digit.rlike("^[0-9]$"),
                      F.when(digit.cast("int") % 2 == 0, F.lit(even)).otherwise(F.lit(odd)))
               .otherwise(F.lit(UNKNOWN)))
    if declared is None:
        return derived
    decl = _col(declared)
    return F.when(F.length(decl) == 1, decl).otherwise(derived)


def birthday_from_id(id_number: Column | str) -> Column:
    """Characters 7-14 (``yyyyMMdd``) of an 18-character ID, else null."""
    idn = _col(id_number)
    return F.when(F.length(idn) == 18, F.substring(idn, 7, 8))


def birth_year_from_id(id_number: Column | str) -> Column:
    """Characters 7-10 of an 18-character ID, else null."""
    idn = _col(id_number)
    return F.when(F.length(idn) == 18, F.substring(idn, 7, 4))


def zodiac_sign(birthday: Column | str) -> Column:
    """Zodiac sign of an 8-character ``yyyyMMdd`` birthday, else ``未知``."""
    b = _col(birthday)
    mmdd_text = F.substring(b, 5, 4)
    mmdd = F.when((F.length(b) == 8) & mmdd_text.rlike(_INT_TEXT), mmdd_text.cast("int"))
    expr = None
    for lo, hi, label in ZODIAC_RANGES:
        cond = mmdd.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(UNKNOWN))


def zodiac_sql_body(arg: str = "birthday") -> str:
    """The zodiac rule as a SQL CASE expression over the string ``arg``."""
    mmdd = (f"CASE WHEN length({arg}) = 8 AND substring({arg}, 5, 4) RLIKE r'{_INT_TEXT}' "
            f"THEN CAST(substring({arg}, 5, 4) AS INT) END")
    branches = " ".join(f"WHEN ({mmdd}) BETWEEN {lo} AND {hi} THEN '{label}'"
                        for lo, hi, label in ZODIAC_RANGES)
    return f"CASE {branches} ELSE '{UNKNOWN}' END"


def register_sql_functions(spark: SparkSession, name: str = "constellation") -> str:
    """Register ``name(birthday)`` as a session SQL function for the zodiac rule.

    It is a SQL function, not a Python UDF, so Spark inlines it into the plan.
    Returns the function name.
    """
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(birthday STRING) "
              f"RETURNS STRING RETURN {zodiac_sql_body('birthday')}")
    return name


def checkin_hour(checkin: Column | str) -> Column:
    """Hour of a check-in time as unpadded text.

    Text under 10 characters means the time was not recorded and gives ``25``;
    text that does not parse as ``yyyy-M-d H:m:s`` gives null.
    """
    c = _col(checkin)
    parsed = parse_wall_clock(c, CHECKIN_FORMAT)
    return (F.when(F.length(c) < 10, F.lit("25"))
            .otherwise(F.hour(parsed).cast("string")))


STATUSES = ["qualified", "bad_format", "bad_province", "malformed"]


def id_status(fields: Column | str) -> Column:
    """Routing status of a split guest line.

    ``malformed`` below 5 fields; ``bad_format`` unless field 4 is 17 digits
    followed by a digit, X or x; ``bad_province`` unless it starts with a known
    province code; else ``qualified``. The check digit is not verified.
    """
    f = _col(fields)
    idn = F.get(f, 4)
    return (F.when(F.size(f) < 5, F.lit("malformed"))
            .when(~idn.rlike(ID18_PATTERN), F.lit("bad_format"))
            .when(~F.substring(idn, 1, 2).isin(PROVINCE_CODES), F.lit("bad_province"))
            .otherwise(F.lit("qualified")))
