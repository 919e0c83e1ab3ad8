"""Regular expressions that find dates, times and prices in narratives.

They run inside Spark's ``regexp_replace`` (Java regex), so all cleaning stays
in generated JVM code. Each is put together from small parts by the helpers
below. Dates and times ignore case and know the digits, letters and white space
of all scripts, which Java's own ``\\d``, ``\\w`` and ``\\s`` do not.

A date takes one guard character on each side with it: ``REF20210304X`` loses
``F`` and ``X`` too. Times have no guards. Nothing is checked against a calendar.
"""


def one_of(*options: str) -> str:
    """The first option that lets the whole pattern match."""
    return f"(?:{'|'.join(options)})"


def maybe(*parts: str) -> str:
    return f"(?:{''.join(parts)})?"


def guarded(inner: str, guard: str) -> str:
    """``inner`` with one character of ``guard``, or an end of the text, on each side."""
    return one_of("^", guard) + inner + one_of(guard, "$")


D = r"\p{Nd}"
BLANKS = r"\t-\r\x1C-\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
BLANK = f"[{BLANKS}]"

# Ignore case, in all scripts; "$" is the end or stands before a final line feed.
ALL_SCRIPTS = "(?iud)"

# Numeric dates: the year first or last, day and month in either order, and
# between them twice the same separator or none.
NUMBERS = {"year": f"(?:19|20){D}{{2}}", "month": one_of("1[0-2]", "0?[1-9]"), "day": f"[0-3]?{D}"}
ORDERS = ("year month day", "year day month", "day month year", "month day year")


def numeric(order: str) -> str:
    first, second, third = (NUMBERS[field] for field in order.split())
    name = "sep" + str(ORDERS.index(order))
    return rf"{first}(?<{name}>[-/._]?){second}\k<{name}>{third}"


NUMERIC_DATE = guarded(one_of(*map(numeric, ORDERS)), r"\P{Nd}")

# Dates in words. Ordinals stop at "nineth", which narratives spell that way.
ORDINALS = "first second third fourth fifth sixth seventh eighth nineth".split()
DAY = one_of("(?:1|21|31)st", "22?nd", "2?3rd", f"{D}{{1,2}}th", *ORDINALS, NUMBERS["day"])
MONTHS = "january february march april may june july august september october november december".split()
MONTH = one_of(*MONTHS, "sept", *(name[:3] for name in MONTHS))
FULL_YEAR = f"[12]{D}{{3}}"
ANY_YEAR = one_of(FULL_YEAR, f"{D}{{3}}", f"'?{D}{{2}}")
BETWEEN = BLANK + "*" + one_of(rf"[{BLANKS}.,/\\-]", "of") + BLANK + "*"

DAY_AND_MONTH = one_of(DAY + BETWEEN + MONTH, MONTH + BETWEEN + DAY)
WORDY_DATE = guarded(one_of(
    maybe(FULL_YEAR, BETWEEN) + DAY_AND_MONTH + maybe(BETWEEN, ANY_YEAR),
    MONTH + BETWEEN + ANY_YEAR,
    DAY + MONTH + ANY_YEAR,
    BETWEEN.join(["xx", "xx", FULL_YEAR]),  # day and month masked
), r"[^\p{L}\p{N}_]")

# Clock times: minutes, perhaps seconds, perhaps am or pm.
SIXTY = f"[0-5]{D}"
TIME = f"[0-5]?{D}[:.h]{SIXTY}" + maybe(":", SIXTY) + maybe(BLANK, r"*[ap]\.?m\.?")

STRIP_NUMERIC_DATES = ALL_SCRIPTS + NUMERIC_DATE
STRIP_WORDY_DATES = ALL_SCRIPTS + WORDY_DATE
STRIP_TIMES = ALL_SCRIPTS + TIME
# Where a date or time can begin at all. Most places in a narrative are ruled out by their first two characters.
NAME_STARTS = one_of("xx", *sorted({name[:3] for name in ORDINALS + MONTHS}))
POSSIBLE_START = f"(?=^|{D}|" + rf"\P{{Nd}}{D}|[^\p{{L}}\p{{N}}_]{NAME_STARTS})"
# A date takes the times next to it along.
STRIP_DATETIMES = ALL_SCRIPTS + POSSIBLE_START + one_of(
    *(maybe(TIME) + date + maybe(TIME) for date in (WORDY_DATE, NUMERIC_DATE)), TIME)

# Prices: an amount with decimals, then "gbp" or "%", in lower case and ASCII.
PRICE = r"\d+" + one_of(r"(?:\.\d+)*,\d+", r"\.\d+") + r"[\s/]*" + one_of("gbp", "%")

# The other cleaning steps, in ASCII.
# Runs to become one space; those that are one already are left out, as most gaps between words are.
NON_ALPHANUMERIC_RUN = one_of("[^0-9A-Za-z ][^0-9A-Za-z]*", " [^0-9A-Za-z]+")
WHITESPACE_RUN = r"\s+"
CARD_MASK = r"\s+xx+\s+"
