"""Address rules: cleaning, foreign-place terms, postal codes and name pieces."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from kawasan.functions.text import SPACE, strip, tokens

# The ordered address rewrites, as (pattern, replacement).  A note is removed from
# its keyword to the end of its own content, so the places that follow it stay.
ADDRESS_REWRITES = [
    # Lines become parts of the address, other white space becomes one space.
    (r"[\t\r\n]+", ", "),
    (r"\s+", " "),
    # Signs left by broken encodings, and number signs.
    (r"[¿·]", ""),
    (r"# ?(?=[0-9])", "No. "),
    (r"#", ""),
    (r";", ","),
    # Former addresses, mailing addresses, attention notes and telephone numbers.
    (r"(?i)\( ?perubahan alamat[^)]*\)?", ""),
    (r"(?i)\(? ?\balamat surat\b[^,)]*\)?", ""),
    (r"(?i)\( ?u\. ?p\.[^)]*\)?", ""),
    (r"(?i)\bu\. ?p\.[^,0-9]*", ""),
    (r"(?i)\btel(p|epon)?\b[.:]?[-+0-9 ()/.]*", ""),
    # Brackets: a postal code is kept, any other remark goes.
    (r"\(([0-9]{5})\)", "$1"),
    (r"\([^()]*\)|[()]", ""),
    # What the removals leave behind.
    (r" *,[ ,]*", ", "),
    (r" {2,}", " "),
    (r"^[ ,]+|[ ,]+$", ""),
]

# No rewrite above changes an address of plain ASCII words, parted by single spaces that
# may follow a comma, unless its lower-cased text holds a piece of a note's keyword.  For
# telephone numbers, the rewrites before theirs still change nothing.
TIDY = r"^[!-~&&[^#;(),]]++(?:,? [!-~&&[^#;(),]]++)*+\z"
NOTE_PIECES = ["alamat ", "u.p.", "u. p."]
TELEPHONE_REWRITE = 10

# Place names that mark an address as foreign; matched as literal,
# case-insensitive substrings of the address.
FOREIGN_TERMS = [
    "india", "gujarat",
    "u.s.a", "california", "indiana", "san diego, ca", "united states",
    "korea",
    "china",
    "thailand",
    "singapore",
    "switzerland",
    "japan", "tokyo",
    "germany", "erlangen",
    "sweden",
    "netherlands",
    "italy",
    "belgium",
    "philippines",
    "malaysia", "kuching",
    "france",
    "norway",
    "united kingdom",
    "finland",
]

MAX_TAIL_SEGMENTS = 3
MAX_SUFFIX_TOKENS = 5


def java_pattern(pattern: str) -> str:
    """Compile a Python-notation pattern for Spark's Java regex engine.

    Java needs ``(?U)`` for Unicode white space, digits and case folding; the
    white-space class also gains the separator controls Python counts.
    """
    return "(?U)" + pattern.replace(r"\s", SPACE)


def clean_address(address: Column, rewrites=None) -> Column:
    """Apply the address rewrites in order.

    Most addresses are tidy: a quick look tells that no rewrite would change them,
    or only those from the removal of telephone numbers on.
    """
    def rewritten(chosen):
        return reduce(lambda text, rule: F.regexp_replace(text, java_pattern(rule[0]), rule[1]), chosen, address)

    if rewrites:
        return rewritten(rewrites)
    lower = F.lower(address)
    noted = reduce(or_, [lower.contains(piece) for piece in NOTE_PIECES])
    shortened = (F.when(noted, None)
                 .when(lower.contains("tel"), rewritten(ADDRESS_REWRITES[TELEPHONE_REWRITE:]))
                 .otherwise(address))
    return F.coalesce(F.when(address.rlike(TIDY), shortened), rewritten(ADDRESS_REWRITES))


def is_foreign(address: Column, terms=None) -> Column:
    """True when the lower-cased address contains any foreign term literally.

    The terms form one array, so the test is a single expression however many
    terms there are, and the address is lower-cased once for all of them.
    """
    listed = F.array(*[F.lit(term.lower()) for term in (terms or FOREIGN_TERMS)])
    return F.transform(F.array(F.lower(address)),
                       lambda text: F.exists(listed, lambda term: text.contains(term)))[0]


POSTAL_PATTERN = rf"(?U)[{SPACE[1:-1]},\-.(]([0-9]{{5}})(?![0-9])"
CODE_END = rf"(?U)^[{SPACE[1:-1]},\-.)]?$"


def extract_postal_code(address: Column, strict: bool = False) -> Column:
    """The first five-digit code after white space, ``,``, ``-``, ``.`` or ``(``.

    The code may not be followed by a digit.  The strict rule also requires the
    end of the text, white space, ``,``, ``-``, ``.`` or ``)`` after it.  Only the
    first code counts: if the strict rule rejects it, later ones are not tried.
    """
    code = F.nullif(F.regexp_extract(address, POSTAL_PATTERN, 1), F.lit(""))
    if not strict:
        return code
    after = F.regexp_extract(address, f"(?s){POSTAL_PATTERN}(.?)", 2)
    return F.when(after.rlike(CODE_END), code)


def tail_segments(address: Column, limit: int = MAX_TAIL_SEGMENTS) -> Column:
    """The last ``min(limit, n - 1)`` comma-separated segments, rightmost first,
    stripped and lower-cased.  The first segment is never used."""
    parts = F.split(address, ",")
    take = F.least(F.lit(limit), F.coalesce(F.size(parts), F.lit(0)) - 1)
    return F.transform(F.slice(F.reverse(parts), 1, take), lambda s: F.lower(strip(s)))


def suffix_queries(address: Column, limit: int = MAX_SUFFIX_TOKENS) -> Column:
    """Trailing token runs of length ``min(limit, n)`` down to 1, longest first."""
    def suffixes(words: Column) -> Column:
        n = F.coalesce(F.size(words), F.lit(0))
        longest = F.least(F.lit(limit), n)
        ranks = F.when(longest > 0, F.sequence(F.lit(0), longest - 1)) \
            .otherwise(F.array().cast("array<int>"))
        return F.transform(ranks, lambda r: F.array_join(
            F.slice(words, n - (longest - r) + 1, longest - r), " "))

    # As the argument of a function, the words are split off once and not for every use.
    return F.transform(F.array(tokens(address)), suffixes)[0]
