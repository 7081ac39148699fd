"""Text normalisation as Spark SQL expressions (JVM side, inside whole-stage codegen).

Club and player names arrive in many spellings: accents dropped or kept, upper case,
doubled or no-break spaces, trailing spaces, club tokens such as "FC" added.  These helpers
build the comparison keys used to match names across sources.

Every helper takes SQL expression text (a column name or an expression) and returns SQL
expression text, so a whole projection is handed to Spark in one piece
(``F.expr`` / ``selectExpr``) instead of being assembled call by call from the driver.
"""

from __future__ import annotations

import unicodedata
from functools import cache


def _accent_fold_table() -> tuple[str, str]:
    """Map every precomposed Latin letter to its base letter.

    Rule: take the compatibility decomposition (NFKD) of each code point in the Latin blocks
    (Latin-1 Supplement, Latin Extended-A to -D and Latin Extended Additional) and drop the
    combining marks; keep the pair when one base character remains.  Letters without a decomposition (such as "ø") are
    left unchanged, exactly as decomposition-based accent removal does.
    """
    src, dst = [], []
    for code in (*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00), *range(0x2C60, 0x2C80), *range(0xA720, 0xA800)):
        ch = chr(code)
        base = "".join(c for c in unicodedata.normalize("NFKD", ch) if not unicodedata.combining(c))
        if len(base) == 1 and base != ch:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


_FOLD_FROM, _FOLD_TO = _accent_fold_table()

# Combining marks of the Basic Multilingual Plane (rule: unicodedata.combining(c) != 0); they
# are deleted after folding, for text that arrives already decomposed.
_COMBINING = "".join(chr(c) for c in range(0x0300, 0x10000) if unicodedata.combining(chr(c)) and not 0xD800 <= c < 0xE000)

# White space as Python's str.split() and str.strip() see it (rule: str.isspace()), so that
# trimming and collapsing treat no-break and other Unicode spaces like a plain space.
_WHITE_SPACE = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())

# Tokens that mark a club's legal form rather than its name.
CLUB_TOKENS_SHORT = ("fc", "cf", "ac", "as", "rc", "sc")
CLUB_TOKENS_ALIAS = ("fc", "cf", "ac", "as", "rc", "sc", "cd", "ud")


def lit(value: str) -> str:
    """SQL string literal of a Python string."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def fold_accents(x: str) -> str:
    """Remove accents: precomposed letters to their base letter, then any combining mark."""
    return f"translate(translate({x}, {lit(_FOLD_FROM)}, {lit(_FOLD_TO)}), {lit(_COMBINING)}, '')"


def strip_ws(x: str) -> str:
    """Trim Unicode white space (no-break space included) at both ends."""
    return f"trim(BOTH {lit(_WHITE_SPACE)} FROM {x})"


def collapse_ws(x: str) -> str:
    """Trim and collapse every run of Unicode white space to one space."""
    spaces = " " * len(_WHITE_SPACE)
    return f"trim(BOTH ' ' FROM regexp_replace(translate({x}, {lit(_WHITE_SPACE)}, '{spaces}'), ' {{2,}}', ' '))"


def _without_leading_ws(x: str) -> str:
    """Empty for blank text; for other text this stops at the first character, where a full trim reads all."""
    return f"trim(LEADING {lit(_WHITE_SPACE)} FROM {x})"


def blank_to_null(x: str) -> str:
    """Null for null, empty or white-space-only text; the text otherwise."""
    return f"(CASE WHEN {_without_leading_ws(x)} = '' THEN NULL ELSE {x} END)"


def is_blank(x: str) -> str:
    """True for null, empty or white-space-only text."""
    return f"coalesce({_without_leading_ws(x)} = '', true)"


def name_key(x: str) -> str:
    """Comparison key: accents removed, lower case, white space trimmed and collapsed."""
    # one pass replaces letters and white space, and deletes the combining marks, which have no counterpart
    old, new = _FOLD_FROM + _WHITE_SPACE + _COMBINING, _FOLD_TO + " " * len(_WHITE_SPACE)
    return f"trim(BOTH ' ' FROM regexp_replace(lower(translate({x}, {lit(old)}, {lit(new)})), ' {{2,}}', ' '))"


def slug_key(x: str) -> str:
    """Identifier key: accents removed, lower case, runs of other characters as '_'."""
    slug = f"regexp_replace(lower({fold_accents(x)}), '[^a-z0-9]+', '_')"
    return f"regexp_replace({slug}, '^_+|_+$', '')"


@cache
def _ascii_forms() -> tuple[str, str, str]:
    """What characters beyond ASCII come down to.

    Rule: take the compatibility decomposition (NFKD) and keep its ASCII characters.  Returns the
    characters with one such character, those characters, and lines "character, tab, ASCII characters"
    for those with several (ligatures and the like).
    """
    one, to, several = [], [], []
    for ch in map(chr, (*range(0x80, 0xD800), *range(0xE000, 0x20000))):
        plain = unicodedata.normalize("NFKD", ch).encode("ascii", "ignore").decode()
        if len(plain) == 1:
            one.append(ch)
            to.append(plain)
        elif plain:
            several.append(f"{ch}\t{plain}")
    return "".join(one), "".join(to), "\n".join(several)


def ascii_key(x: str) -> str:
    """Identifier key of ASCII characters alone: a letter without an ASCII form (such as "ø") is left out.

    Accents are removed, the text is lower-cased, and runs of other characters become one '_'.
    """
    one, to, several = _ascii_forms()
    text = f"translate({x}, {lit(one)}, {lit(to)})"
    beyond = "'[^\\\\x00-\\\\x7F]+'"
    long_forms = f"str_to_map({lit(several)}, '\n', '\t')"
    spelt = f"array_join(transform(split({text}, ''), c -> coalesce(try_element_at({long_forms}, c), c)), '')"
    plain = f"(CASE WHEN {text} RLIKE {beyond} THEN regexp_replace({spelt}, {beyond}, '') ELSE {text} END)"
    return f"trim(BOTH '_' FROM regexp_replace(lower({plain}), '[^a-z0-9]+', '_'))"


def _drop_tokens(key: str, tokens: tuple[str, ...], where: str) -> str:
    alt = "|".join(tokens)
    if where == "edges":
        pattern = f"^(?:{alt}) | (?:{alt})$"
    else:
        pattern = f"(?:^| )(?:{alt})(?= |$)"
    return collapse_ws(f"regexp_replace({key}, {lit(pattern)}, ' ')")


def club_key(x: str) -> str:
    """Name key without one leading or trailing club token (fc, cf, ac, as, rc, sc)."""
    return _drop_tokens(name_key(x), CLUB_TOKENS_SHORT, "edges")


def alias_key(x: str) -> str:
    """Name key with every club token (fc, cf, ac, as, rc, sc, cd, ud) removed."""
    return _drop_tokens(name_key(x), CLUB_TOKENS_ALIAS, "all")


def title_words(x: str) -> str:
    """Capitalise each white-space separated word ("ana de sousa" -> "Ana De Sousa")."""
    return f"initcap({x})"


def last_token(x: str) -> str:
    """Last white-space separated token (no-break space counts as white space)."""
    return f"element_at(split({collapse_ws(x)}, ' '), -1)"
