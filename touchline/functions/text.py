"""Text comparison that ignores case and accents, and text cleaning.

Names, countries and competition ids compare the way a case- and
accent-insensitive collation compares them: ``é`` equals ``e``, ``ü`` equals
``u`` and ``ß`` equals ``ss``, while white space still counts.  Spark's
``UNICODE_CI_AI`` collation gives exactly that, natively and inside codegen.
Search text is always literal: ``%`` and ``_`` are plain characters.
"""

from __future__ import annotations

import re
import unicodedata
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

COLLATION = "UNICODE_CI_AI"

# Unicode white space, as stripped from both ends of raw text.
_WS = r"[\s\p{Z}\x{0085}]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def folded(c: Column | str) -> Column:
    """The text under the case- and accent-insensitive collation."""
    return F.collate(_col(c), COLLATION)


def text_equals(c: Column | str, term: Column | str) -> Column:
    t = F.lit(term) if isinstance(term, str) else term
    return folded(c) == folded(t)


def text_contains(c: Column | str, term: Column | str) -> Column:
    t = F.lit(term) if isinstance(term, str) else term
    return F.contains(folded(c), folded(t))


def text_starts_with(c: Column | str, term: Column | str) -> Column:
    t = F.lit(term) if isinstance(term, str) else term
    return F.startswith(folded(c), folded(t))


def strip_ws(c: Column | str) -> Column:
    """Remove Unicode white space (tabs and newlines too) at both ends."""
    return F.regexp_replace(_col(c), rf"^{_WS}+|{_WS}+$", "")


def clean_text(c: Column | str, max_length: int | None = None) -> Column:
    """Strip, turn blank into NULL, then cut to the declared length."""
    s = strip_ws(c)
    s = F.when(s != "", s)
    if max_length:
        s = F.substring(s, 1, max_length)
    return s


def blank_to_null(c: Column | str) -> Column:
    """Empty text means no value."""
    return F.nullif(_col(c), F.lit(""))


def is_blank(c: Column | str) -> Column:
    return _col(c).isNull() | (_col(c) == "")


def text_length(c: Column | str) -> Column:
    return F.char_length(_col(c))


# Letters that the collation equates with several letters although Unicode does not decompose them.
_EXPANSIONS = {
    "aa": "ꜳ𐞀", "ae": "æᴭ𐞃", "ao": "ꜵ", "au": "ꜷ", "av": "ꜹꜻ", "ay": "ꜽ", "db": "ȸ", "dz": "ʣ𐞇", "ll": "ỻ", "ls": "ʪ𐞙", "lz": "ʫ𐞚",
    "oe": "œꟹ", "oo": "ꝏ", "qp": "ȹ", "ss": "ß", "th": "ᵺ", "ts": "ƾʦ𐞬", "tz": "ꜩ", "vy": "ꝡ", "zw": "ƍ",
}
_SPELLED = {letter: letters for letters, variants in _EXPANSIONS.items() for letter in variants}
_SQUARED = re.compile(r"(?:NEGATIVE )?SQUARED ([A-Z]+)")

_HANGUL = range(0xAC00, 0xD7A4)
_SYLLABLES_PER_INITIAL = 588
_JAMO_AFTER_INITIAL = range(0x1160, 0x1200)
_UNSORTED = (range(0xD800, 0xF900), range(0x17000, 0x18D80))  # surrogates and private use; Tangut has no variants


def _spelled_out(letter: str) -> str:
    """The letters that one letter stands for, with their marks, in lower case."""
    squared = _SQUARED.fullmatch(unicodedata.name(letter, ""))
    plain = squared[1] if squared else unicodedata.normalize("NFKD", letter)
    return "".join(_SPELLED.get(c, c) for c in unicodedata.normalize("NFKD", plain.lower()))


def _without_marks(text: str) -> str:
    return "".join(c for c in text if unicodedata.category(c)[0] != "M")


@lru_cache
def _letter_classes() -> tuple[str, str, str]:
    """How ``fold_key`` replaces letters: from, to (shorter: the rest is dropped), and expansions as ``letter TAB letters`` lines.

    The collation itself sorts the letters of Unicode into classes of equal
    ones, once per process.  Classes are merged further where a letter and its
    marks may be written apart: marks are dropped from every key.
    """
    codes = (i for i in range(0x20000) if i not in _HANGUL and not any(i in r for r in _UNSORTED))
    letters = [c for c in map(chr, codes) if unicodedata.category(c) != "Cn"]
    letters += sorted({c for letter in letters for c in _spelled_out(letter) if ord(c) >= 0x20000})
    spelled = {"": ""} | {c: _spelled_out(c) for c in letters}
    plain = {c: _without_marks(s) for c, s in spelled.items()}
    table = SparkSession.active().createDataFrame(pa.table({"letter": [*spelled], "spelled": [*spelled.values()]}))
    classes = table.groupBy(folded("letter").alias("class")).agg(
        F.collect_list("letter").alias("letters"), F.collect_list(F.when(folded("letter") == folded("spelled"), F.col("letter"))).alias("alike")
    )
    base: dict[str, str] = {}

    def root(letter: str) -> str:
        while letter in base:
            letter = base[letter]
        return letter

    def merge(a: str, b: str) -> None:
        a, b = root(a), root(b)
        if a != b:
            low, high = sorted((a, b))
            base[high] = low

    several, marks = {}, set()
    for row in classes.where((F.size("letters") > 1) | (F.size("alike") > 0)).collect():
        parts = [plain[c] for c in row.alike if len(plain[c]) > 1]
        if parts and min(row.letters) > "\x7f":
            several |= dict.fromkeys(row.letters, min(parts))
        else:
            for letter in row.letters:
                merge(letter, row.letters[0])
            if _without_marks("".join(row.letters)):  # marks that are small letters count as these
                marks.update(row.letters)
    for letter, to in plain.items():
        if letter not in several and to != " " and (len(to) == 1 or (not to and letter not in marks)):
            merge(letter, to)
    # The dot of a Catalan l is written between letters or as part of one.  Syllables keep their
    # initial consonant only, also where they are written letter by letter.
    for dropped in ["·", *map(chr, _JAMO_AFTER_INITIAL)]:
        merge(dropped, "")
    single = {c: root(c).lower() for c in letters if c > "\x7f" and c not in several}
    single |= {chr(i): root(chr(0x1100 + (i - _HANGUL.start) // _SYLLABLES_PER_INITIAL)) for i in _HANGUL}
    moved = sorted((c for c, to in single.items() if c != to), key=lambda c: not single[c])
    return "".join(moved), "".join(single[c] for c in moved), "\n".join(f"{c}\t{to}" for c, to in several.items())


def fold_key(c: Column | str) -> Column:
    """A plain-text key that folds case and accents at least as far as the collation does, in every script.

    Texts that are equal under the collation have equal keys (and containment
    implies key containment), so the key can propose candidates that the
    collation itself then confirms.
    """
    letters, bases, expansions = _letter_classes()
    known = F.str_to_map(F.lit(expansions), F.lit("\n"), F.lit("\t"))
    s = F.lower(_col(c))
    spelled = F.array_join(F.transform(F.split(s, ""), lambda x: F.when(x > "\x7f", F.coalesce(F.element_at(known, x), x)).otherwise(x)), "")
    several = "".join(line.split("\t")[0] for line in expansions.split("\n"))
    wide = F.translate(F.when(s.rlike(f"[{several}]"), spelled).otherwise(s), letters, bases)
    s = F.when(s.rlike(r"[^\x00-\x7F]"), wide).otherwise(s)
    # Controls other than white space carry no letter of their own under the collation.
    return F.regexp_replace(s, r"[\x{0000}-\x{0008}\x{000E}-\x{001F}\x{007F}]+", "")
