"""The Porter (1980) suffix-stripping stemmer, in its original form.

M. F. Porter, "An algorithm for suffix stripping", Program 14(3), 1980.
Words are lower-case ASCII; words of one or two letters are left alone.
This is a small per-word helper; Spark applies it to whole token arrays in
Arrow batches and each distinct word is stemmed once per worker.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc

_VOWELS = frozenset("aeiou")


def _is_consonant(word: str, i: int) -> bool:
    ch = word[i]
    if ch in _VOWELS:
        return False
    if ch == "y":
        return i == 0 or not _is_consonant(word, i - 1)
    return True


def _measure(stem: str) -> int:
    """m in [C](VC)^m[V]."""
    m = 0
    i = 0
    n = len(stem)
    while i < n and _is_consonant(stem, i):
        i += 1
    while i < n:
        while i < n and not _is_consonant(stem, i):
            i += 1
        if i >= n:
            break
        while i < n and _is_consonant(stem, i):
            i += 1
        m += 1
    return m


def _has_vowel(stem: str) -> bool:
    return any(not _is_consonant(stem, i) for i in range(len(stem)))


def _ends_double_consonant(stem: str) -> bool:
    return (len(stem) >= 2 and stem[-1] == stem[-2]
            and _is_consonant(stem, len(stem) - 1))


def _ends_cvc(stem: str) -> bool:
    """*o: ends consonant-vowel-consonant, the last not w, x or y."""
    if len(stem) < 3:
        return False
    i = len(stem) - 1
    return (_is_consonant(stem, i - 2) and not _is_consonant(stem, i - 1)
            and _is_consonant(stem, i) and stem[i] not in "wxy")


# Suffix rules of steps 2, 3 and 4 as (suffix, replacement), as in the paper.
STEP2_RULES = [
    ("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"),
    ("izer", "ize"), ("abli", "able"), ("alli", "al"), ("entli", "ent"), ("eli", "e"),
    ("ousli", "ous"), ("ization", "ize"), ("ation", "ate"), ("ator", "ate"),
    ("alism", "al"), ("iveness", "ive"), ("fulness", "ful"), ("ousness", "ous"),
    ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble"),
]
STEP3_RULES = [
    ("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"), ("ical", "ic"),
    ("ful", ""), ("ness", ""),
]
STEP4_SUFFIXES = [
    "al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent",
    "ion", "ou", "ism", "ate", "iti", "ous", "ive", "ize",
]


def _longest(word: str, suffixes) -> str | None:
    best = None
    for s in suffixes:
        if word.endswith(s) and (best is None or len(s) > len(best)):
            best = s
    return best


def _step1ab(w: str) -> str:
    if w.endswith("sses"):
        w = w[:-2]
    elif w.endswith("ies"):
        w = w[:-2]
    elif w.endswith("ss"):
        pass
    elif w.endswith("s"):
        w = w[:-1]

    if w.endswith("eed"):
        if _measure(w[:-3]) > 0:
            w = w[:-1]
        return w
    for suffix in ("ed", "ing"):
        if w.endswith(suffix) and _has_vowel(w[:-len(suffix)]):
            w = w[:-len(suffix)]
            if w.endswith(("at", "bl", "iz")):
                return w + "e"
            if _ends_double_consonant(w) and w[-1] not in "lsz":
                return w[:-1]
            if _measure(w) == 1 and _ends_cvc(w):
                return w + "e"
            return w
    return w


def _step1c(w: str) -> str:
    if w.endswith("y") and _has_vowel(w[:-1]):
        return w[:-1] + "i"
    return w


def _apply_rules(w: str, rules, min_measure: int) -> str:
    suffix = _longest(w, [s for s, _ in rules])
    if suffix is None:
        return w
    stem = w[:-len(suffix)]
    if _measure(stem) > min_measure:
        return stem + dict(rules)[suffix]
    return w


def _step4(w: str) -> str:
    suffix = _longest(w, STEP4_SUFFIXES)
    if suffix is None:
        return w
    stem = w[:-len(suffix)]
    if _measure(stem) <= 1:
        return w
    if suffix == "ion" and not stem.endswith(("s", "t")):
        return w
    return stem


def _step5(w: str) -> str:
    if w.endswith("e"):
        stem = w[:-1]
        m = _measure(stem)
        if m > 1 or (m == 1 and not _ends_cvc(stem)):
            w = stem
    if _measure(w) > 1 and _ends_double_consonant(w) and w.endswith("l"):
        w = w[:-1]
    return w


@lru_cache(maxsize=200_000)
def porter_stem(word: str) -> str:
    """Porter stem of a lower-case ASCII word."""
    if len(word) <= 2:
        return word
    w = _step1ab(word)
    w = _step1c(w)
    w = _apply_rules(w, STEP2_RULES, 0)
    w = _apply_rules(w, STEP3_RULES, 0)
    w = _step4(w)
    return _step5(w)


def stem_token(token: str | None) -> str | None:
    """Lower-case a token and stem it when it is made of a to z only."""
    if token is None:
        return None
    low = token.lower()
    if low and all("a" <= ch <= "z" for ch in low):
        return porter_stem(low)
    return low


def stem_words(words: pa.Array) -> pa.Array:
    """Stems of a batch of words; each different word is stemmed once."""
    coded = words.cast(pa.string()).dictionary_encode()
    return pa.array([stem_token(word) for word in coded.dictionary.to_pylist()], pa.string()).take(coded.indices)


def stem_lists(tokens: pa.Array) -> pa.Array:
    """Stems of a batch of token lists; a null list becomes an empty one."""
    lengths = pc.fill_null(pc.list_value_length(tokens), 0)
    offsets = pa.concat_arrays([pa.array([0], pa.int32()), pc.cumulative_sum(lengths).cast(pa.int32())])
    return pa.ListArray.from_arrays(offsets, stem_words(tokens.flatten()))
