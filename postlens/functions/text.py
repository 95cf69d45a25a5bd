"""Text expressions that run inside the JVM (regular expressions and
higher-order array functions), plus the stop-word lists the chains use."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# ASCII whitespace as the stemming chain defines it: space, tab, line feed,
# carriage return, form feed and vertical tab.  (Java's \s without the
# UNICODE_CHARACTER_CLASS flag is exactly this set.)
ASCII_SPACE = r"[ \t\n\r\f\x0B]"
# A token of the stemming chain: a letter/digit core with any inner
# characters, or a single leading or trailing code point that is neither a
# letter nor a digit.
TOKEN_PATTERN = r"[\p{L}\p{Nd}](?:[^ ]*[\p{L}\p{Nd}])?|[^ \p{L}\p{Nd}]"

# Spoken forms the word tokenizer splits in two.
FUSED_FORMS = {
    "cannot": ("can", "not"),
    "gimme": ("gim", "me"),
    "gonna": ("gon", "na"),
    "gotta": ("got", "ta"),
    "lemme": ("lem", "me"),
    "wanna": ("wan", "na"),
}

# Social-media filler removed after lemmatizing, on top of the English list.
SOCIAL_FILLER_WORDS = ["http", "u", "rt", "co", "get"]


# Spark ML's default English stop-word list (StopWordsRemover,
# loadDefaultStopWords("english")), in its own order.
ENGLISH_STOP_WORDS = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your", "yours",
    "yourself", "yourselves", "he", "him", "his", "himself", "she", "her", "hers", "herself",
    "it", "its", "itself", "they", "them", "their", "theirs", "themselves", "what", "which",
    "who", "whom", "this", "that", "these", "those", "am", "is", "are", "was", "were", "be",
    "been", "being", "have", "has", "had", "having", "do", "does", "did", "doing", "a", "an",
    "the", "and", "but", "if", "or", "because", "as", "until", "while", "of", "at", "by",
    "for", "with", "about", "against", "between", "into", "through", "during", "before",
    "after", "above", "below", "to", "from", "up", "down", "in", "out", "on", "off", "over",
    "under", "again", "further", "then", "once", "here", "there", "when", "where", "why",
    "how", "all", "any", "both", "each", "few", "more", "most", "other", "some", "such", "no",
    "nor", "not", "only", "own", "same", "so", "than", "too", "very", "s", "t", "can", "will",
    "just", "don", "should", "now", "i'll", "you'll", "he'll", "she'll", "we'll", "they'll",
    "i'd", "you'd", "he'd", "she'd", "we'd", "they'd", "i'm", "you're", "he's", "she's",
    "it's", "we're", "they're", "i've", "we've", "you've", "they've", "isn't", "aren't",
    "wasn't", "weren't", "haven't", "hasn't", "hadn't", "don't", "doesn't", "didn't", "won't",
    "wouldn't", "shan't", "shouldn't", "mustn't", "can't", "couldn't", "cannot", "could",
    "here's", "how's", "let's", "ought", "that's", "there's", "what's", "when's", "where's",
    "who's", "why's", "would",
)


def english_stop_words() -> tuple[str, ...]:
    """The default English stop-word list used by both text chains."""
    return ENGLISH_STOP_WORDS


def sql_list(words) -> str:
    """A SQL list literal of words, for reference queries."""
    return "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in words) + "]"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def shrink_whitespace(text: Column | str) -> Column:
    """Trim ASCII whitespace and collapse inner runs to one space; null stays null."""
    t = _c(text)
    trimmed = F.btrim(t, F.lit(" \t\n\r\f\x0B"))
    # Single spaces stay as they are, so that most texts are not copied.
    return F.regexp_replace(trimmed, f"{ASCII_SPACE}{{2,}}|[\\t\\n\\r\\f\\x0B]", " ")


def tokenize(clean_text: Column | str) -> Column:
    """Split on spaces; leading and trailing punctuation become tokens of their own."""
    tokens = F.regexp_extract_all(_c(clean_text), F.lit(TOKEN_PATTERN), F.lit(0))
    return F.coalesce(tokens, F.array().cast("array<string>"))


def normalize_tokens(tokens: Column | str) -> Column:
    """Delete every non-letter code point from each token; drop emptied tokens."""
    stripped = F.transform(_c(tokens), lambda t: F.regexp_replace(t, r"[^\p{L}]", ""))
    return F.filter(stripped, lambda t: t != F.lit(""))


def clean_letters(text: Column | str) -> Column:
    """Replace each code point that is neither an ASCII letter nor Unicode
    whitespace with a space, then lower-case."""
    return F.lower(F.regexp_replace(_c(text), r"(?U)[^A-Za-z\s]", " "))


def split_words(letters: Column | str) -> Column:
    """Words of the cleaned text, splitting the fused spoken forms in two."""
    words = F.coalesce(F.regexp_extract_all(_c(letters), F.lit("[a-z]+"), F.lit(0)),
                       F.array().cast("array<string>"))

    def split(w: Column) -> Column:
        expr = None
        for form, parts in FUSED_FORMS.items():
            cond_val = F.array(*[F.lit(p) for p in parts])
            expr = (F.when(w == form, cond_val) if expr is None
                    else expr.when(w == form, cond_val))
        return expr.otherwise(F.array(w))

    return F.flatten(F.transform(words, split))


def pattern_terms(tokens: Column | str, pattern: str = "[a-z0-9]{3,}") -> Column:
    """Runs of three or more ASCII letters or digits in the lower-cased,
    space-joined token list."""
    joined = F.lower(F.array_join(_c(tokens), " "))
    return F.coalesce(F.regexp_extract_all(joined, F.lit(pattern), F.lit(0)),
                      F.array().cast("array<string>"))


def words_of(text: Column | str) -> Column:
    """Distinct words of a text: maximal runs of Unicode letters or digits, lower-cased."""
    runs = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))
    return F.array_distinct(F.transform(runs, F.lower))
