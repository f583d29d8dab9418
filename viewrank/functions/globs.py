"""Glob pattern matching for store keys.

`*` matches zero or more code points and `?` exactly one. `[abc]`, `[a-c]` and `[^a]` match one
code point in or outside a character class. A backslash escapes the next character. All other
characters match literally.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewrank.functions.columns import ColumnOrName

_CHARACTER = r"(?:\\.|.)"
_TOKEN = rf"(?s)\*+|\[(?:[^\\\]]++|\\.)*+\]|{_CHARACTER}"


def _last_char(text: Column) -> Column:
    return F.right(text, F.lit(1))


def _escape_literal(character: Column) -> Column:
    return F.regexp_replace(character, r"\p{Punct}", r"\\$0")


def _translate_range(part: Column) -> Column:
    bounds = _last_char(F.regexp_extract(part, rf"(?s)\A{_CHARACTER}", 0)), _last_char(
        part
    )
    return F.concat(
        _escape_literal(F.least(*bounds)),
        F.lit("-"),
        _escape_literal(F.greatest(*bounds)),
    )


def _translate_character_class(token: Column) -> Column:
    body = F.regexp_extract(token, r"(?s)\A\[\^?(.*)\]\z", 1)
    parts = F.regexp_extract_all(body, F.lit(rf"(?s){_CHARACTER}(?:-{_CHARACTER})?"), 0)
    char_class = F.concat(
        F.lit("["), F.array_join(F.transform(parts, _translate_range), ""), F.lit("]")
    )
    pattern = F.when(body == "", "(?!)").otherwise(char_class)
    negated_pattern = F.concat(F.lit("(?!"), pattern, F.lit(")."))
    return F.when(token.startswith("[^"), negated_pattern).otherwise(pattern)


def _translate_token(token: Column) -> Column:
    return (
        F.when(token.startswith("*"), ")(?>.*?")
        .when(token == "?", ".")
        .when(token.startswith("[") & (token != "["), _translate_character_class(token))
        .otherwise(_escape_literal(_last_char(token)))
    )


def glob_to_regex(glob: ColumnOrName) -> Column:
    """Translate a glob into an equivalent regex anchored to the whole key.

    Each `*` opens an atomic group to prevent catastrophic backtracking with many wildcards.
    """
    tokens = F.regexp_extract_all(glob, F.lit(_TOKEN), 0)
    body = F.array_join(F.transform(tokens, _translate_token), "")
    return F.concat(F.lit(r"(?s)\A(?>"), body, F.lit(r"\z)"))


def literal_prefix(glob: ColumnOrName) -> Column:
    """Extract the literal prefix shared by all keys that match the glob."""
    return F.regexp_extract(glob, r"\A[^*?\[\\]*", 0)
