"""Expressions for trimming and comparing strings."""

# Characters with the Unicode White_Space property. Spark's default trim only removes U+0020.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_whitespace(text: str) -> str:
    """Remove leading and trailing whitespace."""
    return f"btrim({text}, '{WHITE_SPACE}')"


def is_blank(text: str) -> str:
    """Check whether the text is empty or only whitespace; return null for null input."""
    return f"(trim(LEADING '{WHITE_SPACE}' FROM {text}) = '')"


def null_if_blank(text: str) -> str:
    """Replace blank text with null, leaving other values untrimmed."""
    return f"IF({is_blank(text)}, NULL, {text})"


def cleaned(text: str) -> str:
    """Trim the text, returning null if the result is empty."""
    return f"nullif({strip_whitespace(text)}, '')"


def normalize_text(text: str) -> str:
    """Trim and lowercase the text for comparison, returning null if the result is empty."""
    return f"lower({cleaned(text)})"


def exceeds_length(text: str, limit: int) -> str:
    """Check whether the text exceeds `limit` code points, counting them only if its byte length exceeds the limit."""
    return f"(octet_length({text}) > {limit} AND char_length({text}) > {limit})"
