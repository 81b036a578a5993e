"""Parse JSON object fields as strings, preserving their original text.

`from_json` alone has two limitations: it ignores trailing content after the first value, and it reformats unquoted
numbers, so 1.50 becomes 1.5.
"""

from collections.abc import Collection

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
# Matches the next number in well-formed JSON, along with the punctuation and complete strings before it.
_NEXT_NUMBER = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)([\d-][\d.eE+-]*+)'
# Matches unquoted numbers that get reformatted: those with a fraction or an exponent, and negative zero.
_REFORMATTABLE_NUMBER_PATTERN = r"[:,\[]\s*+(?:-?\d++[.eE]|-0)"
# Matches the `from_json` output for such numbers, and arrays or objects that may contain them.
_REFORMATTED_VALUE_PATTERN = r'\A(?:(?:-?\d+\.\d+(?:E-?\d+)?|0|"-?Infinity")\z|[\[{])'


def is_object(text: str) -> str:
    """Check whether the text is exactly one JSON object."""
    return "({} IS NOT NULL)".format(
        _parse_single_object(text, ["marker"], f"xxhash64({text})")
    )


def parse_json_object(
    text: str, fields: Collection[str], verbatim_fields: Collection[str]
) -> str:
    """Parse the top-level `fields` into a struct of strings; return null unless `text` is exactly one JSON object.

    Number formatting is preserved at any depth, at least in `verbatim_fields`. Scanning every input for unquoted
    numbers would cost half as much as parsing it, so the scan only runs when a parsed field looks reformatted.
    Only inputs that contain such a number are reparsed, with each number quoted and wrapped in markers.
    """
    values = ", ".join(f"members.{name}" for name in verbatim_fields)
    # Digits, the minus sign and the quote sort before the colon; most values are ruled out by their first character.
    may_contain_number = (
        "(value < ':' OR startswith(value, '[') OR startswith(value, '{'))"
    )
    looks_reformatted = f"exists(array({values}), value -> {may_contain_number} AND value RLIKE r'{_REFORMATTED_VALUE_PATTERN}')"
    needs_parsing = f"mark IS NULL OR ({looks_reformatted} <=> true AND {text} RLIKE r'{_REFORMATTABLE_NUMBER_PATTERN}')"
    with_quoted_numbers = f"""regexp_replace({text}, r'{_NEXT_NUMBER}', concat('$1"', mark, '$2', mark, '"'))"""
    parsed = _parse_single_object(
        f"IF(mark IS NULL, {text}, {with_quoted_numbers})", fields, f"xxhash64({text})"
    )
    without_markers = f"transform(array({parsed}), found -> IF(mark IS NULL, found, {_strip_number_markers('found', fields)}))[0]"
    parse_step = f"(members, mark) -> IF({needs_parsing}, {without_markers}, members)"
    return f"reduce(array(NULL, concat('#', xxhash64({text}), '#')), CAST(NULL AS {_struct_type(fields)}), {parse_step})"


def _parse_single_object(text: str, fields: Collection[str], sentinel: str) -> str:
    """Parse `text` as the first element of a two-element array whose last element must contain the numeric `sentinel`.

    Trailing content fails this check, provided the text cannot contain the sentinel (for example, its own hash).
    """
    sentinel_field = next(iter(fields))
    json_array = f"""concat('[', {text}, ',{{"{sentinel_field}":', {sentinel}, '}}]')"""
    elements = f"from_json({json_array}, 'array<{_struct_type(fields)}>', {_STRICT_JSON_OPTIONS})"
    first_if_valid = f"IF(size(elements) = 2 AND get(elements, 1).{sentinel_field} = string({sentinel}), get(elements, 0), NULL)"
    return f"transform(array({elements}), elements -> {first_if_valid})[0]"


def _strip_number_markers(struct_expr: str, fields: Collection[str]) -> str:
    """Remove number markers and the quotes around nested numbers. Parsing already unquotes top-level numbers."""
    stripped = """replace(replace(replace(value, '"' || mark), mark || '"'), mark)"""
    values = f"transform(array({', '.join(f'{struct_expr}.{name}' for name in fields)}), value -> {stripped})"
    projection = ", ".join(
        f"bare[{index}] AS {name}" for index, name in enumerate(fields)
    )
    return f"transform(array({values}), bare -> struct({projection}))[0]"


def _struct_type(fields: Collection[str]) -> str:
    return "struct<{}>".format(", ".join(f"{name}: string" for name in fields))
