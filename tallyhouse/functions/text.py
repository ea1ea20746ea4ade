"""Normalisation of names and codes. Trimming removes plain spaces only; nulls are preserved.

These helpers take and return SQL expression strings, because both staging views and DataFrames use them.
"""

# Word separators: ASCII whitespace and these punctuation marks. Apostrophes are not separators.
_SEPARATOR = r"[\\s\\-_.,:;/&]"


def normalise_upper(expr: str) -> str:
    """Trim and uppercase: ``' Shipped '`` becomes ``'SHIPPED'``."""
    return f"upper(trim({expr}))"


def normalise_lower(expr: str) -> str:
    """Trim and lowercase: ``' PAGE_VIEW '`` becomes ``'page_view'``."""
    return f"lower(trim({expr}))"


def title_case(expr: str) -> str:
    """Trim and title-case: ``'at-risk'`` becomes ``'At-Risk'``, whereas Spark's ``initcap`` gives ``'At-risk'``."""
    expr = normalise_lower(expr)
    multi_word_expr = f"array_join(transform(split({expr}, '(?<={_SEPARATOR})'), word -> {_capitalise('word')}), '')"
    # Skip the expensive split for single-word names, which are the common case.
    return f"if({expr} RLIKE '{_SEPARATOR}', {multi_word_expr}, {_capitalise(expr)})"


def _capitalise(expr: str) -> str:
    return f"concat(upper(substr({expr}, 1, 1)), substr({expr}, 2))"
