"""String normalization and key generation."""

SKU_WIDTH = 8
STABLE_ID_WIDTH = 12


def trim_upper(text: str) -> str:
    """Trim spaces and convert to upper case."""
    return f"upper(trim({text}))"


def trim_lower(text: str) -> str:
    """Trim spaces and convert to lower case."""
    return f"lower(trim({text}))"


def blank_to_null(text: str) -> str:
    """Trim spaces and return null if the result is empty."""
    return f"nullif(trim({text}), '')"


def pad_sku(text: str) -> str:
    """Left-pad a SKU with zeros to ``SKU_WIDTH``. Longer values are truncated."""
    return f"lpad(trim({text}), {SKU_WIDTH}, '0')"


def alphanumeric_key(text: str) -> str:
    """Normalize a manually entered identifier to upper-case ASCII letters and digits."""
    return f"upper(regexp_replace({text}, '[^A-Za-z0-9]+', ''))"


def normalize_diagnosis_code(text: str) -> str:
    """Upper-case a diagnosis code and insert the dot after its third character if missing; null if blank."""
    code = f"upper({blank_to_null(text)})"
    is_missing_dot = f"length({code}) > 3 AND NOT contains({text}, '.')"
    return f"if({is_missing_dot}, overlay({code}, '.', 4, 0), {code})"


def regexp_extract_or_null(text: str, pattern: str) -> str:
    """Extract capture group 1 from the first match; null if there is no match or the group is empty."""
    return f"nullif(regexp_extract({text}, r'{pattern}', 1), '')"


def composite_key(*parts: str) -> str:
    """Concatenate the parts with ``|``; null if any part is null, since skipping nulls could cause key collisions."""
    concat_args = ", '|', ".join(f"CAST({part} AS STRING)" for part in parts)
    return f"concat({concat_args})"


def stable_id(*parts: str) -> str:
    """Return a short, deterministic hash of the parts."""
    return f"substring(md5({composite_key(*parts)}), 1, {STABLE_ID_WIDTH})"
