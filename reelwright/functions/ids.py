"""UUID validation and deterministic UUID generation."""

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import concat, concat_ws, lit, sha1, substring, translate

UUID_PATTERN = r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"


def is_uuid(text: Column) -> Column:
    """Check whether a string matches the 8-4-4-4-12 hex UUID format, case-insensitively."""
    return text.rlike(rf"\A{UUID_PATTERN}\z")


def derived_uuid(*parts: Column | str) -> Column:
    """Return the UUIDv5 (RFC 4122) of the colon-joined parts, in the URL namespace."""
    digest = sha1(
        concat(lit(uuid.NAMESPACE_URL.bytes), concat_ws(":", *parts).cast("binary"))
    )
    variant_digit = translate(substring(digest, 17, 1), "0123456789abcdef", "89ab" * 4)
    return concat_ws(
        "-",
        substring(digest, 1, 8),
        substring(digest, 9, 4),
        concat(lit("5"), substring(digest, 14, 3)),
        concat(variant_digit, substring(digest, 18, 3)),
        substring(digest, 21, 12),
    )


def link_click_id(
    rule_code: Column | str, run_id: Column | str, user_id: Column | str
) -> Column:
    """Return the request id shared by all clicks on the link for a given rule, run and user."""
    return derived_uuid(rule_code, run_id, user_id)
