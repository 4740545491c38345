"""Column expressions: cleaning, parsing, hashing and rule-based labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from vellum.functions.text import col_, strip_ws


def pseudonymize(email: Column | str) -> Column:
    """Unsalted SHA-256 hex of the stripped, lower-cased e-mail."""
    return F.sha2(canonical_email(email), 256)


def canonical_email(email: Column | str) -> Column:
    return F.lower(strip_ws(col_(email)))


__all__ = ["pseudonymize", "canonical_email"]
