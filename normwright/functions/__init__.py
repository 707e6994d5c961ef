"""Column functions built from native Spark expressions, so all evaluation stays in the JVM."""

from normwright.functions.numbers import derive_units, number_text, to_number
from normwright.functions.text import clauses, clean_text, fold_case, title_case, words

__all__ = [
    "clauses",
    "clean_text",
    "derive_units",
    "fold_case",
    "number_text",
    "title_case",
    "to_number",
    "words",
]
