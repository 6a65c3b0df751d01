"""Column expressions shared by the catalog operators. All are built-in Spark SQL expressions."""

from easel.functions.text import (
    LABELS,
    body_html,
    description_field,
    slug,
    title_case,
    transliterate,
    word_set,
)
from easel.functions.paths import first_folder, image_path, strip_prefix

__all__ = [
    "LABELS", "body_html", "description_field", "slug", "title_case", "transliterate", "word_set",
    "first_folder", "image_path", "strip_prefix",
]
