"""Schema definitions for loaded records and the documents that contain them."""

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class RecordShape:
    """Expected fields and default values for the records in a load.

    All ``fields`` must exist for a batch to pass validation; ``required`` fields must exist before cleaning.
    Nulls in ``critical`` fields trigger a warning. ``defaults`` replace nulls during cleaning.
    """

    fields: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    critical: tuple[str, ...] = ()
    defaults: Mapping[str, object] = field(default_factory=dict)

    @property
    def expected(self) -> list[str]:
        """All fields a batch must have: the union of ``fields``, ``required`` and ``critical``."""
        return list(dict.fromkeys([*self.fields, *self.required, *self.critical]))


# An article's source has no fixed default: it falls back to the name of the article's site.
ARTICLE = RecordShape(
    fields=("url", "title", "author", "description", "scraped_at", "source"),
    required=("title", "url", "author"),
    critical=("url", "title"),
    defaults={"title": "", "url": "", "author": "", "description": ""},
)

POST = RecordShape(fields=("user_id", "title", "body"), critical=("user_id", "title"))

ARTICLE_TYPE = "struct<" + ", ".join(f"{name}: string" for name in ARTICLE.fields) + ">"

SESSION_HEADER = ("session_id", "timestamp", "articles_count")

# Story URLs and session IDs are only unique within a site.
STORY_KEY = ["site_id", "story_url"]
SESSION_KEY = ["site_id", "session_id"]
