"""Cleaned texts as the text queries give them, for tests of the reports that build on them.

The text rules themselves are tested with hand-worked values in ``test_text.py``.
"""

from __future__ import annotations

from cleanstar.plans import purchase_queries as pq


class CleanTexts:
    """Normalized text, expanded text and concepts of every raw purchase text of a folder."""

    def __init__(self, spark, folder: str) -> None:
        self.normalized = {r[0]: r[1] for r in pq.normalize_purchase_text(spark, folder).collect()}
        self._expanded = {r[0]: r[1] for r in pq.expand_abbreviations(spark, folder).collect()}
        self._concepts = {r[0]: (r[1], r[2]) for r in pq.first_concept(spark, folder).collect()}

    def expanded(self, raw: str | None) -> str | None:
        return self._expanded.get(self.normalized.get(raw))

    def reason(self, raw: str | None) -> str | None:
        return self._concepts.get(self.expanded(raw), (None, None))[0]

    def item(self, raw: str | None) -> str | None:
        return self._concepts.get(self.expanded(raw), (None, None))[1]
