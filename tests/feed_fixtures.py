"""A feed answered from pages given as JSON text, for reading the feed in tests."""

import json


class JsonFeed:
    """``fetch(day, page)`` from ``{"<day>": [page1_records, page2_records, ...]}``.

    A day listed with the records ``"fail"`` answers status 500 on its first page.
    """

    def __init__(self, pages_json: str):
        self.pages = json.loads(pages_json)

    def __call__(self, day: str, page: int):
        pages = self.pages.get(day, [])
        if pages == "fail":
            return 500, "server error"
        if page > len(pages):
            return 404, "not found"
        return 200, json.dumps(pages[page - 1])
